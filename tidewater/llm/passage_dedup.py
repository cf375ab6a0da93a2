"""Removing repeated passages: words covered by a run of words that also starts earlier in the corpus.

Every run of ``length`` consecutive words has a Rabin-Karp hash.  Most runs occur once, so a first
pass counts only anchors: the smallest hash of a few words within each run.  Equal runs have equal
anchors, so runs whose anchor occurs once need no count.  The hashes of all others are sorted by
(hash, document, start); every one but the first is removed, and overlapping ones merge into
intervals of words.

Exact copies of a text are settled first: all but the smallest document id lose every word that a
run covers, and they take no part in the rest.  Null text has no words.  Repeated rows count as one
document, and each gets its result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.documents import identified, stored
from tidewater.llm.words import blocks, split_words, windows
from tidewater.sources.tables import read_table

#: Words in an anchor.  Fewer give fewer anchors, but more of them repeat by chance.
ANCHOR_WORDS = 6


def _anchors(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest hash of ANCHOR_WORDS words within each run of ``length`` words, and where it first stands."""
    size = min(ANCHOR_WORDS, length)
    low = windows(hashes, size)
    at = np.arange(len(low), dtype=np.int32)
    span, width = length - size + 1, 1
    while width < span:  # minima over runs of doubling width
        step = min(width, span - width)
        right = low[step:] < low[:-step]
        low = np.where(right, low[step:], low[:-step])
        at = np.where(right, at[step:], at[:-step])
        width += step
    return low, at


def _long_enough(first: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """Document, first word and number of runs of each document that has runs."""
    for d in np.flatnonzero(np.diff(first) >= length).tolist():
        yield d, int(first[d]), int(first[d + 1] - first[d]) - length + 1


def _document_anchors(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each text's distinct anchors, ``inside`` if one stands at two places in it; a task passes over texts it has had."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in blocks(batches):
            words = split_words(batch["text"])
            if len(words.starts) < length:
                continue
            low, at = _anchors(words.hashes(), length)
            contents = batch["content"].to_pylist()
            found, inside, owners = [], [], []
            for d, a, n in _long_enough(words.first, length):
                if contents[d] in seen:
                    continue
                seen.add(contents[d])
                place = np.ones(n, bool)
                place[1:] = at[a + 1 : a + n] != at[a : a + n - 1]
                values, times = np.unique(low[a : a + n][place], return_counts=True)
                found.append(values)
                inside.append(times > 1)
                owners.append(np.full(len(values), contents[d]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(owners)),
                                                  pa.array(np.concatenate(inside))], names=["anchor", "content", "inside"])

    return emit


def _repeated_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted anchors, those that occur twice in a text or in two texts; those at a partition's edges may, and stay."""
    held = np.empty((3, 0), np.int64)
    first = True
    for batch in batches:
        x = np.concatenate([held, [batch[c].cast(pa.int64()).to_numpy() for c in ("anchor", "content", "inside")]], axis=1)
        if not x.shape[1]:
            continue
        other = (x[0, 1:] == x[0, :-1]) & (x[1, 1:] != x[1, :-1])
        hit = x[2] == 1
        hit[1:] |= other
        hit[:-1] |= other
        hit[0] |= first
        first = False
        held = x[:, -1:].copy()  # judged again with the next batch
        held[2] = hit[-1]
        out = x[:2, :-1][:, hit[:-1]]
        yield pa.RecordBatch.from_arrays([pa.array(out[0]), pa.array(out[1])], names=["anchor", "content"])
    yield pa.RecordBatch.from_arrays([pa.array(held[0]), pa.array(held[1])], names=["anchor", "content"])


def _candidate_runs(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hashes of the runs whose anchor repeats."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            words = split_words(batch["text"])
            if len(words.starts) < length:
                continue
            hashes = words.hashes()
            (low, _), runs = _anchors(hashes, length), windows(hashes, length)
            ids, found, owners, places = batch["id"].to_numpy(), [], [], []
            for d, a, n in _long_enough(words.first, length):
                starts = np.flatnonzero(np.isin(low[a : a + n], batch["anchors"][d].values.to_numpy().view(np.uint64)))
                found.append(runs[a + starts])
                owners.append(np.full(len(starts), ids[d]))
                places.append(starts.astype(np.int32))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(owners)),
                                                  pa.array(np.concatenate(places))], names=["run", "id", "start"])

    return emit


def _later_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted runs, all but the first of each hash, and (``edge`` not 0) the first and last row of the partition."""
    def rows(x: np.ndarray, edge: int) -> pa.RecordBatch:
        runs = pa.array(x[0], mask=np.full(x.shape[1], not edge))
        return pa.RecordBatch.from_arrays([runs, pa.array(x[1]), pa.array(x[2].astype(np.int32)), pa.array(np.full(x.shape[1], edge, np.int8))],
                                          names=["run", "id", "start", "edge"])

    held = last = np.empty((3, 0), np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        x = np.concatenate([held, [batch[c].to_numpy() for c in ("run", "id", "start")]], axis=1)
        if not last.shape[1]:
            yield rows(x[:, :1], -1)
        new = np.ones(x.shape[1], bool)
        new[1:] = x[0, 1:] != x[0, :-1]
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        yield rows(x[:, (x[1] != x[1, first]) | (x[2] != x[2, first])], 0)
        held, last = x[:, first[-1:]], x[:, -1:]
    yield rows(last, 1)


def repeated_runs(docs: DataFrame, length: int = 20) -> DataFrame:
    """``id, start``: first words of the runs of ``length`` words that start earlier too, for documents that copy no other."""
    texts = docs.select("id", "text", F.xxhash64("text").alias("content"))
    hits = (texts.select("text", "content").mapInArrow(_document_anchors(length), "anchor long, content long, inside boolean")
            .repartitionByRange("anchor", "content").sortWithinPartitions("anchor", "content")
            .mapInArrow(_repeated_anchors, "anchor long, content long")
            .groupBy("content").agg(F.collect_set("anchor").alias("anchors")))
    wanted = texts.groupBy("content").agg(F.min("id").alias("id")).join(hits, "content").select("id", "anchors")
    order = ["run", "id", "start"]
    found = stored(docs.select("id", "text").join(wanted, "id").select("id", "text", "anchors")
                   .mapInArrow(_candidate_runs(length), "run long, id long, start int")
                   .repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(_later_runs, "run long, id long, start int, edge byte"), "runs")
    # The first run of a partition is a later one if the partition before ends with the same hash.
    first, last = found.filter("edge = -1").alias("f"), found.filter("edge = 1").alias("l")
    late = first.join(last, F.expr("f.run = l.run AND (l.id, l.start) < (f.id, f.start)"), "left_semi")
    return found.filter("edge = 0").select("id", "start").union(late.select("id", "start"))


def exact_copies(docs: DataFrame) -> DataFrame:
    """``id`` of each document whose text a smaller id has too."""
    texts = docs.select("id", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(2), "text").alias("h2"))
    firsts = texts.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    return texts.join(firsts, ["h1", "h2"]).filter("id > first").select("id").distinct()


def _kept_words(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            out: list[tuple] = []
            for doc_id, text, starts, is_copy in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "starts", "is_copy"))):
                words = text.encode().split()
                spans: list[dict[str, int]] = []
                for start in [0] * (is_copy and len(words) >= length) or sorted(starts or ()):
                    if spans and start <= spans[-1]["end"]:
                        spans[-1]["end"] = start + length
                    else:
                        spans.append({"begin": start, "end": start + length})
                if is_copy and spans:
                    spans[0]["end"] = len(words)
                kept, at = [], 0
                for span in spans:
                    kept += words[at : span["begin"]]
                    at = span["end"]
                kept += words[at:]
                out.append((doc_id, len(words), len(words) - len(kept), spans, b" ".join(kept).decode()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _KEPT_TYPES)], names=_KEPT_NAMES)

    return emit


_KEPT_NAMES = ["doc_id", "n_words", "n_removed", "removed", "text"]
_KEPT_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])), pa.string()]


def remove_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, removed, text``: intervals of removed words, and the kept words joined by a space."""
    docs = identified(docs)
    found = (repeated_runs(docs, length).groupBy("id").agg(F.collect_set("start").alias("starts")).withColumn("is_copy", F.lit(False))
             .unionByName(exact_copies(docs).withColumn("is_copy", F.lit(True)), allowMissingColumns=True))
    return (docs.join(found, "id", "left").select("doc_id", "text", "starts", F.coalesce("is_copy", F.lit(False)).alias("is_copy"))
            .mapInArrow(_kept_words(length), "doc_id long, n_words long, n_removed long, removed array<struct<begin int, end int>>, text string"))


def corpus_passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Words counted and removed in each of ``documents``, and a digest of what is left."""
    return remove_repeated_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"), "removed")
