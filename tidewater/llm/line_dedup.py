"""Removing lines that many documents share, as a bitmap of kept lines per document.

Lines are compared by a 128-bit hash of their text without outer white space and with A-Z lowered.
The hashes are range-partitioned and sorted by (hash, document descending, position), so one pass
over a partition sees each line's documents in order, keeps the first and drops the others.  A very
frequent line may span partitions; only the lines at the partitions' edges are settled by a count.

Null text is one empty line.  Repeated rows count as one document, and each gets its bitmap.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.documents import identified, stored
from tidewater.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_KEY = ["h1", "h2"]


def _lines() -> F.Column:
    return F.split("text", "\n")


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """``h1, h2, id, line`` of every line whose key has at least ``min_chars`` characters."""
    key = F.translate(F.btrim(F.col("raw"), F.lit(WHITE_SPACE)), UPPER, LOWER)
    return (identified(docs).select("id", F.posexplode(_lines()).alias("line", "raw"))
            .select("id", "line", key.alias("key")).filter(F.length("key") >= min_chars)
            .select(F.xxhash64(F.lit(1), "key").alias("h1"), F.xxhash64(F.lit(2), "key").alias("h2"), "id", "line"))


def _steps(*columns: np.ndarray) -> np.ndarray:
    """True where any column differs from the row before; True at the first row."""
    out = np.ones(len(columns[0]), bool)
    out[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return out


def _repeats(min_docs: int):
    """A pass over sorted lines: those to drop, and (``settled`` false) those whose hash may go on in another partition."""
    names = [*_KEY, "id", "line"]

    def rows(x: np.ndarray, settled: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(pa.array, x[:4]), pa.array(np.full(x.shape[1], settled))], names=[*names, "settled"])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_start, held = True, np.empty((5, 0), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.concatenate([held, [*(batch[c].to_numpy() for c in names), np.ones(batch.num_rows, np.int64)]], axis=1)
            new_line, new_doc, undecided = _steps(*x[:2]), _steps(*x[:3]), x[4] == 1
            run, docs = np.cumsum(new_line) - 1, np.cumsum(new_doc)
            rank = docs - docs[new_line][run]
            shared = rank[np.append(np.flatnonzero(new_line)[1:], len(run)) - 1][run] >= min_docs - 1
            edge = (run == 0) & at_start
            yield rows(x[:, undecided & edge], False)
            yield rows(x[:, undecided & ~edge & shared & (rank > 0)], True)
            # What the next batch needs of a line that may go on: undecided rows, and a row of each of its first documents.
            x[4] = undecided & ~edge & ~shared
            held = x[:, (run == run[-1]) & ((x[4] == 1) & (rank > 0) | new_doc & (rank < min_docs))]
            at_start &= run[-1] == 0
        yield rows(held, False)

    return stream


def repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``id, line`` of the lines to drop: in ``min_docs`` documents or more, and not in the largest id of these."""
    order = [*_KEY, F.desc("id"), "line"]
    # Range partitioning reads its input twice, once to find the ranges: hashes are kept, not computed again.
    found = stored(stored(line_hashes(docs, min_chars), "hashes").repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(_repeats(min_docs), "h1 long, h2 long, id long, line long, settled boolean"), "lines")
    edges = found.filter("NOT settled")
    counts = (edges.select(*_KEY, "id").distinct().groupBy(*_KEY)
              .agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper")).filter(F.col("n") >= min_docs))
    # Each partition leaves at most two hashes open, so the counts are few; a very frequent line's rows stay where they are.
    late = edges.join(F.broadcast(counts), _KEY).filter("id <> keeper")
    return found.filter("settled").select("id", "line").union(late.select("id", "line"))


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, dropped = [], []
        for n, lines in zip(batch["n_lines"].to_pylist(), batch["lines"]):
            keep = np.ones(n, bool)
            if lines.is_valid:
                keep[lines.values.to_numpy()] = False
            kept.append(zlib.compress(np.packbits(keep).tobytes(), 1))
            dropped.append(n - int(keep.sum()))
        yield pa.RecordBatch.from_arrays([batch["id"], batch["n_lines"], pa.array(dropped, pa.int64()), pa.array(kept, pa.binary())],
                                         names=["id", "n_lines", "n_dropped", "keep"])


def line_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``id, n_lines, n_dropped, keep`` per document; ``keep`` is a compressed bitmap with one bit a line."""
    drops = repeated_lines(docs, min_chars, min_docs).groupBy("id").agg(F.collect_set("line").alias("lines"))
    sizes = identified(docs).select("id", F.size(_lines()).cast("long").alias("n_lines")).distinct()
    return (sizes.join(drops, "id", "left").select("id", "n_lines", "lines")
            .mapInArrow(_bitmaps, "id long, n_lines long, n_dropped long, keep binary"))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, n, dropped, keep in zip(*(batch[c].to_pylist() for c in ("text", "n_lines", "n_dropped", "keep"))):
            if dropped:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=n)
                text = "\n".join(line for line, bit in zip(text.split("\n"), bits) if bit)
            texts.append(text)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_lines"], batch["n_dropped"], pa.array(texts, pa.string())],
                                         names=["doc_id", "n_lines", "n_dropped", "text"])


def keep_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``doc_id, n_lines, n_dropped, text``: the documents' kept lines, joined by line feeds."""
    return (identified(docs).join(bitmaps, "id").select("doc_id", "text", "n_lines", "n_dropped", "keep")
            .mapInArrow(_apply, "doc_id long, n_lines long, n_dropped long, text string"))


def corpus_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Lines counted and dropped in each of ``documents``, and a digest of what is left."""
    docs = read_table(spark, root, "documents")
    return keep_lines(docs, line_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
