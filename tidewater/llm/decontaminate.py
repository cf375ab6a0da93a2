"""Finding benchmark passages in documents, also when a few characters of them were changed.

Texts are compared without case (A-Z) and punctuation.  Benchmark items are cut into overlapping
segments of 128 characters, one every 16.  A segment of m characters that stands in a document with k edits shares
at least m - q + 1 - k * q of its q-grams with it, all on diagonals less than k apart.  So shared
12-grams are counted in overlapping bands of diagonals, only bands that reach this number are kept,
and a banded alignment then gives the true number of edits.  One edit in 16 characters is allowed.

A verbatim quote of 127 characters from a longer item is always found, wherever it begins: some
segment lacks at most 8 of its characters there, which count as edits.  Shorter quotes may be missed.

Null text has no passages.  Items with fewer than 12 letters and digits are too short to tell a leak
and match nothing.  Repeated rows of a document are reported once, repeated items each by their id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.documents import identified, stored
from tidewater.llm.words import ALPHANUMERIC, LOWER, SMALL_BLOCK_BYTES, blocks, mix, text_bytes, windows
from tidewater.sources.tables import read_table

GRAM = 12
SEGMENT = 128
#: Characters from the start of one segment to the next.
SEGMENT_STEP = 16
CHARS_PER_EDIT = 16
#: Diagonals from one band to the next; a band is twice as wide, so any match lies whole in one.
STEP = SEGMENT // CHARS_PER_EDIT + 1
#: Segments sent to every executor at once, about 40 MB with their q-grams; a larger benchmark takes more passes.
SEGMENTS_AT_ONCE = 20_000
#: Blanks between documents, more than any allowed number of edits, so that no match reaches over them.
_GAP = STEP
_FILTER_BITS = 21
_FAR = 1 << 16
_BYTE_VALUES = mix(np.arange(1, 257))


def _plain(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Original bytes, lower-cased ones with each run of other characters as one space, their places, and the documents' offsets in these."""
    data, offsets = text_bytes(column)
    lowered = LOWER[data]
    letters = ALPHANUMERIC[lowered]
    keep = letters.copy()
    keep[1:] |= letters[:-1]
    places = np.flatnonzero(keep)
    return data, np.where(letters[places], lowered[places], 32).astype(np.uint8), places, np.searchsorted(places, offsets)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, size=SMALL_BLOCK_BYTES):
        _, plain, _, offsets = _plain(batch["text"])
        ids, parts, of, texts = [], [], [], []
        for item, a, b in zip(batch["item_id"].to_pylist(), offsets[:-1], offsets[1:]):
            text = plain[a:b].tobytes().strip()
            starts = [*range(0, max(1, len(text) - SEGMENT), SEGMENT_STEP), max(0, len(text) - SEGMENT)] if len(text) > SEGMENT else [0]
            for n, start in enumerate(starts if len(text) >= GRAM else ()):
                ids.append(item)
                parts.append(n)
                of.append(len(starts))
                texts.append(text[start : start + SEGMENT])
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(parts, pa.int32()), pa.array(of, pa.int32()),
                                          pa.array(texts, pa.binary())], names=["item_id", "part", "parts", "segment"])


def _edits_allowed(length: int) -> int:
    """One edit in 16 characters, and no more than leave a q-gram whole."""
    return min(length // CHARS_PER_EDIT, (length - GRAM) // GRAM)


class _Index:
    """The q-grams of some segments, and where they stand in them."""

    def __init__(self, segments: list[bytes]) -> None:
        self.lengths = np.array([len(s) for s in segments])
        self.edits = np.array([_edits_allowed(n) for n in self.lengths])
        self.needed = self.lengths - GRAM + 1 - self.edits * GRAM
        self.letters = np.zeros((len(segments), SEGMENT), np.uint8)
        grams, owners, places = [], [], []
        for i, s in enumerate(segments):
            own = np.frombuffer(s, np.uint8)
            self.letters[i, : len(own)] = own
            grams.append(windows(_BYTE_VALUES[own], GRAM))
            owners.append(np.full(len(grams[-1]), i))
            places.append(np.arange(len(grams[-1])))
        flat = np.concatenate(grams)
        order = np.argsort(flat, kind="stable")
        self.grams, self.first, self.times = np.unique(flat[order], return_index=True, return_counts=True)
        self.owner, self.place = np.concatenate(owners)[order], np.concatenate(places)[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def bands(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segments and bands that share enough q-grams; a band starts at its number times STEP, less SEGMENT."""
        found = windows(_BYTE_VALUES[text], GRAM)
        at = np.flatnonzero(self.maybe[found >> np.uint64(64 - _FILTER_BITS)])
        k = np.minimum(np.searchsorted(self.grams, found[at]), len(self.grams) - 1)
        at, k = at[self.grams[k] == found[at]], k[self.grams[k] == found[at]]
        times = self.times[k]
        entry = np.repeat(self.first[k] - np.cumsum(times) + times, times) + np.arange(times.sum())
        band = (np.repeat(at, times) - self.place[entry] + SEGMENT) // STEP
        span = len(text) // STEP + SEGMENT
        key = self.owner[entry] * span + band
        keys, counts = np.unique(np.concatenate([key, key - 1]), return_counts=True)
        keys = keys[counts >= self.needed[keys // span]]
        return keys // span, keys % span

    def align(self, text: np.ndarray, segment: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fewest edits of each segment against the text in its band, and where that starts and ends."""
        # Row i holds, for each diagonal of the band, edits * _FAR + first diagonal after i letters of the segment.
        width = 2 * STEP + 2 * (SEGMENT // CHARS_PER_EDIT)
        base = band * STEP - SEGMENT - SEGMENT // CHARS_PER_EDIT
        diagonals = np.arange(width)
        ramp = diagonals * _FAR
        row = np.broadcast_to(diagonals, (len(segment), width)).astype(np.int64)
        best, end = np.full(len(segment), 1 << 40), np.zeros(len(segment), np.int64)
        for i in range(int(self.lengths[segment].max(initial=0))):
            at = base[:, None] + diagonals + i
            letters = np.where((at >= 0) & (at < len(text)), text[np.clip(at, 0, len(text) - 1)], 0)
            row_next = row + _FAR * (letters != self.letters[segment, i][:, None])
            row_next[:, :-1] = np.minimum(row_next[:, :-1], row[:, 1:] + _FAR)
            row = np.minimum.accumulate(row_next - ramp, axis=1) + ramp
            done = self.lengths[segment] == i + 1
            if done.any():
                last = row[done].argmin(axis=1)
                best[done], end[done] = row[done].min(axis=1), base[done] + last + i + 1
        return best // _FAR, base + best % _FAR, end


    def find(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Places of segments in texts: ``doc`` and ``segment`` by their index, ``begin`` and ``end`` in characters, and ``edits``."""
        data, plain, places, offsets = _plain(texts)
        shift = _GAP * np.arange(1, len(offsets))
        text = np.zeros(len(plain) + _GAP * len(offsets), np.uint8)
        text[np.arange(len(plain)) + np.repeat(shift, np.diff(offsets))] = plain
        segment, band = self.bands(text)
        edits, start, end = self.align(text, segment, band)
        good = edits <= self.edits[segment]
        segment, edits, start, end = segment[good], edits[good], start[good], end[good]
        doc = np.searchsorted(offsets[:-1] + shift, end - 1, "right") - 1
        start, end = np.maximum(start - shift[doc], offsets[doc]), np.minimum(end - shift[doc], offsets[doc + 1])
        chars = [[np.count_nonzero(data[a:b] & 0xC0 != 0x80) for b in (places[c], places[d - 1] + 1)]
                 for a, c, d in zip(text_bytes(texts)[1][doc], start, end)]
        begin, end = np.array(chars, np.int64).reshape(-1, 2).T
        return {"doc": doc, "segment": segment, "begin": begin, "end": end, "edits": edits}


def _matches(rows: list[Row]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    items, parts, of = (pa.array([r[c] for r in rows], t) for c, t in (("item_id", pa.int64()), ("part", pa.int32()), ("parts", pa.int32())))
    segments = [bytes(r["segment"]) for r in rows]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(segments)
        for batch in blocks(batches, size=SMALL_BLOCK_BYTES):
            found = {k: pa.array(v) for k, v in index.find(batch["text"]).items()}
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(found["doc"]) for c in ("id", "doc_id")), *(c.take(found["segment"]) for c in (items, parts, of)),
                 *(found[c] for c in ("begin", "end", "edits"))],
                names=["id", "doc_id", "item_id", "part", "parts", "begin", "end", "edits"])

    return find


def _clean(rows: list[Row]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    segments = [bytes(r["segment"]) for r in rows]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(segments)
        for batch in blocks(batches, size=SMALL_BLOCK_BYTES):
            clean = np.ones(batch.num_rows, bool)
            clean[index.find(batch["text"])["doc"]] = False
            yield batch.filter(pa.array(clean))

    return keep


_MATCH = "id long, doc_id long, item_id long, part int, parts int, begin long, end long, edits long"


def _passes(benchmark: DataFrame) -> Iterator[list[Row]]:
    """The benchmark's segments in parts of bounded size."""
    segments = stored(benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
                      .mapInArrow(_segments, "item_id long, part int, parts int, segment binary").distinct(), "segments")
    passes = math.ceil(segments.count() / SEGMENTS_AT_ONCE)
    for n in range(passes):
        if rows := segments.filter(F.pmod(F.xxhash64("item_id", "part"), F.lit(passes)) == n).collect():
            yield rows


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items (``item_id, text``) found in documents, one row for each document and item.

    ``coverage`` is the share of the item's segments found, ``begin`` and ``end`` enclose them in
    characters of the document, ``edits`` is the largest number of edits in a segment.
    """
    found = docs.sparkSession.createDataFrame([], _MATCH)
    for rows in _passes(benchmark):
        found = found.union(identified(docs).mapInArrow(_matches(rows), _MATCH))
    return (found.groupBy("id", "doc_id", "item_id")
            .agg((F.count_distinct("part") / F.max("parts")).alias("coverage"), F.min("begin").alias("begin"),
                 F.max("end").alias("end"), F.max("edits").alias("edits")))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no passage of the benchmark."""
    for rows in _passes(benchmark):
        docs = docs.mapInArrow(_clean(rows), docs.schema)
    return docs


def corpus_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Passages of ``benchmark`` that stand in ``documents``."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("id")
