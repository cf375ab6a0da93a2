"""Drawing documents that resemble a target collection, by importance weights and exact selection.

Features are all runs of one to three words, hashed into a fixed number of buckets.  A bucket's gain
is the log ratio of its shares in the target texts and in the corpus; a document's weight is the sum
of its features' gains, looked up in an array.  Each weight gets Gumbel noise seeded by the
document's id, so that the highest scores are a draw without replacement in proportion to
exp(weight / 1000), and the same documents are drawn every time.

The lowest score that is still drawn comes from a weighted median of medians: each partition gives
the median of its remaining keys, and the median of those, weighted by the partitions' remaining
keys, has at least a quarter of all remaining keys on either side.  One side goes in every round.
Only the documents drawn are sorted.

Null text has no features.  Every row counts, repeated ones too; a document without an id is known
by its text.  Empty tables give empty results, and an empty target leaves the draw to the
corpus's rare features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.documents import identified, stored
from tidewater.llm.words import ALPHANUMERIC, LOWER, blocks
from tidewater.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 3
#: Documents with fewer words aren't drawn.
LEAST_WORDS = 20
#: So few remaining keys are sorted at once instead of halved again.
FEW_KEYS = 1_000
_PIECE_BYTES = 1 << 20
_SPACED = bytes(np.where(ALPHANUMERIC[LOWER], LOWER, 32).astype(np.uint8))


def _buckets(text: str) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and buckets of the features of each piece of a text; pieces bound the memory."""
    data = text.encode().translate(_SPACED)
    start, before = 0, []
    while start < len(data):
        stop = data.find(b" ", start + _PIECE_BYTES)
        stop = len(data) if stop < 0 else stop
        new = data[start:stop].split()
        words = before + new
        spaced = [b" " + w for w in words]
        # A checksum goes on from that of the run without its last word.
        runs = [list(map(crc32, words))]
        for n in range(1, LONGEST_RUN):
            runs.append(list(map(crc32, spaced[n:], runs[-1])))
        ending_here = [r[max(0, len(before) - n):] for n, r in enumerate(runs)]
        yield len(new), np.fromiter(chain(*ending_here), np.uint32, sum(map(len, ending_here))) % BUCKETS
        start, before = stop, words[1 - LONGEST_RUN:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in blocks(batches):
        for text in batch["text"].to_pylist():
            for _, found in _buckets(text):
                total += np.bincount(found, minlength=BUCKETS)
    full = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], names=["bucket", "n"])


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all documents fall into each bucket."""
    rows = (docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(_count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    out = np.zeros(BUCKETS, np.int64)
    for r in rows:
        out[r.bucket] = r.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    ratio = (target + 1.0) * (corpus.sum() + float(BUCKETS)) / ((corpus + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh(gain: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sums = np.zeros((3, batch.num_rows), np.int64)
            for i, text in enumerate(batch["text"].to_pylist()):
                for n_words, found in _buckets(text):
                    sums[:, i] += n_words, len(found), gain[found].sum()
            yield pa.RecordBatch.from_arrays([batch["id"], batch["doc_id"], *map(pa.array, sums)],
                                             names=["id", "doc_id", "n_words", "n_features", "weight"])

    return weigh


def _noise(seed: int) -> Column:
    """Gumbel noise times a thousand, from a hash of the seed and the document's id."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def _median(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [(b["cost"].to_numpy(), b["id"].to_numpy()) for b in batches if b.num_rows]
    if parts:
        cost, ids = (np.concatenate(p) for p in zip(*parts))
        middle = np.lexsort((ids, cost))[(len(ids) - 1) // 2]
        yield pa.RecordBatch.from_pydict({"cost": cost[middle : middle + 1], "id": ids[middle : middle + 1], "n": [len(ids)]})


def nth_key(keys: DataFrame, n: int) -> tuple[int, int]:
    """The n-th smallest (from 1) of all ``cost, id``, none of them null."""
    left = written = keys.count()
    if not 1 <= n <= left:
        raise ValueError(f"there is no key {n} among {left}")
    while left > FEW_KEYS:
        medians = sorted(tuple(r) for r in keys.mapInArrow(_median, "cost long, id long, n long").collect())
        reached = np.cumsum([m[2] for m in medians])
        cost, at = medians[int(np.searchsorted(reached, (reached[-1] + 1) // 2))][:2]
        below = (F.col("cost") < cost) | ((F.col("cost") == cost) & (F.col("id") < at))
        same = (F.col("cost") == cost) & (F.col("id") == at)
        lower, equal = keys.agg(F.count_if(below), F.count_if(same)).first()
        if lower < n <= lower + equal:
            return cost, at
        keys, left = (keys.filter(below), lower) if n <= lower else (keys.filter(~below & ~same), left - lower - equal)
        n -= 0 if n <= lower else lower + equal
        if 4 * left <= written:  # so that all rounds together read the keys only a few times
            keys, written = stored(keys, "keys"), left
    return tuple(sorted(tuple(r) for r in keys.collect())[n - 1])


def _ranked(rows: DataFrame) -> DataFrame:
    """The rows with their ``rank`` by ``cost, id``: sorted by ranges, then counted on from the ranges before."""
    placed = stored(rows.orderBy("cost", "id").withColumn("place", F.monotonically_increasing_id()), "drawn")
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = sorted(tuple(r) for r in placed.groupBy(part.alias("part")).count().collect())
    before = np.append(0, np.cumsum([n for _, n in sizes])).tolist()
    bases = rows.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(sizes, before)], "part int, base long")
    return (placed.withColumn("part", part.cast("int")).join(F.broadcast(bases), "part")
            .withColumn("rank", F.col("base") + row + 1).drop("part", "base", "place"))


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; ``rank`` is null unless it is drawn.

    ``percent`` of the documents with at least ``LEAST_WORDS`` words are drawn, highest scores first
    and equal scores by document id.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    scored = (identified(docs).mapInArrow(_weigh(gain), "id long, doc_id long, n_words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + _noise(seed)).withColumn("cost", -F.col("score")))
    scored = stored(scored, "scored")
    able = scored.filter(F.col("n_words") >= LEAST_WORDS)
    n = able.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not n:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    cost, at = nth_key(able.select("cost", "id"), n)
    drawn = (F.col("n_words") >= LEAST_WORDS) & ((F.col("cost") < cost) | ((F.col("cost") == cost) & (F.col("id") <= at)))
    # Repeated rows can share the last key; those beyond the number to draw stay undrawn.
    winners = _ranked(scored.filter(drawn)).select(*columns, F.when(F.col("rank") <= n, F.col("rank")).alias("rank"))
    return winners.union(scored.filter(~drawn).select(*columns, F.lit(None).cast("long")))


def corpus_target_sample(spark: SparkSession, root: str) -> DataFrame:
    """Draw the 5 % of ``documents`` that are most like the texts of ``benchmark``."""
    return draw_like(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
