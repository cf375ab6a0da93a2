"""Nearest vectors by inner product, exactly, from a block matrix join.

Vectors are packed into blocks, and each block of queries meets each block of candidates once.  A
tile of their products is computed on vectors rounded to 8-bit integers.  The rounding error of each
product has a bound, so a tile shows which candidates may be among the nearest; only these are
computed again in double precision, and heaps merge the results of all tiles.

Vectors take part if their id is not null and they are not null, zero or empty and hold only finite
numbers.  Vectors of different lengths are not compared.  Repeated rows count once.  Ties go to the
smaller id.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.documents import stored
from tidewater.sources.tables import read_table

QUERIES_IN_BLOCK = 1024
CANDIDATES_IN_BLOCK = 4096
#: Queries handled at once within a tile, which bounds a task's memory.
_ROWS = 128
#: Largest number of query blocks whose nearest a task remembers before it passes them on.
_REMEMBERED = 32


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows that take part, in double precision."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
            .filter(finite & F.exists("vector", lambda x: x != 0)))


def _blocks(vectors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Rows ``length, block, vectors`` of about ``size`` vectors each, and their number."""
    n = max(1, math.ceil(vectors.count() / size))
    out = stored(vectors.groupBy(F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias("block"))
                 .agg(F.collect_list(F.struct("vec_id", "vector")).alias("vectors")), name)
    return out, n


class _Rounded:
    """Vectors with their 8-bit forms, and what bounds the error of products of these."""

    def __init__(self, block: pa.Scalar) -> None:
        rows = block.values
        self.ids, first = np.unique(rows.field("vec_id").to_numpy(), return_index=True)
        self.exact = rows.field("vector").flatten().to_numpy().reshape(len(rows), -1)[first]
        self.scale = np.abs(self.exact).max(axis=1) / 127
        self.small = np.rint(self.exact / self.scale[:, None])
        near = self.small * self.scale[:, None]
        self.error = np.linalg.norm(self.exact - near, axis=1) * (1 + 1e-9)
        self.length, self.near_length = np.linalg.norm(self.exact, axis=1), np.linalg.norm(near, axis=1)
        # Sums of products of 8-bit integers stay exact in single precision up to 2**24.
        self.small = self.small.astype(np.float32 if self.exact.shape[1] * 127 * 127 < 1 << 24 else np.float64)


def _survivors(q: _Rounded, c: _Rounded, k: int, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that may be among the k nearest, given the score each query has already k times."""
    for a in range(0, len(q.ids), _ROWS):
        rows = slice(a, a + _ROWS)
        product = (q.small[rows] @ c.small.T) * q.scale[rows, None] * c.scale
        bound = q.error[rows, None] * c.length + q.near_length[rows, None] * c.error
        bound += 1e-12 * q.length[rows, None] * c.length
        own = q.ids[rows, None] == c.ids
        low = np.where(own, -np.inf, product - bound)
        needed = least[rows]
        if low.shape[1] > k:
            needed = np.maximum(needed, np.partition(low, -k, axis=1)[:, -k])
        i, j = np.nonzero((product + bound >= needed[:, None]) & ~own)
        yield i + a, j


def _tiles(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], tuple[np.ndarray, list[list[tuple[float, int]]]]] = {}

        def release() -> Iterator[pa.RecordBatch]:
            for ids, heaps in found.values():
                rows = [(q, -v, s) for q, heap in zip(ids.tolist(), heaps) for s, v in heap]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["query_id", "vec_id", "score"])
            found.clear()

        for batch in batches:
            for row in range(batch.num_rows):
                name = (batch["length"][row].as_py(), batch["q_block"][row].as_py())
                if name not in found and len(found) >= _REMEMBERED:
                    yield from release()
                q, c = _Rounded(batch["queries"][row]), _Rounded(batch["candidates"][row])
                heaps = found.setdefault(name, (q.ids, [[] for _ in q.ids]))[1]
                least = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
                for i, j in _survivors(q, c, k, least):
                    scores = np.empty(len(i))
                    for a in range(0, len(i), 1 << 16):
                        part = slice(a, a + (1 << 16))
                        scores[part] = np.einsum("ij,ij->i", q.exact[i[part]], c.exact[j[part]])
                    for n, s, v in zip(i.tolist(), scores.tolist(), c.ids[j].tolist()):
                        heap = heaps[n]
                        if len(heap) < k:
                            heapq.heappush(heap, (s, -v))
                        elif (s, -v) > heap[0]:
                            heapq.heapreplace(heap, (s, -v))
        yield from release()

    return nearest


def _merged(k: int) -> Callable[[pa.Table], pa.Table]:
    def merge(table: pa.Table) -> pa.Table:
        best = heapq.nsmallest(k, zip((-s for s in table["score"].to_pylist()), table["vec_id"].to_pylist()))
        n = len(best)
        return pa.table({"query_id": table["query_id"].slice(0, 1).take(pa.array([0] * n)), "rank": pa.array(range(1, n + 1), pa.int32()),
                         "vec_id": [v for _, v in best], "score": [-s for s, _ in best]})

    return merge


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k vectors (``vec_id, embedding``) with the largest inner product with each query, without the query's own id."""
    q, n_q = _blocks(usable(queries), QUERIES_IN_BLOCK, "queries")
    c, n_c = _blocks(usable(vectors), CANDIDATES_IN_BLOCK, "vectors")
    # Blocks are joined in squares of `side` by `side`, so that each is sent to few tasks but all cores have work.
    side = min(64, max(1, math.isqrt(n_q * n_c // (4 * vectors.sparkSession.sparkContext.defaultParallelism))))
    rows, columns = math.ceil(n_q / side), math.ceil(n_c / side)

    def split(block: str, parts: int) -> F.Column:
        return F.pmod(F.col(block), F.lit(parts))

    q = q.select("length", F.col("block").alias("q_block"), F.col("vectors").alias("queries"), split("block", rows).alias("row"),
                 F.explode(F.sequence(F.lit(0).cast("long"), F.lit(columns - 1).cast("long"))).alias("column"))
    c = c.select("length", F.col("vectors").alias("candidates"), split("block", columns).alias("column"),
                 F.explode(F.sequence(F.lit(0).cast("long"), F.lit(rows - 1).cast("long"))).alias("row"))
    return (q.join(c, ["length", "row", "column"]).select("length", "q_block", "queries", "candidates")
            .mapInArrow(_tiles(k), "query_id long, vec_id long, score double")
            .groupBy("query_id").applyInArrow(_merged(k), "query_id long, rank int, vec_id long, score double"))


def corpus_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every twentieth of them."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))
