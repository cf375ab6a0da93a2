"""Mixing sources to target weights by repeating documents at random.

Every document is repeated a Poisson-distributed number of times whose mean is its source's
repetition rate: the share of text the source should have over the share it has.  The number comes
from inverting the distribution at a hash of the document and a seed, so a rerun gives the same mix.

Sizes are counted in characters, plus one for the end of each document, so that empty documents
count.  A null source is a source of its own.  A source without a target weight gets weight 0 and
leaves no documents; weights of sources that have no documents are left out.  Repeated rows draw the same number.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.documents import identity
from tidewater.sources.tables import read_table

#: Rates above this are drawn as a sum of several variates, whose tables of probabilities stay short.
LARGEST_STEP = 16.0
#: Largest number that one variate can reach; beyond it lies less than 2**-60 of the probability.
_TOP = 80
#: Sources whose rates are sent to every executor; more are joined by a shuffle with split keys.
BROADCAST_SOURCES = 100_000
#: Parts that a source is split into for that shuffle.
SALTS = 64


def _size(text: str) -> Column:
    return F.coalesce(F.length(text), F.lit(0)).cast("double") + 1


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.7) -> DataFrame:
    """``mix_source, rate``: how often a document of each source should be repeated on average.

    Without ``weights`` a source's weight is its size to the power ``exponent``, which lifts small
    sources.  The mix has about as much text as ``docs``.
    """
    sizes = docs.groupBy(F.col("source").alias("mix_source")).agg(F.sum(_size("text")).alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(exponent))
    else:
        entries = [F.lit(x) for kv in weights.items() for x in (kv[0], float(kv[1]))]
        weight = F.coalesce(F.create_map(*entries)[F.col("mix_source")], F.lit(0.0)) if entries else F.lit(0.0)
    everywhere = Window.partitionBy(F.lit(0))  # one row for each source
    total, all_weights = F.sum("size").over(everywhere), F.sum("weight").over(everywhere)
    return (sizes.withColumn("weight", weight)
            .select("mix_source", F.when(all_weights > 0, F.col("weight") / all_weights * total / F.col("size")).otherwise(0.0).alias("rate")))


def poisson_tables(rates: DataFrame) -> DataFrame:
    """Adds ``steps``, the number of variates to sum, and ``cdf``, the distribution of one variate."""
    steps = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_STEP)).cast("int")
    start = F.struct(F.exp(-F.col("step")).alias("p"), F.array(F.exp(-F.col("step"))).alias("cdf"))

    def extend(acc: Column, k: Column) -> Column:
        p = acc["p"] * F.col("step") / k
        return F.struct(p.alias("p"), F.concat(acc["cdf"], F.array(F.element_at(acc["cdf"], -1) + p)).alias("cdf"))

    return (rates.withColumn("steps", steps).withColumn("step", F.col("rate") / F.col("steps"))
            .withColumn("cdf", F.aggregate(F.sequence(F.lit(1), F.lit(_TOP)), start, extend)["cdf"]).drop("step"))


def _repeats(seed: int, *identity: str) -> Column:
    """Poisson variate of a document: at each step, how many cumulative probabilities its hash reaches."""
    def draw(step: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), step, *identity), 11)) * F.lit(math.ldexp(1, -53))
        return F.size(F.filter("cdf", lambda c: uniform >= c))

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.col("steps")), draw), F.lit(0), lambda a, b: a + b)


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.7, seed: int = 17,
                copy: str | None = "copy") -> DataFrame:
    """The documents, each repeated to meet the weights, in random order, with the number of the copy from 1.

    ``copy`` names the column with that number, which replaces one of ``docs`` so called; None leaves it out.
    """
    tables = poisson_tables(source_rates(docs, weights, exponent))
    # The input's columns travel in one struct, so that their names can't clash with those used here.
    rows = docs.select(F.struct("*").alias("row"), "source", identity().alias("id"))
    match = F.col("source").eqNullSafe(F.col("mix_source"))
    if tables.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        tables = F.broadcast(tables)
    else:
        rows = rows.withColumn("salt", F.pmod("id", F.lit(SALTS)))
        tables = tables.withColumn("mix_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        match &= F.col("salt") == F.col("mix_salt")
    drawn = (rows.join(tables, match).select("row", "id", _repeats(seed, "id").alias("repeats")).filter("repeats > 0")
             .select("row", "id", F.explode(F.sequence(F.lit(1), F.col("repeats"))).alias("copy")))
    own = [F.col("row")[c].alias(c) for c in docs.columns if c != copy]
    return drawn.orderBy(F.xxhash64(F.lit(seed + 1), "id", "copy")).select(*own, *([F.col("copy").alias(copy)] if copy else []))


def corpus_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` repeated so that small sources gain weight (size to the power 0.7)."""
    return mix_sources(read_table(spark, root, "documents"))
