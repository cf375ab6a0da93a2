"""Previous / next row of a time-ordered sequence, without one task per key.

``lag`` and ``lead`` over ``partitionBy(key)`` send every row of a key to one
task.  Reports of the shared default vessel id make up a large share of the
table, so that plan would leave one task with a large slice of all data.

Here the sequence of each key is split into time buckets.  ``lag`` / ``lead``
run over ``(key, bucket)`` partitions, and the rows at bucket edges take their
neighbour from a small per-bucket summary (first and last row of every
bucket, ordered by bucket per key).  The summary has one row per key and
bucket, so even the busiest key contributes only as many rows as it has
buckets.  The result is exactly that of an unsplit ``lag`` / ``lead``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the time buckets a key's sequence is split into.
SEQUENCE_BUCKET_SECONDS = 600


def with_neighbours(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                    t: str = "t", tie: str = "report_id",
                    prev: bool = True, next: bool = True,
                    bucket_seconds: int = SEQUENCE_BUCKET_SECONDS) -> DataFrame:
    """Add ``prev_<c>`` / ``next_<c>`` for ``t``, ``tie`` and each of ``cols``.

    Rows of a key are ordered by ``(t, tie)``; ``tie`` must be unique.  The
    first row has null ``prev_*``, the last null ``next_*``.
    """
    keys = list(keys)
    carried = [t, tie] + [c for c in cols if c not in (t, tie)]
    d = df.withColumn("_b", F.floor(F.unix_seconds(F.col(t)) / F.lit(bucket_seconds)).cast("long"))

    w = Window.partitionBy(*keys, "_b").orderBy(t, tie)
    extra = []
    if prev:
        extra += [F.lag(c).over(w).alias(f"_lp_{c}") for c in carried]
    if next:
        extra += [F.lead(c).over(w).alias(f"_ln_{c}") for c in carried]
    # Edge flags: a row with no in-bucket predecessor opens its bucket, one
    # with no successor closes it.
    extra += [F.lag(tie).over(w).isNull().alias("_opens"), F.lead(tie).over(w).isNull().alias("_closes")]
    d1 = d.select("*", *extra)

    # Bucket edges come from the windowed rows themselves: the first row of a
    # bucket has no in-bucket predecessor, the last no successor.  The rows are
    # already partitioned by (key, bucket), so this summary needs no shuffle
    # and the input is scanned once.
    edge = F.struct(*[F.col(c) for c in carried])
    edge_rows = d1.filter(F.col("_opens") | F.col("_closes"))
    aggs = []
    if prev:
        aggs.append(F.max(F.when(F.col("_closes"), edge)).alias("_last"))
    if next:
        aggs.append(F.min(F.when(F.col("_opens"), edge)).alias("_first"))
    summary = edge_rows.groupBy(*keys, "_b").agg(*aggs)
    wk = Window.partitionBy(*keys).orderBy("_b")
    links = []
    if prev:
        links.append(F.lag("_last").over(wk).alias("_prev_edge"))
    if next:
        links.append(F.lead("_first").over(wk).alias("_next_edge"))
    summary = summary.select(*keys, "_b", *links)

    out = d1.join(summary, [*keys, "_b"], "left")
    final = []
    for c in carried:
        if prev:
            final.append(F.when(F.col("_opens"), F.col("_prev_edge")[c])
                         .otherwise(F.col(f"_lp_{c}")).alias(f"prev_{c}"))
        if next:
            final.append(F.when(F.col("_closes"), F.col("_next_edge")[c])
                         .otherwise(F.col(f"_ln_{c}")).alias(f"next_{c}"))
    return out.select(*df.columns, *final)


def with_last(df: DataFrame, keys: Sequence[str], seen: str, cols: Sequence[str], t: str = "t", tie: str = "report_id",
              bucket_seconds: int = SEQUENCE_BUCKET_SECONDS) -> DataFrame:
    """Add ``last_<c>``: each of ``cols`` at the latest row of the key, up to the row itself, where the column ``seen`` is true.

    Null before there is one.  Each time bucket passes its last such row on, so a key isn't one task.
    """
    keys = list(keys)
    d = df.withColumn("_b", F.floor(F.unix_seconds(F.col(t)) / F.lit(bucket_seconds)).cast("long"))
    hit = F.when(F.col(seen), F.struct(F.col(t).alias("_t"), F.col(tie).alias("_tie"), *(F.col(c).alias(f"last_{c}") for c in cols)))
    so_far = Window.partitionBy(*keys, "_b").orderBy(t, tie).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = d.groupBy(*keys, "_b").agg(F.max(hit).alias("_hit")).select(*keys, "_b", F.last("_hit", ignorenulls=True).over(before).alias("_before"))
    out = d.withColumn("_own", F.last(hit, ignorenulls=True).over(so_far)).join(buckets, [*keys, "_b"])
    return out.select(*df.columns, *(F.coalesce(F.col("_own")[f"last_{c}"], F.col("_before")[f"last_{c}"]).alias(f"last_{c}") for c in cols))
