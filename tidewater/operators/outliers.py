"""Outliers against history: unusual speeds per vessel, rarely visited cells.

History statistics are small (one row per vessel, one row per visited cell
of a bounded world grid) and are joined to the reports by key; with adaptive
execution Spark broadcasts them once their measured size is known to be
small, and otherwise splits the busiest vessel's partition (skew join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.geo import with_uniform_cell
from tidewater.schema import RARE_CELL_VISITS, SPEED_Z_LIMIT
from tidewater.sources.tables import history_rows


def speed_history_stats(history: DataFrame) -> DataFrame:
    """``mmsi, n, mean_speed, sd_speed`` (sample sd, null when n < 2)."""
    h = history_rows(history, "speed")
    return h.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("speed").alias("mean_speed"),
        F.stddev_samp("speed").alias("sd_speed"),
    ).withColumn("sd_speed", F.when(F.col("n") >= 2, F.col("sd_speed")))


def usable_speed_stats(stats: DataFrame) -> DataFrame:
    """Statistics usable for a z-score: at least two rows and a positive sd."""
    return stats.filter((F.col("n") >= 2) & (F.col("sd_speed") > 0)).select("mmsi", "mean_speed", "sd_speed")


def speed_outliers(reports: DataFrame, stats: DataFrame, limit: float = SPEED_Z_LIMIT,
                   key: str = "report_id") -> DataFrame:
    """``report_id, mmsi, speed, z`` for reports with ``|z| > limit``.

    Works on a stream as well: ``stats`` is a static table and the join is a
    stream-static join.
    """
    r = reports.filter(~F.isnan("speed")).select(key, "mmsi", "speed")
    z = (F.col("speed") - F.col("mean_speed")) / F.col("sd_speed")
    return (r.join(usable_speed_stats(stats), "mmsi")
            .withColumn("z", z)
            .filter(F.abs("z") > F.lit(limit))
            .select(key, "mmsi", "speed", "z"))


def common_cells(history: DataFrame) -> DataFrame:
    """``x, y, visits, vessels`` per uniform cell of the history."""
    h = with_uniform_cell(history_rows(history, "lon", "lat"))
    return h.groupBy("x", "y").agg(F.count(F.lit(1)).alias("visits"),
                                   F.count_distinct("mmsi").alias("vessels"))


def path_outliers(reports: DataFrame, visits: DataFrame, k: int = RARE_CELL_VISITS,
                  key: str = "report_id") -> DataFrame:
    """``report_id, mmsi, x, y, visits`` for reports in cells visited fewer than ``k`` times.

    Cells missing from ``visits`` count 0.  The visit table is bounded by the
    world grid, so the left join is broadcast or skew-split by adaptive
    execution.
    """
    r = with_uniform_cell(reports).select(key, "mmsi", "x", "y")
    v = visits.select("x", "y", "visits")
    return (r.join(v, ["x", "y"], "left")
            .withColumn("visits", F.coalesce("visits", F.lit(0)).cast("bigint"))
            .filter(F.col("visits") < F.lit(k))
            .select(key, "mmsi", "x", "y", "visits"))
