"""Density heatmaps on the fixed grid and on the uniform 0.1-degree world grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.geo import with_uniform_cell
from tidewater.functions.time import tumble
from tidewater.operators.boxes import first_box, with_aggregates
from tidewater.schema import HEATMAP_WINDOW

# Running counts are split into (cell, time bucket) partitions of this width.
RUNNING_BUCKET_SECONDS = 600


def assign_fixed_cell(reports: DataFrame, grid: DataFrame) -> DataFrame:
    """Reports with ``cell_id``: the smallest id whose closed bounds contain (lat, lon).

    Reports in no cell (and NaN positions) are dropped.  Each report is
    tested only against the few cells sharing its coarse cell
    (:func:`tidewater.operators.boxes.first_box`).
    """
    return first_box(reports, grid, "cell_id").filter(F.col("cell_id").isNotNull())


def heatmap_fixed(cells: DataFrame, grid: DataFrame) -> DataFrame:
    """``cell_id, n`` for every grid cell, 0 for cells without reports."""
    counts = cells.groupBy("cell_id").agg(F.count(F.lit(1)).alias("n"))
    return (with_aggregates(grid.select("cell_id"), counts, "cell_id")
            .select("cell_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def heatmap_map(cells: DataFrame) -> DataFrame:
    """One row: ``counts`` MAP<cell_id, n> of cells holding reports."""
    counts = cells.groupBy("cell_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("cell_id", "n"))))
                      .alias("counts"))


def running_count(cells: DataFrame, key: str = "cell_id", t: str = "t", tie: str = "report_id",
                  bucket_seconds: int = RUNNING_BUCKET_SECONDS) -> DataFrame:
    """Rows with ``running``: rows of the same ``key`` with (t, tie) up to their own.

    A cell holds a large share of all reports, so the count is not one window
    over the whole cell.  Rows are split into time buckets: a window inside
    each (cell, bucket) counts locally, and a prefix sum over the small
    per-bucket totals gives every bucket its offset.
    """
    b = F.floor(F.unix_seconds(F.col(t)) / F.lit(bucket_seconds)).cast("long")
    d = cells.withColumn("_b", b)
    local = F.count(F.lit(1)).over(
        Window.partitionBy(key, "_b").orderBy(t, tie).rowsBetween(Window.unboundedPreceding, 0))
    d = d.withColumn("_local", local)
    # The largest local count of a bucket is its total; the windowed rows are
    # already partitioned by (cell, bucket), so no second scan or shuffle.
    totals = d.groupBy(key, "_b").agg(F.max("_local").alias("_n"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.partitionBy(key).orderBy("_b")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(key, "_b", "_offset")
    return (d.join(offsets, [key, "_b"], "left")
            .withColumn("running", (F.col("_local") + F.col("_offset")).cast("bigint"))
            .drop("_b", "_local", "_offset"))


def heatmap_uniform_window(reports: DataFrame, duration: str = HEATMAP_WINDOW) -> DataFrame:
    """``window_start, window_end, x, y, density`` per uniform cell and window."""
    c = with_uniform_cell(reports)
    return (c.groupBy(tumble(duration).alias("w"), "x", "y")
            .agg(F.count(F.lit(1)).alias("density"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "x", "y", "density"))


def heatmap_in_areas(matched: DataFrame) -> DataFrame:
    """``area_id, x, y, points, vessels`` from reports matched to watch areas."""
    c = with_uniform_cell(matched)
    return c.groupBy("area_id", "x", "y").agg(F.count(F.lit(1)).alias("points"),
                                              F.count_distinct("mmsi").alias("vessels"))
