"""Counts of reports and vessels in a space-time box per event-time window.

The box test is a column, and the count is ``count_if`` over every report of
the window, so windows whose reports all fall outside still give a row with
0 (the box test is not pushed in front of the aggregate for that reason).
Where only inside reports matter, the box test is a filter and reaches the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import slide as slide_window
from tidewater.functions.time import tumble
from tidewater.operators.project import project_point
from tidewater.schema import SHORT_WINDOW, SLIDE_STEP, StBox


def _window_cols():
    return [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")]


def count_in_box(reports: DataFrame, box: StBox, duration: str = SHORT_WINDOW,
                 slide: str | None = None) -> DataFrame:
    """``window_start, window_end, n``: reports inside ``box`` per window, 0 if none."""
    w = slide_window(duration, slide) if slide else tumble(duration)
    return (project_point(reports).groupBy(w.alias("w"))
            .agg(F.count_if(box.contains()).alias("n"))
            .select(*_window_cols(), "n"))


def count_outside_box(reports: DataFrame, box: StBox, duration: str = SHORT_WINDOW,
                      slide: str | None = SLIDE_STEP) -> DataFrame:
    """``window_start, window_end, n``: reports not inside ``box`` (NaN counts as outside)."""
    w = slide_window(duration, slide) if slide else tumble(duration)
    return (project_point(reports).groupBy(w.alias("w"))
            .agg(F.count_if(~box.contains()).alias("n"))
            .select(*_window_cols(), "n"))


def distinct_vessels_in_box(reports: DataFrame, box: StBox) -> DataFrame:
    """One row: ``vessels`` (distinct mmsi) and ``points`` inside ``box``; 0 and 0 if none."""
    inside = reports.filter(box.contains())
    return inside.agg(F.count_distinct("mmsi").alias("vessels"), F.count(F.lit(1)).alias("points"))


def distinct_vessels_window(reports: DataFrame, box: StBox, duration: str = SHORT_WINDOW) -> DataFrame:
    """``window_start, window_end, vessels`` for windows with a report inside ``box``."""
    inside = reports.filter(box.contains())
    return (inside.groupBy(tumble(duration).alias("w"))
            .agg(F.count_distinct("mmsi").alias("vessels"))
            .select(*_window_cols(), "vessels"))


def distinct_vessels_window_approx(reports: DataFrame, duration: str = "1 hour",
                                   rsd: float = 0.01) -> DataFrame:
    """``window_start, vessels_est``: HyperLogLog++ estimate of distinct mmsi per window.

    ``rsd`` 0.01 keeps nearly all windows within a few percent of the exact
    count while the sketch stays a few kB per window.
    """
    return (reports.groupBy(tumble(duration).alias("w"))
            .agg(F.approx_count_distinct("mmsi", rsd).alias("vessels_est"))
            .select(F.col("w.start").alias("window_start"), F.col("vessels_est").cast("bigint")))
