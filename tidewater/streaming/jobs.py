"""Streaming forms of the operators, each a ``DataFrame -> DataFrame`` on a stream.

Windowed aggregates carry a watermark ``delay`` behind the largest event time
read and emit each window once, in append mode, when the watermark passes its
end; later rows for a closed window are dropped and counted by Spark as
``numRowsDroppedByWatermark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.geo import sequence_text, with_uniform_cell
from tidewater.functions.time import tumble, with_event_time
from tidewater.operators import counts, speed
from tidewater.operators.heatmap import assign_fixed_cell
from tidewater.schema import (
    HEATMAP_WATERMARK_DELAY,
    HEATMAP_WINDOW,
    SHORT_WINDOW,
    WATERMARK_DELAY,
    StBox,
)
from tidewater.sources.tables import valid_reports


def tap(decoded: DataFrame, name: str = "tap") -> DataFrame:
    """Pass decoded records through unchanged, publishing per-batch ``records`` and ``bad`` counts.

    The counts are observed metrics named ``name`` in each query progress
    (and in ``StreamingQueryListener`` events); nothing is printed per record.
    """
    return decoded.observe(name, F.count(F.lit(1)).alias("records"), F.count_if(~F.col("ok")).alias("bad"))


def avg_speed_stream(reports: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """``mmsi, window_start, window_end, avg_speed`` per 10-second window."""
    return speed.avg_speed_window(with_event_time(reports, delay))


def reports_in_open_windows(reports: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """``report_id, w`` of the reports that come in time for their 10-second window.

    An aggregate combines late reports of a vessel before Spark counts them as dropped.  Here each
    report reaches the state by itself, so that ``numRowsDroppedByWatermark`` counts reports.
    """
    return (with_event_time(reports, delay).select("report_id", tumble(SHORT_WINDOW).alias("w"))
            .dropDuplicates(["report_id", "w"]))


def count_in_box_stream(reports: DataFrame, box: StBox, slide: str | None = None,
                        delay: str = WATERMARK_DELAY) -> DataFrame:
    """``window_start, window_end, n`` reports inside ``box`` per window (0 if none)."""
    return counts.count_in_box(with_event_time(reports, delay), box, SHORT_WINDOW, slide)


def count_outside_stream(reports: DataFrame, box: StBox, slide: str | None = "5 seconds",
                         delay: str = WATERMARK_DELAY) -> DataFrame:
    """``window_start, window_end, n`` reports not inside ``box`` per window."""
    return counts.count_outside_box(with_event_time(reports, delay), box, SHORT_WINDOW, slide)


def distinct_vessels_stream(reports: DataFrame, box: StBox, delay: str = WATERMARK_DELAY) -> DataFrame:
    """``window_start, window_end, vessels``: exact distinct vessels inside ``box``.

    ``count_distinct`` is not supported on streams; the window state keeps the
    set of vessel ids seen, which is bounded by the fleet, not by the reports.
    """
    inside = with_event_time(reports, delay).filter(box.contains(t=None))
    return (inside.groupBy(tumble(SHORT_WINDOW).alias("w"))
            .agg(F.size(F.collect_set("mmsi")).cast("bigint").alias("vessels"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "vessels"))


def heatmap_uniform_stream(rows: DataFrame, delay: str = HEATMAP_WATERMARK_DELAY,
                           duration: str = HEATMAP_WINDOW) -> DataFrame:
    """``window_start, window_end, x, y, density`` per uniform cell and 5-minute window.

    ``rows`` needs ``t, lon, lat`` (reports or decoded position lines).
    """
    c = with_uniform_cell(rows.withWatermark("t", delay))
    return (c.groupBy(tumble(duration).alias("w"), "x", "y")
            .agg(F.count(F.lit(1)).alias("density"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "x", "y", "density"))


def fixed_cell_counts_stream(reports: DataFrame, grid: DataFrame) -> DataFrame:
    """``cell_id, n``: running count per fixed cell, for ``update`` output mode.

    No watermark: late and repeated reports all count.
    """
    cells = assign_fixed_cell(valid_reports(reports), grid)
    return cells.groupBy("cell_id").agg(F.count(F.lit(1)).alias("n"))


def trajectory_stream(reports: DataFrame, tie: str = "report_id", delay: str = WATERMARK_DELAY,
                      duration: str = SHORT_WINDOW) -> DataFrame:
    """``mmsi, window_start, window_end, n, traj`` per vessel and window."""
    w = with_event_time(reports, delay)
    g = (w.groupBy("mmsi", tumble(duration).alias("w"))
         .agg(F.array_sort(F.collect_list(F.struct("t", tie, "lon", "lat"))).alias("pts")))
    return g.select("mmsi", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    F.size("pts").cast("bigint").alias("n"), sequence_text(F.col("pts")).alias("traj"))
