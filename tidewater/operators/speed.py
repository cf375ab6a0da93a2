"""Speed per vessel: averages overall, per event-time window and latest window, sink merge,
and the daily profile of distance sailed against reported speed.

A NaN speed adds 0 and still counts (4, NaN, 8, 6 averages to 4.5); the
not-available code 102.3 is a plain value.  All aggregates are algebraic, so
Spark combines them map-side before the shuffle and the busiest vessel id
never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.geo import haversine_km
from tidewater.functions.time import tumble
from tidewater.operators.project import project_speed
from tidewater.operators.sequence import with_neighbours
from tidewater.schema import SHORT_WINDOW
from tidewater.sources.tables import known_position

# Kilometres in a nautical mile.
NM_KM = 1.852


def speed_or_zero(c: str = "speed") -> Column:
    """Speed with NaN taken as 0."""
    return F.nanvl(F.col(c), F.lit(0.0))


def avg_speed(reports: DataFrame) -> DataFrame:
    """``mmsi, avg_speed`` over all reports of each vessel."""
    return project_speed(reports).groupBy("mmsi").agg(F.avg(speed_or_zero()).alias("avg_speed"))


def avg_speed_window(reports: DataFrame, duration: str = SHORT_WINDOW,
                     with_count: bool = False) -> DataFrame:
    """``mmsi, window_start, window_end, avg_speed [, n]`` per tumbling event-time window."""
    aggs = [F.avg(speed_or_zero()).alias("avg_speed")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n"))
    return (
        project_speed(reports).groupBy(tumble(duration).alias("w"), "mmsi")
        .agg(*aggs)
        .select("mmsi", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                *[a for a in (["avg_speed"] + (["n"] if with_count else []))])
    )


def latest_window_avg(windows: DataFrame) -> DataFrame:
    """Per vessel, the window with the largest start: ``mmsi, window_start, avg_speed``."""
    latest = windows.groupBy("mmsi").agg(
        F.max_by(F.struct("window_start", "avg_speed"), "window_start").alias("l"))
    return latest.select("mmsi", "l.window_start", "l.avg_speed")


def merge_latest(existing: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge latest window averages into a table ``mmsi BIGINT, speed FLOAT, written_at``.

    Vessels with a new row take it, whatever their old ``written_at``;
    others keep their row.  Merging the same input twice gives the same table.
    """
    new = latest.select(
        F.col("mmsi").cast("bigint").alias("mmsi"),
        F.col("avg_speed").cast("float").alias("speed"),
        F.col("window_start").alias("written_at"),
    )
    kept = existing.select("mmsi", "speed", "written_at").join(new.select("mmsi"), "mmsi", "left_anti")
    return kept.unionByName(new)


def speed_profile(reports: DataFrame, tie: str = "report_id") -> DataFrame:
    """Per vessel and UTC day: distance sailed and the speed it implies, beside the reported speed.

    Columns ``mmsi, day, reports, distance_km, duration_s, implied_speed_kn,
    reported_speed_kn``.  Reports with a NaN position are left out.  Legs join
    consecutive reports of the vessel within the day in ``(t, tie)`` order;
    each leg's great-circle length is rounded to the millimetre and summed as
    an integer, so the total does not depend on the order of summation.
    ``duration_s`` runs from the day's first to its last report;
    ``implied_speed_kn`` (distance in nautical miles per hour) is null when
    it is 0.  ``reported_speed_kn`` averages the non-NaN reported speeds.
    A vessel id shared by many transmitters shows up here as an implausible
    implied speed.
    """
    r = (known_position(reports).select("mmsi", "t", tie, "lon", "lat", "speed")
         .withColumn("day", F.to_date("t")))
    s = with_neighbours(r, ["mmsi", "day"], ["lon", "lat"], tie=tie, next=False)
    leg_mm = F.when(F.col("prev_t").isNotNull(), F.round(
        haversine_km(F.col("prev_lon"), F.col("prev_lat"), F.col("lon"), F.col("lat")) * F.lit(1e6)).cast("long"))
    g = s.groupBy("mmsi", "day").agg(
        F.count(F.lit(1)).alias("reports"),
        F.coalesce(F.sum(leg_mm), F.lit(0)).alias("_mm"),
        ((F.unix_micros(F.max("t")) - F.unix_micros(F.min("t"))) / F.lit(1_000_000)).cast("long")
        .alias("duration_s"),
        F.avg(F.when(~F.isnan("speed"), F.col("speed"))).alias("reported_speed_kn"),
    )
    distance = F.col("_mm").cast("double") / F.lit(1e6)
    return g.select(
        "mmsi", "day", "reports", distance.alias("distance_km"), "duration_s",
        F.when(F.col("duration_s") > 0,
               distance / F.lit(NM_KM) * F.lit(3600.0) / F.col("duration_s").cast("double"))
        .alias("implied_speed_kn"),
        "reported_speed_kn",
    )
