"""Trajectories: per vessel and window, the time-ordered instants of its reports.

Instants are gathered with ``collect_list`` (partial lists are built map-side
and merged) and ordered with ``array_sort`` on ``(t, report_id, lon, lat)``
structs, so ties in time keep arrival order.  Long windows are gathered by the hour first, so that no
task sorts all reports of a shared vessel id.  The text form is the
temporal-point sequence ``{POINT(lon lat)@time,...}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.geo import sequence_text
from tidewater.functions.time import tumble
from tidewater.operators.sequence import with_neighbours
from tidewater.schema import INSTANT_TIME_FORMAT, SHORT_WINDOW, StBox


def _points(reports: DataFrame, duration: str, tie: str, part: str | None = None) -> DataFrame:
    """``mmsi, w, pts``; with ``part``, a unit of time that divides the window, instants are sorted within each part."""
    pts = F.array_sort(F.collect_list(F.struct("t", tie, "lon", "lat"))).alias("pts")
    if part is None:
        return reports.groupBy("mmsi", tumble(duration).alias("w")).agg(pts)
    parts = reports.groupBy("mmsi", tumble(duration).alias("w"), F.date_trunc(part, "t").alias("p")).agg(pts)
    return parts.groupBy("mmsi", "w").agg(F.flatten(F.array_sort(F.collect_list(F.struct("p", "pts")))["pts"]).alias("pts"))


def trajectory_points(reports: DataFrame, duration: str = SHORT_WINDOW) -> DataFrame:
    """``mmsi, window_start, n, first_t, last_t`` (no instant list needed)."""
    return (reports.groupBy("mmsi", tumble(duration).alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("first_t"), F.max("t").alias("last_t"))
            .select("mmsi", F.col("w.start").alias("window_start"), "n", "first_t", "last_t"))


def trajectory_text(reports: DataFrame, duration: str = SHORT_WINDOW, tie: str = "report_id",
                    with_end: bool = False, part: str | None = None) -> DataFrame:
    """``mmsi, window_start, [window_end,] n, traj`` with the sequence text."""
    p = _points(reports, duration, tie, part)
    cols = ["mmsi", F.col("w.start").alias("window_start")]
    if with_end:
        cols.append(F.col("w.end").alias("window_end"))
    return p.select(*cols, F.size("pts").cast("bigint").alias("n"), sequence_text(F.col("pts")).alias("traj"))


def trajectory_list(reports: DataFrame, duration: str = "1 day", tie: str = "report_id", part: str | None = "hour") -> DataFrame:
    """``mmsi, window_start, n, points ARRAY<STRUCT<t, lon, lat>>`` ordered by (t, tie)."""
    p = _points(reports, duration, tie, part)
    pts = F.transform(F.col("pts"), lambda s: F.struct(s["t"].alias("t"), s["lon"].alias("lon"),
                                                       s["lat"].alias("lat")))
    return p.select("mmsi", F.col("w.start").alias("window_start"),
                    F.size("pts").cast("bigint").alias("n"), pts.alias("points"))


def trajectory_at_box(reports: DataFrame, box: StBox, duration: str = "1 day",
                      tie: str = "report_id", part: str | None = "hour") -> DataFrame:
    """Trajectories restricted to instants inside ``box``; empty ones dropped.

    Restricting the instants before grouping equals filtering each sequence
    afterwards, and lets the box test reach the scan.
    """
    return trajectory_text(reports.filter(box.contains(t=None)), duration, tie, part=part)


# Silence between two reports of a vessel that counts as a reporting gap, in seconds.
GAP_SECONDS = 600


def report_gaps(reports: DataFrame, min_seconds: int = GAP_SECONDS, tie: str = "report_id") -> DataFrame:
    """``mmsi, report_id, gap_start, gap_end, seconds``: silences longer than ``min_seconds``.

    Consecutive reports of a vessel in ``(t, tie)`` order; a gap starts at the
    report before the silence (``report_id``) and ends at the next report.
    Every report counts, a NaN position included: it still shows the
    transmitter was on.  The next report comes from the time-bucketed
    neighbour step, so a vessel id shared by many transmitters is not one task.
    """
    r = reports.select(tie, "mmsi", "t")
    s = with_neighbours(r, ["mmsi"], [], tie=tie, prev=False)
    seconds = (F.unix_seconds("next_t") - F.unix_seconds("t")).cast("bigint")
    return (s.filter(F.col("next_t").isNotNull())
            .select("mmsi", F.col(tie), F.col("t").alias("gap_start"), F.col("next_t").alias("gap_end"),
                    seconds.alias("seconds"))
            .filter(F.col("seconds") > F.lit(min_seconds)))


# Numbers and instants as the sequence text has them.
_NUMBER = r"-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?|NaN"
_INSTANT = rf"^\s*POINT\(\s*({_NUMBER})\s+({_NUMBER})\s*\)@\s*(\S+ \S+)\s*$"


def instants_of_text(texts: DataFrame, text: str = "traj") -> DataFrame:
    """One row for each instant of the sequence in ``text``, as ``t, lon, lat``, with the other columns of ``texts``.

    The inverse of :func:`trajectory_text`; the prefix ``SRID=4326;`` may stand before the brace.  Text of
    another form, ``{}`` and null give no rows.  A part that isn't an instant gives one with null values.
    """
    body = F.regexp_extract(text, r"(?s)^\s*(?:SRID\s*=\s*4326\s*;)?\s*\{(.*)\}\s*$", 1)
    parts = texts.filter(F.trim(body) != "").withColumn("_part", F.explode(F.split(body, r",(?=\s*POINT)"))).drop(text)
    field = [F.regexp_extract("_part", _INSTANT, i) for i in (1, 2, 3)]
    return parts.select(*(c for c in parts.columns if c != "_part"), F.try_to_timestamp(field[2], F.lit(INSTANT_TIME_FORMAT)).alias("t"),
                        field[0].try_cast("double").alias("lon"), field[1].try_cast("double").alias("lat"))


def read_trajectory_text(texts: DataFrame, box: str, text: str = "traj") -> DataFrame:
    """:func:`instants_of_text` with ``inside``: whether the instant lies in the closed space-time box that ``box`` writes out."""
    return instants_of_text(texts, text).withColumn("inside", F.coalesce(StBox.parse(box).contains(), F.lit(False)))
