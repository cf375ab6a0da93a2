"""Narrow views of the reports that the jobs start from.

Selecting only the needed columns first lets the Parquet scan read just
those columns; the event time ``t`` stays in every view that feeds a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def project_speed(reports: DataFrame) -> DataFrame:
    """``mmsi, t, speed``: the input of the speed averages."""
    return reports.select("mmsi", "t", "speed")


def project_point(reports: DataFrame) -> DataFrame:
    """``lon, lat, t``: a position without the vessel (box counts)."""
    return reports.select("lon", "lat", "t")


def project_vessel_point(reports: DataFrame) -> DataFrame:
    """``mmsi, lon, lat, t``: a vessel's position (trajectories, port events)."""
    return reports.select("mmsi", "lon", "lat", "t")
