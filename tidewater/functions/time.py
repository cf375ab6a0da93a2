"""Event time and windows.

Reports carry their event time in ``t``; a stream gets a watermark ``delay``
behind the largest ``t`` read, and windows are Spark's ``window`` column, so
window bounds are ordinary ``start`` / ``end`` fields of the grouping key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.schema import SHORT_WINDOW, SLIDE_STEP, WATERMARK_DELAY
from tidewater.sources.tables import valid_reports


def with_event_time(reports: DataFrame, delay: str = WATERMARK_DELAY, column: str = "t") -> DataFrame:
    """Valid reports with an event-time watermark ``delay`` behind the largest ``column``."""
    return valid_reports(reports).withWatermark(column, delay)


def tumble(duration: str = SHORT_WINDOW, column: str = "t") -> Column:
    """Tumbling event-time window of ``duration`` (a struct with ``start`` and ``end``)."""
    return F.window(column, duration)


def slide(duration: str = SHORT_WINDOW, step: str = SLIDE_STEP, column: str = "t") -> Column:
    """Sliding event-time window of ``duration`` starting every ``step``."""
    return F.window(column, duration, step)


def window_bounds(alias: str = "w") -> list[Column]:
    """``window_start, window_end`` from a window column named ``alias``."""
    return [F.col(f"{alias}.start").alias("window_start"), F.col(f"{alias}.end").alias("window_end")]
