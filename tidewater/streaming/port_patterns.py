"""Arrival and departure messages from bus records that may come arbitrarily late.

A two-report pattern spans less than an hour, so a report can only change events of its own hour and
the hours beside it.  Each micro-batch stores its decoded reports by hour of event time, computes the
events of the touched hours again from all reports stored so far, and replaces those hours in the
sink.  The sink therefore always holds what the patterns give over all reports so far, however the
records were cut into batches, and a replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.ports import pattern_events, pattern_message
from tidewater.schema import PATTERN_WITHIN_SECONDS, PORT_BOX, StBox
from tidewater.streaming.sinks import batch_table_writer

_HOUR_SECONDS = 3600
_STORED = "msg_id LONG, t TIMESTAMP, mmsi INT, lon DOUBLE, lat DOUBLE, speed DOUBLE, course DOUBLE, batch_id LONG, hour LONG"


def _hour(seconds_later: int = 0) -> Column:
    return F.floor((F.unix_seconds("t") + F.lit(seconds_later)) / F.lit(_HOUR_SECONDS)).cast("long")


def port_patterns_writer(spark: SparkSession, out: str, box: StBox = PORT_BOX,
                         within_seconds: int = PATTERN_WITHIN_SECONDS) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function taking decoded records (with ``ok``) and keeping three tables under ``out``.

    ``good`` holds the accepted reports, ``quarantine`` the rejected records and ``sink`` the events, to be
    read with :func:`read_port_patterns`.
    """
    if within_seconds > _HOUR_SECONDS:
        raise ValueError("patterns can span an hour at most")
    quarantine = batch_table_writer(f"{out}/quarantine", ["msg_id", "value"])

    def write(decoded: DataFrame, batch_id: int) -> None:
        decoded = decoded.persist()
        quarantine(decoded.filter(~F.col("ok")), batch_id)
        new = decoded.filter("ok").select("msg_id", "t", "mmsi", "lon", "lat", "speed", "course")
        (new.withColumn("hour", _hour()).write.mode("overwrite").partitionBy("hour")
         .parquet(f"{out}/good/batch_id={batch_id}"))
        touched = new.select(F.explode(F.array(_hour(-within_seconds), _hour(), _hour(within_seconds))).alias("hour")).distinct()
        around = touched.select(F.explode(F.sequence(F.col("hour") - 1, F.col("hour") + 1)).alias("hour")).distinct()
        reports = spark.read.schema(_STORED).parquet(f"{out}/good").join(around, "hour", "left_semi")
        events = (pattern_events(reports, box, "msg_id", within_seconds).withColumn("hour", _hour())
                  .join(touched, "hour", "left_semi").select("mmsi", "kind", "t", pattern_message().alias("message"), "hour"))
        # A row without a vessel for each touched hour, so that hours that lost their last event are replaced too.
        (events.unionByName(touched, allowMissingColumns=True).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(f"{out}/sink"))
        decoded.unpersist()

    return write


def read_port_patterns(spark: SparkSession, out: str) -> DataFrame:
    """``mmsi, kind, t, message`` of all events so far."""
    return (spark.read.schema("mmsi INT, kind STRING, t TIMESTAMP, message STRING, hour LONG").parquet(f"{out}/sink")
            .filter("mmsi IS NOT NULL").drop("hour"))
