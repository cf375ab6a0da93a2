"""Checks of reports before use: why a report is unusable or repeated, and how late records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.schema import REPORT_FIELDS

# Values that transponders send when speed or course isn't available.
NO_SPEED, NO_COURSE = 102.3, 360.0
# Watermark delays to choose from, in seconds.
CANDIDATE_DELAYS = (0, 10, 30, 60, 600, 3600)
# Bus offsets in a block; a partition's running maximum is taken per block and carried from block to block.
_BLOCK_OFFSETS = 10_000


def on_earth() -> F.Column:
    """Whether lon and lat are valid coordinates; NaN isn't."""
    return F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90)


def with_reason(reports: DataFrame) -> DataFrame:
    """The reports with a ``reason`` against their use: ``incomplete``, ``no position``, ``repeated`` or null.

    Of reports with equal values, the one with the smallest ``report_id`` (unique) stays.
    """
    missing = F.lit(False)
    for c in REPORT_FIELDS:
        missing = missing | F.col(c).isNull()
    fault = F.when(missing, "incomplete").when(~on_earth(), "no position")
    # Grouping takes NaN as equal to NaN and -0 as equal to 0.
    first = (reports.filter(fault.isNull()).groupBy(*REPORT_FIELDS).agg(F.min("report_id").alias("report_id"))
             .select("report_id", F.lit(True).alias("_first")))
    return (reports.join(first, "report_id", "left")
            .withColumn("reason", F.coalesce(fault, F.when(F.col("_first").isNull(), "repeated"))).drop("_first"))


def known_measures(df: DataFrame) -> DataFrame:
    """Speed and course null where they are NaN or a 'not available' code, in rows without a ``reason``."""
    def known(c: str, code: float) -> F.Column:
        return F.when(F.col("reason").isNotNull() | ~(F.isnan(c) | (F.col(c) == code)), F.col(c))

    return df.withColumns({"speed": known("speed", NO_SPEED), "course": known("course", NO_COURSE)})


def lateness_profile(records: DataFrame, delays: tuple[int, ...] = CANDIDATE_DELAYS) -> DataFrame:
    """``kafka_partition, delay_s, records, late, vessels``: records later than each delay, and their vessels.

    ``records`` needs ``kafka_partition, kafka_offset, msg_id, t, mmsi``.  A record is as late as its time lies
    behind the largest time before it in its partition.
    """
    r = records.withColumn("_b", F.floor(F.col("kafka_offset") / _BLOCK_OFFSETS))
    before = (r.groupBy("kafka_partition", "_b").agg(F.max("t").alias("_m"))
              .select("kafka_partition", "_b", F.max("_m").over(
                  Window.partitionBy("kafka_partition").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_before")))
    within = Window.partitionBy("kafka_partition", "_b").orderBy("kafka_offset", "msg_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = r.withColumn("_m", F.max("t").over(within)).join(before, ["kafka_partition", "_b"])
    late_s = (F.unix_micros(F.greatest("_m", "_before")) - F.unix_micros("t")) / 1_000_000
    per_vessel = (seen.withColumn("_late", late_s).groupBy("kafka_partition", "mmsi")
                  .agg(F.count(F.lit(1)).alias("n"), *(F.count_if(F.col("_late") > d).alias(f"late_{d}") for d in delays)))
    total = per_vessel.groupBy("kafka_partition").agg(F.sum("n").alias("records"), F.array(*(
        F.struct(F.lit(d).alias("delay_s"), F.sum(f"late_{d}").alias("late"), F.count_if(F.col(f"late_{d}") > 0).alias("vessels"))
        for d in delays)).alias("profile"))
    return total.select("kafka_partition", "records", F.inline("profile")).select(
        "kafka_partition", "delay_s", "records", "late", "vessels")
