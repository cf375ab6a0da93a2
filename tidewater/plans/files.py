"""File jobs: replaying recorded CSV report files onto the bus as JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import use_utc
from tidewater.sources.bus import encode_ais
from tidewater.sources.csv import read_ais_csv


def csv_to_messages(reports: DataFrame, id_col: str | None = None) -> DataFrame:
    """One JSON message per report with a time and a vessel id: ``[id,] value``."""
    r = reports.filter(F.col("t").isNotNull() & F.col("mmsi").isNotNull())
    cols = ([id_col] if id_col else []) + [encode_ais().alias("value")]
    return r.select(*cols)


def replay_csv_to_bus(spark: SparkSession, csv_path: str, bus_path: str, id_col: str | None = None,
                      kafka_servers: str | None = None, topic: str = "aisdata") -> None:
    """Read recorded CSV files with the explicit schema and publish one message per row.

    Messages go to the Kafka ``topic`` when ``kafka_servers`` is given, else to
    a Parquet folder standing in for the topic.
    """
    use_utc(spark)
    msgs = csv_to_messages(read_ais_csv(spark, csv_path, id_col), id_col)
    if kafka_servers:
        from tidewater.streaming.sources import write_bus_topic

        write_bus_topic(msgs, kafka_servers, topic).save()
    else:
        msgs.write.mode("overwrite").parquet(bus_path)
