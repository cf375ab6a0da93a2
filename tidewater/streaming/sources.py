"""Stream sources: landing folders of report or bus-record files, and a Kafka topic.

File sources read the same schemas as the batch tables, so one operator
serves both.  Event times must be ``TIMESTAMP`` (with zone) for watermarks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.schema import AIS_TIME_FORMAT, REPORT_FIELDS, REPORT_TOPIC
from tidewater.sources import bus

REPORT_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("t", T.TimestampType()),
        T.StructField("mmsi", T.IntegerType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("course", T.DoubleType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Stream of the files landing in ``path`` (Parquet by default)."""
    r = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in options.items():
        r = r.option(k, v)
    return r.load(path)


def report_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    """Position reports (``report_id, t, mmsi, lon, lat, speed, course``) landing in ``path``."""
    return file_stream(spark, path, REPORT_TABLE_SCHEMA, **kw)


def message_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    """Bus records (``msg_id, topic, kafka_partition, kafka_offset, kafka_ts, value``) landing in ``path``."""
    return file_stream(spark, path, MESSAGE_SCHEMA, **kw)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                 starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Bus records read from Kafka, shaped like :data:`MESSAGE_SCHEMA`.

    ``msg_id`` is derived from partition and offset (``partition * 2^40 +
    offset``), unique and increasing within a partition.  Needs the Kafka
    connector on the classpath.
    """
    r = (spark.readStream.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("subscribe", topics)
         .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        r = r.option(k, v)
    raw = r.load()
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )


def ais_stream(spark: SparkSession, bootstrap_servers: str, topic: str = REPORT_TOPIC,
               starting_offsets: str = "earliest", time_format: str = AIS_TIME_FORMAT,
               **options: str) -> DataFrame:
    """Accepted reports ``msg_id, t, mmsi, lon, lat, speed, course`` from a Kafka topic of JSON records.

    Reads from the earliest offset by default; records that do not decode are
    left out here (``tidewater.plans.streams.quarantine_job`` keeps them).
    """
    raw = kafka_stream(spark, bootstrap_servers, topic, starting_offsets, **options)
    d = bus.decode_report_json(raw, time_format=time_format)
    return d.filter("ok").select("msg_id", *REPORT_FIELDS)


def write_bus_topic(df: DataFrame, bootstrap_servers: str, topic: str):
    """Batch writer of ``value`` texts to a Kafka topic (the replay producer's target)."""
    return (df.select(F.col("value").cast("string").alias("value"))
            .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic))
