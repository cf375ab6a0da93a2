"""Sinks: keyed snapshot tables, idempotent batch tables, JDBC and console writers.

Structured Streaming replays a micro-batch after a failure with the same
batch id, so every writer here derives its output location from that id and
overwrites it: a replay rewrites the same rows instead of adding them again.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidewater.session import scratch_path

log = logging.getLogger(__name__)


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its terms."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_versions(spark: SparkSession, path: str) -> list[int]:
    """Committed ``version=<n>`` folders under ``path`` (with a ``_SUCCESS`` marker)."""
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


class SnapshotTable:
    """A keyed table kept as full Parquet snapshots ``<path>/version=<n>``.

    ``merge(fn, version)`` reads the newest snapshot older than ``version``,
    applies ``fn`` and writes the result as ``version`` (overwrite), so running
    the same merge twice leaves the same table.  The tables this is meant for
    hold one row per key (vessel, grid cell): their size follows the number of
    keys, not the number of reports.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        # With ``keep``, versions this object wrote are removed once ``keep``
        # newer ones exist; versions from earlier runs are never touched.
        self.keep = keep
        self._written: list[int] = []

    @classmethod
    def create(cls, spark: SparkSession, name: str, initial: DataFrame,
               path: str | None = None, keep: int | None = None) -> "SnapshotTable":
        t = cls(spark, path or scratch_path(spark, name), keep)
        if not list_versions(spark, t.path):
            initial.write.mode("overwrite").parquet(f"{t.path}/version=0")
        return t

    def read(self, before: int | None = None) -> DataFrame:
        versions = list_versions(self.spark, self.path)
        if before is not None:
            versions = [v for v in versions if v < before]
        if not versions:
            raise FileNotFoundError(f"no snapshot under {self.path}")
        return self.spark.read.parquet(f"{self.path}/version={versions[-1]}")

    def merge(self, fn: Callable[[DataFrame], DataFrame], version: int) -> None:
        current = self.read(before=version)
        fn(current).write.mode("overwrite").parquet(f"{self.path}/version={version}")
        if version not in self._written:
            self._written.append(version)
        if self.keep is not None:
            newest = max(self._written)
            for v in [v for v in self._written if v <= newest - self.keep]:
                fs, p = hadoop_path(self.spark, f"{self.path}/version={v}")
                fs.delete(p, True)
                self._written.remove(v)


def batch_table_writer(path: str, columns: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending each batch as ``<path>/batch_id=<id>`` (overwrite)."""
    def write(df: DataFrame, batch_id: int) -> None:
        out = df.select(*columns) if columns else df
        out.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
    return write


def read_batch_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All batches written by :func:`batch_table_writer`, without the batch column."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        df = reader.parquet(path)
    except AnalysisException as e:
        if schema is None or e.getCondition() != "PATH_NOT_FOUND":
            raise
        # No batch has been written yet.
        return spark.createDataFrame([], schema)
    return df.drop("batch_id") if "batch_id" in df.columns else df


def upsert_statements(table: str, staging: str, columns: list[str], keys: list[str], newest: str | None = None) -> list[str]:
    """SQL that moves all rows of ``staging`` into ``table``, where they replace rows with the same keys.

    With ``newest``, a row is only replaced by one whose ``newest`` is at least as large.
    """
    same = " AND ".join(f"{staging}.{k} = {table}.{k}" for k in keys)
    replaced = f"{same} AND {staging}.{newest} >= {table}.{newest}" if newest else same
    names = ", ".join(columns)
    return [f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging} WHERE {replaced})",
            f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging} WHERE NOT EXISTS (SELECT 1 FROM {table} WHERE {same})"]


def upsert_writer(stage: Callable[[DataFrame], None], merge: Callable[[list[str]], None], keys: list[str],
                  newest: str | None = None, retries: int = 5) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that stages a batch with ``stage`` and then calls ``merge`` with its columns.

    ``stage`` replaces what an earlier attempt left, and ``merge`` is one transaction, so failed, retried and
    replayed batches leave the table as one successful write does.  A batch's rows need distinct keys; with
    ``newest``, the row with the largest value is taken for each key.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        if newest:
            rest = [c for c in df.columns if c not in keys]
            df = (df.groupBy(*keys).agg(F.max_by(F.struct(*rest), newest).alias("_r"))
                  .select(*keys, *(F.col(f"_r.{c}").alias(c) for c in rest)))
        for attempt in range(1, retries + 1):
            try:
                stage(df)
                merge(df.columns)
                return
            except Exception:
                if attempt == retries:
                    raise
                log.warning("write of batch %d failed (attempt %d), retrying", batch_id, attempt)
                time.sleep(0.2 * attempt)
    return write


def jdbc_writer(url: str, table: str, keys: list[str], newest: str | None = None, properties: dict[str, str] | None = None,
                batch_size: int = 1000, retries: int = 5) -> Callable[[DataFrame, int], None]:
    """:func:`upsert_writer` for a table of a relational database, with ``<table>_staging`` beside it.

    Executors write the staging table in batches of ``batch_size`` rows.  Needs the database's JDBC driver on
    the classpath; one stream at a time may write to a table.
    """
    props = {"batchsize": str(batch_size), **(properties or {})}
    staging = f"{table}_staging"

    def merge(columns: list[str]) -> None:
        jvm = SparkSession.active().sparkContext._jvm
        login = jvm.java.util.Properties()
        for k, v in props.items():
            login.setProperty(k, v)
        connection = jvm.java.sql.DriverManager.getConnection(url, login)
        try:
            connection.setAutoCommit(False)
            for sql in upsert_statements(table, staging, columns, keys, newest):
                connection.createStatement().executeUpdate(sql)
            connection.commit()
        finally:
            connection.close()

    return upsert_writer(lambda df: df.write.jdbc(url, staging, mode="overwrite", properties=props), merge, keys, newest, retries)


def write_console(df: DataFrame, output_mode: str = "append", **options) -> DataStreamWriter:
    """Print each micro-batch to the driver log (a debugging sink)."""
    w = df.writeStream.format("console").outputMode(output_mode)
    for k, v in options.items():
        w = w.option(k, v)
    return w


def write_avg_speed(avg: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                    processing_time: str = "200 milliseconds") -> DataStreamWriter:
    """Window averages into a relational table: rows in batches of 1000, 5 attempts, every 200 ms.

    ``avg`` is the stream of ``mmsi, window_start, window_end, speed``; start
    the returned writer with a checkpoint location
    (``tidewater.plans.streams.run_stream``).
    """
    return (avg.writeStream.outputMode("append")
            .foreachBatch(jdbc_writer(url, table, ["mmsi", "window_start"], properties=properties))
            .trigger(processingTime=processing_time))


def write_area_count(counts: DataFrame, url: str, table: str,
                     properties: dict[str, str] | None = None) -> DataStreamWriter:
    """Box counts ``area, count, window_start, window_end`` into a relational table."""
    return counts.writeStream.outputMode("append").foreachBatch(jdbc_writer(url, table, ["area", "window_start"], properties=properties))


def write_heatmap(cells: DataFrame, path: str) -> DataStreamWriter:
    """Heatmap windows to Parquet under ``path``, partitioned by the window's UTC day.

    Each micro-batch goes to ``batch_id=<id>/day=<yyyy-MM-dd>`` (overwrite), so
    a replayed batch replaces its own files.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        (df.withColumn("day", F.date_format("window_start", "yyyy-MM-dd"))
         .write.mode("overwrite").partitionBy("day").parquet(f"{path.rstrip('/')}/batch_id={batch_id}"))
    return cells.writeStream.outputMode("append").foreachBatch(write)


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the row with the largest ``order``."""
    cols = [c for c in df.columns if c != key]
    return (df.groupBy(key).agg(F.max_by(F.struct(*cols), order).alias("_r"))
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in cols]))
