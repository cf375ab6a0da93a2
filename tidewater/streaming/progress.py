"""Every progress update of chosen streaming queries, kept as a table of JSON files.

Spark itself remembers only a query's latest updates.  A listener receives them all, for queries that
stop by themselves and for those that keep running.
"""

from __future__ import annotations

import threading
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryListener

from tidewater.streaming.sinks import hadoop_path

_UPDATE = """name STRING, batchId LONG, numInputRows LONG, stateOperators ARRAY<STRUCT<numRowsDroppedByWatermark: LONG>>,
             observedMetrics STRUCT<tap: STRUCT<records: LONG, bad: LONG>>"""


class ProgressLog(StreamingQueryListener):
    """Writes the updates of queries started with :meth:`start` under ``path``, one file each."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._starting: set[str] = set()
        self._ended: dict[str, threading.Event] = {}
        self._number = count()
        fs, folder = hadoop_path(spark, path)
        fs.mkdirs(folder)
        spark.streams.addListener(self)

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        """Start the query called ``name`` and record it from its first update on."""
        self._starting.add(name)
        try:
            return writer.start()
        finally:
            self._starting.discard(name)

    def wait(self, query: StreamingQuery, seconds: float = 60) -> None:
        """Wait until all updates of a query that has ended are written."""
        if not self._ended[str(query.runId)].wait(seconds):
            raise TimeoutError(f"updates of query {query.name} are still missing")

    def close(self) -> None:
        """Stop listening."""
        self.spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        # Spark calls this before start() returns.
        if event.name in self._starting:
            self._ended[str(event.runId)] = threading.Event()

    def onQueryProgress(self, event) -> None:
        run = str(event.progress.runId)
        if run in self._ended:
            fs, file = hadoop_path(self.spark, f"{self.path}/{run}-{next(self._number)}.json")
            stream = fs.create(file)
            stream.write(bytearray(event.progress.json, "utf-8"))
            stream.close()

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) in self._ended:
            self._ended[str(event.runId)].set()

    def _updates(self) -> DataFrame:
        """One row per query and batch; a batch run again counts once."""
        return (self.spark.read.schema(_UPDATE).option("multiLine", True).json(self.path)
                .groupBy("name", "batchId").agg(F.max_by(F.struct("*"), "numInputRows").alias("u")).select("u.*"))

    def late_rows(self) -> DataFrame:
        """``query, batch_id, input_rows, dropped_rows``: rows that came too late for their window."""
        dropped = F.aggregate(F.coalesce("stateOperators", F.array()), F.lit(0).cast("long"),
                              lambda total, op: total + F.coalesce(op["numRowsDroppedByWatermark"], F.lit(0)))
        return self._updates().select(F.col("name").alias("query"), F.col("batchId").alias("batch_id"),
                                      F.col("numInputRows").alias("input_rows"), dropped.alias("dropped_rows"))

    def tap_metrics(self) -> DataFrame:
        """``batch_id, records, bad``: raw records seen and rejected in each batch of the quarantine query."""
        return (self._updates().filter("name = 'quarantine' AND observedMetrics.tap IS NOT NULL")
                .select(F.col("batchId").alias("batch_id"), "observedMetrics.tap.records", "observedMetrics.tap.bad"))
