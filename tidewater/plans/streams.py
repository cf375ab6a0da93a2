"""Continuous jobs: bus records or reports in, sink tables out.

Each job reads a landing folder as a stream and writes into a job folder
``out`` holding its sinks and checkpoints.  By default a call processes
everything available and stops (``availableNow``), which is how a scheduled
job or a test drives it; pass ``processing_time`` to keep it running.
Calling a job again with the same ``out`` continues from its checkpoints:
offsets, window state and per-vessel state are restored, and sinks are
written idempotently, so a stop and restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidewater.operators import outliers, speed
from tidewater.operators.cleaning import on_earth
from tidewater.schema import AIS_DASH_TIME_FORMAT, PORT_BOX, WATCH_BOX, StBox
from tidewater.session import use_utc
from tidewater.sources import bus
from tidewater.sources.tables import valid_reports
from tidewater.streaming import jobs
from tidewater.streaming.carried import port_events_writer, port_stays_writer
from tidewater.streaming.port_patterns import port_patterns_writer
from tidewater.streaming.progress import ProgressLog
from tidewater.streaming.sinks import SnapshotTable, batch_table_writer, latest_per_key
from tidewater.streaming.sources import message_stream, report_stream


#: A stream's state has at least so many partitions, if shuffles have as many.
LEAST_STATE_PARTITIONS = 32


@contextmanager
def _state_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams started here keep their state in about two partitions for each core.

    Every micro-batch loads and commits each partition of the state, however small, and Spark doesn't merge
    them as it does in batch queries.  A restarted query keeps the number in its checkpoint.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), max(LEAST_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_stream(writer: DataStreamWriter, checkpoint: str, name: str, log: ProgressLog | None = None,
              processing_time: str | None = None, stateful: SparkSession | None = None) -> StreamingQuery:
    """Start a query with its checkpoint; wait for it unless it runs continuously.

    ``stateful`` is the session of a query that keeps state between micro-batches.
    """
    w = writer.option("checkpointLocation", checkpoint).queryName(name)
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    with _state_partitions(stateful) if stateful else nullcontext():
        q = log.start(w, name) if log else w.start()
    if not processing_time:
        q.awaitTermination()
        if log:
            log.wait(q)
    return q


def _append_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataStreamWriter:
    w = df.writeStream.outputMode("append").format("parquet").option("path", path)
    return w.partitionBy(*partition_by) if partition_by else w


# ---------------------------------------------------------------- bus records in

def quarantine_job(spark: SparkSession, source: str, out: str, log: ProgressLog | None = None,
                   processing_time: str | None = None, time_format: str | None = None) -> StreamingQuery:
    """Split JSON bus records into ``out/good`` reports and ``out/quarantine`` rejects.

    Each micro-batch is decoded once, cached, and written to both tables under
    its batch id (overwrite), so a replayed batch replaces its own rows.  The
    batch also publishes ``records`` and ``bad`` counts as observed metrics
    named ``tap``.
    """
    use_utc(spark)
    kw = {"time_format": time_format} if time_format else {}
    decoded = bus.decode_report_json(bus.report_records(message_stream(spark, source)), **kw)
    tapped = jobs.tap(decoded)
    good = batch_table_writer(f"{out}/good", ["msg_id", "t", "mmsi", "lon", "lat", "speed", "course"])
    bad = batch_table_writer(f"{out}/quarantine", ["msg_id", "value"])

    def split(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        good(df.filter("ok"), batch_id)
        bad(df.filter(~F.col("ok")), batch_id)
        df.unpersist()

    return run_stream(tapped.writeStream.foreachBatch(split), f"{out}/_checkpoints/quarantine",
                     "quarantine", log, processing_time)


def _accepted(spark: SparkSession, source: str, time_format: str | None = None) -> DataFrame:
    use_utc(spark)
    kw = {"time_format": time_format} if time_format else {}
    d = bus.decode_report_json(bus.report_records(message_stream(spark, source)), **kw)
    return d.filter("ok").select("msg_id", "t", "mmsi", "lon", "lat", "speed", "course")


def avg_speed_job(spark: SparkSession, source: str, out: str, log: ProgressLog | None = None,
                  processing_time: str | None = None) -> list[StreamingQuery]:
    """Bus records to ``out/sink``: ``mmsi BIGINT, window_start, window_end, speed FLOAT``.

    One row per (mmsi, 10-second window), written once when the watermark
    closes the window; rejected records go to ``out/quarantine``.
    """
    q1 = quarantine_job(spark, source, out, log, processing_time)
    agg = jobs.avg_speed_stream(_accepted(spark, source)).select(
        F.col("mmsi").cast("bigint").alias("mmsi"), "window_start", "window_end",
        F.col("avg_speed").cast("float").alias("speed"))
    q2 = run_stream(_append_parquet(agg, f"{out}/sink"), f"{out}/_checkpoints/sink", "avg_speed", log,
                   processing_time, stateful=spark)
    return [q1, q2]


def area_count_job(spark: SparkSession, source: str, out: str, box: StBox = WATCH_BOX,
                   log: ProgressLog | None = None, processing_time: str | None = None) -> list[StreamingQuery]:
    """Bus records to ``out/sink``: ``area, count INT, window_start, window_end`` per 10-second window."""
    q1 = quarantine_job(spark, source, out, log, processing_time)
    c = jobs.count_in_box_stream(_accepted(spark, source), box).select(
        F.lit(box.text()).alias("area"), F.col("n").cast("int").alias("count"), "window_start", "window_end")
    q2 = run_stream(_append_parquet(c, f"{out}/sink"), f"{out}/_checkpoints/sink", "area_count", log,
                   processing_time, stateful=spark)
    return [q1, q2]


def port_outside_sliding_job(spark: SparkSession, source: str, out: str, box: StBox = WATCH_BOX,
                             log: ProgressLog | None = None,
                             processing_time: str | None = None) -> list[StreamingQuery]:
    """Bus records to ``out/sink``: ``window_start, window_end, n`` reports outside the box."""
    q1 = quarantine_job(spark, source, out, log, processing_time)
    c = jobs.count_outside_stream(_accepted(spark, source), box)
    q2 = run_stream(_append_parquet(c, f"{out}/sink"), f"{out}/_checkpoints/sink", "port_outside", log,
                   processing_time, stateful=spark)
    return [q1, q2]


def port_events_job(spark: SparkSession, source: str, out: str, box: StBox = PORT_BOX,
                    log: ProgressLog | None = None, processing_time: str | None = None) -> list[StreamingQuery]:
    """Bus records to arrival and departure messages in ``out/sink``, late records included.

    Read them with :func:`tidewater.streaming.port_patterns.read_port_patterns`.
    """
    use_utc(spark)
    decoded = bus.decode_report_json(bus.report_records(message_stream(spark, source)))
    return [run_stream(decoded.writeStream.foreachBatch(port_patterns_writer(spark, out, box)), f"{out}/_checkpoints/sink",
                       "port_events", log, processing_time)]


def live_positions_job(spark: SparkSession, source: str, out: str, log: ProgressLog | None = None,
                       processing_time: str | None = None) -> StreamingQuery:
    """Bus records to the snapshot table ``out/positions``: each vessel's report with the largest time, ties by ``msg_id``.

    Late and repeated records never replace a newer position; rejected ones go to ``out/quarantine``.
    """
    use_utc(spark)
    decoded = bus.decode_report_json(bus.report_records(message_stream(spark, source)))
    columns = ["mmsi", "msg_id", "t", "lon", "lat", "speed", "course"]
    empty = spark.createDataFrame([], "mmsi INT, msg_id LONG, t TIMESTAMP, lon DOUBLE, lat DOUBLE, speed DOUBLE, course DOUBLE")
    table = SnapshotTable.create(spark, "positions", empty, path=f"{out}/positions", keep=2)
    quarantine = batch_table_writer(f"{out}/quarantine", ["msg_id", "value"])

    def merge(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        quarantine(df.filter(~F.col("ok")), batch_id)
        new = df.filter(F.col("ok") & on_earth()).select(columns)
        table.merge(lambda known: latest_per_key(known.unionByName(new).withColumn("order", F.struct("t", "msg_id")), "mmsi", "order")
                    .select(columns), version=batch_id + 1)
        df.unpersist()

    return run_stream(decoded.writeStream.foreachBatch(merge), f"{out}/_checkpoints/positions", "live_positions", log,
                      processing_time)


def heatmap_fixed_job(spark: SparkSession, source: str, grid: DataFrame, out: str,
                      log: ProgressLog | None = None, processing_time: str | None = None) -> list[StreamingQuery]:
    """Bus records to a running count per grid cell, kept in the snapshot table ``out/cells``.

    Every micro-batch emits the updated cell counts (update mode) and merges
    them into the table, which starts with every cell at 0.
    """
    q1 = quarantine_job(spark, source, out, log, processing_time)
    counts = jobs.fixed_cell_counts_stream(_accepted(spark, source).withColumnRenamed("msg_id", "report_id"), grid)
    table = SnapshotTable.create(spark, "cells", grid.select("cell_id", F.lit(0).cast("bigint").alias("n")),
                                 path=f"{out}/cells", keep=2)

    def merge(df: DataFrame, batch_id: int) -> None:
        upd = df.select("cell_id", F.col("n").cast("bigint").alias("n"))
        table.merge(lambda cur: cur.join(upd.select("cell_id"), "cell_id", "left_anti").unionByName(upd),
                    version=batch_id + 1)

    w = counts.writeStream.outputMode("update").foreachBatch(merge)
    q2 = run_stream(w, f"{out}/_checkpoints/cells", "heatmap_fixed", log, processing_time, stateful=spark)
    return [q1, q2]


def heatmap_uniform_job(spark: SparkSession, source: str, out: str, log: ProgressLog | None = None,
                        processing_time: str | None = None) -> list[StreamingQuery]:
    """Position lines to ``out/sink``: density per 0.1-degree cell and 5-minute window.

    Files are partitioned by the window's UTC day (``day=yyyy-MM-dd``).
    """
    use_utc(spark)
    lines = bus.decode_vessel_line(bus.line_records(message_stream(spark, source))).filter("ok")
    h = jobs.heatmap_uniform_stream(lines.select("msg_id", "t", "lon", "lat"))
    h = h.withColumn("day", F.date_format("window_start", "yyyy-MM-dd"))
    q = run_stream(_append_parquet(h, f"{out}/sink", ["day"]), f"{out}/_checkpoints/sink", "heatmap_uniform",
                  log, processing_time, stateful=spark)
    return [q]


def trajectory_job(spark: SparkSession, source: str, out: str, log: ProgressLog | None = None,
                   processing_time: str | None = None) -> list[StreamingQuery]:
    """Bus records (times as ``dd-MM-yyyy HH:mm:ss``) to ``out/sink`` trajectories per 10 s."""
    q1 = quarantine_job(spark, source, out, log, processing_time, time_format=AIS_DASH_TIME_FORMAT)
    r = _accepted(spark, source, AIS_DASH_TIME_FORMAT)
    tr = jobs.trajectory_stream(r, tie="msg_id")
    q2 = run_stream(_append_parquet(tr, f"{out}/sink"), f"{out}/_checkpoints/sink", "trajectory", log,
                   processing_time, stateful=spark)
    return [q1, q2]


# ---------------------------------------------------------------- reports in

def report_window_job(spark: SparkSession, source: str, out: str, kind: str, box: StBox = WATCH_BOX,
                      log: ProgressLog | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Windowed aggregate of a report stream to ``out/sink`` (append).

    ``kind``: ``avg_speed``, ``count_in_box``, ``distinct_vessels``,
    ``heatmap_uniform`` or ``trajectory``.
    """
    use_utc(spark)
    r = report_stream(spark, source)
    if kind == "avg_speed":
        df = jobs.avg_speed_stream(r)
    elif kind == "count_in_box":
        df = jobs.count_in_box_stream(r, box)
    elif kind == "distinct_vessels":
        df = jobs.distinct_vessels_stream(r, box)
    elif kind == "heatmap_uniform":
        df = jobs.heatmap_uniform_stream(valid_reports(r))
    elif kind == "trajectory":
        df = jobs.trajectory_stream(r)
    else:
        raise ValueError(kind)
    return run_stream(_append_parquet(df, f"{out}/sink"), f"{out}/_checkpoints/sink", kind, log, processing_time,
                      stateful=spark)


def late_rows_job(spark: SparkSession, source: str, out: str, log: ProgressLog,
                  processing_time: str | None = None) -> StreamingQuery:
    """Count, in ``log``, the reports that are too late for their 10-second window; nothing else is written."""
    use_utc(spark)
    return run_stream(jobs.reports_in_open_windows(report_stream(spark, source)).writeStream.format("noop"),
                      f"{out}/_checkpoints/late_rows", "late_rows", log, processing_time, stateful=spark)


def fixed_cells_report_job(spark: SparkSession, source: str, grid: DataFrame, out: str,
                           log: ProgressLog | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Running count per fixed cell of a report stream, merged into ``out/cells`` each batch."""
    use_utc(spark)
    counts = jobs.fixed_cell_counts_stream(report_stream(spark, source), grid)
    table = SnapshotTable.create(spark, "cells", grid.limit(0).select(
        "cell_id", F.lit(0).cast("bigint").alias("n")), path=f"{out}/cells", keep=2)

    def merge(df: DataFrame, batch_id: int) -> None:
        upd = df.select("cell_id", F.col("n").cast("bigint").alias("n"))
        table.merge(lambda cur: cur.join(upd.select("cell_id"), "cell_id", "left_anti").unionByName(upd),
                    version=batch_id + 1)

    return run_stream(counts.writeStream.outputMode("update").foreachBatch(merge),
                     f"{out}/_checkpoints/cells", "heatmap_fixed", log, processing_time, stateful=spark)


def port_events_report_job(spark: SparkSession, source: str, out: str, mode: str, box: StBox = PORT_BOX,
                           log: ProgressLog | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Port events of a report stream (``transitions`` or ``patterns``) to ``out/sink``."""
    use_utc(spark)
    r = valid_reports(report_stream(spark, source))
    writer = port_events_writer(spark, out, mode, box, id_col="report_id")
    return run_stream(r.writeStream.foreachBatch(writer), f"{out}/_checkpoints/sink", f"port_{mode}", log,
                      processing_time)


def port_stays_report_job(spark: SparkSession, source: str, ports: DataFrame, out: str,
                          log: ProgressLog | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Closed stays at every named port to ``out/sink``: ``mmsi, port_id, arrive_t, depart_t, seconds``.

    A stay is written in the micro-batch that releases its depart; open
    arrivals and per-vessel state are carried in ``out/state``.
    """
    use_utc(spark)
    r = valid_reports(report_stream(spark, source))
    writer = port_stays_writer(spark, out, ports, id_col="report_id")
    return run_stream(r.writeStream.foreachBatch(writer), f"{out}/_checkpoints/sink", "port_stays", log,
                      processing_time)


def speed_outliers_report_job(spark: SparkSession, source: str, stats: DataFrame, out: str,
                              log: ProgressLog | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Stream-static join of reports with fixed history statistics, flagged rows to ``out/sink``."""
    use_utc(spark)
    r = valid_reports(report_stream(spark, source))
    df = outliers.speed_outliers(r, stats)
    return run_stream(_append_parquet(df, f"{out}/sink"), f"{out}/_checkpoints/sink", "speed_outliers", log,
                     processing_time)


def upsert_latest_speed_job(spark: SparkSession, source: str, initial: DataFrame, out: str,
                            log: ProgressLog | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Keep ``out/latest`` (``mmsi BIGINT, speed FLOAT, written_at``) current from a report stream.

    Windows are emitted once the watermark closes them; each batch merges,
    per vessel, its emitted window with the largest start.  The snapshot for a
    batch is written under its batch id, so a replayed batch changes nothing.
    """
    use_utc(spark)
    w = jobs.avg_speed_stream(report_stream(spark, source))
    table = SnapshotTable.create(spark, "latest", initial.select("mmsi", "speed", "written_at"),
                                 path=f"{out}/latest", keep=2)

    def merge(df: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(df.select("mmsi", "window_start", "avg_speed"), "mmsi", "window_start")
        table.merge(lambda cur: speed.merge_latest(cur, latest), version=batch_id + 1)

    return run_stream(w.writeStream.outputMode("append").foreachBatch(merge), f"{out}/_checkpoints/latest",
                     "upsert_latest", log, processing_time, stateful=spark)
