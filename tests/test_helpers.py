"""Small building blocks: projections, event time and windows, the pattern test, sinks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions.time import slide, tumble, window_bounds, with_event_time
from tidewater.operators.project import project_point, project_speed, project_vessel_point
from tidewater.plans.streams import run_stream
from tidewater.streaming import jobs
from tidewater.streaming.sinks import write_heatmap

REPORT = "report_id LONG, t TIMESTAMP, mmsi INT, lon DOUBLE, lat DOUBLE, speed DOUBLE, course DOUBLE"
NAN = float("nan")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def reports(spark, rows):
    """Rows of (t, mmsi, lon, lat) made up for the test; report_id is the row number."""
    data = [(i + 1, ts(t), m, lon, lat, 1.0, 0.0) for i, (t, m, lon, lat) in enumerate(rows)]
    return spark.createDataFrame(data, REPORT)


def test_projections_keep_only_their_columns(spark):
    r = reports(spark, [("2011-01-03 00:00:00", 1, 1.0, 2.0)])
    assert project_speed(r).columns == ["mmsi", "t", "speed"]
    assert project_point(r).columns == ["lon", "lat", "t"]
    assert project_vessel_point(r).columns == ["mmsi", "lon", "lat", "t"]


def test_tumbling_and_sliding_windows(spark):
    r = reports(spark, [("2011-01-03 00:00:04", 1, 1.0, 2.0), ("2011-01-03 00:00:12", 1, 1.0, 2.0)])
    tumbling = r.groupBy(tumble().alias("w")).count().select(*window_bounds(), "count")
    assert sorted((x["window_start"].second, x["count"]) for x in tumbling.collect()) == [(0, 1), (10, 1)]
    sliding = r.groupBy(slide().alias("w")).count().select(*window_bounds(), "count")
    # 00:00:04 falls in the windows starting -5 and 0, 00:00:12 in those starting 5 and 10.
    starts = sorted(x["window_start"].second for x in sliding.collect())
    assert starts == [0, 5, 10, 55]


def test_event_time_drops_rows_without_time(spark):
    rows = [(1, None, 1, 1.0, 2.0, 1.0, 0.0), (2, ts("2011-01-03 00:00:00"), 1, 1.0, 2.0, 1.0, 0.0)]
    r = spark.createDataFrame(rows, REPORT)
    assert [x["report_id"] for x in with_event_time(r).collect()] == [2]


def test_write_heatmap_partitions_by_day_and_tap_counts(spark, tmp_path):
    src = tmp_path / "in"
    rows = [("2011-01-03 23:59:59", 1, 1.0, 2.0), ("2011-01-04 00:00:01", 1, 1.0, 2.0)]
    reports(spark, rows).select("t", "lon", "lat").write.parquet(str(src))
    stream = spark.readStream.schema("t TIMESTAMP, lon DOUBLE, lat DOUBLE").parquet(str(src))
    cells = stream.groupBy(tumble("5 minutes").alias("w")).count().select(*window_bounds(), "count")
    out = tmp_path / "heat"
    q = run_stream(write_heatmap(cells.withColumn("ok", F.lit(True)).transform(jobs.tap).drop("ok"),
                                 str(out)).outputMode("update"),
                   str(tmp_path / "ck"), "heatmap_test")
    days = sorted(r["day"].isoformat() if hasattr(r["day"], "isoformat") else r["day"]
                  for r in spark.read.parquet(str(out)).select("day").distinct().collect())
    assert days == ["2011-01-03", "2011-01-04"]
    observed = [p.observedMetrics for p in q.recentProgress if p.observedMetrics]
    assert observed and observed[0]["tap"]["records"] == 2 and observed[0]["tap"]["bad"] == 0


def test_snapshot_table_keeps_recent_versions_it_wrote(spark, tmp_path):
    from tidewater.streaming.sinks import SnapshotTable, list_versions

    path = str(tmp_path / "table")
    initial = spark.createDataFrame([(1, 0)], "k INT, v INT")
    earlier = SnapshotTable.create(spark, "t", initial, path=path)
    earlier.merge(lambda cur: cur.withColumn("v", F.col("v") + 1), version=1)
    table = SnapshotTable(spark, path, keep=2)
    for version in range(2, 6):
        table.merge(lambda cur: cur.withColumn("v", F.col("v") + 1), version=version)
    # Versions 0 and 1 came from another writer and stay; this one keeps its newest two.
    assert list_versions(spark, path) == [0, 1, 4, 5]
    assert table.read().first()["v"] == 5
