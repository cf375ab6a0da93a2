"""Report checks and lateness on small made-up tables."""

from __future__ import annotations

import datetime as dt


from tidewater.operators import cleaning
from tidewater.plans import batch, streams
from tidewater.session import scratch_path
from tidewater.streaming.sinks import SnapshotTable

T0 = dt.datetime(2011, 3, 1, 12)
NAN = float("nan")
REPORT = "report_id LONG, t TIMESTAMP, mmsi INT, lon DOUBLE, lat DOUBLE, speed DOUBLE, course DOUBLE"
RECORD = "msg_id LONG, topic STRING, kafka_partition INT, kafka_offset LONG, kafka_ts TIMESTAMP, value STRING"


def record(i, text, topic="aisdata"):
    return (i, topic, 0, i, T0, text)


def message(second, vessel=1, lon="10.0"):
    return f'{{"t": "01/03/2011 12:00:{second:02d}", "mmsi": {vessel}, "lon": {lon}, "lat": 55.0, "speed": 1.0, "course": 2.0}}'


def test_clean_reports(spark):
    root = scratch_path(spark, "tables")
    rows = [
        (5, T0, 1, 0.0, 55.0, NAN, 360.0),
        (3, T0, 1, -0.0, 55.0, NAN, 360.0),
        (1, None, 1, 0.0, 55.0, NAN, 360.0),
        (2, T0, 1, NAN, 55.0, 102.3, 360.0),
        (4, T0, 2, 180.0, 90.0, 102.3, 5.0),
        (6, T0, 1, 181.0, 91.0, 1.0, 5.0),
    ]
    spark.createDataFrame(rows, REPORT).write.parquet(f"{root}/ais_reports.parquet")
    found = {r.report_id: (r.reason, str(r.speed), r.course) for r in batch.clean_reports_job(spark, root).collect()}
    assert found == {
        1: ("incomplete", "nan", 360.0), 2: ("no position", "102.3", 360.0), 3: (None, "None", None),
        4: (None, "None", 5.0), 5: ("repeated", "nan", 360.0), 6: ("no position", "1.0", 5.0)}


def test_lateness_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "_BLOCK_OFFSETS", 2)
    times = [50, 100, 80, 100, 39, 200, 190]
    rows = [(0, i, i, T0 + dt.timedelta(seconds=s), i % 2) for i, s in enumerate(times)] + [(1, 0, 9, T0, 1)]
    df = spark.createDataFrame(rows, "kafka_partition INT, kafka_offset LONG, msg_id LONG, t TIMESTAMP, mmsi INT")
    found = {tuple(r) for r in cleaning.lateness_profile(df, (0, 10, 60)).collect()}
    # Late by 20, 61 and 10 seconds, all from vessel 0.
    assert found == {(0, 0, 7, 3, 1), (0, 10, 7, 2, 1), (0, 60, 7, 1, 1), (1, 0, 1, 0, 0), (1, 10, 1, 0, 0), (1, 60, 1, 0, 0)}


def test_decoders_write_quarantine(spark):
    root = scratch_path(spark, "tables")
    rows = [record(1, message(1)), record(2, None), record(3, "{"), record(4, "1000,55,10", "vessel_positions"),
            record(5, "x", "vessel_positions")]
    spark.createDataFrame(rows, RECORD).write.parquet(f"{root}/ais_messages.parquet")
    for job, good, bad in ((batch.decode_ais, [1], [2, 3]), (batch.decode_vessel_line, [4], [5])):
        accepted = job(spark, root)
        assert [r.msg_id for r in accepted.collect()] == good
        folder = accepted.inputFiles()[0].split("/ok=")[0]
        assert sorted(r.msg_id for r in spark.read.parquet(f"{folder}/ok=false").collect()) == bad
    assert sorted((r.msg_id, r.value) for r in batch.ais_rejects(spark, root).collect()) == [(2, None), (3, "{")]


def test_live_positions_keep_the_newest(spark):
    landing, out = scratch_path(spark, "landing"), scratch_path(spark, "live")
    batches = [[record(1, message(5)), record(2, message(9, 2))], [record(3, message(4)), record(4, message(9, 2)), record(5, "{")],
               [record(6, message(30, lon="NaN")), record(7, message(6)), record(8, message(7, 3, "181"))]]
    for rows in batches:
        spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").parquet(landing)
        streams.live_positions_job(spark, landing, out)
    found = SnapshotTable(spark, f"{out}/positions").read()
    assert sorted((r.mmsi, r.msg_id) for r in found.collect()) == [(1, 7), (2, 4)]
