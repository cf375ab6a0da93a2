"""Continuous jobs with reports that come late, and their metrics."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidewater.plans import streams
from tidewater.session import scratch_path
from tidewater.streaming.port_patterns import read_port_patterns
from tidewater.streaming.progress import ProgressLog

START = dt.datetime(2011, 3, 1, 23, 30)
INSIDE, OUTSIDE = (10.0, 55.0), (1.0, 50.0)


def bus_records():
    """Made-up reports of two vessels, shuffled so that many come hours late, and one broken record."""
    r = random.Random(2)
    reports = []
    for vessel in (1, 2):
        at = 0
        for _ in range(60):
            at += r.choice([20, 300, 599, 600, 900])
            reports.append((vessel, at, r.choice([INSIDE, INSIDE, OUTSIDE, (float("nan"), 55.0)])))
    r.shuffle(reports)
    return [(i, vessel, at, *position) for i, (vessel, at, position) in enumerate(reports)]


def expected_events(records):
    out = []
    for vessel in (1, 2):
        own = sorted((at, i, lon, lat) for i, v, at, lon, lat in records if v == vessel)
        for (at, _, *here), (later, _, *there) in zip(own, own[1:]):
            if tuple(here) == INSIDE and later - at < 600:
                if tuple(there) == INSIDE:
                    out.append((vessel, "arrived", at))
                elif tuple(there) == OUTSIDE:
                    out.append((vessel, "departed", later))
    return sorted(out)


@pytest.mark.parametrize("batches", [1, 7])
def test_port_events_do_not_depend_on_batches(spark, batches):
    records = bus_records()
    landing, out = scratch_path(spark, "landing"), scratch_path(spark, "port_events")
    for k in range(batches):
        rows = []
        for i, vessel, at, lon, lat in records[k::batches]:
            time = (START + dt.timedelta(seconds=at)).strftime("%d/%m/%Y %H:%M:%S")
            lon = "NaN" if lon != lon else lon
            rows.append((i, "aisdata", 0, i, START,
                         f'{{"t": "{time}", "mmsi": {vessel}, "lon": {lon}, "lat": {lat}, "speed": 1.0, "course": 2.0}}'))
        if k == 0:
            rows.append((len(records), "aisdata", 0, len(records), START, '{"t": "broken'))
        schema = "msg_id LONG, topic STRING, kafka_partition INT, kafka_offset LONG, kafka_ts TIMESTAMP, value STRING"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        streams.port_events_job(spark, landing, out)
    found = read_port_patterns(spark, out)
    seconds = (F.unix_seconds("t") - int(START.replace(tzinfo=dt.timezone.utc).timestamp())).alias("at")
    assert sorted(tuple(r) for r in found.select("mmsi", "kind", seconds).collect()) == expected_events(records)
    assert found.filter("message NOT LIKE 'Vessel % port at %'").count() == 0
    assert [r.value for r in spark.read.parquet(f"{out}/quarantine").collect()] == ['{"t": "broken']


def test_every_late_report_and_every_batch_is_counted(spark):
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", 2)
    landing, out = scratch_path(spark, "landing"), scratch_path(spark, "late")
    log = ProgressLog(spark, f"{out}/progress")
    schema = "report_id LONG, t TIMESTAMP, mmsi INT, lon DOUBLE, lat DOUBLE, speed DOUBLE, course DOUBLE"
    try:
        # The last batch holds five late reports of one vessel in one window, and one in time.
        for k, seconds in enumerate([[0], [100], [200], [300], [5, 5, 6, 7, 8, 301]]):
            rows = [(10 * k + i, START + dt.timedelta(seconds=s), 7, 10.0, 55.0, 1.0, 2.0) for i, s in enumerate(seconds)]
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
            streams.late_rows_job(spark, landing, out, log)
    finally:
        log.close()
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    found = log.late_rows().collect()
    assert sum(r.dropped_rows for r in found) == 5
    assert sum(r.input_rows for r in found) == 10
    assert len({r.batch_id for r in found}) == len(found) >= 5
