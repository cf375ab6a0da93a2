"""Streams keep their state in few partitions, and records are parsed once."""

from __future__ import annotations

import pytest

from tidewater.plans import streams
from tidewater.session import scratch_path
from tidewater.sources import bus
from tidewater.sources.tables import read_table

#: A made-up report.
RECORD = '{"t": "01/03/2011 00:00:%02d", "mmsi": %d, "lon": 10.5, "lat": 55.5, "speed": 3.0, "course": 90.0}'


@pytest.fixture(scope="module")
def landing(spark):
    path = scratch_path(spark, "landing")
    spark.createDataFrame([(i, bus.REPORT_TOPIC, RECORD % (i, i % 7)) for i in range(60)], "msg_id long, topic string, value string").write.parquet(path)
    return path


@pytest.mark.parametrize("job", ["avg_speed_job", "heatmap_fixed_job", "port_outside_sliding_job"])
def test_state_has_few_partitions(spark, small_dir, landing, job):
    name, before = "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    most = max(streams.LEAST_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    spark.conf.set(name, most + 10)
    try:
        inputs = [read_table(spark, small_dir, "grid_cells")] if job == "heatmap_fixed_job" else []
        query = getattr(streams, job)(spark, landing, *inputs, scratch_path(spark, job))[-1]
        assert {state.numShufflePartitions for p in query.recentProgress for state in p.stateOperators} == {most}
        assert spark.conf.get(name) == str(most + 10)
    finally:
        spark.conf.set(name, before)


def test_records_are_parsed_once(spark, small_dir):
    decoded = bus.decode_ais(read_table(spark, small_dir, "ais_messages"))
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
