"""Plan shapes: no batch job pairs rows without a join key."""

from __future__ import annotations

import inspect

import pytest

from tidewater.plans import batch
from tidewater.sources import bus

JOBS = sorted(name for name, fn in inspect.getmembers(batch, inspect.isfunction)
              if not name.startswith("_") and fn.__module__ == batch.__name__
              and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"])


def test_every_job_is_listed():
    assert len(JOBS) >= 50


@pytest.mark.parametrize("name", JOBS)
def test_no_all_pairs_join(spark, small_dir, name):
    plan = getattr(batch, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [batch.speed_outliers, batch.path_outliers])
def test_reports_are_not_shuffled_for_small_statistics(spark, small_dir, job):
    assert "Exchange hashpartitioning" not in job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()


def test_box_bounds_reach_the_scan(spark, small_dir):
    df = batch.trajectory_at_box(spark, small_dir)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    pushed = [line for line in df._jdf.queryExecution().explainString(mode).split("\n") if "PushedFilters" in line]
    assert pushed
    for bound in ("GreaterThanOrEqual(lon,", "LessThanOrEqual(lon,", "GreaterThanOrEqual(lat,", "LessThanOrEqual(lat,"):
        assert any(bound in line for line in pushed), bound


def test_bus_records_are_parsed_once(spark):
    records = spark.range(3).selectExpr("id AS msg_id", "'aisdata' AS topic", "string(id) AS value")
    plan = bus.decode_ais(records)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_to_timestamp") <= 3
    assert plan.count("from_json") <= 2
