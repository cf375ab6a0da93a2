"""Mixing: shares near the targets, the same draw on every run, and no Python in the plan."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.llm.source_mix import mix_sources, poisson_tables, source_rates

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def corpus(documents):
    sources = ["hot"] * 3000 + ["small"] * 300 + [None] * 900
    return documents([(i, "w" * 9, s) for i, s in enumerate(sources)], SCHEMA)


def test_shares_follow_the_weights(corpus):
    got = Counter(r.source for r in mix_sources(corpus, {"hot": 1, "small": 1}).collect())
    assert got[None] == 0 and abs(got["hot"] - 2100) < 200 and abs(got["small"] - 2100) < 200


def test_default_lifts_small_sources(corpus):
    got = Counter(r.source for r in mix_sources(corpus).collect())
    assert got["hot"] < 3000 and got["small"] > 350 and got[None] > 900


def test_rerun_gives_the_same_mix_and_copies_count_up(corpus):
    a, b = (sorted((r.doc_id, r.copy) for r in mix_sources(corpus.repartition(n), {"small": 1.0}).collect()) for n in (2, 5))
    assert a == b
    most = Counter(i for i, _ in a)
    assert all(c <= most[i] for i, c in a) and len(set(a)) == len(a)


def test_distribution_is_poisson(spark):
    t = poisson_tables(spark.createDataFrame([("a", 2.0), ("b", 40.0), ("c", 0.0)], "mix_source string, rate double")).collect()
    assert [r.steps for r in t] == [1, 3, 1]
    assert t[0].cdf[0] == pytest.approx(0.135335283) and t[0].cdf[2] == pytest.approx(0.676676416)
    assert all(abs(r.cdf[-1] - 1) < 1e-12 for r in t) and t[2].cdf[0] == 1


def test_order_is_shuffled(corpus):
    ids = [r.doc_id for r in mix_sources(corpus, {"hot": 1}).collect()]
    assert abs(sum(ids[:500]) / 500 - 1500) < 150


def test_odd_tables(documents):
    assert mix_sources(documents([], SCHEMA)).count() == 0
    docs = documents([(None, None, "a"), (1, "", "a"), (1, "", "a")], SCHEMA).withColumn("copy", F.lit("x")).withColumn("id", F.lit("y"))
    assert mix_sources(docs, {}).count() == 0
    assert mix_sources(docs).columns == ["doc_id", "text", "source", "id", "copy"]
    assert source_rates(docs).collect()[0].rate == pytest.approx(1)


def test_plan_has_no_python(corpus):
    plan = mix_sources(corpus)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
