"""Line dedup against a plain Python version, and a line so frequent that it spans partitions."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidewater.llm.line_dedup import keep_lines, line_bitmaps


def expected(rows, min_chars=20, min_docs=3):
    keys = lambda text: [l.strip(" \t\n\x0b\f\r").translate({i: i + 32 for i in range(65, 91)}) for l in (text or "").split("\n")]
    holders = defaultdict(set)
    for i, text in rows:
        for k in keys(text):
            if len(k) >= min_chars:
                holders[k].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [l for l, k in zip(lines, keys(text)) if len(holders[k]) < min_docs or i == max(holders[k])]
        out[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def result(docs):
    got = keep_lines(docs, line_bitmaps(docs)).withColumn("d", F.sha2(F.encode("text", "UTF-8"), 256)).collect()
    return [(r.doc_id, (r.n_lines, r.n_dropped, r.d)) for r in got]


def test_matches_plain_version(documents, odd_texts):
    assert dict(result(documents(odd_texts))) == expected(odd_texts)


@pytest.mark.parametrize("copies", [2, 3, 900])
def test_frequent_line_over_many_partitions(spark, documents, copies):
    rows = [(i, f"this line is in every document\nown line number {i} of the text\nthis line is in every document") for i in range(copies)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert dict(result(documents(rows))) == expected(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_empty_repeated_and_unnamed(spark, documents):
    assert result(documents([])) == []
    line = "a line that is long enough"
    docs = documents([(5, line), (5, line), (5, line), (6, line)])
    assert [r[1][1] for r in result(docs)] == [0] * 4
    got = keep_lines(d := documents([(None, line), (1, line), (2, line)]), line_bitmaps(d)).collect()
    assert {r.doc_id: r.n_dropped for r in got} == {None: 1, 1: 1, 2: 0}


def test_other_columns_may_have_any_name(documents):
    docs = documents([(1, "x", "y"), (2, None, None)], "doc_id long, text string, line string")
    assert {r[0] for r in result(docs.withColumn("id", F.lit(1)).withColumn("keep", F.lit(2)))} == {1, 2}
