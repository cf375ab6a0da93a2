"""Repeated passages against a plain Python version."""

from __future__ import annotations

import random
import re

import pytest

from tidewater.llm.passage_dedup import remove_repeated_passages


def expected(rows, length):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    seen, out = set(), {}
    for i in sorted(words):
        w, gone = words[i], set()
        for s in range(len(w) - length + 1):
            run = tuple(w[s : s + length])
            if run in seen:
                gone.update(range(s, s + length))
            seen.add(run)
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def result(docs, length):
    return {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs, length).collect()}


@pytest.mark.parametrize("length", [4, 20])
def test_matches_plain_version(documents, odd_texts, length):
    assert result(documents(odd_texts), length) == expected(odd_texts, length)


def test_shared_passages_over_many_partitions(spark, documents):
    r = random.Random(2)
    passages = [" ".join(r.choices("abcdefgh", k=r.randint(5, 40))) for _ in range(12)]
    rows = [(i, " ".join(r.choices(passages, k=3) + [str(i)])) for i in range(400)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert result(documents(rows), 8) == expected(rows, 8)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_intervals_are_maximal(documents):
    text = " ".join(map(str, range(30)))
    got = {r.doc_id: r.removed for r in remove_repeated_passages(documents([(1, text), (2, "x " + text + " y")])).collect()}
    assert got[1] == [] and [(s.begin, s.end) for s in got[2]] == [(1, 31)]


def test_empty_and_repeated_rows(documents):
    assert result(documents([]), 20) == {}
    text = " ".join(map(str, range(30)))
    assert [r.n_removed for r in remove_repeated_passages(documents([(1, text), (1, text)])).collect()] == [0, 0]
    assert sorted(r.n_removed for r in remove_repeated_passages(documents([(None, text), (1, text)])).collect()) == [0, 30]
