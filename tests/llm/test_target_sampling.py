"""Drawing by importance weights against a plain Python version."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from tidewater.llm import target_sampling
from tidewater.llm.target_sampling import draw_like, nth_key


def features(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(rows, target, percent):
    found = {i: features(t) for i, t in rows}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for x in target for b in features(x)[1])
    big_s, big_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (big_s + 10000) / ((s[b] + 1) * (big_t + 10000))))
    out = {}
    for i, (_, f) in found.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        out[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((-out[i][2], i) for i, (n, _) in found.items() if n >= 20)
    for rank, (_, i) in enumerate(able[: percent * len(able) // 100], 1):
        out[i][3] = rank
    return {i: tuple(v) for i, v in out.items()}


def result(docs, target, percent):
    return {r.doc_id: tuple(r)[1:] for r in draw_like(docs, target, percent).collect()}


@pytest.fixture
def small_steps(monkeypatch):
    """Tasks read these in workers of their own; the selection on the driver takes all its rounds."""
    monkeypatch.setattr(target_sampling, "FEW_KEYS", 9)


@pytest.mark.parametrize("percent", [5, 60])
def test_matches_plain_version(spark, documents, odd_texts, small_steps, percent):
    target = ["The ship sails", None, "tide 12 漢字 tide 12", ""]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    assert result(documents(odd_texts), table, percent) == expected(odd_texts, target, percent)


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = "Über die  See, 12 ships sail -- and a\tvery-long_word" * 9
    whole = sorted(features(text)[1])
    monkeypatch.setattr(target_sampling, "_PIECE_BYTES", 5)
    pieces = list(target_sampling._buckets(text))
    assert sum(n for n, _ in pieces) == features(text)[0] and len(pieces) > 20
    assert sorted(b for _, found in pieces for b in found.tolist()) == whole


def test_nth_key_with_ties(spark, small_steps):
    r = random.Random(2)
    rows = [(r.randint(-3, 3), r.randint(0, 5)) for _ in range(300)]
    keys = spark.createDataFrame(rows, "cost long, id long").repartition(7)
    for n in (1, 150, 300):
        assert nth_key(keys, n) == sorted(rows)[n - 1]
    with pytest.raises(ValueError):
        nth_key(keys, 301)


def test_empty_and_repeated_rows(spark, documents):
    target = spark.createDataFrame([], "item_id long, text string")
    assert result(documents([]), target, 50) == {}
    text = "one more time " * 10
    rows = draw_like(documents([(1, text)] * 4 + [(None, text), (2, None)]), target, 40).collect()
    assert sorted(r.rank for r in rows if r.rank) == [1, 2] and len(rows) == 6


def test_clashing_columns(spark):
    docs = spark.createDataFrame([(3, "a b " * 20, 7, 8, 9)], "doc_id long, text string, id long, cost long, rank long")
    assert [tuple(r) for r in draw_like(docs, docs, 100).select("doc_id", "rank").collect()] == [(3, 1)]
