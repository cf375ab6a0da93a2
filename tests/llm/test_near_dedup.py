"""Near-duplicate groups against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tidewater.llm import near_dedup
from tidewater.llm.near_dedup import near_duplicates


def expected(rows):
    sets = {}
    for i, text in rows:
        lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def result(docs):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}


@pytest.fixture(scope="module")
def edited_texts():
    """Made-up texts with copies that drift: each copy changes a few words of the one before or of the first."""
    r = random.Random(11)
    word = lambda: "".join(r.choices("aeinorst", k=4))
    out = []
    for chain in (True, False) * 6:
        base = [word() for _ in range(r.choice([6, 30, 120]))]
        for _ in range(12):
            out.append(" ".join(base))
            changed = list(base)
            for _ in range(r.randint(0, max(1, len(base) // 25))):
                changed[r.randrange(len(base))] = word()
            base = changed if chain else base
            if not chain:
                out.append(" ".join(changed))
    r.shuffle(out)
    return list(enumerate(out))


def test_matches_all_pairs(documents, edited_texts):
    assert result(documents(edited_texts)) == expected(edited_texts)


def test_odd_texts(documents, odd_texts):
    assert result(documents(odd_texts)) == expected(odd_texts)


def test_signature_distance(spark):
    df = spark.createDataFrame([([0] * 12, [0] * 12), ([0] * 12, [1, 1 << 15, -1] + [0] * 9), ([-1] * 12, [0] * 12)], "a array<long>, b array<long>")
    assert [r[0] for r in df.select(near_dedup._distance("a", "b")).collect()] == [0, 6, 48]


def test_empty_and_repeated_rows(documents):
    assert result(documents([])) == {}
    rows = near_duplicates(documents([(4, "a b"), (4, "a b"), (2, "A  b"), (None, None), (9, "")])).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in rows) == [(0, True), (2, True), (4, False), (4, False), (9, True)]


def test_large_buckets_are_compared_in_blocks(documents, monkeypatch):
    """Made-up copies of one text, most too far from each other to be linked."""
    r = random.Random(5)
    word = lambda: "".join(r.choices("aeinorst", k=5))
    base = [word() for _ in range(80)]
    rows = []
    for i in range(60):
        copy = list(base)
        for _ in range(r.randint(1, 4)):
            copy[r.randrange(len(copy))] = word()
        rows.append((i, " ".join(copy)))
    monkeypatch.setattr(near_dedup, "BLOCK_CLASSES", 7)
    assert result(documents(rows)) == expected(rows)


def test_parity_bits_keep_sets_at_the_threshold():
    sizes = np.array([7, 70, 700, 7000])
    assert (near_dedup._most_flipped(sizes, sizes) <= 2 * sizes / 7 + 1e-5).all()
    r = np.random.default_rng(3)
    for n in (70, 700, 7000):
        flips = [np.count_nonzero(np.bincount(r.integers(0, near_dedup.PARITY_BITS, 2 * n // 7)) & 1) for _ in range(200)]
        assert max(flips) <= near_dedup._most_flipped(np.array(n), np.array(n))


def test_only_texts_with_candidate_links_are_shuffled(spark):
    docs = spark.range(20_000).selectExpr("id", "concat('text ', id) AS text")
    ids = spark.range(0, 20_000, 50)
    found = near_dedup._probably_in(docs, ids)
    plan = found._jdf.queryExecution().executedPlan().toString()
    kept = {r.id for r in found.collect()}
    assert kept >= set(range(0, 20_000, 50)) and len(kept) < 500
    assert plan.count("Exchange hashpartitioning") == plan.count("Exchange hashpartitioning(word") == 1
