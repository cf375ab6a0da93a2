"""Nearest vectors against products of all pairs in double precision."""

from __future__ import annotations

import numpy as np
import pytest

from tidewater.llm import nearest
from tidewater.llm.nearest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>"


def expected(rows, queries, k):
    rows = {i: np.array(v, np.float32).astype(float) for i, v in rows
            if i is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    out = {}
    for q in queries:
        if q in rows:
            near = sorted((-float(rows[q] @ v), i) for i, v in rows.items() if i != q and len(v) == len(rows[q]))[:k]
            out[q] = [(i, pytest.approx(-s, rel=1e-12, abs=1e-12)) for s, i in near]
    return {q: v for q, v in out.items() if v}


def result(docs, queries, k):
    out = {}
    for r in nearest_vectors(docs, docs.filter(docs.vec_id.isin(queries)), k).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("k", [1, 20])
def test_matches_all_pairs_over_many_blocks(documents, monkeypatch, k):
    monkeypatch.setattr(nearest, "QUERIES_IN_BLOCK", 8)
    monkeypatch.setattr(nearest, "CANDIDATES_IN_BLOCK", 40)
    r = np.random.default_rng(1)
    centres = r.normal(size=(6, 16))
    rows = [(i, [float(x) for x in np.float32(centres[i % 6] * r.choice([0.1, 1, 30]) + r.normal(size=16) * 0.01)]) for i in range(400)]
    rows += [(1000 + i, rows[3][1]) for i in range(60)]  # equal vectors, told apart by their ids
    queries = [*range(0, 400, 20), 3, 1000]
    assert result(documents(rows, SCHEMA), queries, k) == expected(rows, queries, k)


def test_odd_vectors(documents):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [0.5, 3.0]), (2, [0.5, 3.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]),
            (8, [None, 1.0]), (None, [1.0, 1.0]), (9, [1.0, 2.0, 3.0]), (10, [-1.0, 0.0]), (11, [1e-40, 1e38])]
    assert result(documents(rows, SCHEMA), list(range(12)), 20) == expected(rows, range(12), 20)
    assert result(documents([], SCHEMA), [1], 20) == {}
