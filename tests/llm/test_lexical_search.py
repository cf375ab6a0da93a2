"""Ranked search against scores of every document in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tidewater.llm import lexical_search
from tidewater.llm.lexical_search import build_index, search
from tidewater.llm.words import BLOCK_BYTES


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in found]


def expected(rows, items, top):
    held = {i: Counter(terms(t)) for i, t in rows}
    lengths = {i: sum(c.values()) for i, c in held.items()}
    n_docs, n_terms = sum(n > 0 for n in lengths.values()), sum(lengths.values())
    df = Counter(t for c in held.values() for t in c)
    out = set()
    for item, text in items:
        scores = {}
        for i, c in held.items():
            m = 100 - 50 + 50 * lengths[i] * n_docs // n_terms if n_terms else 0
            scores[i] = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
                            for t in set(terms(text)) if t in c)
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:top]
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return out


@pytest.fixture
def items():
    r = random.Random(8)
    words = ["the", "SHIP", "port", "naïve", "漢字", "x", "hands", "deck", "12", "tide", "unheard", "end"]
    return [(1, None), (2, "..."), (3, "Port"), (4, "absent"), *((i, " ".join(r.sample(words, r.randint(2, 9)))) for i in range(5, 25))]


def result(spark, docs, items, top=50):
    return [tuple(r) for r in search(build_index(docs).cache(), spark.createDataFrame(items, "item_id long, text string"), top).collect()]


@pytest.mark.parametrize("top", [3, 50])
def test_matches_all_scores(spark, documents, odd_texts, items, top):
    found = result(spark, documents(odd_texts), items, top)
    assert set(found) == expected(odd_texts, items, top) and len(found) == len(set(found))


def test_groups_of_queries_and_ties(spark, documents, items, monkeypatch):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 60)
    rows = [(i, t) for i, t in enumerate(["port tide", "tide port", "deck", "the ship", ""] * 30)]
    assert set(result(spark, documents(rows), items, 7)) == expected(rows, items, 7)


def test_blocks_below_the_needed_score_are_left_out():
    """A made-up block in which the pair's joint impact, but not the sum of the terms' maxima, is too low."""
    import numpy as np

    lists = lexical_search._Lists(3, np.array([0, 1]), np.array([2, 2]), np.array([0, 1, 1, 2]), np.array([9, 1, 2, 8]))
    assert lists.joint(0, 1) == 9 and lists.joint(0, 0) == 9 and lists.joint(1, 1) == 8 and lists.joint(5, 5) == 0
    pairs = np.array([[0, 1]])
    assert [a.tolist() for a in lexical_search._best_of_block(lists, pairs, np.array([9]), 8, 3)] == [[0, 2], [9, 8]]


def test_stored_index_has_few_blocks_in_a_file(spark, documents):
    """Each made-up text is too long to share a block."""
    index = lexical_search.stored_index(documents([(i, "port tide " * (BLOCK_BYTES // 10 + 1)) for i in range(5)], partitions=1))
    assert sorted(r["count"] for r in index.groupBy("_metadata.file_path").count().collect()) == [1, 4]


def test_empty_tables(spark, documents, items):
    assert result(spark, documents([]), items) == []
    assert result(spark, documents([(1, None)]), items) == []
    assert result(spark, documents([(1, "port")]), []) == []


def test_repeated_rows_and_missing_ids(spark, documents):
    found = result(spark, documents([(1, "port port"), (1, "port port"), (None, "port"), (2, "sea"), (3, "sea")]), [(7, "port"), (7, "port"), (None, "port")])
    assert [(r[0], r[1], r[2]) for r in sorted(found)] == [(7, 1, 1), (7, 2, 1), (7, 3, None)]
