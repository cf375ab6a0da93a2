"""Small tables that the tests of this folder build."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a documents table of (id, text) pairs, in a few partitions."""
    def make(rows, schema: str = SCHEMA, partitions: int = 3):
        full = [(i, t, "en", f"src{(i or 0) % 3}", len(t or "")) for i, t in rows] if schema == SCHEMA else rows
        return spark.createDataFrame(full, schema).repartition(partitions)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts with the oddities that corpora have: nulls, blanks, repeats, long and non-Latin ones."""
    import random

    r = random.Random(5)
    words = ["the", "ship", "Port", "sails", "naïve", "漢字", "a", "of", "12", "x.y", "HARBOUR", "tide"]
    passage = " ".join(r.choices(words, k=30))
    line = "all hands on deck before the tide"
    texts = [None, "", " ", "\n\n", "one", "\ttabs\x0b and\r\nfeeds \n", "a " * 60, passage, passage, passage.upper()]
    for i in range(60):
        body = " ".join(r.choices(words, k=r.randint(1, 80)))
        texts.append({0: f"{line}\n{body}", 1: f"{body} {passage}", 2: f"{body}\n  {line.upper()}\t\n{line}", 3: body}[i % 4])
    texts += [" ".join(r.choices(words, k=30_000)), texts[-1], texts[-2] + " end"]
    return list(enumerate(texts))
