"""Benchmark leaks: planted passages are found, with edits up to the budget, and nothing else."""

from __future__ import annotations

import random

import pytest

from tidewater.llm.decontaminate import benchmark_leaks

ITEM = "item_id long, text string"


@pytest.fixture(scope="module")
def words():
    r = random.Random(3)
    return lambda n: " ".join("".join(r.choices("aeiorstnlh", k=r.randint(1, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def items(words):
    return [(i, words(n).capitalize() + ".") for i, n in enumerate([8, 15, 40, 200])]


def found(documents, docs, items):
    return {(r.doc_id, r.item_id): r for r in benchmark_leaks(documents(docs), documents(items, ITEM)).collect()}


def test_whole_passages_and_their_places(documents, words, items):
    docs = [(10 + i, f"é{words(300)} {text} {words(200)}") for i, text in items] + [(99, words(2000))]
    got = found(documents, docs, items)
    assert set(got) == {(10 + i, i) for i, _ in items}
    for i, text in items:
        r, doc = got[10 + i, i], dict(docs)[10 + i]
        assert r.coverage == 1 and r.edits == 0 and doc[r.begin : r.end].strip(" .") == text.strip(" .")


def test_edits_case_and_line_breaks(documents, words, items):
    r = random.Random(4)
    docs = []
    for n, rate in enumerate([40, 40, 40, 5]):
        text = list(items[2][1].upper().replace(" ", " \n"))
        for k in range(7, len(text), rate):
            text[k] = r.choice(["", "q", text[k] + "zz"]) if rate == 5 else r.choice(["", "q", text[k] + "z"])
        docs.append((n, words(50) + " " + "".join(text) + " " + words(50)))
    got = found(documents, docs, items)
    assert set(got) == {(0, 2), (1, 2), (2, 2)} and all(x.edits > 0 for x in got.values())


def test_part_of_a_long_item(documents, words, items):
    part = items[3][1][300:600]
    got = found(documents, [(1, f"{words(30)} {part} {words(30)}"), (2, part[:50])], items)
    assert set(got) == {(1, 3)} and 0 < got[1, 3].coverage < 1


def test_quotes_are_found_wherever_they_begin(documents, words):
    text = words(150)[:394].strip()
    docs = [(at, f"{words(30)} {text[at : at + 127]} {words(30)}") for at in range(len(text) - 126)]
    assert set(found(documents, docs, [(1, text)])) == {(at, 1) for at, _ in docs}


def test_odd_rows(documents, items, odd_texts):
    odd_items = [(7, None), (8, ""), (9, "too short"), (None, "one item that lacks its number"), (6, "twice the same"), (6, "twice the same")]
    docs = [*odd_texts, (500, "one item that lacks its number"), (501, "Twice the same"), (501, "Twice the same"), (None, "twice, the same!")]
    assert set(found(documents, docs, odd_items)) == {(500, None), (501, 6), (None, 6)}
    assert found(documents, [], items) == {} and found(documents, docs, []) == {}


def test_passage_across_two_documents_is_none(spark, documents, items):
    text = items[1][1]
    docs = documents([(1, text[: len(text) // 2]), (2, text[len(text) // 2 :]), (3, text)], partitions=1)
    assert [r.doc_id for r in benchmark_leaks(docs, documents(items, ITEM)).collect()] == [3]
