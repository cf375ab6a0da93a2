"""Quality scores: accuracy on held-out documents, and scores that depend on the text alone."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import quality
from tidewater.llm.quality import Network, corpus_quality, learn_quality, score_quality, train


@pytest.fixture(scope="module")
def labelled():
    """Made-up texts: plain ones are good; shouted, cluttered and repetitive ones are not."""
    r = random.Random(8)
    word = lambda: "".join(r.choices("aeinorstlh", k=r.randint(2, 8)))
    spoil = [lambda w: " ".join(x.upper() + "!!" for x in w), lambda w: " | ".join(w), lambda w: " ".join(x for x in w[:5] for _ in range(30))]
    rows = []
    for i in range(400):
        w = [word() for _ in range(r.randint(20, 300))]
        rows.append((i, " ".join(w) + ".", 1) if i % 4 else (i, r.choice(spoil)(w), 0))
    return rows


@pytest.fixture(scope="module")
def net(labelled):
    return train(pa.array([t for _, t, _ in labelled[:300]]), np.array([q for *_, q in labelled[:300]], float), epochs=12)


def test_held_out_accuracy(documents, labelled, net):
    got = {r.doc_id: r.score for r in score_quality(documents([(i, t) for i, t, _ in labelled]), net).collect()}
    assert np.mean([(got[i] >= 0.5) == q for i, _, q in labelled[300:]]) >= 0.95


def test_score_depends_on_the_whole_text_alone(documents, odd_texts, net):
    scores = [{r.doc_id: r.score for r in score_quality(documents(odd_texts, partitions=n), net).collect()} for n in (1, 7)]
    assert scores[0] == pytest.approx(scores[1], abs=1e-5) and len(scores[0]) == len(odd_texts)
    assert scores[0][0] == pytest.approx(scores[0][1]) and all(0 <= s <= 1 for s in scores[0].values())
    clean = "a quiet morning at the harbour with little wind " * 200
    tail = {r.doc_id: r.score for r in score_quality(documents([(1, clean), (2, clean + "BUY!! NOW!! " * 60)]), net).collect()}
    assert tail[2] < tail[1]


def test_gradients(net):
    text, starts, ends = quality._symbols(pa.array(["some words here", "OTHER WORDS!!", "again again again"]))
    good = np.array([1.0, 0.0, 0.0])
    cost = lambda n: -np.mean(np.log(np.where(good == 1, p := n.score(n.pooled(text, starts, ends)[0]), 1 - p)))
    fresh = Network.fresh(2)
    found = quality._gradients(fresh, text, starts, ends, good)
    for values, own in zip((fresh.filters, fresh.bias, fresh.weights, fresh.constant), found):
        place = np.unravel_index(np.abs(own).argmax(), own.shape)
        values[place] += 1e-2
        up = cost(fresh)
        values[place] -= 2e-2
        assert (up - cost(fresh)) / 2e-2 == pytest.approx(own[place], rel=0.05)
        values[place] += 1e-2


def test_labels_missing_or_repeated(documents):
    labels = documents([(1, 1), (1, 1), (2, 0), (3, None), (None, 1), (9, 1)], "doc_id long, quality int")
    docs = documents([(1, "fine"), (1, "fine"), (2, None), (3, "x"), (None, "y")])
    assert quality.labelled_sample(docs, labels)["id"].to_pylist() == [1, 2]
    assert score_quality(docs, learn_quality(docs, labels)).count() == 5
    none = learn_quality(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, none).collect()} == {0.5}
    assert score_quality(documents([]), none).count() == 0


def test_corpus_scores_hold_on_the_held_out_fifth(spark, mid_dir):
    got = corpus_quality(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    held = [r for r in got if r.held_out]
    assert np.mean([r.predicted == r.quality for r in held]) >= 0.9
