"""Language scores: probabilities sum to one, learning helps, rare tokens depend on their context, and odd texts have defined scores."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidewater.llm import pseudo_likelihood as pl
from tidewater.llm.token_files import default_tokenizer

#: Common words, and rare companions of two of them; with the space before it, each is a single token.
WORDS = " time people water house world school night story money music".split()
COMPANIONS = {"time": "castle", "music": "engine"}


def patterned(n, seed):
    """Made-up text in which each word tells the next, and two words are sometimes followed by a companion of their own."""
    r, out = random.Random(seed), []
    k = r.randrange(10)
    while len(out) < n:
        out.append(WORDS[k])
        if WORDS[k] in COMPANIONS and r.random() < 0.1:
            out.append(COMPANIONS[WORDS[k]])
        k = (k * 7 + r.randint(0, 1)) % 10
    return out


def learned(docs):
    return pl.learn_language(pl.tokenized(docs, default_tokenizer()), pl.vocabulary_size(default_tokenizer()))


@pytest.fixture(scope="module")
def model(documents):
    return learned(documents([(i, " ".join(patterned(300, i))) for i in range(1500)]))


def scores(documents, rows, model, partitions=3):
    return {r.doc_id: r for r in pl.score_language(pl.tokenized(documents(rows, partitions=partitions), default_tokenizer()), model).collect()}


def test_usual_text_scores_higher_than_shuffled(documents, model):
    text = patterned(400, 9999)
    mixed = random.Random(1).sample(text, len(text))
    got = scores(documents, [(1, " ".join(text)), (2, " ".join(mixed)), (3, " ".join(f"x{k}" for k in range(400)))], model)
    assert got[1].mean_log_likelihood > got[2].mean_log_likelihood + 0.5 > got[3].mean_log_likelihood


def test_rare_token_out_of_place_lowers_the_score(documents, model):
    text = " ".join(patterned(2000, 77))
    swapped = text.replace("castle", "?").replace("engine", "castle").replace("?", "engine")
    got = scores(documents, [(1, text), (2, swapped)], model)
    assert got[1].n_tokens == got[2].n_tokens
    assert got[1].log_likelihood > got[2].log_likelihood + text.count("castle") + text.count("engine")


def test_probabilities_of_all_tokens_sum_to_one(model):
    for around in (model.leaf[[3, 4, 5, 6]], np.array([0, model.leaf[640], model.leaf[1660], 0])):
        logs = model.log_probabilities(np.tile(around, (len(model.leaf), 1)), model.leaf)
        assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4)


def test_steps_follow_the_gradient():
    """A small step changes the log-probability by what its derivative, taken by differences, tells."""
    net = pl.Network.fresh(np.array([5, 3, 0, 9, 1]))
    around, leaves = net.leaf[np.array([[0, 1, 3, 4], [3, 3, 0, 1]])], net.leaf[[3, 1]]
    net.rows[1:8, :-1] = np.random.RandomState(2).normal(size=(7, pl.WIDTH - 1)) * 0.3
    moved = pl.Network(net.leaf, net.rows.copy(), np.full(len(net.rows), 1e12, np.float32))
    moved.learn(around, leaves, 1e6, np.zeros(len(net.rows)))  # every row moves by its gradient
    gradient = moved.rows.astype(float) - net.rows
    for row, column in [(1, 0), (int(leaves[0]) >> 1, 15), (int(net.leaf[3]), 4), (len(net.rows) - 1, 2), (2 * net.size + 20, 3)]:
        total = []
        for change in (0.01, -0.01):
            other = pl.Network(net.leaf, net.rows.copy(), net.squares)
            other.rows[row, column] += change
            total.append(other.log_probabilities(around, leaves).sum())
        assert gradient[row, column] == pytest.approx((total[0] - total[1]) / 0.02, abs=2e-3)


def test_counts_cover_the_whole_corpus(documents):
    tokens = pl.tokenized(documents([(i, " water water night") for i in range(50)]), default_tokenizer())
    assert sorted(pl.token_counts(tokens, 60_000))[-3:] == [0, 50, 100]


def test_every_document_trains_the_network(documents):
    for i in range(4):
        net = learned(documents([(i, " ".join(patterned(300, i)))], partitions=1))
        assert net.squares.max() > 0.02


def test_odd_texts(documents, odd_texts, model):
    one, many = (scores(documents, odd_texts, model, n) for n in (1, 5))
    assert len(one) == len(odd_texts)
    for i, text in odd_texts:
        assert (one[i].n_tokens > 0) == bool(text) and one[i].log_likelihood == pytest.approx(many[i].log_likelihood, abs=1e-2)
    assert one[0].log_likelihood == 0 and one[0].mean_log_likelihood is None


def test_empty_corpus(documents):
    model = learned(documents([]))
    got = scores(documents, [(1, "any word")], model)[1]
    assert got.mean_log_likelihood == pytest.approx(-np.log(len(model.leaf)), rel=1e-3)
