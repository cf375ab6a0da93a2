"""Licence templates: optional and replaceable parts, and phrase counts against a plain search."""

from __future__ import annotations

import re

import pytest

from tidewater.llm.licenses import PHRASES, TEMPLATES, Automaton, _hashes, license_matches, license_summary


@pytest.mark.parametrize(("template", "text", "length"), [
    ("a b [c d] e", "a b e", 3), ("a b [c d] e", "A, b c-d E f", 5), ("a b [c d] e", "a b c e", 0), ("a b [c [x] d] e", "a b c x d e", 6),
    ("a b {2} c", "a b c", 3), ("a b {2} c", "a b x c", 4), ("a b {2} c", "a b x y c", 5), ("a b {2} c", "a b x y z c", 0),
    ("a b {2} c", "a b c c", 4), ("a b [c] [d]", "a b d", 3), ("a b [c]", "a b", 2), ("a b", "a", 0),
    ("a b [{2}] [c] d", "a b x d", 4), ("a b [c] {1} d", "a b d d", 4), ("a b [[c] d] e", "a b d e", 4),
])
def test_automaton(template, text, length):
    assert Automaton(template).match(_hashes(text)) == length


def test_unclosed_part():
    with pytest.raises(ValueError):
        Automaton("a b [c")


def summary(documents, rows):
    return {r.doc_id: r for r in license_summary(license_matches(documents(rows))).collect()}


def test_phrases_match_plain_search(documents, odd_texts):
    rows = [*odd_texts, (500, "All rights reserved. CC BY-NC 4.0; cc\nby cc by"), (501, "general public licensed, GENERAL PUBLIC LICENSE"),
            (502, "all rights"), (503, "reserved"), (504, "allrights reserved all rights é reserved")]
    got = summary(documents, rows)
    for i, text in rows:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(w)) if w[k : k + len(phrase.split())] == phrase.split()]
        r = got[i]
        assert (r.n_words, r.n_base) == (len(w), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places})) and 0 <= r.score <= 1


def test_whole_licence_with_names_filled_in(documents):
    mit = next(t for t in TEMPLATES if t.startswith("permission is hereby"))
    text = re.sub(r"\{\d+\}", "the harbour office", mit).replace("[", "").replace("]", "").upper()
    got = summary(documents, [(1, f"x {text} y"), (2, text.replace("FREE OF CHARGE", "FOR A FEE")), (3, "Released under the MIT License.")])
    assert got[1].labels == "mit" and got[1].score > 0.98 and got[1].base_labels == ""
    assert got[2].labels == "" and got[2].score == 0
    assert got[3].labels == "mit"


def test_notices_and_empty_table(documents):
    got = summary(documents, [(1, "This work is licensed under the GNU General Public License, version 3. Licensed under CC BY-NC 4.0.")])[1]
    assert got.labels == "cc-by,cc-by-nc,gpl,gpl-3" and got.base_labels == "cc-by,gpl"
    assert summary(documents, []) == {}
