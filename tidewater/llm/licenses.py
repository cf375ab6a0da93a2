"""Finding licence texts and notices in documents by templates.

A template is the wording of a licence with two marks: ``[...]`` may be missing, and ``{n}`` stands
for up to n words of any kind (a name, a date).  Each template becomes an automaton over words; a
place in a text matches if all other words stand there exactly, in order.  Case (A-Z), punctuation
and line breaks don't count.

Null and empty texts have no words and no matches.  Every row gets its own result, repeated or not.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import ALPHANUMERIC, blocks, split_words, windows
from tidewater.sources.tables import read_table

#: Phrases that are counted in every text, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Wording of common licences and notices, with their labels.
TEMPLATES = {
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "creative commons attribution [{2}] [4.0 international] license": "cc-by",
    "gnu general public license [as published by the free software foundation,] [either] version 3": "gpl-3",
    "gnu general public license [as published by the free software foundation,] [either] version 2": "gpl-2",
    "under the apache license, version 2.0": "apache-2.0",
    "under the [terms of the] mit license": "mit",
    "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
    "files (the software), to deal in the software without restriction, including without limitation the rights to use, copy, "
    "modify, merge, publish, distribute, sublicense, and/or sell copies of the software, and to permit persons to whom the "
    "software is furnished to do so, subject to the following conditions: the above copyright notice and this permission notice "
    "[(including the next paragraph)] shall be included in all copies or substantial portions of the software. [the software is "
    "provided as is, without warranty of any kind, express or implied, including but not limited to the warranties of "
    "merchantability, fitness for a particular purpose and noninfringement. in no event shall {12} be liable for any claim, "
    "damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with "
    "the software or the use or other dealings in the software.]": "mit",
    "permission to use, copy, modify, [and/or] [and] distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
    "redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: [1.] redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer. [2.] redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. [[3.] "
    "neither the name of {12} nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission.]": "bsd",
}


def _hashes(text: str) -> list[int]:
    return split_words(pa.array([text]), ALPHANUMERIC, lower=True).hashes().tolist()


class Automaton:
    """States over words: what each word leads to, what any word leads to, and what needs no word."""

    def __init__(self, template: str) -> None:
        self.word: list[dict[int, int]] = [{}]
        self.any: list[int | None] = [None]
        self.free: list[list[int]] = [[]]
        opened: list[int] = []
        for mark in re.findall(r"\[|\]|\{\d+\}|[^\[\]{}]+", template):
            if mark == "[":
                opened.append(self.last)
            elif mark == "]":
                start = opened.pop()
                self.free[start].append(self._state())
                self.free[self.last - 1].append(self.last)
            elif mark[0] == "{":
                start = self.last
                for state in range(start, start + int(mark[1:-1])):
                    self.any[state] = self._state()
                for state in range(start, self.last):
                    self.free[state].append(self.last)
            else:
                for state, h in enumerate(_hashes(mark), self.last):
                    self.word[state][h] = self._state()
        if opened:
            raise ValueError(f"an optional part isn't closed in {template!r}")

    @property
    def last(self) -> int:
        return len(self.word) - 1

    def _state(self) -> int:
        self.word.append({})
        self.any.append(None)
        self.free.append([])
        return self.last

    def _open(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return states

    def match(self, words: np.ndarray) -> int:
        """Number of words in the longest match at the start of ``words``; 0 if there is none."""
        states, longest = self._open({0}), 0
        for n, h in enumerate(words, 1):
            h = int(h)
            states = self._open({t for s in states for t in (self.word[s].get(h), self.any[s]) if t is not None})
            if not states:
                break
            if self.last in states:
                longest = n
        return longest


def _scan(phrases: Mapping[str, str], templates: Mapping[str, str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_start: dict[int, list[tuple[Automaton, str, bool]]] = {}
        for own, base in ((phrases, True), (templates, False)):
            for template, label in own.items():
                # A template opens with two fixed words, whose hash finds the places where it may match.
                opening = int(windows(np.array(_hashes(re.split(r"[\[{]", template)[0])[:2], np.uint64), 2)[0])
                by_start.setdefault(opening, []).append((Automaton(template), label, base))
        openings = np.sort(np.array(list(by_start), np.uint64))
        maybe = np.zeros(1 << 16, bool)
        maybe[openings >> np.uint64(48)] = True
        for batch in blocks(batches):
            words = split_words(batch["text"], ALPHANUMERIC, lower=True)
            hashes = words.hashes()
            pairs = windows(hashes, 2)
            at = np.flatnonzero(maybe[pairs >> np.uint64(48)])
            at = at[np.isin(pairs[at], openings)]
            docs = np.searchsorted(words.first, at, "right") - 1
            found: dict[int, list[dict]] = {}
            for place, d in zip(at.tolist(), docs.tolist()):
                start, end = int(words.first[d]), int(words.first[d + 1])
                for automaton, label, base in by_start[int(pairs[place])]:
                    if n := automaton.match(hashes[place:end]):
                        found.setdefault(d, []).append({"label": label, "base": base, "begin": place - start, "end": place - start + n})
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(words.first)), pa.array([found.get(d, []) for d in range(batch.num_rows)], _MATCHES)],
                names=["doc_id", "n_words", "matches"])

    return scan


_MATCHES = pa.list_(pa.struct([("label", pa.string()), ("base", pa.bool_()), ("begin", pa.int64()), ("end", pa.int64())]))


def license_matches(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """``doc_id, n_words, matches``: every place of a text where a phrase (``base``) or template stands, as an interval of words."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _scan(phrases, templates), "doc_id long, n_words long, matches array<struct<label string, base boolean, begin long, end long>>")


def license_summary(matches: DataFrame) -> DataFrame:
    """Labels and counts per document; ``score`` is the share of its words that belong to licence wording."""
    base = F.filter("matches", lambda m: m["base"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["begin"], m["end"])))
    # Words in the union of the intervals, counted from left to right.
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reached"))
    covered = F.aggregate(spans, zero, lambda acc, s: F.struct(
        (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["begin"], acc["reached"]))).alias("n"),
        F.greatest(acc["reached"], s["end"]).alias("reached")))["n"]
    return (matches.withColumn("found", base).select(
        "doc_id", "n_words", F.size("found").cast("long").alias("n_base"),
        F.array_min(F.col("found")["begin"]).alias("first_word"), F.array_max(F.col("found")["begin"]).alias("last_word"),
        labels(F.col("found")).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        (covered / F.greatest("n_words", F.lit(1))).alias("score")))


def corpus_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of each of ``documents``."""
    return license_summary(license_matches(read_table(spark, root, "documents")))
