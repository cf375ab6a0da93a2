"""Ranked lexical search: each query's best documents by summed term impacts, without scoring them all.

An index holds one row for each block of documents: its distinct terms, and for each the documents
that hold it and how often.  A term is a 64-bit hash of a maximal run of letters, digits and
characters beyond ASCII, with A-Z lower-cased.

Search first looks up the queries' terms in every block and stores their lists with impacts, the
exact shares of a document's score.  Each query's terms are paired, strongest with strongest, and for
every pair the block also gets the largest joint impact that one of its documents reaches: the
maximum over the intersection of the two lists, or of a single term.  That bounds a pair more tightly
than the sum of its terms' maxima, since the documents where both peak are rarely the same.

A task goes from block to block and keeps each query's lowest score that is still among the best.  A
block whose bounds add up to less is skipped.  In the others, pairs are read from the highest bound
down until what is left can't lift a new document to that score; from there on only documents found so
far are looked up, and those that can't get there any more are dropped.

Null text holds no terms, in documents and in queries, and such queries find nothing.  Every row of the
documents counts, repeated ones too.  Queries with the same id are one query with all their terms, and
those without an id are left out.  A document without an id is known by its text, and has a null id in
the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.documents import identified, stored
from tidewater.llm.words import ALPHANUMERIC, blocks, split_words
from tidewater.sources.tables import read_table

#: Terms of the queries that are looked up in one pass over the index.
TERMS_AT_ONCE = 200_000
#: Blocks in a file of the index; each takes several MB.
BLOCKS_PER_FILE = 4
_INDEX = "ids array<long>, doc_ids array<long>, lengths array<long>, terms array<long>, sizes array<int>, docs array<int>, counts array<int>"
_LISTS = "ids array<long>, doc_ids array<long>, found array<int>, sizes array<int>, docs array<int>, impacts array<long>, joint array<long>"


def _row(schema: str, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """One row whose columns are these whole arrays, with the types of the schema."""
    kinds = {c.split()[0]: pa.int64() if "long" in c else pa.int32() for c in schema.split(", ")}
    whole = [pa.array(columns[c], k) if isinstance(columns[c], np.ndarray) else columns[c] for c, k in kinds.items()]
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a) for a in whole], names=list(kinds))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            # Document ids can be null, so they stay in Arrow.
            yield {c: batch[c][i].values if c == "doc_ids" else batch[c][i].values.to_numpy() for c in batch.schema.names}


def _invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        words = split_words(batch["text"], ALPHANUMERIC, lower=True)
        hashes, owners = words.hashes(), words.documents()
        order = np.lexsort((owners, hashes))
        hashes, owners = hashes[order].view(np.int64), owners[order]
        new_term = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
        starts = np.flatnonzero(new_term | np.append(True, owners[1:] != owners[:-1])[: len(hashes)])
        terms = np.flatnonzero(new_term[starts])
        yield _row(_INDEX, ids=batch["id"].to_numpy(), doc_ids=batch["doc_id"], lengths=np.diff(words.first), terms=hashes[starts[terms]],
                   sizes=np.diff(np.append(terms, len(starts))), docs=owners[starts], counts=np.diff(np.append(starts, len(hashes))))


def build_index(docs: DataFrame) -> DataFrame:
    """One row for each block of documents, with its terms' lists one after the other."""
    return identified(docs).mapInArrow(_invert, _INDEX)


def stored_index(docs: DataFrame) -> DataFrame:
    """:func:`build_index`, written as a table that can be read in little memory."""
    return stored(build_index(docs), "index", BLOCKS_PER_FILE)


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        words = split_words(batch["text"], ALPHANUMERIC, lower=True)
        yield pa.RecordBatch.from_arrays([batch["item_id"].take(pa.array(words.documents())), pa.array(words.hashes().view(np.int64))],
                                         names=["item_id", "term"])


@dataclass
class Queries:
    """Some queries: their distinct terms with weights, and each query's terms in pairs.

    A pair is two places in ``terms``, equal ones for a single term.  ``pairs`` holds each once, and
    query q has the pairs ``members[q]``.
    """

    items: list[int]
    terms: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray
    members: list[np.ndarray]

    @classmethod
    def of(cls, terms: dict[int, list[int]], weights: dict[int, int]) -> Queries:
        every = np.array(sorted(weights), np.int64)
        weight = np.array([weights[t] for t in every.tolist()], np.int64)
        numbers: dict[tuple[int, int], int] = {}
        members = []
        for own in terms.values():
            at = np.searchsorted(every, np.array(own, np.int64))
            at = at[np.lexsort((at, -weight[at]))].tolist()
            pairs = [(a, b) for a, b in zip(at[::2], at[1::2] + at[-1:] * (len(at) % 2))]
            members.append(np.array([numbers.setdefault(p, len(numbers)) for p in pairs], np.int64))
        return cls(list(terms), every, weight, np.array(list(numbers), np.int64).reshape(-1, 2), members)


class _Lists:
    """A block's lists of the queries' terms: documents and impacts, by place in ``Queries.terms``."""

    def __init__(self, n_docs: int, found: np.ndarray, sizes: np.ndarray, docs: np.ndarray, impacts: np.ndarray) -> None:
        ends = np.cumsum(sizes, dtype=np.int64)
        self.lists = {t: (docs[a:b], impacts[a:b]) for t, a, b in zip(found.tolist(), (ends - sizes).tolist(), ends.tolist())}
        self.none = docs[:0], impacts[:0]
        self.first = np.zeros(n_docs, np.int64)

    def __call__(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        return self.lists.get(term, self.none)

    def joint(self, a: int, b: int) -> int:
        """The most that two terms (or one, given twice) add to the score of a document."""
        docs, impacts = self(a)
        most = impacts.max(initial=0)
        if a != b and b in self.lists:
            self.first[docs] = impacts
            more, further = self(b)
            most = max(most, (self.first[more] + further).max())
            self.first[docs] = 0
        return int(most)


def _impacts(queries: Queries, n_docs: int, n_terms: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each block's lists of the queries' terms with impacts, and the largest joint impact of each pair."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            near = np.searchsorted(queries.terms, row["terms"])
            asked = np.append(queries.terms, 0)[near] == row["terms"]
            asked &= near < len(queries.terms)
            chosen = np.repeat(asked, row["sizes"])
            found, sizes, docs, counts = near[asked], row["sizes"][asked], row["docs"][chosen], row["counts"][chosen].astype(np.int64)
            length = 100 - 50 + 50 * row["lengths"] * n_docs // max(n_terms, 1)
            impacts = np.repeat(queries.weights[found], sizes) * (1_000_000_000 * counts // (1000 * counts + 20 * length[docs]))
            lists = _Lists(len(row["ids"]), found, sizes, docs, impacts)
            joint = np.array([lists.joint(a, b) for a, b in queries.pairs.tolist()], np.int64)
            yield _row(_LISTS, ids=row["ids"], doc_ids=row["doc_ids"], found=found, sizes=sizes, docs=docs, impacts=impacts, joint=joint)

    return look_up


def _best_of_block(lists: _Lists, pairs: np.ndarray, bounds: np.ndarray, needed: int, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a block, and their scores, that reach the needed score."""
    order = np.argsort(-bounds, kind="stable")
    # What all pairs from here on can add to a score.
    rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
    scores = np.zeros(n_docs, np.int64)
    found: np.ndarray | None = None
    for k, pair in enumerate(order.tolist()):
        if found is None and rest[k] < needed:
            found = np.flatnonzero(scores)
        if found is not None:
            found = found[scores[found] + rest[k] >= needed]
            if not len(found):
                break
        for term in dict.fromkeys(pairs[pair].tolist()):
            docs, impacts = lists(term)
            if found is None:
                scores[docs] += impacts
            elif len(docs):
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                scores[found] += np.where(docs[at] == found, impacts[at], 0)
    found = np.flatnonzero(scores) if found is None else found
    found = found[scores[found] >= needed]
    return found, scores[found]


def _search(queries: Queries, top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each block's best documents for every query, ``top`` at most."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A score of 0 finds nothing, so at least 1 is needed.
        needed = [1] * len(queries.items)
        highest = [np.empty(0, np.int64)] * len(queries.items)
        for row in _rows(batches):
            ids = row["ids"]
            lists = _Lists(len(ids), *(row[c] for c in ("found", "sizes", "docs", "impacts")))
            for q, pairs in enumerate(queries.members):
                bounds = row["joint"][pairs]
                if bounds.sum() < needed[q]:
                    continue
                found, scores = _best_of_block(lists, queries.pairs[pairs], bounds, needed[q], len(ids))
                best = np.lexsort((ids[found], -scores))[:top]
                highest[q] = np.sort(np.append(highest[q], scores[best]))[-top:]
                if len(highest[q]) == top:
                    needed[q] = int(highest[q][0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(best), queries.items[q])), pa.array(ids[found[best]]), row["doc_ids"].take(pa.array(found[best])),
                     pa.array(scores[best])], names=["item_id", "id", "doc_id", "score"])

    return search


def _queries(index: DataFrame, terms: DataFrame, n_docs: int) -> Queries:
    """The queries of ``item_id, term``, with weights from the number of documents that hold each term."""
    asked = terms.select("term").distinct()
    holding = (index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")).select("t.terms", "t.sizes")
               .join(asked, F.col("terms") == F.col("term")).groupBy("term").agg(F.sum("sizes").alias("df")))
    weights = {r.term: int(np.floor(1000 * np.log((2.0 * n_docs + 2) / (2.0 * r.df + 1)))) for r in holding.collect()}
    own = {r.item_id: sorted(t for t in r.terms if t in weights) for r in terms.groupBy("item_id").agg(F.collect_set("term").alias("terms")).collect()}
    return Queries.of({q: t for q, t in sorted(own.items()) if t}, weights)


def search(index: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` best documents of each query (``item_id, text``), equal scores by document id.

    ``index`` comes from :func:`stored_index`.  Queries are taken in groups of about ``TERMS_AT_ONCE`` terms, which bounds what
    a task holds of them.
    """
    n_docs, n_terms = index.select(F.explode("lengths").alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    terms = items.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).filter("item_id is not null")
    terms = stored(terms.mapInArrow(_query_terms, "item_id long, term long").distinct(), "query-terms")
    groups = max(1, -(-terms.count() // TERMS_AT_ONCE))
    found = []
    for group in range(groups):
        queries = _queries(index, terms.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group), n_docs)
        if not queries.items:
            continue
        lists = stored(index.mapInArrow(_impacts(queries, n_docs, n_terms), _LISTS), "query-lists", BLOCKS_PER_FILE)
        found.append(lists.mapInArrow(_search(queries, top), "item_id long, id long, doc_id long, score long"))
    if not found:
        return items.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    ranking = Window.partitionBy("item_id").orderBy(F.desc("score"), "id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(ranking)).filter(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def corpus_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 best of ``documents`` for each text of ``benchmark``."""
    return search(stored_index(read_table(spark, root, "documents")), read_table(spark, root, "benchmark"))
