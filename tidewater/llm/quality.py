"""Scoring the quality of documents with a small convolutional network over their bytes.

Each byte is a symbol that also says whether its word repeats the word before.  Learned filters, six
symbols wide, pass over overlapping chunks of 256 bytes that cover the whole text.  A chunk's value of a
filter is the mean over the chunk, a text's value is the largest of its chunks, and a logistic
function combines the values into the probability that the text is good.

The network learns from a bounded sample of labelled documents, in numpy; scoring runs in Spark tasks.
Null text counts as empty and gets the score of an empty text.  Repeated rows get equal scores.
Labels that are null or repeated for a document are left out or used once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.documents import small_batches
from tidewater.llm.words import SMALL_BLOCK_BYTES, blocks, split_words, text_bytes
from tidewater.sources.tables import read_table

WIDTH, FILTERS, HALF = 6, 8, 128
#: Bytes, bytes in a repeated word, and the blank between texts.
SYMBOLS = 513
_DIMENSIONS = 16
#: Most labelled documents to learn from; if there are more, those whose ids have the smallest hashes.
SAMPLE = 4000
THRESHOLD = 0.3


def _symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts, with blanks after each, and where each text starts and ends."""
    words, (data, offsets) = split_words(column), text_bytes(column)
    hashes = words.hashes()
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[words.first[:-1][np.diff(words.first) > 0]] = False
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts[again]] += 1
    inside[words.ends[again]] -= 1
    shift = WIDTH * np.arange(len(offsets) - 1)
    out = np.full(len(data) + WIDTH * len(offsets), SYMBOLS - 1, np.int16)
    out[np.arange(len(data)) + np.repeat(shift, np.diff(offsets))] = data + 256 * np.cumsum(inside[:-1], dtype=np.int16)
    return out, offsets[:-1] + shift, offsets[1:] + shift


@dataclass
class Network:
    """``filters`` by place in the window, embedded symbol and filter; ``bias`` by filter; ``weights`` and ``constant`` combine them."""

    symbols: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    constant: np.ndarray

    @classmethod
    def fresh(cls, seed: int) -> Network:
        r = np.random.RandomState(seed)
        symbols = r.normal(size=(SYMBOLS, _DIMENSIONS)).astype(np.float32) / np.float32(_DIMENSIONS**0.5)
        symbols[-1] = 0
        return cls(symbols, r.normal(size=(WIDTH, _DIMENSIONS, FILTERS)) * 0.4, np.zeros(FILTERS), r.normal(size=FILTERS) * 0.5, np.zeros(1))

    def tables(self) -> np.ndarray:
        """What each symbol adds to each filter at each place of the window."""
        out = np.einsum("sd,kdf->ksf", self.symbols, self.filters)
        out[0] += self.bias
        return out.astype(np.float32)

    def pooled(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's largest chunk mean in each text, and that chunk's place."""
        tables = self.tables()
        halves = np.maximum(1, -(-(ends - starts) // HALF))
        first = np.cumsum(halves) - halves
        begin = np.repeat(starts - first * HALF, halves) + np.arange(halves.sum()) * HALF
        end = np.minimum(begin + HALF, np.repeat(ends, halves))
        sums = np.empty((len(begin), FILTERS), np.float32)
        for a in range(0, len(begin), 512):
            low, high = begin[a], end[min(a + 512, len(begin)) - 1]
            values = tables[0][text[low:high]]
            for k in range(1, WIDTH):
                values += tables[k][text[low + k : high + k]]
            np.maximum(values, 0, out=values)
            values = np.concatenate([values, np.zeros((1, FILTERS), np.float32)])
            edges = np.stack([begin[a : a + 512], end[a : a + 512]], axis=1).ravel() - low
            sums[a : a + 512] = np.add.reduceat(values, edges, axis=0)[::2] * (end > begin)[a : a + 512, None]
        # A chunk is a half and the next one of the same text; the last half only counts alone if it is the text's only one.
        both, last = sums.copy(), np.zeros(len(begin), bool)
        last[first + halves - 1] = True
        size = (end - begin).astype(np.float32)
        both[:-1] += sums[1:] * ~last[:-1, None]
        size[:-1] += size[1:] * ~last[:-1]
        means = both / np.maximum(size, 1)[:, None]
        means[last & np.repeat(halves > 1, halves)] = -1
        top = np.maximum.reduceat(means, first, axis=0)
        chosen = np.where(means == np.repeat(top, halves, axis=0), np.arange(len(begin))[:, None], len(begin))
        chosen = np.minimum.reduceat(chosen, first, axis=0)
        return top, begin[chosen], size[chosen].astype(np.int64)

    def score(self, top: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(top @ self.weights + self.constant[0], -30, 30)))


def _gradients(net: Network, text: np.ndarray, starts: np.ndarray, ends: np.ndarray, good: np.ndarray) -> list[np.ndarray]:
    top, begin, size = net.pooled(text, starts, ends)
    error = (net.score(top) - good) / len(good)
    tables = net.tables()
    filters, bias = np.zeros_like(net.filters), np.zeros_like(net.bias)
    for f in range(FILTERS):
        n = size[:, f]
        places = np.repeat(begin[:, f] - np.cumsum(n) + n, n) + np.arange(n.sum())
        windows = [text[places + k] for k in range(WIDTH)]
        active = sum(tables[k][w, f] for k, w in enumerate(windows)) > 0
        back = active * np.repeat(error * net.weights[f] / np.maximum(n, 1), n)
        bias[f] = back.sum()
        for k, w in enumerate(windows):
            filters[k, :, f] = np.bincount(w, back, SYMBOLS) @ net.symbols
    return [filters, bias, top.T @ error, np.array([error.sum()])]


def train(texts: pa.Array, good: np.ndarray, epochs: int = 6, rate: float = 0.04, seed: int = 3) -> Network:
    """A network that tells texts with ``good`` 1 from those with 0, by gradient descent (Adam) on small batches."""
    net, r = Network.fresh(seed), np.random.RandomState(seed)
    if not len(texts):
        net.weights[:] = 0
        return net
    net.constant[0] = np.log((good.sum() + 1) / (len(good) - good.sum() + 1))
    values = [net.filters, net.bias, net.weights, net.constant]
    mean, spread, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    text, starts, ends = _symbols(texts)
    for epoch in range(epochs):
        order = r.permutation(len(good))
        for a in range(0, len(order), 64):
            own = np.sort(order[a : a + 64])
            parts = [text[starts[i] : ends[i] + WIDTH] for i in own]
            lengths = np.array([len(p) for p in parts])
            begin = np.cumsum(lengths) - lengths
            step += 1
            for v, m, s, g in zip(values, mean, spread, _gradients(net, np.concatenate(parts), begin, begin + lengths - WIDTH, good[own])):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                v -= rate * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return net


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> pa.Table:
    """``text, quality`` of at most ``size`` labelled documents, with their whole texts."""
    chosen = (labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("id"))
              .agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("id"), "id").limit(size))
    return (docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "id")  # at most `size` ids
            .select("id", "text", "quality").dropDuplicates(["id"]).orderBy("id").toArrow())


def learn_quality(docs: DataFrame, labels: DataFrame) -> Network:
    """A network learned from documents (``doc_id, text``) and labels (``doc_id, quality``, 1 for good)."""
    small_batches(docs.sparkSession)
    sample = labelled_sample(docs, labels).combine_chunks()
    return train(pa.chunked_array(sample["text"]).combine_chunks(), sample["quality"].to_numpy().astype(float))


def _scores(net: Network) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, size=SMALL_BLOCK_BYTES):
            found = net.score(net.pooled(*_symbols(batch["text"]))[0])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.astype(float))], names=["doc_id", "score"])

    return score


def score_quality(docs: DataFrame, net: Network) -> DataFrame:
    """``doc_id, score``: the probability that each document is good."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scores(net), "doc_id long, score double")


def good_documents(docs: DataFrame, net: Network, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, with all their columns, whose score is at least ``threshold``."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, size=SMALL_BLOCK_BYTES):
            yield batch.filter(pa.array(net.score(net.pooled(*_symbols(batch["text"]))[0]) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def held_out(fold: int = 5) -> Column:
    """True for about one document in ``fold``, by its id; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % fold == 0, F.lit(False))


def corpus_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of each of ``documents``, learned from ``labels`` without the held-out fifth."""
    docs = read_table(spark, root, "documents")
    net = learn_quality(docs, read_table(spark, root, "labels").filter(~held_out()))
    return score_quality(docs, net).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
