"""Scoring documents by how well each token can be told from the tokens on both sides of it.

Texts become ids of a given byte-level vocabulary, which covers every text.  A network looks at two
tokens on either side of a masked one and predicts it: tokens are the leaves of a binary tree, sorted by
frequency, and a token's probability is the product of the network's choices on the way down to it.  So every
token has a probability of its own that depends on its context, and all of them sum to one.  The sum
of their logarithms over a document is its pseudo-log-likelihood.

The network learns from every document once.  The documents are dealt into parts by their ids; in each
round every partition trains the network on its share of one part.  Spark then averages each row of
parameters over the partitions that used it.  Only counts of the tokens and the averaged parameters,
whose size depends on the vocabulary alone, come to the driver.

Null and empty texts have no tokens: sum 0 and no mean.  Repeated rows get equal scores.  With an empty
corpus all tokens are equally likely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.documents import identity, small_batches
from tidewater.llm.token_files import Encoder, default_tokenizer
from tidewater.llm.words import SMALL_BLOCK_BYTES, blocks
from tidewater.session import scratch_path
from tidewater.sources.tables import read_table

SIDES = (-2, -1, 1, 2)
#: Weights of a token or of a choice in the tree.
WIDTH = 16
#: Rounds of training, each on another part of the documents; together they cover all.
PARTS = 8
_STEP_TOKENS = 1024
#: Rows of parameters that travel together.
_ROWS_SENT = 256
#: Weight of a branch without tokens, which is never taken.
_NEVER = -1e4


def tokenized(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids, part`` of every document: its token ids as 32-bit numbers, written as a table once."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_file, 0)
        for batch in blocks(batches, size=SMALL_BLOCK_BYTES):
            ids, sizes = encoder(batch["text"])
            ends = np.cumsum(sizes)
            texts = [ids[a : b - 1].astype("<i4").tobytes() for a, b in zip((ends - sizes).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.binary()), batch["part"]], names=["doc_id", "ids", "part"])

    spark = docs.sparkSession
    small_batches(spark)
    path = scratch_path(spark, "language_tokens")
    (docs.select(F.col("doc_id").cast("long"), "text", F.pmod(F.xxhash64(identity()), F.lit(PARTS)).cast("int").alias("part"))
     .mapInArrow(encode, "doc_id long, ids binary, part int").write.partitionBy("part").parquet(path))
    return spark.read.schema("doc_id long, ids binary, part int").parquet(path)


def _ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of a batch, and the index of each document's first."""
    texts = batch["ids"].to_pylist()
    return np.frombuffer(b"".join(texts), "<i4"), np.cumsum([0, *(len(t) // 4 for t in texts)])


def _id_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 100):
            yield batch.slice(i, 100)


def token_counts(tokens: DataFrame, n_tokens: int) -> np.ndarray:
    """How often each token occurs in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_tokens, np.int64)
        for batch in _id_blocks(batches):
            total += np.bincount(_ids(batch)[0], minlength=n_tokens)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], names=["token", "n"])

    rows = tokens.select("ids").mapInArrow(count, "token int, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(n_tokens, np.int64)
    out[rows["token"].to_numpy()] = rows["n"].to_numpy()
    return out


@dataclass
class Network:
    """A binary tree over the tokens, and one layer of hidden units that makes its choices.

    ``leaf`` gives each token's leaf.  Node n has the children 2n and 2n + 1.  Row n of ``rows`` holds the weights
    of an inner node's choice, or what a leaf's token tells its neighbours.  Row 0 stands
    for places beyond a document's ends.  The last rows turn neighbours into hidden units, the last
    of which is always 1.  ``squares`` are past gradients, which slow down rows that have learned much.
    """

    leaf: np.ndarray
    rows: np.ndarray
    squares: np.ndarray

    @classmethod
    def fresh(cls, counts: np.ndarray, seed: int = 5) -> Network:
        """Random weights, with choices that give each token its frequency."""
        depth = max(1, (len(counts) - 1).bit_length())
        size = 1 << depth
        leaf = np.empty(len(counts), np.int32)
        leaf[np.argsort(-counts, kind="stable")] = size + np.arange(len(counts), dtype=np.int32)
        below = np.zeros(2 * size)
        below[leaf] = counts + 1.0  # a token that the corpus lacks stays possible
        for k in range(depth - 1, -1, -1):
            below[1 << k : 2 << k] = below[2 << k : 4 << k].reshape(-1, 2).sum(axis=1)
        rows = np.random.RandomState(seed).normal(size=(2 * size + len(SIDES) * WIDTH + 1, WIDTH)).astype(np.float32) * 0.3
        rows[:size] = 0
        left, right = below[2::2], below[3::2]
        with np.errstate(divide="ignore", invalid="ignore"):
            rows[1:size, -1] = np.where(right > 0, np.log(right / left), _NEVER)
        return cls(leaf, rows, np.full(len(rows), 1e-2, np.float32))

    @property
    def size(self) -> int:
        return (len(self.rows) - len(SIDES) * WIDTH - 1) // 2

    def hidden(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weights of the neighbours, side by side, and the hidden units they lead to."""
        near = self.rows[around].reshape(len(around), -1)
        units = np.tanh(near @ self.rows[2 * self.size : -1] + self.rows[-1])
        units[:, -1] = 1
        return near, units

    def choices(self, units: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nodes above each leaf, from the lowest; 1 where the way goes right, else -1; and the weight of going right."""
        up = np.arange(self.size.bit_length() - 1, dtype=np.int32)
        nodes = leaves[:, None] >> (up + 1)
        way = (((leaves[:, None] >> up) & 1) * 2 - 1).astype(np.float32)
        return nodes, way, np.einsum("tnw,tw->tn", self.rows[nodes], units)

    def log_probabilities(self, around: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Of the tokens at ``leaves``, each between its neighbours ``around``."""
        _, way, right = self.choices(self.hidden(around)[1], leaves)
        right *= way
        return (np.minimum(right, 0) - np.log1p(np.exp(-np.abs(right)))).sum(axis=1, dtype=float)

    def learn(self, around: np.ndarray, leaves: np.ndarray, rate: float, uses: np.ndarray) -> None:
        """One step towards a higher probability of the tokens; ``uses`` counts how often each row took part."""
        order = np.argsort(leaves, kind="stable")  # then the tokens below a node stand together
        around, leaves = around[order], leaves[order]
        near, units = self.hidden(around)
        nodes, way, right = self.choices(units, leaves)
        error = way / (1 + np.exp(np.minimum(right * way, 80)))
        back = np.einsum("tn,tnw->tw", error, self.rows[nodes]) * (1 - units * units)
        turn = self.rows[2 * self.size : -1]
        to_near = (back @ turn.T).reshape(-1, WIDTH)
        places = np.arange(2 * self.size, len(self.rows))
        self._move(places, np.vstack([near.T @ back, back.sum(axis=0)]), np.full(len(places), len(leaves)), rate, uses)
        for k in range(nodes.shape[1]):
            self._add(nodes[:, k], error[:, k, None] * units, rate, uses)
        order = np.argsort(around.ravel(), kind="stable")
        self._add(around.ravel()[order], to_near[order], rate, uses)

    def _add(self, at: np.ndarray, gradient: np.ndarray, rate: float, uses: np.ndarray) -> None:
        """Move rows by the sum of their gradients; ``at`` is sorted."""
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        self._move(at[first], np.add.reduceat(gradient, first, axis=0), np.diff(np.append(first, len(at))), rate, uses)

    def _move(self, at: np.ndarray, gradient: np.ndarray, n: np.ndarray, rate: float, uses: np.ndarray) -> None:
        self.squares[at] += np.einsum("rw,rw->r", gradient, gradient) / WIDTH
        self.rows[at] += gradient * (rate / np.sqrt(self.squares[at]))[:, None]
        uses[at] += n


def _contexts(leaves: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Leaves of the tokens around each token; 0 beyond a document's ends."""
    at, lengths = np.arange(len(leaves)), np.diff(first)
    low, high = np.repeat(first[:-1], lengths), np.repeat(first[1:], lengths)
    padded = np.append(leaves, np.int32(0))
    return np.stack([padded[np.where((at + s >= low) & (at + s < high), at + s, len(leaves))] for s in SIDES], axis=1)


def _trained(net: Network, rate: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, uses, r = Network(net.leaf, net.rows.copy(), net.squares.copy()), np.zeros(len(net.rows)), np.random.RandomState(1)
        for batch in _id_blocks(batches):
            ids, first = _ids(batch)
            leaves = own.leaf[ids]
            around = _contexts(leaves, first)
            for step in np.array_split(r.permutation(len(leaves)), -(-len(leaves) // _STEP_TOKENS) or 1):
                if len(step):
                    own.learn(around[step], leaves[step], rate, uses)
        for start in range(0, len(uses), _ROWS_SENT):
            some = slice(start, start + _ROWS_SENT)
            if uses[some].any():
                found = np.column_stack([own.rows[some], own.squares[some], np.ones(len(uses[some]))]) * uses[some, None]
                yield pa.RecordBatch.from_pydict({"start": pa.array([start], pa.int32()), "sums": [found.tobytes()]})

    return run


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each ``start``: the sum of its arrays."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, sums in zip(batch["start"].to_pylist(), batch["sums"]):
            found = np.frombuffer(sums.as_buffer(), float)
            total[start] = total[start] + found if start in total else found.copy()
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([v.tobytes() for v in total.values()], pa.binary())],
                                     names=["start", "sums"])


def learn_language(tokens: DataFrame, n_tokens: int, rate: float = 0.15) -> Network:
    """A network learned from ``tokenized`` documents."""
    net = Network.fresh(token_counts(tokens, n_tokens))
    for part in range(PARTS):
        found = (tokens.filter(F.col("part") == part).select("ids").mapInArrow(_trained(net, rate), "start int, sums binary")
                 .repartition("start").mapInArrow(_summed, "start int, sums binary").toArrow())
        for start, sums in zip(found["start"].to_pylist(), found["sums"].to_pylist()):
            sums = np.frombuffer(sums, float).reshape(-1, WIDTH + 2)
            used = np.flatnonzero(sums[:, -1])
            mean = sums[used, :-1] / sums[used, -1:]
            net.rows[start + used], net.squares[start + used] = mean[:, :-1], mean[:, -1]
    return net


def score_language(tokens: DataFrame, net: Network) -> DataFrame:
    """``doc_id, n_tokens, log_likelihood, mean_log_likelihood`` of ``tokenized`` documents; less negative is more usual text."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _id_blocks(batches):
            ids, first = _ids(batch)
            leaves = net.leaf[ids]
            around = _contexts(leaves, first)
            found = [net.log_probabilities(around[a : a + _STEP_TOKENS], leaves[a : a + _STEP_TOKENS]) for a in range(0, len(ids), _STEP_TOKENS)]
            total = np.cumsum(np.concatenate([[0.0], *found]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(first)), pa.array(total[first[1:]] - total[first[:-1]])],
                                             names=["doc_id", "n_tokens", "log_likelihood"])

    return (tokens.select("doc_id", "ids").mapInArrow(score, "doc_id long, n_tokens long, log_likelihood double")
            .withColumn("mean_log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens"))))


def vocabulary_size(tokenizer_file: str) -> int:
    """Number of token ids in the vocabulary."""
    return Encoder(tokenizer_file, 0).tokenizer.get_vocab_size()


def corpus_language_scores(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Scores of ``documents`` by a model learned from them."""
    tokenizer_file = tokenizer_file or default_tokenizer()
    tokens = tokenized(read_table(spark, root, "documents"), tokenizer_file)
    return score_language(tokens, learn_language(tokens, vocabulary_size(tokenizer_file)))
