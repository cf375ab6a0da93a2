"""Groups of near-duplicate documents: links between texts that share most of their word shingles.

A document's set is its distinct runs of five words, lower-cased (all its words as one run, if it has
fewer).  Two documents are linked if the sets' intersection is at least 75 % of their union.  Their
MinHash signatures, of 48 parts of 16 bits, then differ in about a quarter of the parts.

Candidates come from a multi-index Hamming join.  The signature is cut into 12 chunks of four parts.
Two signatures that differ in at most 23 parts have, by the pigeonhole principle, a chunk with at most
one difference, so both have the same key among the chunk's four keys that each leave out one part.
For a pair just at the threshold, the chance that no chunk is that close is about one in ten million.
Every candidate link is confirmed on the full sets.

Before that, parity bits rule out most pairs below the threshold: each shingle flips one of 1,024 bits
of its document, so two documents' bits differ in at most as many places as their sets have shingles
that only one of them holds.

Copies with the same set are one class, and the classes are compared.  In each bucket of a key, all
are first compared with one, which links most groups without forming their pairs; then only classes
that are still in different groups are compared with each other.

Documents without words are linked with nothing.  Repeated rows count as one document.  A group's id
is its smallest document id; a document without an id counts as a negative number there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.documents import identified, identity, small_batches, stored
from tidewater.llm.words import SMALL_BLOCK_BYTES, blocks, mix, shingle_sets
from tidewater.operators.density import connected_components
from tidewater.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
CHUNKS = 12
_PARTS = 4 * CHUNKS
#: Signatures that differ in more parts than this aren't compared in full: the chance that a pair at the threshold does is about 1e-6.
LARGEST_DISTANCE = 27
PARITY_BITS = 1024
#: Classes of a bucket that are compared with each other at once.
BLOCK_CLASSES = 1024
_COMPARED_ROWS, _COMPARED_PAIRS = 64, 1 << 16
#: Bits by which texts with a candidate link are told from most others.
FILTER_BITS = 1 << 24
_MULTIPLIERS = mix(np.arange(1, _PARTS + 1)) | np.uint64(1)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, size=SMALL_BLOCK_BYTES):
        sets = shingle_sets(batch["text"], SHINGLE_WORDS)
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        signature, sums = np.zeros((len(sets), CHUNKS), np.uint64), np.zeros((2, len(sets)), np.uint64)
        parity = np.zeros((len(sets), PARITY_BITS // 8), np.uint8)
        if len(full):
            flat, at = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
            for k, m in enumerate(_MULTIPLIERS):
                part = mix(np.minimum.reduceat(flat * m, at)) & np.uint64(0xFFFF)
                signature[full, k // 4] |= part << np.uint64(16 * (k % 4))
            for k in range(2):
                sums[k, full] = np.add.reduceat(mix(flat + np.uint64(k + 1)), at)
            for i in full:
                flips = np.bincount((sets[i] % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
                parity[i] = np.packbits(flips & 1)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], batch["doc_id"], pa.array(sizes, pa.int64()), *(pa.array(s.view(np.int64)) for s in sums),
             *(pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).ravel()), x.shape[1] * x.itemsize // 8).cast(pa.list_(pa.int64()))
               for x in (signature, parity))],
            names=["id", "doc_id", "n_shingles", "h1", "h2", "signature", "parity"])


def signatures(docs: DataFrame) -> DataFrame:
    """``id, doc_id, n_shingles, h1, h2, signature, parity``: size, 128-bit hash, MinHash parts (four in a number) and parity bits of the set."""
    return docs.select("id", "doc_id", "text").mapInArrow(
        _signatures, "id long, doc_id long, n_shingles long, h1 long, h2 long, signature array<long>, parity array<long>")


def _keys() -> Column:
    """For each chunk, its hash without the first, second, third and fourth part."""
    masks = [~(0xFFFF << 16 * part) & (1 << 64) - 1 for part in range(4)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*(F.xxhash64(F.lit(4 * chunk + part), F.col("signature")[chunk].bitwiseAND(F.lit(m)))
                     for chunk in range(CHUNKS) for part, m in enumerate(signed)))


def _distance(a: str, b: str) -> Column:
    """In how many parts two signatures differ."""
    low, high = F.lit(0x7FFF7FFF7FFF), F.lit(0x800080008000)

    def differing(chunk: int) -> Column:
        # Adding carries into the top bit of each of the lower three parts that isn't zero; the highest has no room for that.
        x = F.col(a)[chunk].bitwiseXOR(F.col(b)[chunk])
        return F.bit_count((x.bitwiseAND(low) + low).bitwiseOR(x).bitwiseAND(high)) + (F.shiftrightunsigned(x, 48) != 0).cast("int")

    return reduce(Column.__add__, map(differing, range(CHUNKS)))


def _most_flipped(m: np.ndarray, n: np.ndarray) -> np.ndarray:
    """In how many parity bits sets of these sizes can differ and still be similar enough.

    They flip no more bits than there are shingles in one set only.  If those are many, fewer bits are left flipped:
    the chance of over five standard deviations above the mean is below one in a million.
    """
    single = (m + n) * ((100 - MIN_SIMILARITY_PERCENT) / (100 + MIN_SIMILARITY_PERCENT))
    odd = (1 - (1 - 2 / PARITY_BITS) ** single) / 2
    return np.minimum(single, PARITY_BITS * odd + 5 * np.sqrt(PARITY_BITS * odd * (1 - odd))) + 1e-6


def _compare(bucket: pa.Table) -> Iterator[pa.RecordBatch]:
    """Pairs of a bucket's block pair that are in different groups so far and may be similar enough."""
    ids, labels, blocks_, sizes = (bucket[c].to_numpy() for c in ("id", "label", "block", "n_shingles"))
    signature, parity = (bucket[c].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1) for c in ("signature", "parity"))
    parts = signature.view(np.uint16)
    across = bucket["i"][0].as_py() != bucket["j"][0].as_py()
    for start in range(0, len(ids), _COMPARED_ROWS):
        rows = slice(start, start + _COMPARED_ROWS)
        flipped = np.zeros((len(ids[rows]), len(ids)), np.uint16)
        for word in range(parity.shape[1]):
            flipped += np.bitwise_count(parity[rows, word, None] ^ parity[None, :, word])
        near = (flipped <= _most_flipped(sizes[rows, None], sizes)) & (labels[rows, None] != labels) & (ids[rows, None] < ids)
        if across:
            near &= blocks_[rows, None] != blocks_
        u, v = np.nonzero(near)
        u += start
        for at in range(0, len(u), _COMPARED_PAIRS):
            x, y = u[at : at + _COMPARED_PAIRS], v[at : at + _COMPARED_PAIRS]
            alike = (100 * np.minimum(sizes[x], sizes[y]) >= MIN_SIMILARITY_PERCENT * np.maximum(sizes[x], sizes[y])) & (
                (parts[x] != parts[y]).sum(axis=1) <= LARGEST_DISTANCE)
            yield pa.RecordBatch.from_arrays([pa.array(ids[x[alike]]), pa.array(ids[y[alike]])], names=["u", "v"])


def _compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare within each run of rows with the same ``key, i, j``; a run may span batches."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        run = np.stack([batch[c].to_numpy() for c in ("key", "i", "j")])
        edges = [0, *(np.flatnonzero((run[:, 1:] != run[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        if waiting and any(waiting[0][c][0] != batch[c][0] for c in ("key", "i", "j")):
            yield from _compare(pa.Table.from_batches(waiting))
            waiting = []
        for a, b in zip(edges[:-1], edges[1:]):
            waiting.append(batch.slice(a, b - a))
            if b < batch.num_rows:
                yield from _compare(pa.Table.from_batches(waiting))
                waiting = []
    if waiting:
        yield from _compare(pa.Table.from_batches(waiting))


def _across_groups(entries: DataFrame) -> DataFrame:
    """Pairs ``u, v`` of classes with a common ``key`` and different ``label`` that may be similar enough.

    A large bucket is cut into blocks, and each pair of its blocks is compared by itself, so no task holds more than two.
    """
    sizes = entries.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK_CLASSES).cast("int").alias("blocks"))
    cut = entries.join(sizes, "key").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    paired = (cut.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumns({"i": F.least("block", "with"), "j": F.greatest("block", "with")}))
    # A given number of partitions, as their work is far larger than their few bytes suggest.
    tasks = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (paired.select("key", "i", "j", "block", "id", "label", "n_shingles", "signature", "parity")
            .repartition(tasks, "key", "i", "j").sortWithinPartitions("key", "i", "j")
            .mapInArrow(_compare_buckets, "u long, v long").distinct())


def _shingles(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, size=SMALL_BLOCK_BYTES):
            sets = shingle_sets(batch["text"], length)
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            flat = np.concatenate(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))], names=["id", "shingles"])

    return emit


def _probably_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """All documents with one of the ``ids`` and few others, picked where they are.

    Each id marks one of ``FILTER_BITS`` bits, so what is broadcast has a fixed bound, however many ids there are.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    marks = ids.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("marks"))
    return docs.withColumn("word", word).join(F.broadcast(marks), "word").filter(F.getbit("marks", bit) == 1).select(docs.columns)


def confirmed(docs: DataFrame, pairs: DataFrame, length: int = SHINGLE_WORDS, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """Those of the pairs ``u, v`` of document ids whose full sets of ``length``-word shingles are at least ``percent`` % similar."""
    # Stored, so that Spark knows their size before it chooses the join: few ids are broadcast, and no text is shuffled.
    ids = stored(pairs.select(F.explode(F.array("u", "v")).alias("id")).distinct(), "paired")
    sets = _probably_in(docs.select("id", "text"), ids).join(ids, "id").mapInArrow(_shingles(length), "id long, shingles array<long>")
    both = (pairs.join(sets.select(F.col("id").alias("u"), F.col("shingles").alias("a")), "u")
            .join(sets.select(F.col("id").alias("v"), F.col("shingles").alias("b")), "v"))
    common = F.size(F.array_intersect("a", "b"))
    return both.filter(100 * common >= percent * (F.size("a") + F.size("b") - common)).select("u", "v").distinct()


def group_labels(ids: DataFrame, links: DataFrame) -> DataFrame:
    """``id, label`` of all ids: the smallest id that links lead to."""
    groups = connected_components(links).withColumnRenamed("node", "id")
    return ids.join(groups, "id", "left").select("id", F.coalesce("label", "id").alias("label"))


def class_links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Links ``u, v`` that join all classes (``id, n_shingles, signature, parity``) of each near-duplicate group."""
    entries = classes.select("id", F.explode(_keys()).alias("key"))
    sizes = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = stored(entries.join(sizes, "key").select("key", "id", "n"), "members")
    # The centre of a bucket is the class that shares most keys with others: of many copies, most likely the original.
    shared = members.groupBy("id").agg(F.sum("n").alias("shared"))
    centres = members.join(shared, "id").groupBy("key").agg(F.max_by("id", F.struct("shared", -F.col("id"))).alias("centre"))
    buckets = stored(members.join(centres, "key").select("key", "id", "centre"), "buckets")
    own, other = (classes.select(F.col("id").alias(i), F.col("signature").alias(s), F.col("n_shingles").alias(n))
                  for i, s, n in (("u", "a", "m"), ("v", "b", "n")))
    # Sets of too different sizes can't be similar enough.
    near = (100 * F.least("m", "n") >= MIN_SIMILARITY_PERCENT * F.greatest("m", "n")) & (_distance("a", "b") <= LARGEST_DISTANCE)
    stars = stored(buckets.filter("centre <> id").select(F.least("centre", "id").alias("u"), F.greatest("centre", "id").alias("v")).distinct()
                   .join(own, "u").join(other, "v").filter(near).select("u", "v"), "stars")
    links = stored(confirmed(docs, stars), "links")

    # Buckets whose members aren't all in one group yet: compare across the groups.
    labelled = buckets.join(group_labels(buckets.select("id").distinct(), links), "id").select("key", "id", "label")
    mixed = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high").select("key")
    rest = labelled.join(mixed, "key").join(classes, "id")
    across = _across_groups(rest).join(stars, ["u", "v"], "left_anti")
    return links.union(confirmed(docs, stored(across, "across")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``id, doc_id, n_shingles, component_id, kept`` of every document; a group keeps the one with its smallest id."""
    small_batches(docs.sparkSession)
    docs = identified(docs)
    found = stored(signatures(docs), "signatures")
    classes = stored(found.filter("n_shingles > 0").groupBy("h1", "h2")
                     .agg(F.min("id").alias("id"), F.any_value("signature").alias("signature"), F.any_value("parity").alias("parity"),
                          F.max("n_shingles").alias("n_shingles")), "classes")
    links = stored(class_links(docs, classes), "links")
    labels = classes.join(group_labels(classes.select("id"), links), "id").select("h1", "h2", "label")
    component = F.coalesce("label", "id")
    return (found.join(labels, ["h1", "h2"], "left")
            .select("id", "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, that near-duplicate groups keep; repeated rows go too."""
    found = stored(near_duplicates(docs).select("id", "kept"), "groups")
    # Both are stored, so that Spark knows their size before it chooses the joins: if few documents go, all others stay where they are.
    gone = stored(found.filter("not kept").select("id"), "gone")
    repeated = stored(found.filter("kept").groupBy("id").count().filter("count > 1").select("id"), "repeated")
    rows = docs.select(identity().alias("id"), F.struct("*").alias("row")).join(gone, "id", "left_anti")
    single = rows.join(repeated, "id", "left_anti").union(rows.join(repeated, "id", "left_semi").dropDuplicates(["id"]))
    return single.select(*(F.col("row")[c].alias(c) for c in docs.columns))


def corpus_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of each of ``documents``, and whether the document stays."""
    return near_duplicates(read_table(spark, root, "documents")).drop("id")
