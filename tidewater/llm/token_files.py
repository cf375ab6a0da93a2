"""Token ids of a corpus in flat binary files, and reading them back.

Each partition of documents gives one shard of three flat little-endian files: ``.ids`` (unsigned
token ids of all its documents, each closed by an end id; 16 bits wide if the vocabulary allows, else
32), ``.offsets`` (64-bit positions in ``.ids`` where documents start, and the end) and ``.docs``
(64-bit document ids).  A Parquet index lists the shards.  A shard gets its name from the attempt that wrote it and enters the index only
when that attempt has succeeded, so retried and duplicate attempts do no harm.

Null text counts as empty and gives the end id alone; a null document id is read back as null;
rows that repeat a document are each written; an empty table gives an empty index.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.words import SMALL_BLOCK_BYTES, SPACES, Words, blocks, text_bytes
from tidewater.session import scratch_path
from tidewater.sources.tables import read_table

#: Pieces of text whose ids a Python worker remembers; about 30 bytes each.
REMEMBERED_PIECES = 3_000_000
_NO_ID = np.iinfo(np.int64).min
_LETTER = ((_B := np.arange(256)) >= 65) & (_B <= 90) | (_B >= 97) & (_B <= 122)
#: First bytes of the characters beyond ASCII that may be white space.
_MAYBE_SPACE = np.isin(_B, [0xC2, 0xE1, 0xE2, 0xE3])


def _cuts(data: np.ndarray, offsets: np.ndarray, added: re.Pattern[bytes] | None) -> np.ndarray:
    """Where texts may be cut without changing their byte-level tokens, document starts included.

    The tokenizer splits text into words with the space before them, marks and white space before it
    looks for tokens.  So a text may be cut before white space, between a letter and another ASCII
    character, and after a line feed that stands alone between characters.  Before all that it takes
    out the ``added`` tokens, so each of them is a piece of its own.
    """
    space, letter, ascii_ = SPACES[data], _LETTER[data], data < 0x80
    cut = np.zeros(len(data), bool)
    cut[1:] = (space[1:] & ~space[:-1]) | (letter[:-1] & ascii_[1:] & ~letter[1:])
    cut[2:] |= ascii_[:-2] & ~space[:-2] & (data[1:-1] == 10) & ~space[2:] & ~_MAYBE_SPACE[data[2:]]
    after = np.flatnonzero(cut[1:] & ~ascii_[:-1]) + 1
    cut[after[_MAYBE_SPACE[data[np.maximum(after - 2, 0)]] | _MAYBE_SPACE[data[np.maximum(after - 3, 0)]]]] = False
    if added:
        whole = data.tobytes()
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            for found in added.finditer(whole, a, b):
                cut[found.start() : found.end()] = False
                cut[[found.start(), *([found.end()] if found.end() < len(data) else [])]] = True
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Token ids of texts, by way of pieces whose ids it remembers under 64-bit hashes.

    Each task makes its own, so a Python worker holds none between tasks.
    """

    def __init__(self, tokenizer_file: str, end_id: int) -> None:
        from tokenizers import Tokenizer

        # Each task has a core of its own; threads would only add memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        added = sorted((t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, added))) if added else None
        self.kind = np.dtype("<u2" if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        self.end_id = end_id
        self.forget()

    def forget(self) -> None:
        self.hashes, self.first, self.sizes, self.ids = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, self.kind)

    def learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        found = []
        for i in range(0, len(pieces), 1_000):
            found += [np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(pieces[i : i + 1_000], add_special_tokens=False)]
        sizes = np.array([len(x) for x in found])
        all_hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(all_hashes, kind="stable")
        self.hashes = all_hashes[order]
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(sizes) - sizes])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.ids = np.concatenate([self.ids, *found])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end id after it, and how many each text has."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.full(len(texts), self.end_id, self.kind), np.ones(len(texts), np.int64)
        starts = _cuts(data, offsets, self.added)
        ends = np.append(starts[1:], len(data))
        hashes, sample, piece = np.unique(Words(data, starts, ends, offsets).hashes(), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED_PIECES:
            self.forget()
        near = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[near] != hashes
        if new.any():
            whole = data.tobytes()
            self.learn(hashes[new], [whole[a:b].decode() for a, b in zip(starts[sample[new]].tolist(), ends[sample[new]].tolist())])
            near = np.searchsorted(self.hashes, hashes)
        known = near[piece]
        sizes = self.sizes[known]
        total = np.append(0, np.cumsum(sizes))
        # 32-bit places do: neither the texts of a block nor the remembered ids have more tokens.
        ids = self.ids[np.repeat((self.first[known] - total[:-1]).astype(np.int32), sizes) + np.arange(total[-1], dtype=np.int32)]
        edges = total[np.searchsorted(starts, offsets)]
        return np.insert(ids, edges[1:], self.end_id), np.diff(edges) + 1


def _shard_writer(folder: str, tokenizer_file: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizer_file, end_id)
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        offsets, ids = [np.zeros(1, np.int64)], []
        try:
            with store.open_output_stream(f"{root}/{name}.ids") as out:
                for batch in blocks(batches, size=SMALL_BLOCK_BYTES):
                    found, lengths = encode(batch["text"])
                    out.write(found.tobytes())
                    offsets.append(offsets[-1][-1] + np.cumsum(lengths))
                    ids.append(batch["doc_id"].fill_null(_NO_ID).to_numpy(zero_copy_only=False))
            for kind, parts in (("offsets", offsets), ("docs", ids)):
                with store.open_output_stream(f"{root}/{name}.{kind}") as out:
                    out.write(np.concatenate([np.empty(0, np.int64), *parts]).astype("<i8").tobytes())
        except BaseException:
            for info in store.get_file_info([f"{root}/{name}.{k}" for k in ("ids", "offsets", "docs")]):
                if info.type == fs.FileType.File:
                    store.delete_file(info.path)
            raise
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([TaskContext.get().partitionId()], pa.int64()), "shard": [name],
            "n_docs": pa.array([sum(map(len, ids))], pa.int64()), "n_tokens": pa.array([offsets[-1][-1]], pa.int64()),
            "width": pa.array([encode.kind.itemsize], pa.int32())})

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0,
                      order: list[str | Column] | None = None) -> DataFrame:
    """Encode ``doc_id, text`` into shards under ``folder`` and return their index.

    ``tokenizer_file`` holds a byte-level vocabulary that splits words with the space before them.
    Where a text holds one of its added tokens, that gets its own id; added tokens that take in the
    white space around them, or match whole words only, are not supported.
    ``order`` sorts all documents by these columns; without it they keep their present order.
    ``folder`` must be reachable by every executor.  The index has ``shard, n_docs, n_tokens``,
    ``width`` (bytes of an id) and ``base``, the number of ids in all shards before it.
    """
    if order:
        docs = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    (docs.select(F.col("doc_id").cast("long"), "text")
     .mapInArrow(_shard_writer(folder, tokenizer_file, end_id), "part long, shard string, n_docs long, n_tokens long, width int")
     .write.parquet(f"{folder}/index"))
    return token_index(docs.sparkSession, folder)


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Shards in order with their bases, from prefix sums over the shards' token counts."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return (spark.read.parquet(f"{folder}/index")
            .withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
            .filter("n_docs > 0").select("shard", "n_docs", "n_tokens", "width", "base"))


def _flat(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A flat file as an array: memory-mapped on a mounted file system, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if Path(path).stat().st_size else np.empty(0, kind)
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the files under ``folder``.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes the end id, and the
    checksum is that of the ids as 32-bit numbers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                at = f"{root}/{row['shard']}"
                ids, offsets, docs = (_flat(store, f"{at}.{k}", t) for k, t in (("ids", f"<u{row['width']}"), ("offsets", "<i8"), ("docs", "<i8")))
                for i in range(0, len(docs), 10_000):
                    edges, own = offsets[i : i + 10_001], docs[i : i + 10_000]
                    sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(edges[:-1], edges[1:])]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(np.array(own), mask=np.array(own == _NO_ID)),
                        "start": pa.array(edges[:-1] + row["base"]), "n_tokens": pa.array(np.diff(edges)),
                        "ids_crc32": pa.array(sums, pa.int64())})

    index = token_index(spark, folder)
    return (index.repartition(max(1, index.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def corpus_token_files(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``documents`` under ``root`` as token files in order of document id and read them back."""
    folder = scratch_path(spark, "tokens")
    write_token_files(read_table(spark, root, "documents"), folder, tokenizer_file or default_tokenizer(), order=["doc_id"])
    return read_token_files(spark, folder)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
