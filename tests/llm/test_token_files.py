"""Token files round trip: what is read back equals a direct encoding of each whole text."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidewater.llm.token_files import Encoder, default_tokenizer, read_token_files, token_index, write_token_files


def expected(rows, end_id=0):
    t = Tokenizer.from_file(default_tokenizer())
    start, out = 0, []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array([*t.encode(text or "", add_special_tokens=False).ids, end_id], "<u4")
        out.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


def test_round_trip_in_order_of_id(spark, documents, odd_texts, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_files(documents(odd_texts), f"{tmp_path}/t", default_tokenizer(), order=["doc_id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert token_index(spark, f"{tmp_path}/t").count() > 1
    got = sorted(tuple(r) for r in read_token_files(spark, f"{tmp_path}/t").collect())
    assert got == expected(odd_texts)


def test_empty_null_and_repeated(spark, documents, tmp_path):
    write_token_files(documents([]), f"{tmp_path}/e", default_tokenizer(), order=["doc_id"])
    assert read_token_files(spark, f"{tmp_path}/e").count() == 0
    rows = [(None, "harbour"), (3, "two  spaces"), (3, "two  spaces")]
    write_token_files(documents(rows), f"{tmp_path}/r", default_tokenizer(), 7, order=["doc_id"])
    got = read_token_files(spark, f"{tmp_path}/r").collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected(rows, 7)


def test_without_order_keeps_the_given_one(spark, documents, tmp_path):
    write_token_files(documents([(3, "c"), (1, "a"), (2, "b")], partitions=1).orderBy("text"), f"{tmp_path}/k", default_tokenizer())
    assert [r.doc_id for r in read_token_files(spark, f"{tmp_path}/k").orderBy("start").collect()] == [1, 2, 3]


def test_failed_task_leaves_no_shard(spark, documents, tmp_path):
    with pytest.raises(Exception):
        write_token_files(documents([(1, "a")]), f"{tmp_path}/f", f"{tmp_path}/missing.json")
    assert not list((tmp_path / "f").glob("*.ids"))


def test_added_tokens_in_texts_keep_their_ids(spark, documents, tmp_path):
    # Made-up texts; the last two hold the token only if they are joined.
    rows = list(enumerate(["end.<|endoftext|>next", "<|endoftext|><|endoftext|>", "a  <|endoftext|>\n b", "<|endof", "text|>"]))
    write_token_files(documents(rows, partitions=1), f"{tmp_path}/a", default_tokenizer(), order=["doc_id"])
    got = sorted(tuple(r) for r in read_token_files(spark, f"{tmp_path}/a").collect())
    assert got == expected(rows) and got[0][2] == 5


def test_pieces_join_to_the_ids_of_the_whole_text():
    marks = ["a", "b ", " ", "  ", "\n", "\t", "'s", "é", "12", ".", "!", "\x1c", "\x85", "\xa0", "漢", "<|endoftext|>", "\u3000", "the ", "²", "½3",
             "x'", "'", "\u0301", "|", "Ⅷ", "٣", "»", "\u2009", "…", "\r\n", "B"]
    r = random.Random(6)
    texts = ["".join(r.choices(marks, k=r.randint(0, 12))) for _ in range(20_000)]
    encode = Encoder(default_tokenizer(), 0)
    ids, sizes = encode(pa.array(texts))
    again, _ = encode(pa.array(texts))
    whole = [[*e.ids, 0] for e in Tokenizer.from_file(default_tokenizer()).encode_batch(texts, add_special_tokens=False)]
    assert sizes.tolist() == [len(w) for w in whole] and ids.tolist() == again.tolist() == sum(whole, [])
