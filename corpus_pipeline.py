"""From raw documents to token files for training, in five steps.

Each stage takes all documents that the one before it kept, as ``(spark, docs, root)``, and returns
the next documents; the last returns an index of the token files.  ``root`` holds the tables
``documents``, ``labels`` and ``benchmark``.

A stage keeps rows as they are, apart from those it drops or repeats; nulls, empty texts and empty
tables are handled as its operator says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.decontaminate import without_leaks
from tidewater.llm.documents import stored
from tidewater.llm.near_dedup import one_of_each_group
from tidewater.llm.quality import good_documents, learn_quality
from tidewater.llm.source_mix import mix_sources
from tidewater.llm.token_files import default_tokenizer, read_token_files, write_token_files
from tidewater.session import scratch_path
from tidewater.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of low quality, as the labels mark it."""
    return good_documents(docs, learn_quality(docs, read_table(spark, root, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_leaks(docs, read_table(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents so that small sources gain weight, in random order."""
    return mix_sources(docs, copy=None)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token files in the order of the mix, and list the documents in them."""
    folder = scratch_path(spark, "tokens")
    write_token_files(docs, folder, default_tokenizer())
    return read_token_files(spark, folder)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``root``; each stage's result is a table that the next one reads."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
