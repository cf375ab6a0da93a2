"""What the text operators share: a document's identity, and tables kept between steps.

An operator takes any table with ``doc_id`` and ``text``; further columns are ignored whatever their
names.  Null text counts as empty.  Rows with the same id and text are one document, repeated.
Documents without an id are told apart by their text and sort before all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import scratch_path


def identity() -> Column:
    """``doc_id``, or a negative number from the text's hash where it is null."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text").bitwiseOR(F.lit(-(1 << 63))))


def identified(docs: DataFrame) -> DataFrame:
    """``id, doc_id, text`` of the documents, text never null."""
    return docs.select(identity().alias("id"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """From now on the session hands at most ``rows`` rows at once to Python workers: with whole texts, that is a few MB."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)


def stored(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """The same rows from a Parquet table in the shared work folder: computed once, and safe when executors are lost.

    Readers take thousands of rows of a file at once, so rows of some MB need files with few of them (0: no limit).
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
