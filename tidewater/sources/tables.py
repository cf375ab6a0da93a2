"""Reading the report tables and the reference tables (ports, grid, watch areas)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.schema import REPORT_FIELDS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def valid_reports(df: DataFrame) -> DataFrame:
    """Reports with a value in every one of the six fields.

    NaN is a value and is kept; repeated reports are kept.  The null tests
    reach the Parquet scan as pushed filters.
    """
    cond = None
    for c in REPORT_FIELDS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.filter(cond)


def known_position(df: DataFrame) -> DataFrame:
    """Rows whose lon and lat are both numbers (not NaN)."""
    return df.filter(~F.isnan("lon") & ~F.isnan("lat"))


def located_reports(df: DataFrame) -> DataFrame:
    """Valid reports with a position on Earth: neither NaN nor a code for "not available"."""
    return valid_reports(df).filter(F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90))


def history_rows(df: DataFrame, *value_cols: str) -> DataFrame:
    """History rows usable for learning: t and mmsi set, the given columns set and not NaN."""
    cond = F.col("t").isNotNull() & F.col("mmsi").isNotNull()
    for c in value_cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return df.filter(cond)
