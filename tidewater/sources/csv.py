"""Report files in the producer's CSV layout: ``t,mmsi,lon,lat,speed,course`` with a header.

Times are ``dd/MM/yyyy HH:mm:ss`` in UTC, a null is an empty field and NaN is
written ``NaN``.  Files are always read with an explicit schema, never an
inferred one, so types do not depend on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.schema import AIS_TIME_FORMAT, REPORT_FIELDS, REPORT_SCHEMA

_OPTIONS = {
    "header": "true",
    "timestampFormat": AIS_TIME_FORMAT,
    "nullValue": "",
    "nanValue": "NaN",
    "emptyValue": "",
}


def csv_schema(id_col: str | None = None) -> T.StructType:
    fields = list(REPORT_SCHEMA.fields)
    if id_col:
        fields = [T.StructField(id_col, T.LongType())] + fields
    return T.StructType(fields)


def write_ais_csv(df: DataFrame, path: str, id_col: str | None = None) -> None:
    """Write reports as CSV files in the producer's layout (optionally led by ``id_col``)."""
    cols = ([id_col] if id_col else []) + list(REPORT_FIELDS)
    w = df.select(*cols).write.mode("overwrite")
    for k, v in _OPTIONS.items():
        w = w.option(k, v)
    w.csv(path)


def read_ais_csv(spark: SparkSession, path: str, id_col: str | None = None) -> DataFrame:
    """Read CSV report files with the explicit report schema."""
    r = spark.read.schema(csv_schema(id_col)).option("mode", "PERMISSIVE")
    for k, v in _OPTIONS.items():
        r = r.option(k, v)
    return r.csv(path)


def csv_report_stream(spark: SparkSession, path: str, id_col: str | None = None) -> DataFrame:
    """The same files read as a stream as they land in ``path``."""
    r = spark.readStream.schema(csv_schema(id_col))
    for k, v in _OPTIONS.items():
        r = r.option(k, v)
    return r.csv(path)
