"""Decoding message-bus records into typed position reports.

Bus records carry a ``value`` text.  Topic ``aisdata`` holds JSON objects with
the six report fields; topic ``vessel_positions`` holds ``epoch_ms,lat,lon``
lines.  Decoding is lenient where the producers are (quoted numbers, bare
``NaN``, ``219000001.0`` as an id, extra keys, any key order) and strict
elsewhere: a record missing a field, holding a null, a non-number, a time in
another layout or broken JSON is rejected, never turned into zeros.  Rejected
records keep their text unchanged so they can be written to a quarantine
table.

Everything here is a column expression, so it runs inside whole-stage code
generation on batch tables and on streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.schema import AIS_TIME_FORMAT, LINE_TOPIC, REPORT_FIELDS, REPORT_TOPIC

# All six fields are read as text first; numbers and times are converted
# afterwards so that quoted numbers and bare NaN both survive.
_RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REPORT_FIELDS])
_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _only_object(value: str, fields: T.StructType | str) -> Column:
    """These fields of a text that is one JSON object and nothing else, else null.

    The parser stops at an object's end; between brackets it reads on, so whatever follows shows.
    """
    kind = (fields if isinstance(fields, T.StructType) else T.StructType.fromDDL(fields)).simpleString()
    found = F.from_json(F.concat(F.lit("["), F.col(value), F.lit("]")), f"array<{kind}>", _JSON_OPTIONS)
    # An expression that is named twice is also computed twice, so the parsed text is named only here.
    alone = F.get(F.filter(F.array(found), lambda objects: F.size(objects) == 1), F.lit(0))
    return F.when(F.col(value).rlike(r"^\s*\{"), alone[0])


def _with_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once for each row.

    Spark copies the expression of an ordinary column to all places that use it, filters included, so a
    record would be parsed dozens of times.  It doesn't do that with what ``explode`` returns.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def _unquote(c: Column) -> Column:
    # A bare NaN token reaches a string field as the text "NaN" with its quotes.
    return F.regexp_replace(c, r'^"(.*)"$', "$1")


def _number(c: Column) -> Column:
    # A cast alone would also take Java's type suffixes ("10D") and words such as Infinity.
    text = _unquote(c)
    return F.when(text.rlike(r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)\s*$"), text.try_cast("double"))


def parse_ais_time(txt: Column, fmt: str = AIS_TIME_FORMAT) -> Column:
    """Instant named by ``txt`` in layout ``fmt`` (UTC session), else null.

    Only text that formats back to itself is accepted, so other separators,
    ISO text, missing seconds or impossible dates give null.
    """
    ts = F.try_to_timestamp(txt, F.lit(fmt))
    return F.when(F.date_format(ts, fmt) == txt, ts)


def time_text(value: str = "value") -> Column:
    """The text under ``t`` of a JSON object, null if there is none or it is no text."""
    t = _only_object(value, "t VARIANT")["t"]
    return F.when(F.schema_of_variant(t) == "STRING", F.try_variant_get(t, "$", "string"))


def decode_report_json(df: DataFrame, value: str = "value",
                       time_format: str = AIS_TIME_FORMAT) -> DataFrame:
    """Add typed ``t, mmsi, lon, lat, speed, course`` and a boolean ``ok``.

    ``ok`` is true when the record is a JSON object with all six fields
    present and non-null, ``t`` in ``time_format``, the four measures numbers
    (NaN allowed) and ``mmsi`` a whole number that fits an INT.  Typed columns
    are null where ``ok`` is false.  All input columns are kept.
    """
    raw = _with_once(df, "_raw", _only_object(value, _RAW_SCHEMA))
    numbers = ("mmsi", "lon", "lat", "speed", "course")
    typed = F.struct(parse_ais_time(F.col("_raw.t"), time_format).alias("t"), *(_number(F.col(f"_raw.{c}")).alias(c) for c in numbers))
    staged = _with_once(raw, "_typed", typed)
    mmsi = F.col("_typed.mmsi")
    ok = (~F.isnan(mmsi) & (mmsi == F.floor(mmsi))
          & (mmsi >= F.lit(float(_INT_MIN))) & (mmsi <= F.lit(float(_INT_MAX))))
    for c in REPORT_FIELDS:
        ok = ok & F.col(f"_typed.{c}").isNotNull()
    out = staged.withColumn("ok", F.coalesce(ok, F.lit(False)))
    for c in REPORT_FIELDS:
        typed = F.col(f"_typed.{c}")
        out = out.withColumn(c, F.when(F.col("ok"), typed.cast("int") if c == "mmsi" else typed))
    return out.drop("_raw", "_typed")


def report_records(df: DataFrame) -> DataFrame:
    """Records of the JSON report topic."""
    return df.filter(F.col("topic") == REPORT_TOPIC)


def line_records(df: DataFrame) -> DataFrame:
    """Records of the ``epoch_ms,lat,lon`` line topic."""
    return df.filter(F.col("topic") == LINE_TOPIC)


def decode_ais(messages: DataFrame, time_format: str = AIS_TIME_FORMAT) -> DataFrame:
    """Accepted JSON reports: ``msg_id, t, mmsi, lon, lat, speed, course``."""
    d = decode_report_json(report_records(messages), time_format=time_format)
    return d.filter("ok").select("msg_id", *REPORT_FIELDS)


def ais_rejects(messages: DataFrame, time_format: str = AIS_TIME_FORMAT) -> DataFrame:
    """JSON report records that do not decode, value unchanged: ``msg_id, value``."""
    d = decode_report_json(report_records(messages), time_format=time_format)
    return d.filter(~F.col("ok")).select("msg_id", "value")


# One field of a position line: an optional sign, digits with an optional
# fraction, an optional exponent; or NaN.
_DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN"
_LINE = rf"^\s*([+-]?\d+)\s*,\s*({_DECIMAL})\s*,\s*({_DECIMAL})\s*,*$"


def decode_vessel_line(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``t, lat, lon`` and ``ok`` for ``epoch_ms,lat,lon`` lines.

    A line is accepted when it holds exactly three fields once trailing empty
    fields are dropped, spaces around fields allowed, the first an integer
    number of epoch milliseconds and the others decimal numbers or NaN.
    """
    v = F.col(value)
    matched = F.coalesce(v.rlike(_LINE), F.lit(False))
    ms = F.regexp_extract(v, _LINE, 1).try_cast("long")
    ok = matched & ms.isNotNull()
    return (
        df.withColumn("ok", ok)
        .withColumn("t", F.when(F.col("ok"), F.timestamp_millis(ms)))
        .withColumn("lat", F.when(F.col("ok"), F.regexp_extract(v, _LINE, 2).try_cast("double")))
        .withColumn("lon", F.when(F.col("ok"), F.regexp_extract(v, _LINE, 3).try_cast("double")))
    )


def decode_vessel_lines(messages: DataFrame) -> DataFrame:
    """Accepted position lines: ``msg_id, t, lat, lon``."""
    return decode_vessel_line(line_records(messages)).filter("ok").select("msg_id", "t", "lat", "lon")


def vessel_line_rejects(messages: DataFrame) -> DataFrame:
    """Position lines that do not decode, value unchanged: ``msg_id, value``."""
    return decode_vessel_line(line_records(messages)).filter(~F.col("ok")).select("msg_id", "value")


def raw_message_counts(messages: DataFrame) -> DataFrame:
    """Records, accepted and rejected per topic.

    Each topic is decoded by its own rule; topics without a decoder count
    every record as rejected.  One pass, partial aggregation per task.
    """
    with_json = decode_report_json(messages).withColumnRenamed("ok", "_json_ok").drop(*REPORT_FIELDS)
    with_line = decode_vessel_line(with_json).withColumnRenamed("ok", "_line_ok")
    ok = (
        F.when(F.col("topic") == REPORT_TOPIC, F.col("_json_ok"))
        .when(F.col("topic") == LINE_TOPIC, F.col("_line_ok"))
        .otherwise(F.lit(False))
    )
    return (
        with_line.groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(ok).alias("accepted"),
            F.count_if(~ok).alias("rejected"),
        )
    )


def encode_ais(time_format: str = AIS_TIME_FORMAT) -> Column:
    """JSON message text of a report, as the producer writes it.

    ``t`` as ``dd/MM/yyyy HH:mm:ss``, ``mmsi`` an integer, the four measures as
    shortest round-trip decimals; NaN and null measures are written as bare
    ``NaN``.
    """
    def num(c: str) -> Column:
        v = F.col(c)
        return F.when(v.isNull() | F.isnan(v), F.lit("NaN")).otherwise(v.cast("string"))

    parts = [
        F.lit('{"t": "'), F.date_format("t", time_format),
        F.lit('", "mmsi": '), F.col("mmsi").cast("string"),
    ]
    for c in ("lon", "lat", "speed", "course"):
        parts += [F.lit(f', "{c}": '), num(c)]
    parts.append(F.lit("}"))
    return F.concat(*parts)
