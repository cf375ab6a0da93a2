"""Input that looks almost right: records, boxes and periods that must be rejected or read exactly.  The records are made up."""

from __future__ import annotations

import pytest

from tidewater.plans import batch
from tidewater.schema import StBox
from tidewater.sources.bus import decode_report_json

RECORD = '{"t":"01/03/2011 10:00:00","mmsi":%s,"lon":%s,"lat":55.5,"speed":1,"course":2}%s'


@pytest.mark.parametrize(("mmsi", "lon", "tail", "ok"), [
    ("219000001", "10", "", True), ('"219000001.0"', '"10.5"', " \n", True), ("219000001", "NaN", "", True), ("219000001", "-1e1", "", True),
    ("219000001", '"10D"', "", False), ("219000001", '"10.5f"', "", False), ('"1D"', "10", "", False), ("219000001", "10", " x", False),
    ("219000001", '"Infinity"', "", False), ("219000001", "10", " {}", False), ("219000001", "10", ' {"t":"01/03/2011 10:00:00"}', False),
    ("219000001", "10", " x}", False), ("219000001", "10", ", {}", False), ("219000001", "'10'", "", False), ("219000001", '10,"more":{"lon":[1,{}]}', "", True),
])
def test_report_records(spark, mmsi, lon, tail, ok):
    row = decode_report_json(spark.createDataFrame([(RECORD % (mmsi, lon, tail),)], "value string")).first()
    assert row.ok is ok and (row.mmsi is not None) is ok


def test_time_that_is_no_text_gives_no_row(spark, tmp_path):
    rows = [(1, "aisdata", '{"t":123}'), (2, "aisdata", '{"t": "01/03/2011 10:00:00"}'), (3, "aisdata", '{"t":"later"}'), (4, "aisdata", '{"t":"01/03/2011 10:00:00"} junk'),
            (5, "aisdata", '{"t":5,"o":{"t":"x"}}'), (6, "aisdata", '[{"t":"later"}]'), (7, "aisdata", '{"t":"5","lon":NaN}'), (8, "aisdata", None)]
    spark.createDataFrame(rows, "msg_id long, topic string, value string").write.parquet(f"{tmp_path}/ais_messages.parquet")
    assert {r.msg_id: r.ts is not None for r in batch.parse_ais_time(spark, str(tmp_path)).collect()} == {2: True, 3: False, 7: False}


def test_box_text_with_reference_system():
    text = "STBOX XT(((3.5,54.0),(16.5,59.0)),[2011-03-03 00:00:00,2011-03-03 06:00:00])"
    assert StBox.parse(f"SRID=4326;{text}") == StBox.parse(text)
    with pytest.raises(ValueError):
        StBox.parse(f"SRID=3857;{text}")


def test_half_a_period_is_an_error(spark, small_dir):
    with pytest.raises(ValueError):
        batch.count_in_box_tumbling(spark, small_dir, t_from="2011-03-03 00:00:00")
