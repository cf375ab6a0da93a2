"""Writes to a keyed table that fail, are retried and are replayed, with an in-process table as stand-in."""

from __future__ import annotations

import duckdb
import pytest

from tidewater.streaming.sinks import upsert_statements, upsert_writer


class Table:
    """Stands in for a relational table; fails after half of the staged rows, or before the merge, as told."""

    def __init__(self, newest=None):
        self.db = duckdb.connect()
        self.db.execute("CREATE TABLE speeds (mmsi BIGINT, speed FLOAT, window_start BIGINT)")
        self.newest, self.failures = newest, []

    def stage(self, df):
        rows = [tuple(r) for r in df.select("mmsi", "speed", "window_start").collect()]
        failure = self.failures.pop(0) if self.failures else None
        self.db.execute("CREATE OR REPLACE TABLE staging (mmsi BIGINT, speed FLOAT, window_start BIGINT)")
        for row in rows[: len(rows) // 2] if failure == "half" else rows:
            self.db.execute("INSERT INTO staging VALUES (?, ?, ?)", row)
        if failure:
            raise OSError(failure)

    def merge(self, columns):
        self.db.begin()
        for sql in upsert_statements("speeds", "staging", columns, self.keys, self.newest):
            self.db.execute(sql)
        self.db.commit()

    def writer(self, keys):
        self.keys = keys
        return upsert_writer(self.stage, self.merge, keys, self.newest)

    def rows(self):
        return self.db.execute("SELECT mmsi, speed, window_start FROM speeds ORDER BY ALL").fetchall()


def batches(spark):
    schema = "mmsi LONG, speed FLOAT, window_start LONG"
    return [spark.createDataFrame(rows, schema) for rows in ([(1, 4.0, 10), (2, 5.0, 10), (1, 6.0, 20)], [(1, 7.0, 30), (3, 1.0, 10)])]


def test_retried_and_replayed_batches_change_nothing(spark):
    table = Table()
    write = table.writer(["mmsi", "window_start"])
    first, second = batches(spark)
    table.failures = ["half", "before merge", None, "half"]
    for batch_id, batch in ((0, first), (1, second), (1, second), (0, first)):
        write(batch, batch_id)
    assert table.rows() == [(1, 4.0, 10), (1, 6.0, 20), (1, 7.0, 30), (2, 5.0, 10), (3, 1.0, 10)]


def test_latest_row_of_each_vessel_stays(spark):
    table = Table(newest="window_start")
    write = table.writer(["mmsi"])
    first, second = batches(spark)
    for batch_id, batch in ((0, first), (1, second), (0, first)):
        write(batch, batch_id)
    assert table.rows() == [(1, 7.0, 30), (2, 5.0, 10), (3, 1.0, 10)]


def test_gives_up_after_the_last_attempt(spark):
    table = Table()
    table.failures = ["half"] * 5
    with pytest.raises(OSError):
        table.writer(["mmsi", "window_start"])(batches(spark)[0], 0)
    assert table.rows() == []
