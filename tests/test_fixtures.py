"""Hand-worked edge cases: NaN, closed bounds, zero windows, truncation, first match, order."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tidewater.functions.geo import in_port, instant_text, out_of_port, with_uniform_cell
from tidewater.operators import boxes, counts, density, heatmap, outliers, speed, trajectory
from tidewater.schema import PORT_BOX, StBox

NAN = float("nan")
REPORT = "report_id LONG, t TIMESTAMP, mmsi INT, lon DOUBLE, lat DOUBLE, speed DOUBLE, course DOUBLE"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def reports(spark, rows):
    """Rows of (t, mmsi, lon, lat, speed) made up for the test; report_id is the row number."""
    data = [(i + 1, ts(t), m, lon, lat, sp, 0.0) for i, (t, m, lon, lat, sp) in enumerate(rows)]
    return spark.createDataFrame(data, REPORT)


def test_average_speed_counts_nan_as_zero(spark):
    r = reports(spark, [("2011-03-01 20:00:00", 1, 10.0, 55.0, 4.0), ("2011-03-01 20:00:03", 1, 10.0, 55.0, NAN),
                        ("2011-03-01 20:00:09", 1, 10.0, 55.0, 8.0), ("2011-03-01 20:00:10", 1, 10.0, 55.0, 6.0)])
    w = {row["window_start"].second: row["avg_speed"] for row in speed.avg_speed_window(r).collect()}
    assert w == {0: 4.0, 10: 6.0}
    assert speed.avg_speed(r).first()["avg_speed"] == pytest.approx(4.5)


BOX_DAY = PORT_BOX.with_period("2011-01-03 00:00:00", "2011-01-03 00:00:21")
BOX_ROWS = [("2011-01-03 00:00:00", 1, 10.0, 55.0, 1.0), ("2011-01-03 00:00:05", 1, 3.3615, 53.964367, 1.0),
            ("2011-01-03 00:00:12", 1, 2.0, 55.0, 1.0), ("2011-01-03 00:00:21", 1, 10.0, 55.0, 1.0),
            ("2011-01-03 00:00:22", 1, 10.0, 55.0, 1.0), ("2011-01-03 00:00:31", 1, NAN, 55.0, 1.0)]


def _by_start(df):
    base = ts("2011-01-03 00:00:00")
    return [r["n"] for r in sorted(df.collect(), key=lambda r: r["window_start"])], \
        [int((r["window_start"].replace(tzinfo=dt.timezone.utc) - base).total_seconds())
         for r in sorted(df.collect(), key=lambda r: r["window_start"])]


def test_box_counts_keep_zero_windows(spark):
    r = reports(spark, BOX_ROWS)
    n, starts = _by_start(counts.count_in_box(r, BOX_DAY))
    assert starts == [0, 10, 20, 30] and n == [2, 0, 1, 0]
    n, starts = _by_start(counts.count_in_box(r, BOX_DAY, slide="5 seconds"))
    assert starts == [-5, 0, 5, 10, 15, 20, 25, 30] and n == [1, 2, 1, 0, 1, 1, 0, 0]
    n, _ = _by_start(counts.count_outside_box(r, BOX_DAY))
    assert n == [0, 0, 1, 1, 1, 1, 1, 1]


def test_nan_is_neither_in_nor_out(spark):
    r = reports(spark, [("2011-03-01 00:00:00", 1, NAN, 55.0, 1.0), ("2011-03-01 00:00:01", 1, 10.0, NAN, 1.0),
                        ("2011-03-01 00:00:02", 1, 181.0, 91.0, 1.0), ("2011-03-01 00:00:03", 1, 10.0, 55.0, 1.0)])
    got = {row["report_id"]: (row["i"], row["o"]) for row in
           r.select("report_id", in_port().alias("i"), out_of_port().alias("o")).collect()}
    assert got == {1: (False, False), 2: (False, False), 3: (False, True), 4: (True, False)}


PORT_ROWS = [
    ("2011-03-01 00:00:00", 1, 2.0, 55.0, 0.0), ("2011-03-01 00:02:00", 1, 10.0, 55.0, 0.0),
    ("2011-03-01 00:05:00", 1, 10.0, 55.0, 0.0), ("2011-03-01 00:15:00", 1, 10.0, 55.0, 0.0),
    ("2011-03-01 00:20:00", 1, 2.0, 55.0, 0.0), ("2011-03-01 00:40:00", 1, 10.0, 55.0, 0.0),
    ("2011-03-01 00:45:00", 1, 10.0, NAN, 0.0), ("2011-03-01 00:46:00", 1, 10.0, 55.0, 0.0),
    ("2011-03-01 00:00:00", 2, 10.0, 55.0, 0.0), ("2011-03-01 00:01:00", 2, 10.0, 55.0, 0.0),
]


def _hm(t):
    return t.strftime("%H:%M")


# The four demo cells of the fixed heatmap (lat_min, lat_max, lon_min, lon_max), in id order.
DEMO_GRID = [(0, 53.978483, 56.605908, 3.3615, 10.68075), (1, 53.978483, 56.605908, 10.68075, 18.0),
             (2, 56.605908, 59.233333, 3.3615, 10.68075), (3, 56.605908, 59.233333, 10.68075, 18.0)]


def test_fixed_cell_first_match_and_zero_cells(spark):
    grid = spark.createDataFrame(DEMO_GRID, "cell_id INT, lat_min DOUBLE, lat_max DOUBLE, lon_min DOUBLE, lon_max DOUBLE")
    r = reports(spark, [("2011-03-01 00:00:00", 1, 10.68075, 56.605908, 0.0), ("2011-03-01 00:00:01", 1, 12.0, 55.0, 0.0),
                        ("2011-03-01 00:00:02", 1, 5.0, 57.0, 0.0), ("2011-03-01 00:00:03", 1, 18.0, 59.233333, 0.0),
                        ("2011-03-01 00:00:04", 1, 5.0, 53.9, 0.0), ("2011-03-01 00:00:05", 1, NAN, 57.0, 0.0)])
    cells = heatmap.assign_fixed_cell(r, grid)
    assert {row["report_id"]: row["cell_id"] for row in cells.collect()} == {1: 0, 2: 1, 3: 2, 4: 3}
    # The same assignment with the candidate table joined by a shuffle instead of broadcast.
    joined = boxes.first_box(r, grid, "cell_id", broadcast_limit=0).filter("cell_id IS NOT NULL")
    assert {row["report_id"]: row["cell_id"] for row in joined.collect()} == {1: 0, 2: 1, 3: 2, 4: 3}
    one = heatmap.assign_fixed_cell(r.filter("report_id = 2"), grid)
    assert sorted(tuple(x) for x in heatmap.heatmap_fixed(one, grid).collect()) == [(0, 0), (1, 1), (2, 0), (3, 0)]


def test_uniform_cell_truncates_toward_zero(spark):
    r = reports(spark, [("2011-03-01 00:00:00", 1, 10.0, 20.0, 0.0), ("2011-03-01 00:00:01", 1, -180.05, 0.0, 0.0),
                        ("2011-03-01 00:00:02", 1, 3.3615, 0.0, 0.0), ("2011-03-01 00:00:03", 1, NAN, 0.0, 0.0)])
    got = {row["report_id"]: (row["x"], row["y"]) for row in with_uniform_cell(r).collect()}
    assert got == {1: (1900, 1100), 2: (0, 900), 3: (1833, 900)}


def test_trajectory_text_sorted_by_time(spark):
    data = [(1, ts("2011-03-01 20:00:03.500"), 1, 10.5, 55.25, 1.0, 0.0), (2, ts("2011-03-01 20:00:01"), 1, 10.0, 55.0, 1.0, 0.0)]
    r = spark.createDataFrame(data, REPORT)
    row = trajectory.trajectory_text(r).first()
    assert row["traj"] == ("{POINT(10.000000 55.000000)@2011-03-01 20:00:01.000,"
                           "POINT(10.500000 55.250000)@2011-03-01 20:00:03.500}")
    nan = reports(spark, [("2011-03-01 20:00:00", 1, NAN, 55.0, 1.0)])
    assert nan.select(instant_text().alias("x")).first()["x"] == "POINT(NaN 55.000000)@2011-03-01 20:00:00.000"


def _points(spark, pts):
    return spark.createDataFrame([(i, 0, x, y, ts("2011-03-01 00:00:00")) for i, x, y in pts],
                                 "id LONG, mmsi INT, lon DOUBLE, lat DOUBLE, t TIMESTAMP")


def test_density_core_distance_and_clusters(spark):
    p = _points(spark, [(1, 0.0, 0.0), (2, 0.1, 0.0), (3, 0.0, 0.1), (4, 0.1, 0.1), (5, 0.05, 0.05), (6, 5.0, 5.0)])
    pairs = density.neighbours(p, eps=0.5)
    core = {r["id"]: r["core_d"] for r in density.core_distance(p, pairs, 4).collect()}
    assert core[6] is None
    for i in (1, 2, 3, 4):
        assert core[i] == pytest.approx(0.141421, abs=1e-6)
    assert core[5] == pytest.approx(0.070711, abs=1e-6)
    labels = {r["id"]: r["cluster"] for r in density.density_clusters(p, 0.5, 4).collect()}
    assert labels == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1}
    demo = _points(spark, [(1, 1.0, 2.0), (2, 1.1, 2.1)])
    assert density.density_clusters(demo, 0.5, 4).count() == 0


def test_speed_outlier_z(spark):
    hist = reports(spark, [(f"2011-02-01 00:00:0{i}", 1, 10.0, 55.0, s) for i, s in enumerate([9.0, 10.0, 11.0, 10.0, 10.0])])
    new = reports(spark, [("2011-03-01 00:00:00", 1, 10.0, 55.0, 13.0), ("2011-03-01 00:00:01", 1, 10.0, 55.0, 11.0)])
    stats = outliers.speed_history_stats(hist)
    s = stats.first()
    assert s["mean_speed"] == pytest.approx(10.0) and s["sd_speed"] == pytest.approx(0.707107, abs=1e-6)
    out = outliers.speed_outliers(new, stats).collect()
    assert [(r["report_id"], round(r["z"], 3)) for r in out] == [(1, 4.243)]


def test_box_text_round_trip():
    b = PORT_BOX.with_period("2011-01-03 00:00:00", "2011-01-03 00:00:21")
    assert StBox.parse(b.text()) == b
    assert StBox.parse("STBOX XT(((3.3615,53.964367),(16.505853,59.24544)),[2011-01-03 00:00:00+00, "
                       "2011-01-03 00:00:21+00])") == b


def test_map_of_cell_counts(spark):
    grid = spark.createDataFrame(DEMO_GRID, "cell_id INT, lat_min DOUBLE, lat_max DOUBLE, lon_min DOUBLE, lon_max DOUBLE")
    r = reports(spark, [("2011-03-01 00:00:00", 1, 12.0, 55.0, 0.0), ("2011-03-01 00:00:01", 1, 12.0, 55.0, 0.0),
                        ("2011-03-01 00:00:02", 1, 5.0, 57.0, 0.0)])
    m = heatmap.heatmap_map(heatmap.assign_fixed_cell(r, grid)).first()["counts"]
    assert m == {1: 2, 2: 1}


def test_speed_profile_legs_within_the_day(spark):
    # One degree of latitude along a meridian is 2 * pi * R / 360 km.
    one_degree = 2 * math.pi * 6371.0088 / 360
    r = reports(spark, [("2011-03-01 10:00:00", 1, 10.0, 55.0, 12.0), ("2011-03-01 10:30:00", 1, NAN, 55.5, NAN),
                        ("2011-03-01 11:00:00", 1, 10.0, 56.0, NAN), ("2011-03-02 00:00:05", 1, 10.0, 57.0, 3.0),
                        ("2011-03-01 11:00:00", 2, 0.0, 0.0, 1.0)])
    got = {(x["mmsi"], x["day"].isoformat()): x for x in speed.speed_profile(r).collect()}
    assert set(got) == {(1, "2011-03-01"), (1, "2011-03-02"), (2, "2011-03-01")}
    day1 = got[(1, "2011-03-01")]
    # The NaN position is left out; the NaN speed of the kept report is left out of the average.
    assert day1["reports"] == 2 and day1["duration_s"] == 3600
    assert day1["distance_km"] == pytest.approx(one_degree, abs=1e-6)
    assert day1["implied_speed_kn"] == pytest.approx(one_degree / 1.852, abs=1e-6)
    assert day1["reported_speed_kn"] == pytest.approx(12.0)
    # The next day starts a new profile: no leg across midnight.
    day2 = got[(1, "2011-03-02")]
    assert day2["distance_km"] == 0.0 and day2["duration_s"] == 0 and day2["implied_speed_kn"] is None


def test_haversine_passes_nan_and_null_through(spark):
    from pyspark.sql import functions as F

    from tidewater.functions.geo import haversine_km

    row = spark.range(1).select(
        haversine_km(F.lit(NAN), F.lit(55.0), F.lit(10.0), F.lit(56.0)).alias("nan"),
        haversine_km(F.lit(None).cast("double"), F.lit(55.0), F.lit(10.0), F.lit(56.0)).alias("null"),
        haversine_km(F.lit(0.0), F.lit(0.0), F.lit(180.0), F.lit(0.0)).alias("antipode")).first()
    assert math.isnan(row["nan"]) and row["null"] is None
    assert row["antipode"] == pytest.approx(math.pi * 6371.0088)


def test_report_gaps_longer_than_ten_minutes(spark):
    from tidewater.operators.trajectory import report_gaps

    r = reports(spark, [("2011-03-01 10:00:00", 1, 10.0, 55.0, 1.0), ("2011-03-01 10:10:00", 1, NAN, 55.0, 1.0),
                        ("2011-03-01 10:40:01", 1, 10.0, 55.0, 1.0), ("2011-03-01 10:40:01", 1, 10.0, 55.0, 1.0),
                        ("2011-03-01 12:00:00", 1, 10.0, 55.0, 1.0), ("2011-03-01 10:05:00", 2, 0.0, 0.0, 1.0)])
    got = sorted((x["mmsi"], x["report_id"], x["seconds"]) for x in report_gaps(r).collect())
    # Exactly 10 minutes is not a gap; the NaN-position report still ends a silence; a lone report has none.
    assert got == [(1, 2, 1801), (1, 4, 4799)]
