"""Distributed operators against plain-Python brute-force versions on real rows."""

from __future__ import annotations

import json
import math
import random
import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators import density
from tidewater.operators.heatmap import running_count
from tidewater.operators.sequence import with_neighbours
from tidewater.session import joins_on_partial_keys
from tidewater.sources import bus
from tidewater.sources.tables import read_table, valid_reports


def _brute_clusters(points, eps, min_pts, time_scale):
    """O(n^2) neighbours, union-find over cores, smallest-id border rule."""
    nb = {p[0]: [] for p in points}
    for i, a in enumerate(points):
        for b in points[i + 1:]:
            d = math.hypot(a[1] - b[1], a[2] - b[2]) + abs(a[3] - b[3]) / time_scale
            if d <= eps:
                nb[a[0]].append(b[0])
                nb[b[0]].append(a[0])
    core = {k for k, v in nb.items() if len(v) >= min_pts}
    parent = {k: k for k in core}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in core:
        for b in nb[a]:
            if b in core:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    label = {}
    for c in core:
        label.setdefault(find(c), []).append(c)
    name = {c: min(members) for members in label.values() for c in members}
    out = dict(name)
    for k, v in nb.items():
        if k not in core:
            adj = [name[b] for b in v if b in core]
            if adj:
                out[k] = min(adj)
    return out


@pytest.mark.parametrize("eps,min_pts,time_scale", [(0.05, 4, 1e5), (0.2, 3, 1e6), (0.02, 4, 600.0)])
def test_clusters_match_brute_force(spark, small_dir, eps, min_pts, time_scale):
    pts = density.density_points(valid_reports(read_table(spark, small_dir, "ais_reports")))
    rows = [(r["id"], r["lon"], r["lat"], r["t"].timestamp()) for r in pts.collect()]
    want = _brute_clusters(rows, eps, min_pts, time_scale)
    got = {r["id"]: r["cluster"] for r in density.density_clusters(pts, eps, min_pts, time_scale).collect()}
    assert len(want) > 0 or time_scale == 600.0
    assert got == want


@pytest.mark.parametrize("apart", [0.0199, 0.0201, 0.03])
def test_clusters_of_a_crowded_port_match_brute_force(spark, apart):
    """Two crowds whose nearest points are about eps apart, with repeated points, a few loose ones and a far one."""
    rnd = random.Random(3)
    spots = [(-0.004 * rnd.random(), 0.004 * rnd.random()) for _ in range(300)] + [(0.0, 0.002)] * 5
    spots += [(apart + 0.004 * rnd.random(), 0.004 * rnd.random()) for _ in range(300)] + [(apart, 0.002)] * 5
    spots += [(rnd.uniform(-0.05, 0.08), rnd.uniform(-0.04, 0.04)) for _ in range(60)] + [(1.0, 1.0)]
    rows = [(i, 10 + x, 55 + y, 1_299_000_000.0 + (rnd.randint(0, 3) if len(spots) - 61 <= i else 0)) for i, (x, y) in enumerate(spots)]
    pts = spark.createDataFrame(rows, "id LONG, lon DOUBLE, lat DOUBLE, s DOUBLE").selectExpr("id", "lon", "lat", "timestamp_seconds(s) AS t")
    got = {r["id"]: r["cluster"] for r in density.density_clusters(pts, 0.02, 4, 600.0).collect()}
    assert got == _brute_clusters(rows, 0.02, 4, 600.0)


def test_connected_components_long_chain(spark):
    n = 300
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, n)], "u LONG, v LONG")
    got = {r["node"]: r["label"] for r in density.connected_components(edges).collect()}
    assert got == {i: 1 for i in range(1, n + 1)}


def test_neighbours_match_all_pairs(spark, small_dir):
    pts = density.density_points(valid_reports(read_table(spark, small_dir, "ais_reports")))
    rows = [(r["id"], r["lon"], r["lat"], r["t"].timestamp()) for r in pts.collect()]
    eps, scale = 0.05, 1e5
    want = set()
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if math.hypot(a[1] - b[1], a[2] - b[2]) + abs(a[3] - b[3]) / scale <= eps:
                want |= {(a[0], b[0]), (b[0], a[0])}
    got = [(r["a_id"], r["b_id"]) for r in density.neighbours(pts, eps, scale).collect()]
    assert len(want) > 100
    assert len(got) == len(set(got))
    assert set(got) == want
    stored = [(r["a_id"], r["b_id"]) for r in density.stored_neighbours(pts, eps, scale).collect()]
    assert len(stored) == len(want) and set(stored) == want


def test_points_are_shuffled_before_they_are_copied_to_cubes(spark, small_dir):
    pts = density.density_points(valid_reports(read_table(spark, small_dir, "ais_reports")))
    with joins_on_partial_keys(spark):
        met = density._in_same_cubes(pts, pts, density._HALF_OFFSETS, 0.02, 600.0)
        plan = met._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(block") == plan.count("Exchange hashpartitioning") == 2
    steps = [(x, y, t) for x in (0, 1) for y in (-1, 1) for t in (-1, 1)]
    assert density._by_block(pts, steps, 0.02, 600.0).count() < 1.5 * pts.count()


def test_cells_are_shuffled_before_they_are_copied_to_blocks(spark):
    """A row of cells that are each close to the next: few of them are sent to more than one region."""
    cells = spark.range(3000).selectExpr("id AS b_id", "struct(id AS x, 0L AS y, 0L AS k) AS b_cell")
    copied = density._by_region(cells, "b", density._HALF_OFFSETS)
    plan = copied._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("RepartitionByExpression") < plan.rindex("Generate")
    found = {(r.b_id, r.block_x, r.block_y, r.block_k) for r in copied.collect()}
    assert found == {(i, i // 3 + x, y, k) for i in range(3000) for x, y, k in density._HALF_OFFSETS}
    assert copied.count() == len(found)


def test_crowds_give_each_loose_point_few_neighbours(spark):
    met = spark.range(1000).selectExpr("id % 2 AS block", "id % 10 AS a_id", "id AS b_id")
    some = density._some_of_each(met, 4).groupBy("a_id").count().collect()
    assert {(r.a_id, r["count"]) for r in some} == {(a, 4) for a in range(10)}


def test_sequence_neighbours_equal_plain_lag_lead(spark):
    rnd = random.Random(7)
    data = [(i, rnd.choice([1, 2, 3]), datetime.fromtimestamp(1_299_000_000 + rnd.randint(0, 5000), timezone.utc),
             rnd.random()) for i in range(600)]
    df = spark.createDataFrame(data, "report_id LONG, mmsi INT, t TIMESTAMP, v DOUBLE")
    w = Window.partitionBy("mmsi").orderBy("t", "report_id")
    want = sorted(tuple(r) for r in df.select(
        "report_id", F.lag("report_id").over(w), F.lead("report_id").over(w), F.lag("v").over(w),
        F.lead("v").over(w)).collect())
    for bucket in (7, 60, 100000):
        s = with_neighbours(df, ["mmsi"], ["v"], bucket_seconds=bucket)
        got = sorted(tuple(r) for r in s.select("report_id", "prev_report_id", "next_report_id",
                                                 "prev_v", "next_v").collect())
        assert got == want, bucket
        only_next = sorted(tuple(r) for r in with_neighbours(df, ["mmsi"], ["v"], bucket_seconds=bucket, prev=False)
                           .select("report_id", "next_report_id", "next_v").collect())
        assert only_next == [(r[0], r[2], r[4]) for r in want], bucket
        only_prev = sorted(tuple(r) for r in with_neighbours(df, ["mmsi"], ["v"], bucket_seconds=bucket, next=False)
                           .select("report_id", "prev_report_id", "prev_v").collect())
        assert only_prev == [(r[0], r[1], r[3]) for r in want], bucket


def test_running_count_equals_one_window(spark, small_dir):
    r = valid_reports(read_table(spark, small_dir, "ais_reports")).withColumn("cell_id", F.col("mmsi") % 3)
    w = Window.partitionBy("cell_id").orderBy("t", "report_id").rowsBetween(Window.unboundedPreceding, 0)
    want = sorted(tuple(x) for x in r.select("report_id", F.count(F.lit(1)).over(w)).collect())
    for bucket in (30, 3600):
        got = sorted(tuple(x) for x in running_count(r, bucket_seconds=bucket).select("report_id", "running").collect())
        assert got == want


# A plain-Python reading of the JSON report rule, for comparison with the column version.
def _py_decode(value):
    if value is None:
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    fields = ("t", "mmsi", "lon", "lat", "speed", "course")
    if any(obj.get(k) is None for k in fields):
        return None
    t = obj["t"]
    if not isinstance(t, str) or not re.fullmatch(r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d", t):
        return None
    try:
        ts = datetime.strptime(t, "%d/%m/%Y %H:%M:%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None

    def num(v):
        if isinstance(v, bool):
            return None
        if isinstance(v, (int, float)):
            return float(v)
        if isinstance(v, str):
            try:
                return float(v.strip())
            except ValueError:
                return None
        return None

    vals = [num(obj[k]) for k in fields[1:]]
    if any(v is None for v in vals):
        return None
    m = vals[0]
    if math.isnan(m) or m != math.floor(m) or not (-2 ** 31 <= m <= 2 ** 31 - 1):
        return None
    return (ts, int(m), *vals[1:])


def test_decode_matches_python_reading(spark, mid_dir):
    msgs = read_table(spark, mid_dir, "ais_messages")
    recs = bus.report_records(msgs).select("msg_id", "value").collect()
    want_ok = {r["msg_id"]: _py_decode(r["value"]) for r in recs}
    got = {r["msg_id"]: r for r in bus.decode_ais(msgs).collect()}
    rejects = {r["msg_id"] for r in bus.ais_rejects(msgs).collect()}
    assert set(got) | rejects == set(want_ok) and not (set(got) & rejects)
    assert set(got) == {k for k, v in want_ok.items() if v is not None}
    for k, row in got.items():
        w = want_ok[k]
        assert row["t"].replace(tzinfo=timezone.utc) == w[0] or row["t"].timestamp() == w[0].timestamp()
        assert row["mmsi"] == w[1]
        for a, b in zip((row["lon"], row["lat"], row["speed"], row["course"]), w[2:]):
            assert (math.isnan(a) and math.isnan(b)) or a == b


def test_decode_edge_records(spark):
    # Made-up bus records covering each acceptance rule.
    vals = [
        '{"t":"01/03/2011 20:00:00","mmsi":219000001,"lon":10.5,"lat":55.0,"speed":NaN,"course":12,"extra":1}',
        '{"t":"01/03/2011 20:00:00","mmsi":219000001.0,"lon":"10.5","lat":55.0,"speed":1,"course":0}',
        '{"t":"01-03-2011 20:00:00","mmsi":1,"lon":1,"lat":1,"speed":1,"course":1}',
        '{bad', None, '', '{"t":"01/03/2011 20:00:00","mmsi":1,"lon":1,"lat":1,"speed":1}',
        '{"t":"01/03/2011 20:00:00","mmsi":1,"lon":1,"lat":null,"speed":1,"course":1}',
        '{"t":"01/03/2011 20:00:00","mmsi":NaN,"lon":1,"lat":1,"speed":1,"course":1}',
        '{"t":"01/03/2011 20:00:00","mmsi":1.5,"lon":1,"lat":1,"speed":1,"course":1}',
        '{"t":"2011-03-01T20:00:00Z","mmsi":1,"lon":1,"lat":1,"speed":1,"course":1}',
    ]
    df = spark.createDataFrame([(i, "aisdata", v) for i, v in enumerate(vals)], "msg_id LONG, topic STRING, value STRING")
    ok = {r["msg_id"]: r for r in bus.decode_ais(df).collect()}
    assert sorted(ok) == [0, 1]
    assert math.isnan(ok[0]["speed"]) and ok[1]["mmsi"] == 219000001 and ok[1]["lon"] == 10.5
    rej = {r["msg_id"]: r["value"] for r in bus.ais_rejects(df).collect()}
    assert sorted(rej) == list(range(2, len(vals))) and rej[4] is None and rej[5] == ""


def test_vessel_lines(spark):
    # Made-up position lines: accepted ones first, then rejected ones.
    vals = ["1298942988000,NaN,5.648101", "1298946877064, 57.256999, 9.811539", "1298982915718,55.512822,7.099112,",
            "1299020404114,56.283176", "", None, "abc,1,2", "1,2,3,4", "1.5,2,3"]
    df = spark.createDataFrame([(i, "vessel_positions", v) for i, v in enumerate(vals)],
                               "msg_id LONG, topic STRING, value STRING")
    got = {r["msg_id"]: r for r in bus.decode_vessel_lines(df).collect()}
    assert sorted(got) == [0, 1, 2]
    assert math.isnan(got[0]["lat"]) and got[1]["lon"] == 9.811539
    assert got[2]["t"].timestamp() == 1298982915.718
    assert sorted(r["msg_id"] for r in bus.vessel_line_rejects(df).collect()) == [3, 4, 5, 6, 7, 8]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_port_turnaround_quantiles_match_sorted_durations(spark, request, folder):
    from tidewater.plans import batch

    root = request.getfixturevalue(folder)
    durations = {}
    for r in batch.port_stays_multi(spark, root).collect():
        if r["seconds"] is not None:
            durations.setdefault(r["port_id"], []).append(r["seconds"])
    got = {r["port_id"]: r for r in batch.port_turnaround(spark, root).collect()}
    assert set(got) == {r["port_id"] for r in read_table(spark, root, "ports").collect()}
    for port_id, row in got.items():
        values = sorted(durations.get(port_id, []))
        assert row["stays"] == len(values)
        if not values:
            assert row["p50_s"] is None and row["max_s"] is None
            continue
        # Fewer stays than the sketch accuracy: the smallest value with at least q of the stays at or below it.
        for q, col in ((0.5, "p50_s"), (0.9, "p90_s"), (0.99, "p99_s")):
            assert row[col] == values[max(0, math.ceil(q * len(values)) - 1)], (port_id, col)
        assert row["max_s"] == values[-1]
