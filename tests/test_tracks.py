"""Legs, near misses, voyages and the history store against plain Python on real rows."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tidewater.operators import trajectory
from tidewater.operators.history import HistoryStore
from tidewater.plans import batch
from tidewater.sources.tables import located_reports, read_table


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def tracks(spark, root):
    """Each vessel's located reports in order: seconds, lon, lat, report_id."""
    out = defaultdict(list)
    for r in located_reports(read_table(spark, root, "ais_reports")).select("mmsi", F.unix_micros("t").alias("t"), "report_id", "lon", "lat").collect():
        out[r.mmsi].append((r.t / 1e6, r.report_id, r.lon, r.lat))
    return {m: [(t, x, y) for t, _, x, y in sorted(rows)] for m, rows in out.items()}


def legs_of(track):
    return [(a, b) for a, b in pairwise(track) if 0 < b[0] - a[0] <= 600]


def boxes(spark, root, name):
    return [r.asDict() for r in read_table(spark, root, name).collect()]


def share_inside(a, b, bounds):
    low, high = 0.0, 1.0
    for p, q, (lo, hi) in zip(a, b, bounds):
        if p == q:
            if not lo <= p <= hi:
                return 0.0
        else:
            u, v = sorted(((lo - p) / (q - p), (hi - p) / (q - p)))
            low, high = max(low, u), min(high, v)
    return max(0.0, high - low)


def test_time_in_areas(spark, root, tracks):
    expected = defaultdict(lambda: [0.0, 0.0])
    for area in boxes(spark, root, "watch_areas"):
        at = [area[k].timestamp() for k in ("t_from", "t_to")]
        bounds = [at, (area["lon_min"], area["lon_max"]), (area["lat_min"], area["lat_max"])]
        for mmsi, track in tracks.items():
            for a, b in legs_of(track):
                if share := share_inside(a, b, bounds):
                    total = expected[area["area_id"], mmsi]
                    total[0] += share * (b[0] - a[0])
                    total[1] += share * math.dist(a[1:], b[1:])
    expected = {k: v for k, v in expected.items() if v[0] >= 0.001}
    found = {(r.area_id, r.mmsi): [r.seconds, r.length] for r in batch.time_in_areas(spark, root).collect()}
    assert found.keys() == expected.keys() and found
    for k, v in expected.items():
        assert found[k] == pytest.approx(v, abs=1e-5)


def in_port(ports, x, y):
    return min((p["port_id"] for p in ports if p["lon_min"] <= x <= p["lon_max"] and p["lat_min"] <= y <= p["lat_max"]), default=None)


def closest(a, b):
    """Smallest distance of two legs while both last, or None."""
    start, end = max(a[0][0], b[0][0]), min(a[1][0], b[1][0])
    if start > end:
        return None

    def apart(t):
        at = [[p + (q - p) * (t - leg[0][0]) / (leg[1][0] - leg[0][0]) for p, q in zip(leg[0][1:], leg[1][1:])] for leg in (a, b)]
        return at[1][0] - at[0][0], at[1][1] - at[0][1]

    (x, y), (u, v) = apart(start), apart(end)
    u, v = u - x, v - y
    s = min(1, max(0, -(x * u + y * v) / (u * u + v * v))) if u or v else 0
    return math.hypot(x + s * u, y + s * v)


def test_near_misses(spark, root, small_dir, tracks):
    ports = boxes(spark, root, "ports")
    at_sea = sorted((a[0], m, a, b) for m, track in tracks.items() for a, b in legs_of(track)
                    if math.dist(a[1:], b[1:]) * 3600 <= b[0] - a[0] and in_port(ports, *a[1:]) is None and in_port(ports, *b[1:]) is None)
    expected = {}
    for i, (_, m, a, b) in enumerate(at_sea):
        for start, n, c, d in at_sea[i + 1 :]:
            if start > b[0]:
                break
            if m != n and (distance := closest((a, b), (c, d))) is not None and distance <= 0.05:
                pair = min(m, n), max(m, n)
                expected[pair] = min(distance, expected.get(pair, 1))
    found = {(r.mmsi_a, r.mmsi_b): r.d for r in batch.near_miss_job(spark, root).collect()}
    assert found == pytest.approx(expected, abs=1e-7)
    assert found or root == small_dir  # too few vessels there


def test_voyages(spark, root, tracks):
    ports = boxes(spark, root, "ports")
    routes = defaultdict(list)
    for mmsi, track in tracks.items():
        last = None
        for i, (t, x, y) in enumerate(track):
            port = in_port(ports, x, y)
            if port is not None:
                if last is not None and last[0] < i - 1:
                    routes[last[2], port].append((mmsi, t - last[1]))
                last = i, t, port
    expected = {k: (len(v), len({m for m, _ in v}), statistics.median(s for _, s in v)) for k, v in routes.items()}
    found = {(r.origin, r.destination): (r.voyages, r.vessels, r.median_s) for r in batch.voyage_matrix_job(spark, root).collect()}
    assert found == expected


def cells_moved(grid, rows):
    """Moves of one vessel: cells before and after, skipping rows outside the grid."""
    cells = [c for c in (min((g["cell_id"] for g in grid if g["lon_min"] <= x <= g["lon_max"] and g["lat_min"] <= y <= g["lat_max"]), default=None)
                         for _, _, x, y in rows) if c is not None]
    return [(a, b) for a, b in pairwise(cells) if a != b]


def ordered_rows(spark, root, table):
    out = defaultdict(list)
    for r in located_reports(read_table(spark, root, table)).select("mmsi", "t", "report_id", "lon", "lat").collect():
        out[r.mmsi].append((r.t, r.report_id, r.lon, r.lat))
    return {m: sorted(rows) for m, rows in out.items()}


def test_unusual_routes(spark, root):
    ports, grid = boxes(spark, root, "ports"), boxes(spark, root, "grid_cells")
    counts = Counter(move for rows in ordered_rows(spark, root, "ais_history").values() for move in cells_moved(grid, rows))
    leaving = Counter()
    for (a, _), n in counts.items():
        leaving[a] += n
    expected = {}
    for mmsi, rows in ordered_rows(spark, root, "ais_reports").items():
        last = None
        for i, (_, _, x, y) in enumerate(rows):
            if (port := in_port(ports, x, y)) is not None:
                if last is not None and last[0] < i - 1 and (made := cells_moved(grid, rows[last[0] : i + 1])):
                    score = statistics.fmean(-math.log((counts[m] + 1) / (leaving[m[0]] + len(grid) - 1)) for m in made)
                    expected[rows[last[0]][1]] = (mmsi, last[1], port, len(made), score)
                last = i, port
    limit = statistics.fmean(e[4] for e in expected.values()) + 3 * statistics.stdev(e[4] for e in expected.values())
    found = {r.start_id: tuple(r)[1:] for r in batch.unusual_routes_job(spark, root).collect()}
    assert found == {k: (*v[:4], pytest.approx(v[4]), v[4] > limit) for k, v in expected.items()} and found


def test_history_store(spark, root, tmp_path):
    speeds = defaultdict(list)
    for table in ("ais_history", "ais_reports"):
        for r in read_table(spark, root, table).filter("t is not null and mmsi is not null").select("mmsi", "speed").collect():
            if r.speed is not None and math.isfinite(r.speed):
                speeds[r.mmsi].append(r.speed)
    found = {r.mmsi: r for r in batch.history_update_job(spark, root).collect()}
    assert found.keys() == speeds.keys()
    for mmsi, own in speeds.items():
        assert found[mmsi].n == len(own) and found[mmsi].mean == pytest.approx(statistics.fmean(own), abs=1e-9)
        assert found[mmsi].sd == (None if len(own) == 1 else pytest.approx(statistics.stdev(own), abs=2e-6))


def test_history_does_not_depend_on_batches(spark, small_dir, tmp_path):
    reports = read_table(spark, small_dir, "ais_reports")
    whole, parts = HistoryStore(spark, f"{tmp_path}/whole"), HistoryStore(spark, f"{tmp_path}/parts")
    assert whole.speed_stats().count() == 0
    assert whole.add("week", reports) and not whole.add("week", reports.limit(5))
    for part in (0, 1, 2, 1):
        assert parts.add(f"part {part}", reports.filter(F.pmod("report_id", F.lit(3)) == part)) == (part != 1 or parts.read("batches").count() == 2)
    (tmp_path / "parts" / "version=9" / "speeds").mkdir(parents=True)  # a run that failed before it was done
    assert parts.add("nothing", reports.limit(0))
    as_rows = lambda s: {r.mmsi: (r.n, pytest.approx(r.mean), pytest.approx(r.sd, abs=2e-6)) for r in s.speed_stats().collect()}
    assert {r.mmsi: (r.n, r.mean, r.sd) for r in parts.speed_stats().collect()} == as_rows(whole)
    assert sorted(map(tuple, parts.read("visits").collect())) == sorted(map(tuple, whole.read("visits").collect()))


def test_text_of_trajectories_reads_back(spark, root):
    reports = located_reports(read_table(spark, root, "ais_reports"))
    texts = trajectory.trajectory_text(reports).withColumn("traj", F.when(F.col("mmsi") % 2 == 1, F.concat(F.lit("SRID=4326;"), "traj")).otherwise(F.col("traj")))
    read = trajectory.instants_of_text(texts).select("mmsi", "t", "lon", "lat")
    expected = reports.select("mmsi", "t", F.round("lon", 6), F.round("lat", 6))
    assert sorted(map(tuple, read.collect())) == sorted(map(tuple, expected.collect()))


def test_odd_trajectory_texts(spark):
    rows = [(1, None), (2, "{}"), (3, "POINT(1 2)@2011-03-01 00:00:00.000"), (4, " {POINT(-1.5 2e0)@2011-03-01 00:00:00.250, POINT(NaN 2)@soon or later} "), (5, "SRID=3857;{POINT(1 2)@x}")]
    found = trajectory.instants_of_text(spark.createDataFrame(rows, "id int, traj string")).collect()
    assert [(r.id, r.lon, r.lat) for r in found[:1]] == [(4, -1.5, 2.0)] and found[0].t.microsecond == 250_000
    assert len(found) == 2 and found[1].t is None
