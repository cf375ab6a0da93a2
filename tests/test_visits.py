"""Visits to polygons and occupancy of ports against plain Python on real rows, and made-up tracks along edges."""

from __future__ import annotations

from collections import defaultdict
from datetime import UTC, datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from tidewater.plans import batch
from tidewater.sources.tables import located_reports, read_table


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "mid_dir"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def tracks(spark, root):
    """Each vessel's positions by microsecond, of the smallest report id."""
    out = defaultdict(dict)
    for r in located_reports(read_table(spark, root, "ais_reports")).select("mmsi", F.unix_micros("t").alias("t"), "report_id", "lon", "lat").orderBy("report_id").collect():
        out[r.mmsi].setdefault(r.t, (r.lon, r.lat))
    return {m: sorted(rows.items()) for m, rows in out.items()}


@pytest.fixture(scope="module")
def ports(spark, root):
    return read_table(spark, root, "ports").collect()


def notched(p):
    """The port's box with a notch in its northern side."""
    w, h = p.lon_max - p.lon_min, p.lat_max - p.lat_min
    return [(p.lon_min, p.lat_min), (p.lon_max, p.lat_min), (p.lon_max, p.lat_max), (p.lon_min + w / 2, p.lat_min + 0.8 * h), (p.lon_min, p.lat_max)]


def polygons(spark, shapes):
    return spark.createDataFrame(shapes, "area_id int, corners array<struct<lon:double,lat:double>>")


def clipped(a, b, corners):
    """Share of a leg inside a convex polygon with corners counter-clockwise, or None."""
    low, high = 0.0, 1.0
    for (x0, y0), (x1, y1) in zip(corners, corners[1:] + corners[:1]):
        f, g = ((x1 - x0) * (p[1] - y0) - (y1 - y0) * (p[0] - x0) for p in (a, b))
        if f < 0 and g < 0:
            return None
        if f < 0:
            low = max(low, f / (f - g))
        elif g < 0:
            high = min(high, f / (f - g))
    return (low, high) if low <= high else None


def visits_by_halves(track, corners):
    """Visits as joined pieces in the two convex halves of a notched box."""
    south_west, south_east, north_east, notch, north_west = corners
    halves = [[south_west, south_east, notch, north_west], [south_west, south_east, north_east, notch]]
    out, before = [], None
    for (t0, a), (t1, b) in pairwise(track):
        if t1 - t0 > 600_000_000:
            before = None
            continue
        for low, high in sorted(s for half in halves if (s := clipped(a, b, half))):
            start, end = t0 + low * (t1 - t0), t0 + high * (t1 - t0)
            if out and before is not None and start <= out[-1][1] + 1:
                if end >= out[-1][1]:
                    out[-1][1], out[-1][3] = end, high < 1
            else:
                out.append([start, end, low > 0, high < 1])
            before = t1
    return [v for v in out if v[1] - v[0] >= 500_000]


def test_visits_to_notched_ports(spark, root, tracks, ports):
    found = batch.polygon_visits_job(spark, root, polygons(spark, [(p.port_id, notched(p)) for p in ports])).collect()
    expected = [(m, p.port_id, *v) for m, track in tracks.items() for p in ports for v in visits_by_halves(track, notched(p))]
    assert len(found) == len(expected) and (found or root.endswith("001"))
    for f, (m, p, start, end, entered, departed) in zip(sorted(found), sorted(expected)):
        assert (f.mmsi, f.area_id, f.entered, f.departed) == (m, p, entered, departed)
        assert abs(f.enter_t.timestamp() - start / 1e6) <= 0.5001 and abs(f.leave_t.timestamp() - end / 1e6) <= 0.5001


def test_corners_may_start_anywhere(spark, mid_dir):
    port = read_table(spark, mid_dir, "ports").orderBy("port_id").collect()
    turned = [[(p.port_id, (notched(p)[k:] + notched(p)[:k])[::way]) for p in port] for k, way in ((0, 1), (2, 1), (3, -1))]
    results = [sorted(map(tuple, batch.polygon_visits_job(spark, mid_dir, polygons(spark, shapes)).collect())) for shapes in turned]
    assert results[0] == results[1] == results[2] != []


def test_port_occupancy(spark, root, tracks, ports):
    day = 86_400_000_000
    expected = {}
    for p in ports:
        stays = [(a, b) for track in tracks.values() for (a, (x, y)), (b, _) in pairwise(track)
                 if p.lon_min <= x <= p.lon_max and p.lat_min <= y <= p.lat_max]
        by_day = defaultdict(list)
        for a, b in stays:
            for d in range(a // day, (b - 1) // day + 1):
                by_day[d].append((max(a, d * day), min(b, (d + 1) * day)))
        for d, parts in by_day.items():
            changes, n, most = defaultdict(int), 0, (0, 0)
            for a, b in parts:
                changes[a] += 1
                changes[b] -= 1
            for at in sorted(changes):
                n += changes[at]
                most = max(most, (n, -at))
            expected[p.port_id, d] = (most[0], -most[1], pytest.approx(sum(b - a for a, b in parts) / 1e6))
    micros = lambda t: (t.astimezone(UTC) - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)
    found = {(r.port_id, micros(r.day) // day): (r.peak, micros(r.peak_t), r.vessel_s) for r in batch.port_occupancy_job(spark, root).collect()}
    assert found == expected and found
