"""Visits to areas of any shape, and how full ports are.

A visit is found on a vessel's legs (see :mod:`tidewater.operators.legs`): each leg is cut where it meets
the lines through an area's edges, so every piece lies wholly inside or wholly outside.  The pieces inside are
joined over the legs of a vessel.  Only the first and the last piece of a visit look for each other, so a
vessel that lies in port for weeks, or an id that many vessels share, isn't gathered in one task.

Occupancy counts vessels hour by hour; each hour of a port is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.boxes import BOX_BROADCAST_ROWS, BOX_CELL_DEG, fits_broadcast, match_boxes
from tidewater.operators.legs import together, touched_cells
from tidewater.operators.sequence import with_neighbours

#: Shorter visits don't count.
LEAST_VISIT_SECONDS = 0.5
#: Points this close to an edge, in degrees, lie on it.
EDGE_DEG = 1e-10
HOUR, DAY = 3_600_000_000, 86_400_000_000


def one_per_instant(reports: DataFrame) -> DataFrame:
    """``report_id, mmsi, t, lon, lat``: of a vessel's reports at the same time, the one with the smallest id."""
    first = F.min(F.struct("report_id", "lon", "lat")).alias("first")
    return reports.groupBy("mmsi", "t").agg(first).select("first.report_id", "mmsi", "t", "first.lon", "first.lat")


def _inside(x: Column, y: Column, edges: Column) -> Column:
    """The point lies on an edge, or a ray from it crosses an odd number of them."""
    def near(e: Column) -> Column:
        u, v = e.x1 - e.x0, e.y1 - e.y0
        off = (x - e.x0) * v - (y - e.y0) * u
        return ((off * off <= EDGE_DEG**2 * (u * u + v * v))
                & x.between(F.least(e.x0, e.x1) - EDGE_DEG, F.greatest(e.x0, e.x1) + EDGE_DEG)
                & y.between(F.least(e.y0, e.y1) - EDGE_DEG, F.greatest(e.y0, e.y1) + EDGE_DEG))

    def crossed(e: Column) -> Column:
        return ((e.y0 > y) != (e.y1 > y)) & (x < e.x0 + F.try_divide((y - e.y0) * (e.x1 - e.x0), e.y1 - e.y0))

    return F.exists(edges, near) | (F.size(F.filter(edges, crossed)) % 2 == 1)


def _pieces_inside(met: DataFrame) -> DataFrame:
    """Adds ``pieces``: from and to which share of the leg it is inside the area; single points count."""
    u, v = F.col("lon1") - F.col("lon0"), F.col("lat1") - F.col("lat0")

    def meets(e: Column) -> Column:
        a, b = e.x1 - e.x0, e.y1 - e.y0
        return F.try_divide((e.x0 - F.col("lon0")) * b - (e.y0 - F.col("lat0")) * a, u * b - v * a)

    def joined(done: Column, piece: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last.a.alias("a"), piece.b.alias("b"))))
        return F.when(last.b == piece.a, longer).otherwise(F.concat(done, F.array(piece)))

    # Both ends stand twice, which makes them pieces too: the legs before and after share them.
    ends = [F.array(F.lit(s), F.lit(s)) for s in (0.0, 1.0)]
    between = F.array_sort(F.filter(F.transform("edges", meets), lambda s: (s > 0) & (s < 1)))
    cuts = met.withColumn("cuts", F.concat(ends[0], between, ends[1]))
    spans = F.transform(F.slice("cuts", 1, F.size("cuts") - 1), lambda s, i: F.struct(s.alias("a"), F.get("cuts", i + 1).alias("b")))
    middle = lambda p: (p.a + p.b) / 2
    inside = F.filter(spans, lambda p: _inside(F.col("lon0") + middle(p) * u, F.col("lat0") + middle(p) * v, F.col("edges")))
    return (cuts.withColumn("inside", inside)
            .withColumn("pieces", F.aggregate("inside", F.array().cast("array<struct<a:double,b:double>>"), joined)))


def leg_pieces(all_legs: DataFrame, areas: DataFrame, size: float = BOX_CELL_DEG, broadcast_limit: int = BOX_BROADCAST_ROWS) -> DataFrame:
    """``area_id, mmsi, leg_t, t, until, enters, leaves``: the parts of legs inside areas.

    ``areas`` has ``area_id`` and ``corners``, an array of ``lon, lat`` around a simple polygon in either direction.
    ``enters`` and ``leaves`` tell whether the leg itself leads in from outside, and out again.
    """
    corner = F.transform("corners", lambda c, i: F.struct(
        c.lon.alias("x0"), c.lat.alias("y0"), F.get("corners", (i + 1) % F.size("corners")).lon.alias("x1"),
        F.get("corners", (i + 1) % F.size("corners")).lat.alias("y1")))
    lon, lat = F.transform("corners", lambda c: c.lon), F.transform("corners", lambda c: c.lat)
    shapes = touched_cells(areas.filter(F.size("corners") > 2).select("area_id", corner.alias("edges"), F.array_min(lon).alias("lon_min"), F.array_max(lon).alias("lon_max"),
                                                               F.array_min(lat).alias("lat_min"), F.array_max(lat).alias("lat_max")), "area",
                    {"x": (F.col("lon_min"), F.col("lon_max"), size), "y": (F.col("lat_min"), F.col("lat_max"), size)})
    # A large area lies in many cells, so the cells are counted.
    if fits_broadcast(shapes, broadcast_limit):
        shapes = F.broadcast(shapes)
    low, high = ({c: f(f"{c}0", f"{c}1") for c in ("lon", "lat")} for f in (F.least, F.greatest))
    placed = touched_cells(all_legs, "leg", {"x": (low["lon"], high["lon"], size), "y": (low["lat"], high["lat"], size)})
    apart = [(high[c] < F.col(f"{c}_min")) | (low[c] > F.col(f"{c}_max")) for c in ("lon", "lat")]
    met = placed.join(shapes, together("leg", "area", "xy") & ~(apart[0] | apart[1]))

    def at(share: str) -> Column:
        since = F.round(F.col(share) * (F.col("t1") - F.col("t0")) * 1e6).cast("long")
        return F.timestamp_micros(F.round(F.col("t0") * 1e6).cast("long") + since)

    return (_pieces_inside(met).select("area_id", "mmsi", "t0", "t1", F.inline("pieces"))
            .select("area_id", "mmsi", F.col("t0").alias("leg_t"), at("a").alias("t"), at("b").alias("until"),
                    (F.col("a") > 0).alias("enters"), (F.col("b") < 1).alias("leaves")))


def polygon_visits(pieces: DataFrame) -> DataFrame:
    """``mmsi, area_id, enter_t, leave_t, entered, departed`` of every visit, from :func:`leg_pieces`.

    Times are rounded to seconds.  ``entered`` and ``departed`` are false where the vessel's joined legs begin or end inside.
    """
    keys = ["mmsi", "area_id"]
    tied = pieces.select(*keys, "t", "until", "enters", "leaves", F.struct("leg_t", "until").alias("place"))
    near = with_neighbours(tied, keys, ["until"], tie="place")
    ends = (near.withColumns({"first": F.coalesce(F.col("prev_until") < F.col("t"), F.lit(True)), "last": F.coalesce(F.col("next_t") > F.col("until"), F.lit(True))})
            .filter("first or last").select(*keys, "t", "until", "enters", "leaves", "place", "first", "last"))
    # After the first piece of a visit the next row here is its last, unless it is both.
    visits = with_neighbours(ends, keys, ["until", "leaves"], tie="place", prev=False).filter("first")
    until, leaves = (F.when(F.col("last"), F.col(c)).otherwise(F.col(f"next_{c}")) for c in ("until", "leaves"))
    second = lambda c: F.timestamp_seconds(F.round(F.unix_micros(c) / F.lit(1e6)))
    return (visits.select(*keys, "t", until.alias("end"), F.col("enters").alias("entered"), leaves.alias("departed"))
            .filter(F.unix_micros("end") - F.unix_micros("t") >= LEAST_VISIT_SECONDS * 1e6)
            .select(*keys, second("t").alias("enter_t"), second("end").alias("leave_t"), "entered", "departed"))


def port_occupancy(reports: DataFrame, ports: DataFrame) -> DataFrame:
    """``port_id, day, peak, peak_t, vessel_s``: most vessels at once in each port and day, since when, and the seconds of all vessels.

    A vessel is in port from a report inside the port's closed box until its next report.  ``reports``
    have one row for each vessel and instant.
    """
    seen = with_neighbours(reports.select("report_id", "mmsi", "t", "lon", "lat"), ["mmsi"], [], prev=False).filter("next_t is not null")
    stays = match_boxes(seen, ports, ["port_id"]).select("port_id", F.unix_micros("t").alias("a"), F.unix_micros("next_t").alias("b"))
    hours = F.sequence(F.floor(F.col("a") / HOUR) * HOUR, F.col("b") - 1, F.lit(HOUR))
    parts = (stays.withColumn("hour", F.explode(hours))
             .select("port_id", "hour", F.greatest("a", "hour").alias("a"), F.least("b", F.col("hour") + HOUR).alias("b")))
    steps = F.array(F.struct(F.col("a").alias("at"), F.lit(1).alias("step"), (F.col("b") - F.col("a")).alias("us")),
                    F.struct(F.col("b").alias("at"), F.lit(-1).alias("step"), F.lit(0).cast("long").alias("us")))
    changes = (parts.select("port_id", "hour", F.inline(steps)).groupBy("port_id", "hour", "at").agg(F.sum("step").alias("step"), F.sum("us").alias("us"))
               .filter(F.col("at") < F.col("hour") + HOUR))
    so_far = Window.partitionBy("port_id", "hour").orderBy("at")
    most = F.max(F.struct("n", (-F.col("at")).alias("before"))).alias("most")
    return (changes.withColumn("n", F.sum("step").over(so_far))
            .groupBy("port_id", F.timestamp_micros(F.floor(F.col("hour") / DAY) * DAY).alias("day")).agg(most, (F.sum("us") / 1e6).alias("vessel_s"))
            .select("port_id", "day", F.col("most.n").alias("peak"), F.timestamp_micros(-F.col("most.before")).alias("peak_t"), "vessel_s"))
