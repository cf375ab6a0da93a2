"""Matching points to a table of boxes (ports, watch areas, grid cells).

A point-in-box test between two tables is a range join.  Spark has no range
join operator, so both sides are mapped to a coarse lon/lat grid: every box is
expanded to the grid cells it touches, every point gets its one cell, the
sides are equi-joined on the cell and the exact closed-bound test runs on the
candidates.  The box side is broadcast when its row count is under a checked
limit; beyond it the same plan runs as a shuffled hash join on the cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Box tables up to this many rows are broadcast to every task.
BOX_BROADCAST_ROWS = 100_000
# Side of the coarse cells used to pair points with boxes, in degrees.
BOX_CELL_DEG = 1.0


def _cell(c: Column, size: float) -> Column:
    return F.floor(c / F.lit(size)).cast("long")


def box_cells(boxes: DataFrame, size: float = BOX_CELL_DEG) -> DataFrame:
    """Each box repeated once per coarse cell ``(_gx, _gy)`` it touches."""
    return (
        boxes.withColumn("_gx", F.explode(F.sequence(_cell(F.col("lon_min"), size),
                                                     _cell(F.col("lon_max"), size))))
        .withColumn("_gy", F.explode(F.sequence(_cell(F.col("lat_min"), size),
                                                _cell(F.col("lat_max"), size))))
    )


def fits_broadcast(df: DataFrame, limit: int = BOX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``limit`` rows (counted on the small table itself)."""
    return df.limit(limit + 1).count() <= limit


def with_aggregates(table: DataFrame, per: DataFrame, key: str,
                    limit: int = BOX_BROADCAST_ROWS) -> DataFrame:
    """Every row of a reference ``table`` left-joined with ``per``, its aggregates by ``key``.

    ``per`` holds at most one row per key of ``table``, so once the table's
    row count is checked small, ``per`` is broadcast (the preserved side of a
    left join cannot be); otherwise the join shuffles.
    """
    side = F.broadcast(per) if fits_broadcast(table, limit) else per
    return table.join(side, key, "left")


def match_boxes(points: DataFrame, boxes: DataFrame, box_cols: list[str],
                lon: str = "lon", lat: str = "lat", t: str | None = None,
                size: float = BOX_CELL_DEG, broadcast_limit: int = BOX_BROADCAST_ROWS) -> DataFrame:
    """All (point, box) pairs with the point inside the box's closed bounds.

    ``boxes`` has ``lon_min, lat_min, lon_max, lat_max`` (and ``t_from, t_to``
    when ``t`` is given) plus ``box_cols`` to carry over.  Points with a NaN
    coordinate never match.  Every pair appears once: a point lies in exactly
    one coarse cell.
    """
    bounds = ["lon_min", "lat_min", "lon_max", "lat_max"] + (["t_from", "t_to"] if t else [])
    b = box_cells(boxes.select(*dict.fromkeys([*box_cols, *bounds])), size)
    # A large box lies in many cells, so the cells are counted.
    if fits_broadcast(b, broadcast_limit):
        b = F.broadcast(b)
    p = (points.filter(~F.isnan(lon) & ~F.isnan(lat))
         .withColumn("_gx", _cell(F.col(lon), size))
         .withColumn("_gy", _cell(F.col(lat), size)))
    cond = (
        (p["_gx"] == b["_gx"]) & (p["_gy"] == b["_gy"])
        & (p[lon] >= b["lon_min"]) & (p[lon] <= b["lon_max"])
        & (p[lat] >= b["lat_min"]) & (p[lat] <= b["lat_max"])
    )
    if t:
        cond = cond & (p[t] >= b["t_from"]) & (p[t] <= b["t_to"])
    joined = p.join(b, cond, "inner")
    keep = [p[c] for c in points.columns] + [b[c] for c in box_cols]
    return joined.select(*keep)


def cell_candidates(boxes: DataFrame, id_col: str, size: float = BOX_CELL_DEG) -> DataFrame:
    """One row per coarse cell ``(_gx, _gy)``: ``_cands``, the boxes touching it, by ascending id."""
    b = box_cells(boxes.select(id_col, "lon_min", "lat_min", "lon_max", "lat_max"), size)
    return b.groupBy("_gx", "_gy").agg(
        F.array_sort(F.collect_list(F.struct(id_col, "lon_min", "lat_min", "lon_max", "lat_max")))
        .alias("_cands"))


def first_box(points: DataFrame, boxes: DataFrame, id_col: str, lon: str = "lon", lat: str = "lat",
              size: float = BOX_CELL_DEG, broadcast_limit: int = BOX_BROADCAST_ROWS) -> DataFrame:
    """Points with ``id_col``: the smallest id whose closed box contains the point, else null.

    Each point joins the one candidate list of its coarse cell (a handful of
    boxes) and keeps the first candidate containing it, so there is no
    per-point aggregation and no second join.  The candidate table has one
    row per coarse cell touched by a box; it is broadcast when its row count
    is within ``broadcast_limit``, else joined on the cell with a shuffle.
    NaN coordinates get no cell and no box.
    """
    cands = cell_candidates(boxes, id_col, size)
    if fits_broadcast(cands, broadcast_limit):
        cands = F.broadcast(cands)
    x, y = F.col(lon), F.col(lat)
    known = ~F.isnan(x) & ~F.isnan(y)
    p = (points.withColumn("_gx", F.when(known, _cell(x, size)))
         .withColumn("_gy", F.when(known, _cell(y, size))))
    hits = F.filter("_cands", lambda b: (y >= b["lat_min"]) & (y <= b["lat_max"])
                    & (x >= b["lon_min"]) & (x <= b["lon_max"]))
    return (p.join(cands, ["_gx", "_gy"], "left")
            .withColumn(id_col, F.try_element_at(hits, F.lit(1))[id_col])
            .select(*points.columns, id_col))
