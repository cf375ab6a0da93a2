"""Density clustering of report points in space and time, and its outliers.

Distance between points p and q::

    d(p, q) = sqrt((lon_p - lon_q)^2 + (lat_p - lat_q)^2) + |t_p - t_q| / time_scale

(seconds of time over ``time_scale`` weigh as one degree).  ``q`` is a
neighbour of ``p`` when it is another point with ``d <= eps``; a core point
has at least ``min_pts`` neighbours (itself not counted).  Cores that are
neighbours share a cluster, transitively; a cluster is named by its smallest
core id.  A non-core point with a core neighbour joins the neighbouring
cluster with the smallest id; the rest are outliers.  Labels do not depend on
any visiting order, so results repeat exactly.

Plan:

* neighbours: points are bucketed into cubes of side eps (degrees) by
  eps * time_scale (seconds).  Any neighbour lies in one of the 27 cubes
  around a point, so one side is copied to its own cube and those of the 13
  cubes of one half-space that lie within eps of it (about 8.6 copies on
  average instead of 27), joined on the cube, refined by the exact distance
  and then emitted in both directions.  Where pairs are stored, points are
  shuffled by blocks of many cubes and copied to the cubes afterwards, so few
  are sent more than once.
* core distance: ``row_number`` over each point's neighbours by distance.
* clusters need no list of all pairs.  Points are put into cells so small that
  all points of a cell are neighbours.  Every point of a cell with more than
  ``min_pts`` points is a core; only points of emptier cells look for their
  neighbours one by one.  All cores of a cell share a cluster, so clusters
  are connected components of cells.  Two cells are linked or not by the
  bounds of their cores; where the bounds leave it open, ever smaller parts of
  the two cells are compared, and in the end the points of the smallest parts.
* connected components: alternating large-star / small-star rounds
  (Kiveris et al., 2014), which take a logarithmic number of rounds even on
  long chains; each round's edge list is checkpointed to the shared checkpoint
  folder to keep the lineage short.
"""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.geo import st_distance
from tidewater.schema import DENSITY_EPS, DENSITY_MIN_PTS, TIME_SCALE_SECONDS
from tidewater.session import checkpoint_root, joins_on_partial_keys

log = logging.getLogger(__name__)

# The cube itself and its 26 neighbours, and those of one half-space.
_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))
_HALF_OFFSETS = [o for o in _OFFSETS if o >= (0, 0, 0)]
# Cubes along each side of the blocks by which points are shuffled.
_BLOCK_CUBES = 16

# Sides of a cell as shares of eps, in degrees and in time: its diagonal, 0.34 * sqrt(2) + 0.51, is below eps,
# and blocks of 3 x 3 x 2 cells are longer than eps on every side.
_CELL_SIDE, _CELL_TIME = 0.34, 0.51
_BLOCK = {"x": 3, "y": 3, "k": 2}
# Parts along each side of a cell where its bounds don't settle whether it touches another.
_PARTS = (4, 16)
# Bounds this close to eps leave the decision to the exact distance.
_SLACK = 1e-9


def density_points(reports: DataFrame, key: str = "report_id") -> DataFrame:
    """Points to cluster: ``id, mmsi, lon, lat, t`` of reports with a known position."""
    return (reports.filter(~F.isnan("lon") & ~F.isnan("lat"))
            .select(F.col(key).alias("id"), "mmsi", "lon", "lat", "t"))


def _cubes(points: DataFrame, eps: float, time_scale: float) -> DataFrame:
    tsec = F.unix_micros("t") / F.lit(1e6)
    return (points.withColumn("cx", F.floor(F.col("lon") / F.lit(eps)).cast("long"))
            .withColumn("cy", F.floor(F.col("lat") / F.lit(eps)).cast("long"))
            .withColumn("ct", F.floor(tsec / F.lit(eps * time_scale)).cast("long")))


def _offsets(offsets: list[tuple[int, int, int]]) -> F.Column:
    return F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dt).alias("dt")) for dx, dy, dt in offsets]))


def _copies(p: DataFrame, offsets: list[tuple[int, int, int]], eps: float, time_scale: float, *keep: str) -> DataFrame:
    """``b_id, b_lon, b_lat, b_t, cx, cy, ct, same`` and the columns ``keep``: each point in every cube of ``offsets`` within eps of it."""
    tsec = F.unix_micros("t") / F.lit(1e6)
    span_t = eps * time_scale

    def gap(v: F.Column, cell: str, step: str, side: float) -> F.Column:
        # Distance from the point to the neighbour cube along one axis (0 for its own cube).
        low, high = F.col(cell) * F.lit(side), (F.col(cell) + F.lit(1)) * F.lit(side)
        return F.greatest(F.lit(0.0), F.when(F.col(step) > 0, high - v)
                          .when(F.col(step) < 0, v - low).otherwise(F.lit(0.0)))

    gx, gy = gap(F.col("lon"), "cx", "o.dx", eps), gap(F.col("lat"), "cy", "o.dy", eps)
    gt = gap(tsec, "ct", "o.dt", span_t) / F.lit(float(time_scale))
    # A copy can only meet a point of the target cube when the cube lies within eps of it; the slack
    # keeps rounding from dropping a true neighbour (pairs are refined by the exact distance later).
    reachable = F.sqrt(gx * gx + gy * gy) + gt <= F.lit(eps * (1 + 1e-9) + 1e-12)
    return (p.withColumn("o", _offsets(offsets))
            .filter(reachable)
            .select(*keep, F.col("id").alias("b_id"), F.col("lon").alias("b_lon"), F.col("lat").alias("b_lat"),
                    F.col("t").alias("b_t"),
                    (F.col("cx") + F.col("o.dx")).alias("cx"), (F.col("cy") + F.col("o.dy")).alias("cy"),
                    (F.col("ct") + F.col("o.dt")).alias("ct"),
                    ((F.col("o.dx") == 0) & (F.col("o.dy") == 0) & (F.col("o.dt") == 0)).alias("same")))


def _pair_distance(time_scale: float) -> F.Column:
    return st_distance(F.col("a_lon"), F.col("a_lat"), F.col("a_t"), F.col("b_lon"), F.col("b_lat"), F.col("b_t"), time_scale)


def _as_a(p: DataFrame, *keep: str) -> DataFrame:
    return p.select(*(F.col(c).alias(f"a_{c}") for c in ("id", "lon", "lat", "t")), *keep)


def _block_of_cube(dx: int = 0, dy: int = 0, dt: int = 0) -> F.Column:
    return F.xxhash64(*(F.floor((F.col(c) + F.lit(step)) / F.lit(_BLOCK_CUBES)) for c, step in (("cx", dx), ("cy", dy), ("ct", dt))))


def _by_block(points: DataFrame, steps: list[tuple[int, int, int]], eps: float, time_scale: float) -> DataFrame:
    """The points with their cubes, once in each block that holds a cube so many ``steps`` away."""
    blocks = F.array_distinct(F.array(*(_block_of_cube(*step) for step in steps)))
    sent = (_cubes(points.select("id", "lon", "lat", "t"), eps, time_scale).select("id", "lon", "lat", "t", F.explode(blocks).alias("block"))
            .repartition("block"))
    return _cubes(sent, eps, time_scale)


def _outermost(offsets: list[tuple[int, int, int]]) -> list[tuple[int, ...]]:
    """Steps to the corners of all ``offsets``: blocks are longer than the steps, so these lead to every block that the others lead to."""
    return list(itertools.product(*(sorted({min(steps), max(steps)}) for steps in zip(*offsets))))


def _in_same_cubes(a: DataFrame, b: DataFrame, offsets: list[tuple[int, int, int]], eps: float, time_scale: float) -> DataFrame:
    """Each point of ``a`` with those of ``b`` that have a copy in its cube, see :func:`_copies`.

    To be run under :func:`joins_on_partial_keys`, or else Spark shuffles all copies once more.
    """
    keys = ["block", "cx", "cy", "ct"]
    copies = _copies(_by_block(b, _outermost(offsets), eps, time_scale), offsets, eps, time_scale, "block").filter(F.col("block") == _block_of_cube())
    return _as_a(_by_block(a, [(0, 0, 0)], eps, time_scale), *keys).join(copies, keys)


def _both_ways(met: DataFrame, eps: float, time_scale: float) -> DataFrame:
    pairs = (met.filter(~F.col("same") | (F.col("a_id") < F.col("b_id")))
             .select("a_id", "b_id", _pair_distance(time_scale).alias("d"))
             .filter(F.col("d") <= F.lit(eps)))
    back = pairs.select(F.col("b_id").alias("a_id"), F.col("a_id").alias("b_id"), "d")
    return pairs.unionByName(back)


def neighbours(points: DataFrame, eps: float = DENSITY_EPS,
               time_scale: float = TIME_SCALE_SECONDS) -> DataFrame:
    """``a_id, b_id, d``: every ordered pair of distinct points with ``d <= eps``."""
    p = _cubes(points.select("id", "lon", "lat", "t"), eps, time_scale)
    return _both_ways(_as_a(p, "cx", "cy", "ct").join(_copies(p, _HALF_OFFSETS, eps, time_scale), ["cx", "cy", "ct"]), eps, time_scale)


def stored_neighbours(points: DataFrame, eps: float = DENSITY_EPS, time_scale: float = TIME_SCALE_SECONDS) -> DataFrame:
    """The rows of :func:`neighbours`, computed now with a far smaller shuffle and kept in the checkpoint folder."""
    checkpoint_root(points.sparkSession)
    with joins_on_partial_keys(points.sparkSession):
        return _both_ways(_in_same_cubes(points, points, _HALF_OFFSETS, eps, time_scale), eps, time_scale).checkpoint(eager=True)


def core_distance(points: DataFrame, pairs: DataFrame, min_pts: int = DENSITY_MIN_PTS) -> DataFrame:
    """``id, core_d``: distance to the ``min_pts``-th nearest neighbour, null if fewer."""
    w = Window.partitionBy("a_id").orderBy("d", "b_id")
    kth = (pairs.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") == min_pts)
           .select(F.col("a_id").alias("id"), F.col("d").alias("core_d")))
    return points.select("id").join(kth, "id", "left")


def reachability(points: DataFrame, pairs: DataFrame, cores: DataFrame) -> DataFrame:
    """``id, reach``: smallest ``max(core_d(p), d(p, q))`` over core neighbours p of q."""
    c = cores.filter(F.col("core_d").isNotNull()).select(F.col("id").alias("a_id"), "core_d")
    r = (pairs.join(c, "a_id")
         .groupBy("b_id").agg(F.min(F.greatest("core_d", "d")).alias("reach"))
         .withColumnRenamed("b_id", "id"))
    return points.select("id").join(r, "id", "left")


def _undirected(edges: DataFrame) -> DataFrame:
    return (edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
            .filter(F.col("u") != F.col("v")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _undirected(both.join(m, "u").filter(F.col("v") > F.col("u"))
                       .select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    j = e.join(m, "u")
    return _undirected(j.select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .unionByName(j.select("u", F.col("m").alias("v"))))


def _is_star_forest(e: DataFrame) -> bool:
    # Stars: every edge joins a leaf u to a root v; no root is a leaf and no
    # leaf has two roots.
    leaves = e.select(F.col("u").alias("n")).distinct()
    roots = e.select(F.col("v").alias("n")).distinct()
    if leaves.join(roots, "n").limit(1).count() > 0:
        return False
    return e.groupBy("u").count().filter(F.col("count") > 1).limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``node, label``: label = smallest node id of its component, for nodes with edges.

    ``edges`` has columns ``u, v`` (either direction).
    """
    checkpoint_root(edges.sparkSession)
    e = _undirected(edges).checkpoint(eager=True)
    for i in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        if _is_star_forest(e):
            log.info("connected components settled after %d rounds", i + 1)
            break
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    leaves = e.select(F.col("u").alias("node"), F.col("v").alias("label"))
    roots = e.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()
    return leaves.unionByName(roots)


def _cell(eps: float, time_scale: float, parts: int = 1) -> F.Column:
    """The cell that holds a point, or the part of it when its sides are divided into ``parts``."""
    side, span = eps * _CELL_SIDE / parts, eps * _CELL_TIME * time_scale / parts
    return F.struct(F.floor(F.col("lon") / F.lit(side)).alias("x"), F.floor(F.col("lat") / F.lit(side)).alias("y"),
                    F.floor(F.unix_micros("t") / F.lit(1e6) / F.lit(span)).alias("k"))


def _bounds(cores: DataFrame, side: str, *keys: str) -> DataFrame:
    """Bounds of the cores of each group in position and time, every column named after ``side``."""
    seconds = F.unix_micros("t") / F.lit(1e6)
    spans = [f(c).alias(f"{side}_{name}_{end}") for name, c in (("lon", F.col("lon")), ("lat", F.col("lat")), ("s", seconds))
             for end, f in (("min", F.min), ("max", F.max))]
    return (cores.groupBy(*(F.col(k).alias(f"{side}_{k}") for k in keys)).agg(F.min("id").alias(f"{side}_id"), *spans))


def _nearest_and_farthest(time_scale: float) -> tuple[F.Column, F.Column]:
    """Limits of the distance between a point within the bounds of ``a`` and one within those of ``b``."""
    def apart(c: str) -> tuple[F.Column, F.Column]:
        ahead, behind = F.col(f"b_{c}_min") - F.col(f"a_{c}_max"), F.col(f"a_{c}_min") - F.col(f"b_{c}_max")
        return F.greatest(F.lit(0.0), ahead, behind), F.greatest(-ahead, -behind)

    return tuple(F.sqrt(x * x + y * y) + s / F.lit(float(time_scale)) for x, y, s in zip(apart("lon"), apart("lat"), apart("s")))


def _by_region(cells: DataFrame, side: str, offsets: list[tuple[int, int, int]]) -> DataFrame:
    """The cells, each once for every block at one of ``offsets`` ``o`` from its own: ``block_x, block_y, block_k``.

    They are shuffled by regions of many blocks and copied to the blocks afterwards, so few are sent more than once.
    """
    def block(*steps: F.Column) -> list[F.Column]:
        return [F.floor(F.col(f"{side}_cell")[c] / F.lit(n)) + step for (c, n), step in zip(_BLOCK.items(), steps)]

    def region(*steps: F.Column) -> F.Column:
        return F.xxhash64(*(F.floor(c / F.lit(_BLOCK_CUBES)) for c in block(*steps)))

    regions = F.array_distinct(F.array(*(region(*map(F.lit, step)) for step in _outermost(offsets))))
    target = F.col("o.dx"), F.col("o.dy"), F.col("o.dt")
    return (cells.withColumn("region", F.explode(regions)).repartition("region").withColumn("o", _offsets(offsets))
            .filter(F.col("region") == region(*target)).select("*", *(c.alias(f"block_{name}") for name, c in zip(_BLOCK, block(*target)))))


def _cell_links(cores: DataFrame, eps: float, time_scale: float) -> DataFrame:
    """``u, v``: smallest core ids of each two cells that hold cores within eps of each other."""
    nearest, farthest = _nearest_and_farthest(time_scale)
    near, sure = nearest <= F.lit(eps * (1 + _SLACK)), farthest <= F.lit(eps * (1 - _SLACK))

    a, b = _by_region(_bounds(cores, "a", "cell"), "a", [(0, 0, 0)]), _by_region(_bounds(cores, "b", "cell"), "b", _HALF_OFFSETS)
    same = (F.col("o.dx") == 0) & (F.col("o.dy") == 0) & (F.col("o.dt") == 0)
    with joins_on_partial_keys(cores.sparkSession):
        tested = (a.drop("o").join(b, ["region", *(f"block_{c}" for c in _BLOCK)]).filter(~same | (F.col("a_id") < F.col("b_id"))).filter(near)
                  .select(F.col("a_id").alias("u"), F.col("b_id").alias("v"), "a_cell", "b_cell", sure.alias("sure")).checkpoint(eager=True))
    links = tested.filter("sure").select("u", "v")
    keys = ["cell"]
    for parts in _PARTS:
        unsure = _unsettled(tested)
        if unsure.isEmpty():
            return links
        finer = [*keys, f"part{parts}"]
        cores = cores.withColumn(finer[-1], _cell(eps, time_scale, parts))
        tested = (unsure.join(_bounds(cores, "a", *finer), [f"a_{k}" for k in keys]).join(_bounds(cores, "b", *finer), [f"b_{k}" for k in keys])
                  .filter(near).select("u", "v", *(f"{side}_{k}" for side in "ab" for k in finer), sure.alias("sure")).checkpoint(eager=True))
        links, keys = links.union(tested.filter("sure").select("u", "v").distinct()), finer
    places = cores.select(*keys, "lon", "lat", "t").distinct()
    a, b = (places.select(*(F.col(c).alias(f"{side}_{c}") for c in places.columns)) for side in "ab")
    exact = (_unsettled(tested).join(a, [f"a_{k}" for k in keys]).join(b, [f"b_{k}" for k in keys])
             .filter(_pair_distance(time_scale) <= F.lit(eps)).select("u", "v").distinct())
    return links.union(exact)


def _unsettled(tested: DataFrame) -> DataFrame:
    """Pairs of cells, or of their parts, where no part has shown yet that the cells are linked."""
    return tested.filter("NOT sure").drop("sure").join(tested.filter("sure").select("u", "v").distinct(), ["u", "v"], "left_anti")


def _some_of_each(met: DataFrame, most: int) -> DataFrame:
    """``a_id, b_id``: up to so many neighbours of each point, chosen in the point's block, so that no others are sent or stored."""
    w = Window.partitionBy("block", "a_id").orderBy("b_id")
    return met.select("block", "a_id", "b_id").withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= most).select("a_id", "b_id")


def density_clusters(points: DataFrame, eps: float = DENSITY_EPS, min_pts: int = DENSITY_MIN_PTS,
                     time_scale: float = TIME_SCALE_SECONDS) -> DataFrame:
    """``id, cluster`` for points in a cluster (cores and joined non-cores)."""
    checkpoint_root(points.sparkSession)
    p = points.select("id", "lon", "lat", "t", _cell(eps, time_scale).alias("cell"))
    crowded = p.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > min_pts)
    p = p.join(crowded, "cell", "left").select(p["*"], F.col("n").isNotNull().alias("full")).checkpoint(eager=True)

    loose = p.filter("NOT full")
    in_crowds = _some_of_each(_in_same_cubes(loose, p.filter("full"), _OFFSETS, eps, time_scale)
                              .filter(_pair_distance(time_scale) <= F.lit(eps)), min_pts)
    # Neighbours b of each point a of an emptier cell.  In crowds, min_pts of them are enough: they make it a core.
    among_loose = _both_ways(_in_same_cubes(loose, loose, _HALF_OFFSETS, eps, time_scale), eps, time_scale).select("a_id", "b_id")
    with joins_on_partial_keys(points.sparkSession):
        pairs = among_loose.union(in_crowds).checkpoint(eager=True)
    counts = pairs.groupBy(F.col("a_id").alias("id")).agg(F.count(F.lit(1)).alias("k"))
    found = loose.join(counts.filter(F.col("k") >= min_pts), "id", "left_semi")
    cores = p.filter("full").unionByName(found.select(p.columns)).checkpoint(eager=True)

    cells = cores.groupBy("cell").agg(F.min("id").alias("node"))
    labels = connected_components(_cell_links(cores, eps, time_scale))
    named = cells.join(labels, "node", "left").select("cell", F.coalesce("label", "node").alias("cluster"))
    core_labels = cores.select("id", "cell").join(named, "cell").select("id", "cluster").checkpoint(eager=True)
    # A point that is no core has fewer than min_pts neighbours.
    border = (pairs.join(counts.filter(F.col("k") < min_pts).select(F.col("id").alias("a_id")), "a_id", "left_semi")
              .join(core_labels.withColumnRenamed("id", "b_id"), "b_id")
              .groupBy(F.col("a_id").alias("id")).agg(F.min("cluster").alias("cluster")))
    return core_labels.unionByName(border)


def cluster_sizes(labels: DataFrame) -> DataFrame:
    """``cluster, n``."""
    return labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
