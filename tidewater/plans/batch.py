"""Batch jobs over the report tables of one folder.

Every job takes ``(spark, root)``: ``root`` is a folder holding the Parquet
tables (``ais_reports``, ``ais_history``, ``ais_messages``, ``speed_latest``,
``ports``, ``grid_cells``, ``watch_areas``).  Jobs return a lazy DataFrame
with the columns their docstring names; nothing is collected to the driver
except the rows of small reference tables, whose size is checked first.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.geo import in_port as in_port_expr
from tidewater.functions.geo import instant_text as instant_text_expr
from tidewater.functions.geo import out_of_port as out_of_port_expr
from tidewater.functions.geo import st_distance as st_distance_expr
from tidewater.functions.geo import with_uniform_cell
from tidewater.functions.time import tumble
from tidewater.operators import cleaning, counts, density, heatmap, legs, outliers, ports, routes, speed, trajectory, visits, voyages
from tidewater.operators.boxes import match_boxes, with_aggregates
from tidewater.operators.history import HistoryStore
from tidewater.operators.sequence import with_neighbours
from tidewater.schema import (
    AIS_TIME_FORMAT,
    DENSITY_EPS,
    DENSITY_MIN_PTS,
    PORT_BOX,
    RARE_CELL_VISITS,
    REPORT_FIELDS,
    TIME_SCALE_SECONDS,
    WATCH_BOX,
    StBox,
)
from tidewater.session import checkpoint_root, scratch_path, use_utc
from tidewater.sources import bus
from tidewater.sources.tables import located_reports, read_table, valid_reports

log = logging.getLogger(__name__)


def _reports(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return valid_reports(read_table(spark, root, "ais_reports"))


def _messages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "ais_messages")


# ---------------------------------------------------------------- speed

def avg_speed(spark: SparkSession, root: str) -> DataFrame:
    """``mmsi, avg_speed``: mean speed of each vessel over all its reports (NaN as 0)."""
    return speed.avg_speed(_reports(spark, root))


def avg_speed_window(spark: SparkSession, root: str) -> DataFrame:
    """``mmsi, window_start, window_end, avg_speed`` per 10-second window."""
    return speed.avg_speed_window(_reports(spark, root))


def avg_speed_day(spark: SparkSession, root: str) -> DataFrame:
    """``mmsi, window_start, window_end, avg_speed, n`` per UTC day."""
    return speed.avg_speed_window(_reports(spark, root), "1 day", with_count=True)


def latest_avg_speed(spark: SparkSession, root: str) -> DataFrame:
    """``mmsi, window_start, avg_speed`` of each vessel's latest 10-second window."""
    return speed.latest_window_avg(speed.avg_speed_window(_reports(spark, root)))


def upsert_speed_latest(spark: SparkSession, root: str) -> DataFrame:
    """``mmsi, speed, written_at``: the sink table after merging the latest window averages.

    The sink starts as a copy of ``speed_latest``; the merged table is written
    as a new snapshot of it and read back.
    """
    from tidewater.streaming.sinks import SnapshotTable

    latest = speed.latest_window_avg(speed.avg_speed_window(_reports(spark, root)))
    sink = SnapshotTable.create(spark, "speed_latest", read_table(spark, root, "speed_latest"))
    sink.merge(lambda current: speed.merge_latest(current, latest), version=1)
    return sink.read()


# ---------------------------------------------------------------- box counts

def _box(t_from: str | None, t_to: str | None) -> StBox:
    if (t_from is None) != (t_to is None):
        raise ValueError("a period needs both t_from and t_to")
    return WATCH_BOX if t_from is None else PORT_BOX.with_period(t_from, t_to)


def count_in_box_tumbling(spark: SparkSession, root: str, t_from: str | None = None,
                          t_to: str | None = None) -> DataFrame:
    """``window_start, window_end, n``: reports inside the box per 10-second window."""
    return counts.count_in_box(_reports(spark, root), _box(t_from, t_to))


def count_in_box_sliding(spark: SparkSession, root: str, t_from: str | None = None,
                         t_to: str | None = None) -> DataFrame:
    """``window_start, window_end, n`` per 10-second window sliding by 5 seconds."""
    return counts.count_in_box(_reports(spark, root), _box(t_from, t_to), slide="5 seconds")


def count_outside_sliding(spark: SparkSession, root: str, t_from: str | None = None,
                          t_to: str | None = None) -> DataFrame:
    """``window_start, window_end, n``: reports not inside the box per sliding window."""
    return counts.count_outside_box(_reports(spark, root), _box(t_from, t_to))


def distinct_vessels_area(spark: SparkSession, root: str, t_from: str | None = None,
                          t_to: str | None = None) -> DataFrame:
    """``vessels, points`` inside the space-time box."""
    return counts.distinct_vessels_in_box(_reports(spark, root), _box(t_from, t_to))


def distinct_vessels_window(spark: SparkSession, root: str) -> DataFrame:
    """``window_start, window_end, vessels`` inside the spatial box per 10-second window."""
    return counts.distinct_vessels_window(_reports(spark, root), PORT_BOX)


def distinct_vessels_hour_approx(spark: SparkSession, root: str) -> DataFrame:
    """``window_start, vessels_est``: sketch estimate of distinct vessels per hour."""
    return counts.distinct_vessels_window_approx(_reports(spark, root), "1 hour")


# ---------------------------------------------------------------- selections

def within_stbox(spark: SparkSession, root: str, t_from: str | None = None,
                 t_to: str | None = None) -> DataFrame:
    """``report_id, mmsi, t`` of reports inside the closed space-time box."""
    return _reports(spark, root).filter(_box(t_from, t_to).contains()).select("report_id", "mmsi", "t")


def in_port(spark: SparkSession, root: str) -> DataFrame:
    """``report_id, mmsi, t`` of reports inside the port box."""
    return _reports(spark, root).filter(in_port_expr()).select("report_id", "mmsi", "t")


def out_of_port(spark: SparkSession, root: str) -> DataFrame:
    """``report_id, mmsi, t`` of reports clearly outside the port box."""
    return _reports(spark, root).filter(out_of_port_expr()).select("report_id", "mmsi", "t")


def assign_fixed_cell(spark: SparkSession, root: str) -> DataFrame:
    """``report_id, cell_id``: first fixed grid cell containing each report."""
    grid = read_table(spark, root, "grid_cells")
    return heatmap.assign_fixed_cell(_reports(spark, root), grid).select("report_id", "cell_id")


def assign_uniform_cell(spark: SparkSession, root: str) -> DataFrame:
    """``report_id, x, y``: cell of the uniform 0.1-degree grid."""
    return with_uniform_cell(_reports(spark, root)).select("report_id", "x", "y")


def st_distance(spark: SparkSession, root: str, time_scale: float = TIME_SCALE_SECONDS) -> DataFrame:
    """``a_id, b_id, d`` between each report and the same vessel's next report."""
    r = _reports(spark, root).select("report_id", "mmsi", "t", "lon", "lat")
    s = with_neighbours(r, ["mmsi"], ["lon", "lat"], prev=False).filter(F.col("next_report_id").isNotNull())
    d = st_distance_expr(F.col("lon"), F.col("lat"), F.col("t"),
                         F.col("next_lon"), F.col("next_lat"), F.col("next_t"), time_scale)
    return s.select(F.col("report_id").alias("a_id"), F.col("next_report_id").alias("b_id"), d.alias("d"))


def reports_in_areas(spark: SparkSession, root: str) -> DataFrame:
    """``area_id, report_id, mmsi`` for every watch area containing a report in space and time."""
    areas = read_table(spark, root, "watch_areas")
    r = _reports(spark, root).select("report_id", "mmsi", "t", "lon", "lat")
    return match_boxes(r, areas, ["area_id"], t="t").select("area_id", "report_id", "mmsi")


def ports_of_report(spark: SparkSession, root: str) -> DataFrame:
    """``report_id, port_id`` for every named port whose box contains a report."""
    p = read_table(spark, root, "ports")
    r = _reports(spark, root).select("report_id", "lon", "lat")
    return match_boxes(r, p, ["port_id"]).select("report_id", "port_id")


# ---------------------------------------------------------------- decoding

def _split(decoded: DataFrame, name: str) -> DataFrame:
    """Accepted records, after one pass that writes them to ``ok=true`` and the rejected ones to ``ok=false``."""
    path = scratch_path(decoded.sparkSession, name)
    # The text is needed for rejected records only.
    slim = decoded.drop("topic", "kafka_partition", "kafka_offset", "kafka_ts").withColumn("value", F.when(~F.col("ok"), F.col("value")))
    slim.write.partitionBy("ok").parquet(path)
    return decoded.sparkSession.read.schema(slim.schema).parquet(path).filter("ok")


def decode_ais(spark: SparkSession, root: str) -> DataFrame:
    """``msg_id, t, mmsi, lon, lat, speed, course`` of accepted JSON bus records; the others go to a quarantine table."""
    decoded = bus.decode_report_json(bus.report_records(_messages(spark, root)))
    return _split(decoded, "decoded_reports").select("msg_id", *REPORT_FIELDS)


def ais_rejects(spark: SparkSession, root: str) -> DataFrame:
    """``msg_id, value`` of JSON bus records that do not decode, from the quarantine table that this writes."""
    path = scratch_path(spark, "quarantine")
    rejects = bus.ais_rejects(_messages(spark, root))
    rejects.write.parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


def decode_vessel_line(spark: SparkSession, root: str) -> DataFrame:
    """``msg_id, t, lat, lon`` of accepted position lines; the others go to a quarantine table."""
    return _split(bus.decode_vessel_line(bus.line_records(_messages(spark, root))), "decoded_lines").select("msg_id", "t", "lat", "lon")


def lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """``kafka_partition, delay_s, records, late, vessels``: what each watermark delay would drop."""
    decoded = bus.decode_report_json(bus.report_records(_messages(spark, root))).filter("ok")
    return cleaning.lateness_profile(decoded)


def clean_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """``report_id, reason, speed, course`` of all reports, after writing them as a clean table and a quarantine.

    Both are in one new folder: ``clean=true`` holds usable reports and ``clean=false`` the others with the reason,
    each partitioned by UTC day.
    """
    use_utc(spark)
    path = scratch_path(spark, "reports")
    checked = cleaning.known_measures(cleaning.with_reason(read_table(spark, root, "ais_reports")))
    out = checked.withColumns({"clean": F.col("reason").isNull(), "day": F.to_date("t")})
    # Few files for each day, and no task with a whole large day.
    out.hint("rebalance", "clean", "day").write.partitionBy("clean", "day").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select("report_id", "reason", "speed", "course")


def raw_message_counts(spark: SparkSession, root: str) -> DataFrame:
    """``topic, records, accepted, rejected``."""
    return bus.raw_message_counts(_messages(spark, root))


def parse_ais_time(spark: SparkSession, root: str) -> DataFrame:
    """``msg_id, txt, ts``: time text of each JSON report and the instant it names."""
    m = bus.report_records(_messages(spark, root))
    return (m.select("msg_id", bus.time_text().alias("txt")).filter(F.col("txt").isNotNull())
            .select("msg_id", "txt", bus.parse_ais_time(F.col("txt")).alias("ts")))


def format_ais_time(spark: SparkSession, root: str) -> DataFrame:
    """``report_id, txt``: event time as ``dd/MM/yyyy HH:mm:ss``."""
    use_utc(spark)
    r = read_table(spark, root, "ais_reports").filter(F.col("t").isNotNull())
    return r.select("report_id", F.date_format("t", AIS_TIME_FORMAT).alias("txt"))


def instant_text(spark: SparkSession, root: str) -> DataFrame:
    """``report_id, txt``: ``POINT(lon lat)@time`` of each report."""
    return _reports(spark, root).select("report_id", instant_text_expr().alias("txt"))


# ---------------------------------------------------------------- heatmaps

def _fixed_cells(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    grid = read_table(spark, root, "grid_cells")
    return heatmap.assign_fixed_cell(_reports(spark, root), grid), grid


def heatmap_fixed(spark: SparkSession, root: str) -> DataFrame:
    """``cell_id, n`` for every fixed grid cell."""
    cells, grid = _fixed_cells(spark, root)
    return heatmap.heatmap_fixed(cells, grid)


def heatmap_fixed_running(spark: SparkSession, root: str) -> DataFrame:
    """``report_id, cell_id, running``: reports of the cell up to each report in (t, report_id) order."""
    cells, _ = _fixed_cells(spark, root)
    return heatmap.running_count(cells.select("report_id", "cell_id", "t")) \
        .select("report_id", "cell_id", "running")


def heatmap_map(spark: SparkSession, root: str) -> DataFrame:
    """``counts``: one map from cell id to report count."""
    cells, _ = _fixed_cells(spark, root)
    return heatmap.heatmap_map(cells)


def heatmap_uniform_window(spark: SparkSession, root: str) -> DataFrame:
    """``window_start, window_end, x, y, density`` per 0.1-degree cell and 5-minute window."""
    return heatmap.heatmap_uniform_window(_reports(spark, root))


def heatmap_area_period(spark: SparkSession, root: str) -> DataFrame:
    """``area_id, x, y, points, vessels`` inside each watch area's box and period."""
    areas = read_table(spark, root, "watch_areas")
    r = _reports(spark, root).select("report_id", "mmsi", "t", "lon", "lat")
    return heatmap.heatmap_in_areas(match_boxes(r, areas, ["area_id"], t="t"))


def distinct_vessels_per_area(spark: SparkSession, root: str) -> DataFrame:
    """``area_id, vessels, points`` per watch area, 0 and 0 when empty."""
    areas = read_table(spark, root, "watch_areas")
    r = _reports(spark, root).select("report_id", "mmsi", "t", "lon", "lat")
    per = (match_boxes(r, areas, ["area_id"], t="t").groupBy("area_id")
           .agg(F.count_distinct("mmsi").alias("vessels"), F.count(F.lit(1)).alias("points")))
    return (with_aggregates(areas.select("area_id"), per, "area_id")
            .select("area_id", F.coalesce("vessels", F.lit(0)).cast("bigint").alias("vessels"),
                    F.coalesce("points", F.lit(0)).cast("bigint").alias("points")))


# ---------------------------------------------------------------- trajectories

def trajectory_points(spark: SparkSession, root: str) -> DataFrame:
    """``mmsi, window_start, n, first_t, last_t`` per 10-second window."""
    return trajectory.trajectory_points(_reports(spark, root))


def trajectory_text(spark: SparkSession, root: str) -> DataFrame:
    """``mmsi, window_start, traj`` per 10-second window."""
    return trajectory.trajectory_text(_reports(spark, root)).select("mmsi", "window_start", "traj")


def trajectory_day(spark: SparkSession, root: str) -> DataFrame:
    """``mmsi, window_start, n, points`` per UTC day."""
    return trajectory.trajectory_list(_reports(spark, root), "1 day")


def trajectory_at_box(spark: SparkSession, root: str) -> DataFrame:
    """``mmsi, window_start, n, traj`` of the daily trajectory inside the box."""
    return trajectory.trajectory_at_box(_reports(spark, root), PORT_BOX, "1 day")


# ---------------------------------------------------------------- ports

def _pattern_events(spark: SparkSession, root: str) -> DataFrame:
    return ports.pattern_events(_reports(spark, root))


def port_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """``report_id, mmsi, t`` of two-report arrival patterns."""
    return _pattern_events(spark, root).filter(F.col("kind") == "arrived").select("report_id", "mmsi", "t")


def port_departures(spark: SparkSession, root: str) -> DataFrame:
    """``report_id, mmsi, t`` of two-report departure patterns (the second report)."""
    return _pattern_events(spark, root).filter(F.col("kind") == "departed").select("report_id", "mmsi", "t")


def port_messages(spark: SparkSession, root: str) -> DataFrame:
    """``report_id, message``: the printed arrival and departure lines."""
    return _pattern_events(spark, root).select("report_id", ports.pattern_message().alias("message"))


def port_transitions(spark: SparkSession, root: str) -> DataFrame:
    """``report_id, mmsi, t, kind`` of true entries and exits of the port box."""
    return ports.transitions(_reports(spark, root))


def report_gaps(spark: SparkSession, root: str) -> DataFrame:
    """``mmsi, report_id, gap_start, gap_end, seconds`` for silences longer than 10 minutes per vessel."""
    return trajectory.report_gaps(_reports(spark, root))


def trajectory_speed_profile(spark: SparkSession, root: str) -> DataFrame:
    """``mmsi, day, reports, distance_km, duration_s, implied_speed_kn, reported_speed_kn`` per vessel and day."""
    return speed.speed_profile(_reports(spark, root))


def port_stays(spark: SparkSession, root: str) -> DataFrame:
    """``mmsi, arrive_t, depart_t`` (null when still in port)."""
    return ports.stays(ports.transitions(_reports(spark, root)), ["mmsi"])


def _multi(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    p = read_table(spark, root, "ports")
    return ports.port_transitions_multi(_reports(spark, root), p), p


def port_transitions_multi(spark: SparkSession, root: str) -> DataFrame:
    """``report_id, mmsi, port_id, t, kind`` for every named port."""
    return _multi(spark, root)[0]


def _stays_multi(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    events, p = _multi(spark, root)
    s = ports.stays(events, ["mmsi", "port_id"])
    seconds = F.when(F.col("depart_t").isNotNull(),
                     F.unix_seconds("depart_t") - F.unix_seconds("arrive_t")).cast("bigint")
    return s.select("mmsi", "port_id", "arrive_t", "depart_t", seconds.alias("seconds")), p


def port_stays_multi(spark: SparkSession, root: str) -> DataFrame:
    """``mmsi, port_id, arrive_t, depart_t, seconds`` per named port."""
    return _stays_multi(spark, root)[0]


def port_dwell_stats(spark: SparkSession, root: str) -> DataFrame:
    """``port_id, name, stays, vessels, mean_s, max_s`` over closed stays per port."""
    s, p = _stays_multi(spark, root)
    per = (s.filter(F.col("depart_t").isNotNull()).groupBy("port_id")
           .agg(F.count(F.lit(1)).alias("stays"), F.count_distinct("mmsi").alias("vessels"),
                F.avg("seconds").alias("mean_s"), F.max("seconds").alias("max_s")))
    name = F.regexp_replace("name", r"^[ \t]+|[ \t]+$", "")
    return (with_aggregates(p.select("port_id", name.alias("name")), per, "port_id")
            .select("port_id", "name", F.coalesce("stays", F.lit(0)).cast("bigint").alias("stays"),
                    F.coalesce("vessels", F.lit(0)).cast("bigint").alias("vessels"), "mean_s", "max_s"))


def port_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """``port_id, name, stays, p50_s, p90_s, p99_s, max_s``: how long closed stays last at each named port.

    Ports without a closed stay have ``stays`` 0 and null durations.
    """
    s, p = _stays_multi(spark, root)
    per = ports.turnaround(s, ["port_id"])
    name = F.regexp_replace("name", r"^[ \t]+|[ \t]+$", "")
    return (with_aggregates(p.select("port_id", name.alias("name")), per, "port_id")
            .select("port_id", "name", F.coalesce("stays", F.lit(0)).cast("bigint").alias("stays"),
                    "p50_s", "p90_s", "p99_s", "max_s"))


def port_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    """``port_id, day, vessels, points`` for each port and UTC day with reports inside."""
    p = read_table(spark, root, "ports")
    r = _reports(spark, root).select("report_id", "mmsi", "t", "lon", "lat")
    m = match_boxes(r, p, ["port_id"])
    return (m.groupBy("port_id", tumble("1 day").alias("w"))
            .agg(F.count_distinct("mmsi").alias("vessels"), F.count(F.lit(1)).alias("points"))
            .select("port_id", F.col("w.start").alias("day"), "vessels", "points"))


# ---------------------------------------------------------------- tracks between reports

def _located(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return located_reports(read_table(spark, root, "ais_reports"))


def time_in_areas(spark: SparkSession, root: str) -> DataFrame:
    """``area_id, mmsi, seconds, length``: time and distance of each vessel inside each watch area, between its reports too."""
    return legs.time_in_areas(legs.legs(_located(spark, root)), read_table(spark, root, "watch_areas"))


def near_miss_job(spark: SparkSession, root: str) -> DataFrame:
    """``mmsi_a, mmsi_b, d, t``: closest approach of vessels that came within 0.05 degrees of each other at sea."""
    at_sea = _stored(legs.legs_at_sea(_located(spark, root), read_table(spark, root, "ports")), "legs_at_sea")
    return legs.near_misses(at_sea)


def polygon_visits_job(spark: SparkSession, root: str, areas: DataFrame | None = None) -> DataFrame:
    """``mmsi, area_id, enter_t, leave_t, entered, departed``: visits to ``areas``, polygons given as ``area_id, corners``.

    Without ``areas``, visits to the boxes of the named ports.  The parts of tracks inside areas are written as a table first.
    """
    if areas is None:
        corners = [("lon_min", "lat_min"), ("lon_max", "lat_min"), ("lon_max", "lat_max"), ("lon_min", "lat_max")]
        areas = read_table(spark, root, "ports").select(
            F.col("port_id").alias("area_id"), F.array(*(F.struct(F.col(x).alias("lon"), F.col(y).alias("lat")) for x, y in corners)).alias("corners"))
    tracks = legs.legs(visits.one_per_instant(_located(spark, root)))
    return visits.polygon_visits(_stored(visits.leg_pieces(tracks, areas), "leg_pieces"))


def port_occupancy_job(spark: SparkSession, root: str) -> DataFrame:
    """``port_id, day, peak, peak_t, vessel_s``: how full each named port was on each day."""
    return visits.port_occupancy(visits.one_per_instant(_located(spark, root)), read_table(spark, root, "ports"))


def voyage_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """``origin, destination, voyages, vessels, median_s`` per pair of ports, from the table of single voyages that this writes."""
    return voyages.voyage_matrix(_stored(voyages.voyages(_located(spark, root), read_table(spark, root, "ports")), "voyages"))


def unusual_routes_job(spark: SparkSession, root: str) -> DataFrame:
    """``start_id, mmsi, origin, destination, moves, score, unusual``: voyages whose moves the history makes unlikely.

    The learned counts of moves are written as a table first.
    """
    reports, grid = _located(spark, root), read_table(spark, root, "grid_cells")
    learned = _stored(routes.move_counts(located_reports(read_table(spark, root, "ais_history")), grid), "moves")
    sailed = _stored(voyages.voyages(reports, read_table(spark, root, "ports")), "voyages")
    return routes.with_unusual(_stored(routes.route_scores(reports, sailed, learned, grid), "route_scores"))


def history_update_job(spark: SparkSession, root: str) -> DataFrame:
    """``mmsi, n, mean, sd`` of speeds in the history store, after it has taken the new reports in."""
    use_utc(spark)
    store = HistoryStore(spark, scratch_path(spark, "history"))
    for table in ("ais_history", "ais_reports"):
        store.add(table, read_table(spark, root, table))
    return store.speed_stats()


# ---------------------------------------------------------------- density

def _density_inputs(spark: SparkSession, root: str, eps: float, time_scale: float):
    pts = density.density_points(_reports(spark, root))
    return pts, density.stored_neighbours(pts, eps, time_scale)


def st_neighbors(spark: SparkSession, root: str, eps: float = DENSITY_EPS,
                 time_scale: float = TIME_SCALE_SECONDS) -> DataFrame:
    """``a_id, b_id, d`` for every ordered pair of points within eps."""
    pts = density.density_points(_reports(spark, root))
    return density.neighbours(pts, eps, time_scale)


def core_distance(spark: SparkSession, root: str, eps: float = DENSITY_EPS,
                  min_pts: int = DENSITY_MIN_PTS, time_scale: float = TIME_SCALE_SECONDS) -> DataFrame:
    """``report_id, core_d``."""
    pts, pairs = _density_inputs(spark, root, eps, time_scale)
    return density.core_distance(pts, pairs, min_pts).withColumnRenamed("id", "report_id")


def reachability(spark: SparkSession, root: str, eps: float = DENSITY_EPS,
                 min_pts: int = DENSITY_MIN_PTS, time_scale: float = TIME_SCALE_SECONDS) -> DataFrame:
    """``report_id, reach``."""
    pts, pairs = _density_inputs(spark, root, eps, time_scale)
    cores = density.core_distance(pts, pairs, min_pts)
    return density.reachability(pts, pairs, cores).withColumnRenamed("id", "report_id")


def _labels(spark: SparkSession, root: str, eps: float, min_pts: int, time_scale: float):
    checkpoint_root(spark)
    pts = density.density_points(_reports(spark, root))
    labels = density.density_clusters(pts, eps, min_pts, time_scale).checkpoint(eager=True)
    return pts, labels


def density_clusters(spark: SparkSession, root: str, eps: float = DENSITY_EPS,
                     min_pts: int = DENSITY_MIN_PTS, time_scale: float = TIME_SCALE_SECONDS) -> DataFrame:
    """``report_id, cluster`` of clustered points."""
    _, labels = _labels(spark, root, eps, min_pts, time_scale)
    return labels.withColumnRenamed("id", "report_id")


def cluster_sizes(spark: SparkSession, root: str, eps: float = DENSITY_EPS,
                  min_pts: int = DENSITY_MIN_PTS, time_scale: float = TIME_SCALE_SECONDS) -> DataFrame:
    """``cluster, n``."""
    _, labels = _labels(spark, root, eps, min_pts, time_scale)
    return density.cluster_sizes(labels)


def density_outliers(spark: SparkSession, root: str, eps: float = DENSITY_EPS,
                     min_pts: int = DENSITY_MIN_PTS, time_scale: float = TIME_SCALE_SECONDS) -> DataFrame:
    """``report_id, mmsi`` of points in no cluster."""
    pts, labels = _labels(spark, root, eps, min_pts, time_scale)
    return pts.join(labels, "id", "left_anti").select(F.col("id").alias("report_id"), "mmsi")


def density_outlier_job(spark: SparkSession, root: str, eps: float = DENSITY_EPS,
                        min_pts: int = DENSITY_MIN_PTS, time_scale: float = TIME_SCALE_SECONDS) -> DataFrame:
    """``report_id, cluster, outlier`` for every point; logs the cluster count and largest sizes."""
    pts, labels = _labels(spark, root, eps, min_pts, time_scale)
    sizes = density.cluster_sizes(labels)
    summary = sizes.agg(F.count(F.lit(1)).alias("clusters"), F.max("n").alias("largest")).collect()[0]
    log.info("density clusters: %s clusters, largest %s points", summary["clusters"], summary["largest"])
    return (pts.join(labels, "id", "left")
            .select(F.col("id").alias("report_id"), "cluster", F.col("cluster").isNull().alias("outlier")))


# ---------------------------------------------------------------- history outliers

def speed_history_stats(spark: SparkSession, root: str) -> DataFrame:
    """``mmsi, n, mean_speed, sd_speed`` over the history."""
    use_utc(spark)
    return outliers.speed_history_stats(read_table(spark, root, "ais_history"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows from a new table, whose known size lets Spark broadcast it rather than shuffle the reports."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    """``report_id, mmsi, speed, z`` of reports over three sd from the vessel's history mean."""
    stats = _stored(outliers.speed_history_stats(read_table(spark, root, "ais_history")), "speed_history_stats")
    return outliers.speed_outliers(_reports(spark, root), stats)


def speed_outlier_job(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`speed_outliers`."""
    return speed_outliers(spark, root)


def common_cells(spark: SparkSession, root: str) -> DataFrame:
    """``x, y, visits, vessels`` per 0.1-degree cell of the history."""
    use_utc(spark)
    return outliers.common_cells(read_table(spark, root, "ais_history"))


def path_outliers(spark: SparkSession, root: str, k: int = RARE_CELL_VISITS) -> DataFrame:
    """``report_id, x, y, visits`` of reports in cells visited fewer than ``k`` times."""
    visits = _stored(outliers.common_cells(read_table(spark, root, "ais_history")), "common_cells")
    return outliers.path_outliers(_reports(spark, root), visits, k).select("report_id", "x", "y", "visits")


def path_outlier_job(spark: SparkSession, root: str, k: int = RARE_CELL_VISITS) -> DataFrame:
    """``report_id, mmsi, x, y, visits`` of reports in rarely visited cells."""
    visits = _stored(outliers.common_cells(read_table(spark, root, "ais_history")), "common_cells")
    return outliers.path_outliers(_reports(spark, root), visits, k)
