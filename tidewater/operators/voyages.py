"""Voyages between named ports: unbroken runs of reports at sea, from the port before to the port after.

A report's port is the first one whose closed box contains it.  Only reports next to a run at sea
matter: in port with the next or the previous report at sea.  Those are few, so a second look at their
order joins the two ends of each run, however long it is, without gathering a vessel's reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.boxes import first_box
from tidewater.operators.sequence import with_neighbours


def voyages(reports: DataFrame, ports: DataFrame, tie: str = "report_id") -> DataFrame:
    """``mmsi, origin, destination, depart_id, depart_t, arrive_id, arrive_t`` of every voyage of ``reports`` with known positions.

    ``depart_t`` is the last report in port before the run at sea and ``arrive_t`` the first one after it.
    Origin and destination may be the same port.
    """
    placed = first_box(reports.select(tie, "mmsi", "t", "lon", "lat"), ports.select("port_id", "lon_min", "lat_min", "lon_max", "lat_max"), "port_id")
    seen = with_neighbours(placed.select(tie, "mmsi", "t", "port_id"), ["mmsi"], ["port_id"], tie=tie).filter("port_id is not null")
    ends = (seen.withColumns({"arrives": F.col(f"prev_{tie}").isNotNull() & F.col("prev_port_id").isNull(),
                              "departs": F.col(f"next_{tie}").isNotNull() & F.col("next_port_id").isNull()})
            .filter("arrives or departs").select(tie, "mmsi", "t", "port_id", "arrives", "departs"))
    # After a departure the vessel's next row here is the arrival, unless its reports end at sea.
    runs = with_neighbours(ends, ["mmsi"], ["port_id", "arrives"], tie=tie, prev=False).filter("departs and next_arrives")
    return runs.select("mmsi", F.col("port_id").alias("origin"), F.col("next_port_id").alias("destination"),
                       F.col(tie).alias("depart_id"), F.col("t").alias("depart_t"), F.col(f"next_{tie}").alias("arrive_id"), F.col("next_t").alias("arrive_t"))


def voyage_matrix(voyages: DataFrame) -> DataFrame:
    """``origin, destination, voyages, vessels, median_s``: each route's voyages, vessels and exact median duration.

    Voyages of the same duration are counted first, so a busy route's median needs no task of its own.
    """
    route = ["origin", "destination"]
    seconds = (F.unix_micros("arrive_t") - F.unix_micros("depart_t")) / F.lit(1e6)
    by_duration = voyages.groupBy(*route, seconds.alias("seconds")).agg(F.count(F.lit(1)).alias("n"))
    durations = by_duration.groupBy(*route).agg(F.sum("n").alias("voyages"), F.percentile("seconds", 0.5, F.col("n")).alias("median_s"))
    vessels = voyages.select(*route, "mmsi").distinct().groupBy(*route).agg(F.count(F.lit(1)).alias("vessels"))
    return durations.join(vessels, route).select(*route, "voyages", "vessels", "median_s")
