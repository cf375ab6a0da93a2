"""Unusual routes: voyages that move between grid cells as the history rarely did.

The history gives, for each cell, how often vessels went on to each other cell.  A voyage's score is
the mean surprise of its moves, so a long voyage isn't unusual for its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.boxes import first_box
from tidewater.operators.sequence import with_last, with_neighbours

#: Sample standard deviations above the mean score from which a voyage is unusual.
UNUSUAL_DEVIATIONS = 3.0


def moves(reports: DataFrame, grid: DataFrame, carry: tuple[str, ...] = (), tie: str = "report_id") -> DataFrame:
    """``mmsi, cell_id, next_cell_id, next_t, next_<tie>`` and ``carry`` for each change of cell; reports outside the grid are skipped."""
    placed = first_box(reports, grid.select("cell_id", "lat_min", "lat_max", "lon_min", "lon_max"), "cell_id").filter("cell_id is not null")
    steps = with_neighbours(placed.select(tie, "mmsi", "t", "cell_id", *carry), ["mmsi"], ["cell_id"], tie=tie, prev=False)
    return steps.filter("cell_id <> next_cell_id").select("mmsi", "cell_id", "next_cell_id", "next_t", f"next_{tie}", *carry)


def move_counts(history: DataFrame, grid: DataFrame) -> DataFrame:
    """``cell_id, next_cell_id, n``: how often each move occurs in the history."""
    return moves(history, grid).groupBy("cell_id", "next_cell_id").agg(F.count(F.lit(1)).alias("n"))


def route_scores(reports: DataFrame, voyages: DataFrame, learned: DataFrame, grid: DataFrame, tie: str = "report_id") -> DataFrame:
    """``start_id, mmsi, origin, destination, moves, score`` of each voyage with a move.

    A move from cell a to b has the probability (n(a, b) + 1) / (n(a) + cells - 1), so none is impossible.
    ``learned`` comes from :func:`move_counts`, and ``voyages`` from the same reports.
    """
    starts = voyages.select(F.col("depart_id").alias(tie), F.lit(True).alias("starts"))
    marked = reports.select(tie, "mmsi", "t", "lon", "lat").join(starts, tie, "left").withColumn("starts", F.coalesce("starts", F.lit(False)))
    under_way = with_last(marked, ["mmsi"], "starts", [tie], tie=tie).filter(F.col(f"last_{tie}").isNotNull())
    made = moves(under_way, grid, (f"last_{tie}",), tie).withColumnRenamed(f"last_{tie}", "depart_id").drop("mmsi")
    # Moves after the arrival belong to no voyage.
    on_voyage = made.join(voyages, "depart_id").filter(F.struct("next_t", f"next_{tie}") <= F.struct("arrive_t", "arrive_id"))
    leaving = learned.groupBy("cell_id").agg(F.sum("n").alias("leaving"))
    known = on_voyage.join(learned, ["cell_id", "next_cell_id"], "left").join(leaving, "cell_id", "left")
    p = (F.coalesce("n", F.lit(0)) + 1) / (F.coalesce("leaving", F.lit(0)) + grid.count() - 1)
    return (known.groupBy(F.col("depart_id").alias("start_id"), "mmsi", "origin", "destination")
            .agg(F.count(F.lit(1)).alias("moves"), F.avg(-F.log(p)).alias("score")))


def with_unusual(scores: DataFrame, deviations: float = UNUSUAL_DEVIATIONS) -> DataFrame:
    """Adds ``unusual``: the score lies so many standard deviations above the mean of all."""
    mean, spread = scores.agg(F.avg("score"), F.stddev_samp("score")).first()
    limit = F.lit(None if spread is None else mean + deviations * spread).cast("double")
    return scores.withColumn("unusual", F.coalesce(F.col("score") > limit, F.lit(False)))
