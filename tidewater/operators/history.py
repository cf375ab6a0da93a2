"""A store of history statistics that grows by batches of reports, for the jobs that look for outliers.

It holds what can be merged: for each vessel the count, mean and sum of squared deviations of its
speeds, and for each cell of the uniform grid its visits.  Adding a batch reads that batch and the
statistics, not the reports behind them.  How reports are cut into batches makes no difference.

Each version of the store is a new folder, which also lists the batches added so far.  A batch that is
added again changes nothing.  The list is written last: if a run fails before that, the version before
it stays current and the batch can be added again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.geo import with_uniform_cell
from tidewater.sources.tables import history_rows
from tidewater.streaming.sinks import hadoop_path

_SCHEMAS = {"speeds": "mmsi int, n long, mean double, squares double", "visits": "x int, y int, visits long", "batches": "batch string"}


def speed_moments(reports: DataFrame) -> DataFrame:
    """``mmsi, n, mean, squares`` of finite speeds; ``squares`` sums their squared deviations from the mean."""
    usable = history_rows(reports, "speed").filter(F.abs("speed") < float("inf"))
    n = F.count(F.lit(1))
    return usable.groupBy("mmsi").agg(n.alias("n"), F.avg("speed").alias("mean"), (F.var_pop("speed") * n).alias("squares"))


def cell_visits(reports: DataFrame) -> DataFrame:
    """``x, y, visits`` per cell of the uniform grid."""
    return with_uniform_cell(history_rows(reports, "lon", "lat")).groupBy("x", "y").agg(F.count(F.lit(1)).alias("visits"))


def merge_moments(a: DataFrame, b: DataFrame) -> DataFrame:
    """The moments of two sets of speeds taken together."""
    both = a.alias("a").join(b.alias("b"), "mmsi", "full")
    n, m = (F.coalesce(f"{side}.n", F.lit(0)) for side in "ab")
    apart = F.coalesce(F.col("b.mean") - F.col("a.mean"), F.lit(0.0))
    squares = F.coalesce("a.squares", F.lit(0.0)) + F.coalesce("b.squares", F.lit(0.0)) + apart * apart * n * m / (n + m)
    mean = F.coalesce(F.col("a.mean") + apart * m / (n + m), "b.mean")
    return both.select("mmsi", (n + m).alias("n"), mean.alias("mean"), squares.alias("squares"))


class HistoryStore:
    """The store under ``path``, a folder of its own that every executor can reach; empty at first."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def _versions(self) -> dict[int, bool]:
        """All versions, and whether each is complete."""
        fs, folder = hadoop_path(self.spark, self.path)
        if not fs.exists(folder):
            return {}
        names = [s.getPath().getName() for s in fs.listStatus(folder)]
        return {int(n.removeprefix("version=")): fs.exists(hadoop_path(self.spark, f"{self.path}/{n}/batches/_SUCCESS")[1])
                for n in names if n.startswith("version=")}

    def read(self, table: str) -> DataFrame:
        """``speeds``, ``visits`` or ``batches`` of the current version."""
        complete = [v for v, done in self._versions().items() if done]
        if not complete:
            return self.spark.createDataFrame([], _SCHEMAS[table])
        return self.spark.read.schema(_SCHEMAS[table]).parquet(f"{self.path}/version={max(complete)}/{table}")

    def add(self, batch: str, reports: DataFrame) -> bool:
        """Add a batch of reports under its name; False if it was there already."""
        batches = self.read("batches")
        if batches.filter(F.col("batch") == batch).count():
            return False
        version = f"{self.path}/version={max(self._versions(), default=-1) + 1}"
        merge_moments(self.read("speeds"), speed_moments(reports)).write.parquet(f"{version}/speeds")
        visits = self.read("visits").unionByName(cell_visits(reports)).groupBy("x", "y").agg(F.sum("visits").alias("visits"))
        visits.write.parquet(f"{version}/visits")
        batches.union(self.spark.createDataFrame([(batch,)], _SCHEMAS["batches"])).coalesce(1).write.parquet(f"{version}/batches")
        return True

    def speed_stats(self) -> DataFrame:
        """``mmsi, n, mean, sd``: sample standard deviation to six decimals, null for a single speed."""
        sd = F.when(F.col("n") > 1, F.round(F.sqrt(F.greatest("squares", F.lit(0.0)) / (F.col("n") - 1)), 6))
        return self.read("speeds").select("mmsi", "n", "mean", sd.alias("sd"))
