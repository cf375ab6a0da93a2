"""Schemas, the space-time box and fixed parameters of the AIS jobs.

Coordinates are WGS84 degrees (``lon`` is x, ``lat`` is y), speed is knots,
course degrees, and event times are UTC instants.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The six fields of a position report, in the producer's CSV and JSON order.
REPORT_FIELDS = ("t", "mmsi", "lon", "lat", "speed", "course")

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("t", T.TimestampType()),
        T.StructField("mmsi", T.IntegerType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("course", T.DoubleType()),
    ]
)

# Time text of the JSON reports and CSV files, and of the trajectory job's feed.
AIS_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"
AIS_DASH_TIME_FORMAT = "dd-MM-yyyy HH:mm:ss"
# Time text inside temporal-point instants.
INSTANT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# Bus topics.
REPORT_TOPIC = "aisdata"
LINE_TOPIC = "vessel_positions"

# Event-time settings of the continuous jobs.
WATERMARK_DELAY = "10 seconds"
HEATMAP_WATERMARK_DELAY = "30 seconds"
SHORT_WINDOW = "10 seconds"
SLIDE_STEP = "5 seconds"
HEATMAP_WINDOW = "5 minutes"
# Two-report port patterns must complete strictly within this many seconds.
PATTERN_WITHIN_SECONDS = 600

# Uniform world grid: cell size in degrees and the grid origin.
UNIFORM_CELL_DEG = 0.1
UNIFORM_ORIGIN_LON = -180.0
UNIFORM_ORIGIN_LAT = -90.0

# Density clustering defaults: eps in degrees, minPts neighbours, and seconds
# of time that weigh as much as one degree.
DENSITY_EPS = 0.02
DENSITY_MIN_PTS = 4
TIME_SCALE_SECONDS = 600.0

# Outlier defaults.
SPEED_Z_LIMIT = 3.0
RARE_CELL_VISITS = 5


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class StBox:
    """A closed space-time box: lon/lat bounds and an optional closed period."""

    lon_min: float
    lat_min: float
    lon_max: float
    lat_max: float
    t_from: dt.datetime | None = None
    t_to: dt.datetime | None = None

    def contains(self, lon: Column | str = "lon", lat: Column | str = "lat",
                 t: Column | str | None = "t") -> Column:
        """True when the point lies in the box, bounds included.

        A NaN coordinate never lies inside: ``NaN <= bound`` is false.
        """
        lon, lat = _col(lon), _col(lat)
        cond = (lon >= F.lit(self.lon_min)) & (lon <= F.lit(self.lon_max)) & \
               (lat >= F.lit(self.lat_min)) & (lat <= F.lit(self.lat_max))
        if t is not None and self.t_from is not None:
            tc = _col(t)
            cond = cond & (tc >= F.lit(self.t_from)) & (tc <= F.lit(self.t_to))
        return cond

    def spatial(self) -> "StBox":
        return StBox(self.lon_min, self.lat_min, self.lon_max, self.lat_max)

    def with_period(self, t_from: dt.datetime | str, t_to: dt.datetime | str) -> "StBox":
        t0 = _ts(t_from) if isinstance(t_from, str) else t_from
        t1 = _ts(t_to) if isinstance(t_to, str) else t_to
        return StBox(self.lon_min, self.lat_min, self.lon_max, self.lat_max, t0, t1)

    def text(self) -> str:
        """The box as ``STBOX XT(((x1,y1),(x2,y2)),[t1,t2])`` text."""
        space = f"(({self.lon_min},{self.lat_min}),({self.lon_max},{self.lat_max}))"
        if self.t_from is None:
            return f"STBOX X({space})"
        fmt = "%Y-%m-%d %H:%M:%S+00"
        return f"STBOX XT({space},[{self.t_from.strftime(fmt)},{self.t_to.strftime(fmt)}])"

    @classmethod
    def parse(cls, text: str) -> "StBox":
        """Parse ``STBOX XT(((x1,y1),(x2,y2)),[t1,t2])`` or ``STBOX X(((x1,y1),(x2,y2)))``.

        The prefix ``SRID=4326;``, longitude and latitude, may stand before it.  Times are ISO text, read as UTC.
        """
        num = r"\s*(-?[0-9.]+(?:[eE][-+]?\d+)?)\s*"
        m = re.fullmatch(
            rf"\s*(?:SRID\s*=\s*4326\s*;\s*)?STBOX\s+XT?\s*\(\s*\(\s*\({num},{num}\)\s*,\s*\({num},{num}\)\s*\)"
            r"(?:\s*,\s*\[\s*([^,\]]+?)\s*,\s*([^\]]+?)\s*\])?\s*\)\s*",
            text,
        )
        if not m:
            raise ValueError(f"not a space-time box: {text!r}")
        x1, y1, x2, y2 = (float(m.group(i)) for i in range(1, 5))
        box = cls(min(x1, x2), min(y1, y2), max(x1, x2), max(y1, y2))
        if m.group(5):
            t0 = m.group(5).removesuffix("+00").strip()
            t1 = m.group(6).removesuffix("+00").strip()
            box = box.with_period(t0, t1)
        return box


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The watched region and the port area of the reference jobs: one closed
# lon/lat box (lon 3.3615..16.505853, lat 53.964367..59.24544).
PORT_BOX = StBox(3.3615, 53.964367, 16.505853, 59.24544)
# Default period of the box counts: 2011-03-03 00:00:00 to 06:00:00 UTC.
DEFAULT_PERIOD = ("2011-03-03 00:00:00", "2011-03-03 06:00:00")
WATCH_BOX = PORT_BOX.with_period(*DEFAULT_PERIOD)
