"""Column expressions over positions: port tests, grid cells, distances, instant text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.schema import (
    INSTANT_TIME_FORMAT,
    PORT_BOX,
    TIME_SCALE_SECONDS,
    UNIFORM_CELL_DEG,
    UNIFORM_ORIGIN_LAT,
    UNIFORM_ORIGIN_LON,
    StBox,
)


def in_port(box: StBox = PORT_BOX, lon: str = "lon", lat: str = "lat") -> Column:
    """Inside the port box, bounds included; a NaN coordinate is never inside."""
    return box.spatial().contains(lon, lat, None)


def out_of_port(box: StBox = PORT_BOX, lon: str = "lon", lat: str = "lat") -> Column:
    """Clearly outside: both coordinates numbers and one strictly beyond a bound.

    NaN sorts above every number in Spark, so the explicit NaN guard is what
    keeps a NaN position from counting as outside.
    """
    x, y = F.col(lon), F.col(lat)
    beyond = (y < box.lat_min) | (y > box.lat_max) | (x < box.lon_min) | (x > box.lon_max)
    return ~F.isnan(x) & ~F.isnan(y) & beyond


def uniform_cell(lon: str = "lon", lat: str = "lat",
                 size: float = UNIFORM_CELL_DEG) -> tuple[Column, Column]:
    """Cell (x, y) of the uniform world grid.

    ``(lon + 180) / size`` and ``(lat + 90) / size`` in double precision,
    truncated toward zero (a cast, not a floor: lon -180.05 gives x 0).
    Callers drop NaN positions first.
    """
    x = ((F.col(lon) - F.lit(UNIFORM_ORIGIN_LON)) / F.lit(size)).try_cast("int")
    y = ((F.col(lat) - F.lit(UNIFORM_ORIGIN_LAT)) / F.lit(size)).try_cast("int")
    return x, y


def with_uniform_cell(df: DataFrame, size: float = UNIFORM_CELL_DEG) -> DataFrame:
    """Known positions with their uniform cell as ``x, y``."""
    x, y = uniform_cell(size=size)
    return (df.filter(~F.isnan("lon") & ~F.isnan("lat"))
            .withColumn("x", x).withColumn("y", y))


def st_distance(lon_a: Column, lat_a: Column, t_a: Column,
                lon_b: Column, lat_b: Column, t_b: Column,
                time_scale: float = TIME_SCALE_SECONDS) -> Column:
    """Planar distance in degrees plus the time gap in seconds over ``time_scale``.

    NaN in a coordinate gives NaN.
    """
    planar = F.sqrt(F.pow(lon_b - lon_a, 2) + F.pow(lat_b - lat_a, 2))
    gap = F.abs(F.unix_micros(t_b) - F.unix_micros(t_a)) / F.lit(1e6)
    return planar + gap / F.lit(float(time_scale))


# Mean Earth radius (IUGG), in kilometres.
EARTH_RADIUS_KM = 6371.0088


def haversine_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Great-circle distance in kilometres between two positions in degrees; NaN in, NaN out."""
    half_dlat = F.radians(lat_b - lat_a) / F.lit(2.0)
    half_dlon = F.radians(lon_b - lon_a) / F.lit(2.0)
    s_lat, s_lon = F.sin(half_dlat), F.sin(half_dlon)
    h = s_lat * s_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * s_lon * s_lon
    # Rounding can push h a hair above 1 for antipodal points.  ``least`` skips
    # NULL and ranks NaN above every number, so it only clamps proper numbers.
    clamped = F.when(h.isNull() | F.isnan(h), h).otherwise(F.least(F.lit(1.0), h))
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(clamped))


def instant_text(lon: Column | str = "lon", lat: Column | str = "lat",
                 t: Column | str = "t") -> Column:
    """Temporal-point instant ``POINT(lon lat)@yyyy-MM-dd HH:mm:ss.SSS``.

    Six decimals, rounded half up; NaN is written ``NaN``.
    """
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    t = F.col(t) if isinstance(t, str) else t
    return F.format_string("POINT(%.6f %.6f)@%s", lon, lat, F.date_format(t, INSTANT_TIME_FORMAT))


def sequence_text(points: Column) -> Column:
    """``{instant,instant,...}`` text of an array of ``(t, ..., lon, lat)`` structs."""
    body = F.transform(points, lambda p: instant_text(p["lon"], p["lat"], p["t"]))
    return F.concat(F.lit("{"), F.array_join(body, ","), F.lit("}"))
