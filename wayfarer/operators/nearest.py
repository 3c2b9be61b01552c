"""Nearest neighbours on the WGS-84 ellipsoid by a grid in space, without comparing all pairs.

Points become coordinates in space, measured from a corner outside the Earth, so
neither the date line nor the poles are special. Space is cut into cubes at
several levels, each twice as wide as the one before; one cube of the last level holds the
whole Earth. The search takes two joins on cubes:

1. The finest cube around a point that also holds a target gives one target, and
   the distance to it bounds the distance to the nearest.
2. On the first level with cubes at least as wide as that bound, the ball within
   the bound touches at most 27 cubes. A straight line is never longer than the
   way along the surface, so the nearest target lies in the ball, and only the
   targets in it are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.geodesic import METRES_PER_MILE, WGS84_A, WGS84_F, with_geodesic_miles

# Width of the finest cubes in metres, and the number of levels: 12.5 km doubled ten times spans the Earth.
FINEST = 12_500.0
LEVELS = 11
AXES = ("x", "y", "z")
# Added to the bound against rounding, in metres.
SLACK = 0.01


def _in_space(lat: Column, lng: Column) -> list[Column]:
    """Coordinates in metres of a point on the ellipsoid, all positive."""
    phi, lam = F.radians(lat), F.radians(lng)
    squared = WGS84_F * (2 - WGS84_F)
    normal = WGS84_A / F.sqrt(1 - squared * F.pow(F.sin(phi), 2))
    flat = normal * F.cos(phi)
    return [flat * F.cos(lam) + WGS84_A, flat * F.sin(lam) + WGS84_A, (1 - squared) * normal * F.sin(phi) + WGS84_A]


def _placed(df: DataFrame, key: str, lat: str, lng: str, names: tuple[str, str, str]) -> DataFrame:
    """Key, latitude and longitude under new names, and the place in space, of all rows with a valid location."""
    valid = F.col(lat).between(-90.0, 90.0) & F.col(lng).between(-180.0, 180.0)
    found = df.where(valid).select(*[F.col(c).alias(n) for c, n in zip((key, lat, lng), names)])
    return found.withColumns(dict(zip(AXES, _in_space(F.col(names[1]), F.col(names[2])))))


def _cube(level: Column, place: Column) -> Column:
    return F.floor(place / (FINEST * F.pow(F.lit(2.0), level))).cast("int")


def nearest(points: DataFrame, targets: DataFrame, point: tuple[str, str, str], target: tuple[str, str, str]) -> DataFrame:
    """``key``, ``target`` and ``miles``: for every located point the nearest target, the lowest key if equally near.

    ``point`` and ``target`` name the key, latitude and longitude columns; keys
    are unique. Points without a valid location are left out, and so are all if
    no target has one.
    """
    near = _placed(points, *point, names=("key", "lat", "lng"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))
    cubes = [_cube(F.col("level"), F.col(a)).alias(f"c{a}") for a in AXES]
    at = ["level", "cx", "cy", "cz"]
    held = _placed(targets, *target, names=("target", "target_lat", "target_lng")).withColumn("level", levels).select(
        "target", "target_lat", "target_lng", *[F.col(a).alias(f"t{a}") for a in AXES], "level", *cubes)

    one = held.groupBy(*at).agg(F.min(F.struct("target", "target_lat", "target_lng")).alias("any"))
    first = near.withColumn("level", levels).select("key", "lat", "lng", *AXES, "level", *cubes).join(one, at).groupBy("key").agg(
        F.min_by(F.struct("lat", "lng", *AXES, "any"), "level").alias("found")).select("key", "found.*")
    bounded = with_geodesic_miles(
        first.withColumns({"any_lat": F.col("any.target_lat"), "any_lng": F.col("any.target_lng")}),
        "bound", "lat", "lng", "any_lat", "any_lng").withColumn("bound", F.col("bound") * METRES_PER_MILE + SLACK)

    level = F.greatest(F.lit(0), F.least(F.lit(LEVELS - 1), F.ceil(F.log2(F.col("bound") / FINEST)).cast("int")))
    touched = bounded.select("key", "lat", "lng", *AXES, "bound", level.alias("level"))
    for a in AXES:
        touched = touched.withColumn(f"c{a}", F.explode(F.sequence(
            _cube(F.col("level"), F.col(a) - F.col("bound")), _cube(F.col("level"), F.col(a) + F.col("bound")))))
    apart = sum((F.pow(F.col(a) - F.col(f"t{a}"), 2) for a in AXES), F.lit(0.0))
    close = touched.join(held, at).where(apart <= F.pow("bound", F.lit(2.0)))
    measured = with_geodesic_miles(close, "miles", "lat", "lng", "target_lat", "target_lng")
    return measured.groupBy("key").agg(F.min(F.struct("miles", "target")).alias("best")).select("key", "best.target", "best.miles")
