"""Nearest neighbours on a sphere, by equi-joins on a grid.

Points are placed in a grid of cubes through the sphere, so neither the 180th meridian nor the poles
are borders. All points within one cube's width of a point lie in its own cube and the 26 around it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.workspace import materialize

EARTH_KM = 6371.0
#: Widths of the cubes, in radii: from about 100 m up to one cube around the sphere.
WIDTHS = [4.0 / 4**i for i in range(9, -1, -1)]
#: The search starts at the greatest width whose fullest cube holds no more places than this.
CROWD = 64


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance; 0 between equal coordinates."""
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def cube(lat: Column, lon: Column, width: float) -> list[Column]:
    """The grid cube that a point lies in, as three whole numbers."""
    phi, theta = F.radians(lat), F.radians(lon)
    xyz = [F.cos(phi) * F.cos(theta), F.cos(phi) * F.sin(theta), F.sin(phi)]
    # at the greatest width, one cube holds everything
    return [F.floor((c + 1.5) / width).cast("int") for c in xyz]


def with_cube(places: DataFrame, width: float) -> DataFrame:
    return places.select("*", *[c.alias(f"_{n}") for n, c in zip("xyz", cube(F.col("_lat"), F.col("_lon"), width))])


def first_width(places: DataFrame, by: Sequence[str]) -> int:
    """Index of the width to start with; one row for each width reaches the driver."""
    levels = [F.struct(F.lit(i).alias("i"), *[c.alias(n) for n, c in zip("xyz", cube(F.col("_lat"), F.col("_lon"), w))])
              for i, w in enumerate(WIDTHS)]
    full = (places.select(*by, F.explode(F.array(*levels)).alias("_c")).groupBy(*by, "_c").count()
            .groupBy("_c.i").agg(F.max("count").alias("n")).where(F.col("n") <= CROWD))
    return max((r.i for r in full.collect()), default=0)


def around(points: DataFrame, width: float) -> DataFrame:
    """Each point once for its own cube and the 26 around it."""
    near = F.array(*[F.struct(*[F.lit(d).alias(n) for d, n in zip((x, y, z), "xyz")])
                     for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    own = [c.alias(f"_{n}") for n, c in zip("xyz", cube(F.col("lat"), F.col("lon"), width))]
    spread = points.select("*", *own, F.explode(near).alias("_d"))
    return spread.select(*points.columns, *[(F.col(f"_{n}") + F.col(f"_d.{n}")).alias(f"_{n}") for n in "xyz"])


def nearest_others(points: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` nearest other points of each point, all others if there are fewer: ``key``, ``other`` and
    ``distance_km``. Of equally far ones (to a micrometre), the smaller key comes first.

    Points look around in small cubes first, as in ``nearest``; those with fewer than ``k`` others within reach go on.
    """
    left = materialize(points.select(key, "lat", "lon"))
    places = left.select(F.col(key).alias("other"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    found = None
    for width in WIDTHS[first_width(places, []):]:
        reach = EARTH_KM * width if width < WIDTHS[-1] else float("inf")
        pairs = around(left, width).join(with_cube(places, width), ["_x", "_y", "_z"]).where(F.col(key) != F.col("other"))
        km = F.round(distance_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon")), 9)
        within = pairs.select(key, km.alias("km"), "other").where(F.col("km") < reach).groupBy(key).agg(
            F.slice(F.sort_array(F.collect_list(F.struct("km", "other"))), 1, k).alias("best"))
        done = materialize(within if reach == float("inf") else within.where(F.size("best") == k))
        found = done if found is None else found.unionByName(done)
        left = materialize(left.join(done.select(key), key, "left_anti"))
        if left.isEmpty():
            break
    return found.select(key, F.explode("best").alias("b")).select(key, "b.other", F.col("b.km").alias("distance_km"))


def nearest(points: DataFrame, sources: DataFrame, by: Sequence[str], key: str, source_key: str = "source_id",
            tie_km: float = 0.001) -> DataFrame:
    """For each of ``points`` the nearest of ``sources`` with equal ``by`` columns, and its ``distance_km``.

    Both tables have ``by``, ``key``, ``lat`` and ``lon``. Sources less than ``tie_km`` farther than the nearest
    tie with it, and the smallest key wins. Points look for sources in small cubes first; those that have none
    nearby go on to cubes of four times the width. So a crowded region is searched in small cubes, and few
    points see many sources. Sources at the same place are compared as one. A point whose ``by`` has no
    source isn't returned.
    """
    by = list(by)
    places = sources.groupBy(*by, F.col("lat").alias("_lat"), F.col("lon").alias("_lon")).agg(F.min(key).alias("_source"))
    places = materialize(places)
    # places and points may be many, so joins send neither to all tasks through the driver
    left = materialize(points.join(places.select(*by).distinct(), by, "left_semi").select(*by, key, "lat", "lon"))
    found = None
    for width in WIDTHS[first_width(places, by):]:
        spread = around(left, width)
        pairs = spread.join(with_cube(places, width).hint("merge"), [*by, "_x", "_y", "_z"]).withColumn(
            "_km", distance_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon")))
        # a cube's width is a straight line, and never longer than the way over the surface
        reach = EARTH_KM * width - tie_km if width < WIDTHS[-1] else float("inf")
        least = pairs.groupBy(*by, key).agg(F.min("_km").alias("_least")).where(F.col("_least") < reach)
        best = (pairs.join(least.hint("merge"), [*by, key]).where(F.col("_km") < F.col("_least") + tie_km)
                .groupBy(*by, key).agg(F.min_by(F.struct("_source", "_km"), "_source").alias("_pick"))
                .select(*by, key, F.col("_pick._source").alias(source_key), F.col("_pick._km").alias("distance_km")))
        best = materialize(best)
        found = best if found is None else found.unionByName(best)
        left = materialize(left.join(best.select(*by, key).hint("merge"), [*by, key], "left_anti"))
        if left.isEmpty():
            break
    return found
