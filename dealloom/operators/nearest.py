"""The nearest site of each point on the globe, exactly, without comparing all pairs.

Points and sites are placed on the unit sphere and in cubes, which are cut finer
step by step. A cube of sites stays a candidate for a cube of points only while its
least distance is within the largest distance of another candidate, so at each
step a few candidates are left, near or far, whatever lies between. Only the
sites in the last candidates are measured. There are no seams at the poles or the
date line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealloom.session import checkpoint_root

EARTH_RADIUS_M = 6_371_000.0
# Cuts of the cube's side by powers of two: from 800 km to 12 m.
LEVELS = (4, 8, 12, 16, 20)
# Sites are cut apart until no cube holds more than so many.
CROWD = 16
# Keeps equally distant sites when distances are rounded.
SLACK = 1e-9


def haversine_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in metres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lng2) - F.radians(lng1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _on_sphere(df: DataFrame) -> DataFrame:
    """Add ``at``, the place of ``lat, lng`` in a cube of side 1."""
    lat, lng = F.radians("lat"), F.radians("lng")
    xyz = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return df.withColumn("at", F.struct(*[((c + 1) / 2).alias(n) for n, c in zip("xyz", xyz)]))


def _cube(level: int) -> Column:
    side = float(1 << level)
    return F.struct(*[F.least(F.floor(F.col(f"at.{n}") * side), F.lit((1 << level) - 1)).alias(n) for n in "xyz"])


def _apart(a: str, b: str, more: int) -> Column:
    """The squared distance between two cubes in sides: least (``more`` -1) or largest (1)."""
    sides = [F.greatest(F.abs(F.col(f"{a}.{n}") - F.col(f"{b}.{n}")) + more, F.lit(0)) for n in "xyz"]
    return sum((s * s for s in sides[1:]), sides[0] * sides[0])


def _parent(cube: Column, levels: int) -> Column:
    return F.struct(*[F.shiftright(cube[n], levels).alias(n) for n in "xyz"])


def _depth(sites: DataFrame) -> int:
    """The first level at which no cube is crowded."""
    for level in LEVELS:
        crowded = sites.groupBy("group", _cube(level)).count().where(F.col("count") > CROWD)
        if crowded.isEmpty():
            return level
    return LEVELS[-1]


def nearest_sites(points: DataFrame, sites: DataFrame) -> DataFrame:
    """The nearest of each group's ``sites`` (``group, lat, lng, site``) for each of ``points`` (``lat, lng``).

    Returns ``lat, lng, group, distance_m, site``, one row per distinct point and
    group. Of equally distant sites the one with the smallest ``site`` counts.
    Points and sites without coordinates are left out. Sites at one place should
    be given once, as cubes can't cut them apart.
    """
    checkpoint_root(points.sparkSession)
    placed = "lat is not null and lng is not null"
    points = _on_sphere(points.where(placed).select("lat", "lng").distinct()).checkpoint()
    sites = _on_sphere(sites.where(placed)).checkpoint()
    root = F.struct(*[F.lit(0).cast("long").alias(n) for n in "xyz"])
    pairs, above = sites.select("group").distinct().select("group", root.alias("p"), root.alias("s")), 0
    depth = _depth(sites)
    for level in [n for n in LEVELS if n <= depth]:
        own = points.select(_cube(level).alias("to")).distinct()
        other = sites.select("group", _cube(level).alias("so")).distinct()
        met = (pairs.join(own.withColumn("p", _parent(F.col("to"), level - above)), "p")
               .join(other.withColumn("s", _parent(F.col("so"), level - above)), ["group", "s"])
               .select("group", F.col("to").alias("p"), F.col("so").alias("s")))
        reach = met.groupBy("group", "p").agg(F.min(_apart("p", "s", 1)).alias("reach"))
        pairs = met.join(reach, ["group", "p"]).where(_apart("p", "s", -1) <= F.col("reach") * (1 + SLACK)) \
            .select("group", "p", "s").checkpoint()
        above = level
    # The candidates of a cube are few and serve all its points.
    near = (sites.withColumn("s", _cube(depth)).join(pairs, ["group", "s"]).groupBy("group", "p")
            .agg(F.collect_list(F.struct("lat", "lng", "site")).alias("near")))
    best = F.array_min(F.transform("near", lambda c: F.struct(
        haversine_m(F.col("lat"), F.col("lng"), c["lat"], c["lng"]).alias("distance_m"), c["site"].alias("site"))))
    # Measuring takes much time for few bytes, so a fixed number of partitions keeps small rows apart.
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return points.withColumn("p", _cube(depth)).join(near, "p").repartition(parts, "lat", "lng").select("lat", "lng", "group", best.alias("best")) \
        .select("lat", "lng", "group", "best.*")
