"""Locating deals: postal regions, venues, nearest postal points and nearby places.

Region and venue lookups join fixed dimensions that are broadcast after a
size check. The two spatial joins (nearest gazetteer point and places near a
centre) are equi-joins on grid cells or name tokens followed by exact
distance filters, so no task ever compares all pairs of two tables.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealloom.functions import text as T
from dealloom.operators.nearest import haversine_m, nearest_sites
from dealloom.session import checkpoint_root


def postal_region(df: DataFrame, regions: DataFrame, code_col: str = "postal_code",
                  online_col: str = "is_online") -> DataFrame:
    """Replace ``code_col`` by the cleaned code and add sector, district, district_name,
    general_location and area.

    An all-digit code is left-padded to six digits (longer codes stay whole); its
    first two digits are the sector looked up in ``regions``. Any other code is
    cleared; online deals without a code get 'Online' names.
    """
    code = F.col(code_col)
    digits = code.rlike("^[0-9]+$")
    padded = F.when(F.length(code) < 6, F.lpad(code, 6, "0")).otherwise(code)
    clean = F.when(digits, padded)
    r = regions.select(F.col("postal_sector").alias("_sector"),
                       F.col("postal_district").alias("_district"),
                       F.col("postal_district_name").alias("_dname"),
                       F.col("general_location").alias("_gloc"),
                       F.col("suggested_area").alias("_area"))
    staged = df.withColumn(code_col, clean).withColumn("sector", F.substring(F.col(code_col), 1, 2))
    joined = staged.join(r, F.col("sector").try_cast("int") == F.col("_sector"), "left")
    online_name = F.when(F.col(code_col).isNull() & F.coalesce(F.col(online_col), F.lit(False)),
                         F.lit("Online"))
    district = F.col("_district").cast("string")
    return (joined
            .withColumn("district", F.when(F.length(district) < 2, F.lpad(district, 2, "0"))
                        .otherwise(district))
            .withColumn("district_name", F.coalesce(F.col("_dname"), online_name))
            .withColumn("general_location", F.coalesce(F.col("_gloc"), online_name))
            .withColumn("area", F.coalesce(F.col("_area"), online_name))
            .drop("_sector", "_district", "_dname", "_gloc", "_area"))


def postal_region_strict(df: DataFrame, regions: DataFrame, code_col: str = "postal_code") -> DataFrame:
    """Add the five region columns for codes of exactly six characters starting with two
    digits; nothing is padded and a miss leaves all five NULL."""
    code = F.col(code_col)
    sector = F.when((F.length(code) == 6) & code.rlike("^[0-9]{2}"),
                    F.substring(code, 1, 2).try_cast("int"))
    r = regions.select(F.col("postal_sector").alias("_ps"), "postal_district",
                       "postal_district_name", "general_location", "suggested_area")
    joined = df.withColumn("_sector_key", sector).join(r, F.col("_sector_key") == F.col("_ps"), "left")
    return joined.withColumn("postal_sector", F.col("_ps")).drop("_ps", "_sector_key")


def join_venues(df: DataFrame, venues: DataFrame, zone_col: str = "zone") -> DataFrame:
    """Add address, latitude and longitude of the venue whose zone matches exactly."""
    v = venues.select(F.col("zone").alias("_vzone"), F.col("address").alias("address"),
                      "latitude", "longitude")
    return df.join(v, F.col(zone_col) == F.col("_vzone"), "left").drop("_vzone")


# Default search centre and radius of the place search that nearby_places replaces.
SEARCH_CENTRE = (1.290849, 103.844673)
SEARCH_RADIUS_M = 20067.09


def _cell(c: Column, size_deg: float) -> Column:
    return F.floor(c / F.lit(size_deg)).cast("long")


# Points with a postal point this near are found by one join on cells.
NEAR_M = 500.0


def _within_width(coords: DataFrame, gazetteer: DataFrame, width_m: float) -> DataFrame:
    """The nearest gazetteer point of each coordinate that has one within ``width_m``."""
    size = width_m / 111_000.0 / math.cos(math.radians(60.0))
    g = gazetteer.withColumn("_cx", _cell(F.col("_g_lat"), size)).withColumn("_cy", _cell(F.col("_g_lng"), size))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    probes = (coords.select("_p_lat", "_p_lng", F.explode(offsets).alias("_o"))
              .withColumn("_cx", _cell(F.col("_p_lat"), size) + F.col("_o.dx"))
              .withColumn("_cy", _cell(F.col("_p_lng"), size) + F.col("_o.dy"))
              .drop("_o"))
    return (probes.join(g, ["_cx", "_cy"])
            .withColumn("_d", haversine_m(F.col("_p_lat"), F.col("_p_lng"), F.col("_g_lat"), F.col("_g_lng")))
            .where(F.col("_d") <= width_m)
            .groupBy("_p_lat", "_p_lng").agg(F.min(F.struct("_d", "_g_code")).alias("_b")))


def nearest_postal_code(points: DataFrame, gazetteer: DataFrame, max_distance_m: float | None = None,
                        lat_col: str = "latitude", lng_col: str = "longitude",
                        broadcast_gazetteer: bool = False) -> DataFrame:
    """Add ``geocoded_code`` and ``geocoded_distance_m``: the nearest gazetteer point's
    code, however far it is unless ``max_distance_m`` is given; a five-character code
    gains its lost leading zero, other lengths fail. Ties go to the smaller code.

    Each distinct coordinate is resolved once and joined back by value. Most have a
    postal point nearby, which is found in its own or a neighbouring grid cell. All
    others, and points near the poles or the date line where cells don't fit, are
    resolved by ``nearest_sites``, which compares them with a few candidates.
    """
    checkpoint_root(points.sparkSession)
    g = gazetteer.select(
        F.col("postal_code").alias("_g_code"), F.col("latitude").alias("_g_lat"),
        F.col("longitude").alias("_g_lng")).where("_g_lat IS NOT NULL AND _g_lng IS NOT NULL")
    if broadcast_gazetteer:
        g = F.broadcast(g)
    left = points.where(F.col(lat_col).isNotNull() & F.col(lng_col).isNotNull()) \
        .select(F.col(lat_col).alias("_p_lat"), F.col(lng_col).alias("_p_lng")).distinct().checkpoint()
    best = _within_width(left.where("abs(_p_lat) <= 60 and abs(_p_lng) < 179"), g, NEAR_M).checkpoint()
    left = left.join(best, ["_p_lat", "_p_lng"], "left_anti").checkpoint()
    if (max_distance_m is None or max_distance_m > NEAR_M) and not left.isEmpty():
        sites = g.groupBy(F.lit(0).alias("group"), F.col("_g_lat").alias("lat"), F.col("_g_lng").alias("lng")) \
            .agg(F.min("_g_code").alias("site"))
        found = nearest_sites(left.select(F.col("_p_lat").alias("lat"), F.col("_p_lng").alias("lng")), sites)
        best = best.union(found.select("lat", "lng", F.struct(F.col("distance_m").alias("_d"), F.col("site").alias("_g_code"))))
    if max_distance_m is not None:
        best = best.where(F.col("_b._d") <= max_distance_m)
    code = F.col("_b._g_code")
    fixed = F.when(F.length(code) == 6, code).when(F.length(code) == 5, F.concat(F.lit("0"), code))
    at_point = (F.col(lat_col) == F.col("_p_lat")) & (F.col(lng_col) == F.col("_p_lng"))
    return (points.join(best, at_point, "left")
            .withColumn("geocoded_code", fixed)
            .withColumn("geocoded_distance_m", F.col("_b._d"))
            .drop("_b", "_p_lat", "_p_lng"))


# A place search returns at most three pages of twenty results.
SEARCH_RESULTS = 60


def nearby_places(merchants: DataFrame, places: DataFrame, centre: tuple[float, float] = SEARCH_CENTRE,
                  radius_m: float = SEARCH_RADIUS_M, name_col: str = "merchant", most: int = SEARCH_RESULTS) -> DataFrame:
    """The places within ``radius_m`` of ``centre`` that share a name token with each merchant, as a place search finds them.

    A merchant's places are ranked by the rarest token they share with it, counted
    over the places nearby, then by distance from the centre and ``place_id``; the
    first ``most`` are returned, numbered from 1 in ``candidate_no``. Tokens are those of
    keyword scoring, taken from the decoded search keyword.

    Whatever a merchant shares with a place, the place is among the first ``most``
    of the token that ranks it. So each token keeps only these, and a common one
    such as 'cafe' costs no more than others. Where one token alone gives a merchant
    ``most`` places, its more common tokens can't add any and are left out.
    """
    lat0, lng0 = centre
    dlat = radius_m / 111_000.0
    dlng = dlat / max(math.cos(math.radians(lat0)), 0.01)
    in_box = places.where(
        (F.col("latitude") >= lat0 - dlat) & (F.col("latitude") <= lat0 + dlat) &
        (F.col("longitude") >= lng0 - dlng) & (F.col("longitude") <= lng0 + dlng))
    near = in_box.withColumn("distance_m", haversine_m(F.lit(lat0), F.lit(lng0), F.col("latitude"),
                                                       F.col("longitude"))) \
        .where(F.col("distance_m") <= radius_m)
    tokens = near.select("place_id", "distance_m", F.explode(F.array_distinct(T.tokens(F.col("name")))).alias("token"))
    frequency = tokens.groupBy("token").agg(F.count("*").alias("held_by"))
    nearest = Window.partitionBy("token").orderBy("distance_m", "place_id")
    first = tokens.withColumn("place_no", F.row_number().over(nearest)).where(F.col("place_no") <= most).join(frequency, "token")
    listed = first.groupBy("token", "held_by").agg(F.collect_set(F.struct("held_by", "distance_m", "place_id")).alias("places"))
    keyword = F.replace(T.search_keyword(F.col("merchant")), F.lit("%20"), F.lit(" "))
    asked = merchants.select(F.col(name_col).alias("merchant")).distinct() \
        .select("merchant", F.explode(F.array_distinct(T.tokens(keyword))).alias("token"))
    useful = asked.join(listed.select("token", "held_by", (F.size("places") == most).alias("is_full")), "token")
    useful = useful.withColumn("enough", F.min(F.when(F.col("is_full"), F.col("held_by"))).over(Window.partitionBy("merchant"))) \
        .where("enough IS NULL OR held_by <= enough").select("merchant", "token")
    # Lists travel whole, and places get their other columns last, so that few and narrow rows are shuffled.
    found = useful.join(listed, "token").groupBy("merchant").agg(F.sort_array(F.flatten(F.collect_list("places"))).alias("places"))
    ranked = F.array_distinct(F.transform("places", lambda p: F.struct(p["distance_m"], p["place_id"])))
    best = found.select("merchant", F.posexplode(F.slice(ranked, 1, most)).alias("pos", "place")) \
        .select("merchant", F.col("place.place_id").alias("place_id"), (F.col("pos") + 1).alias("candidate_no"))
    return best.join(near, "place_id").select(
        "merchant", "place_id", "name", "vicinity", "types", "latitude", "longitude", "distance_m", "candidate_no")
