"""Landed place-search responses: one candidate row per search result.

Bodies are parsed with ``from_json`` against a declared schema; bodies that
are missing, truncated or not JSON parse to NULL and give no candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRUCT_FIELDS = (
    "results:array<struct<name:string, vicinity:string, types:array<string>, "
    "geometry:struct<location:struct<lat:double, lng:double>>, place_id:string>>, "
    "status:string, next_page_token:string")


def distinct_pages(responses: DataFrame) -> DataFrame:
    """Responses with pages landed twice (same merchant, page and body) counted once."""
    return responses.select("merchant_name", "page_no", "body").dropDuplicates()


def parsed(responses: DataFrame) -> DataFrame:
    """Adds ``_r``, the parsed body, or NULL unless the whole body is one JSON value.

    The parser stops after the first value and ignores what follows, so the body
    is read as the only element of an array.
    """
    only = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), f"array<struct<{STRUCT_FIELDS}>>")
    return distinct_pages(responses).withColumn("_r", F.when(F.size(only) == 1, only[0]))


def candidates(responses: DataFrame) -> DataFrame:
    """One row per result: merchant_name, page_no, pos (from 0), name, vicinity,
    types, place_ref, lat, lng."""
    p = parsed(responses)
    exploded = p.select("merchant_name", "page_no", F.posexplode("_r.results").alias("pos", "r"))
    return exploded.select(
        "merchant_name", "page_no", F.col("pos").cast("int").alias("pos"),
        F.col("r.name").alias("name"), F.col("r.vicinity").alias("vicinity"),
        F.col("r.types").alias("types"), F.col("r.place_id").alias("place_ref"),
        F.col("r.geometry.location.lat").alias("lat"), F.col("r.geometry.location.lng").alias("lng"))


def failed_page(p: DataFrame) -> F.Column:
    """A page whose body is missing, not JSON, or whose status is not 'OK'."""
    return F.col("body").isNull() | F.col("_r").isNull() | \
        ~F.coalesce(F.col("_r.status") == F.lit("OK"), F.lit(False))
