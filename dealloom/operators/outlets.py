"""Row generators: one row per outlet of a feed deal, one per zone of an airport offer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealloom.functions.text import strip_ws

POSTAL_RUN = r"\d{6}"


def explode_outlets(df: DataFrame, address_col: str = "address") -> DataFrame:
    """Split an address holding two or more six-digit codes into one row per outlet.

    The address is cut after each code, text after the last code is dropped and
    each piece is trimmed; an address with fewer codes stays one row unchanged.
    Adds ``outlet_pos`` (from 1) and replaces ``address_col``.
    """
    a = F.col(address_col)
    pieces = F.filter(
        F.transform(F.regexp_extract_all(a, F.lit(r"(?s)(.*?\d{6})"), F.lit(1)), lambda p: strip_ws(p)),
        lambda p: p != F.lit(""))
    many = F.coalesce(F.regexp_count(a, F.lit(POSTAL_RUN)), F.lit(0)) >= 2
    parts = F.when(many, pieces).otherwise(F.array(a))
    return (df.select("*", F.posexplode(parts).alias("_pos", "_outlet"))
            .drop(address_col)
            .withColumnRenamed("_outlet", address_col)
            .withColumn("outlet_pos", (F.col("_pos") + 1).cast("int"))
            .drop("_pos"))


def expand_zones(df: DataFrame, zone_col: str = "zone") -> DataFrame:
    """A zone naming two areas ('T2 PUBLIC AND TRANSIT') becomes '<T2> PUBLIC' and '<T2> TRANSIT'.

    Adds ``zone_pos`` (from 1); other zones, NULL included, stay one row.
    """
    z = F.col(zone_col)
    head = F.substring(z, 1, 2)
    zones = F.when(z.contains("AND"),
                   F.array(F.concat(head, F.lit(" PUBLIC")), F.concat(head, F.lit(" TRANSIT")))) \
        .otherwise(F.array(z))
    return (df.select("*", F.posexplode(zones).alias("_pos", "_zone"))
            .drop(zone_col)
            .withColumnRenamed("_zone", zone_col)
            .withColumn("zone_pos", (F.col("_pos") + 1).cast("int"))
            .drop("_pos"))
