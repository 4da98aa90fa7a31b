"""Listing jobs downstream of HTML extraction, restated in SQL over the extracted rows.

The offers and detail terms that the HTML step extracts are taken from the
Spark jobs; zone expansion, the venue lookup, the per-zone counts and the
validity dates are then stated in DuckDB over those rows and the venues table,
and compared with the Spark jobs over whole tables.
"""

import os
from collections import Counter

import duckdb
import pytest

from dealloom.plans import page_jobs as PJ

ZONES_SQL = """
SELECT page_id, offer_pos, 1 AS zone_pos,
       CASE WHEN contains(zone, 'AND') THEN substr(zone, 1, 2) || ' PUBLIC' ELSE zone END AS zone
FROM offers
UNION ALL
SELECT page_id, offer_pos, 2 AS zone_pos, substr(zone, 1, 2) || ' TRANSIT' AS zone
FROM offers WHERE contains(zone, 'AND')
"""

VENUE_JOIN_SQL = f"""
SELECT z.page_id, z.offer_pos, z.zone_pos, z.zone, v.address, v.latitude, v.longitude
FROM ({ZONES_SQL}) z LEFT JOIN venues v ON v.zone = z.zone
"""

ZONE_COUNTS_SQL = f"""
SELECT zone, count(*) AS offers, bool_or(latitude IS NOT NULL) AS located
FROM ({VENUE_JOIN_SQL}) GROUP BY zone
"""

# Java's (?U)\\s as an RE2 class.
_WS = r"[\s\x{0B}\x{85}\p{Z}]"
_SENTENCE = (rf"^{_WS}*\S+{_WS}+\S+{_WS}+(\d{{1,2}}){_WS}+([A-Za-z]{{3}}){_WS}+\S+{_WS}+"
             rf"(\d{{1,2}}){_WS}+([A-Za-z]{{3}}){_WS}*(\d{{4}})")
VALIDITY_SQL = f"""
WITH c AS (SELECT page_id, replace(replace(replace(dates, 'only', ''), 'Only', ''), 'Â', '') AS t FROM terms),
m AS (SELECT page_id, regexp_extract(t, '{_SENTENCE}', ['d1', 'm1', 'd2', 'm2', 'y']) AS g FROM c),
d AS (SELECT page_id,
             CAST(try_strptime(g.d1 || ' ' || g.m1 || ' ' || g.y, '%d %b %Y') AS DATE) AS s,
             CAST(try_strptime(g.d2 || ' ' || g.m2 || ' ' || g.y, '%d %b %Y') AS DATE) AS e
      FROM m)
SELECT page_id,
       CASE WHEN s IS NOT NULL AND e IS NOT NULL
            THEN CASE WHEN s > e THEN CAST(s - INTERVAL 1 YEAR AS DATE) ELSE s END END AS start,
       CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN e END AS "end"
FROM d
"""


def rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listing_jobs_match_sql_over_extracted_rows(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.register("offers", PJ.listing_offers(spark, root).toPandas())
    con.register("terms", PJ.detail_terms(spark, root).toPandas())
    con.execute(f"CREATE VIEW venues AS SELECT * FROM read_parquet('{root}/venues.parquet')")

    def sql_rows(sql, cols):
        res = con.execute(sql)
        names = [d[0] for d in res.description]
        return Counter(tuple(r[names.index(c)] for c in cols) for r in res.fetchall())

    cols = ["page_id", "offer_pos", "zone_pos", "zone"]
    assert rows(PJ.zone_expand(spark, root), cols) == sql_rows(ZONES_SQL, cols)
    cols = ["page_id", "offer_pos", "zone_pos", "zone", "address", "latitude", "longitude"]
    assert rows(PJ.venue_join(spark, root), cols) == sql_rows(VENUE_JOIN_SQL, cols)
    cols = ["zone", "offers", "located"]
    assert rows(PJ.listing_zone_counts(spark, root), cols) == sql_rows(ZONE_COUNTS_SQL, cols)
    cols = ["page_id", "start", "end"]
    got = rows(PJ.validity_sentence(spark, root), cols)
    assert got == sql_rows(VALIDITY_SQL, cols)
    assert any(start is not None for _, start, _ in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_branch_union_holds_both_sources(spark, data_dir, folder):
    from dealloom.plans import feed_reports as FR
    from dealloom.plans import standard as ST

    root = os.path.join(data_dir, folder)
    con = duckdb.connect()
    con.register("offers", PJ.listing_offers(spark, root).toPandas())
    for table in ("venues", "feed_records"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    feed = con.execute(f"WITH {FR._outlets_sql('feed_records', 'promo_id, merchant')} "
                       "SELECT 'feed', merchant, address FROM outlets").fetchall()
    listing = con.execute("SELECT 'listing', o.merchant, v.address "
                          f"FROM ({VENUE_JOIN_SQL}) v JOIN offers o USING (page_id, offer_pos)").fetchall()
    want = Counter(tuple(r) for r in feed + listing)
    assert rows(ST.branch_union(spark, root), ["source", "merchant_name", "address"]) == want
