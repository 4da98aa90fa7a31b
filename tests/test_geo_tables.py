"""Spatial jobs against an all-pairs restatement over whole tables."""

import os
from collections import Counter

import pytest

from dealloom.plans import matching_jobs as MJ
from oracle_compare import duck_connection

# Every cached store against every gazetteer point: the nearest,
# ties to the smaller code; a five-character code regains its leading zero.
REVERSE_GEOCODE_ALL_PAIRS = """
WITH s AS (SELECT merchant_id, unnest(stores, recursive := true) FROM merchant_cache),
pts AS (SELECT DISTINCT latitude AS lat, longitude AS lng FROM s
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (
  SELECT p.lat, p.lng, g.postal_code,
         2 * 6371000.0 * asin(least(1.0, sqrt(
           pow(sin((radians(g.latitude) - radians(p.lat)) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(g.latitude))
             * pow(sin((radians(g.longitude) - radians(p.lng)) / 2), 2)))) AS dist
  FROM pts p, gazetteer g),
best AS (SELECT lat, lng, min({'d': dist, 'c': postal_code}) AS b FROM d GROUP BY lat, lng)
SELECT s.merchant_id, s.store_id, s.postal_code,
       CASE WHEN length(b.b.c) = 6 THEN b.b.c WHEN length(b.b.c) = 5 THEN '0' || b.b.c END AS geocoded_code,
       b.b.d AS dist
FROM s LEFT JOIN best b ON b.lat = s.latitude AND b.lng = s.longitude
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reverse_geocode_matches_all_pairs(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    con = duck_connection(root)
    want = Counter()
    for merchant_id, store_id, code, geo, dist in con.execute(REVERSE_GEOCODE_ALL_PAIRS).fetchall():
        resolved = code if code is not None and len(code) == 6 else geo
        want[(merchant_id, store_id, geo, None if dist is None else round(dist, 3), resolved)] += 1
    got = Counter(
        (r.merchant_id, r.store_id, r.geocoded_code,
         None if r.geocoded_distance_m is None else round(r.geocoded_distance_m, 3), r.resolved_code)
        for r in MJ.reverse_geocode(spark, root).collect())
    assert got == want


# Every distinct feed merchant against every place within the search radius of
# the centre: all that share a token, by the rarest shared one, then distance.
NEARBY_ALL_PAIRS = r"""
WITH m AS (SELECT DISTINCT merchant FROM feed_records WHERE merchant IS NOT NULL),
mk AS (
  SELECT merchant, list_distinct(regexp_extract_all(lower(replace(lower(
           replace(replace(replace(replace(replace(replace(
             regexp_replace(replace(merchant, ' ', '%20'), '<[^\n]*?>', '', 'g'),
             '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&')),
           '%20', ' ')), '[\p{L}\p{N}_]{2,}')) AS mt
  FROM m),
p AS (
  SELECT place_id, 2 * 6371000.0 * asin(least(1.0, sqrt(
          pow(sin((radians(latitude) - radians({lat0})) / 2), 2)
          + cos(radians({lat0})) * cos(radians(latitude))
            * pow(sin((radians(longitude) - radians({lng0})) / 2), 2)))) AS dist, list_distinct(regexp_extract_all(lower(name), '[\p{L}\p{N}_]{2,}')) AS pt
  FROM places
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
near AS (SELECT * FROM p WHERE dist <= {radius}),
df AS (SELECT tok, count(*) AS df FROM (SELECT unnest(pt) AS tok FROM near) GROUP BY tok),
shared AS (SELECT merchant, place_id, dist, unnest(list_intersect(mt, pt)) AS tok FROM mk, near),
ranked AS (SELECT merchant, place_id, dist, min(df) AS df FROM shared JOIN df USING (tok) GROUP BY ALL)
SELECT merchant, place_id, row_number() OVER (PARTITION BY merchant ORDER BY df, dist, place_id) AS candidate_no
FROM ranked QUALIFY candidate_no <= 60
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearby_place_join_matches_all_pairs(spark, data_dir, folder):
    from dealloom.operators.geo import SEARCH_CENTRE, SEARCH_RADIUS_M

    root = os.path.join(data_dir, folder)
    con = duck_connection(root)
    sql = NEARBY_ALL_PAIRS.replace("{lat0}", repr(SEARCH_CENTRE[0])).replace(
        "{lng0}", repr(SEARCH_CENTRE[1])).replace("{radius}", repr(SEARCH_RADIUS_M))
    want = Counter(tuple(r) for r in con.execute(sql).fetchall())
    got = Counter((r.merchant, r.place_id, r.candidate_no)
                  for r in MJ.nearby_place_join(spark, root).collect())
    assert sum(want.values()) > 0
    assert got == want
