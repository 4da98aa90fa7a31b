"""Operators on small inputs the tests build, including odd rows."""

from pyspark.sql import functions as F

from dealloom.operators import cache as CA
from dealloom.operators import classify as K
from dealloom.operators import geo as G
from dealloom.operators.ids import with_dense_index, with_group_index
from dealloom.operators.outlets import expand_zones, explode_outlets
from dealloom.operators.promotions import current_promotions, merge_promotions

CATS_SCHEMA = "scheme string, category string, category_rank int, keywords array<string>, place_types array<string>"


def categories(spark):
    return spark.createDataFrame([
        ("std", "Dining", 1, ["buffet", "lunch", "buffet ", "happy hour"], ["restaurant"]),
        ("std", "Travel", 2, ["hotel", "room", "air fares"], ["lodging"]),
        ("std", "Online", 3, ["online"], []),
    ], CATS_SCHEMA)


def test_outlet_explode(spark):
    df = spark.createDataFrame([
        (1, "1 Elm Rd Singapore 238801 2 Oak St Singapore 018956 Tel 1"),
        (2, "A 111111 B 111111"), (3, "Level 2 *near lift"), (4, None), (5, "1234567 x 123456")],
        "id int, address string")
    got = [(r.id, r.outlet_pos, r.address) for r in explode_outlets(df).orderBy("id", "outlet_pos").collect()]
    assert got == [(1, 1, "1 Elm Rd Singapore 238801"), (1, 2, "2 Oak St Singapore 018956"),
                   (2, 1, "A 111111"), (2, 2, "B 111111"), (3, 1, "Level 2 *near lift"), (4, 1, None),
                   (5, 1, "123456"), (5, 2, "7 x 123456")]


def test_zone_expand(spark):
    df = spark.createDataFrame([("T1 PUBLIC AND TRANSIT",), ("JEWEL",), (None,)], "zone string")
    got = [(r.zone_pos, r.zone) for r in expand_zones(df).collect()]
    assert got == [(1, "T1 PUBLIC"), (2, "T1 TRANSIT"), (1, "JEWEL"), (1, None)]


def test_keyword_classify_ties_and_zero(spark):
    df = spark.createDataFrame([("Hotel room with buffet",), ("hotel buffet",), ("air fares",), (None,),
                                ("happy hour",)], "t string")
    scored = K.with_keyword_scores(df, F.col("t"), categories(spark), "std", "s")
    best = K.best_category(F.col("s"))
    got = [(r.c, r.n) for r in scored.select(best["category"].alias("c"), best["score"].alias("n")).collect()]
    assert got == [("Travel", 2), ("Dining", 1), ("Dining", 0), ("Dining", 0), ("Dining", 0)]


def test_rule_join_and_classify(spark):
    rules = spark.createDataFrame([
        ("std", "citi", "bars#nan", "Dining", False), ("std", "dbs", "dine", None, True),
        ("std", "dbs", "stay ", "Travel", False), ("std", "dbs", "stay", "Dining", True)],
        "scheme string, bank string, rule_key string, category string, use_keywords boolean")
    deals = spark.createDataFrame([
        ("citi_all", "Bars", None, "x"), ("Some Card", "Dine", "x", "hotel room"),
        ("dbs_visa", "Stay", None, "buffet"), ("dbs_visa", "Unknown", None, "hotel")],
        "card string, cat string, sub string, t string")
    bank, key = K.rule_keys(F.col("card"), F.col("cat"), F.col("sub"))
    keyed = deals.withColumn("rule_bank", bank).withColumn("rule_key", key)
    assert [(r.rule_bank, r.rule_key) for r in keyed.collect()] == \
        [("citi", "bars#nan"), ("dbs", "dine"), ("dbs", "stay"), ("dbs", "unknown")]
    out = K.classify(keyed, rules, categories(spark), "std", "c", F.col("t"))
    got = [(r.c, r.c_by_rule) for r in out.orderBy("card", "cat").collect()]
    # 'stay' keeps the rule whose key was already clean, which defers to keywords.
    assert sorted(got) == sorted([("Dining", True), ("Travel", False), ("Dining", False), ("Travel", False)])


def test_place_types(spark):
    df = spark.createDataFrame([("dining",), ("Online",), ("nope",), (None,)], "c string")
    got = [r.google_type for r in K.join_place_types(df, categories(spark), "c").collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, [["restaurant"], [], None, None]))


def regions(spark):
    return spark.createDataFrame([(1, 1, "Raffles", "Marina", "South"), (23, 9, "Orchard", "Orchard", "Central")],
                                 "postal_sector int, postal_district int, postal_district_name string, "
                                 "general_location string, suggested_area string")


def test_postal_region(spark):
    df = spark.createDataFrame([("18956", False), ("740000", True), (None, True), ("238801 (L2)", False),
                                ("1234567", False), (None, False)], "postal_code string, is_online boolean")
    got = [tuple(r) for r in G.postal_region(df, regions(spark)).select(
        "postal_code", "sector", "district", "district_name", "area").collect()]
    assert got == [("018956", "01", "01", "Raffles", "South"), ("740000", "74", None, None, None),
                   (None, None, None, "Online", "Online"), (None, None, None, None, None),
                   ("1234567", "12", None, None, None), (None, None, None, None, None)]


def test_postal_region_strict(spark):
    df = spark.createDataFrame([("18956",), ("230001",), ("2x0001",), (None,)], "postal_code string")
    got = [r.postal_district for r in G.postal_region_strict(df, regions(spark)).collect()]
    assert got == [None, 9, None, None]


def test_nearest_postal_code_matches_brute_force(spark):
    import math
    import random
    rnd = random.Random(7)
    gaz = [(f"{100000 + i}" if i % 5 else f"{10000 + i}", 1.30 + rnd.random() * 0.02, 103.80 + rnd.random() * 0.02)
           for i in range(300)]
    pts = [(i, 1.30 + rnd.random() * 0.02, 103.80 + rnd.random() * 0.02) for i in range(60)] + [(99, None, None)]
    g = spark.createDataFrame(gaz, "postal_code string, latitude double, longitude double")
    p = spark.createDataFrame(pts, "id int, latitude double, longitude double")
    got = {r.id: r.geocoded_code for r in G.nearest_postal_code(p, g, 300.0).collect()}

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * 6371000.0 * math.asin(min(1.0, math.sqrt(h)))

    for i, lat, lng in pts:
        if lat is None:
            assert got[i] is None
            continue
        best = min(((hav(lat, lng, a, b), c) for c, a, b in gaz if hav(lat, lng, a, b) <= 300.0), default=None)
        want = None if best is None else (best[1] if len(best[1]) == 6 else "0" + best[1])
        assert got[i] == want


def test_nearby_places_matches_brute_force(spark):
    places = spark.createDataFrame([
        (1, "Blue Cafe @ Mall", "v", ["cafe"], 1.2908, 103.8446), (2, "Blue Cafe", "v", [], 1.30, 103.85),
        (3, "Red Cafe", "v", ["cafe"], 1.29, 103.84), (4, "Blue Cafe far", "v", [], 2.5, 104.5),
        (5, "blue  CAFE", "v", [], None, None)],
        "place_id long, name string, vicinity string, types array<string>, latitude double, longitude double")
    merchants = spark.createDataFrame([("Blue Cafe",), ("Cafe",), ("Green",)], "merchant string")
    got = sorted((r.merchant, r.place_id) for r in G.nearby_places(merchants, places).collect())
    assert got == [("Blue Cafe", 1), ("Blue Cafe", 2), ("Blue Cafe", 3), ("Cafe", 1), ("Cafe", 2), ("Cafe", 3)]


def shuffled_rows(df):
    """How many rows all shuffles of a query write."""
    df.collect()
    plans, total = [df._jdf.queryExecution().executedPlan()], 0
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        elif not kind.startswith("Reused"):
            if kind == "ShuffleExchangeExec":
                total += plan.metrics().apply("shuffleRecordsWritten").value()
            plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return total


def test_nearby_places_shuffles_few_rows_beyond_its_result(spark):
    places = spark.createDataFrame(
        [(i, f"{kind} Lane Corner", "v", [], 1.29 + i / 1e5, 103.84) for i, kind in enumerate(["Cafe"] * 100 + ["Bar"] * 90)],
        "place_id long, name string, vicinity string, types array<string>, latitude double, longitude double")
    merchants = spark.createDataFrame([(f"Cafe Lane Corner {i}",) for i in range(200)], "merchant string")
    found = G.nearby_places(merchants, places)
    assert found.count() == 200 * 60
    assert {r.place_id for r in found.collect()} <= set(range(100))
    assert shuffled_rows(found) < 1.5 * 200 * 60


def test_dense_index(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id"))
    out = with_dense_index(df, [F.col("k"), F.col("id")], "n", start=1)
    rows = out.collect()
    assert sorted(r.n for r in rows) == list(range(1, 5001))
    ordered = sorted(rows, key=lambda r: (r.k, r.id))
    assert [r.n for r in ordered] == list(range(1, 5001))


def test_group_index_matches_per_group_sort(spark):
    # One group holds most rows, so it spans several range partitions; one group key is NULL.
    ids = spark.range(0, 6000)
    df = ids.select(F.when(F.col("id") % 10 < 7, F.lit("hot"))
                    .when(F.col("id") % 10 == 9, F.lit(None).cast("string"))
                    .otherwise(F.concat(F.lit("g"), (F.col("id") % 13).cast("string"))).alias("g"),
                    ((F.col("id") * 7919) % 6000).alias("v"))
    out = with_group_index(df, ["g"], [F.col("v").asc()], "n").collect()
    assert len(out) == 6000
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.v, r.n))
    for rows in by_group.values():
        rows.sort()
        assert [n for _, n in rows] == list(range(1, len(rows) + 1))


FEED_SCHEMA = "promo_id long, bank string, merchant string, terms string, landed_at timestamp"


def test_current_promotions_and_merge(spark):
    import datetime as dt
    t = dt.datetime
    rows = [(1, "dbs", "A", "v1", t(2020, 1, 1)), (1, "dbs", "A", "v1", t(2020, 1, 1)),
            (1, "dbs", "A", "v2", t(2020, 2, 1)), (1, "dbs", "A", None, t(2020, 2, 1)),
            (2, "uob", "B", "x", t(2020, 1, 5))]
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    cur = {(r.bank, r.promo_id): r for r in current_promotions(df).collect()}
    assert cur[("dbs", 1)].terms == "v2" and cur[("dbs", 1)].versions == 3
    assert cur[("dbs", 1)].first_landed_at == t(2020, 1, 1)
    first = current_promotions(spark.createDataFrame(rows[:2], FEED_SCHEMA))
    merged = merge_promotions(first, df)
    again = merge_promotions(merged, df)
    late = merge_promotions(again, spark.createDataFrame([(1, "dbs", "A", "old", t(2019, 1, 1))], FEED_SCHEMA))

    def snap(x):
        return sorted((r.bank, r.promo_id, r.terms, str(r.landed_at), r.versions) for r in x.collect())

    assert snap(merged) == snap(again)
    assert snap(merged) == sorted((r.bank, r.promo_id, r.terms, str(r.landed_at), r.versions) for r in cur.values())
    assert [x[2] for x in snap(late) if x[0] == "dbs"] == ["v2"]


def test_cache_update_is_insert_only(spark):
    import datetime as dt
    store = "array<struct<store_id:int,google_name:string,google_address:string,latitude:double," \
            "longitude:double,corr_name:double,flag:int,postal_code:string>>"
    cache = spark.createDataFrame([(4, "A", dt.datetime(2020, 1, 1), [])],
                                  f"merchant_id long, merchant_name string, cached_at timestamp, stores {store}")
    feed = spark.createDataFrame([(1, "dbs", "a ", None, dt.datetime(2020, 1, 2)),
                                  (2, "dbs", "A", None, dt.datetime(2019, 1, 1)),
                                  (3, "dbs", "C", None, dt.datetime(2020, 1, 1))], FEED_SCHEMA)
    new = CA.update_cache(cache, feed, "2021-01-01 00:00:00")
    got = sorted((r.merchant_name, r.merchant_id) for r in new.collect())
    assert got == [("A", 4), ("C", 5), ("a ", 6)]
    again = CA.update_cache(new, feed, "2021-01-02 00:00:00")
    assert sorted((r.merchant_name, r.merchant_id) for r in again.collect()) == got
