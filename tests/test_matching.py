"""Similarity, candidate numbering and flags, store fan-out and address marking."""

import difflib
import random

from pyspark.sql import functions as F

from dealloom.functions.similarity import ratio, score_pairs
from dealloom.operators import matching as M


def brute_ratio(a: str, b: str) -> float:
    """Ratcliff/Obershelp by its definition: longest block (earliest in a, then b), recurse."""
    def matched(a, b):
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                k = 0
                while i + k < len(a) and j + k < len(b) and a[i + k] == b[j + k]:
                    k += 1
                if k > best[2]:
                    best = (i, j, k)
        i, j, k = best
        if k == 0:
            return 0
        return k + matched(a[:i], b[:j]) + matched(a[i + k:], b[j + k:])
    total = len(a) + len(b)
    return 1.0 if total == 0 else 2.0 * matched(a, b) / total


def test_ratio_cases_and_definition():
    assert ratio("tide", "diet") == 0.25 and ratio("diet", "tide") == 0.5 and ratio("", "") == 1.0
    assert abs(ratio("Blue Cafe", "BLUE CAFE") - 1 / 3) < 1e-9 and ratio("ab", "ac") == 0.5
    assert abs(ratio("1 Elm Rd", "3 Elm Rd") - 0.875) < 1e-9 and ratio(None, "x") is None
    rnd = random.Random(3)
    for _ in range(300):
        a = "".join(rnd.choice("abc ") for _ in range(rnd.randint(0, 12)))
        b = "".join(rnd.choice("abc ") for _ in range(rnd.randint(0, 12)))
        assert abs(ratio(a, b) - brute_ratio(a, b)) < 1e-12
        assert abs(ratio(a, b) - difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()) < 1e-12


def test_score_pairs_in_spark(spark):
    df = spark.createDataFrame([("tide", "diet"), ("tide", "diet"), ("x", None)], "a string, b string")
    got = [r.s for r in score_pairs(df, "a", "b", "s").orderBy("b").collect()]
    assert got == [None, 0.25, 0.25]


CAND = "merchant_name string, page_no int, pos int, name string, vicinity string, types array<string>, " \
       "place_ref string, lat double, lng double"


def test_dedup_keeps_last_and_numbers(spark):
    rows = [("M", 0, 0, "A", "v", ["cafe"], "p1", 1.0, 2.0), ("M", 0, 1, "B", "v", ["cafe"], "p2", 1.0, 2.0),
            ("M", 1, 0, "A", "v", ["cafe"], "p1", 1.0, 2.0), ("N", 0, 0, "A", "v", None, "p1", None, 2.0)]
    out = M.number_stores(M.dedup_candidates(spark.createDataFrame(rows, CAND)))
    got = sorted((r.merchant_name, r.name, r.store_id) for r in out.collect())
    assert got == [("M", "A", 2), ("M", "B", 1), ("N", "A", 1)]


def test_store_ids_stable_when_a_page_lands_twice(spark):
    # Page 0 of 'M' landed twice with different results, so two candidates share (0, 0).
    rows = [("M", 0, 0, "B", "v", ["cafe"], "p2", 1.0, 2.0), ("M", 0, 0, "A", "v", ["cafe"], "p1", 1.0, 2.0),
            ("M", 0, 1, "C", "v", None, None, None, None)]
    df = spark.createDataFrame(rows, CAND)
    for parts in (1, 3):
        got = sorted((r.place_ref or "", r.store_id)
                     for r in M.number_stores(M.dedup_candidates(df.repartition(parts))).collect())
        assert got == [("", 3), ("p1", 1), ("p2", 2)]


def test_candidate_flags(spark):
    df = spark.createDataFrame([
        (0.3, ["cafe"], ["cafe"], 1.0, 1.0), (0.5, ["cafe"], ["cafe"], 1.0, 1.0), (0.9, ["bar"], ["cafe"], 1.0, 1.0),
        (0.9, [], ["cafe"], 1.0, 1.0), (0.9, ["cafe"], None, 1.0, 1.0), (0.2, ["cafe"], ["cafe"], None, 1.0),
        (None, None, [], 1.0, 1.0)],
        "c double, t array<string>, a array<string>, lat double, lng double")
    flag = M.candidate_flag(F.col("c"), F.col("t"), F.col("a"), F.col("lat"), F.col("lng"))
    assert [r[0] for r in df.select(flag).collect()] == [1, 0, 2, 0, 2, 2, 0]


def test_fanout_best_address_and_flags(spark):
    outlets = spark.createDataFrame([(1, 1, "Blue", "3 Elm Rd"), (2, 1, "Gone", "x"), (3, 1, "Blue", None)],
                                    "promo_id long, outlet_pos int, merchant string, address string")
    stores = spark.createDataFrame([("Blue", 1, 0, "1 Elm Rd"), ("Blue", 2, 1, "2 Elm Rd"), ("Blue", 3, 2, "3 Elm Rd")],
                                   "merchant_name string, store_id int, flag int, google_address string")
    fan = M.fan_out_stores(outlets, stores)
    marked = M.best_address(outlets, stores)
    keys = ["promo_id", "outlet_pos", "store_id", "store_flag"]
    assert sorted(map(str, fan.select(keys).collect())) == sorted(map(str, marked.select(keys).collect()))
    got = sorted((r.promo_id, r.store_id, r.corr_address, r.true_address, r.weak)
                 for r in marked.collect())
    assert got == [
        (1, 1, 0.875, True, False), (1, 2, 0.875, True, False), (2, None, None, False, False),
        (3, 1, 0.0, False, False), (3, 2, 0.0, False, False)]
    flags = sorted((r.promo_id, r.store_id, r.f) for r in marked.select(
        "promo_id", "store_id", M.merge_flags(F.col("store_flag"), F.col("weak")).alias("f")).collect())
    assert flags == [(1, 1, 0), (1, 2, 1), (2, None, 2), (3, 1, 0), (3, 2, 1)]
