"""Similarity-based matching jobs against a brute-force restatement over whole tables.

DuckDB states the joins and row sets; the standard library's SequenceMatcher
(junk heuristic off) gives each ratio in plain Python, row by row. The Spark
jobs score distinct pairs with a pandas UDF and mark best rows with windows.
"""

import os
from collections import Counter, defaultdict
from difflib import SequenceMatcher

import pytest

from dealloom.plans import feed_fields as FF
from dealloom.plans import feed_reports as FR
from dealloom.plans import matching_jobs as MJ
from oracle_compare import duck_connection

FOLDERS = ["sf0.01", "odd"]


def ratio(a, b):
    if a is None or b is None:
        return None
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


def r6(x):
    return None if x is None else round(x, 6)


def numbered_candidates(con):
    return con.execute(f"""
        WITH {MJ._CANDIDATES_SQL}
        SELECT merchant_name, name, types, lat, lng,
               row_number() OVER (PARTITION BY merchant_name ORDER BY page_no, pos, place_ref NULLS FIRST,
                                  name NULLS FIRST, vicinity NULLS FIRST, lat NULLS FIRST, lng NULLS FIRST,
                                  types NULLS FIRST) AS store_id
        FROM dedup""").fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_pair_similarity_and_candidate_flags(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    con = duck_connection(root)
    cands = numbered_candidates(con)
    # Accepted types: std category of each merchant's first feed row by (landed_at, promo_id, ...).
    accepted = dict(con.execute(f"""
        WITH {FF._category_sql('std')},
        firsts AS (
          SELECT rid, merchant FROM (
            SELECT rid, merchant, row_number() OVER (
                     PARTITION BY merchant
                     ORDER BY landed_at NULLS FIRST, promo_id NULLS FIRST, bank NULLS FIRST, main NULLS FIRST,
                              subcategory NULLS FIRST, long_promo NULLS FIRST, terms NULLS FIRST) AS k
            FROM rec WHERE merchant IS NOT NULL) WHERE k = 1),
        types AS (SELECT DISTINCT lower(category) AS key, place_types FROM categories WHERE scheme = 'std')
        SELECT f.merchant, t.place_types
        FROM firsts f JOIN cat_std c ON c.rid = f.rid LEFT JOIN types t ON t.key = lower(c.category)
        """).fetchall())

    want_sim, want_flag = Counter(), Counter()
    for merchant, name, types, lat, lng, store_id in cands:
        score = ratio(merchant, name)
        want_sim[(merchant, store_id, r6(score))] += 1
        weak = 1 if score is not None and score < 0.5 else 0
        acc = accepted.get(merchant) or []
        bad_type = 2 if types and types[0] not in acc else 0
        no_point = 2 if lat is None or lng is None else 0
        want_flag[(merchant, store_id, max(weak, bad_type, no_point))] += 1

    got_sim = Counter((r.merchant_name, r.store_id, r6(r.corr_name))
                      for r in MJ.pair_similarity(spark, root).collect())
    got_flag = Counter((r.merchant_name, r.store_id, r.flag)
                       for r in MJ.candidate_flags(spark, root).collect())
    assert got_sim == want_sim
    assert got_flag == want_flag


@pytest.mark.parametrize("folder", FOLDERS)
def test_best_address_and_flag_merge(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    con = duck_connection(root)
    rows = con.execute(f"""
        WITH rec AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM feed_records),
        {FR._outlets_sql('rec', 'rid, promo_id, merchant')},
        s AS (SELECT merchant_name, unnest(stores, recursive := true) FROM merchant_cache),
        u AS (SELECT merchant_name, store_id, flag, google_address FROM s WHERE flag <= 1)
        SELECT o.rid, o.promo_id, o.outlet_pos, o.address, u.store_id, coalesce(u.flag, 2) AS flag,
               u.google_address
        FROM outlets o LEFT JOIN u ON u.merchant_name = o.merchant""").fetchall()

    by_outlet = defaultdict(list)
    for rid, promo_id, pos, address, store_id, flag, gaddr in rows:
        empty = address is None or address == ""
        score = 0.0 if empty else ratio(gaddr, address)
        by_outlet[(rid, pos)].append((promo_id, pos, store_id, flag, score, empty))
    want_best, want_flag = Counter(), Counter()
    for outlet_rows in by_outlet.values():
        scores = [s for *_, s, _ in outlet_rows if s is not None]
        best = max(scores) if scores else None
        for promo_id, pos, store_id, flag, score, empty in outlet_rows:
            marked = (not empty) and score is not None and score == best
            weak = marked and best < 0.5
            want_best[(promo_id, pos, store_id, r6(score), marked, weak)] += 1
            want_flag[(promo_id, pos, store_id, max(flag, 1 if weak else 0))] += 1

    got_best = Counter((r.promo_id, r.outlet_pos, r.store_id, r6(r.corr_address), r.true_address, r.weak)
                       for r in MJ.best_address(spark, root).collect())
    got_flag = Counter((r.promo_id, r.outlet_pos, r.store_id, r.flag)
                       for r in MJ.flag_merge(spark, root).collect())
    assert got_best == want_best
    assert got_flag == want_flag


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_store_resolution_builds_new_entries_from_searches(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    con = duck_connection(root)
    snap = MJ.merchant_store_resolution(spark, root).collect()
    old = {r[0]: r for r in con.execute(
        "SELECT merchant_name, merchant_id, len(stores) FROM merchant_cache").fetchall()}
    new_ids = dict(con.execute(FR.MERCHANT_IDS_SQL).fetchall())
    assert len(snap) == len(old) + len(new_ids)
    got_stores = Counter()
    for r in snap:
        if r.merchant_name in old:
            assert (r.merchant_id, len(r.stores)) == old[r.merchant_name][1:]
        else:
            assert r.merchant_id == new_ids[r.merchant_name]
            for s in r.stores:
                assert s.postal_code is None or len(s.postal_code) == 6
                got_stores[(r.merchant_name, s.store_id, s.google_name, s.google_address, r6(s.corr_name),
                            s.flag)] += 1
    names = {(c[0], c[5]): c for c in numbered_candidates(con)}
    flags = {(r.merchant_name, r.store_id): r.flag for r in MJ.candidate_flags(spark, root).collect()}
    vicinity = dict(((r[0], r[1]), r[2]) for r in con.execute(f"""
        WITH {MJ._CANDIDATES_SQL}
        SELECT merchant_name, row_number() OVER (PARTITION BY merchant_name ORDER BY page_no, pos,
               place_ref NULLS FIRST, name NULLS FIRST, vicinity NULLS FIRST, lat NULLS FIRST, lng NULLS FIRST,
               types NULLS FIRST), vicinity FROM dedup""").fetchall())
    want = Counter()
    for (merchant, store_id), (_, name, *_rest) in names.items():
        if merchant in new_ids:
            want[(merchant, store_id, name, vicinity[(merchant, store_id)], r6(ratio(merchant, name)),
                  flags[(merchant, store_id)])] += 1
    assert sum(want.values()) > 0
    assert got_stores == want
