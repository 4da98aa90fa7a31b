"""Routing of feed outlets against a restatement over the whole table."""

import os
from collections import Counter

import pytest

from dealloom.plans import feed_reports as FR
from dealloom.plans import matching_jobs as MJ
from oracle_compare import duck_connection


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_outlets_go_online_or_to_lookup(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = Counter(duck_connection(root).execute(f"""
        WITH rec AS (SELECT DISTINCT * FROM feed_records),
        {FR._outlets_sql('rec', 'merchant')}
        SELECT outlet_pos, CASE WHEN is_online THEN 'online' ELSE 'lookup' END,
               CASE WHEN is_online THEN merchant END, CASE WHEN is_online THEN true END
        FROM outlets""").fetchall())
    rows = [r for r in MJ.location_routing(spark, root).collect() if r.deal_key.startswith("feed:")]
    got = Counter()
    for r in rows:
        got[(int(r.deal_key.rsplit(":", 1)[1]), r.route, r.google_name, r.true_address)] += 1
        assert r.google_address is None
    assert rows and got == want
