"""Each query that has DuckDB SQL beside it matches that SQL at sf0.01 and on the odd tables."""

import importlib
import os

import pytest

from oracle_compare import compare, duck_connection

MODULES = ["feed_fields", "feed_reports", "page_jobs", "matching_jobs", "standard", "promotion_reports", "daily"]


def oracle_pairs():
    pairs = []
    for m in MODULES:
        mod = importlib.import_module(f"dealloom.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower())
                pairs.append((name[:-4].lower(), fn, getattr(mod, name)))
    return pairs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_queries_match_their_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    con = duck_connection(root)
    failures = []
    for name, fn, sql in oracle_pairs():
        only_ours, only_theirs = compare(fn(spark, root), con, sql)
        if only_ours or only_theirs:
            failures.append((name, only_ours[:2], only_theirs[:2]))
    assert not failures
