"""Promotion versions and reports on small made-up feeds."""

import datetime as dt

import pytest

from dealloom.operators.promotions import RECORD_COLUMNS, latest_records, promotion_versions
from dealloom.plans import promotion_reports as R

SCHEMA = ", ".join(f"{c} {'long' if c == 'promo_id' else 'timestamp' if c == 'landed_at' else 'string'}" for c in RECORD_COLUMNS)


def record(landed, **values):
    row = {"promo_id": 1, "bank": "dbs", "merchant": "Cafe", "landed_at": dt.datetime.fromisoformat(landed)} | values
    return tuple(row.get(c) for c in RECORD_COLUMNS)


def versions(spark, rows):
    got = promotion_versions(spark.createDataFrame(rows, SCHEMA)).orderBy("version").collect()
    return [(r.version, str(r.valid_from)[:10], r.valid_to and str(r.valid_to)[:10], r.is_current, r.changed, r.terms) for r in got]


def test_an_older_version_that_returns_is_a_new_one(spark):
    rows = [record("2020-01-01", terms="a"), record("2020-01-02", terms="b"), record("2020-01-03", terms="a"),
            record("2020-01-04", terms="a"), record("2020-01-05", terms="a", website="w")]
    want = [(1, "2020-01-01", "2020-01-02", False, [], "a"), (2, "2020-01-02", "2020-01-03", False, ["terms"], "b"),
            (3, "2020-01-03", "2020-01-05", False, ["terms"], "a"), (4, "2020-01-05", None, True, ["website"], "a")]
    assert versions(spark, rows) == want
    # Late, repeated and shuffled rows change nothing.
    assert versions(spark, rows[::-1] + rows[:2]) == want


def test_of_rows_landed_at_once_the_greatest_counts(spark):
    rows = [record("2020-01-01", terms=None, merchant="Z"), record("2020-01-01", terms="a", merchant="A"),
            record("2020-01-01", terms="a", merchant="B")]
    assert versions(spark, rows) == [(1, "2020-01-01", None, True, [], "a")]
    assert [r.merchant for r in latest_records(spark.createDataFrame(rows, SCHEMA)).collect()] == ["B"]


@pytest.fixture
def feed(spark, data_dir, tmp_path):
    """Writes made-up feed records beside the fixed dimensions and returns the folder."""
    def write(rows):
        for name in ("categories", "category_rules", "cards"):
            spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/feed_records.parquet")
        return str(tmp_path)
    return write


def test_calendar_with_open_sides_gaps_and_one_day_promotions(spark, feed):
    root = feed([
        record("2020-01-01", promo_id=1, start_date="2019-12-30", end_date="2020-01-02"),
        record("2020-01-05", promo_id=2, start_date="2020-01-04", end_date="2020-01-04"),
        record("2020-01-05", promo_id=3, start_date="2020-01-05"),
        record("2020-01-05", promo_id=4, start_date="2020-01-05", end_date="2020-01-01"),
        record("2020-01-05", promo_id=5, end_date="2020-01-03")])
    got = [(r.day.day, r.running, r.starting, r.ending) for r in R.running_deals_calendar(spark, root).orderBy("day").collect()]
    assert got == [(1, 2, 0, 0), (2, 2, 0, 1), (3, 1, 0, 1), (4, 1, 1, 1), (5, 1, 1, 0)]


def test_offers_reworded_by_a_bank_leave_the_comparison(spark, feed):
    root = feed([record("2020-01-01", bank=b, merchant=m, short_promo="1 for 1") for b, m in (("dbs", "Cafe X"), ("uob", "CAFEX"))]
                + [record("2020-01-01", bank=b, short_promo="10% off") for b in ("citi", "scb")]
                + [record("2020-01-02", bank="scb", short_promo="20% off")])
    got = R.cross_bank_offers(spark, root).collect()
    assert [(r.merchant_compressed, r.banks, r.promotions) for r in got] == [("cafex", ["dbs", "uob"], 2)]
