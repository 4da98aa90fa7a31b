"""The daily update over a made-up feed of three days, taken at once, one by one, again and after a failure."""

import datetime as dt

import pytest

from dealloom.operators.promotions import RECORD_COLUMNS
from dealloom.plans import daily
from dealloom.sources.versions import latest_path

SCHEMA = ", ".join(f"{c} {'long' if c == 'promo_id' else 'timestamp' if c == 'landed_at' else 'string'}" for c in RECORD_COLUMNS)
TWO_OUTLETS = "1 A Road Singapore 111111, 2 B Road Singapore 222222"


def record(day, promo_id, merchant, **values):
    row = {"promo_id": promo_id, "bank": "dbs", "merchant": merchant, "landed_at": dt.datetime(2020, 1, day, 9)} | values
    return tuple(row.get(c) for c in RECORD_COLUMNS)


@pytest.fixture(scope="module")
def root(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    for name in ("categories", "category_rules", "regions"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    cache = spark.read.parquet(f"{data_dir}/sf0.001/merchant_cache.parquet")
    cached = cache.orderBy("merchant_id").first().merchant_name
    cache.write.parquet(f"{folder}/merchant_cache.parquet")
    rows = [record(1, 1, cached, terms="a", small_image="/x.jpg"), record(1, 2, "New Cafe", address=TWO_OUTLETS),
            record(1, 2, "New Cafe", address=TWO_OUTLETS),
            record(2, 1, cached, terms="b", small_image="/x.jpg"), record(2, 1, cached, terms="a", small_image="/y.jpg"),
            record(2, 3, "Bar", bank="uob"),
            record(3, 1, cached, terms="a", small_image="/x.jpg"), record(3, 2, "Other Cafe", address=TWO_OUTLETS)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/feed_records.parquet")
    return folder


WANT = [("2020-01-01", 2, 3, 2, 0, 1, 1), ("2020-01-02", 3, 3, 1, 1, 1, 2), ("2020-01-03", 2, 3, 0, 1, 1, 1)]


def told(report):
    return sorted((str(r.run_date), r.rows_landed, r.deals, r.new_promotions, r.changed_promotions, r.new_merchants, r.images)
                  for r in report.collect())


def merchants(spark, state):
    kept = spark.read.parquet(f"{latest_path(spark, state)}/merchants")
    return sorted((r.merchant_id, r.merchant_name, str(r.since)) for r in kept.collect())


def test_days_bring_the_same_however_they_are_run(spark, root, tmp_path):
    once, single = str(tmp_path / "once"), str(tmp_path / "single")
    assert told(daily.daily_run(spark, root, once)) == WANT
    for n, day in enumerate(("2020-01-01", "2020-01-02", "2020-01-03"), 1):
        assert told(daily.daily_run(spark, root, single, days=(day, day))) == WANT[:n]
    assert merchants(spark, once) == merchants(spark, single)

    before = daily.read_day(spark, single, "2020-01-01", "dbs")
    assert told(daily.daily_run(spark, root, single, days=("2020-01-01", "2020-01-02"))) == WANT
    assert merchants(spark, once) == merchants(spark, single)
    assert spark.read.parquet(f"{latest_path(spark, single)}/new_images").count() == 0
    again = daily.read_day(spark, single, "2020-01-01", "dbs")
    assert sorted(map(repr, again.collect())) == sorted(map(repr, before.collect()))
    assert again.count() == 3 and {r.image_path for r in again.collect()} == {None, "images/feed/2020-01-01/x.jpg"}
    assert daily.read_day(spark, single, "2020-01-02", "uob").count() == 1


def test_a_run_that_fails_halfway_leaves_no_trace(spark, root, tmp_path, monkeypatch):
    state = str(tmp_path / "state")
    daily.daily_run(spark, root, state, days=("2020-01-01", "2020-01-01"))

    def fail(*_):
        raise OSError("disk full")

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(daily, "write_daily_csv", fail)
        daily.daily_run(spark, root, state, days=("2020-01-02", "2020-01-02"))
    assert latest_path(spark, state).endswith("/v1")
    with pytest.raises(FileNotFoundError):
        daily.read_day(spark, state, "2020-01-02", "dbs")
    assert told(daily.daily_run(spark, root, state, days=("2020-01-02", "2020-01-03"))) == WANT
