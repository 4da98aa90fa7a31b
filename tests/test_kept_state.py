"""State kept between runs: the merchant cache, the promotions table and dated extracts."""

import os

import pytest
from pyspark.sql import functions as F

from dealloom.plans import feed_reports as FR
from dealloom.sources.sinks import read_dated_csv, write_dated_csv
from dealloom.sources.versions import latest_path, read_latest, write_next


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def rows(df):
    return sorted(map(repr, df.collect()))


def test_unfinished_versions_are_passed_over(spark, tmp_path):
    folder = str(tmp_path / "table")
    assert read_latest(spark, folder) is None
    write_next(spark.range(1), folder)
    (tmp_path / "table" / "v2").mkdir()
    assert latest_path(spark, folder).endswith("/v1")
    assert write_next(spark.range(3), folder).count() == 3
    assert latest_path(spark, folder).endswith("/v3") and read_latest(spark, folder).count() == 3


def test_second_cache_update_adds_nothing(spark, small, tmp_path):
    state = str(tmp_path / "cache")
    first = FR.merchant_cache_update(spark, small, state=state)
    assert first.where("is_new").count() > 0
    second = FR.merchant_cache_update(spark, small, cached_at="2021-04-02 00:00:00", state=state)
    assert second.where("is_new").count() == 0
    assert rows(first.drop("is_new")) == rows(second.drop("is_new"))


def test_promotions_merge_into_the_kept_table(spark, small, tmp_path):
    state = str(tmp_path / "promotions")
    first = rows(FR.promotion_upsert(spark, small, state=state))
    assert first == rows(FR.promotion_upsert(spark, small))
    assert first == rows(FR.promotion_upsert(spark, small, state=state))
    assert latest_path(spark, state).endswith("/v3")


def test_late_records_never_replace_newer_ones(spark, small, tmp_path):
    state, late = str(tmp_path / "promotions"), str(tmp_path / "late")
    before = FR.promotion_upsert(spark, small, state=state).select("bank", "promo_id", "terms", "landed_at")
    records = spark.read.parquet(f"{small}/feed_records.parquet")
    records.withColumns({"landed_at": F.lit("2001-01-01").cast("timestamp_ntz"), "terms": F.lit("old")}) \
        .write.parquet(f"{late}/feed_records.parquet")
    after = FR.promotion_upsert(spark, late, state=state)
    assert rows(after.select("bank", "promo_id", "terms", "landed_at")) == rows(before)
    assert after.where("first_landed_at < '2002-01-01'").count() == after.count()


def test_rerun_of_a_day_replaces_its_extract_for_readers(spark, tmp_path):
    root = str(tmp_path / "extracts")
    for n in (3, 2):
        day = spark.range(n)
        write_dated_csv(day, root, "2021-04-01", "feed")
        assert read_dated_csv(spark, root, "2021-04-01", "feed", day.schema).count() == n
    with pytest.raises(FileNotFoundError):
        read_dated_csv(spark, root, "2021-04-02", "feed", day.schema)
