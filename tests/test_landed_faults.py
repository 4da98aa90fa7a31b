"""Faults in landed data: odd line ends, text after JSON, nested and unclosed markup, repeated keys."""

import shutil
import os

import pytest

from dealloom.functions.html_parse import offer_cards, text_blocks
from dealloom.operators import geo as G
from dealloom.plans import feed_reports as FR
from dealloom.plans import page_jobs as PJ
from dealloom.session import checkpoint_root
from dealloom.sources import search as S


def test_text_after_a_json_body_makes_the_page_fail(spark):
    good = '{"results":[{"name":"A"}],"status":"OK"}'
    rows = spark.createDataFrame([("m", 0, good), ("m", 1, good + " x"), ("m", 2, good + "," + good), ("m", 3, None)],
                                 "merchant_name string, page_no int, body string")
    assert [r.page_no for r in S.candidates(rows).collect()] == [0]
    parsed = S.parsed(rows)
    assert sorted(r.page_no for r in parsed.where(S.failed_page(parsed)).collect()) == [1, 2, 3]


def test_nested_lists_stay_in_their_item():
    html = '<div class="cmp-text"><ul><li>Valid <ul><li>a</li></ul> until X</li><li>b</ul></div>'
    assert text_blocks(html)[1] == ["Valid a until X"]


def test_cards_in_an_open_paragraph_keep_their_texts():
    html = '<p>Offers <a class="tingle ajax" data-url="/1"><h3>M</h3><p>Zone</p><p>Deal</p></a>'
    assert [(c["merchant"], c["zone"], c["promotion"]) for c in offer_cards(html)] == [("M", "Zone", "Deal")]


def test_deeply_nested_pages_are_walked():
    assert offer_cards("<div>" * 10_000 + '<a class="tingle ajax"><h3>M</h3></a>')[0]["merchant"] == "M"


def test_a_repeated_sector_stops_every_lookup(spark, data_dir, tmp_path):
    root = str(tmp_path / "tables")
    shutil.copytree(os.path.join(data_dir, "sf0.001"), root, copy_function=shutil.copyfile)
    FR.cache_store_rows(spark, root).count()
    regions = spark.read.parquet(os.path.join(data_dir, "sf0.001", "regions.parquet")).toPandas()
    regions.iloc[[*range(len(regions)), 0]].to_parquet(os.path.join(root, "regions.parquet"))
    for job in (FR.dimension_checks, FR.postal_region, FR.cache_store_rows):
        with pytest.raises(ValueError):
            job(spark, root)
    venues = spark.read.parquet(os.path.join(data_dir, "sf0.001", "venues.parquet")).toPandas()
    venues.iloc[[*range(len(venues)), 0]].to_parquet(os.path.join(root, "venues.parquet"))
    with pytest.raises(ValueError):
        PJ.venue_join(spark, root)


def test_far_points_get_the_nearest_code(spark):
    codes = spark.createDataFrame([("018956", 1.30, 103.80), ("49999", 1.40, 103.95)],
                                  "postal_code string, latitude double, longitude double")
    points = spark.createDataFrame([(1, 1.345, 103.80), (2, 2.9, 104.9), (3, 48.1, 11.6), (4, None, 1.0)],
                                   "id int, latitude double, longitude double")
    got = {r.id: r.geocoded_code for r in G.nearest_postal_code(points, codes).collect()}
    assert got == {1: "018956", 2: "049999", 3: "018956", 4: None}
    near = {r.id: r.geocoded_code for r in G.nearest_postal_code(points, codes, max_distance_m=6_000.0).collect()}
    assert near == {1: "018956", 2: None, 3: None, 4: None}


def test_places_are_ranked_by_the_rarest_shared_token(spark):
    at = G.SEARCH_CENTRE
    places = spark.createDataFrame([(1, "Blue Cafe", "v", [], *at), (2, "Red Cafe", "v", [], *at), (3, "Green Tea House Orchard", "v", [], *at)],
                                   "place_id long, name string, vicinity string, types array<string>, latitude double, longitude double")
    merchants = spark.createDataFrame([("Blue Cafe Orchard",), ("Green Tea",)], "merchant string")
    found = [("Blue Cafe Orchard", 1, 1), ("Blue Cafe Orchard", 2, 3), ("Blue Cafe Orchard", 3, 2), ("Green Tea", 1, 3)]
    for most in (60, 2):
        got = G.nearby_places(merchants, places, most=most).collect()
        assert sorted((r.merchant, r.candidate_no, r.place_id) for r in got) == [f for f in found if f[1] <= most]


def test_a_cluster_needs_a_shared_checkpoint_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()

        class conf:
            @staticmethod
            def get(key, default=None):
                return default

    with pytest.raises(ValueError):
        checkpoint_root(Session())
