"""Completion of standard deals: the three routes, stores, cards and ids."""

from dealloom.plans.completion import complete


def test_routes_stores_cards_and_ids(spark):
    deals = spark.createDataFrame([
        ("d1", True, "Web", "anywhere", None, None, None, None, "dbs_visa"),
        ("d2", False, "Air", "Terminal 1", 1.36, 103.99, None, 1, "dbs_visa"),
        ("d3", False, "Blue", "3 Elm Rd", None, None, None, None, "dbs_amex"),
        ("d4", False, "Gone", "4 Elm Rd", None, None, None, None, "dbs_amex"),
    ], "deal_key string, is_online boolean, merchant_name string, address string, latitude double, "
       "longitude double, postal_code string, flag int, card_name string")
    stores = spark.createDataFrame([
        ("Blue", 7, 1, "Blue", "1 Elm Rd", 1.3, 103.8, 1.0, 0, "819642"),
        ("Blue", 7, 2, "Blue II", "Far Away", 1.3, 103.8, 0.7, 1, None),
        ("Blue", 7, 3, "Red", "3 Elm Rd", 1.3, 103.8, 0.1, 2, "819642"),
    ], "merchant_name string, merchant_id long, store_id int, google_name string, google_address string, "
       "latitude double, longitude double, corr_name double, flag int, postal_code string")
    gazetteer = spark.createDataFrame([("819643", 1.3601, 103.9901)], "postal_code string, latitude double, longitude double")
    regions = spark.createDataFrame([(81, 17, "Changi", "Changi", "East")],
                                    "postal_sector int, postal_district int, postal_district_name string, "
                                    "general_location string, suggested_area string")
    cards = spark.createDataFrame([("credit", "DBS", "Gold", "dbs_visa"), ("credit", "DBS", "Gold", "dbs_visa"),
                                   ("debit", "DBS", "Plain", "dbs_visa")],
                                  "card_type string, issuer string, card_name string, deal_handler string")

    rows = complete(deals, stores, gazetteer, regions, cards, run_ts="2021-04-01 00:00:00").collect()
    got = sorted((int(r.deal_id.rsplit("_", 1)[1]), r.deal_key, r.route, r.store_id, r.card_name, r.postal_code,
                  r.suggested_area, r.true_address, r.flag) for r in rows)
    assert got == [
        (0, "d1", "online", None, "Gold", None, "Online", True, 0),
        (1, "d1", "online", None, "Plain", None, "Online", True, 0),
        (2, "d2", "located", None, "Gold", "819643", "East", True, 1),
        (3, "d2", "located", None, "Plain", "819643", "East", True, 1),
        (4, "d3", "lookup", 1, None, "819642", "East", True, 0),
        (5, "d3", "lookup", 2, None, None, None, False, 1),
        (6, "d4", "lookup", None, None, None, None, False, 2),
    ]
    assert {r.deal_id.rsplit("_", 1)[0] for r in rows} == {"sg_dbs_1617235200"}
