"""Hand-computed cases for the sales table and the repair of customer cities."""

from __future__ import annotations

from marketlens.operators.prepare import repair_customer_cities
from marketlens.plans.sales_table import build_sales_table, sales
from marketlens.sources.tables import current_version
from tests.tables import item, order, review, seller, tables


def test_sales_keep_every_item_once_and_split_by_month(spark, tmp_path):
    rows = {
        "items": [item(1), item(1, "p2", item_no=2), item(2, seller_id="gone"), item(9)],
        "orders": [order(1, "2023-01-05 00:00:00", arrived="2023-01-09 00:00:00", due="2023-01-08 00:00:00"),
                   order(2, "2023-02-01 00:00:00")],
        "customers": [{"customer_trx_id": 1001, "subscriber_id": 7, "customer_country": "A"},
                      {"customer_trx_id": 1001, "subscriber_id": 7, "customer_country": "B"},
                      {"customer_trx_id": None, "subscriber_id": 8, "customer_country": "A"}],
        "reviews": [review(1, 1, 5), review(2, 1, 2)],
        "products": [{"product_id": "p1", "product_category_name": "toys"}],
        "sellers": [seller("s1")],
    }
    expected = [(1, 1, True, "toys", "C1", 7, None, 3.5), (1, 2, True, None, "C1", 7, None, 3.5),
                (2, 1, None, "toys", None, None, None, None), (9, 1, None, "toys", "C1", None, None, None)]
    columns = ["order_id", "order_item_id", "late", "product_category_name", "seller_country", "subscriber_id",
               "customer_country", "mean_review_score"]
    repeated = {name: part * (2 if name in ("items", "customers", "reviews") else 1) for name, part in rows.items()}
    for given in (rows, repeated):  # the second run takes the place of the first
        stored = build_sales_table(tables(spark, **given), str(tmp_path))
        assert sorted(map(tuple, stored.select(*columns).collect())) == expected
    january = spark.read.parquet(f"{current_version(spark, str(tmp_path))}/sales").where("purchase_month = '2023-01-01'")
    assert january.count() == 2 and len(january.inputFiles()) >= 1
    assert stored.schema.simpleString() == sales(tables(spark)).schema.simpleString()


def test_cities_take_the_only_listed_spelling(spark):
    places = [("1", "Köln"), ("1", "Köln"), ("1", "BONN"), ("1", "Bonn"), ("2", " Ulm"), (None, "Trier"), ("3", None)]
    cities = {("1", " KÖLN \n"): "Köln", ("1", "bonn"): "bonn", ("1", "Bonn"): "Bonn", ("2", "ulm"): " Ulm",
              ("2", "Köln "): "Köln ", ("1", "Koln"): "Koln", ("3", "trier"): "trier"}
    t = tables(spark, geolocations=[{"geo_postal_code": code, "geolocation_city": city} for code, city in places],
               customers=[{"subscriber_id": i, "customer_postal_code": code, "customer_city": city}
                          for i, (code, city) in enumerate(cities)] * 2)
    once = repair_customer_cities(t.customers, t.geolocations)
    found = sorted((r.subscriber_id, r.customer_city) for r in once.collect())
    assert found == sorted([*enumerate(cities.values())] * 2)
    again = repair_customer_cities(once, t.geolocations)
    assert sorted((r.subscriber_id, r.customer_city) for r in again.collect()) == found
