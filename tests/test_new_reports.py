"""Hand-computed cases for baskets, comment words, loyalty scores, lanes, rating trends, retention, conflicts and payments."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.operators.ranking import score_by_share
from marketlens.plans import customers, delivery, orders, products, reviews, sellers
from marketlens.sources.tables import Tables
from tests.conftest import data_dir
from tests.tables import item, order, review, seller, tables, ts


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def buyer(trx: int | None, subscriber: int, country: str = "C1", code: str = "1", city: str = "A") -> dict:
    return {"customer_trx_id": trx, "subscriber_id": subscriber, "customer_country": country, "customer_postal_code": code,
            "customer_city": city, "customer_country_code": "X"}


def test_products_bought_together(spark):
    t = tables(spark, items=[item(1, "a"), item(1, "b"), item(1, "b", item_no=2), item(2, "b"), item(2, "a"), item(2, "c"), item(3, "a"),
                             item(4, "B")])
    expected = [("a", "b", 2, 2 * 4 / (3 * 2)), ("a", "c", 1, 4 / 3), ("b", "c", 1, 4 / 2)]
    assert rows(products.products_bought_together(t)) == expected
    assert rows(products.products_bought_together(t.with_frames(items=t.items.union(t.items)))) == expected


def test_large_orders_lose_no_pair_when_cut_into_blocks(spark):
    t = tables(spark, items=[item(1, f"p{i:02}", item_no=i) for i in range(40)] + [item(2, "p00"), item(2, "p39")])
    found = {(a, b): n for a, b, n, _ in rows(products.products_bought_together(t, block=7))}
    assert found == {(f"p{i:02}", f"p{j:02}"): 1 + ((i, j) == (0, 39)) for i in range(40) for j in range(i + 1, 40)}


def test_words_of_comments(spark):
    comments = ["Don't  don’t\nÉcole école x2y", "DON'T", None, "", "12 \U0001F600 ́", "ab́c ñandú"]
    t = tables(spark, reviews=[review(i, i, 1 + 4 * (i == 1), text) for i, text in enumerate(comments)])
    assert rows(reviews.review_word_scores(t)) == sorted([
        ("don", 2, 1, 3.0), ("t", 2, 1, 3.0), ("école", 1, 1, 1.0), ("école", 1, 1, 1.0), ("x", 1, 1, 1.0), ("y", 1, 1, 1.0),
        ("ab́c", 1, 1, 1.0), ("ñandú", 1, 1, 1.0)])


@pytest.mark.parametrize("partitions", [1, 7])
def test_scores_by_share_don_t_depend_on_partitions(spark, partitions):
    values = [0, 0, 0, 1, 2, 2, 3, 5, 5, 5, 8, 13]
    found = score_by_share(spark.createDataFrame([(v,) for v in values], "v bigint").repartition(partitions), {"v": "score"})
    assert rows(found) == [(v, 1 + 5 * sum(w < v for w in values) // len(values)) for v in values]
    alike = score_by_share(spark.createDataFrame([(7,)] * 3, "v bigint"), {"v": "score"})
    assert rows(alike) == [(7, 1)] * 3


def test_rfm_scores_without_payments(spark):
    t = tables(spark, orders=[order(i, f"2023-0{i}-01 00:00:00") for i in range(1, 6)], customers=[buyer(1000 + i, i) for i in range(1, 6)])
    assert rows(customers.customer_rfm_scores(t)) == [(i, i, 1, 1) for i in range(1, 6)]


def test_retention_counts_calendar_months(spark):
    t = tables(spark, orders=[order(1, "2023-01-31 23:00:00"), order(2, "2023-02-01 00:00:00"), order(3, "2024-01-05 00:00:00"),
                              order(4, "2023-01-01 00:00:00"), order(5, "2023-02-02 00:00:00")],
               customers=[buyer(1001, 1), buyer(1002, 1), buyer(1003, 1), buyer(1004, 2), buyer(1005, 3), buyer(1005, 3), buyer(None, 4)])
    january, february = date(2023, 1, 1), date(2023, 2, 1)
    assert rows(customers.customer_retention(t)) == [(january, 0, 2, 100.0), (january, 1, 1, 50.0), (january, 12, 1, 50.0),
                                                     (february, 0, 1, 100.0)]


def test_order_conflicts(spark):
    made = [order(1, "2023-01-02 00:00:00"), order(2, "2023-01-02 00:00:00", "canceled", "2023-01-03 00:00:00"),
            order(3, "2023-01-02 00:00:00", arrived="2023-01-01 00:00:00"), order(4, "2023-01-02 00:00:00", arrived="2023-01-02 00:00:00"),
            {**order(5, "2023-01-02 00:00:00", "shipped"), "order_approved_at": ts("2023-01-05 00:00:00"),
             "order_delivered_carrier_date": ts("2023-01-04 00:00:00")},
            {**order(6, "2023-01-02 00:00:00", "Delivered", "2023-01-04 00:00:00"), "order_approved_at": ts("2023-01-05 00:00:00")}]
    assert rows(orders.order_conflicts(tables(spark, orders=made))) == [
        (1, "delivered without arrival", "delivered"), (2, "arrival without delivery", "canceled"), (3, "steps out of order", "delivered"),
        (5, "steps out of order", "shipped"), (6, "arrival without delivery", "Delivered"), (6, "steps out of order", "Delivered")]


def test_copies_change_no_payment_mismatch(spark):
    def pay(order_id, number, value):
        return {"order_id": order_id, "payment_sequential": number, "payment_type": "wallet", "payment_value": Decimal(value)}

    t = tables(spark, orders=[order(i, "2023-01-01 00:00:00") for i in range(1, 6)],
               items=[item(1), item(1, item_no=2), item(2), item(4), item(9)],
               payments=[pay(1, 1, "20.00"), pay(1, 2, "1.99"), pay(2, 1, "11.00"), pay(3, 1, "5.00"), pay(9, 1, "3.00")])
    money = [tuple(map(Decimal, x)) for x in (("22.00", "21.99", "-0.01"), ("0.00", "5.00", "5.00"), ("11.00", "0.00", "-11.00"))]
    expected = [(order_id, "delivered", *amounts) for order_id, amounts in zip((1, 3, 4), money)]
    assert rows(orders.payment_mismatches(t)) == expected
    twice = t.with_frames(items=t.items.union(t.items), payments=t.payments.union(t.payments))
    assert rows(orders.payment_mismatches(twice)) == expected


def test_lanes_skip_unknown_places_in_the_distance_alone(spark):
    places = [{"geo_postal_code": code, "geolocation_city": "A", "geo_lat": lat, "geo_lon": lon} for code, lat, lon in
              [("1", "0", "0,5"), ("1", "0", "-0,5"), ("2", "0", "90"), ("3", None, "4")]]
    shop = {**seller("s1"), "seller_postal_code": "1", "seller_city": "A"}
    t = tables(spark, geolocations=places, sellers=[shop], items=[item(1), item(1, item_no=2, freight="4.00"), item(2), item(3)],
               orders=[order(1, "2023-01-01 00:00:00", arrived="2023-01-01 00:01:00", due="2023-01-01 00:00:30"),
                       order(2, "2023-01-01 00:00:00"), order(3, "2023-01-01 00:00:00")],
               customers=[buyer(1001, 1, code="2"), buyer(1002, 2, code="3"), buyer(1003, 3, "C2", "9")])
    near, far = sorted(delivery.delivery_lanes(t).collect())
    assert tuple(near)[:6] == ("C1", "C1", 3, 2.0, 60.0, 100.0) and math.isclose(near.mean_distance_km, 6371 * math.pi / 2)
    assert tuple(far) == ("C1", "C2", 1, 1.0, None, None, None)


def test_last_months_of_the_rating_trend_agree_with_the_ban_list(spark):
    t = Tables(spark, data_dir("sf0.01"))
    trend = reviews.seller_rating_trend(t, "3.9").groupBy("seller_id").agg(F.max_by(F.struct("running_score", "below_threshold"), "month").alias("last"))
    below = rows(trend.where("last.below_threshold").select("seller_id", "last.running_score"))
    assert below == rows(reviews.sellers_below_rating(t, "3.9")) != []


def test_orders_of_several_sellers_with_one_name_count_once(spark):
    t = tables(spark, sellers=[seller("s1", "N"), seller("s2", "N"), seller("s3", "M")],
               items=[item(1), item(1, seller_id="s2"), item(1, seller_id="s3"), item(2, seller_id="s2"), item(3, seller_id="s1"), item(3)])
    assert [tuple(r) for r in sellers.top_sellers_by_orders(t).collect()] == [("N", 3), ("M", 1)]
