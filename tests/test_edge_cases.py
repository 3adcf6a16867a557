"""Hand-built cases for behaviour the generated tables cannot show."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.operators import integrity, prepare
from marketlens.plans import customers, delivery, orders, payments, products, quality, reviews, sellers
from tests.tables import d, frame, item, money, order, review, seller, tables, ts


def test_decimal_commas_become_numbers(spark):
    geo = frame(spark, "geolocations", [
        {"geo_postal_code": "1", "geo_lat": "52,52", "geo_lon": "-3.7"},
        {"geo_postal_code": "2", "geo_lat": None, "geo_lon": "13,4050"},
    ])
    got = prepare.clean_geolocations(geo).orderBy("geo_postal_code").collect()
    assert got[0]["geo_lat"] == Decimal("52.52") and got[0]["geo_lon"] == Decimal("-3.7")
    assert got[1]["geo_lat"] is None and got[1]["geo_lon"] == Decimal("13.405")


def test_malformed_coordinate_fails_the_job(spark):
    geo = frame(spark, "geolocations", [{"geo_postal_code": "1", "geo_lat": "1,2,3", "geo_lon": "0"}])
    with pytest.raises(Exception):
        prepare.clean_geolocations(geo).collect()


def test_only_all_empty_location_rows_are_dropped(spark):
    geo = frame(spark, "geolocations", [{}, {"geo_country": "X"}, {"geolocation_city": ""}, {}])
    got = prepare.clean_geolocations(geo).collect()
    assert sorted([(r["geo_country"], r["geolocation_city"]) for r in got], key=repr) == [("X", None), (None, "")]


def test_survivor_is_earliest_date_then_smallest_transaction(spark):
    rows = [(None, "2023-01-01"), (1, None), (3, "2023-02-01"), (2, "2023-02-01"), (2, "2023-02-01")]
    cust = frame(spark, "customers", [
        {"customer_trx_id": trx, "subscriber_id": 7, "subscribe_date": d(day) if day else None,
         "customer_city": "A", "customer_postal_code": "1", "customer_country": "C", "customer_country_code": "C"}
        for trx, day in rows])
    got = prepare.dedupe_customers(cust).collect()
    assert [(r["subscriber_id"], r["customer_trx_id"]) for r in got] == [(7, 2)]
    again = prepare.dedupe_customers(prepare.dedupe_customers(cust)).collect()
    assert again == got


def test_null_keys_in_duplicate_unique_and_primary_checks(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",)], "k string")
    dup = integrity.duplicate_keys(df, ["k"]).collect()
    assert [(r["k"], r["count"]) for r in dup] == [(None, 2)]
    assert integrity.check_unique(df, ["k"]).count() == 0
    assert [(r["k"], r["rows"]) for r in integrity.check_primary_key(df, ["k"]).collect()] == [(None, 2)]


def test_composite_foreign_key_exempts_null_parts(spark):
    parent = spark.createDataFrame([(1, "A"), (2, "B")], "a int, b string")
    child = spark.createDataFrame([(1, "B"), (9, None), (1, "A")], "a int, b string")
    got = integrity.check_foreign_key(child, ["a", "b"], parent, ["a", "b"]).collect()
    assert [(r["a"], r["b"], r["rows"]) for r in got] == [(1, "B", 1)]


def test_sellers_sharing_a_name_count_an_order_once(spark):
    t = tables(spark, sellers=[seller("s1", "Same"), seller("s2", "Same")],
               items=[item(1, seller_id="s1"), item(1, seller_id="s2")])
    got = sellers.top_sellers_by_orders(t).collect()
    assert [(r["seller_name"], r["number_orders"]) for r in got] == [("Same", 1)]


def test_reviews_weigh_once_per_item(spark):
    t = tables(spark, sellers=[seller("s1")],
               items=[item(1, item_no=1), item(1, item_no=2), item(1, item_no=3), item(2)],
               reviews=[review(10, 1, 1), review(20, 2, 5)])
    stars = reviews.one_star_reviews_by_seller(t).collect()
    assert [(r["seller_id"], r["total_one_star_reviews"]) for r in stars] == [("s1", 3)]
    assert reviews.seller_ratings(t).collect()[0]["avg_rating"] == 2.0


def test_seller_without_arrival_sorts_first_with_null_delay(spark):
    t = tables(spark, sellers=[seller("s1"), seller("s2")],
               orders=[order(1, "2023-01-01 10:00:00", arrived=None),
                       order(2, "2023-01-01 10:00:00", arrived="2023-01-05 00:00:00", due="2023-01-04 00:00:00")],
               items=[item(1, seller_id="s1"), item(2, seller_id="s2")])
    got = delivery.seller_mean_delay(t).collect()
    assert [(r["seller_id"], r["avg_delay"]) for r in got] == [("s1", None), ("s2", 86400.0)]


def test_arrival_exactly_at_the_estimate_is_on_time(spark):
    due = "2023-01-10 00:00:00"
    t = tables(spark, orders=[order(1, "2023-01-01 00:00:00", arrived="2023-01-10 00:00:00", due=due),
                              order(2, "2023-01-01 00:00:00", arrived="2023-01-10 00:00:01", due=due),
                              order(3, "2023-01-01 00:00:00", arrived=None, due=due)])
    assert delivery.late_delivery_rate(t).collect()[0][0] == Decimal("50.00")


def test_empty_input(spark):
    t = tables(spark)
    assert orders.order_count(t).collect()[0][0] == 0
    assert payments.total_revenue(t).collect()[0][0] is None
    assert delivery.late_delivery_rate(t).collect()[0][0] is None
    assert customers.customer_count(t).collect()[0][0] == 0
    assert orders.mean_order_size(t).collect()[0][0] is None


def test_unreviewed_kept_transaction_is_listed(spark):
    base = {"subscriber_id": 5, "customer_city": "A", "customer_postal_code": "1", "customer_country": "C",
            "customer_country_code": "C"}
    t = tables(spark,
               customers=[dict(base, customer_trx_id=1001, subscribe_date=d("2023-01-01")),
                          dict(base, customer_trx_id=1002, subscribe_date=d("2023-03-01"))],
               orders=[order(1, "2023-01-02 00:00:00"), order(2, "2023-03-02 00:00:00")],
               reviews=[review(1, 2, 5)])
    assert [r["subscriber_id"] for r in customers.customers_without_review(t).collect()] == [5]


def test_split_payment_lowers_the_mean(spark):
    t = tables(spark, orders=[order(1, "2023-05-01 00:00:00"), order(2, "2023-05-02 00:00:00")],
               payments=[{"order_id": 1, "payment_sequential": 1, "payment_type": "v", "payment_installments": 1,
                          "payment_value": money("60.00")},
                         {"order_id": 1, "payment_sequential": 2, "payment_type": "v", "payment_installments": 1,
                          "payment_value": money("40.00")},
                         {"order_id": 2, "payment_sequential": 1, "payment_type": "c", "payment_installments": 1,
                          "payment_value": money("200.00")}])
    assert payments.mean_payment_by_month(t).collect()[0]["average_order_value"] == 100.0


@pytest.mark.parametrize("late_items,all_items,listed", [(997, 5000, True), (399, 2000, False)])
def test_rounded_threshold(spark, late_items, all_items, listed):
    # Mean over (review, item) pairs is 2 + late_items / all_items: 2.1994 rounds to 2.199, 2.1995 to 2.200.
    items = (spark.range(all_items)
             .select(F.when(F.col("id") < late_items, F.lit(2)).otherwise(F.lit(1)).cast("bigint").alias("order_id"),
                     F.col("id").cast("int").alias("order_item_id"), F.lit("p").alias("product_id"),
                     F.lit("s1").alias("seller_id"), F.lit(None).cast("timestamp_ntz").alias("shipping_limit_date"),
                     F.lit(Decimal("1.00")).cast("decimal(12,2)").alias("price"),
                     F.lit(Decimal("0.00")).cast("decimal(12,2)").alias("freight_value")))
    t = tables(spark, sellers=[seller("s1")], reviews=[review(1, 1, 2), review(2, 2, 3)]).with_frames(items=items)
    got = reviews.sellers_below_rating(t).collect()
    assert bool(got) == listed
    if listed:
        assert got[0]["avg_score"] == Decimal("2.199")


def test_repeated_margin_counts_once_in_the_mean_only(spark):
    t = tables(spark, products=[{"product_id": "p1", "product_category_name": "cat"}],
               items=[item(1, price="11.00", freight="1.00"), item(2, price="11.00", freight="1.00"),
                      item(3, price="41.00", freight="1.00")])
    assert products.top_categories_by_mean_margin(t).collect()[0]["avg_margin"] == Decimal("25.00")
    assert products.top_categories_by_profit(t).collect()[0]["profit"] == Decimal("60.00")


def test_growth_and_running_totals_across_a_year_boundary(spark):
    rows = ([order(i, "2023-01-15 00:00:00") for i in range(10)]
            + [order(100 + i, "2023-02-15 00:00:00") for i in range(20)]
            + [order(200 + i, "2024-01-15 00:00:00") for i in range(30)])
    t = tables(spark, orders=rows)
    a = orders.order_growth_by_month(t).collect()
    assert [(r["growth_rate"], r["cum_sum"]) for r in a] == [(None, 10), (Decimal("100.00"), 30),
                                                            (Decimal("50.00"), 60)]
    b = orders.order_growth_by_year_month(t).collect()
    assert [(r["growth_rate"], r["cum_sum"]) for r in b] == [(None, 40), (Decimal("100.00"), 60),
                                                            (Decimal("50.00"), 40)]


def test_rank_ties_share_a_rank_and_leave_gaps(spark):
    t = tables(spark, products=[{"product_id": p, "product_category_name": "c"} for p in ("a", "b", "c")],
               items=[item(1, "a", price="9.00"), item(2, "b", price="9.00"), item(3, "c", price="5.00")])
    got = products.product_revenue_rank(t).collect()
    assert [(r["product_id"], r["revenue_rank"]) for r in got] == [("a", 1), ("b", 1), ("c", 3)]


def test_only_commented_reviews_before_purchase(spark):
    t = tables(spark, orders=[order(1, "2023-05-10 12:00:00", arrived="2023-05-20 00:00:00")],
               reviews=[review(1, 1, 4, "early", "2023-05-09 00:00:00"),
                        review(2, 1, 4, None, "2023-05-09 00:00:00"),
                        review(3, 1, 4, "later", "2023-05-15 00:00:00")])
    got = quality.reviews_before_purchase(t).collect()
    assert [(r["order_id"], r["review_comment_message_en"]) for r in got] == [(1, "early")]


def test_half_cent_rounds_away_from_zero(spark):
    t = tables(spark, products=[{"product_id": p, "product_category_name": "c"} for p in ("a", "b")],
               items=[item(1, "a", price="1.00"), item(2, "b", price="1.01")])
    got = products.top_categories_by_revenue_per_product(t).collect()
    assert got[0]["avg_revenue_per_product"] == Decimal("1.01")


def test_growth_from_a_zero_month_is_null(spark):
    t = tables(spark, orders=[order(1, "2023-01-05 00:00:00"), order(2, "2023-02-05 00:00:00"),
                              order(3, "2023-03-05 00:00:00")],
               items=[item(1, price="0.00"), item(2, price="50.00"), item(3, price="75.00")])
    got = sellers.seller_revenue_growth(t).collect()
    assert [r["revenue_growth_rate"] for r in got] == [None, None, Decimal("50.00")]


def test_money_text_format(spark):
    t = tables(spark, products=[{"product_id": "a", "product_category_name": "c"}],
               items=[item(1, "a", price="1234.50"), item(2, "a", price="-0.00")])
    assert products.top_categories_by_revenue(t).collect()[0]["revenue"] == "1,234.50"


def test_review_timestamps_keep_time_of_day(spark):
    t = tables(spark, products=[{"product_id": "p1", "product_category_name": "c"}],
               orders=[order(1, "2023-01-01 23:00:00", arrived="2023-01-02 01:00:00")], items=[item(1)])
    assert delivery.delivery_time_by_category(t).collect()[0]["average_delivery_time"] == 7200.0
    assert ts("2023-01-01 00:00:00").year == 2023


def test_scorecard_counts_items_of_unknown_orders_in_sales_only(spark):
    from marketlens.plans import scorecards

    t = tables(spark, sellers=[seller("s1"), seller("s2")],
               orders=[order(1, "2023-01-01 00:00:00", arrived="2023-01-05 00:00:00", due="2023-01-04 00:00:00")],
               items=[item(1, seller_id="s1", price="10.00"), item(9, seller_id="s1", price="5.00")],
               reviews=[review(1, 1, 4), review(2, 9, 1)])
    rows = {r["seller_id"]: r for r in scorecards.seller_scorecard(t).collect()}
    s1, s2 = rows["s1"], rows["s2"]
    assert (s1["items_sold"], s1["orders"], s1["revenue"]) == (2, 2, Decimal("15.00"))
    assert (s1["avg_rating"], s1["one_star_reviews"], s1["percent_late"]) == (4.0, 0, 100.0)
    assert (s2["items_sold"], s2["orders"], s2["revenue"], s2["avg_rating"], s2["one_star_reviews"],
            s2["percent_late"]) == (0, 0, Decimal("0.00"), None, 0, None)


def test_replacing_a_raw_table_rebuilds_derived_tables(spark):
    t = tables(spark, products=[{"product_id": "a", "product_category_name": "c"}], items=[item(1, "a")])
    assert products.units_by_category(t).collect()[0]["total_sold"] == 1
    more = t.with_frames(items=frame(spark, "items", [item(1, "a"), item(2, "a")]))
    assert products.units_by_category(more).collect()[0]["total_sold"] == 2


def test_operational_reports_on_small_cases(spark):
    from marketlens.plans import operations

    handed = dict(order(1, "2023-01-01 00:00:00"), order_approved_at=ts("2023-01-01 01:00:00"),
                  order_delivered_carrier_date=ts("2023-01-02 01:00:00"))
    pending = dict(order(2, "2023-01-01 00:00:00"), order_approved_at=ts("2023-01-01 01:00:00"))
    limit_passed = dict(item(1, seller_id="s1"), shipping_limit_date=ts("2023-01-02 00:00:00"))
    t = tables(spark, sellers=[seller("s1")], orders=[handed, pending],
               items=[limit_passed, dict(item(1, seller_id="s1", item_no=2), shipping_limit_date=ts("2023-01-03 00:00:00")),
                      item(2, seller_id="s1")])
    row = operations.seller_handling_time(t).collect()[0]
    assert (row["handled_items"], row["avg_handling_time"], row["percent_shipped_late"]) == (2, 86400.0, 50.0)

    pay = [{"order_id": 1, "payment_sequential": 1, "payment_type": "card", "payment_installments": 1,
            "payment_value": money("60.00")},
           {"order_id": 1, "payment_sequential": 2, "payment_type": "voucher", "payment_installments": 1,
            "payment_value": money("40.00")}]
    mix = operations.payment_mix_by_month(tables(spark, orders=[order(1, "2023-01-01 00:00:00")], payments=pay))
    assert [(r["payment_type"], r["share_of_revenue"]) for r in mix.collect()] == [("card", Decimal("60.00")),
                                                                                   ("voucher", Decimal("40.00"))]

    base = {"customer_city": "A", "customer_postal_code": "1", "customer_country": "C", "customer_country_code": "C"}
    buyers = tables(spark,
                    orders=[order(1, "2023-01-05 00:00:00"), order(2, "2023-03-05 00:00:00"),
                            order(3, "2023-01-20 00:00:00")],
                    customers=[dict(base, customer_trx_id=1001, subscriber_id=7),
                               dict(base, customer_trx_id=1002, subscriber_id=7),
                               dict(base, customer_trx_id=1003, subscriber_id=8)])
    cohort = operations.repeat_purchase_rate_by_cohort(buyers).collect()
    assert [(r["cohort_month"], r["subscribers"], r["repeat_subscribers"], r["repeat_rate"]) for r in cohort] == [
        (d("2023-01-01"), 2, 1, Decimal("50.00"))]


def test_review_answer_lag_counts_review_item_pairs(spark):
    from marketlens.plans import operations

    def answered(review_id, order_id, created, answered_at):
        return dict(review(review_id, order_id, 5, created=created), review_answer_timestamp=ts(answered_at))

    unanswered = dict(review(2, 1, 3), review_answer_timestamp=None)
    t = tables(spark, sellers=[seller("s1"), seller("s2")],
               orders=[order(1, "2023-01-01 00:00:00"), order(2, "2023-01-01 00:00:00"),
                       order(3, "2023-01-01 00:00:00")],
               items=[item(1, seller_id="s1"), item(1, seller_id="s1", item_no=2), item(1, seller_id="s2", item_no=3),
                      item(1, seller_id="unlisted", item_no=4), item(3, seller_id="s1")],
               reviews=[answered(1, 1, "2023-02-01 00:00:00", "2023-02-02 00:00:00"), unanswered,
                        answered(3, 2, "2023-02-01 00:00:00", "2023-02-11 00:00:00"),
                        answered(4, 3, "2023-02-01 00:00:00", "2023-02-03 00:00:00")])
    got = [(r["seller_id"], r["answered_pairs"], r["avg_answer_lag"])
           for r in operations.review_answer_lag_by_seller(t).collect()]
    assert got == [("s1", 3, 115200.0), ("s2", 1, 86400.0)]


def test_delivery_estimate_accuracy_weighs_each_delivered_order_once(spark):
    from marketlens.plans import operations

    t = tables(spark, orders=[
        order(1, "2023-01-02 00:00:00", arrived="2023-01-10 00:00:00", due="2023-01-12 00:00:00"),
        order(2, "2023-01-03 00:00:00", arrived="2023-01-15 00:00:00", due="2023-01-14 00:00:00"),
        order(3, "2023-01-04 00:00:00"),
        order(4, "2023-01-05 00:00:00", status="shipped", arrived="2023-03-01 00:00:00", due="2023-01-06 00:00:00"),
        order(5, "2023-02-01 00:00:00", arrived="2023-02-05 00:00:00", due="2023-02-06 00:00:00")])
    got = [(r["month"], r["delivered_orders"], r["avg_estimate_margin"], r["max_lateness"], r["late_percent"])
           for r in operations.delivery_estimate_accuracy_by_month(t).collect()]
    assert got == [(d("2023-01-01"), 2, 43200.0, 86400.0, Decimal("50.00")),
                   (d("2023-02-01"), 1, 86400.0, -86400.0, Decimal("0.00"))]


def test_freight_share_by_category_with_free_goods_and_unknown_products(spark):
    from marketlens.plans import operations

    t = tables(spark,
               products=[{"product_id": "a", "product_category_name": "c1"},
                         {"product_id": "b", "product_category_name": "c2"},
                         {"product_id": "n", "product_category_name": None}],
               items=[item(1, "a", price="10.00", freight="1.00"), item(2, "a", price="30.00", freight="4.00"),
                      item(3, "b", price="0.00", freight="2.00"), item(4, "n", price="20.00", freight="5.00"),
                      item(5, "not-listed", price="99.00", freight="99.00")])
    got = [(r["product_category_name"], r["items"], r["price_total"], r["freight_total"],
            r["freight_percent_of_price"]) for r in operations.freight_ratio_by_category(t).collect()]
    assert got == [(None, 1, Decimal("20.00"), Decimal("5.00"), Decimal("25.00")),
                   ("c1", 2, Decimal("40.00"), Decimal("5.00"), Decimal("12.50")),
                   ("c2", 1, Decimal("0.00"), Decimal("2.00"), None)]


def test_cancellation_rate_counts_items_of_fallen_through_orders(spark):
    from marketlens.plans import operations

    t = tables(spark, sellers=[seller("s1"), seller("s2")],
               orders=[order(1, "2023-01-01 00:00:00"), order(2, "2023-01-01 00:00:00", status="canceled"),
                       order(3, "2023-01-01 00:00:00", status="unavailable"),
                       dict(order(4, "2023-01-01 00:00:00"), order_status=None)],
               items=[item(1, seller_id="s1"), item(2, seller_id="s1"), item(2, seller_id="s1", item_no=2),
                      item(3, seller_id="s2"), item(4, seller_id="s2"), item(9, seller_id="s2"),
                      item(2, seller_id="unlisted")])
    got = [(r["seller_id"], r["items"], r["canceled_items"], r["cancellation_percent"])
           for r in operations.cancellation_rate_by_seller(t).collect()]
    assert got == [("s1", 3, 2, Decimal("66.67")), ("s2", 2, 1, Decimal("50.00"))]


def test_review_score_by_lateness_counts_days_from_the_estimate(spark):
    from marketlens.plans.reviews import review_score_by_delivery_lateness
    from tests.tables import order, review, tables

    due = "2023-06-10 00:00:00"
    arrivals = ["2023-06-09 00:00:00", "2023-06-09 00:00:01", due, "2023-06-10 00:00:01", "2023-06-13 00:00:00",
                "2023-06-13 00:00:01", "2023-06-17 00:00:01", None]
    orders = [order(i, "2023-06-01 10:00:00", arrived=at, due=due) for i, at in enumerate(arrivals)]
    orders.append(order(8, "2023-06-01 10:00:00", status="canceled", arrived=due, due=due))
    reviews = [review(i, i, 1 + i % 5) for i in range(9)] + [review(9, 2, 5)]
    found = {tuple(r) for r in review_score_by_delivery_lateness(tables(spark, orders=orders, reviews=reviews)).collect()}
    assert found == {("early", 1, 1.0), ("on time", 3, 10 / 3), ("1-3", 2, 4.5), ("4-7", 1, 1.0), ("8+", 1, 2.0)}
