"""Operational reports: seller handling time, payment mix, repeat purchases by cohort, review answer lag, delivery
estimate accuracy, freight share by category and cancellations by seller.

They use columns the business reports leave aside (approval and carrier hand-over times, shipping limits) and
follow the same plan shapes: per-order facts joined to item rows once, sums that combine map-side, and windows only
over already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import sql_text
from marketlens.functions.exact import (
    cents,
    mean_seconds,
    micros_between,
    month_start,
    percent,
    ratio_double,
    round_ratio,
    sum_micros,
)
from marketlens.plans.products import product_sales
from marketlens.plans.sellers import known_sellers
from marketlens.sources.tables import Tables


def seller_handling_time(t: Tables) -> DataFrame:
    """Per listed seller, over items of orders handed to the carrier (any status): the number of such items, the
    mean seconds from order approval to hand-over, and the percent of items handed over strictly after the item's
    shipping limit. Slowest first."""
    carrier = F.col("order_delivered_carrier_date")
    handed = (t.orders.where(carrier.isNotNull())
              .select("order_id", carrier.alias("_handed"),
                      micros_between("order_approved_at", carrier).alias("_handling_us")))
    rows = t.items.select("order_id", "seller_id", "shipping_limit_date").join(handed, "order_id")
    per_seller = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("handled_items"),
        F.sum(F.col("_handling_us").cast("decimal(20,0)")).alias("_sum_us"),
        F.count("_handling_us").alias("_n"),
        F.count_if(F.col("_handed") > F.col("shipping_limit_date")).alias("_late"))
    return (known_sellers(per_seller, t)
            .select("seller_id", "handled_items", mean_seconds("_sum_us", "_n").alias("avg_handling_time"),
                    ratio_double(F.col("_late") * 100, "handled_items").alias("percent_shipped_late"))
            .orderBy(F.col("avg_handling_time").desc_nulls_first(), F.col("seller_id").asc_nulls_last()))


def payment_mix_by_month(t: Tables) -> DataFrame:
    """Per purchase month and payment type: payment rows, payment revenue and the type's percent of the month's
    revenue (to 2 places). Payments of unknown orders drop out."""
    orders = t.orders.select("order_id", month_start("order_purchase_timestamp").alias("month"))
    per_type = (t.payments.select("order_id", "payment_type", "payment_value").join(orders, "order_id")
                .groupBy("month", "payment_type")
                .agg(F.count(F.lit(1)).alias("payments"),
                     F.sum("payment_value").cast("decimal(22,2)").alias("revenue")))
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    share = round_ratio(cents("revenue") * 100, cents(month_total), 2)
    return (per_type.select("month", "payment_type", "payments", "revenue", share.alias("share_of_revenue"))
            .orderBy(F.col("month").asc_nulls_last(), F.col("payment_type").asc_nulls_last()))


def repeat_purchase_rate_by_cohort(t: Tables) -> DataFrame:
    """Per month of a subscriber's first purchase: subscribers, those with two or more (order, customer row)
    pairs, and the repeat percent to 2 places. Orders are paired with raw customer rows on ``customer_trx_id``."""
    pairs = (t.orders.select("customer_trx_id", "order_purchase_timestamp")
             .join(t.customers.select("customer_trx_id", "subscriber_id"), "customer_trx_id"))
    buyers = pairs.groupBy("subscriber_id").agg(
        month_start(F.min("order_purchase_timestamp")).alias("cohort_month"),
        F.count(F.lit(1)).alias("_orders"))
    cohorts = buyers.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count_if(F.col("_orders") >= 2).alias("repeat_subscribers"))
    return (cohorts.select("cohort_month", "subscribers", "repeat_subscribers",
                           percent("repeat_subscribers", "subscribers", 2).alias("repeat_rate"))
            .orderBy(F.col("cohort_month").asc_nulls_last()))


def review_answer_lag_by_seller(t: Tables) -> DataFrame:
    """Per listed seller, over (review, item) pairs of answered reviews: the number of such pairs and the mean
    seconds from review creation to answer. Slowest first.

    Reviews are reduced to one row per order (lag sum and count) before they meet the item rows, so the pairs are
    never materialized: an item of order ``o`` adds order ``o``'s lag sum and count to its seller."""
    lag = micros_between("review_creation_date", "review_answer_timestamp")
    per_order = (t.reviews.select("order_id", lag.alias("_lag_us"))
                 .groupBy("order_id").agg(sum_micros("_lag_us").alias("_lag_sum"), F.count("_lag_us").alias("_lag_n")))
    per_seller = (t.items.select("order_id", "seller_id").join(per_order, "order_id")
                  .groupBy("seller_id").agg(F.sum("_lag_sum").alias("_sum_us"), F.sum("_lag_n").alias("_n")))
    return (known_sellers(per_seller, t).where(F.col("_n") > 0)
            .select("seller_id", F.col("_n").cast("bigint").alias("answered_pairs"),
                    mean_seconds("_sum_us", "_n").alias("avg_answer_lag"))
            .orderBy(F.col("avg_answer_lag").desc_nulls_first(), F.col("seller_id").asc_nulls_last()))


def delivery_estimate_accuracy_by_month(t: Tables) -> DataFrame:
    """Per purchase month, over delivered orders with an arrival time: the number of orders, the mean seconds by
    which the estimate exceeded the arrival (negative when orders came late on average), the largest lateness in
    seconds (arrival minus estimate; negative when every order came early) and the percent arriving strictly after
    the estimate, to 2 places. Each order weighs once."""
    arrived, estimate = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    delivered = (t.orders.where((F.col("order_status") == "delivered") & arrived.isNotNull())
                 .select(month_start("order_purchase_timestamp").alias("month"),
                         micros_between(arrived, estimate).alias("_early_us"), (arrived > estimate).alias("_late")))
    per_month = delivered.groupBy("month").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        sum_micros("_early_us").alias("_sum_us"),
        F.count("_early_us").alias("_n"),
        F.min("_early_us").alias("_min_early_us"),
        F.count_if(F.col("_late")).alias("_late_n"))
    return (per_month.select("month", "delivered_orders",
                             mean_seconds("_sum_us", "_n").alias("avg_estimate_margin"),
                             (-F.col("_min_early_us") / 1000000.0).alias("max_lateness"),
                             percent("_late_n", "delivered_orders", 2).alias("late_percent"))
            .orderBy(F.col("month").asc_nulls_last()))


def freight_ratio_by_category(t: Tables) -> DataFrame:
    """Per category of sold products: item rows, price and freight totals, and freight as a percent of price to 2
    places. Highest share first, to show where shipping weighs most against the goods."""
    per_cat = product_sales(t).groupBy("product_category_name").agg(
        F.sum("_items").alias("items"),
        F.sum("_price_sum").cast("decimal(22,2)").alias("price_total"),
        F.sum("_freight_sum").cast("decimal(22,2)").alias("freight_total"))
    share = round_ratio(cents("freight_total") * 100, cents("price_total"), 2)
    return (per_cat.select("product_category_name", "items", "price_total", "freight_total",
                           share.alias("freight_percent_of_price"))
            .orderBy(F.col("freight_percent_of_price").desc_nulls_last(),
                     F.col("product_category_name").asc_nulls_last()))


# Order statuses of orders that fell through: canceled by either side, or not fulfillable.
FALLEN_THROUGH_STATUSES = ("canceled", "unavailable")


def cancellation_rate_by_seller(t: Tables) -> DataFrame:
    """Per listed seller, over its item rows of known orders: the number of items, the items whose order fell through
    (status canceled or unavailable) and their percent of all its items, to 2 places. Highest rate first.

    Each item meets one row of its order, so the join never multiplies rows, and the per-seller counts combine
    map-side before the shuffle, so a seller holding a third of the items costs one row per map task."""
    fell = t.orders.select("order_id", F.col("order_status").isin(*FALLEN_THROUGH_STATUSES).alias("_fell"))
    per_seller = (t.items.select("order_id", "seller_id").join(fell, "order_id")
                  .groupBy("seller_id").agg(F.count(F.lit(1)).alias("items"),
                                            F.count_if(F.col("_fell")).alias("canceled_items")))
    return (known_sellers(per_seller, t)
            .select("seller_id", "items", "canceled_items",
                    percent("canceled_items", "items", 2).alias("cancellation_percent"))
            .orderBy(F.col("cancellation_percent").desc_nulls_last(), F.col("seller_id").asc_nulls_last()))


# The reports above stated in plain SQL (DuckDB dialect); the tests compare each plan with its statement.

SELLER_HANDLING_TIME_SQL = f"""
SELECT i.seller_id, count(*) AS handled_items,
       avg({sql_text.micros("o.order_approved_at", "o.order_delivered_carrier_date")}) / 1000000.0
           AS avg_handling_time,
       100.0 * count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) / count(*)
           AS percent_shipped_late
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
WHERE o.order_delivered_carrier_date IS NOT NULL
  AND i.seller_id IN (SELECT seller_id FROM sellers_list)
GROUP BY i.seller_id ORDER BY avg_handling_time DESC NULLS FIRST, i.seller_id
"""

PAYMENT_MIX_BY_MONTH_SQL = f"""
WITH mix AS (
    SELECT {sql_text.month_start("o.order_purchase_timestamp")} AS month, p.payment_type, count(*) AS payments,
           CAST(sum(p.payment_value) AS DECIMAL(22,2)) AS revenue
    FROM order_payments p JOIN shop_orders o ON p.order_id = o.order_id GROUP BY 1, 2)
SELECT month, payment_type, payments, revenue,
       {sql_text.round_ratio("100 * " + sql_text.cents("revenue"),
                             sql_text.cents("sum(revenue) OVER (PARTITION BY month)"), 2)} AS share_of_revenue
FROM mix ORDER BY month, payment_type ASC NULLS LAST
"""

REPEAT_PURCHASE_RATE_BY_COHORT_SQL = f"""
WITH buyers AS (
    SELECT c.subscriber_id, {sql_text.month_start("min(o.order_purchase_timestamp)")} AS cohort_month,
           count(*) AS n
    FROM shop_orders o JOIN customer_list c ON o.customer_trx_id = c.customer_trx_id GROUP BY c.subscriber_id)
SELECT cohort_month, count(*) AS subscribers, count(*) FILTER (WHERE n >= 2) AS repeat_subscribers,
       {sql_text.round_ratio("100 * count(*) FILTER (WHERE n >= 2)", "count(*)", 2)} AS repeat_rate
FROM buyers GROUP BY cohort_month ORDER BY cohort_month
"""

REVIEW_ANSWER_LAG_BY_SELLER_SQL = f"""
WITH lags AS (SELECT order_id,
                     {sql_text.micros("review_creation_date", "review_answer_timestamp")} AS lag FROM order_reviews)
SELECT i.seller_id, count(l.lag) AS answered_pairs, avg(l.lag) / 1000000.0 AS avg_answer_lag
FROM order_items i JOIN lags l ON i.order_id = l.order_id
WHERE i.seller_id IN (SELECT seller_id FROM sellers_list)
GROUP BY i.seller_id HAVING count(l.lag) > 0
ORDER BY avg_answer_lag DESC NULLS FIRST, i.seller_id
"""

DELIVERY_ESTIMATE_ACCURACY_BY_MONTH_SQL = f"""
SELECT {sql_text.month_start("order_purchase_timestamp")} AS month, count(*) AS delivered_orders,
       avg({sql_text.micros("order_delivered_customer_date", "order_estimated_delivery_date")}) / 1000000.0
           AS avg_estimate_margin,
       max({sql_text.micros("order_estimated_delivery_date", "order_delivered_customer_date")}) / 1000000.0
           AS max_lateness,
       {sql_text.round_ratio("100 * count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)",
                             "count(*)", 2)} AS late_percent
FROM shop_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

FREIGHT_RATIO_BY_CATEGORY_SQL = f"""
WITH per_cat AS (
    SELECT p.product_category_name, count(*) AS items, CAST(sum(i.price) AS DECIMAL(22,2)) AS price_total,
           CAST(sum(i.freight_value) AS DECIMAL(22,2)) AS freight_total
    FROM order_items i JOIN products p ON i.product_id = p.product_id GROUP BY 1)
SELECT product_category_name, items, price_total, freight_total,
       {sql_text.round_ratio("100 * " + sql_text.cents("freight_total"), sql_text.cents("price_total"), 2)}
           AS freight_percent_of_price
FROM per_cat ORDER BY freight_percent_of_price DESC NULLS LAST, product_category_name
"""

_FELL_THROUGH = "o.order_status IN ('canceled', 'unavailable')"

CANCELLATION_RATE_BY_SELLER_SQL = f"""
SELECT i.seller_id, count(*) AS items, count(*) FILTER (WHERE {_FELL_THROUGH}) AS canceled_items,
       {sql_text.round_ratio(f"100 * count(*) FILTER (WHERE {_FELL_THROUGH})", "count(*)", 2)} AS cancellation_percent
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
WHERE i.seller_id IN (SELECT seller_id FROM sellers_list)
GROUP BY i.seller_id
ORDER BY cancellation_percent DESC NULLS LAST, i.seller_id
"""
