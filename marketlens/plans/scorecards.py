"""Scorecards: one wide row per seller, per category and per month, each built in a single pass per table.

Every fact is reduced to one row per order (reviews, payments, delivery flags) or per order and entity (items),
joined on ``order_id``, and summed per entity. No report materializes the (review x item) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import sql_text
from marketlens.functions.exact import month_start, percent, ratio_double, round_mean
from marketlens.operators.pairs import order_review_totals, order_spans
from marketlens.plans.payments import paid_per_order
from marketlens.sources.tables import Tables

_CATEGORY = "product_category_name"


def seller_scorecard(t: Tables) -> DataFrame:
    """One row per listed seller: items sold, orders, revenue, rating, one-star pairs and late share.

    Items of orders missing from ``shop_orders`` count in the sales columns only. Sellers without items show zero
    sales and NULL rating and late share.
    """
    known = order_spans(t.orders, delivered_only=False).select("order_id", "_late", F.lit(True).alias("_known"))
    facts = (t.items.select("order_id", "seller_id", "price")
             .join(known, "order_id", "left")
             .join(order_review_totals(t), "order_id", "left"))
    # Reviews count only for items of known orders.
    reviewed = F.col("_known").isNotNull()
    # Grouping by (seller, order) after joins on order_id needs no further exchange; it yields distinct orders.
    per_order = facts.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("price").alias("_revenue"),
        F.sum(F.when(reviewed, F.col("_score_sum"))).alias("_score_sum"),
        F.sum(F.when(reviewed, F.col("_scored"))).alias("_scored"),
        F.sum(F.when(reviewed, F.col("_at_score"))).alias("_one_star"),
        F.count("_late").alias("_arrived"), F.count_if(F.col("_late")).alias("_late_items"))
    per_seller = per_order.groupBy("seller_id").agg(
        F.sum("_items").alias("items_sold"),
        F.count(F.lit(1)).alias("orders"),
        *[F.sum(c).alias(c) for c in ["_revenue", "_score_sum", "_scored", "_one_star", "_arrived", "_late_items"]])
    card = t.sellers.select("seller_id", "seller_name").join(per_seller, "seller_id", "left")
    return card.select(
        "seller_id", "seller_name",
        F.coalesce("items_sold", F.lit(0)).cast("bigint").alias("items_sold"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("_revenue"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("revenue"),
        ratio_double("_score_sum", "_scored").alias("avg_rating"),
        F.coalesce("_one_star", F.lit(0)).cast("bigint").alias("one_star_reviews"),
        ratio_double(F.coalesce("_late_items", F.lit(0)) * 100, "_arrived").alias("percent_late"))


def category_scorecard(t: Tables) -> DataFrame:
    """One row per category with sold items: units, revenue, mean price, mean freight and mean review score."""
    per_product = (t.items.select("order_id", "product_id", "price", "freight_value")
                   .join(order_review_totals(t), "order_id", "left")
                   .groupBy("product_id").agg(
                       F.count(F.lit(1)).alias("_items"), F.sum("price").alias("_price_sum"),
                       F.count("price").alias("_price_n"), F.sum("freight_value").alias("_freight_sum"),
                       F.count("freight_value").alias("_freight_n"),
                       F.sum("_score_sum").alias("_score_sum"), F.sum("_scored").alias("_scored")))
    per_cat = (per_product.join(t.products.select("product_id", _CATEGORY), "product_id")
               .groupBy(_CATEGORY).agg(*[F.sum(c).alias(c) for c in
                                         ["_items", "_price_sum", "_price_n", "_freight_sum", "_freight_n",
                                          "_score_sum", "_scored"]]))
    return per_cat.select(
        _CATEGORY,
        F.col("_items").cast("bigint").alias("items_sold"),
        F.col("_price_sum").cast("decimal(22,2)").alias("revenue"),
        round_mean("_price_sum", "_price_n", 2, total_scale=2).alias("average_price"),
        ratio_double("_freight_sum", "_freight_n").alias("mean_freight_value"),
        ratio_double("_score_sum", "_scored").alias("average_review"))


def monthly_kpis(t: Tables) -> DataFrame:
    """One row per purchase month: orders, delivered orders, payment revenue and late percentage."""
    paid = paid_per_order(t).select("order_id", "_paid")
    arrived = F.col("order_delivered_customer_date")
    orders = t.orders.select(
        "order_id", month_start("order_purchase_timestamp").alias("month"),
        (F.col("order_status") == "delivered").alias("_delivered"),
        arrived.isNotNull().alias("_arrived"),
        (arrived > F.col("order_estimated_delivery_date")).alias("_late"))
    per_month = orders.join(paid, "order_id", "left").groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_delivered")).alias("delivered_orders"),
        F.sum("_paid").cast("decimal(22,2)").alias("revenue"),
        F.count_if(F.col("_arrived")).alias("_arrived"),
        F.count_if(F.col("_late")).alias("_late"))
    return (per_month.select("month", "orders", "delivered_orders", "revenue",
                             percent("_late", "_arrived", 2).alias("late_percentage"))
            .orderBy(F.col("month").asc_nulls_last()))


# The scorecards above stated in plain SQL (DuckDB dialect) with explicit (review, item) pairs; tests compare them.

SELLER_SCORECARD_SQL = """
WITH sales AS (
    SELECT seller_id, count(*) AS items_sold, count(DISTINCT order_id) AS orders, sum(price) AS revenue
    FROM order_items GROUP BY seller_id),
rated AS (
    SELECT i.seller_id, avg(r.review_score) AS avg_rating, count(*) FILTER (WHERE r.review_score = 1) AS one_star
    FROM order_reviews r JOIN order_items i ON r.order_id = i.order_id
    WHERE i.order_id IN (SELECT order_id FROM shop_orders) GROUP BY i.seller_id),
late AS (
    SELECT i.seller_id,
           100.0 * count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date)
               / count(*) AS percent_late
    FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
    WHERE o.order_delivered_customer_date IS NOT NULL GROUP BY i.seller_id)
SELECT s.seller_id, s.seller_name, coalesce(sa.items_sold, 0) AS items_sold, coalesce(sa.orders, 0) AS orders,
       CAST(coalesce(sa.revenue, 0) AS DECIMAL(22,2)) AS revenue, rt.avg_rating,
       coalesce(rt.one_star, 0) AS one_star_reviews, l.percent_late
FROM sellers_list s
LEFT JOIN sales sa ON s.seller_id = sa.seller_id
LEFT JOIN rated rt ON s.seller_id = rt.seller_id
LEFT JOIN late l ON s.seller_id = l.seller_id
"""

CATEGORY_SCORECARD_SQL = f"""
WITH sold AS (
    SELECT p.product_category_name, count(*) AS items_sold, CAST(sum(i.price) AS DECIMAL(22,2)) AS revenue,
           {sql_text.round_ratio(sql_text.cents("sum(i.price)"), "100 * count(i.price)", 2)} AS average_price,
           avg(i.freight_value) AS mean_freight_value
    FROM order_items i JOIN products p ON i.product_id = p.product_id GROUP BY 1),
rated AS (
    SELECT p.product_category_name, avg(r.review_score) AS average_review
    FROM order_reviews r JOIN order_items i ON r.order_id = i.order_id
    JOIN products p ON i.product_id = p.product_id GROUP BY 1)
SELECT s.*, r.average_review FROM sold s LEFT JOIN rated r ON s.product_category_name = r.product_category_name
"""

MONTHLY_KPIS_SQL = f"""
WITH months AS (
    SELECT {sql_text.month_start("order_purchase_timestamp")} AS month, count(*) AS orders,
           count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
           {sql_text.round_ratio(
               "100 * count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)",
               "count(order_delivered_customer_date)", 2)} AS late_percentage
    FROM shop_orders GROUP BY 1),
paid AS (
    SELECT {sql_text.month_start("o.order_purchase_timestamp")} AS month, sum(p.payment_value) AS revenue
    FROM order_payments p JOIN shop_orders o ON p.order_id = o.order_id GROUP BY 1)
SELECT m.month, m.orders, m.delivered_orders, CAST(p.revenue AS DECIMAL(22,2)) AS revenue, m.late_percentage
FROM months m LEFT JOIN paid p ON m.month = p.month ORDER BY m.month
"""
