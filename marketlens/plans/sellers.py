"""Seller sales reports. Revenue here is the sum of item ``price``.

Items are reduced per seller (or per seller and order, or per seller and month) before any join with
``sellers_list``, so a seller holding a tenth of all item rows costs one row per group in every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import sql_text
from marketlens.functions.exact import cents, round_mean, round_ratio, sum_micros
from marketlens.operators.pairs import order_spans
from marketlens.operators.ranking import top_k
from marketlens.sources.tables import Tables


def known_sellers(df: DataFrame, t: Tables) -> DataFrame:
    """Rows of ``df`` whose ``seller_id`` is listed in ``sellers_list``."""
    return df.join(t.sellers.select("seller_id"), "seller_id", "left_semi")


def order_sellers(t: Tables) -> DataFrame:
    """Every order with each of its sellers once, and their number ``_sellers`` (shared). Items move once, by order."""
    return t.derived("order_sellers", lambda: (
        t.items.select("order_id", "seller_id").repartition("order_id").distinct()
        .withColumn("_sellers", F.count(F.lit(1)).over(Window.partitionBy("order_id")))))


def top_sellers_by_orders(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` seller names with the most distinct orders; sellers sharing a name are merged.

    Orders are counted per seller first, so no order moves to the task of a busy seller. That counts an order twice if two
    of its sellers share a name; only orders with several sellers are looked at again to take that back.
    """
    sold = order_sellers(t)
    names = t.sellers.select("seller_id", "seller_name")
    per_name = (sold.groupBy("seller_id").agg(F.count("order_id").alias("_orders")).join(names, "seller_id")
                .groupBy("seller_name").agg(F.sum("_orders").alias("_orders")))
    several = sold.where(F.col("_sellers") > 1)
    repeated = (several.where(F.col("order_id").isNotNull()).join(names, "seller_id").groupBy("seller_name", "order_id")
                .agg((F.count(F.lit(1)) - 1).alias("_again")).where(F.col("_again") > 0)
                .groupBy("seller_name").agg(F.sum("_again").alias("_again")))
    named = (per_name.join(repeated, per_name["seller_name"].eqNullSafe(repeated["seller_name"]), "left")
             .select(per_name["seller_name"], (F.col("_orders") - F.coalesce("_again", F.lit(0))).alias("number_orders")))
    return top_k(named, n, F.desc("number_orders"), F.col("seller_name").asc_nulls_last())


def revenue_by_seller(t: Tables) -> DataFrame:
    """Item revenue per listed seller, largest first."""
    per_seller = t.items.groupBy("seller_id").agg(F.sum("price").alias("revenue"))
    return (known_sellers(per_seller, t)
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id").asc_nulls_last()))


def seller_months(t: Tables) -> DataFrame:
    """Per seller and purchase month, over the items of known orders: ``revenue`` and that of delivered orders; sum and
    number of delivery times (``_sum_us``, ``_n``), of delays of delivered orders (``_delay_us``, ``_delays`` among
    ``_delivered`` items) and of those that came late (``_late_us``, ``_delivered_late``); items that arrived (``_arrived``)
    and did so late (``_late``). Shared by the sales and the delivery reports, so items and orders are joined once."""
    return t.derived("seller_months", lambda: _seller_months(t))


def _seller_months(t: Tables) -> DataFrame:
    delivered, late = F.col("_delivered"), F.col("_delivered") & F.col("_late")
    delay, late_delay = F.when(delivered, F.col("_delay_us")), F.when(late, F.col("_delay_us"))
    return (t.items.select("order_id", "seller_id", "price").join(order_spans(t.orders, delivered_only=False), "order_id")
            .groupBy("seller_id", F.col("_month").alias("month")).agg(
                F.sum("price").alias("revenue"), F.sum(F.when(delivered, F.col("price"))).alias("_delivered_revenue"),
                sum_micros("_delivery_us").alias("_sum_us"), F.count("_delivery_us").alias("_n"),
                sum_micros(delay).alias("_delay_us"), F.count(delay).alias("_delays"), F.count_if(delivered).alias("_delivered"),
                sum_micros(late_delay).alias("_late_us"), F.count_if(late).alias("_delivered_late"),
                F.count("_late").alias("_arrived"), F.count_if("_late").alias("_late")))


def seller_mean_monthly_sales(t: Tables) -> DataFrame:
    """Mean of each seller's monthly item revenue over the months it sold in, any status, to cents."""
    per_seller = seller_months(t).groupBy("seller_id").agg(F.sum("revenue").alias("s"), F.count("revenue").alias("c"))
    return (per_seller.select("seller_id", round_mean("s", "c", 2, total_scale=2, precision=24)
                              .alias("avg_monthly_sales"))
            .orderBy(F.col("avg_monthly_sales").desc_nulls_last(), F.col("seller_id").asc_nulls_last()))


def seller_revenue_growth(t: Tables) -> DataFrame:
    """Delivered item revenue per seller and month with percent change from the seller's previous active month.

    The window is partitioned by seller over already aggregated months, so each partition holds at most one row per
    month of the time span, however many items the seller sold.
    """
    monthly = seller_months(t).where(F.col("_delivered") > 0).select(
        "seller_id", "month", F.col("_delivered_revenue").cast("decimal(22,2)").alias("revenue"))
    previous = F.lag("revenue").over(Window.partitionBy("seller_id").orderBy("month"))
    growth = round_ratio((cents("revenue") - cents(previous)) * 100, cents(previous), 2, precision=30)
    return (monthly.select("seller_id", "month", "revenue", growth.alias("revenue_growth_rate"))
            .orderBy(F.col("seller_id").asc_nulls_last(), "month"))


# The reports above stated in plain SQL (DuckDB dialect); the tests compare each plan with its statement.

TOP_SELLERS_BY_ORDERS_SQL = """
SELECT s.seller_name, count(DISTINCT i.order_id) AS number_orders
FROM order_items i JOIN sellers_list s ON i.seller_id = s.seller_id
GROUP BY s.seller_name ORDER BY number_orders DESC, s.seller_name LIMIT 10
"""

REVENUE_BY_SELLER_SQL = """
SELECT i.seller_id, CAST(sum(i.price) AS DECIMAL(22,2)) AS revenue
FROM order_items i JOIN sellers_list s ON i.seller_id = s.seller_id
GROUP BY i.seller_id ORDER BY revenue DESC, i.seller_id
"""

SELLER_MEAN_MONTHLY_SALES_SQL = f"""
WITH monthly AS (
    SELECT i.seller_id, {sql_text.month_start("o.order_purchase_timestamp")} AS month, sum(i.price) AS revenue
    FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id GROUP BY 1, 2)
SELECT seller_id,
       {sql_text.round_ratio(sql_text.cents("sum(revenue)"), "100 * count(revenue)", 2, 24)} AS avg_monthly_sales
FROM monthly GROUP BY seller_id ORDER BY avg_monthly_sales DESC, seller_id
"""

SELLER_REVENUE_GROWTH_SQL = f"""
WITH monthly AS (
    SELECT i.seller_id, {sql_text.month_start("o.order_purchase_timestamp")} AS month,
           CAST(sum(i.price) AS DECIMAL(22,2)) AS revenue
    FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
    WHERE o.order_status = 'delivered' GROUP BY 1, 2),
lagged AS (SELECT *, lag(revenue) OVER (PARTITION BY seller_id ORDER BY month) AS prev FROM monthly)
SELECT seller_id, month, revenue,
       {sql_text.round_ratio("100 * (" + sql_text.cents("revenue") + " - " + sql_text.cents("prev") + ")",
                             sql_text.cents("prev"), 2, 30)} AS revenue_growth_rate
FROM lagged ORDER BY seller_id, month
"""
