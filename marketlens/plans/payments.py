"""Payment and revenue reports. Revenue here is the sum of ``payment_value``; no report filters on order status.

Payments are reduced to one row per order before they meet ``shop_orders``: the aggregate is hash-partitioned on
``order_id`` already, so the join adds no exchange on that side, and an order with many split payments is collapsed
map-side.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import sql_text
from marketlens.functions.exact import month_start, ratio_double, round_mean
from marketlens.operators.joins import join_measured
from marketlens.operators.ranking import top_k
from marketlens.sources.tables import Tables

_PURCHASED = "order_purchase_timestamp"


def paid_per_order(t: Tables) -> DataFrame:
    """Per order: ``_paid`` sum of payment values and ``_payments`` number of non-NULL values (shared)."""
    return t.derived("paid_per_order", lambda: t.payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("_paid"), F.count("payment_value").alias("_payments")))


def customer_orders(t: Tables) -> DataFrame:
    """Every order paired with every raw customer row of the same transaction, with the order's ``_paid`` and
    ``_payments``, NULL for an order without payment rows (shared by the customer reports)."""
    return t.derived("customer_orders", lambda: (
        t.orders.select("order_id", "customer_trx_id", _PURCHASED).join(paid_per_order(t), "order_id", "left")
        .join(t.customers.select("customer_trx_id", "subscriber_id", "customer_country"), "customer_trx_id")))


def _paid_with_purchase(t: Tables) -> DataFrame:
    return paid_per_order(t).join(t.orders.select("order_id", _PURCHASED), "order_id")


def paid_by_month(t: Tables) -> DataFrame:
    """Per purchase ``month``: ``_paid`` and ``_payments`` summed over its orders (shared by the monthly reports)."""
    return t.derived("paid_by_month", lambda: _paid_with_purchase(t).groupBy(month_start(_PURCHASED).alias("month")).agg(
        F.sum("_paid").cast("decimal(22,2)").alias("_paid"), F.sum("_payments").alias("_payments")))


def top_payment_types(t: Tables, n: int = 5) -> DataFrame:
    """The ``n`` payment types with the most payment rows."""
    counts = t.payments.groupBy("payment_type").agg(F.count(F.lit(1)).alias("total"))
    return top_k(counts, n, F.desc("total"), F.col("payment_type").asc_nulls_last())


def total_revenue(t: Tables) -> DataFrame:
    """Sum of all payment values."""
    return t.payments.agg(F.sum("payment_value").alias("total_revenue"))


def revenue_by_month(t: Tables) -> DataFrame:
    """Payment revenue per purchase month of the order; payments of unknown orders drop out."""
    return paid_by_month(t).select("month", F.col("_paid").alias("revenue")).orderBy(F.col("month").asc_nulls_last())


def revenue_trend(t: Tables) -> DataFrame:
    """The monthly revenue series under its trend name; the same result as ``revenue_by_month``."""
    return revenue_by_month(t)


def revenue_by_year_month(t: Tables) -> DataFrame:
    """Payment revenue per purchase year and month number."""
    return (paid_by_month(t)
            .select(F.year("month").cast("bigint").alias("year"), F.month("month").cast("bigint").alias("month"),
                    F.col("_paid").alias("revenue"))
            .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()))


def installment_distribution(t: Tables) -> DataFrame:
    """Number of payments per instalment count, including 0 and NULL, most frequent first."""
    return (t.payments.groupBy("payment_installments").agg(F.count(F.lit(1)).alias("total"))
            .orderBy(F.desc("total"), F.col("payment_installments").asc_nulls_last()))


def installments_by_payment_type(t: Tables) -> DataFrame:
    """Mean instalment count per payment type, not rounded."""
    inst = F.col("payment_installments")
    return t.payments.groupBy("payment_type").agg(
        ratio_double(F.sum(inst), F.count(inst)).alias("mean_number_installments"))


def payments_with_type_mean(t: Tables) -> DataFrame:
    """Every payment row with the mean instalment count of its payment type, rounded to 3 places.

    A window over ``payment_type`` would send all rows of a type, a handful of values, to a handful of tasks. The
    means are aggregated instead (map-side combined, one row per type) and joined back null-safely; the join
    broadcasts them once their measured row count proves them small, so the payments are never shuffled.
    """
    inst = F.col("payment_installments")
    means = (t.payments.groupBy("payment_type")
             .agg(round_mean(F.sum(inst), F.count(inst), 3, precision=14).alias("mean_number_installments"))
             .withColumnRenamed("payment_type", "_type"))
    p = t.payments
    return (join_measured(p, means, p["payment_type"].eqNullSafe(F.col("_type")), "left")
            .select("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
                    "mean_number_installments"))


def top_countries_by_revenue(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` customer countries with the largest payment revenue over raw customer rows."""
    revenue = (customer_orders(t).where(F.col("_payments").isNotNull())
               .groupBy("customer_country").agg(F.sum("_paid").cast("decimal(22,2)").alias("revenue")))
    return top_k(revenue, n, F.col("revenue").desc_nulls_last(), F.col("customer_country").asc_nulls_last())


def mean_payment_by_month(t: Tables) -> DataFrame:
    """Mean payment row value per purchase year and month number; a split payment enters as several rows."""
    return (paid_by_month(t)
            .select(F.year("month").cast("bigint").alias("year"), F.month("month").cast("bigint").alias("month"),
                    ratio_double("_paid", "_payments").alias("average_order_value"))
            .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()))


def cumulative_revenue(t: Tables) -> DataFrame:
    """Monthly payment revenue and its running total over the months present."""
    monthly = revenue_by_month(t)
    running = F.sum("revenue").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow))
    return monthly.select("month", "revenue", running.alias("cumulative_revenue")).orderBy("month")




# The reports above stated in plain SQL (DuckDB dialect); the tests compare each plan with its statement.

TOP_PAYMENT_TYPES_SQL = """
SELECT payment_type, count(*) AS total FROM order_payments
GROUP BY payment_type ORDER BY total DESC, payment_type ASC NULLS LAST LIMIT 5
"""

TOTAL_REVENUE_SQL = "SELECT CAST(sum(payment_value) AS DECIMAL(22,2)) AS total_revenue FROM order_payments"

_MONTH = sql_text.month_start("o.order_purchase_timestamp")

REVENUE_BY_MONTH_SQL = f"""
SELECT {_MONTH} AS month, CAST(sum(p.payment_value) AS DECIMAL(22,2)) AS revenue
FROM order_payments p JOIN shop_orders o ON p.order_id = o.order_id
GROUP BY 1 ORDER BY 1
"""

REVENUE_TREND_SQL = REVENUE_BY_MONTH_SQL

REVENUE_BY_YEAR_MONTH_SQL = """
SELECT CAST(year(o.order_purchase_timestamp) AS BIGINT) AS year,
       CAST(month(o.order_purchase_timestamp) AS BIGINT) AS month,
       CAST(sum(p.payment_value) AS DECIMAL(22,2)) AS revenue
FROM order_payments p JOIN shop_orders o ON p.order_id = o.order_id
GROUP BY 1, 2 ORDER BY 1, 2
"""

INSTALLMENT_DISTRIBUTION_SQL = """
SELECT payment_installments, count(*) AS total FROM order_payments
GROUP BY payment_installments ORDER BY total DESC, payment_installments ASC NULLS LAST
"""

INSTALLMENTS_BY_PAYMENT_TYPE_SQL = """
SELECT payment_type, avg(payment_installments) AS mean_number_installments
FROM order_payments GROUP BY payment_type
"""

PAYMENTS_WITH_TYPE_MEAN_SQL = f"""
WITH means AS (
    SELECT payment_type,
           {sql_text.round_ratio("sum(payment_installments)", "count(payment_installments)", 3, 14)} AS m
    FROM order_payments GROUP BY payment_type)
SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
       m.m AS mean_number_installments
FROM order_payments p LEFT JOIN means m ON p.payment_type IS NOT DISTINCT FROM m.payment_type
"""

TOP_COUNTRIES_BY_REVENUE_SQL = """
SELECT c.customer_country, CAST(sum(p.payment_value) AS DECIMAL(22,2)) AS revenue
FROM customer_list c
JOIN shop_orders o ON c.customer_trx_id = o.customer_trx_id
JOIN order_payments p ON o.order_id = p.order_id
GROUP BY c.customer_country ORDER BY revenue DESC NULLS LAST, c.customer_country ASC NULLS LAST LIMIT 10
"""

MEAN_PAYMENT_BY_MONTH_SQL = """
SELECT CAST(year(o.order_purchase_timestamp) AS BIGINT) AS year,
       CAST(month(o.order_purchase_timestamp) AS BIGINT) AS month,
       avg(p.payment_value) AS average_order_value
FROM order_payments p JOIN shop_orders o ON p.order_id = o.order_id
GROUP BY 1, 2 ORDER BY 1, 2
"""

CUMULATIVE_REVENUE_SQL = f"""
SELECT month, revenue, CAST(sum(revenue) OVER (ORDER BY month) AS DECIMAL(32,2)) AS cumulative_revenue
FROM ({REVENUE_BY_MONTH_SQL}) monthly ORDER BY month
"""
