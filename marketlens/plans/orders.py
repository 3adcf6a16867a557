"""Order reports: counts by status and month, growth, order size and multi-seller orders.

Monthly series are aggregated first, so their windows (previous month, running total) run over one row per month,
a number bounded by the time span and not by the data volume.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import sql_text
from marketlens.functions.exact import month_start, percent, ratio_double
from marketlens.plans.sellers import order_sellers
from marketlens.sources.tables import Tables

_PURCHASED = "order_purchase_timestamp"


def _count(alias: str):
    return F.count(F.lit(1)).alias(alias)


def order_count(t: Tables) -> DataFrame:
    """Number of orders, any status."""
    return t.orders.agg(_count("total_orders"))


def orders_by_status(t: Tables) -> DataFrame:
    """Number of orders per exact status text."""
    return t.orders.groupBy("order_status").agg(_count("total_orders"))


def orders_by_year_month(t: Tables) -> DataFrame:
    """Orders per purchase year and month number, in calendar order."""
    ts = F.col(_PURCHASED)
    return (t.orders.groupBy(F.year(ts).cast("bigint").alias("year"), F.month(ts).cast("bigint").alias("month"))
            .agg(_count("orders_in_month"))
            .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()))


def orders_by_month(t: Tables) -> DataFrame:
    """Orders per purchase month (first day of the month, a date)."""
    return (t.orders.groupBy(month_start(_PURCHASED).alias("month")).agg(_count("orders_in_month"))
            .orderBy(F.col("month").asc_nulls_last()))


def multi_seller_orders(t: Tables) -> DataFrame:
    """Orders whose items come from more than one distinct seller, most sellers first."""
    per_order = (order_sellers(t).where(F.col("_sellers") > 1)
                 .groupBy("order_id").agg(F.count("seller_id").alias("number_sellers")))
    return (per_order.where(F.col("number_sellers") > 1)
            .orderBy(F.desc("number_sellers"), F.col("order_id").asc_nulls_last()))


def mean_order_size(t: Tables) -> DataFrame:
    """Mean number of item rows per order, over the orders that have items."""
    per_order = t.items.groupBy("order_id").agg(_count("_rows"))
    return per_order.agg(ratio_double(F.sum("_rows"), F.count(F.lit(1))).alias("mean_order_size"))


def _growth(current: str, previous) -> F.Column:
    return percent(F.col(current) - previous, previous, 2)


def order_growth_by_month(t: Tables) -> DataFrame:
    """Monthly orders, growth in percent over the previous month present, and the running total."""
    monthly = t.orders.groupBy(month_start(_PURCHASED).alias("month")).agg(_count("total_orders"))
    by_month = Window.orderBy("month")
    previous = F.lag("total_orders").over(by_month)
    running = F.sum("total_orders").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (monthly.select("month", "total_orders", _growth("total_orders", previous).alias("growth_rate"),
                           running.cast("bigint").alias("cum_sum"))
            .orderBy("month"))


def order_growth_by_year_month(t: Tables) -> DataFrame:
    """Orders per year and month number with growth over the previous row.

    ``cum_sum`` sums every row, of any year, whose month number is at most this row's; so each January shows the
    total of all Januaries, as a running total ordered by month number alone gives.
    """
    ts = F.col(_PURCHASED)
    monthly = (t.orders.groupBy(F.year(ts).cast("bigint").alias("year"), F.month(ts).cast("bigint").alias("month"))
               .agg(_count("total_orders")))
    previous = F.lag("total_orders").over(Window.orderBy("year", "month"))
    by_number = Window.orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (monthly.select("year", "month", "total_orders", _growth("total_orders", previous).alias("growth_rate"),
                           F.sum("total_orders").over(by_number).cast("bigint").alias("cum_sum"))
            .orderBy("year", "month"))


def order_conflicts(t: Tables) -> DataFrame:
    """Orders whose status and times contradict each other, one row for each problem of an order.

    A delivered order should have an arrival time and no other order should; purchase, approval, hand-over to the carrier
    and arrival should not go back in time. Missing times are passed over and equal ones are fine.
    """
    arrival = F.col("order_delivered_customer_date")
    delivered = F.coalesce(F.col("order_status") == "delivered", F.lit(False))
    steps = [F.col(_PURCHASED), F.col("order_approved_at"), F.col("order_delivered_carrier_date"), arrival]
    # greatest() passes over NULLs, so each time is compared with the latest known one before it.
    goes_back = [steps[1] < steps[0], steps[2] < F.greatest(*steps[:2]), steps[3] < F.greatest(*steps[:3])]
    problems = F.array_compact(F.array(
        F.when(delivered & arrival.isNull(), F.lit("delivered without arrival")),
        F.when(~delivered & arrival.isNotNull(), F.lit("arrival without delivery")),
        F.when(reduce(or_, (F.coalesce(step, F.lit(False)) for step in goes_back)), F.lit("steps out of order"))))
    return t.orders.select("order_id", F.explode(problems).alias("problem"), "order_status")


def payment_mismatches(t: Tables) -> DataFrame:
    """Orders whose payments differ from the price and freight of their items, with both totals and the difference.

    Rows that an export repeats count once: items by order and item number, payments by order and sequence number. Each
    table is partitioned by order before its copies are removed, so the rows move once for both steps and the join.
    """
    def per_order(rows: DataFrame, number: str, amount, total: str) -> DataFrame:
        once = (rows.select("order_id", number, amount.alias("_amount")).repartition("order_id")
                .groupBy("order_id", number).agg(F.max("_amount").alias("_amount")))
        return once.groupBy("order_id").agg(F.sum("_amount").cast("decimal(22,2)").alias(total))

    items = per_order(t.items, "order_item_id", F.col("price") + F.col("freight_value"), "items_total")
    paid = per_order(t.payments, "payment_sequential", F.col("payment_value"), "paid_total")
    nothing = F.lit(0).cast("decimal(22,2)")
    totals = (t.orders.select("order_id", "order_status").join(items, "order_id", "left").join(paid, "order_id", "left")
              .withColumns({total: F.coalesce(total, nothing) for total in ("items_total", "paid_total")}))
    return (totals.withColumn("difference", (F.col("paid_total") - F.col("items_total")).cast("decimal(22,2)"))
            .where(F.col("difference") != 0))


# The reports above stated in plain SQL (DuckDB dialect); the tests compare each plan with its statement.

ORDER_COUNT_SQL = "SELECT count(*) AS total_orders FROM shop_orders"

ORDERS_BY_STATUS_SQL = "SELECT order_status, count(*) AS total_orders FROM shop_orders GROUP BY order_status"

ORDERS_BY_YEAR_MONTH_SQL = """
SELECT CAST(year(order_purchase_timestamp) AS BIGINT) AS year, CAST(month(order_purchase_timestamp) AS BIGINT) AS month,
       count(*) AS orders_in_month
FROM shop_orders GROUP BY 1, 2 ORDER BY 1, 2
"""

ORDERS_BY_MONTH_SQL = f"""
SELECT {sql_text.month_start("order_purchase_timestamp")} AS month, count(*) AS orders_in_month
FROM shop_orders GROUP BY 1 ORDER BY 1
"""

MULTI_SELLER_ORDERS_SQL = """
SELECT order_id, count(DISTINCT seller_id) AS number_sellers
FROM order_items GROUP BY order_id HAVING count(DISTINCT seller_id) > 1
ORDER BY number_sellers DESC, order_id
"""

MEAN_ORDER_SIZE_SQL = """
SELECT avg(n) AS mean_order_size FROM (SELECT order_id, count(*) AS n FROM order_items GROUP BY order_id) sizes
"""

_GROWTH = sql_text.round_ratio("100 * (total_orders - prev)", "prev", 2)

ORDER_GROWTH_BY_MONTH_SQL = f"""
WITH monthly AS (
    SELECT {sql_text.month_start("order_purchase_timestamp")} AS month, count(*) AS total_orders
    FROM shop_orders GROUP BY 1),
lagged AS (SELECT *, lag(total_orders) OVER (ORDER BY month) AS prev FROM monthly)
SELECT month, total_orders, {_GROWTH} AS growth_rate,
       CAST(sum(total_orders) OVER (ORDER BY month) AS BIGINT) AS cum_sum
FROM lagged ORDER BY month
"""

ORDER_GROWTH_BY_YEAR_MONTH_SQL = f"""
WITH monthly AS (
    SELECT CAST(year(order_purchase_timestamp) AS BIGINT) AS year,
           CAST(month(order_purchase_timestamp) AS BIGINT) AS month, count(*) AS total_orders
    FROM shop_orders GROUP BY 1, 2),
lagged AS (SELECT *, lag(total_orders) OVER (ORDER BY year, month) AS prev FROM monthly)
SELECT year, month, total_orders, {_GROWTH} AS growth_rate,
       CAST(sum(total_orders) OVER (ORDER BY month RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS cum_sum
FROM lagged ORDER BY year, month
"""

ORDER_CONFLICTS_SQL = """
WITH times AS (
    SELECT order_id, order_status, order_delivered_customer_date AS arrival, unnest([1, 2, 3, 4]) AS step,
           unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date]) AS at
    FROM shop_orders)
SELECT order_id, 'delivered without arrival' AS problem, order_status FROM shop_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL
SELECT order_id, 'arrival without delivery', order_status FROM shop_orders
WHERE order_status IS DISTINCT FROM 'delivered' AND order_delivered_customer_date IS NOT NULL
UNION ALL
SELECT DISTINCT a.order_id, 'steps out of order', a.order_status
FROM times a JOIN times b ON a.order_id = b.order_id AND a.step < b.step AND b.at < a.at
"""

PAYMENT_MISMATCHES_SQL = """
WITH items AS (
    SELECT order_id, sum(amount) AS total FROM (
        SELECT order_id, order_item_id, max(price + freight_value) AS amount FROM order_items GROUP BY 1, 2) i GROUP BY 1),
paid AS (
    SELECT order_id, sum(amount) AS total FROM (
        SELECT order_id, payment_sequential, max(payment_value) AS amount FROM order_payments GROUP BY 1, 2) p GROUP BY 1)
SELECT order_id, order_status, CAST(coalesce(i.total, 0) AS DECIMAL(22,2)) AS items_total,
       CAST(coalesce(p.total, 0) AS DECIMAL(22,2)) AS paid_total,
       CAST(coalesce(p.total, 0) - coalesce(i.total, 0) AS DECIMAL(22,2)) AS difference
FROM shop_orders LEFT JOIN items i USING (order_id) LEFT JOIN paid p USING (order_id)
WHERE coalesce(p.total, 0) <> coalesce(i.total, 0)
"""
