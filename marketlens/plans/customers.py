"""Customer reports: counts, cities, buyer types, lifetime value and purchase spans.

``customer_list`` has one row per purchase, so ``subscriber_id`` (the person) repeats. Reports on "clean customers"
use the deduplicated table (one kept transaction per subscriber); reports that pair orders with customers use the raw
list, where a repeated customer row pairs again. All aggregations combine map-side, so a very active subscriber is
reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.exact import month_start, ratio_double
from marketlens.operators.prepare import DEDUPE_CUSTOMERS_SQL
from marketlens.operators.ranking import score_by_share, top_k
from marketlens.plans.payments import customer_orders
from marketlens.sources.tables import Tables


def subscriber_totals(t: Tables) -> DataFrame:
    """Per subscriber with matched orders: ``_orders`` pairs of an order and a raw customer row, ``_first`` and ``_last``
    purchase time, ``_paid`` payments and ``_with_payments`` pairs that have any (shared by the customer reports)."""
    ts = F.col("order_purchase_timestamp")
    return t.derived("subscriber_totals", lambda: customer_orders(t).groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.min(ts).alias("_first"), F.max(ts).alias("_last"),
        F.sum("_paid").cast("decimal(22,2)").alias("_paid"), F.count("_payments").alias("_with_payments")))


def customer_count(t: Tables) -> DataFrame:
    """Number of distinct subscribers that have at least one transaction."""
    with_trx = t.customers.where(F.col("customer_trx_id").isNotNull()).select("subscriber_id").distinct()
    return with_trx.agg(F.count(F.lit(1)).alias("total_customers"))


def customer_cities(t: Tables) -> DataFrame:
    """Distinct cities of the clean customers, ascending in binary text order, NULL last."""
    return (t.clean_customers.select("customer_city").distinct()
            .orderBy(F.col("customer_city").asc_nulls_last()))


def customers_by_city(t: Tables) -> DataFrame:
    """Clean customers per city (grouped by city, not by country), largest first."""
    return (t.clean_customers.groupBy("customer_city")
            .agg(F.count(F.lit(1)).alias("number_of_customers"))
            .orderBy(F.desc("number_of_customers"), F.col("customer_city").asc_nulls_last()))


def frequent_customers(t: Tables, more_than: int = 5) -> DataFrame:
    """Subscribers with more than ``more_than`` (order, raw customer row) pairs, most first."""
    return (subscriber_totals(t).select("subscriber_id", F.col("_orders").alias("total_orders"))
            .where(F.col("total_orders") > more_than)
            .orderBy(F.desc("total_orders"), F.col("subscriber_id").asc_nulls_last()))


def frequent_customers_by_transactions(t: Tables, more_than: int = 5) -> DataFrame:
    """Subscribers with more than ``more_than`` raw customer rows that carry a transaction id, most first."""
    return (t.customers.groupBy("subscriber_id").agg(F.count("customer_trx_id").alias("total_orders"))
            .where(F.col("total_orders") > more_than)
            .orderBy(F.desc("total_orders"), F.col("subscriber_id").asc_nulls_last()))


def top_cities_by_orders(t: Tables, n: int = 5) -> DataFrame:
    """The ``n`` cities with the most orders of clean customers (one kept order per subscriber)."""
    orders = t.orders.select("customer_trx_id")
    counts = (orders.join(t.clean_customers.select("customer_trx_id", "customer_city"), "customer_trx_id")
              .groupBy("customer_city").agg(F.count(F.lit(1)).alias("number_of_orders")))
    return top_k(counts, n, F.desc("number_of_orders"), F.col("customer_city").asc_nulls_last())


def top_transactions_by_spend(t: Tables, n: int = 5) -> DataFrame:
    """The ``n`` transaction ids with the largest payment totals over customer, order and payment matches."""
    totals = (customer_orders(t).where(F.col("_payments").isNotNull())
              .groupBy("customer_trx_id").agg(F.sum("_paid").cast("decimal(22,2)").alias("total_spent")))
    return top_k(totals, n, F.desc("total_spent"), F.col("customer_trx_id").asc_nulls_last())


def customers_without_review(t: Tables) -> DataFrame:
    """Clean customers whose kept transaction has no order, or whose order has no review.

    Other transactions of the subscriber are not considered.
    """
    reviewed = (t.orders.select("order_id", "customer_trx_id")
                .join(t.reviews.select("order_id"), "order_id", "left_semi")
                .select("customer_trx_id"))
    return (t.clean_customers.select("subscriber_id", "customer_trx_id")
            .join(reviewed, "customer_trx_id", "left_anti")
            .select("subscriber_id"))


def new_customers_by_year_month(t: Tables) -> DataFrame:
    """Clean customers per calendar year and month number of their stored first order date."""
    d = F.col("first_order_date")
    return (t.clean_customers.groupBy(F.year(d).cast("bigint").alias("year"), F.month(d).cast("bigint").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_customers"))
            .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()))


def new_customers_by_month_label(t: Tables) -> DataFrame:
    """Clean customers per first-order month, keyed by a label such as ``2023-04``."""
    return (t.clean_customers.groupBy(F.date_format("first_order_date", "yyyy-MM").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("new_customers"))
            .orderBy(F.col("year_month").asc_nulls_last()))


def customer_types(t: Tables) -> DataFrame:
    """Each subscriber with matched orders labelled 'One-Time' (exactly one pair) or 'Recurrent'."""
    return subscriber_totals(t).select(
        "subscriber_id",
        F.when(F.col("_orders") == 1, F.lit("One-Time")).otherwise(F.lit("Recurrent")).alias("customer_type"))


def customer_type_counts(t: Tables) -> DataFrame:
    """Number of subscribers of each buyer type."""
    return customer_types(t).groupBy("customer_type").agg(F.count(F.lit(1)).alias("total"))


def customer_lifetime_value(t: Tables) -> DataFrame:
    """Payments summed per subscriber over all matched orders, any status, largest first.

    Payments are summed per order before the join, so each (order, customer row) pair carries one order total.
    """
    value = (subscriber_totals(t).where(F.col("_with_payments") > 0)
             .select("subscriber_id", F.col("_paid").alias("lifetime_value")))
    return value.orderBy(F.col("lifetime_value").desc_nulls_first(), F.col("subscriber_id").asc_nulls_last())


def customer_order_span(t: Tables) -> DataFrame:
    """Earliest and latest purchase time of each subscriber's matched orders (the stored first date is ignored)."""
    return subscriber_totals(t).select(
        "subscriber_id", F.col("_first").alias("first_order_date"), F.col("_last").alias("most_recent_order_date"))


def customer_profile(t: Tables) -> DataFrame:
    """One row per buying subscriber: orders, buyer type, lifetime value and first and last purchase."""
    return subscriber_totals(t).select(
        "subscriber_id", F.col("_orders").alias("total_orders"),
        F.when(F.col("_orders") == 1, F.lit("One-Time")).otherwise(F.lit("Recurrent")).alias("customer_type"),
        F.col("_paid").alias("lifetime_value"), F.col("_first").alias("first_purchase"), F.col("_last").alias("last_purchase"))


def customer_rfm_scores(t: Tables) -> DataFrame:
    """Every buying subscriber scored from 1 to 5 by last purchase, number of orders and lifetime value.

    A score is 1 plus the whole part of 5 times the share of subscribers with a smaller value, so 5 is best and equal
    values always score alike. A subscriber without payments has spent 0.
    """
    profile = customer_profile(t).select(
        "subscriber_id", F.unix_micros(F.col("last_purchase").cast("timestamp")).alias("_last"), F.col("total_orders").alias("_orders"),
        F.coalesce("lifetime_value", F.lit(0).cast("decimal(22,2)")).alias("_spent"))
    scored = score_by_share(profile, {"_last": "recency_score", "_orders": "frequency_score", "_spent": "monetary_score"})
    return scored.select("subscriber_id", "recency_score", "frequency_score", "monetary_score")


def customer_retention(t: Tables) -> DataFrame:
    """Per month of first purchase and number of months later: how many of those subscribers bought, and their percentage.

    Purchases are reduced to one row per subscriber and month first, so a very active subscriber has few rows when the
    first month is looked up. Months in which nobody of a cohort bought have no row.
    """
    active = customer_orders(t).select("subscriber_id", month_start("order_purchase_timestamp").alias("_month")).distinct()
    first = F.min("_month").over(Window.partitionBy("subscriber_id"))
    later = (F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")
    counts = (active.withColumn("cohort_month", first).groupBy("cohort_month", later.cast("int").alias("months_later"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    # Everybody is active in the first month, so the largest count of a cohort is its size.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (counts.withColumn("percent_active", ratio_double(F.col("active_customers") * 100, size))
            .orderBy("cohort_month", "months_later"))


# The reports above stated in plain SQL (DuckDB dialect); the tests compare each plan with its statement.

_CLEAN = f"clean AS ({DEDUPE_CUSTOMERS_SQL})"

CUSTOMER_COUNT_SQL = f"WITH {_CLEAN} SELECT count(*) AS total_customers FROM clean"

CUSTOMER_CITIES_SQL = f"""
WITH {_CLEAN} SELECT DISTINCT customer_city FROM clean ORDER BY customer_city ASC NULLS LAST
"""

CUSTOMERS_BY_CITY_SQL = f"""
WITH {_CLEAN}
SELECT customer_city, count(*) AS number_of_customers FROM clean
GROUP BY customer_city ORDER BY number_of_customers DESC, customer_city ASC NULLS LAST
"""

FREQUENT_CUSTOMERS_SQL = """
SELECT c.subscriber_id, count(*) AS total_orders
FROM shop_orders o JOIN customer_list c ON o.customer_trx_id = c.customer_trx_id
GROUP BY c.subscriber_id HAVING count(*) > 5
ORDER BY total_orders DESC, c.subscriber_id
"""

FREQUENT_CUSTOMERS_BY_TRANSACTIONS_SQL = """
SELECT subscriber_id, count(customer_trx_id) AS total_orders
FROM customer_list GROUP BY subscriber_id HAVING count(customer_trx_id) > 5
ORDER BY total_orders DESC, subscriber_id
"""

TOP_CITIES_BY_ORDERS_SQL = f"""
WITH {_CLEAN}
SELECT c.customer_city, count(*) AS number_of_orders
FROM shop_orders o JOIN clean c ON o.customer_trx_id = c.customer_trx_id
GROUP BY c.customer_city ORDER BY number_of_orders DESC, c.customer_city ASC NULLS LAST LIMIT 5
"""

TOP_TRANSACTIONS_BY_SPEND_SQL = """
SELECT c.customer_trx_id, CAST(sum(p.payment_value) AS DECIMAL(22,2)) AS total_spent
FROM customer_list c
JOIN shop_orders o ON c.customer_trx_id = o.customer_trx_id
JOIN order_payments p ON o.order_id = p.order_id
GROUP BY c.customer_trx_id ORDER BY total_spent DESC, c.customer_trx_id LIMIT 5
"""

CUSTOMERS_WITHOUT_REVIEW_SQL = f"""
WITH {_CLEAN}
SELECT DISTINCT c.subscriber_id
FROM clean c
LEFT JOIN shop_orders o ON c.customer_trx_id = o.customer_trx_id
LEFT JOIN order_reviews r ON o.order_id = r.order_id
WHERE r.order_id IS NULL
"""

NEW_CUSTOMERS_BY_YEAR_MONTH_SQL = f"""
WITH {_CLEAN}
SELECT CAST(year(first_order_date) AS BIGINT) AS year, CAST(month(first_order_date) AS BIGINT) AS month,
       count(*) AS new_customers
FROM clean GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST
"""

NEW_CUSTOMERS_BY_MONTH_LABEL_SQL = f"""
WITH {_CLEAN}
SELECT strftime(first_order_date, '%Y-%m') AS year_month, count(*) AS new_customers
FROM clean GROUP BY 1 ORDER BY 1 ASC NULLS LAST
"""

CUSTOMER_TYPES_SQL = """
SELECT c.subscriber_id, CASE WHEN count(*) = 1 THEN 'One-Time' ELSE 'Recurrent' END AS customer_type
FROM shop_orders o JOIN customer_list c ON o.customer_trx_id = c.customer_trx_id
GROUP BY c.subscriber_id
"""

CUSTOMER_TYPE_COUNTS_SQL = f"""
SELECT customer_type, count(*) AS total FROM ({CUSTOMER_TYPES_SQL}) typed GROUP BY customer_type
"""

CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT c.subscriber_id, CAST(sum(p.payment_value) AS DECIMAL(22,2)) AS lifetime_value
FROM order_payments p
JOIN shop_orders o ON p.order_id = o.order_id
JOIN customer_list c ON o.customer_trx_id = c.customer_trx_id
GROUP BY c.subscriber_id ORDER BY lifetime_value DESC NULLS FIRST, c.subscriber_id
"""

CUSTOMER_ORDER_SPAN_SQL = """
SELECT c.subscriber_id, min(o.order_purchase_timestamp) AS first_order_date,
       max(o.order_purchase_timestamp) AS most_recent_order_date
FROM shop_orders o JOIN customer_list c ON o.customer_trx_id = c.customer_trx_id
GROUP BY c.subscriber_id
"""

CUSTOMER_PROFILE_SQL = """
WITH pairs AS (
    SELECT c.subscriber_id, o.order_id, o.order_purchase_timestamp
    FROM shop_orders o JOIN customer_list c ON o.customer_trx_id = c.customer_trx_id),
paid AS (
    SELECT pr.subscriber_id, sum(p.payment_value) AS value
    FROM pairs pr JOIN order_payments p ON pr.order_id = p.order_id GROUP BY pr.subscriber_id)
SELECT pr.subscriber_id, count(*) AS total_orders,
       CASE WHEN count(*) = 1 THEN 'One-Time' ELSE 'Recurrent' END AS customer_type,
       CAST(any_value(pd.value) AS DECIMAL(22,2)) AS lifetime_value,
       min(pr.order_purchase_timestamp) AS first_purchase, max(pr.order_purchase_timestamp) AS last_purchase
FROM pairs pr LEFT JOIN paid pd ON pr.subscriber_id = pd.subscriber_id
GROUP BY pr.subscriber_id
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH profile AS ({CUSTOMER_PROFILE_SQL})
SELECT subscriber_id,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY coalesce(lifetime_value, 0)) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM profile
"""

CUSTOMER_RETENTION_SQL = """
WITH bought AS (
    SELECT c.subscriber_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
    FROM shop_orders o JOIN customer_list c ON o.customer_trx_id = c.customer_trx_id),
cohorts AS (SELECT subscriber_id, min(month) AS cohort_month FROM bought GROUP BY subscriber_id),
sizes AS (SELECT cohort_month, count(*) AS customers FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, b.month) AS INTEGER) AS months_later,
       count(DISTINCT b.subscriber_id) AS active_customers, 100.0 * count(DISTINCT b.subscriber_id) / any_value(s.customers)
       AS percent_active
FROM bought b JOIN cohorts USING (subscriber_id) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2 ORDER BY 1, 2
"""
