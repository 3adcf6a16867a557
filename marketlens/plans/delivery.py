"""Delivery and freight reports.

Times are differences of zone-less timestamps in microseconds, summed as decimals (a ``long`` sum of spans overflows
at scale, and an interval mean overflows sooner) and reported as seconds. An order weighs once per item, as in the
plain join of orders and items. Spans are computed per order and joined to the item rows, which are shuffled
at most once; the per-seller, per-product or per-country sums that follow combine map-side, so a busy seller is
reduced before its rows move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import sql_text
from marketlens.functions.exact import mean_seconds, micros_between, percent, ratio_double, sum_micros
from marketlens.operators.joins import join_measured
from marketlens.operators.pairs import order_spans
from marketlens.operators.prepare import CLEAN_GEOLOCATIONS_SQL, DEDUPE_CUSTOMERS_SQL
from marketlens.operators.ranking import top_k
from marketlens.plans.sellers import known_sellers, seller_months
from marketlens.sources.tables import Tables

_CATEGORY = "product_category_name"


def category_deliveries(t: Tables) -> DataFrame:
    """Per category and purchase ``month``: ``_items`` of delivered orders, sum and number of their delivery times, and
    their largest delay (shared by the category reports)."""
    return t.derived("category_deliveries", lambda: _category_deliveries(t))


def _category_deliveries(t: Tables) -> DataFrame:
    per_product = (t.items.select("order_id", "product_id").join(order_spans(t.orders, delivered_only=True), "order_id")
                   .groupBy("product_id", F.col("_month").alias("month"))
                   .agg(F.count(F.lit(1)).alias("_items"), sum_micros("_delivery_us").alias("_sum_us"),
                        F.count("_delivery_us").alias("_n"), F.max("_delay_us").alias("_max_us")))
    return (per_product.join(t.products.select("product_id", _CATEGORY), "product_id").groupBy(_CATEGORY, "month")
            .agg(*(F.sum(c).alias(c) for c in ("_items", "_sum_us", "_n")), F.max("_max_us").alias("_max_us")))


def seller_deliveries(t: Tables) -> DataFrame:
    """The delivery sums and counts of ``seller_months`` per seller, over all months (shared by the seller reports)."""
    sums = ("_sum_us", "_n", "_delay_us", "_delays", "_delivered", "_late_us", "_delivered_late", "_arrived", "_late")
    return t.derived("seller_deliveries", lambda: seller_months(t).groupBy("seller_id").agg(*(F.sum(c).alias(c) for c in sums)))


def delivery_time_by_category(t: Tables) -> DataFrame:
    """Mean seconds from purchase to arrival per category, delivered orders, fastest first (NULL last)."""
    per_cat = category_deliveries(t).groupBy(F.col(_CATEGORY).alias("product_category"))
    return (per_cat.agg(mean_seconds(F.sum("_sum_us"), F.sum("_n")).alias("average_delivery_time"))
            .orderBy(F.col("average_delivery_time").asc_nulls_last(), F.col("product_category").asc_nulls_last()))


def delivery_time_by_seller_country(t: Tables) -> DataFrame:
    """Mean seconds from purchase to arrival per seller country, any status, fastest first (NULL last)."""
    per_seller = seller_deliveries(t).join(t.sellers.select("seller_id", "seller_country"), "seller_id")
    return (per_seller.groupBy("seller_country").agg(mean_seconds(F.sum("_sum_us"), F.sum("_n")).alias("avg_delivery_time"))
            .orderBy(F.col("avg_delivery_time").asc_nulls_last(), F.col("seller_country").asc_nulls_last()))


def max_delay_by_category(t: Tables) -> DataFrame:
    """Largest arrival minus estimate, in seconds, per category over delivered orders (NULL first)."""
    return (category_deliveries(t).groupBy(_CATEGORY).agg((F.max("_max_us") / 1000000).cast("double").alias("max_delay"))
            .orderBy(F.col("max_delay").desc_nulls_first(), F.col(_CATEGORY).asc_nulls_last()))


def seller_mean_delay(t: Tables) -> DataFrame:
    """Mean arrival minus estimate, in seconds, per seller over delivered orders; early is negative (NULL first)."""
    return (known_sellers(seller_deliveries(t).where(F.col("_delivered") > 0), t)
            .select("seller_id", mean_seconds("_delay_us", "_delays").alias("avg_delay"))
            .orderBy(F.col("avg_delay").desc_nulls_first(), F.col("seller_id").asc_nulls_last()))


def seller_mean_delay_when_late(t: Tables) -> DataFrame:
    """Mean arrival minus estimate, in seconds, per seller over delivered orders that arrived late."""
    return (known_sellers(seller_deliveries(t).where(F.col("_delivered_late") > 0), t)
            .select("seller_id", mean_seconds("_late_us", "_delivered_late").alias("avg_delay"))
            .orderBy(F.col("avg_delay").desc_nulls_first(), F.col("seller_id").asc_nulls_last()))


def late_delivery_rate(t: Tables) -> DataFrame:
    """Percent of orders with an arrival time, any status, that arrived strictly after the estimate, to 2 places."""
    arrived = t.orders.where(F.col("order_delivered_customer_date").isNotNull())
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    return arrived.agg(percent(F.count_if(late), F.count(F.lit(1)), 2).alias("late_delivery_percentage"))


def late_rate_by_seller(t: Tables) -> DataFrame:
    """Percent of a seller's items with an arrival time that arrived late, any status, not rounded."""
    return (known_sellers(seller_deliveries(t).where(F.col("_arrived") > 0), t)
            .select("seller_id", ratio_double(F.col("_late") * 100, "_arrived").alias("percent_late"))
            .orderBy(F.col("percent_late").desc_nulls_last(), F.col("seller_id").asc_nulls_last()))


def _freight(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.sum("freight_value").alias("_s"), F.count("freight_value").alias("_c"))


def freight_by_seller_country(t: Tables) -> DataFrame:
    """Mean item freight per seller country, not rounded, highest first."""
    per_country = (_freight(t.items, "seller_id").join(t.sellers.select("seller_id", "seller_country"), "seller_id")
                   .groupBy("seller_country").agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c")))
    return (per_country.select("seller_country", ratio_double("_s", "_c").alias("mean_freight_value"))
            .orderBy(F.col("mean_freight_value").desc_nulls_last(), F.col("seller_country").asc_nulls_last()))


def freight_by_customer_country(t: Tables) -> DataFrame:
    """Mean item freight per customer country over the orders kept for clean customers."""
    per_order = _freight(t.items, "order_id")
    kept = (t.orders.select("order_id", "customer_trx_id")
            .join(t.clean_customers.select("customer_trx_id", F.col("customer_country").alias("country")),
                  "customer_trx_id"))
    per_country = (per_order.join(kept, "order_id")
                   .groupBy("country").agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c")))
    return (per_country.select("country", ratio_double("_s", "_c").alias("mean_freight_value"))
            .orderBy(F.col("mean_freight_value").desc_nulls_last(), F.col("country").asc_nulls_last()))


def top_orders_by_freight(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` orders with the largest total item freight."""
    totals = t.items.groupBy("order_id").agg(F.sum("freight_value").alias("order_freight_value"))
    return top_k(totals, n, F.col("order_freight_value").desc_nulls_last(), F.col("order_id").asc_nulls_last())


EARTH_RADIUS_KM = 6371


def great_circle_km(latitude: str, longitude: str, to_latitude: str, to_longitude: str) -> Column:
    """Distance between two places in degrees on a sphere; NULL if a coordinate is."""
    a, b, c, d = (F.radians(F.col(x)) for x in (latitude, longitude, to_latitude, to_longitude))
    square = F.pow(F.sin((c - a) / 2), 2) + F.cos(a) * F.cos(c) * F.pow(F.sin((d - b) / 2), 2)
    return F.when(square.isNotNull(), F.asin(F.least(F.sqrt(square), F.lit(1.0))) * 2 * EARTH_RADIUS_KM)


def place_positions(t: Tables) -> DataFrame:
    """Mean position of each place, a postal code with a city, over its locations with both coordinates."""
    located = t.clean_geolocations.where(F.col("geo_lat").isNotNull() & F.col("geo_lon").isNotNull())
    return located.groupBy(F.col("geo_postal_code").alias("postal_code"), F.col("geolocation_city").alias("city")).agg(
        F.avg(F.col("geo_lat").cast("double")).alias("latitude"), F.avg(F.col("geo_lon").cast("double")).alias("longitude"))


def delivery_lanes(t: Tables) -> DataFrame:
    """Items, freight, delivery time, late share and distance per pair of seller and customer country.

    Every match of an item with a raw customer row counts, whatever the order's status. Items are summed per seller and
    customer place before they meet sellers and positions: that is all a distance depends on, and a busy seller is left
    with one row for each place it sends to. Items of unknown places are skipped in the distance alone.
    """
    arrived = F.col("order_delivered_customer_date")
    place = ["customer_country", "customer_postal_code", "customer_city"]
    orders = t.orders.select("order_id", "customer_trx_id", micros_between("order_purchase_timestamp", arrived).alias("_us"),
                             (arrived > F.col("order_estimated_delivery_date")).cast("int").alias("_late"))
    bought = orders.join(t.customers.select("customer_trx_id", *place), "customer_trx_id").drop("customer_trx_id")
    sent = (t.items.select("order_id", "seller_id", "freight_value").join(bought, "order_id").groupBy("seller_id", *place)
            .agg(F.count(F.lit(1)).alias("_items"), F.sum("freight_value").alias("_freight"), F.count("freight_value").alias("_freights"),
                 sum_micros("_us").alias("_us"), F.count("_us").alias("_arrived"), F.sum("_late").alias("_late")))
    sellers = t.sellers.select("seller_id", "seller_country", "seller_postal_code", "seller_city")
    lanes, positions = sent.join(sellers, "seller_id"), place_positions(t).checkpoint(eager=True)
    for side in ("seller", "customer"):
        own = positions.select(F.col("postal_code").alias(f"{side}_postal_code"), F.col("city").alias(f"{side}_city"),
                               F.col("latitude").alias(f"_{side}_latitude"), F.col("longitude").alias(f"_{side}_longitude"))
        lanes = join_measured(lanes, own, [f"{side}_postal_code", f"{side}_city"], "left")
    km = great_circle_km("_seller_latitude", "_seller_longitude", "_customer_latitude", "_customer_longitude")
    return lanes.withColumn("_km", km).groupBy("seller_country", "customer_country").agg(
        F.sum("_items").alias("items"), ratio_double(F.sum("_freight"), F.sum("_freights")).alias("mean_freight_value"),
        mean_seconds(F.sum("_us"), F.sum("_arrived")).alias("mean_delivery_time"),
        ratio_double(F.sum("_late") * 100, F.sum("_arrived")).alias("percent_late"),
        ratio_double(F.sum(F.col("_km") * F.col("_items")), F.sum(F.when(F.col("_km").isNotNull(), F.col("_items")))).alias("mean_distance_km"))


# The reports above stated in plain SQL (DuckDB dialect), joining orders and items row by row.

_DELIVERY_US = sql_text.micros("o.order_purchase_timestamp", "o.order_delivered_customer_date")
_DELAY_US = sql_text.micros("o.order_estimated_delivery_date", "o.order_delivered_customer_date")
_ORDER_ITEMS = "shop_orders o JOIN order_items i ON o.order_id = i.order_id"

DELIVERY_TIME_BY_CATEGORY_SQL = f"""
SELECT p.product_category_name AS product_category, avg({_DELIVERY_US}) / 1000000.0 AS average_delivery_time
FROM {_ORDER_ITEMS} JOIN products p ON i.product_id = p.product_id
WHERE o.order_status = 'delivered'
GROUP BY 1 ORDER BY average_delivery_time ASC NULLS LAST, 1
"""

DELIVERY_TIME_BY_SELLER_COUNTRY_SQL = f"""
SELECT s.seller_country, avg({_DELIVERY_US}) / 1000000.0 AS avg_delivery_time
FROM {_ORDER_ITEMS} JOIN sellers_list s ON i.seller_id = s.seller_id
GROUP BY 1 ORDER BY avg_delivery_time ASC NULLS LAST, 1
"""

MAX_DELAY_BY_CATEGORY_SQL = f"""
SELECT p.product_category_name, max({_DELAY_US}) / 1000000.0 AS max_delay
FROM {_ORDER_ITEMS} JOIN products p ON i.product_id = p.product_id
WHERE o.order_status = 'delivered'
GROUP BY 1 ORDER BY max_delay DESC NULLS FIRST, 1
"""

SELLER_MEAN_DELAY_SQL = f"""
SELECT i.seller_id, avg({_DELAY_US}) / 1000000.0 AS avg_delay
FROM {_ORDER_ITEMS} JOIN sellers_list s ON i.seller_id = s.seller_id
WHERE o.order_status = 'delivered'
GROUP BY 1 ORDER BY avg_delay DESC NULLS FIRST, 1
"""

SELLER_MEAN_DELAY_WHEN_LATE_SQL = f"""
SELECT i.seller_id, avg({_DELAY_US}) / 1000000.0 AS avg_delay
FROM {_ORDER_ITEMS} JOIN sellers_list s ON i.seller_id = s.seller_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date > o.order_estimated_delivery_date
GROUP BY 1 ORDER BY avg_delay DESC, 1
"""

LATE_DELIVERY_RATE_SQL = f"""
SELECT {sql_text.round_ratio("100 * count(*) FILTER (WHERE order_delivered_customer_date > "
                             "order_estimated_delivery_date)", "count(*)", 2)} AS late_delivery_percentage
FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL
"""

LATE_RATE_BY_SELLER_SQL = f"""
SELECT i.seller_id,
       100.0 * count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) / count(*)
           AS percent_late
FROM {_ORDER_ITEMS} JOIN sellers_list s ON i.seller_id = s.seller_id
WHERE o.order_delivered_customer_date IS NOT NULL
GROUP BY 1 ORDER BY percent_late DESC, 1
"""

FREIGHT_BY_SELLER_COUNTRY_SQL = """
SELECT s.seller_country, avg(i.freight_value) AS mean_freight_value
FROM order_items i JOIN sellers_list s ON i.seller_id = s.seller_id
GROUP BY 1 ORDER BY mean_freight_value DESC, 1
"""

FREIGHT_BY_CUSTOMER_COUNTRY_SQL = f"""
WITH clean AS ({DEDUPE_CUSTOMERS_SQL})
SELECT c.customer_country AS country, avg(i.freight_value) AS mean_freight_value
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id JOIN clean c ON o.customer_trx_id = c.customer_trx_id
GROUP BY 1 ORDER BY mean_freight_value DESC, 1
"""

TOP_ORDERS_BY_FREIGHT_SQL = """
SELECT order_id, CAST(sum(freight_value) AS DECIMAL(22,2)) AS order_freight_value
FROM order_items GROUP BY order_id ORDER BY order_freight_value DESC, order_id LIMIT 10
"""

DELIVERY_LANES_SQL = f"""
WITH places AS (
    SELECT geo_postal_code AS code, geolocation_city AS city, avg(CAST(geo_lat AS DOUBLE)) AS lat, avg(CAST(geo_lon AS DOUBLE)) AS lon
    FROM ({CLEAN_GEOLOCATIONS_SQL}) g WHERE geo_lat IS NOT NULL AND geo_lon IS NOT NULL GROUP BY 1, 2)
SELECT s.seller_country, c.customer_country, count(*) AS items, avg(i.freight_value) AS mean_freight_value,
       avg({sql_text.micros("o.order_purchase_timestamp", "o.order_delivered_customer_date")}) / 1e6 AS mean_delivery_time,
       100.0 * avg(CAST(o.order_delivered_customer_date > o.order_estimated_delivery_date AS INTEGER)) AS percent_late,
       avg(CASE WHEN a.lat IS NOT NULL AND b.lat IS NOT NULL THEN 6371 * acos(least(1, greatest(-1,
           sin(radians(a.lat)) * sin(radians(b.lat))
           + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lon - b.lon))))) END) AS mean_distance_km
FROM order_items i JOIN sellers_list s ON i.seller_id = s.seller_id JOIN shop_orders o ON i.order_id = o.order_id
JOIN customer_list c ON o.customer_trx_id = c.customer_trx_id
LEFT JOIN places a ON a.code = s.seller_postal_code AND a.city = s.seller_city
LEFT JOIN places b ON b.code = c.customer_postal_code AND b.city = c.customer_city
GROUP BY 1, 2
"""
