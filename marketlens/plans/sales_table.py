"""The sales table that analysts and dashboards query: one row per sold item with the facts around it.

Every source is brought to one row per key before it is joined, so repeated rows of items, reviews or customers never
multiply a sale. The facts of an order are joined to it first; items then meet them in a single join on ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources.tables import Tables, new_version, publish

#: The column by which the stored table is split into folders.
MONTH = "purchase_month"


def sales(t: Tables) -> DataFrame:
    """One row per item of an order; facts without a match are NULL.

    ``late`` compares arrival with the estimate and is NULL before arrival. Where customer rows of one transaction
    name different subscribers or countries, that column is NULL. The review score is the plain mean of the order's
    reviews.
    """
    def if_alone(column: str):
        return F.when(F.min(column) == F.max(column), F.min(column)).alias(column)

    buyers = (t.customers.where("customer_trx_id is not null").groupBy("customer_trx_id")
              .agg(if_alone("subscriber_id"), if_alone("customer_country")))
    scores = (t.reviews.select("order_id", "review_id", "review_score").dropDuplicates(["order_id", "review_id"])
              .groupBy("order_id").agg(F.avg("review_score").alias("mean_review_score")))
    orders = t.orders.select(
        "order_id", "customer_trx_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
        "order_estimated_delivery_date",
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late"))
    items = (t.items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
             .dropDuplicates(["order_id", "order_item_id"]))
    return (items.join(orders.join(buyers, "customer_trx_id", "left"), "order_id", "left")
            .join(scores, "order_id", "left")
            .join(t.products.select("product_id", "product_category_name"), "product_id", "left")
            .join(t.sellers.select("seller_id", "seller_country"), "seller_id", "left")
            .select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", "order_status",
                    "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date", "late",
                    "product_category_name", "seller_country", "subscriber_id", "customer_country", "mean_review_score"))


def build_sales_table(t: Tables, output_root: str) -> DataFrame:
    """Store ``sales`` under ``output_root`` in place of earlier output, and return the stored table.

    Each purchase month has a folder of its own, so a filter on ``purchase_month`` reads only that month. Rows are sorted
    into ranges of months and orders before the write: a month has few files, and a busy one is written by several tasks.
    """
    found = sales(t)
    folder = new_version(output_root)
    (found.withColumn(MONTH, F.trunc("order_purchase_timestamp", "month")).repartitionByRange(MONTH, "order_id")
     .write.partitionBy(MONTH).parquet(f"{folder}/sales"))
    publish(t.spark, folder)
    return t.spark.read.schema(found.schema).parquet(f"{folder}/sales").select(*found.columns)


# The sales table stated in plain SQL (DuckDB dialect).

SALES_SQL = """
WITH items AS (
    SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value FROM order_items),
buyers AS (
    SELECT customer_trx_id,
           CASE WHEN count(DISTINCT subscriber_id) = 1 THEN any_value(subscriber_id) END AS subscriber_id,
           CASE WHEN count(DISTINCT customer_country) = 1 THEN any_value(customer_country) END AS customer_country
    FROM customer_list GROUP BY customer_trx_id),
scores AS (
    SELECT order_id, avg(review_score) AS mean_review_score
    FROM (SELECT DISTINCT order_id, review_id, review_score FROM order_reviews) GROUP BY order_id)
SELECT i.*, o.order_status, o.order_purchase_timestamp, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       o.order_delivered_customer_date > o.order_estimated_delivery_date AS late,
       p.product_category_name, s.seller_country, b.subscriber_id, b.customer_country, r.mean_review_score
FROM items i
LEFT JOIN shop_orders o ON o.order_id = i.order_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN sellers_list s ON s.seller_id = i.seller_id
LEFT JOIN buyers b ON b.customer_trx_id = o.customer_trx_id
LEFT JOIN scores r ON r.order_id = i.order_id
"""
