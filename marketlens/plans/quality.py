"""Data-quality reports: uncategorized products and reviews dated before their purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import join_measured
from marketlens.sources.tables import Tables

MISSING_CATEGORY = "#N/A"
MAX_MARKED = 500_000  # marked products that are sent to all tasks, well under 100 MB


def uncategorized_product_count(t: Tables, marker: str = MISSING_CATEGORY) -> DataFrame:
    """Number of products whose category text equals ``marker`` exactly; NULL does not match."""
    return (t.products.where(F.col("product_category_name") == marker)
            .agg(F.count(F.lit(1)).alias("count")))


def uncategorized_product_sellers(t: Tables, marker: str = MISSING_CATEGORY) -> DataFrame:
    """One row per sale of a product marked ``marker``, with the seller's name; repeated rows stay.

    Few products are marked, so they are sent to the items, of which only their sales then move.
    """
    marked = t.products.where(F.col("product_category_name") == marker).select("product_id", "product_category_name")
    sales = join_measured(t.items.select("product_id", "seller_id"), marked, "product_id", max_rows=MAX_MARKED)
    return (sales.join(t.sellers.select("seller_id", "seller_name"), "seller_id")
            .select("product_id", "product_category_name", "seller_name"))


def reviews_before_purchase(t: Tables) -> DataFrame:
    """Reviews with a comment (empty text counts) created strictly before their order's purchase time."""
    reviews = (t.reviews.where(F.col("review_comment_message_en").isNotNull())
               .select("order_id", "review_score", "review_comment_message_en", "review_creation_date"))
    orders = t.orders.select("order_id", "order_purchase_timestamp")
    return (reviews.join(orders, "order_id")
            .where(F.col("review_creation_date") < F.col("order_purchase_timestamp"))
            .select("order_id", "review_score", "review_comment_message_en"))


# The reports above stated in plain SQL (DuckDB dialect); the tests compare each plan with its statement.

UNCATEGORIZED_PRODUCT_COUNT_SQL = "SELECT count(*) AS count FROM products WHERE product_category_name = '#N/A'"

UNCATEGORIZED_PRODUCT_SELLERS_SQL = """
SELECT p.product_id, p.product_category_name, s.seller_name
FROM products p JOIN order_items i ON p.product_id = i.product_id JOIN sellers_list s ON i.seller_id = s.seller_id
WHERE p.product_category_name = '#N/A'
"""

REVIEWS_BEFORE_PURCHASE_SQL = """
SELECT r.order_id, r.review_score, r.review_comment_message_en
FROM order_reviews r JOIN shop_orders o ON r.order_id = o.order_id
WHERE r.review_creation_date < o.order_purchase_timestamp AND r.review_comment_message_en IS NOT NULL
"""
