"""Per-order building blocks for metrics over (review, item) pairs and over items of an order.

Several reports weigh a review once for every item of its order: they join reviews to items on ``order_id``, a
many-to-many join. Materializing those pairs multiplies rows, and a large order multiplies them quadratically.
Instead the reviews are first reduced to one row per order (score sum, number of scores, number of rows with a given
score). A group's pair metric then follows from the items alone: an item of order ``o`` contributes ``sum_o`` to the
score sum and ``n_o`` to the pair count. The join of item rows with one row per order never multiplies rows; the
items, the largest table, are shuffled once (by ``order_id``, or not at all when the per-order side is broadcast),
and the per-group sums that follow combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.exact import micros_between, month_start


def review_totals(reviews: DataFrame, score: int | None = None) -> DataFrame:
    """One row per reviewed order: ``_pairs`` review rows, ``_scored`` non-NULL scores, ``_score_sum``, and
    ``_at_score`` rows whose score equals ``score`` (0 when ``score`` is None)."""
    at_score = F.count_if(F.col("review_score") == score) if score is not None else F.lit(0).cast("bigint")
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.count("review_score").alias("_scored"),
        F.sum("review_score").alias("_score_sum"),
        at_score.alias("_at_score"),
    )


def order_review_totals(t) -> DataFrame:
    """``review_totals`` of the review table with one-star counts, shared by every report of a ``Tables``."""
    return t.derived("order_review_totals", lambda: review_totals(t.reviews, 1))


def pair_sums(items: DataFrame, totals: DataFrame, group: list[str]) -> DataFrame:
    """Sum review totals over (review, item) pairs per ``group``.

    ``items`` holds item rows (repeated rows count again) with ``order_id`` and the ``group`` columns; ``totals`` is
    ``review_totals``. Returns ``group`` with ``_scored``, ``_score_sum`` and ``_at_score`` summed over all pairs.
    """
    return (items.select("order_id", *group).join(totals, "order_id")
            .groupBy(*group)
            .agg(F.sum("_scored").alias("_scored"),
                 F.sum("_score_sum").alias("_score_sum"),
                 F.sum("_at_score").alias("_at_score")))


def order_spans(orders: DataFrame, delivered_only: bool) -> DataFrame:
    """Per order: microseconds from purchase to arrival and from the estimate to arrival, the late flag, whether it is
    delivered, and the month of purchase.

    Late means arrival strictly after the estimate. Orders without arrival keep NULL spans.
    """
    src = orders.where(F.col("order_status") == "delivered") if delivered_only else orders
    arrived = F.col("order_delivered_customer_date")
    return src.select(
        "order_id",
        micros_between("order_purchase_timestamp", arrived).alias("_delivery_us"),
        micros_between("order_estimated_delivery_date", arrived).alias("_delay_us"),
        (arrived > F.col("order_estimated_delivery_date")).alias("_late"),
        (F.col("order_status") == "delivered").alias("_delivered"),
        month_start("order_purchase_timestamp").alias("_month"),
    )
