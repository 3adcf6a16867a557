"""Review reports. A review is weighed once per item of its order, as a plain join of reviews and items on
``order_id`` does; ``operators.pairs`` computes those pair metrics from per-order totals without materializing the pairs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import sql_text
from marketlens.functions.exact import month_start, ratio_double, round_mean
from marketlens.operators.pairs import order_review_totals, pair_sums, review_totals
from marketlens.operators.ranking import top_k
from marketlens.plans.sellers import known_sellers
from marketlens.sources.tables import Tables

_CATEGORY = "product_category_name"


def seller_review_sums(t: Tables, score: int | None = None) -> DataFrame:
    """Per listed seller: pair count, score sum and pairs at ``score``, over (review, item) pairs."""
    def sums(totals: DataFrame) -> DataFrame:
        return known_sellers(pair_sums(t.items, totals, ["seller_id"]), t)

    if score in (None, 1):
        return t.derived("seller_review_sums", lambda: sums(order_review_totals(t)))
    return sums(review_totals(t.reviews, score))


def product_review_sums(t: Tables) -> DataFrame:
    """Per product with a known category: pair count and score sum, over (review, item) pairs."""
    return t.derived("product_review_sums", lambda: pair_sums(t.items, order_review_totals(t), ["product_id"])
                     .join(t.products.select("product_id", _CATEGORY), "product_id"))


def mean_review_score(t: Tables) -> DataFrame:
    """Mean review score over all review rows, not rounded."""
    s = F.col("review_score")
    return t.reviews.agg(ratio_double(F.sum(s), F.count(s)).alias("avg"))


def review_score_distribution(t: Tables) -> DataFrame:
    """Number of review rows per score, ascending by score."""
    return (t.reviews.groupBy("review_score").agg(F.count(F.lit(1)).alias("number_reviews"))
            .orderBy(F.col("review_score").asc_nulls_last()))


def review_score_by_delivery_lateness(t: Tables) -> DataFrame:
    """Review rows and their mean score by how many days, rounded up, delivered orders arrived after the estimate."""
    late = F.ceil(F.expr("timestampdiff(MICROSECOND, order_estimated_delivery_date, order_delivered_customer_date)")
                  / F.lit(86_400_000_000.0))
    delivered = (t.orders.where(F.col("order_status") == "delivered").select("order_id", late.alias("days"))
                 .where(F.col("days").isNotNull()))
    lateness = (F.when(F.col("days") < 0, "early").when(F.col("days") == 0, "on time").when(F.col("days") <= 3, "1-3")
                .when(F.col("days") <= 7, "4-7").otherwise("8+"))
    score = F.col("review_score")
    return (t.reviews.select("order_id", "review_score").join(delivered, "order_id")
            .groupBy(lateness.alias("lateness"))
            .agg(F.count(F.lit(1)).alias("reviews"), ratio_double(F.sum(score), F.count(score)).alias("mean_review_score")))


def top_products_by_review(t: Tables, n: int = 20) -> DataFrame:
    """The ``n`` products with the best mean score of their orders' reviews, rounded to 3 places before sorting."""
    scored = product_review_sums(t).select(
        "product_id", _CATEGORY, round_mean("_score_sum", "_scored", 3, precision=10).alias("average_review"))
    return top_k(scored, n, F.col("average_review").desc_nulls_last(), F.col("product_id").asc_nulls_last())


def top_categories_by_review(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` categories with the best mean review score over (review, item) pairs, rounded to 3 places."""
    per_cat = product_review_sums(t).groupBy(_CATEGORY).agg(F.sum("_score_sum").alias("s"),
                                                             F.sum("_scored").alias("c"))
    scored = per_cat.select(_CATEGORY, round_mean("s", "c", 3, precision=10).alias("average_review"))
    return top_k(scored, n, F.col("average_review").desc_nulls_last(), F.col(_CATEGORY).asc_nulls_last())


def one_star_reviews_by_seller(t: Tables, score: int = 1) -> DataFrame:
    """Number of (review with ``score``, item) pairs per seller, most first."""
    return (seller_review_sums(t, score).where(F.col("_at_score") > 0)
            .select("seller_id", F.col("_at_score").cast("bigint").alias("total_one_star_reviews"))
            .orderBy(F.desc("total_one_star_reviews"), F.col("seller_id").asc_nulls_last()))


def seller_ratings(t: Tables) -> DataFrame:
    """Mean review score per seller over (review, item) pairs, not rounded, best first."""
    return (seller_review_sums(t).where(F.col("_scored") > 0)
            .select("seller_id", ratio_double("_score_sum", "_scored").alias("avg_rating"))
            .orderBy(F.col("avg_rating").desc_nulls_last(), F.col("seller_id").asc_nulls_last()))


def best_rated_sellers(t: Tables) -> DataFrame:
    """Seller ratings, best first, under the name of the best-rated list; the same result as ``seller_ratings``."""
    return seller_ratings(t)


def _rounded_seller_scores(t: Tables) -> DataFrame:
    return (seller_review_sums(t).where(F.col("_scored") > 0)
            .select("seller_id", round_mean("_score_sum", "_scored", 3, precision=10).alias("avg_score")))


def worst_rated_sellers(t: Tables, n: int = 5) -> DataFrame:
    """The ``n`` sellers with the lowest mean score, rounded to 3 places before sorting."""
    return top_k(_rounded_seller_scores(t), n, F.col("avg_score").asc_nulls_last(),
                 F.col("seller_id").asc_nulls_last())


def sellers_below_rating(t: Tables, threshold: float | str | Decimal = "2.2") -> DataFrame:
    """Sellers whose mean score, rounded to 3 places, is strictly below ``threshold`` (compared as a decimal)."""
    limit = F.lit(Decimal(str(threshold)))
    return _rounded_seller_scores(t).where(F.col("avg_score") < limit)


def review_word_scores(t: Tables) -> DataFrame:
    """Every word of the review comments with the number of reviews that hold it, one-star ones among them, and their
    mean score.

    A word is a run of letters and combining marks that begins with a letter, in lower case. A review counts once for each
    of its words, however often it holds it. The counts combine before they move, so common words are no burden.
    """
    words = F.regexp_extract_all(F.lower("review_comment_message_en"), F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0))
    score = F.col("review_score")
    return (t.reviews.select(F.explode(F.array_distinct(words)).alias("word"), "review_score").groupBy("word")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(score == 1).alias("one_star_reviews"),
                 ratio_double(F.sum(score), F.count(score)).alias("mean_review_score")))


def seller_rating_trend(t: Tables, threshold: float | str | Decimal = "2.2") -> DataFrame:
    """Per seller and month of review: pairs of reviews and items, their mean score, the mean over all months so far,
    and whether that running mean is strictly below ``threshold``.

    Scores are summed per order and month, then per seller and month. Running sums need only those rows, at most one for
    each month of a seller. Both means are rounded once, to 3 places.
    """
    month = month_start("review_creation_date").alias("month")
    per_order = t.reviews.groupBy("order_id", month).agg(
        F.count(F.lit(1)).alias("_pairs"), F.count("review_score").alias("_scored"), F.sum("review_score").alias("_sum"))
    months = (t.items.select("order_id", "seller_id").join(per_order, "order_id").groupBy("seller_id", "month")
              .agg(*(F.sum(name).alias(name) for name in ("_pairs", "_scored", "_sum"))))
    so_far = Window.partitionBy("seller_id").orderBy("month")
    running = round_mean(F.sum("_sum").over(so_far), F.sum("_scored").over(so_far), 3, precision=10)
    return (known_sellers(months, t)
            .select("seller_id", "month", F.col("_pairs").alias("reviews"), round_mean("_sum", "_scored", 3, precision=10).alias("month_score"),
                    running.alias("running_score"))
            .withColumn("below_threshold", F.coalesce(F.col("running_score") < F.lit(Decimal(str(threshold))), F.lit(False)))
            .orderBy("seller_id", "month"))


# The reports above stated in plain SQL (DuckDB dialect), building the (review, item) pairs explicitly.

_SELLER_PAIRS = """
order_reviews r JOIN order_items i ON r.order_id = i.order_id JOIN sellers_list s ON i.seller_id = s.seller_id
"""
_PRODUCT_PAIRS = """
order_reviews r JOIN order_items i ON r.order_id = i.order_id JOIN products p ON i.product_id = p.product_id
"""
_ROUNDED_SCORE = sql_text.round_ratio("sum(r.review_score)", "count(r.review_score)", 3, 10)

MEAN_REVIEW_SCORE_SQL = 'SELECT avg(review_score) AS "avg" FROM order_reviews'

REVIEW_SCORE_DISTRIBUTION_SQL = """
SELECT review_score, count(*) AS number_reviews FROM order_reviews
GROUP BY review_score ORDER BY review_score ASC NULLS LAST
"""

TOP_PRODUCTS_BY_REVIEW_SQL = f"""
SELECT i.product_id, any_value(p.product_category_name) AS product_category_name, {_ROUNDED_SCORE} AS average_review
FROM {_PRODUCT_PAIRS} GROUP BY i.product_id ORDER BY average_review DESC NULLS LAST, i.product_id LIMIT 20
"""

TOP_CATEGORIES_BY_REVIEW_SQL = f"""
SELECT p.product_category_name, {_ROUNDED_SCORE} AS average_review
FROM {_PRODUCT_PAIRS} GROUP BY 1 ORDER BY average_review DESC NULLS LAST, 1 LIMIT 10
"""

ONE_STAR_REVIEWS_BY_SELLER_SQL = f"""
SELECT i.seller_id, count(*) AS total_one_star_reviews
FROM {_SELLER_PAIRS} WHERE r.review_score = 1
GROUP BY i.seller_id ORDER BY total_one_star_reviews DESC, i.seller_id
"""

SELLER_RATINGS_SQL = f"""
SELECT i.seller_id, avg(r.review_score) AS avg_rating
FROM {_SELLER_PAIRS} GROUP BY i.seller_id ORDER BY avg_rating DESC, i.seller_id
"""

BEST_RATED_SELLERS_SQL = SELLER_RATINGS_SQL

WORST_RATED_SELLERS_SQL = f"""
SELECT i.seller_id, {_ROUNDED_SCORE} AS avg_score
FROM {_SELLER_PAIRS} GROUP BY i.seller_id ORDER BY avg_score ASC, i.seller_id LIMIT 5
"""

SELLERS_BELOW_RATING_SQL = f"""
SELECT * FROM (SELECT i.seller_id, {_ROUNDED_SCORE} AS avg_score FROM {_SELLER_PAIRS} GROUP BY i.seller_id) s
WHERE avg_score < CAST(2.2 AS DECIMAL(10,3))
"""

REVIEW_SCORE_BY_DELIVERY_LATENESS_SQL = """
WITH late AS (
  SELECT order_id, ceil(epoch_us(order_delivered_customer_date) / 86400000000.0
                        - epoch_us(order_estimated_delivery_date) / 86400000000.0) AS days
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
)
SELECT CASE WHEN days < 0 THEN 'early' WHEN days = 0 THEN 'on time' WHEN days <= 3 THEN '1-3'
            WHEN days <= 7 THEN '4-7' ELSE '8+' END AS lateness,
       count(*) AS reviews, avg(review_score) AS mean_review_score
FROM late JOIN order_reviews USING (order_id)
WHERE days IS NOT NULL
GROUP BY 1
"""

REVIEW_WORD_SCORES_SQL = r"""
WITH words AS (
    SELECT unnest(list_distinct(regexp_extract_all(lower(review_comment_message_en), '\p{L}[\p{L}\p{M}]*'))) AS word, review_score
    FROM order_reviews)
SELECT word, count(*) AS reviews, count(*) FILTER (review_score = 1) AS one_star_reviews, avg(review_score) AS mean_review_score
FROM words GROUP BY word
"""

_RUNNING = "OVER (PARTITION BY seller_id ORDER BY month)"
SELLER_RATING_TREND_SQL = f"""
WITH months AS (
    SELECT i.seller_id, {sql_text.month_start("r.review_creation_date")} AS month, count(*) AS reviews,
           count(r.review_score) AS scored, sum(r.review_score) AS total
    FROM {_SELLER_PAIRS} GROUP BY 1, 2),
summed AS (SELECT *, sum(total) {_RUNNING} AS all_total, sum(scored) {_RUNNING} AS all_scored FROM months)
SELECT seller_id, month, reviews, {sql_text.round_ratio("total", "scored", 3, 10)} AS month_score,
       {sql_text.round_ratio("all_total", "all_scored", 3, 10)} AS running_score,
       coalesce(running_score < CAST(2.2 AS DECIMAL(10,3)), false) AS below_threshold
FROM summed ORDER BY seller_id, month
"""
