"""Product and category reports. Revenue here is the sum of item ``price``, without freight.

Items are aggregated per ``product_id`` before they meet ``products``: the join then has one row per product on the
item side, so a best-selling product cannot skew it, and the category aggregation that follows combines partial
sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import sql_text
from marketlens.functions.exact import ratio_double, round_mean
from marketlens.operators.joins import join_measured
from marketlens.operators.ranking import rank_desc, top_k, top_per_group
from marketlens.plans.delivery import category_deliveries
from marketlens.sources.tables import Tables

_CATEGORY = "product_category_name"


def _margin():
    return (F.col("price") - F.col("freight_value")).alias("margin")


def product_sales(t: Tables) -> DataFrame:
    """Per sold product with a known category: item rows, price sum and count, freight sum and count, top price,
    margin sum (shared by the product reports of one ``Tables``)."""
    return t.derived("product_sales", lambda: _product_sales(t))


def _product_sales(t: Tables) -> DataFrame:
    per_product = t.items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum("price").alias("_price_sum"),
        F.count("price").alias("_price_n"),
        F.sum("freight_value").alias("_freight_sum"),
        F.count("freight_value").alias("_freight_n"),
        F.max("price").alias("_max_price"),
        F.sum(_margin()).alias("_margin_sum"),
    )
    return per_product.join(t.products.select("product_id", _CATEGORY), "product_id")


def units_by_category(t: Tables) -> DataFrame:
    """Item rows sold per category, most first; '#N/A' is an ordinary category."""
    return (product_sales(t).groupBy(_CATEGORY).agg(F.sum("_items").cast("bigint").alias("total_sold"))
            .orderBy(F.desc("total_sold"), F.col(_CATEGORY).asc_nulls_last()))


def _category_revenue(t: Tables) -> DataFrame:
    return product_sales(t).groupBy(_CATEGORY).agg(F.sum("_price_sum").cast("decimal(22,2)").alias("_revenue"))


def top_categories_by_revenue(t: Tables, n: int = 5) -> DataFrame:
    """The ``n`` categories with the largest item revenue, sorted as numbers, returned as text like ``1,234.50``."""
    top = top_k(_category_revenue(t), n, F.col("_revenue").desc_nulls_last(), F.col(_CATEGORY).asc_nulls_last())
    return top.select(_CATEGORY, F.format_number("_revenue", 2).alias("revenue"))


def mean_price_by_category(t: Tables) -> DataFrame:
    """Exact mean item price per category, rounded once to cents, highest first."""
    per_cat = product_sales(t).groupBy(_CATEGORY).agg(F.sum("_price_sum").alias("s"), F.sum("_price_n").alias("c"))
    return (per_cat.select(_CATEGORY, round_mean("s", "c", 2, total_scale=2).alias("average_price"))
            .orderBy(F.col("average_price").desc_nulls_last(), F.col(_CATEGORY).asc_nulls_last()))


def top_product_margins(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` largest distinct (product, price minus freight) pairs; a product can appear more than once.

    Each of them has one of the ``n`` largest different margins, so only items with these move.
    """
    largest = top_k(t.items.select(_margin().alias("_largest")).distinct(), n, F.col("_largest").desc_nulls_last())
    pairs = (t.items.select("product_id", _margin())
             .join(F.broadcast(largest), F.col("margin").eqNullSafe(F.col("_largest")), "left_semi").distinct())
    return top_k(pairs, n, F.col("margin").desc_nulls_last(), F.col("product_id").asc_nulls_last())


def top_categories_by_mean_margin(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` categories with the highest mean margin over distinct (product, margin) pairs, to cents.

    A product's different margins are gathered as one set, so items move once instead of for the pairs and their sums.
    """
    margins = t.items.groupBy("product_id").agg(F.collect_set(_margin()).alias("_margins"))
    total = F.aggregate("_margins", F.lit(0).cast("decimal(22,2)"), lambda sum_, one: (sum_ + one).cast("decimal(22,2)"))
    per_product = margins.select("product_id", total.alias("_m"), F.size("_margins").alias("_n"))
    per_cat = (per_product.join(t.products.select("product_id", _CATEGORY), "product_id")
               .groupBy(_CATEGORY).agg(F.sum("_m").alias("s"), F.sum("_n").alias("c")))
    scored = per_cat.select(_CATEGORY, round_mean("s", "c", 2, total_scale=2).alias("avg_margin"))
    return top_k(scored, n, F.col("avg_margin").desc_nulls_last(), F.col(_CATEGORY).asc_nulls_last())


def top_categories_by_profit(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` categories with the largest total margin over all item rows."""
    per_cat = product_sales(t).groupBy(_CATEGORY).agg(F.sum("_margin_sum").cast("decimal(23,2)").alias("profit"))
    return top_k(per_cat, n, F.col("profit").desc_nulls_last(), F.col(_CATEGORY).asc_nulls_last())


def _product_revenue(t: Tables) -> DataFrame:
    return product_sales(t).select("product_id", _CATEGORY, F.col("_price_sum").alias("revenue"))


def top_products_by_revenue(t: Tables, n: int = 5) -> DataFrame:
    """The ``n`` products with the largest item revenue, with their category."""
    return top_k(_product_revenue(t), n, F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last())


def product_revenue_rank(t: Tables) -> DataFrame:
    """Every sold product with its revenue rank: 1 + number of products with strictly larger revenue."""
    ranked = rank_desc(_product_revenue(t), "revenue", "revenue_rank")
    return (ranked.select("product_id", _CATEGORY, "revenue", "revenue_rank")
            .orderBy("revenue_rank", F.col("product_id").asc_nulls_last()))


def top_category_by_month(t: Tables) -> DataFrame:
    """Per purchase month, the category with the most items in delivered orders (ties: smallest name)."""
    best = category_deliveries(t).groupBy("month").agg(
        F.min(F.struct((-F.col("_items")).alias("neg"), F.col(_CATEGORY).alias("cat"))).alias("_best"))
    return (best.select("month", F.col("_best.cat").alias("most_popular_category"),
                        (-F.col("_best.neg")).cast("bigint").alias("orders"))
            .orderBy(F.col("month").asc_nulls_last()))


def top_categories_by_revenue_per_product(t: Tables, n: int = 10) -> DataFrame:
    """The ``n`` categories with the highest revenue per distinct product sold, to cents."""
    per_cat = product_sales(t).groupBy(_CATEGORY).agg(F.sum("_price_sum").alias("s"),
                                                       F.count(F.lit(1)).alias("c"))
    scored = per_cat.select(_CATEGORY, round_mean("s", "c", 2, total_scale=2, precision=24)
                            .alias("avg_revenue_per_product"))
    return top_k(scored, n, F.col("avg_revenue_per_product").desc_nulls_first(), F.col(_CATEGORY).asc_nulls_last())


def priciest_products_by_category(t: Tables, n: int = 3) -> DataFrame:
    """Up to ``n`` products per category with the highest single sale price, numbered 1..n."""
    per_product = product_sales(t).select("product_id", _CATEGORY, F.col("_max_price").alias("max_price"))
    return top_per_group(per_product, [_CATEGORY], n,
                         [F.col("max_price").desc_nulls_last(), F.col("product_id").asc_nulls_last()], "ranking")


def freight_by_category(t: Tables) -> DataFrame:
    """Mean item freight per category, not rounded, highest first."""
    per_cat = product_sales(t).groupBy(_CATEGORY).agg(F.sum("_freight_sum").alias("s"),
                                                       F.sum("_freight_n").alias("c"))
    return (per_cat.select(_CATEGORY, ratio_double("s", "c").alias("mean_freight_value"))
            .orderBy(F.col("mean_freight_value").desc_nulls_last(), F.col(_CATEGORY).asc_nulls_last()))


def products_bought_together(t: Tables, block: int = 1000) -> DataFrame:
    """Every pair of products contained in the same order, with the number of such orders and its lift.

    The lift compares that number with the one expected if products fell into orders independently. Pairs are made by
    joining an order's products with each other. An order with more than ``block`` products is cut into blocks, and each
    pair of its blocks is joined under a key of its own, so no task makes all pairs of a very large order.
    """
    held = (t.items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
            .select("order_id", "product_id").distinct().checkpoint(eager=True))
    sizes = held.groupBy("order_id").agg(F.count(F.lit(1)).alias("_products"))
    large = sizes.where(F.col("_products") > block).select("order_id", F.ceil(F.col("_products") / block).cast("int").alias("_blocks"))
    blocks = F.coalesce("_blocks", F.lit(1))
    cut = (join_measured(held, large, "order_id", "left")
           .withColumn("_block", F.pmod(F.hash("product_id"), blocks)).withColumn("_last", blocks - 1))
    # A pair of blocks meets where the first one's products are on the left and the second one's on the right.
    left = cut.select("order_id", F.col("product_id").alias("_one"), F.col("_block").alias("_low"),
                      F.explode(F.sequence("_block", "_last")).alias("_high"))
    right = cut.select("order_id", F.col("product_id").alias("_other"), F.col("_block").alias("_high"),
                       F.explode(F.sequence(F.lit(0), "_block")).alias("_low"))
    pairs = (left.join(right, ["order_id", "_low", "_high"])
             .where((F.col("_low") < F.col("_high")) | (F.col("_one") < F.col("_other")))
             .groupBy(F.least("_one", "_other").alias("product_a"), F.greatest("_one", "_other").alias("product_b"))
             .agg(F.count(F.lit(1)).alias("orders")))
    alone = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    for side in ("a", "b"):
        pairs = pairs.join(alone.select(F.col("product_id").alias(f"product_{side}"), F.col("_orders").alias(f"_{side}")), f"product_{side}")
    lift = F.col("orders").cast("double") * sizes.count() / (F.col("_a").cast("double") * F.col("_b"))
    return pairs.select("product_a", "product_b", "orders", lift.alias("lift"))


# The reports above stated in plain SQL (DuckDB dialect); the tests compare each plan with its statement.

_SOLD = "order_items i JOIN products p ON i.product_id = p.product_id"

UNITS_BY_CATEGORY_SQL = f"""
SELECT p.product_category_name, count(*) AS total_sold FROM {_SOLD}
GROUP BY 1 ORDER BY total_sold DESC, 1
"""

TOP_CATEGORIES_BY_REVENUE_SQL = f"""
SELECT product_category_name, format('{{:,.2f}}', CAST(rev AS DOUBLE)) AS revenue
FROM (SELECT p.product_category_name, sum(i.price) AS rev FROM {_SOLD} GROUP BY 1) r
ORDER BY rev DESC, product_category_name LIMIT 5
"""

MEAN_PRICE_BY_CATEGORY_SQL = f"""
SELECT p.product_category_name,
       {sql_text.round_ratio(sql_text.cents("sum(i.price)"), "100 * count(i.price)", 2)} AS average_price
FROM {_SOLD} GROUP BY 1 ORDER BY average_price DESC NULLS LAST, 1
"""

TOP_PRODUCT_MARGINS_SQL = """
SELECT DISTINCT product_id, CAST(price - freight_value AS DECIMAL(13,2)) AS margin FROM order_items
ORDER BY margin DESC, product_id LIMIT 10
"""

TOP_CATEGORIES_BY_MEAN_MARGIN_SQL = f"""
WITH pairs AS (SELECT DISTINCT product_id, price - freight_value AS margin FROM order_items)
SELECT p.product_category_name,
       {sql_text.round_ratio(sql_text.cents("sum(d.margin)"), "100 * count(d.margin)", 2)} AS avg_margin
FROM pairs d JOIN products p ON d.product_id = p.product_id
GROUP BY 1 ORDER BY avg_margin DESC NULLS LAST, 1 LIMIT 10
"""

TOP_CATEGORIES_BY_PROFIT_SQL = f"""
SELECT p.product_category_name, CAST(sum(i.price - i.freight_value) AS DECIMAL(23,2)) AS profit
FROM {_SOLD} GROUP BY 1 ORDER BY profit DESC, 1 LIMIT 10
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT i.product_id, any_value(p.product_category_name) AS product_category_name,
       CAST(sum(i.price) AS DECIMAL(22,2)) AS revenue
FROM {_SOLD} GROUP BY i.product_id ORDER BY revenue DESC, i.product_id LIMIT 5
"""

PRODUCT_REVENUE_RANK_SQL = f"""
WITH rev AS (
    SELECT i.product_id, any_value(p.product_category_name) AS product_category_name,
           CAST(sum(i.price) AS DECIMAL(22,2)) AS revenue
    FROM {_SOLD} GROUP BY i.product_id)
SELECT product_id, product_category_name, revenue,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS FIRST) AS BIGINT) AS revenue_rank
FROM rev ORDER BY revenue_rank, product_id
"""

TOP_CATEGORY_BY_MONTH_SQL = f"""
WITH counts AS (
    SELECT {sql_text.month_start("o.order_purchase_timestamp")} AS month, p.product_category_name, count(*) AS n
    FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id JOIN products p ON i.product_id = p.product_id
    WHERE o.order_status = 'delivered' GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY n DESC, product_category_name) AS pos
           FROM counts)
SELECT month, product_category_name AS most_popular_category, n AS orders FROM ranked WHERE pos = 1 ORDER BY month
"""

TOP_CATEGORIES_BY_REVENUE_PER_PRODUCT_SQL = f"""
SELECT p.product_category_name,
       {sql_text.round_ratio(sql_text.cents("sum(i.price)"), "100 * count(DISTINCT i.product_id)", 2, 24)}
           AS avg_revenue_per_product
FROM {_SOLD} GROUP BY 1 ORDER BY avg_revenue_per_product DESC NULLS FIRST, 1 LIMIT 10
"""

PRICIEST_PRODUCTS_BY_CATEGORY_SQL = f"""
WITH top AS (
    SELECT i.product_id, any_value(p.product_category_name) AS product_category_name, max(i.price) AS max_price
    FROM {_SOLD} GROUP BY i.product_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_category_name
                                             ORDER BY max_price DESC, product_id) AS BIGINT) AS ranking FROM top)
SELECT product_id, product_category_name, max_price, ranking FROM ranked WHERE ranking <= 3
"""

FREIGHT_BY_CATEGORY_SQL = f"""
SELECT p.product_category_name, avg(i.freight_value) AS mean_freight_value
FROM {_SOLD} GROUP BY 1 ORDER BY mean_freight_value DESC, 1
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_items),
alone AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM order_items) / (any_value(x.n) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN alone x ON x.product_id = a.product_id JOIN alone y ON y.product_id = b.product_id
GROUP BY 1, 2
"""
