"""Key rules of the marketplace tables, checked as distributed batch jobs.

A database enforces primary, unique and foreign keys on every write; here they are checked on a snapshot. The rules
that share a key, such as all links to an order, are checked by one aggregation that counts the key's rows in every
table. Counts combine before the shuffle, so a key that carries a third of the rows costs one row for each task.
The checks of single tables also stand alone, as one aggregation or one anti-join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.prepare import CLEAN_GEOLOCATIONS_SQL, DEDUPE_CUSTOMERS_SQL
from marketlens.session import bounded_tasks
from marketlens.sources.tables import Tables


def duplicate_keys(df: DataFrame, keys: list[str], count_col: str = "count") -> DataFrame:
    """Keys that occur on more than one row, with their row count. NULL keys form one group."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def check_primary_key(df: DataFrame, keys: list[str], count_col: str = "rows") -> DataFrame:
    """Keys that break a primary key: any NULL part, or more than one row. Returns keys and row counts."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .where(any_null | (F.col(count_col) > 1)))


def check_unique(df: DataFrame, keys: list[str], count_col: str = "rows") -> DataFrame:
    """Keys that break a unique constraint: repeated with no NULL part (keys with a NULL part are exempt)."""
    return duplicate_keys(df.na.drop(subset=keys), keys, count_col)


def check_foreign_key(child: DataFrame, cols: list[str], parent: DataFrame, parent_cols: list[str],
                      count_col: str = "rows") -> DataFrame:
    """Child keys with no equal parent key, with the number of child rows carrying each. NULL parts are exempt."""
    child_keys = child.na.drop(subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))
    parent_keys = parent.select(*[F.col(p).alias(f"_p{i}") for i, p in enumerate(parent_cols)]).distinct()
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_p{i}") for i, c in enumerate(cols)])
    return child_keys.join(parent_keys, cond, "left_anti")


@dataclass(frozen=True)
class KeyRule:
    """One declared key rule over the marketplace tables."""

    kind: str  # 'primary', 'unique' or 'foreign'
    table: str
    cols: tuple[str, ...]
    parent: str | None = None
    parent_cols: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        text = f"{self.kind} {self.table}({', '.join(self.cols)})"
        if self.kind == "foreign":
            text += f" -> {self.parent}({', '.join(self.parent_cols)})"
        return text


# The fifteen declared key rules, in the order they are reported.
KEY_RULES = [
    KeyRule("primary", "customer_list_clean", ("subscriber_id",)),
    KeyRule("primary", "sellers_list", ("seller_id",)),
    KeyRule("primary", "shop_orders", ("order_id",)),
    KeyRule("primary", "products", ("product_id",)),
    KeyRule("unique", "shop_orders", ("customer_trx_id",)),
    KeyRule("unique", "shop_orders", ("order_id",)),
    KeyRule("unique", "geolocations_clean", ("geo_postal_code", "geolocation_city")),
    KeyRule("foreign", "customer_list_clean", ("customer_trx_id",), "shop_orders", ("customer_trx_id",)),
    KeyRule("foreign", "customer_list_clean", ("customer_postal_code", "customer_city"),
            "geolocations_clean", ("geo_postal_code", "geolocation_city")),
    KeyRule("foreign", "sellers_list", ("seller_postal_code", "seller_city"),
            "geolocations_clean", ("geo_postal_code", "geolocation_city")),
    KeyRule("foreign", "order_items", ("seller_id",), "sellers_list", ("seller_id",)),
    KeyRule("foreign", "order_reviews", ("order_id",), "shop_orders", ("order_id",)),
    KeyRule("foreign", "order_items", ("order_id",), "shop_orders", ("order_id",)),
    KeyRule("foreign", "order_payments", ("order_id",), "shop_orders", ("order_id",)),
    KeyRule("foreign", "order_items", ("product_id",), "products", ("product_id",)),
]


def _table(t: Tables, name: str) -> DataFrame:
    return {
        "customer_list_clean": lambda: t.clean_customers,
        "geolocations_clean": lambda: t.clean_geolocations,
        "shop_orders": lambda: t.orders,
        "sellers_list": lambda: t.sellers,
        "products": lambda: t.products,
        "order_items": lambda: t.items,
        "order_reviews": lambda: t.reviews,
        "order_payments": lambda: t.payments,
    }[name]()


def _no_null(cols) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _offenders(t: Tables, rules: list[KeyRule]) -> DataFrame:
    """Offending keys of ``rules``, which share one key, as (rule, key_1, key_2, rows).

    The key's rows are counted in all tables at once. So each table is read and shuffled once for all these rules, and
    nothing is joined or sorted.
    """
    owner = (rules[0].parent or rules[0].table, rules[0].parent_cols or rules[0].cols)
    sides = [owner, *dict.fromkeys((r.table, r.cols) for r in rules if r.kind == "foreign")]
    keys = ["key_1", "key_2"][:len(owner[1])]
    rows = reduce(DataFrame.union, [
        _table(t, table).select(*[F.col(c).alias(k) for c, k in zip(cols, keys)], F.lit(side).alias("side"))
        for side, (table, cols) in enumerate(sides)])
    counts = rows.groupBy(*keys).agg(*[F.count_if(F.col("side") == i).alias(f"rows_{i}") for i in range(len(sides))])
    own, found = F.col("rows_0"), []
    for rule in rules:
        if rule.kind == "primary":
            bad, count = ~_no_null(keys) | (own > 1), own
        elif rule.kind == "unique":
            bad, count = _no_null(keys) & (own > 1), own
        else:
            bad, count = _no_null(keys) & (own == 0), F.col(f"rows_{sides.index((rule.table, rule.cols))}")
        found.append(F.struct(F.lit(rule.name).alias("rule"), F.when(bad, count).otherwise(0).alias("rows")))
    key_2 = F.col("key_2").cast("string") if len(keys) > 1 else F.lit(None).cast("string")
    return (counts.select(F.col("key_1").cast("string").alias("key_1"), key_2.alias("key_2"), F.inline(F.array(*found)))
            .where("rows > 0").select("rule", "key_1", "key_2", "rows"))


def rule_offenders(t: Tables, rules: list[KeyRule]) -> DataFrame:
    """Offending keys of all ``rules`` as (rule, key_1, key_2, rows). Lazy; run it within ``bounded_tasks``."""
    shared: dict[tuple, list[KeyRule]] = {}
    for rule in rules:
        shared.setdefault((rule.parent or rule.table, rule.parent_cols or rule.cols), []).append(rule)
    return reduce(DataFrame.unionByName, [_offenders(t, alike) for alike in shared.values()])


def key_violations(t: Tables) -> DataFrame:
    """Keys breaking the seven primary and unique rules, with the number of rows carrying each."""
    with bounded_tasks(t.spark, t.row_count()):
        return rule_offenders(t, [r for r in KEY_RULES if r.kind != "foreign"]).checkpoint()


def foreign_key_orphans(t: Tables) -> DataFrame:
    """Child keys breaking the eight foreign-key rules, with the number of child rows carrying each."""
    with bounded_tasks(t.spark, t.row_count()):
        return rule_offenders(t, [r for r in KEY_RULES if r.kind == "foreign"]).checkpoint()


def integrity_report(t: Tables) -> DataFrame:
    """One row per key rule with its kind and the number of offending rows (0 when the rule holds)."""
    rules = t.spark.createDataFrame([(r.name, r.kind, i) for i, r in enumerate(KEY_RULES)],
                                    "rule string, kind string, position int")
    with bounded_tasks(t.spark, t.row_count()):
        totals = rule_offenders(t, KEY_RULES).groupBy("rule").agg(F.sum("rows").alias("violations")).checkpoint()
    return (rules.join(totals, "rule", "left")
            .select("rule", "kind", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
                    "position")
            .orderBy("position").drop("position"))


# The three key reports stated in plain SQL (DuckDB dialect), rule by rule.
_KEY_CTES = f"""
clean AS ({DEDUPE_CUSTOMERS_SQL}),
geo AS ({CLEAN_GEOLOCATIONS_SQL})
"""

_KEY_VIOLATION_ROWS = """
SELECT 'primary customer_list_clean(subscriber_id)' AS rule, CAST(subscriber_id AS VARCHAR) AS key_1,
       CAST(NULL AS VARCHAR) AS key_2, count(*) AS rows
FROM clean GROUP BY subscriber_id HAVING subscriber_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'primary sellers_list(seller_id)', seller_id, NULL, count(*)
FROM sellers_list GROUP BY seller_id HAVING seller_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'primary shop_orders(order_id)', CAST(order_id AS VARCHAR), NULL, count(*)
FROM shop_orders GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'primary products(product_id)', product_id, NULL, count(*)
FROM products GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'unique shop_orders(customer_trx_id)', CAST(customer_trx_id AS VARCHAR), NULL, count(*)
FROM shop_orders WHERE customer_trx_id IS NOT NULL GROUP BY customer_trx_id HAVING count(*) > 1
UNION ALL
SELECT 'unique shop_orders(order_id)', CAST(order_id AS VARCHAR), NULL, count(*)
FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'unique geolocations_clean(geo_postal_code, geolocation_city)', geo_postal_code, geolocation_city, count(*)
FROM geo WHERE geo_postal_code IS NOT NULL AND geolocation_city IS NOT NULL
GROUP BY geo_postal_code, geolocation_city HAVING count(*) > 1
"""

_ORPHAN_ROWS = """
SELECT 'foreign customer_list_clean(customer_trx_id) -> shop_orders(customer_trx_id)' AS rule,
       CAST(c.customer_trx_id AS VARCHAR) AS key_1, CAST(NULL AS VARCHAR) AS key_2, count(*) AS rows
FROM clean c WHERE c.customer_trx_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_trx_id = c.customer_trx_id)
GROUP BY c.customer_trx_id
UNION ALL
SELECT 'foreign customer_list_clean(customer_postal_code, customer_city) -> '
       || 'geolocations_clean(geo_postal_code, geolocation_city)',
       c.customer_postal_code, c.customer_city, count(*)
FROM clean c WHERE c.customer_postal_code IS NOT NULL AND c.customer_city IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM geo g WHERE g.geo_postal_code = c.customer_postal_code
                                        AND g.geolocation_city = c.customer_city)
GROUP BY c.customer_postal_code, c.customer_city
UNION ALL
SELECT 'foreign sellers_list(seller_postal_code, seller_city) -> geolocations_clean(geo_postal_code, geolocation_city)',
       s.seller_postal_code, s.seller_city, count(*)
FROM sellers_list s WHERE s.seller_postal_code IS NOT NULL AND s.seller_city IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM geo g WHERE g.geo_postal_code = s.seller_postal_code
                                        AND g.geolocation_city = s.seller_city)
GROUP BY s.seller_postal_code, s.seller_city
UNION ALL
SELECT 'foreign order_items(seller_id) -> sellers_list(seller_id)', i.seller_id, NULL, count(*)
FROM order_items i WHERE i.seller_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sellers_list s WHERE s.seller_id = i.seller_id)
GROUP BY i.seller_id
UNION ALL
SELECT 'foreign order_reviews(order_id) -> shop_orders(order_id)', CAST(r.order_id AS VARCHAR), NULL, count(*)
FROM order_reviews r WHERE r.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = r.order_id)
GROUP BY r.order_id
UNION ALL
SELECT 'foreign order_items(order_id) -> shop_orders(order_id)', CAST(i.order_id AS VARCHAR), NULL, count(*)
FROM order_items i WHERE i.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
GROUP BY i.order_id
UNION ALL
SELECT 'foreign order_payments(order_id) -> shop_orders(order_id)', CAST(p.order_id AS VARCHAR), NULL, count(*)
FROM order_payments p WHERE p.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id)
GROUP BY p.order_id
UNION ALL
SELECT 'foreign order_items(product_id) -> products(product_id)', i.product_id, NULL, count(*)
FROM order_items i WHERE i.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
GROUP BY i.product_id
"""

KEY_VIOLATIONS_SQL = f"WITH {_KEY_CTES} {_KEY_VIOLATION_ROWS}"

FOREIGN_KEY_ORPHANS_SQL = f"WITH {_KEY_CTES} {_ORPHAN_ROWS}"

INTEGRITY_REPORT_SQL = f"""
WITH {_KEY_CTES},
offenders AS ({_KEY_VIOLATION_ROWS} UNION ALL {_ORPHAN_ROWS}),
rules(rule, kind, position) AS (VALUES
    ('primary customer_list_clean(subscriber_id)', 'primary', 0),
    ('primary sellers_list(seller_id)', 'primary', 1),
    ('primary shop_orders(order_id)', 'primary', 2),
    ('primary products(product_id)', 'primary', 3),
    ('unique shop_orders(customer_trx_id)', 'unique', 4),
    ('unique shop_orders(order_id)', 'unique', 5),
    ('unique geolocations_clean(geo_postal_code, geolocation_city)', 'unique', 6),
    ('foreign customer_list_clean(customer_trx_id) -> shop_orders(customer_trx_id)', 'foreign', 7),
    ('foreign customer_list_clean(customer_postal_code, customer_city) -> '
     || 'geolocations_clean(geo_postal_code, geolocation_city)', 'foreign', 8),
    ('foreign sellers_list(seller_postal_code, seller_city) -> '
     || 'geolocations_clean(geo_postal_code, geolocation_city)', 'foreign', 9),
    ('foreign order_items(seller_id) -> sellers_list(seller_id)', 'foreign', 10),
    ('foreign order_reviews(order_id) -> shop_orders(order_id)', 'foreign', 11),
    ('foreign order_items(order_id) -> shop_orders(order_id)', 'foreign', 12),
    ('foreign order_payments(order_id) -> shop_orders(order_id)', 'foreign', 13),
    ('foreign order_items(product_id) -> products(product_id)', 'foreign', 14))
SELECT r.rule, r.kind, CAST(coalesce(sum(o.rows), 0) AS BIGINT) AS violations
FROM rules r LEFT JOIN offenders o ON o.rule = r.rule
GROUP BY r.rule, r.kind, r.position
ORDER BY r.position
"""
