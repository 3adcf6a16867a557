"""The preparation job: load, repair, deduplicate, validate and store the marketplace tables.

1. Read the eight raw tables with their fixed schemas.
2. Repair the location list (decimal commas, typed coordinates, all-empty rows dropped) and deduplicate the
   customer list. Both derived tables are checkpointed to the shared checkpoint location, so the validation and
   the writes reuse them instead of recomputing them, and a lost executor does not send the job back to the raw
   files.
3. Check the fifteen key rules in one pass. A violated primary or unique rule stops the job before anything is
   written; foreign-key orphans are only reported.
4. Write nine tables: ``geolocations_clean``, ``customer_list_clean``, ``key_report`` and the six other raw tables
   unchanged. Each run writes a new version under the output folder and publishes it when all tables are complete, so
   it replaces earlier output in one step and readers never see half of it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.integrity import KEY_RULES, integrity_report
from marketlens.operators.prepare import CLEAN_GEOLOCATIONS_SQL, DEDUPE_CUSTOMERS_SQL
from marketlens.session import bounded_tasks
from marketlens.sources.tables import Tables, materialize, new_version, publish


class KeyRuleViolation(RuntimeError):
    """A primary or unique key rule does not hold; the prepared tables were not written."""


# Tables passed through unchanged, as (attribute on Tables, stored name).
UNCHANGED = [
    ("orders", "shop_orders"),
    ("items", "order_items"),
    ("payments", "order_payments"),
    ("reviews", "order_reviews"),
    ("products", "products"),
    ("sellers", "sellers_list"),
]


def prepare_marketplace(spark: SparkSession, source_root: str, output_root: str, parallelism: int = 4) -> DataFrame:
    """Run the preparation job from ``source_root`` into ``output_root``.

    Returns one row per written table with its name and the number of rows written. ``Tables.prepared`` reads the
    latest output.
    """
    out = new_version(output_root)
    written = write_prepared(Tables(spark, source_root), out, parallelism)
    publish(spark, out)
    return written


def write_prepared(raw: Tables, folder: str, parallelism: int = 4) -> DataFrame:
    """Check the ``raw`` tables and write the prepared ones to the new ``folder``; their names and row counts."""
    with bounded_tasks(raw.spark, raw.row_count()):
        clean_geo = raw.clean_geolocations.checkpoint(eager=True)
        clean_customers = raw.clean_customers.checkpoint(eager=True)
    tables = raw.with_frames(clean_geolocations=clean_geo, clean_customers=clean_customers)

    report = integrity_report(tables).checkpoint(eager=True)
    failed = report.where(F.col("kind").isin("primary", "unique") & (F.col("violations") > 0)).collect()
    if failed:
        rules = ", ".join(f"{r['rule']} ({r['violations']} rows)" for r in failed)
        raise KeyRuleViolation(f"key rules violated, nothing written: {rules}")

    outputs = {"geolocations_clean": clean_geo, "customer_list_clean": clean_customers, "key_report": report}
    for attr, name in UNCHANGED:
        outputs[name] = getattr(tables, attr)

    def store(name: str) -> DataFrame:
        stored = materialize(outputs[name], f"{folder}/{name}.parquet")
        return stored.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")

    # The writes are independent jobs; running a few at once keeps the executors busy between their stages.
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return reduce(DataFrame.unionByName, list(pool.map(store, outputs)))


# The job's summary stated in plain SQL (DuckDB dialect), for input where every key rule holds.

PREPARE_MARKETPLACE_SQL = f"""
SELECT 'geolocations_clean' AS table_name, count(*) AS row_count FROM ({CLEAN_GEOLOCATIONS_SQL}) g
UNION ALL SELECT 'customer_list_clean', count(*) FROM ({DEDUPE_CUSTOMERS_SQL}) c
UNION ALL SELECT 'key_report', {len(KEY_RULES)}
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'order_payments', count(*) FROM order_payments
UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'sellers_list', count(*) FROM sellers_list
"""
