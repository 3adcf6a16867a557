"""Results stay exact when one key, one order or one group of copies holds a large share of the rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens.plans import report_job
from marketlens.sources import schemas
from marketlens.sources.tables import Tables, scan_table
from tests.compare import duckdb_rows, rows_equal
from tests.conftest import data_dir
from tests.test_sql_statements import CASES


@pytest.fixture(scope="module")
def skewed_folder(spark):
    """sf0.01 with extra item rows: a third of all items moved to one seller, one order given 3,000 items and
    40 reviews, and one item row copied 2,000 times."""
    src = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="marketlens-skew-")
    items = scan_table(spark, src, "order_items")
    reviews = scan_table(spark, src, "order_reviews")
    hot_seller = items.select("seller_id").first()["seller_id"]
    hot_order = items.select("order_id").first()["order_id"]
    third = items.sample(fraction=0.34, seed=7).withColumn("seller_id", F.lit(hot_seller))
    big_order = (items.limit(3000).withColumn("order_id", F.lit(hot_order))
                 .withColumn("order_item_id", F.monotonically_increasing_id().cast("int")))
    copies = items.limit(1).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(2000)))).drop("_copy")
    extra_reviews = (reviews.limit(40).withColumn("order_id", F.lit(hot_order))
                     .withColumn("review_id", F.monotonically_increasing_id() + 10 ** 12))
    tables = {
        "order_items": items.unionByName(third).unionByName(big_order).unionByName(copies),
        "order_reviews": reviews.unionByName(extra_reviews),
    }
    for name in schemas.RAW_TABLES:
        df = tables.get(name, scan_table(spark, src, name))
        df.write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


SKEW_CASES = [c for c in CASES if c[0] in (
    "seller_ratings", "one_star_reviews_by_seller", "top_products_by_review", "seller_scorecard",
    "category_scorecard", "top_sellers_by_orders", "revenue_by_seller", "late_rate_by_seller", "seller_mean_delay",
    "top_product_margins", "multi_seller_orders", "mean_order_size", "product_revenue_rank", "foreign_key_orphans",
    "priciest_products_by_category", "seller_revenue_growth", "units_by_category", "delivery_time_by_category")]


@pytest.mark.parametrize("name,report,sql,ordered", SKEW_CASES, ids=[c[0] for c in SKEW_CASES])
def test_skewed_tables_match_sql(spark, skewed_folder, name, report, sql, ordered):
    result = report(Tables(spark, skewed_folder))
    columns, expected = duckdb_rows(skewed_folder, sql)
    assert result.columns == list(columns)
    ok, why = rows_equal(result.collect(), expected, ordered)
    assert ok, why


def test_skewed_run_of_all_reports_completes(spark, skewed_folder):
    counts = report_job.run_reports(Tables(spark, skewed_folder), tempfile.mkdtemp(prefix="marketlens-skew-run-"))
    assert counts.count() == len(report_job.REPORTS)
