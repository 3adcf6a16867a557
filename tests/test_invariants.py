"""Laws between reports, stability under repartitioning, and the shape of the physical plans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens import runners
from marketlens.operators import integrity
from marketlens.operators.ranking import rank_desc
from marketlens.plans import customers, orders, payments, products, report_job
from marketlens.sources.tables import TABLE_NAMES, Tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, data_dir("odd"))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_counts_add_up(t):
    total = orders.order_count(t).collect()[0][0]
    assert orders.orders_by_status(t).agg(F.sum("total_orders")).collect()[0][0] == total
    clean = customers.customer_count(t).collect()[0][0]
    assert customers.customers_by_city(t).agg(F.sum("number_of_customers")).collect()[0][0] == clean
    assert customers.new_customers_by_year_month(t).agg(F.sum("new_customers")).collect()[0][0] == clean


def test_two_statements_of_one_question_agree(t):
    a = _rows(orders.orders_by_year_month(t))
    b = _rows(orders.orders_by_month(t))
    assert [(y, m, n) for y, m, n in a] == [(d.year, d.month, n) for d, n in b]
    r = _rows(payments.revenue_by_year_month(t))
    s = _rows(payments.revenue_by_month(t))
    assert [(y, m, v) for y, m, v in r] == [(d.year, d.month, v) for d, v in s]
    labels = _rows(customers.new_customers_by_month_label(t))
    numbers = _rows(customers.new_customers_by_year_month(t))
    assert [n for _, n in labels] == [n for _, _, n in numbers]


def test_running_revenue_ends_at_matched_total(t):
    last = payments.cumulative_revenue(t).collect()[-1]["cumulative_revenue"]
    matched = t.payments.join(t.orders.select("order_id"), "order_id").agg(F.sum("payment_value")).collect()[0][0]
    assert last == matched


def test_profile_agrees_with_its_parts(t):
    profile = {r["subscriber_id"]: r for r in customers.customer_profile(t).collect()}
    types = dict(_rows(customers.customer_types(t)))
    values = dict(_rows(customers.customer_lifetime_value(t)))
    assert set(profile) == set(types)
    for sid, row in profile.items():
        assert row["customer_type"] == types[sid]
        assert row["lifetime_value"] == values.get(sid)


def test_distributed_rank_equals_plain_window_rank(spark, t):
    rev = products.product_sales(t).select("product_id", F.col("_price_sum").alias("revenue"))
    ties = rev.withColumn("revenue", (F.col("revenue") / 1000).cast("decimal(22,0)"))
    for df in (rev, ties, ties.unionByName(spark.createDataFrame([("nul", None)], ties.schema))):
        plain = df.withColumn("r", F.rank().over(Window.orderBy(F.col("revenue").desc_nulls_first())).cast("bigint"))
        ours = rank_desc(df, "revenue", "r", ranges=7)
        assert sorted(_rows(ours.select("product_id", "r"))) == sorted(_rows(plain.select("product_id", "r")))


def test_distributed_rank_with_odd_doubles_and_more_ranges_than_values(spark):
    values = [float("nan"), None, float("inf"), float("-inf"), 2.5, 2.5, 0.0, -1.0, 1e300, float("nan"), None, 7.0]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "id string, revenue double")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "300")
    try:
        ours = sorted(_rows(rank_desc(df, "revenue", "r").select("id", "r")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    plain = df.withColumn("r", F.rank().over(Window.orderBy(F.col("revenue").desc_nulls_first())).cast("bigint"))
    assert ours == sorted(_rows(plain.select("id", "r")))


def test_window_rewrite_of_type_means(t):
    inst = F.col("payment_installments")
    plain = t.payments.withColumn("m", F.avg(inst).over(Window.partitionBy("payment_type")))
    ours = payments.payments_with_type_mean(t)
    want = sorted((r["order_id"], r["payment_sequential"], round(float(r["m"]), 3) if r["m"] is not None else None)
                  for r in plain.collect())
    got = sorted((r["order_id"], r["payment_sequential"],
                  float(r["mean_number_installments"]) if r["mean_number_installments"] is not None else None)
                 for r in ours.collect())
    assert len(got) == len(want)
    assert all(a[:2] == b[:2] and (a[2] is None) == (b[2] is None) and (a[2] is None or abs(a[2] - b[2]) < 1e-9)
               for a, b in zip(got, want))


@pytest.mark.parametrize("name", ["seller_scorecard", "top_category_by_month", "customer_profile",
                                  "priciest_products_by_category", "seller_revenue_growth", "product_revenue_rank"])
def test_results_do_not_depend_on_partitioning(spark, t, name):
    report = report_job.ALL_REPORTS[name]
    scattered = t.with_frames(**{attr: getattr(t, attr).repartition(13) for attr in TABLE_NAMES})
    assert sorted(_rows(report(scattered)), key=repr) == sorted(_rows(report(t)), key=repr)


@pytest.mark.parametrize("name", sorted(report_job.ALL_REPORTS))
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, name):
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        report_job.ALL_REPORTS[name](Tables(spark, data_dir("sf0.001"))).explain(mode="formatted")
    plan = buffer.getvalue()
    assert "Scan" in plan
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def _explained(df):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("extended")
    return text.getvalue()


def test_linked_keys_are_counted_without_joins(t):
    assert "Join" not in _explained(integrity.foreign_key_orphans(t))


def test_integrity_report_reads_stored_clean_customers(spark):
    assert "_best" not in _explained(runners.integrity_report(spark, data_dir("odd")))
