"""The preparation job, the report runner and the monthly streams, run end to end on small tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens import session
from marketlens.operators import integrity
from marketlens.operators.integrity import integrity_report
from marketlens.plans import delivery, payments, report_job, sellers
from marketlens.plans.orders import orders_by_month
from marketlens.plans.prepare_job import KeyRuleViolation, prepare_marketplace
from marketlens.sources import schemas
from marketlens.sources.tables import Tables, current_version, load_csv, scan_table
from marketlens.streaming import monthly
from tests.conftest import data_dir
from tests.tables import item, order, seller, tables


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="marketlens-test-")


def test_prepare_writes_nine_tables_and_reruns_the_same(spark):
    src = data_dir("sf0.001")
    out = os.path.join(_scratch(), "prepared")
    first = {r["table_name"]: r["row_count"] for r in prepare_marketplace(spark, src, out).collect()}
    before = current_version(spark, out)
    again = {r["table_name"]: r["row_count"] for r in prepare_marketplace(spark, src, out).collect()}
    assert first == again
    assert current_version(spark, out) > before
    raw = Tables(spark, src)
    assert first["shop_orders"] == raw.orders.count()
    assert first["order_items"] == raw.items.count()
    assert first["customer_list_clean"] == raw.clean_customers.count()
    assert first["geolocations_clean"] == raw.geolocations.na.drop(how="all").count()
    assert first["key_report"] == 15
    stored = spark.read.parquet(os.path.join(current_version(spark, out), "key_report.parquet"))
    assert stored.count() == 15
    prepared = Tables.prepared(spark, out, src)
    reports = ("customers_by_city", "customer_count", "top_sellers_by_orders")
    some = {name: report_job.REPORTS[name] for name in reports}
    results = os.path.join(_scratch(), "reports")
    for _ in range(2):
        counts = {r["report"]: r["row_count"] for r in report_job.run_reports(prepared, results, reports=some).collect()}
        assert counts == {name: report(raw).count() for name, report in some.items()}
    assert integrity_report(prepared).count() == 15


def test_prepare_stops_before_writing_when_a_primary_key_fails(spark):
    src = data_dir("sf0.001")
    work = _scratch()
    copy = os.path.join(work, "raw")
    for table in schemas.RAW_TABLES:
        df = scan_table(spark, src, table)
        if table == "products":
            df = df.unionByName(df.limit(1))
        df.write.parquet(os.path.join(copy, f"{table}.parquet"))
    out = os.path.join(work, "prepared")
    with pytest.raises(KeyRuleViolation, match="primary products"):
        prepare_marketplace(spark, copy, out)
    assert not os.path.exists(out)


def test_integrity_report_counts_match_offender_lists(spark):
    t = Tables(spark, data_dir("odd"))
    report = {r["rule"]: r["violations"] for r in integrity_report(t).collect()}
    assert len(report) == 15
    from marketlens.operators.integrity import foreign_key_orphans, key_violations
    listed = key_violations(t).unionByName(foreign_key_orphans(t)).groupBy("rule").agg(F.sum("rows").alias("n"))
    for row in listed.collect():
        assert report[row["rule"]] == row["n"]


def test_reports_of_a_run_share_their_joins(spark):
    read = {}

    def noting_files(name):
        def report(t):
            result = report_job.REPORTS[name](t)
            read[name] = {part for path in result.inputFiles() for part in path.split("/")}
            return result
        return report

    names = ("customer_types", "customer_lifetime_value", "revenue_by_month", "top_countries_by_revenue", "seller_ratings",
             "one_star_reviews_by_seller", "seller_mean_delay", "seller_revenue_growth", "delivery_time_by_category",
             "top_category_by_month", "multi_seller_orders")
    report_job.run_reports(Tables(spark, data_dir("sf0.001")), os.path.join(_scratch(), "reports"),
                           reports={name: noting_files(name) for name in names})
    raw = {"shop_orders.parquet", "order_items.parquet", "order_payments.parquet", "order_reviews.parquet"}
    assert {name: files & raw for name, files in read.items()} == {name: set() for name in names}


def test_run_reports_counts_equal_single_runs(spark):
    t = Tables(spark, data_dir("sf0.001"))
    out = os.path.join(_scratch(), "reports")
    counts = {r["report"]: r["row_count"] for r in report_job.run_reports(t, out, parallelism=4).collect()}
    assert set(counts) == set(report_job.REPORTS)
    for name in ("customer_count", "seller_revenue_growth", "payments_with_type_mean", "product_revenue_rank"):
        assert counts[name] == report_job.REPORTS[name](Tables(spark, data_dir("sf0.001"))).count()
        assert spark.read.parquet(os.path.join(current_version(spark, out), name)).count() == counts[name]


def _split(spark, src_table: str, folder: str, pieces: int, order_col: str | None = None) -> list[str]:
    """Write a table as ``pieces`` files in file order, into separate staging folders."""
    df = spark.read.parquet(src_table).withColumn("_pos", F.monotonically_increasing_id())
    total = df.count()
    staged = []
    for i in range(pieces):
        lo, hi = i * total // pieces, (i + 1) * total // pieces
        part = df.orderBy("_pos").limit(hi).subtract(df.orderBy("_pos").limit(lo)).drop("_pos")
        path = os.path.join(folder, f"piece_{i}")
        part.coalesce(1).write.parquet(path)
        staged.append(path)
    return staged


def _move_files(staged: str, target: str) -> None:
    os.makedirs(target, exist_ok=True)
    for name in sorted(os.listdir(staged)):
        if name.endswith(".parquet"):
            os.replace(os.path.join(staged, name), os.path.join(target, f"{os.path.basename(staged)}-{name}"))


def test_order_stream_survives_a_restart_and_counts_late_rows(spark):
    src = data_dir("sf0.01")
    work = _scratch()
    staged = _split(spark, f"{src}/shop_orders.parquet", os.path.join(work, "staged"), 4)
    inbox = os.path.join(work, "inbox")
    cp, out = os.path.join(work, "cp"), os.path.join(work, "out")
    for piece in staged[:2]:
        _move_files(piece, inbox)
    monthly.orders_by_month_stream(spark, inbox, cp, out, files_per_batch=1)
    for piece in staged[2:]:
        _move_files(piece, inbox)
    monthly.orders_by_month_stream(spark, inbox, cp, out, files_per_batch=1)
    got = [tuple(r) for r in monthly.orders_by_month_result(spark, out).collect()]
    want = [tuple(r) for r in orders_by_month(Tables(spark, src)).collect()]
    assert got == want


def test_revenue_stream_matches_payments_to_orders_arriving_later(spark):
    src = data_dir("sf0.01")
    work = _scratch()
    pays = _split(spark, f"{src}/order_payments.parquet", os.path.join(work, "pay_staged"), 2)
    ords = _split(spark, f"{src}/shop_orders.parquet", os.path.join(work, "ord_staged"), 2)
    pay_in, ord_in = os.path.join(work, "payments"), os.path.join(work, "orders")
    cp, out = os.path.join(work, "cp"), os.path.join(work, "out")
    # All payments arrive before the second half of the orders; the run stops and restarts in between.
    for piece in pays:
        _move_files(piece, pay_in)
    _move_files(ords[0], ord_in)
    monthly.revenue_by_month_stream(spark, pay_in, ord_in, cp, out)
    _move_files(ords[1], ord_in)
    monthly.revenue_by_month_stream(spark, pay_in, ord_in, cp, out)
    got = [tuple(r) for r in monthly.revenue_by_month_result(spark, out).collect()]
    want = [tuple(r) for r in payments.revenue_by_month(Tables(spark, src)).collect()]
    assert got == want


def test_replayed_and_uncommitted_stream_batches_count_once(spark):
    out = os.path.join(_scratch(), "out")
    month = spark.createDataFrame([("2023-01-01 00:00:00",)], "t string").select(
        F.to_timestamp("t").alias("month_start"), F.lit(5).cast("bigint").alias("orders"))
    write = monthly._batch_writer(out)
    write(month, 0)
    write(month, 0)
    # An attempt whose commit record was never written, as after a failure between the two writes.
    month.withColumn("orders", F.lit(99).cast("bigint")).write.parquet(f"{out}/batch_id=0/attempt=aunfinished")
    assert [tuple(r) for r in monthly.orders_by_month_result(spark, out).collect()][0][1] == 5
    revenue = spark.createDataFrame([("2023-01-01", "2.50")], "m string, v string").select(
        F.to_date("m").alias("month"), F.col("v").cast("decimal(12,2)").alias("revenue"))
    pay_out = os.path.join(_scratch(), "pay_out")
    pay_write = monthly._batch_writer(pay_out)
    pay_write(revenue, 0)
    pay_write(revenue, 0)
    pay_write(revenue, 1)
    assert str(monthly.revenue_by_month_result(spark, pay_out).collect()[0]["revenue"]) == "5.00"


def test_csv_import_round_trip(spark):
    work = _scratch()
    src = Tables(spark, data_dir("odd"))
    path = os.path.join(work, "reviews_csv")
    (src.reviews.write.option("header", "true").option("nullValue", "\\N").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(path))
    back = load_csv(spark, path, "order_reviews")
    assert back.exceptAll(src.reviews).count() == 0
    assert src.reviews.exceptAll(back).count() == 0


def test_order_stream_counts_a_row_arriving_ninety_days_late(spark):
    from tests.tables import order
    from tests.tables import tables as make_tables

    work = _scratch()
    inbox = os.path.join(work, "inbox")
    cp, out = os.path.join(work, "cp"), os.path.join(work, "out")
    first = make_tables(spark, orders=[order(1, "2023-06-30 12:00:00"), order(2, "2023-07-31 12:00:00")]).orders
    late = make_tables(spark, orders=[order(3, "2023-05-02 12:00:00")]).orders
    first.coalesce(1).write.parquet(os.path.join(work, "a"))
    late.coalesce(1).write.parquet(os.path.join(work, "b"))
    _move_files(os.path.join(work, "a"), inbox)
    monthly.orders_by_month_stream(spark, inbox, cp, out, files_per_batch=1)
    _move_files(os.path.join(work, "b"), inbox)
    monthly.orders_by_month_stream(spark, inbox, cp, out, files_per_batch=1)
    got = [(r["month"].isoformat(), r["orders"]) for r in monthly.orders_by_month_result(spark, out).collect()]
    assert got == [("2023-05-01", 1), ("2023-06-01", 1), ("2023-07-01", 1)]


def test_key_checks_deal_more_rows_to_more_tasks(spark, monkeypatch):
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 2)
    t = tables(spark, orders=[order(n, "2023-01-01 10:00:00") for n in range(40)])
    before, seen, check = spark.conf.get(key, None), [], integrity.rule_offenders
    monkeypatch.setattr(integrity, "rule_offenders", lambda *args: seen.append(spark.conf.get(key, None)) or check(*args))
    report = {r["rule"]: r["violations"] for r in integrity.integrity_report(t).collect()}
    assert seen == ["20"] and spark.conf.get(key, None) == before
    assert len(report) == 15 and set(report.values()) == {0}


def test_delivery_reports_use_the_stored_months_of_sellers(spark):
    sold = tables(spark, orders=[order(1, "2023-01-01 10:00:00", arrived="2023-01-03 10:00:00", due="2023-01-02 10:00:00")],
                  items=[item(1)], sellers=[seller("s1")])
    stored = tables(spark, sellers=[seller("s1")]).with_frames(seller_months=sellers.seller_months(sold))
    assert [tuple(r) for r in delivery.seller_mean_delay(stored).collect()] == [("s1", 86400.0)]
