"""CSV import, column profiles and the whole refresh from exports to stored reports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators.profile import PROFILE_COLUMNS_SQL, profile_columns
from marketlens.plans import refresh_job, report_job
from marketlens.plans.prepare_job import KeyRuleViolation, prepare_marketplace
from marketlens.session import output_folder, passing_folder
from marketlens.sources import schemas
from marketlens.sources.tables import Tables, current_version, load_csv, scan_table
from tests.compare import duckdb_rows, rows_equal
from tests.conftest import data_dir
from tests.tables import frame, review

FORMAT = {"null": "\u0001", "escape": '"'}


def export(df, path: str) -> None:
    (df.write.options(header="true", quoteAll="true", escape='"', nullValue="\u0001", emptyValue="", lineSep="\n",
                      ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                      timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))


def test_every_text_survives_the_import(spark, tmp_path):
    texts = [None, "", " ", "  a ", "\\", "\\N", "a\\", '"', '""', 'a\\"b', "x,y", "line\nbreak", "cr\rx", "crlf\r\ny", "\n", "007", "#c",
             "NULL", "é\U0001F600", "end\\\n", "\u0000"]
    made = frame(spark, "reviews", [review(i, i, 1, text) for i, text in enumerate(texts)])
    export(made, f"{tmp_path}/reviews")
    back = load_csv(spark, f"{tmp_path}/reviews", "order_reviews", **FORMAT)
    assert back.schema == made.schema
    assert {r.review_id: r.review_comment_message_en for r in back.collect()} == dict(enumerate(texts))


@pytest.mark.parametrize("column,value", [("price", "1.005"), ("price", "12345678901.00"), ("price", "ten"), ("order_id", "1.5"),
                                          ("order_item_id", "3000000000"), ("shipping_limit_date", "2023-13-01 00:00:00")])
def test_a_value_that_doesn_t_fit_fails_the_import(spark, tmp_path, column, value):
    good = {"order_id": "1", "order_item_id": "1", "product_id": "p", "seller_id": "s", "shipping_limit_date": "2023-01-01 00:00:00",
            "price": "1.50", "freight_value": "2"}
    for name, row in (("good", good), ("bad", {**good, column: value})):
        (tmp_path / f"{name}.csv").write_text(",".join(row) + "\n" + ",".join(row.values()) + "\n")
    assert load_csv(spark, f"{tmp_path}/good.csv", "order_items").collect()[0].price == 1.5
    with pytest.raises(Exception):
        load_csv(spark, f"{tmp_path}/bad.csv", "order_items").collect()


def test_columns_in_another_order_fail_the_import(spark, tmp_path):
    (tmp_path / "sellers.csv").write_text("seller_name,seller_id,seller_postal_code,seller_city,seller_country\na,b,c,d,e\n")
    with pytest.raises(Exception):
        load_csv(spark, f"{tmp_path}/sellers.csv", "sellers_list").collect()


def test_profile_of_columns(spark):
    df = spark.createDataFrame([("a", 1, None), ("A", 1, None), ("", 2, None), (None, None, None), ("é\U0001F600", 2, None)], "t string, n int, e string")
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in profile_columns({"x": df, "none": df.limit(0)}).collect()}
    assert found == {("x", "t"): (4, 1, 4, 4), ("x", "n"): (4, 1, 2, None), ("x", "e"): (0, 5, 0, 0), ("none", "t"): (0, 0, 0, 0),
                     ("none", "n"): (0, 0, 0, None), ("none", "e"): (0, 0, 0, 0)}
    folder = data_dir("odd")
    profile = profile_columns({table: scan_table(spark, folder, table) for table in schemas.RAW_TABLES})
    columns, expected = duckdb_rows(folder, PROFILE_COLUMNS_SQL)
    assert profile.columns == list(columns)
    assert rows_equal(profile.collect(), expected, ordered=False) == (True, "")


def test_refresh_replaces_output_after_a_failed_run(spark, tmp_path, monkeypatch):
    source, exports, out = data_dir("sf0.001"), f"{tmp_path}/exports", f"{tmp_path}/out"
    for table in schemas.RAW_TABLES:
        export(scan_table(spark, source, table), f"{exports}/{table}.csv")
    some = {name: report_job.REPORTS[name] for name in ("customers_by_city", "frequent_customers_by_transactions", "seller_ratings")}
    monkeypatch.setattr(report_job, "REPORTS", some)
    first = sorted(tuple(r) for r in refresh_job.refresh_marketplace(spark, exports, out, **FORMAT).collect())
    before = current_version(spark, out)
    prepared = prepare_marketplace(spark, source, f"{tmp_path}/prepared").collect()
    reports = report_job.run_reports(Tables(spark, source), f"{tmp_path}/reports").collect()
    assert first == sorted([*(("prepared", *r) for r in prepared), *(("report", *r) for r in reports)])

    monkeypatch.setattr(report_job, "REPORTS", {**some, "broken": lambda t: t.orders.select(F.raise_error(F.lit("broken report")))})
    with pytest.raises(Exception, match="broken report"):
        refresh_job.refresh_marketplace(spark, exports, out, **FORMAT)
    assert current_version(spark, out) == before
    monkeypatch.setattr(report_job, "REPORTS", some)
    assert sorted(tuple(r) for r in refresh_job.refresh_marketplace(spark, exports, out, **FORMAT).collect()) == first
    assert current_version(spark, out) > before

    export(scan_table(spark, source, "products").limit(1), f"{exports}/products.csv/more")
    for name in os.listdir(f"{exports}/products.csv/more"):
        if name.endswith(".csv"):
            os.replace(f"{exports}/products.csv/more/{name}", f"{exports}/products.csv/{name}")
    with pytest.raises(KeyRuleViolation):
        refresh_job.refresh_marketplace(spark, exports, f"{tmp_path}/never", **FORMAT)
    assert not os.path.exists(f"{tmp_path}/never")


def test_folders_of_jobs(spark):
    assert output_folder(spark, "prepared", "/a/b/") == output_folder(spark, "prepared", "/a/b") != output_folder(spark, "prepared", "/a/c")
    with passing_folder(spark, "test") as folder:
        spark.range(3).write.parquet(f"{folder}/x")
        assert spark.read.parquet(f"{folder}/x").count() == 3
    with pytest.raises(Exception):
        spark.read.parquet(f"{folder}/x")
