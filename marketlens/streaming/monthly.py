"""Monthly order counts and payment revenue kept current while rows arrive as a stream.

Both queries write through ``foreachBatch``. Every attempt at a micro-batch writes its rows to a new folder
``batch_id=<id>/attempt=<unique>`` and, once that write has succeeded, a one-row commit record under ``_commits``.
A batch replayed after a failure covers the same offsets and state version, so it writes the same rows again to a
new attempt folder; the readers keep exactly one committed attempt per batch and ignore attempts that never
committed. Together with the offsets and state kept in the checkpoint folder this makes the result exactly-once (a
stop and a restart from saved progress neither loses nor double-counts a row) without ever removing output.

``orders_by_month_stream`` is a stateful aggregation in update mode. Its state is one row per month; the watermark
lets Spark drop the state of months that can no longer receive rows, while any row arriving up to ``lateness_days``
after rows purchased later still counts.

``revenue_by_month_stream`` matches payments to orders with a stream-stream join on ``order_id``, so a payment that
arrives before its order waits in state until the order arrives, and the result does not depend on arrival order.
Payments carry no event time, so that join state cannot be bounded by a watermark; it is keyed by ``order_id``, spread
over the shuffle partitions and kept in RocksDB, on disk instead of in the executors' memory.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources import schemas

_MONTH_DAYS_MARGIN = 32
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _stream_path(path: str) -> str:
    """A path the file stream source accepts for a single-file table as well as a folder of files."""
    head, tail = posixpath.split(path.rstrip("/"))
    return f"{head}/{{{tail}}}"


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(_stream_path(path))


def _batch_writer(output_dir: str, aggregate=None):
    base = output_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = aggregate(batch) if aggregate else batch
        # The "a" prefix keeps the attempt a string when partition values are inferred on read.
        folder = f"batch_id={batch_id}/attempt=a{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(f"{base}/{folder}")
        commit = batch.sparkSession.createDataFrame([(True,)], "committed boolean")
        commit.write.mode("errorifexists").parquet(f"{base}/_commits/{folder}")
    return write


def committed_batches(spark: SparkSession, output_dir: str) -> DataFrame:
    """The rows written by a stream's batches, one committed attempt per batch, with their ``batch_id``.

    Spark skips folders starting with ``_`` when it lists ``output_dir``, so the commit records never mix with the
    rows. The commit records hold one row per attempt, so choosing the attempt costs a small aggregation."""
    base = output_dir.rstrip("/")
    chosen = (spark.read.parquet(f"{base}/_commits").groupBy("batch_id").agg(F.min("attempt").alias("attempt")))
    rows = spark.read.parquet(base)
    return rows.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")


def _run(query_builder, checkpoint_dir: str, until_done: bool):
    writer = query_builder.option("checkpointLocation", checkpoint_dir)
    if until_done:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query


def orders_by_month_stream(spark: SparkSession, orders_path: str, checkpoint_dir: str, output_dir: str,
                           lateness_days: int = 90, files_per_batch: int | None = None, until_done: bool = True):
    """Start (and by default run to the end of the available files) the monthly order count stream."""
    orders = read_stream(spark, orders_path, schemas.ORDERS, files_per_batch)
    months = orders.select(F.date_trunc("month", "order_purchase_timestamp").alias("month_start"))
    # A row may arrive ``lateness_days`` after a later purchase; its month start then lies at most that many days
    # plus one month before the latest month start seen, which the delay covers.
    delay = f"{lateness_days + _MONTH_DAYS_MARGIN} days"
    counts = (months.withWatermark("month_start", delay)
              .groupBy("month_start").agg(F.count(F.lit(1)).alias("orders")))
    builder = counts.writeStream.outputMode("update").foreachBatch(_batch_writer(output_dir))
    return _run(builder, checkpoint_dir, until_done)


def orders_by_month_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current monthly order counts: for each month, the count from the latest batch that updated it."""
    batches = committed_batches(spark, output_dir)
    latest = batches.groupBy("month_start").agg(F.max_by("orders", "batch_id").alias("orders"))
    return (latest.select(F.to_date("month_start").alias("month"), F.col("orders").cast("bigint").alias("orders"))
            .orderBy("month"))


def revenue_by_month_stream(spark: SparkSession, payments_path: str, orders_path: str, checkpoint_dir: str,
                            output_dir: str, files_per_batch: int | None = None, until_done: bool = True):
    """Start (and by default run to the end of the available files) the monthly payment revenue stream."""
    payments = read_stream(spark, payments_path, schemas.PAYMENTS, files_per_batch).select(
        "order_id", "payment_value")
    orders = read_stream(spark, orders_path, schemas.ORDERS, files_per_batch).select(
        F.col("order_id").alias("_order_id"), F.trunc("order_purchase_timestamp", "month").alias("month"))
    matched = payments.join(orders, payments["order_id"] == orders["_order_id"], "inner")

    def per_month(batch: DataFrame) -> DataFrame:
        return batch.groupBy("month").agg(F.sum("payment_value").alias("revenue"))

    builder = matched.writeStream.outputMode("append").foreachBatch(_batch_writer(output_dir, per_month))
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)  # a query keeps the store that it starts with
    try:
        return _run(builder, checkpoint_dir, until_done)
    finally:
        spark.conf.set(_STATE_STORE, before)


def revenue_by_month_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current monthly revenue: the sum of every batch's matched payments per month."""
    batches = committed_batches(spark, output_dir)
    return (batches.groupBy("month").agg(F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
            .orderBy("month"))


def streaming_orders_by_month(spark: SparkSession, orders_path: str, work_dir: str,
                              lateness_days: int = 90) -> DataFrame:
    """Run the order stream over everything available under ``orders_path`` and return the monthly counts."""
    out = f"{work_dir.rstrip('/')}/output"
    orders_by_month_stream(spark, orders_path, f"{work_dir.rstrip('/')}/checkpoint", out, lateness_days)
    return orders_by_month_result(spark, out)


def streaming_revenue_by_month(spark: SparkSession, payments_path: str, orders_path: str, work_dir: str) -> DataFrame:
    """Run the payment stream over everything available and return the monthly revenue."""
    out = f"{work_dir.rstrip('/')}/output"
    revenue_by_month_stream(spark, payments_path, orders_path, f"{work_dir.rstrip('/')}/checkpoint", out)
    return revenue_by_month_result(spark, out)


# Plain SQL (DuckDB dialect) for the streams' results once every row has been read.

STREAMING_ORDERS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, count(*) AS orders
FROM shop_orders GROUP BY 1 ORDER BY 1
"""

STREAMING_REVENUE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
       CAST(sum(p.payment_value) AS DECIMAL(22,2)) AS revenue
FROM order_payments p JOIN shop_orders o ON p.order_id = o.order_id
GROUP BY 1 ORDER BY 1
"""
