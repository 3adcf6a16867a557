"""Column profiles: what a set of tables holds, before anything relies on it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.sources import schemas


def profile_columns(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: values, NULLs, exact number of different values, and characters of text.

    ``characters`` is NULL for columns that don't hold text. All columns of all tables are counted by one aggregation: each
    value becomes a row under its column, equal ones combine before they move, and each different value is then counted
    once. So a frequent value is no burden, and no task holds the values of a column.
    """
    spark = next(iter(frames.values())).sparkSession
    named = spark.createDataFrame([(table, name, kind == "string") for table, df in frames.items() for name, kind in df.dtypes],
                                  "table_name string, column_name string, is_text boolean")

    def values(table: str, df: DataFrame) -> DataFrame:
        cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns))
        return df.select(F.lit(table).alias("table_name"), F.inline(cells))

    different = (reduce(DataFrame.unionByName, (values(*item) for item in frames.items()))
                 .groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    known = F.col("value").isNotNull()
    counts = different.groupBy("table_name", "column_name").agg(
        F.sum(F.when(known, F.col("rows"))).alias("non_nulls"), F.sum(F.when(~known, F.col("rows"))).alias("nulls"),
        F.count("value").alias("distinct_values"), F.sum(F.char_length("value") * F.col("rows")).alias("characters"))
    return named.join(counts, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("non_nulls", "nulls", "distinct_values")),
        F.when(F.col("is_text"), F.coalesce("characters", F.lit(0))).alias("characters"))


def _column_profile(table: str, name: str, text: bool) -> str:
    characters = f"coalesce(sum(length({name})), 0)" if text else "NULL"
    return (f"SELECT '{table}' AS table_name, '{name}' AS column_name, count({name}) AS non_nulls, count(*) - count({name}) AS nulls, "
            f"count(DISTINCT {name}) AS distinct_values, CAST({characters} AS BIGINT) AS characters FROM {table}")


# The profile of the raw tables stated in plain SQL (DuckDB dialect).
PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    _column_profile(table, field.name, field.dataType.simpleString() == "string")
    for table, schema in schemas.RAW_TABLES.items() for field in schema)
