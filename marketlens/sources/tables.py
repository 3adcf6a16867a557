"""Reading and writing marketplace tables.

``Tables`` is the single input of every report: it opens each raw table lazily, with its fixed schema, either from a
folder of Parquet tables or from DataFrames supplied by the caller. The derived clean customer and location tables
are built from it on demand and stay lazy, so Catalyst can prune columns and push filters into the scans.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from marketlens.sources import schemas

# Attribute name on ``Tables`` -> stored table name.
TABLE_NAMES = {
    "orders": "shop_orders",
    "items": "order_items",
    "payments": "order_payments",
    "reviews": "order_reviews",
    "products": "products",
    "sellers": "sellers_list",
    "customers": "customer_list",
    "geolocations": "geolocations",
}


def scan_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """All rows of a stored table ``root/table.<fmt>``, read with its fixed schema."""
    schema = schemas.RAW_TABLES.get(table)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{root.rstrip('/')}/{table}.{fmt}")


def load_csv(spark: SparkSession, path: str, table: str, sep: str = ",",
             timestamp_format: str = "yyyy-MM-dd HH:mm:ss[.SSSSSS]", date_format: str = "yyyy-MM-dd",
             multiline: bool = True, null: str = "\\N", escape: str = "\\") -> DataFrame:
    """Import a raw CSV export with a header line into its typed table.

    The header must name the table's columns in order, and a value that doesn't fit its column's type fails the read, also
    an amount with more decimals than the column has. ``null`` marks NULL, so a quoted empty field stays empty text; it
    must be a text that no value has. ``escape`` stands before a quote inside a value (a quote, where quotes are doubled).
    Spaces, backslashes and line breaks stay as they are. Free text such as review comments can hold line breaks inside
    quotes, which ``multiline`` allows; Spark then reads each file in one task, so large exports should arrive as folders
    of many files.
    """
    schema = schemas.RAW_TABLES[table]
    amounts = [field for field in schema if isinstance(field.dataType, DecimalType)]
    wide = StructType([StructField(f.name, DecimalType(38, 18) if f in amounts else f.dataType) for f in schema])
    rows = (spark.read.schema(wide)
            .options(header="true", sep=sep, mode="FAILFAST", multiLine=str(multiline), enforceSchema="false", nullValue=null,
                     emptyValue="", escape=escape, lineSep="\n", ignoreLeadingWhiteSpace="false",
                     ignoreTrailingWhiteSpace="false", timestampNTZFormat=timestamp_format, dateFormat=date_format)
            .csv(path))

    def fitting(field: StructField) -> Column:
        value = F.col(field.name)
        short = value.try_cast(field.dataType)
        wrong = F.concat(F.lit(f"{table}.{field.name} doesn't fit {field.dataType.simpleString()}: "), value.cast("string"))
        return F.when(value.isNull() | (short == value), short).otherwise(F.raise_error(wrong).cast(field.dataType))

    return rows.withColumns({field.name: fitting(field) for field in amounts}) if amounts else rows


def materialize(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a new table at ``path`` and return the stored table read back.

    Like creating a table from a query, the write fails if ``path`` already exists; earlier output is never
    replaced or removed. Parquet is written with Zstandard, which takes less space than Spark's default."""
    writer = df.write.mode("errorifexists").format(fmt)
    (writer.option("compression", "zstd") if fmt == "parquet" else writer).save(path)
    return df.sparkSession.read.format(fmt).schema(df.schema).load(path)


def new_version(root: str) -> str:
    """A new folder under ``root`` for the output of one run. Later runs have greater names."""
    return f"{root.rstrip('/')}/version={time.time_ns():020d}-{uuid.uuid4().hex}"


def publish(spark: SparkSession, version: str) -> None:
    """Make a complete version the current one of its folder. It takes the place of earlier output, which stays on
    disk for readers that still use it; a run that fails never publishes."""
    root = version.rpartition("/")[0]
    spark.createDataFrame([(version.rpartition("/")[2],)], "version string").coalesce(1).write.mode("append").parquet(
        f"{root}/published")


def current_version(spark: SparkSession, root: str) -> str:
    """The folder of the latest published version under ``root``."""
    root = root.rstrip("/")
    return f"{root}/{spark.read.parquet(f'{root}/published').agg(F.max('version')).first()[0]}"


class Tables:
    """The marketplace tables a report reads, opened lazily.

    ``Tables(spark, root)`` reads ``root/<table>.parquet``; ``Tables.of(spark, orders=df, ...)`` uses given
    DataFrames (missing ones are empty). Both expose ``orders``, ``items``, ``payments``, ``reviews``, ``products``,
    ``sellers``, ``customers`` and ``geolocations``, plus the derived ``clean_customers`` and
    ``clean_geolocations``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, fmt: str = "parquet",
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._frames = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        unknown = set(frames) - set(TABLE_NAMES) - {"clean_customers", "clean_geolocations"}
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        return cls(spark, frames=frames)

    @classmethod
    def prepared(cls, spark: SparkSession, root: str, raw_root: str) -> "Tables":
        """The current output of the preparation job under ``root``. The raw customer and location lists, which some
        reports and key rules need besides the clean ones, are read from ``raw_root``."""
        return cls.stored(spark, current_version(spark, root), cls(spark, raw_root))

    @classmethod
    def stored(cls, spark: SparkSession, stored: str, raw: "Tables") -> "Tables":
        """The prepared tables in the folder ``stored``, with the customer and location lists of ``raw``."""
        return cls(spark, stored, frames={
            "customers": raw.customers, "geolocations": raw.geolocations,
            "clean_customers": spark.read.parquet(f"{stored}/customer_list_clean.parquet"),
            "clean_geolocations": spark.read.parquet(f"{stored}/geolocations_clean.parquet")})

    def _table(self, attr: str) -> DataFrame:
        if attr not in self._frames:
            name = TABLE_NAMES[attr]
            if self.root is None:
                schema = schemas.RAW_TABLES[name]
                self._frames[attr] = self.spark.createDataFrame([], schema)
            else:
                self._frames[attr] = scan_table(self.spark, self.root, name, self.fmt)
        return self._frames[attr]

    orders = property(lambda self: self._table("orders"))
    items = property(lambda self: self._table("items"))
    payments = property(lambda self: self._table("payments"))
    reviews = property(lambda self: self._table("reviews"))
    products = property(lambda self: self._table("products"))
    sellers = property(lambda self: self._table("sellers"))
    customers = property(lambda self: self._table("customers"))
    geolocations = property(lambda self: self._table("geolocations"))

    def row_count(self) -> int:
        """Rows of all raw tables together; Parquet files tell it without their rows being read."""
        return reduce(DataFrame.union, [self._table(attr).select(F.lit(1)) for attr in TABLE_NAMES]).count()

    @property
    def clean_customers(self) -> DataFrame:
        """One row per subscriber with a transaction; see ``operators.prepare.dedupe_customers``."""
        if "clean_customers" not in self._frames:
            from marketlens.operators.prepare import dedupe_customers

            self._frames["clean_customers"] = dedupe_customers(self.customers)
        return self._frames["clean_customers"]

    @property
    def clean_geolocations(self) -> DataFrame:
        """Typed, repaired locations; see ``operators.prepare.clean_geolocations``."""
        if "clean_geolocations" not in self._frames:
            from marketlens.operators.prepare import clean_geolocations

            self._frames["clean_geolocations"] = clean_geolocations(self.geolocations)
        return self._frames["clean_geolocations"]

    def derived(self, name: str, build) -> DataFrame:
        """A table derived from the raw ones, built by ``build()`` on first use and then reused.

        A caller that runs many reports can supply stored versions with ``with_frames`` under the same name.
        """
        if name not in self._frames:
            self._frames[name] = build()
        return self._frames[name]

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy in which the given tables replace the stored ones (used to reuse materialized tables).

        Replacing a raw table drops every derived table built so far, since it was built from the old one.
        """
        replaces_raw = any(name in TABLE_NAMES for name in frames)
        kept = {k: v for k, v in self._frames.items() if k in TABLE_NAMES or not replaces_raw}
        kept.update(frames)
        return Tables(self.spark, self.root, self.fmt, kept)
