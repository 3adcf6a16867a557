"""Small helpers that the operators share."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import marketlens

#: The columns of a table of documents.
DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``root/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def map_rows(df: DataFrame, rows: Callable[..., Iterator[tuple]], schema: str, at_once: int | None = None) -> DataFrame:
    """Apply ``rows(*columns)`` to each Arrow batch of ``df``; it yields the output rows as tuples in schema order.

    Only one batch is held at a time, so memory does not grow with the partition. Where rows are large or give many
    others, ``at_once`` cuts batches into parts of at most that many rows.
    """
    names = df.sparkSession.createDataFrame([], schema).schema.names
    types = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
             "boolean": pa.bool_(), "array<double>": pa.list_(pa.float64()), "array<bigint>": pa.list_(pa.int64()),
              "binary": pa.binary()}
    kinds = [types[kind] for _, kind in df.sparkSession.createDataFrame([], schema).dtypes]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, at_once) if at_once else batches:
            found = list(rows(*(column.to_pylist() for column in batch.columns)))
            columns = zip(*found) if found else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    share_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def parts(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows, without copying them."""
    return (batch.slice(start, rows) for batch in batches for start in range(0, len(batch), rows))


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver has it, if it isn't installed for them."""
    home, environment = os.path.dirname(os.path.dirname(marketlens.__file__)), spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if home not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, home]))


def fold(column: str, parts: int):
    """The row's fold, 0 to ``parts`` - 1, from the CRC-32 of the id written as text; a null id is in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(parts)), F.lit(0))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def store(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as Parquet to a new folder and read from there."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
