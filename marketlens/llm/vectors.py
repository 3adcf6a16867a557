"""Reading embeddings for comparison by cosine."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import map_rows


def unit_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, ``unit``, the vector at length 1 as binary 64-bit floats, and ``width``, its number of components, for
    every row that can be compared: not for null, empty and zero vectors and those with a null or non-finite component.
    """
    def rows(keys, values):
        for k, value in zip(keys, values):
            x = np.array(value, dtype=float)
            largest = np.abs(x).max()
            if np.isfinite(largest) and largest > 0:
                x /= largest
                yield k, (x / np.sqrt(x @ x)).tobytes(), len(x)

    return map_rows(table.select(key, vector).where(F.size(vector) > 0), rows, f"{key} bigint, unit binary, width int")


def for_each_width(units: DataFrame, compare: Callable[[DataFrame, int], DataFrame], schema: str) -> DataFrame:
    """The rows of ``compare(units of one width, width)`` for all widths together, as vectors of different widths have no
    cosine. A table holds as many widths as models that made its vectors, mostly one."""
    widths = sorted(r["width"] for r in units.select("width").distinct().collect())
    found = [compare(units.where(F.col("width") == width).drop("width"), width) for width in widths]
    return reduce(DataFrame.union, found) if found else units.sparkSession.createDataFrame([], schema)


def stack(units: list[bytes]) -> np.ndarray:
    """The vectors as rows of a matrix."""
    return np.frombuffer(b"".join(units), dtype=float).reshape(len(units), -1)
