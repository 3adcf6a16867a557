"""Joins against a side whose size is measured before it is broadcast.

A side computed by an aggregation over few distinct keys (one row per payment type, say) is tiny, but Spark's
planner estimates it from the size of its input and will not broadcast it; the big side is then hash-partitioned on
those few keys and lands in a few reduce tasks. ``join_measured`` checkpoints the small side to the shared checkpoint
location (so it is computed once and survives lost executors), counts its rows, and broadcasts it only when the count
is within ``max_rows``. Above that it falls back to an ordinary join, which adaptive execution can still split where
keys are skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 100_000


def join_measured(big: DataFrame, small: DataFrame, on: Column | list[str] | str, how: str = "inner",
                  max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` only if it has at most ``max_rows`` rows."""
    stored = small.checkpoint(eager=True)
    if stored.count() <= max_rows:
        return big.join(F.broadcast(stored), on, how)
    return big.join(stored, on, how)
