"""Ordering, top-k and ranking without funnelling rows through one task.

``top_k`` lets Spark plan ``TakeOrderedAndProject``: every partition keeps its own best ``n`` rows and only those
are merged. ``top_per_group`` is a row-number filter that Spark turns into a ``WindowGroupLimit`` on both sides of
the shuffle, so even a group holding a third of the rows sends at most ``n`` rows per map task.

``rank_desc`` is a global ``rank()`` that stays distributed. A plain ``rank().over(Window.orderBy(...))`` moves all
rows into a single partition. Here the ranked values are first collapsed to one row per distinct value, cut into
value ranges at approximate quantiles (a bounded list of boundaries), ranked inside each range, and shifted by the
number of rows in all higher ranges. There are at least as many ranges as shuffle partitions, so a cluster sized for
its data also gets ranges sized for its tasks, and each value finds its range by binary search (``Bucketizer``).
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows of ``df`` in the given total order."""
    return df.orderBy(*order).limit(n)


def top_per_group(df: DataFrame, group: list[str], n: int, order: list[Column], number_col: str) -> DataFrame:
    """Rows numbered 1..n within each group by ``order``; rows numbered above ``n`` are dropped."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(number_col, F.row_number().over(w).cast("bigint")).where(F.col(number_col) <= n)


def rank_desc(df: DataFrame, value: str, rank_col: str, ranges: int = 64, rel_error: float = 0.001) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows whose ``value`` is strictly larger (NULL values rank first).

    Equal values share a rank and leave gaps, exactly like SQL ``rank()`` ordered by ``value`` descending with NULLs
    first. The work is spread over at least ``ranges`` value ranges (more when ``spark.sql.shuffle.partitions`` is
    larger); their boundaries are the only data sent to the driver. ``df`` is checkpointed once, since it is read both
    to find the boundaries and to rank.
    """
    df = df.checkpoint(eager=True)
    ranked = (larger_counts(df, value, ranges, rel_error)
              .select(F.col("value").alias("_value"), (F.col("larger") + 1).cast("bigint").alias(rank_col)))
    return df.join(ranked, F.col(value).eqNullSafe(F.col("_value")), "inner").drop("_value")


def larger_counts(df: DataFrame, value: str, ranges: int = 64, rel_error: float = 0.001) -> DataFrame:
    """Each distinct ``value`` of ``df`` with the number of ``rows`` that have it and of those with a ``larger`` one.

    NULL counts as larger than everything. ``df`` is read twice, so it should be stored or cheap to compute.
    """
    ranges = max(ranges, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    probabilities = [i / ranges for i in range(1, ranges)]
    # Infinite or NaN boundaries are dropped: the outer splits already cover them, and fewer boundaries only merge
    # neighbouring ranges.
    bounds = sorted(set(b for b in counts.where(F.col(value).isNotNull())
                        .approxQuantile(value, probabilities, rel_error) if b is not None and math.isfinite(b)))
    v = F.col(value)
    as_double = counts.withColumn("_as_double", v.cast("double"))
    # Bucket i holds values in [bounds[i-1], bounds[i]), so len(bounds) - i boundaries lie strictly above the value:
    # 0 for the largest values. The cast to double keeps the order of the values, so ranges never cross.
    splits = [float("-inf")] + bounds + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_as_double", outputCol="_bucket",
                          handleInvalid="keep").transform(as_double)
    higher = (F.lit(len(bounds)) - F.col("_bucket")).cast("int")
    # NULL values come before everything.
    keyed = bucketed.withColumn("_range", F.when(v.isNull(), F.lit(-1)).otherwise(higher)).drop("_as_double",
                                                                                               "_bucket")
    per_range = keyed.groupBy("_range").agg(F.sum("_rows").alias("_range_rows"))
    # One row per range: a window over it is a window over at most ``ranges + 1`` rows.
    offsets = per_range.withColumn(
        "_offset",
        F.coalesce(F.sum("_range_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_range", "_offset")
    within = Window.partitionBy("_range").orderBy(v.desc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return (keyed.join(F.broadcast(offsets), "_range")
            .withColumn("_higher", F.coalesce(F.sum("_rows").over(within), F.lit(0)))
            .select(v.alias("value"), F.col("_rows").alias("rows"), (F.col("_offset") + F.col("_higher")).alias("larger")))


def score_by_share(df: DataFrame, values: dict[str, str], groups: int = 5) -> DataFrame:
    """Score columns of ``df`` from 1 to ``groups`` by the share of rows with a strictly smaller value.

    ``values`` maps each column, which holds no NULL, to the name of its score. A score is 1 + floor(groups * b / n) for b
    of n rows with a smaller value, so equal values always share a score. Only the lowest value of each score is looked
    for; these few values then score every row without another join. ``df`` is checkpointed once.
    """
    df = df.checkpoint(eager=True)
    n = df.count()
    scores = {}
    for value, name in values.items():
        smaller = (F.lit(n) - F.col("larger") - F.col("rows")) * groups
        lowest = larger_counts(df, value).agg(*(F.min(F.when(smaller >= F.lit(n) * k, F.col("value"))).alias(f"from_{k + 1}")
                                                for k in range(1, groups))).first()
        reached = [F.when(F.col(value) >= F.lit(bound), 1).otherwise(0) for bound in lowest if bound is not None]
        scores[name] = sum(reached, F.lit(1)).cast("int")
    return df.withColumns(scores)
