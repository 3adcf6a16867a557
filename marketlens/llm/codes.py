"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Components become integers, so every sum, mean and distance is exact and no result depends on the order of rows. Each
of a few rounds assigns all parts to their nearest entries and moves every entry to the mean of its parts. The rounds
run as Spark jobs over the whole table; only sums per entry come back, whose number depends on the codebook's size alone.

The nearest entry is found by equal-average search. By the Cauchy-Schwarz inequality, two parts of d components whose
sums differ by g are at least g * g / d apart. So the search starts among the entries with the most similar sum and goes
outward, until that bound exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_table, share_package
from marketlens.operators.joins import join_measured
from marketlens.operators.ranking import top_per_group

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
UNUSED = np.iinfo(np.int64).max


def part_bounds(size: int, parts: int = PARTS) -> list[slice]:
    """Where a vector of ``size`` components is cut. The parts are equal, or the first ones are one component longer."""
    sizes = [size // parts + (i < size % parts) for i in range(parts)]
    return [slice(sum(sizes[:i]), sum(sizes[:i + 1])) for i in range(parts)]


def nearest_entries(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` for each of ``rows`` and its squared distance; of equally near ones, the first."""
    size = max(rows.shape[1], 1)
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums, own = entries.sum(axis=1)[order], rows.sum(axis=1)
    above = np.searchsorted(sums, own)
    below = above - 1
    best, found = np.full(len(rows), UNUSED), np.zeros(len(rows), dtype=np.int64)
    active = np.arange(len(rows))
    while len(active):
        low, high, mine = below[active], above[active], own[active]
        gap_low = np.where(low >= 0, mine - sums[np.maximum(low, 0)], UNUSED)
        gap_high = np.where(high < len(sums), sums[np.minimum(high, len(sums) - 1)] - mine, UNUSED)
        gap = np.minimum(gap_low, gap_high)
        left = gap != UNUSED
        # Rounded up, the bound exceeds the best distance exactly where the fraction does.
        left[left] = -(-gap[left] * gap[left] // size) <= best[active[left]]
        active, down = active[left], (gap_low <= gap_high)[left]
        entry = order[np.where(down, below[active], above[active])]
        below[active] -= down
        above[active] += ~down
        distance = ((rows[active] - entries[entry]) ** 2).sum(axis=1)
        nearer = (distance < best[active]) | ((distance == best[active]) & (entry < found[active]))
        best[active[nearer]], found[active[nearer]] = distance[nearer], entry[nearer]
    return found, best


def _by_length(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: the numbers of the rows with such vectors, and these as the rows of a matrix."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        matrix = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), size)
        # Squared gaps between sums must fit 64 bits.
        if matrix.size and 2 * size * max(int(matrix.max()), -int(matrix.min())) >= 2 ** 31.5:
            raise ValueError(f"components of vectors of length {size} must stay below {2 ** 30.5 / size / SCALE:.0f}")
        yield rows, matrix


def integer_vectors(table: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """``key``, ``label`` and the vector's components times SCALE, rounded down. Rows whose vector is null or holds a
    null or non-finite component are left out."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col(vector).isNotNull() & finite).select(
        F.col(key).alias("id"), F.col(label).alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))


def first_codebooks(vectors: DataFrame) -> dict[int, list[np.ndarray]]:
    """For each length of vectors, a codebook for every part: that part of the ENTRIES vectors with the smallest ids."""
    order = [F.col("id").asc_nulls_last(), F.col("vector")]
    first = top_per_group(vectors.withColumn("size", F.size("vector")), ["size"], ENTRIES, order, "place")
    found: dict[int, list] = {}
    for row in first.select("size", "place", "vector").orderBy("size", "place").collect():
        found.setdefault(row["size"], []).append(row.vector)
    matrices = {size: np.array(rows, dtype=np.int64).reshape(len(rows), size) for size, rows in found.items()}
    return {size: [matrix[:, part] for part in part_bounds(size)] for size, matrix in matrices.items()}


def moved_codebooks(vectors: DataFrame, books: dict[int, list[np.ndarray]]) -> dict[int, list[np.ndarray]]:
    """The codebooks with each entry at the mean of the parts nearest to it, rounded down. Unused entries stay."""
    def sums(batches):
        for batch in batches:
            for _, matrix in _by_length(batch.column(0)):
                size = matrix.shape[1]
                for number, (part, entries) in enumerate(zip(part_bounds(size), books[size])):
                    nearest, _ = nearest_entries(matrix[:, part], entries)
                    total = np.zeros(entries.shape, dtype=np.int64)
                    np.add.at(total, nearest, matrix[:, part])
                    uses = np.bincount(nearest, minlength=len(entries))
                    used = np.flatnonzero(uses)
                    yield pa.RecordBatch.from_pydict({
                        "size": pa.array([size] * len(used), pa.int32()), "part": pa.array([number] * len(used), pa.int32()),
                        "entry": pa.array(used, pa.int32()), "uses": pa.array(uses[used], pa.int64()),
                        "total": pa.array(total[used].tolist(), pa.list_(pa.int64()))})

    share_package(vectors.sparkSession)
    found = vectors.select("vector").mapInArrow(sums, "size int, part int, entry int, uses bigint, total array<bigint>")
    means = (found.select("size", "part", "entry", "uses", F.posexplode("total").alias("place", "total"))
             .groupBy("size", "part", "entry", "place")
             .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("uses").alias("uses")))
    moved = {size: [entries.copy() for entries in parts] for size, parts in books.items()}
    for row in means.collect():
        moved[row["size"]][row.part][row.entry, row.place] = int(row.total) // row.uses
    return moved


def compress(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """The code of every vector: ``key``, ``code`` (two hex digits for each part), ``error`` (squared distance to what the
    code stands for), ``label_error`` (summed over rows with the same label; nulls are one) and ``codebooks_sha256``.

    Rows whose vector is null or holds a null or non-finite component are left out. Vectors of each length have
    codebooks of their own, and repeated ids are rows like any other. An empty table gives an empty result. Components
    so large that distances don't fit 64 bits fail the job; for 64 components that is beyond 5,000.
    """
    vectors = integer_vectors(table, key, vector, label)
    books = first_codebooks(vectors)
    for _ in range(ROUNDS):
        books = moved_codebooks(vectors, books)
    digests = {size: hashlib.sha256(",".join(str(x) for entries in parts for x in entries.ravel()).encode()).hexdigest()
               for size, parts in books.items()}

    def codes(batches):
        for batch in batches:
            ids, labels, column = batch.columns
            for rows, matrix in _by_length(column):
                size = matrix.shape[1]
                found = [nearest_entries(matrix[:, part], entries) for part, entries in zip(part_bounds(size), books[size])]
                text = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(rows)), labels.take(pa.array(rows)), pa.array([row.tobytes().hex() for row in text]),
                     pa.array(sum(distance for _, distance in found), pa.int64()), pa.array([digests[size]] * len(rows))],
                    names=["id", "label", "code", "error", "codebooks_sha256"])

    types = dict(vectors.dtypes)
    share_package(table.sparkSession)
    coded = vectors.mapInArrow(codes, f"id {types['id']}, label {types['label']}, code string, error bigint, "
                                      "codebooks_sha256 string").checkpoint()
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (join_measured(coded, by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select(F.col("id").alias(key), "code", "error", "label_error", "codebooks_sha256"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all stored embeddings."""
    return compress(read_table(spark, root, "embeddings"))
