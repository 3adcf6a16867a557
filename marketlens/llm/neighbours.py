"""Nearest neighbours by cosine, searched along shifted Hilbert curves.

Each curve orders all vectors by the Hilbert index of a few projected coordinates, under its own projection and shift,
so vectors that one curve separates stand close on another. The order is cut into ranges of equal size; a query
compares itself with every vector in the ranges around its own, and the finds of all curves merge into one list.

Nothing is left out of the index. How many ranges a query looks at is measured, not assumed: a bounded number of the
queries is compared with the whole table once, and the window becomes as wide as it takes to reach their true
neighbours. In clustered data few ranges are enough at any table size; in data without structure near and far vectors
differ little in any few coordinates, and the window takes in much of the table. Equal vectors stand on the curves once,
with their smallest ids, so however many there are, they take no room from others. Different vectors of one cell are
ordered differently on each curve.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import map_rows, read_table, share_package
from marketlens.llm.vectors import for_each_width, stack, unit_vectors

BITS = 5
FINE = 64  # vectors in the ranges that the window is measured in
SAMPLED = 20_000  # in large tables, one vector of so many helps to place the borders; ranges hold about four times as many
FOUND = "query_id bigint, vec_id bigint, score double"


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along the Hilbert curve of grid cells (rows of coordinates below 2 ** bits)."""
    x = cells.astype(np.int64).T.copy()
    size = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(size):
            high = (x[i] >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, size):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(size):
            index = (index << 1) | ((x[i] >> level) & 1)
    return index


class Curves:
    """``count`` Hilbert orders over ``axes`` projected coordinates each; the same for the same seed."""

    def __init__(self, width: int, count: int, axes: int, seed: int = 7):
        random = np.random.default_rng(seed)
        turns = [np.linalg.qr(random.normal(size=(width, width)))[0] for _ in range(-(-count * axes // width))]
        self.axes = np.hstack(turns)[:, :count * axes].reshape(width, count, axes).transpose(1, 0, 2)
        self.shifts = random.uniform(-0.5, 0.5, size=(count, 1, axes))
        self.columns, self.curves = (random.integers(2 ** 63, size=n, dtype=np.uint64) * 2 + 1 for n in (width, count))

    def keys(self, units: np.ndarray) -> np.ndarray:
        """One row of keys for each curve; the low 31 bits come from the whole vector and order those of one cell."""
        spread = np.einsum("nw,cwa->cna", units, self.axes) * np.sqrt(units.shape[1])
        cells = np.clip((np.tanh(0.7 * (spread + self.shifts)) + 1) * 2 ** (BITS - 1), 0, 2 ** BITS - 1)
        bits = units.view(np.uint64)
        mixed = ((bits ^ bits >> np.uint64(29)) * self.columns).sum(axis=1, dtype=np.uint64)
        mixed ^= mixed >> np.uint64(32)
        ties = (mixed * self.curves[:, None] >> np.uint64(33)).astype(np.int64)
        return np.stack([hilbert_index(c) << 31 | t for c, t in zip(cells.astype(np.int64), ties)])


def _nearest(found: int):
    def compare(base: pa.Table, queries: pa.Table) -> pa.Table:
        ids, asked = base["ids"].to_pylist(), queries["id"].to_pylist()
        rows: list[tuple] = []
        if len(ids) and len(asked):
            all_units, units = stack(base["unit"].to_pylist()), stack(queries["unit"].to_pylist())
            rough = units @ all_units.T
            for i, row in enumerate(rough):  # one more than asked for, as the query itself is among them
                least = np.partition(row, -found - 1)[-found - 1] - 1e-12 if len(row) > found + 1 else -2.0
                near = np.flatnonzero(row >= least)
                scores = (all_units[near] * units[i]).sum(axis=1).tolist()
                best = sorted((-score, other) for n, score in zip(near, scores) for other in ids[n] if other != asked[i])
                rows += ((asked[i], other, -score) for score, other in best[:found])
        columns = zip(*rows) if rows else ([], [], [])
        return pa.table({n: pa.array(c, t) for n, c, t in
                         zip(("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()))})

    return compare


def _window(merged: DataFrame, wanted: DataFrame, ranges_of, found: int, probes: int, recall: float) -> int:
    """How many ranges on either side hold the share ``recall`` of the true neighbours of up to ``probes`` queries, each
    on the curve where it is closest."""
    asked = [bytes(r["unit"]) for r in wanted.orderBy(F.xxhash64("id"), "id").select("unit").limit(probes).collect()]
    if not asked:
        return 0
    own, places = stack(asked), ranges_of(asked)

    def nearest(vectors):
        if vectors:
            scores, at = stack(vectors) @ own.T, ranges_of(vectors)
            for probe, column in enumerate(scores.T):
                for i in np.argsort(-column)[:found + 1].tolist():
                    if vectors[i] != asked[probe]:
                        yield probe, float(column[i]), int(np.abs(at[:, i] - places[:, probe]).min())

    best = Window.partitionBy("probe").orderBy(F.desc("score"), "gap")
    gaps = (map_rows(merged.select("unit"), nearest, "probe int, score double, gap int")
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= found).select("gap").collect())
    return int(np.quantile([r["gap"] for r in gaps], recall, method="higher")) if gaps else 0


def nearest_neighbours(table: DataFrame, queries, found: int = 5, curves: int = 6, axes: int = 6, recall: float = 0.96,
                       probes: int = 200, range_rows: int = 2048, block: int = 16_384, sample: int = 50_000,
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the nearest vectors found for the rows where ``queries``,
    a condition on ``key``, holds. All other rows with as many components are candidates.

    The window is as wide as it takes to find the share ``recall`` of the true neighbours of ``probes`` queries. Queries
    are compared in blocks of about ``block``, each with its own copy of the candidates, so no task holds more at once
    in a larger table. Ranges are joined up to ``range_rows`` vectors where the window is wide. Their borders come from
    ``sample`` vectors, more from 20,000 times as many rows on. Ties go to the smaller id. Vectors that cannot be
    compared take no part.
    """
    units = unit_vectors(table, key, vector).withColumnRenamed(key, "id").checkpoint()
    share_package(table.sparkSession)

    def search(vectors: DataFrame, width: int) -> DataFrame:
        return _search(vectors, width, queries, found, (curves, axes), recall, probes, range_rows, block, sample)

    near = for_each_width(units, search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= found)
            .select("query_id", "rank", "vec_id", "score"))


def _search(units: DataFrame, width: int, queries, found: int, shape: tuple[int, int], recall: float, probes: int,
            range_rows: int, block: int, sample: int) -> DataFrame:
    """The nearest vectors that each query finds in each range around its own, for vectors of one width."""
    smallest = Window.partitionBy("unit").orderBy("id")
    merged = (units.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= found + 1)
              .groupBy("unit").agg(F.collect_list("id").alias("ids")).select("ids", "unit").checkpoint())
    total = merged.count()
    order = Curves(width, *shape)

    def placed(vectors):
        for curve, keys in enumerate(order.keys(stack(vectors)).tolist()) if vectors else ():
            yield from ((curve, k) for k in keys)

    sample = max(sample, total // SAMPLED)
    shown = merged.where(F.pmod(F.xxhash64("unit"), F.lit(-(-total // sample) or 1)) == 0).select("unit")
    sampled = map_rows(shown, placed, "curve int, place bigint").toArrow()
    ranges = max(1, min(total // FINE, sample // 4))
    borders = [np.quantile(sampled["place"].to_numpy()[sampled["curve"].to_numpy() == c],
                           np.arange(1, ranges) / ranges, method="nearest") if len(sampled) else np.zeros(0)
               for c in range(shape[0])]

    def ranges_of(vectors: list[bytes], borders: list[np.ndarray] = borders) -> np.ndarray:
        return np.stack([np.searchsorted(b, k, side="right") for b, k in zip(borders, order.keys(stack(vectors)))])

    wanted = units.where(queries(F.col("id")))
    blocks = max(1, -(-wanted.count() // block))
    reach = _window(merged, wanted, ranges_of, found, probes, recall) if ranges > 1 else 0
    # A wide window needs no fine ranges: neighbouring ones are joined, so that a query is copied to few of them.
    joined = max(1, min(reach // 4, range_rows // FINE))
    wide, reach, ranges = [b[joined - 1::joined] for b in borders], -(-reach // joined), -(-ranges // joined)

    def spread(around: int, blocks_of):
        def rows(ids, vectors):
            for curve, places in enumerate(ranges_of(vectors, wide).tolist() if ids else ()):
                for i, unit, at in zip(ids, vectors, places):
                    for r in range(max(0, at - around), min(ranges, at + around + 1)):
                        for b in blocks_of(i):
                            yield (curve * ranges + r) * blocks + b, i, unit
        return rows

    def own_block(i: int) -> tuple[int]:
        return ((i * 0x9E3779B97F4A7C15 % 2 ** 64 >> 33) % blocks,)

    asked = map_rows(wanted, spread(reach, own_block), "cell bigint, id bigint, unit binary")
    held = map_rows(merged, spread(0, lambda _: range(blocks)), "cell bigint, ids array<bigint>, unit binary")
    return held.groupBy("cell").cogroup(asked.groupBy("cell")).applyInArrow(_nearest(found), FOUND)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all embeddings."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), lambda key: key % 50 == 0)
