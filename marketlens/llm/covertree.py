"""Groups of near-duplicate embeddings: all pairs within a cosine threshold, by traversing two cover trees at once.

Vectors at length 1 have cosine c at distance sqrt(2 - 2c). The top level of the tree is a set of centres; each vector
belongs to the nearest one, and a centre with many vectors is split into several blocks of bounded size. Inside a block, nested
levels with halving radii cover the vectors: every node lies within its parent's radius and keeps the real distance to
its farthest descendant.

Pairs of trees are traversed from the top. Two nodes farther apart than the threshold plus both radii hold no pair and
are dropped; two nodes so close that the farthest descendants still match are taken whole, without comparing them.
Only what is left is compared, in double precision. Links are counted and merged where they are found, so a group
of copies adds one row for each vector and group of blocks, never its pairs.

A task compares two groups of blocks. Vectors are sent once for each other group, not for each other block, and a task's
memory depends on the size of a group, not on the number of vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import map_rows, read_table, share_package
from marketlens.llm.components import connected_components
from marketlens.llm.vectors import for_each_width, stack, unit_vectors

RADII = (1.0, 0.5, 0.25, 0.125)
PAIRED_FROM = 2  # the level from which single pairs of nodes are followed
SLACK = 2e-3  # more than the error of a distance taken in single precision
MOST = 200_000  # node pairs visited at once
PART = 25_000  # and compared at once, which bounds the memory of a task
STRIP = 1_000_000  # distances whose near pairs are listed at once
SENT = 20_000  # rows that a task prepares at once for other tasks
GROUP_BYTES = 16 << 20  # vectors of a group of blocks
LINKS = "id bigint, links bigint, low bigint"


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    found = a.astype(np.float32) @ b.astype(np.float32).T
    found *= -2
    found += 2
    return np.sqrt(np.maximum(found, 0, out=found), out=found)


def cover(units: np.ndarray) -> np.ndarray:
    """For each level, the row number of each vector's node: the first vector of the same parent within the radius."""
    distance = _distances(units, units)
    parent, levels = np.zeros(len(units), dtype=np.int32), []
    for radius in RADII:
        within, node = distance <= radius, np.full(len(units), -1, dtype=np.int32)
        # A parent's own centre goes first, which keeps the levels nested.
        for i in [*np.unique(parent).tolist(), *range(len(units))]:
            if node[i] < 0:
                node[within[i] & (node < 0) & (parent == parent[i])] = i
        levels.append(node)
        parent = node
    return np.stack([*levels, np.arange(len(units), dtype=np.int32)])


class Tree:
    """One block's vectors with the nodes of every level; the last level holds the vectors themselves."""

    def __init__(self, units: np.ndarray, levels: np.ndarray):
        self.units, self.levels = units, levels
        self.reach, self.weight, self.below = [], [], []
        for depth, node in enumerate(levels):
            reach = np.zeros(len(units))
            np.maximum.at(reach, node, np.sqrt(((units - units[node]) ** 2).sum(axis=1)))
            self.reach.append(reach)
            self.weight.append(np.bincount(node, minlength=len(units)))
            if depth:
                nodes = np.unique(node)
                parents = levels[depth - 1][nodes]
                order = np.argsort(parents, kind="stable")
                count = np.bincount(parents, minlength=len(units))
                self.below.append((nodes[order], np.cumsum(count) - count, count))


def _cosines(a: Tree, b: Tree, p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The cosine of row ``p[i]`` of ``a`` and row ``q[i]`` of ``b``, in double precision."""
    found = np.empty(len(p))
    for i in range(0, len(p), PART):
        found[i:i + PART] = (a.units[p[i:i + PART]] * b.units[q[i:i + PART]]).sum(axis=1)
    return found


def _children(a: Tree, b: Tree, depth: int, p: np.ndarray, q: np.ndarray):
    """Every pair of a child of ``p`` and a child of ``q``, in parts of bounded size."""
    (nodes_a, start_a, count_a), (nodes_b, start_b, count_b) = a.below[depth], b.below[depth]
    size = count_a[p] * count_b[q]
    part = np.cumsum(size) // MOST
    for group in np.split(np.arange(len(p)), np.flatnonzero(np.diff(part)) + 1):
        pair = np.repeat(group, size[group])
        at = np.arange(len(pair)) - np.repeat(np.cumsum(size[group]) - size[group], size[group])
        wide = count_b[q[pair]]
        yield nodes_a[start_a[p[pair]] + at // wide], nodes_b[start_b[q[pair]] + at % wide]


def traverse(a: Tree, b: Tree, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many vectors of ``b`` each vector of ``a`` is linked to, the reverse, and for the rows of ``a`` followed by those
    of ``b`` the first row that each is joined to by links."""
    limit, last = np.sqrt(2 - 2 * cosine), len(a.levels) - 1
    links_a, links_b = np.zeros(len(a.units), dtype=np.int64), np.zeros(len(b.units), dtype=np.int64)
    label = np.arange(len(a.units) + len(b.units))

    def join(p: np.ndarray, q: np.ndarray) -> None:
        if len(p):
            label[:] = _lowest(len(label), np.concatenate([np.arange(len(label)), p]),
                               np.concatenate([label, q + len(a.units)]))

    def visit(depth: int, p: np.ndarray, q: np.ndarray, distance: np.ndarray | None) -> None:
        if depth == last:
            match = _cosines(a, b, p, q) >= cosine
            p, q = p[match], q[match]
            np.add.at(links_a, p, 1)
            np.add.at(links_b, q, 1)
            join(p, q)
            return
        if distance is None:
            distance = np.sqrt(np.maximum(2 - 2 * _cosines(a, b, p, q), 0))
        spread = a.reach[depth][p] + b.reach[depth][q]
        whole = distance + spread <= limit - SLACK
        if whole.any():
            x, y = p[whole], q[whole]
            for tree, links, own, other, weight in ((a, links_a, x, y, b.weight), (b, links_b, y, x, a.weight)):
                added = np.bincount(own, weight[depth][other], minlength=len(tree.units)).astype(np.int64)
                links += added[tree.levels[depth]]
            # All of x's vectors are linked to y's centre, and all of y's to x's.
            join(x, y)
            for tree, own, other in ((a, x, y), (b, y, x)):
                rows = np.flatnonzero(np.isin(tree.levels[depth], own))
                mate = np.zeros(len(tree.units), dtype=np.int64)
                mate[own] = other
                mates = mate[tree.levels[depth][rows]]
                join(*((rows, mates) if own is x else (mates, rows)))
        left = ~whole & (distance <= limit + spread + SLACK)
        if left.any():
            for x, y in _children(a, b, depth, p[left], q[left]):
                visit(depth + 1, x, y, None)

    # The upper levels have few nodes, whose distances one matrix product gives; nodes without a near partner are
    # dropped with all below them.
    open_a, open_b = np.ones(len(a.units), dtype=bool), np.ones(len(b.units), dtype=bool)
    for depth in range(PAIRED_FROM + 1):
        nodes_a, nodes_b = np.unique(a.levels[depth][open_a]), np.unique(b.levels[depth][open_b])
        if depth < PAIRED_FROM and 2 * (len(nodes_a) + len(nodes_b)) > len(a.units) + len(b.units):
            continue  # a level that hardly groups anything saves nothing
        distance = _distances(a.units[nodes_a], b.units[nodes_b])
        near = distance <= ((limit + SLACK + a.reach[depth][nodes_a]).astype(np.float32)[:, None]
                            + b.reach[depth][nodes_b].astype(np.float32))
        open_a = np.isin(a.levels[depth], nodes_a[near.any(axis=1)])
        open_b = np.isin(b.levels[depth], nodes_b[near.any(axis=0)])
    strip = max(1, STRIP // max(1, len(nodes_b)))
    for i in range(0, len(nodes_a), strip):
        p, q = np.nonzero(near[i:i + strip])
        visit(PAIRED_FROM, nodes_a[i + p], nodes_b[q], distance[i + p, q])
    return links_a, links_b, label


def _lowest(size: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The smallest row number that each row is joined to, directly or not."""
    label = np.arange(size)
    while True:
        low, new = np.minimum(label[x], label[y]), label.copy()
        for rows in (x, y, label[x], label[y]):
            np.minimum.at(new, rows, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _build(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("id", "ascending"), ("unit", "ascending")])
    levels = cover(stack(rows["unit"].to_pylist())).T
    return rows.append_column("levels", pa.array([x.tobytes() for x in np.ascontiguousarray(levels)], pa.binary()))


def _compare(cosine: float, allowed: np.ndarray):
    """Links between two groups of blocks, or within one. ``allowed`` tells which centres can have linked vectors."""
    def links(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("block", "ascending"), ("id", "ascending"), ("unit", "ascending")])
        ids, block, top, group = (rows[name].to_numpy() for name in ("id", "block", "top", "group"))
        units = stack(rows["unit"].to_pylist())
        levels = np.frombuffer(b"".join(rows["levels"].to_pylist()), dtype=np.int32).reshape(len(ids), -1).T
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        spans = [np.arange(i, j) for i, j in zip(starts, [*starts[1:], len(ids)])]
        trees = [Tree(units[own], levels[:, own]) for own in spans]
        within = group.min() == group.max() and rows["within"][0].as_py()
        order = np.argsort(ids, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        count, joins = np.zeros(len(ids), dtype=np.int64), [(np.zeros(0, dtype=np.int64),) * 2]
        for i, one in enumerate(spans):
            for j, two in enumerate(spans[i:], i):
                if not allowed[top[one[0]], top[two[0]]] or not within and group[one[0]] == group[two[0]]:
                    continue
                links_one, links_two, label = traverse(trees[i], trees[j], cosine)
                count[one] += links_one - (i == j)  # in a block with itself each vector also meets itself
                if i != j:
                    count[two] += links_two
                joined, both = np.flatnonzero(label != np.arange(len(label))), rank[np.concatenate([one, two])]
                joins.append((both[joined], both[label[joined]]))
        low = _lowest(len(ids), *(np.concatenate(side) for side in zip(*joins)))
        some = np.flatnonzero(count)
        return pa.table({"id": ids[some], "links": count[some], "low": ids[order[low[rank[some]]]]})

    return links


def near_vectors(table: DataFrame, cosine: float = 0.9, block_rows: int = 4096, centres: int = 1024,
                 key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every row of ``table``.

    Links hold between vectors with at least this ``cosine``. The top level has one centre for each ``block_rows``
    vectors, up to ``centres``. Vectors that cannot be compared have no links and are kept; those with different numbers
    of components are not compared with each other.
    """
    units = unit_vectors(table, key, vector).withColumnRenamed(key, "id").checkpoint()
    share_package(table.sparkSession)
    found = for_each_width(units, lambda own, _: _links(own, cosine, block_rows, centres), LINKS)
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    return (table.select(key).join(links, F.col(key) == links["id"], "left")
            .join(groups, F.col(key) == groups["node"], "left")
            .select(key, F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", key).alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))


def _links(units: DataFrame, cosine: float, block_rows: int, centres: int) -> DataFrame:
    """For each vector and pair of blocks, its number of links and the smallest id that they join it to."""
    total = units.count()
    wanted = min(centres, -(-total // block_rows))
    tops = stack([r["unit"] for r in units.orderBy(F.xxhash64("id"), "unit").limit(wanted).collect()] or [bytes(8)])

    def assign(ids, vectors):
        if ids:
            near = _distances(stack(vectors), tops)
            yield from zip(ids, vectors, near.argmin(axis=1).tolist(), near.min(axis=1).astype(float).tolist())

    placed = map_rows(units, assign, "id bigint, unit binary, top int, distance double").checkpoint()
    size, reach = np.zeros(len(tops), dtype=int), np.zeros(len(tops))
    for top, count, radius in placed.groupBy("top").agg(F.count("*"), F.max("distance")).collect():
        size[top], reach[top] = count, radius
    parts = np.maximum(1, -(-size // block_rows))
    start = np.cumsum(parts) - parts
    allowed = _distances(tops, tops) <= np.sqrt(2 - 2 * cosine) + reach[:, None] + reach + SLACK
    # Neighbouring blocks form groups of bounded size.
    rows = np.repeat(size / parts, parts)
    group_rows = max(block_rows, GROUP_BYTES // (8 * tops.shape[1]))
    group = ((np.cumsum(rows) - rows) // group_rows).astype(int)
    groups = int(group.max()) + 1
    holds = np.zeros((len(tops), groups), dtype=np.float32)
    holds[np.repeat(np.arange(len(tops)), parts), group] = 1
    meets = allowed.astype(np.float32) @ holds > 0

    def block_of(ids, vectors, chosen, _):
        for i, unit, top in zip(ids, vectors, chosen):
            yield int(start[top]) + hash((i, 7)) % int(parts[top]), top, i, unit

    def pairs(block, top, ids, vectors, levels):
        for b, t, *row in zip(block, top, ids, vectors, levels):
            own = int(group[b])
            for other in np.flatnonzero(meets[t]).tolist():
                yield min(own, other) * groups + max(own, other), own == other, own, b, t, *row

    trees = (map_rows(placed, block_of, "block bigint, top int, id bigint, unit binary").groupBy("block")
             .applyInArrow(_build, "block bigint, top int, id bigint, unit binary, levels binary").checkpoint())
    return (map_rows(trees, pairs, "pair bigint, within boolean, group int, block bigint, top int, id bigint, unit binary, "
                                   "levels binary", at_once=max(1, SENT // groups))
            .groupBy("pair").applyInArrow(_compare(cosine, allowed), LINKS).checkpoint())


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and duplicate group of every embedding at cosine 0.9 or more."""
    return near_vectors(read_table(spark, root, "embeddings"))
