"""Links vectors of one label that point in nearly the same direction, by walking cover trees against each other.

Vectors are scaled to length 1, where a cosine is a distance. A cover tree has
nested levels of balls with halving radii. Two nodes are compared by the distance of their
means and their covering radii: either no vectors of the two can be
linked, or all must be, or their children are compared. So a group of near
copies is settled by a few nodes, and its pairs are counted but never written.

A label with many vectors is cut into cells around sampled vectors, and only cells
that can hold linked vectors meet. Each meeting is a task of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import stage
from blotter.operators.graph import connected_components
from blotter.sources.tables import read_table

MIN_COSINE = 0.98
#: Vectors in one part of a cell. Two parts meet in one task.
CELL_ROWS = 4_096
#: Bound on the cells whose means are known to all tasks.
MAX_CELLS = 1_024
LEAF_ROWS = 32
#: Distances are trusted up to this; closer cases are decided further down, and for single vectors by the cosine.
SLACK = 1e-6
LINKS = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])


def reach_of(min_cosine: float) -> float:
    """The distance of two vectors of length 1 with this cosine."""
    return math.sqrt(max(0.0, 2 - 2 * min_cosine))


class Balls:
    """Cover trees over one set of vectors. Parts are the vectors, numbered first, and then the nodes."""

    def __init__(self, points: np.ndarray):
        self.points, self.order = points, []
        self.means, self.radii, self.children = [*points], [0.0] * len(points), [None] * len(points)
        self.spans = [(0, 0)] * len(points)

    def add(self, members: np.ndarray, radius: float = 2.0) -> int:
        """A part with ``members``, which lie within ``radius`` of the first of them."""
        start = len(self.order)
        if len(members) == 1:
            self.order.append(int(members[0]))
            self.spans[members[0]] = (start, start + 1)
            return int(members[0])
        groups = [members]
        while len(groups) == 1 and len(members) > LEAF_ROWS and radius > SLACK:
            radius, groups, left = radius / 2, [], members
            while len(left):
                near = ((self.points[left] - self.points[left[0]]) ** 2).sum(axis=1) <= radius ** 2
                near[0] = True
                groups.append(left[near])
                left = left[~near]
        if len(groups) == 1:
            groups = [members[k:k + 1] for k in range(len(members))]
        children = np.array([self.add(g, radius) for g in groups])
        mean = self.points[members].mean(axis=0)
        self.means.append(mean)
        self.radii.append(float(np.sqrt(((self.points[members] - mean) ** 2).sum(axis=1).max())))
        self.children.append(children)
        self.spans.append((start, len(self.order)))
        return len(self.means) - 1


def _join(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives everything that the links (a, b) connect the same root, the lowest one."""
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(roots, high[apart], low[apart])
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def close_links(points: np.ndarray, copies: np.ndarray, sides: list[np.ndarray], min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """(links, roots) of each vector: how many it links with, and the lowest vector in its component.

    With one side all its vectors are compared with one another, and each also links with itself;
    with two sides only vectors of different sides are compared. A vector counts as often as it has ``copies``.
    """
    unit = points / np.abs(points).max(axis=1, keepdims=True)
    unit /= np.sqrt((unit ** 2).sum(axis=1, keepdims=True))
    tree, reach = Balls(unit), reach_of(min_cosine)
    tops = [np.array([tree.add(s)]) for s in sides]
    means, radii, spans, order = np.array(tree.means), np.array(tree.radii), np.array(tree.spans), np.array(tree.order)
    squares, leaf = (means ** 2).sum(axis=1), np.arange(len(means)) < len(points)
    sums = np.append(0, np.cumsum(copies[order]))
    weights = sums[spans[:, 1]] - sums[spans[:, 0]]
    links, whole, roots = np.zeros(len(means), np.int64), np.zeros(len(means), bool), np.arange(len(points))

    waiting = [(tops[0], tops[-1], len(sides) == 1)]
    while waiting:
        left, right, same = waiting.pop()
        if same:
            sure = 2 * radii[left] <= reach - SLACK
            links[left[sure]] += weights[left[sure]]
            whole[left[sure]] = True
            waiting += [(tree.children[k], tree.children[k], True) for k in left[~sure].tolist()]
        block = max(1, (1 << 20) // len(right))
        for start in range(0, len(left), block):
            rows = left[start:start + block]
            dots = means[rows] @ means[right].T
            gap = np.sqrt(np.maximum(squares[rows, None] + squares[right] - 2 * dots, 0))
            spread = radii[rows, None] + radii[right]
            i, j = np.nonzero(gap - spread <= reach + SLACK)
            if same:
                once = i + start < j
                i, j = i[once], j[once]
            a, b, points_only = rows[i], right[j], leaf[rows[i]] & leaf[right[j]]
            sure = np.where(points_only, dots[i, j] >= min_cosine, gap[i, j] + spread[i, j] <= reach - SLACK)
            np.add.at(links, a[sure], weights[b[sure]])
            np.add.at(links, b[sure], weights[a[sure]])
            whole[a[sure]] = whole[b[sure]] = True
            _join(roots, order[spans[a[sure], 0]], order[spans[b[sure], 0]])
            a, b = a[~sure & ~points_only], b[~sure & ~points_only]
            nodes = ~leaf[a] & ~leaf[b]
            waiting += [(tree.children[x], tree.children[y], False) for x, y in zip(a[nodes].tolist(), b[nodes].tolist())]
            for node in np.unique(a[leaf[b]]).tolist():
                waiting.append((tree.children[node], b[leaf[b] & (a == node)], False))
            for node in np.unique(b[leaf[a]]).tolist():
                waiting.append((a[leaf[a] & (b == node)], tree.children[node], False))

    change = np.zeros(len(points) + 1, np.int64)
    np.add.at(change, spans[:, 0], links)
    np.add.at(change, spans[:, 1], -links)
    counts = np.empty(len(points), np.int64)
    counts[order] = np.cumsum(change[:-1])
    for first, last in spans[whole & ~leaf].tolist():
        _join(roots, np.full(last - first, order[first]), order[first:last])
    return counts, roots


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy().reshape(rows, -1)


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled ** 2).sum(axis=1, keepdims=True))


def _by_group(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str, int], np.ndarray]]:
    """The rows of each label and vector length."""
    groups: dict[tuple[str, int], list[int]] = {}
    for k, key in enumerate(zip(batch["label"].to_pylist(), batch["dims"].to_pylist())):
        groups.setdefault(key, []).append(k)
    return ((key, np.array(rows)) for key, rows in groups.items())


def _cells(vectors: DataFrame, cell_rows: int) -> dict[tuple[str, int], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(seeds, means, radii, sizes) of the cells of each label that has more than a cell's vectors.

    A vector belongs to the nearest seed. There is one for about ``cell_rows`` vectors, but ``MAX_CELLS`` at most on average.
    """
    step = max(cell_rows, vectors.count() // MAX_CELLS)
    large = vectors.groupBy("label", "dims").count().where(F.col("count") > step)
    sampled = vectors.where(F.pmod(F.xxhash64("node"), F.lit(step)) == 0).join(large, ["label", "dims"], "left_semi")
    seeds: dict[tuple[str, int], list[list[float]]] = {}
    for row in sampled.select("label", "dims", "v").toLocalIterator():
        seeds.setdefault((row.label, row.dims), []).append(row.v)
    known = {key: _units(np.array(v)) for key, v in seeds.items()}
    if not known:
        return {}

    def summed(means: dict | None):
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for key, rows in _by_group(batch):
                    if key not in known:
                        continue
                    units = _units(_matrix(batch["v"].take(rows), len(rows)))
                    cell = (units @ known[key].T).argmax(axis=1)
                    for c in np.unique(cell).tolist():
                        own = units[cell == c]
                        values = own.sum(axis=0) if means is None else [np.sqrt(((own - means[key][c]) ** 2).sum(axis=1).max())]
                        n = len(values)
                        yield pa.record_batch([pa.array([key[0]] * n), pa.array([key[1]] * n), pa.array([c] * n), pa.array(range(n)), pa.array(values),
                                               pa.array([len(own)] * n)], ["label", "dims", "cell", "at", "x", "n"])

        total = F.sum("x") if means is None else F.max("x")
        parts = vectors.select("label", "dims", "v").mapInArrow(part, "label string, dims long, cell long, at long, x double, n long")
        return parts.groupBy("label", "dims", "cell", "at").agg(total.alias("x"), F.sum("n").alias("n")).toLocalIterator()

    means = {key: np.zeros(s.shape) for key, s in known.items()}
    radii, sizes = ({key: np.zeros(len(s), t) for key, s in known.items()} for t in (float, np.int64))
    for row in summed(None):
        means[row.label, row.dims][row.cell, row.at] = row.x / row.n
    for row in summed(means):
        radii[row.label, row.dims][row.cell], sizes[row.label, row.dims][row.cell] = row.x, row.n
    return {key: (s, means[key], radii[key], sizes[key]) for key, s in known.items()}


def _meetings(vectors: DataFrame, min_cosine: float, cell_rows: int) -> DataFrame:
    """(label, dims, low, high, part, node, v, copies): each vector once for every pair of parts in which it can find links.

    A cell whose vectors must all be linked with each other has one meeting less:
    its vectors come with themselves as ``low`` and no ``high``.
    """
    cells, reach = _cells(vectors, cell_rows), reach_of(min_cosine)

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, rows in _by_group(batch):
                at, low, high, part = rows, *(np.zeros(len(rows), np.int64) for _ in range(3))
                if key in cells:
                    seeds, means, radii, sizes = cells[key]
                    units = _units(_matrix(batch["v"].take(rows), len(rows)))
                    own = (units @ seeds.T).argmax(axis=1)
                    parts = np.maximum(-(-sizes // cell_rows), 1)
                    first = np.cumsum(parts) - parts
                    mine = first[own] + batch["node"].to_numpy()[rows] % parts[own]
                    gap = np.sqrt(np.maximum(1 + (means ** 2).sum(axis=1) - 2 * units @ means.T, 0))
                    near = (gap <= radii + reach + SLACK) & (sizes > 0)
                    alike = 2 * radii <= reach - SLACK
                    near[np.arange(len(rows)), own] = ~alike[own]
                    i, c = np.nonzero(near)
                    n = parts[c]
                    others = np.repeat(first[c] - np.cumsum(n) + n, n) + np.arange(n.sum())
                    i = np.repeat(i, n)
                    at, part = np.append(rows[i], rows[alike[own]]), np.append(mine[i], mine[alike[own]])
                    low = np.append(np.minimum(mine[i], others), -1 - own[alike[own]])
                    high = np.append(np.maximum(mine[i], others), -1 - own[alike[own]])
                yield pa.record_batch([*(batch[c].take(at) for c in ("label", "dims")), pa.array(low), pa.array(high), pa.array(part),
                                       *(batch[c].take(at) for c in ("node", "v", "copies"))],
                                      ["label", "dims", "low", "high", "part", "node", "v", "copies"])

    return vectors.select("label", "dims", "node", "v", "copies").mapInArrow(
        met, "label string, dims long, low long, high long, part long, node long, v array<double>, copies long")


def _links(vectors: DataFrame, min_cosine: float, cell_rows: int) -> DataFrame:
    """(node, links, root): what each vector finds in each meeting."""
    def search(table: pa.Table) -> pa.Table:
        part, node = table["part"].to_numpy(), table["node"].to_numpy()
        sides = [np.flatnonzero(part == p) for p in np.unique(part)]
        if len(sides) == 1 and table["low"][0].as_py() != table["high"][0].as_py():
            return LINKS.empty_table()
        links, roots = close_links(_matrix(table["v"], len(node)), table["copies"].to_numpy(), sides, min_cosine)
        return pa.Table.from_arrays([pa.array(node), pa.array(links), pa.array(node[roots])], schema=LINKS)

    meetings = stage(_meetings(vectors, min_cosine, cell_rows), "vector-meetings")
    compared = meetings.where("low >= 0").groupBy("label", "dims", "low", "high").applyInArrow(search, "node long, links long, root long")
    alike = meetings.where("low < 0").select("label", "dims", "low", "node", "copies")
    whole = alike.groupBy("label", "dims", "low").agg(F.sum("copies").alias("links"), F.min("node").alias("root"))
    return compared.unionByName(alike.join(whole, ["label", "dims", "low"]).select("node", "links", "root"))


def link_vectors(rows: DataFrame, min_cosine: float = MIN_COSINE, cell_rows: int = CELL_ROWS, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id, kept): one row per row of ``rows``.

    Two rows are linked if their labels are equal and the cosine of their
    vectors is at least ``min_cosine``. ``n_links`` counts the other rows
    that a row is linked with, ``component_id`` is the smallest id that can be reached over
    links, and ``kept`` tells whether that is the row's own.

    Vectors that are NULL, zero or hold NULL, NaN or infinity have no links, nor have rows without
    a label. Vectors of different length are never linked. Equal vectors are
    compared once. Rows that share an id are told apart, and one with a NULL id only has a
    component if it is linked with one that has an id.
    """
    v = F.col(vector_col).cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    every = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"), F.when(sound, v).alias("v"))
    distinct = every.where("label IS NOT NULL AND v IS NOT NULL").groupBy("label", "v").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    vectors = stage(distinct.select(F.monotonically_increasing_id().alias("node"), "label", F.size("v").cast("long").alias("dims"), "v", "first", "copies"),
                    "distinct-vectors")
    found = stage(_links(vectors, min_cosine, cell_rows), "vector-links")
    components = connected_components(found.where("node != root"), "node", "root")
    counts = found.groupBy("node").agg((F.sum("links") - 1).alias("n_links"))
    rooted = vectors.join(counts, "node").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    known = rooted.join(lowest, "component").select("label", "v", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return every.join(known, ["label", "v"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings with equal labels and a cosine of at least 0.98."""
    return link_vectors(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding", "label"]))
