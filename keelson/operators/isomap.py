"""Isomap: coordinates that keep the distance along a neighbour graph.

Equal feature vectors are one point.  Where there are more points than ``max_nodes``, those of
one cell of a grid become one node, on the finest grid that gives few enough nodes, so the graph
stays bounded and still covers rare regions.  Its nearest neighbours, the links between its
separate parts and the shortest paths from a set of landmarks are each worked out in parallel
tasks.  Landmarks are then placed by classical scaling, and every row, new ones included, by its
distances to them: by way of its nearest nodes and the paths onward.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.base import FittedStage, StageEstimator, materialise
from keelson.operators.reduce import feature_columns

MISSING = -1.0
FINEST_STEP = 1 / 256
_BLOCK = 512
_BOX = 128


def _features(columns: list[str]) -> Column:
    """The feature vector of a row; missing values are -1."""
    value = lambda c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(MISSING))
    return F.array(*[value(c) for c in columns])


def graph_nodes(rows: DataFrame, columns: list[str], max_nodes: int) -> np.ndarray:
    """The distinct feature vectors of ``rows``, or one of each cell of a grid if there are too many."""
    points = materialise(rows.select(_features(columns).alias("x")).distinct())
    cell = lambda step: F.transform("x", lambda v: F.rint(v / step)) if step else F.col("x")
    step = 0.0
    while points.agg(F.approx_count_distinct(F.xxhash64(cell(step)), 0.02)).first()[0] > 0.95 * max_nodes:
        step = step * 1.5 or FINEST_STEP
    found = points.groupBy(cell(step).alias("cell")).agg(F.min("x").alias("x")).select("x").collect()
    return np.array(sorted(r["x"] for r in found)).reshape(len(found), len(columns))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0)


def nearest(a: np.ndarray, b: np.ndarray, k: int, others: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows of ``b`` nearest to each row of ``a``, and their distances; not ``others[i]`` for row i."""
    squares = squared_distances(a, b)
    if others is not None:
        squares[np.arange(len(a)), others] = np.inf
    k = min(k, len(b) - (others is not None))
    near = np.argpartition(squares, k - 1, axis=1)[:, :k] if k else np.zeros((len(a), 0), int)
    return near, np.sqrt(((a[:, None] - b[near]) ** 2).sum(axis=2))


def in_boxes(points: np.ndarray, size: int) -> list[np.ndarray]:
    """The numbers of the points, at most ``size`` that lie close to each other in one array."""
    whole, boxes = [np.arange(len(points))], []
    while whole:
        ids = whole.pop()
        if len(ids) <= size:
            boxes.append(ids)
            continue
        widest = points[ids].std(axis=0).argmax()
        ids, half = ids[points[ids, widest].argsort(kind="stable")], len(ids) // 2
        whole += [ids[:half], ids[half:]]
    return boxes


class NodeBoxes:
    """Nodes in boxes of close ones, so that the nearest to a point are looked for in a few boxes alone."""

    def __init__(self, nodes: np.ndarray, size: int = _BOX):
        boxes = in_boxes(nodes, size)
        self.low, self.high = (np.array([side(nodes[ids], axis=0) for ids in boxes]).T for side in (np.min, np.max))
        # Boxes are filled up with a node that is infinitely far away.
        self.members = np.full((len(boxes), max(map(len, boxes))), len(nodes))
        for row, ids in zip(self.members, boxes):
            row[:len(ids)] = ids
        self.columns = [np.append(column, np.inf)[self.members] for column in nodes.T]
        self.n_nodes = len(nodes)

    def nearest(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nodes nearest to each point, and their distances.

        A point's closest boxes are searched first, until no other can hold a nearer node.
        """
        k = min(k, self.n_nodes)
        gap = np.zeros((len(points), len(self.members)))
        for own, low, high in zip(points.T[:, :, None], self.low, self.high):
            outside = np.maximum(np.maximum(low - own, own - high), 0)
            gap += outside * outside
        near, squares = np.zeros((len(points), k), int), np.full((len(points), k), np.inf)
        open_points = np.arange(len(points))
        while True:
            box = gap[open_points].argmin(axis=1)
            nearer = gap[open_points, box] < squares[open_points].max(axis=1)
            open_points, box = open_points[nearer], box[nearer]
            if not len(open_points):
                return near, np.sqrt(squares)
            gap[open_points, box] = np.inf
            own = points[open_points].T[:, :, None]
            found = np.hstack([squares[open_points], sum((column[box] - x) ** 2 for column, x in zip(self.columns, own))])
            best = np.argpartition(found, k - 1, axis=1)[:, :k]
            squares[open_points] = np.take_along_axis(found, best, axis=1)
            near[open_points] = np.take_along_axis(np.hstack([near[open_points], self.members[box]]), best, axis=1)


def _in_blocks(spark: SparkSession, n: int, block: int, work: Callable[[np.ndarray], list], schema: str) -> DataFrame:
    """Rows that ``work`` makes of the numbers below ``n``, a block of them per task."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in work(batch.column(0).to_numpy())], names)

    return spark.range(0, n, 1, max(1, -(-n // block))).mapInArrow(run, schema)


def neighbour_edges(spark: SparkSession, nodes: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(node, neighbour, length) of the k nearest neighbours of each node."""
    def work(ids: np.ndarray) -> list:
        near, length = nearest(nodes[ids], nodes, k, others=ids)
        return [np.repeat(ids, near.shape[1]), near.ravel(), length.ravel()]

    found = _in_blocks(spark, len(nodes), _BLOCK, work, "a long, b long, length double").toArrow()
    return tuple(found[c].to_numpy() for c in ("a", "b", "length"))


def parts_of(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The number of the connected part that each of ``n`` nodes lies in."""
    part = np.arange(n)
    while True:
        low = part.copy()
        np.minimum.at(low, a, part[b])
        np.minimum.at(low, b, part[a])
        low = low[low]
        if (low == part).all():
            return np.unique(part, return_inverse=True)[1]
        part = low


def part_links(spark: SparkSession, nodes: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, ...]:
    """(node, node, length) of the shortest link between any two separate parts."""
    order = np.argsort(part, kind="stable")
    starts = np.searchsorted(part[order], np.arange(part.max(initial=0) + 1))

    def work(ids: np.ndarray) -> list:
        squares = squared_distances(nodes[ids], nodes[order])
        shortest = np.minimum.reduceat(squares, starts, axis=1)
        row, other = np.nonzero(np.arange(len(starts)) > part[ids][:, None])
        best = np.lexsort((shortest[row, other], other, part[ids][row]))
        row, other = row[best], other[best]
        first = np.flatnonzero(np.diff(part[ids][row] * len(starts) + other, prepend=-1))
        row, other = row[first], other[first]
        ends = np.append(starts[1:], len(order))
        target = np.array([order[starts[o] + squares[r, starts[o]:ends[o]].argmin()] for r, o in zip(row, other)], dtype=np.int64)
        return [part[ids][row], other, ids[row], target, np.sqrt(((nodes[ids[row]] - nodes[target]) ** 2).sum(axis=1))]

    found = (_in_blocks(spark, len(nodes), _BLOCK, work, "p long, q long, a long, b long, length double")
             .groupBy("p", "q").agg(F.min(F.struct("length", "a", "b")).alias("link")).select("link.*").toArrow())
    return tuple(found[c].to_numpy() for c in ("a", "b", "length"))


def path_lengths(spark: SparkSession, n: int, edges: tuple[np.ndarray, ...], sources: np.ndarray) -> np.ndarray:
    """Lengths of the shortest paths from each source to all ``n`` nodes, a column per source."""
    a, b, length = edges
    ends, others, lengths = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([length, length])
    order = np.argsort(ends, kind="stable")
    starts, others, lengths = np.searchsorted(ends[order], np.arange(n + 1)), others[order], lengths[order]

    def work(ids: np.ndarray) -> list:
        first, to, weight = starts.tolist(), others.tolist(), lengths.tolist()
        out = []
        for source in sources[ids].tolist():
            reached, queue = [np.inf] * n, [(0.0, source)]
            reached[source] = 0.0
            while queue:
                so_far, node = heapq.heappop(queue)
                if so_far > reached[node]:
                    continue
                for edge in range(first[node], first[node + 1]):
                    total = so_far + weight[edge]
                    if total < reached[to[edge]]:
                        reached[to[edge]] = total
                        heapq.heappush(queue, (total, to[edge]))
            out.append(np.array(reached, dtype=np.float32).tobytes())
        return [ids, out]

    found = _in_blocks(spark, len(sources), 8, work, "source long, lengths binary").orderBy("source").toArrow()
    return np.stack([np.frombuffer(v.as_py(), dtype=np.float32) for v in found["lengths"]], axis=1)


def landmark_axes(between: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean squared lengths and the projection that turn squared lengths to the landmarks into coordinates.

    Coordinates are scaled so that the landmarks are as far apart on average as along the graph.
    """
    squares = between.astype(float) ** 2
    squares = (squares + squares.T) / 2
    mean = squares.mean(axis=0)
    values, vectors = np.linalg.eigh((mean[:, None] + mean - squares - squares.mean()) / 2)
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    real = values > 1e-9 * max(values[0], 1e-300)
    axes = np.zeros((len(squares), k))
    axes[:, :len(values)][:, real] = -vectors[:, real] / np.sqrt(values[real]) / 2
    placed = (squares - mean) @ axes
    spread = np.sqrt(squared_distances(placed, placed)).mean()
    return mean, axes * (between.mean() / spread if spread else 1.0)


class IsomapModel(FittedStage):
    """Places rows by the fitted graph, which is read once per process that plans a transform."""

    def _graph(self) -> tuple[NodeBoxes, np.ndarray]:
        if not hasattr(self, "_arrays"):
            table = self.lookups["nodes"].orderBy("node").toArrow()
            lengths = [np.frombuffer(v.as_py(), dtype=np.float32) for v in table["lengths"]]
            self._arrays = NodeBoxes(np.array(table["x"].to_pylist())), np.array(lengths)
        return self._arrays

    def _transform(self, dataset: DataFrame) -> DataFrame:
        s = self.state
        mean, axes, k = np.array(s["mean"]), np.array(s["axes"]), s["neighbours"]
        nodes, lengths = self._graph()

        @F.pandas_udf("array<double>")
        def placed(rows):
            import pandas as pd
            points, back = np.unique(np.stack(rows.to_numpy()), axis=0, return_inverse=True)
            out = np.empty((len(points), axes.shape[1]))
            for at in range(0, len(points), _BLOCK):
                near, length = nodes.nearest(points[at:at + _BLOCK], k)
                to_landmarks = (length[:, :, None] + lengths[near]).min(axis=1)
                out[at:at + _BLOCK] = (to_landmarks ** 2 - mean) @ axes
            return pd.Series(list(out[back.ravel()]))

        made = f"__{s['prefix']}"
        out = dataset.withColumn(made, placed(_features(s["columns"])))
        return out.withColumns({f"{s['prefix']}_{j + 1}": F.col(made)[j] for j in range(axes.shape[1])}).drop(made)


class Isomap(StageEstimator):
    """Adds ``iso_1`` to ``iso_k``, in the place of ``Projection`` where distance along the data matters.

    Without ``columns`` all numeric features and categorical codes are used.  Missing values
    count as -1.  ``max_nodes`` bounds the graph, and ``landmarks`` the paths kept with the model.
    """

    def __init__(self, columns: list[str] | None = None, k: int = 3, neighbours: int = 5, landmarks: int = 128,
                 max_nodes: int = 20_000, prefix: str = "iso", exclude: list[str] = ("passenger_id", "survived"), seed: int = 7):
        super().__init__(columns=list(columns) if columns else None, k=k, neighbours=neighbours, landmarks=landmarks,
                         max_nodes=max_nodes, prefix=prefix, exclude=list(exclude), seed=seed)

    def _fit(self, dataset: DataFrame) -> IsomapModel:
        c, spark = self.config, dataset.sparkSession
        columns = c["columns"] or feature_columns(dataset, c["exclude"])
        nodes = graph_nodes(dataset, columns, c["max_nodes"])
        if not len(nodes):
            raise ValueError("there are no rows to fit")
        edges = neighbour_edges(spark, nodes, c["neighbours"])
        links = part_links(spark, nodes, parts_of(len(nodes), *edges[:2]))
        edges = tuple(np.concatenate(pair) for pair in zip(edges, links))
        marks = np.random.default_rng(c["seed"]).permutation(len(nodes))[:c["landmarks"]]
        lengths = path_lengths(spark, len(nodes), edges, marks)
        mean, axes = landmark_axes(lengths[marks], c["k"])
        table = pa.table({"node": np.arange(len(nodes)), "x": pa.array(list(nodes)), "lengths": [row.tobytes() for row in lengths]})
        return IsomapModel(state={"columns": columns, "neighbours": c["neighbours"], "prefix": c["prefix"],
                                  "mean": mean.tolist(), "axes": axes.tolist()},
                           lookups={"nodes": materialise(spark.createDataFrame(table))})
