"""The Isomap stage against shortest paths computed for all pairs."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from keelson.operators.isomap import Isomap, NodeBoxes, landmark_axes, nearest
from keelson.plans.models import NUMERIC_FEATURES, isomap_embedding
from keelson.sources.tables import passengers


def all_paths(points: np.ndarray, k: int = 5) -> np.ndarray:
    """Shortest paths between all points of the k-neighbour graph, any two separate parts joined by their shortest link."""
    direct = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    n = len(points)
    away = direct + np.diag(np.full(n, np.inf))
    path = np.full((n, n), np.inf)
    rows = np.repeat(np.arange(n), k)
    near = np.argsort(away, axis=1)[:, :k].ravel()
    path[rows, near] = path[near, rows] = direct[rows, near]
    part, parts = np.full(n, -1), 0
    for start in range(n):
        reached = [start] if part[start] < 0 else []
        while reached:
            node = reached.pop()
            if part[node] < 0:
                part[node] = parts
                reached += np.flatnonzero(np.isfinite(path[node]) & (part < 0)).tolist()
        parts = part.max() + 1
    for a in range(parts):
        for b in range(a):
            ours, theirs = np.flatnonzero(part == a), np.flatnonzero(part == b)
            i, j = np.unravel_index(direct[np.ix_(ours, theirs)].argmin(), (len(ours), len(theirs)))
            path[ours[i], theirs[j]] = path[theirs[j], ours[i]] = direct[ours[i], theirs[j]]
    np.fill_diagonal(path, 0)
    for via in range(n):
        np.minimum(path, path[:, via, None] + path[via], out=path)
    return path


def agreement(placed_a, placed_b, geodesic):
    """Correlation of the distances with the geodesic ones, and the ratio of the means."""
    distance = np.sqrt(((placed_a[:, None] - placed_b[None]) ** 2).sum(axis=2))
    return np.corrcoef(distance.ravel(), geodesic.ravel())[0, 1], distance.mean() / geodesic.mean()


def test_passengers_keep_their_distance_along_the_graph(spark, small_dir):
    out = isomap_embedding(spark, small_dir).toPandas().set_index("passenger_id")
    assert np.isfinite(out.to_numpy()).all() and out.index.is_unique
    train, test = (passengers(spark, small_dir, which).select("passenger_id", *NUMERIC_FEATURES).toPandas().set_index("passenger_id")
                   for which in ("train", "test"))
    assert len(out) == len(train) + len(test)
    mean, deviation = train.mean(), train.std()
    train, test = (((t - mean) / deviation).fillna(-1) for t in (train, test))
    distinct = train.drop_duplicates()
    geodesic = all_paths(distinct.to_numpy())
    placed = out.loc[distinct.index].to_numpy()
    correlation, ratio = agreement(placed, placed, geodesic)
    assert correlation >= 0.9 and 0.75 <= ratio <= 1.25
    away = np.sqrt(((test.to_numpy()[:, None] - distinct.to_numpy()[None]) ** 2).sum(axis=2))
    near = np.argsort(away, axis=1)[:, :5]
    onward = (np.take_along_axis(away, near, 1)[:, :, None] + geodesic[near]).min(axis=1)
    correlation, ratio = agreement(out.loc[test.index].to_numpy(), placed, onward)
    assert correlation >= 0.9 and 0.75 <= ratio <= 1.25


def test_points_on_a_line_keep_their_order(spark):
    rows = spark.range(40).select("id", (F.col("id") % 20).alias("x"), F.lit(None).cast("double").alias("nothing"))
    out = Isomap(["x", "nothing"], k=2, neighbours=2).fit(rows).transform(rows).orderBy("x", "id").toPandas()
    line = out.iso_1.to_numpy()[::2]
    assert np.allclose(np.abs(np.diff(line)), 1, atol=1e-5) and np.allclose(out.iso_1[::2], out.iso_1[1::2])
    assert np.allclose(out.iso_2, 0, atol=1e-3)


def test_few_points(spark):
    one = spark.createDataFrame([(1, 2.0), (2, 2.0)], "id long, x double")
    assert Isomap(["x"]).fit(one).transform(one).select("iso_1", "iso_2", "iso_3").distinct().collect() == [(0.0, 0.0, 0.0)]
    with pytest.raises(ValueError):
        Isomap(["x"]).fit(one.limit(0))
    mean, axes = landmark_axes(np.zeros((1, 1)), 3)
    assert axes.shape == (1, 3) and not mean.any()


@pytest.mark.parametrize("n_nodes", [3, 40, 5_000])
def test_nearest_nodes_are_found_in_boxes(n_nodes):
    draw = np.random.default_rng(3)
    nodes, points = draw.normal(size=(n_nodes, 5)), draw.normal(size=(300, 5)) * draw.choice([1, 20], (300, 1))
    nodes[:, 2] = np.maximum(nodes[:, 2], 0)
    near, length = NodeBoxes(nodes, 16).nearest(points, 5)
    _, shortest = nearest(points, nodes, 5)
    np.testing.assert_allclose(np.sort(length), np.sort(shortest))
    np.testing.assert_allclose(length, np.sqrt(((points[:, None] - nodes[near]) ** 2).sum(axis=2)))
    assert all(len(set(row)) == min(5, n_nodes) for row in near.tolist())
