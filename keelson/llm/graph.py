"""Connected components of a graph whose nodes and edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.storage import Workspace


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b); the component is its smallest node.

    Each round, every node takes the smallest label among its neighbours' and its own,
    and then the label of that label.  Nodes with very many edges only take part in
    joins of stored tables, which Spark splits where one key is too large for a task,
    and in minima, which are formed before rows move.
    """
    both = work.save(edges.select("a", "b").union(edges.select("b", "a")), "edges")
    labels = work.save(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")),
                       "labels-0")
    turn = 0
    while True:
        turn += 1
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "component")
                .union(labels))
        lower = work.save(near.groupBy("node").agg(F.min("component").alias("component")), f"lower-{turn}")
        jumps = lower.select(F.col("node").alias("component"), F.col("component").alias("root"))
        new = work.save(lower.join(jumps, "component").select("node", F.col("root").alias("component")),
                        f"labels-{turn}")
        # Labels only ever fall, so an equal sum means that none has changed.
        total = lambda t: t.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total(new) == total(labels):
            return new
        labels = new
