"""Near-duplicate documents: SetSketch candidates, confirmed on full shingle sets.

A sketch has REGISTERS values.  Each holds the smallest of exponentially distributed
hash values of a text's distinct shingles, on a logarithmic scale and cut to whole
steps.  Sketches of parts merge by taking the larger value, and the more shingles two
texts share, the more registers agree.  Texts that agree in all registers of one band
are candidates, so those above the similarity threshold are missed with a chance of
less than one in ten thousand.

Texts with equal shingle sets are one node.  Inside a band's bucket, every node is first
compared with the most central one only.  Nodes left apart can still reach the threshold if
most of their shingles occur in another text as well.  These are compared with the node that
has the fewest shingles of its own, and at last across the groups found so far.  Pairs pass a likelihood estimate of their
similarity from both sketches before their full sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.graph import connected_components
from keelson.llm.storage import Workspace
from keelson.llm.text import shingle_sets

BANDS, BAND_SIZE = 25, 5
REGISTERS = BANDS * BAND_SIZE
STEP = 1.01
RATE = 20.0
# Estimates within five standard errors of the threshold go on to the full comparison.
ESTIMATE_SLACK = 0.2
# A shingle in at most so many of the nodes left apart is rare, and pairs that share it are formed.
RARE = 10

_random = np.random.default_rng(20240607)
_FACTORS = _random.integers(0, 1 << 32, REGISTERS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, REGISTERS, dtype=np.uint64).astype(np.uint32)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a non-empty set of 64-bit shingle hashes."""
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 1024):
        part = (shingles[at:at + 1024] >> np.uint64(32)).astype(np.uint32)
        np.minimum(least, (part[:, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    smallest = -np.log1p(-(least + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(STEP)), 0, 65535).astype(np.uint16)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sets."""
    return np.maximum(a, b)


def estimate_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of set pairs, from their sketches and sizes.

    ``a`` and ``b`` are arrays of sketches.  The counts of registers that are larger in
    either or equal have known chances for each similarity; a grid finds the best.
    """
    larger, smaller = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    equal = REGISTERS - larger - smaller
    share_a = (n_a / (n_a + n_b))[:, None]
    share_b = 1 - share_a
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(share_a / share_b, share_b / share_a)
    chance = lambda x: -np.log1p(-np.clip(x, 0, 1) * (STEP - 1) / STEP) / np.log(STEP)
    p_larger, p_smaller = chance(share_a - share_b * grid), chance(share_b - share_a * grid)
    log = lambda p: np.log(np.maximum(p, 1e-12))
    likelihood = larger * log(p_larger) + smaller * log(p_smaller) + equal * log(1 - p_larger - p_smaller)
    return grid[np.arange(len(grid)), likelihood.argmax(axis=1)]


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """id, n_shingles, a 128-bit name of the shingle set, and the sketch; both null for an empty set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, registers = [], [], []
            for s in shingle_sets(batch.column("text"), words):
                sizes.append(len(s))
                odd = s * np.uint64(0x9FB21C651E98DF25)
                names.append(np.array([s.sum(), (odd ^ (odd >> np.uint64(29))).sum()], np.uint64).tobytes()
                             if len(s) else None)
                registers.append(sketch(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                 pa.array(registers, pa.binary())], ["id", "n_shingles", "set", "sketch"])
    return docs.mapInArrow(run, "id long, n_shingles long, set binary, sketch binary")


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], ["node", "shingles"])
    return docs.mapInArrow(run, "node long, shingles binary")


def _confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that share at least ``percent`` of their joint shingles."""
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                        for c in ("sketch_a", "sketch_b"))
                n_a, n_b = (batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b"))
                keep = estimate_similarity(a, b, n_a, n_b) >= percent / 100 - ESTIMATE_SLACK
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda table, column, end, name: table.select(F.col("node").alias(end), F.col(column).alias(name))
    sketched = (pairs.join(nodes.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a"),
                                        F.col("n_shingles").alias("n_a")), "a")
                .join(nodes.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b"),
                                   F.col("n_shingles").alias("n_b")), "b")
                .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent))
    return (sketched.mapInArrow(likely, "a long, b long")
            .join(side(sets, "shingles", "a", "set_a"), "a").join(side(sets, "shingles", "b", "set_b"), "b")
            .mapInArrow(linked, "a long, b long").distinct())


def _central_pairs(members: DataFrame, work: Workspace) -> DataFrame:
    """Each node of a bucket with the bucket's most central node, the one with most company in all its buckets."""
    company = work.save(members.groupBy("node").agg(F.sum(F.log("size")).alias("company")), "company")
    leaders = work.save(members.join(company, "node").groupBy("bucket")
                        .agg(F.max(F.struct("company", -F.col("node"))).alias("top"))
                        .select("bucket", (-F.col("top").getField("col2")).alias("b")), "leaders")
    return members.join(leaders, "bucket").where("node != b").select(F.col("node").alias("a"), "b").distinct()


def _grouped(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members with the group found for each node so far; a node without links is its own."""
    return members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _able(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """Members of buckets with several groups that could still reach the threshold with another node.

    ``common`` counts the shingles that a node shares with any other node of such buckets, and
    ``popular`` those of them that are not rare.  The second table has the rare ones of each node.
    """
    placed = work.save(_grouped(members, groups).select("bucket", "node", "n_shingles", "component"), "placed")
    mixed = work.save(placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                      .where("low != high").select("bucket"), "mixed-buckets")
    rest = work.save(placed.join(mixed, "bucket").drop("component"), "mixed")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, shingles in zip(batch.column("node").to_pylist(), batch.column("shingles")):
                values = np.frombuffer(shingles.as_py(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), node)), pa.array(values)],
                                                 ["node", "shingle"])

    shingles = work.save(sets.join(rest.select("node").distinct(), "node").mapInArrow(rows, "node long, shingle long"),
                         "mixed-shingles")
    shared = work.save(shingles.groupBy("shingle").agg(F.count("*").alias("nodes")).where("nodes > 1"), "shared-shingles")
    found = work.save(shingles.join(shared, "shingle"), "found-shingles")
    common = work.save(found.groupBy("node").agg(F.count("*").alias("common"),
                                                 F.count_if(F.col("nodes") > RARE).alias("popular")), "common")
    able = work.save(rest.join(common, "node").where(F.col("common") * 100 >= F.col("n_shingles") * percent), "able")
    return able, found.where(F.col("nodes") <= RARE).select("node", "shingle")


def _plain_pairs(able: DataFrame, work: Workspace) -> DataFrame:
    """Each node with the one in its bucket that has the fewest shingles of its own."""
    rank = F.struct((F.col("common") / F.col("n_shingles")).alias("share"), "common", (-F.col("node")).alias("minus"))
    plain = work.save(able.groupBy("bucket").agg(F.max(rank).alias("top"))
                      .select("bucket", (-F.col("top.minus")).alias("b")), "plain-nodes")
    return able.join(plain, "bucket").where("node != b").select(F.col("node").alias("a"), "b").distinct()


def _cross_pairs(able: DataFrame, rare: DataFrame, groups: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Pairs of nodes from different groups that share enough shingles, or may do so.

    Pairs that share rare shingles are counted out; no rare shingle forms many.  Other pairs
    have popular shingles in common at most, which rules out most of them by their counts alone.
    They are formed inside buckets, whose largest group is never paired with itself.
    """
    able = work.save(_grouped(able, groups), "able-groups")
    nodes = work.save(able.select("node", "component", "n_shingles", "popular").distinct(), "able-nodes")
    rare = work.save(rare.join(nodes, "node"), "rare-shingles")
    enough = lambda shared: shared * (100 + percent) >= (F.col("x.n_shingles") + F.col("y.n_shingles")) * percent
    apart = F.col("x.component") != F.col("y.component")
    popular = F.least("x.popular", "y.popular")
    by_rare = (rare.alias("x").join(rare.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & apart
                                    & (F.col("x.node") < F.col("y.node")))
               .groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
               .agg(F.count("*").alias("shared"), F.first(popular).alias("popular"),
                    F.first(F.col("x.n_shingles") + F.col("y.n_shingles")).alias("both"))
               .where((F.col("shared") + F.col("popular")) * (100 + percent) >= F.col("both") * percent).select("a", "b"))
    counts = able.groupBy("bucket", "component").count()
    largest = work.save(counts.groupBy("bucket").agg(F.max_by("component", F.struct("count", "component"))
                                                     .alias("largest")), "largest-groups")
    few = work.save(able.join(largest, "bucket").where("component != largest"), "smaller-groups")
    by_popular = (few.alias("x").join(able.alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & apart & enough(popular))
                  .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")))
    return by_rare.union(by_popular).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """id, n_shingles, component_id, kept and set of each row of ``docs``.

    Two texts are linked if they share at least ``percent`` percent of their joint
    distinct shingles of ``words`` words (fewer words: the whole text is one).  The
    component is the smallest id reachable by links; ``kept`` marks the rows of that id.
    Texts that are null or have no words link with nothing and are kept.  Rows of equal id
    are one document with the links of all of them.  A row without id is kept and has a
    null component, as links name ids.  ``set`` is equal for equal shingle sets.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = work.save(_sketches(texts, words), "sketches")
    nodes = work.save(rows.where("id IS NOT NULL AND set IS NOT NULL").groupBy("set")
                      .agg(F.min(F.struct("id", "n_shingles", "sketch")).alias("one"))
                      .select("set", F.col("one.id").alias("node"), "one.n_shingles", "one.sketch"), "nodes")
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(
        k, F.substring("sketch", k * (2 * BAND_SIZE) + 1, F.lit(2 * BAND_SIZE))))
    banded = nodes.select("node", "n_shingles", F.explode(bands).alias("bucket"))
    sizes = work.save(banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    members = work.save(banded.join(sizes, "bucket"), "members")
    wanted = members.select(F.col("node").alias("id")).distinct()
    sets = work.save(_full_sets(texts.join(wanted, "id", "left_semi"), words), "sets")
    links = work.save(_confirmed(_central_pairs(members, work), nodes, sets, percent), "links")
    groups = connected_components(links, work)
    able, rare = _able(members, groups, sets, percent, work)
    if not able.isEmpty():
        again = Workspace(docs.sparkSession, "near-duplicates")
        links = again.save(links.union(_confirmed(_plain_pairs(able, work), nodes, sets, percent)), "links")
        groups = connected_components(links, again)
        more = again.save(_confirmed(_cross_pairs(able, rare, groups, percent, work), nodes, sets, percent), "more-links")
        if not more.isEmpty():
            groups = connected_components(links.union(more), Workspace(docs.sparkSession, "near-duplicates"))
    named = work.save(nodes.join(groups, "node", "left").select("set", F.coalesce("component", "node")
                                                                .alias("component_id")), "components")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return (rows.join(named, "set", "left").withColumn("component_id", component)
            .select("id", "n_shingles", "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"), "set"))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document with its group of near-duplicates, by shingles of four words."""
    return near_duplicates(docs, words=4).select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near-duplicates; rows without id or words all stay.

    Of rows with equal id, one stays.
    """
    flags = (near_duplicates(docs, words, percent).where("id IS NOT NULL").groupBy(F.col("id").alias("_id"))
             .agg(F.bool_or("kept").alias("_kept"), F.bool_or(F.col("set").isNotNull()).alias("_worded")))
    first = F.row_number().over(Window.partitionBy("_id").orderBy(F.lit(1)))
    named = (docs.join(flags, F.col("doc_id") == F.col("_id")).where("_kept").withColumn("_place", first)
             .where("_place = 1 OR NOT _worded"))
    return named.select(*docs.columns).union(docs.where("doc_id IS NULL"))
