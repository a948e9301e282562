"""Near-duplicate vectors by NN-descent, with exact link counts.

Vectors start with their nearest neighbours inside small blocks of several random orders
that keep close directions together.  Each refinement compares the neighbours of every
vector with each other and keeps the closest, until few lists change.  Links are pairs whose
cosine reaches the threshold, and groups are what they connect.

In a dense group, short lists are full of links and have no room for one that leads to another
group.  So each vector has a second list, of its nearest vectors outside its group, and the
search is repeated until it joins no more groups.  An audit then compares about AUDITED drawn
vectors with all others, half of them from those whose nearest found neighbour is about as far
as a link may be.  While too many of their links lead out of the groups, the search goes on with
more random orders.  The measured recall is logged.  Links are then counted inside the groups,
without comparing the members that are so close to the group's centre that they must all be
linked.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.graph import connected_components
from keelson.llm.storage import Workspace

THRESHOLD = 0.95
NEIGHBOURS = 6
ORDERS = 8
BLOCK = 512
AUDITED = 4096
MARGIN = 0.03  # cosines this close to the threshold count as near it
RECALL = 0.995
FEW = 0.01  # share of list entries whose change ends the refinement


def _stack(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    rows = np.stack([np.frombuffer(v.as_buffer(), np.float64) for v in column])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _prepared(vectors: DataFrame) -> DataFrame:
    """id, a digest of the vector and its bytes; the last two are null for vectors that link with nothing."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, values = [], []
            for v in batch.column("vector"):
                row = np.array(v.as_py() or [], dtype=np.float64)
                peak = np.abs(row).max(initial=0.0)
                sound = np.isfinite(peak) and peak > 0
                values.append((row / peak + 0.0).tobytes() if sound else None)
                keys.append(hashlib.blake2b(values[-1], digest_size=16).digest() if sound else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(keys, pa.binary()),
                                              pa.array(values, pa.binary())], ["id", "key", "vector"])
    return vectors.mapInArrow(run, "id long, key binary, vector binary")


def _spanning(link: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect all that ``link`` connects, without cycles."""
    left, a, b = np.ones(len(link), bool), [], []
    for root in np.flatnonzero(link.any(axis=1)):
        waiting = [root] if left[root] else []
        left[root] = False
        while waiting:
            at = waiting.pop()
            new = np.flatnonzero(link[at] & left)
            left[new] = False
            waiting.extend(new)
            a.append(np.full(len(new), at))
            b.append(new)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def _best(ids: np.ndarray, groups: np.ndarray, rows: np.ndarray, threshold: float, width: int) -> tuple[np.ndarray, ...]:
    """Each vector's ``width`` nearest among ``rows``, as many outside its group, and links that connect all linked ones."""
    cosine = rows @ rows.T
    cosine[ids[:, None] == ids[None, :]] = -2.0
    width = min(width, len(ids))
    a, b = _spanning(cosine >= threshold)
    a, b = [a], [b]
    outside = groups[:, None] != groups[None, :]
    for near in [cosine] if (outside | (cosine < -1.5)).all() else [cosine, np.where(outside, cosine, -2.0)]:
        x, y = np.repeat(np.arange(len(ids)), width), np.argpartition(-near, width - 1, axis=1)[:, :width].ravel()
        kept = near[x, y] > -1.5
        a.append(x[kept])
        b.append(y[kept])
    a, b = np.concatenate(a), np.concatenate(b)
    return ids[a], ids[b], cosine[a, b], outside[a, b]


_EDGES = "a long, b long, cosine double, outside boolean"


def _edge_batch(found: list[tuple]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0), np.zeros(0, bool)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "cosine", "outside"])


def _orders(planes: int, threshold: float) -> int:
    """So many random orders that nearly all pairs at the threshold have equal codes in one of them."""
    together = (1 - np.arccos(threshold) / np.pi) ** planes
    return max(ORDERS, int(np.ceil(np.log(1 - RECALL) / np.log1p(-together)))) if together < 1 else ORDERS


def _block_neighbours(points: DataFrame, planes: int, seed: int, threshold: float) -> DataFrame:
    """Neighbours inside blocks of BLOCK vectors in each of several random orders."""
    orders = _orders(planes, threshold)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _stack(batch.column("vector"))
            for order in range(orders):
                random = np.random.default_rng([seed, order]).standard_normal((rows.shape[1], planes + 1))
                seen = rows @ random
                code = (seen[:, :planes] > 0) @ (1 << np.arange(planes, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), order)), pa.array(code.astype(np.int64)), pa.array(seen[:, -1]),
                     *[batch.column(c) for c in columns]], ["order", "code", "along", *columns])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            full = len(table) // BLOCK * BLOCK
            for at in range(0, full, BLOCK):
                yield one(table.slice(at, BLOCK))
            rest = table.slice(full)
        if rest is not None and len(rest):
            yield one(rest)

    def one(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        return _edge_batch([_best(table["node"].to_numpy(), table["component"].to_numpy(),
                                  _stack(table["vector"].combine_chunks()), threshold, NEIGHBOURS)])

    keys, columns = ["order", "code", "along", "node"], ["node", "component", "vector"]
    return (points.select(*columns)
            .mapInArrow(place, "order long, code long, along double, node long, component long, vector binary")
            .repartitionByRange(*keys).sortWithinPartitions(*keys).select(*columns).mapInArrow(compare, _EDGES))


def _nearest(graph: DataFrame, found: DataFrame) -> DataFrame:
    """The closest NEIGHBOURS of each vector, and as many outside its group; ``fresh`` marks those not in ``graph``."""
    edges = graph.select("a", "b", "cosine", "outside", F.lit(False).alias("fresh")).union(
        found.select("a", "b", "cosine", "outside", F.lit(True)))
    once = edges.repartition("a").groupBy("a", "b").agg(
        F.max("cosine").alias("cosine"), F.max("outside").alias("outside"), F.min("fresh").alias("fresh"))
    entry = F.struct("cosine", "b", "outside", "fresh")
    first = lambda entries: F.slice(F.sort_array(F.collect_list(entries), asc=False), 1, NEIGHBOURS)
    return (once.groupBy("a").agg(F.array_union(first(entry), first(F.when(F.col("outside"), entry))).alias("near"))
            .select("a", F.explode("near").alias("e")).select("a", "e.b", "e.cosine", "e.outside", "e.fresh"))


def _refined(graph: DataFrame, points: DataFrame, threshold: float) -> DataFrame:
    """Compare the neighbours of every vector, in both directions, with each other.

    A vector that very many others have as a neighbour has them dealt out to several groups.
    """
    spread = F.when(F.col("turned"), F.pmod(F.xxhash64("member"), F.greatest(F.lit(1), F.ceil(F.col("n") / 32))))
    reverse = graph.select(F.col("b").alias("centre"), F.col("a").alias("member"))
    sizes = reverse.groupBy("centre").agg(F.count("*").alias("n"))
    around = (graph.select(F.col("a").alias("centre"), F.col("b").alias("member"), F.lit(0).cast("long").alias("part"))
              .union(reverse.join(sizes, "centre").withColumn("turned", F.lit(True)).select("centre", "member", spread)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            if len(rest) > 4096:
                done, rest = split(rest)
                yield done
        if rest is not None and len(rest):
            yield _edge_batch(groups(rest.combine_chunks(), None))

    def split(table: pa.Table) -> tuple[pa.RecordBatch, pa.Table]:
        table = table.combine_chunks()
        centre, part = table["centre"].to_numpy(), table["part"].to_numpy()
        last = int(np.flatnonzero((centre != centre[-1]) | (part != part[-1])).max(initial=-1)) + 1
        return _edge_batch(groups(table, last)), table.slice(last)

    def groups(table: pa.Table, end: int | None) -> list[tuple]:
        table = table.slice(0, end)
        if not len(table):
            return []
        centre, part, ids, own = (table[c].to_numpy() for c in ("centre", "part", "node", "component"))
        rows = _stack(table["vector"].combine_chunks())
        cuts = np.flatnonzero((centre[1:] != centre[:-1]) | (part[1:] != part[:-1])) + 1
        return [_best(ids[a:b], own[a:b], rows[a:b], threshold, 2) for a, b in zip([0, *cuts], [*cuts, len(ids)]) if b - a > 1]

    return (around.join(points.select("node", "component", "vector"), F.col("member") == F.col("node"))
            .repartition("centre", "part").sortWithinPartitions("centre", "part")
            .select("centre", "part", "node", "component", "vector").mapInArrow(compare, _EDGES))


def _audit(grouped: DataFrame, graph: DataFrame, n: int, threshold: float, turn: int, work: Workspace) -> tuple[float, DataFrame]:
    """The mean share of a vector's true links that lie inside its group, and links between groups.

    Half of the vectors are drawn from all, half from those near the threshold, where links are
    most easily missed.  Each turn draws others.  Up to AUDITED / 2 vectors are all compared.
    """
    draw = lambda of: F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(max(1, -(-of // (AUDITED // 2))))) == 0
    close = work.save(graph.groupBy(F.col("a").alias("node")).agg(F.max("cosine").alias("nearest"))
                      .where(F.abs(F.col("nearest") - threshold) <= MARGIN).select("node"), "close")
    nodes = grouped.where(draw(n)).select("node").union(close.where(draw(close.count()))).distinct()
    chosen = grouped.join(nodes, "node", "left_semi").select("node", "component", "vector").toArrow()
    if not len(chosen):
        return 1.0, graph.select("a", "b").limit(0)
    found = work.save(_true_links(grouped, chosen.combine_chunks(), threshold), "audit")
    inside = F.sum(F.col("n") * F.col("inside").cast("int")) / F.sum("n")
    linked, recall, spread = found.groupBy("a").agg(inside.alias("share")).agg(
        F.count("*"), F.coalesce(F.avg("share"), F.lit(1.0)), F.coalesce(F.stddev("share"), F.lit(0.0))).first()
    logging.getLogger(__name__).info("Recall %.4f, standard error %.4f, from %d linked vectors of %d",
                                     recall, spread / max(linked, 1) ** 0.5, linked, len(chosen))
    return recall, found.where("NOT inside").select("a", "b")


def _true_links(grouped: DataFrame, chosen: pa.Table, threshold: float) -> DataFrame:
    """Links of the chosen vectors: one for each group that they lead to, with the number of them."""
    ids, groups, vectors = chosen["node"].to_numpy(), chosen["component"].to_numpy(), _stack(chosen["vector"].combine_chunks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 1024) for at in range(0, batch.num_rows, 1024)):
                nodes, own = part.column("node").to_numpy(), part.column("component").to_numpy()
                link = vectors @ _stack(part.column("vector")).T >= threshold
                x, y = np.nonzero(link & (ids[:, None] != nodes[None, :]))
                names, code = np.unique(own, return_inverse=True)
                _, first, n = np.unique(x * len(names) + code[y], return_index=True, return_counts=True)
                x, y = x[first], y[first]
                yield pa.RecordBatch.from_arrays([pa.array(ids[x]), pa.array(nodes[y]), pa.array(n), pa.array(groups[x] == own[y])],
                                                 ["a", "b", "n", "inside"])

    return grouped.select("node", "component", "vector").mapInArrow(run, "a long, b long, n long, inside boolean")


def _link_counts(grouped: DataFrame, size: int, threshold: float, work: Workspace) -> DataFrame:
    """node and n_links, the linked vectors with their copies, for groups of more than one node."""
    half = np.arccos(threshold) / 2 - 1e-7
    values = F.col("unit")
    unpack = grouped.mapInArrow(_units, "component long, node long, copies long, vector binary, unit array<double>")
    centres = (unpack.groupBy("component").agg(F.count("*").alias("n"), F.array(*[F.sum(F.get(values, F.lit(i)))
                                                                                 for i in range(size)]).alias("centre"))
               .where("n > 1"))
    centres = work.save(centres, "centres")

    def closeness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                centre = np.array(batch.column("centre").to_pylist())
                cosine = (_stack(batch.column("vector")) * centre).sum(axis=1) / np.maximum(np.linalg.norm(centre, axis=1), 1e-300)
                yield batch.select(["component", "node", "copies", "n", "vector"]).append_column(
                    "tight", pa.array(np.arccos(np.clip(cosine, -1, 1)) <= half))

    placed = work.save(grouped.join(centres, "component").mapInArrow(
        closeness, "component long, node long, copies long, n long, vector binary, tight boolean"), "placed")
    tight = work.save(placed.where("tight").groupBy("component").agg(F.sum("copies").alias("together")), "tight")
    loose = placed.where("NOT tight")
    parts = work.save(loose.groupBy("component").agg(F.count("*").alias("n_loose")), "loose")
    x = (loose.join(parts, "component").withColumn("row", F.pmod(F.xxhash64("node"), F.ceil(F.col("n_loose") / 1000)))
         .withColumn("column", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("n") / 1000) - 1))))
    y = (placed.join(parts, "component").withColumn("column", F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / 1000)))
         .withColumn("row", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("n_loose") / 1000) - 1))))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"node": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        (a, n_a, u), (b, n_b, v) = ((t["node"].to_numpy(), t["copies"].to_numpy(), _stack(t["vector"].combine_chunks()))
                                    for t in (left, right))
        link = (u @ v.T >= threshold) & (a[:, None] != b[None, :])
        near = right["tight"].to_numpy(zero_copy_only=False)
        return pa.table({"node": np.concatenate([a, b[near]]), "n": np.concatenate([link @ n_b, (n_a @ link)[near]])})

    keys = ["component", "row", "column"]
    x, y = work.save(x, "loose-blocks"), work.save(y, "all-blocks")
    compared = x.groupBy(*keys).cogroup(y.groupBy(*keys)).applyInArrow(compare, "node long, n long")
    compared = work.save(compared.groupBy("node").agg(F.sum("n").alias("compared")), "compared")
    return (placed.join(tight, "component", "left").join(compared, "node", "left")
            .select("node", (F.when(F.col("tight"), F.col("together")).otherwise(F.col("copies")) - 1
                             + F.coalesce("compared", F.lit(0))).alias("n_links")))


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            rows = _stack(batch.column("vector"))
            yield batch.select(["component", "node", "copies", "vector"]).append_column(
                "unit", pa.array(list(rows), pa.list_(pa.float64())))


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """id, n_links, component_id and kept of each row.

    Two vectors of equal length are linked if their cosine is at least ``threshold``.  The
    component is the smallest id reachable by links, and ``kept`` marks the rows of that id.
    Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing, nor do rows without an id; all of them are kept.  Equal vectors are one node,
    and each of their rows counts as a link of the others.
    """
    work = Workspace(vectors.sparkSession, "vectors")
    rows = work.save(_prepared(vectors.select(F.col(id_col).cast("long").alias("id"),
                                              F.col(vector_col).cast("array<double>").alias("vector"))), "rows")
    points = work.save(rows.where("id IS NOT NULL AND key IS NOT NULL").groupBy("key")
                       .agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "points")
    found = None
    for size, n in points.groupBy(F.octet_length("vector")).count().collect():
        one = _linked(points.where(F.octet_length("vector") == size), size // 8, n, threshold)
        found = one if found is None else found.union(one)
    if found is None:
        found = points.select("key", F.col("node").alias("component"), F.lit(0).cast("long").alias("n_links"))
    found = work.save(found, "found")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (rows.select("id", "key").join(found, "key", "left").withColumn("component_id", component)
            .select("id", F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
                    "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))


def _linked(points: DataFrame, size: int, n: int, threshold: float) -> DataFrame:
    """key, component and n_links of ``n`` vectors of one length."""
    planes = max(0, int(np.ceil(np.log2(max(1, n / BLOCK)))))
    grouped = points.withColumn("component", F.col("node"))
    graph, links = None, None
    for turn in count():
        work = Workspace(points.sparkSession, f"nn-descent-{turn}")
        found = work.save(_block_neighbours(grouped, planes, turn, threshold), "blocks")
        graph = found.limit(0) if graph is None else _regrouped(graph, grouped)
        for step in count():
            new = found.where(F.col("cosine") >= threshold).select("a", "b")
            links = new if links is None else links.union(new)
            graph = work.save(_nearest(graph, found), f"graph-{step}")
            fresh, entries = graph.agg(F.count_if("fresh"), F.count("*")).first()
            if fresh <= FEW * entries:
                break
            found = work.save(_refined(graph, grouped, threshold), f"refined-{step}")
        before, grouped = grouped, _grouped(points, links)
        joined = _n_groups(before) > _n_groups(grouped)
        if not joined or not _full(graph, threshold):
            recall, lost = _audit(grouped, graph, n, threshold, turn, work)
            if not lost.isEmpty():
                links = links.union(lost)
                grouped = _grouped(points, links)
            if recall >= RECALL:
                break
    counts = _link_counts(grouped.drop("key"), size, threshold, work)
    return (grouped.join(counts, "node", "left")
            .select("key", "component", F.coalesce("n_links", F.col("copies") - 1).alias("n_links")))


def _grouped(points: DataFrame, links: DataFrame) -> DataFrame:
    """The vectors with the group that the links put them in."""
    work = Workspace(points.sparkSession, "vector-groups")
    groups = connected_components(links.distinct(), work)
    return work.save(points.join(groups, "node", "left").select(
        F.coalesce("component", "node").alias("component"), "node", "copies", "vector", "key"), "grouped")


def _n_groups(grouped: DataFrame) -> int:
    """A group is named by its smallest node."""
    return grouped.where("node = component").count()


def _full(graph: DataFrame, threshold: float) -> bool:
    """Whether some vector's list has no room for more links."""
    return not graph.where(F.col("cosine") >= threshold).groupBy("a").count().where(F.col("count") >= NEIGHBOURS).isEmpty()


def _regrouped(graph: DataFrame, grouped: DataFrame) -> DataFrame:
    """The lists, with ``outside`` telling the present groups apart."""
    own, other = (grouped.select(F.col("node").alias(c), F.col("component").alias(f"of_{c}")) for c in "ab")
    return graph.drop("outside").join(own, "a").join(other, "b").withColumn("outside", F.col("of_a") != F.col("of_b"))


def vector_groups(embeddings: DataFrame) -> DataFrame:
    """One row per vector with its number of links and its group."""
    return link_vectors(embeddings).withColumnRenamed("id", "vec_id")
