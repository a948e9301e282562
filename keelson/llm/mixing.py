"""Mixing sources to target weights by weighted fair queueing, with column expressions only.

Each source serves its documents in a shuffled order, again and again up to a
number of repeats.  A copy of a document finishes at the virtual time

    (words its source has served, this copy included) / weight of the source

and the mix is what finishes first, until the budget of words is spent.  Sources
that run dry leave their share to the others, in proportion to the weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.storage import Workspace

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Weight, target and bucket count of each source.

    ``sizes`` has one row per source: source_key, source_size, n_docs.  Sources in
    code-point order, null last, weigh 1, 2, 3, repeating.  The targets share the
    total of all sizes by weight; none exceeds ``max_repeats`` times its source's
    size, and what it would leave is shared among the rest in the same way.
    """
    by_name = Window.orderBy(F.col("source_key").asc_nulls_last())
    limit = F.col("source_size") * max_repeats
    first_full = Window.orderBy(limit / F.col("weight"), "rank")
    return (sizes
            .withColumn("rank", F.row_number().over(by_name))
            .withColumn("weight", ((F.col("rank") - 1) % 3 + 1).cast("double"))
            .withColumn("full_before", F.coalesce(F.sum(limit).over(
                first_full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("weight_from", F.sum("weight").over(first_full.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", (F.sum("source_size").over(Window.partitionBy()) - F.col("full_before"))
                        / F.col("weight_from"))
            .withColumn("is_full", limit <= F.col("level") * F.col("weight"))
            .withColumn("fair_level", F.coalesce(
                F.min_by(F.when(~F.col("is_full"), F.col("level")),
                         F.when(~F.col("is_full"), F.struct(limit / F.col("weight"), F.col("rank"))))
                .over(Window.partitionBy()), F.lit(0.0)))
            .withColumn("target", F.least(limit.cast("double"), F.col("fair_level") * F.col("weight")))
            .withColumn("n_buckets", F.ceil(F.sqrt("n_docs")))
            .select("source_key", "source_size", "weight", "target", "fair_level", "n_buckets"))


def _placed(rows: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Append the source's target and the row's range in the shuffled order of its source.

    A source is cut into as many ranges as the square root of its row count.  Running
    totals within ranges and over ranges then both stay short, however many rows one
    source holds.
    """
    order = F.xxhash64(F.lit(seed), "_id")
    unit = F.shiftrightunsigned(order, 11).cast("double") / float(1 << 53)
    return (rows.withColumn("_order", order)
            .join(targets, rows["_source"].eqNullSafe(targets["source_key"])).drop("source_key")
            .withColumn("_bucket", F.floor(unit * F.col("n_buckets"))))


def _range_starts(placed: DataFrame) -> DataFrame:
    """Words that each source has served before each of its ranges."""
    before = Window.partitionBy("_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.groupBy(F.col("_source").alias("_s"), F.col("_bucket").alias("_b")).agg(F.sum("size").alias("_total"))
            .select("_s", "_b", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before")))


def _with_served(placed: DataFrame, starts: DataFrame) -> DataFrame:
    """Append ``served``: words of the source up to and including the row, in shuffled order."""
    within = (Window.partitionBy("_source", "_bucket").orderBy("_order", "_id", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    return (placed.join(starts, placed["_source"].eqNullSafe(starts["_s"]) & (F.col("_bucket") == F.col("_b")))
            .withColumn("served", F.col("_before") + F.sum("size").over(within)))


def _finish_times(repeats: int) -> Column:
    """Virtual finish time of every copy of a row."""
    return F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)),
                       lambda k: (F.col("served") + k * F.col("source_size")) / F.col("weight"))


def _last_finish(copies: DataFrame, budget: int, work: Workspace) -> float:
    """The finish time at which the copies, sorted by it over the whole cluster, fill the budget.

    The sorted ranges are written with their numbers.  Whole ranges are passed by
    their totals, and only the one in which the budget ends is summed by row.
    """
    ranges = work.save(copies.repartitionByRange("finish", "_id").withColumn("range", F.spark_partition_id()),
                       "by-finish-time")
    passed = 0
    for row in ranges.groupBy("range").agg(F.sum("size").alias("total")).orderBy("range").toLocalIterator():
        if passed + row["total"] > budget:
            running = F.sum("size").over(Window.orderBy("finish", "_id", "size")
                                         .rowsBetween(Window.unboundedPreceding, 0))
            last = (ranges.where(F.col("range") == row["range"]).withColumn("running", running + passed)
                    .where(F.col("running") <= budget).agg(F.max("finish")).first()[0])
            if last is None:
                last = ranges.where(F.col("range") < row["range"]).agg(F.max("finish")).first()[0]
            return -1.0 if last is None else last
        passed += row["total"]
    return float("inf")


def word_count(text_col: str = "text") -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """Append how often each row enters the mix, and its source's size and target.

    ``docs`` has a column ``size``, the words of each row.  Added columns:
    source_size, target, copies (0 to ``max_repeats``) and taken (size times
    copies); columns of the same names are replaced and every row is kept.  A null
    source is a source.  Rows without words have one copy if their turn comes, else
    none.  Rows of equal id are ordered by size.  The same rows give the same mix in
    any run.
    """
    added = ["source_size", "target", "copies", "taken"]
    kept = [c for c in docs.columns if c not in added]
    work = Workspace(docs.sparkSession, "mix")
    rows = docs.select(F.struct(*kept).alias("_row"), F.col(id_col).alias("_id"), F.col(source_col).alias("_source"),
                       F.col("size"))
    narrow = work.save(rows.drop("_row"), "sizes")
    sizes = narrow.groupBy(F.col("_source").alias("source_key")).agg(F.sum("size").alias("source_size"),
                                                                   F.count("*").alias("n_docs"))
    targets = work.save(source_targets(sizes, max_repeats), "targets")
    starts = work.save(_range_starts(_placed(narrow, targets, seed)), "range-starts")
    served = work.save(_with_served(_placed(narrow, targets, seed), starts), "served")
    in_turn = (F.col("finish") - F.col("size") / F.col("weight")) <= F.col("fair_level")
    copies = (served.where("size > 0")
              .select("_id", "size", "weight", "fair_level", F.explode(_finish_times(max_repeats)).alias("finish"))
              .where(in_turn).select("_id", "size", "finish"))
    budget = targets.agg(F.sum("source_size")).first()[0] or 0
    last = F.lit(_last_finish(copies, budget, work))
    n_taken = F.size(F.filter(_finish_times(max_repeats), lambda t: (t <= last) & (
        t - F.col("size") / F.col("weight") <= F.col("fair_level"))))
    return (_with_served(_placed(rows, targets, seed), starts)
            .withColumn("copies", F.when(F.col("size") == 0, F.least(n_taken, F.lit(1))).otherwise(n_taken))
            .withColumn("taken", F.col("size") * F.col("copies")).select("_row.*", *added))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """One row per document with the words that the mix takes of it."""
    sized = Workspace(docs.sparkSession, "sizes").save(
        docs.select("doc_id", "source", word_count().alias("size")), "sizes")
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
