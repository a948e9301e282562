"""Quantiles, cut points and bin indices.

Exact quantiles are the values at certain ranks of the sorted column.  Distinct
values are counted, cut into sorted ranges over the cluster, and only the ranges
that hold a wanted rank are summed by value, so no task holds all values.  Ranks
are computed as fractions of integers, without rounding.  The cut points found are
few and are inlined into later expressions as literals.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from math import ceil, floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.base import materialise


def exact(p) -> Fraction:
    """The simple fraction that a probability stands for, such as 7/10 for 0.7000000000000001."""
    return Fraction(p).limit_denominator(1_000_000)


def values_at_ranks(df: DataFrame, cols: list[str], ranks_for: Callable[[int], list[int]]) -> dict[str, tuple[int, dict]]:
    """For each column its number n of non-null values, and the value at each rank of ``ranks_for(n)``.

    Ranks count from 0 in ascending order.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])
    counts = (df.select(F.inline(pairs)).where("value IS NOT NULL").groupBy("column", "value")
              .agg(F.count("*").alias("rows")))
    ranged = materialise(counts.repartitionByRange("column", "value").withColumn("part", F.spark_partition_id()))
    totals = ranged.groupBy("column", "part").agg(F.sum("rows").alias("rows")).orderBy("column", "part").collect()
    sizes = {c: sum(r["rows"] for r in totals if r["column"] == c) for c in cols}
    wanted = {c: sorted(set(ranks_for(n))) if n else [] for c, n in sizes.items()}
    passed = dict.fromkeys(cols, 0)
    found: dict[str, dict] = {c: {} for c in cols}
    picks = []
    for column, part, rows in totals:
        start, passed[column] = passed[column], passed[column] + rows
        picks += [(column, part, rank, rank - start) for rank in wanted[column] if start <= rank < passed[column]]
    if picks:
        picked = df.sparkSession.createDataFrame(picks, "column string, part int, rank long, place long")
        running = F.sum("rows").over(Window.partitionBy("column", "part").orderBy("value"))
        held = (ranged.join(F.broadcast(picked.select("column", "part").distinct()), ["column", "part"], "left_semi")
                .withColumn("end", running))
        inside = (F.col("place") < F.col("end")) & (F.col("place") >= F.col("end") - F.col("rows"))
        for row in held.join(F.broadcast(picked), ["column", "part"]).where(inside).select("column", "rank", "value").collect():
            found[row["column"]][row["rank"]] = row["value"]
    return {c: (sizes[c], found[c]) for c in cols}


def interpolated_quantiles_many(df: DataFrame, cols: list[str], probs) -> dict[str, list[float]]:
    """Quantiles of each column at position p*(n-1), interpolated linearly; [] when it has no values."""
    ps = [exact(p) for p in probs]
    near = lambda n: [r for p in ps for r in (floor(p * (n - 1)), ceil(p * (n - 1)))]
    out = {}
    for c, (n, at) in values_at_ranks(df, cols, near).items():
        places = [p * (n - 1) for p in ps] if n else []
        out[c] = [at[floor(x)] + (at[ceil(x)] - at[floor(x)]) * float(x - floor(x)) if x.denominator > 1 else at[int(x)]
                  for x in places]
    return out


def nearest_rank_cuts_many(df: DataFrame, cols: list[str], probs) -> dict[str, list[float]]:
    """For each column and p, the smallest value whose share of values at or below it is at least p."""
    ps = [exact(p) for p in probs]
    rank = lambda p, n: max(0, ceil(p * n) - 1)
    return {c: [at[rank(p, n)] for p in ps] if n else []
            for c, (n, at) in values_at_ranks(df, cols, lambda n: [rank(p, n) for p in ps]).items()}


def nearest_rank_cuts(df: DataFrame, col: str, probs) -> list[float]:
    """``nearest_rank_cuts_many`` of one column."""
    return nearest_rank_cuts_many(df, [col], probs)[col]


def merged(edges) -> list[float]:
    """Sorted distinct edges."""
    return sorted(set(edges))


def cut_index(col: str | Column, edges, null_value=None) -> Column:
    """Number of distinct edges strictly below the value (right-closed bins).

    A value equal to an edge falls in the lower bin.  Null gives
    ``null_value``.
    """
    x = F.col(col) if isinstance(col, str) else col
    es = merged(edges)
    idx = F.lit(0)
    for e in es:
        idx = idx + F.when(x > F.lit(e), 1).otherwise(0)
    idx = idx.cast("bigint")
    if null_value is None:
        return F.when(x.isNotNull(), idx)
    return F.when(x.isNotNull(), idx).otherwise(F.lit(null_value).cast("bigint"))


def qcut(col: str | Column, edges, prefix: str) -> dict[str, Column]:
    """Equal-frequency bin index and edges for right-closed bins (edge_i, edge_i+1].

    The first bin also holds the minimum.  Null values give nulls.
    """
    x = F.col(col) if isinstance(col, str) else col
    es = merged(edges)
    if len(es) < 2:
        nul = F.lit(None)
        return {f"{prefix}_bin": F.when(x.isNotNull(), F.lit(0)).cast("bigint"),
                f"{prefix}_lo": F.when(x.isNotNull(), F.lit(es[0] if es else None)).cast("double"),
                f"{prefix}_hi": F.when(x.isNotNull(), F.lit(es[0] if es else None)).cast("double")
                if es else nul.cast("double")}
    above = F.lit(0)
    for e in es[1:-1]:
        above = above + F.when(x > F.lit(e), 1).otherwise(0)
    b = F.when(x.isNotNull(), above.cast("bigint"))
    arr = F.array(*[F.lit(float(e)) for e in es])
    lo = F.when(x.isNotNull(), F.element_at(arr, (b + 1).cast("int")))
    hi = F.when(x.isNotNull(), F.element_at(arr, (b + 2).cast("int")))
    return {f"{prefix}_bin": b, f"{prefix}_lo": lo, f"{prefix}_hi": hi}


def group_medians(df: DataFrame, keys: list[str], col: str, output: str = "median_value") -> DataFrame:
    """One row per group of ``keys`` with the median of ``col``, its number of values and of rows.

    The median is the middle value, or the mean of the two middle ones; null for a group
    without values.  NaN counts as missing, null keys form groups of their own.  Rows are first
    counted per group and distinct value.  These counts are sorted into ranges over the cluster,
    for all groups at once, and the ranges that hold a middle value are found from the totals of
    each group and range.  So no task holds a whole group, however many values one group has.
    """
    value = F.nanvl(F.col(col).cast("double"), F.lit(None))
    counts = df.groupBy(F.struct(*keys).alias("group"), value.alias("value")).agg(F.count("*").alias("rows"))
    held = materialise(counts.repartitionByRange("group", "value").withColumn("part", F.spark_partition_id()))
    # One row per group and range: a group has at most as many as there are partitions.
    group = Window.partitionBy("group")
    before = F.sum("values").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranges = (held.groupBy("group", "part")
              .agg(F.sum(F.when(F.col("value").isNotNull(), F.col("rows")).otherwise(0)).alias("values"), F.sum("rows").alias("rows"))
              .select("group", "part", "values", F.coalesce(before, F.lit(0)).alias("before"),
                      F.sum("values").over(group).alias("n_values"), F.sum("rows").over(group).alias("n_rows"))
              .withColumns({"low": F.floor((F.col("n_values") - 1) / 2), "high": F.floor(F.col("n_values") / 2)}))
    middle = ranges.where("low < before + values AND high >= before").select("group", "part", "before", "low", "high")
    end = F.col("before") + F.sum("rows").over(Window.partitionBy("group", "part").orderBy("value"))
    ranked = held.where("value IS NOT NULL").join(middle, ["group", "part"]).withColumn("end", end)
    at = lambda rank: F.max(F.when((F.col(rank) < F.col("end")) & (F.col(rank) >= F.col("end") - F.col("rows")), F.col("value")))
    return (ranges.groupBy("group").agg(F.first("n_values").alias("n_values"), F.first("n_rows").alias("n_rows"))
            .join(ranked.groupBy("group").agg(((at("low") + at("high")) / 2).alias("median")), "group", "left")
            .select("group.*", F.col("median").alias(output), "n_values", "n_rows"))
