"""Table profiles: one wide aggregation per table, reshaped to long rows.

Every profile reads its input once, whatever the number of columns: the
per-column statistics are expressions of a single ``agg`` (or a single
grouping over an exploded column/value pair), never one job per column.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from keelson.operators.quantiles import cut_index, interpolated_quantiles_many

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)


def is_numeric(dt) -> bool:
    return isinstance(dt, NUMERIC)


def missing(c: str, dt) -> Column:
    """Null, or NaN for floating columns."""
    col = F.col(c)
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def as_text(c: str) -> Column:
    """Values written as text: integers in decimal without a fraction."""
    return F.col(c).cast("string")


def schema_profile(df: DataFrame) -> DataFrame:
    """Name, position, DDL type, row count and non-missing count of each column."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.count(F.when(~missing(f.name, f.dataType), 1)).alias(f"__nn{i}") for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).cast("bigint").alias("ordinal"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col("__n").alias("n_rows"), F.col(f"__nn{i}").alias("n_non_null"))
        for i, f in enumerate(fields)]))
    return one.select(rows)


def missing_counts(df: DataFrame, table_name: str) -> DataFrame:
    fields = df.schema.fields
    one = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.count(F.when(missing(f.name, f.dataType), 1)).alias(f"__m{i}")
                   for i, f in enumerate(fields)])
    rows = F.inline(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                 F.col(f"__m{i}").alias("n_missing"), F.col("__n").alias("n_rows"))
        for i, f in enumerate(fields)]))
    return (one.select(rows)
            .withColumn("missing_share", F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows"))))


def column_values(df: DataFrame, cols: list[str], keep: list[str] = (), name: str = "column_name",
                  value: str = "value") -> DataFrame:
    """(keep..., column name, value as text) rows; null values are dropped."""
    arr = F.array(*[F.struct(F.lit(c).alias(name), as_text(c).alias(value)) for c in cols])
    return (df.select(*keep, F.inline(arr))
            .where(F.col(value).isNotNull()))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    counts = column_values(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # Column totals come from a grouping (one row per column), not a window
    # over all values of a column, which one task would hold.
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("__total"))
    return (counts.join(F.broadcast(totals), "column_name")
            .withColumn("percent", 100.0 * F.col("n") / F.col("__total")).drop("__total"))


def pairwise_outcome_rates(df: DataFrame, cols: list[str], label: str = "survived") -> DataFrame:
    """Label mean and count per value combination of each ordered pair of columns."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    arr = F.array(*[F.struct(F.lit(f"{a},{b}").alias("pair"), as_text(a).alias("value_a"),
                             as_text(b).alias("value_b")) for a, b in pairs])
    x = df.select(F.col(label).cast("double").alias("__y"), F.inline(arr))
    return (x.where(F.col("value_a").isNotNull() & F.col("value_b").isNotNull())
            .groupBy("pair", "value_a", "value_b")
            .agg(F.avg("__y").alias("survival_rate"), F.count(F.lit(1)).alias("group_count")))


def class_counts_by_feature(df: DataFrame, features: dict[str, Column], label: str = "survived") -> DataFrame:
    arr = F.array(*[F.struct(F.lit(k).alias("feature"), v.cast("string").alias("level"))
                    for k, v in features.items()])
    return (df.select(F.col(label), F.inline(arr)).where(F.col("level").isNotNull())
            .groupBy("feature", "level", label).agg(F.count(F.lit(1)).alias("n")))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of each ordered pair on pairwise-complete rows.

    Covariance and both deviations are taken over the same rows; a pair with
    fewer than two rows or a constant side gives null.
    """
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
            cov = F.covar_samp(xa, xb)
            den = F.stddev_samp(xa) * F.stddev_samp(xb)
            aggs.append(F.struct(F.try_divide(cov, F.when(den != 0, den)).alias("corr"),
                                 F.count(F.when(both, 1)).alias("n_pairs")).alias(f"{a}|{b}"))
    one = df.agg(*aggs)
    structs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = f"{a}|{b}" if i <= j else f"{b}|{a}"
            structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                    F.col(f"`{key}`.corr").alias("corr"),
                                    F.col(f"`{key}`.n_pairs").alias("n_pairs")))
    return one.select(F.inline(F.array(*structs)))


def ranked_correlations(matrix: DataFrame, cols: list[str], threshold: float = 0.1) -> DataFrame:
    order = {c: i for i, c in enumerate(cols)}
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    x = (matrix.withColumn("__ia", pos[F.col("col_a")]).withColumn("__ib", pos[F.col("col_b")])
         .where((F.col("__ia") < F.col("__ib")) & F.col("corr").isNotNull())
         .withColumn("abs_corr", F.abs("corr")).where(F.col("abs_corr") > threshold))
    # The pairs of a fixed column list are few, so one ordered window is bounded.
    w = Window.orderBy(F.desc("abs_corr"), "__ia", "__ib")
    return (x.withColumn("rank", F.row_number().over(w).cast("bigint"))
            .select("col_a", "col_b", "corr", "abs_corr", "rank"))


def fixed_width_histogram(scores: DataFrame, col: str, start: str, width: str, bins: int) -> DataFrame:
    """Counts and density per fixed-width bin, decided in exact decimal arithmetic.

    Bin i (1..bins) covers [start + width*(i-1), start + width*i); the last
    bin also holds its upper edge.  Values outside the range are not counted.
    All bins are returned, zero-filled.
    """
    spark = scores.sparkSession
    s = F.round(F.col(col), 5).cast("decimal(12,5)")
    lo_all, w = F.lit(start).cast("decimal(12,5)"), F.lit(width).cast("decimal(12,5)")
    hi_all = lo_all + w * F.lit(bins)
    b = F.floor((s - lo_all) / w).cast("bigint") + 1
    counted = (scores.where(F.col(col).isNotNull() & (s >= lo_all) & (s <= hi_all))
               .select(F.least(b, F.lit(bins)).alias("bin")))
    counts = counted.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").alias("bin"))
    total = F.sum("n").over(Window.partitionBy())
    out = (grid.join(F.broadcast(counts), "bin", "left")
           .withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
           .withColumn("lo", (lo_all + w * (F.col("bin") - 1)).cast("double"))
           .withColumn("hi", (lo_all + w * F.col("bin")).cast("double"))
           .withColumn("density", F.try_divide(F.col("n").cast("double"), total * float(width))))
    return out.select("bin", "lo", "hi", "n", "density")


def gaussian_kde(values: DataFrame, col: str, by: str, grid_points: int = 200) -> DataFrame:
    """Gaussian kernel density per class on a shared equally spaced grid.

    Bandwidth is Scott's rule (sample deviation times n^(-1/5)).  Values are
    first counted per distinct value, then paired with every grid point.
    """
    spark = values.sparkSession
    v = values.where(F.col(col).isNotNull())
    rng = v.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).collect()[0]
    lo, hi = rng["lo"], rng["hi"]
    if lo is None:
        by_type = values.schema[by].dataType.simpleString()
        return spark.createDataFrame([], f"{by} {by_type}, grid_index bigint, x double, density double")
    step = (hi - lo) / (grid_points - 1) if grid_points > 1 else 0.0
    stats = v.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp(col).alias("sd"))
    stats = stats.withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    distinct = v.groupBy(by, col).agg(F.count(F.lit(1)).alias("k"))
    # Each distinct value is paired with the fixed grid by exploding the grid
    # indices in place (no join); the sum over values combines map-side.
    g = F.col("grid_index")
    x = F.when(g == grid_points - 1, F.lit(float(hi))).otherwise(F.lit(float(lo)) + g * F.lit(step))
    # A class whose values are all equal has h = 0 and no density.
    z = F.try_divide(F.col("x") - F.col(col), F.col("h"))
    dens = (distinct.join(stats, by)
            .withColumn("grid_index", F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1)).cast("array<bigint>")))
            .withColumn("x", x)
            .groupBy(by, "grid_index", "x", "n", "h")
            .agg(F.sum(F.col("k") * F.exp(-z * z / 2)).alias("__s")))
    return dens.select(F.col(by), "grid_index", "x",
                       (F.col("__s") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))))
                       .alias("density"))


def _float_keys(df: DataFrame, keys: list[str]) -> list[str]:
    return [k for k in keys if isinstance(df.schema[k].dataType, (T.FloatType, T.DoubleType))]


def _quantile_bins(df: DataFrame, floats: list[str], bins: int) -> dict[str, Column]:
    """Right-closed equal-frequency bin index per floating key (edges merged, null stays null)."""
    if not floats:
        return {}
    edges = interpolated_quantiles_many(df, floats, [i / bins for i in range(1, bins)])
    return {k: cut_index(k, edges[k]) for k in floats}


def outcome_effect_by(df: DataFrame, keys: list[str], outcome: str, bins: int = 5,
                      rate_col: str = "survival_rate") -> DataFrame:
    """Mean outcome and row count per combination of ``keys`` that occurs.

    Floating keys are cut into ``bins`` equal-frequency bins first (edges
    interpolated between closest ranks, all found in one aggregation) and
    appear as ``{key}_bin``; a null key forms its own group.
    """
    cuts = _quantile_bins(df, _float_keys(df, keys), bins)
    names = [f"{k}_bin" if k in cuts else k for k in keys]
    x = df.withColumns({f"{k}_bin": c for k, c in cuts.items()})
    return (x.groupBy(*names)
            .agg(F.avg(F.col(outcome).cast("double")).alias(rate_col), F.count(F.lit(1)).alias("n")))


def single_key_outcome_effects(df: DataFrame, keys: list[str], outcome: str, bins: int = 5,
                               rate_col: str = "survival_rate") -> DataFrame:
    """``outcome_effect_by`` for each key alone, as one long table (feature, level).

    Each row is exploded into one (feature, level) pair per key and grouped
    once, so the table is read and shuffled once for all keys.  Levels are
    strings; a floating key's level is its bin index.
    """
    cuts = _quantile_bins(df, _float_keys(df, keys), bins)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(k).alias("feature"), cuts.get(k, F.col(k)).cast("string").alias("level"))
        for k in keys]))
    return (df.select(F.col(outcome).cast("double").alias("__y"), pairs.alias("__p"))
            .groupBy(F.col("__p.feature").alias("feature"), F.col("__p.level").alias("level"))
            .agg(F.avg("__y").alias(rate_col), F.count(F.lit(1)).alias("n")))


def describe_all(df: DataFrame) -> DataFrame:
    """Describe-all summary: moments and quartiles for numbers, top values for text."""
    fields = [f for f in df.schema.fields]
    nums = [f.name for f in fields if is_numeric(f.dataType)]
    texts = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    quartiles = interpolated_quantiles_many(df, nums, [0.25, 0.5, 0.75]) if nums else {}
    aggs = []
    for c in nums:
        x = F.col(c).cast("double")
        aggs.append(F.struct(
            F.count(x).alias("n_count"), F.count(F.when(x.isNull(), 1)).alias("n_null"),
            F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
            F.array(*[F.lit(v) for v in quartiles[c] or [None] * 3]).cast("array<double>").alias("q"),
            F.max(x).alias("max")).alias(c))
    for c in texts:
        aggs.append(F.struct(F.count(c).alias("n_count"),
                             F.count(F.when(F.col(c).isNull(), 1)).alias("n_null")).alias(c))
    one = df.agg(*aggs)
    num_rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`.n_count").alias("n_count"),
                         F.col(f"`{c}`.n_null").alias("n_null"), F.col(f"`{c}`.mean").alias("mean"),
                         F.col(f"`{c}`.std").alias("std"), F.col(f"`{c}`.min").alias("min"),
                         F.col(f"`{c}`.q")[0].alias("p25"), F.col(f"`{c}`.q")[1].alias("p50"),
                         F.col(f"`{c}`.q")[2].alias("p75"), F.col(f"`{c}`.max").alias("max"))
                for c in nums]
    txt_rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`.n_count").alias("n_count"),
                         F.col(f"`{c}`.n_null").alias("n_null"),
                         *[F.lit(None).cast("double").alias(k) for k in
                           ("mean", "std", "min", "p25", "p50", "p75", "max")])
                for c in texts]
    summary = one.select(F.inline(F.array(*(num_rows + txt_rows))))
    if not texts:
        return summary.withColumns({"n_unique": F.lit(None).cast("bigint"), "top": F.lit(None).cast("string"),
                                    "freq": F.lit(None).cast("bigint")})
    # Distinct counts and top values of all text columns come from one
    # grouping of (column, value) pairs, instead of one distinct aggregate
    # per column over copies of every row; the second grouping combines
    # map-side, so a column with many values is not held by one task.
    freq = (column_values(df, texts).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("freq"))
            .groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("n_unique"),
                 F.min_by(F.struct("value", "freq"),
                          F.struct((-F.col("freq")).alias("nf"), F.col("value"))).alias("t"))
            .select("column_name", "n_unique", F.col("t.value").alias("top"), F.col("t.freq").alias("freq")))
    # One row per described column on each side.
    # A text column without values has no row in ``freq``, and no distinct value.
    none = F.when(F.col("column_name").isin(texts), F.lit(0))
    return summary.join(F.broadcast(freq), "column_name", "left").withColumn("n_unique", F.coalesce("n_unique", none))
