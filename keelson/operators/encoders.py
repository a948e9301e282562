"""Fitted encoders, binners and scalers.

Small fitted state (at most ``threshold`` levels, a few cut points, one mean
and deviation per column) is collected to the driver with an explicit bound
and inlined as literals.  Unbounded code tables (``DenseCodes``) stay
distributed: codes come from a range-partitioned rank, never from a single
ordered partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from keelson.operators.base import FittedStage, StageEstimator, materialise
from keelson.operators.joins import hot_key_hashes, lookup_join
from keelson.operators.quantiles import cut_index, nearest_rank_cuts

CATEGORICAL_META = {"categorical": True}


def mark_categorical(col: Column, name: str) -> Column:
    """Alias a column and flag it categorical in the schema metadata."""
    return col.alias(name, metadata=CATEGORICAL_META)


def is_categorical(field: T.StructField) -> bool:
    return bool(field.metadata.get("categorical"))


def fit_levels(df: DataFrame, column: str, threshold: int | None) -> list:
    """Sorted distinct non-null values; more than ``threshold`` raises ValueError."""
    d = df.select(column).where(F.col(column).isNotNull()).distinct()
    if threshold is not None:
        d = d.limit(threshold + 1)
    levels = [r[0] for r in d.collect()]
    if threshold is not None and len(levels) > threshold:
        raise ValueError(f"column {column!r} has more than {threshold} levels")
    return sorted(levels)


def code_of(column: str, levels: list, fill) -> Column:
    """Position of the value among ``levels``; ``fill`` for null or unseen."""
    if not levels:
        return F.lit(fill)
    m = F.create_map(*[x for i, v in enumerate(levels) for x in (F.lit(v), F.lit(i))])
    return F.coalesce(F.try_element_at(m, F.col(column)), F.lit(fill))


class LevelEncoderModel(FittedStage):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        s = self.state
        code = code_of(s["column"], s["levels"], s["fill"])
        out_name = s["column"] + s["suffix"]
        if s["output"] == "categorical":
            col = mark_categorical(code.cast("string"), out_name)
        else:
            col = code.cast("bigint").alias(out_name)
        out = dataset.withColumn(out_name, col)
        if s["replace_original"] and out_name != s["column"]:
            out = out.drop(s["column"])
        return out


class LevelEncoder(StageEstimator):
    """Codes a column from its sorted training levels, with a level cap.

    ``output='categorical'`` writes the code as text flagged categorical
    (suffix ``_categorical``, fill '-1'); ``output='numeric'`` writes an
    integer (suffix ``_numeric``, fill -1).
    """

    def __init__(self, column: str, threshold: int = 20, fill=None, output: str = "numeric",
                 replace_original: bool = True, suffix: str | None = None):
        if fill is None:
            fill = "-1" if output == "categorical" else -1
        suffix = suffix if suffix is not None else f"_{output}"
        super().__init__(column=column, threshold=threshold, fill=fill, output=output,
                         replace_original=replace_original, suffix=suffix)

    def _fit(self, dataset: DataFrame) -> LevelEncoderModel:
        c = self.config
        levels = fit_levels(dataset, c["column"], c["threshold"])
        return LevelEncoderModel(state={**c, "levels": levels})


def dense_codes(df: DataFrame, column: str, code_col: str) -> DataFrame:
    """Dense sorted codes of the distinct non-null values, with their row counts.

    Values are range-partitioned, each range is numbered locally, and the
    ranges' sizes (one number per partition) give the offsets, so no single
    task ever sorts all values.
    """
    spark = df.sparkSession
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("__rows"))
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = counts.repartitionByRange(parts, column).withColumn("__part", F.spark_partition_id())
    ranged = materialise(ranged)
    sizes = ranged.groupBy("__part").count().collect()
    offsets, acc = {}, 0
    for r in sorted(sizes, key=lambda r: r["__part"]):
        offsets[r["__part"]] = acc
        acc += r["count"]
    off = F.create_map(*[x for k, v in offsets.items() for x in (F.lit(k), F.lit(v))]) if offsets \
        else F.create_map()
    w = Window.partitionBy("__part").orderBy(column)
    return ranged.select(column, "__rows",
                         (off[F.col("__part")] + F.row_number().over(w) - 1).cast("bigint").alias(code_col))


class DenseCodesModel(FittedStage):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = dataset
        for c in self.state["columns"]:
            table = self.lookups[c]
            code = c + self.state["suffix"]
            out = lookup_join(out, table.select(c, code), c, hot_hashes=self.state["hot"][c])
        return out


class DenseCodes(StageEstimator):
    """Sorted integer codes for several columns with no level cap; null stays null."""

    def __init__(self, columns: list[str], suffix: str = "_code"):
        super().__init__(columns=list(columns), suffix=suffix)

    def _fit(self, dataset: DataFrame) -> DenseCodesModel:
        lookups = {c: materialise(dense_codes(dataset, c, c + self.config["suffix"]))
                   for c in self.config["columns"]}
        hot = {c: hot_key_hashes(t, c, "__rows") for c, t in lookups.items()}
        return DenseCodesModel(state={**self.config, "hot": hot}, lookups=lookups)


class OneHotModel(FittedStage):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = {}
        for c, levels in self.state["levels"].items():
            for i, v in enumerate(levels):
                cols[f"{c}_{i + 1}"] = F.coalesce((F.col(c) == F.lit(v)).cast("bigint"), F.lit(0).cast("bigint"))
        return dataset.withColumns(cols)


class OneHot(StageEstimator):
    """One 0/1 column per sorted level, named ``{col}_1`` .. ``{col}_n``; none dropped."""

    def __init__(self, columns: list[str], max_levels: int = 1000):
        super().__init__(columns=list(columns), max_levels=max_levels)

    def _fit(self, dataset: DataFrame) -> OneHotModel:
        levels = {c: fit_levels(dataset, c, self.config["max_levels"]) for c in self.config["columns"]}
        return OneHotModel(state={"levels": levels})


class QuantileBinsModel(FittedStage):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        s = self.state
        idx = cut_index(s["column"], s["cuts"], s["fill"])
        name = s["column"] + "_binned"
        col = mark_categorical(idx.cast("string"), name) if not s["return_numeric"] else idx.alias(name)
        out = dataset.withColumn(name, col)
        return out.drop(s["column"]) if s["replace_original"] else out


class QuantileBins(StageEstimator):
    """Learns nearest-rank cuts at 0.1 .. 0.9 (``bin_count - 1`` of them).

    Equal cuts are merged; the bin index counts distinct cuts strictly below
    the value, missing values get ``fill``.
    """

    def __init__(self, column: str, bin_count: int = 10, fill: int = -1,
                 replace_original: bool = True, return_numeric: bool = True):
        super().__init__(column=column, bin_count=bin_count, fill=fill,
                         replace_original=replace_original, return_numeric=return_numeric)

    def _fit(self, dataset: DataFrame) -> QuantileBinsModel:
        c = self.config
        k = c["bin_count"] - 1
        probs = [0.1 + 0.8 * i / (k - 1) for i in range(k)] if k > 1 else [0.1]
        cuts = sorted(set(nearest_rank_cuts(dataset, c["column"], probs)))
        return QuantileBinsModel(state={**c, "cuts": cuts})


class StandardiseModel(FittedStage):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = {}
        for c, (mean, sd) in self.state["stats"].items():
            x = F.col(c).cast("double")
            if self.state["mode"] == "shift":
                cols[c] = x - F.lit((mean or 0.0) / sd if sd else None)
            elif mean is None:
                cols[c] = F.lit(None).cast("double")
            elif not sd:
                cols[c] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                cols[c] = (x - F.lit(mean)) / F.lit(sd)
        return dataset.withColumns(cols)


class Standardise(StageEstimator):
    """Learns mean and deviation of numeric columns in one pass and rescales them.

    ``ddof=1`` uses the sample deviation, ``ddof=0`` the population one.  A
    constant column gives 0 and null stays null.  ``mode='shift'`` gives the
    value minus mean/deviation instead.  With ``columns=None`` every numeric
    column except ``exclude`` is used, in frame order.
    """

    def __init__(self, columns: list[str] | None = None, exclude: list[str] = (), ddof: int = 1,
                 mode: str = "scale"):
        super().__init__(columns=columns, exclude=list(exclude), ddof=ddof, mode=mode)

    def _fit(self, dataset: DataFrame) -> StandardiseModel:
        from keelson.operators.profile import is_numeric
        cols = self.config["columns"] or [f.name for f in dataset.schema.fields
                                          if is_numeric(f.dataType) and f.name not in self.config["exclude"]]
        sd = F.stddev_samp if self.config["ddof"] == 1 else F.stddev_pop
        row = dataset.agg(*[F.struct(F.avg(F.col(c).cast("double")), sd(F.col(c).cast("double"))).alias(c)
                            for c in cols]).collect()[0]
        stats = {c: [row[c][0], row[c][1]] for c in cols}
        return StandardiseModel(state={"stats": stats, "mode": self.config["mode"]})
