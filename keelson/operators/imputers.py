"""Imputation stages: constant fills, group-median fills and a model-based fill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators.base import FittedStage, StageEstimator, materialise
from keelson.operators.joins import hot_key_hashes, lookup_join
from keelson.operators.quantiles import group_medians, interpolated_quantiles_many
from keelson.operators.profile import is_numeric


def fill_null(df: DataFrame, value, subset: list[str] | None = None) -> DataFrame:
    """Replace null and NaN by ``value``.

    A numeric value fills numeric columns only and a text value text columns
    only.  Integer columns are left unchanged when the value has a fraction,
    so nothing is silently truncated.
    """
    cols = {}
    for f in df.schema.fields:
        if subset is not None and f.name not in subset:
            continue
        c = F.col(f.name)
        if isinstance(value, str) and isinstance(f.dataType, T.StringType):
            cols[f.name] = F.coalesce(c, F.lit(value))
        elif isinstance(value, (int, float)) and not isinstance(value, bool) and is_numeric(f.dataType):
            if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
                cols[f.name] = F.when(c.isNull() | F.isnan(c), F.lit(float(value)).cast(f.dataType)).otherwise(c)
            elif float(value).is_integer():
                cols[f.name] = F.coalesce(c, F.lit(int(value)).cast(f.dataType))
    return df.withColumns(cols)


def fill_constant(df: DataFrame, column: str, value) -> DataFrame:
    """Missing values of one column become a constant (not a learned mode)."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


class GroupMedianModel(FittedStage):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        s = self.state
        out = lookup_join(dataset, self.lookups["medians"].drop("__rows"), s["keys"],
                          hot_hashes=s.get("hot", []))
        return out.withColumn(s["column"], F.coalesce(F.col(s["column"]), F.col(s["output"])))


class GroupMedianImputer(StageEstimator):
    """Learns the median of ``column`` per group of ``keys`` and fills from it.

    The group median is kept as ``output``; an unseen group stays null.
    """

    def __init__(self, column: str, keys: list[str], output: str = "median_value",
                 approximate: bool = False, accuracy: int = 10000):
        super().__init__(column=column, keys=list(keys), output=output, approximate=approximate,
                         accuracy=accuracy)

    def _fit(self, dataset: DataFrame) -> GroupMedianModel:
        c = self.config
        if c["approximate"]:
            value = F.nanvl(F.col(c["column"]).cast("double"), F.lit(None))
            medians = dataset.groupBy(*c["keys"]).agg(F.percentile_approx(value, 0.5, c["accuracy"]).alias(c["output"]),
                                                      F.count(F.lit(1)).alias("__rows"))
        else:
            medians = group_medians(dataset, c["keys"], c["column"], c["output"]).drop("n_values").withColumnRenamed("n_rows", "__rows")
        table = materialise(medians)
        hot = hot_key_hashes(table, c["keys"], "__rows")
        return GroupMedianModel(state={**c, "hot": hot}, lookups={"medians": table})


def cohort_median(df: DataFrame, column: str, cohort) -> float | None:
    """Median of ``column`` over the rows matching the ``cohort`` predicate."""
    return next(iter(interpolated_quantiles_many(df.where(cohort), [column], [0.5])[column]), None)
