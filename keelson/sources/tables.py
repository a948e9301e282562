"""Reading the passenger tables.

Passenger tables may repeat a row as an exact copy (same ``passenger_id``),
so most jobs first reduce them to one row per id.  Missing measurements may
be stored as NaN as well as null; ``nan_to_null`` turns NaN into null so that
aggregates skip it instead of being poisoned by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PASSENGER_ID = "passenger_id"
LABEL = "survived"

# Column order of the labelled passenger table.
PASSENGER_COLUMNS = [
    "passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp",
    "parch", "ticket", "fare", "cabin", "embarked", "recorded_at",
]

PASSENGER_SCHEMA = T.StructType([
    T.StructField("passenger_id", T.LongType()),
    T.StructField("survived", T.LongType()),
    T.StructField("pclass", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("sibsp", T.LongType()),
    T.StructField("parch", T.LongType()),
    T.StructField("ticket", T.StringType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("cabin", T.StringType()),
    T.StructField("embarked", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

UNLABELLED_SCHEMA = T.StructType([f for f in PASSENGER_SCHEMA.fields if f.name != LABEL])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One parquet table of a data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes null; other values pass through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def nans_to_nulls(df: DataFrame, cols=("age", "fare")) -> DataFrame:
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: nan_to_null(c) for c in present})


def one_per_key(df: DataFrame, key: str | list[str] = PASSENGER_ID) -> DataFrame:
    """Keep one row per key; the table promises rows sharing a key are copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def passengers(spark: SparkSession, base_dir: str, which: str = "train",
               dedupe: bool = True, nan_as_null: bool = True) -> DataFrame:
    """Training (``which='train'``) or test passengers, one row per id by default."""
    name = {"train": "train_passengers", "test": "test_passengers"}[which]
    df = read_table(spark, base_dir, name)
    if dedupe:
        df = one_per_key(df)
    if nan_as_null:
        df = nans_to_nulls(df)
    return df


def both_passengers(spark: SparkSession, base_dir: str, nan_as_null: bool = True,
                    origin_col: str = "origin") -> DataFrame:
    """Training and test passengers stacked by name with an origin tag.

    The test rows carry a null label.  Each table is reduced to one row per
    id before stacking.
    """
    train = passengers(spark, base_dir, "train", nan_as_null=nan_as_null)
    test = passengers(spark, base_dir, "test", nan_as_null=nan_as_null)
    return stack_by_name(train, test, origin_col)


def stack_by_name(train: DataFrame, test: DataFrame, origin_col: str = "origin") -> DataFrame:
    """Append ``test`` to ``train`` by column name, null-filling absent columns."""
    return (train.withColumn(origin_col, F.lit("train"))
            .unionByName(test.withColumn(origin_col, F.lit("test")), allowMissingColumns=True))
