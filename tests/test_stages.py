"""Fitted stages keep row counts, ignore scoring labels and survive save and load."""

import shutil

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from keelson.functions.features import is_woman_or_boy
from keelson.functions.names import honorific
from keelson.operators.base import FunctionStage
from keelson.operators.groups import SurnameGroups
from keelson.operators.imputers import GroupMedianImputer
from keelson.plans.group_fate import baseline_columns
from keelson.sources.tables import passengers
from tests.compare import assert_same_rows


def test_scoring_labels_are_ignored(spark, small_dir):
    train = passengers(spark, small_dir, "train")
    model = SurnameGroups(repair=True).fit(train)
    with_label = model.transform(train).select("passenger_id", "surname_group")
    without = model.transform(train.withColumn("survived", F.lit(1 - F.col("survived")))) \
        .select("passenger_id", "surname_group")
    assert_same_rows(with_label.toPandas(), without.toPandas())


def test_own_function_as_a_stage(spark, small_dir, tmp_path):
    train = passengers(spark, small_dir, "train").drop("recorded_at")
    Pipeline(stages=[FunctionStage(baseline_columns)]).fit(train).write().save(str(tmp_path / "own"))
    loaded = PipelineModel.load(str(tmp_path / "own"))
    assert_same_rows(loaded.transform(train).toPandas(), baseline_columns(train).toPandas())
