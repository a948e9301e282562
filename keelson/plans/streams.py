"""Streaming forms of the scoring, loading and histogram jobs.

Each reads its table as a file stream from the data folder and writes to a
fresh folder under the shared checkpoint folder (or ``out_dir``); calling it
again with the same ``out_dir`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.functions.features import is_woman_or_boy
from keelson.functions.names import honorific
from keelson.operators.target import GroupOutcomeRates
from keelson.session import scratch_path
from keelson.sources.tables import passengers, read_table, table_path
from keelson.streaming import jobs


def _stream(spark, data_dir, name):
    """A stream of the table's files, whether it is one file or a folder of part files."""
    schema, path = read_table(spark, data_dir, name).schema, table_path(data_dir, name)
    if _is_folder(spark, path):
        return jobs.file_stream(spark, path, "*.parquet", schema)
    return jobs.file_stream(spark, data_dir, f"{name}.parquet", schema)


def _files(spark, path):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def _is_folder(spark, path) -> bool:
    store, where = _files(spark, path)
    return store.exists(where) and store.getFileStatus(where).isDirectory()


def stream_rule_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, "stream_rule_scoring")
    return jobs.rule_scoring_stream(_stream(spark, data_dir, "test_passengers"), out_dir)


def stream_group_rate_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ticket rates fitted on training rows once and saved, then attached to streamed test rows."""
    out_dir = out_dir or scratch_path(spark, "stream_group_rates")
    model_path = f"{out_dir}/model"
    if not _is_folder(spark, f"{model_path}/metadata"):
        train = passengers(spark, data_dir, "train").withColumn(
            "is_woman_or_boy", is_woman_or_boy("sex", honorific("name")))
        GroupOutcomeRates(["ticket"], suffix="Ticket").fit(train).write().overwrite().save(model_path)
    return jobs.group_rate_stream(_stream(spark, data_dir, "test_passengers"), model_path, out_dir)


def stream_leaderboard_histogram(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, "stream_leaderboard")
    return jobs.leaderboard_histogram_stream(_stream(spark, data_dir, "leaderboard"), out_dir)


def stream_manifest_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, "stream_manifest")
    return jobs.manifest_stream(_stream(spark, data_dir, "manifest_lines"), out_dir)
