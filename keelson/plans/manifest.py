"""Loading uploaded passenger CSV files from their raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.session import scratch_path
from keelson.sources.manifest import load_manifest
from keelson.sources.tables import read_table


def manifest_csv_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    lines = read_table(spark, data_dir, "manifest_lines")
    return load_manifest(lines, out_dir or scratch_path(spark, "manifest_load"))
