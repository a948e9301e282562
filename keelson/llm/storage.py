"""Intermediate tables in the shared folder, written once and read by later steps."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

from keelson.session import scratch_path


class Workspace:
    """Names the intermediate tables of one run and removes those it made.

    Tables lie under ``spark.checkpoint.dir``, so they outlive lost executors.
    Where that is unset and Spark runs in a single local process, a temporary
    folder takes its place.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        if not spark.conf.get("spark.checkpoint.dir", None) and spark.sparkContext.master.startswith("local["):
            spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="keelson-"))
        self.root = scratch_path(spark, name)
        self.made: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return a frame that reads what was written."""
        path = os.path.join(self.root, f"{len(self.made):03d}-{name}")
        df.write.parquet(path)
        self.made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables of this run that no later step reads."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.made[name])
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
