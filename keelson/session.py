"""Session settings and shared-folder helpers.

Jobs write intermediate tables and streaming checkpoints under the folder
the cluster names in ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library's plans are tuned for: adaptive execution re-plans
# joins and partition counts at run time and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings in RECOMMENDED_CONF that may change per session."""
    for key, value in RECOMMENDED_CONF.items():
        if key == "spark.sql.streaming.stateStore.providerClass":
            continue
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    It is read from ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint directory).  Raises if neither is set: a cluster job must be
    told where its shared storage is.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder, unique per call."""
    return f"{checkpoint_root(spark)}/keelson/{name}-{uuid.uuid4().hex[:12]}"
