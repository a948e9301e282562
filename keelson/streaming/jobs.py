"""Streaming jobs over the passenger, leaderboard and manifest tables.

* ``rule_scoring_stream``: score arriving passengers with the fixed rule.
* ``group_rate_stream``: attach ticket rates fitted beforehand on training rows.
* ``leaderboard_histogram_stream``: a running score histogram.
* ``manifest_stream``: typed rows and quarantine from arriving CSV lines.

Repeated ids are dropped with Spark's streaming deduplication, whose state
is kept in the state store (RocksDB, on local disk with checkpointed
changelogs) and partitioned by key across the cluster; no lateness bound is
assumed, so late and repeated rows are handled whatever their delay.  Jobs
run with ``availableNow`` triggers: each start processes what has arrived
and stops, and a restart with the same checkpoint continues from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelson.functions.features import is_woman_or_boy
from keelson.functions.names import honorific
from keelson.operators.profile import fixed_width_histogram
from keelson.sources.manifest import parse_lines, quarantine_rows, valid_rows

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB so that it may outgrow memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def file_stream(spark: SparkSession, folder: str, pattern: str, schema: StructType,
                max_files: int | None = None) -> DataFrame:
    """A parquet file stream over the files of ``folder`` matching ``pattern``, oldest first."""
    r = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def scored_by_rule(stream: DataFrame) -> DataFrame:
    young_woman = (F.col("sex") == "female") & F.coalesce(F.col("age") <= 18, F.lit(False))
    master = F.coalesce(honorific("name") == "Master", F.lit(False))
    return stream.select("passenger_id", F.when(young_woman | master, 1).otherwise(0).cast("bigint")
                         .alias("prediction"))


def rule_scoring_stream(stream: DataFrame, out_dir: str) -> DataFrame:
    """Scores each distinct passenger once; appends to ``out_dir/rows``."""
    spark = stream.sparkSession
    use_rocksdb_state(spark)
    once = stream.withColumn("age", F.when(~F.isnan("age"), F.col("age"))).dropDuplicates(["passenger_id"])
    q = (scored_by_rule(once).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{out_dir}/checkpoint").option("path", f"{out_dir}/rows")
         .trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(f"{out_dir}/rows")


def group_rate_stream(stream: DataFrame, model_path: str, out_dir: str) -> DataFrame:
    """Attaches ticket rates of a saved GroupOutcomeRates model to arriving passengers."""
    from keelson.operators.target import GroupOutcomeRatesModel
    spark = stream.sparkSession
    use_rocksdb_state(spark)
    model = GroupOutcomeRatesModel.load(model_path)
    once = stream.dropDuplicates(["passenger_id"]) \
        .withColumn("is_woman_or_boy", is_woman_or_boy("sex", honorific("name")))
    cols = ["passenger_id"] + [f"{c}_{model.state['suffix']}" for c in
                               ("FamilyCount", "FamilySurvivedCount", "FamilyWomanOrBoyCount",
                                "FamilyWomanOrBoySurvivedCount", "FamilyWomanOrBoySurvivedRate",
                                "FamilySurvivedRate")]
    q = (model.transform(once).select(*cols).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{out_dir}/checkpoint").option("path", f"{out_dir}/rows")
         .trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(f"{out_dir}/rows")


def leaderboard_histogram_stream(stream: DataFrame, out_dir: str, start: str = "0.40",
                                 width: str = "0.01", bins: int = 60) -> DataFrame:
    """Running bin counts of distinct submissions; each batch rewrites the whole histogram."""
    spark = stream.sparkSession
    use_rocksdb_state(spark)
    s = F.round(F.col("score"), 5).cast("decimal(12,5)")
    lo, w = F.lit(start).cast("decimal(12,5)"), F.lit(width).cast("decimal(12,5)")
    counted = (stream.dropDuplicates(["submission_id"])
               .where(F.col("score").isNotNull() & (s >= lo) & (s <= lo + w * F.lit(bins)))
               .select(F.least(F.floor((s - lo) / w).cast("bigint") + 1, F.lit(bins)).alias("bin")))
    counts = counted.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    target = f"{out_dir}/histogram"

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The batch holds the complete running counts; expand them to all bins.
        hist = _histogram_from_counts(batch, start, width, bins)
        hist.write.mode("overwrite").parquet(target)

    q = (counts.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(target)


def _histogram_from_counts(counts: DataFrame, start: str, width: str, bins: int) -> DataFrame:
    from decimal import Decimal
    from pyspark.sql.window import Window
    spark = counts.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").alias("bin"))
    total = F.sum("n").over(Window.partitionBy())
    lo, w = Decimal(start), Decimal(width)
    return (grid.join(F.broadcast(counts), "bin", "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
            .withColumn("lo", (F.lit(lo) + F.lit(w) * (F.col("bin") - 1)).cast("double"))
            .withColumn("hi", (F.lit(lo) + F.lit(w) * F.col("bin")).cast("double"))
            .withColumn("density", F.try_divide(F.col("n").cast("double"), total * float(width)))
            .select("bin", "lo", "hi", "n", "density"))


def manifest_stream(stream: DataFrame, out_dir: str) -> DataFrame:
    """Typed rows and quarantine from arriving lines, written idempotently per batch.

    Each micro-batch writes its rows to ``rows/batch=<id>`` and its rejects
    to ``quarantine/batch=<id>`` with overwrite, so a batch replayed after a
    failure replaces its own output instead of adding to it.
    """
    spark = stream.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).persist()
        valid_rows(parsed).write.mode("overwrite").parquet(f"{out_dir}/rows/batch={batch_id}")
        quarantine_rows(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        parsed.unpersist()

    q = (stream.writeStream.foreachBatch(publish).option("checkpointLocation", f"{out_dir}/checkpoint")
         .trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(f"{out_dir}/rows").drop("batch")
