"""Streams resume from their checkpoint without losing or repeating rows."""

import os

from pyspark.sql import functions as F

from keelson.plans.group_fate import rule_prediction
from keelson.session import scratch_path
from keelson.sources.manifest import parse_lines, valid_rows
from keelson.sources.tables import read_table
from keelson.streaming import jobs
from tests.compare import assert_same_rows


def _write_part(df, folder, i):
    """Adds one arrival: a new part folder under ``folder``."""
    df.coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))


def test_rule_stream_restart_equals_batch(spark, small_dir):
    test = read_table(spark, small_dir, "test_passengers")
    src = scratch_path(spark, "stream-src")
    out = scratch_path(spark, "stream-out")
    first = test.where(F.col("passenger_id") % 2 == 0)
    second = test.where(F.col("passenger_id") % 2 == 1)
    _write_part(first, src, 0)
    stream = jobs.file_stream(spark, f"{src}/*", "*.parquet", test.schema)
    jobs.rule_scoring_stream(stream, out)
    # A stop, then more rows arrive: the odd ids and a repeat of the even ones.
    _write_part(second, src, 1)
    _write_part(first, src, 2)
    got = jobs.rule_scoring_stream(jobs.file_stream(spark, f"{src}/*", "*.parquet", test.schema), out)
    # A restart with nothing new adds nothing.
    got = jobs.rule_scoring_stream(jobs.file_stream(spark, f"{src}/*", "*.parquet", test.schema), out)
    expected = rule_prediction(test.dropDuplicates(["passenger_id"])
                               .withColumn("age", F.when(~F.isnan("age"), F.col("age"))))
    assert got.count() == got.select("passenger_id").distinct().count()
    assert_same_rows(got.toPandas(), expected.select("passenger_id", "prediction").toPandas())


def test_manifest_stream_restart_equals_batch(spark, small_dir):
    lines = read_table(spark, small_dir, "manifest_lines")
    files = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    src = scratch_path(spark, "manifest-src")
    out = scratch_path(spark, "manifest-out")
    half = len(files) // 2
    _write_part(lines.where(F.col("source_file").isin(files[:half])), src, 0)
    jobs.manifest_stream(jobs.file_stream(spark, f"{src}/*", "*.parquet", lines.schema), out)
    _write_part(lines.where(F.col("source_file").isin(files[half:])), src, 1)
    got = jobs.manifest_stream(jobs.file_stream(spark, f"{src}/*", "*.parquet", lines.schema), out)
    expected = valid_rows(parse_lines(lines))
    assert_same_rows(got.select(*expected.columns).toPandas(), expected.toPandas())


def test_leaderboard_stream_equals_batch(spark, small_dir):
    from keelson.plans.profiles import leaderboard_score_histogram
    board = read_table(spark, small_dir, "leaderboard")
    src = scratch_path(spark, "board-src")
    out = scratch_path(spark, "board-out")
    _write_part(board.where(F.col("submission_id") % 2 == 0), src, 0)
    jobs.leaderboard_histogram_stream(jobs.file_stream(spark, f"{src}/*", "*.parquet", board.schema), out)
    _write_part(board, src, 1)
    got = jobs.leaderboard_histogram_stream(jobs.file_stream(spark, f"{src}/*", "*.parquet", board.schema), out)
    assert_same_rows(got.toPandas(), leaderboard_score_histogram(spark, small_dir).toPandas())


def test_streams_read_tables_stored_as_folders(spark, small_dir, tmp_path):
    import os
    for name in ("train_passengers", "test_passengers"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    from keelson.plans import streams
    for query in (streams.stream_rule_scoring, streams.stream_group_rate_scoring):
        rows = lambda folder: sorted(tuple(map(str, r)) for r in query(spark, folder).collect())
        assert rows(str(tmp_path)) == rows(small_dir) != []
    out = os.path.join(tmp_path, "out")
    streams.stream_group_rate_scoring(spark, str(tmp_path), out)
    fitted = os.stat(f"{out}/model/metadata").st_mtime_ns
    streams.stream_group_rate_scoring(spark, str(tmp_path), out)
    assert os.stat(f"{out}/model/metadata").st_mtime_ns == fitted
