"""Prepares a corpus: drop poor texts, near-duplicates and benchmark leaks, mask secrets, mix sources.

Each stage takes (spark, docs, data_dir) and returns the documents that go on.  ``run`` writes
every stage's result to the shared folder and reads it again for the next one.

All stages take any rows: a null text counts as empty, rows without an id are kept apart, and an
empty table gives an empty one.  Columns that a stage works with never replace columns of the
documents, whatever their names; only the last stage adds some.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import decontaminate, mixing, neardup, quality, secrets
from keelson.llm.storage import Workspace
from keelson.sources.tables import read_table


def _set_aside(docs: DataFrame) -> DataFrame:
    """The id and text of documents, with their other columns out of the way in one."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", (F.struct(*others) if others else F.lit(0)).alias("_others"))


def _brought_back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``docs`` that ``_set_aside`` put away."""
    return rows.select(*[c if c in ("doc_id", "text") else F.col("_others")[c].alias(c) for c in docs.columns])


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose grade is likely the highest one, as learned from the labelled ones."""
    model = quality.train(docs, quality.ratings_from_labels(read_table(spark, data_dir, "labels")))
    return _brought_back(quality.grade(_set_aside(docs), model).where(F.col("p_top") >= quality.KEEP_AT), docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; of rows with equal ids one stays."""
    return neardup.drop_near_duplicates(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontaminate.contaminated(_set_aside(docs), read_table(spark, data_dir, "benchmark"))
    return _brought_back(found.where("similarity = 0"), docs)


def masked_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked and n_chars counted again."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``size`` (words), ``copies`` and what the mix adds besides."""
    return mixing.mix_sources(docs.withColumn("size", mixing.word_count())).where("copies > 0")


STAGES = [
    ("quality", good_texts),
    ("near-duplicates", distinct_texts),
    ("decontamination", clean_of_benchmarks),
    ("secrets", masked_secrets),
    ("mixing", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, work = read_table(spark, data_dir, "documents"), Workspace(spark, "pipeline")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, data_dir), name)
    return docs
