"""The operators applied to a folder of document, page, vector, benchmark and label tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keelson.llm import (decontaminate, html, infill, language, lm, mixing, neardup, quality, secrets, tokens, vectors,
                         whitening)
from keelson.sources.tables import read_table


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.vector_groups(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return html.page_texts(read_table(spark, data_dir, "pages"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return neardup.duplicate_groups(read_table(spark, data_dir, "documents"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontaminate.contamination_report(read_table(spark, data_dir, "documents"),
                                              read_table(spark, data_dir, "benchmark"))


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.graded_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return language.document_languages(read_table(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return lm.document_scores(read_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return mixing.mixed_documents(read_table(spark, data_dir, "documents"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return secrets.secret_report(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokens.token_report(read_table(spark, data_dir, "documents"), model)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return whitening.whitening_report(read_table(spark, data_dir, "embeddings"))


def infill_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return infill.infill_report(read_table(spark, data_dir, "documents"))
