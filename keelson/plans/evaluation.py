"""Scoring out-of-fold probabilities and combining fold models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import evaluate as E
from keelson.session import checkpoint_root
from keelson.sources.sinks import read_predictions, write_predictions
from keelson.plans import sql as Q
from keelson.sources.tables import one_per_key, passengers, read_table

PROB_COLUMNS = [f"prob_fold_{i}" for i in range(1, 6)]


def _scored(spark, data_dir):
    oof = one_per_key(read_table(spark, data_dir, "oof_scores")).where(F.col("probability").isNotNull())
    labels = passengers(spark, data_dir, "train").select("passenger_id", "survived")
    return oof.join(labels, "passenger_id")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = E.roc_points(_scored(spark, data_dir))
    return pts.select("fold", "point_index", "threshold", "fpr", "tpr")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_auc(E.roc_points(_scored(spark, data_dir)))


def mean_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = E.roc_points(_scored(spark, data_dir))
    return E.mean_roc(pts, E.roc_auc(pts))


def fold_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = one_per_key(read_table(spark, data_dir, "test_fold_scores"))
    return E.fold_mean(scores, PROB_COLUMNS)


def submission_from_fold_scores(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Thresholded fold-mean predictions written as a time-stamped CSV; returns the file's rows."""
    ens = fold_ensemble(spark, data_dir).select(F.col("passenger_id").alias("PassengerId"),
                                                F.col("prediction").alias("Survived"))
    path = write_predictions(ens, out_dir)
    return read_predictions(spark, path)


def submission_write(spark: SparkSession, data_dir: str) -> DataFrame:
    return submission_from_fold_scores(spark, data_dir, f"{checkpoint_root(spark)}/keelson/submissions")


# ---------------------------------------------------------------- statements of the results

_N = " + ".join(f"CAST({c} IS NOT NULL AS INT)" for c in PROB_COLUMNS)
_S = " + ".join(f"coalesce({c}, 0)" for c in PROB_COLUMNS)

FOLD_ENSEMBLE_SQL = f"""
WITH s AS (SELECT passenger_id, {_N} AS n, {_S} AS total FROM test_fold_scores
           QUALIFY row_number() OVER (PARTITION BY passenger_id) = 1)
SELECT passenger_id, total / n AS mean_probability, CAST(n AS BIGINT) AS n_folds,
       CAST(total / n >= 0.5 AS BIGINT) AS prediction FROM s WHERE n > 0
"""

SUBMISSION_WRITE_SQL = f"""
WITH s AS (SELECT passenger_id, {_N} AS n, {_S} AS total FROM test_fold_scores
           QUALIFY row_number() OVER (PARTITION BY passenger_id) = 1)
SELECT passenger_id AS PassengerId, CAST(total / n >= 0.5 AS BIGINT) AS Survived FROM s WHERE n > 0
"""

_SCORED = f"""
o AS (SELECT passenger_id, fold, probability FROM oof_scores WHERE probability IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY passenger_id) = 1),
s AS (SELECT o.fold, o.probability, t.survived FROM o JOIN {Q.TRAIN} t ON o.passenger_id = t.passenger_id),
c AS (SELECT fold, probability, sum(survived) AS pos, sum(1 - survived) AS neg FROM s GROUP BY 1, 2),
tot AS (SELECT fold, sum(pos) AS P, sum(neg) AS N FROM c GROUP BY 1),
pts AS (SELECT c.fold, row_number() OVER w AS point_index, probability AS threshold,
               CASE WHEN P > 0 AND N > 0 THEN sum(neg) OVER w / N END AS fpr,
               CASE WHEN P > 0 AND N > 0 THEN sum(pos) OVER w / P END AS tpr, pos, neg, P, N
        FROM c JOIN tot ON c.fold = tot.fold
        WINDOW w AS (PARTITION BY c.fold ORDER BY probability DESC ROWS UNBOUNDED PRECEDING))"""

ROC_CURVE_SQL = f"""
WITH {_SCORED}
SELECT fold, CAST(point_index AS BIGINT) AS point_index, threshold, fpr, tpr FROM pts
UNION ALL
SELECT fold, CAST(0 AS BIGINT), NULL, CASE WHEN P > 0 AND N > 0 THEN 0.0 END,
       CASE WHEN P > 0 AND N > 0 THEN 0.0 END FROM tot
"""

ROC_AUC_SQL = f"""
WITH {_SCORED}
SELECT fold, CASE WHEN min(P) > 0 AND min(N) > 0 THEN
         sum((fpr - (fpr - neg / N)) * (tpr + (tpr - pos / P)) / 2) END AS auc,
       CAST(min(P) AS BIGINT) AS n_pos, CAST(min(N) AS BIGINT) AS n_neg
FROM pts GROUP BY fold
"""

SQL_ORACLES = {
    "fold_ensemble": FOLD_ENSEMBLE_SQL,
    "submission_write": SUBMISSION_WRITE_SQL,
    "roc_curve": ROC_CURVE_SQL,
    "roc_auc": ROC_AUC_SQL,
}
