"""Document quality as an ordinal grade: cumulative-link regression on hashed tokens.

One weight per hashed token is shared by all grades, and ordered thresholds cut the
weighted sum of a text into grades:

    P(grade > k) = sigmoid(score - threshold[k])

The weights come from a bounded sample of graded texts and have an L1 penalty, so
that tokens without influence weigh exactly nothing and a long text is not judged
by the noise of its many words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.text import WORDS_AND_MARKS, text_chunks, token_hashes

FEATURE_BITS = 20
MAX_TRAINING_ROWS = 10_000
PENALTY = 0.5
SCREEN = 2.5
STEPS = 300


BEGINNINGS = (4, 5, 7)
REPEATED_SHARES = np.array([0.02, 0.1, 0.3])


def token_features(texts: pa.Array, bits: int = FEATURE_BITS) -> Iterator[np.ndarray]:
    """The distinct hashed features of each whole text.

    They are its words, their beginnings, its runs of punctuation, and one feature for
    each share in REPEATED_SHARES that the words equal to the one before them reach.
    """
    shift = np.uint64(64 - bits)
    for _, _, data, offsets in text_chunks(texts):
        tokens, bounds, *cut = token_hashes(data, offsets, WORDS_AND_MARKS, BEGINNINGS)
        again = np.concatenate([[0], np.cumsum(tokens[1:] == tokens[:-1]), [0]])
        buckets = np.stack([(h >> shift).astype(np.int32) for h in (tokens, *cut)])
        for a, b in zip(bounds[:-1], bounds[1:]):
            shares = np.flatnonzero((again[b - 1] - again[a]) >= REPEATED_SHARES * (b - a)) if b > a else []
            yield np.unique(np.concatenate([buckets[:, a:b].ravel(), np.asarray(shares, np.int32)]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


@dataclass
class GradeModel:
    """Token weights and the thresholds between neighbouring grades."""
    weights: np.ndarray
    thresholds: np.ndarray

    def tail(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score and threshold k."""
        return _sigmoid(np.asarray(scores)[:, None] - self.thresholds[None, :])


def fit_grades(features: list[np.ndarray], grades: np.ndarray, n_features: int, penalty: float = PENALTY,
               steps: int = STEPS) -> GradeModel:
    """Fit by accelerated proximal gradient steps on the mean negative log-likelihood.

    The L1 penalty of a token grows with the square root of the number of texts that
    have it, as the noise in its gradient does.  Tokens in fewer than three texts, or
    whose gradient at the start is within SCREEN standard errors, weigh nothing.  Grades run from 0 to the highest one given.
    """
    n, top = len(features), max(1, int(grades.max(initial=1)))
    if not n:
        return GradeModel(np.zeros(n_features, np.float32), np.full(top, -20.0))
    rows = np.repeat(np.arange(n, dtype=np.int32), [len(f) for f in features])
    cols = np.concatenate(features)
    common = np.bincount(cols, minlength=n_features)
    above = np.array([(grades > k).mean() for k in range(top)]).clip(1e-3, 1 - 1e-3)
    cuts = ahead_cuts = -np.log(above / (1 - above))
    below, upper = np.maximum(grades - 1, 0), np.minimum(grades, top - 1)

    def slopes(score: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How the log-likelihood of each text changes with the lower and the upper threshold of its grade."""
        p_below = np.where(grades > 0, _sigmoid(score - cuts[below]), 1.0)
        p_upper = np.where(grades < top, _sigmoid(score - cuts[upper]), 0.0)
        mass = np.maximum(p_below - p_upper, 1e-9)
        return p_below * (1 - p_below) / mass, p_upper * (1 - p_upper) / mass

    d_below, d_upper = slopes(np.zeros(n), cuts)
    first = np.abs(np.bincount(cols, (d_upper - d_below)[rows], minlength=n_features))
    known = np.flatnonzero((common >= 3) & (first > SCREEN * np.sqrt(common)))
    place = np.full(n_features, -1, np.int32)
    place[known] = np.arange(len(known))
    kept = place[cols] >= 0
    rows, cols = rows[kept], place[cols[kept]]
    del kept, place
    size = np.bincount(rows, minlength=n) + 1.0
    rate = 2.0 * n / np.maximum(np.bincount(cols, size[rows], minlength=len(known)), 1.0)
    rate_cuts = 2.0 * n / size.sum()
    shrink = rate * penalty * np.sqrt(common[known]) / n
    w = ahead = np.zeros(len(known))
    pace = 1.0
    for _ in range(steps):
        score = np.bincount(rows, ahead[cols], minlength=n)
        d_below, d_upper = slopes(score, ahead_cuts)
        step = ahead - rate * np.bincount(cols, (d_upper - d_below)[rows], minlength=len(known)) / n
        new = np.sign(step) * np.maximum(np.abs(step) - shrink, 0.0)
        new_cuts = np.maximum.accumulate(ahead_cuts - rate_cuts * (
            np.bincount(below, d_below, minlength=top) - np.bincount(upper, d_upper, minlength=top)) / n)
        next_pace = 0.5 * (1 + np.sqrt(1 + 4 * pace ** 2))
        push = (pace - 1) / next_pace
        ahead, ahead_cuts = new + push * (new - w), np.maximum.accumulate(new_cuts + push * (new_cuts - cuts))
        w, cuts, pace = new, new_cuts, next_pace
    weights = np.zeros(n_features, dtype=np.float32)
    weights[known] = w
    return GradeModel(weights, cuts)


def train(docs: DataFrame, ratings: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> GradeModel:
    """Learn grades from ``ratings`` (doc_id, grade) of texts in ``docs`` (doc_id, text).

    At most ``max_rows`` ratings are used, the first in a shuffled order of doc_id;
    ratings without id, grade or document are passed over.
    """
    chosen = (ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").select("doc_id", "grade").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_rows))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f.tobytes() for f in token_features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("grade"), pa.array(found, pa.binary())],
                                             ["doc_id", "grade", "features"])

    table = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("doc_id", F.col("grade").cast("int"), "text")
             .mapInArrow(features, "doc_id long, grade int, features binary").toArrow().sort_by("doc_id"))
    return fit_grades([np.frombuffer(f.as_buffer(), np.int32) for f in table.column("features")],
                      table.column("grade").to_numpy(), 1 << FEATURE_BITS)


def grade(docs: DataFrame, model: GradeModel) -> DataFrame:
    """Append score, expected_grade and p_top, the probability of the highest grade.

    A null or empty text has the score 0, that of a text of unknown words.  Every row
    is kept; columns of these names are replaced.
    """
    added = ["score", "expected_grade", "p_top"]
    plain = docs.drop(*[c for c in added if c in docs.columns])
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))

    @F.pandas_udf("score double, expected_grade double, p_top double")
    def graded(texts):
        import pandas as pd
        weights, thresholds = shared.value
        scores = np.array([weights[f].sum(dtype=np.float64)
                           for f in token_features(pa.array(texts, pa.string(), from_pandas=True))])
        tail = GradeModel(weights, thresholds).tail(scores)
        return pd.DataFrame({"score": scores, "expected_grade": tail.sum(axis=1), "p_top": tail[:, -1]})

    return plain.withColumn("_graded", graded("text")).select(*plain.columns, "_graded.*")


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Grade 0: poor text; 1: readable but toxic; 2: good text."""
    value = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", value.alias("grade"))


KEEP_AT = 0.7


def graded_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its expected grade, the chance that it is good, and whether to keep it."""
    texts = docs.select("doc_id", "text")
    model = train(texts, ratings_from_labels(labels))
    return grade(texts, model).select("doc_id", "score", "expected_grade", "p_top",
                                      (F.col("p_top") >= KEEP_AT).alias("keep"))
