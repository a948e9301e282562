"""Language of a text: sparse multinomial regression on TF-IDF character n-grams.

Weights are trained by follow-the-regularised-leader with an elastic-net penalty, so that
n-grams without evidence weigh exactly nothing.  A temperature fitted on texts kept out of
the training makes the winning probability an honest score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
TEXTS_PER_LANGUAGE = 1500
UNKNOWN = "und"

_letter: np.ndarray | None = None


def _letters() -> np.ndarray:
    global _letter
    if _letter is None:
        _letter = np.array([chr(c).isalpha() if not 0xD800 <= c < 0xE000 else False for c in range(0x110000)])
    return _letter


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of the letters of a whole text and their counts; runs of other characters are one space."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.where(letter, codes, 32)
    codes = np.concatenate([[32], codes[letter | np.concatenate([[False], letter[:-1]])], [32]]).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    total = np.zeros(len(codes), np.uint32)
    for n in range(1, max(ORDERS) + 1):
        total = (total[:len(codes) - n + 1] * np.uint32(0x01000193)) ^ codes[n - 1:]
        if n in ORDERS:
            mixed = (total + np.uint32(n)) * np.uint32(0x9E3779B1)
            counts += np.bincount(mixed >> np.uint32(17), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass
class LanguageModel:
    """Languages, inverse document frequencies, weights (bucket by language), intercepts and temperature."""
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def features(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        found, counts = ngrams(text)
        values = (1 + np.log(np.maximum(counts, 1))) * self.idf[found]
        return found, values / max(np.sqrt((values ** 2).sum()), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        found, values = self.features(text)
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        p = _softmax((values @ self.weights[found] + self.bias) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(texts: list[str], labels: list[str], idf: np.ndarray, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02,
        l2: float = 0.02, epochs: int = 2) -> LanguageModel:
    """Train on four fifths of the texts, in the given order, and fit the temperature on the rest."""
    languages = sorted(set(labels))
    model = LanguageModel(languages, idf, np.zeros((BUCKETS, len(languages))), np.zeros(len(languages)))
    rows = [(*model.features(t), languages.index(label)) for t, label in zip(texts, labels)]
    rows = [r for r in rows if len(r[0])]
    train, held = [r for i, r in enumerate(rows) if i % 5], rows[::5]
    z, n, w = (np.zeros((BUCKETS + 1, len(languages))) for _ in range(3))
    for _ in range(epochs):
        for found, values, label in train:
            at, x = np.append(found, BUCKETS), np.append(values, 1.0)
            zs, ns = z[at], n[at]
            w[at] = ws = -np.sign(zs) * np.maximum(np.abs(zs) - l1, 0) / ((beta + np.sqrt(ns)) / alpha + l2)
            error = _softmax(x @ ws)
            error[label] -= 1
            slope = x[:, None] * error
            more = ns + slope ** 2
            z[at] = zs + slope - (np.sqrt(more) - np.sqrt(ns)) / alpha * ws
            n[at] = more
    w = -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)
    model.weights, model.bias = w[:BUCKETS], w[BUCKETS]
    if held:
        logits = np.array([values @ model.weights[found] + model.bias for found, values, _ in held])
        truth = np.array([label for _, _, label in held])
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))
    return model


def train(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows without text or lang are passed over.

    Document frequencies cover all rows.  The weights come from about ``per_language``
    texts of each language, chosen by a hash of doc_id.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                seen[ngrams(text.as_py())[0]] += 1
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["bucket", "n"])

    in_texts = np.zeros(BUCKETS)
    counted = known.select("text").mapInArrow(frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in counted.collect():
        in_texts[bucket] = n
    sizes = {lang: n for lang, n in known.groupBy("lang").count().collect()}
    idf = np.log((1 + sum(sizes.values())) / (1 + in_texts)) + 1
    if not sizes:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0)), np.zeros(0))
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, per_language / n))])
    unit = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    sample = (known.where(unit < share[F.col("lang")]).withColumn("order", F.xxhash64("doc_id", "text")).toPandas()
              .sort_values("order"))
    return fit(list(sample["text"]), list(sample["lang"]), idf)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Append lang_pred and score, the calibrated probability of the prediction.

    A text that is null or has no letter is 'und' with score 0.  Every row is kept;
    columns of these names are replaced.
    """
    plain = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return plain.withColumn("_found", predict(text_col)).select(*plain.columns, "_found.*")


def document_languages(docs: DataFrame) -> DataFrame:
    """One row per document with its predicted language.

    A third of the documents, by a checksum of doc_id, is held out from learning.
    """
    marked = docs.select("doc_id", "text", "lang", F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out"))
    model = train(marked.where("NOT held_out"))
    return identify(marked.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
