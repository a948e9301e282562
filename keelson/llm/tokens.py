"""Token counts of whole texts, however long, as a SentencePiece BPE model gives them.

A huge text is encoded in overlapping chunks, so the memory needed for tokens does not grow
with it.  Merging works on neighbours only, so a boundary between two tokens splits an
encoding into the encodings of both sides, and two encodings may be joined where the last
token of one and the first of the other stand side by side in some encoding.  Chunks are
therefore spliced at a boundary that both have, followed by the same token in both.  Where
the overlap has no such boundary, it is widened until one is found or the text ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 1 << 16
OVERLAP = 1 << 8
CONTEXT_LIMIT = 4096
_GUARD = "\ue000"


class PieceEncoder:
    """Encodes texts with a model that falls back to bytes and keeps the number of characters.

    ``chunk`` and ``overlap`` are code points.  They bound memory and never change a result.
    """

    def __init__(self, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
        from sentencepiece import SentencePieceProcessor
        self.processor = SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        ids = range(self.processor.get_piece_size())
        pieces = [self.processor.id_to_piece(i) for i in ids]
        is_byte = [self.processor.is_byte(i) for i in ids]
        if not any(is_byte) or any(_GUARD in piece for piece in pieces):
            raise ValueError("the model must fall back to bytes and leave private-use characters unused")
        # A character without a piece is some byte tokens: the first counts as the character, the rest as nothing.
        self.inside = np.array([b and 0x80 <= int(p[1:-1], 16) < 0xC0 for p, b in zip(pieces, is_byte)])
        self.length = np.where(self.inside, 0, np.where(is_byte, 1, [len(p) for p in pieces]))
        self.skipped = len(self.processor.encode(_GUARD))

    def _part(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of ``text[start:end]`` and the place in ``text`` where each starts.

        The model puts a space before what it encodes.  That belongs to the start of a text
        only; elsewhere a character that merges with nothing keeps it apart.
        """
        ids = np.array(self.processor.encode(text[start:end] if not start else _GUARD + text[start:end]), dtype=np.int64)
        ids = ids[self.skipped:] if start else ids
        ends = np.cumsum(self.length[ids]) + start - (not start)
        if ends[-1] != min(end, len(text)):
            raise ValueError("the model's normaliser changes the number of characters")
        return ids, np.maximum(ends - self.length[ids], start)

    def token_runs(self, text: str) -> Iterator[np.ndarray]:
        """The tokens of ``text`` in order, in runs of about a chunk."""
        if len(text) <= self.chunk:
            yield np.array(self.processor.encode(text), dtype=np.int64)
            return
        start, end, overlap = 0, self.chunk + self.overlap, self.overlap
        ids, places = self._part(text, start, end)
        while end < len(text):
            edges = np.flatnonzero(~self.inside[ids] & (places > start) & (places >= end - overlap))
            if len(edges):
                begin = int(places[edges[0]])
                stop = begin + self.chunk + self.overlap
                next_ids, next_places = self._part(text, begin, stop)
                next_edges = np.flatnonzero(~self.inside[next_ids])
                size = len(self.length)
                _, ours, theirs = np.intersect1d(
                    places[edges] * size + ids[edges], next_places[next_edges] * size + next_ids[next_edges],
                    assume_unique=True, return_indices=True)
                if len(ours):
                    yield ids[:edges[ours[0]]]
                    kept = next_edges[theirs[0]]
                    ids, places = next_ids[kept:], next_places[kept:]
                    start, end, overlap = int(places[0]), stop, self.overlap
                    continue
            overlap *= 2
            end += overlap
            ids, places = self._part(text, start, end)
        yield ids

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        return [sum(map(len, self.token_runs(text))) for text in texts]


@lru_cache(maxsize=2)
def _encoder(model: bytes, chunk: int, overlap: int) -> PieceEncoder:
    return PieceEncoder(model, chunk, overlap)


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a tokenizer model (below a few megabytes), from the driver's disk or any store that Spark reads."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Append ``n_tokens`` (long), the number of tokens of each text without begin or end tokens.

    Every row is kept, repeated ones too.  A null or empty text has no tokens.  A column of the
    name ``n_tokens`` is replaced.  Strings that look like special tokens are ordinary text.
    """
    model = read_model(docs.sparkSession, model_path)

    @F.pandas_udf("long")
    def counted(texts):
        import pandas as pd
        return pd.Series(_encoder(model, chunk, overlap).count([text or "" for text in texts]), dtype="int64")

    return docs.withColumn("n_tokens", counted(F.coalesce(F.col(text_col), F.lit(""))))


def token_report(docs: DataFrame, model_path: str, limit: int = CONTEXT_LIMIT) -> DataFrame:
    """One row per document: bytes, tokens and whether it is longer than a context of ``limit`` tokens."""
    return count_tokens(docs.select("doc_id", "text"), model_path).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
