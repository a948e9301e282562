"""Scoring texts with a log-bilinear language model trained by noise-contrastive estimation.

The model predicts a word from a linear mix of the vectors of the CONTEXT words before it.
Its vocabulary is every word seen at least sqrt(tokens) / SPREAD times in training.  So it
grows with the corpus, but never beyond SPREAD * sqrt(tokens) words, which is what tasks and
the driver hold of it.  Words of like frequency form classes, and a word's probability is that
of its class times that of the word within the class.  All rarer words share one class by their
frequency.  So every token has a normalised probability, at the cost of few words.

Texts are packed into chunks of tokens.  Word counts of the whole corpus are formed from
packed arrays: each chunk sends its distinct words once, split by ranges of the word hash,
and gets the totals back.  All training chunks take part in the training: each partition
improves the same starting weights on its own tokens, and each word's vectors are averaged
over the partitions by how often they were trained there.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.storage import Workspace
from keelson.llm.text import mix, text_chunks, token_hashes

SPREAD = 32
CONTEXT = 3
WIDTH = 15  # with a bias, 64 bytes
NOISE = 24
NOISE_WITHIN = 3
CHUNK_TOKENS = 1 << 20
CHUNKS_PER_TASK = 8
WORDS_PER_RANGE = 1 << 18
END = mix(np.array([12345], np.uint64))[0]

_CHUNK = "chunk string, ids array<bigint>, held binary, lengths binary, tokens binary, words binary, counts binary, learned long"


def _chunks(docs: DataFrame) -> DataFrame:
    """Rows of up to CHUNK_TOKENS tokens (or one text): tokens as positions in the chunk's sorted distinct words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        size, number = 0, 0
        for batch in batches:
            ids, held = batch.column("doc_id").to_pylist(), batch.column("held_out").to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_chunks(batch.column("text")):
                words, bounds = token_hashes(data, offsets)
                waiting.append((ids[first:end], held[first:end], np.diff(bounds) + 1, np.insert(words, bounds[1:], END)))
                size += len(waiting[-1][3])
                if size >= CHUNK_TOKENS:
                    yield packed(waiting, number)
                    waiting, size, number = [], 0, number + 1
        if waiting:
            yield packed(waiting, number)

    def packed(parts: list[tuple], number: int) -> pa.RecordBatch:
        held, lengths, tokens = (np.concatenate([p[i] for p in parts]) for i in (1, 2, 3))
        words, places = np.unique(tokens, return_inverse=True)
        counts = np.bincount(places[np.repeat(~held, lengths)], minlength=len(words))
        row = {"chunk": f"{TaskContext.get().partitionId()}-{number}", "ids": [i for p in parts for i in p[0]],
               "held": held.tobytes(), "lengths": lengths.astype(np.int32).tobytes(),
               "tokens": places.astype(np.int32).tobytes(), "words": words.tobytes(), "counts": counts.tobytes(),
               "learned": int(counts.sum())}
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("chunk", pa.string()), ("ids", pa.list_(pa.int64())), *[(c, pa.binary()) for c in (
                "held", "lengths", "tokens", "words", "counts")], ("learned", pa.int64())]))

    return docs.mapInArrow(run, _CHUNK)


def _range_of(words: np.ndarray, ranges: int) -> np.ndarray:
    return ((words >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)


def _totals(chunks: DataFrame, ranges: int, least: float) -> DataFrame:
    """For each chunk and range of word hashes, the corpus counts of the chunk's words, in order.

    One more row for each range, without a chunk, has its number of distinct training words
    and its words that occur ``least`` times or more, with their counts.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, words, counts in zip(*(batch.column(c).to_pylist() for c in ("chunk", "words", "counts"))):
                words, counts = np.frombuffer(words, np.uint64), np.frombuffer(counts, np.int64)
                cuts = np.searchsorted(_range_of(words, ranges), np.arange(ranges + 1))
                used = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used), pa.array([chunk] * len(used), pa.string()),
                     *[pa.array([a[cuts[r]:cuts[r + 1]].tobytes() for r in used], pa.binary()) for a in (words, counts)]],
                    ["range", "chunk", "words", "counts"])

    def merge(table: pa.Table) -> pa.Table:
        words = [np.frombuffer(w.as_buffer(), np.uint64) for w in table["words"]]
        counts = np.concatenate([np.frombuffer(c.as_buffer(), np.int64) for c in table["counts"]])
        distinct, places = np.unique(np.concatenate(words), return_inverse=True)
        total = np.bincount(places, counts, minlength=len(distinct)).astype(np.int64)
        top = np.flatnonzero(total >= least)
        ends = np.cumsum([len(w) for w in words])
        answers = [a.tobytes() for a in np.split(total[places], ends[:-1])]
        n = len(answers)
        return pa.table({
            "range": pa.array([table["range"][0].as_py()] * (n + 1), pa.int64()),
            "chunk": pa.array([*table["chunk"].to_pylist(), None], pa.string()),
            "totals": pa.array([*answers, total[top].tobytes()], pa.binary()),
            "top": pa.array([None] * n + [distinct[top].tobytes()], pa.binary()),
            "distinct": pa.array([0] * n + [int((total > 0).sum())], pa.int64())})

    return (chunks.select("chunk", "words", "counts").mapInArrow(split, "range long, chunk string, words binary, counts binary")
            .groupBy("range").applyInArrow(merge, "range long, chunk string, totals binary, top binary, distinct long"))


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The batch's rows one after another, as one chunk is large."""
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


class LogBilinear:
    """Vectors of words as context and as output, of word classes, and the mix of the context.

    ``counts`` are those of the vocabulary, the most frequent word first, and of all other words
    together.  The last column of output vectors is a bias.  At the start, outputs have a bias
    only, so each word is as likely as it is frequent.
    """

    def __init__(self, counts: np.ndarray, seed: int = 1):
        n = len(counts)
        counts = counts + 1.0
        # Classes of an equal sum of square roots, and as many as that sum: the fewest outputs to compute per token.
        of = np.floor(np.cumsum(np.sqrt(counts[:-1] / counts.sum()))).astype(np.int64)
        self.class_of = np.append(np.unique(of, return_inverse=True)[1], len(np.unique(of))).astype(np.int32)
        self.starts = np.searchsorted(self.class_of, np.arange(self.class_of[-1] + 2))
        masses = np.add.reduceat(counts, self.starts[:-1])
        self.noise = masses / masses.sum()
        self.within = counts / masses[self.class_of]
        self.cuts = np.cumsum([0, n, n, len(masses), CONTEXT])
        self.table = np.zeros((self.cuts[-1], WIDTH + 1), np.float32)
        inputs, outputs, classes, mixes = self.parts()
        inputs[:, :WIDTH] = np.random.default_rng(seed).normal(0, 0.3, (n, WIDTH))
        outputs[:, WIDTH], classes[:, WIDTH], mixes[:] = np.log(self.within), np.log(self.noise), 1.0 / CONTEXT

    def parts(self) -> list[np.ndarray]:
        """Views of the table: context vectors, output vectors, class vectors, mixes."""
        return np.split(self.table, self.cuts[1:-1])

    def predicted(self, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The context's vectors, and their mix, which outputs are compared with."""
        inputs, _, _, mixes = self.parts()
        vectors = inputs.take(before.T, axis=0)
        mixed = np.einsum("jbw,jw->bw", vectors, mixes)
        mixed[:, WIDTH] = 1.0
        return vectors, mixed

    def train(self, before: np.ndarray, words: np.ndarray, rate: float = 0.2, batch: int = 2048, seed: int = 0) -> np.ndarray:
        """One pass of noise-contrastive steps; returns how often each row of the table was trained.

        Noise classes are shared by a batch.  Noise words are drawn for each token from its class.
        """
        random = np.random.default_rng(seed)
        _, outputs, classes, mixes = self.parts()
        log_noise = np.log(NOISE * self.noise).astype(np.float32)
        log_within = np.log(NOISE_WITHIN * self.within).astype(np.float32)
        reach = np.cumsum(self.within)
        squares, seen = np.full(len(self.table), 0.1, np.float32), np.zeros(len(self.table))

        def step(part: int, rows: np.ndarray, grads: np.ndarray) -> None:
            """Move the rows of one part of the table against their gradients; a row may occur many times."""
            if not len(rows):
                return
            order = np.argsort(rows.astype(np.int32))
            rows = rows[order]
            firsts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
            grad, rows = np.add.reduceat(grads.take(order, axis=0), firsts, axis=0), rows[firsts] + self.cuts[part]
            squares[rows] += np.einsum("rw,rw->r", grad, grad) / (WIDTH + 1)
            grad *= (rate / np.sqrt(squares[rows]))[:, None]
            self.table[rows] -= grad
            seen[rows] += np.diff(firsts, append=len(order))

        drawn = random.choice(len(self.noise), ((len(words) + batch - 1) // batch, NOISE), p=self.noise)
        for k, at in enumerate(range(0, len(words), batch)):
            context, word, noise = before[at:at + batch], words[at:at + batch], drawn[k]
            own, (near, mixed) = self.class_of[word], self.predicted(context)
            e_true = _sigmoid((mixed * classes[own]).sum(axis=1) - log_noise[own]) - 1
            e_false = _sigmoid(mixed @ classes[noise].T - log_noise[noise])
            back = e_true[:, None] * classes[own] + e_false @ classes[noise]

            some = np.flatnonzero(self.starts[own + 1] - self.starts[own] > 1)
            first, last = self.starts[own[some]], self.starts[own[some] + 1] - 1
            places = own[some, None] + random.random((len(some), NOISE_WITHIN))
            tried = np.column_stack([word[some], np.clip(np.searchsorted(reach, places), first[:, None], last[:, None])])
            vectors = outputs[tried]
            e_word = _sigmoid(np.einsum("bw,bkw->bk", mixed[some], vectors) - log_within[tried])
            e_word[:, 0] -= 1
            back[some] += np.einsum("bk,bkw->bw", e_word, vectors)
            back[:, WIDTH] = 0

            to_mixes = np.einsum("bw,jbw->jw", back, near)
            step(0, context.T.ravel(), (back * mixes[:, None]).reshape(-1, WIDTH + 1))
            step(1, tried.ravel(), (e_word[:, :, None] * mixed[some, None]).reshape(-1, WIDTH + 1))
            step(2, np.concatenate([own, noise]), np.concatenate([e_true[:, None] * mixed, e_false.T @ mixed]))
            step(3, np.arange(CONTEXT), to_mixes)
        return seen

    def log10(self, before: np.ndarray, words: np.ndarray, batch: int = 1024) -> np.ndarray:
        """Normalised log10 probabilities of the words after their contexts."""
        _, outputs, classes, _ = self.parts()
        out = np.empty(len(words), np.float32)
        own = self.class_of[words]
        order = np.argsort(own, kind="stable")
        for at in range(0, len(words), batch):
            some = order[at:at + batch]
            mixed, group = self.predicted(before[some])[1], own[some]
            out[some] = _log_share(mixed @ classes.T, group)
            edges = np.flatnonzero(np.diff(group)) + 1
            for a, b in zip([0, *edges], [*edges, len(some)]):
                first, end = self.starts[group[a]], self.starts[group[a] + 1]
                step = max(1, (1 << 18) // (end - first))
                for a in range(a, b, step) if end - first > 1 else ():
                    part = slice(a, min(b, a + step))
                    out[some[part]] += _log_share(mixed[part] @ outputs[first:end].T, words[some[part]] - first)
        return out / np.float32(np.log(10))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_share(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The log of each row's softmax at its chosen column."""
    own = logits[np.arange(len(logits)), chosen]
    logits -= (peak := logits.max(axis=1, keepdims=True))
    return own - peak[:, 0] - np.log(np.exp(logits, out=logits).sum(axis=1))


def _contexts(words: np.ndarray, lengths: np.ndarray, start: int) -> np.ndarray:
    """The CONTEXT words before each token of its text; ``start`` stands before the first."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.full((len(words), CONTEXT), start, np.int32)
    for j in range(CONTEXT):
        out[j + 1:, j] = np.where(place[j + 1:] > j, words[:len(words) - j - 1], start)
    return out


class _Vocabulary:
    """Maps word hashes to their places in ``words``; all others have the place after the last."""

    def __init__(self, words: np.ndarray):
        self.order = np.append(np.argsort(words), len(words)).astype(np.int32)
        self.words = np.sort(words)

    def places(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(words), np.int32)
        at = np.searchsorted(self.words, words)
        return self.order[np.where(self.words[np.minimum(at, len(self.words) - 1)] == words, at, len(self.words))]


def _decoded(row: dict, vocabulary: _Vocabulary) -> tuple[np.ndarray, ...]:
    held, lengths = np.frombuffer(row["held"], bool), np.frombuffer(row["lengths"], np.int32)
    tokens, words = np.frombuffer(row["tokens"], np.int32), np.frombuffer(row["words"], np.uint64)
    known = vocabulary.places(words)[tokens]
    start = int(vocabulary.places(np.array([END], np.uint64))[0])
    return held, lengths, tokens, known, _contexts(known, lengths, start)


def _trained(chunks: DataFrame, model: LogBilinear, vocabulary: _Vocabulary) -> LogBilinear:
    """The model with each row of its table averaged over the partitions that trained it."""
    shared = chunks.sparkSession.sparkContext.broadcast((model, vocabulary))
    names = [f"w{i}" for i in range(WIDTH + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, words = copy.deepcopy(shared.value[0]), shared.value[1]
        seen = np.zeros(len(own.table))
        for batch in batches:
            for row in _rows(batch):
                held, lengths, _, known, before = _decoded(row, words)
                learn = np.repeat(~held, lengths)
                if learn.any():
                    seen += own.train(before[learn], known[learn])
        used = np.flatnonzero(seen)
        weighted = own.table[used] * seen[used, None]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used]), *[pa.array(c) for c in weighted.T]],
                                         ["place", "seen", *names])

    parts = chunks.select("held", "lengths", "tokens", "words").mapInArrow(
        run, "place long, seen double, " + ", ".join(f"{n} double" for n in names))
    rows = parts.groupBy("place").agg(F.sum("seen").alias("seen"), *[F.sum(n).alias(n) for n in names]).toArrow()
    model = copy.deepcopy(model)
    model.table[rows["place"].to_numpy()] = np.column_stack([rows[n].to_numpy() for n in names]) / rows["seen"].to_numpy()[:, None]
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """Score all rows of ``docs`` (doc_id, text, held_out), learning from those not held out.

    Tokens are the words of a text and one end; a null text has the end only.  Columns:
    doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (smoothed word frequencies) and score, both log10 probabilities of the whole text.
    Without training texts, both scores rest on smoothing alone.
    """
    work = Workspace(docs.sparkSession, "lm")
    chunks = work.save(_chunks(docs.select("doc_id", "text", "held_out")), "chunks")
    n_chunks, distinct, n_tokens = (int(x or 0) for x in chunks.agg(
        F.count("*"), F.sum(F.octet_length("words") / 8), F.sum("learned")).first())
    least = max(1.0, np.sqrt(n_tokens) / SPREAD)
    totals = work.save(_totals(chunks, max(1, int(np.ceil(distinct / WORDS_PER_RANGE))), least), "totals")
    ranges = totals.where("chunk IS NULL").select("top", "totals", "distinct").collect()
    n_types = sum(r["distinct"] for r in ranges)
    words = np.frombuffer(b"".join(r["top"] for r in ranges), np.uint64)
    counts = np.frombuffer(b"".join(r["totals"] for r in ranges), np.int64)
    order = np.lexsort([words, -counts])
    vocabulary = _Vocabulary(words[order])
    others, other_types = n_tokens - int(counts.sum()), n_types - len(words)
    model = LogBilinear(np.append(counts[order], others))
    first = chunks.orderBy(F.xxhash64("chunk")).limit(1)
    model = _trained(chunks, _trained(first, model, vocabulary), vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((model, vocabulary))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known_words = shared.value
        for batch in batches:
            for row in _rows(batch):
                held, lengths, tokens, known, before = _decoded(row, known_words)
                count = np.concatenate([np.frombuffer(part["totals"], np.int64) for part in row["answers"]])[tokens]
                base = np.log10((count + 0.5) / (n_tokens + 0.5 * (n_types + 1)))
                rare = known == len(known_words.words)
                within = np.log10((count + 0.5) / (others + 0.5 * (other_types + 1)))
                full = own.log10(before, known) + np.where(rare, within, 0.0)
                starts = np.cumsum(lengths) - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(held), pa.array(lengths.astype(np.int64)),
                     pa.array(np.add.reduceat((count > 0).astype(np.int64), starts)),
                     pa.array(np.full(len(held), n_tokens)), pa.array(np.add.reduceat(base, starts)),
                     pa.array(np.add.reduceat(full.astype(np.float64), starts))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    answers = totals.where("chunk IS NOT NULL").groupBy("chunk").agg(
        F.array_sort(F.collect_list(F.struct("range", "totals"))).alias("answers"))
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, n_chunks // CHUNKS_PER_TASK)
    chunks, answers = chunks.drop("counts", "learned").repartition(tasks, "chunk"), work.save(answers, "answers")
    return chunks.join(answers.repartition(tasks, "chunk"), "chunk").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(docs: DataFrame) -> DataFrame:
    """One row per document with its log-probabilities; a fifth of them, by a checksum of doc_id, is held out."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return score_texts(docs.select("doc_id", "text", held.alias("held_out")))
