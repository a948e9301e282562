"""Finding benchmark items inside documents by SimHash windows and exact confirmation.

A document's words that matter are those in shingles of some item.  From each of these on, a
window of the length of an item gets a 64-bit SimHash of the item shingles in it, every shingle
voting by the root of its weight: a shingle that k items share weighs 1/k.  The angle between the
votes of an item and of a window then depends only on the share of the item's weight that the
window holds.  The items' fingerprints are indexed by their eight bytes.  Two fingerprints that
differ in at most r bits differ in at most r // 8 bits of some byte, so looking up each byte with
that many bits flipped finds every item within the radius, and the radius follows from the share
asked for.  A candidate counts if the window really holds that share.  Case is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import acos, ceil, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.text import shingle_hashes, text_chunks, token_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
ITEMS_PER_PASS = 20_000
_FILTER_BITS = 22
_WINDOWS_AT_ONCE = 4096


def radius_for(threshold: float) -> int:
    """The bits by which fingerprints of an item and of a window with that share of it differ, all but about one in 1,000."""
    share = acos(sqrt(threshold)) / pi
    return ceil(64 * share + 3 * sqrt(64 * share * (1 - share)))


def fingerprints(hashes: np.ndarray, weights: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The SimHash of the shingles from each one on, up to ``ends``."""
    votes = (2.0 * np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1) - 1) * np.sqrt(weights)[:, None]
    total = np.concatenate([np.zeros((1, 64)), np.cumsum(votes, axis=0)])
    # Equal sums may differ in their last digits, so a tie is anything near zero.
    return np.packbits(total[ends] - total[:len(ends)] > 1e-9, axis=1).view(np.uint64).ravel()


class HammingIndex:
    """Finds all of a set of fingerprints within a Hamming radius."""

    def __init__(self, prints: np.ndarray, radius: int):
        self.prints, self.radius = prints, radius
        flips = [b for k in range(radius // 8 + 1) for b in combinations(range(8), k)]
        self.masks = np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint8)
        blocks = prints.view(np.uint8).reshape(-1, 8)
        self.order = np.argsort(blocks, axis=0, kind="stable")
        self.starts = np.stack([np.searchsorted(np.sort(blocks[:, b]), np.arange(257)) for b in range(8)])

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, fingerprint, distance) of all pairs within the radius."""
        blocks = queries.view(np.uint8).reshape(-1, 8)
        found = []
        for b in range(8):
            keys = (blocks[:, b, None] ^ self.masks[None, :]).ravel().astype(np.int64)
            first, count = self.starts[b][keys], self.starts[b][keys + 1] - self.starts[b][keys]
            at = np.arange(count.sum()) + np.repeat(first - np.concatenate([[0], np.cumsum(count)[:-1]]), count)
            query = np.repeat(np.repeat(np.arange(len(queries)), len(self.masks)), count)
            found.append(query * len(self.prints) + self.order[at, b])
        pairs = np.unique(np.concatenate(found))
        query, item = pairs // len(self.prints), pairs % len(self.prints)
        distance = np.bitwise_count(queries[query] ^ self.prints[item]).astype(int)
        near = distance <= self.radius
        return query[near], item[near], distance[near]


class BenchmarkIndex:
    """The items of one pass: fingerprints, lengths and weighted shingles."""

    def __init__(self, ids: list, texts: list, threshold: float = THRESHOLD):
        self.ids, self.threshold = [], threshold
        lengths, sequences = [], []
        for first, end, data, offsets in text_chunks(pc.utf8_lower(pa.array(texts, pa.string()))):
            words, bounds = token_hashes(data, offsets)
            shingles, limits = shingle_hashes(words, bounds, SHINGLE_WORDS)
            for i in np.flatnonzero(np.diff(bounds)):
                sequences.append(shingles[limits[i]:limits[i + 1]])
                lengths.append(bounds[i + 1] - bounds[i])
                self.ids.append(ids[first + i])
        self.lengths = np.array(lengths, dtype=np.int64)
        own = [np.unique(sequence) for sequence in sequences]
        self.hashes = np.concatenate([*own, np.zeros(0, np.uint64)])
        self.owners = np.repeat(np.arange(len(own)), [len(o) for o in own]).astype(np.int64)
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.owners = self.hashes[order], self.owners[order]
        _, group, shared = np.unique(self.hashes, return_inverse=True, return_counts=True)
        self.weights = 1.0 / shared[group] if len(group) else np.zeros(0)
        self.totals = np.bincount(self.owners, self.weights, minlength=len(self.ids))
        self.sizes = sorted(set(np.minimum(self.lengths, SHINGLE_WORDS).tolist()))
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True
        prints = [fingerprints(s, self.weights[np.searchsorted(self.hashes, s)], np.array([len(s)])) for s in sequences]
        self.index = HammingIndex(np.concatenate([*prints, np.zeros(0, np.uint64)]), radius_for(threshold))

    def hits(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(word position, entry) of all shingles that the texts share with items."""
        places, entries = [], []
        for size in self.sizes:
            shingles, limits = shingle_hashes(words, bounds, size)
            at = np.flatnonzero(self.maybe[shingles >> np.uint64(64 - _FILTER_BITS)])
            low, high = (np.searchsorted(self.hashes, shingles[at], side) for side in ("left", "right"))
            text = np.searchsorted(limits, at, side="right") - 1
            place = at - limits[text] + bounds[text]
            count = high - low
            places.append(np.repeat(place, count))
            entries.append(np.arange(count.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count)
                           if len(count) else np.zeros(0, np.int64))
        return np.concatenate([*places, np.zeros(0, np.int64)]), np.concatenate([*entries, np.zeros(0, np.int64)])

    def matches(self, places: np.ndarray, entries: np.ndarray) -> dict[int, float]:
        """Items in one text, with the highest share of each item's shingles that a window holds.

        ``places``, ascending, are where the text has the shingles ``entries``.
        """
        best: dict[int, float] = {}
        items = self.owners[entries]
        sizes = np.minimum(self.lengths[items], SHINGLE_WORDS)
        by_item = np.argsort(items, kind="stable")
        present, starts = np.unique(items[by_item], return_index=True)
        own = {int(i): by_item[a:b] for i, a, b in zip(present, starts, np.append(starts[1:], len(items)))}
        own_places = {i: places[hits] for i, hits in own.items()}
        for length in np.unique(self.lengths[present]).tolist():
            size = min(length, SHINGLE_WORDS)
            same = np.flatnonzero(sizes == size)
            begins, first = np.unique(places[same], return_index=True)
            for at, prints in self._windows(begins, entries[same[first]], length - size):
                window, item, distance = self.index.near(prints)
                fits = (self.lengths[item] == length) & np.isin(item, present)
                for k in np.flatnonzero(fits)[np.lexsort((distance[fits], item[fits]))]:
                    i, begin = int(item[k]), begins[at[window[k]]]
                    if best.get(i, 0.0) >= 1.0:
                        continue
                    inside = own[i][slice(*np.searchsorted(own_places[i], [begin, begin + length - size + 1]))]
                    held = self.weights[np.unique(entries[inside])].sum() / self.totals[i]
                    if held >= self.threshold - 1e-12 and held > best.get(i, 0.0):
                        best[i] = float(held)
        return best

    def _windows(self, begins: np.ndarray, shingles: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(number, fingerprint) of the windows from each shingle on, a block at a time.

        Of windows that hold the same shingles only the first is given, so a passage that a text
        repeats is looked up once.
        """
        ends = np.searchsorted(begins, begins + reach, side="right")
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes[shingles], dtype=np.uint64)])
        first = np.sort(np.unique(total[ends] - total[:-1], return_index=True)[1])
        for at in range(0, len(begins), _WINDOWS_AT_ONCE):
            stop = min(at + _WINDOWS_AT_ONCE, len(begins))
            new = first[slice(*np.searchsorted(first, [at, stop]))]
            if len(new):
                part = shingles[at:ends[stop - 1]]
                yield new, fingerprints(self.hashes[part], self.weights[part], ends[at:stop] - at)[new - at]


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Append the benchmark items that each text contains.

    ``items`` (item_id, text) is taken in passes of ITEMS_PER_PASS items over all
    documents.  Added columns: item_ids (ascending), similarity (the highest; 0 if
    none).  Every row is kept; columns of these names are replaced.  Texts and items
    that are null or have no words match nothing.  An item of fewer than five words is
    one shingle.  Items of equal id are told apart by text, and named once.
    """
    added = ["item_ids", "similarity"]
    plain = docs.drop(*[c for c in added if c in docs.columns])
    out = plain.withColumns({"item_ids": F.array().cast("array<bigint>"), "similarity": F.lit(0.0)})
    context = docs.sparkSession.sparkContext
    for ids, texts in _passes(items.select("item_id", "text").where("text IS NOT NULL").distinct()):
        shared = context.broadcast(BenchmarkIndex(ids, texts, threshold))

        @F.pandas_udf("ids array<bigint>, similarity double")
        def search(column):
            import pandas as pd
            found = list(_search(pa.array(column, pa.string(), from_pandas=True), shared.value))
            return pd.DataFrame({"ids": [list(f) for f, _ in found], "similarity": [s for _, s in found]})

        out = (out.withColumn("_found", search("text"))
               .withColumn("item_ids", F.array_sort(F.array_union("item_ids", "_found.ids")))
               .withColumn("similarity", F.greatest("similarity", "_found.similarity")).drop("_found"))
    return out


def _passes(items: DataFrame) -> Iterator[tuple[list, list]]:
    ids, texts = [], []
    for row in items.toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        if len(ids) == ITEMS_PER_PASS:
            yield ids, texts
            ids, texts = [], []
    if ids:
        yield ids, texts


def _search(texts: pa.Array, index: BenchmarkIndex) -> Iterator[tuple[set, float]]:
    for _, _, data, offsets in text_chunks(pc.utf8_lower(texts)):
        words, bounds = token_hashes(data, offsets)
        places, entries = index.hits(words, bounds)
        order = np.argsort(places, kind="stable")
        places, entries = places[order], entries[order]
        cut = np.searchsorted(places, bounds)
        for i in range(len(bounds) - 1):
            if cut[i] == cut[i + 1]:
                yield set(), 0.0
                continue
            found = index.matches(places[cut[i]:cut[i + 1]], entries[cut[i]:cut[i + 1]])
            yield {index.ids[j] for j in found if index.ids[j] is not None}, max(found.values(), default=0.0)


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: whether it holds benchmark items, which, and how closely."""
    return contaminated(docs.select("doc_id", "text"), items).select(
        "doc_id", (F.col("similarity") > 0).alias("contaminated"), F.size("item_ids").cast("long").alias("n_items"),
        "item_ids", "similarity")
