"""Fill-in-the-middle training texts: documents cut in three, the middle moved to the end.

A document is cut into units, runs of letters and single other characters.  Two hashed places
between units part it into prefix, middle and suffix, and markers say which part follows:
prefix-suffix-middle (``psm``) or suffix-prefix-middle (``spm``).  Some documents stay plain, so
that a model also learns ordinary order.  All choices depend on the document's id and the seed
alone.  Whole batches are cut and put together as columns: units as lists, flattened with the row
they belong to, filtered by role, and joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = ("<P>", "<S>", "<M>")
FORMS = ["plain", "psm", "spm"]
PLAIN_AT, SPM_BELOW = 90, 20
_SLICE_BYTES = 1 << 20

# One unit in UTF-8: letters, another ASCII character, or a longer character.  No text holds the byte 0xFF.
_UNIT = r"([A-Za-z]+|[\x00-\x40\x5B-\x60\x7B-\x7F]|[\xC2-\xF4][\x80-\xBF]+)"
_CUT = b"\xff"


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive rows of about a megabyte; a longer text is a slice of its own."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + _SLICE_BYTES, side="right")))
        yield texts.slice(first, last - first)
        first = last


def cut_in_three(texts: pa.Array, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The number n of units of each text, and its prefix, middle and suffix.

    The prefix ends after the smaller of ``one % (n + 1)`` and ``other % (n + 1)`` units, the
    middle after the larger.
    """
    marked = pc.replace_substring_regex(texts.cast(pa.large_binary()), _UNIT, b"\\1" + _CUT)
    units = pc.split_pattern(marked, _CUT)
    counts = pc.list_value_length(units).to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = counts - 1
    begin, end = np.sort([one % (sizes + 1), other % (sizes + 1)], axis=0)
    flat, parents = pc.list_flatten(units), pc.list_parent_indices(units).to_numpy(zero_copy_only=False)
    ordinals = np.arange(len(flat)) - (np.cumsum(counts) - counts)[parents]
    role = (ordinals >= begin[parents]).astype(np.int8) + (ordinals >= end[parents])
    parts = []
    for wanted, lengths in enumerate([begin, end - begin, counts - end]):
        offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int64())
        lists = pa.LargeListArray.from_arrays(offsets, flat.filter(pa.array(role == wanted)))
        parts.append(pc.binary_join(lists, pa.scalar(b"", pa.large_binary())).cast(pa.large_string()))
    return sizes, parts


def _assembled(texts: pa.Array, forms: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """The columns that ``fill_in_middle`` appends, for one slice of rows."""
    sizes, parts = cut_in_three(texts, *(pc.cast(h, pa.int64()).to_numpy(zero_copy_only=False) for h in (one, other)))
    prefix, middle, suffix = parts
    p, s, m = (pa.scalar(mark, pa.large_string()) for mark in MARKS)
    joined = lambda *pieces: pc.binary_join_element_wise(*pieces, pa.scalar("", pa.large_string()))
    which = pc.index_in(forms, pa.array(FORMS))
    output = pc.choose(which, texts.cast(pa.large_string()), joined(p, prefix, s, suffix, m, middle), joined(s, suffix, p, prefix, m, middle))
    plain = pc.equal(which, 0)
    length = lambda part: pc.if_else(plain, None, pc.cast(pc.utf8_length(part), pa.int64()))
    return pa.StructArray.from_arrays([output.cast(pa.string()), pa.array(sizes), length(prefix), length(middle)],
                                      ["text", "units", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """Replace each text by its infill form and append ``form``, ``units``, ``prefix_chars`` and ``middle_chars``.

    Every row is kept.  A null text counts as empty; empty texts, texts that hold a marker, and
    about a tenth of the others stay plain, with null lengths.  Rows with the same id are cut at
    the same hashes, and rows without an id share one more.  Columns of the appended names are
    replaced.  Memory grows with the longest text, by some 50 bytes per character.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")
    marked = text == ""
    for mark in MARKS:
        marked = marked | F.contains(text, F.lit(mark))
    form = (F.when(marked | (draw(2) % 100 >= PLAIN_AT), "plain").when(draw(3) % 100 < SPM_BELOW, "spm").otherwise("psm"))

    @F.arrow_udf("struct<text:string,units:long,prefix_chars:long,middle_chars:long>")
    def assembled(texts: pa.Array, forms: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        done, at = [], 0
        for part in _slices(texts):
            done.append(_assembled(part, *(column.slice(at, len(part)) for column in (forms, one, other))))
            at += len(part)
        return pa.concat_arrays(done) if done else _assembled(texts, forms, one, other)

    made = f"_{text_col}_infill"
    return (docs.withColumn("form", form).withColumn(made, assembled(text, "form", draw(0), draw(1)))
            .withColumns({text_col: F.col(made)["text"], **{c: F.col(made)[c] for c in ("units", "prefix_chars", "middle_chars")}})
            .drop(made))


def restored_text(output: Column, form: Column) -> Column:
    """The text that an infill form was made of."""
    part = lambda k: F.get(F.split(output, "<[PSM]>", -1), k)
    return (F.when(form == "psm", F.concat(part(1), part(3), part(2)))
            .when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output))


def infill_report(docs: DataFrame) -> DataFrame:
    """One row per document: its units, form and lengths, and digests of the output and of the text rebuilt from it."""
    return fill_in_middle(docs.select("doc_id", "text")).select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2(restored_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
