"""Fixity of WARC replicas: Merkle trees over records and ordered ranges of offsets.

A leaf is the digest of one record.  A node is the digest of the nodes in one range of
its file's offsets, in order; ranges grow sixteenfold from level to level up to the whole
file.  Two replicas are compared from the roots down, and only ranges that differ are
opened, so an intact file costs one comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.storage import Workspace

FIRST_RANGE = 1 << 16
LEVELS = 5


def warc_response(record_id: Column, url: Column, date: Column, payload: Column) -> Column:
    """The bytes of one WARC/1.1 resource record; a null payload is empty."""
    body = F.coalesce(payload, F.lit("")).cast("binary")
    header = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:record:"), record_id,
                      F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")), F.lit("\r\nWARC-Date: "), date,
                      F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
                      F.lit("\r\n\r\n"))
    return F.concat(header.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def leaves(records: DataFrame) -> DataFrame:
    """file, record_id, offset, length and digest of ``records`` (file, position, record_id, record).

    Records lie in their file in the order of position; those of equal position are ordered
    by digest.  A null record has no bytes.
    """
    hashed = records.select("file", "position", "record_id",
                            F.coalesce(F.octet_length("record"), F.lit(0)).cast("long").alias("length"),
                            F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("digest"))
    before = (Window.partitionBy("file").orderBy("position", "digest", "record_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    return hashed.select("file", "record_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
                         "length", "digest")


def _ranges(below: DataFrame, span: int | None) -> DataFrame:
    """Nodes over ranges of ``span`` bytes; None is the whole file."""
    begin = F.lit(0).cast("long") if span is None else F.floor(F.col("offset") / span) * span
    parts = F.array_sort(F.collect_list(F.struct("offset", "digest")))
    return (below.groupBy("file", begin.alias("begin")).agg(parts.alias("parts"))
            .select("file", F.col("begin").alias("offset"), F.sha2(F.array_join(F.transform(
                "parts", lambda p: F.concat_ws(":", p["offset"], p["digest"])), ","), 256).alias("digest")))


def _differing(a: DataFrame, b: DataFrame) -> DataFrame:
    """Ranges of two levels' nodes that are not the same in both."""
    other = b.select(F.col("file").alias("f"), F.col("offset").alias("o"), F.col("digest").alias("d"))
    return (a.join(other, F.col("file").eqNullSafe(F.col("f")) & (F.col("offset") == F.col("o")), "full")
            .where(~F.col("digest").eqNullSafe(F.col("d")))
            .select(F.coalesce("file", "f").alias("file"), F.coalesce("offset", "o").alias("offset")))


def compare_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that are not the same in two replicas of a set of WARC files.

    Both inputs are as in ``leaves``.  Columns: file, offset, record_id, length, status
    (changed, missing in the second, added in the second) and the digests.  A record whose
    bytes are intact but that an earlier change has moved is missing at its old offset and
    added, or part of a change, at its new one.  Identical replicas give no rows.
    """
    work = Workspace(first.sparkSession, "fixity")
    trees = []
    for name, records in (("first", first), ("second", second)):
        levels = [work.save(leaves(records), f"{name}-0")]
        for level in range(1, LEVELS + 1):
            span = None if level == LEVELS else FIRST_RANGE * 16 ** (level - 1)
            levels.append(work.save(_ranges(levels[-1], span), f"{name}-{level}"))
        trees.append(levels)
    opened = work.save(_differing(trees[0][LEVELS], trees[1][LEVELS]), "open-roots")
    for level in range(LEVELS - 1, -1, -1):
        span = None if level == LEVELS - 1 else FIRST_RANGE * 16 ** level
        parent = F.lit(0).cast("long") if span is None else F.floor(F.col("offset") / span) * span
        wanted = opened.select(F.col("file").alias("f"), F.col("offset").alias("o"))
        inside = [tree[level].join(wanted, F.col("file").eqNullSafe(F.col("f")) & (parent == F.col("o")), "left_semi")
                  for tree in trees]
        if level:
            opened = work.save(_differing(*inside), f"open-{level}")
    a, b = inside
    b = b.select(*[F.col(c).alias(f"{c}_2") for c in b.columns])
    same_place = F.col("file").eqNullSafe(F.col("file_2")) & (F.col("offset") == F.col("offset_2"))
    status = F.when(F.col("digest_2").isNull(), "missing").when(F.col("digest").isNull(), "added").otherwise("changed")
    return (a.join(b, same_place, "full").where(~F.col("digest").eqNullSafe(F.col("digest_2")))
            .select(*[F.coalesce(c, f"{c}_2").alias(c) for c in ("file", "offset", "record_id", "length")],
                    status.alias("status"), F.col("digest").alias("digest_first"),
                    F.col("digest_2").alias("digest_second")))
