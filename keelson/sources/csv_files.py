"""Reading folders of CSV files whose quoted fields may hold commas, quotes and line breaks.

Files are read line by line, in as many tasks as their size asks for, one huge file included.
A line break ends a record only where the number of quotes before it in the file is even.  That
parity is counted inside each block of a file and carried over from block to block by the blocks'
totals.  Lines that are whole records stay where they are; only the lines of broken records are
brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators.base import materialise
from keelson.sources.manifest import split_fields

_INTEGER = r"^[+-]?[0-9]{1,18}$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add running counts over the lines of each block, which a task reads in order.

    ``until`` counts the quotes up to a line's end.  ``opened_0`` and ``opened_1`` count the lines so far that
    begin a record and do not end it, if the block starts outside quotes and if it starts inside them.
    """
    block, totals = None, np.zeros(3, np.int64)
    for batch in batches:
        if not len(batch):
            continue
        files, starts = batch["file"].dictionary_encode(), batch["block"].to_numpy()
        codes, names = files.indices.to_numpy(), files.dictionary.to_pylist()
        firsts = np.flatnonzero(np.r_[True, (codes[1:] != codes[:-1]) | (starts[1:] != starts[:-1])])
        quotes = pc.count_substring(batch["value"], '"').to_numpy().astype(np.int64)
        counts, header = np.empty((3, len(batch)), np.int64), np.zeros(len(batch), bool)
        for first, end in zip(firsts, [*firsts[1:], len(batch)]):
            if block != (names[codes[first]], starts[first]):
                block, totals = (names[codes[first]], starts[first]), np.zeros(3, np.int64)
                header[first] = starts[first] == 0
            until = totals[0] + np.cumsum(quotes[first:end])
            odd, odd_before = until % 2 == 1, (until - quotes[first:end]) % 2 == 1
            counts[:, first:end] = until, totals[1] + np.cumsum(odd & ~odd_before), totals[2] + np.cumsum(odd_before & ~odd)
            totals = counts[:, end - 1].copy()
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, [quotes, *counts, header])],
                                         [*batch.schema.names, "quotes", "until", "opened_0", "opened_1", "header"])


def csv_records(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """One row per record of the files in a folder: ``record``, and whether it is its file's ``header``.

    Blank lines between records are left out, and so is a carriage return or a byte-order mark
    that belongs to the file and not to a field.
    """
    lines = (spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern).text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("line")))
    # Written once: a second read could cut the files into other blocks.
    lines = materialise(lines.mapInArrow(_count_quotes, "value string, file string, block long, line long, quotes long, "
                                                        "until long, opened_0 long, opened_1 long, header boolean"))
    # One row per block, a block being many megabytes.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda amount: F.coalesce(F.sum(amount).over(earlier), F.lit(0))
    opened = F.when(F.col("inside") == 0, F.col("opened_0")).otherwise(F.col("opened_1"))
    blocks = (lines.groupBy("file", "block").agg(*[F.max(c).alias(c) for c in ("until", "opened_0", "opened_1")])
              .withColumn("inside", before("until") % 2).withColumn("opened", opened)
              .select("file", "block", "inside", before("opened").alias("opened_before")))
    lines = lines.join(F.broadcast(blocks), ["file", "block"]).withColumns({
        "starts": (F.col("until") - F.col("quotes") + F.col("inside")) % 2 == 0,
        "ends": (F.col("until") + F.col("inside")) % 2 == 0,
        "number": opened + F.col("opened_before")})
    joined = (lines.where("NOT (starts AND ends)").groupBy("file", "number")
              .agg(F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("lines"), F.max("header").alias("header"))
              .select(F.array_join("lines.value", "\n").alias("record"), "header"))
    records = lines.where("starts AND ends").select(F.col("value").alias("record"), "header").unionByName(joined)
    return records.withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("record != '' OR header")


def _inferred_types(rows: DataFrame) -> list[str]:
    """bigint, double or string for each text column, the first that all its values fit."""
    fits = lambda c, pattern: F.coalesce(F.every(F.col(c).rlike(pattern)), F.lit(False))
    found = rows.agg(*[F.when(fits(c, _INTEGER), "bigint").when(fits(c, _DECIMAL), "double").otherwise("string") for c in rows.columns])
    return list(found.first())


def read_csv_folder(spark: SparkSession, path: str, schema: str | T.StructType | None = None, pattern: str = "*.csv") -> DataFrame:
    """The rows of all CSV files in a folder, each of which starts with the same header line.

    ``schema`` names and types the columns in the order of the header.  Without it the header's
    names are used, and types are inferred: whole numbers, decimals or text.  An empty field is
    null; white space inside a field is kept.  Missing fields at the end of a record are null,
    further ones are ignored, and a value that does not fit a given type becomes null.
    """
    records = materialise(csv_records(spark, path, pattern))
    heads = (records.where("header").select(F.regexp_replace("record", r"\A\x{FEFF}", "").alias("head")).distinct()
             .select(split_fields(F.col("head"))).limit(2).collect())
    if len(heads) != 1:
        raise ValueError(f"{path} holds no CSV file" if not heads else f"the files in {path} differ in their headers")
    names = [name or f"column_{i + 1}" for i, name in enumerate(heads[0][0])]
    fields = records.where("NOT header").select(split_fields(F.col("record")).alias("f"))
    texts = lambda names: fields.select(*[F.get("f", F.lit(i)).alias(name) for i, name in enumerate(names)])
    if schema is None:
        types = _inferred_types(texts([f"c{i}" for i in range(len(names))]))
    else:
        parsed = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        names, types = parsed.names, [f.dataType for f in parsed.fields]
    return fields.select(*[F.get("f", F.lit(i)).try_cast(kind).alias(name) for i, (name, kind) in enumerate(zip(names, types))])
