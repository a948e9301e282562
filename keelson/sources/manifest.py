"""Parsing uploaded passenger CSV files delivered as one row per raw line.

Each line is parsed on its own with built-in string functions, so files
of any size are parsed in parallel.  A file's kind comes from its name:
``*_train.csv`` files have 12 fields (with ``Survived``), ``*_test.csv``
files 11.  Lines that are empty or repeat the header are skipped; lines with
a wrong field count, broken quoting or non-numeric numbers are rejected
into a quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header lines of the two file kinds.
TRAIN_HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
TEST_HEADER = "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"

TRAIN_FIELDS = TRAIN_HEADER.split(",")
TEST_FIELDS = TEST_HEADER.split(",")

INTEGER_FIELDS = ["PassengerId", "Survived", "Pclass", "SibSp", "Parch"]
DECIMAL_FIELDS = ["Age", "Fare"]

OUTPUT_COLUMNS = ["source_file", "line_no", "passenger_id", "survived", "pclass", "name", "sex", "age",
                  "sibsp", "parch", "ticket", "fare", "cabin", "embarked"]
SNAKE = {"PassengerId": "passenger_id", "Survived": "survived", "Pclass": "pclass", "Name": "name",
         "Sex": "sex", "Age": "age", "SibSp": "sibsp", "Parch": "parch", "Ticket": "ticket",
         "Fare": "fare", "Cabin": "cabin", "Embarked": "embarked"}

# Possessive patterns never go back over what they have matched, so a line is read once,
# however long its fields are.  A comma is put before the line: each field starts with one.
_FIELD = r',(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_LINE = rf"^(?:{_FIELD})*+$"
_NEXT = rf"\G{_FIELD}"
_INT = r"^[+-]?[0-9]+$"
_DEC = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _unquote(f: Column) -> Column:
    inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    v = F.when(f.startswith('"') & f.endswith('"') & (F.length(f) >= 2), inner).otherwise(f)
    return F.nullif(v, F.lit(""))


def split_fields(record: Column) -> Column:
    """The fields of a CSV record, unquoted; empty ones are null."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_NEXT), F.lit(0))
    return F.transform(fields, lambda f: _unquote(F.substring(f, F.lit(2), F.length(f))))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed rows with ``status`` ('valid', 'skipped' or 'rejected') and ``reason``."""
    clean = F.regexp_replace(F.regexp_replace(F.col("line"), r"^\x{FEFF}", ""), "[\r ]+$", "")
    is_train = F.col("source_file").endswith("_train.csv")
    is_test = F.col("source_file").endswith("_test.csv")
    header = F.when(is_train, F.lit(TRAIN_HEADER)).when(is_test, F.lit(TEST_HEADER))
    x = lines.select("source_file", "line_no", clean.alias("__line"),
                     F.when(is_train, 12).when(is_test, 11).alias("__want"), header.alias("__header"))
    x = x.withColumn("__f", split_fields(F.col("__line")))

    def field(name: str) -> Column:
        tr = F.get(F.col("__f"), TRAIN_FIELDS.index(name))
        if name not in TEST_FIELDS:
            return F.when(F.col("__want") == 12, tr)
        te = F.get(F.col("__f"), TEST_FIELDS.index(name))
        return F.when(F.col("__want") == 12, tr).otherwise(te)

    vals = {n: field(n) for n in TRAIN_FIELDS}
    bad = [(F.col("__want").isNull(), "unknown file kind"),
           (~F.concat(F.lit(","), "__line").rlike(_LINE), "broken quoting"),
           (F.size("__f") != F.col("__want"), "wrong field count")]
    for n in INTEGER_FIELDS:
        v = vals[n]
        bad.append((v.isNotNull() & (~v.rlike(_INT) | v.try_cast("bigint").isNull()), f"{n} is not an integer"))
    for n in DECIMAL_FIELDS:
        v = vals[n]
        bad.append((v.isNotNull() & ~v.rlike(_DEC), f"{n} is not a number"))
    reason = None
    for cond, text in bad:
        reason = F.when(cond, F.lit(text)) if reason is None else reason.when(cond, F.lit(text))
    skipped = (F.col("__line") == "") | (F.col("__line") == F.col("__header"))
    x = x.withColumn("reason", F.when(skipped, F.lit(None)).otherwise(reason))
    x = x.withColumn("status", F.when(skipped, "skipped").when(F.col("reason").isNotNull(), "rejected")
                     .otherwise("valid"))
    ok = F.col("status") == "valid"
    typed = {}
    for n in TRAIN_FIELDS:
        v = vals[n]
        if n in INTEGER_FIELDS:
            v = v.try_cast("bigint")
        elif n in DECIMAL_FIELDS:
            v = v.try_cast("double")
        typed[SNAKE[n]] = F.when(ok, v)
    return x.select("source_file", "line_no", *[typed[c].alias(c) for c in OUTPUT_COLUMNS[2:]],
                    "status", "reason", F.col("__line").alias("line"))


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "valid").select(*OUTPUT_COLUMNS)


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "rejected").select("source_file", "line_no", "reason", "line")


def file_counts(parsed: DataFrame) -> DataFrame:
    """Read, skipped, valid and rejected line counts per file."""
    return (parsed.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("n_read"),
                 F.count(F.when(F.col("status") == "skipped", 1)).alias("n_skipped"),
                 F.count(F.when(F.col("status") == "valid", 1)).alias("n_valid"),
                 F.count(F.when(F.col("status") == "rejected", 1)).alias("n_rejected")))


def load_manifest(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parses lines once, writes typed rows, the quarantine and per-file counts.

    Returns the typed rows as written.
    """
    from keelson.operators.base import materialise
    parsed = materialise(parse_lines(lines))
    valid_rows(parsed).write.parquet(f"{out_dir}/rows")
    quarantine_rows(parsed).write.parquet(f"{out_dir}/quarantine")
    file_counts(parsed).write.parquet(f"{out_dir}/file_counts")
    return lines.sparkSession.read.parquet(f"{out_dir}/rows")
