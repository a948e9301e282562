"""The CSV folder reader against Python's own reader, with blocks of a few bytes."""

import csv
import random

import pyarrow as pa
import pytest

from keelson.sources.csv_files import _count_quotes, read_csv_folder


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300b")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_records_match_a_serial_reader(spark, tmp_path, small_blocks):
    draw = random.Random(3)
    text = lambda: "".join(draw.choice(['a', 'é', ' ', ',', '"', "\n", "\r\n", "\n\n", "b" * 9]) for _ in range(draw.randrange(12)))
    want = []
    for name, end, rows in [("one", "\n", 400), ("two", "\r\n", 60), ("three", "\n", 0), ("four", "\n", 1)]:
        made = [[str(i), f"{draw.random():.3f}" if i % 5 else "", text(), text()] for i in range(rows)]
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8-sig" if name == "two" else "utf-8") as file:
            writer = csv.writer(file, lineterminator=end)
            writer.writerows([["id", "share", "a text", "more"], *made])
        with open(tmp_path / f"{name}.csv", newline="", encoding="utf-8-sig") as file:
            want += [(int(r[0]), float(r[1]) if r[1] else None, r[2] or None, r[3] or None) for r in list(csv.reader(file))[1:]]
    (tmp_path / "notes.txt").write_text("not a table")
    out = read_csv_folder(spark, str(tmp_path))
    assert out.dtypes == [("id", "bigint"), ("share", "double"), ("a text", "string"), ("more", "string")]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(want, key=repr)


def test_given_types_and_uneven_records(spark, tmp_path):
    (tmp_path / "x.csv").write_text('n,t\n1,a,more\n\n2\nword,"b\n"\n')
    out = read_csv_folder(spark, str(tmp_path), "number int, text string")
    assert sorted(map(tuple, out.collect()), key=str) == [(1, "a"), (2, None), (None, "b\n")]


def test_folders_that_are_no_table(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n1,2\n")
    with pytest.raises(ValueError, match="differ"):
        read_csv_folder(spark, str(tmp_path))


def test_quotes_are_counted_while_lines_stream_by():
    """One small batch after the other, whatever the block's size; a new block starts from nothing."""
    made = [("a", 0, 'x,"'), ("a", 0, '"'), ("a", 0, 'y,"'), ("a", 9, '",1'), ("a", 9, "2"), ("b", 0, 'z,"'), ("b", 0, 'z"')]
    lines = pa.table({"value": [v for *_, v in made], "file": [f for f, *_ in made], "block": [b for _, b, _ in made]})
    for size in (1, 2, 7):
        out = pa.Table.from_batches(list(_count_quotes(iter(lines.to_batches(max_chunksize=size)))))
        assert out["until"].to_pylist() == [1, 2, 3, 1, 1, 1, 2]
        assert out["opened_0"].to_pylist() == [1, 1, 2, 1, 1, 1, 1]
        assert out["opened_1"].to_pylist() == [0, 1, 1, 0, 0, 0, 1]
        assert out["header"].to_pylist() == [True, False, False, False, False, True, False]
