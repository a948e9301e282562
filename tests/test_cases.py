"""Hand-computed cases on small rows built here (all names are made up for the test)."""

import pytest
from pyspark.sql import functions as F

from keelson.functions.features import (cabin_first_letter, deck_group, family_size_group)
from keelson.functions.names import family_key, honorific, last_name, pattern_title
from keelson.functions.titles import (merged_title_group, woman_boy_man_by_honorific,
                                      woman_boy_man_by_title)
from keelson.operators.encoders import LevelEncoder, QuantileBins, Standardise
from keelson.operators.imputers import GroupMedianImputer
from keelson.operators.quantiles import group_medians


def test_name_parsing(spark):
    df = spark.createDataFrame([("O'Dell-Ray, Mrs. Ann (Ann Lee)",), ("Vale, the Countess. of (Eve)",),
                                ("Solo",), ("Dunn,  Mr. Al",)], "name string")
    rows = df.select(last_name("name").alias("l"), honorific("name").alias("h"),
                     pattern_title("name").alias("t"), family_key("name").alias("f")).collect()
    assert rows[0] == ("O'Dell-Ray", "Mrs", "Mrs", "ODellRay")
    assert rows[1][1] == "the Countess" and rows[1][2] == "the"
    assert rows[2][0] == "Solo" and rows[2][1] is None and rows[2][2] is None
    assert rows[3][1] == " Mr" and rows[3][2] is None


def test_title_maps(spark):
    df = spark.createDataFrame([("Mme",), (None,), ("Master",)], "h string")
    rows = df.select(woman_boy_man_by_honorific("h"), woman_boy_man_by_title("h"),
                     merged_title_group("h")).collect()
    assert tuple(rows[0]) == ("man", "woman", "Miss/Mrs/Ms")
    assert tuple(rows[1]) == ("man", "woman", None)
    assert tuple(rows[2]) == ("boy", "boy", "Master")


def test_family_size_groups_and_decks(spark):
    df = spark.createDataFrame([(1, None), (4, "T"), (5, "C23 C25"), (9, "F2")], "s long, cabin string")
    rows = df.select(family_size_group("s"), cabin_first_letter("cabin").alias("l"),
                     deck_group(cabin_first_letter("cabin"))).collect()
    assert [r[0] for r in rows] == [1, 2, 3, 4]
    assert [r[1] for r in rows] == ["", "A", "C", "F"]
    assert [r[2] for r in rows] == ["M", "ABC", "ABC", "FG"]


def test_numeric_levels_sort_in_own_type(spark):
    fit = spark.createDataFrame([(10,), (2,), (None,)], "x long")
    app = spark.createDataFrame([(1, 2), (2, 10), (3, 7), (4, None)], "i long, x long")
    out = LevelEncoder("x").fit(fit).transform(app).orderBy("i").collect()
    assert [r["x_numeric"] for r in out] == [0, 1, -1, -1]


def test_level_cap_raises(spark):
    df = spark.createDataFrame([(str(i),) for i in range(21)], "x string")
    with pytest.raises(ValueError):
        LevelEncoder("x", threshold=20, output="categorical").fit(df)


def test_categorical_output_is_flagged(spark):
    df = spark.createDataFrame([("S",), ("C",), (None,)], "e string")
    out = LevelEncoder("e", output="categorical").fit(df).transform(df)
    assert out.schema["e_categorical"].metadata.get("categorical") is True
    assert sorted(r[0] for r in out.collect()) == ["-1", "0", "1"]


def test_quantile_bins_right_closed(spark):
    fit = spark.createDataFrame([(float(v),) for v in [10] * 5 + [20] * 5], "fare double")
    app = spark.createDataFrame([(1, 10.0), (2, 10.5), (3, 20.0), (4, 21.0), (5, None)], "i long, fare double")
    model = QuantileBins("fare", bin_count=10).fit(fit)
    assert model.state["cuts"] == [10.0, 20.0]
    out = model.transform(app).orderBy("i").collect()
    assert [r["fare_binned"] for r in out] == [0, 1, 1, 2, -1]


def test_standardise_modes(spark):
    df = spark.createDataFrame([(10.0,), (12.0,), (14.0,)], "x double")
    scaled = [r[0] for r in Standardise(["x"]).fit(df).transform(df).orderBy("x").collect()]
    assert scaled == [-1.0, 0.0, 1.0]
    shifted = [r[0] for r in Standardise(["x"], mode="shift").fit(df).transform(df).orderBy("x").collect()]
    assert shifted == pytest.approx([4.0, 6.0, 8.0])


def test_group_median_imputer(spark):
    fit = spark.createDataFrame([(1, 10.0), (1, 20.0), (1, None)], "g long, fare double")
    app = spark.createDataFrame([(1, None), (2, None)], "g long, fare double")
    out = GroupMedianImputer("fare", ["g"], output="m").fit(fit).transform(app).orderBy("g").collect()
    assert [r["fare"] for r in out] == [15.0, None]


def test_nan_is_missing(spark):
    from keelson.operators.imputers import fill_null
    df = spark.createDataFrame([(float("nan"), 3, None), (None, 4, "x")], "age double, n long, c string")
    out = fill_null(df, -1).collect()
    assert [r["age"] for r in out] == [-1.0, -1.0]
    assert [r["c"] for r in out] == [None, "x"]
    assert F is not None


def test_equal_frequency_edges_fall_on_values(spark):
    from keelson.plans.encoding import qcut_columns
    df = spark.createDataFrame([(i, float(i)) for i in range(14)], "id long, fare double")
    rows = qcut_columns(df, {"fare": 13}).orderBy("id").collect()
    assert [r["fare_bin"] for r in rows] == [0, *range(13)]


def test_quantiles_of_ties_nulls_and_empty_columns(spark):
    from keelson.operators.quantiles import interpolated_quantiles_many, nearest_rank_cuts_many
    df = spark.createDataFrame([(1.0, None), (1.0, None), (4.0, None), (None, None)], "a double, b double")
    assert interpolated_quantiles_many(df, ["a", "b"], [0, 0.5, 0.75, 1]) == {"a": [1.0, 1.0, 2.5, 4.0], "b": []}
    assert nearest_rank_cuts_many(df, ["a", "b"], [0.1, 2 / 3, 0.7]) == {"a": [1.0, 1.0, 4.0], "b": []}


def test_surname_before_the_last_comma_spans_lines(spark):
    from keelson.functions.names import pattern_surname
    df = spark.createDataFrame([("Vander\nPlanke, Mrs. Julius, Jr",), ("Solo",), (",x",)], "name string")
    assert [r[0] for r in df.select(pattern_surname("name")).collect()] == ["Vander\nPlanke, Mrs. Julius", None, ""]


def test_text_column_without_values_has_no_distinct_ones(spark):
    from keelson.operators.profile import describe_all
    df = spark.createDataFrame([(None, 1), (None, 2)], "t string, n long")
    assert {r["column_name"]: r["n_unique"] for r in describe_all(df).collect()} == {"t": 0, "n": None}


def test_medians_of_groups_of_any_size(spark):
    rows = [("big", None, float(i * i % 977)) for i in range(4001)] + [("big", 1, v) for v in (3.0, 1.0, None, float("nan"))]
    rows += [(None, 1, 5.0), (None, 1, 5.0), (None, 1, 6.0), ("none", 2, None), ("one", 2, -1.5)]
    df = spark.createDataFrame(rows, "name string, n int, x double").repartition(7)
    got = {(r["name"], r["n"]): tuple(r)[2:] for r in group_medians(df, ["name", "n"], "x", "mid").collect()}
    big = sorted(float(i * i % 977) for i in range(4001))[2000]
    assert got == {("big", None): (big, 4001, 4001), ("big", 1): (2.0, 2, 4), (None, 1): (5.0, 3, 3),
                   ("none", 2): (None, 0, 1), ("one", 2): (-1.5, 1, 1)}
    assert group_medians(df.limit(0), ["name"], "x").count() == 0
