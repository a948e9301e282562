"""CSV line parsing on made-up lines, including malformed ones."""

from pyspark.sql import functions as F

from keelson.sources.manifest import parse_lines

# Made-up manifest lines for the test; the people do not exist.
LINES = [
    ("f/1_train.csv", 1, "﻿PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"),
    ("f/1_train.csv", 2, '7,1,3,"Moss, Mrs. Ida ""Id""",female,22,1,0,A/5 1,7.25,,S\r'),
    ("f/1_train.csv", 3, '8,0,1,"Lark, Mr. Bo",male,unknown,0,0,X1,50,C1,S'),
    ("f/1_train.csv", 4, '9,0,1,"Lark, Mr. Bo",male,30,0,0,X1,50,C1'),
    ("f/1_train.csv", 5, ""),
    ("f/1_train.csv", 6, "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"),
    ("f/1_train.csv", 7, 'x9,0,1,"Lark, Mr. Bo",male,30,0,0,X1,50,C1,S'),
    ("f/2_test.csv", 1, "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"),
    ("f/2_test.csv", 2, ',2,"Hale, Miss. Jo",female,,0,0,T 2,,,Q  '),
    ("f/2_test.csv", 3, '11,2,"Hale, Miss. Jo",female,4.5,0,0,T 2,1.5,,Q,extra'),
]


def test_parse_statuses_and_values(spark):
    df = spark.createDataFrame(LINES, "source_file string, line_no long, line string")
    rows = {(r["source_file"], r["line_no"]): r for r in parse_lines(df).collect()}
    assert rows[("f/1_train.csv", 1)]["status"] == "skipped"
    good = rows[("f/1_train.csv", 2)]
    assert good["status"] == "valid"
    assert good["name"] == 'Moss, Mrs. Ida "Id"' and good["fare"] == 7.25 and good["cabin"] is None
    assert good["embarked"] == "S"
    assert rows[("f/1_train.csv", 3)]["status"] == "rejected"
    assert rows[("f/1_train.csv", 4)]["reason"] == "wrong field count"
    assert rows[("f/1_train.csv", 5)]["status"] == "skipped"
    assert rows[("f/1_train.csv", 6)]["status"] == "skipped"
    assert rows[("f/1_train.csv", 7)]["status"] == "rejected"
    test_row = rows[("f/2_test.csv", 2)]
    assert test_row["status"] == "valid" and test_row["passenger_id"] is None
    assert test_row["survived"] is None and test_row["pclass"] == 2 and test_row["embarked"] == "Q"
    assert rows[("f/2_test.csv", 3)]["status"] == "rejected"


def test_long_quoted_fields_and_many_quotes(spark):
    # Made-up lines: a name of a million characters, doubled quotes, and quotes that do not close.
    rest = ",male,22,1,0,A/5,7.25,,S"
    lines = [("x_test.csv", 1, '1,3,"' + "a," * 500_000 + '"' + rest),
             ("x_test.csv", 2, '2,3,"' + '""' * 5_000 + '"' + rest),
             ("x_test.csv", 3, '3,3,' + '"' * 9_999 + rest)]
    out = parse_lines(spark.createDataFrame(lines, "source_file string, line_no long, line string")).orderBy("line_no")
    rows = out.select("status", "reason", F.length("name")).collect()
    assert [tuple(r) for r in rows] == [("valid", None, 1_000_000), ("valid", None, 5_000),
                                        ("rejected", "broken quoting", None)]
