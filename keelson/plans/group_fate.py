"""Rule models and their evaluation: the group-fate rule, the sex/age/title
rule and the baselines, scored on training rows and answer-labelled test rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keelson.functions.features import is_woman_or_boy
from keelson.functions.names import honorific, pattern_surname
from keelson.functions.random import hash_uniform
from keelson.operators.groups import (NO_GROUP, SurnameGroups, fit_group_rates,
                                      group_fate_prediction, group_fate_scores,
                                      with_title_class)
from keelson.operators.joins import lookup_join
from keelson.operators.labels import accuracy_counts, attach_answers
from keelson.plans import sql as Q
from keelson.sources.tables import nan_to_null, one_per_key, passengers, read_table


def answer_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test passengers with every matching published outcome (name and age)."""
    test = passengers(spark, data_dir, "test")
    answers = read_table(spark, data_dir, "answer_sheet")
    return attach_answers(test.select("passenger_id", "name", "age"), answers)


def _both(spark, data_dir):
    train = passengers(spark, data_dir, "train")
    test = passengers(spark, data_dir, "test")
    return train, test


def cohort_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surname groups of women and boys fitted on training rows, for all passengers."""
    train, test = _both(spark, data_dir)
    model = SurnameGroups(repair=False).fit(train)
    rows = train.drop("survived").unionByName(test)
    return model.transform(rows).select("passenger_id", "title_class", "surname_group")


def repair_groups_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surname groups with ungrouped women and boys repaired by ticket, one hop."""
    train, test = _both(spark, data_dir)
    model = SurnameGroups(repair=True).fit(train)
    rows = train.drop("survived").unionByName(test)
    return model.transform(rows).select("passenger_id", "title_class", "surname_group")


def group_fate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group-fate predictions for every training and test passenger."""
    train, test = _both(spark, data_dir)
    rows = train.drop("survived").unionByName(test)
    out = group_fate_scores(train, rows, repair=True)
    return out.select("passenger_id", "title_class", "surname_group", "group_rate", "prediction")


def _labelled_predictions(spark, data_dir):
    """Answer-labelled test rows with the group-fate and by-sex predictions."""
    train = passengers(spark, data_dir, "train")
    labelled = answer_label_join(spark, data_dir)
    test = passengers(spark, data_dir, "test").select("passenger_id", "sex", "ticket")
    scored = group_fate_scores(train, labelled.join(test, "passenger_id"), repair=True)
    return (scored.withColumnRenamed("prediction", "group_fate")
            .withColumn("by_sex", (F.col("sex") == "female").cast("bigint")))


def group_fate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the group-fate rule and the by-sex baseline on answer-labelled test rows."""
    longf = (_labelled_predictions(spark, data_dir).select("survived", "group_fate", "by_sex")
             .unpivot(["survived"], ["group_fate", "by_sex"], "model", "prediction"))
    return accuracy_counts(longf, "prediction", by=["model"]) \
        .select("model", "n_rows", "n_correct", "accuracy")


def group_fate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the group-fate rule departs from the by-sex prediction, and which of the two is right.

    Training passengers are rated by the others of their surname group.  They are first
    counted per (group, title class, sex, label) cell, so that a group of any size is a
    few rows in the window that adds up its labels.
    """
    keys = ["title_class", "by_sex", "group_fate", "survived"]
    train = passengers(spark, data_dir, "train")
    cells = (SurnameGroups(repair=False).fit(train).transform(train)
             .withColumn("by_sex", (F.col("sex") == "female").cast("bigint"))
             .groupBy("surname_group", "title_class", "by_sex", "survived").agg(F.count(F.lit(1)).alias("n")))
    group = Window.partitionBy("surname_group")
    label, labelled = F.coalesce("survived", F.lit(0)), F.col("survived").isNotNull().cast("bigint")
    rate = F.try_divide((F.sum(F.col("n") * label).over(group) - label).cast("double"),
                        F.sum(F.col("n") * labelled).over(group) - labelled)
    fitted = cells.withColumn("group_rate", rate).withColumn("group_fate", group_fate_prediction())
    tested = _labelled_predictions(spark, data_dir).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    both = (fitted.select(F.lit("train").alias("split"), *keys, "n")
            .unionByName(tested.select(F.lit("test").alias("split"), *keys, "n")))
    right = lambda prediction: F.sum(F.when(F.col(prediction) == F.col("survived"), F.col("n")).otherwise(0))
    return (both.groupBy("split", "title_class", "by_sex", "group_fate")
            .agg(F.sum("n").alias("n_rows"), right("group_fate").alias("n_correct"),
                 right("by_sex").alias("n_by_sex_correct")))


def leaderboard_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the simple models would stand among the leaderboard's teams, each team at its best score."""
    simple = accuracy_by_split(spark, data_dir).where("split = 'test'").select(
        F.when(F.col("model") == "rule", "rule_predict").otherwise(F.col("model")).alias("model"), "accuracy")
    fate = group_fate_holdout(spark, data_dir).where("model = 'group_fate'").select("model", "accuracy")
    # Five rows, one per model.
    accuracies = {r["model"]: r["accuracy"] for r in simple.union(fate).collect()}
    score = nan_to_null(F.col("score").cast("double"))
    best = (one_per_key(read_table(spark, data_dir, "leaderboard"), "submission_id")
            .withColumn("score", score).where("score IS NOT NULL")
            .groupBy(F.lower(F.trim("team"))).agg(F.max("score").alias("score")))
    models = F.array(*[F.struct(F.lit(m).alias("model"), F.lit(a).cast("double").alias("accuracy"),
                                F.count(F.lit(1)).alias("n_teams"), F.count_if(F.col("score") > a).alias("n_better"),
                                F.count_if(F.col("score") < a).alias("n_worse")) for m, a in accuracies.items()])
    return (best.agg(models.alias("models")).select(F.inline("models"))
            .withColumn("beaten_percent", F.try_divide(100.0 * F.col("n_worse"), F.col("n_teams"))))


def rule_prediction(df: DataFrame) -> DataFrame:
    """1 for a female aged at most 18, else 1 for a 'Master', else 0."""
    young_woman = (F.col("sex") == "female") & F.coalesce(F.col("age") <= 18, F.lit(False))
    master = F.coalesce(honorific("name") == "Master", F.lit(False))
    return df.withColumn("prediction", F.when(young_woman | master, 1).otherwise(0).cast("bigint"))


def rule_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _both(spark, data_dir)
    rows = train.drop("survived").unionByName(test)
    return rule_prediction(rows).select("passenger_id", "prediction")


def baseline_columns(df: DataFrame) -> DataFrame:
    """All-zero, by-sex and female-or-master baseline predictions."""
    return df.withColumns({
        "all_zero": F.lit(0).cast("bigint"),
        "by_sex": (F.col("sex") == "female").cast("bigint"),
        "sex_or_master": is_woman_or_boy("sex", honorific("name")),
    })


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _both(spark, data_dir)
    rows = train.drop("survived").unionByName(test)
    return baseline_columns(rows).select("passenger_id", "all_zero", "by_sex", "sex_or_master")


def accuracy_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the rule and the baselines on training rows and labelled test rows."""
    train, test = _both(spark, data_dir)
    answers = read_table(spark, data_dir, "answer_sheet")
    test_rows = attach_answers(test, answers)
    rows = (train.withColumn("split", F.lit("train"))
            .unionByName(test_rows.withColumn("split", F.lit("test"))))
    scored = baseline_columns(rule_prediction(rows).withColumnRenamed("prediction", "rule"))
    models = ["rule", "all_zero", "by_sex", "sex_or_master"]
    longf = scored.select("split", "survived", *models) \
        .unpivot(["split", "survived"], models, "model", "prediction")
    return accuracy_counts(longf, "prediction", by=["model", "split"]) \
        .select("model", "split", "n_rows", "n_correct", "accuracy")


def group_fate_repeated_cv(spark: SparkSession, data_dir: str, trials: int = 25,
                           folds: int = 10) -> DataFrame:
    """Repeated k-fold accuracy of the group-fate rule, every row scored once per trial.

    Rows are never joined to their rates one by one: they are first counted
    per (trial, group, fold, title class, label) cell, and the out-of-fold
    rate of a cell is its group's trial total minus its own fold's total.
    A (trial, group) holds at most folds x 3 x 2 cells, so the windows over
    the cell table are small whatever the size of the group.
    """
    train = passengers(spark, data_dir, "train")
    grouped = SurnameGroups(repair=False).fit(train).transform(train)
    t = F.explode(F.sequence(F.lit(1), F.lit(trials))).alias("trial")
    cells = (grouped.select("passenger_id", "surname_group", "title_class", "survived", t)
             .withColumn("fold", F.floor(hash_uniform(F.col("trial"), "passenger_id") * folds))
             .groupBy("trial", "surname_group", "fold", "title_class", "survived")
             .agg(F.count(F.lit(1)).alias("n")))
    grp = Window.partitionBy("trial", "surname_group")
    fold = Window.partitionBy("trial", "surname_group", "fold")
    pos = F.col("n") * F.col("survived")
    rate = F.try_divide((F.sum(pos).over(grp) - F.sum(pos).over(fold)).cast("double"),
                        F.sum("n").over(grp) - F.sum("n").over(fold))
    scored = cells.withColumn("group_rate", rate).withColumn("prediction", group_fate_prediction())
    per_trial = (scored.groupBy("trial")
                 .agg(F.sum("n").alias("n_rows"),
                      F.sum(F.when(F.col("prediction") == F.col("survived"), F.col("n"))
                            .otherwise(0)).alias("n_correct"))
                 .withColumn("accuracy", F.col("n_correct") / F.col("n_rows")))
    # One row per trial: a bounded result, summarised on the driver.
    rows = [(int(r["trial"]), int(r["n_rows"]), int(r["n_correct"]), float(r["accuracy"]))
            for r in per_trial.collect()]
    if rows:
        rows.append((0, sum(r[1] for r in rows), sum(r[2] for r in rows),
                     sum(r[3] for r in rows) / len(rows)))
    return spark.createDataFrame(rows, "trial bigint, n_rows bigint, n_correct bigint, accuracy double")


def surname_mean_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training passenger's surname-group survival mean and group size."""
    train = passengers(spark, data_dir, "train").withColumn("surname", pattern_surname("name"))
    stats = (train.where(F.col("surname").isNotNull()).groupBy("surname")
             .agg(F.avg(F.col("survived").cast("double")).alias("surname_survival"),
                  F.count(F.lit(1)).alias("group_size")))
    out = lookup_join(train.select("passenger_id", "surname"), stats, "surname", count_col="group_size")
    return out.select("passenger_id", "surname", "surname_survival", "group_size")


# ---------------------------------------------------------------- statements of the results

_GROUPS_CTE = f"""
v AS (SELECT passenger_id, origin, ticket, sex, name, age, survived, {Q.title_class_2()} AS tc,
             CASE WHEN {Q.title_class_2()} = 'man' THEN 'noGroup' ELSE {Q.pattern_surname()} END AS val
      FROM {Q.BOTH}),
freq AS (SELECT val, count(*) AS n FROM v WHERE origin = 'train' AND val IS NOT NULL GROUP BY val),
g AS (SELECT v.*, CASE WHEN freq.n > 1 THEN v.val ELSE 'noGroup' END AS sg FROM v LEFT JOIN freq ON v.val = freq.val),
fg AS (SELECT ticket, arg_min(sg, passenger_id) AS first_group FROM g WHERE origin = 'train' GROUP BY ticket),
rep AS (SELECT g.*, CASE WHEN g.tc <> 'man' AND g.sg = 'noGroup' THEN coalesce(fg.first_group, 'noGroup')
                         ELSE g.sg END AS surname_group
        FROM g LEFT JOIN fg ON g.ticket = fg.ticket),
rates AS (SELECT surname_group, avg(survived) AS group_rate FROM rep WHERE origin = 'train' GROUP BY 1),
pred AS (SELECT rep.*, rates.group_rate,
           CAST(CASE WHEN tc = 'woman' AND rates.group_rate = 0 THEN 0
                     WHEN tc = 'boy' AND rates.group_rate = 1 THEN 1
                     WHEN tc = 'woman' THEN 1 ELSE 0 END AS BIGINT) AS prediction
         FROM rep LEFT JOIN rates ON rep.surname_group = rates.surname_group)"""

COHORT_GROUPS_SQL = f"WITH {_GROUPS_CTE} SELECT passenger_id, tc AS title_class, sg AS surname_group FROM g"

REPAIR_GROUPS_BY_TICKET_SQL = (f"WITH {_GROUPS_CTE} SELECT passenger_id, tc AS title_class, surname_group "
                               f"FROM rep")

GROUP_FATE_PREDICTIONS_SQL = (f"WITH {_GROUPS_CTE} SELECT passenger_id, tc AS title_class, surname_group, "
                              f"group_rate, prediction FROM pred")

_ANSWERS = ("(SELECT name AS a_name, CASE WHEN isnan(age) THEN NULL ELSE age END AS a_age, "
            "survived AS a_survived FROM answer_sheet)")

ANSWER_LABEL_JOIN_SQL = f"""
SELECT t.passenger_id, t.name, t.age, a.a_survived AS survived
FROM {Q.TEST} t LEFT JOIN {_ANSWERS} a ON t.name = a.a_name AND t.age IS NOT DISTINCT FROM a.a_age
"""

GROUP_FATE_HOLDOUT_SQL = f"""
WITH {_GROUPS_CTE},
lab AS (SELECT p.prediction, CAST(p.sex = 'female' AS BIGINT) AS by_sex, a.a_survived AS y
        FROM pred p LEFT JOIN {_ANSWERS} a ON p.name = a.a_name AND p.age IS NOT DISTINCT FROM a.a_age
        WHERE p.origin = 'test')
SELECT 'group_fate' AS model, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE prediction = y) AS BIGINT) AS n_correct,
       count(*) FILTER (WHERE prediction = y) / count(*) AS accuracy FROM lab
UNION ALL
SELECT 'by_sex', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE by_sex = y) AS BIGINT),
       count(*) FILTER (WHERE by_sex = y) / count(*) FROM lab
"""

_RULE = (f"CASE WHEN (sex = 'female' AND coalesce(age <= 18, false)) "
         f"OR coalesce({Q.honorific()} = 'Master', false) THEN 1 ELSE 0 END")

RULE_PREDICT_SQL = f"SELECT passenger_id, CAST({_RULE} AS BIGINT) AS prediction FROM {Q.BOTH}"

BASELINE_PREDICTIONS_SQL = f"""
SELECT passenger_id, CAST(0 AS BIGINT) AS all_zero, CAST(sex = 'female' AS BIGINT) AS by_sex,
       CAST({Q.woman_or_boy()} AS BIGINT) AS sex_or_master FROM {Q.BOTH}
"""

ACCURACY_BY_SPLIT_SQL = f"""
WITH r AS (SELECT 'train' AS split, survived AS y, * EXCLUDE (survived) FROM {Q.TRAIN}
           UNION ALL BY NAME
           SELECT 'test' AS split, a.a_survived AS y, t.* FROM {Q.TEST} t
           LEFT JOIN {_ANSWERS} a ON t.name = a.a_name AND t.age IS NOT DISTINCT FROM a.a_age),
p AS (SELECT split, y, {_RULE} AS rule, 0 AS all_zero, CAST(sex = 'female' AS INT) AS by_sex,
             {Q.woman_or_boy()} AS sex_or_master FROM r),
l AS (UNPIVOT p ON rule, all_zero, by_sex, sex_or_master INTO NAME model VALUE prediction)
SELECT model, split, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE prediction = y) AS BIGINT) AS n_correct,
       count(*) FILTER (WHERE prediction = y) / count(*) AS accuracy
FROM l GROUP BY model, split
"""

SURNAME_MEAN_OUTCOME_SQL = f"""
SELECT passenger_id, {Q.pattern_surname()} AS surname,
       CASE WHEN {Q.pattern_surname()} IS NOT NULL THEN avg(survived) OVER w END AS surname_survival,
       CASE WHEN {Q.pattern_surname()} IS NOT NULL THEN CAST(count(*) OVER w AS BIGINT) END AS group_size
FROM {Q.TRAIN} WINDOW w AS (PARTITION BY {Q.pattern_surname()})
"""

GROUP_FATE_REPEATED_CV_SQL = f"""
WITH v AS (SELECT passenger_id, survived, {Q.title_class_2()} AS tc,
                  CASE WHEN {Q.title_class_2()} = 'man' THEN 'noGroup' ELSE {Q.pattern_surname()} END AS val
           FROM {Q.TRAIN}),
freq AS (SELECT val, count(*) AS n FROM v WHERE val IS NOT NULL GROUP BY val),
g AS (SELECT v.*, CASE WHEN freq.n > 1 THEN v.val ELSE 'noGroup' END AS sg FROM v LEFT JOIN freq ON v.val = freq.val),
t AS (SELECT g.*, tr.trial, CAST(floor(10 * {Q.uniform('tr.trial')}) AS BIGINT) AS fold
      FROM g, (SELECT range AS trial FROM range(1, 26)) tr),
s AS (SELECT t.*, sum(survived) OVER (PARTITION BY trial, sg) - sum(survived) OVER (PARTITION BY trial, sg, fold) AS os,
             count(*) OVER (PARTITION BY trial, sg) - count(*) OVER (PARTITION BY trial, sg, fold) AS oc FROM t),
p AS (SELECT trial, survived, CASE WHEN oc > 0 THEN os / oc END AS rate, tc FROM s),
q AS (SELECT trial, CAST(CASE WHEN tc = 'woman' AND rate = 0 THEN 0 WHEN tc = 'boy' AND rate = 1 THEN 1
                             WHEN tc = 'woman' THEN 1 ELSE 0 END = survived AS INT) AS ok FROM p),
per AS (SELECT CAST(trial AS BIGINT) AS trial, CAST(count(*) AS BIGINT) AS n_rows,
               CAST(sum(ok) AS BIGINT) AS n_correct, sum(ok) / count(*) AS accuracy FROM q GROUP BY trial)
SELECT * FROM per
UNION ALL SELECT 0, CAST(sum(n_rows) AS BIGINT), CAST(sum(n_correct) AS BIGINT), avg(accuracy) FROM per
"""

GROUP_FATE_CHANGES_SQL = f"""
WITH {_GROUPS_CTE},
tr AS (SELECT tc, CAST(sex = 'female' AS BIGINT) AS by_sex, survived AS y,
              sum(survived) OVER w - coalesce(survived, 0) AS os, count(survived) OVER w - (survived IS NOT NULL)::INT AS oc
       FROM g WHERE origin = 'train' WINDOW w AS (PARTITION BY sg)),
a AS (SELECT 'train' AS split, tc, by_sex, y,
             CASE WHEN tc = 'woman' AND oc > 0 AND os = 0 THEN 0 WHEN tc = 'boy' AND oc > 0 AND os = oc THEN 1
                  WHEN tc = 'woman' THEN 1 ELSE 0 END AS fate FROM tr
      UNION ALL
      SELECT 'test', p.tc, CAST(p.sex = 'female' AS BIGINT), a.a_survived, p.prediction
      FROM pred p LEFT JOIN {_ANSWERS} a ON p.name = a.a_name AND p.age IS NOT DISTINCT FROM a.a_age
      WHERE p.origin = 'test')
SELECT split, tc AS title_class, by_sex, CAST(fate AS BIGINT) AS group_fate, count(*) AS n_rows,
       count(*) FILTER (WHERE fate = y) AS n_correct, count(*) FILTER (WHERE by_sex = y) AS n_by_sex_correct
FROM a GROUP BY ALL
"""

LEADERBOARD_STANDING_SQL = f"""
WITH m AS (SELECT CASE model WHEN 'rule' THEN 'rule_predict' ELSE model END AS model, accuracy
           FROM ({ACCURACY_BY_SPLIT_SQL}) WHERE split = 'test'
           UNION ALL SELECT model, accuracy FROM ({GROUP_FATE_HOLDOUT_SQL}) WHERE model = 'group_fate'),
b AS (SELECT max(score) AS s FROM leaderboard WHERE score IS NOT NULL AND NOT isnan(score)
      GROUP BY lower(trim(team)))
SELECT model, accuracy, count(s) AS n_teams, count(*) FILTER (WHERE s > accuracy) AS n_better,
       count(*) FILTER (WHERE s < accuracy) AS n_worse,
       100.0 * count(*) FILTER (WHERE s < accuracy) / nullif(count(s), 0) AS beaten_percent
FROM m LEFT JOIN b ON true GROUP BY model, accuracy
"""

SQL_ORACLES = {
    "group_fate_changes": GROUP_FATE_CHANGES_SQL,
    "leaderboard_standing": LEADERBOARD_STANDING_SQL,
    "cohort_groups": COHORT_GROUPS_SQL,
    "repair_groups_by_ticket": REPAIR_GROUPS_BY_TICKET_SQL,
    "group_fate_predictions": GROUP_FATE_PREDICTIONS_SQL,
    "answer_label_join": ANSWER_LABEL_JOIN_SQL,
    "group_fate_holdout": GROUP_FATE_HOLDOUT_SQL,
    "rule_predict": RULE_PREDICT_SQL,
    "baseline_predictions": BASELINE_PREDICTIONS_SQL,
    "accuracy_by_split": ACCURACY_BY_SPLIT_SQL,
    "surname_mean_outcome": SURNAME_MEAN_OUTCOME_SQL,
    "group_fate_repeated_cv": GROUP_FATE_REPEATED_CV_SQL,
}
