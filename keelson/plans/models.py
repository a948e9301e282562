"""Tree models on engineered features, their cross-validation and reports.

Two feature sets are built.  The *tutorial* table (filled ages and fares,
decks, quantile bins, family bands, ticket frequency, merged titles and the
shared-key survival encoding) feeds random forests scored over stratified
folds.  The *project* chain is a ``pyspark.ml`` Pipeline of fitted stages
(name features, rare-surname collapse, categorical codes, group outcome
rates, fare and age imputation, bins, decks, scaling, selection and
principal components) ending in boosted trees.

Feature tables are checkpointed to the shared folder before repeated fits,
so every fold reads materialised rows instead of replaying the plan.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import features as X
from keelson.functions.names import honorific
from keelson.functions.random import hash_uniform
from keelson.functions.titles import merged_title_group
from keelson.operators import evaluate as E
from keelson.operators.base import fit_chain, fixed_layout, materialise
from keelson.operators.encoders import LevelEncoder, OneHot, QuantileBins, Standardise
from keelson.operators.forests import (Forests, bins, count_equal_rows, feature_cuts, forest_probabilities, grow_forests,
                                       out_of_bag_hits)
from keelson.operators.imputers import GroupMedianImputer
from keelson.operators.isomap import Isomap
from keelson.operators.labels import accuracy_counts, attach_answers
from keelson.operators.reduce import Projection, SelectKBest, binned_mutual_information
from keelson.operators.stages import (FOREST_PRESETS, AgeModelImputer, assemble, boosted_trees as gbt,
                                      probability_of_one, row_stage)
from keelson.operators.target import GroupOutcomeRates, frequency
from keelson.plans.encoding import qcut_columns, shared_key_features
from keelson.plans.imputation import fill_age_by_sex_class, fill_fare_from_cohort
from keelson.plans.tables import holdout_assignment, stratified_fold_assignment
from keelson.session import scratch_path
from keelson.sources.manifest import parse_lines, quarantine_rows, valid_rows
from keelson.sources.sinks import PREDICTION_SCHEMA, read_predictions, write_predictions, write_table
from keelson.sources.tables import passengers, read_table, stack_by_name

log = logging.getLogger("keelson")

NUMERIC_FEATURES = ["pclass", "age", "sibsp", "parch", "fare"]
TUTORIAL_ONE_HOT = ["pclass", "sex", "deck_group", "embarked", "title_group", "family_size_band"]
TUTORIAL_NUMERIC = ["age_bin", "fare_bin", "ticket_frequency", "is_married", "survival_rate",
                    "survival_rate_na"]
TUTORIAL_COLUMNS = ["passenger_id", "origin", "survived", "pclass", "sex", "age", "fare", "embarked",
                    "deck_group", "fare_bin", "age_bin", "family_size", "family_size_band",
                    "ticket_frequency", "title_group", "is_married", "survival_rate", "survival_rate_na"]


# ---------------------------------------------------------------- tutorial features

def tutorial_features(train: DataFrame, test: DataFrame) -> DataFrame:
    """The tutorial's engineered table for both tables, one row per passenger."""
    base = materialise(stack_by_name(train, test).drop("recorded_at"))
    rows = fill_age_by_sex_class(base).drop("filled")
    rows = fill_fare_from_cohort(rows)
    letter = X.cabin_first_letter("cabin")
    size = X.family_size()
    h = honorific("name")
    rows = rows.withColumns({
        "embarked": F.coalesce(F.col("embarked"), F.lit("S")),
        "deck_group": X.deck_group(letter),
        "family_size": size.cast("bigint"),
        "family_size_band": X.family_size_band(size),
        "title_group": merged_title_group(h),
        "is_married": X.is_married(h),
    })
    rows = qcut_columns(rows, {"fare": 13, "age": 10})
    rows = frequency(rows, "ticket", "ticket_frequency")
    # The encoding reads the written stack rather than the raw tables again.
    enc = shared_key_features(base.where(F.col("origin") == "train").drop("origin"),
                              base.where(F.col("origin") == "test").drop("origin", "survived"))
    enc = enc.select("passenger_id", "survival_rate", "survival_rate_na")
    return rows.join(enc, "passenger_id").select(*TUTORIAL_COLUMNS)


def _tutorial(spark, data_dir):
    train = passengers(spark, data_dir, "train")
    test = passengers(spark, data_dir, "test")
    return materialise(tutorial_features(train, test))


def tutorial_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the tutorial feature table, writes it once and returns the written rows."""
    train = passengers(spark, data_dir, "train")
    test = passengers(spark, data_dir, "test")
    # Written once as the result table; no separate checkpoint before it.
    return write_table(tutorial_features(train, test), scratch_path(spark, "tutorial_features"))


def forest_rows(features: DataFrame, extra_numeric: list[str] = ()) -> tuple[DataFrame, dict[str, list[float]]]:
    """Tutorial rows with the ``bins`` of their numeric columns and one-hot codes, and the cuts of each feature."""
    one_hot = OneHot(TUTORIAL_ONE_HOT).fit(features)
    numeric = list(TUTORIAL_NUMERIC) + list(extra_numeric)
    rows = one_hot.transform(features).withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in numeric})
    cuts = feature_cuts(rows.where("origin = 'train'"), numeric)
    cuts.update({f"{c}_{i + 1}": [0.5] for c in TUTORIAL_ONE_HOT for i in range(len(one_hot.state["levels"][c]))})
    return rows.select("passenger_id", "origin", "survived", bins(cuts).alias("bins")), cuts


def _grown(groups: DataFrame, cuts: dict, n_forests: int, preset: str, trees: int | None = None) -> Forests:
    n_trees, depth, _split, leaf = FOREST_PRESETS[preset]
    return grow_forests(groups, [len(edges) + 1 for edges in cuts.values()], n_forests, trees or n_trees, depth, leaf)


def random_forest(spark: SparkSession, data_dir: str, presets=("single", "ensemble")) -> DataFrame:
    """Forests of the tutorial's presets fitted on all training rows, scoring test passengers."""
    rows, cuts = forest_rows(_tutorial(spark, data_dir))
    rows = materialise(rows)
    groups = count_equal_rows(rows, [F.col("origin") == "train"])
    scores = _union([forest_probabilities(groups, _grown(groups, cuts, 1, preset))
                     .select("bins", F.lit(preset).alias("preset"), F.col("probabilities")[0].alias("probability"))
                     for preset in presets])
    return (rows.where("origin = 'test'").join(materialise(scores), "bins")
            .select("preset", "passenger_id", "probability", (F.col("probability") >= 0.5).cast("bigint").alias("prediction")))


FOLDS = 5


def fold_forests(spark: SparkSession, data_dir: str, trees: int | None = None,
                 extra: dict | None = None) -> tuple[DataFrame, DataFrame, Forests, list[str]]:
    """One forest per fold, fitted on the training passengers of the other folds.

    Returns the passengers with their fold, the counted groups of equal ones, the forests and the names
    of the features, to which ``extra`` adds columns.
    """
    features = _tutorial(spark, data_dir).withColumns(extra or {})
    rows, cuts = forest_rows(features, list(extra or {}))
    folds = stratified_fold_assignment(features.where("origin = 'train'").select("passenger_id", "survived"), k=FOLDS)
    rows = materialise(rows.join(folds.select("passenger_id", "fold"), "passenger_id", "left"))
    groups = count_equal_rows(rows, [(F.col("origin") == "train") & (F.col("fold") != f) for f in range(1, FOLDS + 1)])
    return rows, groups, _grown(groups, cuts, FOLDS, "ensemble", trees), list(cuts)


def _importances(spark: SparkSession, forests: Forests, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(name, f, float(v)) for f, values in enumerate(forests.importances, 1)
                                  for name, v in zip(names, values)], "feature string, fold bigint, importance double")


def _scored_by_each(rows: DataFrame, groups: DataFrame, forests: Forests) -> DataFrame:
    """Each passenger once per fold forest: ``forest``, its number, and ``probability``."""
    return (rows.join(forest_probabilities(groups, forests), "bins")
            .select("*", F.posexplode("probabilities").alias("forest", "probability"))
            .withColumn("forest", F.col("forest").cast("bigint") + 1).drop("bins", "probabilities"))


def forest_cv_ensemble(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       trees: int | None = None) -> DataFrame:
    """Five stratified-fold forests; test probability is the mean of the fold models'.

    Reports (written under ``out_dir``): validation scores per fold, each
    fold's ROC curve and area, feature importances, and the prediction file.
    """
    out_dir = out_dir or scratch_path(spark, "forest_cv")
    rows, groups, forests, names = fold_forests(spark, data_dir, trees)
    scored = materialise(_scored_by_each(rows, groups, forests).where("origin = 'test' OR forest = fold"))
    val = write_table(scored.where("origin = 'train'").select("passenger_id", "fold", "probability", "survived"),
                      f"{out_dir}/validation_scores")
    points = E.roc_points(val)
    write_table(points.select("fold", "point_index", "threshold", "fpr", "tpr"), f"{out_dir}/roc_curve")
    aucs = write_table(E.roc_auc(points), f"{out_dir}/roc_auc")
    write_table(_importances(spark, forests, names), f"{out_dir}/importances")
    log.info("fold validation AUC: %s", [(r["fold"], r["auc"]) for r in aucs.collect()])
    test_scores = write_table(scored.where("origin = 'test'").select("passenger_id", F.col("forest").alias("fold"), "probability"),
                              f"{out_dir}/test_fold_scores")
    mean = test_scores.groupBy("passenger_id").agg(F.avg("probability").alias("probability"))
    pred = mean.withColumn("survived", (F.col("probability") >= 0.5).cast("bigint"))
    write_predictions(pred.select(F.col("passenger_id").alias("PassengerId"),
                                  F.col("survived").alias("Survived")), out_dir)
    return pred.select("passenger_id", "probability", "survived")


def forest_fold_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       trees: int | None = None) -> DataFrame:
    """Area under the ROC curve and accuracy of each fold's forest, on its validation and its fitted rows.

    The ROC points of the validation rows are written under ``out_dir``.
    """
    out_dir = out_dir or scratch_path(spark, "forest_fold_scores")
    rows, groups, forests, _ = fold_forests(spark, data_dir, trees)
    split = F.when(F.col("fold") == F.col("forest"), "validation").otherwise("train")
    scored = write_table(_scored_by_each(rows.where("origin = 'train'"), groups, forests)
                         .select(F.struct(F.col("forest").alias("fold"), split.alias("split")).alias("part"),
                                 "passenger_id", "probability", "survived"), f"{out_dir}/scores")
    points = E.roc_points(scored, fold="part")
    write_table(points.where("part.split = 'validation'").select("part.fold", "point_index", "threshold", "fpr", "tpr"),
                f"{out_dir}/roc_curve")
    hits = accuracy_counts(scored, (F.col("probability") >= 0.5).cast("bigint"), by=["part"])
    return (hits.join(E.roc_auc(points, fold="part"), "part")
            .select("part.fold", "part.split", "n_rows", "auc", "accuracy"))


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_importance(spark: SparkSession, data_dir: str, trees: int | None = None) -> DataFrame:
    """Mean impurity importance over the fold forests, with a uniform noise probe."""
    _, _, forests, names = fold_forests(spark, data_dir, trees, {"random": hash_uniform(123, "passenger_id")})
    imp = _importances(spark, forests, names)
    mean = imp.groupBy("feature").agg(F.avg("importance").alias("mean_importance"))
    from pyspark.sql.window import Window
    # One row per feature: a small, fixed set ordered in one window.
    w = Window.orderBy(F.desc("mean_importance"), "feature")
    return mean.withColumn("rank", F.row_number().over(w).cast("bigint"))


def oob_score(spark: SparkSession, data_dir: str, trees: int | None = None) -> DataFrame:
    """Out-of-bag accuracy of each fold's forest, and their mean as fold 0."""
    _, groups, forests, _ = fold_forests(spark, data_dir, trees)
    scored = materialise(out_of_bag_hits(groups, forests)
                         .select((F.col("forest") + 1).alias("fold"), (F.col("hits") / F.col("rows")).alias("oob_accuracy")))
    return scored.union(scored.agg(F.lit(0).cast("bigint"), F.avg("oob_accuracy")))


# ---------------------------------------------------------------- project chain

def project_feature_stages(honorific_levels: int | None = None) -> list:
    """The project's fitted feature stages, in order, up to the null fill."""
    cat = dict(output="categorical", replace_original=False)
    return [
        row_stage("name_features"),
        row_stage("honorific_grouped"),
        _rare_surnames(),
        LevelEncoder("honorific", threshold=honorific_levels, **cat),
        LevelEncoder("honorific_grouped", **cat),
        row_stage("family_size"),
        row_stage("is_married"),
        LevelEncoder("family_size_group", output="categorical", replace_original=True),
        row_stage("woman_or_boy"),
        GroupOutcomeRates(["last_name"], suffix="LastName"),
        GroupOutcomeRates(["ticket"], suffix="Ticket"),
        GroupOutcomeRates(["cabin"], suffix="Cabin", null_safe=True),
        LevelEncoder("pclass", **cat),
        LevelEncoder("sex", **cat),
        row_stage("fill_constant", column="embarked", value="S"),
        LevelEncoder("embarked", **cat),
        GroupMedianImputer("fare", ["pclass", "parch", "sibsp"], output="median_fare"),
        QuantileBins("fare", replace_original=False),
        LevelEncoder("fare_binned", **cat),
        AgeModelImputer(),
        QuantileBins("age", replace_original=False),
        row_stage("cabin_deck"),
        LevelEncoder("cabin_first_letter", **cat),
        LevelEncoder("cabin_first_letter_groups", **cat),
        Standardise(exclude=["passenger_id", "survived"]),
        row_stage("fill_null", value=-1),
    ]


def _rare_surnames():
    from keelson.plans.features import RareKeyCollapse
    return RareKeyCollapse("last_name", "last_name_freq", "last_name_clean")


def nominal_levels(model: PipelineModel) -> dict[str, int]:
    """Level counts of every categorical code produced by a fitted chain."""
    out = {}
    for st in model.stages:
        s = getattr(st, "state", {})
        if "levels" in s and s.get("output") == "categorical":
            out[s["column"] + s["suffix"]] = len(s["levels"])
    return out


def _project_rows(spark, data_dir):
    train = passengers(spark, data_dir, "train")
    test = passengers(spark, data_dir, "test")
    split = holdout_assignment(train.select("passenger_id"))
    return fixed_layout(train.join(split, "passenger_id")), test


def boosted_trees(spark: SparkSession, data_dir: str, max_iter: int = 50) -> DataFrame:
    """Boosted trees on the project features (before selection), codes as nominal."""
    train, test = _project_rows(spark, data_dir)
    fit_rows = train.where(F.col("split") == "train").drop("split")
    chain = fit_chain(project_feature_stages(), fit_rows)
    levels = nominal_levels(chain)
    ftr = fixed_layout(chain.transform(fit_rows))
    numeric = [f.name for f in ftr.schema.fields if f.name not in ("passenger_id", "survived")
               and f.name not in levels and f.dataType.typeName() in ("long", "double", "integer")]
    model = gbt(max_iter=max_iter, max_bins=max(32, max(levels.values()) + 1), label="survived") \
        .fit(assemble(ftr, numeric, levels).withColumn("survived", F.col("survived").cast("double")))
    scored = model.transform(assemble(chain.transform(test), numeric, levels))
    return (scored.select("passenger_id", probability_of_one().alias("probability"))
            .withColumn("prediction", (F.col("probability") >= 0.5).cast("bigint")))


def _saved_survival_model(rows: DataFrame, path: str, max_iter: int) -> PipelineModel:
    """Fit the project chain with boosted trees, save it as one folder and load it from there.

    Every job that predicts survival fits by this function, so all give a passenger the same outcome.
    """
    stages = project_feature_stages() + [
        SelectKBest(20),
        Projection(columns=None, k=15, center=True, prefix="pc"),
        VectorAssembler(inputCols=[f"pc_{i}" for i in range(1, 16)], outputCol="features"),
        gbt(max_iter=max_iter, label="survived"),
    ]
    rows = fixed_layout(rows).withColumn("survived", F.col("survived").cast("double"))
    fit_chain(stages, rows).write().overwrite().save(path)
    return PipelineModel.load(path)


def survival_model_fit_predict(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               max_iter: int = 50) -> DataFrame:
    """Fits the whole project chain and boosted trees on 80% of training rows, then predicts.

    The fitted PipelineModel is saved and reloaded before scoring; accuracy
    on training, holdout and answer-labelled test rows is written as a
    report, and predictions are written as a CSV file with a header.
    """
    out_dir = out_dir or scratch_path(spark, "survival_model")
    train, test = _project_rows(spark, data_dir)
    fit_rows = train.where(F.col("split") == "train").drop("split")
    model = _saved_survival_model(fit_rows, f"{out_dir}/model", max_iter)
    scored_train = model.transform(train.withColumn("survived", F.col("survived").cast("double")))
    answers = read_table(spark, data_dir, "answer_sheet")
    scored_test = materialise(model.transform(test).select(
        "passenger_id", F.col("prediction").cast("bigint").alias("prediction")))
    labelled = attach_answers(test.select("passenger_id", "name", "age"), answers) \
        .join(scored_test, "passenger_id")
    report = (accuracy_counts(scored_train.withColumn("split", F.col("split")), "prediction", by=["split"])
              .unionByName(accuracy_counts(labelled.withColumn("split", F.lit("answers")), "prediction",
                                           by=["split"])))
    report = write_table(report, f"{out_dir}/accuracy")
    log.info("accuracy: %s", [(r["split"], r["accuracy"]) for r in report.collect()])
    path = write_predictions(scored_test.select(F.col("passenger_id").alias("PassengerId"),
                                                F.col("prediction").alias("Survived")), out_dir)
    out = read_predictions(spark, path)
    return out.select(F.col("PassengerId").alias("passenger_id"), F.col("Survived").alias("survived"))


def score_uploads(lines: DataFrame, model: PipelineModel, out_dir: str) -> DataFrame:
    """Predict survival for the passengers of uploaded ``*_test.csv`` files, given as raw lines.

    Writes ``quarantine`` (source_file, line_no, reason, line) with the rejected lines, to
    which those without a passenger id belong, and ``predictions`` with one CSV folder per
    upload.  Of lines with equal id in one file the first counts.  Returns source_file,
    passenger_id and survived as written.
    """
    spark = lines.sparkSession
    parsed = parse_lines(lines.where(F.col("source_file").endswith("_test.csv")))
    nameless = (F.col("status") == "valid") & F.col("passenger_id").isNull()
    parsed = materialise(parsed.withColumns({"reason": F.when(nameless, "PassengerId is missing").otherwise(F.col("reason")),
                                             "status": F.when(nameless, "rejected").otherwise(F.col("status"))}))
    quarantine_rows(parsed).write.parquet(f"{out_dir}/quarantine")
    rows = valid_rows(parsed).drop("survived")
    fields = [c for c in rows.columns if c not in ("source_file", "passenger_id")]
    first = (rows.groupBy("source_file", "passenger_id").agg(F.min_by(F.struct(*fields), "line_no").alias("first"))
             .select("source_file", "passenger_id", "first.*").drop("line_no"))
    scored = model.transform(first).select("source_file", F.col("passenger_id").alias("PassengerId"),
                                           F.col("prediction").cast("bigint").alias("Survived"))
    # Small uploads share a task and a large one is split.
    scored.hint("rebalance", F.col("source_file")).write.partitionBy("source_file").option("header", True) \
        .csv(f"{out_dir}/predictions")
    return (spark.read.schema(f"{PREDICTION_SCHEMA}, source_file string").option("header", True)
            .csv(f"{out_dir}/predictions")
            .select("source_file", F.col("PassengerId").alias("passenger_id"), F.col("Survived").alias("survived")))


def score_uploaded_manifests(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_iter: int = 50) -> DataFrame:
    """Fit and save the survival model, then score uploaded files with a copy of the saved model."""
    out_dir = out_dir or scratch_path(spark, "uploads")
    train, _ = _project_rows(spark, data_dir)
    fit_rows = train.where("split = 'train'").drop("split")
    _saved_survival_model(fit_rows, f"{out_dir}/fitted/model", max_iter).write().save(f"{out_dir}/serving/model")
    return score_uploads(read_table(spark, data_dir, "manifest_lines"), PipelineModel.load(f"{out_dir}/serving/model"),
                         out_dir)


# ---------------------------------------------------------------- smaller models

def age_model_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    train = passengers(spark, data_dir, "train")
    test = passengers(spark, data_dir, "test")
    fares = GroupMedianImputer("fare", ["pclass", "parch", "sibsp"], output="median_fare").fit(train)
    train_f = materialise(fares.transform(train))
    model = AgeModelImputer().fit(train_f)
    rows = train_f.drop("survived").unionByName(fares.transform(test))
    return model.transform(rows).select("passenger_id", "age_pred", "age")


def select_k_best(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    train = passengers(spark, data_dir, "train")
    mi = binned_mutual_information(train, NUMERIC_FEATURES)
    return mi.withColumn("selected", F.col("rank") <= k).select("feature", "mi", "rank", "selected")


def _filled_numeric(spark, data_dir):
    train = passengers(spark, data_dir, "train")
    return train.select("passenger_id", *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c)
                                          for c in NUMERIC_FEATURES])


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _filled_numeric(spark, data_dir)
    model = Projection(NUMERIC_FEATURES, 3, center=True, prefix="pc").fit(x)
    return model.transform(x).select("passenger_id", "pc_1", "pc_2", "pc_3")


def truncated_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    x = _filled_numeric(spark, data_dir)
    model = Projection(NUMERIC_FEATURES, 3, center=False, prefix="sv").fit(x)
    return model.transform(x).select("passenger_id", "sv_1", "sv_2", "sv_3")


def isomap_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three coordinates per passenger that keep the distance along the graph of similar training passengers.

    Test passengers are placed by the fitted graph.
    """
    train, test = passengers(spark, data_dir, "train"), passengers(spark, data_dir, "test")
    model = fit_chain([Standardise(NUMERIC_FEATURES), row_stage("fill_null", value=-1), Isomap(NUMERIC_FEATURES, 3)],
                      materialise(train.select("passenger_id", *NUMERIC_FEATURES)))
    rows = train.select("passenger_id", *NUMERIC_FEATURES).unionByName(test.select("passenger_id", *NUMERIC_FEATURES))
    return model.transform(rows).select("passenger_id", "iso_1", "iso_2", "iso_3")
