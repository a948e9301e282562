"""Invariants of the reducers, the age model and the ranking jobs."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from keelson.operators.imputers import GroupMedianImputer
from keelson.plans import models
from keelson.sources.tables import passengers

FEATURES = ["pclass", "age", "sibsp", "parch", "fare"]


def _matrix(spark, d):
    x = passengers(spark, d, "train").select(
        "passenger_id", *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in FEATURES])
    return x.orderBy("passenger_id").toPandas()


def _same_up_to_sign(a, b):
    for j in range(a.shape[1]):
        s = 1.0 if np.dot(a[:, j], b[:, j]) >= 0 else -1.0
        np.testing.assert_allclose(a[:, j], s * b[:, j], rtol=1e-6, atol=1e-6)


def test_pca_matches_numpy(spark, small_dir):
    pdf = _matrix(spark, small_dir)
    x = pdf[FEATURES].to_numpy()
    xc = x - x.mean(axis=0)
    _, _, vt = np.linalg.svd(xc, full_matrices=False)
    expected = xc @ vt[:3].T
    got = models.pca_components(spark, small_dir).orderBy("passenger_id").toPandas()
    _same_up_to_sign(got[["pc_1", "pc_2", "pc_3"]].to_numpy(), expected)


def test_truncated_svd_matches_numpy(spark, small_dir):
    pdf = _matrix(spark, small_dir)
    x = pdf[FEATURES].to_numpy()
    _, _, vt = np.linalg.svd(x, full_matrices=False)
    expected = x @ vt[:3].T
    got = models.truncated_svd(spark, small_dir).orderBy("passenger_id").toPandas()
    _same_up_to_sign(got[["sv_1", "sv_2", "sv_3"]].to_numpy(), expected)


def test_age_model_laws(spark, small_dir):
    out = models.age_model_impute(spark, small_dir)
    train = passengers(spark, small_dir, "train").select("passenger_id", F.col("age").alias("known"))
    j = out.join(train, "passenger_id").toPandas()
    known = j[j["known"].notna()]
    assert (known["age"] == known["known"]).all()
    lo, hi = known["known"].min(), known["known"].max()
    preds = out.toPandas()["age_pred"].dropna()
    assert preds.between(lo, hi).all()
    k = known[known["age_pred"].notna()]
    assert (k["age_pred"] - k["known"]).abs().mean() < (k["known"] - k["known"].mean()).abs().mean()


def test_select_k_best_ranks(spark, small_dir):
    out = models.select_k_best(spark, small_dir).orderBy("rank").toPandas()
    assert list(out["rank"]) == [1, 2, 3, 4, 5]
    assert out["selected"].sum() == 3
    assert (out["mi"] >= -1e-12).all()
    assert list(out["mi"]) == sorted(out["mi"], reverse=True)


def test_mean_roc_band(spark, sf_dir):
    from keelson.plans.evaluation import mean_roc
    pdf = mean_roc(spark, sf_dir).orderBy("grid_index").toPandas()
    assert len(pdf) == 100
    assert pdf["mean_tpr"].iloc[0] == 0 and pdf["mean_tpr"].iloc[-1] == 1
    assert (pdf["lower"] >= 0).all() and (pdf["upper"] <= 1).all()
    assert pdf["mean_tpr"].is_monotonic_increasing
    assert 0.5 < pdf["mean_auc"].iloc[0] <= 1


def test_approx_quantiles_within_rank_error(spark, sf_dir):
    from keelson.plans.profiles import approx_fare_quantiles
    from keelson.sources.tables import both_passengers
    got = approx_fare_quantiles(spark, sf_dir).toPandas()
    fares = both_passengers(spark, sf_dir).select("pclass", "fare").where(F.col("fare").isNotNull()).toPandas()
    for _, r in got.iterrows():
        vals = np.sort(fares[fares["pclass"] == r["pclass"]]["fare"].to_numpy())
        n = len(vals)
        target = int(np.ceil(r["p"] * n))
        ranks = np.nonzero(vals == r["fare_q"])[0] + 1
        assert ranks.size and np.min(np.abs(ranks - target)) <= 0.01 * n + 1


def test_approx_distinct_within_error(spark, sf_dir):
    from keelson.plans.profiles import approx_distinct_surnames
    from keelson.plans.profiles import _all_rows
    from keelson.functions.names import last_name
    exact = {r[0]: r[1] for r in _all_rows(spark, sf_dir).groupBy("pclass")
             .agg(F.count_distinct(last_name("name"))).collect()}
    for r in approx_distinct_surnames(spark, sf_dir).collect():
        assert abs(r["approx_surnames"] - exact[r["pclass"]]) <= 0.05 * exact[r["pclass"]]


def test_surname_sketches_are_kept_per_class_alone(spark, tmp_path):
    """Made-up passengers, one without a class and one repeated."""
    from keelson.plans.profiles import approx_distinct_surnames
    rows = [(1, 1, "A, Mr. X"), (1, 1, "A, Mr. X"), (2, 1, "B, Mr. X"), (3, None, "C, Mr. X"), (4, 2, "A, Mr. Y")]
    table = spark.createDataFrame(rows, "passenger_id long, pclass long, name string").selectExpr(
        "*", "'male' AS sex", "1D AS age", "0L AS sibsp", "0L AS parch", "'t' AS ticket", "1D AS fare", "'c' AS cabin", "'S' AS embarked")
    for name in ("train", "test"):
        table.write.parquet(f"{tmp_path}/{name}_passengers.parquet")
    out = approx_distinct_surnames(spark, str(tmp_path))
    assert {tuple(r) for r in out.collect()} == {(1, 2, 2), (None, 1, 1), (2, 1, 1)}
    plan = out._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not [line for line in plan if "approx_count_distinct" in line and "passenger_id" in line]


def test_mean_roc_matches_brute_force(spark, sf_dir):
    from keelson.plans.evaluation import mean_roc, roc_auc, roc_curve
    got = mean_roc(spark, sf_dir).orderBy("grid_index").toPandas()
    pts = roc_curve(spark, sf_dir).toPandas().dropna(subset=["fpr"])
    aucs = roc_auc(spark, sf_dir).toPandas()["auc"].dropna().to_numpy()
    xs = np.arange(100) / 99
    curves = []
    for _, p in pts.groupby("fold"):
        f, t = p["fpr"].to_numpy(), p["tpr"].to_numpy()
        ys = []
        for x in xs:
            if (f == x).any():
                ys.append(t[f == x].max())
                continue
            below = sorted(zip(f[f < x], t[f < x]))
            above = sorted(zip(f[f > x], t[f > x]))
            lo, hi = (below[-1] if below else None), (above[0] if above else None)
            if hi is None:
                ys.append(lo[1])
            elif lo is None:
                ys.append(hi[1])
            else:
                ys.append(lo[1] + (hi[1] - lo[1]) * (x - lo[0]) / (hi[0] - lo[0]))
        ys[0] = 0.0
        curves.append(ys)
    curves = np.array(curves)
    mean = curves.mean(axis=0)
    mean[-1] = 1.0
    std = curves.std(axis=0)
    np.testing.assert_allclose(got["fpr"], xs, atol=1e-12)
    np.testing.assert_allclose(got["mean_tpr"], mean, atol=1e-9)
    np.testing.assert_allclose(got["std_tpr"], std, atol=1e-9)
    np.testing.assert_allclose(got["lower"], np.maximum(mean - std, 0), atol=1e-9)
    np.testing.assert_allclose(got["upper"], np.minimum(mean + std, 1), atol=1e-9)
    np.testing.assert_allclose(got["mean_auc"], np.trapezoid(mean, xs), atol=1e-9)
    np.testing.assert_allclose(got["std_auc"], aucs.std(), atol=1e-9)


def test_fold_forests_follow_their_laws(spark, small_dir, tmp_path):
    """Small forests: every test passenger is predicted, folds rank survivors first, importances sum to one."""
    from keelson.plans import models
    out = models.forest_cv_ensemble(spark, small_dir, str(tmp_path), trees=35).toPandas()
    n_test = spark.read.parquet(f"{small_dir}/test_passengers.parquet").select("passenger_id").distinct().count()
    assert len(out) == out.passenger_id.nunique() == n_test
    assert out.probability.between(0, 1).all() and ((out.probability >= 0.5) == (out.survived == 1)).all()
    assert (spark.read.parquet(f"{tmp_path}/roc_auc").toPandas().auc > 0.5).all()
    sums = spark.read.parquet(f"{tmp_path}/importances").toPandas().groupby("fold").importance.sum()
    assert len(sums) == 5 and (abs(sums - 1) < 1e-9).all()


def test_out_of_bag_accuracy_covers_all_folds(spark, small_dir):
    from keelson.plans import models
    out = models.oob_score(spark, small_dir, trees=30).toPandas().set_index("fold").oob_accuracy
    assert sorted(out.index) == [0, 1, 2, 3, 4, 5]
    assert abs(out[0] - out.drop(0).mean()) < 1e-9
    assert (out > 0.55).all()


def test_fold_scores_cover_fitted_and_validation_rows(spark, small_dir, tmp_path):
    out = models.forest_fold_scores(spark, small_dir, str(tmp_path), trees=35).toPandas()
    assert sorted(zip(out.fold, out.split)) == [(f, s) for f in range(1, 6) for s in ("train", "validation")]
    wide = out.pivot(index="fold", columns="split")
    n = passengers(spark, small_dir, "train").count()
    assert wide["n_rows"]["validation"].sum() == n and (wide["n_rows"].sum(axis=1) == n).all()
    assert (wide["auc"]["train"] >= wide["auc"]["validation"] - 0.02).all() and out.accuracy.between(0.5, 1).all()
    assert spark.read.parquet(f"{tmp_path}/roc_curve").select("fold").distinct().count() == 5


def test_uploads_are_scored_like_test_passengers(spark, small_dir, tmp_path):
    """The upload is made up of test passengers' fields, a repeated id, a line without id and a broken one."""
    import csv
    import io
    model = models._saved_survival_model(
        passengers(spark, small_dir, "train"), f"{tmp_path}/model", max_iter=3)
    test = passengers(spark, small_dir, "test").orderBy("passenger_id").limit(40)
    fields = ["passenger_id", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare", "cabin", "embarked"]
    lines = []
    for r in test.collect():
        text = io.StringIO()
        csv.writer(text, lineterminator="").writerow(["" if r[c] is None else r[c] for c in fields])
        lines.append(text.getvalue())
    extra = [lines[0].split(",", 1)[0] + ',3,"Doe, Mr. Al",male,,0,0,x,,,', ',3,"Doe, Mr. Al",male,,0,0,x,,,', "1,2"]
    rows = [(f, i, line) for f in ("in/a_test.csv", "in/b_test.csv") for i, line in enumerate(lines + extra)]
    rows.append(("in/c_train.csv", 0, lines[0]))
    got = models.score_uploads(spark.createDataFrame(rows, "source_file string, line_no long, line string"), model,
                               str(tmp_path)).toPandas()
    want = {r["passenger_id"]: int(r["prediction"]) for r in model.transform(test).select("passenger_id", "prediction").collect()}
    assert len(got) == 80 and set(got.source_file) == {"in/a_test.csv", "in/b_test.csv"}
    assert all(want[p] == s for p, s in zip(got.passenger_id, got.survived))
    bad = spark.read.parquet(f"{tmp_path}/quarantine").toPandas()
    assert sorted(bad.reason) == ["PassengerId is missing"] * 2 + ["wrong field count"] * 2


def test_serving_copy_is_written_by_tasks(spark, small_dir, tmp_path, monkeypatch):
    def small(fit_rows, path, max_iter):
        stage = models.GroupMedianImputer("fare", ["pclass"], output="median_fare")
        models.PipelineModel([stage.fit(fit_rows)]).write().save(path)
        return models.PipelineModel.load(path)

    monkeypatch.setattr(models, "_saved_survival_model", small)
    monkeypatch.setattr(models, "score_uploads", lambda lines, model, out_dir: model)
    models.score_uploaded_manifests(spark, small_dir, str(tmp_path))
    fitted, serving = ({p.name for p in (tmp_path / name).rglob("part-*.parquet")} for name in ("fitted", "serving"))
    assert fitted and serving and not fitted & serving


def test_survival_model_writes_predictions_and_accuracy(spark, small_dir, tmp_path):
    out = models.survival_model_fit_predict(spark, small_dir, str(tmp_path), max_iter=3).toPandas()
    assert out.passenger_id.is_unique and len(out) == passengers(spark, small_dir, "test").count()
    assert set(out.survived) == {0, 1}
    accuracy = spark.read.parquet(f"{tmp_path}/accuracy").toPandas().set_index("split").accuracy
    assert set(accuracy.index) == {"train", "holdout", "answers"} and (accuracy > 0.55).all()


def test_noise_ranks_low_among_the_features(spark, small_dir):
    out = models.feature_importance(spark, small_dir, trees=14).toPandas().set_index("feature")
    assert sorted(out["rank"]) == list(range(1, len(out) + 1)) and abs(out.mean_importance.sum() - 1) < 1e-9
    assert out["rank"]["random"] > min(out["rank"]["sex_1"], out["rank"]["survival_rate"])


def test_schema_profile_counts_every_column(spark, small_dir):
    from keelson.plans.profiles import schema_profile
    raw = spark.read.parquet(f"{small_dir}/train_passengers.parquet").toPandas()
    got = schema_profile(spark, small_dir).toPandas().sort_values("ordinal")
    assert list(got.column_name) == list(raw.columns) and list(got.ordinal) == list(range(1, raw.shape[1] + 1))
    assert list(got.n_non_null) == list(raw.notna().sum()) and (got.n_rows == len(raw)).all()
    assert list(got.data_type)[:5] == ["bigint", "bigint", "bigint", "string", "string"] and list(got.data_type)[-1] == "timestamp_ntz"


def test_shared_key_encoding_carries_only_what_it_needs(spark):
    """A family seen in both tables gets its rate; names and cabins are not shuffled along."""
    from keelson.plans.encoding import shared_key_features
    schema = "passenger_id long, survived long, name string, sibsp long, parch long, ticket string, cabin string"
    train = spark.createDataFrame([(1, 1, "Made, Mrs. Up", 1, 0, "A", "C1"), (2, 0, "Other, Mr. One", 0, 0, "B", None)], schema)
    test = spark.createDataFrame([(3, 0, "Made, Mr. Up", 1, 0, "A", "C1")], schema).drop("survived")
    found = shared_key_features(train, test)
    assert not {"name", "cabin", "sibsp", "parch"} & set(found.columns)
    assert {r["passenger_id"]: (r["survival_rate"], r["survival_rate_na"]) for r in found.collect()} == \
        {1: (1.0, 1.0), 2: (0.5, 0.0), 3: (1.0, 1.0)}
