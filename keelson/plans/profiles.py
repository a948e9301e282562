"""Exploratory profiles of the passenger tables and the leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keelson.functions.features import deck_or_missing, family_size
from keelson.functions.names import last_name
from keelson.operators import profile as P
from keelson.operators.quantiles import group_medians
from keelson.plans.sql import BOTH, TRAIN, TRAIN_RAW, last_name as sql_last_name
from keelson.sources.tables import both_passengers, one_per_key, passengers, read_table

LOW_CARDINALITY = ["survived", "pclass", "sex", "sibsp", "parch", "embarked"]
PAIR_COLUMNS = ["pclass", "sex", "sibsp", "parch", "embarked"]
NUMERIC_COLUMNS = ["survived", "pclass", "age", "sibsp", "parch", "fare"]


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, type and non-missing count of each column of the raw training table."""
    return P.schema_profile(read_table(spark, data_dir, "train_passengers"))


def describe_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    train = passengers(spark, data_dir, "train").drop("recorded_at")
    return P.describe_all(train)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    train = passengers(spark, data_dir, "train", nan_as_null=False)
    test = passengers(spark, data_dir, "test", nan_as_null=False)
    return P.missing_counts(train, "train").unionByName(P.missing_counts(test, "test"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.value_counts(passengers(spark, data_dir, "train"), LOW_CARDINALITY)


def pairwise_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pairwise_outcome_rates(passengers(spark, data_dir, "train"), PAIR_COLUMNS)


def class_counts_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    train = passengers(spark, data_dir, "train")
    feats = {c: F.col(c) for c in ["pclass", "sex", "sibsp", "parch", "embarked"]}
    feats["family_size"] = family_size()
    return P.class_counts_by_feature(train, feats)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.correlation_matrix(passengers(spark, data_dir, "train"), NUMERIC_COLUMNS)


def ranked_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.ranked_correlations(correlation_matrix(spark, data_dir), NUMERIC_COLUMNS)


def outcome_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean outcome per class, sex and fare quintile (right-closed, merged edges)."""
    return P.outcome_effect_by(passengers(spark, data_dir, "train"), ["pclass", "sex", "fare"], "survived")


OUTCOME_EFFECT_KEYS = ["pclass", "sex", "age", "fare"]
SINGLE_EFFECT_KEYS = ["sex", "pclass", "age", "sibsp", "parch", "fare"]


def outcome_effect_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean outcome per class, sex, age quintile and fare quintile."""
    return P.outcome_effect_by(passengers(spark, data_dir, "train"), OUTCOME_EFFECT_KEYS, "survived")


def feature_outcome_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean outcome per level of each feature alone, ages and fares in quintiles."""
    return P.single_key_outcome_effects(passengers(spark, data_dir, "train"), SINGLE_EFFECT_KEYS,
                                        "survived")


def crosstab_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per deck and class with percent within deck, empty cells zero-filled."""
    rows = both_passengers(spark, data_dir).select(deck_or_missing("cabin").alias("deck"), "pclass")
    counts = rows.groupBy("deck", "pclass").agg(F.count(F.lit(1)).alias("n"))
    # Every deck seen is paired with the three classes in place, so empty
    # cells appear with a zero count.
    grid = counts.select("deck").distinct().withColumn(
        "pclass", F.explode(F.array(*[F.lit(c).cast("bigint") for c in (1, 2, 3)])))
    out = grid.join(counts, ["deck", "pclass"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    deck_total = F.sum("n").over(Window.partitionBy("deck"))
    return out.withColumn("percent", 100.0 * F.col("n") / deck_total)


def leaderboard_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    board = one_per_key(read_table(spark, data_dir, "leaderboard"), "submission_id")
    return P.fixed_width_histogram(board, "score", "0.40", "0.01", 60)


def fare_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    train = passengers(spark, data_dir, "train").select("survived", "fare")
    return P.gaussian_kde(train, "fare", "survived", 200)


def kernel_density_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and fare densities of training and test passengers, each feature on one shared grid."""
    rows = both_passengers(spark, data_dir).select("origin", "age", "fare")
    parts = [P.gaussian_kde(rows.select("origin", F.col(c).alias("value")), "value", "origin", 200)
             .select(F.lit(c).alias("feature"), "origin", "grid_index", "x", "density")
             for c in ("age", "fare")]
    return parts[0].unionByName(parts[1])


def fare_median_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fare of each class and number of relatives, with the number of fares and passengers behind it."""
    rows = both_passengers(spark, data_dir)
    return (group_medians(rows, ["pclass", "parch", "sibsp"], "fare", "median_fare")
            .withColumnRenamed("n_values", "n_fares"))


def _all_rows(spark, data_dir):
    cols = ["passenger_id", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare",
            "cabin", "embarked"]
    return (read_table(spark, data_dir, "train_passengers").select(*cols)
            .unionByName(read_table(spark, data_dir, "test_passengers").select(*cols)))


def ticket_distinct_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _all_rows(spark, data_dir)
    return (rows.groupBy("ticket")
            .agg(F.count_distinct("passenger_id").alias("n_passengers"),
                 F.count_distinct(last_name("name")).alias("n_surnames")))


def ticket_first_cabin(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "train_passengers")
    has = F.col("cabin").isNotNull()
    return (train.groupBy("ticket")
            .agg(F.min_by("cabin", F.when(has, F.col("passenger_id"))).alias("first_cabin"),
                 F.count_distinct(F.when(has, F.col("passenger_id"))).alias("n_with_cabin")))


def top_fares(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    train = passengers(spark, data_dir, "train").where(F.col("fare").isNotNull())
    top = train.orderBy(F.desc("fare"), F.asc("passenger_id")).limit(k)
    # At most k rows remain, so numbering them in one ordered window is bounded.
    w = Window.orderBy(F.desc("fare"), F.asc("passenger_id"))
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"),
                      "passenger_id", "name", "ticket", "fare")


def shared_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    def per(name):
        return (read_table(spark, data_dir, name).groupBy("ticket")
                .agg(F.count_distinct("passenger_id").alias("n")))
    return (per("train_passengers").withColumnRenamed("n", "n_train")
            .join(per("test_passengers").withColumnRenamed("n", "n_test"), "ticket"))


def approx_fare_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Fare deciles per class from a bounded quantile sketch (rank error at most n/accuracy)."""
    rows = both_passengers(spark, data_dir)
    probs = [round(0.1 * i, 10) for i in range(1, 10)]
    agg = (rows.groupBy("pclass")
           .agg(F.percentile_approx("fare", F.array(*[F.lit(p) for p in probs]), accuracy).alias("q"),
                F.count("fare").alias("n_fares")))
    arr = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("fare_q"))
    return (agg.select("pclass", "n_fares", F.inline(arr))
            .select("pclass", "p", "fare_q", "n_fares"))


def approx_distinct_surnames(spark: SparkSession, data_dir: str) -> DataFrame:
    # Counted apart: beside an exact distinct count, every passenger would carry a sketch of surnames.
    rows = _all_rows(spark, data_dir)
    surnames = rows.groupBy("pclass").agg(F.approx_count_distinct(last_name("name"), 0.01).alias("approx_surnames"))
    sizes = rows.groupBy(F.col("pclass").alias("class")).agg(F.count_distinct("passenger_id").alias("n_rows"))
    return surnames.join(sizes, F.col("pclass").eqNullSafe(F.col("class"))).select("pclass", "approx_surnames", "n_rows")


# ---------------------------------------------------------------- statements of the results

def _union(parts):
    return "\nUNION ALL\n".join(parts)


MISSING_COUNTS_SQL = _union(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
     f"CAST(count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in ('age', 'fare') else ''}) AS BIGINT)"
     f" AS n_missing, CAST(count(*) AS BIGINT) AS n_rows, "
     f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in ('age', 'fare') else ''}) / count(*)"
     f" AS missing_share FROM {src}"
     for t, src, cols in [("train", "(SELECT * FROM train_passengers QUALIFY row_number() OVER "
                                    "(PARTITION BY passenger_id) = 1)",
                           ["passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch",
                            "ticket", "fare", "cabin", "embarked", "recorded_at"]),
                          ("test", "(SELECT * FROM test_passengers QUALIFY row_number() OVER "
                                   "(PARTITION BY passenger_id) = 1)",
                           ["passenger_id", "pclass", "name", "sex", "age", "sibsp", "parch",
                            "ticket", "fare", "cabin", "embarked", "recorded_at"])]
     for c in cols])

VALUE_COUNTS_SQL = f"""
WITH v AS ({_union([f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM {TRAIN} WHERE {c} IS NOT NULL"
                    for c in LOW_CARDINALITY])})
SELECT column_name, value, CAST(count(*) AS BIGINT) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS percent
FROM v GROUP BY column_name, value
"""

PAIRWISE_OUTCOME_RATES_SQL = _union(
    [f"SELECT '{a},{b}' AS pair, CAST({a} AS VARCHAR) AS value_a, CAST({b} AS VARCHAR) AS value_b, "
     f"avg(survived) AS survival_rate, CAST(count(*) AS BIGINT) AS group_count FROM {TRAIN} "
     f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY 1, 2, 3"
     for i, a in enumerate(PAIR_COLUMNS) for b in PAIR_COLUMNS[i + 1:]])

CLASS_COUNTS_BY_FEATURE_SQL = f"""
WITH v AS ({_union([f"SELECT '{k}' AS feature, CAST({e} AS VARCHAR) AS level, survived FROM {TRAIN}"
                    for k, e in [("pclass", "pclass"), ("sex", "sex"), ("sibsp", "sibsp"), ("parch", "parch"),
                                 ("embarked", "embarked"), ("family_size", "sibsp + parch + 1")]])})
SELECT feature, level, survived, CAST(count(*) AS BIGINT) AS n FROM v WHERE level IS NOT NULL
GROUP BY 1, 2, 3
"""


def _corr_sql(a, b):
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
            f"CASE WHEN stddev_samp({a}) FILTER (WHERE {both}) * stddev_samp({b}) FILTER (WHERE {both}) > 0 "
            f"THEN covar_samp({a}, {b}) FILTER (WHERE {both}) / (stddev_samp({a}) FILTER (WHERE {both}) * "
            f"stddev_samp({b}) FILTER (WHERE {both})) END AS corr, "
            f"CAST(count(*) FILTER (WHERE {both}) AS BIGINT) AS n_pairs FROM {TRAIN}")


CORRELATION_MATRIX_SQL = _union([_corr_sql(a, b) for a in NUMERIC_COLUMNS for b in NUMERIC_COLUMNS])

RANKED_CORRELATIONS_SQL = f"""
WITH m AS ({_union([_corr_sql(a, b) for i, a in enumerate(NUMERIC_COLUMNS) for b in NUMERIC_COLUMNS[i + 1:]])}),
o AS (SELECT *, abs(corr) AS abs_corr,
      list_position({NUMERIC_COLUMNS!r}::VARCHAR[], col_a) AS ia,
      list_position({NUMERIC_COLUMNS!r}::VARCHAR[], col_b) AS ib FROM m)
SELECT col_a, col_b, corr, abs_corr,
       CAST(row_number() OVER (ORDER BY abs_corr DESC, ia, ib) AS BIGINT) AS rank
FROM o WHERE corr IS NOT NULL AND abs_corr > 0.1
"""

CROSSTAB_PERCENT_SQL = f"""
WITH r AS (SELECT CASE WHEN cabin IS NULL OR cabin = '' THEN 'M' ELSE substr(cabin, 1, 1) END AS deck,
                  pclass FROM {BOTH}),
c AS (SELECT deck, pclass, count(*) AS n FROM r GROUP BY 1, 2),
g AS (SELECT d.deck, p.pclass FROM (SELECT DISTINCT deck FROM r) d,
      (VALUES (1), (2), (3)) p(pclass))
SELECT g.deck, CAST(g.pclass AS BIGINT) AS pclass, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       100.0 * coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER (PARTITION BY g.deck) AS percent
FROM g LEFT JOIN c ON g.deck = c.deck AND g.pclass = c.pclass
"""

LEADERBOARD_SCORE_HISTOGRAM_SQL = """
WITH b AS (SELECT CAST(round(score, 5) AS DECIMAL(12, 5)) AS s FROM leaderboard
           WHERE score IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY submission_id) = 1),
k AS (SELECT least(CAST(floor((s - 0.40) / 0.01) AS BIGINT) + 1, 60) AS bin FROM b
      WHERE s >= 0.40 AND s <= 1.00),
c AS (SELECT bin, count(*) AS n FROM k GROUP BY bin)
SELECT g.bin, CAST(0.40 + 0.01 * (g.bin - 1) AS DOUBLE) AS lo, CAST(0.40 + 0.01 * g.bin AS DOUBLE) AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       coalesce(c.n, 0) / ((SELECT count(*) FROM k) * 0.01) AS density
FROM (SELECT range AS bin FROM range(1, 61)) g LEFT JOIN c ON g.bin = c.bin
"""

FARE_MEDIAN_BY_GROUP_SQL = f"""
SELECT pclass, parch, sibsp, median(fare) AS median_fare, CAST(count(fare) AS BIGINT) AS n_fares,
       CAST(count(*) AS BIGINT) AS n_rows
FROM {BOTH} GROUP BY 1, 2, 3
"""

_ALL_ROWS = ("(SELECT passenger_id, pclass, name, ticket, cabin FROM train_passengers "
             "UNION ALL SELECT passenger_id, pclass, name, ticket, cabin FROM test_passengers)")

TICKET_DISTINCT_PASSENGERS_SQL = f"""
SELECT ticket, CAST(count(DISTINCT passenger_id) AS BIGINT) AS n_passengers,
       CAST(count(DISTINCT {sql_last_name()}) AS BIGINT) AS n_surnames
FROM {_ALL_ROWS} GROUP BY ticket
"""

TICKET_FIRST_CABIN_SQL = """
SELECT ticket, arg_min(cabin, passenger_id) FILTER (WHERE cabin IS NOT NULL) AS first_cabin,
       CAST(count(DISTINCT passenger_id) FILTER (WHERE cabin IS NOT NULL) AS BIGINT) AS n_with_cabin
FROM train_passengers GROUP BY ticket
"""

TOP_FARES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY fare DESC, passenger_id) AS BIGINT) AS rank,
       passenger_id, name, ticket, fare
FROM {TRAIN} WHERE fare IS NOT NULL ORDER BY fare DESC, passenger_id LIMIT 100
"""

SHARED_TICKETS_SQL = """
SELECT a.ticket, a.n AS n_train, b.n AS n_test FROM
 (SELECT ticket, CAST(count(DISTINCT passenger_id) AS BIGINT) AS n FROM train_passengers GROUP BY 1) a
 JOIN (SELECT ticket, CAST(count(DISTINCT passenger_id) AS BIGINT) AS n FROM test_passengers GROUP BY 1) b
 ON a.ticket = b.ticket
"""

OUTCOME_EFFECT_SQL = f"""
WITH e AS (SELECT quantile_cont(fare, [0.2, 0.4, 0.6, 0.8]) AS q FROM {TRAIN}),
b AS (SELECT t.*, CASE WHEN fare IS NOT NULL THEN
        CAST(len(list_filter(list_distinct(e.q), lambda x: x < fare)) AS BIGINT) END AS fare_bin
      FROM {TRAIN} t, e)
SELECT pclass, sex, fare_bin, avg(survived) AS survival_rate, CAST(count(*) AS BIGINT) AS n
FROM b GROUP BY 1, 2, 3
"""

_QUINTILES = "[0.2, 0.4, 0.6, 0.8]"


def _bin_sql(value: str, edges: str) -> str:
    """Number of distinct edges strictly below the value; null for a null value."""
    return (f"CASE WHEN {value} IS NOT NULL THEN CAST(len(list_filter(list_distinct({edges}), "
            f"lambda x: x < {value})) AS BIGINT) END")


OUTCOME_EFFECT_MULTI_SQL = f"""
WITH e AS (SELECT quantile_cont(age, {_QUINTILES}) AS age, quantile_cont(fare, {_QUINTILES}) AS fare
           FROM {TRAIN}),
b AS (SELECT t.pclass, t.sex, t.survived, {_bin_sql('t.age', 'e.age')} AS age_bin,
             {_bin_sql('t.fare', 'e.fare')} AS fare_bin
      FROM {TRAIN} t, e)
SELECT pclass, sex, age_bin, fare_bin, avg(survived) AS survival_rate, CAST(count(*) AS BIGINT) AS n
FROM b GROUP BY ALL
"""

FEATURE_OUTCOME_EFFECTS_SQL = f"""
WITH e AS (SELECT quantile_cont(age, {_QUINTILES}) AS age, quantile_cont(fare, {_QUINTILES}) AS fare
           FROM {TRAIN}),
b AS (SELECT t.sex, CAST(t.pclass AS VARCHAR) AS pclass, CAST({_bin_sql('t.age', 'e.age')} AS VARCHAR) AS age,
             CAST(t.sibsp AS VARCHAR) AS sibsp, CAST(t.parch AS VARCHAR) AS parch,
             CAST({_bin_sql('t.fare', 'e.fare')} AS VARCHAR) AS fare, t.survived
      FROM {TRAIN} t, e),
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS level, survived FROM b"
                          for c in ["sex", "pclass", "age", "sibsp", "parch", "fare"])})
SELECT feature, level, avg(survived) AS survival_rate, CAST(count(*) AS BIGINT) AS n
FROM l GROUP BY ALL
"""


def _kde_sql(values_sql: str, by: str, grid: int = 200) -> str:
    """Gaussian densities per group ``grp`` of ``val`` on one grid over all values."""
    return f"""
WITH v AS ({values_sql}),
r AS (SELECT min(val) AS lo, max(val) AS hi FROM v),
g AS (SELECT CAST(i AS BIGINT) AS grid_index,
             CASE WHEN i = {grid - 1} THEN hi ELSE lo + i * ((hi - lo) / {grid - 1}) END AS x
      FROM range({grid}) t(i), r),
s AS (SELECT grp, count(*) AS n, stddev_samp(val) * pow(count(*), -0.2) AS h FROM v GROUP BY grp)
SELECT s.grp AS {by}, g.grid_index, g.x,
       sum(exp(-pow((g.x - v.val) / s.h, 2) / 2)) / (s.n * s.h * sqrt(2 * pi())) AS density
FROM v JOIN s ON v.grp = s.grp CROSS JOIN g
GROUP BY s.grp, g.grid_index, g.x, s.n, s.h"""


FARE_KERNEL_DENSITY_SQL = _kde_sql(f"SELECT survived AS grp, fare AS val FROM {TRAIN} WHERE fare IS NOT NULL",
                                   "survived")

KERNEL_DENSITY_BY_SPLIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, * FROM ("
    + _kde_sql(f"SELECT origin AS grp, {c} AS val FROM {BOTH} WHERE {c} IS NOT NULL", "origin") + ")"
    for c in ("age", "fare"))

DESCRIBE_PASSENGERS_SQL = _union(
    [f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n_count, "
     f"CAST(count(*) - count({c}) AS BIGINT) AS n_null, avg({c}) AS mean, stddev_samp({c}) AS std, "
     f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
     f"quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max, NULL::BIGINT AS n_unique, "
     f"NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM {TRAIN}"
     for c in ["passenger_id", "survived", "pclass", "age", "sibsp", "parch", "fare"]] +
    [f"SELECT '{c}', CAST(count({c}) AS BIGINT), CAST(count(*) - count({c}) AS BIGINT), NULL, NULL, NULL, "
     f"NULL, NULL, NULL, NULL, CAST(count(DISTINCT {c}) AS BIGINT), "
     f"(SELECT {c} FROM {TRAIN} WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), "
     f"(SELECT CAST(count(*) AS BIGINT) FROM {TRAIN} WHERE {c} IS NOT NULL GROUP BY {c} "
     f"ORDER BY count(*) DESC LIMIT 1) FROM {TRAIN}"
     for c in ["name", "sex", "ticket", "cabin", "embarked"]])

SQL_ORACLES = {
    "missing_counts": MISSING_COUNTS_SQL,
    "value_counts": VALUE_COUNTS_SQL,
    "pairwise_outcome_rates": PAIRWISE_OUTCOME_RATES_SQL,
    "class_counts_by_feature": CLASS_COUNTS_BY_FEATURE_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "ranked_correlations": RANKED_CORRELATIONS_SQL,
    "crosstab_percent": CROSSTAB_PERCENT_SQL,
    "leaderboard_score_histogram": LEADERBOARD_SCORE_HISTOGRAM_SQL,
    "fare_median_by_group": FARE_MEDIAN_BY_GROUP_SQL,
    "ticket_distinct_passengers": TICKET_DISTINCT_PASSENGERS_SQL,
    "ticket_first_cabin": TICKET_FIRST_CABIN_SQL,
    "top_fares": TOP_FARES_SQL,
    "shared_tickets": SHARED_TICKETS_SQL,
    "outcome_effect": OUTCOME_EFFECT_SQL,
    "outcome_effect_multi": OUTCOME_EFFECT_MULTI_SQL,
    "feature_outcome_effects": FEATURE_OUTCOME_EFFECTS_SQL,
    "fare_kernel_density": FARE_KERNEL_DENSITY_SQL,
    "kernel_density_by_split": KERNEL_DENSITY_BY_SPLIT_SQL,
    "describe_passengers": DESCRIBE_PASSENGERS_SQL,
}
