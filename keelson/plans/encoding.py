"""Encodings, bins and scalings fitted on training passengers and applied to all."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import features as X
from keelson.functions.names import family_key, honorific
from keelson.functions.random import hash_uniform
from keelson.operators.base import materialise
from keelson.operators.encoders import (DenseCodes, LevelEncoder, OneHot, QuantileBins,
                                        Standardise)
from keelson.operators.quantiles import interpolated_quantiles_many, qcut
from keelson.operators.target import (GroupOutcomeRates, OrderedTargetCodes, apply_shared_rate,
                                      earlier_label_codes, frequency, shared_key_rates)
from keelson.plans import sql as Q
from keelson.sources.tables import both_passengers, passengers

FEATURES = ["pclass", "age", "sibsp", "parch", "fare"]


def _train_test(spark, data_dir):
    return passengers(spark, data_dir, "train"), passengers(spark, data_dir, "test")


def _all(train, test):
    return train.drop("survived").unionByName(test)


def encode_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _train_test(spark, data_dir)
    model = LevelEncoder("embarked", threshold=20, output="categorical").fit(train)
    return model.transform(_all(train, test)).select("passenger_id", "embarked_categorical")


def encode_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _train_test(spark, data_dir)
    model = LevelEncoder("sibsp", threshold=20, output="numeric").fit(train)
    return model.transform(_all(train, test)).select("passenger_id", "sibsp_numeric")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = both_passengers(spark, data_dir).select("passenger_id", "sex", "embarked", "ticket")
    model = DenseCodes(["sex", "embarked", "ticket"]).fit(rows)
    return model.transform(rows).select("passenger_id", "sex_code", "embarked_code", "ticket_code")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = both_passengers(spark, data_dir).withColumn("embarked", F.coalesce("embarked", F.lit("S")))
    model = OneHot(["pclass", "sex", "embarked"]).fit(rows)
    out = model.transform(rows)
    cols = [c for c in out.columns if c.split("_")[0] in ("pclass", "sex", "embarked") and c[-1].isdigit()]
    return out.select("passenger_id", *cols)


def fitted_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _train_test(spark, data_dir)
    model = QuantileBins("fare", bin_count=10, fill=-1).fit(train)
    return model.transform(_all(train, test)).select("passenger_id", "fare_binned")


def qcut_columns(df: DataFrame, specs: dict[str, int]) -> DataFrame:
    """Equal-frequency right-closed bins (index, lower and upper edge) per column."""
    probs = sorted({Fraction(k, q) for q in specs.values() for k in range(q + 1)})
    # One aggregation finds the edges of every column at the union of their probabilities.
    found = interpolated_quantiles_many(df, list(specs), probs)
    cols = {}
    for c, q in specs.items():
        at = dict(zip(probs, found[c]))
        edges = [at[Fraction(k, q)] for k in range(q + 1)] if found[c] else []
        cols.update(qcut(c, edges, c))
    return df.withColumns(cols)


def qcut_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = both_passengers(spark, data_dir)
    out = qcut_columns(rows, {"fare": 13, "age": 10})
    return out.select("passenger_id", "fare_bin", "fare_lo", "fare_hi", "age_bin", "age_lo", "age_hi")


def _scaled(spark, data_dir, ddof):
    train, test = _train_test(spark, data_dir)
    model = Standardise(FEATURES, ddof=ddof).fit(train)
    return model.transform(_all(train, test)).select("passenger_id", *[F.col(c).cast("double") for c in FEATURES])


def standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(spark, data_dir, 1)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scaled(spark, data_dir, 0)


def group_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _train_test(spark, data_dir)
    flag = X.is_woman_or_boy("sex", honorific("name"))
    train = train.withColumn("is_woman_or_boy", flag)
    rows = _all(train, test.withColumn("is_woman_or_boy", flag))
    model = GroupOutcomeRates(["ticket"], suffix="Ticket").fit(train)
    out = model.transform(rows)
    return out.select("passenger_id", *[c for c in out.columns if c.endswith("_Ticket")])


def shared_key_features(train: DataFrame, test: DataFrame) -> DataFrame:
    """Family and ticket median-survival encodings for all rows, with flags and blends.

    Inputs are one row per passenger; the result covers both tables.  Of their columns it keeps
    the id, the label and the ticket, as the rows are shuffled and written on the way.
    """
    def prep(df):
        kept = [c for c in ("passenger_id", "survived", "ticket") if c in df.columns]
        return df.select(*kept, family_key("name").alias("family"), X.family_size().alias("family_size"))
    train, test = prep(train), prep(test)
    rows = train.withColumn("origin", F.lit("train")).unionByName(
        test.withColumn("origin", F.lit("test")), allowMissingColumns=True)
    # Later steps read the keyed rows several times (rates, hot keys, joins),
    # so they are written once instead of recomputed from the raw tables.
    rows = materialise(frequency(rows, "ticket", "ticket_frequency"))
    tr = rows.where(F.col("origin") == "train")
    te = rows.where(F.col("origin") == "test")
    mean_label = tr.agg(F.avg(F.col("survived").cast("double"))).collect()[0][0]
    fam = shared_key_rates(tr, te, "family", "family_size")
    tic = shared_key_rates(tr, te, "ticket", "ticket_frequency")
    out = apply_shared_rate(rows, fam, "family", mean_label, "family_survival_rate", "family_has_rate")
    out = apply_shared_rate(out, tic, "ticket", mean_label, "ticket_survival_rate", "ticket_has_rate")
    return out.withColumns({
        "survival_rate": (F.col("family_survival_rate") + F.col("ticket_survival_rate")) / 2,
        "survival_rate_na": (F.col("family_has_rate") + F.col("ticket_has_rate")) / 2.0,
    })


def shared_key_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _train_test(spark, data_dir)
    out = shared_key_features(train, test)
    return out.select("passenger_id", "family_survival_rate", "family_has_rate", "ticket_survival_rate",
                      "ticket_has_rate", "survival_rate", "survival_rate_na")


def ordered_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets and families coded by the outcomes of earlier passengers in a random order.

    So keys with many levels can feed a model without any passenger's own outcome leaking in.
    Test passengers are coded by all training passengers.
    """
    train, test = (rows.withColumn("family", family_key("name")) for rows in _train_test(spark, data_dir))
    train = materialise(train.select("passenger_id", "survived", "ticket", "family", hash_uniform(123, "passenger_id").alias("random")))
    known, new = train, test.select("passenger_id", "ticket", "family")
    for key in ("ticket", "family"):
        known = earlier_label_codes(known, key, "random", output=f"{key}_code")
        new = OrderedTargetCodes(key).fit(train).transform(new)
    columns = ["passenger_id", "ticket_code", "family_code"]
    return (known.select(F.lit("train").alias("origin"), *columns)
            .unionByName(new.select(F.lit("test").alias("origin"), *columns)))


# ---------------------------------------------------------------- statements of the results

def _level_code_sql(col: str, cast: str, fill: str) -> str:
    return f"""
WITH l AS (SELECT {col} AS v, CAST(row_number() OVER (ORDER BY {col}) - 1 AS {cast}) AS code
           FROM (SELECT DISTINCT {col} FROM {Q.TRAIN} WHERE {col} IS NOT NULL))
SELECT b.passenger_id, coalesce(l.code, {fill}) AS {col}_{'categorical' if cast == 'VARCHAR' else 'numeric'}
FROM {Q.BOTH} b LEFT JOIN l ON b.{col} = l.v
"""


ENCODE_CATEGORICAL_SQL = _level_code_sql("embarked", "VARCHAR", "'-1'")
ENCODE_NUMERIC_SQL = _level_code_sql("sibsp", "BIGINT", "-1")

LABEL_ENCODE_SQL = f"""
SELECT passenger_id,
  CASE WHEN sex IS NOT NULL THEN CAST(dense_rank() OVER (PARTITION BY sex IS NULL ORDER BY sex) - 1 AS BIGINT) END
    AS sex_code,
  CASE WHEN embarked IS NOT NULL THEN CAST(dense_rank() OVER (PARTITION BY embarked IS NULL ORDER BY embarked) - 1
    AS BIGINT) END AS embarked_code,
  CASE WHEN ticket IS NOT NULL THEN CAST(dense_rank() OVER (PARTITION BY ticket IS NULL ORDER BY ticket) - 1
    AS BIGINT) END AS ticket_code
FROM {Q.BOTH}
"""

ONE_HOT_ENCODE_SQL = f"""
SELECT passenger_id,
  CAST(pclass = 1 AS BIGINT) AS pclass_1, CAST(pclass = 2 AS BIGINT) AS pclass_2, CAST(pclass = 3 AS BIGINT) AS pclass_3,
  CAST(sex = 'female' AS BIGINT) AS sex_1, CAST(sex = 'male' AS BIGINT) AS sex_2,
  CAST(coalesce(embarked, 'S') = 'C' AS BIGINT) AS embarked_1, CAST(coalesce(embarked, 'S') = 'Q' AS BIGINT) AS embarked_2,
  CAST(coalesce(embarked, 'S') = 'S' AS BIGINT) AS embarked_3
FROM {Q.BOTH}
"""

FITTED_QUANTILE_BINS_SQL = f"""
WITH f AS (SELECT fare, row_number() OVER (ORDER BY fare) AS r, count(*) OVER () AS n
           FROM {Q.TRAIN} WHERE fare IS NOT NULL),
c AS (SELECT DISTINCT f.fare AS cut FROM f, (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS p) ps
      WHERE f.r = ceil(round(ps.p * f.n, 6)))
SELECT b.passenger_id, CAST(CASE WHEN b.fare IS NULL THEN -1
                                 ELSE (SELECT count(*) FROM c WHERE c.cut < b.fare) END AS BIGINT) AS fare_binned
FROM {Q.BOTH} b
"""


def _qcut_sql(col: str, q: int) -> str:
    probs = ", ".join(str(k / q) for k in range(q + 1))
    return f"""
{col}_e AS (SELECT list_sort(list_distinct(quantile_cont({col}, [{probs}]))) AS e FROM {Q.BOTH}),
{col}_b AS (SELECT passenger_id, CASE WHEN {col} IS NOT NULL THEN
              CAST(len(list_filter(e[2:len(e) - 1], lambda x: x < {col})) AS BIGINT) END AS bin, e
            FROM {Q.BOTH}, {col}_e)"""


QCUT_BINS_SQL = f"""
WITH {_qcut_sql("fare", 13)}, {_qcut_sql("age", 10)}
SELECT f.passenger_id, f.bin AS fare_bin, f.e[f.bin + 1] AS fare_lo, f.e[f.bin + 2] AS fare_hi,
       a.bin AS age_bin, a.e[a.bin + 1] AS age_lo, a.e[a.bin + 2] AS age_hi
FROM fare_b f JOIN age_b a ON f.passenger_id = a.passenger_id
"""


def _scale_sql(sd: str) -> str:
    stats = ", ".join(f"avg({c}) AS m_{c}, {sd}({c}) AS s_{c}" for c in FEATURES)
    cols = ", ".join(f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 "
                     f"ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in FEATURES)
    return f"SELECT passenger_id, {cols} FROM {Q.BOTH}, (SELECT {stats} FROM {Q.TRAIN})"


STANDARDISE_SQL = _scale_sql("stddev_samp")
STANDARD_SCALE_SQL = _scale_sql("stddev_pop")

GROUP_OUTCOME_RATES_SQL = f"""
WITH r AS (SELECT *, {Q.woman_or_boy()} AS f FROM {Q.BOTH}),
g AS (SELECT ticket, count(DISTINCT passenger_id) AS n, sum(survived) AS s, sum(f) AS c,
             sum(CASE WHEN f = 1 THEN survived ELSE 0 END) AS cs
      FROM r WHERE origin = 'train' GROUP BY ticket HAVING count(DISTINCT passenger_id) > 1)
SELECT r.passenger_id, CAST(g.n AS BIGINT) AS FamilyCount_Ticket, CAST(g.s AS BIGINT) AS FamilySurvivedCount_Ticket,
       CAST(g.c - r.f AS BIGINT) AS FamilyWomanOrBoyCount_Ticket,
       CAST(g.cs AS BIGINT) AS FamilyWomanOrBoySurvivedCount_Ticket,
       CASE WHEN g.n IS NULL THEN NULL WHEN g.c - r.f + 1 = 0 THEN 0.0 ELSE g.cs / (g.c - r.f + 1) END
         AS FamilyWomanOrBoySurvivedRate_Ticket,
       CASE WHEN g.n IS NULL THEN NULL ELSE g.s / (g.n + 1) END AS FamilySurvivedRate_Ticket
FROM r LEFT JOIN g ON r.ticket = g.ticket
"""

SHARED_KEY_TARGET_ENCODE_SQL = f"""
WITH r AS (SELECT *, regexp_replace(regexp_replace(split_part(split_part(name, '(', 1), ',', 1),
                     '[!-/:-@\\[-`{{-~]', '', 'g'), '^\\s+|\\s+$', '', 'g') AS family,
                  sibsp + parch + 1 AS family_size, count(*) OVER (PARTITION BY ticket) AS ticket_frequency
           FROM {Q.BOTH}),
m AS (SELECT avg(survived) AS mean_label FROM r WHERE origin = 'train'),
fam AS (SELECT family, median(survived) AS rate FROM r WHERE origin = 'train' GROUP BY family
        HAVING median(family_size) > 1 AND family IN (SELECT family FROM r WHERE origin = 'test')),
tic AS (SELECT ticket, median(survived) AS rate FROM r WHERE origin = 'train' GROUP BY ticket
        HAVING median(ticket_frequency) > 1 AND ticket IN (SELECT ticket FROM r WHERE origin = 'test')),
x AS (SELECT r.passenger_id, coalesce(fam.rate, m.mean_label) AS family_survival_rate,
             CAST(fam.rate IS NOT NULL AS BIGINT) AS family_has_rate,
             coalesce(tic.rate, m.mean_label) AS ticket_survival_rate,
             CAST(tic.rate IS NOT NULL AS BIGINT) AS ticket_has_rate
      FROM r CROSS JOIN m LEFT JOIN fam ON r.family = fam.family LEFT JOIN tic ON r.ticket = tic.ticket)
SELECT *, (family_survival_rate + ticket_survival_rate) / 2 AS survival_rate,
       (family_has_rate + ticket_has_rate) / 2.0 AS survival_rate_na FROM x
"""

_EARLIER = f"ORDER BY {Q.uniform(123)}, passenger_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
ORDERED_TARGET_ENCODE_SQL = f"""
WITH r AS (SELECT *, regexp_replace(regexp_replace(split_part(split_part(name, '(', 1), ',', 1),
                     '[!-/:-@\\[-`{{-~]', '', 'g'), '^\\s+|\\s+$', '', 'g') AS family FROM {Q.BOTH}),
t AS (SELECT ticket, count(*) AS n, sum(survived) AS s FROM r WHERE origin = 'train' GROUP BY ticket),
f AS (SELECT family, count(*) AS n, sum(survived) AS s FROM r WHERE origin = 'train' GROUP BY family)
SELECT origin, passenger_id,
       (coalesce(sum(survived) OVER (PARTITION BY ticket {_EARLIER}), 0) + 0.5)
         / (count(*) OVER (PARTITION BY ticket {_EARLIER}) + 1) AS ticket_code,
       (coalesce(sum(survived) OVER (PARTITION BY family {_EARLIER}), 0) + 0.5)
         / (count(*) OVER (PARTITION BY family {_EARLIER}) + 1) AS family_code
FROM r WHERE origin = 'train'
UNION ALL
SELECT origin, passenger_id, (coalesce(t.s, 0) + 0.5) / (coalesce(t.n, 0) + 1), (coalesce(f.s, 0) + 0.5) / (coalesce(f.n, 0) + 1)
FROM r LEFT JOIN t ON r.ticket = t.ticket LEFT JOIN f ON r.family = f.family WHERE origin = 'test'
"""

SQL_ORACLES = {
    "ordered_target_encode": ORDERED_TARGET_ENCODE_SQL,
    "encode_categorical": ENCODE_CATEGORICAL_SQL,
    "encode_numeric": ENCODE_NUMERIC_SQL,
    "label_encode": LABEL_ENCODE_SQL,
    "one_hot_encode": ONE_HOT_ENCODE_SQL,
    "fitted_quantile_bins": FITTED_QUANTILE_BINS_SQL,
    "qcut_bins": QCUT_BINS_SQL,
    "standardise": STANDARDISE_SQL,
    "standard_scale": STANDARD_SCALE_SQL,
    "group_outcome_rates": GROUP_OUTCOME_RATES_SQL,
    "shared_key_target_encode": SHARED_KEY_TARGET_ENCODE_SQL,
}
