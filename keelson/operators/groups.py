"""Surname groups of women and boys, and the group-fate rule.

Women and boys of one family tend to share their fate.  A passenger's group
is the surname (by the pattern convention) of a woman or boy, with men and
surnames seen only once in training sent to the catch-all 'noGroup'.  An
ungrouped woman or boy can then borrow the group of the first training
passenger on the same ticket (one hop).  The group-fate rule predicts from
the group's training survival rate.

All group statistics are aggregated first, written once and joined back with
hot keys salted: 'noGroup' holds most rows, and common surnames many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.names import pattern_surname, pattern_title
from keelson.functions.titles import woman_boy_man_by_title
from keelson.operators.base import FittedStage, StageEstimator, materialise
from keelson.operators.joins import hot_key_hashes, lookup_join

NO_GROUP = "noGroup"


def with_title_class(df: DataFrame, name_col: str = "name") -> DataFrame:
    """Add ``title_class`` (woman/boy/man by pattern title) and ``surname``."""
    return df.withColumns({
        "title_class": woman_boy_man_by_title(pattern_title(name_col)),
        "surname": pattern_surname(name_col),
    })


def _cohort_value(df: DataFrame) -> Column:
    return F.when(F.col("title_class") == "man", F.lit(NO_GROUP)).otherwise(F.col("surname"))


def fit_surname_frequency(train: DataFrame) -> DataFrame:
    """Training frequency of each cohort value ('noGroup' counted as a value)."""
    return (with_title_class(train).select(_cohort_value(train).alias("cohort_value"))
            .where(F.col("cohort_value").isNotNull())
            .groupBy("cohort_value").agg(F.count(F.lit(1)).alias("value_freq")))


def apply_surname_groups(df: DataFrame, freq: DataFrame, hot_hashes: list = ()) -> DataFrame:
    """Add ``title_class``, ``surname`` and ``surname_group`` from fitted frequencies."""
    x = with_title_class(df)
    x = x.withColumn("cohort_value", _cohort_value(x))
    x = lookup_join(x, freq, "cohort_value", hot_values=[NO_GROUP], hot_hashes=hot_hashes)
    grp = F.when(F.col("value_freq") > 1, F.col("cohort_value")).otherwise(F.lit(NO_GROUP))
    return x.withColumn("surname_group", grp).drop("cohort_value", "value_freq")


def fit_ticket_first_group(train_grouped: DataFrame, id_col: str = "passenger_id") -> DataFrame:
    """Group of the training row with the smallest id on each ticket, with ticket size."""
    return (train_grouped.groupBy("ticket")
            .agg(F.min_by("surname_group", id_col).alias("first_group"),
                 F.count(F.lit(1)).alias("ticket_rows")))


def apply_ticket_repair(df: DataFrame, first: DataFrame, hot_hashes: list = ()) -> DataFrame:
    """Ungrouped women and boys take the first training group of their ticket.

    Only the rows that need repair are joined, so the many grouped rows and
    men never enter the shuffle; hot tickets are salted by their size.
    """
    needs = (F.col("title_class") != "man") & (F.col("surname_group") == NO_GROUP)
    todo = df.where(needs)
    keep = df.where(~needs)
    fixed = (lookup_join(todo, first, "ticket", hot_hashes=hot_hashes)
             .withColumn("surname_group", F.coalesce("first_group", "surname_group"))
             .drop("first_group", "ticket_rows"))
    return keep.unionByName(fixed)


def group_fate_prediction(title_class: str = "title_class", rate: str = "group_rate") -> Column:
    """Woman with rate 0 gives 0; boy with rate 1 gives 1; other woman 1; else 0."""
    tc, r = F.col(title_class), F.col(rate)
    return (F.when((tc == "woman") & (r == 0), 0)
            .when((tc == "boy") & (r == 1), 1)
            .when(tc == "woman", 1)
            .otherwise(0).cast("bigint"))


def fit_group_rates(train_grouped: DataFrame, label: str = "survived") -> DataFrame:
    return (train_grouped.groupBy("surname_group")
            .agg(F.avg(F.col(label).cast("double")).alias("group_rate"),
                 F.count(F.lit(1)).alias("group_rows")))


class SurnameGroupsModel(FittedStage):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = apply_surname_groups(dataset, self.lookups["surname_freq"], self.state.get("hot_surnames", []))
        if self.state.get("repair", True):
            out = apply_ticket_repair(out, self.lookups["ticket_first_group"], self.state.get("hot", []))
        return out


class SurnameGroups(StageEstimator):
    """Estimator of surname groups; ``repair=True`` adds the one-hop ticket repair."""

    def __init__(self, repair: bool = True):
        super().__init__(repair=repair)

    def _fit(self, dataset: DataFrame) -> SurnameGroupsModel:
        freq = materialise(fit_surname_frequency(dataset))
        state = {"repair": self.config["repair"], "hot_surnames": hot_key_hashes(freq, "cohort_value", "value_freq")}
        lookups = {"surname_freq": freq}
        if self.config["repair"]:
            first = materialise(fit_ticket_first_group(apply_surname_groups(dataset, freq, state["hot_surnames"])))
            lookups["ticket_first_group"] = first
            state["hot"] = hot_key_hashes(first, "ticket", "ticket_rows")
        return SurnameGroupsModel(state=state, lookups=lookups)


def group_fate_scores(train: DataFrame, rows: DataFrame, repair: bool = True) -> DataFrame:
    """Groups fitted on ``train`` and group-fate predictions for ``rows``.

    Adds title_class, surname, surname_group, group_rate and prediction.
    """
    # Three fits read the training rows; they are written once, pruned to
    # the columns the groups and rates use.
    train = materialise(train.select("passenger_id", "name", "ticket", "survived"))
    model = SurnameGroups(repair=repair).fit(train)
    rates = materialise(fit_group_rates(model.transform(train)))
    scored = lookup_join(model.transform(rows), rates, "surname_group", hot_values=[NO_GROUP],
                         hot_hashes=hot_key_hashes(rates, "surname_group", "group_rows"))
    return scored.withColumn("prediction", group_fate_prediction()).drop("group_rows")
