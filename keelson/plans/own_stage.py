"""A user's own fitted stage between the library's stages.

``TicketShare`` shows all that such a stage needs: an estimator that learns from the
training rows, and a fitted stage that keeps what was learned and extends the plan.
It is saved and loaded with the chain, from any module that Python can import.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.base import FittedStage, StageEstimator, fit_chain, materialise
from keelson.operators.encoders import Standardise
from keelson.operators.imputers import GroupMedianImputer
from keelson.operators.joins import hot_key_hashes, lookup_join
from keelson.plans import sql as Q
from keelson.session import scratch_path
from keelson.sources.tables import passengers


class TicketShareModel(FittedStage):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = lookup_join(dataset, self.lookups["tickets"], "ticket", hot_hashes=self.state["hot"])
        return (out.withColumn("fare_per_person", F.col("fare") / F.coalesce("ticket_holders", F.lit(1)))
                .drop("ticket_holders"))


class TicketShare(StageEstimator):
    """Learns how many passengers hold each ticket; adds ``fare_per_person``, a holder's part of the fare.

    A ticket that was not in the training rows counts as held by one.
    """

    def _fit(self, dataset: DataFrame) -> TicketShareModel:
        tickets = materialise(dataset.where("ticket IS NOT NULL").groupBy("ticket")
                              .agg(F.count(F.lit(1)).alias("ticket_holders")))
        return TicketShareModel(state={"hot": hot_key_hashes(tickets, "ticket", "ticket_holders")},
                                lookups={"tickets": tickets})


def fare_per_person(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Standardised fares and fares per ticket holder, from a saved and reloaded chain with an own stage."""
    path = f"{out_dir or scratch_path(spark, 'own_stage')}/chain"
    train, test = passengers(spark, data_dir, "train"), passengers(spark, data_dir, "test")
    stages = [GroupMedianImputer("fare", ["pclass", "parch", "sibsp"]), TicketShare(),
              Standardise(["fare", "fare_per_person"])]
    fit_chain(stages, train).write().save(path)
    rows = train.drop("survived").unionByName(test)
    return PipelineModel.load(path).transform(rows).select("passenger_id", "fare", "fare_per_person")


FARE_PER_PERSON_SQL = f"""
WITH m AS (SELECT pclass, parch, sibsp, median(fare) AS mid FROM {Q.TRAIN} GROUP BY ALL),
k AS (SELECT ticket, count(*) AS holders FROM {Q.TRAIN} WHERE ticket IS NOT NULL GROUP BY ticket),
r AS (SELECT b.passenger_id, b.origin, coalesce(b.fare, m.mid) AS f, coalesce(b.fare, m.mid) / coalesce(k.holders, 1) AS p
      FROM {Q.BOTH} b LEFT JOIN m ON b.pclass = m.pclass AND b.parch = m.parch AND b.sibsp = m.sibsp
      LEFT JOIN k ON b.ticket = k.ticket),
s AS (SELECT avg(f) AS mf, stddev_samp(f) AS sf, avg(p) AS mp, stddev_samp(p) AS sp FROM r WHERE origin = 'train')
SELECT passenger_id, (f - mf) / sf AS fare, (p - mp) / sp AS fare_per_person FROM r, s
"""

SQL_ORACLES = {"fare_per_person": FARE_PER_PERSON_SQL}
