"""Base classes for fitted stages.

A stage is a ``pyspark.ml`` Estimator whose ``fit`` runs bounded
aggregations and returns a Model.  The Model's state has three parts:

* small values (level lists, cut points, means) kept as JSON and inlined into
  the transform as literals,
* lookup tables keyed by a group, kept as DataFrames, materialised with a
  reliable checkpoint at fit time and saved as parquet with the model, and
* fitted models of other stages, saved inside this one's folder.

Transforms only extend the lazy plan; they never run an action, so fitted
stages also apply to streaming DataFrames.
"""

from __future__ import annotations

import json
from typing import Callable

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.util import (DefaultParamsReader, DefaultParamsWriter, MLReadable,
                             MLReader, MLWritable, MLWriter)
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class FittedStage(Model, MLWritable, MLReadable):
    """A fitted stage holding JSON-able ``state``, DataFrame ``lookups`` and fitted ``models``."""

    def __init__(self, state: dict | None = None, lookups: dict[str, DataFrame] | None = None,
                 models: dict[str, Model] | None = None):
        super().__init__()
        self.state = dict(state or {})
        self.lookups = dict(lookups or {})
        self.models = dict(models or {})

    def write(self) -> MLWriter:
        return _FittedStageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _FittedStageReader(cls)


class _FittedStageWriter(MLWriter):
    def __init__(self, instance: FittedStage):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        sc = self.sparkSession.sparkContext
        DefaultParamsWriter.saveMetadata(
            self.instance, path, sc,
            extraMetadata={"state": json.dumps(self.instance.state),
                           "lookupNames": sorted(self.instance.lookups),
                           "modelNames": sorted(self.instance.models)})
        for name, df in self.instance.lookups.items():
            df.write.mode("overwrite").parquet(f"{path}/lookups/{name}")
        for name, model in self.instance.models.items():
            model.write().overwrite().save(f"{path}/models/{name}")


class _FittedStageReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str):
        sc = self.sparkSession.sparkContext
        metadata = DefaultParamsReader.loadMetadata(path, sc)
        state = json.loads(metadata["state"])
        lookups = {name: self.sparkSession.read.parquet(f"{path}/lookups/{name}")
                   for name in metadata.get("lookupNames", [])}
        models = {name: DefaultParamsReader.loadParamsInstance(f"{path}/models/{name}", sc)
                  for name in metadata.get("modelNames", [])}
        instance = self.cls(state=state, lookups=lookups, models=models)
        instance._resetUid(metadata["uid"])
        return instance


class StageEstimator(Estimator):
    """An Estimator configured by plain keyword arguments kept in ``self.config``."""

    def __init__(self, **config):
        super().__init__()
        self.config = config

    def copy(self, extra=None):
        return type(self)(**self.config)


ROWS_PER_PART = 100_000


def fixed_layout(df: DataFrame, id_col: str = "passenger_id") -> DataFrame:
    """The same rows, written in an order and in partitions that depend on their ids and number alone.

    Tree learners draw their samples by a row's partition and place in it.  On rows laid out
    this way the same data and seed give the same model, however the rows arrived.
    """
    parts = max(8, -(-df.count() // ROWS_PER_PART))
    return materialise(df.repartition(parts, F.col(id_col)).sortWithinPartitions(id_col))


def materialise(df: DataFrame) -> DataFrame:
    """Cut a lookup's lineage by writing it to the shared checkpoint folder."""
    from keelson.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


class FunctionStage(Transformer, MLWritable, MLReadable):
    """A user's own table transform as a pipeline step.

    ``fn`` maps a DataFrame to a DataFrame and must be importable by name
    (module and qualified name) so that the stage can be saved and loaded.
    """

    def __init__(self, fn: Callable[[DataFrame], DataFrame] | None = None, fn_path: str | None = None):
        super().__init__()
        if fn is None and fn_path:
            module, _, qual = fn_path.rpartition(":")
            obj = __import__(module, fromlist=["_"])
            for part in qual.split("."):
                obj = getattr(obj, part)
            fn = obj
        self.fn = fn
        self.fn_path = fn_path or (f"{fn.__module__}:{fn.__qualname__}" if fn else None)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fn(dataset)

    def write(self) -> MLWriter:
        stage = self

        class _W(MLWriter):
            def saveImpl(self, path):
                DefaultParamsWriter.saveMetadata(stage, path, self.sparkSession.sparkContext,
                                                 extraMetadata={"fnPath": stage.fn_path})
        return _W()

    @classmethod
    def read(cls) -> MLReader:
        class _R(MLReader):
            def load(self, path):
                md = DefaultParamsReader.loadMetadata(path, self.sparkSession.sparkContext)
                inst = cls(fn_path=md["fnPath"])
                inst._resetUid(md["uid"])
                return inst
        return _R()


def fit_chain(stages: list, dataset: DataFrame, checkpoint_every: int = 2, id_col: str = "passenger_id"):
    """Fits ``stages`` in order, as ``Pipeline.fit`` does, and returns a PipelineModel.

    Every ``checkpoint_every`` fitted estimators the intermediate frame is
    checkpointed to the shared folder, so later fits read materialised rows
    instead of replaying every earlier join.  Checkpoints happen at fit time
    only; the returned model's transform stays lazy.

    Stock learners are fitted on rows in a fixed layout by ``id_col``, if there is such a column.
    """
    from pyspark.ml import PipelineModel
    fitted, df, since = [], dataset, 0
    for i, stage in enumerate(stages):
        if isinstance(stage, JavaEstimator) and id_col in df.columns:
            df = fixed_layout(df, id_col)
        model = stage.fit(df) if isinstance(stage, Estimator) else stage
        fitted.append(model)
        if i == len(stages) - 1:
            break
        df = model.transform(df)
        if isinstance(stage, Estimator):
            since += 1
            if since >= checkpoint_every:
                df, since = materialise(df), 0
    return PipelineModel(fitted)
