"""Base classes and helpers for pipeline stages: MLlib params and ``PipelineModel`` persistence."""

from typing import Any, ClassVar, Self

from pyspark.ml import PipelineModel
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession

from tablewright.sources import filesystem


def make_param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage whose params are passed as keyword arguments, read with ``get`` and persisted as JSON."""

    DEFAULTS: ClassVar[dict[str, Any]] = {}

    def __init__(self, **settings: Any):
        super().__init__()
        self._setDefault(**self.DEFAULTS)
        self._set(**settings)

    def get(self, name: str) -> Any:
        return self.getOrDefault(name)


class TableStage(Stage):
    """A fitted stage backed by a ``table`` of arbitrary size, which is persisted as Parquet."""

    table: DataFrame

    def holding(self, table: DataFrame) -> Self:
        self.table = table
        return self

    def write(self) -> DefaultParamsWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(filesystem.join(path, "table"))


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> TableStage:
        return (
            super()
            .load(path)
            .holding(self.sparkSession.read.parquet(filesystem.join(path, "table")))
        )


def save_pipeline(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the pipeline to ``path``, which must not exist yet, then write a ``_SUCCESS`` marker."""
    model.write().session(spark).save(str(path))
    filesystem.touch(spark, filesystem.join(path, "_SUCCESS"))


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """What ``save_pipeline`` stored. A folder that is missing or half-written is an error."""
    filesystem.require_exists(spark, path)
    filesystem.require_exists(spark, filesystem.join(path, "_SUCCESS"))
    return PipelineModel.read().session(spark).load(str(path))
