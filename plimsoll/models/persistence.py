"""Save and load a fitted end-to-end pipeline as a single Spark ML model."""

import json

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Model, PipelineModel
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import SparkSession

from plimsoll.session import create_small_dataframe
from plimsoll.storage import exists, glob_paths


class ModelError(Exception):
    """A saved model is missing or cannot be read."""


class SavedStage(Model, MLWritable, MLReadable):
    """Base class for persistable fitted stages. Subclasses are dataclasses that define the state to save."""

    def __post_init__(self) -> None:
        Model.__init__(self)

    def save_state(self, spark: SparkSession, path: str) -> dict:
        """Write any tables under ``path`` and return the remaining state as JSON-serializable values."""
        return {name: getattr(self, name) for name in self.__dataclass_fields__}

    @classmethod
    def from_state(cls, spark: SparkSession, path: str, state: dict) -> "SavedStage":
        """Restore a stage from the output of ``save_state``."""
        return cls(**state)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


def save_model(model: PipelineModel, path: str) -> None:
    """Save the preprocessing stages and classifier together, overwriting any existing model.

    Raises ``ModelError`` instead of overwriting if ``path`` contains anything other than a model.
    """
    writer = model.write()
    contents = {
        entry.rpartition("/")[2]
        for entry in glob_paths(writer.sparkSession, f"{path}/*")
    }
    if contents - {"metadata", "stages"}:
        raise ModelError(f"{path} already holds something that is not a model")
    (writer.overwrite() if contents else writer).save(path)


def is_saved_model(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` looks like the output of ``save_model``."""
    return exists(spark, f"{path}/metadata")


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a pipeline model using only the files saved at ``path``."""
    if not is_saved_model(spark, path):
        raise ModelError(f"no saved model at {path}")
    try:
        return PipelineModel.read().session(spark).load(path)
    except (
        PySparkException,
        Py4JJavaError,
        LookupError,
        TypeError,
        ValueError,
    ) as error:
        raise ModelError(f"cannot read the model at {path}") from error


class _StageWriter(MLWriter):
    def __init__(self, stage: SavedStage) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        stage_class = type(self.stage)
        metadata = {
            "class": f"{stage_class.__module__}.{stage_class.__name__}",
            "state": self.stage.save_state(self.sparkSession, path),
        }
        metadata_df = create_small_dataframe(
            self.sparkSession, [(json.dumps(metadata),)], "value string"
        )
        metadata_df.write.text(f"{path}/metadata")


class _StageReader(MLReader):
    def __init__(self, kind: type[SavedStage]) -> None:
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> SavedStage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        return self.kind.from_state(self.sparkSession, path, metadata["state"])
