"""Train MLlib classifiers one epoch at a time on the ``features`` (array) and ``label_no`` columns."""

import json
import logging
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Transformer
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions.logits import argmax
from tablewright.operators.layout import Layout
from tablewright.sources import filesystem

log = logging.getLogger(__name__)

RUN_METADATA_FILE = "run.json"

Network = MultilayerPerceptronClassificationModel


@dataclass(frozen=True)
class Trainer:
    """Trains a multilayer perceptron with cross-entropy loss. ``layers`` lists layer sizes from input to output.

    Each epoch runs ``steps_per_epoch`` full-batch L-BFGS steps, starting from the previous epoch's weights.
    MLlib averages the gradient over blocks of ``block_size`` rows, so the rows are first arranged in a
    deterministic ``Layout``. The weights and layout are the entire training state: resuming from a checkpoint
    gives the same result as an uninterrupted run, regardless of the cluster or input partitioning.
    """

    layers: Sequence[int]
    steps_per_epoch: int = 5
    block_size: int = 1
    seed: int = 0

    def epochs(
        self, train_df: DataFrame, last_epoch: int, checkpoint_dir: str | None = None
    ) -> Iterator[tuple[int, Network]]:
        """Yield the epoch number and model for each epoch up to ``last_epoch``. ``train_df`` is read twice.

        If ``checkpoint_dir`` is set, each epoch's model is saved there with the settings and layout. Completed
        checkpoints are loaded, and training resumes after the latest one. Resuming with different settings
        or training data raises ``ValueError``.
        """
        spark = train_df.sparkSession
        model = None
        epoch_no = 0
        layout = Layout.of(train_df, self.layers[0])
        for epoch_no, epoch_dir in _list_completed_checkpoints(
            spark, checkpoint_dir, last_epoch
        ):
            layout = self._recorded_layout(spark, epoch_dir, layout)
            model = load_network(spark, filesystem.join(epoch_dir, "network"))
            yield epoch_no, model
        remaining_epochs = range(epoch_no + 1, last_epoch + 1)
        examples_df = (
            to_examples(layout.arrange(train_df)) if remaining_epochs else None
        )
        for epoch_no in remaining_epochs:
            model = self._estimator(model).fit(examples_df)
            log.info("Finished epoch %d of %d.", epoch_no, last_epoch)
            if checkpoint_dir:
                # Use a unique directory per attempt so that a partial write cannot block a retry.
                epoch_dir = filesystem.join(
                    checkpoint_dir, f"epoch={epoch_no}", uuid.uuid4().hex
                )
                self._save(spark, epoch_dir, model, layout)
            yield epoch_no, model

    def _save(
        self, spark: SparkSession, epoch_dir: str, model: Network, layout: Layout
    ) -> None:
        metadata = {"settings": self._settings(), "layout": asdict(layout)}
        model.save(filesystem.join(epoch_dir, "network"))
        filesystem.write_bytes(
            spark,
            filesystem.join(epoch_dir, RUN_METADATA_FILE),
            json.dumps(metadata).encode(),
        )
        filesystem.touch(spark, filesystem.join(epoch_dir, "_SUCCESS"))

    def _recorded_layout(
        self, spark: SparkSession, epoch_dir: str, input_layout: Layout
    ) -> Layout:
        metadata = json.loads(
            filesystem.read_bytes(spark, filesystem.join(epoch_dir, RUN_METADATA_FILE))
        )
        if metadata["settings"] != self._settings():
            raise ValueError(
                f"{epoch_dir} was trained with other settings: {metadata['settings']}."
            )
        if not (saved_layout := Layout(**metadata["layout"])).has_same_rows_as(
            input_layout
        ):
            raise ValueError(f"{epoch_dir} was trained on other rows.")
        return saved_layout

    def _settings(self) -> dict:
        return asdict(self) | {"layers": list(self.layers)}

    def _estimator(
        self, previous_model: Network | None
    ) -> MultilayerPerceptronClassifier:
        estimator = MultilayerPerceptronClassifier(
            layers=list(self.layers),
            maxIter=self.steps_per_epoch,
            blockSize=self.block_size,
            seed=self.seed,
        )
        return (
            estimator.setInitialWeights(previous_model.weights)
            if previous_model
            else estimator
        )


def _list_completed_checkpoints(
    spark: SparkSession, checkpoint_dir: str | None, last_epoch: int
) -> list[tuple[int, str]]:
    """Return the epoch number and directory of each completed checkpoint up to ``last_epoch``, in order."""
    markers = (
        filesystem.glob_paths(spark, f"{checkpoint_dir}/epoch=*/*/_SUCCESS")
        if checkpoint_dir
        else ()
    )
    epoch_dirs = (marker.removesuffix("/_SUCCESS") for marker in markers)
    dirs_by_epoch = {
        int(path.split("/")[-2].removeprefix("epoch=")): path for path in epoch_dirs
    }
    return sorted(item for item in dirs_by_epoch.items() if item[0] <= last_epoch)


def load_network(spark: SparkSession, path: str) -> Network:
    return Network.read().session(spark).load(path)


def training_loss(model: Network) -> float:
    """Return the final mean cross-entropy training loss. Only available for models fitted in this run."""
    return model.summary().objectiveHistory[-1]


def to_examples(df: DataFrame) -> DataFrame:
    """Select the ``features`` vector and ``label`` columns that MLlib classifiers expect."""
    features = array_to_vector(col("features"))
    label = col("label_no").cast("double")
    return df.select(features.alias("features"), label.alias("label"))


def predict_classes(df: DataFrame, classifier: Transformer) -> DataFrame:
    """Add ``logits``, ``probabilities`` and ``predicted_no`` using a fitted MLlib classifier."""
    vectorized_df = df.withColumns(
        {"_features": col("features"), "features": array_to_vector(col("features"))}
    )
    output_exprs = {
        "features": col("_features"),
        "logits": vector_to_array(col("rawPrediction")),
        "probabilities": vector_to_array(col("probability")),
    }
    scored_df = classifier.transform(vectorized_df).withColumns(output_exprs)
    return scored_df.withColumn("predicted_no", argmax(col("probabilities"))).drop(
        "_features", "rawPrediction", "probability", "prediction"
    )
