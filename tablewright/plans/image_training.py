"""Train a classifier on a labelled image dataset and score its test split."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tablewright.functions.columns import ColumnNames, as_list, columns
from tablewright.functions.pixels import pool
from tablewright.operators.images import (
    ImageFormat,
    filter_readable_images,
    validate_images,
)
from tablewright.operators.metrics import accuracy
from tablewright.operators.training import (
    Trainer,
    load_network,
    predict_classes,
    training_loss,
)
from tablewright.runtime import checkpoint, run_concurrently, create_small_dataframe
from tablewright.sources.splits import SPLIT_COLUMN, get_split
from tablewright.sources.tables import OutputFolder

log = logging.getLogger(__name__)

POOL_SIZE = 4
HIDDEN_UNITS = 32
PREDICTIONS_SCHEMA = (
    "image_id long, label_no int, predicted_no int, probabilities array<double>"
)


def train_image_classifier(
    images_df: DataFrame,
    image_format: ImageFormat,
    output_path: str,
    epochs: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Train a classifier on the valid training images and return predictions for the valid test images.

    Images are normalized and average-pooled with a ``POOL_SIZE`` window, which makes the model robust to small
    translations and each training pass much cheaper than on raw pixels. Writes ``quarantine``, ``model``,
    ``predictions``, and reports of per-epoch training loss and test accuracy. If there are no valid training
    images, only ``quarantine`` is written and the result is empty.
    """
    spark = images_df.sparkSession
    is_valid = col("status") == "ok"
    output_folder = OutputFolder.claim(spark, output_path)
    validated_df = validate_images(images_df, image_format).withColumn(
        "pixels", when(is_valid, col("pixels"))
    )
    examples_df = checkpoint(
        validated_df.select(
            "image_id", SPLIT_COLUMN, "label_no", "status", _features(image_format)
        )
    )
    train_df, test_df = (
        get_split(examples_df.filter(is_valid), name) for name in ("train", "test")
    )
    _, is_train_empty = run_concurrently(
        spark,
        lambda: output_folder.store(
            "quarantine", examples_df.filter(~is_valid).drop("features")
        ),
        train_df.isEmpty,
    )
    if is_train_empty:
        return create_small_dataframe(spark, [], PREDICTIONS_SCHEMA)

    losses = {}
    for epoch_no, model in _build_trainer(image_format, seed).epochs(train_df, epochs):
        losses[epoch_no] = training_loss(model)
        log.info("Training loss after epoch %d: %.3f", epoch_no, losses[epoch_no])
    history_df = create_small_dataframe(
        spark, losses.items(), "epoch_no int, train_loss double"
    ).coalesce(1)
    scored_df = predict_classes(test_df, model).select(
        "image_id", "label_no", "predicted_no", "probabilities"
    )
    predictions_df, *_ = run_concurrently(
        spark,
        lambda: output_folder.write("predictions", scored_df),
        lambda: output_folder.write_reports({"training_loss": history_df}),
        lambda: model.write().overwrite().save(output_folder.path("model")),
    )
    output_folder.write_reports({"test_accuracy": accuracy(predictions_df)})
    return predictions_df


def classify_images(
    images_df: DataFrame,
    image_format: ImageFormat,
    model_path: str,
    keep: ColumnNames = "image_id",
) -> DataFrame:
    """Classify each readable image using the ``model`` saved by ``train_image_classifier``."""
    passthrough_cols = columns(as_list(keep))
    examples_df = filter_readable_images(images_df, image_format).select(
        *passthrough_cols, _features(image_format)
    )
    scored_df = predict_classes(
        examples_df, load_network(images_df.sparkSession, model_path)
    )
    return scored_df.select(*passthrough_cols, "predicted_no", "probabilities")


def _features(image_format: ImageFormat) -> Column:
    return image_format.normalized(pool(POOL_SIZE)).alias("features")


def _build_trainer(image_format: ImageFormat, seed: int) -> Trainer:
    height, width, channels = image_format.shape
    n_features = channels * (height // POOL_SIZE) * (width // POOL_SIZE)
    layers = [n_features, HIDDEN_UNITS, len(image_format.classes)]
    return Trainer(layers, steps_per_epoch=4, block_size=64, seed=seed)
