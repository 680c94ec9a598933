"""Evaluation metrics for training runs, computed from logged model outputs deduplicated by ``output_id``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tablewright.operators import metrics
from tablewright.operators.duplicates import latest_per_key
from tablewright.queries.datasets import load

EPOCH = ["run_id", "epoch_no"]
BLOCK_SIZES = (10, 2000)


def _outputs(spark: SparkSession, data_dir: str, *phases: str) -> DataFrame:
    return load(spark, data_dir, "model_outputs").filter(col("phase").isin(*phases))


def _evaluate_and_deduplicate(outputs_df: DataFrame, *names: str) -> DataFrame:
    """Reduce logits to scalar metrics before deduplicating, to avoid shuffling the logit arrays."""
    return (
        metrics.evaluate_outputs(outputs_df)
        .select("output_id", *EPOCH, *names)
        .distinct()
    )


def postprocess_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class probabilities, predicted class and confidence for each output."""
    outputs_df = load(spark, data_dir, "model_outputs").select("output_id", "logits")
    return metrics.with_probabilities(outputs_df.dropDuplicates(["output_id"])).drop(
        "logits"
    )


def cross_entropy_by_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean training and validation loss as separate columns, per run and epoch."""
    evaluated_df = _evaluate_and_deduplicate(
        _outputs(spark, data_dir, "train", "validation"), "phase", "loss"
    )
    return metrics.loss_by_phase(evaluated_df, EPOCH)


def loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean training loss over each complete block of 10 steps and of 2,000 steps."""
    evaluated_df = _evaluate_and_deduplicate(
        _outputs(spark, data_dir, "train"), "step_no", "loss"
    )
    return metrics.loss_curve(evaluated_df, EPOCH, BLOCK_SIZES)


def final_accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's validation accuracy for its latest evaluated epoch."""
    evaluated_df = _evaluate_and_deduplicate(
        _outputs(spark, data_dir, "validation"), "predicted_no", "label_no"
    )
    return latest_per_key(metrics.accuracy(evaluated_df, EPOCH), "run_id", "epoch_no")


def binary_metrics_by_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation confusion matrix, accuracy and F1 per epoch for binary classification runs."""
    binary_df = _outputs(spark, data_dir, "validation").filter(size("logits") == 2)
    return metrics.binary_metrics(
        _evaluate_and_deduplicate(binary_df, "predicted_no", "label_no"), EPOCH
    )
