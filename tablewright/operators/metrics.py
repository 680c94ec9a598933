"""Loss, accuracy and F1, computed over all rows of a group rather than averaged across batches.

All metrics use sums and counts that are partially aggregated before the shuffle, so a large run causes no skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    size,
    when,
)

from tablewright.functions.columns import ColumnNames, as_list, quoted_col, columns
from tablewright.functions.logits import all_finite, argmax, cross_entropy, softmax


def with_probabilities(df: DataFrame, logits: str = "logits") -> DataFrame:
    """Add ``probabilities``, ``predicted_no`` and ``confidence``; all are null unless the logits are finite."""
    finite_logits = when(all_finite(quoted_col(logits)), quoted_col(logits))
    return (
        df.withColumn("_finite", finite_logits)
        .withColumns(
            {
                "probabilities": softmax(col("_finite")),
                "predicted_no": argmax(col("_finite")),
            }
        )
        .withColumn("confidence", get("probabilities", "predicted_no"))
        .drop("_finite")
    )


def evaluate_outputs(
    df: DataFrame, logits: str = "logits", label: str = "label_no"
) -> DataFrame:
    """Replace the logits column with ``loss`` and ``predicted_no``.

    Rows are dropped if their logits are not all finite or their label is not a valid index into the logits.
    """
    logits_col = quoted_col(logits)
    label_col = quoted_col(label)
    valid_df = df.filter(
        all_finite(logits_col) & label_col.between(0, size(logits_col) - 1)
    )
    result_cols = {
        "loss": cross_entropy(logits_col, label_col),
        "predicted_no": argmax(logits_col),
    }
    return valid_df.withColumns(result_cols).drop(logits)


def loss_by_phase(
    evaluated_df: DataFrame,
    by: ColumnNames,
    phases: Sequence[str] = ("train", "validation"),
) -> DataFrame:
    """Return one row per group with each phase's output count (``n_<phase>``) and mean loss (``<phase>_loss``)."""
    aggregates = []
    for phase in phases:
        loss = when(col("phase") == phase, col("loss"))
        aggregates += [
            count(loss).alias(f"n_{phase}"),
            avg(loss).alias(f"{phase}_loss"),
        ]
    return (
        evaluated_df.filter(col("phase").isin(*phases))
        .groupBy(*columns(as_list(by)))
        .agg(*aggregates)
    )


def loss_curve(
    evaluated_df: DataFrame, by: ColumnNames, block_sizes: Sequence[int] = (2000,)
) -> DataFrame:
    """Average the per-step loss over each complete block of steps, for every block size.

    Incomplete blocks, such as the last block of an epoch, are dropped.
    """
    group_cols = columns(as_list(by))
    step_loss_df = (
        evaluated_df.filter(col("step_no") >= 0)
        .groupBy(*group_cols, "step_no")
        .agg(avg("loss").alias("loss"))
    )
    return (
        step_loss_df.withColumn("block_size", explode(lit(sorted(set(block_sizes)))))
        .withColumn("steps_done", expr("(step_no DIV block_size + 1) * block_size"))
        .groupBy(*group_cols, "block_size", "steps_done")
        .agg(avg("loss").alias("mean_loss"), count("*").alias("n_steps"))
        .filter(col("n_steps") == col("block_size"))
        .drop("n_steps")
    )


def accuracy(
    df: DataFrame,
    by: ColumnNames = (),
    predicted: str = "predicted_no",
    label: str = "label_no",
) -> DataFrame:
    """Compute ``n_outputs``, ``n_correct``, ``accuracy`` and ``whole_percent`` (floored by integer division)."""
    counts_df = df.groupBy(*columns(as_list(by))).agg(
        count("*").alias("n_outputs"),
        count_if(quoted_col(predicted) == quoted_col(label)).alias("n_correct"),
    )
    return counts_df.selectExpr(
        "*",
        "try_divide(n_correct, n_outputs) AS accuracy",
        "int(100 * n_correct DIV nullif(n_outputs, 0)) AS whole_percent",
    )


def binary_metrics(
    df: DataFrame,
    by: ColumnNames = (),
    predicted: str = "predicted_no",
    label: str = "label_no",
    more: Sequence[Column] = (),
) -> DataFrame:
    """Compute the confusion matrix (class 1 is positive), ``accuracy`` and ``f1`` (0 where undefined).

    ``more`` lists additional aggregates to compute in the same pass.
    """
    outcomes = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    confusion_counts = [
        count_if(
            (quoted_col(predicted) == y_pred) & (quoted_col(label) == y_true)
        ).alias(name)
        for name, (y_pred, y_true) in outcomes.items()
    ]
    return (
        df.groupBy(*columns(as_list(by)))
        .agg(*confusion_counts, *more)
        .selectExpr(
            "*",
            "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
            "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1",
        )
    )
