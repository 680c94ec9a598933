"""Build a training set and train a classifier from a labelled table of categorical features."""

from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, size

from tablewright.functions.columns import quoted_col, data_columns, quoted
from tablewright.operators.encoding import (
    decode_labels,
    encode_labels,
    fit_with_classes,
    get_fitted_columns,
    one_hot,
)
from tablewright.operators.metrics import accuracy
from tablewright.operators.splitting import split_counts, split_dataset
from tablewright.operators.training import predict_classes, to_examples
from tablewright.runtime import run_concurrently, spread
from tablewright.sources import filesystem
from tablewright.sources.splits import SPLIT_COLUMN, get_split, store_splits
from tablewright.sources.tables import OutputFolder

MAX_STEPS = 15
REGULARIZATION = 1e-3


class TrainingTable(NamedTuple):
    """An encoded dataset. ``rows`` contains the key, ``class_name``, ``features``, ``label`` and ``split_name``."""

    rows: DataFrame
    categories: DataFrame
    classes: DataFrame


def prepare_table(
    df: DataFrame, key: str, label_col: str, output: str, seed: int = 0
) -> TrainingTable:
    """One-hot encode all columns except ``key`` and ``label_col``, index the labels, and split 70/15/15.

    Writes ``unlabelled``, ``categories``, ``classes``, ``prepared`` (partitioned by split) and a split report.
    """
    out = OutputFolder.claim(df.sparkSession, output)
    feature_cols = data_columns(df, [key, label_col])
    labelled = df.filter(quoted_col(label_col).isNotNull())
    (categories, classes), split_df, _ = run_concurrently(
        df.sparkSession,
        lambda: _fit_encoders(labelled, feature_cols, label_col, out),
        lambda: split_dataset(labelled, key, seed=seed),
        lambda: out.store("unlabelled", df.filter(quoted_col(label_col).isNull())),
    )
    indexed = encode_labels(spread(split_df), classes, label_col, "_label_no")
    encoded = one_hot(indexed, categories, feature_cols).select(
        quoted_col(key),
        quoted_col(label_col).cast("string").alias("class_name"),
        "features",
        col("_label_no").cast("float").alias("label"),
        SPLIT_COLUMN,
    )
    rows = store_splits(out, "prepared", encoded)
    out.write_reports(
        {"splits": split_counts(rows, F.max(size("features")).alias("width"))}
    )
    return TrainingTable(rows, categories, classes)


def train_table_classifier(
    table: TrainingTable,
    output: str,
    max_steps: int = MAX_STEPS,
    regularization: float = REGULARIZATION,
) -> DataFrame:
    """Fit a logistic regression on the train split and add ``predicted_name`` and ``probability`` to every row.

    Both are null if the train split is empty. Otherwise, writes ``model``, ``predictions`` and a per-split
    accuracy report.
    """
    rows = table.rows.withColumnRenamed("label", "label_no")
    out = OutputFolder.claim(rows.sparkSession, output)
    passthrough_cols = [
        quoted(name) for name in data_columns(rows, ["features", "label_no"])
    ]
    train = get_split(rows, "train")
    if train.isEmpty():
        return _with_null_predictions(rows, passthrough_cols)
    classifier = LogisticRegression(maxIter=max_steps, regParam=regularization).fit(
        to_examples(train)
    )

    def write_predictions() -> DataFrame:
        predictions = out.write(
            "predictions",
            _predict_top_class(rows, passthrough_cols, classifier, table.classes),
        )
        out.write_reports(
            {
                "accuracy": accuracy(
                    predictions, SPLIT_COLUMN, "predicted_name", "class_name"
                )
            }
        )
        return predictions

    def save_model() -> None:
        classifier.write().overwrite().save(out.path("model"))

    predictions, _ = run_concurrently(rows.sparkSession, write_predictions, save_model)
    return predictions


def fit_and_save_classifier(
    df: DataFrame, key: str, label_col: str, model_folder: str
) -> None:
    """Fit the encoders and a logistic regression on all labelled rows, and save them for ``classify_table``.

    Writes ``categories``, ``classes`` and, if there is at least one labelled row, ``model``.
    """
    out = OutputFolder.claim(df.sparkSession, model_folder)
    feature_cols = data_columns(df, [key, label_col])
    labelled = df.filter(quoted_col(label_col).isNotNull())
    categories, classes = _fit_encoders(labelled, feature_cols, label_col, out)
    if not classes.isEmpty():
        encoded = one_hot(
            encode_labels(spread(labelled), classes, label_col, "_label_no"),
            categories,
            feature_cols,
        )
        examples = to_examples(encoded.selectExpr("features", "_label_no AS label_no"))
        classifier = LogisticRegression(maxIter=MAX_STEPS, regParam=REGULARIZATION).fit(
            examples
        )
        classifier.write().overwrite().save(out.path("model"))


def classify_table(df: DataFrame, key: str, model_folder: str) -> DataFrame:
    """Score new rows using only the classifier and encoders saved in ``model_folder``.

    Returns ``key``, ``unknown_columns``, ``predicted_name`` and ``probability``. Rows with an unseen category
    get no prediction. If no categories were fitted, every column of every row is treated as unseen.
    """
    spark = df.sparkSession
    artifacts = OutputFolder(model_folder)
    filesystem.require_exists(spark, model_folder)
    categories, classes = (
        spark.read.parquet(artifacts.path(name)) for name in ("categories", "classes")
    )
    feature_cols = get_fitted_columns(categories)
    passthrough_cols = [quoted(key), "unknown_columns"]
    encoded = one_hot(df, categories, feature_cols or data_columns(df, key))
    unscored = _with_null_predictions(
        encoded.filter("features IS NULL"), passthrough_cols
    )
    if not feature_cols:
        return unscored
    classifier = (
        LogisticRegressionModel.read().session(spark).load(artifacts.path("model"))
    )
    return _predict_top_class(
        encoded.filter("features IS NOT NULL"), passthrough_cols, classifier, classes
    ).unionByName(unscored)


def _fit_encoders(
    labelled: DataFrame, feature_cols: list[str], label_col: str, out: OutputFolder
) -> tuple[DataFrame, DataFrame]:
    categories, classes = fit_with_classes(labelled, feature_cols, label_col)
    spark = labelled.sparkSession
    run_concurrently(
        spark,
        lambda: out.store("categories", categories),
        lambda: out.store("classes", classes),
    )
    return categories, classes


def _with_null_predictions(df: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    return df.selectExpr(
        *passthrough_cols,
        "string(NULL) AS predicted_name",
        "double(NULL) AS probability"
    )


def _predict_top_class(
    df: DataFrame,
    passthrough_cols: list[str],
    classifier: Transformer,
    classes: DataFrame,
) -> DataFrame:
    scored = predict_classes(df, classifier).withColumn(
        "probability", array_max("probabilities")
    )
    decoded = decode_labels(
        scored.select(*passthrough_cols, "predicted_no", "probability"),
        classes,
        "predicted_no",
        "predicted_name",
    )
    return decoded.select(*passthrough_cols, "predicted_name", "probability")
