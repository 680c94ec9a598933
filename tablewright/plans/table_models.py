"""Tabular classifiers saved together with their preprocessing stages as a single pipeline."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, size

from tablewright.functions.columns import quoted_col, columns, numeric_columns
from tablewright.operators.metrics import accuracy
from tablewright.operators.splitting import split_dataset
from tablewright.runtime import run_concurrently, spread
from tablewright.sources.splits import SPLIT_COLUMN, get_split, store_splits
from tablewright.sources.tables import OutputFolder, ValidationResult
from tablewright.stages.base import load_pipeline, save_pipeline
from tablewright.stages.classifying import OneHotClassifier
from tablewright.stages.filling import MissingValueImputer
from tablewright.stages.indicators import (
    UNKNOWN_COLUMNS,
    OneHotFeatureEncoder,
    get_feature_count,
)


def fit_table_model(
    df: DataFrame, label_col: str, feature_cols: Sequence[str], model_folder: str
) -> PipelineModel:
    """Fit an imputer, encoder and classifier on labelled rows only, and save the pipeline to a new folder.

    Numeric features are imputed with the mean and binned. Other features are imputed with the mode and
    treated as categorical. Missing-value indicators are also included as features.
    """
    labelled = spread(df.filter(quoted_col(label_col).isNotNull()))
    numeric_cols = [name for name in numeric_columns(df) if name in feature_cols]
    categorical_cols = [name for name in feature_cols if name not in numeric_cols]
    stages = [
        MissingValueImputer(
            methods=dict.fromkeys(numeric_cols, "mean")
            | dict.fromkeys(categorical_cols, "mode")
        ),
        OneHotFeatureEncoder(
            nominal=categorical_cols, numeric=numeric_cols, flagged=feature_cols
        ),
        OneHotClassifier(label=label_col),
    ]
    model = Pipeline(stages=stages).fit(labelled)
    save_pipeline(df.sparkSession, model, model_folder)
    return model


def score_new_rows(df: DataFrame, model_folder: str, output: str) -> ValidationResult:
    """Preprocess and score raw rows with a saved pipeline, without refitting, and write ``predictions``.

    Rows with an unseen category get no prediction and are quarantined.
    """
    scored = load_pipeline(df.sparkSession, model_folder).transform(df)
    out = OutputFolder.claim_new(df.sparkSession, output)
    return out.write_screened("predictions", scored, size(UNKNOWN_COLUMNS) == 0)


def train_on_categories(
    df: DataFrame,
    key: str,
    label_col: str,
    feature_cols: Sequence[str],
    output: str,
    seed: int = 0,
) -> DataFrame:
    """Encode categorical columns of any cardinality, split 70/15/15, fit on train, and score all splits.

    Returns each labelled row's key and label with ``split_name``, ``n_features``, ``positions``,
    ``predicted_name`` and ``probability``. Categories are fitted on all labelled rows, and classes on the
    train split only. Writes ``encoded`` (partitioned by split), ``model``, ``predictions`` and a per-split
    accuracy report to a new folder.
    """
    spark = df.sparkSession
    out = OutputFolder.claim_new(spark, output)
    labelled = df.filter(quoted_col(label_col).isNotNull()).select(
        columns([key, label_col, *feature_cols])
    )
    encoder, split_df = run_concurrently(
        spark,
        lambda: OneHotFeatureEncoder(nominal=feature_cols).fit(labelled),
        lambda: split_dataset(labelled, key, seed=seed),
    )
    encoded = store_splits(
        out, "encoded", encoder.transform(spread(split_df)).drop(*feature_cols)
    )
    classifier = OneHotClassifier(label=label_col, caution=0.1).fit(
        get_split(encoded, "train")
    )

    def write_predictions() -> DataFrame:
        scored = classifier.transform(encoded).drop(UNKNOWN_COLUMNS)
        n_features = lit(get_feature_count(encoded)).cast("long")
        predictions = out.write(
            "predictions", scored.withColumn("n_features", n_features)
        )
        out.write_reports(
            {
                "accuracy": accuracy(
                    predictions, SPLIT_COLUMN, "predicted_name", label_col
                )
            }
        )
        return predictions

    model = PipelineModel([encoder, *classifier.stages])
    return run_concurrently(
        spark, write_predictions, lambda: save_pipeline(spark, model, out.path("model"))
    )[0]
