"""Classifiers that train on one-hot feature indices (``positions``) and predict string class labels."""

import logging

import numpy as np
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    size,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from tablewright.functions.columns import quoted_col, constant, constant_lookup
from tablewright.functions.logits import argmax, label_name, softmax
from tablewright.operators.lookups import join_lookup
from tablewright.runtime import collect_bounded, materialize
from tablewright.stages.base import Stage, TableStage, make_param
from tablewright.stages.indicators import (
    POSITIONS,
    UNKNOWN_COLUMNS,
    SparseVectorAssembler,
    get_feature_count,
)

log = logging.getLogger(__name__)

MAX_CLASSES = 10_000
FEATURES = "_features"
PROBABILITIES = "_probabilities"


class OneHotClassifier(Stage, Estimator):
    """Fit a classifier on the labelled rows. The model adds ``predicted_name`` and that class's ``probability``.

    The default model is a logistic regression on sparse vectors. MLlib broadcasts all coefficients on every
    iteration, so above ``max_coefficients`` this falls back to ``NaiveBayesTable``, whose parameters stay
    distributed. Neither model drops any categories.
    """

    label = make_param(
        "label", "the column of class names; rows where it is null are passed over"
    )
    caution = make_param(
        "caution", "how hard rare indicators are pulled towards saying nothing, in rows"
    )
    max_steps = make_param("max_steps", "the most quasi-Newton steps of the regression")
    max_coefficients = make_param(
        "max_coefficients", "the most indicators times classes of a regression"
    )
    DEFAULTS = {"caution": 1.0, "max_steps": 20, "max_coefficients": 4_000_000}

    def _fit(self, df: DataFrame) -> PipelineModel:
        labelled_df = df.select(
            POSITIONS, quoted_col(self.get("label")).cast("string").alias("name")
        )
        labelled_df = materialize(labelled_df.filter("name IS NOT NULL"))
        class_summary = collect_bounded(
            labelled_df.groupBy("name").count(), MAX_CLASSES, "The list of classes"
        )
        class_names, class_counts = class_summary.sort_by("name").to_pydict().values()
        if not class_names:
            return PipelineModel([ArgmaxClassifierModel(names=[])])
        class_to_index = {name: i for i, name in enumerate(class_names)}
        train_df = labelled_df.withColumn(
            "label", constant_lookup(col("name"), class_to_index, "string", "int")
        )
        if get_feature_count(df) * len(class_names) <= self.get("max_coefficients"):
            stages = self._regression(train_df, sum(class_counts))
        else:
            log.warning(
                "%d indicators are too many for a regression; counting instead.",
                get_feature_count(df),
            )
            stages = [NaiveBayesTable.fit(train_df, class_counts, self.get("caution"))]
        return PipelineModel([*stages, ArgmaxClassifierModel(names=class_names)])

    def _regression(self, train_df: DataFrame, n_rows: int) -> list:
        assembler = SparseVectorAssembler(out=FEATURES)
        regression = LogisticRegression(
            featuresCol=FEATURES,
            probabilityCol=PROBABILITIES,
            rawPredictionCol="",
            predictionCol="",
            maxIter=self.get("max_steps"),
            regParam=self.get("caution") / n_rows,
            standardization=False,
        )
        return [assembler, regression.fit(assembler.transform(train_df))]


class NaiveBayesTable(TableStage, Model):
    """Distributed naive Bayes model, fitted with aggregations and applied with joins.

    ``table`` stores the ``evidence`` for each feature ``position``: per class, the smoothed log ratio of
    the class probability given that feature to the class prior.
    """

    log_priors = make_param(
        "log_priors", "the logarithm of each class's share of the training rows"
    )

    @classmethod
    def fit(
        cls, train_df: DataFrame, class_counts: list[int], smoothing: float
    ) -> "NaiveBayesTable":
        priors = np.divide(class_counts, sum(class_counts))
        counts_df = (
            train_df.select(
                explode(array_compact(POSITIONS)).alias("position"), "label"
            )
            .groupBy("position", "label")
            .count()
            .groupBy("position")
            .agg(
                expr("map_from_entries(collect_list((label, count))) AS n"),
                F.sum("count").alias("total"),
            )
        )
        log_ratios = transform(
            constant(priors.tolist(), "array<double>"),
            lambda prior, class_index: F.log(
                (zeroifnull(try_element_at("n", class_index)) / prior + smoothing)
                / (col("total") + smoothing)
            ),
        )
        log_ratios_df = materialize(
            counts_df.select("position", log_ratios.alias("evidence"))
        )
        return cls(log_priors=np.log(priors).tolist()).holding(log_ratios_df)

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = df.withColumn(
            "_logits", constant(self.get("log_priors"), "array<double>")
        )
        lookup_df = self.table.toDF("_position", "_evidence")
        updated_logits = coalesce(
            zip_with(
                "_logits", "_evidence", lambda logit, log_ratio: logit + log_ratio
            ),
            "_logits",
        )
        for i in range(df.schema[POSITIONS].metadata["n_per_row"]):
            keyed_df = scored_df.withColumn("_position", get(POSITIONS, i))
            joined_df = join_lookup(
                keyed_df, lookup_df, "_position", row_key=df.columns
            )
            scored_df = joined_df.withColumn("_logits", updated_logits).drop(
                *lookup_df.columns
            )
        return scored_df.withColumn(PROBABILITIES, softmax(col("_logits"))).drop(
            "_logits"
        )


class ArgmaxClassifierModel(Stage, Model):
    """Predict the most probable class, breaking ties by class name in code point order.

    The prediction and probability are null for rows with an unseen category, and for all rows if the
    training data had no labels.
    """

    names = make_param("names", "the classes in the order of the probabilities")

    def _transform(self, df: DataFrame) -> DataFrame:
        probabilities = lit(None).cast("array<double>")
        if self.get("names"):
            is_vector = isinstance(df.schema[PROBABILITIES].dataType, VectorUDT)
            probability_array = (
                vector_to_array(col(PROBABILITIES)) if is_vector else col(PROBABILITIES)
            )
            probabilities = when(size(UNKNOWN_COLUMNS) == 0, probability_array)
        predicted_name = label_name(argmax(col(PROBABILITIES)), self.get("names"))
        return (
            df.withColumn(PROBABILITIES, probabilities)
            .withColumns(
                {
                    "predicted_name": predicted_name,
                    "probability": array_max(PROBABILITIES),
                }
            )
            .drop(FEATURES, PROBABILITIES)
        )
