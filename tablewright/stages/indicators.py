"""Sparse one-hot encoding whose size scales with the number of columns, regardless of their cardinality."""

import math

from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_repeat,
    isnull,
    lit,
    size,
    when,
)

from tablewright.functions.columns import (
    quoted_col,
    columns,
    constant,
    collect_matching_names,
)
from tablewright.functions.missing import finite_or_null
from tablewright.functions.vectors import sparse_vector
from tablewright.operators.cleaning import blank_non_finite
from tablewright.operators.encoding import (
    CATEGORIES_SCHEMA,
    fit_categories,
    add_category_indices,
)
from tablewright.operators.quantiles import exact_quantiles
from tablewright.runtime import run_concurrently, materialize, create_small_dataframe
from tablewright.stages.base import Stage, TableStage, make_param
from tablewright.stages.filling import MISSING_COLUMNS

POSITIONS = "positions"
UNKNOWN_COLUMNS = "unknown_columns"


class OneHotFeatureEncoder(Stage, Estimator):
    """Fits a block of one-hot features for each column. Every row sets exactly one feature per block.

    The blocks are indexed consecutively: categories in ``fit_categories`` order, then the quantile buckets
    of the numeric columns, then the missing-value flags.
    """

    nominal = make_param(
        "nominal",
        "columns with an indicator for each value, however rare, and for null",
    )
    numeric = make_param(
        "numeric",
        "columns with an indicator for each range between quantiles, and for a gap",
    )
    flagged = make_param(
        "flagged", "columns with indicators of whether missing_columns lists them"
    )
    n_ranges = make_param(
        "n_ranges", "into how many equally filled ranges numbers are cut"
    )
    DEFAULTS = {"nominal": [], "numeric": [], "flagged": [], "n_ranges": 8}

    def _fit(self, df: DataFrame) -> "IndicatorEncoderModel":
        categories, splits = run_concurrently(
            df.sparkSession, lambda: self._categories(df), lambda: self._cuts(df)
        )
        params = {name: list(self.get(name)) for name in ("nominal", "flagged")}
        return IndicatorEncoderModel(
            n_categories=categories.count(), cuts=splits, **params
        ).holding(categories)

    def _categories(self, df: DataFrame) -> DataFrame:
        if not self.get("nominal"):
            return create_small_dataframe(df.sparkSession, [], CATEGORIES_SCHEMA)
        return materialize(fit_categories(df, self.get("nominal")))

    def _cuts(self, df: DataFrame) -> dict[str, list[float]]:
        names = self.get("numeric")
        n_buckets = self.get("n_ranges")
        probabilities = [i / n_buckets for i in range(1, n_buckets + 1)]
        quantiles = exact_quantiles(
            blank_non_finite(df.select(columns(names))), names, probabilities
        )
        splits = {name: set(quantiles[name].values) - {None} for name in names}
        # Leave the last bucket unbounded so that it also covers values above the training maximum.
        return {
            name: sorted(filter(math.isfinite, values))[:-1]
            for name, values in splits.items()
        }


class IndicatorEncoderModel(TableStage, Model):
    """Adds ``positions``, each row's active feature indices in ascending order, and ``unknown_columns``.

    An unseen category gets a null index. ``table`` holds the fitted categories and is only collected to the
    driver if it is small. See ``add_category_indices``.
    """

    nominal = make_param("nominal", "the columns of the categories, in their order")
    n_categories = make_param("n_categories", "the rows of the table")
    cuts = make_param("cuts", "the upper ends of the ranges of each numeric column")
    flagged = make_param("flagged", "the columns whose gaps are flagged")

    def _transform(self, df: DataFrame) -> DataFrame:
        nominal = self.get("nominal")
        n_features = self.get("n_categories")
        indexed_df, index_cols = add_category_indices(df, self.table, nominal)
        blocks = [
            (_bucketize(name, splits), len(splits) + 2)
            for name, splits in self.get("cuts").items()
        ]
        blocks += [
            (array_contains(MISSING_COLUMNS, name).cast("int"), 2)
            for name in self.get("flagged")
        ]
        positions = columns(index_cols)
        for local_index, block_size in blocks:
            positions.append(local_index + n_features)
            n_features += block_size
        is_unknown = {
            name: isnull(index_col)
            for name, index_col in zip(nominal, index_cols, strict=True)
        }
        outputs = {
            POSITIONS: array(*positions).cast("array<long>"),
            UNKNOWN_COLUMNS: collect_matching_names(is_unknown),
        }
        metadata = {"n_features": n_features, "n_per_row": len(positions)}
        return (
            indexed_df.withColumns(outputs)
            .drop(*index_cols)
            .withMetadata(POSITIONS, metadata)
        )


class SparseVectorAssembler(Stage, Transformer):
    """Converts ``positions`` to an MLlib sparse vector. Unseen categories set no feature."""

    out = make_param("out", "the name of the vector column")
    DEFAULTS = {"out": "features"}

    def _transform(self, df: DataFrame) -> DataFrame:
        indices = array_compact(POSITIONS)
        ones = array_repeat(lit(1), size(indices))
        return df.withColumn(
            self.get("out"), sparse_vector(get_feature_count(df), indices, ones)
        )


def get_feature_count(encoded_df: DataFrame) -> int:
    """Return the number of features from the ``positions`` column metadata, which is preserved on write."""
    return encoded_df.schema[POSITIONS].metadata["n_features"]


def _bucketize(name: str, splits: list[float]) -> Column:
    value = finite_or_null(quoted_col(name).cast("double"))
    bucket_index = size(
        F.filter(constant(splits, "array<double>"), lambda split: split < value)
    )
    return when(value.isNull(), len(splits) + 1).otherwise(bucket_index)
