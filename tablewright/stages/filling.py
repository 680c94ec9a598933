"""Imputation stages that fill missing values using statistics or regressions fitted on the training data."""

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, ifnull, lit

from tablewright.functions.columns import (
    quoted_col,
    column_kinds,
    columns,
    collect_matching_names,
)
from tablewright.functions.missing import finite_or_null
from tablewright.operators.cleaning import blank_non_finite
from tablewright.operators.imputation import (
    FLOAT_FILL_METHODS,
    UNKNOWN_PLACEHOLDER,
    compute_fill_values,
)
from tablewright.operators.iterative import (
    IterativeImputerModel,
    finite_double,
    fit_iterative_imputer,
)
from tablewright.stages.base import Stage, make_param

MISSING_COLUMNS = "missing_columns"


class MissingValueImputer(Stage, Estimator):
    """Computes a fill value for each column. Nulls, NaN and infinities are treated as missing."""

    methods = make_param("methods", "for each column: mean, median, mode, min or max")
    default = make_param("default", "the mode of a text column that has no value")
    DEFAULTS = {"default": UNKNOWN_PLACEHOLDER}

    def _fit(self, df: DataFrame) -> "GapFillerModel":
        methods = self.get("methods")
        values = compute_fill_values(
            blank_non_finite(df.select(columns(methods))), methods, self.get("default")
        )
        types = {
            field.name: field.dataType.simpleString()
            for field in df.schema
            if field.name in methods
        }
        types |= {
            name: "double"
            for name, method in methods.items()
            if method in FLOAT_FILL_METHODS
        }
        return GapFillerModel(
            fills=[[name, values.get(name), dtype] for name, dtype in types.items()]
        )


class GapFillerModel(Stage, Model):
    """Imputes missing values and lists the columns that were missing in each row in ``missing_columns``.

    The transform is row-wise, so it also works on streams. A missing value stays null if no fill value could
    be computed from the training data. Other columns are unchanged.
    """

    fills = make_param(
        "fills",
        "name, value and type of each column, in the order of the training table",
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        kinds, fills = column_kinds(df), self.get("fills")

        def value_or_null(name: str) -> Column:
            return (
                finite_or_null(quoted_col(name))
                if kinds.get(name) == "float"
                else quoted_col(name)
            )

        imputed = {
            name: ifnull(value_or_null(name), lit(value).cast(dtype))
            for name, value, dtype in fills
        }
        missing = collect_matching_names(
            {name: value_or_null(name).isNull() for name in imputed}
        )
        return df.withColumns(imputed | {MISSING_COLUMNS: missing})


class IterativeImputer(Stage, Estimator):
    """Regresses each of a set of correlated numeric columns on the others. See ``fit_iterative_imputer``."""

    numeric = make_param("numeric", "the columns that are filled, each from the others")
    max_sweeps = make_param(
        "max_sweeps", "how often each column's regression is refitted at most"
    )
    tolerance = make_param(
        "tolerance",
        "the change, as a share of the largest value, below which sweeps end",
    )
    decimals = make_param(
        "decimals", "to how many places all values are rounded, if at all"
    )
    DEFAULTS = {"max_sweeps": 10, "tolerance": 1e-3, "decimals": None}

    def _fit(self, df: DataFrame) -> "ChainedFillerModel":
        names = list(self.get("numeric"))
        model = fit_iterative_imputer(
            df.select(columns(names)),
            names,
            self.get("max_sweeps"),
            self.get("tolerance"),
        )
        return ChainedFillerModel(
            numeric=names, decimals=self.get("decimals"), **model._asdict()
        )


class ChainedFillerModel(Stage, Model):
    """Imputes like ``GapFillerModel``, for any missing-value pattern, including those not seen in training.

    The columns are cast to double. A column with no training values is neither imputed nor used as a predictor.
    """

    numeric = make_param("numeric", "the columns that are filled")
    means = make_param("means", "the training mean of each column that had a value")
    regressions = make_param(
        "regressions", "target and weights of each regression, in the order of fitting"
    )
    decimals = make_param(
        "decimals", "to how many places all values are rounded, if at all"
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        model = IterativeImputerModel(self.get("means"), self.get("regressions"))
        observed = {name: finite_double(name) for name in self.get("numeric")}
        missing = collect_matching_names(
            {name: value.isNull() for name, value in observed.items()}
        )
        imputed = {name: get("_filled", i) for i, name in enumerate(model.means)}
        return (
            df.withColumn("_filled", model.fills(self.get("decimals")))
            .withColumns(observed | imputed | {MISSING_COLUMNS: missing})
            .drop("_filled")
        )
