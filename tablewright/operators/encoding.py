"""One-hot and label encoding. Fitting produces a category table that can be saved and applied later."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_join,
    coalesce,
    count,
    expr,
    format_string,
    get,
    isnull,
    raise_error,
    struct,
    to_json,
    when,
)

from tablewright.functions.columns import (
    quoted_col,
    columns,
    constant,
    constant_lookup,
    literal,
    numeric_columns,
    quoted,
)
from tablewright.operators.lookups import join_lookup
from tablewright.operators.ordering import number_rows
from tablewright.runtime import collect_if_small, materialize, create_small_dataframe

MAX_INLINED_CATEGORIES = 2_000
CATEGORY = ["category_str", "category_num"]
CATEGORY_ORDER = ["col_no", "is_missing", *CATEGORY]
CATEGORIES_SCHEMA = "feature_no int, col_name string, category_str string, category_num double, n_rows long"


def fit_categories(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the category and row count for each index (``feature_no``) of the one-hot vector.

    Columns are ordered as in ``names``. Within a column, distinct values are sorted ascending (strings by
    code point, numbers by value), followed by one category for null and NaN if present. No category is
    dropped.
    """
    stack_args = ", ".join(
        f"{i}, {', '.join(_category_sql(df, name).values())}"
        for i, name in enumerate(names)
    )
    counts_df = (
        df.selectExpr(
            f"stack({len(names)}, {stack_args}) AS (col_no, category_str, category_num)"
        )
        .groupBy("col_no", *CATEGORY)
        .agg(count("*").alias("n_rows"))
        .withColumn("is_missing", expr("category_str IS NULL AND category_num IS NULL"))
        .withColumn("col_name", get(constant(list(names), "array<string>"), "col_no"))
    )
    output_cols = ["col_name", *CATEGORY, "n_rows"]
    category_rows = collect_if_small(
        counts_df.orderBy(CATEGORY_ORDER).select(output_cols), MAX_INLINED_CATEGORIES
    )
    if category_rows is not None:
        numbered = ((feature_no, *row) for feature_no, row in enumerate(category_rows))
        return create_small_dataframe(
            df.sparkSession, numbered, CATEGORIES_SCHEMA
        ).coalesce(1)
    numbered = number_rows(materialize(counts_df), CATEGORY_ORDER, "feature_no")
    return numbered.selectExpr("int(feature_no) AS feature_no", *output_cols)


def fit_with_classes(
    df: DataFrame, features: Sequence[str], label: str
) -> tuple[DataFrame, DataFrame]:
    """Run ``fit_categories`` for the features and the label in a single pass over the data."""
    fitted_df = fit_categories(df, [label, *features])
    is_class = quoted_col("col_name") == label
    classes = fitted_df.filter(is_class)
    return (
        fitted_df.filter(~is_class).withColumn(
            "feature_no", quoted_col("feature_no") - classes.count()
        ),
        classes,
    )


def get_fitted_columns(categories_df: DataFrame) -> list[str]:
    """Return the names of the columns that a category table was fitted on, in order."""
    start_indices = categories_df.groupBy("col_name").min("feature_no").collect()
    return [name for name, _ in sorted(start_indices, key=lambda row: row[1])]


def one_hot(
    df: DataFrame,
    categories_df: DataFrame,
    names: Sequence[str],
    fail_on_unknown: bool = False,
) -> DataFrame:
    """Add the dense one-hot ``features`` vector and ``unknown_columns``, the columns with unseen values.

    ``names`` must be the fitted columns, in the same order. A row with an unseen value gets null
    features or, with ``fail_on_unknown``, fails the job.
    """
    indexed_df, n_features = _index_categories(df, categories_df, names)
    index_cols = [f"_position{i}" for i in range(len(names))]
    bounds = zip(["(-1)", *index_cols], [*index_cols, n_features], strict=True)
    zero_runs = (f"array_repeat(0F, {upper} - {lower} - 1)" for lower, upper in bounds)
    features = expr(f"concat({', array(1F), '.join(zero_runs)})")
    unknown_exprs = (
        f"array_repeat({literal(name)}, int({index_col} IS NULL))"
        for name, index_col in zip(names, index_cols, strict=True)
    )
    unknown_columns = expr(f"concat({', '.join(unknown_exprs)})")
    if fail_on_unknown:
        unknown_names = array_join(unknown_columns, ", ")
        row_json = to_json(struct(*columns(names)))
        error_message = format_string(
            "Unknown categories in %s of the row %s", unknown_names, row_json
        )
        features = coalesce(features, raise_error(error_message))
    return indexed_df.withColumns(
        {"features": features, "unknown_columns": unknown_columns}
    ).drop(*index_cols)


def add_category_indices(
    df: DataFrame, categories_df: DataFrame, names: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add each column's ``feature_no`` (null if unseen) and return the DataFrame and new column names.

    Small category tables are inlined in the query plan as literals. Larger ones are joined per column, with
    a broadcast join if the measured size allows, or else a salted join to handle skew.
    """
    return _index_categories(df, categories_df, names)[0], [
        f"_position{i}" for i in range(len(names))
    ]


def encode_labels(
    df: DataFrame, classes: DataFrame, name: str, out: str = "label"
) -> DataFrame:
    """Add the zero-based class index, or null if unseen. ``classes`` is ``fit_categories(df, [name])``."""
    indexed_df, _ = _index_categories(df, classes, [name])
    return indexed_df.withColumn(out, quoted_col("_position0")).drop("_position0")


def decode_labels(df: DataFrame, classes: DataFrame, name: str, out: str) -> DataFrame:
    """Map a column of class indices back to class labels, as strings."""
    lookup_df = classes.selectExpr(
        "feature_no", "coalesce(category_str, string(category_num))"
    ).toDF(name, out)
    lookup_rows = collect_if_small(lookup_df, MAX_INLINED_CATEGORIES)
    if lookup_rows is None:
        return join_lookup(df, lookup_df, name, row_key=df.columns)
    labels = constant([label for _, label in sorted(lookup_rows)], "array<string>")
    return df.withColumn(out, get(labels, quoted_col(name)))


def _category_sql(df: DataFrame, name: str) -> dict[str, str]:
    """Return SQL for the ``CATEGORY`` columns: numbers as double, others as string, both null if missing."""
    if name in numeric_columns(df):
        return {
            "category_str": "string(NULL)",
            "category_num": f"nanvl(double({quoted(name)}), NULL)",
        }
    return {"category_str": f"string({quoted(name)})", "category_num": "double(NULL)"}


def _index_categories(
    df: DataFrame, categories_df: DataFrame, names: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add each column's ``feature_no`` as ``_position<n>`` and return the DataFrame and category count.

    Small category tables are inlined in the query plan as literals. Larger ones are joined, with salting
    to handle skew.
    """
    category_rows = collect_if_small(categories_df, MAX_INLINED_CATEGORIES)
    if category_rows is not None:
        index_exprs = {
            f"_position{i}": _inline_category_index(df, name, category_rows)
            for i, name in enumerate(names)
        }
        return df.withColumns(index_exprs), len(category_rows)
    indexed_df = df
    for i, name in enumerate(names):
        keyed_df = indexed_df.withColumns(
            {key_col: expr(sql) for key_col, sql in _category_sql(df, name).items()}
        )
        col_categories_df = categories_df.filter(quoted_col("col_name") == name)
        lookup_df = col_categories_df.selectExpr(
            *CATEGORY, f"feature_no AS _position{i}"
        )
        indexed_df = join_lookup(
            keyed_df, lookup_df, CATEGORY, row_key=df.columns
        ).drop(*CATEGORY)
    return indexed_df, categories_df.count()


def _inline_category_index(
    df: DataFrame, name: str, category_rows: list[Row]
) -> Column:
    is_numeric = name in numeric_columns(df)
    key_col, key_type = (
        ("category_num", "double") if is_numeric else ("category_str", "string")
    )
    index_by_value = {
        row[key_col]: row.feature_no for row in category_rows if row.col_name == name
    }
    null_index = index_by_value.pop(None, None)
    value = expr(_category_sql(df, name)[key_col])
    return when(isnull(value), null_index).otherwise(
        constant_lookup(value, index_by_value, key_type, "int")
    )
