"""Per-column statistics used by the data quality rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    sort_array,
    struct,
)

from tablewright.functions.columns import (
    ColumnNames,
    as_list,
    columns,
    constant,
    data_columns,
    numeric_columns,
)
from tablewright.operators.frequencies import compute_modes, frequency_profile
from tablewright.operators.imputation import UNKNOWN_PLACEHOLDER
from tablewright.operators.lookups import join_lookup
from tablewright.operators.quantiles import exact_quantiles, quantiles_by_group
from tablewright.runtime import (
    collect_if_small,
    run_concurrently,
    create_small_dataframe,
)

STATISTICS_COLUMN = "_statistics"
QUARTILE_NAMES = ("q1", "median", "q3")
STATISTICS_SCHEMA = "col_name string, n_rows long, n_values long, q1 double, median double, q3 double, mode string"


def column_statistics(
    df: DataFrame, key: ColumnNames, by: ColumnNames = ()
) -> DataFrame:
    """Return one ``STATISTICS_SCHEMA`` row per data column, or per group and data column if ``by`` is set.

    Numeric columns get exact quartiles, computed with infinite values included. Other columns get their
    mode, or ``UNK`` if they have no values.
    """
    id_cols = as_list(key) + as_list(by)
    numeric_cols = numeric_columns(df, id_cols)
    other_cols = data_columns(df, id_cols + numeric_cols)
    return (
        _compute_grouped_statistics(df, numeric_cols, other_cols, as_list(by))
        if by
        else _compute_global_statistics(df, numeric_cols, other_cols)
    )


def _compute_global_statistics(
    df: DataFrame, numeric_cols: list[str], other_cols: list[str]
) -> DataFrame:
    quartiles, frequencies = run_concurrently(
        df.sparkSession,
        lambda: exact_quantiles(df, numeric_cols),
        lambda: compute_modes(df, other_cols),
    )
    n_rows = frequencies[0].n_rows if frequencies else df.count()
    modes = {
        row.col_name: (row.n_values, row.mode) for row in frequencies if row.n_values
    }
    rows = [
        (name, n_rows, n_values, *values, None)
        for name, (n_values, values) in quartiles.items()
    ]
    for name in other_cols:
        n_values, mode = modes.get(name, (0, UNKNOWN_PLACEHOLDER))
        rows.append((name, n_rows, n_values, None, None, None, mode))
    return create_small_dataframe(df.sparkSession, rows, STATISTICS_SCHEMA)


def _compute_grouped_statistics(
    df: DataFrame, numeric_cols: list[str], other_cols: list[str], by: list[str]
) -> DataFrame:
    group_sizes_df = (
        df.groupBy(*columns(by))
        .agg(count("*").alias("n_rows"), lit(0).alias("n_values"))
        .withColumn("col_name", explode(constant(numeric_cols, "array<string>")))
    )
    quartiles_df = quantiles_by_group(df, numeric_cols, by).withColumns(
        {
            name: get("quantiles", position)
            for position, name in enumerate(QUARTILE_NAMES)
        }
    )
    numeric_stats_df = (
        group_sizes_df.unionByName(quartiles_df, allowMissingColumns=True)
        .groupBy(*columns(by), "col_name")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("n_rows", "n_values", *QUARTILE_NAMES)
            )
        )
    )
    other_stats_df = (
        frequency_profile(df, other_cols, by)
        .drop("n_distinct")
        .fillna(UNKNOWN_PLACEHOLDER, "mode")
    )
    return numeric_stats_df.unionByName(other_stats_df, allowMissingColumns=True)


def with_statistics(
    df: DataFrame, statistics: DataFrame, key: ColumnNames, by: ColumnNames = ()
) -> DataFrame:
    """Add the ``statistics`` of the data columns to each row as an array of structs, sorted by column name.

    Global statistics are inlined as a literal. Grouped statistics are joined on ``by``.
    """
    data_cols = sorted(data_columns(df, as_list(key) + as_list(by)))
    stats_df = statistics.filter(
        array_contains(constant(data_cols, "array<string>"), col("col_name"))
    )
    if by:
        stats_struct = struct(
            "col_name", *data_columns(statistics, [*as_list(by), "col_name"])
        )
        stats_arrays = stats_df.groupBy(*columns(as_list(by))).agg(
            sort_array(collect_list(stats_struct))
        )
        return join_lookup(
            df, stats_arrays.toDF(*as_list(by), STATISTICS_COLUMN), by, key
        )
    rows = sorted(
        collect_if_small(stats_df, len(data_cols)) or [], key=lambda row: row.col_name
    )
    if [row.col_name for row in rows] != data_cols:
        raise ValueError(
            f"The statistics must have exactly one row for each of the columns {data_cols}."
        )
    stats_arrays = constant(
        [row.asDict() for row in rows], f"array<{statistics.schema.simpleString()}>"
    )
    return df.withColumn(STATISTICS_COLUMN, stats_arrays)
