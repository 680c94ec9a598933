"""Row deduplication. Rows are duplicates if all non-key columns match; null and NaN compare equal.

These operators use aggregations rather than window functions, so duplicates are combined before the
shuffle: a row repeated billions of times reaches its reducer once per input partition. When the result
does not include the column values, only their ``row_digest`` is shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    sha2,
    struct,
    to_json,
    unhex,
)

from tablewright.functions.columns import (
    JSON_MICROSECONDS,
    ColumnNames,
    as_list,
    quoted_col,
    column_kinds,
    columns,
    data_columns,
    quoted,
    struct_of,
)
from tablewright.operators.cleaning import blank_nan
from tablewright.operators.ordering import number_rows, choose_num_ranges
from tablewright.runtime import materialize, create_small_dataframe


def row_digest(df: DataFrame, key: ColumnNames = ()) -> Column:
    """Return the SHA-256 digest of a row's non-key columns, which is 32 bytes regardless of row width."""
    # Adding zero normalizes -0.0 to 0.0, so equal numbers serialize identically.
    field_exprs = {
        f"c{position}": (
            f"nanvl({quoted(name)} + 0, NULL)" if kind == "float" else quoted(name)
        )
        for position, (name, kind) in enumerate(column_kinds(df, key).items())
    }
    return unhex(sha2(to_json(expr(struct_of(field_exprs)), JSON_MICROSECONDS), 256))


def drop_duplicates(
    df: DataFrame, key: ColumnNames, subset: ColumnNames | None = None
) -> DataFrame:
    """Deduplicate rows (comparing only ``subset``, if given), keeping the one with the lowest key."""
    key = as_list(key)
    dedup_cols = data_columns(df, key) if subset is None else as_list(subset)
    agg_cols = key + data_columns(df, key + dedup_cols)
    grouped = blank_nan(df).groupBy(*columns(dedup_cols))
    if len(agg_cols) == 1:
        deduplicated_df = grouped.agg(F.min(quoted_col(key[0])).alias(key[0]))
    else:
        deduplicated_df = grouped.agg(
            F.min(struct(*columns(agg_cols))).alias("_first")
        ).select("*", "_first.*")
    return deduplicated_df.select(columns(df.columns))


def deduplicate_and_renumber(
    df: DataFrame, key: str, name: str = "row_no"
) -> DataFrame:
    """Apply ``drop_duplicates`` and add a zero-based row number ordered by ``key``.

    Deduplication runs on digests and numbering on keys alone, so full rows are shuffled only once, to join
    them to their row numbers. Falls back to deduplicating full rows if any key is null or not unique.
    """
    df = blank_nan(df)
    [[n_rows, n_keys]] = df.agg(count("*"), count_distinct(quoted_col(key))).collect()
    if n_keys < n_rows:
        return number_rows(drop_duplicates(df, key), key, name, keys_like=df)
    first_keys_df = materialize(
        drop_duplicates(_compute_row_digests(df, key), key).select(quoted_col(key))
    )
    # Each task holds the row numbers for its keys in memory, so scale the partition count with the row count.
    n_partitions = choose_num_ranges(df.sparkSession, n_rows)
    numbered_df = (
        number_rows(first_keys_df, key, name)
        .repartition(n_partitions, quoted_col(key))
        .hint("shuffle_hash")
    )
    # Adding zero normalizes -0.0 to 0.0, matching what groupBy does.
    float_cols = [
        col_name for col_name, kind in column_kinds(df, key).items() if kind == "float"
    ]
    rows_df = df.withColumns(
        {
            col_name: quoted_col(col_name) + lit(0).cast("float")
            for col_name in float_cols
        }
    )
    return (
        rows_df.repartition(n_partitions, quoted_col(key))
        .join(numbered_df, key)
        .select(columns([*df.columns, name]))
    )


def _compute_row_digests(df: DataFrame, key: str) -> DataFrame:
    """Return each row's key and digest. Strings are hashed as binary so malformed values stay distinct."""
    string_cols = [
        name for name, kind in column_kinds(df, key).items() if kind == "text"
    ]
    binary_df = df.withColumns(
        {name: quoted_col(name).cast("binary") for name in string_cols}
    )
    return binary_df.select(
        quoted_col(key), row_digest(binary_df, key).alias("_digest")
    )


def find_duplicate_rows(df: DataFrame, key: str, by: ColumnNames = ()) -> DataFrame:
    """Return the ``by`` and ``key`` columns of rows that duplicate an earlier row in their group."""
    group_cols = columns(as_list(by))
    first_keys_df = df.groupBy(*group_cols, row_digest(df, [key, *as_list(by)])).agg(
        F.min(quoted_col(key)).alias(key)
    )
    group_conditions = [
        f"every.{name} <=> kept.{name}" for name in map(quoted, as_list(by))
    ]
    join_condition = expr(
        " AND ".join([*group_conditions, f"every.{quoted(key)} = kept.{quoted(key)}"])
    )
    # Force a sort-merge join: nearly all rows are first occurrences, however low Spark's size estimate is.
    kept_df = first_keys_df.alias("kept").hint("merge")
    return (
        df.select(*group_cols, quoted_col(key))
        .alias("every")
        .join(kept_df, join_condition, "left_anti")
    )


def duplicate_counts(
    df: DataFrame,
    key: ColumnNames = (),
    deduplicated_df: DataFrame | None = None,
    sizes: tuple[int, int] | None = None,
) -> DataFrame:
    """Count first occurrences and duplicates as ``n_rows`` per ``is_duplicate``, omitting zero counts.

    Pass ``deduplicated_df`` if it is already stored, to avoid grouping the rows again. Pass ``sizes``,
    the row counts before and after deduplication, to avoid scanning the data at all.
    """
    if sizes:
        tally_df = create_small_dataframe(
            df.sparkSession, [sizes], "total long, firsts long"
        ).coalesce(1)
    elif deduplicated_df is None:
        digest_counts_df = df.groupBy(row_digest(df, key)).agg(
            count("*").alias("_copies")
        )
        tally_df = digest_counts_df.selectExpr("1 AS firsts", "_copies AS total")
    else:
        tally_df = deduplicated_df.selectExpr("1 AS firsts", "0 AS total").union(
            df.selectExpr("0", "1")
        )
    counts_df = tally_df.selectExpr(
        "sum(firsts) AS firsts", "sum(total - firsts) AS later"
    ).selectExpr("stack(2, false, firsts, true, later) AS (is_duplicate, n_rows)")
    return counts_df.filter("n_rows > 0")


def latest_per_key(df: DataFrame, key: ColumnNames, order_by: ColumnNames) -> DataFrame:
    """Return the latest row for each key, according to ``order_by``."""
    key = as_list(key)
    latest_row = max_by(
        struct(*columns(data_columns(df, key))), struct(*columns(as_list(order_by)))
    )
    latest_df = df.groupBy(*columns(key)).agg(latest_row.alias("_latest"))
    return latest_df.select("*", "_latest.*").select(columns(df.columns))
