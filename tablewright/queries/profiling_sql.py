"""DuckDB reference SQL for the exact (non-approximate) queries in ``queries.profiling``."""

from tablewright.queries.datasets_sql import (
    ACCOUNT_COLUMN_KINDS,
    ACCOUNTS_WITHOUT_NAN,
    FINITE_ACCOUNTS,
    DEDUPLICATED_ACCOUNTS,
    unpivot_accounts_sql,
)

FINITE_CELLS = unpivot_accounts_sql(FINITE_ACCOUNTS)

OUTLIER_CELLS = f"""(
    SELECT row_id, col_name, col_no,
        quantile_cont(number, 0.25) OVER own AS q1,
        quantile_cont(number, 0.75) OVER own AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM {FINITE_CELLS}
    WHERE number IS NOT NULL
    WINDOW own AS (PARTITION BY col_name)
    QUALIFY number < lower_fence OR number > upper_fence)"""


def _union_per_column(
    select_template: str,
    kinds: tuple[str, ...] = ("integer", "float", "boolean", "text"),
) -> str:
    return " UNION ALL ".join(
        select_template.format(name=name, kind=kind, col_no=col_no)
        for col_no, (name, kind) in enumerate(ACCOUNT_COLUMN_KINDS.items())
        if kind in kinds
    )


TABLE_OVERVIEW = f"WITH source AS {ACCOUNTS_WITHOUT_NAN}" + _union_per_column("""
SELECT '{name}' AS col_name, {col_no} AS col_no, '{kind}' AS col_type, count(*) AS n_rows, 14 AS n_cols,
    count(DISTINCT {name}) AS n_distinct
FROM source
""")

DUPLICATE_COUNTS = f"""
SELECT row_id NOT IN (SELECT row_id FROM {DEDUPLICATED_ACCOUNTS}) AS is_duplicate, count(*) AS n_rows
FROM account_rows GROUP BY 1
"""

MISSING_VALUE_REPORT = f"WITH source AS {FINITE_ACCOUNTS}" + _union_per_column("""
SELECT '{name}' AS col_name, count(*) - count({name}) AS n_missing,
    n_missing / nullif(count(*), 0) AS missing_rate, coalesce(missing_rate > 0.5, false) AS is_high
FROM source
""")

MISSING_BY_GROUP = f"""
SELECT tier, col_name, count(number) + count(word) AS n_present, count(*) - n_present AS n_missing
FROM {FINITE_CELLS} WHERE tier IS NOT NULL AND col_name <> 'tier' GROUP BY tier, col_name
"""

NEGATIVE_VALUE_REPORT = f"""
SELECT col_name, count(*) AS n_negative FROM {FINITE_CELLS} WHERE number < 0 GROUP BY col_name
"""

DESCRIBE_NUMERIC_COLUMNS = f"WITH source AS {FINITE_ACCOUNTS}" + _union_per_column(
    """
    SELECT '{name}' AS col_name, count(number) AS n_values, avg(number) AS mean, stddev_samp(number) AS std,
        min(number) AS min_value, quantile_cont(number, 0.25) AS q1, median(number) AS median,
        quantile_cont(number, 0.75) AS q3, max(number) AS max_value
    FROM (SELECT {name}::DOUBLE AS number FROM source)
    """,
    kinds=("integer", "float"),
)

OUTLIER_SUMMARY = f"""
SELECT col_name, q1, q3, lower_fence, upper_fence, count(*) AS n_outliers FROM {OUTLIER_CELLS} GROUP BY ALL
"""

OUTLIER_ROWS = f"""
SELECT * FROM {FINITE_ACCOUNTS}
JOIN (SELECT row_id, list(col_name ORDER BY col_no) AS outlier_columns FROM {OUTLIER_CELLS} GROUP BY row_id)
USING (row_id)
"""

PREVIEW_FIRST_ROWS = f"SELECT * FROM {ACCOUNTS_WITHOUT_NAN} ORDER BY row_id LIMIT 5"
