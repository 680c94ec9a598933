"""DuckDB reference queries for ``queries.imputation``."""

from tablewright.queries.datasets_sql import (
    ACCOUNT_COLUMN_KINDS,
    ACCOUNTS_WITHOUT_NAN,
    FINITE_ACCOUNTS,
    FINITE_READINGS,
)


def _median_or_mode_sql(name: str, kind: str) -> str:
    if kind in ("integer", "float"):
        return f"(SELECT median({name}::DOUBLE) FROM source)"
    mode_sql = f"SELECT {name} FROM source WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1"
    return f"({mode_sql} LIMIT 1)" + (", 'UNK'" if kind == "text" else "")


def _directional_fill_sql(direction: str) -> str:
    fill_exprs = (
        f"last_value({name} IGNORE NULLS) OVER so_far AS {name}"
        for name in ACCOUNT_COLUMN_KINDS
    )
    return f"""
    SELECT row_id, {", ".join(fill_exprs)} FROM {FINITE_ACCOUNTS} WINDOW so_far AS (ORDER BY row_id {direction})
    """


def _filled(name: str, kind: str) -> str:
    return f"coalesce({name}, {_median_or_mode_sql(name, kind)}) AS {name}"


FILL_MEAN = f"""
SELECT row_id,
    coalesce(checking, avg(checking) OVER ()) AS checking,
    coalesce(savings, avg(savings) OVER ()) AS savings,
    coalesce(visits, avg(visits) OVER ()) AS visits,
    coalesce(credit_limit, avg(credit_limit) OVER ()) AS credit_limit
FROM {FINITE_ACCOUNTS}
"""

FILL_MEDIAN_AND_MODE = f"""
WITH source AS {ACCOUNTS_WITHOUT_NAN}
SELECT row_id, {", ".join(_filled(name, kind) for name, kind in ACCOUNT_COLUMN_KINDS.items())} FROM source
"""

FILL_FORWARD = _directional_fill_sql("ASC")

FILL_BACKWARD = _directional_fill_sql("DESC")

FILL_SERIES_GAPS = f"""
SELECT reading_id, series_id,
    last_value(temperature IGNORE NULLS) OVER (series ORDER BY taken_at, reading_id) AS temperature,
    last_value(humidity IGNORE NULLS) OVER (series ORDER BY taken_at DESC, reading_id DESC) AS humidity,
    coalesce(wind, avg(wind) OVER series) AS wind,
    coalesce(ozone, min(ozone) OVER series) AS ozone
FROM {FINITE_READINGS}
WINDOW series AS (PARTITION BY series_id)
"""

FILL_WITHIN_ACCOUNTS = f"""
SELECT row_id, account,
    last_value(checking IGNORE NULLS) OVER (own ORDER BY row_id) AS checking,
    last_value(savings IGNORE NULLS) OVER (own ORDER BY row_id DESC) AS savings,
    coalesce(visits, first_value(visits) OVER (own ORDER BY row_id)) AS visits,
    coalesce(credit_limit, max(credit_limit) OVER own) AS credit_limit
FROM {FINITE_ACCOUNTS}
WINDOW own AS (PARTITION BY account, CASE WHEN account IS NULL THEN row_id END)
"""

FILL_BASELINE_AND_WORST = f"""
SELECT row_id,
    coalesce(checking, first_value(checking) OVER (ORDER BY row_id)) AS checking,
    coalesce(savings, avg(savings) OVER ()) AS savings,
    coalesce(visits, min(visits) OVER ()) AS visits,
    coalesce(credit_limit, max(credit_limit) OVER ()) AS credit_limit
FROM {FINITE_ACCOUNTS}
"""
