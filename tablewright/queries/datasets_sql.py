"""DuckDB subqueries and expressions over the input tables, shared by the reference queries."""

ACCOUNTS_WITHOUT_NAN = """(
    SELECT * REPLACE (
        CASE WHEN NOT isnan(checking) THEN checking END AS checking,
        CASE WHEN NOT isnan(savings) THEN savings END AS savings,
        CASE WHEN NOT isnan(credit_limit) THEN credit_limit END AS credit_limit)
    FROM account_rows)"""

FINITE_ACCOUNTS = """(
    SELECT * REPLACE (
        CASE WHEN isfinite(checking) THEN checking END AS checking,
        CASE WHEN isfinite(savings) THEN savings END AS savings,
        CASE WHEN isfinite(credit_limit) THEN credit_limit END AS credit_limit)
    FROM account_rows)"""

DEDUPLICATED_ACCOUNTS = f"(SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM {ACCOUNTS_WITHOUT_NAN} GROUP BY ALL)"

FINITE_READINGS = """(
    SELECT * REPLACE (
        CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
        CASE WHEN isfinite(humidity) THEN humidity END AS humidity,
        CASE WHEN isfinite(wind) THEN wind END AS wind,
        CASE WHEN isfinite(ozone) THEN ozone END AS ozone)
    FROM series_readings)"""

ACCOUNT_COLUMN_KINDS = {
    "account": "text",
    "home_branch": "text",
    "tier": "text",
    "checking": "float",
    "savings": "float",
    "visits": "integer",
    "credit_limit": "float",
    "is_active": "boolean",
    "price": "text",
    "parcel": "text",
    "url": "text",
    "birthday": "text",
    "note": "text",
    "fax": "text",
}

PRICE_NUMBER = r"""try_cast(
    regexp_extract(regexp_replace(price, '[^0-9.-]', '', 'g'), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$') AS DOUBLE)"""
PARCEL_NUMBER = "try_cast(regexp_extract(parcel, '[0-9]+') AS DOUBLE)"


def unpivot_accounts_sql(source_sql: str) -> str:
    """Build SQL that unpivots to one row per cell, with numeric values in ``number`` and others in ``word``."""
    selects = [
        f"SELECT row_id, tier, '{col_name}' AS col_name, {col_no} AS col_no, '{col_type}' AS col_type, "
        + (
            f"{col_name}::DOUBLE AS number, NULL::VARCHAR AS word"
            if col_type in ("integer", "float")
            else f"NULL::DOUBLE AS number, {col_name}::VARCHAR AS word"
        )
        + " FROM source"
        for col_no, (col_name, col_type) in enumerate(ACCOUNT_COLUMN_KINDS.items())
    ]
    return f"(WITH source AS (FROM {source_sql}) " + "\nUNION ALL ".join(selects) + ")"
