"""DuckDB reference queries for ``queries.cleaning``."""

from tablewright.queries.datasets_sql import (
    ACCOUNTS_WITHOUT_NAN,
    FINITE_ACCOUNTS,
    FINITE_READINGS,
    DEDUPLICATED_ACCOUNTS,
    PARCEL_NUMBER,
    PRICE_NUMBER,
)

DROP_DUPLICATE_ROWS = f"""
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS new_row_no, * EXCLUDE (row_id)
FROM {DEDUPLICATED_ACCOUNTS}
"""

BLANK_INVALID_VALUES = f"""
SELECT * REPLACE (
    CASE WHEN visits BETWEEN 0 AND 1000 THEN visits END AS visits,
    CASE WHEN tier IN ('basic', 'plus', 'premium', 'student') THEN tier END AS tier)
FROM {FINITE_ACCOUNTS}
"""

DROP_INCOMPLETE_ROWS = f"SELECT * FROM {FINITE_READINGS} WHERE COLUMNS(*) IS NOT NULL"

DROP_ROWS_MISSING_REQUIRED = f"""
SELECT * FROM {FINITE_ACCOUNTS} WHERE account IS NOT NULL AND checking IS NOT NULL AND savings IS NOT NULL
"""

RENAME_AND_SELECT_COLUMNS = f"""
SELECT row_id, source.checking AS savings, source.savings AS checking, visits AS visit_count
FROM {ACCOUNTS_WITHOUT_NAN} AS source
"""

PARSE_NUMBERS_FROM_TEXT = f"""
SELECT row_id, {PRICE_NUMBER} AS price_num, {PARCEL_NUMBER} AS parcel_num FROM account_rows
"""

PARSE_CURRENCY_STRICT = r"""
WITH bare AS (SELECT row_id, trim(regexp_replace(price, '[$,]', '', 'g'), ' ') AS rest FROM account_rows),
judged AS (
    SELECT *, CASE
        WHEN coalesce(rest, '') = '' THEN 'missing'
        WHEN regexp_full_match(rest, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'ok'
        ELSE 'invalid' END AS status
    FROM bare)
SELECT row_id, CASE WHEN status = 'ok' THEN rest::DOUBLE END AS amount, status FROM judged
"""

STRIP_URL_PREFIX = """
SELECT row_id, ltrim(url, 'htps:/') AS url_by_chars, regexp_replace(url, '^https://', '') AS url_by_literal
FROM account_rows
"""

SPLIT_BIRTHDAY = """
WITH split AS (SELECT *, coalesce(string_split(birthday, '-'), [NULL]) AS parts FROM account_rows)
SELECT row_id, list_resize(parts, max(len(parts)) OVER ()) AS parts,
    substr(birthday, 1, 2) AS birth_month,
    substr(birthday, 3, 2) AS birth_day,
    substr(birthday, 5) AS birth_year
FROM split
"""

MELT_BALANCES = f"""
SELECT *, row_number() OVER (ORDER BY account_type, row_id) - 1 AS new_row_no
FROM (
    SELECT row_id, unnest(['Checking', 'Savings']) AS account_type, account,
        unnest([checking, savings]) AS amount
    FROM {ACCOUNTS_WITHOUT_NAN})
"""

WRANGLE_AND_TIDY_ACCOUNTS = f"""
WITH kept AS (
    SELECT row_id, account, url, string_split(birthday, '-') AS born, {PARCEL_NUMBER} AS parcel,
        CASE WHEN isfinite(checking) THEN checking END AS checking,
        CASE WHEN isfinite(savings) THEN savings END AS savings,
        CASE WHEN isfinite(credit_limit) THEN credit_limit END AS credit_limit,
        CASE WHEN visits >= 0 THEN visits END AS visits
    FROM {DEDUPLICATED_ACCOUNTS}
    WHERE account IS NOT NULL AND birthday IS NOT NULL),
filled AS (
    SELECT * REPLACE (
        last_value(checking IGNORE NULLS) OVER (ORDER BY row_id) AS checking,
        last_value(savings IGNORE NULLS) OVER (ORDER BY row_id DESC) AS savings,
        coalesce(credit_limit, avg(credit_limit) OVER ()) AS credit_limit,
        coalesce(visits, min(visits) OVER ()) AS visits)
    FROM kept)
SELECT row_id, account, unnest(['Checking', 'Savings']) AS account_type,
    unnest([checking, savings]) AS amount, visits, credit_limit, parcel, ltrim(url, 'htps:/') AS url,
    born[1] AS birth_month, born[2] AS birth_day, born[3] AS birth_year
FROM filled
"""

FIRST_ROW_PER_ACCOUNT = f"""
SELECT * FROM {ACCOUNTS_WITHOUT_NAN} QUALIFY row_id = min(row_id) OVER (PARTITION BY account)
"""
