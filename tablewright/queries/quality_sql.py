"""DuckDB reference SQL for the queries in ``queries.quality``."""

from tablewright.queries.datasets_sql import (
    ACCOUNT_COLUMN_KINDS,
    ACCOUNTS_WITHOUT_NAN,
    unpivot_accounts_sql,
)


def _scan_issues_sql(accounts_sql: str) -> str:
    return rf"""
    WITH scanned AS MATERIALIZED (FROM {accounts_sql}),
    cells AS MATERIALIZED (
        SELECT *, col_type IN ('integer', 'float') AS is_numeric,
            number IS NULL AND word IS NULL AS is_missing,
            regexp_full_match(word, '\$[0-9,]+(\.[0-9]+)?') AS is_currency
        FROM {unpivot_accounts_sql("scanned")}),
    modes AS (
        SELECT col_name, word AS commonest FROM cells WHERE word IS NOT NULL GROUP BY col_name, word
        QUALIFY row_number() OVER (PARTITION BY col_name ORDER BY count(*) DESC, word) = 1),
    measures AS (
        SELECT col_name, avg(is_missing::INT) AS missing_share, quantile_cont(number, 0.25) AS q1,
            median(number) AS middle, quantile_cont(number, 0.75) AS q3
        FROM cells GROUP BY col_name),
    judged AS MATERIALIZED (FROM cells JOIN measures USING (col_name) LEFT JOIN modes USING (col_name))
    SELECT row_id, '__ROW__' AS col_name, 1 AS rule_no, 'duplicate row' AS cause,
        NULL::DOUBLE AS sugg_num, 'DROP' AS sugg_str
    FROM scanned QUALIFY row_id > min(row_id) OVER (PARTITION BY {", ".join(ACCOUNT_COLUMN_KINDS)})
    UNION ALL
    SELECT row_id, col_name, 2, CASE WHEN missing_share > 0.5 THEN 'missing (>50%)' ELSE 'missing' END,
        middle, CASE WHEN NOT is_numeric THEN coalesce(commonest, 'UNK') END
    FROM judged WHERE is_missing
    UNION ALL
    SELECT row_id, col_name, 3, '±inf', NULL, NULL FROM judged WHERE isinf(number)
    UNION ALL
    SELECT row_id, col_name, 4, 'negative value', 0, NULL FROM judged WHERE number < 0
    UNION ALL
    SELECT row_id, col_name, 5, 'outlier', middle, NULL FROM judged
    WHERE isfinite(q1) AND isfinite(q3) AND number NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
    UNION ALL
    SELECT row_id, col_name, 6, 'currency string', amount::DOUBLE, amount
    FROM (SELECT *, nullif(regexp_replace(word, '[$,]', '', 'g'), '') AS amount FROM judged WHERE is_currency)
    UNION ALL
    SELECT row_id, col_name, 7, 'mixed string&number', digits::DOUBLE,
        coalesce(nullif(ltrim(digits, '0'), ''), '0')
    FROM (SELECT *, regexp_extract(word, '[0-9]+') AS digits FROM judged WHERE NOT is_currency)
    WHERE digits <> ''
    UNION ALL
    SELECT row_id, col_name, 8, 'URL prefix', NULL, regexp_replace(word, '^[A-Za-z]+://', '')
    FROM judged WHERE regexp_matches(word, '^[Hh][Tt][Tt][Pp][Ss]?://')
    """


def _apply_repairs_sql(accepted_issues_sql: str) -> str:
    def repair_column_sql(name: str, kind: str) -> str:
        fix = f"fixes['{name}']"
        non_numeric_fixes = {
            "text": f"{fix}.sugg_str",
            "boolean": f"try_cast({fix}.sugg_str AS BOOLEAN)",
        }
        value = f"CASE WHEN {fix} IS NULL THEN {name} ELSE {non_numeric_fixes.get(kind, f'{fix}.sugg_num')} END"
        if kind in non_numeric_fixes:
            return f"{value} AS {name}"
        return f"CASE WHEN isfinite({value}) THEN {value} END AS {name}"

    return f"""
    WITH winners AS (
        SELECT row_id, col_name, arg_max({{'sugg_num': sugg_num, 'sugg_str': sugg_str}}, rule_no) AS fix
        FROM ({accepted_issues_sql}) GROUP BY row_id, col_name),
    per_row AS (SELECT row_id, map_from_entries(list((col_name, fix))) AS fixes FROM winners GROUP BY row_id)
    SELECT row_id, {", ".join(repair_column_sql(name, kind) for name, kind in ACCOUNT_COLUMN_KINDS.items())},
        coalesce(cardinality(fixes), 0)::INT AS n_fixed
    FROM account_rows LEFT JOIN per_row USING (row_id)
    WHERE fixes['__ROW__'] IS NULL
    """


CURRENT_DECISIONS = """
SELECT row_id, col_name, rule_no, decision_id, accepted, reviewer, decided_at FROM review_decisions
QUALIFY 1 = row_number() OVER (
    PARTITION BY row_id, col_name, rule_no ORDER BY decided_at DESC, decision_id DESC)
"""

SCAN_ISSUES = _scan_issues_sql(ACCOUNTS_WITHOUT_NAN)

ISSUE_REVIEW_QUEUE = f"""
SELECT row_number() OVER (ORDER BY rule_no, list_position({list(ACCOUNT_COLUMN_KINDS)}, col_name), row_id)
        AS issue_no,
    count(*) OVER () AS n_issues, * EXCLUDE (sugg_num, sugg_str)
FROM ({SCAN_ISSUES}) JOIN {ACCOUNTS_WITHOUT_NAN} USING (row_id)
"""

REPAIR_ALL_ISSUES = (
    f"SELECT * EXCLUDE (n_fixed) FROM ({_apply_repairs_sql(SCAN_ISSUES)})"
)

REPAIR_REVIEWED_ISSUES = _apply_repairs_sql(
    f"FROM ({SCAN_ISSUES}) JOIN ({CURRENT_DECISIONS}) USING (row_id, col_name, rule_no) WHERE accepted"
)

REVIEW_PROGRESS = f"""
SELECT col_name, rule_no, count(cause) AS n_issues,
    count(cause) FILTER (accepted) AS n_accepted,
    count(cause) FILTER (NOT accepted) AS n_refused,
    count(cause) FILTER (accepted IS NULL) AS n_open,
    count(*) - count(cause) AS n_unmatched
FROM ({SCAN_ISSUES}) FULL JOIN ({CURRENT_DECISIONS}) USING (row_id, col_name, rule_no)
GROUP BY col_name, rule_no
"""

ISSUES_BEFORE_AND_AFTER_REPAIR = f"""
SELECT col_name, rule_no, count(*) FILTER (NOT is_after) AS n_before, count(*) FILTER (is_after) AS n_after
FROM (
    SELECT *, false AS is_after FROM ({SCAN_ISSUES})
    UNION ALL
    SELECT *, true FROM ({_scan_issues_sql(f"({REPAIR_ALL_ISSUES})")}))
GROUP BY col_name, rule_no
"""

FETCH_REVIEWED_ROWS = f"""
SELECT * FROM {ACCOUNTS_WITHOUT_NAN} WHERE row_id IN (SELECT row_id FROM review_decisions)
"""
