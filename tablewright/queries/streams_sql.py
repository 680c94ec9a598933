"""DuckDB reference SQL for the results of the ``queries.streams`` jobs once all input has been processed."""

from tablewright.queries.datasets_sql import (
    FINITE_ACCOUNTS,
    FINITE_READINGS,
    PARCEL_NUMBER,
    PRICE_NUMBER,
)
from tablewright.queries.evaluation_sql import OUTPUTS_WITH_LOSS
from tablewright.queries.quality_sql import CURRENT_DECISIONS, SCAN_ISSUES

STREAM_CLEAN_ROWS = f"""
SELECT row_id, account, checking, savings, {PRICE_NUMBER} AS price_num, {PARCEL_NUMBER} AS parcel_num,
    ltrim(url, 'htps:/') AS url
FROM {FINITE_ACCOUNTS} WHERE account IS NOT NULL AND checking IS NOT NULL
"""

STREAM_SCAN_ISSUES = f"""
SELECT col_name, rule_no, cause, count(*) AS n_issues FROM ({SCAN_ISSUES}) GROUP BY ALL
"""

STREAM_UPSERT_DECISIONS = CURRENT_DECISIONS

STREAM_FILL_FORWARD = f"""
SELECT reading_id, series_id,
    last_value(temperature IGNORE NULLS) OVER so_far AS temperature,
    last_value(humidity IGNORE NULLS) OVER so_far AS humidity,
    last_value(wind IGNORE NULLS) OVER so_far AS wind,
    last_value(ozone IGNORE NULLS) OVER so_far AS ozone
FROM {FINITE_READINGS}
WINDOW so_far AS (PARTITION BY series_id ORDER BY taken_at, reading_id)
"""

STREAM_TRAINING_METRICS = f"""
SELECT run_id, phase, epoch_no, count(*) AS n_outputs, avg(loss) AS mean_loss,
    avg((predicted_no = label_no)::INT) AS accuracy
FROM {OUTPUTS_WITH_LOSS} GROUP BY ALL
"""
