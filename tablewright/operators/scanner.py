"""Detect cell-level data quality issues and duplicate rows, and suggest a repair for each."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, element_at, expr, lit

from tablewright.functions.columns import (
    NUMERIC_KINDS,
    column_kinds,
    constant,
    count_true_sql,
    literal,
    quoted,
    struct_of,
)
from tablewright.operators.duplicates import (
    drop_duplicates,
    duplicate_counts,
    find_duplicate_rows,
)
from tablewright.operators.repairs import cast_suggestion_sql, normalize_numeric_columns
from tablewright.operators.rules import (
    ALL_RULES,
    CELL_RULES,
    DUPLICATE,
    RULE_NAMES,
    WHOLE_ROW,
    Rule,
)
from tablewright.operators.statistics import (
    STATISTICS_COLUMN,
    column_statistics,
    with_statistics,
)
from tablewright.runtime import checkpoint, run_concurrently, spread

ISSUE_GROUP_COLUMNS = ("col_name", "rule_no", "cause")
DUPLICATE_GROUP_EXPRS = (
    f"{literal(WHOLE_ROW)} AS col_name",
    f"{DUPLICATE.number} AS rule_no",
    f"{DUPLICATE.cause} AS cause",
)


@dataclass(frozen=True)
class Scanner:
    """Validates tables against the rules in ``operators.rules``.

    ``key`` is a unique, non-null column that orders the rows and is excluded from validation. With ``by``,
    each group is scanned independently, and the key only needs to be unique within its group. A cell can
    match several rules, and all rules are evaluated on the original values, before any repair.

    An issue has the ``by`` and ``key`` columns, ``col_name``, ``rule_no``, ``cause``, and a suggested value in
    ``sugg_num`` (numeric columns) or ``sugg_str`` (other columns). Numbers extracted from text populate both.
    """

    key: str
    by: tuple[str, ...] = ()
    missing_threshold: float = 0.5
    outlier_factor: float = 1.5
    rules: tuple[str, ...] = RULE_NAMES

    def __post_init__(self):
        if unknown_rules := set(self.rules) - set(RULE_NAMES):
            raise ValueError(
                f"Unknown rules {sorted(unknown_rules)}; choose from {list(RULE_NAMES)}."
            )

    @property
    def identity(self) -> list[str]:
        return [*self.by, self.key]

    @property
    def finds_duplicates(self) -> bool:
        return DUPLICATE.name in self.rules

    def statistics(self, df: DataFrame) -> DataFrame:
        """Compute the column statistics used by the rules. They can be saved and reused on other data."""
        return column_statistics(df, self.key, self.by)

    def scan(self, df: DataFrame, statistics: DataFrame | None = None) -> DataFrame:
        """Return all issues in the table. The result is empty for a clean table."""
        duplicates_df = self.duplicate_issues(df)
        if statistics is None:
            compute_stats = partial(self.statistics, df)
            checkpoint_duplicates = partial(checkpoint, duplicates_df)
            statistics, duplicates_df = run_concurrently(
                df.sparkSession, compute_stats, checkpoint_duplicates
            )
        return duplicates_df.unionByName(self.cell_issues(spread(df), statistics))

    def count_issues(
        self,
        df: DataFrame,
        statistics: DataFrame | None = None,
        deduplicated: DataFrame | None = None,
    ) -> DataFrame:
        """Return the ``issue_counts`` of ``scan`` without identifying the individual duplicate rows.

        For ``deduplicated``, see ``duplicate_counts``.
        """
        statistics = self.statistics(df) if statistics is None else statistics
        counts_df = issue_counts(self.cell_issues(spread(df), statistics))
        if not self.finds_duplicates:
            return counts_df
        duplicates_df = duplicate_counts(df, self.key, deduplicated).filter(
            "is_duplicate"
        )
        return counts_df.unionByName(
            duplicates_df.selectExpr(*DUPLICATE_GROUP_EXPRS, "n_rows AS n_issues")
        )

    def duplicate_issues(self, df: DataFrame) -> DataFrame:
        duplicates_df = find_duplicate_rows(df, self.key, self.by).filter(
            lit(self.finds_duplicates)
        )
        suggestion_exprs = (
            f"{DUPLICATE.sugg_num} AS sugg_num",
            f"{DUPLICATE.sugg_str} AS sugg_str",
        )
        return duplicates_df.selectExpr("*", *DUPLICATE_GROUP_EXPRS, *suggestion_exprs)

    def cell_issues(self, df: DataFrame, statistics: DataFrame) -> DataFrame:
        """Return cell-level issues using the given statistics. No shuffle is needed unless ``by`` is set.

        Rows are unpivoted into cells first, so the generated code contains each rule only once, regardless
        of the number of columns.
        """
        cells_sql = ", ".join(map(struct_of, self._cells(df).values()))
        matches_sql = ", ".join(
            f"IF({self._condition(rule)}, {rule.number}, NULL)" for rule in CELL_RULES
        )
        sugg_num = _case_by_rule(
            lambda rule: "double(sugg_str)" if rule.finds_number else rule.sugg_num
        )
        id_cols = [quoted(name) for name in self.identity]
        return (
            self._with_limits(df, statistics)
            .selectExpr(
                *id_cols,
                STATISTICS_COLUMN,
                f"posexplode(array({cells_sql})) AS (_position, cell)",
            )
            .selectExpr(*id_cols, "cell", f"{STATISTICS_COLUMN}[_position] AS stats")
            .selectExpr(
                "*", "stats.col_name", f"explode(array({matches_sql})) AS rule_no"
            )
            .filter("rule_no IS NOT NULL")
            .withColumn("sugg_str", _case_by_rule(lambda rule: rule.sugg_str))
            .withColumns(
                {"cause": _case_by_rule(lambda rule: rule.cause), "sugg_num": sugg_num}
            )
            .select(*id_cols, *ISSUE_GROUP_COLUMNS, "sugg_num", "sugg_str")
        )

    def repair_all(
        self, df: DataFrame, statistics: DataFrame | None = None
    ) -> DataFrame:
        """Apply every suggested repair and add ``n_issues``, the issue count of each remaining row.

        Equivalent to calling ``apply_fixes`` on the result of ``scan``. A repair depends only on the cell and
        the statistics, so this avoids building an issue table and joining it back.
        """
        statistics = self.statistics(df) if statistics is None else statistics
        repair_exprs, conditions = {}, []
        for position, (name, cell) in enumerate(self._cells(df).items()):
            bind = partial(
                _bind_rule_sql, cell=cell, stats=f"{STATISTICS_COLUMN}[{position}]"
            )
            branches_by_priority = " ".join(
                f"WHEN {self._condition(rule)} THEN {cast_suggestion_sql(df, name, rule.sugg_num, rule.sugg_str)}"
                for rule in reversed(CELL_RULES)
            )
            repair_exprs[name] = expr(
                f"CASE {bind(branches_by_priority)} ELSE {quoted(name)} END"
            )
            conditions += [bind(self._condition(rule)) for rule in CELL_RULES]
        n_issues = expr(count_true_sql(conditions))
        base_df = drop_duplicates(df, self.key) if self.finds_duplicates else df
        repaired_df = self._with_limits(base_df, statistics).withColumns(
            {**repair_exprs, "n_issues": n_issues}
        )
        return normalize_numeric_columns(
            repaired_df.drop(STATISTICS_COLUMN), list(repair_exprs)
        )

    def _condition(self, rule: Rule) -> str:
        return rule.condition if rule.name in self.rules else "false"

    def _cells(self, df: DataFrame) -> dict[str, dict[str, str]]:
        """Map each data column to the SQL for its ``cell`` fields, sorted by name to match the statistics."""
        return {
            name: _cell_fields_sql(name, kind)
            for name, kind in sorted(column_kinds(df, self.identity).items())
        }

    def _with_limits(self, df: DataFrame, statistics: DataFrame) -> DataFrame:
        """Add the ``stats`` structs used by the rules, applying this scanner's missing and outlier thresholds."""
        iqr_sql = "IF(greatest(abs(q1), abs(q3)) < double('inf'), q3 - q1, NULL)"
        margin_sql = f"{literal(self.outlier_factor)} * {iqr_sql}"
        limits_df = statistics.selectExpr(
            *map(quoted, self.by),
            "col_name",
            "median",
            "mode",
            f"try_divide(n_rows - n_values, n_rows) > {literal(self.missing_threshold)} AS is_mostly_missing",
            f"q1 - {margin_sql} AS lower_fence",
            f"q3 + {margin_sql} AS upper_fence",
        )
        return with_statistics(df, limits_df, self.key, self.by)


def _cell_fields_sql(name: str, kind: str) -> dict[str, str]:
    """Return the SQL expression for each field of a column's ``cell`` struct."""
    value_sql = (
        f"nanvl(double({quoted(name)}), NULL)"
        if kind in NUMERIC_KINDS
        else quoted(name)
    )
    return {
        "is_missing": f"isnull({value_sql})",
        "number": value_sql if kind in NUMERIC_KINDS else "double(NULL)",
        "text": value_sql if kind == "text" else "string(NULL)",
    }


def _bind_rule_sql(rule_sql: str, cell: dict[str, str], stats: str) -> str:
    """Substitute one column's expressions for ``cell`` and ``stats`` in a rule's SQL.

    The optimizer prunes conditions that cannot match the column's type.
    """
    return re.sub(
        r"\bcell\.(\w+)|\bstats\b",
        lambda match: cell[match[1]] if match[1] else stats,
        rule_sql,
    )


def _case_by_rule(get_result_sql: Callable[[Rule], str]) -> Column:
    branches = " ".join(
        f"WHEN {rule.number} THEN {get_result_sql(rule)}" for rule in CELL_RULES
    )
    return expr(f"CASE rule_no {branches} END")


def with_hints(issues_df: DataFrame) -> DataFrame:
    """Add a ``hint`` column with each rule's human-readable repair advice."""
    hints = constant([rule.hint for rule in ALL_RULES], "array<string>")
    return issues_df.withColumn("hint", element_at(hints, col("rule_no")))


def issue_counts(issues_df: DataFrame) -> DataFrame:
    """Count issues by column, rule and cause as ``n_issues``."""
    return issues_df.groupBy(*ISSUE_GROUP_COLUMNS).agg(count("*").alias("n_issues"))


def compare_issue_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Combine two ``issue_counts`` results into ``n_before`` and ``n_after`` per column and rule."""
    combined_df = before_df.selectExpr(
        "col_name", "rule_no", "n_issues AS n_before", "0 AS n_after"
    ).unionByName(
        after_df.selectExpr(
            "col_name", "rule_no", "0 AS n_before", "n_issues AS n_after"
        )
    )
    agg_exprs = (F.sum(name).alias(name) for name in ("n_before", "n_after"))
    return combined_df.groupBy("col_name", "rule_no").agg(*agg_exprs)
