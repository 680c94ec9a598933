"""Data quality jobs that detect issues and repair them, automatically or according to review decisions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tablewright.functions.columns import data_columns
from tablewright.functions.delimited import Dialect
from tablewright.operators.lookups import filter_by_keys
from tablewright.operators.repairs import (
    IS_DROPPED,
    apply_fixes,
    normalize_numeric_columns,
    mark_fixes,
)
from tablewright.operators.review import (
    get_accepted_issues,
    get_latest_decisions,
    issue_key_columns,
)
from tablewright.operators.scanner import Scanner, compare_issue_counts, with_hints
from tablewright.plans.ingestion import ingest_files
from tablewright.runtime import (
    CODEGEN_SETTINGS,
    run_concurrently,
    with_default_settings,
    tasks_sized_for,
)
from tablewright.sources.keyed_table import KeyedTable
from tablewright.sources.tables import OutputFolder


def inspect_files(
    spark: SparkSession,
    input_path: str,
    output: str,
    missing_threshold: float = 0.5,
    schema: StructType | str | None = None,
    decisions: DataFrame | None = None,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Scan and repair each delimited file under a path independently.

    Applies every suggested fix by default. If ``decisions`` on the issues of an earlier run are given, only
    the accepted fixes are applied. Writes ``records`` and its quarantine, ``statistics``, ``issues`` and
    ``repaired``, and returns the repaired table.
    """
    out = OutputFolder.claim(spark, output)
    records = ingest_files(spark, input_path, output, schema, dialect).accepted
    scanner = Scanner(
        "record_no", by=("file_path",), missing_threshold=missing_threshold
    )
    statistics = out.write("statistics", scanner.statistics(records))

    def write_issues() -> DataFrame:
        return out.write("issues", with_hints(scanner.scan(records, statistics)))

    if decisions is not None:
        accepted = get_accepted_issues(write_issues(), decisions, scanner.identity)
        return out.write("repaired", apply_fixes(records, accepted, scanner.identity))
    repair = partial(repair_table, records, scanner, output, statistics)
    # Apply the session settings before starting the threads so they cannot change during query planning.
    with with_default_settings(spark, CODEGEN_SETTINGS):
        _, repaired = run_concurrently(spark, write_issues, repair)
    return repaired


def repair_table(
    df: DataFrame,
    scanner: Scanner,
    output: str,
    statistics: DataFrame | None = None,
    count_issues: bool = True,
) -> DataFrame:
    """Apply every suggested fix and write the result as ``repaired``, including ``n_issues`` by default."""
    out = OutputFolder.claim(df.sparkSession, output)
    repaired = scanner.repair_all(df, statistics)
    with with_default_settings(df.sparkSession, CODEGEN_SETTINGS):
        return out.write(
            "repaired", repaired if count_issues else repaired.drop("n_issues")
        )


def measure_repair_effect(df: DataFrame, scanner: Scanner, output: str) -> DataFrame:
    """Count issues per column and rule before and after ``repair_table``, recomputing statistics after repair."""
    statistics = scanner.statistics(df)
    repaired = repair_table(df, scanner, output, statistics, count_issues=False)
    counts_before = scanner.count_issues(df, statistics, deduplicated=repaired)
    return compare_issue_counts(counts_before, scanner.count_issues(repaired))


def merge_decisions(
    df: DataFrame, decisions: DataFrame, scanner: Scanner, output: str
) -> DataFrame:
    """Merge review decisions into ``table``, the stored copy of ``df``, and return the updated table.

    Only rows referenced by a decision are checked for cell issues and rewritten. Fixes are always applied to
    the original values, so replaying a log is idempotent and withdrawing an acceptance reverts its fix.
    Decisions that match no issue are quarantined in ``decisions``.
    """
    out = OutputFolder.claim(df.sparkSession, output)
    key = scanner.identity
    initial_df = normalize_numeric_columns(df, data_columns(df, key)).withColumn(
        "n_fixed", lit(0)
    )
    table = KeyedTable(df.sparkSession, out.path("table"), initial_df.schema, key)

    def match_decisions() -> DataFrame:
        cell_issues = scanner.cell_issues(
            filter_by_keys(df, decisions, key), scanner.statistics(df)
        )
        issues = cell_issues.unionByName(scanner.duplicate_issues(df))
        joined = get_latest_decisions(decisions, key).join(
            issues, issue_key_columns(key), "left"
        )
        return out.write_screened(
            "decisions", joined, col("cause").isNotNull()
        ).accepted

    with tasks_sized_for(
        df.sparkSession,
        sum(run_concurrently(df.sparkSession, df.count, decisions.count)),
    ):
        _, matched = run_concurrently(
            df.sparkSession, lambda: table.create_if_absent(initial_df), match_decisions
        )
        changes = mark_fixes(
            filter_by_keys(df, matched, key), matched.filter("accepted"), key
        )
        table.merge(changes, delete_if=col(IS_DROPPED))
    return table.read()
