from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tablewright.operators import lookups
from tablewright.operators.repairs import apply_fixes
from tablewright.operators.rules import RULE_NAMES
from tablewright.operators.scanner import Scanner, with_hints
from tablewright.plans.inspection import merge_decisions
from tablewright.sources.tables import read_table
from tests.support import INF, assert_rows_equal, rows_of, table, values


@pytest.fixture
def shop(spark):
    rows = [
        (10.0, "Paris", "$1,200.50"),
        (12.0, "Oslo", "12 kg"),
        (12.0, "Oslo", "12 kg"),
        (None, None, "https://shop.example/7"),
        (-3.0, "Paris", "plain"),
        (14.0, "Rome", "plain"),
        (500.0, "Lima", "HTTP://a.example"),
        (INF, "Bern", "plain"),
        (11.0, "Kyiv", "plain"),
        (13.0, "Riga", "plain"),
    ]
    return table(
        spark,
        "id long, amount double, city string, note string",
        [(i, *row) for i, row in enumerate(rows)],
    )


def test_each_rule_reports_cause_and_suggestion(shop):
    assert_rows_equal(
        Scanner("id").scan(shop),
        [
            (0, "note", 6, "currency string", 1200.5, "1200.50"),
            (1, "note", 7, "mixed string&number", 12.0, "12"),
            (2, "__ROW__", 1, "duplicate row", None, "DROP"),
            (2, "note", 7, "mixed string&number", 12.0, "12"),
            (3, "amount", 2, "missing", 12.0, None),
            (3, "city", 2, "missing", None, "Oslo"),
            (3, "note", 7, "mixed string&number", 7.0, "7"),
            (3, "note", 8, "URL prefix", None, "shop.example/7"),
            (4, "amount", 4, "negative value", 0.0, None),
            (4, "amount", 5, "outlier", 12.0, None),
            (6, "amount", 5, "outlier", 12.0, None),
            (6, "note", 8, "URL prefix", None, "a.example"),
            (7, "amount", 3, "±inf", None, None),
            (7, "amount", 5, "outlier", 12.0, None),
        ],
    )


def test_thresholds_and_rules_are_configurable(shop):
    scanner = Scanner(
        "id", missing_threshold=0.05, outlier_factor=10, rules=("missing", "outlier")
    )
    expected = [
        (3, "missing (>50%)"),
        (3, "missing (>50%)"),
        (6, "outlier"),
        (7, "outlier"),
    ]
    assert_rows_equal(scanner.scan(shop).select("id", "cause"), expected)
    assert_rows_equal(
        Scanner("id", rules=("duplicate",)).scan(shop).select("id"), [[2]]
    )
    with pytest.raises(ValueError, match="Unknown rules"):
        Scanner("id", rules=("typo",))


def test_each_rule_has_distinct_hint(shop):
    assert with_hints(Scanner("id").scan(shop)).select(
        "hint"
    ).distinct().count() == len(RULE_NAMES)


def test_clean_table_has_no_issues(shop):
    assert Scanner("id").scan(shop.filter("id IN (5, 8, 9)")).isEmpty()


def test_infinite_quartiles_flag_no_outliers(spark):
    df = table(spark, "id long, x double", enumerate([1.0, 2.0, INF, INF]))
    assert Scanner("id", rules=("outlier",)).scan(df).isEmpty()


def test_highest_accepted_rule_takes_precedence_even_if_fix_is_null(shop):
    issues = Scanner("id").scan(shop)
    assert values(apply_fixes(shop, issues, "id"), "amount") == [
        10,
        12,
        12,
        12,
        14,
        12,
        12,
        11,
        13,
    ]
    partially_fixed = apply_fixes(shop, issues.filter("rule_no IN (3, 4)"), "id")
    assert values(partially_fixed, "amount") == [
        10,
        12,
        12,
        None,
        0,
        14,
        500,
        None,
        11,
        13,
    ]
    assert values(partially_fixed, "n_fixed") == [0, 0, 0, 0, 1, 0, 0, 1, 0, 0]


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_repair_all_matches_applying_all_fixes_per_group(
    spark, awkward_dir, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    df = read_table(spark, awkward_dir, "account_rows").select(
        "row_id", "account", "checking", "is_active", "price"
    )
    scanner = Scanner("row_id", by=("account",))
    repaired = scanner.repair_all(df).drop("n_issues")
    assert_rows_equal(
        repaired, rows_of(apply_fixes(df, scanner.scan(df), "row_id").drop("n_fixed"))
    )
    null_group = (
        Scanner("row_id")
        .repair_all(df.filter("account IS NULL").drop("account"))
        .drop("n_issues")
    )
    assert_rows_equal(
        repaired.filter("account IS NULL").drop("account"), rows_of(null_group)
    )


def test_repair_supports_arbitrary_column_names_and_types(spark):
    schema = "`row.no` long, `clerk_no.` decimal(4, 1), `{day}` date, `it's ``x``` array<int>"
    df = table(
        spark,
        schema,
        [(0, Decimal("1.5"), date(2025, 1, 2), [1]), (1, None, None, None)],
    )
    expected = [(0, 1.5, date(2025, 1, 2), [1], 0), (1, 1.5, date(2025, 1, 2), None, 3)]
    assert_rows_equal(Scanner("row.no").repair_all(df), expected)
    assert_rows_equal(apply_fixes(df, Scanner("row.no").scan(df), "row.no"), expected)


def test_repair_supports_wide_tables(spark):
    df = spark.range(2).selectExpr("id", *(f"id - 1 AS x{i}" for i in range(200)))
    repaired = Scanner("id", rules=("negative",)).repair_all(df)
    assert_rows_equal(repaired, [(0, *[0.0] * 200, 200), (1, *[0.0] * 200, 0)])


def test_merge_decisions_is_idempotent_and_applies_latest_decision(spark, shop, folder):
    def run_merge(*rows):
        schema = (
            "id long, col_name string, rule_no int, accepted boolean, decision_id long"
        )
        decisions = table(spark, schema, [(*row, i) for i, row in enumerate(rows)])
        return merge_decisions(
            shop, decisions.withColumn("decided_at", lit(0)), Scanner("id"), folder
        )

    decision_rows = [
        (2, "__ROW__", 1, True),
        (4, "amount", 4, True),
        (5, "amount", 4, True),
    ]
    for _ in range(2):
        assert values(run_merge(*decision_rows), "amount") == [
            10,
            12,
            None,
            0,
            14,
            500,
            None,
            11,
            13,
        ]
    assert values(
        spark.read.parquet(f"{folder}/decisions/outcome=quarantined"), "id"
    ) == [5]
    revised = run_merge(
        *decision_rows, (2, "__ROW__", 1, False), (4, "amount", 4, None)
    )
    assert values(revised, "amount") == [10, 12, 12, None, -3, 14, 500, None, 11, 13]
