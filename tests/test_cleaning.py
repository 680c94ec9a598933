import re
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id, when

from tablewright.operators import cleaning, lookups, profiling, reshaping, schema
from tablewright.operators.duplicates import (
    deduplicate_and_renumber,
    drop_duplicates,
    duplicate_counts,
    find_duplicate_rows,
)
from tablewright.operators.ordering import number_rows
from tablewright.operators.outliers import fit_fences, outlier_rows, outlier_summary
from tablewright.plans.cleaning import CleaningSteps, clean
from tablewright.queries.cleaning import drop_duplicate_rows
from tablewright.runtime import with_default_settings
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    get_physical_plan,
    rows_of,
    table,
    values,
)


def texts(spark, *items):
    return table(spark, "id long, `a.text` string", enumerate(items))


def test_standardizes_column_names_and_rejects_collisions(spark):
    df = table(spark, "a int, b int", [])
    assert schema.standardize_names(
        df.toDF(" First \t Name ", "Clerk No.")
    ).columns == ["first_name", "clerk_no."]
    with pytest.raises(ValueError, match="url"):
        schema.standardize_names(df.toDF("url", " URL"))


def test_renames_projects_and_selects_columns_by_type(spark):
    df = table(
        spark, "id long, a int, b double, c string, d boolean", [(0, 1, 2.0, "x", True)]
    )
    assert_rows_equal(
        schema.rename(df, {"a": "b", "b": "a", "absent": "c"}).select("a", "b"),
        [(2.0, 1)],
    )
    assert schema.project(df, ["c", "a", "b"], drop="b").columns == ["c", "a"]
    assert [
        schema.select_kinds(df, kind, "id").columns
        for kind in ("numeric", "float", "text")
    ] == [
        ["id", "a", "b"],
        ["id", "b"],
        ["id", "c"],
    ]
    with pytest.raises(ValueError, match="absent"):
        schema.project(df, drop="absent")


def test_parse_numeric_accepts_strip_pattern_and_skips_numeric_columns(spark):
    parsed_df = cleaning.parse_numeric(
        texts(spark, "$1,200.50", "(5)", "1e5", "1-2", "abc"), "a.text"
    )
    assert values(cleaning.parse_numeric(parsed_df, "a.text"), "a.text") == [
        1200.5,
        5,
        15,
        None,
        None,
    ]
    assert values(
        cleaning.parse_numeric(texts(spark, "1e5 €", "1d"), "a.text", strip="[ €]"),
        "a.text",
    ) == [1e5, None]


def test_strict_currency_parsing_reports_invalid_value_in_error(spark):
    valid_df = cleaning.parse_currency(
        texts(spark, "-$5", None, " $, "), "a.text", fail_on_invalid=True
    )
    assert values(valid_df, "status") == ["ok", "missing", "missing"]
    with pytest.raises(SparkRuntimeException, match="USD 4"):
        cleaning.parse_currency(
            texts(spark, "$5", "USD 4"), "a.text", fail_on_invalid=True
        ).collect()


def test_split_keeps_empty_parts_and_treats_single_char_delimiter_as_literal(spark):
    split_df = reshaping.split_delimited(
        texts(spark, "a.b.c", "a.", None), "a.text", "."
    )
    assert split_df.columns[2:] == ["a.text_part0", "a.text_part1", "a.text_part2"]
    assert_rows_equal(
        split_df,
        [
            (0, "a.b.c", "a", "b", "c"),
            (1, "a.", "a", "", None),
            (2, None, None, None, None),
        ],
    )
    assert values(
        reshaping.split_delimited(texts(spark, "a;  b"), "a.text", "; *", ["x", "y"]),
        "y",
    ) == ["b"]
    assert_rows_equal(
        reshaping.split_fixed(texts(spark, "031"), "a.text", [2, 4]),
        [(0, "031", "03", "1", "")],
    )


def test_melt_casts_mixed_types_to_string_and_rejects_name_collision(spark):
    df = table(spark, "id long, n int, word string", [(0, 1, None)])
    assert_rows_equal(reshaping.melt(df, "id"), [(0, "n", "1"), (0, "word", None)])
    with pytest.raises(ValueError, match="word"):
        reshaping.melt(df, "id", value_name="word")


def test_drop_duplicates_on_subset_keeps_entire_first_row(spark):
    df = table(
        spark,
        "id long, x double, note string",
        [(5, NAN, "a"), (2, None, "z"), (9, 1.0, None)],
    )
    assert_rows_equal(
        drop_duplicates(df, "id", subset="x"), [(2, None, "z"), (9, 1.0, None)]
    )


def test_row_hashes_match_only_for_duplicate_rows(spark):
    timestamp = datetime(2025, 1, 1)
    duplicate_pairs = [
        (None, None, 0.0, None),
        (None, None, -0.0, None),
        ("a", None, NAN, None),
        ("a", None, None, None),
    ]
    distinct_rows = [
        (None, "a", None, None),
        ("a", "", None, None),
        ("", "a", None, None),
        ('a","c1":"', None, None, None),
    ]
    distinct_rows += [
        (None, None, None, timestamp),
        (None, None, None, timestamp.replace(microsecond=1)),
    ]
    rows = [(i, *row) for i, row in enumerate(duplicate_pairs + distinct_rows)]
    df = table(
        spark, "id long, first string, second string, x double, at timestamp_ntz", rows
    )
    assert values(find_duplicate_rows(df, "id"), "id") == [1, 3]
    assert_rows_equal(
        duplicate_counts(df, "id"),
        [(False, drop_duplicates(df, "id").count()), (True, 2)],
    )


@pytest.mark.parametrize(
    "ids",
    [[9, 2, -4, 7, 5, 1, 8], [None, 2, -4, 7, 5, 1, 8], [2, 2, 3, 4, 2, 1, 8], []],
    ids=str,
)
def test_deduplicate_and_renumber_matches_drop_duplicates(spark, ids):
    # The invalid UTF-8 bytes are synthetic test data.
    records = [
        (b"a", None),
        (b"a", NAN),
        (b"", -0.0),
        (b"", 0.0),
        (b"", 0.0),
        (b"\xfe", INF),
        (b"\xff", INF),
    ]
    rows = [(key, *record) for key, record in zip(ids, records, strict=False)]
    df = table(spark, "`an.id` long, text binary, x float", rows).withColumn(
        "text", expr("string(text)")
    )
    expected, actual = (
        result.withColumn("text", F.hex("text")).withColumn("sign", expr("string(x)"))
        for result in (
            number_rows(drop_duplicates(df, "an.id"), "an.id"),
            deduplicate_and_renumber(df, "an.id"),
        )
    )
    assert actual.dtypes == expected.dtypes
    assert_rows_equal(actual.drop("row_no"), rows_of(expected.drop("row_no")))
    assert values(actual, "an.id", "row_no") == values(expected, "an.id", "row_no")
    assert values(actual, "row_no", "row_no") == list(range(4 if ids else 0))


def test_deduplication_shuffles_values_once_and_does_not_broadcast_keys(
    spark, awkward_dir
):
    result = drop_duplicate_rows(spark, awkward_dir)
    plan = spark._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*birthday", plan)) == 1
    assert not re.search(
        r"BroadcastExchange\nInput .*row_id", plan
    ) and "ShuffledHashJoin" in get_physical_plan(result)


def test_reports_are_empty_without_numeric_columns(spark):
    df = texts(spark, "a")
    fences = fit_fences(df, "id")
    for report in (
        profiling.describe(df, "id"),
        profiling.negative_counts(df, "id"),
        outlier_summary(df, fences),
        outlier_rows(df, fences),
    ):
        assert report.isEmpty()


def test_filter_by_keys_returns_each_matching_row_once(spark):
    keys_df = table(spark, "id long", [[1], [1], [7]])
    assert_rows_equal(
        lookups.filter_by_keys(texts(spark, "a", "b"), keys_df, "id"), [(1, "b")]
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    df = spark.range(9000).select(
        "id", when(col("id") < 1000, col("id") % 3).alias("kind")
    )
    lookup_df = table(
        spark, "kind long, name string", [(None, "hot"), (1, "one"), (8, "unused")]
    )
    salted_df = lookups.salted_join(df, lookup_df, "kind", "id", rows_per_salt=100)
    for joined_df in (salted_df, lookups.join_lookup(df, lookup_df, "kind", "id")):
        assert_rows_equal(
            joined_df.groupBy("name").count(),
            [("hot", 8000), ("one", 333), (None, 667)],
        )
    with with_default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts = (
            salted_df.groupBy(spark_partition_id()).agg(count("name")).collect()
        )
    assert max(n_rows for _, n_rows in partition_counts) < 2000


@pytest.mark.parametrize(
    ("strategy", "expected"),
    [
        ("keep", [None, 2, None, 6, 8]),
        ("drop", [2, 6, 8]),
        ("mean", [16 / 3, 2, 16 / 3, 6, 8]),
        ("iterative", [0, 2, 4, 6, 8]),
        ("forward", [None, 2, 2, 6, 8]),
        ("backward", [2, 2, 6, 6, 8]),
    ],
)
def test_clean_supports_each_missing_value_strategy(spark, strategy, expected):
    rows = [
        (0, "$0", None),
        (1, "$1", 2.0),
        (2, "$2", INF),
        (3, "$3", 6.0),
        (4, "$4", 8.0),
        (5, "$4", 8.0),
    ]
    steps = CleaningSteps(
        drop_duplicates=True,
        standardize_names=True,
        parse_numeric=["unit_price"],
        missing=strategy,
        report_outliers=True,
    )
    cleaned_df, reports = clean(
        table(spark, "id long, `Unit Price` string, ` Y.` double", rows), "id", steps
    )
    assert values(cleaned_df, "y.") == pytest.approx(expected, abs=1e-6)
    assert_rows_equal(
        reports["missing"].select("col_name", "n_missing"),
        [("unit_price", 0), ("y.", 2)],
    )
    assert_rows_equal(reports["duplicates"], [(False, 5), (True, 1)])


def test_clean_accepts_melt_ids_and_extracted_number_column_name(spark):
    df = table(
        spark,
        "id long, town string, parcel string, a double, b double",
        [(0, "Ur", "12 kg", 1, 2)],
    )
    steps = CleaningSteps(
        extract_number={"parcel": "kilos"}, melt=["a", "b"], melt_ids=["kilos"]
    )
    assert_rows_equal(
        clean(df, "id", steps).table, [(0, 12.0, "a", 1.0), (0, 12.0, "b", 2.0)]
    )
    melted_df = clean(df, "id", CleaningSteps(melt_ids=["town", "parcel", "a"])).table
    assert_rows_equal(melted_df, [(0, "Ur", "12 kg", 1.0, "b", 2.0)])
