"""Check that range-partitioned window functions match a standard Spark window."""

import random
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    first,
    last,
    lead,
    least,
    lit,
    row_number,
    spark_partition_id,
)

from tablewright.operators import ordering
from tablewright.operators.ordering import RangeWindow, head, number_rows
from tests.support import assert_rows_equal, get_physical_plan, rows_of, table, values


@pytest.fixture
def gappy(spark):
    rng = random.Random(0)
    groups = [None, "", "é", *map(str, range(20)), *["hot"] * 15]
    rows = [
        (i * 7919 % 1009 - 500, rng.choice(groups), rng.choice([None] * 25 + [i]))
        for i in range(1000)
    ]
    return table(spark, "id long, `the.group` string, value long", rows)


@pytest.mark.parametrize("partition_by", [[], ["the.group"]])
@pytest.mark.parametrize(("n_partitions", "rows_per_range"), [(1, 10**6), (17, 13)])
def test_range_window_matches_native_window(
    gappy, monkeypatch, partition_by, n_partitions, rows_per_range
):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", rows_per_range)
    value = col("value")
    partition_window = Window.partitionBy(*(f"`{name}`" for name in partition_by))
    asc_window = partition_window.orderBy("id")
    desc_window = partition_window.orderBy(desc("id"))
    window = RangeWindow(gappy.repartition(n_partitions), "id", partition_by)
    expr_pairs = {
        "position": (window.position(), row_number().over(asc_window) - 1),
        "running": (window.running_sum(col("id")), F.sum("id").over(asc_window)),
        "last": (window.last_present(value), last(value, True).over(asc_window)),
        "next": (window.next_present(value), last(value, True).over(desc_window)),
        "following": (window.following(col("id")), lead("id").over(asc_window)),
        "first": (window.first(value), first(value).over(asc_window)),
        "highest": (window.overall(F.max, value), F.max(value).over(partition_window)),
        "mean": (window.mean(value), avg(value).over(partition_window)),
        "count": (window.count(), count("*").over(partition_window)),
    }
    expected = gappy.withColumns(
        {name: native_expr for name, (_, native_expr) in expr_pairs.items()}
    )
    assert_rows_equal(
        window.with_columns(
            {name: range_expr for name, (range_expr, _) in expr_pairs.items()}
        ),
        rows_of(expected),
    )


def test_unrepresentative_key_sample_does_not_change_result(spark, gappy):
    expected = rows_of(number_rows(gappy, "id", partition_by="the.group"))
    for sample_df in (
        gappy.limit(0),
        gappy.withColumn("id", lit(0)),
        gappy.withColumn("id", col("id") * 50),
    ):
        assert_rows_equal(
            number_rows(gappy, "id", partition_by="the.group", keys_like=sample_df),
            expected,
        )


def test_skewed_group_with_constant_timestamp_is_balanced_across_partitions(spark):
    timestamp = lit(datetime(2025, 1, 1, 0, 0, 0, 123456)).cast("timestamp_ntz")
    df = spark.range(100_000).select(
        "id", least("id", lit(10_000)).alias("station"), timestamp.alias("at")
    )
    numbered = number_rows(df, ["at", "id"], partition_by="station")
    partition_sizes = [
        row["count"]
        for row in rows_of(
            numbered.groupBy(spark_partition_id()).agg(count("row_no").alias("count"))
        )
    ]
    assert max(partition_sizes) < 1.5 * 100_000 / ordering.choose_num_ranges(
        spark, 100_000
    )


def test_number_rows_avoids_single_partition_sort(gappy):
    assert "SinglePartition" not in get_physical_plan(
        number_rows(gappy.repartition(3), "id")
    )


def test_head_returns_first_rows_in_order(gappy):
    assert values(head(gappy, "id", 3), "id") == sorted(values(gappy, "id"))[:3]
