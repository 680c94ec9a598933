"""Tests that sort and join task counts scale with row count, regardless of the session's shuffle partitions."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from tablewright import runtime
from tablewright.operators.rules import WHOLE_ROW
from tablewright.operators.scanner import Scanner
from tablewright.plans.inspection import merge_decisions
from tablewright.sources import keyed_table
from tablewright.sources.keyed_table import KeyedTable
from tests.support import assert_rows_equal


def max_rows_per_task(df: DataFrame) -> int:
    rows_per_task = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    return rows_per_task.agg(F.max("count")).first()[0]


def test_merge_decisions_bounds_task_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_SORT_TASK", 200)
    df = spark.range(2000).selectExpr("id", "string(id % 1000) AS name")
    decisions_df = df.withColumn("col_name", lit(WHOLE_ROW)).selectExpr(
        "id",
        "col_name",
        "1 AS rule_no",
        "true AS accepted",
        "0 AS decided_at",
        "id AS decision_id",
    )
    original_conf = spark.conf.getAll
    large_input_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with runtime.with_settings(spark, large_input_conf):
        merged_df = merge_decisions(df, decisions_df, Scanner("id"), str(tmp_path))
    assert_rows_equal(merged_df, [(i, str(i), 0) for i in range(1000)])
    assert (
        len(list(tmp_path.glob("decisions/outcome=accepted/*.parquet"))) >= 4000 / 200
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("newest_by", [(), ("value",)])
def test_read_bounds_task_size_for_large_change_set(
    spark, folder, monkeypatch, newest_by
):
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_CHANGES_BYTES", 1000)
    monkeypatch.setattr(keyed_table, "STORED_BYTES_PER_SORT_TASK", 1000)
    df = spark.range(4000, numPartitions=1).withColumn("value", lit(0))
    table = KeyedTable(spark, folder, df.schema, ["id"], newest_by)
    table.create_if_absent(df)
    table.merge(
        df.filter("id % 2 = 1").withColumn("value", lit(1)),
        delete_if=expr("id % 4 = 3"),
    )
    assert (
        table.read().filter("value = 0").select(spark_partition_id()).distinct().count()
        >= 20
    )
    assert_rows_equal(table.read(), [(i, i % 2) for i in range(4000) if i % 4 != 3])


def test_merge_decisions_bounds_task_size_despite_large_partition_settings(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "ROWS_PER_SORT_TASK", 200)
    monkeypatch.setattr(runtime, "STORED_BYTES_PER_SORT_TASK", 2000)
    df = spark.range(2000, numPartitions=2).selectExpr(
        "id", "string(id % 1000) AS name"
    )
    decisions_df = df.withColumn("col_name", lit(WHOLE_ROW)).selectExpr(
        "id",
        "col_name",
        "1 AS rule_no",
        "true AS accepted",
        "0 AS decided_at",
        "id AS decision_id",
    )
    large_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2",
        "spark.sql.autoBroadcastJoinThreshold": "1g",
        "spark.sql.files.maxPartitionBytes": "128MB",
    }
    with runtime.with_settings(spark, large_partition_conf):
        original_conf = spark.conf.getAll
        merged_df = merge_decisions(df, decisions_df, Scanner("id"), str(tmp_path))
        assert spark.conf.getAll == original_conf
    assert_rows_equal(merged_df, [(i, str(i), 0) for i in range(1000)])
    for output_dir in ("decisions/outcome=accepted", "table/changes/version=0"):
        rows_per_task = [
            pq.read_metadata(file).num_rows
            for file in (tmp_path / output_dir).rglob("*.parquet")
        ]
        assert sum(rows_per_task) == 1000 and max(rows_per_task) <= 200


@pytest.mark.parametrize("newest_by", [(), ("value",)])
def test_read_bounds_task_size_for_small_change_set_without_broadcast(
    spark, folder, monkeypatch, newest_by
):
    monkeypatch.setattr(keyed_table, "STORED_BYTES_PER_SORT_TASK", 1000)
    df = spark.range(4000, numPartitions=1).withColumn("value", lit(0))
    table = KeyedTable(spark, folder, df.schema, ["id"], newest_by)
    table.create_if_absent(df)
    table.merge(df.filter("id < 10").withColumn("value", lit(1)))
    with runtime.with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert max_rows_per_task(table.read()) <= 400
        assert_rows_equal(table.read(), [(i, int(i < 10)) for i in range(4000)])


@pytest.mark.parametrize("newest_by", [(), ("value",)])
def test_read_bounds_task_size_after_repeated_merges(
    spark, folder, monkeypatch, newest_by
):
    monkeypatch.setattr(keyed_table, "STORED_BYTES_PER_SORT_TASK", 1000)
    df = spark.range(4000, numPartitions=1).withColumn("value", lit(0))
    table = KeyedTable(spark, folder, df.schema, ["id"], newest_by)
    for value in range(3):
        table.merge(df.withColumn("value", lit(value)))
    assert max_rows_per_task(table.read()) <= 400
    assert_rows_equal(table.read(), [(i, 2) for i in range(4000)])


@pytest.mark.parametrize(
    ("text", "n_bytes"), [("-1", -1), ("5b", 5), ("3k", 3072), (" 2GB ", 2 << 30)]
)
def test_get_size_setting_bytes_parses_size_strings(spark, text, n_bytes):
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    with runtime.with_settings(spark, {conf_key: text}):
        assert runtime.get_size_setting_bytes(spark, conf_key) == n_bytes
