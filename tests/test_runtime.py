from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewright import runtime
from tablewright.functions.columns import literal
from tests.support import INF, get_physical_plan


def session_without_shared_storage(master: str) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    return session


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized = runtime.materialize(spark.range(3))
    assert materialized.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_storage_raises(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_storage_root(session_without_shared_storage(master))


def test_local_mode_falls_back_to_temp_dir():
    assert Path(
        runtime.get_shared_storage_root(session_without_shared_storage("local[2]"))
    ).is_dir()


@pytest.mark.parametrize(
    ("rows_per_group", "is_shuffled"), [(100_000, True), (100, False)]
)
def test_spread_repartitions_only_unsplittable_scans(
    spark, folder, monkeypatch, rows_per_group, is_shuffled
):
    monkeypatch.setattr(runtime, "core_count", lambda _: 8)
    monkeypatch.setattr(runtime, "MIN_BYTES_PER_SCAN_TASK", 1000)
    monkeypatch.setattr(runtime, "MIN_BYTES_PER_SPREAD_TASK", 1000)
    pq.write_table(
        pa.table({"id": range(100_000)}),
        f"{folder}/a table.parquet",
        row_group_size=rows_per_group,
    )
    assert (
        "Exchange" in get_physical_plan(runtime.spread(spark.read.parquet(folder)))
    ) == is_shuffled


def test_default_settings_respect_session_config_and_are_reverted(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with runtime.with_default_settings(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None


def test_collect_helpers_enforce_row_limit(spark):
    assert len(runtime.collect_if_small(spark.range(3), 3)) == 3
    assert runtime.collect_if_small(spark.range(4), 3) is None
    with pytest.raises(ValueError, match="more than 3 rows"):
        runtime.collect_bounded(spark.range(4), 3, "The table")


def test_literals_round_trip_through_sql(spark):
    inputs = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "50%\\_",
        "two\nlines",
        0.1 + 0.2,
        -INF,
        5e-324,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, inputs)).first()) == inputs
