from itertools import islice
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewright.operators import ordering
from tablewright.plans.ordered_cleaning import clean_in_file_order
from tablewright.runtime import with_settings
from tablewright.sources import ordered_files
from tablewright.sources.ordered_files import read_in_file_order
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    get_physical_plan,
    collect_task_metrics,
)


def write_files(directory: Path, files: dict[str, pa.Table]) -> None:
    for name, arrow_table in files.items():
        (directory / name).parent.mkdir(exist_ok=True)
        pq.write_table(arrow_table, directory / name, row_group_size=100)


@pytest.mark.parametrize("bytes_per_task", ["2k", "128m"])
def test_rows_are_numbered_by_path_and_row_index_without_shuffle(
    spark, tmp_path, bytes_per_task
):
    row_counts = {
        "B": 1,
        "a": 950,
        "a b": 0,
        "a%20": 3,
        "a+": 700,
        "a-": 2,
        "a[": 2,
        "sub/x": 5,
        "z": 9,
        "é": 40,
    }
    row_nos = iter(range(sum(row_counts.values())))
    columns = {
        name: pa.array(islice(row_nos, row_counts[name]), pa.int64())
        for name in sorted(row_counts)
    }
    write_files(
        tmp_path,
        {name: pa.table({"_metadata": column}) for name, column in columns.items()},
    )
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": bytes_per_task}):
        numbered = read_in_file_order(spark, str(tmp_path))
        assert_rows_equal(numbered, [(i, i) for i in range(sum(row_counts.values()))])
    assert "partitioning" not in get_physical_plan(
        numbered
    ) and "Sort" not in get_physical_plan(numbered)


def test_discovers_partition_columns_and_rejects_name_collision_or_missing_path(
    spark, tmp_path
):
    write_files(
        tmp_path, {f"day={day}/rows": pa.table({"n": [8, 7]}) for day in (9, 10)}
    )
    assert_rows_equal(
        read_in_file_order(spark, str(tmp_path)),
        [(0, 8, 10), (1, 7, 10), (2, 8, 9), (3, 7, 9)],
    )
    with pytest.raises(ValueError, match="another name"):
        read_in_file_order(spark, str(tmp_path), "N")
    with pytest.raises(FileNotFoundError):
        read_in_file_order(spark, str(tmp_path / "absent"))


def test_deduplicates_before_filling_across_files(spark, tmp_path):
    source = pa.table(
        {
            "a.b": [None, "", None, None, None, "x", None],
            "back": [NAN, INF, None, -INF, 4.0, 5.0, INF],
        }
    )
    write_files(tmp_path / "in", {"1": source[:2], "2": source[2:3], "3": source[3:]})
    cleaned = clean_in_file_order(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), backward="back"
    )
    expected = {
        0: (None, 4.0),
        1: ("", 4.0),
        3: ("", 4.0),
        4: ("", 4.0),
        5: ("x", 5.0),
        6: ("x", None),
    }
    assert_rows_equal(
        cleaned,
        [
            (source_no, new_no, *expected[source_no])
            for new_no, source_no in enumerate(expected)
        ],
    )
    written = pa.concat_tables(
        map(pq.read_table, sorted(tmp_path.glob("out/*.parquet")))
    )
    assert [tuple(row.values()) for row in written.to_pylist()] == list(
        expected.values()
    )


def test_cleaning_is_limited_to_five_scans_and_two_shuffles(spark, tmp_path):
    source = pa.table({"n": range(5000), "back": [None, 1.0] * 2500})
    write_files(tmp_path / "in", {"1": source[:2000], "2": source[2000:]})
    paths = str(tmp_path / "in"), str(tmp_path / "out")
    metrics = collect_task_metrics(
        spark, lambda: clean_in_file_order(spark, *paths, backward="back")
    )
    assert 5000 <= metrics.rows_read < 5.1 * 5000 and metrics.rows_shuffled < 2.1 * 5000


@pytest.mark.parametrize("max_files", [3, 100])
def test_output_preserves_order_when_entire_ranges_are_duplicates_or_nulls(
    spark, tmp_path, monkeypatch, max_files
):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 20)
    monkeypatch.setattr(ordered_files, "MAX_ORDERED_FILES", max_files)
    numbers = [*range(200, 0, -1), *[7] * 100, None, None, *range(201, 300)]
    source = pa.table(
        {"n": numbers, "back": [{200: "", 299: "x"}.get(n) for n in numbers]}
    )
    write_files(tmp_path / "in", {"1": source[:150], "2": source[150:]})
    cleaned = clean_in_file_order(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), backward="back"
    )
    source_nos = [*range(200), 300, *range(302, 401)]
    expected = [
        (numbers[source_no] or 1, "x" if source_no else "") for source_no in source_nos
    ]
    assert_rows_equal(
        cleaned,
        [
            (source_no, new_no, *expected[new_no])
            for new_no, source_no in enumerate(source_nos)
        ],
    )
    files = sorted(tmp_path.glob("out/*.parquet"))
    assert 1 < len(files) <= max_files
    assert [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ] == expected


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_cleaning_handles_empty_and_all_null_tables(spark, tmp_path, n_rows):
    write_files(
        tmp_path / "in", {"1": pa.table({"text": pa.nulls(n_rows, pa.string())})}
    )
    cleaned = clean_in_file_order(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_rows_equal(cleaned, [(0, 0, None)][:n_rows])
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out")), [[None]][:n_rows])
