"""Test helpers for building small tables and comparing results."""

import json
import math
import subprocess
import sys
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from inspect import signature
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tablewright.runtime import create_small_dataframe

NAN, INF = math.nan, math.inf


class Results:
    """Results of running built-in queries against one data directory.

    Queries run concurrently because each barely uses one core on small tables. A query that is requested
    while still queued runs immediately.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_root: Path,
        queries: Iterable[Callable],
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._outputs = output_root
        self._pool = ThreadPoolExecutor(3)
        self._started = {
            query: self._pool.submit(self._run, query) for query in queries
        }

    def __getitem__(self, query: Callable) -> pa.Table:
        future = self._started[query]
        return self._run(query) if future.cancel() else future.result()

    def output_of(self, query: Callable) -> str:
        """Return the output directory passed to a query that writes tables."""
        return str(self._outputs / query.__name__)

    def close(self) -> None:
        self._pool.shutdown(cancel_futures=True)

    def _run(self, query: Callable) -> pa.Table:
        options = (
            {"output": self.output_of(query)}
            if "output" in signature(query).parameters
            else {}
        )
        return query(self._spark, self._data_dir, **options).toArrow()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_dataframe(spark, rows, schema)


def rows_of(result: DataFrame | pa.Table) -> list[dict]:
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()


def values(df: DataFrame, col_name: str, order_by: str = "id") -> list:
    return [row[col_name] for row in sorted(rows_of(df), key=lambda row: row[order_by])]


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_data_dir(data_dir: str, folder: Path, **tables: Sequence[Mapping]) -> str:
    """Mirror ``data_dir`` in ``folder``, replacing the rows of the given tables. Omitted columns are null."""
    folder.mkdir(exist_ok=True)
    for source in Path(data_dir).glob("*.parquet"):
        if source.stem in tables:
            pq.write_table(
                pa.Table.from_pylist(tables[source.stem], pq.read_schema(source)),
                folder / source.name,
            )
        else:
            (folder / source.name).symlink_to(source)
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            is_close(*pair, tolerance) for pair in zip(left, right, strict=True)
        )
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 3, [_sort_key(item) for item in value]
    if isinstance(value, float | int) and not math.isnan(value):
        return 1, value
    return (0, 0) if value is None else (2, str(value))


def assert_rows_equal(
    actual: DataFrame | pa.Table,
    expected: Iterable[Sequence | Mapping],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, comparing floating-point values within ``tolerance``."""
    actual_rows, expected_rows = (
        sorted(
            (tuple(row.values() if isinstance(row, Mapping) else row) for row in rows),
            key=_sort_key,
        )
        for rows in (rows_of(actual), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert is_close(
            actual_row, expected_row, tolerance
        ), f"\n   got {actual_row!r:.900}\nwanted {expected_row!r:.900}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: pa.Table, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    is_single_precision = pa.list_(pa.float32()) in actual.schema.types
    assert_rows_equal(
        actual, expected.to_pylist(), 1e-6 if is_single_precision else 1e-9
    )


def run_in_new_session(script: str, master: str, **variables: str):
    """Run a script in a subprocess with ``spark`` and ``variables`` as globals, and return its ``result``."""
    imports = "import json\nfrom tablewright.runtime import core_count, get_session"
    setup = f"globals().update({variables!r}, spark=get_session(master={master!r}))"
    program = "\n".join([imports, setup, script, "print(json.dumps(result))"])
    stdout = subprocess.check_output(
        [sys.executable, "-c", program], cwd=Path(__file__).parents[1]
    )
    return json.loads(stdout.splitlines()[-1])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class Work(NamedTuple):
    rows_read: int
    rows_shuffled: int
    shuffled_rows_read: int


def collect_task_metrics(spark: SparkSession, action: Callable[[], object]) -> Work:
    """Run an action and return its input and shuffle record counts, summed over all tasks."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_context = sc._jsc.sc()
    tracker = sc.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    return Work(
        sum(stage.inputRecords() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleReadRecords() for stage in stages),
    )
