"""A streaming job that is stopped, loses its last commit and resumes ends like one that ran through."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tablewright.models.catalog import ModelCatalog
from tablewright.operators.scanner import Scanner
from tablewright.queries import streams
from tablewright.queries.datasets import ACCOUNT_FILE_COLUMNS, MEASUREMENT_COLUMNS
from tablewright.queries.files import ingest_delimited_files
from tablewright.queries.streams import clean_account_rows
from tablewright.sources.delimited import REJECTION_COLUMNS
from tablewright.sources.tables import read_table, table_path
from tablewright.streaming.arrivals import replay_as_stream
from tablewright.streaming.cleaning import CleanRows, FillForward, IngestFiles
from tablewright.streaming.quality import ScanIssues, UpsertDecisions
from tablewright.streaming.scoring import ClassifyRequests, TrainingMetrics
from tests.support import assert_rows_equal, rows_of, table, values


def scanner_settings(spark, data_dir):
    return Scanner("row_id"), Scanner("row_id").statistics(
        read_table(spark, data_dir, "account_rows")
    )


def classifier_settings(spark, data_dir):
    models = ModelCatalog(spark, data_dir)
    return models.tokenizer, {"sentiment-analysis": models["sentiment-analysis"]}


JOBS = [
    (CleanRows, "account_rows", lambda *_: [clean_account_rows]),
    (
        IngestFiles,
        "delimited_files",
        lambda *_: [StructType.fromDDL(ACCOUNT_FILE_COLUMNS)],
    ),
    (
        FillForward,
        "series_readings",
        lambda *_: ["reading_id", "series_id", "taken_at", MEASUREMENT_COLUMNS],
    ),
    (ScanIssues, "account_rows", scanner_settings),
    (UpsertDecisions, "review_decisions", lambda *_: ["row_id"]),
    (ClassifyRequests, "task_requests", classifier_settings),
    (TrainingMetrics, "model_outputs", lambda *_: []),
]
SOURCE_TABLE_BY_QUERY = {
    streams.stream_fill_forward: "series_readings",
    streams.stream_scan_issues: "account_rows",
    streams.stream_training_metrics: "model_outputs",
    streams.stream_ingest_files: "delimited_files",
    streams.stream_classify_requests: "task_requests",
    streams.stream_upsert_decisions: "review_decisions",
    streams.stream_clean_rows: "account_rows",
}


@pytest.mark.parametrize(
    ("job", "name", "settings_for"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_a_replayed_batch_and_a_restart_change_nothing(
    spark, awkward_dir, folder, job, name, settings_for
):
    source = read_table(spark, awkward_dir, name)
    settings = settings_for(spark, awkward_dir)

    def run(output: str):
        return job(
            spark.readStream.schema(source.schema).parquet(f"{folder}/inbox"),
            f"{folder}/{output}",
            *settings,
        ).catch_up()

    early, late = source.randomSplit([0.5, 0.5], seed=1)
    early.write.parquet(f"{folder}/inbox")
    run("interrupted")
    # Without its commit record, the batch counts as having died after its output was written.
    commits = list(Path(folder, "interrupted", "checkpoints").glob("*/commits/*"))
    assert commits
    for commit in commits:
        commit.unlink()
    late.write.mode("append").parquet(f"{folder}/inbox")
    assert_rows_equal(run("interrupted"), rows_of(run("unbroken")))


def test_a_single_file_is_replayed_in_several_batches(spark, awkward_dir, folder):
    stream = replay_as_stream(
        spark, table_path(awkward_dir, "specimens"), f"{folder}/staging"
    )
    passed_through = CleanRows(stream, f"{folder}/out", lambda rows: rows).catch_up()
    assert passed_through.count() == read_table(spark, awkward_dir, "specimens").count()
    assert len(list(Path(folder).glob("out/checkpoints/clean/commits/[0-9]"))) == 3


def test_a_file_that_became_a_folder_is_not_read_a_second_time(
    spark, awkward_dir, tmp_path
):
    rows = pq.read_table(table_path(awkward_dir, "specimens"))
    path = tmp_path / "table.parquet"
    pq.write_table(rows, path)
    replay_as_stream(spark, str(path), str(tmp_path / "staging"))
    moved = path.rename(tmp_path / "first.parquet")
    path.mkdir()
    moved.rename(path / moved.name)
    with pytest.raises(ValueError, match="between file and folder"):
        replay_as_stream(spark, str(path), str(tmp_path / "staging"))


def test_streamed_files_give_the_records_of_a_batch_load(spark, awkward_dir, folder):
    arriving = replay_as_stream(
        spark, table_path(awkward_dir, "delimited_files"), f"{folder}/staging"
    )
    job = IngestFiles(
        arriving, f"{folder}/out", StructType.fromDDL(ACCOUNT_FILE_COLUMNS)
    )
    n_rejected = sum(row["n_rejected"] for row in rows_of(job.catch_up()))
    loaded, quarantined = job.records()
    assert_rows_equal(
        loaded.drop(*REJECTION_COLUMNS),
        rows_of(ingest_delimited_files(spark, awkward_dir)),
    )
    assert (
        quarantined.filter(
            "record_no IS NOT NULL AND reject_reason IS NOT NULL"
        ).count()
        == n_rejected
    )


def grow_and_rerun(spark, source_dir: str, folder: Path, query) -> list[tuple]:
    """Land a table in one, two and four files; after each growth, give a resumed and a fresh result."""
    name = SOURCE_TABLE_BY_QUERY[query]
    rows = pq.read_table(table_path(source_dir, name))
    inbox = folder / f"{name}.parquet"
    inbox.mkdir()
    for fixed in ("vocabulary", "model_weights"):
        (folder / f"{fixed}.parquet").symlink_to(table_path(source_dir, fixed))

    def run(output: str, *landing: int):
        for number in landing:
            pq.write_table(
                rows.take(list(range(number, len(rows), 4))),
                inbox / f"{number}.parquet",
            )
        return query(spark, str(folder), str(folder / output)).toArrow()

    run("resumed", 1)
    return [(run("resumed", 3), run("of_two")), (run("resumed", 0, 2), run("of_four"))]


@pytest.fixture(scope="module")
def growing(spark, awkward_dir, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        start = partial(pool.submit, grow_and_rerun, spark, awkward_dir)
        return {
            query: start(tmp_path_factory.mktemp("growing"), query)
            for query in SOURCE_TABLE_BY_QUERY
        }


@pytest.mark.parametrize("query", SOURCE_TABLE_BY_QUERY)
def test_a_stream_follows_its_table_from_one_file_to_four(growing, query):
    for resumed, fresh in growing[query].result():
        assert_rows_equal(resumed, rows_of(fresh))
    assert len(resumed) > 0


def test_the_number_of_state_partitions_can_be_chosen(spark, awkward_dir, folder):
    streams.stream_training_metrics(spark, awkward_dir, folder, state_partitions=3)
    assert len(list(Path(folder).glob("checkpoints/metrics/state/0/[0-9]"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_filling_reads_only_the_periods_that_a_batch_touches(spark, tmp_path):
    schema = "id long, series long, at timestamp_ntz, x double"
    inbox = str(tmp_path / "inbox")

    def absorb(*readings: tuple[int, float | None]) -> FillForward:
        rows = [
            (day, 1, datetime(2020, 1, 1) + timedelta(day), value)
            for day, value in readings
        ]
        table(spark, schema, rows).coalesce(1).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(schema).parquet(inbox)
        (
            job := FillForward(
                stream, str(tmp_path / "out"), "id", "series", "at", ["x"]
            )
        ).catch_up()
        return job

    absorb((0, 1.0), (30, 2.0), (60, None))
    *past, _ = sorted(
        tmp_path.glob("out/filled/changes/*/_part=*"),
        key=lambda part: int(part.name[6:]),
    )
    # The files of past periods are overwritten with made-up bytes, so reading them would fail.
    for file in (file for part in past for file in part.glob("*.parquet")):
        file.write_text("unreadable")
    recent = absorb((400, None)).table.read(lambda part: part > int(past[-1].name[6:]))
    assert len(past) == 2 and values(recent, "x") == [2.0, 2.0]


def test_a_late_reading_opens_the_past_of_its_own_bucket_only(spark, tmp_path):
    schema = "id long, series long, at timestamp_ntz, x double"
    inbox = str(tmp_path / "inbox")

    def absorb(n_buckets: int, readings: list[tuple]) -> FillForward:
        rows = [
            (100 * no + day, no, datetime(2020, 1, 1) + timedelta(day), x)
            for no, day, x in readings
        ]
        table(spark, schema, rows).coalesce(1).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(schema).parquet(inbox)
        job = FillForward(
            stream,
            str(tmp_path / "out"),
            "id",
            "series",
            "at",
            ["x"],
            n_buckets=n_buckets,
        )
        job.catch_up()
        return job

    absorb(
        4,
        [
            (no, day, x)
            for no in range(12)
            for day, x in [(0, 1.0), (30, None), (60, None)]
        ],
    )
    stored = tmp_path.glob("out/filled/changes/*/*/*.parquet")
    series_in = {file: pq.read_table(file)["series"].to_pylist() for file in stored}
    others = {
        file: file.read_bytes() for file, series in series_in.items() if 7 not in series
    }
    # For one batch, the files of other buckets hold made-up bytes, so reading them would fail.
    for file in others:
        file.write_text("unreadable")
    resumed = absorb(9, [(7, 10, 5.0)])
    for file, content in others.items():
        file.write_bytes(content)
    assert others and resumed.n_buckets == 4
    expected = {100 * no + day: 1.0 for no in range(12) for day in (0, 30, 60)} | {
        710: 5,
        730: 5,
        760: 5,
    }
    assert_rows_equal(resumed.result().select("id", "x"), expected.items())
