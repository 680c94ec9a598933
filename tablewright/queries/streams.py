"""Streaming jobs that replay a stored table in micro-batches. Rerunning with the same ``output`` resumes a job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.models.catalog import ModelCatalog
from tablewright.operators import cleaning
from tablewright.operators.scanner import Scanner
from tablewright.plans.tasks import TEXT_CLASSIFICATION_TASKS
from tablewright.queries.datasets import (
    ACCOUNT_FILE_COLUMNS,
    ACCOUNT_FILE_DIALECT,
    MEASUREMENT_COLUMNS,
    ROW_ID,
    SCHEMAS,
    URL_PREFIX,
    accounts,
)
from tablewright.runtime import BYTES_PER_SCAN_TASK, core_count, task_count
from tablewright.sources import filesystem
from tablewright.sources.tables import OutputFolder, table_path
from tablewright.streaming.arrivals import replay_as_stream
from tablewright.streaming.cleaning import CleanRows, FillForward, IngestFiles
from tablewright.streaming.quality import ScanIssues, UpsertDecisions
from tablewright.streaming.scoring import ClassifyRequests, TrainingMetrics

MAX_SERIES_BUCKETS = 256


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, out: OutputFolder
) -> DataFrame:
    return replay_as_stream(
        spark, table_path(data_dir, table), out.path("arrivals"), SCHEMAS[table]
    )


def _estimate_state_partitions(spark: SparkSession, data_dir: str, table: str) -> int:
    """Estimate the number of state partitions from the table's current size, with at least one per core."""
    return max(
        core_count(spark),
        task_count(
            spark, filesystem.get_size_bytes(spark, table_path(data_dir, table))
        ),
    )


def stream_ingest_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest export files as they arrive and return the loaded and rejected record counts per file."""
    out = OutputFolder.for_job(spark, "stream_ingest_files", output)
    files = _replay_table(spark, data_dir, "delimited_files", out)
    job = IngestFiles(
        files, out.root, StructType.fromDDL(ACCOUNT_FILE_COLUMNS), ACCOUNT_FILE_DIALECT
    )
    return job.catch_up(_estimate_state_partitions(spark, data_dir, "delimited_files"))


def clean_account_rows(rows: DataFrame) -> DataFrame:
    """Apply the stateless, row-level cleaning steps to the account export."""
    return (
        cleaning.blank_non_finite(rows)
        .transform(cleaning.drop_missing, ["account", "checking"])
        .transform(cleaning.parse_numeric, "price", "price_num")
        .transform(cleaning.extract_number, "parcel")
        .transform(cleaning.strip_prefix, "url", URL_PREFIX)
        .select(
            ROW_ID, "account", "checking", "savings", "price_num", "parcel_num", "url"
        )
    )


def stream_clean_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean account rows as they arrive and return the cleaned table."""
    out = OutputFolder.for_job(spark, "stream_clean_rows", output)
    return CleanRows(
        _replay_table(spark, data_dir, "account_rows", out),
        out.root,
        clean_account_rows,
    ).catch_up()


def stream_scan_issues(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keep_statistics: bool = False,
    state_partitions: int | None = None,
) -> DataFrame:
    """Validate incoming account rows against stored full-table statistics and return issue counts.

    If rows added since the last run have changed the statistics, all cells are revalidated so that the counts
    match a batch scan. Set ``keep_statistics`` to validate new rows against the last run's statistics instead.
    """
    out = OutputFolder.for_job(spark, "stream_scan_issues", output)
    scanner = Scanner(ROW_ID)
    fit_stats = partial(scanner.statistics, accounts(spark, data_dir))
    stats = (
        out.write_once(spark, "statistics", fit_stats)
        if keep_statistics
        else out.write("statistics", fit_stats())
    )
    job = ScanIssues(
        _replay_table(spark, data_dir, "account_rows", out), out.root, scanner, stats
    )
    return job.catch_up(
        state_partitions or _estimate_state_partitions(spark, data_dir, "account_rows")
    )


def stream_upsert_decisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert review decisions, handling late, duplicate and revised events, and return the latest per issue."""
    out = OutputFolder.for_job(spark, "stream_upsert_decisions", output)
    job = UpsertDecisions(
        _replay_table(spark, data_dir, "review_decisions", out), out.root, ROW_ID
    )
    return job.catch_up(_estimate_state_partitions(spark, data_dir, "review_decisions"))


def stream_fill_forward(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forward-fill each station's missing measurements, updating filled values as late readings arrive."""
    out = OutputFolder.for_job(spark, "stream_fill_forward", output)
    readings = _replay_table(spark, data_dir, "series_readings", out)
    n_bytes = filesystem.get_size_bytes(spark, table_path(data_dir, "series_readings"))
    n_buckets = min(MAX_SERIES_BUCKETS, 1 + n_bytes // BYTES_PER_SCAN_TASK)
    job = FillForward(
        readings,
        out.root,
        "reading_id",
        "series_id",
        "taken_at",
        MEASUREMENT_COLUMNS,
        n_buckets=n_buckets,
    )
    return job.catch_up(
        _estimate_state_partitions(spark, data_dir, "series_readings")
    ).drop("taken_at")


def stream_classify_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: ModelCatalog | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Score each incoming classification request once and return daily counts per label."""
    out = OutputFolder.for_job(spark, "stream_classify_requests", output)
    models = models or ModelCatalog(spark, data_dir)
    models_by_task = {task: models[task] for task in TEXT_CLASSIFICATION_TASKS}
    requests = _replay_table(spark, data_dir, "task_requests", out)
    job = ClassifyRequests(requests, out.root, models.tokenizer, models_by_task)
    return job.catch_up(
        state_partitions or _estimate_state_partitions(spark, data_dir, "task_requests")
    )


def stream_training_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Aggregate loss and accuracy per run, phase and epoch as model outputs are logged."""
    out = OutputFolder.for_job(spark, "stream_training_metrics", output)
    job = TrainingMetrics(
        _replay_table(spark, data_dir, "model_outputs", out), out.root
    )
    return job.catch_up(
        state_partitions or _estimate_state_partitions(spark, data_dir, "model_outputs")
    )
