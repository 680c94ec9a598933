"""Validate, route and score a log of inference requests for different tasks."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, try_element_at, when

from tablewright.functions.columns import constant
from tablewright.functions.tokens import MASK
from tablewright.models.catalog import GENERATION_TASKS, ModelCatalog
from tablewright.operators.lookups import join_lookup
from tablewright.operators.media import MEDIA_PATH_COLUMN
from tablewright.plans.tasks import (
    REQUEST_KEY,
    TASKS,
    TaskRunner,
    has_valid_lengths,
    with_trimmed_task,
)
from tablewright.runtime import run_concurrently
from tablewright.sources.tables import OutputFolder, ValidationResult


def _is_field_required(field: str) -> Column:
    return col("task").isin(
        [name for name, spec in TASKS.items() if field in spec.needs]
    )


def validate_requests(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Deduplicate requests, trim their task names, and add ``modality`` and ``status`` columns.

    The status is the first match of unknown_task, missing_input, missing_media, no_mask, bad_settings and ready.
    """
    task = col("task")
    is_fill_mask = col("task") == "fill-mask"
    modalities = constant(
        {name: spec.modality for name, spec in TASKS.items()}, "map<string, string>"
    )
    fields = sorted({field for spec in TASKS.values() for field in spec.needs})
    is_missing_input = reduce(
        or_,
        (
            _is_field_required(field) & (coalesce(field, lit("")) == "")
            for field in fields
        ),
    )
    status = (
        when(col("modality").isNull(), "unknown_task")
        .when(is_missing_input, "missing_input")
        .when(
            _is_field_required(MEDIA_PATH_COLUMN) & col("_has_file").isNull(),
            "missing_media",
        )
        .when(is_fill_mask & ~col("prompt").contains(MASK), "no_mask")
        .when(is_fill_mask & (col("settings.top_k") < 1), "bad_settings")
        .when(task.isin(*GENERATION_TASKS) & ~has_valid_lengths(), "bad_settings")
        .otherwise("ready")
    )
    file_lookup = files.filter(length("payload") > 0).select(
        MEDIA_PATH_COLUMN, lit(True).alias("_has_file")
    )
    return (
        join_lookup(
            with_trimmed_task(requests).dropDuplicates([REQUEST_KEY]),
            file_lookup,
            MEDIA_PATH_COLUMN,
            REQUEST_KEY,
        )
        .withColumn("modality", try_element_at(modalities, task))
        .withColumn("status", status)
        .drop("_has_file")
    )


def run_requests(
    requests: DataFrame, files: DataFrame, models: ModelCatalog, output: str
) -> DataFrame:
    """Validate and route requests, score those whose task has a model, and return all with their status.

    Ready requests are written to ``requests``, partitioned by task, and the rest are quarantined. Each task's
    results are written to ``results/<task>``. A rerun overwrites the output, so results are never duplicated.
    """
    spark = requests.sparkSession
    is_ready = col("status") == "ready"
    out = OutputFolder.claim(spark, output)

    def route_requests() -> ValidationResult:
        # Unknown task names are arbitrary text, so partition the quarantine by status instead.
        partition_value = when(is_ready, col("task")).otherwise(col("status"))
        validated = validate_requests(requests, files).withColumn(
            "route", partition_value
        )
        return out.write_screened("requests", validated, is_ready, ["route"])

    def score_task(task: str) -> None:
        runner = TaskRunner(
            routed.accepted.filter(col("route") == task),
            models,
            files,
            has_copies=False,
        )
        out.store(f"results/{task}", TASKS[task].score(runner, task))

    routed, _ = run_concurrently(spark, route_requests, models.load)
    run_concurrently(
        spark, *(partial(score_task, task) for task in TASKS if models.has_model(task))
    )
    return routed.all_rows().drop("route")
