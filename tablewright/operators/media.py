"""Score the image and audio files referenced by requests.

The requested paths are broadcast where possible to avoid shuffling file payloads. Each distinct input is
scored once, in the task that reads the file, regardless of how many requests reference it. Only the small
result is joined back to the requests.
"""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, explode, length, sha2

from tablewright.functions.columns import ColumnNames, as_list, columns, constant
from tablewright.models.model import Model
from tablewright.operators.inference import predict_top_label
from tablewright.operators.lookups import (
    fits_broadcast,
    join_lookup,
    bloom_filter_by_keys,
    salted_join,
)
from tablewright.runtime import checkpoint

MEDIA_PATH_COLUMN = "media_path"
INPUTS_PER_FILE_COPY = 1_000


def score_media(
    requests_df: DataFrame,
    media_df: DataFrame,
    key: ColumnNames,
    model: Model,
    out: str,
    also: ColumnNames = (),
) -> DataFrame:
    """Add column ``out`` with the model's output for the file payload and the request's ``also`` columns.

    The output is null if the request's ``media_path`` is null or unknown, or if the file is empty.
    """
    result = model("payload", *as_list(also))
    return _score_distinct_inputs(
        requests_df,
        media_df,
        key,
        also,
        lambda files_df: files_df.withColumn(out, result),
    )


def classify_media(
    requests_df: DataFrame,
    media_df: DataFrame,
    key: ColumnNames,
    models: Mapping[str, Model],
    route_by: str = "task",
) -> DataFrame:
    """Add the ``label_name`` and ``score`` of each request's file, using the model named in ``route_by``."""
    return _score_distinct_inputs(
        requests_df,
        media_df,
        key,
        route_by,
        lambda files_df: predict_top_label(files_df, "payload", models, route_by),
        models,
    )


def build_media_inventory(
    media_df: DataFrame, requests_df: DataFrame, key: ColumnNames
) -> DataFrame:
    """Replace each file's payload with its ``sha256``, and count the distinct requests that reference it."""
    references_df = (
        requests_df.select(MEDIA_PATH_COLUMN, *columns(as_list(key)))
        .dropna(subset=MEDIA_PATH_COLUMN)
        .distinct()
    )
    request_counts_df = references_df.groupBy(MEDIA_PATH_COLUMN).agg(
        count("*").alias("n_requests")
    )
    metadata_df = media_df.withColumn("sha256", sha2("payload", 256)).drop("payload")
    return metadata_df.join(request_counts_df, MEDIA_PATH_COLUMN, "left").fillna(
        0, "n_requests"
    )


def _score_distinct_inputs(
    requests_df: DataFrame,
    media_df: DataFrame,
    key: ColumnNames,
    extra_cols: ColumnNames,
    score_fn: Callable[[DataFrame], DataFrame],
    routes: Collection[str] = (),
) -> DataFrame:
    """Score each distinct combination of file and ``extra_cols`` once, and join the results to the requests.

    ``routes`` lists the possible values of a single ``extra_cols`` column, if they are known in advance.
    """
    input_cols = [MEDIA_PATH_COLUMN, *as_list(extra_cols)]
    files_df = media_df.filter(length("payload") > 0).select(
        MEDIA_PATH_COLUMN, "payload"
    )
    inputs_df = checkpoint(
        requests_df.select(columns(input_cols))
        .dropna(subset=MEDIA_PATH_COLUMN)
        .distinct()
    )
    if fits_broadcast(inputs_df):
        matched_df = files_df.join(broadcast(inputs_df), MEDIA_PATH_COLUMN)
    elif not extra_cols:
        matched_df = bloom_filter_by_keys(files_df, inputs_df, MEDIA_PATH_COLUMN)
    elif routes:
        routed_df = files_df.withColumn(
            input_cols[1], explode(constant(list(routes), "array<string>"))
        )
        matched_df = bloom_filter_by_keys(routed_df, inputs_df, input_cols)
    else:
        # There are too many prompts to broadcast, so joining them to their files requires a shuffle.
        requested_files_df = bloom_filter_by_keys(
            files_df, inputs_df, MEDIA_PATH_COLUMN
        )
        matched_df = salted_join(
            inputs_df,
            requested_files_df,
            MEDIA_PATH_COLUMN,
            input_cols,
            INPUTS_PER_FILE_COPY,
        )
    return join_lookup(
        requests_df, score_fn(matched_df).drop("payload"), input_cols, key
    )
