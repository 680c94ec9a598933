"""Pad and collate tokenized sequences into rectangular batches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, sort_array, struct

from tablewright.functions.columns import ColumnNames, as_list, columns
from tablewright.functions.tokens import padded
from tablewright.runtime import checkpoint


def _get_pad_values(pad_id: int) -> dict[str, int]:
    return {"input_ids": pad_id, "token_type_ids": 0, "attention_mask": 0}


def _pad_to(df: DataFrame, length: Column, pad_id: int) -> DataFrame:
    pad_values = _get_pad_values(pad_id)
    return df.withColumns(
        {name: padded(col(name), length, value) for name, value in pad_values.items()}
    )


def pad(encoded_df: DataFrame, pad_id: int, length: int | None = None) -> DataFrame:
    """Right-pad all sequences to ``length``, which defaults to the length of the longest sequence."""
    if length is None:
        encoded_df = checkpoint(encoded_df)
        [[length]] = encoded_df.agg(F.max("n_tokens")).collect()
    return _pad_to(encoded_df, lit(length or 0), pad_id)


def pad_per_batch(
    batched_df: DataFrame, pad_id: int, batch_key: ColumnNames = "batch_no"
) -> DataFrame:
    """Pad each sequence to the longest in its batch (dynamic padding), keeping one row per example."""
    batch_window = Window.partitionBy(*columns(as_list(batch_key)))
    with_width_df = batched_df.withColumn(
        "_width", F.max("n_tokens").over(batch_window)
    )
    return _pad_to(with_width_df, col("_width"), pad_id).drop("_width")


def collate(
    batched_df: DataFrame,
    pad_id: int,
    extra_cols: Mapping[str, Column],
    batch_key: ColumnNames = "batch_no",
) -> DataFrame:
    """Return one row per batch, with its ``width`` and its sequences as matrices padded to that width.

    Examples are ordered by ``position_no``. ``extra_cols`` gives other values to collect, such as labels.
    """
    group_cols = columns(as_list(batch_key))
    pad_values = _get_pad_values(pad_id)
    example = struct(
        "position_no",
        *(value.alias(name) for name, value in extra_cols.items()),
        *pad_values
    )
    batches_df = (
        pad_per_batch(batched_df, pad_id, batch_key)
        .groupBy(*group_cols)
        .agg(
            F.max("n_tokens").alias("width"),
            sort_array(collect_list(example)).alias("_examples"),
        )
    )
    array_cols = (
        col("_examples")[name].alias(name) for name in [*extra_cols, *pad_values]
    )
    return batches_df.select(*group_cols, "width", *array_cols)


def summarize_batches(
    batched_df: DataFrame, by: ColumnNames = (), epochs: int = 1
) -> DataFrame:
    """Summarize training cost: batch and step counts, and tensor cells with dynamic vs. fixed padding."""
    group_cols = columns(as_list(by))
    batch_stats_df = batched_df.groupBy(*group_cols, "batch_no").agg(
        count("*").alias("size"),
        F.max("n_tokens").alias("width"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return batch_stats_df.groupBy(*group_cols).agg(
        F.sum("size").alias("n_examples"),
        count("*").alias("n_batches"),
        (count("*") * epochs).alias("n_steps"),
        F.max("width").alias("max_width"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(col("size") * col("width")).alias("dynamic_cells"),
        (F.sum("size") * F.max("width")).alias("fixed_cells"),
    )
