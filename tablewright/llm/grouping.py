"""Grouped aggregation, hashing and sampling for skewed data, where one group may contain most rows."""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    pmod,
    row_number,
    shiftright,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.functions.columns import quoted_col
from tablewright.llm.texts import sanitized_text
from tablewright.runtime import (
    collect_bounded,
    materialize,
    get_shuffle_partitions,
    create_small_dataframe,
)

SALT_COL = "_salt"
MIN_SALTS = 256
MAX_CLASSES = 1_000
SAMPLING_HASH_RANGE = 1 << 40
FIRST_OVERDRAW, REDRAW_GROWTH = 2, 16
ID_BLOCK_BITS = 12
DIGESTS_PER_BATCH = 10_000


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    aggregates: Mapping[str, Column],
    min_rows: int = 1,
) -> DataFrame:
    """Add per-``key`` aggregates to each row, dropping null keys and groups smaller than ``min_rows``.

    A window function would send each group to a single task. Instead, groups are partially aggregated before
    the shuffle and joined back on a key salted with a hash of ``salt_cols``. Aggregates are replicated only
    for the salts their group uses, so small groups add no overhead. ``df`` is scanned twice and should be
    materialized.
    """
    n_salts = max(MIN_SALTS, get_shuffle_partitions(df.sparkSession))
    salted_df = df.withColumn(SALT_COL, pmod(F.hash(*salt_cols), lit(n_salts)))
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    aggregated_df = (
        salted_df.groupBy(key)
        .agg(
            *agg_exprs,
            count("*").alias("_n_rows"),
            collect_set(SALT_COL).alias("_salts"),
        )
        .where(col("_n_rows") >= min_rows)
        .select(key, *aggregates, explode("_salts").alias(SALT_COL))
    )
    # Force a sort-merge join: Spark's size estimates ignore exploded rows, so it might broadcast a huge side.
    return salted_df.join(aggregated_df.hint("merge"), [key, SALT_COL]).drop(SALT_COL)


def digest_ids(df: DataFrame, keys: Sequence[str], id_col: str, out: str) -> DataFrame:
    """Return the hex SHA-256 of each group's distinct integer ids, sorted ascending and comma-separated.

    Ids are sorted and serialized in parallel, in blocks covering contiguous id ranges. Only the hashing is
    sequential: a group's blocks are streamed through it in order and are never all held in memory.
    """
    ids_csv = array_join(
        sort_array(collect_set(id_col)).cast("array<string>"), ","
    ).cast("binary")
    blocks_df = df.groupBy(
        *keys, shiftright(id_col, ID_BLOCK_BITS).alias("_block")
    ).agg(ids_csv.alias(out))
    sorted_df = (
        blocks_df.repartition(*keys)
        .sortWithinPartitions(*keys, "_block")
        .drop("_block")
    )
    schema = sorted_df.withColumn(out, lit("")).schema
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        blocks = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for key, group in groupby(blocks, key=lambda block: block[:-1]):
            digest = hashlib.sha256(next(group)[-1])
            for block in group:
                digest.update(b"," + block[-1])
            yield *key, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), DIGESTS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows, strict=True)), arrow_schema)

    return sorted_df.mapInArrow(hash_partition, schema)


def sample_per_class(
    df: DataFrame, text_col: str, label_col: str, max_rows: int, max_chars: int
) -> DataFrame:
    """Return a deterministic stratified sample of distinct texts: ``label``, ``text`` and 1-based ``rank``.

    The sample is materialized. Each class contributes its lowest-hash texts, untruncated, up to ``max_rows``
    rows and ``max_chars`` total characters. Rows without a label or text are skipped. Hash thresholds are
    derived from the label counts, so the texts are scanned once and little more than the sample is shuffled.
    Sampling is retried with a higher threshold only if most rows of a class are duplicates or invalid.
    """
    labelled_df = df.select(
        quoted_col(label_col).alias("label"), sanitized_text(text_col).alias("text")
    )
    labelled_df = labelled_df.where(col("label").isNotNull())
    normalized_hash = (
        pmod(xxhash64("text"), lit(SAMPLING_HASH_RANGE)) / SAMPLING_HASH_RANGE
    )
    valid_df = labelled_df.where(length("text").between(1, max_chars)).withColumn(
        "draw", normalized_hash
    )
    window = Window.partitionBy("label").orderBy("draw", "text")
    threshold_schema = valid_df.select("label", col("draw").alias("bound")).schema

    def count_by_label(input_df: DataFrame) -> dict:
        counts_df = input_df.groupBy("label").count()
        counts = collect_bounded(
            counts_df, MAX_CLASSES, f"The list of values of {label_col}"
        )
        return dict(zip(*counts.to_pydict().values(), strict=True))

    thresholds = {
        label: FIRST_OVERDRAW * max_rows / n
        for label, n in count_by_label(labelled_df).items()
    }
    while True:
        sample_df = materialize(
            valid_df.join(
                broadcast(
                    create_small_dataframe(
                        df.sparkSession, thresholds.items(), threshold_schema
                    )
                ),
                "label",
            )
            .where("draw < bound")
            .distinct()
            .withColumns(
                {
                    "rank": row_number().over(window),
                    "n_chars": F.sum(length("text")).over(window),
                }
            )
            .where(col("rank") <= max_rows)
        )
        downsampled_labels = [
            label for label, threshold in thresholds.items() if threshold < 1
        ]
        sample_counts = count_by_label(sample_df) if downsampled_labels else {}
        if not (
            retry_labels := [
                label
                for label in downsampled_labels
                if sample_counts.get(label, 0) < max_rows
            ]
        ):
            return sample_df.where(col("n_chars") <= max_chars).select(
                "label", "text", "rank"
            )
        thresholds |= {
            label: REDRAW_GROWTH * thresholds[label] for label in retry_labels
        }
