"""Key-based filters and skew-tolerant lookup joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tablewright.functions.columns import ColumnNames, as_list, columns, data_columns
from tablewright.runtime import checkpoint, create_small_dataframe

MAX_BROADCAST_BYTES = 64 << 20
FILTER_BITS = 27
ROWS_PER_SALT = 1_000_000
MAX_SALTED_KEYS = 100_000
KEY = "_key"
KEY_HASH = "_key_hash"
N_SALTS = "_n_salts"
SALT = "_salt"


def filter_by_keys(df: DataFrame, ids: DataFrame, key: ColumnNames) -> DataFrame:
    """Return the rows whose key occurs in ``ids``. Duplicate keys in ``ids`` do not duplicate rows."""
    key = as_list(key)
    return df.join(ids.select(columns(key)).distinct(), key, "left_semi")


def bloom_filter_by_keys(df: DataFrame, ids: DataFrame, key: ColumnNames) -> DataFrame:
    """Return the rows whose key occurs in ``ids``, plus possible false positives, without shuffling ``df``.

    The keys are broadcast as a Bloom filter of ``2 ** FILTER_BITS`` bits, regardless of their number.
    """
    bit_index = shiftrightunsigned(xxhash64(*columns(as_list(key))), 64 - FILTER_BITS)
    word_index = shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_offset)
    bloom_df = ids.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        broadcast(bloom_df),
        (word_index == col("_word")) & (bit_get("_bits", bit_offset) == 1),
        "left_semi",
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast, based on its size as JSON."""
    [[n_bytes]] = df.selectExpr("sum(octet_length(to_json(struct(*))))").collect()
    return (n_bytes or 0) <= MAX_BROADCAST_BYTES


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: ColumnNames, row_key: ColumnNames
) -> DataFrame:
    """Left-join a lookup table that is unique on ``on``, tolerating key skew in ``df``. The join is null-safe.

    The lookup is checkpointed and measured first. A small one is broadcast; a large one uses ``salted_join``.
    """
    lookup_df = checkpoint(lookup_df)
    if not fits_broadcast(lookup_df):
        return salted_join(df, lookup_df, on, row_key, ROWS_PER_SALT)
    return (
        _with_join_key(df, on)
        .join(broadcast(_select_lookup_columns(lookup_df, on)), KEY, "left")
        .drop(KEY)
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: ColumnNames,
    row_key: ColumnNames,
    rows_per_salt: int,
) -> DataFrame:
    """Perform ``join_lookup`` as a salted sort-merge join, for inputs of any size.

    A hot key, one with more than ``rows_per_salt`` rows, is split into salt buckets of about that size by
    hashing ``row_key``, and its lookup row is replicated once per salt. Other keys are not salted. Neither
    are hot keys outside the ``MAX_SALTED_KEYS`` largest, each of which holds a negligible share of the rows.
    """
    keyed_df = _with_join_key(df, on)
    hot_keys_df = (
        keyed_df.groupBy(xxhash64(KEY).alias(KEY_HASH))
        .agg(ceil(count("*") / rows_per_salt).alias(N_SALTS))
        .filter(col(N_SALTS) > 1)
    )
    top_hot_keys = hot_keys_df.orderBy(desc(N_SALTS)).limit(MAX_SALTED_KEYS).collect()
    salt_counts_df = broadcast(
        create_small_dataframe(df.sparkSession, top_hot_keys, hot_keys_df.schema)
    )

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        return (
            side_df.withColumn(KEY_HASH, xxhash64(KEY))
            .join(salt_counts_df, KEY_HASH, "left")
            .drop(KEY_HASH)
        )

    n_salts = coalesce(N_SALTS, lit(1))
    salted_df = with_salt_count(keyed_df).withColumn(
        SALT, pmod(xxhash64(*columns(as_list(row_key))), n_salts)
    )
    all_salts = explode(sequence(lit(0), n_salts - 1))
    replicated_df = with_salt_count(_select_lookup_columns(lookup_df, on)).withColumn(
        SALT, all_salts
    )
    return (
        salted_df.drop(N_SALTS)
        .join(replicated_df.drop(N_SALTS).hint("merge"), [KEY, SALT], "left")
        .drop(KEY, SALT)
    )


def _with_join_key(df: DataFrame, on: ColumnNames) -> DataFrame:
    return df.withColumn(KEY, struct(*columns(as_list(on))))


def _select_lookup_columns(lookup_df: DataFrame, on: ColumnNames) -> DataFrame:
    return _with_join_key(lookup_df, on).select(
        KEY, *columns(data_columns(lookup_df, on))
    )
