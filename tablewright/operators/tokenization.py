"""Encode text columns as model inputs: ``input_ids``, ``token_type_ids`` and ``attention_mask``."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    posexplode_outer,
    size,
    when,
)

from tablewright.functions.batches import (
    BatchFunction,
    ragged_indices,
    from_ragged,
    lengths_to_offsets,
    to_ragged,
)
from tablewright.functions.columns import ColumnNames, as_list, quoted_col, columns
from tablewright.functions.text import characters, words
from tablewright.functions.tokens import (
    CLS,
    SEP,
    UNK,
    add_special_tokens,
    max_content_length,
    truncate_pair,
)
from tablewright.models.tokenizing import BatchTokenizer, Tokenizer
from tablewright.runtime import create_small_dataframe

MODEL_MAX_LENGTH = 512
PAIR_SPECIAL_TOKENS = 3


def tokenize(df: DataFrame, text_col: str, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` and ``tokens`` for the full text, without truncation."""
    tokenized_df = df.withColumn("token_ids", tokenizer.ids(quoted_col(text_col)))
    return tokenized_df.withColumn("tokens", tokenizer.tokens(col("token_ids")))


def input_ids(
    text_col: str, tokenizer: Tokenizer, max_length: int | None = MODEL_MAX_LENGTH
) -> Column:
    """Return the token IDs of ``[CLS] text [SEP]``, truncating the text to fit ``max_length``."""
    ids = tokenizer.ids(quoted_col(text_col))
    return add_special_tokens(
        ids, tokenizer.special_id(CLS), tokenizer.special_id(SEP), max_length
    )


def make_input_encoder_factory(
    tokenizer: BatchTokenizer, max_length: int | None
) -> Callable[[], BatchFunction]:
    """Return a factory like the tokenizer's ``encoder`` whose batch function maps texts to ``input_ids``."""
    max_tokens = None if max_length is None else max_content_length(max_length)
    load_encoder = tokenizer.encoder(max_tokens)
    special_ids = [tokenizer.special_id(CLS), tokenizer.special_id(SEP)]

    def load_input_encoder() -> BatchFunction:
        encoder = load_encoder()

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids, offsets = to_ragged(encoder(texts))
            lengths = np.diff(offsets).clip(0, max_tokens)
            (row_idx, positions), out_offsets = ragged_indices(
                lengths
            ), lengths_to_offsets(lengths + len(special_ids))
            values = np.empty(out_offsets[-1], ids.dtype)
            values[out_offsets[:-1]], values[out_offsets[1:] - 1] = special_ids
            values[out_offsets[row_idx] + 1 + positions] = ids[
                offsets[row_idx] + positions
            ]
            return from_ragged(values, out_offsets)

        return encode_batch

    return load_input_encoder


def encode(
    df: DataFrame,
    text_col: str,
    tokenizer: Tokenizer,
    max_length: int | None = MODEL_MAX_LENGTH,
) -> DataFrame:
    """Add the unpadded encoding of a single text column and its length, ``n_tokens``."""
    encoded_df = df.withColumn("input_ids", input_ids(text_col, tokenizer, max_length))
    return _with_masks(encoded_df, array_size("input_ids"))


def tokenize_pairs(
    df: DataFrame,
    first_col: str,
    second_col: str,
    tokenizer: Tokenizer,
    max_length: int = MODEL_MAX_LENGTH,
) -> DataFrame:
    """Add ``first_ids`` and ``second_ids``, truncated so that the pair and its special tokens fit ``max_length``."""
    if max_length < PAIR_SPECIAL_TOKENS:
        raise ValueError("max_length must leave room for three special tokens.")
    tokenized_df = df.withColumn(
        "_both",
        tokenizer.ids_of_each(array(quoted_col(first_col), quoted_col(second_col))),
    )
    truncated = truncate_pair(
        col("_both")[0], col("_both")[1], max_length - PAIR_SPECIAL_TOKENS
    )
    return tokenized_df.withColumns(
        {"first_ids": truncated[0], "second_ids": truncated[1]}
    ).drop("_both")


def encode_pairs(
    df: DataFrame,
    first_col: str,
    second_col: str,
    tokenizer: Tokenizer,
    max_length: int = MODEL_MAX_LENGTH,
) -> DataFrame:
    """Add the unpadded encoding ``[CLS] first [SEP] second [SEP]`` and its length, ``n_tokens``.

    Token type IDs are 0 up to and including the first separator, and 1 after it.
    """
    cls_array, sep_array = (
        array(lit(tokenizer.special_id(token))) for token in (CLS, SEP)
    )
    encoded_df = tokenize_pairs(
        df, first_col, second_col, tokenizer, max_length
    ).withColumn(
        "input_ids", concat(cls_array, "first_ids", sep_array, "second_ids", sep_array)
    )
    return _with_masks(encoded_df, array_size("first_ids") + 2).drop(
        "first_ids", "second_ids"
    )


def _with_masks(df: DataFrame, first_segment_length: Column) -> DataFrame:
    n_tokens = array_size("input_ids")
    zero = lit(0)
    one = lit(1)
    segments = array_repeat(zero, first_segment_length), array_repeat(
        one, n_tokens - first_segment_length
    )
    return df.withColumns(
        {
            "token_type_ids": concat(*segments),
            "attention_mask": array_repeat(one, n_tokens),
            "n_tokens": n_tokens,
        }
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids_col: str = "input_ids"
) -> DataFrame:
    """Add ``tokens`` and the decoded text, with special tokens (``decoded``) and without (``decoded_plain``)."""
    ids, tokens = quoted_col(ids_col), col("tokens")
    return df.withColumn("tokens", tokenizer.tokens(ids)).withColumns(
        {
            "decoded": tokenizer.text(ids, tokens=tokens),
            "decoded_plain": tokenizer.text(ids, skip_special=True, tokens=tokens),
        }
    )


def compare_tokenizations(
    df: DataFrame,
    text_cols: ColumnNames,
    tokenizer: Tokenizer,
    vocabulary_df: DataFrame,
) -> DataFrame:
    """Compare word, character and subword tokenization over all non-null values of the given columns.

    Returns, per ``method``, the counts of texts, tokens and distinct tokens, the maximum tokens per text,
    and the count of tokens that are ``[UNK]`` or missing from the vocabulary's ``token`` column. Tokens are
    pre-aggregated before the shuffle, so frequent tokens do not cause skew.
    """
    text = col("text")
    corpus_df = df.select(
        explode(array(*columns(as_list(text_cols)))).alias("text")
    ).filter(text.isNotNull())
    methods = {
        "word": words(text),
        "character": characters(text),
        "subword": col("tokens"),
    }
    token_counts_df = (
        tokenize(corpus_df, "text", tokenizer)
        .withColumns(methods)
        .unpivot([], list(methods), "method", "tokens")
        .withColumn("length", size("tokens").cast("long"))
        .select(
            "method", "length", posexplode_outer("tokens").alias("position", "token")
        )
        .groupBy("method", "token")
        .agg(
            count_if(coalesce("position", lit(0)) == 0).alias("texts_opened"),
            count("token").alias("occurrences"),
            F.max("length").alias("length"),
        )
    )
    known_tokens_df = vocabulary_df.filter(col("token") != UNK).select(
        "token", lit(True).alias("is_known")
    )
    methods_df = create_small_dataframe(
        df.sparkSession, [[name] for name in methods], "method string"
    )
    totals_df = (
        token_counts_df.join(known_tokens_df, "token", "left")
        .unionByName(methods_df, allowMissingColumns=True)
        .groupBy("method")
        .agg(
            F.sum("texts_opened").alias("n_texts"),
            F.sum("occurrences").alias("n_tokens"),
            count("token").alias("n_distinct"),
            F.max("length").alias("max_tokens"),
            F.sum(when(col("is_known").isNull(), col("occurrences"))).alias(
                "n_unknown"
            ),
        )
    )
    return totals_df.fillna(0)
