"""Encode texts with the ``tokenizers`` library, skipping work that cannot affect the token ids."""

import json
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tablewright.functions.batches import BatchFunction, from_ragged, to_ragged
from tablewright.llm.word_cache import IDS_TYPE, WordCache
from tablewright.sources import filesystem

MAX_TOKENIZER_FILE_BYTES = 64 << 20
PIECES_PER_CALL = 64
# A control character and its representation in byte-level vocabularies.
SEPARATOR, SEPARATOR_SYMBOL = "\x01", "ā"
# A word of Latin, Greek or Cyrillic letters is a single pre-token regardless of the library's Unicode version.
SINGLE_PRETOKEN_PATTERN = r"^ ?[^\PL\x{0530}-\x{10FFFF}]+$"


def make_file_encoder_factory(
    spark: SparkSession, path: str
) -> Callable[[], BatchFunction]:
    """Return a factory that tasks call to build a text encoder from a ``tokenizers`` file.

    The ids match the library's output for each whole text, without adding special tokens. For plain byte-level
    BPE, each distinct word is encoded only once, except in texts that contain one of the tokenizer's added tokens.
    """
    tokenizer_json = filesystem.read_bytes(
        spark, path, MAX_TOKENIZER_FILE_BYTES
    ).decode()
    use_word_cache = _is_plain_byte_level(json.loads(tokenizer_json))

    def load_encoder() -> BatchFunction:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        text_encoder = _make_text_encoder(tokenizer)
        if not use_word_cache:
            return text_encoder
        word_cache = WordCache(
            _by_pattern(
                SINGLE_PRETOKEN_PATTERN, _make_pretoken_encoder(tokenizer), text_encoder
            )
        )
        added_pattern = "|".join(
            re.escape(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        return (
            _by_pattern(added_pattern, text_encoder, word_cache)
            if added_pattern
            else word_cache
        )

    return load_encoder


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether pre-tokens are encoded by byte-level BPE merges alone and no merge includes the separator."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        not config.get("normalizer")
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and [token for token in model["vocab"] if SEPARATOR_SYMBOL in token]
        == [SEPARATOR_SYMBOL]
    )


def _make_text_encoder(tokenizer: Tokenizer) -> BatchFunction:
    def encode(texts: pa.Array) -> pa.Array:
        results = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            (encoding.ids for [encoding] in results), IDS_TYPE, size=len(texts)
        )

    return encode


def _make_pretoken_encoder(tokenizer: Tokenizer) -> BatchFunction:
    """Return an encoder that batches separator-terminated pre-tokens into one call without splitting them again."""
    bpe_tokenizer = Tokenizer(tokenizer.model)
    separator_id = tokenizer.token_to_id(SEPARATOR_SYMBOL)
    bpe_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    encode_joined = _make_text_encoder(bpe_tokenizer)

    def encode(pretokens: pa.Array) -> pa.Array:
        chunk_offsets = np.append(
            np.arange(0, len(pretokens), PIECES_PER_CALL), len(pretokens)
        )
        terminated = pc.binary_join_element_wise(pretokens, SEPARATOR, "")
        ids, _ = to_ragged(
            encode_joined(pc.binary_join(from_ragged(terminated, chunk_offsets), ""))
        )
        is_separator = ids == separator_id
        return from_ragged(
            ids[~is_separator],
            np.append(0, np.flatnonzero(is_separator) - np.arange(len(pretokens))),
        )

    return encode


def _by_pattern(
    pattern: str, match_encoder: BatchFunction, fallback_encoder: BatchFunction
) -> BatchFunction:
    """Route strings containing an RE2 ``pattern`` match to ``match_encoder`` and the rest to ``fallback_encoder``."""

    def encode(strings: pa.Array) -> pa.Array:
        matches = pc.match_substring_regex(strings, pattern).to_numpy(
            zero_copy_only=False
        )
        if not matches.any():
            return fallback_encoder(strings)
        if matches.all():
            return match_encoder(strings)
        restore_indices = (
            np.where(matches, matches.cumsum(), matches.sum() + (~matches).cumsum()) - 1
        )
        encoded_parts = match_encoder(strings.filter(matches)), fallback_encoder(
            strings.filter(~matches)
        )
        return pa.concat_arrays(encoded_parts).take(restore_indices)

    return encode
