"""Word-level tokenization cache that encodes each distinct word once per worker, not once per occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tablewright.functions.batches import (
    BatchFunction,
    iter_bounded_slices,
    from_ragged,
    to_ragged,
)

# Pre-tokenization pattern that byte-level BPE tokenizers use to split text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible leading bytes of a UTF-8 whitespace character.
WHITE_SPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
LOWER_CASE_BIT = 0x20
IDS_TYPE = pa.list_(pa.int32())
MAX_CACHED_BYTES = 24 << 20
ENCODED_BYTES_PER_CALL = 6 << 20
# Limits memory use: an encoder allocates a few hundred bytes of objects per input word.
NEW_WORDS_PER_CALL = 1 << 15


class WordCache:
    """Encodes texts with a word-level encoder and caches the token ids of each word.

    Texts are split before a space and around a newline when these end a whitespace run, and wherever an
    ASCII letter is followed by an ASCII non-letter. No match of ``SPLIT_PATTERN`` spans such a boundary,
    so the ids are the same as when encoding the whole text.
    """

    def __init__(self, encode_words: BatchFunction):
        self._encode_words = encode_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], IDS_TYPE)

    def __call__(self, texts: pa.Array) -> pa.Array:
        self._shrink()
        words, text_offsets = _split_into_words(texts.cast(pa.string()))
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        # Arrow would otherwise retain its hash table's memory pages, which NumPy and Python cannot reuse.
        pa.default_memory_pool().release_unused()
        if len(dict_encoded.dictionary) > n_cached:
            uncached_batches = iter_bounded_slices(
                [dict_encoded.dictionary[n_cached:]],
                NEW_WORDS_PER_CALL,
                ENCODED_BYTES_PER_CALL,
            )
            self._ids = pa.concat_arrays(
                [self._ids, *map(self._encode_words, uncached_batches)]
            )
            self._words = dict_encoded.dictionary
        ids, word_offsets = to_ragged(self._ids.take(dict_encoded.indices[n_cached:]))
        return from_ragged(ids, word_offsets[text_offsets])

    def _shrink(self) -> None:
        """Evict the newest words until the cache fits its limit, since frequent words tend to appear first."""
        while self._words.nbytes + self._ids.nbytes > MAX_CACHED_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]


def share_encoder_per_worker(
    spark: SparkSession, load: Callable[[], BatchFunction]
) -> Callable[[], BatchFunction]:
    """Wrap ``load`` so that consecutive tasks on a Python worker share one encoder and its word cache.

    A worker keeps its copy of a broadcast variable until it runs a task that does not reference it.
    """
    encoder_cache = spark.sparkContext.broadcast([])

    def load_once() -> BatchFunction:
        if not encoder_cache.value:
            encoder_cache.value.append(load())
        return encoder_cache.value[0]

    return load_once


def _split_into_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return the words as a zero-copy view, and each text's first word index followed by the word count."""
    _, offset_buffer, byte_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    content = byte_buffer[offsets[0] : offsets[-1]]
    data = np.frombuffer(content, np.uint8)
    offsets = offsets - offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (data | LOWER_CASE_BIT) - ord("a") < 26
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    separators = separators[
        ~np.isin(np.arange(256), list(WHITE_SPACE_LEAD_BYTES))[data[separators + 1]]
    ]
    is_boundary[separators] = is_boundary[
        separators[data[separators] == ord("\n")] + 1
    ] = True
    is_boundary[offsets[offsets > 0] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), content
    ), boundaries.searchsorted(offsets)
