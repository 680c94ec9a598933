"""Tokenizers as column functions: WordPiece from a stored vocabulary, or any ``tokenizers`` JSON file."""

import json
import os
from array import array
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import islice
from string import ascii_letters, punctuation
from typing import Protocol, runtime_checkable

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array_remove, coalesce, lit, transform
from tokenizers import Regex, normalizers, pre_tokenizers
from tokenizers.models import WordPiece

from tablewright.functions.batches import (
    BatchFunction,
    apply_in_batches,
    apply_to_list_elements,
    iter_bounded_slices,
    ragged_indices,
    from_ragged,
    lengths_to_offsets,
    to_ragged,
)
from tablewright.functions.columns import constant_lookup
from tablewright.functions.tokens import SPECIAL_TOKENS, UNK, join_wordpieces
from tablewright.models.caching import cache_per_worker
from tablewright.models.weights import Vocabulary
from tablewright.sources import filesystem

TEXTS_PER_BATCH = 10_000
BYTES_PER_BATCH = 1 << 20
# The ``tokenizers`` library holds a few hundred bytes of memory per token until each call returns.
BYTES_PER_BACKEND_CALL = 64 << 10
MAX_REMEMBERED_WORDS = 100_000
MAX_REMEMBERED_WORD_BYTES = 48
MAX_WORD_LENGTH = 100
MAX_TOKENIZER_BYTES = 256 << 20

# Possible UTF-8 lead bytes of a whitespace character.
WHITE_SPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
INVISIBLE = r"[\p{Cc}\p{Cf}&&[^\t\n\r]]"
PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
# Unicode blocks for CJK ideographs: unified, extensions A to E, and compatibility ideographs.
IDEOGRAPHS = (
    r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}"
    r"\x{20000}-\x{2A6DF}\x{2A700}-\x{2CEAF}\x{2F800}-\x{2FA1F}"
)


class Tokenizer(Protocol):
    """Tokenizer interface used by the encoding and scoring jobs. All column methods propagate nulls."""

    def ids(self, text: Column) -> Column:
        """Encode the text as token IDs, without adding special tokens, padding or truncating."""

    def ids_of_each(self, texts: Column) -> Column:
        """Apply ``ids`` to each text in an array column."""

    def tokens(self, ids: Column) -> Column:
        """Convert token IDs to tokens."""

    def text(
        self, ids: Column, skip_special: bool = False, tokens: Column | None = None
    ) -> Column:
        """Decode token IDs to text. Passing precomputed ``tokens`` may avoid a second lookup."""

    def special_id(self, token: str) -> int:
        """Return the ID of one of the ``SPECIAL_TOKENS``."""


@runtime_checkable
class BatchTokenizer(Tokenizer, Protocol):
    """A tokenizer that can also run in the same Python worker as the downstream model."""

    def encoder(self, min_tokens: int | None = None) -> Callable[[], BatchFunction]:
        """Return a loader that each task calls to get a function mapping non-null texts to token IDs.

        If ``min_tokens`` is set, encoding of a text may stop early once it has produced that many IDs.
        """


class SubwordTokenizer:
    """Uncased WordPiece tokenizer using greedy, left-to-right longest-match splitting.

    Normalization strips control and format characters and accents, then lowercases. Punctuation marks and
    CJK ideographs become separate words, special tokens are recognized anywhere in the text, and words that
    cannot be split into vocabulary tokens map to ``[UNK]``.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def ids(self, text: Column) -> Column:
        return _apply_batched(self.encoder(), "array<long>", text)

    def ids_of_each(self, texts: Column) -> Column:
        return apply_to_list_elements(
            self.encoder(), "array<long>", TEXTS_PER_BATCH, texts, BYTES_PER_BATCH
        )

    def encoder(self, min_tokens: int | None = None) -> Callable[[], BatchFunction]:
        token_ids = self.vocabulary.ids
        tokens = self.vocabulary.tokens

        def load() -> BatchFunction:
            encode = _WordEncoder(
                _build_word_piece_backend(tokens),
                _find_word_piece_boundaries,
                min_tokens,
            )

            def encode_batch(texts: pa.Array) -> pa.Array:
                row_indices, offsets = to_ragged(encode(texts))
                return from_ragged(token_ids[row_indices], offsets)

            return encode_batch

        return load

    def tokens(self, ids: Column) -> Column:
        id_to_token = dict(
            zip(self.vocabulary.ids.tolist(), self.vocabulary.tokens, strict=True)
        )
        return _lookup_elements(ids, id_to_token, ("long", "string"), UNK)

    def look_up(self, tokens: Column) -> Column:
        """Convert tokens to IDs by exact match. Out-of-vocabulary tokens get the ``[UNK]`` ID."""
        token_to_id = dict(
            zip(self.vocabulary.tokens, self.vocabulary.ids.tolist(), strict=True)
        )
        return _lookup_elements(
            tokens, token_to_id, ("string", "long"), token_to_id[UNK]
        )

    def text(
        self, ids: Column, skip_special: bool = False, tokens: Column | None = None
    ) -> Column:
        tokens = self.tokens(ids) if tokens is None else tokens
        for token in SPECIAL_TOKENS if skip_special else ():
            tokens = array_remove(tokens, token)
        return join_wordpieces(tokens)

    def special_id(self, token: str) -> int:
        return self.vocabulary.id_of(token)


class FileTokenizer:
    """Tokenizer loaded from a ``tokenizers`` JSON file, which is read once and broadcast.

    Special token strings that appear in the input are encoded as ordinary text.
    ``special_ids`` supplies IDs for any ``SPECIAL_TOKENS`` that the file omits or names differently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        special_ids: Mapping[str, int] | None = None,
    ):
        content = filesystem.read_bytes(spark, path, MAX_TOKENIZER_BYTES)
        config = json.loads(content)
        broadcast_content = spark.sparkContext.broadcast(content)
        self._load_backend = cache_per_worker(
            lambda: _build_file_backend(broadcast_content.value)
        )
        self._encodes_words_alone = _encodes_words_alone(config)
        self._adds_space = (config.get("pre_tokenizer") or {}).get(
            "add_prefix_space", True
        )
        added_token_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_ids = added_token_ids | dict(special_ids or {})

    def ids(self, text: Column) -> Column:
        return _apply_batched(self.encoder(), "array<int>", text)

    def ids_of_each(self, texts: Column) -> Column:
        return apply_to_list_elements(
            self.encoder(), "array<int>", TEXTS_PER_BATCH, texts, BYTES_PER_BATCH
        )

    def tokens(self, ids: Column) -> Column:
        def ids_to_tokens(
            backend: tokenizers.Tokenizer, id_lists: pa.Array
        ) -> pa.Array:
            values, offsets = to_ragged(id_lists)
            unique_ids, inverse = np.unique(values, return_inverse=True)
            unique_tokens = pa.array(map(backend.id_to_token, unique_ids), pa.string())
            return from_ragged(unique_tokens.take(inverse), offsets)

        return _apply_batched(self._bound(ids_to_tokens), "array<string>", ids)

    def text(
        self, ids: Column, skip_special: bool = False, tokens: Column | None = None
    ) -> Column:
        def decode(backend: tokenizers.Tokenizer, id_lists: pa.Array) -> pa.Array:
            values, offsets = to_ragged(id_lists)
            texts = (
                backend.decode(seq.tolist(), skip_special)
                for seq in np.split(values, offsets[1:-1])
            )
            return pa.array(texts, pa.string())

        return _apply_batched(self._bound(decode), "string", ids)

    def special_id(self, token: str) -> int:
        if token not in self._special_ids:
            raise ValueError(
                f"The tokenizer file has no {token}; pass its id in special_ids."
            )
        return self._special_ids[token]

    def encoder(self, min_tokens: int | None = None) -> Callable[[], BatchFunction]:
        if not self._encodes_words_alone:
            return self._bound(
                lambda backend, texts: _unpack_token_ids(list(_encode(backend, texts)))
            )
        load_backend = self._load_backend
        find_boundaries = (
            _find_space_boundaries if self._adds_space else _find_word_boundaries
        )
        return lambda: _WordEncoder(load_backend(), find_boundaries, min_tokens)

    def _bound(self, func: Callable[..., pa.Array]) -> Callable[[], BatchFunction]:
        load_backend = self._load_backend
        return lambda: partial(func, load_backend())


class _WordEncoder:
    """Encode texts word by word, keeping a bounded cache of encoded words across batches.

    ``find_boundaries`` marks the UTF-8 bytes before which a text can be split without changing its IDs.
    If ``min_tokens`` is set, a text's IDs may be truncated anywhere after that many.
    """

    def __init__(
        self,
        backend: tokenizers.Tokenizer,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        min_tokens: int | None,
    ):
        self._backend = backend
        self._find_cuts = find_boundaries
        self._enough = min_tokens
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = _split_into_words(texts, self._find_cuts)
        return (self._whole if self._enough is None else self._beginnings)(
            words, text_offsets
        )

    def _beginnings(self, words: pa.Array, text_offsets: np.ndarray) -> pa.Array:
        """Encode each text in chunks of increasing size until it reaches ``min_tokens`` IDs or ends."""
        starts = text_offsets[:-1]
        n_ids = np.zeros(len(text_offsets) - 1, np.int64)
        chunks, chunk_size = [], self._enough // 16 + 1
        while (
            counts := np.minimum(text_offsets[1:] - starts, chunk_size)
            * (n_ids < self._enough)
        ).any():
            text_indices, positions = ragged_indices(counts)
            chunks.append(
                self._whole(
                    words.take(starts[text_indices] + positions),
                    lengths_to_offsets(counts),
                )
            )
            n_ids += chunks[-1].value_lengths().to_numpy()
            starts = starts + counts
            chunk_size = chunk_size + chunk_size // 4 + 1
        if not chunks:
            return _unpack_token_ids([b""] * len(n_ids))
        text_order = (
            np.arange(len(chunks) * len(n_ids)).reshape(len(chunks), -1).T.ravel()
        )
        return from_ragged(
            pa.concat_arrays(chunks).take(text_order).flatten(),
            lengths_to_offsets(n_ids),
        )

    def _whole(self, words: pa.Array, text_offsets: np.ndarray) -> pa.Array:
        dict_array = words.dictionary_encode()
        ids, word_offsets = to_ragged(
            self._ids_of(dict_array.dictionary).take(dict_array.indices)
        )
        return from_ragged(ids, word_offsets[text_offsets])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        word_bytes = (
            words.view(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        )
        packed_ids = list(map(self._known.get, word_bytes))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        encoded = _encode(self._backend, words.take(pa.array(cache_misses, pa.int64())))
        for index, ids in zip(cache_misses, encoded, strict=True):
            packed_ids[index] = ids
            if len(word_bytes[index]) <= MAX_REMEMBERED_WORD_BYTES:
                self._known[word_bytes[index]] = ids
        if len(self._known) > MAX_REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._known = dict(islice(self._known.items(), MAX_REMEMBERED_WORDS // 2))
        return _unpack_token_ids(packed_ids)


def default_tokenizer_path(name: str) -> str:
    """Return the URI of a file in the local directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"Say where {name} lies, or name its folder in TOKENIZER_DIR.")
    return f"file://{os.path.abspath(os.path.join(os.environ['TOKENIZER_DIR'], name))}"


def _apply_batched(
    load: Callable[[], BatchFunction], return_type: str, values: Column
) -> Column:
    return apply_in_batches(
        load, return_type, TEXTS_PER_BATCH, values, max_bytes=BYTES_PER_BATCH
    )


def _lookup_elements(
    keys: Column, mapping: Mapping, types: tuple[str, str], default: str | int
) -> Column:
    return transform(
        keys, lambda key: coalesce(constant_lookup(key, mapping, *types), lit(default))
    )


def _build_file_backend(content: bytes) -> tokenizers.Tokenizer:
    backend = tokenizers.Tokenizer.from_buffer(content)
    backend.no_padding()
    backend.no_truncation()
    backend.encode_special_tokens = True
    return backend


def _build_word_piece_backend(tokens: tuple[str, ...]) -> tokenizers.Tokenizer:
    vocab = {token: index for index, token in enumerate(tokens)}
    backend = tokenizers.Tokenizer(
        WordPiece(vocab, unk_token=UNK, max_input_chars_per_word=MAX_WORD_LENGTH)
    )
    backend.normalizer = normalizers.Sequence(
        [
            normalizers.Replace(Regex(INVISIBLE), ""),
            normalizers.NFD(),
            normalizers.Replace(Regex(r"\p{Mn}"), ""),
            normalizers.Lowercase(),
        ]
    )
    char_splitter = pre_tokenizers.Split(
        Regex(f"[{PUNCTUATION}{IDEOGRAPHS}]"), "isolated"
    )
    backend.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), char_splitter]
    )
    backend.add_special_tokens(list(SPECIAL_TOKENS))
    return backend


def _encodes_words_alone(rules: dict) -> bool:
    """Return whether tokens never cross the space before a word, as in standard byte-level configs."""
    pre_tokenizer = rules.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not rules.get("normalizer")
        and all(token["special"] for token in rules["added_tokens"])
    )


def _encode(backend: tokenizers.Tokenizer, texts: pa.Array) -> Iterator[bytes]:
    """Yield the token IDs of each text, packed as 32-bit integers."""
    # Spark already runs a task on every core, and each extra thread would keep its own heap.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for batch in iter_bounded_slices([texts], TEXTS_PER_BATCH, BYTES_PER_BACKEND_CALL):
        for encoding in backend.encode_batch_fast(
            batch.to_pylist(), add_special_tokens=False
        ):
            yield array("i", encoding.ids).tobytes()


def _unpack_token_ids(packed_ids: list[bytes]) -> pa.Array:
    ids = np.frombuffer(b"".join(packed_ids), np.int32)
    return from_ragged(
        ids, lengths_to_offsets(list(map(len, packed_ids))) // ids.itemsize
    )


def _byte_membership_mask(letters: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_set))[letters]


def _find_space_boundaries(letters: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that end a run of whitespace."""
    return (letters == ord(" ")) & ~np.roll(
        _byte_membership_mask(letters, WHITE_SPACE_LEAD_BYTES), -1
    )


def _find_word_boundaries(letters: np.ndarray) -> np.ndarray:
    """Extend the ``_find_space_boundaries`` mask with ASCII non-letters that follow an ASCII letter."""
    is_letter = _byte_membership_mask(letters, ascii_letters.encode())
    return _find_space_boundaries(letters) | (
        np.roll(is_letter, 1) & ~is_letter & (letters < 0x80)
    )


def _find_word_piece_boundaries(letters: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace, ASCII punctuation and lead bytes of ideographs U+5000 to U+9FFF.

    ``]`` is excluded because it closes special tokens.
    """
    return _byte_membership_mask(
        letters,
        b" \t\n\r" + punctuation.replace("]", "").encode() + b"\xe5\xe6\xe7\xe8\xe9",
    )


def _split_into_words(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts, without copying them, before each byte marked by ``find_boundaries``.

    Returns the words and an offsets array: the index of each text's first word, then the total word count.
    """
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    starts = offsets - offsets[0]
    utf8_bytes = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    is_boundary = np.zeros(len(utf8_bytes) + 1, bool)
    is_boundary[:-1] = find_boundaries(utf8_bytes)
    is_boundary[starts - 1] = False
    is_boundary[starts] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries + offsets[0]), data_buffer
    )
    return words, np.searchsorted(boundaries, starts)
