"""Parse a SentencePiece model file into lookup arrays for encoding and decoding."""

import struct
import sys
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

from tablewright.sources import filesystem

SPACE_SYMBOL = "▁"
NO_RANK = np.iinfo(np.int32).max

# Field numbers and enum values from the model file's protobuf schema.
PIECES = 1
TRAINER = 2
NORMALIZER = 3
DENORMALIZER = 5
SPELLING, SCORE, KIND = 1, 2, 3
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNKNOWN_SURFACE = 44
START_PIECE = 46
END_PIECE = 47
ADD_DUMMY_PREFIX = 3
# Required model settings, as (section, field, default value, required value).
REQUIRED_SETTINGS = {
    "BPE as its type": (TRAINER, 3, 1, 2),
    "spaces at the start of pieces": (TRAINER, 24, 0, 0),
    "byte fallback": (TRAINER, 35, 0, 1),
    "no normalization rules": (NORMALIZER, 2, b"", b""),
    "extra white space kept": (NORMALIZER, 4, 1, 0),
    "escaped white space": (NORMALIZER, 5, 1, 1),
    "no denormalization rules": (DENORMALIZER, 2, b"", b""),
}


@dataclass(frozen=True, eq=False)
class PairTable:
    """BPE merge table mapping symbol pairs to their ``ranks`` (lowest merges first) and ``merged`` piece ids.

    Pieces with equal scores share a rank. Characters that are adjacent in any piece are included even if
    they do not merge, with ``NO_RANK``. The last row is a ``NO_RANK`` sentinel for all unlisted pairs.
    """

    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, scores: dict[str, float], symbols: dict[str, int]) -> "PairTable":
        ranks = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        pairs = {pair: (NO_RANK, 0) for piece in scores for pair in pairwise(piece)}
        for piece, score in scores.items():
            for split in range(1, len(piece)):
                if piece[:split] in symbols and piece[split:] in symbols:
                    pairs[piece[:split], piece[split:]] = ranks[score], symbols[piece]
        keys = np.array(
            [symbols[left] << 32 | symbols[right] for left, right in pairs], np.int64
        )
        return cls(keys, *np.array([*pairs.values(), (NO_RANK, 0)], np.int32).T.copy())

    def rows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the row index of each pair, or -1 if it is not in the table."""
        return self._index.get_indexer(left.astype(np.int64) << 32 | right)

    @cached_property
    def by_key(self) -> dict[int, tuple[int, int]]:
        """Mapping from each mergeable pair's key to its rank and piece id, for scalar lookups."""
        entries = zip(
            self.keys.tolist(), self.ranks.tolist(), self.merged.tolist(), strict=False
        )
        return {
            key: (rank, piece_id) for key, rank, piece_id in entries if rank != NO_RANK
        }

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)


@dataclass(frozen=True, eq=False)
class PieceModel:
    """A BPE vocabulary with byte fallback. A symbol is a piece id, or a higher number for out-of-vocabulary characters.

    ``surfaces`` maps each id to its decoded bytes, and ``byte_ids`` maps each byte to its id.
    """

    surfaces: pa.BinaryArray
    kinds: np.ndarray
    byte_ids: np.ndarray
    characters: dict[int, int]
    pairs: PairTable
    adds_space: bool
    splits_at_spaces: bool
    start_id: int | None
    end_id: int | None

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "PieceModel":
        """Load a model file, limited to ``MAX_SMALL_FILE_BYTES`` because every task needs a full copy."""
        return cls.parse(filesystem.read_bytes(spark, path))

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialized model, rejecting it if BPE merges alone cannot match the sentencepiece library's ids."""
        sections = _fields(content)
        settings = {
            section: _parse_last_field_values(b"".join(sections[section]))
            for section in (TRAINER, NORMALIZER, DENORMALIZER)
        }
        for requirement, (
            section,
            field,
            default,
            expected,
        ) in REQUIRED_SETTINGS.items():
            if settings[section].get(field, default) != expected:
                raise ValueError(f"The model must have {requirement}.")
        pieces = [_parse_last_field_values(piece) for piece in sections[PIECES]]
        kinds = np.array([piece.get(KIND, NORMAL) for piece in pieces], np.int8)
        surfaces, byte_ids, control_ids, symbols, scores = (
            [],
            np.zeros(256, np.int32),
            {},
            {},
            {},
        )
        for piece_id, (piece, kind) in enumerate(
            zip(pieces, kinds.tolist(), strict=True)
        ):
            if kind == NORMAL:
                text = piece[SPELLING].decode().replace(SPACE_SYMBOL, " ")
                symbols[text], [scores[text]] = piece_id, struct.unpack(
                    "<f", piece.get(SCORE, bytes(4))
                )
                surfaces.append(text.encode())
            elif kind == BYTE:
                byte = int(piece[SPELLING].strip(b"<>"), 16)
                byte_ids[byte] = piece_id
                surfaces.append(bytes([byte]))
            elif kind == CONTROL:
                control_ids[piece[SPELLING]] = piece_id
                surfaces.append(b"")
            elif kind == UNKNOWN:
                surfaces.append(settings[TRAINER].get(UNKNOWN_SURFACE, " ⁇ ".encode()))
            else:
                raise ValueError(
                    "The model must have no user-defined or unused pieces."
                )
        characters = {
            ord(text): piece_id for text, piece_id in symbols.items() if len(text) == 1
        }
        symbols = {
            character: len(pieces) + ord(character)
            for character in set("".join(scores))
        } | symbols
        return cls(
            pa.array(surfaces, pa.binary()),
            kinds,
            byte_ids,
            characters,
            PairTable.of(scores, symbols),
            adds_space=bool(settings[NORMALIZER].get(ADD_DUMMY_PREFIX, 1)),
            splits_at_spaces=not any(" " in text.lstrip(" ") for text in scores),
            start_id=control_ids.get(settings[TRAINER].get(START_PIECE, b"<s>")),
            end_id=control_ids.get(settings[TRAINER].get(END_PIECE, b"</s>")),
        )

    @property
    def n_ids(self) -> int:
        return len(self.kinds)

    @cached_property
    def symbols(self) -> np.ndarray:
        """Lookup array from Unicode code point to symbol."""
        symbols = self.n_ids + np.arange(sys.maxunicode + 1, dtype=np.int32)
        symbols[list(self.characters)] = list(self.characters.values())
        return symbols


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: integers for varints, bytes for other wire types."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), offset)
            )
            if size is None or offset + size > len(message):
                raise ValueError("This is not a whole SentencePiece model file.")
            value = message[offset : offset + size]
            offset = offset + size
        fields[field_number].append(value)
    return fields


def _parse_last_field_values(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("This is not a whole SentencePiece model file.")
