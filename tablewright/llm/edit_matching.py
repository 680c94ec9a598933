"""Batch-level approximate string matching for benchmark decontamination: splitting, hashing and verification.

An item that allows k errors is split into k + 1 pieces, so any match contains at least one piece exactly. At
each hit, Myers' bit-parallel edit distance (1999) first checks the piece's section (a few adjacent pieces) and
only then the full item. This causes no false negatives: if every section had as many errors as pieces, the
total would exceed k (Navarro and Baeza-Yates, 1999).
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import regex
from numpy.lib.stride_tricks import sliding_window_view

from tablewright.functions.batches import ragged_indices
from tablewright.llm.texts import (
    SPACE,
    code_points_to_string,
    to_folded_code_points,
    from_utf8,
    to_utf8,
)

PIECES_PER_SECTION = 3
# The section check uses as many letters as fit in a 32-bit vector, with each letter hashed to a byte.
SECTION_LETTERS = 32
MAX_SECTION_ERRORS = 2 * PIECES_PER_SECTION - 2
WINDOW_LETTERS = SECTION_LETTERS + 2 * MAX_SECTION_ERRORS
CONTEXT_RADIUS = SECTION_LETTERS + MAX_SECTION_ERRORS
# A piece's lookup key is its seed, the hash of a prefix of up to this many letters.
MAX_SEED_LETTERS = 12
# The odd number nearest to 2^64 divided by the golden ratio.
SEED_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A seed's top bits select a Bloom filter word, and the six bits at each of these shifts select a bit in it.
FILTER_SHIFTS = (22, 28, 34)
POSITIONS_PER_STEP = 1 << 16

PIECE_FIELDS = "item seed seed_letters piece_letters place item_letters budget window section_budget".split()
PIECES_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in PIECE_FIELDS), ("section", pa.binary())]
)
LEAKS_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("item_id", "distance", "start", "end")])
)
# Scripts written without spaces between words.
UNSPACED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}\p{Tibetan}"
)
WITHIN_WORD = regex.compile(rf"(?V1)[\p{{L}}\p{{M}}\p{{N}}--[{UNSPACED_SCRIPTS}]]{{2}}")

BitVector = int | np.ndarray


@dataclass(frozen=True)
class MatchRule:
    """Defines when an item matches a text. Only lowercased letters and digits are compared.

    An item of n letters matches a substring within ``floor(max_error_rate * n)`` insertions, deletions and
    substitutions of it. Items with fewer than ``exact_below`` letters would match by chance, so they must
    match exactly and, in scripts that use spaces, start and end on word boundaries.
    """

    max_error_rate: float = 0.1
    exact_below: int = 20

    def __post_init__(self):
        if not 0 <= self.max_error_rate < 1:
            raise ValueError("max_error_rate must be at least 0 and below 1.")

    def budget(self, n_letters: int) -> int:
        return (
            int(self.max_error_rate * n_letters) if n_letters >= self.exact_below else 0
        )

    def cut_pieces(self, keys: pa.Array, items: pa.Array) -> pa.RecordBatch:
        """Split items into ``PIECES_SCHEMA`` rows. ``place`` is an offset in the item, ``window`` in a hit's context."""
        letters, _, offsets = extract_alphanumerics(items.to_pylist())
        symbols = letters.astype(np.uint8).tobytes()
        rows = []
        seeds = [
            hashes.view(np.int64)
            for hashes in _hash_seeds_by_length(letters, MAX_SEED_LETTERS)
        ]
        for key, (item_start, item_end) in zip(
            keys.to_pylist(), pairwise(offsets.tolist()), strict=True
        ):
            max_errors = self.budget(item_end - item_start)
            for bounds in (
                _split_sections(item_start, item_end, max_errors + 1)
                if item_end > item_start
                else ()
            ):
                for start, end in pairwise(bounds):
                    low = max(
                        bounds[0],
                        min(start - SECTION_LETTERS // 3, bounds[-1] - SECTION_LETTERS),
                    )
                    window_offset = SECTION_LETTERS + low - start
                    seed_length = min(end - start, MAX_SEED_LETTERS)
                    piece = (
                        key,
                        seeds[seed_length - 1][start],
                        seed_length,
                        end - start,
                        start - item_start,
                    )
                    section = (
                        window_offset,
                        len(bounds) - 2,
                        symbols[low : min(low + SECTION_LETTERS, bounds[-1])],
                    )
                    rows.append((*piece, item_end - item_start, max_errors, *section))
        return pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(PIECES_SCHEMA))
        )

    def verify(self, texts: pa.Array, candidates: pa.Array) -> pa.Array:
        """Verify each text's candidates (``item_id``, ``item_text``, ``regions``), returning a ``LEAKS_TYPE`` array."""
        pairs = zip(texts.to_pylist(), candidates.to_pylist(), strict=True)
        return pa.array([list(self._leaks(*pair)) for pair in pairs], LEAKS_TYPE)

    def _leaks(
        self, text: str, candidates: list[dict]
    ) -> Iterator[tuple[int, int, int, int]]:
        codes, source_indices, offsets = extract_alphanumerics(
            [text, *(candidate["item_text"] for candidate in candidates)]
        )
        letters, *items = (
            code_points_to_string(codes[start:end]) for start, end in pairwise(offsets)
        )
        for candidate, item in zip(candidates, items, strict=True):
            for low, high in map(dict.values, candidate["regions"]):
                for distance, start, end in find_closest_substrings(
                    item, letters[low:high], self.budget(len(item))
                ):
                    span = (
                        int(source_indices[low + start]),
                        int(source_indices[low + end - 1]) + 1,
                    )
                    if len(item) >= self.exact_below or not any(
                        _is_within_word(text, pos) for pos in span
                    ):
                        yield candidate["item_id"], distance, *span
                        break


def find_seeds(
    keys: pa.Array,
    texts: pa.Array,
    seed_filter: np.ndarray,
    seed_lengths: Collection[int],
) -> Iterator[pa.RecordBatch]:
    """Yield the document key, seed, letter offset and context of each seed that passes the Bloom filter."""
    letters, _, offsets = extract_alphanumerics(texts.to_pylist())
    contexts = sliding_window_view(
        np.pad(letters.astype(np.uint8), CONTEXT_RADIUS), 2 * CONTEXT_RADIUS
    )
    word_shift = 65 - len(seed_filter).bit_length()
    for chunk_start in range(0, len(letters), POSITIONS_PER_STEP):
        chunk = letters[
            chunk_start : chunk_start + POSITIONS_PER_STEP + max(seed_lengths)
        ]
        matches = []
        for length, hashes in enumerate(
            _hash_seeds_by_length(chunk, max(seed_lengths)), 1
        ):
            if length in seed_lengths:
                words = seed_filter.take(
                    (hashes[:POSITIONS_PER_STEP] >> word_shift).view(np.int64)
                )
                positions = np.flatnonzero(words != 0)
                for shift in FILTER_SHIFTS:
                    positions = positions[
                        words[positions] >> (hashes[positions] >> shift & 63) & 1 == 1
                    ]
                matches.append(
                    (hashes[positions].view(np.int64), chunk_start + positions)
                )
        seeds, positions = map(np.concatenate, zip(*matches, strict=True))
        text_indices = offsets.searchsorted(positions, "right") - 1
        context = from_utf8(
            contexts[positions].ravel(),
            2 * CONTEXT_RADIUS * np.arange(len(positions) + 1),
        )
        hits = [
            keys.take(text_indices),
            seeds,
            positions - offsets[text_indices],
            context.view(pa.binary()),
        ]
        yield pa.record_batch(hits, names=["document", "seed", "letter_no", "context"])


def section_distances(sections: pa.Array, windows: pa.Array) -> pa.Array:
    """Return each section's minimum edit distance to a substring of its window of ``WINDOW_LETTERS`` letters."""
    encoded = sections.dictionary_encode()
    symbols, offsets = to_utf8(encoded.dictionary)
    section_indices, positions = ragged_indices(np.diff(offsets))
    masks = np.zeros(256 * len(encoded.dictionary), np.uint32)
    rows = encoded.indices.to_numpy()
    np.add.at(
        masks, 256 * section_indices + symbols, (1 << positions).astype(np.uint32)
    )
    match_masks = (
        masks.take(256 * rows + letter)
        for letter in to_utf8(windows)[0].reshape(len(rows), -1).T
    )
    distances = myers_distances(
        match_masks,
        np.diff(offsets).astype(np.uint32)[rows],
        (1 << SECTION_LETTERS) - 1,
    )
    return pa.array(reduce(np.minimum, distances), pa.int64())


def myers_distances(
    match_masks: Iterable[BitVector], pattern_length: BitVector, full_mask: int
) -> Iterator[BitVector]:
    """Yield, for each letter of a text, the pattern's minimum edit distance to a substring ending there.

    ``match_masks`` holds each letter's bitmask of matching pattern positions, and ``full_mask`` covers all
    positions. Use Python integers for one pattern of any length, or unsigned arrays for many short patterns.
    """
    v_plus = full_mask
    v_minus = 0
    distance = pattern_length
    top_bit = pattern_length - 1
    for match_mask in match_masks:
        vertical = match_mask | v_minus
        horizontal = (((match_mask & v_plus) + v_plus) ^ v_plus) | match_mask
        h_plus = v_minus | ~(horizontal | v_plus)
        h_minus = v_plus & horizontal
        distance = distance + (h_plus >> top_bit & 1) - (h_minus >> top_bit & 1)
        h_plus, h_minus = h_plus << 1, h_minus << 1
        v_plus = (h_minus | ~(vertical | h_plus)) & full_mask
        v_minus = h_plus & vertical
        yield distance


def edit_distances_by_end(pattern: str, text: str) -> list[int]:
    """Return, for each offset in ``text``, the minimum edit distance of ``pattern`` to a substring ending there."""
    masks = defaultdict(int)
    for position, letter in enumerate(pattern):
        masks[letter] |= 1 << position
    match_masks = map(masks.get, text, repeat(0))
    return [
        len(pattern),
        *myers_distances(match_masks, len(pattern), (1 << len(pattern)) - 1),
    ]


def find_closest_substrings(
    pattern: str, text: str, max_errors: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (distance, start, end) of the best matches within ``max_errors``, taking the shortest for each end."""
    distances = edit_distances_by_end(pattern, text)
    if (min_distance := min(distances)) <= max_errors:
        for end in (
            end for end, distance in enumerate(distances) if distance == min_distance
        ):
            reverse_distances = edit_distances_by_end(
                pattern[::-1], text[:end][::-1][: len(pattern) + min_distance]
            )
            yield min_distance, end - reverse_distances.index(min_distance), end


def extract_alphanumerics(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all letters and digits, their indices in the concatenated texts, and each text's start offset."""
    characters, offsets = to_folded_code_points(texts, "LMN")
    source_indices = np.flatnonzero(characters != SPACE)
    return (
        characters[source_indices],
        source_indices,
        source_indices.searchsorted(offsets),
    )


def _hash_seeds_by_length(letters: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams starting at every position, for each n from 1 to ``max_length``."""
    padded = np.pad(letters.astype(np.uint64), (0, max_length))
    hashes = np.uint64(0)
    for offset in range(max_length):
        hashes = (hashes + padded[offset : offset + len(letters)]) * SEED_MULTIPLIER
        yield hashes


def _split_sections(start: int, end: int, n_pieces: int) -> Iterator[list[int]]:
    """Split a range of letters into sections, and yield the piece boundaries of each."""
    bounds = [start + (end - start) * i // n_pieces for i in range(n_pieces + 1)]
    n_sections = max(1, n_pieces // PIECES_PER_SECTION)
    for low, high in pairwise(
        n_pieces * i // n_sections for i in range(n_sections + 1)
    ):
        yield bounds[low : high + 1]


def _is_within_word(text: str, position: int) -> bool:
    return position > 0 and bool(WITHIN_WORD.match(text, position - 1))
