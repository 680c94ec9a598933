"""Fill-in-the-middle (FIM): move each text's middle to the end to train infilling (Bavarian et al., 2022).

All bytes in a segment (prefix, middle or suffix) shift by the same amount. A difference array over the bytes
of a batch records the change in shift at each segment boundary, and its cumulative sum yields each byte's
output position. Scattering to those positions builds the outputs, and gathering from them restores the texts.
"""

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    least,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    when,
)

from tablewright.functions.batches import (
    BatchFunction,
    apply_in_batches,
    lengths_to_offsets,
)
from tablewright.functions.columns import quoted_col
from tablewright.llm.texts import (
    TEXT_BYTES_PER_CALL,
    TEXTS_PER_CALL,
    from_utf8,
    sanitized_text,
    to_utf8,
    unique_column_name,
)

FIM_FORMATS = ("plain", "psm", "spm")
PLAIN_FORMAT = FIM_FORMATS.index("plain")
# Output order of the prefix (0), middle (1) and suffix (2) for each format.
SEGMENT_ORDERS = np.array([[0, 1, 2], [0, 2, 1], [2, 0, 1]])


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to ``percent`` of the texts, using the suffix-first format for ``spm_percent`` of those.

    The ``psm`` format is ``<P>prefix<S>suffix<M>middle``, ``spm`` is ``<S>suffix<P>prefix<M>middle``, and
    ``plain`` is the unchanged text. ``sentinels`` holds the prefix, middle and suffix tokens, in that order.
    """

    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self):
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percent and spm_percent must lie between 0 and 100.")
        pairs = product(self.sentinels, repeat=2)
        overlap = any(
            second.startswith(first[i:])
            for first, second in pairs
            for i in range(1, len(first))
        )
        if overlap or any(
            first in second for first, second in permutations(self.sentinels, 2)
        ):
            raise ValueError(
                "Sentinels that can overlap would make an output ambiguous."
            )

    def transform(
        self,
        df: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        out: str = "output",
    ) -> DataFrame:
        """Add ``form``, ``prefix_chars``, ``middle_chars`` (null if plain) and ``out``, without a shuffle.

        Texts are split at code point boundaries. The split points and format are derived from the SHA-256 of
        ``seed:id``, so results are deterministic across duplicate rows and task retries. Equal split points
        produce an empty middle. A text stays plain if it is empty or contains a sentinel. Null ids and texts
        are treated as empty strings. Existing columns with an output column's name are overwritten, and an
        empty input produces an empty result.
        """
        temp_col = unique_column_name(df, "_choice")
        split_cols = {
            field: col(temp_col)[field]
            for field in ("form", "prefix_chars", "middle_chars")
        }
        output = _apply_text_batches(
            self._rearrange, sanitized_text(text_col), *split_cols.values()
        )
        split_df = df.withColumn(
            temp_col, self._choose(quoted_col(id_col), sanitized_text(text_col))
        )
        return split_df.withColumns(split_cols | {out: output}).drop(temp_col)

    def restore(
        self,
        df: DataFrame,
        output_col: str = "output",
        form_col: str = "form",
        out: str = "restored",
    ) -> DataFrame:
        """Add or replace ``out`` with the original text, reconstructed from only the FIM output and format.

        The result is null if the output is null, the format is unknown, or a sentinel is missing, duplicated
        or misplaced.
        """
        output = make_valid_utf8(quoted_col(output_col))
        return df.withColumn(
            out, _apply_text_batches(self._put_back, output, quoted_col(form_col))
        )

    def _choose(self, key: Column, text: Column) -> Column:
        digest = sha2(concat_ws("", lit(f"{self.seed}:"), key.cast("string")), 256)
        hashes = [
            conv(substring(digest, start, 8), 16, 10).cast("long")
            for start in (1, 9, 17, 25)
        ]
        splits = [value % (length(text).cast("long") + 1) for value in hashes[:2]]
        is_plain = (hashes[2] % 100 >= self.percent) | (text == "")
        for sentinel in self.sentinels:
            is_plain |= text.contains(sentinel)
        fmt = (
            when(is_plain, "plain")
            .when(hashes[3] % 100 < self.spm_percent, "spm")
            .otherwise("psm")
        )
        prefix, middle = (
            when(~is_plain, n) for n in (least(*splits), F.abs(splits[0] - splits[1]))
        )
        return struct(
            fmt.alias("form"),
            prefix.alias("prefix_chars"),
            middle.alias("middle_chars"),
        )

    def _rearrange(
        self,
        texts: pa.Array,
        format_names: pa.Array,
        prefix_chars: pa.Array,
        middle_chars: pa.Array,
    ) -> pa.Array:
        (data, offsets), formats = (
            to_utf8(texts),
            pc.index_in(format_names, pa.array(FIM_FORMATS)).to_numpy(),
        )
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        char_counts = (
            n_chars.fill_null(0).to_numpy() for n_chars in (prefix_chars, middle_chars)
        )
        boundaries = char_offsets[
            np.cumsum([char_offsets.searchsorted(offsets[:-1]), *char_counts], axis=0).T
        ]
        sizes = np.diff(boundaries, append=offsets[1:, None])
        starts, output_offsets = self._lay_out(sizes, formats)
        output = np.empty(output_offsets[-1], np.uint8)
        output[_output_positions(sizes, starts)] = data
        for segment, sentinel in enumerate(self._marks()):
            output[
                starts[formats != PLAIN_FORMAT, segment, None]
                + np.arange(-len(sentinel), 0)
            ] = sentinel
        return from_utf8(output, output_offsets)

    def _lay_out(
        self, sizes: np.ndarray, formats: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each prefix, middle and suffix in the output buffer, and the row offsets."""
        widths = sizes + np.outer(
            formats != PLAIN_FORMAT, [len(sentinel) for sentinel in self._marks()]
        )
        boundaries = lengths_to_offsets(
            np.take_along_axis(widths, SEGMENT_ORDERS[formats], axis=1).ravel()
        )
        ends = np.empty_like(sizes)
        np.put_along_axis(
            ends, SEGMENT_ORDERS[formats], boundaries[1:].reshape(-1, 3), axis=1
        )
        return ends - sizes, boundaries[::3]

    def _put_back(self, outputs: pa.Array, format_names: pa.Array) -> pa.Array:
        (data, offsets), format_indices = to_utf8(outputs), pc.index_in(
            format_names, pa.array(FIM_FORMATS)
        )
        formats = format_indices.fill_null(PLAIN_FORMAT).to_numpy()
        positions = np.column_stack(
            [
                _find_unique_sentinel(sentinel, data, offsets)
                for sentinel in self._marks()
            ]
        )
        # Treat a plain text as a suffix preceded by three zero-length sentinels.
        positions[formats == PLAIN_FORMAT] = offsets[:-1, None][formats == PLAIN_FORMAT]
        starts = positions + np.outer(
            formats != PLAIN_FORMAT, [len(sentinel) for sentinel in self._marks()]
        )
        boundaries = np.column_stack(
            [
                np.take_along_axis(positions, SEGMENT_ORDERS[formats], axis=1),
                offsets[1:],
            ]
        )
        ends = np.empty_like(starts)
        np.put_along_axis(ends, SEGMENT_ORDERS[formats], boundaries[:, 1:], axis=1)
        is_well_formed = (boundaries[:, 0] == offsets[:-1]) & (ends >= starts).all(
            axis=1
        )
        sizes = (ends - starts) * is_well_formed[:, None]
        texts = from_utf8(
            data[_output_positions(sizes, starts)],
            lengths_to_offsets(sizes.sum(axis=1)),
        )
        return pc.if_else(
            pc.and_(format_indices.is_valid(), is_well_formed), texts, None
        )

    def _marks(self) -> list[np.ndarray]:
        return [
            np.frombuffer(sentinel.encode(), np.uint8) for sentinel in self.sentinels
        ]


def _output_positions(sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the output position of every input byte, given each segment's size and output start."""
    boundaries = lengths_to_offsets(sizes.ravel())
    shift_deltas = np.zeros(boundaries[-1] + 1, np.int64)
    np.add.at(
        shift_deltas,
        boundaries[:-1],
        np.diff(starts.ravel() - boundaries[:-1], prepend=0),
    )
    return np.arange(boundaries[-1]) + shift_deltas[:-1].cumsum()


def _find_unique_sentinel(
    sentinel: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the sentinel's position in ``data`` for each text, or -1 if it does not occur exactly once."""
    matches = np.flatnonzero(data == sentinel[0])
    for i in range(1, len(sentinel)):
        matches = matches[data.take(matches + i, mode="clip") == sentinel[i]]
    matches = matches[
        matches + len(sentinel) <= offsets[offsets.searchsorted(matches, "right")]
    ]
    match_offsets = matches.searchsorted(offsets)
    return np.where(
        np.diff(match_offsets) == 1, np.append(matches, -1)[match_offsets[:-1]], -1
    )


def _apply_text_batches(function: BatchFunction, *inputs: Column) -> Column:
    return apply_in_batches(
        lambda: function,
        "string",
        TEXTS_PER_CALL,
        *inputs,
        max_bytes=TEXT_BYTES_PER_CALL,
    )
