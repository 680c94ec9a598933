"""Detect and redact email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

Detection runs twice: on the original text, and again after a chain of transducers has reversed common
obfuscations. Spans from the second pass are mapped back to offsets in the original text.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablewright.llm.deobfuscation import TRANSDUCERS, Transducer, map_to_source_span
from tablewright.llm.texts import map_texts

PII_KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "disguised": pa.bool_(),
}
LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The IP, card and phone patterns are only applied within runs of characters that they could match.
NUMERIC_RUN_PATTERN = re.compile(r"[+0-9][ ()+.0-9-]*")
IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CARD_DIGITS = range(13, 20)
PHONE_DIGITS = range(9, 16)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


def find_pii(
    df: DataFrame,
    text_col: str = "text",
    out: str = "spans",
    transducers: Sequence[Transducer] = TRANSDUCERS,
) -> DataFrame:
    """Add a column of the PII spans in each full text, sorted by kind (``PII_KINDS`` order), then position.

    A span has ``kind``, ``start``, ``end`` (exclusive, in code points of the input text) and ``disguised``,
    which is true if it was only found after deobfuscation. Plain spans of the same kind never overlap, but an
    obfuscated span may overlap a plain one. Null or empty text has no spans. Each row, including duplicates,
    is processed independently in time linear in its length, with no shuffle. An existing ``out`` column is
    overwritten, and empty input produces empty output.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            find_pii_spans(texts, transducers), pa.list_(pa.struct(SPAN_FIELDS))
        )

    return df.withColumn(out, map_texts(lambda: detect_batch, SPANS_TYPE, text_col))


def redact_pii(
    df: DataFrame,
    text_col: str = "text",
    transducers: Sequence[Transducer] = TRANSDUCERS,
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``<EMAIL>``. Overlapping spans share the first placeholder.

    Null text becomes an empty string.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), find_pii_spans(texts, transducers)),
            pa.string(),
        )

    return df.withColumn(text_col, map_texts(lambda: redact_batch, "string", text_col))


def find_pii_spans(
    texts: pa.Array, transducers: Sequence[Transducer] = TRANSDUCERS
) -> list[list[Span]]:
    matches_by_row = [{} for _ in range(len(texts))]
    for row in _matching_indices(texts, "[0-9@]"):
        matches_by_row[row] = dict.fromkeys(iter_pii_matches(texts[row].as_py()), False)
    edit_histories = defaultdict(list)
    for transducer in transducers:
        if rows := _matching_indices(texts, transducer.trigger):
            rewritten, edits = zip(
                *(transducer.apply(texts[row].as_py()) for row in rows), strict=True
            )
            is_rewritten = np.isin(np.arange(len(texts)), rows)
            texts = pc.replace_with_mask(
                texts, is_rewritten, pa.array(rewritten, texts.type)
            )
            for row, row_edits in zip(rows, edits, strict=True):
                edit_histories[row].append(row_edits)
    for row, history in edit_histories.items():
        normalized = texts[row].as_py()
        for kind, start, end in iter_pii_matches(normalized):
            # Require an alphabetic top-level domain in obfuscated emails, so prices like "5 @ 3.20" do not match.
            if kind != "email" or normalized[start:end].rpartition(".")[2].isalpha():
                matches_by_row[row].setdefault(
                    (kind, *map_to_source_span(start, end, reversed(history))), True
                )
    spans_by_row = (
        [Span(*match, is_obfuscated) for match, is_obfuscated in matches.items()]
        for matches in matches_by_row
    )
    return [
        sorted(spans, key=lambda span: (PII_KINDS.index(span.kind), span))
        for spans in spans_by_row
    ]


def iter_pii_matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for the leftmost matches of each kind that pass validation, in linear time."""
    prev_end = 0
    for domain in DOMAIN_PATTERN.finditer(text):
        at_index = domain.start()
        min_start = max(prev_end, text.rfind("@", prev_end, at_index) + 1)
        if (
            start := min_start
            + len(text[min_start:at_index].rstrip(LOCAL_PART_CHARACTERS))
        ) < at_index:
            yield "email", start, (prev_end := domain.end())
    detectors = (
        ("ip", IP_PATTERN, _is_ip),
        ("card", CARD_PATTERN, _is_card),
        ("phone", PHONE_PATTERN, _is_phone),
    )
    for numeric_run in NUMERIC_RUN_PATTERN.finditer(text):
        for kind, pattern, is_valid in detectors:
            matches = pattern.finditer(text, *numeric_run.span())
            yield from (
                (kind, *match.span()) for match in matches if is_valid(match[0])
            )


def _is_ip(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    """Return whether the candidate has a valid number of digits and passes the Luhn check."""
    digits = [
        int(character) for character in reversed(candidate) if character.isdigit()
    ]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return len(digits) in CARD_DIGITS and checksum % 10 == 0


def _is_phone(candidate: str) -> bool:
    return sum(map(str.isdigit, candidate)) in PHONE_DIGITS


def _matching_indices(texts: pa.Array, pattern: str) -> list[int]:
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
