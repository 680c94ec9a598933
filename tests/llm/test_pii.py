import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import queries
from tablewright.llm.deobfuscation import TRANSDUCERS
from tablewright.llm.pii import PII_KINDS, find_pii, redact_pii, find_pii_spans
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_checking_colliding_columns,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, read_table_rows, values

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# All addresses and numbers in this file are synthetic test data.
OBFUSCATED_PII = [
    ("email", "jo [at] example [dot] com"),
    ("email", "jo(AT)mail.example(.)org"),
    ("email", "jo dot doe at example dot co dot uk"),
    ("email", "jo.doe7 at mail.example.com"),
    ("email", "jo＠example．com"),
    ("email", "j\u200bо@ехample.com"),
    ("email", "jo&#64;example.com"),
    ("email", "j&#111;&#x40;example&period;com"),
    ("email", "jo  [at]  example  [dot]  com"),
    ("email", "jo (at) example . com"),
    ("email", "jo@ example.com"),
    ("email", "j\u0337o@example.com"),
    ("ip", "192[.]0[.]2[.]1"),
    ("ip", "192 point 0 point 2 point 1"),
    ("ip", "one nine two dot zero dot two dot 17"),
    ("ip", "१९२.०.२.१"),
    ("card", "four one one one 1111 1111 one-one-one-ONE"),
    ("card", "４１１１–１１１１–１１１１–１１１１"),
    ("card", "4111—1111—1111—1111"),
    ("phone", "+1 triple five oh one oh oh one double nine"),
    ("phone", "plus one five five five zero one zero zero one nine nine"),
    ("phone", "+1 555 dash 010 dash 0199"),
]
FRAGMENTS = [*"@.+- (a_0125é４\u200b", "255", "256", "4111111111111111", "1.1"]
FRAGMENTS += [
    " at ",
    " dot ",
    "one",
    "[at]",
    "plus",
    " oh",
    "double ",
    " point ",
    "&#64;",
    "&#1;",
    "com",
]
TEXT_BATCH_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=20,
)


def is_valid_match(kind: str, matched_text: str) -> bool:
    digits = [int(character) for character in matched_text if character.isdigit()][::-1]
    luhn_sum = sum(
        digit if position % 2 == 0 else digit * 2 - 9 * (digit > 4)
        for position, digit in enumerate(digits)
    )
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


def test_query_finds_plain_pii_without_false_positives(spark, data_dir):
    def build_expected_row(row: dict) -> tuple:
        spans = plain_spans(row["text"] or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in PII_KINDS)
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    result = queries.report_personal_data(spark, data_dir)
    assert_rows_equal(
        result, map(build_expected_row, read_table_rows(data_dir, "documents"))
    )


@settings(max_examples=150, deadline=None)
@given(TEXT_BATCH_STRATEGY)
def test_plain_spans_match_reference_and_triggers_do_not_change_results(texts):
    spans_per_text = find_pii_spans(pa.array(texts))
    unobfuscated_spans = [
        [span[:3] for span in spans if not span.disguised] for spans in spans_per_text
    ]
    assert unobfuscated_spans == list(map(plain_spans, texts))
    assert spans_per_text == find_pii_spans(
        pa.array(texts), [transducer._replace(trigger="") for transducer in TRANSDUCERS]
    )


@pytest.mark.parametrize(("kind", "disguise"), OBFUSCATED_PII)
def test_obfuscated_pii_spans_map_to_original_offsets(kind, disguise):
    text = f"🙂 ﬁne\u200b, two ½ things: {disguise}; and again: {disguise}"
    [spans] = find_pii_spans(pa.array([text]))
    obfuscated_matches = [
        (span.kind, text[span.start : span.end]) for span in spans if span.disguised
    ]
    assert obfuscated_matches == [(kind, disguise)] * 2


def test_ordinary_prose_has_no_false_positives():
    texts = [
        "Look at example.com",
        "Meet at noon. One or two, three at most.",
        "5 @ 3.20",
        "Привет, мир.",
    ]
    texts += [
        "Follow @example.com",
        "Look at this . Net gains",
        "Won 2 oh 1, by 3 point 5",
        "&#xD800;",
    ]
    assert find_pii_spans(pa.array(texts)) == [[]] * len(texts)


def test_word_with_digits_before_bare_at_is_email_only_after_contact_cue():
    prefixes = [
        "See section2",
        "Get v1.2",
        "Send help. Read page3",
        "E-mail: jo77",
        "Please write to jo_77",
    ]
    texts = [f"{prefix} at example.com" for prefix in prefixes]
    texts_with_spans = zip(texts, find_pii_spans(pa.array(texts)), strict=True)
    addresses = [
        text[span.start : span.end]
        for text, spans in texts_with_spans
        for span in spans
    ]
    assert addresses == ["jo77 at example.com", "jo_77 at example.com"]


def test_handles_edge_case_long_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "9" * 300_000,
        "a" * 300_000 + "@",
        "1." * 3 + "7" * 5_000,
        *["jo@example.com"] * 2,
    ]
    rows = collect_checking_colliding_columns(
        find_pii(with_colliding_columns(documents(spark, texts)))
    )
    email_spans = [{"kind": "email", "start": 0, "end": 14, "disguised": False}]
    assert [row["spans"] for row in rows] == [[]] * (len(texts) - 2) + [email_spans] * 2
    assert_rows_equal(find_pii(documents(spark, [])), [])


def test_redaction_masks_overlapping_spans_once(spark):
    texts = ["Mail jo dot doe@example.com or 192[.]0[.]2[.]1.", None, "Nothing"]
    redacted_df = redact_pii(documents(spark, texts))
    assert values(redacted_df, "text", "doc_id") == [
        "Mail <EMAIL> or <IP>.",
        "",
        "Nothing",
    ]
