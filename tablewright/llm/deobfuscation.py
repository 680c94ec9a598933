"""Deobfuscate addresses and numbers, tracking each character's offset in the source text."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable
from typing import NamedTuple

# Maps Cyrillic, Greek and punctuation homoglyphs to their ASCII equivalents.
HOMOGLYPH_TABLE = str.maketrans(
    "аеіјкорсѕухАВЕІЈКМНОРСЅТХ" "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "‐‒–−。",
    "aeijkopcsyxABEIJKMHOPCSTX" "aikvopuABEZHIKMNOPTYX" "----.",
)
DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
DIGIT_WORD = f"(?:{'|'.join(DIGIT_WORDS)})"
LETTER = r"[a-z\xc0-\xff]"
REPEAT_WORDS = {"double": 2, "triple": 3}
OPEN = r" {0,3}[\[({<] {0,3}"
CLOSE = r" {0,3}[\])}>] {0,3}"
CHARACTER_REFERENCE = r"&#?[A-Za-z0-9]{2,10};"
# Skip accented Latin letters: they are never treated as obfuscation and are too common to check individually.
NON_LATIN1_CHARACTER = r"[^\x00-\x7f\xc0-\xff]"
IGNORE_CASE = re.IGNORECASE | re.ASCII
MAX_LOCAL_PART_CHARS = 64
CONTACT_PHRASE = r"\b(?:e?mail|contact|write|reach|send|message|address)\b[^.!?\n]*"
LOCAL_PART_PATTERN = re.compile(
    rf"(?:[a-z][0-9]*[._][a-z][a-z0-9]*|{CONTACT_PHRASE}[a-z][._]?[0-9]+)\Z",
    IGNORE_CASE,
)


class Edit(NamedTuple):
    """A span of a transducer's output, and the input span that it replaces."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Rewrites the matches of ``pattern``.

    ``trigger`` is an RE2 prefilter that must match wherever ``pattern`` does. Arrow evaluates it on a whole
    batch at once, so texts without obfuscation add almost no cost.
    """

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]
    trigger: str

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        edits: list[Edit] = []

        def rewrite_and_record(match: re.Match) -> str:
            if (rewritten := self.rewrite(match)) != match[0]:
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(rewritten), *match.span()))
            return rewritten

        return self.pattern.sub(rewrite_and_record, text), edits


def map_to_source_span(
    start: int, end: int, edit_history: Iterable[list[Edit]]
) -> tuple[int, int]:
    """Map a span back to the source text, given each transducer's edits in reverse order of application."""
    for edits in edit_history:
        start = _map_position_to_source(start, edits)[0]
        end = _map_position_to_source(end - 1, edits)[1]
    return start, end


def _map_position_to_source(position: int, edits: list[Edit]) -> tuple[int, int]:
    """Return the input span that produced the output character at ``position``."""
    if n_before := bisect_right(edits, position, key=lambda edit: edit.start):
        edit = edits[n_before - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


def _normalize_character(match: re.Match) -> str:
    """Strip combining marks and invisible characters; convert Unicode digits, styled forms and homoglyphs to ASCII."""
    character = match[0]
    if unicodedata.category(character) in ("Cf", "Me", "Mn"):
        return ""
    if character.isdecimal():
        return str(int(character))
    normalized = unicodedata.normalize("NFKC", character).translate(HOMOGLYPH_TABLE)
    return normalized if normalized.isascii() else character


def _make_symbol_transducer(
    symbol: str, spellings: str, before: str = "", after: str = ""
) -> Transducer:
    """Build a transducer that replaces ``spellings`` with ``symbol`` between the character ``before`` and ``after``."""
    pattern = re.compile(f"(?<={before})(?:{spellings})(?={after})", IGNORE_CASE)
    return Transducer(
        pattern, lambda _: symbol, f"(?i){before}(?:{spellings})(?:{after})"
    )


HTML_ENTITIES = Transducer(
    re.compile(CHARACTER_REFERENCE), lambda match: html.unescape(match[0]), "&"
)
HOMOGLYPHS = Transducer(
    re.compile(NON_LATIN1_CHARACTER), _normalize_character, NON_LATIN1_CHARACTER
)
SPELLED_DIGITS = Transducer(
    re.compile(
        rf"(?<!{LETTER})({DIGIT_WORD})(?!{LETTER})(?:(?:, |[ -])(?={DIGIT_WORD}\b))?",
        IGNORE_CASE,
    ),
    lambda match: str(DIGIT_WORDS.index(match[1].lower())),
    rf"(?i)(?:^|[^a-z]){DIGIT_WORD}(?:[^a-z]|$)",
)
REPEATED_DIGITS = Transducer(
    re.compile(rf"\b({'|'.join(REPEAT_WORDS)}) ([0-9])", IGNORE_CASE),
    lambda match: match[2] * REPEAT_WORDS[match[1].lower()],
    f"(?i)(?:{'|'.join(REPEAT_WORDS)}) [0-9]",
)
SPOKEN_ZEROS = Transducer(
    re.compile("(?<=[0-9])(?: oh)+ (?=[0-9])", IGNORE_CASE),
    lambda match: "0" * len(match[0].split()),
    "(?i)[0-9] oh ",
)
OBFUSCATED_DOT = rf"{OPEN}(?:dot|\.){CLOSE}| dot |_dot_"
OBFUSCATED_AT = rf"{OPEN}(?:at|@){CLOSE}| ?@ |_at_|%40"
# A bare "at" is an ordinary word, so it is rewritten only before an obfuscated dot, after a word containing a dot
# or underscore, or after a name that ends in digits and follows a contact phrase. "Look at example.com" and
# "section2 at example.com" are left unchanged.
AT_BEFORE_OBFUSCATED_DOT = _make_symbol_transducer(
    "@", " at ", "[a-z0-9]", rf"[a-z0-9.-]*[a-z0-9](?:{OBFUSCATED_DOT})[a-z0-9]"
)
AT_AFTER_LOCAL_PART = Transducer(
    re.compile(r" at (?=[a-z0-9-]+\.[a-z])", IGNORE_CASE),
    lambda match: "@" if _follows_local_part(match) else match[0],
    r"(?i) at [a-z0-9-]+\.[a-z]",
)
TRANSDUCERS = (
    HTML_ENTITIES,
    HOMOGLYPHS,
    SPELLED_DIGITS,
    REPEATED_DIGITS,
    SPOKEN_ZEROS,
    _make_symbol_transducer("+", r"\bplus ?", after="[0-9]"),
    _make_symbol_transducer("-", " (?:dash|hyphen) |—", "[0-9]", "[0-9]"),
    _make_symbol_transducer(".", " point ", "[0-9]", "[0-9]"),
    _make_symbol_transducer("@", OBFUSCATED_AT, "[a-z0-9]", "[a-z0-9]"),
    AT_BEFORE_OBFUSCATED_DOT,
    _make_symbol_transducer(".", OBFUSCATED_DOT, "[a-z0-9]", "[a-z0-9]"),
    AT_AFTER_LOCAL_PART,
    _make_symbol_transducer(".", r" \. ", "[a-z0-9]", r"(?:com|edu|gov|net|org)\b"),
)


def _follows_local_part(match: re.Match) -> bool:
    preceding_text = match.string[
        max(0, match.start() - MAX_LOCAL_PART_CHARS) : match.start()
    ]
    return bool(LOCAL_PART_PATTERN.search(preceding_text))
