"""Column expressions for parsing delimited text whose encoding and delimiter vary by row.

Spark's CSV reader requires the same encoding, delimiter and header for all files, and does not report a
record's position or why it is malformed. These expressions parse the raw file bytes in the JVM instead.

Lines end in LF or CRLF. A field that starts with a double quote extends to the closing quote and may contain
delimiters, line breaks and doubled quotes. All other quotes, and all backslashes, are treated as literals.
"""

import codecs
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_max,
    array_position,
    array_remove,
    concat,
    decode,
    element_at,
    is_valid_utf8,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    transform,
    when,
)

from tablewright.functions.columns import as_list, constant
from tablewright.functions.text import DECIMAL_NUMBER, WHITE_SPACE, whole

# Listed in priority order, which breaks ties between delimiters that are equally frequent in a header.
DELIMITERS = {",": "comma", ";": "semicolon", "\t": "tab", "|": "bar"}
ENCODINGS = ("utf-8", "utf-16", "latin-1")
# Field values that are read as null.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")
# The regex a field must match to be parsed as each type kind.
VALUE_PATTERNS = {
    "integer": "[+-]?[0-9]+",
    "float": f"{DECIMAL_NUMBER}|-?inf",
    "boolean": "(?i:true|false)",
}

QUOTED_CONTENT = '(?:[^"]++|"")*+'
OPTIONAL_QUOTED_PREFIX = f'(?:"{QUOTED_CONTENT}"?+)?+'
QUOTED_FIELD = f'(?s)"({QUOTED_CONTENT})"?(.*)'
HEADER_PATTERN = r"\A(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)"

# Regex templates, with %s as the delimiter placeholder. They behave the same in Java and Python.
FIELD = OPTIONAL_QUOTED_PREFIX + r"(?:[^%s\r\n]++|\r(?!\n))*+"
UNQUOTED_LINE = r'[^"\r\n]++(?=\r?\n)'
RECORD = rf"{UNQUOTED_LINE}|(?!\r?\n)(?=[\s\S]){FIELD}(?:%s{FIELD})*+"
UNCLOSED_RECORD = rf'\A(?:{FIELD}%s)*+"{QUOTED_CONTENT}(?![\s\S])'
DELIMITER_AND_FIELD = f"%s({OPTIONAL_QUOTED_PREFIX}[^%s]*+)"

# Match a byte-order mark (BOM) followed by valid UTF-16, one character per byte. Surrogates must be paired.
UTF16_LITTLE_ENDIAN = r"\xFF\xFE(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+"
UTF16_BIG_ENDIAN = r"\xFE\xFF(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+"


@dataclass(frozen=True)
class Dialect:
    """Candidate delimiters and encodings for a file, in priority order.

    If ``decompress`` is set, files in a directory are decompressed based on their extension, such as ``.gz``.
    """

    delimiters: str = "".join(DELIMITERS)
    encodings: Sequence[str] = ENCODINGS
    decompress: bool = True

    def __post_init__(self):
        if not self.delimiters or set(self.delimiters) & set('"\r\n'):
            raise ValueError(
                "Name at least one delimiter, and neither a quote nor a line break."
            )
        if not self.encodings or not set(self.encodings) <= set(ENCODINGS):
            raise ValueError(
                f"encodings must list some of {ENCODINGS}, not {self.encodings!r}."
            )

    @classmethod
    def of(
        cls, sep: str | None = None, encodings: Sequence[str] | None = None
    ) -> "Dialect":
        """Create a dialect, using the defaults for any omitted arguments."""
        return cls(sep or cls.delimiters, as_list(encodings or cls.encodings))

    def allows(self, encoding: Column) -> Column:
        """Check whether the detected encoding is configured and takes priority over the latin-1 fallback."""
        preferred = takewhile(lambda name: name != "latin-1", self.encodings)
        return regexp_replace(encoding, "-[lb]e", "").isin(list(preferred))

    def delimiter_of(self, header: Column) -> Column:
        """Return the most frequent candidate delimiter in the header."""
        counts = array(
            *(regexp_count(header, lit(re.escape(sep))) for sep in self.delimiters)
        )
        position = array_position(counts, array_max(counts)).cast("int")
        return element_at(constant(list(self.delimiters), "array<string>"), position)

    def split_records(self, text: Column, delimiter: Column) -> Column:
        """The records as they stand, without line ends and empty lines. An unclosed quote runs to the end."""
        return regexp_extract_all(text, self._pattern(RECORD, delimiter), 0)

    def has_unclosed_quote(self, record: Column, delimiter: Column) -> Column:
        # Unlike rlike, regexp_instr does not recompile a non-literal pattern for every row.
        return record.contains('"') & (
            regexp_instr(record, self._pattern(UNCLOSED_RECORD, delimiter)) > 0
        )

    def split_fields(self, record: Column, delimiter: Column) -> Column:
        """Split a record into fields and unquote them. Records without quotes use a plain split."""
        field, separator = (
            self._pattern(template, delimiter)
            for template in (DELIMITER_AND_FIELD, "%s")
        )
        unquoted_fields = transform(
            regexp_extract_all(concat(delimiter, record), field), _unquote
        )
        return when(record.contains('"'), unquoted_fields).otherwise(
            split(record, separator)
        )

    def _pattern(self, template: str, delimiter: Column) -> Column:
        patterns = {
            sep: build_delimiter_pattern(template, sep) for sep in self.delimiters
        }
        return element_at(constant(patterns, "map<string, string>"), delimiter)


def build_delimiter_pattern(template: str, delimiter: str) -> str:
    return template.replace("%s", re.escape(delimiter))


def detect_encoding(payload: Column) -> Column:
    """Return utf-8 if the payload is valid UTF-8, utf-16 if it is valid UTF-16 with a BOM, else latin-1."""
    utf16_pattern = "(?s)" + whole(f"{UTF16_LITTLE_ENDIAN}|{UTF16_BIG_ENDIAN}")
    return (
        when(is_valid_utf8(payload.cast("string")), "utf-8")
        .when(decode(payload, "ISO-8859-1").rlike(utf16_pattern), "utf-16")
        .otherwise("latin-1")
    )


def decode_text(payload: Column, encoding: Column) -> Column:
    """Decode the payload to a string, stripping the BOM."""
    content_start = when(substring(payload, 1, 3) == lit(codecs.BOM_UTF8), 4).otherwise(
        1
    )
    return (
        when(encoding == "utf-8", substr(payload, content_start).cast("string"))
        .when(encoding == "utf-16", decode(payload, "UTF-16"))
        .otherwise(decode(payload, "ISO-8859-1"))
    )


def extract_header(text: Column) -> Column:
    """Return the first non-empty line, or null if there is none."""
    return nullif(regexp_extract(text, HEADER_PATTERN, 1), lit(""))


def strip_header(text: Column) -> Column:
    return substr(text, length(regexp_extract(text, HEADER_PATTERN, 0)) + 1)


def standard_name(name: Column) -> Column:
    """Normalize a column name: trim it, lowercase it and replace each whitespace run with an underscore."""
    return lower(array_join(array_remove(split(name, WHITE_SPACE), ""), "_"))


def present_value(field: Column) -> Column:
    """Return the field, or null if it is one of the ``MISSING_MARKERS``."""
    return when(
        ~array_contains(constant(MISSING_MARKERS, "array<string>"), field), field
    )


def matches_kind(field: Column, kind: str) -> Column:
    return field.rlike(whole(VALUE_PATTERNS[kind]))


def cast_field(field: Column, kind: str, data_type: str) -> Column:
    """Cast the field to ``data_type`` without trimming it, returning null for invalid values."""
    return (
        when(matches_kind(field, kind), field) if kind in VALUE_PATTERNS else field
    ).try_cast(data_type)


def _unquote(field: Column) -> Column:
    content = replace(regexp_extract(field, QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(content, suffix)).otherwise(field)
