"""Column expressions for parsing numbers and splitting text. Digits are ASCII; lengths are in code points."""

import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    split,
    substr,
    substring,
    translate,
    trim,
    when,
)

DECIMAL_NUMBER = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
NON_NUMERIC_CHAR = r"[^0-9.-]"
WHITE_SPACE = r"\p{IsWhite_Space}"


def whole(pattern: str) -> str:
    """Anchor a regex at both ends. Avoids ``$``, which also matches before a trailing line break."""
    return rf"\A(?:{pattern})\z"


def parse_number(text: Column) -> Column:
    """Parse the entire string as a double, or return null. A plain cast would accept ``1d`` and ``inf``."""
    return regexp_substr(text, lit(whole(DECIMAL_NUMBER))).cast("double")


def parse_numeric(text: Column, strip: str = NON_NUMERIC_CHAR) -> Column:
    """Remove every match of ``strip`` and parse the rest: ``$1,200.50`` is 1200.5 and ``10-20`` is null."""
    return parse_number(regexp_replace(text, strip, ""))


def strip_currency_formatting(text: Column) -> Column:
    """Remove dollar signs and commas, then trim leading and trailing spaces."""
    return trim(translate(text, "$,", ""))


def extract_first_number(text: Column) -> Column:
    """Extract the first run of digits as a double. Signs and fractions are ignored, so ``-3.5kg`` is 3."""
    return regexp_substr(text, lit("[0-9]+")).cast("double")


def strip_prefix(text: Column, prefix: str, mode: str = "chars") -> Column:
    """Strip any leading characters found in ``prefix`` (``chars``), or the exact prefix once (``literal``).

    For example, stripping ``https://`` from ``https://shop.example`` gives ``op.example`` in ``chars`` mode
    and ``shop.example`` in ``literal`` mode.
    """
    if mode == "chars":
        return ltrim(text, lit(prefix))
    if mode == "literal":
        return when(
            text.startswith(prefix), substr(text, lit(len(prefix) + 1))
        ).otherwise(text)
    raise ValueError(f"mode must be 'chars' or 'literal', not {mode!r}.")


def split_by_delimiter(text: Column, delimiter: str) -> Column:
    """Split text, keeping empty parts. A single-character delimiter is literal; a longer one is a regex."""
    return split(text, re.escape(delimiter) if len(delimiter) == 1 else delimiter, -1)


def split_fixed_width(text: Column, positions: Sequence[int]) -> list[Column]:
    """Split text at the given ascending positions. Parts beyond the end of the text are empty."""
    starts = [0, *positions]
    if starts != sorted(starts):
        raise ValueError(f"Cut positions must ascend from 0, not {list(positions)}.")
    leading_parts = [
        substring(text, start + 1, end - start) for start, end in pairwise(starts)
    ]
    return [*leading_parts, substr(text, lit(starts[-1] + 1))]


def words(text: Column) -> Column:
    """Split text into words on Unicode whitespace."""
    return regexp_extract_all(text, lit(f"[^{WHITE_SPACE}]+"), 0)


def characters(text: Column) -> Column:
    """Split text into code points, including whitespace."""
    return array_remove(split(text, ""), "")
