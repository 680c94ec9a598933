"""Column expressions for adding special tokens, truncating and padding token ids, and joining WordPieces."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    concat,
    least,
    lit,
    replace,
    size,
    when,
)

PAD, UNK, CLS, SEP, MASK = SPECIAL_TOKENS = (
    "[PAD]",
    "[UNK]",
    "[CLS]",
    "[SEP]",
    "[MASK]",
)
CONTINUATION_PREFIX = "##"


def add_special_tokens(
    ids: Column, cls_id: int, sep_id: int, max_length: int | None = None
) -> Column:
    """Build ``[CLS] ids [SEP]``, right-truncating the ids so that the result fits in ``max_length``."""
    if max_length is not None:
        ids = F.slice(ids, 1, max_content_length(max_length))
    return concat(array(lit(cls_id)), ids, array(lit(sep_id)))


def max_content_length(max_length: int) -> int:
    """Return the number of ids that fit between ``[CLS]`` and ``[SEP]``."""
    if max_length < 2:
        raise ValueError("max_length must leave room for two special tokens.")
    return max_length - 2


def truncate_pair(first: Column, second: Column, budget: int) -> tuple[Column, Column]:
    """Right-truncate a sequence pair to at most ``budget`` tokens in total.

    The shorter sequence keeps at most half of the budget, rounded down, and the longer one gets the rest.
    On a tie, the second sequence is treated as the longer one.
    """
    first_len = size(first)
    second_len = size(second)
    shorter_budget = least(first_len, second_len, lit(budget // 2))
    first_budget = when(first_len <= second_len, shorter_budget).otherwise(
        budget - shorter_budget
    )
    return F.slice(first, 1, first_budget), F.slice(second, 1, budget - first_budget)


def padded(values: Column, length: Column, pad_value: int) -> Column:
    """Right-pad an array to ``length``. Longer arrays are left unchanged."""
    return concat(values, array_repeat(lit(pad_value), length - size(values)))


def join_wordpieces(tokens: Column) -> Column:
    """Join tokens with spaces, merging each ``##`` continuation piece into the preceding token."""
    return replace(array_join(tokens, " "), lit(f" {CONTINUATION_PREFIX}"))
