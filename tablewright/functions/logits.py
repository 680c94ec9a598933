"""Column expressions that convert logits to probabilities, predictions and losses."""

import sys
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    exp,
    get,
    lit,
    log,
    map_from_arrays,
    transform,
    zip_with,
)

from tablewright.functions.columns import constant
from tablewright.functions.missing import all_in_range


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row. Inlined in a lambda, it would be evaluated once per element."""
    return transform(array(value), body)[0]


def _sum_shifted_exp(logits: Column, max_logit: Column) -> Column:
    return aggregate(logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit))


def all_finite(logits: Column) -> Column:
    """Check that the logits are a non-empty array of finite numbers."""
    return all_in_range(logits, -sys.float_info.max, sys.float_info.max)


def softmax(logits: Column) -> Column:
    """Convert logits to probabilities in the same order, subtracting the max logit to avoid overflow."""
    return _let(
        array_max(logits),
        lambda max_logit: _let(
            _sum_shifted_exp(logits, max_logit),
            lambda sum_exp: transform(
                logits, lambda logit: exp(logit - max_logit) / sum_exp
            ),
        ),
    )


def argmax(scores: Column) -> Column:
    """Return the zero-based index of the highest score, taking the first on a tie."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def cross_entropy(logits: Column, label_index: Column) -> Column:
    """Return the negative log-probability of the class at ``label_index``."""
    return _let(
        array_max(logits),
        lambda max_logit: max_logit
        - get(logits, label_index)
        + log(_sum_shifted_exp(logits, max_logit)),
    )


def top_probability(logits: Column) -> Column:
    """Return the probability of the most likely class without computing the full softmax."""
    return _let(
        array_max(logits), lambda max_logit: 1 / _sum_shifted_exp(logits, max_logit)
    )


def label_name(label_index: Column, labels: Sequence[str]) -> Column:
    """Return the label at a zero-based index, or null if the index is out of range."""
    return get(constant(list(labels), "array<string>"), label_index)


def label_probabilities(logits: Column, labels: Sequence[str]) -> Column:
    """Return a map from each label to its probability."""
    return map_from_arrays(constant(list(labels), "array<string>"), softmax(logits))


def dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
