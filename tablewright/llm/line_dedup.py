"""Deleting runs of lines that an earlier place in the corpus already holds, with built-in functions only.

Lines are hashed and winnowed: in every window of lines that is long enough to count as a run, the least
hash is a fingerprint (Schleimer, Wilkerson and Aiken, 2003). Equal runs select the same lines, so no repeat
is missed. A fingerprint carries the neighbouring lines of the windows that chose it. Each occurrence is
joined to the fingerprint's first occurrence only, and the match is extended both ways through these
neighbours. The windows of successive fingerprints overlap, so their matches add up to the whole run.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_max,
    array_min,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline,
    isnull,
    least,
    left,
    lit,
    regexp_count,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tablewright.functions.columns import quoted_col
from tablewright.llm.grouping import with_group_aggregates
from tablewright.llm.texts import document_key, unique_column_name
from tablewright.operators.lookups import bloom_filter_by_keys
from tablewright.runtime import materialize

WHITE_SPACE = " \t\n\v\f\r"
SIDES = ("before", "after")


@dataclass(frozen=True)
class RunThreshold:
    """A run counts if it has ``min_lines`` lines or, with fewer lines, ``min_chars`` characters."""

    min_lines: int = 3
    min_chars: int = 200

    def __post_init__(self):
        if self.min_lines < 1:
            raise ValueError("min_lines must be positive.")

    def is_met_by(self, lines: Column) -> Column:
        n_chars = aggregate(
            lines, lit(0).cast("long"), lambda total, line: total + line["n_chars"]
        )
        return (size(lines) >= self.min_lines) | (n_chars >= self.min_chars)


def drop_repeated_runs(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: RunThreshold = RunThreshold(),
    count_col: str = "n_removed_lines",
    spared: DataFrame | Callable[[DataFrame], DataFrame] | None = None,
    min_own_share: float = 0.0,
) -> DataFrame:
    """Delete from each text the lines of every run that also starts earlier, and count them in ``count_col``.

    Earlier means in a document of lower id, or higher up in the same one. Lines are compared by a 64-bit
    hash, without the white space around them. Blank lines neither count nor break a run, and go only if
    they lie inside a deleted one. Every row is returned: a text that loses all its lines becomes empty,
    and a null text stays null. Null ids come first, different texts under one id are ordered by their
    hash, and rows that agree in id and text are one document, so they get the same result. A column named
    ``count_col`` is replaced, and no rows give no rows.

    ``spared`` lists spans of code points, as ``id_col``, ``start`` and ``end``, whose lines are never
    deleted. It may be a function that finds them in some rows; most rows that repeat no line are kept from
    it. With ``min_own_share``, a row is dropped after all if less than that share of its characters lies
    outside repeated runs, be they spared or not.
    """
    key, removed, spans = (
        unique_column_name(df, stem) for stem in ("_document", "_removed", "_spans")
    )
    repeats = repeated_lines(df, id_col, text_col, length).toDF(key, removed)
    text = quoted_col(text_col)
    doomed = col(removed)
    if callable(spared):
        repeats = materialize(repeats)
        spared = spared(
            bloom_filter_by_keys(
                df, repeats.select(col(key)["id"].alias(id_col)), id_col
            )
        )
    if spared is not None:
        listed = spared.groupBy(quoted_col(id_col).alias("id")).agg(
            collect_set(struct("start", "end"))
        )
        repeats = repeats.join(
            listed.toDF("id", spans), col(key)["id"].eqNullSafe(col("id")), "left"
        )
        repeats = repeats.drop("id")
        doomed = array_except(removed, _covered_line_numbers(text, col(spans)))
    # Lists of line numbers compress so well that their stored size is no ground for a broadcast.
    repeats = materialize(repeats).hint("merge")
    # The lambda binds the split text, which Catalyst might otherwise compute again for every line.
    shortened = transform(
        array(split(text, "\n")), lambda lines: _remove_lines(lines, col(removed))
    )[0]
    marked = df.withColumn(key, document_key(id_col, text_col)).join(
        repeats, key, "left"
    )
    if min_own_share:
        marked = marked.filter(
            isnull(removed) | (F.length(shortened) >= min_own_share * F.length(text))
        )
    return (
        marked.withColumn(removed, doomed)
        .withColumn(text_col, when(col(removed).isNull(), text).otherwise(shortened))
        .withColumn(count_col, coalesce(array_size(removed), lit(0)))
        .drop(key, removed, spans)
    )


def repeated_lines(
    df: DataFrame, id_col: str, text_col: str, length: RunThreshold
) -> DataFrame:
    """``document`` and the ``line_numbers`` to delete from it, counted from 0, where there are any."""
    fingerprints = materialize(winnow(df, id_col, text_col, length))
    context = struct("position", *(col(f"{side}.hash").alias(side) for side in SIDES))
    matches = (
        with_group_aggregates(
            fingerprints, "hash", ["position"], {"first": F.min(context)}, min_rows=2
        )
        .filter("position != first.position")
        .withColumns(
            {f"equal_{side}": _match_extension_length(side, length) for side in SIDES}
        )
        .drop("first")
    )
    matches = materialize(matches)
    extended = matches.select(
        "position", _line_window(col("equal_before"), col("equal_after")).alias("run")
    )
    runs = extended.filter(length.is_met_by(col("run"))).unionByName(
        _find_remaining_duplicates(matches, length)
    )
    covered = sequence(array_min("run.line_no"), array_max("run.line_no"))
    return (
        runs.select("position.document", explode(covered).alias("line_no"))
        .groupBy("document")
        .agg(collect_set("line_no").alias("line_numbers"))
    )


def winnow(
    df: DataFrame, id_col: str, text_col: str, length: RunThreshold
) -> DataFrame:
    """The lines whose hash is the rightmost minimum of some window, each with its ``position``.

    ``before`` and ``after`` hold, nearest first, the neighbours among which the line stays that minimum.
    """
    reach = length.min_lines - 1

    def describe(line: Column, number: Column) -> Column:
        content = xxhash64(line).alias("hash"), F.length(line).alias("n_chars")
        return struct(number.alias("line_no"), *content)

    def neighbourhood(line: Column, index: Column) -> Column:
        n_before = least(index, lit(reach))
        before = reverse(F.slice("lines", index - n_before + 1, n_before))
        after = F.slice("lines", index + 2, lit(reach))
        return struct(line.alias("line"), before.alias("before"), after.alias("after"))

    trimmed = transform(
        split(quoted_col(text_col), "\n"), lambda line: btrim(line, lit(WHITE_SPACE))
    )
    lines = F.filter(transform(trimmed, describe), lambda line: line["n_chars"] > 0)
    own = col("line.hash")
    n_before = _count_while(lambda step: get("before", step)["hash"] >= own, reach)
    n_after = _count_while(lambda step: get("after", step)["hash"] > own, reach)
    return (
        df.select(
            document_key(id_col, text_col).alias("document"), lines.alias("lines")
        )
        .select("document", inline(transform("lines", neighbourhood)))
        .filter(length.is_met_by(_line_window(n_before, n_after)))
        .select(
            own.alias("hash"),
            struct("document", "line.line_no").alias("position"),
            "line",
            F.slice("before", lit(1), n_before).alias("before"),
            F.slice("after", lit(1), n_after).alias("after"),
        )
    )


def _match_extension_length(side: str, length: RunThreshold) -> Column:
    """For how many lines on one side an occurrence goes on like the first."""
    ours = col(f"{side}.hash")
    firsts = col(f"first.{side}")
    return _count_while(
        lambda step: get(ours, step) == get(firsts, step), length.min_lines - 1
    )


def _find_remaining_duplicates(matches: DataFrame, length: RunThreshold) -> DataFrame:
    """The repeats that the first occurrence cannot show, because a common line has other neighbours there.

    Each window that reaches beyond the extended match is grouped by its whole content instead.
    """
    widest = least(size("after"), length.min_lines - 1 - col("n_before"))
    windows = (
        matches.withColumn("n_before", explode(sequence(lit(0), size("before"))))
        .withColumn("n_after", explode(sequence(lit(0), widest)))
        .filter("n_before > equal_before OR n_after > equal_after")
        .select("position", _line_window(col("n_before"), col("n_after")).alias("run"))
        .filter(length.is_met_by(col("run")))
        .withColumn("content", xxhash64("run.hash"))
    )
    repeats = with_group_aggregates(
        windows, "content", ["position"], {"first": F.min("position")}, min_rows=2
    )
    return repeats.filter("position != first").select("position", "run")


def _line_window(n_before: Column, n_after: Column) -> Column:
    """A fingerprint's line with that many of its neighbours, in the order of the text."""
    before = F.slice("before", lit(1), n_before)
    after = F.slice("after", lit(1), n_after)
    return concat(reverse(before), array("line"), after)


def _count_while(holds: Callable[[int], Column], limit: int) -> Column:
    """For how many steps in a row, from 0 up to ``limit``, a condition is true."""
    failures = (when(~coalesce(holds(step), lit(False)), step) for step in range(limit))
    return coalesce(*failures, lit(limit))


def _covered_line_numbers(text: Column, spans: Column) -> Column:
    def line_at(place: Column) -> Column:
        return regexp_count(left(text, place), lit("\n"))

    by_span = transform(
        spans, lambda span: sequence(line_at(span["start"]), line_at(span["end"] - 1))
    )
    return coalesce(flatten(by_span), array())


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    kept = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
    text = array_join(transform(kept, lambda number: get(lines, number)), "\n")
    return when(btrim(text, lit(WHITE_SPACE)) == "", "").otherwise(text)
