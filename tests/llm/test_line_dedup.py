import random
import re

import pytest

from tablewright.llm import queries
from tablewright.llm.line_dedup import (
    WHITE_SPACE,
    RunThreshold,
    drop_repeated_runs,
    repeated_lines,
    winnow,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_checking_colliding_columns,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, read_table_rows


def brute_force_dedup(rows, threshold: RunThreshold):
    """Scan every run of up to ``min_lines`` lines in order and remove duplicates that meet the threshold."""
    seen = set()
    for doc_id, text in rows:
        lines, removed = (text or "").split("\n"), set()
        non_blank_lines = [
            (line_no, stripped)
            for line_no, line in enumerate(lines)
            if (stripped := line.strip(WHITE_SPACE))
        ]
        for start in range(len(non_blank_lines)):
            for stop in range(
                start + 1, min(start + threshold.min_lines, len(non_blank_lines)) + 1
            ):
                line_numbers, run = zip(*non_blank_lines[start:stop], strict=True)
                if run in seen and (
                    len(run) == threshold.min_lines
                    or sum(map(len, run)) >= threshold.min_chars
                ):
                    removed.update(range(line_numbers[0], line_numbers[-1] + 1))
                seen.add(run)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield doc_id, (
            (deduped_text if deduped_text.strip(WHITE_SPACE) else "")
            if removed
            else text
        ), len(removed)


def test_query_matches_brute_force(spark, data_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    )
    assert_rows_equal(
        queries.remove_repeated_lines(spark, data_dir),
        brute_force_dedup(rows, RunThreshold()),
    )


@pytest.mark.parametrize(
    "length", [RunThreshold(1), RunThreshold(3, 9), RunThreshold(5, 14)]
)
def test_finds_all_duplicate_runs_when_frequent_lines_appear_in_varied_contexts(
    spark, length
):
    rng = random.Random(0)
    lines = [
        "",
        " ",
        "a",
        "a\r",
        "a",
        "b",
        " b",
        "c",
        "dd",
        "ee",
        "five5",
        "fives",
        "nine99999",
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 14))) for _ in range(300)]
    result = drop_repeated_runs(documents(spark, texts).repartition(7), length=length)
    assert_rows_equal(result, brute_force_dedup(enumerate(texts), length))


def test_handles_edge_case_long_and_duplicate_rows(spark):
    short_text = "one\ntwo\n\nthree"
    long_text = "\n".join(map(str, range(30_000)))
    cases = [
        (None, short_text, short_text),
        *((doc_id, text, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (50, f"title\n{short_text}\nend", "title\nend"),
        (51, "x\ny\nz", "x\ny\nz"),
        (51, "x\ny\nz", "x\ny\nz"),
        (52, "one\ntwo\nfour", "one\ntwo\nfour"),
        (53, f"{EDGE_CASE_TEXTS[-1]}\nnew", "new"),
        (54, long_text, long_text),
        (55, long_text + "\n", ""),
        (56, "again\n" * 9, "again\n"),
    ]
    ids, texts, expected = zip(*cases, strict=True)
    result = drop_repeated_runs(with_colliding_columns(documents(spark, texts, ids)))
    assert (
        tuple(row["text"] for row in collect_checking_colliding_columns(result))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(drop_repeated_runs(documents(spark, [])), [])


def test_winnowing_is_sparse_and_covers_every_window(spark):
    docs_df = documents(spark, ["\n".join(map(str, range(2_000)))])
    selected = sorted(
        row.position.line_no
        for row in winnow(docs_df, "doc_id", "text", RunThreshold(9)).collect()
    )
    assert len(selected) < 500
    assert (
        max(
            current - previous
            for previous, current in zip(
                [-1, *selected], [*selected, 2_000], strict=True
            )
        )
        <= 9
    )


def test_plans_have_no_python_udfs_or_cross_joins(spark):
    args = documents(spark, ["a\nb\nc"] * 2), "doc_id", "text", RunThreshold()
    for step in (winnow, repeated_lines, drop_repeated_runs):
        assert not re.search(
            "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(step(*args))
        )
