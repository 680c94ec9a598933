import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import udf

from tablewright.llm import queries
from tablewright.llm.decontamination import Decontaminator
from tablewright.llm.edit_matching import MatchRule, edit_distances_by_end
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_words,
    collect_checking_colliding_columns,
    with_colliding_columns,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    rows_of,
    read_table_rows,
    table,
    make_data_dir,
)


def letters(text: str | None) -> str:
    return "".join(filter(str.isalnum, (text or "").lower()))


def reference_edit_distances(pattern: str, text: str) -> np.ndarray:
    """Return the last row of the edit-distance matrix, allowing a match to start at any offset."""
    code_points = np.array(list(map(ord, text)), int)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for row_index, char in enumerate(pattern, 1):
        row = np.append(
            row_index, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Generate synthetic test text by applying random insertions, deletions and substitutions."""
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "x", "x" + text[position]])
            + text[position + 1 :]
        )
    return text


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    items = [
        letters(row["text"])
        for row in read_table_rows(data_dir, "benchmark")
        if row["text"]
    ]
    texts = {
        row["doc_id"]: letters(row["text"])
        for row in read_table_rows(data_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    flagged_df = queries.flag_benchmark_leaks(spark, data_dir)
    assert_rows_equal(flagged_df.select("doc_id", "contaminated"), expected.items())


@given(st.text("abc", min_size=1, max_size=150), st.text("abc", max_size=150))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert (
        edit_distances_by_end(pattern, text)
        == reference_edit_distances(pattern, text).tolist()
    )


def make_edited_items(rate: float) -> tuple[list[str], list[str]]:
    """Generate items from small alphabets, and texts containing copies edited to around the edit budget."""
    rng, items, texts = random.Random(0), [], []
    for alphabet in ("ab", "abcdeš語"):
        new_items = [
            letters(make_random_words(rng, rng.randint(7, 25), alphabet))
            for _ in range(8)
        ]
        edited_items = [
            apply_random_edits(rng, item, int(rate * len(item)) + rng.randint(0, 1))
            for item in new_items * 8
        ]
        texts += [
            make_random_words(rng, rng.randint(0, 4), alphabet).join(["", item, ""])
            for item in edited_items
        ]
        items = items + new_items
        texts = [*texts, new_items[0][:10], new_items[0][10:]]
    return items, texts


def assert_matches_reference(
    leaks: list[tuple], items: list[str], texts: list[str], rate: float
) -> None:
    pairs = (
        (doc_id, item_id)
        for doc_id in range(len(texts))
        for item_id in range(len(items))
    )
    distances = (
        (
            doc_id,
            item_id,
            reference_edit_distances(items[item_id], letters(texts[doc_id])).min(),
        )
        for doc_id, item_id in pairs
    )
    expected = [
        (doc_id, item_id, distance)
        for doc_id, item_id, distance in distances
        if distance <= rate * len(items[item_id])
    ]
    assert sorted(leak[:3] for leak in leaks) == expected
    for doc_id, item_id, distance, start, end in leaks:
        assert (
            reference_edit_distances(items[item_id], letters(texts[doc_id][start:end]))[
                -1
            ]
            == distance
        )
        assert (
            reference_edit_distances(
                items[item_id], letters(texts[doc_id][: end - 1])
            ).min()
            > distance
        )


@pytest.mark.parametrize("rate", [0, 0.02, 0.3])
def test_finds_all_matches_within_edit_budget(spark, rate):
    items, texts = make_edited_items(rate)
    decontaminator = Decontaminator(
        table(spark, "item_id long, text string", enumerate(items)),
        rule=MatchRule(rate),
    )
    assert_matches_reference(
        decontaminator.find_leaks(documents(spark, texts)).collect(), items, texts, rate
    )


def test_query_matches_reference_on_edited_items(spark, data_dir, tmp_path):
    items, texts = make_edited_items(0.1)
    benchmark = [
        {"item_id": item_id, "text": item} for item_id, item in enumerate(items)
    ]
    corpus = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    input_dir = make_data_dir(data_dir, tmp_path, benchmark=benchmark, documents=corpus)
    rows = rows_of(
        queries.flag_benchmark_leaks(spark, input_dir).filter("contaminated")
    )
    leaks = [
        (row["doc_id"], *map(int, match.split(":")))
        for row in rows
        for match in row["matches"].split(",")
    ]
    assert_matches_reference(leaks, items, texts, 0.1)


def test_short_items_require_exact_match_and_word_boundaries_in_spaced_scripts(spark):
    items = ["Who wrote Moby Dick?", "法国的首都是哪里？巴黎。", "2+2", "Z"]
    cases = {
        "Quiz: WHO wrote 'Moby-Dick'? Nobody knew.": [(0, 6, 26)],
        "Who wrote Moby Duck?": [],
        "Who wrote Moby Dickens? No, who wrote Moby Dick": [(0, 28, 47)],
        "他问法国的首都是哪里,巴黎是答案": [(1, 2, 13)],
        "12+2 and zebra": [],
        "a to z: 2 + 2": [(2, 8, 13), (3, 5, 6)],
    }
    decontaminator = Decontaminator(
        table(spark, "item_id long, text string", enumerate(items))
    )
    expected = [
        (doc_id, item_id, 0, *span)
        for doc_id, matches in enumerate(cases.values())
        for item_id, *span in matches
    ]
    assert_rows_equal(
        decontaminator.find_leaks(documents(spark, list(cases))), expected
    )


def test_corpus_scan_count_is_independent_of_benchmark_block_count(spark):
    rng = random.Random(2)
    items = [make_random_words(rng, 30) for _ in range(3_000)]
    benchmark_df = table(spark, "item_id long, text string", enumerate(items))
    scan_counts = []
    for decontaminator in (
        Decontaminator(benchmark_df.filter("item_id < 2")),
        Decontaminator(
            benchmark_df, max_broadcast_pieces=1_000, letters_per_block=1_000
        ),
    ):
        counter = spark.sparkContext.accumulator(0)
        counting_udf = udf(
            lambda text, counter=counter: counter.add(1) or text
        ).asNondeterministic()
        corpus_df = documents(spark, [items[1], "clean"]).withColumn(
            "text", counting_udf("text")
        )
        assert_rows_equal(
            decontaminator.find_leaks(corpus_df), [(0, 1, 0, 0, len(items[1]))]
        )
        scan_counts.append(counter.value / 2)
    assert scan_counts == [2, 2]


@pytest.mark.parametrize(
    "limits", [{}, {"max_broadcast_pieces": 3, "letters_per_block": 50}]
)
def test_handles_edge_case_rows_with_single_or_multiple_blocks(spark, limits):
    rng = random.Random(1)
    first, second, third = (make_random_words(rng, 25) for _ in range(3))
    rows = [
        (1, first),
        (1, first),
        (None, second),
        (3, third),
        (4, None),
        (5, ""),
        (6, "b"),
        (7, "?" * 50),
    ]
    rows += [(3, third + "x" * suffix_length) for suffix_length in range(1, 6)]
    decontaminator = Decontaminator(
        table(spark, "item_id long, text string", rows), **limits
    )
    reformatted = first.upper().replace(" ", ",\n")
    texts = [
        *EDGE_CASE_TEXTS,
        f"🙂 — {reformatted}!",
        f"{EDGE_CASE_TEXTS[-1]}{second}",
        third,
        third,
        third[: len(third) // 2],
    ]
    input_df = with_colliding_columns(
        documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 50, None, 52, 52, 53])
    )
    start = len(EDGE_CASE_TEXTS[-1])
    expected = [
        (50, 1, 0, 4, 4 + len(reformatted)),
        (None, None, 0, start, start + len(second)),
    ]
    expected += [(4, 6, 0, 0, 1), (7, 6, 0, 4, 5)]
    assert_rows_equal(
        decontaminator.find_leaks(input_df), expected + [(52, 3, 0, 0, len(third))] * 2
    )
    clean_df = decontaminator.drop_leaks(input_df)
    assert [row["doc_id"] for row in collect_checking_colliding_columns(clean_df)] == [
        0,
        1,
        2,
        3,
        5,
        6,
        *range(8, 14),
        53,
    ]
    assert "hashpartitioning" not in get_physical_plan(clean_df)


def test_empty_benchmark_or_corpus_has_no_leaks(spark):
    benchmark_df = table(spark, "item_id long, text string", [(1, "x" * 40)])
    assert_rows_equal(
        Decontaminator(benchmark_df.limit(0)).drop_leaks(documents(spark, ["x" * 40])),
        [(0, "x" * 40)],
    )
    assert_rows_equal(Decontaminator(benchmark_df).find_leaks(documents(spark, [])), [])
