import random

import pytest

from tablewright.llm.decontamination import Decontaminator
from tablewright.llm.edit_matching import MatchRule
from tablewright.llm.leak_spans import leak_spans
from tests.support import assert_rows_equal, rows_of, table

# The test texts are synthetic, and the benchmark items embedded in them are deliberately corrupted.
CHARACTERS = "abcdefgHIJ12éİΣς水火𐐀́    ,\n😀"


def make_random_text(rng: random.Random, length: int) -> str:
    return "".join(rng.choices(CHARACTERS, k=length))


def apply_random_edits(rng: random.Random, item: str) -> str:
    for _ in range(rng.randrange(len(item) // 5 + 2)):
        position = rng.randrange(len(item) + 1)
        item = (
            item[:position]
            + make_random_text(rng, rng.randrange(2))
            + item[position + rng.randrange(2) :]
        )
    return item


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(max_error_rate=0.2, exact_below=12)]
)
def test_leak_spans_match_decontaminator(spark, rule):
    rng = random.Random(0)
    items = [
        make_random_text(rng, length) for length in (3, 8, 20, 28, 30, 45, 90, 200, 450)
    ] + ["ab" * 20, "𐐀"]

    def make_contaminated_text() -> str:
        parts = (apply_random_edits(rng, item) for item in rng.choices(items, k=4))
        return make_random_text(rng, rng.choice([0, 1, 30, 400])).join(parts)

    doc_rows = [
        *enumerate(make_contaminated_text() for _ in range(400)),
        (None, make_contaminated_text()),
        (0, make_contaminated_text()),
        (400, None),
        (401, ""),
    ]
    docs_df = table(spark, "doc_id long, text string", doc_rows)
    edge_case_items = [(None, items[5]), (4, items[6]), (20, None), (21, "?")]
    benchmark_df = table(
        spark, "item_id long, text string", [*enumerate(items), *edge_case_items]
    )
    expected = rows_of(Decontaminator(benchmark_df, rule=rule).find_leaks(docs_df))
    assert len(expected) > 500 and len({row["distance"] for row in expected}) > 10
    assert_rows_equal(leak_spans(docs_df, benchmark_df, rule=rule), expected)
