import pytest
import xxhash

from tablewright.llm.grouping import SAMPLING_HASH_RANGE, sample_per_class
from tests.support import assert_rows_equal, table


def reference_hash_sample(label: str, texts: list[str], n_texts: int) -> list[tuple]:
    sorted_texts = sorted(
        set(texts),
        key=lambda text: xxhash.xxh64_intdigest(text.encode(), 42)
        % SAMPLING_HASH_RANGE,
    )
    return [(label, text, rank) for rank, text in enumerate(sorted_texts[:n_texts], 1)]


@pytest.mark.parametrize("n_copies", [0, 20_000])
def test_samples_lowest_hash_texts_per_class_regardless_of_duplicates(spark, n_copies):
    common_texts = [f"text {i:03d}" for i in range(300)]
    rare_texts = ["one", "two"]
    rows = [
        ("common", text)
        for text in [*common_texts, *common_texts[:1] * n_copies, None, ""]
    ]
    rows += [("rare", text) for text in rare_texts] + [
        (None, "unlabelled"),
        *[("textless", None)] * 50,
    ]
    df = table(spark, "kind string, body string", rows)
    expected_rare = reference_hash_sample("rare", rare_texts, 10)
    assert_rows_equal(
        sample_per_class(df, "body", "kind", 10, 1_000),
        reference_hash_sample("common", common_texts, 10) + expected_rare,
    )
    assert_rows_equal(
        sample_per_class(df, "body", "kind", 10, 30),
        reference_hash_sample("common", common_texts, 3) + expected_rare,
    )
