import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tablewright.llm import queries
from tablewright.llm.grouping import sample_per_class
from tablewright.llm.language import (
    SOFTMAX_SCALE,
    LanguageModel,
    SpectrumKernel,
    fit_language_model,
)
from tablewright.llm.texts import HASH_MULTIPLIER
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_words,
    collect_checking_colliding_columns,
    with_colliding_columns,
)
from tests.plain import softmax
from tests.support import (
    assert_rows_equal,
    rows_of,
    read_table_rows,
    table,
    values,
    make_data_dir,
)

# Synthetic languages that differ only in part of their alphabets.
ALPHABETS = {"aa": "aeioubcdf", "bb": "aeiouklmn", "cc": "aeiourstß"}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [
        (make_random_words(rng, 60, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(40)
    ]
    edge_case_rows = [
        (None, "aa"),
        ("", "bb"),
        ("123", "cc"),
        ("no label", None),
        *rows[:1] * 60,
    ]
    return with_colliding_columns(
        table(spark, "text string, lang string", rows + edge_case_rows)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, n_landmarks=30)


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    ground_truth = {
        row["doc_id"]: row for row in read_table_rows(data_dir, "documents")
    }
    rows = [
        row | ground_truth[row["doc_id"]]
        for row in rows_of(queries.identify_languages(spark, data_dir))
    ]
    eval_rows = [row for row in rows if row["held_out"] and row["text"] and row["lang"]]
    is_correct = [row["lang_pred"] == row["lang"] for row in eval_rows]
    assert len(rows) == len(ground_truth) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert np.mean(is_correct) > 0.97
    assert all(
        0 <= row["score"] <= 1 and (row["lang_pred"] == "und") == (not row["text"])
        for row in rows
    )


def test_edge_case_texts_are_undetermined_only_without_letters(spark, model):
    for row in collect_checking_colliding_columns(
        model.identify(with_colliding_columns(documents(spark, EDGE_CASE_TEXTS * 2)))
    ):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (ALPHABETS if has_letter else ["und"])
        assert 1 / 3 <= row["score"] <= 1 if has_letter else row["score"] == 0
    assert_rows_equal(model.identify(documents(spark, [])), [])


def test_predicts_from_full_text_and_filters_unknown_scripts(spark, model):
    rng = random.Random(1)
    mixed_text = (
        make_random_words(rng, 2_000, ALPHABETS["aa"])
        + " "
        + make_random_words(rng, 20_000, ALPHABETS["bb"])
    )
    short_text = make_random_words(rng, 4, ALPHABETS["cc"])
    docs_df = documents(
        spark, [mixed_text, short_text, "Совсем другой язык", None, "42"]
    )
    assert values(model.identify(docs_df), "lang_pred", "doc_id")[:2] == ["bb", "cc"]
    assert values(model.keep_identified(docs_df), "doc_id", "doc_id") == [0, 1]


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(
    spark, labelled
):
    untrained_model = fit_language_model(labelled.limit(0))
    assert_rows_equal(
        untrained_model.identify(documents(spark, ["abc"])), [(0, "abc", "und", 0.0)]
    )
    assert_rows_equal(
        untrained_model.keep_identified(documents(spark, ["abc", "123", None])),
        [(0, "abc")],
    )


def test_kernel_counts_shared_ngrams():
    def extract_ngrams(text: str) -> set[str]:
        padded = f"   {text.lower()}   "
        return {
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        }

    texts = ["Banana bread", "banana BANDANA"]
    [(_, presence)] = SpectrumKernel(max_ngram=3, slot_bits=20).presence(texts)
    assert presence[0] @ presence[1] == len(
        extract_ngrams(texts[0]) & extract_ngrams(texts[1])
    )


def test_sample_includes_all_distinct_texts_of_heavily_duplicated_class(spark):
    input_df = spark.range(20_000).selectExpr("string(id % 5) AS text", "'aa' AS lang")
    assert_rows_equal(
        sample_per_class(input_df, "text", "lang", 10, 100).select("text"), "01234"
    )


def test_sample_respects_limits_and_is_independent_of_partitioning(labelled):
    sample = rows_of(
        sample_per_class(labelled, "text", "lang", max_rows=20, max_chars=3_000)
    )
    for lang in ALPHABETS:
        assert (
            0 < sum(len(row["text"]) for row in sample if row["label"] == lang) <= 3_000
        )
    assert_rows_equal(
        sample_per_class(labelled.repartition(5), "text", "lang", 20, 3_000), sample
    )


def test_numeric_content_does_not_affect_predictions(spark, model):
    rng = random.Random(3)
    texts = [make_random_words(rng, 6, alphabet) for alphabet in ALPHABETS.values()]
    numeric_noise = " 1,234.5 | 6%\n" * 2_000
    noisy_texts = [text + numeric_noise for text in texts] + [
        text.replace(" ", numeric_noise, 1) for text in texts
    ]
    result = model.identify(
        documents(spark, texts + noisy_texts).withColumn("score", lit("old"))
    )
    assert values(result, "lang_pred", "doc_id") == [*ALPHABETS] * 3
    assert (scores := values(result, "score", "doc_id")) == pytest.approx(
        scores[:3] * 3, abs=1e-5
    )


def test_matches_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    def hash_ngrams(text: str) -> set[int]:
        padded, slots = f"    {text}   ", set()
        for end in range(3, len(padded)):
            hash_value = 0
            for character in reversed(padded[end - 3 : end + 1]):
                hash_value = (
                    (hash_value + ord(character)) * int(HASH_MULTIPLIER) % 2**32
                )
                slots.add(hash_value >> 32 - SpectrumKernel.slot_bits)
        return slots

    def compute_kernel_matrix(texts: list[str]) -> np.ndarray:
        pairs = (
            (text_slots, train_slots)
            for text_slots in map(hash_ngrams, texts)
            for train_slots in map(hash_ngrams, train_texts)
        )
        return np.reshape(
            [len(a & b) / (len(a) * len(b)) ** 0.5 for a, b in pairs], (len(texts), -1)
        )

    rng, labels = random.Random(4), [*ALPHABETS] * 8
    train_texts, test_texts = (
        [make_random_words(rng, 4, ALPHABETS[lang]) for lang in labels]
        for _ in range(2)
    )
    fitted_model = fit_language_model(
        table(spark, "text string, lang string", zip(train_texts, labels)), ridge=0.2
    )
    # Each short training example is also its own snippet, so it counts twice, which halves the ridge penalty.
    outputs = compute_kernel_matrix(test_texts) @ np.linalg.solve(
        compute_kernel_matrix(train_texts) + 0.1 * np.eye(24),
        np.tile(np.eye(3), (8, 1)),
    )
    expected = (
        (labels[row.argmax()], softmax(SOFTMAX_SCALE * row).max()) for row in outputs
    )
    result = fitted_model.identify(documents(spark, test_texts)).drop("text")
    assert_rows_equal(
        result,
        [(doc_id, *prediction) for doc_id, prediction in enumerate(expected)],
        tolerance=1e-4,
    )


def test_ties_are_broken_by_language_sort_order(spark):
    zero_weight_model = LanguageModel(
        SpectrumKernel(), ("aa", "bb"), np.zeros((1 << SpectrumKernel.slot_bits, 2))
    )
    assert_rows_equal(
        zero_weight_model.identify(documents(spark, ["abc"])), [(0, "abc", "aa", 0.5)]
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    result = rows_of(queries.identify_languages(spark, data_dir))
    held_out_ids = {row["doc_id"] for row in result if row["held_out"]}
    rows = read_table_rows(data_dir, "documents")
    relabelled_rows = [
        row | {"lang": "xx"} if row["doc_id"] in held_out_ids else row for row in rows
    ]
    relabelled_result = queries.identify_languages(
        spark, make_data_dir(data_dir, tmp_path, documents=relabelled_rows)
    )
    assert_rows_equal(relabelled_result, result, tolerance=1e-4)
