import math
import random
from collections import Counter

import numpy as np
import pytest

from tablewright.plans.text_training import (
    score_texts,
    train_text_classifier,
    train_text_pair_classifier,
)
from tablewright.queries import training
from tablewright.stages.terms import TERMS, PairTermExtractor
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    rows_of,
    read_table_rows,
    table,
)

QUERIES = [
    training.train_text_classifier,
    training.train_on_hashed_words,
    training.train_pairs_on_words,
]
SCORE_COLUMNS = ["weights", "probability", "predicted_no"]


def is_training_text(row: dict) -> bool:
    return row["split_name"] == "train" and row["label_no"] in (0, 1)


def test_weights_are_tf_idf_fitted_on_training_texts(results, any_dir, stored_model):
    pairs = [
        row
        for row in read_table_rows(any_dir, "sentence_pairs")
        if row["sentence2"] is not None
    ]
    term_freqs = [
        Counter(stored_model.ids(stored_model.tokenize(row["sentence2"])))
        for row in pairs
    ]
    train_docs = [
        tf for row, tf in zip(pairs, term_freqs, strict=True) if is_training_text(row)
    ]
    doc_freq = Counter(token for tf in train_docs for token in tf)

    def expected_row(row: dict, tf: Counter) -> tuple:
        weights = [
            tf[token] * math.log((len(train_docs) + 1) / (doc_freq[token] + 1))
            for token in sorted(tf)
        ]
        return row["pair_id"], row["split_name"], row["label_no"], sorted(tf), weights

    result = results[training.train_text_classifier]
    assert_rows_equal(
        result.drop(["probability", "predicted_no"]),
        map(expected_row, pairs, term_freqs),
    )


@pytest.mark.parametrize("query", QUERIES)
def test_classifies_held_out_texts_and_reloaded_model_matches(
    spark, results, any_dir, data_dir, query
):
    rows = rows_of(results[query])
    output_dir = results.output_of(query)
    assert all(row["predicted_no"] == (row["probability"] > 0.5) for row in rows)
    if any_dir == data_dir:
        val_rows = [
            row
            for row in rows
            if row["split_name"] == "validation" and row["label_no"] in (0, 1)
        ]
        metrics = (
            spark.read.parquet(f"{output_dir}/reports/metrics")
            .filter("split_name = 'validation'")
            .first()
        )
        assert (
            metrics.accuracy
            == np.mean([row["predicted_no"] == row["label_no"] for row in val_rows])
            > 0.72
        )
        text_cols = (
            ["sentence1", "sentence2"]
            if query is training.train_pairs_on_words
            else ["sentence2"]
        )
        pairs = spark.read.parquet(f"{any_dir}/sentence_pairs.parquet").dropna(
            subset=text_cols
        )
        rescored = score_texts(pairs, f"{output_dir}/model").select(
            "pair_id", *SCORE_COLUMNS
        )
        assert_rows_equal(
            rescored, rows_of(results[query].select(rescored.columns)), tolerance=0
        )
        assert "Exchange" not in get_physical_plan(rescored)


def test_learns_predictive_word_from_train_split_only(spark, folder):
    rng = random.Random(0)
    filler = [f"w{i}" for i in range(300)]
    texts = [
        " ".join(["the", *rng.sample(filler, 8), "NOT" * (i % 4 == 0)])
        for i in range(400)
    ]
    rows = [("train", text, int("NOT" not in text)) for text in texts]
    rows += [
        ("train", "not unseen", None),
        ("train", None, 1),
        ("test", " ", 1),
        ("test", "the w1 w2", 0),
    ]
    rows += [("test", "the, not! Not unseen", 1)] * 500
    df = table(spark, "split_name string, said string, fine int", rows).selectExpr(
        "*", "said AS copy"
    )
    scored = {
        row["copy"]: row
        for row in rows_of(train_text_classifier(df, "said", "fine", folder))
    }
    assert all(
        scored[text]["predicted_no"] == ("NOT" not in text)
        for text in [*texts, "the w1 w2"]
    )
    repeated = scored["the, not! Not unseen"]
    assert sorted(repeated["weights"]) == pytest.approx(
        [0, 2 * math.log(401 / 101), math.log(401)]
    )
    assert (
        repeated["predicted_no"] == 0
        and scored[" "]["weights"] == []
        and None not in scored
    )
    with pytest.raises(FileExistsError):
        train_text_classifier(df, "said", "fine", folder)


@pytest.mark.parametrize(("label", "probability"), [(None, None), (0, 0.0), (1, 1.0)])
def test_handles_empty_or_single_class_training_set(spark, folder, label, probability):
    df = table(
        spark, "split_name string, said string, fine int", [("train", "a a b", label)]
    )
    scored = train_text_classifier(df, "said", "fine", folder, n_slots=64)
    assert_rows_equal(scored.select(SCORE_COLUMNS), [([0.0, 0.0], probability, label)])


def test_pair_terms_distinguish_shared_and_differing_words(spark):
    rows = [(0, "It is so, so red", "it IS not red"), (1, "one", None), (2, "", "?")]
    pairs = table(spark, "id int, a string, b string", rows)
    expected_terms = [
        "both:it",
        "both:is",
        "both:red",
        "first:so",
        "second:not",
        "words:6",
        "neighbours:1",
    ]
    terms_df = (
        PairTermExtractor(first="a", second="b").transform(pairs).select("id", TERMS)
    )
    assert_rows_equal(
        terms_df, [(0, expected_terms), (1, ["first:one", "words:0"]), (2, [])]
    )


def test_pair_classifier_learns_word_present_on_only_one_side(spark, folder):
    rng = random.Random(0)
    filler = [f"w{i}" for i in range(300)]

    def make_pair(i: int) -> tuple:
        shared = rng.sample(filler, rng.randint(4, 9))
        negations = ["not"] * (i % 2), ["not"] * (i // 2 % 2)
        texts = (
            " ".join([*shared, *rng.sample(filler, rng.randint(0, 4)), *suffix])
            for suffix in negations
        )
        return "train" if i < 800 else "test", *texts, int(negations[0] == negations[1])

    rows = [*map(make_pair, range(1_000)), ("test", "lonely", None, 1)]
    df = table(spark, "split_name string, a string, b string, agree int", rows)
    scored = train_text_pair_classifier(df, "a", "b", "agree", folder).filter(
        "split_name = 'test'"
    )
    assert_rows_equal(
        scored.selectExpr("count(*)", "count_if(predicted_no = agree)"), [(200, 200)]
    )
