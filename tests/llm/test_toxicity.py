import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import queries, recurrent
from tablewright.llm.toxicity import (
    N_UNITS,
    WINDOW_STRIDE,
    WINDOW_WORDS,
    ToxicityModel,
    Words,
    fit_toxicity_model,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_words,
    collect_checking_colliding_columns,
    with_colliding_columns,
)
from tests.plain import softmax
from tests.support import assert_rows_equal, rows_of, read_table_rows, table, values

# Synthetic test data: nonsense words stand in for insults.
TOXIC_WORDS = ["grobnax", "zuzzwit"]
VOCABULARY = make_random_words(random.Random(0), 300).split()


def make_comment(rng: random.Random, n_words: int, is_toxic: bool = False) -> str:
    words = rng.choices(VOCABULARY, k=n_words)
    if is_toxic:
        words[rng.randrange(n_words)] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [
        (make_comment(rng, rng.randint(3, 200), bool(label)), label)
        for label in [1, 0, 0, 0] * 60
    ]
    edge_case_rows = [
        (None, 1),
        ("", 0),
        ("?!", 1),
        ("no label", None),
        ("other label", 7),
        *rows[:2] * 30,
    ]
    return with_colliding_columns(
        table(spark, "text string, toxic int", rows + edge_case_rows)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity_model(labelled)


def test_query_meets_recall_thresholds_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    rows = rows_of(queries.score_toxicity(spark, data_dir))
    assert len(rows) == len(read_table_rows(data_dir, "documents"))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    for label, min_recall in ((0, 0.98), (1, 0.9)):
        held_out = [
            row
            for row in rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) > min_recall


def test_detects_single_toxic_word_anywhere_in_long_text(spark, model):
    words = make_comment(random.Random(2), 40_000).split()
    texts = [
        " ".join([*words[:position], "GROBNAX!", *words[position:]])
        for position in (0, 47, 64, 20_000, 40_000)
    ]
    *toxic_scores, clean_score = values(
        model.score(documents(spark, [*texts, " ".join(words)])), "score", "doc_id"
    )
    assert clean_score < 0.5 < min(toxic_scores)


def test_batch_scores_match_individual_scores_for_edge_case_texts(spark, model):
    rows = collect_checking_colliding_columns(
        model.score(
            with_colliding_columns(documents(spark, EDGE_CASE_TEXTS * 2).coalesce(1))
        )
    )
    individual_scores = [
        model.score_texts(pa.array([text or ""]))[0].as_py() for text in EDGE_CASE_TEXTS
    ]
    assert [row["score"] for row in rows] == pytest.approx(
        individual_scores * 2, abs=1e-5
    )
    assert individual_scores[:3] == [0, 0, 0] and max(individual_scores) < 0.5
    assert_rows_equal(model.score(documents(spark, [])), [])


@pytest.mark.parametrize(("condition", "score"), [("false", 0.0), ("toxic = 1", 1.0)])
def test_fewer_than_two_classes_produce_constant_model(labelled, condition, score):
    constant_model = fit_toxicity_model(labelled.filter(condition))
    assert constant_model.score_texts(pa.array(["word", ""])).tolist() == [score, 0]


def test_windows_overlap_and_cover_every_word():
    for n_words in (1, WINDOW_WORDS, WINDOW_WORDS + 1, 500):
        _, windows = Words.of(pa.array([" ".join(map(str, range(n_words)))])).windows()
        assert set(windows[windows >= 0]) == set(range(n_words))
        assert (windows[0, 1:] < windows[-1, :-1]).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: param.shape
        for name, param in recurrent.init_parameters(3, 2, rng).items()
    }
    parameters = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 2, 3))
    mask = np.arange(5)[:, None] < [5, 3]
    d_logits = np.array([1.0, -2.0])
    forward_pass = recurrent.forward(parameters, inputs, mask, remember=True)
    gradients, d_inputs = recurrent.backward(parameters, forward_pass, d_logits)
    for array, gradient in [
        (inputs, d_inputs),
        *((parameters[name], gradients[name]) for name in shapes),
    ]:
        for index in np.ndindex(array.shape):
            array[index] += 1e-7
            perturbed_logits = recurrent.forward(parameters, inputs, mask).logits
            array[index] -= 1e-7
            assert gradient[index] == pytest.approx(
                (perturbed_logits - forward_pass.logits) @ d_logits / 1e-7, abs=1e-4
            )


def test_scores_match_naive_gru_reference(model):
    weights = model.parameters
    vocabulary = model.vocabulary.to_pylist()

    def embed_word(word: str) -> np.ndarray:
        ngram_indices, _ = Words.of(pa.array([word])).ngrams()
        word_embedding = weights["words"][
            vocabulary.index(word) if word in vocabulary else -1
        ]
        return np.append(
            word_embedding,
            weights["ngrams"][ngram_indices].sum(axis=0) / len(ngram_indices) ** 0.5,
        )

    def iter_hidden_states(words: list[str], direction: int):
        state = np.zeros(N_UNITS)
        for word in words:
            input_proj = np.split(
                weights["input"][direction] @ embed_word(word)
                + weights["bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
            reset, update = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    def score_window(words: list[str]) -> float:
        hidden_states = np.hstack(
            [
                list(iter_hidden_states(words, 0)),
                list(iter_hidden_states(words[::-1], 1))[::-1],
            ]
        )
        pooled = softmax(hidden_states @ weights["attention"]) @ hidden_states
        return 1 / (1 + np.exp(-pooled @ weights["output"] - weights["output_bias"][0]))

    rng = random.Random(3)
    texts = [
        f"{make_comment(rng, n, is_toxic)} unheard"
        for n in (1, 31, 32, 99)
        for is_toxic in (False, True)
    ]
    for words, score in zip(
        map(str.split, texts), model.score_texts(pa.array(texts)).tolist(), strict=True
    ):
        last_start = max(0, len(words) - WINDOW_WORDS)
        windows = (
            words[start : start + WINDOW_WORDS]
            for start in [*range(0, last_start, WINDOW_STRIDE), last_start]
        )
        assert score == pytest.approx(max(map(score_window, windows)), abs=1e-5)


def test_ablating_word_and_ngram_embeddings_removes_toxicity_signal(model):
    def compute_margin(toxic_word: str, *ablated_names: str) -> float:
        parameters = model.parameters | {
            name: 0 * model.parameters[name] for name in ablated_names
        }
        texts = pa.array(
            [
                clean_text := make_comment(random.Random(4), 20),
                f"{clean_text} {toxic_word}",
            ]
        )
        return np.diff(replace(model, parameters=parameters).score_texts(texts))[0]

    assert compute_margin("grobnax") > 0.5 and compute_margin("grobnaxes") > 0.5
    assert (
        compute_margin("grobnax", "words", "ngrams") < 0.01
        and compute_margin("grobnaxes", "ngrams") < 0.01
    )


def test_held_out_labels_are_excluded_from_training(spark, data_dir, monkeypatch):
    training_dfs = []
    monkeypatch.setattr(
        queries,
        "fit_toxicity_model",
        lambda df, **_: training_dfs.append(df) or ToxicityModel(),
    )
    held_out_ids = {
        row["doc_id"]
        for row in rows_of(queries.score_toxicity(spark, data_dir))
        if row["held_out"]
    }
    training_ids = {row["doc_id"] for row in rows_of(*training_dfs)}
    assert held_out_ids and training_ids and held_out_ids.isdisjoint(training_ids)
