import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, repeat, sequence, size, when

from tablewright.functions.tokens import SPECIAL_TOKENS, truncate_pair
from tablewright.models import text
from tablewright.models.catalog import ModelCatalog
from tablewright.models.model import Model
from tablewright.models.tokenizing import (
    FileTokenizer,
    SubwordTokenizer,
    default_tokenizer_path,
)
from tablewright.models.weights import Layer, Vocabulary, load_model
from tablewright.operators import inference, tokenization
from tablewright.operators.mapping import map_batches
from tablewright.operators.training import Trainer
from tablewright.queries import scoring
from tests import plain
from tests.support import assert_rows_equal, rows_of, table, values


def make_random_texts(count: int) -> list[str]:
    """Generate random strings of letters, punctuation, whitespace, non-printing characters and special tokens."""
    rng = random.Random(0)
    fragments = [
        *"aeflo  'Ss.#[]É水😀İß$\t\n\r\x00\x0b\x85\xa0\xad\u0301\u200b\u3000\ufffd",
        "theol",
        *SPECIAL_TOKENS,
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


@pytest.fixture
def tiny_vocabulary() -> Vocabulary:
    """Return a vocabulary with non-contiguous IDs and identical embeddings, so all scores tie."""
    return Vocabulary(
        np.array([-4, 0, 3, 10, 11, 50, 2**40]),
        ("a", *SPECIAL_TOKENS, "##b"),
        np.ones((7, 2)),
    )


def test_wordpiece_matches_reference_tokenizer_on_random_text(
    spark, data_dir, stored_model
):
    samples = make_random_texts(5000)
    tokenized = tokenization.tokenize(
        table(spark, "id long, text string", enumerate(samples)),
        "text",
        ModelCatalog(spark, data_dir).tokenizer,
    )
    assert values(tokenized, "tokens") == [
        stored_model.tokenize(sample) for sample in samples
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_file_tokenizer_matches_tokenizers_library(spark, name):
    path = default_tokenizer_path(name).removeprefix("file://")
    samples = make_random_texts(2000)
    expected = tokenizers.Tokenizer.from_file(path).encode_batch(
        samples, add_special_tokens=False
    )
    tokenizer = FileTokenizer(spark, path, {"[CLS]": 60_000, "[SEP]": 60_001})
    df = table(spark, "id long, text string", enumerate(samples)).coalesce(2)
    assert values(tokenization.tokenize(df, "text", tokenizer), "tokens") == [
        encoding.tokens for encoding in expected
    ]
    assert values(tokenization.encode(df, "text", tokenizer, 6), "input_ids") == [
        [60_000, *encoding.ids[:4], 60_001] for encoding in expected
    ]


def test_truncate_pair_gives_extra_token_to_longer_sequence(spark):
    df = table(
        spark, "id long, a int, b int", [(0, 6, 6), (1, 8, 6), (2, 2, 9), (3, 5, 2)]
    )
    truncated = truncate_pair(sequence(lit(1), "a"), sequence(lit(1), "b"), budget=7)
    assert_rows_equal(
        df.select("id", *map(size, truncated)),
        [(0, 3, 4), (1, 4, 3), (2, 2, 5), (3, 5, 2)],
    )


def test_supports_non_contiguous_ids_and_breaks_ties_by_lowest_id(
    spark, tiny_vocabulary
):
    tokenizer = SubwordTokenizer(tiny_vocabulary)
    df = table(spark, "id long, text string", [(0, "ABB c [MASK]")])
    assert values(tokenization.tokenize(df, "text", tokenizer), "token_ids") == [
        [-4, 2**40, 2**40, 3, 50]
    ]
    filled = inference.fill_mask(
        df, "id", "text", lit(99), tokenizer, text.mask_filler(tiny_vocabulary)
    )
    assert values(filled, "token_id", "rank_no") == tiny_vocabulary.ids.tolist()


def test_generation_stops_when_candidates_are_exhausted(spark, tiny_vocabulary):
    model = text.text_generator(
        tiny_vocabulary, Layer(("x", "y"), np.zeros(2), np.eye(2))
    )
    df = table(spark, "id long, text string", [(0, "a")])
    lengths = (lit(5), lit(2**31 - 1))
    generated = inference.generate(
        df, "id", "text", lit(3), lengths, SubwordTokenizer(tiny_vocabulary), model
    )
    assert values(generated, "generated_text", "sequence_no") == ["ab", "##b a", ""]


@pytest.mark.parametrize("batch_size", [1, 3, 100])
def test_model_batches_respect_batch_size_and_exclude_nulls(spark, batch_size):
    def predict_batch(batch: pa.Array) -> pa.Array:
        assert len(batch) <= batch_size and not batch.null_count
        return pa.array([{"double": 2 * number} for number in batch.to_pylist()])

    model = Model(lambda: predict_batch, "double long", batch_size=batch_size)
    df = spark.range(8, numPartitions=1).withColumn(
        "result", model(when(col("id") > 3, col("id")))
    )
    assert values(df, "result") == [None] * 4 + [
        {"double": 2 * number} for number in range(4, 8)
    ]


def test_large_inputs_reduce_batch_size(spark):
    batch_size_model = Model(
        lambda: lambda texts: pa.array([len(texts)] * len(texts)), "long"
    )
    df = spark.range(8, numPartitions=1).withColumn(
        "text", repeat(col("id").cast("string"), 3 << 20)
    )
    assert (
        max(values(df.select("id", batch_size_model("text").alias("n_rows")), "n_rows"))
        == 2
    )


def test_custom_model_overrides_stored_model(spark, data_dir):
    constant_model = Model(
        lambda: lambda ids: pa.array([[0.0, 99.0]] * len(ids)),
        "array<double>",
        ("no", "yes"),
    )
    scored = scoring.classify_prompts(
        spark,
        data_dir,
        ModelCatalog(spark, data_dir, {"sentiment-analysis": constant_model}),
    )
    assert all(
        (row["label_name"] == "yes") == (row["task"] == "sentiment-analysis")
        for row in rows_of(scored)
    )


def test_map_batches_raises_on_row_count_mismatch(spark):
    with pytest.raises(PythonException, match="returned 1 rows for a batch of 2"):
        map_batches(
            spark.range(2, numPartitions=1), lambda: lambda batch: {"n": [1]}, "n int"
        ).collect()


def test_load_model_raises_on_missing_directory(spark, folder):
    with pytest.raises(FileNotFoundError):
        load_model(spark, f"{folder}/absent")


def test_training_resumes_from_last_complete_checkpoint(spark, folder, monkeypatch):
    rng = random.Random(0)
    rows = [([rng.gauss(label, 1), rng.random()], label) for label in [0, 1] * 50]
    train_df = table(spark, "features array<double>, label_no int", rows)
    trainer = Trainer([2, 2], steps_per_epoch=2)
    uninterrupted = dict(trainer.epochs(train_df, 3))[3]
    list(trainer.epochs(train_df, 1, folder))
    # Simulate a partially written checkpoint using placeholder content.
    Path(folder, "epoch=2", "network").mkdir(parents=True)
    Path(folder, "epoch=2", "network", "data").write_text("half-written")

    fit_calls = []
    original_estimator = Trainer._estimator
    monkeypatch.setattr(
        Trainer,
        "_estimator",
        lambda *args: fit_calls.append(1) or original_estimator(*args),
    )
    resumed = dict(trainer.epochs(train_df.repartition(3), 3, folder))[3]
    assert len(fit_calls) == 2
    assert resumed.weights.toArray() == pytest.approx(
        uninterrupted.weights.toArray(), abs=1e-9
    )


def test_model_override_does_not_affect_other_tasks_in_same_job(spark, awkward_dir):
    echo_model = Model(lambda: lambda ids, *_: ids, "array<long>")
    generated = scoring.generate_text(
        spark,
        awkward_dir,
        ModelCatalog(spark, awkward_dir, {"translation": echo_model}),
    )
    over_limit_ids = {
        row["request_id"] for row in rows_of(generated) if len(row["token_ids"]) > 6
    }
    translation_ids = {
        row["request_id"] for row in plain.requests(awkward_dir, "translation")
    }
    assert over_limit_ids and over_limit_ids <= translation_ids
