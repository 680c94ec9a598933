"""Test that each task limits Python memory usage with a single worker and bounded batch sizes."""

import json
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewright.models import tokenizing
from tablewright.models.catalog import ModelCatalog
from tablewright.models.model import Model
from tablewright.models.tokenizing import FileTokenizer, default_tokenizer_path
from tablewright.operators import inference
from tablewright.plans.tasks import TEXT_CLASSIFICATION_TASKS
from tablewright.operators.tokenization import make_input_encoder_factory
from tablewright.queries import scoring
from tests.support import assert_rows_equal, get_physical_plan, rows_of, table
from tests.test_models import make_random_texts

# Synthetic test prompts.
PROMPTS = [
    None,
    "",
    " ",
    "A fine day, [MASK] said.",
    "中文 naïve\u200b café",
    "the long way round " * 300,
]


class ColumnTokenizer:
    """Tokenizer wrapper that exposes only column functions, so it requires a separate Python worker."""

    def __init__(self, tokenizer):
        for name in ("ids", "ids_of_each", "tokens", "text", "special_id"):
            setattr(self, name, getattr(tokenizer, name))


@pytest.fixture(scope="module")
def catalog(spark, data_dir) -> ModelCatalog:
    return ModelCatalog(spark, data_dir)


@pytest.fixture(scope="module")
def requests(spark) -> DataFrame:
    rows = [
        (task, prompt)
        for task in (*TEXT_CLASSIFICATION_TASKS, "other", None)
        for prompt in PROMPTS
    ]
    return table(
        spark,
        "id long, task string, prompt string",
        [(i, *row) for i, row in enumerate(rows)],
    )


def count_arrow_eval_nodes(df: DataFrame) -> int:
    return get_physical_plan(df).count("ArrowEvalPython")


@pytest.mark.parametrize("max_length", [2, 512, None])
def test_tokenizer_and_all_classifiers_share_one_worker(catalog, requests, max_length):
    models = {task: catalog[task] for task in TEXT_CLASSIFICATION_TASKS}
    fused_df, unfused_df = (
        inference.classify(requests, "prompt", tokenizer, models, max_length=max_length)
        for tokenizer in (catalog.tokenizer, ColumnTokenizer(catalog.tokenizer))
    )
    assert count_arrow_eval_nodes(fused_df) == 1
    assert_rows_equal(fused_df, rows_of(unfused_df), tolerance=0)


def test_fused_classifiers_preserve_return_types_and_batch_sizes(catalog, requests):
    def make_batch_size_model(return_type: str, batch_size: int) -> Model:
        def predict(ids: pa.Array) -> pa.Array:
            return pa.array(
                [[float(len(ids) == n_rows) for n_rows in range(6)]] * len(ids)
            )

        return Model(lambda: predict, return_type, tuple("012345"), batch_size)

    models = {
        "sentiment-analysis": make_batch_size_model("array<float>", 1),
        "other": make_batch_size_model("array<double>", 5),
    }
    scored = inference.classify(
        requests.coalesce(1), "prompt", catalog.tokenizer, models
    )
    labelled = scored.filter("label_name IS NOT NULL").select("task", "label_name")
    assert_rows_equal(labelled, [("sentiment-analysis", "1"), ("other", "5")] * 5)


def test_high_cardinality_words_are_encoded_correctly_in_bounded_memory(spark):
    path = default_tokenizer_path("byte_bpe_50k.json")
    reference = tokenizers.Tokenizer.from_file(path.removeprefix("file://"))
    encode = FileTokenizer(spark, path).encoder()()
    # Synthetic texts: unique numbered words, and unique long strings without whitespace.
    numbered = [
        " ".join(f"w{text_no}x{i} the" for i in range(250)) for text_no in range(1200)
    ]
    unspaced = [f"{'龘靐' * 400}{text_no}" for text_no in range(600)]
    batches = [
        *(numbered[start : start + 80] for start in range(0, len(numbered), 80)),
        unspaced,
        [""],
    ]
    tracemalloc.start()
    try:
        encoded = [encode(pa.array(texts)) for texts in batches]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 32 << 20
    for texts, ids in zip(batches, encoded, strict=True):
        assert ids[::20].to_pylist() == [
            enc.ids for enc in reference.encode_batch(texts[::20], False, False)
        ]


@pytest.mark.parametrize(
    "options", [{}, {"add_prefix_space": True}, {"use_regex": False}]
)
def test_cached_word_encoding_matches_full_text_encoding(spark, tmp_path, options):
    config = json.loads(
        Path(
            default_tokenizer_path("byte_bpe_50k.json").removeprefix("file://")
        ).read_bytes()
    )
    config["pre_tokenizer"] |= options
    path = tmp_path / "tokenizer.json"
    texts = make_random_texts(5000)
    path.write_text(json.dumps(config))
    encode = FileTokenizer(spark, str(path)).encoder()()
    expected = tokenizers.Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    for start in (2500, 0):
        assert encode(pa.array(texts)[start:]).to_pylist() == [
            enc.ids for enc in expected[start:]
        ]


@pytest.mark.parametrize("max_length", [2, 3, 9, 512])
def test_model_input_matches_truncated_full_encoding(catalog, max_length):
    # Synthetic texts; in the last one, the only tokens follow thousands of words that produce none.
    texts = [
        *make_random_texts(3000),
        " ".join(make_random_texts(500)),
        "\u200b " * 5000 + "the end",
    ]
    backend = tokenizing._build_word_piece_backend(catalog.vocabulary.tokens)
    cls_id, sep_id = map(catalog.tokenizer.special_id, ("[CLS]", "[SEP]"))
    full_ids = (
        catalog.vocabulary.ids[enc.ids].tolist()
        for enc in backend.encode_batch(texts, False, False)
    )
    encoded = make_input_encoder_factory(catalog.tokenizer, max_length)()(
        pa.array(texts)
    )
    assert encoded.to_pylist() == [
        [cls_id, *ids[: max_length - 2], sep_id] for ids in full_ids
    ]


def test_words_far_beyond_max_length_are_not_encoded(catalog, monkeypatch):
    original_encode = tokenizing._encode
    word_counts = []

    def encode_spy(backend, words):
        word_counts.append(len(words))
        return original_encode(backend, words)

    monkeypatch.setattr(tokenizing, "_encode", encode_spy)
    text = " ".join(f"w{i}" for i in range(50_000))
    [ids] = make_input_encoder_factory(catalog.tokenizer, 512)()(pa.array([text]))
    assert len(ids) == 512 and 0 < sum(word_counts) < 1000


def test_tokenizer_and_ner_model_share_one_worker(catalog, requests):
    fused_df, unfused_df = (
        inference.extract_entities(
            requests, "id", "prompt", col("task") == "other", tokenizer, catalog["ner"]
        )
        for tokenizer in (catalog.tokenizer, ColumnTokenizer(catalog.tokenizer))
    )
    assert count_arrow_eval_nodes(fused_df) == 1
    assert_rows_equal(fused_df, rows_of(unfused_df))


def test_prompts_are_scored_in_one_worker(spark, data_dir, folder, catalog, requests):
    assert (
        count_arrow_eval_nodes(
            scoring.score_prompts_and_save_model(spark, data_dir, folder)
        )
        == 1
    )
    fused_df, unfused_df = (
        inference.score_labels(
            requests, "prompt", tokenizer, catalog["sentiment-analysis"], 128
        )
        for tokenizer in (catalog.tokenizer, ColumnTokenizer(catalog.tokenizer))
    )
    assert_rows_equal(fused_df, rows_of(unfused_df), tolerance=0)


def test_long_texts_reduce_model_batch_size(spark, catalog):
    def count_ids(ids: pa.Array) -> pa.Array:
        return pa.array([[float(len(ids.flatten()))]] * len(ids))

    texts = spark.range(1000, numPartitions=1).selectExpr(
        "repeat('a ', 600) || id AS text"
    )
    model = Model(lambda: count_ids, "array<double>", ("n_ids",))
    scores = rows_of(inference.score_labels(texts, "text", catalog.tokenizer, model))
    assert [row["n_tokens"] for row in scores] == [512] * 1000
    assert max(row["logit"] for row in scores) <= 1 << 16
