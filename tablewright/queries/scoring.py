"""Batch inference on requests, documents and images, using the stored models or a caller-supplied catalog."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.models.catalog import GENERATION_TASKS, ModelCatalog
from tablewright.models.model import Model
from tablewright.models.text import text_classifier
from tablewright.models.tokenizing import SubwordTokenizer
from tablewright.models.vision import convolutional_classifier
from tablewright.models.weights import load_model, load_weights, save_model
from tablewright.operators import inference
from tablewright.operators.cleaning import truncate_chars
from tablewright.operators.images import SMALL_RGB_IMAGE_FORMAT, filter_readable_images
from tablewright.plans.requests import run_requests
from tablewright.plans.tasks import (
    REQUEST_KEY,
    MEDIA_CLASSIFICATION_TASKS,
    TEXT_CLASSIFICATION_TASKS,
    TaskRunner,
)
from tablewright.queries.datasets import documents, load
from tablewright.runtime import run_concurrently, spread
from tablewright.sources.tables import OutputFolder

MAX_PROMPT_CHARS = 1000
MAX_PROMPT_TOKENS = 128


def _create_text_runner(
    spark: SparkSession, data_dir: str, models: ModelCatalog | None
) -> TaskRunner:
    return TaskRunner(
        load(spark, data_dir, "task_requests"), models or ModelCatalog(spark, data_dir)
    )


def _create_media_runner(
    spark: SparkSession, data_dir: str, models: ModelCatalog | None
) -> TaskRunner:
    requests, files = (
        load(spark, data_dir, name) for name in ("task_requests", "media_files")
    )
    return TaskRunner(requests, models or ModelCatalog(spark, data_dir), files)


def classify_prompts(
    spark: SparkSession, data_dir: str, models: ModelCatalog | None = None
) -> DataFrame:
    """The best label and its score for each sentiment and text-classification request."""
    return _create_text_runner(spark, data_dir, models).classify_prompts(
        *TEXT_CLASSIFICATION_TASKS
    )


def extract_features(
    spark: SparkSession, data_dir: str, models: ModelCatalog | None = None
) -> DataFrame:
    """A hidden state per token and a pooled vector for each feature-extraction request."""
    return _create_text_runner(spark, data_dir, models).extract_features(
        "feature-extraction"
    )


def zero_shot_classify(
    spark: SparkSession, data_dir: str, models: ModelCatalog | None = None
) -> DataFrame:
    """Score and rank each zero-shot request's candidate labels against its prompt."""
    return _create_text_runner(spark, data_dir, models).rank_labels(
        "zero-shot-classification"
    )


def fill_mask_top_k(
    spark: SparkSession, data_dir: str, models: ModelCatalog | None = None
) -> DataFrame:
    """Return the top-k tokens for every mask in each fill-mask request, with the completed text."""
    return _create_text_runner(spark, data_dir, models).fill_masks("fill-mask")


def tag_entities(
    spark: SparkSession, data_dir: str, models: ModelCatalog | None = None
) -> DataFrame:
    """Return the named entities in each NER request, per token or merged according to its settings."""
    return _create_text_runner(spark, data_dir, models).tag_entities("ner")


def answer_questions(
    spark: SparkSession, data_dir: str, models: ModelCatalog | None = None
) -> DataFrame:
    """Extract the highest-scoring answer span of at most 15 tokens from each question's passage."""
    return _create_text_runner(spark, data_dir, models).answer_questions(
        "question-answering"
    )


def generate_text(
    spark: SparkSession, data_dir: str, models: ModelCatalog | None = None
) -> DataFrame:
    """Generate the requested number of sequences for each generation, summarization and translation request."""
    return _create_text_runner(spark, data_dir, models).generate_text(*GENERATION_TASKS)


def classify_media(
    spark: SparkSession, data_dir: str, models: ModelCatalog | None = None
) -> DataFrame:
    """Return the top label and its score for the file referenced by each image or audio classification request."""
    return _create_media_runner(spark, data_dir, models).classify_media(
        *MEDIA_CLASSIFICATION_TASKS
    )


def run_task_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    models: ModelCatalog | None = None,
) -> DataFrame:
    """Assign each request a status, route it, and write the results of every task that has a model."""
    out = OutputFolder.for_job(spark, "run_task_requests", output)
    runner = _create_media_runner(spark, data_dir, models)
    requests = run_requests(runner.requests, runner.files, runner.models, out.root)
    return requests.select(REQUEST_KEY, "task", "modality", "status")


def score_images(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Return class probabilities and the predicted class for each readable image, using the stored CNN by default."""
    if model is None:
        layers = load_weights(spark, data_dir)
        conv_layers = [layers["conv1"], layers["conv2"]]
        dense_layers = [layers["fc1"], layers["fc2"], layers["fc3"]]
        model = convolutional_classifier(
            SMALL_RGB_IMAGE_FORMAT, conv_layers, dense_layers
        )
    images = filter_readable_images(
        load(spark, data_dir, "labelled_images"), SMALL_RGB_IMAGE_FORMAT
    )
    scored = inference.predict(spread(images), model, "pixels")
    return scored.select("image_id", "probabilities", "predicted_no", "predicted_name")


def score_prompts_and_save_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return logits and probabilities for each truncated sentiment prompt, and save the classifier to ``model``."""
    out = OutputFolder.for_job(spark, "score_prompts_and_save_model", output)
    layers, vocabulary = load_model(spark, data_dir)
    requests = _create_text_runner(spark, data_dir, None).prompts("sentiment-analysis")
    prompts = truncate_chars(requests, "prompt", MAX_PROMPT_CHARS)
    run_concurrently(
        spark,
        lambda: out.write_reports(
            {"cut_prompts": prompts.filter("was_cut").select(REQUEST_KEY, "n_chars")}
        ),
        lambda: save_model(
            spark, out.path("model"), {"sentiment": layers["sentiment"]}, vocabulary
        ),
    )
    tokenizer = SubwordTokenizer(vocabulary)
    model = text_classifier(vocabulary, layers["sentiment"])
    scores = inference.score_labels(
        prompts, "prompt", tokenizer, model, MAX_PROMPT_TOKENS
    )
    return scores.select(REQUEST_KEY, "label_name", "n_tokens", "logit", "probability")


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the topic model, then score each document using only the saved artifacts."""
    model_dir = OutputFolder.for_job(spark, "score_with_saved_model", output).path(
        "model"
    )
    layers, vocabulary = load_model(spark, data_dir)
    save_model(spark, model_dir, {"topic": layers["topic"]}, vocabulary)
    scores = score_texts(spread(documents(spark, data_dir)), "text", model_dir)
    return scores.select("doc_id", "label_name", "logit", "probability", "is_top")


def score_texts(df: DataFrame, text: str, model_dir: str) -> DataFrame:
    """Run ``score_labels`` on a text column using the classifier saved in ``model_dir``."""
    layers, vocabulary = load_model(df.sparkSession, model_dir)
    [head] = layers.values()
    return inference.score_labels(
        df, text, SubwordTokenizer(vocabulary), text_classifier(vocabulary, head)
    )
