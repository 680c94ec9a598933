"""Queries that train classifiers on the specimen, account, image and sentence pair datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, size

from tablewright.functions.logits import label_name
from tablewright.models.tokenizing import SubwordTokenizer
from tablewright.models.weights import load_vocabulary
from tablewright.operators.images import SMALL_RGB_IMAGE_FORMAT, validate_images
from tablewright.plans import image_training, pair_training, text_training
from tablewright.plans.pair_training import (
    filter_labelled,
    pair_features,
    train_pairs,
    with_probability,
)
from tablewright.plans.table_models import (
    fit_table_model,
    score_new_rows,
    train_on_categories,
)
from tablewright.plans.table_training import (
    classify_table,
    fit_and_save_classifier,
    prepare_table,
    train_table_classifier,
)
from tablewright.queries.datasets import ROW_ID, accounts, load
from tablewright.runtime import run_concurrently, create_small_dataframe
from tablewright.sources import filesystem
from tablewright.sources.splits import SPLIT_COLUMN, get_split
from tablewright.sources.tables import OutputFolder

SUGGESTED_LABELS = (
    "image_id long, label_no int, predicted_name string, probability double"
)
ACCOUNT_FEATURES = ["home_branch", "checking", "savings", "visits", "credit_limit"]
WIDE_ACCOUNT_FEATURES = ["account", "home_branch", "url", "birthday"]


def _load_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = filter_labelled(load(spark, data_dir, "sentence_pairs")).filter(
        "split_name IN ('train', 'validation')"
    )
    return pair_features(pairs, SubwordTokenizer(load_vocabulary(spark, data_dir)))


def _load_second_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "sentence_pairs").drop("sentence1")


def train_specimen_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode and split the labelled specimens, fit on the train split, and predict on all three splits."""
    out = OutputFolder.for_job(spark, "train_specimen_classifier", output)
    prepared_table = prepare_table(
        load(spark, data_dir, "specimens"), "specimen_id", "class_name", out.root
    )
    return train_table_classifier(prepared_table, out.root)


def predict_unlabelled_specimens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a classifier on the labelled specimens, then score the rest using only the saved artifacts.

    Specimens with a category not seen in the labelled data get no prediction and are quarantined.
    """
    out = OutputFolder.for_job(spark, "predict_unlabelled_specimens", output)
    specimens = load(spark, data_dir, "specimens")
    model_dir = out.path("classifier")
    fit_and_save_classifier(specimens, "specimen_id", "class_name", model_dir)
    unlabelled = specimens.filter(col("class_name").isNull()).drop("class_name")
    predictions = classify_table(unlabelled, "specimen_id", model_dir)
    write_result = out.write_screened(
        "predictions", predictions, size("unknown_columns") == 0
    )
    return write_result.all_rows().select(
        "specimen_id", "predicted_name", "probability", "unknown_columns"
    )


def prepare_and_score_new_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save an imputation, encoding and tier classification pipeline to ``model``, and score rows with no tier.

    Missing values are imputed from the training statistics. Rows with an unseen branch are quarantined.
    """
    out = OutputFolder.for_job(spark, "prepare_and_score_new_accounts", output)
    accounts_df = accounts(spark, data_dir).select(ROW_ID, *ACCOUNT_FEATURES, "tier")
    fit_table_model(accounts_df, "tier", ACCOUNT_FEATURES, out.path("model"))
    scored = score_new_rows(
        accounts_df.filter("tier IS NULL").drop("tier"),
        out.path("model"),
        out.path("scored"),
    )
    return scored.all_rows().selectExpr(
        *(
            ROW_ID,
            *ACCOUNT_FEATURES,
            "missing_columns",
            "size(unknown_columns) > 0 AS is_unknown",
        ),
        *("predicted_name AS predicted_tier", "probability"),
    )


def train_on_wide_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a tier classifier on high-cardinality features (account, branch, URL, birthday) and score all splits."""
    out = OutputFolder.for_job(spark, "train_on_wide_categories", output)
    scored = train_on_categories(
        accounts(spark, data_dir), ROW_ID, "tier", WIDE_ACCOUNT_FEATURES, out.root
    )
    return scored.selectExpr(
        ROW_ID,
        "tier",
        SPLIT_COLUMN,
        "n_features",
        "positions",
        "predicted_name AS predicted_tier",
        "probability",
    )


def train_text_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on the subword tokens of each pair's second sentence and score all splits."""
    out = OutputFolder.for_job(spark, "train_text_classifier", output)
    pairs = _load_second_sentences(spark, data_dir)
    vocabulary = load_vocabulary(spark, data_dir)
    scored = text_training.train_text_classifier(
        pairs, "sentence2", "label_no", out.root, vocabulary
    )
    return scored.withColumnRenamed("term_ids", "token_ids")


def train_on_hashed_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train like ``train_text_classifier``, using feature hashing on whole words instead of a vocabulary."""
    out = OutputFolder.for_job(spark, "train_on_hashed_words", output)
    pairs = _load_second_sentences(spark, data_dir)
    return text_training.train_text_classifier(pairs, "sentence2", "label_no", out.root)


def train_pairs_on_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on the shared and differing words of each sentence pair."""
    out = OutputFolder.for_job(spark, "train_pairs_on_words", output)
    pairs = load(spark, data_dir, "sentence_pairs")
    return text_training.train_text_pair_classifier(
        pairs, "sentence1", "sentence2", "label_no", out.root
    )


def train_image_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the valid training images for five epochs and predict on the valid test images."""
    out = OutputFolder.for_job(spark, "train_image_classifier", output)
    images = load(spark, data_dir, "labelled_images")
    return image_training.train_image_classifier(
        images, SMALL_RGB_IMAGE_FORMAT, out.root
    )


def suggest_image_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Suggest a class for each readable image without a valid label, using a saved and reloaded classifier.

    Returns ``image_id``, the original ``label_no``, ``predicted_name`` and ``probability``. The result is
    empty if there is no training data.
    """
    out = OutputFolder.for_job(spark, "suggest_image_labels", output)
    images = load(spark, data_dir, "labelled_images")
    training_dir = out.new_path("training")
    image_training.train_image_classifier(images, SMALL_RGB_IMAGE_FORMAT, training_dir)
    if not filesystem.exists(
        spark, model_dir := filesystem.join(training_dir, "model")
    ):
        return create_small_dataframe(spark, [], SUGGESTED_LABELS)
    unlabelled = validate_images(images, SMALL_RGB_IMAGE_FORMAT).filter(
        "status = 'bad_label'"
    )
    scored = image_training.classify_images(
        unlabelled, SMALL_RGB_IMAGE_FORMAT, model_dir, ["image_id", "label_no"]
    )
    predicted_name = label_name(
        col("predicted_no"), SMALL_RGB_IMAGE_FORMAT.classes
    ).alias("predicted_name")
    probability = array_max("probabilities").alias("probability")
    return out.write(
        "suggestions",
        scored.select("image_id", "label_no", predicted_name, probability),
    )


def train_pair_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the paraphrase classifier for three epochs, save it, and predict on every valid test pair."""
    out = OutputFolder.for_job(spark, "train_pair_classifier", output)
    pairs = load(spark, data_dir, "sentence_pairs")
    return pair_training.train_pair_classifier(
        pairs, load_vocabulary(spark, data_dir), out.root
    )


def train_pairs_by_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the paraphrase classifier for three epochs; return per-epoch losses, confusion counts, accuracy and F1."""
    return train_pairs(_load_pair_features(spark, data_dir)).history


def resume_training_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stop training after one epoch, resume from ``checkpoints``, and compare with an uninterrupted run.

    The resumed run shares only the input tables and the checkpoint directory with the other runs. Returns
    each validation pair's probability under the stopped, resumed and uninterrupted models.
    """
    checkpoint_dir = OutputFolder.for_job(
        spark, "resume_training_after_stop", output
    ).path("checkpoints")
    examples = _load_pair_features(spark, data_dir)
    stopped_run, baseline_run, reloaded_examples = run_concurrently(
        spark,
        lambda: train_pairs(examples, 1, checkpoints=checkpoint_dir, validate=False),
        lambda: train_pairs(examples, 3, validate=False),
        lambda: _load_pair_features(spark, data_dir),
    )
    resumed_run = train_pairs(
        reloaded_examples, 3, checkpoints=checkpoint_dir, validate=False
    )
    scored = get_split(examples, "validation").select("pair_id", "label_no", "features")
    for name, run in {
        "at_stop": stopped_run,
        "resumed": resumed_run,
        "straight": baseline_run,
    }.items():
        scored = with_probability(scored, run.network, f"probability_{name}")
    return scored.drop("features")
