"""Train a sentence-pair classifier for paraphrase detection."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    size,
    xxhash64,
    zip_with,
)

from tablewright.models.tokenizing import SubwordTokenizer, Tokenizer
from tablewright.models.weights import Vocabulary, load_vocabulary, save_vocabulary
from tablewright.operators.metrics import binary_metrics, evaluate_outputs
from tablewright.operators.tokenization import tokenize_pairs
from tablewright.operators.training import (
    Network,
    Trainer,
    load_network,
    predict_classes,
)
from tablewright.runtime import (
    run_pipelined,
    checkpoint,
    run_concurrently,
    create_small_dataframe,
    spread,
)
from tablewright.sources import filesystem
from tablewright.sources.splits import SPLIT_COLUMN, get_split
from tablewright.sources.tables import OutputFolder

log = logging.getLogger(__name__)

N_FEATURES = 5
STEPS_PER_EPOCH = 2
ROWS_PER_BLOCK = 32
HISTORY_SCHEMA = (
    "epoch_no int, n_train long, n_validation long, n_positive long, tp long, fp long, fn long, tn long, "
    "accuracy double, f1 double, train_loss double, validation_loss double"
)


class PairTrainingResult(NamedTuple):
    """The final epoch's model (None if there was no training data) and the validation metrics per epoch."""

    network: Network | None
    history: DataFrame


def has_both_sentences() -> Column:
    return col("sentence1").isNotNull() & col("sentence2").isNotNull()


def pair_features(pairs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace both sentences with token similarity ``features`` and checkpoint the result.

    The features are the unigram and bigram overlap, each relative to the smaller and the larger set, and the
    length ratio. Nothing is fitted, so there is no data leakage between splits.
    """

    def scaled_ratio(numerator: Column, denominator: Column) -> Column:
        """Scale the ratio to [-2, 2], since centred features converge in fewer steps."""
        return 4 * numerator / greatest(denominator, lit(1)) - 2

    def overlap_features(first: Column, second: Column) -> list[Column]:
        sizes = size(array_distinct(first)), size(array_distinct(second))
        n_shared = size(array_intersect(first, second))
        return [
            scaled_ratio(n_shared, least(*sizes)),
            scaled_ratio(n_shared, greatest(*sizes)),
        ]

    def hash_bigrams(ids: Column) -> Column:
        return zip_with(
            ids, F.slice(ids, 2, size(ids)), lambda left, right: xxhash64(left, right)
        )

    first = col("first_ids")
    second = col("second_ids")
    lengths = size(first), size(second)
    features = array(
        *overlap_features(first, second),
        *overlap_features(col("first_neighbours"), col("second_neighbours")),
        scaled_ratio(least(*lengths), greatest(*lengths)),
    )
    tokenized = tokenize_pairs(
        spread(pairs.filter(has_both_sentences())), "sentence1", "sentence2", tokenizer
    )
    with_bigrams = tokenized.withColumns(
        {
            "first_neighbours": hash_bigrams(first),
            "second_neighbours": hash_bigrams(second),
        }
    )
    return checkpoint(
        with_bigrams.select(
            "pair_id", SPLIT_COLUMN, "label_no", features.alias("features")
        )
    )


def filter_labelled(examples: DataFrame) -> DataFrame:
    return examples.filter(col("label_no").isin(0, 1))


def train_pairs(
    examples: DataFrame,
    epochs: int = 3,
    seed: int = 0,
    checkpoints: str | None = None,
    validate: bool = True,
) -> PairTrainingResult:
    """Fit on the labelled train rows of ``pair_features``, evaluating on the validation split after each epoch.

    Each epoch is evaluated while the next one trains. If a ``checkpoints`` folder is given, training resumes
    after the last completed epoch saved there.
    """
    spark = examples.sparkSession
    train = get_split(filter_labelled(examples), "train")
    trainer = Trainer([N_FEATURES, 2], STEPS_PER_EPOCH, ROWS_PER_BLOCK, seed)

    def evaluate_epoch(
        epoch_no: int, network: Network
    ) -> tuple[int, Network, Row | None]:
        if metrics := (
            _compute_validation_metrics(examples, network) if validate else None
        ):
            log.info("Epoch %d: %s", epoch_no, metrics.asDict())
        return epoch_no, network, metrics

    trained_epochs = (
        () if train.isEmpty() else trainer.epochs(train, epochs, checkpoints)
    )
    results = run_pipelined(
        spark, (partial(evaluate_epoch, *epoch) for epoch in trained_epochs)
    )
    history = [(epoch_no, *metrics) for epoch_no, _, metrics in results if metrics]
    return PairTrainingResult(
        results[-1][1] if results else None,
        create_small_dataframe(spark, history, HISTORY_SCHEMA),
    )


def _compute_validation_metrics(examples: DataFrame, network: Network) -> Row | None:
    eval_df = filter_labelled(examples).filter(
        col(SPLIT_COLUMN).isin("train", "validation")
    )
    extra_aggs = [count("*").alias("n_pairs"), avg("loss").alias("loss")]
    metrics = binary_metrics(
        evaluate_outputs(predict_classes(eval_df, network)),
        SPLIT_COLUMN,
        more=extra_aggs,
    )
    by_split = {row[SPLIT_COLUMN]: row for row in metrics.collect()}
    if "validation" not in by_split:
        return None
    train = by_split["train"]
    validation = by_split["validation"]
    return Row(
        n_train=train.n_pairs,
        n_validation=validation.n_pairs,
        n_positive=validation.tp + validation.fn,
        **{
            name: validation[name]
            for name in ("tp", "fp", "fn", "tn", "accuracy", "f1")
        },
        train_loss=train.loss,
        validation_loss=validation.loss,
    )


def with_probability(
    examples: DataFrame, network: Network | None, output_col: str = "probability"
) -> DataFrame:
    """Add the probability that each pair is a paraphrase. Return an empty DataFrame if there is no model."""
    if network is None:
        return examples.withColumn(output_col, lit(None).cast("double")).limit(0)
    return predict_classes(examples, network).select(
        *examples.columns, col("probabilities")[1].alias(output_col)
    )


def train_pair_classifier(
    pairs: DataFrame,
    vocabulary: Vocabulary,
    output: str,
    epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Train on the labelled train pairs, validating after each epoch, and score test pairs with both sentences.

    Writes ``unusable``, ``model`` with its vocabulary, ``predictions`` and a validation metrics report.
    """
    spark = pairs.sparkSession
    out = OutputFolder.claim(spark, output)
    examples = pair_features(pairs, SubwordTokenizer(vocabulary))
    network, history = train_pairs(examples, epochs, seed)
    scored = with_probability(get_split(examples, "test"), network).selectExpr(
        "pair_id", "label_no", "probability", "int(probability > 0.5) AS predicted_no"
    )

    def save_model() -> None:
        if network is not None:
            save_vocabulary(spark, out.path("model"), vocabulary)
            network.write().overwrite().save(out.path("model", "network"))

    predictions, *_ = run_concurrently(
        spark,
        lambda: out.write("predictions", scored),
        lambda: out.store("unusable", pairs.filter(~has_both_sentences())),
        lambda: out.write_reports({"validation": history.coalesce(1)}),
        save_model,
    )
    return predictions


def score_pairs(pairs: DataFrame, model_folder: str) -> DataFrame:
    """Return each complete pair's ``probability`` using the ``model`` saved by ``train_pair_classifier``."""
    spark = pairs.sparkSession
    network = load_network(spark, filesystem.join(model_folder, "network"))
    examples = pair_features(
        pairs, SubwordTokenizer(load_vocabulary(spark, model_folder))
    )
    return with_probability(examples, network).drop("features")
