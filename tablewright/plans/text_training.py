"""Train binary classifiers on the TF-IDF features of texts or text pairs."""

import math

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

from tablewright.functions.columns import quoted_col, columns
from tablewright.models.weights import Vocabulary
from tablewright.operators.metrics import binary_metrics
from tablewright.runtime import run_concurrently, materialize, spread
from tablewright.sources.splits import SPLIT_COLUMN, get_split, store_splits
from tablewright.sources.tables import OutputFolder
from tablewright.stages import terms
from tablewright.stages.base import load_pipeline, save_pipeline

NUM_HASH_BUCKETS = 1 << 18
MAX_STEPS = 20


def train_text_classifier(
    df: DataFrame,
    text_col: str,
    label_col: str,
    output: str,
    vocabulary: Vocabulary | None = None,
    n_slots: int = NUM_HASH_BUCKETS,
    reg_strength: float = 1.0,
) -> DataFrame:
    """Fit on the train split's rows with label 0 or 1, and score all rows with non-null text.

    Terms are subword tokens if a ``vocabulary`` is given, and otherwise words hashed into ``n_slots`` buckets.
    A term's TF-IDF weight is its count times ln((N + 1) / (d + 1)), where d of the N training texts contain it.
    Both the IDF weights and the classifier are fitted on training rows only. The classifier is a logistic
    regression whose L1 penalty drops terms that may correlate with the label only by chance; a higher
    ``reg_strength`` drops more.

    The text column is replaced by the output columns of ``stages.terms.TextScorer``. Writes ``model``,
    ``predictions`` (partitioned by split) and a per-split accuracy and F1 report to a new folder. Each text is
    tokenized only once.
    """
    if vocabulary is None:
        tf_stages = terms.build_hashing_tf_stages(
            terms.WordTermExtractor(text=text_col), n_slots
        )
    else:
        tf_stages = terms.build_subword_count_stages(
            df.sparkSession, text_col, vocabulary
        )
        n_slots = len(vocabulary.ids)
    return _train_and_predict(
        df, [text_col], label_col, output, tf_stages, n_slots, reg_strength
    )


def train_text_pair_classifier(
    df: DataFrame,
    first_col: str,
    second_col: str,
    label_col: str,
    output: str,
    n_slots: int = NUM_HASH_BUCKETS,
    reg_strength: float = 1.0,
) -> DataFrame:
    """Train like ``train_text_classifier`` on rows with both texts, using hashed ``PairTermExtractor`` terms."""
    tf_stages = terms.build_hashing_tf_stages(
        terms.PairTermExtractor(first=first_col, second=second_col), n_slots
    )
    return _train_and_predict(
        df, [first_col, second_col], label_col, output, tf_stages, n_slots, reg_strength
    )


def score_texts(df: DataFrame, model_folder: str) -> DataFrame:
    """Add the ``TextScorer`` columns to a batch or streaming DataFrame using a saved model, without a shuffle."""
    return load_pipeline(df.sparkSession, model_folder).transform(df)


def _train_and_predict(
    df: DataFrame,
    text_cols: list[str],
    label_col: str,
    output: str,
    tf_stages: list[Transformer],
    n_slots: int,
    reg_strength: float,
) -> DataFrame:
    spark = df.sparkSession
    is_labelled = quoted_col(label_col).isin(0, 1)
    out = OutputFolder.claim_new(spark, output)
    for text_col in columns(text_cols):
        df = df.filter(text_col.isNotNull())
    term_counts = materialize(
        PipelineModel(tf_stages).transform(spread(df)).drop(*text_cols, terms.TERMS)
    )
    train = (
        get_split(term_counts, "train")
        .filter(is_labelled)
        .select(terms.COUNTS, quoted_col(label_col).alias("label"))
    )
    scoring_stages = [
        *_fit_pipeline_stages(train, n_slots, reg_strength),
        terms.TextScorer(),
    ]

    def write_predictions() -> DataFrame:
        scored = store_splits(
            out, "predictions", PipelineModel(scoring_stages).transform(term_counts)
        )
        out.write_reports(
            {
                "metrics": binary_metrics(
                    scored.filter(is_labelled), SPLIT_COLUMN, label=label_col
                )
            }
        )
        return scored

    model = PipelineModel([*tf_stages, *scoring_stages])
    return run_concurrently(
        spark, write_predictions, lambda: save_pipeline(spark, model, out.path("model"))
    )[0]


def _fit_pipeline_stages(
    train: DataFrame, n_slots: int, reg_strength: float
) -> list[Transformer]:
    idf_params = {"inputCol": terms.COUNTS, "outputCol": terms.WEIGHTS}
    if not (n_texts := train.count()):
        return [
            ElementwiseProduct(scalingVec=Vectors.sparse(n_slots, {}), **idf_params)
        ]
    classifier = LogisticRegression(
        featuresCol=terms.SCALED,
        probabilityCol=terms.PROBABILITIES,
        rawPredictionCol="",
        predictionCol="",
        maxIter=MAX_STEPS,
        # The chance correlation between an unrelated term and the label scales as 1 / sqrt(n_texts).
        regParam=reg_strength / math.sqrt(n_texts),
        elasticNetParam=1.0,
    )
    normalizer = Normalizer(inputCol=terms.WEIGHTS, outputCol=terms.SCALED)
    return (
        Pipeline(stages=[IDF(**idf_params), normalizer, classifier]).fit(train).stages
    )
