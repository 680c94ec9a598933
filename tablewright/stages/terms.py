"""Text pipeline stages that extract terms for MLlib to count and convert its output vectors to plain columns."""

from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_union,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from tablewright.functions.columns import quoted_col
from tablewright.functions.vectors import sparse_entries
from tablewright.models.tokenizing import SubwordTokenizer
from tablewright.models.weights import Vocabulary
from tablewright.stages.base import Stage, TableStage, make_param

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
TERMS = "_terms"
TOKEN_IDS = "_token_ids"
COUNTS = "_counts"
WEIGHTS = "_weights"
SCALED = "_scaled"
PROBABILITIES = "_probabilities"
OVERLAP_BUCKETS = 10


class SubwordTermExtractor(TableStage, Transformer):
    """Tokenizes the full text into subword IDs using the vocabulary in ``table``. Null is treated as empty."""

    text = make_param("text", "the column to read")

    def _transform(self, df: DataFrame) -> DataFrame:
        tokenizer = SubwordTokenizer(Vocabulary.from_table(self.table))
        tokenized_df = df.withColumn(
            TERMS, tokenizer.ids(coalesce(quoted_col(self.get("text")), lit("")))
        )
        distinct_ids = sort_array(array_distinct(TERMS))
        return tokenized_df.withColumns(
            {TERMS: col(TERMS).cast("array<string>"), TOKEN_IDS: distinct_ids}
        )


class WordTermExtractor(Stage, Transformer):
    """Tokenizes the full text into lowercase alphanumeric words. Null is treated as empty."""

    text = make_param("text", "the column to read")

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(TERMS, _words(self.get("text")))


class PairTermExtractor(Stage, Transformer):
    """Extracts the distinct words of a text pair, prefixed by where they occur: ``both``, ``first`` or ``second``.

    This lets a linear model learn that "not" matters when only one text contains it. Two extra terms encode
    the Jaccard similarity of the texts' words and of their bigrams, in tenths. Null is treated as empty.
    """

    first = make_param("first", "the column of one text")
    second = make_param("second", "the column of the other")

    def _transform(self, df: DataFrame) -> DataFrame:
        def add_prefix(prefix: str, words: Column) -> Column:
            return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

        def jaccard_bucket(left: Column, right: Column) -> Column:
            n_shared = size(array_intersect(left, right))
            n_union = size(array_union(left, right))
            return array_compact(
                array(try_divide(OVERLAP_BUCKETS * n_shared, n_union).cast("int"))
            )

        def hash_bigrams(words: Column) -> Column:
            n_bigrams = greatest(size(words) - 1, lit(0))
            left_words = F.slice(words, 1, n_bigrams)
            right_words = F.slice(words, 2, n_bigrams)
            return zip_with(
                left_words, right_words, lambda left, right: xxhash64(left, right)
            )

        first, second = col("_first"), col("_second")
        terms = concat(
            add_prefix("both", array_intersect(first, second)),
            add_prefix("first", array_except(first, second)),
            add_prefix("second", array_except(second, first)),
            add_prefix("words", jaccard_bucket(first, second)),
            add_prefix(
                "neighbours", jaccard_bucket(hash_bigrams(first), hash_bigrams(second))
            ),
        )
        word_cols = {
            "_first": _words(self.get("first")),
            "_second": _words(self.get("second")),
        }
        return df.withColumns(word_cols).withColumn(TERMS, terms).drop(*word_cols)


class TextScorer(Stage, Transformer):
    """Adds each text's ascending ``term_ids``, their ``weights``, ``probability`` and ``predicted_no``.

    A term's ID is its token ID if available, otherwise its hash bucket index. The last two columns are null
    if the pipeline has no classifier.
    """

    def _transform(self, df: DataFrame) -> DataFrame:
        indices, weights = sparse_entries(col(WEIGHTS))
        probability = (
            vector_to_array(col(PROBABILITIES))[1]
            if PROBABILITIES in df.columns
            else lit(None)
        )
        outputs = {
            "term_ids": (
                col(TOKEN_IDS)
                if TOKEN_IDS in df.columns
                else indices.cast("array<long>")
            ),
            "weights": weights,
            "probability": probability.cast("double"),
        }
        scored_df = df.withColumns(outputs).withColumn(
            "predicted_no", expr("int(probability > 0.5)")
        )
        return scored_df.drop(TERMS, TOKEN_IDS, COUNTS, WEIGHTS, SCALED, PROBABILITIES)


def build_subword_count_stages(
    spark: SparkSession, text_col: str, vocabulary: Vocabulary
) -> list[Transformer]:
    """Build stages that count subword tokens, with one feature per vocabulary token."""
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, vocabulary.ids.tolist())), TERMS, COUNTS
    )
    return [
        SubwordTermExtractor(text=text_col).holding(
            vocabulary.to_table(spark).coalesce(1)
        ),
        vectorizer,
    ]


def build_hashing_tf_stages(
    term_extractor: Transformer, n_features: int
) -> list[Transformer]:
    """Build stages that count terms by feature hashing, which needs no vocabulary and bounds the model size."""
    return [
        term_extractor,
        HashingTF(inputCol=TERMS, outputCol=COUNTS, numFeatures=n_features),
    ]


def _words(name: str) -> Column:
    return regexp_extract_all(
        lower(coalesce(quoted_col(name), lit(""))), lit(WORD_PATTERN), 0
    )
