"""Queries that tokenize, encode and batch prompts, sentence pairs and documents."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from tablewright.functions.text import words
from tablewright.functions.tokens import PAD
from tablewright.models.tokenizing import (
    FileTokenizer,
    SubwordTokenizer,
    Tokenizer,
    default_tokenizer_path,
)
from tablewright.models.weights import load_vocabulary
from tablewright.operators import collation, tokenization
from tablewright.operators.cleaning import truncate_chars
from tablewright.operators.mapping import ColumnLists, map_batches
from tablewright.operators.splitting import assign_batches, shuffled_batches
from tablewright.plans.pair_training import has_both_sentences, filter_labelled
from tablewright.queries.datasets import documents, load, prompts
from tablewright.runtime import materialize, spread
from tablewright.sources.splits import SPLIT_COLUMN, get_split, store_splits
from tablewright.sources.tables import OutputFolder

MAX_PROMPT_CHARS = 128
MAX_PROMPT_TOKENS = 128
PAIR_BATCH_SIZE = 8
PAIR_EPOCHS = 3
UNLABELLED = -1
MODEL_INPUTS = ["input_ids", "token_type_ids", "attention_mask"]
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"


def _load_complete_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "sentence_pairs").filter(has_both_sentences())


def _encode_pairs(pairs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    encoded = tokenization.encode_pairs(pairs, "sentence1", "sentence2", tokenizer)
    return encoded.drop("sentence1", "sentence2").withColumnRenamed(
        "label_no", "labels"
    )


def _load_tokenizer(spark: SparkSession, data_dir: str) -> SubwordTokenizer:
    return SubwordTokenizer(load_vocabulary(spark, data_dir))


def tokenize_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prompt's subword tokens and token IDs, without special tokens, padding or truncation."""
    tokenized = tokenization.tokenize(
        prompts(spark, data_dir), "prompt", _load_tokenizer(spark, data_dir)
    )
    return tokenized.select("request_id", "tokens", "token_ids")


def look_up_word_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each prompt into words and look up their IDs, mapping out-of-vocabulary words to ``[UNK]``."""
    tokenized = prompts(spark, data_dir).select(
        "request_id", words(col("prompt")).alias("tokens")
    )
    return tokenized.withColumn(
        "token_ids", _load_tokenizer(spark, data_dir).look_up(col("tokens"))
    )


def compare_tokenizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare word, character and subword tokenization by vocabulary size, sequence length and unknown tokens."""
    return tokenization.compare_tokenizations(
        spread(load(spark, data_dir, "sentence_pairs")),
        ["sentence1", "sentence2"],
        _load_tokenizer(spark, data_dir),
        load(spark, data_dir, "vocabulary"),
    )


def truncate_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate prompts to ``MAX_PROMPT_CHARS`` code points, adding the original length and a truncation flag."""
    return truncate_chars(
        prompts(spark, data_dir), "prompt", MAX_PROMPT_CHARS, "short_prompt"
    ).drop("prompt")


def encode_and_pad_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all prompts and pad them to a common length of at most ``MAX_PROMPT_TOKENS``."""
    tokenizer = _load_tokenizer(spark, data_dir)
    encoded = tokenization.encode(
        prompts(spark, data_dir), "prompt", tokenizer, MAX_PROMPT_TOKENS
    )
    return collation.pad(
        encoded.select("request_id", "n_tokens", *MODEL_INPUTS),
        tokenizer.special_id(PAD),
    )


def encode_sentence_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode each pair as one unpadded sequence with segment IDs and write the result to ``encoded`` by split."""
    out = OutputFolder.for_job(spark, "encode_sentence_pairs", output)
    encoded = _encode_pairs(
        spread(_load_complete_pairs(spark, data_dir)), _load_tokenizer(spark, data_dir)
    )
    return store_splits(out, "encoded", encoded.drop("n_tokens"))


def decode_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each encoded pair back to tokens and text, for inspecting the model input."""
    tokenizer = _load_tokenizer(spark, data_dir)
    decoded = tokenization.decode(
        _encode_pairs(spread(_load_complete_pairs(spark, data_dir)), tokenizer),
        tokenizer,
    )
    return decoded.select("pair_id", "tokens", "decoded", "decoded_plain")


def collate_validation_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collate the validation pairs in order into batches of eight, each padded to its longest sequence."""
    tokenizer = _load_tokenizer(spark, data_dir)
    pairs = get_split(_load_complete_pairs(spark, data_dir), "validation")
    batched = assign_batches(pairs, PAIR_BATCH_SIZE, "pair_id")
    list_columns = {
        "pair_ids": col("pair_id"),
        "labels": coalesce("labels", lit(UNLABELLED)),
    }
    return collation.collate(
        _encode_pairs(batched, tokenizer), tokenizer.special_id(PAD), list_columns
    )


def collate_training_batches(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Build three epochs of shuffled training batches, each padded to its longest sequence.

    The result is written to ``batches``, partitioned by epoch. Only the IDs are shuffled into batches, so
    each pair is tokenized once for all epochs.
    """
    out = OutputFolder.for_job(spark, "collate_training_batches", output)
    tokenizer = _load_tokenizer(spark, data_dir)
    pairs = filter_labelled(get_split(_load_complete_pairs(spark, data_dir), "train"))
    batch_assignments = shuffled_batches(
        pairs.select("pair_id"), "pair_id", PAIR_BATCH_SIZE, PAIR_EPOCHS, seed
    )
    # Hint a sort-merge join: Spark estimates size from the source text, but the encodings are many times larger.
    encoded = (
        _encode_pairs(pairs, tokenizer)
        .select("pair_id", "labels", "n_tokens", *MODEL_INPUTS)
        .hint("merge")
    )
    examples = batch_assignments.join(encoded, "pair_id")
    batches = collation.pad_per_batch(
        examples, tokenizer.special_id(PAD), ["epoch_no", "batch_no"]
    )
    return out.write("batches", batches, ["epoch_no"])


def batch_plan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's batch count, step count for three epochs, and padding tokens saved by dynamic padding."""
    encoded = _encode_pairs(
        spread(_load_complete_pairs(spark, data_dir)), _load_tokenizer(spark, data_dir)
    )
    lengths = materialize(encoded.select("pair_id", SPLIT_COLUMN, "n_tokens"))
    batched = assign_batches(lengths, PAIR_BATCH_SIZE, "pair_id", SPLIT_COLUMN)
    return collation.summarize_batches(
        batched, SPLIT_COLUMN, PAIR_EPOCHS
    ).withColumnRenamed("n_examples", "n_pairs")


def encode_corpus_with_tokenizer_file(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode each full document with a tokenizer file, then decode the token IDs back to text."""
    tokenizer = FileTokenizer(
        spark, tokenizer_path or default_tokenizer_path(DEFAULT_TOKENIZER_FILE)
    )
    token_ids = col("token_ids")
    return (
        spread(documents(spark, data_dir))
        .select("doc_id", tokenizer.ids(col("text")).alias("token_ids"))
        .withColumns(
            {"n_tokens": size(token_ids), "decoded": tokenizer.text(token_ids)}
        )
    )


def count_words(batch: ColumnLists) -> ColumnLists:
    """Count the words in each sentence of a pair and the distinct words they share."""
    sentence1_words, sentence2_words = (
        [
            None if sentence is None else re.findall(r"[^ \t\n\r]+", sentence)
            for sentence in batch[name]
        ]
        for name in ("sentence1", "sentence2")
    )
    return {
        "n_words1": [
            None if words1 is None else len(words1) for words1 in sentence1_words
        ],
        "n_words2": [
            None if words2 is None else len(words2) for words2 in sentence2_words
        ],
        "n_shared": [
            None if words1 is None or words2 is None else len(set(words1) & set(words2))
            for words1, words2 in zip(sentence1_words, sentence2_words, strict=True)
        ],
    }


def map_pair_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add word count columns to the pairs of all splits by applying the Python function ``count_words`` in batches."""
    return map_batches(
        load(spark, data_dir, "sentence_pairs"),
        make_function=lambda: count_words,
        new_columns="n_words1 int, n_words2 int, n_shared int",
        inputs=["sentence1", "sentence2"],
    )
