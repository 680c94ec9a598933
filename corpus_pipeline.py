"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. All stages
but the last preserve the columns of ``docs``, including any extra ones. Every stage accepts an empty table.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tablewright.llm.bpe import ROUND_TRIP_COLUMNS, MergeRanks, bpe_round_trip
from tablewright.llm.decontamination import Decontaminator
from tablewright.llm.language import fit_language_model
from tablewright.llm.leak_spans import leak_spans
from tablewright.llm.line_dedup import RunThreshold, drop_repeated_runs
from tablewright.llm.queries import RANK_FILE, tokenizer_path
from tablewright.llm.simhash import SimHash
from tablewright.llm.texts import unique_column_name
from tablewright.runtime import (
    with_default_settings,
    get_session,
    materialize,
    get_shuffle_settings,
    spread,
)
from tablewright.sources.tables import read_table, table_path

MIN_UNIQUE_FRACTION = 1 / 3
# Low enough to catch a one-line boilerplate notice, but high enough to ignore headings and greetings.
MIN_DUPLICATE_RUN = RunThreshold(min_lines=3, min_chars=40)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and drop texts with no letters or no known language.

    Documents are filtered on their text, whether or not they are labeled. If none is labeled, every document
    that contains a letter is kept. Duplicate rows are kept or dropped together.
    """
    return fit_language_model(docs).keep_identified(spread(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and update ``n_chars``.

    Lines that overlap a benchmark item are preserved so that decontamination can still match the full item.
    A document with less than ``MIN_UNIQUE_FRACTION`` unique content is dropped as a near duplicate instead of
    being left as a stub. Documents with no repeated lines, including null and empty ones, are unchanged.
    Duplicate rows are treated identically.
    """
    removed_count_col = unique_column_name(docs, "_n_removed")
    n_chars = when(col(removed_count_col) == 0, col("n_chars")).otherwise(
        length("text").cast("long")
    )
    find_leaks = partial(leak_spans, benchmark=read_table(spark, sf_dir, "benchmark"))
    deduped_df = drop_repeated_runs(
        docs,
        length=MIN_DUPLICATE_RUN,
        count_col=removed_count_col,
        spared=find_leaks,
        min_own_share=MIN_UNIQUE_FRACTION,
    )
    return deduped_df.withColumn("n_chars", n_chars).drop(removed_count_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster: the document with the lowest id.

    Null and empty texts form a single cluster.
    """
    return SimHash(shingle_words=3, max_distance=3).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains an item from the ``benchmark`` table. Null and empty texts are kept.

    Duplicate rows are kept or dropped together.
    """
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).drop_leaks(
        spread(docs)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with byte-level BPE, adding ``ids``, ``n_tokens`` and the round-trip flag ``is_lossless``.

    Null and empty texts produce no ids, and duplicate rows are kept. An input column that collides with one
    of these three names is renamed by appending underscores until it is unique.
    """
    for name in ROUND_TRIP_COLUMNS:
        docs = docs.withColumnRenamed(name, unique_column_name(docs, name))
    return bpe_round_trip(
        spread(docs), MergeRanks.read(spark, tokenizer_path(RANK_FILE))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if index else docs, sf_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    options = parser.parse_args()
    spark = get_session("corpus-pipeline")
    with with_default_settings(
        spark, get_shuffle_settings(spark, table_path(options.tables, "documents"))
    ):
        run(spark, options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
