"""Predefined jobs that each apply one corpus operator to a full table and return per-row results."""

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from tablewright.llm.bpe import MergeRanks, summarize_round_trip
from tablewright.llm.decontamination import Decontaminator
from tablewright.llm.fill_in_middle import FillInMiddle
from tablewright.llm.grouping import digest_ids
from tablewright.llm.kd_search import KDIndex, quantize
from tablewright.llm.language import fit_language_model
from tablewright.llm.line_dedup import drop_repeated_runs
from tablewright.llm.main_text import extract_main_text
from tablewright.llm.piece_model import PieceModel
from tablewright.llm.pii import PII_KINDS, find_pii
from tablewright.llm.prefix_trie import PrefixTrie
from tablewright.llm.sentence_pieces import piece_decode, piece_encode
from tablewright.llm.simhash import SimHash
from tablewright.llm.texts import sanitized_text
from tablewright.llm.token_files import write_token_files
from tablewright.llm.tokenizer_files import make_file_encoder_factory
from tablewright.llm.toxicity import fit_toxicity_model
from tablewright.models.tokenizing import default_tokenizer_path
from tablewright.runtime import materialize, new_scratch_path, spread, task_count
from tablewright.sources import filesystem
from tablewright.sources.tables import read_table, table_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
VECTOR_SCALE = 256
QUERY_EVERY = 50
N_NEIGHBOURS = 5
TOXIC_FROM = 0.5
LABELS_PER_CLASS = 3_000


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, defaulting to the local ``TOKENIZER_DIR``."""
    return (
        filesystem.join(tokenizer_dir, name)
        if tokenizer_dir
        else default_tokenizer_path(name)
    )


def encode_and_decode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded bytes."""
    ranks = MergeRanks.read(spark, tokenizer_path(RANK_FILE, tokenizer_dir))

    def sha256(values: pa.BinaryArray) -> pa.Array:
        return pa.array(
            [hashlib.sha256(value).hexdigest() for value in values.to_pylist()]
        )

    def summarize_batch(
        _: pa.Array, ids: pa.Array, decoded: pa.Array
    ) -> dict[str, pa.Array]:
        serialized_ids = pc.binary_join(ids.cast(pa.list_(pa.string())), " ").cast(
            pa.binary()
        )
        n_tokens = ids.value_lengths().cast(pa.int64())
        return {
            "n_tokens": n_tokens,
            "ids_sha256": sha256(serialized_ids),
            "decoded_sha256": sha256(decoded),
        }

    output_schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return summarize_round_trip(
        _texts(spark, data_dir), ranks, summarize_batch, output_schema
    ).drop("text")


def store_and_reread_tokens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token shards, then read back each document's offset, length and checksum."""
    encoder_factory = make_file_encoder_factory(
        spark, tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    documents = read_table(spark, data_dir, "documents")
    output_dir = output or new_scratch_path(spark, "tokens")
    n_tasks = task_count(
        spark, filesystem.get_size_bytes(spark, table_path(data_dir, "documents"))
    )
    token_files = write_token_files(
        documents,
        output_dir,
        encoder_factory,
        end_id=END_OF_DOCUMENT,
        min_ranges=n_tasks,
    )
    return token_files.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(spread(read_table(spark, data_dir, "pages")))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), VECTOR_SCALE).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    index = KDIndex.build(vectors, "vec_id", "vector")
    neighbours = index.search(
        queries, "vec_id", "vector", N_NEIGHBOURS, skip_own_id=True
    )
    return neighbours.withColumnRenamed("neighbour_id", "vec_id")


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of unobfuscated PII, along with all PII spans."""

    def format_spans(spans_col: str) -> Column:
        return expr(
            f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
        )

    counts = (
        expr(f"bigint(size(filter(plain, s -> s.kind = '{kind}'))) AS n_{kind}")
        for kind in PII_KINDS
    )
    digest = sha2(format_spans("plain"), 256)
    return (
        find_pii(_texts(spark, data_dir))
        .withColumn("plain", expr("filter(spans, s -> NOT s.disguised)"))
        .select(
            "doc_id",
            *counts,
            digest.alias("base_sha256"),
            format_spans("spans").alias("spans"),
        )
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component of near duplicates."""
    groups = SimHash().groups(_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with a count and each match as item:distance:start:end."""
    leaks = Decontaminator(read_table(spark, data_dir, "benchmark")).find_leaks(
        _texts(spark, data_dir)
    )
    formatted_matches = sort_array(
        collect_list(concat_ws(":", "item_id", "distance", "start", "end"))
    )
    leaks_by_document = leaks.groupBy("doc_id").agg(formatted_matches.alias("found"))
    documents = read_table(spark, data_dir, "documents").select("doc_id")
    return documents.join(leaks_by_document, "doc_id", "left").select(
        "doc_id",
        col("found").isNotNull().alias("contaminated"),
        coalesce(array_size("found"), lit(0)).alias("n_items"),
        concat_ws(",", "found").alias("matches"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of every document."""
    held_out = _in_fold(2, n_folds=4)
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = model.identify(_texts(spark, data_dir))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any runs of lines that already occur earlier in the corpus."""
    return drop_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def score_toxicity(
    spark: SparkSession, data_dir: str, labels_per_class: int = LABELS_PER_CLASS
) -> DataFrame:
    """Train on up to ``labels_per_class`` examples per class, holding out 20%, and score every document.

    Labels are sampled first and then broadcast-joined to their texts, which avoids shuffling the corpus.
    """
    held_out = _in_fold(0, n_folds=5)
    labels = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .filter(~held_out)
    )
    non_toxic, toxic = (
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(labels_per_class)
        for label in (0, 1)
    )
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labelled = materialize(documents.join(broadcast(non_toxic.union(toxic)), "doc_id"))
    scored = fit_toxicity_model(labelled, max_examples=labels_per_class).score(
        _texts(spark, data_dir)
    )
    predicted = (col("score") >= TOXIC_FROM).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def rearrange_for_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle format and split points, with digests of output and restored text."""
    infilling = FillInMiddle()
    return infilling.restore(infilling.transform(_texts(spark, data_dir))).select(
        "doc_id",
        length(sanitized_text("text")).cast("long").alias("n"),
        *("form", "prefix_chars", "middle_chars"),
        sha2("output", 256).alias("output_sha256"),
        sha2("restored", 256).alias("restored_sha256"),
    )


def encode_and_decode_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, including EOS, with digests of its ids and decoded text."""
    model = PieceModel.read(spark, tokenizer_path(PIECE_FILE, tokenizer_dir))
    return _build_round_trip_report(
        piece_decode(piece_encode(_texts(spark, data_dir), model, add_end=True), model)
    )


def describe_shared_prefixes(
    turns: DataFrame, more_ids: DataFrame | None = None
) -> DataFrame:
    """Return the prefix trie's nodes, each with a digest of the ids of the conversations that end there."""
    trie = PrefixTrie.build(turns, more_ids=more_ids)
    key_cols = ["conv_id", "depth"]
    end_digests = digest_ids(
        trie.ends, ["node_conv_id", "depth"], "conv_id", "ends"
    ).toDF(*key_cols, "ends")
    return trie.nodes.join(end_digests.hint("merge"), key_cols, "left").select(
        *key_cols,
        *("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"),
        coalesce("ends", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def _build_round_trip_report(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test whether ``doc_id`` hashes to ``fold``. A null id gives null, so it is scored but never trained on."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold
