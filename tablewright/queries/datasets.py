"""Schemas, constants and loaders for the built-in jobs' input tables."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.delimited import Dialect
from tablewright.models.weights import VOCABULARY_SCHEMA
from tablewright.sources.tables import read_table

SCHEMAS = {
    "account_rows": (
        "row_id long, account string, home_branch string, tier string, checking double, savings double, "
        "visits long, credit_limit double, is_active boolean, price string, parcel string, url string, "
        "birthday string, note string, fax string"
    ),
    "review_decisions": (
        "decision_id long, row_id long, col_name string, rule_no int, accepted boolean, reviewer string, "
        "decided_at timestamp_ntz"
    ),
    "delimited_files": "file_path string, landed_at timestamp_ntz, payload binary",
    "series_readings": (
        "reading_id long, series_id long, taken_at timestamp_ntz, "
        "temperature double, humidity double, wind double, ozone double"
    ),
    "specimens": (
        "specimen_id long, class_name string, husk_shape string, husk_tint string, scent string, "
        "is_waxy string, vein_style string, stem_base string, has_thorns string, sap_tint string, "
        "soil string, growth string, lobe_count double"
    ),
    "sentence_pairs": "pair_id long, split_name string, sentence1 string, sentence2 string, label_no int",
    "labelled_images": "image_id long, split_name string, label_no int, pixels array<int>",
    "task_requests": (
        "request_id long, sent_at timestamp_ntz, task string, prompt string, question string, "
        "passage string, candidate_labels string, media_path string, "
        "settings struct<top_k: int, num_sequences: int, min_length: int, max_length: int, grouped: boolean>"
    ),
    "media_files": "media_path string, payload binary",
    "model_outputs": (
        "output_id long, run_id long, phase string, epoch_no int, step_no int, logged_at timestamp_ntz, "
        "logits array<double>, label_no int"
    ),
    "documents": "doc_id long, text string",
    "vocabulary": VOCABULARY_SCHEMA,
}

ROW_ID = "row_id"
BALANCE_LABELS = {"checking": "Checking", "savings": "Savings"}
BIRTHDAY_PARTS = ["birth_month", "birth_day", "birth_year"]
URL_PREFIX = "https://"
ACCOUNT_FILE_COLUMNS = (
    "account string, home_branch string, checking double, savings double, visits long, is_active boolean, "
    "price string, parcel string, url string, birthday string"
)
# Payloads are uncompressed text regardless of file extension.
ACCOUNT_FILE_DIALECT = Dialect(delimiters=",;\t", decompress=False)
MEASUREMENT_COLUMNS = ["temperature", "humidity", "wind", "ozone"]
PAIR_LABELS = ("not_equivalent", "equivalent")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_table(spark, data_dir, name, SCHEMAS[name])


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw account export. ``row_id`` defines the row order; all other columns are data."""
    return load(spark, data_dir, "account_rows")


def prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``request_id`` and ``prompt`` for requests with a non-null prompt, deduplicating redeliveries."""
    requests_df = load(spark, data_dir, "task_requests")
    return (
        requests_df.select("request_id", "prompt")
        .filter("prompt IS NOT NULL")
        .distinct()
    )


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``doc_id`` and ``text`` for documents with non-null text."""
    return load(spark, data_dir, "documents").filter("text IS NOT NULL")
