"""File ingestion and export jobs: raw exports from multiple sources, CSV, dataset splits, images and media."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions.delimited import Dialect
from tablewright.functions.logits import label_name
from tablewright.operators.images import SMALL_RGB_IMAGE_FORMAT
from tablewright.operators.media import build_media_inventory
from tablewright.operators.reshaping import melt_typed
from tablewright.operators.splitting import split_counts
from tablewright.plans.cleaning import CleaningSteps, clean_files
from tablewright.plans.ingestion import ingest_files, ingest_images
from tablewright.plans.inspection import inspect_files
from tablewright.queries.datasets import (
    ACCOUNT_FILE_COLUMNS,
    ACCOUNT_FILE_DIALECT,
    BALANCE_LABELS,
    PAIR_LABELS,
    ROW_ID,
    URL_PREFIX,
    accounts,
    load,
)
from tablewright.runtime import spread
from tablewright.sources import delimited
from tablewright.sources.csv_files import read_csv, write_csv
from tablewright.sources.files import read_media, write_payload_files
from tablewright.sources.splits import (
    SPLIT_COLUMN,
    read_splits,
    store_splits,
    write_splits,
)
from tablewright.sources.tables import OutputFolder

ACCOUNT_CLEANING = CleaningSteps(
    drop_duplicates=True,
    rename={"home_branch": "branch"},
    parse_numeric=["price"],
    extract_number=["parcel"],
    missing="mean",
    report_outliers=True,
    strip_prefix={"url": URL_PREFIX},
    melt=list(BALANCE_LABELS),
    split={"birthday": "-"},
    min_parts=3,
)


def _load_delimited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "delimited_files")


def detect_file_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the encoding, delimiter and standardized column names of each export."""
    return delimited.detect_formats(
        _load_delimited_files(spark, data_dir), ACCOUNT_FILE_DIALECT
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each export from all of its values."""
    records_df = delimited.parse_records(
        spread(_load_delimited_files(spark, data_dir)), dialect=ACCOUNT_FILE_DIALECT
    )
    return delimited.infer_column_types(records_df)


def ingest_delimited_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the exports as files and ingest them into one typed table, quarantining bad records."""
    output_folder = OutputFolder.for_job(spark, "ingest_delimited_files", output)
    staging_dir = write_payload_files(
        _load_delimited_files(spark, data_dir), output_folder.new_path("files")
    )
    return ingest_files(
        spark,
        staging_dir,
        output_folder.root,
        ACCOUNT_FILE_COLUMNS,
        ACCOUNT_FILE_DIALECT,
    ).accepted


def load_files_without_schema(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sep: str | None = None,
    encodings: Sequence[str] | None = None,
) -> DataFrame:
    """Stage the exports and ingest them into one table, inferring the schema across all files.

    The schema is not known in advance, so the stored table is returned unpivoted, with one row per cell.
    """
    output_folder = OutputFolder.for_job(spark, "load_files_without_schema", output)
    staging_dir = write_payload_files(
        _load_delimited_files(spark, data_dir), output_folder.new_path("files")
    )
    dialect = replace(Dialect.of(sep, encodings), decompress=False)
    accepted_df = ingest_files(
        spark, staging_dir, output_folder.root, dialect=dialect
    ).accepted
    col_name_map = dict(
        output_folder.read_reports(spark)["columns"]
        .select("stored_as", "col_name")
        .collect()
    )
    return melt_typed(
        accepted_df, delimited.RECORD_KEY, col_name_map
    ).withColumnRenamed("kind", "inferred_type")


def clean_files_to_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the exports, apply the ``ACCOUNT_CLEANING`` steps and write the result as CSV.

    The CSV has enough columns for the birthday with the most parts; only the first three are returned.
    """
    output_folder = OutputFolder.for_job(spark, "clean_files_to_csv", output)
    staging_dir = write_payload_files(
        _load_delimited_files(spark, data_dir), output_folder.new_path("files")
    )
    df = clean_files(
        spark,
        staging_dir,
        output_folder.root,
        ACCOUNT_CLEANING,
        ACCOUNT_FILE_COLUMNS,
        ACCOUNT_FILE_DIALECT,
    )
    return df.select(
        *delimited.RECORD_KEY,
        *(
            "account",
            "branch",
            "visits",
            "is_active",
            "price",
            "parcel",
            "parcel_num",
            "url",
            "birthday",
        ),
        *("variable", "value", "birthday_part0", "birthday_part1", "birthday_part2"),
    )


def inspect_and_repair_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    missing_threshold: float = 0.5,
) -> DataFrame:
    """Stage the exports, run data quality checks using per-file statistics, and apply all suggested repairs."""
    output_folder = OutputFolder.for_job(spark, "inspect_and_repair_files", output)
    staging_dir = write_payload_files(
        _load_delimited_files(spark, data_dir), output_folder.new_path("files")
    )
    return inspect_files(
        spark,
        staging_dir,
        output_folder.root,
        missing_threshold,
        ACCOUNT_FILE_COLUMNS,
        dialect=ACCOUNT_FILE_DIALECT,
    )


def export_accounts_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the account export as CSV without ``row_id``, then read it back and return the result."""
    accounts_df = accounts(spark, data_dir).drop(ROW_ID)
    csv_dir = OutputFolder.for_job(spark, "export_accounts_csv", output).path(
        "accounts"
    )
    write_csv(spread(accounts_df), csv_dir, mode="overwrite")
    return read_csv(spark, csv_dir, accounts_df.schema)


def load_split_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each split of the sentence pairs as JSON Lines, then load them into one table with label names."""
    output_folder = OutputFolder.for_job(spark, "load_split_dataset", output)
    source_df = load(spark, data_dir, "sentence_pairs")
    write_splits(source_df, output_folder.path("json"), "json", "overwrite")
    loaded_df = read_splits(
        spark, output_folder.path("json"), source_df.drop(SPLIT_COLUMN).schema, "json"
    )
    labelled_df = loaded_df.select(
        *source_df.columns, label_name(col("label_no"), PAIR_LABELS).alias("label_name")
    )
    pairs_df = store_splits(output_folder, "pairs", labelled_df)
    output_folder.write_reports({"splits": split_counts(pairs_df)})
    return pairs_df


def load_labelled_images(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid images by split, quarantine the rest, and return each image's class name and status."""
    output_folder = OutputFolder.for_job(spark, "load_labelled_images", output)
    result = ingest_images(
        spread(load(spark, data_dir, "labelled_images")),
        SMALL_RGB_IMAGE_FORMAT,
        output_folder.root,
    )
    return result.all_rows().select(
        "image_id", SPLIT_COLUMN, "n_values", "class_name", "status"
    )


def gather_media_inputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the media in a directory tree and list image and audio files with size, checksum and request count."""
    output_folder = OutputFolder.for_job(spark, "gather_media_inputs", output)
    staging_dir = write_payload_files(
        load(spark, data_dir, "media_files"),
        output_folder.new_path("files"),
        "media_path",
    )
    return build_media_inventory(
        read_media(spark, staging_dir),
        load(spark, data_dir, "task_requests"),
        "request_id",
    )
