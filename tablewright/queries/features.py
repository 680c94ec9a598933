"""Encoding, splitting and batching tables and images for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.functions.columns import data_columns
from tablewright.functions.pixels import denormalize_to_hwc
from tablewright.operators import splitting
from tablewright.operators.encoding import (
    decode_labels,
    encode_labels,
    fit_categories,
    one_hot,
)
from tablewright.operators.images import (
    SMALL_RGB_IMAGE_FORMAT,
    channel_stats,
    labelled_images,
    filter_readable_images,
)
from tablewright.plans.table_training import prepare_table
from tablewright.queries.datasets import ROW_ID, accounts, load
from tablewright.runtime import checkpoint, run_concurrently, materialize, spread
from tablewright.sources.csv_files import read_csv, write_csv
from tablewright.sources.splits import SPLIT_COLUMN, get_split, store_splits
from tablewright.sources.tables import OutputFolder

IMAGE_BATCH_SIZE = 4
IMAGE_EPOCHS = 5


def _feature_names(specimens: DataFrame) -> list[str]:
    return data_columns(specimens, ["specimen_id", "class_name"])


def _load_readable_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_readable_images(
        load(spark, data_dir, "labelled_images"), SMALL_RGB_IMAGE_FORMAT
    )


def fit_one_hot_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a one-hot encoder on the labelled specimens and write its feature index mapping to ``categories``."""
    labelled_df = load(spark, data_dir, "specimens").filter(
        col("class_name").isNotNull()
    )
    categories_df = fit_categories(labelled_df, _feature_names(labelled_df))
    return OutputFolder.for_job(spark, "fit_one_hot_categories", output).write(
        "categories", categories_df
    )


def encode_new_specimens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fail_on_unknown: bool = False,
) -> DataFrame:
    """One-hot encode the unlabelled specimens. Unseen categories are quarantined, or raise if ``fail_on_unknown``."""
    output_folder = OutputFolder.for_job(spark, "encode_new_specimens", output)
    categories_df = fit_one_hot_categories(spark, data_dir, output_folder.root)
    unlabelled_df = load(spark, data_dir, "specimens").filter(
        col("class_name").isNull()
    )
    encoded_df = one_hot(
        unlabelled_df, categories_df, _feature_names(unlabelled_df), fail_on_unknown
    )
    write_result = output_folder.write_screened(
        "encoded", encoded_df, col("features").isNotNull()
    )
    return write_result.all_rows().select("specimen_id", "features", "unknown_columns")


def encode_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each specimen's class as its index in sorted order, then decode it back to the class name."""
    specimens_df = load(spark, data_dir, "specimens").select(
        "specimen_id", "class_name"
    )
    classes_df = fit_categories(
        specimens_df.filter(col("class_name").isNotNull()), ["class_name"]
    )
    encoded_df = encode_labels(specimens_df, classes_df, "class_name", "label_no").drop(
        "class_name"
    )
    return decode_labels(encoded_df, classes_df, "label_no", "class_name")


def prepare_labelled_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip specimens through CSV, encode labelled rows as feature vectors and labels, and split 70/15/15."""
    output_folder = OutputFolder.for_job(spark, "prepare_labelled_table", output)
    specimens_df = spread(load(spark, data_dir, "specimens"))
    write_csv(
        specimens_df, output_folder.path("csv"), keep_empty_text=True, mode="overwrite"
    )
    loaded_df = materialize(
        read_csv(
            spark, output_folder.path("csv"), specimens_df.schema, keep_empty_text=True
        )
    )
    return prepare_table(
        loaded_df, "specimen_id", "class_name", output_folder.root
    ).rows.drop("class_name")


def split_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Split the account rows exactly 70/15/15 into train, validation and test, and write them to ``rows``."""
    output_folder = OutputFolder.for_job(spark, "split_dataset", output)
    df = store_splits(
        output_folder,
        "rows",
        splitting.split_dataset(accounts(spark, data_dir), ROW_ID, seed=seed),
    )
    output_folder.write_reports({"splits": splitting.split_counts(df)})
    return df.select(ROW_ID, SPLIT_COLUMN)


def shuffle_image_batches(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Assign images to batches, reshuffling the train split each epoch and batching the test split once, in order."""
    images_df = labelled_images(
        load(spark, data_dir, "labelled_images"), SMALL_RGB_IMAGE_FORMAT
    )
    metadata_df = checkpoint(images_df.drop("pixels"))
    train_df = get_split(metadata_df, "train")
    test_df = get_split(metadata_df, "test")
    train_batches_df, test_batches_df = run_concurrently(
        spark,
        lambda: splitting.shuffled_batches(
            train_df, "image_id", IMAGE_BATCH_SIZE, IMAGE_EPOCHS, seed
        ),
        lambda: splitting.assign_batches(test_df, IMAGE_BATCH_SIZE, "image_id"),
    )
    batches_df = train_batches_df.unionByName(
        test_batches_df.withColumn("epoch_no", lit(1))
    )
    return batches_df.select(
        "image_id", "epoch_no", SPLIT_COLUMN, "label_no", "position_no", "batch_no"
    )


def normalize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each readable image to a normalized channel-first tensor."""
    tensor_col = SMALL_RGB_IMAGE_FORMAT.normalized()
    return _load_readable_images(spark, data_dir).select(
        "image_id", "label_no", tensor_col.alias("tensor")
    )


def denormalize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize each readable image's tensor (``x / 2 + 0.5``) and convert it to channel-last for display."""
    image_col = SMALL_RGB_IMAGE_FORMAT.normalized(denormalize_to_hwc())
    return _load_readable_images(spark, data_dir).select(
        "image_id", image_col.alias("picture")
    )


def image_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-channel mean and standard deviation of the training images, for use in normalization."""
    return channel_stats(
        get_split(load(spark, data_dir, "labelled_images"), "train"),
        SMALL_RGB_IMAGE_FORMAT,
    )
