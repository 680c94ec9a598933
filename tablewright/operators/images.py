"""Validation, statistics and normalization for labelled image datasets with ``pixels`` and ``label_no``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    count,
    posexplode,
    stddev_samp,
    when,
)

from tablewright.functions.logits import label_name
from tablewright.functions.pixels import (
    MAX_PIXEL,
    ImageShape,
    ImageTransform,
    has_valid_pixels,
    has_shape,
    map_images,
    normalize,
    to_tensor,
)


@dataclass(frozen=True)
class ImageFormat:
    """The image shape, class names and normalization constants of a dataset."""

    shape: ImageShape
    classes: tuple[str, ...]
    mean: tuple[float, ...]
    std: tuple[float, ...]

    def normalized(self, *extra_transforms: ImageTransform) -> Column:
        """Convert ``pixels`` to a normalized channel-first tensor, then apply any extra transforms."""
        transforms = to_tensor, normalize(self.mean, self.std), *extra_transforms
        return map_images(col("pixels"), self.shape, *transforms)


# The CIFAR-10 format, with its per-channel means and standard deviations.
SMALL_RGB_IMAGE_FORMAT = ImageFormat(
    shape=ImageShape(height=32, width=32, channels=3),
    classes=(
        "plane",
        "car",
        "bird",
        "cat",
        "deer",
        "dog",
        "frog",
        "horse",
        "ship",
        "truck",
    ),
    mean=(0.4914, 0.4822, 0.4465),
    std=(0.2470, 0.2435, 0.2616),
)


def validate_images(df: DataFrame, image_format: ImageFormat) -> DataFrame:
    """Add ``n_values``, ``class_name``, and ``status``: bad_shape, bad_pixel, bad_label or ok."""
    pixels = col("pixels")
    class_name = label_name(col("label_no"), image_format.classes)
    status = (
        when(~has_shape(pixels, image_format.shape), "bad_shape")
        .when(~has_valid_pixels(pixels), "bad_pixel")
        .when(class_name.isNull(), "bad_label")
        .otherwise("ok")
    )
    return df.withColumns(
        {"n_values": array_size(pixels), "class_name": class_name, "status": status}
    )


def filter_readable_images(df: DataFrame, image_format: ImageFormat) -> DataFrame:
    """Return the images with the expected shape and valid pixel values, regardless of label."""
    return df.filter(
        has_shape(col("pixels"), image_format.shape) & has_valid_pixels(col("pixels"))
    )


def labelled_images(df: DataFrame, image_format: ImageFormat) -> DataFrame:
    """Return the readable images whose label is a valid class index."""
    has_valid_label = col("label_no").between(0, len(image_format.classes) - 1)
    return filter_readable_images(df.filter(has_valid_label), image_format)


def channel_stats(df: DataFrame, image_format: ImageFormat) -> DataFrame:
    """Compute the per-channel mean and sample standard deviation of all readable images, scaled to [0, 1]."""
    pixels_df = filter_readable_images(df, image_format).select(
        posexplode(coalesce("pixels", array()))
    )
    scaled = col("col") / MAX_PIXEL
    return pixels_df.groupBy(
        (col("pos") % image_format.shape.channels).alias("channel_no")
    ).agg(
        count("*").alias("n_values"),
        avg(scaled).alias("mean"),
        stddev_samp(scaled).alias("std"),
    )
