"""Transforms for fixed-shape images, stored as flat arrays of 0-255 values in height, width, channel order.

Spark interprets higher-order array functions element by element, which is about three times slower on
images than an Arrow UDF. Transforms therefore operate on batches and are chained so that they share a
single round trip to Python.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_size

from tablewright.functions.batches import apply_in_batches, from_matrix, to_matrix
from tablewright.functions.missing import all_in_range

MAX_PIXEL = 255
IMAGES_PER_BATCH = 128

ImageTransform = Callable[[np.ndarray], np.ndarray]


class ImageShape(NamedTuple):
    height: int
    width: int
    channels: int

    @property
    def size(self) -> int:
        return self.height * self.width * self.channels

    @property
    def channels_first(self) -> tuple[int, int, int]:
        return self.channels, self.height, self.width


def has_shape(pixels: Column, shape: ImageShape) -> Column:
    return array_size(pixels).eqNullSafe(shape.size)


def has_valid_pixels(pixels: Column) -> Column:
    return all_in_range(pixels, 0, MAX_PIXEL)


def map_images(
    values: Column, dimensions: Sequence[int], *transforms: ImageTransform
) -> Column:
    """Reshape images to ``dimensions``, apply the transforms in order and return flat float32 arrays."""

    def process_batch(images: pa.Array) -> pa.Array:
        batch = to_matrix(images).reshape(len(images), *dimensions)
        result = reduce(lambda acc, transform: transform(acc), transforms, batch)
        return from_matrix(result.astype(np.float32).reshape(len(images), -1))

    return apply_in_batches(
        lambda: process_batch, "array<float>", IMAGES_PER_BATCH, values
    )


def to_tensor(images: np.ndarray) -> np.ndarray:
    """Convert channels-last pixels to channels-first values scaled to [0, 1]."""
    return images.transpose(0, 3, 1, 2) / MAX_PIXEL


def normalize(mean: Sequence[float], std: Sequence[float]) -> ImageTransform:
    """Subtract each channel's mean and divide by its standard deviation."""
    return lambda tensors: (tensors - np.reshape(mean, (-1, 1, 1))) / np.reshape(
        std, (-1, 1, 1)
    )


def denormalize_to_hwc(
    mean: Sequence[float] = (0.5,), std: Sequence[float] = (0.5,)
) -> ImageTransform:
    """Denormalize and convert to channels-last. The defaults are an approximation suitable for display."""
    return lambda tensors: tensors.transpose(0, 2, 3, 1) * np.array(std) + np.array(
        mean
    )


def pool(size: int, reduce_fn: Callable[..., np.ndarray] = np.mean) -> ImageTransform:
    """Pool a channels-first tensor over non-overlapping square windows, dropping partial edge windows."""

    def apply_pooling(tensors: np.ndarray) -> np.ndarray:
        n_images, channels, height, width = tensors.shape
        rows, cols = height // size, width // size
        windows = tensors[:, :, : rows * size, : cols * size].reshape(
            n_images, channels, rows, size, cols, size
        )
        return reduce_fn(reduce_fn(windows, axis=3), axis=4)

    return apply_pooling
