"""A small convolutional neural network built from stored layer weights."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tablewright.functions.batches import from_matrix, to_matrix
from tablewright.functions.pixels import normalize, pool, to_tensor
from tablewright.models.model import Model
from tablewright.models.weights import Layer
from tablewright.operators.images import ImageFormat

IMAGES_PER_BATCH = 32


def _convolve(tensors: np.ndarray, layer: Layer) -> np.ndarray:
    channels = tensors.shape[1]
    kernel_size = math.isqrt(layer.weights.shape[1] // channels)
    windows = sliding_window_view(tensors, (kernel_size, kernel_size), axis=(2, 3))
    batch_size, _, height, width = windows.shape[:4]
    patches = windows.transpose(0, 1, 4, 5, 2, 3).reshape(
        batch_size, -1, height * width
    )
    return (layer.weights @ patches + layer.bias[:, None]).reshape(
        batch_size, -1, height, width
    )


def convolutional_classifier(
    image_format: ImageFormat,
    conv_layers: Sequence[Layer],
    dense_layers: Sequence[Layer],
) -> Model:
    """Build a model that maps pixels to one logit per class.

    Each convolution (square kernel, stride 1, no padding) is followed by ReLU and 2 x 2 max pooling.
    Each dense layer except the last is followed by ReLU.
    """
    shape = image_format.shape
    normalize_images = normalize(image_format.mean, image_format.std)
    max_pool = pool(2, np.max)

    def forward(pixels: pa.Array) -> pa.Array:
        activations = normalize_images(to_tensor(to_matrix(pixels).reshape(-1, *shape)))
        for layer in conv_layers:
            activations = np.maximum(max_pool(_convolve(activations, layer)), 0)
        activations = activations.reshape(len(pixels), -1)
        for layer in dense_layers[:-1]:
            activations = np.maximum(layer(activations), 0)
        return from_matrix(dense_layers[-1](activations))

    return Model(
        lambda: forward, "array<double>", image_format.classes, IMAGES_PER_BATCH
    )
