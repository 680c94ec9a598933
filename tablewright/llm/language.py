"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the character n-grams, of every length up to ``max_ngram``, that two strings have in common,
normalized so that self-similarity is 1. A one-vs-rest regression is fitted for each language. The Nyström
approximation restricts the solution to a linear combination of kernels with a small set of landmark strings.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr

from tablewright.functions.batches import (
    iter_bounded_slices,
    ragged_indices,
    from_matrix,
    to_matrix,
)
from tablewright.llm.grouping import sample_per_class
from tablewright.llm.texts import (
    HASH_MULTIPLIER,
    SPACE,
    TEXT_BYTES_PER_CALL,
    TEXTS_PER_CALL,
    to_folded_code_points,
    map_texts,
    sanitized_text,
    with_struct_fields,
)
from tablewright.runtime import core_count

UNDETERMINED = "und"
LETTER = r"\p{L}"
WINDOWS_PER_PRODUCT = 32
MAX_FITTING_TASKS = 32
SNIPPET_LENGTH = 40
# Regression targets are 0 and 1, so outputs are scaled by this factor before the softmax that yields the score.
SOFTMAX_SCALE = 10.0


@dataclass(frozen=True)
class SpectrumKernel:
    """Blended-spectrum presence kernel over n-grams hashed to ``slot_bits`` bits.

    Presence features ignore n-gram frequency, so a single foreign-language line would be overweighted in a
    long text. Texts are therefore split evenly into windows of up to ``window_chars``, and every window is
    scored. Each run of non-letter characters is first collapsed to a single space, so a passage is weighted
    by its letter count and a table of numbers contributes nothing.
    """

    max_ngram: int = 4
    slot_bits: int = 15
    window_chars: int = 2048

    def presence(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of windows as (source text indices, binary matrix with one column per hash bucket)."""
        padding = self.max_ngram - 1
        code_points, offsets = to_folded_code_points(
            [f" {text}{' ' * padding}" for text in texts], "LM"
        )
        keep_mask = (code_points != SPACE) | (np.roll(code_points, -1) != SPACE)
        keep_mask[offsets[1:, None] - np.arange(1, padding + 1)] = True
        keep_indices = np.flatnonzero(keep_mask)
        code_points = np.append(
            np.full(padding, SPACE, np.uint32), code_points[keep_indices]
        )
        offsets = keep_indices.searchsorted(offsets)
        lengths = np.diff(offsets)
        n_windows = -(-lengths // self.window_chars)
        text_ids, window_ids = ragged_indices(n_windows)
        starts = np.append(
            offsets[text_ids] + lengths[text_ids] * window_ids // n_windows[text_ids],
            offsets[-1],
        )
        for batch_start in range(0, len(text_ids), WINDOWS_PER_PRODUCT):
            bounds = starts[batch_start : batch_start + WINDOWS_PER_PRODUCT + 1]
            features = np.zeros((len(bounds) - 1, 1 << self.slot_bits), np.uint8)
            row_offsets = np.repeat(
                np.arange(len(features)) << self.slot_bits, np.diff(bounds)
            )
            hashes = np.uint32(0)
            for shift in reversed(range(self.max_ngram)):
                hashes = (
                    hashes + code_points[bounds[0] + shift : bounds[-1] + shift]
                ) * HASH_MULTIPLIER
                features.ravel()[row_offsets + (hashes >> 32 - self.slot_bits)] = 1
            yield text_ids[batch_start : batch_start + len(features)], features.astype(
                np.float32
            )

    def products(
        self, texts: list[str], matrix: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's source text index and its L2-normalized presence vector times ``matrix``."""
        augmented = np.column_stack([matrix, np.ones(len(matrix), np.float32)])
        batches = [
            (text_ids, features @ augmented)
            for text_ids, features in self.presence(texts)
        ]
        text_ids, products = map(np.concatenate, zip(*batches, strict=True))
        return text_ids, products[:, :-1] / np.sqrt(products[:, -1:])


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` is the product of the landmark vectors and their coefficients, with one column per language.
    Multiplying a window vector by it is equivalent to applying the coefficients to its landmark kernel values.
    """

    kernel: SpectrumKernel
    languages: tuple[str, ...]
    weights: np.ndarray

    def identify(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its ``score`` (0 to 1), computed over the full text without a shuffle.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
        languages. Ties go to the language that sorts first. For an unseen script, all languages score about
        the same. Duplicate rows are preserved, existing columns with either name are overwritten, and empty
        input returns an empty DataFrame.
        """
        return with_struct_fields(df, self.prediction(text_col))

    def keep_identified(
        self, df: DataFrame, text_col: str = "text", min_score: float = 0.4
    ) -> DataFrame:
        """Keep rows that contain a letter and, if the model has any languages, score at least ``min_score``."""
        if not self.languages:
            return df.filter(sanitized_text(text_col).rlike(LETTER))
        return df.filter(
            self.prediction(text_col)["score"] >= max(min_score, np.finfo(float).tiny)
        )

    def prediction(self, text_col: str) -> Column:
        return map_texts(
            lambda: self._predict, "lang_pred string, score double", text_col
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            text_ids, outputs = self.kernel.products(
                texts.filter(has_letter).to_pylist(), self.weights
            )
            means = np.array(
                [np.bincount(text_ids, column) for column in outputs.T]
            ) / np.bincount(text_ids)
            labels[has_letter] = np.array(self.languages, object)[means.argmax(axis=0)]
            scores[has_letter] = 1 / np.exp(
                SOFTMAX_SCALE * (means - means.max(axis=0))
            ).sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


def fit_language_model(
    df: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    kernel: SpectrumKernel = SpectrumKernel(),
    n_landmarks: int = 256,
    ridge: float = 0.1,
    max_examples: int = 1_000,
    max_chars: int = 4_000_000,
) -> LanguageModel:
    """Fit a model on at most ``max_examples`` texts and ``max_chars`` total characters per language.

    Rows missing a label or text are skipped, and duplicates count once. Landmarks are selected round-robin
    across languages; increase ``n_landmarks`` for more than a few dozen languages. Each task accumulates the
    normal equations over its examples' windows, plus a snippet of each example so the model handles short texts.
    """
    sample = sample_per_class(df, text_col, label_col, max_examples, max_chars)
    sample = sample.withColumn("label", col("label").cast("string"))
    languages = sorted(
        label for [label] in sample.filter("rank = 1").select("label").collect()
    )
    if not languages:
        return LanguageModel(
            kernel, (), np.zeros((1 << kernel.slot_bits, 0), np.float32)
        )
    landmarks_df = sample.orderBy("rank", "label").limit(
        max(n_landmarks, len(languages))
    )
    landmarks = [
        text
        for [text] in landmarks_df.select(
            _middle(kernel.window_chars - kernel.max_ngram)
        ).collect()
    ]

    def build_landmark_vectors() -> np.ndarray:
        features = np.concatenate([batch for _, batch in kernel.presence(landmarks)])
        features /= np.sqrt(features.sum(axis=1, keepdims=True))
        return features.T

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = build_landmark_vectors()
        total = np.zeros((len(landmarks), len(landmarks) + len(languages)))
        for batch in iter_bounded_slices(batches, TEXTS_PER_CALL, TEXT_BYTES_PER_CALL):
            text_ids, kernels = kernel.products(batch["text"].to_pylist(), vectors)
            label_ids = pc.index_in(batch["label"], pa.array(languages)).to_numpy()
            total += kernels.T.astype(float) @ np.hstack(
                [kernels, np.eye(len(languages))[label_ids[text_ids]]]
            )
        yield pa.record_batch({"moments": from_matrix(total.reshape(1, -1))})

    examples = sample.select(
        "label", explode(array("text", _middle(SNIPPET_LENGTH))).alias("text")
    )
    examples = examples.repartition(min(MAX_FITTING_TASKS, core_count(df.sparkSession)))
    partial_sums = (
        examples.mapInArrow(sum_moments, "moments array<double>")
        .toArrow()["moments"]
        .combine_chunks()
    )
    gram, targets = np.hsplit(
        to_matrix(partial_sums).sum(axis=0).reshape(len(landmarks), -1),
        [len(landmarks)],
    )
    vectors = build_landmark_vectors()
    coefficients = np.linalg.lstsq(
        gram + ridge * (vectors.T @ vectors), targets, rcond=1e-10
    )[0]
    return LanguageModel(
        kernel, tuple(languages), vectors @ coefficients.astype(np.float32)
    )


def _middle(n_chars: int) -> Column:
    return expr(
        f"substr(text, greatest(1, (length(text) - {n_chars}) DIV 2), {n_chars})"
    )
