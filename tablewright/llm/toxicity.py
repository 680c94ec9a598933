"""Toxicity scores from a recurrent network that reads every overlapping window of a text.

A word enters the network as its own embedding and as the pooled embeddings of its character n-grams. All of
them start at zero and are learned through the network. A text scores as its worst window. Labels do not say
where the abuse is, and an untrained network cannot tell, so training first pools all windows softly.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewright.functions.batches import (
    iter_bounded_slices,
    ragged_indices,
    lengths_to_offsets,
)
from tablewright.functions.columns import quoted_col
from tablewright.llm import recurrent
from tablewright.llm.grouping import sample_per_class
from tablewright.llm.texts import (
    HASH_MULTIPLIER,
    SPACE,
    TEXT_BYTES_PER_CALL,
    TEXTS_PER_CALL,
    code_points_to_string,
    to_folded_code_points,
    map_texts,
)

WINDOW_WORDS, WINDOW_STRIDE = 32, 24
WINDOWS_PER_PASS = 512
N_UNITS, EMBEDDING_SIZE = 16, 8
MAX_WORDS, MIN_TEXTS_PER_WORD = 1 << 15, 2
NGRAM_SIZES, NGRAM_BITS = (4, 7), 16

CLEAN_PER_STEP, TOXIC_PER_STEP = 20, 12
# The assumed chance that a clean text is labelled toxic. It keeps the network from explaining such labels.
LABEL_NOISE_RATE = 0.2
# How strongly pooling favours the worst window, in the first and in the last step.
POOLING_SHARPNESS = (0.5, 8.0)
# A text is drawn in proportion to this power of its length. Short ones cost less and hide their abuse less.
LENGTH_EXPONENT = -0.2
# In the first steps only the embeddings learn, so that the network does not settle on the commonest insults.
WARM_UP_STEPS = 30
EMBEDDING_RATE = 0.2
EMBEDDING_LEARNING_RATE = 12
# Windows that sway the loss less than this, relative to the one that sways it most, are not traced back.
MIN_GRADIENT = 1e-4


class Words(NamedTuple):
    """Some texts as numbers of their ``distinct`` words, end to end, with the ``offsets`` of the texts."""

    distinct: pa.StringArray
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        characters, offsets = to_folded_code_points(
            [f" {text}" for text in texts.to_pylist()], "LMN"
        )
        is_space = characters == SPACE
        starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
        words = pc.ascii_split_whitespace(
            pa.array([code_points_to_string(characters).strip(" ")])
        ).flatten()
        numbered = words[: len(starts)].dictionary_encode()
        return cls(
            numbered.dictionary,
            numbered.indices.to_numpy(),
            starts.searchsorted(offsets),
        )

    def ngrams(self) -> tuple[np.ndarray, np.ndarray]:
        """The hashed n-grams that end at each character of the distinct words, and the words' offsets.

        An n-gram that would reach out of its word has zeros there, so beginnings differ from middles.
        """
        codes = np.frombuffer(
            "".join(self.distinct.to_pylist()).encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(self.distinct).to_numpy()
        (_, places), hashes, rows = ragged_indices(lengths), np.uint32(1), []
        for back in range(max(NGRAM_SIZES)):
            hashes = (
                hashes + np.roll(codes, back) * (places >= back)
            ) * HASH_MULTIPLIER
            if back + 1 in NGRAM_SIZES:
                rows.append(hashes >> 32 - NGRAM_BITS)
        return np.column_stack(rows).ravel(), len(NGRAM_SIZES) * lengths_to_offsets(
            lengths
        )

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """The text of each window, and a matrix of time x window with word numbers, or -1 past the end."""
        lengths = np.diff(self.offsets)
        n_further = -(-np.maximum(lengths - WINDOW_WORDS, 0) // WINDOW_STRIDE)
        owners, numbers = ragged_indices((lengths > 0) + n_further)
        starts = np.minimum(
            WINDOW_STRIDE * numbers, np.maximum(lengths - WINDOW_WORDS, 0)[owners]
        )
        places = self.offsets[owners] + starts + np.arange(WINDOW_WORDS)[:, None]
        return (
            owners,
            np.append(self.numbers, -1)[
                np.where(places < self.offsets[owners + 1], places, -1)
            ],
        )


class WordInputs(NamedTuple):
    """The network's input vector for each distinct word, and the embedding rows that it is made of."""

    vectors: np.ndarray
    word_rows: np.ndarray
    ngram_rows: np.ndarray
    ngram_counts: np.ndarray


class Gradients(NamedTuple):
    """The gradients of the ``network``, and for each row of the ``embeddings`` the sum of its uses' pulls."""

    network: recurrent.Parameters
    embeddings: recurrent.Parameters


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted network. Without ``parameters``, every text that has words scores ``constant``.

    Words outside the ``vocabulary`` share the last embedding, and differ only in their characters.
    """

    vocabulary: pa.StringArray | None = None
    parameters: recurrent.Parameters | None = None
    constant: float = 0.0

    def score(
        self, df: DataFrame, text_col: str = "text", out: str = "score"
    ) -> DataFrame:
        """Add a score from 0 to 1 by all windows of each text, without a shuffle. No words, or null: 0.

        Repeated rows stay and score alike, a column named ``out`` is replaced, and no rows give no rows.
        """
        return df.withColumn(
            out, map_texts(lambda: self.score_texts, "double", text_col)
        )

    def score_texts(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        scores = np.zeros(len(texts))
        owners, windows = words.windows()
        if self.parameters and len(owners):
            logits = self._logits(self._read(words).vectors, windows)
            np.maximum.at(scores, owners, recurrent.sigmoid(logits.astype(float)))
        else:
            scores[owners] = self.constant
        return pa.array(scores)

    def gradients(
        self, texts: pa.Array, labels: np.ndarray, sharpness: float
    ) -> Gradients:
        """Of the mean log loss of texts that have words, each judged by a soft maximum of its windows."""
        words = Words.of(texts)
        reading, (owners, windows) = self._read(words), words.windows()
        d_logits = _compute_logit_gradients(
            self._logits(reading.vectors, windows), owners, labels, sharpness
        )
        matters = np.abs(d_logits) >= MIN_GRADIENT * np.abs(d_logits).max()
        of_network, of_words = {}, 0
        for some, slopes in zip(
            _split_into_microbatches(windows[:, matters]),
            _split_into_microbatches(d_logits[matters]),
            strict=True,
        ):
            run = self._forward(reading.vectors, some, remember=True)
            own, d_inputs = recurrent.backward(self.parameters, run, slopes)
            of_network = {name: of_network.get(name, 0) + own[name] for name in own}
            halves = np.hsplit(d_inputs[some >= 0], 2)
            pulls = np.hstack(
                [
                    recurrent.normalize_and_clip_gradients(
                        half, matters.mean(dtype=half.dtype)
                    )
                    for half in halves
                ]
            )
            of_words += _scatter_add_rows(pulls, some[some >= 0], len(reading.vectors))
        (own, spelled), counts = np.hsplit(of_words, 2), reading.ngram_counts
        spelled = np.repeat(spelled / np.sqrt(counts)[:, None], counts, axis=0)
        pulls = {
            "words": _scatter_add_rows(
                own, reading.word_rows, len(self.parameters["words"])
            ),
            "ngrams": _scatter_add_rows(
                spelled, reading.ngram_rows, len(self.parameters["ngrams"])
            ),
        }
        return Gradients(of_network, pulls)

    def _read(self, words: Words) -> WordInputs:
        word_rows = (
            pc.index_in(words.distinct, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        ngram_rows, offsets = words.ngrams()
        spellings = np.add.reduceat(
            self.parameters["ngrams"].take(ngram_rows, axis=0), offsets[:-1]
        )
        parts = [
            self.parameters["words"][word_rows],
            spellings / np.sqrt(np.diff(offsets))[:, None],
        ]
        return WordInputs(
            np.hstack(parts, dtype=spellings.dtype),
            word_rows,
            ngram_rows,
            np.diff(offsets),
        )

    def _logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                self._forward(vectors, some).logits
                for some in _split_into_microbatches(windows)
            ]
        )

    def _forward(
        self, vectors: np.ndarray, windows: np.ndarray, remember: bool = False
    ) -> recurrent.ForwardPass:
        return recurrent.forward(
            self.parameters, vectors.take(windows, axis=0), windows >= 0, remember
        )


def fit_toxicity_model(
    df: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 3_000,
    max_chars: int = 8_000_000,
    n_steps: int = 120,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> ToxicityModel:
    """Train on at most ``max_examples`` whole texts of ``max_chars`` characters in all, per class.

    Labels are 0 and 1. Rows with another label or none, or without words, are passed over, and copies count
    once. If only one class has examples, the model always gives that class, and 0 if there are none.
    """
    rows = df.select(
        quoted_col(text_col).alias("text"),
        quoted_col(label_col).try_cast("double").alias("label"),
    )
    sample = sample_per_class(
        rows.filter(col("label").isin(0, 1)), "text", "label", max_examples, max_chars
    )
    examples = (
        sample.filter(col("text").rlike(r"[\p{L}\p{N}]")).toArrow().sort_by("rank")
    )
    by_label = [
        examples.filter(pc.field("label") == label)["text"].combine_chunks()
        for label in (0, 1)
    ]
    return train_network(by_label, n_steps, learning_rate, seed)


def train_network(
    texts_by_label: list[pa.Array], n_steps: int, learning_rate: float, seed: int
) -> ToxicityModel:
    """Each step draws a fixed number of texts from each class. The learning rates fall to zero."""
    if not all(map(len, texts_by_label)):
        return ToxicityModel(constant=float(len(texts_by_label[1]) > 0))
    random = np.random.default_rng(seed)
    vocabulary = _build_vocabulary(texts_by_label)
    n_drawn = CLEAN_PER_STEP, TOXIC_PER_STEP
    labels = np.repeat([0, 1], n_drawn)
    network = recurrent.init_parameters(2 * EMBEDDING_SIZE, N_UNITS, random)
    # At this bias, the two classes pull equally hard on a word that says nothing.
    network["output_bias"] += np.log(
        (labels.mean() - LABEL_NOISE_RATE) / (1 - labels.mean())
    )
    n_rows = {"words": len(vocabulary) + 1, "ngrams": 1 << NGRAM_BITS}
    tables = {
        name: np.zeros((n_rows[name], EMBEDDING_SIZE), np.float32) for name in n_rows
    }
    prior_uses = (
        EMBEDDING_LEARNING_RATE * TOXIC_PER_STEP / min(map(len, texts_by_label))
    )
    descents = {
        name: recurrent.EmbeddingOptimizer(table, prior_uses)
        for name, table in tables.items()
    }
    model = ToxicityModel(vocabulary, network | tables)
    optimizer = recurrent.Adam(network)
    odds = [
        pc.utf8_length(texts).to_numpy() ** LENGTH_EXPONENT for texts in texts_by_label
    ]
    for step, sharpness in enumerate(np.geomspace(*POOLING_SHARPNESS, n_steps)):
        drawn = (
            random.choice(len(each), n, p=each / each.sum())
            for each, n in zip(odds, n_drawn)
        )
        texts = pa.concat_arrays(list(map(pa.Array.take, texts_by_label, drawn)))
        gradients = model.gradients(texts, labels, sharpness)
        pace = 1.0
        if step >= WARM_UP_STEPS:
            pace = 1 - step / n_steps
            optimizer.step(gradients.network, pace * learning_rate)
        for name, pull in gradients.embeddings.items():
            descents[name].step(pull, pace * EMBEDDING_RATE)
    return model


def _build_vocabulary(texts: list[pa.Array]) -> pa.StringArray:
    """The words that the most texts hold, whatever their labels."""
    tallies = []
    for some in iter_bounded_slices(texts, TEXTS_PER_CALL, TEXT_BYTES_PER_CALL):
        words = Words.of(some)
        pairs = np.sort(
            words.numbers.astype(np.int64) * len(some)
            + ragged_indices(np.diff(words.offsets))[0]
        )
        n_texts = np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] // len(some))
        tallies.append(pa.table({"word": words.distinct, "texts": n_texts}))
    totals = (
        pa.concat_tables(tallies)
        .group_by("word", use_threads=False)
        .aggregate([("texts", "sum")])
    )
    common = totals.filter(pc.field("texts_sum") >= MIN_TEXTS_PER_WORD)
    common = common.sort_by([("texts_sum", "descending"), ("word", "ascending")])
    return common["word"][:MAX_WORDS].combine_chunks()


def _compute_logit_gradients(
    logits: np.ndarray, owners: np.ndarray, labels: np.ndarray, sharpness: float
) -> np.ndarray:
    """The loss's derivative by each window's logit. A text's logit is the log-mean-exp of its windows'."""
    worst = np.maximum.reduceat(logits, owners.searchsorted(np.arange(len(labels))))
    weights = np.exp(sharpness * (logits - worst[owners]))
    totals = np.bincount(owners, weights)
    scores = recurrent.sigmoid(worst + np.log(totals / np.bincount(owners)) / sharpness)
    beliefs = labels * scores / (scores + LABEL_NOISE_RATE * (1 - scores))
    return (((scores - beliefs) / totals / len(labels))[owners] * weights).astype(
        logits.dtype
    )


def _split_into_microbatches(by_window: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        by_window, -(-by_window.shape[-1] // WINDOWS_PER_PASS), axis=-1
    )


def _scatter_add_rows(values: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    return np.stack(
        [np.bincount(rows, part, n_rows) for part in values.T], axis=1, dtype=np.float32
    )
