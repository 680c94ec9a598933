"""Text models built from vocabulary embeddings and a linear layer, one for each type of scoring job.

Each takes unpadded lists of token ids. They are the default models for the built-in queries and serve as
reference implementations of the interface that jobs in ``operators.inference`` expect from custom models.
"""

from itertools import chain

import numpy as np
import pyarrow as pa

from tablewright.functions.batches import from_matrix, from_ragged, to_ragged
from tablewright.functions.tokens import MASK, SEP, SPECIAL_TOKENS
from tablewright.models.model import Model
from tablewright.models.weights import Layer, Vocabulary

CONTEXT_TOKENS = 4
# Number of rows scored against the full vocabulary at a time.
ROWS_PER_BLOCK = 64


def _mean_embeddings(vocabulary: Vocabulary, id_lists: pa.Array) -> np.ndarray:
    """Return the mean embedding of each list, or a zero vector for an empty list."""
    ids, offsets = to_ragged(id_lists)
    lengths = np.diff(offsets)
    non_empty = lengths > 0
    means = np.zeros((len(id_lists), vocabulary.embeddings.shape[1]))
    means[non_empty] = (
        np.add.reduceat(vocabulary.embed(ids), offsets[:-1][non_empty])
        / lengths[non_empty, None]
    )
    return means


def _last_embeddings(vocabulary: Vocabulary, id_lists: pa.Array) -> np.ndarray:
    """Return the embeddings of each list's last ``CONTEXT_TOKENS`` tokens, left-padded with zeros."""
    ids, offsets = to_ragged(id_lists)
    positions = offsets[1:, None] + np.arange(-CONTEXT_TOKENS, 0)
    return (
        vocabulary.embed(ids[positions.clip(0)])
        * (positions >= offsets[:-1, None])[..., None]
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores in descending order, breaking ties by lowest index."""
    k = min(k, len(scores))
    candidates = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]


def sentence_encoder(vocabulary: Vocabulary) -> Model:
    """Build a model that maps token ids to a mean-pooled sentence embedding."""
    return Model(
        lambda: lambda ids: from_matrix(_mean_embeddings(vocabulary, ids)),
        "array<double>",
    )


def text_classifier(vocabulary: Vocabulary, head: Layer) -> Model:
    """Build a model that maps token ids to one logit per label."""

    def predict(ids: pa.Array) -> pa.Array:
        return from_matrix(head(_mean_embeddings(vocabulary, ids)))

    return Model(lambda: predict, "array<double>", head.unit_names)


def feature_extractor(vocabulary: Vocabulary, pooler: Layer) -> Model:
    """Build a model that maps token ids to per-token hidden states and a pooled vector.

    Each hidden state is the token's embedding plus half of each adjacent token's embedding.
    """

    def predict(id_lists: pa.Array) -> pa.Array:
        ids, offsets = to_ragged(id_lists)
        embeddings = vocabulary.embed(ids)
        previous = np.roll(embeddings, 1, axis=0)
        following = np.roll(embeddings, -1, axis=0)
        previous[offsets[:-1]] = following[offsets[1:] - 1] = 0
        hidden = embeddings + (previous + following) / 2
        pooled = np.tanh(pooler(hidden[offsets[:-1]]))
        return pa.StructArray.from_arrays(
            [from_ragged(from_matrix(hidden), offsets), from_matrix(pooled)],
            ["hidden_states", "pooled"],
        )

    return Model(
        lambda: predict, "hidden_states array<array<double>>, pooled array<double>"
    )


def token_tagger(vocabulary: Vocabulary, head: Layer) -> Model:
    """Build a model that maps token ids to one logit per tag for each token."""

    def predict(id_lists: pa.Array) -> pa.Array:
        ids, offsets = to_ragged(id_lists)
        return from_ragged(from_matrix(head(vocabulary.embed(ids))), offsets)

    return Model(lambda: predict, "array<array<double>>", head.unit_names)


def span_scorer(vocabulary: Vocabulary, head: Layer) -> Model:
    """Build a model that maps (question ids, passage ids) to answer start and end logits per passage token."""

    def predict(questions: pa.Array, passages: pa.Array) -> pa.Array:
        ids, offsets = to_ragged(passages)
        question_embeddings = np.repeat(
            _mean_embeddings(vocabulary, questions), np.diff(offsets), axis=0
        )
        start_logits, end_logits = head(vocabulary.embed(ids) * question_embeddings).T
        passage_logits = [
            from_ragged(logits, offsets) for logits in (start_logits, end_logits)
        ]
        return pa.StructArray.from_arrays(passage_logits, ["starts", "ends"])

    return Model(lambda: predict, "starts array<double>, ends array<double>")


def mask_filler(vocabulary: Vocabulary) -> Model:
    """Build a model that maps (ids with special tokens added, k) to the top k tokens for each mask.

    Predictions use the two tokens adjacent to the mask. Only the top k candidates are returned from the
    task, never the scores for the full vocabulary.
    """
    candidate_type = pa.struct(
        {"token_id": pa.int64(), "token": pa.string(), "score": pa.float64()}
    )

    def get_top_candidates(logits: np.ndarray, k: int) -> list[tuple[int, str, float]]:
        weights = np.exp(logits - logits.max())
        indices = _top_k_indices(logits, k)
        tokens = (vocabulary.tokens[index] for index in indices)
        return list(
            zip(
                vocabulary.ids[indices],
                tokens,
                weights[indices] / weights.sum(),
                strict=True,
            )
        )

    def predict(id_lists: pa.Array, top_k: pa.Array) -> pa.Array:
        ids, offsets = to_ragged(id_lists)
        mask_positions = np.flatnonzero(ids == vocabulary.id_of(MASK))
        mask_offsets = np.searchsorted(mask_positions, offsets)
        context = vocabulary.embed(ids[mask_positions - 1]) + vocabulary.embed(
            ids[mask_positions + 1]
        )
        blocks = np.split(
            context, range(ROWS_PER_BLOCK, len(mask_positions), ROWS_PER_BLOCK)
        )
        logits = chain.from_iterable(map(vocabulary.scores, blocks))
        k_per_mask = np.repeat(top_k.to_numpy(), np.diff(mask_offsets))
        return from_ragged(
            pa.array(
                map(get_top_candidates, logits, k_per_mask), pa.list_(candidate_type)
            ),
            mask_offsets,
        )

    return Model(
        lambda: predict,
        "array<array<struct<token_id: long, token: string, score: double>>>",
    )


def text_generator(vocabulary: Vocabulary, head: Layer) -> Model:
    """Build a model that maps (prompt ids, sequence number, min length, max length) to generated ids.

    Decoding is greedy over the last ``CONTEXT_TOKENS`` tokens and never repeats a token. Sequence n starts
    with the n-th best token, so sequences differ without random sampling. ``[SEP]`` ends a sequence once it
    has reached the minimum length. All sequences in a batch are decoded together, one token per step.
    """
    eos_index = vocabulary.tokens.index(SEP)
    suppressed_indices = [
        vocabulary.tokens.index(token) for token in SPECIAL_TOKENS if token != SEP
    ]

    def get_nth_best(scores: np.ndarray, rank: int) -> int:
        return _top_k_indices(scores, rank)[-1] if rank > 1 else scores.argmax()

    def generate(prompts: pa.Array, *settings: pa.Array) -> pa.Array:
        sequence_no, min_length, max_length = (values.to_numpy() for values in settings)
        context = _last_embeddings(vocabulary, prompts)
        active_rows = np.arange(len(prompts))
        generated = np.empty((len(prompts), 0), int)
        sequences = {}
        while len(active_rows):
            length = generated.shape[1]
            scores = vocabulary.scores(head(context.sum(axis=1)))
            scores[:, suppressed_indices] = scores[
                length < min_length[active_rows], eos_index
            ] = -np.inf
            np.put_along_axis(scores, generated, -np.inf, axis=1)
            next_tokens = (
                scores.argmax(axis=1)
                if length
                else np.fromiter(map(get_nth_best, scores, sequence_no), int)
            )
            has_candidate = scores[np.arange(len(next_tokens)), next_tokens] > -np.inf
            unfinished = (
                has_candidate
                & (next_tokens != eos_index)
                & (length < max_length[active_rows])
            )
            sequences.update(
                zip(
                    active_rows[~unfinished],
                    vocabulary.ids[generated[~unfinished]],
                    strict=True,
                )
            )
            active_rows = active_rows[unfinished]
            generated = np.column_stack([generated, next_tokens])[unfinished]
            context = np.concatenate(
                [context[:, 1:], vocabulary.embeddings[next_tokens, None]], axis=1
            )[unfinished]
        return pa.array(
            (sequences[row] for row in range(len(prompts))), pa.list_(pa.int64())
        )

    return Model(lambda: generate, "array<long>", batch_size=ROWS_PER_BLOCK)
