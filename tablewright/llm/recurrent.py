"""A bidirectional GRU with attention pooling, including backpropagation and optimizers.

Both directions are computed together along an axis of length two. Hidden states are laid out as
(units, sequences), so that each gate is one contiguous block.
"""

from typing import NamedTuple

import numpy as np

Parameters = dict[str, np.ndarray]
MASK_VALUE = np.float32(-1e9)
TINY = 1e-30
MAX_RELATIVE_GRAD_NORM = 100.0


class ForwardPass(NamedTuple):
    """Per-sequence logits and the cached activations needed by ``backward``."""

    logits: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    votes: np.ndarray


def init_parameters(
    n_inputs: int, n_units: int, rng: np.random.Generator
) -> Parameters:
    """Initialize parameters. Rows of ``input``, ``recurrent`` and ``bias`` are ordered reset, update, candidate."""
    shapes = {
        "input": (2, 3 * n_units, n_inputs),
        "recurrent": (2, 3 * n_units, n_units),
        "attention": (2 * n_units,),
        "output": (2 * n_units,),
    }
    parameters = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    parameters |= {"bias": np.zeros((2, 3 * n_units, 1)), "output_bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in parameters.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    parameters: Parameters, inputs: np.ndarray, mask: np.ndarray, remember: bool = False
) -> ForwardPass:
    """Run the forward pass on ``inputs`` of shape (time, sequence, feature), ignoring steps where ``mask`` is false."""
    n_steps, n_sequences, _ = inputs.shape
    n_units = parameters["recurrent"].shape[2]
    state = np.zeros((2, n_units, n_sequences), inputs.dtype)
    states = np.empty((n_steps, 2 * n_units, n_sequences), inputs.dtype)
    step_cache = []
    for t in range(n_steps):
        step_input = inputs[[t, -1 - t]]
        step_mask = mask[[t, -1 - t], None].astype(inputs.dtype)
        input_proj = parameters["input"] @ step_input.mT + parameters["bias"]
        hidden_proj = parameters["recurrent"] @ state
        gates = sigmoid(input_proj[:, : 2 * n_units] + hidden_proj[:, : 2 * n_units])
        reset = gates[:, :n_units]
        update = gates[:, n_units:] * step_mask
        candidate_proj = hidden_proj[:, 2 * n_units :]
        candidate = np.tanh(input_proj[:, 2 * n_units :] + reset * candidate_proj)
        if remember:
            step_cache.append(
                (step_input, state, reset, update, candidate_proj, candidate)
            )
        state = state + update * (candidate - state)
        states[t, :n_units], states[-1 - t, n_units:] = state
    attention_scores = np.where(mask, parameters["attention"] @ states, MASK_VALUE)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    # The output layer is linear, so applying it before pooling gives the same logit at lower cost.
    step_logits = parameters["output"] @ states
    return ForwardPass(
        (attention * step_logits).sum(axis=0) + parameters["output_bias"],
        step_cache,
        states,
        attention,
        step_logits,
    )


def backward(
    parameters: Parameters, cache: ForwardPass, d_logits: np.ndarray
) -> tuple[Parameters, np.ndarray]:
    """Backpropagate ``d_logits`` to the parameters and inputs. Requires a forward pass with ``remember=True``."""
    d_step_logits = cache.attention * d_logits
    d_attention_scores = d_step_logits * (
        cache.votes - (cache.attention * cache.votes).sum(axis=0)
    )
    gradients = {
        name: np.zeros_like(parameters[name]) for name in ("input", "recurrent", "bias")
    } | {
        "attention": np.einsum("tus,ts->u", cache.states, d_attention_scores),
        "output": np.einsum("tus,ts->u", cache.states, d_step_logits),
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_states = parameters["output"][:, None] * d_step_logits[:, None]
    d_states += parameters["attention"][:, None] * d_attention_scores[:, None]
    d_forward, d_backward = np.split(d_states, 2, axis=1)
    d_state = 0
    d_inputs = np.zeros(
        (len(cache.steps), *cache.steps[0][0].shape[1:]), d_states.dtype
    )
    for t in reversed(range(len(cache.steps))):
        step_input, state, reset, update, candidate_proj, candidate = cache.steps[t]
        d_state = d_state + np.stack([d_forward[t], d_backward[-1 - t]])
        d_candidate = d_state * update * (1 - candidate**2)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_update = d_state * (candidate - state) * update * (1 - update)
        d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
        d_hidden_proj = np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
        gradients["input"] += d_input_proj @ step_input
        gradients["recurrent"] += d_hidden_proj @ state.mT
        gradients["bias"] += d_input_proj.sum(axis=2, keepdims=True)
        d_step_input = d_input_proj.mT @ parameters["input"]
        d_inputs[t] += d_step_input[0]
        d_inputs[-1 - t] += d_step_input[1]
        d_state = d_state * (1 - update) + parameters["recurrent"].mT @ d_hidden_proj
    return gradients, d_inputs


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates parameters in place."""

    MEAN_DECAY, SQUARE_DECAY, EPSILON = 0.9, 0.99, 1e-3

    def __init__(self, parameters: Parameters):
        self._parameters, self._n_steps = parameters, 0
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        self._n_steps += 1
        bias_correction = (1 - self.SQUARE_DECAY**self._n_steps) ** 0.5 / (
            1 - self.MEAN_DECAY**self._n_steps
        )
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += (1 - self.MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - self.SQUARE_DECAY) * (gradient**2 - second_moment)
            self._parameters[name] -= (
                learning_rate
                * bias_correction
                * first_moment
                / (second_moment**0.5 + self.EPSILON)
            )


def normalize_and_clip_gradients(
    gradients: np.ndarray, observed_fraction: float
) -> np.ndarray:
    """Divide per-occurrence embedding gradients by their mean norm and clip to ``MAX_RELATIVE_GRAD_NORM``.

    An appended column holds the resulting norms. Clipping keeps one mislabelled example from dominating.
    ``gradients`` covers ``observed_fraction`` of all occurrences; the rest count as zero in the mean.
    """
    norms = np.linalg.norm(gradients, axis=1, keepdims=True)
    mean_norm = observed_fraction * norms.mean() + TINY
    return np.hstack([gradients, norms]) / np.maximum(
        norms / MAX_RELATIVE_GRAD_NORM, mean_norm
    )


class EmbeddingOptimizer:
    """Updates an embedding table in place, scaling each row's step by how well its recent gradients agree.

    Expects gradients from ``normalize_and_clip_gradients``. Adam would take large steps on rare rows, letting
    the network overfit on rare words. Instead, each row's gradient sum is divided by the sum of the norms,
    smoothed by ``prior_count`` per step. Rows whose relative step size is below ``SHRINKAGE`` decay to zero.
    """

    DECAY, SHRINKAGE = 0.98, 0.25

    def __init__(self, table: np.ndarray, prior_count: float):
        self._table = table
        self._prior_uses = prior_count
        self._pulls = 0

    def step(self, gradients: np.ndarray, learning_rate: float) -> None:
        self._pulls = self.DECAY * self._pulls + gradients
        self._pulls[:, -1] += self._prior_uses
        self._table -= learning_rate / self._pulls[:, -1:] * self._pulls[:, :-1]
        row_norms = np.sqrt(np.einsum("ij,ij->i", self._table, self._table))[:, None]
        self._table *= np.maximum(
            0, 1 - self.SHRINKAGE * learning_rate / (row_norms + TINY)
        )
