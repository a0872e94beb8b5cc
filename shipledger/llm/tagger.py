"""A character-level BiLSTM-CRF tagger (Huang, Xu and Yu, 2015), implemented in NumPy.

A batch of windows has shape (positions, windows), so each time step operates on contiguous rows. Both directions are
computed together along a leading axis. Tags follow the BIO scheme: 0 is outside any span, and kind k uses 2k + 1 as
its begin tag and 2k + 2 as its inside tag.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shipledger.llm.arrays import to_code_points

# All non-ASCII characters share one code. Code 0 also pads windows that extend past either end of the text.
_NON_ASCII_CODE = 128
_FLOAT_DTYPE = np.float32

_ADAM_BETAS = 0.9, 0.99
_MAX_GRADIENT_NORM = 5.0


class TaggerWeights(NamedTuple):
    embedding: np.ndarray  # (embedding_dim, character codes)
    gates: (
        np.ndarray
    )  # (directions, 4 * hidden_size, hidden_size + embedding_dim + 1 for the bias)
    output: np.ndarray  # (directions, num_tags, hidden_size)
    transitions: np.ndarray  # (source tag, target tag)


class _LstmStep(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    previous_cell: np.ndarray
    cell: np.ndarray
    squashed: np.ndarray
    hidden: np.ndarray


def encode_characters(text: str) -> np.ndarray:
    """Encode text as character codes. Digits map to "0" because a number's format, not its value, identifies its kind."""
    codes = np.minimum(to_code_points(text), _NON_ASCII_CODE).astype(np.uint8)
    codes[(codes >= ord("1")) & (codes <= ord("9"))] = ord("0")
    return codes


def initialize_weights(
    num_tags: int, hidden_size: int, embedding_dim: int, rng: np.random.Generator
) -> TaggerWeights:
    gates = rng.normal(0, 0.2, (2, 4 * hidden_size, hidden_size + embedding_dim + 1))
    gates[
        :, hidden_size : 2 * hidden_size, -1
    ] += 1.5  # Bias the forget gate to retain cell state early in training.
    embedding = rng.normal(0, 0.5, (embedding_dim, _NON_ASCII_CODE + 1))
    output = rng.normal(0, 0.2, (2, num_tags, hidden_size))
    params = embedding, gates, output, np.zeros((num_tags, num_tags))
    return TaggerWeights(*(param.astype(_FLOAT_DTYPE) for param in params))


def emissions(weights: TaggerWeights, codes: np.ndarray) -> np.ndarray:
    """Return the emission score of each tag for each character, with shape (positions, tags, windows)."""
    return _scores(weights, codes, _iter_lstm_steps(weights, codes))


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequence for each window."""
    # Score paths relative to the all-outside path so totals stay small for any window length.
    best_scores = scores - scores[:, :1]
    transitions = transitions - transitions[0, 0]
    for position in range(1, len(best_scores)):
        best_scores[position] += (
            best_scores[position - 1][:, None] + transitions[:, :, None]
        ).max(axis=0)
    # Only backtrack through windows whose best path scores higher than the all-outside path.
    tags = np.zeros(scores.shape[::2], np.uint8)
    tagged_windows = np.flatnonzero(best_scores[-1].max(axis=0) > 0)
    best_scores = best_scores.take(tagged_windows, axis=2)
    next_transition = 0
    for position in reversed(range(len(best_scores))):
        tags[position, tagged_windows] = best_tags = (
            best_scores[position] + next_transition
        ).argmax(axis=0)
        next_transition = transitions.take(best_tags, axis=1)
    return tags


def fit(
    weights: TaggerWeights,
    codes: np.ndarray,
    tags: np.ndarray,
    num_steps: int,
    batch_size: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> TaggerWeights:
    """Maximise the likelihood of the tags using Adam with linear learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    cell_state = np.zeros((2, weights.output.shape[2], batch_size), _FLOAT_DTYPE)
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(codes.shape[1], size=batch_size)
        # Half of the windows keep the previous batch's cell state so the network generalises to longer windows.
        cell_state[:, :, ::2] = 0
        _, grads, cell_state = compute_loss_and_gradients(
            weights, codes[:, batch_indices], tags[:, batch_indices], cell_state
        )
        clip_scale = min(
            1.0,
            _MAX_GRADIENT_NORM
            / (float(np.sqrt(sum((grad**2).sum() for grad in grads))) + 1e-12),
        )
        updated_params = []
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += (1 - _ADAM_BETAS[0]) * (clip_scale * grad - first_moment)
            second_moment += (1 - _ADAM_BETAS[1]) * (
                (clip_scale * grad) ** 2 - second_moment
            )
            denominator = np.sqrt(second_moment / (1 - _ADAM_BETAS[1] ** step)) + 1e-6
            updated_params.append(
                param
                - learning_rate
                * (1 - step / (num_steps + 1))
                * first_moment
                / (1 - _ADAM_BETAS[0] ** step)
                / denominator
            )
        weights = TaggerWeights(*updated_params)
    return weights


def compute_loss_and_gradients(
    weights: TaggerWeights,
    codes: np.ndarray,
    tags: np.ndarray,
    initial_cell: np.ndarray | None = None,
) -> tuple[float, TaggerWeights, np.ndarray]:
    """Return the mean negative log-likelihood per window, its gradients and the final cell states.

    Gradients are computed by backpropagation through time.
    """
    steps = list(_iter_lstm_steps(weights, codes, initial_cell))
    loss, grad_scores, grad_transitions = _crf_loss(
        _scores(weights, codes, steps), weights.transitions, tags
    )
    grad_scores = np.stack([grad_scores, grad_scores[::-1]], axis=1).astype(
        weights.output.dtype
    )
    grad_output_weights = (
        grad_scores @ np.stack([step.hidden for step in steps]).mT
    ).sum(axis=0)

    hidden_size = weights.output.shape[2]
    grad_gate_weights = np.zeros_like(weights.gates)
    grad_features = []
    grad_hidden = 0
    grad_cell = 0
    for step, grad_from_scores in zip(
        reversed(steps), (weights.output.mT @ grad_scores)[::-1]
    ):
        input_gate, forget_gate, output_gate, candidate = _split_gates(step.gates)
        grad_hidden = grad_hidden + grad_from_scores
        grad_cell = grad_cell + grad_hidden * output_gate * _isru_derivative(
            step.squashed
        )
        grad_gates = (
            grad_cell * candidate,
            grad_cell * step.previous_cell,
            grad_hidden * step.squashed,
            grad_cell * input_gate,
        )
        grad_preactivation = np.concatenate(grad_gates, axis=1)
        grad_preactivation[:, : 3 * hidden_size] *= (
            _isru_derivative(2 * step.gates[:, : 3 * hidden_size] - 1) / 2
        )
        grad_preactivation[:, 3 * hidden_size :] *= _isru_derivative(candidate)
        grad_gate_weights += grad_preactivation @ step.inputs.mT
        grad_inputs = weights.gates.mT @ grad_preactivation
        grad_hidden = grad_inputs[:, :hidden_size]
        grad_cell = grad_cell * forget_gate
        grad_features.append(grad_inputs[:, hidden_size:-1])

    grad_features = np.stack(grad_features)
    grad_characters = (grad_features[::-1, 0] + grad_features[:, 1]).transpose(1, 0, 2)
    grad_embedding = np.stack(
        [
            np.bincount(codes.ravel(), row.ravel(), _NON_ASCII_CODE + 1)
            for row in grad_characters
        ]
    )
    return (
        loss,
        TaggerWeights(
            grad_embedding, grad_gate_weights, grad_output_weights, grad_transitions
        ),
        steps[-1].cell,
    )


def _iter_lstm_steps(
    weights: TaggerWeights, codes: np.ndarray, initial_cell: np.ndarray | None = None
) -> Iterator[_LstmStep]:
    hidden_size = weights.output.shape[2]
    dtype = weights.output.dtype
    hidden = np.zeros((2, hidden_size, codes.shape[1]), dtype)
    cell = hidden if initial_cell is None else initial_cell
    for forward_codes, backward_codes in zip(codes, codes[::-1]):
        inputs = np.ones((2, weights.gates.shape[2], codes.shape[1]), dtype)
        inputs[:, :hidden_size] = hidden
        weights.embedding.take(
            forward_codes, axis=1, out=inputs[0, hidden_size:-1], mode="clip"
        )
        weights.embedding.take(
            backward_codes, axis=1, out=inputs[1, hidden_size:-1], mode="clip"
        )
        gates = _isru(weights.gates @ inputs)
        gates[:, : 3 * hidden_size] += 1
        gates[:, : 3 * hidden_size] *= 0.5
        input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
        previous_cell = cell
        cell = forget_gate * cell + input_gate * candidate
        cell_activation = _isru(cell)
        hidden = output_gate * cell_activation
        yield _LstmStep(inputs, gates, previous_cell, cell, cell_activation, hidden)


def _isru(values: np.ndarray) -> np.ndarray:
    """Apply the tanh-like ISRU activation, ``x / sqrt(1 + x * x)``. NumPy's tanh would dominate the runtime."""
    scale = values * values
    scale += 1
    return np.divide(values, np.sqrt(scale, out=scale), out=scale)


def _isru_derivative(activation: np.ndarray) -> np.ndarray:
    complement = np.maximum(1 - activation * activation, 0)
    return complement * np.sqrt(complement)


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(2, 4, -1, gates.shape[2]).swapaxes(0, 1)


def _scores(
    weights: TaggerWeights,
    codes: np.ndarray,
    steps: Iterator[_LstmStep] | list[_LstmStep],
) -> np.ndarray:
    scores = np.zeros(
        (len(codes), weights.output.shape[1], codes.shape[1]), weights.output.dtype
    )
    for position, step in enumerate(steps):
        forward, backward = weights.output @ step.hidden
        scores[position] += forward
        scores[-1 - position] += backward
    return scores


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and gradients (expected minus observed counts) with the scaled forward-backward algorithm."""
    length, num_tags, num_windows = scores.shape
    scores = scores.astype(float) - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(float))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty((length, 1, num_windows))
    for position in range(length):
        if position:
            forward[position] *= exp_transitions.T @ forward[position - 1]
        scales[position] = forward[position].sum(axis=0)
        forward[position] /= scales[position]
    exp_scores /= scales
    for position in range(length - 1, 0, -1):
        backward[position - 1] = exp_transitions @ (
            exp_scores[position] * backward[position]
        )

    observed = (tags[:, None] == np.arange(num_tags)[:, None]).astype(float)
    observed_transitions = (observed[:-1] @ observed[1:].mT).sum(axis=0)
    expected_transitions = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (observed * scores).sum()
        - (observed_transitions * transitions).sum()
    )
    return (
        loss / num_windows,
        (forward * backward - observed) / num_windows,
        (expected_transitions - observed_transitions) / num_windows,
    )
