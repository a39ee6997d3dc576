"""A NumPy GRU language model (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

Token ids are assigned by descending frequency, and each block of ``class_size`` ids forms a class. The model predicts
the class and then the token within it, which costs about twice the square root of a full softmax. One extra class
represents all out-of-vocabulary tokens. Arrays hold one column per sequence in the batch, so every row is contiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from subtide.llm.arrays import lengths_to_offsets

END = 0

_TOKENS_PER_SOFTMAX = 8192
_MAX_LANES, _MIN_UPDATES = 512, 64
_MAX_GRADIENT_NORM = 1.0


class Weights(NamedTuple):
    """Views into a flat parameter or gradient vector. Gates are stacked in the order reset, update, candidate."""

    embeddings: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_biases: np.ndarray
    to_class: np.ndarray
    class_biases: np.ndarray
    to_token: np.ndarray
    token_biases: np.ndarray


@dataclass(frozen=True)
class NetworkConfig:
    """Model dimensions and training hyperparameters. Backpropagation is truncated to ``window`` tokens."""

    hidden: int = 16
    classes: int = 32
    class_size: int = 32
    window: int = 16
    learning_rate: float = 0.01

    @property
    def rare(self) -> int:
        """The out-of-vocabulary token id, which equals the vocabulary size."""
        return self.classes * self.class_size

    def _shapes(self) -> list[tuple[int, ...]]:
        hidden, n_classes = self.hidden, self.classes
        gru_shapes = [
            (hidden, self.rare + 1),
            (3 * hidden, hidden),
            (3 * hidden, hidden),
            (3 * hidden, 1),
        ]
        class_shapes = [(n_classes + 1, hidden), (n_classes + 1, 1)]
        return [
            *gru_shapes,
            *class_shapes,
            (n_classes, self.class_size, hidden),
            (n_classes, self.class_size, 1),
        ]

    def weights(self, parameters: np.ndarray) -> Weights:
        """Split a flat parameter vector into named views."""
        parts = np.split(
            parameters, np.cumsum([math.prod(shape) for shape in self._shapes()])[:-1]
        )
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes()))
        )

    def initial_parameters(self, frequencies: np.ndarray, seed: int) -> np.ndarray:
        """Return parameters that predict the unigram distribution. Zero-frequency ids get near-zero probability."""
        parameters = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        weights = self.weights(parameters)
        rng = np.random.default_rng(seed)
        for matrix in (weights.embeddings, weights.from_input, weights.from_state):
            matrix[:] = rng.normal(0, self.hidden**-0.5, matrix.shape)
        frequencies = frequencies.clip(min=1e-12)
        by_class = frequencies[: self.rare].reshape(self.classes, self.class_size, 1)
        weights.token_biases[:] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
        weights.class_biases[:, 0] = np.log(
            np.append(by_class.sum(axis=1), frequencies[-1]) / frequencies.sum()
        )
        return parameters


def _step(
    weights: Weights, prev_tokens: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Run one GRU step and return the new hidden state and the activations cached for the backward pass."""
    hidden = len(state)
    embedded = weights.embeddings.take(prev_tokens, axis=1)
    input_proj = weights.from_input @ embedded + weights.gate_biases
    state_proj = weights.from_state @ state
    gates = 0.5 + 0.5 * np.tanh(0.5 * (input_proj[:-hidden] + state_proj[:-hidden]))
    reset = gates[:hidden]
    update = gates[hidden:]
    candidate_proj = state_proj[-hidden:]
    candidate = np.tanh(input_proj[-hidden:] + reset * candidate_proj)
    return candidate + update * (state - candidate), (
        embedded,
        state,
        reset,
        update,
        candidate_proj,
        candidate,
    )


def _softmax_layer(
    layer: tuple[np.ndarray, np.ndarray],
    states: np.ndarray,
    targets: np.ndarray,
    gradients: tuple | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return target log-probabilities. Given ``gradients``, accumulate into them and also return state gradients."""
    logits = layer[0] @ states
    logits += layer[1]
    logits -= logits.max(axis=0)
    target_indices = targets * len(targets) + np.arange(len(targets))
    target_logits = logits.take(target_indices)
    d_logits = np.exp(logits, out=logits)
    sum_exp = d_logits.sum(axis=0)
    if gradients is None:
        return target_logits - np.log(sum_exp), None
    d_logits *= 1 / sum_exp
    d_logits.reshape(-1)[target_indices] -= 1
    gradients[0][:] += d_logits @ states.T
    gradients[1][:] += d_logits.sum(axis=1, keepdims=True)
    return target_logits - np.log(sum_exp), layer[0].T @ d_logits


def _predict(
    network: NetworkConfig,
    weights: Weights,
    states: np.ndarray,
    targets: np.ndarray,
    gradients: Weights | None = None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Apply the class and token levels of the factored softmax. Return values are as for ``_softmax_layer``."""
    classes, members = np.divmod(targets.astype(np.intp), network.class_size)
    layer_grads = gradients and (gradients.to_class, gradients.class_biases)
    log_probs, d_states = _softmax_layer(
        (weights.to_class, weights.class_biases), states, classes, layer_grads
    )
    order = np.argsort(classes.astype(np.uint16), kind="stable")
    for class_id, cols in enumerate(
        np.split(order, np.cumsum(np.bincount(classes)))[: network.classes]
    ):
        if len(cols):
            layer = weights.to_token[class_id], weights.token_biases[class_id]
            layer_grads = gradients and (
                gradients.to_token[class_id],
                gradients.token_biases[class_id],
            )
            token_log_probs, d_token_states = _softmax_layer(
                layer, states.take(cols, axis=1), members[cols], layer_grads
            )
            log_probs[cols] += token_log_probs
            if gradients:
                d_states[:, cols] += d_token_states
    return log_probs, d_states


def window_gradient(
    network: NetworkConfig,
    parameters: np.ndarray,
    tokens: np.ndarray,
    state: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the next-token loss, its gradient and the final hidden state for a window with one row per time step.

    The gradient is truncated: it does not flow into the initial state. A sequence's state is reset after EOS.
    """
    gradient = np.zeros_like(parameters)
    weights = network.weights(parameters)
    gradients = network.weights(gradient)
    state_masks = (tokens[:-1] != END).astype(parameters.dtype)
    states = []
    caches = []
    for prev_tokens, state_mask in zip(tokens, state_masks):
        state, cache = _step(weights, prev_tokens, state * state_mask)
        states.append(state)
        caches.append(cache)
    log_probs, d_outputs = _predict(
        network, weights, np.hstack(states), tokens[1:].ravel(), gradients
    )

    d_state = 0.0
    d_embeddings = []
    hidden = network.hidden
    for cache, state_mask, d_output in reversed(
        list(zip(caches, state_masks, np.hsplit(d_outputs, len(states))))
    ):
        embedded, prev_state, reset, update, candidate_proj, candidate = cache
        d_state = d_state + d_output
        d_tanh = d_state * (1 - update)
        d_candidate = d_tanh * (1 - candidate * candidate)
        d_candidate_proj = d_candidate * reset
        d_reset = d_candidate_proj * candidate_proj * (1 - reset)
        d_update = d_tanh * update * (prev_state - candidate)
        d_gates = np.vstack([d_reset, d_update, d_candidate])
        gradients.from_input[:] += d_gates @ embedded.T
        gradients.gate_biases[:] += d_gates.sum(axis=1, keepdims=True)
        d_embeddings.append(weights.from_input.T @ d_gates)
        d_gates[-hidden:] = d_candidate_proj
        gradients.from_state[:] += d_gates @ prev_state.T
        d_state = (d_state * update + weights.from_state.T @ d_gates) * state_mask
    inputs = tokens[:-1].ravel().astype(np.intp)
    for row, d_row in zip(gradients.embeddings, np.hstack(d_embeddings[::-1])):
        row += np.bincount(inputs, d_row, len(row))
    return -float(log_probs.sum()), gradient, state


class Trainer:
    """Trains a copy of the parameters using truncated backpropagation through time and the Adam optimizer."""

    def __init__(self, network: NetworkConfig, parameters: np.ndarray) -> None:
        self.network = network
        self.parameters = parameters.copy()
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._updates = 0

    def learn(self, tokens: np.ndarray) -> None:
        """Train for one epoch on concatenated texts, batched as equal-length sequences. The last one wraps around."""
        n_seqs = min(
            max(len(tokens) // (self.network.window * _MIN_UPDATES), 1), _MAX_LANES
        )
        steps = -(-len(tokens) // n_seqs)
        state = np.zeros((self.network.hidden, n_seqs), np.float32)
        for start in range(0, steps, self.network.window):
            indices = np.arange(start - 1, min(start + self.network.window, steps))[
                :, None
            ] + steps * np.arange(n_seqs)
            _, gradient, state = window_gradient(
                self.network, self.parameters, tokens.take(indices, mode="wrap"), state
            )
            self._update(gradient / indices[1:].size)

    def _update(self, gradient: np.ndarray) -> None:
        gradient /= max(np.linalg.norm(gradient) / _MAX_GRADIENT_NORM, 1)
        self._updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = (
            self.network.learning_rate
            * math.sqrt(1 - 0.99**self._updates)
            / (1 - 0.9**self._updates)
        )
        self.parameters -= step_size * self._mean / (np.sqrt(self._square) + 1e-5)


def _iter_window_states(
    weights: Weights, tokens: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run all texts as one batch, yielding token positions and their preceding hidden states one window at a time."""
    order = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[order]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    state = np.zeros((len(weights.embeddings), len(order)), weights.embeddings.dtype)
    prev_tokens = np.full(len(order), END)
    positions, states, n_buffered = [], [], 0
    for step, n_active in enumerate(active_counts.tolist()):
        state, _ = _step(weights, prev_tokens[:n_active], state[:, :n_active])
        positions.append(starts[:n_active] + step)
        states.append(state)
        prev_tokens = tokens[positions[-1]]
        n_buffered = n_buffered + n_active
        if n_buffered >= _TOKENS_PER_SOFTMAX or step == len(active_counts) - 1:
            yield np.concatenate(positions), np.hstack(states)
            positions, states, n_buffered = [], [], 0


def log_likelihoods(
    network: NetworkConfig,
    parameters: np.ndarray,
    tokens: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return the natural log-probability of each text, carrying the hidden state across the full text."""
    weights = network.weights(parameters)
    log_probs = np.empty(len(tokens), parameters.dtype)
    for positions, states in _iter_window_states(weights, tokens, lengths):
        log_probs[positions], _ = _predict(network, weights, states, tokens[positions])
    return np.add.reduceat(
        log_probs, lengths_to_offsets(lengths)[:-1], dtype=np.float64
    )
