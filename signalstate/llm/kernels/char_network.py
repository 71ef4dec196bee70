"""A small character-level CNN that classifies a string together with its context."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from signalstate.llm.kernels.arrays import lengths_to_bounds
from signalstate.llm.kernels.words import code_points

BEFORE_CHARS, VALUE_CHARS, AFTER_CHARS = 24, 48, 8

_VIEW_CHARS = BEFORE_CHARS + VALUE_CHARS + AFTER_CHARS
# Pool separately over the far left context, near left context, value and right context.
_ZONES = 0, BEFORE_CHARS // 2, BEFORE_CHARS, BEFORE_CHARS + VALUE_CHARS, _VIEW_CHARS
# ASCII plus one out-of-vocabulary symbol.
_SYMBOLS = 129
_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.hexdigits,
    string.punctuation,
    string.whitespace,
)
_EMBEDDING = 16
_WIDTH = 5
_FILTERS = 32
_HIDDEN = 32
_BATCH, _RATE = 48, 0.01
_SCORING_BATCH = 512

# (left context, candidate value, right context)
ValueContext = tuple[str, str, str]


def encode_views(candidates: Sequence[ValueContext]) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-width encoded views and per-candidate bounds. Long values span several views."""
    rows, counts = [], []
    for before, value, after in candidates:
        left = before[-BEFORE_CHARS:].rjust(BEFORE_CHARS, "\0")
        right = after[:AFTER_CHARS].ljust(AFTER_CHARS, "\0")
        last_start = max(len(value) - VALUE_CHARS, 0)
        starts = [*range(0, last_start, VALUE_CHARS), last_start]
        rows += (
            left + value[s : s + VALUE_CHARS].ljust(VALUE_CHARS, "\0") + right
            for s in starts
        )
        counts.append(len(starts))
    symbols = np.minimum(code_points("".join(rows)), _SYMBOLS - 1).astype(np.uint8)
    return symbols.reshape(-1, _VIEW_CHARS), lengths_to_bounds(counts)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class CharNetwork:
    """Character CNN: embedding, convolution, per-zone max pooling, hidden layer and one logit."""

    parameters: tuple[np.ndarray, ...]

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "CharNetwork":
        """Initialize random weights, seeding the embedding with character class indicators."""
        pooled_dim = (len(_ZONES) - 1) * _FILTERS
        layer_shapes = (
            (_WIDTH * _EMBEDDING, _FILTERS),
            (pooled_dim, _HIDDEN),
            (_HIDDEN, 1),
        )
        parameters = [rng.normal(0, 0.5, (_SYMBOLS, _EMBEDDING))]
        parameters[0][:, : len(_CLASSES)] = [
            [chr(symbol) in char_class for char_class in _CLASSES]
            for symbol in range(_SYMBOLS)
        ]
        for fan_in, fan_out in layer_shapes:
            parameters += [
                rng.normal(0, fan_in**-0.5, (fan_in, fan_out)),
                np.zeros(fan_out),
            ]
        return cls(tuple(param.astype(np.float32) for param in parameters))

    @classmethod
    def train(
        cls,
        candidates: Sequence[ValueContext],
        labels: np.ndarray,
        steps: int,
        seed: int,
    ) -> "CharNetwork":
        """Minimize log loss with Adam, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        network, (symbols, bounds) = cls.untrained(rng), encode_views(candidates)
        moments = [
            np.zeros((2, *param.shape), np.float32) for param in network.parameters
        ]
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH)
            rows = rng.integers(bounds[batch_indices], bounds[batch_indices + 1])
            gradients = network.gradients(symbols[rows], labels[batch_indices])
            lr = _RATE * (1 - step / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for param, gradient, (mean, mean_sq) in zip(
                network.parameters, gradients, moments
            ):
                mean += 0.1 * (gradient - mean)
                mean_sq += 0.01 * (gradient**2 - mean_sq)
                param -= lr * mean / (np.sqrt(mean_sq) + 1e-8)
        return network

    def logits(self, candidates: Sequence[ValueContext]) -> np.ndarray:
        """Return each candidate's maximum logit across its views."""
        symbols, bounds = encode_views(candidates)
        scores = np.empty(len(symbols))
        for start in range(0, len(symbols), _SCORING_BATCH):
            batch = slice(start, start + _SCORING_BATCH)
            scores[batch] = self._forward(symbols[batch])[-1]
        return np.maximum.reduceat(scores, bounds[:-1])

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each parameter."""
        _, filters, _, w_hidden, _, w_output, _ = self.parameters
        patches, conv, pooled, hidden, logits = self._forward(symbols)
        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)[
            :, None
        ]
        d_hidden = d_logits @ w_output.T * (hidden > 0)
        d_pooled = np.split(d_hidden @ w_hidden.T, len(_ZONES) - 1, axis=1)
        d_conv = np.zeros_like(conv)
        for start, end, d_out in zip(_ZONES, _ZONES[1:], d_pooled):
            max_indices = conv[:, start:end].argmax(axis=1, keepdims=True)
            np.put_along_axis(d_conv, max_indices + start, d_out[:, None], axis=1)
        d_conv = d_conv.reshape(-1, _FILTERS)

        max_indices = np.flatnonzero(d_conv.any(axis=1))
        d_max = d_conv[max_indices]
        d_embedding = np.zeros(_SYMBOLS * _EMBEDDING, np.float32)
        patch_symbols = _sliding_windows(symbols)[max_indices].astype(np.int64)
        flat_indices = patch_symbols[:, :, None] * _EMBEDDING + np.arange(_EMBEDDING)
        np.add.at(d_embedding, flat_indices.ravel(), (d_max @ filters.T).ravel())
        gradients = [d_embedding.reshape(_SYMBOLS, _EMBEDDING)]
        for inputs, d_out in (
            (patches[max_indices], d_max),
            (pooled, d_hidden),
            (hidden, d_logits),
        ):
            gradients += [inputs.T @ d_out, d_out.sum(axis=0)]
        return gradients

    def _forward(self, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        embedding, filters, b_conv, w_hidden, b_hidden, w_output, b_output = (
            self.parameters
        )
        patches = embedding.take(_sliding_windows(symbols), axis=0).reshape(
            -1, _WIDTH * _EMBEDDING
        )
        conv = (patches @ filters + b_conv).reshape(len(symbols), _VIEW_CHARS, _FILTERS)
        pooled = np.hstack(
            [conv[:, a:b].max(axis=1) for a, b in zip(_ZONES, _ZONES[1:])]
        )
        hidden = np.maximum(pooled @ w_hidden + b_hidden, 0)
        return patches, conv, pooled, hidden, (hidden @ w_output + b_output)[:, 0]


def platt_scaling(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that calibrate the logits, following Platt (1999)."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
    return coefficients


def _sliding_windows(symbols: np.ndarray) -> np.ndarray:
    padded = np.pad(symbols, ((0, 0), (_WIDTH // 2, _WIDTH // 2)))
    return sliding_window_view(padded, _WIDTH, axis=1).reshape(-1, _WIDTH)
