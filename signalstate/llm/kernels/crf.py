"""A linear-chain conditional random field (CRF) that labels each word with a language."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from signalstate.llm.kernels.arrays import lengths_to_bounds, row_indices, concat_ranges
from signalstate.llm.kernels.words import Words, code_points, hash_words

_HASH_BITS = 17
_HASH_FACTOR = np.uint32(0x9E3779B1)
_NGRAM_SIZES = 1, 2, 3
_AFFIX_SIZES = 1, 2, 3
_LEXICON_WORDS = 2000

_STEPS, _CHAINS_PER_STEP = 60, 96
_SPANS_PER_CHAIN = 3
_MAX_SPAN_WORDS = 24
_SWITCH_RATE = 0.5
_WEIGHT_RATE, _TRANSITION_RATE = 0.03, 0.3


@dataclass(frozen=True)
class WordTagger:
    """A CRF with per-label feature ``weights``, ``transitions`` and frequent-word ``lexicons``."""

    weights: np.ndarray
    transitions: np.ndarray
    lexicons: list[np.ndarray]

    def label(self, words: Words) -> np.ndarray:
        """Return each word's marginal label probabilities, conditioned on its full text."""
        scores = self._scores(*self._features(words.vocabulary), len(words.vocabulary))
        return forward_backward(scores, words.codes, words.bounds, self.transitions)[0]

    @classmethod
    def train(cls, words: Words, labels: np.ndarray, seed: int) -> "WordTagger":
        """Train on texts that each have at least one word and a single label (0, 1, ...).

        Generates code-switched sequences by splicing random spans of the texts, and maximizes
        the conditional likelihood of their labels with AdaGrad.
        """
        n_labels = labels.max() + 1
        word_labels = labels[row_indices(words.bounds)]
        tagger = cls(
            np.zeros((n_labels, 2**_HASH_BITS + n_labels), np.float32),
            np.zeros((n_labels, n_labels), np.float32),
            [_build_lexicon(words, word_labels == label) for label in range(n_labels)],
        )
        parameters = (tagger.weights, _WEIGHT_RATE), (
            tagger.transitions,
            _TRANSITION_RATE,
        )
        accumulators = [np.ones_like(param) for param, _ in parameters]
        rng = np.random.default_rng(seed)
        for _ in range(_STEPS):
            positions, bounds = _spliced_chains(words.bounds, rng)
            unique_codes, codes = np.unique(words.codes[positions], return_inverse=True)
            chains = Words(words.vocabulary[unique_codes], codes, bounds)
            gradients = tagger.gradients(chains, word_labels[positions])
            for (param, lr), gradient, accumulator in zip(
                parameters, gradients, accumulators
            ):
                accumulator += gradient**2
                param += lr * gradient / np.sqrt(accumulator)
        return tagger

    def gradients(
        self, chains: Words, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the log-likelihood gradients with respect to the weights and transitions."""
        word_ids, features = self._features(chains.vocabulary)
        scores = self._scores(word_ids, features, len(chains.vocabulary))
        expected, expected_transitions = forward_backward(
            scores, chains.codes, chains.bounds, self.transitions
        )
        observed = np.eye(len(self.transitions), dtype=np.float32)[labels]
        d_scores = [
            np.bincount(chains.codes, errors) for errors in (observed - expected).T
        ]
        n_features = self.weights.shape[1]
        d_weights = [
            np.bincount(features, errors[word_ids], n_features) for errors in d_scores
        ]
        non_initial = np.setdiff1d(np.arange(len(labels)), chains.bounds)
        observed_transitions = observed[non_initial - 1].T @ observed[non_initial]
        return (
            np.array(d_weights, np.float32),
            observed_transitions - expected_transitions,
        )

    def _features(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Extract n-gram, affix and lexicon features as parallel arrays of word and feature IDs."""
        # Pad words with spaces to distinguish affixes from word-internal n-grams.
        chars = code_points(b" ".join([b"", *vocabulary, b""]).decode())
        spaces = np.flatnonzero(chars == ord(" "))
        starts = spaces[:-1] + 1
        lengths = np.diff(spaces) - 1
        word_ids = []
        features = []
        hashes = np.zeros(len(chars) + 1, np.uint32)
        for size in range(1, max(*_NGRAM_SIZES, max(_AFFIX_SIZES) + 1) + 1):
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 15 ^ chars[size - 1 :]
            ) * _HASH_FACTOR
            buckets = hashes >> (32 - _HASH_BITS)
            if size in _NGRAM_SIZES:
                counts = np.maximum(lengths - size + 1, 0)
                word_ids.append(row_indices(lengths_to_bounds(counts)))
                features.append(buckets[concat_ranges(starts, counts)])
            if size - 1 in _AFFIX_SIZES:
                eligible = np.flatnonzero(lengths >= size - 1)
                word_ids += [eligible, eligible]
                features += [
                    buckets[spaces[eligible]],
                    buckets[spaces[eligible + 1] - size + 1],
                ]
        word_hashes = hash_words(vocabulary)
        for label, lexicon in enumerate(self.lexicons):
            nearest = lexicon.take(np.searchsorted(lexicon, word_hashes), mode="clip")
            word_ids.append(np.flatnonzero(nearest == word_hashes))
            features.append(np.full(len(word_ids[-1]), 2**_HASH_BITS + label))
        return np.concatenate(word_ids), np.concatenate(features)

    def _scores(
        self, word_ids: np.ndarray, features: np.ndarray, n_words: int
    ) -> np.ndarray:
        sums = [
            np.bincount(word_ids, weights[features], n_words)
            for weights in self.weights
        ]
        return np.column_stack(sums)


def forward_backward(
    scores: np.ndarray, codes: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position label marginals and expected transition counts.

    The emission scores at position ``i`` are ``scores[codes[i]]``. Chains are batched in a
    time-major layout, longest first, so that each time step is one matrix product.
    """
    lengths = np.diff(bounds)
    step_bounds = lengths_to_bounds(len(lengths) - np.cumsum(np.bincount(lengths))[:-1])
    step_indices = row_indices(step_bounds)
    starts = bounds[np.argsort(-lengths, kind="stable")]
    positions = starts[np.arange(len(codes)) - step_bounds[step_indices]] + step_indices

    emissions = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float32)
    forward = emissions.take(codes[positions], axis=0)
    exp_transitions = np.exp(transitions - transitions.max()).astype(np.float32)
    ones = np.ones_like(exp_transitions)
    expected = np.zeros(exp_transitions.shape)
    step_probs = [forward[start:end] for start, end in pairwise(step_bounds.tolist())]
    for prev_probs, probs in zip([None, *step_probs], step_probs):
        if prev_probs is not None:
            probs *= prev_probs[: len(probs)].dot(exp_transitions)
        probs /= probs.dot(ones)
    # The backward pass converts filtered probabilities to smoothed marginals in place.
    for next_probs, probs in pairwise(reversed(step_probs)):
        active_probs = probs[: len(next_probs)]
        smoothing_ratio = next_probs / active_probs.dot(exp_transitions)
        expected += active_probs.T.dot(smoothing_ratio)
        active_probs *= smoothing_ratio.dot(exp_transitions.T)

    marginals = np.empty_like(forward)
    marginals[positions] = forward / forward.dot(ones)
    return marginals, expected * exp_transitions


def _build_lexicon(words: Words, mask: np.ndarray) -> np.ndarray:
    """Return the sorted hashes of the most frequent words selected by ``mask``."""
    codes, counts = np.unique(words.codes[mask], return_counts=True)
    ranked = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
    # Words seen only once would inflate the lexicon hit rate in training relative to inference.
    frequent = ranked[counts[ranked] >= min(2, counts.max())]
    return np.sort(hash_words(words.vocabulary[codes[frequent]]))


def _spliced_chains(
    bounds: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word positions and bounds of random chains spliced from one or more texts."""
    text_ids = rng.integers(len(bounds) - 1, size=(_CHAINS_PER_STEP, _SPANS_PER_CHAIN))
    text_ids = np.where(
        rng.random(text_ids.shape) < _SWITCH_RATE, text_ids, text_ids[:, :1]
    )
    text_lengths = np.diff(bounds)[text_ids]
    lengths = np.minimum(
        rng.integers(1, _MAX_SPAN_WORDS + 1, text_ids.shape), text_lengths
    )
    starts = bounds[text_ids] + rng.integers(text_lengths - lengths + 1)
    return concat_ranges(starts.ravel(), lengths.ravel()), lengths_to_bounds(
        lengths.sum(axis=1)
    )
