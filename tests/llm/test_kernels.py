"""Test the vectorized kernels against naive reference implementations."""

import math
import os
from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalstate.llm.kernels import alignment, anchors, bwt, differencing
from signalstate.llm.kernels.arrays import flatten_bytes
from signalstate.llm.kernels.char_network import (
    CharNetwork,
    platt_scaling,
    sigmoid,
    encode_views,
)
from signalstate.llm.kernels.crf import forward_backward
from signalstate.llm.kernels.probminhash import WeightedSets
from signalstate.llm.kernels.words import split_words
from tests.llm.corpus import words

no_deadline = settings(deadline=None)
short_texts = st.lists(st.sampled_from("abcdefgh"), min_size=1, max_size=30).map(
    " ".join
)


def spelled(texts: list[str]) -> list[list[str]]:
    tokenized = split_words(pa.array(["cut off", *texts])[1:])
    tokens = [word.decode() for word in tokenized.vocabulary[tokenized.codes]]
    return [tokens[start:end] for start, end in pairwise(tokenized.bounds)]


@no_deadline
@given(st.lists(st.text("aB7é Ж_.\n\x00—😀 ", max_size=12), max_size=5))
def test_split_words_returns_alphanumeric_runs(texts):
    assert spelled(texts) == [words(text) for text in texts]


def test_split_words_separates_ideographs_and_preserves_combining_marks():
    assert spelled(["ab漢字cd", "हिन्दी भाषा"]) == [
        ["ab", "漢", "字", "cd"],
        ["हिन्दी", "भाषा"],
    ]


def probability_jaccard(first: Counter, second: Counter) -> float:
    x, y = (
        Counter({k: 1 + math.log(n) for k, n in counts.items()})
        for counts in (first, second)
    )
    return sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in x | y) for i in x & y)


@no_deadline
@given(short_texts, short_texts)
def test_similarity_is_exact_and_within_upper_bound(first, second):
    sets = WeightedSets.of(pa.array([first, second]), 1)
    expected = probability_jaccard(Counter(first.split()), Counter(second.split()))
    assert sets.similarity(0, sets, 1) == pytest.approx(expected)
    assert sets.similarity_ceilings(slice(0, 1), slice(1, 2))[0, 0] >= expected - 1e-6


@pytest.mark.parametrize(
    "other", ["a " * 90 + "b c d", "a b c d e f g h", "x", "d c b a"]
)
def test_signature_match_rate_approximates_weighted_similarity(other):
    sets = WeightedSets.of(pa.array(["a b c d", other]), 1)
    first, second = sets.signatures(4096)
    assert np.mean(first == second) == pytest.approx(
        sets.similarity(0, sets, 1), abs=0.03
    )


def test_signature_is_independent_of_other_rows_in_batch():
    single = WeightedSets.of(pa.array(["a b c a b"]), 2).signatures(64)
    batched = WeightedSets.of(pa.array(["", "q", "a b c a b"]), 2).signatures(64)
    assert (single[0] == batched[2]).all()


@no_deadline
@given(
    st.lists(
        st.lists(st.text("aab", max_size=40), min_size=1, max_size=3),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 45),
)
def test_bwt_merge_sorts_suffixes_and_computes_lcp_array(shards, depth):
    suffixes, shard_bwts = [], []
    for strings in shards:
        symbols, _ = bwt.append_terminators(*flatten_bytes(pa.array(strings)))
        transformed = bwt.transform(symbols, depth)
        joined = "$".join(strings) + "$"
        suffixes += [
            joined[start:].partition("$")[0][:depth] for start in transformed.starts
        ]
        shard_bwts.append(transformed.before)
    interleave, lcp = bwt.merge(shard_bwts, depth)
    merged = [suffixes[row] for row in interleave]
    assert sorted(interleave) == list(range(len(suffixes)))
    assert merged == sorted(suffixes)
    assert lcp[1:].tolist() == [
        len(os.path.commonprefix(pair)) for pair in pairwise(merged)
    ]


@pytest.mark.parametrize("anchor_bytes", [1, 4, 12])
def test_each_window_has_one_content_defined_anchor(anchor_bytes):
    rng = Random(1)
    texts = [
        "".join(rng.choices("ab", k=size)) for size in (0, 11, 12, 40_000, 3, 30_000)
    ]
    anchor_runs = anchors.find_anchor_runs(
        *flatten_bytes(pa.array(texts)), 12, anchor_bytes
    )
    covered, anchor_by_window = [], {}
    for row, first, last, anchor, _ in zip(*anchor_runs):
        for start in range(first, last + 1):
            covered.append((row, start))
            assert (
                anchor_by_window.setdefault(texts[row][start : start + 12], anchor)
                == anchor
            )
    assert covered == [
        (row, s) for row, text in enumerate(texts) for s in range(len(text) - 11)
    ]


@no_deadline
@given(*[st.lists(st.integers(0, 3), max_size=15)] * 2)
def test_alignment_score_matches_naive_smith_waterman(item, passage):
    def reference_score(text: list[int]) -> int:
        scores = np.zeros((len(item) + 1, len(text) + 1), int)
        for i, j in product(range(len(item)), range(len(text))):
            diagonal = scores[i, j] + (2 if item[i] == text[j] else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
        return scores.max()

    actual = alignment.align(np.array(item), np.array(passage))
    assert (
        actual.score
        == reference_score(passage)
        == reference_score(passage[actual.start : actual.end])
    )


@no_deadline
@given(*[st.lists(st.integers(0, 9), max_size=25).map(np.array)] * 2)
def test_alignment_score_is_within_upper_bound(item, passage):
    assert alignment.align(item, passage).score <= alignment.score_upper_bound(
        item, passage
    )
    assert alignment.score_upper_bound(item, passage + 10) == 0


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(5, 3))
    transitions = rng.normal(size=(3, 3))
    codes = rng.integers(5, size=8)
    bounds = np.array([0, 1, 1, 5, 8])
    marginals = np.zeros((8, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths = [list(path) for path in product(range(3), repeat=end - start)]
        path_weights = np.exp(
            [
                scores[codes[start:end], p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, probability in zip(paths, path_weights / path_weights.sum()):
            marginals[np.arange(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, codes, bounds, transitions)
    np.testing.assert_allclose(actual[0], marginals, atol=1e-5)
    np.testing.assert_allclose(actual[1], transition_counts, atol=1e-5)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = CharNetwork(
        tuple(p.astype(float) for p in CharNetwork.untrained(rng).parameters)
    )
    examples = [("key = ", "Zx81kq", "."), ("the ", "plain", " word")]
    labels = np.array([1, 0])

    def loss() -> float:
        probabilities = sigmoid(network.logits(examples))
        return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))

    for parameter, gradient in zip(
        network.parameters, network.gradients(encode_views(examples)[0], labels)
    ):
        delta = rng.normal(size=parameter.shape) * 1e-7
        base_loss = loss()
        parameter += delta
        assert loss() - base_loss == pytest.approx(np.sum(gradient * delta), rel=1e-2)
        parameter -= delta


def test_platt_scaling_inverts_affine_logit_distortion():
    rng = np.random.default_rng(0)
    true_logits = rng.normal(0, 3, 20_000)
    labels = rng.random(20_000) < sigmoid(true_logits)
    assert platt_scaling(4 * true_logits + 2, labels) == pytest.approx(
        [0.25, -0.5], abs=0.05
    )


def test_differencing_matches_known_partitions():
    assert [total for total, _ in differencing.partition([8, 7, 6, 5, 4], 2)] == [
        14,
        16,
    ]
    assert [total for total, _ in differencing.partition([8, 7, 6, 5, 4], 3)] == [
        8,
        11,
        11,
    ]


@no_deadline
@given(st.lists(st.integers(1, 20), max_size=40), st.integers(0, 3))
def test_packing_is_lossless_and_respects_window_capacity(sizes, trim_rounds):
    windows = differencing.pack(sizes, 20, trim_rounds)
    parts = [part for window in windows for part in window]
    positions = sorted(
        (part.item, part.skipped + offset)
        for part in parts
        for offset in range(part.size)
    )
    assert positions == [
        (item, offset) for item, size in enumerate(sizes) for offset in range(size)
    ]
    assert all(0 < sum(part.size for part in window) <= 20 for window in windows)
    assert trim_rounds or len(parts) == len(sizes)


def test_splitting_items_reduces_window_count():
    assert len(differencing.pack([60] * 100, 100, trim_rounds=0)) == 100
    assert len(differencing.pack([60] * 100, 100, trim_rounds=3)) == 60
