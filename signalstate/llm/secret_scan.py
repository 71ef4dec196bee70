"""Detection and redaction of credentials in text.

Three fixed rules detect the obvious secrets, and their matches are always reported. Two looser
patterns generate further candidates. A character-level network scores every span in context, and a
candidate is reported if its calibrated score meets the threshold for its kind.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    left,
    length,
    lit,
    right,
    substring,
    xxhash64,
)

from signalstate.llm.frames import sanitize_text, temp_column_name
from signalstate.llm.kernels.char_network import (
    AFTER_CHARS,
    BEFORE_CHARS,
    CharNetwork,
    ValueContext,
    platt_scaling,
    sigmoid,
)
from signalstate.llm.secret_examples import Finding, generate_synthetic_findings
from signalstate.llm.tasks import Columns, annotate


class Pattern(NamedTuple):
    """A regex whose single capture group is the span, if it is at least ``min_chars`` long.

    Matches are leftmost and non-overlapping.
    """

    expression: str
    min_chars: int


RULES = {
    "assign": Pattern(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": Pattern(r"(AKIA[A-Z0-9]+)", 16),
    "hex": Pattern(r"([0-9a-f]{32,})", 32),
}
CANDIDATES = {
    "value": Pattern(r"""[:=] *["']?([^\s"'@,;:<>=/][^\s"'@,;:<>]{7,})""", 8),
    "token": Pattern(r"([A-Za-z0-9+/_.-]{16,}={0,2})", 16),
}
KINDS = (*RULES, *CANDIDATES)

# To exclude plain words, a candidate token must contain a digit or an internal capital letter.
_NON_WORD_PATTERN = r"[0-9]|[a-z][A-Z]"
# Every match of every pattern contains one of these, so most prose needs only one fast pass.
_PREFILTER_PATTERN = rf"[:=]|AKIA|[a-f]{{32}}|{_NON_WORD_PATTERN}"
_HOLDOUT_FRACTION = 0.25
_SPANS = "secrets array<struct<kind: string, start: long, end: long, score: double, match_start: long>>"


class Span(NamedTuple):
    """A code point range [``start``, ``end``) in a text, and the probability that it is a secret.

    The full regex match begins at ``match_start``, which for ``assign`` points to the key name.
    """

    kind: str
    start: int
    end: int
    score: float
    match_start: int


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets with a trained network, Platt scaling and a threshold per candidate kind."""

    network: CharNetwork
    calibration: np.ndarray
    thresholds: Mapping[str, float]

    @classmethod
    def train(
        cls,
        findings: Sequence[Finding],
        min_recall: float = 0.98,
        steps: int = 500,
        seed: int = 0,
    ) -> "SecretScanner":
        """Train on 75% of the findings and calibrate on the remaining holdout set.

        Each threshold is the highest that achieves ``min_recall`` on the holdout secrets of its
        kind, or on all holdout secrets if there are none of that kind.
        """
        labels = np.array([finding.is_secret for finding in findings], bool)
        if min(labels.sum(), (~labels).sum()) < 2:
            raise ValueError(
                "Training needs at least two secrets and two harmless findings"
            )
        is_holdout = np.zeros(len(labels), bool)
        rng = np.random.default_rng(seed)
        for class_indices in np.flatnonzero(labels), np.flatnonzero(~labels):
            n_holdout = math.ceil(len(class_indices) * _HOLDOUT_FRACTION)
            is_holdout[rng.permutation(class_indices)[:n_holdout]] = True

        training, holdout = (
            [findings[i][:3] for i in np.flatnonzero(m)]
            for m in (~is_holdout, is_holdout)
        )
        network = CharNetwork.train(training, labels[~is_holdout], steps, seed)
        logits = network.logits(holdout)
        is_secret = labels[is_holdout]
        calibration = platt_scaling(logits, is_secret)
        scores = sigmoid(np.polyval(calibration, logits))

        thresholds = {}
        for kind, pattern in CANDIDATES.items():
            kind_mask = is_secret & [
                any(_find_matches("".join(parts), kind, pattern)) for parts in holdout
            ]
            ranked = np.sort(scores[kind_mask if kind_mask.any() else is_secret])[::-1]
            thresholds[kind] = float(
                ranked[max(math.ceil(min_recall * len(ranked)) - 1, 0)]
            )
        return cls(network, calibration, thresholds)

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        max_findings: int = 20_000,
        max_chars: int = 512,
        **train_kwargs,
    ) -> "SecretScanner":
        """Train on labelled rows of ``before``, ``value``, ``after`` and ``is_secret``.

        At most ``max_findings`` distinct rows are sampled by hash, with values truncated to
        ``max_chars``. Unlabelled rows are dropped. ``train_kwargs`` are passed to :meth:`train`.
        """
        labelled = findings.dropna(subset="is_secret").select(
            right(sanitize_text("before"), lit(BEFORE_CHARS)).alias("before"),
            left(sanitize_text("value"), lit(max_chars)).alias("value"),
            left(sanitize_text("after"), lit(AFTER_CHARS)).alias("after"),
            col("is_secret").cast("boolean"),
        )
        return cls.train(
            [Finding(*row) for row in _sample(labelled, max_findings)], **train_kwargs
        )

    @classmethod
    def bootstrap(
        cls,
        docs: DataFrame,
        n_passages: int = 500,
        n_findings: int = 10_000,
        seed: int = 0,
    ) -> "SecretScanner":
        """Train on synthetic findings embedded in up to ``n_passages`` 200-character excerpts."""
        passage = substring(
            sanitize_text(), (length(sanitize_text()) / 2).cast("int"), 200
        ).alias("passage")
        passages = [row.passage for row in _sample(docs.select(passage), n_passages)]
        return cls.train(
            generate_synthetic_findings(passages, n_findings, seed), seed=seed
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add ``secrets``: the ``kind``, ``start``, exclusive ``end`` and ``score`` of each span.

        Offsets are in code points. Spans are sorted by start, then by kind in ``KINDS`` order.
        Spans from different rules may overlap; a candidate is dropped if it overlaps a span of an
        earlier kind. A span covers only the value; its full match begins at ``match_start``.
        """

        def scan_batch(batch: pa.RecordBatch) -> Columns:
            return {"secrets": self.find(batch["text"])}

        return annotate(docs, scan_batch, _SPANS, text=sanitize_text())

    def redact(self, docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
        """Replace each run of secret characters in ``text`` with ``placeholder``.

        Texts without secrets, including nulls, are unchanged.
        """
        temp_col = temp_column_name()

        def redact_batch(batch: pa.RecordBatch) -> Columns:
            pairs = zip(batch["text"], self.find(batch["text"]))
            return {
                temp_col: [
                    _redact(t.as_py(), s, placeholder) if s else None for t, s in pairs
                ]
            }

        annotated = annotate(
            docs, redact_batch, f"{temp_col} string", text=sanitize_text()
        )
        return annotated.withColumn("text", coalesce(temp_col, "text")).drop(temp_col)

    def scores(self, contexts: Sequence[ValueContext]) -> np.ndarray:
        """Return the calibrated probability that each value is a secret."""
        return sigmoid(np.polyval(self.calibration, self.network.logits(contexts)))

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return the secret spans of each text in a batch."""
        rows = np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN))
        candidates = [
            (text, _find_candidate_spans(text)) for text in texts.take(rows).to_pylist()
        ]
        contexts = [
            _extract_context(text, span) for text, spans in candidates for span in spans
        ]
        scores = iter(self.scores(contexts).tolist())
        results: list[list[Span]] = [[] for _ in range(len(texts))]
        for row, (text, spans) in zip(rows, candidates):
            covered = np.zeros(len(text), bool)
            for span, score in zip(spans, islice(scores, len(spans))):
                kind, start, end = span[:3]
                if kind in RULES or (
                    score >= self.thresholds[kind] and not covered[start:end].any()
                ):
                    covered[start:end] = True
                    results[row].append(span._replace(score=round(score, 4)))
            results[row].sort(key=lambda span: span.start)
        return results


def _sample(df: DataFrame, size: int) -> list[Row]:
    """Collect up to ``size`` distinct rows with the lowest hashes.

    A plain top-k would collect ``size`` rows from every task, so most rows are filtered out first.
    """
    normalized_hash = xxhash64(*df.columns) / 2.0**64 + 0.5
    prefiltered = df.filter(normalized_hash * df.count() <= 2 * size)
    return prefiltered.distinct().orderBy(normalized_hash).take(size)


def _find_candidate_spans(text: str) -> list[Span]:
    patterns = {**RULES, **CANDIDATES}
    return [
        span
        for kind, pattern in patterns.items()
        for span in _find_matches(text, kind, pattern)
    ]


def _find_matches(text: str, kind: str, pattern: Pattern) -> Iterator[Span]:
    for match in re.finditer(pattern.expression, text, re.ASCII):
        is_word = kind == "token" and not re.search(_NON_WORD_PATTERN, match[1])
        if len(match[1]) >= pattern.min_chars and not is_word:
            yield Span(kind, *match.span(1), math.nan, match.start())


def _extract_context(text: str, span: Span) -> ValueContext:
    before = text[max(span.start - BEFORE_CHARS, 0) : span.start]
    return before, text[span.start : span.end], text[span.end : span.end + AFTER_CHARS]


def _redact(text: str, spans: Sequence[Span], placeholder: str) -> str:
    segments = [text[: spans[0].start]]
    max_end = spans[0].end
    for span in spans[1:]:
        if span.start > max_end:
            segments.append(text[max_end : span.start])
        max_end = max(max_end, span.end)
    return placeholder.join([*segments, text[max_end:]])
