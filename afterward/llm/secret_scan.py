"""Secret detection and redaction using known patterns and randomness tests on long tokens.

A token is flagged as a secret if the ``randomness`` tests cannot distinguish it from a random string. Short
identifiers often pass by chance while long ones rarely do, so the p-value cutoff is fitted per encoding and length
band. Cutoffs are fitted on all distinct tokens in the corpus to control the false discovery rate.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from math import log2, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.llm.randomness import infer_encoding, randomness_p_value
from afterward.llm.tasks import annotate
from afterward.llm.text import replace_spans

REDACTION_MARKER = "[REDACTED]"

# Maps each kind to a regex whose only capture group is the secret, and the secret's minimum length.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*PATTERNS, RANDOM_KIND)

# Tokens are extracted from long candidate strings and tested both with and without base64 punctuation.
CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}"
_TOKEN_PATTERNS = (r"[A-Za-z0-9+/]{20,}", r"[A-Za-z0-9_-]{20,}", r"[A-Za-z0-9]{20,}")
_WORDS_OR_NUMBER_PATTERN = r"[A-Z]?[a-z+/_-]+|[A-Z+/_-]+|[0-9+/_-]+"
_HISTOGRAM_BINS = 100


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, significance: float = 0.01
) -> DataFrame:
    """Add or replace ``secret_spans`` and ``redacted_text``, substituting ``REDACTION_MARKER`` for each secret.

    A pattern's span covers the full match, so an assignment's span starts at the name, but only the value is redacted.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted by start, then
    in ``SECRET_KINDS`` order. Spans of different kinds may overlap, but a random token contained in another span is
    omitted. Null and empty texts have no spans and are unchanged. Every row is scanned, including duplicates and
    rows with a null id. Empty input returns an empty DataFrame.
    """
    cutoffs = fit_cutoffs(docs, false_discovery_rate, significance)
    schema = "secret_spans array<struct<kind: string, start: bigint, end: bigint>>, redacted_text string"
    scanned = annotate(docs, schema, lambda texts: _scan_texts(texts, cutoffs))
    return scanned.withColumn("redacted_text", F.coalesce("redacted_text", "text"))


def fit_cutoffs(
    docs: DataFrame, false_discovery_rate: float, significance: float
) -> dict[tuple[str, int], float]:
    """Fit a p-value cutoff per encoding and length band. Only fixed-size histograms are collected to the driver."""

    def extract_candidates(texts: list[str]) -> list[tuple]:
        rows = [([],) for _ in texts]
        for row_idx, match in _iter_matches(
            texts, pa.array(texts, pa.large_string()), CANDIDATE_PATTERN
        ):
            rows[row_idx][0].append(match[0])
        return rows

    def bin_p_values(texts: list[str]) -> Iterator[tuple]:
        for text in texts:
            yield (
                [
                    (*stratum, min(int(p * _HISTOGRAM_BINS), _HISTOGRAM_BINS - 1))
                    for _, stratum, p in _score_tokens(text)
                ],
            )

    candidates = annotate(
        docs.select("text"), "runs array<string>", extract_candidates
    ).select(F.explode("runs").alias("text"))
    tokens = annotate(
        candidates.distinct(),
        "tokens array<struct<encoding: string, band: int, bin: int>>",
        bin_p_values,
    )
    counts = (
        tokens.select(F.inline("tokens")).groupBy("encoding", "band", "bin").count()
    )
    histograms = defaultdict(lambda: np.zeros(_HISTOGRAM_BINS))
    for encoding, band, bin_idx, count in counts.collect():
        histograms[encoding, band][bin_idx] = count
    return {
        stratum: compute_cutoff(hist, false_discovery_rate, significance)
        for stratum, hist in histograms.items()
    }


def compute_cutoff(
    histogram: np.ndarray, false_discovery_rate: float, significance: float
) -> float:
    """Return the lowest p-value cutoff that meets the target false discovery rate, floored at ``significance``.

    P-values are uniform for random tokens and cluster near 0 for others, so the upper half of the histogram
    estimates the number of random tokens (Storey, 2002). The estimate is padded by one standard error, and by at
    least four tokens, because a very small sample is not enough evidence to rule any token out.
    """
    edges = np.arange(len(histogram)) / len(histogram)
    tail_counts = np.cumsum(histogram[::-1])[::-1]
    estimated_random = 2 * tail_counts[len(histogram) // 2]
    random_tail_counts = (estimated_random + sqrt(estimated_random + 16)) * (1 - edges)
    return max(
        significance,
        float(edges[random_tail_counts >= (1 - false_discovery_rate) * tail_counts][0]),
    )


def _score_tokens(
    candidate: str,
) -> Iterator[tuple[tuple[int, int], tuple[str, int], float]]:
    """Yield the span, stratum and p-value of each token in a candidate string, skipping plain words and numbers."""
    for start, end in {
        match.span()
        for pattern in _TOKEN_PATTERNS
        for match in re.finditer(pattern, candidate)
    }:
        token = candidate[start:end]
        if not re.fullmatch(_WORDS_OR_NUMBER_PATTERN, token):
            encoding = infer_encoding(token)
            yield (start, end), (
                encoding,
                int(2 * log2(len(token))),
            ), randomness_p_value(token, encoding)


def _iter_matches(
    texts: list[str], text_array: pa.Array, pattern: str
) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering with Arrow so the slower offset search runs on few texts."""
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(text_array, pattern)
    ).to_pylist():
        yield from (
            (row_idx, match) for match in re.finditer(pattern, texts[row_idx], re.ASCII)
        )


def _scan_texts(
    texts: list[str], cutoffs: Mapping[tuple[str, int], float]
) -> Iterator[tuple]:
    text_array = pa.array(texts, pa.large_string())
    findings = defaultdict(list)
    redaction_spans = defaultdict(list)
    for kind, (pattern, min_length) in PATTERNS.items():
        for row_idx, match in _iter_matches(texts, text_array, pattern):
            if len(match[1]) >= min_length:
                findings[row_idx].append((kind, *match.span()))
                redaction_spans[row_idx].append(match.span(1))
    for row_idx, candidate in _iter_matches(texts, text_array, CANDIDATE_PATTERN):
        for (start, end), stratum, p in _score_tokens(candidate[0]):
            if p >= cutoffs[stratum]:
                findings[row_idx].append(
                    (RANDOM_KIND, candidate.start() + start, candidate.start() + end)
                )
                redaction_spans[row_idx].append(
                    (candidate.start() + start, candidate.start() + end)
                )

    for row_idx, text in enumerate(texts):
        spans = _sort_and_deduplicate_spans(findings.get(row_idx, []))
        yield spans, (
            replace_spans(text, redaction_spans[row_idx], REDACTION_MARKER)
            if spans
            else None
        )


def _sort_and_deduplicate_spans(
    spans: list[tuple[str, int, int]],
) -> list[tuple[str, int, int]]:
    """Sort spans by start and kind, dropping random-token spans contained in another span."""
    deduplicated, max_end = [], 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], -span[2], span[0] == RANDOM_KIND)
    ):
        if kind != RANDOM_KIND or end > max_end:
            deduplicated.append((kind, start, end))
        max_end = max(max_end, end)
    return sorted(deduplicated, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))
