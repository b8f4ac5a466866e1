"""Quality filters applied as a short-circuit cascade.

Each rule's cost and selectivity are profiled on a sample. The rules then run in descending order of rejections per
second, stopping at the first rejection. The sample affects only the order: a document is kept if no rule rejects
it, regardless of order. The job is a single scan with no shuffle.
"""

import copy
import string
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterward.llm.tasks import annotate
from afterward.llm.text import window_hashes

SYMBOLS = "#*$%&|<>"
BULLETS = tuple(bullet.encode() for bullet in "-*•")
ELLIPSES = (b"...", "…".encode())
REPEAT_WINDOW = 5
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class TextMetrics:
    """Lazily computed metrics for one text. Words are split on ASCII whitespace."""

    def __init__(self, text: str):
        self.n_chars = len(text)
        self.encoded = text.encode()

    def count(self, ascii_characters: str) -> int:
        """Count the characters of the text that are in ``ascii_characters``."""
        return len(self.encoded) - len(
            self.encoded.translate(None, ascii_characters.encode())
        )

    def line_share(self, predicate: Callable[[bytes], bool]) -> float:
        """Return the fraction of lines matching ``predicate``, or 0 if there are too few lines to be meaningful."""
        return (
            sum(predicate(line.strip()) for line in self.lines) / len(self.lines)
            if len(self.lines) >= 5
            else 0.0
        )

    @cached_property
    def words(self) -> list[bytes]:
        return self.encoded.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines."""
        return [line for line in self.encoded.split(b"\n") if line.strip()]

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points in words."""
        return self.n_chars - self.count(string.whitespace)

    @cached_property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by repeated 5-grams, including their first occurrences."""
        ngram_hashes = window_hashes(self.words, REPEAT_WINDOW)
        sorted_hashes = np.sort(ngram_hashes)
        duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        if not duplicates.size:
            return 0
        return int(
            np.count_nonzero(
                np.convolve(np.isin(ngram_hashes, duplicates), np.ones(REPEAT_WINDOW))
            )
        )


# Based on Rae et al. (2021) and Raffel et al. (2020), with thresholds relaxed for short and non-English prose.
RULES: Mapping[str, Callable[[TextMetrics], bool]] = {
    "too_few_words": lambda text: text.n_words < 10,
    "repeated_passages": lambda text: 100 * text.n_repeat_words > 20 * text.n_words,
    "repeated_lines": lambda text: 2 * text.n_dup_lines > len(text.lines),
    "stuttering": lambda text: 10 * sum(map(eq, text.words, text.words[1:]))
    > 3 * text.n_words,
    "odd_word_length": lambda text: not 2 * text.n_words
    <= text.word_chars
    <= 15 * text.n_words,
    "many_symbols": lambda text: 4 * text.n_symbols > text.n_words,
    "mostly_digits": lambda text: 10 * text.count(string.digits) > 6 * text.word_chars,
    "shouting": lambda text: text.count(string.ascii_uppercase)
    > 2 * text.count(string.ascii_lowercase),
    "bullet_list": lambda text: text.line_share(lambda line: line.startswith(BULLETS))
    > 0.9,
    "cut_off_lines": lambda text: text.line_share(lambda line: line.endswith(ELLIPSES))
    > 0.3,
    "placeholder": lambda text: b"lorem ipsum" in text.encoded.lower(),
}


def apply_quality_rules(
    docs: DataFrame,
    rules: Mapping[str, Callable[[TextMetrics], bool]] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 1000,
) -> DataFrame:
    """Add or replace the columns ``kept``, ``rejected_by`` and the ``METRICS`` listed in ``report``.

    ``rejected_by`` is the first rule in the cascade to reject the text, so it depends on the profiled timings when
    a text fails several rules. Each row is evaluated independently, including duplicates and rows with a null id.
    Null text is treated as empty. Empty input returns an empty DataFrame.
    """
    cascade = [
        (name, rules[name]) for name in plan_cascade(docs, rules, report, sample_size)
    ]

    def evaluate_rules(texts: list[str]) -> Iterator[tuple]:
        for text in map(TextMetrics, texts):
            metrics = [getattr(text, name) for name in report]
            yield *metrics, next((name for name, rule in cascade if rule(text)), None)

    schema = ", ".join([*(f"{name} bigint" for name in report), "rejected_by string"])
    return annotate(docs, schema, evaluate_rules).withColumn(
        "kept", F.col("rejected_by").isNull()
    )


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, Callable[[TextMetrics], bool]],
    report: Sequence[str] = (),
    sample_size: int = 1000,
) -> list[str]:
    """Profile each rule on about ``sample_size`` random texts and return the rule names in execution order.

    Metrics in ``report`` are computed for every text anyway, so they are excluded from a rule's cost.
    """

    def profile_rules(texts: list[str]) -> Iterator[tuple]:
        for text in map(TextMetrics, texts):
            for name in report:
                getattr(text, name)
            seconds, rejected = [], []
            for rule in rules.values():
                text_copy = copy.copy(text)
                start = time.perf_counter()
                rejected.append(bool(rule(text_copy)))
                seconds.append(time.perf_counter() - start)
            yield seconds, rejected

    sample = docs.select("text").sample(
        min(1.0, sample_size / max(1, docs.count())), seed=0
    )
    profiles = (
        annotate(
            sample, "seconds array<double>, rejected array<boolean>", profile_rules
        )
        .drop("text")
        .collect()
    )
    shape = (len(profiles), len(rules))
    seconds = np.array([row.seconds for row in profiles], float).reshape(shape)
    rejected = np.array([row.rejected for row in profiles], bool).reshape(shape)
    names = list(rules)
    return [
        names[rule_idx] for rule_idx in rank_by_rejection_per_cost(seconds, rejected)
    ]


def rank_by_rejection_per_cost(seconds: np.ndarray, rejected: np.ndarray) -> list[int]:
    """Greedily rank rules (columns) by rejections per second among the texts (rows) that pass all earlier rules."""
    order = []
    remaining = list(range(seconds.shape[1]))
    cost = seconds.sum(axis=0) + 1e-12
    while remaining:
        gain = rejected.sum(axis=0) / cost
        order.append(
            min(remaining, key=lambda rule_idx: (-gain[rule_idx], cost[rule_idx]))
        )
        remaining.remove(order[-1])
        rejected = rejected[~rejected[:, order[-1]]]
    return order
