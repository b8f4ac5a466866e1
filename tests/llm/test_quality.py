"""Tests that quality metrics are exact and that rule order affects cost but not which documents are kept."""

import re
import time
from collections import Counter

import numpy as np
import pytest

from afterward.llm import queries
from afterward.llm.quality import (
    METRICS,
    RULES,
    TextMetrics,
    apply_quality_rules,
    rank_by_rejection_per_cost,
    plan_cascade,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    collect_rows,
    with_conflicting_columns,
    words,
)

# Synthetic low-quality texts, keyed by the rule that must reject them.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(9, 1),
    "repeated_passages": " ".join(
        [generate_text(40, 1), generate_text(6, 2), generate_text(6, 2)]
    ),
    "repeated_lines": generate_text(50, 1) + "\nmenu" * 4,
    "stuttering": " ".join(f"{word} {word}" for word in words(20, 1)),
    "odd_word_length": " ".join(word * 9 for word in words(20, 1)),
    "many_symbols": " | ".join(words(30, 1)),
    "mostly_digits": " ".join(map(str, range(1000, 1030))),
    "shouting": generate_text(30, 1).upper(),
    "bullet_list": "\n".join(f"- {generate_text(6, seed)}" for seed in range(8)),
    "cut_off_lines": "\n".join(f"{generate_text(6, seed)}…" for seed in range(8)),
    "placeholder": "Lorem Ipsum " + generate_text(30, 1),
}


def reference_quality_metrics(text: str) -> dict[str, int]:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    values = (
        len(tokens),
        len("".join(tokens)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return dict(zip(METRICS, (*values, len(repeated_positions))))


def test_metrics_and_filter_results_match_exhaustive_evaluation(
    spark, corpus_dir, texts
):
    actual = collect_by_id(queries.quality_verdicts(spark, corpus_dir))

    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        metrics = reference_quality_metrics(text or "")
        base_failed = (
            metrics["n_words"] < 10
            or 5 * metrics["n_repeat_words"] > metrics["n_words"]
        )
        is_kept = not base_failed and not any(
            rule(TextMetrics(text or "")) for rule in RULES.values()
        )
        assert actual[doc_id] == {
            "doc_id": doc_id,
            **metrics,
            "base_failed": base_failed,
            "kept": is_kept,
        }


@pytest.mark.parametrize("rule", RULES)
def test_rule_rejects_low_quality_text_and_accepts_prose(rule):
    assert RULES[rule](TextMetrics(LOW_QUALITY_TEXTS[rule]))
    assert not any(
        RULES[rule](TextMetrics(generate_text(count, count)))
        for count in (10, 11, 40, 3000)
    )


def test_filter_results_match_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    labeled_rows = collect_rows(
        queries.quality_verdicts(spark, medium_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    assert len(labeled_rows) > 300 and all(
        row["kept"] == (row["quality"] == 1) for row in labeled_rows
    )


def test_redundant_rule_is_ranked_last():
    seconds = np.tile([1.0, 2.0, 3.0, 0.5], (4, 1))
    rejected = np.array([[1, 1, 0, 0], [1, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 0]], bool)
    assert rank_by_rejection_per_cost(seconds, rejected) == [0, 2, 3, 1]


def test_expensive_rule_runs_last_on_remaining_rows(spark):
    rules = {
        "costly": lambda metrics: time.sleep(0.02) or True,
        "cheap": lambda metrics: metrics.n_chars > 1,
    }
    docs_df = documents(spark, enumerate(["a", "bb", "ccc", "dddd"]))

    assert plan_cascade(docs_df, rules) == ["cheap", "costly"]
    assert [
        row["rejected_by"] for row in collect_rows(apply_quality_rules(docs_df, rules))
    ] == ["costly"] + ["cheap"] * 3


def test_handles_edge_case_rows_and_empty_input(spark):
    valid_text = generate_text(30, 1)
    docs_df = with_conflicting_columns(
        documents(
            spark, [(1, valid_text), (1, valid_text), (None, valid_text), (2, None)]
        ),
        "kept",
        "n_words",
    )
    actual = collect_rows(apply_quality_rules(docs_df))

    assert [(row["doc_id"], row["kept"]) for row in actual] == [
        (1, True),
        (1, True),
        (None, True),
        (2, False),
    ]
    assert all(row["n_words"] == row["dotted.name"] == "mine" for row in actual)
    assert collect_rows(apply_quality_rules(docs_df.limit(0))) == []
