"""Tests that secret scanning matches known patterns exactly and finds random keys with high recall and precision."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from afterward.llm import queries, randomness
from afterward.llm.randomness import ENCODINGS, infer_encoding
from afterward.llm.secret_scan import REDACTION_MARKER, compute_cutoff, find_secrets
from tests.llm.support import (
    collect_by_id,
    documents,
    collect_rows,
    with_conflicting_columns,
)

# All credentials in this file are fake test values.
TEXTS_WITH_SECRETS = [
    'é😀 PassWord\' :  "hunter2hunter2" and API_KEY=abcdefgh, apikey=abcdefg',
    "token=" + "0123456789abcdef" * 2 + " " + "a" * 31 + " " + "A" * 40,
    "secret: AKIAAAAABBBBCCCC AKIAAAAABBBBCCC akiaaaaabbbbcccc",
    "token=token: swallowed_by_the_short_match; \u017fecret=12345678 to\u212aen=12345678 passwd\t=12345678",
]
IDENTIFIER_PARTS = "get set User Account Index Buffer Http Query Node Value Max Id Json File Key V2 64 Utf8 To By List".split()


def key(encoding: str, length: int, rng: random.Random) -> str:
    return "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))


def reference_secret_spans(text: str) -> list[str]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern, group, min_length) in enumerate(detectors)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_pattern_spans_match_reference_without_false_positives(spark, texts, tmp_path):
    texts = texts | {1000 + i: text for i, text in enumerate(TEXTS_WITH_SECRETS)}
    documents(spark, texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_id(queries.secret_findings(spark, str(tmp_path)))

    assert (
        actual.keys() == texts.keys()
        and actual[1001]["spans"] == "assign:0:38,hex:6:38"
        and not actual[1003]["spans"]
    )
    for doc_id, text in texts.items():
        spans = ",".join(reference_secret_spans(text or ""))
        counts = [spans.count(kind) for kind in ("assign", "access", "hex")]
        assert tuple(actual[doc_id].values()) == (
            doc_id,
            *counts,
            sha256(spans.encode()).hexdigest(),
            spans,
            0,
        )


def test_assignment_span_includes_name_but_only_value_is_redacted(spark):
    (row,) = collect_rows(
        find_secrets(documents(spark, [(1, "😀 Secret = 'AKIAAAAABBBBCCCC'")]))
    )
    assert [tuple(span.values()) for span in row["secret_spans"]] == [
        ("assign", 2, 28),
        ("access", 12, 28),
    ]
    assert row["redacted_text"] == f"😀 Secret = '{REDACTION_MARKER}'"


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("length", [20, 64])
def test_random_token_p_values_are_approximately_uniform(encoding, length):
    rng = random.Random(length)
    p_values = np.array(
        [
            randomness.randomness_p_value(key(encoding, length, rng), encoding)
            for _ in range(1500)
        ]
    )
    assert (p_values < 0.01).mean() < 0.025 and 0.4 < (p_values >= 0.5).mean() < 0.65
    assert infer_encoding(key(encoding, 2000, rng)) == encoding


def test_each_randomness_test_detects_its_target_pattern():
    ascending = list(range(16)) * 3
    alternating = [value for low in range(8) for value in (low, 15 - low)] * 3
    assert (
        randomness.symbol_uniformity_test(ascending, 16) > 0.9
        and randomness.serial_correlation_test(ascending, 16) < 1e-4
    )
    assert (
        randomness.runs_test(alternating, 16) < 1e-6
        and randomness.symbol_uniformity_test([1, 9, 9, 1] * 6, 16) < 1e-6
    )
    assert (
        randomness.class_uniformity_test(
            "thequickbrownfxjmpsvlazy1", ENCODINGS["base62"]
        )
        < 1e-4
    )


def test_cutoff_increases_only_with_excess_non_random_tokens():
    uniform_counts = np.full(100, 1000.0)
    skewed_counts = uniform_counts + 50_000 * 0.7 ** np.arange(100)
    cutoff = compute_cutoff(skewed_counts, 0.05, 0.01)
    meets_cutoff = np.arange(100) / 100 >= cutoff

    assert (
        compute_cutoff(uniform_counts, 0.05, 0.01)
        == compute_cutoff(np.eye(100)[3], 0.05, 0.01)
        == 0.01
        < cutoff
        < 0.2
    )
    assert (
        0.03
        < 1 - uniform_counts[meets_cutoff].sum() / skewed_counts[meets_cutoff].sum()
        < 0.06
    )


def test_distinguishes_keys_from_identifiers_of_same_length(spark):
    rng = random.Random(0)
    keys = [
        key(encoding, 40, rng)
        for encoding in ("base32", "base62", "base64", "base64url")
        for _ in range(300)
    ]
    identifiers = [
        "".join(rng.choices(IDENTIFIER_PARTS, k=20))[:40] for _ in range(6000)
    ]
    texts = [f"see /docs/a-b_c {token}, é" for token in (*keys, *identifiers)]
    actual = collect_by_id(find_secrets(documents(spark, enumerate(texts))))
    flagged = {doc_id for doc_id, row in actual.items() if row["secret_spans"]}
    true_positives = flagged & set(range(len(keys)))

    assert len(true_positives) > 0.95 * len(keys) and len(true_positives) > 0.93 * len(
        flagged
    )
    assert (
        actual[min(true_positives)]["redacted_text"]
        == f"see /docs/a-b_c {REDACTION_MARKER}, é"
    )


def test_redaction_leaves_no_secrets_in_edge_case_rows(spark):
    rows = [(1, TEXTS_WITH_SECRETS[0])] * 2 + [
        (None, TEXTS_WITH_SECRETS[1]),
        (2, TEXTS_WITH_SECRETS[2]),
        (3, None),
        (4, ""),
        (5, "ab1" * 50_000),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "secret_spans", "tokens")
    redacted = [row["redacted_text"] for row in collect_rows(find_secrets(docs_df))]

    assert (
        redacted[0]
        == redacted[1]
        == f'é😀 PassWord\' :  "{REDACTION_MARKER}" and API_KEY={REDACTION_MARKER}, apikey=abcdefg'
    )
    assert redacted[4:] == [None, "", REDACTION_MARKER] and not any(
        reference_secret_spans(text or "") for text in redacted
    )
    assert collect_rows(find_secrets(docs_df.limit(0))) == []
