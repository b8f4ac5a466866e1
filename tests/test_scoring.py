"""Test saved linear models, request validation, encoding of new records, and permutation importance."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from afterward.learning import linear_models
from afterward.learning.designs import NumericEncoder
from afterward.learning.steps import Design
from afterward.operators import encoding, encounters
from afterward.operators.requests import parse_requests
from afterward.plans import evaluation, incremental, scoring
from afterward.sources.schemas import FORM_FIELDS, NUMERIC_FIELDS
from afterward.sources.tables import read_table, create_small_dataframe
from tests.awkward import INVALID_BODIES, VALID_BODIES, request_body
from tests.support import (
    assert_same_rows,
    frame,
    pairwise_auc,
    run_sql,
    run_named_query,
)


def test_rejection_reason_is_set_only_for_invalid_requests(spark):
    requests = frame(
        spark,
        "api_requests",
        [{"request_body": body} for body in VALID_BODIES + INVALID_BODIES],
    )
    parsed = {row.request_body: row for row in parse_requests(requests).collect()}

    assert {body for body, row in parsed.items() if row.reason is None} == set(
        VALID_BODIES
    )
    assert [parsed[request_body(age)].age for age in ("650.00", "6.5e1", '"065"')] == [
        650,
        65,
        65,
    ]
    assert parsed[request_body("65.5")].reason == "missing or invalid: age"
    assert parsed[f"[{request_body()}]"].reason == "not a JSON object"


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_form_requests,
        scoring.score_request_stream,
        incremental.stream_daily_risk,
    ],
)
def test_missing_model_raises_lookup_error(spark, small_dir, job):
    with pytest.raises(LookupError, match="absent"):
        job(spark, small_dir, model_name="absent")


def test_margins_are_exact_at_numeric_type_limits(spark):
    weights = [
        {"model_name": "huge", "feature": name, "weight": Decimal("999.999999")}
        for name in NUMERIC_FIELDS
    ]
    model = linear_models.load_model(frame(spark, "model_weights", weights), "huge")
    form = frame(spark, "form_requests", [dict.fromkeys(NUMERIC_FIELDS, -(2**31))])
    assert form.select(model.score()).first()[0] == -(2**31) * 999_999_999 * len(
        NUMERIC_FIELDS
    )


def test_encoding_aligns_records_to_model_features(spark):
    design = Design([], ["size", "never_supplied"], [("kind", "a.b"), ("kind", "A.B")])
    records = create_small_dataframe(
        spark, [(2, "A.B"), (None, "unseen"), (3, None)], "size int, kind string"
    )
    features = [
        row.features.toArray().tolist() for row in design.encode(records).collect()
    ]
    assert features == [[2, 0, 0, 1], [0, 0, 0, 0], [3, 0, 0, 0]]


def test_join_based_encoding_matches_inline_encoding(spark, awkward_dir, monkeypatch):
    raw_df = read_table(spark, awkward_dir, "raw_encounters")
    encoder = NumericEncoder(
        raw_df.where("race != 'Asian'"), ["race", "gender", "num_procedures"]
    )
    inline_encoded_df = encoder.apply(raw_df)
    monkeypatch.setattr(encoding, "MAX_INLINE_CATEGORIES", 3)

    assert_same_rows(encoder.apply(raw_df), inline_encoded_df)


@pytest.mark.parametrize(
    "job",
    [evaluation.roc_curve, evaluation.confusion_and_log_loss],
    ids=lambda job: job.__name__,
)
def test_join_based_weight_lookup_matches_reference_query(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(linear_models, "MAX_INLINE_WEIGHTS", 3)
    assert_same_rows(
        job(spark, awkward_dir), run_named_query(awkward_dir, job.__name__)
    )


def test_feature_list_contains_numeric_features_then_all_indicators(spark, awkward_dir):
    df = read_table(spark, awkward_dir, "encounters")
    matrix, feature_list = encounters.build_design_matrix(df)
    indicators = [
        "_".join(pair)
        for pair in encoding.fit_one_hot_levels(df, encounters.ONE_HOT_FIELDS)
    ]

    assert sorted(feature_list.collect()) == list(
        enumerate([*encounters.EXTENDED_FEATURES, *indicators])
    )
    assert {
        name for (name,) in matrix.select(F.explode("indicators")).collect()
    } == set(indicators)


def test_permutation_importance_is_close_to_local_reference(spark, awkward_dir):
    pdf = run_sql(awkward_dir, "FROM encounters WHERE readmitted IN (0, 1)").to_pandas()
    model = run_sql(
        awkward_dir, "FROM model_weights WHERE model_name = 'full'"
    ).to_pandas()
    weights = (model.set_index("feature").weight * 10**6).astype(float)
    terms = {
        name: (
            pdf[name] * weights[name]
            if dtype == "int"
            else (f"{name}_" + pdf[name]).map(weights)
        ).fillna(0)
        for name, dtype in FORM_FIELDS.items()
    }
    margin = sum(terms.values())
    rng = np.random.default_rng(0)
    result = evaluation.permutation_importance(spark, awkward_dir).collect()

    assert [row.feature for row in result] == list(FORM_FIELDS)
    for name, baseline_auc, permuted_auc, auc_drop in result:
        partial_margin = margin - terms[name]
        local_aucs = [
            pairwise_auc(pdf.readmitted, partial_margin + rng.permutation(terms[name]))
            for _ in range(30)
        ]
        assert baseline_auc == pytest.approx(pairwise_auc(pdf.readmitted, margin))
        assert permuted_auc == pytest.approx(
            np.mean(local_aucs), abs=5 * np.std(local_aucs)
        )
        assert auc_drop == baseline_auc - permuted_auc
