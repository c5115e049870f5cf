import math

import numpy as np
import pytest

from riskloom.plans import batch_features, scoring


def _reference_score(features):
    bounds = scoring.NORMALISATION_BOUNDS
    norm = {k: (min(max((v - bounds[k][0]) / (bounds[k][1] - bounds[k][0]), 0.0), 1.0) if k in bounds else v)
            for k, v in features.items()}

    def sig(x):
        return 1 / (1 + 1 / (1 + x)) if x > 0 else 1 / (2 - x)

    def comp(names):
        vals = [norm[n] for n in names if n in norm]
        return sig(sum(vals) / len(vals) if vals else 0.0) * 100

    f, t, n = comp(scoring.FINANCIAL_FEATURES), comp(scoring.TIME_SERIES_FEATURES), comp(scoring.NETWORK_FEATURES)
    risk = 0.4 * f + 0.35 * t + 0.25 * n
    mean = (f + t + n) / 3
    var = ((f - mean) ** 2 + (t - mean) ** 2 + (n - mean) ** 2) / 3
    return risk, min(max(1 - var / 30, 0.3), 0.95)


def test_scorer_matches_hand_computation(spark):
    # Made-up feature vectors for the test, including unknown names and a missing group.
    vectors = [
        {"financial_inventory_turnover": 7.9, "financial_gross_margin": 0.44, "financial_debt_to_equity": 0.85,
         "financial_current_ratio": 2.1, "network_supplier_concentration": 0.36, "network_supplier_risk_score": 0.62,
         "ts_volatility_30d": 0.27, "ts_momentum_10d": -0.06, "nlp_sentiment_score": 0.35, "nlp_risk_keywords_count": 8.0},
        {"financial_inventory_turnover": 40.0, "network_supplier_concentration": 0.05, "custom_signal": -2.0},
        {"ts_momentum_10d": -0.9},
    ]
    df = spark.createDataFrame([("C%d" % i, None, v) for i, v in enumerate(vectors)],
                               "company_id string, day date, features map<string,double>")
    got = {r["company_id"]: r for r in scoring.score_vectors(df).collect()}
    for i, v in enumerate(vectors):
        risk, conf = _reference_score(v)
        r = got["C%d" % i]
        assert r["risk_score"] == pytest.approx(risk)
        assert r["guidance_miss_probability"] == pytest.approx(risk / 100)
        assert r["confidence"] == pytest.approx(conf)
        assert set(r["feature_importance"]) == set(v) & set(scoring.STATIC_IMPORTANCE)


def test_alternative_scorer_defaults_and_clamp(spark):
    # Made-up vector for the test: only a financial value above 1, which is clamped.
    df = spark.createDataFrame([("A", None, {"financial_x": 3.0})], "company_id string, day date, features map<string,double>")
    r = scoring.alternative_scores(df).first()
    risk = (1.0 * 0.3 + 0.4 * 0.25 + 0.2 * 0.2 + 0.5 * 0.25) * 100
    assert r["risk_score"] == pytest.approx(risk)
    assert r["guidance_miss_probability"] == pytest.approx(1 / (1 + math.exp(-5 * (risk / 100 - 0.5))))


def test_batch_scoring_splits_valid_and_rejected(spark, base_dir):
    checked = scoring.vectors_with_validation(spark, base_dir)
    scored, rejected = scoring.score_with_rejects(checked)
    summary = scoring.batch_summary(scored, rejected).first()
    assert summary["total"] == checked.count()
    assert summary["succeeded"] == scored.count() and summary["failed"] == rejected.count()
    assert rejected.where("reason IS NULL").count() == 0


def test_batch_company_features_rows(spark, base_dir):
    rows = batch_features.batch_company_features(spark, base_dir).collect()
    names = {r["feature_name"] for r in rows}
    assert names <= {"batch_revenue_growth_trend", "batch_inventory_trend", "batch_working_capital_stability",
                     "batch_market_beta", "batch_market_correlation", "batch_supplier_concentration_risk",
                     "batch_geographic_risk_exposure"}
    assert all(r["feature_value"] is not None for r in rows)
