import pytest

from riskloom.plans import evaluation as ev
from tests.conftest import check_against_sql

CASES = [
    (ev.calibration_drift, ev.CALIBRATION_DRIFT_SQL,
     ["model_version", "month", "calls", "mean_predicted", "observed", "gap", "degraded"], 2),
    (ev.prediction_outcomes, ev.PREDICTION_OUTCOMES_SQL,
     ["prediction_id", "company_id", "risk_score", "call_id", "resolved", "guidance_miss", "error"], 1),
    (ev.classification_metrics, ev.CLASSIFICATION_METRICS_SQL,
     ["n", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1", "specificity", "npv"], 0),
    (ev.auc_score, ev.AUC_SCORE_SQL, ["auc", "n_pos", "n_neg"], 0),
    (ev.roc_curve_points, ev.ROC_CURVE_POINTS_SQL, ["threshold", "fpr", "tpr"], 1),
    (ev.precision_recall_curve, ev.PRECISION_RECALL_CURVE_SQL, ["threshold", "precision", "recall", "average_precision"], 1),
    (ev.threshold_sweep, ev.THRESHOLD_SWEEP_SQL, ["threshold", "precision", "recall", "f1", "positives", "is_best"], 1),
    (ev.calibration_bins, ev.CALIBRATION_BINS_SQL,
     ["bin", "count", "mean_predicted", "observed", "gap", "mean_abs_gap", "well_calibrated"], 1),
    (ev.sector_evaluation, ev.SECTOR_EVALUATION_SQL, ["sector", "n", "auc", "accuracy", "precision", "recall", "f1"], 1),
    (ev.confidence_band_evaluation, ev.CONFIDENCE_BAND_EVALUATION_SQL,
     ["band", "n", "mean_confidence", "accuracy", "precision", "recall", "f1"], 1),
    (ev.model_version_comparison, ev.MODEL_VERSION_COMPARISON_SQL, ["metric", "best_version", "value", "versions"], 1),
]


@pytest.mark.parametrize("fn,sql,cols,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_evaluation_matches_sql(spark, base_dir, duck, fn, sql, cols, key):
    check_against_sql(fn(spark, base_dir), duck, sql, cols, key)


def test_scored_set_matches_sql(spark, base_dir, duck):
    df = ev.scored_set(spark, base_dir)
    check_against_sql(df, duck, ev.SCORED_SET_SQL + " SELECT * FROM scored", ["call_id", "y", "score", "confidence", "model_version"], 1)
