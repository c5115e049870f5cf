"""Reports over predictions, features and the service's log, against SQL and small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from riskloom.plans import features, operations, predictions
from tests.conftest import check_against_sql

CASES = [
    (operations.component_health_rollup, operations.COMPONENT_HEALTH_ROLLUP_SQL, ["run_id", "started_at", "components", "healthy", "degraded", "unhealthy", "status", "score", "mean_response_ms"], 1),
    (operations.job_run_rollup, operations.JOB_RUN_ROLLUP_SQL, ["job_type", "runs", "completed", "failed", "running", "records_processed", "features_generated", "mean_duration_s"], 1),
    (predictions.risk_factor_top_list, predictions.RISK_FACTOR_TOP_LIST_SQL, ["prediction_id", "feature_name", "company_id", "rank", "feature_value", "importance", "impact"], 2),
    (predictions.risk_change_drivers, predictions.RISK_CHANGE_DRIVERS_SQL, ["prediction_id", "feature_name", "company_id", "impact", "previous_impact", "score_change"], 2),
    (predictions.regional_risk_report, predictions.REGIONAL_RISK_REPORT_SQL, ["level", "sector", "country", "companies", "scored", "avg_risk", "market_cap_at_risk"], 3),
    (features.feature_drift_report, features.FEATURE_DRIFT_REPORT_SQL, ["feature_name", "month", "live_values", "training_values", "shift"], 2),
]


@pytest.mark.parametrize("fn,sql,columns,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_sql(spark, base_dir, duck, fn, sql, columns, key):
    check_against_sql(fn(spark, base_dir), duck, sql, columns, key)


def test_runs_count_by_their_last_state(spark):
    at = lambda minute: dt.datetime(2024, 1, 1, 0, minute)
    rows = [
        (1, "job", 1, "sync", "running", at(0), None, None, None, at(0)),
        (2, "job", 1, "sync", "failed", at(0), at(1), 5, 5, at(1)),
        (3, "job", 1, "sync", "Completed ", at(0), at(3), 7, None, at(3)),
        (4, "job", 2, "sync", "running", at(5), None, None, None, at(5)),
        (5, "health_check", 1, "sync", "healthy", at(0), None, None, None, at(0)),
    ]
    schema = "entry_id long, kind string, run_id long, name string, status string, started_at timestamp_ntz, ended_at timestamp_ntz, records_processed long, features_generated long, logged_at timestamp_ntz"
    (found,) = operations.job_totals(spark.createDataFrame(rows, schema)).collect()
    assert tuple(found) == ("sync", 2, 1, 0, 1, 7, 0, 180.0)


def test_drift_of_all_equal_and_untrained_features(spark):
    at = lambda month: dt.datetime(2024, month, 3)
    rows = [("same", at(1), 1.0), ("same", at(3), 1.0), ("moved", at(1), 1.0), ("moved", at(3), 2.0), ("moved", at(3), 1.0), ("new", at(3), 5.0)]
    values = spark.createDataFrame(rows, "feature_name string, feature_ts timestamp_ntz, value double")
    found = {r.feature_name: r["shift"] for r in features.value_drift(values, "2024-02-01 00:00:00").collect()}
    assert found == {"same": 0.0, "moved": 0.5, "new": None}
