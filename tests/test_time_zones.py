"""Results do not depend on the session time zone: stored timestamps carry none."""

import pytest

from riskloom.plans import predictions, quality
from riskloom.streaming import jobs
from tests.conftest import check_against_sql

CASES = [
    (predictions.portfolio_trend, predictions.PORTFOLIO_TREND_SQL, ["period_start", "avg_risk_score", "predictions", "high_risk", "companies"], 1),
    (predictions.dashboard_summary, predictions.DASHBOARD_SUMMARY_SQL, ["total", "high", "medium", "low", "last_update", "freshness_hours"], 0),
    (quality.table_freshness, quality.TABLE_FRESHNESS_SQL, ["table_name", "last_update", "age_hours", "rows"], 1),
    (jobs.stream_throughput_by_minute, jobs.STREAM_THROUGHPUT_BY_MINUTE_SQL, ["stream", "minute", "messages", "bad_payload", "mean_delay_s"], 2),
    (jobs.stream_latest_daily_feature, jobs.STREAM_LATEST_DAILY_FEATURE_SQL, ["company_id", "feature_name", "day", "value", "written_at"], 3),
]


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
@pytest.mark.parametrize("fn,sql,cols,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_results_in_other_session_zones(spark, base_dir, duck, zone, fn, sql, cols, key):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        check_against_sql(fn(spark, base_dir), duck, sql, cols, key)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
