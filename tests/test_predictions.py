import pytest

from riskloom.plans import predictions as pr
from tests.conftest import check_against_sql

CASES = [
    (pr.latest_prediction_per_company, pr.LATEST_PREDICTION_PER_COMPANY_SQL,
     ["company_id", "prediction_id", "prediction_ts", "model_version", "risk_score", "guidance_miss_probability", "confidence", "risk_level"], 1),
    (pr.dashboard_summary, pr.DASHBOARD_SUMMARY_SQL, ["total", "high", "medium", "low", "last_update", "freshness_hours"], 0),
    (pr.prediction_page, pr.PREDICTION_PAGE_SQL, ["rank", "company_id", "prediction_id", "risk_score", "confidence", "prediction_ts", "total"], 1),
    (pr.sector_risk_summary, pr.SECTOR_RISK_SUMMARY_SQL, ["sector", "companies", "scored", "avg_risk", "std_risk", "high_risk", "high_risk_pct"], 1),
    (pr.risk_trend_daily, pr.RISK_TREND_DAILY_SQL,
     ["company_id", "day", "avg_risk_score", "avg_financial_risk", "avg_network_risk", "avg_sentiment_risk", "predictions"], 2),
    (pr.portfolio_trend, pr.PORTFOLIO_TREND_SQL, ["period_start", "avg_risk_score", "predictions", "high_risk", "companies"], 1),
    (pr.company_risk_series, pr.COMPANY_RISK_SERIES_SQL, ["company_id", "month", "risk_score", "min_score", "max_score", "predictions"], 2),
    (pr.predictions_per_model_version, pr.PREDICTIONS_PER_MODEL_VERSION_SQL,
     ["model_version", "predictions", "companies", "first_ts", "last_ts", "avg_probability"], 1),
    (pr.risk_bucket_distribution, pr.RISK_BUCKET_DISTRIBUTION_SQL, ["bucket", "lower", "upper", "count", "pct"], 1),
    (pr.score_distribution_summary, pr.SCORE_DISTRIBUTION_SUMMARY_SQL,
     ["n", "mean", "std", "min", "max", "p10", "p25", "p50", "p75", "p90", "p95", "p99"], 0),
]


@pytest.mark.parametrize("fn,sql,cols,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_prediction_queries_match_sql(spark, base_dir, duck, fn, sql, cols, key):
    check_against_sql(fn(spark, base_dir), duck, sql, cols, key)


def test_prediction_page_rejects_unknown_sort(spark, base_dir):
    with pytest.raises(ValueError):
        pr.prediction_page(spark, base_dir, sort="risk_score; DROP TABLE predictions")


def test_prediction_page_offsets_continue_ranks(spark, base_dir):
    first = pr.prediction_page(spark, base_dir, sort="company_id", direction="asc", limit=5, offset=0).collect()
    second = pr.prediction_page(spark, base_dir, sort="company_id", direction="asc", limit=5, offset=5).collect()
    assert [r["rank"] for r in first + second] == list(range(1, 11))
    ids = [r["company_id"] for r in first + second]
    assert ids == sorted(ids)


def test_approx_percentiles_within_rank_error(spark, base_dir, duck):
    rows = pr.approx_score_percentiles(spark, base_dir).collect()
    values = sorted(v for (v,) in duck.sql("SELECT risk_score FROM predictions").fetchall())
    n = len(values)
    assert len(rows) == 9
    for r in rows:
        lo = values.index(r["value"])
        hi = n - 1 - values[::-1].index(r["value"])
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n


def test_risk_factor_top_list(spark, base_dir):
    df = pr.risk_factor_top_list(spark, base_dir)
    assert df.where("importance <= 0.05").count() == 0
    assert df.groupBy("prediction_id", "rank").count().where("count > 1").count() == 0
