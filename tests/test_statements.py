import pytest

from riskloom.plans import statements as st
from riskloom.sources.tables import STATEMENT_AMOUNTS
from tests.conftest import check_against_sql

CASES = [
    (st.statement_current_version, st.STATEMENT_CURRENT_VERSION_SQL,
     ["company_id", "report_date", "filing_date", "filing_type", "fiscal_period", *STATEMENT_AMOUNTS, "ingested_at"], 2),
    (st.statement_guarded_ratios, st.STATEMENT_GUARDED_RATIOS_SQL,
     ["company_id", "report_date", "roa", "roe", "current_ratio", "debt_to_equity", "gross_margin", "inventory_turnover",
      "quick_ratio", "asset_turnover"], 2),
    (st.statement_ingest_features, st.STATEMENT_INGEST_FEATURES_SQL,
     ["company_id", "report_date", "feature_name", "value", "feature_ts"], 3),
    (st.latest_statement_values, st.LATEST_STATEMENT_VALUES_SQL, ["company_id", "report_date", *STATEMENT_AMOUNTS], 1),
    (st.latest_n_statements, st.LATEST_N_STATEMENTS_SQL, ["company_id", "report_date", "rank", "revenue", "inventory"], 2),
    (st.statement_growth_trends, st.STATEMENT_GROWTH_TRENDS_SQL,
     ["company_id", "report_date", "batch_revenue_growth_trend", "batch_inventory_trend"], 1),
    (st.working_capital_stability, st.WORKING_CAPITAL_STABILITY_SQL, ["company_id", "reports", "stability"], 1),
    (st.guidance_miss_labels, st.GUIDANCE_MISS_LABELS_SQL,
     ["call_id", "company_id", "call_date", "eps_mid", "guidance_miss", "eps_surprise", "revenue_surprise"], 1),
]


@pytest.mark.parametrize("fn,sql,cols,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_statement_queries_match_sql(spark, base_dir, duck, fn, sql, cols, key):
    check_against_sql(fn(spark, base_dir), duck, sql, cols, key)


def test_statement_merge_is_idempotent(spark, base_dir):
    cur = st.statement_current_version(spark, base_dir)
    again = st.merge_statements(cur, cur)
    assert cur.exceptAll(again).count() == 0 and again.exceptAll(cur).count() == 0
