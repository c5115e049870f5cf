"""Jobs that keep the stored feature and score tables up to date.

Each takes ``store``, the folder of the tables it changes. Runs with the same folder go on
from what earlier ones stored; without one, a run has a new folder of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.timecols import date_lit, ts_lit
from riskloom.operators.ranking import value_cumulative
from riskloom.plans import statements as st
from riskloom.plans.features import REQUIRED_FEATURES, WRITE_ORDER, compact_features, expires_at
from riskloom.plans.network import SUPPLIER_NETWORK_METRICS_SQL, network_metrics
from riskloom.plans.prices import PRICE_TECHNICAL_INDICATORS_SQL, current_bars, technical_indicators
from riskloom.plans.scoring import score_vectors
from riskloom.plans.text_features import NEWS_ARTICLE_FEATURES_SQL, score_articles
from riskloom.session import job_dir
from riskloom.sources.stored_tables import StoredTable
from riskloom.sources.tables import read_table

FEATURE_SCHEMA = (
    "company_id string, feature_name string, feature_ts timestamp_ntz, feature_value double, source string, "
    "ttl_seconds long, metadata string, written_at timestamp_ntz"
)


def feature_table(spark: SparkSession, store: str) -> StoredTable:
    """Feature values, one row per company, feature and time, in monthly parts."""
    return StoredTable(
        spark, f"{store}/features", FEATURE_SCHEMA, ["company_id", "feature_name", "feature_ts"],
        "date_format(feature_ts, 'yyyy-MM')", WRITE_ORDER,
    )


def store_features(table: StoredTable, rows: DataFrame, written_at: Column) -> None:
    """Upsert feature rows; columns they lack are null."""
    for name, kind in (("source", "string"), ("ttl_seconds", "long"), ("metadata", "string")):
        if name not in rows.columns:
            rows = rows.withColumn(name, F.lit(None).cast(kind))
    table.upsert(rows.withColumn("written_at", written_at))


def feature_store_refresh(
    spark: SparkSession, base_dir: str, as_of: str = "2024-06-29 12:00:00", store: str | None = None
) -> DataFrame:
    """Upsert the financial features of all current statements into the feature store, then delete what has expired.

    The first run takes over the feature log. Statements go in by year of their report,
    so each batch rewrites that year's months only.
    """
    table = feature_table(spark, store or job_dir(spark, "store"))
    if not table.version():
        table.upsert(compact_features(read_table(spark, base_dir, "feature_log")))
    current = st.current_statements(read_table(spark, base_dir, "statements"))
    rows = st.ingest_feature_rows(st.ingest_ratios(current))
    years = read_table(spark, base_dir, "statements", ["report_date"]).select(F.year("report_date")).distinct().collect()
    for (year,) in sorted(years):
        store_features(table, rows.where(F.year("feature_ts") == year), ts_lit(as_of))
    table.delete(expires_at(F.col("feature_ts"), F.col("ttl_seconds")) < ts_lit(as_of))
    return table.read().select("company_id", "feature_name", "feature_ts", "feature_value")


FEATURE_STORE_REFRESH_SQL = f"""
WITH fresh AS (SELECT company_id, feature_name, feature_ts, value FROM ({st.STATEMENT_INGEST_FEATURES_SQL})),
stored AS (
  SELECT company_id, feature_name, feature_ts,
    arg_max_null(feature_value, (written_at, feature_value IS NOT NULL, feature_value)) AS value,
    arg_max_null(ttl_seconds, (written_at, feature_value IS NOT NULL, feature_value)) AS ttl
  FROM feature_log GROUP BY ALL
)
SELECT company_id, feature_name, feature_ts, value AS feature_value FROM fresh
UNION ALL
SELECT company_id, feature_name, feature_ts, value FROM stored ANTI JOIN fresh USING (company_id, feature_name, feature_ts)
WHERE ttl IS NULL OR feature_ts + to_seconds(ttl) >= TIMESTAMP '2024-06-29 12:00:00'
"""


def scoring_features(spark: SparkSession, base_dir: str, as_of: str) -> DataFrame:
    """The scorer's features of every company from what was known by the end of ``as_of``, as long rows without nulls."""
    day = date_lit(as_of)
    filed = read_table(spark, base_dir, "statements").where(F.col("filing_date") <= day)
    ratios = st.ingest_ratios(st.current_statements(filed))
    financial = ratios.where(F.col("feature_name") != "financial_working_capital_ratio").groupBy("company_id", "feature_name")
    financial = financial.agg(F.max_by("value", "report_date").alias("feature_value"))
    prices = read_table(spark, base_dir, "daily_prices").where(F.col("trade_date") <= day)
    bars = technical_indicators(current_bars(prices, ["company_id", "trade_date", "close_price", "volume", "ingested_at"]))
    last = bars.groupBy("company_id").agg(F.max_by(F.struct("volatility_30d", "momentum_10d"), "trade_date").alias("bar"))
    last = last.select("company_id", F.col("bar.volatility_30d").alias("ts_volatility_30d"), F.col("bar.momentum_10d").alias("ts_momentum_10d"))
    network = network_metrics(read_table(spark, base_dir, "supply_links"), read_table(spark, base_dir, "supplier_firms")).select(
        "company_id",
        F.col("concentration_index").alias("network_supplier_concentration"),
        (100.0 * F.col("avg_supplier_risk")).alias("network_supplier_risk_score"),
    )
    news = read_table(spark, base_dir, "news_items", ["article_id", "company_id", "headline", "content", "published_at"])
    recent = news.where(F.col("company_id").isNotNull() & F.to_date("published_at").between(F.date_sub(day, 29), day))
    mood = score_articles(recent).groupBy("company_id").agg(F.avg("sentiment").alias("nlp_sentiment_score"))
    long = financial
    for wide in (last, network, mood):
        names = [c for c in wide.columns if c != "company_id"]
        long = long.unionByName(wide.unpivot(["company_id"], names, "feature_name", "feature_value"))
    return long.where(F.col("feature_value").isNotNull())


def nightly_risk_run(spark: SparkSession, base_dir: str, as_of: str = "2024-06-28", store: str | None = None) -> DataFrame:
    """Score every company from the raw tables and rank them by risk.

    Stores the features, the scores, the rejected companies with the reason, and a summary
    of the run; all are keyed by ``as_of``, so repeating a run adds nothing.
    """
    store = store or job_dir(spark, "store")
    at, day = ts_lit(f"{as_of} 00:00:00"), date_lit(as_of).alias("day")
    features = feature_table(spark, store)
    companies = read_table(spark, base_dir, "company_info", ["company_id"])
    fresh = scoring_features(spark, base_dir, as_of).join(companies, "company_id", "left_semi")
    store_features(features, fresh.withColumns({"feature_ts": at, "source": F.lit("nightly")}), at)
    known = features.read([as_of[:7]]).where((F.col("feature_ts") == at) & (F.col("source") == "nightly"))
    maps = known.groupBy("company_id").agg(F.map_from_entries(F.collect_list(F.struct("feature_name", "feature_value"))).alias("features"))
    vectors = companies.join(maps, "company_id", "left")
    missing = [F.col("features")[name].isNull() for name in REQUIRED_FEATURES]
    reason = F.when(F.col("features").isNull(), "empty_features").when(missing[0] | missing[1], "missing_required")
    checked = vectors.select("company_id", day, "features", reason.alias("reason"))
    scores = StoredTable(
        spark, f"{store}/risk_scores",
        "company_id string, day date, risk_score double, confidence double, financial_risk double, temporal_risk double, "
        "network_risk double, sentiment_risk double, reason string",
        ["company_id", "day"], "date_format(day, 'yyyy-MM')",
    )
    scored = score_vectors(checked.where("reason is null")).withColumn("reason", F.lit(None).cast("string"))
    rejected = checked.where("reason is not null").select("company_id", "day", "reason")
    scores.upsert(scored.unionByName(rejected, allowMissingColumns=True))
    run = scores.read([as_of[:7]]).where(F.col("day") == date_lit(as_of))
    summary = StoredTable(
        spark, f"{store}/batch_summaries", "day date, companies long, scored long, rejected long, mean_score double", ["day"], "year(day)"
    )
    total, good = F.count(F.lit(1)), F.count("risk_score")
    summary.upsert(run.groupBy("day").agg(total.alias("companies"), good.alias("scored"), (total - good).alias("rejected"), F.avg("risk_score").alias("mean_score")))
    return run.join(risk_ranks(run), "company_id", "left").select("company_id", "risk_score", "confidence", "sentiment_risk", "risk_rank", "reason")


def risk_ranks(scores: DataFrame) -> DataFrame:
    """Rows (company_id, risk_rank): 1 for the greatest risk_score to 6 decimals, ties by company_id."""
    rounded = scores.where("risk_score is not null").select("company_id", (-F.round("risk_score", 6)).alias("_down"), F.lit(1).alias("_one"))
    above = value_cumulative(rounded, "_down", ["_one"]).select("_down", (F.col("cum__one") - F.col("_one")).alias("_above"))
    within = F.row_number().over(Window.partitionBy("_down").orderBy("company_id"))
    return rounded.join(above, "_down").select("company_id", (F.col("_above") + within).cast("long").alias("risk_rank"))


_BOUNDS_SQL = lambda name, low, high: f"least(greatest(({name} - {low}) / ({high} - {low}), 0), 1)"
_SQUASH_SQL = "100 * CASE WHEN {0} > 0 THEN 1 / (1 + 1 / (1 + {0})) ELSE 1 / (2 - {0}) END"
_STATEMENTS_SQL = st.STATEMENT_INGEST_FEATURES_SQL.replace("FROM statements", "FROM (SELECT * FROM statements WHERE filing_date <= DATE '2024-06-28')")
_PRICES_SQL = PRICE_TECHNICAL_INDICATORS_SQL.replace("FROM daily_prices", "FROM (SELECT * FROM daily_prices WHERE trade_date <= DATE '2024-06-28')")

NIGHTLY_RISK_RUN_SQL = f"""
WITH fin AS (
  SELECT company_id, arg_max(value, report_date) FILTER (WHERE feature_name = 'financial_inventory_turnover') AS turnover,
    arg_max(value, report_date) FILTER (WHERE feature_name = 'financial_gross_margin') AS margin,
    arg_max(value, report_date) FILTER (WHERE feature_name = 'financial_current_ratio') AS liquidity,
    arg_max(value, report_date) FILTER (WHERE feature_name = 'financial_debt_to_equity') AS debt
  FROM ({_STATEMENTS_SQL}) GROUP BY company_id
), bar AS (
  SELECT company_id, arg_max_null(volatility_30d, trade_date) AS volatility, arg_max_null(momentum_10d, trade_date) AS momentum
  FROM ({_PRICES_SQL}) GROUP BY company_id
), net AS (SELECT company_id, concentration_index AS concentration, 100 * avg_supplier_risk AS supplier FROM ({SUPPLIER_NETWORK_METRICS_SQL})),
news AS (
  SELECT company_id, avg(sentiment) AS mood FROM ({NEWS_ARTICLE_FEATURES_SQL})
  WHERE company_id <> 'GLOBAL' AND CAST(published_at AS DATE) BETWEEN DATE '2024-05-30' AND DATE '2024-06-28' GROUP BY company_id
), f AS (
  SELECT company_id, mood, turnover, concentration,
    coalesce(turnover, margin, liquidity, debt, volatility, momentum, concentration, supplier, mood) IS NULL AS bare,
    coalesce(list_avg([{_BOUNDS_SQL('turnover', 0.5, 15)}, {_BOUNDS_SQL('margin', 0.1, 0.8)}, {_BOUNDS_SQL('debt', 0, 5)},
      {_BOUNDS_SQL('liquidity', 0.5, 3)}]), 0) AS a,
    coalesce(list_avg([{_BOUNDS_SQL('volatility', 0.05, 2)}, {_BOUNDS_SQL('momentum', -0.5, 0.5)}]), 0) AS b,
    coalesce(list_avg([{_BOUNDS_SQL('concentration', 0.1, 1)}, {_BOUNDS_SQL('supplier', 0, 100)}]), 0) AS c
  FROM company_info LEFT JOIN fin USING (company_id) LEFT JOIN bar USING (company_id) LEFT JOIN net USING (company_id) LEFT JOIN news USING (company_id)
), s AS (
  SELECT *, CASE WHEN bare THEN 'empty_features' WHEN turnover IS NULL OR concentration IS NULL THEN 'missing_required' END AS reason,
    {_SQUASH_SQL.format('a')} AS x, {_SQUASH_SQL.format('b')} AS y, {_SQUASH_SQL.format('c')} AS z FROM f
), scored AS (
  SELECT company_id, reason, CASE WHEN reason IS NULL THEN 0.4 * x + 0.35 * y + 0.25 * z END AS risk_score,
    CASE WHEN reason IS NULL THEN least(greatest(1 - (((x - (x+y+z)/3)^2 + (y - (x+y+z)/3)^2 + (z - (x+y+z)/3)^2) / 3) / 30, 0.3), 0.95) END AS confidence,
    CASE WHEN reason IS NULL THEN coalesce((1 - mood) * 100, 0) / 2 END AS sentiment_risk FROM s
)
SELECT *, CASE WHEN reason IS NULL THEN row_number() OVER (ORDER BY reason IS NULL DESC, round(risk_score, 6) DESC, company_id) END AS risk_rank
FROM scored
"""
