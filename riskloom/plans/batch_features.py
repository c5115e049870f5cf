"""The batch feature job: every company in one plan.

Trend, stability, market and supplier features are computed for all
companies at once (no per-company loop) and emitted as long feature rows
stamped with the job's as-of time, ready to append to the feature store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.timecols import date_lit
from riskloom.operators.windows import ordered
from riskloom.plans.network import geographic_exposure, network_metrics
from riskloom.plans.prices import current_bars, market_beta
from riskloom.plans.statements import current_statements
from riskloom.sources.tables import read_table


def _long(df: DataFrame, names: list[str]) -> DataFrame:
    return df.unpivot(["company_id"], names, "feature_name", "feature_value")


def company_batch_features(
    statements: DataFrame,
    prices: DataFrame,
    links: DataFrame,
    suppliers: DataFrame,
    as_of: str = "2024-06-30",
    lookback_days: int = 365,
) -> DataFrame:
    """Long batch_ feature rows for all companies as of a date.

    Reports and bars older than ``lookback_days`` before ``as_of`` are not
    used; nothing after ``as_of`` is.
    """
    end = date_lit(as_of)
    start = F.date_sub(end, lookback_days)
    cur = current_statements(
        statements.where((F.col("report_date") <= end) & (F.col("report_date") >= start)).select(
            "company_id", "report_date", "filing_date", "ingested_at", "revenue", "inventory", "current_assets", "current_liabilities"
        )
    )
    w = ordered(["company_id"], [F.col("report_date").desc()])
    ranked = cur.select(
        "company_id", "revenue", "inventory",
        (F.col("current_assets") - F.col("current_liabilities")).alias("wc"),
        F.row_number().over(w).alias("rk"),
        F.lead("revenue").over(w).alias("prev_revenue"),
        F.lead("inventory").over(w).alias("prev_inventory"),
        F.lead("report_date").over(w).alias("prev_date"),
    )

    def growth(a, b):
        return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")).when(b == 0, 0.0).otherwise((a - b) / b)

    trends = ranked.where((F.col("rk") == 1) & F.col("prev_date").isNotNull()).select(
        "company_id",
        growth(F.col("revenue"), F.col("prev_revenue")).alias("batch_revenue_growth_trend"),
        growth(F.col("inventory"), F.col("prev_inventory")).alias("batch_inventory_trend"),
    )
    stab = ranked.where((F.col("rk") <= 4) & F.col("wc").isNotNull()).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("m"), F.avg("wc").alias("mu"), F.var_pop("wc").alias("var")
    ).where(F.col("m") >= 2).select(
        "company_id",
        F.when(F.col("mu") == 0, 0.0).otherwise(1.0 / (1.0 + F.col("var") / F.col("mu"))).alias("batch_working_capital_stability"),
    )
    bars = current_bars(
        prices.where((F.col("trade_date") <= end) & (F.col("trade_date") >= start)),
        ["company_id", "trade_date", "close_price", "ingested_at"],
    )
    market = market_beta(bars).select(
        "company_id", F.col("beta").alias("batch_market_beta"), F.col("correlation").alias("batch_market_correlation")
    )
    net = network_metrics(links, suppliers).select("company_id", F.col("concentration_index").alias("batch_supplier_concentration_risk"))
    geo = geographic_exposure(links, suppliers).select("company_id", F.col("exposure").alias("batch_geographic_risk_exposure"))
    parts = [
        _long(trends, ["batch_revenue_growth_trend", "batch_inventory_trend"]),
        _long(stab, ["batch_working_capital_stability"]),
        _long(market, ["batch_market_beta", "batch_market_correlation"]),
        _long(net, ["batch_supplier_concentration_risk"]),
        _long(geo, ["batch_geographic_risk_exposure"]),
    ]
    rows = reduce(lambda a, b: a.unionByName(b), parts).where(F.col("feature_value").isNotNull())
    return rows.select(
        "company_id",
        "feature_name",
        F.col("feature_value").cast("double").alias("feature_value"),
        F.lit("numerical").alias("feature_type"),
        F.lit("batch").alias("source"),
        F.lit(as_of).cast("timestamp_ntz").alias("feature_ts"),
        F.to_json(F.create_map(F.lit("lookback_days"), F.lit(str(lookback_days)))).alias("metadata"),
    )


def batch_company_features(
    spark: SparkSession, base_dir: str, as_of: str = "2024-06-30", lookback_days: int = 365
) -> DataFrame:
    """Batch feature job for all companies: trend, stability, market and supplier rows."""
    return company_batch_features(
        read_table(spark, base_dir, "statements"),
        read_table(spark, base_dir, "daily_prices"),
        read_table(spark, base_dir, "supply_links"),
        read_table(spark, base_dir, "supplier_firms"),
        as_of,
        lookback_days,
    )
