"""Financial statement jobs: current versions, ratios, trends and labels.

Statements are filed, amended and re-ingested. The current statement of a
company and quarter (``report_date``) is the row with the latest
``filing_date``, then the latest ``ingested_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.ratios import guarded_ratio
from riskloom.operators.versions import latest_non_null, latest_per_key
from riskloom.operators.windows import ordered
from riskloom.sources.tables import STATEMENT_AMOUNTS, read_table

KEY = ["company_id", "report_date"]
VERSION_ORDER = ["filing_date", "ingested_at"]
STATEMENT_COLUMNS = [
    "company_id", "report_date", "filing_date", "filing_type", "fiscal_period",
    *STATEMENT_AMOUNTS, "ingested_at",
]


def current_statements(statements: DataFrame) -> DataFrame:
    """The winning row per (company_id, report_date), taken whole.

    Clustered by company: a company files a bounded number of quarters, and
    the per-company windows that follow reuse the partitioning.
    """
    return latest_per_key(statements, KEY, VERSION_ORDER, cluster_by=["company_id"])


def merged_statements(statements: DataFrame) -> DataFrame:
    """Current statements where a null amount is filled from the key's next
    most recent row that has it (amendments replace, but do not erase)."""
    return latest_non_null(
        statements,
        KEY,
        VERSION_ORDER,
        value_columns=list(STATEMENT_AMOUNTS),
        row_columns=["filing_date", "filing_type", "fiscal_period", "ingested_at"],
    ).select(*STATEMENT_COLUMNS)


def merge_statements(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming statement rows into the stored table on (company_id, report_date)."""
    return merged_statements(stored.select(*STATEMENT_COLUMNS).unionByName(incoming.select(*STATEMENT_COLUMNS)))


def statement_current_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """The statements table after upserting every filed and ingested version."""
    return merged_statements(read_table(spark, base_dir, "statements"))


STATEMENT_CURRENT_VERSION_SQL = (
    "SELECT company_id, report_date, max(filing_date) AS filing_date, "
    "arg_max_null(filing_type, (filing_date, ingested_at)) AS filing_type, "
    "arg_max_null(fiscal_period, (filing_date, ingested_at)) AS fiscal_period, "
    + ", ".join(f"arg_max({c}, (filing_date, ingested_at)) AS {c}" for c in STATEMENT_AMOUNTS)
    + ", max(ingested_at) AS ingested_at FROM statements GROUP BY company_id, report_date"
)


def statement_ratios(current: DataFrame, keys: tuple[str, ...] = ("company_id", "report_date")) -> DataFrame:
    """Eight guarded ratios; 0 when the denominator is not positive or null."""
    c = F.col
    equity = c("total_assets") - c("total_liabilities")
    return current.select(
        *keys,
        guarded_ratio(c("net_income"), c("total_assets")).alias("roa"),
        guarded_ratio(c("net_income"), equity).alias("roe"),
        guarded_ratio(c("current_assets"), c("current_liabilities")).alias("current_ratio"),
        guarded_ratio(c("total_liabilities"), equity).alias("debt_to_equity"),
        guarded_ratio(c("gross_profit"), c("revenue")).alias("gross_margin"),
        guarded_ratio(c("revenue"), c("inventory"), extra=c("revenue") > 0).alias("inventory_turnover"),
        guarded_ratio(
            c("current_assets") - c("inventory"), c("current_liabilities"), extra=c("inventory") > 0
        ).alias("quick_ratio"),
        guarded_ratio(c("revenue"), c("total_assets")).alias("asset_turnover"),
    )


def statement_guarded_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Guarded financial ratios per current statement."""
    return statement_ratios(current_statements(read_table(spark, base_dir, "statements")))


_CURRENT_SQL = """
WITH cur AS (
  SELECT company_id, report_date, """ + ", ".join(
    f"arg_max_null({c}, (filing_date, ingested_at)) AS {c}" for c in STATEMENT_AMOUNTS
) + """
  FROM statements GROUP BY company_id, report_date
)
"""

STATEMENT_GUARDED_RATIOS_SQL = _CURRENT_SQL + """
SELECT company_id, report_date,
  CASE WHEN total_assets > 0 THEN net_income / total_assets ELSE 0 END AS roa,
  CASE WHEN total_assets - total_liabilities > 0 THEN net_income / (total_assets - total_liabilities) ELSE 0 END AS roe,
  CASE WHEN current_liabilities > 0 THEN current_assets / current_liabilities ELSE 0 END AS current_ratio,
  CASE WHEN total_assets - total_liabilities > 0 THEN total_liabilities / (total_assets - total_liabilities) ELSE 0 END AS debt_to_equity,
  CASE WHEN revenue > 0 THEN gross_profit / revenue ELSE 0 END AS gross_margin,
  CASE WHEN inventory > 0 AND revenue > 0 THEN revenue / inventory ELSE 0 END AS inventory_turnover,
  CASE WHEN current_liabilities > 0 AND inventory > 0 THEN (current_assets - inventory) / current_liabilities ELSE 0 END AS quick_ratio,
  CASE WHEN total_assets > 0 THEN revenue / total_assets ELSE 0 END AS asset_turnover
FROM cur
"""

INGEST_FEATURES = (
    "financial_inventory_turnover",
    "financial_gross_margin",
    "financial_current_ratio",
    "financial_debt_to_equity",
    "financial_working_capital_ratio",
)


def ingest_ratios(current: DataFrame) -> DataFrame:
    """The five ingest-time ratios (nulls read as 0) as long financial_ feature rows."""
    z = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in STATEMENT_AMOUNTS}

    def when_pos(den: Column, value: Column) -> Column:
        return F.when(den > 0, value).otherwise(F.lit(0.0))

    equity = z["total_assets"] - z["total_liabilities"]
    wide = current.select(
        "company_id",
        "report_date",
        when_pos(z["inventory"], z["cost_of_revenue"] / z["inventory"]).alias(INGEST_FEATURES[0]),
        when_pos(z["revenue"], z["gross_profit"] / z["revenue"]).alias(INGEST_FEATURES[1]),
        when_pos(
            z["accounts_payable"],
            (z["cash_and_equivalents"] + z["inventory"] + 0.1 * z["revenue"]) / z["accounts_payable"],
        ).alias(INGEST_FEATURES[2]),
        when_pos(equity, z["total_debt"] / equity).alias(INGEST_FEATURES[3]),
        when_pos(z["revenue"], (z["current_assets"] - z["current_liabilities"]) / z["revenue"]).alias(INGEST_FEATURES[4]),
    )
    long = wide.unpivot(["company_id", "report_date"], list(INGEST_FEATURES), "feature_name", "value")
    return long.withColumn("feature_ts", F.col("report_date").cast("timestamp_ntz"))


def statement_ingest_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Financial ingest job: five ratios per current statement as feature rows."""
    return ingest_ratios(current_statements(read_table(spark, base_dir, "statements")))


def ingest_feature_rows(features: DataFrame) -> DataFrame:
    """Feature-store rows for the ingest ratios, report date kept in metadata."""
    return features.select(
        "company_id",
        "feature_name",
        F.col("value").alias("feature_value"),
        F.lit("numerical").alias("feature_type"),
        F.lit("financial_data").alias("source"),
        "feature_ts",
        F.to_json(F.create_map(F.lit("report_date"), F.col("report_date").cast("string"))).alias("metadata"),
    )


STATEMENT_INGEST_FEATURES_SQL = _CURRENT_SQL + """
, z AS (SELECT company_id, report_date, """ + ", ".join(f"coalesce({c}, 0) AS {c}" for c in STATEMENT_AMOUNTS) + """ FROM cur),
w AS (
  SELECT company_id, report_date,
    CASE WHEN inventory > 0 THEN cost_of_revenue / inventory ELSE 0 END AS financial_inventory_turnover,
    CASE WHEN revenue > 0 THEN gross_profit / revenue ELSE 0 END AS financial_gross_margin,
    CASE WHEN accounts_payable > 0 THEN (cash_and_equivalents + inventory + 0.1 * revenue) / accounts_payable ELSE 0 END AS financial_current_ratio,
    CASE WHEN total_assets - total_liabilities > 0 THEN total_debt / (total_assets - total_liabilities) ELSE 0 END AS financial_debt_to_equity,
    CASE WHEN revenue > 0 THEN (current_assets - current_liabilities) / revenue ELSE 0 END AS financial_working_capital_ratio
  FROM z
)
SELECT company_id, report_date, feature_name, value, CAST(report_date AS TIMESTAMP) AS feature_ts
FROM (UNPIVOT w ON financial_inventory_turnover, financial_gross_margin, financial_current_ratio,
  financial_debt_to_equity, financial_working_capital_ratio INTO NAME feature_name VALUE value)
"""


def latest_statement_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest non-null value of every amount column per company."""
    st = read_table(spark, base_dir, "statements")
    values = latest_non_null(st, ["company_id"], ["report_date", "filing_date", "ingested_at"], list(STATEMENT_AMOUNTS))
    latest_date = st.groupBy("company_id").agg(F.max("report_date").alias("report_date"))
    return latest_date.join(values, "company_id").select("company_id", "report_date", *STATEMENT_AMOUNTS)


LATEST_STATEMENT_VALUES_SQL = (
    "SELECT company_id, max(report_date) AS report_date, "
    + ", ".join(f"arg_max({c}, (report_date, filing_date, ingested_at)) AS {c}" for c in STATEMENT_AMOUNTS)
    + " FROM statements GROUP BY company_id"
)


def latest_n_statements(spark: SparkSession, base_dir: str, n: int = 4) -> DataFrame:
    """The ``n`` most recent current statements per company, rank 1 = latest."""
    cur = current_statements(
        read_table(spark, base_dir, "statements", ["company_id", "report_date", "filing_date", "ingested_at", "revenue", "inventory"])
    )
    rank = F.row_number().over(ordered(["company_id"], [F.col("report_date").desc()]))
    return cur.select("company_id", "report_date", rank.alias("rank"), "revenue", "inventory").where(F.col("rank") <= n)


LATEST_N_STATEMENTS_SQL = """
WITH cur AS (
  SELECT company_id, report_date, arg_max_null(revenue, (filing_date, ingested_at)) AS revenue,
    arg_max_null(inventory, (filing_date, ingested_at)) AS inventory
  FROM statements GROUP BY company_id, report_date
)
SELECT * FROM (
  SELECT company_id, report_date, CAST(row_number() OVER (PARTITION BY company_id ORDER BY report_date DESC) AS INTEGER) AS rank, revenue, inventory
  FROM cur
) WHERE rank <= 4
"""


def _growth(latest: Column, previous: Column) -> Column:
    return F.when(latest.isNull() | previous.isNull(), F.lit(None).cast("double")).when(
        previous == 0, F.lit(0.0)
    ).otherwise((latest - previous) / previous)


def statement_growth_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and inventory growth between each company's two latest reports."""
    cur = current_statements(
        read_table(spark, base_dir, "statements", ["company_id", "report_date", "filing_date", "ingested_at", "revenue", "inventory"])
    )
    w = ordered(["company_id"], [F.col("report_date").desc()])
    ranked = cur.select(
        "company_id", "report_date", "revenue", "inventory",
        F.row_number().over(w).alias("rk"),
        F.lead("revenue").over(w).alias("prev_revenue"),
        F.lead("inventory").over(w).alias("prev_inventory"),
        F.lead("report_date").over(w).alias("prev_date"),
    )
    latest = ranked.where((F.col("rk") == 1) & F.col("prev_date").isNotNull())
    return latest.select(
        "company_id",
        "report_date",
        _growth(F.col("revenue"), F.col("prev_revenue")).alias("batch_revenue_growth_trend"),
        _growth(F.col("inventory"), F.col("prev_inventory")).alias("batch_inventory_trend"),
    )


STATEMENT_GROWTH_TRENDS_SQL = """
WITH cur AS (
  SELECT company_id, report_date, arg_max_null(revenue, (filing_date, ingested_at)) AS revenue,
    arg_max_null(inventory, (filing_date, ingested_at)) AS inventory
  FROM statements GROUP BY company_id, report_date
), r AS (
  SELECT *, row_number() OVER w AS rk, lead(revenue) OVER w AS pr, lead(inventory) OVER w AS pi, lead(report_date) OVER w AS pd
  FROM cur WINDOW w AS (PARTITION BY company_id ORDER BY report_date DESC)
)
SELECT company_id, report_date,
  CASE WHEN revenue IS NULL OR pr IS NULL THEN NULL WHEN pr = 0 THEN 0 ELSE (revenue - pr) / pr END AS batch_revenue_growth_trend,
  CASE WHEN inventory IS NULL OR pi IS NULL THEN NULL WHEN pi = 0 THEN 0 ELSE (inventory - pi) / pi END AS batch_inventory_trend
FROM r WHERE rk = 1 AND pd IS NOT NULL
"""


def working_capital_stability(spark: SparkSession, base_dir: str, reports: int = 4) -> DataFrame:
    """Stability 1/(1 + variance/mean) of working capital over the latest reports."""
    cur = current_statements(
        read_table(
            spark, base_dir, "statements",
            ["company_id", "report_date", "filing_date", "ingested_at", "current_assets", "current_liabilities"],
        )
    )
    rk = F.row_number().over(ordered(["company_id"], [F.col("report_date").desc()]))
    wc = (F.col("current_assets") - F.col("current_liabilities")).alias("wc")
    recent = cur.select("company_id", wc, rk.alias("rk")).where((F.col("rk") <= reports) & F.col("wc").isNotNull())
    stats = recent.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("reports"), F.avg("wc").alias("mean"), F.var_pop("wc").alias("var")
    ).where(F.col("reports") >= 2)
    stability = F.when(F.col("mean") == 0, F.lit(0.0)).otherwise(1.0 / (1.0 + F.col("var") / F.col("mean")))
    return stats.select("company_id", "reports", stability.alias("stability"))


WORKING_CAPITAL_STABILITY_SQL = """
WITH cur AS (
  SELECT company_id, report_date, arg_max_null(current_assets, (filing_date, ingested_at)) AS ca,
    arg_max_null(current_liabilities, (filing_date, ingested_at)) AS cl
  FROM statements GROUP BY company_id, report_date
), r AS (
  SELECT company_id, ca - cl AS wc, row_number() OVER (PARTITION BY company_id ORDER BY report_date DESC) AS rk FROM cur
), s AS (
  SELECT company_id, count(*) AS reports, avg(wc) AS m, var_pop(wc) AS v FROM r WHERE rk <= 4 AND wc IS NOT NULL GROUP BY company_id
)
SELECT company_id, reports, CASE WHEN m = 0 THEN 0 ELSE 1 / (1 + v / m) END AS stability FROM s WHERE reports >= 2
"""


def guidance_labels(calls: DataFrame) -> DataFrame:
    """Guidance mid-points, the miss flag and EPS / revenue surprises per call."""
    eps_mid = (F.col("guidance_eps_low") + F.col("guidance_eps_high")) / 2.0
    rev_mid = (F.col("guidance_revenue_low") + F.col("guidance_revenue_high")) / 2.0

    def surprise(actual: Column, mid: Column) -> Column:
        return F.when(mid != 0, (actual - mid) / F.abs(mid))

    return calls.select(
        "call_id",
        "company_id",
        "call_date",
        eps_mid.alias("eps_mid"),
        ((eps_mid - F.col("actual_eps")) > 0.05 * F.abs(eps_mid)).alias("guidance_miss"),
        surprise(F.col("actual_eps"), eps_mid).alias("eps_surprise"),
        surprise(F.col("actual_revenue"), rev_mid).alias("revenue_surprise"),
    )


def guidance_miss_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per earnings call: guidance mid-point, miss flag and surprises."""
    return guidance_labels(read_table(spark, base_dir, "earnings_calls"))


GUIDANCE_MISS_LABELS_SQL = """
SELECT call_id, company_id, call_date, (guidance_eps_low + guidance_eps_high) / 2 AS eps_mid,
  ((guidance_eps_low + guidance_eps_high) / 2 - actual_eps) > 0.05 * abs((guidance_eps_low + guidance_eps_high) / 2) AS guidance_miss,
  CASE WHEN (guidance_eps_low + guidance_eps_high) / 2 <> 0 THEN (actual_eps - (guidance_eps_low + guidance_eps_high) / 2) / abs((guidance_eps_low + guidance_eps_high) / 2) END AS eps_surprise,
  CASE WHEN (guidance_revenue_low + guidance_revenue_high) / 2 <> 0 THEN (actual_revenue - (guidance_revenue_low + guidance_revenue_high) / 2) / abs((guidance_revenue_low + guidance_revenue_high) / 2) END AS revenue_surprise
FROM earnings_calls
"""


UPDATABLE_AMOUNTS = ("revenue", "stock_price", "market_cap")


def merge_financial_updates(stored: DataFrame, updates: DataFrame, columns=UPDATABLE_AMOUNTS) -> DataFrame:
    """Apply vendor updates on (company_id, filing_date, filing_type).

    Rows with a matching key get only ``columns`` replaced, and only where
    the update has a value; other columns keep the stored values. Updates
    without a stored row are inserted. A full outer join on the key, so
    both sides are shuffled once on the key.
    """
    key = ["company_id", "filing_date", "filing_type"]
    new = updates.select(*key, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_has_new"))
    joined = stored.join(new, key, "full_outer")
    out = []
    for c in stored.columns:
        if c in key:
            out.append(F.col(c))
        elif c in columns:
            out.append(F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
