"""Data-quality reports over the domain tables.

Each report scans every table once with one aggregate and stacks the
per-table rows with ``unionByName``; nothing is collected per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.timecols import hours_between, ts_lit
from riskloom.operators.versions import combine_single_rows
from riskloom.sources.tables import UPDATE_COLUMNS, read_table

CRITICAL_COLUMNS = (
    ("company_info", "sector"),
    ("company_info", "market_cap"),
    ("statements", "revenue"),
    ("statements", "total_assets"),
    ("daily_prices", "close_price"),
    ("daily_prices", "volume"),
    ("news_items", "content"),
    ("feature_log", "feature_value"),
    ("predictions", "confidence"),
    ("earnings_calls", "actual_eps"),
)

DECLARED_KEYS = (
    ("company_info", ("company_id",)),
    ("statements", ("company_id", "report_date")),
    ("daily_prices", ("company_id", "trade_date")),
    ("earnings_calls", ("company_id", "fiscal_year", "fiscal_quarter")),
    ("filings", ("accession_no",)),
    ("feature_log", ("company_id", "feature_name", "feature_ts")),
    ("predictions", ("prediction_id",)),
)

REFERENCES = (
    ("supply_links", "company_id", "company_info", "company_id"),
    ("statements", "company_id", "company_info", "company_id"),
    ("earnings_calls", "company_id", "company_info", "company_id"),
    ("daily_prices", "company_id", "company_info", "company_id"),
    ("news_items", "company_id", "company_info", "company_id"),
    ("filings", "company_id", "company_info", "company_id"),
    ("predictions", "company_id", "company_info", "company_id"),
    ("supply_links", "supplier_id", "supplier_firms", "supplier_id"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(spark: SparkSession, base_dir: str, columns=CRITICAL_COLUMNS) -> DataFrame:
    """Nulls of critical columns, one row per (table, column); one scan per table."""
    by_table: dict[str, list[str]] = {}
    for table, col in columns:
        by_table.setdefault(table, []).append(col)
    frames = []
    for table, cols in by_table.items():
        df = read_table(spark, base_dir, table, cols)
        agg = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
        )
        long = agg.unpivot(["rows"], cols, "column_name", "nulls")
        frames.append(long.select(F.lit(table).alias("table_name"), "column_name", "rows", "nulls"))
    out = _union(frames)
    return out.withColumn("null_pct", F.when(F.col("rows") > 0, 100.0 * F.col("nulls") / F.col("rows")).otherwise(0.0))


def null_count_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts of the critical columns across the tables."""
    return null_counts(spark, base_dir)


NULL_COUNT_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct FROM {t}"
    for t, c in CRITICAL_COLUMNS
)


def freshness(spark: SparkSession, base_dir: str, as_of: str = "2024-06-30 00:00:00") -> DataFrame:
    """Latest update time, its age in hours and the row count per table."""
    frames = []
    for table, col in UPDATE_COLUMNS.items():
        df = read_table(spark, base_dir, table, [col])
        frames.append(
            df.agg(F.max(col).alias("last_update"), F.count(F.lit(1)).alias("rows")).select(
                F.lit(table).alias("table_name"), "last_update", "rows"
            )
        )
    out = _union(frames)
    return out.select("table_name", "last_update", hours_between(F.col("last_update"), ts_lit(as_of)).alias("age_hours"), "rows")


def table_freshness(spark: SparkSession, base_dir: str, as_of: str = "2024-06-30 00:00:00") -> DataFrame:
    """Freshness per table as of a date."""
    return freshness(spark, base_dir, as_of)


TABLE_FRESHNESS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, max({c}) AS last_update, "
    f"(epoch_us(TIMESTAMP '2024-06-30 00:00:00') - epoch_us(max({c}))) / 3.6e9 AS age_hours, count(*) AS rows FROM {t}"
    for t, c in UPDATE_COLUMNS.items()
)


def duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """Keys held by more than one row, the excess rows, and whole-row repeats."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
    key_stats = per_key.agg(
        F.count_if(F.col("c") > 1).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c") - 1)), F.lit(0)).alias("excess_rows"),
    )
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
    row_stats = per_row.agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("identical_repeats"))
    return combine_single_rows(key_stats, row_stats)


def duplicate_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared unique keys of each table: duplicated keys and repeats."""
    frames = [
        duplicate_keys(read_table(spark, base_dir, table), list(keys)).select(
            F.lit(table).alias("table_name"),
            F.col("duplicate_keys").cast("bigint"),
            F.col("excess_rows").cast("bigint"),
            F.col("identical_repeats").cast("bigint"),
        )
        for table, keys in DECLARED_KEYS
    ]
    return _union(frames)


DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name,
      (SELECT count(*) FROM (SELECT {", ".join(k)} FROM {t} GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys,
      (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM {t} GROUP BY {", ".join(k)} HAVING count(*) > 1)) AS excess_rows,
      (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS identical_repeats"""
    for t, k in DECLARED_KEYS
)


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose key has no parent: checked rows, orphans, smallest orphan key."""
    keyed = child.select(F.col(fk).alias("_k")).where(F.col("_k").isNotNull())
    parents = parent.select(F.col(pk).alias("_k")).distinct()
    missing = keyed.join(parents, "_k", "left_anti")
    checked = keyed.agg(F.count(F.lit(1)).alias("checked"))
    found = missing.agg(F.count(F.lit(1)).alias("orphans"), F.min("_k").alias("sample_key"))
    return combine_single_rows(checked, found)


def orphan_reference_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Referential check of company and supplier keys."""
    frames = [
        orphans(read_table(spark, base_dir, child, [fk]), fk, read_table(spark, base_dir, parent, [pk]), pk).select(
            F.lit(f"{child}.{fk}").alias("relation"), "checked", "orphans", "sample_key"
        )
        for child, fk, parent, pk in REFERENCES
    ]
    return _union(frames)


ORPHAN_REFERENCE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}.{fk}' AS relation, count(*) AS checked,
      count(*) FILTER (WHERE {fk} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)) AS orphans,
      min({fk}) FILTER (WHERE {fk} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)) AS sample_key
    FROM {c} WHERE {fk} IS NOT NULL"""
    for c, fk, p, pk in REFERENCES
)

# Row rules per table for the validity score.
VALIDITY_RULES = {
    "company_info": "trim(coalesce(sector, '')) <> '' AND (market_cap IS NULL OR market_cap >= 0)",
    "statements": "(total_assets IS NULL OR total_assets >= 0) AND (revenue IS NULL OR revenue >= 0)",
    "daily_prices": "close_price > 0 AND high_price >= low_price",
    "feature_log": "feature_value IS NOT NULL AND NOT isnan(feature_value)",
    "predictions": "risk_score BETWEEN 0 AND 100 AND guidance_miss_probability BETWEEN 0 AND 1",
}
COMPLETENESS_COLUMNS = {
    "company_info": ("sector", "market_cap", "cik", "headquarters_country", "active"),
    "statements": ("revenue", "total_assets", "net_income", "inventory"),
    "daily_prices": ("open_price", "close_price", "adjusted_close", "volume"),
    "feature_log": ("feature_value",),
    "predictions": ("confidence", "financial_risk", "network_risk", "temporal_risk", "sentiment_risk"),
}


def quality_metric_scores(
    spark: SparkSession,
    base_dir: str,
    as_of: str = "2024-06-30 00:00:00",
    threshold: float = 0.95,
    warn_margin: float = 0.10,
    freshness_hours: float = 24.0 * 7,
) -> DataFrame:
    """Completeness, freshness and validity scores per table with pass/warn/fail.

    completeness = share of non-null cells over the table's critical columns;
    freshness = 1 - age/limit of the latest update (clamped to [0, 1]);
    validity = share of rows passing the table's row rules. A score at or
    above the threshold passes, within ``warn_margin`` below it warns,
    otherwise fails.
    """
    frames = []
    for table, cols in COMPLETENESS_COLUMNS.items():
        upd = UPDATE_COLUMNS[table]
        df = read_table(spark, base_dir, table)
        agg = df.agg(
            F.count(F.lit(1)).alias("rows"),
            sum((F.count(F.col(c)) for c in cols), F.lit(0)).alias("_filled"),
            F.count_if(F.expr(VALIDITY_RULES[table])).alias("_valid"),
            F.max(upd).alias("_last"),
        )
        age = hours_between(F.col("_last"), ts_lit(as_of))
        rows = F.col("rows")
        scores = agg.select(
            F.lit(table).alias("target"),
            F.when(rows > 0, F.col("_filled") / (rows * len(cols))).otherwise(0.0).alias("completeness"),
            F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1.0 - age / freshness_hours)).alias("freshness"),
            F.when(rows > 0, F.col("_valid") / rows).otherwise(0.0).alias("validity"),
        )
        frames.append(scores.unpivot(["target"], ["completeness", "freshness", "validity"], "metric_type", "score"))
    out = _union(frames)
    status = (
        F.when(F.col("score") >= threshold, "pass")
        .when(F.col("score") >= threshold - warn_margin, "warn")
        .otherwise("fail")
    )
    return out.select(
        "metric_type", "target", "score", F.lit(threshold).alias("threshold"), status.alias("status"),
        ts_lit(as_of).alias("measured_at"),
    )
