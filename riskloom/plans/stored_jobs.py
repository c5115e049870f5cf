"""Batch jobs that keep their results in stored tables and feed the feature store.

Each derives its rows, upserts them and returns them. ``store`` is the folder of the
tables; runs with the same one go on from there, and without one a run has its own. Text
jobs score only what they have not scored before. They store features first and record
what is done last, so a run that stops in between is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.timecols import ts_lit
from riskloom.operators.partitioning import spread_for_cpu
from riskloom.operators.versions import latest_per_key
from riskloom.plans import features as ft
from riskloom.plans import network, prices, scoring, statements
from riskloom.plans import text_features as tx
from riskloom.plans.feature_store import feature_table, store_features
from riskloom.session import job_dir, materialize
from riskloom.sources.stored_tables import StoredTable
from riskloom.sources.tables import read_table
from riskloom.streaming import jobs as streaming

AS_OF = "2024-06-30 00:00:00"


def _store_columns(
    spark: SparkSession, rows: DataFrame, names: dict[str, str], at: Column, source: str, store: str | None, written_at: str = AS_OF
) -> DataFrame:
    """Store columns of ``rows`` as features under the given names, stamped ``at``; return ``rows``."""
    rows = materialize(spark, rows, "feature-columns")
    keep = [at.alias("feature_ts"), F.col("ttl_seconds") if "ttl_seconds" in rows.columns else F.lit(None).cast("long").alias("ttl_seconds")]
    wide = rows.select("company_id", *keep, *[F.col(column).cast("double").alias(name) for column, name in names.items()])
    long = wide.unpivot(["company_id", "feature_ts", "ttl_seconds"], list(names.values()), "feature_name", "feature_value")
    long = long.where("feature_value is not null").withColumn("source", F.lit(source))
    store_features(feature_table(spark, store or job_dir(spark, "store")), long, ts_lit(written_at))
    return rows


def store_price_indicators(spark: SparkSession, base_dir: str, as_of: str = "2024-06-28", store: str | None = None) -> DataFrame:
    """Volatility, price change and mean volume of every company as of a day."""
    names = {name: name for name in ("ts_volatility_30d", "ts_price_change_10d", "ts_avg_volume_30d")}
    rows = prices.price_indicator_snapshot(spark, base_dir, as_of)
    return _store_columns(spark, rows, names, ts_lit(as_of), "market_data", store)


def store_market_beta(spark: SparkSession, base_dir: str, as_of: str = AS_OF, store: str | None = None) -> DataFrame:
    """Beta and correlation of every company with the market."""
    names = {"beta": "batch_market_beta", "correlation": "batch_market_correlation"}
    return _store_columns(spark, prices.market_beta_correlation(spark, base_dir), names, ts_lit(as_of), "batch", store)


def store_supplier_concentration(spark: SparkSession, base_dir: str, as_of: str = AS_OF, store: str | None = None) -> DataFrame:
    """Supplier-network metrics; the concentration index becomes a feature."""
    names = {"concentration_index": "batch_supplier_concentration_risk"}
    return _store_columns(spark, network.supplier_network_metrics(spark, base_dir), names, ts_lit(as_of), "batch", store)


def store_geographic_exposure(spark: SparkSession, base_dir: str, as_of: str = AS_OF, store: str | None = None) -> DataFrame:
    """Share of supplier spend in regions of high risk."""
    names = {"exposure": "batch_geographic_risk_exposure"}
    return _store_columns(spark, network.supplier_geographic_exposure(spark, base_dir), names, ts_lit(as_of), "batch", store)


def store_working_capital_stability(spark: SparkSession, base_dir: str, as_of: str = AS_OF, store: str | None = None) -> DataFrame:
    """Stability of working capital over the latest reports."""
    names = {"stability": "batch_working_capital_stability"}
    return _store_columns(spark, statements.working_capital_stability(spark, base_dir), names, ts_lit(as_of), "batch", store)


def store_price_volatility(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Volatility of each ticker's session after every market message, kept in the feature store with its time-to-live."""
    store = store or job_dir(spark, "store")
    rows = streaming.stream_price_volatility(spark, base_dir, store=f"{store}/ticks")
    return _store_columns(spark, rows, {"value": "rt_price_volatility"}, F.col("event_time"), "real_time_market", store)


def store_volume_surge(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Volume of every market message over the mean before it, kept in the feature store with its time-to-live."""
    store = store or job_dir(spark, "store")
    rows = streaming.stream_volume_surge(spark, base_dir, store=f"{store}/ticks")
    return _store_columns(spark, rows, {"value": "rt_volume_surge"}, F.col("event_time"), "real_time_market", store)


def store_statement_features(spark: SparkSession, base_dir: str, as_of: str = AS_OF, store: str | None = None) -> DataFrame:
    """Five ratios of every current statement, with the date of the report in the features' metadata."""
    rows = materialize(spark, statements.statement_ingest_features(spark, base_dir), "statement-features")
    table = feature_table(spark, store or job_dir(spark, "store"))
    store_features(table, statements.ingest_feature_rows(rows), ts_lit(as_of))
    return rows


def store_statements(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Merge all filed and ingested versions of the statements into the stored table."""
    current = statements.statement_current_version(spark, base_dir)
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in current.schema)
    table = StoredTable(spark, f"{store or job_dir(spark, 'store')}/statements", schema, statements.KEY, "year(report_date)")
    table.merge(current)
    return table.read()


def store_filings(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Merge fetched filings into the stored table by accession number; the latest fetch stays."""
    table = StoredTable(
        spark, f"{store or job_dir(spark, 'store')}/filings",
        "accession_no string, company_id string, form_type string, filing_date date, fetched_at timestamp_ntz, content string, content_hash string",
        ["accession_no"], "nullif(regexp_extract(accession_no, '-([0-9]+)-', 1), '')", ["fetched_at"],
    )
    fetched = read_table(spark, base_dir, "filings", tx.FILING_COLUMNS)
    table.upsert(table.newer(fetched.withColumn("content_hash", F.sha2("content", 256))))
    return table.read().drop("content")


def store_article_features(spark: SparkSession, base_dir: str, as_of: str = AS_OF, store: str | None = None) -> DataFrame:
    """Sentiment and supply-chain relevance of every news article; only new articles are scored."""
    store = store or job_dir(spark, "store")
    scores = StoredTable(
        spark, f"{store}/article_scores",
        "article_id long, published_at timestamp_ntz, company_id string, sentiment double, relevance double",
        ["article_id", "published_at"], "date_format(published_at, 'yyyy-MM')",
    )
    news = read_table(spark, base_dir, "news_items", ["article_id", "company_id", "headline", "content", "published_at"])
    fresh = materialize(spark, tx.score_articles(spread_for_cpu(tx.unseen(news, scores.read(), "article_id"))), "article-scores")
    store_features(feature_table(spark, store), tx.news_feature_rows(fresh), ts_lit(as_of))
    scores.upsert(fresh)
    return scores.read()


def store_call_features(spark: SparkSession, base_dir: str, as_of: str = AS_OF, store: str | None = None) -> DataFrame:
    """Sentiment and supply-chain talk of every earnings call against the one before; only new calls are scored."""
    store = store or job_dir(spark, "store")
    scores = StoredTable(
        spark, f"{store}/call_scores",
        "company_id string, call_id long, call_date timestamp_ntz, sentiment double, supply_chain_mentions long",
        ["company_id", "call_id", "call_date"], "date_format(call_date, 'yyyy-MM')",
    )
    calls = read_table(spark, base_dir, "earnings_calls", ["call_id", "company_id", "call_date", "transcript"])
    names = {"sentiment": "nlp_call_sentiment", "supply_chain_mentions": "nlp_call_supply_chain_mentions"}
    fresh = tx.call_scores(tx.unseen(calls, scores.read(), "call_id"))
    scores.upsert(_store_columns(spark, fresh, names, F.col("call_date"), "earnings_calls", store, as_of))
    return tx.against_previous_call(scores.read())


def store_filing_features(spark: SparkSession, base_dir: str, as_of: str = AS_OF, store: str | None = None) -> DataFrame:
    """Four supply-chain features of every filing; only accessions without a record are read through."""
    store = store or job_dir(spark, "store")
    year = "nullif(regexp_extract(accession_no, '-([0-9]+)-', 1), '')"
    done = StoredTable(spark, f"{store}/processed_filings", "accession_no string, processor_version string, success boolean", ["accession_no"], year)
    kept = StoredTable(
        spark, f"{store}/filing_features", "accession_no string, company_id string, feature_name string, value double",
        ["accession_no", "feature_name"], year,
    )
    filings = tx.unseen(read_table(spark, base_dir, "filings", tx.FILING_COLUMNS), done.read(), "accession_no")
    fresh = materialize(spark, tx.process_new_filings(filings)[0], "filing-features")
    heads = latest_per_key(filings.select("accession_no", "form_type", "filing_date", "fetched_at"), ["accession_no"], ["fetched_at"])
    rows = fresh.join(heads, "accession_no").select(
        "company_id", "feature_name", F.col("value").alias("feature_value"), F.lit("sec_filings").alias("source"),
        F.col("filing_date").cast("timestamp_ntz").alias("feature_ts"), F.to_json(F.struct("accession_no", "form_type")).alias("metadata"),
    )
    store_features(feature_table(spark, store), rows, ts_lit(as_of))
    kept.upsert(fresh)
    records = fresh.select("accession_no").distinct()
    done.upsert(records.withColumns({"processor_version": F.lit(tx.PROCESSOR_VERSION), "success": F.lit(True)}))
    return kept.read()


def compact_feature_store(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Take over what was appended to the feature log since the last run: one row per company, feature and time."""
    table = feature_table(spark, store or job_dir(spark, "store"))
    table.upsert(table.newer(read_table(spark, base_dir, "feature_log")))
    return table.read()


def expire_features(spark: SparkSession, base_dir: str, as_of: str = "2024-06-29 12:00:00", store: str | None = None) -> DataFrame:
    """Delete the rows of the feature store whose time-to-live has run out; return those live at ``as_of``."""
    table, at = feature_table(spark, store or job_dir(spark, "store")), ts_lit(as_of)
    if not table.version():
        table.upsert(ft.compact_features(read_table(spark, base_dir, "feature_log")))
    table.delete(ft.expires_at(F.col("feature_ts"), F.col("ttl_seconds")) < at)
    return ft.live_features(table.read(), at).select("company_id", "feature_name", "feature_ts", "feature_value", "expires_at")


def _store_anomalies(spark: SparkSession, detected: DataFrame, kind: str, store: str | None) -> DataFrame:
    """Store the anomalies, and an alert for each severe one."""
    store = store or job_dir(spark, "store")
    detected = materialize(spark, detected, "anomalies")
    found = ft.anomaly_rows(detected, kind)
    for name, rows, keys, at in (
        ("anomalies", found, ["anomaly_type", "company_id", "feature_name", "detected_at"], "detected_at"),
        ("alerts", ft.alert_rows(found), ["alert_type", "title", "triggered_at"], "triggered_at"),
    ):
        schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema)
        StoredTable(spark, f"{store}/{name}", schema, keys, f"date_format({at}, 'yyyy-MM')").merge(rows)
    return detected


def store_outliers(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Statistical outliers of the features; those of high severity raise alerts."""
    return _store_anomalies(spark, ft.feature_outliers(spark, base_dir), "statistical_outlier", store)


def store_trend_breaks(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Features that have left the level of their previous values."""
    return _store_anomalies(spark, ft.feature_trend_breaks(spark, base_dir), "trend_break", store)


def validate_score_requests(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Check every daily vector before scoring; store the rejected ones with their reason, and the totals of the batch."""
    store = store or job_dir(spark, "store")
    checked = materialize(spark, scoring.vectors_with_validation(spark, base_dir), "checked-vectors")
    scored, rejected = scoring.score_with_rejects(checked)
    rejects = StoredTable(
        spark, f"{store}/score_rejects", "company_id string, day date, reason string, n_features int", ["company_id", "day"], "date_format(day, 'yyyy-MM')"
    )
    rejects.merge(rejected)
    last = checked.agg(F.max("day").alias("day")).first()["day"]
    summary = StoredTable(
        spark, f"{store}/score_batches", "day date, total long, succeeded long, failed long, mean_risk_score double, high_risk long", ["day"], "year(day)"
    )
    summary.merge(scoring.batch_summary(scored, rejected).withColumn("day", F.lit(last).cast("date")))
    return checked.drop("features")
