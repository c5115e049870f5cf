"""Structured Streaming jobs over the message streams and the feature log.

Each job reads its source as a stream with a declared schema and appends the
rows it derives to a Parquet table. Derivation keeps no state and no watermark,
so a message is never too late. What depends on several messages (sessions,
daily values, cooldowns, redeliveries) is worked out from the stored rows, so
neither the order of arrival nor a restart changes a result.

Every job takes ``store``, a folder for its checkpoint and table. With the same
``store`` a later call takes up where the last one stopped; without one, the job
runs over everything available in a new folder under the shared one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.versions import latest_per_key
from riskloom.plans.text_features import process_new_filings
from riskloom.sources.streams import read_sink, read_table_stream, run_available
from riskloom.sources.tables import read_table
from riskloom.streaming import messages as msg
from riskloom.streaming import state

DEFAULT_ALERT_RULES = [("volatility_spike", "rt_price_volatility", 0.9, 15 * 60)]
EXPOSURE_DAYS = 7
ALERT_SCHEMA = (
    "message_id string, company_id string, supplier_id string, event_time timestamp_ntz, risk double, spend double, named boolean"
)


def _append(spark: SparkSession, rows: DataFrame, name: str, store: str | None) -> DataFrame:
    """Append the streamed ``rows`` to the job's table; return all of it."""
    return read_sink(spark, run_available(spark, rows, name, store), rows.schema)


def _from_messages(
    spark: SparkSession, base_dir: str, derive: Callable[[DataFrame], DataFrame], name: str, store: str | None
) -> DataFrame:
    """Rows derived from each message, stored as they arrive; redelivered messages count once."""
    parsed = msg.parse_messages(read_table_stream(spark, base_dir, "stream_messages"))
    return _append(spark, derive(parsed), name, store).dropDuplicates(["message_id"])


def stream_message_rejects(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Quarantine table: unroutable or incomplete messages with one reason each."""
    return _from_messages(spark, base_dir, msg.rejects, "message-rejects", store)


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Rejected messages per stream and reason."""
    return rejects.groupBy("stream", "reason").agg(F.count(F.lit(1)).alias("messages"))


def stream_reject_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined messages per stream and reason, from one run of the reject job."""
    return reject_counts(stream_message_rejects(spark, base_dir))


def stream_news_features(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """rt_news_sentiment and rt_supply_chain_relevance per accepted news message."""
    return _from_messages(spark, base_dir, msg.news_features, "news-features", store)


def stream_financial_update_features(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Guidance-change and inventory-level rows per financial-update message."""
    return _from_messages(spark, base_dir, msg.financial_update_features, "financial-update-features", store)


def stream_supplier_event_risk(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Fixed risk score per supplier-event message."""
    rows = _from_messages(spark, base_dir, msg.supplier_event_features, "supplier-event-risk", store)
    return rows.drop("supplier_id")


def supplier_event_exposure(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Per company and day, the supplier events of that day and the six before: count, highest risk, suppliers.

    Days without an event in their window have no row. Events without a supplier
    count, but add none to ``suppliers``.
    """
    events = _from_messages(spark, base_dir, msg.supplier_event_features, "supplier-event-exposure", store)
    first = F.to_date("event_time")
    days = F.explode(F.sequence(first, F.date_add(first, EXPOSURE_DAYS - 1))).alias("day")
    return (
        events.select("company_id", days, "value", "supplier_id")
        .groupBy("company_id", "day")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.max("value").alias("max_risk"),
            F.sort_array(F.collect_set("supplier_id")).alias("suppliers"),
        )
    )


def alerted_companies(events: DataFrame, links: DataFrame) -> DataFrame:
    """One row per supplier event and company whose contract with that supplier runs on the day of the event.

    ``spend`` adds up all of the company's running contracts with the supplier.
    """
    day = F.to_date("event_time")
    runs = (F.col("start_date").isNull() | (F.col("start_date") <= day)) & (F.col("end_date").isNull() | (F.col("end_date") >= day))
    named = events.where("supplier_id is not null").withColumnsRenamed({"company_id": "named_company", "value": "risk"})
    contracts = links.select("supplier_id", "company_id", "estimated_spend", "start_date", "end_date")
    keys = ["message_id", "company_id", "supplier_id", "event_time", "risk", "named_company"]
    return (
        named.join(contracts, "supplier_id").where(runs).groupBy(*keys)
        .agg(F.coalesce(F.sum("estimated_spend"), F.lit(0.0)).alias("spend"))
        .withColumn("named", F.col("named_company") == F.col("company_id")).drop("named_company")
    )


def supplier_event_alerts(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Alerts for every company that has a running contract with the supplier of an event.

    Each batch of events is joined with the contracts as they are then. An event that is
    delivered again, or a batch replayed after a stop, may be stored twice; the returned
    alerts hold each event and company once.
    """
    parsed = msg.parse_messages(read_table_stream(spark, base_dir, "stream_messages"))
    alerts = lambda batch: alerted_companies(
        batch.dropDuplicates(["message_id"]), read_table(batch.sparkSession, base_dir, "supply_links")
    )
    path = run_available(spark, msg.supplier_event_features(parsed), "supplier-event-alerts", store, reduce_batch=alerts)
    stored = read_sink(spark, path, ALERT_SCHEMA)
    return latest_per_key(stored, ["message_id", "company_id"], ["event_time", "spend"]).select(*stored.columns)


def _ticks(spark: SparkSession, base_dir: str, store: str | None) -> DataFrame:
    return _from_messages(spark, base_dir, msg.market_ticks, "ticks", store)


def stream_price_volatility(
    spark: SparkSession, base_dir: str, keep: int = 20, gap_seconds: int = 3600, store: str | None = None
) -> DataFrame:
    """rt_price_volatility: variance of the last prices of each ticker's session."""
    ttl = msg.TTL_SECONDS["rt_price_volatility"]
    return state.price_volatility_batch(_ticks(spark, base_dir, store), keep, gap_seconds, ttl)


def stream_volume_surge(
    spark: SparkSession, base_dir: str, keep: int = 9, gap_seconds: int = 7200, store: str | None = None
) -> DataFrame:
    """rt_volume_surge: volume over the mean of the previous volumes of the session."""
    ttl = msg.TTL_SECONDS["rt_volume_surge"]
    return state.volume_surge_batch(_ticks(spark, base_dir, store), keep, gap_seconds, ttl)


def stream_throughput_by_minute(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Per stream and arrival minute: messages, bad payloads and mean arrival delay."""
    return msg.throughput_by_minute(_from_messages(spark, base_dir, msg.arrivals, "throughput-by-minute", store))


def stream_active_tickers_approx(
    spark: SparkSession, base_dir: str, lg_k: int = 12, store: str | None = None
) -> DataFrame:
    """Approximate distinct tickers per stream and day from mergeable HLL sketches.

    A sketch with 2^12 buckets has about 1.6 % relative error and counts small sets
    exactly. Every micro-batch stores one sketch per stream and day, and readers merge
    them; a message that comes twice changes no sketch.
    """
    parsed = msg.parse_messages(read_table_stream(spark, base_dir, "stream_messages"))
    valid = parsed.where(F.col("fields").isNotNull() & F.col("ticker").isNotNull())
    rows = valid.select("stream", F.to_date("received_at").alias("day"), "ticker")
    sketches = lambda batch: batch.groupBy("stream", "day").agg(F.hll_sketch_agg("ticker", lg_k).alias("sketch"))
    path = run_available(spark, rows, "active-tickers", store, reduce_batch=sketches)
    stored = read_sink(spark, path, "stream string, day date, sketch binary")
    merged = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("tickers")
    return stored.groupBy("stream", "day").agg(merged)


def stream_latest_daily_feature(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Per company, real-time feature and day: the last value written.

    Every micro-batch stores its latest rows, and readers take the latest of those,
    so a correction counts however late it comes.
    """
    rows = read_table_stream(spark, base_dir, "feature_log").where(F.col("feature_name").startswith("rt_"))
    rows = rows.select(
        "company_id", "feature_name", F.to_date("feature_ts").alias("day"),
        F.col("feature_value").alias("value"), "written_at", "feature_ts",
    )
    latest = lambda df: latest_per_key(df, ["company_id", "feature_name", "day"], ["written_at", "feature_ts"])
    path = run_available(spark, rows, "latest-daily-feature", store, reduce_batch=latest)
    return latest(read_sink(spark, path, rows.schema)).drop("feature_ts")


def stream_alert_cooldown(
    spark: SparkSession,
    base_dir: str,
    rules: list[tuple[str, str, float, int]] | None = None,
    store: str | None = None,
) -> DataFrame:
    """Threshold alerts on streamed feature values, at most one per rule cooldown.

    ``rules`` are (name, feature_name, threshold, cooldown seconds). The breaches are
    stored; which of them fire follows from their feature times.
    """
    rules = rules or DEFAULT_ALERT_RULES
    hits = state.breaches(read_table_stream(spark, base_dir, "feature_log"), rules)
    return state.cooldown_batch(_append(spark, hits, "alert-cooldown", store), rules)


FEATURE_ROW_COLUMNS = ["company_id", "feature_name", "feature_value", "feature_type", "source", "feature_ts", "ttl_seconds", "metadata"]


def _feature_rows(df: DataFrame, name: str | F.Column, value: str, source: str) -> DataFrame:
    name_col = F.lit(name) if isinstance(name, str) else name
    ttl = F.col("ttl_seconds") if "ttl_seconds" in df.columns else F.lit(msg.TTL_SECONDS[name]).cast("bigint")
    return df.select(
        "company_id",
        name_col.alias("feature_name"),
        F.col(value).alias("feature_value"),
        F.lit("numerical").alias("feature_type"),
        F.lit(source).alias("source"),
        F.col("event_time").alias("feature_ts"),
        ttl.alias("ttl_seconds"),
        F.to_json(F.create_map(F.lit("stream_id"), F.col("message_id"))).alias("metadata"),
    )


def realtime_feature_rows(parsed: DataFrame) -> DataFrame:
    """All stateless rt_ feature rows of parsed messages, in feature-log shape."""
    news = msg.news_features(parsed)
    parts = [
        _feature_rows(news, "rt_news_sentiment", "sentiment", "real_time_news"),
        _feature_rows(news, "rt_supply_chain_relevance", "relevance", "real_time_news"),
        _feature_rows(msg.financial_update_features(parsed), F.col("feature_name"), "value", "real_time_financial"),
        _feature_rows(msg.supplier_event_features(parsed), "rt_supplier_event_risk", "value", "real_time_supplier"),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def stream_feature_ingest(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """The whole real-time job: messages in, rt_ feature rows out, in feature-log shape.

    Validates and routes every message (rejects go to their own table), derives the
    features of single messages and those of each ticker's sessions, and stamps each row
    with its family's time-to-live (the store's live view expires it) and the message id.
    """
    part = lambda name: f"{store.rstrip('/')}/{name}" if store else None
    parsed = msg.parse_messages(read_table_stream(spark, base_dir, "stream_messages"))
    run_available(spark, msg.rejects(parsed), "ingest-rejects", part("rejects"))
    single = _append(spark, realtime_feature_rows(parsed), "feature-ingest", part("features")).dropDuplicates()
    ticks = _ticks(spark, base_dir, part("ticks"))
    sessions = [
        _feature_rows(state.price_volatility_batch(ticks), "rt_price_volatility", "value", "real_time_market"),
        _feature_rows(state.volume_surge_batch(ticks), "rt_volume_surge", "value", "real_time_market"),
    ]
    return reduce(DataFrame.unionByName, sessions, single.select(*FEATURE_ROW_COLUMNS))


def filing_ingest(spark: SparkSession, base_dir: str, store: str) -> DataFrame:
    """Incremental filing job as a stream: new filings in, features and processed ids out.

    Every micro-batch keeps the latest fetch per accession, skips
    accessions already in ``store``/processed (a left-anti join, not a
    lookup per filing), appends the four text features per new filing to
    ``store``/features and records the filings as processed. Re-running
    over the same input adds nothing. A batch that stopped between the two
    writes appends its features again; the returned table holds them once.
    """
    processed_path = f"{store}/processed"
    features_path = f"{store}/features"
    processed_schema = T.StructType(
        [
            T.StructField("accession_no", T.StringType()),
            T.StructField("processor_version", T.StringType()),
            T.StructField("success", T.BooleanType()),
        ]
    )
    feature_schema = T.StructType(
        [
            T.StructField("accession_no", T.StringType()),
            T.StructField("company_id", T.StringType()),
            T.StructField("feature_name", T.StringType()),
            T.StructField("value", T.DoubleType()),
        ]
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        done = read_sink(spark, processed_path, processed_schema)
        feats, records = process_new_filings(batch, done)
        feats.write.mode("append").parquet(features_path)
        records.write.mode("append").parquet(processed_path)

    stream = read_table_stream(spark, base_dir, "filings").select("accession_no", "company_id", "fetched_at", "content")
    query = (
        stream.writeStream.option("checkpointLocation", f"{store}/checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(each)
        .start()
    )
    query.awaitTermination()
    return read_sink(spark, features_path, feature_schema).dropDuplicates(["accession_no", "feature_name"])


_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"

_MESSAGES_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM stream_messages),
p AS (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS obj FROM m),
q AS (SELECT *, nullif(upper(trim(obj->>'company_id')), '') AS ticker FROM p),
r AS (
  SELECT *, CASE
    WHEN stream NOT IN ('market_data_stream', 'news_stream', 'financial_updates_stream', 'supplier_events_stream') THEN 'unknown_stream'
    WHEN obj IS NULL THEN 'bad_json'
    WHEN ticker IS NULL THEN 'missing_company_id'
    WHEN (stream = 'market_data_stream' AND (obj->>'price' IS NULL OR obj->>'volume' IS NULL))
      OR (stream = 'news_stream' AND obj->>'headline' IS NULL)
      OR (stream = 'financial_updates_stream' AND obj->>'update_type' IS NULL)
      OR (stream = 'supplier_events_stream' AND obj->>'event_type' IS NULL) THEN 'missing_field'
  END AS reason FROM q
), ticks AS (
  SELECT message_id, ticker AS company_id, received_at AS event_time,
    CAST(trim(obj->>'price') AS DOUBLE) AS price, CAST(trim(obj->>'volume') AS DOUBLE) AS volume
  FROM r WHERE reason IS NULL AND stream = 'market_data_stream'
    AND regexp_full_match(trim(obj->>'price'), '{_NUM}') AND regexp_full_match(trim(obj->>'volume'), '{_NUM}')
)
"""

STREAM_MESSAGE_REJECTS_SQL = _MESSAGES_SQL + "SELECT message_id, stream, reason FROM r WHERE reason IS NOT NULL"


def _session_sql(gap_seconds: int) -> str:
    return f"""
, s AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > {gap_seconds}000000
    THEN 1 ELSE 0 END AS opens
  FROM ticks WINDOW w AS (PARTITION BY company_id ORDER BY event_time, message_id)
), g AS (SELECT *, sum(opens) OVER (PARTITION BY company_id ORDER BY event_time, message_id ROWS UNBOUNDED PRECEDING) AS sess FROM s)
"""


STREAM_PRICE_VOLATILITY_SQL = _MESSAGES_SQL + _session_sql(3600) + """
SELECT message_id, company_id, event_time,
  CASE WHEN count(*) OVER w >= 2 THEN var_pop(price) OVER w ELSE 0 END AS value, 3600 AS ttl_seconds
FROM g WINDOW w AS (PARTITION BY company_id, sess ORDER BY event_time, message_id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

STREAM_VOLUME_SURGE_SQL = _MESSAGES_SQL + _session_sql(7200) + """
SELECT message_id, company_id, event_time,
  CASE WHEN avg(volume) OVER w IS NOT NULL AND avg(volume) OVER w <> 0 THEN volume / avg(volume) OVER w ELSE 1.0 END AS value,
  3600 AS ttl_seconds
FROM g WINDOW w AS (PARTITION BY company_id, sess ORDER BY event_time, message_id ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING)
"""


def _sql_terms(text: str, terms) -> str:
    return " + ".join(f"((length({text}) - length(replace({text}, '{t}', ''))) // {len(t)})" for t in terms)


def _sql_presence(text: str, terms) -> str:
    return " + ".join(f"(CASE WHEN contains({text}, '{t}') THEN 1 ELSE 0 END)" for t in terms)


_NEWS_TEXT = "lower(CASE WHEN obj->>'content' IS NOT NULL AND trim(obj->>'content') <> '' THEN obj->>'content' ELSE obj->>'headline' END)"

STREAM_NEWS_FEATURES_SQL = _MESSAGES_SQL + f"""
, n AS (
  SELECT message_id, ticker AS company_id, received_at AS event_time, {_NEWS_TEXT} AS x
  FROM r WHERE reason IS NULL AND stream = 'news_stream'
), c AS (
  SELECT *, {_sql_terms('x', msg.lx.STREAM_POSITIVE)} AS pos, {_sql_terms('x', msg.lx.STREAM_NEGATIVE)} AS neg,
    {_sql_presence('x', msg.lx.STREAM_SUPPLY_CHAIN)} AS rel FROM n
)
SELECT message_id, company_id, event_time, CASE WHEN pos + neg > 0 THEN pos / (pos + neg) ELSE 0.5 END AS sentiment,
  least(rel * 0.2, 1.0) AS relevance
FROM c
"""

STREAM_FINANCIAL_UPDATE_FEATURES_SQL = _MESSAGES_SQL + f"""
, f AS (
  SELECT message_id, ticker AS company_id, received_at AS event_time, obj->>'update_type' AS kind,
    CASE WHEN regexp_full_match(trim(obj->>'new_guidance'), '{_NUM}') THEN CAST(trim(obj->>'new_guidance') AS DOUBLE) END AS nw,
    CASE WHEN regexp_full_match(trim(obj->>'previous_guidance'), '{_NUM}') THEN CAST(trim(obj->>'previous_guidance') AS DOUBLE) END AS pv,
    CASE WHEN regexp_full_match(trim(obj->>'inventory_level'), '{_NUM}') THEN CAST(trim(obj->>'inventory_level') AS DOUBLE) END AS lv
  FROM r WHERE reason IS NULL AND stream = 'financial_updates_stream'
)
SELECT message_id, company_id, event_time, 'rt_guidance_change' AS feature_name,
  CASE WHEN pv = 0 THEN 0.0 ELSE (nw - pv) / pv END AS value, 86400 AS ttl_seconds
FROM f WHERE kind = 'earnings_guidance_change' AND nw IS NOT NULL AND pv IS NOT NULL
UNION ALL
SELECT message_id, company_id, event_time, 'rt_inventory_level', lv, 28800 FROM f WHERE kind = 'inventory_update' AND lv IS NOT NULL
"""

STREAM_SUPPLIER_EVENT_RISK_SQL = _MESSAGES_SQL + """
SELECT message_id, ticker AS company_id, obj->>'event_type' AS event_type, received_at AS event_time,
  CASE obj->>'event_type' """ + " ".join(f"WHEN '{n}' THEN {v}" for n, v in msg.lx.SUPPLIER_EVENT_RISK) + """ ELSE 0.5 END AS value,
  43200 AS ttl_seconds
FROM r WHERE reason IS NULL AND stream = 'supplier_events_stream'
"""

STREAM_THROUGHPUT_BY_MINUTE_SQL = _MESSAGES_SQL + """
SELECT stream, date_trunc('minute', received_at) AS minute, count(*) AS messages, count(*) FILTER (WHERE obj IS NULL) AS bad_payload,
  avg((epoch_us(received_at) - epoch_us(produced_at)) / 1e6) AS mean_delay_s
FROM p GROUP BY ALL
"""

STREAM_LATEST_DAILY_FEATURE_SQL = """
SELECT company_id, feature_name, CAST(feature_ts AS DATE) AS day,
  arg_max_null(feature_value, (written_at, feature_ts)) AS value, max(written_at) AS written_at
FROM feature_log WHERE starts_with(feature_name, 'rt_') GROUP BY ALL
"""

SUPPLIER_EVENT_EXPOSURE_SQL = _MESSAGES_SQL + """
, e AS (
  SELECT ticker, CAST(received_at AS DATE) AS first, nullif(trim(obj->>'supplier_id'), '') AS supplier,
    CASE obj->>'event_type' """ + " ".join(f"WHEN '{n}' THEN {v}" for n, v in msg.lx.SUPPLIER_EVENT_RISK) + """ ELSE 0.5 END AS risk
  FROM r WHERE reason IS NULL AND stream = 'supplier_events_stream'
)
SELECT ticker AS company_id, first + CAST(d.i AS INTEGER) AS day, count(*) AS events, max(risk) AS max_risk,
  coalesce(list_sort(list(DISTINCT supplier) FILTER (supplier IS NOT NULL)), []) AS suppliers
FROM e, range(7) d(i) GROUP BY ALL
"""

SUPPLIER_EVENT_ALERTS_SQL = _MESSAGES_SQL + """
, e AS (
  SELECT message_id, ticker, received_at, trim(obj->>'supplier_id') AS supplier_id,
    CASE obj->>'event_type' """ + " ".join(f"WHEN '{n}' THEN {v}" for n, v in msg.lx.SUPPLIER_EVENT_RISK) + """ ELSE 0.5 END AS risk
  FROM r WHERE reason IS NULL AND stream = 'supplier_events_stream'
)
SELECT message_id, l.company_id, supplier_id, received_at AS event_time, risk, coalesce(sum(estimated_spend), 0) AS spend,
  ticker = l.company_id AS named
FROM e JOIN supply_links l USING (supplier_id)
WHERE supplier_id <> '' AND CAST(received_at AS DATE) BETWEEN coalesce(start_date, DATE '0001-01-01') AND coalesce(end_date, DATE '9999-12-31')
GROUP BY ALL
"""
