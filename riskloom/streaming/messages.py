"""Parsing, routing and validation of real-time messages.

Every function here is a stateless projection, so it works on a batch
DataFrame and on a streaming one alike. Message payloads are JSON objects
whose values are strings; a payload that is not a JSON object (truncated,
an array, a scalar) parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions import lexicons as lx
from riskloom.functions.text import presence_score, ratio_sentiment

MARKET = "market_data_stream"
NEWS = "news_stream"
FINANCIAL = "financial_updates_stream"
SUPPLIER = "supplier_events_stream"
KNOWN_STREAMS = (MARKET, NEWS, FINANCIAL, SUPPLIER)

# Required payload fields per stream.
REQUIRED_FIELDS = {
    MARKET: ("price", "volume"),
    NEWS: ("headline",),
    FINANCIAL: ("update_type",),
    SUPPLIER: ("event_type",),
}

# Time-to-live of each real-time feature family, in seconds.
TTL_SECONDS = {
    "rt_price_volatility": 3600,
    "rt_volume_surge": 3600,
    "rt_news_sentiment": 14400,
    "rt_supply_chain_relevance": 14400,
    "rt_guidance_change": 86400,
    "rt_inventory_level": 28800,
    "rt_supplier_event_risk": 43200,
}

_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def plain_number(text: Column) -> Column:
    """A trimmed string parsed as a plain decimal number, else null.

    Thousands separators, units, 'N/A' and empty strings do not parse.
    """
    t = F.trim(text)
    return F.when(t.rlike(_PLAIN_DECIMAL), t.cast("double"))


def payload_fields() -> Column:
    """The payload's fields as a map; null unless it is one whole JSON object.

    Spark's JSON reader ignores text after a closing brace. As the only element of an
    array, an object with anything after it does not parse.
    """
    wrapped = F.concat(F.lit("["), "payload", F.lit("]"))
    objects = F.from_json(wrapped, T.ArrayType(T.MapType(T.StringType(), T.StringType())))
    return F.when(F.size(objects) == 1, objects[0])


def field(name: str) -> Column:
    """A payload field by name (null when absent)."""
    return F.col("fields").getItem(name)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed payload map ``fields``, the normalised ``ticker`` and
    the first rejection ``reason`` (null for a valid message)."""
    parsed = messages.withColumn("fields", payload_fields())
    ticker = F.upper(F.trim(field("company_id")))
    parsed = parsed.withColumn("ticker", F.when(ticker != "", ticker))
    s = F.col("stream")
    missing = F.lit(False)
    for stream, names in REQUIRED_FIELDS.items():
        lacks = None
        for n in names:
            c = field(n).isNull()
            lacks = c if lacks is None else (lacks | c)
        missing = F.when(s == stream, lacks).otherwise(missing)
    reason = (
        F.when(~s.isin(*KNOWN_STREAMS), "unknown_stream")
        .when(F.col("fields").isNull(), "bad_json")
        .when(F.col("ticker").isNull(), "missing_company_id")
        .when(missing, "missing_field")
    )
    return parsed.withColumn("reason", reason)


def rejects(parsed: DataFrame) -> DataFrame:
    """Rejected messages with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select("message_id", "stream", "reason")


def accepted(parsed: DataFrame, stream: str) -> DataFrame:
    """Valid messages of one stream."""
    return parsed.where((F.col("stream") == stream) & F.col("reason").isNull())


def market_ticks(parsed: DataFrame) -> DataFrame:
    """Accepted market messages whose price and volume parse as plain numbers."""
    ticks = accepted(parsed, MARKET).select(
        "message_id",
        F.col("ticker").alias("company_id"),
        F.col("received_at").alias("event_time"),
        plain_number(field("price")).alias("price"),
        plain_number(field("volume")).alias("volume"),
    )
    return ticks.where(F.col("price").isNotNull() & F.col("volume").isNotNull())


def news_features(parsed: DataFrame) -> DataFrame:
    """Sentiment and supply-chain relevance of accepted news messages."""
    content = field("content")
    text = F.when(content.isNotNull() & (F.trim(content) != ""), content).otherwise(field("headline"))
    return accepted(parsed, NEWS).select(
        "message_id",
        F.col("ticker").alias("company_id"),
        F.col("received_at").alias("event_time"),
        ratio_sentiment(text, lx.STREAM_POSITIVE, lx.STREAM_NEGATIVE).alias("sentiment"),
        presence_score(text, lx.STREAM_SUPPLY_CHAIN).alias("relevance"),
    )


def financial_update_features(parsed: DataFrame) -> DataFrame:
    """Guidance-change and inventory-level feature rows from financial updates."""
    kind = field("update_type")
    new, prev, level = plain_number(field("new_guidance")), plain_number(field("previous_guidance")), plain_number(field("inventory_level"))
    change = F.when(prev == 0, F.lit(0.0)).otherwise((new - prev) / prev)
    rows = accepted(parsed, FINANCIAL).select(
        "message_id",
        F.col("ticker").alias("company_id"),
        F.col("received_at").alias("event_time"),
        F.when(kind == "earnings_guidance_change", "rt_guidance_change")
        .when(kind == "inventory_update", "rt_inventory_level")
        .alias("feature_name"),
        F.when(kind == "earnings_guidance_change", F.when(new.isNotNull() & prev.isNotNull(), change))
        .when(kind == "inventory_update", level)
        .alias("value"),
    )
    ttl = F.when(F.col("feature_name") == "rt_guidance_change", TTL_SECONDS["rt_guidance_change"]).otherwise(
        TTL_SECONDS["rt_inventory_level"]
    )
    return rows.where(F.col("feature_name").isNotNull() & F.col("value").isNotNull()).withColumn(
        "ttl_seconds", ttl.cast("bigint")
    )


def supplier_event_features(parsed: DataFrame) -> DataFrame:
    """Fixed risk score per supplier event type, with the supplier if it is named."""
    supplier = F.trim(field("supplier_id"))
    event = field("event_type")
    risk = F.lit(lx.SUPPLIER_EVENT_DEFAULT)
    for name, score in reversed(lx.SUPPLIER_EVENT_RISK):
        risk = F.when(event == name, F.lit(score)).otherwise(risk)
    return accepted(parsed, SUPPLIER).select(
        "message_id",
        F.col("ticker").alias("company_id"),
        event.alias("event_type"),
        F.col("received_at").alias("event_time"),
        risk.alias("value"),
        F.lit(TTL_SECONDS["rt_supplier_event_risk"]).cast("bigint").alias("ttl_seconds"),
        F.when(supplier != "", supplier).alias("supplier_id"),
    )


def arrivals(parsed: DataFrame) -> DataFrame:
    """What the health counters need of each message: arrival minute, delay, and whether its payload is bad."""
    return parsed.select(
        "message_id",
        "stream",
        F.date_trunc("minute", "received_at").cast("timestamp_ntz").alias("minute"),
        F.col("fields").isNull().alias("bad"),
        (F.timestamp_diff("MICROSECOND", F.col("produced_at"), F.col("received_at")) / 1e6).alias("delay_s"),
    )


def throughput_by_minute(arrived: DataFrame) -> DataFrame:
    """Per-stream, per-minute health counters over de-duplicated ``arrivals``."""
    return arrived.groupBy("stream", "minute").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("bad").alias("bad_payload"),
        F.avg("delay_s").alias("mean_delay_s"),
    )
