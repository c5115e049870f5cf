"""Keeping the stored price table up to date from the bar log and the vendor's documents.

Per company and day the bar that was ingested last stays. Between bars ingested at the
same time, one of the log comes before one of a document, then the later document wins.
So the order in which bars arrive, and repeating a run, change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.plans.feature_store import feature_table, store_features
from riskloom.plans.prices import BAR_COLUMNS, current_bars, indicator_snapshot, snapshot_feature_rows
from riskloom.session import job_dir, materialize
from riskloom.sources.stored_tables import StoredTable
from riskloom.sources.tables import read_table
from riskloom.streaming.messages import payload_fields, plain_number

PRICES = ("open_price", "high_price", "low_price", "close_price")
BAR_SCHEMA = (
    "company_id string, trade_date date, open_price double, high_price double, low_price double, close_price double, "
    "volume long, ingested_at timestamp_ntz, from_log boolean, payload_id long"
)
BAR_KEY = ["company_id", "trade_date"]
BAR_ORDER = ["ingested_at", "from_log", "payload_id"]


def price_table(spark: SparkSession, store: str) -> StoredTable:
    """Current daily bars, one row per company and day, in monthly parts."""
    return StoredTable(spark, f"{store}/daily_prices", BAR_SCHEMA, BAR_KEY, "date_format(trade_date, 'yyyy-MM')", BAR_ORDER)


def log_bars(log: DataFrame) -> DataFrame:
    """The current bars of the log in the columns of the price table."""
    return current_bars(log).withColumns({"from_log": F.lit(True), "payload_id": F.lit(None).cast("long")})


def store_price_bars(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Merge the bar log into the stored prices and return them."""
    prices = price_table(spark, store or job_dir(spark, "store"))
    prices.upsert(prices.newer(log_bars(read_table(spark, base_dir, "daily_prices"))))
    return prices.read().select(*BAR_COLUMNS)


def series_entries(documents: DataFrame) -> DataFrame:
    """One row per day in the vendor's daily series, with the ``reason`` why it can't be used, if any.

    A document without a series gives one row, whose ``entry`` is empty.
    """
    strings = "map<string, string>"
    docs = documents.withColumnRenamed("document", "payload").withColumn("fields", payload_fields())
    days = F.from_json(F.col("fields")["Time Series"], strings)
    rows = docs.select("payload_id", "company_id", "fetched_at", F.col("fields").isNull().alias("broken"), F.explode_outer(days).alias("entry", "text"))
    bar = F.from_json("text", strings)
    rows = rows.withColumn("bar", bar).select(
        "payload_id", "company_id", F.col("fetched_at").alias("ingested_at"), "broken", "entry",
        F.when(F.col("entry").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("entry", "yyyy-MM-dd")).alias("trade_date"),
        *[plain_number(F.col("bar")[name.removesuffix("_price")]).alias(name) for name in PRICES],
        F.when(F.trim(F.col("bar")["volume"]).rlike("^[+-]?[0-9]+$"), F.trim(F.col("bar")["volume"]).try_cast("long")).alias("volume"),
    )
    reason = (
        F.when(F.col("broken"), "bad_json")
        .when(F.col("entry").isNull(), "no_series")
        .when(F.col("trade_date").isNull(), "bad_date")
        .when(F.greatest(*[F.col(name).isNull() for name in PRICES]), "bad_price")
    )
    return rows.select("*", reason.alias("reason")).drop("broken").fillna("", ["entry"])


def vendor_price_refresh(
    spark: SparkSession, base_dir: str, as_of: str = "2024-06-28", store: str | None = None
) -> DataFrame:
    """Merge the vendor's daily series into the stored prices; ``from_vendor`` marks bars that came from a document.

    The first run takes over the price log. Entries and documents that can't be used go to
    a quarantine table with a reason. Companies with new bars get new price features, which
    are stored before the bars: a run that stops in between is simply repeated.
    """
    store = store or job_dir(spark, "store")
    prices = price_table(spark, store)
    if not prices.version():
        prices.upsert(log_bars(read_table(spark, base_dir, "daily_prices")))
    documents = read_table(spark, base_dir, "vendor_payloads").where("kind = 'daily_series'")
    entries = materialize(spark, series_entries(documents), "series-entries")
    quarantine = StoredTable(
        spark, f"{store}/price_quarantine",
        "payload_id long, entry string, ingested_at timestamp_ntz, company_id string, reason string",
        ["payload_id", "entry", "ingested_at"], "date_format(ingested_at, 'yyyy-MM')",
    )
    quarantine.merge(entries.where("reason is not null").dropDuplicates(quarantine.keys))
    stored = prices.read()
    usable = entries.where("reason is null").withColumn("from_log", F.lit(False)).select(*stored.columns)
    fresh = materialize(spark, prices.newer(usable), "new-bars")
    if not fresh.isEmpty():
        merged = stored.join(fresh, BAR_KEY, "left_anti").unionByName(fresh).join(fresh.select("company_id").distinct(), "company_id", "left_semi")
        features = snapshot_feature_rows(indicator_snapshot(merged, as_of), as_of)
        store_features(feature_table(spark, store), features, F.lit(as_of).cast("timestamp_ntz"))
        prices.upsert(fresh)
    return prices.read().select(*BAR_KEY, *PRICES, "volume", (~F.col("from_log")).alias("from_vendor"))


VENDOR_PRICE_REFRESH_SQL = r"""
WITH docs AS (
  SELECT payload_id, company_id, fetched_at, CASE WHEN json_valid(document) THEN CAST(document AS JSON)->'Time Series' END AS series
  FROM vendor_payloads WHERE kind = 'daily_series'
), days AS (SELECT *, unnest(json_keys(series)) AS day FROM docs WHERE json_type(series) = 'OBJECT'),
bars AS (
  SELECT *, trim(bar->>'open') AS o, trim(bar->>'high') AS h, trim(bar->>'low') AS l, trim(bar->>'close') AS c, trim(bar->>'volume') AS v
  FROM (SELECT *, json_extract(series, '$."' || day || '"') AS bar FROM days)
), merged AS (
  SELECT company_id, CAST(day AS DATE) AS trade_date, CAST(o AS DOUBLE) AS open_price, CAST(h AS DOUBLE) AS high_price, CAST(l AS DOUBLE) AS low_price,
    CAST(c AS DOUBLE) AS close_price, CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS BIGINT) END AS volume,
    fetched_at AS ingested_at, true AS from_vendor, payload_id
  FROM bars WHERE TRY_CAST(day AS DATE) IS NOT NULL AND regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND list_bool_and([coalesce(regexp_full_match(x, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false) FOR x IN [o, h, l, c]])
  UNION ALL
  SELECT company_id, trade_date, open_price, high_price, low_price, close_price, volume, ingested_at, false, NULL FROM daily_prices
)
SELECT company_id, trade_date, open_price, high_price, low_price, close_price, volume, from_vendor FROM merged
QUALIFY row_number() OVER (PARTITION BY company_id, trade_date ORDER BY ingested_at DESC, from_vendor, payload_id DESC) = 1
"""
