"""Parsers for market-data vendor JSON documents.

Each parser takes a DataFrame with a ``payload`` string column (one JSON
document per row, e.g. as fetched into a landing table) and returns typed
rows. Numbers arrive as strings; a field that does not parse is null (or
the documented default), never an error, so one bad document cannot fail a
batch.

Document shapes (public vendor format):

* quote: ``{"Global Quote": {"01. symbol", "05. price", "06. volume",
  "07. latest trading day", "08. previous close", "09. change",
  "10. change percent"}}``
* overview: ``{"Symbol", "RevenueTTM", "MarketCapitalization",
  "SharesOutstanding", "GrossProfitTTM", "BookValue", "EPS"}``
* daily series: ``{"Meta Data": {"Symbol"}, "Time Series": {date: {"open",
  "high", "low", "close", "volume"}}}``, or with numbered names such as
  ``"2. Symbol"`` and ``"1. open"`` under ``"Time Series (Daily)"``
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.windows import ordered
from riskloom.sources.tables import read_table

_STR_MAP = T.MapType(T.StringType(), T.StringType())


def _num(text: Column) -> Column:
    return F.trim(text).try_cast("double")


def parse_quotes(docs: DataFrame) -> DataFrame:
    """Quote documents to rows; documents without a symbol or price are dropped.

    Prices are rounded to cents, the change percent loses its ``%`` sign,
    and a volume that does not parse is 0.
    """
    q = F.from_json("payload", T.StructType([T.StructField("Global Quote", _STR_MAP)]))["Global Quote"]
    rows = docs.select(q.alias("q"))
    sym, price = rows["q"]["01. symbol"], rows["q"]["05. price"]
    ok = rows.where(F.coalesce(F.trim(sym), F.lit("")) != "").where(F.coalesce(F.trim(price), F.lit("")) != "")
    g = F.col("q")
    return ok.select(
        F.trim(g["01. symbol"]).alias("company_id"),
        F.round(_num(g["05. price"]), 2).alias("price"),
        F.round(_num(g["09. change"]), 2).alias("change"),
        F.round(_num(F.regexp_replace(g["10. change percent"], "%$", "")), 2).alias("change_percent"),
        F.round(_num(g["08. previous close"]), 2).alias("previous_close"),
        F.coalesce(F.trim(g["06. volume"]).try_cast("long"), F.lit(0).cast("long")).alias("volume"),
        F.try_to_date(g["07. latest trading day"]).alias("trade_date"),
    ).where(F.col("price").isNotNull())


def parse_overviews(docs: DataFrame, report_date: str | Column) -> DataFrame:
    """Company overview documents to statement rows with derived amounts.

    cost of revenue = revenue - gross profit (both positive); total assets =
    book value x shares; net income = EPS x shares (shares positive). Each
    derived amount is null when its inputs do not parse.
    """
    rows = docs.select(F.from_json("payload", _STR_MAP).alias("o"), F.lit(report_date).cast("date").alias("report_date"))
    g = F.col("o")
    revenue, gross, shares = _num(g["RevenueTTM"]), _num(g["GrossProfitTTM"]), _num(g["SharesOutstanding"])
    return rows.where(g["Symbol"].isNotNull()).select(
        F.trim(g["Symbol"]).alias("company_id"),
        "report_date",
        revenue.alias("revenue"),
        _num(g["MarketCapitalization"]).alias("market_cap"),
        shares.alias("shares_outstanding"),
        gross.alias("gross_profit"),
        F.when((revenue > 0) & (gross > 0), revenue - gross).alias("cost_of_revenue"),
        F.when(shares > 0, _num(g["BookValue"]) * shares).alias("total_assets"),
        F.when(shares > 0, _num(g["EPS"]) * shares).alias("net_income"),
    )


def parse_daily_series(docs: DataFrame, days: int | None = None) -> DataFrame:
    """Daily-series documents to one price row per symbol and date.

    With ``days``, only the latest ``days`` dates of each symbol are kept
    (by date, not by the document's key order).
    """
    schema = T.StructType(
        [
            T.StructField("Meta Data", _STR_MAP),
            T.StructField("Time Series", T.MapType(T.StringType(), _STR_MAP)),
            T.StructField("Time Series (Daily)", T.MapType(T.StringType(), _STR_MAP)),
        ]
    )
    either = lambda fields, name, numbered: F.coalesce(fields[name], fields[numbered])
    doc = F.from_json("payload", schema).alias("d")
    rows = docs.select(doc).select(
        F.trim(either(F.col("d")["Meta Data"], "Symbol", "2. Symbol")).alias("company_id"),
        F.explode(either(F.col("d"), "Time Series", "Time Series (Daily)")).alias("day", "bar"),
    )
    bars = rows.select(
        "company_id",
        F.try_to_date(F.col("day")).alias("trade_date"),
        _num(either(F.col("bar"), "open", "1. open")).alias("open_price"),
        _num(either(F.col("bar"), "high", "2. high")).alias("high_price"),
        _num(either(F.col("bar"), "low", "3. low")).alias("low_price"),
        _num(either(F.col("bar"), "close", "4. close")).alias("close_price"),
        F.coalesce(F.trim(either(F.col("bar"), "volume", "5. volume")).try_cast("long"), F.lit(0).cast("long")).alias("volume"),
    ).where(F.col("company_id").isNotNull() & F.col("trade_date").isNotNull())
    if days is None:
        return bars
    rank = F.row_number().over(ordered(["company_id"], [F.col("trade_date").desc()]))
    return bars.withColumn("_rk", rank).where(F.col("_rk") <= days).drop("_rk")


def vendor_payload_parsing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of all vendor documents; ``kind`` tells quotes, daily bars and overviews apart.

    An overview is dated by the day it was fetched. Documents that are truncated or hold
    a notice instead of data give no rows.
    """
    docs = read_table(spark, base_dir, "vendor_payloads", ["kind", "document", "fetched_at"])
    docs = docs.withColumnRenamed("document", "payload")
    of = lambda kind: docs.where(F.col("kind") == kind)
    rows = {
        "quote": parse_quotes(of("quote")),
        "daily_series": parse_daily_series(of("daily_series")),
        "overview": parse_overviews(of("overview"), F.col("fetched_at")),
    }
    typed = [df.withColumn("kind", F.lit(kind)) for kind, df in rows.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), typed)
