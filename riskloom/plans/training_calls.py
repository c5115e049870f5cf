"""The labelled training set: what was known before each earnings call.

Statements, price bars, news and earlier labels are reduced to at most one row per company
and day and laid on one timeline per company together with the calls. A single ordered pass
then carries the latest of each forward, so no source is joined to another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.timecols import date_lit
from riskloom.plans.prices import PRICE_TECHNICAL_INDICATORS_SQL, current_bars, technical_indicators
from riskloom.plans.text_features import NEWS_ARTICLE_FEATURES_SQL, score_articles
from riskloom.session import materialize
from riskloom.sources.tables import read_table

NEWS_DAYS = 90


def guidance_missed() -> Column:
    """Whether a call's EPS fell short of the middle of its guidance by more than 5 %; null if any figure is."""
    middle = (F.col("guidance_eps_low") + F.col("guidance_eps_high")) / 2
    return middle - F.col("actual_eps") > 0.05 * F.abs(middle)


def known_before_calls(calls: DataFrame, statements: DataFrame, bars: DataFrame, articles: DataFrame) -> DataFrame:
    """Each of ``calls`` (call_id, company_id, call_date, guidance_miss) with its company's facts of earlier days.

    ``bars`` hold (company_id, trade_date, volatility_30d) and ``articles`` (company_id, published_at, sentiment).
    """
    equity = F.col("total_assets") - F.col("total_liabilities")
    ratio = F.when(equity > 0, F.col("total_liabilities") / equity).alias("debt_to_equity")
    day = lambda c: F.to_date(c).alias("day")
    call = F.struct("call_date", "call_id", "guidance_miss")
    filed = statements.select("company_id", day("filing_date"), F.struct("report_date", "filing_date", "ingested_at", ratio).alias("statement"))
    sources = [
        calls.select("company_id", day("call_date"), call.alias("call"), call.alias("label")),
        filed.groupBy("company_id", "day").agg(F.max("statement").alias("statement")),
        bars.select("company_id", day("trade_date"), F.struct("trade_date", "volatility_30d").alias("bar")),
        articles.groupBy("company_id", day("published_at")).agg(F.count("*").alias("news"), F.sum("sentiment").alias("mood")),
    ]
    timeline = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    order = Window.partitionBy("company_id").orderBy(F.unix_date("day"))
    before, lately = order.rangeBetween(Window.unboundedPreceding, -1), order.rangeBetween(-NEWS_DAYS, -1)
    carried = timeline.select(
        "company_id", "call",
        *[F.max(c).over(before).alias(c) for c in ("statement", "bar", "label")],
        *[F.sum(c).over(lately).alias(c) for c in ("news", "mood")],
    )
    return carried.where("call is not null").select(
        "call.call_id", "company_id", "call.call_date", "call.guidance_miss", "statement.debt_to_equity", "bar.volatility_30d",
        F.coalesce("news", F.lit(0)).alias("news_volume"), (F.col("mood") / F.col("news")).alias("news_sentiment"),
        F.col("label.guidance_miss").alias("previous_miss"),
    )


def training_set_as_of_call(spark: SparkSession, base_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """One row per labelled earnings call from day ``start`` to day ``end``, written as a table in the shared folder.

    Facts of the call's own day and later never enter its row.
    """
    calls = read_table(spark, base_dir, "earnings_calls").withColumn("guidance_miss", guidance_missed()).where("guidance_miss is not null")
    sources = {
        name: read_table(spark, base_dir, name) for name in ("statements", "daily_prices", "news_items")
    }
    dated = {"statements": "filing_date", "daily_prices": "trade_date", "news_items": "published_at"}
    if end is not None:
        calls = calls.where(F.col("call_date") < F.date_add(date_lit(end), 1))
        sources = {name: df.where(F.col(dated[name]) < date_lit(end)) for name, df in sources.items()}
    news = sources["news_items"].where("company_id is not null")
    if start is not None:
        news = news.where(F.col("published_at") >= F.date_sub(date_lit(start), NEWS_DAYS))
    bars = current_bars(sources["daily_prices"], ["company_id", "trade_date", "close_price", "volume", "ingested_at"])
    rows = known_before_calls(calls, sources["statements"], technical_indicators(bars), score_articles(news))
    if start is not None:
        rows = rows.where(F.col("call_date") >= date_lit(start))
    return materialize(spark, rows, "training-set")


TRAINING_SET_AS_OF_CALL_SQL = f"""
WITH c AS (
  SELECT *, CAST(call_date AS DATE) AS day, (guidance_eps_low + guidance_eps_high) / 2 AS middle FROM earnings_calls
), labelled AS (SELECT *, middle - actual_eps > 0.05 * abs(middle) AS miss FROM c WHERE middle - actual_eps IS NOT NULL),
bars AS ({PRICE_TECHNICAL_INDICATORS_SQL}), news AS ({NEWS_ARTICLE_FEATURES_SQL})
SELECT call_id, company_id, call_date, miss AS guidance_miss,
  (SELECT arg_max_null(CASE WHEN total_assets > total_liabilities THEN total_liabilities / (total_assets - total_liabilities) END,
     (report_date, filing_date, ingested_at)) FROM statements s WHERE s.company_id = l.company_id AND filing_date < day) AS debt_to_equity,
  (SELECT arg_max_null(volatility_30d, trade_date) FROM bars b WHERE b.company_id = l.company_id AND trade_date < day) AS volatility_30d,
  (SELECT count(*) FROM news n WHERE n.company_id = l.company_id AND CAST(published_at AS DATE) BETWEEN day - 90 AND day - 1) AS news_volume,
  (SELECT avg(sentiment) FROM news n WHERE n.company_id = l.company_id AND CAST(published_at AS DATE) BETWEEN day - 90 AND day - 1) AS news_sentiment,
  (SELECT arg_max(miss, (p.call_date, p.call_id)) FROM labelled p WHERE p.company_id = l.company_id AND p.day < l.day) AS previous_miss
FROM labelled l
"""
