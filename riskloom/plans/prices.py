"""Daily price jobs: current bars, technical indicators and market features.

Bars arrive late, repeated and corrected, so every job starts from the
current bar per (company, day): the one with the latest ``ingested_at``.
Indicator windows are partitioned by company and count bars, not days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.ratios import correlation
from riskloom.operators.ranking import average_rank
from riskloom.operators.versions import compact_log
from riskloom.operators.windows import ordered, trailing
from riskloom.sources.tables import read_table

BAR_COLUMNS = [
    "company_id",
    "trade_date",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "ingested_at",
]

CO = ["company_id"]
BY_DATE = ["trade_date"]


def current_bars(prices: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One bar per (company_id, trade_date), the latest ingest winning.

    Bars are clustered by company (a company has one bar per trading day,
    plus a few copies), so the per-company windows that follow reuse the
    same partitioning.
    """
    cols = columns or BAR_COLUMNS
    return compact_log(prices.select(*cols), ["company_id", "trade_date"], ["ingested_at"], cluster_by=["company_id"])


def merge_price_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming bars into the stored table on (company_id, trade_date).

    Latest ingest wins; late bars win when they are the latest ingested.
    """
    cols = BAR_COLUMNS
    return current_bars(stored.select(*cols).unionByName(incoming.select(*cols)))


def price_bar_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price table after upserting the whole bar log."""
    return current_bars(read_table(spark, base_dir, "daily_prices"))


def _returns_zero_filled(bars: DataFrame) -> DataFrame:
    """daily_return = change over the previous bar's close when it is > 0, else 0."""
    prev = F.lag("close_price").over(ordered(CO, BY_DATE))
    ret = F.when(prev > 0, (F.col("close_price") - prev) / prev).otherwise(F.lit(0.0))
    return bars.withColumn("daily_return", ret)


def technical_indicators(bars: DataFrame) -> DataFrame:
    """Return, 30-bar volatility, 10-bar momentum, 20-bar averages, trend."""
    with_ret = _returns_zero_filled(bars)
    ma20 = F.avg("close_price").over(trailing(CO, BY_DATE, 20))
    with_ma = with_ret.select(
        "company_id",
        "trade_date",
        "close_price",
        "daily_return",
        F.stddev_samp("daily_return").over(trailing(CO, BY_DATE, 30)).alias("volatility_30d"),
        F.avg("daily_return").over(trailing(CO, BY_DATE, 10)).alias("momentum_10d"),
        ma20.alias("ma_20d"),
        F.avg("volume").over(trailing(CO, BY_DATE, 20)).alias("avg_volume_20d"),
    )
    ma_before = F.lag("ma_20d", 5).over(ordered(CO, BY_DATE))
    trend = F.when(ma_before > 0, (F.col("ma_20d") - ma_before) / ma_before).otherwise(F.lit(0.0))
    return with_ma.select(
        "company_id",
        "trade_date",
        "close_price",
        "daily_return",
        "volatility_30d",
        "momentum_10d",
        "ma_20d",
        trend.alias("trend_strength"),
        "avg_volume_20d",
    )


def price_technical_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company and trading day: the indicator set of the training table."""
    prices = read_table(spark, base_dir, "daily_prices")
    bars = current_bars(prices, ["company_id", "trade_date", "close_price", "volume", "ingested_at"])
    return technical_indicators(bars)


PRICE_TECHNICAL_INDICATORS_SQL = """
WITH bars AS (
  SELECT company_id, trade_date, arg_max_null(close_price, ingested_at) AS close_price,
         arg_max_null(volume, ingested_at) AS volume
  FROM daily_prices GROUP BY company_id, trade_date
), r AS (
  SELECT *, CASE WHEN lag(close_price) OVER w > 0
                 THEN (close_price - lag(close_price) OVER w) / lag(close_price) OVER w ELSE 0 END AS daily_return
  FROM bars WINDOW w AS (PARTITION BY company_id ORDER BY trade_date)
), m AS (
  SELECT company_id, trade_date, close_price, daily_return,
    stddev_samp(daily_return) OVER (PARTITION BY company_id ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS volatility_30d,
    avg(daily_return) OVER (PARTITION BY company_id ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS momentum_10d,
    avg(close_price) OVER (PARTITION BY company_id ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma_20d,
    avg(volume) OVER (PARTITION BY company_id ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS avg_volume_20d
  FROM r
)
SELECT company_id, trade_date, close_price, daily_return, volatility_30d, momentum_10d, ma_20d,
  CASE WHEN lag(ma_20d, 5) OVER w > 0 THEN (ma_20d - lag(ma_20d, 5) OVER w) / lag(ma_20d, 5) OVER w ELSE 0 END AS trend_strength,
  avg_volume_20d
FROM m WINDOW w AS (PARTITION BY company_id ORDER BY trade_date)
"""

PRICE_BAR_UPSERT_SQL = """
SELECT company_id, trade_date, arg_max_null(open_price, ingested_at) AS open_price,
  arg_max_null(high_price, ingested_at) AS high_price, arg_max_null(low_price, ingested_at) AS low_price,
  arg_max_null(close_price, ingested_at) AS close_price, arg_max_null(volume, ingested_at) AS volume,
  max(ingested_at) AS ingested_at
FROM daily_prices GROUP BY company_id, trade_date
"""


def indicator_snapshot(bars: DataFrame, as_of: str = "2024-06-28") -> DataFrame:
    """One row per company: ts_volatility_30d, ts_price_change_10d, ts_avg_volume_30d.

    Only bars on or before ``as_of``. Volatility is the population standard
    deviation of bar-to-bar returns inside the last 30 bars (earlier close > 0);
    each value is 0 when the company has too few bars.
    """
    upto = bars.where(F.col("trade_date") <= F.lit(as_of).cast("date"))
    newest_first = ordered(CO, [F.col("trade_date").desc()])
    rn = F.row_number().over(newest_first)
    older_close = F.lead("close_price").over(newest_first)
    ranked = upto.select(
        "company_id",
        "close_price",
        "volume",
        rn.alias("rn"),
        older_close.alias("older_close"),
    )
    ret = F.when(
        (F.col("rn") <= 29) & (F.col("older_close") > 0),
        (F.col("close_price") - F.col("older_close")) / F.col("older_close"),
    )
    per_company = ranked.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_pop(ret).alias("vol"),
        F.max(F.when(F.col("rn") == 1, F.col("close_price"))).alias("last_close"),
        F.max(F.when(F.col("rn") == 11, F.col("close_price"))).alias("close_10"),
        F.sum(F.when(F.col("rn") <= 30, F.coalesce(F.col("volume"), F.lit(0)))).alias("vol_sum_30"),
    )
    n = F.col("n")
    change = F.when(
        (n >= 11) & (F.col("close_10") != 0),
        (F.col("last_close") - F.col("close_10")) / F.col("close_10"),
    ).otherwise(F.lit(0.0))
    return per_company.select(
        "company_id",
        F.when(n >= 30, F.coalesce(F.col("vol"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("ts_volatility_30d"),
        change.alias("ts_price_change_10d"),
        F.when(n >= 30, F.col("vol_sum_30") / 30.0 / 1_000_000.0).otherwise(F.lit(0.0)).alias("ts_avg_volume_30d"),
    )


def snapshot_feature_rows(snapshot: DataFrame, as_of: str = "2024-06-28") -> DataFrame:
    """The snapshot as long ts_ feature rows stamped ``as_of``."""
    names = ["ts_volatility_30d", "ts_price_change_10d", "ts_avg_volume_30d"]
    long = snapshot.unpivot(["company_id"], names, "feature_name", "feature_value")
    return long.select(
        "company_id",
        "feature_name",
        "feature_value",
        F.lit("numerical").alias("feature_type"),
        F.lit("market_data").alias("source"),
        F.lit(as_of).cast("timestamp_ntz").alias("feature_ts"),
    )


def price_indicator_snapshot(spark: SparkSession, base_dir: str, as_of: str = "2024-06-28") -> DataFrame:
    """Market ingest job: latest volatility, 10-bar change and volume per company."""
    prices = read_table(spark, base_dir, "daily_prices")
    bars = current_bars(prices, ["company_id", "trade_date", "close_price", "volume", "ingested_at"])
    return indicator_snapshot(bars, as_of)


PRICE_INDICATOR_SNAPSHOT_SQL = """
WITH bars AS (
  SELECT company_id, trade_date, arg_max_null(close_price, ingested_at) AS close_price, arg_max_null(volume, ingested_at) AS volume
  FROM daily_prices WHERE trade_date <= DATE '2024-06-28' GROUP BY company_id, trade_date
), r AS (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY trade_date DESC) AS rn,
         lead(close_price) OVER (PARTITION BY company_id ORDER BY trade_date DESC) AS older
  FROM bars
), g AS (
  SELECT company_id, count(*) AS n,
    stddev_pop(CASE WHEN rn <= 29 AND older > 0 THEN (close_price - older) / older END) AS vol,
    max(CASE WHEN rn = 1 THEN close_price END) AS last_close,
    max(CASE WHEN rn = 11 THEN close_price END) AS c10,
    sum(CASE WHEN rn <= 30 THEN coalesce(volume, 0) END) AS vs
  FROM r GROUP BY company_id
)
SELECT company_id,
  CASE WHEN n >= 30 THEN coalesce(vol, 0) ELSE 0 END AS ts_volatility_30d,
  CASE WHEN n >= 11 AND c10 <> 0 THEN (last_close - c10) / c10 ELSE 0 END AS ts_price_change_10d,
  CASE WHEN n >= 30 THEN vs / 30.0 / 1000000.0 ELSE 0 END AS ts_avg_volume_30d
FROM g
"""


def volatility_rank_zscore(spark: SparkSession, base_dir: str, as_of: str = "2024-06-28") -> DataFrame:
    """Cross-sectional percentile rank and z-score of 30-bar volatility.

    The rank is an exact average rank over all companies computed by range
    buckets (no one-partition window); mean and deviation are one aggregate.
    """
    prices = read_table(spark, base_dir, "daily_prices")
    bars = current_bars(prices, ["company_id", "trade_date", "close_price", "ingested_at"])
    upto = bars.where(F.col("trade_date") <= F.lit(as_of).cast("date"))
    ind = _returns_zero_filled(upto).withColumn(
        "volatility", F.stddev_samp("daily_return").over(trailing(CO, BY_DATE, 30))
    )
    latest = ind.withColumn("rn", F.row_number().over(ordered(CO, [F.col("trade_date").desc()])))
    vol = latest.where(F.col("rn") == 1).select("company_id", "volatility")
    ranks = average_rank(vol, "volatility")
    stats = vol.agg(
        F.count("volatility").alias("m"),
        F.avg("volatility").alias("mu"),
        F.stddev_samp("volatility").alias("sd"),
    ).first()
    m, mu, sd = stats["m"], stats["mu"], stats["sd"]
    out = vol.join(ranks.select("volatility", "avg_rank"), "volatility", "left")
    pct = (F.col("avg_rank") / F.lit(m)) if m else F.lit(None).cast("double")
    z = (
        (F.col("volatility") - F.lit(mu)) / F.lit(sd)
        if sd not in (None, 0.0)
        else F.lit(None).cast("double")
    )
    return out.select(
        "company_id",
        "volatility",
        F.when(F.col("volatility").isNotNull(), pct).alias("pct_rank"),
        F.when(F.col("volatility").isNotNull(), z).alias("z_score"),
    )


VOLATILITY_RANK_ZSCORE_SQL = """
WITH bars AS (
  SELECT company_id, trade_date, arg_max_null(close_price, ingested_at) AS close_price
  FROM daily_prices WHERE trade_date <= DATE '2024-06-28' GROUP BY company_id, trade_date
), r AS (
  SELECT *, CASE WHEN lag(close_price) OVER w > 0 THEN (close_price - lag(close_price) OVER w) / lag(close_price) OVER w ELSE 0 END AS ret
  FROM bars WINDOW w AS (PARTITION BY company_id ORDER BY trade_date)
), v AS (
  SELECT company_id, trade_date,
    stddev_samp(ret) OVER (PARTITION BY company_id ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS volatility,
    row_number() OVER (PARTITION BY company_id ORDER BY trade_date DESC) AS rn
  FROM r
), l AS (SELECT company_id, volatility FROM v WHERE rn = 1),
s AS (SELECT count(volatility) AS m, avg(volatility) AS mu, stddev_samp(volatility) AS sd FROM l)
SELECT company_id, volatility,
  CASE WHEN volatility IS NOT NULL THEN (rank() OVER (ORDER BY volatility) + count(*) OVER (PARTITION BY volatility) - 1 + rank() OVER (ORDER BY volatility)) / 2.0 / m END AS pct_rank,
  CASE WHEN volatility IS NOT NULL AND sd > 0 THEN (volatility - mu) / sd END AS z_score
FROM l, s
"""


def _returns_where_defined(bars: DataFrame) -> DataFrame:
    """ret = change over the previous bar's close, only where that close is > 0."""
    prev = F.lag("close_price").over(ordered(CO, BY_DATE))
    return bars.withColumn("ret", F.when(prev > 0, (F.col("close_price") - prev) / prev))


def market_beta(bars: DataFrame, min_days: int = 20) -> DataFrame:
    """Beta and correlation of each company's returns against an equal-weight index.

    The index is one row per trading date (mean of all companies' returns),
    so its size follows the calendar, not the number of companies. Both are null
    unless the company's returns and the index vary.
    """
    rets = _returns_where_defined(bars.select("company_id", "trade_date", "close_price"))
    defined = rets.where(F.col("ret").isNotNull())
    index = defined.groupBy("trade_date").agg(F.avg("ret").alias("idx"))
    joined = defined.join(index, "trade_date")
    stats = joined.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.covar_pop("ret", "idx").alias("cov"),
        F.var_pop("idx").alias("var_idx"),
        F.var_pop("ret").alias("var_ret"),
        correlation(F.col("ret"), F.col("idx")).alias("corr"),
    )
    companies = bars.select("company_id").distinct()
    ok = (F.col("n_days") >= min_days) & (F.col("var_idx") > 0) & (F.col("var_ret") > 0)
    return companies.join(stats, "company_id", "left").select(
        "company_id",
        F.coalesce(F.col("n_days"), F.lit(0)).cast("bigint").alias("n_days"),
        F.when(ok, F.col("cov") / F.col("var_idx")).alias("beta"),
        F.when(ok, F.col("corr")).alias("correlation"),
    )


def market_beta_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company: beta and correlation of daily returns to the market index."""
    prices = read_table(spark, base_dir, "daily_prices")
    bars = current_bars(prices, ["company_id", "trade_date", "close_price", "ingested_at"])
    return market_beta(bars)


MARKET_BETA_CORRELATION_SQL = """
WITH bars AS (
  SELECT company_id, trade_date, arg_max_null(close_price, ingested_at) AS close_price
  FROM daily_prices GROUP BY company_id, trade_date
), r AS (
  SELECT company_id, trade_date,
    CASE WHEN lag(close_price) OVER w > 0 THEN (close_price - lag(close_price) OVER w) / lag(close_price) OVER w END AS ret
  FROM bars WINDOW w AS (PARTITION BY company_id ORDER BY trade_date)
), d AS (SELECT * FROM r WHERE ret IS NOT NULL),
i AS (SELECT trade_date, avg(ret) AS idx FROM d GROUP BY trade_date),
s AS (
  SELECT company_id, count(*) AS n, covar_pop(ret, idx) AS cov, var_pop(idx) AS vi, var_pop(ret) AS vr, corr(ret, idx) AS c
  FROM d JOIN i USING (trade_date) GROUP BY company_id
)
SELECT c.company_id, coalesce(s.n, 0) AS n_days,
  CASE WHEN s.n >= 20 AND s.vi > 0 AND s.vr > 0 THEN s.cov / s.vi END AS beta,
  CASE WHEN s.n >= 20 AND s.vi > 0 AND s.vr > 0 THEN s.c END AS correlation
FROM (SELECT DISTINCT company_id FROM daily_prices) c LEFT JOIN s USING (company_id)
"""


def return_autocorrelation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lag-1 autocorrelation of returns and short/long volatility ratio."""
    prices = read_table(spark, base_dir, "daily_prices")
    bars = current_bars(prices, ["company_id", "trade_date", "close_price", "ingested_at"])
    rets = _returns_where_defined(bars)
    w = ordered(CO, BY_DATE)
    paired = rets.withColumn("prev_ret", F.lag("ret").over(w))
    defined = paired.where(F.col("ret").isNotNull())
    ranked = defined.withColumn("rk", F.row_number().over(ordered(CO, [F.col("trade_date").desc()])))
    both = F.col("ret").isNotNull() & F.col("prev_ret").isNotNull()
    stats = ranked.groupBy("company_id").agg(
        F.count_if(both).alias("pairs"),
        correlation(F.col("ret"), F.col("prev_ret")).alias("ac"),
        F.count(F.lit(1)).alias("n_ret"),
        F.stddev_samp(F.when(F.col("rk") <= 10, F.col("ret"))).alias("sd10"),
        F.stddev_samp(F.when(F.col("rk") <= 30, F.col("ret"))).alias("sd30"),
    )
    companies = bars.select("company_id").distinct()
    return companies.join(stats, "company_id", "left").select(
        "company_id",
        F.when(F.col("pairs") >= 3, F.col("ac")).alias("autocorr_1"),
        F.when((F.col("n_ret") >= 30) & (F.col("sd30") != 0), F.col("sd10") / F.col("sd30")).alias("vol_ratio"),
    )


RETURN_AUTOCORRELATION_SQL = """
WITH bars AS (
  SELECT company_id, trade_date, arg_max_null(close_price, ingested_at) AS close_price
  FROM daily_prices GROUP BY company_id, trade_date
), r AS (
  SELECT company_id, trade_date,
    CASE WHEN lag(close_price) OVER w > 0 THEN (close_price - lag(close_price) OVER w) / lag(close_price) OVER w END AS ret
  FROM bars WINDOW w AS (PARTITION BY company_id ORDER BY trade_date)
), p AS (
  SELECT *, lag(ret) OVER (PARTITION BY company_id ORDER BY trade_date) AS prev_ret FROM r
), d AS (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY trade_date DESC) AS rk FROM p WHERE ret IS NOT NULL
), s AS (
  SELECT company_id,
    count(*) FILTER (WHERE prev_ret IS NOT NULL) AS pairs,
    corr(ret, prev_ret) FILTER (WHERE prev_ret IS NOT NULL) AS ac,
    count(*) AS n_ret,
    stddev_samp(ret) FILTER (WHERE rk <= 10) AS sd10,
    stddev_samp(ret) FILTER (WHERE rk <= 30) AS sd30
  FROM d GROUP BY company_id
)
SELECT c.company_id,
  CASE WHEN pairs >= 3 AND NOT isnan(ac) THEN ac END AS autocorr_1,
  CASE WHEN n_ret >= 30 AND sd30 <> 0 THEN sd10 / sd30 END AS vol_ratio
FROM (SELECT DISTINCT company_id FROM daily_prices) c LEFT JOIN s USING (company_id)
"""


def resample_ohlcv(bars: DataFrame, period: str = "week") -> DataFrame:
    """Weekly (Monday start) or monthly OHLCV bars from daily bars."""
    if period not in ("week", "month"):
        raise ValueError(f"period must be 'week' or 'month', not {period!r}")
    start = F.date_trunc(period, F.col("trade_date")).cast("date")
    return bars.groupBy("company_id", start.alias("period_start")).agg(
        F.min_by("open_price", "trade_date").alias("open"),
        F.max("high_price").alias("high"),
        F.min("low_price").alias("low"),
        F.max_by("close_price", "trade_date").alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )


def price_resample(spark: SparkSession, base_dir: str, period: str = "week") -> DataFrame:
    """Daily bars resampled to weekly or monthly chart bars."""
    return resample_ohlcv(price_bar_upsert(spark, base_dir), period)


PRICE_RESAMPLE_SQL = """
WITH bars AS (
  SELECT company_id, trade_date, arg_max_null(open_price, ingested_at) AS open_price,
    arg_max_null(high_price, ingested_at) AS high_price, arg_max_null(low_price, ingested_at) AS low_price,
    arg_max_null(close_price, ingested_at) AS close_price, arg_max_null(volume, ingested_at) AS volume
  FROM daily_prices GROUP BY company_id, trade_date
)
SELECT company_id, CAST(date_trunc('week', trade_date) AS DATE) AS period_start,
  arg_min_null(open_price, trade_date) AS open, max(high_price) AS high, min(low_price) AS low,
  arg_max_null(close_price, trade_date) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM bars GROUP BY ALL
"""


def calendar_gaps(bars: DataFrame) -> DataFrame:
    """Every calendar day between a company's first and last bar, gaps marked."""
    span = bars.groupBy("company_id").agg(
        F.min("trade_date").alias("first"), F.max("trade_date").alias("last")
    )
    days = span.select("company_id", F.explode(F.sequence("first", "last")).alias("day"))
    closes = bars.select("company_id", F.col("trade_date").alias("day"), "close_price")
    dense = days.join(closes, ["company_id", "day"], "left")
    weekend = F.dayofweek("day").isin(1, 7)
    return dense.select(
        "company_id",
        "day",
        "close_price",
        weekend.alias("is_weekend"),
        (~weekend & F.col("close_price").isNull()).alias("is_gap"),
    )


def price_calendar_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prices densified to a full calendar per company."""
    prices = read_table(spark, base_dir, "daily_prices")
    return calendar_gaps(current_bars(prices, ["company_id", "trade_date", "close_price", "ingested_at"]))


PRICE_CALENDAR_GAPS_SQL = """
WITH bars AS (
  SELECT company_id, trade_date, arg_max_null(close_price, ingested_at) AS close_price
  FROM daily_prices GROUP BY company_id, trade_date
), span AS (SELECT company_id, min(trade_date) AS f, max(trade_date) AS l FROM bars GROUP BY company_id),
days AS (SELECT company_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT d.company_id, d.day, b.close_price, dayofweek(d.day) IN (0, 6) AS is_weekend,
  dayofweek(d.day) NOT IN (0, 6) AND b.close_price IS NULL AS is_gap
FROM days d LEFT JOIN bars b ON b.company_id = d.company_id AND b.trade_date = d.day
"""


def sequence_windows(bars: DataFrame, length: int = 30) -> DataFrame:
    """Per bar with ``length - 1`` earlier bars: the last ``length`` closes and volumes."""
    w = trailing(CO, BY_DATE, length)
    seq = F.collect_list(F.struct("close_price", "volume")).over(w)
    n = F.row_number().over(ordered(CO, BY_DATE))
    framed = bars.select("company_id", "trade_date", seq.alias("seq"), n.alias("n"))
    return framed.where(F.col("n") >= length).select(
        "company_id",
        "trade_date",
        F.transform("seq", lambda x: x["close_price"]).alias("closes"),
        F.transform("seq", lambda x: x["volume"]).alias("volumes"),
    )


def price_sequence_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fixed-length close/volume sequences per company and day for sequence models."""
    prices = read_table(spark, base_dir, "daily_prices")
    bars = current_bars(prices, ["company_id", "trade_date", "close_price", "volume", "ingested_at"])
    return sequence_windows(bars)


PRICE_SEQUENCE_WINDOWS_SQL = """
WITH bars AS (
  SELECT company_id, trade_date, arg_max_null(close_price, ingested_at) AS close_price, arg_max_null(volume, ingested_at) AS volume
  FROM daily_prices GROUP BY company_id, trade_date
), w AS (
  SELECT company_id, trade_date,
    list(close_price) OVER (PARTITION BY company_id ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS closes,
    list(volume) OVER (PARTITION BY company_id ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS volumes,
    row_number() OVER (PARTITION BY company_id ORDER BY trade_date) AS n
  FROM bars
)
SELECT company_id, trade_date, closes, volumes FROM w WHERE n >= 30
"""


def weekday_seasonality(bars: DataFrame) -> DataFrame:
    """Per company: how far the mean return of the strongest weekday departs
    from the overall mean, in standard deviations of daily returns."""
    rets = _returns_where_defined(bars.select("company_id", "trade_date", "close_price")).where(F.col("ret").isNotNull())
    overall = rets.groupBy("company_id").agg(F.avg("ret").alias("mu"), F.stddev_samp("ret").alias("sd"))
    by_day = rets.groupBy("company_id", F.dayofweek("trade_date").alias("weekday")).agg(F.avg("ret").alias("day_mean"))
    joined = by_day.join(overall, "company_id")
    score = F.when(F.col("sd") > 0, F.abs(F.col("day_mean") - F.col("mu")) / F.col("sd"))
    return joined.groupBy("company_id").agg(
        F.max(score).alias("seasonality"), F.max_by("weekday", score).alias("strongest_weekday")
    )
