from pyspark.sql import functions as F

from riskloom.plans import prices
from tests.conftest import check_against_sql


def test_price_bar_upsert(spark, base_dir, duck):
    df = prices.price_bar_upsert(spark, base_dir)
    cols = ["company_id", "trade_date", "open_price", "high_price", "low_price", "close_price", "volume", "ingested_at"]
    check_against_sql(df, duck, prices.PRICE_BAR_UPSERT_SQL, cols, 2)


def test_price_bar_upsert_is_idempotent(spark, base_dir):
    once = prices.price_bar_upsert(spark, base_dir)
    twice = prices.merge_price_bars(once, once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_price_technical_indicators(spark, base_dir, duck):
    df = prices.price_technical_indicators(spark, base_dir)
    cols = ["company_id", "trade_date", "close_price", "daily_return", "volatility_30d", "momentum_10d",
            "ma_20d", "trend_strength", "avg_volume_20d"]
    check_against_sql(df, duck, prices.PRICE_TECHNICAL_INDICATORS_SQL, cols, 2)


def test_price_indicator_snapshot(spark, base_dir, duck):
    df = prices.price_indicator_snapshot(spark, base_dir)
    cols = ["company_id", "ts_volatility_30d", "ts_price_change_10d", "ts_avg_volume_30d"]
    check_against_sql(df, duck, prices.PRICE_INDICATOR_SNAPSHOT_SQL, cols, 1)


def test_volatility_rank_zscore(spark, base_dir, duck):
    df = prices.volatility_rank_zscore(spark, base_dir)
    cols = ["company_id", "volatility", "pct_rank", "z_score"]
    check_against_sql(df, duck, prices.VOLATILITY_RANK_ZSCORE_SQL, cols, 1)


def test_market_beta_correlation(spark, base_dir, duck):
    df = prices.market_beta_correlation(spark, base_dir)
    check_against_sql(df, duck, prices.MARKET_BETA_CORRELATION_SQL, ["company_id", "n_days", "beta", "correlation"], 1)


def test_return_autocorrelation(spark, base_dir, duck):
    df = prices.return_autocorrelation(spark, base_dir)
    check_against_sql(df, duck, prices.RETURN_AUTOCORRELATION_SQL, ["company_id", "autocorr_1", "vol_ratio"], 1)


def test_price_resample(spark, base_dir, duck):
    df = prices.price_resample(spark, base_dir, "week")
    cols = ["company_id", "period_start", "open", "high", "low", "close", "volume", "bars"]
    check_against_sql(df, duck, prices.PRICE_RESAMPLE_SQL, cols, 2)


def test_price_calendar_gaps(spark, base_dir, duck):
    df = prices.price_calendar_gaps(spark, base_dir)
    cols = ["company_id", "day", "close_price", "is_weekend", "is_gap"]
    check_against_sql(df, duck, prices.PRICE_CALENDAR_GAPS_SQL, cols, 2)


def test_price_sequence_windows(spark, base_dir, duck):
    df = prices.price_sequence_windows(spark, base_dir)
    check_against_sql(df, duck, prices.PRICE_SEQUENCE_WINDOWS_SQL, ["company_id", "trade_date", "closes", "volumes"], 2)
    assert df.where(F.size("closes") != 30).count() == 0
