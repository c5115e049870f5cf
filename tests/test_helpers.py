import datetime as dt
import tempfile

from pyspark.sql import functions as F

from riskloom.functions.ratios import herfindahl
from riskloom.plans import features, statements
from riskloom.plans.predictions import filter_predictions
from riskloom.sources.tables import company_lookup, monitored_companies, read_table
from riskloom.streaming import jobs


def test_herfindahl_bounds(spark):
    df = spark.createDataFrame([("A", 0.5), ("A", 0.5), ("B", None), ("B", 1.0)], "c string, s double")
    got = {r["c"]: r["h"] for r in df.groupBy("c").agg(herfindahl(F.col("s"), 0.1).alias("h")).collect()}
    assert got == {"A": 0.5, "B": 1.01}


def test_lookups_and_lists(spark, base_dir):
    first = read_table(spark, base_dir, "company_info").select("company_id").first()["company_id"]
    assert company_lookup(spark, base_dir, first).count() == 1
    tickers = [r["company_id"] for r in monitored_companies(spark, base_dir, limit=5).collect()]
    assert tickers == sorted(tickers) and len(tickers) <= 5


def test_feature_catalog_and_history(spark, base_dir):
    cat = {r["feature_name"]: r["category"] for r in features.feature_catalog(spark, base_dir).collect()}
    assert cat and all(v == "real_time" for k, v in cat.items() if k.startswith("rt_"))
    hist = features.feature_history(spark, base_dir, "QZVR", "ts_volatility_30d").collect()
    times = {r["valid_from"]: r["valid_to"] for r in hist}
    assert len(times) == len(hist) > 1 and all(b is None or b in times for b in times.values())


def test_financial_update_replaces_only_listed_columns(spark):
    # Made-up statement rows for the test.
    stored = spark.createDataFrame(
        [("A", dt.date(2024, 3, 1), "10-Q", 100.0, 5.0, 1.0, 9.0)],
        "company_id string, filing_date date, filing_type string, revenue double, stock_price double, market_cap double, inventory double",
    )
    updates = spark.createDataFrame(
        [("A", dt.date(2024, 3, 1), "10-Q", 120.0, None, 2.0), ("B", dt.date(2024, 3, 1), "10-K", 7.0, 1.0, 1.0)],
        "company_id string, filing_date date, filing_type string, revenue double, stock_price double, market_cap double",
    )
    rows = {r["company_id"]: r for r in statements.merge_financial_updates(stored, updates).collect()}
    assert (rows["A"]["revenue"], rows["A"]["stock_price"], rows["A"]["market_cap"], rows["A"]["inventory"]) == (120.0, 5.0, 2.0, 9.0)
    assert rows["B"]["revenue"] == 7.0 and rows["B"]["inventory"] is None


def test_client_filters(spark, base_dir):
    preds = read_table(spark, base_dir, "predictions")
    out = filter_predictions(preds, min_score=40, max_score=60, sentiment="negative")
    assert out.where("risk_score < 40 OR risk_score > 60 OR sentiment_risk <= 0.6").count() == 0


def test_incremental_filing_stream_skips_processed(spark, base_dir):
    store = tempfile.mkdtemp(prefix="filing-store-")
    first = jobs.filing_ingest(spark, base_dir, store).count()
    n_filings = read_table(spark, base_dir, "filings").select("accession_no").distinct().count()
    assert first == 4 * n_filings
    again = jobs.filing_ingest(spark, base_dir, store).count()
    assert again == first


def test_read_range_pushes_bounds(spark, base_dir):
    from riskloom.sources.tables import read_range

    df = read_range(spark, base_dir, "statements", "filing_date", "2023-01-01", "2023-06-30", ["company_id", "filing_date"])
    rows = df.collect()
    assert rows and all(dt.date(2023, 1, 1) <= r["filing_date"] <= dt.date(2023, 6, 30) for r in rows)
    assert "PushedFilters" in df._jdf.queryExecution().executedPlan().toString()


def test_weekday_seasonality_is_bounded(spark, base_dir):
    from riskloom.plans.prices import current_bars, weekday_seasonality

    bars = current_bars(read_table(spark, base_dir, "daily_prices"), ["company_id", "trade_date", "close_price", "ingested_at"])
    rows = weekday_seasonality(bars).collect()
    assert rows and all(r["strongest_weekday"] in (2, 3, 4, 5, 6) for r in rows if r["seasonality"] is not None)
