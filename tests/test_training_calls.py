"""The training set of earnings calls."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskloom.plans import training_calls as tc
from tests.conftest import check_against_sql

COLUMNS = ["call_id", "company_id", "call_date", "guidance_miss", "debt_to_equity", "volatility_30d", "news_volume", "news_sentiment", "previous_miss"]


def test_matches_sql(spark, base_dir, duck):
    check_against_sql(tc.training_set_as_of_call(spark, base_dir), duck, tc.TRAINING_SET_AS_OF_CALL_SQL, COLUMNS, 1)


def test_bounds_choose_rows_and_change_none(spark, base_dir):
    whole = tc.training_set_as_of_call(spark, base_dir)
    some = tc.training_set_as_of_call(spark, base_dir, "2023-09-01", "2024-02-15")
    expected = whole.where(F.to_date("call_date").between("2023-09-01", "2024-02-15"))
    assert some.count() > 0 and some.exceptAll(expected).isEmpty() and expected.exceptAll(some).isEmpty()


def test_facts_of_the_day_and_later_do_not_count(spark):
    # Made-up facts: those of the call's day would change every column.
    ntz = lambda rows, schema: spark.createDataFrame(rows, schema)
    calls = ntz([(1, "A", "2024-03-01", True), (2, "A", "2024-06-01 09:00", False), (3, "A", "2024-06-01 08:00", True)], "call_id long, company_id string, call_date string, guidance_miss boolean")
    calls = calls.withColumn("call_date", F.col("call_date").cast("timestamp_ntz"))
    statements = ntz([("A", d, d, d, 3.0, debt) for d, debt in (("2024-05-31", 1.0), ("2024-06-01", 2.0))], "company_id string, report_date string, filing_date string, ingested_at string, total_assets double, total_liabilities double")
    bars = ntz([("A", "2024-05-31", 0.1), ("A", "2024-06-01", 0.9)], "company_id string, trade_date string, volatility_30d double")
    news = ntz([("A", d, s) for d, s in (("2024-03-02", 0.5), ("2024-03-03", 0.4), ("2024-05-31", 0.2), ("2024-06-01", 1.0))], "company_id string, published_at string, sentiment double")
    found = {r.call_id: r for r in tc.known_before_calls(calls, statements, bars, news).collect()}
    for call in (2, 3):
        assert tuple(found[call])[4:] == (0.5, 0.1, 2, 0.30000000000000004, True)
    assert tuple(found[1])[4:] == (None, None, 0, None, None)
