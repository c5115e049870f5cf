"""Vendor documents to typed rows. All documents here are made up for the test."""

import datetime as dt

from riskloom.sources import payloads


def documents(spark, *payload):
    return spark.createDataFrame([(p,) for p in payload], "payload string")


def test_bad_quotes_are_dropped_not_fatal(spark):
    docs = documents(
        spark,
        '{"Global Quote": {"01. symbol": "ABC", "05. price": "10.123", "06. volume": "x", "10. change percent": "1.5%"}}',
        '{"Global Quote": {"01. symbol": "DEF"',
        '{"Global Quote": {"01. symbol": "GHI", "05. price": ""}}',
        '{"Note": "later"}',
    )
    rows = payloads.parse_quotes(docs).collect()
    assert [(r.company_id, r.price, r.volume, r.change_percent) for r in rows] == [("ABC", 10.12, 0, 1.5)]


def test_both_forms_of_daily_series(spark):
    docs = documents(
        spark,
        '{"Meta Data": {"Symbol": "ABC"}, "Time Series": {"2024-02-30": {"close": "1"}, "2024-03-01": {"open": "None", "close": "2.5"}}}',
        '{"Meta Data": {"2. Symbol": "DEF"}, "Time Series (Daily)": {"2024-03-04": {"1. open": "3", "4. close": "4", "5. volume": "9"},'
        ' "2024-03-01": {"4. close": "5"}}}',
    )
    rows = {(r.company_id, r.trade_date.day): (r.open_price, r.close_price, r.volume) for r in payloads.parse_daily_series(docs).collect()}
    assert rows == {("ABC", 1): (None, 2.5, 0), ("DEF", 4): (3.0, 4.0, 9), ("DEF", 1): (None, 5.0, 0)}
    assert [r.trade_date for r in payloads.parse_daily_series(docs, days=1).where("company_id = 'DEF'").collect()] == [dt.date(2024, 3, 4)]


def test_overviews_derive_amounts(spark):
    docs = documents(spark, '{"Symbol": "ABC", "RevenueTTM": "100", "GrossProfitTTM": "40", "SharesOutstanding": "10", "BookValue": "-", "EPS": "2"}')
    row = payloads.parse_overviews(docs, "2024-06-30").first()
    assert (row.cost_of_revenue, row.total_assets, row.net_income, row.report_date) == (60.0, None, 20.0, dt.date(2024, 6, 30))


def test_all_kinds_come_out_of_the_table(spark, base_dir):
    kinds = {r.kind for r in payloads.vendor_payload_parsing(spark, base_dir).select("kind").distinct().collect()}
    assert kinds == {"quote", "daily_series", "overview"}
