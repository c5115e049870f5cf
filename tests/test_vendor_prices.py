"""The stored price table; the vendor documents of the small tests are made up."""

from __future__ import annotations

import datetime as dt
import json

from riskloom.plans import vendor_prices as vp
from riskloom.plans.feature_store import feature_table
from tests.conftest import check_against_sql

COLUMNS = ["company_id", "trade_date", "from_vendor", "volume", *vp.PRICES]


def document(**days):
    bar = lambda close, volume="7": {"open": "1", "high": " 2 ", "low": "0.5", "close": close, "volume": volume}
    return json.dumps({"Time Series": {day.strip("_").replace("_", "-"): bar(*values) for day, values in days.items()}})


def test_entries_carry_the_reason_they_cannot_be_used(spark):
    at = dt.datetime(2024, 3, 1)
    good = document(_2024_02_29=("1.5",), _2024_02_30=("1.5",), _2024_02_28=("N/A",), _2024_02_27=("3", "7.5"))
    texts = [good, good[:-9], '{"Note": "later"}', "[1]", '{"Time Series": {"2024-02-26": null, "2024-02-23": 5}}']
    docs = spark.createDataFrame([(i, "A", text, at) for i, text in enumerate(texts)], "payload_id long, company_id string, document string, fetched_at timestamp_ntz")
    found = {(r.payload_id, r.entry): (r.reason, r.close_price, r.volume) for r in vp.series_entries(docs).collect()}
    assert found[0, "2024-02-29"] == (None, 1.5, 7) and found[0, "2024-02-27"] == (None, 3.0, None)
    assert found[0, "2024-02-30"][0] == "bad_date" and found[0, "2024-02-28"][0] == "bad_price"
    assert found[1, ""][0] == found[3, ""][0] == "bad_json" and found[2, ""][0] == "no_series"
    assert found[4, "2024-02-26"][0] == found[4, "2024-02-23"][0] == "bad_price"


def test_last_ingested_bar_wins_and_ties_go_to_the_log(spark, tmp_path):
    day, early, late = dt.date(2024, 3, 1), dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 3)
    bar = lambda company, at, log, payload, close: (company, day, 1.0, 1.0, 1.0, close, None, at, log, payload)
    prices = vp.price_table(spark, str(tmp_path))
    prices.upsert(spark.createDataFrame([bar("A", late, True, None, 1.0), bar("B", early, True, None, 1.0), bar("C", early, False, 5, 1.0)], vp.BAR_SCHEMA))
    new = [bar("A", late, False, 9, 2.0), bar("B", late, False, 1, 2.0), bar("B", late, False, 2, 3.0), bar("C", early, False, 4, 2.0), bar("D", early, False, 1, 4.0)]
    found = prices.newer(spark.createDataFrame(new, vp.BAR_SCHEMA)).collect()
    assert {r.company_id: r.close_price for r in found} == {"B": 3.0, "D": 4.0}


def test_refresh_matches_sql_and_a_second_run_changes_nothing(spark, base_dir, duck, tmp_path):
    store = str(tmp_path)
    check_against_sql(vp.vendor_price_refresh(spark, base_dir, store=store), duck, vp.VENDOR_PRICE_REFRESH_SQL, COLUMNS, 2)
    tables = vp.price_table(spark, store), feature_table(spark, store)
    versions = [t.version() for t in tables]
    assert tables[1].read().where("feature_name = 'ts_volatility_30d'").count() > 0
    vp.vendor_price_refresh(spark, base_dir, store=store)
    assert [t.version() for t in tables] == versions
