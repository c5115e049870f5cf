"""Alerts to the customers of a supplier; the events and contracts are made up."""

from __future__ import annotations

import datetime as dt

from riskloom.streaming import jobs
from tests.conftest import check_against_sql


def test_only_running_contracts_alert(spark):
    at = dt.datetime(2024, 3, 5, 23, 59)
    events = spark.createDataFrame(
        [("m1", "A", at, 0.9, "S"), ("m2", "A", at, 0.9, None), ("m3", "B", at, 0.1, "T")],
        "message_id string, company_id string, event_time timestamp_ntz, value double, supplier_id string",
    )
    day = lambda d: dt.date(2024, 3, d)
    links = [("A", "S", 1.0, None, None), ("A", "S", None, day(5), day(5)), ("B", "S", None, day(1), None), ("C", "S", 4.0, day(6), None), ("D", "S", 4.0, None, day(4))]
    links = spark.createDataFrame(links, "company_id string, supplier_id string, estimated_spend double, start_date date, end_date date")
    found = {(r.message_id, r.company_id): (r.spend, r.named) for r in jobs.alerted_companies(events, links).collect()}
    assert found == {("m1", "A"): (1.0, True), ("m1", "B"): (0.0, False)}


def test_alerts_match_sql_and_resume(spark, base_dir, duck, tmp_path):
    columns = ["message_id", "company_id", "supplier_id", "event_time", "named", "risk", "spend"]
    for _ in range(2):
        found = jobs.supplier_event_alerts(spark, base_dir, store=str(tmp_path))
        check_against_sql(found, duck, jobs.SUPPLIER_EVENT_ALERTS_SQL, columns, 2)
