"""Stored tables, and the jobs that keep them; the rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskloom.plans import feature_store as fs
from riskloom.sources.stored_tables import StoredTable
from tests.conftest import check_against_sql

SCHEMA = "id long, month string, value double"


def table(spark, path):
    return StoredTable(spark, str(path), SCHEMA, ["id", "month"], "month", ["value"])


def rows(stored):
    return sorted(map(tuple, stored.read().collect()))


def test_upserts_and_deletes_touch_their_parts_only(spark, tmp_path):
    stored = table(spark, tmp_path / "t")
    assert rows(stored) == [] and stored.version() == 0
    stored.upsert(spark.createDataFrame([(1, "a", 1.0), (2, "a", 2.0), (2, "a", 3.0), (3, "b", 1.0), (4, None, 1.0)], SCHEMA))
    untouched = stored._last_commit()[1]["b"]
    stored.upsert(spark.createDataFrame([(1, "a", 0.5), (5, "c", None)], SCHEMA))
    assert rows(stored)[:3] == [(1, "a", 0.5), (2, "a", 3.0), (3, "b", 1.0)] and stored.read().count() == 5
    assert stored._last_commit()[1]["b"] == untouched
    stored.delete(F.col("value") == 1.0)
    assert rows(stored) == [(1, "a", 0.5), (2, "a", 3.0), (5, "c", None)]
    version = stored.version()
    stored.delete(F.col("value") == 7.0)
    stored.upsert(spark.createDataFrame([], SCHEMA))
    assert stored.version() == version


def test_a_stop_before_the_commit_changes_nothing(spark, tmp_path, monkeypatch):
    stored = table(spark, tmp_path / "t")
    stored.upsert(spark.createDataFrame([(1, "a", 1.0)], SCHEMA))
    last = stored._last_commit()
    # The job fails when it looks up the last commit, after its data are written.
    answers = iter([last])
    monkeypatch.setattr(stored, "_last_commit", lambda: next(answers))
    with pytest.raises(StopIteration):
        stored.upsert(spark.createDataFrame([(1, "a", 9.0), (2, "b", 9.0)], SCHEMA))
    again = table(spark, tmp_path / "t")
    assert rows(again) == [(1, "a", 1.0)] and again.version() == 1


def test_refresh_matches_sql_and_repeats_alike(spark, base_dir, duck, tmp_path):
    columns = ["company_id", "feature_name", "feature_ts", "feature_value"]
    first = fs.feature_store_refresh(spark, base_dir, store=str(tmp_path))
    check_against_sql(first, duck, fs.FEATURE_STORE_REFRESH_SQL, columns, 3)
    second = fs.feature_store_refresh(spark, base_dir, store=str(tmp_path))
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()
    metadata = fs.feature_table(spark, str(tmp_path)).read().where("written_at = '2024-06-29 12:00:00' and source = 'financial_data'")
    assert metadata.where("get_json_object(metadata, '$.report_date') = cast(to_date(feature_ts) as string)").count() == metadata.count() > 0


def test_nightly_run_matches_sql_and_adds_nothing_twice(spark, base_dir, duck, tmp_path):
    columns = ["company_id", "risk_rank", "reason", "risk_score", "confidence", "sentiment_risk"]
    found = fs.nightly_risk_run(spark, base_dir, store=str(tmp_path))
    check_against_sql(found, duck, fs.NIGHTLY_RISK_RUN_SQL, columns, 1)
    before = fs.feature_table(spark, str(tmp_path)).read().count()
    fs.nightly_risk_run(spark, base_dir, store=str(tmp_path))
    assert fs.feature_table(spark, str(tmp_path)).read().count() == before
    other = fs.nightly_risk_run(spark, base_dir, as_of="2024-05-31", store=str(tmp_path))
    assert other.count() == found.count()


def test_ranks_break_ties_by_company(spark):
    scores = spark.createDataFrame([("b", 5.0), ("a", 5.0000001), ("c", 7.0), ("d", None)], "company_id string, risk_score double")
    assert {r.company_id: r.risk_rank for r in fs.risk_ranks(scores).collect()} == {"c": 1, "a": 2, "b": 3}
