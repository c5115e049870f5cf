"""Physical-plan checks: no single-partition exchange under row-level work,
filters and column pruning reaching the Parquet scan."""

import pytest

from riskloom.plans import features
from riskloom.streaming import messages as msg
from riskloom.sources.tables import read_table


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_scan_pushes_filters_and_prunes_columns(spark, base_dir):
    df = features.feature_range_scan(spark, base_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(company_id), IsNotNull(feature_ts), EqualTo(company_id,QZVR)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "feature_type" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_stateless_message_parsing_has_no_shuffle(spark, base_dir):
    parsed = msg.news_features(msg.parse_messages(read_table(spark, base_dir, "stream_messages")))
    assert "Exchange" not in _plan(parsed)


def test_point_in_time_features_are_dealt_out_before_they_grow(spark, base_dir):
    plan = _plan(features.feature_vector_as_of(spark, base_dir)).split("== Initial Plan ==")[0]
    joins = [line for line in plan.splitlines() if "hashpartitioning(company_id" in line and "_part" in line]
    assert joins and all("REPARTITION_BY_NUM" in line for line in joins)
