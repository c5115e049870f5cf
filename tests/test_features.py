from datetime import datetime

import pytest

from riskloom.plans import features as fs
from tests.conftest import check_against_sql

CASES = [
    (fs.feature_history, fs.FEATURE_HISTORY_SQL, ["company_id", "feature_name", "valid_from", "valid_to", "value", "change"], 3),
    (fs.feature_log_compaction, fs.FEATURE_LOG_COMPACTION_SQL, fs.STORE_COLUMNS, 3),
    (fs.feature_ttl_expiry, fs.FEATURE_TTL_EXPIRY_SQL, ["company_id", "feature_name", "feature_ts", "feature_value", "expires_at"], 3),
    (fs.feature_range_scan, fs.FEATURE_RANGE_SCAN_SQL,
     ["company_id", "feature_name", "feature_ts", "feature_value", "source", "metadata"], 3),
    (fs.feature_vectors_daily, fs.FEATURE_VECTORS_DAILY_SQL, ["company_id", "day", "features", "n_features"], 2),
    (fs.feature_vector_as_of, fs.FEATURE_VECTOR_AS_OF_SQL, ["prediction_id", "feature_name", "company_id", "feature_ts", "value"], 2),
    (fs.feature_outliers, fs.FEATURE_OUTLIERS_SQL,
     ["company_id", "feature_name", "feature_ts", "value", "expected_min", "expected_max", "z_score", "severity"], 3),
    (fs.feature_trend_breaks, fs.FEATURE_TREND_BREAKS_SQL,
     ["company_id", "feature_name", "feature_ts", "value", "trailing_mean", "change"], 3),
    (fs.score_request_validation, fs.SCORE_REQUEST_VALIDATION_SQL, ["company_id", "day", "n_features", "valid", "reason"], 2),
]


@pytest.mark.parametrize("fn,sql,cols,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_queries_match_sql(spark, base_dir, duck, fn, sql, cols, key):
    check_against_sql(fn(spark, base_dir), duck, sql, cols, key)


def test_compaction_is_idempotent_and_incremental(spark, base_dir):
    from riskloom.sources.tables import read_table

    log = read_table(spark, base_dir, "feature_log")
    full = fs.compact_features(log)
    again = fs.compact_features(full)
    assert full.exceptAll(again).count() == 0 and again.exceptAll(full).count() == 0
    early = log.where("written_at < '2024-01-01'")
    late = log.where("written_at >= '2024-01-01'")
    stepwise = fs.append_and_compact(fs.compact_features(early), late)
    assert full.exceptAll(stepwise).count() == 0 and stepwise.exceptAll(full).count() == 0


def test_alerts_feed_respects_filters(spark, base_dir):
    rows = fs.alerts_feed(spark, base_dir, severities=("high",), limit=20).collect()
    assert len(rows) <= 20
    assert all(r["severity"] == "high" for r in rows)
    times = [r["detected_at"] for r in rows]
    assert times == sorted(times, reverse=True)


@pytest.mark.parametrize("block_rows", [3, 11])
def test_outliers_and_breaks_do_not_depend_on_blocks(spark, base_dir, block_rows):
    from riskloom.sources.tables import read_table

    compacted = fs.compact_features(read_table(spark, base_dir, "feature_log"))
    for fn in (fs.outliers, fs.trend_breaks):
        whole, blocked = fn(compacted), fn(compacted, block_rows=block_rows)
        assert whole.exceptAll(blocked).count() == 0 and blocked.exceptAll(whole).count() == 0


def test_range_scan_pages(spark, base_dir):
    first = fs.feature_range_scan(spark, base_dir, limit=5).collect()
    second = fs.feature_range_scan(spark, base_dir, limit=5, offset=5).collect()
    everything = fs.feature_range_scan(spark, base_dir).collect()
    assert [tuple(r) for r in first + second] == [tuple(r) for r in everything[:10]]
    assert fs.feature_range_scan(spark, base_dir, offset=len(everything)).count() == 0


def test_only_predictions_within_the_span_of_a_feature_are_looked_up(spark, monkeypatch):
    stored = """
        company_id string, feature_name string, feature_ts timestamp_ntz, feature_value double,
        ttl_seconds int, written_at timestamp_ntz
    """
    day = lambda d: None if d is None else datetime(2024, 1, d)
    log = [
        ("a", "ends", 3, 1.0, 86400), ("a", "ends", 5, 2.0, 86400), ("a", "stays", 4, 3.0, None),
        ("a", "untimed", None, 4.0, 86400), (None, "ends", 3, 5.0, None),
    ]
    compacted = spark.createDataFrame([(c, f, day(d), v, ttl, day(9)) for c, f, d, v, ttl in log], stored)
    times = {"p2": 2, "p3": 3, "p6": 6, "p8": 8, "none": None}
    spine = spark.createDataFrame(
        [(p, "a", day(d)) for p, d in times.items()] + [("lost", None, day(8))],
        "prediction_id string, company_id string, prediction_ts timestamp_ntz",
    )
    looked_up, lookup = [], fs.latest_at_or_before

    def counted(left, *rest, **named):
        looked_up.extend((r.prediction_id, r.feature_name) for r in left.collect())
        return lookup(left, *rest, **named)

    monkeypatch.setattr(fs, "latest_at_or_before", counted)
    found = fs.vectors_as_of(spine, compacted, "prediction_id", "prediction_ts")
    values = {(r.prediction_id, r.feature_name): r.value for r in found.collect()}
    # A value without a time counts as earlier than all others and never expires.
    assert values == {(p, "untimed"): 4.0 for p in ("p2", "p3", "p6", "p8")} | {
        ("p3", "ends"): 1.0, ("p6", "ends"): 2.0, ("p6", "stays"): 3.0, ("p8", "stays"): 3.0,
    }
    assert {p for p, f in looked_up if f == "ends"} == {"p3", "p6", "none"}
    assert {p for p, f in looked_up if f == "stays"} == {"p6", "p8", "none"}
    assert {p for p, f in looked_up if f == "untimed"} == set(times)
