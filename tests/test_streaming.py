import pytest

from riskloom.sources.streams import FEATURE_LOG_SCHEMA, STREAM_MESSAGES_SCHEMA
from riskloom.sources.tables import read_table
from riskloom.streaming import jobs, state
from riskloom.streaming import messages as msg
from tests.conftest import check_against_sql

CASES = [
    (jobs.stream_message_rejects, jobs.STREAM_MESSAGE_REJECTS_SQL, ["message_id", "stream", "reason"], 1),
    (jobs.stream_news_features, jobs.STREAM_NEWS_FEATURES_SQL, ["message_id", "company_id", "event_time", "sentiment", "relevance"], 1),
    (jobs.stream_financial_update_features, jobs.STREAM_FINANCIAL_UPDATE_FEATURES_SQL,
     ["message_id", "company_id", "event_time", "feature_name", "value", "ttl_seconds"], 1),
    (jobs.stream_supplier_event_risk, jobs.STREAM_SUPPLIER_EVENT_RISK_SQL,
     ["message_id", "company_id", "event_type", "event_time", "value", "ttl_seconds"], 1),
    (jobs.stream_price_volatility, jobs.STREAM_PRICE_VOLATILITY_SQL, ["message_id", "company_id", "event_time", "value", "ttl_seconds"], 1),
    (jobs.stream_volume_surge, jobs.STREAM_VOLUME_SURGE_SQL, ["message_id", "company_id", "event_time", "value", "ttl_seconds"], 1),
    (jobs.stream_throughput_by_minute, jobs.STREAM_THROUGHPUT_BY_MINUTE_SQL, ["stream", "minute", "messages", "bad_payload", "mean_delay_s"], 2),
    (jobs.supplier_event_exposure, jobs.SUPPLIER_EVENT_EXPOSURE_SQL, ["company_id", "day", "events", "max_risk", "suppliers"], 2),
    (jobs.stream_latest_daily_feature, jobs.STREAM_LATEST_DAILY_FEATURE_SQL, ["company_id", "feature_name", "day", "value", "written_at"], 3),
]


@pytest.mark.parametrize("fn,sql,cols,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_jobs_match_sql(spark, base_dir, duck, fn, sql, cols, key):
    check_against_sql(fn(spark, base_dir), duck, sql, cols, key)


def _batch_ticks(spark, base_dir):
    return msg.market_ticks(msg.parse_messages(read_table(spark, base_dir, "stream_messages").dropDuplicates(["message_id"])))


def test_stream_volatility_equals_batch_twin(spark, base_dir):
    streamed = jobs.stream_price_volatility(spark, base_dir)
    batch = state.price_volatility_batch(_batch_ticks(spark, base_dir))
    joined = streamed.alias("s").join(batch.alias("b"), "message_id")
    assert joined.count() == streamed.count() == batch.count()
    assert joined.where("abs(s.value - b.value) > 1e-9 * greatest(1, abs(b.value))").count() == 0


def test_alert_cooldown_stream_equals_batch(spark, base_dir):
    rules = jobs.DEFAULT_ALERT_RULES
    streamed = jobs.stream_alert_cooldown(spark, base_dir)
    log = read_table(spark, base_dir, "feature_log")
    batch = state.cooldown_batch(state.breaches(log, rules), rules)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    rows = sorted((r["company_id"], r["fired_at"]) for r in streamed.collect())
    for (c1, t1), (c2, t2) in zip(rows, rows[1:]):
        if c1 == c2:
            assert (t2 - t1).total_seconds() >= 15 * 60


def test_alert_cooldown_on_made_up_values(spark):
    import datetime as dt

    # Made-up feature rows for the test: breaches 0, 5, 16 and 20 minutes in; a null never breaches.
    t0 = dt.datetime(2024, 6, 1, 10, 0)
    rows = [("ABC", "rt_price_volatility", v, t0 + dt.timedelta(minutes=m), t0 + dt.timedelta(minutes=m))
            for m, v in [(0, 1.0), (5, 2.0), (16, 1.5), (20, None), (31, 0.5), (32, 0.95)]]
    df = spark.createDataFrame(rows, "company_id string, feature_name string, feature_value double, feature_ts timestamp_ntz, written_at timestamp_ntz")
    rules = jobs.DEFAULT_ALERT_RULES
    fired = sorted(r["fired_at"] for r in state.cooldown_batch(state.breaches(df, rules), rules).collect())
    assert fired == [t0, t0 + dt.timedelta(minutes=16), t0 + dt.timedelta(minutes=32)]


def test_active_tickers_close_to_exact(spark, base_dir, duck):
    got = {(r["stream"], r["day"]): r["tickers"] for r in jobs.stream_active_tickers_approx(spark, base_dir).collect()}
    exact = dict(((s, d), n) for s, d, n in duck.sql(jobs._MESSAGES_SQL + """
        SELECT stream, CAST(received_at AS DATE), count(DISTINCT ticker) FROM q WHERE obj IS NOT NULL AND ticker IS NOT NULL GROUP BY ALL
    """).fetchall())
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_stream_feature_ingest_shapes_rows(spark, base_dir):
    rows = jobs.stream_feature_ingest(spark, base_dir)
    names = {r["feature_name"] for r in rows.select("feature_name").distinct().collect()}
    assert names <= set(msg.TTL_SECONDS)
    assert rows.where("ttl_seconds IS NULL OR feature_ts IS NULL").count() == 0


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_late_and_redelivered_messages_after_a_restart(spark, tmp_path):
    import datetime as dt

    # Made-up messages for the test. The second delivery brings a copy and ticks weeks older than the first.
    t0 = dt.datetime(2024, 6, 20, 12, 0)
    tick = lambda n, days, price: (
        f"m{n}", msg.MARKET, t0 + dt.timedelta(days=days, minutes=n), None, f'{{"company_id": "ABC", "price": "{price}", "volume": "5"}}'
    )
    trailing = ("m9", msg.NEWS, t0, None, '{"company_id": "ABC", "headline": "x"} and more')
    deliveries = [[tick(1, 0, 10), tick(3, 0, 14)], [tick(1, 0, 10), tick(2, 0, 11), tick(0, -30, 7), trailing]]
    results = []
    for name, parts in {"once": [sum(deliveries, [])], "twice": deliveries}.items():
        for i, rows in enumerate(parts):
            part = spark.createDataFrame(rows, STREAM_MESSAGES_SCHEMA).coalesce(1)
            part.write.mode("append").parquet(f"{tmp_path}/{name}/stream_messages.parquet")
            found = [
                _rows(job(spark, f"{tmp_path}/{name}", store=f"{tmp_path}/{name}-{job.__name__}"))
                for job in (jobs.stream_price_volatility, jobs.stream_message_rejects, jobs.stream_active_tickers_approx,
                            jobs.stream_throughput_by_minute)
            ]
        results.append(found)
    assert results[0] == results[1]
    assert [len(rows) for rows in found[:2]] == [4, 1] and found[1][0][2] == "bad_json"


class _State:
    """A stand-in for the streaming group state, for driving a processor directly."""

    def __init__(self):
        self.value = None
        self.hasTimedOut = False

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def remove(self):
        self.value = None

    def setTimeoutTimestamp(self, ms):
        pass

    def getCurrentWatermarkMs(self):
        return 0


@pytest.mark.parametrize("kind,keep,gap", [("variance", 20, 3600), ("surge", 9, 7200)])
def test_tick_state_carries_across_batches(kind, keep, gap):
    import numpy as np
    import pandas as pd

    # Made-up ticks for the test: bursts separated by long pauses, a zero volume.
    rng = np.random.default_rng(1)
    steps = rng.choice([30, 60, 600, 5000, 9000], size=120)
    times = pd.to_datetime("2024-06-01") + pd.to_timedelta(np.cumsum(steps), unit="s")
    values = rng.uniform(10, 20, size=120)
    values[7] = 0.0
    col = "price" if kind == "variance" else "volume"
    ticks = pd.DataFrame({"message_id": [f"m{i:03d}" for i in range(120)], "company_id": "ABC", "event_time": times, col: values})
    run = state._tick_processor(kind, keep, gap * 1_000_000, 3600)
    whole = pd.concat(list(run(("ABC",), iter([ticks]), _State())))
    st = _State()
    parts = [pd.concat(list(run(("ABC",), iter([ticks.iloc[a:b]]), st))) for a, b in ((0, 37), (37, 38), (38, 120))]
    split = pd.concat(parts)
    assert np.allclose(whole["value"].to_numpy(), split["value"].to_numpy())


def test_late_corrections_of_daily_features_count(spark, tmp_path):
    import datetime as dt

    # Made-up feature rows for the test, delivered as two files; the second corrects a value 40 days old.
    t0 = dt.datetime(2024, 6, 20, 12, 0)

    def deliver(*rows):
        made = [("ABC", "rt_news_sentiment", value, "numerical", "real_time_news", t0 + dt.timedelta(days=day), 14400, "{}",
                 t0 + dt.timedelta(days=day, minutes=written)) for day, value, written in rows]
        frame = spark.createDataFrame(made, FEATURE_LOG_SCHEMA).coalesce(1)
        frame.write.mode("append").parquet(f"{tmp_path}/feature_log.parquet")
        found = jobs.stream_latest_daily_feature(spark, str(tmp_path), store=f"{tmp_path}/store")
        return [r.value for r in found.orderBy("day").collect()]

    assert deliver((0, 0.1, 1), (40, 0.2, 9)) == [0.1, 0.2]
    assert deliver((0, 0.9, 5), (40, 0.7, 5)) == [0.9, 0.2]
