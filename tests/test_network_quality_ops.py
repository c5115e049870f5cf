import datetime as dt
from collections import defaultdict, deque

import pytest
from riskloom.plans import operations as ops


def _brute_force_admission(rows, limit, window):
    by_client = defaultdict(list)
    for rid, cid, ts in rows:
        by_client[cid].append((ts, rid))
    out = {}
    for cid, items in by_client.items():
        kept = deque()
        for ts, rid in sorted(items):
            while kept and kept[0] <= ts - window:
                kept.popleft()
            ok = len(kept) < limit
            out[rid] = ok
            if ok:
                kept.append(ts)
    return out


@pytest.mark.parametrize("limit", [3, 100])
def test_rate_limit_matches_brute_force(spark, base_dir, duck, limit):
    got = {r["request_id"]: r["admitted"] for r in ops.rate_limit_replay(
        spark.read.parquet(f"{base_dir}/api_requests.parquet"), limit).collect()}
    rows = duck.sql("SELECT request_id, client_id, requested_at FROM api_requests").fetchall()
    want = _brute_force_admission(rows, limit, dt.timedelta(seconds=60))
    assert got == want


def test_rate_limit_law_on_made_up_burst(spark):
    # Made-up request log for the test: one client sending 10 calls in 5 seconds, then one a minute later.
    base = dt.datetime(2024, 1, 1, 12, 0, 0)
    rows = [(f"r{i:02d}", "c1", base + dt.timedelta(milliseconds=500 * i)) for i in range(10)]
    rows.append(("r99", "c1", base + dt.timedelta(seconds=61)))
    rows.append(("r98", "c2", base))
    df = spark.createDataFrame(rows, "request_id string, client_id string, requested_at timestamp_ntz")
    got = {r["request_id"]: r["admitted"] for r in ops.rate_limit_replay(df, limit=4).collect()}
    assert [got[f"r{i:02d}"] for i in range(10)] == [True] * 4 + [False] * 6
    assert got["r99"] and got["r98"]


def test_only_bursts_above_the_limit_are_replayed(spark, monkeypatch):
    """Requests made up for the test: quiet ones must not reach the fold, whose cost is per burst."""
    def no_small_burst(limit, window_us):
        fold = admit(limit, window_us)

        def checked(pdf):
            assert len(pdf) > limit
            return fold(pdf)

        return checked

    admit = ops._admit_burst
    monkeypatch.setattr(ops, "_admit_burst", no_small_burst)
    start = dt.datetime(2024, 1, 1)
    rows = [(f"q{i}", "quiet", start + dt.timedelta(minutes=2 * i)) for i in range(20)]
    rows += [(f"b{i}", "busy", start + dt.timedelta(seconds=i)) for i in range(5)]
    df = spark.createDataFrame(rows, "request_id string, client_id string, requested_at timestamp_ntz")
    got = {r.request_id: r.admitted for r in ops.rate_limit_replay(df, limit=3).collect()}
    assert got == {f"q{i}": True for i in range(20)} | {f"b{i}": i < 3 for i in range(5)}
