"""Keyed state for count-based real-time features and alert cooldowns.

Structured Streaming windows are time-based; the price-volatility and
volume-surge features need "the last N accepted ticks of the current activity
session" instead. Each ticker keeps a small bounded state (at most N values
and the last event time) in the state store, checkpointed with the query, so
the state survives restarts. Rows of one micro-batch are applied in
(event time, message id) order. The batch forms of the same features use
session windows and are used to check the streaming ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

from riskloom.operators.windows import ordered, sessions

TICK_FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("company_id", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("ttl_seconds", T.LongType()),
    ]
)

_TICK_STATE = T.StructType(
    [T.StructField("values", T.ArrayType(T.DoubleType())), T.StructField("last_us", T.LongType())]
)


def _micros_fn():
    # Defined inside a factory so that the closures shipped to Python workers
    # carry it by value and need only numpy and pandas there.
    def micros(ts: pd.Series) -> np.ndarray:
        return ts.astype("datetime64[us]").astype("int64").to_numpy()

    return micros


def _tick_processor(kind: str, keep: int, gap_us: int, ttl: int):
    """A per-ticker fold: 'variance' (population variance of the last `keep`
    prices, self included) or 'surge' (volume over the mean of up to `keep`
    previous volumes)."""
    micros = _micros_fn()

    def run(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        values: list[float] = []
        last = None
        if state.exists:
            values, last = list(state.get[0] or []), state.get[1]
        batch = pd.concat(list(pdfs), ignore_index=True)
        if batch.empty:
            return
        batch = batch.sort_values(["event_time", "message_id"], kind="mergesort").reset_index(drop=True)
        times = micros(batch["event_time"])
        x = (batch["price"] if kind == "variance" else batch["volume"]).to_numpy(dtype="float64")
        # Session of every tick: a gap above the limit starts a new one; id 0
        # continues the session held in state, whose values are carried in.
        opens = np.empty(len(times), dtype=bool)
        opens[0] = last is None or times[0] - last > gap_us
        opens[1:] = np.diff(times) > gap_us
        carried = np.asarray([] if opens[0] else values, dtype="float64")
        series = pd.Series(np.concatenate([carried, x]))
        groups = np.concatenate([np.zeros(len(carried), dtype=np.int64), np.cumsum(opens)])
        if kind == "variance":
            rolling = series.groupby(groups).rolling(keep, min_periods=1)
            var = rolling.var(ddof=0).reset_index(level=0, drop=True).sort_index().to_numpy()
            n = rolling.count().reset_index(level=0, drop=True).sort_index().to_numpy()
            out = np.where(n >= 2, var, 0.0)[len(carried):]
        else:
            previous = series.groupby(groups).shift(1)
            mean = previous.groupby(groups).rolling(keep, min_periods=1).mean()
            m = mean.reset_index(level=0, drop=True).sort_index().to_numpy()[len(carried):]
            usable = ~np.isnan(m) & (m != 0)
            out = np.where(usable, x / np.where(usable, m, 1.0), 1.0)
        values = series.to_numpy()[groups == groups[-1]][-keep:]
        last = int(times[-1])
        state.update(([float(v) for v in values], last))
        state.setTimeoutTimestamp(max(last // 1000 + gap_us // 1000, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(
            {
                "message_id": batch["message_id"].to_numpy(),
                "company_id": batch["company_id"].to_numpy(),
                "event_time": batch["event_time"].to_numpy(),
                "value": out,
                "ttl_seconds": ttl,
            }
        )

    return run


def stateful_tick_feature(ticks: DataFrame, kind: str, keep: int, gap_seconds: int, ttl: int) -> DataFrame:
    """Apply a per-ticker tick fold to a (streaming) frame of accepted ticks.

    ``ticks`` needs an event-time watermark on ``wm`` (a zone-aware copy of
    ``event_time``); idle tickers are dropped from state once the watermark
    passes their session gap.
    """
    fn = _tick_processor(kind, keep, gap_seconds * 1_000_000, ttl)
    return ticks.groupBy("company_id").applyInPandasWithState(
        fn,
        outputStructType=TICK_FEATURE_SCHEMA,
        stateStructType=_TICK_STATE,
        outputMode="append",
        timeoutConf="EventTimeTimeout",
    )


def price_volatility_batch(ticks: DataFrame, keep: int = 20, gap_seconds: int = 3600, ttl: int = 3600) -> DataFrame:
    """Batch form: population variance of the last ``keep`` prices in the session."""
    s = sessions(ticks, ["company_id"], "event_time", ["message_id"], gap_seconds)
    w = ordered(["company_id", "session"], ["event_time", "message_id"]).rowsBetween(-(keep - 1), 0)
    n = F.count("price").over(w)
    return s.select(
        "message_id", "company_id", "event_time",
        F.when(n >= 2, F.var_pop("price").over(w)).otherwise(F.lit(0.0)).alias("value"),
        F.lit(ttl).cast("bigint").alias("ttl_seconds"),
    )


def volume_surge_batch(ticks: DataFrame, keep: int = 9, gap_seconds: int = 7200, ttl: int = 3600) -> DataFrame:
    """Batch form: volume over the mean of up to ``keep`` previous volumes in the session."""
    s = sessions(ticks, ["company_id"], "event_time", ["message_id"], gap_seconds)
    w = ordered(["company_id", "session"], ["event_time", "message_id"]).rowsBetween(-keep, -1)
    m = F.avg("volume").over(w)
    return s.select(
        "message_id", "company_id", "event_time",
        F.when(m.isNotNull() & (m != 0), F.col("volume") / m).otherwise(F.lit(1.0)).alias("value"),
        F.lit(ttl).cast("bigint").alias("ttl_seconds"),
    )


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("company_id", T.StringType()),
        T.StructField("fired_at", T.TimestampNTZType()),
        T.StructField("value", T.DoubleType()),
    ]
)

_ALERT_STATE = T.StructType([T.StructField("last_fired_us", T.LongType())])


def _cooldown_processor(cooldowns_us: dict[str, int]):
    micros = _micros_fn()

    def run(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rule = key[0]
        cooldown = cooldowns_us[rule]
        last = state.get[0] if state.exists else None
        batch = pd.concat(list(pdfs), ignore_index=True)
        if batch.empty:
            return
        batch = batch.sort_values(["feature_ts", "written_at"], kind="mergesort")
        fired = []
        for t, v, ts in zip(micros(batch["feature_ts"]), batch["feature_value"], batch["feature_ts"]):
            if last is None or t - last >= cooldown:
                fired.append((ts, float(v)))
                last = int(t)
        if last is not None:
            state.update((last,))
            state.setTimeoutTimestamp(max(last // 1000 + cooldown // 1000, state.getCurrentWatermarkMs() + 1))
        if fired:
            yield pd.DataFrame(
                {
                    "rule": rule,
                    "company_id": key[1],
                    "fired_at": [f[0] for f in fired],
                    "value": [f[1] for f in fired],
                }
            )

    return run


def breaches(features: DataFrame, rules: list[tuple[str, str, float, int]]) -> DataFrame:
    """Feature rows that breach a rule: (rule, company_id, feature_ts, written_at, feature_value)."""
    parts = None
    for name, feature, threshold, _ in rules:
        hit = features.where((F.col("feature_name") == feature) & (F.col("feature_value") > threshold)).select(
            F.lit(name).alias("rule"), "company_id", "feature_ts", "written_at", "feature_value", *(
                ["wm"] if "wm" in features.columns else []
            )
        )
        parts = hit if parts is None else parts.unionByName(hit)
    return parts


def stateful_cooldown(breach_rows: DataFrame, rules: list[tuple[str, str, float, int]]) -> DataFrame:
    """Fire each (rule, company) breach unless it lies within the rule's cooldown of the last firing."""
    cooldowns = {name: int(cd) * 1_000_000 for name, _, _, cd in rules}
    return breach_rows.groupBy("rule", "company_id").applyInPandasWithState(
        _cooldown_processor(cooldowns),
        outputStructType=ALERT_SCHEMA,
        stateStructType=_ALERT_STATE,
        outputMode="append",
        timeoutConf="EventTimeTimeout",
    )


def _cooldown_batch(cooldowns_us: dict[str, int]):
    micros = _micros_fn()

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        rule = pdf["rule"].iloc[0]
        cooldown = cooldowns_us[rule]
        pdf = pdf.sort_values(["feature_ts", "written_at"], kind="mergesort")
        last = None
        keep = []
        for t in micros(pdf["feature_ts"]):
            ok = last is None or t - last >= cooldown
            keep.append(ok)
            if ok:
                last = int(t)
        got = pdf[keep]
        return pd.DataFrame(
            {"rule": got["rule"], "company_id": got["company_id"], "fired_at": got["feature_ts"], "value": got["feature_value"]}
        )

    return fold


def cooldown_batch(breach_rows: DataFrame, rules: list[tuple[str, str, float, int]]) -> DataFrame:
    """Batch form of the cooldown: a fold per (rule, company, burst).

    Breaches more than a cooldown apart share no state, so each burst of
    close breaches is folded on its own.
    """
    cooldown_s = {name: int(cd) for name, _, _, cd in rules}
    parts = None
    for name, secs in cooldown_s.items():
        part = sessions(
            breach_rows.where(F.col("rule") == name), ["rule", "company_id"], "feature_ts", ["written_at"], secs,
            name="burst", split_at_gap=True,
        )
        parts = part if parts is None else parts.unionByName(part)
    cooldowns = {k: v * 1_000_000 for k, v in cooldown_s.items()}
    return parts.groupBy("rule", "company_id", "burst").applyInPandas(_cooldown_batch(cooldowns), schema=ALERT_SCHEMA)
