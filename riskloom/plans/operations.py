"""Operational analytics over the API request log and the service's own log.

Request metrics, the system health score, a replay of the per-client rate
limit, and rollups of the service's health checks and background jobs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.ratios import clamp
from riskloom.functions.timecols import seconds_between
from riskloom.operators.versions import combine_single_rows, latest_per_key
from riskloom.operators.windows import ordered, sessions
from riskloom.sources.tables import read_table


def is_error() -> F.Column:
    """An HTTP status of 400 or above."""
    return F.col("status_code") >= 400


def request_metrics(spark: SparkSession, base_dir: str, recent: int = 1000) -> DataFrame:
    """Per endpoint: calls, errors, rates, mean latency of the last calls, throughput.

    The "last ``recent`` calls" filter is a ranked window with a limit, which
    Spark plans as a per-partition group limit before the shuffle, so only
    ``recent`` rows per endpoint and partition cross the network.
    """
    req = read_table(spark, base_dir, "api_requests", ["request_id", "endpoint", "status_code", "duration_ms", "requested_at"])
    totals = req.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_error()).alias("errors"),
        F.min("requested_at").alias("_first"),
        F.max("requested_at").alias("_last"),
    )
    rn = F.row_number().over(ordered(["endpoint"], [F.col("requested_at").desc(), F.col("request_id").desc()]))
    latest = req.select("endpoint", "duration_ms", rn.alias("rn")).where(F.col("rn") <= recent)
    latency = latest.groupBy("endpoint").agg(F.avg("duration_ms").alias("mean_latency_ms"))
    minutes = seconds_between(F.col("_first"), F.col("_last")) / 60.0
    out = totals.join(latency, "endpoint", "left")
    return out.select(
        "endpoint",
        "requests",
        "errors",
        (F.col("errors") / F.col("requests")).alias("error_rate"),
        (1.0 - F.col("errors") / F.col("requests")).alias("success_rate"),
        "mean_latency_ms",
        F.when(minutes > 0, F.col("requests") / minutes).alias("per_minute"),
    )


REQUEST_METRICS_SQL = """
WITH t AS (
  SELECT endpoint, count(*) AS requests, count(*) FILTER (WHERE status_code >= 400) AS errors,
    min(requested_at) AS f, max(requested_at) AS l
  FROM api_requests GROUP BY endpoint
), r AS (
  SELECT endpoint, duration_ms, row_number() OVER (PARTITION BY endpoint ORDER BY requested_at DESC, request_id DESC) AS rn FROM api_requests
), m AS (SELECT endpoint, avg(duration_ms) AS mean_latency_ms FROM r WHERE rn <= 1000 GROUP BY endpoint)
SELECT endpoint, requests, errors, errors / requests AS error_rate, 1 - errors / requests AS success_rate, mean_latency_ms,
  CASE WHEN l > f THEN requests / ((epoch_us(l) - epoch_us(f)) / 6e7) END AS per_minute
FROM t LEFT JOIN m USING (endpoint)
"""


def system_health_score(spark: SparkSession, base_dir: str, recent: int = 1000) -> DataFrame:
    """One health score from the overall error rate and recent mean latency."""
    req = read_table(spark, base_dir, "api_requests", ["request_id", "status_code", "duration_ms", "requested_at"])
    overall = req.agg(F.avg(F.when(is_error(), 1.0).otherwise(0.0)).alias("error_rate"))
    # A distributed top-k: each partition keeps its best `recent` rows.
    last = req.orderBy(F.col("requested_at").desc(), F.col("request_id").desc()).limit(recent)
    latency = last.agg(F.avg("duration_ms").alias("latency_ms"))
    both = combine_single_rows(overall, latency)
    er, lat = F.col("error_rate"), F.col("latency_ms")
    penalty = F.when(er > 0.05, er).otherwise(0.0) + F.when(lat > 1000, lat / 5000.0).otherwise(0.0)
    return both.select("error_rate", "latency_ms", clamp(1.0 - penalty, 0.0, 1.0).alias("score"))


SYSTEM_HEALTH_SCORE_SQL = """
WITH e AS (SELECT avg(CASE WHEN status_code >= 400 THEN 1.0 ELSE 0.0 END) AS error_rate FROM api_requests),
l AS (SELECT avg(duration_ms) AS latency_ms FROM (SELECT duration_ms FROM api_requests ORDER BY requested_at DESC, request_id DESC LIMIT 1000))
SELECT error_rate, latency_ms,
  greatest(0.0, least(1.0, 1 - (CASE WHEN error_rate > 0.05 THEN error_rate ELSE 0 END) - (CASE WHEN latency_ms > 1000 THEN latency_ms / 5000 ELSE 0 END))) AS score
FROM e, l
"""

_ADMIT_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("admitted", T.BooleanType()),
    ]
)


def _admit_burst(limit: int, window_us: int):
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["requested_at", "request_id"], kind="mergesort")
        times = pdf["requested_at"].astype("datetime64[us]").astype("int64").to_numpy()
        # Earlier requests of any kind inside each request's window: when
        # none ever reaches the limit, every request is admitted and the
        # sequential replay is not needed.
        earlier = np.arange(len(times)) - np.searchsorted(times, times - window_us, side="right")
        if (earlier < limit).all():
            admitted = [True] * len(times)
        else:
            admitted = []
            kept: list[int] = []
            head = 0
            for t in times:
                while head < len(kept) and kept[head] <= t - window_us:
                    head += 1
                ok = len(kept) - head < limit
                admitted.append(ok)
                if ok:
                    kept.append(t)
        out = pdf[["request_id", "client_id", "requested_at"]].copy()
        out["admitted"] = admitted
        return out

    return fold


def rate_limit_replay(requests: DataFrame, limit: int = 100, window_seconds: int = 60) -> DataFrame:
    """Which requests a per-client sliding one-minute limit would admit.

    A request is admitted when fewer than ``limit`` admitted requests of its
    client lie in the preceding window. Requests of a client separated by
    more than the window share no state, so each (client, burst) stands for
    itself. A burst of at most ``limit`` requests is admitted whole; only larger
    ones are replayed, each in a pandas fold.
    """
    bursts = sessions(
        requests.select("request_id", "client_id", "requested_at"),
        ["client_id"], "requested_at", ["request_id"], window_seconds, name="burst",
    )
    sized = bursts.withColumn("_size", F.count("*").over(Window.partitionBy("client_id", "burst")))
    replayed = sized.where(F.col("_size") > limit).groupBy("client_id", "burst").applyInPandas(
        _admit_burst(limit, window_seconds * 1_000_000), schema=_ADMIT_SCHEMA
    )
    known = [F.col(f.name).cast(f.dataType).alias(f.name) for f in _ADMIT_SCHEMA if f.name != "admitted"]
    whole = sized.where(F.col("_size") <= limit).select(*known, F.lit(True).alias("admitted"))
    return whole.unionByName(replayed)


def request_rate_limit(spark: SparkSession, base_dir: str, limit: int = 100) -> DataFrame:
    """Replay of the per-client one-minute rate limit over the request log."""
    req = read_table(spark, base_dir, "api_requests", ["request_id", "client_id", "requested_at"])
    return rate_limit_replay(req, limit)


def health_rounds(log: DataFrame) -> DataFrame:
    """Each round of health checks with its overall status and the share of healthy components.

    A component probed again in a round counts with its last probe. Overall: healthy when
    every component is, degraded when more than half are, otherwise unhealthy.
    """
    checks = log.where(F.col("kind") == "health_check").select(
        "run_id", "name", "started_at", F.lower(F.trim("status")).alias("status"), "response_ms", "logged_at", "entry_id"
    )
    last = latest_per_key(checks, ["run_id", "name"], ["logged_at", "entry_id"])
    rounds = last.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"),
        F.count("*").alias("components"),
        *[F.count_if(F.col("status") == s).alias(s) for s in ("healthy", "degraded", "unhealthy")],
        F.avg("response_ms").alias("mean_response_ms"),
    )
    overall = (
        F.when(F.col("healthy") == F.col("components"), "healthy")
        .when(F.col("healthy") * 2 > F.col("components"), "degraded")
        .otherwise("unhealthy")
    )
    return rounds.withColumns({"score": F.col("healthy") / F.col("components"), "status": overall})


def component_health_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall health at every check of the service's components."""
    return health_rounds(read_table(spark, base_dir, "operations_log"))


COMPONENT_HEALTH_ROLLUP_SQL = """
WITH last AS (
  SELECT run_id, name, min(started_at) AS started_at, lower(trim(arg_max(status, (logged_at, entry_id)))) AS status,
    arg_max_null(response_ms, (logged_at, entry_id)) AS response_ms
  FROM operations_log WHERE kind = 'health_check' GROUP BY run_id, name
), r AS (
  SELECT run_id, min(started_at) AS started_at, count(*) AS components, count(*) FILTER (WHERE status = 'healthy') AS healthy,
    count(*) FILTER (WHERE status = 'degraded') AS degraded, count(*) FILTER (WHERE status = 'unhealthy') AS unhealthy,
    avg(response_ms) AS mean_response_ms FROM last GROUP BY run_id
)
SELECT *, healthy / components AS score,
  CASE WHEN healthy = components THEN 'healthy' WHEN healthy > components / 2 THEN 'degraded' ELSE 'unhealthy' END AS status
FROM r
"""


def job_totals(log: DataFrame) -> DataFrame:
    """Per job type: runs by their last logged state, what they processed, and how long finished ones took.

    A run that failed and was completed later counts as completed; one that never ended, as running.
    """
    runs = latest_per_key(
        log.where(F.col("kind") == "job").select(
            F.col("name").alias("job_type"), "run_id", F.lower(F.trim("status")).alias("status"), "started_at", "ended_at",
            "records_processed", "features_generated", "logged_at", "entry_id",
        ),
        ["job_type", "run_id"], ["logged_at", "entry_id"],
    )
    return runs.groupBy("job_type").agg(
        F.count("*").alias("runs"),
        *[F.count_if(F.col("status") == s).alias(s) for s in ("completed", "failed", "running")],
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("records_processed", "features_generated")],
        F.avg(seconds_between(F.col("started_at"), F.col("ended_at"))).alias("mean_duration_s"),
    )


def job_run_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Background jobs by type: runs, results and mean duration."""
    return job_totals(read_table(spark, base_dir, "operations_log"))


JOB_RUN_ROLLUP_SQL = """
WITH r AS (
  SELECT name AS job_type, run_id, unnest(arg_max(struct_pack(status := lower(trim(status)), started_at := started_at, ended_at := ended_at,
    records_processed := records_processed, features_generated := features_generated), (logged_at, entry_id)))
  FROM operations_log WHERE kind = 'job' GROUP BY name, run_id
)
SELECT job_type, count(*) AS runs, count(*) FILTER (WHERE status = 'completed') AS completed, count(*) FILTER (WHERE status = 'failed') AS failed,
  count(*) FILTER (WHERE status = 'running') AS running, coalesce(sum(records_processed), 0) AS records_processed,
  coalesce(sum(features_generated), 0) AS features_generated, avg((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS mean_duration_s
FROM r GROUP BY job_type
"""
