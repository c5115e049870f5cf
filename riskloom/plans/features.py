"""Feature-store jobs over the long feature log.

The log holds one row per write of (company, feature, timestamp). The
compacted store keeps one row per key, the latest write winning (ties: the
greater value, nulls losing). Filters on key columns (company, feature name,
feature time) are applied before compaction, where they reach the Parquet
scan; filters on other columns apply to the winning rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.timecols import ts_lit
from riskloom.operators.asof import latest_at_or_before
from riskloom.operators.versions import compact_log, latest_per_key
from riskloom.operators.ranking import value_cumulative
from riskloom.operators.windows import ordered, positions, trailing_by_blocks
from riskloom.sources.tables import read_table

KEY = ["company_id", "feature_name", "feature_ts"]
WRITE_ORDER = ["written_at", "feature_value"]
STORE_COLUMNS = ["company_id", "feature_name", "feature_ts", "feature_value", "source", "ttl_seconds", "metadata", "written_at"]
REQUIRED_FEATURES = ("financial_inventory_turnover", "network_supplier_concentration")


def compact_features(
    log: DataFrame, columns: list[str] | None = None, cluster_by: list[str] | None = None
) -> DataFrame:
    """One row per (company, feature, timestamp): the latest write wins.

    ``cluster_by=["company_id", "feature_name"]`` lets a following
    per-series window reuse the compaction's partitioning.
    """
    cols = columns or STORE_COLUMNS
    need = list(dict.fromkeys([*KEY, *cols, "written_at", "feature_value"]))
    return compact_log(log.select(*need), KEY, WRITE_ORDER, cluster_by=cluster_by).select(*cols)


def append_and_compact(store: DataFrame, appended: DataFrame) -> DataFrame:
    """The compacted store after an append: compact(store + new rows).

    Equal to compacting the whole log at once, so it can run after every
    append on the stored, compacted table.
    """
    return compact_features(store.select(*STORE_COLUMNS).unionByName(appended.select(*STORE_COLUMNS)))


def feature_log_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The compacted feature store."""
    return compact_features(read_table(spark, base_dir, "feature_log"))


_COMPACTED_SQL = """
WITH compacted AS (
  SELECT company_id, feature_name, feature_ts,
    arg_max_null(feature_value, (written_at, feature_value IS NOT NULL, feature_value)) AS feature_value,
    arg_max_null(source, (written_at, feature_value IS NOT NULL, feature_value)) AS source,
    arg_max_null(ttl_seconds, (written_at, feature_value IS NOT NULL, feature_value)) AS ttl_seconds,
    arg_max_null(metadata, (written_at, feature_value IS NOT NULL, feature_value)) AS metadata,
    max(written_at) AS written_at
  FROM feature_log GROUP BY company_id, feature_name, feature_ts
)
"""

FEATURE_LOG_COMPACTION_SQL = _COMPACTED_SQL + "SELECT * FROM compacted"


def expires_at(ts: Column, ttl_seconds: Column) -> Column:
    """When a row's time-to-live runs out; null without a TTL."""
    return F.when(ttl_seconds.isNotNull(), F.timestamp_add("SECOND", ttl_seconds, ts))


def live_features(compacted: DataFrame, as_of: Column) -> DataFrame:
    """Rows written by ``as_of`` whose time-to-live has not run out at ``as_of``."""
    exp = expires_at(F.col("feature_ts"), F.col("ttl_seconds"))
    return compacted.where((F.col("feature_ts") <= as_of) & (exp.isNull() | (exp >= as_of))).withColumn("expires_at", exp)


def feature_ttl_expiry(spark: SparkSession, base_dir: str, as_of: str = "2024-06-29 12:00:00") -> DataFrame:
    """Live view of the feature store as of a time."""
    at = ts_lit(as_of)
    log = read_table(spark, base_dir, "feature_log").where(F.col("feature_ts") <= at)
    live = live_features(compact_features(log), at)
    return live.select("company_id", "feature_name", "feature_ts", "feature_value", "expires_at")


FEATURE_TTL_EXPIRY_SQL = _COMPACTED_SQL + """
SELECT company_id, feature_name, feature_ts, feature_value,
  CASE WHEN ttl_seconds IS NOT NULL THEN feature_ts + to_seconds(ttl_seconds) END AS expires_at
FROM compacted
WHERE feature_ts <= TIMESTAMP '2024-06-29 12:00:00'
  AND (ttl_seconds IS NULL OR feature_ts + to_seconds(ttl_seconds) >= TIMESTAMP '2024-06-29 12:00:00')
"""


def feature_range_scan(
    spark: SparkSession,
    base_dir: str,
    company_id: str = "QZVR",
    feature_name: str | None = None,
    source: str | None = None,
    end: str = "2024-06-30 00:00:00",
    start: str | None = None,
    limit: int = 1000,
    offset: int = 0,
) -> DataFrame:
    """Feature history of one company in a time range, newest first.

    One page of at most ``limit`` rows after skipping ``offset``; a page
    beyond the data is empty.
    """
    if not company_id:
        raise ValueError("company_id is required")
    hi = ts_lit(end)
    lo = ts_lit(start) if start else hi - F.expr("INTERVAL 30 DAYS")
    log = read_table(spark, base_dir, "feature_log").where(
        (F.col("company_id") == company_id) & (F.col("feature_ts") >= lo) & (F.col("feature_ts") <= hi)
    )
    if feature_name:
        log = log.where(F.col("feature_name") == feature_name)
    rows = compact_features(log)
    if source:
        rows = rows.where(F.col("source") == source)
    return (
        rows.select("company_id", "feature_name", "feature_ts", "feature_value", "source", "metadata")
        .orderBy(F.col("feature_ts").desc(), F.col("feature_name").asc())
        .offset(int(offset))
        .limit(limit)
    )


FEATURE_RANGE_SCAN_SQL = _COMPACTED_SQL + """
SELECT company_id, feature_name, feature_ts, feature_value, source, metadata FROM compacted
WHERE company_id = 'QZVR' AND feature_ts >= TIMESTAMP '2024-06-30 00:00:00' - INTERVAL 30 DAY
  AND feature_ts <= TIMESTAMP '2024-06-30 00:00:00'
ORDER BY feature_ts DESC, feature_name LIMIT 1000
"""


def daily_vectors(compacted: DataFrame) -> DataFrame:
    """Per (company, day): name -> value of the name's latest row that day.

    The per-day choice is a map-side combined ``max_by``; the map is then
    built from at most one entry per feature name.
    """
    per_name = compacted.groupBy("company_id", F.to_date("feature_ts").alias("day"), "feature_name").agg(
        F.max_by("feature_value", F.struct("feature_ts", "written_at")).alias("value")
    )
    return per_name.groupBy("company_id", "day").agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("value").isNotNull(), F.struct("feature_name", "value")))
        ).alias("features")
    )


def feature_vectors_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """One feature map per company and day."""
    compacted = compact_features(
        read_table(spark, base_dir, "feature_log"),
        ["company_id", "feature_name", "feature_ts", "feature_value", "written_at"],
    )
    vectors = daily_vectors(compacted).withColumn("n_features", F.size("features"))
    return vectors.where(F.col("n_features") > 0)


FEATURE_VECTORS_DAILY_SQL = _COMPACTED_SQL + """
, d AS (
  SELECT company_id, CAST(feature_ts AS DATE) AS day, feature_name,
    arg_max_null(feature_value, (feature_ts, written_at)) AS value
  FROM compacted GROUP BY ALL
)
SELECT company_id, day, map_from_entries(list((feature_name, value))) AS features, CAST(count(*) AS INTEGER) AS n_features
FROM d WHERE value IS NOT NULL GROUP BY company_id, day
"""


#: Parts into which the rows of one company are split before they are paired with its features.
SPINE_PARTS = 16


def vectors_as_of(spine: DataFrame, compacted: DataFrame, id_col: str, ts_col: str) -> DataFrame:
    """Point-in-time features: for each spine row and each feature of its company,
    the latest compacted row at or before the spine time, if still live then.

    An expired latest row gives no row; an older live value is not used.

    Every spine row becomes one row per feature that has a value by then and is not past its
    last expiry; the others cannot match and stay out of the lookup. Both sides of that join are dealt by company and a
    part of the times over all shuffle partitions. Merged by their small size before they grow,
    they would fill the memory of a few tasks.
    """
    dealt = (int(spine.sparkSession.conf.get("spark.sql.shuffle.partitions")), "company_id", "_part")
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPINE_PARTS - 1))).alias("_part")
    every = lambda end, times: F.when(F.count(times) == F.count("*"), end(times))
    exp = expires_at(F.col("feature_ts"), F.col("ttl_seconds"))
    spans = compacted.groupBy("company_id", "feature_name").agg(
        every(F.min, F.col("feature_ts")).alias("_since"), every(F.max, exp).alias("_until")
    )
    names = spans.select("*", parts).repartition(*dealt)
    part = F.pmod(F.xxhash64(ts_col), F.lit(SPINE_PARTS)).cast("int").alias("_part")
    rows = spine.select(id_col, "company_id", ts_col, part).repartition(*dealt)
    # A bound is null, and rules nothing out, if some value has no time or never expires.
    may_match = F.coalesce((F.col(ts_col) >= F.col("_since")) & (F.col(ts_col) <= F.col("_until")), F.lit(True))
    left = rows.join(names, ["company_id", "_part"]).where(may_match).drop("_part", "_since", "_until")
    matched = latest_at_or_before(
        left,
        compacted.select("company_id", "feature_name", "feature_ts", "written_at", "feature_value", "ttl_seconds"),
        keys=["company_id", "feature_name"],
        left_ts=ts_col,
        right_ts="feature_ts",
        right_tiebreak=["written_at"],
        payload=["feature_value", "ttl_seconds"],
        strict=False,
        out="f",
    )
    exp = expires_at(F.col("f.feature_ts"), F.col("f.ttl_seconds"))
    live = matched.where(F.col("f").isNotNull() & (exp.isNull() | (exp >= F.col(ts_col))))
    return live.select(
        id_col, "company_id", "feature_name", F.col("f.feature_ts").alias("feature_ts"), F.col("f.feature_value").alias("value")
    )


def feature_vector_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature's latest live value at each prediction's time."""
    preds = read_table(spark, base_dir, "predictions", ["prediction_id", "company_id", "prediction_ts"])
    compacted = compact_features(
        read_table(spark, base_dir, "feature_log"),
        ["company_id", "feature_name", "feature_ts", "feature_value", "ttl_seconds", "written_at"],
    )
    return vectors_as_of(preds, compacted, "prediction_id", "prediction_ts")


FEATURE_VECTOR_AS_OF_SQL = _COMPACTED_SQL + """
, m AS (
  SELECT p.prediction_id, p.company_id, c.feature_name, p.prediction_ts,
    arg_max_null(c.feature_ts, (c.feature_ts, c.written_at)) AS feature_ts,
    arg_max_null(c.feature_value, (c.feature_ts, c.written_at)) AS value,
    arg_max_null(c.ttl_seconds, (c.feature_ts, c.written_at)) AS ttl_seconds
  FROM predictions p JOIN compacted c ON c.company_id = p.company_id AND c.feature_ts <= p.prediction_ts
  GROUP BY p.prediction_id, p.company_id, c.feature_name, p.prediction_ts
)
SELECT prediction_id, company_id, feature_name, feature_ts, value FROM m
WHERE ttl_seconds IS NULL OR feature_ts + to_seconds(ttl_seconds) >= prediction_ts
"""


def _series(compacted: DataFrame) -> DataFrame:
    return compacted.where(F.col("feature_value").isNotNull()).select(
        "company_id", "feature_name", "feature_ts", "written_at", F.col("feature_value").alias("value")
    )


def _series_with_history(compacted: DataFrame, history: int, block_rows: int) -> DataFrame:
    """Non-null values with count, mean and std of the previous ``history`` values.

    Positions come from the distributed rank helper and the windows run in
    bounded blocks, so a very long (company, feature) series is not sorted
    in one task.
    """
    series = _series(compacted).withColumn(
        "_t", F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("feature_ts"))
    )
    placed = positions(series, ["company_id", "feature_name"], "_t")
    return trailing_by_blocks(placed, ["company_id", "feature_name"], "_pos", "value", history, block_rows)


def outliers(
    compacted: DataFrame, history: int = 30, min_history: int = 10, z_threshold: float = 2.5, block_rows: int = 100_000
) -> DataFrame:
    """Values far from the trailing history of their (company, feature) series."""
    s = _series_with_history(compacted, history, block_rows)
    z = (F.col("value") - F.col("mean")) / F.col("std")
    scored = s.where((F.col("n") >= min_history) & (F.col("std") > 0)).withColumn("z_score", z)
    flagged = scored.where(F.abs("z_score") > z_threshold)
    az = F.abs(F.col("z_score"))
    return flagged.select(
        "company_id", "feature_name", "feature_ts", "value",
        (F.col("mean") - z_threshold * F.col("std")).alias("expected_min"),
        (F.col("mean") + z_threshold * F.col("std")).alias("expected_max"),
        "z_score",
        F.when(az >= 4, "high").when(az >= 3, "medium").otherwise("low").alias("severity"),
    )


def feature_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistical outliers per company and feature against the trailing 30 values."""
    compacted = compact_features(
        read_table(spark, base_dir, "feature_log"), ["company_id", "feature_name", "feature_ts", "feature_value", "written_at"]
    )
    return outliers(compacted)


FEATURE_OUTLIERS_SQL = _COMPACTED_SQL + """
, s AS (
  SELECT company_id, feature_name, feature_ts, feature_value AS value,
    count(feature_value) OVER w AS n, avg(feature_value) OVER w AS mean, stddev_samp(feature_value) OVER w AS std
  FROM compacted WHERE feature_value IS NOT NULL
  WINDOW w AS (PARTITION BY company_id, feature_name ORDER BY feature_ts, written_at ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT company_id, feature_name, feature_ts, value, mean - 2.5 * std AS expected_min, mean + 2.5 * std AS expected_max,
  (value - mean) / std AS z_score,
  CASE WHEN abs((value - mean) / std) >= 4 THEN 'high' WHEN abs((value - mean) / std) >= 3 THEN 'medium' ELSE 'low' END AS severity
FROM s WHERE n >= 10 AND std > 0 AND abs((value - mean) / std) > 2.5
"""


def trend_breaks(compacted: DataFrame, window: int = 7, threshold: float = 0.4, block_rows: int = 100_000) -> DataFrame:
    """Values whose relative change to the mean of the previous ``window`` values exceeds ``threshold``."""
    s = _series_with_history(compacted, window, block_rows).withColumnRenamed("mean", "trailing_mean")
    change = (F.col("value") - F.col("trailing_mean")) / F.abs("trailing_mean")
    full = s.where((F.col("n") == window) & (F.col("trailing_mean") != 0)).withColumn("change", change)
    return full.where(F.abs("change") > threshold).select(
        "company_id", "feature_name", "feature_ts", "value", "trailing_mean", "change"
    )


def feature_trend_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend breaks: values far from the mean of their previous seven values."""
    compacted = compact_features(
        read_table(spark, base_dir, "feature_log"), ["company_id", "feature_name", "feature_ts", "feature_value", "written_at"]
    )
    return trend_breaks(compacted)


FEATURE_TREND_BREAKS_SQL = _COMPACTED_SQL + """
, s AS (
  SELECT company_id, feature_name, feature_ts, feature_value AS value, count(feature_value) OVER w AS n,
    avg(feature_value) OVER w AS trailing_mean
  FROM compacted WHERE feature_value IS NOT NULL
  WINDOW w AS (PARTITION BY company_id, feature_name ORDER BY feature_ts, written_at ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT company_id, feature_name, feature_ts, value, trailing_mean, (value - trailing_mean) / abs(trailing_mean) AS change
FROM s WHERE n = 7 AND trailing_mean <> 0 AND abs((value - trailing_mean) / abs(trailing_mean)) > 0.4
"""


def anomaly_rows(detected: DataFrame, anomaly_type: str) -> DataFrame:
    """Anomaly-table rows for detected outliers or trend breaks."""
    cols = set(detected.columns)
    details = F.to_json(
        F.struct(*[F.col(c) for c in ("expected_min", "expected_max", "trailing_mean", "change") if c in cols])
    )
    return detected.select(
        F.lit(anomaly_type).alias("anomaly_type"),
        (F.col("severity") if "severity" in cols else F.lit("medium")).alias("severity"),
        "company_id",
        "feature_name",
        "value",
        (F.col("expected_min") if "expected_min" in cols else F.lit(None).cast("double")).alias("expected_min"),
        (F.col("expected_max") if "expected_max" in cols else F.lit(None).cast("double")).alias("expected_max"),
        (F.col("z_score") if "z_score" in cols else F.lit(None).cast("double")).alias("z_score"),
        F.col("feature_ts").alias("detected_at"),
        details.alias("details"),
    )


def alert_rows(anomalies: DataFrame, severities: tuple[str, ...] = ("high",)) -> DataFrame:
    """System-alert rows raised for anomalies of the given severities."""
    raised = anomalies.where(F.col("severity").isin(*severities))
    return raised.select(
        F.lit("anomaly").alias("alert_type"),
        "severity",
        F.concat_ws(" ", F.lit("Anomaly in"), F.col("feature_name"), F.lit("for"), F.col("company_id")).alias("title"),
        F.format_string("%s value %.4f outside [%.4f, %.4f]", F.col("anomaly_type"), F.col("value"),
                        F.col("expected_min"), F.col("expected_max")).alias("message"),
        F.col("detected_at").alias("triggered_at"),
        F.col("details"),
    )


def detected_anomalies(compacted: DataFrame) -> DataFrame:
    """All anomalies of the store: statistical outliers and trend breaks."""
    return anomaly_rows(outliers(compacted), "statistical_outlier").unionByName(
        anomaly_rows(trend_breaks(compacted), "trend_break")
    )


def alerts_feed(
    spark: SparkSession,
    base_dir: str,
    severities: tuple[str, ...] = ("high", "medium", "low"),
    resolved: bool | None = None,
    limit: int = 50,
) -> DataFrame:
    """Anomaly alerts filtered by severity and resolved state, newest first.

    An anomaly is resolved when the feature's latest value is back inside the
    expected range (trend breaks: within 40 % of the trailing mean). Company
    names are joined on; an unknown company keeps a null name.
    """
    if not 1 <= int(limit) <= 100:
        raise ValueError("limit must be between 1 and 100")
    compacted = compact_features(
        read_table(spark, base_dir, "feature_log"), ["company_id", "feature_name", "feature_ts", "feature_value", "written_at"]
    )
    anomalies = detected_anomalies(compacted).where(F.col("severity").isin(*severities))
    latest = latest_per_key(
        compacted.where(F.col("feature_value").isNotNull()).select("company_id", "feature_name", "feature_ts", "feature_value"),
        ["company_id", "feature_name"], ["feature_ts"],
    ).select("company_id", "feature_name", F.col("feature_ts").alias("latest_ts"), F.col("feature_value").alias("latest_value"))
    withlatest = anomalies.join(latest, ["company_id", "feature_name"], "left")
    trailing = F.get_json_object("details", "$.trailing_mean").cast("double")
    back_in_range = F.when(
        F.col("anomaly_type") == "trend_break",
        F.abs(F.col("latest_value") - trailing) <= 0.4 * F.abs(trailing),
    ).otherwise(F.col("latest_value").between(F.col("expected_min"), F.col("expected_max")))
    state = withlatest.withColumn(
        "resolved", (F.col("latest_ts") > F.col("detected_at")) & F.coalesce(back_in_range, F.lit(False))
    )
    if resolved is not None:
        state = state.where(F.col("resolved") == F.lit(bool(resolved)))
    names = read_table(spark, base_dir, "company_info", ["company_id", "name"]).select("company_id", F.trim("name").alias("company_name"))
    out = state.join(names, "company_id", "left")
    return out.select(
        "anomaly_type", "severity", "company_id", "company_name", "feature_name", "value", "expected_min", "expected_max",
        "z_score", "detected_at", "resolved",
    ).orderBy(F.col("detected_at").desc(), "company_id", "feature_name", "anomaly_type").limit(int(limit))


def validate_vectors(compacted: DataFrame, required: tuple[str, ...] = REQUIRED_FEATURES) -> DataFrame:
    """Daily vectors with a validity flag and the first failing reason."""
    per_name = compacted.groupBy("company_id", F.to_date("feature_ts").alias("day"), "feature_name").agg(
        F.max_by("feature_value", F.struct("feature_ts", "written_at")).alias("value")
    )
    has = F.col("value").isNotNull()
    per_day = per_name.groupBy("company_id", "day").agg(
        F.count_if(has).cast("int").alias("n_features"),
        *[F.max(F.when(has & (F.col("feature_name") == r), 1).otherwise(0)).alias(f"_has_{i}") for i, r in enumerate(required)],
    )
    missing = None
    for i in range(len(required)):
        cond = F.col(f"_has_{i}") == 0
        missing = cond if missing is None else (missing | cond)
    reason = F.when(F.col("n_features") == 0, "empty_features").when(missing, "missing_required")
    return per_day.select("company_id", "day", "n_features", reason.isNull().alias("valid"), reason.alias("reason"))


def score_request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate daily feature vectors before scoring; invalid ones carry a reason."""
    compacted = compact_features(
        read_table(spark, base_dir, "feature_log"), ["company_id", "feature_name", "feature_ts", "feature_value", "written_at"]
    )
    return validate_vectors(compacted)


SCORE_REQUEST_VALIDATION_SQL = _COMPACTED_SQL + """
, d AS (
  SELECT company_id, CAST(feature_ts AS DATE) AS day, feature_name, arg_max_null(feature_value, (feature_ts, written_at)) AS value
  FROM compacted GROUP BY ALL
), v AS (
  SELECT company_id, day, CAST(count(value) AS INTEGER) AS n_features,
    max(CASE WHEN feature_name = 'financial_inventory_turnover' AND value IS NOT NULL THEN 1 ELSE 0 END) AS a,
    max(CASE WHEN feature_name = 'network_supplier_concentration' AND value IS NOT NULL THEN 1 ELSE 0 END) AS b
  FROM d GROUP BY company_id, day
)
SELECT company_id, day, n_features,
  n_features > 0 AND a = 1 AND b = 1 AS valid,
  CASE WHEN n_features = 0 THEN 'empty_features' WHEN a = 0 OR b = 0 THEN 'missing_required' END AS reason
FROM v
"""


# Feature families by name prefix, with a description of each.
FEATURE_FAMILIES = (
    ("financial_", "financial", "Ratios from filed financial statements"),
    ("network_", "network", "Supplier network structure and risk"),
    ("ts_", "time_series", "Price and volume indicators"),
    ("nlp_", "text", "News and filing text signals"),
    ("news_", "text", "News article scores"),
    ("sec_", "text", "Regulatory filing text features"),
    ("rt_", "real_time", "Features derived from live message streams"),
    ("batch_", "batch", "Features of the periodic all-company batch job"),
)


def feature_category(name: Column) -> Column:
    """The family of a feature name by its prefix; 'other' when none matches."""
    out = F.lit("other")
    for prefix, family, _ in reversed(FEATURE_FAMILIES):
        out = F.when(name.startswith(prefix), F.lit(family)).otherwise(out)
    return out


def feature_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature name in the store with its family, description, rows and time span."""
    log = read_table(spark, base_dir, "feature_log", ["feature_name", "feature_ts"])
    names = log.groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("rows"), F.min("feature_ts").alias("first_ts"), F.max("feature_ts").alias("last_ts")
    )
    described = spark.createDataFrame([(f, d) for _, f, d in FEATURE_FAMILIES], "category string, description string").dropDuplicates(["category"])
    return names.withColumn("category", feature_category(F.col("feature_name"))).join(
        F.broadcast(described), "category", "left"  # a fixed list of families
    )


def purge_expired(store: DataFrame, as_of: str) -> DataFrame:
    """The store without rows whose time-to-live ran out before ``as_of``.

    The result is written as the store's next version (a rewrite, as Parquet
    has no row deletes); rows without a TTL and future rows are kept.
    """
    exp = expires_at(F.col("feature_ts"), F.col("ttl_seconds"))
    return store.where(exp.isNull() | (exp >= ts_lit(as_of)))


def feature_history(
    spark: SparkSession,
    base_dir: str,
    company_id: str | None = None,
    feature_name: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Every stored value with the time it was the live one, and its change from the value before.

    A value ends with its time-to-live or with the next value, whichever comes first.
    ``start`` and ``end`` (inclusive) choose rows by feature time and change none.
    """
    log = read_table(spark, base_dir, "feature_log", [*KEY, "feature_value", "ttl_seconds", "written_at"])
    if company_id is not None:
        log = log.where(F.col("company_id") == company_id)
    if feature_name is not None:
        log = log.where(F.col("feature_name") == feature_name)
    series = ["company_id", "feature_name"]
    current = compact_features(log, [*KEY, "feature_value", "ttl_seconds"], cluster_by=series)
    w = ordered(series, ["feature_ts"])
    until = F.least(expires_at(F.col("feature_ts"), F.col("ttl_seconds")), F.lead("feature_ts").over(w))
    history = current.select(
        *series, F.col("feature_ts").alias("valid_from"), until.alias("valid_to"), F.col("feature_value").alias("value"),
        (F.col("feature_value") - F.lag("feature_value").over(w)).alias("change"),
    )
    if start is not None:
        history = history.where(F.col("valid_from") >= ts_lit(start))
    if end is not None:
        history = history.where(F.col("valid_from") <= ts_lit(end))
    return history


FEATURE_HISTORY_SQL = _COMPACTED_SQL + """
SELECT company_id, feature_name, feature_ts AS valid_from,
  least(feature_ts + to_seconds(ttl_seconds), lead(feature_ts) OVER w) AS valid_to, feature_value AS value,
  feature_value - lag(feature_value) OVER w AS change
FROM compacted WINDOW w AS (PARTITION BY company_id, feature_name ORDER BY feature_ts)
"""


def value_drift(values: DataFrame, train_end: str) -> DataFrame:
    """Per feature and month from ``train_end`` on, how far its values (feature_name, feature_ts, value) have moved since before.

    ``shift`` is the greatest difference between the shares of both sets that lie at or under
    any number. It is reached at a value of the month or just below one, so only there
    are the running counts compared.
    """
    trained = F.col("feature_ts") < ts_lit(train_end)
    month = F.to_date(F.date_trunc("month", "feature_ts")).alias("month")
    known = values.select("feature_name", "value", trained.cast("long").alias("training"), F.when(~trained, month).alias("month"))
    live = known.where("month is not null").select("feature_name", "month", "value", F.lit(1).alias("live"))
    below = value_cumulative(known, "value", ["training"], ["feature_name"])
    within = value_cumulative(live, "value", ["live"], ["feature_name", "month"])
    totals = known.groupBy("feature_name").agg(F.sum("training").alias("training_values"))
    months = live.groupBy("feature_name", "month").agg(F.count("*").alias("live_values"))
    points = within.join(below, ["feature_name", "value"]).join(totals, "feature_name").join(months, ["feature_name", "month"])
    of_live, of_training = F.col("live_values"), F.nullif("training_values", F.lit(0))
    here = F.abs(F.col("cum_live") / of_live - F.col("cum_training") / of_training)
    under = F.abs((F.col("cum_live") - F.col("live")) / of_live - (F.col("cum_training") - F.col("training")) / of_training)
    return points.groupBy("feature_name", "month", "live_values", "training_values").agg(F.max(F.greatest(here, under)).alias("shift"))


def feature_drift_report(spark: SparkSession, base_dir: str, train_end: str = "2024-01-01") -> DataFrame:
    """How far each feature's values of a month lie from those the model was trained on."""
    current = compact_features(read_table(spark, base_dir, "feature_log"), [*KEY, "feature_value"])
    values = current.where("feature_value is not null").withColumnRenamed("feature_value", "value")
    return value_drift(values, f"{train_end} 00:00:00")


FEATURE_DRIFT_REPORT_SQL = _COMPACTED_SQL + """
, v AS (SELECT feature_name, feature_value AS x, feature_ts < TIMESTAMP '2024-01-01' AS old, date_trunc('month', feature_ts) AS m FROM compacted WHERE feature_value IS NOT NULL),
t AS (SELECT feature_name, list(x) FILTER (WHERE old) AS train FROM v GROUP BY ALL),
l AS (SELECT feature_name, m, list(x) AS live FROM v WHERE NOT old GROUP BY ALL)
SELECT feature_name, CAST(m AS DATE) AS month, len(live) AS live_values, coalesce(len(train), 0) AS training_values,
  CASE WHEN len(train) > 0 THEN list_max(list_transform(live || train,
    lambda p: abs(len(list_filter(live, lambda q: q <= p)) / len(live) - len(list_filter(train, lambda q: q <= p)) / len(train)))) END AS shift
FROM l JOIN t USING (feature_name)
"""
