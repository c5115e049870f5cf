"""Evaluation of stored guidance-miss probabilities against realised misses.

The scored set pairs each earnings call whose guidance and actual EPS are
known with its company's latest prediction made strictly before the call.
The label is a guidance miss: actual EPS below the guidance mid-point by more
than 5 % of the mid-point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators import metrics
from riskloom.operators.asof import latest_at_or_before
from riskloom.sources.tables import read_table


def guidance_mid(low: str, high: str):
    """Mid-point of a guidance range."""
    return (F.col(low) + F.col(high)) / 2.0


def miss_flag(mid, actual):
    """Actual below the mid-point by more than 5 % of |mid|."""
    return (mid - actual) > F.lit(0.05) * F.abs(mid)


def labelled_calls(calls: DataFrame) -> DataFrame:
    """Calls with a known outcome and their 0/1 guidance-miss label ``y``."""
    known = calls.where(
        F.col("actual_eps").isNotNull()
        & F.col("guidance_eps_low").isNotNull()
        & F.col("guidance_eps_high").isNotNull()
    )
    mid = guidance_mid("guidance_eps_low", "guidance_eps_high")
    return known.select(
        "call_id",
        "company_id",
        "call_date",
        F.when(miss_flag(mid, F.col("actual_eps")), 1).otherwise(0).alias("y"),
    )


def scored_calls(calls: DataFrame, predictions: DataFrame) -> DataFrame:
    """Each labelled call with its company's latest prediction before the call.

    Ties on prediction time go to the greatest prediction_id. Calls without
    an earlier prediction are dropped.
    """
    labelled = labelled_calls(calls)
    preds = predictions.select(
        "company_id", "prediction_ts", "prediction_id", "guidance_miss_probability", "confidence", "model_version"
    )
    matched = latest_at_or_before(
        labelled,
        preds,
        keys=["company_id"],
        left_ts="call_date",
        right_ts="prediction_ts",
        right_tiebreak=["prediction_id"],
        payload=["prediction_id", "guidance_miss_probability", "confidence", "model_version"],
        strict=True,
        out="p",
    )
    return matched.where(F.col("p").isNotNull()).select(
        "call_id",
        "company_id",
        "call_date",
        "y",
        F.col("p.guidance_miss_probability").alias("score"),
        F.col("p.confidence").alias("confidence"),
        F.col("p.model_version").alias("model_version"),
        F.col("p.prediction_id").alias("prediction_id"),
    )


def scored_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled calls with their company's latest prediction before the call."""
    calls = read_table(
        spark, base_dir, "earnings_calls",
        ["call_id", "company_id", "call_date", "guidance_eps_low", "guidance_eps_high", "actual_eps"],
    )
    preds = read_table(spark, base_dir, "predictions")
    return scored_calls(calls, preds)


SCORED_SET_SQL = """
WITH calls AS (
  SELECT call_id, company_id, call_date,
    CASE WHEN (guidance_eps_low + guidance_eps_high) / 2 - actual_eps > 0.05 * abs((guidance_eps_low + guidance_eps_high) / 2) THEN 1 ELSE 0 END AS y
  FROM earnings_calls WHERE actual_eps IS NOT NULL AND guidance_eps_low IS NOT NULL AND guidance_eps_high IS NOT NULL
), scored AS (
  SELECT c.call_id, c.company_id, c.y,
    arg_max_null(p.guidance_miss_probability, (p.prediction_ts, p.prediction_id)) AS score,
    arg_max_null(p.confidence, (p.prediction_ts, p.prediction_id)) AS confidence,
    arg_max_null(p.model_version, (p.prediction_ts, p.prediction_id)) AS model_version
  FROM calls c JOIN predictions p ON p.company_id = c.company_id AND p.prediction_ts < c.call_date
  GROUP BY c.call_id, c.company_id, c.y
)
"""


def classification_metrics(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion matrix and threshold metrics (positive when score > threshold)."""
    report = metrics.classification_report(scored_set(spark, base_dir), threshold)
    return report.select(
        "n", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1", "specificity", "npv"
    )


CLASSIFICATION_METRICS_SQL = SCORED_SET_SQL + """
, c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE score > 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE score > 0.5 AND y = 0) AS fp,
    count(*) FILTER (WHERE score <= 0.5 AND y = 0) AS tn, count(*) FILTER (WHERE score <= 0.5 AND y = 1) AS fn
  FROM scored
), m AS (
  SELECT *, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS accuracy,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
    CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS specificity,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS npv
  FROM c
)
SELECT n, tp, fp, tn, fn, accuracy, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1, specificity, npv
FROM m
"""


def auc_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank-sum AUC of the stored probabilities, ties counted half."""
    return metrics.auc(scored_set(spark, base_dir)).select(
        "auc", F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint")
    )


_AVG_RANK_AUC = """
  SELECT {by} CASE WHEN sum(y) > 0 AND sum(1 - y) > 0
      THEN (sum(CASE WHEN y = 1 THEN r END) - sum(y) * (sum(y) + 1) / 2.0) / (sum(y) * sum(1 - y)) ELSE 0 END AS auc,
    CAST(sum(y) AS BIGINT) AS n_pos, CAST(sum(1 - y) AS BIGINT) AS n_neg
  FROM (SELECT *, (rank() OVER (PARTITION BY {part} ORDER BY score) * 2 + count(*) OVER (PARTITION BY {part}, score) - 1) / 2.0 AS r FROM {src}) t
"""

AUC_SCORE_SQL = SCORED_SET_SQL + """
SELECT coalesce(max(auc), 0.0) AS auc, coalesce(max(n_pos), 0) AS n_pos, coalesce(max(n_neg), 0) AS n_neg FROM (
""" + _AVG_RANK_AUC.format(by="", part="1", src="scored") + ")"


def roc_curve_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC curve points at every distinct score plus the origin."""
    return metrics.roc_points(scored_set(spark, base_dir))


ROC_CURVE_POINTS_SQL = SCORED_SET_SQL + """
, tot AS (SELECT sum(y) AS p, sum(1 - y) AS n FROM scored)
SELECT NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT s.score AS threshold,
  CASE WHEN tot.n > 0 THEN (SELECT count(*) FROM scored x WHERE x.score >= s.score AND x.y = 0) / tot.n ELSE 0 END,
  CASE WHEN tot.p > 0 THEN (SELECT count(*) FROM scored x WHERE x.score >= s.score AND x.y = 1) / tot.p ELSE 0 END
FROM (SELECT DISTINCT score FROM scored) s, tot
"""


def precision_recall_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision-recall points at every distinct score and the average precision."""
    return metrics.precision_recall_points(scored_set(spark, base_dir))


PRECISION_RECALL_CURVE_SQL = SCORED_SET_SQL + """
, tot AS (SELECT sum(y) AS p FROM scored),
pts AS (
  SELECT s.score AS threshold,
    (SELECT count(*) FROM scored x WHERE x.score >= s.score AND x.y = 1) AS tp,
    (SELECT count(*) FROM scored x WHERE x.score >= s.score) AS pp,
    (SELECT count(*) FROM scored x WHERE x.score = s.score AND x.y = 1) AS pos_at
  FROM (SELECT DISTINCT score FROM scored) s
)
SELECT threshold, CASE WHEN pp > 0 THEN tp / pp ELSE 0 END AS precision,
  CASE WHEN tot.p > 0 THEN tp / tot.p ELSE 0 END AS recall,
  sum(CASE WHEN tot.p > 0 AND pp > 0 THEN pos_at / tot.p * tp / pp ELSE 0 END) OVER () AS average_precision
FROM pts, tot
"""


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics at thresholds 0.1 .. 0.9 and the threshold with the best F1."""
    return metrics.threshold_sweep(scored_set(spark, base_dir))


THRESHOLD_SWEEP_SQL = SCORED_SET_SQL + """
, g AS (
  SELECT t.threshold, count(*) AS n,
    count(*) FILTER (WHERE score > t.threshold AND y = 1) AS tp,
    count(*) FILTER (WHERE score > t.threshold AND y = 0) AS fp,
    count(*) FILTER (WHERE score <= t.threshold AND y = 1) AS fn
  FROM scored, (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS threshold) t
  GROUP BY t.threshold
), k AS (
  SELECT threshold, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall, tp + fp AS positives
  FROM g WHERE tp + fp > 0 AND tp + fp < n
), f AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM k
)
SELECT threshold, precision, recall, f1, positives,
  threshold = first(threshold ORDER BY f1 DESC, threshold) OVER () AS is_best
FROM f
"""


def calibration_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reliability table over ten probability bins."""
    return metrics.calibration_bins(scored_set(spark, base_dir)).select(
        "bin", "count", "mean_predicted", "observed", "gap", "mean_abs_gap", "well_calibrated"
    )


CALIBRATION_BINS_SQL = SCORED_SET_SQL + """
, b AS (
  SELECT least(CAST(floor(score * 10) AS INTEGER), 9) AS bin, count(*) AS count, avg(score) AS mean_predicted, avg(y) AS observed
  FROM scored WHERE score >= 0 AND score <= 1 GROUP BY 1
)
SELECT *, abs(mean_predicted - observed) AS gap, avg(abs(mean_predicted - observed)) OVER () AS mean_abs_gap,
  avg(abs(mean_predicted - observed)) OVER () < 0.1 AS well_calibrated
FROM b
"""


def sector_evaluation(spark: SparkSession, base_dir: str, min_rows: int = 5) -> DataFrame:
    """AUC and threshold metrics per company sector, for sectors with enough calls."""
    scored = scored_set(spark, base_dir)
    companies = read_table(spark, base_dir, "company_info", ["company_id", "sector"])
    with_sector = scored.join(companies, "company_id", "left").withColumn(
        "sector", F.coalesce(F.lower(F.trim("sector")), F.lit("unknown"))
    )
    counts = metrics.classification_report(with_sector, 0.5, ["sector"]).where(F.col("n") >= min_rows)
    aucs = metrics.auc(with_sector, ["sector"])
    return counts.join(aucs, "sector").select("sector", "n", "auc", "accuracy", "precision", "recall", "f1")


SECTOR_EVALUATION_SQL = SCORED_SET_SQL + """
, s AS (SELECT scored.*, coalesce(lower(trim(ci.sector)), 'unknown') AS sector FROM scored LEFT JOIN company_info ci USING (company_id)),
a AS (""" + _AVG_RANK_AUC.format(by="sector,", part="sector", src="s") + """ GROUP BY sector),
c AS (
  SELECT sector, count(*) AS n,
    count(*) FILTER (WHERE score > 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE score > 0.5 AND y = 0) AS fp,
    count(*) FILTER (WHERE score <= 0.5 AND y = 0) AS tn, count(*) FILTER (WHERE score <= 0.5 AND y = 1) AS fn
  FROM s GROUP BY sector HAVING count(*) >= 5
), m AS (
  SELECT *, (tp + tn) / n AS accuracy, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c
)
SELECT sector, n, a.auc, accuracy, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM m JOIN a USING (sector)
"""


def confidence_band_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Threshold metrics per prediction-confidence band."""
    scored = scored_set(spark, base_dir).where(F.col("confidence").isNotNull())
    c = F.col("confidence")
    band = (
        F.when((c >= 0) & (c < 0.6), "low")
        .when((c >= 0.6) & (c < 0.8), "medium")
        .when((c >= 0.8) & (c <= 1.0), "high")
    )
    banded = scored.withColumn("band", band).where(F.col("band").isNotNull())
    report = metrics.classification_report(banded, 0.5, ["band"])
    means = banded.groupBy("band").agg(F.avg("confidence").alias("mean_confidence"))
    return report.join(means, "band").select(
        "band", "n", "mean_confidence", "accuracy", "precision", "recall", "f1"
    )


CONFIDENCE_BAND_EVALUATION_SQL = SCORED_SET_SQL + """
, b AS (
  SELECT *, CASE WHEN confidence >= 0 AND confidence < 0.6 THEN 'low' WHEN confidence >= 0.6 AND confidence < 0.8 THEN 'medium'
    WHEN confidence >= 0.8 AND confidence <= 1.0 THEN 'high' END AS band
  FROM scored WHERE confidence IS NOT NULL
), c AS (
  SELECT band, count(*) AS n, avg(confidence) AS mean_confidence,
    count(*) FILTER (WHERE score > 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE score > 0.5 AND y = 0) AS fp,
    count(*) FILTER (WHERE score <= 0.5 AND y = 0) AS tn, count(*) FILTER (WHERE score <= 0.5 AND y = 1) AS fn
  FROM b WHERE band IS NOT NULL GROUP BY band
), m AS (
  SELECT *, (tp + tn) / n AS accuracy, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c
)
SELECT band, n, mean_confidence, accuracy, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM m
"""


def model_version_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics per model version and the best version for each metric."""
    scored = scored_set(spark, base_dir)
    report = metrics.classification_report(scored, 0.5, ["model_version"])
    aucs = metrics.auc(scored, ["model_version"])
    per_version = report.join(aucs, "model_version").select(
        "model_version", "auc", "accuracy", "precision", "recall", "f1"
    )
    long = per_version.unpivot(
        ["model_version"], ["auc", "accuracy", "precision", "recall", "f1"], "metric", "value"
    )
    best = long.groupBy("metric").agg(
        F.min_by(F.struct("model_version", "value"), F.struct(-F.col("value"), F.col("model_version"))).alias("b"),
        F.count(F.lit(1)).cast("int").alias("versions"),
    )
    return best.select("metric", F.col("b.model_version").alias("best_version"), F.col("b.value").alias("value"), "versions")


MODEL_VERSION_COMPARISON_SQL = SCORED_SET_SQL + """
, a AS (""" + _AVG_RANK_AUC.format(by="model_version,", part="model_version", src="scored") + """ GROUP BY model_version),
c AS (
  SELECT model_version, count(*) AS n,
    count(*) FILTER (WHERE score > 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE score > 0.5 AND y = 0) AS fp,
    count(*) FILTER (WHERE score <= 0.5 AND y = 0) AS tn, count(*) FILTER (WHERE score <= 0.5 AND y = 1) AS fn
  FROM scored GROUP BY model_version
), m AS (
  SELECT model_version, (tp + tn) / n AS accuracy, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c
), v AS (
  SELECT model_version, a.auc, accuracy, precision, recall,
    CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
  FROM m JOIN a USING (model_version)
), l AS (UNPIVOT v ON auc, accuracy, precision, recall, f1 INTO NAME metric VALUE value)
SELECT metric, first(model_version ORDER BY value DESC, model_version) AS best_version, max(value) AS value,
  CAST(count(*) AS INTEGER) AS versions
FROM l GROUP BY metric
"""


def calibration_drift(spark: SparkSession, base_dir: str, tolerance: float = 0.05) -> DataFrame:
    """Per model version and month of the call: how far predicted and realised miss rates lie apart.

    ``degraded`` marks months whose gap exceeds that of the version's first month by
    more than ``tolerance``. Scores that are no probability are left out.
    """
    month = F.trunc("call_date", "month").alias("month")
    scored = scored_set(spark, base_dir).where("score between 0 and 1")
    monthly = scored.groupBy("model_version", month).agg(
        F.count(F.lit(1)).alias("calls"), F.avg("score").alias("mean_predicted"), F.avg("y").alias("observed")
    )
    gaps = monthly.withColumn("gap", F.abs(F.col("mean_predicted") - F.col("observed")))
    first = F.first("gap").over(Window.partitionBy("model_version").orderBy("month"))
    return gaps.withColumn("degraded", F.col("gap") > first + tolerance)


CALIBRATION_DRIFT_SQL = SCORED_SET_SQL + """
, m AS (
  SELECT s.model_version, CAST(date_trunc('month', c.call_date) AS DATE) AS month, count(*) AS calls,
    avg(s.score) AS mean_predicted, avg(s.y) AS observed, abs(avg(s.score) - avg(s.y)) AS gap
  FROM scored s JOIN calls c USING (call_id) WHERE s.score BETWEEN 0 AND 1 GROUP BY ALL
)
SELECT *, gap > first_value(gap) OVER (PARTITION BY model_version ORDER BY month) + 0.05 AS degraded FROM m
"""


def attach_outcomes(predictions: DataFrame, calls: DataFrame) -> DataFrame:
    """Each prediction with the first call after it within its horizon, and whether the miss came true.

    The as-of lookup finds the latest row before a time, so both times are mirrored.
    """
    mirror = F.lit("2000-01-01").cast("timestamp_ntz")
    mirrored = lambda c: F.timestamp_add("MICROSECOND", F.timestamp_diff("MICROSECOND", F.col(c), mirror), mirror)
    mid = guidance_mid("guidance_eps_low", "guidance_eps_high")
    later = calls.select(
        "company_id", "call_id", "call_date", mirrored("call_date").alias("_called"),
        (-F.col("call_id")).alias("_first"), miss_flag(mid, F.col("actual_eps")).alias("guidance_miss"),
    )
    matched = latest_at_or_before(
        predictions.withColumn("_made", mirrored("prediction_ts")), later, ["company_id"], "_made", "_called", ["_first"],
        ["call_id", "call_date", "guidance_miss"], strict=True, out="call",
    )
    until = F.timestamp_add("HOUR", F.col("horizon_days") * 24, F.col("prediction_ts"))
    due = matched.withColumn("call", F.when(F.col("call.call_date") <= until, F.col("call")))
    miss = F.col("call.guidance_miss")
    return due.select(
        "prediction_id", "company_id", "risk_score", F.col("call.call_id").alias("call_id"),
        miss.isNotNull().alias("resolved"), miss.alias("guidance_miss"),
        (F.col("guidance_miss_probability") - miss.cast("double")).alias("error"),
    )


def prediction_outcomes(
    spark: SparkSession,
    base_dir: str,
    company_id: str | None = None,
    min_risk_score: float | None = None,
    max_risk_score: float | None = None,
    include_resolved: bool = True,
) -> DataFrame:
    """Outcome log: every stored prediction with the earnings call it was about."""
    predictions = read_table(
        spark, base_dir, "predictions",
        ["prediction_id", "company_id", "prediction_ts", "horizon_days", "risk_score", "guidance_miss_probability"],
    )
    if company_id is not None:
        predictions = predictions.where(F.col("company_id") == company_id)
    if min_risk_score is not None:
        predictions = predictions.where(F.col("risk_score") >= min_risk_score)
    if max_risk_score is not None:
        predictions = predictions.where(F.col("risk_score") <= max_risk_score)
    calls = read_table(
        spark, base_dir, "earnings_calls",
        ["call_id", "company_id", "call_date", "guidance_eps_low", "guidance_eps_high", "actual_eps"],
    )
    outcomes = attach_outcomes(predictions, calls)
    return outcomes if include_resolved else outcomes.where(~F.col("resolved"))


PREDICTION_OUTCOMES_SQL = """
WITH c AS (
  SELECT *, (guidance_eps_low + guidance_eps_high) / 2 AS mid FROM earnings_calls
), m AS (
  SELECT p.prediction_id, arg_min_null(c.call_id, (c.call_date, c.call_id)) AS call_id,
    arg_min_null(c.mid - c.actual_eps > 0.05 * abs(c.mid), (c.call_date, c.call_id)) AS guidance_miss
  FROM predictions p JOIN c ON c.company_id = p.company_id AND c.call_date > p.prediction_ts
    AND c.call_date <= p.prediction_ts + to_hours(24 * p.horizon_days)
  GROUP BY p.prediction_id
)
SELECT p.prediction_id, p.company_id, p.risk_score, m.call_id, m.guidance_miss IS NOT NULL AS resolved, m.guidance_miss,
  p.guidance_miss_probability - CAST(m.guidance_miss AS INTEGER) AS error
FROM predictions p LEFT JOIN m USING (prediction_id)
"""
