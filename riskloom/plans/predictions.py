"""Analytic queries over stored predictions: trends, sectors, pages, summaries.

Scores come from the predictions table (never generated). The current
prediction of a company is its row with the latest ``prediction_ts``, ties
going to the greatest ``prediction_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.timecols import hours_between, ts_lit
from riskloom.operators.ranking import value_cumulative
from riskloom.operators.versions import latest_per_key
from riskloom.sources.tables import read_table

AS_OF = "2024-06-30 00:00:00"

LATEST_COLUMNS = [
    "company_id",
    "prediction_id",
    "prediction_ts",
    "model_version",
    "risk_score",
    "guidance_miss_probability",
    "confidence",
]


def risk_level(score) -> F.Column:
    """'high' from 70, 'medium' from 40, else 'low'."""
    return F.when(score >= 70, "high").when(score >= 40, "medium").otherwise("low")


def latest_predictions(preds: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current prediction per company (latest time, then greatest id)."""
    cols = columns or LATEST_COLUMNS
    return latest_per_key(preds.select(*cols), ["company_id"], ["prediction_ts", "prediction_id"])


def latest_prediction_per_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current prediction of every company, with its risk level."""
    latest = latest_predictions(read_table(spark, base_dir, "predictions"))
    return latest.select(*LATEST_COLUMNS, risk_level(F.col("risk_score")).alias("risk_level"))


_LATEST_SQL = """
WITH latest AS (
  SELECT company_id, arg_max_null(prediction_id, (prediction_ts, prediction_id)) AS prediction_id,
    max(prediction_ts) AS prediction_ts,
    arg_max_null(model_version, (prediction_ts, prediction_id)) AS model_version,
    arg_max_null(risk_score, (prediction_ts, prediction_id)) AS risk_score,
    arg_max_null(guidance_miss_probability, (prediction_ts, prediction_id)) AS guidance_miss_probability,
    arg_max_null(confidence, (prediction_ts, prediction_id)) AS confidence
  FROM predictions {where} GROUP BY company_id
)
"""

LATEST_PREDICTION_PER_COMPANY_SQL = _LATEST_SQL.format(where="") + """
SELECT *, CASE WHEN risk_score >= 70 THEN 'high' WHEN risk_score >= 40 THEN 'medium' ELSE 'low' END AS risk_level FROM latest
"""


def dashboard_summary(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Scored companies by risk level, last update and freshness in hours."""
    preds = read_table(spark, base_dir, "predictions").where(F.col("prediction_ts") <= ts_lit(as_of))
    latest = latest_predictions(preds, ["company_id", "prediction_id", "prediction_ts", "risk_score"])
    s = F.col("risk_score")
    out = latest.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s >= 70).alias("high"),
        F.count_if((s >= 40) & (s < 70)).alias("medium"),
        F.count_if(s < 40).alias("low"),
        F.max("prediction_ts").alias("last_update"),
    )
    hours = hours_between(F.col("last_update"), ts_lit(as_of))
    return out.withColumn("freshness_hours", hours)


DASHBOARD_SUMMARY_SQL = _LATEST_SQL.format(where="WHERE prediction_ts <= TIMESTAMP '2024-06-30 00:00:00'") + """
SELECT count(*) AS total, count(*) FILTER (WHERE risk_score >= 70) AS high,
  count(*) FILTER (WHERE risk_score >= 40 AND risk_score < 70) AS medium, count(*) FILTER (WHERE risk_score < 40) AS low,
  max(prediction_ts) AS last_update,
  (epoch_us(TIMESTAMP '2024-06-30 00:00:00') - epoch_us(max(prediction_ts))) / 3.6e9 AS freshness_hours
FROM latest
"""

SORTABLE = ("risk_score", "prediction_ts", "company_id", "confidence")


def prediction_page(
    spark: SparkSession,
    base_dir: str,
    sort: str = "risk_score",
    direction: str = "desc",
    limit: int = 10,
    offset: int = 0,
) -> DataFrame:
    """One page of current predictions in an allowed sort order, with the total.

    The sort column is checked against an allow-list; it is never passed
    through as text. The page is a top-k (``offset + limit`` rows at most),
    so only the page itself is ever ordered as a whole.
    """
    if sort not in SORTABLE:
        raise ValueError(f"sort must be one of {SORTABLE}, not {sort!r}")
    if direction not in ("asc", "desc"):
        raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")
    if not 1 <= int(limit) <= 100:
        raise ValueError("limit must be between 1 and 100")
    if int(offset) < 0:
        raise ValueError("offset must be >= 0")
    latest = latest_predictions(
        read_table(spark, base_dir, "predictions"),
        ["company_id", "prediction_id", "prediction_ts", "risk_score", "confidence"],
    )
    key = F.col(sort).asc_nulls_last() if direction == "asc" else F.col(sort).desc_nulls_last()
    order = [key, F.col("company_id").asc()]
    total = latest.count()
    page = latest.orderBy(*order).offset(int(offset)).limit(int(limit))
    # The page holds at most `limit` (<= 100) rows.
    position = F.row_number().over(Window.orderBy(*order)) + F.lit(int(offset))
    return page.select(
        position.cast("bigint").alias("rank"),
        "company_id",
        "prediction_id",
        "risk_score",
        "confidence",
        "prediction_ts",
        F.lit(total).cast("bigint").alias("total"),
    )


PREDICTION_PAGE_SQL = _LATEST_SQL.format(where="") + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY risk_score DESC NULLS LAST, company_id) AS rank, company_id, prediction_id,
    risk_score, confidence, prediction_ts, count(*) OVER () AS total
  FROM latest
) WHERE rank <= 10
"""


def sector_of(sector_col: str = "sector") -> F.Column:
    """Sector in lower case without surrounding blanks; 'unknown' when null or blank."""
    s = F.lower(F.trim(F.col(sector_col)))
    return F.when(s.isNull() | (s == ""), "unknown").otherwise(s)


def sector_risk_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active companies per sector with mean, spread and high-risk count of latest scores."""
    companies = read_table(spark, base_dir, "company_info", ["company_id", "sector", "active"])
    active = companies.where(F.col("active")).select("company_id", sector_of().alias("sector"))
    latest = latest_predictions(
        read_table(spark, base_dir, "predictions"), ["company_id", "prediction_id", "prediction_ts", "risk_score"]
    ).select("company_id", "risk_score", F.lit(True).alias("_scored"))
    joined = active.join(latest, "company_id", "left")
    s = F.col("risk_score")
    out = joined.groupBy("sector").agg(
        F.count(F.lit(1)).alias("companies"),
        F.count("_scored").alias("scored"),
        F.avg(s).alias("avg_risk"),
        F.stddev_samp(s).alias("std_risk"),
        F.count_if(s > 70).alias("high_risk"),
    )
    return out.withColumn(
        "high_risk_pct", F.when(F.col("scored") > 0, 100.0 * F.col("high_risk") / F.col("scored"))
    )


SECTOR_RISK_SUMMARY_SQL = _LATEST_SQL.format(where="") + """
, active AS (
  SELECT company_id, CASE WHEN sector IS NULL OR trim(sector) = '' THEN 'unknown' ELSE lower(trim(sector)) END AS sector
  FROM company_info WHERE active
)
SELECT sector, count(*) AS companies, count(l.company_id) AS scored, avg(risk_score) AS avg_risk,
  stddev_samp(risk_score) AS std_risk, count(*) FILTER (WHERE risk_score > 70) AS high_risk,
  CASE WHEN count(l.company_id) > 0 THEN 100.0 * count(*) FILTER (WHERE risk_score > 70) / count(l.company_id) END AS high_risk_pct
FROM active a LEFT JOIN latest l USING (company_id) GROUP BY sector
"""


def risk_trend_daily(spark: SparkSession, base_dir: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Daily mean scores per active company over the last ``days`` days, newest first (top 200)."""
    if not isinstance(days, int) or not 1 <= days <= 365:
        raise ValueError("days must be an integer between 1 and 365")
    end = ts_lit(as_of)
    start = end - F.expr(f"INTERVAL {days} DAYS")
    preds = read_table(spark, base_dir, "predictions").where(
        (F.col("prediction_ts") >= start) & (F.col("prediction_ts") < end)
    )
    active = read_table(spark, base_dir, "company_info", ["company_id", "active"]).where(F.col("active"))
    joined = preds.join(active.select("company_id"), "company_id")
    daily = joined.groupBy("company_id", F.to_date("prediction_ts").alias("day")).agg(
        F.avg("risk_score").alias("avg_risk_score"),
        F.avg("financial_risk").alias("avg_financial_risk"),
        F.avg("network_risk").alias("avg_network_risk"),
        F.avg("sentiment_risk").alias("avg_sentiment_risk"),
        F.count(F.lit(1)).alias("predictions"),
    )
    return daily.orderBy(F.col("day").desc(), F.col("company_id")).limit(200)


RISK_TREND_DAILY_SQL = """
SELECT p.company_id, CAST(prediction_ts AS DATE) AS day, avg(risk_score) AS avg_risk_score,
  avg(financial_risk) AS avg_financial_risk, avg(network_risk) AS avg_network_risk,
  avg(sentiment_risk) AS avg_sentiment_risk, count(*) AS predictions
FROM predictions p JOIN company_info c ON c.company_id = p.company_id AND c.active
WHERE prediction_ts >= TIMESTAMP '2024-06-30 00:00:00' - INTERVAL 30 DAY AND prediction_ts < TIMESTAMP '2024-06-30 00:00:00'
GROUP BY ALL ORDER BY day DESC, company_id LIMIT 200
"""


def portfolio_trend(spark: SparkSession, base_dir: str, period: str = "day") -> DataFrame:
    """Mean score, prediction count and high-risk count per day, week or month."""
    if period not in ("day", "week", "month"):
        raise ValueError("period must be 'day', 'week' or 'month'")
    preds = read_table(spark, base_dir, "predictions", ["company_id", "prediction_ts", "risk_score"])
    return preds.groupBy(F.date_trunc(period, "prediction_ts").cast("timestamp_ntz").alias("period_start")).agg(
        F.avg("risk_score").alias("avg_risk_score"),
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(F.col("risk_score") > 70).alias("high_risk"),
        F.count_distinct("company_id").alias("companies"),
    )


PORTFOLIO_TREND_SQL = """
SELECT date_trunc('day', prediction_ts) AS period_start, avg(risk_score) AS avg_risk_score, count(*) AS predictions,
  count(*) FILTER (WHERE risk_score > 70) AS high_risk, count(DISTINCT company_id) AS companies
FROM predictions GROUP BY 1
"""


def company_risk_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly risk series per company with scores clamped to 0-100."""
    preds = read_table(spark, base_dir, "predictions", ["company_id", "prediction_ts", "risk_score"])
    clamped = F.least(F.greatest(F.col("risk_score"), F.lit(0.0)), F.lit(100.0))
    month = F.trunc("prediction_ts", "month").alias("month")
    return preds.groupBy("company_id", month).agg(
        F.avg(clamped).alias("risk_score"),
        F.min(clamped).alias("min_score"),
        F.max(clamped).alias("max_score"),
        F.count(F.lit(1)).alias("predictions"),
    )


COMPANY_RISK_SERIES_SQL = """
SELECT company_id, CAST(date_trunc('month', prediction_ts) AS DATE) AS month,
  avg(least(greatest(risk_score, 0), 100)) AS risk_score, min(least(greatest(risk_score, 0), 100)) AS min_score,
  max(least(greatest(risk_score, 0), 100)) AS max_score, count(*) AS predictions
FROM predictions GROUP BY ALL
"""


def predictions_per_model_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prediction counts and score summary per model version."""
    preds = read_table(spark, base_dir, "predictions")
    return preds.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_distinct("company_id").alias("companies"),
        F.min("prediction_ts").alias("first_ts"),
        F.max("prediction_ts").alias("last_ts"),
        F.avg("guidance_miss_probability").alias("avg_probability"),
    )


PREDICTIONS_PER_MODEL_VERSION_SQL = """
SELECT model_version, count(*) AS predictions, count(DISTINCT company_id) AS companies, min(prediction_ts) AS first_ts,
  max(prediction_ts) AS last_ts, avg(guidance_miss_probability) AS avg_probability
FROM predictions GROUP BY model_version
"""


def risk_bucket_distribution(spark: SparkSession, base_dir: str, buckets: int = 5) -> DataFrame:
    """Counts and shares of miss probabilities in fixed-width buckets over [0, 1]."""
    preds = read_table(spark, base_dir, "predictions", ["guidance_miss_probability"])
    p = F.col("guidance_miss_probability")
    inside = preds.where((p >= 0) & (p <= 1))
    b = F.least(F.floor(p * buckets).cast("int"), F.lit(buckets - 1))
    counts = inside.groupBy(b.alias("bucket")).agg(F.count(F.lit(1)).alias("count"))
    width = 1.0 / buckets
    grid = spark.createDataFrame(
        [(i, round(i * width, 10), round((i + 1) * width, 10)) for i in range(buckets)],
        "bucket int, lower double, upper double",
    )
    full = grid.join(counts, "bucket", "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
    # At most `buckets` rows here.
    total = F.sum("count").over(Window.partitionBy())
    return full.select(
        "bucket", "lower", "upper", "count",
        F.when(total > 0, 100.0 * F.col("count") / total).otherwise(F.lit(0.0)).alias("pct"),
    )


RISK_BUCKET_DISTRIBUTION_SQL = """
WITH b AS (
  SELECT least(CAST(floor(guidance_miss_probability * 5) AS INTEGER), 4) AS bucket, count(*) AS c
  FROM predictions WHERE guidance_miss_probability BETWEEN 0 AND 1 GROUP BY 1
), g AS (SELECT unnest(range(5)) AS bucket)
SELECT g.bucket, g.bucket * 0.2 AS lower, (g.bucket + 1) * 0.2 AS upper, coalesce(c, 0) AS count,
  CASE WHEN sum(coalesce(c, 0)) OVER () > 0 THEN 100.0 * coalesce(c, 0) / sum(coalesce(c, 0)) OVER () ELSE 0 END AS pct
FROM g LEFT JOIN b USING (bucket)
"""

SUMMARY_QUANTILES = (0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)


def exact_quantiles(df: DataFrame, value: str, qs=SUMMARY_QUANTILES) -> dict[float, float | None]:
    """Exact quantiles with linear interpolation (position q*(n-1), 0-based).

    The order statistics are found from running counts over the distinct
    values (range-bucketed, no single-task sort), then read by conditional
    minimums in one aggregate; only the few requested values reach the driver.
    """
    counted = df.where(F.col(value).isNotNull()).select(value, F.lit(1).alias("c"))
    cum = value_cumulative(counted, value, ["c"])
    n = cum.agg(F.sum("c")).first()[0] or 0
    if n == 0:
        return {q: None for q in qs}
    wanted = {}
    for q in qs:
        pos = q * (n - 1)
        lo = int(pos)
        wanted[q] = (lo, min(lo + 1, n - 1), pos - lo)
    ranks = sorted({k for lo, hi, _ in wanted.values() for k in (lo, hi)})
    # The value at 0-based rank k is the smallest value whose running count exceeds k.
    row = cum.agg(*[F.min(F.when(F.col("cum_c") > k, F.col(value))).alias(f"r{k}") for k in ranks]).first()
    out = {}
    for q, (lo, hi, frac) in wanted.items():
        a, b = row[f"r{lo}"], row[f"r{hi}"]
        out[q] = a + (b - a) * frac
    return out


def score_distribution_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, population spread, extremes and exact percentiles of risk scores."""
    preds = read_table(spark, base_dir, "predictions", ["risk_score"])
    moments = preds.agg(
        F.count("risk_score").alias("n"),
        F.avg("risk_score").alias("mean"),
        F.stddev_pop("risk_score").alias("std"),
        F.min("risk_score").alias("min"),
        F.max("risk_score").alias("max"),
    )
    qv = exact_quantiles(preds, "risk_score")
    names = {0.10: "p10", 0.25: "p25", 0.50: "p50", 0.75: "p75", 0.90: "p90", 0.95: "p95", 0.99: "p99"}
    return moments.select(
        "n", "mean", "std", "min", "max",
        *[F.lit(qv[q]).cast("double").alias(names[q]) for q in SUMMARY_QUANTILES],
    )


SCORE_DISTRIBUTION_SUMMARY_SQL = """
SELECT count(risk_score) AS n, avg(risk_score) AS mean, stddev_pop(risk_score) AS std, min(risk_score) AS min,
  max(risk_score) AS max, quantile_cont(risk_score, 0.10) AS p10, quantile_cont(risk_score, 0.25) AS p25,
  quantile_cont(risk_score, 0.50) AS p50, quantile_cont(risk_score, 0.75) AS p75, quantile_cont(risk_score, 0.90) AS p90,
  quantile_cont(risk_score, 0.95) AS p95, quantile_cont(risk_score, 0.99) AS p99
FROM predictions
"""

APPROX_QUANTILES = (0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)


def approx_score_percentiles(
    spark: SparkSession, base_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate risk-score percentiles from one mergeable sketch aggregate.

    ``percentile_approx`` returns stored values whose rank error is at most
    n / accuracy (0.01 % of n by default), well inside a 1 % budget.
    """
    preds = read_table(spark, base_dir, "predictions", ["risk_score"])
    qs = list(APPROX_QUANTILES)
    values = preds.agg(F.percentile_approx("risk_score", qs, accuracy).alias("v"))
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("double").alias("value"))


def factor_impacts(factors: DataFrame) -> DataFrame:
    """One row per prediction and feature of (prediction_id, factors): value, importance and impact, their product.

    Of a feature listed twice, the entry with the greater importance counts, then the
    greater value. A null value or importance gives impact 0; entries without a name are left out.
    """
    entries = factors.select("prediction_id", F.explode("factors").alias("f")).where("f.feature_name is not null")
    best = entries.groupBy("prediction_id", F.col("f.feature_name").alias("feature_name")).agg(
        F.max(F.struct("f.importance", "f.feature_value")).alias("f")
    )
    impact = F.coalesce(F.col("f.importance") * F.col("f.feature_value"), F.lit(0.0))
    return best.select("prediction_id", "feature_name", "f.feature_value", "f.importance", impact.alias("impact"))


def risk_factor_top_list(spark: SparkSession, base_dir: str, min_importance: float = 0.05) -> DataFrame:
    """The features that mattered to each prediction (importance above ``min_importance``), the greatest impact first."""
    found = factor_impacts(read_table(spark, base_dir, "prediction_factors")).where(F.col("importance") > min_importance)
    known = read_table(spark, base_dir, "predictions", ["prediction_id", "company_id", "prediction_ts"])
    rank = F.row_number().over(Window.partitionBy("prediction_id").orderBy(F.desc("impact"), "feature_name"))
    return known.join(found, "prediction_id").withColumn("rank", rank)


_IMPACTS_SQL = """
WITH e AS (SELECT prediction_id, unnest(factors) AS f FROM prediction_factors), impacts AS (
  SELECT prediction_id, f.feature_name AS feature_name,
    arg_max_null(f.importance, (f.importance IS NOT NULL, f.importance, f.feature_value IS NOT NULL, f.feature_value)) AS importance,
    arg_max_null(f.feature_value, (f.importance IS NOT NULL, f.importance, f.feature_value IS NOT NULL, f.feature_value)) AS feature_value
  FROM e WHERE f.feature_name IS NOT NULL GROUP BY ALL
), i AS (SELECT *, coalesce(importance * feature_value, 0) AS impact FROM impacts)
"""

RISK_FACTOR_TOP_LIST_SQL = _IMPACTS_SQL + """
SELECT prediction_id, feature_name, company_id, prediction_ts, feature_value, importance, impact,
  row_number() OVER (PARTITION BY prediction_id ORDER BY impact DESC, feature_name) AS rank
FROM i JOIN predictions USING (prediction_id) WHERE importance > 0.05
"""


def change_drivers(predictions: DataFrame, factors: DataFrame) -> DataFrame:
    """Each feature's impact on a prediction and on the company's one before it.

    Only predictions with a list of factors count, an empty one included. The ordered pass
    over a company carries no lists; their entries are then sent to both predictions they bear on.
    """
    listed = factors.where("factors is not null")
    counted = predictions.join(listed.select("prediction_id"), "prediction_id", "left_semi")
    order = Window.partitionBy("company_id").orderBy("prediction_ts", "prediction_id")
    steps = counted.select(
        "prediction_id", "company_id", F.lag("prediction_id").over(order).alias("before"),
        (F.col("risk_score") - F.lag("risk_score").over(order)).alias("score_change"),
    ).where("before is not null")
    impacts = factor_impacts(listed).select("prediction_id", "feature_name", "impact")
    now = impacts.join(steps.select("prediction_id"), "prediction_id").select(
        "prediction_id", "feature_name", "impact", F.lit(0.0).alias("previous_impact")
    )
    then = impacts.withColumnRenamed("prediction_id", "before").join(steps.select("prediction_id", "before"), "before").select(
        "prediction_id", "feature_name", F.lit(0.0).alias("impact"), F.col("impact").alias("previous_impact")
    )
    both = now.unionByName(then).groupBy("prediction_id", "feature_name").agg(
        F.sum("impact").alias("impact"), F.sum("previous_impact").alias("previous_impact")
    )
    return both.join(steps.drop("before"), "prediction_id").select(
        "prediction_id", "feature_name", "company_id", "impact", "previous_impact", "score_change"
    )


def risk_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """What changed between each prediction and the company's previous one, feature by feature."""
    preds = read_table(spark, base_dir, "predictions", ["prediction_id", "company_id", "prediction_ts", "risk_score"])
    return change_drivers(preds, read_table(spark, base_dir, "prediction_factors"))


RISK_CHANGE_DRIVERS_SQL = _IMPACTS_SQL + """
, s AS (
  SELECT prediction_id, company_id, lag(prediction_id) OVER w AS before, risk_score - lag(risk_score) OVER w AS score_change
  FROM predictions SEMI JOIN (FROM prediction_factors WHERE factors IS NOT NULL) USING (prediction_id)
  WINDOW w AS (PARTITION BY company_id ORDER BY prediction_ts, prediction_id)
), n AS (
  SELECT s.prediction_id, feature_name FROM s JOIN i ON i.prediction_id IN (s.prediction_id, s.before) WHERE before IS NOT NULL GROUP BY ALL
)
SELECT n.prediction_id, n.feature_name, company_id, coalesce(a.impact, 0) AS impact, coalesce(b.impact, 0) AS previous_impact, score_change
FROM n JOIN s USING (prediction_id) LEFT JOIN i a ON a.prediction_id = n.prediction_id AND a.feature_name = n.feature_name
LEFT JOIN i b ON b.prediction_id = s.before AND b.feature_name = n.feature_name
"""


def regional_risk_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active companies and the market value at high risk by sector and country, with subtotals and a grand total.

    ``level`` tells country rows, sector subtotals and the total apart; a company of
    unknown country counts under the country ``unknown``.
    """
    companies = read_table(spark, base_dir, "company_info", ["company_id", "sector", "active", "headquarters_country", "market_cap"])
    country = F.upper(F.trim("headquarters_country"))
    country = F.when(country.isNull() | (country == ""), "unknown").otherwise(country)
    active = companies.where("active").select("company_id", sector_of().alias("sector"), country.alias("country"), "market_cap")
    latest = latest_predictions(
        read_table(spark, base_dir, "predictions"), ["company_id", "prediction_id", "prediction_ts", "risk_score"]
    ).select("company_id", "risk_score", F.lit(True).alias("_scored"))
    at_risk = F.when(F.col("risk_score") > 70, F.col("market_cap"))
    totals = active.join(latest, "company_id", "left").rollup("sector", "country").agg(
        F.grouping_id().alias("_level"),
        F.count("*").alias("companies"),
        F.count("_scored").alias("scored"),
        F.avg("risk_score").alias("avg_risk"),
        F.coalesce(F.sum(at_risk), F.lit(0)).alias("market_cap_at_risk"),
    )
    level = F.when(F.col("_level") == 0, "country").when(F.col("_level") == 1, "sector").otherwise("total")
    whole = lambda c: F.coalesce(c, F.lit("*")).alias(c)
    return totals.select(level.alias("level"), whole("sector"), whole("country"), "companies", "scored", "avg_risk", "market_cap_at_risk")


REGIONAL_RISK_REPORT_SQL = _LATEST_SQL.format(where="") + """
, c AS (
  SELECT company_id, CASE WHEN sector IS NULL OR trim(sector) = '' THEN 'unknown' ELSE lower(trim(sector)) END AS sector,
    coalesce(nullif(upper(trim(headquarters_country)), ''), 'unknown') AS country, market_cap FROM company_info WHERE active
), j AS (SELECT c.*, l.company_id AS scored, risk_score, CASE WHEN risk_score > 70 THEN coalesce(market_cap, 0) ELSE 0 END AS cap FROM c LEFT JOIN latest l USING (company_id))
SELECT 'country' AS level, sector, country, count(*) AS companies, count(scored) AS scored, avg(risk_score) AS avg_risk, sum(cap) AS market_cap_at_risk FROM j GROUP BY sector, country
UNION ALL SELECT 'sector', sector, '*', count(*), count(scored), avg(risk_score), sum(cap) FROM j GROUP BY sector
UNION ALL SELECT 'total', '*', '*', count(*), count(scored), avg(risk_score), sum(cap) FROM j HAVING count(*) > 0
"""


def filter_predictions(
    preds: DataFrame,
    company_id: str | None = None,
    min_score: float | None = None,
    max_score: float | None = None,
    sentiment: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """The client-side prediction filters as one pushed-down where chain.

    ``sentiment`` is 'positive' (sentiment risk below 0.4), 'negative'
    (above 0.6) or 'neutral' (in between).
    """
    out = preds
    if company_id:
        out = out.where(F.col("company_id") == company_id)
    if min_score is not None:
        out = out.where(F.col("risk_score") >= min_score)
    if max_score is not None:
        out = out.where(F.col("risk_score") <= max_score)
    if start:
        out = out.where(F.col("prediction_ts") >= ts_lit(start))
    if end:
        out = out.where(F.col("prediction_ts") <= ts_lit(end))
    if sentiment:
        s = F.col("sentiment_risk")
        cond = {"positive": s < 0.4, "negative": s > 0.6, "neutral": (s >= 0.4) & (s <= 0.6)}[sentiment]
        out = out.where(cond)
    return out
