"""Risk scoring of daily feature vectors.

Vectors are maps of feature name to value, one per company and day, built
from the compacted feature store. Scoring is one projection over all vectors
with map and array expressions; invalid vectors go to a reject output with a
reason instead of failing the batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.ratios import clamp, logistic, rational_sigmoid
from riskloom.operators.versions import combine_single_rows
from riskloom.plans.features import REQUIRED_FEATURES, compact_features, daily_vectors
from riskloom.sources.tables import read_table

# Min-max bounds (min, max) used to normalise known features to [0, 1].
NORMALISATION_BOUNDS = {
    "financial_inventory_turnover": (0.5, 15.0),
    "financial_gross_margin": (0.1, 0.8),
    "financial_debt_to_equity": (0.0, 5.0),
    "financial_current_ratio": (0.5, 3.0),
    "network_supplier_concentration": (0.1, 1.0),
    "network_supplier_risk_score": (0.0, 100.0),
    "ts_volatility_30d": (0.05, 2.0),
    "ts_momentum_10d": (-0.5, 0.5),
    "nlp_sentiment_score": (0.0, 1.0),
    "nlp_risk_keywords_count": (0.0, 20.0),
}

# Feature groups of the three ensemble components.
FINANCIAL_FEATURES = ("financial_inventory_turnover", "financial_gross_margin", "financial_debt_to_equity", "financial_current_ratio")
TIME_SERIES_FEATURES = ("ts_volatility_30d", "ts_momentum_10d")
NETWORK_FEATURES = ("network_supplier_concentration", "network_supplier_risk_score")

# Ensemble weights of the financial, time-series and network components.
COMPONENT_WEIGHTS = (0.4, 0.35, 0.25)

# Static importance weight of each known feature.
STATIC_IMPORTANCE = {
    "financial_inventory_turnover": 0.15,
    "financial_gross_margin": 0.12,
    "financial_debt_to_equity": 0.10,
    "financial_current_ratio": 0.08,
    "network_supplier_concentration": 0.18,
    "network_supplier_risk_score": 0.14,
    "ts_volatility_30d": 0.11,
    "ts_momentum_10d": 0.06,
    "nlp_sentiment_score": 0.04,
    "nlp_risk_keywords_count": 0.02,
}

# Second scorer: name fragments of each group, default risk when a group is
# absent, and group weights.
ALT_GROUPS = (
    ("financial_risk", ("financial",), 0.3, 0.30),
    ("network_risk", ("network", "supplier"), 0.4, 0.25),
    ("temporal_risk", ("volatility", "trend"), 0.2, 0.20),
    ("sentiment_risk", ("sentiment", "nlp"), 0.5, 0.25),
)


def _literal_map(values: dict) -> Column:
    items = []
    for k, v in values.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def normalise(features: Column) -> Column:
    """Min-max normalise known features and clamp to [0, 1]; others pass through."""
    lo = _literal_map({k: float(a) for k, (a, _) in NORMALISATION_BOUNDS.items()})
    hi = _literal_map({k: float(b) for k, (_, b) in NORMALISATION_BOUNDS.items()})

    def scale(k: Column, v: Column) -> Column:
        a, b = lo[k], hi[k]
        return F.when(a.isNotNull(), clamp((v - a) / (b - a), 0.0, 1.0)).otherwise(v)

    return F.transform_values(features, scale)


def mean_of_present(features: Column, names) -> Column:
    """Mean of the named entries present in the map; 0 when none is present."""
    vals = F.filter(F.array(*[features[F.lit(n)] for n in names]), lambda x: x.isNotNull())
    total = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(vals) > 0, total / F.size(vals)).otherwise(F.lit(0.0))


def score_vectors(vectors: DataFrame, high: float = 70.0, sqrt_spread: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Weighted-ensemble risk per vector.

    Components: mean of the group's present normalised features, squashed
    by the rational sigmoid, times 100. Risk = weighted sum; probability =
    risk / 100; confidence = 1 - spread/30 clamped to [0.3, 0.95], where the
    spread is the components' variance (their standard deviation with
    ``sqrt_spread``). Importances: static weight x (1 + value/100) for known
    features. Columns named in ``keep`` stay.
    """
    norm = normalise(F.col("features"))
    comps = {
        "financial_risk": rational_sigmoid(mean_of_present(norm, FINANCIAL_FEATURES)) * 100.0,
        "temporal_risk": rational_sigmoid(mean_of_present(norm, TIME_SERIES_FEATURES)) * 100.0,
        "network_risk": rational_sigmoid(mean_of_present(norm, NETWORK_FEATURES)) * 100.0,
    }
    staged = vectors.withColumns(comps)
    f, t, n = F.col("financial_risk"), F.col("temporal_risk"), F.col("network_risk")
    wf, wt, wn = COMPONENT_WEIGHTS
    risk = f * wf + t * wt + n * wn
    mean = (f + t + n) / 3.0
    var = ((f - mean) ** 2 + (t - mean) ** 2 + (n - mean) ** 2) / 3.0
    spread = F.sqrt(var) if sqrt_spread else var
    weights = _literal_map(STATIC_IMPORTANCE)
    known = F.map_filter(F.col("features"), lambda k, v: weights[k].isNotNull())
    importance = F.transform_values(known, lambda k, v: weights[k] * (1.0 + v / 100.0))
    s = F.col("features")["nlp_sentiment_score"]
    kw = F.coalesce(F.col("features")["nlp_risk_keywords_count"], F.lit(0.0))
    sentiment = ((F.when(s.isNotNull(), (1.0 - s) * 100.0).otherwise(0.0)) + kw * 5.0) / 2.0
    return staged.select(
        "company_id",
        "day",
        risk.alias("risk_score"),
        (risk / 100.0).alias("guidance_miss_probability"),
        clamp(1.0 - spread / 30.0, 0.3, 0.95).alias("confidence"),
        "financial_risk",
        "temporal_risk",
        "network_risk",
        sentiment.alias("sentiment_risk"),
        importance.alias("feature_importance"),
        (risk > high).alias("high_risk"),
        *keep,
    )


def vectors_with_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily feature maps of the compacted store with their validity and reason."""
    compacted = compact_features(
        read_table(spark, base_dir, "feature_log"), ["company_id", "feature_name", "feature_ts", "feature_value", "written_at"]
    )
    missing = reduce(Column.__or__, [F.col("features")[name].isNull() for name in REQUIRED_FEATURES])
    reason = F.when(F.size("features") == 0, "empty_features").when(missing, "missing_required")
    return daily_vectors(compacted).select(
        "company_id", "day", F.size("features").alias("n_features"), reason.isNull().alias("valid"), reason.alias("reason"), "features"
    )


def score_with_rejects(checked: DataFrame, high: float = 70.0) -> tuple[DataFrame, DataFrame]:
    """Split validated vectors into scored rows and rejected rows with their reason."""
    scored = score_vectors(checked.where(F.col("valid")), high)
    rejected = checked.where(~F.col("valid")).select("company_id", "day", "reason", "n_features")
    return scored, rejected


def batch_summary(scored: DataFrame, rejected: DataFrame, high: float = 70.0) -> DataFrame:
    """Totals of a scoring batch: scored, rejected, mean score and high-risk count."""
    s = scored.agg(
        F.count(F.lit(1)).alias("succeeded"),
        F.avg("risk_score").alias("mean_risk_score"),
        F.count_if(F.col("risk_score") > high).alias("high_risk"),
    )
    r = rejected.agg(F.count(F.lit(1)).alias("failed"))
    both = combine_single_rows(s, r)
    return both.select((F.col("succeeded") + F.col("failed")).alias("total"), "succeeded", "failed", "mean_risk_score", "high_risk")


def batch_risk_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every company-day vector of the feature store with its score, or with the ``reason`` it has none."""
    scored = score_vectors(vectors_with_validation(spark, base_dir), keep=("reason",))
    keys = ("company_id", "day", "reason")
    return scored.select(*[F.col(c) if c in keys else F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in scored.columns])


def _name_has_any(fragments):
    """A map-entry predicate: the name holds any fragment and the value is set."""

    def keep(k: Column, v: Column) -> Column:
        cond = None
        for piece in fragments:
            c = F.lower(k).contains(piece)
            cond = c if cond is None else (cond | c)
        return cond & v.isNotNull()

    return keep


def alternative_scores(vectors: DataFrame) -> DataFrame:
    """Second scorer over raw vectors: group means by name fragment with defaults."""
    feats = F.col("features")
    cols = {}
    risk = F.lit(0.0)
    for name, fragments, default, weight in ALT_GROUPS:
        vals = F.map_values(F.map_filter(feats, _name_has_any(fragments)))
        total = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x)
        group = clamp(F.when(F.size(vals) > 0, total / F.size(vals)).otherwise(F.lit(default)), 0.0, 1.0)
        cols[name] = group
        risk = risk + group * weight
    score = risk * 100.0
    return vectors.select(
        "company_id",
        "day",
        score.alias("risk_score"),
        logistic(score / 100.0).alias("guidance_miss_probability"),
        *[(c * 100.0).alias(n) for n, c in cols.items()],
    )


def alternative_risk_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Second scorer over every company-day vector of the feature store."""
    compacted = compact_features(
        read_table(spark, base_dir, "feature_log"), ["company_id", "feature_name", "feature_ts", "feature_value", "written_at"]
    )
    vectors = daily_vectors(compacted).where(F.size("features") > 0)
    return alternative_scores(vectors)
