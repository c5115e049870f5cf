"""Guarded arithmetic and small scoring curves as Column builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def guarded_ratio(num: Column, den: Column, extra: Column | None = None) -> Column:
    """num/den when den > 0 (and ``extra`` holds), else 0.

    A null denominator gives 0; a positive denominator with a null numerator
    gives null.
    """
    cond = den > 0
    if extra is not None:
        cond = cond & extra
    return F.when(cond, num / den).otherwise(F.lit(0.0))


def clamp(x: Column, lo: float, hi: float) -> Column:
    """x limited to the interval [lo, hi]."""
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def rational_sigmoid(x: Column) -> Column:
    """Squash a normalised value: x > 0 gives 1/(1 + 1/(1 + x)), else 1/(2 - x)."""
    return F.when(x > 0, 1.0 / (1.0 + 1.0 / (1.0 + x))).otherwise(1.0 / (2.0 - x))


def logistic(x: Column, steepness: float = 5.0, midpoint: float = 0.5) -> Column:
    """1 / (1 + exp(-steepness (x - midpoint)))."""
    return 1.0 / (1.0 + F.exp(-steepness * (x - F.lit(midpoint))))


def safe_number(text: Column, default: float | None = None) -> Column:
    """Parse a trimmed string as a double; ``default`` when it does not parse."""
    parsed = F.trim(text).try_cast("double")
    return parsed if default is None else F.coalesce(parsed, F.lit(default))


def epsilon_ratio(num: Column, den: Column, eps: float = 1e-8) -> Column:
    """num / (den + eps): the pipeline form that never divides by zero."""
    return num / (den + F.lit(eps))


def herfindahl(share: Column, default: float | None = None) -> Column:
    """Herfindahl concentration aggregate: sum of squared shares.

    ``default`` replaces a null share (for example 0.1 for an unknown spend
    percentage). Use inside ``groupBy(...).agg``.
    """
    s = share if default is None else F.coalesce(share, F.lit(default))
    return F.sum(s * s)


def parse_symbol_list(text: Column, max_length: int = 10) -> Column:
    """A comma-separated ticker list as an array: trimmed, upper case,
    blanks and entries longer than ``max_length`` dropped."""
    parts = F.transform(F.split(text, ","), lambda s: F.upper(F.trim(s)))
    return F.filter(parts, lambda s: (s != "") & (F.length(s) <= max_length))


def correlation(x: Column, y: Column) -> Column:
    """Pearson correlation over rows with both values; null where either side never varies."""
    both = x.isNotNull() & y.isNotNull()
    x, y = F.when(both, x), F.when(both, y)
    return F.covar_pop(x, y) / F.nullif(F.stddev_pop(x) * F.stddev_pop(y), F.lit(0.0))
