"""Ordered-window building blocks.

Every window here is partitioned by an entity key (company, ticker, client,
feature), never over a whole table. Per-entity row counts of the ordered
series are bounded by the calendar (daily bars, reports), or the window is
preceded by a session split that bounds them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.operators.ranking import value_cumulative


def ordered(keys: Sequence[str], order: Sequence[str | Column]) -> WindowSpec:
    """A window per key, ordered."""
    return Window.partitionBy(*keys).orderBy(*order)


def trailing(keys: Sequence[str], order: Sequence[str | Column], n: int, include_current: bool = True) -> WindowSpec:
    """The last ``n`` rows up to the current one (or before it)."""
    end = Window.currentRow if include_current else -1
    start = -(n - 1) if include_current else -n
    return ordered(keys, order).rowsBetween(start, end)


def sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: Sequence[str],
    gap_seconds: float,
    name: str = "session",
    split_at_gap: bool = False,
    bucket: str = "day",
) -> DataFrame:
    """Number activity sessions per key: a new session starts after a gap.

    A row opens a session when the time since the previous row of the same
    key exceeds ``gap_seconds`` (or equals it, with ``split_at_gap``), or it
    is the key's first row. Session ids are the timestamp of the opening
    row, so they are stable under re-runs and partitioning.

    Rows are ordered within (key, day) only; a small per-key table of day
    boundaries carries the previous day's last time and the current session
    start across days, so a key with a long history is never sorted as a
    whole in one task.
    """
    limit = F.lit(int(round(gap_seconds * 1_000_000)))

    def gap_after(prev: Column, cur: Column) -> Column:
        g = F.timestamp_diff("MICROSECOND", prev, cur)
        return (g >= limit) if split_at_gap else (g > limit)

    day_keys = [*keys, "_sday"]
    rows = df.withColumn("_sday", F.date_trunc(bucket, F.col(ts)))
    in_day = Window.partitionBy(*day_keys).orderBy(ts, *tiebreak)
    rows = rows.withColumn("_prev", F.lag(ts).over(in_day))

    # Day boundaries: the last time of the key's previous day with rows.
    days = rows.groupBy(*day_keys).agg(F.max(ts).alias("_day_last"))
    by_day = Window.partitionBy(*keys).orderBy("_sday")
    days = days.select(*day_keys, F.lag("_day_last").over(by_day).alias("_prev_day_last"))
    rows = rows.join(days, day_keys)
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day_last"))
    rows = rows.withColumn("_opens", prev.isNull() | gap_after(prev, F.col(ts)))

    # The session start carried into each day: the latest opening before it.
    opened = rows.groupBy(*day_keys).agg(F.max(F.when(F.col("_opens"), F.col(ts))).alias("_day_open"))
    carried = opened.select(
        *day_keys,
        F.max("_day_open").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"),
    )
    rows = rows.join(carried, day_keys)
    start = F.max(F.when(F.col("_opens"), F.col(ts))).over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.withColumn(name, F.coalesce(start, F.col("_carried"))).drop(
        "_sday", "_prev", "_prev_day_last", "_opens", "_carried"
    )


def rolling_features(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rolling mean over 3 and 7 rows and rolling std over 3 rows (0 for a single row) per column."""
    w3 = trailing(keys, order, 3)
    w7 = trailing(keys, order, 7)
    out = {}
    for c in columns:
        out[f"{c}_rolling_mean_3"] = F.avg(c).over(w3)
        out[f"{c}_rolling_mean_7"] = F.avg(c).over(w7)
        out[f"{c}_rolling_std_3"] = F.coalesce(F.stddev_samp(c).over(w3), F.lit(0.0))
    return df.withColumns(out)


def positions(df: DataFrame, keys: Sequence[str], order_value: str, name: str = "_pos") -> DataFrame:
    """Exact 1-based position of each row within its key, by a column unique per key.

    Uses the range-bucketed running counts of ``ranking.value_cumulative``,
    so a key with a very long series is still split over many tasks.
    """
    counted = df.select(*keys, order_value, F.lit(1).alias("_one"))
    cum = value_cumulative(counted, order_value, ["_one"], by=keys)
    return df.join(cum.select(*keys, order_value, F.col("cum__one").alias(name)), [*keys, order_value])


def trailing_by_blocks(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value: str,
    history: int,
    block_rows: int = 100_000,
) -> DataFrame:
    """Count, mean and sample std of the previous ``history`` values of each row.

    Rows are cut into blocks of ``block_rows`` consecutive positions per key;
    every row is also copied, as lead-in, into the later blocks whose first
    position lies within ``history`` after it, so each window partition holds
    at most ``block_rows + history`` rows however long the series is. Adds
    ``n``, ``mean`` and ``std``.
    """
    pos = F.col(position)
    block = F.floor((pos - 1) / block_rows)
    reach = F.floor((pos - 1 + history) / block_rows)
    native = df.withColumn("_blk", block).withColumn("_lead_in", F.lit(False))
    lead_in = df.where(reach > block).select(
        *df.columns, F.explode(F.sequence(block + 1, reach)).alias("_blk"), F.lit(True).alias("_lead_in")
    )
    w = Window.partitionBy(*keys, "_blk").orderBy(position).rowsBetween(-history, -1)
    stats = native.unionByName(lead_in).select(
        *df.columns,
        "_lead_in",
        F.count(value).over(w).alias("n"),
        F.avg(value).over(w).alias("mean"),
        F.stddev_samp(value).over(w).alias("std"),
    )
    return stats.where(~F.col("_lead_in")).drop("_lead_in")
