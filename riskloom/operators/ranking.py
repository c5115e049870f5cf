"""Exact global ranks and cumulative counts without a one-partition window.

A plain ``Window.orderBy(x)`` over a whole table moves every row into one
task. Here the table is first reduced to its distinct values, split into
value ranges at approximate quantile boundaries, and each range is summed on
its own; the per-range totals (at most ``buckets`` rows per group) give every
range its starting offset. The result is exact whatever the boundaries are:
they only decide how the work is spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import shared_dir

DEFAULT_BUCKETS = 512


def _bucket_of(value: Column, bounds: list) -> Column:
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.size(F.filter(arr, lambda b: b < value))


def value_cumulative(
    df: DataFrame,
    value: str,
    sum_columns: Sequence[str],
    by: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Distinct values of ``value`` (per ``by`` group) with running sums.

    Output: ``by``, ``value``, then for each column ``c`` of ``sum_columns``
    the sum ``c`` at that value and ``cum_c`` = sum of ``c`` over all rows
    with a value less than or equal to it (ascending order). Rows with a
    null ``value`` are ignored.
    """
    by = list(by)
    distinct = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(*[F.sum(c).alias(c) for c in sum_columns])
    )
    # The distinct values feed both the boundary job and the running sums;
    # a reliable checkpoint in the shared folder computes them once.
    shared_dir(df.sparkSession)
    distinct = distinct.checkpoint(eager=True)
    qs = [i / buckets for i in range(1, buckets)]
    # One row of at most `buckets` boundaries comes to the driver.
    row = distinct.agg(F.percentile_approx(value, qs, 10000).alias("b")).first()
    bounds = sorted({b for b in (row["b"] or []) if b is not None}) if row else []
    bucketed = distinct.withColumn("_bucket", _bucket_of(F.col(value), bounds))

    totals = bucketed.groupBy(*by, "_bucket").agg(
        *[F.sum(c).alias(f"_t_{c}") for c in sum_columns]
    )
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *by,
        "_bucket",
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sum_columns],
    )
    if not by:
        # At most `buckets` rows: a proven bound, safe to broadcast.
        offsets = F.broadcast(offsets)
    joined = bucketed.join(offsets, [*by, "_bucket"])
    running = Window.partitionBy(*by, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return joined.select(
        *by,
        value,
        *sum_columns,
        *[(F.col(f"_o_{c}") + F.sum(c).over(running)).alias(f"cum_{c}") for c in sum_columns],
    )


def average_rank(
    df: DataFrame, value: str, by: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Per distinct value: 1-based average rank (ties share the mean rank).

    Output columns: ``by``, ``value``, ``n_at`` (rows at the value),
    ``avg_rank``.
    """
    counted = df.where(F.col(value).isNotNull()).select(*by, value, F.lit(1).alias("n_at"))
    cum = value_cumulative(counted, value, ["n_at"], by, buckets)
    below = F.col("cum_n_at") - F.col("n_at")
    return cum.select(
        *by, value, "n_at", (below + (F.col("n_at") + 1) / 2.0).alias("avg_rank")
    )
