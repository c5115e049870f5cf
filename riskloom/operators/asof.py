"""As-of lookup: for each left row, the latest right row of the same key at or
before (or strictly before) the left row's time.

Spark has no public as-of join, and a range-condition join would pair every
left row with every earlier right row of its key. This operator instead works
in time buckets (a day by default):

1. the right side is reduced to its latest row per (key, bucket) with a
   map-side combined ``max_by``;
2. for every bucket that holds left rows, the latest right row of the
   earlier buckets is found by one window per key over the key's distinct
   buckets with data (reduced right buckets and marked left buckets), whose
   count is bounded by the time span, not by the data volume;
3. inside its own bucket, each left row is merged with that bucket's right
   rows by one ordered window per (key, bucket);
4. the answer is the in-bucket match, else the latest row of the earlier
   buckets.

No step emits pairs of rows and no step gathers a key's whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_UNITS = {"day": "1 day", "hour": "1 hour"}


def latest_at_or_before(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ts: str,
    right_ts: str,
    right_tiebreak: Sequence[str],
    payload: Sequence[str],
    strict: bool = False,
    bucket: str = "day",
    out: str = "match",
) -> DataFrame:
    """Left rows with a struct column ``out`` of the matched right row's payload.

    The matched right row has the greatest ``(right_ts, *right_tiebreak)``
    among rows of the same ``keys`` with ``right_ts <= left_ts``
    (``<`` when ``strict``). ``out`` is null when no right row qualifies.
    The payload struct also holds ``right_ts`` under that name.
    """
    keys = list(keys)
    if bucket not in _UNITS:
        raise ValueError(f"bucket must be one of {tuple(_UNITS)}")
    payload_cols = [right_ts, *[c for c in payload if c != right_ts]]
    r = right.select(
        *keys,
        F.date_trunc(bucket, F.col(right_ts)).alias("_b"),
        F.col(right_ts).alias("_t"),
        F.struct(*[F.col(c) for c in right_tiebreak]).alias("_tb")
        if right_tiebreak
        else F.lit(0).alias("_tb"),
        F.struct(*[F.col(c) for c in payload_cols]).alias("_r"),
    )

    # 1. Latest right row per key and bucket.
    per_bucket = r.groupBy(*keys, "_b").agg(F.max_by("_r", F.struct("_t", "_tb")).alias("_r"))

    # 2. For every bucket holding left rows, the latest right row of the
    # buckets before it: the per-bucket right rows and the distinct left
    # buckets are merged in one window per key, whose rows are the key's
    # distinct days with data (not a dense calendar).
    lb = left.select(*keys, F.date_trunc(bucket, F.col(left_ts)).alias("_b")).distinct()
    marks = lb.select(*keys, "_b", F.lit(0).alias("_k"), F.lit(None).cast(per_bucket.schema["_r"].dataType).alias("_r"))
    merged_days = marks.unionByName(per_bucket.select(*keys, "_b", F.lit(1).alias("_k"), "_r"))
    through = Window.partitionBy(*keys).orderBy("_b", "_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = merged_days.select(*keys, "_b", "_k", F.last("_r", ignorenulls=True).over(through).alias("_ff")).where(
        F.col("_k") == 0
    ).drop("_k")

    # 3. Merge each left row with the right rows of its own bucket. Right rows
    # from buckets no left row falls in only matter through step 2, so they
    # are dropped first (a semi-join on the distinct left buckets).
    r = r.join(lb, [*keys, "_b"], "left_semi")
    left_kind, right_kind = (0, 1) if strict else (1, 0)
    lrows = left.select(
        "*",
        F.date_trunc(bucket, F.col(left_ts)).alias("_b"),
        F.lit(left_kind).alias("_kind"),
    )
    union = lrows.select(
        *keys, "_b", F.col(left_ts).alias("_t"), "_kind", F.lit(None).cast(r.schema["_tb"].dataType).alias("_tb"),
        F.lit(None).cast(r.schema["_r"].dataType).alias("_r"), F.struct(*[F.col(c) for c in left.columns]).alias("_l"),
    ).unionByName(
        r.select(*keys, "_b", "_t", F.lit(right_kind).alias("_kind"), "_tb", "_r",
                 F.lit(None).cast(lrows.select(F.struct(*[F.col(c) for c in left.columns]).alias("_l")).schema["_l"].dataType).alias("_l"))
    )
    within = Window.partitionBy(*keys, "_b").orderBy("_t", "_kind", "_tb").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    merged = union.select(
        *keys, "_b", "_kind", "_l", F.last("_r", ignorenulls=True).over(within).alias("_same")
    ).where(F.col("_kind") == left_kind)

    # 4. In-bucket match, else the previous bucket's forward-filled latest.
    joined = merged.join(filled, [*keys, "_b"], "left")
    return joined.select(
        *[F.col(f"_l.{c}").alias(c) for c in left.columns],
        F.coalesce(F.col("_same"), F.col("_ff")).alias(out),
    )
