"""Latest-wins versions of keyed rows.

Append logs (feature rows, price bars, statements, filings) keep every write;
readers want one current row per key. All operators here are one
``groupBy(key).agg(max_by(...))``: the aggregate combines map-side before the
shuffle, so a key that holds a third of all rows is reduced on every mapper
first and never sorted as one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.struct(*cols) if len(cols) > 1 else cols[0]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str] | None = None,
    cluster_by: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the whole row with the greatest ``order``.

    ``order`` is compared left to right (a struct), nulls lowest. Rows that
    tie on the full order must be identical (copies), which the callers'
    tables promise; any of them is then the same row.

    ``cluster_by`` (a prefix of the keys) hash-partitions the rows on those
    columns first. The aggregate then needs no exchange of its own, and a
    following window or join on the same columns reuses the partitioning:
    one shuffle instead of two. Use it when each cluster is bounded (e.g. a
    company's daily bars) and copies are few; without it the aggregate
    combines map-side, which is what a hot key needs.
    """
    keep = [c for c in (columns or df.columns) if c not in keys]
    row = F.struct(*[F.col(c) for c in keep])
    winner = F.max_by(row, _order_struct(order)).alias("_row")
    if cluster_by:
        df = df.repartition(*cluster_by)
    out = df.groupBy(*keys).agg(winner)
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in keep])


def latest_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value_columns: Sequence[str],
    row_columns: Sequence[str] = (),
) -> DataFrame:
    """Per key and per value column, the value of the latest row where it is set.

    Different columns may come from different rows. ``row_columns`` are
    taken whole from the latest row of the key. Rows whose value is null are
    left out of that column's choice because their ordering is nulled out
    (``max_by`` skips null orderings).
    """
    order_key = _order_struct(order)
    aggs = [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_key)).alias(c)
        for c in value_columns
    ]
    if row_columns:
        aggs.append(F.max_by(F.struct(*row_columns), order_key).alias("_row"))
    out = df.groupBy(*keys).agg(*aggs)
    if row_columns:
        out = out.select(
            *keys, *[F.col(f"_row.{c}").alias(c) for c in row_columns], *value_columns
        )
    return out


def compact_log(
    log: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    cluster_by: Sequence[str] | None = None,
) -> DataFrame:
    """Compact an append log: one row per key, the latest write winning.

    Idempotent (compacting the output again changes nothing) and
    incremental (compact(compact(a) + b) == compact(a + b)) because the winner
    of a key is the maximum of a total order, so it can be applied after every
    append to the stored, already compacted table.
    """
    return latest_per_key(log, keys, order, cluster_by=cluster_by)


def combine_single_rows(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side.

    Each frame is widened with nulls for the others' columns, the frames are
    stacked, and one ``max`` per column collapses them to a single row. This
    keeps separate global aggregates in one result without a join.
    """
    columns: list[str] = []
    types = {}
    for f in frames:
        for field in f.schema.fields:
            if field.name not in types:
                columns.append(field.name)
                types[field.name] = field.dataType
    widened = [
        f.select(*[(F.col(c) if c in f.columns else F.lit(None).cast(types[c])).alias(c) for c in columns])
        for f in frames
    ]
    stacked = widened[0]
    for w in widened[1:]:
        stacked = stacked.unionByName(w)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])
