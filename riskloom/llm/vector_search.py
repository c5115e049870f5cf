"""Nearest neighbours by cosine with vantage-point trees.

The vectors are dealt into shards of bounded size and the queries into blocks. One task
builds the tree of a shard and sends a block of queries down it; the best of all shards
are merged. On vectors of length one, straight-line distance orders like the cosine
and obeys the triangle inequality, so a branch is skipped when its border is further
away than the worst neighbour found so far. ``factor`` stretches the distance to the
border: 1 gives exact results, more skips more branches and may miss neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.sources.tables import read_table

SHARD_ROWS = 16_384
BLOCK_ROWS = 4_096
LEAF = 128
#: Cosines that differ by less may be equal but for rounding.
TIE = 1e-12


class VantagePointTree:
    """A tree over distinct unit vectors that answers many queries at once."""

    def __init__(self, unit: np.ndarray, seed: int = 0):
        self.unit, self.random = unit, np.random.default_rng(seed)
        self.root = self._grow(np.arange(len(unit)))

    def _grow(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        point = rows[self.random.integers(len(rows))]
        far = _distance(self.unit[rows], self.unit[point][None])[:, 0]
        radius = float(np.median(far))
        inside = far <= radius
        if inside.all():
            return rows
        return point, radius, self._grow(rows[inside]), self._grow(rows[~inside])

    def search(self, queries: np.ndarray, k: int, factor: float = 1.0) -> np.ndarray:
        """Row numbers of the ``k`` nearest vectors to each query, -1 where there are fewer."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), -1)

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                near = _distance(queries[active], self.unit[node])
                near = np.concatenate([best[active], near], axis=1)
                rows = np.concatenate([found[active], np.tile(node, (len(active), 1))], axis=1)
                kept = np.argpartition(near, k - 1, axis=1)[:, :k]
                best[active] = np.take_along_axis(near, kept, axis=1)
                found[active] = np.take_along_axis(rows, kept, axis=1)
                return
            point, radius, inner, outer = node
            gap = _distance(queries[active], self.unit[point][None])[:, 0] - radius
            inside = gap <= 0
            for first, second, own in ((inner, outer, inside), (outer, inner, ~inside)):
                visit(first, active[own])
                reach = best[active[own]].max(axis=1) + 1e-6
                visit(second, active[own][factor * np.abs(gap[own]) <= reach])

        visit(self.root, np.arange(len(queries)))
        return found


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def usable(vector: Column) -> Column:
    """Whether a vector can take part: not null, no null, NaN or infinite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, factor: float = 1.0, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """The ``k`` nearest ``vectors`` (id, vector) to each of ``queries`` (id, vector) by cosine.

    Rows (query_id, rank, vec_id, score), nearest first, ties to the smaller id. A
    query never finds the row with its own id. Vectors that are null, zero or not
    finite take no part. Among equal vectors only the smallest ids of each shard can
    be among the nearest, so a large group of copies costs one entry of the tree.
    Vectors of different lengths are never compared.
    """
    clean = lambda df: df.where(usable(F.col("vector"))).select(
        F.col("id").cast("long"), F.col("vector").cast("array<double>"), F.size("vector").alias("_size")
    )
    vectors, queries = clean(vectors), clean(queries)
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).withColumn("block", every(blocks))
    right = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(own) or not len(asked):
            return schema.empty_table()
        (ids, data), (query_ids, query_data) = _matrix(own), _matrix(asked)
        order = np.argsort(ids, kind="stable")
        ids, data = ids[order], data[order]
        rows = np.ascontiguousarray(data + 0.0).view(np.dtype((np.void, data.shape[1] * 8))).ravel()
        _, first, member = np.unique(rows, return_index=True, return_inverse=True)
        by_vector = np.argsort(member, kind="stable")
        starts = np.searchsorted(member[by_vector], np.arange(len(first) + 1))
        unit = data[first] / _length(data[first])[:, None]
        tree = VantagePointTree(unit)
        found = tree.search(query_data / _length(query_data)[:, None], k + 3, factor)
        out = []
        for query_id, query, near in zip(query_ids, query_data, found):
            near = near[near >= 0]
            close = np.sort(unit[near] @ query)[::-1] / np.sqrt((query * query).sum())
            if len(near) == k + 3 and close[k] - close[-1] < TIE:
                # Vectors of one direction tie, and which of them the tree returned is chance.
                near = np.flatnonzero(unit @ query / np.sqrt((query * query).sum()) >= close[k] - TIE)
            places = np.concatenate([by_vector[starts[i] : min(starts[i] + k + 1, starts[i + 1])] for i in near])
            places = places[ids[places] != query_id]
            score = (data[places] * query).sum(axis=1) / (_length(data[places]) * np.sqrt((query * query).sum()))
            best = np.lexsort((ids[places], -score))[:k]
            out.append((np.full(len(best), query_id), ids[places][best], score[best]))
        return pa.table([np.concatenate(column) for column in zip(*out)], schema=schema)

    keys = ["shard", "block", "_size"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    lists = table["vector"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    return table["id"].to_numpy(), lists.flatten().to_numpy().reshape(len(table), -1)


def _length(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows * rows).sum(axis=1))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    vectors = read_table(spark, sf_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where("id % 50 = 0"))
