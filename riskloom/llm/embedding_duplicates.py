"""Linking nearly equal vectors by comparing tiles of them along their principal axes.

Vectors are turned so that their first dimensions carry most of their length. Two tiles are
compared dimension by dimension, leading ones first: what the remaining dimensions can
still add to a product is at most the product of their lengths, so most pairs are ruled
out after the first few dimensions. Those left at the end are compared exactly.

Vectors that are close lie close on every axis. Along the axis on which they spread most,
they are dealt into cells as wide as the greatest distance of a link, so only neighbouring
cells need comparing. Cells with many vectors are split into tiles of bounded size. Equal
vectors are compared once, and a pair of tiles returns one row per linked vector, not all
its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.linking import components
from riskloom.llm.vector_search import usable
from riskloom.llm.written import stored
from riskloom.sources.tables import read_table

TILE_ROWS = 2048
BLOCK_ROWS = 128
#: Dimensions added up at a time before pairs are ruled out again.
STEP = 16
SLACK = 1e-9


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as rows, each scaled by a power of two so that no square overflows."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1))[1][:, None])


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt((rows * rows).sum(axis=1))[:, None]


def principal_axes(vectors: DataFrame) -> dict[int, tuple[np.ndarray, int]]:
    """For each length of ``vector``: axes as columns, by falling share of the squared length, and the widest one.

    Only sums over all vectors reach the driver, one per pair of dimensions.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                rows = unit(matrix(batch.column("vector").filter(pa.array(sizes == size))))
                rows = np.column_stack([rows, np.ones(len(rows))])
                sums[size] = sums.get(size, 0) + rows.T @ rows
        for size, cells in sums.items():
            n = cells.size
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, size, np.int32)), pa.array(np.arange(n)), pa.array(cells.ravel())], ["size", "cell", "value"]
            )

    cells = vectors.select("size", "vector").mapInArrow(add, "size int, cell long, value double")
    found: dict[int, dict[int, float]] = {}
    for row in cells.groupBy("size", "cell").agg(F.sum("value").alias("value")).collect():
        found.setdefault(row["size"], {})[row["cell"]] = row["value"]
    axes = {}
    for size, values in found.items():
        moments = np.array([values[i] for i in range(len(values))]).reshape(size + 1, size + 1)
        moments /= moments[-1, -1]
        shares, turned = np.linalg.eigh(moments[:-1, :-1])
        shares, turned = shares[::-1], np.ascontiguousarray(turned[:, ::-1])
        axes[size] = turned, int(np.argmax(shares - (moments[-1, :-1] @ turned) ** 2))
    return axes


def close_pairs(x: np.ndarray, y: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of ``x`` and ``y`` with a cosine of at least ``threshold``."""
    turned = [unit(side) @ axes for side in (x, y)]
    cuts = [*range(STEP, axes.shape[1], STEP), axes.shape[1]]
    rest = [np.sqrt(np.maximum((t * t).sum(axis=1)[:, None] - np.cumsum(t * t, axis=1)[:, np.array(cuts) - 1], 0)) for t in turned]
    lengths = [np.sqrt((side * side).sum(axis=1)) for side in (x, y)]
    found = []
    for first in range(0, len(x), BLOCK_ROWS):
        block = slice(first, first + BLOCK_ROWS)
        sums = turned[0][block, : cuts[0]] @ turned[1][:, : cuts[0]].T
        i, j = np.nonzero(sums + np.outer(rest[0][block, 0], rest[1][:, 0]) >= threshold - SLACK)
        sums, i = sums[i, j], i + first
        for k, (start, stop) in enumerate(zip(cuts, cuts[1:]), 1):
            sums += np.einsum("ij,ij->i", turned[0][i, start:stop], turned[1][j, start:stop])
            kept = sums + rest[0][i, k] * rest[1][j, k] >= threshold - SLACK
            sums, i, j = sums[kept], i[kept], j[kept]
        exact = np.einsum("ij,ij->i", x[i], y[j]) / (lengths[0][i] * lengths[1][j]) >= threshold
        found.append((i[exact], j[exact]))
    return tuple(np.concatenate(side) for side in zip(*found))


def least_connected(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest number that the links (i, j) connect it with."""
    least = np.arange(n)
    while True:
        before = least.copy()
        np.minimum.at(least, i, before[j])
        np.minimum.at(least, j, before[i])
        least = least[least]
        if (least == before).all():
            return least


def _compared(distinct: DataFrame, axes: dict, threshold: float) -> DataFrame:
    """Rows (id, least, links): for each linked vector of a pair of tiles, one it is connected with, and its links."""
    session = distinct.sparkSession
    shared = session.sparkContext.broadcast(axes)
    width = float(np.sqrt(2 - 2 * threshold) + SLACK)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            cells = np.zeros(len(batch), dtype=np.int64)
            for size in np.unique(sizes):
                own = sizes == size
                turned, widest = shared.value[size]
                rows = unit(matrix(batch.column("vector").filter(pa.array(own))))
                cells[own] = np.floor(rows @ turned[:, widest] / width)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], [*batch.schema.names, "cell"])

    placed = distinct.mapInArrow(place, distinct.withColumn("cell", F.lit(0).cast("long")).schema)
    placed = stored(placed, "placed-vectors")
    cell = ["label", "size", "cell"]
    tiles = placed.groupBy(*cell).agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles"))
    beside = lambda name, step: tiles.select("label", "size", (F.col("cell") + step).alias("cell"), F.col("tiles").alias(name))
    plan = tiles.join(beside("before", 1), cell, "left").join(beside("after", -1), cell, "left").fillna(0, ["before", "after"])
    dealt = placed.join(plan, cell).withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
    # A pair of tiles is named by the first one's cell and number, whether the other lies in the next cell, and its number.
    numbers = "filter(sequence(0, greatest({0} - 1, 0)), i -> i < {0})"
    met = "transform({}, i -> named_struct('cell', {}, 'one', {}, 'next', {}, 'two', {}))"
    first = F.expr(
        f"concat({met.format('sequence(tile, tiles - 1)', 'cell', 'tile', '0', 'i')},"
        f" {met.format(numbers.format('after'), 'cell', 'tile', '1', 'i')})"
    )
    second = F.expr(
        f"concat({met.format('sequence(0, tile)', 'cell', 'i', '0', 'tile')},"
        f" {met.format(numbers.format('before'), 'cell - 1L', 'i', '1', 'tile')})"
    )
    columns = ["label", "size", "pair", "id", "copies", "vector"]
    sides = [dealt.select("label", "size", F.explode(pairs), "id", "copies", "vector").toDF(*columns) for pairs in (first, second)]
    schema = pa.schema([("id", pa.int64()), ("least", pa.int64()), ("links", pa.int64())])

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return schema.empty_table()
        ids, copies = (np.concatenate([side[c].to_numpy() for side in (left, right)]) for c in ("id", "copies"))
        x, y = matrix(left["vector"]), matrix(right["vector"])
        i, j = close_pairs(x, y, shared.value[x.shape[1]][0], threshold)
        j = j + len(x)
        pair = left["pair"][0].as_py()
        if not pair["next"] and pair["one"] == pair["two"]:  # a tile with itself
            once = ids[i] < ids[j]
            i, j = i[once], j[once]
        nodes, node = np.unique(ids, return_inverse=True)
        links = np.bincount(node[i], copies[j], len(nodes)) + np.bincount(node[j], copies[i], len(nodes))
        least = nodes[least_connected(len(nodes), node[i], node[j])]
        linked = links > 0
        return pa.table([nodes[linked], least[linked], links[linked].astype(np.int64)], schema=schema)

    keys = ["label", "size", "pair"]
    return sides[0].groupBy(*keys).cogroup(sides[1].groupBy(*keys)).applyInArrow(compare, "id long, least long, links long")


def link_similar_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link ``vectors`` (id, vector, label) of the same label whose cosine is at least ``threshold`` (above 0).

    One row per input row: id, n_links (other rows linked directly), component_id (the
    smallest id reachable by links), and kept, true for one row of each component.
    A null label, and a vector that is null, zero or not finite, link with nothing, and
    neither do vectors of different lengths. Equal rows count as linked with each other.
    An empty table gives an empty result.
    """
    rows = vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<double>"), "label")
    ready = rows.where(usable(F.col("vector")) & F.col("label").isNotNull())
    distinct = ready.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = stored(distinct.withColumn("size", F.size("vector")), "distinct-vectors")
    found = stored(_compared(distinct, principal_axes(distinct), threshold), "vector-links")
    roots = components(found.where("id <> least").select(F.col("id").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = distinct.join(links, "id", "left").join(roots, "id", "left").select(
        F.col("label").alias("_label"),
        F.col("vector").alias("_vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"),
    )
    joined = rows.join(known, (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector")), "left")
    component = F.coalesce("component_id", "id")
    return joined.select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings with their near copies of the same label."""
    vectors = read_table(spark, sf_dir, "embeddings", ["vec_id", "embedding", "label"])
    return link_similar_vectors(vectors.toDF("id", "vector", "label")).withColumnRenamed("id", "vec_id")
