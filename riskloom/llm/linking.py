"""Linking near-duplicate items: band buckets, exact verification, union-find.

Every step is a Spark job whose rows grow with the input. A bucket never emits
all its pairs. Its members are first compared with pivots, at a cost linear in the
size of the bucket, which joins up groups of copies. Each pair that is still apart
is then either ruled out by a bound on its similarity, taken from short outlines
inside the join, or compared exactly. So no pair that shares a bucket is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import shared_dir

FILTER_BITS = 1 << 22
#: Members of a bucket that meet in one task when the pairs left over are looked up.
SLICE_MEMBERS = 500

#: Edges of a graph that lie in one partition at least.
PARTITION_EDGES = 250_000
#: Pairs of texts that are broken into elements at once.
PAIRS_AT_ONCE = 256

#: Largest bucket whose texts are compared within one task; larger ones are spread over tasks.
BUCKET_MEMBERS = 2000
PIECE_BYTES = 500_000
ROW_BITS = np.uint64(44)

#: Distinct sorted elements and their counts.
Bag = tuple[np.ndarray, np.ndarray]
Bags = Callable[[pa.Array], list[Bag]]


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and forget its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def possible_members(df: DataFrame, column: str, keys: DataFrame, flag: str, bits: int = FILTER_BITS) -> DataFrame:
    """Add boolean ``flag``: false where ``column`` is surely not in the one column of ``keys``.

    The keys are folded into a bitmap of fixed size (``bits``, in rows of 64), which is small enough to broadcast whatever the number of keys. A
    full bitmap only prunes less. Use it to keep rows out of a later shuffle.
    """
    bit = lambda c: F.pmod(F.xxhash64(c), F.lit(bits))
    words = (
        keys.select(bit(F.col(keys.columns[0])).alias("_bit"))
        .groupBy(F.shiftright("_bit", 6).alias("_word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(_bit & 63))")).alias("_bits"))
    )
    probed = df.withColumn("_probe", bit(F.col(column)))
    found = probed.join(F.broadcast(words), F.shiftright("_probe", 6) == F.col("_word"), "left")
    hit = F.expr("coalesce(shiftright(_bits, int(_probe & 63)) & 1L, 0L) = 1L")
    return found.withColumn(flag, hit).drop("_probe", "_word", "_bits")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b): one row (id, root) per node, root the smallest id.

    Union-find by alternating star contractions: each round hangs the larger
    neighbours of every node, then the smaller ones, under its least neighbour.
    The number of rounds grows with the logarithm of the longest chain. Lineage
    is cut after each round, so a lost executor costs one round at most. A small graph
    lies in few partitions, because each round leaves files for every partition of its shuffles.
    """
    forest = cut(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    )
    parts = max(forest.sparkSession.sparkContext.defaultParallelism, -(-forest.count() // PARTITION_EDGES))
    forest = forest.coalesce(parts)
    while True:
        both = forest.unionByName(forest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct().coalesce(parts)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        hung = large.join(least, "a")
        small = (
            hung.select("a", F.col("m").alias("b"))
            .unionByName(hung.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
            .distinct()
        )
        forest = cut(small.coalesce(parts))
        parents = forest.select(F.col("b").alias("a")).distinct()
        if forest.join(parents, "a", "left_semi").isEmpty():
            break
    roots = forest.groupBy("a").agg(F.min("b").alias("root"))
    return roots.select(F.col("a").alias("id"), "root").unionByName(
        roots.select(F.col("root").alias("id"), "root").distinct()
    )


def weighted_jaccard(a: Bag, b: Bag) -> float:
    """Exact overlap of two multisets: sum of the lesser counts over sum of the greater ones."""
    if not len(a[0]) or not len(b[0]):
        return 0.0
    at = np.minimum(np.searchsorted(b[0], a[0]), len(b[0]) - 1)
    both = b[0][at] == a[0]
    shared = np.minimum(a[1][both], b[1][at[both]]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


def outlines(bags: list[Bag], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each bag, and ``words`` 64-bit words that flag which hash slots its elements fill."""
    sizes = np.array([counts.sum() for _, counts in bags], dtype=np.int64)
    slots = np.zeros((len(bags), words * 64), dtype=bool)
    for row, (elements, _) in zip(slots, bags):
        row[(elements % np.uint64(words * 64)).astype(np.int64)] = True
    return sizes, np.packbits(slots, axis=1).view(np.int64)


def may_be_similar(a: str, b: str, words: int, threshold: float) -> str:
    """SQL condition that is false only if the outlines ``a`` and ``b`` rule out a similarity of ``threshold``.

    Each slot that only one bag fills holds at least one element the other lacks,
    which bounds what they share from above.
    """
    lacks = lambda x, y: " + ".join(f"bit_count({x}.flags[{i}] & ~{y}.flags[{i}])" for i in range(words))
    shared = f"least({a}.size - ({lacks(a, b)}), {b}.size - ({lacks(b, a)}))"
    return f"{shared} * {1 + threshold}D >= ({a}.size + {b}.size) * {threshold}D - 1e-6D"


def outlined(texts: DataFrame, bags: Bags, words: int) -> DataFrame:
    """Add ``size`` and ``flags``, the outline of each text, to rows (id, text)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, flags = outlines(bags(batch.column("text")), words)
            offsets = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * words)
            flags = pa.ListArray.from_arrays(offsets, pa.array(flags.reshape(-1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text"), pa.array(sizes), flags], ["id", "text", "size", "flags"]
            )

    return texts.select("id", "text").mapInArrow(add, "id long, text string, size long, flags array<long>")


def plausible(pairs: DataFrame, outline: DataFrame, words: int, threshold: float) -> DataFrame:
    """The ``pairs`` (a, b) that their outlines (id, size, flags) do not rule out."""
    x, y = outline.alias("x"), outline.alias("y")
    both = pairs.join(x, F.col("a") == F.col("x.id")).join(y, F.col("b") == F.col("y.id"))
    return both.where(may_be_similar("x", "y", words, threshold)).select("a", "b")


def verified(pairs: DataFrame, known: DataFrame, bags: Bags, threshold: float) -> DataFrame:
    """The ``pairs`` (a, b) whose texts in ``known`` (id, text) have a similarity of at least ``threshold``.

    Only texts that stand on a side of some pair are shuffled for that side.
    """

    def texts_of(side: str) -> DataFrame:
        paired = possible_members(known.select("id", "text"), "id", pairs.select(side), "_paired").where("_paired")
        return paired.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}"))

    both = pairs.join(texts_of("b"), "b").join(texts_of("a"), "a").select("a", "b", "text_a", "text_b")

    def prepared(texts: pa.Array) -> list[Bag]:
        """One bag per text; a text that recurs is worked out once."""
        coded = texts.dictionary_encode()
        distinct = bags(coded.dictionary)
        return [distinct[i] for i in coded.indices.to_pylist()]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, PAIRS_AT_ONCE):
                batch = whole.slice(start, PAIRS_AT_ONCE)
                sides = zip(prepared(batch.column("text_a")), prepared(batch.column("text_b")))
                keep = pa.array([weighted_jaccard(x, y) >= threshold for x, y in sides], pa.bool_())
                yield batch.select(["a", "b"]).filter(keep)

    return both.mapInArrow(compare, "a long, b long")


def bucket_links(elements: np.ndarray, buckets: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links (row, row) that join up all sets of a bucket whose Jaccard similarity reaches ``threshold``, also over others.

    ``elements`` are distinct and sorted: the number of the set in the bits from ``ROW_BITS`` on, below them a hash.
    ``buckets`` numbers the bucket of each set. In every round one set of each bucket, out of its smallest
    component, meets all sets of the other components. It is then done with, and so is a
    bucket whose remaining sets are all joined up. All buckets take their rounds together.
    """
    rows = np.arange(len(buckets))
    bounds = np.searchsorted(elements, np.arange(len(buckets) + 1).astype(np.uint64) << ROW_BITS)
    low, size = bounds[:-1], np.diff(bounds)
    group, live, found = rows.copy(), rows, []
    while len(live):
        members = np.bincount(group[live], minlength=len(rows))
        order = live[np.lexsort((live, members[group[live]], buckets[live]))]
        first = np.append(True, buckets[order[1:]] != buckets[order[:-1]])
        pivot = order[first][np.cumsum(first) - 1]
        apart = group[order] != group[pivot]
        near = np.minimum(size[order], size[pivot]) >= threshold * np.maximum(size[order], size[pivot])
        a, b = pivot[apart & near], order[apart & near]
        if len(a):
            ends = np.cumsum(size[a])
            at = np.arange(ends[-1]) - np.repeat(ends - size[a] - low[a], size[a])
            sought = (elements[at] & ((np.uint64(1) << ROW_BITS) - np.uint64(1))) | (np.repeat(b, size[a]).astype(np.uint64) << ROW_BITS)
            hits = elements[np.minimum(np.searchsorted(elements, sought), len(elements) - 1)] == sought
            shared = np.add.reduceat(hits, ends - size[a], dtype=np.int64)
            linked = shared / (size[a] + size[b] - shared) >= threshold
            a, b = a[linked], b[linked]
            found.append((a, b))
            renamed = rows.copy()
            renamed[group[b]] = group[a]
            group = renamed[group]
        # A bucket goes on while sets other than its pivot lie in several components.
        rest = order[~first]
        if not len(rest):
            break
        turn = np.append(True, buckets[rest[1:]] != buckets[rest[:-1]])
        number = np.cumsum(turn) - 1
        mixed = np.bincount(number, group[rest] != group[rest[turn]][number]) > 0
        live = rest[mixed[number]]
    if not found:
        return rows[:0], rows[:0]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def linked_in_buckets(
    members: DataFrame, elements: Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]], threshold: float
) -> DataFrame:
    """Edges (a, b) between similar texts of a bucket, given as rows (band, id, text).

    ``elements`` yields (row, hash of an element), in ascending order of rows. A bucket comes together in one task, so no row is made for
    a pair; use it for buckets of up to ``BUCKET_MEMBERS`` texts.
    """

    def compare(table: pa.Table) -> pa.RecordBatch:
        ids = table.column("id").to_numpy()
        bands = table.column("band").to_numpy()
        parts = []
        for rows, hashes in elements(table.column("text").combine_chunks()):
            part = np.sort((rows.astype(np.uint64) << ROW_BITS) | (hashes >> (np.uint64(64) - ROW_BITS)))
            parts.append(part[np.append(True, part[1:] != part[:-1])[: len(part)]])
        a, b = bucket_links(np.concatenate(parts), np.cumsum(np.append(0, bands[1:] != bands[:-1])), threshold)
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            bands = held.column("band").to_numpy()
            ends = np.flatnonzero(bands[1:] != bands[:-1]) + 1
            sizes = np.cumsum(pc.binary_length(held.column("text")).to_numpy())
            start = 0
            # The last bucket may go on in the next batch.
            while len(ends) and start < ends[-1]:
                reach = np.searchsorted(sizes, PIECE_BYTES + (sizes[start - 1] if start else 0))
                end = int(ends[max(np.searchsorted(ends, reach, "right") - 1, np.searchsorted(ends, start, "right"))])
                yield compare(held.slice(start, end - start))
                start = end
            held = held.slice(start)
        if held is not None and len(held):
            yield compare(held)

    grouped = members.select("band", "id", "text").repartition("band").sortWithinPartitions("band")
    return grouped.mapInArrow(run, "a long, b long")


def shared_buckets(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The (band, id) rows of buckets with several members: those of up to ``BUCKET_MEMBERS``, and those of larger ones.

    Of small buckets with the same members only one is kept; two or three
    members follow from the least, the greatest and the exclusive or of their ids.
    """
    ids = [F.min("id").alias("low"), F.max("id").alias("high"), F.bit_xor("id").alias("mixed")]
    buckets = cut(rows.groupBy("band").agg(F.count("*").alias("n"), *ids).where("n > 1"))
    small = buckets.where("n <= 3").groupBy("n", "low", "high", "mixed").agg(F.min("band").alias("band"))
    listed = F.expr("if(n = 2, array(low, high), array(low, high, mixed ^ low ^ high))")
    small = small.select("band", F.explode(listed).alias("id"))
    rest = buckets.where("n > 3").select("band", "n")
    crowded = possible_members(rows, "band", rest.select("band"), "_shared").where("_shared").drop("_shared")
    crowded = cut(crowded.join(rest, "band"))
    within = crowded.where(F.col("n") <= BUCKET_MEMBERS).select("band", "id")
    return small.unionByName(within), crowded.where(F.col("n") > BUCKET_MEMBERS).select("band", "id")


def link(
    rows: DataFrame,
    texts: Callable[[DataFrame], DataFrame],
    bags: Bags,
    threshold: float,
    words: int,
    rounds: int = 1,
) -> DataFrame:
    """Components of near-duplicate items, given as (id, band) rows: (id, root) for items with a partner.

    ``texts`` returns (id, text) for a frame of ids, ``bags`` the multisets to compare;
    ``words`` is the length of their outlines.

    First each member of a bucket is compared with its hub, the member that shares
    the most buckets and so the likely origin of a group of edited copies. In
    ``rounds`` further rounds a random member is drawn from buckets that still hold
    several components, and those outside its component are compared with it. Last,
    all pairs still apart are looked up (``_pairs_apart``) and compared. Texts are only
    shuffled for pairs that their short outlines do not rule out.
    """
    buckets = cut(rows.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"))
    crowded = possible_members(rows, "band", buckets.select("band"), "_shared").where("_shared").drop("_shared")
    members = cut(crowded.join(buckets, "band"))
    known = cut(outlined(texts(members.select("id").distinct()), bags, words))
    outline = known.select("id", "size", "flags")
    shared = members.groupBy("id").agg(F.sum("n").alias("shared"))
    hubs = members.join(shared, "id").groupBy("band").agg(F.max(F.struct("shared", "id"))["id"].alias("hub"))
    tried = cut(_pairs(members.join(hubs, "band").select("id", "hub")))
    likely = cut(plausible(tried, outline, words, threshold))
    groups = cut(components(verified(likely, known, bags, threshold)))
    for turn in range(rounds + 1):
        placed = members.join(groups, "id", "left").select("band", "id", "n", F.coalesce("root", "id").alias("root"))
        drawn = F.max_by(F.struct("id", "root"), F.xxhash64("id", "band", F.lit(turn))).alias("drawn")
        mixed = placed.groupBy("band").agg(drawn, F.min("root").alias("low"), F.max("root").alias("high"))
        apart = cut(placed.join(mixed.where("low <> high").select("band", "drawn"), "band"))
        if turn < rounds:
            strangers = _pairs(apart.where("root <> drawn.root").select("id", "drawn.id"))
        else:
            strangers = _pairs_apart(apart, outline, words, threshold)
        fresh = cut(strangers.join(tried, ["a", "b"], "left_anti"))
        likely = cut(plausible(fresh, outline, words, threshold)) if turn < rounds else fresh
        found = verified(likely, known, bags, threshold)
        members, tried = apart.select("band", "id", "n"), tried.unionByName(fresh)
        groups = cut(components(groups.select(F.col("id").alias("a"), F.col("root").alias("b")).unionByName(found)))
    return groups


def _pairs_apart(apart: DataFrame, outline: DataFrame, words: int, threshold: float) -> DataFrame:
    """Pairs of a bucket that lie in different components and may be similar.

    ``apart`` holds (band, id, n, root, drawn). Members in the component of the drawn
    one need no comparison with each other, so only the others look for partners.
    Large buckets are dealt into slices, and each searching member visits all of them.
    """
    known = apart.join(outline, "id").withColumn("slices", F.ceil(F.col("n") / SLICE_MEMBERS).cast("int"))
    homes = known.withColumn("slice", F.pmod(F.xxhash64("id"), "slices").cast("int")).alias("y")
    seekers = known.where("root <> drawn.root").withColumn("slice", F.explode(F.expr("sequence(0, slices - 1)"))).alias("x")
    # Slices are few bytes but much work, so they keep their own partitions instead of being merged by size.
    parts = int(apart.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seekers, homes = (side.repartition(parts, "band", "slice") for side in (seekers, homes))
    once = "x.root <> y.root and (y.root = y.drawn.root or x.id > y.id)"
    near = f"x.size >= {threshold}D * y.size - 1e-6D and y.size >= {threshold}D * x.size - 1e-6D"
    bound = may_be_similar("x", "y", words, threshold)
    met = F.expr(f"x.band = y.band and x.slice = y.slice and {once} and {near} and {bound}")
    return _pairs(seekers.join(homes, met).select("x.id", "y.id"))


def _pairs(*frames: DataFrame) -> DataFrame:
    """Distinct unordered pairs (a > b) of the two columns of the frames."""
    every = reduce(DataFrame.union, frames).toDF("x", "y").where("x <> y")
    return every.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()
