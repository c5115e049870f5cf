"""Mixing a corpus to target weights over a tree of groups.

The levels of the tree are columns, outermost first (say domain, language, source). A
token budget runs down the tree: each node splits its budget among its children by
weight, no child gets more than its documents can give in ``max_epochs`` passes, and
what a child cannot use goes to its siblings. Because a node never gets more than its
whole subtree can give, only what all siblings together cannot use reaches the next
level up.

A leaf then spends its budget on whole passes over its documents and on the first part
of one more pass, in an order drawn from a seed. Hash ranges of that order are summed
first, so only the one range where the budget ends is sorted, however large the leaf.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.linking import cut
from riskloom.sources.tables import read_table

RANGES = 4096
BROADCAST_LEAVES = 100_000


def count_tokens(text: Column) -> Column:
    """Words separated by white space, at least 1, so that no document is free."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("long")


def share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split ``budget`` of each parent among its rows (weight, capacity) and replace it with each row's part.

    The exact solution of part = min(capacity, weight * level) with one level per
    parent: rows are taken by rising capacity per weight, and the level is what
    remains after all rows that fill up.
    """
    order = Window.partitionBy(*parent).orderBy("_fill", *[c for c in nodes.columns if c not in parent])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy(*parent)
    level = (F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (
        nodes.withColumn("_fill", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(float("inf")))
        .withColumn("_level", F.when(F.sum("weight").over(rest) > 0, level))
        .withColumn("_level", F.max(F.when(F.col("_fill") > F.col("_level"), F.col("_level"))).over(whole))
        .withColumn(
            "budget",
            F.when(F.col("weight") <= 0, 0.0)
            .when(F.col("_level").isNull(), F.col("capacity"))
            .otherwise(F.least("capacity", F.col("weight") * F.col("_level"))),
        )
        .drop("_fill", "_level")
    )


def leaf_budgets(
    leaves: DataFrame, levels: list[str], budget: float, weights: dict[tuple[str, str], float], max_epochs: int
) -> DataFrame:
    """Token budget of each leaf (levels..., tokens): the tree walk from the root down.

    ``weights`` maps (level, value) to a relative weight; groups not named weigh 1.
    """
    weight = {}
    for level in levels:
        weight[level] = F.lit(1.0)
        for (name, value), w in weights.items():
            if name == level:
                weight[level] = F.when(F.col(level) == value, float(w)).otherwise(weight[level])
    # A group of weight 0 takes nothing at any level, so it adds nothing to what its ancestors can take.
    wanted = reduce(Column.__and__, [weight[level] > 0 for level in levels])
    leaves = leaves.withColumn("capacity", F.when(wanted, F.col("tokens") * float(max_epochs)).otherwise(0.0))
    above = leaves.groupBy().agg(F.least(F.sum("capacity"), F.lit(float(budget))).alias("budget"))
    plan = above.withColumn("_root", F.lit(0))
    for depth, level in enumerate(levels):
        path = levels[: depth + 1]
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight[level])
        parent = path[:-1] or ["_root"]
        if depth == 0:
            nodes = nodes.withColumn("_root", F.lit(0))
        plan = share_out(nodes.join(plan.select(*parent, "budget"), parent), parent).select(*path, "budget")
    return leaves.join(plan, levels).drop("capacity")


def mix_to_weights(
    docs: DataFrame,
    levels: list[str],
    weights: dict[tuple[str, str], float] | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``copies``, how often the mix holds each document; rows with 0 copies go.

    The budget is ``budget_share`` times the tokens of ``docs``. A null group value is
    a group of its own, named ``unknown``. Null and empty texts count one token. Rows
    with equal ids and texts share one place in the order, and are kept or dropped alike.
    An empty table gives an empty mix.
    """
    keys = [f"_level{i}" for i in range(len(levels))]
    named = [F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(k) for k, c in zip(keys, levels)]
    place = F.xxhash64(F.lit(seed), F.col(id_column), F.length("text"))
    ready = docs.select(F.struct("*").alias("_row"), *named, count_tokens(F.col("text")).alias("n_tokens"), place.alias("_place"))
    ready = ready.withColumn("_range", F.pmod("_place", F.lit(RANGES)))
    ranges = cut(ready.groupBy(*keys, "_range").agg(F.sum("n_tokens").alias("tokens")))
    leaves = ranges.groupBy(*keys).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    renamed = {(keys[levels.index(level)], value): w for (level, value), w in (weights or {}).items()}
    plan = leaf_budgets(leaves, keys, total * budget_share, renamed, max_epochs)
    passes = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    plan = plan.select(*keys, passes.alias("_passes"), (F.col("budget") - passes * F.col("tokens")).alias("_extra"))
    running = F.sum("tokens").over(Window.partitionBy(*keys).orderBy("_range"))
    reached = ranges.withColumn("_until", running).join(plan, keys).where("_until > _extra")
    plan = cut(
        reached.groupBy(*keys, "_passes", "_extra").agg(
            F.min("_range").alias("_last"), F.min_by(F.col("_until") - F.col("tokens"), "_range").alias("_before")
        )
    )
    # A leaf whose extra pass takes every range has no last range; its budget then is a whole pass.
    small = plan.count() <= BROADCAST_LEAVES
    placed = ready.join(F.broadcast(plan) if small else plan, keys)
    edge = placed.where("_range = _last").select(*keys, "_place", "n_tokens", "_before", "_extra")
    sums = edge.groupBy(*keys, "_place", "_before", "_extra").agg(F.sum("n_tokens").alias("_own"))
    order = Window.partitionBy(*keys).orderBy("_place")
    stop = (
        sums.withColumn("_until", F.col("_before") + F.sum("_own").over(order))
        .where("_until <= _extra")
        .groupBy(*keys)
        .agg(F.max("_place").alias("_stop"))
    )
    stop = cut(stop)
    placed = placed.join(F.broadcast(stop) if small else stop, keys, "left")
    extra = F.expr("_range < _last or (_range = _last and coalesce(_place <= _stop, false))").cast("long")
    mixed = placed.withColumn("copies", (F.col("_passes") + extra).cast("int")).where("copies > 0")
    return mixed.select(*[F.col("_row")[c].alias(c) for c in docs.columns if c not in ("n_tokens", "copies")], "n_tokens", "copies")


def with_length_form(docs: DataFrame) -> DataFrame:
    """``docs`` with ``domain``: notes, articles or books, by the length of the text."""
    size = F.coalesce(F.length("text"), F.lit(0))
    return docs.withColumn("domain", F.when(size < 1000, "note").when(size < 10000, "article").otherwise("book"))


TARGET_WEIGHTS = {("domain", "article"): 3.0, ("domain", "book"): 2.0, ("lang", "en"): 3.0}


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each document enters a mix of the corpus's own size that follows the target weights."""
    docs = with_length_form(read_table(spark, sf_dir, "documents", ["doc_id", "text", "lang", "source"]))
    return mix_to_weights(docs, ["domain", "lang", "source"], TARGET_WEIGHTS).drop("text")
