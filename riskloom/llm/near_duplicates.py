"""Near-duplicate documents by weighted Jaccard similarity (BagMinHash).

A document is the multiset of its five-word runs. Its signature comes from
Poisson processes: every run of words throws points over time and over its
weight (how often it occurs), each point hits one register, and a register keeps
its earliest hit. Weights are discretised to whole counts and arranged in doubling
intervals, so a run that occurs once needs one interval and a run that occurs w
times about log2(w). Two documents agree on a register with a probability equal to
sum(min of counts) / sum(max of counts). Only points earlier than the time by which
all registers are full are drawn, so a signature costs one hash per run of words and
a fixed number of points, not one hash per run and register.

Signatures are cut into bands. Documents that share a band are compared exactly, unless
a bound on their overlap already rules them out or they are linked through others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import hashing
from riskloom.llm.linking import cut, link, possible_members
from riskloom.sources.tables import read_table

WIDTH = 5
THRESHOLD = 0.8
BANDS = 16
ROWS_PER_BAND = 5
OUTLINE_WORDS = 16
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ALL = 2**64 - 1


def weighted_signatures(
    elements: np.ndarray, weights: np.ndarray, groups: np.ndarray, n_groups: int, registers: int
) -> np.ndarray:
    """Signatures of ``n_groups`` multisets given as (element hash, whole weight, group).

    Returns an array of n_groups x registers; groups without elements keep zeros.
    """
    total = np.bincount(groups, weights, n_groups)
    signature = np.zeros((n_groups, registers), dtype=np.uint64)
    horizon = np.where(total > 0, (np.log(registers) + 3) / np.maximum(total, 1), 0.0)
    open_groups = total > 0
    while open_groups.any():
        rows = np.flatnonzero(open_groups[groups])
        slots, times, marks = _points(elements[rows], weights[rows], groups[rows], horizon, registers)
        first = np.full(n_groups * registers, np.inf)
        np.minimum.at(first, slots, times)
        won = times == first[slots]
        flat = signature.reshape(-1)
        flat[slots[won]] = marks[won]
        open_groups &= ~np.isfinite(first.reshape(n_groups, registers)).all(axis=1)
        horizon = horizon * 2
    return signature


def _points(elements, weights, groups, horizon, registers):
    """All points before each group's horizon: (group and register, time, mark)."""
    found = []
    level = 0
    while len(elements):
        low, size = (0, 1) if level == 0 else (1 << (level - 1), 1 << (level - 1))
        more = weights > low
        elements, weights, groups = elements[more], weights[more], groups[more]
        seed = hashing.mix(elements + np.uint64((level + 1) * 0xD1B54A32D192ED03 & _ALL))
        weight, group, time = weights, groups, np.zeros(len(seed))
        step = 0
        while len(seed):
            step += 1
            draw = hashing.mix(seed + np.uint64(step * int(_STEP) & _ALL))
            time = time - np.log(hashing.uniform(draw)) / (registers * size)
            early = time < horizon[group]
            seed, weight, group, time, draw = seed[early], weight[early], group[early], time[early], draw[early]
            # The time comes from the upper 53 bits, the register from the lower 11.
            slot = group * registers + (draw & np.uint64(2047)).astype(np.int64) % registers
            if size > 1:
                unit = low + (hashing.uniform(hashing.mix(draw)) * size).astype(np.int64)
                kept = unit < weight
                found.append((slot[kept], time[kept], draw[kept]))
            else:
                found.append((slot, time, draw))
        level += 1
    return tuple(np.concatenate(x) for x in zip(*found))


def count_shingles(words: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word runs of each row with their counts: (hash, count, row), by row."""
    runs, rows = hashing.shingles(words, at, width)
    keys = np.sort((rows.astype(np.uint64) << np.uint64(48)) | (runs >> np.uint64(16)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return keys & np.uint64((1 << 48) - 1), counts, (keys >> np.uint64(48)).astype(np.int64)


def word_run_bags(texts: pa.Array, width: int = WIDTH) -> list[tuple[np.ndarray, np.ndarray]]:
    """The multiset of word runs of each text: sorted elements and their counts."""
    bags = []
    for _, words, at in hashing.word_hashes(texts):
        elements, counts, rows = count_shingles(words, at, width)
        cuts = np.searchsorted(rows, np.arange(len(at)))
        bags += [(elements[i:j], counts[i:j]) for i, j in zip(cuts[:-1], cuts[1:])]
    return bags


def signed_documents(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Rows (doc_id, digest, digest2, bands): a hash of the whole multiset and the band keys.

    Documents without a word have null bands.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for row, words, at in hashing.word_hashes(batch.column(1)):
                n = len(at) - 1
                elements, counts, rows = count_shingles(words, at, width)
                signature = weighted_signatures(elements, counts, rows, n, BANDS * ROWS_PER_BAND)
                bands = np.full((n, BANDS), 7, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for i in range(ROWS_PER_BAND):
                    bands = hashing.mix(bands * _STEP + signature[:, i::ROWS_PER_BAND])
                marks = hashing.mix(elements * _STEP + counts.astype(np.uint64))
                digests = [np.zeros(n, dtype=np.uint64), np.zeros(n, dtype=np.uint64)]
                np.add.at(digests[0], rows, marks)
                np.add.at(digests[1], rows, hashing.mix(marks ^ _STEP))
                empty = np.diff(at) == 0
                offsets = pa.array(np.arange(n + 1, dtype=np.int32) * BANDS, mask=np.append(empty, False))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(row, n),
                        pa.array(digests[0].view(np.int64)),
                        pa.array(digests[1].view(np.int64)),
                        pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1).view(np.int64))),
                    ],
                    ["doc_id", "digest", "digest2", "bands"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, digest long, digest2 long, bands array<long>"
    )


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, class_id) for every document that has a near duplicate.

    ``class_id`` is the smallest doc_id of the group. Documents with equal
    multisets are folded into one item first, so a large group of copies costs
    one signature lookup. Documents without a word are never duplicates.
    """
    signed = cut(signed_documents(docs).where("bands is not null"))
    items = cut(signed.groupBy("digest", "digest2").agg(F.min(F.struct("doc_id", "bands")).alias("first"), F.count("*").alias("n")))
    texts = lambda ids: (
        possible_members(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), "id", ids, "_known")
        .where("_known")
        .drop("_known")
        .join(ids, "id", "left_semi")
        .dropDuplicates(["id"])
    )
    rows = items.select(F.col("first.doc_id").alias("id"), F.explode("first.bands").alias("band"))
    roots = link(rows, texts, word_run_bags, THRESHOLD, OUTLINE_WORDS)
    placed = items.select("digest", "digest2", "n", F.col("first.doc_id").alias("id")).join(roots, "id", "left")
    grouped = placed.where("n > 1 or root is not null").select(
        "digest", "digest2", F.coalesce("root", "id").alias("class_id")
    )
    return signed.select("doc_id", "digest", "digest2").join(grouped, ["digest", "digest2"]).select("doc_id", "class_id")


def label_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) to one row per row: doc_id, class_id and whether it is the one to keep.

    The smallest doc_id of a group stays. Null and empty texts, and texts without
    a letter or digit, are classes of their own.
    """
    groups = cut(duplicate_groups(docs).distinct())
    class_id = F.coalesce("class_id", "doc_id")
    return (
        docs.select(F.col("doc_id").cast("long"))
        .join(groups, "doc_id", "left")
        .select("doc_id", class_id.alias("class_id"), (class_id == F.col("doc_id")).alias("kept"))
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that nearly repeat one with a smaller doc_id. All columns stay."""
    extra = cut(duplicate_groups(docs).where("doc_id <> class_id").select("doc_id").distinct())
    rows = docs.select(F.struct("*").alias("row"), "doc_id")
    flagged = possible_members(rows, "doc_id", extra, "maybe_extra")
    sure = flagged.where("not maybe_extra")
    checked = flagged.where("maybe_extra").join(extra, "doc_id", "left_anti")
    return sure.unionByName(checked).select("row.*")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return label_near_duplicates(read_table(spark, sf_dir, "documents"))
