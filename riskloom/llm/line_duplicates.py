"""Removing repeated and nearly repeated lines across documents.

A line is the set of its seven-character runs in lower case. One-permutation MinHash
gives its signature: every run is hashed once and falls into one register, which keeps
the least hash; empty registers borrow from the next full one. Lines that share a
band are compared by exact Jaccard similarity, and union-find joins the links. Of each
group only the first line (by document, then position) stays.

A line shorter than a run has only itself as a run, so only its exact copies (but for
case) can match it, and it needs no bands. Lines without a letter or digit are never
removed: they are blank lines, brackets, bullets and rules, which carry structure rather
than content.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import hashing
from riskloom.llm.linking import components, cut, link, linked_in_buckets, possible_members, shared_buckets
from riskloom.llm.written import stored
from riskloom.sources.tables import read_table

WIDTH = 7
THRESHOLD = 0.8
BANDS = 6
ROWS_PER_BAND = 3
BAND_BYTES = 5
OUTLINE_WORDS = 4
_LINE_BREAK = 10
#: Size of the bitmap that tells which lines are compared.
PLACE_BITS = 1 << 25


def _slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, code points, row offsets in code points)."""
    for row, data, offsets in hashing.text_slices(texts):
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        if len(points) != len(data):
            before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            offsets = before[offsets]
        yield row, points, offsets


@cache
def letters_and_digits() -> np.ndarray:
    """For every code point, whether it is a letter or digit."""
    return np.fromiter((chr(point).isalnum() for point in range(sys.maxunicode + 1)), dtype=bool)


def line_spans(points: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, row and number within the row of each line that has content."""
    breaks = np.flatnonzero(points == _LINE_BREAK)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    rows = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])
    order = np.lexsort((starts, rows))
    starts, rows = starts[order], rows[order]
    last = np.append(rows[1:] != rows[:-1], True)
    ends = np.where(last, offsets[rows + 1], np.append(starts[1:] - 1, 0))
    numbers = np.arange(len(rows)) - np.searchsorted(rows, rows)
    worded = np.concatenate([[0], np.cumsum(letters_and_digits()[points])])
    kept = worded[ends] > worded[starts]
    return starts[kept], ends[kept], rows[kept], numbers[kept]


def character_runs(points: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` characters and the span it belongs to; short spans have one run."""
    runs = np.maximum(ends - starts - width + 1, 1)
    spans = np.repeat(np.arange(len(starts)), runs)
    at = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs - starts, runs)
    stop = np.minimum(at + width, ends[spans])
    return hashing.between(hashing.running_hash(points), at, stop), spans


def minhash(runs: np.ndarray, spans: np.ndarray, n_spans: int, registers: int) -> np.ndarray:
    """One-permutation MinHash signatures, n_spans x registers."""
    none = np.uint64(2**64 - 1)
    least = np.full(n_spans * registers, none)
    np.minimum.at(least, spans * registers + (runs % np.uint64(registers)).astype(np.int64), runs)
    least = least.reshape(n_spans, registers)
    filled = least.copy()
    for i in range(2 * registers - 2, -1, -1):
        here, after = i % registers, (i + 1) % registers
        filled[:, here] = np.where(least[:, here] == none, filled[:, after] + np.uint64(1), least[:, here])
    return filled


def _packed(bands: np.ndarray) -> pa.Array:
    """The band keys of each line, ``BAND_BYTES`` of each, in one binary value."""
    raw = np.ascontiguousarray(bands).view(np.uint8).reshape(len(bands), BANDS, 8)[:, :, :BAND_BYTES]
    kind = pa.binary(BANDS * BAND_BYTES)
    return pa.FixedSizeBinaryArray.from_buffers(kind, len(bands), [None, pa.py_buffer(raw.tobytes())]).cast(pa.binary())


def signed_lines(docs: DataFrame) -> DataFrame:
    """One row per line: doc_id, line number from 0, a 128-bit digest, and the packed band keys.

    Lines shorter than a run have no band keys.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for row, points, offsets in _slices(batch.column(1)):
                starts, ends, rows, numbers = line_spans(points, offsets)
                n = len(starts)
                runs, spans = character_runs(points, starts, ends, WIDTH)
                signature = minhash(runs, spans, n, BANDS * ROWS_PER_BAND)
                bands = np.zeros((n, BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for i in range(ROWS_PER_BAND):
                    bands = hashing.mix(bands * np.uint64(hashing.BASE) + signature[:, i::ROWS_PER_BAND])
                whole, _ = character_runs(points, starts, ends, 1 << 62)
                other = hashing.mix(bands.sum(axis=1, dtype=np.uint64) + (ends - starts).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(rows + row)),
                        pa.array(numbers.astype(np.int32)),
                        pa.array(whole.view(np.int64)),
                        pa.array(other.view(np.int64)),
                        pc.if_else(pa.array(ends - starts >= WIDTH), _packed(bands), pa.scalar(None, pa.binary())),
                    ],
                    ["doc_id", "line", "digest", "digest2", "bands"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, line int, digest long, digest2 long, bands binary"
    )


def character_run_bags(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The set of character runs of each line: sorted elements, each counted once."""
    found = []
    for _, points, offsets in _slices(texts):
        runs, spans = character_runs(points, offsets[:-1], offsets[1:], WIDTH)
        cuts = np.searchsorted(spans, np.arange(len(offsets)))
        sets = [np.unique(runs[i:j]) for i, j in zip(cuts[:-1], cuts[1:])]
        found += [(elements, np.ones(len(elements), dtype=np.int64)) for elements in sets]
    return found


def _numbered_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (line, hash of a character run) for all runs of all lines."""
    for row, points, offsets in _slices(texts):
        runs, spans = character_runs(points, offsets[:-1], offsets[1:], WIDTH)
        yield spans + row, runs


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, lines): the numbers of the lines that repeat an earlier one."""
    lines = stored(signed_lines(docs), "signed-lines")
    first = F.min(F.struct("doc_id", "line", "bands")).alias("first")
    items = lines.groupBy("digest", "digest2").agg(first, F.count("*").alias("n"))
    items = stored(items.withColumn("id", F.monotonically_increasing_id()), "distinct-lines")
    split = docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("line", "text"))
    split = split.withColumn("_place", F.xxhash64("doc_id", "line"))

    def with_texts(members: DataFrame) -> DataFrame:
        """Rows (band, id, text) for rows (band, id). Only the lines asked for are shuffled."""
        bands = members.groupBy("id").agg(F.collect_list("band").alias("bands"))
        places = cut(items.select("id", "first.doc_id", "first.line").join(bands, "id"))
        wanted = possible_members(split, "_place", places.select(F.xxhash64("doc_id", "line")), "_known", PLACE_BITS)
        found = wanted.where("_known").select("doc_id", "line", "text").join(places, ["doc_id", "line"])
        return found.select(F.explode("bands").alias("band"), "id", "text")

    def texts(ids: DataFrame) -> DataFrame:
        return with_texts(ids.select("id", F.lit(0).alias("band"))).select("id", "text").dropDuplicates(["id"])

    keys = [F.xxhash64(F.lit(i), F.substring("first.bands", i * BAND_BYTES + 1, BAND_BYTES)) for i in range(BANDS)]
    rows = items.where("first.bands is not null").select("id", F.explode(F.array(*keys)).alias("band"))
    members, crowded = shared_buckets(rows)
    edges = linked_in_buckets(with_texts(members), _numbered_runs, THRESHOLD)
    if not crowded.isEmpty():
        joined = link(crowded, texts, character_run_bags, THRESHOLD, OUTLINE_WORDS)
        edges = edges.unionByName(joined.select(F.col("id").alias("a"), F.col("root").alias("b")))
    roots = components(edges)
    merged = items.select("id", "digest", "digest2", "first.doc_id", "first.line", "n").join(roots, "id", "left")
    alone = merged.where("root is null and n > 1").select(
        "digest", "digest2", F.struct("doc_id", "line").alias("winner")
    )
    joined = merged.where("root is not null")
    winners = joined.groupBy("root").agg(F.min(F.struct("doc_id", "line")).alias("winner"))
    winners = alone.unionByName(joined.join(winners, "root").select("digest", "digest2", "winner"))
    losers = lines.join(winners, ["digest", "digest2"]).where("struct(doc_id, line) <> winner")
    return losers.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, drop_emptied: bool = False) -> DataFrame:
    """``docs`` (doc_id, text, ...) with repeated lines taken out of ``text``.

    All columns stay, and ``lines_dropped`` (int) counts what went; a column of that name is replaced. A document whose
    lines all went keeps an empty text, or goes too with ``drop_emptied``. Null and
    empty texts pass unchanged. Documents without a repeated line skip the shuffle.
    """
    drops = cut(repeated_lines(docs))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long"), "text")
    flagged = possible_members(rows, "doc_id", drops.select("doc_id"), "hit")
    untouched = flagged.where("not hit").withColumn("lines_dropped", F.lit(0))
    kept = F.expr("filter(split(text, '\n'), (line, i) -> not array_contains(lines, i))")
    touched = (
        flagged.where("hit")
        .join(drops, "doc_id", "left")
        .withColumn("lines_dropped", F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")))
        .withColumn("text", F.when(F.col("lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
    )
    if drop_emptied:
        touched = touched.where("lines_dropped = 0 or trim(text) <> ''")
    names = [c for c in docs.columns if c != "lines_dropped"]
    columns = [*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in names], F.col("lines_dropped")]
    return untouched.select(columns).unionByName(touched.select(columns))


def line_deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the lines removed that repeat an earlier line of the corpus."""
    return drop_repeated_lines(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
