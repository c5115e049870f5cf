"""Aligning the tokens that two tokenizers cut a text into.

Both tokenizations cover the same bytes. Which token covers which byte is a sparse 0/1
matrix per tokenizer, kept as compressed rows. The product of one matrix with the other's
transpose, worked out row by row, holds the bytes that each pair of tokens shares: these
are the overlap links. Places where both tokenizations end a token cut them into groups;
products of the token-group matrices link all tokens of a group.

Neither tokenizer joins anything across the start of white space, so texts are cut there
and every distinct piece is aligned once. How many documents hold a pair of linked tokens
is counted over the whole corpus, which tells the usual partner of a token from a chance one.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.tokenizer_files import tokenizer_file
from riskloom.llm.worker_memory import held
from riskloom.llm.written import stored
from riskloom.sources.tables import read_table

REMEMBERED = 400_000
SLICE_CHARS = 1_000_000
#: Rows of the pair counts that are broadcast at once (about 40 bytes each).
COUNTS_AT_ONCE = 2_000_000


class Rows(NamedTuple):
    """A sparse 0/1 matrix: the columns of row i are ``items[starts[i] : starts[i + 1]]``."""

    starts: np.ndarray
    items: np.ndarray

    @classmethod
    def sized(cls, sizes: np.ndarray, items: np.ndarray) -> Rows:
        return cls(np.concatenate([[0], np.cumsum(sizes)]), items)

    def transposed(self, columns: int) -> Rows:
        order = np.argsort(self.items, kind="stable")
        row = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        return Rows.sized(np.bincount(self.items, minlength=columns), row[order])


def product_sizes(a: Rows, b: Rows) -> np.ndarray:
    """How many terms each row of the product of ``a`` and ``b`` adds up."""
    terms = np.concatenate([[0], np.cumsum(np.diff(b.starts)[a.items])])
    return terms[a.starts[1:]] - terms[a.starts[:-1]]


def product(a: Rows, b: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of the non-zero cells of the product of ``a`` and ``b``.

    Each row of ``a`` gathers the rows of ``b`` that its columns name, and equal columns add up.
    """
    sizes = np.diff(b.starts)[a.items]
    rows = np.repeat(np.arange(len(a.starts) - 1), product_sizes(a, b))
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - b.starts[a.items], sizes)
    width = int(b.items.max(initial=0)) + 1
    cells, values = np.unique(rows * width + b.items[at], return_counts=True)
    return cells // width, cells % width, values


class Alignment(NamedTuple):
    """Links between the tokens of two tokenizations with the given token lengths in bytes."""

    one: np.ndarray
    two: np.ndarray
    shared_bytes: np.ndarray
    groups_one: Rows
    groups_two: Rows


def align(lengths_one: np.ndarray, lengths_two: np.ndarray) -> Alignment:
    """Overlap links, and the tokens of each group, of two tokenizations of the same bytes."""
    sides = []
    cuts = np.intersect1d(np.cumsum(lengths_one), np.cumsum(lengths_two))
    for lengths in (lengths_one, lengths_two):
        covered = Rows.sized(lengths, np.arange(lengths.sum()))
        group = Rows(np.arange(len(lengths) + 1), np.searchsorted(cuts, np.cumsum(lengths)))
        sides.append((covered, group.transposed(len(cuts))))
    (one, groups_one), (two, groups_two) = sides
    return Alignment(*product(one, two.transposed(int(lengths_one.sum()))), groups_one, groups_two)


class PieceAligner:
    """Both tokenizers with a memory of aligned pieces of text."""

    # A piece is white space and what follows, up to the next space or line break. No token spans such a place.
    _find = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+").findall

    def __init__(self, byte_level: bytes, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.one = Tokenizer.from_str(byte_level.decode())
        self.one.encode_special_tokens = True
        self.two = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters = _byte_letters()
        names = self.one.get_vocab(with_added_tokens=True)
        self.bytes_one = [b""] * (max(names.values()) + 1)
        for name, token in names.items():
            self.bytes_one[token] = bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode()
        self.width = self.two.get_piece_size()
        self.bytes_two = [
            bytes([int(name[3:5], 16)]) if self.two.is_byte(token) else name.replace("▁", " ").encode()
            for token, name in ((i, self.two.id_to_piece(i)) for i in range(self.width))
        ]
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[bytes] = []
        #: Per piece: tokens of both kinds, groups, group links, whether both cover its bytes.
        self.counts = np.zeros((0, 5), dtype=np.int64)
        self.links = Rows(np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int64))

    def _tokens(self, pieces: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        one = [found.ids for found in self.one.encode_batch_fast(pieces, add_special_tokens=False)]
        # The second tokenizer puts a space before each text. A letter in front takes it, and both go again.
        return one, [ids[1:] for ids in self.two.encode(["x" + p for p in pieces], num_threads=1)]

    def _learn(self, pieces: list[str]) -> None:
        one, two = self._tokens(pieces)
        whole = np.ones(len(pieces), dtype=bool)
        for i, piece in enumerate(pieces):
            raw = piece.encode()
            if any(b"".join(map(table.__getitem__, ids)) != raw for table, ids in ((self.bytes_one, one[i]), (self.bytes_two, two[i]))):
                whole[i], one[i], two[i] = False, [], []
        ids = [np.array([t for part in side for t in part], dtype=np.int64) for side in (one, two)]
        sizes = [np.array([len(part) for part in side]) for side in (one, two)]
        length = [np.array([len(b) for b in table])[side] for table, side in zip((self.bytes_one, self.bytes_two), ids)]
        made = align(*length)
        ends = [np.concatenate([[0], np.cumsum(s)]) for s in sizes]
        links = np.searchsorted(made.one, ends[0])
        first_group = np.searchsorted(made.groups_one.starts[:-1], ends[0])
        tied = np.concatenate([[0], np.cumsum(product_sizes(made.groups_one.transposed(len(ids[0])), made.groups_two))])
        pairs = ids[0][made.one] * self.width + ids[1][made.two]
        written = [[str(t) for t in side.tolist()] for side in ids]
        groups = [
            f"{','.join(written[0][a:b])}|{','.join(written[1][c:d])}"
            for a, b, c, d in zip(*(x for g in (made.groups_one, made.groups_two) for x in (g.starts[:-1].tolist(), g.starts[1:].tolist())))
        ]
        self.groups += [";".join(groups[i:j]).encode() for i, j in zip(first_group[:-1], first_group[1:])]
        counts = np.stack([*sizes, np.diff(first_group), np.diff(tied[ends[0]]), whole], axis=1)
        self.counts = np.concatenate([self.counts, counts])
        self.links = Rows(
            np.concatenate([self.links.starts, self.links.starts[-1] + links[1:]]), np.concatenate([self.links.items, pairs])
        )
        first = len(self.numbers)
        self.numbers.update((piece, first + i) for i, piece in enumerate(pieces))

    def measure(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], Rows, np.ndarray]:
        """Counts, group digest, and linked pairs of ids with how often each occurs, for every text.

        The counts are tokens of both kinds, groups, overlap links and links within groups.
        """
        split = [self._find(" " + text) if text else [] for text in texts]
        new = {piece for pieces in split for piece in pieces} - self.numbers.keys()
        if len(self.numbers) + len(new) > REMEMBERED:
            self._forget()
            new = {piece for pieces in split for piece in pieces}
        if new:
            self._learn(sorted(new))
        places = [list(map(self.numbers.__getitem__, pieces)) for pieces in split]
        whole = self.counts[:, 4].astype(bool)
        places = [p if whole[p].all() else [] for p in places]
        digests = [hashlib.sha256(b";".join(map(self.groups.__getitem__, p))).hexdigest() if p else "" for p in places]
        ends = np.concatenate([[0], np.cumsum([len(p) for p in places])])
        at = np.fromiter((i for p in places for i in p), np.int64, ends[-1])
        n_links = np.diff(self.links.starts)
        each = np.column_stack([self.counts[at, :3], n_links[at], self.counts[at, 3]])
        total = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(each, axis=0)])
        texts_pieces = Rows(ends, at)
        rows = np.repeat(np.arange(len(texts)), product_sizes(texts_pieces, self.links))
        starts = self.links.starts[at]
        found = self.links.items[np.arange(len(rows)) - np.repeat(np.cumsum(n_links[at]) - n_links[at] - starts, n_links[at])]
        width = len(self.bytes_one) * self.width
        cells, times = np.unique(rows * width + found, return_counts=True)
        pairs = Rows(np.searchsorted(cells, np.arange(len(texts) + 1) * width), cells % width)
        return np.diff(total[ends], axis=0), digests, pairs, times


def _byte_letters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def linked_tokens(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """Per document: doc_id, counts, group digest, and arrays of linked id pairs and their occurrences.

    A pair (one, two) is written ``one * width + two``, where ``width`` is the size of the
    second vocabulary. Texts that are null or empty, or that a tokenizer does not give back
    byte by byte, have no tokens. Equal rows are each reported.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))
    counts = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]
    names = ["doc_id", *counts, "groups_sha256", "pairs", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = held((PieceAligner, *shared.value), lambda: PieceAligner(*shared.value))
        for batch in batches:
            for first, texts in _slices(batch.column(1)):
                found, digests, linked, times = aligner.measure(texts)
                offsets = pa.array(linked.starts.astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int64))) for x in (linked.items, times)]
                ids = batch.column(0).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found.T), pa.array(digests), *lists], names)

    kinds = ", ".join(f"{c} long" for c in counts)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"doc_id long, {kinds}, groups_sha256 string, pairs array<long>, times array<long>"
    )


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of texts of about ``SLICE_CHARS`` together, each with its first row."""
    first, held, weight = 0, [], 0
    for value in texts:
        held.append(value.as_py())
        weight += len(held[-1] or "")
        if weight >= SLICE_CHARS:
            yield first, held
            first, held, weight = first + len(held), [], 0
    if held:
        yield first, held


def align_documents(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """Token links of every document, weighed by how many documents hold the same pair of tokens.

    ``n_best`` counts the links to the usual partner: the one that most documents link with
    that token of the first tokenizer, ties included. ``count_sum`` adds up the documents
    of all links. The pair counts are looked up in parts of bounded size, so their number
    does not matter. An empty table gives an empty result.
    """
    width = sentencepiece.SentencePieceProcessor(model_proto=pieces).get_piece_size()
    found = stored(linked_tokens(docs, byte_level, pieces).withColumn("row", F.monotonically_increasing_id()), "token-links")
    counts = found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    partners = Window.partitionBy(F.expr(f"pair div {width}"))
    counts = stored(counts.withColumn("best", F.col("docs") == F.max("docs").over(partners)), "token-pairs")
    parts = max(1, -(-counts.count() // COUNTS_AT_ONCE))
    links = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    weighed = []
    for part in range(parts):
        some = counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part)
        weighed.append(links.join(F.broadcast(some), F.col("pairs") == F.col("pair")))
    best, total = F.sum(F.when(F.col("best"), F.col("times"))), F.sum(F.col("times") * F.col("docs"))
    sums = [w.groupBy("row").agg(best.alias("n_best"), total.alias("count_sum")) for w in weighed]
    sums = reduce(DataFrame.unionByName, sums).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return found.drop("pairs", "times").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document aligned between the byte-level and the piece vocabulary."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    return align_documents(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
