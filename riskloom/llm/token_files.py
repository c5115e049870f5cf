"""Token ids in Parquet files made for selective reading.

One row per document: its id, its first token's position in the file, its length, and
the ids as a list column. Ids are dictionary-encoded, which stores them in 16 bits or
less. Row groups and pages are small enough that the page indexes let a reader skip to
a range of documents, and counts are read without touching the ids. Files are in
ascending order of ``doc_id``, and so are the rows in each.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.tokenizer_files import tokenizer_file
from riskloom.llm.worker_memory import held
from riskloom.session import shared_dir
from riskloom.sources.tables import read_table

REMEMBERED = 1_000_000
SLICE_ROWS = 1000
LAYOUT = {
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}


class WordCoder:
    """The tokenizer library with a memory of words.

    The vocabulary drops white space and never joins across it, so a text's ids are
    those of its words, and every distinct word is encoded once.
    """

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.library = Tokenizer.from_str(definition.decode())
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        #: The ids of word i are ids[starts[i] : starts[i + 1]].
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _learn(self, words: list[str]) -> None:
        found = [x.ids for x in self.library.encode_batch_fast(words, add_special_tokens=False)]
        ends = self.starts[-1] + np.cumsum([len(ids) for ids in found])
        self.starts = np.concatenate([self.starts, ends])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(ends[-1] - len(self.ids)))])
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's end; null counts as empty."""
        # The vocabulary has lower case only and parts words from a mark after them; doing so first leaves fewer words.
        # Lower case comes second because Arrow reads the wrong bytes when it folds a slice of a large string array.
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        parted = pc.replace_substring_regex(texts, r"([\pL\pN])([.,;:!?])(\s|$)", r"\1 \2\3")
        split = pc.ascii_split_whitespace(pc.ascii_lower(parted))
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        new = [word for word in words if word not in self.numbers]
        if len(self.numbers) + len(new) > REMEMBERED:
            self._forget()
            new = words
        if new:
            self._learn(new)
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]
        sizes = np.diff(self.starts)[numbers]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(before[-1]) - np.repeat(before[:-1] - self.starts[numbers], sizes)]
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        return ids, before[ends]


def write_token_files(docs: DataFrame, path: str, definition: bytes, end_id: int, files: int | None = None) -> None:
    """Encode ``docs`` (doc_id, text), append ``end_id`` to each, and write them to the new folder ``path``.

    An empty table writes a folder with the schema alone. Rows without an id come first.
    Null texts count as empty, and equal rows are each written.
    """
    session = docs.sparkSession
    files = files or int(session.conf.get("spark.sql.shuffle.partitions"))
    shared = session.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, before = held((WordCoder, shared.value), lambda: WordCoder(shared.value)), 0
        for batch in batches:
            for first in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                ids, ends = coder.encode(part.column("text"))
                values = pa.array(np.insert(ids, ends, end_id))
                ends = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
                tokens = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(before + ends[:-1]), pa.array(np.diff(ends)), tokens],
                    ["doc_id", "start_in_file", "n_tokens", "tokens"],
                )
                before += int(ends[-1])

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    )
    encoded = ordered.mapInArrow(encode, "doc_id long, start_in_file long, n_tokens long, tokens array<int>")
    encoded.write.options(**LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, tokens); ``start`` counts the ids of all documents before.

    Columns that are not used are not read. Only one total per file is put in order.
    """
    rows = spark.read.parquet(path).withColumn("_file", F.col("_metadata.file_path"))
    totals = rows.groupBy("_file").agg(F.sum("n_tokens").alias("_total"), F.min("doc_id").alias("_first"))
    before = Window.orderBy(F.col("_first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_file", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    start = (F.col("_before") + F.col("start_in_file")).alias("start")
    return rows.join(F.broadcast(offsets), "_file").select("doc_id", start, "n_tokens", "tokens")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``tokens`` with ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            sums = [zlib.crc32(x.values.to_numpy(zero_copy_only=False).astype("<u4")) for x in lists]
            columns = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())], [*names, "ids_crc32"])

    names = ["doc_id", "start", "n_tokens"]
    return tokens.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's token ids to files in the shared folder, read them back and describe them."""
    path = f"{shared_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return with_checksums(read_token_files(spark, path))
