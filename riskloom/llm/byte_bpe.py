"""Byte-level BPE by DuckDB recursive queries inside Spark tasks.

Texts are split into words by the vocabulary's pattern. Each new distinct word becomes
rows (word, start, end, token), one per byte. A recursive query joins neighbouring
tokens with the merge table and contracts every word's leftmost pair of least rank (and
that pair's further occurrences in the same word, which would follow next anyway)
until no pair is left. Decoding joins ids with the vocabulary and joins the pieces
up in order.

Words met lately are remembered, so frequent words meet the database once. New words go
there in portions, so a worker's memory depends neither on the number of different words
in the texts nor on the size of a batch.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tokenizer_files import tokenizer_file
from riskloom.llm.worker_memory import held
from riskloom.sources.tables import read_table

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
STEPS = 40
#: After so many words, those not met since the last such point are forgotten.
REMEMBERED = 150_000
#: Bytes of new words that are encoded in one query.
PORTION_BYTES = 200_000
SLICE_CHARS = 500_000

CONTRACT_SQL = """
WITH RECURSIVE tokens AS (
    SELECT 0 AS step, word, start, stop, token FROM fresh
    UNION ALL
    SELECT * FROM (
        WITH pairs AS (
            SELECT a.word, a.start, b.start AS middle, b.stop, m.merged, a.token = b.token AS twins
            FROM tokens a JOIN tokens b ON a.stop = b.start JOIN merges m ON m.one = a.token AND m.two = b.token
            WHERE a.step < $steps
        ),
        least AS (SELECT word, min(merged) AS merged FROM pairs GROUP BY word),
        hits AS (SELECT pairs.* FROM pairs JOIN least USING (word, merged)),
        chained AS (
            SELECT *, coalesce(lag(middle) OVER (PARTITION BY word ORDER BY start) = start, false) AS follows
            FROM hits WHERE twins
        ),
        placed AS (
            SELECT *, max(CASE WHEN NOT follows THEN start END) OVER (PARTITION BY word ORDER BY start) AS first
            FROM chained
        ),
        chosen AS (
            SELECT start, middle, stop, merged FROM hits WHERE NOT twins
            UNION ALL
            SELECT start, middle, stop, merged FROM placed WHERE ((start - first) // (middle - start)) % 2 = 0
        ),
        changes AS (
            SELECT start AS place, stop, merged FROM chosen UNION ALL SELECT middle, NULL, -1 FROM chosen
        )
        SELECT t.step + 1, t.word, t.start, coalesce(c.stop, t.stop), coalesce(c.merged, t.token)
        FROM tokens t SEMI JOIN least USING (word) LEFT JOIN changes c ON c.place = t.start
        WHERE c.merged IS NULL OR c.merged >= 0
    )
)
SELECT word, start, stop, token, step
FROM tokens JOIN (SELECT word, max(step) AS step FROM tokens GROUP BY word) USING (word, step)
ORDER BY start
"""
DECODE_SQL = """
SELECT text, string_agg(letters, '' ORDER BY place) AS letters
FROM ids JOIN vocabulary USING (token) GROUP BY text
"""


class BytePairCoder:
    """Encoder and decoder over an in-memory database."""

    def __init__(self, ranks_file: bytes):
        ranks = {base64.b64decode(k): int(v) for k, v in map(bytes.split, ranks_file.splitlines())}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.split = regex.compile(SPLIT)
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        merges = [
            (ranks[whole[:i]], ranks[whole[i:]], rank)
            for whole, rank in ranks.items()
            for i in range(1, len(whole))
            if whole[:i] in ranks and whole[i:] in ranks
        ]
        self._store("merges", dict(zip(("one", "two", "merged"), np.array(merges, dtype=np.int32).T)))
        letters = [whole.decode("latin-1") for whole in ranks]
        self._store("vocabulary", {"token": np.array(list(ranks.values()), dtype=np.int32), "letters": letters})

    def _store(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _learn(self, words: list[str]) -> None:
        """Encode new distinct words and remember their ids as little-endian 32-bit integers."""
        raw = [w.encode() for w in words]
        sizes = np.array([len(b) for b in raw])
        word = np.repeat(np.arange(len(raw)), sizes)
        start = np.arange(len(word)) + word  # the gap keeps the words apart
        token = self.bytes[np.frombuffer(b"".join(raw), np.uint8)]
        done: dict[int, bytes] = {}
        while len(word):
            fresh = {"word": word, "start": start, "stop": np.append(start[1:], start[-1] + 2), "token": token}
            last = np.append(word[1:] != word[:-1], True)
            fresh["stop"] = np.where(last, np.iinfo(np.int64).max - word, fresh["stop"])
            self._store("fresh", fresh)
            found = self.db.execute(CONTRACT_SQL, {"steps": STEPS}).fetchnumpy()
            word, start, token, step = (np.asarray(found[c]) for c in ("word", "start", "token", "step"))
            ready = step < STEPS
            ids = token[ready].astype("<u4").tobytes()
            owners = word[ready]
            cuts = np.flatnonzero(np.concatenate([[True], owners[1:] != owners[:-1]])) if len(owners) else []
            for i, j in zip(cuts, [*cuts[1:], len(owners)]):
                done[int(owners[i])] = ids[4 * i : 4 * j]
            word, start, token = word[~ready], start[~ready], token[~ready]
        self.words.update((w, done[i]) for i, w in enumerate(words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        split = [self.split.findall(text) for text in texts]
        if len(self.words) > REMEMBERED:
            self.older, self.words = self.words, {}
        missing = set().union(*split) - self.words.keys()
        again = missing & self.older.keys()
        self.words.update((w, self.older[w]) for w in again)
        portion, weight = [], 0
        for word in missing - again:
            portion.append(word)
            weight += len(word.encode())
            if weight >= PORTION_BYTES:
                self._learn(portion)
                portion, weight = [], 0
        if portion:
            self._learn(portion)
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, packed: list[bytes]) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        sizes = np.array([len(p) // 4 for p in packed])
        ids = {
            "text": np.repeat(np.arange(len(packed)), sizes),
            "place": np.arange(sizes.sum()),
            "token": np.frombuffer(b"".join(packed), "<i4"),
        }
        self._store("ids", ids)
        decoded = [b""] * len(packed)
        for text, letters in self.db.execute(DECODE_SQL).fetchall():
            decoded[text] = letters.encode("latin-1")
        return decoded


def _slices(column: pa.Array) -> Iterator[tuple[int, list]]:
    """Runs of values of about ``SLICE_CHARS`` together, null as None."""
    first, held, weight = 0, [], 0
    for value in column:
        held.append(value.as_py())
        weight += len(held[-1] or "")
        if weight >= SLICE_CHARS:
            yield first, held
            first, held, weight = first + len(held), [], 0
    if held:
        yield first, held


def _encoded(coder: BytePairCoder, texts: list[str | None]) -> list[bytes]:
    return coder.encode([t or "" for t in texts])


def _decoded(coder: BytePairCoder, ids: list[bytes | None]) -> list[bytes]:
    return coder.decode([i or b"" for i in ids])


def _append_columns(docs: DataFrame, source: str, steps: dict, ranks_file: bytes) -> DataFrame:
    """``docs`` with a binary column for each of ``steps`` (name: work), each made from the one before.

    All steps run in one pass, so an executor core has one coder in memory, not one per step.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks_file)
    docs = docs.drop(*steps)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = held((BytePairCoder, shared.value), lambda: BytePairCoder(shared.value))
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(source))
            for first, values in _slices(column):
                made = []
                for work in steps.values():
                    values = work(coder, values)
                    made.append(pa.array(values, pa.binary()))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, len(values)).columns, *made], [*batch.schema.names, *steps]
                )

    return docs.mapInArrow(run, docs.select("*", *[F.lit(b"").alias(name) for name in steps]).schema)


def encode_texts(docs: DataFrame, ranks_file: bytes) -> DataFrame:
    """``docs`` with ``ids``: the tokens of ``text`` as packed little-endian 32-bit integers; null counts as empty."""
    return _append_columns(docs, "text", {"ids": _encoded}, ranks_file)


def decode_ids(encoded: DataFrame, ranks_file: bytes) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that ``ids`` stand for; null counts as no ids."""
    return _append_columns(encoded, "ids", {"decoded": _decoded}, ranks_file)


def encode_and_decode(docs: DataFrame, ranks_file: bytes) -> DataFrame:
    """``docs`` with ``ids`` and, decoded from them again, ``decoded``, in one pass."""
    return _append_columns(docs, "text", {"ids": _encoded, "decoded": _decoded}, ranks_file)


def encode_round_trip(docs: DataFrame, ranks_file: bytes) -> DataFrame:
    """Token count of every document and digests of its ids and of what they decode to."""
    return encode_and_decode(docs.select("doc_id", "text"), ranks_file).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded with the 50k byte-level vocabulary and decoded again."""
    return encode_round_trip(read_table(spark, sf_dir, "documents", ["doc_id", "text"]), tokenizer_file("byte_bpe_50k.tiktoken"))
