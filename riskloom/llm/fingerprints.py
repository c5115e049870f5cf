"""Merkle fingerprints of documents.

A text is a tree: sections (separated by blank lines) of paragraphs (lines) of
clauses (at most 80 characters, ending with punctuation). Each node's hash covers its
children, so a difference is found by following the branches that differ. The root also
covers the whole text, so equal roots mean equal texts.

A fingerprint is written as ``root|section:paragraph,paragraph;...``, where a
paragraph is the joined 8-digit hashes of its clauses. Section and paragraph
hashes follow from these, so they are computed when two fingerprints are compared.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.tables import read_table

_SECTION = re.compile(r"\n{2,}")
_CLAUSE = re.compile(r"[^.!?,;]{1,80}[.!?,;]*|[.!?,;]+")
LEAF = 8


def _digest(parts: list[str]) -> str:
    return hashlib.blake2b("/".join(parts).encode(), digest_size=16).hexdigest()


def fingerprint(text: str | None) -> str:
    """The Merkle fingerprint of a text; null counts as empty."""
    text = text or ""
    sections = []
    for section in _SECTION.split(text):
        paragraphs = []
        for line in section.split("\n"):
            leaves = [f"{zlib.crc32(s.encode("utf-8", "surrogatepass")):08x}" for s in _CLAUSE.findall(line)]
            paragraphs.append("".join(leaves))
        sections.append(",".join(paragraphs))
    whole = hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).hexdigest()
    root = _digest([whole, *map(_branch, sections)])
    return f"{root}|{';'.join(sections)}"


def _branch(section: str) -> str:
    """Hash of a section over the hashes of its paragraphs."""
    return _digest([_digest([paragraph]) for paragraph in section.split(",")])


def _leaves(body: str) -> Counter:
    found: Counter = Counter()
    for paragraph in re.split("[,;]", body):
        found.update(paragraph[i : i + LEAF] for i in range(0, len(paragraph), LEAF))
    return found


def likeness(one: str, other: str) -> float:
    """Share of clauses that two fingerprints have in common, 0 to 1; equal roots give 1."""
    (root, body), (root2, body2) = one.split("|"), other.split("|")
    if root == root2:
        return 1.0
    a, b = _leaves(body), _leaves(body2)
    total = a.total() + b.total()
    return 2 * (a & b).total() / total if total else 0.0


def differing_paragraphs(one: str, other: str) -> list[tuple[int, int]]:
    """Places (section, paragraph) of ``one`` that differ from ``other``; equal branches are not entered."""
    if one.split("|")[0] == other.split("|")[0]:
        return []
    left, right = (x.split("|")[1].split(";") for x in (one, other))
    found = []
    for i, section in enumerate(left):
        facing = right[i] if i < len(right) else None
        if facing is not None and _branch(section) == _branch(facing):
            continue
        others = facing.split(",") if facing is not None else []
        found += [(i, j) for j, p in enumerate(section.split(",")) if j >= len(others) or p != others[j]]
    return found


def with_next(docs: DataFrame, pieces: int) -> DataFrame:
    """Deal ``docs`` into ranges of ``doc_id``, each followed by the first row of the next range.

    Rows get ``_piece``, ``_order`` and ``_ahead`` (true for the borrowed row); the last
    range borrows the very first row. Only the range borders, a few numbers, pass the driver.
    """
    docs = docs.withColumn("_order", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))))
    docs = docs.withColumn("_at", F.col("_order").cast("double"))
    borders = sorted(set(docs.approxQuantile("_at", [i / pieces for i in range(1, pieces)], 0.2 / pieces)))
    ranges = Bucketizer(splits=[-float("inf"), *borders, float("inf")], inputCol="_at", outputCol="_piece")
    dealt = (ranges.transform(docs) if borders else docs.withColumn("_piece", F.lit(0.0))).drop("_at")
    firsts = [tuple(r) for r in dealt.groupBy("_piece").agg(F.min("_order")).orderBy("_piece").collect()]
    lent = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    lender = F.create_map(*[F.lit(x) for pair in lent.items() for x in pair])[F.col("_order")] if lent else F.lit(0.0)
    own = F.struct(F.col("_piece").alias("piece"), F.lit(False).alias("ahead"))
    borrowed = F.struct(lender.alias("piece"), F.lit(True).alias("ahead"))
    places = F.when(F.col("_order").isin(list(lent)), F.array(own, borrowed)).otherwise(F.array(own))
    placed = dealt.withColumn("_place", F.explode(places))
    return placed.withColumn("_piece", F.col("_place.piece")).withColumn("_ahead", F.col("_place.ahead")).drop("_place")


def edited_text(text: str, following: str) -> str:
    """``text`` whose last quarter is replaced with as many characters from the start of ``following``."""
    size = len(text) // 4
    return text[: len(text) - size] + following[:size]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited version of it, and how alike the fingerprints are.

    The edit replaces the last quarter of a text with the beginning of the next
    document's text (by ``doc_id``; the first follows the last). Null texts count as
    empty; rows without an id come first; of rows with one id any order may hold.
    """
    pieces = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), pieces)
    ordered = dealt.repartition(pieces, "_piece").sortWithinPartitions("_piece", "_ahead", "_order")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for doc_id, text, piece, ahead in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "_piece", "_ahead"))):
                mark = fingerprint(text)
                if last is not None and last[2] == piece:
                    before, old, _, old_mark = last
                    edited = edited_text(old, text)
                    new_mark = fingerprint(edited)
                    digest = hashlib.sha256(edited.encode()).hexdigest()
                    alike = likeness(old_mark, new_mark), likeness(old_mark, mark)
                    out.append((before, len(old), digest, old_mark, new_mark, *alike))
                last = None if ahead else (doc_id, text, piece, mark)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in out], schema)

    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("n_chars", pa.int64()),
            ("edited_sha256", pa.string()),
            ("fingerprint", pa.string()),
            ("edited_fingerprint", pa.string()),
            ("near_edited", pa.float64()),
            ("near_next", pa.float64()),
        ]
    )
    return ordered.mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def fingerprinted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merkle fingerprint of every document, tested against an edited version and the next document."""
    return compare_with_edits(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
