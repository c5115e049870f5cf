"""Finding personal data by fixed forms and by the company it keeps.

Emails, IP addresses, payment cards and phone numbers have fixed forms. They are the
seeds of a bootstrap: the words around a seed are lexical patterns, and other
number-like tokens ("candidates") that stand in the same patterns are likely
identifiers too. Spark scores patterns by the share of known identifiers among what
they surround, candidates by their patterns, and repeats. Candidates that end up with
a high score are reported as kind ``identifier``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.linking import cut
from riskloom.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin at the start of a run of digits; saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CANDIDATE = re.compile(r"(?<![\w@.+-])(?=[A-Za-z_-]{0,40}[0-9])[A-Za-z0-9][A-Za-z0-9_-]{5,63}(?![\w@-])")
_WORDS = re.compile(r"\w+")
CONTEXT_CHARS = 60


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        else:
            free = at + 1
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _at_most_255(digits: str) -> bool:
    """Leading zeros do not count, however many there are."""
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or "0") <= 255


def fixed_forms(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of each kind in code points, leftmost and not overlapping within a kind."""
    ips = [m.span() for m in _IP.finditer(text) if all(_at_most_255(part) for part in m[0].split("."))]
    cards = [m.span() for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    phones = [m.span() for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return {"email": list(_emails(text)), "ip": ips, "card": cards, "phone": phones}


def contexts(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns around a span: the word before, the two words before, the word after."""
    before = _WORDS.findall(text[max(0, start - CONTEXT_CHARS) : start].lower())[-2:]
    after = _WORDS.findall(text[end : end + CONTEXT_CHARS].lower())[:1]
    found = [f"{before[-1]} _"] if before else []
    if len(before) == 2:
        found.append(f"{before[0]} {before[1]} _")
    return found + [f"_ {word}" for word in after]


_ENTITY = "kind string, start int, stop int, value string, patterns array<string>"


def extract_entities(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, entities): all fixed forms and candidates of each text with their patterns."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column("text").to_pylist():
                text = text or ""
                spans = [(kind, *span) for kind, found in fixed_forms(text).items() for span in found]
                taken = sorted((a, b) for _, a, b in spans)
                i = 0
                for match in _CANDIDATE.finditer(text):
                    while i < len(taken) and taken[i][1] <= match.start():
                        i += 1
                    if i == len(taken) or taken[i][0] >= match.end():
                        spans.append(("candidate", *match.span()))
                out.append([(k, a, b, text[a:b].lower(), contexts(text, a, b)) for k, a, b in spans])
            rows = [[dict(zip(("kind", "start", "stop", "value", "patterns"), e)) for e in entities] for entities in out]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, entity)], ["doc_id", "entities"])

    fields = [("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("value", pa.string())]
    entity = pa.list_(pa.struct([*fields, ("patterns", pa.list_(pa.string()))]))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        extract, f"doc_id long, entities array<struct<{_ENTITY.replace(' ', ':').replace(',:', ',')}>>"
    )


def discover_identifiers(entities: DataFrame, rounds: int = 3, support: int = 5, confidence: float = 0.8) -> DataFrame:
    """Values (value, score) of candidates that confident patterns surround.

    A pattern counts once ``support`` different values stand in it, and is trusted
    from ``confidence`` on. Both sides of the graph are summed before they are
    joined, so a very common word costs one row per value.
    """
    one = entities.select(F.explode("entities").alias("e")).select("e.*")
    known = (F.col("kind") != "candidate").cast("double")
    edges = one.select("value", known.alias("seed"), F.explode("patterns").alias("pattern"))
    edges = cut(edges.groupBy("pattern", "value").agg(F.max("seed").alias("seed")))
    scored = edges.withColumn("score", F.col("seed"))
    for _ in range(rounds):
        patterns = (
            scored.groupBy("pattern")
            .agg(F.avg("score").alias("trust"), F.count("*").alias("values"))
            .where((F.col("values") >= support) & (F.col("trust") >= confidence))
        )
        values = edges.where("seed = 0").join(patterns, "pattern").groupBy("value").agg(F.max("trust").alias("found"))
        values = cut(values)
        scored = edges.join(values, "value", "left").withColumn("score", F.greatest("seed", F.coalesce("found", F.lit(0.0))))
    return values.select("value", F.col("found").alias("score"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: counts of the fixed forms, ``base`` (their spans) and ``spans`` (all spans).

    Spans are written ``kind:start:end`` in code points, by kind, then start, joined
    with commas; discovered identifiers come last. A null text has no spans. An equal
    row that occurs twice is reported twice.
    """
    found = cut(extract_entities(docs).withColumn("_row", F.monotonically_increasing_id()))
    values = discover_identifiers(found)
    candidates = found.select("_row", F.explode("entities").alias("e")).where("e.kind = 'candidate'")
    extra = candidates.select("_row", "e.start", "e.stop", "e.value").join(values, "value", "left_semi")
    extra = extra.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("more"))
    written = "concat_ws(',', transform({}, e -> concat_ws(':', {}, e.start, e.stop)))"
    base = F.expr(written.format("filter(entities, e -> e.kind <> 'candidate')", "e.kind"))
    counts = [F.expr(f"cast(size(filter(entities, e -> e.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS]
    more = F.expr(written.format("coalesce(more, array())", "'identifier'"))
    joined = found.join(extra, "_row", "left").select("doc_id", *counts, base.alias("base"), more.alias("more"))
    spans = F.concat_ws(",", F.nullif("base", F.lit("")), F.nullif("more", F.lit("")))
    return joined.withColumn("spans", spans).drop("more")


def personal_data_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document, with a digest of the fixed-form spans."""
    found = find_personal_data(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
    return found.withColumn("base_sha256", F.sha2("base", 256)).drop("base")
