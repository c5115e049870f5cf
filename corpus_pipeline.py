"""From raw documents to token ids: the stages of a training corpus.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes every
result as Parquet to the shared folder and reads it back for the next stage, so a lost
executor or a restart costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import byte_bpe, language_id, line_duplicates, mixing, near_duplicates
from riskloom.llm.tokenizer_files import tokenizer_file
from riskloom.session import shared_dir
from riskloom.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language (null texts and texts without a letter); fill in missing ``lang``."""
    model = language_id.train_language_model(docs.where(~language_id.held_out()))
    found = language_id.detect_languages(docs, model).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier one; documents with nothing left go."""
    kept = line_duplicates.drop_repeated_lines(docs, drop_emptied=True)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A mix as large as ``docs`` whose length forms, languages and sources follow the target weights.

    A document that the mix uses several times has as many rows.
    """
    mixed = mixing.mix_to_weights(mixing.with_length_form(docs), ["domain", "lang", "source"], mixing.TARGET_WEIGHTS)
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")).drop("_copy")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every row, packed as 32-bit integers, and whether they decode to its text."""
    coded = byte_bpe.encode_and_decode(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return coded.select(
        "doc_id",
        "lang",
        "source",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        "ids",
        (F.col("decoded") == F.col("text").cast("binary")).alias("decodes"),
    )


STAGES = [
    ("language", identify_language),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    folder = f"{shared_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
