"""Language of a text by a convolutional network over its bytes.

A text is cut into windows of 256 bytes (the last one may be shorter) and every
window is classified by byte filters of several widths with max pooling and a
softmax. The log-probabilities of all windows are averaged, weighted by how many
letters each window has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import hashing
from riskloom.llm.textcnn import TextConvNet, softmax
from riskloom.llm.worker_memory import release
from riskloom.sources.tables import read_table

WINDOW = 256
UNKNOWN = "und"


def held_out() -> Column:
    """A fixed quarter of the documents, kept from training and used to measure quality."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def sample_passages(docs: DataFrame, rows_per_language: int, chars: int) -> list:
    """About ``rows_per_language`` random passages of each language: rows (lang, text).

    Only ``lang`` and ``text`` of the sampled rows leave the executors. The passage
    begins at a random place of the text.
    """
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return []
    share: Column = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, rows_per_language / n)).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20))
    start = 1 + F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - chars, F.lit(1)))
    return (
        docs.where(draw < share * (1 << 20))
        .select("lang", F.substring("text", start, F.lit(chars)).alias("text"))
        .limit(2 * rows_per_language * len(counts))
        .collect()
    )


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each window, followed by the end of the data, and the row of each window."""
    count = -(-np.diff(offsets) // WINDOW)
    rows = np.repeat(np.arange(len(count)), count)
    starts = offsets[rows] + (np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    return np.append(starts, offsets[-1]), rows


class LanguageModel:
    """A trained network and the languages it knows."""

    def __init__(self, languages: list[str], net: TextConvNet | None):
        self.languages, self.net = languages, net

    @classmethod
    def train(cls, samples: list, epochs: int = 6) -> LanguageModel:
        """``samples``: pairs (language, text)."""
        samples = [(lang, text) for lang, text in samples if lang is not None and text]
        languages = sorted({lang for lang, _ in samples})
        if len(languages) < 2:
            return cls(languages, None)
        labels, parts, starts, base = [], [], [], 0
        texts = pa.array([text for _, text in samples])
        for row, data, offsets in hashing.text_slices(texts, lower=False):
            at, rows = windows(data, offsets)
            labels += [languages.index(samples[row + r][0]) for r in rows]
            parts.append(data)
            starts.append(at[:-1] + base)
            base += len(data)
        labels = np.array(labels)
        share = np.bincount(labels, minlength=len(languages))
        net = TextConvNet(256, 1, len(languages), widths=(2, 3, 4), filters=8, size=8)
        at = np.append(np.concatenate(starts), base)
        net.fit(np.concatenate(parts)[:, None], at, labels, 1 / share[labels], epochs)
        return cls(languages, net)

    def predict(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Language and its probability for each text; ``und`` and 0 without a letter."""
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        if self.net is None:
            score[:] = 1.0
        else:
            for row, data, offsets in hashing.text_slices(texts, lower=False):
                if not len(data):
                    continue
                at, rows = windows(data, offsets)
                logs = np.log(softmax(self.net.scores(data[:, None], at)) + 1e-9)
                letters = np.add.reduceat(_LETTER[data], at[:-1]) + 1e-3
                total = np.zeros((len(offsets) - 1, len(self.languages)))
                np.add.at(total, rows, logs * letters[:, None])
                total /= np.maximum(np.bincount(rows, letters, len(total)), 1e-3)[:, None]
                chance = softmax(total)
                best[row : row + len(total)], score[row : row + len(total)] = chance.argmax(axis=1), chance.max(axis=1)
        known = lettered & bool(self.languages)
        names = pa.array([*self.languages, UNKNOWN])
        return names.take(pa.array(np.where(known, best, len(self.languages)))), pa.array(np.where(known, score, 0.0))


_LETTER = np.array([float(b >= 128 or chr(b).isalpha()) for b in range(256)])


def train_language_model(docs: DataFrame, rows_per_language: int = 500, chars: int = 1024) -> LanguageModel:
    """Fit on ``docs`` (doc_id, text, lang), at most about ``rows_per_language`` passages of each language."""
    usable = docs.where("lang is not null and text is not null and text <> ''")
    return LanguageModel.train([tuple(r) for r in sample_passages(usable, rows_per_language, chars)])


def detect_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` appended.

    Null texts and texts without a letter get ``und`` and 0. The table may have any
    other columns; only these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "lang_score")

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            lang, score = shared.value.predict(batch.column(batch.schema.get_field_index("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, lang, score], [*batch.schema.names, "lang_pred", "lang_score"])

    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema
    return docs.mapInArrow(detect, schema)


def language_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text", "lang"])
    model = train_language_model(docs.where(~held_out()))
    found = detect_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
