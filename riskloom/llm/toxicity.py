"""Toxicity of a text by a convolutional network over hashed words.

A word's embedding is the sum of the embeddings of its first four, five and six bytes
and of the whole word, each hashed into one table, so inflected and unseen forms of
a known stem are recognised. The first embedding column starts at the smoothed
log-odds of its hash among the training labels; training goes on from there. Every
labelled text is read whole: parts of the corpus train copies of the network side by
side, and the copies are averaged after each reading.

Languages differ in how high harmless texts score, so each has its own threshold,
fitted on all training documents, each judged by a network that has not seen it. The
score is shifted so that the threshold of the text's language lies at 0.3. The language
is guessed from frequent short words of the text itself, not read from a column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm import hashing
from riskloom.llm.language_id import held_out
from riskloom.llm.textcnn import Adam, TextConvNet, texts_of
from riskloom.sources.tables import read_table

FEATURES = 1 << 19
PREFIXES = (4, 5, 6)
DECISION = 0.3
FREQUENT_WORDS = 40
FOLDS = 3
#: Numbers in the embedding of a feature.
SIZE = 4
BATCH = 64
#: Texts are dealt to parts of about this many, which train side by side; a large corpus has larger parts instead of more.
PART_TEXTS = 7_500
MOST_PARTS = 64
#: All texts are read again until the network has learned from so many, twice at least.
ENOUGH_TEXTS = 40_000
#: Changes of weights are summed as multiples of 1 / UNIT, margins counted as multiples of 1 / STEPS.
UNIT = 1 << 24
STEPS = 100
#: Size of the table of hashed ids by which texts without a label are left out before a shuffle: 8 MB.
ID_BITS = 1 << 26
#: With so many toxic texts, a language's own threshold counts half, the common one the other half.
FEW = 20


def word_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, feature ids of every word, index of each row's first word)."""
    for row, data, offsets in hashing.text_slices(texts):
        starts, ends, at = hashing.word_bounds(data, offsets)
        running = hashing.running_hash(data)
        ids = np.empty((len(starts), len(PREFIXES) + 1), dtype=np.int32)
        for g, size in enumerate((*PREFIXES, 1 << 40)):
            part = hashing.between(running, starts, np.minimum(starts + size, ends))
            ids[:, g] = (part + np.uint64(g * 7919)) % np.uint64(FEATURES)
        yield row, ids, at


class ToxicityModel:
    """A trained network, the frequent words of each language, and each language's threshold."""

    def __init__(self, net: TextConvNet | None, marks: np.ndarray, cutoffs: np.ndarray, prior: float):
        self.net, self.marks, self.cutoffs, self.prior = net, marks, cutoffs, prior

    @staticmethod
    def guess(marks: np.ndarray, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Language number from 1 of each text, 0 without a frequent word."""
        most = int(marks.max()) + 1
        text = np.repeat(np.arange(len(at) - 1), np.diff(at))
        counts = np.bincount(text * most + marks[ids[:, -1]], minlength=(len(at) - 1) * most).reshape(-1, most)
        counts[:, 0] = 0
        return counts.argmax(axis=1)

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1; a text without a word gets half the share of toxic texts, under the decision point."""
        scores = np.full(len(texts), min(self.prior / 2, DECISION / 2))
        if self.net is None:
            return scores
        for row, ids, at in word_features(texts):
            full = np.flatnonzero(np.diff(at))
            if not len(full):
                continue
            at = np.append(at[full], len(ids))
            logits = self.net.scores(ids, at)
            margin = logits[:, 1] - logits[:, 0] - self.cutoffs[self.guess(self.marks, ids, at)]
            scores[full + row] = 1 / (1 + np.exp(-np.clip(margin, -30, 30)) * (1 - DECISION) / DECISION)
        return scores


def train_toxicity_model(docs: DataFrame, labels: DataFrame, epochs: int = 5) -> ToxicityModel:
    """Fit on every text of ``docs`` (doc_id, text, lang) that ``labels`` (doc_id, toxic) marks as toxic (1) or not (0).

    The texts are read whole, ``epochs`` times at most. Only counts and weights, whose number does
    not grow with the texts, come together in one place. Other labels and null texts do not count.
    """
    marked = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    total = marked.count()
    parts = max(1, min(MOST_PARTS, total // PART_TEXTS))
    # The parts are put together from the join's own partitions, so the texts are shuffled once.
    texts = (
        leave_out_unlabelled(docs.select("doc_id", F.nullif("lang", F.lit("")).alias("lang"), "text"), marked)
        .where("text is not null")
        .repartition(parts, "doc_id")
        .join(marked, "doc_id")
        .coalesce(parts)
        .select("toxic", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold"), "lang", "text")
        .sortWithinPartitions(F.xxhash64("text", "lang"), "toxic")
        .persist(StorageLevel.DISK_ONLY)
    )
    cells = [f"n{i}" for i in range(2 * FOLDS)]
    counts = texts.mapInArrow(_count_features, "lang string, feature int, " + ", ".join(f"{c} long" for c in cells))
    counts = counts.groupBy("lang", "feature").agg(*(F.sum(c).alias(c) for c in cells)).persist(StorageLevel.DISK_ONLY)
    try:
        held = np.zeros((FOLDS, 2, FEATURES + 1))
        found = counts.where("lang is null").drop("lang").toArrow()
        for cell, c in enumerate(cells):
            held[cell // 2, cell % 2, found["feature"].to_numpy()] = found[c].to_numpy()
        clean, toxic = held[:, :, FEATURES].sum(axis=0)
        prior = float(toxic / max(clean + toxic, 1))
        marks, languages = _frequent_words(counts.where("lang is not null").select("lang", "feature", F.col("n0").alias("n")))
        if not clean or not toxic:
            return ToxicityModel(None, marks, np.zeros(languages + 1), prior)
        # The first network learns from all texts, each other one from all but one fold, which it judges.
        seen = [held.sum(axis=0), *(held.sum(axis=0) - held[fold] for fold in range(FOLDS))]
        weights = [_first_weights(*(x if x[:, FEATURES].all() else seen[0])) for x in seen]
        for _ in range(min(epochs, max(2, -(-ENOUGH_TEXTS // total)))):
            _learn(texts, weights, clean / toxic)
        return ToxicityModel(_network(weights[0]), marks, _thresholds(texts, weights[1:], marks, languages), prior)
    finally:
        counts.unpersist()
        texts.unpersist()


def leave_out_unlabelled(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``marked``, and few others, found without moving ``docs``.

    Every id in ``marked`` sets one bit, chosen by its hash, in a table of ``ID_BITS``. That table
    has the same size for any number of ids. Rows whose id shares a bit with one of them stay too.
    """
    # Bits are numbered from 1, where the numbering of Spark's bitmaps has no gap.
    bit = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(ID_BITS)) + 1
    bits = marked.where("doc_id is not null").select(F.bitmap_bucket_number(bit).alias("_bucket"), F.bitmap_bit_position(bit).alias("_bit"))
    bits = bits.repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    placed = docs.withColumns({"_bucket": F.bitmap_bucket_number(bit), "_bit": F.bitmap_bit_position(bit)})
    found = placed.join(F.broadcast(bits), "_bucket").where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1)
    return found.select(docs.columns)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Without language: texts that hold each feature, in column 2 * fold + label. With one: occurrences of each word, in column 0.

    The feature after the last one counts all texts that have a word.
    """
    for batch in batches:
        cell = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        lang = batch["lang"].dictionary_encode()
        code = lang.indices.fill_null(-1).to_numpy().astype(np.int64)
        texts, words = [], []
        for row, ids, at in word_features(batch["text"]):
            text = np.repeat(np.arange(len(at) - 1), np.diff(at))
            ids = np.column_stack([ids, np.full(len(ids), FEATURES)])
            held = np.unique(text[:, None] * (FEATURES + 1) + ids)
            texts.append(_tally(cell[row + held // (FEATURES + 1)] * (FEATURES + 1) + held % (FEATURES + 1)))
            owner = code[row + text]
            words.append(_tally((owner * FEATURES + ids[:, -2])[owner >= 0]))
        if texts:
            key, n = _tally(*map(np.concatenate, zip(*texts)))
            feature, at = np.unique(key % (FEATURES + 1), return_inverse=True)
            table = np.zeros((2 * FOLDS, len(feature)), np.int64)
            table[key // (FEATURES + 1), at] = n
            yield _rows(lang=pa.nulls(len(feature), pa.string()), feature=feature, **{f"n{i}": c for i, c in enumerate(table)})
            key, n = _tally(*map(np.concatenate, zip(*words)))
            names = lang.dictionary.cast(pa.string()).take(pa.array(key // FEATURES))
            yield _rows(lang=names, feature=key % FEATURES, n0=n, **{f"n{i}": 0 * n for i in range(1, 2 * FOLDS)})


def _tally(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of their counts, 1 each if none are given."""
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, counts, len(found)).astype(np.int64)


def _rows(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """A batch whose columns are 32-bit integers, apart from strings and the 64-bit ``n...`` and ``w...``."""
    wide = {k: pa.int64() if k[0] in "nw" else pa.int32() for k in columns}
    return pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v, wide[k]) for k, v in columns.items()})


def _frequent_words(words: DataFrame) -> tuple[np.ndarray, int]:
    """The number from 1 of the language that each word marks, 0 for none, and how many languages there are.

    A language is marked by the words whose share among its words is furthest above that in any other language.
    """
    by_share = Window.partitionBy("feature").orderBy(F.desc("share"), "lang")
    lead = F.col("share") - F.coalesce(F.lead("share").over(by_share), F.lit(0.0))
    best = (
        words.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("lang")))
        .select("lang", "feature", F.row_number().over(by_share).alias("place"), lead.alias("lead"))
        .where("place = 1 and lead > 0")
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("lead"), "feature")))
        .where(F.col("place") <= FREQUENT_WORDS)
        .collect()
    )
    languages = sorted({r["lang"] for r in best})[:126]
    marks = np.zeros(FEATURES, dtype=np.int8)
    for r in best:
        if r["lang"] in languages:
            marks[r["feature"]] = languages.index(r["lang"]) + 1
    return marks, len(languages)


def _network(weights: np.ndarray) -> TextConvNet:
    """A network that keeps its weights in ``weights``: a row for each embedding, then all others in rows of that size."""
    net = TextConvNet(1, len(PREFIXES) + 1, 2, widths=(1, 2, 3), filters=6, size=SIZE)
    others, at = weights[FEATURES:].reshape(-1), 0
    for name, value in net.p.items():
        if name == "embed":
            net.p[name] = weights[:FEATURES]
        else:
            net.p[name] = others[at : at + value.size].reshape(value.shape)
            at += value.size
    return net


def _first_weights(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights before training, from how many harmless and toxic texts hold each feature.

    The first embedding column is the smoothed log-odds of the feature, drawn to 0 for rare ones.
    """
    fresh = TextConvNet(FEATURES, len(PREFIXES) + 1, 2, widths=(1, 2, 3), filters=6, size=SIZE)
    others = sum(v.size for k, v in fresh.p.items() if k != "embed")
    weights = np.zeros((FEATURES - (-others // SIZE), SIZE), np.float32)
    net = _network(weights)
    for name, value in fresh.p.items():
        net.p[name][...] = value
    smooth = 4 / (clean[FEATURES] + toxic[FEATURES])
    odds = np.log((toxic / toxic[FEATURES] + smooth) / (clean / clean[FEATURES] + smooth))
    net.p["embed"] *= 0.1
    net.p["embed"][:, 0] = (odds * (clean + toxic) / (clean + toxic + 3))[:FEATURES]
    for w in net.widths:
        net.p[f"filter{w}"][0, 0, :] = np.abs(net.p[f"filter{w}"][0, 0, :]) + 0.3
    return weights


def _learn(texts: DataFrame, weights: list[np.ndarray], toxic_weight: float) -> None:
    """Read all texts once and improve ``weights``, those of one network for all texts and one for each fold left out.

    Every part of the texts trains its own copy. Each weight then moves by the mean change among the
    parts that changed it, summed in whole numbers so that the order of the parts does not matter.
    """
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [w.copy() for w in shared.value]
        adams = [Adam(_network(w)) for w in own]
        for batch in batches:
            label, fold = batch["toxic"].to_numpy(), batch["fold"].to_numpy()
            for row, ids, at in word_features(batch["text"]):
                full = np.flatnonzero(np.diff(at))
                for chosen in np.array_split(full, -(-len(full) // BATCH) or 1):
                    for k, adam in enumerate(adams):
                        seen = chosen[fold[row + chosen] != k - 1]
                        if len(seen):
                            toxic = label[row + seen]
                            adam.step(*texts_of(ids, at, seen), toxic, np.where(toxic == 1, toxic_weight, 1.0))
        for k, (new, old) in enumerate(zip(own, shared.value)):
            at = np.flatnonzero((new != old).any(axis=1))
            change = np.rint((new[at] - old[at]).astype(np.float64) * UNIT).astype(np.int64)
            yield _rows(net=np.full(len(at), k), feature=at, **{f"w{i}": change[:, i] for i in range(SIZE)})

    columns = [f"w{i}" for i in range(SIZE)]
    changes = texts.mapInArrow(learn, "net long, feature int, " + ", ".join(f"{c} long" for c in columns))
    mean = changes.groupBy("net", "feature").agg(*((F.sum(c) / F.count(c) / UNIT).alias(c) for c in columns)).toArrow()
    net, feature = mean["net"].to_numpy(), mean["feature"].to_numpy()
    change = np.column_stack([mean[c].to_numpy() for c in columns])
    for k, w in enumerate(weights):
        w[feature[net == k]] += change[net == k]
    shared.destroy()


def _thresholds(texts: DataFrame, weights: list[np.ndarray], marks: np.ndarray, languages: int) -> np.ndarray:
    """The common threshold, followed by that of each language.

    Each text is judged by the network that has not seen its fold. Margins are counted in steps of 1 / ``STEPS``.
    """
    shared = texts.sparkSession.sparkContext.broadcast((weights, marks))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nets = [_network(w) for w in shared.value[0]]
        for batch in batches:
            label, fold = batch["toxic"].to_numpy(), batch["fold"].to_numpy()
            for row, ids, at in word_features(batch["text"]):
                full = np.flatnonzero(np.diff(at))
                for k, net in enumerate(nets):
                    own = full[fold[row + full] == k]
                    if len(own):
                        words = texts_of(ids, at, own)
                        logits = net.scores(*words)
                        margin = np.rint(np.clip(logits[:, 1] - logits[:, 0], -30, 30) * STEPS)
                        lang = ToxicityModel.guess(shared.value[1], *words)
                        yield _rows(lang=lang, margin=margin.astype(np.int64), toxic=label[row + own])

    judged = texts.mapInArrow(judge, "lang int, margin int, toxic int")
    found = judged.groupBy("lang", "margin").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).toArrow()
    shared.destroy()
    lang, margin, toxic, n = (found[c].to_numpy() for c in ("lang", "margin", "toxic", "n"))
    cutoffs = np.full(languages + 1, _cutoff(margin, toxic, n))
    for k in range(1, languages + 1):
        own = lang == k
        hits = toxic[own].sum()
        if hits:
            cutoffs[k] += (_cutoff(margin[own], toxic[own], n[own]) - cutoffs[0]) * hits / (hits + FEW)
    return cutoffs


def _cutoff(margin: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> float:
    """The threshold with the best F-score, in the middle of the gap it falls into."""
    margin, at = np.unique(-margin, return_inverse=True)
    hits, flagged = np.cumsum(np.bincount(at, toxic)), np.cumsum(np.bincount(at, n))
    best = int((2 * hits / (flagged + hits[-1])).argmax())
    return -float(margin[best] + margin[min(best + 1, len(margin) - 1)]) / 2 / STEPS


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1, from 0.3 on likely toxic) appended.

    Null counts as an empty text. Equal rows get equal scores, and an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.predict(batch.column(batch.schema.get_field_index("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(score, docs.select("*", F.lit(0.0).alias("toxicity")).schema)


def toxicity_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text", "lang"])
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "toxic"])
    model = train_toxicity_model(docs.where(~held_out()), labels.where(~held_out()))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= DECISION).cast("int").alias("predicted"),
    )
