"""Tests of the training-data operators on small rows made up for them."""

from __future__ import annotations

import base64
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm import (
    byte_bpe,
    fingerprints,
    language_id,
    line_duplicates,
    linking,
    mixing,
    near_duplicates,
    personal_data,
    token_files,
    toxicity,
    vector_search,
)
from riskloom.llm.textcnn import TextConvNet
from riskloom.llm.tokenizer_files import tokenizer_file

ODD_TEXTS = [None, "", " ", "\n\n", "x", "É ß 日本", "word " * 3000, "a" * 5001, "same line here\nsame line here"]
SCHEMA = "doc_id long, text string, lang string, source string, copies string, _hit string"


def documents(spark, texts):
    """Rows with columns whose names clash with those the operators use."""
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, None, "c", "h") for i, t in enumerate(texts)], SCHEMA)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


def test_components_match_union_find(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(260)] + [(1000 + i, 1001 + i) for i in range(40)]
    parent = {x: x for e in edges for x in e}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    found = linking.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.id: r.root for r in found} == {x: root(x) for e in edges if e[0] != e[1] for x in e}


def test_network_over_single_ids_looks_filter_answers_up(monkeypatch):
    monkeypatch.setattr("riskloom.llm.textcnn.POSITIONS_AT_ONCE", 50)
    rng = np.random.default_rng(3)
    net = TextConvNet(256, 1, 3, widths=(2, 3, 4), filters=8, size=8)
    at = np.cumsum([0, 1, 2, 3, 4, 120, 1, 49, 50, 7, 1])
    ids = rng.integers(0, 256, (at[-1], 1)).astype(np.uint8)
    rows = net._embed(ids)
    tops = [np.maximum.reduceat(net._maps(rows, len(ids), at, w), at[:-1], axis=0) for w in net.widths]
    expected = np.maximum(np.concatenate(tops, axis=1), 0) @ net.p["out"] + net.p["out_bias"]
    monkeypatch.delattr(TextConvNet, "_maps")
    np.testing.assert_allclose(net.scores(ids, at), expected, rtol=1e-5, atol=1e-7)


def test_outlines_rule_out_unlike_pairs_before_their_texts_move(spark, monkeypatch):
    rng = random.Random(9)
    base = words(rng, 80)
    texts = [base, f"{base} tail", *(words(rng, 80) for _ in range(6)), "", "short"]
    known = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = known.selectExpr("id", "explode(array(1L, 2L)) as band")
    compared, verified = [], linking.verified

    def counted(pairs, *rest):
        compared.extend(tuple(r) for r in pairs.collect())
        return verified(pairs, *rest)

    monkeypatch.setattr(linking, "verified", counted)
    found = linking.link(rows, lambda ids: known.join(ids, "id"), near_duplicates.word_run_bags, 0.8, 16)
    assert {tuple(r) for r in found.collect()} == {(0, 0), (1, 0)}
    assert compared == [(1, 0)]


def test_no_link_of_a_crowded_bucket_is_missed(spark, monkeypatch):
    monkeypatch.setattr(linking, "SLICE_MEMBERS", 16)
    rng = random.Random(6)
    # All share a passage; every text is an edit of an earlier one, so links are close to the threshold.
    texts = [words(rng, 60).split() for _ in range(4)]
    for _ in range(76):
        copy = list(rng.choice(texts))
        for at in rng.sample(range(60), rng.choice([1, 1, 2, 3])):
            copy[at] = words(rng, 1)
        texts.append(copy)
    texts = [" ".join(t) for t in texts]
    bags = near_duplicates.word_run_bags(pa.array(texts))
    links = [(i, j) for i in range(80) for j in range(i) if linking.weighted_jaccard(bags[i], bags[j]) >= 0.8]
    expected = linking.components(spark.createDataFrame(links, "a long, b long")).collect()
    rows = spark.createDataFrame([(i, 1) for i in range(80)], "id long, band long")
    known = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = linking.link(rows, lambda ids: known.join(ids, "id"), near_duplicates.word_run_bags, 0.8, 16, rounds=0)
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in expected}
    assert len({r.root for r in expected}) > 3


def test_buckets_compared_in_one_task_miss_no_link(spark, monkeypatch):
    monkeypatch.setattr(linking, "PIECE_BYTES", 2000)
    rng = random.Random(7)
    texts = [words(rng, 20) for _ in range(12)]
    for _ in range(108):
        copy = list(rng.choice(texts))
        for at in rng.sample(range(len(copy)), rng.choice([1, 1, 2])):
            copy[at] = "z"
        texts.append("".join(copy))
    bags = line_duplicates.character_run_bags(pa.array(texts))
    links = [
        (i, j) for i in range(120) for j in range(i)
        if i % 5 == j % 5 and linking.weighted_jaccard(bags[i], bags[j]) >= 0.8
    ]
    expected = linking.components(spark.createDataFrame(links, "a long, b long")).collect()
    members = spark.createDataFrame([(i % 5, i, t) for i, t in enumerate(texts)], "band long, id long, text string")
    edges = linking.linked_in_buckets(members, line_duplicates._numbered_runs, 0.8)
    assert {tuple(r) for r in linking.components(edges).collect()} == {tuple(r) for r in expected}
    assert len({r.root for r in expected}) > 3 and edges.count() < len(links)


def test_large_buckets_of_lines_give_the_same_result(spark, monkeypatch):
    rng = random.Random(8)
    line = words(rng, 30)
    texts = [f"{words(rng, 20)}\n{line}{i}" for i in range(12)]
    monkeypatch.setattr(linking, "BUCKET_MEMBERS", 4)
    found = {r.doc_id: r.text for r in line_duplicates.drop_repeated_lines(documents(spark, texts)).collect()}
    assert found == {i: t if i == 0 else t.split("\n")[0] for i, t in enumerate(texts)}


def test_signatures_estimate_weighted_jaccard():
    rng = np.random.default_rng(0)
    elements = rng.integers(1, 2**40, 400).astype(np.uint64)
    one, two = rng.integers(1, 9, 400), rng.integers(1, 9, 400)
    exact = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    signatures = near_duplicates.weighted_signatures(
        np.tile(elements, 2), np.concatenate([one, two]), np.repeat([0, 1], 400), 2, 2000
    )
    assert abs((signatures[0] == signatures[1]).mean() - exact) < 0.05


def test_near_copies_share_a_class(spark):
    rng = random.Random(2)
    base = [words(rng, 200) for _ in range(20)]
    edited = [" ".join(["changed", *t.split()[1:]]) for t in base]
    texts = [*base, *edited, base[0], None, "", None]
    found = {r.doc_id: r for r in near_duplicates.label_near_duplicates(documents(spark, texts)).collect()}
    assert all(found[i + 20].class_id == i and not found[i + 20].kept for i in range(20))
    assert found[40].class_id == 0 and all(found[i].kept for i in [*range(20), 41, 42, 43])
    assert near_duplicates.keep_one_of_each(documents(spark, texts)).count() == 23


def test_repeated_lines_go_once(spark):
    rng = random.Random(3)
    shared, own = words(rng, 20), [words(rng, 20) for _ in range(4)]
    texts = [f"{own[0]}\n{shared}", f"{shared}\n{own[1]}", f"{own[2]}\n{shared}x", None, "", "}\n}"]
    found = {r.doc_id: r for r in line_duplicates.drop_repeated_lines(documents(spark, texts)).collect()}
    assert [found[i].text for i in range(6)] == [texts[0], own[1], own[2], None, "", "}\n}"]


def test_columns_with_clashing_names_stay(spark):
    docs = spark.createDataFrame(
        [(i, "the same line of text", "a", i, "b", 7, "c", 0.5) for i in range(3)],
        "doc_id long, text string, _hit string, lines_dropped int, _maybe_extra string, _place int, hit string, _level0 double",
    )
    once = line_duplicates.drop_repeated_lines(docs)
    again = line_duplicates.drop_repeated_lines(once)
    assert sorted(r.lines_dropped for r in once.collect()) == [0, 1, 1] and again.count() == 3
    kept = near_duplicates.keep_one_of_each(docs).collect()
    mixed = mixing.mix_to_weights(docs, ["hit"]).collect()
    assert len(kept) == 1 and len(mixed) == 3
    for row in [*again.collect(), *kept, *mixed]:
        assert (row._hit, row._maybe_extra, row._place, row.hit, row._level0) == ("a", "b", 7, "c", 0.5)


def test_groups_of_weight_zero_leave_their_budget_to_others(spark):
    rows = [("a", "x", 500), ("a", "y", 10), ("b", "x", 500), ("b", "z", 990)]
    leaves = spark.createDataFrame(rows, "top string, leaf string, tokens long")
    plan = mixing.leaf_budgets(leaves, ["top", "leaf"], 1000.0, {("leaf", "x"): 0.0}, 1).collect()
    assert {(r.top, r.leaf): r.budget for r in plan} == {("a", "x"): 0, ("a", "y"): 10, ("b", "x"): 0, ("b", "z"): 990}


def test_long_runs_of_digits_are_no_obstacle():
    text = f"{'0' * 5000}1.2.3.4 and 1.2.3.{'9' * 5000} and 10.0.0.255"
    assert personal_data.fixed_forms(text)["ip"] == [(0, 5007), (len(text) - 10, len(text))]


def test_short_repeated_lines_go_too(spark):
    texts = ["Yes.\n--\n\n7", "No.\nYes.\n--\n\n7", "日本\nNo!\nyes.", "日本\n* * *\nNo.", "* * *\nabcdefgh"]
    found = {r.doc_id: r for r in line_duplicates.drop_repeated_lines(documents(spark, texts)).collect()}
    assert [found[i].text for i in range(5)] == [texts[0], "No.\n--\n", "日本\nNo!", "* * *", texts[4]]
    assert [found[i].lines_dropped for i in range(5)] == [0, 2, 1, 2, 0]


@pytest.mark.parametrize("texts", [[], ODD_TEXTS], ids=["empty", "odd"])
def test_every_operator_takes_odd_rows(spark, tmp_path, texts):
    docs = documents(spark, texts)
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    assert near_duplicates.label_near_duplicates(docs).count() == len(texts)
    assert line_duplicates.drop_repeated_lines(docs).count() == len(texts)
    assert language_id.detect_languages(docs, language_id.train_language_model(docs)).count() == len(texts)
    labelled = docs.withColumn("toxic", (F.col("doc_id") % 2).cast("int"))
    assert toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labelled)).count() == len(texts)
    assert personal_data.find_personal_data(docs).count() == len(texts)
    assert fingerprints.compare_with_edits(docs).count() == len(texts)
    # All rows are in one group, whose budget is all its tokens: each is used once.
    assert [r.copies for r in mixing.mix_to_weights(docs, ["source"]).collect()] == [1] * len(texts)
    coded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).collect()
    assert sorted(bytes(r.decoded) for r in coded) == sorted((t or "").encode() for t in texts)
    token_files.write_token_files(docs, f"{tmp_path}/tokens", tokenizer_file("word_bpe_49k.json"), 2)
    assert token_files.read_token_files(spark, f"{tmp_path}/tokens").count() == len(texts)


def test_ids_equal_the_libraries():
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    table = {base64.b64decode(k): int(v) for k, v in map(bytes.split, ranks.splitlines())}
    expected = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=table, special_tokens={})
    definition = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(definition.decode())
    rng = random.Random(4)
    texts = ["".join(rng.choices("aaabet hnio'sE.=  \n9é日", k=rng.randrange(80))) for _ in range(300)] + ["=" * 999 + "ab" * 900]
    for text, packed in zip(texts, byte_bpe.BytePairCoder(ranks).encode(texts)):
        assert np.frombuffer(packed, "<u4").tolist() == expected.encode_ordinary(text)
    texts += ["a\x0bb\x0c c\x1fd\x85e\xa0f\u3000g", "", " x "]
    ids, ends = token_files.WordCoder(definition).encode(pa.array(["É first", *texts]).slice(1))
    for text, found in zip(texts, np.split(ids, ends)):
        assert found.tolist() == library.encode(text, add_special_tokens=False).ids


def test_byte_coder_forgets_words_not_met_again(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 100)
    monkeypatch.setattr(byte_bpe, "PORTION_BYTES", 300)
    rng = random.Random(8)
    texts = [f"often {words(rng, 60)} often" for _ in range(20)]
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coder, fresh = byte_bpe.BytePairCoder(ranks), byte_bpe.BytePairCoder(ranks)
    learned, learn = [], coder._learn
    monkeypatch.setattr(coder, "_learn", lambda new: (learned.append(new), learn(new)))
    assert [coder.encode([t])[0] for t in texts] == fresh.encode(texts)
    assert len(coder.words) + len(coder.older) <= 4 * 100
    assert max(sum(map(len, new)) for new in learned) < 310 and sum(new.count(" often") for new in learned) == 1


def test_languages_and_toxicity_on_held_out_rows(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    langs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    found = language_id.language_of_documents(spark, base).join(langs, "doc_id").where("held_out")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{base}/labels.parquet")
    scored = toxicity.toxicity_of_documents(spark, base).join(labels, "doc_id").where("held_out")
    hits, toxic, flagged = scored.selectExpr("sum(predicted * toxic)", "sum(toxic)", "sum(predicted)").first()
    assert hits / toxic > 0.8 and hits / flagged > 0.8


def test_toxicity_is_learned_from_every_text(spark):
    # Made-up words: only the last one, far behind 20,000 characters, tells the texts apart.
    rng = random.Random(6)
    texts = [f"{words(rng, 10)} {'calm and plain ' * 2000}{'grumbal' if i % 2 else 'flowers'}" for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("en"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    model = toxicity.train_toxicity_model(docs.where("doc_id < 60"), labels)
    judged = toxicity.score_toxicity(docs.where("doc_id >= 60"), model).collect()
    assert [r.toxicity >= toxicity.DECISION for r in sorted(judged)] == [False, True] * 10
    # Of many short texts, none is left out.
    docs = spark.range(4000).selectExpr("id as doc_id", "concat('text ', id) as text", "'en' as lang")
    labels = docs.selectExpr("doc_id", "int(doc_id % 16 = 0) as toxic")
    assert toxicity.train_toxicity_model(docs, labels, epochs=1).prior == 250 / 4000


def test_texts_without_a_label_are_left_out_before_the_shuffle(spark):
    docs = spark.range(-5000, 15000).selectExpr("if(id = 0, null, id) as doc_id", "'text' as text")
    labels = spark.range(-4998, 15000, 40).selectExpr("int(id) as doc_id", "1 as toxic")
    kept = [r.doc_id for r in toxicity.leave_out_unlabelled(docs, labels.union(labels)).collect()]
    assert {r.doc_id for r in labels.collect()} <= set(kept) and len(kept) == len(set(kept)) < 520


def test_feature_counts_match_a_plain_count():
    texts = ["one two one", "two three", "", "three", "one"]
    fold, toxic, lang = [0, 0, 1, 2, 0], [1, 1, 0, 0, 1], ["en", "en", "en", None, "de"]
    batch = pa.RecordBatch.from_pydict({"fold": fold, "toxic": toxic, "lang": lang, "text": texts})
    expected = {}
    for f, t, code, text in zip(fold, toxic, lang, texts):
        ids = [i.tolist() for _, found, _ in toxicity.word_features(pa.array([text])) for i in found]
        held = {i for word in ids for i in word} | ({toxicity.FEATURES} if ids else set())
        for key in [(None, i, f"n{2 * f + t}") for i in held] + [(code, word[-1], "n0") for word in ids if code]:
            expected[key] = expected.get(key, 0) + 1
    found = [r for b in toxicity._count_features(iter([batch])) for r in b.to_pylist()]
    assert {(r["lang"], r["feature"], c): n for r in found for c, n in r.items() if c[0] == "n" and n} == expected


def test_budget_moves_to_siblings_first(spark):
    rows = [("a", "x", 10), ("a", "y", 100), ("b", "x", 1000), ("b", "y", 1000)]
    leaves = spark.createDataFrame(rows, "top string, leaf string, tokens long")
    plan = mixing.leaf_budgets(leaves, ["top", "leaf"], 160.0, {}, 1).collect()
    assert {(r.top, r.leaf): round(r.budget, 6) for r in plan} == {
        ("a", "x"): 10, ("a", "y"): 70, ("b", "x"): 40, ("b", "y"): 40,
    }


def test_fingerprints_locate_edits():
    text = "One, two.\nThree four.\n\nFive six. Seven.\nEight."
    one, other = fingerprints.fingerprint(text), fingerprints.fingerprint(text.replace("Seven", "Nine"))
    assert one == fingerprints.fingerprint(text) and one != other
    assert fingerprints.differing_paragraphs(one, other) == [(1, 0)]
    assert 0.5 < fingerprints.likeness(one, other) < 1


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(600, 8)).round(1)
    data[100:160] = data[7]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(600, None), (601, [0.0] * 8), (602, [float("nan")] * 8)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    found = vector_search.nearest_vectors(vectors, vectors.where("id % 50 = 0"), shard_rows=200).collect()
    size = np.sqrt((data**2).sum(axis=1))
    for query in range(0, 600, 50):
        score = (data * data[query]).sum(axis=1) / (size * size[query])
        score[query] = -2
        expected = np.lexsort((np.arange(600), -score))[:5]
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)] == expected.tolist()


def test_vectors_of_one_direction_tie(spark):
    rows = [(i, [float(1 + i % 7), float(1 + i % 7)]) for i in range(41)] + [(50 + i, [1.0, -float(i)]) for i in range(40)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    found = vector_search.nearest_vectors(vectors, vectors.where("id = 40")).collect()
    scores = {i: np.dot(v, rows[40][1]) / (np.sqrt(np.dot(v, v)) * np.sqrt(np.dot(rows[40][1], rows[40][1]))) for i, v in rows[:40]}
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == sorted(scores, key=lambda i: (-scores[i], i))[:5]


def test_discovered_identifiers_follow_patterns(spark):
    # Made-up personal data for the test.
    seeds = [f"please contact user{i}@example.org today" for i in range(20)]
    found = personal_data.find_personal_data(documents(spark, [*seeds, "please contact AB-1234567 today"]))
    last = found.where("doc_id = 20").first()
    assert last.spans == "identifier:15:25" and last.n_email == 0


def test_rounds_over_a_small_graph_use_few_partitions(spark, monkeypatch):
    kept, partitions = linking.cut, []

    def counted(df):
        done = kept(df)
        partitions.append(done.rdd.getNumPartitions())
        return done

    monkeypatch.setattr(linking, "cut", counted)
    cores = spark.sparkContext.defaultParallelism
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": str(4 * cores)}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        edges = spark.createDataFrame([(i, i + 1) for i in range(1, 9)] + [(20, 21)], "a long, b long")
        found = {r.id: r.root for r in linking.components(edges).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found == {i: 1 for i in range(1, 10)} | {20: 20, 21: 20}
    assert max(partitions[1:]) <= cores


def test_signing_long_columns_needs_little_memory():
    texts = pa.array(["a line of words, number %d\n" % i * 40 for i in range(2000)])
    tracemalloc.start()
    for _, points, offsets in line_duplicates._slices(texts):
        starts, ends, _, _ = line_duplicates.line_spans(points, offsets)
        line_duplicates.character_runs(points, starts, ends, line_duplicates.WIDTH)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 40_000_000
