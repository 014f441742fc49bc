"""Classifiers by held-out accuracy on the given tables, and on made-up odd rows; neighbours against brute force."""

import os
import random

import numpy as np
import pytest

from kindred.llm import language, neighbours, quality, queries, toxicity


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_language_of_held_out_documents(spark, folder):
    known = {r.doc_id: r.lang for r in queries.table(spark, folder, "documents").collect()}
    rows = [r for r in queries.document_language(spark, folder).collect() if r.held_out]
    assert np.mean([r.lang_pred == known[r.doc_id] for r in rows]) > 0.97


@pytest.mark.parametrize("job, label, least", [(queries.document_toxicity, "toxic", 0.9), (queries.document_quality, "quality", 0.9)])
def test_held_out_labels(spark, folder, job, label, least):
    known = {r.doc_id: r[label] for r in queries.table(spark, folder, "labels").collect()}
    rows = [r for r in job(spark, folder).collect() if r.held_out and known.get(r.doc_id) is not None]
    assert len(rows) > 30
    assert np.mean([r.predicted == known[r.doc_id] for r in rows]) > least


def test_language_of_odd_texts(spark):
    train = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("x", None)], "text string, lang string")
    trees = language.build_trees(language.count_contexts(train))
    docs = spark.createDataFrame([(1, "the hat"), (2, "und der"), (3, None), (4, ""), (5, "12 !"), (6, "漢字")], "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify(docs, trees).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert got[6].lang_pred in ("de", "en") and all(0 <= r.score <= 1 for r in got.values())
    none = language.build_trees(language.count_contexts(train.where("false")))
    assert {r.lang_pred for r in language.identify(docs, none).collect()} == {"und"}


def test_code_lengths_are_those_of_a_plain_context_tree(spark):
    text = "abracadabra"
    trees = language.build_trees(language.count_contexts(spark.createDataFrame([(text, "x")], "text string, lang string")))
    pad = "\0\0\0" + text
    seen = [(pad[k - d : k], pad[k]) for k in range(3, len(pad)) for d in range(4)]

    def chance(context, byte):
        after = [b for c, b in seen if c == context]
        below = chance(context[1:], byte) if context else 1 / 256
        size = len(after) + len(set(after))
        return below if not after else after.count(byte) / size if byte in after else len(set(after)) / size * below

    for other in (text, "cab", "zebra"):
        padded = "\0\0\0" + other
        bits = -sum(np.log2(chance(padded[k - 3 : k], padded[k])) for k in range(3, len(padded)))
        raw = np.frombuffer(other.encode(), np.uint8)
        assert trees.score(raw, np.array([0, len(raw)]))[0, 0] == pytest.approx(bits, rel=1e-4)


def test_rare_languages_keep_all_their_contexts(spark):
    # made-up languages: a common one with very many different runs, each more frequent than those of the rare one
    r = random.Random(5)
    common = " ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=60_000)) for _ in range(8))
    rows = [(common, "common")] * 2 + [("щука плыла за ёжиком", "rare")]
    counts = language.count_contexts(spark.createDataFrame(rows, "text string, lang string")).checkpoint()
    trees = language.build_trees(counts)
    assert trees.languages == ["common", "rare"]
    known = {lang: len(tree.runs[language.ORDER]) for lang, tree in zip(trees.languages, trees.trees)}
    assert known == {x.label: x["count"] for x in counts.groupBy("label").count().collect()}
    docs = spark.createDataFrame([(1, "ёжик и щука"), (2, common[:50]), (3, "1 2"), (3, None)], "doc_id long, text string")
    together = sorted(map(tuple, language.identify(docs, trees).collect()))
    assert [x[1] for x in together] == ["rare", "common", "und", "und"]
    apart = sorted(map(tuple, language.identify(docs, language.tree_groups(counts, 1)).collect()))
    assert [x[:2] for x in apart] == [x[:2] for x in together]
    assert [x[2] for x in apart] == pytest.approx([x[2] for x in together])


def test_models_without_labels_and_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", 0), (3, "word " * 9, -5)], "doc_id long, text string, n_chars long")
    assert [r.toxicity for r in toxicity.score_toxicity(docs, toxicity.fit([])).collect()] == [0, 0, 0]
    assert [r.score for r in quality.score_quality(docs, quality.fit([])).collect()] == [0.5] * 3


def test_rare_insults_and_long_letter_runs():
    # made-up texts: one insult is in most toxic texts, another one only in a fiftieth of them
    r = random.Random(7)
    words = ["".join(r.choices("abcdefghijklmnop", k=r.randint(3, 9))) for _ in range(400)]
    text = lambda *more: " ".join(r.sample([*r.choices(words, k=30), *more], 30 + len(more)))
    sample = [(text("дурачина") if i % 50 == 0 else text("scoundrel"), 1) for i in range(1000)] + [(text(), 0) for _ in range(1000)]
    model = toxicity.fit(sample)
    assert "дурачина" in model.toxic.decode() and "scoundrel" in model.toxic.decode()
    scores = model.score([text("дурачина"), text("scoundrel"), text(), "ж" * 40 + "дурачина"])
    assert (scores >= 0.7).tolist() == [True, True, False, True]


def test_pair_sum_equals_all_pairs():
    r = np.random.default_rng(1)
    machine = quality.FactorisationMachine(0.3, r.normal(size=(20, quality.RANK + 1)))
    number, value = r.integers(0, 20, 9), r.normal(size=9)
    got, _ = machine.margins(number, value, np.array([0, 4]))
    for at, margin in zip((range(4), range(4, 9)), got):
        pairs = sum(machine.table[number[i], 1:] @ machine.table[number[j], 1:] * value[i] * value[j] for i in at for j in at if i < j)
        assert margin == pytest.approx(0.3 + sum(machine.table[number[i], 0] * value[i] for i in at) + pairs)


def test_nearest_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 60)
    monkeypatch.setattr(neighbours, "BLOCK", 50)
    r = random.Random(4)
    centres = [[r.gauss(0, 1) for _ in range(12)] for _ in range(30)]
    rows = [(i, [x + r.gauss(0, 0.3) for x in r.choice(centres)]) for i in range(1500)]
    rows += [(2000 + i, rows[7][1]) for i in range(150)]  # one vector many times
    odd = [(3000, None), (3001, [0.0] * 12), (3002, [1.0] * 3), (3003, [float("nan")] * 12), (3004, [None] * 12), (3005, [float("inf")] * 12)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for x in neighbours.nearest_neighbours(frame, frame.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(x.query_id, []).append((x.vec_id, x.score))
    ids, v = np.array([i for i, _ in rows]), np.array([e for _, e in rows])
    assert set(got) == {i for i in ids.tolist() if i % 50 == 0}
    found = 0
    for q, near in got.items():
        own = v[ids == q][0]
        score = (v * own).sum(1) / np.sqrt((v * v).sum(1)) / np.sqrt(own @ own)
        score[ids == q] = -2
        found += len({i for i, _ in near} & set(ids[np.lexsort((ids, -score.round(12)))][:5].tolist()))
        assert len(near) == 5
        assert [s for _, s in near] == pytest.approx([score[ids == i][0] for i, _ in near])
    assert found >= 0.9 * 5 * len(got)
    assert neighbours.nearest_neighbours(frame.where("false"), frame.where("false")).count() == 0


def test_neighbours_spread_over_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 10)
    v = np.random.default_rng(6).normal(size=(4000, 24))
    frame = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(frame, frame.where("vec_id % 10 = 0")).collect()}
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    cosine = unit[::10] @ unit.T
    cosine[np.arange(400), np.arange(0, 4000, 10)] = -2
    true = {(10 * q, int(i)) for q, row in enumerate(np.argsort(-cosine, 1)[:, :5]) for i in row}
    assert len(got & true) >= 0.95 * len(true)


def test_long_ordinary_texts_stay_ordinary():
    # made-up texts: one word in thirty is an insult in toxic texts, one in thirty thousand in ordinary ones
    r = random.Random(3)
    words = ["".join(r.choices("abcdefghijklmnop", k=r.randint(3, 9))) for _ in range(3000)]
    text = lambda n, share: " ".join("scoundrel" if r.random() < share else r.choice(words) for _ in range(n))
    model = toxicity.fit([(text(r.randint(60, 600), 1 / 30), 1) for _ in range(500)] + [(text(r.randint(60, 600), 1 / 30_000), 0) for _ in range(500)])
    for n in (300, 3_000, 30_000, 200_000):
        assert (model.score([text(n, 1 / 30_000) for _ in range(20 if n < 10**5 else 3)]) >= 0.7).mean() <= 0.05
        assert (model.score([text(n, 1 / 30) for _ in range(20 if n < 10**5 else 3)]) >= 0.7).mean() >= 0.95
