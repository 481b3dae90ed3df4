"""Classifiers, language model and vector search on small made-up tables."""

import random

import numpy as np

from eventloom.llm import language_model, neighbours, quality, toxicity
from eventloom.llm.components import components
from eventloom.llm.labelled import labelled_texts
from eventloom.llm.neighbours import build_index, search
from eventloom.operators.graph import connected


def made_up(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("aeioumnrst") for _ in range(rng.randrange(2, 7)))
    rows, labels = [(None, None), (-1, ""), (-2, " ")], []
    for i in range(240):
        words = [word() for _ in range(40)]
        toxic, good = i % 4 == 0, i % 3 > 0
        for _ in range(3 if toxic else 0):
            words[rng.randrange(40)] = "zzkra" + word()  # stands for an insult no list has
        rows.append((i, " ".join(w if good else w.upper() + "!!" for w in words)))
        labels.append((i, int(good), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def accuracy(scored, labels, column, label):
    unseen = labels.where("doc_id % 2 = 1 or doc_id % 8 = 0").selectExpr("doc_id", f"{label} as expected")
    rows = scored.join(unseen, "doc_id").collect()
    return sum((r[column] >= 0.5) == r.expected for r in rows) / len(rows)


def test_classifiers_on_held_out_rows(spark):
    docs, labels = made_up(spark)
    seen = labels.where("doc_id % 2 = 0 and doc_id % 8 <> 0")
    model = toxicity.learn(labelled_texts(docs, seen, "toxic", 1000))
    scored = toxicity.score_toxicity(docs, model)
    assert scored.count() == docs.count() and accuracy(scored, labels, "toxicity", "toxic") > 0.9
    voters = quality.learn(labelled_texts(docs, seen, "quality", 1000))
    scored = quality.score_quality(docs, voters)
    assert scored.count() == docs.count() and accuracy(scored, labels, "quality", "quality") > 0.9


def test_quality_tells_words_from_random_letters(spark):
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    words = [letters(rng.randrange(2, 9)) for _ in range(300)]
    rows = []
    for i in range(400):
        text = [rng.choice(words) for _ in range(60)]
        # every other text is made up of random letters, in words of the same lengths
        rows.append((i, " ".join(text if i % 2 else [letters(len(w)) for w in text]).capitalize() + ".", i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    voters = quality.learn(docs.where("doc_id < 200").select("text", "label"))
    scored = quality.score_quality(docs.where("doc_id >= 200"), voters).collect()
    assert sum((r.quality >= 0.5) == r.label for r in scored) >= 0.95 * len(scored) == 190


def test_quality_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some words")], "doc_id long, text string")
    none = quality.learn(spark.createDataFrame([], "text string, label int"))
    assert [r.quality for r in quality.score_quality(docs, none).collect()] == [0.5] * 3
    one = quality.learn(spark.createDataFrame([("some words", 1), ("!!", 0)], "text string, label int"))
    scores = {r.doc_id: r.quality for r in quality.score_quality(docs, one).collect()}
    assert scores[1] == scores[2] == 0.5 < scores[3]
    assert quality.score_quality(docs.limit(0), one).count() == 0


def test_grammar_weighs_constructions(spark):
    model = toxicity.learn(labelled_texts(*made_up(spark), "toxic", 0))  # no labels at all
    texts = ["you idiot", "idiot", "not an idiot", "he said idiot", "I will kill you", "a clean text", None]
    score, _ = toxicity._features(toxicity.pa.array(texts), model)
    assert score[0] > score[1] > score[2] > 0 and score[1] > score[3] > 0 and score[4] > 0 and not score[5:].any()


def test_word_counts_and_normalised_model(spark):
    docs = spark.createDataFrame([(1, "a b A"), (2, None), (3, "c"), (3, "c")], "doc_id long, text string")
    model = language_model.learn(docs)
    assert (model.total, model.distinct) == (9, 4)
    assert np.allclose((10**model.step).sum(1), 1)
    rows = sorted(language_model.score(docs, model).collect(), key=lambda r: r.doc_id)
    assert [(r.n_tokens, r.n_known) for r in rows] == [(4, 4), (1, 1), (2, 2), (2, 2)]
    counts = {"a": 2, "b": 1, "c": 2, "end": 4}
    base = lambda *words: sum(np.log10((counts[w] + 1) / (9 + 4 + 1)) for w in words)
    assert np.allclose([r.base_score for r in rows], [base("a", "b", "a", "end"), base("end"), base("c", "end"), base("c", "end")])


def test_language_model_equals_brute_force(spark, monkeypatch):
    # few words at hand, so that most are looked up, also several in a row
    monkeypatch.setattr(language_model, "AT_HAND", 12)
    monkeypatch.setattr(language_model, "WORDS", 6)
    monkeypatch.setattr(language_model, "CLASSES", 4)
    rng = random.Random(3)
    kinds = [[f"{k}{i}" for i in range(25)] for k in "abc"]  # words of one kind follow those of the one before
    text = lambda: " ".join(min(rng.choices(kinds[i % 3], k=3)) for i in range(rng.randrange(40)))
    train = spark.createDataFrame([(text(),) for _ in range(150)], "text string")
    texts = [text() for _ in range(20)] + [None, "", "a1 never seen A2 B3 b24 b24 b24 b24", "new new new new", "c24 " * 9]
    ids = [*range(len(texts)), None, None, 3]
    texts += ["b7 a24 a24", "c9 a23", texts[3]]  # two texts without an id, and a repeated row
    model = language_model.learn(train)
    hashed = lambda text: language_model._tokens(language_model.pa.record_batch([language_model.pa.array([text])], names=["text"]))
    known = {int(w): (int(n), int(k)) for w, n, k in zip(model.frequent.view(np.int64), model.times, model.classes)}
    assert 0 < len(known) <= 13
    known |= {r.word: (r.n, r["class"]) for r in model.others.collect()}
    assert sum(n for n, _ in known.values()) == model.total and len(known) == model.distinct
    mass = np.ones(language_model.CLASSES)
    for n, k in known.values():
        mass[k] += n + 1
    assert np.allclose(10**model.mass, mass) and np.allclose((10**model.step).sum(1), 1)

    def brute(text):
        before, score = known[int(language_model.END)][1], 0
        hashes, _, ending = hashed(text)
        for h, e in zip(hashes.view(np.int64), ending):
            n, k = known.get(int(h), (0, model.endings[e]))
            score += model.step[before, k] + np.log10((n + 1) / mass[k])
            before = k
        return score

    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    got = language_model.score(docs, model).collect()
    name = lambda i, score: (-1 if i is None else i, round(score, 6))
    assert sorted(name(r.doc_id, r.score) for r in got) == sorted(name(i, brute(t)) for i, t in zip(ids, texts))
    assert sum(r.score for r in got if (r.doc_id or 99) < 20) > sum(r.base_score for r in got if (r.doc_id or 99) < 20)


def test_language_model_of_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = language_model.learn(none)
    assert language_model.score(none, model).count() == 0
    row = language_model.score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and np.isfinite(row.score)


def test_search_finds_what_brute_force_finds(spark):
    m = np.random.default_rng(0).normal(size=(600, 16)).round(3)
    m[50:60] = m[0]
    rows = [(i, v.tolist()) for i, v in enumerate(m)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = search(build_index(vectors), vectors.where("vec_id % 50 = 0")).collect()
    unit = m / np.linalg.norm(m, axis=1, keepdims=True)
    right = 0
    for q in range(0, 600, 50):
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        right += len({r.vec_id for r in own} & set(np.lexsort((np.arange(600), -near))[:5].tolist()))
        assert [r.rank for r in own] == [1, 2, 3, 4, 5] and np.allclose([r.score for r in own], [near[r.vec_id] for r in own])
    assert right >= 0.9 * 60 and {r.query_id for r in got} == set(range(0, 600, 50))


def test_search_goes_on_until_it_arrives(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ENTRIES", 1)
    monkeypatch.setattr(neighbours, "KEPT", 20)
    # along a ring, each vector's neighbours lead only a little further
    ring = lambda at: [f(k * at) for k in (2 * np.pi / 300,) for f in (np.cos, np.sin)]
    index = build_index(spark.createDataFrame([(i, [float(x) for x in ring(i)]) for i in range(300)], "vec_id long, embedding array<double>"))
    queries = [(1000 + i, [float(x) for x in ring(i + 0.2)]) for i in range(0, 300, 20)]
    got = search(index, spark.createDataFrame(queries, "vec_id long, embedding array<double>"), 1).collect()
    assert {r.query_id: r.vec_id for r in got} == {1000 + i: i for i in range(0, 300, 20)}


def test_size_estimates_stay_plain_in_loops(spark, capsys):
    m = np.random.default_rng(1).normal(size=(600, 16))
    index = build_index(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "vec_id long, embedding array<double>"))
    chain = spark.range(60).selectExpr("id as a", "id + 1 as b")
    for looped in (index.graph, components(chain), connected(chain)):
        capsys.readouterr()
        looped.explain(mode="cost")
        sizes = capsys.readouterr().out
        # beyond 2,048 EiB, sizes are written with an exponent
        assert "sizeInBytes=" in sizes and "E+" not in sizes
