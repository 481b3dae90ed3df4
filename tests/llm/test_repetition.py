"""Repeated words against plain Python on made-up texts."""

import random


from eventloom.llm.repetition import find_runs, lyndon_lengths


def is_lyndon(w):
    return all(w < w[i:] for i in range(1, len(w)))


def test_longest_lyndon_words():
    rng = random.Random(1)
    for _ in range(400):
        text = [rng.randrange(1, rng.choice([2, 3, 5])) for _ in range(rng.randrange(1, 30))]
        want = [max(j - i for j in range(i + 1, len(text) + 1) if is_lyndon(text[i:j])) for i in range(len(text))]
        assert lyndon_lengths(text).tolist() == want, text
    assert lyndon_lengths([]).tolist() == []


def expected(text, words, times):
    w = (text or "").encode().split()
    runs = {}
    for q in range(1, len(w) // times + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j > i and j + q - i >= max(words, times * q):
                runs.setdefault((i, j + q - i), q)  # the smallest period comes first
            i = j + 1
    runs = sorted((s, p, n) for (s, n), p in runs.items())
    gone = {i for s, p, n in runs for i in range(s + p, s + n)}
    return [(s, n, p) for s, p, n in runs], b" ".join(x for i, x in enumerate(w) if i not in gone).decode()


def made_up_texts():
    rng = random.Random(4)
    texts = [None, "", " \n ", "one", "a a a a a", "a a a a a a", " é é " * 7, "  b" * 9, "x " * 3000, "x y z w " * 800 + "x y"]
    for _ in range(300):
        text = []
        while len(text) < rng.randrange(80):
            part = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.randrange(1, 9))]
            text += part * rng.choice([1, 1, 2, 4, 5])
            text = text * rng.choice([1, 1, 1, 4]) if len(text) < 12 else text
        texts.append(rng.choice([" ", "\n", " \t "]).join(text))
    return texts


def test_runs_match_brute_force(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, "old", 1) for i, t in enumerate(texts)] * 2, "doc_id int, text string, collapsed string, n0 int")
    for words, times in ((6, 4), (2, 2), (9, 3)):
        got = find_runs(rows, words, times)
        assert got.columns == ["doc_id", "text", "n0", "runs", "collapsed"]
        got = got.collect()
        assert len(got) == 2 * len(texts)
        for r in got:
            runs, collapsed = expected(r.text, words, times)
            assert [tuple(x) for x in r.runs] == runs, r.text
            assert r.collapsed == collapsed


def test_no_runs(spark):
    assert find_runs(spark.createDataFrame([], "text string")).collect() == []
    row = find_runs(spark.createDataFrame([("all words differ",)], "text string")).first()
    assert (row.runs, row.collapsed) == ([], "all words differ")
