"""Spelling variants against plain Python on made-up words."""

import random
import re
from collections import Counter

import pytest

from eventloom.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts, length, occurrences, ratio):
    found = Counter()
    for text in texts:
        for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            found[re.sub("[A-Z]", lambda m: m[0].lower(), w)] += 1
    words = {w: n for w, n in found.items() if len(w) >= length and n >= occurrences}
    out = {}
    for w, n in words.items():
        close = sorted((-words[v], v) for v in words if near(w, v))
        form = close[0][1] if close and -close[0][0] >= ratio * n else None
        out[w] = [form, w, n, len(close), words[form] if form else None]
    for w in words:
        root = w
        while out[root][0]:
            root = out[root][0]
        out[w][1] = root
    return sorted((w, *v) for w, v in out.items())


def made_up_texts(seed, alphabet, sizes):
    rng = random.Random(seed)
    texts = [None, "", "12 !?", "×÷×÷×÷ " * 3]
    for _ in range(250):
        word = "".join(rng.choice(alphabet) for _ in range(rng.choice(sizes)))
        for n in (rng.choice([1, 2, 30, 200]), rng.choice([1, 3]), rng.choice([1, 8])):
            texts.append(" ".join([word, word.capitalize(), word.upper()] * n))
            i = rng.randrange(len(word) + 1)
            word = rng.choice([word[:i] + rng.choice(alphabet) + word[i:], word[:i] + word[i + 1 :], word[:i] + rng.choice(alphabet) + word[i + 1 :]]) or "a"
    return texts + ["z" * 2000 + "-" + "z" * 2001] * 3


@pytest.mark.parametrize("group,alphabet,sizes,length", [(20, "ab", [1, 2, 5, 6, 7], 1), (16384, "abcéÉ", [5, 6, 7, 8, 9], 6)])
def test_variants_match_brute_force(spark, monkeypatch, group, alphabet, sizes, length):
    monkeypatch.setattr(spelling, "_GROUP", group)
    texts = made_up_texts(len(alphabet) + length, alphabet, sizes)
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(5)
    got = spelling.spelling_variants(rows, length=length, occurrences=3, ratio=3)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect())) == expected(texts, length, 3, 3)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("short",)], "text string")).collect() == []
