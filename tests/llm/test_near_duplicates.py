"""Near-duplicate classes, against a brute-force version on made-up rows."""

import random
import re

import pytest

from eventloom.llm import near_duplicates
from eventloom.llm.components import components
from eventloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes

SCHEMA = "doc_id long, text string"


def shingles(text, size=5):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))
    links = [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                x, y = root[i], root[j]
                root = [min(x, y) if r in (x, y) else r for r in root]
    low = lambda d: -1 if d is None else d
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r), key=low) for r in set(root)}
    return sorted(((rows[i][0], least[root[i]], links[i]) for i in range(len(rows))), key=repr)


def made_up_rows():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows = [(0, None), (1, ""), (2, " "), (3, "two words"), (4, "Two  Words"), (5, "a " * 200), (6, "a " * 90)]
    for base in range(30):
        text = [word() for _ in range(rng.randrange(5, 300))]
        for _ in range(rng.randrange(1, 7)):
            copy = list(text)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows) + 10, " ".join(copy)))
    rows += [rows[20], rows[20], (None, rows[30][1])]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("split, block", [(1000, 1024), (3, 4)])
def test_matches_brute_force(spark, monkeypatch, split, block):
    monkeypatch.setattr(near_duplicates, "SPLIT", split)
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = made_up_rows()
    got = near_duplicate_classes(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted((tuple(r) for r in got), key=repr) == brute_force(rows)


def test_pairs_at_the_threshold_outlast_three_splits(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SPLIT", 1)  # even a bucket of two texts is split as often as can be
    rows = []
    for i in range(500):
        text = [f"{i}-{k}" for k in range(94)]
        other = [f"other-{w}" if k in (30, 60) else w for k, w in enumerate(text)]  # 80 of 100 shingles in common
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(other))]
    got = near_duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(r.n_links for r in got) >= 0.98 * len(rows)


def test_lower_thresholds_take_more_runs(spark, monkeypatch):
    assert near_duplicates.runs_for(0.8) == 10 and near_duplicates.runs_for(1) == 1
    monkeypatch.setattr(near_duplicates, "SPLIT", 1)
    rows = []
    for i in range(300):
        text = [f"{i}-{k}" for k in range(94)]
        other = [f"other-{w}" if k in range(5, 90, 12) or k == 2 else w for k, w in enumerate(text)]
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(other))]
    a, b = shingles(rows[0][1]), shingles(rows[1][1])
    threshold = len(a & b) / len(a | b)
    assert 0.35 < threshold < 0.55
    got = near_duplicate_classes(spark.createDataFrame(rows, SCHEMA), threshold=threshold).collect()
    assert sum(r.n_links for r in got) >= 0.96 * len(rows)


def test_all_texts_of_a_very_large_bucket_meet(spark):
    rows = [(1, i, 100) for i in range(100)] + [(2, i, 15) for i in range(15)]
    parts = near_duplicates._in_parts(spark.createDataFrame(rows, "bucket long, words long, count long"), 20)
    met = {}
    for r in parts.collect():
        met.setdefault(r.bucket, []).append((r["count"], r.words))
    pairs = {(a, b) for texts in met.values() for a in texts for b in texts}
    assert len(pairs) == 100 * 100 + 15 * 15 and max(map(len, met.values())) < 50


def test_one_of_each_class_stays(spark):
    rows = [(7, "same text here", 1), (3, "same text here", 2), (3, "same text here", 2), (5, "other words", 3), (6, None, 4), (8, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.root for r in kept.collect()) == [2, 3, 4, 5]


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(5, 7), (7, 6), (9, 9)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {5: 5, 6: 5, 7: 5}
