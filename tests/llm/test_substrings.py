"""Removal of repeated passages, against a brute-force version on made-up rows."""

import hashlib
import random
import re
import zlib

from pyspark.sql import Row
from xxhash import xxh64_intdigest

from eventloom.llm.substrings import remove_repeats, repeated_span_report, row_key

SCHEMA = "doc_id long, text string"


def brute_force(rows, window=20):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    order = [(-(1 << 63) if d is None else d) for d, _ in rows]
    first = {}
    for d, w in zip(order, words):
        for i in range(len(w) - window + 1):
            k = tuple(w[i : i + window])
            first[k] = min(first.get(k, (d, i)), (d, i))
    out = []
    for (doc_id, _), d, w in zip(rows, order, words):
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i : i + window])] < (d, i):
                gone.update(range(i, i + window))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up_rows():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 5)))
    passages = [[word() for _ in range(n)] for n in (19, 20, 21, 40, 75)]
    rows = [(None, " ".join(passages[3])), (3, None), (4, ""), (5, " \n "), (6, "one"), (7, "a " * 90)]
    for i in range(10, 130):
        parts = [[word() for _ in range(rng.randrange(30))], rng.choice(passages), [word() for _ in range(rng.randrange(9))]]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(x for p in parts for x in p)))
    rows += rows[20:24] + [(500 + i, rows[30][1]) for i in range(50)] + [(10, "other text under a used id " * 9)]
    rng.shuffle(rows)
    return rows


def test_matches_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = sorted((tuple(r) for r in repeated_span_report(docs).collect()), key=repr)
    assert got == brute_force(rows)


def test_other_columns_pass_and_clean_texts_stay(spark):
    text = "  kept as it is,\n white space   too "
    docs = spark.createDataFrame([(1, text, 7, "k", 2)], "doc_id long, text string, spans int, key string, n_words int")
    assert remove_repeats(docs).collect() == [
        Row(doc_id=1, text=text, spans=7, key="k", n_words=7, n_removed=0)
    ]


def test_empty_table(spark):
    assert repeated_span_report(spark.createDataFrame([], SCHEMA)).collect() == []


def test_rows_without_an_id_are_told_apart(spark):
    seen, i = {}, 0
    while (crc := zlib.crc32(f"text {i * i}".encode())) not in seen:  # two texts with the same checksum
        seen[crc] = f"text {i * i}"
        i += 1
    docs = spark.createDataFrame([(None, seen[crc]), (None, f"text {i * i}"), (None, None)], "doc_id long, text string")
    assert docs.select(*row_key()).distinct().count() == 3


def test_repeats_of_rows_without_an_id_are_cut_from_the_right_row(spark):
    # texts without an id whose hashes end alike: one repeats a passage further down, the other is clean
    passage = " ".join(f"p{i}" for i in range(20))
    clean = " ".join(f"c{i}" for i in range(60))
    ends, i = {}, 0
    while True:
        repeats, other = f"r{i} {passage} and {passage}", f"{clean} {i}"
        ends.setdefault(xxh64_intdigest(repeats, 42) & 0xFFFFFF, repeats)
        if (found := ends.get(xxh64_intdigest(other, 42) & 0xFFFFFF)) is not None:
            break
        i += 1
    rows = [(None, found), (None, other), (None, None), (None, passage), (4, "x " + passage)]
    got = sorted((tuple(r) for r in repeated_span_report(spark.createDataFrame(rows, SCHEMA)).collect()), key=repr)
    assert got == brute_force(rows)
