"""Benchmark passages in training documents, found by winnowing.

Documents and benchmark items are compared by windows of consecutive words.
Each window is represented by the smallest hash of the shorter runs of words
(grams) in it; windows of the same words have the same one, so a join on these
fingerprints misses no shared window.  What it finds is then extended to the
full window, where all words of the document and the item must agree.  That
happens beside the document's text, so texts aren't shuffled to find passages.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.catalog import table
from eventloom.llm.substrings import row_key

#: Words are letters and digits of ASCII and all characters beyond it.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _GAP), "")


def _joined(words: Column) -> Column:
    """Words as one text, A to Z in lower case."""
    return F.translate(F.array_join(words, " "), string.ascii_uppercase, string.ascii_lowercase)


def _fingerprints(words: Column, window: int, gram: int) -> Column:
    """For each window of an array of words, in order: the smallest hash of its grams."""
    hashes = F.transform(words, lambda w: F.xxhash64(F.lower(w)))
    grams = _from_each(hashes, gram, lambda h, i: F.xxhash64(*[h[i + j] for j in range(gram)]))
    width = window - gram + 1
    return grams if width == 1 else _from_each(grams, width, lambda g, i: F.least(*[g[i + j] for j in range(width)]))


def _from_each(values: Column, width: int, make) -> Column:
    """``make(values, i)`` for each i from which ``width`` values are left.

    The array is bound once, as the only element of another, so that it isn't computed again for each i.
    """
    return F.flatten(
        F.transform(
            F.array(values),
            lambda v: F.when(F.size(v) >= width, F.transform(F.sequence(F.lit(0), F.size(v) - width), lambda i: make(v, i))).otherwise(
                F.array().cast("array<bigint>")
            ),
        )
    )


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Different windows of all items: passage, size, items (their ids as text).

    An item of fewer words, but not none, is one window.  A null item_id counts as an empty one.
    """
    words = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), _words(F.col("text")).alias("words"))
    size = F.least(F.size("words"), F.lit(window))
    starts = words.where(F.size("words") > 0).withColumn("size", size)
    starts = starts.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
    return (
        starts.select("item", "size", _joined(F.slice("words", F.col("at"), F.col("size"))).alias("passage"))
        .groupBy("passage", "size")
        .agg(F.collect_set("item").alias("items"))
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """``docs`` with what they share with benchmark items.

    Needs doc_id and text, and item_id and text.  Adds, in place of columns of
    these names: ``n_words``, ``n_hit`` (words in any shared window), ``items``
    (ids of the items with shared windows, sorted as text) and
    ``contaminated``.  Null and empty texts have no words and share nothing.
    Repeated documents each get the same result, repeated items count once.
    """
    docs = docs.drop("n_words", "n_hit", "items", "contaminated")
    names = [f"c{i}" for i in range(len(docs.columns))]
    text = F.col(names[docs.columns.index("text")])
    plain = docs.select(*row_key(), *[F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, names)])
    # different texts of one id may share a checksum; hashed from another start, they don't share this as well
    plain = plain.withColumn("digest", F.xxhash64(F.lit("text"), text))
    row = ["id", "crc", "digest"]
    passages = benchmark_windows(benchmark, window)
    # shorter items need a look at windows of their own size; there are fewer such sizes than words in a window
    short = [r["size"] for r in passages.where(F.col("size") < window).select("size").distinct().collect()]
    found = None
    for size in [window, *sorted(short)]:
        width = min(gram, size) if size == window else size
        sought = passages.where(F.col("size") == size)
        marks = sought.select(_fingerprints(F.split("passage", " "), size, width)[0].alias("mark")).distinct()
        # Every window stands beside the words of its whole text until it is known to be sought, so rows mustn't
        # move before.  The broadcast holds a number for each window of the benchmark, however many documents there are.
        windows = plain.select(*row, _words(text).alias("words")).withColumn("marks", _fingerprints(F.col("words"), size, width))
        windows = windows.select(*row, "words", F.posexplode_outer("marks").alias("at", "mark")).join(F.broadcast(marks), "mark", "left_semi")
        # never null, which spares a test for null of every window's text before the first join
        passage = F.coalesce(_joined(F.slice("words", F.col("at") + 1, size)), F.lit(""))
        hits = windows.select(*row, "at", passage.alias("passage")).join(sought, "passage")
        hits = hits.select(*row, F.sequence("at", F.col("at") + (size - 1)).alias("covered"), "items")
        found = hits if found is None else found.unionByName(hits)
    found = found.groupBy(*row).agg(F.collect_set("covered").alias("covered"), F.collect_set("items").alias("found"))
    none = F.array().cast("array<string>")
    return (
        plain.withColumn("n_words", F.size(_words(text)).cast("long"))
        .join(found, row, "left")
        .select(
            *names,
            "n_words",
            F.coalesce(F.size(F.array_distinct(F.flatten("covered"))), F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(F.array_sort(F.array_distinct(F.flatten("found"))), none).alias("items"),
            F.col("found").isNotNull().alias("contaminated"),
        )
        .toDF(*docs.columns, "n_words", "n_hit", "items", "contaminated")
    )


def contamination_report(spark, tables: str) -> DataFrame:
    """Each document's words, those in passages of benchmark items, and a digest of the items' ids."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return find_contamination(docs, table(spark, tables, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
