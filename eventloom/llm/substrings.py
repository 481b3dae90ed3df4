"""Removal of passages that repeat anywhere in a corpus.

A window is a number of consecutive words of one document.  Every word that a
window covers is removed if the same words also start earlier in the corpus:
in a document with a smaller ``doc_id``, or further up in the same one.

Repeated windows are found by doubling.  Each level looks at shorter passages
inside the windows that are still candidates: a window stays one only if its
chosen passage (the one with the smallest hash among those it holds) occurs
elsewhere, too.  Neighbouring windows mostly choose the same passage, so the
early levels exchange few rows, and only what they leave is compared at full
length, where the first occurrence of each window is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.wordhash import Words, chunks, mix, signed, words_of

#: Rows that levels exchange.  ``span`` holds 24 bits that tell rows of one id apart, 28 for the first
#: window's place, 10 for the number of windows and one for whether they are known to repeat.
#: What differs between neighbouring rows stands side by side, which compresses best.
_SPANS = "key long, span long, id long"
_CRC, _LO, _N = 39, 11, 1
_ALL = -1
#: Rows without a ``doc_id`` have ids up to this one, which hold further bits of their text's hash.  In the
#: order of documents they are equal.
_NO_ID = -(1 << 63) + (1 << 39) - 1


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each ``width`` neighbouring hashes is, by their upper half; the first of equals."""
    low = np.uint64((1 << 32) - 1)
    values = values & ~low | np.arange(len(values), dtype=np.uint64)
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return (values & low).astype(np.int64)


def _ranges(words: Words, spans: pa.ListArray, window: int) -> np.ndarray:
    """Marks the words at which a window of each text's spans begins; ``_ALL`` stands for all its windows."""
    rows = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy(False))
    span = spans.flatten().to_numpy(False)
    every = np.zeros(len(spans), bool)
    every[rows[span == _ALL]] = True
    rows, span = rows[span != _ALL], span[span != _ALL]
    lo = words.first[rows] + (span >> _LO & (1 << 28) - 1)
    edge = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(edge, lo, 1)
    np.add.at(edge, lo + (span >> _N & (1 << 10) - 1), -1)
    marked = np.cumsum(edge)[:-1] > 0
    whole = words.whole(window)
    marked[: len(whole)] |= whole & every[words.row[: len(whole)]]
    return marked


def _spans(batch: pa.RecordBatch, length: int, window: int) -> pa.RecordBatch | None:
    """The candidate windows of a batch, in runs that share one chosen passage.

    A passage that occurs more than once in the batch is known to repeat.  Only
    its first run goes out under the passage's key; the others get a key of
    their document, so that no passage sends more than one row per batch to a task.
    """
    words = words_of(batch.column("text"))
    if len(words.hash) < window:
        return None
    wanted = words.whole(window)
    if "spans" in batch.schema.names:
        wanted &= _ranges(words, batch.column("spans"), window)[: len(wanted)]
    at = np.flatnonzero(wanted)
    if not len(at):
        return None
    hashes = words.windows(length)
    chosen = _smallest(hashes, window - length + 1)[at]
    first = np.flatnonzero(np.diff(chosen, prepend=-1) | (np.diff(at, prepend=-1) != 1))
    n = np.diff(np.append(first, len(at)))
    key, row = hashes[chosen[first]], words.row[at[first]]
    lo = at[first] - words.first[row]
    ids = batch.column("id").to_numpy(False)[row]
    rank = np.maximum(ids, _NO_ID)
    order = np.lexsort((lo, rank, key))
    k, i, p = key[order], rank[order], lo[order]
    same = np.zeros(len(k), bool)
    same[1:] = k[1:] == k[:-1]
    begins = np.maximum.accumulate(np.where(same, 0, np.arange(len(k))))
    later = same & ((i != i[begins]) | (p != p[begins]) if length == window else True)
    known = later.copy()
    if length < window:
        known[:-1] |= same[1:]
    crc = batch.column("crc").to_numpy(False)[row][order]
    span = crc << _CRC | p << _LO | n[order] << _N | known
    back = np.argsort(order)  # rows in the order of the texts take half the space when exchanged
    key = np.where(later, mix(ids[order].view(np.uint64)), k)[back]
    return pa.record_batch([signed(key), pa.array(span[back]), pa.array(ids)], names=["key", "span", "id"])


def _repeated(docs: DataFrame, length: int, window: int) -> DataFrame:
    """Per document, the candidate windows that this level leaves."""

    def level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            if (out := _spans(batch, length, window)) is not None:
                yield out

    found = docs.mapInArrow(level, _SPANS)
    group, known = Window.partitionBy("key"), F.col("span").bitwiseAND(1) == 1
    if length < window:
        found = found.withColumn("again", known | (F.count("*").over(group) > 1))
    else:
        place = F.struct(F.greatest("id", F.lit(_NO_ID)).alias("id"), F.shiftright("span", _LO).bitwiseAND((1 << 28) - 1).alias("lo"))
        found = found.withColumn("again", known | (place > F.min(place).over(group)))
    return (
        found.where("again")
        .groupBy("id", F.shiftright("span", _CRC).alias("crc"))
        .agg(F.collect_list("span").alias("spans"))
    )


def _cut(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Takes the words that repeated windows cover out of the texts."""
    texts, kept, removed = batch.column("text"), [], []
    words = words_of(texts)
    starts = _ranges(words, batch.column("spans"), window).astype(np.int64)
    covered = np.cumsum(starts)
    covered[window:] -= np.cumsum(starts)[:-window]
    gone = covered > 0
    counts = np.diff(words.first)
    total = np.concatenate([[0], np.cumsum(gone)])
    removed = total[words.first[1:]] - total[words.first[:-1]]
    for r in np.flatnonzero(removed):
        a, b = words.first[r], words.first[r + 1]
        out, end = [], words.offsets[r + 1]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], gone[a:b], [True]])))
        for x, y in zip(edges[::2], edges[1::2]):  # runs of words that stay
            out.append(words.data[words.start[a + x] : words.start[a + y] if a + y < b else end].tobytes())
        kept.append((r, b"".join(out).decode().rstrip(" \t\n\r\v\f")))
    if kept:
        new = texts.to_pylist()
        for r, text in kept:
            new[r] = text
        texts = pa.array(new, pa.string())
    columns = [texts if name == "text" else batch.column(name) for name in batch.schema.names[:-1]]
    return pa.record_batch(
        [*columns, pa.array(counts), pa.array(removed)],
        names=[*batch.schema.names[:-1], "n_words", "n_removed"],
    )


def row_key() -> list[Column]:
    """What names a row of documents: its ``doc_id``, null as the smallest, and its text's checksum.

    Rows without a ``doc_id`` have only their text to tell them apart, so theirs is twice as wide.
    """
    text = F.coalesce("text", F.lit(""))
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"),
        F.when(F.col("doc_id").isNull(), F.xxhash64(text)).otherwise(F.crc32(text)).alias("crc"),
    ]


def remove_repeats(docs: DataFrame, window: int = 20, shortest: int = 5) -> DataFrame:
    """``docs`` without words of repeated windows; adds ``n_words`` and ``n_removed`` (long).

    ``docs`` needs ``doc_id`` and ``text``; other columns pass unchanged, but
    any named ``n_words`` or ``n_removed`` are replaced.  Words are runs of
    anything but ASCII white space.  A text from which nothing is removed stays
    as it is, white space included.  A null text has no words and stays null;
    texts shorter than a window are never touched.  Rows that share a
    ``doc_id`` don't precede one another at the same place, so exact repeats of
    a row get the same result; a null ``doc_id`` precedes all others.

    Windows have at most 1000 words and are compared by 64-bit hashes.
    """
    if window > 1000:
        raise ValueError("a window has at most 1000 words")
    lengths = [window]
    while lengths[0] >= 2 * shortest:
        lengths.insert(0, lengths[0] // 2)
    docs = docs.drop("n_words", "n_removed")
    names = [f"c{i}" for i in range(len(docs.columns))]  # other columns may have any name
    place = docs.columns.index("text")
    plain = docs.select(*row_key(), *[F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, names)])
    further = F.lit(-(1 << 63)) + F.shiftrightunsigned("crc", 25)
    plain = plain.withColumn("id", F.when(F.col("id") == -(1 << 63), further).otherwise(F.col("id")))
    plain = plain.withColumn("crc", F.col("crc").bitwiseAND((1 << 24) - 1)).withColumnRenamed(names[place], "text")
    names[place] = "text"
    # all windows of a copy start earlier, in the first document with its text
    same = plain.where(F.col("text").isNotNull()).select(F.xxhash64("text").alias("same"), "id", "crc")
    rank = F.greatest("id", F.lit(_NO_ID))
    first = same.groupBy("same").agg(F.min(rank).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = same.join(first, "same").where(rank > F.col("first")).select("id", "crc").distinct()
    left = None
    for length in lengths:  # all columns go along, so that every level reads the same exchange of the texts
        left = _repeated(plain if left is None else plain.join(left, ["id", "crc"]), length, window)
        left = left.join(copies, ["id", "crc"], "left_anti")
    left = left.unionByName(copies.withColumn("spans", F.array(F.lit(_ALL).cast("long"))))
    joined = plain.join(left, ["id", "crc"], "left").select(*names, "spans")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in joined.schema[:-1])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield _cut(batch, window)

    out = joined.mapInArrow(cut, f"{schema}, n_words long, n_removed long")
    return out.toDF(*docs.columns, "n_words", "n_removed")


def repeated_span_report(docs: DataFrame) -> DataFrame:
    """Per document: words, words removed, and a digest of those that stay, joined by one space."""
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return remove_repeats(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )
