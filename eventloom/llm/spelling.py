"""Groups the words of a corpus with the more frequent spellings that they vary.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Such words share their first or their last half, so only words that
share a half are compared.  For each group of them an index holds, for every
position and letter, the set of words with that letter there, as bits.  All
words of the group are then tested against one word at once, 64 in a machine
word: reading it letter by letter, one set keeps those without an error so far,
and three more, which look at the same, the next or the previous position, those
with one error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.catalog import materialize

#: Letters of a word: those of ASCII and everything from U+00C0 to U+00FF.
LETTERS = r"[A-Za-zÀ-ÿ]"
_CODE = np.zeros(256, np.int64)
_CODE[[*range(97, 123), *range(0xC0, 0x100)]] = np.arange(1, 91)
_CODES = 91

#: A group of more words is split by more of their letters.
_GROUP = 16384
#: Machine words that are worked on at once.
_STEP = 1 << 19
_NONE, _ALL = np.uint64(0), np.uint64(0xFFFFFFFFFFFFFFFF)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(texts: DataFrame, length: int = 6, occurrences: int = 5) -> DataFrame:
    """(word, n) of all words in the column ``text`` with that many letters and occurrences at least.

    Only A to Z are lower-cased.  Null has no words.
    """
    found = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{length},}}"), F.lit(0))
    word = F.col("word")
    return (
        texts.select(F.explode(found).alias("word"))
        .select(F.when(word.rlike("[A-Z]"), F.translate(word, _UPPER, _LOWER)).otherwise(word).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= occurrences)
    )


def spelling_variants(texts: DataFrame, length: int = 6, occurrences: int = 5, ratio: int = 5) -> DataFrame:
    """Each word (see ``word_counts``) with the spelling that it varies.

    ``form`` is the most frequent near word (of equals the first by code
    points) if it occurs at least ``ratio`` times as often, else null, and
    ``form_n`` its count; ``root`` follows forms to the last one and is the
    word itself if it has none.  ``n_near`` counts near words.  A corpus
    without words gives no rows.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could go round in circles")
    words = materialize(word_counts(texts, length, occurrences))
    near = near_words(words)
    usual = F.col("form_n") >= ratio * F.col("n")
    judged = materialize(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(usual, F.col("form")).alias("form"),
            F.when(usual, F.col("form_n")).alias("form_n"),
        )
    )
    roots = _roots(judged.where("form is not null").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(links: DataFrame) -> DataFrame:
    """(word, root): where the links from word to word end.  Each round doubles the steps taken."""
    while True:
        links = materialize(links)
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = links.join(onward, "root", "left")
        if joined.where("next is not null").isEmpty():
            return links
        links = joined.select("word", F.coalesce("next", "root").alias("root"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) of each of ``words`` (word, n) with near words; ``form`` is the most frequent."""
    groups = _groups(words).groupBy("size", "begin", "end", "head", "tail")
    groups = groups.agg(F.collect_list(F.struct("word", "n")).alias("members")).where(F.size("members") > 1)
    found = groups.select("size", "begin", "end", "members").mapInArrow(_compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")
    )


def _groups(words: DataFrame) -> DataFrame:
    """Each word once for every group that may hold near ones.

    A group compares words of ``size`` letters with each other and with those
    of one more.  They agree on all letters outside of ``begin`` to ``end``.
    """
    word, size = F.col("word"), F.col("size")
    half = F.floor(size / 2).cast("int")

    def keyed(rows: DataFrame) -> DataFrame:
        head, tail = F.substring(word, F.lit(1), F.col("begin")), F.right(word, size - F.col("end"))
        return rows.select("word", "n", "size", "begin", "end", head.alias("head"), tail.alias("tail"))

    def between(*parts) -> F.Column:
        pairs = [F.struct(a.cast("int").alias("begin"), b.cast("int").alias("end")) for a, b in parts]
        return F.inline(F.filter(F.array(*pairs), lambda p: p["begin"] < p["end"]))

    sized = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size"))
    rows = keyed(sized.select("*", between((F.lit(0), half), (half, size))))
    done = None
    while True:
        key = ["size", "begin", "end", "head", "tail"]
        large = materialize(rows.groupBy(*key).count().where((F.col("count") > _GROUP) & (F.col("end") - F.col("begin") > 1)))
        if large.isEmpty():
            return rows if done is None else done.unionByName(rows)
        small = rows.join(large, key, "left_anti")
        done = small if done is None else done.unionByName(small)
        split = rows.join(large, key, "left_semi").withColumns({"a": F.col("begin"), "b": F.col("end")}).drop("begin", "end")
        middle = F.floor((F.col("a") + F.col("b")) / 2)
        rows = keyed(split.select("word", "n", "size", between((F.col("a"), middle), (middle, F.col("b")))))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch.column("members")
        flat = members.flatten()
        words, n = flat.field("word"), flat.field("n").to_numpy()
        count = np.diff(members.offsets.to_numpy())
        begin, end, size = (batch.column(c).to_numpy().astype(np.int64) for c in ("begin", "end", "size"))
        group = np.repeat(np.arange(len(count)), count)
        pairs = [_near_pairs(words, count, group, begin, end, size, width) for width in np.unique(end - begin)]
        one, other = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
        place = pc.rank(words, tiebreaker="dense").to_numpy().astype(np.int64)
        order = np.lexsort((place[other], -n[other], one))
        one, other = one[order], other[order]
        first = np.flatnonzero(np.diff(one, prepend=-1))
        near = np.diff(np.append(first, len(one)))
        best = other[first]
        yield pa.record_batch(
            [words.take(pa.array(one[first])), pa.array(near), words.take(pa.array(best)), pa.array(n[best])],
            names=["word", "n_near", "form", "form_n"],
        )


def _near_pairs(words, count, group, begin, end, size, width) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (one, other) of near words in the groups that are open on ``width`` letters, each pair both ways."""
    chosen = end - begin == width
    member = np.flatnonzero(chosen[group])
    of = group[member]
    texts = words.take(pa.array(member)).to_pylist()
    open_ = [w[a : len(w) - c] for w, a, c in zip(texts, begin[of].tolist(), (size - end)[of].tolist())]
    longer = np.fromiter(map(len, open_), np.int64, len(open_)) > width
    letters = np.frombuffer("".join(w.ljust(width + 1, "\0") for w in open_).encode("latin-1"), np.uint8)
    letters = _CODE[letters].reshape(-1, width + 1)

    # Where each group's words begin, in members and in machine words of 64 members.
    start = np.concatenate([[0], np.cumsum(count)])[:-1]
    blocks = np.where(chosen, -(-count // 64), 0)
    block = np.cumsum(blocks) - blocks
    at = member - start[of]
    home, bit = block[of] + at // 64, np.uint64(1) << (at % 64).astype(np.uint64)
    total = int(blocks.sum())

    def as_sets(places, bits):
        out = np.zeros(total, np.uint64)
        np.add.at(out, places, bits)
        return out

    short_words, long_words = as_sets(home[~longer], bit[~longer]), as_sets(home[longer], bit[longer])
    last = np.where(np.repeat((end == size)[chosen], blocks[chosen]), _ALL, _NONE)
    index = np.zeros((width + 1, total * _CODES), np.uint64)
    for i in range(width + 1):
        np.add.at(index[i], home * _CODES + letters[:, i], bit)
    index.reshape(width + 1, total, _CODES)[:, :, 0] = 0

    ones, others = [], []
    for is_long in (False, True):
        read = np.flatnonzero(longer == is_long)
        ends = np.cumsum(blocks[of[read]])
        i = 0
        while i < len(read):
            j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + _STEP, "right")))
            part = read[i:j]
            i = j
            n = blocks[of[part]]
            row = np.repeat(part, n)
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + block[of[row]]
            near = _one_error(index, letters[row], place, width, is_long, short_words[place], long_words[place], last[place])
            hit = np.flatnonzero(near)
            which, offset = np.nonzero(np.unpackbits(near[hit].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            hit = hit[which]
            ones.append(member[row[hit]])
            others.append(start[of[row[hit]]] + (place[hit] - block[of[row[hit]]]) * 64 + offset)
    return np.concatenate(ones), np.concatenate(others)


def _one_error(index, letters, place, width, is_long, short_words, long_words, last) -> np.ndarray:
    """The set of words at ``place`` that differ from the word beside them by one letter.

    An error counts at the first letter that doesn't fit.  At the very end of
    the open letters it belongs to the next group, unless there is none.
    """
    right = short_words | long_words
    replaced = inserted = deleted = np.zeros(len(place), np.uint64)
    for i in range(width + is_long):
        spot = place * _CODES + letters[:, i]
        here = index[i][spot]
        wrong = right & ~here
        replaced = (replaced & here) | wrong
        if i < width:
            inserted = (inserted | wrong) & index[i + 1][spot]
        deleted = (deleted & index[i - 1][spot] if i else deleted) | (wrong if i < width else wrong & last)
        right = right & here
    if is_long:
        return deleted & short_words
    return (replaced & short_words) | (inserted & long_words) | (right & long_words & last)
