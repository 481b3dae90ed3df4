"""A class-based bigram language model after Brown.

The probability of a word is that of its class after the class before, times
that of the word in its class.  Classes come from exchange clustering: each
unit moves to the class where the counts of neighbouring classes say most about
each other, until no move helps.

Units are the most frequent words, and the endings of all others.  Every other
word of the corpus then joins the class that explains its own neighbours best.
Endings decide the class of words that the corpus lacks.  The most frequent
words go to every task; the others, however many, stay distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.catalog import materialize, table
from eventloom.llm.labelled import fold_of
from eventloom.llm.substrings import row_key
from eventloom.llm.wordhash import chunks, mix, signed, words_of

#: Most frequent words, which the classes are made from, slots for the endings of others, and classes.
WORDS, ENDINGS, CLASSES = 500, 512, 48
#: At most so many words, the most frequent, go to every task; others are looked up by a join.
AT_HAND = 200_000
#: The end of a text, which counts as a word.
END = np.uint64(0x5851F42D4C957F2D)


@dataclass
class Model:
    total: int
    distinct: int
    frequent: np.ndarray  #: hashes of the words at hand, sorted
    times: np.ndarray  #: how often each occurs
    classes: np.ndarray  #: the class of each
    others: DataFrame  #: word, n and class of every other word of the corpus
    endings: np.ndarray  #: the class of words that the corpus lacks, by ending
    step: np.ndarray  #: log10 of a class after another
    mass: np.ndarray  #: log10 of the counts of all words in each class, with one more for each and for words it lacks


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and ending of each word, and of the end after each text."""
    words = words_of(batch.column("text"), fold=True)
    tail = np.zeros(len(words.hash), np.uint64)
    for i in (1, 2, 3):
        at = words.end - i
        byte = words.data[np.maximum(at, 0)].astype(np.uint64)
        byte = np.where((byte >= 65) & (byte <= 90), byte + np.uint64(32), byte)
        tail = tail * np.uint64(257) + np.where(at >= words.start, byte, 0)
    ending = (mix(tail) % np.uint64(ENDINGS)).astype(np.int64)
    after = words.first[1:]
    return np.insert(words.hash, after, END), np.insert(words.row, after, np.arange(batch.num_rows)), np.insert(ending, after, 0)


def _places(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The place of each word among the sorted ``frequent`` ones, or -1."""
    if not len(frequent):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
    return np.where(frequent[at] == hashes, at, -1)


def _kinds(at: np.ndarray, ending: np.ndarray, own: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """What each token counts as: what ``own`` says of words at hand unless negative, else its ending."""
    kind = endings[ending]
    if len(own):
        known = np.where(at >= 0, own[at], -1)
        kind = np.where(known >= 0, known, kind)
    return kind


def _before(kind: np.ndarray, row: np.ndarray, end) -> np.ndarray:
    """What precedes each token: the token before, or the end of a text at the beginning of one."""
    before = np.insert(kind[:-1], 0, 0)
    before[np.flatnonzero(np.diff(row, prepend=-1))] = end
    return before


def exchange(pairs: np.ndarray, classes: int, sweeps: int = 12) -> np.ndarray:
    """The class of each unit, from how often each unit follows each other one."""
    n = len(pairs)
    own = np.empty(n, int)
    own[np.argsort(-pairs.sum(0), kind="stable")] = np.arange(n) % classes
    member = np.eye(classes)[own]
    joint = member.T @ pairs @ member
    h = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(sweeps):
        moved = 0
        for u in np.argsort(-pairs.sum(0), kind="stable"):
            right, left, self_ = pairs[u] @ member, pairs[:, u] @ member, pairs[u, u]
            a = own[u]
            right[a] -= self_
            left[a] -= self_
            joint[a] -= right
            joint[:, a] -= left
            joint[a, a] -= self_
            rows, columns = joint.sum(1), joint.sum(0)
            one, two = h(joint + right) - h(joint), h(joint + left[:, None]) - h(joint)
            both = np.diag(joint)
            gain = one.sum(1) + two.sum(0) - np.diag(one) - np.diag(two) + h(both + right + left + self_) - h(both)
            gain -= h(rows + right.sum() + self_) - h(rows) + h(columns + left.sum() + self_) - h(columns)
            b = int(np.argmax(gain)) if gain.max() > gain[a] + 1e-6 else a
            joint[b] += right
            joint[:, b] += left
            joint[b, b] += self_
            if a != b:
                member[u], own[u], moved = np.eye(classes)[b], b, moved + 1
        if not moved:
            break
    return own


def _most_frequent(counts: DataFrame) -> DataFrame:
    """The end of texts, and the words that occur at least as often as leaves no more than ``AT_HAND``."""
    sizes = counts.groupBy(F.floor(16 * F.log2("n")).alias("size")).agg(F.count("*").alias("words"), F.min("n").alias("n"))
    least, found = None, 0
    for r in sizes.orderBy(F.desc("size")).collect():  # about a thousand sizes at most
        found += r.words
        if found > AT_HAND:
            break
        least = r.n
    end = F.col("word") == int(END)
    return counts.where(end if least is None else end | (F.col("n") >= least))


def _neighbours(pairs: DataFrame, joint: np.ndarray) -> DataFrame:
    """The class of each word that explains best which classes surround it.

    ``pairs`` has how often (n) a word follows class ``near``, or precedes
    class ``near - CLASSES``.  Columns: word, n, class and near, the counts.
    """
    smooth = joint + joint.sum(1, keepdims=True) * joint.sum(0) / max(joint.sum(), 1) + 1e-3
    size = np.log(smooth.sum(0))
    gain = np.concatenate([np.log(smooth) - size, np.log(smooth.T) - size])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column("near")
            each, row = near.flatten(), np.repeat(np.arange(len(near)), near.value_lengths().to_numpy(False))
            place = row * 2 * CLASSES + each.field("near").to_numpy(False)
            seen = np.bincount(place, each.field("n").to_numpy(False), len(near) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
            n, best = seen[:, :CLASSES].sum(1).astype(np.int64), (seen @ gain).argmax(1)
            yield pa.record_batch([batch.column("word"), pa.array(n), pa.array(best), near], names=["word", "n", "class", "near"])

    summed = pairs.groupBy("word", "near").agg(F.sum("n").alias("n"))
    lists = summed.groupBy("word").agg(F.collect_list(F.struct("near", "n")).alias("near"))  # at most two per class
    return lists.mapInArrow(choose, "word long, n long, class long, near array<struct<near:long,n:long>>")


def learn(docs: DataFrame) -> Model:
    """Counts the words of all texts and gives each of them a class."""
    texts = docs.select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            word, n = np.unique(_tokens(batch)[0], return_counts=True)
            yield pa.record_batch([signed(word), pa.array(n)], names=["word", "n"])

    counts = materialize(texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = _most_frequent(counts).toPandas().sort_values(["n", "word"], ascending=[False, True])
    hashes = top.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    unit = np.where(np.arange(len(top)) < WORDS, np.arange(len(top)), -1)[order]
    frequent, times = hashes[order], top.n.to_numpy(np.int64)[order]
    end = _places(np.array([END]), frequent)
    units, slots = WORDS + ENDINGS, WORDS + np.arange(ENDINGS)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(units * units, np.int64)
        first = _kinds(end, np.zeros(1, int), unit, slots)[0]
        for batch in chunks(batches):
            hashes, row, ending = _tokens(batch)
            own = _kinds(_places(hashes, frequent), ending, unit, slots)
            seen += np.bincount(_before(own, row, first) * units + own, minlength=len(seen))
        at = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(at), pa.array(seen[at])], names=["pair", "n"])

    pairs = np.zeros(units * units)
    found = texts.mapInArrow(follow, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs[found.pair.to_numpy(int)] = found.n
    pairs = pairs.reshape(units, units)
    made = exchange(pairs, CLASSES)
    member, endings = np.eye(CLASSES)[made], made[WORDS:]
    classes = np.where(unit >= 0, made[unit], -1)

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The classes around the words at hand that have none yet."""
        seen = np.zeros(len(frequent) * 2 * CLASSES, np.int32)
        first = _kinds(end, np.zeros(1, int), classes, endings)[0]
        for batch in chunks(batches):
            hashes, row, ending = _tokens(batch)
            at = _places(hashes, frequent)
            kind = _kinds(at, ending, classes, endings)
            new = np.flatnonzero((at >= 0) & (classes[at] < 0)) if len(classes) else at[:0]
            np.add.at(seen, at[new] * 2 * CLASSES + _before(kind, row, first)[new], 1)
            new = new[hashes[new] != END]
            np.add.at(seen, at[new] * 2 * CLASSES + CLASSES + kind[new + 1], 1)
        found = np.flatnonzero(seen)
        for i in range(0, len(found), 1 << 16):
            part = found[i : i + (1 << 16)]
            word, near = np.divmod(part, 2 * CLASSES)
            yield pa.record_batch([signed(frequent[word]), pa.array(near), pa.array(seen[part].astype(np.int64))], names=["word", "near", "n"])

    if (classes < 0).any():
        joined = _neighbours(texts.mapInArrow(surround, "word long, near long, n long"), member.T @ pairs @ member)
        joined = joined.select("word", "class").toPandas()
        classes[_places(joined.word.to_numpy(np.int64).view(np.uint64), frequent)] = joined["class"]

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often classes follow each other, without a word, and the classes around all words not at hand."""
        seen = np.zeros(CLASSES * CLASSES, np.int64)
        first = _kinds(end, np.zeros(1, int), classes, endings)[0]
        for batch in chunks(batches):
            hashes, row, ending = _tokens(batch)
            at = _places(hashes, frequent)
            kind = _kinds(at, ending, classes, endings)
            before = _before(kind, row, first)
            far = at < 0
            both = ~far & ~_before(far, row, False)
            seen += np.bincount(before[both] * CLASSES + kind[both], minlength=len(seen))
            far = np.flatnonzero(far)
            word, near = np.tile(hashes[far], 2), np.concatenate([before[far], CLASSES + kind[far + 1]])
            yield pa.record_batch([signed(word), pa.array(near), pa.array(np.ones(len(near), np.int64))], names=["word", "near", "n"])
        yield pa.record_batch([pa.nulls(len(seen), pa.int64()), pa.array(np.arange(len(seen))), pa.array(seen)], names=["word", "near", "n"])

    around = materialize(texts.mapInArrow(complete, "word long, near long, n long").groupBy("word", "near").agg(F.sum("n").alias("n")))
    joint = np.zeros(CLASSES * CLASSES)
    for r in around.where("word is null").collect():
        joint[r.near] = r.n
    joint = joint.reshape(CLASSES, CLASSES)
    others = materialize(_neighbours(around.where("word is not null"), joint))
    # a step between two words not at hand counts from both sides
    for r in others.select("class", F.explode("near").alias("near")).groupBy("class", "near.near").agg(F.sum("near.n").alias("n")).collect():
        joint[(r.near, r["class"]) if r.near < CLASSES else (r["class"], r.near - CLASSES)] += r.n
    mass = np.bincount(classes, times + 1, CLASSES) + 1
    for r in others.groupBy("class").agg(F.sum(F.col("n") + 1).alias("n")).collect():
        mass[r["class"]] += r.n
    share = (joint.sum(0) + 1) / (joint.sum() + CLASSES)
    step = np.log10((joint + 5 * share) / (joint.sum(1, keepdims=True) + 5))
    return Model(size[0], size[1], frequent, times, classes, others.drop("near"), endings, step, np.log10(mass))


def _lookup(values: np.ndarray, at: Column) -> Column:
    return F.get(F.lit(values.ravel().tolist()), at.cast("int"))


#: Rows of a text on their way to its sum: what is known in its task; a word to look up; two such words in a row.
_TEXT, _WORD, _FIRST, _SECOND = range(4)
_ROW = "word long, id long, crc long, part int, n long, kind int, before int, after int, link long, known long, base double, value double"


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The log10 probability of each text under the model, and under single words' frequencies.

    Columns: doc_id, n_tokens, n_known, base_score and score, a row per row of
    ``docs``.  Null texts count as empty and consist of their end alone.
    """
    frequent, times, classes, endings, step, mass = model.frequent, model.times, model.classes, model.endings, model.step, model.mass
    names = [column.split()[0] for column in _ROW.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = _kinds(_places(np.array([END]), frequent), np.zeros(1, int), classes, endings)[0]
        for batch in chunks(batches):
            hashes, row, ending = _tokens(batch)
            at = _places(hashes, frequent)
            kind = _kinds(at, ending, classes, endings)
            before, far = _before(kind, row, end), at < 0
            open_ = _before(far, row, False)  # whether the class before is yet to be looked up
            weight = np.where(far, 0.0, np.log10((times[at] if len(times) else 0) + 1.0))
            value = np.where(far, 0.0, weight - mass[kind] + np.where(open_, 0.0, step[before, kind]))
            total = lambda x: np.bincount(row, x, minlength=batch.num_rows)
            ids, crc = batch.column("id").to_numpy(False), batch.column("crc").to_numpy(False)

            def rows(part: int, word: np.ndarray, of: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
                columns = {"word": signed(word), "id": pa.array(ids[of]), "crc": pa.array(crc[of]), "part": pa.array(np.full(len(of), part, np.int32))}
                kinds = {"part": pa.int32(), "kind": pa.int32(), "before": pa.int32(), "after": pa.int32(), "base": pa.float64(), "value": pa.float64()}
                columns |= {k: pa.array(v).cast(kinds.get(k, pa.int64())) for k, v in more.items()}
                return pa.record_batch([columns.get(k, pa.nulls(len(of), kinds.get(k, pa.int64()))) for k in names], names=names)

            # one row for what is known here of each text, under a key that no word has
            key = mix(mix(ids.view(np.uint64) ^ np.uint64(0x5DEECE66D)) + crc.view(np.uint64))
            known = total(~far).astype(np.int64)
            yield rows(_TEXT, key, np.arange(batch.num_rows), n=total(None).astype(np.int64), known=known, base=total(weight), value=total(value))

            def once(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                """A place of each different combination of the keys, and how often it occurs."""
                order = np.lexsort(keys)
                new = np.zeros(len(order), bool)
                new[:1] = True
                for k in keys:
                    new[1:] |= k[order][1:] != k[order][:-1]
                first = np.flatnonzero(new)
                return order[first], np.diff(np.append(first, len(order)))

            rare = np.flatnonzero(far)
            last = hashes[rare] == END
            next_ = np.minimum(rare + 1, len(far) - 1)
            left = np.where(open_[rare], -1, before[rare])
            right = np.where(last | far[next_], -1, kind[next_])
            i, n = once(left * (CLASSES + 1) + right, hashes[rare], row[rare])
            yield rows(_WORD, hashes[rare][i], row[rare][i], n=n, kind=kind[rare][i], before=left[i], after=right[i])
            second = np.flatnonzero(far & open_)
            i, n = once(hashes[second - 1], hashes[second], row[second])
            second = second[i]
            link = mix(hashes[second - 1] * np.uint64(3) + hashes[second]).view(np.int64)
            yield rows(_FIRST, hashes[second - 1], row[second], n=n, kind=kind[second - 1], link=link)
            yield rows(_SECOND, hashes[second], row[second], n=n, kind=kind[second], link=link)

    found = docs.select(*row_key(), "text").mapInArrow(run, _ROW)
    found = found.join(model.others.select("word", F.col("n").alias("times"), "class"), "word", "left")
    is_word, own = F.col("part") == _WORD, F.coalesce("class", "kind")
    weight = F.log10(F.coalesce("times", F.lit(0)) + 1.0)
    near = lambda name, at: F.when(F.col(name) >= 0, _lookup(step, at)).otherwise(0.0)
    value = weight - _lookup(mass, own) + near("before", F.col("before") * CLASSES + own) + near("after", own * CLASSES + F.col("after"))
    links = found.groupBy("id", "crc", "link").agg(
        F.count(F.when(F.col("part") == _TEXT, 1)).alias("rows"),  # a repeated row has everything as often
        F.sum(F.when(F.col("part") == _TEXT, F.col("n"))).alias("n_tokens"),
        F.sum(F.coalesce("known", F.when(is_word & F.col("times").isNotNull(), F.col("n")))).alias("n_known"),
        F.sum(F.coalesce("base", F.when(is_word, F.col("n") * weight))).alias("base"),
        F.sum(F.coalesce("value", F.when(is_word, F.col("n") * value))).alias("value"),
        F.max(F.when(F.col("part") == _FIRST, own)).alias("first"),
        F.max(F.when(F.col("part") == _SECOND, own)).alias("second"),
        F.sum(F.when(F.col("part") == _FIRST, F.col("n"))).alias("links"),
    )
    between = F.col("links") * _lookup(step, F.col("first") * CLASSES + F.col("second"))
    summed = links.withColumn("value", F.coalesce("value", between)).groupBy("id", "crc").agg(
        *[F.sum(name).alias(name) for name in ("rows", "n_tokens", "n_known", "base", "value")]
    )
    each = lambda name: F.col(name) / F.col("rows")
    missing = float(np.log10(model.total + model.distinct + 1))
    return summed.select(
        F.when(F.col("id") != -(1 << 63), F.col("id")).alias("doc_id"),
        each("n_tokens").cast("long").alias("n_tokens"),
        each("n_known").cast("long").alias("n_known"),
        (each("base") - each("n_tokens") * missing).alias("base_score"),
        each("value").alias("score"),
        F.explode(F.sequence(F.lit(1), "rows")).alias("row"),
    ).drop("row")


def text_probabilities(spark, tables: str) -> DataFrame:
    """Scores all documents by a model that hasn't seen those of fold 2 of 7."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold_of(7) == 2, F.lit(False))
    model = learn(docs.where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score"
    )
