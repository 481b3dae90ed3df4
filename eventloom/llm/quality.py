"""Text quality by the votes of similar labelled texts.

A text is described by its words and pairs of words, by how many of them no
other labelled text has, and by their forms: which kinds of characters follow
each other, and whether a word only repeats the one before.  These terms are
weighted by rarity and reduced to the main directions in which labelled texts
differ (latent semantic analysis).  Every text is compared with all labelled
ones, and the most similar vote with their labels; texts as similar as the last
of them vote, too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.catalog import table
from eventloom.llm.labelled import fold_of, labelled_texts
from eventloom.llm.wordhash import chunks, mix, signed, text_bytes, words_of

#: Slots that forms are hashed to, words and pairs of words known by name, directions kept,
#: and labelled texts that vote on each text.
FORMS, WORDS, DIRECTIONS, VOTES = 2048, 2048, 64, 25
#: Texts described at once, each by ``FORMS + WORDS + 1`` numbers.
ROWS = 256

_KIND = np.arange(256, dtype=np.uint8)
_KIND[97:123] = _KIND[128:] = ord("a")
_KIND[65:91] = ord("A")
_KIND[48:58] = ord("0")

_NO_LETTER = np.ones(256, bool)
_NO_LETTER[65:91] = _NO_LETTER[97:123] = _NO_LETTER[128:] = False


@dataclass
class Voters:
    """Labelled texts as unit vectors, and how terms become such vectors."""

    words: np.ndarray
    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _named(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes of the words of letters, then of pairs of neighbours, the text of each, and how many are words."""
    words = words_of(texts, fold=True, separators=_NO_LETTER)
    pairs = np.flatnonzero(words.whole(2))
    both = mix(words.hash[pairs] * np.uint64(3) + words.hash[pairs + 1]) if len(pairs) else words.hash[:0]
    return np.concatenate([words.hash, both]), np.concatenate([words.row, words.row[pairs]]), len(words.hash)


def _logs(slot: np.ndarray, rows: int, slots: int) -> np.ndarray:
    return np.log1p(np.bincount(slot, minlength=rows * slots).reshape(rows, slots)).astype(np.float32)


def _forms(texts: pa.Array) -> np.ndarray:
    """For each text the weight of each form, from the log of its count."""
    words = words_of(texts, fold=True)
    data, offsets = text_bytes(texts)
    kinds = _KIND[data]
    keep = np.ones(len(kinds), bool)
    keep[1:] = kinds[1:] != kinds[:-1]
    keep[offsets[:-1][offsets[:-1] < len(kinds)]] = True
    ends = np.concatenate([[0], np.cumsum(keep)])[offsets]
    forms = words_of(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(kinds[keep].tobytes())))
    form = forms.hash.copy()
    if len(form):
        again = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])) + 1
        form[again] = 1
    pairs = np.flatnonzero(forms.whole(2))
    found = np.concatenate([form, mix(form[pairs] * np.uint64(3) + form[pairs + 1]) if len(pairs) else form[:0]])
    row = np.concatenate([forms.row, forms.row[pairs]])
    return _logs(row * FORMS + (mix(found) % np.uint64(FORMS)).astype(np.int64), len(texts), FORMS)


def _terms(texts: pa.Array, known: np.ndarray) -> np.ndarray:
    """For each text the weights of its forms and of the ``known`` words and pairs, then the share of unknown words."""
    found, row, words = _named(texts)
    place = np.searchsorted(known, found)
    new = np.append(known, np.uint64(0))[place] != found
    new[place == len(known)] = True
    named = _logs(row[~new] * WORDS + place[~new], len(texts), WORDS)
    count = lambda rows: np.bincount(rows, minlength=len(texts))
    share = count(row[:words][new[:words]]) / np.maximum(count(row[:words]), 1)
    return np.concatenate([_forms(texts), named, share[:, None].astype(np.float32)], axis=1)


def _unit(m: np.ndarray) -> np.ndarray:
    return m / np.maximum(np.linalg.norm(m, axis=1, keepdims=True), 1e-9)


def _weighted(terms: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Forms and words count alike, and among words the unknown by their share."""
    new = terms[:, -1:]
    return _unit(np.concatenate([_unit(terms[:, :FORMS] * rarity[:FORMS]), _unit(terms[:, FORMS:-1] * rarity[FORMS:]) * np.sqrt(1 - new), np.sqrt(new)], axis=1))


def _main_directions(m: np.ndarray) -> np.ndarray:
    """The first right singular vectors, by repeated multiplication of a random start."""
    start = np.random.default_rng(0).normal(size=(m.shape[1], DIRECTIONS)).astype(np.float32)
    for _ in range(12):
        start, _ = np.linalg.qr(m.T @ (m @ start))
    return np.ascontiguousarray(start)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        for i in range(0, batch.num_rows, ROWS):
            yield batch.slice(i, ROWS)


def learn(texts: DataFrame) -> Voters:
    """Fits the directions to labelled texts (text, label), a bounded number of them, and keeps all as voters."""

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            found, row, _ = _named(batch.column("text"))
            order = np.lexsort((row, found))
            found, row = found[order], row[order]
            once = np.ones(len(found), bool)
            once[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
            word, n = np.unique(found[once], return_counts=True)
            yield pa.record_batch([signed(word), pa.array(n)], names=["word", "n"])

    shared = texts.mapInArrow(names, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    known = np.sort(np.array([r.word for r in shared.orderBy(F.desc("n"), "word").limit(WORDS).collect()], np.int64).view(np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            terms = _terms(batch.column("text"), known).astype(np.float16)
            yield pa.record_batch([pa.array([x.tobytes() for x in terms], pa.binary()), batch.column("label")], names=["terms", "label"])

    rows = texts.mapInArrow(run, "terms binary, label int").collect()
    terms = np.array([np.frombuffer(r.terms, np.float16) for r in rows], np.float32).reshape(-1, FORMS + WORDS + 1)
    rarity = np.log((1 + len(rows)) / (1 + (terms[:, :-1] > 0).sum(0))).astype(np.float32) + 0.1
    weighted = _weighted(terms, rarity)
    directions = _main_directions(weighted)
    return Voters(known, rarity, directions, _unit(weighted @ directions), np.array([r.label for r in rows], np.float32))


def _votes(texts: pa.Array, voters: Voters) -> np.ndarray:
    """The share of votes for label 1; texts without words are like no other and get the labels' mean."""
    if not len(voters.labels):
        return np.full(len(texts), 0.5)
    terms = _terms(texts, voters.words)
    near = _unit(_weighted(terms, voters.rarity) @ voters.directions) @ voters.vectors.T
    last = max(0, near.shape[1] - VOTES)
    least = np.partition(near, last, axis=1)[:, last : last + 1]
    weight = np.where(near >= least - 1e-6, np.maximum(near, 0) ** 8 + 1e-9, 0)
    votes = weight @ voters.labels / weight.sum(1)
    return np.clip(np.where(terms.any(axis=1), votes, voters.labels.mean()), 0, 1).astype(float)


def score_quality(docs: DataFrame, voters: Voters) -> DataFrame:
    """``docs`` (with a column text) and a column ``quality`` from 0 to 1, which replaces one of that name."""
    docs = docs.drop("quality")
    names = [f"c{i}" for i in range(len(docs.columns))]
    names[docs.columns.index("text")] = "text"
    plain = docs.toDF(*names)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in plain.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            yield pa.record_batch([*batch.columns, pa.array(_votes(batch.column("text"), voters))], names=[*batch.schema.names, "quality"])

    return plain.mapInArrow(run, f"{schema}, quality double").toDF(*docs.columns, "quality")


def quality_scores(spark, tables: str, rows: int = 4000) -> DataFrame:
    """Each document's quality, by at most ``rows`` labelled documents outside the held-out fold, 0 of 5."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    labels = table(spark, tables, "labels").where(fold_of(5) != 0)
    scored = score_quality(docs, learn(labelled_texts(docs, labels, "quality", rows)))
    return scored.select(
        "doc_id",
        F.coalesce(fold_of(5) == 0, F.lit(False)).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"),
    )
