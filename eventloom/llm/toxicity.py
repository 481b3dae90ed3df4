"""Toxicity of texts by a grammar of clauses.

Small finite-state transducers read the words of a clause as symbols: insults,
verbs of harm, announcements, targets, negations and verbs of reporting.  Each
handles one construction and weighs what it passes on; composed, they score an
insult more if it is aimed at someone and less if it is denied or reported.

The word lists are a start.  Insults differ by language and community, so word
beginnings that mark toxic texts are learnt from labelled documents, and so is
how the clause scores of a text add up to a probability.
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
from eventloom.llm.wordhash import Words, chunks, signed, words_of

WORDS = {
    "insult": """idiot idiots moron morons loser losers scum trash clown clowns stupid pathetic worthless disgusting
        dumb jerk fool imbecile dummkopf trottel abschaum idioten crétin imbécile connard ordure estúpido idiota
        imbécil basura""",
    "harm": "kill hurt beat destroy murder stab shoot töten schlagen tuer frapper matar golpear",
    "intent": "will gonna shall i'll going werde vais voy",
    "target": "you your you're he she they du dich dein ihr tu vous toi ton votre tú usted eres",
    "negation": "not never isn't aren't wasn't hardly nicht kein keine jamais nunca",
    "report": "said says called wrote claimed quoted allegedly sagte schrieb dit écrit dijo escribió",
}
SYMBOLS = ["other", *WORDS]

#: Letters are those of ASCII, the apostrophe and every byte of a longer character.
_NO_LETTER = np.ones(256, bool)
_NO_LETTER[[*range(65, 91), *range(97, 123), 39, *range(128, 256)]] = False
_CLAUSE_END = np.zeros(256, bool)
_CLAUSE_END[[*b".,;:!?\n"]] = True
#: Lengths in bytes of the word beginnings that are learnt.
LENGTHS = range(3, 15)
#: Candidates for them at most, by the number of toxic texts that have them.
CANDIDATES = 50_000


@dataclass(frozen=True)
class Transducer:
    """Arcs from (state, symbol) to (state, symbol, factor), from state 0 on.

    A symbol without an arc passes unchanged and leads to ``rest`` of the
    state, or leaves the state as it is.
    """

    arcs: dict
    rest: dict

    def step(self, state, symbol: str) -> tuple:
        return self.arcs.get((state, symbol), (self.rest.get(state, state), symbol, 1.0))


def compose(first: Transducer, second: Transducer, start=0) -> Transducer:
    """The transducer that passes what ``first`` puts out to ``second``; states are numbered anew."""
    states, arcs, at = {(start, start): 0}, {}, 0
    while at < len(states):
        a, b = list(states)[at]
        for symbol in [*SYMBOLS, "threat"]:
            a2, passed, x = first.step(a, symbol)
            b2, out, y = second.step(b, passed)
            arcs[at, symbol] = (states.setdefault((a2, b2), len(states)), out, x * y)
        at += 1
    return Transducer(arcs, {})


#: An announcement and a verb of harm within three words make a threat.
THREAT = Transducer(
    {(s, "intent"): (3, "intent", 1.0) for s in range(4)} | {(s, "harm"): (0, "threat", 1.0) for s in (1, 2, 3)},
    {3: 2, 2: 1, 1: 0},
)
#: A negation takes most weight off what follows within two words.
NEGATION = Transducer(
    {(s, "negation"): (2, "negation", 1.0) for s in range(3)}
    | {(s, x): (0, x, 0.3) for s in (1, 2) for x in ("insult", "threat")},
    {2: 1, 1: 0},
)
#: After someone named or addressed, insults and threats weigh more.
TARGET = Transducer({(0, "target"): (1, "target", 1.0)} | {(1, x): (1, x, 1.5) for x in ("insult", "threat")}, {})
#: What a clause reports isn't said by the author.
REPORT = Transducer({(0, "report"): (1, "report", 1.0)} | {(1, x): (1, x, 0.4) for x in ("insult", "threat")}, {})
GRAMMAR = compose(compose(compose(THREAT, NEGATION), TARGET), REPORT)


@dataclass
class Model:
    """Learnt word beginnings with their weights, and how features make a probability."""

    stems: np.ndarray
    weights: np.ndarray
    #: the lengths they have
    lengths: list[int]
    #: of a constant, the log of the score, and the log of the score per hundred words
    coefficients: np.ndarray


def _letters(texts: pa.Array) -> Words:
    return words_of(texts, fold=True, separators=_NO_LETTER)


def _stems(words: Words, lengths=LENGTHS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: the words that are as long, and the hash of their beginnings, which tells the length."""
    for length in lengths:
        at = np.flatnonzero(words.end - words.start >= length)
        spans = words.data[words.start[at][:, None] + np.arange(length)]
        spans = np.where((spans >= 65) & (spans <= 90), spans + 32, spans).astype(np.uint64)
        value = np.full(len(at), length, np.uint64)
        for i in range(length):
            value = (value ^ spans[:, i]) * np.uint64(0x100000001B3) + (value >> np.uint64(29))
        yield at, value & ~np.uint64(15) | np.uint64(length)


def _symbols() -> tuple[np.ndarray, np.ndarray]:
    hashes, kinds = [], []
    for kind, listed in WORDS.items():
        found = _letters(pa.array([listed])).hash
        hashes.append(found)
        kinds.append(np.full(len(found), SYMBOLS.index(kind)))
    hashes, kinds = np.concatenate(hashes), np.concatenate(kinds)
    order = np.argsort(hashes)
    return hashes[order], kinds[order]


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are in the sorted table, and where there."""
    if not len(table):
        return np.zeros(0, int), np.zeros(0, int)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    hit = np.flatnonzero(table[at] == values)
    return hit, at[hit]


def _features(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """For each text the sum of its clause scores, and its number of words."""
    words = _letters(texts)
    listed, kinds = _symbols()
    symbol = np.zeros(len(words.hash), int)
    hit, at = _find(listed, words.hash)
    symbol[hit] = kinds[at]
    weight = np.where(symbol > 0, 1.0, 0.0)
    for index, value in _stems(words, model.lengths):
        hit, at = _find(model.stems, value)
        symbol[index[hit]] = SYMBOLS.index("insult")
        weight[index[hit]] = np.maximum(weight[index[hit]], model.weights[at])
    ends = np.concatenate([[0], np.cumsum(_CLAUSE_END[words.data])])
    clause = np.stack([words.row, ends[words.start]]) if len(words.start) else np.zeros((2, 0), int)
    clause = np.cumsum(np.any(np.diff(clause, axis=1, prepend=-1), axis=0))
    heavy = np.unique(clause[(symbol == SYMBOLS.index("insult")) | (symbol == SYMBOLS.index("harm"))])
    score = np.zeros(len(texts))
    state, last = 0, -1
    for i in np.flatnonzero(np.isin(clause, heavy)):
        if clause[i] != last:
            state, last = 0, clause[i]
        state, out, factor = GRAMMAR.arcs[state, SYMBOLS[symbol[i]]]
        if out in ("insult", "threat"):
            score[words.row[i]] += weight[i] * factor
    return score, np.diff(words.first)


def _inputs(score: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(score)), np.log1p(score), np.log1p(100 * score / np.maximum(words, 1))], axis=1)


def _counts(texts: DataFrame, wanted: np.ndarray | None) -> DataFrame:
    """Number of texts by word beginning and label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words, label = _letters(batch.column("text")), batch.column("label").to_numpy(False)
            for index, value in _stems(words):
                if wanted is not None:
                    hit, _ = _find(wanted, value)
                    index, value = index[hit], value[hit]
                pairs = np.unique(np.stack([value, words.row[index].astype(np.uint64)]), axis=1)
                for kind in (0, 1):
                    stem, n = np.unique(pairs[0][label[pairs[1].astype(int)] == kind], return_counts=True)
                    yield pa.record_batch([signed(stem), pa.array(np.full(len(stem), kind)), pa.array(n)], names=["stem", "label", "n"])

    return texts.mapInArrow(run, "stem long, label long, n long").groupBy("stem", "label").agg(F.sum("n").alias("n"))


def _present(texts: DataFrame, wanted: np.ndarray) -> list[np.ndarray]:
    """For each text the places in ``wanted`` of its word beginnings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words, found = _letters(batch.column("text")), [set() for _ in range(batch.num_rows)]
            for index, value in _stems(words):
                for i, at in zip(*_find(wanted, value)):
                    found[words.row[index[i]]].add(int(at))
            yield pa.record_batch([pa.array([sorted(x) for x in found], pa.list_(pa.int32()))], names=["found"])

    return [np.array(r.found, int) for r in texts.mapInArrow(run, "found array<int>").collect()]


def learn(texts: DataFrame) -> Model:
    """Fits the model to labelled texts (text, label), a bounded number of them.

    Word beginnings are chosen one after the other: each time the one that most
    clearly marks toxic texts that no earlier one explains, until none is found
    in three more of them and eight times as often as in the others.
    """
    sizes = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    model = Model(np.zeros(0, np.uint64), np.zeros(0), [], np.array([-2.0, 2.0, 1.0]))
    if toxic:
        often = _counts(texts.where("label = 1"), None).where("n >= 3").orderBy(F.desc("n"), "stem").limit(CANDIDATES)
        often = np.sort(np.array([r.stem for r in often.collect()], np.int64).view(np.uint64))
        n = np.zeros((2, len(often)))
        for r in _counts(texts, often).collect():
            n[r.label, np.searchsorted(often, np.array([r.stem], np.int64).view(np.uint64)[0])] = r.n
        clear = np.flatnonzero((n[1] + 0.5) / (toxic + 1) > 8 * (n[0] + 0.5) / (clean + 1))
        stems, n = often[clear], n[:, clear]
        open_ = [x for x in _present(texts.where("label = 1"), stems) if len(x)]
        taken: list[int] = []
        while open_ and len(stems):
            gain = np.bincount(np.concatenate(open_), minlength=len(stems))
            value = gain * np.log((gain + 0.5) / (toxic + 1) * (clean + 1) / (n[0] + 0.5)) * (gain >= 3)
            best = int(np.argmax(value))
            if value[best] <= 0 or gain[best] < 8 * n[0][best] * toxic / max(clean, 1):
                break
            taken.append(best)
            open_ = [x for x in open_ if best not in x]
        taken = sorted(taken)
        model.stems, model.weights = stems[taken], np.ones(len(taken))
        model.lengths = sorted({int(x) & 15 for x in model.stems})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            score, words = _features(batch.column("text"), model)
            yield pa.record_batch([pa.array(score), pa.array(words), batch.column("label")], names=["score", "words", "label"])

    seen = texts.mapInArrow(run, "score double, words long, label int").toPandas()
    model.coefficients = _fit(_inputs(seen.score.to_numpy(), seen.words.to_numpy()), seen.label.to_numpy(), model.coefficients)
    return model


def _fit(x: np.ndarray, y: np.ndarray, start: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method, drawn towards ``start``."""
    b = start.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        slope = x.T @ (p - y) + ridge * (b - start)
        b = b - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(b)), slope)
    return b


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1, which replaces one of that name.

    Needs a column ``text``.  Null and empty texts match nothing and get the
    score of a text without matches.
    """
    docs = docs.drop("toxicity")
    names = [f"c{i}" for i in range(len(docs.columns))]
    names[docs.columns.index("text")] = "text"
    plain = docs.toDF(*names)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in plain.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            score, words = _features(batch.column("text"), model)
            value = 1 / (1 + np.exp(-np.clip(_inputs(score, words) @ model.coefficients, -30, 30)))
            yield pa.record_batch([*batch.columns, pa.array(value)], names=[*batch.schema.names, "toxicity"])

    return plain.mapInArrow(run, f"{schema}, toxicity double").toDF(*docs.columns, "toxicity")


def fitted(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> Model:
    """The model learnt from at most ``rows`` labelled documents outside the held-out fold, 1 of 3."""
    return learn(labelled_texts(docs, labels.where(fold_of(3) != 1), "toxic", rows))


def toxicity_scores(spark, tables: str) -> DataFrame:
    """Each document's probability of being toxic, with the fold that no label was learnt from marked."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fitted(docs, table(spark, tables, "labels")))
    return scored.select(
        "doc_id",
        F.coalesce(fold_of(3) == 1, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
    )
