"""Groups of documents whose word shingles overlap, by a chosen-path similarity join.

Each text becomes a set of shingles and, from that, a fixed number of tokens:
the smallest hash of the set under one hash function each.  Two texts share a
token with a probability equal to their Jaccard similarity.  A run follows one
random path of tokens: texts that share the first are put in one bucket, and a
bucket that is still large is split by the next token, and so on.  Texts in a
small bucket are compared directly.  A pair at a threshold of 0.8 meets in one run
with a probability of 0.8 in a bucket that needed no split and 0.4 in one that
was split three times, so ten runs find more than 99 % of such pairs.  Lower
thresholds take more runs for that (``runs_for``).

What meets and looks alike by its tokens is then compared exactly, each text
once with every other of its group, so the links that are counted don't depend
on the number of runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.catalog import materialize
from eventloom.llm.components import components
from eventloom.llm.substrings import row_key
from eventloom.llm.wordhash import Words, chunks, mix, signed, words_of

#: Tokens by which texts of a bucket are compared.
TOKENS = 64
#: Tokens of a run's path.
DEPTH = 4
#: Share of the pairs at the threshold that runs find even where every bucket is split as often as can be.
RECALL = 0.994
#: Buckets with more texts than this are split by another token.
SPLIT = 1000
#: Texts that are compared with one another in one task at most.
BLOCK = 1024
#: Shingles that are compared at once.
WIDTH = 1 << 12


def runs_for(threshold: float) -> int:
    """Runs that find ``RECALL`` of the pairs whose similarity is just the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError("a threshold is above 0 and at most 1")
    missed = 1 - threshold**DEPTH
    return max(1, ceil(log(1 - RECALL) / log(missed))) if missed > 0 else 1


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of each shingle, by text; a text of fewer words is one shingle."""
    at = np.flatnonzero(words.whole(size))
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    hashes = np.concatenate([words.windows(size)[at], _texts(words)[short]])
    rows = np.concatenate([words.row[at], short])
    order = np.argsort(rows, kind="stable")
    return hashes[order], rows[order]


def _texts(words: Words) -> np.ndarray:
    """Hash of each text's words and their order; 0 without words."""
    place = np.arange(len(words.hash)) - words.first[words.row]
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(words.hash + mix(place.astype(np.uint64))))])
    return total[words.first[1:]] - total[words.first[:-1]]


def _tokens(batch: pa.RecordBatch, size: int, runs: int) -> pa.RecordBatch:
    words = words_of(batch.column("text"), fold=True)
    hashes, rows = _shingles(words, size)
    full, first = np.unique(rows, return_index=True)
    sketch = np.zeros((len(full), TOKENS), np.uint8)
    heads = np.zeros((len(full), runs), np.uint64)
    paths = np.zeros((len(full), runs, DEPTH - 1), np.uint16)
    for i in range(max(TOKENS, runs * DEPTH) if len(full) else 0):
        factor = mix(np.array([i + 1], np.uint64)) | np.uint64(1)
        token = mix(np.minimum.reduceat(hashes * factor, first) + np.uint64(i))
        if i < TOKENS:
            sketch[:, i] = token >> np.uint64(56)
        if i < runs:
            heads[:, i] = token
        elif i < runs * DEPTH:
            paths[:, i % runs, i // runs - 1] = token >> np.uint64(48)
    return pa.record_batch(
        [
            batch.column("id").take(pa.array(full)),
            batch.column("crc").take(pa.array(full)),
            signed(_texts(words)[full]),
            pa.FixedSizeListArray.from_arrays(signed(heads.ravel()), runs).cast(pa.list_(pa.int64())),
            pa.array([x.tobytes() for x in paths], pa.binary()),
            pa.array([x.tobytes() for x in sketch], pa.binary()),
        ],
        names=["id", "crc", "words", "heads", "paths", "sketch"],
    )


def _groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """Rows of a sorted partition by key: whole keys, as many at once as a batch holds."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(k)[-1] for k in key]
        same = np.ones(batch.num_rows, bool)
        for k, v in zip(key, last):
            same &= batch.column(k).to_numpy(False) == v.as_py()
        cut = int(np.argmax(same))
        if cut or held and any(held[-1].column(k)[-1] != v for k, v in zip(key, last)):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _bounds(table: pa.Table, key: list[str]) -> np.ndarray:
    """Where the rows of each key begin, and the end."""
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for k in key:
        v = table.column(k).to_numpy()
        new[1:] |= v[1:] != v[:-1]
    return np.append(np.flatnonzero(new), table.num_rows)


def _alike(least: float):
    """Edges between texts of a bucket that share ``least`` of their tokens, as few as connect them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, ["bucket"]):
            bounds = _bounds(table, ["bucket"])
            size = np.diff(bounds)
            words = table.column("words").to_numpy()
            sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, TOKENS)
            head = np.repeat(bounds[:-1], size)
            root = np.arange(table.num_rows)
            near = np.empty(table.num_rows, bool)
            for i in range(0, len(near), 8192):
                near[i : i + 8192] = (sketch[i : i + 8192] == sketch[head[i : i + 8192]]).mean(1) >= least
            root[near] = head[near]
            left = np.add.reduceat(~near, bounds[:-1])
            for g in np.flatnonzero(left):
                a, b = bounds[g], bounds[g + 1]
                for y in a + np.flatnonzero(~near[a:b]):
                    met = np.unique(root[a:b][(sketch[a:b] == sketch[y]).mean(1) >= least])
                    root[a:b][np.isin(root[a:b], met)] = met[0]
            at = np.flatnonzero(root != np.arange(len(root)))
            yield pa.record_batch([pa.array(words[root[at]]), pa.array(words[at])], names=["a", "b"])

    return run


def _links(size: int, threshold: float):
    """Links between the texts of one or two blocks, weighted by copies, and edges that connect them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, ["root", "i", "j"]):
            bounds = _bounds(table, ["root", "i", "j"])
            for a, b in zip(bounds[:-1], bounds[1:]):
                part = table.slice(a, b - a)
                names, copies = part.column("words").to_numpy(), part.column("copies").to_numpy()
                own = part.column("block").to_numpy() == part.column("i")[0].as_py()
                within = part.column("i")[0] == part.column("j")[0]
                hashes, rows = _shingles(words_of(part.column("text").combine_chunks(), fold=True), size)
                order = np.lexsort((rows, hashes))
                hashes, rows = hashes[order], rows[order]
                keep = np.ones(len(hashes), bool)
                keep[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
                hashes, rows = hashes[keep], rows[keep]
                total = np.bincount(rows, minlength=len(names))
                new = np.ones(len(hashes), bool)
                new[1:] = hashes[1:] != hashes[:-1]
                column = np.cumsum(new) - 1
                shared = np.bincount(column)[column] > 1
                column, rows = np.cumsum(new & shared)[shared] - 1, rows[shared]
                left = np.arange(len(names)) if within else np.flatnonzero(own)
                right = left if within else np.flatnonzero(~own)
                both = np.zeros((len(left), len(right)), np.float32)
                for x in range(0, int(column[-1]) + 1 if len(column) else 0, WIDTH):
                    s = slice(*np.searchsorted(column, (x, x + WIDTH)))
                    m = np.zeros((len(names), min(WIDTH, int(column[-1]) + 1 - x)), np.float32)
                    m[rows[s], column[s] - x] = 1
                    both += m[left] @ m[right].T
                linked = both >= threshold * (total[left][:, None] + total[right][None, :] - both) - 1e-3
                if within:
                    np.fill_diagonal(linked, False)
                n = np.zeros(len(names), np.int64)
                n[left] = linked @ copies[right]
                if not within:
                    n[right] = copies[left] @ linked
                root = np.arange(len(names))
                for x, y in zip(left, linked):
                    if y.any():
                        met = np.unique(np.append(root[right[y]], root[x]))
                        if len(met) > 1:
                            root[np.isin(root, met)] = met[0]
                yield pa.record_batch([pa.array(names), pa.array(names[root]), pa.array(n)], names=["a", "b", "n"])

    return run


def _in_parts(rows: DataFrame, most: int) -> DataFrame:
    """Buckets of about ``most`` texts, in which any two texts of a larger bucket meet: each two of its parts are one."""
    parts = F.when(F.col("count") > most, F.ceil(F.col("count") * 2 / most)).otherwise(1).cast("int")
    rows = rows.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("words"), "parts").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("parts = 1 or other <> part")
    return rows.withColumn("bucket", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))).drop("parts", "part", "other")


def similarity_classes(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """For each row of ``docs`` that has words: its class and its number of links.

    Columns: ``id`` and ``crc`` name the row, ``root`` the class, ``class_id``
    is the smallest ``doc_id`` in it, ``links`` counts the other rows whose
    shingles have a Jaccard similarity of ``threshold`` or more to this row's,
    and ``leader`` marks the class's first row by ``doc_id``.
    """
    rows, runs = docs.select(*row_key(), "text"), runs_for(threshold)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield _tokens(batch, size, runs)

    found = materialize(
        rows.mapInArrow(tokens, "id long, crc long, words long, heads array<long>, paths binary, sketch binary")
    )
    texts = materialize(
        found.groupBy("words").agg(
            F.min(F.struct("id", "crc")).alias("row"), F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("heads", "paths", "sketch")]
        )
    )

    # follow each run's path until a bucket is small enough; most texts are alone at once
    def shared(rows: DataFrame) -> DataFrame:
        return rows.join(rows.groupBy("bucket").count().where("count > 1"), "bucket")

    rows_of_run = texts.select("words", F.posexplode("heads").alias("run", "head"))
    met = shared(rows_of_run.select("words", "run", F.xxhash64("run", "head").alias("bucket")))
    # the rest of a run's path: two bytes of each token, and no token that another run uses
    path = F.expr(f"substring(paths, 1 + run * {2 * (DEPTH - 1)}, {2 * (DEPTH - 1)})")
    met = materialize(met.join(texts.select("words", "paths", "sketch"), "words").withColumn("path", path).drop("paths"))
    buckets, large = met.where(F.col("count") <= SPLIT), met.where(F.col("count") > SPLIT)
    for depth in range(1, DEPTH):
        token = F.expr(f"substring(path, {2 * depth - 1}, 2)")
        met = shared(large.drop("count").withColumn("bucket", F.xxhash64("bucket", token)))
        buckets, large = buckets.unionByName(met.where(F.col("count") <= SPLIT)), met.where(F.col("count") > SPLIT)
    buckets = buckets.unionByName(_in_parts(large, 20 * SPLIT))
    noise = 4 * (threshold * (1 - threshold) / TOKENS) ** 0.5
    buckets = buckets.select("bucket", "words", "sketch").repartition("bucket").sortWithinPartitions("bucket")
    edges = materialize(buckets.mapInArrow(_alike(threshold - noise), "a long, b long").distinct())
    groups = materialize(components(edges))

    # compare the texts of each group exactly, in blocks
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = (
        groups.join(blocks, "root")
        .join(texts.select(F.col("words").alias("node"), "row.*", "copies"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumnRenamed("node", "words")
    )
    units = (
        rows.join(members, ["id", "crc"])
        .dropDuplicates(["id", "crc"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "words", "copies", "text")
    )
    links = materialize(
        units.repartition("root", "i", "j")
        .sortWithinPartitions("root", "i", "j")
        .mapInArrow(_links(size, threshold), "a long, b long, n long")
    )
    classes = components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("words")).agg(F.sum("n").alias("n"))
    known = (
        texts.select("words", "row", "copies")
        .join(counts, "words", "left")
        .join(classes.withColumnRenamed("node", "words"), "words", "left")
        .withColumn("root", F.coalesce("root", "words"))
    )
    firsts = known.groupBy("root").agg(F.min("row").alias("first"))
    known = known.join(firsts, "root").select("words", "root", "first", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return found.select("id", "crc", "words").join(known, "words").select(
        "id", "crc", "root", F.col("first.id").alias("class_id"), "links", (F.struct("id", "crc") == F.col("first")).alias("leader")
    )


def near_duplicate_classes(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """Each document's class of near duplicates and its number of links.

    Returns ``doc_id``, ``class_id`` (the smallest ``doc_id`` that links lead
    to) and ``n_links`` (other documents of similar text, copies included), one
    row per row of ``docs``.  Words are runs of anything but ASCII white space,
    A to Z in lower case.  A text of fewer words than a shingle is one shingle.
    Documents without words, null texts included, are alone and have no links.
    Repeated rows are copies of one another; a null ``doc_id`` comes first.
    """
    classes = similarity_classes(docs, size, threshold).dropDuplicates(["id", "crc"])
    null = -(1 << 63)
    return (
        docs.select("doc_id", *row_key())
        .join(classes, ["id", "crc"], "left")
        .select(
            "doc_id",
            F.when(F.col("root").isNull(), F.col("doc_id")).when(F.col("class_id") != null, F.col("class_id")).alias("class_id"),
            F.coalesce("links", F.lit(0)).alias("n_links"),
        )
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each class of near duplicates: the first by ``doc_id``.

    Documents without words stay.  Of exact repeats of a row, one stays.
    """
    gone = similarity_classes(docs, size, threshold).where("not leader").select("id", "crc").distinct()
    key = row_key()
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.select(*key, *[F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, names)])
    repeats = docs.select(*key).groupBy("id", "crc").count().where("count > 1").select("id", "crc")
    left = plain.join(gone, ["id", "crc"], "left_anti")
    once = left.join(repeats, ["id", "crc"], "left_anti")
    again = left.join(repeats, ["id", "crc"], "left_semi").dropDuplicates(["id", "crc"])
    return once.unionByName(again).select(*names).toDF(*docs.columns)
