"""Approximate nearest neighbours by cosine, with a neighbour graph built by NN-descent.

Neighbours of neighbours are likely neighbours.  Every vector starts with a few
from blocks of vectors that lie together along random directions; then, round
by round, the neighbours of each vector are compared with one another, unless
neither is new there, and each keeps the best it has met, until few change.  A query walks the graph:
from the best of some fixed entry points it goes on to the neighbours of the
best vectors so far, until it has followed all that it keeps.

The graph works on vectors of one byte per component; what a search returns is
measured on the original ones.  Equal vectors share one place in the graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.catalog import stored, table
from eventloom.llm.near_duplicates import _bounds, _groups

#: Neighbours that each vector keeps.
DEGREE = 32
#: Random orders to begin with, and vectors compared at a time in each.
ORDERS, BLOCK = 6, 128
#: The graph is done when a round changes no more than this share of all neighbours.
CHANGED = 0.001
#: New neighbours for a vector from each comparison, at most.
FOUND = 5
#: Vectors at which a search may begin, at most.
ENTRIES = 1000
#: Best vectors that a search keeps, and how many of them it follows at a time.
KEPT, FOLLOWED = 200, 36


@dataclass
class Index:
    """``places``: node and code; ``graph``: node and to; ``members``: node, vec_id and embedding of every row."""

    places: DataFrame
    graph: DataFrame
    members: DataFrame


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: numbers only, all finite, not all zero."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(len(column), -1).astype(np.float32)


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            v = np.array(batch.column("embedding").to_pylist(), float)
            v /= np.abs(v).max(axis=1, keepdims=True)
            v /= np.linalg.norm(v, axis=1, keepdims=True)
            # most components of a unit vector are near 1 / sqrt(n); the few beyond four times that are cut
            v = np.rint(np.clip(v * np.sqrt(v.shape[1]) / 4, -1, 1) * 127).astype(np.int8)
            yield pa.record_batch([batch.column("node"), pa.array([x.tobytes() for x in v], pa.binary())], names=["node", "code"])


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    size = lambda m: np.maximum(np.linalg.norm(m, axis=1), 1e-9)
    return a @ b.T / size(a)[:, None] / size(b)[None, :]


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key for each random order: on which side of a number of planes a vector lies, then where along a line."""
    for batch in batches:
        if batch.num_rows:
            m = _matrix(batch.column("code"))
            for i in range(ORDERS):
                planes = np.random.default_rng(i).normal(size=(m.shape[1], 13))
                along = m @ planes
                key = (along[:, :12] > 0) @ (1 << np.arange(11, -1, -1)) + 1 / (1 + np.exp(-np.clip(along[:, 12] / 100, -30, 30)))
                yield pa.record_batch([pa.array(np.full(len(m), i)), pa.array(key), *batch.columns], names=["way", "key", "node", "code"])


def _pairs(node: np.ndarray, near: np.ndarray, least: np.ndarray, count: int) -> pa.RecordBatch:
    """For each node its ``count`` nearest among the others, if nearer than ``least``."""
    np.fill_diagonal(near, -2)
    count = min(count, len(node) - 1)
    best = np.argpartition(-near, count - 1, axis=1)[:, :count] if count else np.zeros((len(node), 0), int)
    value = np.take_along_axis(near, best, axis=1)
    row, at = np.nonzero(value > least[:, None])
    return pa.record_batch(
        [pa.array(node[row]), pa.array(node[best[row, at]]), pa.array(value[row, at].astype(np.float32))], names=["node", "to", "near"]
    )


def _first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours within blocks of rows that follow one another."""
    held = []
    for batch in batches:
        held.append(batch)
        while sum(b.num_rows for b in held) >= 2 * BLOCK:
            rows = pa.Table.from_batches(held)
            yield _block(rows.slice(0, BLOCK))
            held = rows.slice(BLOCK).to_batches()
    if held:
        yield _block(pa.Table.from_batches(held))


def _block(rows: pa.Table) -> pa.RecordBatch:
    m = _matrix(rows.column("code"))
    return _pairs(rows.column("node").to_numpy(), _cosines(m, m), np.full(len(m), -1.5), DEGREE // 2)


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares what surrounds each vector, but for pairs that have met there before."""
    for rows in _groups(batches, ["centre", "part"]):
        node, least, m = rows.column("node").to_numpy(), rows.column("least").to_numpy(), _matrix(rows.column("code"))
        m /= np.maximum(np.linalg.norm(m, axis=1, keepdims=True), 1e-9)
        old, out = ~rows.column("new").to_numpy(), []
        for a, b in zip((bounds := _bounds(rows, ["centre", "part"]))[:-1], bounds[1:]):
            near = m[a:b] @ m[a:b].T
            near[np.ix_(old[a:b], old[a:b])] = -2
            out.append(_pairs(node[a:b], near, least[a:b] + 1e-6, FOUND))
        yield pa.Table.from_batches(out).combine_chunks().to_batches()[0] if sum(x.num_rows for x in out) else out[0]


def _surroundings(known: DataFrame, turn: int) -> DataFrame:
    """What surrounds each vector with a new neighbour: those it points to and those that point to it.

    Where these are more than ``BLOCK``, they are dealt to parts, differently in
    each turn, so that no task holds all that point to one vector.  Those that
    meet in such a part may not have met before, so all of them count as new.
    """
    # each pair once, whoever points to whom, then both ways
    pairs = known.groupBy(F.least("node", "to").alias("a"), F.greatest("node", "to").alias("b")).agg(F.max("new").alias("new"))
    way = lambda centre, node: F.struct(F.col(centre).alias("centre"), F.col(node).alias("node"), "new")
    around = pairs.select(F.inline(F.array(way("a", "b"), way("b", "a"))))
    parts = F.ceil(F.count("*") / BLOCK)
    sizes = around.groupBy("centre").agg(parts.alias("parts"), F.max("new").alias("any")).where("any")
    part = F.pmod(F.xxhash64("node", F.lit(turn)), "parts")
    return around.join(sizes, "centre").select("centre", part.alias("part"), "node", (F.col("new") | (F.col("parts") > 1)).alias("new"))


_PAIR = "node long, to long, near float"


def _best(pairs: DataFrame, by: str, count: int) -> DataFrame:
    order = Window.partitionBy(by).orderBy(F.desc("near"), "to")
    return pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count).drop("place")


def build_index(vectors: DataFrame) -> Index:
    """Indexes every usable row of ``vectors`` (vec_id, embedding); other columns are ignored."""
    members = vectors.where(usable(F.col("embedding"))).select(
        F.xxhash64(F.transform("embedding", lambda x: x.cast("double"))).alias("node"), F.col("vec_id").cast("long").alias("vec_id"), "embedding"
    )
    places = stored(members.dropDuplicates(["node"]).select("node", "embedding").mapInArrow(_codes, "node long, code binary"))
    ordered = places.mapInArrow(_orders, "way long, key double, node long, code binary")
    pairs = ordered.repartitionByRange("way", "key", "node").sortWithinPartitions("way", "key", "node").mapInArrow(_first, _PAIR)
    known = stored(_best(pairs.groupBy("node", "to").agg(F.max("near").alias("near")), "node", DEGREE))
    known, size, turn = known.withColumn("new", F.lit(True)), places.count(), 0
    while True:
        least = known.groupBy("node").agg(F.when(F.count("*") >= DEGREE, F.min("near")).otherwise(F.lit(-1.5)).cast("float").alias("least"))
        around = _surroundings(known, turn).join(places.join(least, "node"), "node").select("centre", "part", "node", "new", "least", "code")
        found = around.repartition("centre", "part").sortWithinPartitions("centre", "part", "node").mapInArrow(_descend, _PAIR)
        both = known.withColumn("new", F.lit(False)).unionByName(found.withColumn("new", F.lit(True)))
        merged = both.groupBy("node", "to").agg(F.max("near").alias("near"), F.min("new").alias("new"))
        known, turn = stored(_best(merged, "node", DEGREE)), turn + 1
        if known.where("new").count() <= CHANGED * DEGREE * size:
            break
    return Index(places, known.select("node", "to"), members)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = _matrix(batch.column("own")), _matrix(batch.column("code"))
            near = (a * b).sum(1) / np.maximum(np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1), 1e-9)
            yield pa.record_batch([batch.column("query_id"), batch.column("to"), pa.array(near.astype(np.float32))], names=["query_id", "to", "near"])


def search(index: Index, queries: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` nearest rows of the index for each of ``queries`` (vec_id, embedding), itself left out.

    Columns: query_id, rank from 1 on, vec_id and score, the cosine in double
    precision; of equals the smaller vec_id comes first.  Queries that aren't
    usable have no rows.  A query's own row is the one with its vec_id.
    """
    own = queries.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("query_id"), F.xxhash64(F.transform("embedding", lambda x: x.cast("double"))).alias("node"), "embedding"
    )
    own = stored(own.dropDuplicates(["query_id"]))
    codes = own.dropDuplicates(["node"]).select("node", "embedding").mapInArrow(_codes, "node long, code binary")
    codes = stored(own.select("query_id", "node").join(codes, "node").withColumnRenamed("code", "own"))
    entries = index.places.orderBy(F.xxhash64("node")).limit(ENTRIES).collect()
    nodes = np.array([r.node for r in entries], np.int64)
    matrix = np.array([np.frombuffer(r.code, np.int8) for r in entries], np.float32)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and len(nodes):
                near = _cosines(_matrix(batch.column("own")), matrix)
                best = np.argsort(-near, axis=1)[:, :FOLLOWED]
                ids = np.repeat(batch.column("query_id").to_numpy(), best.shape[1])
                yield pa.record_batch([pa.array(ids), pa.array(nodes[best].ravel()), pa.array(np.take_along_axis(near, best, 1).ravel())], names=["query_id", "to", "near"])

    # a query that is in the index begins at its own place, too
    place = codes.join(index.places.select("node"), "node").select("query_id", F.col("node").alias("to"), F.lit(1.0).cast("float").alias("near"))
    beam = codes.mapInArrow(enter, "query_id long, to long, near float").unionByName(place).dropDuplicates(["query_id", "to"])
    beam = stored(beam.withColumn("followed", F.lit(False)))
    while not beam.where("not followed").isEmpty():
        order = Window.partitionBy("query_id", "followed").orderBy(F.desc("near"), "to")
        beam = beam.withColumn("now", ~F.col("followed") & (F.row_number().over(order) <= FOLLOWED))
        ahead = beam.where("now").select("query_id", F.col("to").alias("node")).join(index.graph, "node").select("query_id", "to").distinct()
        ahead = ahead.join(beam.select("query_id", "to"), ["query_id", "to"], "left_anti")
        seen = ahead.join(index.places.withColumnRenamed("node", "to"), "to").join(codes.select("query_id", "own"), "query_id")
        seen = seen.mapInArrow(_measure, "query_id long, to long, near float").withColumn("followed", F.lit(False))
        both = beam.select("query_id", "to", "near", (F.col("followed") | F.col("now")).alias("followed")).unionByName(seen)
        beam = stored(_best(both, "query_id", KEPT))

    # of equal vectors only the first can be among the nearest
    firsts = Window.partitionBy("node").orderBy("vec_id")
    rows = index.members.withColumn("at", F.row_number().over(firsts)).where(F.col("at") <= count + 1)
    found = (
        beam.select("query_id", F.col("to").alias("node"))
        .join(rows, "node")
        .where("vec_id <> query_id")
        .join(own.select("query_id", F.col("embedding").alias("own")), "query_id")
    )
    double = lambda name: F.transform(name, lambda x: x.cast("double"))
    dot = lambda a, b: F.aggregate(F.zip_with(double(a), double(b), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    score = dot("own", "embedding") / (F.sqrt(dot("own", "own")) * F.sqrt(dot("embedding", "embedding")))
    scored = found.select("query_id", "vec_id", score.alias("score")).dropDuplicates(["query_id", "vec_id"])
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all others."""
    vectors = table(spark, tables, "embeddings").select("vec_id", "embedding")
    return search(build_index(vectors), vectors.where("vec_id % 50 = 0"))
