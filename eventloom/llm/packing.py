"""Packing of documents into training sequences by vector best fit.

A sequence has room for a number of tokens, of documents and of attention cost
(the sum of squared lengths).  Pieces are placed from the largest to the
smallest.  Of the sequences with room for a piece in every respect, it goes to
the one that it leaves with the smallest residual, as the norm of what remains
of each capacity, or, on request, with the largest dot product of the piece's
needs and the room left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.catalog import materialize, table
from eventloom.llm.tokens import encoder, vocabulary, with_end
from eventloom.llm.wordhash import chunks

#: Pieces that are packed together; each such group leaves about one sequence that isn't full.
GROUP = 20_000


@dataclass(frozen=True)
class Room:
    """What a sequence holds at most, and how much each capacity counts when a sequence is chosen."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048**2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    by_norm: bool = True


def best_fit(lengths: np.ndarray, room: Room) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its place there.

    A piece that exceeds a capacity by itself gets a sequence of its own.
    """
    full = np.array([room.tokens, room.documents, room.attention], float)
    weights = np.array(room.weights)
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1) / full
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used = np.zeros(len(lengths), np.int64)
    left = np.zeros((256, 3))  # of the sequences that are open
    names = np.zeros(256, np.int64)
    count = opened = 0
    smallest = needs.min(axis=0) if len(needs) else None
    for i in np.argsort(-lengths, kind="stable"):
        need = needs[i]
        rest = left[:count] - need
        fits = (rest >= -1e-12).all(axis=1)
        if fits.any():
            value = -((rest**2) @ weights) if room.by_norm else left[:count] @ (need * weights)
            best = int(np.argmax(np.where(fits, value, -np.inf)))
            left[best] = rest[best]
        else:
            if count == len(left):
                left, names = np.concatenate([left, left]), np.concatenate([names, names])
            best, left[count], names[count] = count, 1 - need, opened
            count, opened = count + 1, opened + 1
        s = names[best]
        sequence[i], offset[i] = s, used[s]
        used[s] += lengths[i]
        if (left[best] < smallest - 1e-12).any():  # nothing fits any more
            count -= 1
            left[best], names[best] = left[count], names[count]
    return sequence, offset


def token_pieces(docs: DataFrame, vocabulary: str, end: int, longest: int) -> DataFrame:
    """Each document's tokens, with ``end`` after them, in pieces of at most ``longest``.

    Only documents with more tokens are cut, and of their pieces only the first
    is shorter.  Columns: doc_id, piece, start, length and ids_crc32, the
    checksum of the piece's ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in chunks(batches):
            ids, offsets = with_end(*encode(batch.column("text")), end)
            ids = ids.astype("<u4")
            size = np.diff(offsets)
            n = -(-size // longest)
            row = np.repeat(np.arange(len(size)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            stop = size[row] - (n[row] - 1 - piece) * longest
            start = np.maximum(stop - longest, 0)
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[row] + start, offsets[row] + stop)]
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(row)), *map(pa.array, (piece.astype(np.int32), start, stop - start, np.array(crc, np.int64)))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def pack(pieces: DataFrame, room: Room = Room()) -> DataFrame:
    """``pieces`` with the sequence that each is in (``sequence_id``) and its place there (``offset``).

    Needs a column ``length``.  Groups of pieces are drawn at random and packed
    each by itself, so that the work is spread however many there are.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    groups = max(1, -(-pieces.count() // GROUP))
    group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)

    def run(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(found["length"].to_numpy(), room)
        return found.drop(columns="_group").assign(sequence_id=(key[0] << 32) + sequence, offset=offset)

    return (
        pieces.withColumn("_group", group).groupBy("_group").applyInPandas(run, f"{fields}, sequence_id long, offset long")
    )


def pack_documents(docs: DataFrame, vocabulary: str, end: int = 0, room: Room = Room()) -> DataFrame:
    """Packs whole documents (doc_id, text) into sequences; see ``token_pieces`` and ``pack``.

    A null or empty text is a document of one token, its end.  Repeated rows
    are packed once each.
    """
    return pack(token_pieces(docs, vocabulary, end, room.tokens), room)


def packed_sequences(spark, tables: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return pack_documents(table(spark, tables, "documents"), vocabulary("byte_bpe_50k.json"))
