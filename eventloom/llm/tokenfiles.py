"""Token files: the ids of many documents in one array, with compact document boundaries.

A file holds, in ascending order of ``doc_id``:

    header      magic, format, bytes an id takes, documents, null doc_ids, ids, smallest doc_id
    ends        where each document's ids end, an Elias-Fano sequence
    doc_ids     the documents' ids less the smallest, an Elias-Fano sequence
    ids         little-endian unsigned integers

An Elias-Fano sequence stores n rising numbers below u in about 2 + log2(u / n)
bits each: the low bits as they are, the high bits as the gaps between ones in
a bit vector.  A sample of the ones' places finds any number without reading
the others, so a training job can map a file and pick documents from it.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.catalog import materialize, table, work_dir
from eventloom.llm.tokens import encoder, vocabulary, with_end
from eventloom.llm.wordhash import chunks

_HEADER = struct.Struct("<8sHHqqqq")
_MAGIC = b"TOKENSEF"
_SEQUENCE = struct.Struct("<qqq")
#: Every so many ones, the place of one is stored.
_SAMPLE = 256
#: Ids that a file holds, if no single document has more.
FILE_IDS = 8_000_000


@dataclass
class EliasFano:
    """Rising numbers from 0 on, in a compact form that can be read at any place."""

    count: int
    width: int  #: low bits of each number
    low: np.ndarray
    high: np.ndarray
    sample: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n, top = len(values), int(values[-1]) + 1 if len(values) else 1
        width = max(0, (top // max(n, 1)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(width) & 1).astype(np.uint8)
        ones = (values >> width) + np.arange(n)
        high = np.zeros((int(ones[-1]) if n else 0) + 1, np.uint8)
        high[ones] = 1
        return cls(n, width, np.packbits(bits.ravel(), bitorder="little"), np.packbits(high, bitorder="little"), ones[::_SAMPLE].astype(np.int64))

    def to_bytes(self) -> bytes:
        head = _SEQUENCE.pack(self.count, self.width, len(self.high))
        return head + self.sample.astype("<i8").tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def read(cls, data: memoryview, at: int) -> tuple[EliasFano, int]:
        """The sequence at a place of a file, and the place after it."""
        n, width, high = _SEQUENCE.unpack_from(data, at)
        sample = np.frombuffer(data, "<i8", -(-n // _SAMPLE), at + _SEQUENCE.size)
        at += _SEQUENCE.size + sample.nbytes
        low = np.frombuffer(data, np.uint8, -(-n * width // 8), at)
        return cls(n, width, low, np.frombuffer(data, np.uint8, high, at + len(low)), sample), at + len(low) + high

    def _low(self, first: int, count: int) -> np.ndarray:
        a, b = first * self.width, (first + count) * self.width
        bits = np.unpackbits(self.low[a // 8 : -(-b // 8)], bitorder="little")[a % 8 :][: b - a]
        return bits.reshape(count, self.width).astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64))

    def __getitem__(self, i: int) -> int:
        """Number ``i``, from the next stored place before it."""
        at = int(self.sample[i // _SAMPLE])
        skip, byte = i % _SAMPLE, at // 8
        before = int(np.unpackbits(self.high[byte : byte + 1], bitorder="little")[: at % 8].sum())
        skip += before
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + 64], bitorder="little"))
            if skip < len(ones):
                return (byte * 8 + int(ones[skip]) - i << self.width) + int(self._low(i, 1)[0])
            skip, byte = skip - len(ones), byte + 64

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        return (ones - np.arange(self.count) << self.width) + self._low(0, self.count)


@dataclass
class TokenFile:
    """A token file in memory or mapped from disk."""

    nulls: int
    least: int
    ends: EliasFano
    names: EliasFano
    ids: np.ndarray

    @classmethod
    def read(cls, data) -> TokenFile:
        data = memoryview(data)
        magic, _, width, _, nulls, n, least = _HEADER.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a token file")
        ends, at = EliasFano.read(data, _HEADER.size)
        names, at = EliasFano.read(data, at)
        return cls(nulls, least, ends, names, np.frombuffer(data, f"<u{width}", n, at))

    def document(self, i: int) -> np.ndarray:
        """The ids of document ``i`` of the file."""
        return self.ids[self.ends[i - 1] if i else 0 : self.ends[i]]


def file_bytes(doc_ids: list[int | None], sizes: np.ndarray, ids: np.ndarray, width: int) -> bytes:
    """A token file of documents in ascending order, null doc_ids first."""
    nulls = sum(x is None for x in doc_ids)
    known = np.array(doc_ids[nulls:], np.int64)
    least = int(known[0]) if len(known) else 0
    head = _HEADER.pack(_MAGIC, 1, width, len(doc_ids), nulls, len(ids), least)
    return b"".join([head, EliasFano.of(np.cumsum(sizes)).to_bytes(), EliasFano.of(known - least).to_bytes(), ids.astype(f"<u{width}").tobytes()])


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end: int, file_ids: int = FILE_IDS) -> DataFrame:
    """Writes the ids of all texts (doc_id, text), each with ``end`` after it, to files in ``folder``.

    Files are in order of ``doc_id`` by name.  Returns one row per file: file,
    documents, ids.  A file appears under its name once it is complete, and a
    repeated task puts the same bytes there.  ``folder`` may be any path that
    Arrow's file systems open.  Null texts count as empty; null doc_ids come
    first; rows that share a doc_id are all kept.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("crc", F.crc32("text"))
    ordered = ordered.repartitionByRange("doc_id", "crc").sortWithinPartitions("doc_id", "crc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        encode, task = encoder(vocabulary), TaskContext.get().partitionId()
        width, held, written = 2 if encode.size <= 1 << 16 else 4, [], 0

        def flush() -> pa.RecordBatch:
            nonlocal written
            name = f"{task:08d}-{written:06d}.tokens"
            data = file_bytes([x for h in held for x in h[0]], np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held]), width)
            part = f"{root}/_{uuid.uuid4().hex}"
            with store.open_output_stream(part) as out:
                out.write(data)
            store.move(part, f"{root}/{name}")
            row = [name, sum(len(h[0]) for h in held), sum(len(h[2]) for h in held)]
            held.clear()
            written += 1
            return pa.record_batch([pa.array([x]) for x in row], names=["file", "documents", "ids"])

        for batch in chunks(batches):
            ids, offsets = with_end(*encode.encode(batch.column("text")), end)
            if held and sum(len(h[2]) for h in held) + len(ids) > file_ids:
                yield flush()
            held.append((batch.column("doc_id").to_pylist(), np.diff(offsets), ids.astype(f"<u{width}")))
        if held:
            yield flush()

    return materialize(ordered.mapInArrow(run, "file string, documents long, ids long"))


def read_token_files(spark, folder: str, files: DataFrame) -> DataFrame:
    """One row per document of the files listed: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it, those in earlier files
    included; the checksum is of the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before, content in zip(*(batch.column(c) for c in ("file", "before", "content"))):
                found = TokenFile.read(content.as_buffer())
                ends = found.ends.all()
                starts = np.concatenate([[0], ends[:-1]])
                crc = [zlib.crc32(found.ids[a:b].astype("<u4")) for a, b in zip(starts, ends)]
                names = pa.array([None] * found.nulls + (found.names.all() + found.least).tolist(), pa.int64())
                yield pa.record_batch(
                    [names, pa.array(starts + before.as_py()), pa.array(ends - starts), pa.array(crc, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    before = F.sum("ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    listed = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    content = (
        spark.read.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("pathGlobFilter", "*.tokens")
        .load(folder)
        .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    )
    return content.join(F.broadcast(listed), "file").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def token_file_index(spark, tables: str) -> DataFrame:
    """Writes all documents to token files and returns what the files say of each document."""
    folder = work_dir(spark, "tokens")
    files = write_token_files(table(spark, tables, "documents"), folder, vocabulary("word_bpe_49k.json"), end=1)
    return read_token_files(spark, folder, files)
