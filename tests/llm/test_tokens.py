"""Token ids, token files and packing, against the tokenizer itself on made-up texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventloom.catalog import work_dir
from eventloom.llm.packing import Room, best_fit, pack_documents
from eventloom.llm.tokenfiles import EliasFano, TokenFile, file_bytes, read_token_files, write_token_files
from eventloom.llm.tokens import encoder, vocabulary

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
PARTS = ["a", "Be", "word", "é", "ß", "İ", "1", "²", "_", "'s", "'", " ", "  ", "\n", "\t", "\x1c", ".", ",", "!?", "|", "#", "<|endoftext|>"]
PARTS += [chr(c) for c in (0x85, 0xA0, 0x2003, 0x3000, 0x0301, 0x200B, 0x4E2D, 0x1F642)]
SCHEMA = "doc_id long, text string"


def made_up_texts(n):
    rng = random.Random(n)
    one, other = "a", "b"
    for _ in range(11):  # two words of 2048 letters that plain polynomial hashes can't tell apart
        one, other = one + other, other + one
    made = ["".join(rng.choices(PARTS, k=rng.randrange(15))) for _ in range(n)]
    return [*made, None, "", " ", one, other, f"{other} {one}", "x<|EndOfText|>y"]


def expected_ids(name, texts):
    plain = Tokenizer.from_file(vocabulary(name))
    return [x.ids for x in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", FILES)
def test_pieces_encode_like_whole_texts(name):
    texts = made_up_texts(5000)
    ids, offsets = encoder(vocabulary(name)).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == expected_ids(name, texts)


def test_elias_fano_finds_every_number():
    rng = np.random.default_rng(0)
    for top in (1, 5, 10_000, 10**12):
        for n in (0, 1, 2, 1000):
            values = np.sort(rng.integers(0, top, n))
            found, end = EliasFano.read(memoryview(data := EliasFano.of(values).to_bytes()), 0)
            assert end == len(data) and found.all().tolist() == values.tolist()
            assert [found[i] for i in range(n)] == values.tolist()


def test_file_gives_single_documents():
    file = TokenFile.read(file_bytes([None, -3, 8], np.array([2, 0, 1]), np.array([7, 8, 9]), 2))
    assert [file.document(i).tolist() for i in range(3)] == [[7, 8], [], [9]]


def test_files_round_trip(spark):
    texts = made_up_texts(300)
    rows = [(3 * i - 50, t) for i, t in enumerate(texts)] + [(None, "no id"), (10, "same id"), (10, "same id")]
    folder = work_dir(spark, "tokens")
    files = write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(4), folder, vocabulary(FILES[0]), 1, 50)
    got = sorted(read_token_files(spark, folder, files).collect(), key=lambda r: r.start)
    ids = [x + [1] for x in expected_ids(FILES[0], [t for _, t in rows])]
    own = lambda d, x: (d, len(x), zlib.crc32(np.array(x, "<u4")))
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    assert [r.doc_id for r in got] == sorted((d for d, _ in rows), key=lambda d: -1000 if d is None else d)
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in got), key=repr) == sorted((own(d, x) for (d, _), x in zip(rows, ids)), key=repr)


def test_documents_are_packed_whole_and_gapless(spark):
    texts = made_up_texts(200) + ["word " * 77]
    rows = list(enumerate(texts)) + [(None, "no id"), (4, texts[4])]
    room = Room(tokens=20, documents=4)
    got = pack_documents(spark.createDataFrame(rows, SCHEMA), vocabulary(FILES[1]), 0, room).collect()
    ids = dict(zip([d for d, _ in rows], [x + [0] for x in expected_ids(FILES[1], [t for _, t in rows])]))
    for r in got:
        own = ids[r.doc_id]
        assert r.ids_crc32 == zlib.crc32(np.array(own[r.start : r.start + r.length], "<u4"))
        assert r.length <= 20 and (r.length == 20 or r.piece == 0) and (r.piece == 0) == (r.start == 0)
    assert sum(r.length for r in got) == sum(len(ids[d]) for d, _ in rows)
    sequences = {}
    for r in sorted(got, key=lambda r: r.offset):
        held = sequences.setdefault(r.sequence_id, [])
        assert r.offset == sum(held)
        held.append(r.length)
    assert all(sum(x) <= 20 and len(x) <= 4 for x in sequences.values())


@pytest.mark.parametrize("by_norm", [True, False])
def test_every_capacity_holds(by_norm):
    lengths = np.random.default_rng(4).integers(1, 400, 3000)
    sequence, offset = best_fit(lengths, Room(1000, 5, 200_000, (1, 1, 1), by_norm))
    for s in range(sequence.max() + 1):
        own = lengths[sequence == s]
        assert own.sum() <= 1000 and len(own) <= 5 and (own**2).sum() <= 200_000
        assert sorted(offset[sequence == s]) == [0, *np.cumsum(own[np.argsort(offset[sequence == s])])[:-1]]
    assert len(set(best_fit(lengths, Room(1000))[0])) <= np.ceil(lengths.sum() / 1000) + 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    folder = work_dir(spark, "tokens")
    assert pack_documents(empty, vocabulary(FILES[1])).collect() == []
    assert read_token_files(spark, folder, write_token_files(empty, folder, vocabulary(FILES[0]), 1)).collect() == []
