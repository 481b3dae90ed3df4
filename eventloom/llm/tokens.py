"""Token ids of whole texts, with a memory of what recurring pieces of text encode to.

Encoding is by far the most expensive step of what works on tokens, and most of
a corpus is words seen before.  Texts are therefore cut into pieces that the
tokenizer never merges across.  A piece is known by its hash, and only new ones
become strings and go through the tokenizer.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventloom.llm.wordhash import SPACE, words_of

#: White space beyond ASCII.  Next to other white space it decides where a piece ends, so texts that have it are encoded whole.
_WIDE_SPACE = "[" + "".join(map(chr, (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))) + "]"
#: An optional space and letters of Latin-1: one unit for the tokenizer, which needs no further splitting.
_LETTERS = re.compile("[ ]?[A-Za-z" + "".join(chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7)) + "]+").fullmatch
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, bool)
_MARK[[*b".,!?;:|"]] = True

#: Slots of the table from hashes to known pieces, and pieces after which it begins anew.
_SLOTS = 1 << 22
_PIECES = 1_500_000


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _after_letters(data: np.ndarray) -> np.ndarray:
    """Marks punctuation that follows a letter; no vocabulary has a token across the two."""
    out = np.zeros(len(data), bool)
    letter = _LETTER[data]
    two = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    letter[1:] |= two
    out[1:] = letter[:-1] & _MARK[data[1:]]
    return out


def _before_space(data: np.ndarray) -> np.ndarray:
    """Marks, besides, white space that follows something else."""
    out = _after_letters(data)
    space = SPACE[data]
    out[1:] |= space[1:] & ~space[:-1]
    return out


class Encoder:
    """Encodes texts with a vocabulary file of the tokenizers library, as that does.

    A special token's name in a text becomes its id.

    Works for byte-level BPE that splits words from punctuation first, and
    either keeps white space, with the last of it before a word, or drops it.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        names = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.apart = "(?i)" + "|".join([_WIDE_SPACE, *names])
        self.size = self.tokenizer.get_vocab_size()
        self.keeps_space = bool(self._whole([" "])[0])
        self.lower = self._whole(["A"]) == self._whole(["a"])
        plain = ByteLevel(add_prefix_space=False, use_regex=False)
        self.shown = {b: plain.pre_tokenize_str(chr(b))[0][0] for b in range(32, 127)}
        self.shown |= {b: plain.pre_tokenize_str(chr(b))[0][0][1] for b in range(0x80, 0xC0)}  # after the byte C2
        self.shown[0xC3] = plain.pre_tokenize_str(chr(0xC3))[0][0][0]
        self._forget()

    def _forget(self) -> None:
        self.keys, self.places = np.zeros(_SLOTS, np.uint64), np.zeros(_SLOTS, np.int32)
        self.count = 0
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)  # of piece i: ends[i] to ends[i + 1]

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _piece_ids(self, pieces: list[str]) -> list[list[int]]:
        """Plain words skip what splits and normalises texts, which takes longer than the encoding."""
        out: list = [None] * len(pieces)
        rest, tokenize = [], self.tokenizer.model.tokenize
        for i, piece in enumerate(pieces):
            if _LETTERS(piece):
                word = (piece.lower() if self.lower else piece).encode().decode("latin-1").translate(self.shown)
                out[i] = [x.id for x in tokenize(word)]
            else:
                rest.append(i)
        for i, ids in zip(rest, self._whole([pieces[i] for i in rest])):
            out[i] = ids
        return out

    def _learn(self, pieces: list[str]) -> None:
        n, found = self.count, self._piece_ids(pieces)
        ends = self.ends[n] + np.cumsum([len(x) for x in found])
        while len(self.ids) < ends[-1]:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while len(self.ends) < n + len(pieces) + 1:
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[self.ends[n] : ends[-1]] = [i for x in found for i in x]
        self.ends[n + 1 : n + len(pieces) + 1] = ends
        self.count += len(pieces)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's begin, with the end; null counts as empty."""
        if self.count > _PIECES:
            self._forget()
        texts = texts.fill_null("")
        apart = np.flatnonzero(pc.match_substring_regex(texts, self.apart).to_numpy(False))
        if self.keeps_space:
            words = words_of(texts, separators=np.zeros(256, bool), cuts=_before_space)
        else:
            words = words_of(texts, fold=self.lower, cuts=_after_letters)
        hashes, mask = words.hash, np.uint64(_SLOTS - 1)
        slot = (hashes & mask).astype(np.int64)
        at = self.places[slot].astype(np.int64)
        new = self.keys[slot] != hashes
        other = (hashes[new] >> np.uint64(40) & mask).astype(np.int64)
        at[new] = np.where(self.keys[other] == hashes[new], self.places[other], -1)
        new = np.flatnonzero(at < 0)
        if len(new):
            found, first, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            text = words.data.tobytes()
            first = new[first]
            places = self.count + np.arange(len(found))
            self._learn([text[a:b].decode() for a, b in zip(words.start[first], words.end[first])])
            at[new] = places[back]
            slot = (found & mask).astype(np.int64)
            taken = self.keys[slot] != 0
            slot[taken] = (found[taken] >> np.uint64(40) & mask).astype(np.int64)
            self.places[slot], self.keys[slot] = places, found
        begin, size = self.ends[at], self.ends[at + 1] - self.ends[at]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(begin - total[:-1], size) + np.arange(total[-1])]
        offsets = total[words.first]
        if len(apart):
            parts = [ids[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
            for i, whole in zip(apart, self._whole(texts.take(pa.array(apart)).to_pylist())):
                parts[i] = np.array(whole, np.uint32)
            ids, offsets = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])])
        return ids, offsets


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each vocabulary and Python worker."""
    return Encoder(path)


def with_end(ids: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Puts the id ``end`` after each text."""
    return np.insert(ids, offsets[1:], end), offsets + np.arange(len(offsets))
