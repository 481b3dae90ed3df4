"""Extracts the main text of web pages.

A page is read as the sequence of its blocks of text.  Each is described by the
elements that it lies in and their names, and by its words, both hashed to a
fixed number of slots.  A recurrent network reads the blocks from both ends and
decides for each, knowing all others, whether it belongs to the main text.  It
learns from made-up pages of many layouts, so no page needs a label.
"""

from __future__ import annotations

import zlib
from functools import lru_cache
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.catalog import table
from eventloom.llm.htmlblocks import Paths, blocks
from eventloom.llm.pagelayouts import MARK, made_up_page
from eventloom.llm.recurrent import Labeller
from eventloom.llm.textmap import with_text_columns
from eventloom.llm.wordhash import words_of

#: Slots for names of elements and for words, and other features.
NAMES, WORDS, OTHERS = 1024, 256, 6
_BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _path_features(paths: Paths) -> np.ndarray:
    """For each path, which names of elements occur in it."""
    out = np.zeros((len(paths.parent), NAMES), np.float32)
    for i, (parent, words) in enumerate(zip(paths.parent, paths.words)):
        if parent >= 0:
            out[i] = out[parent]
        for word in words:
            out[i, zlib.crc32(word.encode()) % NAMES] = 1
    return out


def _text_features(texts: list[str], linked: np.ndarray) -> np.ndarray:
    words = words_of(pa.array(texts, pa.string()), fold=True, separators=_BETWEEN)
    slots = np.bincount(words.row * WORDS + (words.hash % np.uint64(WORDS)).astype(np.int64), minlength=len(texts) * WORDS)
    slots = (slots > 0).reshape(len(texts), WORDS).astype(np.float32)
    n = np.bincount(words.row, minlength=len(texts)).astype(np.float32)[:, None]
    size = np.fromiter(map(len, texts), np.float32, len(texts))
    ends = np.fromiter((t[-1] in ".!?…»”\"" for t in texts), np.float32, len(texts))
    return np.hstack([slots / np.sqrt(slots.sum(1, keepdims=True) + 1), np.log1p(n) / 4, (linked / size)[:, None], ends[:, None], np.ones_like(n)])


def _alike(found: list[list[tuple[str, int, int]]]) -> np.ndarray:
    """Whether each block of the pages lies in elements like those of the block before and of the one after it."""
    path = np.array([x[1] for page in found for x in page], np.int64)
    page = np.repeat(np.arange(len(found)), [len(x) for x in found])
    same = (path[1:] == path[:-1]) & (page[1:] == page[:-1])
    out = np.zeros((len(path), 2), np.float32)
    out[1:, 0] = out[:-1, 1] = same
    return out


def _features(items: list[tuple[str, int, int]], named: np.ndarray, alike: np.ndarray) -> np.ndarray:
    texts, path, linked = zip(*items)
    return np.hstack([named[list(path)], _text_features(list(texts), np.array(linked, np.float32)), alike])


@lru_cache(maxsize=1)
def page_labeller(pages: int = 1500, rounds: int = 8, seed: int = 6) -> Labeller:
    """A network fitted to ``pages`` made-up pages."""
    rng, paths = Random(seed), Paths()
    found = [blocks(made_up_page(rng), paths) for _ in range(pages)]
    sizes = np.array([len(x) for x in found])
    items = [x for page in found for x in page]
    labels = np.array([MARK in text for text, *_ in items], np.float32)
    items = [(text.replace(MARK, "") or ".", path, linked) for text, path, linked in items]
    model = Labeller(NAMES + WORDS + OTHERS)
    features = _features(items, _path_features(paths), _alike(found))
    # Without its words, half of the blocks must be told by place and surroundings.
    features[np.random.default_rng(seed).random(len(items)) < 0.5, NAMES : NAMES + WORDS] = 0
    model.learn(features, labels, np.cumsum(sizes) - sizes, sizes, rounds)
    return model


def main_texts(pages: list[str | None], model: Labeller) -> list[str]:
    """The main text of each page: its blocks in page order, one on a line."""
    paths = Paths()
    found = [blocks(html or "", paths) for html in pages]
    sizes = np.array([len(x) for x in found], np.int64)
    items = [x for page in found for x in page]
    read = np.zeros((len(items), model.size), np.float32)
    named, alike = _path_features(paths), _alike(found)
    for i in range(0, len(items), 4096):
        read[i : i + 4096] = model.embed(_features(items[i : i + 4096], named, alike[i : i + 4096]))
    first = np.cumsum(sizes) - sizes
    chosen = model.label(read, first, sizes) >= 0.5
    return ["\n".join(x[0] for x, own in zip(page, chosen[a : a + len(page)]) if own) for page, a in zip(found, first)]


def extract_main_text(pages: DataFrame, model: Labeller | None = None) -> DataFrame:
    """``pages`` (with a column html) and their main text as ``text``, which replaces a column of that name.

    The text is empty if there is none, as for null.
    """
    model = model or page_labeller()
    return with_text_columns(pages, "html", lambda html: [pa.array(main_texts(html.to_pylist(), model), pa.string())], {"text": "string"})


def page_texts(spark, tables: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    found = extract_main_text(table(spark, tables, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
