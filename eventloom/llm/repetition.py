"""Finds stretches of text in which the same words come again and again.

A run is a stretch of consecutive words that repeat with a period and that no
word on either side continues.  The repeated part of every run, read from a
suitable place, is the longest Lyndon word from there: a word sequence smaller
than all of its own endings, under the order of words or under its reverse.  The
first phase of Baier's suffix sorter groups the places of a text by exactly
these.  Each is then extended to both sides as far as the words repeat.

In a run each word soon comes again, so stretches where that isn't so are left
out beforehand; most texts have no others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from eventloom.llm.textmap import with_text_columns


def find_runs(docs: DataFrame, words: int = 6, times: int = 4) -> DataFrame:
    """``docs`` (with a column text) and the runs of at least ``words`` words and ``times`` periods.

    ``runs`` lists them by start, then period: the number of the first word,
    from 0, how many there are, and the smallest period.  ``collapsed`` is the
    text without the words that only repeat: all but the first period of each
    run is left out, and the rest joined by one space.  Both columns replace
    ones of those names.  Words are what white space of ASCII separates; null
    has none.
    """
    if times < 2:
        raise ValueError("a run has at least two periods")

    def make(texts: pa.Array) -> list[pa.Array]:
        row, word, split = _words(texts)
        letter = pc.dictionary_encode(word).indices.to_numpy().astype(np.int64)
        start, length, period = _runs(row, letter, words, times)
        of = row[start]
        counts = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(texts)))])
        first = split[of]
        found = pa.StructArray.from_arrays([pa.array(x) for x in (start - first, length, period)], ["start", "length", "period"])
        change = np.zeros(len(letter) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        kept = np.cumsum(change[:-1]) == 0
        bounds = np.concatenate([[0], np.cumsum(kept)])[split]
        left = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), word.filter(pa.array(kept)))
        return [pa.ListArray.from_arrays(pa.array(counts, pa.int32()), found), pc.binary_join(left, " ")]

    return with_text_columns(docs, "text", make, {"runs": "array<struct<start:bigint,length:bigint,period:bigint>>", "collapsed": "string"})


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """For each word its text and itself, and for each text, with the end, where its words begin."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    word = lists.flatten()
    row = pc.list_parent_indices(lists).to_numpy().astype(np.int64)
    real = pc.not_equal(word, "")  # white space at the beginning or end leaves an empty one
    row, word = row[real.to_numpy(False)], word.filter(real)
    return row, word, np.searchsorted(row, np.arange(len(texts) + 1))


def _runs(row, letter, words, times) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    begin, end = _stretches(row, letter, times)
    if not len(begin):
        return (np.zeros(0, np.int64),) * 3
    # All stretches as one sequence, with a word of its own before, between and after them.
    size = end - begin
    at = np.cumsum(size + 1) - size
    place = np.zeros(size.sum() + len(size) + 1, np.int64)
    inside = np.repeat(begin - at, size) + (spot := np.repeat(at - np.cumsum(size) + size, size) + np.arange(size.sum()))
    place[spot] = inside
    text = np.zeros(len(place), np.int64)
    text[spot] = np.unique(letter[inside], return_inverse=True)[1] + 1
    start, length, period = repetitions(text, int(size.max()))
    long = (length >= words) & (length >= times * period)
    return place[start[long]], length[long], period[long]


def _stretches(row, letter, times) -> tuple[np.ndarray, np.ndarray]:
    """Where runs may be, as beginnings and ends that don't overlap.

    From its second period on, each word of a run comes again after at most one
    period.  So in each stretch of such words, none may be farther from its last
    occurrence than the stretch is long, divided by ``times - 1``.
    """
    order = np.lexsort((letter, row))
    same = (letter[order[1:]] == letter[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    ago = np.zeros(len(letter), np.int64)
    ago[order[1:][same]] = (order[1:] - order[:-1])[same]
    at = np.flatnonzero(ago)
    while True:
        new = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(row[at], prepend=-1) != 0))
        size = np.diff(np.append(new, len(at)))
        keep = ago[at] * (times - 1) <= np.repeat(size, size)
        if keep.all():
            break
        at = at[keep]
    if not len(at):
        return at, at
    end = at[new] + size
    begin = np.maximum(at[new] - size // (times - 1), np.searchsorted(row, row[at[new]]))
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.maximum.accumulate(end[order])
    apart = np.concatenate([[True], begin[1:] >= end[:-1]])
    last = np.append(np.flatnonzero(apart)[1:], len(begin)) - 1
    return begin[apart], end[last]


def repetitions(text: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs of at least two periods, by start and period.

    ``text`` holds numbers; each 0 is different from all else and stands at
    least at both ends, and between two of them lie at most ``longest`` others.
    """
    backwards = np.where(text > 0, text.max() + 1 - text, 0)
    place = np.tile(np.arange(len(text)), 2)
    period = np.concatenate([lyndon_lengths(text.tolist()), lyndon_lengths(backwards.tolist())])
    again = (text[place] > 0) & (place + period < len(text))
    again[again] = text[place[again]] == text[(place + period)[again]]
    pairs = np.unique(np.stack([place[again], period[again]]), axis=1)
    place, period = pairs[0], pairs[1]
    names = _names(text, longest)
    after = _common(names, place, place + period, forward=True)
    before = _common(names, place, place + period, forward=False)
    runs = np.stack([place - before, period, before + period + after])[:, before + after >= period]
    start, period, length = np.unique(runs, axis=1)
    return start, length, period


def lyndon_lengths(text: list[int]) -> np.ndarray:
    """The length of the longest Lyndon word from each place on.

    Places are grouped by the Lyndon word known so far, at first one letter.
    From the greatest group down, each group's word is appended to that of the
    nearest place to the left in a smaller group, as often as it follows there,
    and the places so extended form groups of their own right above their old.
    """
    n = len(text)
    length, group, left, done = [1] * n, text[:], list(range(-1, n - 1)), [False] * n
    members: dict[int, list[int]] = {}
    for i, letter in enumerate(text):
        members.setdefault(letter, []).append(i)
    order = sorted(members)
    below = dict(zip(order, [None, *order]))
    above = dict(zip(order, [*order[1:], None]))
    fresh = order[-1] + 1 if order else 0
    current = order[-1] if order else None
    while current is not None:
        own = [i for i in members.pop(current) if group[i] == current]
        for i in own:
            done[i] = True
        follows: dict[int, int] = {}
        for i in own:
            p = left[i]
            while p >= 0 and done[p]:
                p = left[p]
            left[i] = p
            if p >= 0:
                follows[p] = follows.get(p, 0) + 1
        if follows:
            size = length[own[0]]
            moved: dict[tuple[int, int], list[int]] = {}
            for p, times in follows.items():
                length[p] += times * size
                moved.setdefault((times, group[p]), []).append(p)
            for times, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
                places = moved[times, old]
                higher = above[old]
                below[fresh], above[fresh], above[old], below[higher] = old, higher, fresh, fresh
                for p in places:
                    group[p] = fresh
                members[fresh] = places
                fresh += 1
        current = below[current]
    return np.array(length, np.int64)


def _names(text: np.ndarray, longest: int) -> list[np.ndarray]:
    """For 1, 2, 4 and so on words from each place, a number that only equal ones share."""
    name = np.where(text > 0, text, -np.arange(1, len(text) + 1))
    names, width = [name], 1
    while width * 2 <= longest:
        low = name.min()
        right = np.append(name[width:], np.full(width, low)) - low
        joined = (name - low) * (right.max() + 1) + right
        name = np.unique(joined, return_inverse=True)[1]
        name[len(text) - 2 * width + 1 :] = -np.arange(1, 2 * width)  # those that would reach past the end
        names.append(name)
        width *= 2
    return names


def _common(names: list[np.ndarray], one: np.ndarray, other: np.ndarray, forward: bool) -> np.ndarray:
    """How many words are equal from ``one`` and ``other`` on, or before them."""
    out = np.zeros(len(one), np.int64)
    for k in reversed(range(len(names))):
        width = 1 << k
        # Equal halves of a longest match may both have this width.
        for _ in range(2):
            shift = out if forward else -out - width
            a, b = one + shift, other + shift
            fits = (a >= 0) & (b < len(names[k]))
            equal = np.zeros(len(one), bool)
            equal[fits] = names[k][a[fits]] == names[k][b[fits]]
            out[equal] += width
    return out
