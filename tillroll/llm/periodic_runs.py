"""Find passages that repeat themselves: runs of words with a period.

A run is a stretch of consecutive words in which words ``period`` apart are the
same, at least ``min_length`` words and two periods long, and which no
neighbouring word extends. Its period is the smallest one.

Runs are found by catchers on completed blocks of 2, 4, 8, ... words. A block
of B words catches squares with periods from 2B to under 4B: as each later word
is appended, the last B words are compared, by hash, with the two blocks of that
size which lie such a period back. Any square of these periods holds a whole
block in its first half, so none escapes. Where a block returns, the comparison
goes on word by word to both sides; a new square either joins a run that is
already known or opens one. A text of n words takes time in proportion to
n log n. Numpy takes this step for all words of a group of texts at once.

Periods under 4 need no blocks of their own: a run of 12 words with such a
period also has a period of 4 to 7.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LENGTH = 12
RUNS_TYPE = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
#: Texts are searched together up to about so many bytes; a longer one alone.
_GROUP_BYTES = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * _MULTIPLIER
    return values ^ (values >> np.uint64(31))


def _returned_blocks(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a block of this size comes again two to four sizes later: the places and the periods.

    hashes[i] is that of the words i to i + size - 1.
    """
    rows = -(-len(hashes) // size)
    table = np.zeros(rows * size, np.uint64)
    table[: len(hashes)] = hashes
    table = table.reshape(rows, size)
    places, periods = [], []
    for back in (2, 3):
        row, column = np.nonzero(table[back:] == table[:-back, :1])
        places.append((row + back) * size + column)
        periods.append(back * size + column)
    place, period = np.concatenate(places), np.concatenate(periods)
    inside = place < len(hashes)
    return place[inside], period[inside]


def _same_after(words: np.ndarray, at: int, period: int) -> int:
    """The first place from at on whose word differs from the one a period before."""
    step = 16
    while at < len(words):
        differ = words[at : at + step] != words[at - period : min(at + step, len(words)) - period]
        if differ.any():
            return at + int(differ.argmax())
        at += len(differ)
        step *= 4
    return at


def _same_before(words: np.ndarray, at: int, period: int) -> int:
    """The first place from which on all words up to at equal those a period before."""
    step = 16
    while at > period:
        low = max(period, at - step)
        differ = words[low:at] != words[low - period : at - period]
        if differ.any():
            return at - int(differ[::-1].argmax())
        at = low
        step *= 4
    return at


def find_runs(words: np.ndarray, longest: int | None = None, min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in an array of word numbers, by start and period.

    longest is the length of the longest text in it, if it holds several.
    min_length must be 12 or more.
    """
    if min_length < MIN_LENGTH:
        raise ValueError(f"min_length must be at least {MIN_LENGTH}")
    longest = len(words) if longest is None else longest
    found: dict[tuple[int, int], int] = {}  # start and end, smallest period
    half, size = _mixed(words.astype(np.uint64) + np.uint64(1)), 2
    while 4 * size <= max(longest, min_length) and len(half) > size // 2:
        hashes = _mixed(half[: -(size // 2)] + (half[size // 2 :] ^ np.uint64(size)) * _MULTIPLIER)
        place, period = _returned_blocks(hashes, size)
        # A square goes on for half a block at least, before or after the block that returned.
        after, before = place + size, place - size // 2
        goes_on = (after < len(half)) & (half[np.minimum(after, len(half) - 1)] == half[np.minimum(after, len(half) - 1) - period])
        goes_on |= (before >= period) & (half[before] == half[np.maximum(before - period, 0)])
        place, period = place[goes_on], period[goes_on]
        order = np.argsort(place, kind="stable")
        place, period = place[order], period[order]
        fresh = np.ones(len(place), bool)
        for (start, end), known in found.items():  # squares that belong to runs of shorter periods
            if end - start >= 4 * size:
                low, high = np.searchsorted(place, (start, end - size + 1))
                fresh[low:high] &= (period[low:high] % known != 0) | (place[low:high] - period[low:high] < start)
        keys = np.sort(period[fresh] * len(words) + place[fresh])
        at = 0
        while at < len(keys):
            q, i = divmod(int(keys[at]), len(words))
            end = _same_after(words, i, q)
            start = _same_before(words, i, q) - q
            if end - start >= max(min_length, 2 * q) and (start, end) not in found:  # the shortest period comes first, but for 1 to 3
                found[start, end] = next((p for p in (1, 2, 3) if q < 8 and (words[start + p : end] == words[start : end - p]).all()), q)
            at = max(at + 1, int(np.searchsorted(keys, q * len(words) + end)))
        half, size = hashes, size * 2
    return sorted((start, end - start, q) for (start, end), q in found.items())


def _groups(texts: list[bytes]):
    """Neighbouring texts, so many together that their size is worth a search."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > _GROUP_BYTES:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _search(texts: list[bytes], min_length: int) -> list[tuple[list[tuple[int, int, int]], bytes]]:
    """Runs and collapsed text of each text; words of different texts never match."""
    numbers: dict[bytes, int] = {}
    counter = count()
    split = [text.split() for text in texts]  # of bytes: ASCII white space
    starts, joined = [], []
    for words in split:
        starts.append(len(joined))
        joined += [n if (n := numbers.get(w)) is not None else numbers.setdefault(w, next(counter)) for w in words]
        joined.append(next(counter))  # a number of its own ends each text
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    found = find_runs(np.array(joined, np.int64), max(map(len, split)), min_length)
    for (start, length, period), text in zip(found, np.searchsorted(starts, [r[0] for r in found], "right") - 1):
        runs[text].append((start - starts[text], length, period))
    result = []
    for words, its in zip(split, runs):
        if its:
            kept = np.ones(len(words), bool)
            for start, length, period in its:
                kept[start + period : start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        result.append((its, b" ".join(words)))
    return result


def periodic_runs(text: Column, min_length: int = MIN_LENGTH) -> Column:
    """The runs of a text, and the text without their repetitions.

    Words are separated by ASCII white space and numbered from 0. runs are in
    the order of start, then period. collapsed joins by one space the words
    that no run holds after its first period. Null, empty and blank texts have
    no runs and an empty collapsed text.
    """

    @F.arrow_udf(RUNS_TYPE)
    def runs_of(texts: pa.Array) -> pa.Array:
        found = [one for group in _groups([t or b"" for t in texts.cast(pa.binary()).to_pylist()]) for one in _search(group, min_length)]
        flat = [run for runs, _ in found for run in runs]
        fields = [pa.array([run[k] for run in flat], pa.int64()) for k in range(3)]
        offsets = pa.array(np.cumsum([0, *(len(runs) for runs, _ in found)]).astype(np.int32))
        lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        return pa.StructArray.from_arrays([lists, pa.array([c for _, c in found], pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return runs_of(text)
