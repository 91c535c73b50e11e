"""Remove passages that also stand in an earlier document.

A byte goes if a string of ``min_bytes`` bytes covers it that starts in a
document with a smaller id too. Such strings are found on suffix arrays:
starting from the prefixes compared while sorting, all intervals of suffixes that
share a prefix are extended backwards by one character at a time through the
Burrows-Wheeler transform, breadth first, so common prefixes come up by increasing
length, and the search stops at min_bytes. The suffixes still together then share
a string.

No task needs a suffix array of everything. Every string holds an anchor: of
the shorter strings in it, the one with the least hash. Equal strings have equal
anchors, so neighbouring strings with one anchor are kept together as a piece
of text, and pieces are brought together by anchor. Documents are dealt into
chunks, and each chunk asks twice:

1. which of its anchors occur in several documents: only their pieces matter;
2. which strings of its pieces start in an earlier document: the suffix arrays
   tell.

A chunk sends each anchor and each distinct piece once, however many of its
documents share it. Pieces of an anchor that very many documents share are cut
into single strings, which spread over all suffix arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_BYTES = 50
#: Text bytes of a chunk, and of the pieces for one suffix array, about.
CHUNK_BYTES = 4 << 20
#: Text bytes whose anchors are counted together.
COUNT_BYTES = 64 << 20
#: Pieces of an anchor in so many documents are cut into single strings.
COMMON = 20_000
ANCHOR_BYTES = 16

_END = b"\xff"  # never part of UTF-8
_NO_ID = np.iinfo(np.int64).max
_RESULT = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def _words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as numbers."""
    return np.ndarray((max(0, len(data) - 7),), "<u8", np.ascontiguousarray(data), strides=(1,))


def _share(keys: np.ndarray, shares: int) -> np.ndarray:
    """Which of so many equal ranges a 64-bit key falls into."""
    return ((keys >> np.uint64(32)) * np.uint64(shares)) >> np.uint64(32)


def anchors_of(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """For each string of min_bytes, by its start, the least hash of the strings of ANCHOR_BYTES in it."""
    words = _words_at(data)
    least = _mixed(_mixed(words[:-8]) + words[8:])
    width, span = min_bytes - ANCHOR_BYTES + 1, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least


@dataclass
class Pieces:
    """Stretches of a chunk's strings with one anchor: first start, number of strings, anchor and document."""

    start: np.ndarray
    strings: np.ndarray
    anchor: np.ndarray
    document: np.ndarray


class Chunk:
    """Some documents, in the order of their ids, as one text."""

    def __init__(self, table: pa.Table, min_bytes: int):
        ids = [_NO_ID if i is None else i for i in table["doc_id"].to_pylist()]
        rows = sorted(zip(ids, (t or b"" for t in table["text"].cast(pa.binary()).to_pylist())))
        self.min_bytes = min_bytes
        self.ids = np.array([i for i, _ in rows], np.int64)
        self.text = _END.join([t for _, t in rows]) + _END
        self.data = np.frombuffer(self.text, np.uint8)
        self.ends = np.cumsum([len(t) + 1 for _, t in rows]) - 1
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])

    def pieces(self) -> Pieces:
        n = len(self.data) - self.min_bytes + 1
        if n < 1:
            return Pieces(*(np.empty(0, kind) for kind in (np.int64, np.int64, np.uint64, np.int64)))
        anchors = anchors_of(self.data, self.min_bytes)
        across = np.bincount(np.maximum(self.ends - self.min_bytes + 1, 0).clip(max=n), minlength=n + 1) - np.bincount((self.ends + 1).clip(max=n), minlength=n + 1)
        inside = np.cumsum(across[:n]) == 0
        cuts = np.flatnonzero((anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])) + 1
        start = np.concatenate([[0], cuts])
        strings = np.diff(start, append=n)
        whole = inside[start]
        start, strings = start[whole], strings[whole]
        return Pieces(start, strings, _mixed(anchors[start]), np.searchsorted(self.starts, start, "right") - 1)

    def single_strings(self, pieces: Pieces) -> Pieces:
        """The same strings, each a piece of its own with a hash of itself as its anchor."""
        begin = np.repeat(pieces.start - np.cumsum(pieces.strings) + pieces.strings, pieces.strings) + np.arange(pieces.strings.sum())
        words, anchor = _words_at(self.data), np.zeros(len(begin), np.uint64)
        for offset in [*range(0, self.min_bytes - 8, 8), self.min_bytes - 8]:
            anchor = _mixed(anchor + words[begin + offset])
        return Pieces(begin, np.ones(len(begin), np.int64), anchor, np.repeat(pieces.document, pieces.strings))

    def shared_pieces(self, pieces: Pieces, known: np.ndarray, flags: np.ndarray) -> tuple[Pieces, np.ndarray, np.ndarray]:
        """Pieces whose anchor is in several documents, the number of each one's text, and where each text comes first."""
        flag = flags[np.searchsorted(known, pieces.anchor)]
        some, common = (Pieces(*(v[flag == f] for v in vars(pieces).values())) for f in (1, 2))
        joined = Pieces(*(np.concatenate(both) for both in zip(vars(some).values(), vars(self.single_strings(common)).values())))
        order = np.argsort(joined.start, kind="stable")
        joined = Pieces(*(v[order] for v in vars(joined).values()))
        numbers: dict[bytes, int] = {}
        ends = (joined.start + joined.strings + self.min_bytes - 1).tolist()
        number = np.array([numbers.setdefault(self.text[a:b], len(numbers)) for a, b in zip(joined.start.tolist(), ends)], np.int64)
        return joined, number, np.unique(number, return_index=True)[1]


def sorted_suffixes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The starts of all suffixes, in their order: sorted by 8 bytes, then by twice as many as long as some are equal.

    Also, for the most bytes up to length that were compared on the way, whether
    each suffix shares fewer with the one before, and that number of bytes.
    """
    n = len(data)
    keys = np.ndarray((n,), ">u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)).astype(np.uint64)
    order = np.argsort(keys)
    rows, sorted_keys, rank = np.arange(n), keys[order], np.empty(n + 1, np.int64)
    rank[n] = -1
    first = data[order]
    apart, shared = np.concatenate([[True], first[1:] != first[:-1]]), 1
    suffixes, compared = order, 8
    while True:
        new = np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
        if compared <= length:
            apart[rows], shared = new, compared
        rank[suffixes] = np.maximum.accumulate(np.where(new, rows, 0))
        equal = ~new
        equal[:-1] |= equal[1:]
        rows = rows[equal]
        if not len(rows):
            break
        suffixes = order[rows]
        keys = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + compared, n)] + 1
        by_key = np.argsort(keys)
        suffixes, sorted_keys = suffixes[by_key], keys[by_key]
        order[rows] = suffixes
        compared *= 2
    short = order > n - shared  # the text ends before so many bytes
    apart |= short
    apart[1:] |= short[:-1]
    return order, apart, shared


def suffix_order(data: np.ndarray) -> np.ndarray:
    """The starts of all suffixes, in their order."""
    return sorted_suffixes(data, 0)[0]


def shared_strings(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and for each whether it shares fewer than length bytes with the one before.

    Suffixes are given by their starts; the first is the empty one.
    """
    order, apart, shared = sorted_suffixes(data, length)
    order, new = np.concatenate([[len(data)], order]), np.concatenate([[True], apart])
    transform = np.where(order > 0, data[order - 1].astype(np.uint16) + 1, 0).astype(np.uint16)
    shorter = np.argsort(transform, kind="stable")  # for each suffix, the row of the one without its first character
    together = np.flatnonzero(~new)  # suffixes that share as many characters as were looked at with the one before
    here, before = shorter[together], shorter[together - 1]
    for _ in range(length - shared):
        interval = np.cumsum(new, dtype=np.int32)
        still = interval[here] == interval[before]
        new[together[~still]] = True
        together, here, before = together[still], here[still], before[still]
    return order, new


def _spread(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count in turn."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _stretches(marks: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of stretches of true marks; none goes on across a break."""
    opens, closes = marks.copy(), marks.copy()
    opens[1:] &= ~marks[:-1] | breaks[1:]
    closes[:-1] &= ~marks[1:] | breaks[1:]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def earlier_strings(texts: list[bytes], ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings of length bytes in the texts that are in a text with a smaller id too: text number, first and last start + 1."""
    numbers: dict[bytes, int] = {}
    number = np.array([numbers.setdefault(t, len(numbers)) for t in texts], np.int64)
    least = np.full(len(numbers), _NO_ID)
    np.minimum.at(least, number, ids)
    sizes = np.fromiter(map(len, numbers), np.int64, len(numbers))
    order, new = shared_strings(np.frombuffer(_END.join(numbers) + _END, np.uint8), length)
    owner = np.append(np.repeat(least, sizes + 1), _NO_ID)[order]
    smallest = np.empty(len(order), np.int64)
    smallest[order] = np.minimum.reduceat(owner, np.flatnonzero(new))[np.cumsum(new) - 1]
    begins = np.cumsum(sizes + 1) - sizes - 1
    strings = sizes[number] - length + 1
    offset, text = _spread(strings), np.repeat(np.arange(len(texts)), strings)
    opens, closes = _stretches(smallest[begins[number][text] + offset] < ids[text], offset == 0)
    return text[opens], offset[opens], offset[closes - 1] + 1


def without_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES, chunk_bytes: int = CHUNK_BYTES, common: int = COMMON) -> DataFrame:
    """doc_id, n_bytes, spans (the byte ranges that go) and kept (the bytes that stay, joined) of each document.

    docs needs doc_id, a whole number, and text; other columns are not read.
    Texts are compared as UTF-8 bytes, as they were given: a string counts even
    where it goes itself. Rows without an id come after all others; rows with
    the same id don't affect each other. A null text is an empty one. Fully
    equal rows share a chunk. An empty table gives an empty one.
    """
    if min_bytes < 2 * ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * ANCHOR_BYTES}")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, counts, arrays = (max(1, -(-total // size)) for size in (chunk_bytes, max(chunk_bytes, COUNT_BYTES), max(1, chunk_bytes // 2)))
    dealt = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"), F.col("doc_id").cast("long").alias("doc_id"), "text").groupBy("chunk")

    def ask_counts(key: tuple, table: pa.Table) -> pa.Table:
        pieces = Chunk(table, min_bytes).pieces()
        known, which = np.unique(pieces.anchor, return_inverse=True)
        pairs = np.unique(which * table.num_rows + pieces.document)
        documents = np.bincount(pairs // table.num_rows, minlength=len(known)).clip(max=65_535).astype(np.uint16)
        cuts = np.searchsorted(_share(known, counts), np.arange(counts + 1))
        parts = [(n, a, b) for n, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.table(
            {
                "part": pa.array([n for n, _, _ in parts], pa.int64()),
                "chunk": pa.array([key[0].as_py()] * len(parts), pa.int64()),
                "anchors": pa.array([known[a:b].astype(np.uint32).tobytes() for _, a, b in parts], pa.binary()),
                "documents": pa.array([documents[a:b].tobytes() for _, a, b in parts], pa.binary()),
            }
        )

    def count_anchors(key: tuple, table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(a, np.uint32) for a in table["anchors"].to_pylist()]
        documents = np.frombuffer(b"".join(table["documents"].to_pylist()), np.uint16)
        known, which = np.unique(np.concatenate(asked), return_inverse=True)
        found = np.bincount(which, documents, len(known))[which]
        flags = (found > 1).astype(np.uint8) + (found >= common)
        answers = [f.tobytes() for f in np.split(flags, np.cumsum([len(a) for a in asked])[:-1])]
        return pa.table({"chunk": table["chunk"], "part": table["part"], "flags": pa.array(answers, pa.binary()), "strings": pa.nulls(len(answers), pa.binary())})

    def shared(table: pa.Table, answers: pa.Table):
        """The chunk, its pieces that matter, their numbers, first places and suffix arrays."""
        chunk = Chunk(table, min_bytes)
        pieces = chunk.pieces()
        told = answers.filter(answers["flags"].is_valid()).sort_by("part")
        flags = np.frombuffer(b"".join(told["flags"].to_pylist()), np.uint8)
        pieces, number, first = chunk.shared_pieces(pieces, np.unique(pieces.anchor), flags)
        return chunk, pieces, number, first, _share(_mixed(pieces.anchor[first]), arrays).astype(np.int64)

    def ask_strings(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        rows = []
        if table.num_rows and answers.num_rows:
            chunk, pieces, _, first, array = shared(table, answers)
            ends = pieces.start + pieces.strings + min_bytes - 1
            ids = chunk.ids[pieces.document]
            order = np.argsort(array, kind="stable")
            at, array = first[order], array[order]
            texts = [chunk.text[a:b] for a, b in zip(pieces.start[at].tolist(), ends[at].tolist())]
            ids = ids[at]
            begins = np.flatnonzero(np.diff(array, prepend=-1))
            for part, a, b in zip(array[begins].tolist(), begins.tolist(), [*begins[1:].tolist(), len(array)]):
                rows.append((part, key[0].as_py(), _END.join(texts[a:b]), ids[a:b].tobytes()))
        kinds = {"part": pa.int64(), "chunk": pa.int64(), "texts": pa.binary(), "ids": pa.binary()}
        return pa.table({name: pa.array([r[k] for r in rows], kind) for k, (name, kind) in enumerate(kinds.items())})

    def find_strings(key: tuple, table: pa.Table) -> pa.Table:
        texts = [t.split(_END) for t in table["texts"].to_pylist()]
        ids = np.frombuffer(b"".join(table["ids"].to_pylist()), np.int64)
        found = np.stack(earlier_strings([t for row in texts for t in row], ids, min_bytes), 1).astype(np.int32)
        begins = np.cumsum([0, *map(len, texts)])
        cuts = np.searchsorted(np.ascontiguousarray(found[:, 0]), begins)
        found[:, 0] -= np.repeat(begins[:-1], np.diff(cuts)).astype(np.int32)  # numbered within each chunk's texts
        answers = [found[a:b].tobytes() for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
        return pa.table({"chunk": table["chunk"], "part": table["part"], "flags": pa.nulls(len(answers), pa.binary()), "strings": pa.array(answers, pa.binary())})

    def remove(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(table, min_bytes)
        change = np.zeros(len(chunk.data) + 1, np.int64)
        if answers.num_rows:
            _, pieces, number, first, array = shared(table, answers)
            ids = chunk.ids[pieces.document]
            again = ids > ids[first][number]  # an earlier document of the chunk has the whole piece
            told = answers.filter(answers["strings"].is_valid())
            strings = told["strings"].to_pylist()
            text, low, high = np.frombuffer(b"".join(strings), np.int32).reshape(-1, 3).T.astype(np.int64)
            by_array = np.argsort(array, kind="stable")
            before = np.searchsorted(array[by_array], told["part"].to_numpy())  # texts of the chunk in earlier suffix arrays
            text = by_array[np.repeat(before, [len(s) // 12 for s in strings]) + text]
            by_text, begin = np.argsort(number, kind="stable"), np.searchsorted(np.sort(number), np.arange(len(first) + 1))
            times = begin[text + 1] - begin[text]
            at = pieces.start[by_text[np.repeat(begin[text], times) + _spread(times)]]
            starts = np.concatenate([pieces.start[again], at + np.repeat(low, times)])
            ends = np.concatenate([(pieces.start + pieces.strings)[again], at + np.repeat(high, times)])
            change += np.bincount(starts, minlength=len(change)) - np.bincount(ends + min_bytes - 1, minlength=len(change))
        goes = np.cumsum(change[:-1]) > 0
        opens, closes = _stretches(goes, np.zeros(len(goes), bool))
        document = np.searchsorted(chunk.starts, opens, "right") - 1
        fields = [pa.array(v - chunk.starts[document]) for v in (opens, closes)]
        offsets = np.searchsorted(document, np.arange(len(chunk.ids) + 1)).astype(np.int32)
        kept = [chunk.data[a:b][~goes[a:b]].tobytes() if m > n else chunk.text[a:b] for a, b, n, m in zip(chunk.starts, chunk.ends, offsets, offsets[1:])]
        return pa.table(
            {
                "doc_id": pa.array(chunk.ids, mask=chunk.ids == _NO_ID),
                "n_bytes": pa.array(chunk.ends - chunk.starts),
                "spans": pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "end"])),
                "kept": pa.array(kept, pa.binary()),
            }
        )

    answer = "chunk long, part long, flags binary, strings binary"
    flags = dealt.applyInArrow(ask_counts, "part long, chunk long, anchors binary, documents binary").groupBy("part").applyInArrow(count_anchors, answer)
    asked = dealt.cogroup(flags.groupBy("chunk")).applyInArrow(ask_strings, "part long, chunk long, texts binary, ids binary")
    strings = asked.groupBy("part").applyInArrow(find_strings, answer)
    return dealt.cogroup(flags.unionByName(strings).groupBy("chunk")).applyInArrow(remove, _RESULT)
