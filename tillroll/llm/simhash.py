"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority vote of that bit in the hashes
of the text's shingles. Documents whose fingerprints differ in few bits are
linked, and linked documents form groups.

The search for links follows the general pigeonhole principle. The bits are
dealt to parts, with correlated bits in the same part, so that the parts say
different things about a fingerprint. If two fingerprints differ in at most d
bits and the parts have thresholds that add up to d - parts + 1, then in some
part they differ by no more than its threshold. Each fingerprint gets its own
thresholds, -1 (don't look), 0, 1 or 2, by dynamic programming over the number
of candidates that each choice would bring, which follows from a count of all
part values. It then looks up its part values, altered in that many bits, and
every candidate is verified on all 64 bits.

A part value that very many fingerprints share is looked up with a second
pigeonhole step: the other bits fall into ``distance + 1`` slices, of which a
true pair shares at least one whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected
from tillroll.llm.shared import free_name, staged

SHINGLE_WORDS = 3
MOST_BITS = 3
PARTS = 4
#: Fingerprints with one part value from which on the second step is taken.
CROWD = 2_000
#: What sending one lookup costs, in comparisons of candidates.
LOOKUP_COST = 50
_SEED = 42
_BITS = 64
_SPREAD = (0x1E3779B97F4A7C15, 0x3F58476D1CE4E5B9)
_HASHES_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 22
_LOOKUP = "place long, fingerprint long, asks boolean, answers boolean"


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; 0 for null or a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # of bytes: A-Z, and ASCII white space
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    votes = np.zeros(_BITS, np.int64)
    for k in range(0, len(hashes), _HASHES_AT_ONCE):
        votes += np.unpackbits(hashes[k : k + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit integer, never null."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


def _by_batch(work: Callable[[np.ndarray], dict]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(work(batch.column(0).to_numpy().view(np.uint64)))

    return run


def bit_parts(fingerprints: DataFrame, parts: int = PARTS) -> list[list[int]]:
    """The 64 bits dealt to equal parts, correlated bits together.

    Reads all fingerprints; what reaches the driver is one 64 x 64 table of
    how often two bits are both set.
    """

    def both_set(values: np.ndarray) -> dict:
        bits = (values[:, None] >> np.arange(_BITS, dtype=np.uint64) & np.uint64(1)).astype(np.float32)
        return {"cell": np.arange(_BITS * _BITS), "together": np.rint(bits.T @ bits).astype(np.int64).ravel()}

    counts = fingerprints.mapInArrow(_by_batch(both_set), "cell long, together long").groupBy("cell").agg(F.sum("together"))
    together = np.zeros(_BITS * _BITS)
    for cell, count in counts.collect():
        together[cell] = count
    together = together.reshape(_BITS, _BITS)
    n, single = fingerprints.count(), together.diagonal()
    spread = np.sqrt(np.maximum(single * (n - single), 1e-9))
    likeness = np.abs(n * together - np.outer(single, single)) / np.outer(spread, spread)
    free, dealt = set(range(_BITS)), []
    for k in range(parts):
        part = [min(free)]
        free.remove(part[0])
        while len(part) < (_BITS * (k + 1)) // parts - (_BITS * k) // parts:
            part.append(max(sorted(free), key=lambda b: likeness[b, part].sum()))
            free.remove(part[-1])
        dealt.append(sorted(part))
    return dealt


def part_values(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    """The given bits of each fingerprint, packed into an integer."""
    found = np.zeros(len(fingerprints), np.int64)
    for k, b in enumerate(bits):
        found |= (fingerprints >> np.uint64(b) & np.uint64(1)).astype(np.int64) << k
    return found


def alterations(width: int, most: int) -> list[int]:
    """What to flip in a part value to get all values that differ in exactly ``most`` bits."""
    return [sum(1 << b for b in flips) for flips in combinations(range(width), most)]


def part_sizes(fingerprints: DataFrame, parts: list[list[int]]) -> list[np.ndarray]:
    """For each part, how many fingerprints have each of its values: at most parts x 65,536 counts."""

    def tally(values: np.ndarray) -> dict:
        keys, counts = np.unique(np.concatenate([k << 32 | part_values(values, bits) for k, bits in enumerate(parts)]), return_counts=True)
        return {"key": keys, "count": counts}

    found = fingerprints.mapInArrow(_by_batch(tally), "key long, count long").groupBy("key").agg(F.sum("count").alias("count")).toArrow()
    keys, counts = found["key"].to_numpy(), found["count"].to_numpy()
    sizes = [np.zeros(1 << len(bits), np.int64) for bits in parts]
    for k, table in enumerate(sizes):
        own = keys >> 32 == k
        table[keys[own] & 0xFFFFFFFF] = counts[own]
    return sizes


def allocate(costs: list[np.ndarray], total: int) -> np.ndarray:
    """The cheapest thresholds of each fingerprint, one column per part, that add up to total.

    costs has for each part a table: a row for each threshold from -1 on, a
    column for each fingerprint.
    """
    n = costs[0].shape[1]
    lowest, span = -len(costs), total + 2 * len(costs) + 1
    best = np.full((span, n), np.inf)  # by the sum so far, less the lowest
    best[-lowest] = 0
    choices = []
    for table in costs:
        options = np.full((len(table), span, n), np.inf)
        for t in range(len(table)):
            step = t - 1
            to, frm = slice(max(step, 0), span + min(step, 0)), slice(max(-step, 0), span - max(step, 0))
            options[t, to] = best[frm] + table[t]
        choices.append(options.argmin(0))
        best = options.min(0)
    at, chosen = np.full(n, total - lowest), np.empty((n, len(costs)), np.int64)
    for k in reversed(range(len(costs))):
        chosen[:, k] = choices[k][at, np.arange(n)] - 1
        at -= chosen[:, k]
    return chosen


def lookups(parts: list[list[int]], sizes: list[np.ndarray], distance: int, crowd: int) -> Callable[[np.ndarray], dict]:
    """A function from fingerprints to the places where each asks for candidates and answers as one."""
    most = min(distance, 2)
    flips = [[alterations(len(bits), t) for t in range(most + 1)] for bits in parts]
    price = []
    for table, by_count in zip(sizes, flips):
        values, rows = np.arange(len(table)), [np.zeros(len(table))]
        for t, changes in enumerate(by_count):
            # a lookup of the value itself is free: the fingerprint answers there anyway
            rows.append(rows[-1] + sum(table[values ^ c].astype(float) for c in changes) + LOOKUP_COST * len(changes) * (t > 0))
        price.append(np.stack(rows))
    slices = [np.array_split(np.array([b for b in range(_BITS) if b not in bits]), distance + 1) for bits in parts]

    def places(values: np.ndarray) -> dict:
        own = [part_values(values, bits) for bits in parts]
        thresholds = allocate([table[:, v] for table, v in zip(price, own)], distance - len(parts) + 1)
        found = []
        for k, v in enumerate(own):
            for t, changes in enumerate(flips[k]):
                asking = thresholds[:, k] >= t
                for change in changes:
                    rows = np.arange(len(v)) if change == 0 else np.flatnonzero(asking & (sizes[k][v ^ change] > 0))
                    at = v[rows] ^ change
                    crowded = sizes[k][at] > crowd
                    place = k << 32 | at
                    found.append((place[~crowded], rows[~crowded], asking[rows[~crowded]], change == 0))
                    if crowded.any():
                        for j, bits in enumerate(slices[k]):
                            rest = part_values(values[rows[crowded]], bits.tolist())
                            mixed = (place[crowded] * _SPREAD[0] + rest) * _SPREAD[1] + j  # wraps; two places that meet only cost comparisons
                            found.append((mixed, rows[crowded], asking[rows[crowded]], change == 0))
        place, rows, asks = (np.concatenate([f[i] for f in found]) for i in range(3))
        answers = np.concatenate([np.full(len(f[0]), f[3]) for f in found])
        return {"place": place, "fingerprint": values[rows].view(np.int64), "asks": asks, "answers": answers}

    return places


def verified(distance: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from lookups, sorted by place, to links between close fingerprints.

    A place with few fingerprints yields every link. In a larger one, a
    fingerprint that is linked already is not linked again, which keeps the
    groups as they are and the links fewer than the fingerprints.
    """

    def small(place: np.ndarray, prints: np.ndarray, asks: np.ndarray, answers: np.ndarray) -> Iterator[tuple]:
        rows, apart = np.arange(len(place) - 1), 1
        while len(rows):
            rows = rows[rows + apart < len(place)]
            rows = rows[place[rows] == place[rows + apart]]
            for k in range(0, len(rows), _PAIRS_AT_ONCE):
                a = rows[k : k + _PAIRS_AT_ONCE]
                b = a + apart
                near = (np.bitwise_count(prints[a] ^ prints[b]) <= distance) & (asks[a] & answers[b] | answers[a] & asks[b]) & (prints[a] != prints[b])
                yield prints[a[near]], prints[b[near]]
            apart += 1

    def large(prints: np.ndarray) -> Iterator[tuple]:
        rest = np.unique(prints)
        reached = rest[:0]
        while len(rest) or len(reached):
            if not len(reached):
                reached, rest = rest[:1], rest[1:]
            at, reached = reached[0], reached[1:]
            near = np.bitwise_count(rest ^ at) <= distance
            yield np.full(near.sum(), at), rest[near]
            reached, rest = np.concatenate([reached, rest[near]]), rest[~near]

    def links(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        place, prints = columns[0], columns[1].view(np.uint64)
        starts = np.flatnonzero(np.diff(place, prepend=place[0] - 1))
        sizes = np.diff(starts, append=len(place))
        few = np.repeat(sizes <= 1_000, sizes)
        found = list(small(place[few], prints[few], columns[2][few], columns[3][few]))
        for start, size in zip(starts[sizes > 1_000], sizes[sizes > 1_000]):
            found.extend(large(prints[start : start + size]))
        if found:
            a, b = (np.concatenate([f[i] for f in found]).view(np.int64) for i in range(2))
            yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[list[np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            kept.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            if kept[0][0][0] != kept[-1][0][-1]:  # the last place may go on in the next batch
                columns = [np.concatenate(c) for c in zip(*kept)]
                cut = int(np.searchsorted(columns[0], columns[0][-1]))
                yield from links([c[:cut] for c in columns])
                kept = [[c[cut:] for c in columns]]
        if kept:
            yield from links([np.concatenate(c) for c in zip(*kept)])

    return run


def fingerprint_links(fingerprints: DataFrame, distance: int = MOST_BITS, parts: int = PARTS, crowd: int = CROWD) -> DataFrame:
    """Links a, b between different fingerprints, enough to connect all that differ in at most distance bits.

    fingerprints has one column of distinct signed 64-bit integers, and is
    read a few times.
    """
    dealt = bit_parts(fingerprints, parts)
    places = lookups(dealt, part_sizes(fingerprints, dealt), distance, crowd)
    return fingerprints.mapInArrow(_by_batch(places), _LOOKUP).repartition("place").sortWithinPartitions("place").mapInArrow(verified(distance), "a long, b long")


def _grouped(docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """doc_id, text_hash, fingerprint and root, the same for all documents of a group."""
    prints = staged(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = staged(prints.select("fingerprint").distinct(), "distinct-fingerprints")
    roots = connected(fingerprint_links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    return prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MOST_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    docs needs doc_id and text. component_id is the smallest doc_id that links
    lead to, the document's own included. All texts without words, null ones
    too, have fingerprint 0 and are linked like any others. Rows with the same
    doc_id are fingerprinted each for itself; a null doc_id takes part but
    never names a group that has others. Extra columns are left out. An empty
    table gives an empty result.
    """
    grouped = _grouped(docs, shingle_words, distance)
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "root").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MOST_BITS) -> DataFrame:
    """One document of each group, with the smallest doc_id; takes and returns the same columns.

    Of fully equal rows one stays. Null ids count as the largest.
    """
    row = F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)).alias("doc"), F.col("text_hash").alias("hash"))
    kept = _grouped(docs, shingle_words, distance).groupBy("root").agg(F.min(row).alias("row")).select(F.xxhash64("row").alias("row"))
    name = free_name(docs, "row")
    rows = docs.withColumn(name, F.xxhash64(F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)), F.xxhash64("text"))))
    return rows.join(kept.withColumnRenamed("row", name), name, "left_semi").dropDuplicates([name]).drop(name)
