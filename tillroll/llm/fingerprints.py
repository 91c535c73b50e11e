"""Document fingerprints: the smallest shingle hashes of a text.

A fingerprint is the sorted list of the k smallest distinct hashes of a text's
shingles, runs of five words. Two fingerprints merge into that of both texts
together, so parts of a document can be fingerprinted apart. The k smallest
hashes of two texts' union are a random sample of all their shingles; how many
of them both have estimates the resemblance.

Everything is built from Spark's own functions on array<long> columns.
"""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import WHITE_SPACE

SHINGLE_WORDS = 5
KEPT = 256
_LEAST = -(1 << 63)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value worked out once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def smallest(hashes: Column, kept: int = KEPT) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, kept)


def text_sketch(text: Column, shingle_words: int = SHINGLE_WORDS, kept: int = KEPT) -> Column:
    """The fingerprint of a text: at most ``kept`` hashes in ascending order.

    A text of fewer words is one shingle; null and white texts have none.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")

    def shingles(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(hashes) - (shingle_words - 1), F.lit(1)))
        return F.when(F.size(hashes) > 0, F.transform(starts, lambda at: F.xxhash64(F.slice(hashes, at, shingle_words)))).otherwise(F.array().cast("array<long>"))

    return smallest(_let(F.transform(words, lambda word: F.xxhash64(word)), shingles), kept)


def merged(a: Column, b: Column, kept: int = KEPT) -> Column:
    """The fingerprint of two texts' shingles together."""
    return smallest(F.concat(a, b), kept)


def distinct_shingles(sketch: Column, kept: int = KEPT) -> Column:
    """Estimated number of distinct shingles; exact while the fingerprint isn't full."""
    reached = (F.element_at(sketch, -1).cast("double") - float(_LEAST)) / float(1 << 64)
    return F.when(F.size(sketch) < kept, F.size(sketch).cast("double")).otherwise((kept - 1) / reached)


def resemblance(a: Column, b: Column, kept: int = KEPT) -> Column:
    """Estimated share of the shingles of either text that both have; 1 for two texts without any."""
    both = F.array_intersect(a, b)
    return _let(merged(a, b, kept), lambda union: F.when(F.size(union) == 0, 1.0).otherwise(F.size(F.array_intersect(union, both)) / F.size(union)))


def containment(a: Column, b: Column, kept: int = KEPT) -> Column:
    """Estimated share of a's shingles that b has too; 1 if a has none."""
    shared = resemblance(a, b, kept) * distinct_shingles(merged(a, b, kept), kept)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(shared / distinct_shingles(a, kept), F.lit(1.0)))


def sketch_text(sketch: Column) -> Column:
    """The fingerprint as a string: its hashes in decimal, joined by commas."""
    return F.array_join(sketch.cast("array<string>"), ",")


def _range_of(key: Column, cuts: list[int]) -> Column:
    """How many of the ascending cuts are at or below the key, found in two short steps."""
    step = isqrt(len(cuts)) + 1
    groups = [cuts[k : k + step] for k in range(0, len(cuts), step)]
    if not groups:
        return F.lit(0)
    array = lambda values: F.array(*map(F.lit, values))
    count = lambda values: F.size(F.filter(values, lambda cut: cut <= key))
    group = F.greatest(count(array([g[0] for g in groups])) - 1, F.lit(0))
    return group * F.lit(step) + count(F.get(F.array(*[array(g) for g in groups]), group))


def with_next(docs: DataFrame, add: dict[str, Column], ranges: int | None = None) -> DataFrame:
    """doc_id, text and the added columns of each row, and the same of the next one as next_text and so on.

    The next row is the one with the next smaller doc_id; after the smallest
    comes the largest. Null ids are the smallest, and rows with the same id
    are ordered by a hash of the text. The rows are dealt to ranges of doc_id,
    as many as a shuffle has partitions by default, and each range also gets
    the first row of the range that follows it.
    """
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LEAST))
    rows = docs.select("doc_id", "text", key.alias("key"))
    cuts = rows.agg(F.percentile_approx("key", [k / ranges for k in range(1, ranges)], 10 * ranges)).first()[0] if ranges > 1 else []
    placed = rows.withColumn("range", _range_of(F.col("key"), sorted(set(cuts or []))))
    tops = dict(placed.groupBy("range").agg(F.max("key")).collect())
    if not tops:
        tops = {0: _LEAST}
    order = sorted(tops)
    above = dict(zip(order, order[1:] + order[:1]))
    array = lambda values: F.array(*map(F.lit, values))
    top = F.get(array([tops.get(k, _LEAST) for k in range(order[-1] + 1)]), F.col("range"))
    also = F.get(array([above.get(k, 0) for k in range(order[-1] + 1)]), F.col("range"))
    place = lambda at, copy: F.struct(at.alias("range"), F.lit(copy).alias("copy"))
    places = F.when(F.col("key") == top, F.array(place(F.col("range"), False), place(also, True))).otherwise(F.array(place(F.col("range"), False)))
    dealt = placed.select("doc_id", "text", "key", F.explode(places).alias("at")).select("doc_id", "text", "key", "at.*").repartition("range")
    order_in_range = Window.partitionBy("range").orderBy("copy", F.desc("key"), F.xxhash64("text"))
    names = ["text", *add]
    following = dealt.withColumns(add).select("*", *[F.lead(c).over(order_in_range).alias(f"next_{c}") for c in names])
    return following.where(~F.col("copy")).select("doc_id", *names, *[f"next_{c}" for c in names])
