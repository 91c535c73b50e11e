"""Mix sources of documents to target weights.

Every document gets a random but repeatable key, a hash of its id. A source's
documents are taken in the order of their keys until the words taken reach the
source's budget; a budget above the source's size takes everything again from
the start. The running totals come from two levels of prefix sums: over ranges
of the key, then inside each range, so no source is ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import word_count

#: Documents of one source that share a range of keys, about.
RANGE_ROWS = 4_000
_SEED = 20_011


def source_budgets(sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """source, source_size and target: the words each source gives to the mix.

    sizes has one row per source with its source_size. Sources in the order of
    their names (by code point, null last) weigh weights[0], weights[1], ...,
    repeating. They share ``share`` times all words by weight, but none gives
    more than most_epochs times its size; what it can't give, the others share
    by weight as well.
    """
    everything = Window.partitionBy()  # one row for each source
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cap = F.col("source_size") * F.lit(float(most_epochs))
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    # Words per unit of weight: had the sources that fill up first all been filled, the rest would get this much.
    fill = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / F.sum("weight").over(after))
    return level.select("source", "source_size", F.least(cap, F.greatest(F.max("level").over(everything), F.lit(0.0)) * F.col("weight")).alias("target"))


def mix_sources(
    rows: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_epochs: float = 2,
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Each row with its source's size and target, and the words that the mix takes of it.

    rows needs doc_id, source and size (words, not negative); other columns
    stay, but for any named source_size, target or taken, which are replaced.
    A document at the end of its source's budget is taken in part, so each
    source gives its target to the word. Null is a source like any other. Rows
    with the same doc_id follow one another by size. An empty table gives an
    empty result.
    """
    ranges = max(1, -(-rows.count() // range_rows))
    key = F.xxhash64(F.lit(_SEED), "doc_id")
    part = F.shiftrightunsigned(key, 33) * F.lit(ranges)
    rows = rows.drop("source_size", "target", "taken", "_key", "_range", "_named", "_before")
    rows = rows.withColumns({"_key": key, "_range": F.shiftright(part, 31), "_named": F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))})

    in_ranges = rows.groupBy("source", "_named", "_range").agg(F.sum("size").alias("size"))
    budgets = source_budgets(in_ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_epochs)
    earlier = Window.partitionBy("_named").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        in_ranges.withColumn("_before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .join(budgets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .select("_named", "_range", "_before", "source_size", "target")
    )

    inside = Window.partitionBy("_named", "_range").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(starts, ["_named", "_range"])
        .withColumn("_before", F.col("_before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .withColumn("taken", _taken(F.col("size"), F.col("_before"), F.col("source_size"), F.round("target").cast("long")))
        .drop("_key", "_range", "_named", "_before")
    )


def _taken(size: Column, before: Column, source_size: Column, budget: Column) -> Column:
    """Words of a document that fall into its source's budget, over all epochs."""
    epochs = F.when(source_size > 0, F.floor(budget / source_size)).otherwise(0)
    rest = budget - epochs * source_size
    return (epochs * size + F.least(size, F.greatest(rest - before, F.lit(0)))).cast("long")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, each as often as it is taken, always whole.

    Takes and returns a table with doc_id, text and source; settings are those
    of mix_sources. The document at the end of a source's budget is taken once
    more if that ends nearer to the budget than leaving it out, or as near.
    Documents without words are no part of a mix of words and go. Extra columns
    stay as they are, whatever their names.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("document"))
    taken = mix_sources(sized, **settings).where("taken > 0")
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    return taken.select("document", F.explode(F.array_repeat(F.lit(0), copies))).select("document.*")
