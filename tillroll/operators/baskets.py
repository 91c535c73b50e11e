"""Market baskets and "bought A, also bought B" association rules.

A basket is the set of distinct products of one order in one batch. Items move
once, to the task of their order, where its pairs are listed. To keep a very
large order from landing in one task with all its k*(k-1) pairs, the items of an
order with more than PAIR_BLOCK are split into ceil(k / PAIR_BLOCK) blocks by a
hash of the product and joined on (order, left block, right block): every block
pair is its own join group, so no task handles more than about PAIR_BLOCK**2
pairs of one order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import ratio_half_up
from tillroll.schema import DEFAULT_MIN_CONFIDENCE, DEFAULT_MIN_PAIR_COUNT

ORDER_KEY = ["batch_id", "order_id"]
# Products per block when an order is split for pairing.
PAIR_BLOCK = 1024


def basket_totals(tx: DataFrame) -> DataFrame:
    """Distinct orders and products per batch, single-item orders included."""
    return tx.groupBy("batch_id").agg(
        F.countDistinct("order_id").alias("total_orders"), F.countDistinct("product_id").alias("total_products")
    )


def basket_items(tx: DataFrame, with_names: bool = False) -> DataFrame:
    """Distinct (batch_id, order_id, product_id[, product_name]), those of an order in one task; quantity is ignored."""
    cols = [*ORDER_KEY, "product_id"] + (["product_name"] if with_names else [])
    return tx.select(*cols).repartition(*ORDER_KEY).distinct()


def product_order_counts(items: DataFrame) -> DataFrame:
    """``orders_a``: orders holding each product of each batch; items are distinct and without names."""
    return items.groupBy("batch_id", "product_id").agg(F.count(F.lit(1)).alias("orders_a"))


def _all_blocks() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))


def co_occurrences(items: DataFrame, item_cols: list[str], block: int = PAIR_BLOCK) -> DataFrame:
    """Pairs of items of one order with different product ids, each once: a before b.

    ``item_cols`` names the item columns (product_id first); the result has
    them twice, with ``product_a_`` and ``product_b_`` prefixes.
    """
    sized = items.withColumn("_k", F.count(F.lit(1)).over(Window.partitionBy(*ORDER_KEY)))
    small = sized.where(F.col("_k") <= block).groupBy(*ORDER_KEY).agg(F.collect_list(F.struct(*item_cols)).alias("_items"))
    first = small.select(*ORDER_KEY, F.explode("_items").alias("_a"), "_items")
    both = first.select(*ORDER_KEY, "_a", F.explode(F.filter("_items", lambda b: F.col("_a.product_id") < b["product_id"])).alias("_b"))
    names = [(side, c) for side in ("a", "b") for c in item_cols]
    listed = both.select(*ORDER_KEY, *[F.col(f"_{side}.{c}").alias(f"product_{side}_{c.removeprefix('product_')}") for side, c in names])
    return listed.unionByName(_pairs_of_large_orders(sized.where(F.col("_k") > block), item_cols, block))


def _pairs_of_large_orders(sized: DataFrame, item_cols: list[str], block: int) -> DataFrame:
    """co_occurrences of orders with ``_k`` items, more than a block of them."""
    blocks = F.ceil(F.col("_k") / block).cast("int")
    blocked = sized.withColumn("_blocks", blocks).withColumn("_block", F.pmod(F.xxhash64("product_id"), F.col("_blocks")).cast("int"))

    def side(prefix: str, own: str, other: str) -> DataFrame:
        renamed = [F.col(c).alias(prefix + c.removeprefix("product_")) for c in item_cols]
        return blocked.select(*ORDER_KEY, *renamed, F.col("_block").alias(own), _all_blocks().alias(other))

    left = side("product_a_", "_left", "_right")
    right = side("product_b_", "_right", "_left")
    pairs = left.join(right, [*ORDER_KEY, "_left", "_right"])
    return pairs.where(F.col("product_a_id") < F.col("product_b_id")).drop("_left", "_right")


def both_ways(counted: DataFrame, item_cols: list[str]) -> DataFrame:
    """Pair counts of a before b, and the same as b before a."""
    names = [c.removeprefix("product_") for c in item_cols]

    def named(first: str, second: str) -> Column:
        return F.struct(*[F.col(f"product_{x}_{n}").alias(f"product_{y}_{n}") for x, y in ((first, "a"), (second, "b")) for n in names])

    return counted.select("batch_id", "pair_count", F.explode(F.array(named("a", "b"), named("b", "a"))).alias("_pair")).select("batch_id", "_pair.*", "pair_count")


def pair_counts(items: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """Orders holding both of two different products, per batch, both directions."""
    pairs = co_occurrences(items.select(*ORDER_KEY, "product_id"), ["product_id"], block)
    counted = pairs.groupBy("batch_id", "product_a_id", "product_b_id").agg(F.count(F.lit(1)).alias("pair_count"))
    return both_ways(counted, ["product_id"])


def _check_thresholds(min_pair_count: int, min_confidence: float) -> None:
    if int(min_pair_count) != min_pair_count or min_pair_count < 1:
        raise ValueError("min_pair_count must be an integer of at least 1")
    if not 0 <= float(min_confidence) <= 1:
        raise ValueError("min_confidence must lie between 0 and 1")


def _frequent(items: DataFrame, orders_a: DataFrame, min_pair_count: int) -> DataFrame:
    """Drop products held by fewer orders than ``min_pair_count``: none of their pairs can qualify."""
    if min_pair_count <= 1:
        return items
    keep = orders_a.where(F.col("orders_a") >= min_pair_count).select("batch_id", "product_id")
    return items.join(keep, ["batch_id", "product_id"], "left_semi")


def association_rules(
    tx: DataFrame,
    min_pair_count: int = DEFAULT_MIN_PAIR_COUNT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    block: int = PAIR_BLOCK,
) -> DataFrame:
    """Rules A -> B per batch with count, support and confidence, as published.

    Items are distinct (order, product id, product name), so a product sold
    under two names gives a rule per name; confidence divides by the orders
    holding A's id under any name.
    """
    _check_thresholds(min_pair_count, min_confidence)
    items = basket_items(tx, with_names=True)
    orders_a = product_order_counts(items.select(*ORDER_KEY, "product_id").distinct())
    named = _frequent(items, orders_a, min_pair_count)
    pairs = co_occurrences(named, ["product_id", "product_name"], block)
    counted = pairs.groupBy("batch_id", "product_a_id", "product_a_name", "product_b_id", "product_b_name").agg(
        F.count(F.lit(1)).alias("pair_count")
    )
    counted = both_ways(counted, ["product_id", "product_name"])
    with_a = counted.join(orders_a.withColumnRenamed("product_id", "product_a_id"), ["batch_id", "product_a_id"])
    # One row per batch: bounded by the number of weekly ids.
    totals = F.broadcast(items.select(*ORDER_KEY).distinct().groupBy("batch_id").agg(F.count("order_id").alias("total_orders")))
    rules = with_a.join(totals, "batch_id").where(
        (F.col("pair_count") >= min_pair_count) & (F.col("pair_count") / F.col("orders_a") >= min_confidence)
    )
    return rules.select(
        "batch_id",
        "product_a_id",
        "product_a_name",
        "product_b_id",
        "product_b_name",
        "pair_count",
        ratio_half_up(F.col("pair_count"), F.col("total_orders"), 4).alias("support"),
        ratio_half_up(F.col("pair_count"), F.col("orders_a"), 4).alias("confidence"),
    )


RULE_ORDER = ["batch_id", "-pair_count", "-confidence", "product_a_id", "product_b_id", "product_a_name", "product_b_name"]


def qualified_rules(
    pairs: DataFrame,
    orders_a: DataFrame,
    min_pair_count: int = DEFAULT_MIN_PAIR_COUNT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """Rules keyed by product id only, with the ``orders_a`` that their confidence divides by."""
    _check_thresholds(min_pair_count, min_confidence)
    with_a = pairs.join(orders_a.withColumnRenamed("product_id", "product_a_id"), ["batch_id", "product_a_id"])
    kept = with_a.where(
        (F.col("pair_count") >= min_pair_count) & (F.col("pair_count") / F.col("orders_a") >= min_confidence)
    )
    return kept.select(
        "batch_id",
        "product_a_id",
        "product_b_id",
        "pair_count",
        ratio_half_up(F.col("pair_count"), F.col("orders_a"), 4).alias("confidence"),
        "orders_a",
    )


def train_rules(
    pairs: DataFrame,
    orders_a: DataFrame,
    min_pair_count: int = DEFAULT_MIN_PAIR_COUNT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """Rules keyed by product id only, from pair counts and per-product order counts."""
    return qualified_rules(pairs, orders_a, min_pair_count, min_confidence).drop("orders_a")
