"""What customers do over time, and what to recommend to each of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import ratio_half_up
from tillroll.operators.trends import weeks_onwards

# Groups that the holders of each product are split into when its rules are applied.
HOLDER_BUCKETS = 16


def customer_retention(tx: DataFrame) -> DataFrame:
    """Customers of each first week who are back in every later loaded week."""
    seen = tx.select("customer_id", "batch_id").distinct()
    first = F.min("batch_id").over(Window.partitionBy("customer_id"))
    active = (
        seen.withColumn("cohort_batch", first)
        .groupBy("cohort_batch", "batch_id")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    cohorts = active.where(F.col("cohort_batch") == F.col("batch_id")).select(
        "batch_id", F.col("active_customers").alias("cohort_customers")
    )
    grid = cohorts.join(weeks_onwards(active), "batch_id").select(
        F.col("batch_id").alias("cohort_batch"), "cohort_customers", F.posexplode("later_weeks").alias("weeks_since", "batch_id")
    )
    back = F.coalesce("active_customers", F.lit(0)).cast("long")
    return grid.join(active, ["cohort_batch", "batch_id"], "left").select(
        "cohort_batch",
        "batch_id",
        "weeks_since",
        "cohort_customers",
        back.alias("active_customers"),
        ratio_half_up(back, F.col("cohort_customers"), 2, scale=100).alias("retention_pct"),
    )


def recommend_to_customers(tx: DataFrame, rules: DataFrame, k: int = 5, buckets: int = HOLDER_BUCKETS) -> DataFrame:
    """The best ``k`` products per week and customer that they did not buy, by the week's rules.

    ``rules`` has the columns of ``baskets.qualified_rules``. A popular product
    is held by many customers, so its holders are split into buckets by a hash
    of the customer and its rules repeated per bucket. Of a product's rules,
    best first, a customer who holds n products meets only k + n: at most n of
    those lead to held products, and the other k come before any later one.
    The offers are reduced to the best rule per product before the ranking.
    """
    if int(k) != k or k < 1:
        raise ValueError("k must be an integer of at least 1")
    held = tx.select("batch_id", "customer_id", "product_id").distinct()
    counts = held.groupBy("batch_id", "customer_id").agg(F.count(F.lit(1)).alias("_held"))
    holders = held.join(counts, ["batch_id", "customer_id"]).withColumnRenamed("product_id", "product_a_id").withColumn(
        "_bucket", F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")
    )
    strongest = Window.partitionBy("batch_id", "product_a_id").orderBy(-F.col("pair_count") / F.col("orders_a"), F.desc("pair_count"), "product_b_id")
    spread = rules.withColumn("_place", F.row_number().over(strongest)).withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    # The smallest struct is the best rule: highest confidence, then pair count, then smallest product.
    strength = F.struct(
        (-F.col("pair_count") / F.col("orders_a")).alias("by_confidence"),
        (-F.col("pair_count")).alias("by_count"),
        F.col("product_a_id").alias("because_product_id"),
        F.col("confidence").alias("confidence"),
    )
    offers = (
        holders.join(spread, ["batch_id", "product_a_id", "_bucket"])
        .where(F.col("_place") <= F.col("_held") + k)
        .groupBy("batch_id", "customer_id", F.col("product_b_id").alias("product_id"))
        .agg(F.min(strength).alias("_best"))
        .join(held, ["batch_id", "customer_id", "product_id"], "left_anti")
    )
    best_first = Window.partitionBy("batch_id", "customer_id").orderBy("_best.by_confidence", "_best.by_count", "product_id")
    return (
        offers.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select(
            "batch_id",
            "customer_id",
            "rank",
            "product_id",
            "_best.because_product_id",
            (-F.col("_best.by_count")).alias("pair_count"),
            "_best.confidence",
        )
    )
