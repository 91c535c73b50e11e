"""Recommendation and holdout-evaluation queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, customers, holdout
from tillroll.operators.ledger import batch_status
from tillroll.plans.feed_queries import clean_table
from tillroll.plans.publish import publish_evaluation
from tillroll.schema import DEFAULT_MIN_CONFIDENCE, DEFAULT_MIN_PAIR_COUNT
from tillroll.session import checkpoint_root, output_root
from tillroll.sinks.files import sort_columns
from tillroll.sources.tables import read_folder_ledger


def basket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.basket_totals(clean_table(spark, data_dir))


def basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.basket_items(clean_table(spark, data_dir))


def product_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_order_counts(baskets.basket_items(clean_table(spark, data_dir)))


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.pair_counts(baskets.basket_items(clean_table(spark, data_dir)))


def _written_items(spark: SparkSession, data_dir: str, with_names: bool = False) -> DataFrame:
    """The basket items, written once: rules read them several times, each with other columns."""
    checkpoint_root(spark)
    return baskets.basket_items(clean_table(spark, data_dir), with_names).checkpoint()


def association_rules(
    spark: SparkSession,
    data_dir: str,
    min_pair_count: int = DEFAULT_MIN_PAIR_COUNT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    rules = baskets.association_rules(_written_items(spark, data_dir, with_names=True), min_pair_count, min_confidence)
    return rules.orderBy(*sort_columns(baskets.RULE_ORDER))


def recommend_to_customers(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    min_pair_count: int = DEFAULT_MIN_PAIR_COUNT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """The best ``k`` products each customer did not buy in a week, each with the purchase that led to it."""
    tx = clean_table(spark, data_dir)
    items = baskets.basket_items(tx)
    rules = baskets.qualified_rules(
        baskets.pair_counts(items), baskets.product_order_counts(items), min_pair_count, min_confidence
    )
    return customers.recommend_to_customers(tx, rules, k)


class HoldoutInputs:
    """The shared pieces of the holdout evaluation for one folder of tables."""

    def __init__(self, spark: SparkSession, data_dir: str, min_pair_count: int, min_confidence: float):
        self.items = _written_items(spark, data_dir)
        self.orders_a = baskets.product_order_counts(self.items)
        self.pairs = baskets.pair_counts(self.items)
        self.rules = baskets.train_rules(self.pairs, self.orders_a, min_pair_count, min_confidence)
        status = batch_status(read_folder_ledger(spark, data_dir))
        self.priors = holdout.prior_batch(self.items.select("batch_id"), status)


def prior_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = clean_table(spark, data_dir)
    return holdout.prior_batch(tx.select("batch_id"), batch_status(read_folder_ledger(spark, data_dir)))


def train_rules(
    spark: SparkSession,
    data_dir: str,
    min_pair_count: int = DEFAULT_MIN_PAIR_COUNT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    items = _written_items(spark, data_dir)
    return baskets.train_rules(baskets.pair_counts(items), baskets.product_order_counts(items), min_pair_count, min_confidence)


def holdout_instances(
    spark: SparkSession,
    data_dir: str,
    min_pair_count: int = DEFAULT_MIN_PAIR_COUNT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    h = HoldoutInputs(spark, data_dir, min_pair_count, min_confidence)
    return holdout.holdout_instances(h.priors, h.rules, h.items)


def hit_rate(
    spark: SparkSession,
    data_dir: str,
    min_pair_count: int = DEFAULT_MIN_PAIR_COUNT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    h = HoldoutInputs(spark, data_dir, min_pair_count, min_confidence)
    return holdout.hit_rate(h.priors, h.rules, h.orders_a, h.pairs)


def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    min_pair_count: int = DEFAULT_MIN_PAIR_COUNT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    h = HoldoutInputs(spark, data_dir, min_pair_count, min_confidence)
    rates = holdout.hit_rate(h.priors, h.rules, h.orders_a, h.pairs)
    checkpoint_root(spark)
    report = holdout.evaluation_report(h.priors, rates).checkpoint()
    publish_evaluation(report, f"{output_root(spark, 'evaluation')}/reports")
    return report.orderBy("eval_batch")
