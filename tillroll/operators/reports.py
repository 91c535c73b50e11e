"""Weekly reports over the clean transactions table.

Every report covers all batches at once, with batch_id in every grouping
key; a single week is a filter on the input, which Spark pushes down to the
partition folders. Money is summed exactly and rounded half up once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import average_half_up, exact_sum, money_sum, ratio_half_up, round_half_up
from tillroll.schema import OTHER_STATUS_LABEL, STATUS_LABELS


def sales_overview(tx: DataFrame) -> DataFrame:
    """Headline figures per batch: records, quantity, sales, distinct counts, average order."""
    agg = tx.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        exact_sum("total_amount").alias("_sum"),
        F.countDistinct("order_id").alias("distinct_orders"),
        F.countDistinct("customer_id").alias("distinct_customers"),
        F.countDistinct("product_id").alias("distinct_products"),
        F.countDistinct("transaction_id").alias("distinct_transactions"),
    )
    return agg.select(
        "batch_id",
        "total_records",
        "total_quantity",
        round_half_up(F.col("_sum"), 2).alias("total_sales"),
        "distinct_orders",
        "distinct_customers",
        "distinct_products",
        average_half_up(F.col("_sum"), F.col("distinct_orders"), 2).alias("avg_order_value"),
        (F.col("total_records") - F.col("distinct_transactions")).alias("duplicate_tx_count"),
        "distinct_transactions",
    )


def category_summary(tx: DataFrame) -> DataFrame:
    """Quantity, sales, orders and order lines per batch and category."""
    return (
        tx.groupBy("batch_id", "category")
        .agg(
            F.sum("quantity").cast("long").alias("quantity"),
            money_sum("total_amount").alias("sales"),
            F.countDistinct("order_id").alias("order_count"),
            F.count(F.lit(1)).alias("transaction_count"),
        )
    )


CATEGORY_ORDER = ["batch_id", "-sales", "category"]


def product_summary(tx: DataFrame) -> DataFrame:
    """Quantity, sales and orders per product as sold (id, name and category)."""
    return tx.groupBy("batch_id", "product_id", "product_name", "category").agg(
        F.sum("quantity").cast("long").alias("quantity_sold"),
        money_sum("total_amount").alias("sales"),
        F.countDistinct("order_id").alias("order_count"),
    )


PRODUCT_ORDER = ["batch_id", "-sales", "-quantity_sold", "product_id", "product_name", "category"]


def payment_summary(tx: DataFrame) -> DataFrame:
    """Order lines and sales per payment method."""
    return tx.groupBy("batch_id", "payment_method").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        money_sum("total_amount").alias("sales"),
    )


PAYMENT_ORDER = ["batch_id", "-sales", "payment_method"]


def order_status_summary(tx: DataFrame) -> DataFrame:
    """Order lines, orders and sales per order status; cancelled lines keep their sales."""
    return tx.groupBy("batch_id", "order_status").agg(
        F.count(F.lit(1)).alias("status_count"),
        F.countDistinct("order_id").alias("order_count"),
        money_sum("total_amount").alias("sales"),
    )


STATUS_ORDER = ["batch_id", "-status_count", "order_status"]


def customer_summary(tx: DataFrame) -> DataFrame:
    """Orders, quantity and sales per customer and city; every customer is listed."""
    return tx.groupBy("batch_id", "customer_id", "city").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").cast("long").alias("quantity"),
        money_sum("total_amount").alias("sales"),
    )


CUSTOMER_ORDER = ["batch_id", "-sales", "-orders", "customer_id", "city"]


def sales_share(summary: DataFrame, overview: DataFrame, key: str) -> DataFrame:
    """Each row's rounded sales as a percentage of its batch's total sales.

    The overview has one row per batch, so it is broadcast: its size is
    bounded by the number of weekly batch ids, not by the data.
    """
    totals = F.broadcast(overview.select("batch_id", "total_sales"))
    joined = summary.select("batch_id", key, "sales").join(totals, "batch_id")
    pct = ratio_half_up(F.col("sales"), F.col("total_sales"), 2, scale=100)
    return joined.select("batch_id", key, "sales", pct.alias("sales_pct"))


def customer_ratios(overview: DataFrame) -> DataFrame:
    """Orders per customer and sales per customer, 0 with no customers."""
    return overview.select(
        "batch_id",
        ratio_half_up(F.col("distinct_orders"), F.col("distinct_customers"), 2).alias("orders_per_customer"),
        ratio_half_up(F.col("total_sales"), F.col("distinct_customers"), 2).alias("sales_per_customer"),
    )


def status_label(col):
    """Case-sensitive audit label of an order status."""
    expr = None
    for status, label in STATUS_LABELS.items():
        expr = (F.when(col == status, label) if expr is None else expr.when(col == status, label))
    return expr.otherwise(OTHER_STATUS_LABEL)


def order_status_labels(status_summary: DataFrame) -> DataFrame:
    return status_summary.select(
        "batch_id", "order_status", "status_count", status_label(F.col("order_status")).alias("audit_note")
    )


def product_return_rate(tx: DataFrame) -> DataFrame:
    """Per batch and product: order lines, those returned, those cancelled, and the share returned in percent."""
    agg = tx.groupBy("batch_id", "product_id").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.count_if(F.col("order_status") == "Returned").alias("returned_lines"),
        F.count_if(F.col("order_status") == "Cancelled").alias("cancelled_lines"),
    )
    pct = ratio_half_up(F.col("returned_lines"), F.col("order_lines"), 2, scale=100)
    return agg.select("batch_id", "product_id", "order_lines", "returned_lines", "cancelled_lines", pct.alias("return_rate_pct"))
