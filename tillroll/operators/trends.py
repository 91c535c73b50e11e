"""History and week-over-week trends across all loaded batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import average_half_up, exact_sum, money_sum, ratio_half_up, round_half_up

GROWTH_MEASURES = ["orders", "customers", "quantity", "sales"]


def weekly_trend(tx: DataFrame) -> DataFrame:
    """Orders, customers, quantity, sales and average order value per batch."""
    agg = tx.groupBy("batch_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("quantity").cast("long").alias("quantity"),
        exact_sum("total_amount").alias("_sum"),
    )
    return agg.select(
        "batch_id",
        "orders",
        "customers",
        "quantity",
        round_half_up(F.col("_sum"), 2).alias("sales"),
        average_half_up(F.col("_sum"), F.col("orders"), 2).alias("avg_order_value"),
    )


def week_over_week(trend: DataFrame) -> DataFrame:
    """Growth of each measure against the previous batch present, in percent, 1 place.

    The window has no partition key, so it runs in one task; it is applied
    to the trend, which has one row per batch, never to transactions.
    """
    previous = Window.orderBy("batch_id")
    out = trend
    for m in GROWTH_MEASURES:
        prev = F.lag(m).over(previous)
        growth = ratio_half_up(F.col(m) - prev, prev, 1, scale=100, zero=None)
        out = out.withColumn(f"{m}_wow_pct", F.when(prev > 0, growth))
    return out.select(
        "batch_id",
        "orders",
        "orders_wow_pct",
        "customers",
        "customers_wow_pct",
        "quantity",
        "quantity_wow_pct",
        "sales",
        "sales_wow_pct",
        "avg_order_value",
    )


def weeks_onwards(rows: DataFrame) -> DataFrame:
    """One row per loaded week: its number, from 1, and the list of it and all later ones.

    The windows have no partition key; they run over one row per week.
    """
    order = Window.orderBy("batch_id")
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return rows.select("batch_id").distinct().select(
        "batch_id", F.row_number().over(order).alias("week_no"), F.collect_list("batch_id").over(onwards).alias("later_weeks")
    )


def category_trend(tx: DataFrame) -> DataFrame:
    """Quantity and sales per batch and category."""
    return tx.groupBy("batch_id", "category").agg(
        F.sum("quantity").cast("long").alias("quantity"),
        money_sum("total_amount").alias("sales"),
    )


def historical_totals(tx: DataFrame) -> DataFrame:
    """Totals over all history; distinct counts are taken across weeks, not summed."""
    agg = tx.agg(
        F.countDistinct("batch_id").alias("total_batches"),
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("customer_id").alias("total_customers"),
        F.countDistinct("product_id").alias("total_products"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        exact_sum("total_amount").alias("_sum"),
    )
    return agg.select(
        "total_batches",
        "total_orders",
        "total_customers",
        "total_products",
        "total_quantity",
        round_half_up(F.col("_sum"), 2).alias("total_sales"),
        average_half_up(F.col("_sum"), F.col("total_orders"), 2).alias("overall_aov"),
    )


# Relative standard deviation for the HyperLogLog++ sketches; 1% keeps
# every estimate well inside a 5% error at the sizes seen in practice.
APPROX_RSD = 0.01


def approx_weekly_reach(tx: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct orders, customers and products per batch, by HyperLogLog++."""
    return tx.groupBy("batch_id").agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
        F.approx_count_distinct("product_id", rsd).cast("double").alias("approx_products"),
    )


def approx_historical_totals(tx: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct orders, customers and products over all history."""
    return tx.agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
        F.approx_count_distinct("product_id", rsd).cast("double").alias("approx_products"),
    )
