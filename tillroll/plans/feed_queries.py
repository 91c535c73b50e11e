"""Queries over a folder of input tables: cleaning steps, reports, trends and audits.

Each function takes a SparkSession and the folder holding ``order_feed``,
``landed_files`` and ``run_ledger`` and returns a lazy DataFrame. The clean
table is rebuilt from the landed records inside each plan, so every query
runs over the whole feed, and its cost grows with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import audit, cleaning, customers, forecasts, reports, trends
from tillroll.operators.accounting import invalid_reason_counts as _reason_counts
from tillroll.operators.accounting import accounting_from_counts
from tillroll.plans.cleaned import CleanedFeed
from tillroll.schema import TEXT_FIELDS
from tillroll.session import output_root
from tillroll.sinks.files import sort_columns, write_batches
from tillroll.sinks.warehouse import read_table
from tillroll.sources.tables import read_landed_files, read_order_feed


def cleaned_feed(spark: SparkSession, data_dir: str) -> CleanedFeed:
    return CleanedFeed(read_order_feed(spark, data_dir))


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean transactions of the whole feed, as a lazy plan. Only the weeks' sizes are counted at once."""
    return cleaned_feed(spark, data_dir).clean_by_week


# Cleaning steps


def tag_batch_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch id of every distinct file path of the feed and the uploaded files."""
    paths = read_order_feed(spark, data_dir).select("file_path").unionByName(
        read_landed_files(spark, data_dir).select("file_path")
    )
    return cleaning.file_batches(paths)


def drop_repeated_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_feed(spark, data_dir).kept.select("file_path", "line_no")


def normalize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_feed(spark, data_dir).normalized.select("file_path", "line_no", "batch_id", *TEXT_FIELDS)


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_feed(spark, data_dir).validated.select("file_path", "line_no", "batch_id", "is_valid")


def source_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.source_order(cleaned_feed(spark, data_dir).validated.where("is_valid"))


def completeness_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_feed(spark, data_dir).scored.select("file_path", "line_no", "batch_id", "quality_score")


def keep_best_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_feed(spark, data_dir).winners


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table, one partition per batch, and read it back."""
    location = f"{output_root(spark, 'clean-transactions')}/transactions"
    write_batches(cleaned_feed(spark, data_dir).clean_by_week, location, gathered=True)
    return read_table(spark, location)


def quarantine_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected records to per-batch folders and read them back."""
    location = f"{output_root(spark, 'quarantine')}/invalid"
    invalid = cleaned_feed(spark, data_dir).invalid
    write_batches(invalid, location)
    return spark.read.schema(invalid.schema).parquet(location).select(*invalid.columns)


def quarantine_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records that lost deduplication to per-batch folders and read them back."""
    location = f"{output_root(spark, 'quarantine')}/duplicates"
    dups = cleaned_feed(spark, data_dir).duplicates_by_week
    write_batches(dups, location, gathered=True)
    return spark.read.schema(dups.schema).parquet(location).select(*dups.columns)


def record_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw = clean + invalid + duplicate per batch; raw is counted from the feed itself."""
    feed = cleaned_feed(spark, data_dir)
    return accounting_from_counts(feed.raw_counts(), feed.fate_counts())


def invalid_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reason_counts(cleaned_feed(spark, data_dir).invalid)


def read_transactions(spark: SparkSession, data_dir: str, batch: str | None = None) -> DataFrame:
    """Load the clean table into partition folders and scan one batch or all of them; only what is asked for is cleaned."""
    location = f"{output_root(spark, 'read-transactions')}/transactions"
    feed = CleanedFeed(read_order_feed(spark, data_dir), weeks=None if batch is None else [batch])
    write_batches(feed.clean_by_week, location, gathered=True)
    return read_table(spark, location, batch)


# Weekly reports


def sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_overview(clean_table(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_summary(clean_table(spark, data_dir)).orderBy(*sort_columns(reports.CATEGORY_ORDER))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_summary(clean_table(spark, data_dir)).orderBy(*sort_columns(reports.PRODUCT_ORDER))


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_summary(clean_table(spark, data_dir)).orderBy(*sort_columns(reports.PAYMENT_ORDER))


def order_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_status_summary(clean_table(spark, data_dir)).orderBy(*sort_columns(reports.STATUS_ORDER))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_summary(clean_table(spark, data_dir)).orderBy(*sort_columns(reports.CUSTOMER_ORDER))


def category_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = clean_table(spark, data_dir)
    return reports.sales_share(reports.category_summary(tx), reports.sales_overview(tx), "category")


def payment_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = clean_table(spark, data_dir)
    return reports.sales_share(reports.payment_summary(tx), reports.sales_overview(tx), "payment_method")


def weekly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overview line the weekly job publishes: sales_overview with the per-customer ratios."""
    overview = reports.sales_overview(clean_table(spark, data_dir))
    return overview.join(reports.customer_ratios(overview), "batch_id")


def product_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines of each product per week that were returned or cancelled, and the share returned."""
    return reports.product_return_rate(clean_table(spark, data_dir))


def customer_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_ratios(reports.sales_overview(clean_table(spark, data_dir)))


def order_status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_status_labels(reports.order_status_summary(clean_table(spark, data_dir)))


# History


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.weekly_trend(clean_table(spark, data_dir)).orderBy("batch_id")


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.week_over_week(trends.weekly_trend(clean_table(spark, data_dir)))


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.category_trend(clean_table(spark, data_dir)).orderBy("batch_id", F.desc("sales"), "category")


def historical_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.historical_totals(clean_table(spark, data_dir))


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.approx_weekly_reach(clean_table(spark, data_dir))


def approx_historical_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.approx_historical_totals(clean_table(spark, data_dir))


def forecast_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's sales per category, and the same forecast as every past week would have made it."""
    return forecasts.forecast_category_sales(trends.category_trend(clean_table(spark, data_dir)))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the customers won in each week are back in every later week."""
    return customers.customer_retention(clean_table(spark, data_dir))


# Warehouse audit


def table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.table_totals(clean_table(spark, data_dir))


def batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.batch_totals(clean_table(spark, data_dir)).orderBy("batch_id")


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.category_distribution(clean_table(spark, data_dir)).orderBy(F.desc("category_revenue"), "category")


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.status_distribution(clean_table(spark, data_dir)).orderBy(F.desc("status_count"), "order_status")


def duplicate_transaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_transaction_count(clean_table(spark, data_dir))


def cross_batch_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.cross_batch_repeats(clean_table(spark, data_dir))
