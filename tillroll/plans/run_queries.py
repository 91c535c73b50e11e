"""Ledger, loading, job and publishing queries over a folder of input tables.

Queries that write take their output folder from the session (see
``tillroll.session.output_root``) and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import audit, baskets, reports
from tillroll.operators.accounting import reconcile_partitions as _reconcile
from tillroll.operators.ledger import batch_status as _batch_status
from tillroll.operators.ledger import pending_batches as _pending_batches
from tillroll.operators.ledger import pending_rows as _pending_rows
from tillroll.plans import publish
from tillroll.plans.cleaned import CleanedFeed
from tillroll.plans.feed_queries import clean_table, clean_transactions, cleaned_feed
from tillroll.plans.weekly_job import JobStopped, Layout, ingest_weekly_batches as _ingest, latest_status, seed_finished_weeks, seed_ledger
from tillroll.schema import DEFAULT_MIN_CONFIDENCE, DEFAULT_MIN_PAIR_COUNT, SUCCESS
from tillroll.session import output_root
from tillroll.sinks.files import export_csv, export_csv_by_batch, read_csv
from tillroll.sinks.warehouse import read_table, switch_partitions
from tillroll.sources.tables import read_folder_ledger, read_order_feed

# Ledger


def batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return _batch_status(read_folder_ledger(spark, data_dir))


def _raw_counts(spark: SparkSession, data_dir: str) -> tuple[CleanedFeed, DataFrame]:
    feed = CleanedFeed(read_order_feed(spark, data_dir))
    return feed, feed.raw_counts()


def pending_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    _, raw = _raw_counts(spark, data_dir)
    return _pending_batches(raw, batch_status(spark, data_dir))


def pending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, raw = _raw_counts(spark, data_dir)
    pending = _pending_batches(raw, batch_status(spark, data_dir))
    return _pending_rows(feed.records, pending).select("file_path", "line_no", "batch_id")


def reconcile_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reconcile(clean_table(spark, data_dir), batch_status(spark, data_dir))


# Loading and the weekly job


def _job_layout(spark: SparkSession, data_dir: str, name: str) -> Layout:
    """A new folder for a job, with the ledger and the finished weeks that earlier runs left."""
    layout = Layout(output_root(spark, name))
    seed_ledger(spark, read_folder_ledger(spark, data_dir), layout)
    seed_finished_weeks(spark, read_order_feed(spark, data_dir), layout)
    return layout


def load_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every cleaned batch into the partitioned table twice and count each partition.

    The second load must change nothing: each batch replaces its own partition.
    """
    layout = Layout(output_root(spark, "load-partitions"))
    clean = cleaned_feed(spark, data_dir).clean_by_week
    table = f"tillroll_loaded_{uuid.uuid4().hex[:12]}"
    switch_partitions(spark, clean, table, layout.transactions, gathered=True)
    switch_partitions(spark, clean, table, layout.transactions, gathered=True)
    return spark.table(table).groupBy("batch_id").agg(F.count(F.lit(1)).alias("record_count"))


def ingest_weekly_batches(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Run the weekly job over the feed with a ledger that starts from ``run_ledger``."""
    layout = _job_layout(spark, data_dir, "weekly-job")
    return _ingest(spark, read_order_feed(spark, data_dir), layout, path=path)


def replay_after_stop(spark: SparkSession, data_dir: str, stop_after: str = "loaded") -> DataFrame:
    """Stop the weekly job after a step, rerun it, and report each batch's final state."""
    layout = _job_layout(spark, data_dir, "replay")
    feed = read_order_feed(spark, data_dir)
    first = _pending_batches(CleanedFeed(feed).raw_counts(), latest_status(spark, layout)).select("batch_id")
    first = first.checkpoint()
    try:
        _ingest(spark, feed, layout, stop_after=stop_after)
    except JobStopped:
        pass
    _ingest(spark, feed, layout)
    table = read_table(spark, layout.transactions).groupBy("batch_id").agg(F.count(F.lit(1)).alias("table_records"))
    status = latest_status(spark, layout).select("batch_id", F.col("status").alias("final_status"))
    out = first.join(table, "batch_id", "left").join(status, "batch_id", "left")
    return out.select("batch_id", F.coalesce("table_records", F.lit(0)).cast("long").alias("table_records"), "final_status")


def retry_failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess only batches whose last run failed or never finished."""
    layout = _job_layout(spark, data_dir, "retry")
    before = latest_status(spark, layout).select("batch_id", F.col("status").alias("previous_status")).checkpoint()
    summary = _ingest(spark, read_order_feed(spark, data_dir), layout, reasons=("failed", "running"))
    return summary.join(before, "batch_id", "left").select(
        "batch_id", "previous_status", "status", "clean_records", "invalid_records", "duplicate_records"
    )


# Publishing


def publish_weekly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five weekly reports (and overview) of every batch; count rows per file."""
    root = f"{output_root(spark, 'weekly-reports')}/reports"
    publish.publish_weekly_reports(clean_transactions(spark, data_dir), root)
    return publish.weekly_report_counts(spark, root)


def publish_historical_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    root = f"{output_root(spark, 'history-reports')}/reports"
    counts = publish.publish_historical_reports(clean_transactions(spark, data_dir), root)
    return spark.createDataFrame(sorted(counts.items()), publish.REPORT_SCHEMA)


def publish_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every batch's rules file; one row per batch with basket totals and rule count."""
    root = f"{output_root(spark, 'recommendations')}/reports"
    # Totals and rules need the baskets only, which stay on the executors' disks until both are there.
    items = baskets.basket_items(clean_table(spark, data_dir), with_names=True).persist(StorageLevel.DISK_ONLY)
    totals = baskets.basket_totals(items)
    # One row per batch: bounded by the number of weekly ids.
    totals = spark.createDataFrame(totals.collect(), totals.schema)
    batches = [r["batch_id"] for r in totals.select("batch_id").collect()]
    counts = publish.publish_recommendations(baskets.association_rules(items), root, batches)
    items.unpersist()
    rule_counts = spark.createDataFrame(sorted(counts.items()), "batch_id string, rule_count long")
    return totals.join(rule_counts, "batch_id", "left").select(
        "batch_id", "total_orders", "total_products", F.coalesce("rule_count", F.lit(0)).cast("long").alias("rule_count")
    )


def rebuild_missing_reports(spark: SparkSession, data_dir: str, reports_dir: str | None = None) -> DataFrame:
    """Write the reports of finished weeks that ``reports_dir`` lacks; one row for each, with its number of rows.

    Without ``reports_dir`` a new folder is filled. Nothing else is written
    but the clean table that the reports are made from.
    """
    tx = clean_transactions(spark, data_dir)
    status = batch_status(spark, data_dir).select("batch_id", "status")
    # One row per batch id: a short list.
    finished = [r["batch_id"] for r in tx.select("batch_id").distinct().join(status.where(F.col("status") == SUCCESS), "batch_id").collect()]
    root = reports_dir or f"{output_root(spark, 'rebuilt-reports')}/reports"
    rebuilt = publish.rebuild_missing_reports(tx, status, finished, root, DEFAULT_MIN_PAIR_COUNT, DEFAULT_MIN_CONFIDENCE)
    return spark.createDataFrame(rebuilt, "batch_id string, report string, row_count long")


CATEGORY_CSV_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("batch_id", T.StringType()),
    ]
)


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write category_summary as one CSV folder per batch and read the files back."""
    path = f"{output_root(spark, 'export')}/category_summary"
    summary = reports.category_summary(clean_table(spark, data_dir))
    export_csv_by_batch(summary, path, reports.CATEGORY_ORDER[1:], ["sales"])
    back = read_csv(spark, path, CATEGORY_CSV_SCHEMA)
    return back.select("batch_id", "category", "quantity", "sales", "order_count", "transaction_count")


def validate_warehouse(spark: SparkSession, data_dir: str, reports_dir: str | None = None) -> DataFrame:
    """The audit run over the loaded table: returns its one-row summary.

    Batch totals and the category and status distributions are published as
    CSV files in the folders batch_totals, category_distribution and
    status_distribution below ``reports_dir``, or below the run's own output
    folder.
    """
    tx = clean_transactions(spark, data_dir)
    root = reports_dir or f"{output_root(spark, 'warehouse-audit')}/reports"
    export_csv(audit.batch_totals(tx), f"{root}/batch_totals", ["batch_id"], ["batch_sales"])
    export_csv(audit.category_distribution(tx), f"{root}/category_distribution", ["-category_revenue", "category"], ["category_revenue"])
    export_csv(audit.status_distribution(tx), f"{root}/status_distribution", ["-status_count", "order_status"])
    return audit.warehouse_summary(tx)
