"""The run ledger: current state of each batch and what a run must process."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schema import FAILED, RUNNING, SUCCESS

STATUS_COLUMNS = [
    "input_path",
    "start_time",
    "end_time",
    "input_records",
    "clean_records",
    "rejected_records",
    "status",
    "error_message",
]


def batch_status(events: DataFrame) -> DataFrame:
    """One row per batch from its event with the highest seq; ``runs`` counts attempts.

    Events written twice are identical, so taking the maximum by seq needs no
    de-duplication first.
    """
    latest = F.max_by(F.struct(*STATUS_COLUMNS, "seq"), "seq")
    agg = events.groupBy("batch_id").agg(latest.alias("e"), F.countDistinct("start_time").alias("runs"))
    return agg.select(
        "batch_id", *[F.col(f"e.{c}").alias(c) for c in STATUS_COLUMNS], F.col("e.seq").alias("last_seq"), "runs"
    )


def pending_batches(raw_counts: DataFrame, status: DataFrame) -> DataFrame:
    """Batches in the feed whose latest run is not SUCCESS, with why and how many records.

    ``raw_counts`` has one row per batch (batch_id, raw_records). The status
    table has one row per batch id ever run: bounded by the calendar, so it
    is broadcast.
    """
    joined = raw_counts.join(F.broadcast(status.select("batch_id", "status")), "batch_id", "left")
    pending = joined.where(F.col("status").isNull() | (F.col("status") != SUCCESS))
    reason = (
        F.when(F.col("status").isNull(), "new")
        .when(F.col("status") == FAILED, "failed")
        .when(F.col("status") == RUNNING, "running")
        .otherwise(F.lower(F.col("status")))
    )
    return pending.select("batch_id", reason.alias("reason"), F.col("raw_records").cast("long"))


def pending_rows(tagged: DataFrame, pending: DataFrame) -> DataFrame:
    """Feed rows of pending batches, repeated headers included.

    The pending list has one row per batch id, so the semi-join broadcasts it.
    """
    return tagged.join(F.broadcast(pending.select("batch_id")), "batch_id", "left_semi")
