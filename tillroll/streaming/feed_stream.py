"""Cleaning, loading and weekly figures kept up to date while feed records stream in.

Feed records arrive as Parquet files in a folder. Two Structured Streaming
queries read them, and what a micro-batch costs follows from its new records
alone:

- *records* stages the new records, normalised, with their validity and the
  rules each broke, in a folder named for the micro-batch;
- *winners* keeps which record of each week and transaction is best in Spark's
  state store, by its file and line. New records are merged with it, and only
  the transactions they belong to are written to a log.

``publish_weeks`` then brings the outputs of the weeks with new records up to
date: the clean table, both quarantines, the row accounting and the weekly
trend. Its cost follows from the size of these weeks; it runs once after any
number of micro-batches. A late record that wins replaces the earlier winner.

Progress and winners live in the stream checkpoints, logs are keyed by the
micro-batch, and every output replaces whole weeks. So a restart neither loses
nor repeats a record, and what a stop interrupted is written again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, trends
from tillroll.operators.accounting import record_accounting
from tillroll.schema import CLEAN_COLUMNS, RAW_SCHEMA, TEXT_FIELDS
from tillroll.session import output_root, setting, small_reads
from tillroll.sinks.files import is_directory, list_partitions, write_batches
from tillroll.sinks.warehouse import read_table
from tillroll.sources.tables import table_path


@dataclass(frozen=True)
class StreamLayout:
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def stage(self) -> str:
        return f"{self.root}/_stage"

    @property
    def winners(self) -> str:
        return f"{self.root}/_winners"

    def published(self, log: str) -> str:
        """Folder names below it tell up to which micro-batch a log is published."""
        return f"{self.root}/_published/{log.rsplit('/', 1)[1]}"

    @property
    def transactions(self) -> str:
        return f"{self.root}/transactions"

    @property
    def invalid(self) -> str:
        return f"{self.root}/quarantine/invalid"

    @property
    def duplicates(self) -> str:
        return f"{self.root}/quarantine/duplicates"

    @property
    def accounting(self) -> str:
        return f"{self.root}/accounting"

    @property
    def trend(self) -> str:
        return f"{self.root}/weekly_trend"


STAGE_COLUMNS = ["file_path", "line_no", "batch_id", *TEXT_FIELDS, "is_valid", "quality_score", "reject_reasons", "is_header"]


def _stage_rows(records: DataFrame) -> DataFrame:
    """New records of known weeks with their validity, score and rule breaks.

    Repeated headers are staged too, marked, so that only they are left out of
    the raw count and nothing else is.
    """
    tagged = cleaning.tag_batch_id(records).where(F.col("batch_id").isNotNull())
    marked = tagged.withColumn("is_header", cleaning.is_repeated_header())
    normalized = cleaning.normalize_fields(marked)
    validated = normalized.withColumn("is_valid", cleaning.is_valid() & ~F.col("is_header"))
    scored = cleaning.classify(validated)
    reasons = F.when(~F.col("is_valid") & ~F.col("is_header"), cleaning.reject_reasons())
    return scored.select(*STAGE_COLUMNS[:-2], reasons.alias("reject_reasons"), "is_header")


def best_so_far(valid: DataFrame) -> DataFrame:
    """The best record of each week and transaction, as one value that later records can be compared with.

    It names the record and has none of its fields, which are staged already.
    """
    record = F.struct((-F.col("quality_score")).alias("rank"), *cleaning.RECORD_ID)
    return valid.groupBy(*cleaning.DEDUP_KEY).agg(F.min(record).alias("best"))


#: Keeps the state on the executors' disks, so that it may outgrow their memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _write_log(df: DataFrame, log: str, epoch: int, gather: bool) -> None:
    """Write a micro-batch by week; ``gather`` brings the rows of a week together, else each task writes a file for each of its weeks.

    Gathering needs adaptive execution, which a stream's session has off for
    its state. The state is settled by then, and it is off again afterwards.
    """
    if not gather:
        _save_log(df, log, epoch)
        return
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "true"):
        _save_log(df.hint("rebalance", "batch_id"), log, epoch)


def _save_log(df: DataFrame, log: str, epoch: int) -> None:
    df.write.mode("overwrite").partitionBy("batch_id").parquet(f"{log}/epoch={epoch}")


def _new_weeks(spark: SparkSession, layout: StreamLayout) -> tuple[set[str], dict[str, int]]:
    """Weeks with micro-batches that are not published yet, by folder names alone, and the last micro-batch of each log."""
    weeks, last = set(), {}
    for log in (layout.stage, layout.winners):
        done = max(map(int, list_partitions(spark, layout.published(log), "epoch")), default=-1)
        epochs = [e for e in map(int, list_partitions(spark, log, "epoch")) if e > done]
        weeks.update(w for e in epochs for w in list_partitions(spark, f"{log}/epoch={e}"))
        if epochs:
            last[log] = max(epochs)
    return weeks, last


def publish_weeks(spark: SparkSession, layout: StreamLayout) -> list[str]:
    """Bring every output of the weeks with new records up to date; returns these weeks."""
    found, last = _new_weeks(spark, layout)
    weeks = sorted(found)
    if weeks:
        staged = spark.read.parquet(layout.stage).where(F.col("batch_id").isin(weeks))
        rows = staged.where(~F.col("is_header"))
        log = best_so_far(rows.where("is_valid"))
        if list_partitions(spark, layout.winners, "epoch"):  # else that query has not begun yet
            log = spark.read.schema(log.schema).parquet(layout.winners).where(F.col("batch_id").isin(weeks))
        sizes = staged.groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"))
        # All three outputs are written from here, where the rows of a week lie together.
        fated = cleaning.fates_by_winners(rows, log, sizes).persist(StorageLevel.DISK_ONLY)
        rejected = ["file_path", "line_no", "batch_id", *TEXT_FIELDS]
        clean = cleaning.cast_clean_records(fated.where("fate = 'clean'")).select(*CLEAN_COLUMNS)
        invalid = fated.where("fate = 'invalid'").select(*rejected, "reject_reasons")
        duplicates = fated.where("fate = 'duplicate'").select(*rejected)
        for df, path in ((clean, layout.transactions), (invalid, layout.invalid), (duplicates, layout.duplicates)):
            write_batches(df, path, gathered=True)
        fated.unpersist()
        raw = staged.groupBy("batch_id").agg(F.count_if(~F.col("is_header")).alias("raw_records"))
        loaded = read_table(spark, layout.transactions).where(F.col("batch_id").isin(weeks))
        counted = [spark.read.schema(df.schema).parquet(path).where(F.col("batch_id").isin(weeks)) for df, path in ((invalid, layout.invalid), (duplicates, layout.duplicates))]
        write_batches(record_accounting(raw, loaded, *counted), layout.accounting)
        write_batches(trends.weekly_trend(loaded), layout.trend)
    for log, epoch in last.items():
        spark.range(0).write.mode("overwrite").parquet(f"{layout.published(log)}/epoch={epoch}")
    return weeks


def run_feed_stream(
    spark: SparkSession,
    source: str,
    layout: StreamLayout,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list:
    """Start the two queries over the Parquet feed files at ``source``; returns them.

    With ``available_now`` they process what is there, in as many
    micro-batches as ``max_files_per_trigger`` makes, and the outputs are
    published. Otherwise the queries keep running, and the caller owns them
    and calls publish_weeks whenever the outputs should be current.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if not is_directory(spark, source):
        # A single file is named as a one-name glob ({name}); the file source
        # takes a plain path as the base folder of its partitions.
        folder, name = source.rstrip("/").rsplit("/", 1)
        source = f"{folder}/{{{name}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = _stage_rows(reader.parquet(source))
    queries = []
    # Files are cut into pieces by the settings of this session while a query runs, not by those it keeps from its start.
    with small_reads(spark):
        for name, df, log, mode in (("records", records, layout.stage, "append"), ("winners", best_so_far(records.where("is_valid")), layout.winners, "update")):
            writer = df.writeStream.queryName(f"feed {name}").outputMode(mode).option("checkpointLocation", f"{layout.checkpoint}/{name}")
            writer = writer.foreachBatch(lambda rows, epoch, log=log: _write_log(rows, log, epoch, gather=log == layout.winners))
            with setting(spark, "spark.sql.streaming.stateStore.providerClass", STATE_STORE):
                queries.append((writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start())
        if available_now:
            for query in queries:
                query.awaitTermination()
    if available_now:
        publish_weeks(spark, layout)
    return queries


def _streamed(spark: SparkSession, data_dir: str, name: str) -> StreamLayout:
    layout = StreamLayout(output_root(spark, name))
    run_feed_stream(spark, table_path(data_dir, "order_feed"), layout)
    return layout


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the table; returns the final table."""
    return read_table(spark, _streamed(spark, data_dir, "stream-ingest").transactions)


def stream_record_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed; returns the per-batch row accounting it kept up to date."""
    layout = _streamed(spark, data_dir, "stream-accounting")
    return spark.read.parquet(layout.accounting).select(
        "batch_id", "raw_records", "clean_records", "invalid_records", "duplicate_records", "difference", "clean_pct", "passed"
    )


def stream_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed; returns the weekly trend it kept up to date."""
    layout = _streamed(spark, data_dir, "stream-trend")
    return spark.read.parquet(layout.trend).select("batch_id", "orders", "customers", "quantity", "sales", "avg_order_value")
