"""The weekly batch job: landed records in, loaded table, quarantines, reports and ledger out.

For every batch that still needs processing (new, failed, or left running
by a stopped run) the job

1. appends a RUNNING event to the run ledger,
2. classifies every record as clean, invalid or duplicate in one pass and
   stages the result in the output folder,
3. writes the invalid and duplicate rows to the batch's quarantine folders,
4. proves raw = clean + invalid + duplicate, counting raw from the input,
5. loads the clean rows of balanced batches as their table partitions,
6. publishes the weekly, recommendation, evaluation and history reports,
7. appends SUCCESS, or FAILED for a batch that does not balance or has no
   clean row.

All pending batches are processed together, with batch_id in every key.
SUCCESS is written last, so a stop anywhere leaves the batch RUNNING and a
rerun redoes it whole; every output is written by replacing the batch's own
folders, so a redo never duplicates rows. A rerun with nothing pending
still rebuilds report files that are missing for finished batches.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import cleaning
from tillroll.operators.accounting import finish_accounting
from tillroll.operators.ledger import batch_status, pending_batches, pending_rows
from tillroll.plans import publish
from tillroll.plans.cleaned import CleanedFeed
from tillroll.plans.concurrent import run_together
from tillroll.plans.history import History
from tillroll.schema import (
    DEFAULT_MIN_CONFIDENCE,
    DEFAULT_MIN_PAIR_COUNT,
    EVALUATION_METHOD,
    FAILED,
    LEDGER_SCHEMA,
    RUNNING,
    SUCCESS,
    TEXT_FIELDS,
    WARM_UP_MODE,
)
from tillroll.session import small_reads
from tillroll.sinks.files import list_partitions, path_exists, write_batches
from tillroll.sinks.warehouse import load_partitions, read_table
from tillroll.sources.tables import read_run_ledger

STOP_POINTS = ("started", "staged", "quarantined", "loaded", "reported")


class JobStopped(RuntimeError):
    """Raised when a run is asked to stop at one of its steps."""


@dataclass(frozen=True)
class Layout:
    """Where a job keeps its outputs, below one root folder."""

    root: str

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
    def ledger(self) -> str:
        return f"{self.root}/run_ledger"

    @property
    def history(self) -> str:
        return f"{self.root}/history"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    def stage(self, run_id: str) -> str:
        return f"{self.root}/_stage/run={run_id}"


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("raw_records", T.LongType()),
        T.StructField("clean_records", T.LongType()),
        T.StructField("invalid_records", T.LongType()),
        T.StructField("duplicate_records", T.LongType()),
        T.StructField("rejected_records", T.LongType()),
        T.StructField("balanced", T.BooleanType()),
        T.StructField("status", T.StringType()),
        T.StructField("rule_count", T.LongType()),
        T.StructField("evaluation_mode", T.StringType()),
    ]
)


def seed_ledger(spark: SparkSession, events: DataFrame, layout: Layout) -> None:
    """Start the job's ledger from existing events, once."""
    if not path_exists(spark, layout.ledger):
        events.select(*[f.name for f in LEDGER_SCHEMA.fields]).write.mode("append").parquet(layout.ledger)


def seed_finished_weeks(spark: SparkSession, feed: DataFrame, layout: Layout) -> None:
    """Load the weeks of ``feed`` that the ledger calls finished, as their earlier runs left them.

    New weeks are evaluated against them, and the history covers them. Their
    reports were published then and are not made again.
    """
    # One row per weekly batch id: a short list.
    finished = [r["batch_id"] for r in latest_status(spark, layout).where(F.col("status") == SUCCESS).select("batch_id").collect()]
    write_batches(CleanedFeed(feed, weeks=finished).clean_by_week, layout.transactions, gathered=True)


def append_events(spark: SparkSession, layout: Layout, rows: list[tuple]) -> None:
    if rows:
        spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(layout.ledger)


def _step(spark: SparkSession, name: str) -> None:
    """Name the Spark jobs of the next step, as monitoring shows them."""
    spark.sparkContext.setJobDescription(f"weekly job: {name}")


def _stop(stop_after: str | None, point: str) -> None:
    if stop_after == point:
        raise JobStopped(point)


def below(path: str) -> Column:
    """True for records and files whose file_path is ``path`` or lies below it."""
    prefix = path.rstrip("/")
    return (F.col("file_path") == prefix) | F.col("file_path").startswith(prefix + "/")


def raw_by_week(records: DataFrame) -> DataFrame:
    """Records of each week except repeated headers, and the folder of its first file; paths are tagged once a file."""
    files = records.groupBy("file_path").agg(F.count_if(~cleaning.is_repeated_header()).alias("records"))
    weeks = cleaning.tag_batch_id(files).where(F.col("batch_id").isNotNull()).groupBy("batch_id")
    return weeks.agg(F.sum("records").alias("raw_records"), F.regexp_replace(F.min("file_path"), "/[^/]*$", "").alias("input_path"))


def stage_classified(feed: CleanedFeed, location: str, sizes: DataFrame | None = None) -> DataFrame:
    """Write every record of the pending batches with its fate, then read it back.

    Each record moves once, to the task that settles its fate and writes it.
    Staging it means the quarantines, the table and the counts all read the
    same classified rows. ``sizes`` has about how many ``records`` each batch
    has, if that is known.
    """
    fated = cleaning.fates_by_week(feed.classified, feed.sizes if sizes is None else sizes)
    reasons = F.when(~F.col("is_valid"), cleaning.reject_reasons())
    staged = fated.select("file_path", "line_no", "batch_id", *TEXT_FIELDS, "fate", reasons.alias("reject_reasons"))
    with small_reads(staged.sparkSession):
        staged.write.mode("overwrite").partitionBy("batch_id", "fate").parquet(location)
    return staged.sparkSession.read.schema(staged.schema).parquet(location)


def ingest_weekly_batches(
    spark: SparkSession,
    feed: DataFrame,
    layout: Layout,
    path: str | None = None,
    reasons: tuple[str, ...] | None = None,
    min_pair_count: int = DEFAULT_MIN_PAIR_COUNT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    stop_after: str | None = None,
    table: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Process the pending batches of ``feed`` and return one summary row per batch.

    ``path`` keeps only records of files equal to it or below it; ``reasons``
    keeps only pending batches with those reasons ('new', 'failed',
    'running'). ``stop_after`` names a step after which the run raises
    JobStopped, as a stop at that point would leave it. ``run_id`` names the
    folder (see Layout.stage) where the classified records stay.
    """
    if stop_after is not None and stop_after not in STOP_POINTS:
        raise ValueError(f"stop_after must be one of {STOP_POINTS}")
    table = table or f"tillroll_tx_{uuid.uuid5(uuid.NAMESPACE_URL, layout.root).hex[:12]}"
    records = feed.where(below(path)) if path else feed
    _step(spark, "find pending batches")
    events = read_run_ledger(spark, layout.ledger)
    status = batch_status(events)
    succeeded = {r["batch_id"] for r in status.where(F.col("status") == SUCCESS).select("batch_id").collect()}
    counted = raw_by_week(records)
    # One row per weekly batch id of the feed: a short list, so the records are read once for it.
    raw = spark.createDataFrame([r for r in counted.collect() if r["batch_id"] not in succeeded], counted.schema)
    pending = pending_batches(raw.select("batch_id", "raw_records"), status)
    if reasons is not None:
        pending = pending.where(F.col("reason").isin(list(reasons)))
    # One row per pending weekly batch: a short list that drives the ledger writes.
    todo = pending.join(raw.select("batch_id", "input_path"), "batch_id").orderBy("batch_id").collect()
    if not todo:
        _rebuild_missing_reports(spark, layout, status, min_pair_count, min_confidence)
        return spark.createDataFrame([], SUMMARY_SCHEMA)

    run_id = run_id or uuid.uuid4().hex[:12]
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    max_seq = events.agg(F.max("seq")).first()[0] or 0
    batches = [r["batch_id"] for r in todo]
    append_events(
        spark,
        layout,
        [(max_seq + i + 1, r["batch_id"], r["input_path"], started, None, 0, 0, 0, RUNNING, "started") for i, r in enumerate(todo)],
    )
    _stop(stop_after, "started")

    _step(spark, "classify and stage records")
    chosen = spark.createDataFrame([(b,) for b in batches], "batch_id string")
    scan = CleanedFeed(cleaning.tag_batch_id(records).where(F.col("batch_id").isin(batches)), tagged=True)
    work = CleanedFeed(pending_rows(scan.records, chosen), tagged=True, spread=False)
    sizes = spark.createDataFrame([(r["batch_id"], r["raw_records"]) for r in todo], "batch_id string, records long")
    staged = stage_classified(work, layout.stage(run_id), sizes)
    _stop(stop_after, "staged")

    _step(spark, "write quarantines")
    invalid = staged.where(F.col("fate") == "invalid").select(
        "file_path", "line_no", "batch_id", *TEXT_FIELDS, "reject_reasons"
    )
    duplicates = staged.where(F.col("fate") == "duplicate").select("file_path", "line_no", "batch_id", *TEXT_FIELDS)
    fate_counts = {
        (r["batch_id"], r["fate"]): r["n"]
        for r in staged.groupBy("batch_id", "fate").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    run_together(
        [
            lambda: write_batches(invalid, layout.invalid, empty_batches=[b for b in batches if (b, "invalid") not in fate_counts]),
            lambda: write_batches(
                duplicates, layout.duplicates, empty_batches=[b for b in batches if (b, "duplicate") not in fate_counts]
            ),
        ]
    )
    _stop(stop_after, "quarantined")

    # Raw records are counted from the input; the other three from what was written.
    def count_written(location: str, schema) -> dict:
        counted = spark.read.schema(schema).parquet(location).where(F.col("batch_id").isin(batches)).groupBy("batch_id").count()
        return {r["batch_id"]: r["count"] for r in counted.collect()}

    invalid_written, duplicates_written = run_together(
        [lambda: count_written(layout.invalid, invalid.schema), lambda: count_written(layout.duplicates, duplicates.schema)]
    )
    written = {"invalid_records": invalid_written, "duplicate_records": duplicates_written}
    raw_by_batch = {r["batch_id"]: r["raw_records"] for r in todo}
    rows = [
        (
            b,
            int(raw_by_batch[b]),
            int(fate_counts.get((b, "clean"), 0)),
            int(written["invalid_records"].get(b, 0)),
            int(written["duplicate_records"].get(b, 0)),
        )
        for b in batches
    ]
    counts_schema = "batch_id string, raw_records long, clean_records long, invalid_records long, duplicate_records long"
    accounting = {r["batch_id"]: r for r in finish_accounting(spark.createDataFrame(rows, counts_schema)).collect()}
    passing = [b for b in batches if accounting[b]["passed"]]

    _step(spark, "load table partitions")
    clean_rows = cleaning.cast_clean_records(staged.where((F.col("fate") == "clean") & F.col("batch_id").isin(passing)))
    # What an earlier run left of a batch that fails now goes too.
    failing = [b for b in batches if b not in passing]
    load_partitions(spark, clean_rows, table, layout.transactions, empty_batches=failing)
    history = History(spark, layout.history)
    if gone := history.weeks().intersection(failing):
        history.update(read_table(spark, layout.transactions), gone)
    if passing:
        in_table = read_table(spark, layout.transactions).where(F.col("batch_id").isin(passing))
        loaded = {r["batch_id"]: r["count"] for r in in_table.groupBy("batch_id").count().collect()}
    else:
        loaded = {}
    _stop(stop_after, "loaded")

    _step(spark, "publish reports")
    rule_counts = publish_reports(spark, layout, passing, status, min_pair_count, min_confidence)
    _stop(stop_after, "reported")

    _step(spark, "record run results")
    successes_before = status.where(F.col("status") == SUCCESS).count()
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    final_events, summary = [], []
    done = 0
    for i, b in enumerate(batches):
        a = accounting[b]
        ok = b in passing and loaded.get(b, 0) == a["clean_records"]
        rejected = a["invalid_records"] + a["duplicate_records"]
        if ok:
            done += 1
            message, state = "", SUCCESS
            mode = EVALUATION_METHOD if successes_before + done > 1 else WARM_UP_MODE
            rules = rule_counts.get(b, 0)
        else:
            state, mode, rules = FAILED, None, None
            if a["clean_records"] == 0:
                message = "no clean records"
            elif a["difference"] != 0:
                message = f"record accounting does not balance: difference {a['difference']}"
            else:
                message = f"table holds {loaded.get(b, 0)} rows, expected {a['clean_records']}"
        final_events.append(
            (max_seq + len(batches) + i + 1, b, todo[i]["input_path"], started, finished,
             a["raw_records"], a["clean_records"], rejected, state, message)
        )
        summary.append(
            (b, a["raw_records"], a["clean_records"], a["invalid_records"], a["duplicate_records"], rejected,
             a["difference"] == 0, state, rules, mode)
        )
    append_events(spark, layout, final_events)
    spark.sparkContext.setJobDescription(None)
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def _status_with(status: DataFrame, succeeded: list[str]) -> DataFrame:
    """The ledger status with this run's successful batches counted as SUCCESS."""
    spark = status.sparkSession
    if not succeeded:
        return status.select("batch_id", "status")
    fresh = spark.createDataFrame([(b, SUCCESS) for b in succeeded], "batch_id string, status string")
    return status.select("batch_id", "status").join(fresh.select("batch_id"), "batch_id", "left_anti").unionByName(fresh)


def publish_reports(
    spark: SparkSession,
    layout: Layout,
    batches: list[str],
    status: DataFrame,
    min_pair_count: int,
    min_confidence: float,
) -> dict[str, int]:
    """Weekly, recommendation and evaluation reports of ``batches``, then the history."""
    if not batches:
        return {}
    table = read_table(spark, layout.transactions)
    week = table.where(F.col("batch_id").isin(batches))
    publish.publish_weekly_reports(week, layout.reports)
    counts = publish.publish_rules_of(week, layout.reports, batches, min_pair_count, min_confidence)
    evaluation = publish.evaluation_for(table, _status_with(status, batches), min_pair_count, min_confidence, batches)
    publish.publish_evaluation(evaluation, layout.reports)
    history = History(spark, layout.history)
    history.update(table, {*batches, *(set(list_partitions(spark, layout.transactions)) - history.weeks())})
    publish.publish_history(history.weekly_trend(), history.category_trend(), history.totals(), layout.reports)
    return counts


def _rebuild_missing_reports(
    spark: SparkSession, layout: Layout, status: DataFrame, min_pair_count: int, min_confidence: float
) -> None:
    """Rebuild each report file of a finished batch that is missing, and no other."""
    # One row per batch id: a short list.
    finished = {r["batch_id"] for r in status.where(F.col("status") == SUCCESS).select("batch_id").collect()}
    loaded = finished.intersection(list_partitions(spark, layout.transactions))
    if loaded:
        table = read_table(spark, layout.transactions)
        publish.rebuild_missing_reports(table, status, loaded, layout.reports, min_pair_count, min_confidence)


def latest_status(spark: SparkSession, layout: Layout) -> DataFrame:
    return batch_status(read_run_ledger(spark, layout.ledger))
