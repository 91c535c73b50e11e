"""Publishing reports as CSV files, one folder per batch, replaced batch by batch.

Layout below a report root:

    weekly/<report>/batch_id=<week>/part-*.csv     five weekly summaries and the overview
    recommendations/batch_id=<week>/part-*.csv     association rules
    evaluation/batch_id=<week>/part-*.csv          holdout evaluation line
    history/<report>/part-*.csv                    trend, category trend, totals

Every file has a header row; fields with commas, quotes or line breaks are
quoted with inner quotes doubled, and money is written with two decimals.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import baskets, holdout, reports, trends
from tillroll.plans.concurrent import run_together
from tillroll.sinks.files import CSV_OPTIONS, export_csv, export_csv_by_batch, has_files

WEEKLY_REPORTS = ["category_summary", "product_summary", "payment_summary", "order_status_summary", "customer_summary"]
OVERVIEW = "sales_overview"
HISTORY_REPORTS = ["weekly_trend", "historical_category_trend", "historical_totals"]


def weekly_report_frames(tx: DataFrame) -> dict[str, tuple[DataFrame, list[str], list[str]]]:
    """Each weekly report with its published order and money columns."""
    overview = reports.sales_overview(tx)
    category = reports.category_summary(tx)
    payment = reports.payment_summary(tx)
    status = reports.order_status_summary(tx)
    category_share = reports.sales_share(category, overview, "category").select("batch_id", "category", "sales_pct")
    payment_share = reports.sales_share(payment, overview, "payment_method").select("batch_id", "payment_method", "sales_pct")
    labels = reports.order_status_labels(status).select("batch_id", "order_status", "audit_note")
    overview_line = overview.join(reports.customer_ratios(overview), "batch_id")
    return {
        "category_summary": (
            category.join(category_share, ["batch_id", "category"]),
            reports.CATEGORY_ORDER,
            ["sales", "sales_pct"],
        ),
        "product_summary": (reports.product_summary(tx), reports.PRODUCT_ORDER, ["sales"]),
        "payment_summary": (
            payment.join(payment_share, ["batch_id", "payment_method"]),
            reports.PAYMENT_ORDER,
            ["sales", "sales_pct"],
        ),
        "order_status_summary": (status.join(labels, ["batch_id", "order_status"]), reports.STATUS_ORDER, ["sales"]),
        "customer_summary": (reports.customer_summary(tx), reports.CUSTOMER_ORDER, ["sales"]),
        OVERVIEW: (
            overview_line,
            ["batch_id"],
            ["total_sales", "avg_order_value", "orders_per_customer", "sales_per_customer"],
        ),
    }


def publish_weekly_reports(tx: DataFrame, root: str, names: Iterable[str] | None = None) -> None:
    """Write the named weekly reports, or all, one CSV folder per batch; a rerun replaces those batches."""
    frames = [(name, frame) for name, frame in weekly_report_frames(tx).items() if names is None or name in names]
    run_together(
        [
            (lambda name=name, df=df, order=order, money=money: export_csv_by_batch(df, f"{root}/weekly/{name}", order[1:], money))
            for name, (df, order, money) in frames
        ]
    )


def weekly_report_counts(spark: SparkSession, root: str, batches: Iterable[str] | None = None) -> DataFrame:
    """Rows per batch in each published weekly report file, read back from the files."""
    parts = []
    for name in WEEKLY_REPORTS:
        files = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(f"{root}/weekly/{name}")
        counted = files.groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counted.select(F.col("batch_id").cast("string"), F.lit(name).alias("report"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if batches is not None:
        out = out.where(F.col("batch_id").isin(list(batches)))
    return out


def publish_historical_reports(tx: DataFrame, root: str, names: Iterable[str] = HISTORY_REPORTS) -> dict[str, int]:
    """Rebuild the named history reports over every loaded batch; returns rows written per report."""
    return publish_history(trends.weekly_trend(tx), trends.category_trend(tx), trends.historical_totals(tx), root, names)


def publish_history(
    weekly: DataFrame, categories: DataFrame, totals: DataFrame, root: str, names: Iterable[str] = HISTORY_REPORTS
) -> dict[str, int]:
    """Write the named history reports from their figures; returns rows written per report.

    They have one row per batch (or per batch and category), so each is one file.
    """
    spark = weekly.sparkSession
    history_frames = {
        "weekly_trend": (trends.week_over_week(weekly), ["batch_id"], ["sales", "avg_order_value"]),
        "historical_category_trend": (categories, ["batch_id", "-sales", "category"], ["sales"]),
        "historical_totals": (totals, [], ["total_sales", "overall_aov"]),
    }

    def publish_one(name: str, df: DataFrame, order: list, money: list[str]) -> int:
        path = f"{root}/history/{name}"
        export_csv(df, path, order, money)
        return spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path).count()

    frames = [(name, frame) for name, frame in history_frames.items() if name in names]
    written = run_together([(lambda n=n, f=f: publish_one(n, *f)) for n, f in frames])
    return {name: count for (name, _), count in zip(frames, written)}


RULE_COLUMNS = ["product_a_id", "product_a_name", "product_b_id", "product_b_name", "pair_count", "support", "confidence"]


def publish_recommendations(rules: DataFrame, root: str, batches: Iterable[str]) -> dict[str, int]:
    """Write each batch's rules file and return the rule count of every batch.

    The rules stay on the executors' disks meanwhile, so the files and the
    counts come from the same rows. A batch without rules gets a file with the
    header only.
    """
    wanted = sorted(set(batches))
    staged = rules.where(F.col("batch_id").isin(wanted)).persist(StorageLevel.DISK_ONLY)
    # One row per batch: bounded by the number of weekly ids.
    counts = {r["batch_id"]: r["n"] for r in staged.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    export_csv_by_batch(
        staged.select("batch_id", *RULE_COLUMNS),
        f"{root}/recommendations",
        baskets.RULE_ORDER[1:],
        ["support", "confidence"],
        empty_batches=[b for b in wanted if b not in counts],
        places=4,
    )
    staged.unpersist()
    return {b: int(counts.get(b, 0)) for b in wanted}


def publish_rules_of(tx: DataFrame, root: str, batches: Iterable[str], min_pair_count: int, min_confidence: float) -> dict[str, int]:
    """publish_recommendations for ``batches`` of the clean table, whose baskets are worked out once."""
    items = baskets.basket_items(tx.where(F.col("batch_id").isin(list(batches))), with_names=True).persist(StorageLevel.DISK_ONLY)
    counts = publish_recommendations(baskets.association_rules(items, min_pair_count, min_confidence), root, batches)
    items.unpersist()
    return counts


EVALUATION_COLUMNS = [
    "evaluation_method",
    "train_batch",
    "eval_batch",
    "rules_evaluated",
    "recommendations_tested",
    "hits",
    "hit_rate_pct",
    "status_note",
]


def publish_evaluation(evaluation: DataFrame, root: str) -> None:
    """Write evaluation.csv for each evaluated batch, replacing the earlier one."""
    out = evaluation.select(*EVALUATION_COLUMNS, F.col("eval_batch").alias("batch_id"))
    export_csv_by_batch(out, f"{root}/evaluation", [], ["hit_rate_pct"])


def evaluation_for(
    tx: DataFrame, status: DataFrame, min_pair_count: int, min_confidence: float, batches: Iterable[str]
) -> DataFrame:
    """The evaluation line of each of ``batches`` against the given run status.

    Only the weeks evaluated and the weeks that trained their rules are read.
    Their baskets and pairs are counted once and stay on the executors' disks meanwhile.
    """
    priors = holdout.prior_batch(tx.select("batch_id"), status)
    # One row per evaluated week.
    runs = priors.where(F.col("eval_batch").isin(list(batches))).collect()
    priors = tx.sparkSession.createDataFrame(runs, priors.schema)
    items = baskets.basket_items(tx.where(F.col("batch_id").isin(sorted({week for run in runs for week in run if week})))).persist(StorageLevel.DISK_ONLY)
    orders_a = baskets.product_order_counts(items)
    pairs = baskets.pair_counts(items).persist(StorageLevel.DISK_ONLY)
    rules = baskets.train_rules(pairs, orders_a, min_pair_count, min_confidence)
    report = holdout.evaluation_report(priors, holdout.hit_rate(priors, rules, orders_a, pairs))
    report = tx.sparkSession.createDataFrame(report.collect(), report.schema)
    pairs.unpersist()
    items.unpersist()
    return report


def _rows_written(spark: SparkSession, path: str, batches: Iterable[str]) -> dict[str, int]:
    files = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)
    counted = files.where(F.col("batch_id").isin(list(batches))).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    return {r["batch_id"]: r["n"] for r in counted.collect()}


def rebuild_missing_reports(
    tx: DataFrame, status: DataFrame, finished: Iterable[str], root: str, min_pair_count: int, min_confidence: float
) -> list[tuple[str, str, int]]:
    """Write each report of the ``finished`` weeks that has no file, and no other.

    Returns (batch_id, report, rows) of each; a history report, which covers
    every week of ``tx``, has the batch_id "all".
    """
    spark, finished = tx.sparkSession, sorted(finished)
    if not finished:
        return []

    def without(report: str) -> tuple[str, ...]:
        return tuple(b for b in finished if not has_files(spark, f"{root}/{report}/batch_id={b}"))

    rebuilt: list[tuple[str, str, int]] = []

    def note(report: str, path: str, batches: Iterable[str]) -> None:
        written = _rows_written(spark, f"{root}/{path}", batches)
        rebuilt.extend((b, report, written.get(b, 0)) for b in batches)

    # Weekly reports that lack the same weeks are written together.
    alike: dict[tuple[str, ...], list[str]] = {}
    for name in (*WEEKLY_REPORTS, OVERVIEW):
        if missing := without(f"weekly/{name}"):
            alike.setdefault(missing, []).append(name)
    for missing, names in alike.items():
        publish_weekly_reports(tx.where(F.col("batch_id").isin(list(missing))), root, names)
        for name in names:
            note(name, f"weekly/{name}", missing)
    if missing := without("recommendations"):
        counts = publish_rules_of(tx, root, missing, min_pair_count, min_confidence)
        rebuilt.extend((b, "recommendations", n) for b, n in counts.items())
    if missing := without("evaluation"):
        publish_evaluation(evaluation_for(tx, status, min_pair_count, min_confidence, missing), root)
        note("evaluation", "evaluation", missing)
    if names := [n for n in HISTORY_REPORTS if not has_files(spark, f"{root}/history/{n}")]:
        rebuilt.extend(("all", name, n) for name, n in publish_historical_reports(tx, root, names).items())
    return rebuilt


REPORT_SCHEMA = T.StructType([T.StructField("report", T.StringType()), T.StructField("row_count", T.LongType())])
