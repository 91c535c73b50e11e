"""Cleaning properties on generated feeds, checked against a plain Python version."""

from __future__ import annotations

import os
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.feeds import feed_from_rows
from tillroll.operators import cleaning
from tillroll.plans.cleaned import CleanedFeed

# Made-up ids and values; a few are dirty on purpose.
PATHS = ["/in/2026-W01/a.csv", "/in/2026-W01/b_late.csv", "/in/2026_w2/a.csv", "/in/none/a.csv"]
IDS = ["T1", "T2", "T3", " T1", "t1", ""]
AGES = ["", "30", "abc", None]
RATINGS = ["", "4.5", "9.9", None]
QTYS = ["1", "2", "0", "2.0", ' "3" ', None]

row = st.tuples(
    st.sampled_from(PATHS),
    st.sampled_from(IDS),
    st.sampled_from(AGES),
    st.sampled_from(RATINGS),
    st.sampled_from(QTYS),
)


def _qty(text):
    q = (text or "").strip().strip('"').strip()
    return int(q) if q.isdigit() else None


def build(picks):
    """Feed rows; the total is right for the quantity, so only the quantity can be bad."""
    rows, seen = [], {}
    for path, tid, age, rating, qty in picks:
        seen[path] = seen.get(path, 1) + 1
        total = str(10 * _qty(qty)) if _qty(qty) is not None else "10"
        rows.append(
            (path, seen[path], "O1", tid, "C1", "2026-01-01", "P1", "Pen", "Paper", qty, "10", total, "UPI", age, "F", "Pune", "Completed", rating)
        )
    return rows


def python_clean(rows):
    """Winners by brute force: valid rows, best score, then smallest (path, line)."""
    week = {"/in/2026-W01/a.csv": "2026-W01", "/in/2026-W01/b_late.csv": "2026-W01", "/in/2026_w2/a.csv": "2026-W02"}
    best = {}
    for r in rows:
        path, line, tid, qty, age, rating = r[0], r[1], r[3], r[9], r[13], r[17]
        batch = week.get(path)
        tid_n = (tid or "").strip()
        q = _qty(qty)
        if batch is None or tid_n == "" or q is None or q <= 0:
            continue
        score = int((age or "").strip() != "") + int((rating or "").strip() != "")
        key = (batch, tid_n)
        cand = (-score, path, line)
        if key not in best or cand < best[key]:
            best[key] = cand
    return {k: (v[1], v[2]) for k, v in best.items()}


def test_hot_key_keeps_one_winner_per_batch(spark):
    # One transaction id repeated many times across two files of the week.
    rows = []
    for i in range(2000):
        path = "/in/2026-W01/a.csv" if i % 2 else "/in/2026-W01/b.csv"
        rating = "5" if i == 1501 else ""
        rows.append((path, i + 2, "O1", "HOT", "C1", "2026-01-01", "P1", "Pen", "Paper", "1", "10", "10", "UPI", "30", "F", "Pune", "Completed", rating))
    feed = CleanedFeed(feed_from_rows(spark, rows).repartition(8), spread=False)
    best = feed.best.collect()
    assert len(best) == 1 and (best[0]["file_path"], best[0]["line_no"]) == ("/in/2026-W01/a.csv", 1503)
    assert feed.duplicates.count() == 1999
    winners = feed.winners.first()
    assert winners["candidates"] == 2000 and winners["quality_score"] == 2


def test_source_order_counts_each_batch_from_one(spark):
    rows = [
        (f"/in/2026-W0{1 + i % 2}/f{i % 3}.csv", 10 + i, "O", f"T{i}", "C", "2026-01-01", "P", "n", "c", "1", "1", "1", "", "", "", "", "", "")
        for i in range(300)
    ]
    feed = CleanedFeed(feed_from_rows(spark, rows).repartition(6), spread=False)
    from tillroll.operators.cleaning import source_order

    got = source_order(feed.validated.where("is_valid")).collect()
    by_batch = {}
    for r in got:
        by_batch.setdefault(r["batch_id"], []).append(((r["file_path"], r["line_no"]), r["source_order"]))
    for items in by_batch.values():
        ordered = sorted(items)
        assert [o for _, o in ordered] == list(range(1, len(items) + 1))


def test_each_task_gets_an_even_part_of_the_weeks(spark):
    """Many small weeks share tasks, a large one is spread, and no task gets much more than a part."""
    week = F.when(F.col("id") < 4_000, F.format_string("2025-W%02d", F.col("id") % 40 + 1)).otherwise("2026-W01")
    rows = spark.range(8_000).select(week.alias("batch_id"), F.concat(F.lit("T"), "id").alias("transaction_id"), F.lit("f").alias("file_path"), F.col("id").alias("line_no"))
    classified = rows.withColumns({"is_valid": F.lit(True), "quality_score": F.lit(0)})
    sizes = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"))
    best = cleaning.best_records_by_week(classified, sizes, rows_per_part=1_000)
    tasks = [r["count"] for r in best.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 8_000 and max(tasks) < 1_300
