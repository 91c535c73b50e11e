"""Uploads through the weekly job, and reports rebuilt one by one."""

from __future__ import annotations

import glob
import os

import pytest
from tillroll.plans.run_queries import rebuild_missing_reports
from tillroll.plans.weekly_job import ingest_weekly_batches


def test_only_missing_reports_are_rebuilt(spark, scratch, data_root):
    folder = os.path.join(data_root, "sf0.001")
    every = rebuild_missing_reports(spark, folder, scratch).collect()
    weeks = {r["batch_id"] for r in every} - {"all"}
    assert len(every) == 8 * len(weeks) + 3 and weeks
    assert all(r["row_count"] == 1 for r in every if r["report"] in ("sales_overview", "evaluation", "historical_totals"))
    week = min(weeks)
    gone = [f"{scratch}/weekly/payment_summary/batch_id={week}", f"{scratch}/recommendations/batch_id={week}", f"{scratch}/history/weekly_trend"]
    for name in (n for g in gone for n in glob.glob(f"{g}/part-*")):
        os.remove(name)
    kept = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch}/**/part-*", recursive=True)}
    again = rebuild_missing_reports(spark, folder, scratch).collect()
    assert {r["report"] for r in again} == {"payment_summary", "recommendations", "weekly_trend"} and len(again) == 3
    assert set(again) <= set(every)
    assert all(os.stat(f).st_mtime_ns == t for f, t in kept.items())
    assert rebuild_missing_reports(spark, folder, scratch).count() == 0
