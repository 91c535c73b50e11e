"""Plan shape: pushed-down filters, pruned columns, no Python, no whole-table window."""

from __future__ import annotations

import os

import pytest

from tillroll.operators import reports
from tillroll.plans import feed_queries, publish
from tillroll.sinks.files import write_batches
from tillroll.sinks.warehouse import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_reports_use_no_python_and_limit_dedup_before_the_shuffle(spark, folder):
    text = plan(feed_queries.category_summary(spark, folder))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "WindowGroupLimit" in text
    assert "ReadSchema: struct<file_path:string,line_no:bigint,order_id:string,transaction_id:string" in text
    assert "product_name" not in text.split("ReadSchema:")[1].split(">")[0]


def test_one_batch_scan_prunes_partitions(spark, folder, scratch):
    location = f"{scratch}/transactions"
    write_batches(feed_queries.clean_table(spark, folder), location)
    week = read_table(spark, location, "2025-W10")
    text = plan(reports.category_summary(week))
    assert "PartitionFilters: [isnotnull(batch_id" in text and "2025-W10" in text
    assert "customer_age" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_no_unpartitioned_window_over_transactions(spark, folder):
    text = plan(feed_queries.clean_table(spark, folder))
    assert "SinglePartition" not in text


def test_filters_on_the_week_do_not_search_the_path_again(spark, folder):
    assert plan(feed_queries.clean_table(spark, folder)).count("regexp_replace(file_path") == 1


def test_an_evaluation_is_worked_out_once(spark, folder):
    tx = feed_queries.clean_table(spark, folder).where("batch_id < '2025-W04'")
    status = spark.createDataFrame([(f"2025-W0{n}", "SUCCESS") for n in (1, 2, 3)], "batch_id string, status string")
    report = publish.evaluation_for(tx, status, 2, 0.1, ["2025-W02", "2025-W03"])
    assert report.count() == 2 and not report.inputFiles()
