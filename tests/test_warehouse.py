"""Loading partitions under readers, and audit figures worked out by hand from the worked example."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F
from tillroll import session
from tillroll.plans.run_queries import validate_warehouse
from tillroll.sinks.files import write_batches


def tuples(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_validation_reports_are_where_the_caller_wants_them(spark, scratch, data_root):
    total = validate_warehouse(spark, f"{data_root}/sf0.001", scratch).first()
    schema = "batch_id string, batch_records long, batch_sales double"
    assert spark.read.option("header", "true").schema(schema).csv(f"{scratch}/batch_totals").agg(F.sum("batch_records")).first()[0] == total["total_records"]
    for name, column in (("category_distribution", "category_records"), ("status_distribution", "status_count")):
        counted = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(f"{scratch}/{name}")
        assert counted.agg(F.sum(F.col(column).cast("long"))).first()[0] == total["total_records"]


def test_whole_records_are_read_in_small_pieces(spark, scratch, monkeypatch):
    """Each of many small files gets a task of its own, and so an output file, where tasks would read several."""
    files = 4 * spark.sparkContext.defaultParallelism
    spark.range(files).selectExpr("id", "'2026-W01' as batch_id").repartition(files, "id").write.option("maxRecordsPerFile", 1).parquet(f"{scratch}/in")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    monkeypatch.setattr(session, "READ_SIZE", "1k")
    write_batches(spark.read.parquet(f"{scratch}/in"), f"{scratch}/out", gathered=True)
    written = spark.read.parquet(f"{scratch}/out")
    assert len(written.inputFiles()) == written.count() == files
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
