"""The three input tables, read from a folder of Parquet files.

``order_feed`` holds landed batch records as a positional CSV reader returns
them, ``landed_files`` whole uploaded files, and ``run_ledger`` the
append-only log of earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import LEDGER_SCHEMA, RAW_FIELDS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records: file_path, line_no and the 16 text fields."""
    return spark.read.parquet(table_path(folder, "order_feed")).select("file_path", "line_no", *RAW_FIELDS)


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded files: file_path, size_bytes, landed_at and the whole body."""
    return spark.read.parquet(table_path(folder, "landed_files")).select("file_path", "size_bytes", "landed_at", "body")


def read_run_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Run ledger events with the ledger's column types."""
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields])


def read_folder_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_run_ledger(spark, table_path(folder, "run_ledger"))
