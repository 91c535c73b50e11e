"""The partitioned transactions table."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import CLEAN_COLUMNS, CLEAN_SCHEMA
from tillroll.sinks.files import list_partitions, write_batches


def _ddl_columns() -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CLEAN_SCHEMA.fields)


def ensure_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the external table, partitioned by batch_id, if it does not exist."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_ddl_columns()}) USING parquet "
        f"PARTITIONED BY (batch_id) LOCATION '{location}'"
    )


def load_partitions(
    spark: SparkSession, clean: DataFrame, table: str, location: str, empty_batches: Iterable[str] = ()
) -> None:
    """Attach or replace one partition per batch of ``clean``; repeating it adds nothing.

    Rows are written to the batch folders with dynamic overwrite, so a batch
    written again replaces its own folder and no other. The catalog then
    picks up the folders present.
    """
    ensure_table(spark, table, location)
    write_batches(clean.select(*CLEAN_COLUMNS), location, empty_batches=empty_batches)
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)


def switch_partitions(spark: SparkSession, clean: DataFrame, table: str, location: str, gathered: bool = False) -> list[str]:
    """Load one partition per batch of ``clean`` so that readers see a batch's old rows or its new ones, never a mix.

    The rows go to a folder of their own first; then the catalog is told, batch
    by batch, that the partition lies there now. Readers of ``table`` that have
    begun go on with the old files, which stay. ``gathered`` is that of
    write_batches. Returns the batches switched.
    """
    ensure_table(spark, table, location)
    version = f"{location.rstrip('/')}/_versions/{uuid.uuid4().hex[:12]}"
    write_batches(clean.select(*CLEAN_COLUMNS), version, gathered=gathered)
    batches = list_partitions(spark, version)
    for batch in batches:
        partition, folder = f"PARTITION (batch_id = '{batch}')", f"{version}/batch_id={batch}"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return batches


def read_table(spark: SparkSession, location: str, batch_id: str | None = None) -> DataFrame:
    """Rows of the table at ``location``, all batches or one; a filter on batch_id prunes folders."""
    df = spark.read.schema(CLEAN_SCHEMA).parquet(location).select(*CLEAN_COLUMNS)
    return df if batch_id is None else df.where(F.col("batch_id") == F.lit(batch_id))
