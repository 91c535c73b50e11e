"""Per-batch Parquet and CSV outputs that a rerun replaces, batch by batch.

Outputs are written with Spark's dynamic partition overwrite: a write
replaces the ``batch_id=`` folders it writes and leaves every other batch
alone. A batch that has no rows this time writes nothing and so would keep
its earlier folder; ``empty_batches`` lists such batches so an empty file
replaces the old one.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import small_reads


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_partitions(spark: SparkSession, path: str, column: str = "batch_id") -> list[str]:
    """Values of the ``column=`` folders directly below ``path``."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append(name[len(prefix) :])
    return sorted(out)


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder with written data files directly in it."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and any(f.getPath().getName().startswith("part-") for f in fs.listStatus(p))


def write_batches(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    empty_batches: Iterable[str] = (),
    options: dict | None = None,
    gathered: bool = False,
) -> None:
    """Write ``df`` below ``path`` partitioned by batch_id, replacing only those batches.

    Rows are rebalanced by batch first: adaptive execution gives each batch
    a write task of a sensible size, splitting a very large batch over
    several tasks rather than writing one small file per batch per task.
    ``gathered`` rows are so already and are written where they are; what they
    come from is read in small pieces.
    """
    out = df if gathered else df.hint("rebalance", "batch_id")
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    spark = df.sparkSession
    with small_reads(spark) if gathered else nullcontext():
        writer.format(fmt).save(path)
    data_schema = T.StructType([f for f in df.schema.fields if f.name != "batch_id"])
    for batch in empty_batches:
        folder = f"{path.rstrip('/')}/batch_id={batch}"
        if path_exists(spark, folder):
            empty = spark.createDataFrame([], data_schema)
            w = empty.coalesce(1).write.mode("overwrite")
            for k, v in (options or {}).items():
                w = w.option(k, v)
            w.format(fmt).save(folder)


# Header row, '"' quoting with doubled inner quotes, and text kept exactly:
# Spark's writer would otherwise trim spaces at both ends of every value.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def money_text(df: DataFrame, columns: Iterable[str], places: int = 2) -> DataFrame:
    """Money and percentage columns as decimals with fixed places, so CSV shows 10.00; one too large for that stays as it is."""
    cols = set(columns)
    return df.select([F.coalesce(F.col(c).try_cast(f"decimal(38,{places})").cast("string"), F.col(c).cast("string")).alias(c) if c in cols else F.col(c) for c in df.columns])


def sort_columns(spec: Iterable) -> list:
    """Sort columns from names (a leading '-' means descending) or Column objects."""
    out = []
    for c in spec:
        if isinstance(c, str):
            out.append(F.desc(c[1:]) if c.startswith("-") else F.asc(c))
        else:
            out.append(c)
    return out


def export_csv_by_batch(
    df: DataFrame, path: str, order: list, money: Iterable[str] = (), empty_batches: Iterable[str] = (), places: int = 2
) -> None:
    """One CSV file per batch folder, header included, rows in ``order``.

    Rows are hash-partitioned by batch so each batch is written by one task
    into one file, then sorted inside the task in the published order.
    """
    out = money_text(df.repartition("batch_id").sortWithinPartitions("batch_id", *sort_columns(order)), money, places)
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)
    spark = df.sparkSession
    data_schema = T.StructType([f for f in out.schema.fields if f.name != "batch_id"])
    for batch in empty_batches:
        folder = f"{path.rstrip('/')}/batch_id={batch}"
        empty = spark.createDataFrame([], data_schema)
        w = empty.coalesce(1).write.mode("overwrite")
        for k, v in CSV_OPTIONS.items():
            w = w.option(k, v)
        w.csv(folder)


def export_csv(df: DataFrame, path: str, order: list, money: Iterable[str] = ()) -> None:
    """One CSV file, header included, rows in ``order``. For small, bounded reports."""
    out = df.repartition(1)
    if order:
        out = out.sortWithinPartitions(*sort_columns(order))
    out = money_text(out, money)
    writer = out.write.mode("overwrite")
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


# Marker for "no value" when reading CSV back: an unquoted empty field reads
# as this and then as null, while a quoted empty field stays ''.
_READ_NULL_MARKER = "\u0001null\u0001"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by the exporters back with the given column types.

    A quoted empty field is '' and an unquoted empty field is null, as written.
    """
    reader = (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("emptyValue", "")
        .option("nullValue", _READ_NULL_MARKER)
    )
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(path)
