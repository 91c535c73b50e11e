"""Spark session settings and the shared folder for written intermediates."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.tillroll.outputDir"

#: Compressed input of one task that moves whole records.
READ_SIZE = "32m"


def build_session(master: str | None = None, app_name: str = "tillroll", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings these jobs assume: AQE on, UTC, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Another value of a session setting for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Files are read in pieces of READ_SIZE at most for a while.

    A task that deals records out to more than some 200 others holds all it has
    read until the end, so its memory follows from the size of these pieces.
    """
    name, size = "spark.sql.files.maxPartitionBytes", spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with setting(spark, name, min(spark.conf.get(name), READ_SIZE, key=size)):
        yield


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Taken from the session's ``spark.checkpoint.dir``. Only a local session
    without one gets a private temporary folder; a cluster session must name
    a shared folder, since executors on other hosts cannot see a local one.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tillroll-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def output_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs.

    ``spark.tillroll.outputDir`` names the parent when set; otherwise the
    run writes below the checkpoint folder.
    """
    parent = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{checkpoint_root(spark)}/tillroll-runs"
    return f"{parent.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
