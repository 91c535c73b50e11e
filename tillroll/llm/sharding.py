"""Shuffle documents into shards, in two passes.

The first pass scatters the records with seeded hashes: a document's id alone
decides its shard, and inside the shard a second hash deals it to one of many
buckets, each small enough for a task's memory. The second pass gives each
bucket a Fisher-Yates shuffle and writes it. Read in bucket order, a shard is a
uniformly random order of its records, whatever the order of the input was.

The shard is the one whose own hash of the id is highest. With one shard more,
a record either stays or moves to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Text bytes of a bucket, about. A task shuffles one bucket in memory, so let it grow with the executors:
#: 32 MB give 1,000 tasks for 32 GB, 512 MB give 200,000 for 100 TB.
BUCKET_BYTES = 32 << 20
_SEED = 1_000_003


def shard_of(key: Column, shards: int, seed: int = _SEED) -> Column:
    """The shard, 0 to shards - 1, of a key; a null key has one too."""
    return F.array_max(F.array(*[F.struct(F.xxhash64(F.lit(seed + n), key).alias("hash"), F.lit(n).alias("shard")) for n in range(shards)]))["shard"]


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def write_shards(docs: DataFrame, folder: str, shards: int, bucket_bytes: int = BUCKET_BYTES, seed: int = _SEED) -> DataFrame:
    """Write all rows of docs into folder, one sub-folder per shard, shuffled; return them as read back.

    docs needs doc_id and text; all its columns are written, but for any named
    shard, bucket or place: the shard, the bucket in it and the place in that.
    Rows with the same doc_id share a shard. The order depends on the rows and
    the seed alone, not on how the input is split; only rows whose id and text
    repeat until they would overfill a bucket are dealt by their position in
    the input. A task holds one bucket. An empty table gives an empty folder.
    """
    docs = docs.drop("shard", "bucket", "place")
    record = F.struct(*docs.columns).alias("record")
    size = text_bytes(F.col("text")) + 1
    same = F.xxhash64(F.lit(seed - 1), "doc_id", "text")
    shard = shard_of(F.col("doc_id"), shards, seed).alias("shard")
    # One row for each shard; a shard has as many buckets as its own bytes ask for.
    sizes = {r["shard"]: r["bytes"] for r in docs.groupBy(shard).agg(F.sum(size).alias("bytes")).collect()}
    buckets = [max(1, -(-sizes.get(n, 0) // bucket_bytes)) for n in range(shards)]
    first = F.get(F.lit([sum(buckets[:n]) for n in range(shards)]), F.col("shard"))
    # At most twice as many groups as buckets, since each holds more than half a bucket's bytes.
    groups = docs.groupBy(same.alias("same")).agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows"))
    crowds = groups.where((F.col("rows") > 1) & (F.col("bytes") > bucket_bytes / 2)).select("same", F.lit(True).alias("crowd"))
    scatter = F.when(F.col("crowd"), F.xxhash64("same", "position")).otherwise(F.col("same"))
    dealt = (
        docs.select(shard, same.alias("same"), F.monotonically_increasing_id().alias("position"), record)
        .join(F.broadcast(crowds), "same", "left")
        .select("shard", (first + F.pmod(scatter, F.get(F.lit(buckets), F.col("shard")))).cast("int").alias("part"), "same", "record")
    )
    shuffled = (
        dealt.repartitionById(sum(buckets), "part")
        .sortWithinPartitions("same")
        .groupBy("part")
        .agg(F.min("shard").alias("shard"), F.collect_list("record").alias("records"))
        .select("shard", "part", F.posexplode(F.shuffle("records", F.lit(seed))).alias("place", "record"))
        .select("record.*", (F.col("part") - first).alias("bucket"), "place", "shard")
    )
    shuffled.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(shuffled.schema).parquet(folder)


def with_slots(written: DataFrame) -> DataFrame:
    """Adds slot to rows that write_shards returned: the place in the whole shard, from 0 on without gaps."""
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row for each bucket
    starts = written.groupBy("shard", "bucket").count().select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return written.join(starts, ["shard", "bucket"]).withColumn("slot", F.col("_start") + F.col("place")).drop("_start")
