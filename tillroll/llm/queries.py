"""The operators applied to whole tables; each query takes (spark, folder).

The folder holds documents, pages and embeddings as Parquet tables. Tokenizer
files are looked for in the folder that the environment variable TOKENIZER_DIR
names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import fingerprints, language, main_text, mixing, piece_tokens, repeated_passages, sharding, simhash, token_files, top_k
from tillroll.llm.shared import read_table, staged, word_count
from tillroll.session import output_root

SHARDS = 16
BEST = 20
END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a checksum of their id; kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last third comes from the next document."""
    docs = read_table(spark, folder, "documents")
    text, following = (F.coalesce(c, F.lit("")) for c in ("text", "next_text"))
    replaced = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), F.col("n_chars").cast("int") - replaced), F.substring(following, F.lit(1), replaced))
    rows = (
        fingerprints.with_next(docs, {"sketch": fingerprints.text_sketch(F.col("text"))})
        .withColumn("n_chars", F.char_length(text).cast("long"))
        .withColumn("edited", edited)
        .withColumn("edited_sketch", fingerprints.text_sketch(F.col("edited")))
    )
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.sketch_text(F.col("sketch")).alias("fingerprint"),
        fingerprints.sketch_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        fingerprints.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        fingerprints.containment(F.col("edited_sketch"), F.col("sketch")).alias("edited_within"),
        fingerprints.distinct_shingles(F.col("sketch")).alias("distinct_shingles"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others, over components in steps of 1/64."""
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long"))
    rows = read_table(spark, folder, "embeddings").where(usable & F.col("vec_id").isNotNull())
    vectors = staged(rows.select("vec_id", F.monotonically_increasing_id().alias("number"), scaled.alias("vector")), "vectors")
    return top_k.top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), BEST).withColumn("rank", F.col("rank").cast("int"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into 16 shards by their ids, read back from the shard files."""
    written = sharding.write_shards(read_table(spark, folder, "documents").select("doc_id", "text"), output_root(spark, "shards"), SHARDS)
    digests = written.select("doc_id", sharding.text_bytes(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard", "bucket", "place")
    return sharding.with_slots(digests).select(
        "doc_id", (F.col("size") + 1).alias("size"), "text_crc32", F.lit("key").alias("law"), "shard", "slot", sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard")
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", main_text.extract_main_text(F.col("html")).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def piece_round_trip(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's sentence-piece ids and of the text decoded from them."""
    path = model_path or tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", piece_tokens.round_trip(path)(F.col("text")).alias("pieces"))
    return docs.select(
        "doc_id",
        F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("pieces.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("pieces.text", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 3, 1, 2 in turn."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def token_store(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each document's token ids begin in flat token files, and their checksum, read back from the files."""
    store = output_root(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), store, tokenizer_path or tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, store).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, from a model that never saw the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    model = language.learn(docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))
    told = docs.select("doc_id", language.language_of(model)(F.col("text")).alias("told"))
    return told.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("told.language").alias("lang_pred"), F.col("told.score").alias("score"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id of its group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes or more that an earlier one has too."""
    found = repeated_passages.without_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
