"""Prepare a training corpus from the documents table, stage by stage.

Documents without any text in a language go, one document of each group of near
duplicates stays, the sources are mixed to their target weights, and what is
left is encoded into token ids. Each stage's result is written and read
again before the next one starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import language, mixing, piece_tokens, simhash
from tillroll.llm.queries import held_out, tokenizer_file
from tillroll.llm.shared import read_table, staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in some language; null texts and texts without a letter go."""
    return language.in_known_language(docs, language.learn(docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: 3-word shingles, fingerprints at most 3 bits apart."""
    return simhash.without_near_duplicates(docs, shingle_words=3, distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources: documents repeat, or are left out, as their source's budget asks."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source and the token ids of each document."""
    return docs.select("doc_id", "source", piece_tokens.encoder(tokenizer_file("piece_bpe_32k.model"))(F.col("text")).alias("token_ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
