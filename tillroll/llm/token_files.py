"""Write token ids as flat binary files, and read documents back from them.

A token store is a folder of parts. Each part holds three files without any
header, all little-endian:

- ``tokens``: the ids of its documents one after another, as unsigned 16-bit
  integers if every id of the vocabulary fits, else 32-bit;
- ``offsets``: one 64-bit integer per document, where its ids begin in
  ``tokens``, and one more for the end;
- ``doc_ids``: one 64-bit integer per document (the smallest 64-bit integer
  stands for a null id).

The table ``parts`` beside them names each part's folder, its position and its
``base``: the number of ids in all parts before it, a prefix sum. A trainer
maps the files into memory and finds any document by base and offset.

Documents are in ascending order of their ids through all parts. Tasks write
to new folders and only finished ones are listed in ``parts``, so a lost
executor or a task that runs twice never leaves a wrong or doubled part.

The folder must be reachable by every machine: a shared mount, or a store
whose address pyarrow can open.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
NO_ID = np.iinfo(np.int64).min
_PART = "folder string, first_doc long, documents long, tokens long"
_READ = "doc_id long, start long, token_ids binary"
#: Bytes of ids that a read hands on at a time.
_BLOCK = 8 << 20


class WordTokens(dict):
    """Raw ids of words, encoded by the library when first met.

    For tokenizers that drop white space and never look across it. A full
    stop or comma after a letter is always a token of its own there, so such a
    word is looked up without it, and case is ignored.
    """

    def __init__(self, path: str, width: str):
        super().__init__()
        self.tokenizer, self.width = Tokenizer.from_file(path), width

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if word[-1:] in (b".", b",") and word[-2:-1].isalpha():
            found = self[word[:-1]] + self[word[-1:]]
        else:
            found = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, self.width).tobytes()
        if len(word) <= 64:
            self[word] = found
        return found

    def encode(self, text: bytes | None) -> bytes:
        """Raw ids of a whole UTF-8 text; none for null."""
        text = text or b""
        if b"<|" not in text:  # else a special token might appear
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split()))  # of bytes: A-Z, and ASCII white space


@lru_cache(maxsize=2)
def word_tokens(path: str, width: str) -> WordTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(path, width)


def id_width(tokenizer_path: str, end_id: int) -> str:
    """The narrowest type for the ids of this vocabulary."""
    highest = max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab(with_added_tokens=True).values())
    return "<u2" if highest < 1 << 16 else "<u4"


def part_writer(folder: str, tokenizer_path: str, end_id: int, width: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that writes one task's documents, in their order, as one part."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_tokens(tokenizer_path, width), np.array([end_id], width).tobytes()
        store, root = fs.FileSystem.from_uri(folder)
        own = f"part-{uuid.uuid4().hex}"
        lengths, doc_ids = [np.zeros(1, np.int64)], []
        tokens = None
        for batch in batches:
            if tokens is None:
                store.create_dir(f"{root}/{own}", recursive=True)
                tokens = store.open_output_stream(f"{root}/{own}/tokens")
            sizes = np.empty(batch.num_rows, np.int64)
            for k, text in enumerate(batch["text"].cast(pa.binary())):
                ids = words.encode(text.as_py()) + end
                tokens.write(ids)
                sizes[k] = len(ids) // int(width[-1])
            lengths.append(sizes)
            doc_ids.append(batch["doc_id"].fill_null(NO_ID).to_numpy())
        if tokens is None:
            return
        tokens.close()
        offsets, ids = np.cumsum(np.concatenate(lengths)), np.concatenate(doc_ids)
        for name, values in (("offsets", offsets), ("doc_ids", ids)):
            with store.open_output_stream(f"{root}/{own}/{name}") as f:
                f.write(values.astype("<i8").tobytes())
        yield pa.RecordBatch.from_pydict({"folder": [own], "first_doc": ids[:1], "documents": [len(ids)], "tokens": offsets[-1:]})

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text, end each document with end_id, and write a token store.

    docs needs doc_id (long) and text; other columns are left out. Null and
    white texts give the end id alone. Rows with the same doc_id are kept, in
    the order of their texts' hashes. An empty table gives a store of no parts.
    """
    width = id_width(tokenizer_path, end_id)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    at = F.spark_partition_id().alias("position")
    parts = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(part_writer(folder, tokenizer_path, end_id, width), _PART)
        .select(at, "*")
    )
    listed = f"{folder}/written"
    parts.write.parquet(listed)
    before = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    bases = docs.sparkSession.read.schema(f"position int, {_PART}").parquet(listed).withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    bases.withColumn("width", F.lit(width)).write.parquet(f"{folder}/parts")


def part_reader(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from rows of ``parts`` to the documents of those parts."""

    def mapped(store: fs.FileSystem, path: str) -> pa.Buffer:
        if isinstance(store, fs.LocalFileSystem):
            return pa.memory_map(path).read_buffer()
        with store.open_input_file(path) as f:
            return f.read_buffer()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            tokens, offsets, doc_ids = (np.frombuffer(mapped(store, f"{root}/{part['folder']}/{name}"), kind) for name, kind in (("tokens", part["width"]), ("offsets", "<i8"), ("doc_ids", "<i8")))
            first = 0
            while first < len(doc_ids):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _BLOCK // 4, "right")) - 1)
                ids = tokens[offsets[first] : offsets[last]].astype("<u4")
                ends = (offsets[first : last + 1] - offsets[first]) * 4
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids[first:last], mask=doc_ids[first:last] == NO_ID),
                        pa.array(offsets[first:last] + part["base"]),
                        pa.Array.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)]).cast(pa.binary()),
                    ],
                    ["doc_id", "start", "token_ids"],
                )
                first = last

    return read


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and token_ids of every document.

    token_ids holds the ids as little-endian unsigned 32-bit integers.
    """
    parts = spark.read.parquet(f"{folder}/parts")
    many = max(1, parts.count())
    return parts.repartition(many, "position").mapInArrow(part_reader(folder), _READ)
