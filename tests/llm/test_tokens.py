"""Token ids against the tokenizer libraries, and files read back."""

from __future__ import annotations

import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import piece_tokens, token_files

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=PIECES)


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("abehinorst  \n\t\r▁é中😀.<0\x1f　"), max_size=40) | st.text(max_size=20))
def test_any_text_encodes_as_in_the_library(text):
    ids = piece_tokens.load_model(PIECES).encode(text)
    assert ids.tolist() == LIBRARY.encode(text)
    assert piece_tokens.load_model(PIECES).decode(ids) == LIBRARY.decode(ids.tolist())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=12))
def test_any_ids_decode_as_in_the_library(ids):
    assert piece_tokens.load_model(PIECES).decode(np.array(ids, np.int32)) == LIBRARY.decode(ids)


def test_columns_of_texts_round_trip(docs, rows):
    found = docs.select("doc_id", piece_tokens.encoder(PIECES)(F.col("text")).alias("ids")).withColumn("text", piece_tokens.decoder(PIECES)(F.col("ids"))).collect()
    at_once = docs.select("doc_id", piece_tokens.round_trip(PIECES)(F.col("text")).alias("both")).select("doc_id", "both.*").collect()
    assert sorted(map(repr, at_once)) == sorted(map(repr, found))
    texts = {doc_id: text or "" for doc_id, text, _ in rows}
    assert len(found) == len(rows)
    for row in found:
        assert row["ids"] == LIBRARY.encode(texts[row["doc_id"]])
        assert row["text"] == LIBRARY.decode(row["ids"])


def test_other_models_are_refused(tmp_path):
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    with open(PIECES, "rb") as f:
        model.ParseFromString(f.read())
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "m").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError):
        piece_tokens.PieceModel(str(tmp_path / "m"))


def test_token_files_hold_all_documents_in_order(spark, docs, rows, scratch):
    token_files.write_token_files(docs, f"{scratch}/store", WORDS, 2)
    found = token_files.read_token_files(spark, f"{scratch}/store").orderBy("start").collect()
    library, start = Tokenizer.from_file(WORDS), 0
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    texts = {doc_id: text or "" for doc_id, text, _ in rows}
    for row in found:
        ids = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids + [2]
        assert (row["start"], bytes(row["token_ids"])) == (start, np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_an_empty_table_gives_an_empty_store(spark, docs, scratch):
    token_files.write_token_files(docs.limit(0), f"{scratch}/store", WORDS, 2)
    assert token_files.read_token_files(spark, f"{scratch}/store").count() == 0
