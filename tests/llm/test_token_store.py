"""Stored token ids: the tokenizer's own, in order, through the packed form."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortscan.llm import token_store

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " ", "\n", "a  b", " lead", "trail ", "two\n\nlines", "one\nline\n", "\nstart", "tab\tin side", "x<|endoftext|>y", "nul\0 byte",
         "don't stop, it's 42% ok !", "no break x", "word " * 20000, "日本語 の text", "it 's", "same", "same"]


@pytest.mark.parametrize("ids", [[], [7], [5, 5, 9], list(range(70000)) + [3] * 9, [2**32 - 1, 0]])
def test_packed_ids_come_back(ids):
    ids = np.array(ids, np.uint32)
    assert token_store.unpack(*token_store.pack(ids), len(ids)).tolist() == ids.tolist()


def test_ids_are_the_tokenizers(spark, small_tables, tmp_path):
    tokenizer = Tokenizer.from_file(PATH)
    odd = spark.createDataFrame(list(enumerate(TEXTS, -5)), "doc_id bigint, text string")
    documents = odd.unionAll(spark.read.parquet(f"{small_tables}/documents.parquet").selectExpr("doc_id + 1000", "text"))
    token_store.write_tokens(documents.withColumn("start", documents["text"]), PATH, str(tmp_path / "tokens"), end_id=2)
    got = {r.doc_id: r for r in token_store.read_tokens(spark, str(tmp_path / "tokens")).collect()}
    start = 0
    for r in sorted(documents.collect(), key=lambda r: r.doc_id):
        want = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        assert (got[r.doc_id].start, got[r.doc_id].n_tokens) == (start, len(want))
        assert np.frombuffer(got[r.doc_id].ids, "<u4").tolist() == want, r.text
        start += len(want)


def test_empty(spark, tmp_path):
    token_store.write_tokens(spark.createDataFrame([], "doc_id int, text string"), PATH, str(tmp_path / "none"), end_id=2)
    assert token_store.read_tokens(spark, str(tmp_path / "none")).count() == 0
