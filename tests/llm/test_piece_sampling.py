"""Sampled segmentations: the library's own without dropout, lossless with it."""

from __future__ import annotations

import os

import numpy as np
import pytest
import sentencepiece

from cohortscan.llm import piece_sampling

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["", " ", "a  b", " a", "a ", "\n x", "ﬁ é ①", "é 　x\t\ty", "      x    ", "x" * 3000, "thequickbrownfox" * 200, "日本語 text",
         "\u0000 \U0001F600", "the same words", "the same words"]


@pytest.fixture(scope="module")
def documents(spark, small_tables):
    odd = spark.createDataFrame(list(enumerate([*TEXTS, "a mark ▁ in▁side", None], 10**6)), "doc_id bigint, text string")
    return spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text").unionAll(odd)


def test_without_dropout_it_is_the_usual_encoding(documents):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = {r.doc_id: r.text for r in documents.collect()}
    for r in piece_sampling.encode_documents(documents, MODEL, dropout=0.0).collect():
        text = texts[r.doc_id]
        assert r.lossless or text is None
        if text is None:
            assert r.pieces is None and r.n_pieces is None and r.lossless is None
        elif "▁" not in text:
            assert r.pieces == model.encode(text)


def test_seeds_vary_and_repeat(documents):
    runs = [{r.doc_id: (r.pieces, r.lossless) for r in piece_sampling.encode_documents(documents, MODEL, 0.2, seed).collect()}
            for seed in (1, 1, 2)]
    assert runs[0] == runs[1] != runs[2]
    assert all(lossless for pieces, lossless in runs[2].values() if pieces is not None)


def test_long_and_short_words_merge_alike():
    pieces = piece_sampling.load_pieces(MODEL)
    words = ["▁international"[:k] for k in range(2, 15)]
    for word in words:
        symbols = pieces.characters[[32 if c == "▁" else ord(c) for c in word]]
        place = np.arange(len(word)).astype(np.uint64) * np.uint64(977)
        for rate in (0.0, 0.3, 0.7):
            one, other = symbols.copy(), symbols.copy()[None]
            piece_sampling._merge_long(pieces, one, place, rate)
            piece_sampling._merge_short(pieces, other, place[None], rate)
            assert one.tolist() == other[0].tolist()


def test_everything_dropped_leaves_characters(spark):
    one = spark.createDataFrame([(1, "ab c")], "doc_id int, text string")
    assert piece_sampling.encode_documents(one, MODEL, dropout=1.0).first().n_pieces == 5
