"""The recurrent model: gradients, exact counts, proper probabilities, held-out gain."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortscan.llm.language_model import CLASSES, END, HIDDEN, Network, _train, score_documents, vocabulary


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    net = Network.start(rng.integers(1, 9, CLASSES * 2).astype(float), 5)
    net.weights = {k: v.astype(np.float64) + 0.1 * rng.standard_normal(v.shape) for k, v in net.weights.items()}
    before, targets = rng.integers(0, net.other + 1, (3, 5)), rng.integers(0, net.other + 1, (3, 5))

    def run(gradient=None):
        state, trace = np.zeros((3, HIDDEN)), []
        for t in range(5):
            state, *rest = net.step(before[:, t], state)
            trace.append((state, *rest))
        out, back = net.log_likelihood(np.concatenate([s[0] for s in trace]), targets.T.ravel(), gradient)
        if gradient is not None:
            net.backward(before, range(5), trace, back.reshape(5, 3, HIDDEN), gradient, net.other + 1)
        return out.sum()

    gradient = {k: np.zeros_like(v) for k, v in net.weights.items()}
    run(gradient)
    for name, weights in net.weights.items():
        flat = weights.reshape(-1)
        for i in np.argsort(-np.abs(gradient[name]).reshape(-1))[:5]:
            kept = flat[i]
            flat[i] = kept + 1e-5
            up = run()
            flat[i] = kept - 1e-5
            assert gradient[name].reshape(-1)[i] == pytest.approx((up - run()) / 2e-5, rel=1e-4, abs=1e-6)
            flat[i] = kept


@pytest.mark.parametrize("table_rows", [1_000_000, 50])
def test_counts_and_gain(spark, data_dir, table_rows):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").withColumn("score", F.lit("clash"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "  THE the"), (-4, "the " * 9000), (-5, "never-seen-word")], "doc_id bigint, text string")
    every = documents.select("doc_id", "text").unionAll(odd)
    training = documents.where("doc_id % 5 != 1")
    counts = Counter(t for r in training.collect() for t in tokens(r.text))
    total, texts = sum(counts.values()), {r.doc_id: r.text for r in every.collect()}
    gain = 0.0
    for r in score_documents(every, training, words=512, sample=500, table_rows=table_rows).collect():
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9) and r.score < 0
        if r.doc_id % 5 == 1 and r.doc_id >= 0:
            gain += r.score - r.base_score
    assert gain > 0


def test_much_copied_text_is_learned(spark):
    """A made-up text in 20,000 rows: the order of its words is learned, not only how often they occur."""
    copies = spark.range(0, 20_000, 1, 4).select(F.lit("one two three four five six seven eight").alias("text"))
    r = score_documents(copies.limit(1).withColumn("doc_id", F.lit(1)), copies).first()
    assert r.score > r.base_score / 2


def test_training_does_not_depend_on_the_size_named(spark):
    """The same texts in one task give the same weights, whether they pass for a small or a large table."""
    texts = spark.range(0, 40, 1, 1).select(F.col("id").cast("string").alias("text"))
    numbers_of = lambda column: np.repeat([int(t) for t in column.to_pylist()], 50) % 7
    few, many = (_train(Network.start(np.ones(CLASSES), 1), texts, n, numbers_of, 0).weights for n in (2_000, 20_000_000))
    assert all((few[k] == many[k]).all() for k in few)


def test_nothing_to_learn_or_score(spark):
    some = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id int, text string")
    assert score_documents(some, some.limit(0)).count() == 2
    assert score_documents(some.limit(0), some).count() == 0


def test_the_end_has_its_own_number_however_rare():
    token, n, number, width = vocabulary(np.arange(9000, dtype=np.uint64), np.arange(9000) + 50, 3, words=4096)
    assert token[0] == END and n[0] == 3 and number[0] == 0 and (number[1:] > 0).all()
    assert number.max() == CLASSES * width and (token[1:3] == [8999, 8998]).all()
    assert vocabulary(np.zeros(0, np.uint64), np.zeros(0, np.int64), 0, 4096)[0].tolist() == [END]


def test_scores_equal_a_plain_loop():
    """One token after another, one text at a time, with every probability written out."""
    rng = np.random.default_rng(4)
    net = Network.start(rng.integers(1, 50, CLASSES * 3).astype(float), 40)
    net.train(rng.integers(0, net.other + 1, 4000), 0)
    w, sizes = {k: v.astype(float) for k, v in net.weights.items()}, [1, 7, 300, 1, 40]
    tokens_, bounds = rng.integers(0, net.other + 1, sum(sizes)), np.append(0, np.cumsum(sizes))
    sigmoid, log_softmax = lambda x: 1 / (1 + np.exp(-x)), lambda x: x - np.log(np.exp(x - x.max()).sum()) - x.max()
    for text, got in enumerate(net.score(tokens_, bounds)):
        state, last, total = np.zeros(HIDDEN), net.other + 1, 0.0
        for token in tokens_[bounds[text]:bounds[text + 1]]:
            (keep, reset, new), (own_keep, own_reset, own_new) = np.split(w["embed"][last], 3), np.split(state @ w["recur"], 3)
            keep, reset = sigmoid(keep + own_keep), sigmoid(reset + own_reset)
            state = keep * state + (1 - keep) * np.tanh(new + reset * own_new)
            kind = token // net.width
            total += log_softmax(state @ w["classes"] + w["class_bias"])[kind]
            if kind < CLASSES:
                total += log_softmax(state @ w["words"][kind] + w["word_bias"][kind])[token - kind * net.width]
            last = token
        assert got == pytest.approx(total, rel=1e-4)


def test_few_very_long_documents(spark):
    """Made-up texts in which the end is rarer than 4,096 words; half of each is words that occur once."""
    rng = np.random.default_rng(2)
    texts = [" ".join(f"{'ab'[i % 2]}{k % 5} u{t}-{i}" if i % 3 else f"w{rng.integers(3000)}" for i, k in enumerate(range(12_000))) for t in range(20)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = score_documents(rows, rows, words=256).collect()
    assert len(got) == 20 and all(r.score > r.base_score for r in got)
