"""Log-likelihood of whole documents under a gated recurrent language model.

Tokens are runs of characters other than white space, A-Z lower-cased, and one
end token for each document.  The output is factored by class: the model gives
the probability of a token's class, then of the token within it.  Classes hold
the most frequent tokens; one more class holds all others, seen or not, within
which smoothed counts over the whole training text decide.

The state runs through a document from its first token to its last, in windows
of a few steps; training cuts gradients at the windows (truncated
backpropagation) but carries the state on.  Tasks train copies of the network on
their own documents, and the mean of the copies' weights starts the next round.
Counts cover every training document and are summed by Spark; a token too rare for the table that is sent
to the tasks gets its count by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm import bytehash
from cohortscan.sources import storage

HIDDEN = 24
CLASSES = 64
STEPS = 16
#: Each round learns from its own share of the texts.  Windows that a stream of a round has at least, if the texts suffice.
ROUNDS, WINDOWS = 4, 15
TASK_TOKENS = 500_000
SLICES = 64
END = np.uint64(0x1F83D9ABFB41BD6B)


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(token hashes, bounds of each text)``, each text closed by ``END``."""
    data, offsets = bytehash.text_bytes(column)
    hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, last in bytehash.blocks(offsets):
        part = offsets[first:last + 1]
        words, bounds = bytehash.word_hashes(bytehash.LOWER[data[part[0]:part[-1]]], part - part[0], bytehash.NOT_SPACE)
        hashes.append(np.insert(words, bounds[1:], END))
        sizes.append(np.diff(bounds) + 1)
    return np.concatenate(hashes), np.append(0, np.cumsum(np.concatenate(sizes)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, counts = np.unique(tokens_of(batch["text"])[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts)], names=["token", "n"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _softmax(states: np.ndarray, weights: np.ndarray, bias: np.ndarray, chosen: np.ndarray,
             gradient: tuple[np.ndarray, np.ndarray] | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of the ``chosen`` output of each state.  Adds to ``gradient`` and returns the gradient by state, if given."""
    values, rows, ones = states @ weights, np.arange(len(chosen)), np.ones(len(bias), weights.dtype)
    reach = np.abs(weights).sum(axis=0).max()  # states lie between -1 and 1
    values += bias - (bias.max() + reach)
    if reach > 30:  # else no row's largest value is below -60, and exp stays in range as it is
        values -= values.max(axis=1, keepdims=True)
    picked = values[rows, chosen]
    np.exp(values, out=values)
    total = values @ ones
    logs = picked - np.log(total)
    if gradient is None:
        return logs, None
    values *= (-1 / total)[:, None]
    values[rows, chosen] += 1
    by_weight, by_bias = gradient
    by_weight += states.T @ values
    by_bias += np.ones(len(values), values.dtype) @ values
    return logs, values @ weights.T


def _add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """``table[rows] += values``, rows met several times included."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    table[rows[first]] += np.add.reduceat(values[order], first, axis=0)


@dataclass
class Network:
    """Weights by name.  Token numbers: ``CLASSES * width`` frequent ones, then one for all others."""

    width: int
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @property
    def other(self) -> int:
        return CLASSES * self.width

    @classmethod
    def start(cls, frequencies: np.ndarray, other: float) -> Network:
        """Begin at the unigram distribution: ``frequencies`` by token number, ``other`` for the last class."""
        net, rng = cls(len(frequencies) // CLASSES), np.random.default_rng(3)
        log = np.log(frequencies.reshape(CLASSES, -1) + 1e-3)
        normal = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        net.weights = {
            "embed": normal(net.other + 2, 3 * HIDDEN), "recur": normal(HIDDEN, 3 * HIDDEN),
            "classes": normal(HIDDEN, CLASSES + 1) * 0.1, "class_bias": np.log(np.append(np.exp(log).sum(axis=1), other + 1)).astype(np.float32),
            "words": normal(CLASSES, HIDDEN, net.width) * 0.1, "word_bias": log.astype(np.float32)}
        return net

    def step(self, before: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """``(new state, what the backward pass needs)`` after the token numbers ``before``."""
        gates, own = self.weights["embed"][before], state @ self.weights["recur"]
        both = _sigmoid(gates[:, :2 * HIDDEN] + own[:, :2 * HIDDEN])
        keep, reset = both[:, :HIDDEN], both[:, HIDDEN:]
        new = np.tanh(gates[:, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
        return new + keep * (state - new), state, keep, reset, new, own[:, 2 * HIDDEN:]

    def log_likelihood(self, states: np.ndarray, targets: np.ndarray, gradient: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each target token (or of the last class), and its gradient by state."""
        w, kind = self.weights, targets // self.width
        order = np.argsort(kind, kind="stable")  # the tokens of a class side by side
        states, targets, kind = states[order], targets[order], kind[order]
        logs, back = _softmax(states, w["classes"], w["class_bias"], kind, gradient and (gradient["classes"], gradient["class_bias"]))
        ends = np.searchsorted(kind, np.arange(CLASSES + 1))
        for c in np.flatnonzero(np.diff(ends)):
            own = slice(ends[c], ends[c + 1])
            found, more = _softmax(states[own], w["words"][c], w["word_bias"][c], targets[own] - c * self.width,
                                   gradient and (gradient["words"][c], gradient["word_bias"][c]))
            logs[own] += found
            if gradient is not None:
                back[own] += more
        out = np.empty_like(logs)
        out[order] = logs
        if gradient is not None:
            unsorted = np.empty_like(back)
            unsorted[order] = back
            back = unsorted
        return out, back

    def train(self, tokens: np.ndarray, end: int, streams: int = 512, rate: float = 0.01) -> None:
        """Climb the likelihood of one long token sequence, cut into parallel streams (Adam steps)."""
        streams = min(streams, -(-len(tokens) // (WINDOWS * STEPS)))
        first, length = self.other + 1, -(-len(tokens) // streams)
        targets = np.resize(tokens, (streams, length))  # the last stream is filled up from the start
        before = np.concatenate([np.full((streams, 1), first), np.where(targets == end, first, targets)[:, :-1]], axis=1)
        mean, spread = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        n = 0
        state = np.zeros((streams, HIDDEN), np.float32)
        for at in range(0, length, STEPS):
            gradient, trace = {k: np.zeros_like(v) for k, v in self.weights.items()}, []
            window = range(at, min(at + STEPS, length))
            for t in window:
                state = state * (before[:, t] != first)[:, None]
                state, *rest = self.step(before[:, t], state)
                trace.append((state, *rest))
            states = np.concatenate([s[0] for s in trace])
            _, back = self.log_likelihood(states, targets[:, at:at + len(window)].T.ravel(), gradient)
            self.backward(before, window, trace, back.reshape(len(window), streams, HIDDEN), gradient, first)
            n += 1
            fade = np.sqrt(1 - 0.99 ** n)
            for k, g in gradient.items():  # in place: these arrays are larger than the window
                g /= streams * len(window)
                mean[k] *= 0.9
                spread[k] *= 0.99
                mean[k] += 0.1 * g
                g *= g
                g *= 0.01
                spread[k] += g
                np.sqrt(spread[k], out=g)
                g += 1e-6 * fade
                np.divide(mean[k], g, out=g)
                g *= rate * fade / (1 - 0.9 ** n)
                self.weights[k] += g

    def backward(self, before, window, trace, back, gradient, first) -> None:
        """Carry the states' gradients ``back`` through the steps of one window."""
        later = np.zeros_like(back[0])
        gates = np.empty((len(window), len(later), 3 * HIDDEN), back.dtype)
        for i in range(len(window) - 1, -1, -1):
            _, state, keep, reset, new, own = trace[i]
            up = back[i] + later
            d_new = up * (1 - keep) * (1 - new * new)
            gates[i, :, :HIDDEN] = up * (state - new) * keep * (1 - keep)
            gates[i, :, HIDDEN:2 * HIDDEN] = d_new * own * reset * (1 - reset)
            gates[i, :, 2 * HIDDEN:] = d_new
            d_own = gates[i].copy()
            d_own[:, 2 * HIDDEN:] *= reset
            gradient["recur"] += state.T @ d_own
            later = (up * keep + d_own @ self.weights["recur"].T) * (before[:, window[i]] != first)[:, None]
        _add_rows(gradient["embed"], before[:, window[0]:window[-1] + 1].T.ravel(), gates.reshape(-1, 3 * HIDDEN))

    def score(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Natural log likelihood of each text; all texts advance together, longest first."""
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        starts, falling = bounds[:-1][order], -sizes[order]
        total, state = np.zeros(len(order)), np.zeros((len(order), HIDDEN), np.float32)
        held, texts, targets, n = [], [], [], 0
        for t in range(int(sizes.max(initial=0))):
            active = int(np.searchsorted(falling, -t))
            now = tokens[starts[:active] + t]
            before = tokens[starts[:active] + t - 1] if t else np.full(active, self.other + 1)
            state = self.step(before, state[:active])[0]
            held.append(state)
            texts.append(np.arange(active))
            targets.append(now)
            n += active
            if n > 1 << 14 or t == -falling[0] - 1:
                found = self.log_likelihood(np.concatenate(held), np.concatenate(targets))[0]
                total += np.bincount(np.concatenate(texts), found, minlength=len(total))
                held, texts, targets, n = [], [], [], 0
        out = np.empty(len(total))
        out[order] = total
        return out


def _numbers(tokens: np.ndarray, known: np.ndarray, values: np.ndarray, default: int) -> np.ndarray:
    at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
    return np.where(known[at] == tokens, values[at], default)


def vocabulary(token: np.ndarray, n: np.ndarray, n_documents: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """``(tokens, counts, token numbers, words in a class)``, the most frequent tokens first.

    ``END`` always comes before them: even among very long documents, where it is
    rare, it has a number of its own, as the state is cleared after it.
    """
    others = token != END
    order = np.lexsort((token[others], -n[others]))
    token, n = np.append(END, token[others][order]), np.append(n_documents, n[others][order])
    width = -(-min(words, len(token)) // CLASSES)
    return token, n, np.minimum(np.arange(len(token)), CLASSES * width), width


def _train(net: Network, training: DataFrame, tokens_in_all: int, numbers_of: Callable[[pa.Array], np.ndarray], end: int) -> Network:
    """``net`` trained in rounds over ``training(text)``, which is gone through once."""
    texts = training.select("text").coalesce(max(1, tokens_in_all // TASK_TOKENS))
    names = list(net.weights)
    for number in range(ROUNDS):
        shared = training.sparkSession.sparkContext.broadcast(net)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = Network(shared.value.width, {k: v.copy() for k, v in shared.value.weights.items()})
            row, learned = 0, 0
            for batch in batches:
                chosen = (np.arange(row, row + len(batch)) - number) % ROUNDS == 0
                row += len(batch)
                if chosen.any():
                    tokens = numbers_of(batch.filter(pa.array(chosen))["text"])
                    own.train(tokens, end)
                    learned += len(tokens)
            if learned:
                slices = np.array_split(np.concatenate([own.weights[k].ravel() for k in names]), SLICES)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(SLICES)), pa.array([learned] * SLICES), pa.array([x.astype(np.float32).tobytes() for x in slices])],
                    names=["slice", "n", "weights"])

        def mean(copies: pa.Table) -> pa.Table:
            rows = np.array([np.frombuffer(w, np.float32) for w in copies["weights"].to_pylist()])
            found = np.average(rows, axis=0, weights=copies["n"].to_numpy()).astype(np.float32)
            return pa.table({"slice": copies["slice"][:1], "weights": pa.array([found.tobytes()])})

        found = (texts.mapInArrow(learn, "slice bigint, n bigint, weights binary").groupBy("slice")
                 .applyInArrow(mean, "slice bigint, weights binary").collect())
        if found:
            flat = np.concatenate([np.frombuffer(r.weights, np.float32) for r in sorted(found, key=lambda r: r.slice)])
            ends = np.cumsum([net.weights[k].size for k in names])
            net = Network(net.width, {k: w.reshape(net.weights[k].shape) for k, w in zip(names, np.split(flat, ends[:-1]))})
    return net


def score_documents(documents: DataFrame, training: DataFrame, words: int = 4096, sample: int | None = None,
                    table_rows: int = 1_000_000) -> DataFrame:
    """Score each row of ``documents(doc_id, text)`` after learning from ``training(text)``.

    Returns ``doc_id, n_tokens, n_known`` (tokens that occur in training),
    ``train_tokens, base_score`` (the log10 probability by smoothed counts
    alone) and ``score`` (by the model).  Null texts are empty, which still
    have their end token; repeated rows are scored each time and other columns
    ignored.

    The network learns ``words`` frequent tokens from all of ``training``, or
    from about ``sample`` of its rows if that is given.  Counts cover all rows;
    those of at most ``table_rows`` tokens go to the tasks as a table.
    """
    spark = documents.sparkSession
    folder = storage.fresh_folder(spark, "language-model")
    (training.select("text").mapInArrow(_count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
     .write.parquet(f"{folder}/counts"))
    counts = spark.read.parquet(f"{folder}/counts")
    by_count = sorted((r.asDict() for r in counts.groupBy("n").agg(F.count("*").alias("tokens")).collect()), key=lambda r: -r["n"])
    n_all, distinct = sum(r["n"] * r["tokens"] for r in by_count), sum(r["tokens"] for r in by_count)
    least, reached = 1 << 62, 0
    for r in by_count:
        reached += r["tokens"]
        if reached > table_rows:
            break
        least = r["n"]
    table = counts.where(F.col("n") >= least).toArrow().combine_chunks()
    n_documents = (counts.where(F.col("token") == int(END.view(np.int64))).first() or {"n": 0})["n"]
    token, n, number, width = vocabulary(table["token"].to_numpy().view(np.uint64), table["n"].to_numpy(), n_documents, words)
    frequent = min(CLASSES * width, len(token))
    n_other, distinct_other = n_all - int(n[:frequent].sum()), distinct - int((n[:frequent] > 0).sum())
    net = Network.start(np.append(n[:frequent], np.zeros(CLASSES * width - frequent)).astype(np.float64), n_other)
    by_hash = np.argsort(token)
    token, n, number = token[by_hash], n[by_hash], number[by_hash]

    if n_documents:
        drawn, share = training, min(1.0, (sample or n_documents) / n_documents)
        if share < 1:
            drawn = training.sample(share, seed=1)
        table = spark.sparkContext.broadcast((token, number))
        other = net.other

        def numbers_of(texts: pa.Array) -> np.ndarray:
            return _numbers(tokens_of(texts)[0], *table.value, other)

        net = _train(net, drawn, int(n_all * share), numbers_of, int(_numbers(np.array([END]), token, number, other)[0]))
    shared = spark.sparkContext.broadcast((net, token, n, number))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, token, n, number = shared.value
        for batch in batches:
            hashed, bounds = tokens_of(batch["text"])
            at = np.minimum(np.searchsorted(token, hashed), len(token) - 1)
            listed = (token[at] == hashed) & (n[at] > 0)
            numbers = np.where(listed, number[at], net.other)
            logs, other = np.where(listed, np.log10(n[at] + 0.5), 0), numbers == net.other
            total = lambda values: np.append(0, np.cumsum(values))[bounds[1:]] - np.append(0, np.cumsum(values))[bounds[:-1]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(bounds)), pa.array(total(listed.astype(np.int64))), pa.array(total(logs)),
                 pa.array(total(logs * other)), pa.array(total(other.astype(np.int64))),
                 pa.array(net.score(numbers, bounds) / np.log(10)),
                 pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(~listed))[bounds].astype(np.int32)),
                                          pa.array(hashed[~listed].view(np.int64)))],
                names=["doc_id", "n_tokens", "n_known", "logs", "other_logs", "n_other", "network", "rare"])

    kind = documents.select("doc_id").schema[0].dataType.simpleString()
    (documents.select("doc_id", "text")
     .mapInArrow(score, f"doc_id {kind}, n_tokens bigint, n_known bigint, logs double, other_logs double, n_other bigint, "
                        "network double, rare array<bigint>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/scored"))
    scored = spark.read.parquet(f"{folder}/scored")
    rare = (scored.select("row", F.explode("rare").alias("token")).join(counts.where(F.col("n") < least), "token", "left")
            .groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs")))
    more = F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("bigint").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * float(np.log10(n_all + 0.5 * (distinct + 1)))).alias("base_score"),
        (F.col("network") + F.col("other_logs") + more
         - F.col("n_other") * float(np.log10(n_other + 0.5 * (distinct_other + 1)))).alias("score"))
