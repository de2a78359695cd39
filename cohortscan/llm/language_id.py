"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter n-grams (two, three and four bytes of
lower-cased text, other characters read as one space), weighted by TF-IDF and
scaled to length 1.  Each language has a few centroids, found by spherical
k-means, since its texts differ in kind.  A text gets the language of the
centroid with the largest cosine and is rejected if even that one is far away.
How far a text may be depends on how many different n-grams it has: few of them
say little, so short or repetitive texts of a learned language are far away too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm import bytehash

DIMENSIONS = 4096
UNDETERMINED = "und"
LETTER = r"\p{L}"
OPENINGS = [2 ** k for k in range(3, 12)]
SIZES = 11

_b = np.arange(256)
_letters = ((_b >= 97) & (_b <= 122)) | (_b >= 0x80)
_FOLD = np.where(_letters[bytehash.LOWER], bytehash.LOWER, 32).astype(np.uint8)
_CODES = np.random.default_rng(11).integers(1, 1 << 31, (4, 256), dtype=np.uint32)


@dataclass
class Model:
    """A language for each row of ``centroids``; the least accepted cosine for each :func:`size_class`."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_cosine: np.ndarray


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed n-grams, a row for each text of one block."""
    n = len(offsets) - 1
    counts = np.zeros(n * DIMENSIONS, np.int64)
    folded = _FOLD[data]
    text = np.repeat(np.arange(n, dtype=np.int64) * DIMENSIONS, np.diff(offsets))
    code = _CODES[0][folded]
    for j in (1, 2, 3):
        if len(folded) <= j:
            break
        code = code[:-1] * np.uint32(31) + _CODES[j][folded[j:]]
        same = text[j:] == text[:-j]
        slot = text[:-j] + ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(20))
        counts += np.bincount(slot[same], minlength=len(counts))
    return counts.reshape(n, DIMENSIONS)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length 1 (all zero for a text without n-grams)."""
    rows = np.log1p(counts, dtype=np.float32) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def size_class(counts: np.ndarray) -> np.ndarray:
    """The binary order of magnitude of each text's number of different n-grams; 1,024 or more are one class."""
    return np.log2(np.clip((counts > 0).sum(axis=1), 1, 2 ** (SIZES - 1))).astype(np.int64)


def _each_block(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
    data, offsets = bytehash.text_bytes(batch["text"])
    for first, last in bytehash.blocks(offsets):
        part = offsets[first:last + 1]
        yield first, last, gram_counts(data[part[0]:part[-1]], part - part[0])


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, n = np.zeros(DIMENSIONS, np.int64), 0
    for batch in batches:
        for first, last, counts in _each_block(batch):
            seen += (counts > 0).sum(axis=0)
            n += last - first
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(DIMENSIONS + 1)), pa.array(np.append(seen, n))], names=["slot", "n"])


def spherical_kmeans(rows: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """Up to ``k`` unit centroids; starts from rows far from each other."""
    chosen = [rows.mean(axis=0)]
    nearest = np.full(len(rows), -1.0, np.float32)
    for _ in range(min(k, len(rows)) - 1):
        nearest = np.maximum(nearest, rows @ chosen[-1])
        chosen.append(rows[np.argsort(nearest)[len(rows) // 20]])
    centroids = np.array(chosen, np.float32)
    for _ in range(steps):
        owner = np.argmax(rows @ centroids.T, axis=1)
        centroids = np.array([rows[owner == c].mean(axis=0) for c in range(len(centroids)) if (owner == c).any()])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    return centroids


def usual_cosines(texts: list[str], centroids: np.ndarray, idf: np.ndarray, unusual: float) -> np.ndarray:
    """The cosine that all but the share ``unusual`` of ``texts`` reach, for each size class (NaN: none seen).

    Openings of doubling length stand in for short texts, which a corpus may hardly have.
    """
    pieces = [text[:size] for text in texts for size in OPENINGS if size < len(text)] + texts
    batch = pa.RecordBatch.from_arrays([pa.array(pieces, pa.string())], names=["text"])
    seen = [(size_class(counts), (vectors(counts, idf) @ centroids.T).max(axis=1)) for _, _, counts in _each_block(batch)]
    sizes, cosines = (np.concatenate(part) for part in zip(*seen))
    return np.array([np.quantile(cosines[sizes == c], unusual) if (sizes == c).any() else np.nan for c in range(SIZES)])


def fit(labelled: DataFrame, centroids: int = 4, sample: int = 1000, unusual: float = 0.01, margin: float = 0.85) -> Model:
    """Learn from ``labelled(text, lang)``; rows with a null or without a letter are left out.

    Document frequencies cover every labelled text.  The centroids of a
    language come from about ``sample`` of its different texts, chosen by a hash of the
    text.  Half of them are also compared with centroids of the other half, to
    see which cosine all but the share ``unusual`` reach.  Texts are accepted down to
    ``margin`` times that cosine, taken from the language where it is lowest;
    sizes of which no text was seen go by the next smaller one.
    """
    known = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
    slots = known.select("text").mapInArrow(_document_frequencies, "slot bigint, n bigint")
    totals = np.array([r.n for r in slots.groupBy("slot").agg(F.sum("n").alias("n")).orderBy("slot").collect()], np.float32)
    if not len(totals) or not totals[-1]:
        return Model(np.ones(DIMENSIONS, np.float32), np.zeros((0, DIMENSIONS), np.float32), [], np.zeros(SIZES))
    idf = (np.log((1 + totals[-1]) / (1 + totals[:-1])) + 0.05).astype(np.float32)

    def cluster(key: tuple, drawn: pd.DataFrame) -> pd.DataFrame:
        texts = sorted(drawn["text"])
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
        rows = np.concatenate([vectors(counts, idf) for _, _, counts in _each_block(batch)])
        usual = np.full(SIZES, np.nan)
        if len(texts) > 1:
            usual = usual_cosines(texts[1::2], spherical_kmeans(rows[::2], centroids), idf, unusual)
        found = spherical_kmeans(rows, centroids).astype(np.float32)
        return pd.DataFrame({"lang": key[0], "usual": [usual.tobytes()] * len(found), "centroid": [c.tobytes() for c in found]})

    key = F.xxhash64("text")
    different = known.groupBy("lang").agg(F.approx_count_distinct(key).alias("_n"))
    draw = F.pmod(key, F.lit(1 << 40)) * F.col("_n").cast("double") < float(sample << 40)
    found = (known.join(F.broadcast(different), "lang").where(draw).select("lang", "text").distinct()
             .groupBy("lang").applyInPandas(cluster, "lang string, usual binary, centroid binary")
             .orderBy("lang", "centroid").collect())
    usual = np.array([np.frombuffer(r.usual) for r in found])
    lowest = np.where(np.isnan(usual), np.inf, usual).min(axis=0)
    smaller = np.maximum.accumulate(np.where(np.isfinite(lowest), np.arange(SIZES), -1))
    return Model(idf, np.array([np.frombuffer(r.centroid, np.float32) for r in found]),
                 [r.lang for r in found], np.where(smaller < 0, 0, margin * lowest[smaller]))


def _nearest(texts: pa.RecordBatch, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(nearest centroid, its cosine, whether it is too far)`` of each text."""
    best, score, far = np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.ones(len(texts), bool)
    if model.languages:
        for first, last, counts in _each_block(texts):
            cosines = vectors(counts, model.idf) @ model.centroids.T
            best[first:last] = cosines.argmax(axis=1)
            score[first:last] = np.clip(cosines.max(axis=1), 0, 1)
            far[first:last] = score[first:last] < model.least_cosine[size_class(counts)]
    return best, score, far


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for each row of ``documents(doc_id, text)``.

    ``score`` is the cosine to the nearest centroid, 0 to 1.  A text that is
    null or has no letter is ``und`` with score 0 and rejected, as is every
    text if nothing was learned.  Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            best, score, far = _nearest(batch, m)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([m.languages[i] if m.languages else None for i in best], pa.string()),
                 pa.array(score), pa.array(far), batch["lettered"]], names=["doc_id", "lang", "score", "far", "lettered"])

    lettered = F.coalesce(F.col("text").rlike(LETTER), F.lit(False))
    known = F.col("lettered") & F.col("lang").isNotNull()
    kind = documents.select("doc_id").schema[0].dataType.simpleString()
    return (documents.select("doc_id", "text", lettered.alias("lettered"))
            .mapInArrow(predict, f"doc_id {kind}, lang string, score double, far boolean, lettered boolean")
            .select("doc_id", F.when(known, F.col("lang")).otherwise(UNDETERMINED).alias("lang_pred"),
                    F.when(known, F.col("score")).otherwise(0.0).alias("score"),
                    (~known | F.col("far")).alias("rejected")))


def keep_known(documents: DataFrame, model: Model) -> DataFrame:
    """The rows of ``documents`` that :func:`identify` would not reject, as they were.

    Each row is judged by its own text, whatever its id.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~_nearest(batch.select(["text"]), shared.value)[2]))

    return documents.where(F.col("text").rlike(LETTER)).mapInArrow(keep, documents.schema)
