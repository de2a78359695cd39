"""Result preparation for a Manhattan chart: parse keys, filter, thin, place, order.

Thinning keeps every suggestive result and a fixed-size uniform sample of the
rest, chosen by a seeded 64-bit hash of the row: a run is repeatable for a fixed
seed, independent of partitioning, and survives task retries.  Only hashes are
put in order, and the chosen ones are then looked up.  Chromosome offsets come
from a per-chromosome aggregate of at most 22 rows, which is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscan.functions.keys import AUTOSOMES, SEX_CHROMOSOMES, parse_variant

SUGGESTIVE_LOG10P = 1.3
THIN_SIZE = 10_000
THIN_SEED = 5131989
#: Samples up to this size are sent to every task, at 12 bytes a row.
_MAX_BROADCAST_SAMPLE = 1_000_000


def drop_untested(results: DataFrame) -> DataFrame:
    """Rows whose ``log10p`` is neither null nor NaN."""
    return results.where(F.col("log10p").isNotNull() & ~F.isnan(F.col("log10p")))


def parse_variants(results: DataFrame) -> DataFrame:
    """Add ``CHR`` (text), ``BP`` (bigint), ``REF``, ``ALT`` from a four-part ``Variant``."""
    parts = parse_variant(F.col("Variant"))
    return results.withColumns(parts)


def drop_sex_chromosomes(results: DataFrame) -> DataFrame:
    """Drop rows on ``X`` or ``Y`` exactly; null ``CHR`` and others stay."""
    return results.where(~F.coalesce(F.col("CHR").isin(*SEX_CHROMOSOMES), F.lit(False)))


def autosome_points(results: DataFrame) -> DataFrame:
    """Tested rows on autosomes ``1``..``22`` with a position; ``CHR`` as int."""
    parsed = parse_variants(drop_untested(results))
    return (parsed.where(F.col("CHR").isin(*AUTOSOMES) & F.col("BP").isNotNull())
            .withColumn("CHR", F.col("CHR").cast("int")))


def thin_results(results: DataFrame, n: int = THIN_SIZE, threshold: float = SUGGESTIVE_LOG10P,
                 seed: int = THIN_SEED) -> DataFrame:
    """Every tested row above ``threshold`` plus ``min(n, m)`` of the ``m`` others.

    Rows with null or NaN ``log10p`` are dropped first.  Rows are unchanged;
    repeated ones are drawn one by one.  Reads ``results`` three times.
    """
    tested = drop_untested(results)
    hits = tested.where(F.col("log10p") > threshold)
    rest = tested.where(F.col("log10p") <= threshold).withColumn("_row", F.xxhash64(F.lit(seed), *tested.columns))
    copies = rest.groupBy("_row").agg(F.count("*").alias("_copies"))
    drawn = (copies.select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
             .orderBy(F.xxhash64("_row", "_copy"), "_row", "_copy").limit(n)
             .groupBy("_row").agg(F.count("*").alias("_wanted")))
    found = rest.join(F.broadcast(drawn) if n <= _MAX_BROADCAST_SAMPLE else drawn, "_row")
    place = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))  # of equal rows any will do
    return hits.unionByName(found.withColumn("_place", place).where(F.col("_place") <= F.col("_wanted")).select(*tested.columns))


def chromosome_offsets(points: DataFrame) -> DataFrame:
    """``CHR, max_bp, offset`` per autosome present: offset sums earlier maxima.

    ``points`` are :func:`autosome_points` rows.  The aggregate has at most 22
    rows, so the running sum runs on one partition.
    """
    per_chr = points.groupBy("CHR").agg(F.max("BP").alias("max_bp"))
    before = Window.orderBy("CHR").rowsBetween(Window.unboundedPreceding, -1)
    return per_chr.select(
        "CHR", "max_bp",
        F.coalesce(F.sum("max_bp").over(before), F.lit(0)).cast("bigint").alias("offset"))


def manhattan_points(results: DataFrame, n: int = THIN_SIZE, threshold: float = SUGGESTIVE_LOG10P,
                     seed: int = THIN_SEED) -> DataFrame:
    """Plot points: autosomes only, thinned, with genome-wide ``x``, ordered by position.

    ``x = BP + offset(CHR)``, the offsets taken over all kept rows before
    thinning.  Ordered by ``CHR, BP, Variant``.
    """
    points = autosome_points(results)
    offsets = chromosome_offsets(points).select("CHR", "offset")
    thinned = thin_results(points, n, threshold, seed)
    placed = thinned.join(F.broadcast(offsets), "CHR", "inner")
    keys = ("CHR", "BP", "REF", "ALT")
    return (placed.select(*[c for c in results.columns if c not in keys], *keys,
                          (F.col("BP") + F.col("offset")).alias("x"))
            .orderBy("CHR", "BP", "Variant"))
