"""What lies in and around a scan's loci: likely causal variants and catalogue entries.

A locus covers a stretch of the genome and a variant a few bases.  To find all
pairs within reach, both are cut into bins of a million bases and meet by bin; a
pair that shares several bins counts in the first of them only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscan.functions.keys import CHROMOSOMES, parse_variant

REACH = 500_000
_BIN = 1_000_000


def _bin(position: Column) -> Column:
    return F.floor(position / _BIN)


def _near(loci: DataFrame, variants: DataFrame, keys: list[str], reach: int) -> DataFrame:
    """``loci(start, end)`` with each of ``variants(first, last)`` at most ``reach`` bases away, each pair once."""
    low, high = F.greatest(F.col("start") - reach, F.lit(0)), F.col("end") + reach
    places = loci.withColumn("low", _bin(low)).withColumn("bin", F.explode(F.sequence(_bin(low), _bin(high))))
    covered = variants.withColumn("bin", F.explode(F.sequence(_bin(F.col("first")), _bin(F.col("last")))))
    return (places.join(covered, [*keys, "bin"])
            .where((F.col("last") >= F.col("start") - reach) & (F.col("first") <= F.col("end") + reach)
                   & (F.col("bin") == F.greatest("low", _bin(F.col("first"))))).drop("low", "bin"))


def credible_sets(results: DataFrame, loci: DataFrame, coverage: float = 0.95, prior_variance: float = 0.04, reach: int = REACH) -> DataFrame:
    """For each locus the fewest variants that hold the causal one with probability ``coverage``.

    Every variant of the study within ``reach`` of the locus is a candidate with the
    same chance beforehand; its weight is the Bayes factor for an effect of variance
    ``prior_variance`` (Wakefield 2009).  Weights are compared in log space, so the
    strongest results do not overflow.
    """
    parts = parse_variant(F.col("Variant"))
    v = F.col("SE") * F.col("SE")
    factor = 0.5 * F.log(v / (v + prior_variance)) + F.pow(F.col("Beta") / F.col("SE"), 2) * prior_variance / (2 * (v + prior_variance))
    candidates = (results.where(F.col("Beta").isNotNull()).withColumns({"CHR": parts["CHR"], "first": parts["BP"]}).where("first is not null")
                  .select("study", "CHR", "first", F.col("first").alias("last"), "Variant", "Beta", "SE", factor.alias("factor")))
    locus = Window.partitionBy("study", "CHR", "start")
    order = locus.orderBy(F.desc("posterior"), "Variant")
    weight = F.exp(F.col("factor") - F.max("factor").over(locus))
    before = F.coalesce(F.sum("posterior").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return (_near(loci.select("study", "CHR", "start", "end"), candidates, ["study", "CHR"], reach)
            .withColumn("weight", weight).withColumn("posterior", F.col("weight") / F.sum("weight").over(locus))
            .withColumn("rank", F.row_number().over(order)).withColumn("before", before).where(F.col("before") < coverage)
            .select("study", "CHR", "start", "Variant", "rank", "Beta", "SE", "posterior"))


def catalogue_variants(loci: DataFrame, alleles: DataFrame, results: DataFrame, reach: int = REACH) -> DataFrame:
    """Catalogue entries inside or near each locus, with their ``distance`` and whether the study ``tested`` them.

    An entry covers the bases of its reference allele, at least one.
    """
    parts = parse_variant(F.col("a_id"))
    last = F.col("first") + F.greatest(F.length("REF"), F.lit(1)) - 1
    entries = (alleles.withColumns({"CHR": parts["CHR"], "first": parts["BP"], "REF": parts["REF"]})
               .where(F.col("CHR").isin(*CHROMOSOMES) & F.col("first").isNotNull())
               .select("a_id", "rsid", "allele_type", "CHR", "first", last.alias("last")))
    distance = F.greatest(F.lit(0), F.col("start") - F.col("last"), F.col("first") - F.col("end")).cast("bigint")
    tested = results.where(F.col("Beta").isNotNull()).select("study", F.col("Variant").alias("a_id"), F.lit(True).alias("found")).distinct()
    return (_near(loci.select("study", "CHR", "start", "end"), entries, ["CHR"], reach).join(tested, ["study", "a_id"], "left")
            .select("study", "CHR", "start", "end", "a_id", "rsid", "allele_type", distance.alias("distance"), F.coalesce("found", F.lit(False)).alias("tested")))
