"""Work on finished scans: combine effects, gather hits into loci, measure inflation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscan.functions.chisq import chi2_log10_sf
from cohortscan.functions.keys import CHROMOSOMES, parse_variant

GENOME_WIDE_LOG10P = 7.30103
LOCUS_GAP = 500_000
#: Median of the chi-square distribution with one degree of freedom.
CHI2_MEDIAN = 0.45493642


def combine_effects(effects: DataFrame, keys: list[str], count: str) -> DataFrame:
    """One effect per ``keys`` from rows with ``Beta, SE``, weighted by ``1/SE^2``.

    Adds ``count`` (rows combined), ``Beta, SE, log10p`` and ``heterogeneity``,
    the weighted squares around the combined effect (null for a single row).
    Rows without an effect are left out.  A group has one row per study or
    population group, so its rows fit in an array; they are summed in order of
    size, which makes the result independent of their order.
    """
    rows = F.array_sort(F.collect_list(F.struct(F.pow("SE", F.lit(-2.0)).alias("w"), F.col("Beta").alias("b"))))
    grouped = effects.where(F.col("Beta").isNotNull()).groupBy(*keys).agg(rows.alias("rows"))

    def total(term):
        return F.aggregate("rows", F.lit(0.0), lambda acc, r: acc + term(r))

    return (grouped.withColumn("weight", total(lambda r: r["w"]))
            .withColumn("Beta", total(lambda r: r["w"] * r["b"]) / F.col("weight"))
            .withColumn("SE", 1 / F.sqrt("weight"))
            .withColumn("stat", F.pow(F.col("Beta") / F.col("SE"), 2))
            .select(*keys, F.size("rows").alias(count), "Beta", "SE", chi2_log10_sf("stat").alias("log10p"),
                    F.when(F.size("rows") > 1, total(lambda r: r["w"] * F.pow(r["b"] - F.col("Beta"), 2))).alias("heterogeneity")))


def trait_of(study):
    """A study's trait: its name after the first ``_``, the whole name if it has none."""
    return F.regexp_replace(study, "^[^_]*_", "")


def association_loci(results: DataFrame, least_log10p: float = GENOME_WIDE_LOG10P, gap: int = LOCUS_GAP) -> DataFrame:
    """Loci of each study: hits at most ``gap`` bases from the next one.

    Hits of one stretch of ``gap + 1`` bases always share a locus.  They are
    summed up first, so the ordered step sees a few hundred rows per chromosome
    at most, however many hits there are.
    """
    hits = (results.where(F.col("log10p") > least_log10p)
            .withColumns({k: v for k, v in parse_variant(F.col("Variant")).items() if k in ("CHR", "BP")})
            .where(F.col("CHR").isin(*CHROMOSOMES) & F.col("BP").isNotNull()))
    lead = F.min(F.struct((-F.col("log10p")).alias("rank"), "Variant", "Beta", "SE", "log10p"))
    stretches = (hits.groupBy("study", "CHR", F.floor(F.col("BP") / (gap + 1)).alias("stretch"))
                 .agg(F.min("BP").alias("start"), F.max("BP").alias("end"), F.count("*").alias("hits"), lead.alias("lead")))
    along = Window.partitionBy("study", "CHR").orderBy("start")
    opens = F.coalesce((F.col("start") - F.lag("end").over(along) > gap).cast("int"), F.lit(1))
    return (stretches.withColumn("opens", opens).withColumn("locus", F.sum("opens").over(along))
            .groupBy("study", "CHR", "locus")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("hits").alias("hits"), F.min("lead").alias("lead"))
            .select("study", "CHR", "start", "end", "hits", F.col("lead.Variant").alias("lead"), "lead.Beta", "lead.SE", "lead.log10p"))


def genomic_inflation(results: DataFrame) -> DataFrame:
    """``scan, tested, lambda``: the exact median statistic over its expected value.

    ``results`` (``scan, Beta, SE``) is read twice: once to count narrow bins of
    the statistic, once for the rows of the bins that hold the middle.  Only
    those, well under a hundredth of all rows, are put in order.
    """
    stats = (results.where(F.col("Beta").isNotNull()).select("scan", F.pow(F.col("Beta") / F.col("SE"), 2).alias("stat"))
             .withColumn("bin", F.coalesce(F.floor(F.log2("stat") * 256), F.lit(-(1 << 40)))))
    bins = stats.groupBy("scan", "bin").agg(F.count("*").alias("n"))
    up_to = Window.partitionBy("scan").orderBy("bin")
    middle = (bins.withColumn("before", F.sum("n").over(up_to) - F.col("n"))
              .withColumn("tested", F.sum("n").over(Window.partitionBy("scan")))
              .withColumn("low", F.floor((F.col("tested") + 1) / 2)).withColumn("high", F.floor(F.col("tested") / 2) + 1)
              .where((F.col("before") < F.col("high")) & (F.col("before") + F.col("n") >= F.col("low"))).drop("n"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("scan", "bin").orderBy("stat"))
    return (stats.join(middle, ["scan", "bin"]).withColumn("place", place)
            .where(F.col("place").between(F.col("low"), F.col("high")))
            .groupBy("scan", "tested").agg((F.avg("stat") / CHI2_MEDIAN).alias("lambda")))
