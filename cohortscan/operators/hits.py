"""Reports over result tables: suggestive hits, per-study top hits, annotation.

Per-study top hits use a row-number window with a rank filter; Spark plans a
partial per-task limit before the shuffle (``WindowGroupLimit``), so a study
holding a large share of all rows sends only its local top rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscan.functions.keys import chromosome_of
from cohortscan.operators.manhattan import SUGGESTIVE_LOG10P


def suggestive_hits(results: DataFrame, threshold: float = SUGGESTIVE_LOG10P) -> DataFrame:
    """Rows with ``log10p`` strictly above the suggestive line."""
    return results.where(F.col("log10p") > threshold)


def top_hits(results: DataFrame, k: int = 10, group: str = "study") -> DataFrame:
    """The ``k`` most significant rows per ``group``; ties by ``Variant`` byte order."""
    order = Window.partitionBy(group).orderBy(F.col("log10p").desc(), F.col("Variant").asc())
    return (results.where(F.col("log10p").isNotNull())
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select(group, F.col("rank").cast("int"), "Variant", "Beta", "SE", "log10p"))


def annotate_hits(hits: DataFrame, alleles: DataFrame) -> DataFrame:
    """Attach catalogue ``rsid`` and ``allele_type`` by exact key match (null when absent)."""
    catalogue = alleles.select(F.col("a_id").alias("Variant"), "rsid", "allele_type")
    return hits.join(catalogue, "Variant", "left").select(
        *[c for c in hits.columns if c in ("study",)], "Variant", "log10p", "rsid", "allele_type")


def chromosome_hit_counts(results: DataFrame, threshold: float = SUGGESTIVE_LOG10P) -> DataFrame:
    """``study, CHR, variants, tested, hits`` with ``CHR`` the text before the first ``_``."""
    return (results.withColumn("CHR", chromosome_of(F.col("Variant")))
            .groupBy("study", "CHR")
            .agg(F.count("*").alias("variants"),
                 F.count("log10p").alias("tested"),
                 F.count_if(F.col("log10p") > threshold).alias("hits")))
