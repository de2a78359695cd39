"""Calling batches against what outside studies had published by then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscan.functions.keys import dosage


def batch_study_frequencies(calls: DataFrame, summary_freqs: DataFrame) -> DataFrame:
    """Each batch's allele frequencies beside every study's as of the time the batch was loaded.

    ``calls`` has ``a_id, sample_id, type, batch, loaded_at``.  Each release of a study is valid
    until its next one, so a batch meets exactly one of them, and later releases
    never change the comparison.  Repeated rows change nothing.
    """
    batches = calls.groupBy("batch").agg(F.min("loaded_at").alias("loaded"), F.count_distinct("sample_id").alias("people"))
    alleles = (calls.where(F.col("a_id").isNotNull()).groupBy("batch", "a_id", "sample_id").agg(F.max(dosage(F.col("type"))).alias("dosage"))
               .groupBy("batch", F.col("a_id").alias("Variant")).agg(F.sum("dosage").alias("alleles")))
    next_release = F.lead("released_at").over(Window.partitionBy("study", "Variant").orderBy("released_at"))
    releases = (summary_freqs.where(F.col("Variant").isNotNull()).groupBy("study", "Variant", "released_at").agg(F.max("FreqControls").alias("FreqControls"))
                .withColumn("until", next_release))
    return (alleles.join(batches, "batch").join(releases, "Variant")
            .where((F.col("released_at") <= F.col("loaded")) & (F.col("until").isNull() | (F.col("until") > F.col("loaded"))))
            .select("batch", "Variant", "study", "loaded", "people", (F.col("alleles") / (2.0 * F.col("people"))).alias("BatchFreq"), "FreqControls", "released_at"))
