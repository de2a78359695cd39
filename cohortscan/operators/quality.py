"""Quality checks that set aside input rows the association work cannot use.

Each row gets the first failing reason; passing rows go to a clean table and
failing rows, with their reason, to a quarantine table.  Both are folders of one
table partitioned by ``passed``, written in one pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscan.functions.keys import valid_variant

# Zygosity labels a clean call may carry.
CALL_TYPES = ["het", "hom", "hemi"]


def call_problem(a_id: Column, type_col: Column) -> Column:
    """First failing reason of a call, null when it passes."""
    return (F.when(a_id.isNull(), F.lit("null_variant"))
            .when(~valid_variant(a_id), F.lit("bad_variant"))
            .when(~F.coalesce(type_col.isin(*CALL_TYPES), F.lit(False)), F.lit("bad_type")))


def frequency_problem(variant: Column, f1: Column, n1: Column, f0: Column, n0: Column) -> Column:
    """First failing reason of a frequency row, null when it passes."""
    def bad_f(f):
        return f.isNull() | F.isnan(f) | (f < 0.0) | (f > 1.0)

    def bad_n(n):
        return n.isNull() | (n < 1)
    return (F.when(variant.isNull(), F.lit("null_variant"))
            .when(~valid_variant(variant), F.lit("bad_variant"))
            .when(bad_f(f1) | bad_f(f0), F.lit("bad_frequency"))
            .when(bad_n(n1) | bad_n(n0), F.lit("bad_size")))


def classify_calls(calls: DataFrame) -> DataFrame:
    """The calls with a ``reason`` column (null for passing rows)."""
    return calls.withColumn("reason", call_problem(F.col("a_id"), F.col("type")))


def classify_summary_freqs(freqs: DataFrame) -> DataFrame:
    return freqs.withColumn("reason", frequency_problem(
        F.col("Variant"), F.col("FreqCases"), F.col("Ncases"),
        F.col("FreqControls"), F.col("Ncontrols")))


def split_checked(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean rows unchanged, failing rows with reason)`` of a classified table."""
    clean = classified.where(F.col("reason").isNull()).drop("reason")
    quarantine = classified.where(F.col("reason").isNotNull())
    return clean, quarantine


def validate_calls(calls: DataFrame) -> DataFrame:
    """Failing calls: ``a_id, sample_id, type, batch, loaded_at, reason``."""
    _, bad = split_checked(classify_calls(calls))
    return bad.select("a_id", "sample_id", "type", "batch", "loaded_at", "reason")


def validate_summary_freqs(freqs: DataFrame) -> DataFrame:
    """Failing frequency rows: all columns plus ``reason``."""
    _, bad = split_checked(classify_summary_freqs(freqs))
    return bad


def write_checked(classified: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write a classified table as Parquet; return its clean rows and, with reasons, its failing ones."""
    classified.withColumn("passed", F.col("reason").isNull()).write.partitionBy("passed").parquet(folder)
    schema = T.StructType([*classified.schema, T.StructField("passed", T.BooleanType())])
    written = classified.sparkSession.read.schema(schema).parquet(folder)
    return written.where("passed").drop("reason", "passed"), written.where("NOT passed").drop("passed")


def sample_call_rates(members: DataFrame, calls: DataFrame, missing_calls: DataFrame, alleles: DataFrame) -> DataFrame:
    """Calls by label and the call rate of every ``(cohort, sample_id)`` of cleaned ``members``.

    A catalogue variant is missing in a sample that has a missing-call record
    and no call for it.  Members without calls are kept; the rate is null when
    the catalogue is empty.
    """
    catalogue_rows = alleles.count()
    missing = (missing_calls.join(alleles.select("a_id"), "a_id", "left_semi")
               .select("sample_id", "a_id", F.lit(0).alias("call"), F.lit(None).cast("string").alias("type")))
    called = calls.where(F.col("a_id").isNotNull()).select("sample_id", "a_id", F.lit(1).alias("call"), "type")
    per_variant = (called.unionAll(missing).groupBy("sample_id", "a_id")
                   .agg(F.sum("call").alias("calls"), F.count_if(F.col("type") == "hom").alias("hom"),
                        F.count_if(F.col("type") == "het").alias("het")))
    per_sample = (per_variant.groupBy("sample_id")
                  .agg(*[F.sum(c).alias(c) for c in ("calls", "hom", "het")], F.count_if(F.col("calls") == 0).alias("missing")))
    return (members.select("cohort", "sample_id").join(per_sample, "sample_id", "left").na.fill(0, ["calls", "hom", "het", "missing"])
            .select("cohort", "sample_id", "calls", "hom", "het", (F.col("calls") - F.col("hom") - F.col("het")).alias("other"), "missing",
                    (1 - F.try_divide(F.col("missing"), F.lit(catalogue_rows))).alias("call_rate")))
