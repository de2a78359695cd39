"""Running allele counts and the association scan over a stream of genotype calls.

Calls are read as a file stream in arrival order (portions of
bounded size); cohort lists are fixed for the run and joined to every micro-batch
by broadcast when their measured size allows it.  Counts are kept as
per-batch partial sums (see :mod:`cohortscan.streaming.partials`), so a
restart from the checkpoint neither loses nor double-counts a call, and
repeated rows in the table still count each time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscan.functions.keys import dosage
from cohortscan.operators.cohorts import clean_members, require_same_database
from cohortscan.operators.counting import (
    DEFAULT_MAX_BROADCAST_ROWS, Cohorts, case_control_allele_counts, frequencies_from_counts,
    join_small, measure, membership,
)
from cohortscan.sources import storage
from cohortscan.streaming.partials import compact, read_partials, run_partial_aggregation

COHORT_COUNT_SCHEMA = T.StructType([
    T.StructField("a_id", T.StringType()), T.StructField("cohort", T.StringType()),
    T.StructField("alleles", T.LongType()), T.StructField("calls", T.LongType()),
])
CASE_CONTROL_SCHEMA = T.StructType([
    T.StructField("a_id", T.StringType()), T.StructField("case_ac", T.LongType()),
    T.StructField("control_ac", T.LongType()),
])


def call_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The genotype-call table at ``path`` read as a stream of arriving files."""
    return storage.file_stream(spark, path, max_files_per_trigger)


def stream_cohort_counts(calls_stream: DataFrame, cohort_members: DataFrame, cohorts: list[str],
                         state_dir: str, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> None:
    """Consume the calls that have arrived into per-batch ``(a_id, cohort)`` partials."""
    storage.checkpoint_root(cohort_members.sparkSession)
    members = clean_members(cohort_members, cohorts).checkpoint()  # every micro-batch reads it
    n = members.count()

    def reduce_batch(batch: DataFrame) -> DataFrame:
        tagged = join_small(batch.where(F.col("a_id").isNotNull()).select("a_id", "sample_id", "type"),
                            members, "sample_id", "inner", n, max_broadcast_rows)
        return tagged.groupBy("a_id", "cohort").agg(
            F.sum(dosage(F.col("type"))).cast("bigint").alias("alleles"),
            F.count("*").alias("calls"))

    run_partial_aggregation(calls_stream, reduce_batch, state_dir)


def _sum_cohort_counts(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("a_id", "cohort")
            .agg(F.sum("alleles").cast("bigint").alias("alleles"),
                 F.sum("calls").cast("bigint").alias("calls")))


def current_cohort_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """``a_id, cohort, alleles, calls`` over every call consumed so far."""
    return _sum_cohort_counts(read_partials(spark, state_dir, COHORT_COUNT_SCHEMA))


def compact_cohort_counts(spark: SparkSession, state_dir: str) -> int | None:
    """Fold the committed partials of a cohort-count stream into a snapshot."""
    return compact(spark, state_dir, COHORT_COUNT_SCHEMA, _sum_cohort_counts)


def by_load_time(rows: int) -> Callable[[DataFrame], Iterator[DataFrame]]:
    """Cuts a micro-batch of calls into stretches of ``loaded_at`` with about ``rows`` rows each, in that order.

    The batch has a column ``file_path``.  Its files are read again for each stretch;
    as they are stored in load order, a stretch reads little more than its own rows.
    """
    def split(batch: DataFrame) -> Iterator[DataFrame]:
        files = sorted(unquote(r["file_path"]) for r in batch.select("file_path").distinct().collect())
        if not files:
            return
        calls = batch.sparkSession.read.schema(batch.select("a_id", "sample_id", "type", "loaded_at").schema).parquet(*files)
        minute = F.date_trunc("minute", "loaded_at").alias("minute")
        so_far = F.sum("count").over(Window.orderBy("minute"))  # a row per minute
        stretches = (calls.groupBy(minute).count().select("minute", F.floor((so_far - 1) / rows).alias("portion"))
                     .groupBy("portion").agg(F.unix_micros(F.min("minute")).alias("start")).orderBy("portion").collect())
        starts = [F.timestamp_micros(F.lit(r["start"])) for r in stretches]
        for number, start in enumerate(starts):
            own = calls if number == 0 else calls.where(F.col("loaded_at") >= start)  # the first one has those without a time
            if number + 1 < len(starts):
                end = F.col("loaded_at") < starts[number + 1]
                own = own.where(end if number else end | F.col("loaded_at").isNull())
            yield own
    return split


def stream_case_control_counts(calls_stream: DataFrame, cohorts: Cohorts, state_dir: str,
                               max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                               split: Callable[[DataFrame], Iterator[DataFrame]] | None = None) -> None:
    """Consume the calls that have arrived into per-batch case/control allele partials, or one for each portion of ``split``."""
    def reduce_batch(batch: DataFrame) -> DataFrame:
        return case_control_allele_counts(batch.select("a_id", "sample_id", "type"),
                                          cohorts, max_broadcast_rows)
    run_partial_aggregation(calls_stream, reduce_batch, state_dir, split=split)


def _sum_case_control(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("a_id")
            .agg(F.sum("case_ac").cast("bigint").alias("case_ac"),
                 F.sum("control_ac").cast("bigint").alias("control_ac")))


def current_frequencies(spark: SparkSession, state_dir: str, cohorts: Cohorts,
                        keep: str = "both") -> DataFrame:
    """The frequency table of every call consumed so far."""
    counts = _sum_case_control(read_partials(spark, state_dir, CASE_CONTROL_SCHEMA))
    return frequencies_from_counts(counts, cohorts.n_cases, cohorts.n_controls, keep)


def compact_case_control_counts(spark: SparkSession, state_dir: str) -> int | None:
    """Fold the committed partials of a case/control count stream into a snapshot."""
    return compact(spark, state_dir, CASE_CONTROL_SCHEMA, _sum_case_control)


def scan_cohorts(cohort_members: DataFrame, cohorts_table: DataFrame, case: str,
                 control: str) -> Cohorts:
    """Check the two cohorts and measure them, before the stream starts."""
    require_same_database(cohorts_table, case, control)
    return measure(membership(cohort_members, case, control))
