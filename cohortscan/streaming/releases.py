"""The current frequency table kept up to date from a stream of study releases.

Each micro-batch is reduced to its latest row per ``(study, Variant)``; the
current table is the latest over all partials.  Because the reduction is a
maximum of ``(released_at, values)``, a late-arriving older release never
replaces a newer one, and replaying a batch after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortscan.operators.releases import CURRENT_COLUMNS, latest_releases
from cohortscan.sources import storage
from cohortscan.streaming.partials import compact, read_partials, run_partial_aggregation

CURRENT_SCHEMA = T.StructType([
    T.StructField("study", T.StringType()), T.StructField("Variant", T.StringType()),
    T.StructField("FreqCases", T.DoubleType()), T.StructField("Ncases", T.LongType()),
    T.StructField("FreqControls", T.DoubleType()), T.StructField("Ncontrols", T.LongType()),
    T.StructField("released_at", T.TimestampType()),
])


def release_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return storage.file_stream(spark, path, max_files_per_trigger)


def stream_releases(releases: DataFrame, state_dir: str) -> None:
    """Consume the releases that have arrived into per-batch latest-row partials."""
    run_partial_aggregation(releases, lambda batch: latest_releases(batch).select(*CURRENT_COLUMNS),
                            state_dir)


def current_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per ``(study, Variant)``: the latest release seen so far."""
    return latest_releases(read_partials(spark, state_dir, CURRENT_SCHEMA))


def compact_releases(spark: SparkSession, state_dir: str) -> int | None:
    """Fold the committed partials of a release stream into a snapshot."""
    return compact(spark, state_dir, CURRENT_SCHEMA,
                   lambda partials: latest_releases(partials).select(*CURRENT_COLUMNS))
