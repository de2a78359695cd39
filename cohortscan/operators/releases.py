"""Study releases merged into one current frequency table.

Outside studies deliver frequency rows repeatedly; a later ``released_at``
replaces an earlier one for the same ``(study, Variant)``.  The merge keeps,
per key, the maximum of ``struct(released_at, values...)``: a commutative,
associative and idempotent reduction, so merging the same rows again, in
any order or grouping, gives the same table, and a late-arriving older
release never overwrites a newer one.  It is an aggregation with
map-side partial maxima, so a study or variant holding many rows sends one
row per task and key through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscan.sources import storage
from cohortscan.sources.tables import RELEASE_COLUMNS, require_columns

KEY = ["study", "Variant"]
VALUES = ["FreqCases", "Ncases", "FreqControls", "Ncontrols"]
CURRENT_COLUMNS = KEY + VALUES + ["released_at"]


def latest_releases(releases: DataFrame) -> DataFrame:
    """One row per ``(study, Variant)``: the latest release (null keys dropped)."""
    require_columns(releases, RELEASE_COLUMNS, "summary frequencies")
    latest = F.max(F.struct("released_at", *VALUES)).alias("_latest")
    return (releases.where(F.col("Variant").isNotNull())
            .groupBy(*KEY).agg(latest)
            .select(*KEY, *[F.col(f"_latest.{c}").alias(c) for c in VALUES],
                    F.col("_latest.released_at").alias("released_at")))


def merge_releases(current: DataFrame, releases: DataFrame) -> DataFrame:
    """The current table after merging more releases into it."""
    return latest_releases(current.select(*RELEASE_COLUMNS).unionByName(releases.select(*RELEASE_COLUMNS)))


class CurrentFrequencyTable:
    """The current frequency table kept at ``path``, updated in place by merges.

    Each merge writes a new version ``path/v=<n>`` (the latest row per key over
    the previous version and the new releases) and then a commit marker;
    readers see the last committed version.  Merging rows already merged
    changes nothing, and the order of merges does not matter.
    """

    def __init__(self, spark, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _version(self) -> int:
        names = storage.list_names(self.spark, f"{self.path}/_commits")
        return max((int(n) for n in names if n.isdigit()), default=0)

    def read(self) -> DataFrame:
        v = self._version()
        if v == 0:
            schema = T.StructType([T.StructField(c, t) for c, t in (
                ("study", T.StringType()), ("Variant", T.StringType()), ("FreqCases", T.DoubleType()),
                ("Ncases", T.LongType()), ("FreqControls", T.DoubleType()), ("Ncontrols", T.LongType()),
                ("released_at", T.TimestampType()))])
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.path}/v={v}")

    def merge(self, releases: DataFrame) -> int:
        v = self._version() + 1
        merge_releases(self.read(), releases).write.mode("overwrite").parquet(f"{self.path}/v={v}")
        storage.mkdirs(self.spark, f"{self.path}/_commits")
        storage.write_text(self.spark, f"{self.path}/_commits/{v}", "")
        return v
