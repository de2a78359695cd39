"""ALT-allele counting over the genotype-call table: the heavy part of a scan.

The call table is a carriers-only long table: one row per call of a
non-reference allele in one sample.  Counting is one scan of three columns,
one join to a membership table and one hash aggregation on the variant key:

* the membership table (one row per cohort member) is broadcast when its
  measured row count is under ``max_broadcast_rows``; beyond that the join
  falls back to a shuffle join on ``(sample_id, salt)``: each call gets a salt
  from a hash of the row and the membership table is repeated once per salt,
  so a sample holding a large share of all calls is spread over up to
  ``salt_buckets`` tasks.  A larger table gets fewer salts, so that the repeated
  rows stay bounded.  The number of tasks follows the size of the membership
  table, so a task's memory does not grow with the tables;
* sums are partial-aggregated map-side, so a variant holding a large share of
  all calls shuffles one row per task, not one row per call;
* distinct counts are planned by Spark as an aggregation on the
  ``(variant, sample)`` pair first, which spreads a hot variant over all
  partitions before the per-variant count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.keys import dosage
from cohortscan.operators.cohorts import clean_members, membership
from cohortscan.sources import storage
from cohortscan.sources.tables import GENOTYPE_COLUMNS, require_columns

# Largest membership table joined by broadcast; every executor and the driver hold all of it, about 100 bytes per id.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
# Salts of the shuffle-join fallback: tasks a single hot sample is spread over.
DEFAULT_SALT_BUCKETS = 32
# Rows that repeating the smaller table for its salts may come to.
MAX_SALTED_ROWS = 8_000_000
# Rows of the smaller table in a task of the shuffle join; each person may have many calls.
SMALL_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class Cohorts:
    """Case/control membership with its measured sizes."""
    members: DataFrame        # sample_id, in_case, in_control
    n_cases: int
    n_controls: int
    n_ids: int


def measure(members: DataFrame) -> Cohorts:
    """Count cases, controls and distinct ids of a membership table.

    The table is checkpointed first (to the session's checkpoint folder), so
    the counts and the later join read it instead of rebuilding it.
    """
    storage.checkpoint_root(members.sparkSession)
    members = members.checkpoint(eager=True)
    row = members.agg(F.count_if(F.col("in_case")).alias("n1"),
                      F.count_if(F.col("in_control")).alias("n0"),
                      F.count("*").alias("n")).first()
    return Cohorts(members, int(row["n1"]), int(row["n0"]), int(row["n"]))


def case_control_cohorts(cohort_members: DataFrame, case: str, control: str) -> Cohorts:
    return measure(membership(cohort_members, case, control))


def salts(small_rows: int, most: int = DEFAULT_SALT_BUCKETS) -> int:
    """How often the smaller table of a shuffle join is repeated."""
    return max(1, min(most, MAX_SALTED_ROWS // max(small_rows, 1)))


def join_small(big: DataFrame, small: DataFrame, on: str, how: str, small_rows: int,
               max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
               salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Join with ``small`` broadcast when its measured size allows it, else a salted shuffle join.

    The shuffle join puts a task's part of ``small`` into a hash table, so the rows
    of ``big`` pass through without being held or sorted.  With one salt its rows
    stay dealt by ``on``, and grouping them by that key moves nothing.
    """
    if small_rows <= max_broadcast_rows:
        return big.join(F.broadcast(small), on, how)
    salt_buckets, keys = salts(small_rows, salt_buckets), [on]
    if salt_buckets > 1:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salt_buckets)).cast("int")
        big = big.withColumn("_salt", salt)
        small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        keys.append("_salt")
    tasks = max(int(big.sparkSession.conf.get("spark.sql.shuffle.partitions")), small_rows * salt_buckets // SMALL_ROWS_PER_TASK)
    return big.join(small.repartition(tasks, *keys).hint("shuffle_hash"), keys, how).drop("_salt")


def allele_dosage(calls: DataFrame) -> DataFrame:
    """``a_id, sample_id, dosage`` for every call with a variant key (repeats kept).

    Dosage is 2 when ``type`` is exactly ``hom`` and 1 otherwise, null and any
    other label included.
    """
    require_columns(calls, GENOTYPE_COLUMNS, "genotype calls")
    return (calls.where(F.col("a_id").isNotNull())
            .select("a_id", "sample_id", dosage(F.col("type")).alias("dosage")))


def restrict_to_cohort(calls: DataFrame, member_ids: DataFrame, member_rows: int | None = None,
                       max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Calls whose ``sample_id`` is a member id exactly; each call kept once."""
    ids = member_ids.select("sample_id").distinct()
    if member_rows is None:
        storage.checkpoint_root(ids.sparkSession)
        ids = ids.checkpoint(eager=True)
    rows = member_rows if member_rows is not None else ids.count()
    return join_small(calls, ids, "sample_id", "left_semi", rows, max_broadcast_rows)


def allele_counts(calls: DataFrame, member_ids: DataFrame, member_rows: int | None = None,
                  max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``a_id, ac``: ALT alleles per variant within one cohort."""
    counted = restrict_to_cohort(allele_dosage(calls), member_ids, member_rows, max_broadcast_rows)
    return counted.groupBy("a_id").agg(F.sum("dosage").alias("ac"))


def case_control_allele_counts(calls: DataFrame, cohorts: Cohorts,
                               max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``a_id, case_ac, control_ac`` in one pass over the calls.

    A count is null when no member of that cohort carries the variant.
    Someone on both lists counts in both.
    """
    joined = join_small(allele_dosage(calls), cohorts.members, "sample_id", "inner",
                        cohorts.n_ids, max_broadcast_rows)
    return joined.groupBy("a_id").agg(
        F.sum(F.when(F.col("in_case"), F.col("dosage"))).alias("case_ac"),
        F.sum(F.when(F.col("in_control"), F.col("dosage"))).alias("control_ac"))


def frequencies_from_counts(counts: DataFrame, n_cases: int, n_controls: int,
                            keep: str = "both") -> DataFrame:
    """The frequency table ``Variant, FreqCases, Ncases, FreqControls, Ncontrols``.

    ``keep='both'`` keeps variants carried in both cohorts (absent counts drop
    the variant); ``keep='any'`` keeps variants carried in either and takes an
    absent count as zero, for bias-reduced fits of rare variants.
    """
    if keep not in ("both", "any"):
        raise ValueError("keep must be 'both' or 'any'")
    if keep == "both":
        counts = counts.where(F.col("case_ac").isNotNull() & F.col("control_ac").isNotNull())
    else:
        counts = counts.where(F.col("case_ac").isNotNull() | F.col("control_ac").isNotNull())
    case_ac = F.coalesce(F.col("case_ac"), F.lit(0))
    control_ac = F.coalesce(F.col("control_ac"), F.lit(0))
    return counts.select(
        F.col("a_id").alias("Variant"),
        F.try_divide(case_ac.cast("double"), F.lit(2.0 * n_cases)).alias("FreqCases"),
        F.lit(n_cases).cast("bigint").alias("Ncases"),
        F.try_divide(control_ac.cast("double"), F.lit(2.0 * n_controls)).alias("FreqControls"),
        F.lit(n_controls).cast("bigint").alias("Ncontrols"))


def allele_frequencies(calls: DataFrame, cohorts: Cohorts, keep: str = "both",
                       max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Per-variant case and control ALT frequencies from genotype calls."""
    counts = case_control_allele_counts(calls, cohorts, max_broadcast_rows)
    return frequencies_from_counts(counts, cohorts.n_cases, cohorts.n_controls, keep)


def member_calls_by_cohort(calls: DataFrame, cohort_members: DataFrame, cohorts: list[str],
                           max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Calls (with a variant key) of the members of each named cohort, tagged ``cohort``.

    A call of someone in two cohorts appears once per cohort.
    """
    storage.checkpoint_root(cohort_members.sparkSession)
    members = clean_members(cohort_members, cohorts).checkpoint(eager=True)
    n = members.count()
    with_key = calls.where(F.col("a_id").isNotNull())
    return join_small(with_key, members, "sample_id", "inner", n, max_broadcast_rows)


def carrier_counts(calls: DataFrame, cohort_members: DataFrame,
                   cohorts: list[str] = ("ever_smokers", "never_smokers")) -> DataFrame:
    """``a_id, cohort, carriers, calls``: distinct carriers and call rows per cohort."""
    tagged = member_calls_by_cohort(calls.select("a_id", "sample_id"), cohort_members, list(cohorts))
    return tagged.groupBy("a_id", "cohort").agg(
        F.count_distinct("sample_id").alias("carriers"),
        F.count("*").alias("calls"))


def allele_counts_by_batch(calls: DataFrame, cohort_members: DataFrame,
                           cohorts: list[str] = ("ever_smokers", "never_smokers")) -> DataFrame:
    """``batch, a_id, cohort, alleles``: ALT alleles per calling batch and cohort."""
    tagged = member_calls_by_cohort(calls.select("a_id", "sample_id", "type", "batch"),
                                    cohort_members, list(cohorts))
    return tagged.groupBy("batch", "a_id", "cohort").agg(
        F.sum(dosage(F.col("type"))).cast("bigint").alias("alleles"))


def cohort_allele_counts(calls: DataFrame, cohort_members: DataFrame,
                         cohorts: list[str] = ("ever_smokers", "never_smokers")) -> DataFrame:
    """``a_id, cohort, alleles, calls``: ALT alleles and counted rows per cohort."""
    tagged = member_calls_by_cohort(calls.select("a_id", "sample_id", "type"),
                                    cohort_members, list(cohorts))
    return tagged.groupBy("a_id", "cohort").agg(
        F.sum(dosage(F.col("type"))).cast("bigint").alias("alleles"),
        F.count("*").alias("calls"))


def call_type_profile(calls: DataFrame) -> DataFrame:
    """``type, calls, dosage``: rows per raw zygosity label and the dosage it gets."""
    return (calls.where(F.col("a_id").isNotNull())
            .groupBy("type").agg(F.count("*").alias("calls"))
            .withColumn("dosage", dosage(F.col("type")).cast("int")))


def duplicate_calls_report(calls: DataFrame) -> DataFrame:
    """``a_id, sample_id, n, types`` for variant-sample pairs called more than once."""
    return (calls.where(F.col("a_id").isNotNull())
            .groupBy("a_id", "sample_id")
            .agg(F.count("*").alias("n"), F.count_distinct("type").alias("types"))
            .where(F.col("n") > 1))


def approx_carrier_counts(calls: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``a_id, carriers``: approximate distinct samples per variant, all samples.

    An HLL sketch per variant (DataSketches, ``2^lg_config_k`` buckets, about
    0.8% standard error at the default) merged across partitions; small
    groups stay in the sketch's exact list mode, so counts up to a few hundred
    are exact.
    """
    return (calls.where(F.col("a_id").isNotNull())
            .groupBy("a_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("sample_id", lg_config_k))
                 .cast("double").alias("carriers")))
