"""Cohorts: saved selections and participant-field definitions, and their checks.

A cohort's people are its member ids with export artefacts removed (surrounding
white space and carriage returns), empty ids dropped, each counted once.
Member tables are small next to the call table but still grow with the
biobank, so nothing here is collected whole: sizes and flags are aggregated in
Spark and only scalar answers reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.keys import clean_member_id, participant_id_text
from cohortscan.sources.tables import COHORT_COLUMNS, MEMBER_COLUMNS, PARTICIPANT_COLUMNS, require_columns


# Member rows that one task groups; tables of up to ``FEW_MEMBERS`` rows are left to Spark, which joins small tasks.
MEMBERS_PER_TASK = 250_000
FEW_MEMBERS = 1_000_000


class CohortMismatchError(ValueError):
    """Case and control cohorts were built on different genotype databases."""


def clean_members(cohort_members: DataFrame, cohorts: list[str] | None = None) -> DataFrame:
    """Distinct ``(cohort, sample_id)`` pairs with cleaned, non-empty ids.

    A large table is dealt out by person to tasks whose number follows its rows, so
    that a task's memory does not grow with it.  Grouping or joining the pairs by
    person then moves them no more.
    """
    require_columns(cohort_members, MEMBER_COLUMNS, "cohort members")
    df = cohort_members
    if cohorts is not None:
        df = df.where(F.col("cohort").isin(*cohorts))
    df = (df.select("cohort", clean_member_id(F.col("sample_id")).alias("sample_id"))
            .where(F.col("sample_id").isNotNull() & (F.col("sample_id") != "")))
    rows = cohort_members.count()
    if rows > FEW_MEMBERS:
        tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // MEMBERS_PER_TASK)
        df = df.repartition(tasks, "sample_id")
    return df.distinct()


def select_cohort(cohort_members: DataFrame, cohort: str = "ever_smokers") -> DataFrame:
    """The member ids of one saved cohort, one row per cleaned id."""
    return clean_members(cohort_members, [cohort]).select("sample_id")


def cohort_from_participants(participants: DataFrame, value: str = "Ever",
                             field: str = "smoking") -> DataFrame:
    """Ids of everyone whose ``field`` equals ``value`` exactly (null never matches)."""
    require_columns(participants, PARTICIPANT_COLUMNS, "participants")
    return (participants.where(F.col(field) == F.lit(value))
            .select(participant_id_text(F.col("eid")).alias("sample_id")))


def participant_ids(participants: DataFrame) -> DataFrame:
    """Every participant id as the decimal text calls and cohort lists carry."""
    require_columns(participants, PARTICIPANT_COLUMNS, "participants")
    return participants.select(participant_id_text(F.col("eid")).alias("sample_id"))


def cohort_sizes(cohorts: DataFrame, cohort_members: DataFrame) -> DataFrame:
    """People per saved cohort (``2*size`` is the allele denominator); empty ones give 0."""
    require_columns(cohorts, COHORT_COLUMNS, "cohorts")
    sizes = clean_members(cohort_members).groupBy("cohort").agg(F.count("*").alias("size"))
    return (cohorts.select("cohort").join(sizes, "cohort", "left")
            .select("cohort", F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size")))


def cohort_databases(cohorts: DataFrame, names: list[str]) -> dict[str, str | None]:
    """Genotype database of each named cohort (bounded: one row per name)."""
    require_columns(cohorts, COHORT_COLUMNS, "cohorts")
    rows = cohorts.where(F.col("cohort").isin(*names)).select("cohort", "database").collect()
    found = {r["cohort"]: r["database"] for r in rows}
    return {n: found.get(n) for n in names}


def same_database(cohorts: DataFrame, case: str, control: str) -> bool:
    """True when both cohorts exist and were built on the same genotype database."""
    db = cohort_databases(cohorts, [case, control])
    return db[case] is not None and db[control] is not None and db[case] == db[control]


def require_same_database(cohorts: DataFrame, case: str, control: str) -> None:
    """Stop a scan before any counting when the cohorts' databases differ."""
    if not same_database(cohorts, case, control):
        db = cohort_databases(cohorts, [case, control])
        raise CohortMismatchError(
            f"case cohort {case!r} ({db[case]}) and control cohort {control!r} "
            f"({db[control]}) must come from the same genotype database")


def membership(cohort_members: DataFrame, case: str, control: str) -> DataFrame:
    """One row per cleaned id of either cohort: ``sample_id, in_case, in_control``."""
    return (clean_members(cohort_members, [case, control])
            .groupBy("sample_id")
            .agg(F.max(F.col("cohort") == case).alias("in_case"),
                 F.max(F.col("cohort") == control).alias("in_control")))


def check_cohorts(cohorts: DataFrame, cohort_members: DataFrame, participants: DataFrame,
                  case: str = "ever_smokers", control: str = "never_smokers") -> DataFrame:
    """One-row validation of a case and a control cohort before a scan.

    ``same_database``; distinct members per cohort; members that match no
    participant id; and people on both lists (the scan counts them twice).
    """
    same = same_database(cohorts, case, control)
    known = participant_ids(participants).withColumn("known", F.lit(True))
    flags = membership(cohort_members, case, control).join(known, "sample_id", "left")
    unknown = F.col("known").isNull()
    return flags.agg(
        F.lit(same).alias("same_database"),
        F.count_if(F.col("in_case")).alias("cases"),
        F.count_if(F.col("in_control")).alias("controls"),
        F.count_if(F.col("in_case") & unknown).alias("cases_unknown"),
        F.count_if(F.col("in_control") & unknown).alias("controls_unknown"),
        F.count_if(F.col("in_case") & F.col("in_control")).alias("overlap"),
    )


def cohort_overlap(cohort_members: DataFrame, case: str = "ever_smokers",
                   control: str = "never_smokers") -> DataFrame:
    """People on both the case and the control list."""
    return (membership(cohort_members, case, control)
            .where(F.col("in_case") & F.col("in_control")).select("sample_id"))


def missing_cohort_members(cohort_members: DataFrame, participants: DataFrame) -> DataFrame:
    """``(cohort, sample_id)`` of members matching no participant id."""
    return clean_members(cohort_members).join(participant_ids(participants), "sample_id", "left_anti") \
        .select("cohort", "sample_id")


def withdrawn_cohort_members(cohort_members: DataFrame, participants: DataFrame) -> DataFrame:
    """``(cohort, sample_id)`` of members whose consent is withdrawn."""
    withdrawn = (participants.where(F.col("withdrawn"))
                 .select(participant_id_text(F.col("eid")).alias("sample_id")))
    return clean_members(cohort_members).join(withdrawn, "sample_id", "left_semi") \
        .select("cohort", "sample_id")
