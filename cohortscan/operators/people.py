"""Counts that go by person: population groups, missing calls, burden and scores.

Calls are joined to a membership table of measured size (see
:mod:`cohortscan.operators.counting`) and summed before each shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.chisq import chi2_log10_sf
from cohortscan.functions.keys import CHROMOSOMES, dosage, parse_variant, participant_id_text
from cohortscan.operators.cohorts import membership
from cohortscan.operators.counting import Cohorts, allele_dosage, case_control_allele_counts, join_small, measure
from cohortscan.sources import storage

BURDEN_WINDOW = 100_000
_AUTOSOME_KEY = r"^(?:[1-9]|1[0-9]|2[0-2])_"


def grouped_cohorts(cohort_members: DataFrame, participants: DataFrame, case: str, control: str) -> Cohorts:
    """Members of both cohorts who are participants, with their ``ancestry``."""
    groups = participants.select(participant_id_text(F.col("eid")).alias("sample_id"), "ancestry")
    return measure(membership(cohort_members, case, control).join(groups, "sample_id"))


def frequencies_by_ancestry(calls: DataFrame, cohorts: Cohorts) -> DataFrame:
    """Case and control frequencies of every variant called in an ancestry group.

    A frequency is 0 when the cohort has members in the group but none with a
    call, and null when it has no members there.  Null ancestry is a group.
    """
    sizes = cohorts.members.groupBy(F.col("ancestry").alias("group")).agg(
        F.count_if("in_case").alias("Ncases"), F.count_if("in_control").alias("Ncontrols"))
    counts = (join_small(allele_dosage(calls), cohorts.members, "sample_id", "inner", cohorts.n_ids)
              .groupBy("ancestry", "a_id")
              .agg(F.sum(F.when(F.col("in_case"), F.col("dosage"))).alias("case_ac"),
                   F.sum(F.when(F.col("in_control"), F.col("dosage"))).alias("control_ac")))

    def frequency(alleles: str, people: str):
        return F.try_divide(F.coalesce(alleles, F.lit(0)).cast("double"), 2.0 * F.col(people))

    return (counts.join(F.broadcast(sizes), F.col("ancestry").eqNullSafe(F.col("group")))  # a row per ancestry
            .select("ancestry", F.col("a_id").alias("Variant"), frequency("case_ac", "Ncases").alias("FreqCases"), "Ncases",
                    frequency("control_ac", "Ncontrols").alias("FreqControls"), "Ncontrols"))


def consenting_cohorts(cohort_members: DataFrame, participants: DataFrame, case: str, control: str) -> Cohorts:
    """Members on one list only who are participants and have not withdrawn."""
    consenting = participants.where(~F.col("withdrawn")).select(participant_id_text(F.col("eid")).alias("sample_id"))
    disjoint = membership(cohort_members, case, control).where(F.col("in_case") != F.col("in_control"))
    return measure(disjoint.join(consenting, "sample_id", "left_semi"))


@dataclass(frozen=True)
class Carriers:
    """Participants who have not withdrawn, their number, and what they carry."""
    people: DataFrame         # eid, sample_id
    n: int
    carried: DataFrame        # eid, a_id, dosage


def carried_alleles(calls: DataFrame, participants: DataFrame) -> Carriers:
    """ALT alleles per person and variant: 2 if any call says ``hom``, else 1; those without a row carry none."""
    storage.checkpoint_root(calls.sparkSession)
    people = (participants.where(~F.col("withdrawn")).select("eid", participant_id_text(F.col("eid")).alias("sample_id"))
              .distinct().checkpoint())
    n = people.count()
    carried = (join_small(allele_dosage(calls), people.select("sample_id"), "sample_id", "inner", n, salt_buckets=1)
               .groupBy("sample_id", "a_id").agg(F.max("dosage").alias("dosage"))
               .select(F.col("sample_id").cast("bigint").alias("eid"), "a_id", "dosage"))
    return Carriers(people, n, carried)


def called_people(calls: DataFrame, missing_calls: DataFrame, cohorts: Cohorts) -> DataFrame:
    """Per variant: ALT alleles and missing people of each cohort, and controls with one allele.

    A person counts once per variant: 2 alleles if any call says ``hom``, else
    1; missing if there are only missing-call records.  Everyone without a row
    was called and carries no ALT allele.
    """
    failed = missing_calls.where(F.col("a_id").isNotNull()).select("a_id", "sample_id", F.lit(0).alias("dosage"))
    people = (join_small(allele_dosage(calls).unionByName(failed), cohorts.members, "sample_id", "inner", cohorts.n_ids, salt_buckets=1)
              .groupBy("a_id", "sample_id", "in_case").agg(F.max("dosage").alias("dosage")))
    case, missing = F.col("in_case"), F.col("dosage") == 0
    return people.groupBy("a_id").agg(
        F.sum(F.when(case, F.col("dosage")).otherwise(0)).alias("case_ac"),
        F.sum(F.when(~case, F.col("dosage")).otherwise(0)).alias("control_ac"),
        F.count_if(case & missing).alias("cases_missing"), F.count_if(~case & missing).alias("controls_missing"),
        F.count_if(~case & (F.col("dosage") == 1)).alias("controls_het"))


def checked_frequencies(counts: DataFrame, cohorts: Cohorts, one_missing_in: int = 20) -> DataFrame:
    """Frequencies over called people, for variants carried in both cohorts.

    Variants missing in more than one of ``one_missing_in`` people of a cohort are dropped.
    """
    n1, n0 = F.lit(cohorts.n_cases).cast("bigint"), F.lit(cohorts.n_controls).cast("bigint")
    return (counts.where((F.col("case_ac") > 0) & (F.col("control_ac") > 0)
                         & (F.col("cases_missing") * one_missing_in <= n1) & (F.col("controls_missing") * one_missing_in <= n0))
            .select(F.col("a_id").alias("Variant"), "case_ac", "control_ac",
                    (n1 - F.col("cases_missing")).alias("Ncases"), (n0 - F.col("controls_missing")).alias("Ncontrols"))
            .select("Variant", (F.col("case_ac") / (2.0 * F.col("Ncases"))).alias("FreqCases"), "Ncases",
                    (F.col("control_ac") / (2.0 * F.col("Ncontrols"))).alias("FreqControls"), "Ncontrols"))


def variant_quality(counts: DataFrame, cohorts: Cohorts) -> DataFrame:
    """Missing shares and the controls' departure from Hardy-Weinberg proportions.

    ``hwe_log10p`` is null outside the autosomes, without called controls and
    for variants that all or none of the alleles carry.
    """
    n = F.lit(cohorts.n_controls) - F.col("controls_missing")
    expected = 2.0 * F.col("n") * F.col("f") * (1 - F.col("f"))
    usable = F.col("a_id").rlike(_AUTOSOME_KEY) & (F.col("f") > 0) & (F.col("f") < 1)
    return (counts.withColumn("n", n).withColumn("f", F.try_divide(F.col("control_ac").cast("double"), 2.0 * F.col("n")))
            .withColumn("stat", F.when(usable, F.col("n") * F.pow(1 - F.try_divide(F.col("controls_het").cast("double"), expected), 2)))
            .select("a_id", F.try_divide(F.col("cases_missing").cast("double"), F.lit(cohorts.n_cases)).alias("cases_missing"),
                    F.try_divide(F.col("controls_missing").cast("double"), F.lit(cohorts.n_controls)).alias("controls_missing"),
                    chi2_log10_sf("stat").alias("hwe_log10p")))


def rare_variant_burden(calls: DataFrame, cohorts: Cohorts, max_frequency: float = 0.001, window: int = BURDEN_WINDOW) -> DataFrame:
    """Carriers of any rare variant per window of the genome, cases against controls.

    Calls are matched against the common variants, which are far fewer than the
    rare ones.  Statistics are null where a cohort has no carriers or only carriers.
    """
    def placed(df: DataFrame) -> DataFrame:
        parts = parse_variant(F.col("a_id"))
        return (df.withColumns({"CHR": parts["CHR"], "BP": parts["BP"]})
                .where(F.col("CHR").isin(*CHROMOSOMES) & F.col("BP").isNotNull())
                .withColumn("start", F.col("BP") - F.col("BP") % window))

    n1, n0 = cohorts.n_cases, cohorts.n_controls
    alleles = F.coalesce("case_ac", F.lit(0)) + F.coalesce("control_ac", F.lit(0))
    counts = (case_control_allele_counts(calls, cohorts)
              .select("a_id", (F.try_divide(alleles.cast("double"), F.lit(2.0 * (n1 + n0))) < max_frequency).alias("rare"))
              .checkpoint())
    common = counts.where(~F.col("rare")).select("a_id")
    variants = placed(counts.where("rare")).groupBy("CHR", "start").agg(F.count("*").alias("variants"))
    rare_calls = join_small(calls.where(F.col("a_id").isNotNull()).select("a_id", "sample_id"), common, "a_id", "left_anti", common.count())
    carriers = (join_small(placed(rare_calls).select("CHR", "start", "sample_id"), cohorts.members, "sample_id", "inner", cohorts.n_ids, salt_buckets=1)
                .groupBy("CHR", "start", "sample_id", "in_case", "in_control").agg(F.lit(1))
                .groupBy("CHR", "start").agg(F.count_if("in_case").alias("a"), F.count_if("in_control").alias("c")))
    a, c = F.col("a").cast("double"), F.col("c").cast("double")
    both = (a > 0) & (c > 0) & (a < n1) & (c < n0)
    return (variants.join(carriers, ["CHR", "start"])
            .withColumn("Beta", F.when(both, F.log(F.try_divide(a * (n0 - c), c * (n1 - a)))))
            .withColumn("SE", F.when(both, F.sqrt(F.try_divide(F.lit(1.0), a) + F.try_divide(F.lit(1.0), n1 - a)
                                                  + F.try_divide(F.lit(1.0), c) + F.try_divide(F.lit(1.0), n0 - c))))
            .withColumn("stat", F.pow(F.col("Beta") / F.col("SE"), 2))
            .select("CHR", "start", "variants", F.col("a").alias("CarrierCases"), F.lit(n1).cast("bigint").alias("Ncases"),
                    F.col("c").alias("CarrierControls"), F.lit(n0).cast("bigint").alias("Ncontrols"),
                    "Beta", "SE", chi2_log10_sf("stat").alias("log10p")))


def polygenic_scores(calls: DataFrame, effects: DataFrame, participants: DataFrame) -> DataFrame:
    """``eid, variants, score``: effects summed over the alleles a participant carries.

    ``effects`` has one ``Variant, Beta`` per variant.  Repeated calls count
    once; participants without a scored variant get 0, withdrawn ones no row.
    """
    storage.checkpoint_root(calls.sparkSession)
    effects = effects.where(F.col("Beta").isNotNull()).select(F.col("Variant").alias("a_id"), "Beta").checkpoint()
    carried = join_small(calls.select("a_id", "sample_id", dosage(F.col("type")).alias("dosage")), effects, "a_id", "inner", effects.count())
    scores = (carried.groupBy("sample_id", "a_id", "Beta").agg(F.max("dosage").alias("dosage"))
              .groupBy("sample_id").agg(F.count("*").alias("variants"), F.sum(F.col("Beta") * F.col("dosage")).alias("score")))
    people = participants.where(~F.col("withdrawn")).select("eid", participant_id_text(F.col("eid")).alias("sample_id"))
    return (people.join(scores, "sample_id", "left")
            .select("eid", F.coalesce("variants", F.lit(0)).cast("bigint").alias("variants"), F.coalesce("score", F.lit(0.0)).alias("score")))
