"""The whole association job: genotype calls and two cohorts in, result CSV out.

Plan shape (one scan of the call table, one shuffle):

    calls[a_id, sample_id, type]  --filter a_id not null-->
      join broadcast(membership[sample_id, in_case, in_control])   (size checked)
      --> hash aggregate by a_id (partial sums map-side)
      --> frequencies (cohort sizes folded in as literals)
      --> per-row status gate and logistic fit (NumPy, a whole Arrow batch at once)
      --> Wald or likelihood-ratio significance
      --> one CSV file

Checks that need no data run first: the test name is validated and the two
cohorts must come from the same genotype database, before any counting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.functions.keys import participant_id_text
from cohortscan.operators.association import LRT_FORMS, RESULT_COLUMNS, TESTS, associate
from cohortscan.operators.cohorts import clean_members, require_same_database
from cohortscan.operators.counting import (
    DEFAULT_MAX_BROADCAST_ROWS, Cohorts, allele_dosage, allele_frequencies, case_control_cohorts,
    join_small, measure,
)
from cohortscan.sources.results import read_results, write_results
from cohortscan.sources.tables import GENOTYPE_COLUMNS, require_columns


@dataclass(frozen=True)
class ScanOptions:
    """Options of one association scan (conventional defaults)."""
    min_maf: float = 0.001
    firth: bool = False
    test: str = "wald"
    lrt_form: str = "standard"
    standardized: bool = False
    keep: str = "both"
    firth_form: str = "standard"
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS

    def validate(self) -> None:
        if self.test not in TESTS:
            raise ValueError(f"test must be one of {TESTS}, not {self.test!r}")
        if self.lrt_form not in LRT_FORMS:
            raise ValueError(f"lrt_form must be one of {LRT_FORMS}, not {self.lrt_form!r}")
        if self.keep not in ("both", "any"):
            raise ValueError("keep must be 'both' or 'any'")


def associate_cohorts(calls: DataFrame, cohorts: Cohorts, options: ScanOptions = ScanOptions()) -> DataFrame:
    """Frequencies of two measured cohorts, then the per-variant association."""
    options.validate()
    require_columns(calls, GENOTYPE_COLUMNS, "genotype calls")
    freqs = allele_frequencies(calls.select(*GENOTYPE_COLUMNS), cohorts, options.keep,
                               options.max_broadcast_rows)
    return associate(freqs, min_maf=options.min_maf, firth=options.firth, test=options.test,
                     standardized=options.standardized, lrt_form=options.lrt_form,
                     firth_form=options.firth_form).select(*RESULT_COLUMNS)


def case_control_scan(calls: DataFrame, cohort_members: DataFrame, cohorts_table: DataFrame,
                      case: str = "ever_smokers", control: str = "never_smokers",
                      options: ScanOptions = ScanOptions()) -> DataFrame:
    """Result table of a scan of two saved cohorts (lazy; nothing written)."""
    options.validate()
    require_same_database(cohorts_table, case, control)
    cohorts = case_control_cohorts(cohort_members, case, control)
    return associate_cohorts(calls, cohorts, options)


def phenotype_scan(calls: DataFrame, participants: DataFrame, field_name: str = "smoking",
                   case_value: str = "Ever", control_value: str = "Never",
                   options: ScanOptions = ScanOptions()) -> DataFrame:
    """Scan whose cases and controls are defined by a participant field."""
    options.validate()
    value = F.col(field_name)
    members = (participants.where((value == case_value) | (value == control_value))
               .select(participant_id_text(F.col("eid")).alias("sample_id"),
                       (value == case_value).alias("in_case"),
                       (value == control_value).alias("in_control")))
    return associate_cohorts(calls, measure(members), options)


def run_and_write(results: DataFrame, out_path: str) -> DataFrame:
    """Write a result table as one CSV and return the rows as written."""
    write_results(results, out_path)
    return read_results(results.sparkSession, out_path)


def scan_to_csv(spark: SparkSession, calls: DataFrame, cohort_members: DataFrame,
                cohorts_table: DataFrame, out_path: str, case: str = "ever_smokers",
                control: str = "never_smokers", options: ScanOptions = ScanOptions()) -> DataFrame:
    """The delivered job: scan, write one CSV at ``out_path``, return its rows."""
    results = case_control_scan(calls, cohort_members, cohorts_table, case, control, options)
    return run_and_write(results, out_path)


def multi_cohort_scan(calls: DataFrame, cohort_members: DataFrame, cohorts_table: DataFrame,
                      control: str = "never_smokers", options: ScanOptions = ScanOptions()
                      ) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Every eligible case cohort against one control cohort, in one pass over the calls.

    Candidates are the cohorts (other than the control) built on the control's
    genotype database that have at least one cleaned member.  Returns the
    results (with ``case_cohort``) and the skipped cohorts with the reason.
    The cohort list is small metadata; membership is one row per person with a
    flag per cohort, so a call is joined once however many cohorts hold its
    sample, and all cohorts' counts come out of one aggregation.
    """
    options.validate()
    catalogue = {r["cohort"]: r["database"] for r in
                 cohorts_table.select("cohort", "database").collect()}
    if control not in catalogue:
        raise ValueError(f"control cohort {control!r} is not in the cohort table")
    members = clean_members(cohort_members, list(catalogue))
    sizes = {r["cohort"]: r["n"] for r in
             members.groupBy("cohort").agg(F.count("*").alias("n")).collect()}
    skipped, candidates = [], []
    for name in sorted(catalogue):
        if name == control:
            continue
        if catalogue[name] != catalogue[control]:
            skipped.append((name, f"built on {catalogue[name]}, control on {catalogue[control]}"))
        elif sizes.get(name, 0) == 0:
            skipped.append((name, "no members"))
        else:
            candidates.append(name)
    names = candidates + [control]
    flags = (members.where(F.col("cohort").isin(*names)).groupBy("sample_id")
             .agg(*[F.max(F.col("cohort") == n).alias(f"_in{i}") for i, n in enumerate(names)]))
    joined = join_small(allele_dosage(calls.select(*GENOTYPE_COLUMNS)), flags, "sample_id", "inner",
                        sum(sizes.get(n, 0) for n in names), options.max_broadcast_rows)
    sums = joined.groupBy("a_id").agg(*[
        F.sum(F.when(F.col(f"_in{i}"), F.col("dosage"))).alias(f"_ac{i}") for i in range(len(names))])
    n0 = sizes.get(control, 0)
    per_cohort = F.array(*[
        F.struct(F.lit(name).alias("case_cohort"), F.col(f"_ac{i}").alias("case_ac"),
                 F.lit(sizes[name]).cast("bigint").alias("Ncases"))
        for i, name in enumerate(candidates)]) if candidates else F.array().cast(
        "array<struct<case_cohort:string,case_ac:bigint,Ncases:bigint>>")
    rows = sums.select("a_id", F.col(f"_ac{len(names) - 1}").alias("control_ac"), F.inline(per_cohort))
    if options.keep == "both":
        rows = rows.where(F.col("case_ac").isNotNull() & F.col("control_ac").isNotNull())
    freqs = rows.select(
        "case_cohort", F.col("a_id").alias("Variant"),
        F.try_divide(F.coalesce(F.col("case_ac"), F.lit(0)).cast("double"),
                     2.0 * F.col("Ncases")).alias("FreqCases"),
        "Ncases",
        F.try_divide(F.coalesce(F.col("control_ac"), F.lit(0)).cast("double"),
                     F.lit(2.0 * n0)).alias("FreqControls"),
        F.lit(n0).cast("bigint").alias("Ncontrols"))
    res = associate(freqs, min_maf=options.min_maf, firth=options.firth, test=options.test,
                    standardized=options.standardized, lrt_form=options.lrt_form,
                    firth_form=options.firth_form)
    return res.select("case_cohort", *RESULT_COLUMNS), skipped
