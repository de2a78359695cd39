"""Jobs about people rather than variants: relatives, ancestry, and scans that take either into account."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.operators import ancestry, consent, covariates, people, permutation, pruning, rare_variants, relatedness
from cohortscan.operators.cohorts import require_same_database
from cohortscan.operators.counting import Cohorts, measure
from cohortscan.plans.call_jobs import CASE, CONTROL
from cohortscan.sources import storage
from cohortscan.sources.tables import read_genotypes, read_table, table_path


def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_genotypes(spark, table_path(tables_dir, "genotype_calls"))


def _consenting(spark: SparkSession, tables_dir: str) -> Cohorts:
    return people.consenting_cohorts(read_table(spark, tables_dir, "cohort_members"), read_table(spark, tables_dir, "participants"), CASE, CONTROL)


PERSONAL_TABLES = ["genotype_calls", "missing_calls", "cohort_members"]

WITHDRAWN_ROWS_SQL = r"""
WITH withdrawn AS (SELECT DISTINCT CAST(eid AS VARCHAR) AS person FROM participants WHERE withdrawn),
stored AS (
  SELECT 'genotype_calls' AS name, sample_id FROM genotype_calls
  UNION ALL SELECT 'missing_calls', sample_id FROM missing_calls
  UNION ALL SELECT 'cohort_members', sample_id FROM cohort_members)
SELECT t.name AS "table", count(w.person) AS removed, count(s.name) - count(w.person) AS kept, count(DISTINCT w.person) AS people
FROM (VALUES ('genotype_calls'), ('missing_calls'), ('cohort_members')) t(name)
LEFT JOIN stored s ON s.name = t.name
LEFT JOIN withdrawn w ON w.person = regexp_replace(s.sample_id, '^\s+|\s+$', '', 'g')
GROUP BY t.name"""


def purge_people(spark: SparkSession, tables_dir: str, purged_dir: str) -> DataFrame:
    """Write the tables that hold rows of people to ``purged_dir`` without those of withdrawn ones.

    The given tables stay as they are.  Returns a row for each table: ``table, removed, kept, people``.
    """
    participants = read_table(spark, tables_dir, "participants")
    reports = [consent.purge(read_table(spark, tables_dir, name), participants, table_path(purged_dir, name))
               .select(F.lit(name).alias("table"), "*") for name in PERSONAL_TABLES]
    return reduce(DataFrame.unionByName, reports)


def purge_withdrawn_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, failed calls and cohort lists without withdrawn people, in a new folder, and what was removed."""
    return purge_people(spark, tables_dir, storage.fresh_folder(spark, "purged"))


def related_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate samples and close relatives among the participants, whom a scan takes for unrelated."""
    return relatedness.related_people(_calls(spark, tables_dir), read_table(spark, tables_dir, "participants"))


def ancestry_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every participant's place on the ten main axes of genetic variation."""
    return ancestry.ancestry_components(_calls(spark, tables_dir), read_table(spark, tables_dir, "participants"))


def covariate_adjusted_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scan adjusted for sex and birth year, so that neither can pass for a genetic effect."""
    require_same_database(read_table(spark, tables_dir, "cohorts"), CASE, CONTROL)
    participants = read_table(spark, tables_dir, "participants")
    known = measure(covariates.with_covariates(_consenting(spark, tables_dir).members, participants))
    return covariates.adjusted_scan(_calls(spark, tables_dir), read_table(spark, tables_dir, "missing_calls"), known)


def prune_correlated_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearly independent variants, for scores, ancestry axes and counts of independent tests."""
    return pruning.prune_correlated_variants(_calls(spark, tables_dir), read_table(spark, tables_dir, "participants"))


def scan_permutation_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the best result of the quality-checked scan must exceed to be no accident."""
    require_same_database(read_table(spark, tables_dir, "cohorts"), CASE, CONTROL)
    calls, missing = _calls(spark, tables_dir), read_table(spark, tables_dir, "missing_calls")
    cohorts = _consenting(spark, tables_dir)
    freqs = people.checked_frequencies(people.called_people(calls, missing, cohorts), cohorts)
    return permutation.permutation_threshold(calls, missing, cohorts, freqs)


def rare_variant_variance_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of the genome whose rare variants raise the risk in some people and lower it in others."""
    require_same_database(read_table(spark, tables_dir, "cohorts"), CASE, CONTROL)
    return rare_variants.variance_test(_calls(spark, tables_dir), _consenting(spark, tables_dir))


def exact_hardy_weinberg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact test of every variant's genotypes in controls, for variants too rare for the usual approximation."""
    cohorts = _consenting(spark, tables_dir)
    counts = people.called_people(_calls(spark, tables_dir), read_table(spark, tables_dir, "missing_calls"), cohorts)
    return rare_variants.exact_hardy_weinberg(counts, cohorts)
