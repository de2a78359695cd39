"""Jobs over the call, cohort and participant tables of one folder of tables.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame; the
conventional case and control cohorts are ever versus never smokers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscan.operators import cohorts as co
from cohortscan.operators import counting as cnt
from cohortscan.operators import quality
from cohortscan.sources import storage
from cohortscan.sources.tables import CALL_TABLE_COLUMNS, read_genotypes as _read_genotypes
from cohortscan.sources.tables import read_table, require_columns, table_path

CASE = "ever_smokers"
CONTROL = "never_smokers"


def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "genotype_calls")


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cohort_members")


def _participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "participants")


def _cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cohorts")


# -- sources and cohorts ------------------------------------------------------

def read_genotypes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``a_id, sample_id, type`` of every call, types checked."""
    return _read_genotypes(spark, table_path(tables_dir, "genotype_calls"))


def select_cohort(spark: SparkSession, tables_dir: str, cohort: str = CASE) -> DataFrame:
    return co.select_cohort(_members(spark, tables_dir), cohort)


def cohort_from_participants(spark: SparkSession, tables_dir: str, value: str = "Ever") -> DataFrame:
    return co.cohort_from_participants(_participants(spark, tables_dir), value)


def check_cohorts(spark: SparkSession, tables_dir: str, case: str = CASE,
                  control: str = CONTROL) -> DataFrame:
    return co.check_cohorts(_cohorts(spark, tables_dir), _members(spark, tables_dir),
                            _participants(spark, tables_dir), case, control)


def cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.cohort_sizes(_cohorts(spark, tables_dir), _members(spark, tables_dir))


def cohort_overlap(spark: SparkSession, tables_dir: str, case: str = CASE,
                   control: str = CONTROL) -> DataFrame:
    return co.cohort_overlap(_members(spark, tables_dir), case, control)


def missing_cohort_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.missing_cohort_members(_members(spark, tables_dir), _participants(spark, tables_dir))


def withdrawn_cohort_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.withdrawn_cohort_members(_members(spark, tables_dir), _participants(spark, tables_dir))


# -- counting -----------------------------------------------------------------

def allele_dosage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cnt.allele_dosage(read_genotypes(spark, tables_dir))


def restrict_to_cohort(spark: SparkSession, tables_dir: str, cohort: str = CASE) -> DataFrame:
    calls = _calls(spark, tables_dir)
    require_columns(calls, CALL_TABLE_COLUMNS, "genotype calls")
    return cnt.restrict_to_cohort(calls.select(*CALL_TABLE_COLUMNS),
                                  co.select_cohort(_members(spark, tables_dir), cohort))


def allele_counts(spark: SparkSession, tables_dir: str, cohort: str = CASE) -> DataFrame:
    return cnt.allele_counts(read_genotypes(spark, tables_dir),
                             co.select_cohort(_members(spark, tables_dir), cohort))


def _frequencies(spark: SparkSession, tables_dir: str, keep: str) -> DataFrame:
    cohorts = cnt.case_control_cohorts(_members(spark, tables_dir), CASE, CONTROL)
    return cnt.allele_frequencies(read_genotypes(spark, tables_dir), cohorts, keep)


def allele_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case and control ALT frequencies of variants carried in both cohorts."""
    return _frequencies(spark, tables_dir, "both")


def allele_frequencies_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case and control ALT frequencies of variants carried in either cohort."""
    return _frequencies(spark, tables_dir, "any")


def carrier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cnt.carrier_counts(_calls(spark, tables_dir), _members(spark, tables_dir), [CASE, CONTROL])


def allele_counts_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cnt.allele_counts_by_batch(_calls(spark, tables_dir), _members(spark, tables_dir),
                                      [CASE, CONTROL])


def call_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cnt.call_type_profile(read_genotypes(spark, tables_dir))


def sample_call_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call rates of cases and controls, to spot samples that would distort frequencies."""
    return quality.sample_call_rates(co.clean_members(_members(spark, tables_dir), [CASE, CONTROL]), _calls(spark, tables_dir),
                                     read_table(spark, tables_dir, "missing_calls"), read_table(spark, tables_dir, "alleles"))


def duplicate_calls_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cnt.duplicate_calls_report(read_genotypes(spark, tables_dir))


def approx_carrier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cnt.approx_carrier_counts(read_genotypes(spark, tables_dir))


def validate_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean and quarantined calls to a new folder; return the quarantine rows."""
    calls = _calls(spark, tables_dir)
    require_columns(calls, CALL_TABLE_COLUMNS, "genotype calls")
    _, failing = quality.write_checked(quality.classify_calls(calls), storage.fresh_folder(spark, "validated-calls"))
    return failing.select(
        "a_id", "sample_id", "type", "batch", "loaded_at", "reason")


# -- plain-SQL statements (DuckDB dialect) over the tables as views ----------------
# Each constant states, in plain SQL, what the job of the same subject returns
# with its default parameters; tests compare the Spark job with it.

CLEAN_MEMBERS = r"""
clean AS (
  SELECT DISTINCT cohort, regexp_replace(sample_id, '^\s+|\s+$', '', 'g') AS sample_id
  FROM cohort_members),
members AS (SELECT cohort, sample_id FROM clean WHERE sample_id <> '')"""

COHORT_MEMBER_IDS_SQL = f"""WITH {CLEAN_MEMBERS}
SELECT sample_id FROM members WHERE cohort = 'ever_smokers'"""

EVER_SMOKER_IDS_SQL = """SELECT CAST(eid AS VARCHAR) AS sample_id FROM participants WHERE smoking = 'Ever'"""

COHORT_CHECK_SQL = f"""WITH {CLEAN_MEMBERS},
known AS (SELECT DISTINCT CAST(eid AS VARCHAR) AS sample_id FROM participants),
flags AS (
  SELECT m.sample_id, bool_or(m.cohort = 'ever_smokers') AS in_case,
         bool_or(m.cohort = 'never_smokers') AS in_control,
         bool_or(k.sample_id IS NOT NULL) AS is_known
  FROM members m LEFT JOIN known k ON k.sample_id = m.sample_id
  WHERE m.cohort IN ('ever_smokers', 'never_smokers')
  GROUP BY m.sample_id)
SELECT
  coalesce((SELECT a.database = b.database FROM cohorts a, cohorts b
            WHERE a.cohort = 'ever_smokers' AND b.cohort = 'never_smokers'), false) AS same_database,
  count(*) FILTER (WHERE in_case) AS cases,
  count(*) FILTER (WHERE in_control) AS controls,
  count(*) FILTER (WHERE in_case AND NOT is_known) AS cases_unknown,
  count(*) FILTER (WHERE in_control AND NOT is_known) AS controls_unknown,
  count(*) FILTER (WHERE in_case AND in_control) AS overlap
FROM flags"""

COHORT_SIZES_SQL = f"""WITH {CLEAN_MEMBERS}
SELECT c.cohort, count(m.sample_id) AS size
FROM cohorts c LEFT JOIN members m ON m.cohort = c.cohort
GROUP BY c.cohort"""

COHORT_OVERLAP_SQL = f"""WITH {CLEAN_MEMBERS}
SELECT sample_id FROM members WHERE cohort = 'ever_smokers'
INTERSECT
SELECT sample_id FROM members WHERE cohort = 'never_smokers'"""

UNKNOWN_MEMBERS_SQL = f"""WITH {CLEAN_MEMBERS}
SELECT cohort, sample_id FROM members
WHERE sample_id NOT IN (SELECT CAST(eid AS VARCHAR) FROM participants)"""

WITHDRAWN_MEMBERS_SQL = f"""WITH {CLEAN_MEMBERS}
SELECT cohort, sample_id FROM members
WHERE sample_id IN (SELECT CAST(eid AS VARCHAR) FROM participants WHERE withdrawn)"""

CALL_DOSAGE_SQL = """SELECT a_id, sample_id, CASE WHEN type = 'hom' THEN 2 ELSE 1 END AS dosage
FROM genotype_calls WHERE a_id IS NOT NULL"""

COHORT_CALLS_SQL = f"""WITH {CLEAN_MEMBERS}
SELECT * FROM genotype_calls
WHERE sample_id IN (SELECT sample_id FROM members WHERE cohort = 'ever_smokers')"""

COHORT_ALLELE_COUNTS_SQL = f"""WITH {CLEAN_MEMBERS}
SELECT a_id, sum(CASE WHEN type = 'hom' THEN 2 ELSE 1 END) AS ac
FROM genotype_calls
WHERE a_id IS NOT NULL AND sample_id IN (SELECT sample_id FROM members WHERE cohort = 'ever_smokers')
GROUP BY a_id"""

_CASE_CONTROL_COUNTS = f"""{CLEAN_MEMBERS},
sizes AS (
  SELECT count(*) FILTER (WHERE cohort = 'ever_smokers') AS n1,
         count(*) FILTER (WHERE cohort = 'never_smokers') AS n0 FROM members),
counts AS (
  SELECT g.a_id,
         sum(CASE WHEN m.cohort = 'ever_smokers' THEN (CASE WHEN g.type = 'hom' THEN 2 ELSE 1 END) END) AS case_ac,
         sum(CASE WHEN m.cohort = 'never_smokers' THEN (CASE WHEN g.type = 'hom' THEN 2 ELSE 1 END) END) AS control_ac
  FROM genotype_calls g JOIN members m ON m.sample_id = g.sample_id
  WHERE g.a_id IS NOT NULL AND m.cohort IN ('ever_smokers', 'never_smokers')
  GROUP BY g.a_id)"""

CASE_CONTROL_FREQUENCIES_SQL = f"""WITH {_CASE_CONTROL_COUNTS}
SELECT a_id AS Variant,
       CAST(case_ac AS DOUBLE) / CAST(2 * n1 AS DOUBLE) AS FreqCases, n1 AS Ncases,
       CAST(control_ac AS DOUBLE) / CAST(2 * n0 AS DOUBLE) AS FreqControls, n0 AS Ncontrols
FROM counts, sizes
WHERE case_ac IS NOT NULL AND control_ac IS NOT NULL"""

EITHER_COHORT_FREQUENCIES_SQL = f"""WITH {_CASE_CONTROL_COUNTS}
SELECT a_id AS Variant,
       CAST(coalesce(case_ac, 0) AS DOUBLE) / CAST(2 * n1 AS DOUBLE) AS FreqCases, n1 AS Ncases,
       CAST(coalesce(control_ac, 0) AS DOUBLE) / CAST(2 * n0 AS DOUBLE) AS FreqControls, n0 AS Ncontrols
FROM counts, sizes
WHERE case_ac IS NOT NULL OR control_ac IS NOT NULL"""

CARRIERS_PER_COHORT_SQL = f"""WITH {CLEAN_MEMBERS}
SELECT g.a_id, m.cohort, count(DISTINCT g.sample_id) AS carriers, count(*) AS calls
FROM genotype_calls g JOIN members m ON m.sample_id = g.sample_id
WHERE g.a_id IS NOT NULL AND m.cohort IN ('ever_smokers', 'never_smokers')
GROUP BY g.a_id, m.cohort"""

BATCH_ALLELE_COUNTS_SQL = f"""WITH {CLEAN_MEMBERS}
SELECT g.batch, g.a_id, m.cohort, sum(CASE WHEN g.type = 'hom' THEN 2 ELSE 1 END) AS alleles
FROM genotype_calls g JOIN members m ON m.sample_id = g.sample_id
WHERE g.a_id IS NOT NULL AND m.cohort IN ('ever_smokers', 'never_smokers')
GROUP BY g.batch, g.a_id, m.cohort"""

COHORT_ALLELE_AND_CALL_COUNTS_SQL = f"""WITH {CLEAN_MEMBERS}
SELECT g.a_id, m.cohort, sum(CASE WHEN g.type = 'hom' THEN 2 ELSE 1 END) AS alleles, count(*) AS calls
FROM genotype_calls g JOIN members m ON m.sample_id = g.sample_id
WHERE g.a_id IS NOT NULL AND m.cohort IN ('ever_smokers', 'never_smokers')
GROUP BY g.a_id, m.cohort"""

COHORT_ALLELE_TOTALS_SQL = f"""WITH {CLEAN_MEMBERS}
SELECT g.a_id, m.cohort, sum(CASE WHEN g.type = 'hom' THEN 2 ELSE 1 END) AS alleles
FROM genotype_calls g JOIN members m ON m.sample_id = g.sample_id
WHERE g.a_id IS NOT NULL AND m.cohort IN ('ever_smokers', 'never_smokers')
GROUP BY g.a_id, m.cohort"""

CALL_TYPE_PROFILE_SQL = """SELECT type, count(*) AS calls, CASE WHEN type = 'hom' THEN 2 ELSE 1 END AS dosage
FROM genotype_calls WHERE a_id IS NOT NULL GROUP BY type"""

REPEATED_CALLS_SQL = """SELECT a_id, sample_id, count(*) AS n, count(DISTINCT type) AS types
FROM genotype_calls WHERE a_id IS NOT NULL
GROUP BY a_id, sample_id HAVING count(*) > 1"""

GENOTYPE_COLUMNS_SQL = """SELECT a_id, sample_id, type FROM genotype_calls"""

VALID_VARIANT_RE2 = "(?:[1-9]|1[0-9]|2[0-2]|X|Y|MT)_[0-9]+_[ACGTN]+_[ACGTN]+"

QUARANTINED_CALLS_SQL = f"""SELECT * FROM (
  SELECT a_id, sample_id, type, batch, loaded_at,
         CASE WHEN a_id IS NULL THEN 'null_variant'
              WHEN NOT regexp_full_match(a_id, '{VALID_VARIANT_RE2}') THEN 'bad_variant'
              WHEN type IS NULL OR type NOT IN ('het', 'hom', 'hemi') THEN 'bad_type' END AS reason
  FROM genotype_calls) WHERE reason IS NOT NULL"""
