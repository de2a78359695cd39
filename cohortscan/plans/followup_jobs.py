"""Jobs around a scan: quality checks before it, population structure, and work on its results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.operators import batches, followup, harmonise, loci, people
from cohortscan.operators.association import RESULT_COLUMNS, associate
from cohortscan.operators.cohorts import require_same_database
from cohortscan.operators.counting import case_control_cohorts
from cohortscan.plans import scan, sql_model
from cohortscan.plans.call_jobs import CLEAN_MEMBERS, CASE, CONTROL
from cohortscan.plans.scan_jobs import CASE_CONTROL_SCAN_SQL
from cohortscan.plans.summary_jobs import CURRENT_SCAN_SQL, STUDY, summary_scan_all_studies
from cohortscan.sources import results as result_files
from cohortscan.sources import storage
from cohortscan.sources.tables import read_genotypes, read_table, table_path


def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_genotypes(spark, table_path(tables_dir, "genotype_calls"))


def _scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan.case_control_scan(_calls(spark, tables_dir), read_table(spark, tables_dir, "cohort_members"),
                                  read_table(spark, tables_dir, "cohorts"), CASE, CONTROL)


def _grouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    cohorts = people.grouped_cohorts(read_table(spark, tables_dir, "cohort_members"),
                                     read_table(spark, tables_dir, "participants"), CASE, CONTROL)
    return people.frequencies_by_ancestry(_calls(spark, tables_dir), cohorts)


def _called(spark: SparkSession, tables_dir: str):
    cohorts = people.consenting_cohorts(read_table(spark, tables_dir, "cohort_members"),
                                        read_table(spark, tables_dir, "participants"), CASE, CONTROL)
    return people.called_people(_calls(spark, tables_dir), read_table(spark, tables_dir, "missing_calls"), cohorts), cohorts


# -- before a scan -------------------------------------------------------------------

def allele_frequency_by_ancestry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case and control frequencies within each ancestry group, to see population structure."""
    return _grouped(spark, tables_dir)


def variant_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing shares and Hardy-Weinberg departure per variant, to find badly called ones."""
    return people.variant_quality(*_called(spark, tables_dir))


# -- scans ---------------------------------------------------------------------------

def quality_checked_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scan over disjoint, consenting cohorts, reliably called variants and called people."""
    require_same_database(read_table(spark, tables_dir, "cohorts"), CASE, CONTROL)
    results = associate(people.checked_frequencies(*_called(spark, tables_dir))).select(*RESULT_COLUMNS)
    return scan.run_and_write(results, storage.fresh_folder(spark, "quality-checked-scan") + ".csv")


def ancestry_adjusted_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scan within each ancestry group, combined, so that structure cannot pass for an effect."""
    require_same_database(read_table(spark, tables_dir, "cohorts"), CASE, CONTROL)
    freqs = _grouped(spark, tables_dir).where(
        F.col("ancestry").isNotNull() & (F.col("FreqCases") > 0) & (F.col("FreqControls") > 0))
    return followup.combine_effects(associate(freqs), ["Variant"], "groups")


def rare_variant_burden_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers of any rare variant per 100,000 bases, for variants too rare to test alone."""
    require_same_database(read_table(spark, tables_dir, "cohorts"), CASE, CONTROL)
    cohorts = case_control_cohorts(read_table(spark, tables_dir, "cohort_members"), CASE, CONTROL)
    return people.rare_variant_burden(_calls(spark, tables_dir), cohorts)


def write_result_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the scan as headerless part files and return the rows read back from them."""
    folder = result_files.write_result_parts(_scan(spark, tables_dir), storage.fresh_folder(spark, "result-parts"))
    return result_files.read_results(spark, folder, header=False)


# -- after a scan --------------------------------------------------------------------

def trait_meta_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One effect per trait and variant from all studies of the trait, and how far they disagree."""
    effects = summary_scan_all_studies(spark, tables_dir).withColumn("trait", followup.trait_of(F.col("study")))
    return followup.combine_effects(effects, ["trait", "Variant"], "studies")


def association_loci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring genome-wide significant results of each study as loci with their lead variant."""
    return followup.association_loci(summary_scan_all_studies(spark, tables_dir))


def genomic_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inflation factor of the case-control scan and of every study, to find hidden structure."""
    storage.checkpoint_root(spark)
    own = _scan(spark, tables_dir).select(F.lit("case_control_scan").alias("scan"), "Beta", "SE")
    studies = summary_scan_all_studies(spark, tables_dir).select(F.col("study").alias("scan"), "Beta", "SE")
    return followup.genomic_inflation(own.unionByName(studies).checkpoint())


def polygenic_scores(spark: SparkSession, tables_dir: str, study: str = STUDY) -> DataFrame:
    """Every participant's score from the effects that one outside study found."""
    effects = summary_scan_all_studies(spark, tables_dir).where(F.col("study") == study)
    return people.polygenic_scores(_calls(spark, tables_dir), effects, read_table(spark, tables_dir, "participants"))


def credible_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each locus of every study, the fewest variants that hold the causal one with 95 % probability."""
    results = summary_scan_all_studies(spark, tables_dir)
    return loci.credible_sets(results, followup.association_loci(results))


def locus_catalogue_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue variants inside or near each study's loci, tested or not, as candidates for follow-up."""
    results = summary_scan_all_studies(spark, tables_dir)
    return loci.catalogue_variants(followup.association_loci(results), read_table(spark, tables_dir, "alleles"), results)


def harmonised_study_freqs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Study frequencies on the catalogue's keys and alleles.

    Matched rows are written as a frequency table that the study scans can read,
    all others, with their keys as delivered, to a quarantine table beside it.
    """
    folder = storage.fresh_folder(spark, "harmonised-freqs")
    rows = harmonise.harmonise(read_table(spark, tables_dir, "summary_freqs"), read_table(spark, tables_dir, "alleles"))
    rows.write.parquet(f"{folder}/all")
    rows = spark.read.parquet(f"{folder}/all")
    matched = F.col("status").isin(*harmonise.MATCHED)
    rows.where(matched).drop("status", "original").write.parquet(f"{folder}/summary_freqs.parquet")
    rows.where(~matched).withColumn("Variant", F.col("original")).drop("original").write.parquet(f"{folder}/quarantine")
    return rows.drop("original")


def batch_study_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each calling batch's frequencies beside what studies had published when the batch was loaded."""
    return batches.batch_study_frequencies(read_table(spark, tables_dir, "genotype_calls"), read_table(spark, tables_dir, "summary_freqs"))


# -- plain-SQL statements (DuckDB dialect) over the tables as views --------------------

_FREQ = ["Variant", "FreqCases", "Ncases", "FreqControls", "Ncontrols"]


def _combined_sql(effects: str, keys: str, count: str) -> str:
    return f"""WITH centred AS (
  SELECT *, sum(Beta / (SE * SE)) OVER g / sum(1 / (SE * SE)) OVER g AS mean
  FROM ({effects}) WHERE Beta IS NOT NULL WINDOW g AS (PARTITION BY {keys})),
sums AS (
  SELECT {keys}, count(*) AS {count}, any_value(mean) AS Beta, 1 / sqrt(sum(1 / (SE * SE))) AS SE,
         CASE WHEN count(*) > 1 THEN sum((Beta - mean) * (Beta - mean) / (SE * SE)) END AS heterogeneity
  FROM centred GROUP BY {keys}),
tested AS (SELECT *, (Beta / SE) * (Beta / SE) AS stat FROM sums)
SELECT {keys}, {count}, Beta, SE, {sql_model.log10_tail('stat')} AS log10p, heterogeneity FROM tested"""


TRAIT_EFFECTS_SQL = _combined_sql(
    f"SELECT regexp_replace(study, '^[^_]*_', '') AS trait, Variant, Beta, SE FROM ({CURRENT_SCAN_SQL})", "trait, Variant", "studies")

ANCESTRY_FREQUENCIES_SQL = f"""WITH {CLEAN_MEMBERS},
grouped AS (
  SELECT m.cohort, m.sample_id, p.ancestry FROM members m JOIN participants p ON CAST(p.eid AS VARCHAR) = m.sample_id
  WHERE m.cohort IN ('ever_smokers', 'never_smokers')),
sizes AS (
  SELECT ancestry, count(*) FILTER (WHERE cohort = 'ever_smokers') AS n1, count(*) FILTER (WHERE cohort = 'never_smokers') AS n0
  FROM grouped GROUP BY ancestry),
counts AS (
  SELECT m.ancestry, g.a_id, coalesce(sum(CASE WHEN g.type = 'hom' THEN 2 ELSE 1 END) FILTER (WHERE m.cohort = 'ever_smokers'), 0) AS ac1,
         coalesce(sum(CASE WHEN g.type = 'hom' THEN 2 ELSE 1 END) FILTER (WHERE m.cohort = 'never_smokers'), 0) AS ac0
  FROM genotype_calls g JOIN grouped m ON m.sample_id = g.sample_id WHERE g.a_id IS NOT NULL GROUP BY m.ancestry, g.a_id)
SELECT c.ancestry, c.a_id AS Variant, CASE WHEN n1 > 0 THEN CAST(ac1 AS DOUBLE) / CAST(2 * n1 AS DOUBLE) END AS FreqCases, n1 AS Ncases,
       CASE WHEN n0 > 0 THEN CAST(ac0 AS DOUBLE) / CAST(2 * n0 AS DOUBLE) END AS FreqControls, n0 AS Ncontrols
FROM counts c JOIN sizes s ON s.ancestry IS NOT DISTINCT FROM c.ancestry"""

_WITHIN_ANCESTRY = sql_model.fitted(
    f"SELECT * FROM ({ANCESTRY_FREQUENCIES_SQL}) WHERE ancestry IS NOT NULL AND FreqCases > 0 AND FreqControls > 0", _FREQ, 0.001)
ANCESTRY_ADJUSTED_SCAN_SQL = _combined_sql(f"SELECT Variant, Beta, SE FROM ({_WITHIN_ANCESTRY})", "Variant", "groups")

LOCI_SQL = f"""WITH hits AS (
  SELECT *, split_part(Variant, '_', 1) AS CHR, CAST(split_part(Variant, '_', 2) AS BIGINT) AS BP FROM ({CURRENT_SCAN_SQL})
  WHERE log10p > 7.30103 AND regexp_full_match(Variant, '([1-9]|1[0-9]|2[0-2]|X|Y|MT)_[0-9]+_[^_]*_[^_]*')),
marked AS (
  SELECT *, CASE WHEN BP - lag(BP) OVER (PARTITION BY study, CHR ORDER BY BP) <= 500000 THEN 0 ELSE 1 END AS opens FROM hits),
placed AS (SELECT *, sum(opens) OVER (PARTITION BY study, CHR ORDER BY BP, opens DESC ROWS UNBOUNDED PRECEDING) AS locus FROM marked),
ranked AS (SELECT *, row_number() OVER (PARTITION BY study, CHR, locus ORDER BY log10p DESC, Variant) AS place FROM placed)
SELECT study, CHR, min(BP) AS start, max(BP) AS "end", count(*) AS hits, max(Variant) FILTER (WHERE place = 1) AS lead,
       max(Beta) FILTER (WHERE place = 1) AS Beta, max(SE) FILTER (WHERE place = 1) AS SE, max(log10p) FILTER (WHERE place = 1) AS log10p
FROM ranked GROUP BY study, CHR, locus"""

INFLATION_SQL = f"""SELECT scan, count(*) AS tested, median((Beta / SE) * (Beta / SE)) / 0.45493642 AS lambda
FROM (SELECT 'case_control_scan' AS scan, Beta, SE FROM ({CASE_CONTROL_SCAN_SQL})
      UNION ALL SELECT study, Beta, SE FROM ({CURRENT_SCAN_SQL}))
WHERE Beta IS NOT NULL GROUP BY scan"""

SCORES_SQL = f"""WITH effects AS (SELECT Variant, Beta FROM ({CURRENT_SCAN_SQL}) WHERE study = '{STUDY}' AND Beta IS NOT NULL),
carried AS (
  SELECT sample_id, a_id, max(CASE WHEN type = 'hom' THEN 2 ELSE 1 END) AS dosage FROM genotype_calls GROUP BY sample_id, a_id),
scores AS (
  SELECT sample_id, count(*) AS variants, sum(Beta * dosage) AS score FROM carried JOIN effects ON Variant = a_id GROUP BY sample_id)
SELECT eid, coalesce(variants, 0) AS variants, coalesce(score, 0) AS score
FROM participants LEFT JOIN scores ON sample_id = CAST(eid AS VARCHAR) WHERE NOT withdrawn"""

_CALLED_PEOPLE = f"""{CLEAN_MEMBERS},
people AS (
  SELECT sample_id, min(cohort) = 'ever_smokers' AS is_case FROM members
  WHERE cohort IN ('ever_smokers', 'never_smokers')
    AND sample_id IN (SELECT CAST(eid AS VARCHAR) FROM participants WHERE NOT withdrawn)
  GROUP BY sample_id HAVING count(*) = 1),
sizes AS (SELECT count(*) FILTER (WHERE is_case) AS n1, count(*) FILTER (WHERE NOT is_case) AS n0 FROM people),
genotypes AS (
  SELECT a_id, sample_id, max(dosage) AS dosage FROM (
    SELECT a_id, sample_id, CASE WHEN type = 'hom' THEN 2 ELSE 1 END AS dosage FROM genotype_calls
    UNION ALL SELECT a_id, sample_id, 0 FROM missing_calls)
  WHERE a_id IS NOT NULL GROUP BY a_id, sample_id),
counts AS (
  SELECT a_id, coalesce(sum(dosage) FILTER (WHERE is_case), 0) AS ac1, coalesce(sum(dosage) FILTER (WHERE NOT is_case), 0) AS ac0,
         count(*) FILTER (WHERE is_case AND dosage = 0) AS m1, count(*) FILTER (WHERE NOT is_case AND dosage = 0) AS m0,
         count(*) FILTER (WHERE NOT is_case AND dosage = 1) AS h
  FROM genotypes JOIN people USING (sample_id) GROUP BY a_id)"""

VARIANT_QUALITY_SQL = f"""WITH {_CALLED_PEOPLE},
shares AS (SELECT *, n0 - m0 AS n, CASE WHEN n0 > m0 THEN ac0 / (2.0 * (n0 - m0)) END AS f FROM counts, sizes),
tested AS (
  SELECT *, CASE WHEN f > 0 AND f < 1 AND regexp_matches(a_id, '^([1-9]|1[0-9]|2[0-2])_')
            THEN n * (1 - h / (2.0 * n * f * (1 - f))) * (1 - h / (2.0 * n * f * (1 - f))) END AS stat FROM shares)
SELECT a_id, CASE WHEN n1 > 0 THEN m1 / CAST(n1 AS DOUBLE) END AS cases_missing, CASE WHEN n0 > 0 THEN m0 / CAST(n0 AS DOUBLE) END AS controls_missing,
       {sql_model.log10_tail('stat')} AS hwe_log10p FROM tested"""

_CHECKED_FREQUENCIES = f"""WITH {_CALLED_PEOPLE}
SELECT a_id AS Variant, CAST(ac1 AS DOUBLE) / CAST(2 * (n1 - m1) AS DOUBLE) AS FreqCases, n1 - m1 AS Ncases,
       CAST(ac0 AS DOUBLE) / CAST(2 * (n0 - m0) AS DOUBLE) AS FreqControls, n0 - m0 AS Ncontrols
FROM counts, sizes WHERE ac1 > 0 AND ac0 > 0 AND 20 * m1 <= n1 AND 20 * m0 <= n0"""
QUALITY_CHECKED_SCAN_SQL = (f"SELECT {', '.join(RESULT_COLUMNS)} FROM ({sql_model.fitted(_CHECKED_FREQUENCIES, _FREQ, 0.001)})")

BURDEN_SQL = f"""WITH {CLEAN_MEMBERS},
chosen AS (SELECT * FROM members WHERE cohort IN ('ever_smokers', 'never_smokers')),
sizes AS (SELECT count(*) FILTER (WHERE cohort = 'ever_smokers') AS n1, count(*) FILTER (WHERE cohort = 'never_smokers') AS n0 FROM chosen),
calls AS (SELECT g.a_id, g.type, m.cohort, m.sample_id FROM genotype_calls g JOIN chosen m ON m.sample_id = g.sample_id),
rare AS (
  SELECT a_id, split_part(a_id, '_', 1) AS CHR, CAST(split_part(a_id, '_', 2) AS BIGINT) // 100000 * 100000 AS start
  FROM calls, sizes WHERE regexp_full_match(a_id, '([1-9]|1[0-9]|2[0-2]|X|Y|MT)_[0-9]+_[^_]*_[^_]*')
  GROUP BY a_id, n1, n0 HAVING sum(CASE WHEN type = 'hom' THEN 2 ELSE 1 END) / CAST(2 * (n1 + n0) AS DOUBLE) < 0.001),
windows AS (
  SELECT CHR, start, count(DISTINCT a_id) AS variants, count(DISTINCT sample_id) FILTER (WHERE cohort = 'ever_smokers') AS a,
         count(DISTINCT sample_id) FILTER (WHERE cohort = 'never_smokers') AS c FROM calls JOIN rare USING (a_id) GROUP BY CHR, start),
fits AS (
  SELECT *, a > 0 AND c > 0 AND a < n1 AND c < n0 AS both_kinds,
         CASE WHEN both_kinds THEN ln(CAST(a * (n0 - c) AS DOUBLE) / (c * (n1 - a))) END AS Beta,
         CASE WHEN both_kinds THEN sqrt(1.0 / a + 1.0 / (n1 - a) + 1.0 / c + 1.0 / (n0 - c)) END AS SE FROM windows, sizes),
tested AS (SELECT *, (Beta / SE) * (Beta / SE) AS stat FROM fits)
SELECT CHR, start, variants, a AS CarrierCases, n1 AS Ncases, c AS CarrierControls, n0 AS Ncontrols, Beta, SE,
       {sql_model.log10_tail('stat')} AS log10p FROM tested"""

CREDIBLE_SETS_SQL = f"""WITH loci AS ({LOCI_SQL}),
candidates AS (
  SELECT *, split_part(Variant, '_', 1) AS CHR, CAST(split_part(Variant, '_', 2) AS BIGINT) AS BP FROM ({CURRENT_SCAN_SQL})
  WHERE Beta IS NOT NULL AND regexp_full_match(Variant, '[^_]*_[0-9]+_[^_]*_[^_]*')),
near AS (
  SELECT l.study, l.CHR, l.start, c.Variant, c.Beta, c.SE,
         0.5 * ln(c.SE * c.SE / (c.SE * c.SE + 0.04)) + (c.Beta / c.SE) * (c.Beta / c.SE) * 0.04 / (2 * (c.SE * c.SE + 0.04)) AS factor
  FROM loci l JOIN candidates c ON c.study = l.study AND c.CHR = l.CHR AND c.BP BETWEEN l.start - 500000 AND l."end" + 500000),
weighted AS (SELECT *, exp(factor - max(factor) OVER (PARTITION BY study, CHR, start)) AS weight FROM near),
shares AS (SELECT *, weight / sum(weight) OVER (PARTITION BY study, CHR, start) AS posterior FROM weighted),
ranked AS (
  SELECT *, row_number() OVER o AS rank, coalesce(sum(posterior) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM shares WINDOW o AS (PARTITION BY study, CHR, start ORDER BY posterior DESC, Variant))
SELECT study, CHR, start, Variant, rank, Beta, SE, posterior FROM ranked WHERE before < 0.95"""

LOCUS_CATALOGUE_SQL = f"""WITH loci AS ({LOCI_SQL}),
entries AS (
  SELECT *, split_part(a_id, '_', 1) AS CHR, CAST(split_part(a_id, '_', 2) AS BIGINT) AS BP,
         BP + greatest(length(split_part(a_id, '_', 3)), 1) - 1 AS last
  FROM alleles WHERE regexp_full_match(a_id, '([1-9]|1[0-9]|2[0-2]|X|Y|MT)_[0-9]+_[^_]*_[^_]*')),
pairs AS (
  SELECT l.study, l.CHR, l.start, l."end", e.a_id, e.rsid, e.allele_type, greatest(0, l.start - e.last, e.BP - l."end") AS distance
  FROM loci l JOIN entries e ON e.CHR = l.CHR),
tested AS (SELECT study, Variant FROM ({CURRENT_SCAN_SQL}) WHERE Beta IS NOT NULL)
SELECT *, (study, a_id) IN (SELECT (study, Variant) FROM tested) AS tested FROM pairs WHERE distance <= 500000"""

BATCH_STUDY_FREQUENCIES_SQL = """WITH batches AS (
  SELECT batch, min(loaded_at) AS loaded, count(DISTINCT sample_id) AS people FROM genotype_calls GROUP BY batch),
carried AS (
  SELECT batch, a_id, sample_id, max(CASE WHEN type = 'hom' THEN 2 ELSE 1 END) AS dosage
  FROM genotype_calls WHERE a_id IS NOT NULL GROUP BY batch, a_id, sample_id),
alleles_of AS (SELECT batch, a_id, sum(dosage) AS alleles FROM carried GROUP BY batch, a_id),
known AS (
  SELECT a.batch, a.a_id, s.study, b.loaded, b.people, a.alleles, s.FreqControls, s.released_at,
         row_number() OVER (PARTITION BY a.batch, a.a_id, s.study ORDER BY s.released_at DESC, s.FreqControls DESC NULLS LAST) AS place
  FROM alleles_of a JOIN batches b USING (batch) JOIN summary_freqs s ON s.Variant = a.a_id AND s.released_at <= b.loaded)
SELECT batch, a_id AS Variant, study, loaded, people, alleles / (2.0 * people) AS BatchFreq, FreqControls, released_at FROM known WHERE place = 1"""
