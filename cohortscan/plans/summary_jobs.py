"""Jobs over outside studies' summary frequencies (``summary_freqs``).

The conventional study is ``st0000_lung_function``; per-study jobs take every
row of it, repeats and revisions included, while all-study jobs first merge
releases so that each ``(study, Variant)`` has its latest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.functions.logistic import pooled_frequency, valid_inputs
from cohortscan.operators import association as asc
from cohortscan.operators import hits as hit_ops
from cohortscan.operators import manhattan as mh
from cohortscan.operators import quality
from cohortscan.operators.releases import CurrentFrequencyTable, latest_releases
from cohortscan.plans import sql_model
from cohortscan.sources import storage
from cohortscan.sources.results import read_results as _read_results
from cohortscan.sources.results import write_results as _write_results
from cohortscan.sources.tables import read_table, study_rows

STUDY = "st0000_lung_function"
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "summary_freqs")


def _study(spark: SparkSession, tables_dir: str, study: str = STUDY) -> DataFrame:
    return study_rows(_summary(spark, tables_dir), study)


# -- frequency steps ---------------------------------------------------------------

def pool_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return asc.pool_frequencies(_study(spark, tables_dir))


def recover_control_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    pooled = asc.pool_frequencies(_study(spark, tables_dir)).select(
        "Variant", "FreqCases", "Ncases", "Ncontrols", "FreqPooled")
    return asc.recover_control_frequency(pooled)


def maf_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return asc.maf_gate(_study(spark, tables_dir), 0.001)


# -- fits and tests ------------------------------------------------------------------

def fit_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return asc.fit_effects(_study(spark, tables_dir))


def fit_effects_firth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return asc.fit_effects(_study(spark, tables_dir), firth=True)


def fit_effects_firth_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published bias-reduced fit, reproducing that formula's numbers."""
    return asc.fit_effects(_study(spark, tables_dir), firth=True, firth_form="published")


def separation_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return asc.separation_check(_study(spark, tables_dir))


def wald_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return asc.wald_test(asc.fit_effects(_study(spark, tables_dir))).select(
        *asc.FREQUENCY_COLUMNS, "Beta", "SE", "wald", "log10p")


def lrt_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return asc.lrt_test(asc.fit_effects(_study(spark, tables_dir)), "standard").select(
        *asc.FREQUENCY_COLUMNS, "Beta", "SE", "lrt", "log10p")


def lrt_test_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return asc.lrt_test(asc.fit_effects(_study(spark, tables_dir)), "legacy").select(
        *asc.FREQUENCY_COLUMNS, "Beta", "SE", "lrt", "log10p")


def summary_scan(spark: SparkSession, tables_dir: str, study: str = STUDY,
                 min_maf: float = 0.001) -> DataFrame:
    """Effect, standard error and Wald significance for every row of one study."""
    return asc.associate(_study(spark, tables_dir, study), min_maf=min_maf)


def standardize_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return asc.standardize_effects(summary_scan(spark, tables_dir))


def summary_firth_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return asc.associate(_study(spark, tables_dir), min_maf=0.001, firth=True)


def associate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of every study, conventional options, with ``study``."""
    rows = _summary(spark, tables_dir).select("study", *asc.FREQUENCY_COLUMNS)
    return asc.associate(rows)


def association_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return asc.association_status_counts(_study(spark, tables_dir), 0.001)


def summary_scan_all_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest release per ``(study, Variant)``, then the conventional scan."""
    current = latest_releases(_summary(spark, tables_dir)).select("study", *asc.FREQUENCY_COLUMNS)
    return asc.associate(current)


def upsert_summary_freqs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the releases into a stored current table: older releases first,
    then newer ones, then the newer ones again (which changes nothing)."""
    releases = _summary(spark, tables_dir)
    cut = releases.agg(F.percentile_approx("released_at", 0.5)).first()[0]
    table = CurrentFrequencyTable(spark, storage.fresh_folder(spark, "current-freqs"))
    older = releases.where(F.col("released_at") <= cut) if cut is not None else releases
    newer = releases.where(F.col("released_at") > cut) if cut is not None else releases.limit(0)
    for portion in (older, newer, newer):
        table.merge(portion)
    return table.read()


def validate_summary_freqs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean and quarantined frequency rows; return the quarantine rows."""
    _, failing = quality.write_checked(quality.classify_summary_freqs(_summary(spark, tables_dir)),
                                       storage.fresh_folder(spark, "validated-freqs"))
    return failing.select(
        "study", "Variant", "FreqCases", "Ncases", "FreqControls", "Ncontrols",
        "released_at", "reason")


def approx_frequency_quantiles(spark: SparkSession, tables_dir: str,
                               quantiles: list[float] = QUANTILES) -> DataFrame:
    """Approximate quantiles of the pooled frequency over all valid rows."""
    df = _summary(spark, tables_dir)
    f1, n1, f0, n0 = F.col("FreqCases"), F.col("Ncases"), F.col("FreqControls"), F.col("Ncontrols")
    values = df.where(valid_inputs(f1, n1, f0, n0)).select(pooled_frequency(f1, n1, f0, n0).alias("f"))
    agg = values.agg(F.percentile_approx("f", F.array(*[F.lit(q) for q in quantiles]), 10000)
                     .alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("v"))
    return agg.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("v").alias("value"))


# -- result files and plot preparation ----------------------------------------------

def _written_scan(spark: SparkSession, tables_dir: str) -> str:
    path = storage.fresh_folder(spark, "results") + ".csv"
    _write_results(summary_scan(spark, tables_dir), path)
    return path


def write_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the study's scan as one CSV; return the rows that were written."""
    storage.checkpoint_root(spark)
    results = summary_scan(spark, tables_dir).checkpoint()
    _write_results(results, f"{storage.fresh_folder(spark, 'written-results')}/results.csv")
    return results


def read_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read back a result CSV made from the study's scan, with the declared schema."""
    return _read_results(spark, _written_scan(spark, tables_dir))


def drop_untested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mh.drop_untested(summary_scan(spark, tables_dir))


def parse_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mh.parse_variants(summary_scan(spark, tables_dir))


def drop_sex_chromosomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mh.drop_sex_chromosomes(mh.parse_variants(summary_scan(spark, tables_dir)))


def thin_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The study's suggestive results and a sample of the rest; thinning reads the
    scan several times, so it is checkpointed."""
    storage.checkpoint_root(spark)
    return mh.thin_results(summary_scan(spark, tables_dir).checkpoint())


def chromosome_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mh.chromosome_offsets(mh.autosome_points(summary_scan(spark, tables_dir)))


def manhattan_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plot points of the study's scan; the scan is checkpointed once because
    the offsets, the hits and the sample each read it."""
    storage.checkpoint_root(spark)
    return mh.manhattan_points(summary_scan(spark, tables_dir).checkpoint(eager=True))


# -- hit reports -------------------------------------------------------------------------

def top_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hit_ops.top_hits(summary_scan_all_studies(spark, tables_dir))


def suggestive_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hit_ops.suggestive_hits(summary_scan_all_studies(spark, tables_dir))


def annotate_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hit_ops.annotate_hits(suggestive_hits(spark, tables_dir),
                                 read_table(spark, tables_dir, "alleles"))


def chromosome_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hit_ops.chromosome_hit_counts(summary_scan_all_studies(spark, tables_dir))


# -- plain-SQL statements (DuckDB dialect) over the tables as views ----------------
# Each constant states, in plain SQL, what the job of the same subject returns
# with its default parameters; tests compare the Spark job with it.

_FREQ = ["Variant", "FreqCases", "Ncases", "FreqControls", "Ncontrols"]
_FREQ_LIST = ", ".join(_FREQ)
_STUDY_ROWS = f"SELECT {_FREQ_LIST} FROM summary_freqs WHERE study = '{STUDY}'"
_POOLED = "(CAST(Ncases AS DOUBLE) / CAST(Ncases + Ncontrols AS DOUBLE))"
_INPUTS_OK = ("FreqCases IS NOT NULL AND NOT isnan(FreqCases) AND FreqControls IS NOT NULL "
              "AND NOT isnan(FreqControls) AND Ncases IS NOT NULL AND Ncontrols IS NOT NULL "
              "AND Ncases + Ncontrols > 0")

STUDY_POOLED_FREQUENCIES_SQL = f"""SELECT {_FREQ_LIST},
  CASE WHEN {_INPUTS_OK} THEN {_POOLED} * FreqCases + (1.0 - {_POOLED}) * FreqControls END AS FreqPooled
FROM ({_STUDY_ROWS})"""

CONTROL_FROM_POOLED_SQL = f"""SELECT Variant, FreqCases, Ncases, Ncontrols, FreqPooled,
  CASE WHEN FreqCases IS NOT NULL AND NOT isnan(FreqCases) AND FreqPooled IS NOT NULL
            AND NOT isnan(FreqPooled) AND Ncases IS NOT NULL AND Ncontrols > 0 AND Ncases + Ncontrols > 0
       THEN (FreqPooled - {_POOLED} * FreqCases) / (1.0 - {_POOLED}) END AS FreqControls
FROM ({STUDY_POOLED_FREQUENCIES_SQL})"""

STUDY_MAF_GATE_SQL = f"""SELECT {_FREQ_LIST},
  coalesce(CASE WHEN {_INPUTS_OK} THEN
    ({_POOLED} * FreqCases + (1.0 - {_POOLED}) * FreqControls) >= 0.001
    AND 1.0 - ({_POOLED} * FreqCases + (1.0 - {_POOLED}) * FreqControls) >= 0.001 END, false) AS tested
FROM ({_STUDY_ROWS})"""

STUDY_FITS_SQL = f"SELECT {_FREQ_LIST}, Alpha, Beta, SE FROM ({sql_model.fitted(_STUDY_ROWS, _FREQ, 0.0)})"

SEPARATED_ROWS_SQL = f"""SELECT {_FREQ_LIST} FROM ({sql_model.fitted(_STUDY_ROWS, _FREQ, 0.0)})
WHERE status = 'separated'"""

STUDY_WALD_SQL = f"""SELECT {_FREQ_LIST}, Beta, SE, stat AS wald, log10p
FROM ({sql_model.fitted(_STUDY_ROWS, _FREQ, 0.0)})"""

STUDY_LRT_SQL = f"""SELECT {_FREQ_LIST}, Beta, SE, stat AS lrt, log10p
FROM ({sql_model.fitted(_STUDY_ROWS, _FREQ, 0.0, 'lrt', 'standard')})"""

STUDY_LEGACY_LRT_SQL = f"""SELECT {_FREQ_LIST}, Beta, SE, stat AS lrt, log10p
FROM ({sql_model.fitted(_STUDY_ROWS, _FREQ, 0.0, 'lrt', 'legacy')})"""

STUDY_SCAN_SQL = f"""SELECT {_FREQ_LIST}, Beta, SE, log10p
FROM ({sql_model.fitted(_STUDY_ROWS, _FREQ, 0.001)})"""

STANDARDIZED_STUDY_SCAN_SQL = f"""SELECT {_FREQ_LIST}, Beta, SE, log10p
FROM ({sql_model.fitted(_STUDY_ROWS, _FREQ, 0.001, standardized=True)})"""

ALL_ROWS_SCAN_SQL = f"""SELECT study, {_FREQ_LIST}, Beta, SE, log10p
FROM ({sql_model.fitted(f"SELECT study, {_FREQ_LIST} FROM summary_freqs", ["study"] + _FREQ, 0.001)})"""

STUDY_STATUS_COUNTS_SQL = f"""SELECT status, count(*) AS n
FROM ({sql_model.fitted(_STUDY_ROWS, _FREQ, 0.001)}) GROUP BY status"""

CURRENT_RELEASES_SQL = f"""SELECT study, {_FREQ_LIST}, released_at FROM summary_freqs
WHERE Variant IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY study, Variant
  ORDER BY released_at DESC, FreqCases DESC, Ncases DESC, FreqControls DESC, Ncontrols DESC) = 1"""

CURRENT_SCAN_SQL = f"""SELECT study, {_FREQ_LIST}, Beta, SE, log10p
FROM ({sql_model.fitted(f"SELECT study, {_FREQ_LIST} FROM ({CURRENT_RELEASES_SQL})",
                        ["study"] + _FREQ, 0.001)})"""

QUARANTINED_FREQUENCIES_SQL = f"""SELECT * FROM (
  SELECT study, {_FREQ_LIST}, released_at,
    CASE WHEN Variant IS NULL THEN 'null_variant'
         WHEN NOT regexp_full_match(Variant, '{sql_model.VALID_VARIANT_RE2}') THEN 'bad_variant'
         WHEN FreqCases IS NULL OR isnan(FreqCases) OR FreqCases < 0 OR FreqCases > 1
           OR FreqControls IS NULL OR isnan(FreqControls) OR FreqControls < 0 OR FreqControls > 1
           THEN 'bad_frequency'
         WHEN Ncases IS NULL OR Ncontrols IS NULL OR Ncases < 1 OR Ncontrols < 1 THEN 'bad_size' END AS reason
  FROM summary_freqs) WHERE reason IS NOT NULL"""

TESTED_RESULTS_SQL = f"SELECT * FROM ({STUDY_SCAN_SQL}) WHERE log10p IS NOT NULL AND NOT isnan(log10p)"

PARSED_RESULTS_SQL = f"""SELECT {_FREQ_LIST}, Beta, SE, log10p,
  CASE WHEN len(p) = 4 THEN p[1] END AS CHR,
  CASE WHEN len(p) = 4 AND regexp_full_match(p[2], '[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS BP,
  CASE WHEN len(p) = 4 THEN p[3] END AS REF,
  CASE WHEN len(p) = 4 THEN p[4] END AS ALT
FROM (SELECT *, string_split(Variant, '_') AS p FROM ({STUDY_SCAN_SQL}))"""

NON_SEX_CHROMOSOME_RESULTS_SQL = f"""SELECT * FROM ({PARSED_RESULTS_SQL})
WHERE CHR IS NULL OR CHR NOT IN ('X', 'Y')"""

_AUTOSOMES = ", ".join(f"'{i}'" for i in range(1, 23))


def plot_points_sql(results_sql: str, n: int = 10000) -> str:
    kept = f"""SELECT {_FREQ_LIST}, Beta, SE, log10p, CAST(p[1] AS INTEGER) AS CHR,
         CAST(p[2] AS BIGINT) AS BP, p[3] AS REF, p[4] AS ALT
  FROM (SELECT *, string_split(Variant, '_') AS p FROM ({results_sql}))
  WHERE log10p IS NOT NULL AND NOT isnan(log10p) AND len(p) = 4 AND p[1] IN ({_AUTOSOMES})
    AND regexp_full_match(p[2], '[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL"""
    return f"""WITH kept AS ({kept}),
offsets AS (
  SELECT CHR, max(BP) AS max_bp,
         coalesce(sum(max(BP)) OVER (ORDER BY CHR ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS "offset"
  FROM kept GROUP BY CHR),
thinned AS (
  SELECT * FROM kept WHERE log10p > 1.3
  UNION ALL
  (SELECT * FROM kept WHERE log10p <= 1.3 ORDER BY md5(concat_ws('|', Variant, Beta, SE)) LIMIT {n}))
SELECT t.*, t.BP + o."offset" AS x FROM thinned t JOIN offsets o ON o.CHR = t.CHR
ORDER BY t.CHR, t.BP, t.Variant"""


CHROMOSOME_OFFSETS_SQL = f"""WITH kept AS (
  SELECT CAST(p[1] AS INTEGER) AS CHR, CAST(p[2] AS BIGINT) AS BP
  FROM (SELECT *, string_split(Variant, '_') AS p FROM ({STUDY_SCAN_SQL}))
  WHERE log10p IS NOT NULL AND NOT isnan(log10p) AND len(p) = 4 AND p[1] IN ({_AUTOSOMES})
    AND regexp_full_match(p[2], '[0-9]+'))
SELECT CHR, max(BP) AS max_bp,
       coalesce(sum(max(BP)) OVER (ORDER BY CHR ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS "offset"
FROM kept GROUP BY CHR"""

STUDY_PLOT_POINTS_SQL = plot_points_sql(STUDY_SCAN_SQL)

THINNED_RESULTS_SQL = f"""SELECT * FROM ({TESTED_RESULTS_SQL}) WHERE log10p > 1.3
UNION ALL
(SELECT * FROM ({TESTED_RESULTS_SQL}) WHERE log10p <= 1.3
 ORDER BY md5(concat_ws('|', Variant, Beta, SE)) LIMIT 10000)"""

TOP_HITS_SQL = f"""SELECT study, CAST(rank AS INTEGER) AS rank, Variant, Beta, SE, log10p FROM (
  SELECT *, row_number() OVER (PARTITION BY study ORDER BY log10p DESC, Variant ASC) AS rank
  FROM ({CURRENT_SCAN_SQL}) WHERE log10p IS NOT NULL) WHERE rank <= 10"""

SUGGESTIVE_HITS_SQL = f"SELECT * FROM ({CURRENT_SCAN_SQL}) WHERE log10p > 1.3"

ANNOTATED_HITS_SQL = f"""SELECT h.study, h.Variant, h.log10p, a.rsid, a.allele_type
FROM ({SUGGESTIVE_HITS_SQL}) h LEFT JOIN alleles a ON a.a_id = h.Variant"""

CHROMOSOME_HIT_COUNTS_SQL = f"""SELECT study, split_part(Variant, '_', 1) AS CHR, count(*) AS variants,
  count(log10p) AS tested, count(*) FILTER (WHERE log10p > 1.3) AS hits
FROM ({CURRENT_SCAN_SQL}) GROUP BY study, split_part(Variant, '_', 1)"""
