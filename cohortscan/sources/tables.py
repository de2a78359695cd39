"""Readers for the input tables, with declared column types checked on entry.

Every reader returns a lazy DataFrame; projections and filters applied later
are pushed into the Parquet scan by Catalyst, so a job that needs three
columns of the call table reads only those three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns (and Spark simple type names) each job relies on.
GENOTYPE_COLUMNS = {"a_id": "string", "sample_id": "string", "type": "string"}
CALL_TABLE_COLUMNS = {
    "sample_id": "string", "a_id": "string", "type": "string",
    "batch": "string", "called_at": "timestamp", "loaded_at": "timestamp",
}
MEMBER_COLUMNS = {"cohort": "string", "sample_id": "string"}
COHORT_COLUMNS = {"cohort": "string", "database": "string"}
PARTICIPANT_COLUMNS = {"eid": "bigint"}
FREQUENCY_COLUMNS = {
    "Variant": "string", "FreqCases": "double", "Ncases": "bigint",
    "FreqControls": "double", "Ncontrols": "bigint",
}
RELEASE_COLUMNS = {"study": "string", **FREQUENCY_COLUMNS, "released_at": "timestamp"}
ALLELE_COLUMNS = {"a_id": "string", "rsid": "string", "allele_type": "string"}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def require_columns(df: DataFrame, columns: dict[str, str], what: str = "input") -> DataFrame:
    """Raise ``ValueError`` unless ``df`` has each column with the given type."""
    types = dict(df.dtypes)
    problems = []
    for name, want in columns.items():
        got = types.get(name)
        if got is None:
            problems.append(f"missing column {name!r}")
        elif got != want:
            problems.append(f"column {name!r} is {got}, expected {want}")
    if problems:
        raise ValueError(f"{what}: " + "; ".join(problems))
    return df


def read_genotypes(spark: SparkSession, source, columns: dict[str, str] | None = None) -> DataFrame:
    """The three columns of a genotype-call table the association work reads.

    ``source`` is a DataFrame, a Parquet path or a catalog table name.  The
    job fails when ``a_id``, ``sample_id`` or ``type`` is missing or not a
    string.  Rows and values are passed through unchanged.
    """
    if isinstance(source, DataFrame):
        df = source
    elif "/" in source or source.endswith(".parquet"):
        df = spark.read.parquet(source)
    else:
        df = spark.read.table(source)
    cols = columns or GENOTYPE_COLUMNS
    require_columns(df, cols, "genotype calls")
    return df.select(*cols)


def study_rows(summary_freqs: DataFrame, study: str) -> DataFrame:
    """Every row of one outside study's frequency table, repeats included."""
    require_columns(summary_freqs, RELEASE_COLUMNS, "summary frequencies")
    return summary_freqs.where(F.col("study") == F.lit(study)).select(*FREQUENCY_COLUMNS)
