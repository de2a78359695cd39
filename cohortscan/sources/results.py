"""The result CSV: one file, one header, untested statistics written as ``NaN``.

Writing goes through Spark's CSV writer with a single output partition made by
``repartition(1)``: upstream stages keep their parallelism and only the final
write runs as one task.  The lone part file is then renamed to the requested
file name and the writer's working folder (made by this call) removed.
Reading uses a declared schema, never inference, and turns ``NaN``, empty
and null fields into nulls.  Keys may hold any text, line breaks included: a
quick pass over the lines tells whether any quoted field runs on in the next
line, and only then files are read whole instead of in parallel pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscan.sources import storage

RESULT_SCHEMA = T.StructType([
    T.StructField("Variant", T.StringType()),
    T.StructField("FreqCases", T.DoubleType()),
    T.StructField("Ncases", T.LongType()),
    T.StructField("FreqControls", T.DoubleType()),
    T.StructField("Ncontrols", T.LongType()),
    T.StructField("Beta", T.DoubleType()),
    T.StructField("SE", T.DoubleType()),
    T.StructField("log10p", T.DoubleType()),
])


STATISTICS = ("Beta", "SE", "log10p")


def _with_nan_markers(results: DataFrame) -> DataFrame:
    """Missing statistics as NaN; a missing frequency stays an empty field."""
    out = []
    for field in results.schema.fields:
        c = F.col(field.name)
        if field.name in STATISTICS:
            c = F.coalesce(c, F.lit(float("nan")))
        out.append(c.alias(field.name))
    return results.select(*out)


def write_results(results: DataFrame, path: str, columns: list[str] | None = None) -> str:
    """Write ``results`` as one CSV file at ``path`` with a single header line.

    Row order is unspecified.  Returns ``path``.  Fails if ``path`` exists.
    """
    spark = results.sparkSession
    cols = columns or [f.name for f in RESULT_SCHEMA.fields]
    if storage.exists(spark, path):
        raise FileExistsError(path)
    work = f"{path}.parts-{uuid.uuid4().hex[:12]}"  # its own, so a stopped attempt blocks no later one
    (_with_nan_markers(results.select(*cols)).repartition(1)
     .write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(work))
    parts = [n for n in storage.list_names(spark, work) if n.startswith("part-") and n.endswith(".csv")]
    if len(parts) != 1:
        raise IOError(f"expected one CSV part in {work}, found {len(parts)}")
    storage.rename(spark, f"{work}/{parts[0]}", path)
    storage.delete_own(spark, work)
    return path


def write_result_parts(results: DataFrame, folder: str) -> str:
    """Write ``results`` as CSV part files without header lines, one for each task.

    For tables too large for one file.  Fails if ``folder`` exists, so its parts
    are all of one run; under one header line they make the file of
    :func:`write_results`.
    """
    (_with_nan_markers(results.select(*RESULT_SCHEMA.fieldNames()))
     .write.option("header", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(folder))
    return folder


def _has_open_quotes(spark: SparkSession, path: str) -> bool:
    """Whether a line ends within a quoted field (an odd number of quotes, escaped ones aside)."""
    quotes = F.length(F.regexp_replace("value", r'\\.|[^"]', ""))
    return bool(spark.read.text(path).where(quotes % 2 == 1).head(1))


def read_results(spark: SparkSession, path: str, schema: T.StructType = RESULT_SCHEMA, header: bool = True) -> DataFrame:
    """Load a result CSV, or with ``header=False`` a folder of parts; ``NaN``/empty/null become null."""
    whole = {"multiLine": True, "lineSep": "\n"} if _has_open_quotes(spark, path) else {}  # or a key's own line break may count as the separator
    df = (spark.read.schema(schema).options(**whole).option("header", header).option("mode", "FAILFAST")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("nanValue", "NaN").csv(path))
    out = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(field.name))
    return df.select(*out)
