"""Outside studies' frequency tables on the catalogue's variant keys and effect alleles.

A study may name the same variant by the other allele, or read it from the other
strand.  Each row's key is looked up in up to four spellings; frequencies of
exchanged alleles are turned round.  Where exchange and strand cannot be told
apart (A with T, C with G) the row is marked instead of guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.keys import EDGE_SPACE, variant_parts

MATCHED = ("same", "swapped", "strand", "strand_swapped")


def _spellings(key: Column) -> dict[str, Column]:
    """The key under each reading; null where it does not apply."""
    parts = variant_parts(key)
    four = F.size(parts) == 4
    chromosome, position, ref, alt = (F.get(parts, i) for i in range(4))
    single = four & ref.isin("A", "C", "G", "T") & alt.isin("A", "C", "G", "T")
    other = [F.translate(allele, "ACGT", "TGCA") for allele in (ref, alt)]

    def named(first: Column, second: Column) -> Column:
        return F.concat_ws("_", chromosome, position, first, second)

    return {"same": key, "swapped": F.when(four, named(alt, ref)),
            "strand": F.when(single, named(*other)), "strand_swapped": F.when(single, named(*reversed(other)))}


def harmonise(freqs: DataFrame, alleles: DataFrame) -> DataFrame:
    """Every row of ``freqs`` with the catalogue's ``Variant`` (null if none), frequencies of its ALT allele, and ``status``.

    ``status`` is the first reading that the catalogue has: ``same``, ``swapped``, ``strand``,
    ``strand_swapped``; ``ambiguous`` for exchanged A/T and C/G pairs, else ``unknown``.  Case and
    outer spaces of keys do not matter.  Rows keep their number, repeats included.
    """
    key = F.translate(F.btrim("Variant", F.lit(EDGE_SPACE)), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    keys = freqs.select(key.alias("key")).where("key is not null").distinct()  # each is looked up once, however many rows have it
    spelled = keys.select("key", F.inline(F.array(*[F.struct(F.lit(i).alias("order"), F.lit(name).alias("reading"), c.alias("a_id"))
                                                    for i, (name, c) in enumerate(_spellings(F.col("key")).items())])))
    found = (spelled.join(alleles.select("a_id").distinct(), "a_id").groupBy("key")
             .agg(F.min(F.struct("order", "reading", "a_id")).alias("best")))
    parts = variant_parts(F.col("key"))
    palindrome = F.concat_ws("_", F.get(parts, 2), F.get(parts, 3)).isin("A_T", "T_A", "C_G", "G_C")
    reading = F.col("best.reading")
    status = F.when(reading.isNull(), "unknown").when(palindrome & (reading != "same"), "ambiguous").otherwise(reading)
    turned = F.col("status").isin("swapped", "strand_swapped")
    return (freqs.withColumn("key", key).join(found, "key", "left").withColumn("status", status)
            .select("study", F.when(F.col("status").isin(*MATCHED), F.col("best.a_id")).alias("Variant"),
                    F.when(turned, 1 - F.col("FreqCases")).otherwise(F.col("FreqCases")).alias("FreqCases"), "Ncases",
                    F.when(turned, 1 - F.col("FreqControls")).otherwise(F.col("FreqControls")).alias("FreqControls"), "Ncontrols",
                    "released_at", "status", F.col("Variant").alias("original")))
