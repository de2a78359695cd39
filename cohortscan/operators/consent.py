"""Removal of people who have withdrawn consent from stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.keys import clean_member_id, participant_id_text
from cohortscan.operators.counting import join_small


def purge(table: DataFrame, participants: DataFrame, path: str) -> DataFrame:
    """Write ``table`` to the new folder ``path`` without the rows of withdrawn people.

    A row is theirs if its ``sample_id``, without surrounding white space, is
    the id of a participant whose ``withdrawn`` is true.  All other rows, repeated and null ones
    too, are written with their columns as they are.  Returns one row:
    ``removed`` and ``kept`` rows, and the withdrawn ``people`` who had any.
    """
    withdrawn = participants.where(F.col("withdrawn") & F.col("eid").isNotNull()).select(
        participant_id_text(F.col("eid")).alias("_person")).distinct()
    n_withdrawn = withdrawn.count()
    owned = table.withColumn("_person", clean_member_id(F.col("sample_id")))
    join_small(owned, withdrawn, "_person", "left_anti", n_withdrawn).select(*table.columns).write.parquet(path)
    kept = table.sparkSession.read.schema(table.schema).parquet(path).count()
    theirs = owned.groupBy("_person").agg(F.count("*").alias("n")).join(withdrawn, "_person", "left_semi")
    return theirs.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("removed"), F.lit(kept).cast("bigint").alias("kept"),
                      F.count("*").alias("people"))
