"""Variants that are nearly independent of their neighbours.

The correlation of two variants follows from the alleles of people who carry
both, so only such pairs are looked at, and pairs too common to be carried
separately by chance.  Which variants stay then depends on nothing but pairs
above the limit.  These fall into stretches of the genome that no pair crosses;
each is gone through once, in order, with the last few positions in memory.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscan.functions.keys import CHROMOSOMES, parse_variant
from cohortscan.operators.counting import join_small
from cohortscan.operators.people import carried_alleles

REACH = 500_000


def _whole(c: Column) -> Column:
    return c.cast("decimal(19,0)")


def _neighbours(reach: int):
    """Rows in order of person and position: yields each two of a person's variants at most ``reach`` bases apart."""
    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            seen = len(held) if held is not None else 0
            rows = (pa.concat_tables([held, rows]) if seen else rows).combine_chunks()
            if not len(rows):
                continue
            person, position, dosage = (rows[c].to_numpy() for c in ("eid", "BP", "dosage"))
            place = rows["CHR"].combine_chunks().dictionary_encode().indices.to_numpy()
            later, step = np.arange(seen, len(rows)), 1
            while len(later):
                later = later[later >= step]
                earlier = later - step
                near = (person[later] == person[earlier]) & (place[later] == place[earlier]) & (position[later] - position[earlier] <= reach)
                later, earlier, step = later[near], earlier[near], step + 1
                if len(later):
                    names = [rows["a_id"].take(pa.array(i)).combine_chunks() for i in (earlier, later)]
                    yield pa.RecordBatch.from_arrays([*names, pa.array(dosage[earlier].astype(np.int64) * dosage[later])], names=["a_id1", "a_id2", "s12"])
            kept = (person == person[-1]) & (place == place[-1]) & (position >= position[-1] - reach)
            held = rows.filter(pa.array(kept))
    return neighbours


def correlated_pairs(carried: DataFrame, variants: DataFrame, n_people: int, above_a_fifth: int = 1, reach: int = REACH) -> DataFrame:
    """``a_id, earlier`` for each two variants at most ``reach`` bases apart whose squared correlation is above ``above_a_fifth / 5``.

    ``carried`` is ``eid, a_id, dosage`` and ``variants`` ``a_id, CHR, BP, s, ss`` (sums of dosages
    and of their squares).  The comparison is in whole numbers.  Each person's
    alleles are sent once, and pairs get their variants' sums after they are added up.
    """
    bin_of = F.floor(F.col("BP") / reach)
    sums = variants.select("a_id", "CHR", "BP", "s", "ss")
    columns = ("a_id", "BP", "s", "ss")
    first = [F.col(c).alias(f"{c}1") for c in columns]
    second = [F.col(c).alias(f"{c}2") for c in columns]
    near = (F.col("BP2") - F.col("BP1") <= reach) & (F.struct("BP1", "a_id1") < F.struct("BP2", "a_id2"))
    both_bins = F.explode(F.array(bin_of, bin_of + 1)).alias("bin")  # a later variant is in the earlier one's bin or the next

    parts, n_variants = parse_variant(F.col("a_id")), variants.count()
    shared = (carried.select("eid", parts["CHR"].alias("CHR"), parts["BP"].alias("BP"), "a_id", "dosage")
              .where(F.col("CHR").isin(*CHROMOSOMES) & F.col("BP").isNotNull())
              .repartition("eid", "CHR").sortWithinPartitions("eid", "CHR", "BP", "a_id")
              .mapInArrow(_neighbours(reach), "a_id1 string, a_id2 string, s12 bigint")
              .groupBy("a_id1", "a_id2").agg(F.sum("s12").alias("s12")))
    for own, name in (([*first, "CHR"], "a_id1"), (second, "a_id2")):
        shared = join_small(shared, sums.select(*own), name, "inner", n_variants, max_broadcast_rows=500_000)
    # Without a common carrier the correlation is negative: strong only if the squared means outweigh the variances.
    n = F.lit(n_people).cast("double")
    weight = F.try_divide(F.col("s") * F.col("s") / n, F.col("ss") - F.col("s") * F.col("s") / n)
    heavy = sums.withColumn("q", weight).where("q > 0")
    most = heavy.agg(F.max("q")).first()[0] or 0.0
    heavy = heavy.where(F.col("q") * most > 0.199 * above_a_fifth)
    apart = (heavy.select("CHR", both_bins, *first, F.col("q").alias("q1"))
             .join(heavy.select("CHR", bin_of.alias("bin"), *second, F.col("q").alias("q2")), ["CHR", "bin"])
             .where(near & (F.col("q1") * F.col("q2") > 0.199 * above_a_fifth)).drop("bin", "q1", "q2").withColumn("s12", F.lit(0).cast("bigint")))
    pairs = shared.unionByName(apart).groupBy("CHR", *[f"{c}{i}" for i in (1, 2) for c in columns]).agg(F.max("s12").alias("s12"))

    n = F.lit(n_people)
    together = _whole(n * F.col("s12") - F.col("s1") * F.col("s2"))
    alone = [_whole(n * F.col(f"ss{i}") - F.col(f"s{i}") * F.col(f"s{i}")) for i in (1, 2)]
    return pairs.where(5 * together * together > above_a_fifth * alone[0] * alone[1]).select(
        "CHR", F.col("BP1"), F.col("a_id1").alias("earlier"), F.col("BP2").alias("BP"), F.col("a_id2").alias("a_id"))


def _choose(reach: int):
    """Rows in genome order, each with its earlier partners: yields those that a kept one rules out."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dropped, recent, stretch = set(), deque(), None
        for batch in batches:
            out = []
            for own, position, variant, earlier in zip(*(batch[c].to_pylist() for c in ("stretch", "BP", "a_id", "earlier"))):
                if own != stretch:
                    dropped, recent, stretch = set(), deque(), own
                while recent and recent[0][0] < position - reach:
                    dropped.discard(recent.popleft()[1])
                if any(e not in dropped for e in earlier):
                    dropped.add(variant)
                    recent.append((position, variant))
                    out.append(variant)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], names=["a_id"])
    return choose


def prune(pairs: DataFrame, reach: int = REACH) -> DataFrame:
    """``a_id`` of the variants to drop: in genome order, each that has a kept earlier partner in ``pairs``."""
    starts = pairs.groupBy("CHR", F.floor(F.col("BP1") / reach).alias("bin")).agg(F.min("BP1").alias("start"), F.max("BP").alias("end"))
    along = Window.partitionBy("CHR").orderBy("bin")  # a row per half million bases
    before = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    stretches = starts.select("CHR", "bin", F.concat_ws(":", "CHR", F.sum(F.coalesce((before < F.col("start")).cast("int"), F.lit(1))).over(along)).alias("stretch"))
    placed = (pairs.withColumn("bin", F.floor(F.col("BP1") / reach)).join(stretches, ["CHR", "bin"])
              .groupBy("stretch", "BP", "a_id").agg(F.collect_list("earlier").alias("earlier")))
    return (placed.repartition("stretch").sortWithinPartitions("stretch", "BP", "a_id")
            .mapInArrow(_choose(reach), "a_id string"))


def prune_correlated_variants(calls: DataFrame, participants: DataFrame) -> DataFrame:
    """``a_id, CHR, BP, frequency`` of variants of which no two within 500,000 bases have a squared correlation above 0.2.

    Along each chromosome a variant stays unless it is too close to one that
    stays.  Correlations are over all participants who have not withdrawn;
    repeated calls change nothing.
    """
    people = carried_alleles(calls, participants)
    carried = people.carried.checkpoint()
    parts = parse_variant(F.col("a_id"))
    variants = (carried.groupBy("a_id").agg(F.sum("dosage").cast("bigint").alias("s"), F.sum(F.col("dosage") * F.col("dosage")).cast("bigint").alias("ss"))
                .withColumns({"CHR": parts["CHR"], "BP": parts["BP"]}).where(F.col("CHR").isin(*CHROMOSOMES) & F.col("BP").isNotNull()).checkpoint())
    dropped = prune(correlated_pairs(carried, variants, people.n).checkpoint())
    return (variants.join(dropped, "a_id", "left_anti")
            .select("a_id", "CHR", "BP", (F.col("s") / F.lit(max(2.0 * people.n, 1.0))).alias("frequency")))
