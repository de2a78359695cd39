"""Duplicate samples and close relatives, found through the rare variants they share.

Comparing all people with each other is out of the question, and so is listing
all pairs of carriers of every rare variant, whose number grows with the square of
the carriers.  People are looked up by two variants at once instead, which strangers
hardly ever share:

* two people alike enough share more than ``M`` variants, where ``M`` follows from how
  many each of them carries.  If variants are dealt into ``M`` parts, two shared ones fall
  into the same part.  So each person is listed under the pairs within a part, a
  few for each variant they carry, however many these are.  ``M`` is a power of two, so
  that the parts of people with longer lists lie within those of others;
* variants come from the fewest carriers to the most.  Before the first pair two people
  meet at, they share ``M`` variants at most, and after it no more than what is left of
  the shorter rest, so most chance meetings end at once;
* people listed under one pair are compared in portions, each in a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscan.operators.counting import join_small
from cohortscan.operators.people import carried_alleles

DUPLICATE = 0.708
FIRST_DEGREE = 0.354


def possible_relatives(listed: DataFrame, least_similarity: float = FIRST_DEGREE, least_shared: int = 2, portion: int = 1000) -> DataFrame:
    """``eid1, eid2``: all pairs of people alike enough, and few others, from the ``variant`` and its ``carriers`` of each ``eid``."""
    own = Window.partitionBy("eid")
    least = F.greatest(F.lit(least_shared), F.ceil(F.col("size") * (least_similarity / (2 - least_similarity)) - 1e-9))
    placed = (listed.withColumn("size", F.count("*").over(own))
              .withColumn("place", F.row_number().over(own.orderBy("carriers", "variant")))
              .withColumn("parts", F.pow(F.lit(2.0), F.floor(F.log2(least - 1))).cast("int"))
              .where((F.col("size") >= least_shared) & (F.col("carriers") > 1))
              .select("eid", "size", "place", "parts", "variant", F.pmod(F.xxhash64("variant"), "parts").alias("part")))
    earlier = placed.select("eid", "part", F.col("variant").alias("before"), F.col("place").alias("place_before"))
    met = (placed.join(earlier, ["eid", "part"]).where(F.col("place_before") < F.col("place"))
           .select(F.xxhash64("before", "variant").alias("key"), "eid", F.struct("size", "place", "parts").alias("at"))
           .withColumn("people", F.count("*").over(Window.partitionBy("key"))).where(F.col("people") > 1).checkpoint())
    portions = F.ceil(F.col("people") / portion).cast("int")
    one = met.select("key", F.pmod(F.xxhash64("eid"), portions).cast("int").alias("portion"), F.col("eid").alias("eid1"), F.col("at").alias("at1"))
    other = met.select("key", F.explode(F.sequence(F.lit(0), portions - 1)).alias("portion"), F.col("eid").alias("eid2"), F.col("at").alias("at2"))
    most = 1 + F.greatest("at1.parts", "at2.parts") + F.least(F.col("at1.size") - F.col("at1.place"), F.col("at2.size") - F.col("at2.place"))
    needed = F.greatest(F.lit(float(least_shared)), (F.col("at1.size") + F.col("at2.size")) * (least_similarity / 2) - 1e-9)
    return (one.join(other, ["key", "portion"]).where((F.col("eid1") < F.col("eid2")) & (most >= needed))
            .select("eid1", "eid2").distinct())


def related_people(calls: DataFrame, participants: DataFrame, max_frequency: float = 0.001, least_similarity: float = FIRST_DEGREE,
                   least_shared: int = 2, portion: int = 1000) -> DataFrame:
    """``eid1, eid2, shared, rare1, rare2, similarity, relation`` for every pair of related participants.

    ``similarity`` is twice the number of shared rare variants over the number both
    people carry in all.  Withdrawn participants are left out; repeated calls
    change nothing.  ``least_shared`` is 2 or more.  ``portion`` is the number of people
    compared with others in one task.
    """
    people = carried_alleles(calls, participants)
    carried = people.carried.checkpoint()
    rare = (carried.groupBy("a_id").agg(F.sum("dosage").alias("alleles"), F.count("*").alias("carriers"))
            .where(F.col("alleles") / F.lit(max(2.0 * people.n, 1.0)) < max_frequency)
            .select("a_id", "carriers", F.monotonically_increasing_id().alias("variant")).checkpoint())
    listed = join_small(carried.select("eid", "a_id"), rare, "a_id", "inner", rare.count(), max_broadcast_rows=500_000).drop("a_id").checkpoint()
    candidates = possible_relatives(listed, least_similarity, least_shared, portion)

    sets = listed.groupBy("eid").agg(F.collect_list("variant").alias("variants"))
    sides = [sets.select(F.col("eid").alias(f"eid{i}"), F.col("variants").alias(f"v{i}")) for i in (1, 2)]
    similarity = 2.0 * F.col("shared") / (F.col("rare1") + F.col("rare2"))
    return (candidates.join(sides[0], "eid1").join(sides[1], "eid2")
            .select("eid1", "eid2", F.size(F.array_intersect("v1", "v2")).cast("bigint").alias("shared"),
                    F.size("v1").cast("bigint").alias("rare1"), F.size("v2").cast("bigint").alias("rare2"))
            .withColumn("similarity", similarity)
            .where((F.col("shared") >= least_shared) & (F.col("similarity") >= least_similarity))
            .withColumn("relation", F.when(F.col("similarity") >= DUPLICATE, "duplicate").otherwise("first_degree")))
