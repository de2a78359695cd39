"""Tests for variants too rare for the scan: exact genotype proportions, and windows of mixed effects."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions import chisq_mixture
from cohortscan.functions.chisq import MAX_LOG10P
from cohortscan.functions.keys import AUTOSOMES, CHROMOSOMES, chromosome_of, parse_variant
from cohortscan.operators.counting import Cohorts, allele_dosage, join_small
from cohortscan.operators.people import BURDEN_WINDOW

#: People put into one dense matrix.
_BLOCK = 4096


def hardy_weinberg_log10p(n: int, het: int, hom: int) -> float:
    """``-log10`` of the exact probability of a genotype count as unlikely as this one, given the alleles.

    Each count of people with one allele follows from the next lower one by a
    ratio; their sums in log space keep the smallest probabilities.
    """
    a = het + 2 * hom
    h = np.arange(a % 2, min(a, 2 * n - a) + 1, 2, dtype=float)
    rarer = (a - h[:-1]) / 2
    commoner = n - h[:-1] - rarer
    logs = np.append(0.0, np.cumsum(np.log(4 * rarer * commoner / ((h[:-1] + 1) * (h[:-1] + 2)))))
    logs -= logs.max()
    shares = np.exp(logs)
    chosen = logs[logs <= logs[(het - a % 2) // 2] + 1e-6]
    top = chosen.max()
    tail = top + np.log(np.exp(chosen - top).sum()) - np.log(shares.sum())
    return min(MAX_LOG10P, max(0.0, -tail / np.log(10)))


def exact_hardy_weinberg(counts: DataFrame, cohorts: Cohorts) -> DataFrame:
    """``a_id, n, het, hom, log10p`` in controls, for autosomal variants that a control carries.

    ``counts`` is :func:`~cohortscan.operators.people.called_people` of ``cohorts``; ``n`` are the controls not missing.
    """
    @F.arrow_udf("double")
    def log10p(n: pa.Array, het: pa.Array, hom: pa.Array) -> pa.Array:
        known: dict[tuple, float] = {}
        keys = list(zip(n.to_pylist(), het.to_pylist(), hom.to_pylist()))
        for key in keys:  # rare variants share a few counts
            if key not in known:
                known[key] = hardy_weinberg_log10p(*key)
        return pa.array([known[key] for key in keys])

    controls = F.lit(cohorts.n_controls).cast("bigint") - F.col("controls_missing")
    return (counts.where((F.col("control_ac") > 0) & F.col("a_id").contains("_") & chromosome_of(F.col("a_id")).isin(*AUTOSOMES))
            .select("a_id", controls.alias("n"), F.col("controls_het").cast("bigint").alias("het"),
                    ((F.col("control_ac") - F.col("controls_het")) / 2).cast("bigint").alias("hom"))
            .withColumn("log10p", log10p("n", "het", "hom")))


def window_variance(people: np.ndarray, variants: np.ndarray, dosage: np.ndarray, in_case: np.ndarray, n: int, n_cases: int) -> tuple[float, float]:
    """``(Q, log10p)`` of one window from its carriers, a row per person and variant (both numbered from 0).

    Rare variants count more, by the weight ``25 (1-f)^24``.  Under no effect ``Q`` is a
    weighted sum of chi-squares, whose weights are the eigenvalues of the
    variants' covariance.
    """
    size, share = int(variants.max()) + 1, n_cases / n
    totals = np.bincount(variants, dosage, size)
    weights = 25 * (1 - totals / (2 * n)) ** 24
    scores = np.bincount(variants, dosage * in_case, size) - share * totals
    products = np.zeros((size, size))
    order = np.argsort(people, kind="stable")
    ends = np.searchsorted(people[order], np.arange(0, people.max() + 1 + _BLOCK, _BLOCK))
    for first, last in zip(ends[:-1], ends[1:]):
        rows = order[first:last]
        block = np.zeros((_BLOCK, size), np.float32)
        block[people[rows] % _BLOCK, variants[rows]] = dosage[rows]
        products += block.T @ block
    covariance = share * (1 - share) * np.outer(weights, weights) * (products - np.outer(totals, totals) / n)
    q = float(((weights * scores) ** 2).sum())
    return q, min(MAX_LOG10P, chisq_mixture.log10_tail(np.linalg.eigvalsh(covariance), q))


def variance_test(calls: DataFrame, cohorts: Cohorts, max_frequency: float = 0.001, window: int = BURDEN_WINDOW) -> DataFrame:
    """``CHR, start, variants, Q, log10p`` per window of the genome with a rare variant.

    Finds windows whose rare variants raise the risk in some carriers and lower it
    in others.  ``log10p`` is null when a cohort is empty.  A window's task holds its
    carriers and a matrix as wide as its rare variants, which the window's length bounds.
    """
    n, n_cases = cohorts.n_ids, cohorts.n_cases
    people = (join_small(allele_dosage(calls), cohorts.members, "sample_id", "inner", n, salt_buckets=1)
              .groupBy("a_id", "sample_id", "in_case").agg(F.max("dosage").alias("dosage")).checkpoint())
    parts = parse_variant(F.col("a_id"))
    rare = (people.groupBy("a_id").agg(F.sum("dosage").alias("alleles")).where(F.col("alleles") / F.lit(max(2.0 * n, 1.0)) < max_frequency)
            .withColumns({"CHR": parts["CHR"], "BP": parts["BP"]}).where(F.col("CHR").isin(*CHROMOSOMES) & F.col("BP").isNotNull())
            .select("a_id", "CHR", (F.col("BP") - F.col("BP") % window).alias("start")).checkpoint())

    def test(rows: pa.Table) -> pa.Table:
        number = lambda column: rows[column].combine_chunks().dictionary_encode().indices.to_numpy()
        variants = number("a_id")
        q, log10p = 0.0, None
        if 0 < n_cases < n:
            q, log10p = window_variance(number("sample_id"), variants, rows["dosage"].to_numpy().astype(float), rows["in_case"].to_numpy(), n, n_cases)
        return pa.table({"CHR": rows["CHR"][:1], "start": rows["start"][:1], "variants": pa.array([int(variants.max()) + 1]), "Q": pa.array([q]),
                         "log10p": pa.array([log10p], pa.float64())})

    return (join_small(people, rare, "a_id", "inner", rare.count(), max_broadcast_rows=500_000)
            .select("CHR", "start", "a_id", "sample_id", "in_case", "dosage").groupBy("CHR", "start")
            .applyInArrow(test, "CHR string, start bigint, variants bigint, Q double, log10p double"))
