"""A case-control scan adjusted for sex and birth year.

Two steps, both over people rather than variants:

* a logistic model of case status on the covariates, the same for all variants.
  People with equal covariates are interchangeable, so the table is first summed
  to one row per sex and birth year; Newton's method then runs on sums of a few
  numbers, however many people there are;
* a score test per variant.  It needs only sums over the variant's carriers and
  missing people, because everyone else has the same genotype.

With ``x = (1, sex, year)``, ``w = p(1-p)`` and a variant's genotypes ``G``, the
residual sum of squares is ``V = sum w G^2 - b' A^-1 b`` with ``b = sum w G x`` and
``A = sum w x x'``; ``sum (y-p) = 0`` by the model, so constants drop out of ``U``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.chisq import chi2_log10_sf
from cohortscan.functions.keys import participant_id_text
from cohortscan.operators.counting import Cohorts, allele_dosage, join_small

TERMS = 3
#: Beyond this many rounds, or effects this large, the model has no finite estimate.
MAX_ROUNDS = 50
MAX_LOGIT = 30.0


@dataclass(frozen=True)
class CovariateModel:
    """Logistic effects of ``1, is_male, year`` (centred and scaled), and ``sum w x x'`` at the estimate."""

    effects: np.ndarray
    information: np.ndarray
    year_mean: float
    year_scale: float


def with_covariates(members: DataFrame, participants: DataFrame) -> DataFrame:
    """Members of one cohort each, with ``is_male`` and ``birth_year``; people without both are left out."""
    known = (participants.where(F.col("birth_year").isNotNull() & F.col("sex").isin("Female", "Male"))
             .select(participant_id_text(F.col("eid")).alias("sample_id"), (F.col("sex") == "Male").alias("is_male"), "birth_year"))
    return members.join(known, "sample_id")


def fit_covariates(members: DataFrame) -> CovariateModel | None:
    """The maximum-likelihood model of ``in_case`` on sex and birth year; None if no finite estimate exists.

    Covariates that do not vary, or vary together, are given no effect of their
    own, which leaves every fitted probability as it would be without them.
    """
    groups = members.groupBy("is_male", "birth_year").agg(F.count("*").alias("n"), F.count_if("in_case").alias("cases")).toPandas()
    groups = groups.sort_values(["is_male", "birth_year"])
    n, cases = groups["n"].to_numpy(float), groups["cases"].to_numpy(float)
    if not 0 < cases.sum() < n.sum():
        return None
    years = groups["birth_year"].to_numpy(float)
    mean = float(np.average(years, weights=n))
    scale = float(np.sqrt(np.average((years - mean) ** 2, weights=n))) or 1.0
    terms = np.column_stack([np.ones(len(n)), groups["is_male"].to_numpy(float), (years - mean) / scale])
    effects = np.zeros(TERMS)
    for _ in range(MAX_ROUNDS):
        p = 1 / (1 + np.exp(-terms @ effects))
        information = (terms * (n * p * (1 - p))[:, None]).T @ terms
        step = np.linalg.pinv(information, rcond=1e-10, hermitian=True) @ (terms.T @ (cases - n * p))
        effects = effects + step
        if np.abs(terms @ effects).max() > MAX_LOGIT:
            return None
        if np.abs(step).max() < 1e-12 * max(1.0, np.abs(effects).max()):
            return CovariateModel(effects, information, mean, scale)
    return None


def _fitted(people: DataFrame, model: CovariateModel | None) -> DataFrame:
    """``people`` with the covariates ``male`` and ``year``, scaled, the residual ``e = y - p`` and the weight ``w``."""
    a, b, c = (float(v) for v in (model.effects if model else np.zeros(TERMS)))
    year = (F.col("birth_year") - (model.year_mean if model else 0.0)) / (model.year_scale if model else 1.0)
    p = 1 / (1 + F.exp(-(a + b * F.col("male") + c * F.col("year"))))
    return (people.withColumns({"male": F.col("is_male").cast("double"), "year": year}).withColumn("p", p)
            .withColumns({"e": F.col("in_case").cast("double") - F.col("p"), "w": F.col("p") * (1 - F.col("p"))}))


def adjusted_scan(calls: DataFrame, missing_calls: DataFrame, cohorts: Cohorts, min_maf: float = 0.001) -> DataFrame:
    """``Variant, Ncases, Ncontrols, Beta, SE, log10p`` for variants carried in both cohorts.

    ``cohorts.members`` has ``is_male`` and ``birth_year`` (see :func:`with_covariates`).
    A person counts once per variant, as in :func:`~cohortscan.operators.people.called_people`;
    missing people get the others' mean.  ``Beta`` is the one-step estimate ``U/V``.  The
    statistics are null for rare variants, for those that the covariates fully
    explain, and when the covariate model has no finite estimate.
    """
    model = fit_covariates(cohorts.members)
    members = cohorts.members.select("sample_id", "in_case", "is_male", "birth_year")
    failed = missing_calls.where(F.col("a_id").isNotNull()).select("a_id", "sample_id", F.lit(0).alias("dosage"))
    people = (join_small(allele_dosage(calls).unionByName(failed), members, "sample_id", "inner", cohorts.n_ids, salt_buckets=1)
              .groupBy("a_id", *members.columns).agg(F.max("dosage").alias("g")))
    people = _fitted(people, model)  # once grouped, so that the grouped rows stay short
    missing = F.col("g") == 0

    def total(value, where=None):
        return F.sum(value if where is None else F.when(where, value).otherwise(0.0))

    w, g, e = F.col("w"), F.col("g"), F.col("e")
    terms = {"1": F.lit(1.0), "2": F.col("male"), "3": F.col("year")}
    sums = people.groupBy("a_id").agg(
        F.sum(F.when(F.col("in_case"), g).otherwise(0)).alias("case_ac"), F.sum(F.when(~F.col("in_case"), g).otherwise(0)).alias("control_ac"),
        F.count_if(F.col("in_case") & missing).alias("m1"), F.count_if(~F.col("in_case") & missing).alias("m0"),
        total(e * g).alias("eg"), total(e, missing).alias("em"), total(w * g * g).alias("wgg"), total(w, missing).alias("wm"),
        *[total(w * g * x).alias(f"g{i}") for i, x in terms.items()], *[total(w * x, missing).alias(f"x{i}") for i, x in terms.items()])
    n1, n0 = F.lit(cohorts.n_cases).cast("bigint") - F.col("m1"), F.lit(cohorts.n_controls).cast("bigint") - F.col("m0")
    carried = (sums.where((F.col("case_ac") > 0) & (F.col("control_ac") > 0)).withColumn("Ncases", n1).withColumn("Ncontrols", n0)
               .withColumn("m", (F.col("case_ac") + F.col("control_ac")) / (F.col("Ncases") + F.col("Ncontrols")).cast("double")))
    inverse = np.linalg.pinv(model.information, rcond=1e-10, hermitian=True) if model else np.zeros((TERMS, TERMS))
    b = [F.col(f"g{i}") + F.col("m") * F.col(f"x{i}") for i in terms]
    explained = sum((float(inverse[i, j]) * b[i] * b[j] for i in range(TERMS) for j in range(TERMS)), F.lit(0.0))
    spread = F.col("wgg") + F.col("m") * F.col("m") * F.col("wm")
    usable = F.lit(model is not None) & (F.col("m") / 2 >= min_maf) & (1 - F.col("m") / 2 >= min_maf) & (F.col("V") > 1e-9 * F.col("spread"))
    return (carried.withColumn("spread", spread).withColumn("V", spread - explained).withColumn("U", F.col("eg") + F.col("m") * F.col("em"))
            .withColumn("V", F.when(usable, F.col("V")))
            .withColumn("stat", F.col("U") * F.col("U") / F.col("V"))
            .select(F.col("a_id").alias("Variant"), "Ncases", "Ncontrols", (F.col("U") / F.col("V")).alias("Beta"),
                    (1 / F.sqrt("V")).alias("SE"), chi2_log10_sf("stat").alias("log10p")))
