"""cohortscan: case-control genetic association scans as Spark DataFrame jobs.

From genotype calls and two cohorts, or from outside studies' summary allele
frequencies alone, the package counts ALT alleles per variant, fits an additive
logistic model per variant from sufficient statistics (optionally with Firth
bias reduction), runs Wald or likelihood-ratio tests, and prepares result
tables and thinned Manhattan-plot points.

Layout:

* ``sources``   – table readers, the result CSV sink and reader, storage helpers
* ``functions`` – Column builders: id cleaning, variant keys, the logistic fit
  fold and the chi-square tail
* ``operators`` – DataFrame -> DataFrame steps (cohorts, counting,
  frequencies, association, Manhattan preparation, hits, quality, releases)
* ``plans``     – whole jobs that read a folder of tables
* ``streaming`` – Structured Streaming and incremental versions of the jobs
"""

__version__ = "0.1.0"
