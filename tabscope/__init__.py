"""tabscope: table profiling and data-quality checks built on Spark DataFrames.

The library turns a table (any DataFrame: Parquet files, a catalog table, a
JDBC read) into lazy Spark plans that

* profile every column (counts, distinct and unique values, numeric, length
  and date metrics, widths, exact and approximate quantiles),
* describe value distributions (top values, equi-height histograms, box-plot
  figures, detected text-date formats),
* run suites of validation rules with one shared scan for all row-local
  checks, and return pass/fail summaries and the offending rows,
* report on whole sources (table sizes, row widths, data dictionaries).

Modules:

``functions``  column expressions: type categories, check predicates,
               text-date parsing, identity-number checksum.
``operators``  DataFrame -> DataFrame building blocks (profiles, checks,
               quantiles, distributions, reports).
``sources``    reading tables and sources, writing reports.
``plans``      end-to-end jobs over a source folder.
``streaming``  incremental versions of the quality jobs.
"""

__version__ = "0.1.0"
