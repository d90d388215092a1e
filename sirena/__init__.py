"""Spark jobs for cleaning, geocoding and reporting emergency-call exports.

The package is organised by role:

* ``sirena.functions`` - column expressions (text normalization, parish
  codes, dates, calendar labels, percentages).
* ``sirena.sources`` - readers and writers: the landed raw tables, CSV
  exports bound by header, catalogue workbooks, marts and metadata files.
* ``sirena.operators`` - DataFrame-to-DataFrame steps: cleaning, catalogue
  matching, marts, reports, data-quality checks and searches.
* ``sirena.plans`` - the end-to-end jobs built from those steps, and
  ``sirena.plans.jobs``, one function per named job taking
  ``(spark, tables_dir)``.
* ``sirena.streaming`` - Structured Streaming versions of the geocoding
  job and the monthly province series.
"""

__version__ = "0.1.0"
