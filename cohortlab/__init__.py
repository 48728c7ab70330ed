"""cohortlab: longitudinal student-record analytics on Spark DataFrames.

The library cleans and profiles registrar exports, places every course attempt
on its student's term timeline, and derives per-attempt, per-term and
per-student features.  Every operator is a pure function from DataFrames to a
DataFrame built from Spark SQL expressions, joins, aggregations and windows,
so Catalyst plans it and the work runs on the executors.

Layout:

* ``cohortlab.academic``   -- the academic preset: codes, lists and constants.
* ``cohortlab.functions``  -- Column expressions (term codes, text tidying, ...).
* ``cohortlab.sources``    -- schema-checked readers and table writers.
* ``cohortlab.operators``  -- DataFrame -> DataFrame operators.
* ``cohortlab.plans``      -- jobs that read the raw tables, compose operators
  and write results; each takes ``(spark, source_dir)``.
* ``cohortlab.streaming``  -- Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
