"""Jobs over the registrar exports.

Every public job takes ``(spark, source_dir)``, where ``source_dir`` holds one
Parquet dataset per table (``student_register.parquet``, ...), and returns a
DataFrame.  Jobs that write tables write them into a fresh folder under the
session's shared work folder (see ``cohortlab.sources.store``).
"""
