"""Column expressions shared by the operators.  All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from cohortlab.functions.columns import as_col, qcol
from cohortlab.functions.numbers import nan_to_null
from cohortlab.functions.terms import fold_semester, online_tag, term_code, term_in
from cohortlab.functions.text import strip_space, tidy_code

__all__ = [
    "as_col",
    "qcol",
    "nan_to_null",
    "fold_semester",
    "online_tag",
    "term_code",
    "term_in",
    "strip_space",
    "tidy_code",
]
