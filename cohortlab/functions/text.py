"""Text tidying."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlab.functions.columns import as_col

# Leading or trailing ASCII white space (space, tab, newline, ...).
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(c: str | Column) -> Column:
    """Text without leading and trailing white space."""
    return F.regexp_replace(as_col(c), _EDGE_SPACE, "")


def tidy_code(c: str | Column) -> Column:
    """A code trimmed of surrounding white space and upper-cased; empty text
    becomes null.  Accents are kept."""
    return F.nullif(F.upper(strip_space(c)), F.lit(""))
