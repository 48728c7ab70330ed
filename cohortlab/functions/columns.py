"""Column references that tolerate any column name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def qcol(name: str) -> Column:
    """Reference a column by its exact name, even one holding dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_col(c: str | Column) -> Column:
    """Accept a column name or a Column."""
    return qcol(c) if isinstance(c, str) else c
