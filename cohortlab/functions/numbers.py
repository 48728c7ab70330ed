"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlab.functions.columns import as_col


def nan_to_null(c: str | Column) -> Column:
    """A floating value with NaN turned into null (Spark treats NaN as a value)."""
    c = as_col(c)
    return F.when(~F.isnan(c), c)
