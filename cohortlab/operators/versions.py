"""Latest-version selection for tables that receive repeated and corrected rows.

A table row is identified by a key; each version of it carries a version
column (an export or posting time).  Exact copies of a version count once, and
the latest version wins.  A key holding a large share of all rows never
becomes one oversized group:

* the latest row is the first of a window per key.  The filter on its position
  is applied before the shuffle too, so each task sends one row per key, and
  columns nobody reads are not scanned;
* the number of distinct versions comes from a hash aggregation over the two
  narrow key columns, joined on the key -- both sides are already partitioned
  by it.  The join is a left join on a right side unique in the key, so when
  a caller never reads the count the optimizer removes that branch entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions import qcol


def distinct_versions(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per (key, version); rows equal on both are copies."""
    return df.dropDuplicates([key, version])


def latest_versions(df: DataFrame, key: str, version: str, count_as: str | None = None) -> DataFrame:
    """One row per non-null key: its version with the greatest ``version``.

    ``count_as`` adds the number of distinct versions of the key.  The output
    keeps the input's columns in order.
    """
    keyed = df.where(qcol(key).isNotNull())
    order = F.row_number().over(Window.partitionBy(qcol(key)).orderBy(qcol(version).desc()))
    latest = keyed.withColumn("_order", order).where("_order = 1").select(*[qcol(c) for c in df.columns])
    if not count_as:
        return latest
    counts = keyed.select(qcol(key), qcol(version)).distinct().groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias(count_as)
    )
    return latest.join(counts, key, "left").select(*[qcol(c) for c in df.columns], count_as)
