"""Admission cohorts before and from the national exam."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import academic
from cohortlab.functions import qcol


def cohort_filter(df: DataFrame, year: str = "ano_de_admissao", start: int = academic.ENEM_START_YEAR) -> DataFrame:
    """Rows admitted in ``start`` or later (a null year is left out)."""
    return df.where(qcol(year) >= F.lit(start))


def cohort_report(
    df: DataFrame,
    groups: Sequence[str] = ("cod_curso", "descricao_situacao_aluno"),
    year: str = "ano_de_admissao",
    start: int = academic.ENEM_START_YEAR,
    denominator: str = "groups",
    total_label: str = "total",
) -> DataFrame:
    """Rows per group admitted before ``start`` and from it, plus a total row.

    Groups need every grouping value non-null; a null year is in neither
    cohort, and a group found in neither is absent.  ``pct_before`` is
    ``before_enem * 100`` over the number of groups with a before count
    (``denominator='groups'``, the original analysis' rule, which can exceed
    100) or over all rows before ``start`` (``denominator='rows'``); likewise
    ``pct_after``.  The total row gets percentages too.
    """
    first, *rest = groups
    keyed = df.where(F.lit(True) if not groups else
                     F.expr(" AND ".join(f"`{g}` IS NOT NULL" for g in groups)))
    before = F.count(F.when(qcol(year) < start, 1)).alias("before_enem")
    after = F.count(F.when(qcol(year) >= start, 1)).alias("after_enem")
    per_group = keyed.groupBy(*groups).agg(before, after).where(
        (F.col("before_enem") > 0) | (F.col("after_enem") > 0)
    )
    totals = per_group.agg(
        F.coalesce(F.sum("before_enem"), F.lit(0)).cast("long").alias("_tb"),
        F.coalesce(F.sum("after_enem"), F.lit(0)).cast("long").alias("_ta"),
        F.count_if(F.col("before_enem") > 0).alias("_gb"),
        F.count_if(F.col("after_enem") > 0).alias("_ga"),
    )
    total_row = totals.select(
        F.lit(total_label).alias(first),
        *[F.lit(None).cast("string").alias(g) for g in rest],
        F.col("_tb").alias("before_enem"),
        F.col("_ta").alias("after_enem"),
    )
    rows = per_group.select(*groups, F.col("before_enem").cast("long"), F.col("after_enem").cast("long")).unionByName(
        total_row
    )
    if denominator == "groups":
        den_b, den_a = F.col("_gb"), F.col("_ga")
    elif denominator == "rows":
        den_b, den_a = F.col("_tb"), F.col("_ta")
    else:
        raise ValueError("denominator must be 'groups' or 'rows'")
    # The totals are one row by construction (a global aggregate), so the
    # broadcast is bounded.
    out = rows.crossJoin(F.broadcast(totals))
    return out.select(
        *groups,
        "before_enem",
        "after_enem",
        F.try_divide(F.col("before_enem") * 100, den_b.cast("double")).alias("pct_before"),
        F.try_divide(F.col("after_enem") * 100, den_a.cast("double")).alias("pct_after"),
    )
