"""Profiling reports usable on any table.

Each report is one or two grouped aggregations whose results are unpivoted to
one row per column; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions import qcol

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _is_float(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def _summable(dt: T.DataType) -> bool:
    return isinstance(dt, _NUMERIC + (T.BooleanType,))


def _unpivot(one_row: DataFrame, names: list[str], value: str, extra: list[str]) -> DataFrame:
    """Turn one row with a column per name into one row per name."""
    stack = F.explode(
        F.array(*[F.struct(F.lit(n).alias("colunas"), F.col(f"_v{i}").alias(value)) for i, n in enumerate(names)])
    )
    return one_row.select(*extra, stack.alias("_u")).select(*extra, "_u.colunas", f"_u.{value}")


def duplicate_report(df: DataFrame, table: str | None = None, measure: str = "sum") -> DataFrame:
    """Per numeric or boolean column, the sum of its values over every row that
    equals at least one other row (nulls equal to nulls), keeping sums above 0.

    ``linhas`` is the number of duplicated rows.  ``measure='count'`` counts
    non-null values instead of summing them.  Copies are combined map-side by
    the grouping, so a row repeated many times costs one partial row per task.

    Rows are first counted by a hash, so that only those whose hash comes again are
    grouped whole, and tasks do not hold all the others.
    """
    flat = [qcol(f.name) for f in df.schema.fields if isinstance(f.dataType, T.AtomicType) and "collate" not in f.dataType.simpleString()]
    hashed = df.withColumn("_hash", F.xxhash64(F.lit(0), *flat))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    groups = hashed.join(again, "_hash", "left_semi").groupBy(*[qcol(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    dups = groups.where(F.col("_copies") > 1)
    names = [f.name for f in df.schema.fields if _summable(f.dataType)]
    aggs = []
    for i, f in enumerate(f for f in df.schema.fields if _summable(f.dataType)):
        v = qcol(f.name).cast("double")
        if _is_float(f.dataType):
            v = F.when(~F.isnan(v), v)
        if measure == "count":
            v = F.when(v.isNotNull(), F.lit(1.0))
        aggs.append(F.sum(v * F.col("_copies")).alias(f"_v{i}"))
    one = dups.agg(F.sum("_copies").alias("linhas"), *aggs)
    label = [F.lit(table).cast("string").alias("tabela")] if table is not None else []
    if not names:
        schema = "colunas string, n_duplicados double, linhas bigint"
        empty = df.sparkSession.createDataFrame([], schema)
        return empty.select(*label, "colunas", "n_duplicados", "linhas")
    long = _unpivot(one.select(*label, "linhas", *[f"_v{i}" for i in range(len(names))]), names, "n_duplicados",
                    (["tabela"] if label else []) + ["linhas"])
    out = long.where(F.col("n_duplicados") > 0)
    return out.select(*(["tabela"] if label else []), "colunas", "n_duplicados", F.col("linhas").cast("long"))


def null_report(df: DataFrame, threshold: float = 5.0, table: str | None = None) -> DataFrame:
    """Columns whose null percentage, (nulls / rows) * 100, is strictly above
    ``threshold``.  NaN counts as null in floating columns; empty text does not.
    An empty table lists nothing."""
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = qcol(f.name)
        missing = c.isNull() | F.isnan(c) if _is_float(f.dataType) else c.isNull()
        aggs.append(F.count_if(missing).alias(f"_v{i}"))
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    label = [F.lit(table).cast("string").alias("tabela")] if table is not None else []
    long = _unpivot(one.select(*label, "_rows", *[f"_v{i}" for i in range(len(df.columns))]),
                    list(df.columns), "nulls", (["tabela"] if label else []) + ["_rows"])
    pct = F.try_multiply(F.try_divide(F.col("nulls").cast("double"), F.col("_rows").cast("double")), F.lit(100.0))
    out = long.withColumn("pct_null", pct).where(F.col("pct_null") > F.lit(float(threshold)))
    return out.select(*(["tabela"] if label else []), "colunas", F.col("nulls").cast("long"), "pct_null")


def quality_scorecard(df: DataFrame, table: str) -> DataFrame:
    """One row: rows, distinct rows (nulls equal), distinct first-column values,
    first-column values found in more than one distinct row, and columns with
    at least one null.

    One scan and three aggregations that combine map-side: rows are counted
    per distinct row, distinct rows per first-column value, and those per-key
    figures are summed into the single output row.
    """
    key = df.columns[0]
    copies = df.groupBy(*[qcol(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = copies.groupBy(qcol(key).alias("_k")).agg(
        F.sum("_copies").alias("_n"),
        F.count(F.lit(1)).alias("_rows"),
        *[F.max(qcol(c).isNull()).alias(f"_null{i}") for i, c in enumerate(df.columns)],
    )
    totals = per_key.agg(
        F.sum("_n").alias("n_linhas"),
        F.sum("_rows").alias("n_distintas"),
        F.count("_k").alias("n_chaves"),
        F.count(F.when(F.col("_k").isNotNull() & (F.col("_rows") > 1), 1)).alias("n_chaves_repetidas"),
        *[F.max(f"_null{i}").alias(f"_null{i}") for i in range(len(df.columns))],
    )
    n_null_cols = sum((F.coalesce(F.col(f"_null{i}"), F.lit(False)).cast("int") for i in range(len(df.columns))),
                      F.lit(0))
    return totals.select(
        F.lit(table).alias("tabela"),
        F.coalesce(F.col("n_linhas"), F.lit(0)).cast("long").alias("n_linhas"),
        F.coalesce(F.col("n_distintas"), F.lit(0)).cast("long").alias("n_distintas"),
        F.col("n_chaves").cast("long"),
        F.col("n_chaves_repetidas").cast("long"),
        n_null_cols.cast("int").alias("n_colunas_com_nulo"),
    )


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    frames = list(reports.values())
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
