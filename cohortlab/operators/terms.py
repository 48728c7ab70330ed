"""Per-term features attached to every attempt row.

All of them are computed on the term table -- one row per (student, period) --
built by one grouped aggregation, then joined back to the rows on the same
two keys.  ``term_features`` computes any combination of them with a single
aggregation and a single join, which is how the feature tables use it; the
one-feature operators below are thin calls to it.

* category counts: per listed category value, the number of the term's rows
  with a non-null item (course) in that category, repeats counted.  When no
  row of the term falls in any listed category all counts are null, otherwise
  absent categories are 0.
* term mean: the unweighted mean grade over the term's rows whose outcome is
  not a withdrawal (a null outcome counts), written to every row of the term;
  afterwards a row whose own grade is 0 gets 0.
* running score: per student, over the terms in order, the recurrence
  a[1] = s[1]; a[i] = a[i-1] if the student is active and s[i] = 0;
  a[i] = s[i] if active and i = 2; else (a[i-1] + s[i]) / 2, where s[i] is the
  term's largest row-level term mean and "active" means some row of the
  student is not a withdrawal.  It is a fold over the student's term list,
  which the calendar bounds, evaluated by ``aggregate`` inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab import academic
from cohortlab.functions import nan_to_null, qcol


@dataclass(frozen=True)
class CategoryCount:
    """Count a term's rows per value of ``category`` (exact text)."""

    category: str
    columns: dict[str, str]
    item: str = "cod_disciplina"
    fill_unmatched: bool = False


@dataclass(frozen=True)
class TermMean:
    """Mean grade of the term over rows that are not withdrawals."""

    grade: str = "media_final"
    outcome: str = "situacao"
    withdrawn: tuple[str, ...] = academic.WITHDRAWN_OUTCOMES
    out: str = "coeficiente_semestral"
    zero_override: bool = True


@dataclass(frozen=True)
class RunningScore:
    """The halving recurrence over the student's term scores.

    ``score`` names a row-level term-score column to take the per-term maximum
    of; when it is None the score comes from the ``TermMean`` of the same call.
    """

    out: str = "coeficiente_acumulado"
    score: str | None = None
    outcome: str = "situacao"
    withdrawn: tuple[str, ...] = academic.WITHDRAWN_OUTCOMES
    restart_at_second: bool = True
    skip_nulls: bool = False


OUTCOME_COUNTS = CategoryCount("situacao_agrupada", dict(academic.OUTCOME_COUNT_COLUMNS))
DEPARTMENT_COUNTS = CategoryCount("cod_departamento", dict(academic.DEPARTMENT_COUNT_COLUMNS))
KIND_COUNTS = CategoryCount("carater", dict(academic.KIND_COUNT_COLUMNS))


def not_withdrawn(outcome: str, withdrawn: tuple[str, ...]) -> Column:
    """True unless the outcome is one of ``withdrawn``; a null outcome is true."""
    return F.coalesce(~qcol(outcome).isin(*withdrawn), F.lit(True))


def running_fold(history: Column, active: Column, restart_at_second: bool = True,
                 skip_nulls: bool = False) -> Column:
    """Fold an ordered array of struct(i, s) into the last running score."""

    def step(acc: Column, x: Column) -> Column:
        i, s, prev = x["i"], x["s"], acc["a"]
        rule = F.when(i == 1, s)
        if skip_nulls:
            rule = rule.when(s.isNull(), prev).when(prev.isNull(), s)
        rule = rule.when(active & (s == 0), prev)
        if restart_at_second:
            rule = rule.when(active & (i == 2), s)
        rule = rule.otherwise((prev + s) / 2)
        return F.struct(rule.alias("a"))

    start = F.struct(F.lit(None).cast("double").alias("a"))
    return F.aggregate(history, start, step, lambda acc: acc["a"])


@dataclass
class _Packed:
    """Counts and yes-or-no facts of a term's rows, packed into few columns.

    A term's rows are spread over all tasks, so nearly every row is shuffled as a partial
    result of its own; with a column for each count these are wider than the rows.  Two
    counts share a bigint, which holds for fewer than 2^31 rows in a term."""

    counted: list[Column] = field(default_factory=list)
    facts: list[Column] = field(default_factory=list)

    def count(self, condition: Column) -> Column:
        """The number of rows where ``condition`` is true."""
        k = len(self.counted)
        self.counted.append(condition)
        both = F.col(f"_counts{k // 2}")
        return F.shiftright(both, 32) if k % 2 else both.bitwiseAND(F.lit((1 << 32) - 1))

    def any(self, condition: Column) -> Column:
        """Whether ``condition`` is true in some row."""
        self.facts.append(condition)
        return F.col("_facts").bitwiseAND(F.lit(1 << len(self.facts) - 1)) != 0

    def aggs(self) -> list[Column]:
        def bit(condition: Column, place: int) -> Column:
            return F.when(condition, F.lit(1 << place).cast("long")).otherwise(F.lit(0).cast("long"))

        pairs = [self.counted[k : k + 2] for k in range(0, len(self.counted), 2)]
        out = [F.sum(reduce(add, (bit(c, 32 * i) for i, c in enumerate(p)))).alias(f"_counts{k}") for k, p in enumerate(pairs)]
        if self.facts:
            out.append(F.bit_or(reduce(add, (bit(c, k) for k, c in enumerate(self.facts)))).alias("_facts"))
        return out


def term_table(
    df: DataFrame,
    entity: str = academic.STUDENT,
    period: str = academic.ORDINAL,
    counts: tuple[CategoryCount, ...] = (),
    mean: TermMean | None = None,
    running: RunningScore | None = None,
    ordinal: str | None = None,
    extra: dict[str, Column] | None = None,
) -> tuple[DataFrame, list[str]]:
    """The term table and the names of its feature columns.

    One row per (entity, period) with both non-null.  ``ordinal`` adds the
    1-based position of the period within the entity.  With a ``TermMean``
    the table also holds ``_mean`` (the term mean) and ``_smax`` (the largest
    row-level term mean of the term).  ``extra`` maps further column names to
    aggregates over the term's rows.
    """
    keyed = df.where(qcol(entity).isNotNull() & qcol(period).isNotNull())
    packed, aggs = _Packed(), []
    term_cols: dict[str, Column] = {}
    outputs: list[str] = []
    for spec in counts:
        cat = qcol(spec.category)
        listed = packed.any(cat.isin(*spec.columns))
        for v, out in spec.columns.items():
            n = packed.count((cat == F.lit(v)) & qcol(spec.item).isNotNull())
            term_cols[out] = n if spec.fill_unmatched else F.when(listed, n)
            outputs.append(out)
    if mean is not None:
        graded = F.when(not_withdrawn(mean.outcome, mean.withdrawn), nan_to_null(mean.grade))
        aggs.append(F.avg(graded).alias("_mean"))
        zero = packed.any(qcol(mean.grade) == 0)
        nonzero = packed.any(F.coalesce(qcol(mean.grade) != 0, F.lit(True)))
    if running is not None:
        active = packed.any(not_withdrawn(running.outcome, running.withdrawn))
        if running.score is not None:
            aggs.append(F.max(nan_to_null(running.score)).alias("_s"))
        elif mean is None:
            raise ValueError("RunningScore needs a score column or a TermMean")
    extra = extra or {}
    aggs += [*packed.aggs(), *(agg.alias(name) for name, agg in extra.items())]
    table = (keyed.groupBy(entity, period).agg(*aggs) if aggs
             else keyed.select(qcol(entity), qcol(period)).distinct())
    ordered = Window.partitionBy(entity).orderBy(period)
    if ordinal is not None or running is not None:
        table = table.withColumn("_i", F.row_number().over(ordered))
    if ordinal is not None:
        term_cols[ordinal] = F.col("_i").cast("int")
        outputs.insert(0, ordinal)
    if mean is not None:
        term_cols["_mean"] = F.col("_mean")
        smax = (F.greatest(F.when(nonzero, F.col("_mean")), F.when(zero, F.lit(0.0)))
                if mean.zero_override else F.col("_mean"))
        term_cols["_smax"] = smax
    for name in extra:
        term_cols[name] = F.col(name)
    if running is not None:
        s = F.col("_s") if running.score is not None else term_cols["_smax"]
        table = table.withColumns(
            {
                "_hist": F.collect_list(F.struct(F.col("_i").alias("i"), s.alias("s"))).over(
                    ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
                ),
                "_active_all": F.max(active).over(Window.partitionBy(entity)),
            }
        )
        term_cols[running.out] = running_fold(
            F.col("_hist"), F.col("_active_all"), running.restart_at_second, running.skip_nulls
        )
        outputs.append(running.out)
    table = table.select(qcol(entity), qcol(period), *[c.alias(n) for n, c in term_cols.items()])
    return table, outputs


def term_features(
    df: DataFrame,
    entity: str = academic.STUDENT,
    period: str = academic.ORDINAL,
    counts: tuple[CategoryCount, ...] = (),
    mean: TermMean | None = None,
    running: RunningScore | None = None,
    ordinal: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Attach per-term features to every row with one aggregation and one join.

    ``how='left'`` keeps rows whose entity or period is null, with null
    features; ``how='inner'`` drops them (the running score's rule).
    """
    table, outputs = term_table(df, entity, period, counts, mean, running, ordinal)
    base = df.drop(*[c for c in outputs if c in df.columns and c not in (entity, period)])
    if mean is not None and mean.out in base.columns:
        base = base.drop(mean.out)
    joined = base.join(table, on=[entity, period], how=how)
    cols = [qcol(c) for c in base.columns]
    out_cols = [qcol(c) for c in outputs if c != period]
    if mean is not None:
        mean_col = F.col("_mean")
        if mean.zero_override:
            mean_col = F.when(qcol(mean.grade) == 0, F.lit(0.0)).otherwise(mean_col)
        pos = len(outputs) - (1 if running is not None else 0)
        out_cols.insert(pos, mean_col.alias(mean.out))
    return joined.select(*cols, *out_cols)


def term_category_counts(df: DataFrame, spec: CategoryCount, entity: str = academic.STUDENT,
                         period: str = academic.ORDINAL) -> DataFrame:
    """Attach the per-term counts of one categorical column."""
    return term_features(df, entity, period, counts=(spec,))


def term_outcome_counts(df: DataFrame, entity: str = academic.STUDENT, period: str = academic.ORDINAL,
                        fill_unmatched: bool = False) -> DataFrame:
    """Courses passed, failed, withdrawn and cancelled in each row's term."""
    spec = CategoryCount(OUTCOME_COUNTS.category, OUTCOME_COUNTS.columns, fill_unmatched=fill_unmatched)
    return term_category_counts(df, spec, entity, period)


def term_department_counts(df: DataFrame, entity: str = academic.STUDENT, period: str = academic.ORDINAL,
                           fill_unmatched: bool = False) -> DataFrame:
    """Courses per listed department in each row's term."""
    spec = CategoryCount(DEPARTMENT_COUNTS.category, DEPARTMENT_COUNTS.columns, fill_unmatched=fill_unmatched)
    return term_category_counts(df, spec, entity, period)


def term_kind_counts(df: DataFrame, entity: str = academic.STUDENT, period: str = academic.ORDINAL,
                     fill_unmatched: bool = False) -> DataFrame:
    """Required, optional and elective courses in each row's term."""
    spec = CategoryCount(KIND_COUNTS.category, KIND_COUNTS.columns, fill_unmatched=fill_unmatched)
    return term_category_counts(df, spec, entity, period)


def term_mean(df: DataFrame, entity: str = academic.STUDENT, period: str = academic.ORDINAL,
              spec: TermMean = TermMean()) -> DataFrame:
    """Attach the term mean grade (``coeficiente_semestral``)."""
    return term_features(df, entity, period, mean=spec)


def running_score(df: DataFrame, entity: str = academic.STUDENT, period: str = academic.ORDINAL,
                  spec: RunningScore = RunningScore(score="coeficiente_semestral")) -> DataFrame:
    """Attach the running score (``coeficiente_acumulado``); rows with a null
    entity or period are dropped."""
    return term_features(df, entity, period, running=spec, how="inner")
