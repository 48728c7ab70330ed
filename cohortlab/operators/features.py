"""Row-level student and attempt features.

Each operator adds or replaces its output columns and passes every other
column through; all are plain Spark expressions (no shuffle).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab import academic
from cohortlab.functions import nan_to_null, qcol


def _lookup(c: Column, mapping: Mapping, otherwise=None) -> Column:
    """Exact-match lookup of ``c`` in a small literal mapping."""
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == F.lit(k), F.lit(v)) if expr is None else expr.when(c == F.lit(k), F.lit(v))
    if expr is None:
        return F.lit(otherwise)
    return expr if otherwise is None else expr.otherwise(F.lit(otherwise))


# Students ------------------------------------------------------------------


def programme_semesters(programme: str | Column = "cod_curso",
                        planned: Mapping[str, int] = academic.PROGRAMME_SEMESTERS) -> Column:
    """Planned number of semesters of a programme code (exact text), else null."""
    c = qcol(programme) if isinstance(programme, str) else programme
    return _lookup(c, planned).cast("int")


def overrun_flag(terms: Column, planned: Column) -> Column:
    """'passou_do_tempo' when terms > planned, 'no_tempo' when not, null when
    either is null."""
    return F.when(terms > planned, F.lit("passou_do_tempo")).when(terms <= planned, F.lit("no_tempo"))


def duration_overrun_flag(
    df: DataFrame,
    programme: str = "cod_curso",
    terms: str = "max_n_periodos",
    planned: Mapping[str, int] = academic.PROGRAMME_SEMESTERS,
) -> DataFrame:
    """Add ``n_semestres_total_curso`` and ``flag_situacao``.

    The term count is truncated to an integer and compared strictly; an
    unknown programme or a missing count gives a null flag.
    """
    total = programme_semesters(programme, planned)
    return df.withColumns(
        {
            "n_semestres_total_curso": total,
            "flag_situacao": overrun_flag(qcol(terms).cast("int"), total),
        }
    )


def nearby_city_flag(
    df: DataFrame,
    city: str = "cidade_nascimento",
    cities: Iterable[str] = academic.NEARBY_CITIES,
    fill: str = academic.CAMPUS_CITY,
    out: str = "regiao_proxima",
    fill_first: bool = False,
) -> DataFrame:
    """Add ``out`` = 1 when the city is exactly one of ``cities``, else 0; then
    fill a null city with ``fill``.  ``fill_first`` fills before flagging."""
    cities = list(dict.fromkeys(cities))
    filled = F.coalesce(qcol(city), F.lit(fill))
    tested = filled if fill_first else qcol(city)
    flag = F.when(tested.isin(*cities), F.lit(1)).otherwise(F.lit(0))
    return df.withColumns({out: flag, city: filled})


def fill_entrance_exam(
    df: DataFrame,
    rank: str = "classificacao_vestibular",
    score: str = "pontuacao_vestibular",
) -> DataFrame:
    """Missing entrance-exam rank and score (null, or NaN for the score) become 0."""
    return df.withColumns(
        {
            rank: F.coalesce(qcol(rank), F.lit(0)),
            score: F.coalesce(nan_to_null(score), F.lit(0.0)),
        }
    )


def completion_pct(
    df: DataFrame,
    done: str = "carga_horaria_cursada",
    required: str = "carga_horaria_curso",
    out: str = "pct_cursado",
    infinite_flag: str | None = None,
    on_zero: float | None = None,
    keep_inputs: bool = False,
) -> DataFrame:
    """Add ``out`` = done * 100 / required, uncapped.

    A null or NaN operand, or 0 over 0, gives 0.  A non-zero value over 0 gives
    infinity with the value's sign, unless ``on_zero`` replaces it.
    ``infinite_flag`` names an optional boolean column true exactly then.
    The two inputs are dropped unless ``keep_inputs``.
    """
    d, r = nan_to_null(done), nan_to_null(required)
    inf = F.lit(float("inf")) if on_zero is None else F.lit(float(on_zero))
    ninf = F.lit(float("-inf")) if on_zero is None else F.lit(float(on_zero))
    pct = (
        F.when(d.isNull() | r.isNull(), F.lit(0.0))
        .when(r == 0, F.when(d > 0, inf).when(d < 0, ninf).otherwise(F.lit(0.0)))
        .otherwise(d * 100 / r)
    )
    cols = {out: pct}
    if infinite_flag:
        cols[infinite_flag] = F.coalesce((r == 0) & (d != 0), F.lit(False)) & F.lit(on_zero is None)
    result = df.withColumns(cols)
    return result if keep_inputs else result.drop(done, required)


def age_at_admission(
    df: DataFrame,
    admission_year: str = "ano_de_admissao",
    birth_year: str = "ano_nascimento",
    out: str = "idade_que_entrou",
) -> DataFrame:
    """Add ``out`` = admission year - birth year (null if either is null)."""
    return df.withColumn(out, (qcol(admission_year) - qcol(birth_year)).cast("int"))


# Attempts ------------------------------------------------------------------


def outcome_group(
    df: DataFrame,
    outcome: str = "situacao",
    out: str = "situacao_agrupada",
    groups: Mapping[str, str] = academic.OUTCOME_GROUPS,
) -> DataFrame:
    """Add ``out``: the group of each listed outcome (exact text), else null."""
    return df.withColumn(out, _lookup(qcol(outcome), groups).cast("string"))


def pass_margin(
    df: DataFrame,
    grade: str = "media_final",
    outcome: str = "situacao",
    mark: float = academic.PASS_MARK,
    out: str = "diff_nota",
    withdrawn: Iterable[str] = academic.WITHDRAWN_OUTCOMES,
) -> DataFrame:
    """Add ``out`` = grade - pass mark; null for a missing grade or a withdrawal.
    A null or unlisted outcome keeps its margin."""
    margin = F.when(qcol(outcome).isin(*withdrawn), F.lit(None).cast("double")).otherwise(
        nan_to_null(grade) - F.lit(float(mark))
    )
    return df.withColumn(out, margin)


def resit_flag(df: DataFrame, resit: str = "exame_especial") -> DataFrame:
    """Replace the resit grade by 1 when present (0 included), else 0."""
    return df.withColumn(resit, nan_to_null(resit).isNotNull().cast("int"))
