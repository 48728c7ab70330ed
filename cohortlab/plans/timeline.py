"""Timeline jobs over the raw attempt postings: admission fields, term codes,
folding, the term ordinal, and the per-term features attached to every row.

The per-term jobs compute everything on one term table (one row per student
and folded term), so each job shuffles the attempt rows once, for the single
join that brings the features back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import academic
from cohortlab.functions import term_code
from cohortlab.operators.features import outcome_group
from cohortlab.operators.terms import (
    DEPARTMENT_COUNTS,
    KIND_COUNTS,
    OUTCOME_COUNTS,
    CategoryCount,
    RunningScore,
    TermMean,
    term_features,
    term_table,
)
from cohortlab.operators.timeline import (
    add_online_tag,
    admission_table,
    attach_admission as attach_admission_op,
    fold_special_terms as fold_op,
    replicate,
    with_term_columns,
)
from cohortlab.sources import new_run_dir, read_raw, write_table

S, T, O = academic.STUDENT, academic.TERM, academic.ORDINAL


def _attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "course_attempts")


def attach_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempt rows with their student's admission year and semester."""
    attempts = _attempts(spark, source_dir).select("attempt_id", S, "ano", "semestre", "lancado_em")
    return attach_admission_op(attempts, read_raw(spark, source_dir, "student_register"))


def term_code_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decimal term codes of every attempt (fonte 'tentativa') and admission
    (fonte 'admissao'), unfolded."""
    a = _attempts(spark, source_dir).select(
        F.lit("tentativa").alias("fonte"), F.col("attempt_id").alias("id"), "ano", "semestre",
        term_code("ano", "semestre").alias("codigo"),
    )
    r = read_raw(spark, source_dir, "student_register").select(
        F.lit("admissao").alias("fonte"), F.col(S).alias("id"),
        F.col("ano_de_admissao").alias("ano"), F.col("semestre_de_admissao").alias("semestre"),
        term_code("ano_de_admissao", "semestre_de_admissao").alias("codigo"),
    )
    return a.unionByName(r)


def online_term_tag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempts tagged '1' when taken in a remote-teaching raw term."""
    rows = _attempts(spark, source_dir).select("attempt_id", "lancado_em", "ano", "semestre")
    return add_online_tag(rows)


def fold_special_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each attempt's adjusted semester and folded term code."""
    rows = _attempts(spark, source_dir).select("attempt_id", "lancado_em", "ano", "semestre")
    return fold_op(rows)


def _with_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_term_columns(_attempts(spark, source_dir))


def term_ordinal(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ordinal of every attempt's term among its student's terms."""
    rows = _with_terms(spark, source_dir)
    out = term_features(rows, S, T, ordinal=O)
    return out.select("attempt_id", "lancado_em", S, T, O)


def _counts_job(spark: SparkSession, source_dir: str, spec: CategoryCount, extra: list[str]) -> DataFrame:
    rows = outcome_group(_with_terms(spark, source_dir))
    out = term_features(rows, S, T, counts=(spec,), ordinal=O)
    return out.select("attempt_id", "lancado_em", S, O, *extra, *spec.columns.values())


def term_outcome_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courses passed, failed, withdrawn and cancelled in each attempt's term."""
    return _counts_job(spark, source_dir, OUTCOME_COUNTS, ["situacao_agrupada"])


def term_department_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courses from each of the four departments in each attempt's term."""
    return _counts_job(spark, source_dir, DEPARTMENT_COUNTS, [])


def term_kind_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required, optional and elective courses in each attempt's term."""
    return _counts_job(spark, source_dir, KIND_COUNTS, [])


def term_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each attempt's term mean grade over attempts not withdrawn."""
    out = term_features(_with_terms(spark, source_dir), S, T, mean=TermMean(), ordinal=O)
    return out.select("attempt_id", "lancado_em", S, O, "media_final", "coeficiente_semestral")


def running_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each attempt's running score after its term (rows without a student or
    term are dropped)."""
    out = term_features(_with_terms(spark, source_dir), S, T, mean=TermMean(), running=RunningScore(),
                        ordinal=O, how="inner")
    return out.select("attempt_id", "lancado_em", S, O, "coeficiente_semestral", "coeficiente_acumulado")


# The timeline proper -------------------------------------------------------


def timeline(
    attempts: DataFrame,
    students: DataFrame,
    counts: tuple[CategoryCount, ...] = (),
    mean: TermMean | None = None,
    running: RunningScore | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(timeline rows, quarantined rows) of attempts joined to the register.

    Attempts are inner-joined to every register row of their student.  Rows of
    a student whose register rows disagree on the admission term, or hold a
    null in it, and rows without a year or semester go to the quarantine.  The
    join runs against the term table -- where the admission fields, the
    ordinal and any requested term features already sit -- so the attempt rows
    are shuffled once.
    """
    adm = admission_table(students)
    rows = with_term_columns(attempts)
    table, outputs = term_table(rows, S, T, counts, mean, running, ordinal=O)
    valid = adm.where(F.col("valido")).select(S, "_n_rows", "ano_de_admissao", "semestre_de_admissao")
    table = replicate(table.join(valid, S, "inner"), F.col("_n_rows"))
    joined = rows.join(table, [S, T], "inner")
    features = [c for c in outputs if c != O]
    mean_cols = []
    if mean is not None:
        m = F.col("_mean")
        if mean.zero_override:
            m = F.when(F.col(mean.grade) == 0, F.lit(0.0)).otherwise(m)
        mean_cols = [m.alias(mean.out)]
    run_cols = [running.out] if running is not None else []
    features = [c for c in features if c not in run_cols]
    out = joined.select(
        *attempts.columns,
        "ano_de_admissao",
        "semestre_de_admissao",
        term_code("ano_de_admissao", "semestre_de_admissao").alias("periodo_que_entrou"),
        T,
        "tag_online",
        O,
        *features,
        *mean_cols,
        *run_cols,
    )
    # Only the few students without a valid admission meet all attempts; the others
    # meet only rows without a term.
    unplaced = attempts.join(adm.where(~F.col("valido")).select(S, "_n_rows", "motivo"), S, "inner")
    undated = rows.where(F.col(T).isNull()).drop(T, "tag_online").join(valid.select(S, "_n_rows"), S, "inner")
    quarantine = unplaced.unionByName(undated.withColumn("motivo", F.lit("termo_nulo")))
    quarantine = replicate(quarantine, F.col("_n_rows")).select(*attempts.columns, "motivo")
    return out, quarantine


TIMELINE_OUTPUT = [
    "attempt_id", "mat_id", "ano", "semestre", "cod_disciplina", "cod_departamento", "carater", "situacao",
    "media_final", "exame_especial", "lancado_em", "observacao", "ano_de_admissao", "semestre_de_admissao",
    "periodo_que_entrou", "periodo_que_cursou", "tag_online", "periodo_que_fez_a_disciplina",
]


def term_timeline(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Place every raw attempt row on its student's timeline; writes the
    timeline table and the quarantine, and returns the timeline."""
    out_dir = out_dir or new_run_dir(spark, "term_timeline")
    attempts = _attempts(spark, source_dir)
    students = read_raw(spark, source_dir, "student_register")
    rows, quarantine = timeline(attempts, students)
    write_table(quarantine, f"{out_dir}/quarantine")
    return write_table(rows.select(*TIMELINE_OUTPUT), f"{out_dir}/timeline")
