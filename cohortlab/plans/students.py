"""Row-level jobs over the student register and the student feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import academic
from cohortlab.functions import fold_semester, term_code
from cohortlab.operators.cleaning import blank, drop_columns as drop_op, parse_timestamp
from cohortlab.operators.cohorts import cohort_filter as cohort_filter_op, cohort_report as cohort_report_op
from cohortlab.operators.features import (
    age_at_admission as age_op,
    completion_pct as completion_op,
    duration_overrun_flag as overrun_op,
    fill_entrance_exam as fill_op,
    nearby_city_flag as nearby_op,
)
from cohortlab.operators.timeline import term_gaps
from cohortlab.plans.ingest import current_attempts, current_register
from cohortlab.sources import new_run_dir, read_raw, write_table


def _register(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "student_register")


def drop_columns(spark: SparkSession, source_dir: str,
                 columns=("classificacao_vestibular", "pontuacao_vestibular")) -> DataFrame:
    """The register without the named columns; an unknown name fails."""
    return drop_op(_register(spark, source_dir), columns)


def cohort_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students per programme and status admitted before and from 2011."""
    return cohort_report_op(_register(spark, source_dir))


def cohort_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register rows admitted in 2011 or later."""
    return cohort_filter_op(_register(spark, source_dir))


def duration_overrun_flag(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The overrun flag of every register row; rows with an unknown programme or
    no term count are also written to a quarantine."""
    flagged = overrun_op(_register(spark, source_dir)).select(
        "mat_id", "cod_curso", "max_n_periodos", "n_semestres_total_curso", "flag_situacao"
    )
    out_dir = out_dir or new_run_dir(spark, "duration_overrun_flag")
    reason = F.when(F.col("n_semestres_total_curso").isNull(), F.lit("curso_desconhecido")).when(
        F.col("max_n_periodos").isNull(), F.lit("sem_n_periodos")
    )
    write_table(flagged.withColumn("motivo", reason).where(F.col("motivo").isNotNull()), f"{out_dir}/quarantine")
    return flagged


def nearby_city_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-campus birth flag, then the campus town for a missing city."""
    return nearby_op(_register(spark, source_dir)).select("mat_id", "cidade_nascimento", "regiao_proxima")


def fill_entrance_exam(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entrance-exam rank and score with missing values as 0."""
    return fill_op(_register(spark, source_dir)).select("mat_id", "classificacao_vestibular", "pontuacao_vestibular")


def completion_pct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentage of required credit hours completed, with the infinity flag."""
    return completion_op(_register(spark, source_dir), infinite_flag="infinito").select(
        "mat_id", "pct_cursado", "infinito"
    )


def age_at_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age at admission as a difference of years."""
    return age_op(_register(spark, source_dir)).select("mat_id", "ano_de_admissao", "ano_nascimento",
                                                        "idade_que_entrou")


def parse_timestamps(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Birth-date text parsed to timestamps; text that is no date is flagged
    and also written to a quarantine."""
    text = F.col("data_nascimento")
    parsed = F.when(blank(text), F.lit(None).cast("timestamp_ntz")).otherwise(parse_timestamp(text))
    rows = _register(spark, source_dir).select(
        "mat_id", "data_nascimento", parsed.alias("nascimento"),
        (blank(text) | parsed.isNotNull()).alias("data_valida"),
    )
    out_dir = out_dir or new_run_dir(spark, "parse_timestamps")
    write_table(rows.where(~F.col("data_valida")), f"{out_dir}/quarantine")
    return rows


# Student feature table ------------------------------------------------------

STUDENT_FEATURES = [
    "mat_id", "cod_curso", "descricao_situacao_aluno", "periodo_que_entrou", "idade_que_entrou",
    "cidade_nascimento", "regiao_proxima", "classificacao_vestibular", "pontuacao_vestibular", "pct_cursado",
    "n_periodos", "max_n_periodos", "n_semestres_total_curso", "flag_situacao",
]


def attended_terms(attempts: DataFrame) -> DataFrame:
    """Per student, the distinct folded terms attended, first and last term, and
    distinct attempts, over rows with a student, year and semester."""
    y, s = F.col("ano"), F.col("semestre")
    rows = attempts.where(F.col("mat_id").isNotNull() & y.isNotNull() & s.isNotNull()).select(
        "mat_id", "attempt_id", term_code(y, fold_semester(y, s)).alias("_t")
    )
    # Two counts of distinct values in one grouping would hold every row twice.
    terms = rows.select("mat_id", "_t").distinct().groupBy("mat_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_periodos"), F.min("_t").alias("primeiro_periodo"), F.max("_t").alias("ultimo_periodo")
    )
    tries = rows.groupBy("mat_id").agg(F.count_distinct("attempt_id").alias("n_tentativas"))
    return terms.join(tries, "mat_id", "left")


def attended_term_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct terms each student attended, with first and last term."""
    return attended_terms(read_raw(spark, source_dir, "course_attempts"))


def student_features(register: DataFrame, attempts: DataFrame) -> DataFrame:
    """One feature row per student of an accepted, tidied register."""
    terms = attended_terms(attempts).select("mat_id", "n_periodos")
    base = register.join(terms, "mat_id", "left").withColumn("n_periodos", F.coalesce("n_periodos", F.lit(0)))
    base = age_op(base)
    base = nearby_op(base)
    base = fill_op(base)
    base = completion_op(base)
    base = overrun_op(base)
    base = base.withColumn("periodo_que_entrou", term_code("ano_de_admissao", "semestre_de_admissao"))
    return base.select(*STUDENT_FEATURES)


def student_feature_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return student_features(current_register(spark, source_dir), read_raw(spark, source_dir, "course_attempts"))


def student_feature_table(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write one feature row per accepted student."""
    out_dir = out_dir or new_run_dir(spark, "student_feature_table")
    return write_table(student_feature_plan(spark, source_dir), f"{out_dir}/students")


def overrun_by_programme(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students within and beyond the planned semesters, per programme."""
    f = student_feature_plan(spark, source_dir)
    flag = F.col("flag_situacao")
    out = f.groupBy("cod_curso").agg(
        F.count(F.lit(1)).alias("n_alunos"),
        F.count_if(flag == "passou_do_tempo").alias("n_passou_do_tempo"),
        F.count_if(flag == "no_tempo").alias("n_no_tempo"),
        F.count_if(flag.isNull()).alias("n_sem_flag"),
    )
    return out.withColumn(
        "pct_passou",
        F.try_divide(F.col("n_passou_do_tempo") * 100, (F.col("n_passou_do_tempo") + F.col("n_no_tempo")).cast("double")),
    )


def retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per programme and admission term, how many students reached their k-th
    attended term.

    Students are first counted per (cohort, terms attended); only those counts
    are expanded to k = 1..n, so the expansion is bounded by the calendar, not
    by the number of students.
    """
    f = student_feature_plan(spark, source_dir)
    cohort = ["cod_curso", "periodo_que_entrou"]
    per_n = f.groupBy(*cohort, "n_periodos").agg(F.count(F.lit(1)).alias("_c"))
    sizes = per_n.groupBy(*cohort).agg(F.sum("_c").alias("n_coorte"))
    reached = (
        per_n.where(F.col("n_periodos") >= 1)
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_periodos"))))
        .groupBy(*cohort, "k")
        .agg(F.sum("_c").alias("n_alcancaram"))
    )
    out = reached.join(sizes, cohort, "inner")
    return out.select(
        *cohort, F.col("k").cast("int"), F.col("n_coorte").cast("long"), F.col("n_alcancaram").cast("long"),
        (F.col("n_alcancaram") * 100 / F.col("n_coorte")).alias("pct"),
    )


def term_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per accepted student, the interruptions of attendance: terms attended,
    first and last term, the number of interruptions between consecutive
    attended terms, the regular semesters skipped in all and the longest
    interruption.  Terms are the folded terms of the current attempts."""
    cur = current_attempts(spark, source_dir).select(
        "mat_id", "ano", fold_semester("ano", "semestre").alias("semestre_ajustado")
    )
    # Keep accepted students after reducing the rows to one per student: a
    # student's gaps do not depend on other students.
    students = current_register(spark, source_dir).select("mat_id")
    return term_gaps(cur).join(students, "mat_id", "left_semi")
