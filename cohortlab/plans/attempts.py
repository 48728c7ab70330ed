"""Row-level attempt jobs and reports over the current attempts.

The reports aggregate the accepted current attempts (the ingest plan, not a
written table).  Every aggregation combines map-side, so a course holding a
large share of all attempts costs one partial row per task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab import academic
from cohortlab.functions import fold_semester, online_tag, term_code
from cohortlab.operators.features import outcome_group as outcome_op, pass_margin as margin_op, resit_flag as resit_op
from cohortlab.operators.sequence import running_totals
from cohortlab.operators.terms import not_withdrawn
from cohortlab.plans.ingest import current_attempts
from cohortlab.sources import read_raw


def _sit():
    return F.col("situacao")


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "course_attempts")


def _current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted current attempts with their folded term code ``periodo``."""
    cur = current_attempts(spark, source_dir)
    return cur.withColumn("periodo", term_code("ano", fold_semester("ano", "semestre")))


def outcome_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detailed outcomes grouped into passed, failed, withdrawn and cancelled."""
    return outcome_op(_raw(spark, source_dir)).select("attempt_id", "lancado_em", "situacao", "situacao_agrupada")


def pass_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance of each final grade from the pass mark."""
    return margin_op(_raw(spark, source_dir)).select("attempt_id", "lancado_em", "situacao", "media_final",
                                                     "diff_nota")


def resit_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """0/1 flag for a resit exam taken."""
    return resit_op(_raw(spark, source_dir)).select("attempt_id", "lancado_em", "exame_especial")


def course_pass_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per course and folded term: attempts by outcome, pass rate and mean grade."""
    cur = _current(spark, source_dir).where(F.col("cod_disciplina").isNotNull())
    out = cur.groupBy("cod_disciplina", "periodo").agg(
        F.count(F.lit(1)).alias("n_tentativas"),
        F.count_if(_sit() == academic.APPROVED).alias("n_aprovados"),
        F.count_if(_sit().isin(*academic.FAILED_OUTCOMES)).alias("n_reprovados"),
        F.count_if(_sit().isin(*academic.WITHDRAWN_OUTCOMES)).alias("n_desistencias"),
        F.avg(F.when(not_withdrawn("situacao", academic.WITHDRAWN_OUTCOMES), F.col("media_final"))).alias("media"),
    )
    rate = F.try_divide(F.col("n_aprovados").cast("double"), (F.col("n_aprovados") + F.col("n_reprovados")).cast("double"))
    return out.select("cod_disciplina", "periodo", "n_tentativas", "n_aprovados", "n_reprovados",
                      "n_desistencias", rate.alias("taxa_aprovacao"), "media")


def department_term_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per department and folded term: attempts, distinct students and courses."""
    cur = _current(spark, source_dir).where(F.col("cod_departamento").isNotNull())
    return cur.groupBy("cod_departamento", "periodo").agg(
        F.count(F.lit(1)).alias("n_tentativas"),
        F.count_distinct("mat_id").alias("n_alunos"),
        F.count_distinct("cod_disciplina").alias("n_disciplinas"),
    )


def repeat_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students who attempted the same course more than once."""
    cur = _current(spark, source_dir).where(F.col("cod_disciplina").isNotNull())
    out = cur.groupBy("mat_id", "cod_disciplina").agg(
        F.count(F.lit(1)).alias("n_tentativas"),
        F.count_if(_sit() == academic.APPROVED).alias("n_aprovacoes"),
        F.min("periodo").alias("primeiro_periodo"),
        F.max("periodo").alias("ultimo_periodo"),
    )
    return out.where(F.col("n_tentativas") >= 2).withColumn("aprovado", F.col("n_aprovacoes") > 0)


def top_failed_courses(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Per department, the ``k`` courses with the most failed attempts.

    Positions come from a running count over the (department, course)
    aggregate in (failures descending, course) order, computed by a
    range-partitioned scan, so no department is ever one task.
    """
    cur = _current(spark, source_dir).where(
        F.col("cod_departamento").isNotNull() & F.col("cod_disciplina").isNotNull()
    )
    per_course = cur.groupBy("cod_departamento", "cod_disciplina").agg(
        F.count_if(_sit().isin(*academic.FAILED_OUTCOMES)).alias("n_reprovacoes"),
        F.count(F.lit(1)).alias("n_tentativas"),
    ).where(F.col("n_reprovacoes") > 0).withColumn("_one", F.lit(1))
    order = [F.desc("n_reprovacoes"), F.asc("cod_disciplina")]
    ranked = running_totals(per_course, ["cod_departamento"], order, "_one", "_before")
    ranked = ranked.withColumn("posicao", (F.col("_before") + 1).cast("int")).where(F.col("posicao") <= k)
    return ranked.select("cod_departamento", "posicao", "cod_disciplina", "n_reprovacoes", "n_tentativas")


def withdrawal_rate_by_term(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per folded term, the share of attempts withdrawn or cancelled."""
    cur = _current(spark, source_dir)
    out = cur.groupBy("periodo").agg(
        F.count(F.lit(1)).alias("n_tentativas"),
        F.count_if(_sit() == academic.WITHDRAWN).alias("n_trancadas"),
        F.count_if(_sit() == academic.CANCELLED).alias("n_canceladas"),
    )
    return out.withColumn(
        "pct_desistencia", (F.col("n_trancadas") + F.col("n_canceladas")) * 100 / F.col("n_tentativas")
    )


def resit_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per course, attempts that went to a resit exam and how many passed."""
    cur = _current(spark, source_dir).where(F.col("cod_disciplina").isNotNull())
    resit = F.col("exame_especial").isNotNull()
    out = cur.groupBy("cod_disciplina").agg(
        F.count(F.lit(1)).alias("n_tentativas"),
        F.count_if(resit).alias("n_com_exame"),
        F.count_if(resit & (_sit() == academic.APPROVED)).alias("n_aprovados_com_exame"),
    )
    return out.withColumn(
        "taxa", F.try_divide(F.col("n_aprovados_com_exame").cast("double"), F.col("n_com_exame").cast("double"))
    )


def grade_histogram_by_course(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per course, final grades in one-point bands (10 in band 10)."""
    cur = _current(spark, source_dir).where(F.col("cod_disciplina").isNotNull() & F.col("media_final").isNotNull())
    bands = cur.groupBy("cod_disciplina", F.floor("media_final").cast("int").alias("faixa")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # A course has at most eleven bands, so this window is bounded.
    total = F.sum("n").over(Window.partitionBy("cod_disciplina"))
    return bands.select("cod_disciplina", "faixa", "n", (F.col("n") * 100 / total).alias("pct"))


def term_enrolment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per folded term: students, current attempts, distinct courses and
    attempts in remote-teaching terms.

    The current attempt is the latest posting of each attempt id; one whose
    latest posting lacks a student, year or semester is left out.
    """
    raw = _raw(spark, source_dir).select("attempt_id", "lancado_em", "mat_id", "ano", "semestre", "cod_disciplina")
    latest = raw.groupBy("attempt_id").agg(
        F.max_by(F.struct("mat_id", "ano", "semestre", "cod_disciplina"), "lancado_em").alias("_r")
    ).select("_r.*")
    ok = latest.where(F.col("mat_id").isNotNull() & F.col("ano").isNotNull() & F.col("semestre").isNotNull())
    ok = ok.withColumns(
        {
            "periodo": term_code("ano", fold_semester("ano", "semestre")),
            "_online": online_tag("ano", "semestre").isNotNull(),
        }
    )
    return ok.groupBy("periodo").agg(
        F.count_distinct("mat_id").alias("n_alunos"),
        F.count(F.lit(1)).alias("n_tentativas"),
        F.count_distinct("cod_disciplina").alias("n_disciplinas"),
        F.count_if("_online").alias("n_online"),
    )


def first_attempt_pass_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per course, how many students passed it at their first attempt.

    A student's first attempt at a course is the current attempt with the
    smallest folded term, ties broken by attempt id.  ``taxa_primeira`` is the
    share of the course's students whose first attempt was APROVADO.
    """
    cur = _current(spark, source_dir).where(F.col("cod_disciplina").isNotNull())
    first = cur.groupBy("mat_id", "cod_disciplina").agg(
        F.min_by(F.col("situacao"), F.struct("periodo", "attempt_id")).alias("_first"),
        F.count(F.lit(1)).alias("_n"),
    )
    passed = F.coalesce(F.col("_first") == academic.APPROVED, F.lit(False))
    out = first.groupBy("cod_disciplina").agg(
        F.count(F.lit(1)).alias("n_alunos"),
        F.count_if(passed).alias("n_aprovados_primeira"),
        F.count_if(F.col("_n") > 1).alias("n_repetentes"),
    )
    return out.withColumn("taxa_primeira", F.col("n_aprovados_primeira") / F.col("n_alunos"))
