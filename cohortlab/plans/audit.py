"""Jobs that hold the registrar's records against each other, for correction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import academic
from cohortlab.functions import nan_to_null, tidy_code
from cohortlab.operators.sequence import with_neighbours
from cohortlab.operators.versions import distinct_versions
from cohortlab.plans.ingest import current_attempts, current_register
from cohortlab.plans.status import current_status_table
from cohortlab.plans.students import attended_terms
from cohortlab.sources import new_run_dir, read_raw, write_table


def corrections(postings: DataFrame) -> DataFrame:
    """One row for each posting that follows another of the same attempt, with the
    outcome and grade before and after."""
    rows = distinct_versions(postings.where(F.col("attempt_id").isNotNull()), "attempt_id", "lancado_em").select(
        "attempt_id", "lancado_em", "mat_id", "cod_disciplina",
        tidy_code("situacao").alias("situacao"), nan_to_null("media_final").alias("media"),
    )
    rows = with_neighbours(rows, "attempt_id", ["lancado_em"], ["lancado_em", "situacao", "media"])
    before, after = F.col("_prev.situacao"), F.col("situacao")
    was, now = before.eqNullSafe(academic.APPROVED), after.eqNullSafe(academic.APPROVED)
    same = before.eqNullSafe(after) & F.col("_prev.media").eqNullSafe(F.col("media"))
    change = F.when(now & ~was, "aprovou").when(was & ~now, "perdeu_aprovacao").when(~same, "outra").otherwise("nenhuma")
    return rows.where(F.col("_prev").isNotNull()).select(
        "attempt_id", "lancado_em", F.col("_prev.lancado_em").alias("lancado_antes"), "mat_id", "cod_disciplina",
        before.alias("situacao_antes"), after.alias("situacao_depois"),
        F.col("_prev.media").alias("media_antes"), F.col("media").alias("media_depois"), change.alias("mudanca"),
    )


def attempt_correction_log(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the log of all corrections of posted attempts."""
    out_dir = out_dir or new_run_dir(spark, "attempt_correction_log")
    return write_table(corrections(read_raw(spark, source_dir, "course_attempts")), f"{out_dir}/corrections")


def degree_progress_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per student, the credit hours earned by passed courses, what the programme still
    requires, and how far the registered hours differ."""
    attempts = current_attempts(spark, source_dir).where(F.col("situacao") == academic.APPROVED)
    passed = attempts.where(F.col("cod_disciplina").isNotNull()).select("mat_id", "cod_disciplina").distinct()
    catalog = read_raw(spark, source_dir, "course_catalog").select(
        "cod_disciplina", "carater", F.col("carga_horaria").cast("long").alias("hours"), F.lit(True).alias("listed")
    )
    hours = F.col("hours")
    kinds = {"O": "horas_obrigatorias", "F": "horas_facultativas", "E": "horas_eletivas"}
    earned = passed.join(catalog, "cod_disciplina", "left").groupBy("mat_id").agg(
        *[F.sum(F.when(F.col("carater") == kind, hours)).alias(name) for kind, name in kinds.items()],
        F.sum(hours).alias("horas_total"),
        F.count_if(F.col("listed").isNull()).alias("n_fora_do_catalogo"),
    )
    required = read_raw(spark, source_dir, "programmes").select(
        "cod_curso", nan_to_null("carga_horaria_total").alias("horas_exigidas")
    )
    students = current_register(spark, source_dir).select("mat_id", "cod_curso", "carga_horaria_cursada")
    counts = [*kinds.values(), "horas_total", "n_fora_do_catalogo"]
    rows = students.join(earned, "mat_id", "left").na.fill(0, counts).join(required, "cod_curso", "left")
    left = F.col("horas_exigidas") - F.col("horas_total")
    return rows.select(
        "mat_id", "cod_curso", *counts, "horas_exigidas",
        F.when(left < 0, 0.0).otherwise(left).alias("horas_restantes"),
        (F.col("horas_total") - nan_to_null("carga_horaria_cursada")).alias("diferenca_registro"),
    )


def register_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students whose registered status or number of terms disagrees with the status
    feed or with their attempts."""
    students = current_register(spark, source_dir).select(
        "mat_id", F.col("descricao_situacao_aluno").alias("situacao_registro"), F.col("max_n_periodos").alias("periodos_registro")
    )
    status = current_status_table(spark, source_dir).select("mat_id", F.col("situacao_atual").alias("situacao_eventos"))
    terms = attended_terms(current_attempts(spark, source_dir)).select("mat_id", F.col("n_periodos").alias("periodos_historico"))
    rows = students.join(status, "mat_id", "left").join(terms, "mat_id", "left").na.fill(0, ["periodos_historico"])
    differs = {
        "situacao_diverge": F.col("situacao_registro") != F.col("situacao_eventos"),
        "periodos_diverge": F.col("periodos_registro") != F.col("periodos_historico"),
    }
    rows = rows.withColumns({name: F.coalesce(test, F.lit(False)) for name, test in differs.items()})
    return rows.where("situacao_diverge or periodos_diverge").select(
        "mat_id", "situacao_registro", "situacao_eventos", "situacao_diverge",
        "periodos_registro", "periodos_historico", "periodos_diverge",
    )
