"""Ingestion: validated current versions of the register, the attempt postings
and the status feed, with quarantines for records that cannot be used.

``validate_*`` builds the plan of one table with a ``motivo`` column naming the
first rule a record breaks (null when accepted).  The ingest jobs write that
result once, partitioned by ``estado``, so the clean table and the quarantine
are two partitions of one write and no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import academic
from cohortlab.functions import nan_to_null, qcol, tidy_code
from cohortlab.operators.versions import latest_versions
from cohortlab.sources import new_run_dir, read_raw, write_table

REGISTER_COLUMNS = [
    "mat_id", "cod_curso", "descricao_situacao_aluno", "ano_de_admissao", "semestre_de_admissao",
    "ano_nascimento", "data_nascimento", "cidade_nascimento", "classificacao_vestibular",
    "pontuacao_vestibular", "carga_horaria_cursada", "carga_horaria_curso", "max_n_periodos",
    "atualizado_em", "n_versoes",
]
ATTEMPT_COLUMNS = [
    "attempt_id", "mat_id", "ano", "semestre", "cod_disciplina", "cod_departamento", "carater",
    "situacao", "media_final", "exame_especial", "lancado_em", "observacao", "n_postagens",
]
ACCEPTED, REJECTED = "aceito", "rejeitado"


def register_rule(programmes=academic.VALID_PROGRAMMES):
    """The first rule a tidied register record breaks, or null."""
    sem = qcol("semestre_de_admissao")
    return (
        F.when(~F.coalesce(qcol("cod_curso").isin(*programmes), F.lit(False)), F.lit("curso_invalido"))
        .when(qcol("ano_de_admissao").isNull(), F.lit("ano_admissao_nulo"))
        .when(sem.isNull(), F.lit("semestre_admissao_nulo"))
        .when(~sem.isin(1, 2), F.lit("semestre_admissao_invalido"))
    )


def validate_register(raw: DataFrame, programmes=academic.VALID_PROGRAMMES) -> DataFrame:
    """Latest record per student, codes tidied, with ``motivo``."""
    latest = latest_versions(raw, "mat_id", "atualizado_em", count_as="n_versoes")
    tidy = latest.withColumns(
        {c: tidy_code(c) for c in ("cod_curso", "descricao_situacao_aluno", "cidade_nascimento")}
    )
    return tidy.select(*REGISTER_COLUMNS).withColumn("motivo", register_rule(programmes))


def attempt_rule():
    """The first rule a kept posting breaks, or null."""
    return (
        F.when(qcol("mat_id").isNull(), F.lit("aluno_nulo"))
        .when(qcol("ano").isNull(), F.lit("ano_nulo"))
        .when(qcol("semestre").isNull(), F.lit("semestre_nulo"))
        .when(~qcol("semestre").between(1, 4), F.lit("semestre_invalido"))
    )


def tidy_attempt_columns() -> dict:
    """Outcome and kind trimmed and upper-cased; NaN grades become null."""
    return {
        "situacao": tidy_code("situacao"),
        "carater": tidy_code("carater"),
        "media_final": nan_to_null("media_final"),
        "exame_especial": nan_to_null("exame_especial"),
    }


def tidy_attempts(df: DataFrame) -> DataFrame:
    return df.withColumns(tidy_attempt_columns())


def attempt_state(raw: DataFrame) -> DataFrame:
    """Latest posting of every attempt, untidied, with ``n_postagens`` and
    ``motivo`` -- rejected attempts included."""
    latest = latest_versions(raw, "attempt_id", "lancado_em", count_as="n_postagens")
    return latest.select(*ATTEMPT_COLUMNS).withColumn("motivo", attempt_rule())


def finish_attempts(state: DataFrame) -> DataFrame:
    """Accepted attempts of a state table, tidied (the current-attempts table)."""
    return tidy_attempts(state.where(F.col("motivo").isNull())).select(*ATTEMPT_COLUMNS)


def validate_attempts(raw: DataFrame) -> DataFrame:
    """Latest posting per attempt with ``motivo``; accepted rows are tidied,
    rejected ones keep their raw values."""
    state = attempt_state(raw)
    ok = F.col("motivo").isNull()
    return state.withColumns({c: F.when(ok, e).otherwise(F.col(c)) for c, e in tidy_attempt_columns().items()})


def accepted(validated: DataFrame, columns: list[str]) -> DataFrame:
    return validated.where(F.col("motivo").isNull()).select(*columns)


def current_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted current register (one row per student), as a plan."""
    return accepted(validate_register(read_raw(spark, source_dir, "student_register")), REGISTER_COLUMNS)


def current_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted current attempts (one row per attempt), as a plan."""
    return finish_attempts(attempt_state(read_raw(spark, source_dir, "course_attempts")))


def filed(validated: DataFrame) -> DataFrame:
    """Add ``estado``, which tells accepted records from rejected ones."""
    return validated.withColumn("estado", F.when(F.col("motivo").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)))


def write_validated(validated: DataFrame, path: str) -> DataFrame:
    """Write accepted and rejected records in one pass, partitioned by ``estado``."""
    return write_table(filed(validated), path, partition_by=["estado"])


def split_written(table: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(clean table, quarantine) of a table written by ``write_validated``."""
    clean = table.where(F.col("estado") == ACCEPTED).select(*columns)
    quarantine = table.where(F.col("estado") == REJECTED).select(*columns, "motivo")
    return clean, quarantine


def ingest_student_register(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the raw register, keep each student's latest record, tidy its
    codes and write the clean register and the quarantine; returns the clean
    register."""
    out_dir = out_dir or new_run_dir(spark, "ingest_student_register")
    raw = read_raw(spark, source_dir, "student_register")
    table = write_validated(validate_register(raw), f"{out_dir}/register")
    clean, _ = split_written(table, REGISTER_COLUMNS)
    return clean


def ingest_course_attempts(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deduplicate raw postings, keep each attempt's latest correction, write the
    current-attempts table and the quarantine; returns the current attempts."""
    out_dir = out_dir or new_run_dir(spark, "ingest_course_attempts")
    raw = read_raw(spark, source_dir, "course_attempts")
    table = write_validated(validate_attempts(raw), f"{out_dir}/attempts")
    clean, _ = split_written(table, ATTEMPT_COLUMNS)
    return clean
