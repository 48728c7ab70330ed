"""Schema-checked readers for the registrar exports.

Each table is one Parquet dataset ``<source_dir>/<table>.parquet``.  The check
compares the dataset's footer schema with the expected one before any row is
read, so a renamed or retyped column fails the job at once instead of turning
into nulls deep inside a plan.  Extra columns are ignored; the reader then
projects the expected columns so Parquet column pruning applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_TS, _B = T.TimestampNTZType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "student_register": _schema(
        ("mat_id", _L),
        ("cod_curso", _S),
        ("descricao_situacao_aluno", _S),
        ("ano_de_admissao", _I),
        ("semestre_de_admissao", _I),
        ("ano_nascimento", _I),
        ("data_nascimento", _S),
        ("cidade_nascimento", _S),
        ("classificacao_vestibular", _I),
        ("pontuacao_vestibular", _D),
        ("carga_horaria_cursada", _D),
        ("carga_horaria_curso", _D),
        ("max_n_periodos", _I),
        ("atualizado_em", _TS),
    ),
    "course_attempts": _schema(
        ("attempt_id", _L),
        ("mat_id", _L),
        ("ano", _I),
        ("semestre", _I),
        ("cod_disciplina", _S),
        ("cod_departamento", _S),
        ("carater", _S),
        ("situacao", _S),
        ("media_final", _D),
        ("exame_especial", _D),
        ("lancado_em", _TS),
        ("observacao", _S),
    ),
    "status_events": _schema(
        ("event_id", _L),
        ("mat_id", _L),
        ("situacao_nova", _S),
        ("vigente_desde", _TS),
        ("recebido_em", _TS),
        ("origem", _S),
        ("motivo", _S),
    ),
    "course_catalog": _schema(
        ("cod_disciplina", _S),
        ("nome_disciplina", _S),
        ("cod_departamento", _S),
        ("carater", _S),
        ("carga_horaria", _I),
        ("ativa", _B),
    ),
    "programmes": _schema(
        ("cod_curso", _S),
        ("nome_curso", _S),
        ("cod_departamento", _S),
        ("n_semestres_previstos", _I),
        ("carga_horaria_total", _D),
    ),
    "course_prerequisites": _schema(
        ("cod_disciplina", _S),
        ("cod_requisito", _S),
    ),
}


class SchemaMismatch(ValueError):
    """The stored schema of a table lacks or retypes an expected column."""


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def check_schema(actual: T.StructType, expected: T.StructType, table: str) -> None:
    """Raise ``SchemaMismatch`` naming every missing or retyped column."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in expected.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name!r}")
        elif have[f.name] != f.dataType:
            problems.append(
                f"column {f.name!r} is {have[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_raw(spark: SparkSession, source_dir: str, table: str, check: bool = True) -> DataFrame:
    """Read one registrar table, checking its schema first."""
    expected = RAW_SCHEMAS[table]
    path = table_path(source_dir, table)
    df = spark.read.parquet(path)
    if check:
        check_schema(df.schema, expected, table)
    return df.select(*[f.name for f in expected.fields])


def read_raw_tables(spark: SparkSession, source_dir: str, *tables: str) -> list[DataFrame]:
    return [read_raw(spark, source_dir, t) for t in tables]
