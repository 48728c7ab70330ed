"""Data-quality jobs: profiling reports over the raw tables and checks that
list records the registrar needs to repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import academic
from cohortlab.functions import strip_space
from cohortlab.operators.cleaning import column_name_map
from cohortlab.operators.profiling import duplicate_report as dup_op, null_report as null_op, quality_scorecard, union_reports
from cohortlab.sources import read_raw

RAW_TABLES = ("student_register", "course_attempts", "status_events", "course_catalog", "programmes")
VERSIONED_TABLES = ("student_register", "course_attempts", "status_events")


def _tables(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    return {t: read_raw(spark, source_dir, t) for t in names}


def normalize_column_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalized name of every column of the raw tables, in schema order.

    The report is built from the tables' schemas (one row per column); a table
    whose columns would collide fails the job.
    """
    rows = []
    for table in RAW_TABLES:
        df = spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")
        rows += [(table, pos, old, new) for pos, old, new in column_name_map(df)]
    return spark.createDataFrame(rows, "tabela string, posicao int, coluna_original string, coluna_nova string")


def duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per numeric column, sums over fully duplicated rows of each versioned table."""
    return union_reports({t: dup_op(df, table=t) for t, df in _tables(spark, source_dir, VERSIONED_TABLES).items()})


def null_report(spark: SparkSession, source_dir: str, threshold: float = 5.0) -> DataFrame:
    """Columns with more than ``threshold`` percent missing values, per table."""
    return union_reports(
        {t: null_op(df, threshold, table=t) for t, df in _tables(spark, source_dir, RAW_TABLES).items()}
    )


def data_quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, repeated rows and repeated keys of every raw table."""
    return union_reports(
        {t: quality_scorecard(df, t) for t, df in _tables(spark, source_dir, RAW_TABLES).items()}
    )


def _postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct postings (rows equal in attempt id and posting time are copies)."""
    return read_raw(spark, source_dir, "course_attempts").dropDuplicates(["attempt_id", "lancado_em"])


def catalog_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings whose course is unknown or whose department or kind disagrees
    with the catalog, counted per course and problem."""
    postings = _postings(spark, source_dir).where(F.col("cod_disciplina").isNotNull())
    catalog = read_raw(spark, source_dir, "course_catalog").select(
        "cod_disciplina", F.col("cod_departamento").alias("_dep"), F.col("carater").alias("_kind"),
        F.lit(True).alias("_known"),
    )
    joined = postings.join(catalog, "cod_disciplina", "left")
    known = F.col("_known").isNotNull()
    dep_bad = known & F.col("cod_departamento").isNotNull() & (F.col("cod_departamento") != F.col("_dep"))
    kind_bad = known & F.col("carater").isNotNull() & (F.col("carater") != F.col("_kind"))
    problems = F.filter(
        F.array(
            F.when(~known, F.lit("disciplina_desconhecida")),
            F.when(dep_bad, F.lit("departamento_diverge")),
            F.when(kind_bad, F.lit("carater_diverge")),
        ),
        lambda p: p.isNotNull(),
    )
    exploded = joined.select("cod_disciplina", "mat_id", F.explode(problems).alias("problema"))
    return exploded.groupBy("cod_disciplina", "problema").agg(
        F.count(F.lit(1)).alias("n_postagens"), F.count_distinct("mat_id").alias("n_alunos")
    )


def unknown_outcomes_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome texts outside the six known outcomes, with their frequency."""
    postings = _postings(spark, source_dir)
    unknown = postings.where(~F.coalesce(F.col("situacao").isin(*academic.KNOWN_OUTCOMES), F.lit(False)))
    out = unknown.groupBy(F.col("situacao").alias("valor")).agg(
        F.count(F.lit(1)).alias("n_postagens"), F.count_distinct("mat_id").alias("n_alunos")
    )
    adjusted = F.upper(strip_space("valor"))
    return out.select(
        "valor",
        adjusted.alias("valor_ajustado"),
        F.coalesce(adjusted.isin(*academic.KNOWN_OUTCOMES), F.lit(False)).alias("reconhecivel"),
        "n_postagens",
        "n_alunos",
    )


def _registered_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "student_register").select("mat_id").where(F.col("mat_id").isNotNull()).distinct()


def orphan_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings with no student or a student missing from the register."""
    postings = _postings(spark, source_dir).select("attempt_id", "mat_id", "ano", "semestre", "cod_disciplina",
                                                   "lancado_em")
    orphans = postings.join(_registered_ids(spark, source_dir), "mat_id", "left_anti")
    reason = F.when(F.col("mat_id").isNull(), F.lit("sem_aluno")).otherwise(F.lit("aluno_desconhecido"))
    return orphans.select("attempt_id", "mat_id", "ano", "semestre", "cod_disciplina", "lancado_em",
                          reason.alias("motivo"))


def admission_pairs(register: DataFrame) -> DataFrame:
    """Per student: register rows, distinct admission pairs (null a value),
    smallest and largest admission year, and the admission pair when the
    student has exactly one distinct complete pair."""
    y, s = F.col("ano_de_admissao"), F.col("semestre_de_admissao")
    complete = y.isNotNull() & s.isNotNull()
    return register.where(F.col("mat_id").isNotNull()).groupBy("mat_id").agg(
        F.count(F.lit(1)).alias("n_registros"),
        F.count_distinct(F.struct(y, s)).alias("n_admissoes"),
        F.min(y).alias("menor_ano"),
        F.max(y).alias("maior_ano"),
        F.count_distinct(F.when(complete, F.struct(y, s))).alias("_n_complete"),
        F.min(F.when(complete, F.struct(y.alias("y"), s.alias("s")))).alias("_pair"),
    )


def admission_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students whose register rows disagree on the admission term."""
    pairs = admission_pairs(read_raw(spark, source_dir, "student_register"))
    return pairs.where(F.col("n_admissoes") >= 2).select(
        "mat_id", "n_registros", "n_admissoes", F.col("menor_ano").cast("int"), F.col("maior_ano").cast("int")
    )


def invalid_term_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings whose term is missing, malformed or before the admission term."""
    postings = _postings(spark, source_dir).select("attempt_id", "lancado_em", "mat_id", "ano", "semestre")
    adm = admission_pairs(read_raw(spark, source_dir, "student_register")).where(F.col("_n_complete") == 1).select(
        "mat_id", F.col("_pair.y").alias("_y"), F.col("_pair.s").alias("_s")
    )
    joined = postings.join(adm, "mat_id", "left")
    y, s = F.col("ano"), F.col("semestre")
    before = F.col("_y").isNotNull() & ((y < F.col("_y")) | ((y == F.col("_y")) & (s < F.col("_s"))))
    reason = (
        F.when(y.isNull() | s.isNull(), F.lit("termo_nulo"))
        .when(~s.between(1, 4), F.lit("semestre_invalido"))
        .when(before, F.lit("antes_da_admissao"))
    )
    out = joined.withColumn("motivo", reason).where(F.col("motivo").isNotNull())
    return out.select("attempt_id", "lancado_em", "mat_id", "ano", "semestre", "motivo")


def late_postings_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per term taken, postings recorded after the end of the following year."""
    postings = _postings(spark, source_dir).where(F.col("ano").isNotNull() & F.col("semestre").isNotNull())
    late = F.year("lancado_em") > F.col("ano") + 1
    delay = F.datediff(F.to_date("lancado_em"), F.make_date(F.col("ano") + 2, F.lit(1), F.lit(1)))
    out = postings.groupBy("ano", "semestre").agg(
        F.count(F.lit(1)).alias("n_postagens"),
        F.count_if(late).alias("n_atrasadas"),
        F.max(F.when(late, delay)).cast("int").alias("atraso_max_dias"),
    )
    return out.select("ano", "semestre", "n_postagens", "n_atrasadas",
                      (F.col("n_atrasadas") * 100 / F.col("n_postagens")).alias("pct_atrasadas"), "atraso_max_dias")
