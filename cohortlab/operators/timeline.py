"""The term timeline: admission fields, term codes, the online tag, special-term
folding and the ordinal of the term each attempt belongs to.

Scale notes.  Everything per student is computed on the *term table* -- one
row per (student, term) -- never on the attempt rows.  The term table comes
from a grouped aggregation, which combines map-side, so a student holding a
large share of all rows shrinks to at most one row per term before any
shuffle.  A student has at most one row per distinct term code, and term codes
are bounded by the calendar (years x 4 semesters), so the per-student window
over the term table is bounded no matter how the rows are skewed.  Results go
back to the attempt rows with one equi-join on (student, term), whose skewed
partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab import academic
from cohortlab.functions import fold_semester, online_tag, qcol, term_code


def _keyed(df: DataFrame, *keys: str) -> DataFrame:
    cond = None
    for k in keys:
        c = qcol(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def attach_admission(
    attempts: DataFrame,
    students: DataFrame,
    entity: str = academic.STUDENT,
    admission_year: str = "ano_de_admissao",
    admission_semester: str = "semestre_de_admissao",
) -> DataFrame:
    """Attempt rows inner-joined to every register row of their student.

    A null student matches nothing, a student listed twice doubles the rows and
    attempts of unregistered students are dropped.  The admission fields come
    as integers.
    """
    adm = students.select(
        qcol(entity),
        qcol(admission_year).cast("int").alias(admission_year),
        qcol(admission_semester).cast("int").alias(admission_semester),
    )
    joined = attempts.join(adm, on=entity, how="inner")
    return joined.select(*[qcol(c) for c in attempts.columns], admission_year, admission_semester)


def add_term_code(df: DataFrame, year: str, semester: str, out: str) -> DataFrame:
    """``out`` = the decimal term code ``year.semester`` (no folding)."""
    return df.withColumn(out, term_code(year, semester))


def add_online_tag(
    df: DataFrame,
    year: str = academic.YEAR,
    semester: str = academic.SEMESTER,
    out: str = "tag_online",
    terms=academic.ONLINE_TERMS,
) -> DataFrame:
    """``out`` = '1' for attempts taken in the listed raw terms, else null."""
    return df.withColumn(out, online_tag(year, semester, terms))


def fold_special_terms(
    df: DataFrame,
    year: str = academic.YEAR,
    semester: str = academic.SEMESTER,
    adjusted: str | None = "semestre_ajustado",
    out: str = academic.TERM,
    folded=academic.FOLDED_TERMS,
) -> DataFrame:
    """Fold the listed special terms into semester 2; ``out`` is the folded code."""
    sem = fold_semester(year, semester, folded)
    cols = {}
    if adjusted:
        cols[adjusted] = sem
    cols[out] = term_code(year, sem)
    return df.withColumns(cols)


def term_ranks(
    df: DataFrame, entity: str = academic.STUDENT, term: str = academic.TERM,
    out: str = academic.ORDINAL,
) -> DataFrame:
    """One row per (entity, term) with both non-null, and ``out``, the 1-based
    position of the term among the entity's terms."""
    keys = _keyed(df, entity, term).select(qcol(entity), qcol(term)).distinct()
    w = Window.partitionBy(entity).orderBy(term)
    return keys.withColumn(out, F.row_number().over(w).cast("int"))


def term_ordinal(
    df: DataFrame, entity: str = academic.STUDENT, term: str = academic.TERM,
    out: str = academic.ORDINAL,
) -> DataFrame:
    """Add ``out``: the dense rank from 1 of ``term`` within ``entity``.

    Equal terms share a number, calendar gaps are not counted, and rows with a
    null entity or term get null without affecting the others.
    """
    ranks = term_ranks(df, entity, term, out)
    base = df.drop(out) if out in df.columns else df
    joined = base.join(ranks, on=[entity, term], how="left")
    return joined.select(*[qcol(c) for c in base.columns], out)


def admission_table(
    students: DataFrame,
    entity: str = academic.STUDENT,
    admission_year: str = "ano_de_admissao",
    admission_semester: str = "semestre_de_admissao",
) -> DataFrame:
    """One row per registered student: the number of register rows, the number
    of distinct admission terms (a null counting as a value), and the admission
    term when it is unique and complete (``valido``)."""
    pair = F.struct(qcol(admission_year).alias("y"), qcol(admission_semester).alias("s"))
    agg = (
        students.where(qcol(entity).isNotNull())
        .groupBy(entity)
        .agg(
            F.count(F.lit(1)).alias("_n_rows"),
            F.count_distinct(pair).alias("_n_pairs"),
            F.min(pair).alias("_pair"),
        )
    )
    valid = (F.col("_n_pairs") == 1) & F.col("_pair.y").isNotNull() & F.col("_pair.s").isNotNull()
    reason = (
        F.when(F.col("_n_pairs") > 1, F.lit("admissao_conflitante"))
        .when(~valid, F.lit("admissao_nula"))
    )
    return agg.select(
        qcol(entity),
        F.col("_n_rows"),
        F.col("_n_pairs"),
        F.col("_pair.y").cast("int").alias(admission_year),
        F.col("_pair.s").cast("int").alias(admission_semester),
        valid.alias("valido"),
        reason.alias("motivo"),
    )


TIMELINE_COLUMNS = (
    "ano_de_admissao",
    "semestre_de_admissao",
    "periodo_que_entrou",
    "periodo_que_cursou",
    "tag_online",
    "periodo_que_fez_a_disciplina",
)


def with_term_columns(df: DataFrame, year: str = academic.YEAR, semester: str = academic.SEMESTER) -> DataFrame:
    """Add the raw-term online tag and the folded term code of each row."""
    return df.withColumns(
        {
            "tag_online": online_tag(year, semester),
            academic.TERM: term_code(year, fold_semester(year, semester)),
        }
    )


def replicate(df: DataFrame, times: Column) -> DataFrame:
    """Repeat every row ``times`` times (a join with that many equal rows)."""
    return df.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).drop("_copy")


def regular_index(year: str | Column, semester: str | Column) -> Column:
    """Position of a term on the calendar of regular semesters.

    Semester 1 of a year is ``2 * year``, semester 2 is ``2 * year + 1``; the
    special terms (3 and 4) come after semester 2 of their year and before the
    next semester 1, so they take the index of semester 2.
    """
    year = qcol(year) if isinstance(year, str) else year
    semester = qcol(semester) if isinstance(semester, str) else semester
    return year * 2 + F.least(semester, F.lit(2)) - 1


def term_gaps(
    df: DataFrame,
    entity: str = academic.STUDENT,
    year: str = academic.YEAR,
    semester: str = "semestre_ajustado",
) -> DataFrame:
    """Per entity, the interruptions between consecutive attended terms.

    The rows are reduced to the distinct (entity, year, semester) terms first;
    the gap before each term is the number of regular semesters skipped since
    the previous one (0 when adjacent or in the same regular slot).  The
    window runs on that term table, whose groups the calendar bounds.
    """
    keyed = _keyed(df, entity, year, semester)
    terms = keyed.select(qcol(entity), qcol(year), qcol(semester)).distinct()
    idx = regular_index(year, semester)
    w = Window.partitionBy(entity).orderBy(year, semester)
    terms = terms.withColumns({"_idx": idx, "_code": term_code(year, semester)})
    terms = terms.withColumn("_gap", F.coalesce(F.greatest(F.col("_idx") - F.lag("_idx").over(w) - 1, F.lit(0)),
                                                F.lit(0)))
    return terms.groupBy(entity).agg(
        F.count(F.lit(1)).alias("n_periodos"),
        F.min("_code").alias("primeiro_periodo"),
        F.max("_code").alias("ultimo_periodo"),
        F.count_if(F.col("_gap") > 0).alias("n_interrupcoes"),
        F.sum("_gap").cast("long").alias("semestres_sem_matricula"),
        F.max("_gap").cast("int").alias("maior_interrupcao"),
    )
