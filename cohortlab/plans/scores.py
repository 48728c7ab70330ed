"""Feature tables and score reports built on the timeline of the cleaned
current attempts.

The attempt feature table attaches every per-term feature with one term-table
aggregation and one join; the student-term summary *is* that term table, so
it needs no join back at all, and the per-student scores reduce it further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab import academic
from cohortlab.operators.features import age_at_admission, nearby_city_flag, outcome_group, pass_margin, resit_flag
from cohortlab.operators.sequence import running_totals
from cohortlab.operators.terms import DEPARTMENT_COUNTS, KIND_COUNTS, OUTCOME_COUNTS, RunningScore, TermMean, term_table
from cohortlab.operators.timeline import with_term_columns
from cohortlab.plans.ingest import (
    ATTEMPT_COLUMNS,
    REGISTER_COLUMNS,
    current_attempts,
    current_register,
    split_written,
    validate_attempts,
    validate_register,
    write_validated,
)
from cohortlab.plans.students import student_feature_plan
from cohortlab.plans.timeline import timeline
from cohortlab.sources import new_run_dir, read_raw, write_table
from cohortlab.sources.store import work_root

S, T, O = academic.STUDENT, academic.TERM, academic.ORDINAL
COUNTS = (OUTCOME_COUNTS, DEPARTMENT_COUNTS, KIND_COUNTS)
COUNT_COLUMNS = [c for spec in COUNTS for c in spec.columns.values()]

ATTEMPT_FEATURES = [
    "attempt_id", "mat_id", "cod_disciplina", "cod_departamento", "carater", "situacao", "media_final",
    "periodo_que_entrou", "periodo_que_cursou", "tag_online", "periodo_que_fez_a_disciplina", "situacao_agrupada",
    "diff_nota", "exame_especial", *COUNT_COLUMNS, "coeficiente_semestral", "coeficiente_acumulado",
]


def attempt_features(attempts: DataFrame, register: DataFrame) -> DataFrame:
    """The per-attempt feature table of cleaned current attempts of accepted
    students: timeline, outcome group, margin, resit flag, term counts, term
    mean and running score."""
    rows = outcome_group(attempts)
    out, _ = timeline(rows, register, counts=COUNTS, mean=TermMean(), running=RunningScore())
    # The group follows from the outcome: named again here, it is not moved with the rows.
    out = resit_flag(pass_margin(outcome_group(out)))
    return out.select(*ATTEMPT_FEATURES)


def attempt_feature_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    attempts = current_attempts(spark, source_dir)
    return attempt_features(attempts, current_register(spark, source_dir))


def attempt_feature_table(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest both raw tables (writing their clean tables and quarantines) and
    write the attempt feature table built on them."""
    out_dir = out_dir or new_run_dir(spark, "attempt_feature_table")
    register = write_validated(validate_register(read_raw(spark, source_dir, "student_register")),
                               f"{out_dir}/register")
    attempts = write_validated(validate_attempts(read_raw(spark, source_dir, "course_attempts")),
                               f"{out_dir}/attempts")
    clean_register, _ = split_written(register, REGISTER_COLUMNS)
    clean_attempts, _ = split_written(attempts, ATTEMPT_COLUMNS)
    features = attempt_features(clean_attempts, clean_register)
    return write_table(features, f"{out_dir}/attempt_features")


SUMMARY_COLUMNS = [
    "mat_id", "periodo_que_fez_a_disciplina", "periodo_que_cursou", "online", "n_tentativas", *COUNT_COLUMNS,
    "coeficiente_semestral", "coeficiente_acumulado",
]


def term_summary(attempts: DataFrame, register: DataFrame) -> DataFrame:
    """One row per accepted student and attended term: the term table of the
    attempt feature table, with the term's attempt count and online flag."""
    rows = outcome_group(with_term_columns(attempts))
    table, _ = term_table(
        rows, S, T, counts=COUNTS, mean=TermMean(), running=RunningScore(), ordinal=O,
        extra={"n_tentativas": F.count(F.lit(1)), "online": F.max(F.col("tag_online") == "1")},
    )
    # Keep accepted students after aggregating: the term table is far smaller
    # than the rows, and a student's terms do not depend on other students.
    students = register.select(S).where(F.col(S).isNotNull())
    table = table.join(students, S, "left_semi")
    return table.select(
        S, O, T, F.coalesce("online", F.lit(False)).alias("online"), "n_tentativas", *COUNT_COLUMNS,
        F.col("_smax").alias("coeficiente_semestral"), "coeficiente_acumulado",
    )


def term_summary_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    attempts = current_attempts(spark, source_dir)
    return term_summary(attempts, current_register(spark, source_dir))


def student_term_summary(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the one-row-per-student-and-term summary."""
    out_dir = out_dir or new_run_dir(spark, "student_term_summary")
    return write_table(term_summary_plan(spark, source_dir), f"{out_dir}/student_terms")


def final_scores(summary: DataFrame) -> DataFrame:
    """Per student: terms attended, last term, running score after it and best
    term score."""
    last = F.max_by(F.struct(F.col(T).alias("t"), F.col("coeficiente_acumulado").alias("a")), F.col(O))
    return summary.groupBy(S).agg(
        F.max(O).cast("int").alias("n_periodos"),
        last.alias("_last"),
        F.max("coeficiente_semestral").alias("melhor_semestral"),
    ).select(S, "n_periodos", F.col("_last.t").alias("ultimo_periodo"), F.col("_last.a").alias("coeficiente_final"),
             "melhor_semestral")


def final_running_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each student's running score after their last attended term."""
    return final_scores(term_summary_plan(spark, source_dir))


def rank_within(df: DataFrame, groups: list[str], score: str, out: str = "posicao", digits: int = 9) -> DataFrame:
    """Competition rank (1, 1, 3) by ``score`` descending within ``groups``,
    plus the group size ``n_coorte``.

    Scores are compared at ``digits`` decimal places, so two averages that are
    equal but were summed in a different order still tie.  Students are first
    counted per (group, score); the rank is 1 + the number of students with a
    higher score, a running total over those counts computed by a
    range-partitioned scan, so a large group is never one task.  The result
    goes back with an equi-join on (group, score).  The scored rows are used
    twice (counted, then joined back), so they are checkpointed once into the
    session's shared folder rather than computed twice.
    """
    work_root(df.sparkSession)
    keyed = df.withColumn("_score", F.round(score, digits)).checkpoint(eager=True)
    per_score = keyed.groupBy(*groups, "_score").agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(per_score, groups, [F.desc("_score")], "_n", "_above")
    sizes = per_score.groupBy(*groups).agg(F.sum("_n").cast("long").alias("n_coorte"))
    ranked = ranked.join(sizes, list(groups), "inner").select(
        *groups, "_score", (F.col("_above") + 1).cast("int").alias(out), "n_coorte"
    )
    return keyed.join(ranked, [*groups, "_score"], "inner").drop("_score")


def scores_by_cohort(final: DataFrame, register: DataFrame) -> DataFrame:
    """Final scores with the student's programme and admission year."""
    scored = final.where(F.col("coeficiente_final").isNotNull()).select(S, "coeficiente_final")
    return scored.join(register.select(S, "cod_curso", "ano_de_admissao"), S, "inner")


def score_ranking(final: DataFrame, register: DataFrame) -> DataFrame:
    ranked = rank_within(scores_by_cohort(final, register), ["cod_curso", "ano_de_admissao"], "coeficiente_final")
    return ranked.select(S, "cod_curso", "ano_de_admissao", "coeficiente_final", "posicao", "n_coorte")


def cohort_score_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students ranked by final running score within programme and admission year."""
    register = current_register(spark, source_dir)
    final = final_scores(term_summary(current_attempts(spark, source_dir), register))
    return score_ranking(final, register)


def enem_cohort_score_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final running scores of students admitted before and from 2011, per programme."""
    register = current_register(spark, source_dir)
    final = final_scores(term_summary(current_attempts(spark, source_dir), register))
    scored = scores_by_cohort(final, register)
    coorte = F.when(F.col("ano_de_admissao") < academic.ENEM_START_YEAR, F.lit("before_enem")).otherwise(
        F.lit("after_enem")
    )
    return scored.groupBy("cod_curso", coorte.alias("coorte")).agg(
        F.count(F.lit(1)).alias("n_alunos"),
        F.avg("coeficiente_final").alias("media"),
        F.min("coeficiente_final").alias("minimo"),
        F.max("coeficiente_final").alias("maximo"),
    )


def nearby_city_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students born near the campus against the others: final score, overrun
    and age at admission."""
    students = student_feature_plan(spark, source_dir)
    final = final_running_score(spark, source_dir).select(S, "coeficiente_final")
    joined = students.join(final, S, "left")
    return joined.groupBy("regiao_proxima").agg(
        F.count(F.lit(1)).alias("n_alunos"),
        F.avg("coeficiente_final").alias("media_coeficiente"),
        F.count_if(F.col("flag_situacao") == "passou_do_tempo").alias("n_passou_do_tempo"),
        F.avg("idade_que_entrou").alias("media_idade"),
    )


def online_term_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grades and pass rates of remote-teaching terms against all other terms."""
    # Accepted attempts always have a term, so those of accepted students are the
    # feature table's rows; nothing here needs its per-term features.
    students = current_register(spark, source_dir).select(S)
    rows = outcome_group(with_term_columns(current_attempts(spark, source_dir))).join(students, S, "left_semi")
    g = F.col("situacao_agrupada")
    out = rows.groupBy(F.coalesce(F.col("tag_online") == "1", F.lit(False)).alias("online")).agg(
        F.count(F.lit(1)).alias("n_tentativas"),
        F.count_distinct(S).alias("n_alunos"),
        F.avg(F.when(~F.coalesce(g.isin(*academic.WITHDRAWN_OUTCOMES), F.lit(False)), F.col("media_final"))).alias(
            "media"),
        F.count_if(g == "APROVADO").alias("_ap"),
        F.count_if(g.isin("APROVADO", "REPROVADO")).alias("_ar"),
    )
    return out.select("online", "n_tentativas", "n_alunos", "media",
                      F.try_divide(F.col("_ap").cast("double"), F.col("_ar").cast("double")).alias("taxa_aprovacao"))


def course_timing_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per course, how students did who first took it before, at or after the point
    of their studies at which most students take it.

    Only the attempts of a student's first term with the course count."""
    rows = attempt_feature_plan(spark, source_dir).where(F.col("cod_disciplina").isNotNull())
    course, term = "cod_disciplina", "periodo_que_fez_a_disciplina"
    outcome = F.col("situacao_agrupada")
    terms = rows.groupBy(S, course, term).agg(
        F.max(F.coalesce(outcome == "APROVADO", F.lit(False))).alias("passed"),
        F.max(F.coalesce(outcome == "REPROVADO", F.lit(False))).alias("failed"),
    )
    first = terms.groupBy(S, course).agg(F.min(F.struct(term, "passed", "failed")).alias("f")).select(course, "f.*")
    # One row for each course and term ordinal, so the usual point needs no second look at students.
    counted = first.groupBy(course, term).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("passed").alias("passed"),
        F.count_if(F.col("failed") & ~F.col("passed")).alias("failed"),
    )
    usual = F.max(F.struct("n", (-F.col(term)).alias("t"))).over(Window.partitionBy(course))
    placed = counted.withColumn("periodo_usual", (-usual["t"]).cast("int"))
    moment = F.when(F.col(term) < F.col("periodo_usual"), "antes").when(F.col(term) > F.col("periodo_usual"), "depois")
    out = placed.groupBy(course, F.coalesce(moment, F.lit("no_usual")).alias("momento")).agg(
        F.first("periodo_usual").alias("periodo_usual"), F.sum("n").alias("n_alunos"),
        F.sum("passed").alias("n_aprovados"), F.sum("failed").alias("n_reprovados"),
    )
    decided = F.col("n_aprovados") + F.col("n_reprovados")
    return out.withColumn("taxa_aprovacao", F.try_divide(F.col("n_aprovados").cast("double"), decided))


def admission_factor_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per programme, how age, home town and entrance exam at admission go with the
    final running score (Pearson), over the students who have a value.

    A missing exam result is left out, not read as 0: the student did not sit it."""
    register = current_register(spark, source_dir)
    final = final_scores(term_summary(current_attempts(spark, source_dir), register))
    factors = ["idade_que_entrou", "regiao_proxima", "classificacao_vestibular", "pontuacao_vestibular"]
    students = nearby_city_flag(age_at_admission(register)).select(S, "cod_curso", *[F.col(f).cast("double") for f in factors])
    rows = students.join(final.where(F.col("coeficiente_final").isNotNull()).select(S, "coeficiente_final"), S)

    def correlation(factor: str) -> Column:
        known = F.abs(factor) < float("inf")  # false for NaN, which counts as larger
        x, y = F.when(known, F.col(factor)), F.when(known, F.col("coeficiente_final"))
        r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        bounded = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
        return F.struct(F.lit(factor).alias("fator"), F.count(x).alias("n_alunos"), bounded.alias("correlacao"))

    found = rows.groupBy("cod_curso").agg(F.array(*map(correlation, factors)).alias("all"))
    return found.select("cod_curso", F.inline("all")).where("n_alunos > 0")
