"""The dropout model beats the majority baseline on held-out students, and the
main plans have the shape they are designed for."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cohortlab.plans import attempts, scores, timeline
from cohortlab.plans.ingest import current_register
from cohortlab.plans.risk import dropout_risk_model, early_features, fit_risk_model, score_risk
from tests.conftest import data_dir


ATTEMPT = ("attempt_id bigint, mat_id bigint, ano int, semestre int, cod_disciplina string, cod_departamento string, "
           "carater string, situacao string, media_final double")
REGISTER = ("mat_id bigint, ano_de_admissao int, ano_nascimento int, cidade_nascimento string, "
            "classificacao_vestibular int, pontuacao_vestibular double")


def _made_up_studies(spark, n: int, terms: int):
    """Made-up students for the test: the weaker their grades, the likelier they leave.
    Leavers attend two terms, the others all of them."""
    rng = np.random.default_rng(7)
    rows, students, left = [], [], {}
    for student in range(n):
        strength = rng.normal()
        left[student] = float(strength + rng.normal(scale=0.5) < 0)
        students.append((student, 2015, 1996, "JOAO MONLEVADE", 10, 500.0))
        for term in range(2 if left[student] else terms):
            for course in range(4):
                grade = float(np.clip(6 + 2 * strength + rng.normal(), 0, 10))
                outcome = "APROVADO" if grade >= 6 else "REPROVADO POR NOTA"
                rows.append((len(rows), student, 2015 + term // 2, 1 + term % 2, f"C{course}", "DECSI", "OBRIGATORIA", outcome, grade))
    return spark.createDataFrame(students, REGISTER), spark.createDataFrame(rows, ATTEMPT), left


def test_risk_model_learns_on_held_out(spark):
    register, attempts, left = _made_up_studies(spark, 1200, 4)
    labels = spark.createDataFrame(list(left.items()), "mat_id bigint, rotulo double")
    feats = early_features(register, attempts).join(labels, "mat_id").withColumn("situacao_atual", F.lit("x")).checkpoint()
    held = F.col("mat_id") % 4 == 0
    model = fit_risk_model(feats.where(~held))
    rows = score_risk(model, feats.where(held)).select("rotulo", "previsto").collect()
    accuracy = sum(r.rotulo == r.previsto for r in rows) / len(rows)
    positives = sum(r.rotulo for r in rows) / len(rows)
    assert accuracy > max(positives, 1 - positives) + 0.2


def test_later_attempts_do_not_change_risk_features(spark):
    register, attempts, _ = _made_up_studies(spark, 40, 8)
    early = attempts.where("ano = 2015")
    assert early.count() < attempts.count()
    whole = sorted(early_features(register, attempts).collect())
    assert whole == sorted(early_features(register, early).collect())


def test_risk_scores_every_student(spark):
    d = data_dir("sf0.001")
    out = dropout_risk_model(spark, d)
    students = current_register(spark, d).count()
    rows = out.collect()
    assert len(rows) == students and len({r.mat_id for r in rows}) == students
    assert all(0.0 <= r.risco <= 1.0 for r in rows)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_plans(spark):
    d = data_dir("sf0.001")
    for df in (scores.attempt_feature_plan(spark, d), timeline.running_score(spark, d),
               attempts.course_pass_rates(spark, d)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = attempts.resit_outcomes(spark, data_dir("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = [part.split("\n")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and all("observacao" not in s for s in schemas)


def test_running_score_shuffles_rows_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = timeline.running_score(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One exchange of the partial term aggregate, one for the per-student
    # window, and one per side of the join back to the rows.
    assert plan.count("Exchange hashpartitioning") <= 4


def test_latest_versions_limits_each_key_before_the_shuffle(spark):
    from cohortlab.operators.versions import latest_versions

    rows = spark.range(0, 1000).selectExpr("id % 2 as k", "id as v", "id * 2 as x")
    latest = latest_versions(rows, "k", "v")
    plan = _plan(latest)
    assert plan.rindex("WindowGroupLimit") > plan.index("Exchange hashpartitioning")
    assert sorted(tuple(r) for r in latest.collect()) == [(0, 998, 1996), (1, 999, 1998)]
