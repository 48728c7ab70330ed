"""Hand-derived cases for the operators, on small tables built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cohortlab.operators.cleaning import (
    DuplicateColumnName,
    UnknownColumn,
    drop_columns,
    normalize_column_names,
    parse_timestamps,
)
from cohortlab.operators.cohorts import cohort_filter, cohort_report
from cohortlab.operators.features import (
    age_at_admission,
    completion_pct,
    duration_overrun_flag,
    fill_entrance_exam,
    nearby_city_flag,
    outcome_group,
    pass_margin,
    resit_flag,
)
from cohortlab.operators.terms import (
    DEPARTMENT_COUNTS,
    KIND_COUNTS,
    OUTCOME_COUNTS,
    RunningScore,
    TermMean,
    term_features,
    term_mean,
    term_outcome_counts,
    term_table,
)
from cohortlab.operators.timeline import term_gaps, term_ordinal, with_term_columns

# Running score: (active, term scores, expected running scores).
RUNNING_CASES = [
    (True, [7], [7]),
    (True, [8, 6, 7, 9], [8, 6, 6.5, 7.75]),
    (True, [8, 6, 0, 10], [8, 6, 6, 8]),
    (True, [8, 0, 6], [8, 8, 7]),
    (True, [0, 6, 8], [0, 6, 7]),
    (True, [0, 0, 8], [0, 0, 4]),
    (True, [None, 6, 8], [None, 6, 7]),
    (True, [None, 0, 8], [None, None, None]),
    (True, [8, None, 6], [8, None, None]),
    (True, [8, 6, None, 9], [8, 6, None, None]),
    (False, [8, 6, 0], [8, 7, 3.5]),
    (False, [0, None, 0], [0, None, None]),
]


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12)


def test_running_score_cases(spark):
    rows = []
    for sid, (active, scores, _) in enumerate(RUNNING_CASES):
        for i, s in enumerate(scores, start=1):
            rows.append((sid, i, None if s is None else float(s), "APROVADO" if active else "TRANCADO"))
    df = spark.createDataFrame(rows, "mat_id long, p int, coeficiente_semestral double, situacao string")
    out = term_features(df, "mat_id", "p", running=RunningScore(score="coeficiente_semestral"), how="inner")
    got = {(r.mat_id, r.p): r.coeficiente_acumulado for r in out.collect()}
    for sid, (_, _, expected) in enumerate(RUNNING_CASES):
        for i, e in enumerate(expected, start=1):
            assert _same(got[(sid, i)], None if e is None else float(e)), (sid, i, got[(sid, i)], e)


def test_running_score_options(spark):
    rows = [(1, 1, 8.0, "APROVADO"), (1, 2, 6.0, "APROVADO"), (1, 3, 7.0, "APROVADO"), (1, 4, 9.0, "APROVADO")]
    df = spark.createDataFrame(rows, "mat_id long, p int, coeficiente_semestral double, situacao string")
    spec = RunningScore(score="coeficiente_semestral", restart_at_second=False)
    out = term_features(df, "mat_id", "p", running=spec, how="inner").orderBy("p")
    assert [r.coeficiente_acumulado for r in out.collect()] == [8.0, 7.0, 7.0, 8.0]
    rows = [(1, 1, 8.0, "APROVADO"), (1, 2, None, "APROVADO"), (1, 3, 6.0, "APROVADO")]
    df = spark.createDataFrame(rows, "mat_id long, p int, coeficiente_semestral double, situacao string")
    spec = RunningScore(score="coeficiente_semestral", skip_nulls=True)
    out = term_features(df, "mat_id", "p", running=spec, how="inner").orderBy("p")
    assert [r.coeficiente_acumulado for r in out.collect()] == [8.0, 8.0, 7.0]


TERM_MEAN_CASES = [
    (["APROVADO", "APROVADO", "TRANCADO"], [8, 6, 1], [7, 7, 7]),
    (["APROVADO", "REPROVADO POR FALTA"], [8, 0], [4, 0]),
    (["TRANCADO", "CANCELADO"], [None, 0], [None, 0]),
    ([None, "APROVADO"], [4, 8], [6, 6]),
    (["APROVADO", "APROVADO"], [None, 8], [8, 8]),
    (["APROVADO", "APROVADO"], [float("nan"), 8], [8, 8]),
]


def test_term_mean_cases(spark):
    rows = []
    for sid, (outcomes, grades, _) in enumerate(TERM_MEAN_CASES):
        for k, (o, g) in enumerate(zip(outcomes, grades)):
            rows.append((sid, k, 1, o, None if g is None else float(g)))
    rows.append((None, 0, 1, "APROVADO", 5.0))
    rows.append((None, 1, 1, "APROVADO", 0.0))
    df = spark.createDataFrame(rows, "mat_id long, k int, p int, situacao string, media_final double")
    got = {(r.mat_id, r.k): r.coeficiente_semestral for r in term_mean(df, period="p").collect()}
    for sid, (_, _, expected) in enumerate(TERM_MEAN_CASES):
        for k, e in enumerate(expected):
            assert _same(got[(sid, k)], None if e is None else float(e)), (sid, k)
    assert got[(None, 0)] is None and got[(None, 1)] == 0.0


TIMELINE_CASES = [
    ([(2012, 1), (2012, 1), (2016, 2)], [2012.1, 2012.1, 2016.2], [None, None, None], [1, 1, 2]),
    ([(2020, 2), (2020, 3), (2021, 1), (2021, 2)], [2020.2, 2020.2, 2021.1, 2021.2], [None, "1", "1", "1"], [1, 1, 2, 3]),
    ([(2011, 3), (2014, 3), (2018, 4), (2019, 4)], [2011.2, 2014.2, 2018.2, 2019.2], [None] * 4, [1, 2, 3, 4]),
    ([(2015, 2), (2015, 3)], [2015.2, 2015.3], [None, None], [1, 2]),
]


def test_timeline_cases(spark):
    rows = []
    for sid, (terms, *_rest) in enumerate(TIMELINE_CASES):
        for k, (y, s) in enumerate(terms):
            rows.append((sid, k, y, s))
    rows += [(None, 0, 2020, 1), (99, 0, None, 1), (99, 1, 2019, 2)]
    df = spark.createDataFrame(rows, "mat_id long, k int, ano int, semestre int")
    out = term_ordinal(with_term_columns(df))
    got = {(r.mat_id, r.k): r for r in out.collect()}
    for sid, (_, folded, tags, ordinals) in enumerate(TIMELINE_CASES):
        for k in range(len(folded)):
            r = got[(sid, k)]
            assert (r.periodo_que_cursou, r.tag_online, r.periodo_que_fez_a_disciplina) == (folded[k], tags[k], ordinals[k])
    assert got[(None, 0)].periodo_que_fez_a_disciplina is None
    assert got[(99, 0)].periodo_que_fez_a_disciplina is None
    assert got[(99, 1)].periodo_que_fez_a_disciplina == 1


def test_term_outcome_counts_cases(spark):
    rows = [
        (1, 1, "APROVADO", "A"), (1, 1, "APROVADO", "A"), (1, 1, "TRANCADO", "B"),
        (2, 1, None, "A"), (2, 1, None, "B"),
        (3, 1, "REPROVADO", None),
        (None, 1, "APROVADO", "A"),
    ]
    df = spark.createDataFrame(rows, "mat_id long, p int, situacao_agrupada string, cod_disciplina string")
    cols = ["qnt_de_disciplinas_ap_no_periodo", "qnt_de_disciplinas_rp_no_periodo",
            "qnt_de_disciplinas_tr_no_periodo", "qnt_de_disciplinas_ca_no_periodo"]
    out = term_outcome_counts(df, period="p")
    got = {}
    for r in out.collect():
        got.setdefault(r.mat_id, set()).add(tuple(r[c] for c in cols))
    assert got[1] == {(2, 0, 1, 0)}
    assert got[2] == {(None, None, None, None)}
    assert got[3] == {(0, 0, 0, 0)}
    assert got[None] == {(None, None, None, None)}
    filled = term_outcome_counts(df, period="p", fill_unmatched=True).where("mat_id = 2").collect()
    assert {tuple(r[c] for c in cols) for r in filled} == {(0, 0, 0, 0)}
    assert out.count() == df.count()


def test_term_counts_are_shuffled_in_few_columns(spark, capsys):
    schema = "mat_id long, p int, cod_disciplina string, situacao string, situacao_agrupada string, cod_departamento string, carater string, media_final double"
    (dept, dept_out), (other, other_out) = list(DEPARTMENT_COUNTS.columns.items())[:2]
    rows = [(1, 1, "C", None, None, dept, None, 5.0)] * 3 + [(1, 1, "C", None, None, other, None, 7.0)] * 2 + [(1, 1, None, None, None, other, None, None)]
    counts = (OUTCOME_COUNTS, DEPARTMENT_COUNTS, KIND_COUNTS)
    table, _ = term_table(spark.createDataFrame(rows, schema), "mat_id", "p", counts, TermMean(), RunningScore())
    got = table.first()
    assert (got[dept_out], got[other_out]) == (3, 2)
    assert all(got[c] is None for c in [*OUTCOME_COUNTS.columns.values(), *KIND_COUNTS.columns.values()])
    table.explain()
    partial = next(x for x in capsys.readouterr().out.splitlines() if "functions=[partial_" in x)
    assert partial.count("partial_") <= 8


def test_completion_pct_cases(spark):
    rows = [(1, 1800.0, 3600.0), (2, 4500.0, 3600.0), (3, None, 3600.0), (4, 10.0, None), (5, 0.0, 0.0),
            (6, 10.0, 0.0), (7, float("nan"), 3600.0)]
    df = spark.createDataFrame(rows, "mat_id long, carga_horaria_cursada double, carga_horaria_curso double")
    out = {r.mat_id: (r.pct_cursado, r.infinito) for r in completion_pct(df, infinite_flag="infinito").collect()}
    assert out == {1: (50.0, False), 2: (125.0, False), 3: (0.0, False), 4: (0.0, False), 5: (0.0, False),
                   6: (float("inf"), True), 7: (0.0, False)}
    assert "carga_horaria_curso" not in completion_pct(df).columns
    capped = completion_pct(df, on_zero=0.0).where("mat_id = 6").first()
    assert capped.pct_cursado == 0.0


def test_cohort_report_cases(spark):
    rows = [(1, "SJM", "A", 2009), (2, "SJM", "A", 2010), (3, "SJM", "A", 2011), (4, "PJM", "B", 2012),
            (5, "PJM", "B", 2013), (6, "PJM", None, 2012), (7, "SJM", "A", None)]
    df = spark.createDataFrame(rows, "mat_id long, cod_curso string, descricao_situacao_aluno string, "
                                     "ano_de_admissao int")
    got = {(r.cod_curso, r.descricao_situacao_aluno): tuple(r)[2:] for r in cohort_report(df).collect()}
    assert got == {
        ("SJM", "A"): (2, 1, 200.0, 50.0),
        ("PJM", "B"): (0, 2, 0.0, 100.0),
        ("total", None): (2, 3, 200.0, 150.0),
    }
    assert sorted(r.mat_id for r in cohort_filter(df).collect()) == [3, 4, 5, 6]
    by_rows = {(r.cod_curso, r.descricao_situacao_aluno): r.pct_after
               for r in cohort_report(df, denominator="rows").collect()}
    assert by_rows[("total", None)] == 100.0


def test_cohort_report_empty(spark):
    df = spark.createDataFrame([], "mat_id long, cod_curso string, descricao_situacao_aluno string, ano_de_admissao int")
    rows = cohort_report(df).collect()
    assert [(r.cod_curso, r.before_enem, r.after_enem, r.pct_before) for r in rows] == [("total", 0, 0, None)]


def test_normalize_and_drop(spark):
    df = spark.createDataFrame([(1, "x", 2012)], "`MAT.ID` long, `Nome Aluno` string, `Ano.De.Admissao` int")
    assert normalize_column_names(df).columns == ["mat_id", "nome aluno", "ano_de_admissao"]
    clash = spark.createDataFrame([(1, 2)], "`a.b` int, `A_B` int")
    with pytest.raises(DuplicateColumnName):
        normalize_column_names(clash)
    assert drop_columns(df, ["Nome Aluno"]).columns == ["MAT.ID", "Ano.De.Admissao"]
    with pytest.raises(UnknownColumn):
        drop_columns(df, ["nope"])


def test_parse_timestamps(spark):
    df = spark.createDataFrame([("2020-03-01",), ("03/04/2020",), (None,), ("1988-03-03 10:00:00",)], "d string")
    got = [r.d for r in parse_timestamps(df, ["d"]).collect()]
    assert got == [dt.datetime(2020, 3, 1), dt.datetime(2020, 3, 4), None, dt.datetime(1988, 3, 3, 10)]
    bad = spark.createDataFrame([("abc",)], "d string")
    with pytest.raises(Exception):
        parse_timestamps(bad, ["d"]).collect()
    assert parse_timestamps(bad, ["d"], errors="null").first().d is None


def test_student_row_features(spark):
    df = spark.createDataFrame(
        [(1, "SJM", 8, "ITABIRA", None, 71.5, 2012, 1994), (2, "PJM", 10, "Itabira", 3, None, 2012, None),
         (3, "SJM", 9, "NOVA ERA", None, float("nan"), 2010, 1990), (4, "XJM", 1, None, 1, 1.0, 2011, 1993),
         (5, "SJM", None, "SAO DOMINGOS DO PRATANOVA ERA", 2, 2.0, 2011, 1993)],
        "mat_id long, cod_curso string, max_n_periodos int, cidade_nascimento string, "
        "classificacao_vestibular int, pontuacao_vestibular double, ano_de_admissao int, ano_nascimento int",
    )
    flags = {r.mat_id: (r.n_semestres_total_curso, r.flag_situacao) for r in duration_overrun_flag(df).collect()}
    assert flags == {1: (8, "no_tempo"), 2: (10, "no_tempo"), 3: (8, "passou_do_tempo"), 4: (None, None),
                     5: (8, None)}
    near = {r.mat_id: (r.regiao_proxima, r.cidade_nascimento) for r in nearby_city_flag(df).collect()}
    assert near[1] == (1, "ITABIRA") and near[2] == (0, "Itabira") and near[3] == (0, "NOVA ERA")
    assert near[4] == (0, "JOAO MONLEVADE") and near[5] == (1, "SAO DOMINGOS DO PRATANOVA ERA")
    assert nearby_city_flag(df, fill_first=True).where("mat_id = 4").first().regiao_proxima == 1
    filled = {r.mat_id: (r.classificacao_vestibular, r.pontuacao_vestibular) for r in fill_entrance_exam(df).collect()}
    assert filled[1] == (0, 71.5) and filled[2] == (3, 0.0) and filled[3] == (0, 0.0)
    ages = {r.mat_id: r.idade_que_entrou for r in age_at_admission(df).collect()}
    assert ages[1] == 18 and ages[2] is None


def test_attempt_row_features(spark):
    df = spark.createDataFrame(
        [(1, "APROVADO", 7.5, 5.5), (2, "TRANCADO", 7.5, 0.0), (3, None, 4.0, None), (4, "REPROVADO", 3.0, None),
         (5, "REPROVADO POR FALTA", float("nan"), float("nan"))],
        "k int, situacao string, media_final double, exame_especial double",
    )
    groups = {r.k: r.situacao_agrupada for r in outcome_group(df).collect()}
    assert groups == {1: "APROVADO", 2: "TRANCADO", 3: None, 4: None, 5: "REPROVADO"}
    margins = {r.k: r.diff_nota for r in pass_margin(df).collect()}
    assert margins == {1: 1.5, 2: None, 3: -2.0, 4: -3.0, 5: None}
    resits = {r.k: r.exame_especial for r in resit_flag(df).collect()}
    assert resits == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0}
    assert {r.exame_especial for r in resit_flag(resit_flag(df)).collect()} == {1}


def test_term_gaps_cases(spark):
    rows = [
        # student 1: 2015.1, 2015.2 (twice), 2015.3 (same slot as 2015.2), then 2017.1 (skips 2016.1, 2016.2)
        (1, 2015, 1), (1, 2015, 2), (1, 2015, 2), (1, 2015, 3), (1, 2017, 1),
        # student 2: one term only
        (2, 2020, 2),
        # student 3: 2010.2, 2011.2 (skips 2011.1), 2013.1 (skips 2012.1, 2012.2)
        (3, 2011, 2), (3, 2010, 2), (3, 2013, 1),
        # rows without a student or a term are ignored
        (None, 2015, 1), (4, None, 1), (4, 2016, None),
    ]
    df = spark.createDataFrame(rows, "mat_id long, ano int, semestre_ajustado int")
    got = {r["mat_id"]: r.asDict() for r in term_gaps(df).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1]["n_periodos"], got[1]["n_interrupcoes"], got[1]["semestres_sem_matricula"],
            got[1]["maior_interrupcao"]) == (4, 1, 2, 2)
    assert (got[1]["primeiro_periodo"], got[1]["ultimo_periodo"]) == (2015.1, 2017.1)
    assert (got[2]["n_periodos"], got[2]["n_interrupcoes"], got[2]["semestres_sem_matricula"]) == (1, 0, 0)
    assert (got[3]["n_interrupcoes"], got[3]["semestres_sem_matricula"], got[3]["maior_interrupcao"]) == (2, 3, 2)
