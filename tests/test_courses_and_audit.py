"""Hand-made cases for course requirements and attempt corrections."""

from __future__ import annotations

import re
from datetime import datetime

from cohortlab.plans.audit import corrections
from cohortlab.plans.courses import all_requirements, course_blocking_impact, next_term_demand
from tests.conftest import data_dir


def test_requirements_follow_long_chains_and_cycles(spark):
    chain = [(f"c{k + 1}", f"c{k}") for k in range(9)]
    pairs = [*chain, chain[0], ("x", "y"), ("y", "x"), ("s", "s")]
    found = all_requirements(spark.createDataFrame(pairs, "cod_disciplina string, cod_requisito string")).collect()
    want = {(f"c{a}", f"c{b}") for a in range(10) for b in range(a)} | {(a, b) for a in "xy" for b in "xy"} | {("s", "s")}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_no_requirements(spark):
    assert all_requirements(spark.createDataFrame([], "cod_disciplina string, cod_requisito string")).count() == 0


def test_corrections_of_one_attempt(spark):
    # One attempt with many postings (made up for the test), the second of them delivered twice.
    posted = [(" aprovado", 7.0), ("APROVADO", 7.0), ("APROVADO", 7.0), ("TRANCADO", None), ("", float("nan")), ("Aprovado", 6.0)]
    days = [1, 2, 2, 3, 4, 5]
    rows = [(1, 9, "C", s, m, datetime(2020, 1, d)) for (s, m), d in zip(posted, days)] + [(2, 9, "C", "APROVADO", 8.0, datetime(2020, 1, 1))]
    schema = "attempt_id long, mat_id long, cod_disciplina string, situacao string, media_final double, lancado_em timestamp_ntz"
    found = corrections(spark.createDataFrame(rows, schema)).orderBy("lancado_em").collect()
    assert [(r.lancado_antes.day, r.lancado_em.day, r.mudanca) for r in found] == [
        (1, 2, "nenhuma"), (2, 3, "perdeu_aprovacao"), (3, 4, "outra"), (4, 5, "aprovou"),
    ]
    assert found[2].situacao_depois is None and found[2].media_depois is None


def test_blocked_students_are_grouped_once(spark, capsys):
    course_blocking_impact(spark, data_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "array_intersect" in plan and not re.search(r"hashpartitioning\(mat_id#\d+L?, cod_", plan)


def test_demand_joins_no_students_with_themselves(spark, capsys):
    next_term_demand(spark, data_dir("sf0.001")).explain()
    assert not re.search(r"Join \[mat_id#\d+L?, cod_", capsys.readouterr().out)
