"""Pass rates by chance, over time and in the cube, against plain versions."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators.breaks import TIE, best_cuts, segment_cost
from cohortlab.operators.redraws import redrawn_sums, times_taken
from cohortlab.plans import rates
from cohortlab.plans.ingest import current_attempts, current_register
from tests.conftest import data_dir


def cheapest(passed, failed, per_cut=15.0):
    """Every way to cut, fewest cuts and earliest first."""
    n, best = len(passed), None
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            ends = [0, *cuts, n]
            cost = per_cut * k + sum(segment_cost(sum(passed[a:b]), sum(failed[a:b])) for a, b in zip(ends, ends[1:]))
            if best is None or cost < best[0] - TIE:
                best = cost, cuts
    return best[1]


def test_cuts_equal_trying_all():
    rng = random.Random(1)
    for _ in range(150):
        n = rng.randint(1, 9)
        shares = [rng.choice((0.1, 0.5, 0.9, 1.0))] * n if rng.random() < 0.3 else [rng.choice((0.0, 0.2, 0.9)) for _ in range(n)]
        size = rng.choice((3, 20, 90))
        passed = [sum(rng.random() < s for _ in range(size)) for s in shares]
        failed = [size - p for p in passed]
        assert best_cuts(passed, failed) == cheapest(passed, failed) == best_cuts(failed, passed)
    assert best_cuts([80] * 10 + [40] * 12, [20] * 10 + [60] * 12) == (10,)
    assert best_cuts([50] * 30, [50] * 30) == ()


def test_breaks_of_the_tables(spark):
    rows = rates.pass_rate_breaks(spark, data_dir("odd"), per_cut=2.0).toPandas().sort_values(["cod_disciplina", "inicio"])
    assert (rows.inicio <= rows.fim).all() and rows.groupby("cod_disciplina").size().max() > 1
    for _, course in rows.groupby("cod_disciplina"):
        assert (course.fim.values[:-1] < course.inicio.values[1:]).all()
        assert np.isnan(course.mudanca.iloc[0]) and course.mudanca.values[1:] == pytest.approx(np.diff(course.taxa.values))


def test_redraws(spark):
    taken = times_taken(np.arange(20_000), 40)
    assert (taken[:, 0] == 1).all() and abs(taken[:, 1:].mean() - 1) < 0.01 and abs(taken[:, 1:].var() - 1) < 0.02
    assert abs(np.corrcoef(taken[:, 1:5].T) - np.eye(4)).max() < 0.03

    rng = random.Random(2)
    rows = [(rng.choice("abc"), rng.randrange(200), rng.randrange(5), 1) for _ in range(3000)]
    frame = spark.createDataFrame(rows, "item string, person long, x int, n int")
    weights, want = times_taken(np.arange(200), 6), {}
    for item, person, x, n in rows:
        want[item] = want.get(item, 0) + np.outer(weights[person], (x, n))
    for held in (1, 100):
        got = redrawn_sums(frame.repartition(3), "item", "person", ["x", "n"], redraws=6, held=held).collect()
        assert len(got) == 21 and all((r.x, r.n) == tuple(want[r.item][r.redraw]) for r in got)
    assert redrawn_sums(frame.where("false"), "item", "person", ["n"]).count() == 0


def test_students_are_redrawn_once(spark, capsys):
    rates.pass_rate_intervals(spark, data_dir("sf0.001"), redraws=5).explain()
    assert "MapInArrow" not in capsys.readouterr().out


def test_redraws_of_huge_values_are_exact(spark):
    for x in (1 << 20, (1 << 45) + 1, (1 << 58) + 1):
        got = redrawn_sums(spark.createDataFrame([("a", 7, x)], "item string, person long, x long"), "item", "person", ["x"], redraws=4)
        taken = times_taken(np.array([7]), 4)[0]
        assert {r.redraw: r.x for r in got.collect()} == {k: int(t) * x for k, t in enumerate(taken)}


def test_limits_hold_what_they_say(spark):
    """At most 5 % of independent redraws lie beyond either limit, and at least 1 % at or beyond it."""
    source = data_dir("odd")
    found = {r.cod_disciplina: r for r in rates.pass_rate_intervals(spark, source).collect()}
    rows = current_attempts(spark, source).where("cod_disciplina is not null").toPandas()
    rows = rows[rows.situacao.isin(["APROVADO", "REPROVADO POR NOTA", "REPROVADO POR FALTA", "REPROVADO NOTA E FALTA"])]
    assert set(found) == set(rows.cod_disciplina)
    courses, students = (np.unique(rows[c], return_inverse=True) for c in ("cod_disciplina", "mat_id"))
    n, passed = np.zeros((2, len(students[0]), len(courses[0])))
    np.add.at(n, (students[1], courses[1]), 1)
    np.add.at(passed, (students[1], courses[1]), rows.situacao == "APROVADO")
    draws = np.random.default_rng(8).multinomial(len(n), np.full(len(n), 1 / len(n)), 4000)
    with np.errstate(invalid="ignore"):
        apart = (draws @ passed) / (draws @ n) - ((draws @ passed).sum(1) / (draws @ n).sum(1))[:, None]
    wrong = 0
    for k, course in enumerate(courses[0]):
        r, seen = found[course], apart[~np.isnan(apart[:, k]), k]
        assert r.n_alunos == (n[:, k] > 0).sum() and r.taxa == pytest.approx(passed[:, k].sum() / n[:, k].sum())
        low, high = r.limite_inferior, r.limite_superior
        wrong += not ((seen < low - 1e-12).mean() <= 0.05 and (seen <= low + 1e-12).mean() >= 0.01)
        wrong += not ((seen > high + 1e-12).mean() <= 0.05 and (seen >= high - 1e-12).mean() >= 0.01)
        assert r.alem_do_acaso == (None if r.n_alunos < 30 else low > 0 or high < 0)
    assert wrong <= 0.01 * len(found)


def test_cube_from_parts_added_one_by_one(spark, tmp_path):
    source = data_dir("odd")
    attempts, register = current_attempts(spark, source), current_register(spark, source)
    for k in range(3):
        rates.add_cube_parts(attempts.where(F.pmod("attempt_id", F.lit(3)) == k), register, str(tmp_path / "parts"))
    key = ["nivel", *rates.CUBE]
    added = {tuple(r[c] for c in key): r for r in rates.read_cube(spark, str(tmp_path / "parts")).collect()}
    at_once = {tuple(r[c] for c in key): r for r in rates.pass_rate_cube(spark, source).collect()}
    assert added.keys() == at_once.keys()
    assert all(added[k][5:9] == at_once[k][5:9] for k in added)

    rows = attempts.join(register.select("mat_id", "cod_curso"), "mat_id", "left").selectExpr(
        "cod_curso", "cod_departamento", "cod_disciplina", "mat_id", "situacao = 'APROVADO' as ok"
    ).toPandas().astype(object)
    rows = rows.where(rows.notna(), None)
    for drop, level in ((["cod_curso", "cod_departamento", "cod_disciplina"], 1), (["cod_departamento"], 11), ([], 15)):
        groups: dict[tuple, list] = {}
        for r in rows.to_dict("records"):
            groups.setdefault(tuple(r[c] for c in drop), []).append(r)
        found = {tuple(r[c] for c in drop): r for k, r in added.items() if k[0] == level}
        assert found.keys() == groups.keys()
        for k, members in groups.items():
            assert found[k].n_tentativas == len(members) and found[k].n_aprovados == sum(r["ok"] is True for r in members)
            students = len({r["mat_id"] for r in members})
            assert abs(found[k].n_alunos_estimado - students) <= 0.1 * students
