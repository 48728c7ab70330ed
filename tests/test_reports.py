"""Profiling and approximate reports against brute-force versions computed
here with pandas, and their error bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlab.operators.profiling import duplicate_report, null_report, quality_scorecard
from cohortlab.plans import approx, quality
from cohortlab.plans.ingest import current_attempts
from cohortlab.plans.students import attended_terms
from cohortlab.sources import read_raw
from tests.conftest import data_dir

NUMERIC = ("int32", "int64", "float64", "bool", "Int32", "Int64", "boolean", "Float64")


def brute_duplicates(pdf: pd.DataFrame) -> dict[str, float]:
    key = pdf.astype(str).agg("\x1f".join, axis=1)
    dups = pdf[key.duplicated(keep=False)]
    out = {}
    for c in pdf.columns:
        if str(pdf[c].dtype) in NUMERIC:
            total = pd.to_numeric(dups[c], errors="coerce").astype(float).sum(skipna=True)
            if total > 0:
                out[c] = total
    return out


@pytest.mark.parametrize("table", ["student_register", "course_attempts", "status_events"])
def test_duplicate_report_matches_brute_force(spark, table):
    df = read_raw(spark, data_dir("odd"), table)
    pdf = pd.read_parquet(f"{data_dir('odd')}/{table}.parquet")
    got = {r.colunas: r.n_duplicados for r in duplicate_report(df, table).collect()}
    want = brute_duplicates(pdf)
    assert got.keys() == want.keys()
    for c in want:
        assert math.isclose(got[c], want[c], rel_tol=1e-9)


def test_only_rows_that_may_repeat_are_grouped_whole(spark, capsys):
    frame = spark.createDataFrame([(1, 0.0, "a"), (1, -0.0, "a"), (2, None, "b"), (2, None, "b"), (3, 1.0, "c")], "n long, x double, s string")
    found = duplicate_report(frame)
    found.explain()
    assert "LeftSemi" in capsys.readouterr().out
    assert [tuple(r) for r in found.collect()] == [("n", 6.0, 4)]


def test_duplicate_report_small(spark):
    df = spark.createDataFrame([(5, 0), (5, 0), (7, 1)], "a int, b int")
    assert [(r.colunas, r.n_duplicados, r.linhas) for r in duplicate_report(df).collect()] == [("a", 10.0, 2)]
    assert duplicate_report(spark.createDataFrame([(1,), (2,)], "a int")).count() == 0


@pytest.mark.parametrize("table", ["student_register", "course_attempts", "status_events"])
def test_null_report_matches_brute_force(spark, table):
    df = read_raw(spark, data_dir("odd"), table)
    pdf = pd.read_parquet(f"{data_dir('odd')}/{table}.parquet")
    want = {}
    for c in pdf.columns:
        nulls = int(pdf[c].isna().sum())
        pct = (nulls / len(pdf)) * 100
        if pct > 5:
            want[c] = (nulls, pct)
    got = {r.colunas: (r.nulls, r.pct_null) for r in null_report(df, 5.0).collect()}
    assert got.keys() == want.keys()
    for c in want:
        assert got[c][0] == want[c][0] and math.isclose(got[c][1], want[c][1])


def test_null_report_boundaries(spark):
    df = spark.createDataFrame([(1,), (None,), (3,), (4,)], "a int")
    assert null_report(df, 24.9).count() == 1
    assert null_report(df, 25.0).count() == 0
    assert null_report(spark.createDataFrame([], "a int"), 0.0).count() == 0


def test_scorecard_small(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, None)], "k int, v string")
    r = quality_scorecard(df, "t").first()
    assert (r.n_linhas, r.n_distintas, r.n_chaves, r.n_chaves_repetidas, r.n_colunas_com_nulo) == (4, 3, 2, 1, 1)


def test_normalize_column_names_lists_every_column(spark):
    out = quality.normalize_column_names(spark, data_dir("sf0.001")).collect()
    assert len(out) == 14 + 12 + 7 + 6 + 5
    assert all(r.coluna_nova == r.coluna_original.replace(".", "_").lower() for r in out)


def test_terms_and_attempts_are_counted_without_copying_rows(spark, capsys):
    rows = [(1, 10, 2015, 1), (1, 10, 2015, 2), (1, 11, 2015, 2), (2, 12, 2016, 1), (2, 13, None, 1), (None, 14, 2016, 1)]
    found = attended_terms(spark.createDataFrame(rows, "mat_id long, attempt_id long, ano int, semestre int"))
    found.explain()
    assert "Expand" not in capsys.readouterr().out
    assert sorted(tuple(r) for r in found.collect()) == [(1, 2, 2015.1, 2015.2, 2), (2, 1, 2016.1, 2016.1, 1)]


def test_approx_distinct_within_bounds(spark):
    d = data_dir("odd")
    est = {r.cod_disciplina: r for r in approx.approx_distinct_students_per_course(spark, d).collect()}
    raw = read_raw(spark, d, "course_attempts").where("cod_disciplina IS NOT NULL AND mat_id IS NOT NULL")
    exact = {r.cod_disciplina: r for r in raw.groupBy("cod_disciplina").agg(
        F.count_distinct("mat_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[c].n_alunos_estimado - exact[c].n) / exact[c].n for c in exact]
    assert all(est[c].n_postagens == exact[c].rows for c in exact)
    assert np.mean([e <= 0.05 for e in errors]) >= 0.95 and max(errors) <= 0.10


def test_approx_quantiles_within_bounds(spark):
    d = data_dir("odd")
    got = approx.approx_grade_quantiles_by_course(spark, d).collect()
    cur = current_attempts(spark, d).where("cod_disciplina IS NOT NULL AND media_final IS NOT NULL")
    grades = cur.select("cod_disciplina", "media_final").toPandas().groupby("cod_disciplina")["media_final"]
    groups = {k: np.sort(v.to_numpy()) for k, v in grades}
    assert {r.cod_disciplina for r in got} == set(groups)
    for r in got:
        g = groups[r.cod_disciplina]
        n = len(g)
        assert r.n == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v in set(g)
            rank = np.searchsorted(g, v, side="right")
            assert abs(rank - q * n) <= max(1, 0.01 * n) + (rank - np.searchsorted(g, v, side="left"))
