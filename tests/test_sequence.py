"""Neighbours in (key, order) sequence match a per-key brute force, also when
one key holds most rows and is split across partitions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cohortlab.operators.sequence import with_neighbours


def test_neighbours_with_a_hot_key(spark):
    rng = np.random.default_rng(3)
    n = 5000
    keys = np.where(rng.random(n) < 0.7, 1, rng.integers(2, 60, n))
    pdf = pd.DataFrame({"k": keys.astype("int64"), "t": rng.permutation(n).astype("int64"),
                        "v": rng.integers(0, 5, n).astype("int64")})
    df = spark.createDataFrame(pdf)
    rows = with_neighbours(df, "k", ["t"], ["v", "t"], partitions=16).collect()
    got = {r["t"]: (None if r["_prev"] is None else r["_prev"]["t"], None if r["_next"] is None else r["_next"]["t"])
           for r in rows}
    want = {}
    for _, g in pdf.sort_values(["k", "t"]).groupby("k"):
        ts = list(g["t"])
        for i, t in enumerate(ts):
            want[t] = (ts[i - 1] if i > 0 else None, ts[i + 1] if i + 1 < len(ts) else None)
    assert len(rows) == n and got == want


def test_running_totals_with_a_hot_group(spark):
    from pyspark.sql import functions as F

    from cohortlab.operators.sequence import running_totals

    rng = np.random.default_rng(5)
    n = 4000
    groups = np.where(rng.random(n) < 0.6, 0, rng.integers(1, 30, n))
    pdf = pd.DataFrame({"g": groups.astype("int64"), "s": rng.permutation(n).astype("float64"),
                        "c": rng.integers(1, 4, n).astype("int64")})
    rows = running_totals(spark.createDataFrame(pdf), ["g"], [F.desc("s")], "c", "above", partitions=16).collect()
    got = {r["s"]: r["above"] for r in rows}
    want = {}
    for _, g in pdf.sort_values(["g", "s"], ascending=[True, False]).groupby("g"):
        acc = 0
        for s, c in zip(g["s"], g["c"]):
            want[s] = acc
            acc += c
    assert len(rows) == n and got == want


def test_status_at_year_starts_matches_as_of_brute_force(spark):
    import datetime as dt

    from cohortlab.operators.status import status_at_year_starts, status_intervals

    rng = np.random.default_rng(11)
    n = 3000
    # Student 1 holds about a third of the events; some events fall exactly on
    # 1 January and some share their effective time with another event.
    students = np.where(rng.random(n) < 0.35, 1, rng.integers(2, 80, n)).astype("int64")
    base = dt.datetime(2009, 1, 1)
    days = rng.integers(0, 15 * 365, n)
    eff = [base + dt.timedelta(days=int(d), hours=int(h)) for d, h in zip(days, rng.integers(0, 24, n))]
    for i in rng.choice(n, 200, replace=False):
        eff[i] = dt.datetime(int(rng.integers(2010, 2024)), 1, 1)
    for i in rng.choice(n - 1, 100, replace=False):
        eff[i + 1] = eff[i]
    statuses = np.array(["ATIVO", "TRANCADO", "FORMADO", "DESISTENTE"])[rng.integers(0, 4, n)]
    pdf = pd.DataFrame({
        "event_id": np.arange(n, dtype="int64"), "mat_id": students, "situacao_nova": statuses,
        "vigente_desde": eff, "recebido_em": [e + dt.timedelta(days=int(x)) for e, x in zip(eff, rng.integers(0, 3, n))],
    })
    events = spark.createDataFrame(pdf).withColumns({
        "vigente_desde": F.col("vigente_desde").cast("timestamp_ntz"),
        "recebido_em": F.col("recebido_em").cast("timestamp_ntz"),
    })
    adm = pd.DataFrame({"mat_id": np.arange(1, 80, dtype="int64"),
                        "ano_de_admissao": rng.integers(2008, 2022, 79).astype("int32")})
    got = status_at_year_starts(status_intervals(events), spark.createDataFrame(adm), years=10, last_year=2024)
    got = {(r["mat_id"], r["k"]): r["situacao"] for r in got.collect()}
    want = {}
    ordered = pdf.sort_values(["vigente_desde", "recebido_em", "event_id"])
    for _, s in adm.iterrows():
        mine = ordered[ordered["mat_id"] == s["mat_id"]]
        for k in range(1, 11):
            if s["ano_de_admissao"] + k > 2024:
                break
            at = dt.datetime(int(s["ano_de_admissao"]) + k, 1, 1)
            before = mine[mine["vigente_desde"] <= at]
            if len(before):
                want[(int(s["mat_id"]), k)] = before.iloc[-1]["situacao_nova"]
    assert got == want
