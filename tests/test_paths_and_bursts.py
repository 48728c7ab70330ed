"""Frequent course paths against trying all, and bursts over restarts and late postings."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from cohortlab.plans.courses import frequent_paths
from cohortlab.sources import RAW_SCHEMAS, read_raw
from cohortlab.streaming import bursts as burst_streams
from cohortlab.streaming.bursts import append_batch, late_postings, posting_bursts, run_burst_stream
from cohortlab.streaming.sources import read_stream
from tests.compare import rows_of
from tests.conftest import data_dir


def scratch() -> str:
    return tempfile.mkdtemp(prefix="cohortlab-test-")


def test_paths_equal_trying_all(spark):
    rng = random.Random(6)
    taken = {p: {c: rng.randint(1, 4) for c in rng.sample("abcdefg", rng.randint(0, 6))} for p in range(60)}
    taken |= {p: dict(zip("gfedc", range(5))) for p in range(60, 75)}  # one long path
    want = Counter()
    for times in taken.values():
        for size in range(2, len(times) + 1):
            for path in permutations(times, size):
                want[path] += all(times[a] < times[b] for a, b in zip(path, path[1:]))
    steps = spark.createDataFrame([(p, c, t) for p, times in taken.items() for c, t in times.items()], "p int, c string, t int")
    found = frequent_paths(steps, "p", "c", "t", 0.2, len(taken)).collect()
    assert {tuple(r.path): r.n for r in found} == {k: n for k, n in want.items() if n >= 15}
    assert max(len(r.path) for r in found) == 5
    assert frequent_paths(steps.where("false"), "p", "c", "t", 0.2, 0).count() == 0


def test_steps_are_gathered_once(spark, monkeypatch):
    rows = [(p, c, t) for p in range(9) for t, c in enumerate("abcd")]
    odd = [(None, "a", 1), (None, "b", 2), (1, None, 9), (2, "e", None), (3, "e", None), (20, "a", None), (20, "b", 3)]
    steps, plans = spark.createDataFrame([*rows, *odd], "p int, c string, t int"), []
    frame = type(steps)
    kept = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a: plans.append(df._jdf.queryExecution().executedPlan().toString()) or kept(df, *a))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = frequent_paths(steps, "p", "c", "t", 0.2, 10).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # A step without a person, an item or a time is on no path.
    assert {"".join(r.path): r.n for r in found} == dict.fromkeys(["ab", "ac", "ad", "bc", "bd", "cd", "abc", "abd", "acd", "bcd", "abcd"], 9)
    assert sum(plan.count("hashpartitioning(p#") for plan in plans) == 1
    assert not any("SortMergeJoin" in plan for plan in plans)


def test_bursts_do_not_depend_on_batches_or_restarts(spark):
    raw, home = read_raw(spark, data_dir("odd"), "course_attempts"), scratch()
    want = rows_of(map(tuple, posting_bursts(spark, data_dir("odd")).collect()))
    part = F.pmod(F.xxhash64("attempt_id", "lancado_em"), F.lit(3))
    for k in range(3):
        raw.where(part == k).coalesce(1).write.parquet(f"{home}/inbox/{k}")
        got = run_burst_stream(spark, read_stream(spark, f"{home}/inbox/*", "course_attempts", 1), f"{home}/out")
    assert rows_of(map(tuple, got.collect())) == want
    assert late_postings(spark, f"{home}/out").count() > 0


def test_a_late_posting_joins_two_bursts(spark):
    def batch(*rows):
        filled = [(a, s, None, None, None, d, None, None, None, None, dt.datetime(2020, 1, 1) + dt.timedelta(hours=h), None) for a, s, d, h in rows]
        return spark.createDataFrame(filled, RAW_SCHEMAS["course_attempts"])

    home = scratch()
    batch((1, 7, "D", 0), (2, 8, "D", 40), (3, 7, None, 40), (4, 7, "", 64), (2, 8, "D", 40)).coalesce(1).write.parquet(f"{home}/inbox/0")
    read = lambda: read_stream(spark, f"{home}/inbox/*", "course_attempts", 1)
    hours = lambda found: sorted(
        ((r.cod_departamento or str(r.cod_departamento), *((t - dt.datetime(2020, 1, 1)).total_seconds() / 3600 for t in (r.inicio, r.fim)), r.n_postagens, r.n_alunos) for r in found.collect())
    )
    others = [("None", 40, 40, 1, 1), ("", 64, 64, 1, 1)]
    assert hours(run_burst_stream(spark, read(), f"{home}/out")) == sorted([("D", 0, 0, 1, 1), ("D", 40, 40, 1, 1), *others])
    late = batch((5, None, "D", 20), (6, 9, "D", 64))
    late.coalesce(1).write.parquet(f"{home}/inbox/1")
    assert hours(run_burst_stream(spark, read(), f"{home}/out")) == sorted([("D", 0, 40, 3, 2), ("D", 64, 64, 1, 1), *others])
    append_batch(late, 1, f"{home}/out")  # replayed after a failure
    assert [r.attempt_id for r in late_postings(spark, f"{home}/out").collect()] == [5]


def postings_of(spark, rows):
    """Postings at hours after 2020, given as (attempt, student, department, hour)."""
    at = lambda h: None if h is None else dt.datetime(2020, 1, 1) + dt.timedelta(hours=h)
    filled = [(a, s, None, None, None, d, None, None, None, None, at(h), None) for a, s, d, h in rows]
    return spark.createDataFrame(filled, RAW_SCHEMAS["course_attempts"])


def test_bursts_are_told_apart_by_day(spark, monkeypatch):
    home, scanned = scratch(), []
    for name in ("with_neighbours", "as_of"):
        scan = getattr(burst_streams, name)
        monkeypatch.setattr(burst_streams, name, lambda df, *rest, scan=scan: scanned.append(df.count()) or scan(df, *rest))
    many = [(a, a % 5, "D", a * 60 / 1000) for a in range(1000)]  # within 60 hours
    rows = [*many, *many[:9], (1000, 1, "D", 83.9), (1001, 1, "D", 107.9), (1002, 9, "D", 131.8), (1003, None, None, 5), (1004, 3, None, None), (1005, 4, "E", 1)]
    postings_of(spark, rows).coalesce(1).write.parquet(f"{home}/inbox/0")
    found = run_burst_stream(spark, read_stream(spark, f"{home}/inbox/*", "course_attempts"), f"{home}/out").collect()
    hour = lambda t: t and round((t - dt.datetime(2020, 1, 1)).total_seconds() / 3600, 1)
    got = {(r.cod_departamento, hour(r.inicio)): (hour(r.fim), r.n_postagens, r.n_alunos) for r in found}
    # A posting without a time belongs to the first burst of its department, whose start is then unknown.
    assert got == {("D", 0): (83.9, 1001, 5), ("D", 107.9): (131.8, 2, 2), (None, None): (5, 2, 1), ("E", 1): (1, 1, 1)}
    assert scanned == [9, 9]


def test_a_batch_is_read_once(spark):
    home, reads = scratch(), spark.sparkContext.accumulator(0)

    def seen(t):
        reads.add(1)
        return t

    spark.createDataFrame([], burst_streams.REACHED).write.parquet(f"{home}/reached")
    batch = postings_of(spark, [(a, a, "D", a) for a in range(40)])
    append_batch(batch.withColumn("lancado_em", F.udf(seen, "timestamp_ntz")("lancado_em")), 0, home)
    assert reads.value == 40
    append_batch(batch.where("false"), 1, home)
    ends = {r.lote: r.ate for r in spark.read.parquet(f"{home}/reached").collect()}
    assert ends == {0: dt.datetime(2020, 1, 2, 15), 1: None}
