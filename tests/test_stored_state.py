"""Stored tables over several calls, session time zones, blank statuses and empty tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlab.operators.cleaning import parse_timestamp
from cohortlab.operators.sequence import running_totals
from cohortlab.operators.status import current_status, distinct_events, status_at_year_starts, status_intervals
from cohortlab.plans.merge import append_postings, fold_postings, merge_attempt_batches, stored_attempts
from cohortlab.plans.status import clean_event_log, merge_status_batches
from cohortlab.sources import read_raw, write_table
from cohortlab.sources.settled import append_rows
from cohortlab.streaming.status import run_daily_counts
from tests.compare import rows_of
from tests.conftest import data_dir

EVENT = "event_id bigint, mat_id bigint, situacao_nova string, vigente_desde timestamp_ntz, recebido_em timestamp_ntz, origem string, motivo string"


def folder() -> str:
    return tempfile.mkdtemp(prefix="cohortlab-tests-") + "/store"


def events(spark, rows):
    return spark.createDataFrame([(*r[:3], r[3], r[4] if len(r) > 4 else r[3], "x", None) for r in rows], EVENT)


def test_separate_attempt_merges_equal_one(spark):
    raw = read_raw(spark, data_dir("odd"), "course_attempts")
    batches = [raw.where(F.pmod(F.hash("attempt_id", "lancado_em"), F.lit(3)) == k) for k in range(3)]
    out = folder()
    for batch in batches:
        merged = merge_attempt_batches(spark, [batch], out)
    whole = merge_attempt_batches(spark, [raw], folder())
    assert merged.count() == whole.count() and merged.exceptAll(whole).count() == 0


def test_rows_are_not_sorted_to_be_appended(spark, monkeypatch):
    # A task sorts its rows by partition only if it may not keep a file open for each one.
    files, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    writer = type(spark.range(1).write)
    write = writer.parquet
    monkeypatch.setattr(writer, "parquet", lambda self, *a, **b: seen.append(int(spark.conf.get(files))) or write(self, *a, **b))
    rows, out, before = spark.range(100).withColumn("estado", F.when(F.col("id") % 3 > 0, F.concat(F.lit("r"), F.col("id") % 3))), folder(), spark.conf.get(files)
    append_rows(rows.coalesce(1), out, "log", ["estado"])
    append_rows(rows.where("false"), out, "log", ["estado"])
    assert min(seen) >= 3 and spark.conf.get(files) == before
    stored = spark.read.parquet(f"{out}/log")
    assert len(stored.inputFiles()) == 3
    assert {(r.id, r.estado) for r in stored.collect()} == {(r.id, r.estado) for r in rows.collect()}
    with pytest.raises(Exception, match="broken"):
        append_rows(rows.withColumn("id", F.raise_error(F.lit("broken"))), out, "log", ["estado"])
    assert spark.conf.get(files) == before


def test_separate_status_merges_equal_one(spark):
    raw = read_raw(spark, data_dir("odd"), "status_events")
    out = folder()
    for k in range(3):
        merged = merge_status_batches(spark, [raw.where(F.pmod("event_id", F.lit(3)) == k)], out)
    whole = current_status(distinct_events(raw)).select(*merged.columns)
    assert rows_of(map(tuple, merged.collect())) == rows_of(map(tuple, whole.collect()))


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    # Midnight of 1990-10-21 and of 2015-10-18 did not exist in this zone.
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        text = spark.createDataFrame([("1990-10-21",), ("10/21/1990",), ("1990-02-31",)], "t string")
        parsed = [r[0] for r in text.select(parse_timestamp("t").cast("string")).collect()]
        assert parsed == ["1990-10-21 00:00:00", "1990-10-21 00:00:00", None]
        feed = events(spark, [(1, 1, "ATIVO", dt.datetime(2015, 10, 17, 12), dt.datetime(2015, 10, 18, 12))])
        log = clean_event_log(feed, spark.createDataFrame([(1,)], "mat_id bigint"))
        assert log.first()["atraso_horas"] == 24.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_blank_status_opens_an_interval(spark):
    day = lambda n: dt.datetime(2020, 1, n)
    feed = events(spark, [(1, 1, "ATIVO", day(1)), (2, 1, "  ", day(2)), (3, 1, "formado ", day(3)), (4, 1, None, day(4))])
    got = status_intervals(distinct_events(feed)).orderBy("valido_desde").collect()
    assert [r.situacao for r in got] == ["ATIVO", "", "FORMADO", None]


def test_status_checkpoints_have_no_last_year_of_their_own(spark):
    feed = events(spark, [(1, 1, "ATIVO", dt.datetime(2005, 3, 1)), (2, 1, "FORMADO", dt.datetime(2020, 6, 1))])
    students = spark.createDataFrame([(1, 2005)], "mat_id bigint, ano_de_admissao int")
    got = status_at_year_starts(status_intervals(distinct_events(feed)), students, None, 2021)
    assert sorted((r.k, r.situacao) for r in got.collect()) == [(k, "ATIVO") for k in range(1, 16)] + [(16, "FORMADO")]


def test_running_totals_keep_null_groups(spark):
    rows = spark.createDataFrame([(None, 1, 5), (None, 2, 7), ("a", 1, 3)], "g string, o int, v int")
    assert sorted(r.before for r in running_totals(rows, ["g"], ["o"], "v", "before").collect()) == [0, 0, 5]


def test_empty_tables_are_written_and_read(spark):
    rows = spark.createDataFrame([], "a int, b string")
    assert write_table(rows, folder(), partition_by=["a"]).columns == ["b", "a"]
    feed = tempfile.mkdtemp(prefix="cohortlab-tests-")
    stream = spark.readStream.schema(EVENT).parquet(feed)
    assert run_daily_counts(spark, stream, folder()).count() == 0


def test_settled_attempts_are_read_without_their_postings(spark):
    raw, out = read_raw(spark, data_dir("odd"), "course_attempts"), folder()
    merge_attempt_batches(spark, [raw], out)
    files = stored_attempts(spark, out).inputFiles()
    assert files and not any("/postings/" in f for f in files)


def test_a_fold_that_stops_half_way_loses_nothing(spark):
    raw, out = read_raw(spark, data_dir("odd"), "course_attempts"), folder()
    merge_attempt_batches(spark, [raw.where("attempt_id % 3 = 0")], out)
    append_postings(raw, out)
    # Stands for a fold that ended before its table was complete.
    raw.limit(3).write.parquet(f"{out}/settled/000000002-broken")
    os.remove(f"{out}/settled/000000002-broken/_SUCCESS")
    whole = merge_attempt_batches(spark, [raw], folder())
    for _ in range(2):
        found = stored_attempts(spark, out)
        assert found.count() == whole.count() and found.exceptAll(whole).count() == 0
        fold_postings(spark, out)


def test_status_of_one_student_over_folds(spark):
    """A late event, a replayed one and a newer one, each in a merge of its own."""
    day, out = lambda n: dt.datetime(2020, 1, n), folder()
    steps = [((1, 1, "ATIVO", day(5)), "ATIVO", 1), ((2, 1, "TRANCADO", day(2)), "ATIVO", 2), ((1, 1, "ATIVO", day(5)), "ATIVO", 2), ((3, 1, "FORMADO", day(9)), "FORMADO", 3)]
    for row, status, n in steps:
        got = merge_status_batches(spark, [events(spark, [row])], out).collect()
        assert [(r.situacao_atual, r.n_eventos) for r in got] == [(status, n)]
