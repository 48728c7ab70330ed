"""Merges and streams: the result after any batching equals a full rebuild,
re-applying a batch changes nothing, and a restarted stream neither loses nor
repeats input."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cohortlab.plans.ingest import attempt_state, current_attempts
from cohortlab.plans.merge import append_postings, merge_attempt_batches, stored_attempts, stored_postings, stored_rejections
from cohortlab.plans.status import current_status_table, merge_status_batches
from cohortlab.sources import read_raw
from cohortlab.streaming.attempts import course_counts, run_attempt_stream
from cohortlab.streaming.sources import read_stream
from cohortlab.streaming.status import run_daily_counts
from tests.compare import rows_of
from tests.conftest import data_dir


def same(a, b) -> bool:
    return a.columns == b.columns and rows_of(tuple(r) for r in a.collect()) == rows_of(tuple(r) for r in b.collect())


def scratch() -> str:
    return tempfile.mkdtemp(prefix="cohortlab-test-")


def test_attempt_merge_any_split_equals_rebuild(spark):
    raw = read_raw(spark, data_dir("odd"), "course_attempts")
    rebuilt = current_attempts(spark, data_dir("odd"))
    by_hash = F.abs(F.xxhash64("attempt_id", "lancado_em")) % 3
    batches = [raw.where(by_hash == i) for i in range(3)]
    merged = merge_attempt_batches(spark, [*batches, batches[1]], scratch())
    assert same(merged, rebuilt)


def test_attempt_merge_late_older_posting(spark):
    schema = ("attempt_id bigint, mat_id bigint, ano int, semestre int, cod_disciplina string, cod_departamento string,"
              " carater string, situacao string, media_final double, exame_especial double,"
              " lancado_em timestamp_ntz, observacao string")
    import datetime as dt
    new = (1, 10, 2020, 1, "C1", "DECSI", "O", "APROVADO", 8.0, None, dt.datetime(2021, 1, 1), None)
    old = (1, 10, 2020, 1, "C1", "DECSI", "O", "REPROVADO POR NOTA", 3.0, None, dt.datetime(2020, 7, 1), None)
    bad = (2, None, 2020, 1, "C1", "DECSI", "O", "APROVADO", 8.0, None, dt.datetime(2021, 1, 1), None)
    good = (2, 11, 2020, 1, "C1", "DECSI", "O", "APROVADO", 8.0, None, dt.datetime(2020, 1, 1), None)
    b1 = spark.createDataFrame([new, good], schema)
    b2 = spark.createDataFrame([old, bad], schema)
    out = {r.attempt_id: r for r in merge_attempt_batches(spark, [b1, b2, b2], scratch()).collect()}
    assert set(out) == {1}
    assert out[1].situacao == "APROVADO" and out[1].n_postagens == 2


def test_status_merge_equals_all_at_once(spark):
    events = read_raw(spark, data_dir("odd"), "status_events")
    by_hash = F.abs(F.xxhash64("event_id")) % 4
    batches = [events.where(by_hash == i) for i in range(4)]
    merged = merge_status_batches(spark, [batches[2], *batches, batches[0]], scratch())
    assert same(merged, current_status_table(spark, data_dir("odd")))


def _split_files(spark, table: str, parts: int, folder: str) -> list[str]:
    df = read_raw(spark, data_dir("odd"), table)
    df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts).write.partitionBy("_part").parquet(folder)
    return [f"{folder}/_part={i}" for i in range(parts)]


def test_attempt_stream_restart(spark):
    src = scratch()
    pieces = _split_files(spark, "course_attempts", 4, f"{src}/split")
    inbox, out = f"{src}/inbox", f"{src}/out"
    want = current_attempts(spark, data_dir("odd"))
    spark.read.parquet(*pieces[:2]).drop("_part").write.parquet(f"{inbox}/a")
    run_attempt_stream(spark, read_stream(spark, f"{inbox}/*", "course_attempts", 1), out)
    spark.read.parquet(*pieces[2:]).drop("_part").write.parquet(f"{inbox}/b")
    got = run_attempt_stream(spark, read_stream(spark, f"{inbox}/*", "course_attempts", 1), out)
    assert same(got, want)
    assert same(course_counts(got), course_counts(want))
    append_postings(spark.read.parquet(f"{inbox}/b"), out)  # a batch replayed after a failure
    assert same(stored_attempts(spark, out), want)
    assert same(course_counts(stored_attempts(spark, out)), course_counts(want))


def test_attempt_stream_without_files(spark):
    inbox = scratch()
    got = run_attempt_stream(spark, read_stream(spark, inbox, "course_attempts"), scratch())
    assert got.count() == 0 and got.columns == current_attempts(spark, data_dir("odd")).columns


def test_daily_counts_restart_counts_once(spark):
    src = scratch()
    events = read_raw(spark, data_dir("odd"), "status_events")
    events.where(F.col("event_id") % 2 == 0).write.parquet(f"{src}/inbox/a")
    out = f"{src}/out"
    run_daily_counts(spark, read_stream(spark, f"{src}/inbox/*", "status_events", 1), out)
    events.write.parquet(f"{src}/inbox/b")
    got = run_daily_counts(spark, read_stream(spark, f"{src}/inbox/*", "status_events", 1), out)
    distinct = events.dropDuplicates(["event_id"]).withColumns(
        {"dia": F.to_date("vigente_desde"), "situacao": F.upper(F.regexp_replace("situacao_nova", r"^\s+|\s+$", ""))}
    )
    want = distinct.groupBy("dia", "situacao").agg(F.count(F.lit(1)).alias("n_eventos"),
                                                  F.count_distinct("mat_id").alias("n_alunos"))
    assert same(got, want)


def test_merge_writes_only_the_batch(spark):
    raw, out = read_raw(spark, data_dir("odd"), "course_attempts"), scratch()
    merge_attempt_batches(spark, [raw], out)
    before = set(stored_postings(spark, out).inputFiles())
    batch = raw.limit(7)
    merge_attempt_batches(spark, [batch], out)
    after = set(stored_postings(spark, out).inputFiles())
    assert before < after
    assert spark.read.parquet(*(after - before)).count() == 7


def test_half_applied_batch_is_completed_by_the_next_try(spark):
    raw, out = read_raw(spark, data_dir("odd"), "course_attempts"), scratch()
    append_postings(raw.where("attempt_id % 2 = 0"), out)  # stands for a write that stopped half-way
    assert same(merge_attempt_batches(spark, [raw], out), current_attempts(spark, data_dir("odd")))


def test_stored_rejections_equal_rebuild(spark):
    raw, out = read_raw(spark, data_dir("odd"), "course_attempts"), scratch()
    merge_attempt_batches(spark, [raw.where("attempt_id % 2 = 0"), raw, raw], out)
    assert same(stored_rejections(spark, out), attempt_state(raw).where("motivo is not null"))
