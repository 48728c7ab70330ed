"""Upkeep of the current-attempts table from batches of arriving postings.

Batches are appended to a log, which is then merged into a settled table with one row
per attempt: its latest posting, by the rules of the full ingestion, and how many
different postings it had.  Copies of a posting count once, so a batch may be applied
again, also after a failure half-way, and postings may arrive in any order.

Both are partitioned or marked by the rule that a posting breaks (``motivo``), so the
rejected ones can be read apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.versions import distinct_versions, latest_versions
from cohortlab.plans.ingest import ATTEMPT_COLUMNS, attempt_rule, attempt_state, filed, finish_attempts
from cohortlab.sources.settled import GENERATION, append_rows, has_news, newest, read_log, settle

POSTING_SCHEMA = (
    "attempt_id bigint, mat_id bigint, ano int, semestre int, cod_disciplina string, cod_departamento string, "
    "carater string, situacao string, media_final double, exame_especial double, lancado_em timestamp_ntz, "
    "observacao string, motivo string, estado string"
)
STATE_SCHEMA = POSTING_SCHEMA.replace("motivo string, estado string", "n_postagens bigint, motivo string")
LOG = "postings"


def append_postings(batch: DataFrame, out_dir: str) -> None:
    """Add a batch of raw postings to the log at ``out_dir``."""
    postings = filed(batch.select(*ATTEMPT_COLUMNS[:-1]).withColumn("motivo", attempt_rule()))
    append_rows(postings, out_dir, LOG, ["estado"])


def stored_postings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every posting of the log, copies included."""
    return read_log(spark, out_dir, LOG, POSTING_SCHEMA).drop(GENERATION)


def stored_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest posting of every attempt, rejected ones included, with ``motivo``.

    Settled attempts are read as they are.  Of the settled part of the log only the
    keys are read, and only if postings came since, to tell new ones from copies."""
    now, table = newest(spark, out_dir)
    if not table:
        return attempt_state(stored_postings(spark, out_dir))
    settled = spark.read.schema(STATE_SCHEMA).parquet(table)
    if not has_news(spark, out_dir, LOG):
        return settled
    log, key = read_log(spark, out_dir, LOG, POSTING_SCHEMA), ["attempt_id", "lancado_em"]
    news = log.where(F.col(GENERATION) == now)
    fresh = distinct_versions(news.select(*key), *key).join(log.where(F.col(GENERATION) < now).select(*key), key, "left_anti")
    counts = settled.select("attempt_id", "n_postagens").union(fresh.groupBy("attempt_id").agg(F.count(F.lit(1))))
    counts = counts.groupBy("attempt_id").agg(F.sum("n_postagens").alias("n_postagens"))
    raw = ATTEMPT_COLUMNS[:-1]
    latest = latest_versions(settled.select(*raw).union(news.select(*raw)), "attempt_id", "lancado_em")
    return latest.join(counts, "attempt_id").select(*ATTEMPT_COLUMNS).withColumn("motivo", attempt_rule())


def stored_attempts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current-attempts table: accepted latest postings, tidied."""
    return finish_attempts(stored_state(spark, out_dir))


def stored_rejections(spark: SparkSession, out_dir: str) -> DataFrame:
    """The attempts whose latest posting is rejected, with the rule it breaks."""
    return stored_state(spark, out_dir).where(F.col("motivo").isNotNull())


def fold_postings(spark: SparkSession, out_dir: str) -> None:
    """Merge what the log has gained into the settled table, by attempt."""
    if has_news(spark, out_dir, LOG):
        settle(stored_state(spark, out_dir), out_dir)


def merge_attempt_batches(spark: SparkSession, batches: list[DataFrame], out_dir: str) -> DataFrame:
    """Merge batches of raw postings into the stored table and return the current attempts."""
    for batch in batches:
        append_postings(batch, out_dir)
    fold_postings(spark, out_dir)
    return stored_attempts(spark, out_dir)
