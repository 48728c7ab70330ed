"""Streaming upkeep of the current-attempts table and per-course pass counts.

Every micro-batch of postings is appended to the posting log, and once the stream is
drained the log is merged into the settled table by attempt (see
``cohortlab.plans.merge``).  A batch replayed after a failure only adds copies,
which count once, so the tables are exact once the stream is drained, whatever
the order or size of the batches.  No posting is dropped for lateness.

The counts are taken from the settled attempts, so a correction moves its attempt from
one count to another without anything to take back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import academic
from cohortlab.functions import fold_semester, term_code
from cohortlab.plans.merge import append_postings, fold_postings, stored_attempts
from cohortlab.sources import new_run_dir
from cohortlab.streaming.sources import read_stream, table_location


def course_counts(attempts: DataFrame) -> DataFrame:
    """Current attempts and passes per course and folded term."""
    return attempts.where(F.col("cod_disciplina").isNotNull()).groupBy(
        "cod_disciplina", term_code("ano", fold_semester("ano", "semestre")).alias("periodo")
    ).agg(
        F.count(F.lit(1)).alias("n_tentativas"),
        F.count_if(F.col("situacao") == academic.APPROVED).alias("n_aprovados"),
    )


def run_attempt_stream(spark: SparkSession, postings: DataFrame, out_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Drain the postings stream into the log at ``out_dir`` (resuming from
    ``checkpoint`` if it holds progress) and return the current attempts."""
    # A feed without files starts no batch; its log is this empty one.
    append_postings(spark.createDataFrame([], postings.schema), out_dir)
    query = (
        postings.writeStream.foreachBatch(lambda batch, _: append_postings(batch, out_dir))
        .option("checkpointLocation", checkpoint or f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    fold_postings(spark, out_dir)
    return stored_attempts(spark, out_dir)


def attempts_stream_current(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the attempt postings into the current-attempts table; returns
    the table once the stream is drained."""
    out_dir = out_dir or new_run_dir(spark, "attempts_stream_current")
    stream = read_stream(spark, table_location(source_dir, "course_attempts"), "course_attempts",
                         max_files_per_trigger)
    return run_attempt_stream(spark, stream, out_dir)


def attempts_stream_course_stats(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the postings and return per-course, per-term attempt and pass
    counts of the current attempts once the stream is drained."""
    out_dir = out_dir or new_run_dir(spark, "attempts_stream_course_stats")
    stream = read_stream(spark, table_location(source_dir, "course_attempts"), "course_attempts",
                         max_files_per_trigger)
    return course_counts(run_attempt_stream(spark, stream, out_dir))
