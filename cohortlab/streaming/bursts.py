"""Bursts of result postings per department, from the postings read as a stream.

Every micro-batch is appended to a log of narrow rows.  A posting is late when the
batches before its own reached more than a gap beyond it: its burst had been closed by
then.  Late postings lie apart in the log, where they can be read as a table of their
own, and count like all others: they can lengthen a burst or join two.  A batch that is
replayed after a failure only adds copies, which count once.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.sequence import as_of, with_neighbours
from cohortlab.operators.versions import distinct_versions
from cohortlab.sources import new_run_dir, write_table
from cohortlab.streaming.sources import read_stream, table_location

LOG = "attempt_id bigint, lancado_em timestamp_ntz, cod_departamento string, mat_id bigint, atrasada boolean"
REACHED = "lote bigint, ate timestamp_ntz"
GAP = timedelta(hours=24)  # no shorter than a day: postings of one day are in one burst


def append_batch(batch: DataFrame, number: int, out_dir: str) -> None:
    """Add micro-batch ``number`` to the log, and how far it reached to a small table
    with one row per batch."""
    spark = batch.sparkSession
    before = spark.read.schema(REACHED).parquet(f"{out_dir}/reached").where(F.col("lote") < number)
    reached = F.lit(before.agg(F.max("ate").cast("string")).first()[0]).cast("timestamp_ntz")
    late = F.coalesce(F.col("lancado_em") + GAP < reached, F.lit(False))
    rows = batch.select("attempt_id", "lancado_em", "cod_departamento", "mat_id", late.alias("atrasada"))
    end = Observation()  # found while the rows are written, so the batch is read once
    rows = rows.observe(end, F.max("lancado_em").cast("string").alias("ate"))
    rows.write.mode("append").partitionBy("atrasada").parquet(f"{out_dir}/postings")
    ends = spark.createDataFrame([(number, end.get["ate"])], "lote bigint, ate string")
    ends.withColumn("ate", F.col("ate").cast("timestamp_ntz")).write.mode("append").parquet(f"{out_dir}/reached")


def stored_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every posting of the log, copies included."""
    return spark.read.schema(LOG).parquet(f"{out_dir}/postings")


def stored_postings(spark: SparkSession, out_dir: str) -> DataFrame:
    return distinct_versions(stored_log(spark, out_dir), "attempt_id", "lancado_em")


def late_postings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The postings that came after their burst was closed."""
    return distinct_versions(stored_log(spark, out_dir).where("atrasada"), "attempt_id", "lancado_em")


def _department() -> Column:
    """The department as a key in which null is told apart from every text, the empty one included."""
    return F.coalesce(F.concat(F.lit("="), "cod_departamento"), F.lit(""))


def burst_days(log: DataFrame) -> DataFrame:
    """The department (``_key``) and day of every posting, with the start of their burst.

    Only the first and last posting of a day can be next to a longer pause, so bursts are
    told apart on a table with one row per department and day.  Copies do not change it.

    Both scans run over ranges of (department, time), so a department with a large share
    of all days is split over several tasks."""
    days = log.groupBy(_department().alias("_key"), F.to_date("lancado_em").alias("_day")).agg(
        F.min("lancado_em").alias("first"), F.max("lancado_em").alias("last")
    )
    linked = with_neighbours(days, "_key", ["first"], ["last"])
    opened = F.col("_prev").isNull() | (F.col("first") >= F.col("_prev.last") + GAP)
    starts = linked.where(opened).select("_key", F.col("first").alias("inicio"))
    placed = as_of(linked.select("_key", "_day", "first"), starts, "_key", "first", "inicio")
    return placed.select("_key", "_day", F.col("_known.inicio").alias("inicio"))


def bursts(postings: DataFrame, days: DataFrame) -> DataFrame:
    """One row per department and burst: postings each less than a gap after the one
    before.  A null department is one of its own.  ``days`` is from ``burst_days``."""
    placed = postings.join(days, (_department() == F.col("_key")) & F.to_date("lancado_em").eqNullSafe(F.col("_day")))
    return placed.groupBy("cod_departamento", "inicio").agg(
        F.max("lancado_em").alias("fim"), F.count(F.lit(1)).alias("n_postagens"), F.count_distinct("mat_id").alias("n_alunos")
    )


def run_burst_stream(spark: SparkSession, postings: DataFrame, out_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Drain the postings stream into the log at ``out_dir`` (resuming from
    ``checkpoint`` if it holds progress) and return all bursts."""
    # A feed without files starts no batch; its tables are these empty ones.
    for name, schema in (("postings", LOG), ("reached", REACHED)):
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{out_dir}/{name}")
    query = (
        postings.writeStream.foreachBatch(lambda batch, number: append_batch(batch, number, out_dir))
        .option("checkpointLocation", checkpoint or f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # Read back from a table, so that the planner knows how small the days are.
    days = write_table(burst_days(stored_log(spark, out_dir)), new_run_dir(spark, "burst_days"))
    return bursts(stored_postings(spark, out_dir), days)


def posting_bursts(spark: SparkSession, source_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """When departments post results in bursts, from the whole stream of postings."""
    out_dir = out_dir or new_run_dir(spark, "posting_bursts")
    stream = read_stream(spark, table_location(source_dir, "course_attempts"), "course_attempts", max_files_per_trigger)
    return run_burst_stream(spark, stream, out_dir)
