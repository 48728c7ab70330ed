"""Streaming daily status-change counts.

Redelivered events are dropped by a streaming deduplication on the event id,
and a second deduplication on (day, status, student) counts each student once
per day and status; both keep their keys in the state store, so a redelivery
is recognised across batches and restarts, and late events of any age are
counted (no watermark drops them).  The two deduplicated streams feed one
streaming aggregation whose state is the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.text import strip_space
from cohortlab.sources import new_run_dir
from cohortlab.streaming.sources import read_stream, table_location


def daily_counts(events: DataFrame) -> DataFrame:
    """Streaming plan: distinct events and students per effective day and status."""
    ev = events.dropDuplicates(["event_id"]).select(
        F.to_date("vigente_desde").alias("dia"), F.upper(strip_space("situacao_nova")).alias("situacao"), "mat_id"
    )
    per_event = ev.select("dia", "situacao", F.lit(1).alias("_e"), F.lit(0).alias("_s"))
    per_student = ev.dropDuplicates(["dia", "situacao", "mat_id"]).select(
        "dia", "situacao", F.lit(0).alias("_e"), F.lit(1).alias("_s")
    )
    return per_event.unionByName(per_student).groupBy("dia", "situacao").agg(
        F.sum("_e").cast("long").alias("n_eventos"), F.sum("_s").cast("long").alias("n_alunos")
    )


def run_daily_counts(spark: SparkSession, events: DataFrame, out_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Drain the stream; every trigger rewrites the result table at
    ``out_dir/counts`` from the aggregation state.  Returns that table."""
    target = f"{out_dir}/counts"
    # A feed without files starts no batch; its result is this empty table.
    empty = spark.createDataFrame([], "dia date, situacao string, n_eventos bigint, n_alunos bigint")
    empty.write.mode("ignore").parquet(target)

    def publish(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(target)

    query = (
        daily_counts(events).writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint or f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(target).select("dia", "situacao", "n_eventos", "n_alunos")


def status_stream_daily_counts(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily status-change counts from the status feed read as a stream."""
    out_dir = out_dir or new_run_dir(spark, "status_stream_daily_counts")
    stream = read_stream(spark, table_location(source_dir, "status_events"), "status_events", max_files_per_trigger)
    return run_daily_counts(spark, stream, out_dir)
