"""Student status feed: clean events, the current status per student and
validity intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.text import strip_space
from cohortlab.operators.sequence import with_neighbours

EVENT_ORDER = ("vigente_desde", "recebido_em", "event_id")
STATUS_COLUMNS = ["mat_id", "situacao_atual", "vigente_desde", "event_id", "n_eventos"]


def distinct_events(raw: DataFrame) -> DataFrame:
    """One row per event id (redeliveries are copies), status trimmed and
    upper-cased."""
    return raw.dropDuplicates(["event_id"]).withColumn("situacao_nova", F.upper(strip_space("situacao_nova")))


def current_status(events: DataFrame) -> DataFrame:
    """Per student, the event with the greatest (effective time, arrival time,
    event id), and the number of events.  Combines map-side, so a student with
    a large share of all events costs one partial row per task."""
    best = F.max_by(
        F.struct(F.col("situacao_nova").alias("situacao_atual"), *[F.col(c) for c in EVENT_ORDER]), F.struct(*EVENT_ORDER)
    )
    agg = events.groupBy("mat_id").agg(best.alias("_b"), F.count(F.lit(1)).alias("n_eventos"))
    return agg.select("mat_id", "_b.situacao_atual", "_b.vigente_desde", "_b.recebido_em", "_b.event_id",
                      F.col("n_eventos").cast("long"))


def merge_status(parts: DataFrame) -> DataFrame:
    """One row per student from several results of ``current_status`` over different events."""
    best = F.max_by(F.struct("situacao_atual", *EVENT_ORDER), F.struct(*EVENT_ORDER))
    merged = parts.groupBy("mat_id").agg(best.alias("_b"), F.sum("n_eventos").alias("n_eventos"))
    return merged.select("mat_id", "_b.situacao_atual", "_b.vigente_desde", "_b.recebido_em", "_b.event_id", "n_eventos")


def status_intervals(events: DataFrame) -> DataFrame:
    """Per student, one validity interval per change of status.

    Events are ordered by effective time, arrival time and event id; an event
    opens an interval unless its status equals the previous event's.  The
    interval ends where the student's next interval starts.  Neighbours come
    from a range-partitioned scan (``with_neighbours``), so a student with a
    very long history is spread over several tasks.  ``_de`` is the status of
    the previous interval (null for the first).
    """
    order = list(EVENT_ORDER)
    events = with_neighbours(events, "mat_id", order, ["situacao_nova"])
    prev = F.col("_prev.situacao_nova")
    opened = events.where(F.col("_prev").isNull() | ~prev.eqNullSafe(F.col("situacao_nova"))).select(
        "mat_id", "event_id", "situacao_nova", "vigente_desde", "recebido_em", prev.alias("_de")
    )
    intervals = with_neighbours(opened, "mat_id", order, ["vigente_desde"])
    return intervals.select(
        "mat_id", "event_id", F.col("situacao_nova").alias("situacao"),
        F.col("vigente_desde").alias("valido_desde"), F.col("_next.vigente_desde").alias("valido_ate"),
        F.col("_next").isNull().alias("atual"), "_de",
    )


def status_at_year_starts(intervals: DataFrame, students: DataFrame, years: int | None, last_year: int) -> DataFrame:
    """The status of every student at the start of each year after admission.

    ``students`` holds ``mat_id``, ``ano_de_admissao`` and any columns to carry
    along (one row per student); checkpoint ``k`` is
    1 January of admission year + ``k``, for ``k`` from 1, up to
    ``years`` if it is given, and no later than 1 January of ``last_year``.  A student's status at a checkpoint is
    that of the validity interval containing it.  Each interval is expanded
    only over the checkpoints its years could contain, then filtered exactly,
    so every student yields at most one row per checkpoint and a long history
    never pairs all its events with all checkpoints.  Students without an
    interval at a checkpoint (no event yet) yield no row for it.
    """
    joined = intervals.select("mat_id", "situacao", "valido_desde", "valido_ate").join(students, "mat_id", "inner")
    adm = F.col("ano_de_admissao")
    lo = F.greatest(F.lit(1), F.year("valido_desde") - adm)
    hi = F.least(F.lit(years), F.lit(last_year) - adm, F.year("valido_ate") - adm)
    spans = joined.where(lo <= hi).withColumn("k", F.explode(F.sequence(lo, hi)))
    at = F.make_timestamp_ntz(adm + F.col("k"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    inside = (F.col("valido_desde") <= at) & (F.col("valido_ate").isNull() | (at < F.col("valido_ate")))
    carried = [c for c in students.columns if c != "mat_id"]
    return spans.where(inside).select("mat_id", *carried, F.col("k").cast("int").alias("k"), "situacao")
