"""Jobs over the student status feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab import academic
from cohortlab.operators.sequence import as_of
from cohortlab.operators.status import (
    STATUS_COLUMNS,
    current_status,
    distinct_events,
    merge_status,
    status_at_year_starts,
    status_intervals,
)
from cohortlab.operators.versions import distinct_versions
from cohortlab.plans.ingest import current_register
from cohortlab.plans.students import student_feature_plan
from cohortlab.sources import RAW_SCHEMAS, new_run_dir, read_raw, write_table
from cohortlab.sources.settled import GENERATION, append_rows, has_news, newest, read_log, settle

EVENTS = RAW_SCHEMAS["status_events"]
EVENTS_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENTS)
STATUS_STATE = "mat_id bigint, situacao_atual string, vigente_desde timestamp_ntz, recebido_em timestamp_ntz, event_id bigint, n_eventos bigint"


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_events(read_raw(spark, source_dir, "status_events"))


def clean_event_log(events: DataFrame, register: DataFrame) -> DataFrame:
    """Distinct events with arrival delay in hours and a known-student flag."""
    known = register.select("mat_id").where(F.col("mat_id").isNotNull()).distinct().withColumn("_k", F.lit(True))
    # The columns have no time zone, so neither has their difference.
    seconds = (F.col("recebido_em") - F.col("vigente_desde")).cast("interval second").cast("decimal(18,6)")
    delay = seconds.cast("double") / 3600
    joined = events.join(known, "mat_id", "left")
    return joined.select(
        "event_id", "mat_id", "situacao_nova", "vigente_desde", "recebido_em", "origem", "motivo",
        delay.alias("atraso_horas"), F.coalesce("_k", F.lit(False)).alias("aluno_conhecido"),
    )


def status_events_clean(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean event log: one row per distinct event."""
    out_dir = out_dir or new_run_dir(spark, "status_events_clean")
    log = clean_event_log(_events(spark, source_dir), read_raw(spark, source_dir, "student_register"))
    return write_table(log, f"{out_dir}/events")


def stored_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """The event that counts for each student, and how many different events there were.

    Settled students are read as they are.  If events came since, those that are copies
    of settled ones are left out, and the rest is merged in by student."""
    now, table = newest(spark, out_dir)
    log = read_log(spark, out_dir, "events", EVENTS_DDL)
    if not table:
        return current_status(distinct_events(log.drop(GENERATION)))
    settled = spark.read.schema(STATUS_STATE).parquet(table)
    if not has_news(spark, out_dir, "events"):
        return settled
    seen = log.where(F.col(GENERATION) < now).select("event_id")
    fresh = log.where(F.col(GENERATION) == now).drop(GENERATION).join(seen, "event_id", "left_anti")
    return merge_status(settled.unionByName(current_status(distinct_events(fresh.select(*EVENTS.names)))))


def merge_status_batches(spark: SparkSession, batches: list[DataFrame], out_dir: str) -> DataFrame:
    """Merge arrival batches of raw events into the stored status table and return it.

    An event counts once however often it was delivered or applied, and a late one never
    hides a newer one."""
    for batch in batches:
        append_rows(batch.select(*EVENTS.names), out_dir, "events")
    if has_news(spark, out_dir, "events"):
        settle(stored_status(spark, out_dir), out_dir)
    return stored_status(spark, out_dir).select(*STATUS_COLUMNS)


def current_status_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current status per student from all events at once (what the batched
    merge converges to)."""
    return current_status(_events(spark, source_dir)).select(*STATUS_COLUMNS)


def status_history_intervals(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each student's status validity intervals."""
    out_dir = out_dir or new_run_dir(spark, "status_history_intervals")
    intervals = status_intervals(_events(spark, source_dir)).drop("_de")
    return write_table(intervals, f"{out_dir}/history")


def status_transition_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often students move from one status to the next."""
    intervals = status_intervals(_events(spark, source_dir)).where(F.col("_de").isNotNull())
    return intervals.groupBy(F.col("_de").alias("de"), F.col("situacao").alias("para")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("mat_id").alias("n_alunos")
    )


def status_at_attempt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct posting of an attempt with the status its student had when it was
    recorded, and whether the student was on leave or had left by then."""
    postings = distinct_versions(read_raw(spark, source_dir, "course_attempts"), "attempt_id", "lancado_em")
    intervals = status_intervals(_events(spark, source_dir)).select("mat_id", "situacao", "valido_desde", "valido_ate")
    # Of several changes that take effect together, only the last one holds.
    held = intervals.where("valido_ate is null or valido_desde < valido_ate").drop("valido_ate")
    found = as_of(postings.select("attempt_id", "lancado_em", "mat_id", "situacao"), held, "mat_id", "lancado_em", "valido_desde")
    status = F.col("_known.situacao")
    away = F.coalesce(status.isin(academic.ON_LEAVE_STATUS, *academic.LEFT_STATUSES), F.lit(False))
    return found.select(
        "attempt_id", "lancado_em", "mat_id", "situacao", status.alias("situacao_aluno"),
        F.col("_known.valido_desde").alias("valido_desde"), away.alias("afastado"),
    )


def time_to_leaving(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per programme and year after admission, the chance that a student has not left.

    It is the product, over the months before, of the share of students still observed
    in a month who did not leave in it.  A graduate is observed until graduation, and a
    student who is still enrolled until the last event of the feed."""
    events = _events(spark, source_dir)
    last = status_intervals(events).where("atual").select("mat_id", "situacao", "valido_desde")
    feed_end = F.lit(events.agg(F.max("vigente_desde").cast("string")).first()[0]).cast("timestamp_ntz")
    students = current_register(spark, source_dir).select("mat_id", "cod_curso", "ano_de_admissao", "semestre_de_admissao")
    left = F.coalesce(F.col("situacao").isin(*academic.LEFT_STATUSES), F.lit(False))
    ended = F.when(left | (F.col("situacao") == academic.GRADUATED_STATUS), F.col("valido_desde")).otherwise(feed_end)
    began = F.col("ano_de_admissao") * 12 + F.when(F.col("semestre_de_admissao") == 1, 1).otherwise(7)
    observed = students.join(last, "mat_id", "left").select(
        "cod_curso", left.alias("left"), F.greatest(F.year(ended) * 12 + F.month(ended) - began, F.lit(0)).alias("meses")
    )
    return stay_curve(observed, "cod_curso")


def stay_curve(observed: DataFrame, group: str, months: str = "meses", left: str = "left") -> DataFrame:
    """Product-limit estimate at whole years, from one row per observed student.

    The windows and the grid of years run on one row per group and month."""
    monthly = observed.groupBy(group, months).agg(F.count(F.lit(1)).alias("n"), F.count_if(left).alias("gone"))
    by_month = Window.partitionBy(group).orderBy(F.desc(months))
    monthly = monthly.withColumns({
        "stay": 1 - F.col("gone") / F.sum("n").over(by_month),
        "years": F.floor(F.max(months).over(Window.partitionBy(group)) / 12).cast("int"),
    })
    grid = monthly.where("years >= 1").withColumn("anos", F.explode(F.sequence(F.lit(1), F.col("years"))))
    before = F.col(months) < 12 * F.col("anos")
    return grid.groupBy(group, "anos").agg(
        F.sum(F.when(before, 0).otherwise(F.col("n"))).alias("n_observados"),
        F.sum(F.when(before, F.col("gone")).otherwise(0)).alias("n_sairam"),
        F.product(F.when(before, F.col("stay")).otherwise(1.0)).alias("permanencia"),
    )


def time_to_degree(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per programme, terms attended by students whose current status is graduated."""
    status = current_status_table(spark, source_dir).where(F.col("situacao_atual") == academic.GRADUATED_STATUS)
    students = student_feature_plan(spark, source_dir).join(status.select("mat_id"), "mat_id", "left_semi")
    return students.groupBy("cod_curso").agg(
        F.count(F.lit(1)).alias("n_formados"),
        F.avg("n_periodos").alias("media_periodos"),
        F.min("n_periodos").cast("int").alias("min_periodos"),
        F.max("n_periodos").cast("int").alias("max_periodos"),
        F.count_if(F.col("n_periodos") <= F.col("n_semestres_total_curso")).alias("n_no_prazo"),
    )


def cohort_survival_by_status(spark: SparkSession, source_dir: str, years: int | None = None,
                              last_year: int | None = None) -> DataFrame:
    """Per admission cohort (programme, admission year) and year ``k`` after
    admission: how many of its students were active, on leave, graduated, had
    left, had another status, or had no status yet on 1 January of admission
    year + ``k``, from the status history.

    Checkpoints run from ``k`` = 1, to ``years`` if it is given, and stop at 1
    January of ``last_year``, by default the year of the latest effective event in the
    feed (later checkpoints would only repeat the last known statuses).
    """
    events = _events(spark, source_dir)
    if last_year is None:
        latest = events.agg(F.max("vigente_desde")).first()[0]
        last_year = latest.year if latest is not None else 0
    students = current_register(spark, source_dir).select("mat_id", "cod_curso", "ano_de_admissao")
    at = status_at_year_starts(status_intervals(events), students, years, last_year)
    cohort = ["cod_curso", "ano_de_admissao"]
    s = F.col("situacao")
    counted = at.groupBy(*cohort, "k").agg(
        F.count_if(s == academic.ACTIVE_STATUS).alias("n_ativos"),
        F.count_if(s == academic.ON_LEAVE_STATUS).alias("n_trancados"),
        F.count_if(s == academic.GRADUATED_STATUS).alias("n_formados"),
        F.count_if(s.isin(*academic.LEFT_STATUSES)).alias("n_evadidos"),
        F.count(F.lit(1)).alias("_n"),
    )
    sizes = students.groupBy(*cohort).agg(F.count(F.lit(1)).alias("n_alunos"))
    last_k = F.least(F.lit(years), F.lit(last_year) - F.col("ano_de_admissao"))
    grid = sizes.where(last_k >= 1).withColumn("k", F.explode(F.sequence(F.lit(1), last_k)))
    grid = grid.withColumn("k", F.col("k").cast("int"))
    out = grid.join(counted, [*cohort, "k"], "left")
    n = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("n_ativos", "n_trancados", "n_formados",
                                                                   "n_evadidos", "_n")}
    known = n["n_ativos"] + n["n_trancados"] + n["n_formados"] + n["n_evadidos"]
    size = F.col("n_alunos").cast("long")
    return out.select(
        *cohort,
        F.col("k").alias("anos_desde_admissao"),
        size.alias("n_alunos"),
        n["n_ativos"].alias("n_ativos"),
        n["n_trancados"].alias("n_trancados"),
        n["n_formados"].alias("n_formados"),
        n["n_evadidos"].alias("n_evadidos"),
        (n["_n"] - known).alias("n_outros"),
        (size - n["_n"]).alias("n_sem_status"),
        (n["n_ativos"] / size).alias("taxa_ativos"),
        (n["n_formados"] / size).alias("taxa_formados"),
        (n["n_evadidos"] / size).alias("taxa_evadidos"),
    )
