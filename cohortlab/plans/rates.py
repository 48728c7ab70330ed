"""Pass rates in more detail: by chance, over time, and at every level of a cube."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import academic
from cohortlab.functions import fold_semester, term_code
from cohortlab.operators.breaks import best_cuts
from cohortlab.operators.redraws import redrawn_sums
from cohortlab.plans.attempts import course_pass_rates
from cohortlab.plans.ingest import current_attempts, current_register
from cohortlab.sources import new_run_dir, work_root

COURSE = "cod_disciplina"
CUBE = ["cod_curso", "cod_departamento", COURSE, "periodo"]
PARTS = (
    "cod_curso string, cod_departamento string, cod_disciplina string, periodo double, "
    "n_tentativas bigint, n_aprovados bigint, n_reprovados bigint, alunos binary"
)


def _passed() -> Column:
    return F.coalesce(F.col("situacao") == academic.APPROVED, F.lit(False))


def _failed() -> Column:
    return F.coalesce(F.col("situacao").isin(*academic.FAILED_OUTCOMES), F.lit(False))


def pass_rate_intervals(spark: SparkSession, source_dir: str, redraws: int = 1000, least_students: int = 30) -> DataFrame:
    """Per course, how far its pass rate is from that of all courses, and between which
    limits 95 % of random redraws of the students put this difference."""
    rows = current_attempts(spark, source_dir).where(F.col(COURSE).isNotNull() & (_passed() | _failed()))
    cells = rows.groupBy("mat_id", COURSE).agg(F.count(F.lit(1)).alias("n"), F.count_if(_passed()).alias("passed"))
    cells = cells.withColumn("students", F.lit(1))
    # The rows of a student stand together, so each task draws for a student once.
    cells = cells.repartition("mat_id").sortWithinPartitions("mat_id")
    sums = redrawn_sums(cells, COURSE, "mat_id", ["n", "passed", "students"], redraws).where("n > 0")
    # Read twice below, and no larger than courses times redraws.
    work_root(spark)
    sums = sums.checkpoint()
    overall = sums.groupBy("redraw").agg((F.sum("passed") / F.sum("n")).alias("_all"))
    apart = sums.join(F.broadcast(overall), "redraw").withColumn("_d", F.col("passed") / F.col("n") - F.col("_all"))
    real = F.col("redraw") == 0
    found = apart.groupBy(COURSE).agg(
        F.max(F.when(real, F.col("n"))).alias("n_tentativas"),
        F.max(F.when(real, F.col("students"))).alias("n_alunos"),
        F.max(F.when(real, F.col("passed") / F.col("n"))).alias("taxa"),
        F.max(F.when(real, F.col("_d"))).alias("diferenca"),
        F.percentile(F.when(~real, F.col("_d")), F.array(F.lit(0.025), F.lit(0.975))).alias("_limits"),
    )
    low, high = F.col("_limits")[0], F.col("_limits")[1]
    return found.select(
        COURSE, "n_tentativas", "n_alunos", "taxa", "diferenca", low.alias("limite_inferior"), high.alias("limite_superior"),
        F.when(F.col("n_alunos") >= least_students, (low > 0) | (high < 0)).alias("alem_do_acaso"),
    )


def pass_rate_breaks(spark: SparkSession, source_dir: str, per_cut: float = 15.0) -> DataFrame:
    """Per course, the stretches of terms with a lasting pass rate, and how far each is
    from the one before.  A course's series is bounded by the calendar."""
    terms = course_pass_rates(spark, source_dir).where("n_aprovados + n_reprovados > 0")
    series = terms.groupBy(COURSE).agg(F.sort_array(F.collect_list(F.struct("periodo", "n_aprovados", "n_reprovados"))).alias("terms"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = [best_cuts([t["n_aprovados"] for t in s], [t["n_reprovados"] for t in s], per_cut) for s in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cuts, pa.list_(pa.int32()))], [COURSE, "terms", "cuts"])

    cut = series.mapInArrow(run, f"{series._jdf.schema().toDDL()}, cuts array<int>")
    starts = F.concat(F.array(F.lit(0)), "cuts")
    parts = cut.select(COURSE, "terms", "cuts", F.posexplode(starts).alias("k", "start"))
    part = F.slice("terms", F.col("start") + 1, F.coalesce(F.get("cuts", F.col("k")), F.size("terms")) - F.col("start"))
    total = lambda name: F.aggregate(part[name], F.lit(0).cast("long"), lambda a, b: a + b)
    found = parts.select(
        COURSE, "k", F.array_min(part["periodo"]).alias("inicio"), F.array_max(part["periodo"]).alias("fim"),
        total("n_aprovados").alias("n_aprovados"), total("n_reprovados").alias("n_reprovados"),
    ).withColumn("taxa", F.col("n_aprovados") / (F.col("n_aprovados") + F.col("n_reprovados")))
    before = found.select(COURSE, (F.col("k") + 1).alias("k"), F.col("taxa").alias("_before"))
    return found.join(before, [COURSE, "k"], "left").select(
        COURSE, "inicio", "fim", "n_aprovados", "n_reprovados", "taxa", (F.col("taxa") - F.col("_before")).alias("mudanca")
    )


def add_cube_parts(attempts: DataFrame, register: DataFrame, folder: str) -> None:
    """Add new attempts to the cube stored at ``folder``: their counts and a sketch of
    their students per programme, department, course and term.  Nothing stored is read."""
    programmes = register.select("mat_id", "cod_curso")
    rows = attempts.withColumn("periodo", term_code("ano", fold_semester("ano", "semestre"))).join(programmes, "mat_id", "left")
    parts = rows.groupBy(*CUBE).agg(
        F.count(F.lit(1)).alias("n_tentativas"), F.count_if(_passed()).alias("n_aprovados"),
        F.count_if(_failed()).alias("n_reprovados"), F.hll_sketch_agg("mat_id", 12).alias("alunos"),
    )
    parts.write.mode("append").parquet(folder)


def read_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The cube at every level of detail, from the parts stored at ``folder``.

    ``nivel`` adds up 8, 4, 2 and 1 for the columns of ``CUBE`` left out, in order."""
    parts = spark.read.schema(PARTS).parquet(folder)
    decided = F.sum("n_aprovados") + F.sum("n_reprovados")
    return parts.cube(*CUBE).agg(
        F.grouping_id().cast("int").alias("nivel"), F.sum("n_tentativas").alias("n_tentativas"),
        F.sum("n_aprovados").alias("n_aprovados"), F.sum("n_reprovados").alias("n_reprovados"),
        F.try_divide(F.sum("n_aprovados").cast("double"), decided).alias("taxa_aprovacao"),
        F.hll_sketch_estimate(F.hll_union_agg("alunos")).alias("n_alunos_estimado"),
    ).select("nivel", *CUBE, "n_tentativas", "n_aprovados", "n_reprovados", "taxa_aprovacao", "n_alunos_estimado")


def pass_rate_cube(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Students and pass rates by programme, department, course and term, at every level."""
    folder = f"{out_dir or new_run_dir(spark, 'pass_rate_cube')}/parts"
    add_cube_parts(current_attempts(spark, source_dir), current_register(spark, source_dir), folder)
    return read_cube(spark, folder)
