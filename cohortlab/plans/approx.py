"""Approximate per-course statistics with stated error bounds.

Both use mergeable sketches (HyperLogLog++ and the Greenwald-Khanna quantile
summary) that aggregate map-side, so memory per course is fixed however many
attempts a course holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.plans.ingest import current_attempts
from cohortlab.sources import read_raw

# Relative standard deviation of the distinct-count sketch: 1% keeps 5% error
# at five standard deviations.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_students_per_course(spark: SparkSession, source_dir: str,
                                        rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct students per course, with the exact row count."""
    rows = read_raw(spark, source_dir, "course_attempts").where(
        F.col("cod_disciplina").isNotNull() & F.col("mat_id").isNotNull()
    )
    return rows.groupBy("cod_disciplina").agg(
        F.approx_count_distinct("mat_id", rsd).alias("n_alunos_estimado"),
        F.count(F.lit(1)).alias("n_postagens"),
    )


def approx_grade_quantiles_by_course(spark: SparkSession, source_dir: str,
                                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated grade quartiles of current attempts per course."""
    cur = current_attempts(spark, source_dir).where(
        F.col("cod_disciplina").isNotNull() & F.col("media_final").isNotNull()
    )
    q = F.percentile_approx("media_final", [0.25, 0.5, 0.75], accuracy)
    out = cur.groupBy("cod_disciplina").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("cod_disciplina", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"))
