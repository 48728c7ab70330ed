"""Dropout risk: a logistic regression on what is known early in a student's course.

Only the register's admission fields and the first terms attended are features, for
students who left, graduated or are still enrolled alike.  What comes later, such as
hours completed or terms attended, would tell the model who has finished rather than
who is at risk.  Students whose current status says they left (withdrew, were dismissed
or transferred) are positives, graduates are negatives; every student is scored.
Training is Spark ML's distributed optimizer over the feature vectors; no data
goes through the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import academic
from cohortlab.operators.features import age_at_admission, fill_entrance_exam, nearby_city_flag
from cohortlab.plans.ingest import current_attempts, current_register
from cohortlab.plans.scores import term_summary
from cohortlab.plans.status import current_status_table
from cohortlab.sources import work_root

#: Attended terms that the features may see.
EARLY_TERMS = 2

FEATURES = [
    "idade_que_entrou", "regiao_proxima", "classificacao_vestibular", "pontuacao_vestibular", "coeficiente_final",
    "melhor_semestral", "media_semestral", "frac_aprovadas", "frac_reprovadas", "frac_trancadas", "frac_canceladas",
    "frac_online", "tentativas_por_periodo",
]


def _safe(c: Column) -> Column:
    """Finite value or 0 (missing and infinite values carry no signal here)."""
    return F.when(c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")), c).otherwise(F.lit(0.0))


def early_features(register: DataFrame, attempts: DataFrame, terms: int = EARLY_TERMS) -> DataFrame:
    """One row of ``FEATURES`` per student of the register, from the admission fields
    and the first ``terms`` terms that the student attended."""
    summary = term_summary(attempts, register).where(F.col(academic.ORDINAL) <= terms)
    total = F.sum("n_tentativas")

    def share(outcome: str) -> Column:
        return F.sum(F.coalesce(f"qnt_de_disciplinas_{outcome}_no_periodo", F.lit(0))) / total

    per_student = summary.groupBy("mat_id").agg(
        F.max_by("coeficiente_acumulado", academic.ORDINAL).alias("coeficiente_final"),
        F.max("coeficiente_semestral").alias("melhor_semestral"),
        F.avg("coeficiente_semestral").alias("media_semestral"),
        share("ap").alias("frac_aprovadas"),
        share("rp").alias("frac_reprovadas"),
        share("tr").alias("frac_trancadas"),
        share("ca").alias("frac_canceladas"),
        F.avg(F.col("online").cast("double")).alias("frac_online"),
        (total / F.count(F.lit(1))).alias("tentativas_por_periodo"),
    )
    students = fill_entrance_exam(nearby_city_flag(age_at_admission(register)))
    return students.join(per_student, "mat_id", "left").select(
        "mat_id", *[_safe(F.col(c).cast("double")).alias(c) for c in FEATURES]
    )


def risk_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per accepted student: early features, current status and label (1 left, 0
    graduated, null otherwise)."""
    features = early_features(current_register(spark, source_dir), current_attempts(spark, source_dir))
    status = current_status_table(spark, source_dir).select("mat_id", "situacao_atual")
    label = (
        F.when(F.col("situacao_atual").isin(*academic.LEFT_STATUSES), F.lit(1.0))
        .when(F.col("situacao_atual") == academic.GRADUATED_STATUS, F.lit(0.0))
    )
    return features.join(status, "mat_id", "left").select("mat_id", "situacao_atual", label.alias("rotulo"), *FEATURES)


def fit_risk_model(features: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the scaler and logistic regression on the labelled rows."""
    labelled = features.where(F.col("rotulo").isNotNull())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol="rotulo", regParam=reg_param, maxIter=100),
    ])
    return pipeline.fit(labelled)


def score_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select("mat_id", "situacao_atual", "rotulo",
                         vector_to_array("probability")[1].alias("risco"),
                         F.col("prediction").alias("previsto"))


def dropout_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on students with a known outcome and score every student.

    The feature table is read by the scaler fit, the regression and the
    scoring, so it is checkpointed once into the session's shared folder: the
    attempt deduplication and term summary behind it run a single time.
    """
    work_root(spark)
    features = risk_features(spark, source_dir).checkpoint(eager=True)
    model = fit_risk_model(features)
    return score_risk(model, features)
