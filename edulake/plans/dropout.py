"""Which enrollments end with the student leaving the course.

A logistic regression learns, from the 2017 and 2018 enrollment files, whether an
enrollment ends with status ``4`` (left the course), and scores every enrollment of
the latest (2019) file. No 2019 label is used for training.

Features: every coded answer of the row one-hot encoded (institution included),
the age and its band, and the years since entry; identifiers and the status itself are
left out. The 2017 layout is aligned first, so the same feature has the same name in
every vintage. Training and scoring are Spark ML stages, so both run distributed;
nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.datasets import higher_ed as he
from edulake.functions.scalars import age_band, file_year, to_integer
from edulake.lake import GOLD, default_lake
from edulake.plans.higher_ed import align
from edulake.sinks.layers import overwrite_layer, read_layer
from edulake.sources.raw import read_raw

LEFT_COURSE = "4"
TRAIN_VINTAGES = (2017, 2018)
SCORE_VINTAGE = 2019
CATEGORICAL = (
    "TP_CATEGORIA_ADMINISTRATIVA", "TP_ORGANIZACAO_ACADEMICA", "TP_TURNO", "TP_GRAU_ACADEMICO", "TP_MODALIDADE_ENSINO",
    "TP_NIVEL_ACADEMICO", "TP_COR_RACA", "TP_SEXO", "TP_NACIONALIDADE", "IN_DEFICIENCIA", "IN_TGD_AUTISMO",
    "IN_INGRESSO_VESTIBULAR", "IN_INGRESSO_ENEM", "IN_APOIO_SOCIAL", "IN_FINANCIAMENTO_ESTUDANTIL", "CO_IES", "age_band",
)
NUMERIC = ("age", "age_missing", "years_enrolled", "years_missing")


def features(records: DataFrame) -> DataFrame:
    """Aligned enrollment rows with model features, vintage and label (null when unknown)."""
    aligned = align(records, he.STUDENTS)
    age = to_integer("NU_IDADE")
    vintage = file_year("source_file")
    entry = to_integer("NU_ANO_INGRESSO")
    census = to_integer("NU_ANO_CENSO")
    enrolled = census - entry
    # Logarithms keep absurd ages and years from outweighing all others.
    flat = lambda value: F.coalesce(F.signum(value) * F.log1p(F.abs(value)), F.lit(0.0))
    out = aligned.select(
        vintage.alias("vintage"),
        "CO_ALUNO_CURSO",
        F.when(F.col("TP_SITUACAO").isNotNull(), (F.col("TP_SITUACAO") == LEFT_COURSE).cast("double")).alias("label"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("null")).alias(c) for c in CATEGORICAL if c != "age_band"],
        F.coalesce(age_band(age), F.lit("null")).alias("age_band"),
        flat(age).alias("age"),
        age.isNull().cast("double").alias("age_missing"),
        flat(enrolled).alias("years_enrolled"),
        enrolled.isNull().cast("double").alias("years_missing"),
    )
    return out


def dropout_pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=list(CATEGORICAL), outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=[*encoded, *NUMERIC], outputCol="features"),
            LogisticRegression(labelCol="label", featuresCol="features", regParam=0.001, elasticNetParam=0.0, maxIter=100),
        ]
    )


def train(records: DataFrame) -> PipelineModel:
    """Fit on the training vintages' rows with a known status.

    The feature rows are kept (memory, then disk) while the stages fit, so the index,
    encoder and solver passes do not recompute them from the raw table.
    """
    rows = features(records).filter(F.col("vintage").isin(list(TRAIN_VINTAGES)) & F.col("label").isNotNull())
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return dropout_pipeline().fit(rows)
    finally:
        rows.unpersist()


def score(model: PipelineModel, records: DataFrame) -> DataFrame:
    """Probability of leaving the course for every enrollment of the scored vintage."""
    rows = features(records).filter(F.col("vintage") == SCORE_VINTAGE)
    scored = model.transform(rows)
    return scored.select("CO_ALUNO_CURSO", vector_to_array("probability")[1].alias("p_saida"), "label")


def student_dropout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 2017-2018 enrollments, score every 2019 enrollment; scores written to gold."""
    lake = default_lake(spark)
    records = read_raw(spark, data_dir, "student_records")
    model = train(records)
    model.write().overwrite().save(lake.path("models", "student_dropout"))
    overwrite_layer(score(model, records), lake, GOLD, "student_dropout_scores")
    return read_layer(spark, lake, GOLD, "student_dropout_scores").select("CO_ALUNO_CURSO", "p_saida")
