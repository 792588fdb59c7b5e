"""Dropout model: held-out quality on the latest year, and no use of its labels."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from edulake.plans import dropout
from tests.conftest import data_root


def test_held_out_quality(spark):
    records = spark.read.parquet(os.path.join(data_root(), "sf0.1", "student_records.parquet"))
    scored = dropout.score(dropout.train(records), records).filter(F.col("label").isNotNull()).cache()
    assert scored.count() >= 20_000
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_saida", labelCol="label").evaluate(scored)
    mean_p, rate = scored.agg(F.avg("p_saida"), F.avg("label")).first()
    assert auc >= 0.62
    assert abs(mean_p - rate) <= 0.02
    assert scored.filter((F.col("p_saida") < 0) | (F.col("p_saida") > 1)).count() == 0


def test_latest_year_labels_are_not_used(spark, sf001):
    records = spark.read.parquet(f"{sf001}/student_records.parquet")
    scrambled = records.withColumn(
        "TP_SITUACAO",
        F.when(F.col("source_file").contains("2019"), F.lit(dropout.LEFT_COURSE)).otherwise(F.col("TP_SITUACAO")),
    )
    a = dropout.score(dropout.train(records), records).select("p_saida").collect()
    b = dropout.score(dropout.train(scrambled), scrambled).select("p_saida").collect()
    assert sorted(round(r.p_saida, 9) for r in a) == sorted(round(r.p_saida, 9) for r in b)
