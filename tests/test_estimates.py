"""Sketch estimates against exact, brute-force counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from edulake.functions.scalars import file_region, file_year, to_integer
from edulake.plans import reports


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_teachers_within_five_percent(spark, request, folder):
    data = request.getfixturevalue(folder)
    est = reports.approx_distinct_teachers(spark, data)
    raw = spark.read.parquet(f"{data}/teacher_census.parquet")
    exact = raw.groupBy(file_year("source_file").alias("ano"), file_region("source_file").alias("regiao")).agg(
        F.count_distinct("ID_DOCENTE").alias("exact")
    )
    rows = est.join(exact, ["ano", "regiao"], "full").collect()
    assert rows and all(abs(r.docentes_aprox - r.exact) <= 0.05 * r.exact for r in rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_students_within_five_percent(spark, request, folder):
    data = request.getfixturevalue(folder)
    est = reports.approx_distinct_students(spark, data)
    raw = spark.read.parquet(f"{data}/student_records.parquet")
    v = file_year("source_file")
    exact = raw.groupBy(v.alias("ano"), "CO_IES").agg(
        F.count_distinct(F.when(v == 2017, F.col("CO_ALUNO")).otherwise(F.col("ID_ALUNO"))).alias("exact")
    )
    rows = est.join(exact, ["ano", "CO_IES"], "full").collect()
    assert rows and all(abs(r.alunos_aprox - r.exact) <= 0.05 * max(r.exact, 1) for r in rows)


def test_age_quartiles_within_rank_error(spark, sf001):
    est = {(r.dataset, r.ano): r for r in reports.approx_age_quantiles(spark, sf001).collect()}
    tables = {"teachers": "teacher_census", "students": "student_records", "faculty": "faculty_records"}
    for dataset, table in tables.items():
        raw = spark.read.parquet(f"{sf001}/{table}.parquet")
        ages = raw.select(file_year("source_file").alias("ano"), to_integer("NU_IDADE").alias("age")).filter("age is not null")
        for ano in [r.ano for r in ages.select("ano").distinct().collect()]:
            values = sorted(r.age for r in ages.filter(F.col("ano") == ano).collect())
            n = len(values)
            row = est[(dataset, ano)]
            assert row.n == n
            for q, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
                ranks = [i + 1 for i, v in enumerate(values) if v == got]
                assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1
