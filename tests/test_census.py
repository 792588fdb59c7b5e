"""Census jobs: school teachers, higher-education students and faculty."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from edulake.datasets import higher_ed as he
from edulake.functions.decode import CodebookError, decode_from_table
from edulake.plans import higher_ed


def test_rerun_does_not_duplicate(spark, sf0001):
    first = higher_ed.higher_ed_faculty(spark, sf0001).count()
    second = higher_ed.higher_ed_faculty(spark, sf0001).count()
    raw = spark.read.parquet(f"{sf0001}/faculty_records.parquet").count()
    assert first == second == raw


def test_student_gold_partitions_prune(spark, sf0001):
    higher_ed.higher_ed_students(spark, sf0001)
    df = spark.table(he.STUDENTS.gold_name).filter(F.col("Ano") == F.lit("2018-01-01").cast("date"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Ano" in plan
    assert df.count() == spark.read.parquet(f"{sf0001}/student_records.parquet").filter("NU_ANO_CENSO = '2018'").count()


def test_decoding_has_no_python_in_plan(spark, sf0001):
    gold = higher_ed.decoded(higher_ed.align(spark.read.parquet(f"{sf0001}/student_records.parquet"), he.STUDENTS), he.STUDENTS)
    plan = gold._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_course_codebook_with_repeated_code_is_refused(spark):
    rows = spark.createDataFrame([("A",)], "c string")
    book = spark.createDataFrame([("A", "x"), ("A", "y")], "code string, label string")
    with pytest.raises(CodebookError):
        decode_from_table(rows, ["c"], book)


def test_ages_and_years_are_matched_once_per_row(spark):
    columns = ["source_file", *he.STUDENTS.layout]
    rows = spark.createDataFrame([("2018/ALUNOS.CSV", *["30"] * (len(columns) - 1))], ", ".join(f"{c} string" for c in columns))
    decoded = higher_ed.decoded(rows, he.STUDENTS)
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") == 3  # the age, the census year and the year of the file
    assert decoded.select("Idade", "Grupo_de_Idade").first() == (30, "30 a 49")
