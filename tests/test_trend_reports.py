"""Reports over the years: against reference SQL, and on small made-up tables."""

from __future__ import annotations

import pytest

from edulake.plans import trend_reports as tr
from edulake.sql import reference_sql
from tests.oracle import assert_same_bag

STUDENT_COLUMNS = (
    "source_file string, CO_IES long, CO_ALUNO long, ID_ALUNO long, TP_SITUACAO string, NU_ANO_INGRESSO string, TP_SEXO string, NU_IDADE string"
)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (tr.answer_drift, reference_sql("plans", "answer_drift")),
        (tr.student_cohort_flow, reference_sql("plans", "student_cohort_flow")),
        (tr.higher_ed_enrollment_rate, tr.enrollment_rate_reference()),
        (tr.spending_and_quality, reference_sql("plans", "spending_and_quality")),
        (tr.safe_student_release, reference_sql("plans", "safe_student_release")),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_report_matches_reference_sql(spark, request, folder, query, sql):
    data = request.getfixturevalue(folder)
    assert_same_bag(query(spark, data), data, sql)


def test_drift_counts_null_as_an_answer_and_skips_gaps(spark):
    answers = [(2017, "1", 3), (2017, None, 1), (2018, "1", 2), (2018, "2", 2), (2020, "9", 5)]
    rows = spark.createDataFrame([("d", "c", *a) for a in answers], "dataset string, column_name string, ano int, code string, rows long")
    assert [tuple(r) for r in tr.drift(rows).collect()] == [("d", "c", 2018, 0.5, 1, 0)]
    doubled = rows.selectExpr("dataset", "column_name", "ano", "code", "if(ano = 2018, 2 * rows, rows) AS rows")
    assert tr.drift(doubled).collect() == tr.drift(rows).collect()


def _write_students(spark, folder, rows):
    """Made-up enrollment rows in the census layout; columns not given are null."""
    from edulake.datasets import higher_ed as he

    df = spark.createDataFrame(rows, STUDENT_COLUMNS)
    missing = [c for c in (*he.STUDENT_LAYOUT, *he.STUDENTS.old_names) if c not in df.columns]
    df.selectExpr("*", *(f"cast(null as string) as {c}" for c in missing)).write.parquet(f"{folder}/student_records.parquet")


def test_cohorts_keep_graduates_and_follow_the_earliest_entry_year(spark, tmp_path):
    _write_students(spark, tmp_path, [
        ("2017.CSV", 1, 10, None, "6", "2015", None, None),  # graduated, and back in 2019
        ("2019.CSV", 1, None, 10, "2", "2019", None, None),
        ("2017.CSV", 1, 11, None, "2", "20x5", None, None),  # the entry year comes from a later file
        ("2018.CSV", 1, None, 11, "3", "2015", None, None),
        ("2018.CSV", 1, None, 11, "3", "2015", None, None),
        ("2019.CSV", 2, None, 12, None, None, None, None),
        ("2019.CSV", 2, None, None, "2", "2015", None, None),
    ])
    found = sorted(tr.student_cohort_flow(spark, str(tmp_path)).collect())
    assert [tuple(r) for r in found] == [
        (1, 2015, 2017, 2, 1, 1, 0, 0.0), (1, 2015, 2018, 2, 1, 1, 0, 0.0), (1, 2015, 2019, 2, 1, 0, 1, 0.5), (2, None, 2019, 1, 0, 0, 1, 1.0),
    ]


def test_rare_traits_are_suppressed_and_small_institutions_hidden(spark):
    common = [(2019, 1, "a", None, person) for person in range(5)]
    rare = [(2019, 1, "b", "x", 7)] * 9 + [(2019, 1, "b", "x", None), (2019, 1, "c", "x", 8)]
    many_rare = [(2019, 2, f"t{person}", "x", person) for person in range(5)]
    rows = spark.createDataFrame(common + rare + many_rare, "ano int, school long, sex string, band string, person long")
    released = tr.suppress_rare(rows, "person", ["ano"], "school", ["sex", "band"])
    hidden = "Suprimido"
    assert sorted(map(tuple, released.collect()), key=str) == sorted(
        [(2019, 1, "a", None)] * 5 + [(2019, None, hidden, hidden)] * 11 + [(2019, 2, hidden, hidden)] * 5, key=str
    )
