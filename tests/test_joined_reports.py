"""Joined reports on small made-up tables."""

from __future__ import annotations

import datetime as dt

from edulake.plans import joined_reports


def test_revisions_between_accepted_fetches(spark):
    at = lambda day: dt.datetime(2020, 3, day)
    rows = [
        (7, "u", at(3), 200, '[{"D1C":"1","V":"10"},{"D1C":"2","V":"x"},{"D1C":"2","V":"20"},{"V":"0"}]'),
        (9, "u", at(4), 500, "erro"),
        (3, "u", at(5), 200, '[{"D1C":"1","V":"11"},{"D1C":"2","V":"20"},{"D1C":"3"},{"V":null}]'),
        (4, "u", at(5), 200, "[]"),
        (1, "once", at(1), 200, '[{"D1C":"1","V":"1"}]'),
    ]
    payloads = spark.createDataFrame(rows, "request_id long, url string, fetched_at timestamp_ntz, http_status int, body string")
    found = [(r.request_id, r.previous_request_id, r.D1C, r.change, r.V_antes, r.V_depois) for r in joined_reports.revisions(payloads).collect()]
    assert sorted(found, key=str) == sorted(
        [
            (3, 7, "1", "changed", "10", "11"), (3, 7, "3", "added", None, None), (3, 7, None, "changed", "0", None),
            (4, 3, "1", "removed", "11", None), (4, 3, "2", "removed", "20", None), (4, 3, "3", "removed", None, None), (4, 3, None, "removed", None, None),
        ],
        key=str,
    )


def test_turnover_of_teachers(spark, tmp_path):
    census = [("c2017/a.CSV", 1, t) for t in (1, 1, 2, 3)] + [("c2018/a.CSV", 1, 1), ("c2018/b.CSV", 2, 1), ("c2018/a.CSV", 2, 2), ("c2017/a.CSV", 5, 9)]
    spark.createDataFrame(census, "source_file string, CO_ENTIDADE long, ID_DOCENTE long").write.parquet(f"{tmp_path}/teacher_census.parquet")
    found = joined_reports.school_teacher_turnover(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [(1, 2017, 3, 1, 1, 1, 1 / 3), (5, 2017, 1, 0, 0, 1, 0.0)]


def test_staffing_joins_both_censuses(spark, tmp_path):
    students = [("2017.CSV", 1, 5, None, "2", "2"), ("2017.CSV", 1, 5, None, "2", "1"), ("2017.CSV", 1, None, 8, "2", "1"), ("2018.CSV", 1, 5, 6, "4", "2"), ("2018.CSV", 2, None, 7, "2", None)]
    faculty = [("2018.CSV", 2, None, 3, "1", "5"), ("2018.CSV", 2, None, 4, "1", None), ("2018.CSV", 2, None, 3, "2", "1"), ("2019.CSV", 3, 1, None, "1", "5")]
    spark.createDataFrame(students, "source_file string, CO_IES long, CO_ALUNO long, ID_ALUNO long, TP_SITUACAO string, TP_MODALIDADE_ENSINO string").write.parquet(f"{tmp_path}/student_records.parquet")
    spark.createDataFrame(faculty, "source_file string, CO_IES long, CO_DOCENTE long, ID_DOCENTE long, TP_SITUACAO string, TP_ESCOLARIDADE string").write.parquet(f"{tmp_path}/faculty_records.parquet")
    found = sorted(map(tuple, joined_reports.institution_staffing(spark, str(tmp_path)).collect()))
    assert found == [(2017, 1, 1, 1, 0, 0, None), (2018, 1, 0, 0, 0, 0, None), (2018, 2, 1, 0, 2, 1, 0.5), (2019, 3, 0, 0, 0, 0, None)]
