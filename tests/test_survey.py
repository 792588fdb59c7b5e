"""Household-survey jobs: payload acceptance, latest fetch, typed gold tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from edulake.plans import survey
from edulake.sources import payloads as pl


def test_survey_gold_is_sorted(spark, sf001):
    rows = survey.survey_population(spark, sf001).collect()
    keys = [(r.Ano, r.Grupo_de_Idade or "", r.Sexo or "") for r in rows]
    assert keys == sorted(keys)


def test_acceptance_reasons(spark):
    # Made-up responses for the test: one of each kind.
    rows = [
        (1, 6407, "u1", 200, '[{"V":"1","D3N":"2017"}]'),
        (2, 6407, "u1", 500, "Erro interno"),
        (3, 6407, "u2", 200, "   "),
        (4, 6407, "u2", 200, '[{"V":"1"'),
        (5, 6407, "u3", 200, '{"V":"1"}'),
        (6, 6407, "u3", 200, '[{"V":"1"}, 3]'),
        (7, 6407, "u4", 200, None),
        (8, 6407, "u4", 200, "[]"),
        (9, 6407, "u5", 200, '[{"V":"1"}] lixo'),
        (10, 6407, "u5", 200, '[{"V":"1"}]]'),
        (11, 6407, "u5", 200, '[{"V":"1"}]}'),
        (12, 6407, "u5", 200, '[{"V":"1"}]},{"body":[]'),
        (14, 6407, "u5", 200, '[{"V":"1"}],"x":1'),
        (15, 6407, "u5", 200, "[{'V':'1'}]"),
        (16, 6407, "u5", 200, '[{"V":NaN}]'),
        (13, 6407, "u5", 200, ' [{"V":"1", "other":{"x":[1]}}, {}] '),
    ]
    df = spark.createDataFrame(rows, "request_id long, table_code int, url string, http_status int, body string")
    got = {r.request_id: r.reason for r in pl.quarantine(df).collect()}
    assert got == {2: "status", 3: "empty", 4: "unparsable", 5: "unparsable", 6: "unparsable", 7: "empty", **dict.fromkeys((9, 10, 11, 12, 14, 15, 16), "unparsable")}


def test_bodies_are_parsed_once_and_by_several_tasks(spark):
    # Made-up responses for the test, all in one partition.
    rows = spark.range(40).selectExpr(
        "id AS request_id", "6407 AS table_code", "'u' AS url", "timestamp_ntz'2020-03-01' AS fetched_at", "200 AS http_status", """concat('[{"V":"', id, '"},{"V":"2"}]') AS body"""
    ).coalesce(1)
    records = pl.payload_records(rows)
    assert records._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 2  # the two ways to read a body
    assert records.groupBy(F.spark_partition_id()).count().count() > 1 or spark.sparkContext.defaultParallelism == 1
    assert records.count() == 80


def test_latest_fetch_ignores_later_failures(spark):
    import datetime as dt

    t = dt.datetime(2020, 3, 1)
    rows = [
        (1, 6407, "u", t, 200, '[{"V":"1"}]'),
        (2, 6407, "u", t + dt.timedelta(days=1), 500, "falhou"),
        (3, 6407, "u", t, 200, '[{"V":"2"}]'),
    ]
    df = spark.createDataFrame(rows, "request_id long, table_code int, url string, fetched_at timestamp_ntz, http_status int, body string")
    row = pl.latest_by_url(df).first()
    assert (row.fetches, row.accepted, row.request_id) == (3, 2, 3)


def test_newer_empty_response_replaces_older_records(spark):
    import datetime as dt

    # Made-up responses for the test: a url's latest accepted answer has no records any more.
    t = dt.datetime(2020, 3, 1)
    record = '[{"V":"1","D3N":"2018","D1C":"1","D4N":"Total","D5N":"Total"}]'
    rows = [(1, 6407, "u", t, 200, record), (2, 6407, "u", t + dt.timedelta(days=1), 200, "[]"), (3, 6407, "v", t, 200, record)]
    df = spark.createDataFrame(rows, "request_id long, table_code int, url string, fetched_at timestamp_ntz, http_status int, body string")
    kept = pl.latest_records(pl.payload_records(df), pl.classified(df))
    assert [r.request_id for r in kept.collect()] == [3]


def test_label_record_and_placeholders_drop_out(spark):
    # Made-up response: a label record, a placeholder, a comma decimal and two values.
    body = (
        '[{"V":"Valor","D3N":"Ano","D1C":"Unidade","D4N":"Sexo","D5N":"Idade"},'
        '{"V":"...","D3N":"2018","D1C":"1","D4N":"Homens","D5N":"0 a 4 anos"},'
        '{"V":"6,8","D3N":"2018","D1C":"1","D4N":"Homens","D5N":"5 a 9 anos"},'
        '{"V":"12.7","D3N":"2018","D1C":"1","D4N":"Total","D5N":"0 a 4 anos"},'
        '{"V":"2147484","D3N":"2019","D1C":"1","D4N":"Total","D5N":"0 a 4 anos"}]'
    )
    import datetime as dt

    df = spark.createDataFrame([(1, 6407, "u", dt.datetime(2020, 1, 1), 200, body)],
                               "request_id long, table_code int, url string, fetched_at timestamp_ntz, http_status int, body string")
    silver = survey.survey_silver(pl.payload_records(df), pl.classified(df), survey.POPULATION)
    assert sorted(r.Valor for r in silver.collect()) == [12000, 2147484000]
    assert silver.filter(F.col("Ano").isNull()).count() == 0
