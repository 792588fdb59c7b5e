"""All gold jobs: one refresh, reruns that change nothing, restarts that end the same."""

from __future__ import annotations

from dataclasses import replace
from threading import Barrier

from hypothesis import given, settings
from hypothesis import strategies as st

from edulake.functions import codebooks
from edulake.functions.decode import decode, decode_strict
from edulake.plans.job import JobSpec


def _meeting_job(*inputs: str) -> JobSpec:
    """A job that goes on only once a second run of it has begun."""
    both = Barrier(2, timeout=60)

    def body(ctx, given):
        both.wait()
        return ctx.publish(given[inputs[0]], "Encontro")

    return JobSpec("meeting", inputs, body, "Encontro")


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.sampled_from(["1", "2", "9", "x", " 1", "Total", "Frequenta escola ou creche", ""])), max_size=40))
def test_decoding_keeps_every_row(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    out = df.select(decode("c", codebooks.HIGHER_SEXO).alias("a"), decode_strict("c", codebooks.SURVEY_ATTENDANCE).alias("b"))
    rows = out.collect()
    assert len(rows) == len(values)
    assert [r.a for r in rows].count(None) == values.count(None)
