"""The command-line entry."""

from __future__ import annotations

from edulake.__main__ import main


def test_cli_runs_named_jobs_and_rejects_unknown_ones(spark, sf0001, capsys):
    assert main([]) == 2
    assert main([sf0001, "no_such_job"]) == 2
    assert main([sf0001, "survey_illiteracy"]) == 0
    out = capsys.readouterr().out.strip().splitlines()[-1].split("\t")
    assert out[0] == "Analfabetismo" and int(out[1]) > 0 and out[2] == "ok"
