"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

import pytest

from oracle import data_root
from podium.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "gold_leaderboard_2000_2016" in listed and "box_stats_entries" in listed
    assert "gold_leaderboard_2000_2016" in available_jobs()


def test_runs_a_job_into_a_new_folder_and_refuses_to_overwrite(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "leaderboard")
    tables = os.path.join(data_root(), "sf0.001")
    assert main(["gold_leaderboard_2000_2016", tables, out]) == 0
    assert spark.read.parquet(out).count() == 50
    with pytest.raises(Exception):
        main(["gold_leaderboard_2000_2016", tables, out])


def test_population_job_needs_and_reads_its_input(spark, capsys):
    assert main(["--list"]) == 0
    assert "population_vs_performance" in capsys.readouterr().out
    tables = os.path.join(data_root(), "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "relation")
    with pytest.raises(SystemExit):
        main(["population_vs_performance", tables, out])
    # Made-up figures for the test: one region with a population.
    people = os.path.join(tempfile.mkdtemp(prefix="run-"), "population")
    spark.createDataFrame([("Nowhere", 5)], "region string, population long").write.parquet(people)
    assert main(["population_vs_performance", tables, out, "--population", people]) == 0
    rows = {r["region"]: r for r in spark.read.parquet(out).collect()}
    assert rows["Nowhere"]["gold_medals"] == 0 and rows["Nowhere"]["populous"] is False
    assert len(rows) > 1
