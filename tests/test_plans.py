"""Physical plans: what Spark is asked to do, read from explain()."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from oracle import data_root
from podium.plans import jobs
from podium.sources.tables import read_entries, read_lookup
from podium.operators.relational import left_lookup_join, size_in_bytes


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables() -> str:
    return os.path.join(data_root(), "sf0.01")


def test_lookup_is_broadcast(spark, tables):
    text = plan(jobs.denormalized(spark, tables))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_lookup_size_needs_no_job(spark, tables):
    seen = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "lookup join")
    entries, lookup = read_entries(spark, tables), read_lookup(spark, tables)
    before = len(seen.getJobIdsForGroup("planning"))
    assert 0 < size_in_bytes(lookup) < 100_000 < size_in_bytes(entries)
    left_lookup_join(entries, lookup, "NOC")
    assert len(seen.getJobIdsForGroup("planning")) == before
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_large_lookup_falls_back_to_salted_shuffle_join(spark, tables):
    joined = left_lookup_join(read_entries(spark, tables), read_lookup(spark, tables), "NOC", max_broadcast_bytes=10)
    text = plan(joined)
    # The join keys include the salt; Spark may still broadcast the small
    # salted lookup on its own size statistics.
    assert "__salt" in text and "xxhash64" in text
    broadcast = left_lookup_join(read_entries(spark, tables), read_lookup(spark, tables), "NOC")
    # repr, because the raw rows hold NaN, which never equals itself.
    assert sorted(map(repr, joined.collect())) == sorted(map(repr, broadcast.collect()))


def test_leaderboard_is_top_k_with_pushed_filter(spark, tables):
    text = plan(jobs.gold_leaderboard_2000_2016(spark, tables))
    assert "TakeOrderedAndProject" in text
    assert "GreaterThanOrEqual(Year,2000)" in text and "LessThanOrEqual(Year,2016)" in text


def test_scan_reads_only_needed_columns(spark, tables):
    text = plan(jobs.nations_per_sport_1932(spark, tables))
    entry_scan = [line for line in text.splitlines() if "ReadSchema" in line and "Sport" in line]
    assert entry_scan, text
    assert "Name" not in entry_scan[0] and "Height" not in entry_scan[0]


def test_no_sort_between_squad_aggregates(spark, tables):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        jobs.football_squad_sizes(spark, tables).explain()
    sorts = [line for line in out.getvalue().splitlines() if "Sort [" in line]
    # Only the final ordering by Year, Sex sorts.
    assert len(sorts) == 1 and "Year" in sorts[0]


def test_string_filters_reach_the_scan(spark, tables):
    text = plan(jobs.football_squad_sizes(spark, tables))
    assert "EqualTo(Sport,Football)" in text
    text = plan(jobs.physique_men(spark, tables))
    assert "In(Sport," in text and "EqualTo(Sex,M)" in text


ANALYSES = [
    jobs.denormalized,
    jobs.football_team_medals,
    jobs.physique_table,
    jobs.edition_size,
    jobs.repeated_entry_rows,
    jobs.entries_correlation,
    jobs.box_stats_entries,
    jobs.athletes_per_games_approx,
    jobs.validate_entries,
]


@pytest.mark.parametrize("job", ANALYSES, ids=[j.__name__ for j in ANALYSES])
def test_analyses_run_without_python(spark, tables, job):
    text = plan(job(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas"):
        assert node not in text
