"""Each job against its DuckDB statement over the same Parquet tables.

Runs on the 0.01 scale tables and on the small dirty copy (nulls, repeated
rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from oracle import data_root
from oracle import assert_same_rows, duck
from podium.plans import analyses as A
from podium.plans import entry_analyses as E
from podium.plans import jobs
from podium.plans import nations as N
from podium.plans import profiling as R
from podium.plans import quality as Q
from podium.plans import results_book as B
from podium.plans import sql_common
from podium.plans import winner_features as V

CASES = [
    (jobs.nation_games_panel, N.NATION_GAMES_PANEL_SQL),
    (jobs.region_sport_strength, N.REGION_SPORT_STRENGTH_SQL),
    (jobs.winner_model_features, V.WINNER_FEATURES_SQL),
    (jobs.denormalized, A.DENORMALIZE_SQL),
    (jobs.refugee_team_entries, A.REFUGEE_TEAM_ENTRIES_SQL),
    (jobs.refugee_team_breakdown, A.REFUGEE_TEAM_BREAKDOWN_SQL),
    (jobs.football_squad_sizes, A.FOOTBALL_SQUAD_SIZES_SQL),
    (jobs.nations_per_sport_1932, A.NATIONS_PER_SPORT_1932_SQL),
    (jobs.nations_per_sport_interwar, A.NATIONS_PER_SPORT_INTERWAR_SQL),
    (jobs.nations_per_sport_year, A.NATIONS_PER_SPORT_YEAR_SQL),
    (jobs.football_team_medals, A.FOOTBALL_TEAM_MEDALS_SQL),
    (jobs.football_team_medals_men, A.FOOTBALL_TEAM_MEDALS_MEN_SQL),
    (jobs.football_team_medals_women, A.FOOTBALL_TEAM_MEDALS_WOMEN_SQL),
    (jobs.physique_table, A.ATTRIBUTES_MEDALS_SQL),
    (jobs.physique_men, A.PHYSIQUE_MEN_SQL),
    (jobs.physique_women, A.PHYSIQUE_WOMEN_SQL),
    (jobs.physique_labelled, A.PHYSIQUE_LABELLED_SQL),
    (jobs.gold_leaderboard_2000_2016, A.GOLD_LEADERBOARD_2000_2016_SQL),
    (jobs.medal_table_by_region, A.MEDAL_TABLE_BY_REGION_SQL),
    (jobs.attributes_medals_by_athlete, E.ATTRIBUTES_MEDALS_BY_ATHLETE_SQL),
    (jobs.medal_table_by_nation, E.MEDAL_TABLE_BY_NATION_SQL),
    (jobs.gold_medals_by_event_2000_2016, E.GOLD_MEDALS_BY_EVENT_2000_2016_SQL),
    (jobs.edition_size, E.EDITION_SIZE_SQL),
    (jobs.editions_without_football, E.EDITIONS_WITHOUT_FOOTBALL_SQL),
    (jobs.women_share_by_year, E.WOMEN_SHARE_BY_YEAR_SQL),
    (jobs.athlete_physique_medals, E.ATHLETE_PHYSIQUE_MEDALS_SQL),
    (jobs.games_with_several_cities, E.GAMES_WITH_SEVERAL_CITIES_SQL),
    (jobs.normalize_missing_values, sql_common.NORMALIZED_ENTRIES_SQL),
    (jobs.validate_entries, Q.VALIDATE_ENTRIES_SQL),
    (jobs.repeated_entry_rows, Q.REPEATED_ENTRY_ROWS_SQL),
    (jobs.lookup_unmatched_codes, Q.LOOKUP_UNMATCHED_CODES_SQL),
    (jobs.duplicate_lookup_codes, Q.DUPLICATE_LOOKUP_CODES_SQL),
    (jobs.lookup_rows_without_region, Q.LOOKUP_ROWS_WITHOUT_REGION_SQL),
    (jobs.schema_profile_entries, R.SCHEMA_PROFILE_ENTRIES_SQL),
    (jobs.null_counts_entries, R.NULL_COUNTS_ENTRIES_SQL),
    (jobs.null_counts_lookup, R.NULL_COUNTS_LOOKUP_SQL),
    (jobs.numeric_columns_entries, R.NUMERIC_COLUMNS_ENTRIES_SQL),
    (jobs.entries_correlation, R.ENTRIES_CORRELATION_SQL),
    (jobs.box_stats_entries, R.BOX_STATS_ENTRIES_SQL),
    (jobs.box_outliers_entries, R.BOX_OUTLIERS_ENTRIES_SQL),
    (jobs.year_range, R.YEAR_RANGE_SQL),
    (jobs.preview_entries, R.PREVIEW_ENTRIES_SQL),
    (jobs.build_denormalized_table, A.DENORMALIZE_SQL),
    (jobs.build_attributes_medals_table, A.ATTRIBUTES_MEDALS_SQL),
    (jobs.replace_saved_table, jobs.REPLACE_SAVED_TABLE_SQL),
    (jobs.athlete_careers, E.ATHLETE_CAREERS_SQL),
    (jobs.age_quartiles_by_sport, E.AGE_QUARTILES_BY_SPORT_SQL),
    (jobs.sport_programme, E.SPORT_PROGRAMME_SQL),
    (jobs.team_summary, B.TEAM_SUMMARY_SQL),
    (jobs.event_podiums, B.EVENT_PODIUMS_SQL),
    (jobs.physique_medal_correlation, B.PHYSIQUE_MEDAL_CORRELATION_SQL),
    (jobs.medal_share_by_host, B.MEDAL_SHARE_BY_HOST_SQL),
]

ORDERED = {jobs.preview_entries, jobs.gold_leaderboard_2000_2016}


def _folders():
    return [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), f))]


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb(spark, folder, job, sql):
    tables = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, tables), tables, sql, ordered=job in ORDERED)


@pytest.mark.parametrize("folder", _folders())
def test_team_medals_split_by_sex(spark, folder):
    tables = os.path.join(data_root(), folder)
    both = {tuple(r) for r in jobs.football_team_medals(spark, tables).collect()}
    men = {tuple(r) for r in jobs.football_team_medals_men(spark, tables).collect()}
    women = {tuple(r) for r in jobs.football_team_medals_women(spark, tables).collect()}
    assert men == {r for r in both if r[1] == "M"}
    assert women == {r for r in both if r[1] == "F"}


@pytest.mark.parametrize("folder", _folders())
def test_approximate_athletes_per_games_is_close(spark, folder):
    tables = os.path.join(data_root(), folder)
    got = {r.Games: r.athlete_count for r in jobs.athletes_per_games_approx(spark, tables).collect()}
    exact_sql = f"WITH {sql_common.ENTRIES_CTE} SELECT Games, count(DISTINCT ID) FROM entries GROUP BY Games"
    want = dict(duck(tables).execute(exact_sql).fetchall())
    assert set(got) == set(want)
    for games, exact in want.items():
        if exact < 100:
            assert got[games] == exact
        else:
            assert abs(got[games] - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", _folders())
def test_approximate_box_stats_stay_within_rank_error(spark, folder):
    tables = os.path.join(data_root(), folder)
    approx = {r.column_name: r for r in jobs.box_stats_approx(spark, tables).collect()}
    long_sql = f"WITH {sql_common.ENTRIES_CTE} SELECT " + ", ".join(
        f"list({c} ORDER BY {c}) FILTER (WHERE {c} IS NOT NULL)" for c in ("ID", "Age", "Height", "Weight", "Year")
    ) + " FROM entries"
    columns = dict(zip(("ID", "Age", "Height", "Weight", "Year"), duck(tables).execute(long_sql).fetchone()))
    for name, values in columns.items():
        n = len(values)
        row = approx[name]
        assert row.q1 <= row.median <= row.q3
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            target = p * (n - 1)
            ranks = [i for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
