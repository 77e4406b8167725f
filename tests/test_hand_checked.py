"""Hand-checked cases: a tiny entry table whose answers were worked out by hand.

These pin down the counting rules that an oracle sharing the same misreading
could not catch: entries against athletes, a squad's medal counting once,
rounding half up, the smaller mode on ties, NULL groups kept, tie order.
"""

from __future__ import annotations

import pytest

from podium.plans import analyses as A
from podium.plans import entry_analyses as E
from podium.schemas import ENTRY_SCHEMA, LOOKUP_SCHEMA

LOOKUP = [
    ("AAA", "Alpha", None),
    ("BBB", "Beta", None),
    ("ROT", None, "Refugee Olympic Team"),
    ("TUV", None, "Tuvalu"),
    ("UNK", None, None),
]

# (ID, Sex, Height, Weight, NOC, Year, Season, Sport, Event, Medal)
ROWS = [
    (1, "M", 180.0, 80.0, "AAA", 2016, "Summer", "Football", "e1", "Gold"),
    (2, "M", 170.0, 60.0, "AAA", 2016, "Summer", "Football", "e1", "Gold"),
    (3, "M", None, 70.0, "BBB", 2016, "Summer", "Football", "e1", "Silver"),
    (4, "M", 175.0, None, "BBB", 2016, "Summer", "Football", "e1", "Silver"),
    (5, "M", 185.0, 85.0, "BBB", 2016, "Summer", "Football", "e1", None),
    (6, "F", 165.0, 55.0, "BBB", 1996, "Summer", "Football", "e2", "Bronze"),
    (7, "M", 200.0, 90.0, "AAA", 2000, "Summer", "Swimming", "e3", "Gold"),
    (7, "M", 200.0, 90.0, "AAA", 2000, "Summer", "Swimming", "e4", "Gold"),
    (8, "M", 170.0, 60.0, "BBB", 1932, "Summer", "Swimming", "e3", "Gold"),
    (9, "F", 160.0, 50.0, "ROT", 2016, "Summer", "Swimming", "e5", None),
    (9, "F", 160.0, 50.0, "ROT", 2016, "Summer", "Swimming", "e6", None),
    (10, "F", 170.0, 65.0, "ZZZ", 2014, "Winter", "Ice Hockey", "e7", "Gold"),
    (11, "F", 150.0, 45.0, "AAA", 1936, "Summer", "Diving", "e8", None),
    (12, "M", 178.0, 72.0, "BBB", 1932, "Summer", "Swimming", "e3", None),
]


@pytest.fixture(scope="module")
def d(spark):
    entries = spark.createDataFrame(
        [
            (i, f"Athlete {i}", sex, 25.0, h, w, "Team", noc, f"{y} {season}", y, season, "City", sport, event, medal)
            for (i, sex, h, w, noc, y, season, sport, event, medal) in ROWS
        ],
        ENTRY_SCHEMA,
    )
    lookup = spark.createDataFrame(LOOKUP, LOOKUP_SCHEMA)
    return A.denormalize(entries, lookup).cache()


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_unmatched_entries_survive(d):
    assert d.count() == 14
    zzz = d.where("NOC = 'ZZZ'").collect()
    assert [(r.region, r.notes) for r in zzz] == [(None, None)]


def test_team_selected_by_notes(d):
    assert rows(A.team_entries(d), "ID", "Event") == [(9, "e5"), (9, "e6")]
    assert rows(A.team_breakdown(d), "Sex", "Sport", "entry_count") == [("F", "Swimming", 2)]


def test_squad_sizes_round_half_up_and_lower_mode(d):
    got = [tuple(r) for r in A.squad_sizes(d).collect()]
    assert got == [(1, 1, 1.0, 1, 1, 1996, "F"), (3, 2, 3.0, 2, 2, 2016, "M")]


def test_nations_per_sport(d):
    assert rows(A.nations_per_sport(d, 1932), "Sport", "nation_count") == [("Swimming", 1)]
    got = [tuple(r) for r in A.nations_per_sport_year(d, A.INTERWAR_YEARS).collect()]
    assert got == [("Diving", 1936, 1), ("Swimming", 1932, 1)]


def test_team_medals_count_a_squad_once(d):
    cols = ("NOC", "Sex", "gold_medal_total", "silver_medal_total", "bronze_medal_total", "total_medals")
    men = rows(A.team_medals(d, sex="M"), *cols)
    women = rows(A.team_medals(d, sex="F"), *cols)
    both = rows(A.team_medals(d), *cols)
    assert men == [("AAA", "M", 1, 0, 0, 1), ("BBB", "M", 0, 1, 0, 1)]
    assert women == [("BBB", "F", 0, 0, 1, 1)]
    assert both == sorted(men + women, key=repr)


def test_attributes_medals_weighted_by_entries(d):
    am = A.attributes_medals(d)
    assert am.count() == 8
    swim_gold = am.where("Sport = 'Swimming' AND Sex = 'M' AND Medal = 'Gold'").collect()
    assert [(r.average_height, r.average_weight) for r in swim_gold] == [(190.0, 80.0)]
    assert swim_gold[0].Weight_Porpotion_by_Height == pytest.approx(80 / 190)
    assert am.where("Medal = 'Silver'").count() == 0


def test_physique_filters_keep_no_medal_group(d):
    am = A.attributes_medals(d)
    men = rows(A.physique(am, sex="M"), "Sport", "Medal")
    assert men == sorted([("Swimming", "Gold"), ("Swimming", None)], key=repr)
    women = [tuple(r) for r in A.physique(am, sex="F").collect()]
    assert women == [(160.0, 50.0, 0.3125, "Swimming", "F", None)]
    labelled = [tuple(r) for r in A.physique_labelled(am).collect()]
    assert labelled == [("Diving_F", 150.0, 45.0, 0.3, None)]


def test_gold_leaderboard_counts_entries_and_breaks_ties_by_code(d):
    got = [tuple(r) for r in A.gold_leaderboard(d).collect()]
    assert got == [("AAA", 4), ("ZZZ", 1), ("BBB", 0), ("ROT", 0)]


def test_sport_programme_by_hand(spark):
    # (Sport, Season, Year, Event); a repeated row, a NULL season, a NULL event.
    rows = [
        ("Rowing", "Summer", 1900, "r1"),
        ("Rowing", "Summer", 1900, "r1"),
        ("Rowing", "Summer", 1912, "r2"),
        ("Rowing", "Summer", 2016, None),
        ("Rowing", None, 1920, "r3"),
        ("Curling", "Winter", 1924, "c1"),
    ]
    entries = spark.createDataFrame(
        [
            (1, "Athlete 1", "F", 25.0, 170.0, 60.0, "Team", "AAA", f"{y} {season}", y, season, "City", sport, event, None)
            for (sport, season, y, event) in rows
        ],
        ENTRY_SCHEMA,
    )
    got = {
        (r["Sport"], r["Season"]): (r["first_year"], r["last_year"], r["editions"], r["event_count"], r["entry_count"])
        for r in E.sport_programme(entries).collect()
    }
    assert got == {
        ("Rowing", "Summer"): (1900, 2016, 3, 2, 4),
        ("Rowing", None): (1920, 1920, 1, 1, 1),
        ("Curling", "Winter"): (1924, 1924, 1, 1, 1),
    }
