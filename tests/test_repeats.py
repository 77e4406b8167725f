"""Rows that repeat are found by hashes; only they are moved and grouped by all columns."""

from __future__ import annotations

from collections import Counter

from podium.operators.relational import distinct_rows, split_by_repeats
from podium.plans import quality, winner_features
from podium.schemas import ENTRY_SCHEMA

ROWS = [(1, "a", None), (1, "a", None), (1, None, "a"), (2, "b", None), (None, None, None), (None, None, None), (3, "c", "c")]


def entry(number, medal=None):
    return (number, f"Athlete {number}", "F", 20.0, None, None, "Team", "AAA", "2000 Summer", 2000, "Summer", "City", "Judo", "Judo", medal)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parts_hold_every_row_and_repeats_stay_together(spark):
    once, again = (Counter(tuple(r) for r in part.collect()) for part in split_by_repeats(spark.createDataFrame(ROWS, "n int, a string, b string")))
    assert once + again == Counter(ROWS)
    assert set(once.values()) == {1} and not set(once) & set(again)


def test_distinct_rows_equal_distinct(spark):
    rows = spark.createDataFrame(ROWS, "n int, a string, b string")
    assert Counter(tuple(r) for r in distinct_rows(rows).collect()) == Counter(set(ROWS))


def test_only_rows_with_copies_are_grouped(spark):
    found = quality.repeated_entry_rows(spark.createDataFrame([entry(1), entry(2), entry(1), entry(1, "Gold")], ENTRY_SCHEMA))
    assert [(r.ID, r.Medal, r.copies) for r in found.collect()] == [(1, None, 2)]
    assert "LeftSemi" in plan(found)


def test_winner_features_keep_single_rows_in_place(spark):
    found = winner_features.winner_features(spark.createDataFrame([entry(1), entry(2), entry(1), entry(1, "Gold")], ENTRY_SCHEMA))
    assert sorted((r.ID, r.won) for r in found.collect()) == [(1, False), (1, True), (2, False)]
    assert "LeftAnti" in plan(found)
