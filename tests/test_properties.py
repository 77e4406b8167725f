"""Properties on generated entry tables, checked against plain-Python versions.

The generated rows are made up for the tests: random codes, sports and
medals, with NULL, NaN, missing tokens and repeated rows mixed in.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from podium.functions.missing import MISSING_TOKENS, normalize_missing
from podium.operators import profile as P
from podium.plans import analyses as A
from podium.plans import quality as Q
from podium.schemas import ENTRY_COLUMNS, ENTRY_SCHEMA, LOOKUP_SCHEMA

CODES = ["AAA", "BBB", "CCC", "aaa", "NA", None]
SPORTS = ["Football", "Swimming", "Diving", "", None]
MEDALS = ["Gold", "Silver", "Bronze", "gold", "NA", "", None]
MEASURES = [None, float("nan"), 150.0, 165.5, 180.0, 0.0]

entry = st.tuples(
    st.integers(1, 6),
    st.sampled_from(["M", "F", "m", None]),
    st.sampled_from(MEASURES),
    st.sampled_from(MEASURES),
    st.sampled_from(CODES),
    st.sampled_from([1932, 1996, 2000, 2008, 2016]),
    st.sampled_from(SPORTS),
    st.sampled_from(["e1", "e2"]),
    st.sampled_from(MEDALS),
)
tables = st.lists(entry, min_size=0, max_size=25).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), max_size=5).map(lambda extra: rows + extra) if rows else st.just(rows)
)
LOOKUP = [("AAA", "Alpha", None), ("BBB", None, "Refugee Olympic Team"), ("BBB", "Beta", "twice"), ("DDD", "Delta", None)]

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    full = [
        (i, f"N{i}", sex, 20.0, h, w, "T", noc, f"{y} Summer", y, "Summer", "C", sport, event, medal)
        for (i, sex, h, w, noc, y, sport, event, medal) in rows
    ]
    return spark.createDataFrame(full, ENTRY_SCHEMA).repartition(3)


def _clean(v):
    if isinstance(v, str) and v in MISSING_TOKENS:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _d_rows(rows):
    """Brute-force denormalize: clean values, then one row per matching lookup row."""
    out = []
    for (i, sex, h, w, noc, y, sport, event, medal) in rows:
        r = dict(ID=i, Sex=_clean(sex), Height=_clean(h), Weight=_clean(w), NOC=_clean(noc), Year=y,
                 Sport=_clean(sport), Event=event, Medal=_clean(medal))
        matches = [lk for lk in LOOKUP if r["NOC"] is not None and lk[0] == r["NOC"]]
        for lk in matches or [(None, None, None)]:
            out.append(dict(r, region=lk[1], notes=lk[2]))
    return out


@SETTINGS
@given(rows=tables)
def test_team_medals_match_brute_force(spark, rows):
    d = A.denormalize(_frame(spark, rows), spark.createDataFrame(LOOKUP, LOOKUP_SCHEMA))
    got = {(r.NOC, r.Sex): tuple(r)[2:] for r in A.team_medals(d).collect()}
    combos = {(r["NOC"], r["Sex"], r["Year"], r["Medal"]) for r in _d_rows(rows)
              if r["Sport"] == "Football" and r["Medal"] is not None}
    want = defaultdict(lambda: [0, 0, 0])
    for noc, sex, _, medal in combos:
        counts = want[(noc, sex)]
        if medal in ("Gold", "Silver", "Bronze"):
            counts[("Gold", "Silver", "Bronze").index(medal)] += 1
    assert got == {k: (g, s, b, g + s + b) for k, (g, s, b) in want.items()}


@SETTINGS
@given(rows=tables)
def test_gold_leaderboard_matches_brute_force(spark, rows):
    d = A.denormalize(_frame(spark, rows), spark.createDataFrame(LOOKUP, LOOKUP_SCHEMA))
    got = [tuple(r) for r in A.gold_leaderboard(d, 2000, 2016, 3).collect()]
    counts = Counter()
    for r in _d_rows(rows):
        if 2000 <= r["Year"] <= 2016:
            counts[r["NOC"]] += r["Medal"] == "Gold"
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is not None, kv[0] or ""))
    assert got == ranked[:3]


@SETTINGS
@given(rows=tables)
def test_denormalize_keeps_every_entry_per_lookup_match(spark, rows):
    d = A.denormalize(_frame(spark, rows), spark.createDataFrame(LOOKUP, LOOKUP_SCHEMA))
    assert d.count() == len(_d_rows(rows))
    assert d.columns[7] == "region" and d.columns[-1] == "notes"


@SETTINGS
@given(rows=tables)
def test_missing_and_present_counts_add_up(spark, rows):
    df = _frame(spark, rows)
    nulls = {r.column_name: r.null_count for r in P.null_counts(df).collect()}
    prof = {r.column_name: (r.non_null_count, r.row_count) for r in P.schema_profile(df).collect()}
    assert set(nulls) == set(ENTRY_COLUMNS)
    for c in ENTRY_COLUMNS:
        assert nulls[c] + prof[c][0] == prof[c][1] == len(rows)
    assert nulls["Medal"] == sum(_clean(r[8]) is None for r in rows)


@SETTINGS
@given(rows=tables)
def test_results_do_not_depend_on_partitioning(spark, rows):
    df = normalize_missing(_frame(spark, rows))
    am1 = sorted(map(repr, A.attributes_medals(df.coalesce(1)).collect()))
    am2 = sorted(map(repr, A.attributes_medals(df.repartition(7, "Sport")).collect()))
    assert am1 == am2
    corr = {(r.column_x, r.column_y): r.correlation for r in P.corr_matrix(df, ["Height", "Weight", "Year"]).collect()}
    for (x, y), v in corr.items():
        w = corr[(y, x)]
        assert (v is None and w is None) or abs(v - w) < 1e-12


def _group_key(value):
    """A value as grouping sees it: every NaN alike, -0.0 equal to 0.0."""
    if isinstance(value, float) and math.isnan(value):
        return ("nan",)
    return value


@SETTINGS
@given(rows=tables)
def test_repeated_rows_match_brute_force(spark, rows):
    # Half the rows again with 0.0 written as -0.0: they repeat under
    # grouping equality though their bits differ.
    flipped = [tuple(-0.0 if isinstance(v, float) and v == 0.0 else v for v in r) for r in rows]
    df = _frame(spark, rows + flipped[: len(flipped) // 2])
    want = Counter(
        tuple(_group_key(v) for v in row)
        for row in df.collect()
    )
    want = {k: n for k, n in want.items() if n >= 2}
    got = {
        tuple(_group_key(r[c]) for c in ENTRY_COLUMNS): r["copies"]
        for r in Q.repeated_entry_rows(df).collect()
    }
    assert got == want
