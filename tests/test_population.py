"""Population against gold medals: a hand-checked case and DuckDB over sf0.01
and the small dirty copy.

The population figures in these tests are made up for the test; the Games
tables carry none.
"""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from oracle import data_root
from oracle import duck, spark_rows, _key, _same
from podium.plans import analyses as A
from podium.plans import jobs
from podium.plans import population as P
from podium.schemas import ENTRY_SCHEMA, LOOKUP_SCHEMA

LOOKUP = [
    ("AAA", "Alpha", None),
    ("AAB", "Alpha", "second code of Alpha"),
    ("BBB", "Beta", None),
    ("CCC", "Gamma", None),
    ("ROT", None, "Refugee Olympic Team"),
]

# (ID, NOC, Year, Event, Medal)
ROWS = [
    (1, "AAA", 2016, "relay", "Gold"),  # a squad: one gold
    (2, "AAA", 2016, "relay", "Gold"),
    (2, "AAA", 2016, "relay", "Gold"),  # repeated row
    (3, "AAB", 2008, "sprint", "Gold"),  # Alpha's second code adds up
    (4, "AAA", 1996, "sprint", "Gold"),  # before the period
    (5, "BBB", 2000, "sprint", "Gold"),
    (6, "BBB", 2004, "sprint", "Silver"),
    (7, "ROT", 2016, "sprint", "Gold"),  # no region
    (8, "ZZZ", 2012, "sprint", "Gold"),  # code missing from the lookup
    (9, "CCC", 2016, "sprint", None),
]

# Made-up figures: Gamma is populous but wins nothing, Delta has no entries,
# Beta is listed twice and keeps the larger figure, a row without a region
# is ignored.
POPULATION = [
    ("Alpha", 5_000_000),
    ("Beta", 30_000_000),
    ("Beta", 25_000_000),
    ("Gamma", 90_000_000),
    ("Delta", 1_000),
    (None, 7),
]


@pytest.fixture(scope="module")
def relation(spark):
    entries = spark.createDataFrame(
        [
            (i, f"Athlete {i}", "F", 25.0, 170.0, 60.0, "Team", noc, f"{y} Summer", y, "Summer", "City", "Athletics", e, m)
            for (i, noc, y, e, m) in ROWS
        ],
        ENTRY_SCHEMA,
    )
    d = A.denormalize(entries, spark.createDataFrame(LOOKUP, LOOKUP_SCHEMA))
    people = spark.createDataFrame(POPULATION, "region string, population long")
    return P.population_vs_performance(d, people).cache()


def test_relation_by_hand(relation):
    got = {r["region"]: (r["population"], r["gold_medals"], r["populous"]) for r in relation.collect()}
    assert got == {
        "Alpha": (5e6, 2, False),
        "Beta": (3e7, 1, True),
        "Gamma": (9e7, 0, True),
        "Delta": (1e3, 0, False),
        None: (None, 2, None),
    }
    assert relation.count() == 5


def test_summary_by_hand(relation):
    got = {r["populous"]: tuple(r)[1:] for r in P.populous_summary(relation).collect()}
    assert got == {True: (2, 1, 1, 0.5), False: (2, 1, 2, 1.0), None: (1, 1, 2, 2.0)}


def test_correlation_matches_brute_force(relation):
    pairs = [(math.log10(p), g) for p, g, _ in ((r[1], r[2], r[3]) for r in relation.collect()) if p]
    n = len(pairs)
    mx = sum(x for x, _ in pairs) / n
    my = sum(y for _, y in pairs) / n
    cov = sum((x - mx) * (y - my) for x, y in pairs)
    sx = math.sqrt(sum((x - mx) ** 2 for x, _ in pairs))
    sy = math.sqrt(sum((y - my) ** 2 for _, y in pairs))
    row = P.population_gold_correlation(relation).first()
    assert row["regions"] == 4
    assert math.isclose(row["corr_log_population_golds"], cov / (sx * sy), rel_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_duckdb(spark, tmp_path, folder):
    tables = os.path.join(data_root(), folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    lookup = spark.read.parquet(os.path.join(tables, "noc_regions.parquet"))
    # Made-up figures from a rule: every lookup region gets a population
    # spread over six orders of magnitude, plus one region with no entries.
    people = (
        lookup.where(F.col("region").isNotNull())
        .select("region")
        .distinct()
        .select("region", (F.pow(F.lit(10.0), 3 + F.pmod(F.hash("region"), F.lit(6))) * 3).cast("long").alias("population"))
        .unionByName(spark.createDataFrame([("Nowhere", 123)], "region string, population long"))
    )
    path = str(tmp_path / "population.parquet")
    people.write.parquet(path)
    got = sorted(spark_rows(jobs.population_vs_performance(spark, tables, spark.read.parquet(path))), key=_key)
    con = duck(tables)
    con.execute(f"CREATE VIEW population AS SELECT * FROM read_parquet('{path}/*.parquet')")
    want = sorted((tuple(r) for r in con.execute(P.POPULATION_VS_PERFORMANCE_SQL).fetchall()), key=_key)
    assert len(got) == len(want) > 1
    for g, w in zip(got, want):
        assert _same(g, w), f"{g} != {w}"
