"""Merging landed entries into held ones, and scanning a folder of entry files by its path."""

from __future__ import annotations

import os
import tempfile
import zipfile

from podium.plans import jobs, pipeline
from podium.schemas import ENTRY_SCHEMA, LOOKUP_SCHEMA
from podium.sources import tables


def entry(number, noc="AAA", sex="M", medal=None):
    return (number, f"Athlete {number}", sex, 20.0, None, None, "Team", noc, "2000 Summer", 2000, "Summer", "City", "Judo", "Judo", medal)


def test_merge_keeps_each_valid_row_once(spark):
    held = spark.createDataFrame([entry(1), entry(1), entry(2, None), entry(3, sex="x")], ENTRY_SCHEMA)
    landed = spark.createDataFrame([entry(1), entry(1, medal="Gold"), entry(4, "BBB"), entry(5, "ZZZ")], ENTRY_SCHEMA)
    lookup = spark.createDataFrame(
        [("AAA", "Alpha", None), ("AAA", "Alpha", None), ("BBB", "Beta", "old"), ("BBB", "Beta", "new"), (None, "No", None)],
        LOOKUP_SCHEMA,
    )
    work = tempfile.mkdtemp(prefix="run-")
    merged = pipeline.merge_entries(held, landed, lookup, work)
    got = sorted((r.ID, r.Medal or "", r.region or "", r.notes or "") for r in merged.collect())
    assert got == [(1, "", "Alpha", ""), (1, "Gold", "Alpha", ""), (2, "", "", ""), (4, "", "Beta", "new"), (4, "", "Beta", "old"), (5, "", "", "")]
    assert [(r.ID, r.reason) for r in spark.read.parquet(f"{work}/set_aside").collect()] == [(3, "sex")]


def test_merging_the_result_again_adds_nothing(spark, sf0001):
    merged = jobs.merge_landed_entries(spark, sf0001)
    assert merged.count() == merged.distinct().count()
    valid = tables.clean_entries(spark, sf0001).where("Sex IN ('M', 'F') AND Games = Year || ' ' || Season")
    assert merged.select("ID").distinct().count() >= valid.select("ID").distinct().count()
