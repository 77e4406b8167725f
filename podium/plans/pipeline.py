"""The whole flow from landed files or stored tables to the saved study tables.

``denormalized`` holds every entry with its region and notes;
``attributes_medals`` the mean physique per medal, sport and sex. Both are
saved as Parquet tables under caller-given paths; each save replaces what the
table holds (see :func:`podium.sources.catalog.save_table`).
Landed files are decoded once into a staging table, which cuts the lineage:
a lost executor later on recomputes from the staged rows, not from the
archives.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from podium.plans.analyses import attributes_medals, denormalize
from podium.operators.relational import distinct_rows, left_lookup_join
from podium.plans.quality import split_valid_entries
from podium.schemas import DENORMALIZED_COLUMNS, ENTRY_COLUMNS
from podium.sources import catalog, landing

DENORMALIZED_TABLE = "denormalized"
ATTRIBUTES_MEDALS_TABLE = "attributes_medals"
ENTRY_HISTORY_TABLE = "entry_history"


def build_denormalized_table(
    spark: SparkSession,
    entries: DataFrame,
    lookup: DataFrame,
    path: str,
    name: str = DENORMALIZED_TABLE,
) -> DataFrame:
    """Normalize, join and save ``denormalized``; returns the saved table."""
    catalog.save_table(denormalize(entries, lookup), name, path)
    return catalog.table_scan(spark, name)


def build_attributes_medals_table(
    spark: SparkSession,
    d: DataFrame,
    path: str,
    name: str = ATTRIBUTES_MEDALS_TABLE,
) -> DataFrame:
    """Compute physique means from ``d`` and save ``attributes_medals``."""
    catalog.save_table(attributes_medals(d), name, path)
    return catalog.table_scan(spark, name)


@dataclass
class StudyTables:
    denormalized: DataFrame
    attributes_medals: DataFrame
    unreadable: DataFrame


def files_to_study_tables(
    spark: SparkSession,
    files: DataFrame,
    work_dir: str,
    spread: bool = True,
) -> StudyTables:
    """Landed files to the two saved study tables.

    1. Decode every entry file once into a new staging folder under
       ``work_dir`` (string rows plus one status row per file).
    2. Type the entries, read the lookup file, join and save ``denormalized``
       under ``{work_dir}/denormalized``.
    3. Compute ``attributes_medals`` from the saved table (not from the
       files again) and save it under ``{work_dir}/attributes_medals``.

    Unreadable files do not stop the run: all of them are returned and saved,
    with their problems, under ``{work_dir}/unreadable_files``.
    """
    staging = f"{work_dir}/staging-{uuid.uuid4().hex[:12]}"
    decoded = landing.decode_once(landing.entry_files(files), ENTRY_COLUMNS, staging, spread)
    unreadable = landing.save_unreadable(decoded, work_dir)

    entries = landing.typed_entries(decoded)
    lookup = landing.ingest_lookup_file(files)
    d = build_denormalized_table(spark, entries, lookup, f"{work_dir}/{DENORMALIZED_TABLE}")
    am = build_attributes_medals_table(spark, d, f"{work_dir}/{ATTRIBUTES_MEDALS_TABLE}")
    return StudyTables(d, am, unreadable)


def merge_entries(held: DataFrame, landed: DataFrame, lookup: DataFrame, work_dir: str) -> DataFrame:
    """Merge landed entries into those already held and save them as ``entry_history``.

    Takes normalized tables. Rows that break a value rule are saved with their
    reason under ``{work_dir}/set_aside``. Of the others each distinct row stays
    once, so landing a file again adds nothing, and gets the region and notes of
    its committee code. Returns the saved table.
    """
    spark = held.sparkSession
    valid, broken = split_valid_entries(held.unionByName(landed))
    broken.write.mode("errorifexists").parquet(f"{work_dir}/set_aside")
    merged = left_lookup_join(distinct_rows(valid), lookup.distinct(), "NOC").select(*DENORMALIZED_COLUMNS)
    catalog.save_table(merged, ENTRY_HISTORY_TABLE, f"{work_dir}/{ENTRY_HISTORY_TABLE}")
    return catalog.table_scan(spark, ENTRY_HISTORY_TABLE)
