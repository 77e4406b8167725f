"""Normalized warehouse tables split from the joined entries.

- ``athletes``: one row per ID, with the athlete's most frequent name and sex.
- ``games``: one row per Games, with its year, season and host cities.
- ``events``: one row per event, with its sport.
- ``committees``: one row per committee code, with its region and notes.
- ``entries``: every entry row (repeats kept) with the keys of the above and
  the per-entry facts (team, age, height, weight, medal), partitioned by
  Year so that year-range queries read only their folders, and
  range-partitioned on (Year, ID) before writing so each task writes few,
  large files even when one year holds much of the data.

Dimensions are built with grouped aggregates (partial aggregation first, so
an athlete or Games with very many rows costs one partial row per task). The
mode-based attributes break ties towards the smaller value, so reruns give
the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.sources import catalog

TABLES = ("athletes", "games", "events", "committees", "entries")


def table_name(name: str) -> str:
    """Catalog name of a warehouse table."""
    return f"warehouse_{name}"


def athletes(entries: DataFrame) -> DataFrame:
    return (
        entries.where(F.col("ID").isNotNull())
        .groupBy("ID")
        .agg(F.mode("Name", deterministic=True).alias("Name"), F.mode("Sex", deterministic=True).alias("Sex"))
    )


def games(entries: DataFrame) -> DataFrame:
    pairs = entries.where(F.col("Games").isNotNull()).select("Games", "Year", "Season", "City").distinct()
    return pairs.groupBy("Games").agg(
        F.min("Year").alias("Year"),
        F.mode("Season", deterministic=True).alias("Season"),
        F.array_sort(F.collect_set("City")).alias("Cities"),
    )


def events(entries: DataFrame) -> DataFrame:
    return (
        entries.where(F.col("Event").isNotNull())
        .groupBy("Event")
        .agg(F.mode("Sport", deterministic=True).alias("Sport"))
    )


def committees(lookup: DataFrame) -> DataFrame:
    """One row per code; a code listed twice keeps all its notes, sorted."""
    return (
        lookup.where(F.col("NOC").isNotNull())
        .groupBy("NOC")
        .agg(
            F.mode("region", deterministic=True).alias("region"),
            F.array_sort(F.collect_set("notes")).alias("notes"),
        )
    )


def entry_facts(entries: DataFrame) -> DataFrame:
    return entries.select("ID", "NOC", "Games", "Event", "Team", "Age", "Height", "Weight", "Medal", "Year")


def save_warehouse(spark: SparkSession, entries: DataFrame, lookup: DataFrame, folder: str) -> DataFrame:
    """Save the five tables under ``folder`` as catalog tables (see
    :func:`table_name`) and return (table_name, row_count) read back from
    what was saved."""
    built = {
        "athletes": athletes(entries),
        "games": games(entries),
        "events": events(entries),
        "committees": committees(lookup),
        "entries": entry_facts(entries),
    }
    for name, df in built.items():
        if name == "entries":
            catalog.save_table(df, table_name(name), f"{folder}/{name}", partition_by=["Year"], cluster_by=["ID"])
        else:
            catalog.save_table(df, table_name(name), f"{folder}/{name}")
    counts = [
        spark.table(table_name(name)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in TABLES
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out
