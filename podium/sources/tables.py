"""Reading the Games tables stored as Parquet in one folder.

A folder holds ``athlete_events.parquet``, ``noc_regions.parquet`` and
``source_files.parquet``. The readers only declare the scan: Catalyst later
prunes columns and pushes filters into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.missing import MISSING_TOKENS, normalize_missing
from podium.schemas import ENTRY_COLUMNS, HOST_SCHEMA, LOOKUP_COLUMNS, POPULATION_SCHEMA, SOURCE_FILES_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_entries(spark: SparkSession, tables_dir: str, *conditions: Column) -> DataFrame:
    """The raw entry table, columns in their declared order.

    ``conditions`` (see :func:`raw_in`) filter the raw columns, so Spark can
    push them into the Parquet scan; a filter on a normalized column cannot
    be pushed, because normalizing wraps the column in an expression.
    """
    df = spark.read.parquet(table_path(tables_dir, "athlete_events")).select(*ENTRY_COLUMNS)
    for condition in conditions:
        df = df.where(condition)
    return df


def raw_in(column: str, values: Sequence[str]) -> Column:
    """``column IN values`` on the raw column, for values that are not missing
    tokens. Then it selects exactly the rows whose normalized value is one of
    ``values``, so it can run before normalizing and reach the scan.
    """
    values = list(values)
    tokens = [v for v in values if v in MISSING_TOKENS]
    if tokens:
        raise ValueError(f"missing-value tokens cannot be matched before normalizing: {tokens}")
    return F.col(column) == F.lit(values[0]) if len(values) == 1 else F.col(column).isin(values)


def read_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw committee lookup, columns in their declared order."""
    return spark.read.parquet(table_path(tables_dir, "noc_regions")).select(*LOOKUP_COLUMNS)


def read_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed-file listing (path, modificationTime, length, content)."""
    return spark.read.parquet(table_path(tables_dir, "source_files")).select(
        *SOURCE_FILES_SCHEMA.fieldNames()
    )


def clean_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries with every missing marker turned into NULL."""
    return normalize_missing(read_entries(spark, tables_dir))


def clean_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup rows with every missing marker turned into NULL."""
    return normalize_missing(read_lookup(spark, tables_dir))


def clean_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host cities with their nation, every missing marker turned into NULL."""
    hosts = spark.read.parquet(table_path(tables_dir, "games_hosts"))
    return normalize_missing(hosts.select(*HOST_SCHEMA.fieldNames()))


def clean_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inhabitants per region and year, every missing marker turned into NULL."""
    people = spark.read.parquet(table_path(tables_dir, "region_population"))
    return normalize_missing(people.select(*POPULATION_SCHEMA.fieldNames()))
