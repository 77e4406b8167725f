"""Session views, SQL and saved Parquet tables.

Thin, explicit wrappers over the catalog so that jobs name their side
effects: register a view, run SQL, save a table at a caller-given path
(each save replacing what the table holds), drop it, list what a namespace
holds.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session view ``name`` (replacing one of that name)."""
    df.createOrReplaceTempView(name)
    return df


def sql_query(spark: SparkSession, text: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run SQL over views and tables; ``args`` binds named parameters (``:name``)."""
    return spark.sql(text, args=dict(args) if args else None)


def save_table(
    df: DataFrame,
    name: str,
    path: str,
    partition_by: Sequence[str] | None = None,
    cluster_by: Sequence[str] | None = None,
) -> str:
    """Save ``df`` as the external Parquet table ``name`` stored under ``path``.

    Each save writes a new version folder below ``path`` and points the table
    at it, so the table holds exactly the rows of the last save, and neither
    an existing table nor files left by an earlier (possibly dropped) table
    make it fail. Nothing under ``path`` is deleted: earlier versions stay
    until their owner removes them. A managed table of the same name is
    never dropped (that would delete its data); saving over one raises.
    ``partition_by`` lays the files out by those columns so later filters on
    them skip whole folders. ``cluster_by`` (with ``partition_by``) first
    range-partitions the rows on the partition columns followed by these
    columns: each task then holds one or a few partition values and writes
    one or a few files, instead of every task writing a small file for
    every value, and a value holding a third of the rows is split across
    many tasks by the following columns. Returns the version folder written.
    """
    spark = df.sparkSession
    version = f"{path.rstrip('/')}/v-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    if partition_by and cluster_by:
        df = df.repartitionByRange(*partition_by, *cluster_by)
    writer = df.write.format("parquet").mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(version)
    if "." not in name:
        # Without its database the name could mean a session view.
        name = f"{spark.catalog.currentDatabase()}.{name}"
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"{name} is a managed table; replacing it would delete its data")
        drop_table(spark, name)
    spark.catalog.createTable(name, path=version, source="parquet")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return version


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove a table by (qualified) name; nothing happens if it is absent.

    For an external table only the catalog entry goes: its files remain.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def show_tables(spark: SparkSession, namespace: str = "default") -> DataFrame:
    """(namespace, tableName, isTemporary) for the tables of a namespace and
    the session's temporary views."""
    return spark.sql(f"SHOW TABLES IN {namespace}")


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a saved table or view."""
    return spark.table(name)
