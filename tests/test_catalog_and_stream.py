"""Saved tables (replace, drop, list) and the exactly-once streaming ingest."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile
from collections import Counter
from datetime import datetime

from podium.plans import jobs
from podium.schemas import ENTRY_COLUMNS, SOURCE_FILES_SCHEMA
from podium.sources import catalog
from podium.streaming import incremental

HEADER = ",".join(ENTRY_COLUMNS)


def _entry_line(i: int, medal: str = "NA") -> str:
    # Made-up entry rows; names and codes are invented.
    return f"{i},Athlete {i},F,20,170,60,Team,AAA,2000 Summer,2000,Summer,City,Rowing,Rowing Women's Eights,{medal}"


def test_save_replaces_and_drop_leaves_files(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "t")
    five = spark.createDataFrame([(i,) for i in range(5)], "x bigint")
    three = spark.createDataFrame([(i,) for i in range(10, 13)], "x bigint")
    catalog.save_table(five, "saved_numbers", path)
    version = catalog.save_table(three, "saved_numbers", path)
    assert sorted(r.x for r in catalog.table_scan(spark, "saved_numbers").collect()) == [10, 11, 12]

    listed = {(r.tableName, r.isTemporary) for r in catalog.show_tables(spark, "default").collect()}
    assert ("saved_numbers", False) in listed

    catalog.drop_table(spark, "saved_numbers")
    catalog.drop_table(spark, "saved_numbers")
    assert spark.read.parquet(version).count() == 3
    # Saving again over the dropped table's remaining files succeeds.
    catalog.save_table(five, "saved_numbers", path)
    assert catalog.table_scan(spark, "saved_numbers").count() == 5


def _files_per_year(version: str) -> dict[int, int]:
    return {
        int(d.split("=")[1]): sum(1 for f in os.listdir(os.path.join(version, d)) if f.endswith(".parquet"))
        for d in os.listdir(version)
        if d.startswith("Year=")
    }


def test_clustered_partitioned_save_keeps_rows_and_writes_few_files(spark):
    # Every input task holds every year, and year 2000 holds half the rows.
    rows = [(i, 2000 if i % 2 else 1900 + i % 7) for i in range(4_000)]
    df = spark.createDataFrame(rows, "ID bigint, Year bigint").repartition(8)
    folder = tempfile.mkdtemp(prefix="run-")
    plain = catalog.save_table(df, "by_year_plain", os.path.join(folder, "plain"), partition_by=["Year"])
    # Adaptive execution would merge this small data into one task; keep the
    # range partitions so the split of the hot year is visible.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        clustered = catalog.save_table(
            df, "by_year_clustered", os.path.join(folder, "clustered"), partition_by=["Year"], cluster_by=["ID"]
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    back = catalog.table_scan(spark, "by_year_clustered").select("ID", "Year").collect()
    assert Counter(tuple(r) for r in back) == Counter(rows)
    plain_files = sum(_files_per_year(plain).values())
    clustered_files = _files_per_year(clustered)
    assert plain_files == 8 * 8  # eight tasks, each writing all eight years
    # Each range task holds one or two years: the hot year spreads over
    # several files, the others get one or two each.
    assert clustered_files[2000] > 1
    assert sum(clustered_files.values()) < plain_files
    catalog.drop_table(spark, "by_year_plain")
    catalog.drop_table(spark, "by_year_clustered")


def test_views_and_parameterized_sql(spark):
    catalog.temp_view(spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "n int, s string"), "letters")
    got = catalog.sql_query(spark, "SELECT s, count(*) AS c FROM letters WHERE n >= :low GROUP BY s", {"low": 2})
    assert sorted(tuple(r) for r in got.collect()) == [("b", 2)]
    listed = {(r.tableName, r.isTemporary) for r in catalog.show_tables(spark).collect()}
    assert ("letters", True) in listed


def _write(folder: str, name: str, data: bytes) -> None:
    os.makedirs(os.path.join(folder, os.path.dirname(name)), exist_ok=True)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def _zip(text: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("entries.csv", text)
        z.writestr("README.txt", "not data")
    return buf.getvalue()


def _run(spark, landing_dir, out, checkpoint):
    stream = incremental.landed_file_stream(spark, landing_dir, max_files_per_trigger=1)
    incremental.start_entry_ingest(stream, out, checkpoint).await_termination()


def test_stream_ingests_each_file_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-")
    landing_dir = os.path.join(root, "landing")
    out, checkpoint = os.path.join(root, "out"), os.path.join(root, "checkpoint")

    first = HEADER + "\n" + "\n".join(_entry_line(i) for i in (1, 2, 2)) + "\n"
    _write(landing_dir, "entries/a.csv", first.encode())
    _write(landing_dir, "entries/b.csv.zip", _zip(HEADER + "\r\n" + _entry_line(3, "Gold") + "\r\n"))
    _run(spark, landing_dir, out, checkpoint)
    assert incremental.ingested_entries(spark, out).count() == 4

    # A restart with nothing new adds nothing.
    _run(spark, landing_dir, out, checkpoint)
    assert incremental.ingested_entries(spark, out).count() == 4

    # A late file and a damaged archive land; the damaged one is reported once.
    _write(landing_dir, "entries/late.csv", (HEADER + "\n" + _entry_line(4) + "\n").encode())
    # Deliberately corrupted archive bytes, made up for the test.
    _write(landing_dir, "entries/broken.csv.zip", _zip(HEADER + "\n" + _entry_line(5) + "\n")[:40])
    _run(spark, landing_dir, out, checkpoint)
    _run(spark, landing_dir, out, checkpoint)

    rows = incremental.ingested_entries(spark, out).collect()
    assert Counter(r.ID for r in rows) == Counter({1: 1, 2: 2, 3: 1, 4: 1})
    assert [r.Medal for r in rows if r.ID == 3] == ["Gold"]
    problems = [r.path for r in incremental.ingest_problems(spark, out).collect()]
    assert problems == ["landing/entries/broken.csv.zip"]


def test_listing_stored_as_a_folder_of_files_is_ingested(spark):
    listed = [
        (f"landing/entries/{i}.csv", datetime(2020, 1, 1), 0, f"{HEADER}\n{_entry_line(i)}\n{_entry_line(i)}\n".encode()) for i in range(3)
    ]
    tables = tempfile.mkdtemp(prefix="run-")
    for row in listed:
        spark.createDataFrame([row], SOURCE_FILES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tables}/source_files.parquet")
    assert Counter(r.ID for r in jobs.incremental_entry_ingest(spark, tables).collect()) == {0: 2, 1: 2, 2: 2}
