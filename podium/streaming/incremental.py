"""Ingest entry files as they land, each file exactly once, across restarts.

A streaming source of landed files (Spark's ``binaryFile`` source over the
landing folder, or any stream with ``path`` and ``content`` columns) is
decoded once, with the same decoder as batch ingestion, and one file sink
writes both kinds of decoded rows: typed entry rows and one status row per
file. The readers pick entry rows or unreadable files from that one table.
The sink's checkpoint remembers which files every micro-batch covered, and
its commit log records which output files belong to committed batches: a
batch re-run after a crash or a restart never shows up twice to readers,
and nothing is ever deleted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.functions.casting import cast_text_columns
from podium.schemas import ENTRY_COLUMNS, ENTRY_SCHEMA, SOURCE_FILES_SCHEMA
from podium.sources import landing

DECODED_FOLDER = "decoded"

# Per-row columns kept beside the typed entry columns: the file, whether the
# row is an entry or a file's status, and the status itself.
STATUS_COLUMNS = ("path", "kind", "readable", "row_count", "problem")


@dataclass
class EntryIngest:
    """The running sink query of one ingest."""

    query: StreamingQuery

    def await_termination(self) -> None:
        self.query.awaitTermination()

    def stop(self) -> None:
        self.query.stop()


def start_entry_ingest(
    landed: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    prefix: str = landing.ENTRIES_PREFIX,
    available_now: bool = True,
    processing_time: str | None = None,
) -> EntryIngest:
    """Start the ingest; decoded rows go to ``{output_dir}/decoded``, read
    them with :func:`ingested_entries` and :func:`ingest_problems`.

    ``available_now`` processes what has landed and stops (run it on a
    schedule); otherwise the query keeps running with ``processing_time``
    triggers. Restarting with the same ``checkpoint_dir`` resumes after the
    last committed batch.
    """
    # A path listed again is the same file; the checkpoint remembers the paths
    # seen. That also deals the files out by path, as decoding them one by one needs it.
    files = landing.entry_files(landed.select("path", "content"), prefix).dropDuplicates(["path"])
    decoded = landing.decode_files(files, ENTRY_COLUMNS, spread=True, give=landing.DIRECT)
    typed = cast_text_columns(decoded, ENTRY_SCHEMA, keep=STATUS_COLUMNS)
    writer = (
        typed.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{output_dir}/{DECODED_FOLDER}")
        .option("checkpointLocation", f"{checkpoint_dir}/{DECODED_FOLDER}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return EntryIngest(query=writer.start())


def _decoded(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir}/{DECODED_FOLDER}")


def ingested_entries(spark: SparkSession, output_dir: str) -> DataFrame:
    """All entry rows ingested so far, in the entry column order."""
    rows = landing.complete_rows(_decoded(spark, output_dir)).where(F.col("kind") == F.lit(landing.ROW))
    return rows.select(*ENTRY_COLUMNS)


def ingest_problems(spark: SparkSession, output_dir: str) -> DataFrame:
    """(path, problem) of every unreadable file met so far."""
    return landing.unreadable_files(_decoded(spark, output_dir))


def landed_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Spark's binaryFile source over a landing folder, paths relative to it.

    Paths are cut to start at the folder's last segment (``landing/...``) so
    the prefix rules match both landed folders and stored listings.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(SOURCE_FILES_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    base = landing_dir.rstrip("/")
    anchor = base.rsplit("/", 1)[-1] + "/"
    stream = reader.load(base)
    return stream.withColumn(
        "path", F.concat(F.lit(anchor), F.substring_index(F.col("path"), anchor, -1))
    )
