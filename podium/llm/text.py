"""Column helpers shared by the text operators: words, hashed word windows, staging."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.runtime import new_work_dir

# ASCII white space; everything else belongs to a word.
GAP = r"[\x20\x09-\x0D]+"
# Spark's setting to remove an execution's shuffle files when it ends.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once however often body uses it.

    Inside a higher-order function Spark would otherwise compute an outer
    expression again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all other letters as they are."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def window_hashes(items: Column, width: int) -> Column:
    """64-bit hashes of every run of `width` items, in order; none if there are fewer items."""

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - width)
        each = F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(width))))
        return F.when(F.size(hashes) >= width, each).otherwise(F.array().cast("array<bigint>"))

    return let(F.transform(items, lambda w: F.xxhash64(w)), windows)


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write df once to the shared folder and read it back.

    This cuts the lineage: what follows neither computes df again nor depends
    on executors that held its shuffle files, which are removed at once.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    before = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
