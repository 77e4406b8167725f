"""How often each value of a column occurs, in sorted order with running totals.

Quantiles, whiskers and outliers of a column all follow from this one table, so
the data behind it is read once. Values are dealt out in sorted ranges; totals
run within each range and over the ranges' sums, so no task holds a column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.runtime import written_once


def long_values(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """(column_name, value) for every present value of the listed columns."""
    each = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in names]
    return df.select(F.inline(F.array(*each))).where(F.col("value").isNotNull() & ~F.isnan("value"))


def value_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """(column_name, value, occurrences, before) for every distinct present value of numeric columns.

    before is the number of smaller values of the column, so a value holds the
    sorted positions from before to before + occurrences - 1.
    """
    counts = long_values(df, names).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))
    ranges = counts.repartitionByRange("column_name", "value").withColumn("range", F.spark_partition_id())
    ranges = written_once(ranges, "value-counts")
    earlier = Window.partitionBy("column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # A row for each range and column.
    totals = ranges.groupBy("column_name", "range").agg(F.sum("occurrences").alias("total"))
    offsets = totals.select("column_name", "range", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    smaller = Window.partitionBy("column_name", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("offset") + F.coalesce(F.sum("occurrences").over(smaller), F.lit(0))
    return ranges.join(offsets, ["column_name", "range"]).select("column_name", "value", "occurrences", before.alias("before"))


def quantiles(counts: DataFrame, probs: Sequence[float]) -> dict[str, list[float]]:
    """Each column's quantiles, interpolated linearly between the sorted values around p * (n - 1).

    The driver gets one row for each column, out of :func:`value_counts`.
    """
    sizes = counts.groupBy("column_name").agg(F.sum("occurrences").alias("n"))
    wanted = sizes.select("column_name", F.posexplode(F.array(*(F.lit(float(p)) * (F.col("n") - 1) for p in probs))).alias("i", "at"))
    held = F.col("before"), F.col("before") + F.col("occurrences")
    near = counts.join(F.broadcast(wanted), "column_name").where((held[0] <= F.ceil("at")) & (F.floor("at") < held[1]))
    # One or two values for each quantile: those at the positions below and above it.
    low, high = F.min("value"), F.max("value")
    found = near.groupBy("column_name", "i").agg((low + (F.any_value("at") - F.floor(F.any_value("at"))) * (high - low)).alias("q"))
    rows = found.groupBy("column_name").agg(F.array_sort(F.collect_list(F.struct("i", "q"))).alias("found")).collect()
    return {row["column_name"]: [q["q"] for q in row["found"]] for row in rows}
