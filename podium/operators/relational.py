"""Reusable relational building blocks: lookup join, pivoted counts, two-level
group statistics and top-k.

All are DataFrame compositions that Catalyst plans; none collects rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.expressions import add_columns, count_where, round_half_up
from podium.runtime import written_once

# A lookup that Spark puts at up to this many bytes is shipped whole to every
# task. Committee lookups take a few kilobytes; the bound keeps a broadcast far
# below the executor memory even if a caller passes a much larger table.
BROADCAST_MAX_BYTES = 32 << 20

# Fan-out of the hot-key spread used when the lookup is too large to broadcast.
SALT_BUCKETS = 64


def size_in_bytes(df: DataFrame) -> int:
    """Spark's own figure for a DataFrame's size, from the files it reads; no job runs.

    Without statistics the figure is an upper bound, and a huge one for joins.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def split_by_repeats(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that occur once, rows that may occur again); together they are ``rows``.

    Rows are told apart by a hash, NULL being a value like others. Only hashes are
    counted, so a task holds a few bytes for each of its rows, and rows are not
    moved unless a great many repeat. Rows that merely share a hash are in the
    second part, which is to be grouped by all columns. ``rows`` are read anew
    for each part.
    """
    mark = "__row_hash"
    marked = rows.withColumn(mark, F.xxhash64(*rows.columns))
    counted = marked.groupBy(mark).agg(F.count(F.lit(1)).alias("copies"))
    repeated = written_once(counted.where(F.col("copies") > 1).select(mark), "repeated_rows")
    if size_in_bytes(repeated) <= BROADCAST_MAX_BYTES:
        repeated = F.broadcast(repeated)
    return tuple(marked.join(repeated, mark, how).drop(mark) for how in ("left_anti", "left_semi"))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Each distinct row once, as ``distinct`` gives it, for tables in which few rows repeat."""
    once, again = split_by_repeats(rows)
    return once.union(again.distinct())


def left_lookup_join(
    fact: DataFrame,
    lookup: DataFrame,
    on: str,
    max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Left outer equi-join of a large fact table to a lookup on one key.

    Unmatched fact rows get NULL lookup columns; a key listed twice in the
    lookup yields two rows. A lookup of few bytes is broadcast, so
    the fact side is never shuffled and a hot key costs nothing extra.
    Otherwise both sides are shuffled on (key, salt): fact rows spread over
    ``salt_buckets`` salts by a hash of the whole row, and each lookup row is
    repeated once per salt, so a key holding a third of the facts is split
    across many tasks.
    """
    if size_in_bytes(lookup) <= max_broadcast_bytes:
        return fact.join(F.broadcast(lookup), on=on, how="left")
    salt = "__salt"
    salted_fact = fact.withColumn(
        salt, F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salt_buckets))
    )
    salted_lookup = lookup.withColumn(
        salt, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)).cast("array<bigint>"))
    )
    return salted_fact.join(salted_lookup, on=[on, salt], how="left").drop(salt)


def conditional_counts(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    values: Sequence[str],
    names: Sequence[str],
    total_name: str | None = None,
) -> DataFrame:
    """Fixed-value pivot: per group, one count column per listed value.

    A value absent from a group counts 0. ``total_name`` adds the row sum.
    Unlike ``pivot``, the output columns are fixed in advance, so no extra
    pass over the data is needed to find the distinct values.
    """
    counts = [count_where(F.col(column) == F.lit(v)).alias(n) for v, n in zip(values, names)]
    out = df.groupBy(*keys).agg(*counts)
    if total_name:
        out = out.withColumn(total_name, add_columns(*[F.col(n) for n in names]))
    return out


def group_size_stats(
    df: DataFrame,
    keys: Sequence[str],
    unit: Sequence[str],
    count_column: str,
    unit_key: str,
) -> DataFrame:
    """Two-level aggregate: per (keys, unit) count ``count_column``, then
    summarise those counts per ``keys``.

    Output: max, min, rounded mean and mode of the counts, and how many
    (keys, unit) groups have a non-NULL ``unit_key``. The mode breaks ties
    towards the smaller count. The first level is hash-aggregated with a
    map-side partial, so a hot unit only costs one partial row per task.
    """
    sizes = df.groupBy(*keys, *unit).agg(F.count(count_column).alias("__size"))
    return sizes.groupBy(*keys).agg(
        F.max("__size").alias("max_players"),
        F.min("__size").alias("min_players"),
        round_half_up(F.avg("__size"), 0).alias("avg_players"),
        F.mode("__size", deterministic=True).alias("mode_players"),
        F.count(unit_key).alias("nation_count"),
    )


def top_k(df: DataFrame, order: Iterable[Column], k: int) -> DataFrame:
    """The first ``k`` rows under a total order.

    Planned as TakeOrderedAndProject: each task keeps its own k best rows and
    only those reach the final merge, so no global sort or window runs.
    """
    return df.orderBy(*order).limit(k)
