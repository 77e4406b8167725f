"""Exact quantiles without gathering a column into one task.

``percentile`` keeps every value of a group in one aggregation buffer; for an
identifier column of a very large table that is one task holding billions of
values. The method here is exact and keeps every step bounded:

1. One pass: per key, the count ``n`` and approximate quantiles just below
   and just above each wanted probability (a mergeable sketch, fixed memory).
   The exact order statistics needed lie between these two bounds.
2. One pass: each value is tagged, per probability, as below, inside or
   above the window; values inside are counted per distinct value, and each
   outside side is summarised by its count and its value nearest the
   window (the partial aggregate collapses those to one row per task).
3. A running sum over the distinct values inside each window (a window
   partitioned by key and probability, holding only about
   ``2 * margin * n`` rows, fewer after collapsing repeats) gives each
   value's rank range, from which the two order statistics around
   ``p * (n - 1)`` are read and interpolated linearly. The nearest values
   outside cover the one rank a small sample's window can miss.

With ``few_keys`` the counts are known before the window runs; a key whose
window would exceed ``max_window_rows`` (a unique identifier column of a
very large table) triggers one more sketch pass with a finer accuracy, so
the rows one window task holds stay bounded at any table size.

If the sketch ever misses its error bound, the query fails loudly instead of
returning a wrong quantile.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000

# Most rows one window (one key and probability) may hold when the number of
# keys is known to be small; beyond it the sketch is refined.
MAX_WINDOW_ROWS = 20_000_000


def _window_stats(values: DataFrame, key: str, value: str, probs: Sequence[float], accuracy: int) -> DataFrame:
    """Per key: the count and the sketch bounds 4/accuracy either side of each probability."""
    margin = 4.0 / accuracy
    bounds = [max(p - margin, 0.0) for p in probs] + [min(p + margin, 1.0) for p in probs]
    return values.groupBy(key).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx(value, bounds, accuracy).alias("__bounds"),
    )


def exact_quantiles(
    values: DataFrame,
    key: str,
    value: str,
    probs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
    few_keys: bool = False,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Per key: ``n`` and one column ``q0, q1, ...`` per probability.

    ``values`` holds (key, value) rows with non-NULL, non-NaN doubles. The
    quantile at p interpolates linearly between the sorted values at
    positions floor(p*(n-1)) and the next one (NumPy's default). Keys without
    values do not appear. ``few_keys`` states that the number of keys is
    small and bounded (such as one per column of a table): the per-key
    statistics are then read once and used as literals, and the accuracy
    is raised if a window would hold more than ``max_window_rows`` rows;
    otherwise Spark joins them by key.
    """
    k = len(probs)
    stats = _window_stats(values, key, value, probs, accuracy)
    if few_keys:
        # A handful of rows: read them once and pass the window bounds on as
        # literals, so the sketch pass is not repeated for each later use.
        known = stats.collect()
        largest = max((row["__n"] for row in known), default=0)
        needed = math.ceil(8.0 * largest / max_window_rows)
        if needed > accuracy:
            stats = _window_stats(values, key, value, probs, needed)
            known = stats.collect()
        if not known:
            return values.sparkSession.createDataFrame(
                [], f"{key} {values.schema[key].dataType.simpleString()}, n bigint, "
                + ", ".join(f"q{i} double" for i in range(k))
            )
        stats = values.sparkSession.createDataFrame(known, stats.schema)

        def bound(j: int):
            expr = None
            for row in known:
                hit = F.col(key) == F.lit(row[key])
                expr = F.when(hit, F.lit(row["__bounds"][j])) if expr is None else expr.when(hit, F.lit(row["__bounds"][j]))
            return expr

        with_bounds = values
    else:
        with_bounds = values.join(stats, key)

        def bound(j: int):
            return F.col("__bounds")[j]

    # Per probability i, each value falls below (side 0), inside (side 1) or
    # above (side 2) the window [lo_i, hi_i]. Plain arrays, no lambdas, so the
    # step stays in generated code.
    def side(i: int):
        return (
            F.when(F.col(value) < bound(i), F.lit(0))
            .when(F.col(value) <= bound(i + k), F.lit(1))
            .otherwise(F.lit(2))
        )

    tagged = with_bounds.select(
        key,
        F.col(value).alias("__value"),
        F.inline(F.array(*[F.struct(F.lit(i).alias("pidx"), side(i).alias("side")) for i in range(k)])),
    )
    # Inside the window: one row per distinct value. Outside: one row per side
    # holding its count, its largest value (below) and smallest value (above);
    # the partial aggregate collapses those to one row per task.
    freq = tagged.groupBy(
        key, "pidx", "side", F.when(F.col("side") == 1, F.col("__value")).alias("v")
    ).agg(
        F.count(F.lit(1)).alias("__cnt"),
        F.min("__value").alias("__min"),
        F.max("__value").alias("__max"),
    )

    targets = stats.select(
        key,
        "__n",
        F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("pidx", "__p"),
    ).withColumn("__pos", F.col("__p") * (F.col("__n") - 1))
    targets = targets.withColumn("__r0", F.floor("__pos")).withColumn(
        "__r1", F.least(F.col("__r0") + 1, F.col("__n") - 1)
    )

    window = (
        Window.partitionBy(key, "pidx")
        .orderBy("side", "v")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = freq.withColumn("__end", F.sum("__cnt").over(window)).withColumn(
        "__start", F.col("__end") - F.col("__cnt")
    )
    ranked = ranked.join(F.broadcast(targets) if few_keys else targets, [key, "pidx"])

    def value_at(rank: str):
        r = F.col(rank)
        hit = (F.col("__start") <= r) & (r < F.col("__end"))
        known = (
            F.when(F.col("side") == 1, F.col("v"))
            .when((F.col("side") == 0) & (r == F.col("__end") - 1), F.col("__max"))
            .when((F.col("side") == 2) & (r == F.col("__start")), F.col("__min"))
        )
        return F.max(F.when(hit, known))

    picked = ranked.groupBy(key, "pidx", "__n", "__pos", "__r0").agg(
        value_at("__r0").alias("__v0"), value_at("__r1").alias("__v1")
    )
    checked = picked.withColumn(
        "__q",
        F.when(
            F.col("__v0").isNull() | F.col("__v1").isNull(),
            F.raise_error(F.lit("quantile window missed its order statistic; raise accuracy")),
        ).otherwise(
            F.col("__v0") + (F.col("__pos") - F.col("__r0")) * (F.col("__v1") - F.col("__v0"))
        ),
    )
    return checked.groupBy(key).agg(
        F.first("__n").alias("n"),
        *[F.max(F.when(F.col("pidx") == i, F.col("__q"))).alias(f"q{i}") for i in range(k)],
    )
