"""Profiling of any DataFrame: schema, missing values, correlations, box plots,
ranges and a bounded preview.

Each profile is one or a few distributed aggregates whose result is itself a
small DataFrame (one row per column or per column pair). Missing means NULL,
NaN, or a missing token in a string column (see
:mod:`podium.functions.missing`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.functions.expressions import count_where
from podium.functions.missing import MISSING_TOKENS, is_missing, normalize_missing
from podium.operators.quantiles import DEFAULT_ACCURACY
from podium.operators.value_counts import long_values, quantiles, value_counts

QUARTILES = (0.25, 0.5, 0.75)
WHISKER_REACH = 1.5


def _rows_from_structs(df_one_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn one aggregate row into one output row per struct."""
    return df_one_row.select(F.inline(F.array(*structs)))


def schema_profile(df: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Per column: (ordinal, column_name, data_type, non_null_count, row_count).

    One aggregate over the table counts present values of every column.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[
            count_where(~is_missing(F.col(f.name), f.dataType, tokens)).alias(f"__c{i}")
            for i, f in enumerate(fields)
        ],
    )
    return _rows_from_structs(
        counts,
        [
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"__c{i}").alias("non_null_count"),
                F.col("__rows").alias("row_count"),
            )
            for i, f in enumerate(fields)
        ],
    )


def null_counts(df: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """(column_name, null_count) for every column, zeros included."""
    fields = df.schema.fields
    counts = df.agg(
        *[count_where(is_missing(F.col(f.name), f.dataType, tokens)).alias(f"__c{i}") for i, f in enumerate(fields)]
    )
    return _rows_from_structs(
        counts,
        [
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"__c{i}").alias("null_count"))
            for i, f in enumerate(fields)
        ],
    )


def null_rows(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """Rows where ``column`` is missing, cut to the ``keep`` columns."""
    data_type = df.schema[column].dataType
    return df.where(is_missing(F.col(column), data_type)).select(*keep)


def numeric_columns(df: DataFrame) -> DataFrame:
    """The columns whose type is numeric, in table order, NaN turned into NULL."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    return normalize_missing(df.select(*names))


def _numeric_names(df: DataFrame, cols: Sequence[str] | None) -> list[str]:
    if cols is not None:
        return list(cols)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def corr_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns.

    Each pair uses only the rows where both of its values are present, so no
    row is dropped for the whole table. NULL when a pair has fewer than two
    such rows or a column is constant over them; the diagonal is exactly 1.0
    where defined and the matrix is symmetric.

    Every row yields one (pair, x, y) row per unordered pair, and three
    streaming central moments are aggregated per pair. The aggregation
    buffers stay small, so the pass runs in generated code however many
    columns there are (one wide aggregate with a moment per pair would
    exceed the field limit of code generation), and the partial aggregate
    ships one row per pair per task.
    """
    names = _numeric_names(df, cols)
    clean = numeric_columns(df.select(*names)).select(*[F.col(c).cast("double").alias(c) for c in names])
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    index = {pair: k for k, pair in enumerate(pairs)}
    per_pair = clean.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(k).alias("pair"), F.col(names[i]).alias("x"), F.col(names[j]).alias("y"))
                    for k, (i, j) in enumerate(pairs)
                ]
            )
        )
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    moments = per_pair.groupBy("pair").agg(
        F.covar_pop("x", "y").alias("__cxy"), F.var_pop("x").alias("__vx"), F.var_pop("y").alias("__vy")
    )
    ordered = _rows_from_structs(
        df.agg(F.count(F.lit(1)).alias("__rows")),
        [
            F.struct(
                F.lit(a).alias("column_x"),
                F.lit(b).alias("column_y"),
                F.lit(index[(min(i, j), max(i, j))]).alias("pair"),
                F.lit(i == j).alias("__diagonal"),
            )
            for i, a in enumerate(names)
            for j, b in enumerate(names)
        ],
    )
    vx, vy = F.col("__vx"), F.col("__vy")
    correlation = F.when(F.col("__diagonal"), F.when(vx > 0, F.lit(1.0))).otherwise(
        F.when((vx > 0) & (vy > 0), F.try_divide(F.col("__cxy"), F.sqrt(vx * vy)))
    )
    # One row per column pair: bounded by the schema, so broadcasting is safe.
    return ordered.join(F.broadcast(moments), "pair", "left").select(
        "column_x", "column_y", correlation.cast("double").alias("correlation")
    )


def _fences(quartiles: dict[str, list[float]]) -> dict[str, tuple[float, float]]:
    """The bounds beyond which a box plot draws single values, per column."""
    return {
        c: (q1 - WHISKER_REACH * (q3 - q1), q3 + WHISKER_REACH * (q3 - q1)) for c, (q1, _, q3) in quartiles.items()
    }


def _by_column(values: dict[str, float], otherwise: Column) -> Column:
    """The value of the row's column_name."""
    for c, value in values.items():
        otherwise = F.when(F.col("column_name") == c, F.lit(value)).otherwise(otherwise)
    return otherwise


def _beyond_fences(quartiles: dict[str, list[float]]) -> tuple[Column, Column]:
    """Whether a row's value lies below the lower fence of its column, and above the upper one."""
    fences = _fences(quartiles)
    none = F.lit(None).cast("double")
    low = _by_column({c: f[0] for c, f in fences.items()}, none)
    high = _by_column({c: f[1] for c, f in fences.items()}, none)
    return F.col("value") < low, F.col("value") > high


def _box_rows(counts: DataFrame, names: Sequence[str], quartiles: dict[str, list[float]]) -> DataFrame:
    """A box-plot row for every column, from (column_name, value, occurrences)."""
    below, above = _beyond_fences(quartiles)
    reach = counts.groupBy("column_name").agg(
        F.min(F.when(~below, F.col("value"))).alias("lowest"),
        F.max(F.when(~above, F.col("value"))).alias("highest"),
        F.sum(F.when(below | above, F.col("occurrences")).otherwise(0)).alias("outlier_count"),
    )
    rows = [(c, *quartiles.get(c, [None] * 3)) for c in names]
    boxes = counts.sparkSession.createDataFrame(rows, "column_name string, q1 double, median double, q3 double")
    # One row for each column of the table.
    return boxes.join(F.broadcast(reach), "column_name", "left").select(
        "column_name",
        "q1",
        "median",
        "q3",
        F.least("lowest", "q1").alias("whisker_low"),
        F.greatest("highest", "q3").alias("whisker_high"),
        "outlier_count",
    )


def box_stats(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Box-plot figures per numeric column with exact, linearly interpolated quartiles.

    (column_name, q1, median, q3, whisker_low, whisker_high, outlier_count).
    Fences lie 1.5 IQR beyond the quartiles; a whisker is the most extreme
    value within its fence but never inside the box; outliers lie strictly
    outside the fences. All NULL for a column without values. The table is
    read once, to count how often each value occurs.
    """
    names = _numeric_names(df, cols)
    counts = value_counts(df, names)
    return _box_rows(counts, names, quantiles(counts, QUARTILES))


def box_stats_approx(df: DataFrame, cols: Sequence[str] | None = None, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """As :func:`box_stats` with sketch quartiles (rank error about n/accuracy).

    Two passes of bounded memory, without shuffling a row for each distinct value.
    """
    names = _numeric_names(df, cols)
    values = long_values(df, names)
    found = values.groupBy("column_name").agg(F.percentile_approx("value", list(QUARTILES), accuracy).alias("q")).collect()
    return _box_rows(values.withColumn("occurrences", F.lit(1)), names, {row["column_name"]: row["q"] for row in found})


def box_outliers(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(column_name, value, occurrences) for values strictly outside the box-plot fences."""
    counts = value_counts(df, _numeric_names(df, cols))
    below, above = _beyond_fences(quantiles(counts, QUARTILES))
    return counts.where(below | above).select("column_name", "value", "occurrences")


def column_range(df: DataFrame, column: str) -> DataFrame:
    """One row: (min_value, max_value) of a column over the whole table."""
    return df.agg(F.min(column).alias("min_value"), F.max(column).alias("max_value"))


def preview(df: DataFrame, n: int = 20, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows under a total order, by default all columns ascending
    with NULL first (NaN sorts after every number). Planned as a top-k."""
    names = list(order) if order is not None else df.columns
    return df.orderBy(*[F.asc_nulls_first(c) for c in names]).limit(n)
