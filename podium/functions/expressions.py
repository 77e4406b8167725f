"""Scalar expressions shared by the analyses.

Each returns a plain Spark ``Column`` built from built-in functions, so it
runs in generated JVM code and gives the same answer whatever the session's
ANSI setting is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def case_indicator(predicate: Column) -> Column:
    """1 where the predicate holds, 0 where it is false or NULL."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def round_half_up(column: Column, scale: int = 0) -> Column:
    """Round half away from zero (16.5 gives 17.0); a double stays a double."""
    return F.round(column, scale)


def add_columns(*columns: Column) -> Column:
    """Sum of columns within a row."""
    return reduce(lambda a, b: a + b, columns)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator, denominator)


def concat_label(a: Column, b: Column, sep: str = "_") -> Column:
    """a, sep and b joined; NULL when either side is NULL."""
    return F.concat(a, F.lit(sep), b)


def count_where(predicate: Column) -> Column:
    """Number of rows where the predicate holds (0 when none); a bigint."""
    return F.count(F.when(predicate, F.lit(1)))
