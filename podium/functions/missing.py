"""Missing values: the tokens exports use for them, and how to turn them into NULL.

Exports mark a missing value in several ways: a NULL, a floating-point NaN, or
a text token such as ``NA``. Aggregates treat these differently (``count``
counts NaN, ``avg`` of a NaN is NaN), so every job first turns them all into
NULL with one projection that stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values read as "missing": the default NA markers of pandas' CSV reader.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _is_fractional(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.DoubleType, T.FloatType))


def is_missing(column: Column, data_type: T.DataType, tokens=MISSING_TOKENS) -> Column:
    """True where the value is NULL, NaN (floating columns) or a token (string columns)."""
    if isinstance(data_type, T.StringType):
        return column.isNull() | column.isin(list(tokens))
    if _is_fractional(data_type):
        return column.isNull() | F.isnan(column)
    return column.isNull()


def normalized_column(name: str, data_type: T.DataType, tokens=MISSING_TOKENS) -> Column:
    """The column with every missing marker replaced by NULL; type and name kept."""
    column = F.col(name)
    if isinstance(data_type, T.StringType):
        return F.when(~column.isin(list(tokens)), column).alias(name)
    if _is_fractional(data_type):
        return F.when(~F.isnan(column), column).alias(name)
    return column


def normalize_missing(df: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Turn missing tokens in string columns and NaN in floating columns into NULL.

    One narrow projection: no shuffle, rows and column order unchanged. Values
    with extra white space (``' NA'``) are real values and are kept.
    """
    return df.select(
        *[normalized_column(f.name, f.dataType, tokens) for f in df.schema.fields]
    )
