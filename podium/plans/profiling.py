"""Profiles of the entry table and the committee lookup.

The generic operators live in :mod:`podium.operators.profile`; this module
applies them to the Games tables and states their results in DuckDB SQL.
Profiles that speak of missing values read the raw tables, because the
missing markers are what they count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from podium.operators import profile as P
from podium.plans.sql_common import ENTRIES_CTE, TOKEN_LIST_SQL
from podium.schemas import ENTRY_SCHEMA, LOOKUP_SCHEMA, NUMERIC_ENTRY_COLUMNS
from pyspark.sql import types as T


def entry_schema_profile(raw_entries: DataFrame) -> DataFrame:
    return P.schema_profile(raw_entries)


def entry_null_counts(raw_entries: DataFrame) -> DataFrame:
    return P.null_counts(raw_entries)


def lookup_null_counts(raw_lookup: DataFrame) -> DataFrame:
    return P.null_counts(raw_lookup)


def entry_numeric_columns(raw_entries: DataFrame) -> DataFrame:
    return P.numeric_columns(raw_entries)


def entry_correlations(raw_entries: DataFrame) -> DataFrame:
    return P.corr_matrix(raw_entries, NUMERIC_ENTRY_COLUMNS)


def entry_box_stats(raw_entries: DataFrame) -> DataFrame:
    return P.box_stats(raw_entries, NUMERIC_ENTRY_COLUMNS)


def entry_box_stats_approx(raw_entries: DataFrame) -> DataFrame:
    return P.box_stats_approx(raw_entries, NUMERIC_ENTRY_COLUMNS)


def entry_box_outliers(raw_entries: DataFrame) -> DataFrame:
    return P.box_outliers(raw_entries, NUMERIC_ENTRY_COLUMNS)


def year_range(raw_entries: DataFrame) -> DataFrame:
    return P.column_range(raw_entries, "Year")


def entry_preview(raw_entries: DataFrame, n: int = 20) -> DataFrame:
    return P.preview(raw_entries, n)


def _missing_sql(field: T.StructField) -> str:
    if isinstance(field.dataType, T.StringType):
        return f"({field.name} IS NULL OR {field.name} IN ({TOKEN_LIST_SQL}))"
    if isinstance(field.dataType, T.DoubleType):
        return f"({field.name} IS NULL OR isnan({field.name}))"
    return f"({field.name} IS NULL)"


def _null_counts_sql(schema: T.StructType, table: str) -> str:
    parts = [
        f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {_missing_sql(f)}) AS null_count FROM {table}"
        for f in schema.fields
    ]
    return " UNION ALL ".join(parts)


NULL_COUNTS_ENTRIES_SQL = _null_counts_sql(ENTRY_SCHEMA, "athlete_events")
NULL_COUNTS_LOOKUP_SQL = _null_counts_sql(LOOKUP_SCHEMA, "noc_regions")

SCHEMA_PROFILE_ENTRIES_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS ordinal, '{f.name}' AS column_name, "
    f"'{f.dataType.simpleString()}' AS data_type, "
    f"count(*) FILTER (WHERE NOT {_missing_sql(f)}) AS non_null_count, count(*) AS row_count FROM athlete_events"
    for i, f in enumerate(ENTRY_SCHEMA.fields)
)

NUMERIC_COLUMNS_ENTRIES_SQL = f"WITH {ENTRIES_CTE} SELECT ID, Age, Height, Weight, Year FROM entries"

_PAIRS = [(a, b) for a in NUMERIC_ENTRY_COLUMNS for b in NUMERIC_ENTRY_COLUMNS]

ENTRIES_CORRELATION_SQL = f"WITH {ENTRIES_CTE}, c AS (SELECT " + ", ".join(
    f"corr({a}, {b}) AS c_{i}" for i, (a, b) in enumerate(_PAIRS)
) + " FROM entries) " + " UNION ALL ".join(
    f"SELECT '{a}' AS column_x, '{b}' AS column_y, "
    f"CASE WHEN isnan(c_{i}) THEN NULL ELSE CAST(c_{i} AS DOUBLE) END AS correlation FROM c"
    for i, (a, b) in enumerate(_PAIRS)
)

_LONG_CTE = f"{ENTRIES_CTE}, long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM entries WHERE {c} IS NOT NULL"
    for c in NUMERIC_ENTRY_COLUMNS
) + "), names AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name" for c in NUMERIC_ENTRY_COLUMNS
) + ")"

_FENCES_CTE = (
    f"{_LONG_CTE}, q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, "
    "quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY column_name), "
    "f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)"
)

BOX_STATS_ENTRIES_SQL = f"""WITH {_FENCES_CTE},
r AS (SELECT l.column_name, min(value) FILTER (WHERE value >= lo) AS low, max(value) FILTER (WHERE value <= hi) AS high,
             count(*) FILTER (WHERE value < lo OR value > hi) AS outlier_count
      FROM long l JOIN f ON l.column_name = f.column_name GROUP BY l.column_name)
SELECT n.column_name, f.q1, f.median, f.q3, least(r.low, f.q1) AS whisker_low,
       greatest(r.high, f.q3) AS whisker_high, r.outlier_count
FROM names n LEFT JOIN f ON n.column_name = f.column_name LEFT JOIN r ON n.column_name = r.column_name"""

BOX_OUTLIERS_ENTRIES_SQL = f"""WITH {_FENCES_CTE}
SELECT l.column_name, value, count(*) AS occurrences FROM long l JOIN f ON l.column_name = f.column_name
WHERE value < lo OR value > hi GROUP BY l.column_name, value"""

YEAR_RANGE_SQL = "SELECT min(Year) AS min_value, max(Year) AS max_value FROM athlete_events"

PREVIEW_ENTRIES_SQL = "SELECT * FROM athlete_events ORDER BY " + ", ".join(
    f"{f.name} ASC NULLS FIRST" for f in ENTRY_SCHEMA.fields
) + " LIMIT 20"
