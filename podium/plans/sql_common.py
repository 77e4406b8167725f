"""Building blocks for the DuckDB SQL that states what each analysis returns.

Tests run an analysis in Spark and the matching SQL in DuckDB over the same
Parquet tables (registered as views ``athlete_events`` and ``noc_regions``)
and compare the rows. The blocks below are the common table expressions
every such statement starts from: entries and lookup with missing markers
turned into NULL, and ``d``, the entries joined to the lookup.
"""

from __future__ import annotations

from podium.functions.missing import MISSING_TOKENS
from podium.schemas import DENORMALIZED_COLUMNS, ENTRY_SCHEMA, LOOKUP_SCHEMA
from pyspark.sql import types as T

TOKEN_LIST_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def clean_select(schema: T.StructType, source: str) -> str:
    parts = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            parts.append(f"CASE WHEN {f.name} IN ({TOKEN_LIST_SQL}) THEN NULL ELSE {f.name} END AS {f.name}")
        elif isinstance(f.dataType, T.DoubleType):
            parts.append(f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END AS {f.name}")
        else:
            parts.append(f.name)
    return f"SELECT {', '.join(parts)} FROM {source}"


# entries: athlete_events with missing markers as NULL.
ENTRIES_CTE = f"entries AS ({clean_select(ENTRY_SCHEMA, 'athlete_events')})"

# lookup: noc_regions with missing markers as NULL.
LOOKUP_CTE = f"lookup AS ({clean_select(LOOKUP_SCHEMA, 'noc_regions')})"

_D_SELECT = ", ".join(
    f"l.{c}" if c in ("region", "notes") else f"e.{c}" for c in DENORMALIZED_COLUMNS
)

# d: every entry with the region and notes of each lookup row of its code.
D_CTE = (
    f"{ENTRIES_CTE}, {LOOKUP_CTE}, "
    f"d AS (SELECT {_D_SELECT} FROM entries e LEFT JOIN lookup l ON e.NOC = l.NOC)"
)

# attributes_medals computed from d.
AM_CTE = (
    f"{D_CTE}, am AS ("
    "SELECT avg(Height) AS average_height, avg(Weight) AS average_weight, "
    "avg(Weight) / NULLIF(avg(Height), 0) AS Weight_Porpotion_by_Height, Sport, Sex, Medal "
    "FROM d WHERE Height IS NOT NULL AND Weight IS NOT NULL GROUP BY Medal, Sport, Sex)"
)

# normalize_missing over the entry table.
NORMALIZED_ENTRIES_SQL = f"WITH {ENTRIES_CTE} SELECT * FROM entries"
