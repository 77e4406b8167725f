"""Declared schemas of the Games tables.

Entries and the committee lookup arrive as CSV exports or Parquet tables.
Declaring the schemas keeps types stable between files and lets the CSV
readers skip a costly inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.LongType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Sex", T.StringType()),
        T.StructField("Age", T.DoubleType()),
        T.StructField("Height", T.DoubleType()),
        T.StructField("Weight", T.DoubleType()),
        T.StructField("Team", T.StringType()),
        T.StructField("NOC", T.StringType()),
        T.StructField("Games", T.StringType()),
        T.StructField("Year", T.LongType()),
        T.StructField("Season", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("Sport", T.StringType()),
        T.StructField("Event", T.StringType()),
        T.StructField("Medal", T.StringType()),
    ]
)

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("NOC", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

HOST_SCHEMA = T.StructType(
    [
        T.StructField("Games", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("NOC", T.StringType()),
    ]
)

POPULATION_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("Year", T.LongType()),
        T.StructField("population", T.LongType()),
    ]
)

# Layout of a landed-file listing; it equals what Spark's binaryFile source yields.
SOURCE_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

ENTRY_COLUMNS = [f.name for f in ENTRY_SCHEMA.fields]
LOOKUP_COLUMNS = [f.name for f in LOOKUP_SCHEMA.fields]

# Column order of the joined entry table: region sits before NOC, notes last.
DENORMALIZED_COLUMNS = [
    "ID", "Name", "Sex", "Age", "Height", "Weight", "Team", "region", "NOC",
    "Games", "Year", "Season", "City", "Sport", "Event", "Medal", "notes",
]

DENORMALIZED_SCHEMA = T.StructType(
    [
        ENTRY_SCHEMA[name] if name in ENTRY_COLUMNS else LOOKUP_SCHEMA[name]
        for name in DENORMALIZED_COLUMNS
    ]
)

ATTRIBUTES_MEDALS_COLUMNS = [
    "average_height", "average_weight", "Weight_Porpotion_by_Height",
    "Sport", "Sex", "Medal",
]

# The numeric entry columns, in table order.
NUMERIC_ENTRY_COLUMNS = ["ID", "Age", "Height", "Weight", "Year"]

MEDAL_COLOURS = ("Gold", "Silver", "Bronze")
