"""Data-quality checks on entries and the committee lookup.

They find what makes joins and counts go wrong: codes without a lookup row,
codes listed twice, repeated entry rows, rows that break the value rules and
Games with more than one host city.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.operators.relational import split_by_repeats
from podium.plans.sql_common import ENTRIES_CTE, LOOKUP_CTE
from podium.schemas import ENTRY_COLUMNS

FIRST_YEAR = 1896
LAST_YEAR = 2016


def _holds(predicate: Column) -> Column:
    """A rule check where NULL counts as failing."""
    return F.coalesce(predicate, F.lit(False))


# Value rules of the entry table, checked in this order.
def entry_rules() -> list[tuple[str, Column]]:
    return [
        ("sex", _holds(F.col("Sex").isin("M", "F"))),
        ("season", _holds(F.col("Season").isin("Summer", "Winter"))),
        ("year", _holds(F.col("Year").between(FIRST_YEAR, LAST_YEAR))),
        (
            "games",
            _holds(
                F.col("Games")
                == F.concat(F.col("Year").cast("string"), F.lit(" "), F.col("Season"))
            ),
        ),
        ("medal", _holds(F.col("Medal").isNull() | F.col("Medal").isin("Gold", "Silver", "Bronze"))),
    ]


def first_broken_rule(rules: list[tuple[str, Column]] | None = None) -> Column:
    """Name of the first failing rule, NULL when the row passes all of them."""
    rules = rules if rules is not None else entry_rules()
    reason = None
    for name, passes in reversed(rules):
        reason = F.when(~passes, F.lit(name)) if reason is None else F.when(~passes, F.lit(name)).otherwise(reason)
    return reason


def split_valid_entries(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, quarantined rows with a ``reason`` column).

    Both come from one narrow projection of the same input, so the split
    costs no shuffle.
    """
    tagged = entries.withColumn("reason", first_broken_rule())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return valid, quarantined


def quarantined_entries(entries: DataFrame) -> DataFrame:
    return split_valid_entries(entries)[1]


VALIDATE_ENTRIES_SQL = f"""WITH {ENTRIES_CTE},
t AS (SELECT *, CASE
  WHEN NOT coalesce(Sex IN ('M', 'F'), false) THEN 'sex'
  WHEN NOT coalesce(Season IN ('Summer', 'Winter'), false) THEN 'season'
  WHEN NOT coalesce(Year BETWEEN 1896 AND 2016, false) THEN 'year'
  WHEN NOT coalesce(Games = CAST(Year AS VARCHAR) || ' ' || Season, false) THEN 'games'
  WHEN NOT coalesce(Medal IS NULL OR Medal IN ('Gold', 'Silver', 'Bronze'), false) THEN 'medal'
  END AS reason FROM entries)
SELECT * FROM t WHERE reason IS NOT NULL"""


def repeated_entry_rows(entries: DataFrame) -> DataFrame:
    """Entry rows occurring more than once (NULL equal to NULL), with ``copies``.

    Only rows that may have copies are grouped by all columns. Copies that one
    task reads are counted there, before the shuffle.
    """
    _, again = split_by_repeats(entries.select(*ENTRY_COLUMNS))
    return again.groupBy(*ENTRY_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


REPEATED_ENTRY_ROWS_SQL = f"""WITH {ENTRIES_CTE}
SELECT *, count(*) AS copies FROM entries GROUP BY ALL HAVING count(*) >= 2"""


def lookup_unmatched_codes(entries: DataFrame, lookup: DataFrame) -> DataFrame:
    """Non-NULL entry codes with no lookup row, with their entry counts.

    Entries are counted per code before the anti-join, so the join sees one
    row per code however skewed the codes are.
    """
    per_code = (
        entries.where(F.col("NOC").isNotNull())
        .groupBy("NOC")
        .agg(F.count(F.lit(1)).alias("entry_count"))
    )
    return per_code.join(lookup.select("NOC").where(F.col("NOC").isNotNull()), on="NOC", how="left_anti")


LOOKUP_UNMATCHED_CODES_SQL = f"""WITH {ENTRIES_CTE}, {LOOKUP_CTE}
SELECT NOC, count(*) AS entry_count FROM entries
WHERE NOC IS NOT NULL AND NOC NOT IN (SELECT NOC FROM lookup WHERE NOC IS NOT NULL)
GROUP BY NOC"""


def duplicate_lookup_codes(lookup: DataFrame) -> DataFrame:
    """Lookup codes listed two or more times, with how many rows each has."""
    return (
        lookup.where(F.col("NOC").isNotNull())
        .groupBy("NOC")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") >= 2)
    )


DUPLICATE_LOOKUP_CODES_SQL = f"""WITH {LOOKUP_CTE}
SELECT NOC, count(*) AS row_count FROM lookup WHERE NOC IS NOT NULL GROUP BY NOC HAVING count(*) >= 2"""


def lookup_rows_without_region(lookup: DataFrame) -> DataFrame:
    """Lookup rows whose region is missing, as (NOC, notes); repeats kept."""
    return lookup.where(F.col("region").isNull()).select("NOC", "notes")


LOOKUP_ROWS_WITHOUT_REGION_SQL = f"""WITH {LOOKUP_CTE}
SELECT NOC, notes FROM lookup WHERE region IS NULL"""
