"""Features for forecasting medal winners, none of which looks ahead.

Each entry is described by its athlete's physique relative to others in the same
sport, and by what the athlete had done before those Games.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from podium.operators.relational import distinct_rows
from podium.plans.sql_common import ENTRIES_CTE
from podium.schemas import MEDAL_COLOURS


def _standing(measure: str) -> Column:
    """How many standard deviations a measure lies above the mean of its sport and sex."""
    same = F.col(f"least_{measure}") == F.col(f"most_{measure}")
    score = (F.col(measure) - F.col(f"mean_{measure}")) / F.when(~same, F.col(f"spread_{measure}"))
    return F.when(F.col(measure).isNotNull(), F.when(same, F.lit(0.0)).otherwise(score))


def earlier_record(entries: DataFrame) -> DataFrame:
    """Per athlete and year of theirs: years taken part in and medals won in earlier years.

    A medal counts from the first year it is listed under. Windows hold a row
    for each year of an athlete.
    """
    medals = entries.where(F.col("Medal").isin(*MEDAL_COLOURS)).groupBy("ID", "Games", "Event", "Medal").agg(F.min("Year").alias("Year"))
    won = medals.select("ID", "Year", F.lit(1).alias("medal"))
    years = entries.select("ID", "Year", F.lit(0).alias("medal"))
    by_year = years.union(won).groupBy("ID", "Year").agg(F.sum("medal").alias("medals"))
    earlier = W.partitionBy("ID").orderBy("Year").rowsBetween(W.unboundedPreceding, -1)
    return by_year.select(
        F.col("ID").alias("of_id"),
        F.col("Year").alias("of_year"),
        F.count("Year").over(earlier).alias("earlier_years"),
        F.coalesce(F.sum("medals").over(earlier), F.lit(0)).alias("earlier_medals"),
    )


def winner_features(entries: DataFrame) -> DataFrame:
    """One row per distinct entry row: who, when, where, the features, and whether it won a medal."""
    rows = distinct_rows(entries)
    measures = ("Height", "Weight")
    groups = rows.groupBy(F.col("Sport").alias("of_sport"), F.col("Sex").alias("of_sex")).agg(
        *(
            of(m).alias(f"{name}_{m}")
            for m in measures
            for name, of in (("mean", F.avg), ("spread", F.stddev_pop), ("least", F.min), ("most", F.max))
        )
    )
    known = rows.join(groups, F.col("Sport").eqNullSafe(F.col("of_sport")) & F.col("Sex").eqNullSafe(F.col("of_sex")), "left")
    known = known.join(earlier_record(entries), F.col("ID").eqNullSafe(F.col("of_id")) & F.col("Year").eqNullSafe(F.col("of_year")), "left")
    return known.select(
        *("ID", "Sex", "Age", "Games", "Year", "Sport", "Event"),
        *(_standing(m).alias(f"{m.lower()}_score") for m in measures),
        "earlier_years",
        "earlier_medals",
        F.coalesce(F.col("Medal").isin(*MEDAL_COLOURS), F.lit(False)).alias("won"),
    )


WINNER_FEATURES_SQL = f"""WITH {ENTRIES_CTE}, e AS (SELECT DISTINCT * FROM entries),
g AS (SELECT Sport, Sex, avg(Height) AS mh, stddev_pop(Height) AS sh, min(Height) = max(Height) AS one_h,
             avg(Weight) AS mw, stddev_pop(Weight) AS sw, min(Weight) = max(Weight) AS one_w FROM e GROUP BY ALL),
y AS (SELECT DISTINCT ID, Year FROM e),
h AS (SELECT y.ID, y.Year, count(DISTINCT b.Year) AS earlier_years,
             count(DISTINCT (b.Games, b.Event, b.Medal)) FILTER (WHERE b.Medal IN ('Gold', 'Silver', 'Bronze')) AS earlier_medals
      FROM y LEFT JOIN e b ON b.ID = y.ID AND b.Year < y.Year GROUP BY ALL)
SELECT e.ID, e.Sex, e.Age, e.Games, e.Year, e.Sport, e.Event,
       CASE WHEN Height IS NOT NULL THEN CASE WHEN one_h THEN 0 ELSE (Height - mh) / sh END END AS height_score,
       CASE WHEN Weight IS NOT NULL THEN CASE WHEN one_w THEN 0 ELSE (Weight - mw) / sw END END AS weight_score,
       earlier_years, earlier_medals, coalesce(Medal IN ('Gold', 'Silver', 'Bronze'), false) AS won
FROM e JOIN g ON e.Sport IS NOT DISTINCT FROM g.Sport AND e.Sex IS NOT DISTINCT FROM g.Sex
JOIN h ON e.ID = h.ID AND e.Year = h.Year"""
