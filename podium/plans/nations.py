"""Countries compared: their teams at every Games, and the sports they are strong in.

Entries shrink to medals or to one row per region and Games before anything is
joined to them but the committee lookup. Each function takes normalized tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from podium.functions.expressions import ratio
from podium.operators.relational import left_lookup_join
from podium.plans.sql_common import ENTRIES_CTE, LOOKUP_CTE, clean_select
from podium.schemas import HOST_SCHEMA, MEDAL_COLOURS, POPULATION_SCHEMA


def committee_regions(lookup: DataFrame) -> DataFrame:
    """Each distinct region of each committee code."""
    return lookup.where("NOC IS NOT NULL AND region IS NOT NULL").select("NOC", "region").distinct()


def nation_games_panel(entries: DataFrame, lookup: DataFrame, hosts: DataFrame, population: DataFrame) -> DataFrame:
    """Per region, Games and year: athletes, events, medals by colour, host role and population.

    A squad's medal counts once for each committee, and an entry counts for
    every region of its code. Of several population figures for a year the
    largest counts.
    """
    regions = committee_regions(lookup)
    taking_part = left_lookup_join(entries.where("Games IS NOT NULL"), regions, "NOC").where("region IS NOT NULL")

    def medals(colour: str) -> Column:
        return F.count_distinct(F.when(F.col("Medal") == colour, F.struct("NOC", "Event"))).alias(colour.lower())

    panel = taking_part.groupBy("region", "Games", "Year").agg(
        F.count_distinct("ID").alias("athlete_count"), F.count_distinct("Event").alias("event_count"), *map(medals, MEDAL_COLOURS)
    )
    host = hosts.join(regions, "NOC").select("region", "Games").distinct().withColumn("hosted", F.lit(True))
    people = population.groupBy("region", "Year").agg(F.max("population").alias("population"))
    won = F.col("gold") + F.col("silver") + F.col("bronze")
    return panel.join(host, ["region", "Games"], "left").join(people, ["region", "Year"], "left").select(
        "region",
        "Games",
        "Year",
        F.coalesce("hosted", F.lit(False)).alias("hosted"),
        "athlete_count",
        "event_count",
        *(c.lower() for c in MEDAL_COLOURS),
        "population",
        ratio(won * 1e6, F.col("population")).alias("medals_per_million"),
    )


_HOSTS_SQL = clean_select(HOST_SCHEMA, "games_hosts")
_PEOPLE_SQL = clean_select(POPULATION_SCHEMA, "region_population")

NATION_GAMES_PANEL_SQL = f"""WITH {ENTRIES_CTE}, {LOOKUP_CTE}, hosts AS ({_HOSTS_SQL}), people AS ({_PEOPLE_SQL}),
r AS (SELECT DISTINCT NOC, region FROM lookup WHERE region IS NOT NULL),
p AS (SELECT region, Games, Year, count(DISTINCT ID) AS athlete_count, count(DISTINCT Event) AS event_count,
             count(DISTINCT (NOC, Event)) FILTER (WHERE Medal = 'Gold') AS gold,
             count(DISTINCT (NOC, Event)) FILTER (WHERE Medal = 'Silver') AS silver,
             count(DISTINCT (NOC, Event)) FILTER (WHERE Medal = 'Bronze') AS bronze
      FROM entries JOIN r USING (NOC) WHERE Games IS NOT NULL GROUP BY ALL),
q AS (SELECT *, EXISTS (SELECT 1 FROM hosts h JOIN r USING (NOC) WHERE h.Games = p.Games AND r.region = p.region) AS hosted,
             (SELECT max(population) FROM people n WHERE n.region = p.region AND n.Year = p.Year) AS population FROM p)
SELECT region, Games, Year, hosted, athlete_count, event_count, gold, silver, bronze, population,
       (gold + silver + bronze) * 1e6 / nullif(population, 0) AS medals_per_million FROM q"""


def region_sport_strength(entries: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per region and sport with a medal: the region's share of that sport's medals against its share of all.

    A strength above 1 means that the region does better in the sport than in
    general. Medals of committees without a region count in the totals only.
    """
    medals = entries.where(F.col("Medal").isin(*MEDAL_COLOURS)).select("NOC", "Games", "Sport", "Event", "Medal").distinct()
    # A row for each committee and sport from here on.
    won = medals.groupBy("NOC", "Sport").agg(F.count("*").alias("n"))
    of_sport = won.groupBy(F.col("Sport").alias("in_sport")).agg(F.sum("n").alias("sport_medals"))
    total = won.agg(F.sum("n")).scalar()
    by_region = won.join(committee_regions(lookup), "NOC").groupBy("region", "Sport").agg(F.sum("n").alias("medals"))
    found = by_region.join(of_sport, F.col("Sport").eqNullSafe(F.col("in_sport")))
    sport_share = F.col("medals") / F.col("sport_medals")
    overall_share = F.sum("medals").over(W.partitionBy("region")) / total
    shares = found.select("region", "Sport", "medals", sport_share.alias("sport_share"), overall_share.alias("overall_share"))
    return shares.withColumn("strength", F.col("sport_share") / F.col("overall_share"))


REGION_SPORT_STRENGTH_SQL = f"""WITH {ENTRIES_CTE}, {LOOKUP_CTE},
m AS (SELECT DISTINCT NOC, Games, Sport, Event, Medal FROM entries WHERE Medal IN ('Gold', 'Silver', 'Bronze')),
r AS (SELECT DISTINCT NOC, region FROM lookup WHERE region IS NOT NULL),
b AS (SELECT region, Sport, count(*) AS medals FROM m JOIN r USING (NOC) GROUP BY ALL),
s AS (SELECT region, Sport, medals,
             medals / (SELECT count(*) FROM m WHERE m.Sport IS NOT DISTINCT FROM b.Sport) AS sport_share,
             (SELECT sum(medals) FROM b c WHERE c.region = b.region) / (SELECT count(*) FROM m) AS overall_share FROM b)
SELECT *, sport_share / overall_share AS strength FROM s"""
