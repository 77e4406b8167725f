"""Results by team, event and host: who took part for whom, who won what, and where.

Each function takes normalized tables and groups entries before it joins them,
so joins see a row per committee and Games, however many entries there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.expressions import count_where, ratio
from podium.plans.entry_analyses import ATHLETE_PHYSIQUE_MEDALS_SQL, athlete_physique_medals
from podium.plans.sql_common import D_CTE, ENTRIES_CTE, LOOKUP_CTE, clean_select
from podium.schemas import HOST_SCHEMA, MEDAL_COLOURS


def team_summary(entries: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per team (NOC, region, notes): athletes by sex, Games, sports, years and distinct medals.

    A code that the lookup lists with different notes gives a row for each;
    codes that it lacks, and entries without a code, have neither region nor notes.
    """
    medal = F.when(F.col("Medal").isin(*MEDAL_COLOURS), F.struct("Games", "Event", "Medal"))
    teams = entries.groupBy("NOC").agg(
        F.count_distinct("ID").alias("athlete_count"),
        F.count_distinct(F.when(F.col("Sex") == "M", F.col("ID"))).alias("men_count"),
        F.count_distinct(F.when(F.col("Sex") == "F", F.col("ID"))).alias("women_count"),
        F.count_distinct("Games").alias("games_count"),
        F.count_distinct("Sport").alias("sport_count"),
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
        F.count_distinct(medal).alias("medal_count"),
    )
    counts = teams.columns[1:]
    return teams.join(lookup.distinct(), "NOC", "left").select("NOC", "region", "notes", *counts)


TEAM_SUMMARY_SQL = f"""WITH {D_CTE}
SELECT NOC, region, notes, count(DISTINCT ID) AS athlete_count,
       count(DISTINCT ID) FILTER (WHERE Sex = 'M') AS men_count,
       count(DISTINCT ID) FILTER (WHERE Sex = 'F') AS women_count,
       count(DISTINCT Games) AS games_count, count(DISTINCT Sport) AS sport_count,
       min(Year) AS first_year, max(Year) AS last_year,
       count(DISTINCT (Games, Event, Medal)) FILTER (WHERE Medal IN ('Gold', 'Silver', 'Bronze')) AS medal_count
FROM d GROUP BY NOC, region, notes"""


def event_podiums(entries: DataFrame) -> DataFrame:
    """Per event of each Games: the nations with gold, silver and bronze, in alphabetical order.

    Squads shrink to one row per nation and colour before the lists are built,
    so a list never holds more than the nations of one event.
    """
    event = ["Games", "Sport", "Event"]
    medals = entries.where(F.col("Medal").isin(*MEDAL_COLOURS)).select(*event, "Medal", "NOC").distinct()

    def nations(colour: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("Medal") == colour, F.col("NOC")))).alias(colour.lower())

    return medals.groupBy(*event).agg(*(nations(colour) for colour in MEDAL_COLOURS))


EVENT_PODIUMS_SQL = f"""WITH {ENTRIES_CTE}
SELECT Games, Sport, Event,
       coalesce(list_sort(list(DISTINCT NOC) FILTER (WHERE Medal = 'Gold' AND NOC IS NOT NULL)), []) AS gold,
       coalesce(list_sort(list(DISTINCT NOC) FILTER (WHERE Medal = 'Silver' AND NOC IS NOT NULL)), []) AS silver,
       coalesce(list_sort(list(DISTINCT NOC) FILTER (WHERE Medal = 'Bronze' AND NOC IS NOT NULL)), []) AS bronze
FROM entries WHERE Medal IN ('Gold', 'Silver', 'Bronze') GROUP BY Games, Sport, Event"""


def physique_medal_correlation(entries: DataFrame) -> DataFrame:
    """Per sport and sex: how far taller and heavier athletes are the ones who win medals.

    Each measured profile of an athlete counts once. A correlation is NULL where
    all or none have won or where all measure the same.
    """
    profiles = athlete_physique_medals(entries).withColumn("won", (F.col("medal_count") > 0).cast("double"))

    def correlation(measure: str) -> Column:
        varies = (F.min(measure) < F.max(measure)) & (F.min("won") < F.max("won"))
        spread = F.sqrt(F.var_pop(measure) * F.var_pop("won"))
        r = ratio(F.covar_pop(measure, "won"), spread)
        return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias(f"{measure.lower()}_correlation")

    return profiles.groupBy("Sport", "Sex").agg(
        F.count("*").alias("profile_count"),
        count_where(F.col("won") == 1).alias("winner_count"),
        correlation("Height"),
        correlation("Weight"),
    )


PHYSIQUE_MEDAL_CORRELATION_SQL = f"""WITH profiles AS ({ATHLETE_PHYSIQUE_MEDALS_SQL}),
p AS (SELECT *, CASE WHEN medal_count > 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS won FROM profiles)
SELECT Sport, Sex, count(*) AS profile_count, count(*) FILTER (WHERE won = 1) AS winner_count,
       CASE WHEN min(Height) < max(Height) AND min(won) < max(won) THEN corr(Height, won) END AS height_correlation,
       CASE WHEN min(Weight) < max(Weight) AND min(won) < max(won) THEN corr(Weight, won) END AS weight_correlation
FROM p GROUP BY Sport, Sex"""


def medal_share_by_host(entries: DataFrame, lookup: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per Games and host region: the region's share of the medals there and at all other Games.

    A squad's medal counts once. Games with hosts in two regions give two rows;
    a share is NULL where there were no medals to share.
    """
    won = entries.where(F.col("Games").isNotNull() & F.col("Medal").isin(*MEDAL_COLOURS))
    # One row per nation and Games from here on.
    nations = won.select("NOC", "Games", "Event", "Medal").distinct().groupBy("Games", "NOC").agg(F.count("*").alias("n"))
    regions = lookup.where("region IS NOT NULL").select("NOC", "region").distinct()
    by_region = nations.join(regions, "NOC").groupBy("Games", "region").agg(F.sum("n").alias("host_medals"))
    of_region = by_region.groupBy("region").agg(F.sum("host_medals").alias("region_total"))
    of_games = nations.groupBy("Games").agg(F.sum("n").alias("games_medals"))
    total = nations.agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()

    found = hosts.where("Games IS NOT NULL").join(regions, "NOC").select("Games", "region").distinct()
    found = found.join(by_region, ["Games", "region"], "left").join(of_region, "region", "left")
    found = found.join(of_games, "Games", "left").fillna(0, ["host_medals", "region_total", "games_medals"])
    return found.select(
        "Games",
        "region",
        "host_medals",
        "games_medals",
        ratio(F.col("host_medals").cast("double"), F.col("games_medals")).alias("host_share"),
        ratio((F.col("region_total") - F.col("host_medals")).cast("double"), total - F.col("games_medals")).alias("other_share"),
    )


MEDAL_SHARE_BY_HOST_SQL = f"""WITH {ENTRIES_CTE}, {LOOKUP_CTE},
hosts AS ({clean_select(HOST_SCHEMA, 'games_hosts')}),
m AS (SELECT DISTINCT NOC, Games, Event, Medal FROM entries
      WHERE Games IS NOT NULL AND Medal IN ('Gold', 'Silver', 'Bronze')),
r AS (SELECT DISTINCT NOC, region FROM lookup WHERE NOC IS NOT NULL AND region IS NOT NULL),
h AS (SELECT DISTINCT Games, region FROM hosts JOIN r USING (NOC) WHERE Games IS NOT NULL),
c AS (SELECT h.Games, h.region,
             (SELECT count(*) FROM m JOIN r USING (NOC) WHERE m.Games = h.Games AND r.region = h.region) AS here,
             (SELECT count(*) FROM m WHERE m.Games = h.Games) AS all_here,
             (SELECT count(*) FROM m JOIN r USING (NOC) WHERE m.Games <> h.Games AND r.region = h.region) AS away,
             (SELECT count(*) FROM m WHERE m.Games <> h.Games) AS all_away FROM h)
SELECT Games, region, here AS host_medals, all_here AS games_medals,
       here / nullif(all_here, 0) AS host_share, away / nullif(all_away, 0) AS other_share FROM c"""
