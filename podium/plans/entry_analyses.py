"""Analyses over the normalized entry table alone (no lookup needed).

``entries`` is athlete_events after :func:`podium.functions.normalize_missing`.
These cover what the write-up describes in prose: medals counted once per
Games and event, athletes counted once, and the size and make-up of each
edition. Each has a DuckDB statement of its result (``*_SQL``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.expressions import count_where, ratio
from podium.operators.relational import conditional_counts
from podium.plans.sql_common import ENTRIES_CTE

COLOURS = ("Gold", "Silver", "Bronze")

# Sketch size (log2 of buckets) for approximate distinct counts: about 0.8%
# relative standard error, exact while a group is small.
HLL_LG_CONFIG_K = 14


def attributes_medals_by_athlete(entries: DataFrame) -> DataFrame:
    """Mean height, weight and ratio per (Medal, Sport, Sex), each athlete's
    profile counted once.

    Over rows with both measurements, the distinct (ID, Height, Weight, Sex,
    Sport, Medal) are averaged, so repeated rows and several entries with the
    same outcome count once.
    """
    profiles = (
        entries.where(F.col("Height").isNotNull() & F.col("Weight").isNotNull())
        .select("ID", "Height", "Weight", "Sex", "Sport", "Medal")
        .distinct()
    )
    means = profiles.groupBy("Medal", "Sport", "Sex").agg(
        F.avg("Height").alias("average_height"), F.avg("Weight").alias("average_weight")
    )
    return means.select(
        "average_height",
        "average_weight",
        ratio(F.col("average_weight"), F.col("average_height")).alias("Weight_Porpotion_by_Height"),
        "Sport",
        "Sex",
        "Medal",
    )


ATTRIBUTES_MEDALS_BY_ATHLETE_SQL = f"""WITH {ENTRIES_CTE},
p AS (SELECT DISTINCT ID, Height, Weight, Sex, Sport, Medal FROM entries WHERE Height IS NOT NULL AND Weight IS NOT NULL)
SELECT avg(Height) AS average_height, avg(Weight) AS average_weight,
       avg(Weight) / NULLIF(avg(Height), 0) AS Weight_Porpotion_by_Height, Sport, Sex, Medal
FROM p GROUP BY Medal, Sport, Sex"""


def medal_table_by_nation(entries: DataFrame) -> DataFrame:
    """All-time medals per NOC, a medal being a distinct (NOC, Games, Event, Medal)."""
    medals = (
        entries.where(F.col("Medal").isin(list(COLOURS)))
        .select("NOC", "Games", "Event", "Medal")
        .distinct()
    )
    return conditional_counts(
        medals, ["NOC"], "Medal", COLOURS, ("gold", "silver", "bronze"), total_name="total"
    )


MEDAL_TABLE_BY_NATION_SQL = f"""WITH {ENTRIES_CTE},
m AS (SELECT DISTINCT NOC, Games, Event, Medal FROM entries WHERE Medal IN ('Gold', 'Silver', 'Bronze'))
SELECT NOC, count(CASE WHEN Medal = 'Gold' THEN 1 END) AS gold,
       count(CASE WHEN Medal = 'Silver' THEN 1 END) AS silver,
       count(CASE WHEN Medal = 'Bronze' THEN 1 END) AS bronze, count(*) AS total
FROM m GROUP BY NOC"""


def gold_medals_by_event(entries: DataFrame, start: int = 2000, end: int = 2016) -> DataFrame:
    """Golds per NOC from ``start`` to ``end``, a squad's or repeated win counting once.

    A gold is a distinct (Games, Event) won by the nation; nations without a
    gold have no row.
    """
    golds = (
        entries.where(F.col("Year").between(start, end) & (F.col("Medal") == F.lit("Gold")))
        .select("NOC", "Games", "Event")
        .distinct()
    )
    return golds.groupBy("NOC").agg(F.count(F.lit(1)).alias("gold_medals"))


GOLD_MEDALS_BY_EVENT_2000_2016_SQL = f"""WITH {ENTRIES_CTE},
g AS (SELECT DISTINCT NOC, Games, Event FROM entries WHERE Year BETWEEN 2000 AND 2016 AND Medal = 'Gold')
SELECT NOC, count(*) AS gold_medals FROM g GROUP BY NOC"""


def edition_size(entries: DataFrame) -> DataFrame:
    """Per Games: entries, distinct athletes, nations, sports and events.

    One scan: Spark expands each row once per distinct count and
    aggregates partially on (Games, value) before the shuffle.
    """
    return entries.groupBy("Games").agg(
        F.count(F.lit(1)).alias("entry_count"),
        F.count_distinct("ID").alias("athlete_count"),
        F.count_distinct("NOC").alias("nation_count"),
        F.count_distinct("Sport").alias("sport_count"),
        F.count_distinct("Event").alias("event_count"),
    )


EDITION_SIZE_SQL = f"""WITH {ENTRIES_CTE}
SELECT Games, count(*) AS entry_count, count(DISTINCT ID) AS athlete_count,
       count(DISTINCT NOC) AS nation_count, count(DISTINCT Sport) AS sport_count,
       count(DISTINCT Event) AS event_count
FROM entries GROUP BY Games"""


def editions_without_football(entries: DataFrame, sport: str = "Football") -> DataFrame:
    """Summer Games years in the data with no row of the given sport."""
    summer = F.col("Season") == F.lit("Summer")
    per_year = entries.groupBy("Year").agg(
        count_where(summer).alias("summer_rows"),
        count_where(summer & (F.col("Sport") == F.lit(sport))).alias("sport_rows"),
    )
    return per_year.where((F.col("summer_rows") > 0) & (F.col("sport_rows") == 0)).select("Year")


EDITIONS_WITHOUT_FOOTBALL_SQL = f"""WITH {ENTRIES_CTE}
SELECT Year FROM entries GROUP BY Year
HAVING count(CASE WHEN Season = 'Summer' THEN 1 END) > 0
   AND count(CASE WHEN Season = 'Summer' AND Sport = 'Football' THEN 1 END) = 0"""


def women_share_by_year(entries: DataFrame) -> DataFrame:
    """Per (Year, Season): entries, entries by women and their share."""
    counts = entries.groupBy("Year", "Season").agg(
        F.count(F.lit(1)).alias("entry_count"),
        count_where(F.col("Sex") == F.lit("F")).alias("women_entries"),
    )
    return counts.withColumn(
        "women_share", ratio(F.col("women_entries").cast("double"), F.col("entry_count").cast("double"))
    )


WOMEN_SHARE_BY_YEAR_SQL = f"""WITH {ENTRIES_CTE}
SELECT Year, Season, count(*) AS entry_count, count(CASE WHEN Sex = 'F' THEN 1 END) AS women_entries,
       count(CASE WHEN Sex = 'F' THEN 1 END) / count(*) AS women_share
FROM entries GROUP BY Year, Season"""


def athlete_physique_medals(entries: DataFrame) -> DataFrame:
    """One row per measured (ID, Sport, Sex, Height, Weight) with its medal count.

    A medal is a distinct (Games, Event, Medal) with a real colour; repeated
    rows add nothing and profiles without a medal get 0.
    """
    measured = entries.where(F.col("Height").isNotNull() & F.col("Weight").isNotNull())
    medal = F.when(
        F.col("Medal").isin(list(COLOURS)), F.struct("Games", "Event", "Medal")
    )
    return measured.groupBy("ID", "Sport", "Sex", "Height", "Weight").agg(
        F.count_distinct(medal).alias("medal_count")
    )


ATHLETE_PHYSIQUE_MEDALS_SQL = f"""WITH {ENTRIES_CTE},
m AS (SELECT * FROM entries WHERE Height IS NOT NULL AND Weight IS NOT NULL),
p AS (SELECT DISTINCT ID, Sport, Sex, Height, Weight FROM m),
w AS (SELECT DISTINCT ID, Sport, Sex, Height, Weight, Games, Event, Medal FROM m WHERE Medal IN ('Gold', 'Silver', 'Bronze')),
c AS (SELECT ID, Sport, Sex, Height, Weight, count(*) AS n FROM w GROUP BY ALL)
SELECT p.ID, p.Sport, p.Sex, p.Height, p.Weight, coalesce(c.n, 0) AS medal_count
FROM p LEFT JOIN c ON p.ID IS NOT DISTINCT FROM c.ID AND p.Sport IS NOT DISTINCT FROM c.Sport
  AND p.Sex IS NOT DISTINCT FROM c.Sex AND p.Height = c.Height AND p.Weight = c.Weight"""


def athletes_per_games_approx(entries: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Approximate distinct athletes per Games with a mergeable HLL sketch.

    Each task builds a fixed-size sketch per Games and only sketches are
    shuffled, so memory stays bounded however many athletes a Games has.
    Small groups are counted exactly by the sketch's list mode.
    """
    return entries.groupBy("Games").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ID", lg_config_k)).cast("bigint").alias("athlete_count")
    )


def games_with_several_cities(entries: DataFrame) -> DataFrame:
    """Games whose entries name two or more distinct host cities, with the cities.

    (Games, City) pairs are made distinct first, so each Games holds only its
    handful of cities when the list is built.
    """
    pairs = (
        entries.where(F.col("Games").isNotNull() & F.col("City").isNotNull())
        .select("Games", "City")
        .distinct()
    )
    return (
        pairs.groupBy("Games")
        .agg(F.count(F.lit(1)).alias("city_count"), F.array_sort(F.collect_list("City")).alias("cities"))
        .where(F.col("city_count") >= 2)
    )


GAMES_WITH_SEVERAL_CITIES_SQL = f"""WITH {ENTRIES_CTE},
p AS (SELECT DISTINCT Games, City FROM entries WHERE Games IS NOT NULL AND City IS NOT NULL)
SELECT Games, count(*) AS city_count, list_sort(list(City)) AS cities FROM p
GROUP BY Games HAVING count(*) >= 2"""


def athlete_careers(entries: DataFrame) -> DataFrame:
    """Per athlete ID: first and last Games year, Games attended, entries and
    medals won (a medal being a distinct Games, event and colour).

    Rows without an ID are left out. The two distinct counts share one
    expanded aggregation with map-side partials, so an athlete with very many
    entries costs one partial row per task.
    """
    medal = F.when(F.col("Medal").isin(list(COLOURS)), F.struct("Games", "Event", "Medal"))
    return (
        entries.where(F.col("ID").isNotNull())
        .groupBy("ID")
        .agg(
            F.min("Year").alias("first_year"),
            F.max("Year").alias("last_year"),
            F.count_distinct("Games").alias("games_count"),
            F.count(F.lit(1)).alias("entry_count"),
            F.count_distinct(medal).alias("medal_count"),
        )
    )


ATHLETE_CAREERS_SQL = f"""WITH {ENTRIES_CTE},
m AS (SELECT ID, count(*) AS medal_count FROM (
  SELECT DISTINCT ID, Games, Event, Medal FROM entries WHERE ID IS NOT NULL AND Medal IN ('Gold', 'Silver', 'Bronze')) GROUP BY ID),
c AS (SELECT ID, min(Year) AS first_year, max(Year) AS last_year, count(DISTINCT Games) AS games_count,
             count(*) AS entry_count FROM entries WHERE ID IS NOT NULL GROUP BY ID)
SELECT c.ID, first_year, last_year, games_count, entry_count, coalesce(m.medal_count, 0) AS medal_count
FROM c LEFT JOIN m ON c.ID = m.ID"""


def sport_programme(entries: DataFrame) -> DataFrame:
    """Per sport and season: first and last Games year, how many Games years
    held the sport, how many distinct events it has had, and its entries.

    Shows which sports joined, left or returned to the programme. A NULL
    season or event counts as its own group and is not counted as an event.
    The two distinct counts share one expanded aggregation with map-side
    partials, so a sport with a very large share of the rows stays spread.
    """
    return entries.groupBy("Sport", "Season").agg(
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
        F.count_distinct("Year").alias("editions"),
        F.count_distinct("Event").alias("event_count"),
        F.count(F.lit(1)).alias("entry_count"),
    )


SPORT_PROGRAMME_SQL = f"""WITH {ENTRIES_CTE}
SELECT Sport, Season, min(Year) AS first_year, max(Year) AS last_year, count(DISTINCT Year) AS editions,
       count(DISTINCT Event) AS event_count, count(*) AS entry_count
FROM entries GROUP BY Sport, Season"""


def age_quartiles_by_sport(entries: DataFrame) -> DataFrame:
    """Per sport: how many entries have an age, and the exact quartiles of age.

    Entries are first counted per sport and age, of which there are few, so a
    sport with a large share of the entries stays small; quartiles interpolate
    linearly between sorted ages.
    """
    ages = entries.where(F.col("Sport").isNotNull() & F.col("Age").isNotNull())
    counts = ages.groupBy("Sport", "Age").agg(F.count("*").alias("n"))
    quartiles = F.percentile("Age", [0.25, 0.5, 0.75], F.col("n"))
    found = counts.groupBy("Sport").agg(F.sum("n").alias("entries_with_age"), quartiles.alias("q"))
    return found.select(
        "Sport",
        "entries_with_age",
        F.col("q")[0].alias("age_q1"),
        F.col("q")[1].alias("age_median"),
        F.col("q")[2].alias("age_q3"),
    )


AGE_QUARTILES_BY_SPORT_SQL = f"""WITH {ENTRIES_CTE}
SELECT Sport, count(*) AS entries_with_age, quantile_cont(Age, 0.25) AS age_q1,
       quantile_cont(Age, 0.5) AS age_median, quantile_cont(Age, 0.75) AS age_q3
FROM entries WHERE Sport IS NOT NULL AND Age IS NOT NULL GROUP BY Sport"""
