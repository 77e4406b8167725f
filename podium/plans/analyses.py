"""The Games analyses as DataFrame transformations.

``d`` below is the denormalized entry table (entries joined to the committee
lookup, see :func:`denormalize`) and ``am`` the physique table built by
:func:`attributes_medals`. Every function only declares a plan; nothing is
collected. Each analysis has a DuckDB statement of what it returns
(``*_SQL``), which the tests run over the same Parquet tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.expressions import concat_label, count_where, ratio
from podium.functions.missing import normalize_missing
from podium.operators.relational import (
    conditional_counts,
    group_size_stats,
    left_lookup_join,
    top_k,
)
from podium.plans.sql_common import AM_CTE, D_CTE
from podium.schemas import ATTRIBUTES_MEDALS_COLUMNS, DENORMALIZED_COLUMNS

REFUGEE_NOTE = "Refugee Olympic Team"
TEAM_SPORT = "Football"
PHYSIQUE_SPORTS = ("Basketball", "Volleyball", "Swimming", "Rowing")
LABELLED_SPORTS = ("Table Tennis", "Diving")
INTERWAR_YEARS = (1928, 1932, 1936)

MEDAL_TOTAL_NAMES = ("gold_medal_total", "silver_medal_total", "bronze_medal_total")
COLOURS = ("Gold", "Silver", "Bronze")


def denormalize(entries: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every entry with the region and notes of each lookup row of its code.

    Both inputs are normalized first. The join keeps unmatched entries (NULL
    region and notes) and repeats an entry once per lookup row of its code.
    The lookup is broadcast after a size check, so the skewed fact side is
    never shuffled.
    """
    joined = left_lookup_join(normalize_missing(entries), normalize_missing(lookup), "NOC")
    return joined.select(*DENORMALIZED_COLUMNS)


DENORMALIZE_SQL = f"WITH {D_CTE} SELECT * FROM d"


def team_entries(d: DataFrame, note: str = REFUGEE_NOTE) -> DataFrame:
    """All entries of the team whose lookup notes equal ``note`` exactly."""
    return d.where(F.col("notes") == F.lit(note))


REFUGEE_TEAM_ENTRIES_SQL = f"WITH {D_CTE} SELECT * FROM d WHERE notes = 'Refugee Olympic Team'"


def team_breakdown(d: DataFrame, note: str = REFUGEE_NOTE) -> DataFrame:
    """A team's entry count (rows with an ID, not athletes) by sex and sport."""
    return (
        team_entries(d, note)
        .groupBy("Sex", "Sport")
        .agg(F.count("ID").alias("entry_count"))
    )


REFUGEE_TEAM_BREAKDOWN_SQL = (
    f"WITH {D_CTE} SELECT Sex, Sport, count(ID) AS entry_count FROM d "
    "WHERE notes = 'Refugee Olympic Team' GROUP BY Sex, Sport"
)


def squad_sizes(d: DataFrame, sport: str = TEAM_SPORT) -> DataFrame:
    """Per (Year, Sex): spread of squad sizes across nations in one sport.

    A squad is the rows of one (NOC, Sex, Year); its size counts rows with an
    ID. The rounded mean is half-up and the mode takes the smaller size on
    ties. No sort is placed between the two aggregates.
    """
    stats = group_size_stats(
        d.where(F.col("Sport") == F.lit(sport)),
        keys=["Year", "Sex"],
        unit=["NOC"],
        count_column="ID",
        unit_key="NOC",
    )
    return stats.select(
        "max_players", "min_players", "avg_players", "mode_players", "nation_count", "Year", "Sex"
    ).orderBy("Year", "Sex")


FOOTBALL_SQUAD_SIZES_SQL = f"""WITH {D_CTE},
squads AS (SELECT NOC, Sex, Year, count(ID) AS players FROM d WHERE Sport = 'Football' GROUP BY NOC, Sex, Year),
freq AS (SELECT Year, Sex, players, count(*) AS c FROM squads GROUP BY Year, Sex, players),
modes AS (SELECT Year, Sex, players AS mode_players FROM (
  SELECT *, row_number() OVER (PARTITION BY Year, Sex ORDER BY c DESC, players ASC) AS rn FROM freq) WHERE rn = 1)
SELECT max(s.players) AS max_players, min(s.players) AS min_players, round(avg(s.players), 0) AS avg_players,
       any_value(m.mode_players) AS mode_players, count(s.NOC) AS nation_count, s.Year, s.Sex
FROM squads s JOIN modes m ON s.Year = m.Year AND s.Sex IS NOT DISTINCT FROM m.Sex
GROUP BY s.Year, s.Sex ORDER BY s.Year, s.Sex NULLS FIRST"""


def nations_per_sport(d: DataFrame, year: int = 1932) -> DataFrame:
    """Distinct non-NULL NOC codes per sport in one year."""
    return (
        d.where(F.col("Year") == F.lit(year))
        .groupBy("Sport")
        .agg(F.count_distinct("NOC").alias("nation_count"))
    )


NATIONS_PER_SPORT_1932_SQL = (
    f"WITH {D_CTE} SELECT Sport, count(DISTINCT NOC) AS nation_count FROM d "
    "WHERE Year = 1932 GROUP BY Sport"
)


def nations_per_sport_year(d: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Distinct nations per (Sport, Year), optionally for chosen years only.

    A sport not held in a year has no row. Ordered by Sport, then Year.
    """
    if years is not None:
        d = d.where(F.col("Year").isin(list(years)))
    return (
        d.groupBy("Sport", "Year")
        .agg(F.count_distinct("NOC").alias("nation_count"))
        .orderBy("Sport", "Year")
    )


NATIONS_PER_SPORT_INTERWAR_SQL = (
    f"WITH {D_CTE} SELECT Sport, Year, count(DISTINCT NOC) AS nation_count FROM d "
    "WHERE Year IN (1928, 1932, 1936) GROUP BY Sport, Year ORDER BY Sport NULLS FIRST, Year"
)

NATIONS_PER_SPORT_YEAR_SQL = (
    f"WITH {D_CTE} SELECT Sport, Year, count(DISTINCT NOC) AS nation_count FROM d "
    "GROUP BY Sport, Year ORDER BY Sport NULLS FIRST, Year"
)


def team_medals(d: DataFrame, sport: str = TEAM_SPORT, sex: str | None = None) -> DataFrame:
    """Medals per (NOC, Sex) in a team sport, a squad's medal counting once.

    Players are reduced to distinct (NOC, Sex, Year, Medal) first, so a gold
    squad of 18 counts one gold. The distinct runs as a partial aggregate, so
    each task ships at most one row per combination to the shuffle.
    """
    rows = d.where((F.col("Sport") == F.lit(sport)) & F.col("Medal").isNotNull())
    if sex is not None:
        rows = rows.where(F.col("Sex") == F.lit(sex))
    squads = rows.select("NOC", "Sex", "Year", "Medal").distinct()
    return conditional_counts(
        squads, ["NOC", "Sex"], "Medal", COLOURS, MEDAL_TOTAL_NAMES, total_name="total_medals"
    )


def _team_medals_sql(sex_filter: str) -> str:
    return f"""WITH {D_CTE},
m AS (SELECT DISTINCT NOC, Sex, Year, Medal FROM d WHERE Sport = 'Football' AND Medal IS NOT NULL{sex_filter})
SELECT NOC, Sex, count(CASE WHEN Medal = 'Gold' THEN 1 END) AS gold_medal_total,
       count(CASE WHEN Medal = 'Silver' THEN 1 END) AS silver_medal_total,
       count(CASE WHEN Medal = 'Bronze' THEN 1 END) AS bronze_medal_total,
       count(CASE WHEN Medal IN ('Gold', 'Silver', 'Bronze') THEN 1 END) AS total_medals
FROM m GROUP BY NOC, Sex"""


FOOTBALL_TEAM_MEDALS_SQL = _team_medals_sql("")
FOOTBALL_TEAM_MEDALS_MEN_SQL = _team_medals_sql(" AND Sex = 'M'")
FOOTBALL_TEAM_MEDALS_WOMEN_SQL = _team_medals_sql(" AND Sex = 'F'")


def attributes_medals(d: DataFrame) -> DataFrame:
    """Mean height, weight and their ratio per (Medal, Sport, Sex).

    Over entries with both measurements, weighted by entries (no
    deduplication). The no-medal group (NULL Medal) is kept. The ratio is
    mean weight over mean height, NULL when the mean height is 0.
    """
    measured = d.where(F.col("Height").isNotNull() & F.col("Weight").isNotNull())
    means = measured.groupBy("Medal", "Sport", "Sex").agg(
        F.avg("Height").alias("average_height"),
        F.avg("Weight").alias("average_weight"),
    )
    return means.select(
        "average_height",
        "average_weight",
        ratio(F.col("average_weight"), F.col("average_height")).alias("Weight_Porpotion_by_Height"),
        "Sport",
        "Sex",
        "Medal",
    )


ATTRIBUTES_MEDALS_SQL = f"WITH {AM_CTE} SELECT * FROM am"


def physique(am: DataFrame, sports: Sequence[str] = PHYSIQUE_SPORTS, sex: str = "M") -> DataFrame:
    """Rows of ``am`` for the listed sports and one sex, columns unchanged."""
    return am.where(F.col("Sport").isin(list(sports)) & (F.col("Sex") == F.lit(sex))).select(
        *ATTRIBUTES_MEDALS_COLUMNS
    )


PHYSIQUE_MEN_SQL = (
    f"WITH {AM_CTE} SELECT * FROM am "
    "WHERE Sport IN ('Basketball', 'Volleyball', 'Swimming', 'Rowing') AND Sex = 'M'"
)
PHYSIQUE_WOMEN_SQL = (
    f"WITH {AM_CTE} SELECT * FROM am "
    "WHERE Sport IN ('Basketball', 'Volleyball', 'Swimming', 'Rowing') AND Sex = 'F'"
)


def physique_labelled(am: DataFrame, sports: Sequence[str] = LABELLED_SPORTS) -> DataFrame:
    """Rows of ``am`` for the listed sports, both sexes, labelled ``Sport_Sex``."""
    return am.where(F.col("Sport").isin(list(sports))).select(
        concat_label(F.col("Sport"), F.col("Sex")).alias("Sport_Sex"),
        "average_height",
        "average_weight",
        "Weight_Porpotion_by_Height",
        "Medal",
    )


PHYSIQUE_LABELLED_SQL = (
    f"WITH {AM_CTE} SELECT Sport || '_' || Sex AS Sport_Sex, average_height, average_weight, "
    "Weight_Porpotion_by_Height, Medal FROM am WHERE Sport IN ('Table Tennis', 'Diving')"
)


def gold_leaderboard(d: DataFrame, start: int = 2000, end: int = 2016, k: int = 50) -> DataFrame:
    """The k nations with the most gold-winning entries from ``start`` to ``end``.

    Counts entries, so every member of a winning squad counts; both seasons.
    Nations with a row in the period but no gold rank with 0. Ties break on
    NOC ascending, NULL first. Planned as a partial/final aggregate followed
    by a top-k, never a global sort.
    """
    per_nation = (
        d.where(F.col("Year").between(start, end))
        .groupBy("NOC")
        .agg(count_where(F.col("Medal") == F.lit("Gold")).alias("Medal_count"))
    )
    return top_k(per_nation, [F.desc("Medal_count"), F.asc_nulls_first("NOC")], k)


GOLD_LEADERBOARD_2000_2016_SQL = (
    f"WITH {D_CTE} SELECT NOC, count(CASE WHEN Medal = 'Gold' THEN 1 END) AS Medal_count "
    "FROM d WHERE Year BETWEEN 2000 AND 2016 GROUP BY NOC "
    "ORDER BY Medal_count DESC, NOC ASC NULLS FIRST LIMIT 50"
)


def medal_table_by_region(d: DataFrame) -> DataFrame:
    """All-time medals per lookup region, a medal counting once per Games and event.

    A medal is a distinct (region, NOC, Games, Event, Medal); team members,
    repeated rows and a code listed twice with the same region add nothing.
    Codes sharing a region add up; NULL region is a group of its own.
    """
    medals = (
        d.where(F.col("Medal").isin(list(COLOURS)))
        .select("region", "NOC", "Games", "Event", "Medal")
        .distinct()
    )
    return conditional_counts(
        medals, ["region"], "Medal", COLOURS, ("gold", "silver", "bronze"), total_name="total"
    )


MEDAL_TABLE_BY_REGION_SQL = f"""WITH {D_CTE},
m AS (SELECT DISTINCT region, NOC, Games, Event, Medal FROM d WHERE Medal IN ('Gold', 'Silver', 'Bronze'))
SELECT region, count(CASE WHEN Medal = 'Gold' THEN 1 END) AS gold,
       count(CASE WHEN Medal = 'Silver' THEN 1 END) AS silver,
       count(CASE WHEN Medal = 'Bronze' THEN 1 END) AS bronze, count(*) AS total
FROM m GROUP BY region"""
