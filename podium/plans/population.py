"""Population against performance: do populous regions win more golds?

The hypothesis from the write-up: if talent is spread evenly, a region with
more people has more talented athletes and so wins more. The caller
supplies the population figures as a DataFrame with
``region`` (the lookup's region name) and ``population``. ``d`` is the
denormalized entry table (see :func:`podium.plans.analyses.denormalize`).

Everything here is grouped per region, so the tables stay as small as the
number of regions; the population table is joined after the entries are
aggregated, never to the entry rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.expressions import count_where
from podium.plans.sql_common import D_CTE

# The recent editions the write-up sums over (2000 to 2016, both seasons).
RECENT_START = 2000
RECENT_END = 2016

# A region with fewer people than this is "not populous" (about the 60th
# most populous country in the write-up's reading).
POPULOUS_THRESHOLD = 20_000_000


def recent_golds_by_region(d: DataFrame, start: int = RECENT_START, end: int = RECENT_END) -> DataFrame:
    """Golds per lookup region from ``start`` to ``end``, a squad's win counting once.

    A gold is a distinct (region, NOC, Games, Event); entries without a
    region form a NULL group. The distinct step aggregates map-side, so a
    squad's rows collapse before the shuffle.
    """
    golds = (
        d.where(F.col("Year").between(start, end) & (F.col("Medal") == F.lit("Gold")))
        .select("region", "NOC", "Games", "Event")
        .distinct()
    )
    return golds.groupBy("region").agg(F.count(F.lit(1)).alias("gold_medals"))


def population_vs_performance(
    d: DataFrame,
    population: DataFrame,
    start: int = RECENT_START,
    end: int = RECENT_END,
    threshold: int = POPULOUS_THRESHOLD,
) -> DataFrame:
    """Per region: population, golds from ``start`` to ``end`` and a populous flag.

    Every region of either side appears once: a region with a population
    but no gold has 0 golds; a region that won without a population figure
    (and the NULL region) has NULL population and NULL ``populous``. A
    region listed more than once in ``population`` keeps its largest figure.
    Both sides are per-region aggregates before the join, so the join is
    small whatever the size of the entry table.
    """
    people = (
        population.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.max(F.col("population").cast("double")).alias("population"))
    )
    joined = recent_golds_by_region(d, start, end).join(people, on="region", how="full")
    return joined.select(
        "region",
        "population",
        F.coalesce(F.col("gold_medals"), F.lit(0)).alias("gold_medals"),
        (F.col("population") >= F.lit(threshold)).alias("populous"),
    )


def populous_summary(relation: DataFrame) -> DataFrame:
    """Per populous class (true, false, NULL for unknown): regions, regions
    with a gold, total golds and mean golds per region."""
    return relation.groupBy("populous").agg(
        F.count(F.lit(1)).alias("regions"),
        count_where(F.col("gold_medals") > 0).alias("regions_with_gold"),
        F.sum("gold_medals").alias("gold_medals"),
        F.avg("gold_medals").alias("mean_gold_medals"),
    )


def population_gold_correlation(relation: DataFrame) -> DataFrame:
    """One row: how many regions have a positive population, and the Pearson
    correlation of log10(population) with golds and with log(1 + golds).

    Logarithms, because populations span six orders of magnitude and a few
    giants would otherwise decide the figure. A single aggregate with a
    map-side partial; no ranking pass.
    """
    known = relation.where(F.col("population") > 0)
    log_people = F.log10("population")
    return known.agg(
        F.count(F.lit(1)).alias("regions"),
        F.corr(log_people, F.col("gold_medals").cast("double")).alias("corr_log_population_golds"),
        F.corr(log_people, F.log1p("gold_medals")).alias("corr_log_population_log_golds"),
    )


# What population_vs_performance returns with the default period and
# threshold, over the tables plus a view ``population`` (region, population).
POPULATION_VS_PERFORMANCE_SQL = f"""WITH {D_CTE},
g AS (SELECT region, count(*) AS gold_medals
      FROM (SELECT DISTINCT region, NOC, Games, Event FROM d
            WHERE Year BETWEEN {RECENT_START} AND {RECENT_END} AND Medal = 'Gold')
      GROUP BY region),
p AS (SELECT region, max(CAST(population AS DOUBLE)) AS population
      FROM population WHERE region IS NOT NULL GROUP BY region)
SELECT coalesce(g.region, p.region) AS region, p.population,
       coalesce(g.gold_medals, 0) AS gold_medals, p.population >= {POPULOUS_THRESHOLD} AS populous
FROM g FULL OUTER JOIN p ON g.region = p.region"""
