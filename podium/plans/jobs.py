"""Ready-to-run jobs: each takes a session and the folder holding the Games
tables as Parquet, and returns the result as a lazy DataFrame.

These are what a scheduler or an interactive session calls; the transformations they wire
together live in :mod:`podium.plans.analyses`, :mod:`podium.plans.entry_analyses`,
:mod:`podium.plans.quality` and :mod:`podium.operators.profile`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.plans import analyses as A
from podium.plans import entry_analyses as E
from podium.plans import model as M
from podium.plans import profiling as R
from podium.plans import warehouse as W
from podium.plans import quality as Q
from podium.plans import nations as N
from podium.plans import pipeline
from podium.plans import population as P
from podium.plans import results_book as B
from podium.plans import winner_features as V
from podium.runtime import new_work_dir
from podium.schemas import ENTRY_COLUMNS, SOURCE_FILES_SCHEMA
from podium.sources import catalog, landing
from podium.functions.missing import normalize_missing
from podium.sources.tables import (
    clean_entries,
    clean_hosts,
    clean_lookup,
    clean_population,
    raw_in,
    read_entries,
    read_lookup,
    read_source_files,
    table_path,
)
from podium.streaming import incremental


def denormalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries joined to the committee lookup (the table other jobs call d)."""
    return _d(spark, tables_dir)


def _d(spark: SparkSession, tables_dir: str, *entry_conditions) -> DataFrame:
    """d over the entries passing raw-column conditions that the analysis
    applies anyway; stating them on the raw table lets the scan skip data."""
    return A.denormalize(read_entries(spark, tables_dir, *entry_conditions), read_lookup(spark, tables_dir))


def physique_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean physique per medal, sport and sex over the denormalized entries."""
    return A.attributes_medals(denormalized(spark, tables_dir))


def _physique_of(spark: SparkSession, tables_dir: str, sports, sex: str | None = None) -> DataFrame:
    # Grouping is by (Medal, Sport, Sex), so rows of other sports or sexes
    # cannot change the selected groups.
    conditions = [raw_in("Sport", sports)] + ([raw_in("Sex", [sex])] if sex else [])
    return A.attributes_medals(_d(spark, tables_dir, *conditions))


def refugee_team_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of the team whose lookup notes mark the refugee team."""
    return A.team_entries(denormalized(spark, tables_dir))


def refugee_team_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refugee team's entry count by sex and sport."""
    return A.team_breakdown(denormalized(spark, tables_dir))


def football_squad_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and sex: spread of football squad sizes and number of nations."""
    return A.squad_sizes(_d(spark, tables_dir, raw_in("Sport", [A.TEAM_SPORT])))


def nations_per_sport_1932(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct nations per sport in 1932."""
    return A.nations_per_sport(denormalized(spark, tables_dir), 1932)


def nations_per_sport_interwar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct nations per sport in 1928, 1932 and 1936."""
    return A.nations_per_sport_year(denormalized(spark, tables_dir), A.INTERWAR_YEARS)


def nations_per_sport_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct nations per sport at every Games year."""
    return A.nations_per_sport_year(denormalized(spark, tables_dir))


def football_team_medals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Football medals per nation and sex, a squad's medal counting once."""
    return A.team_medals(_d(spark, tables_dir, raw_in("Sport", [A.TEAM_SPORT])))


def football_team_medals_men(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Men's football medals per nation, a squad's medal counting once."""
    return A.team_medals(_d(spark, tables_dir, raw_in("Sport", [A.TEAM_SPORT]), raw_in("Sex", ["M"])), sex="M")


def football_team_medals_women(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Women's football medals per nation, a squad's medal counting once."""
    return A.team_medals(_d(spark, tables_dir, raw_in("Sport", [A.TEAM_SPORT]), raw_in("Sex", ["F"])), sex="F")


def physique_men(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean physique by medal for men in four sports."""
    return A.physique(_physique_of(spark, tables_dir, A.PHYSIQUE_SPORTS, "M"), sex="M")


def physique_women(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean physique by medal for women in four sports."""
    return A.physique(_physique_of(spark, tables_dir, A.PHYSIQUE_SPORTS, "F"), sex="F")


def physique_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean physique by medal in table tennis and diving, labelled by sport and sex."""
    return A.physique_labelled(_physique_of(spark, tables_dir, A.LABELLED_SPORTS))


def gold_leaderboard_2000_2016(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 nations with the most gold-winning entries, 2000 to 2016."""
    return A.gold_leaderboard(denormalized(spark, tables_dir), 2000, 2016, 50)


def population_vs_performance(spark: SparkSession, tables_dir: str, population: DataFrame) -> DataFrame:
    """Per region: the caller's population figure, golds 2000 to 2016 and a
    populous flag (20 million or more). ``population`` has columns region and
    population."""
    gold = read_entries(spark, tables_dir, raw_in("Medal", ["Gold"]))
    return P.population_vs_performance(A.denormalize(gold, read_lookup(spark, tables_dir)), population)


def medal_table_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time medal table per lookup region."""
    return A.medal_table_by_region(_d(spark, tables_dir, raw_in("Medal", A.COLOURS)))


def attributes_medals_by_athlete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean physique per medal, sport and sex, each athlete profile once."""
    return E.attributes_medals_by_athlete(clean_entries(spark, tables_dir))


def medal_table_by_nation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time medal table per nation, a medal once per Games and event."""
    return E.medal_table_by_nation(normalize_missing(read_entries(spark, tables_dir, raw_in("Medal", E.COLOURS))))


def gold_medals_by_event_2000_2016(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Golds per nation 2000 to 2016, a squad's win counting once."""
    gold = read_entries(spark, tables_dir, raw_in("Medal", ["Gold"]))
    return E.gold_medals_by_event(normalize_missing(gold), 2000, 2016)


def edition_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries, athletes, nations, sports and events per Games."""
    return E.edition_size(clean_entries(spark, tables_dir))


def editions_without_football(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summer Games years without football."""
    # Only Summer rows decide the answer.
    summer = read_entries(spark, tables_dir, raw_in("Season", ["Summer"]))
    return E.editions_without_football(normalize_missing(summer))


def women_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of entries by women per Games year and season."""
    return E.women_share_by_year(clean_entries(spark, tables_dir))


def athlete_physique_medals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medal count per measured athlete profile in a sport."""
    return E.athlete_physique_medals(clean_entries(spark, tables_dir))


def athletes_per_games_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct athletes per Games (mergeable sketch)."""
    return E.athletes_per_games_approx(clean_entries(spark, tables_dir))


def games_with_several_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games whose entries name more than one host city."""
    return E.games_with_several_cities(clean_entries(spark, tables_dir))


def normalize_missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entry table with missing tokens and NaN as NULL."""
    return clean_entries(spark, tables_dir)


def validate_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry rows breaking a value rule, with the first rule broken."""
    return Q.quarantined_entries(clean_entries(spark, tables_dir))


def repeated_entry_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry rows occurring more than once, with their copies."""
    return Q.repeated_entry_rows(clean_entries(spark, tables_dir))


def lookup_unmatched_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry codes with no lookup row, with their entry counts."""
    return Q.lookup_unmatched_codes(clean_entries(spark, tables_dir), clean_lookup(spark, tables_dir))


def duplicate_lookup_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup codes listed more than once."""
    return Q.duplicate_lookup_codes(clean_lookup(spark, tables_dir))


def lookup_rows_without_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup rows without a region, with their notes."""
    return Q.lookup_rows_without_region(clean_lookup(spark, tables_dir))


def schema_profile_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type and present-value count of each entry column."""
    return R.entry_schema_profile(read_entries(spark, tables_dir))


def null_counts_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per entry column."""
    return R.entry_null_counts(read_entries(spark, tables_dir))


def null_counts_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per lookup column."""
    return R.lookup_null_counts(read_lookup(spark, tables_dir))


def numeric_columns_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entry table cut to its numeric columns."""
    return R.entry_numeric_columns(read_entries(spark, tables_dir))


def entries_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of the numeric entry columns."""
    return R.entry_correlations(read_entries(spark, tables_dir))


def box_stats_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact box-plot figures per numeric entry column."""
    return R.entry_box_stats(read_entries(spark, tables_dir))


def box_stats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures from sketch quartiles per numeric entry column."""
    return R.entry_box_stats_approx(read_entries(spark, tables_dir))


def box_outliers_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values beyond the box-plot whiskers, with their counts."""
    return R.entry_box_outliers(read_entries(spark, tables_dir))


def year_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest Games year."""
    return R.year_range(read_entries(spark, tables_dir))


def preview_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 entries under a total order."""
    return R.entry_preview(read_entries(spark, tables_dir))


def ingest_entry_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed entry rows of every landed entry file.

    The files are decoded once into the shared folder; unreadable ones are
    saved beside the rows with their problems, and counted in the log.
    """
    work = new_work_dir(spark, "entry_files")
    files = landing.entry_files(read_source_files(spark, tables_dir))
    decoded = landing.decode_once(files, ENTRY_COLUMNS, f"{work}/decoded")
    landing.save_unreadable(decoded, work)
    return landing.typed_entries(decoded)


def ingest_lookup_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed lookup CSV as lookup rows."""
    return landing.ingest_lookup_file(read_source_files(spark, tables_dir))


def ingest_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: readable or not, and its data-line count."""
    return landing.ingest_file_report(read_source_files(spark, tables_dir), spread=True)


def entry_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column types inferred from the landed entry files."""
    return landing.infer_entry_file_types(read_source_files(spark, tables_dir), new_work_dir(spark, "entry_types"))


def build_denormalized_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save denormalized in a new folder of the shared folder; returns the saved table."""
    return pipeline.build_denormalized_table(
        spark,
        read_entries(spark, tables_dir),
        read_lookup(spark, tables_dir),
        new_work_dir(spark, pipeline.DENORMALIZED_TABLE),
    )


def build_attributes_medals_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save attributes_medals in a new folder of the shared folder; returns the saved table."""
    return pipeline.build_attributes_medals_table(
        spark, denormalized(spark, tables_dir), new_work_dir(spark, pipeline.ATTRIBUTES_MEDALS_TABLE)
    )


def files_to_study_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files to both saved study tables; returns the saved denormalized table."""
    tables = pipeline.files_to_study_tables(
        spark, read_source_files(spark, tables_dir), new_work_dir(spark, "study"), spread=True
    )
    return tables.denormalized


SAVED_ENTRIES_TABLE = "athlete_events_saved"


# What the replaced table holds in the end: the entry table, unchanged.
REPLACE_SAVED_TABLE_SQL = "SELECT * FROM athlete_events"


def replace_saved_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save recent entries, drop the table, then save all entries to the same
    name and path; the table then holds exactly the last save."""
    path = new_work_dir(spark, SAVED_ENTRIES_TABLE)
    entries = read_entries(spark, tables_dir)
    catalog.save_table(entries.where(F.col("Year") >= 2000), SAVED_ENTRIES_TABLE, path)
    catalog.drop_table(spark, SAVED_ENTRIES_TABLE)
    catalog.save_table(entries, SAVED_ENTRIES_TABLE, path)
    return catalog.table_scan(spark, SAVED_ENTRIES_TABLE)


# Session view names of the normalized tables, chosen not to shadow views a
# caller may already have under the tables' own names.
ENTRIES_VIEW = "games_entries"
LOOKUP_VIEW = "games_lookup"


def list_saved_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the entry and lookup tables as views and list the default namespace."""
    catalog.temp_view(clean_entries(spark, tables_dir), ENTRIES_VIEW)
    catalog.temp_view(clean_lookup(spark, tables_dir), LOOKUP_VIEW)
    return catalog.show_tables(spark, "default")


SAVED_LOOKUP_TABLE = "noc_regions_saved"


def drop_saved_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the lookup as a table, drop it twice (the second drop is a no-op)
    and return the rows its remaining files still hold."""
    path = new_work_dir(spark, SAVED_LOOKUP_TABLE)
    version = catalog.save_table(clean_lookup(spark, tables_dir), SAVED_LOOKUP_TABLE, path)
    catalog.drop_table(spark, SAVED_LOOKUP_TABLE)
    catalog.drop_table(spark, SAVED_LOOKUP_TABLE)
    return spark.read.parquet(version)


# Medal entries per season and colour since a given year, over the session views.
MEDALS_BY_SEASON_SQL = """
SELECT e.Season, e.Medal, count(*) AS entry_count, count(DISTINCT e.NOC) AS nation_count
FROM games_entries e
WHERE e.Medal IS NOT NULL AND e.Year >= :since
GROUP BY e.Season, e.Medal
"""


def run_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the normalized tables as views and run parameterized SQL over them."""
    catalog.temp_view(clean_entries(spark, tables_dir), ENTRIES_VIEW)
    catalog.temp_view(clean_lookup(spark, tables_dir), LOOKUP_VIEW)
    return catalog.sql_query(spark, MEDALS_BY_SEASON_SQL, {"since": 1960})


def incremental_entry_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed-file listing through the exactly-once ingest, then
    restart it once on the same checkpoint (which must add nothing), and
    return every ingested row."""
    work = new_work_dir(spark, "ingest")
    for _ in range(2):
        # Streams take a folder or a pattern; as a pattern the table may be one file or a folder of files.
        listing = spark.readStream.schema(SOURCE_FILES_SCHEMA).parquet(table_path(tables_dir, "{source_files}"))
        incremental.start_entry_ingest(listing, f"{work}/out", f"{work}/checkpoint").await_termination()
    return incremental.ingested_entries(spark, f"{work}/out")


def medal_winner_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on earlier Games, return medal probabilities for the held-out recent Games."""
    return M.train_medal_model(clean_entries(spark, tables_dir)).holdout_predictions


def normalized_warehouse_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save athlete, Games, event, committee and entry tables; return their row counts."""
    return W.save_warehouse(
        spark, clean_entries(spark, tables_dir), clean_lookup(spark, tables_dir), new_work_dir(spark, "warehouse")
    )


def athlete_careers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per athlete: span of years, Games attended, entries and distinct medals."""
    return E.athlete_careers(clean_entries(spark, tables_dir))


def age_quartiles_by_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact age quartiles per sport."""
    return E.age_quartiles_by_sport(clean_entries(spark, tables_dir))


def sport_programme(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sport and season: first and last year, editions, events and entries."""
    return E.sport_programme(clean_entries(spark, tables_dir))


def team_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team: athletes by sex, Games, sports, years and medals."""
    return B.team_summary(clean_entries(spark, tables_dir), clean_lookup(spark, tables_dir))


def event_podiums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nations on the podium of every event of every Games."""
    return B.event_podiums(clean_entries(spark, tables_dir))


def physique_medal_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sport and sex: correlation of height and weight with winning a medal."""
    return B.physique_medal_correlation(clean_entries(spark, tables_dir))


def medal_share_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The host region's share of the medals at its own Games and at all others."""
    return B.medal_share_by_host(
        clean_entries(spark, tables_dir), clean_lookup(spark, tables_dir), clean_hosts(spark, tables_dir)
    )


def merge_landed_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the landed entry files into the entry table, each distinct valid row once."""
    return pipeline.merge_entries(
        clean_entries(spark, tables_dir),
        ingest_entry_files(spark, tables_dir),
        clean_lookup(spark, tables_dir),
        new_work_dir(spark, pipeline.ENTRY_HISTORY_TABLE),
    )


def golds_by_known_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Golds 2000 to 2016 against each region's largest population in those years."""
    people = spark.read.parquet(table_path(tables_dir, "region_population"))
    recent = people.where(F.col("Year").between(P.RECENT_START, P.RECENT_END))
    return population_vs_performance(spark, tables_dir, recent)


def nation_games_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and Games: athletes, events, medals, host role and population."""
    return N.nation_games_panel(
        clean_entries(spark, tables_dir),
        clean_lookup(spark, tables_dir),
        clean_hosts(spark, tables_dir),
        clean_population(spark, tables_dir),
    )


def region_sport_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sports in which each region wins more than its share of medals."""
    return N.region_sport_strength(clean_entries(spark, tables_dir), clean_lookup(spark, tables_dir))


def winner_model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entry: relative physique, the athlete's earlier record, and whether it won a medal."""
    return V.winner_features(clean_entries(spark, tables_dir))
