"""Queries for brewery listing counts and data completeness."""

from pyspark.sql import DataFrame, SparkSession

from taplake.jobs.restore import restore_gold
from taplake.jobs.summaries import BrewerySketches, CoverageSummary
from taplake.lake import Lake
from taplake.operators import coverage
from taplake.operators.calendar import collect_distinct_dates
from taplake.operators.dedup import deduplicate_records
from taplake.operators.records import enrich, standardize, with_presence_flags
from taplake.runtime import generate_scratch_path, generate_unique_name
from taplake.sources.datasets import read_history, read_table
from taplake.sources.gold import GoldTable


def _read_enriched_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(read_history(spark, data_dir))


def register_history_as_gold(spark: SparkSession, data_dir: str) -> GoldTable:
    """Expose the enriched history as a gold table backed by a temp view, without copying the data."""
    name = generate_unique_name("gold")
    _read_enriched_history(spark, data_dir).createTempView(name)
    return GoldTable(spark, name)


def _read_view(gold: GoldTable, view: str) -> DataFrame:
    gold.create_views()
    return gold.spark.table(gold.view_name(view))


def coverage_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main view: listing counts, geographic coverage and completeness by type across all dates."""
    return _read_view(register_history_as_gold(spark, data_dir), "breweries_agg_type")


def coverage_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing counts, geographic coverage and completeness by state across all dates."""
    return _read_view(register_history_as_gold(spark, data_dir), "breweries_agg_state")


def gold_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create both catalog views over an empty gold table, load the history, and query the views by name."""
    lake = Lake.scratch(spark, "views")
    lake.gold.create_views()
    restore_gold(lake, read_history(spark, data_dir))
    by_type, by_state = [
        spark.sql(f"SELECT '{view}' AS view_name, * FROM {lake.gold.view_name(view)}")
        for view in coverage.VIEWS
    ]
    return by_type.withColumnRenamed("type_brewery", "group_value").union(by_state)


def ordered_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return states ordered by row count across all dates, with deterministic tie-breaking."""
    return coverage.count_by_dimension(
        _read_enriched_history(spark, data_dir), "name_state"
    )


def state_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of brewery types within each state."""
    return coverage.type_distribution_by_state(_read_enriched_history(spark, data_dir))


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly coverage at the overall, country, state and city levels."""
    return coverage.monthly_rollup(_read_enriched_history(spark, data_dir))


def coverage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's daily and rolling 7-day percentages of listings with coordinates and contact details."""
    return coverage.trend(_read_enriched_history(spark, data_dir))


def coverage_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary of the history by type, then incrementally refresh only the landed dates."""
    summary = CoverageSummary(spark, generate_scratch_path(spark, "summary"))
    history = _read_enriched_history(spark, data_dir)
    records = read_table(spark, data_dir, "raw_listings")
    summary.refresh(history, collect_distinct_dates(history))
    summary.refresh(
        with_presence_flags(standardize(deduplicate_records(records))),
        collect_distinct_dates(records),
    )
    return summary.read()


def approx_coverage_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct brewery and city counts by type and by state."""
    return coverage.estimate_distinct_counts(_read_enriched_history(spark, data_dir))


def rolling_distinct_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per date and state, then estimate trailing-week and cumulative distinct brewery counts."""
    sketches = BrewerySketches(spark, generate_scratch_path(spark, "sketches"))
    history = _read_enriched_history(spark, data_dir)
    sketches.refresh(history, collect_distinct_dates(history))
    return sketches.rolling_distincts()


def frequent_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities that account for at least 0.2% of all listings."""
    return coverage.frequent_cities(_read_enriched_history(spark, data_dir))
