"""Geospatial, entity resolution and imputation queries on the current brewery directory."""

from pyspark.sql import DataFrame, SparkSession

from taplake.functions.dates import RunDate
from taplake.operators import inference, linkage, proximity, regions, similarity
from taplake.operators.history import get_latest_listings
from taplake.sources.datasets import read_history


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brewery count and most common type for each quarter-degree grid cell."""
    return proximity.build_density_grid(
        proximity.get_located_listings(read_history(spark, data_dir), "type_brewery")
    )


def nearest_brewery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbor within 2 km of each brewery with valid coordinates."""
    return proximity.find_nearest_neighbors(
        proximity.get_located_listings(read_history(spark, data_dir))
    )


def brewery_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster breweries into districts by transitively linking those at most 500 m apart."""
    return proximity.cluster_districts(
        proximity.get_located_listings(read_history(spark, data_dir))
    )


def market_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster breweries into 20 compact regions, ignoring state borders."""
    return regions.market_regions(
        proximity.get_located_listings(read_history(spark, data_dir))
    )


def duplicate_listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate listings by transitively linking IDs that share a phone number or website."""
    return linkage.cluster_by_contact(
        get_latest_listings(read_history(spark, data_dir), "phone", "url_website")
    )


def id_succession_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each ID back to the brewery's original ID."""
    return linkage.build_succession_chains(read_history(spark, data_dir))


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of IDs in the same state with near-duplicate names."""
    return similarity.find_similar_names(
        get_latest_listings(read_history(spark, data_dir), "name_brewery", "name_state")
    )


def type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing brewery types, including predictions on a holdout set for validation."""
    return inference.impute_types(read_history(spark, data_dir))


def state_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing states, including predictions on a holdout set for validation."""
    return inference.impute_states(read_history(spark, data_dir))


def closure_risk(
    spark: SparkSession, data_dir: str, cutoff: RunDate = "2025-12-19"
) -> DataFrame:
    """Return the predicted closure probability and actual outcome for each brewery open on the cutoff date."""
    return inference.closure_risk(read_history(spark, data_dir), cutoff)
