"""Queries that track brewery changes across snapshots."""

from pyspark.sql import DataFrame, SparkSession

from taplake.operators import history
from taplake.sources.datasets import read_history


def new_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breweries present in a snapshot but absent from the previous one."""
    return history.find_added_listings(read_history(spark, data_dir))


def removed_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breweries removed since the previous snapshot, with the date they reappear, if any."""
    return history.find_removed_listings(read_history(spark, data_dir))


def type_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breweries whose type changed since the previous snapshot."""
    return history.find_type_changes(read_history(spark, data_dir))


def type_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count brewery type transitions between consecutive snapshots, including unchanged types."""
    return history.count_type_transitions(read_history(spark, data_dir))


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert snapshots into a change data capture (CDC) feed of inserts, updates and deletes."""
    return history.build_change_feed(read_history(spark, data_dir))


def brewery_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SCD Type 2 history: one row per brewery version with its validity interval."""
    return history.versions(read_history(spark, data_dir))


def brewery_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each brewery's first and last seen dates, listing gaps and current listing status."""
    return history.compute_lifespans(read_history(spark, data_dir))


def state_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each state's change in brewery count between snapshots into additions, removals and moves."""
    return history.compute_state_churn(read_history(spark, data_dir))


def last_known_value_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing names, types and states from earlier snapshots."""
    return history.forward_fill(read_history(spark, data_dir))
