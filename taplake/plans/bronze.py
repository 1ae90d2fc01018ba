"""Queries that write, read and validate bronze page files and their raw records."""

from pyspark.sql import DataFrame, SparkSession

from taplake.jobs.checks import quarantine_files, quarantine_records
from taplake.operators import dedup, pages
from taplake.operators.calendar import collect_distinct_dates
from taplake.runtime import generate_scratch_path
from taplake.schema import BRONZE_FIELDS, PAGE_KEY
from taplake.sources.bronze import BronzeLayer
from taplake.sources.datasets import read_table


def create_bronze_layer(spark: SparkSession, data_dir: str) -> BronzeLayer:
    """Create a bronze layer populated with the dataset's page files."""
    bronze = BronzeLayer(spark, generate_scratch_path(spark, "bronze"))
    bronze.write(read_table(spark, data_dir, "bronze_files"))
    return bronze


def bronze_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest ingested version of each page as one JSON file, and read the files back."""
    bronze = BronzeLayer(spark, generate_scratch_path(spark, "bronze"))
    bronze.write(pages.from_records(read_table(spark, data_dir, "raw_listings")))
    return bronze.records().withColumnRenamed("page_position", "array_index")


def bronze_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from all page files, including malformed ones, using the declared schema."""
    return create_bronze_layer(spark, data_dir).records().drop("page_position")


def bronze_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and bytes per day. A day with no files fails the check."""
    return create_bronze_layer(spark, data_dir).inventory()


def bronze_page_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation result for each page file, and copy invalid files to quarantine."""
    return quarantine_files(
        read_table(spark, data_dir, "bronze_files"),
        generate_scratch_path(spark, "quarantine"),
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily schema drift: unknown fields, missing fields and type mismatches."""
    return pages.detect_schema_drift(read_table(spark, data_dir, "bronze_files"))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ingested record per id and day, so a refetch supersedes earlier records."""
    deduplicated = dedup.deduplicate_records(
        read_table(spark, data_dir, "raw_listings")
    )
    return deduplicated.select("source_date", *BRONZE_FIELDS, "landed_at", "copies")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records read, kept, removed as duplicates and missing an id for each ingested day."""
    return dedup.load_audit(read_table(spark, data_dir, "raw_listings"))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids whose duplicates have conflicting values, where deduplication loses information."""
    return dedup.conflicts(read_table(spark, data_dir, "raw_listings"))


def missing_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return raw records that are missing an id or name."""
    records = read_table(spark, data_dir, "raw_listings")
    quarantined = quarantine_records(
        records,
        collect_distinct_dates(records),
        generate_scratch_path(spark, "quarantine"),
    )
    return quarantined.select(
        *PAGE_KEY, "page_position", "landed_at", "id", "name", "reason", "copies"
    )
