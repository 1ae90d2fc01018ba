"""Utilities for Spark sessions, shared scratch storage and checkpointing."""

import tempfile
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These settings do not affect results. The codegen cache is enlarged because the jobs build many query plans
# and streaming queries rebuild the same plans for every micro-batch.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def create_session(app_name: str = "taplake") -> SparkSession:
    """Return a SparkSession with `SESSION_SETTINGS`. The master, resources and catalog come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors for checkpoints and scratch tables.

    Uses `spark.checkpoint.dir`, which is required on a cluster. In local mode, falls back to
    a temporary directory if it is unset.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="taplake-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def generate_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/taplake/{generate_unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage with a reliable checkpoint that survives executor loss."""
    get_shared_dir(df.sparkSession)
    # Use temporary column names: Spark retains constraints on checkpointed columns that can break a later union.
    return df.toDF(*[f"_{name}" for name in df.columns]).checkpoint().toDF(*df.columns)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few tuples (e.g. one per day), using Arrow to avoid starting Python workers."""
    column_values = list(zip(*rows))
    if not column_values:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.table(dict(zip(schema.names, column_values))), schema
    )
