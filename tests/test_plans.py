"""Physical plan tests for column pruning, predicate pushdown, shuffles and skew handling."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, lit

from taplake.operators import ledger, paging
from taplake.operators.components import label_components
from taplake.plans import discover_queries
from taplake.schema import META_REPLY, SILVER
from tests.support import DAY, at, make_df, get_physical_plan

QUERIES = discover_queries()

# Maximum number of shuffles allowed for each query that builds a single lazy plan.
EXPECTED_SHUFFLES = {
    "full_address": 0,
    "dedup_by_key": 1,
    "null_profile": 1,
    "last_known_value_fill": 1,
    "load_audit": 2,
    "top_states": 2,
    "coverage_by_type": 4,
    "new_entities": 3,
    "brewery_versions": 3,
    "snapshot_change_feed": 3,
    "ledger_progress": 6,
    "completion_gate": 8,
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plans_avoid_python_udfs_cross_joins_and_extra_shuffles(
    spark, sample_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert not any(
        operator in plan
        for operator in ("Python", "InPandas", "InArrow", "Cartesian", "NestedLoop")
    )
    assert plan.count(" Exchange ") <= EXPECTED_SHUFFLES[name]


def test_scans_prune_columns_and_push_down_date_filters(spark, sample_dir):
    plan = get_physical_plan(QUERIES["daily_history"](spark, sample_dir))
    assert "ReadSchema: struct<id_brewery:string,source_date:date>" in plan
    assert "GreaterThanOrEqual(source_date,2025-12-27)" in plan
    assert "file_text" not in get_physical_plan(
        QUERIES["stale_bronze_pages"](spark, sample_dir)
    )


@pytest.mark.parametrize("name", ["extraction_reconciliation", "schema_drift_report"])
def test_page_bodies_are_parsed_once(spark, sample_dir, name):
    plan = (
        QUERIES[name](spark, sample_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("from_json(ArrayType(ArrayType(") == 1


@contextmanager
def nothing_is_small(spark):
    """Disable broadcast joins and lower AQE thresholds so a few thousand rows are planned like a large table."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def make_skewed_df(spark, **extra_columns):
    """Build a multi-feed DataFrame with half of its rows in feed 0."""
    return spark.range(20_000, numPartitions=8).withColumns(
        {"feed_id": expr("IF(id % 2 = 0, 0, id % 200)"), **extra_columns}
    )


def make_skewed_ledger(spark):
    reports_df = make_skewed_df(
        spark, event_id=col("id"), job_date=lit(DAY), page_number=expr("int(id)")
    )
    reports_df = reports_df.withColumns(
        {"status": lit("completed"), "event_time": lit(at(1))}
    )
    runs_df = (
        spark.range(200)
        .select("id", "id", lit(DAY), lit(20_000), lit(at(0)))
        .toDF(*ledger.RUN_COLUMNS)
    )
    return runs_df, reports_df


def make_skewed_replies(spark):
    meta_replies = [{"reply_id": feed, "feed_id": feed} for feed in range(200)]
    reply_defaults = {"source_date": DAY, "replied_at": at(0), "http_status": 200}
    pages_df = make_skewed_df(
        spark,
        reply_id=col("id"),
        page_number=expr("int(id)"),
        reply_body=lit('[{"id": "a"}]'),
    )
    return (
        make_df(
            spark,
            META_REPLY,
            meta_replies,
            reply_body='{"total": 4000000}',
            **reply_defaults,
        ),
        pages_df.withColumns(
            {name: lit(value) for name, value in reply_defaults.items()}
        ),
    )


@pytest.mark.parametrize(
    "build",
    [
        pytest.param(lambda spark: ledger.gate(*make_skewed_ledger(spark)), id="gate"),
        pytest.param(
            lambda spark: ledger.progress(*make_skewed_ledger(spark)), id="progress"
        ),
        pytest.param(
            lambda spark: paging.reconcile(*make_skewed_replies(spark)), id="reconcile"
        ),
        pytest.param(
            lambda spark: label_components(
                make_skewed_df(spark, component=col("feed_id")), "id", "a", "b"
            ),
            id="components",
        ),
    ],
)
def test_skewed_partitions_are_split_when_broadcast_is_disabled(spark, build):
    with nothing_is_small(spark):
        result_df = build(spark)
        result_df.collect()
        assert "skew=true" in get_physical_plan(result_df)


def test_api_scan_shuffles_reply_bodies_once(spark, sample_dir):
    with nothing_is_small(spark):
        scan_df = QUERIES["paged_api_scan"](spark, sample_dir)
        plan = spark._jvm.PythonSQLUtils.explainString(
            scan_df._jdf.queryExecution(), "formatted"
        )
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert (
        len(shuffle_inputs) > 1
        and sum("reply_body" in columns for columns in shuffle_inputs) == 1
    )


@pytest.mark.parametrize("name", ["silver_to_gold", "gold_table_scan"])
def test_gold_write_shuffles_once_without_derived_columns(
    spark, sample_dir, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                writer._df._jdf.queryExecution(), "formatted"
            )
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    QUERIES[name](spark, sample_dir)
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", "\n".join(plans))
    assert [set(re.findall(r"(\w+)#", columns)) for columns in shuffle_inputs] == [
        {*SILVER.names, "_group"}
    ]
