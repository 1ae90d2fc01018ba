"""Tests for the bronze, silver and gold layers and their jobs. The malformed files are synthetic test data."""

import json
import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from taplake.jobs import daily, restore, transform, watch
from taplake.jobs.load import LoadReport, load_day, load_days
from taplake.jobs.restore import restore_gold, restore_silver
from taplake.jobs.transform import TransformReport, transform_day
from taplake.operators import pages
from taplake.operators.records import enrich, filter_by_dates
from taplake.plans import layers, layers_sql
from taplake.schema import GOLD, RECORD_FIELDS, SILVER
from taplake.sources.gold import GoldTable, MissingTableError
from tests.support import (
    DAY,
    NEXT_DAY,
    at,
    bag,
    landed,
    to_local_path,
    make_page_files,
    get_physical_plan,
    rows,
    run_sql,
    make_snapshots,
    read_stored_files,
)


def page(*ids):
    return {"file_text": json.dumps([{"id": key} for key in ids])}


def gold_rows(spark, day, *ids):
    return enrich(
        make_snapshots(spark, [{"id_brewery": key, "source_date": day} for key in ids])
    )


def read_gold_ids(lake):
    return sorted(rows(lake.gold.read(), "source_date", "id_brewery"), key=str)


@pytest.fixture
def history(spark, lake):
    restore_gold(
        lake, gold_rows(spark, DAY, "old").union(gold_rows(spark, NEXT_DAY, "other"))
    )
    return lake


def test_bronze_writes_one_json_file_per_page_and_overwrites_only_refetched_pages(
    spark, lake
):
    lake.bronze.write(
        pages.from_records(
            landed(
                spark,
                [{"name": "Ölm 🍺", "latitude": float("nan")}, {"page_number": 2}],
            )
        )
    )
    initial_files = read_stored_files(lake.bronze.root, "*")
    assert set(initial_files) == {
        f"{DAY}/feed=1/page_1.json",
        f"{DAY}/feed=1/page_2.json",
    }
    assert "Ölm 🍺".encode() in initial_files[f"{DAY}/feed=1/page_1.json"]
    assert json.loads(initial_files[f"{DAY}/feed=1/page_1.json"])[0]["latitude"] is None

    lake.bronze.write(make_page_files(spark, [{"page_number": 2, "file_text": "[]"}]))
    assert read_stored_files(lake.bronze.root, "*") == initial_files | {
        f"{DAY}/feed=1/page_2.json": b"[]"
    }


def test_bronze_shards_large_feed_across_subdirectories(spark, lake):
    page_numbers = [-10_001, 9_999, 10_000, 25_000]
    lake.bronze.write(
        make_page_files(
            spark, [page("a") | {"page_number": number} for number in page_numbers]
        )
    )
    assert f"{DAY}/feed=1/from_20000/page_25000.json" in read_stored_files(
        lake.bronze.root, "*"
    )
    assert sorted(rows(lake.bronze.records(), "feed_id", "page_number")) == [
        (1, number) for number in page_numbers
    ]
    assert rows(lake.bronze.inventory(), "file_count", "feeds") == [(4, 1)]


def test_bronze_reads_both_filename_formats_with_or_without_feed_directory(lake):
    day_dir = to_local_path(lake.bronze.root) / str(DAY)
    (day_dir / "feed=4").mkdir(parents=True)
    (day_dir / "feed=4" / f"{DAY}_page_2.json").write_text(
        '[\n  {\n    "id": "a"\n  }\n]'
    )
    (day_dir / "page_3.json").write_text('[{"id": "b"}]')
    (day_dir / "page_4.json").touch()
    (day_dir / "notes.txt").write_text("not a page")
    assert bag(
        lake.bronze.records(), "feed_id", "source_date", "page_number", "id"
    ) == {
        (4, DAY, 2, "a"): 1,
        (None, DAY, 3, "b"): 1,
    }
    assert rows(
        lake.bronze.inventory(), "file_count", "feeds", "empty_files", "passed"
    ) == [(3, 1, 1, True)]


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
def test_load_deduplicates_by_date_and_id_keeping_records_intact(
    request, spark, dataset
):
    dataset_dir = request.getfixturevalue(dataset)
    silver = layers.bronze_to_silver(spark, dataset_dir).toArrow()
    assert silver.column_names == SILVER.names
    assert bag(silver, *RECORD_FIELDS, "source_date") == bag(
        run_sql(layers_sql.SILVER_FROM_FILES, dataset_dir)
    )
    [(processing_date, processed_at)] = bag(
        silver, "processing_date", "processing_timestamp"
    )
    assert processing_date == processed_at.date()


def test_load_reports_row_counts_and_overwrites_only_target_partition(spark, lake):
    lake.bronze.write(
        make_page_files(
            spark,
            [
                page("a", "a", None),
                page("b", None),
                page("z") | {"source_date": NEXT_DAY},
            ],
        )
    )
    load_day(spark, NEXT_DAY, lake.bronze.root, lake.silver.root)
    next_day_files = read_stored_files(lake.silver.folder(NEXT_DAY))
    for _ in range(2):
        report = load_day(
            spark, "2026-3-10", lake.bronze.root, lake.silver.root, processed_at=at(5)
        )
    assert (report, report.duplicates_removed) == (LoadReport(DAY, 5, 3), 2)
    assert bag(
        lake.silver.read([DAY]), "id_brewery", "source_date", "processing_timestamp"
    ) == {(key, str(DAY), at(5)): 1 for key in ("a", "b", None)}
    assert read_stored_files(lake.silver.folder(NEXT_DAY)) == next_day_files
    footer = pq.read_metadata(
        next(to_local_path(lake.silver.folder(DAY)).glob("*.parquet"))
    )
    assert (footer.schema.names, footer.row_group(0).column(0).compression) == (
        SILVER.names,
        "SNAPPY",
    )


def test_load_can_keep_skip_or_fail_on_malformed_files(spark, lake):
    lake.bronze.write(
        make_page_files(
            spark,
            [
                page("a"),
                {"file_text": '[{"id":'},
                {"file_text": '{"id":'},
                {"file_text": ""},
            ],
        )
    )

    def load(mode):
        return load_days(
            spark, [DAY], lake.bronze.root, lake.silver.root, broken_files=mode
        )

    assert (load("keep"), load("skip")) == (
        [LoadReport(DAY, 3, 2)],
        [LoadReport(DAY, 1, 1)],
    )
    with pytest.raises(Exception, match=f"broken page file: feed 1, {DAY}, page [23]"):
        load("fail")
    assert rows(lake.silver.read(), "id_brewery") == [("a",)]


def test_jobs_fail_before_writing_on_invalid_date_or_missing_input(spark, history):
    lake = history
    files_before = read_stored_files(history.root)
    with pytest.raises(ValueError):
        daily.run_days(lake, [DAY, "2026-02-30"])
    with pytest.raises(ValueError):
        transform_day(spark, "today", lake.silver.root, lake.gold.name)
    with pytest.raises(FileNotFoundError):
        daily.run_days(lake, [DAY])
    with pytest.raises(FileNotFoundError):
        transform_day(spark, DAY, lake.silver.root, lake.gold.name)
    assert read_stored_files(lake.root) == files_before


def test_transform_keeps_all_rows_and_warns_on_missing_ids(spark, lake, caplog):
    restore_silver(
        lake,
        make_snapshots(
            spark,
            [
                {
                    "id_brewery": "a",
                    "address_line_1": "a",
                    "address_line_2": "",
                    "name_city": "b",
                },
                {"phone": ""},
            ],
        ),
    )
    with caplog.at_level(logging.WARNING):
        assert transform_day(
            spark, DAY, lake.silver.root, lake.gold.name
        ) == TransformReport(DAY, 2, 2, 1)
    assert "without a brewery id" in caplog.text
    assert lake.gold.read().schema.simpleString() == GOLD.simpleString()
    assert bag(lake.gold.read(), "full_address", "has_contact_info", "day") == {
        ("a, , b", False, 10): 1,
        ("", True, 10): 1,
    }


def test_jobs_raise_instead_of_creating_missing_gold_table(spark, lake):
    missing_table = GoldTable(spark, f"{lake.database}.absent")
    restore_silver(lake, make_snapshots(spark, [{}]))
    for job in (
        lambda: transform_day(spark, DAY, lake.silver.root, missing_table.name),
        lambda: missing_table.replace_days(gold_rows(spark, DAY, "a"), [DAY]),
        lambda: missing_table.delete_days([DAY]),
        missing_table.create_views,
    ):
        with pytest.raises(MissingTableError):
            job()
    assert not missing_table.exists()


def test_reload_with_more_fewer_or_no_rows_changes_only_target_partition(
    spark, history
):
    def read_active_files():
        retired_dirs = tuple(
            to_local_path(folder) for folder in history.gold.retired_folders()
        )
        root = to_local_path(f"{history.root}/gold")
        return {
            name: data
            for name, data in read_stored_files(str(root)).items()
            if (root / name).parent not in retired_dirs
        }

    next_day_files = {
        name: data
        for name, data in read_active_files().items()
        if f"source_date={NEXT_DAY}" in name
    }
    for ids in (["a", "b"], ["a", "b"], ["b"], []):
        history.gold.replace_days(gold_rows(spark, DAY, *ids), [DAY])
        assert read_gold_ids(history) == [
            *[(DAY, key) for key in ids],
            (NEXT_DAY, "other"),
        ]
    assert next_day_files and read_active_files() == next_day_files


def test_new_and_refreshed_readers_see_latest_write(spark, history):
    def register_table(name):
        return GoldTable(spark, f"{history.database}.{name}").declare(
            f"{history.root}/gold"
        )

    existing_reader = register_table("watcher")
    for step, ids in enumerate((["a", "b"], None, ["c"], ["d"], [], None, ["e"])):
        writer = register_table(f"writer{step}") if step % 2 else history.gold
        (
            writer.delete_days([DAY])
            if ids is None
            else writer.replace_days(gold_rows(spark, DAY, *ids), [DAY])
        )
        existing_reader.refresh()
        for reader in (register_table(f"reader{step}"), existing_reader):
            assert bag(reader.read(), "id_brewery") == {
                (key,): 1 for key in [*(ids or []), "other"]
            }


def test_existing_hive_style_partitions_can_be_registered_and_replaced(
    spark, lake, tmp_path
):
    gold_rows(spark, DAY, "a").union(gold_rows(spark, NEXT_DAY, "b")).write.partitionBy(
        "source_date"
    ).parquet(f"{tmp_path}/gold")
    writer, reader = (
        GoldTable(spark, f"{lake.database}.{name}") for name in ("first", "second")
    )
    writer.declare(f"{tmp_path}/gold").replace_days(gold_rows(spark, DAY, "new"), [DAY])
    assert bag(reader.declare(f"{tmp_path}/gold").read(), "id_brewery") == {
        ("new",): 1,
        ("b",): 1,
    }


def test_transform_scans_silver_once_to_audit_and_once_to_write(
    spark, lake, monkeypatch
):
    restore_silver(
        lake, make_snapshots(spark, [{"id_brewery": str(key)} for key in range(50)])
    )
    rows_read = spark.sparkContext.accumulator(0)
    count_row_udf = udf(
        lambda: rows_read.add(1) or True, "boolean", useArrow=False
    ).asNondeterministic()
    monkeypatch.setattr(
        transform, "enrich", lambda df: enrich(df.filter(count_row_udf()))
    )
    assert transform_day(
        spark, DAY, lake.silver.root, lake.gold.name
    ) == TransformReport(DAY, 50, 50, 0)
    assert rows_read.value == 2 * 50


def test_multi_day_load_reports_row_counts_per_day(spark, lake):
    lake.bronze.write(
        make_page_files(
            spark, [page("a", "a", "b"), page() | {"source_date": NEXT_DAY}]
        )
    )
    reports = load_days(spark, [DAY, NEXT_DAY], lake.bronze.root, lake.silver.root)
    assert reports == [LoadReport(DAY, 3, 2), LoadReport(NEXT_DAY, 0, 0)]


@pytest.mark.parametrize("foreign_day", [NEXT_DAY, None])
def test_replace_days_rejects_rows_outside_target_partitions(
    spark, history, foreign_day
):
    files_before = read_stored_files(history.root)
    mixed_dates_df = gold_rows(spark, DAY, "a").union(
        gold_rows(spark, foreign_day, "b")
    )
    with pytest.raises(ValueError, match="other dates"):
        history.gold.replace_days(mixed_dates_df, [DAY])
    assert read_stored_files(history.root) == files_before


def test_delete_days_is_idempotent_and_ignores_missing_partitions(history):
    for days in ([DAY], [DAY], ["2000-01-01"]):
        history.gold.delete_days(days)
        assert (read_gold_ids(history), history.gold.days()) == (
            [(NEXT_DAY, "other")],
            [NEXT_DAY],
        )


def test_gold_files_are_clustered_and_date_filters_prune_partitions(spark, lake):
    listings = [
        {
            "id_brewery": str(key),
            "name_state": f"s{key * 7 % 5}",
            "type_brewery": f"t{key * 5 % 3}",
        }
        for key in range(60)
    ]
    restore_gold(lake, make_snapshots(spark, listings).repartition(4))
    files = sorted(
        to_local_path(f"{lake.root}/gold").rglob(f"source_date={DAY}/*.parquet")
    )
    stored_rows = [
        row
        for path in files
        for row in rows(pq.ParquetFile(path).read(), "name_state", "type_brewery")
    ]
    assert len(stored_rows) == 60 and stored_rows == sorted(stored_rows)
    assert "PartitionFilters: [isnotnull(source_date" in get_physical_plan(
        lake.gold.row_counts([DAY])
    )


def test_transform_keeps_each_state_of_large_partition_in_one_sorted_file(
    spark, lake, monkeypatch
):
    monkeypatch.setattr("taplake.sources.gold.ROWS_PER_FILE", 20)
    listings = [
        {"name_state": f"s{key % 10}", "type_brewery": f"t{key * 5 % 3}"}
        for key in range(60)
    ]
    restore_silver(lake, make_snapshots(spark, listings))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        transform_day(spark, DAY, lake.silver.root, lake.gold.name)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = to_local_path(f"{lake.root}/gold").rglob("*.parquet")
    rows_by_file = [
        rows(pq.ParquetFile(path).read(), "name_state", "type_brewery")
        for path in files
    ]
    assert len(rows_by_file) > 1 and all(
        file_rows == sorted(file_rows) for file_rows in rows_by_file
    )
    assert (
        sum(map(len, rows_by_file)),
        sum(len(dict(file_rows)) for file_rows in rows_by_file),
    ) == (60, 10)


def test_restore_compacts_snapshots_into_one_file_per_day(spark, lake):
    listings = [
        {"id_brewery": str(key), "source_date": (DAY, NEXT_DAY)[key % 2]}
        for key in range(60)
    ]
    assert restore_silver(
        lake, make_snapshots(spark, listings).repartition(6, "id_brewery")
    ) == [DAY, NEXT_DAY]
    assert (len(read_stored_files(lake.silver.root)), lake.silver.read().count()) == (
        2,
        60,
    )


def test_restore_splits_large_export_into_small_tasks(
    spark, lake, monkeypatch, tmp_path
):
    monkeypatch.setattr(restore, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(restore, "SMALL_FILE_ROWS", 5)
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    export_df = make_snapshots(
        spark, [{"id_brewery": f"{key:04}"} for key in range(10 * num_tasks)]
    )
    export_df.coalesce(1).write.option("maxRecordsPerFile", 10).parquet(
        f"{tmp_path}/export"
    )
    restore_silver(lake, spark.read.parquet(f"{tmp_path}/export"))
    files = to_local_path(lake.silver.folder(DAY)).glob("*.parquet")
    assert [pq.read_metadata(path).num_rows for path in files] == [10] * num_tasks
    assert bag(lake.silver.read(), "id_brewery") == bag(export_df, "id_brewery")
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_views_reflect_reloaded_partition_without_rebuild(spark, history):
    history.gold.create_views()
    for ids in (["a"], ["a", "b", "c"]):
        history.gold.replace_days(gold_rows(spark, DAY, *ids), [DAY])
        for view in ("breweries_agg_type", "breweries_agg_state"):
            assert rows(
                spark.sql(f"SELECT total_breweries FROM {history.database}.{view}")
            ) == [(len(ids) + 1,)]


def test_new_catalog_entry_recovers_existing_partitions(spark, history):
    new_table = GoldTable(spark, f"{history.database}.again").declare(
        f"{history.root}/gold"
    )
    assert bag(new_table.read()) == bag(history.gold.read())


def test_rerun_after_partial_failure_creates_no_duplicates(spark, history, monkeypatch):
    history.bronze.write(make_page_files(spark, [page("a", "b")]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(daily, "transform_days", lambda *_: 1 / 0)
        daily.run_days(history, [DAY])
    assert read_gold_ids(history) == [(DAY, "old"), (NEXT_DAY, "other")]
    daily.run_days(history, [DAY])
    assert read_gold_ids(history) == [(DAY, "a"), (DAY, "b"), (NEXT_DAY, "other")]

    history.bronze.write(make_page_files(spark, [page()]))
    daily.run_days(history, [DAY])
    assert (read_gold_ids(history), history.silver.read([DAY]).count()) == (
        [(NEXT_DAY, "other")],
        0,
    )


def test_backfill_rerun_skips_completed_days(spark, history):
    missing_day = NEXT_DAY + timedelta(1)
    records_df = landed(
        spark,
        [
            {"id": "a", "landed_at": at(1)},
            {"id": "b", "source_date": NEXT_DAY},
            {"id": "c", "source_date": missing_day},
        ],
    )
    findings_df = daily.backfill(history, records_df, processed_at=at(2))
    assert dict(rows(findings_df, "source_date", "finding")) == {
        DAY: "stale",
        NEXT_DAY: "current",
        missing_day: "missing",
    }
    assert bag(history.gold.read(), "id_brewery", "processing_timestamp") == {
        ("a", at(2)): 1,
        ("other", at(0)): 1,
        ("c", at(2)): 1,
    }
    files_before = read_stored_files(history.root)
    assert bag(daily.backfill(history, records_df), "finding") == {("current",): 3}
    assert read_stored_files(history.root) == files_before


def test_day_below_quality_threshold_is_not_published(spark, history):
    valid_records = [{"id": str(key), "name": "n"} for key in range(9)]
    records = [
        *valid_records,
        {"name": "n"},
        *[
            row | {"source_date": NEXT_DAY}
            for row in [*valid_records, {"name": "n"}, {"name": "n"}]
        ],
    ]
    assert dict(
        rows(
            daily.publish_valid_days(history, landed(spark, records)),
            "source_date",
            "published",
        )
    ) == {
        DAY: True,
        NEXT_DAY: False,
    }
    assert dict(rows(history.gold.row_counts())) == {DAY: 10, NEXT_DAY: 1}


@pytest.mark.parametrize("through_silver", [True, False])
def test_concurrent_partition_reloads_are_atomic_for_readers(
    spark, history, through_silver
):
    def reload(ids):
        if through_silver:
            return daily.refine(
                history, landed(spark, [{"id": key} for key in ids]), [DAY]
            )
        return history.gold.replace_days(gold_rows(spark, DAY, *ids), [DAY])

    versions = [
        [f"{run}-{key}" for key in range(size)] for run, size in enumerate((3, 5, 7, 9))
    ]
    observed_states = set()
    with ThreadPoolExecutor(len(versions)) as pool:
        futures = [pool.submit(reload, ids) for ids in versions]
        while not all(future.done() for future in futures):
            observed_states.add(tuple(read_gold_ids(history)))
        for future in futures:
            future.result()
    valid_states = [
        (*[(DAY, key) for key in ids], (NEXT_DAY, "other"))
        for ids in [["old"], *versions]
    ]
    assert observed_states and observed_states <= set(valid_states)
    assert tuple(read_gold_ids(history)) in valid_states[1:]
    new_table = GoldTable(spark, f"{history.database}.again").declare(
        f"{history.root}/gold"
    )
    assert bag(new_table.read()) == bag(history.gold.read())
    if through_silver:
        assert bag(history.silver.read([DAY]), "id_brewery") == bag(
            filter_by_dates(new_table.read(), [DAY]), "id_brewery"
        )

    history.gold.replace_days(gold_rows(spark, DAY, "plain"), [DAY])
    assert read_gold_ids(history) == [(DAY, "plain"), (NEXT_DAY, "other")]


def test_torn_reads_detects_non_atomic_delete_then_append(spark, history, monkeypatch):
    gap_seen = Event()
    original_day_digests = watch.day_digests

    def day_digests_spy(gold, days):
        digests = original_day_digests(gold, days)
        if digests[DAY] is None:
            gap_seen.set()
        return digests

    def delete_then_append():
        history.gold.delete_days([DAY])
        gap_seen.wait(60)
        history.gold.replace_days(gold_rows(spark, DAY, "new"), [DAY])

    monkeypatch.setattr(watch, "day_digests", day_digests_spy)
    torn_read_counts = watch.torn_reads(
        history.gold, [DAY, NEXT_DAY], [delete_then_append]
    )
    assert torn_read_counts[DAY] > 0 and torn_read_counts[NEXT_DAY] == 0
