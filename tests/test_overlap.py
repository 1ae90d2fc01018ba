"""Tests for concurrent runs of the same day (e.g. after a duplicate trigger), within and across processes."""

import subprocess
import sys
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from taplake.jobs import daily, transform
from taplake.jobs.load import load_records
from taplake.jobs.restore import restore_gold
from taplake.operators.records import enrich, with_lineage
from taplake.sources.versions import PartitionVersions
from tests.support import (
    DAY,
    NEXT_DAY,
    landed,
    rows,
    make_snapshots,
    starts,
    read_stored_files,
)


def records(spark, *brewery_ids):
    return landed(spark, [{"id": brewery_id} for brewery_id in brewery_ids])


def ids(df):
    return sorted(brewery_id for (brewery_id,) in rows(df, "id_brewery"))


def test_silver_reader_keeps_snapshot_when_partition_is_overwritten_or_emptied(
    spark, lake
):
    load_records(records(spark, "a", "b"), [DAY], lake.silver.root)
    snapshot_df = lake.silver.read([DAY])
    original_dir = lake.silver.folder(DAY)
    for new_ids in (["c"], []):
        load_records(records(spark, *new_ids), [DAY], lake.silver.root)
        assert (ids(snapshot_df), ids(lake.silver.read([DAY]))) == (["a", "b"], new_ids)
    assert (
        lake.silver.days() == [DAY] and lake.silver.retired_folders()[0] == original_dir
    )


def test_load_failure_before_publish_leaves_tables_unchanged(spark, lake, monkeypatch):
    daily.refine(lake, records(spark, "a"), [DAY])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PartitionVersions, "publish", lambda *_: 1 / 0)
        daily.refine(lake, records(spark, "b"), [DAY, NEXT_DAY])
    assert (lake.silver.days(), ids(lake.silver.read()), ids(lake.gold.read())) == (
        [DAY],
        ["a"],
        ["a"],
    )


def test_unversioned_silver_partition_is_read_until_superseded_and_never_modified(
    spark, lake
):
    unversioned_dir = f"{lake.silver.root}/date={DAY}"
    with_lineage(make_snapshots(spark, [{"id_brewery": "plain"}])).write.parquet(
        unversioned_dir
    )
    before = read_stored_files(unversioned_dir)
    transform.transform_day(spark, DAY, lake.silver.root, lake.gold.name)
    assert ids(lake.gold.read()) == ["plain"]
    daily.refine(lake, records(spark, "new"), [DAY])
    assert (
        ids(lake.gold.read()) == ["new"]
        and read_stored_files(unversioned_dir) == before
    )


@pytest.mark.parametrize(
    "newer", [["c"], [], None], ids=["reloaded", "emptied", "withdrawn"]
)
def test_slow_run_does_not_block_on_or_overwrite_newer_run(
    spark, lake, monkeypatch, newer
):
    def enrich_after_concurrent_write(silver_df):
        monkeypatch.undo()
        (
            lake.gold.delete_days([DAY])
            if newer is None
            else daily.refine(lake, records(spark, *newer), [DAY])
        )
        return enrich(silver_df)

    monkeypatch.setattr(transform, "enrich", enrich_after_concurrent_write)
    [report] = daily.refine(lake, records(spark, "a", "b"), [DAY])
    assert report.transform == transform.TransformReport(DAY, 2, 2, 0)
    assert ids(lake.gold.read()) == (newer or [])


def test_slow_load_does_not_overwrite_newer_load_with_more_pages(
    spark, lake, monkeypatch
):
    def publish_after_concurrent_load(*args):
        monkeypatch.undo()
        daily.refine(lake, records(spark, "a", "b"), [DAY])
        PartitionVersions.publish(*args)

    monkeypatch.setattr(PartitionVersions, "publish", publish_after_concurrent_load)
    daily.refine(lake, records(spark, "a"), [DAY])
    assert ids(lake.silver.read()) == ids(lake.gold.read()) == ["a", "b"]


def test_concurrent_ledger_appends_preserve_all_rows(spark, lake):
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lake.ledger.starts.append,
                [starts(spark, (job_id, 0, 1)) for job_id in range(12)],
            )
        )
    assert sorted(rows(lake.ledger.starts.read(), "job_id")) == [
        (job_id,) for job_id in range(12)
    ]


# Runs as a separate Spark application. It signals that it is waiting only after loading and opening silver.
JOB_SCRIPT = """
import sys, time
from pathlib import Path
from pyspark.sql import SparkSession
from taplake.jobs import daily, transform
from taplake.lake import Lake
from taplake.runtime import SESSION_SETTINGS
from tests.support import DAY, landed

root, signals, name, size = sys.argv[1:]
builder = SparkSession.builder.master("local[2]").config(map=SESSION_SETTINGS)
spark = builder.config("spark.sql.warehouse.dir", signals).config("spark.sql.shuffle.partitions", 2).getOrCreate()
enrich = transform.enrich

def wait(silver):
    Path(signals, f"{name} waits").touch()
    while not Path(signals, "go").exists():
        time.sleep(0.05)
    return enrich(silver)

transform.enrich = wait
daily.refine(Lake(spark, root).attach(), landed(spark, [{"id": f"{name}{key}"} for key in range(int(size))]), [DAY])
"""


def test_reader_sees_consistent_snapshots_while_two_processes_reload_same_day(
    spark, lake, tmp_path
):
    restore_gold(lake, make_snapshots(spark, [{"id_brewery": "old"}]))
    row_counts = {"a": 3, "b": 5}
    observed_snapshots = set()
    deadline = time.monotonic() + 600
    commands = [
        [sys.executable, "-c", JOB_SCRIPT, lake.root, str(tmp_path), name, str(count)]
        for name, count in row_counts.items()
    ]
    processes = [
        subprocess.Popen(command, cwd=Path(__file__).parents[1]) for command in commands
    ]
    try:
        while (
            None in (exit_codes := [process.poll() for process in processes])
            and not any(exit_codes)
            and time.monotonic() < deadline
        ):
            if len(list(tmp_path.glob("* waits"))) < len(processes):
                time.sleep(0.2)
                continue
            (tmp_path / "go").touch()
            lake.gold.refresh()
            observed_snapshots.add(tuple(ids(lake.gold.read())))
    finally:
        for process in processes:
            process.kill()
    assert exit_codes == [0, 0]
    complete_snapshots = [
        tuple(f"{name}{key}" for key in range(count))
        for name, count in row_counts.items()
    ]
    assert observed_snapshots and observed_snapshots <= {("old",), *complete_snapshots}
    lake.gold.refresh()
    assert tuple(ids(lake.gold.read())) in complete_snapshots and ids(
        lake.gold.read()
    ) == ids(lake.silver.read())
