"""Schema migration tests for new API fields. The values with mismatched types are synthetic."""

import json

import pytest
from pyspark.sql.types import StructType

from taplake.jobs import daily
from taplake.jobs.migrate import migrate_add_fields
from taplake.jobs.transform import transform_day
from taplake.lake import Lake
from taplake.operators.ledger import to_load_triggers
from taplake.operators.pages import to_records
from taplake.runtime import generate_unique_name
from taplake.schema import GOLD, READY_MESSAGE, SILVER
from taplake.sources.datasets import stream_table
from taplake.sources.gold import MissingTableError
from taplake.streaming.queues import LoadLauncher
from tests.support import (
    DAY,
    NEXT_DAY,
    at,
    bag,
    make_df,
    make_page_files,
    rows,
    read_stored_files,
)

FIELDS = "verified boolean, tags array<string>"


@pytest.fixture
def loaded(spark, lake) -> Lake:
    """Return a lake with two days loaded from pages whose extra fields are not yet in the schema."""
    listings = {
        DAY: {"id": "a", "verified": True, "tags": ["dogs"]},
        NEXT_DAY: {"id": "b", "verified": False, "tags": []},
    }
    pages = [
        {"source_date": day, "file_text": json.dumps([listing])}
        for day, listing in listings.items()
    ]
    lake.bronze.write(make_page_files(spark, pages))
    daily.run_days(lake, listings)
    lake.gold.create_views()
    return lake


def values(layer):
    return sorted(rows(layer.read(), "id_brewery", "verified", "tags"))


def attach_second_lake(lake) -> Lake:
    return Lake(lake.spark, lake.root, generate_unique_name("other")).attach()


def test_migration_backfills_only_requested_days_and_is_idempotent(spark, loaded):
    before = read_stored_files(loaded.root)
    for _ in range(2):
        migrate_add_fields(loaded, FIELDS, [NEXT_DAY])
        assert loaded.gold.read().columns == [*GOLD.names, "verified", "tags"]
        assert (
            values(loaded.gold)
            == values(loaded.silver)
            == [("a", None, None), ("b", False, ())]
        )
    after = read_stored_files(loaded.root)
    assert before.items() < after.items() and all(
        str(NEXT_DAY) in path for path in after.keys() - before.keys()
    )
    assert spark.read.parquet(loaded.silver.folder(NEXT_DAY)).columns == [
        *SILVER.names,
        "verified",
        "tags",
    ]

    assert transform_day(spark, DAY, loaded.silver.root, loaded.gold.name).rows_out == 1
    assert values(attach_second_lake(loaded).gold) == [
        ("a", None, None),
        ("b", False, ()),
    ]
    for view in ("breweries_agg_type", "breweries_agg_state"):
        assert rows(spark.table(loaded.gold.view_name(view)), "total_breweries") == [
            (2,)
        ]


def test_sessions_and_streams_created_before_migration_load_new_fields(
    spark, loaded, tmp_path
):
    pre_migration_lake = attach_second_lake(loaded)
    launcher = LoadLauncher(
        pre_migration_lake, pre_migration_lake.bronze, f"{tmp_path}/launcher"
    )
    migrate_add_fields(loaded, "verified boolean", [])
    migrate_add_fields(loaded, FIELDS, [])
    daily.run_days(pre_migration_lake, [NEXT_DAY])
    ready_df = make_df(
        spark, READY_MESSAGE, [{"job_id": 1, "job_date": DAY, "fired_at": at(1)}]
    )
    to_load_triggers(ready_df).write.parquet(f"{tmp_path}/load_triggers.parquet")
    launcher.drain(stream_table(spark, str(tmp_path), "load_triggers"))
    loaded.gold.refresh()
    assert (
        values(pre_migration_lake.gold)
        == values(loaded.gold)
        == [("a", True, ("dogs",)), ("b", False, ())]
    )


def test_invalid_fields_or_missing_inputs_fail_without_side_effects(
    spark, lake, tmp_path
):
    lake.gold.add_fields("verified boolean")
    for invalid_field in (
        "verified string",
        "Verified boolean",
        "City string",
        "year bigint",
        "`a.b` string",
        "seen date",
    ):
        with pytest.raises(ValueError):
            migrate_add_fields(lake, f"sound string, {invalid_field}", [])
    with pytest.raises(FileNotFoundError):
        migrate_add_fields(lake, "sound string", [DAY])
    assert lake.gold.read().columns == [*GOLD.names, "verified"]
    with pytest.raises(MissingTableError):
        migrate_add_fields(
            Lake(spark, str(tmp_path), generate_unique_name("absent")), FIELDS, []
        )
    assert not list(tmp_path.iterdir())


def test_type_mismatches_become_null_without_affecting_rest_of_page(spark):
    cases = {
        "true": {"flag": True},
        '"true"': {"word": "true"},
        "3": {"whole": 3, "number": 3.0},
        "2.5": {"number": 2.5},
        "1e30": {"number": 1e30},
        "12345678901234567890": {"number": 1.23456789012e19},
        "[[1], []]": {"nested": ((1,), ())},
        '[[1], ["2"]]': {},
        "null": {},
        '{"twice": 1, "twice": 2}': {},
        '[{"twice": 1, "twice": 2}, {"id": "inner"}]': {},
    }
    added_schema = StructType.fromDDL(
        "flag boolean, word string, whole bigint, number double, nested array<array<bigint>>"
    )
    json_fragments = [
        ", ".join(f'"{name}": {value}' for name in added_schema.names)
        for value in cases
    ]
    page_json = f"""[{", ".join(f'{{{fragment}, "id": "{key}"}}' for key, fragment in enumerate(json_fragments))}]"""
    assert bag(
        to_records(
            make_page_files(spark, [{"file_text": page_json}]), added=added_schema
        ),
        "id",
        *added_schema.names,
    ) == {
        (str(key), *map(expected.get, added_schema.names)): 1
        for key, expected in enumerate(cases.values())
    }
