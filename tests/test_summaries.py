"""Tests that stored summaries stay correct with out-of-order, duplicate and corrected daily loads."""

import pytest

from taplake.jobs.summaries import CoverageSummary, CurrentDirectory
from taplake.operators.records import enrich, filter_by_dates
from taplake.plans import coverage, coverage_sql, layers_sql
from taplake.schema import INT, columns
from taplake.sources.datasets import read_table
from taplake.sources.tables import BatchTable, VersionedTable
from tests.odd_data import LANDED_DAYS
from tests.support import DAY, NEXT_DAY, bag, make_df, rows, run_sql, make_snapshots


def test_refresh_overwrites_only_specified_dates(spark, tmp_path):
    summary = CoverageSummary(spark, str(tmp_path))

    def refresh(days, *listings):
        summary.refresh(enrich(make_snapshots(spark, list(listings))), days)
        return bag(
            summary.read(),
            "type_brewery",
            "total_breweries",
            "cities_count",
            "latest_data_date",
        )

    unchanged_listing = {"type_brewery": "a", "name_city": "x"}
    incorrect_listing = {
        "type_brewery": "a",
        "name_city": "y",
        "source_date": NEXT_DAY,
    }
    assert refresh([DAY, NEXT_DAY], unchanged_listing, incorrect_listing) == {
        ("a", 2, 2, NEXT_DAY): 1
    }
    for _ in range(2):
        assert refresh([NEXT_DAY], incorrect_listing | {"type_brewery": "b"}) == {
            ("a", 1, 1, DAY): 1,
            ("b", 1, 1, NEXT_DAY): 1,
        }
    assert refresh([NEXT_DAY]) == {("a", 1, 1, DAY): 1}


def test_directory_merge_is_order_independent(spark, tmp_path, odd_dir):
    directory = CurrentDirectory(spark, str(tmp_path))
    raw_df = read_table(spark, odd_dir, "raw_listings")
    for day in [*reversed(LANDED_DAYS), LANDED_DAYS[0]]:
        directory.merge_landed(filter_by_dates(raw_df, [day]))
    directory.merge_snapshots(read_table(spark, odd_dir, "brewery_snapshots"))
    assert bag(directory.read()) == bag(
        run_sql(layers_sql.CURRENT_DIRECTORY_UPSERT, odd_dir)
    )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), columns(value=INT))
    table.write(make_df(spark, table.schema, [{"value": 1}]))
    table.write(table.read().selectExpr("value + 1 AS value"))
    with pytest.raises(Exception, match="disk is full"):
        table.write(
            table.read().selectExpr("int(raise_error('disk is full')) AS value")
        )
    assert rows(table.read()) == [(2,)]


@pytest.mark.parametrize("size", ["odd", "large"])
@pytest.mark.parametrize(
    ("query", "exact"),
    [
        (coverage.approx_coverage_distincts, coverage_sql.EXACT_DISTINCTS),
        (coverage.rolling_distinct_breweries, coverage_sql.EXACT_ROLLING_DISTINCTS),
    ],
    ids=["per group", "rolling"],
)
def test_estimated_distinct_counts_are_within_five_percent(
    spark, data_root, odd_dir, size, query, exact
):
    data_dir = odd_dir if size == "odd" else str(data_root / "sf0.1")
    estimated, expected = (
        {row[:3]: row[3:] for row in rows(result)}
        for result in (query(spark, data_dir), run_sql(exact, data_dir))
    )
    assert estimated.keys() == expected.keys()
    for key, counts in expected.items():
        for estimate, count in zip(estimated[key], counts):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_batch_table_is_consistent_across_compactions_and_replays(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), columns(key=INT, value=INT), keys=["key"], compact_every=2
    )
    expected = {}
    for batch_id in range(5):
        for _ in range(2 if batch_id == 3 else 1):
            assert dict(rows(table.read(before=batch_id))) == expected
            table.write(
                make_df(
                    spark,
                    table.schema,
                    [{"key": batch_id % 3}, {"key": None}],
                    value=batch_id,
                ),
                batch_id,
            )
        expected |= {batch_id % 3: batch_id, None: batch_id}
    assert dict(rows(table.read())) == expected
    assert not any(
        f"batch={batch_id}" in path
        for path in table.read().inputFiles()
        for batch_id in range(4)
    )
