"""Tests for acceptance checks, validation and quarantine. The malformed files are synthetic."""

from datetime import timedelta

import pytest

from taplake.jobs import checks
from taplake.jobs.restore import restore_gold
from taplake.operators import coverage, quality
from taplake.operators.records import enrich, filter_by_lookback
from taplake.sources.gold import MissingTableError
from tests.support import (
    DAY,
    NEXT_DAY,
    bag,
    landed,
    make_page_files,
    rows,
    make_snapshots,
    read_stored_files,
)


def named(count):
    return [{"id_brewery": str(i), "name_brewery": " "} for i in range(count)]


@pytest.mark.parametrize(
    ("listings", "score", "passed"),
    [
        ([*named(9), {"id_brewery": "x", "name_brewery": ""}], 0.9, True),
        ([*named(9), {}], 0.8, False),
        ([{}], -1, False),
    ],
)
def test_issue_rate_above_ten_percent_fails_acceptance_but_validation_only_warns(
    spark, lake, listings, score, passed
):
    restore_gold(lake, make_snapshots(spark, listings))
    acceptance = checks.run_acceptance_checks(spark, lake.gold.name, DAY)
    assert (acceptance.quality_score, acceptance.data_loaded, acceptance.passed) == (
        pytest.approx(score),
        True,
        passed,
    )
    validation = checks.validate_day(spark, lake.gold.name, DAY)
    assert (validation.passed, validation.warning) == (True, not passed)


def test_day_without_rows_fails_acceptance_and_validation(spark, lake):
    restore_gold(lake, make_snapshots(spark, named(2)))
    assert checks.run_acceptance_checks(
        spark, lake.gold.name, NEXT_DAY
    ) == checks.AcceptanceReport(NEXT_DAY, table_exists=True, table_rows=2)
    validation = checks.validate_day(spark, lake.gold.name, NEXT_DAY)
    assert not validation.passed
    assert bag(validation.report, "section", "amount") == {("stats", 0): 4}


def test_missing_table_fails_acceptance(spark):
    assert not checks.run_acceptance_checks(spark, "absent", DAY).passed
    with pytest.raises(MissingTableError):
        checks.run_acceptance_checks_all_days(spark, "absent")


def test_lookback_covers_eight_days_and_has_no_upper_bound(spark):
    days = [DAY + timedelta(offset) for offset in (-8, -7, 0, 1)]
    recent_df = filter_by_lookback(
        make_snapshots(spark, [{"source_date": day} for day in days]), DAY
    )
    assert sorted(rows(recent_df, "source_date")) == [(day,) for day in days[1:]]


def test_top_states_breaks_ties_by_name(spark):
    states = [f"s{number:02d}" for number in range(12)]
    top_df = quality.top_states(
        make_snapshots(
            spark, [{"name_state": state} for state in [None, None, *reversed(states)]]
        )
    )
    assert sorted(rows(top_df, "state_rank", "name_state")) == list(
        enumerate(states[:10], 1)
    )


def test_coverage_counts_brewery_days_and_groups_nulls_separately(spark):
    listings = [{"name_state": "a", "url_website": "w"}] * 2 + [
        {"name_state": "a"},
        {"latitude": 999.0, "longitude": 1.0},
    ]
    gold_df = enrich(
        make_snapshots(
            spark, listings + [row | {"source_date": NEXT_DAY} for row in listings]
        )
    )
    columns = [
        "name_state",
        "total_breweries",
        "states_count",
        "website_percentage",
        "coordinates_percentage",
    ]
    assert rows(coverage.coverage(gold_df, "name_state"), *columns) == [
        ("a", 6, 1, 66.67, 0.0),
        (None, 2, 0, 0.0, 100.0),
    ]


def test_invalid_files_are_copied_to_quarantine_unchanged(spark, tmp_path):
    texts = ["", '[{"id": "Ölm', '{"message": "down"}\n', "[]", "[{}]"]
    checks.quarantine_files(
        make_page_files(spark, [{"file_text": text} for text in texts]), str(tmp_path)
    )
    assert read_stored_files(str(tmp_path), "*") == {
        f"{reason}/{DAY}/feed=1/page_{page}.json": text.encode()
        for page, (reason, text) in enumerate(
            zip(("blank", "malformed", "not_array"), texts), 1
        )
    }


def test_quarantine_keeps_full_records_and_is_empty_after_corrected_rerun(
    spark, tmp_path
):
    records_df = landed(spark, [{"id": "", "name": " "}, {"name": "n", "city": "Olm"}])
    assert rows(
        checks.quarantine_records(records_df.union(records_df), [DAY], str(tmp_path)),
        "city",
        "reason",
        "copies",
    ) == [("Olm", "no_id", 2)]
    assert checks.quarantine_records(
        landed(spark, [{"id": "a", "name": "n"}]), [DAY], str(tmp_path)
    ).isEmpty()
