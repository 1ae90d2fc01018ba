"""Tests for the ledger rules and the time-bucketed operators that apply them."""

import random
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pytest

from taplake.operators import ledger
from taplake.operators.timeline import as_of_join, find_first_peak, with_previous
from taplake.plans import ledger_sql
from taplake.plans.ledger import page_latency_quantiles
from taplake.schema import INT, LONG, TIMESTAMP, columns
from tests.support import at, bag, make_df, reports, rows, run_sql, starts

DONE, FAILED = "completed", "failed"
EVENT = columns(key=INT, time=TIMESTAMP, id=LONG, value=INT)


def make_random_events(seed: int, count: int) -> list[dict]:
    """Return time-ordered events that are skewed to one key and span many time buckets, with many tied timestamps."""
    rng = random.Random(seed)
    ids = rng.sample([-(2**63), 2**63 - 1, *range(count - 2)], count)
    events = [
        {
            "key": rng.choice([0, 0, 0, 1, seed]),
            "time": at(rng.randrange(-90, 90) / 2),
            "id": event_id,
            "value": rng.choice([-1, 1]),
        }
        for event_id in ids
    ]
    return sorted(events, key=lambda event: (event["time"], event["id"]))


def filter_by_key(events, key):
    return [event for event in events if event["key"] == key]


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_the_nearest_row(spark, forward):
    left = make_random_events(2, 300)
    right = make_random_events(3, 25)
    joined_df = as_of_join(
        make_df(spark, EVENT, left),
        make_df(spark, EVENT, right),
        ["key"],
        "time",
        ("time", "id"),
        forward,
    )

    def find_nearest_id(event):
        same_key_events = filter_by_key(right, event["key"])
        candidates = (
            [other for other in same_key_events if other["time"] >= event["time"]]
            if forward
            else [other for other in same_key_events if other["time"] <= event["time"]][
                ::-1
            ]
        )
        return candidates[0]["id"] if candidates else None

    assert bag(joined_df.selectExpr("id", "match.id AS found")) == {
        (event["id"], find_nearest_id(event)): 1 for event in left
    }


def test_with_previous_crosses_time_bucket_boundaries(spark):
    events = make_random_events(2, 300)
    expected = {}
    for key in (0, 1, 2):
        ids = [event["id"] for event in filter_by_key(events, key)]
        expected |= dict(zip(ids, [None, *ids]))
    assert (
        dict(
            rows(
                with_previous(
                    make_df(spark, EVENT, events), ["key"], ("time", "id"), "id"
                ),
                "id",
                "previous",
            )
        )
        == expected
    )


def test_first_peak_matches_running_sum_maximum(spark):
    events = make_random_events(2, 300)
    expected = []
    for key in (0, 1, 2):
        running_sums = list(
            accumulate(event["value"] for event in filter_by_key(events, key))
        )
        expected.append(
            (
                key,
                max(running_sums),
                filter_by_key(events, key)[running_sums.index(max(running_sums))][
                    "time"
                ],
                running_sums[-1],
            )
        )
    peaks_df = find_first_peak(
        make_df(spark, EVENT, events), ["key"], ("time", "id"), "value"
    )
    assert sorted(rows(peaks_df, "key", "peak", "peak_at", "final")) == expected
    times_by_id = {event["id"]: event["time"] for event in events}
    assert all(
        times_by_id[event_id] == peak_time
        for event_id, peak_time in rows(peaks_df, "peak_by", "peak_at")
    )


@pytest.mark.parametrize(
    ("log", "fired_at", "complete_now"),
    [
        pytest.param(
            [(1, 1, FAILED), (2, 1, DONE), (3, 1, DONE), (40, 2, DONE)],
            40,
            True,
            id="a repeat counts once",
        ),
        pytest.param(
            [(1, 1, DONE), (2, 2, DONE), (3, 1, FAILED)],
            2,
            False,
            id="a later failure does not undo a firing",
        ),
        pytest.param(
            [(1, 1, DONE), (30, 1, FAILED), (30, 2, DONE)],
            None,
            False,
            id="pages must be complete together",
        ),
        pytest.param(
            [(1, 1, DONE), (2, 3, DONE), (3, 0, DONE)],
            None,
            False,
            id="a stray page stands in for none",
        ),
        pytest.param(
            [(-1, 1, DONE), (0, 2, DONE)],
            None,
            False,
            id="reports before the start are wiped",
        ),
    ],
)
def test_gate_fires_only_when_all_pages_are_complete(
    spark, log, fired_at, complete_now
):
    gate_df = ledger.gate(starts(spark, (1, -5, 1), (2, 0, 2)), reports(spark, *log))
    assert rows(gate_df, "job_id", "fired_at", "complete_now") == [
        (2, fired_at and at(fired_at), complete_now)
    ]


def test_restarted_run_can_emit_another_day_ready_message(spark):
    run_reports_df = ledger.get_reports_for_all_runs(
        starts(spark, (1, 0, 1), (2, 50, 1), (3, 99, 0)),
        reports(spark, (1, 1, DONE), (50, 1, DONE), (99, 1, DONE)),
    )
    assert sorted(
        rows(ledger.build_day_ready_messages(run_reports_df), "job_id", "fired_at")
    ) == [(1, at(1)), (2, at(50))]


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
def test_latency_quantiles_are_within_rank_error_tolerance(request, spark, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    latencies_by_day = dict(rows(run_sql(ledger_sql.PAGE_LATENCIES, dataset_dir)))
    estimates = rows(page_latency_quantiles(spark, dataset_dir))
    assert sorted(row[0] for row in estimates) == sorted(latencies_by_day)
    for day, count, *quantiles, max_latency in estimates:
        latencies = latencies_by_day[day]
        assert (count, max_latency, quantiles) == (
            len(latencies),
            latencies[-1],
            sorted(quantiles),
        )
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            ranks = range(
                bisect_left(latencies, value) + 1, bisect_right(latencies, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )
