"""Compare the incremental ledger with a full replay on ordered and out-of-order input, and check per-batch reads."""

import random
from collections import Counter, defaultdict
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from taplake.streaming.entries import ENTRY, stream_entries
from taplake.streaming.runs import CompletionGate, LedgerDocuments, StallAlerts
from taplake.streaming.tracker import Block, Entry, Tracker
from tests.support import DAY, at, bag, rows

MICROS_PER_SECOND = 1_000_000


class Run(NamedTuple):
    start: Entry
    fired_at: int | None
    last_update: int
    statuses: dict[int, str]


def start(second, job_id, total_pages):
    return Entry(second * MICROS_PER_SECOND, False, job_id, total_pages, "")


def report(second, event_id, page, status="completed"):
    return Entry(second * MICROS_PER_SECOND, True, event_id, page, status)


def replay_sequentially(entries) -> list[Run]:
    """Return the runs for one feed and date by replaying its deduplicated entries in event-time order."""
    runs = []
    for entry in sorted(set(entries)):
        if not entry.is_report:
            runs.append(Run(entry, None, entry.micros, {}))
        elif (
            runs
            and entry.number <= runs[-1].start.number
            and runs[-1].statuses.get(entry.number) != entry.status
        ):
            run = runs.pop()
            run.statuses[entry.number] = entry.status
            should_fire = (
                run.fired_at is None
                and [*run.statuses.values()] == ["completed"] * run.start.number
            )
            runs.append(
                run._replace(
                    fired_at=entry.micros if should_fire else run.fired_at,
                    last_update=entry.micros,
                )
            )
    return runs


def make_random_batches(seed, num_batches):
    """Generate batches for one feed and date, with duplicates. The seed controls how late entries can arrive."""
    rng = random.Random(seed)
    job_ids = range(10 * seed, 10 * seed + rng.randint(1, 3))
    entries = [
        start(rng.choice([0, 0, 5, 20]), job_id, rng.randrange(5)) for job_id in job_ids
    ]
    statuses = ["completed"] * rng.choice([3, 20]) + ["failed", "other"]
    entries += [
        report(rng.randrange(40), event_id, rng.randint(1, 4), rng.choice(statuses))
        for event_id in range(20)
    ]
    entries, max_delay = sorted(entries), rng.choice([0, 2, 4, 30])
    arrivals = [
        (position + rng.choice([0, 0, max_delay]) * rng.random(), entry)
        for position, entry in enumerate(entries)
    ]
    arrivals += [
        (position + rng.randrange(6), entry)
        for position, entry in rng.sample(arrivals, 4)
    ]
    ordered = [entry for _, entry in sorted(arrivals)]
    boundaries = [
        0,
        *sorted(rng.sample(range(1, len(ordered)), num_batches - 1)),
        len(ordered),
    ]
    return [
        ordered[start_idx:end_idx]
        for start_idx, end_idx in zip(boundaries, boundaries[1:])
    ]


def advance_state(state, entries, tracker=Tracker()):
    block = Block(tracker, 0, state)
    for offset in range(0, len(entries), tracker.entries_per_sort):
        block.apply(entries[offset : offset + tracker.entries_per_sort])
    return block.finish()


@pytest.mark.parametrize(
    "tracker",
    [Tracker(with_statuses=True), Tracker(4, with_statuses=True, entries_per_sort=2)],
)
def test_block_matches_full_replay_unless_flagged_late_or_recheck(tracker):
    for seed in range(3000):
        state, seen_entries, emitted, document = None, [], {}, None
        for batch in make_random_batches(seed, 2 + seed % 15):
            progress, state = advance_state(state, batch, tracker)
            seen_entries += batch
            runs = replay_sequentially(seen_entries)
            expected_fired = {
                run.start.entry_id: run.fired_at
                for run in runs
                if run.fired_at is not None
            }
            expected_fired = {
                job_id: fired_at
                for job_id, fired_at in expected_fired.items()
                if job_id not in emitted
            }
            if not any(run.recheck for run in progress):
                assert {
                    run.job_id: run.fired_at
                    for run in progress
                    if run.fired_at is not None
                } == expected_fired, seed
            emitted |= expected_fired
            if runs and not any(run.late for run in progress):
                if (last_run := progress[-1]).page_statuses is not None:
                    document = (
                        last_run.job_id,
                        last_run.last_update,
                        dict(map(dict.values, last_run.page_statuses)),
                    )
                assert document == (runs[-1].start.entry_id, *runs[-1][2:]), seed
            document = runs and (runs[-1].start.entry_id, *runs[-1][2:])


def test_duplicates_and_out_of_order_pages_do_not_require_log_replay():
    first_batch = [
        start(0, 1, 3),
        report(1, 1, 1, "failed"),
        report(9, 2, 1),
        report(8, 3, 2),
    ]
    _, state = advance_state(None, first_batch)
    [run], _ = advance_state(state, [*first_batch, report(2, 4, 3)])
    assert (run.fired_at, run.late, run.recheck) == (
        9 * MICROS_PER_SECOND,
        False,
        False,
    )


def test_state_stays_bounded_with_repeated_page_reports():
    _, (_, _, latest, superseded, *_) = advance_state(
        None, [start(0, 1, 2), *[report(n, n, 1) for n in range(20_000)]]
    )
    assert (len(latest), len(superseded)) == (1, Tracker.pages_per_block)


def post(inbox, batch_id, entries):
    """Write (feed_id, entry) pairs to the inbox directory as a single Parquet file."""
    inbox.mkdir(exist_ok=True)
    records = [
        {
            "kind": "report" if entry.is_report else "start",
            "page_number" if entry.is_report else "total_pages": entry.number,
        }
        | {
            "entry_id": entry.entry_id,
            "feed_id": feed_id,
            "job_date": DAY,
            "at": at(entry.micros / MICROS_PER_SECOND),
        }
        | {"status": entry.status or None}
        for feed_id, entry in entries
    ]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(ENTRY)),
        inbox / f"{batch_id}.parquet",
    )


def expected_pages_at_deadline(entries, start_entry, timeout_seconds):
    """Return a run's completed page count at its deadline, or None if it had already fired or been superseded."""
    *_, last_run = replay_sequentially(
        entry
        for entry in entries
        if entry.micros <= start_entry.micros + timeout_seconds * MICROS_PER_SECOND
    )
    return (
        [*last_run.statuses.values()].count("completed")
        if last_run.start == start_entry and last_run.fired_at is None
        else None
    )


@pytest.mark.parametrize(
    "tracker",
    [Tracker(pages_per_block=2), Tracker(reports_per_page=2)],
    ids=["blocks", "floods"],
)
def test_jobs_match_full_replay_after_each_out_of_order_batch(spark, tmp_path, tracker):
    batches_by_feed = {
        feed_id: make_random_batches(feed_id, 4) for feed_id in range(300)
    }
    timeout_seconds = 38
    alerts_job = StallAlerts(spark, f"{tmp_path}/watch", timeout_seconds, tracker)
    ledger_job = LedgerDocuments(spark, f"{tmp_path}/book", tracker)
    entries_by_feed, expected_ready, pages_at_deadline = defaultdict(list), {}, {}
    for batch_id in range(4):
        batch = [
            (feed_id, entry)
            for feed_id, batches in batches_by_feed.items()
            for entry in batches[batch_id]
        ]
        # Event time passes no deadline until the last batch, which adds one entry with a much later timestamp.
        batch = [
            pair
            for pair in batch
            if pair[1].micros <= timeout_seconds * MICROS_PER_SECOND
        ]
        batch += [(0, report(99, 99, 9))] * (batch_id == 3)
        post(tmp_path / "inbox", batch_id, batch)
        for feed_id, entry in batch:
            entries_by_feed[feed_id].append(entry)
        runs_by_feed = {
            feed_id: runs
            for feed_id, entries in entries_by_feed.items()
            if (runs := replay_sequentially(entries))
        }
        fired_runs = (
            run
            for runs in runs_by_feed.values()
            for run in runs
            if run.fired_at is not None
        )
        expected_ready = {
            run.start.entry_id: at(run.fired_at / MICROS_PER_SECOND)
            for run in fired_runs
        } | expected_ready
        for job in (alerts_job, ledger_job):
            job.drain(stream_entries(spark, f"{tmp_path}/inbox"))
        assert bag(alerts_job.ready_messages(), "job_id", "fired_at") == Counter(
            expected_ready.items()
        )
        assert bag(
            ledger_job.documents(), "job_id", "last_update", "page_statuses"
        ) == Counter(
            (
                run.start.entry_id,
                at(run.last_update / MICROS_PER_SECOND),
                tuple(sorted(run.statuses.items())),
            )
            for *_, run in runs_by_feed.values()
        )
    for feed_id, runs in runs_by_feed.items():
        pages_at_deadline |= {
            run.start.entry_id: expected_pages_at_deadline(
                entries_by_feed[feed_id], run.start, timeout_seconds
            )
            for run in runs
        }
    expected_alerts = Counter(
        (job_id, pages)
        for job_id, pages in pages_at_deadline.items()
        if pages is not None
    )
    assert bag(alerts_job.alerts(), "job_id", "pages_completed") == expected_alerts


@pytest.mark.parametrize(
    ("kind", "batches"), [(CompletionGate, 20), (StallAlerts, 6), (LedgerDocuments, 6)]
)
def test_rows_read_per_batch_do_not_grow_over_time(
    spark, tmp_path, rows_opened, kind, batches
):
    job = kind(spark, f"{tmp_path}/job")
    batch_metrics = []
    for batch_id in range(batches):
        now, pages = 1000 * batch_id, range(50 * batch_id + 1, 50 * batch_id + 51)
        # Feed 0 has one run spanning all batches. Each batch also starts five short runs and completes the previous five.
        entries = [
            (0, start(0, 0, 50 * batches)),
            *[(0, report(now, page, page)) for page in pages],
        ]
        for feed_id in range(5 * batch_id + 1, 5 * batch_id + 6):
            entries += [
                (feed_id, start(now, feed_id, 2)),
                (feed_id, report(now, 1, 1)),
                (feed_id - 5 or -5, report(now, 2, 2)),
            ]
        post(tmp_path / "inbox", batch_id, entries)
        rows_opened.clear()
        query = job.start(stream_entries(spark, f"{tmp_path}/inbox"))
        query.awaitTermination()
        [progress] = query.recentProgress
        batch_metrics.append(
            (
                progress.numInputRows,
                progress.stateOperators[0].numRowsUpdated,
                sum(rows_opened),
            )
        )
    assert all(
        metrics[:2] == batch_metrics[2][:2] and metrics[2] <= batch_metrics[2][2] + 1
        for metrics in batch_metrics[2:]
    ), batch_metrics
    if kind is not LedgerDocuments:
        assert sorted(rows(job.ready_messages(), "job_id")) == [
            (job_id,) for job_id in range(5 * batches - 4)
        ]


def test_completion_gate_reads_one_row_per_block_for_long_runs(
    spark, tmp_path, rows_opened
):
    gate = CompletionGate(spark, f"{tmp_path}/job")
    total_pages = 8 * Tracker.pages_per_block
    entries = [
        (1, start(0, 1, total_pages)),
        *[(1, report(page, page, page)) for page in range(1, total_pages + 1)],
    ]
    for batch_id, batch in enumerate([entries[:-1], entries[-1:]]):
        post(tmp_path / "inbox", batch_id, batch)
        rows_opened.clear()
        gate.drain(stream_entries(spark, f"{tmp_path}/inbox"))
    assert sum(rows_opened) == 2 + 8
    assert rows(gate.ready_messages(), "total_pages", "fired_at") == [
        (total_pages, at(total_pages))
    ]


def test_skewed_page_reports_are_pruned_before_shuffle_without_changing_result(
    spark, tmp_path
):
    rows_processed = spark.sparkContext.accumulator(0)
    original_advance = Tracker._advance

    class CountingTracker(Tracker):
        def _advance(self, expires, key, frames, state):
            return original_advance(
                self,
                expires,
                key,
                (rows_processed.add(len(pdf)) or pdf for pdf in frames),
                state,
            )

    skewed_reports = [
        report(n, n, 1, "completed" if n == 30_000 else "failed") for n in range(50_000)
    ]
    post(
        tmp_path / "inbox",
        0,
        [
            (1, entry)
            for entry in [start(0, 1, 2), *skewed_reports, *[report(1, -1, 2)] * 50_000]
        ],
    )
    gate = CompletionGate(spark, f"{tmp_path}/job", CountingTracker()).drain(
        stream_entries(spark, f"{tmp_path}/inbox")
    )
    assert (rows(gate.ready_messages(), "fired_at"), rows_processed.value) == (
        [(at(30_000),)],
        3,
    )


def test_watermark_evicts_state_of_inactive_runs(spark, tmp_path):
    entries = [
        (1, start(0, 1, 1)),
        (1, report(1, 1, 1)),
        (2, start(0, 2, 9)),
        (3, start(9000, 3, 9)),
    ]
    post(tmp_path / "inbox", 0, entries)
    gate = CompletionGate(spark, f"{tmp_path}/job")
    query = gate.start(
        stream_entries(spark, f"{tmp_path}/inbox").withWatermark("at", "1 hour")
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert rows(gate.ready_messages(), "job_id") == [(1,)]
