"""Run each stream over the edge-case dataset in several batches, with restarts in between and one injected crash.

The crash occurs after a batch writes its output but before Spark commits it to the checkpoint, so the
batch is replayed in full. The result must still match the reference SQL over the complete tables.
"""

import random
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, desc, explode, lit, sequence

from taplake.operators.ledger import to_load_triggers
from taplake.plans import bronze_sql, streams_sql
from taplake.schema import (
    API_RESPONSE,
    EXTRACT_REQUEST,
    LANDED_FILE,
    PAGE_REPORT,
    READY_MESSAGE,
    RECORD_FIELDS,
)
from taplake.sources.api import ArchivedApi
from taplake.sources.datasets import TABLES, read_table, stream_table
from taplake.sources.landing import LandedTable
from taplake.sources.tables import DailyAppendLog
from taplake.streaming import runs
from taplake.streaming.entries import stream_entries, tick, to_entries
from taplake.streaming.job import ROCKSDB_PROVIDER
from taplake.streaming.listings import LiveCoverage, SilverLoader, TypeChanges
from taplake.streaming.monitors import (
    FailureBursts,
    ReportRates,
    RequestMatcher,
    requests_and_reports,
)
from taplake.streaming.queues import LoadLauncher, RequestDispatcher
from taplake.streaming.runs import (
    CompletionGate,
    GatedLoader,
    LedgerDocuments,
    StallAlerts,
)
from taplake.streaming.service import QueueService
from tests.odd_data import encode
from tests.support import (
    DAY,
    at,
    bag,
    drain_with_crash,
    make_df,
    landed,
    make_page_files,
    reports,
    rows,
    run_sql,
    make_snapshots,
    starts,
)

BATCHES = 3


@pytest.fixture
def in_any_order(spark, odd_tables, tmp_path):
    """Return a function that randomly splits the named tables into batches and runs a job over them."""

    def run(job, *table_names, combine=lambda stream: stream):
        shuffled_rows = {
            name: random.Random(5).sample(odd_tables[name], len(odd_tables[name]))
            for name in table_names
        }
        for batch_index in range(BATCHES):
            for name in table_names:
                make_df(
                    spark, TABLES[name], shuffled_rows[name][batch_index::BATCHES]
                ).write.parquet(f"{tmp_path}/{name}.parquet", mode="append")
            stream = combine(
                *[stream_table(spark, str(tmp_path), name) for name in table_names]
            )
            drain_with_crash(job, stream) if batch_index == 1 else job.drain(stream)
        return job

    return run


@pytest.fixture
def in_time_order(spark, odd_dir, tmp_path):
    """Return a function that runs a job over the ledger in event-time order.

    Batch boundaries fall in the middle of runs, even between entries with the same timestamp.
    """

    def run(job):
        entries_df = to_entries(
            read_table(spark, odd_dir, "extraction_jobs"),
            read_table(spark, odd_dir, "page_events"),
        )
        sorted_entries = entries_df.orderBy("at", desc("kind"), "entry_id").toArrow()
        for batch_index, (start, end) in enumerate(
            pairwise([0, 90, 150, 470, len(sorted_entries)])
        ):
            batch_df = spark.createDataFrame(sorted_entries[start:end])
            if end == len(sorted_entries):
                batch_df = batch_df.unionByName(
                    tick(spark, at(0)), allowMissingColumns=True
                )
            batch_df.write.parquet(f"{tmp_path}/inbox", mode="append")
            stream = stream_entries(spark, f"{tmp_path}/inbox")
            drain_with_crash(job, stream) if batch_index == 1 else job.drain(stream)
        return job

    return run


@pytest.fixture
def expect(odd_dir):
    def assert_matches_sql(result_df, reference_sql):
        expected = run_sql(reference_sql, odd_dir)
        assert expected.num_rows
        assert bag(result_df, *expected.column_names) == bag(expected)

    return assert_matches_sql


@pytest.fixture
def root(tmp_path) -> str:
    return f"{tmp_path}/job"


def test_requests_are_dispatched_once(spark, root, in_any_order, expect):
    dispatcher = in_any_order(RequestDispatcher(spark, root), "extract_requests")
    expect(dispatcher.actions(), streams_sql.EXTRACT_REQUEST_DISPATCH)
    assert set(bag(dispatcher.rejected(), "reason")) == {
        ("no_message",),
        ("undecodable",),
        ("invalid_type",),
    }


def test_queue_to_gold_is_consistent_across_batches_and_crashes(
    spark, lake, odd_dir, tmp_path, expect
):
    service = QueueService(lake, ArchivedApi(read_table(spark, odd_dir, "api_answers")))
    sorted_requests = (
        read_table(spark, odd_dir, "extract_requests")
        .orderBy("published_at", "message_id")
        .toArrow()
    )
    for batch_index, (start, end) in enumerate(
        pairwise([0, 100, 170, len(sorted_requests)])
    ):
        spark.createDataFrame(sorted_requests[start:end]).write.parquet(
            f"{tmp_path}/extract_requests.parquet", mode="append"
        )
        requests = stream_table(spark, str(tmp_path), "extract_requests")
        if batch_index == 1:
            drain_with_crash(service.extractor, requests)
            drain_with_crash(service.launcher, service.extractor.triggers())
        service.drain(requests)
    summary_df = service.extractor.run_summary()
    gold_counts_df = lake.gold.row_counts().withColumnRenamed(
        "gold_rows", "day_gold_rows"
    )
    result_df = summary_df.join(gold_counts_df, "source_date", "left").fillna(
        0, ["day_gold_rows"]
    )
    expect(result_df, streams_sql.QUEUE_TO_GOLD_STREAM)
    fired_count = sum(count for (count,) in rows(summary_df, "fired_runs"))
    assert (
        fired_count
        and sum(count for (count,) in rows(service.launcher.outcomes(), "messages"))
        == fired_count
    )
    assert (
        lake.ledger.ready.read().distinct().count() == fired_count
        and not lake.bronze.pages().isEmpty()
    )
    assert {("no_total",), ("http_error",), ("bad_json",)} <= set(
        bag(service.extractor.failed_requests(), "error")
    )


def test_oversized_total_fails_only_the_affected_feed(spark, lake, tmp_path):
    columns = ("feed_id", "page_number", "valid_from", "reply_body")
    responses = [
        (1, 0, at(0), '{"total": 1}'),
        (1, 1, at(0), '[{"id": "first"}]'),
        (1, 1, at(50), '[{"id": "second"}]'),
        (2, 0, at(0), '{"total": 1}'),
        (2, 0, at(2), '{"total": 999999999999999}'),
        (2, 1, at(50), '[{"id": "old"}]'),
    ]
    response_rows = [
        dict(zip(columns, response), answer_id=response_id)
        for response_id, response in enumerate(responses)
    ]
    api = ArchivedApi(make_df(spark, API_RESPONSE, response_rows, http_status=200))
    batches = {
        "first": [(1, 0, None), (2, 1, None), (2, 2, None)],
        "second": [(1, 60, None), (2, 61, 1)],
    }
    for expected_id, requests in batches.items():
        messages = [
            {"message_id": second, "feed_id": feed, "published_at": at(second)}
            | {"payload": encode({"type": "all", "extract_page": page})}
            for feed, second, page in requests
        ]
        make_df(spark, EXTRACT_REQUEST, messages).write.parquet(
            f"{tmp_path}/extract_requests.parquet", mode="append"
        )
        service = QueueService(lake, api).drain(
            stream_table(spark, str(tmp_path), "extract_requests")
        )
        assert rows(lake.gold.read(), "id_brewery") == [(expected_id,)]
        failed_requests = bag(
            service.extractor.failed_requests(), "feed_id", "message_id", "error"
        )
        assert failed_requests == {(2, 1, "no_answer"): 1, (2, 2, "too_many_pages"): 1}


@pytest.mark.parametrize("provider", [None, ROCKSDB_PROVIDER])
def test_redelivered_message_with_new_timestamp_is_deduplicated(
    spark, root, tmp_path, provider
):
    session = spark.newSession()
    if provider:
        session.conf.set("spark.sql.streaming.stateStore.providerClass", provider)
    dispatcher = RequestDispatcher(session, root)
    for seconds in ([0, 1], [2]):
        duplicates = [{"published_at": at(second)} for second in seconds]
        make_df(
            spark,
            EXTRACT_REQUEST,
            duplicates,
            message_id=1,
            payload=encode({"type": "all"}),
        ).write.parquet(f"{tmp_path}/extract_requests.parquet", mode="append")
        assert (
            dispatcher.drain(stream_table(session, str(tmp_path), "extract_requests"))
            .actions()
            .count()
            == 1
        )


def test_triggers_load_their_days_once(
    spark, lake, root, odd_dir, in_any_order, expect
):
    launcher = LoadLauncher(
        lake, LandedTable(read_table(spark, odd_dir, "raw_listings")), root
    )
    expect(
        in_any_order(launcher, "load_triggers").outcomes(),
        streams_sql.TRIGGERED_LOAD_STREAM,
    )


def test_each_completed_run_emits_one_ready_message(spark, root, in_time_order, expect):
    expect(
        in_time_order(CompletionGate(spark, root)).ready_messages(),
        streams_sql.COMPLETION_GATE_STREAM,
    )


def test_redelivered_run_does_not_emit_duplicate_ready_message(spark, root, tmp_path):
    gate = CompletionGate(spark, root)
    for _ in range(3):
        to_entries(
            starts(spark, (1, 0, 1)), reports(spark, (1, 1, "completed"))
        ).write.parquet(f"{tmp_path}/inbox", mode="append")
        gate.drain(stream_entries(spark, f"{tmp_path}/inbox"))
    assert rows(gate.ready_messages(), "job_id", "fired_at") == [(1, at(1))]


def deliver(job, base_dir, entries_df):
    entries_df.write.parquet(f"{base_dir}/inbox", mode="append")
    return job.drain(stream_entries(job.spark, f"{base_dir}/inbox"))


def test_incomplete_run_state_never_expires(spark, root, tmp_path):
    gate = CompletionGate(spark, root)
    delay_seconds = 400 * 86_400
    deliver(
        gate,
        tmp_path,
        to_entries(starts(spark, (1, 0, 2)), reports(spark, (1, 1, "completed"))),
    )
    deliver(
        gate,
        tmp_path,
        to_entries(
            starts(spark),
            reports(spark, (1, 1, "completed"), (delay_seconds, 2, "completed")),
        ),
    )
    assert (
        rows(gate.ready_messages(), "fired_at") == [(at(delay_seconds),)]
        and gate.late_entries().isEmpty()
    )


def test_start_arriving_after_reports_completes_run_and_is_flagged_late(
    spark, root, tmp_path
):
    gate = CompletionGate(spark, root)
    deliver(
        gate, tmp_path, to_entries(starts(spark), reports(spark, (5, 1, "completed")))
    )
    deliver(
        gate,
        tmp_path,
        to_entries(starts(spark, (7, 0, 1)), reports(spark, (5, 1, "completed"))),
    )
    assert rows(gate.ready_messages(), "job_id", "fired_at") == [(7, at(5))]
    assert rows(gate.late_entries(), "kind", "entry_id") == [("start", 7)]


def test_start_arriving_after_deadline_alerts_once(spark, root, tmp_path):
    monitor = deliver(StallAlerts(spark, root), tmp_path, tick(spark, at(5_000)))
    for _ in range(2):
        deliver(
            monitor,
            tmp_path,
            to_entries(starts(spark, (1, 0, 2)), reports(spark, (1, 1, "completed"))),
        )
        assert rows(monitor.alerts(), "job_id", "pages_completed") == [(1, 1)]


@pytest.mark.parametrize("kind", ["gate", "bursts", "types", "silver"])
def test_incremental_batch_reads_only_affected_date_partitions(
    spark, lake, root, tmp_path, monkeypatch, kind
):
    def process_days(day_offsets):
        events = [
            {
                "event_id": n,
                "job_date": DAY + timedelta(n),
                "event_time": at(n * 86_400 + 900),
            }
            for n in day_offsets
        ]
        failures_df = make_df(
            spark, PAGE_REPORT, events, feed_id=1, page_number=1, status="failed"
        )
        daily_rows = [
            {"source_date": DAY + timedelta(offset), "type_brewery": str(offset)}
            for offset in day_offsets
        ]
        if kind == "gate":
            return deliver(
                CompletionGate(spark, root),
                tmp_path,
                to_entries(starts(spark), failures_df),
            )
        if kind == "silver":
            lake.bronze.write(
                make_page_files(
                    spark, [row | {"file_text": "[{}]"} for row in daily_rows]
                )
            )
            return SilverLoader(spark, root, lake.silver.root).drain(
                lake.bronze.stream_pages()
            )
        job_class, table_name = (
            (FailureBursts, "page_events")
            if kind == "bursts"
            else (TypeChanges, "brewery_snapshots")
        )
        input_df = (
            failures_df
            if kind == "bursts"
            else make_snapshots(
                spark, [row | {"id_brewery": "a"} for row in daily_rows]
            )
        )
        input_df.write.parquet(f"{tmp_path}/{table_name}.parquet", mode="append")
        return job_class(spark, root).drain(
            stream_table(spark, str(tmp_path), table_name)
        )

    process_days(range(20))
    scanned_paths = []
    original_read = DailyAppendLog._read
    monkeypatch.setattr(
        DailyAppendLog,
        "_read",
        lambda log, paths, *args, **kwargs: scanned_paths.extend(paths)
        or original_read(log, paths, *args, **kwargs),
    )
    process_days([20])
    assert {path.rpartition("=")[2] for path in scanned_paths} <= {
        str(DAY + timedelta(20))
    }


def test_ready_messages_trigger_load_launcher(spark, lake, root, tmp_path):
    ready_df = make_df(
        spark, READY_MESSAGE, [{"job_id": 1, "job_date": DAY, "fired_at": at(1)}]
    )
    to_load_triggers(ready_df).write.parquet(f"{tmp_path}/load_triggers.parquet")
    lake.bronze.write(make_page_files(spark, [{"file_text": '[{"id": "a"}]'}]))
    launcher = LoadLauncher(lake, lake.bronze, root).drain(
        stream_table(spark, str(tmp_path), "load_triggers")
    )
    assert rows(launcher.outcomes()) == [(DAY, 1, "loaded", 1)]


def test_reports_are_partially_deduplicated_before_shuffle(spark, root, tmp_path):
    duplicates_df = reports(spark, (0, 1, "failed")).withColumn(
        "copy", explode(sequence(lit(1), lit(50_000)))
    )
    duplicates_df.write.parquet(f"{tmp_path}/page_events.parquet")
    job = ReportRates(spark, root)
    query = job.start(stream_table(spark, str(tmp_path), "page_events"))
    query.awaitTermination()
    [dedupe] = [
        operator
        for operator in query.lastProgress.stateOperators
        if operator.operatorName == "dedupe"
    ]
    assert dedupe.customMetrics["numDroppedDuplicateRows"] < 100
    assert rows(job.rates(), "reports", "failed_reports", "feeds") == [(1, 1, 1)]


@pytest.mark.parametrize("job", [ReportRates, FailureBursts])
def test_watermark_evicts_old_state(spark, root, tmp_path, job):
    old_reports = [(second, 1, "failed") for second in range(0, 6_000, 400)]
    reports(spark, *old_reports, (100_000, 1, "failed")).write.parquet(
        f"{tmp_path}/page_events.parquet"
    )
    query = job(spark, root).start(
        stream_table(spark, str(tmp_path), "page_events").withWatermark(
            "event_time", "1 hour"
        )
    )
    query.awaitTermination()
    assert {
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    } == {1}


def test_days_are_loaded_from_their_ready_feeds(
    spark, lake, root, odd_dir, in_time_order, expect
):
    loader = GatedLoader(
        lake,
        LandedTable(read_table(spark, odd_dir, "raw_listings")),
        root,
        all_pages=True,
    )
    expect(in_time_order(loader).loaded_days(), streams_sql.GATED_LOAD_STREAM)


def test_gated_load_skips_stale_pages_from_earlier_longer_run(
    spark, lake, root, tmp_path
):
    lake.bronze.write(
        make_page_files(
            spark,
            [{"file_text": '[{"id": "current"}]'}, {"file_text": '[{"id": "stale"}]'}],
        )
    )
    reports_df = reports(
        spark, (1, 1, "completed"), (2, 2, "completed"), (51, 1, "completed")
    )
    to_entries(starts(spark, (1, 0, 2), (2, 50, 1)), reports_df).write.parquet(
        f"{tmp_path}/inbox"
    )
    GatedLoader(lake, lake.bronze, root).drain(
        stream_entries(spark, f"{tmp_path}/inbox")
    )
    assert rows(lake.gold.read(), "id_brewery") == [("current",)]


def test_gated_loader_recovers_from_crash_between_ready_message_and_load(
    spark, lake, root, tmp_path, monkeypatch
):
    loader = GatedLoader(
        lake,
        LandedTable(
            landed(spark, [{"id": "ready"}, {"id": "not ready", "feed_id": 2}])
        ),
        root,
    )
    to_entries(
        starts(spark, (1, 0, 1)), reports(spark, (1, 1, "completed"))
    ).write.parquet(f"{tmp_path}/inbox")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(runs, "refine", lambda *_: 1 / 0)
        loader.drain(stream_entries(spark, f"{tmp_path}/inbox"))
    assert (loader.ready_messages().count(), lake.gold.read().count()) == (1, 0)
    loader.drain(stream_entries(spark, f"{tmp_path}/inbox"))
    assert (loader.ready_messages().count(), rows(lake.gold.read(), "id_brewery")) == (
        1,
        [("ready",)],
    )


def test_stalled_runs_alert_once(spark, root, in_time_order, expect):
    expect(
        in_time_order(StallAlerts(spark, root)).alerts(),
        streams_sql.STALLED_RUNS_STREAM,
    )


def test_run_without_reports_alerts_only_after_deadline(spark, root, tmp_path):
    monitor = StallAlerts(spark, root)
    start_df = to_entries(starts(spark, (1, 0, 2)), reports(spark))
    for entries_df, expected_count in [
        (start_df, 0),
        (tick(spark, at(600)), 0),
        (tick(spark, at(601)), 1),
        (start_df, 1),
    ]:
        entries_df.write.parquet(f"{tmp_path}/inbox", mode="append")
        assert (
            monitor.drain(stream_entries(spark, f"{tmp_path}/inbox")).alerts().count()
            == expected_count
        )


def test_late_entries_are_upserted_into_ledger_documents(
    spark, root, in_any_order, expect
):
    job = in_any_order(
        LedgerDocuments(spark, root),
        "extraction_jobs",
        "page_events",
        combine=to_entries,
    )
    expect(job.documents(), streams_sql.LEDGER_UPSERT_STREAM)


def test_report_rates_count_each_report_once(spark, root, in_any_order, expect):
    expect(
        in_any_order(ReportRates(spark, root), "page_events").rates(),
        streams_sql.REPORT_RATE_STREAM,
    )


def test_failures_are_grouped_into_bursts(spark, root, in_any_order, expect):
    expect(
        in_any_order(FailureBursts(spark, root), "page_events").bursts(),
        streams_sql.FAILURE_BURSTS_STREAM,
    )


def test_late_failure_merges_two_bursts(spark, root, tmp_path):
    job = FailureBursts(spark, root)
    failures_df = reports(
        spark,
        (0, 1, "failed"),
        (600, 1, "failed"),
        (5_000, 1, "failed"),
        (300, 2, "failed"),
    )
    for is_late, expected in [
        (False, [(0, 1, 1), (600, 1, 1), (5_000, 1, 1)]),
        (True, [(0, 3, 2), (5_000, 1, 1)]),
    ]:
        failures_df.filter((col("event_id") == 3) == is_late).write.parquet(
            f"{tmp_path}/page_events.parquet", mode="append"
        )
        bursts_df = job.drain(
            stream_table(spark, str(tmp_path), "page_events")
        ).bursts()
        assert sorted(rows(bursts_df, "first_failure_at", "failures", "pages_hit")) == [
            (at(second), *counts) for second, *counts in expected
        ]


def test_late_failure_extends_multi_day_burst(spark, root, tmp_path):
    job = FailureBursts(spark, root)
    burst_end = 2 * 86_400 + 3_000
    seconds = [
        burst_end + 100,
        -86_500,
        -86_300,
        -5_000,
        *range(-300, burst_end + 1, 300),
    ]
    failures_df = reports(spark, *[(second, 1, "failed") for second in seconds])
    for is_late in (False, True):
        failures_df.filter((col("event_id") == 0) == is_late).write.parquet(
            f"{tmp_path}/page_events.parquet", mode="append"
        )
        job.drain(stream_table(spark, str(tmp_path), "page_events"))
    bursts = sorted(rows(job.bursts(), "first_failure_at", "failures"))
    assert bursts == [(at(-86_500), 2), (at(-5_000), 1), (at(-300), 589)]


def test_requests_join_to_first_report_regardless_of_arrival_delay(
    spark, root, in_any_order, expect
):
    job = in_any_order(
        RequestMatcher(spark, root),
        "extract_requests",
        "page_events",
        combine=requests_and_reports,
    )
    expect(job.answers(), streams_sql.REQUEST_REPORT_JOIN_STREAM)


def test_superseded_records_are_retracted_from_totals(
    spark, root, in_any_order, expect
):
    expect(
        in_any_order(LiveCoverage(spark, root), "raw_listings").totals(),
        streams_sql.COVERAGE_STREAM,
    )


def test_late_snapshots_correct_type_changes(spark, root, in_any_order, expect):
    expect(
        in_any_order(TypeChanges(spark, root), "brewery_snapshots").changes(),
        streams_sql.TYPE_CHANGE_STREAM,
    )


def test_late_snapshot_scans_only_up_to_nearest_observations_of_its_breweries(
    spark, root, tmp_path, monkeypatch
):
    job = TypeChanges(spark, root)
    history = {}
    scanned_days = set()
    original_earlier = DailyAppendLog.earlier
    monkeypatch.setattr(
        DailyAppendLog,
        "earlier",
        lambda log, days, batch: scanned_days.update(days)
        or original_earlier(log, days, batch),
    )

    def run_and_get_scanned_days(**offsets_by_id):
        new_types = {
            (key, DAY + timedelta(n)): [None, "a", "b"][n % 3]
            for key in offsets_by_id
            for n in offsets_by_id[key]
        }
        snapshot_rows = [
            dict(zip(TypeChanges.SIGHTING.names, (*key, brewery_type)))
            for key, brewery_type in new_types.items()
        ]
        make_snapshots(spark, snapshot_rows).write.parquet(
            f"{tmp_path}/brewery_snapshots.parquet", mode="append"
        )
        history.update(new_types)
        scanned_days.clear()
        job.drain(stream_table(spark, str(tmp_path), "brewery_snapshots"))
        transitions = [
            (old, new)
            for old, new in pairwise(sorted(history))
            if old[0] == new[0] and history[old] != history[new]
        ]
        assert sorted(rows(job.changes())) == [
            (*new, old[1], history[old], history[new]) for old, new in transitions
        ]
        return sorted((day - DAY).days for day in scanned_days)

    assert (
        run_and_get_scanned_days(
            steady={*range(60)} - {30},
            young=range(31, 60),
            paused=[0, 7, 13, 59],
            rare=[0, 58],
        )
        == []
    )
    assert run_and_get_scanned_days(steady=[30, 59], young=[30], new=[30]) == [
        29,
        30,
        31,
        58,
        59,
    ]
    assert run_and_get_scanned_days(paused=[11]) == list(range(7, 16))
    assert run_and_get_scanned_days(rare=[28], new=[2]) == list(range(60))


def test_date_partitioned_table_can_be_streamed(spark, root, odd_dir, tmp_path, expect):
    snapshots_df = read_table(spark, odd_dir, "brewery_snapshots")
    snapshots_df.write.partitionBy("source_date").parquet(
        f"{tmp_path}/brewery_snapshots.parquet"
    )
    stream = stream_table(
        spark, str(tmp_path), "brewery_snapshots", bytes_per_batch=30_000
    )
    expect(
        TypeChanges(spark, root).drain(stream).changes(), streams_sql.TYPE_CHANGE_STREAM
    )


def test_incremental_file_loads_keep_one_intact_record_per_id_and_day(
    spark, lake, root, odd_dir, odd_tables
):
    loader = SilverLoader(spark, root, lake.silver.root)
    for batch_index in range(BATCHES):
        lake.bronze.write(
            make_df(
                spark, LANDED_FILE, odd_tables["bronze_files"][batch_index::BATCHES]
            )
        )
        loader.drain(lake.bronze.stream_pages(files_per_batch=20))
    silver_rows = rows(
        loader.silver().select(col("source_date").cast("date"), *RECORD_FIELDS)
    )
    bronze_rows = rows(
        run_sql(
            f"SELECT * EXCLUDE (feed_id, page_number) FROM ({bronze_sql.BRONZE_JSON_SCAN})",
            odd_dir,
        )
    )
    assert set(silver_rows) <= set(bronze_rows)
    assert sorted((row[:2] for row in silver_rows), key=str) == sorted(
        {row[:2] for row in bronze_rows}, key=str
    )
