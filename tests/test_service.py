"""Queue service tests covering changing API responses, late messages and replayed batches."""

import random
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from taplake.schema import API_RESPONSE, EXTRACT_REQUEST, PAGE_SIZE
from taplake.sources.api import ArchivedApi
from taplake.sources.datasets import stream_table
from taplake.streaming.service import QueueExtractor, QueueService
from tests.odd_data import encode
from tests.support import at, bag, drain_with_crash, make_df, rows

SECONDS_PER_DAY = 86_400


def total(page_count):
    return f'{{"total": {page_count * PAGE_SIZE}}}'


def make_archived_api(spark, responses):
    """Build an ArchivedApi from (feed, page, second, body) tuples. A missing body produces an HTTP 503."""
    response_rows = [
        {
            "answer_id": response_id,
            "feed_id": feed,
            "page_number": page,
            "valid_from": at(second),
        }
        | {"http_status": 200 if body else 503, "reply_body": body}
        for response_id, (feed, page, second, body) in enumerate(responses)
    ]
    return ArchivedApi(make_df(spark, API_RESPONSE, response_rows))


@pytest.fixture
def publish(spark, tmp_path):
    """Return a function that enqueues messages as one file and returns the queue's stream.

    Messages are (second, message id, feed, page) tuples. A page of None requests all pages.
    """
    queue_dir = tmp_path / "extract_requests.parquet"
    queue_dir.mkdir()

    def enqueue(messages):
        message_rows = [
            {"message_id": message_id, "feed_id": feed, "published_at": at(second)}
            | {"payload": encode({"type": "all", "extract_page": page})}
            for second, message_id, feed, page in messages
        ]
        pq.write_table(
            pa.Table.from_pylist(message_rows, to_arrow_schema(EXTRACT_REQUEST)),
            tmp_path / "draft",
        )
        (tmp_path / "draft").rename(
            queue_dir / f"{len(list(queue_dir.iterdir()))}.parquet"
        )
        return stream_table(spark, str(tmp_path), "extract_requests")

    return enqueue


def test_replayed_batch_keeps_original_responses_of_completed_run(
    spark, lake, publish, monkeypatch
):
    ok_responses = [
        (1, 0, 0, total(2)),
        (1, 1, 0, '[{"id": "a"}]'),
        (1, 2, 0, '[{"id": "b"}]'),
    ]
    requests = publish([(5, 1, 1, None)])
    extractor = QueueService(lake, make_archived_api(spark, ok_responses)).extractor
    original_process = extractor._process
    monkeypatch.setattr(
        extractor, "_process", lambda *args: original_process(*args) or 1 / 0
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        extractor.drain(requests)

    # By the time of the restart, the feed has grown and its second page returns HTTP 503.
    service = QueueService(
        lake,
        make_archived_api(spark, [*ok_responses, (1, 0, 0, total(3)), (1, 2, 0, None)]),
    ).drain(requests)
    assert sorted(rows(lake.gold.read(), "id_brewery")) == [("a",), ("b",)]
    assert service.extractor.failed_requests().isEmpty()
    assert set(rows(lake.ledger.starts.read(), "job_id", "total_pages")) == {(1, 2)}


def expected_completions(messages, page_counts, failed_requests):
    """Simulate sequential message processing and return the completion time of each completed run."""
    runs, completions = {}, {}
    for second, message_id, feed, page in sorted(messages):
        feed_day = feed, second // SECONDS_PER_DAY
        if page is None:
            runs[feed_day] = message_id, {
                n: (feed, n, second) in failed_requests
                for n in range(1, page_counts[feed] + 1)
            }
        job_id, failed_by_page = runs.get(feed_day, (None, {}))
        if page in failed_by_page:
            failed_by_page[page] = (feed, page, second) in failed_requests
        if failed_by_page and not any(failed_by_page.values()):
            completions.setdefault(job_id, at(second))
    return completions


def test_completions_match_full_replay_after_each_batch_of_out_of_order_refetches(
    spark, lake, publish, tmp_path
):
    rng, batches = random.Random(4), [[], [], [], []]
    page_counts = {feed: rng.randrange(5) for feed in range(80)}
    request_times = [
        day * SECONDS_PER_DAY + 7 * step for day in range(2) for step in range(8)
    ]
    page_requests = [
        (feed, page, second)
        for feed in page_counts
        for page in range(1, 5)
        for second in request_times
    ]
    failed_requests = {request for request in page_requests if rng.random() < 0.4}
    meta_responses = [(feed, 0, 0, total(count)) for feed, count in page_counts.items()]
    api = make_archived_api(
        spark,
        meta_responses
        + [
            (*request, None if request in failed_requests else "[]")
            for request in page_requests
        ],
    )
    for message_id in range(2400):
        second, page = rng.choice(request_times), rng.choice([None, 1, 1, 2, 2, 3, 4])
        # Requests that start a run arrive on time; refetches arrive on time or in any later batch.
        on_time_batch = request_times.index(second) % 8 // 2
        batches[
            on_time_batch if page is None else rng.randint(on_time_batch, 3)
        ].append((second, message_id, rng.randrange(80), page))

    extractor, delivered_messages, expected = (
        QueueExtractor(lake, api, f"{tmp_path}/job"),
        [],
        {},
    )
    for batch_index, messages in enumerate(batches):
        requests = publish(messages)
        (
            drain_with_crash(extractor, requests)
            if batch_index == 1
            else extractor.drain(requests)
        )
        delivered_messages += messages
        expected = (
            expected_completions(delivered_messages, page_counts, failed_requests)
            | expected
        )
        assert bag(
            lake.ledger.ready.read().distinct(), "job_id", "fired_at"
        ) == Counter(expected.items())
    started_at = {
        message_id: at(second) for second, message_id, *_ in delivered_messages
    }
    assert (
        sum(fired_at > started_at[job_id] for job_id, fired_at in expected.items()) > 20
    )


def test_batch_does_not_rescan_pages_fetched_earlier_in_the_day(
    spark, lake, publish, tmp_path, rows_opened
):
    feeds, page_count = range(4), 100
    responses = [
        (feed, page, 0, "[]" if page else total(page_count))
        for feed in feeds
        for page in range(page_count)
    ]
    api = make_archived_api(
        spark, responses + [(feed, page_count, 10 * feed + 5, "[]") for feed in feeds]
    )
    extractor = QueueExtractor(lake, api, f"{tmp_path}/job")
    rows_read = []
    for feed in feeds:
        # Each batch starts a run whose last page fails, and retries the previous run's failed page.
        requests = publish(
            [
                (10 * feed, 2 * feed, feed, None),
                (10 * feed, 2 * feed + 1, feed - 1, page_count),
            ]
        )
        rows_opened.clear()
        extractor.drain(requests)
        rows_read.append(sum(rows_opened))
    # Only the day's list of runs grows, adding one row to read per batch.
    assert rows_read[1:] == [rows_read[1], rows_read[1] + 1, rows_read[1] + 2]
    assert sorted(rows(lake.ledger.ready.read(), "feed_id", "fired_at")) == [
        (0, at(10)),
        (1, at(20)),
        (2, at(30)),
    ]


def test_running_service_automatically_updates_gold_on_new_messages(
    spark, lake, publish
):
    api = make_archived_api(
        spark,
        [
            (1, 0, 0, total(1)),
            (1, 1, 0, '[{"id": "first"}]'),
            (1, 1, 50, '[{"id": "second"}]'),
        ],
    )
    queries = QueueService(lake, api).start(
        publish([(1, 1, 1, None)]), every="1 second"
    )

    def wait_for_gold_rows(min_batches):
        deadline = time.monotonic() + 300
        while (
            sum(progress.numInputRows > 0 for progress in queries[1].recentProgress)
            < min_batches
        ):
            assert time.monotonic() < deadline and not any(
                query.exception() for query in queries
            )
            time.sleep(0.2)
        return rows(lake.gold.read(), "id_brewery")

    try:
        assert wait_for_gold_rows(1) == [("first",)]
        publish([(60, 2, 1, None)])
        assert wait_for_gold_rows(2) == [("second",)]
    finally:
        for query in queries:
            query.stop()
