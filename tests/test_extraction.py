"""Tests for the extraction job, using a fake directory API served from local files."""

import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from taplake.jobs.daily import run_ready_days
from taplake.jobs.extract import Extractor, extract_subset
from taplake.operators import paging
from taplake.plans.extraction import live_api_extract, paged_api_scan
from taplake.schema import DATE, LONG, META_REPLY, PAGE, PAGE_REPLY, columns
from taplake.sources.api import HttpApi, RecordedApi, ReplayedApi, http_get, scan_pages
from taplake.sources.datasets import read_table
from tests.odd_data import write_dataset
from tests.support import DAY, at, bag, make_df, rows, read_stored_files


class FakeApiSite:
    """File-backed fake of the feed API. Requesting a page that has no file gets no response."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder

    def publish(
        self,
        feed_id: int,
        total: int,
        prefix: str = "id",
        leave_out: tuple[int, ...] = (),
    ) -> None:
        (self.folder / f"{feed_id}-meta").write_text(json.dumps({"total": total}))
        for page, offset in enumerate(range(0, total, 200), 1):
            keys = range(offset, min(offset + 200, total))
            records = [
                {"id": f"{prefix}-{feed_id}-{key}", "name": "Ölm"} for key in keys
            ]
            body = (
                '[{"id": "cut'
                if page in leave_out
                else json.dumps(records, ensure_ascii=False)
            )
            (self.folder / f"{feed_id}-{page}-200").write_text(body, encoding="utf-8")

    def api(self, **options) -> HttpApi:
        base_url = self.folder.as_uri()
        return HttpApi(
            f"{base_url}/{{feed_id}}-meta",
            f"{base_url}/{{feed_id}}-{{page_number}}-{{per_page}}",
            connections=2,
            pause_seconds=0,
            **options,
        )


@pytest.fixture
def site(tmp_path) -> FakeApiSite:
    return FakeApiSite(tmp_path)


def feed_days(spark, *feed_ids):
    return make_df(
        spark,
        columns(feed_id=LONG, source_date=DATE),
        [{"feed_id": feed} for feed in feed_ids],
        source_date=DAY,
    )


def test_builds_page_plan_from_totals(spark):
    totals = [0, 200, 201, 8_408, 5_000_001]
    replies = [
        {"reply_id": total, "reply_body": json.dumps({"total": total})}
        for total in totals
    ]
    plan_df = paging.build_page_plan(
        paging.get_valid_totals(
            make_df(spark, META_REPLY, replies, feed_id=1, http_status=200)
        )
    )
    summary_df = plan_df.groupBy("reply_id").agg(
        {"page_number": "max", "expected_records": "sum", "*": "count"}
    )
    assert bag(
        summary_df, "reply_id", "count(1)", "max(page_number)", "sum(expected_records)"
    ) == {
        (total, page_count, page_count, total): 1
        for total, page_count in zip(totals[1:], (1, 2, 43, 25_001))
    }


def test_oversized_total_fails_only_its_feed_without_falling_back_to_older_total(
    spark, lake
):
    reported_totals = [(1, 5), (1, 10**15 - 1), (2, 5), (2, 10**30), (3, 401), (4, 400)]
    meta_replies = make_recorded_replies(
        *[
            (feed, None, 200, json.dumps({"total": total}))
            for feed, total in reported_totals
        ]
    )
    page_replies = make_recorded_replies(
        *[
            (feed, page, 200, f'[{{"id": "{feed}-{page}"}}]')
            for feed in range(1, 5)
            for page in (1, 2, 3)
        ]
    )
    api = ReplayedApi(
        make_df(spark, META_REPLY, meta_replies),
        make_df(spark, PAGE_REPLY, page_replies),
    )
    extractor = Extractor(lake, api, max_pages=2)
    run_ready_days(lake, extractor.extract(feed_days(spark, 1, 2, 3, 4, 5)))
    assert bag(lake.gold.read(), "id_brewery") == {("4-1",): 1, ("4-2",): 1}
    errors_by_feed = dict(rows(extractor.failed_requests(), "feed_id", "error"))
    assert errors_by_feed == {
        1: "too_many_pages",
        2: "too_many_pages",
        3: "too_many_pages",
        5: "no_total",
    }
    assert dict(
        rows(paging.get_latest_totals(api.meta_replies), "feed_id", "total_pages")
    ) == {1: 0, 2: 0, 3: 3, 4: 2}


def test_max_pages_limit_is_inclusive(spark):
    max_total = paging.MAX_PAGES * 200
    replies = [
        {"reply_body": json.dumps({"total": total})}
        for total in (max_total, max_total + 1)
    ]
    totals_df = paging.with_total(make_df(spark, META_REPLY, replies, http_status=200))
    assert rows(totals_df, "total_pages", "error") == [
        (paging.MAX_PAGES, None),
        (0, "too_many_pages"),
    ]


def test_transient_errors_are_retried_without_failing_the_scan(spark):
    responses = {
        "1": [TimeoutError(), (429, ""), (200, "[]")],
        "2": [(503, "")] * 3,
        "3": [(404, ""), (200, "[]")],
        "4": [OSError()] * 3,
    }

    def transport(url, timeout):
        response = responses[url].pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    api = HttpApi("", "{page_number}", attempts=3, pause_seconds=0, transport=transport)
    requests_df = make_df(
        spark,
        PAGE,
        [{"page_number": page} for page in range(1, 5)],
        feed_id=1,
        source_date=DAY,
    )
    outcomes_df = scan_pages(api, requests_df)
    assert dict(rows(outcomes_df, "page_number", "error")) == {
        1: None,
        2: "http_error",
        3: "http_error",
        4: "no_answer",
    }


def test_failed_page_blocks_only_its_feed_until_refetched(spark, lake, site):
    site.publish(1, 401, leave_out=(2,))
    site.publish(2, 3)
    extractor = Extractor(lake, site.api())
    assert extractor.extract(feed_days(spark, 1, 2, 3)) == [DAY]
    assert bag(
        extractor.page_report([DAY]),
        "feed_id",
        "page_number",
        "status",
        "record_count",
        "run_ready",
    ) == {
        (1, 1, "completed", 200, False): 1,
        (1, 2, "failed", None, False): 1,
        (1, 3, "completed", 1, False): 1,
        (2, 1, "completed", 3, True): 1,
    }
    assert run_ready_days(lake, [DAY])[0].transform.rows_out == 3
    initial_files = read_stored_files(lake.bronze.root, "*.json")
    assert "Ölm".encode() in initial_files[f"{DAY}/feed=2/page_1.json"]

    site.publish(1, 401, prefix="new")
    for _ in range(2):
        extractor.extract_page(1, DAY, 2)
    assert initial_files.items() < read_stored_files(lake.bronze.root, "*.json").items()
    assert bag(lake.ledger.ready.read(), "feed_id") == {(1,): 1, (2,): 1}
    assert run_ready_days(lake, [DAY])[0].transform.rows_out == 404


def test_new_run_resets_ledger_and_does_not_load_stale_pages(spark, lake, site):
    extractor = Extractor(lake, site.api())
    site.publish(1, 401)
    extractor.extract(feed_days(spark, 1))
    site.publish(1, 2, prefix="new", leave_out=(1,))
    extractor.extract(feed_days(spark, 1))
    assert rows(
        extractor.page_report([DAY]),
        "status",
        "stored_reply_id",
        "record_count",
        "run_ready",
    ) == [("failed", None, None, False)]
    assert run_ready_days(lake, [DAY]) == []

    site.publish(1, 2, prefix="new")
    extractor.extract_pages(extractor.outstanding_pages([DAY]))
    for _ in range(2):
        run_ready_days(lake, [DAY])
        assert bag(lake.gold.read(), "id_brewery") == {("new-1-0",): 1, ("new-1-1",): 1}


def test_extraction_converges_when_total_changes_mid_run(spark, lake, site):
    site.publish(1, 200)
    updated_meta = json.dumps({"total": 201})
    folder = site.folder

    def transport(url, timeout):
        response = http_get(url, timeout)
        if url.endswith("1-1-200"):
            (folder / "1-meta").write_text(updated_meta)
            (folder / "1-2-200").write_text('[{"id": "added"}]')
        return response

    extractor = Extractor(lake, site.api(transport=transport))
    assert rows(extractor.extract_until_settled(feed_days(spark, 1))) == [
        (1, DAY, "settled", 2, 0)
    ]
    assert bag(extractor.page_report([DAY]), "record_count", "run_ready") == {
        (200, True): 1,
        (1, True): 1,
    }
    assert lake.ledger.starts.read().count() == 2


def make_recorded_replies(*replies):
    field_names = ("feed_id", "page_number", "http_status", "reply_body")
    return [
        dict(
            zip(field_names, reply),
            reply_id=index,
            source_date=DAY,
            replied_at=at(index),
        )
        for index, reply in enumerate(replies)
    ]


def test_retries_per_page_and_reports_outcome_per_feed_day(spark, lake):
    totals_by_feed = dict(
        enumerate(
            [
                [801],
                [None],
                [1, 2, 3],
                [1, None],
                [10**15],
                [10**15, 1],
                [None, None, 1],
                [0],
            ],
            1,
        )
    )
    meta_replies = make_recorded_replies(
        *[
            (feed, None, 200, json.dumps({"total": total}))
            for feed in totals_by_feed
            for total in totals_by_feed[feed]
        ]
    )
    failure_counts = {
        (1, 1): 0,
        (1, 2): 1,
        (1, 3): 2,
        (1, 4): 3,
        (3, 1): 0,
        (4, 1): 0,
        (6, 1): 0,
        (7, 1): 1,
    }
    page_replies = make_recorded_replies(
        *[
            (*page_key, status, "[]")
            for page_key, count in failure_counts.items()
            for status in [503] * count + [200]
        ]
    )
    extractor = Extractor(
        lake,
        ReplayedApi(
            make_df(spark, META_REPLY, meta_replies),
            make_df(spark, PAGE_REPLY, page_replies),
        ),
    )
    outcomes_df = extractor.extract_until_settled(
        feed_days(spark, *totals_by_feed), attempts=3, max_runs=2
    )
    assert sorted(rows(outcomes_df, "feed_id", "outcome", "runs", "pages_lacking")) == [
        (1, "pages_lacking", 1, 2),
        (2, "no_total", 0, 0),
        (3, "total_keeps_changing", 2, 0),
        (4, "total_unconfirmed", 1, 0),
        (5, "too_many_pages", 1, 0),
        (6, "settled", 2, 0),
        (7, "settled", 1, 0),
        (8, "settled", 1, 0),
    ]
    attempts_by_page = {
        (feed, page): attempts
        for feed, _, page, attempts in rows(extractor.attempts_made([DAY]))
    }
    assert attempts_by_page == {
        (1, 1): 1,
        (1, 2): 2,
        (1, 3): 3,
        (1, 4): 3,
        (1, 5): 3,
        (3, 1): 2,
        (4, 1): 1,
        (6, 1): 1,
        (7, 1): 2,
    }


def test_extraction_terminates_when_page_has_no_reply(spark, lake):
    api = RecordedApi(
        make_df(
            spark, META_REPLY, make_recorded_replies((1, None, 200, '{"total": 1}'))
        ),
        make_df(spark, PAGE_REPLY, []),
    )
    outcomes_df = Extractor(lake, api).extract_until_settled(
        feed_days(spark, 1, 2), attempts=1
    )
    assert sorted(rows(outcomes_df, "feed_id", "outcome")) == [
        (1, "pages_lacking"),
        (2, "no_total"),
    ]


def test_live_extract_covers_all_feed_days_and_does_not_fail_pages_with_valid_latest_reply(
    spark, sample_dir
):
    result = live_api_extract(spark, sample_dir).toArrow().to_pylist()
    status_counts = defaultdict(Counter)
    for row in result:
        status_counts[row["feed_id"], row["source_date"], row["outcome"]][
            row["status"]
        ] += 1
    assert {key[:2] for key in status_counts} == set(
        bag(read_table(spark, sample_dir, "meta_replies"), *paging.FEED_DAY)
    )
    assert all(
        (outcome == "pages_lacking") == bool(statuses["failed"])
        for (*_, outcome), statuses in status_counts.items()
    )
    failed_pages = {
        tuple(row[name] for name in PAGE.names)
        for row in result
        if row["status"] == "failed"
    }
    assert not failed_pages & set(
        bag(paged_api_scan(spark, sample_dir).filter("error IS NULL"), *PAGE.names)
    )


def test_live_extract_handles_http_errors_timeouts_and_growing_total(spark, tmp_path):
    full_page = json.dumps([{"id": str(key)} for key in range(200)])
    meta_replies = make_recorded_replies(
        (1, None, 503, ""),
        (1, None, 200, '{"total": 200}'),
        (1, None, 200, '{"total": 201}'),
        (2, None, 200, '{"total": 1}'),
        (3, None, None, None),
    )
    page_replies = make_recorded_replies(
        (1, 1, None, None),
        (1, 1, 429, "{}"),
        (1, 1, 200, full_page),
        (1, 2, 200, "[{"),
        (1, 2, 200, "[{}]"),
    )
    result_df = live_api_extract(
        spark,
        write_dataset(
            tmp_path, {"meta_replies": meta_replies, "page_replies": page_replies}
        ),
    )
    assert bag(
        result_df,
        "feed_id",
        "page_number",
        "status",
        "attempts",
        "record_count",
        "run_ready",
        "outcome",
    ) == {
        (1, 1, "completed", 3, 200, True, "settled"): 1,
        (1, 2, "completed", 2, 1, True, "settled"): 1,
        (2, 1, "failed", 5, None, False, "pages_lacking"): 1,
        (3, None, None, None, None, None, "no_total"): 1,
    }


@pytest.mark.parametrize(
    ("kind", "value"), [("by_type", None), ("by_state", ""), ("by_city", "Olm")]
)
def test_extract_subset_rejects_invalid_filter(spark, tmp_path, kind, value):
    with pytest.raises(ValueError):
        extract_subset(make_df(spark, PAGE_REPLY, []), kind, value, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_subsets_are_partitioned_by_value_and_date(spark, tmp_path):
    body = json.dumps([{"id": "a", "state": "../x"}, {"id": "b", "state": "_X"}])
    replies_df = make_df(
        spark,
        PAGE_REPLY,
        [{"reply_body": body}],
        reply_id=1,
        source_date=DAY,
        replied_at=at(0),
        http_status=200,
    )
    subset_dfs = [
        extract_subset(replies_df, "by_state", state, str(tmp_path))
        for state in ("../x", "_X")
    ]
    assert [rows(df, "id", "page_position") for df in subset_dfs] == [
        [("a", 1)],
        [("b", 2)],
    ]
    assert len(list(tmp_path.glob(f"by_state/*/date={DAY}/*.json"))) == 2
    assert extract_subset(
        replies_df.replace(body, "[]"), "by_state", "_X", str(tmp_path)
    ).isEmpty()


def test_end_to_end_run_is_idempotent(spark, lake, odd_dir):
    api = RecordedApi(
        read_table(spark, odd_dir, "meta_replies"),
        read_table(spark, odd_dir, "page_replies"),
    )
    results = []
    for _ in range(2):
        days = Extractor(lake, api).extract(
            api.meta_replies.select(paging.FEED_DAY).distinct()
        )
        run_ready_days(lake, days, processed_at=at(0))
        results.append((bag(lake.gold.read()), bag(lake.ledger.ready.read())))
    assert all(results[0]) and results[0] == results[1]
