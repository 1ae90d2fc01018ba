"""Paginated API clients that return two response tables: metadata (a feed's record count) and pages.

`HttpApi` calls a live endpoint from the executors. The other clients join against stored responses to
replay or audit an extraction. Jobs can use any of them interchangeably.
"""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, xxhash64

from taplake.operators.dedup import latest_per_key
from taplake.operators.joins import lookup_join
from taplake.operators.paging import FEED_DAY, REPLY_ORDER, with_outcome
from taplake.operators.timeline import as_of_join
from taplake.runtime import materialize
from taplake.schema import INT, PAGE_KEY, PAGE_SIZE, TEXT, TIMESTAMP, columns

# Retryable HTTP statuses: request timeout, rate limiting and server errors.
RETRY_STATUSES = (408, 429, 500, 502, 503, 504)

# Sentinel page number that identifies the metadata endpoint in an archive.
META_PAGE = 0

Transport = Callable[[str, float], tuple[int, str]]


class ApiClient(Protocol):
    def totals(self, feed_days_df: DataFrame) -> DataFrame:
        """Return metadata responses for requests keyed by feed_id and source_date."""

    def pages(self, requests_df: DataFrame) -> DataFrame:
        """Return responses to one request per feed_id, source_date and page_number, preserving its other columns."""


def scan_pages(api: ApiClient, requests_df: DataFrame) -> DataFrame:
    """Return each requested page with its payload or error. `api` must return one response per request."""
    return with_outcome(api.pages(requests_df)).select(
        *PAGE_KEY, "status", "error", "payload"
    )


@dataclass(frozen=True)
class RecordedApi:
    """Client that returns every recorded response for each request."""

    meta_replies: DataFrame
    page_replies: DataFrame

    def totals(self, feed_days_df: DataFrame) -> DataFrame:
        return lookup_join(self.meta_replies, feed_days_df, FEED_DAY, "left_semi")

    def pages(self, requests_df: DataFrame) -> DataFrame:
        # Never broadcast the requests: a few runs can expand to millions of pages, which Spark underestimates.
        return lookup_join(self.page_replies, requests_df.hint("merge"), PAGE_KEY)


@dataclass(frozen=True)
class ReplayedApi:
    """Client that returns an endpoint's n-th recorded response for `attempt` n, falling back to the latest.

    An extraction that retries therefore sees the recorded errors and changes in their original order.
    """

    meta_replies: DataFrame
    page_replies: DataFrame

    def totals(self, feed_days_df: DataFrame) -> DataFrame:
        return self._answer(feed_days_df, self.meta_replies, FEED_DAY)

    def pages(self, requests_df: DataFrame) -> DataFrame:
        return self._answer(requests_df, self.page_replies, PAGE_KEY)

    @staticmethod
    def _answer(
        requests_df: DataFrame, recorded_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        # Select the response using only its key columns, so the body is shuffled only once.
        keys_df = recorded_df.select(*join_keys, *REPLY_ORDER)
        matched_df = requests_df.join(
            latest_per_key(keys_df, join_keys, REPLY_ORDER).drop("replied_at"),
            join_keys,
            "left",
        )
        if "attempt" in requests_df.columns:
            attempt = row_number().over(
                Window.partitionBy(*join_keys).orderBy(*REPLY_ORDER)
            )
            attempts_df = keys_df.select(
                *join_keys, attempt.alias("attempt"), col("reply_id").alias("due")
            )
            matched_df = matched_df.join(attempts_df, [*join_keys, "attempt"], "left")
            matched_df = matched_df.withColumn(
                "reply_id", coalesce("due", "reply_id")
            ).drop("due")
        responses_df = lookup_join(
            matched_df,
            recorded_df.select("reply_id", "http_status", "reply_body"),
            ["reply_id"],
            "left",
        )
        now = lit(datetime.now(timezone.utc))
        return responses_df.withColumns(
            {"replied_at": now, "reply_id": xxhash64(*join_keys, now)}
        )


@dataclass(frozen=True)
class ArchivedApi:
    """Client that looks up responses in a history table as of each request's `published_at`."""

    answers: DataFrame

    def totals(self, feed_days_df: DataFrame) -> DataFrame:
        return self.pages(feed_days_df.withColumn("page_number", lit(META_PAGE))).drop(
            "page_number"
        )

    def pages(self, requests_df: DataFrame) -> DataFrame:
        join_keys = ["feed_id", "page_number"]
        order_by = ("valid_from", "answer_id")
        # Look up the response using only its key columns, so the body is shuffled only once.
        matched_df = as_of_join(
            requests_df,
            self.answers.select(*join_keys, *order_by),
            join_keys,
            "published_at",
            order_by,
        )
        resolved_df = matched_df.select(*requests_df.columns, "match.answer_id")
        responses_df = lookup_join(
            resolved_df,
            self.answers.select("answer_id", "http_status", "reply_body"),
            ["answer_id"],
            "left",
        )
        return responses_df.withColumnRenamed("answer_id", "reply_id").withColumn(
            "replied_at", col("published_at")
        )


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status code and response body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status or 200, response.read().decode()
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode(errors="replace")


@dataclass(frozen=True)
class HttpApi:
    """A live endpoint. The URLs may use {feed_id}, {source_date}, {page_number} and {per_page}.

    At most `connections` requests are open at a time. One that times out or is refused is tried up
    to `attempts` times, with a pause that doubles. What comes back in the end is a row like any
    other, with a null status for no answer, so a failed page never fails its task.
    """

    meta_url: str
    page_url: str
    connections: int = 8
    timeout_seconds: float = 30.0
    attempts: int = 4
    pause_seconds: float = 1.0
    transport: Transport = http_get

    def totals(self, feed_days_df: DataFrame) -> DataFrame:
        return self._ask(feed_days_df, self.meta_url)

    def pages(self, requests_df: DataFrame) -> DataFrame:
        return self._ask(requests_df, self.page_url)

    def _get(self, url: str) -> tuple[int | None, str | None]:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            try:
                status, body = self.transport(url, self.timeout_seconds)
            except (OSError, HTTPException, UnicodeDecodeError):
                status, body = None, None
            if status is not None and status not in RETRY_STATUSES:
                break
        return status, body

    def _ask(self, requests_df: DataFrame, url: str) -> DataFrame:
        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index, request in enumerate(batch.to_pylist()):
                    status, body = self._get(url.format(**request, per_page=PAGE_SIZE))
                    yield (
                        batch.slice(row_index, 1)
                        .append_column(
                            "replied_at", pa.array([datetime.now(timezone.utc)])
                        )
                        .append_column("http_status", pa.array([status], pa.int32()))
                        .append_column("reply_body", pa.array([body], pa.string()))
                    )

        response_schema = columns(
            requests_df.schema, replied_at=TIMESTAMP, http_status=INT, reply_body=TEXT
        )
        responses_df = requests_df.repartition(
            self.connections, *requests_df.columns
        ).mapInArrow(fetch, response_schema)
        # Checkpoint the responses so downstream actions do not call the API again.
        return materialize(
            responses_df.withColumn(
                "reply_id", xxhash64(*requests_df.columns, "replied_at")
            )
        )
