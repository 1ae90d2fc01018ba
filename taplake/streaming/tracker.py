"""Track the ledger in streaming state: the active run and the latest report for each page.

State is keyed by feed-day and block of pages, so a micro-batch loads only the blocks it has
entries for, state size per key is bounded, and a large run is spread over many tasks. A start entry is
replicated to every block of its run.

The state is independent of arrival order, but does not retain history. When a late entry changes
that history, the tracker flags it and the job recomputes the feed-day from its log. The same applies
to a hot page (one with too many reports), for which only the latest report is forwarded to its block.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    greatest,
    lit,
    sequence,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

from taplake.operators.ledger import DEADLINE_SECONDS
from taplake.schema import (
    BOOLEAN,
    COMPLETED,
    FAILED,
    INT,
    LONG,
    RUN_START,
    TEXT,
    TIMESTAMP,
    columns,
)
from taplake.streaming.entries import REPORT, START
from taplake.streaming.job import has_watermark

PAGES_PER_BLOCK = 1024
ENTRIES_PER_SORT = 200_000
REPORTS_PER_PAGE = 16

PAGE_STATUSES = ArrayType(columns(page_number=INT, status=TEXT))
PROGRESS = columns(
    RUN_START,
    block=INT,
    started=BOOLEAN,
    fired_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    last_update=TIMESTAMP,
    gained_in_time=LONG,
    late=BOOLEAN,
    recheck=BOOLEAN,
    turns=ArrayType(columns(micros=LONG, event_id=LONG, status=TEXT)),
    page_statuses=PAGE_STATUSES,
)

_KEY = ("feed_id", "job_date", "block")
_TIMESTAMP_COLUMNS = [
    column.name for column in PROGRESS if column.dataType == TIMESTAMP
]
_ENCODED_PROGRESS_TYPES = (
    {column.name: column.dataType for column in PROGRESS}
    | dict.fromkeys(_TIMESTAMP_COLUMNS, LONG)
    | {"job_date": INT}
)
_ENTRY_SCHEMA = columns(
    micros=LONG, is_report=BOOLEAN, entry_id=LONG, number=INT, status=TEXT
)
_STATE_SCHEMA = columns(
    **dict.fromkeys(["start", "last_change"], _ENTRY_SCHEMA),
    **dict.fromkeys(["latest", "superseded"], ArrayType(_ENTRY_SCHEMA)),
    **dict.fromkeys(["fired", "regressed", "doubted"], BOOLEAN),
)
_MIN_LONG = -(2**63)


class Entry(NamedTuple):
    """A ledger entry that sorts in event order. `number` is a report's page number or a start's page count."""

    micros: int
    is_report: bool
    entry_id: int
    number: int
    status: str


@dataclass
class Progress:
    """The changes a micro-batch made to one run in one block.

    A single-block run emits `fired_at` once. A multi-block run emits `turns`, this block's transitions
    between complete and incomplete. `last_update` is set if the run's document changed. `late` means the
    feed-day's metrics must be recomputed from the log, and `recheck` means the same for its triggers.
    """

    job_id: int
    total_pages: int
    created_at: int
    started: bool = False
    fired_at: int | None = None
    ended_at: int | None = None
    last_update: int | None = None
    gained_in_time: int = 0
    late: bool = False
    recheck: bool = False
    turns: list[dict] = field(default_factory=list)
    page_statuses: list[dict] | None = None


class Block:
    """Mutable state for one block of a feed-day during a micro-batch.

    Unless a completed page has `regressed`, a run fires at its last status change, so reports may arrive in any
    order. A run is marked `doubted` once a late entry has changed its history. Up to `pages_per_block`
    `superseded` entries are retained so that duplicate deliveries are not mistaken for late data.
    """

    def __init__(
        self, tracker: "Tracker", number: int, state: tuple | None = None
    ) -> None:
        self._tracker, self._number = tracker, number
        start, last_change, latest, superseded, *flags = state or (
            None,
            None,
            [],
            [],
            False,
            False,
            False,
        )
        self._start, self._last_change = (
            entry and Entry(*entry) for entry in (start, last_change)
        )
        self._latest = {report.number: report for report in map(Entry._make, latest)}
        self._superseded = dict.fromkeys(map(Entry._make, superseded))
        self._fired, self._regressed, self._doubted = flags
        self._runs: list[Progress] = []
        if start:
            self._open()

    def newest(self) -> Entry | None:
        return max(filter(None, [self._start, *self._latest.values()]), default=None)

    def apply(self, entries: Iterable[Entry]) -> None:
        latest_entry = self.newest()
        for entry in sorted(
            set(entries).difference(
                self._superseded, self._latest.values(), [self._start]
            )
        ):
            out_of_order = latest_entry is not None and entry < latest_entry
            if self._start and entry < self._start:
                self._superseded[entry] = None
                self._doubt(earlier_run=True)
            elif entry.is_report:
                self._report(entry, out_of_order)
            else:
                self._restart(entry, out_of_order)
        self._superseded = dict.fromkeys(
            list(self._superseded)[-self._tracker.pages_per_block :]
        )

    def finish(self, reports_dropped: bool = False) -> tuple[list[Progress], tuple]:
        """Return the progress of each run that was active, and the state to store. `reports_dropped` flags a hot page."""
        if self._start:
            if reports_dropped:
                self._doubt(earlier_run=True)
            self._close()
            if self._tracker.with_statuses and self._run.last_update is not None:
                pages = sorted(
                    filter(self._is_planned, self._latest.values()),
                    key=lambda report: report.number,
                )
                self._run.page_statuses = [
                    {"page_number": page.number, "status": page.status}
                    for page in pages
                ]
        struct_fields = [
            entry and tuple(entry) for entry in (self._start, self._last_change)
        ]
        array_fields = [
            list(map(tuple, entries))
            for entries in (self._latest.values(), self._superseded)
        ]
        return self._runs, (
            *struct_fields,
            *array_fields,
            self._fired,
            self._regressed,
            self._doubted,
        )

    @property
    def _run(self) -> Progress:
        return self._runs[-1]

    def _is_planned(self, report: Entry) -> bool:
        return self._start is not None and report.number <= self._start.number

    def _open(self) -> None:
        start = self._start
        block_size = self._tracker.pages_per_block
        statuses = [
            report.status
            for report in self._latest.values()
            if self._is_planned(report)
        ]
        # Expect at least one page so that a run with no pages never completes.
        expected_pages = max(
            min(start.number - self._number * block_size, block_size), 1
        )
        self._unreported, self._lacking = expected_pages - len(
            statuses
        ), expected_pages - statuses.count(COMPLETED)
        self._runs.append(Progress(start.entry_id, start.number, start.micros))

    def _close(self) -> None:
        run = self._run
        if run.total_pages <= self._tracker.pages_per_block:
            if not self._fired and not run.recheck:
                run.fired_at = next(
                    (
                        transition["micros"]
                        for transition in run.turns
                        if transition["status"] == COMPLETED
                    ),
                    None,
                )
            self._fired |= run.fired_at is not None or not self._lacking
            run.turns = []

    def _turn(self, micros: int, event_id: int, status: str) -> None:
        self._run.turns.append(
            {"micros": micros, "event_id": event_id, "status": status}
        )

    def _doubt(self, earlier_run: bool = False) -> None:
        self._doubted = self._run.late = True
        self._run.recheck |= earlier_run or not (self._unreported or self._fired)

    def _restart(self, start: Entry, out_of_order: bool) -> None:
        if self._start:
            if out_of_order:
                self._doubt(earlier_run=True)
            if not self._lacking:
                self._turn(start.micros, _MIN_LONG, FAILED)
            self._run.ended_at = start.micros
            self._close()
            self._superseded[self._start] = None
        self._superseded.update(
            dict.fromkeys(report for report in self._latest.values() if report < start)
        )
        self._latest = {
            page: report for page, report in self._latest.items() if report > start
        }
        self._start = self._last_change = start
        self._fired = self._regressed = self._doubted = False
        self._open()
        self._run.started, self._run.last_update = self._number == 0, start.micros
        if out_of_order:
            self._doubt()

    def _report(self, report: Entry, out_of_order: bool) -> None:
        previous = self._latest.get(report.number)
        self._latest[report.number] = max(report, previous or report)
        if previous:
            self._superseded[min(report, previous)] = None
        if not self._is_planned(report):
            return
        if previous and report < previous:
            self._doubt()
        elif not previous or report.status != previous.status:
            self._unreported -= not previous
            self._change(
                report,
                (report.status == COMPLETED)
                - bool(previous and previous.status == COMPLETED),
                out_of_order,
            )

    def _change(self, report: Entry, completed_delta: int, out_of_order: bool) -> None:
        run = self._run
        self._lacking -= completed_delta
        self._regressed |= completed_delta < 0
        self._last_change = max(self._last_change, report)
        run.last_update = self._last_change.micros
        if report.micros <= run.created_at + self._tracker.deadline_seconds * 1_000_000:
            run.gained_in_time += completed_delta
        if out_of_order and (self._regressed or self._doubted):
            self._doubt()
        if completed_delta > 0 and not self._lacking:
            self._turn(self._last_change.micros, self._last_change.entry_id, COMPLETED)
            run.recheck |= self._doubted and not self._fired
        elif completed_delta < 0 and self._lacking == 1:
            self._turn(report.micros, report.entry_id, FAILED)


def _changes(table: pa.Table, column_names: list[str]) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of the given columns."""
    changed = np.arange(len(table)) == 0
    for values in (table[name].to_numpy() for name in column_names):
        changed[1:] |= values[1:] != values[:-1]
    return changed


@dataclass(frozen=True)
class Tracker:
    """Transforms a stream of entries into `PROGRESS` rows. `pages_per_block` must not change for an existing checkpoint.

    `gained_in_time` is the net number of pages completed within `deadline_seconds` of the run's start. A task sorts
    chunks of `entries_per_sort` entries, and a page with more than `reports_per_page` reports in a chunk is hot. If the stream
    has a watermark, a block's state is evicted once the watermark passes its latest entry, and its run can no longer fire.
    """

    pages_per_block: int = PAGES_PER_BLOCK
    deadline_seconds: int = DEADLINE_SECONDS
    with_statuses: bool = False
    entries_per_sort: int = ENTRIES_PER_SORT
    reports_per_page: int = REPORTS_PER_PAGE

    def block_of(self, page: Column | str) -> Column:
        return ((greatest(page, lit(1)) - 1) / self.pages_per_block).cast("int")

    def follow(self, entries: DataFrame) -> DataFrame:
        is_report = col("kind") == REPORT
        watermarked = has_watermark(entries, "at")
        blocks = when(is_report, array(self.block_of("page_number")))
        valid_entries = entries.dropna(subset=["feed_id", "job_date", "at", "entry_id"])
        block_entries = valid_entries.where(
            (col("kind") == START) | (is_report & (col("page_number") > 0))
        ).select(
            "feed_id",
            unix_date("job_date").alias("job_date"),
            explode(
                blocks.otherwise(sequence(lit(0), self.block_of("total_pages")))
            ).alias("block"),
            unix_micros("at").alias("micros"),
            is_report.alias("is_report"),
            "entry_id",
            coalesce("page_number", "total_pages", lit(0)).alias("number"),
            coalesce("status", lit("")).alias("status"),
            *["at"] * watermarked,
        )
        deduplicated = block_entries.mapInArrow(
            self._thin_out, columns(block_entries.schema, thinned=BOOLEAN)
        )
        timeout = (
            GroupStateTimeout.EventTimeTimeout
            if watermarked
            else GroupStateTimeout.NoTimeout
        )
        progress = deduplicated.groupBy(*_KEY).applyInPandasWithState(
            partial(self._advance, watermarked),
            columns(**_ENCODED_PROGRESS_TYPES),
            _STATE_SCHEMA,
            "append",
            timeout,
        )
        timestamps = {name: timestamp_micros(name) for name in _TIMESTAMP_COLUMNS}
        return progress.withColumns(
            timestamps | {"job_date": date_from_unix_date("job_date")}
        )

    def _thin_out(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Deduplicate entries and keep only the latest report of each hot page before the shuffle."""
        for first_batch in batches:
            chunk = [first_batch]
            while (
                sum(map(len, chunk)) < self.entries_per_sort
                and (next_batch := next(batches, None)) is not None
            ):
                chunk.append(next_batch)
            page_key, order_columns = [*_KEY, "is_report", "number"], [
                "micros",
                "entry_id",
            ]
            entries = pa.Table.from_batches(chunk).sort_by(
                [(name, "descending") for name in page_key + order_columns]
            )
            is_latest, is_distinct = (
                _changes(entries, column_names)
                for column_names in (page_key, page_key + order_columns)
            )
            group_ids = np.cumsum(is_latest)
            is_hot_page = (
                np.bincount(group_ids, is_distinct)[group_ids] > self.reports_per_page
            ) & entries["is_report"].to_numpy()
            flagged = entries.append_column("thinned", pa.array(is_hot_page))
            yield from flagged.filter(
                np.where(is_hot_page, is_latest, is_distinct)
            ).to_batches()

    def _advance(
        self,
        watermarked: bool,
        key: tuple,
        frames: Iterator[pd.DataFrame],
        state: GroupState,
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        key_values = dict(zip(_KEY, map(int, key)))
        reports_dropped = False
        block = Block(self, key_values["block"], state.getOption)
        column_names = [*_ENTRY_SCHEMA.names, "thinned"]
        rows = chain.from_iterable(
            zip(*(frame[name].tolist() for name in column_names)) for frame in frames
        )
        while chunk := list(islice(rows, self.entries_per_sort)):
            block.apply(Entry._make(row[:-1]) for row in chunk)
            reports_dropped |= any(row[-1] for row in chunk)
        runs, new_state = block.finish(reports_dropped)
        state.update(new_state)
        if watermarked:
            state.setTimeoutTimestamp(
                max(block.newest().micros // 1000, state.getCurrentWatermarkMs()) + 1
            )
        if runs:
            yield pd.DataFrame(
                [key_values | vars(run) for run in runs],
                columns=PROGRESS.names,
                dtype=object,
            )
