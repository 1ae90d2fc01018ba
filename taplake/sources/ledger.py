"""The persisted extraction ledger: append-only tables from which all state is derived."""

from pyspark.sql import SparkSession

from taplake.schema import (
    DATE,
    LONG,
    PAGE_REPORT,
    READY_MESSAGE,
    RUN_START,
    TEXT,
    TIMESTAMP,
    columns,
)
from taplake.sources.tables import DailyAppendLog

_FAILED_TOTAL_SCHEMA = columns(
    reply_id=LONG, feed_id=LONG, job_date=DATE, replied_at=TIMESTAMP, error=TEXT
)


class Ledger:
    """Logs of run `starts`, page `reports` with any error, `failed_totals`, and the `ready` messages emitted by runs.

    Duplicate starts and reports are counted once, so an interrupted job can safely append them again.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.starts = DailyAppendLog(spark, f"{root}/starts", RUN_START, "job_date")
        self.reports = DailyAppendLog(
            spark, f"{root}/reports", columns(PAGE_REPORT, error=TEXT), "job_date"
        )
        self.failed_totals = DailyAppendLog(
            spark, f"{root}/failed_totals", _FAILED_TOTAL_SCHEMA, "job_date"
        )
        self.ready = DailyAppendLog(spark, f"{root}/ready", READY_MESSAGE, "job_date")
