"""Parse paginated API responses to determine which pages to request and which were received."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    least,
    lit,
    posexplode_outer,
    regexp_substr,
    sequence,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from taplake.functions.json_text import is_well_formed, parse_page_records, parse_json
from taplake.operators.dedup import latest_per_key
from taplake.operators.joins import lookup_join
from taplake.schema import (
    BRONZE,
    COMPLETED,
    DOUBLE,
    FAILED,
    PAGE_KEY,
    PAGE_SIZE,
    TEXT,
    columns,
)

FEED_DAY = ["feed_id", "source_date"]
REPLY_ORDER = ["replied_at", "reply_id"]
HTTP_OK = 200

# The largest page number that fits in a signed 32-bit integer.
MAX_PAGES = 2**31 - 1
NO_TOTAL = "no_total"
TOO_MANY_PAGES = "too_many_pages"

_PAGES_PER_BLOCK = 10_000


def with_total(meta_responses: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Add each response's record `total`, the resulting `total_pages` and its `error`, if any.

    Both counts are null if the response has no valid total. If more than `max_pages` are needed, `total_pages`
    is 0: the run fetches nothing and never completes, but still supersedes the previous run, whose total is stale.
    """
    if not 0 <= max_pages <= MAX_PAGES:
        raise ValueError(f"max_pages must lie between 0 and {MAX_PAGES}")

    def compute_pagination(digits: Column) -> Column:
        total = digits.try_cast("long")
        within_limit = coalesce(total <= max_pages * PAGE_SIZE, lit(False))
        total_pages = when(within_limit, ceil(total / PAGE_SIZE).cast("int")).when(
            digits.isNotNull(), 0
        )
        error = when(digits.isNull(), NO_TOTAL).when(~within_limit, TOO_MANY_PAGES)
        return struct(
            total.alias("total"), total_pages.alias("total_pages"), error.alias("error")
        )

    # Parse the total twice: as a string to preserve every digit, and as a number to reject quoted values.
    total_text, total_numeric = (
        parse_json(col("reply_body"), columns(total=data_type))["total"]
        for data_type in (TEXT, DOUBLE)
    )
    digits = regexp_substr(total_text, lit("^(-0|[0-9]+)$"))
    valid_digits = when(
        (col("http_status") == HTTP_OK) & total_numeric.isNotNull(), digits
    )
    return meta_responses.select(
        "*", inline(transform(array(valid_digits), compute_pagination))
    )


def get_valid_totals(meta_responses: DataFrame) -> DataFrame:
    """Return the metadata responses that report a record `total`, with the resulting `total_pages`."""
    valid_responses = with_total(meta_responses).filter(col("total_pages").isNotNull())
    return valid_responses.select(
        "reply_id", *FEED_DAY, "replied_at", "total", "total_pages"
    )


def get_latest_totals(meta_responses: DataFrame) -> DataFrame:
    """Return the latest valid total for each feed-day, which is used to start a run."""
    return latest_per_key(get_valid_totals(meta_responses), FEED_DAY, REPLY_ORDER)


def is_planned_page() -> Column:
    return col("page_number").between(1, col("total_pages"))


def explode_page_numbers(plans: DataFrame) -> DataFrame:
    """Explode each row into one row per `page_number` from 1 to `total_pages`.

    Page ranges are first split into blocks and repartitioned to avoid task skew from very large feeds.
    """
    last_page = col("total_pages").cast("long")
    blocks = plans.filter(last_page > 0).withColumn(
        "_first", explode(sequence(lit(1), last_page, lit(_PAGES_PER_BLOCK)))
    )
    page_numbers = sequence(
        "_first", least(last_page, col("_first") + (_PAGES_PER_BLOCK - 1))
    ).cast("array<int>")
    repartitioned = blocks.repartition(
        plans.sparkSession.sparkContext.defaultParallelism, "feed_id", "_first"
    )
    return repartitioned.withColumn("page_number", explode(page_numbers)).drop("_first")


def build_page_plan(totals: DataFrame) -> DataFrame:
    """Expand each reported total into one row per page, with the page's expected record count."""
    remaining_records = col("total") - (col("page_number").cast("long") - 1) * PAGE_SIZE
    return explode_page_numbers(totals).select(
        "reply_id",
        "page_number",
        *FEED_DAY,
        "total_pages",
        least(remaining_records, lit(PAGE_SIZE)).cast("int").alias("expected_records"),
    )


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add each response's `error`, if any, its `status` and, on success, its `payload`.

    Any HTTP 200 response with well-formed JSON succeeds; content validation is left to the load step.
    """
    error = (
        when(col("http_status").isNull(), "no_answer")
        .when(col("http_status") != HTTP_OK, "http_error")
        .when(~is_well_formed(col("reply_body")), "bad_json")
    )
    is_success = col("error").isNull()
    return responses.withColumn("error", error).withColumns(
        {
            "status": when(is_success, COMPLETED).otherwise(FAILED),
            "payload": when(is_success, col("reply_body")),
        }
    )


def _get_latest_valid_records(responses: DataFrame, records: Column) -> DataFrame:
    """Return `records` from each page's latest HTTP 200 response for which it is not null."""
    # Drop nulls by exploding an array of zero or one elements; a row filter would parse every body twice.
    non_null_records = F.filter(array(records), lambda value: value.isNotNull())
    parsed = responses.filter(col("http_status") == HTTP_OK).select(
        *PAGE_KEY, *REPLY_ORDER, explode(non_null_records).alias("records")
    )
    return latest_per_key(parsed, PAGE_KEY, REPLY_ORDER)


def _parse_records_with_position(text: Column, schema: StructType) -> Column:
    return transform(
        parse_page_records(text, schema),
        lambda record, index: struct(
            (index + 1).alias("page_position"), record.alias("record")
        ),
    )


def get_matching_records(responses: DataFrame, field: str, value: str) -> DataFrame:
    """Return records whose `field` equals `value`, from each page's latest response that is an array of objects.

    Pages are filtered as they are parsed, so only matching records are shuffled.
    """
    matches = F.filter(
        _parse_records_with_position(col("reply_body"), BRONZE),
        lambda entry: entry["record"][field] == value,
    )
    return (
        _get_latest_valid_records(responses, matches)
        .select(*PAGE_KEY, inline("records"))
        .select(*PAGE_KEY, "page_position", "record.*")
    )


def reconcile(meta_responses: DataFrame, page_responses: DataFrame) -> DataFrame:
    """Compare each feed-day's reported total with the number of records and distinct ids received.

    If the source changes during pagination, some listings are duplicated and others are skipped. This
    shows up as a `shortfall` even when every page was received.
    """
    totals = get_latest_totals(meta_responses)
    run_starts = totals.select(
        *FEED_DAY, "total_pages", col("replied_at").alias("started_at")
    )
    ids = parse_page_records(col("reply_body"), columns(id=TEXT))["id"]
    received_counts = (
        lookup_join(
            _get_latest_valid_records(page_responses, ids), run_starts, FEED_DAY
        )
        .filter((col("replied_at") >= col("started_at")) & is_planned_page())
        .select(*FEED_DAY, posexplode_outer("records").alias("at", "id"))
        .groupBy(*FEED_DAY)
        .agg(
            count_if(coalesce("at", lit(0)) == 0).alias("pages_received"),
            count("at").alias("records_received"),
            count_distinct("id").alias("unique_ids"),
        )
    )
    count_cols = ["pages_received", "records_received", "unique_ids"]
    return (
        totals.join(received_counts, FEED_DAY, "left")
        .fillna(0, count_cols)
        .select(
            *FEED_DAY,
            col("total").alias("announced_total"),
            col("total_pages").alias("pages_planned"),
            *count_cols,
            (col("total") - col("unique_ids")).alias("shortfall"),
        )
    )
