"""Queue message decoding. Invalid payloads produce a status or null and never raise an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    encode,
    length,
    lit,
    regexp_replace,
    replace,
    struct,
    to_json,
    try_validate_utf8,
    unbase64,
    when,
)
from pyspark.sql.types import StructType

from taplake.functions.dates import try_parse_run_date
from taplake.functions.json_text import evaluate_once, parse_json
from taplake.schema import TEXT, columns

REJECTED_ACTIONS = ("no_message", "undecodable", "invalid_type")

# Steps listed in a load trigger. The launcher always runs both.
TRIGGER_STEPS = ["total-load", "total-transform"]

_REQUEST_SCHEMA = columns(type=TEXT, extract_page=TEXT, brewery_type=TEXT, state=TEXT)
_TRIGGER_SCHEMA = columns(date=TEXT)


def decode_message(payload: Column, schema: StructType) -> Column:
    """Parse a base64-encoded UTF-8 JSON object using `schema`, returning null for any other payload."""

    def decode_base64(encoded: Column) -> Column:
        is_base64 = encoded.rlike(r"^[A-Za-z0-9+/]*={0,2}\z") & (
            length(encoded) % 4 == 0
        )
        return when(is_base64, try_validate_utf8(unbase64(encoded).cast("string")))

    return parse_json(
        evaluate_once(regexp_replace(payload, r"\s+", ""), decode_base64), schema
    )


def parse_extract_request(payload: Column) -> Column:
    """Parse an extract request into a struct of action, page_number and filter_value.

    'plan' starts a feed's daily run, 'fetch' requests one page, and 'by_type' and 'by_state' request
    listings matching `filter_value`. The action is 'ignored' if the page number is not a positive integer.
    """

    def route_message(message: Column) -> Column:
        request_type = message["type"]
        raw_page = message["extract_page"]
        page_number = when(raw_page.rlike(r"^[0-9]+\z"), raw_page.try_cast("int"))
        is_fetch = (request_type == "all") & (page_number >= 1)
        action = (
            when(payload.isNull(), "no_message")
            .when(message.isNull(), "undecodable")
            .when(request_type.isin("by_type", "by_state"), request_type)
            .when(~request_type.eqNullSafe("all"), "invalid_type")
            .when(raw_page.isNull(), "plan")
            .when(is_fetch, "fetch")
            .otherwise("ignored")
        )
        filter_value = when(request_type == "by_type", message["brewery_type"]).when(
            request_type == "by_state", message["state"]
        )
        return struct(
            action.alias("action"),
            when(is_fetch, page_number).alias("page_number"),
            filter_value.alias("filter_value"),
        )

    return evaluate_once(decode_message(payload, _REQUEST_SCHEMA), route_message)


def parse_trigger_date(payload: Column) -> Column:
    """Return the run date from a load trigger, or null if it is missing or invalid."""
    return evaluate_once(
        decode_message(payload, _TRIGGER_SCHEMA),
        lambda message: try_parse_run_date(message["date"]),
    )


def build_load_trigger(run_date: Column) -> Column:
    """Build the base64-encoded payload that triggers the launcher to load `run_date`."""
    message = to_json(
        struct(lit(TRIGGER_STEPS).alias("steps"), run_date.cast("string").alias("date"))
    )
    return replace(base64(encode(message, "UTF-8")), lit("\r\n"))
