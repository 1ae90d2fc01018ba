"""Explicit schemas for the data lake. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()


def columns(*schemas: StructType, **extra_columns: DataType) -> StructType:
    """Build a schema from the fields of `schemas`, followed by `extra_columns` as nullable fields."""
    fields = [field for schema in schemas for field in schema.fields]
    return StructType(
        fields
        + [StructField(name, data_type) for name, data_type in extra_columns.items()]
    )


# Maps a listing's API field names to the column names used in silver and downstream.
SILVER_NAMES = {
    "id": "id_brewery",
    "name": "name_brewery",
    "brewery_type": "type_brewery",
    "address_1": "address_line_1",
    "address_2": "address_line_2",
    "address_3": "address_line_3",
    "city": "name_city",
    "state_province": "name_state_province",
    "postal_code": "value_postal_code",
    "country": "name_country",
    "longitude": "longitude",
    "latitude": "latitude",
    "phone": "phone",
    "website_url": "url_website",
    "state": "name_state",
    "street": "name_street",
}
COORDINATES = ("longitude", "latitude")

BRONZE = columns(
    **{name: DOUBLE if name in COORDINATES else TEXT for name in SILVER_NAMES}
)
RECORD = columns(**{SILVER_NAMES[field.name]: field.dataType for field in BRONZE})
SILVER = columns(
    RECORD, processing_date=DATE, processing_timestamp=TIMESTAMP, source_date=TEXT
)
SNAPSHOT = columns(
    RECORD, processing_date=DATE, processing_timestamp=TIMESTAMP, source_date=DATE
)
GOLD = columns(
    SNAPSHOT,
    full_address=TEXT,
    year=INT,
    month=INT,
    day=INT,
    has_coordinates=BOOLEAN,
    has_contact_info=BOOLEAN,
)

EMPTY_SCHEMA = columns()

BRONZE_FIELDS = BRONZE.names
RECORD_FIELDS = RECORD.names
ATTRIBUTES = [name for name in RECORD_FIELDS if name != "id_brewery"]

PAGE_SIZE = 200
PAGE = columns(feed_id=LONG, source_date=DATE, page_number=INT)
PAGE_KEY = PAGE.names

# Sort key for deduplicating landed listings: the record with the highest key is the latest.
LANDING_ORDER = ["landed_at", "feed_id", "page_number", "page_position"]
LANDED_RECORD = columns(BRONZE, PAGE, page_position=INT, landed_at=TIMESTAMP)
LANDED_FILE = columns(PAGE, landed_at=TIMESTAMP, file_text=TEXT)

_HTTP_RESPONSE = columns(replied_at=TIMESTAMP, http_status=INT, reply_body=TEXT)
META_REPLY = columns(
    columns(reply_id=LONG, feed_id=LONG, source_date=DATE), _HTTP_RESPONSE
)
PAGE_REPLY = columns(columns(reply_id=LONG), PAGE, _HTTP_RESPONSE)
API_RESPONSE = columns(
    answer_id=LONG,
    feed_id=LONG,
    page_number=INT,
    valid_from=TIMESTAMP,
    http_status=INT,
    reply_body=TEXT,
)

RUN_START = columns(
    job_id=LONG, feed_id=LONG, job_date=DATE, total_pages=INT, created_at=TIMESTAMP
)
PAGE_REPORT = columns(
    event_id=LONG,
    feed_id=LONG,
    job_date=DATE,
    page_number=INT,
    status=TEXT,
    event_time=TIMESTAMP,
)
READY_MESSAGE = columns(
    job_id=LONG, feed_id=LONG, job_date=DATE, total_pages=INT, fired_at=TIMESTAMP
)
COMPLETED, FAILED = "completed", "failed"

EXTRACT_REQUEST = columns(
    message_id=LONG, feed_id=LONG, published_at=TIMESTAMP, payload=TEXT
)
LOAD_TRIGGER = columns(message_id=LONG, published_at=TIMESTAMP, payload=TEXT)
