"""Explicit schemas of the stored tables.

Every reader passes one of these to ``spark.read.schema(...)`` so no job
depends on schema inference, and a missing column fails at read time.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _parse(spec: str) -> StructType:
    """Build a StructType from ``name type, name type, ...`` text."""
    kinds = {
        "string": StringType(),
        "bigint": LongType(),
        "int": IntegerType(),
        "double": DoubleType(),
        "boolean": BooleanType(),
        "timestamp": TimestampType(),
        "array<string>": ArrayType(StringType()),
        "decimal(2,1)": DecimalType(2, 1),
        "decimal(10,8)": DecimalType(10, 8),
        "decimal(11,8)": DecimalType(11, 8),
    }
    fields = []
    depth = 0
    token = ""
    parts = []
    for ch in spec:
        if ch == "<" or ch == "(":
            depth += 1
        elif ch == ">" or ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(token)
            token = ""
        else:
            token += ch
    parts.append(token)
    for part in parts:
        name, kind = part.strip().split(" ", 1)
        fields.append(StructField(name, kinds[kind.strip()], True))
    return StructType(fields)


CAPTURES = _parse(
    "capture_id bigint, run_id string, url string, full_path string, page_number int, "
    "http_status int, body string, fetched_at timestamp"
)

RUN_LOGS = _parse(
    "id string, city_path string, city_name string, state_name string, status string, "
    "restaurants_found int, pages_scraped int, error_message string, started_at timestamp, "
    "completed_at timestamp, duration_seconds int, workflow_id string, created_at timestamp"
)

STATUS_EVENTS = _parse(
    "event_id bigint, full_path string, new_status string, error_msg string, ts timestamp"
)

CITY_QUEUE = _parse(
    "id string, state string, city string, entries int, full_path string, url string, "
    "trigger_status string, last_scraped timestamp, scrape_priority string, "
    "error_message string, retry_count int, created_at timestamp, updated_at timestamp"
)

VENUES = _parse(
    "id string, venue_id string, name string, type string, rating decimal(2,1), "
    "review_count int, address string, latitude decimal(10,8), longitude decimal(11,8), "
    "phone string, website string, cuisine_tags array<string>, price_range string, "
    "features array<string>, city_path string, city_name string, state_name string, "
    "country_code string, scraped_at timestamp, page_number int, created_at timestamp, "
    "updated_at timestamp"
)

RUN_OUTPUTS = _parse("run_id string, full_path string, stdout string, emitted_at timestamp")

INDEX_PAGES = _parse("page_id bigint, url string, body string, fetched_at timestamp")

DETAIL_PAGES = _parse(
    "page_id bigint, venue_id string, url string, body string, fetched_at timestamp"
)

LISTING_PAGES = _parse(
    "page_id bigint, full_path string, url string, page_number int, body string, fetched_at timestamp"
)

CITY_CONFIGS = _parse("config_id bigint, name string, doc string, loaded_at timestamp")

TABLES: dict[str, StructType] = {
    "captures": CAPTURES,
    "run_logs": RUN_LOGS,
    "status_events": STATUS_EVENTS,
    "city_queue": CITY_QUEUE,
    "venues": VENUES,
    "run_outputs": RUN_OUTPUTS,
    "index_pages": INDEX_PAGES,
    "detail_pages": DETAIL_PAGES,
    "listing_pages": LISTING_PAGES,
    "venue_pages": DETAIL_PAGES,
    "recrawls": CAPTURES,
    "city_configs": CITY_CONFIGS,
}

VENUE_TYPES = ("vegan", "vegetarian", "veg-options", "veg-friendly")
QUEUE_STATUSES = ("pending", "running", "completed", "error", "skip")
PRIORITIES = ("high", "medium", "low")
LOG_STATUSES = ("started", "completed", "error")
PRICE_RANGES = ("$", "$$", "$$$", "$$$$")
