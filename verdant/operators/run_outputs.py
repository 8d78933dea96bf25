"""Command-line run outputs: unpack the JSON result printed after optional log lines.

The JSON object starts at the first line beginning with ``{``; everything is
read with VARIANT functions, so malformed output yields a flagged row
instead of a failed job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.fields import json_document
from verdant.operators.queue import attach_city

_DOC = r"(?s)(?:^|\n)(\{.*)$"


def document(stdout: Column) -> Column:
    """Parsed VARIANT of the JSON result in a run's stdout, NULL if it does not parse."""
    text = F.regexp_extract(stdout, _DOC, 1)
    return json_document(F.when(text != "", text))


def _utc_timestamp(text: Column) -> Column:
    """ISO text as a timestamp; text without a zone is UTC."""
    zoned = F.coalesce(text.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$"), F.lit(False))
    return F.when(zoned, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp")


def parsed_outputs(outputs: DataFrame) -> DataFrame:
    doc = outputs.select("run_id", "full_path", "emitted_at", document(F.col("stdout")).alias("doc"))
    return doc.select(
        "run_id",
        "full_path",
        "emitted_at",
        "doc",
        F.coalesce(F.try_variant_get("doc", "$.success", "boolean"), F.lit(False)).alias("success"),
        F.try_variant_get("doc", "$.summary.pages_scraped", "int").alias("pages_scraped"),
        F.try_variant_get("doc", "$.error", "string").alias("error"),
        F.try_variant_get("doc", "$.restaurants", "array<variant>").alias("restaurants"),
    )


def run_output_load(outputs: DataFrame) -> DataFrame:
    """One row per venue in each run's result (position from 1); one flagged row for
    results that do not parse or list no venues."""
    p = parsed_outputs(outputs)
    with_rows = p.select(
        "run_id", "full_path", F.try_variant_get("doc", "$.success", "boolean").alias("run_success"),
        "pages_scraped", "error", F.col("doc").isNull().alias("parse_error"),
        F.posexplode_outer("restaurants").alias("i", "r"),
    )
    r = F.col("r")

    def get(path: str, kind: str) -> Column:
        return F.try_variant_get(r, path, kind)

    return with_rows.select(
        "run_id",
        "full_path",
        "run_success",
        "pages_scraped",
        "error",
        "parse_error",
        F.when(r.isNotNull(), F.col("i") + 1).cast("int").alias("position"),
        get("$.venue_id", "string").alias("venue_id"),
        get("$.name", "string").alias("name"),
        get("$.type", "string").alias("type"),
        get("$.rating", "double").alias("rating"),
        get("$.review_count", "int").alias("review_count"),
        get("$.price_range", "string").alias("price_range"),
        get("$.cuisine_tags", "array<string>").alias("cuisine_tags"),
        get("$.page_number", "int").alias("page_number"),
        _utc_timestamp(get("$.scraped_at", "string")).alias("scraped_at"),
    )


def route_results(outputs: DataFrame) -> DataFrame:
    """Each run's output as a completed or error status event."""
    p = parsed_outputs(outputs)
    completed = F.col("success")
    return p.select(
        "run_id",
        "full_path",
        F.when(completed, F.lit("completed")).otherwise(F.lit("error")).alias("new_status"),
        F.when(~completed, F.col("error")).alias("error_msg"),
        F.col("emitted_at").alias("ts"),
    )


def log_id(run_id: Column) -> Column:
    """Run-log id: a pure function of the run id, stable across replays."""
    return F.substr(F.sha2(F.concat(F.lit("run-log:"), run_id), 256), F.lit(1), F.lit(32))


def append_run_log(outputs: DataFrame, queue: DataFrame) -> DataFrame:
    """Run-log rows for run outputs: status from the routed event, names from the queue."""
    p = parsed_outputs(outputs)
    events = route_results(outputs).select("run_id", "new_status", "error_msg")
    names = attach_city(outputs, queue).select("run_id", "city", "state")
    done = F.col("new_status") == "completed"
    joined = p.join(events, "run_id").join(names, "run_id", "left")
    return joined.select(
        log_id(F.col("run_id")).alias("id"),
        "run_id",
        F.col("full_path").alias("city_path"),
        F.col("city").alias("city_name"),
        F.col("state").alias("state_name"),
        F.col("new_status").alias("status"),
        F.when(done, F.coalesce(F.size("restaurants"), F.lit(0))).otherwise(F.lit(0)).cast("int").alias(
            "restaurants_found"
        ),
        F.coalesce(F.col("pages_scraped"), F.lit(0)).cast("int").alias("pages_scraped"),
        F.col("error_msg").alias("error_message"),
        F.col("emitted_at").alias("started_at"),
        F.col("emitted_at").alias("completed_at"),
        F.lit(None).cast("int").alias("duration_seconds"),
        F.lit(None).cast("string").alias("workflow_id"),
        F.col("emitted_at").alias("created_at"),
    )


# The routing and run-log rules in SQL: the JSON result starts at the first line beginning with '{'.
ROUTE_RESULTS_SQL = """
WITH d AS (
  SELECT run_id, full_path, emitted_at,
         CASE WHEN json_valid(regexp_extract(stdout, '(?s)(?:^|\\n)(\\{.*)$', 1))
              THEN CAST(regexp_extract(stdout, '(?s)(?:^|\\n)(\\{.*)$', 1) AS JSON) END AS doc
  FROM run_outputs
)
SELECT run_id, full_path,
       CASE WHEN coalesce(json_extract(doc, '$.success') = 'true'::JSON, false) THEN 'completed' ELSE 'error' END
         AS new_status,
       CASE WHEN coalesce(json_extract(doc, '$.success') = 'true'::JSON, false) THEN NULL
            ELSE json_extract_string(doc, '$.error') END AS error_msg,
       emitted_at AS ts
FROM d
"""

APPEND_RUN_LOG_SQL = """
WITH d AS (
  SELECT run_id, full_path, emitted_at,
         CASE WHEN json_valid(regexp_extract(stdout, '(?s)(?:^|\\n)(\\{.*)$', 1))
              THEN CAST(regexp_extract(stdout, '(?s)(?:^|\\n)(\\{.*)$', 1) AS JSON) END AS doc
  FROM run_outputs
), q AS (
  SELECT * FROM city_queue
  QUALIFY row_number() OVER (PARTITION BY full_path ORDER BY updated_at DESC NULLS LAST, id) = 1
), r AS (
  SELECT d.*, coalesce(json_extract(doc, '$.success') = 'true'::JSON, false) AS ok FROM d
)
SELECT r.run_id, r.full_path AS city_path, q.city AS city_name, q.state AS state_name,
       CASE WHEN ok THEN 'completed' ELSE 'error' END AS status,
       CAST(CASE WHEN ok THEN coalesce(json_array_length(json_extract(doc, '$.restaurants')), 0) ELSE 0 END AS INTEGER)
         AS restaurants_found,
       CAST(coalesce(TRY_CAST(json_extract(doc, '$.summary.pages_scraped') AS INTEGER), 0) AS INTEGER) AS pages_scraped,
       CASE WHEN ok THEN NULL ELSE json_extract_string(doc, '$.error') END AS error_message,
       r.emitted_at AS started_at, r.emitted_at AS completed_at
FROM r LEFT JOIN q ON r.full_path = q.full_path
"""

RUN_OUTPUT_LOAD_SQL = """
WITH d AS (
  SELECT run_id, full_path,
         CASE WHEN json_valid(x) THEN CAST(x AS JSON) END AS doc
  FROM (SELECT *, regexp_extract(stdout, '(?s)(?:^|\\n)(\\{.*)$', 1) AS x FROM run_outputs) s
), h AS (
  SELECT run_id, full_path,
         TRY_CAST(json_extract(doc, '$.success') AS BOOLEAN) AS run_success,
         TRY_CAST(json_extract(doc, '$.summary.pages_scraped') AS INTEGER) AS pages_scraped,
         json_extract_string(doc, '$.error') AS error,
         doc IS NULL AS parse_error,
         CASE WHEN json_type(json_extract(doc, '$.restaurants')) = 'ARRAY'
              THEN json_extract(doc, '$.restaurants[*]') END AS items
  FROM d
), e AS (
  SELECT h.*, i.r, i.pos
  FROM h LEFT JOIN LATERAL (SELECT unnest(items) AS r, generate_subscripts(items, 1) AS pos) i ON true
)
SELECT run_id, full_path, run_success, pages_scraped, error, parse_error,
       CAST(pos AS INTEGER) AS position,
       json_extract_string(r, '$.venue_id') AS venue_id,
       json_extract_string(r, '$.name') AS name,
       json_extract_string(r, '$.type') AS type,
       TRY_CAST(json_extract(r, '$.rating') AS DOUBLE) AS rating,
       TRY_CAST(json_extract(r, '$.review_count') AS INTEGER) AS review_count,
       json_extract_string(r, '$.price_range') AS price_range,
       TRY_CAST(json_extract(r, '$.cuisine_tags') AS VARCHAR[]) AS cuisine_tags,
       TRY_CAST(json_extract(r, '$.page_number') AS INTEGER) AS page_number,
       CASE WHEN regexp_matches(json_extract_string(r, '$.scraped_at'), '(Z|[+-][0-9]{2}:?[0-9]{2})$')
            THEN TRY_CAST(json_extract_string(r, '$.scraped_at') AS TIMESTAMPTZ)
            ELSE TRY_CAST(json_extract_string(r, '$.scraped_at') || 'Z' AS TIMESTAMPTZ) END AS scraped_at
FROM e
"""
