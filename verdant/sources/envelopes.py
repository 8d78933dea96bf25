"""Decode stored listing responses into page HTML and a more-pages signal.

The listing endpoint answers with one of several envelope shapes:

* nested  ``{"success": true, "data": {"data": HTML, "paginated": {"next": url|null}}}``
* flat    ``{"data": HTML}`` (no success flag; it is ignored)
* failed  ``{"success": false, ...}``, truncated JSON, an HTML error page, or no body.

Decoding is pure Column work on Spark's VARIANT type: ``try_parse_json``
never throws on bad input, and the type of ``data`` decides the shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.fields import json_document
from verdant.settings import checkpointed

_BLANK = r"(?U)^\s*$"
# Ids of repeated captures that are sent to every task at most (8 MB).
REPEATED_IDS = 1_000_000


def _kind(v: Column) -> Column:
    """Upper-case VARIANT type name (``OBJECT<...>``, ``STRING``, ``BOOLEAN``, ``VOID``, ...)."""
    return F.schema_of_variant(v)


def _parsed(captures: DataFrame) -> DataFrame:
    """Parse each body once; later projections read the VARIANT columns."""
    v = json_document(F.col("body"))
    return captures.withColumn("_v", v).select(
        "*",
        F.try_variant_get(F.col("_v"), "$.data", "variant").alias("_data"),
        F.try_variant_get(F.col("_v"), "$.success", "variant").alias("_success"),
    ).select("*", _kind(F.col("_data")).alias("_data_kind"), _kind(F.col("_success")).alias("_success_kind"))


def _envelope_columns(df: DataFrame) -> DataFrame:
    """html, has_next and error of each parsed body.

    Checks, first failure wins: non-200 status or no body -> ``http``; not
    JSON -> ``invalid_json``; nested form whose success is not true ->
    ``unsuccessful``; no ``data`` member -> ``unsuccessful`` when success is
    false, else ``empty_html``; blank HTML -> ``empty_html``.
    """
    body, status, v = F.col("body"), F.col("http_status"), F.col("_v")
    data, data_kind = F.col("_data"), F.col("_data_kind")
    success, success_kind = F.col("_success"), F.col("_success_kind")
    nested = F.coalesce(data_kind.startswith("OBJECT"), F.lit(False))
    flat = F.coalesce(data_kind == "STRING", F.lit(False))
    success_bool = F.when(success_kind == "BOOLEAN", F.try_variant_get(success, "$", "boolean"))
    success_true = F.coalesce(success_bool, F.lit(False))
    success_false = F.coalesce(~success_bool, F.lit(False))
    no_data = data.isNull() | F.coalesce(data_kind == "VOID", F.lit(False))
    staged = df.select(
        "*",
        nested.alias("_nested"),
        F.when(nested, F.try_variant_get(data, "$.data", "string"))
        .when(flat, F.try_variant_get(data, "$", "string"))
        .alias("_html"),
        F.try_variant_get(data, "$.paginated.next", "variant").alias("_next"),
        success_true.alias("_ok"),
        success_false.alias("_failed"),
        no_data.alias("_no_data"),
    )
    html, nxt, is_nested = F.col("_html"), F.col("_next"), F.col("_nested")
    error = (
        F.when(status.isNull() | (status != 200) | body.isNull(), F.lit("http"))
        .when(v.isNull(), F.lit("invalid_json"))
        .when(is_nested & ~F.col("_ok"), F.lit("unsuccessful"))
        .when(F.col("_no_data"), F.when(F.col("_failed"), F.lit("unsuccessful")).otherwise(F.lit("empty_html")))
        .when(html.isNull() | html.rlike(_BLANK), F.lit("empty_html"))
    )
    has_next = F.when(is_nested, F.coalesce(nxt.isNotNull() & ~F.is_variant_null(nxt), F.lit(False)))
    with_error = staged.withColumn("error", error)
    ok = F.col("error").isNull()
    return with_error.withColumn("html", F.when(ok, html)).withColumn("has_next", F.when(ok, has_next))


def decode_envelopes(captures: DataFrame) -> DataFrame:
    """One decoded row per stored response (copies are kept; see ``distinct_captures``).

    Columns: capture_id, run_id, full_path, page_number, fetched_at, html,
    has_next, error.  Narrow: no shuffle.
    """
    decoded = _envelope_columns(_parsed(captures))
    return decoded.select(
        "capture_id", "run_id", "full_path", "page_number", "fetched_at", "html", "has_next", "error"
    )


def distinct_captures(captures: DataFrame) -> DataFrame:
    """One row per capture_id: repeated deliveries of a capture are identical rows.

    The ids alone tell which captures were delivered again, so only those are
    shuffled with their bodies; all others stay in the tasks that scan them.
    Runs that count at once.  With more than ``REPEATED_IDS`` repeated ids,
    which would be too many to send to every task, all rows are shuffled.
    """
    repeated = checkpointed(captures.groupBy(F.col("capture_id").alias("_repeated")).count().where("count > 1").select("_repeated"))
    found = repeated.count()
    if not found:
        return captures
    if found > REPEATED_IDS:
        return captures.dropDuplicates(["capture_id"])
    same = F.col("capture_id").eqNullSafe(F.col("_repeated"))
    once = captures.join(F.broadcast(repeated), same, "left_anti")
    return once.unionByName(captures.join(F.broadcast(repeated), same, "left_semi").dropDuplicates(["capture_id"]))


# The decoding rules in SQL, for checking this module's result with another engine.
DECODE_ENVELOPES_SQL = """
WITH c AS (
  SELECT DISTINCT ON (capture_id) * FROM captures ORDER BY capture_id
), p AS (
  SELECT *, (http_status IS NULL OR http_status <> 200 OR body IS NULL) AS bad_http,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM c
), q AS (
  SELECT *, json_type(j, '$.data') AS dt, json_type(j, '$.success') AS st, json_extract(j, '$.success') AS sv
  FROM p
), r AS (
  SELECT *,
         CASE WHEN dt = 'OBJECT' THEN CASE WHEN json_type(j, '$.data.data') = 'VARCHAR'
                                           THEN json_extract_string(j, '$.data.data') END
              WHEN dt = 'VARCHAR' THEN json_extract_string(j, '$.data') END AS h,
         coalesce(st = 'BOOLEAN' AND sv = 'true'::JSON, false) AS ok,
         coalesce(st = 'BOOLEAN' AND sv = 'false'::JSON, false) AS failed
  FROM q
), t AS (
  SELECT *,
         CASE WHEN bad_http THEN 'http'
              WHEN j IS NULL THEN 'invalid_json'
              WHEN dt = 'OBJECT' AND NOT ok THEN 'unsuccessful'
              WHEN dt IS NULL OR dt = 'NULL' THEN CASE WHEN failed THEN 'unsuccessful' ELSE 'empty_html' END
              WHEN h IS NULL OR regexp_matches(h, '^\\s*$') THEN 'empty_html' END AS err
  FROM r
)
SELECT capture_id, run_id, full_path, page_number, fetched_at,
       CASE WHEN err IS NULL THEN h END AS html,
       CASE WHEN err IS NULL AND dt = 'OBJECT'
            THEN coalesce(json_type(j, '$.data.paginated.next') <> 'NULL', false) END AS has_next,
       err AS error
FROM t
"""
