"""Work-queue jobs: priorities, due cities, scheduling order, status changes.

The queue holds one row per city.  Jobs that fold event or run histories
into it aggregate the history per city path first (partial aggregation
absorbs a hot city) and then join one summary row per path to the queue.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.fields import path_parts, priority, title_case
from verdant.functions.ranking import global_rank, with_single_row
from verdant.schemas import PRIORITIES, QUEUE_STATUSES
from verdant.settings import AS_OF, SITE, ts_lit

DUE_AFTER = timedelta(hours=24)


def queue_priority(queue: DataFrame) -> DataFrame:
    """Priority recomputed from listing entries next to the stored one."""
    computed = priority(F.col("entries"))
    return queue.select(
        "id",
        "full_path",
        "entries",
        F.col("scrape_priority").alias("stored_priority"),
        computed.alias("computed_priority"),
        F.coalesce(F.col("scrape_priority") == computed, F.lit(False)).alias("matches"),
    )


QUEUE_PRIORITY_SQL = """
SELECT id, full_path, entries, scrape_priority AS stored_priority,
       CASE WHEN entries >= 500 THEN 'high' WHEN entries >= 100 THEN 'medium'
            WHEN entries IS NOT NULL THEN 'low' END AS computed_priority,
       coalesce(scrape_priority = CASE WHEN entries >= 500 THEN 'high' WHEN entries >= 100 THEN 'medium'
            WHEN entries IS NOT NULL THEN 'low' END, false) AS matches
FROM city_queue
"""


def city_thresholds(queue: DataFrame) -> DataFrame:
    """Minimum review count and venue cap per queued city from its listing entries."""
    e = F.col("entries")
    min_reviews = F.when(e < 30, 2).when(e > 200, 8).when(e.isNotNull(), 5)
    cap = F.when(e < 30, F.least(e, F.lit(20))).when(e > 200, 100).when(e.isNotNull(), 50)
    reason = (
        F.when(e < 30, F.format_string("small city (%d listings): lenient review floor, cap %d", e, cap))
        .when(e > 200, F.format_string("large city (%d listings): strict review floor, cap 100", e))
        .when(e.isNotNull(), F.format_string("medium city (%d listings): default thresholds", e))
    )
    return queue.select(
        "id",
        "full_path",
        "entries",
        min_reviews.cast("int").alias("min_reviews"),
        cap.cast("int").alias("venue_cap"),
        reason.alias("reason"),
    )


CITY_THRESHOLDS_SQL = """
SELECT id, full_path, entries,
       CAST(CASE WHEN entries < 30 THEN 2 WHEN entries > 200 THEN 8 WHEN entries IS NOT NULL THEN 5 END AS INTEGER) AS min_reviews,
       CAST(CASE WHEN entries < 30 THEN least(entries, 20) WHEN entries > 200 THEN 100
                 WHEN entries IS NOT NULL THEN 50 END AS INTEGER) AS venue_cap
FROM city_queue
"""


MAX_PAGES = 20


def page_count(entries: Column) -> Column:
    return F.least(F.lit(MAX_PAGES), F.greatest(F.lit(1), F.ceil(entries / 10))).cast("int")


def plan_requests(queue: DataFrame, site: str = SITE, filters: dict[str, str] | None = None) -> DataFrame:
    """Listing request URLs for every queued city and page up to the page cap.

    ``filters`` adds listing filters as query parameters (already URL-encoded
    names and values), after the page parameter.
    """
    cities = queue.filter(F.col("full_path").contains("/"))
    pages = cities.select(
        "id", "full_path", F.explode(F.sequence(F.lit(1), page_count(F.col("entries")))).alias("page")
    )
    base = f"{site}/ajax/views/city/venues/"
    params = F.array_compact(
        F.array(
            F.when(F.col("page") > 1, F.concat(F.lit("page="), F.col("page").cast("string"))),
            *[F.lit(f"{k}={v}") for k, v in (filters or {}).items()],
        )
    )
    suffix = F.when(F.size(params) > 0, F.concat(F.lit("?"), F.array_join(params, "&"))).otherwise(F.lit(""))
    return pages.select(
        "id",
        "full_path",
        F.col("page").cast("int").alias("page"),
        F.concat(F.lit(base), F.col("full_path"), suffix).alias("url_plain"),
        F.concat(F.lit(base), F.replace(F.col("full_path"), F.lit("/"), F.lit("%7C")), suffix).alias("url_encoded"),
    )


PLAN_REQUESTS_SQL = """
SELECT id, full_path, CAST(p AS INTEGER) AS page,
       'https://listings.example/ajax/views/city/venues/' || full_path || CASE WHEN p > 1 THEN '?page=' || p ELSE '' END AS url_plain,
       'https://listings.example/ajax/views/city/venues/' || replace(full_path, '/', '%7C') || CASE WHEN p > 1 THEN '?page=' || p ELSE '' END AS url_encoded
FROM city_queue, range(1, CAST(least(20, greatest(1, ceil(entries / 10.0))) AS BIGINT) + 1) t(p)
WHERE contains(full_path, '/')
"""


def venue_location(queue: DataFrame) -> DataFrame:
    """City, state and country names from each queue row's URL path, title and raw forms."""
    path = F.regexp_replace(F.coalesce(F.try_parse_url(F.col("url"), F.lit("PATH")), F.lit("")), r"^/+|/+$", "")
    parts = path_parts(path)
    n = F.size(parts)
    last = F.when(n >= 1, F.element_at(parts, -1))
    second_last = F.when(n >= 2, F.element_at(parts, -2))
    return queue.select(
        "id",
        path.alias("path"),
        title_case(last).alias("city_title"),
        title_case(second_last).alias("state_title"),
        F.try_element_at(parts, F.lit(2)).alias("country"),
        F.try_element_at(parts, F.lit(3)).alias("state"),
        last.alias("city"),
    )


def validate_queue(queue: DataFrame) -> DataFrame:
    """Reasons each queue row breaks the queue table's rules; valid when none.

    Repeated paths are found with a partially aggregated count per path joined
    back, so a path repeated in a large share of rows never lands in one task.
    """
    repeated = queue.filter(F.col("full_path").isNotNull()).groupBy("full_path").agg(
        (F.count("*") > 1).alias("_repeated")
    )
    queue = queue.join(repeated, "full_path", "left")
    checks = [
        F.when(F.col("state").isNull(), F.lit("null_state")),
        F.when(F.col("city").isNull(), F.lit("null_city")),
        F.when(F.col("entries").isNull(), F.lit("null_entries")),
        F.when(F.col("full_path").isNull(), F.lit("null_full_path")),
        F.when(F.col("url").isNull(), F.lit("null_url")),
        F.when(~F.coalesce(F.col("trigger_status").isin(*QUEUE_STATUSES), F.lit(False)), F.lit("bad_status")),
        F.when(~F.coalesce(F.col("scrape_priority").isin(*PRIORITIES), F.lit(False)), F.lit("bad_priority")),
        F.when(F.coalesce(F.col("_repeated"), F.lit(False)), F.lit("duplicate_full_path")),
    ]
    reasons = F.array_compact(F.array(*checks))
    return queue.select("id", "full_path", reasons.alias("reasons")).withColumn(
        "valid", F.size("reasons") == 0
    )


def search_cities(queue: DataFrame, pattern: str, mode: str = "regex") -> DataFrame:
    """Queue rows whose city matches a pattern, ignoring case; NULL city never matches."""
    city = F.col("city")
    if mode == "regex":
        hit = city.rlike("(?iu)" + pattern)
    elif mode == "substring":
        hit = F.lower(city).contains(pattern.lower())
    else:
        raise ValueError(f"unknown search mode {mode!r}")
    return queue.filter(F.coalesce(hit, F.lit(False))).select(
        "id", "state", "city", "full_path", "entries", "trigger_status"
    )


def due_cities(queue: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Pending rows never scraped or last scraped more than 24 hours before ``as_of``."""
    cutoff = ts_lit(as_of - DUE_AFTER)
    due = (F.col("trigger_status") == "pending") & (
        F.col("last_scraped").isNull() | (F.col("last_scraped") < cutoff)
    )
    return queue.filter(due).select(
        "id", "state", "city", "entries", "full_path", "url", "scrape_priority", "last_scraped", "created_at"
    )


DUE_CITIES_SQL = """
SELECT id, state, city, entries, full_path, url, scrape_priority, last_scraped, created_at
FROM city_queue
WHERE trigger_status = 'pending'
  AND (last_scraped IS NULL OR last_scraped < TIMESTAMPTZ '2024-01-30 00:00:00+00')
"""


def list_errors(queue: DataFrame) -> DataFrame:
    """Rows that carry an error message or are in error status."""
    return queue.filter(F.col("error_message").isNotNull() | (F.col("trigger_status") == "error")).select(
        "id", "full_path", "city", "state", "trigger_status", "error_message", "retry_count", "last_scraped"
    )


LIST_ERRORS_SQL = """
SELECT id, full_path, city, state, trigger_status, error_message, retry_count, last_scraped
FROM city_queue WHERE error_message IS NOT NULL OR trigger_status = 'error'
"""


def _schedule_order() -> list[Column]:
    rank = (
        F.when(F.col("scrape_priority") == "high", 0)
        .when(F.col("scrape_priority") == "medium", 1)
        .when(F.col("scrape_priority") == "low", 2)
        .otherwise(3)
    )
    return [rank, F.col("entries").desc_nulls_last(), F.col("created_at").asc_nulls_last(), F.col("id")]


def next_cities(queue: DataFrame, k: int = 1, as_of: datetime = AS_OF) -> DataFrame:
    """The next k due cities: priority, then most listings, then oldest, then id.

    ``orderBy().limit(k)`` plans as a top-k (``TakeOrderedAndProject``): each
    task keeps k rows, so nothing but k rows per task reaches the final merge.
    """
    due = due_cities(queue, as_of).orderBy(*_schedule_order()).limit(k)
    w = Window.orderBy(*_schedule_order())
    return due.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "id", "state", "city", "entries", "full_path", "url", "scrape_priority",
    )


SCHEDULE_ORDER_SQL = (
    "CASE scrape_priority WHEN 'high' THEN 0 WHEN 'medium' THEN 1 WHEN 'low' THEN 2 ELSE 3 END, "
    "entries DESC NULLS LAST, created_at ASC NULLS LAST, id"
)

NEXT_CITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {SCHEDULE_ORDER_SQL}) AS INTEGER) AS rank,
       id, state, city, entries, full_path, url, scrape_priority
FROM ({DUE_CITIES_SQL}) due
QUALIFY rank <= 1
"""


def assign_batches(queue: DataFrame, n: int = 100, as_of: datetime = AS_OF) -> DataFrame:
    """Number due cities in scheduling order and cut them into batches of ``n``.

    The rank comes from a distributed sort (``global_rank``), not from a
    window without partitions, so no single task sees every due city.
    """
    due = due_cities(queue, as_of)
    ranked = global_rank(due, _schedule_order()).select("id", "full_path", "rank")
    return ranked.withColumn("batch", (F.floor((F.col("rank") - 1) / n) + 1).cast("int"))


ASSIGN_BATCHES_SQL = f"""
SELECT id, full_path, CAST(rank AS INTEGER) AS rank, CAST((rank - 1) // 100 + 1 AS INTEGER) AS batch
FROM (SELECT id, full_path, row_number() OVER (ORDER BY {SCHEDULE_ORDER_SQL}) AS rank
      FROM ({DUE_CITIES_SQL}) due) t
"""


def queue_distribution(queue: DataFrame) -> DataFrame:
    """Row counts by status and by priority, computed in one pass with grouping sets."""
    grouped = queue.groupingSets(
        [[F.col("trigger_status")], [F.col("scrape_priority")]], "trigger_status", "scrape_priority"
    ).agg(F.grouping_id().alias("gid"), F.count("*").alias("count"))
    by_status = F.col("gid") == 1
    return grouped.select(
        F.when(by_status, F.lit("status")).otherwise(F.lit("priority")).alias("dimension"),
        F.when(by_status, F.col("trigger_status")).otherwise(F.col("scrape_priority")).alias("value"),
        F.col("count").cast("bigint").alias("count"),
    )


QUEUE_DISTRIBUTION_SQL = """
SELECT 'status' AS dimension, trigger_status AS value, count(*) AS count FROM city_queue GROUP BY trigger_status
UNION ALL
SELECT 'priority', scrape_priority, count(*) FROM city_queue GROUP BY scrape_priority
"""


def status_share(queue: DataFrame) -> DataFrame:
    """Count and percentage (2 places, halves away from zero) per status."""
    counts = queue.groupBy("trigger_status").agg(F.count("*").alias("count"))
    total = queue.agg(F.count("*").alias("_total"))
    # count * 100 / total rounded half up to 2 places, in exact integer arithmetic
    hundredths = F.expr("(count * 20000 + _total) div (2 * _total)")
    pct = (hundredths.cast("decimal(20,0)") / 100).cast("decimal(10,2)")
    return with_single_row(counts, total).select("trigger_status", "count", pct.alias("percentage"))


STATUS_SHARE_SQL = """
SELECT trigger_status, count(*) AS count,
       CAST(round(count(*) * 100.0 / sum(count(*)) OVER (), 2) AS DECIMAL(10,2)) AS percentage
FROM city_queue GROUP BY trigger_status
"""


def queue_progress(queue: DataFrame) -> DataFrame:
    """Cities and summed listing entries per status."""
    return queue.groupBy("trigger_status").agg(
        F.count("*").alias("cities"), F.sum("entries").cast("bigint").alias("entries")
    )


QUEUE_PROGRESS_SQL = """
SELECT trigger_status, count(*) AS cities, CAST(sum(entries) AS BIGINT) AS entries
FROM city_queue GROUP BY trigger_status
"""


def error_histogram(queue: DataFrame) -> DataFrame:
    """Errored cities per error message, most frequent first."""
    counts = queue.filter(F.col("trigger_status") == "error").groupBy("error_message").agg(
        F.count("*").alias("error_count")
    )
    ranked = global_rank(counts, [F.col("error_count").desc(), F.col("error_message").asc_nulls_last()])
    return ranked.select("rank", "error_message", "error_count")


ERROR_HISTOGRAM_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, error_message ASC NULLS LAST) AS INTEGER) AS rank,
       error_message, count(*) AS error_count
FROM city_queue WHERE trigger_status = 'error' GROUP BY error_message
"""


def trigger_cities(
    queue: DataFrame, patterns: list[str], status: str = "pending", exact: bool = False
) -> DataFrame:
    """Set ``status`` and zero retries where any pattern is found in the city, ignoring case
    (``exact``: where the city equals a given name, case-sensitive).

    Patterns are known when the plan is built, so each is one ``rlike`` in
    the projection: no join, no shuffle.  ``matches`` counts patterns per row.
    """
    if exact:
        hits = [F.coalesce(F.col("city") == p, F.lit(False)).cast("int") for p in patterns]
    else:
        hits = [F.coalesce(F.col("city").rlike("(?iu)" + p), F.lit(False)).cast("int") for p in patterns]
    matches = sum(hits[1:], hits[0]) if hits else F.lit(0)
    return queue.select("id", "city", "trigger_status", "retry_count", matches.cast("int").alias("matches")).select(
        "id",
        "city",
        "matches",
        F.when(F.col("matches") > 0, F.lit(status)).otherwise(F.col("trigger_status")).alias("trigger_status"),
        F.when(F.col("matches") > 0, F.lit(0)).otherwise(F.col("retry_count")).cast("int").alias("retry_count"),
    )


def reset_status(queue: DataFrame, from_status: str, to_status: str = "ready") -> DataFrame:
    """Move every row in ``from_status`` to ``to_status`` and clear its error."""
    hit = F.coalesce(F.col("trigger_status") == from_status, F.lit(False))
    return queue.select(
        "id",
        F.when(hit, F.lit(to_status)).otherwise(F.col("trigger_status")).alias("trigger_status"),
        F.when(hit, F.lit(None).cast("string")).otherwise(F.col("error_message")).alias("error_message"),
        "retry_count",
        hit.alias("changed"),
    )


RESET_STATUS_SQL = """
SELECT id, CASE WHEN trigger_status = 'error' THEN 'ready' ELSE trigger_status END AS trigger_status,
       CASE WHEN trigger_status = 'error' THEN NULL ELSE error_message END AS error_message,
       retry_count, coalesce(trigger_status = 'error', false) AS changed
FROM city_queue
"""


def valid_status_events(events: DataFrame) -> DataFrame:
    """Events whose status is exactly one of the queue statuses (others do nothing)."""
    return events.filter(F.col("new_status").isin(*QUEUE_STATUSES))


def status_aggregates(events: DataFrame) -> DataFrame:
    """Per path: the fold of its (deduplicated, valid) events, as algebraic aggregates.

    The fold depends on order only through "last" values, so it is
    ``max_by`` over (ts, event_id) plus counts; partial aggregation absorbs
    a hot city, and the result does not depend on arrival order.  The same
    aggregates run as a streaming state.
    """
    order = F.struct("ts", "event_id")
    return events.groupBy("full_path").agg(
        F.max_by("new_status", order).alias("_status"),
        F.max("ts").alias("_updated"),
        F.max_by("error_msg", F.when(F.col("error_msg").isNotNull(), order)).alias("_error"),
        F.count_if(F.col("new_status") == "error").alias("_errors"),
        F.max(F.when(F.col("new_status") == "completed", F.col("ts"))).alias("_completed"),
        F.count("*").alias("_applied"),
    )


def fold_status_into_queue(queue: DataFrame, per_path: DataFrame) -> DataFrame:
    """Apply per-path status aggregates to every queue row with that exact path."""
    joined = queue.join(per_path, "full_path", "left")
    applied = F.col("_applied").isNotNull()
    return joined.select(
        "id",
        "full_path",
        F.when(applied, F.col("_status")).otherwise(F.col("trigger_status")).alias("trigger_status"),
        F.coalesce(F.col("_error"), F.col("error_message")).alias("error_message"),
        (F.col("retry_count") + F.coalesce(F.col("_errors"), F.lit(0))).cast("int").alias("retry_count"),
        F.coalesce(F.col("_completed"), F.col("last_scraped")).alias("last_scraped"),
        F.when(applied, F.col("_updated")).otherwise(F.col("updated_at")).alias("updated_at"),
        F.coalesce(F.col("_applied"), F.lit(0)).cast("bigint").alias("events_applied"),
    )


def apply_status_events(events: DataFrame, queue: DataFrame) -> DataFrame:
    """Fold status events into the queue as the status-update routine would, in (ts, event_id) order.

    Redelivered events (same event_id) count once.
    """
    per_path = status_aggregates(valid_status_events(events.dropDuplicates(["event_id"])))
    return fold_status_into_queue(queue, per_path)


APPLY_STATUS_EVENTS_SQL = """
WITH ev AS (
  SELECT DISTINCT event_id, full_path, new_status, error_msg, ts FROM status_events
  WHERE new_status IN ('pending', 'running', 'completed', 'error', 'skip')
), agg AS (
  SELECT full_path,
         arg_max(new_status, (ts, event_id)) AS s,
         max(ts) AS u,
         arg_max(error_msg, (ts, event_id)) FILTER (WHERE error_msg IS NOT NULL) AS e,
         count(*) FILTER (WHERE new_status = 'error') AS errs,
         max(ts) FILTER (WHERE new_status = 'completed') AS c,
         count(*) AS n
  FROM ev GROUP BY full_path
)
SELECT q.id, q.full_path, coalesce(a.s, q.trigger_status) AS trigger_status,
       coalesce(a.e, q.error_message) AS error_message,
       CAST(q.retry_count + coalesce(a.errs, 0) AS INTEGER) AS retry_count,
       coalesce(a.c, q.last_scraped) AS last_scraped,
       CASE WHEN a.n IS NOT NULL THEN a.u ELSE q.updated_at END AS updated_at,
       CAST(coalesce(a.n, 0) AS BIGINT) AS events_applied
FROM city_queue q LEFT JOIN agg a ON q.full_path = a.full_path
"""


def apply_run_results(logs: DataFrame, queue: DataFrame) -> DataFrame:
    """Fold finished runs into the file-form queue in (finish time, id) order.

    The last result sets status, scrape time, venues found and error.  Retries
    restart at 0 on each success, so they equal the errors after the last
    success, or the stored count plus all errors when there was none.  Two
    algebraic aggregations per path, no per-path sort of the history.
    """
    results = logs.filter(F.col("status").isin("completed", "error")).select(
        F.col("city_path").alias("full_path"),
        "id",
        "status",
        "restaurants_found",
        "error_message",
        F.coalesce("completed_at", "started_at").alias("t"),
    )
    key = F.struct("t", "id")
    ok = F.col("status") == "completed"
    last = results.groupBy("full_path").agg(
        F.max_by(F.struct("status", "t", "restaurants_found", "error_message"), key).alias("_last"),
        F.max(F.when(ok, key)).alias("_last_ok"),
        F.count_if(~ok).alias("_errors"),
    )
    after = (
        results.join(last.select("full_path", "_last_ok"), "full_path")
        .filter((F.col("status") == "error") & (key > F.col("_last_ok")))
        .groupBy("full_path")
        .agg(F.count("*").alias("_errors_after"))
    )
    summary = last.join(after, "full_path", "left")
    joined = queue.join(summary, "full_path", "left")
    has = F.col("_last").isNotNull()
    lst = F.col("_last")
    success = lst["status"] == "completed"
    retries = F.when(F.col("_last_ok").isNotNull(), F.coalesce(F.col("_errors_after"), F.lit(0))).otherwise(
        F.coalesce(F.col("retry_count"), F.lit(0)) + F.col("_errors")
    )
    return joined.select(
        "id",
        "full_path",
        F.when(has, lst["status"]).otherwise(F.col("trigger_status")).alias("trigger_status"),
        F.when(has, lst["t"]).otherwise(F.col("last_scraped")).alias("last_scraped"),
        F.when(has, F.when(success, lst["restaurants_found"]).otherwise(F.lit(0))).cast("int").alias("restaurants_found"),
        F.when(has, F.when(success, F.lit(None).cast("string")).otherwise(lst["error_message"]))
        .otherwise(F.col("error_message"))
        .alias("last_error"),
        F.when(has, retries).otherwise(F.col("retry_count")).cast("int").alias("retry_count"),
    )


APPLY_RUN_RESULTS_SQL = """
WITH r AS (
  SELECT city_path AS full_path, id, status, restaurants_found, error_message,
         coalesce(completed_at, started_at) AS t
  FROM run_logs WHERE status IN ('completed', 'error')
), a AS (
  SELECT full_path,
         arg_max({'s': status, 'rf': restaurants_found, 'em': error_message}, (t, id)) AS last_row,
         max(t) AS lt,
         max((t, id)) FILTER (WHERE status = 'completed') AS last_ok,
         count(*) FILTER (WHERE status = 'error') AS errs
  FROM r GROUP BY full_path
), b AS (
  SELECT r.full_path, count(*) AS after_errs FROM r JOIN a USING (full_path)
  WHERE r.status = 'error' AND (r.t, r.id) > a.last_ok GROUP BY r.full_path
)
SELECT q.id, q.full_path,
       coalesce(a.last_row.s, q.trigger_status) AS trigger_status,
       CASE WHEN a.lt IS NOT NULL THEN a.lt ELSE q.last_scraped END AS last_scraped,
       CAST(CASE WHEN a.lt IS NULL THEN NULL WHEN a.last_row.s = 'completed' THEN a.last_row.rf ELSE 0 END AS INTEGER)
         AS restaurants_found,
       CASE WHEN a.lt IS NULL THEN q.error_message WHEN a.last_row.s = 'completed' THEN NULL ELSE a.last_row.em END
         AS last_error,
       CAST(CASE WHEN a.lt IS NULL THEN q.retry_count
                 WHEN a.last_ok IS NOT NULL THEN coalesce(b.after_errs, 0)
                 ELSE coalesce(q.retry_count, 0) + a.errs END AS INTEGER) AS retry_count
FROM city_queue q LEFT JOIN a ON q.full_path = a.full_path LEFT JOIN b ON q.full_path = b.full_path
"""


def latest_queue_row(queue: DataFrame) -> DataFrame:
    """One queue row per full_path: latest updated_at (NULL last), then smallest id.

    A partially aggregated ``min_by`` rather than a window, so repeated paths
    are reduced on the map side.
    """
    others = [c for c in queue.columns if c != "full_path"]
    order = F.struct(F.col("updated_at").isNull(), -F.unix_micros(F.col("updated_at")), F.col("id"))
    best = queue.groupBy("full_path").agg(F.min_by(F.struct(*others), order).alias("_r"))
    return best.select("full_path", *[F.col(f"_r.{c}").alias(c) for c in others]).select(*queue.columns)


def attach_city(outputs: DataFrame, queue: DataFrame) -> DataFrame:
    """City, state, URL and queue id from the queue for each run output, by path."""
    q = latest_queue_row(queue).select(
        "full_path", F.col("id").alias("queue_id"), "city", "state", "url"
    )
    return outputs.select("run_id", "full_path").join(q, "full_path", "left").select(
        "run_id", "full_path", "queue_id", "city", "state", "url"
    )


ATTACH_CITY_SQL = """
WITH q AS (
  SELECT * FROM city_queue
  QUALIFY row_number() OVER (PARTITION BY full_path ORDER BY updated_at DESC NULLS LAST, id) = 1
)
SELECT o.run_id, o.full_path, q.id AS queue_id, q.city, q.state, q.url
FROM run_outputs o LEFT JOIN q ON o.full_path = q.full_path
"""


SEARCH_CITIES_SQL = """
SELECT id, state, city, full_path, entries, trigger_status
FROM city_queue WHERE coalesce(regexp_matches(city, '(?i)lake'), false)
"""

TRIGGER_CITIES_SQL = """
WITH m AS (
  SELECT *, CAST(coalesce(regexp_matches(city, '(?i)^north '), false) AS INTEGER)
          + CAST(coalesce(regexp_matches(city, '(?i)lake'), false) AS INTEGER) AS matches
  FROM city_queue
)
SELECT id, city, CAST(matches AS INTEGER) AS matches,
       CASE WHEN matches > 0 THEN 'pending' ELSE trigger_status END AS trigger_status,
       CAST(CASE WHEN matches > 0 THEN 0 ELSE retry_count END AS INTEGER) AS retry_count
FROM m
"""

VALIDATE_QUEUE_SQL = """
SELECT id, full_path,
       list_filter([
         CASE WHEN state IS NULL THEN 'null_state' END,
         CASE WHEN city IS NULL THEN 'null_city' END,
         CASE WHEN entries IS NULL THEN 'null_entries' END,
         CASE WHEN full_path IS NULL THEN 'null_full_path' END,
         CASE WHEN url IS NULL THEN 'null_url' END,
         CASE WHEN coalesce(trigger_status IN ('pending', 'running', 'completed', 'error', 'skip'), false)
              THEN NULL ELSE 'bad_status' END,
         CASE WHEN coalesce(scrape_priority IN ('high', 'medium', 'low'), false) THEN NULL ELSE 'bad_priority' END,
         CASE WHEN full_path IS NOT NULL AND count(*) OVER (PARTITION BY full_path) > 1
              THEN 'duplicate_full_path' END
       ], lambda x: x IS NOT NULL) AS reasons,
       len(list_filter([
         CASE WHEN state IS NULL THEN 1 END, CASE WHEN city IS NULL THEN 1 END,
         CASE WHEN entries IS NULL THEN 1 END, CASE WHEN full_path IS NULL THEN 1 END,
         CASE WHEN url IS NULL THEN 1 END,
         CASE WHEN coalesce(trigger_status IN ('pending', 'running', 'completed', 'error', 'skip'), false)
              THEN NULL ELSE 1 END,
         CASE WHEN coalesce(scrape_priority IN ('high', 'medium', 'low'), false) THEN NULL ELSE 1 END,
         CASE WHEN full_path IS NOT NULL AND count(*) OVER (PARTITION BY full_path) > 1 THEN 1 END
       ], lambda x: x IS NOT NULL)) = 0 AS valid
FROM city_queue
"""

SCHEDULING_CYCLE_SQL = f"""
WITH claimed AS (
  SELECT CAST(row_number() OVER (ORDER BY {SCHEDULE_ORDER_SQL}) AS INTEGER) AS rank, id
  FROM ({DUE_CITIES_SQL}) due
  QUALIFY rank <= 3
), plan AS ({PLAN_REQUESTS_SQL})
SELECT c.rank, p.id, p.full_path, p.page, p.url_plain, p.url_encoded
FROM plan p JOIN claimed c ON p.id = c.id
"""
