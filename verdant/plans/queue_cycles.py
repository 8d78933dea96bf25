"""Queue cycles: scheduling rounds, retry rounds, batched queue loads, catalog rebuilds.

Each cycle returns its result and writes the events or tables it produces
under the caller's output folder; no input table is modified in place.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.ranking import global_rank
from verdant.operators import catalog as catalog_ops
from verdant.operators import queue as queue_ops
from verdant.operators.logs import plan_retries
from verdant.plans.crawl import Outputs
from verdant.schemas import PRIORITIES, QUEUE_STATUSES
from verdant.settings import AS_OF, checkpointed, ts_lit
from verdant.sources import sinks


def scheduling_cycle(queue: DataFrame, out: Outputs, k: int = 3, as_of: datetime = AS_OF) -> DataFrame:
    """Pick the next k due cities, claim them as running, and plan their requests.

    The claimed set has at most k rows, so broadcasting it to the request
    plan is bounded by the parameter, not by the data.
    """
    claimed = checkpointed(queue_ops.next_cities(queue, k, as_of))
    events = claimed.select(
        F.col("full_path"),
        F.lit("running").alias("new_status"),
        F.lit(None).cast("string").alias("error_msg"),
        ts_lit(as_of).alias("ts"),
    )
    sinks.write_table(events, out.path("status_events"), mode="append")
    chosen = queue.join(F.broadcast(claimed.select("id")), "id", "left_semi")
    plan = queue_ops.plan_requests(chosen).join(F.broadcast(claimed.select("id", "rank")), "id")
    result = plan.select("rank", "id", "full_path", "page", "url_plain", "url_encoded")
    sinks.write_table(result, out.path("request_plan"))
    return result


def retry_cycle(logs: DataFrame, queue: DataFrame, out: Outputs, as_of: datetime = AS_OF) -> DataFrame:
    """Re-queue failed cities whose backoff has expired and that have not succeeded since."""
    plans = plan_retries(logs).join(logs.select("id", "started_at"), "id")
    latest = plans.groupBy("city_path").agg(
        F.max_by(
            F.struct("id", "attempt", "give_up", "next_attempt_at", "started_at"),
            F.struct("attempt", "started_at", "id"),
        ).alias("p")
    )
    completed = logs.filter(F.col("status") == "completed").groupBy(F.col("city_path").alias("c_path")).agg(
        F.max("started_at").alias("c_started")
    )
    later_success = latest.join(
        completed,
        (latest["city_path"] == completed["c_path"]) & (completed["c_started"] > latest["p.started_at"]),
        "left_semi",
    )
    due = latest.filter(~F.col("p.give_up") & (F.col("p.next_attempt_at") <= ts_lit(as_of))).join(
        later_success.select("city_path"), "city_path", "left_anti"
    )
    requeued = queue.join(due, queue["full_path"] == due["city_path"]).select(
        "id",
        "full_path",
        F.lit("pending").alias("trigger_status"),
        "error_message",
        "retry_count",
        F.col("p.attempt").alias("attempt"),
        F.col("p.next_attempt_at").alias("next_attempt_at"),
    )
    requeued = checkpointed(requeued)
    events = requeued.select(
        "full_path", F.lit("pending").alias("new_status"), F.lit(None).cast("string").alias("error_msg"),
        ts_lit(as_of).alias("ts"),
    )
    sinks.write_table(events, out.path("status_events"), mode="append")
    return requeued


BATCH_SIZE = 100


def queue_batch_load(queue: DataFrame, out: Outputs, size: int = BATCH_SIZE) -> DataFrame:
    """Load queue rows in batches; a batch with any invalid row is lost whole.

    Rows are ordered by (full_path, id) and numbered with a distributed sort.
    A row is invalid if it breaks a queue rule, repeats a path earlier in its
    batch, or repeats the path of a row an earlier batch inserted.  Because
    rows are sorted by path, only a batch's first path can occur in earlier
    batches, and every batch strictly between holds that path at least
    twice and fails by itself; so a batch depends on at most one earlier
    batch.  Those links are resolved over the small per-batch table (one row
    per batch) by pointer jumping: O(log n) rounds of one join each.
    """
    ranked = global_rank(queue, [F.col("full_path").asc_nulls_first(), F.col("id")], name="_rank")
    rows = ranked.withColumn("batch", (F.floor((F.col("_rank") - 1) / size) + 1).cast("int"))
    rule_bad = (
        F.col("state").isNull() | F.col("city").isNull() | F.col("entries").isNull() | F.col("full_path").isNull()
        | F.col("url").isNull() | ~F.coalesce(F.col("trigger_status").isin(*QUEUE_STATUSES), F.lit(False))
        | ~F.coalesce(F.col("scrape_priority").isin(*PRIORITIES), F.lit(False))
    )
    in_batch = Window.partitionBy("batch", "full_path").orderBy("_rank")
    rows = checkpointed(
        rows.withColumn("_bad", rule_bad | (F.col("full_path").isNotNull() & (F.row_number().over(in_batch) > 1)))
    )
    first_batch = rows.filter(F.col("full_path").isNotNull()).groupBy("full_path").agg(F.min("batch").alias("_first"))
    batch_first_path = rows.groupBy("batch").agg(
        F.min_by("full_path", "_rank").alias("_path"),
        F.count("*").alias("rows"),
        F.bool_or("_bad").alias("_self_bad"),
    )
    batches = batch_first_path.join(first_batch, batch_first_path["_path"] == first_batch["full_path"], "left").select(
        "batch", "rows", "_self_bad", F.when(F.col("_first") < F.col("batch"), F.col("_first")).alias("_dep")
    )
    resolved = resolve_batch_chains(batches)
    report = resolved.select(
        "batch", F.col("rows").cast("int").alias("rows"),
        F.when(F.col("failed"), F.lit(0)).otherwise(F.col("rows")).cast("int").alias("inserted"), "failed",
    )
    inserted = rows.join(report.filter(~F.col("failed")).select("batch"), "batch", "left_semi").drop(
        "_rank", "_bad", "batch"
    )
    sinks.write_table(inserted, out.path("loaded_queue"))
    totals = report.agg(F.sum("inserted").alias("inserted"), F.sum(F.when(F.col("failed"), F.col("rows"))).alias("failed"))
    sinks.write_table(totals, out.path("load_totals"))
    return report


def resolve_batch_chains(batches: DataFrame) -> DataFrame:
    """(batch, rows, failed) from (batch, rows, _self_bad, _dep).

    failed(b) = self_bad(b), or else (when b depends on an earlier batch d)
    not failed(d).  Each unresolved batch keeps a target and a boolean step
    function g (stored as its values g(false), g(true)) with
    failed(b) = g(failed(target)); every round either resolves a batch from a
    resolved target or jumps to the target's target composing the steps, so
    chain lengths halve each round.
    """
    known = F.col("_dep").isNull() | F.col("_self_bad")
    state = batches.select(
        "batch",
        "rows",
        F.when(known, F.col("_self_bad")).alias("failed"),
        F.when(~known, F.col("_dep")).alias("tgt"),
        F.lit(True).alias("g0"),
        F.lit(False).alias("g1"),
    )
    state = checkpointed(state)
    while not state.filter(F.col("failed").isNull()).isEmpty():
        t = state.select(
            F.col("batch").alias("t_batch"),
            F.col("failed").alias("t_failed"),
            F.col("tgt").alias("t_tgt"),
            F.col("g0").alias("h0"),
            F.col("g1").alias("h1"),
        )
        step = state.join(t, state["tgt"] == t["t_batch"], "left")
        pending = F.col("failed").isNull()
        target_known = F.col("t_failed").isNotNull()
        state = checkpointed(
            step.select(
                "batch",
                "rows",
                F.when(~pending, F.col("failed"))
                .when(target_known, F.when(F.col("t_failed"), F.col("g1")).otherwise(F.col("g0")))
                .alias("failed"),
                F.when(pending & ~target_known, F.col("t_tgt")).alias("tgt"),
                F.when(pending & ~target_known, F.when(F.col("h0"), F.col("g1")).otherwise(F.col("g0")))
                .otherwise(F.col("g0"))
                .alias("g0"),
                F.when(pending & ~target_known, F.when(F.col("h1"), F.col("g1")).otherwise(F.col("g0")))
                .otherwise(F.col("g1"))
                .alias("g1"),
            )
        )
    return state.select("batch", "rows", "failed")


def catalog_build(index_pages: DataFrame, out: Outputs) -> DataFrame:
    """Index pages -> state and city catalogs -> prioritised queue written as a new table.

    The new queue replaces the old one by location: consumers switch to the
    folder this run wrote; nothing existing is deleted.
    """
    links = catalog_ops.catalog_links(index_pages)
    states = catalog_ops.states_from_links(links)
    cities = catalog_ops.cities_from_links(links, states)
    sinks.write_table(states, out.path("state_catalog"))
    lines = catalog_ops.catalog_lines(cities.drop("fetched_at"))
    sinks.write_headed_csv(lines, out.path("city_catalog_csv"), order=["line"], drop=["line"])
    queue = catalog_ops.queue_from_catalog(cities)
    sinks.write_table(queue, out.path("queue"))
    return queue


RETRY_CYCLE_SQL = """
WITH e AS (
  SELECT id, city_path, started_at, completed_at,
         CASE WHEN lower(error_message) LIKE '%timed out%' OR lower(error_message) LIKE '%connection%'
                   OR lower(error_message) LIKE '%reset%' THEN 'network'
              WHEN lower(error_message) LIKE '%429%' THEN 'rate_limit'
              WHEN lower(error_message) LIKE '%http 5%' THEN 'server'
              ELSE 'other' END AS category,
         row_number() OVER (PARTITION BY city_path ORDER BY started_at ASC NULLS FIRST, id) AS attempt
  FROM run_logs WHERE status = 'error'
), p AS (
  SELECT *, NOT (category IN ('network', 'rate_limit', 'server')) OR attempt >= 3 AS give_up,
         coalesce(completed_at, started_at) + to_milliseconds(CAST(1000 * pow(2, attempt - 1) AS BIGINT)) AS nxt
  FROM e
), latest AS (
  SELECT * FROM p
  QUALIFY row_number() OVER (PARTITION BY city_path ORDER BY attempt DESC, started_at DESC NULLS LAST, id DESC) = 1
), due AS (
  SELECT * FROM latest l
  WHERE NOT give_up AND nxt <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
    AND NOT EXISTS (SELECT 1 FROM run_logs c WHERE c.status = 'completed' AND c.city_path = l.city_path
                    AND c.started_at > l.started_at)
)
SELECT q.id, q.full_path, 'pending' AS trigger_status, q.error_message, q.retry_count,
       CAST(d.attempt AS INTEGER) AS attempt, d.nxt AS next_attempt_at
FROM city_queue q JOIN due d ON q.full_path = d.city_path
"""


# The batched load as a sequential fold over batches (recursive SQL), for checking the
# distributed resolution with another engine.
QUEUE_BATCH_LOAD_SQL = """
WITH RECURSIVE r AS (
  SELECT *, row_number() OVER (ORDER BY full_path ASC NULLS FIRST, id) AS rk FROM city_queue
), b AS (
  SELECT *, (rk - 1) // 100 + 1 AS batch,
         (state IS NULL OR city IS NULL OR entries IS NULL OR full_path IS NULL OR url IS NULL
          OR NOT coalesce(trigger_status IN ('pending', 'running', 'completed', 'error', 'skip'), false)
          OR NOT coalesce(scrape_priority IN ('high', 'medium', 'low'), false)) AS rule_bad,
         (full_path IS NOT NULL AND row_number() OVER (PARTITION BY (rk - 1) // 100, full_path ORDER BY rk) > 1)
           AS dup_in
  FROM r
), bb AS (
  SELECT batch, count(*) AS rows, bool_or(rule_bad OR dup_in) AS self_bad, arg_min(full_path, rk) AS first_path
  FROM b GROUP BY batch
), fb AS (
  SELECT full_path, min(batch) AS first_batch FROM b WHERE full_path IS NOT NULL GROUP BY full_path
), deps AS (
  SELECT bb.batch, bb.rows, bb.self_bad,
         CASE WHEN fb.first_batch < bb.batch THEN fb.first_batch END AS dep
  FROM bb LEFT JOIN fb ON bb.first_path = fb.full_path
), fold(batch, flags) AS (
  SELECT batch, [self_bad] FROM deps WHERE batch = 1
  UNION ALL
  SELECT d.batch,
         list_append(f.flags, d.self_bad OR (d.dep IS NOT NULL AND NOT f.flags[d.dep]))
  FROM fold f JOIN deps d ON d.batch = f.batch + 1
), last_fold AS (
  SELECT flags FROM fold ORDER BY batch DESC LIMIT 1
)
SELECT CAST(d.batch AS INTEGER) AS batch, CAST(d.rows AS INTEGER) AS rows,
       CAST(CASE WHEN l.flags[d.batch] THEN 0 ELSE d.rows END AS INTEGER) AS inserted,
       l.flags[d.batch] AS failed
FROM deps d, last_fold l
"""
