"""Plan properties: one Python stage per extraction, none elsewhere, pruning and pushdown."""

from __future__ import annotations

import contextlib
import io

import pytest

from verdant import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "name", ["city_summary", "extract_venues_paged", "explode_cards", "venue_coordinates", "upsert_venues"]
)
def test_one_python_stage_per_extraction(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    assert plan.count("MapInArrow ") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize(
    "name", ["due_cities", "apply_status_events", "apply_run_results", "dashboard", "plan_retries", "top_cities",
             "session_summary", "run_output_load", "decode_envelopes", "profile_markup"]
)
def test_relational_jobs_run_without_python(spark, sf001, scratch_dir, name):
    job = getattr(jobs, name)
    df = job(spark, sf001, out_dir=f"{scratch_dir}/out") if name == "apply_run_results" else job(spark, sf001)
    plan = plan_text(df)
    for python_node in ("MapInArrow", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = plan_text(jobs.top_cities(spark, sf001))
    assert "ReadSchema: struct<city_path:string>" in plan
    due = plan_text(jobs.due_cities(spark, sf001))
    assert "PushedFilters: [IsNotNull(trigger_status), EqualTo(trigger_status,pending)" in due
    service = plan_text(jobs.extract_venues_service(spark, sf001))
    assert "EqualTo(page_number,1)" in service


def test_results_do_not_depend_on_partitioning(spark, sf01):
    rows = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        rows.append(sorted(tuple(r) for r in jobs.city_summary(spark, sf01).drop("types").collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert rows[0] == rows[1]


def test_results_do_not_depend_on_session_time_zone(spark, sf01):
    names = ("session_summary", "due_cities", "recent_performance", "run_output_load", "plan_retries")
    results = []
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        results.append({n: sorted(str(tuple(r)) for r in getattr(jobs, n)(spark, sf01).collect()) for n in names})
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1]
