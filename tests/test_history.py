"""Venue history, timeline and weekly trends against a plain replay of made-up runs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from helpers import T0, capture_row, captures_df, card, nested_body, page_html

from verdant.operators.history import HISTORY_COLUMNS, city_trends, venue_history
from verdant.operators.sightings import sightings
from verdant.operators.timeline import changes_of

TEN = 10


def made_up_runs(rng, cities=2, runs=14):
    """Runs as (path, run id, minute, listed venues or None where page 1 failed, whether page 2 failed)."""
    out = []
    for city in range(cities):
        for n in range(runs):
            listed = {v: rng.choice(["$", "$$", ""]) for v in range(12) if rng.random() < 0.8}
            out.append((f"north_america/usa/texas/c{city}", f"r{city}-{n:02}", n * 2000 + city, listed if rng.random() > 0.1 else None, rng.random() < 0.2))
    return out


def captures_of(runs, start=0):
    rows = []
    for i, (path, run, minute, listed, cut) in enumerate(runs, start):
        cards = [
            card(f"{path[-1]}{v}", vtype="vegan" if v % 2 else "vegetarian", extra=f'<span class="price-range">{p}</span>')
            for v, p in (listed or {}).items()
        ]
        pages = [cards[:TEN], cards[TEN:]] if len(cards) >= TEN else [cards]
        for number, page in enumerate(pages, 1):
            failed = listed is None or (cut and number == 2)
            body = "{cut" if failed else nested_body(page_html(page) if page else "", True)
            rows.append(capture_row(i * 10 + number, run, number, body, path=path, minutes=minute))
    return rows


def replay(runs):
    """Periods and events, by looking at every run after every other."""
    periods, events, known = [], [], defaultdict(dict)
    for path, run, minute, listed, cut in sorted(runs, key=lambda r: (r[2], r[1])):
        if listed is None:
            continue
        at = T0 + timedelta(minutes=minute + 1)
        shown = dict(list(listed.items())[:TEN]) if cut and len(listed) >= TEN else listed
        complete = not (cut and len(listed) >= TEN)
        for v, price in shown.items():
            venue, state = f"{path[-1]}{v}", known[path].get(v)
            value = price or None
            if state is None or state["gone"] or state["row"][3] != value:
                events += [(path, venue, run, "first_seen" if state is None else "returned")] if state is None or state["gone"] else []
                if state and not state["gone"]:
                    state["row"][5:] = [at, "changed"]
                row = [path, venue, (state["row"][2] if state else 0) + 1, value, at, None, None]
                periods.append(row)
                if state and state["row"][3] != value:
                    events.append((path, venue, run, "price_changed"))
                known[path][v] = {"row": row, "gone": False}
        if complete:
            for v, state in known[path].items():
                if v not in shown and not state["gone"]:
                    state["gone"] = True
                    state["row"][5:] = [at, "disappeared"]
                    events.append((path, f"{path[-1]}{v}", run, "disappeared"))
    return {tuple(p) for p in periods}, Counter(events)


@pytest.fixture(scope="module")
def runs():
    return made_up_runs(random.Random(6))


def periods_of(history):
    rows = history.select("full_path", "venue_id", "version", "price_range", "valid_from", "valid_to", "ended_by").collect()
    assert len(rows) == len(set(rows))
    return {tuple(x.replace(tzinfo=T0.tzinfo) if hasattr(x, "minute") else x for x in r) for r in rows}


def test_history_and_timeline_equal_a_replay(spark, runs):
    seen = sightings(captures_df(spark, captures_of(runs)))
    periods, events = replay(runs)
    assert periods_of(venue_history(seen)) == periods
    ours = changes_of(seen).where("event not in ('rating_changed', 'reviews_changed')")
    assert Counter((r.full_path, r.venue_id, r.run_id, r.event) for r in ours.collect()) == events
    assert {"disappeared", "returned", "price_changed"} <= {e[3] for e in events}


def test_later_runs_extend_the_history(spark, runs, tmp_path):
    early = [r for r in runs if r[2] < 12_000]
    late = [r for r in runs if r[2] >= 12_000]
    venue_history(sightings(captures_df(spark, captures_of(early)))).write.parquet(f"{tmp_path}/history")
    stored = spark.read.parquet(f"{tmp_path}/history")
    grown = venue_history(sightings(captures_df(spark, captures_of(late, len(early)))), stored)
    whole = venue_history(sightings(captures_df(spark, captures_of(runs))))
    assert {tuple(r) for r in grown.select(*HISTORY_COLUMNS).collect()} == {tuple(r) for r in whole.collect()}


def test_a_run_of_full_pages_is_complete_only_with_an_empty_page_behind(spark):
    def page(cid, run, number, venues, minutes):
        body = nested_body(page_html([card(str(v)) for v in venues]) if venues else "", True)
        return capture_row(cid, run, number, body, minutes=minutes)

    rows = [page(1, "a", 1, range(10), 0), page(2, "a", 2, [20], 0), page(3, "b", 1, range(10), 100)]
    gone = changes_of(sightings(captures_df(spark, rows))).where("event = 'disappeared'")
    assert gone.count() == 0
    rows.append(page(4, "b", 2, [], 100))
    gone = changes_of(sightings(captures_df(spark, rows))).where("event = 'disappeared'")
    assert [r.venue_id for r in gone.collect()] == ["20"]


def test_trends_count_what_is_valid_at_the_end_of_each_week(spark, runs):
    seen = sightings(captures_df(spark, captures_of(runs)))
    periods, events = replay(runs)
    got = city_trends(changes_of(seen), venue_history(seen), seen.runs).collect()
    assert {(r.full_path, r.week) for r in got} == {
        (f"north_america/usa/texas/c{c}", date(2024, 1, 1) + timedelta(weeks=w)) for c in range(2) for w in range(4)
    }
    for r in got:
        end = T0.replace(hour=0, day=1, month=1) + timedelta(days=(r.week - date(2024, 1, 1)).days + 7)
        valid = [p for p in periods if p[0] == r.full_path and p[4] < end and (p[5] is None or p[5] >= end)]
        assert r.listed == len(valid)
        assert r.vegan == len([p for p in valid if int(p[1][1:]) % 2])
    assert sum(r.returned for r in got) == sum(n for e, n in events.items() if e[3] == "returned")
