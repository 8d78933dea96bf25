"""Index-page catalog, detail-page JSON-LD, run outputs, markup diagnostics and seeds.

All pages, documents and names below are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from verdant.operators import catalog, details, markup, run_outputs, seeds
from verdant.schemas import CITY_CONFIGS, DETAIL_PAGES, INDEX_PAGES, RUN_OUTPUTS

T = datetime(2024, 1, 3, tzinfo=timezone.utc)

COUNTRY = (
    '<html><body><ul><li><a href="/north_america/usa/ohio/">Ohio (12)</a></li>'
    '<li><a href="/north_america/usa/texas/">Texas (1,400)</a></li>'
    '<li><a href="/north_america/usa/ohio/">Ohio (12)</a></li>'
    '<li><a href="/north_america/canada/">Canada (9)</a></li></ul><br></body></html>'
)
OHIO = (
    '<html><body><nav class="breadcrumb"><li data-path="north_america|usa|ohio">Ohio</li></nav>'
    '<ul><li><a href="/north_america/usa/ohio/akron_falls/">Akron <b>Falls</b> (7)</a></li>'
    '<li><a href="/north_america/usa/texas/elsewhere/">Elsewhere (3)</a></li>'
    '<li><a href="/north_america/usa/ohio/big_city/">Big City (2,000)</a></li>'
    '<li><a href="/north_america/usa/">Back to USA (0)</a></li></ul>'
)


def index_df(spark):
    rows = [
        (1, "https://listings.example/north_america/usa/", COUNTRY, T),
        (2, "https://listings.example/north_america/usa/ohio/?page=1", OHIO, T),
        (3, "https://listings.example/north_america/usa/iowa/", "<html><body><p>none</p>", T),
    ]
    return spark.createDataFrame(rows, INDEX_PAGES)


def test_states_cities_and_paths(spark):
    df = index_df(spark)
    states = sorted((r.page_id, r.link_no, r.state, r.state_path, r.total_entries) for r in catalog.extract_states(df).collect())
    assert states == [(1, 1, "Ohio", "ohio", 12), (1, 3, "Ohio", "ohio", 12)]
    cities = [tuple(r) for r in catalog.extract_cities(df).collect()]
    assert cities == [
        (2, 1, "Ohio", "ohio", "AkronFalls", "akron_falls", 7, "north_america/usa/ohio/akron_falls",
         "https://listings.example/north_america/usa/ohio/akron_falls/")
    ]
    paths = {r.page_id: (r.path, r.source) for r in catalog.resolve_city_paths(df).collect()}
    assert paths[2] == ("north_america|usa|ohio", "breadcrumb")
    assert paths[3] == ("north_america|usa|iowa", "url")


def test_queue_from_catalog_keeps_newest_page(spark):
    later = datetime(2024, 1, 9, tzinfo=timezone.utc)
    rows = [
        (1, "https://listings.example/north_america/usa/", COUNTRY, T),
        (2, "https://listings.example/north_america/usa/ohio/", OHIO, T),
        (5, "https://listings.example/north_america/usa/ohio/", OHIO.replace("(7)", "(700)"), later),
    ]
    cities = catalog.extract_cities(spark.createDataFrame(rows, INDEX_PAGES), with_fetch_time=True)
    queue = catalog.queue_from_catalog(cities).collect()
    assert len(queue) == 1
    q = queue[0]
    assert (q.entries, q.scrape_priority, q.queue_key, q.trigger_status) == (700, "high", "akron_falls_ohio", "pending")
    assert q.url == "https://listings.example/north_america/usa/ohio/akron_falls/"


def test_json_ld_blocks(spark):
    good = {"@type": "Restaurant", "name": "X"}
    crumbs = {"@type": "BreadcrumbList", "itemListElement": [
        {"position": 1, "name": "USA"}, {"position": "2", "name": "Ohio"}, {"position": 3.5, "name": "Akron"}]}
    body = (
        f'<html><head><script type="application/ld+json">{json.dumps(good)}</script>'
        f'<script type="application/ld+json">{json.dumps(crumbs)}</script>'
        '<script type="application/ld+json">{"@type": "Restaurant", "name": </script>'
        '<script>var x = 1;</script></head></html>'
    )
    df = spark.createDataFrame([(1, "7", "https://listings.example/reviews/x-7", body, T)], DETAIL_PAGES)
    got = sorted((r.block, r.item, r.ld_type, r.position, r.name, r.valid) for r in details.extract_json_ld(df).collect())
    assert got == [
        (1, 0, "Restaurant", None, None, True),
        (2, 1, "BreadcrumbList", 1, "USA", True),
        (2, 2, "BreadcrumbList", None, "Ohio", True),
        (2, 3, "BreadcrumbList", None, "Akron", True),
        (3, 0, None, None, None, False),
    ]


def test_run_outputs_unpack_route_and_log(spark):
    ok = json.dumps({"success": True, "city_path": "p", "summary": {"pages_scraped": 2}, "restaurants": [
        {"venue_id": "1", "name": "A", "type": "vegan", "rating": 4, "review_count": 3, "cuisine_tags": ["Thai"],
         "price_range": "$", "page_number": 1, "scraped_at": "2024-01-02T03:04:05"}]})
    empty = json.dumps({"success": False, "summary": {"pages_scraped": 1}, "restaurants": [], "error": "HTTP 429"})
    rows = [
        ("r1", "north_america/usa/ohio/akron_falls", "INFO start\nINFO found 1\n" + ok, T),
        ("r2", "north_america/usa/ohio/akron_falls", empty, T),
        ("r3", "north_america/usa/ohio/akron_falls", "INFO crashed\n{\"success\": tru", T),
    ]
    df = spark.createDataFrame(rows, RUN_OUTPUTS)
    loaded = {(r.run_id, r.position): r for r in run_outputs.run_output_load(df).collect()}
    one = loaded[("r1", 1)]
    assert (one.venue_id, one.rating, one.pages_scraped, one.run_success) == ("1", 4.0, 2, True)
    assert one.scraped_at.replace(tzinfo=None) == datetime(2024, 1, 2, 3, 4, 5)
    assert (loaded[("r2", None)].parse_error, loaded[("r3", None)].parse_error) == (False, True)
    routed = {r.run_id: (r.new_status, r.error_msg) for r in run_outputs.route_results(df).collect()}
    assert routed == {"r1": ("completed", None), "r2": ("error", "HTTP 429"), "r3": ("error", None)}


def test_markup_counts_and_context(spark):
    text = '<div class="Venue-Card x">' + "a" * 300 + '<h2>T</h2><div class="item">venue here</div>'
    pages = spark.createDataFrame([("index", 1, text)], "source string, id long, text string")
    prof = markup.profile_markup(pages).collect()[0]
    assert (prof.n_headings, prof.n_card_tags, prof.n_venue_tags, prof.n_item_tags) == (1, 1, 1, 1)
    census = {r.class_string: (r.occurrences, r.pages) for r in markup.class_census(pages).collect()}
    assert census == {"Venue-Card x": (1, 1), "item": (1, 1)}
    ctx = markup.match_context(pages).collect()[0]
    assert ctx.match_start == 12 and ctx.sample == text[0 : 12 + len('Venue-Card x">') + 500]


def test_seed_selection_modes(spark):
    doc = {"cities": {"Akron Falls": "u1", "Big City": "u2"}, "priority_cities": ["Big City", "Nowhere Flats"],
           "test_cities": ["Akron Falls"], "regions": {"midwest": ["Akron Falls"], "east": ["Big City", "Akron Falls"]}}
    old = {"cities": {}, "priority_cities": [], "test_cities": [], "regions": {}}
    df = spark.createDataFrame(
        [(1, "cities.json", json.dumps(old), T), (2, "cities.json", json.dumps(doc), datetime(2024, 1, 5, tzinfo=timezone.utc))],
        CITY_CONFIGS,
    )
    got = {r.name: (r.url, r.resolved, r.region) for r in seeds.seed_selection(df, "priority").collect()}
    assert got == {"Big City": ("u2", True, "east"), "Nowhere Flats": (None, False, None)}
    allc = {r.name: r.region for r in seeds.seed_selection(df, "all").collect()}
    assert allc == {"Akron Falls": "midwest", "Big City": "east"}


def test_service_path_resolution(spark):
    script_page = '<html><script>var cfg = {"path": "north_america/usa/ohio/akron_falls"};</script></html>'
    other = '<html><script>var x = "north_america";</script></html>'
    df = spark.createDataFrame(
        [(1, "https://listings.example/north_america/usa/ohio/akron_falls/", script_page, T),
         (2, "https://listings.example/north_america/usa/ohio/", other, T)],
        INDEX_PAGES,
    )
    got = {r.page_id: (r.path, r.source) for r in catalog.resolve_city_paths_service(df).collect()}
    assert got == {1: ("north_america|usa|ohio|akron_falls", "script"), 2: ("north_america|usa|ohio", "url")}


def test_catalog_reports_and_queue_file(spark, scratch_dir):
    from verdant.sources.sinks import write_headed_csv
    from verdant.sources.tables import read_headed_csv

    ohio = OHIO.replace("Big City (2,000)", "Big City (20)")
    rows = [
        (1, "https://listings.example/north_america/usa/", COUNTRY, T),
        (2, "https://listings.example/north_america/usa/ohio/", ohio, T),
    ]
    cities = catalog.extract_cities(spark.createDataFrame(rows, INDEX_PAGES))
    totals = [tuple(r) for r in catalog.catalog_totals(cities).collect()]
    assert totals == [(1, "Ohio", 27, 2, 27)]
    states = catalog.extract_states(spark.createDataFrame(rows, INDEX_PAGES))
    ranked = [(r.level, r.rank, r.name, r.entries) for r in catalog.rank_catalog(states, cities).collect()]
    assert sorted(ranked) == [("city", 1, "Big City", 20), ("city", 2, "AkronFalls", 7),
                              ("state", 1, "Ohio", 12), ("state", 2, "Ohio", 12)]
    queue = catalog.build_queue(cities)
    assert {(r.city, r.scrape_priority, r.trigger_status, r.retry_count) for r in queue.collect()} == {
        ("AkronFalls", "low", "ready", 0), ("Big City", "low", "ready", 0)}
    lines = catalog.catalog_lines(cities)
    write_headed_csv(lines, f"{scratch_dir}/cat", order=["line"], drop=["line"])
    schema = "state string, state_path string, city string, city_path string, entries int, full_path string, url string"
    assert [r.city for r in read_headed_csv(spark, f"{scratch_dir}/cat", schema).collect()] == ["Big City", "AkronFalls"]


def test_request_filters_and_exact_triggers(spark):
    from verdant.operators.queue import plan_requests, trigger_cities
    from verdant.schemas import CITY_QUEUE

    def q(i, city, entries, path):
        return (f"id{i}", "Ohio", city, entries, path, "u", "pending", None, "low", None, 2, T, T)

    queue = spark.createDataFrame(
        [q(1, "Akron Falls", 15, "north_america/usa/ohio/akron_falls"), q(2, "akron falls", 5, "akron_falls_ohio")],
        CITY_QUEUE,
    )
    urls = sorted((r.page, r.url_encoded) for r in plan_requests(queue, filters={"filters%5Bvegan%5D": "1"}).collect())
    base = "https://listings.example/ajax/views/city/venues/north_america%7Cusa%7Cohio%7Cakron_falls"
    assert urls == [(1, base + "?filters%5Bvegan%5D=1"), (2, base + "?page=2&filters%5Bvegan%5D=1")]
    exact = {r.id: (r.matches, r.retry_count) for r in trigger_cities(queue, ["Akron Falls"], exact=True).collect()}
    assert exact == {"id1": (1, 0), "id2": (0, 2)}
    fuzzy = {r.id: r.matches for r in trigger_cities(queue, ["akron", "FALLS"]).collect()}
    assert fuzzy == {"id1": 2, "id2": 2}
