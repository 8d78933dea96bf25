"""Runnable jobs: each reads the stored tables under ``tables_dir`` and returns a DataFrame.

Every function here has the shape ``job(spark, tables_dir, ...) -> DataFrame``
and is what a scheduler or notebook calls.  The work itself lives in
``verdant.operators``, ``verdant.plans`` and ``verdant.streaming`` as pure
DataFrame functions; this module only wires tables to them and, for jobs
whose purpose includes an output file or table, writes it under ``out_dir``
(default: a fresh folder inside the session's shared checkpoint folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import (
    card_fields,
    cards,
    catalog,
    conform,
    details,
    history,
    markup,
    menus,
    merge,
    pagination,
    profiles,
    run_outputs,
    run_reports,
    seeds,
    sightings,
    timeline,
)
from verdant.operators import logs as log_ops
from verdant.operators import queue as queue_ops
from verdant.operators import venue_reports
from verdant.plans import crawl, monitoring, queue_cycles, records, refresh
from verdant.settings import checkpointed, output_dir
from verdant.sources import envelopes, saved_pages, sinks
from verdant.sources.tables import read_table
from verdant.streaming import capture_ingest, queue_status, run_health


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# Listing pages and cards -------------------------------------------------------------


def decode_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored listing response decoded to page HTML, a more-pages flag and an error category."""
    return envelopes.decode_envelopes(envelopes.distinct_captures(_t(spark, tables_dir, "captures")))


def explode_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listing card of every decoded page, with its data attributes and exact source HTML."""
    return cards.explode_cards(_t(spark, tables_dir, "captures"))


def extract_venues_paged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue fields of every listing card under the paged crawler's selectors and defaults."""
    return profiles.extract_venues_paged(_t(spark, tables_dir, "captures"))


def extract_venues_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue fields of first-page listing cards under the web service's selectors, with city and state."""
    return profiles.extract_venues_service(_t(spark, tables_dir, "captures"))


def extract_venues_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue fields under the card crawler's selectors: flags, link, cuisine, hours, distance; NULL when missing."""
    return profiles.extract_venues_card(_t(spark, tables_dir, "captures"))


def extract_venues_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue fields under the lenient crawler's fallback selectors for cards, names and links."""
    return profiles.extract_venues_lenient(_t(spark, tables_dir, "captures"))


def extract_venues_rendered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue fields under the rendered-page selectors: placeholder names, absolute links, title ratings."""
    return profiles.extract_venues_rendered(_t(spark, tables_dir, "captures"))


def extract_venues_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue fields under the two remaining rendered-page selector sets."""
    return profiles.extract_venues_trials(_t(spark, tables_dir, "captures"))


def extract_venues_rich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The richest listing field set: image, description, badges, category, price icons, hours colour, notes."""
    return profiles.extract_venues_rich(_t(spark, tables_dir, "captures"))


def trim_pagination(spark: SparkSession, tables_dir: str, profile: str = "paged") -> DataFrame:
    """The listing pages a sequential crawl would have kept for each run."""
    return pagination.trim_pagination(_t(spark, tables_dir, "captures"), profile)


def city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl run: venues kept, pages, counts by type, mean rating and located venues."""
    return run_reports.city_summary(_t(spark, tables_dir, "captures"))


# Queue -------------------------------------------------------------------------------


def queue_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priority recomputed from listing entries next to the stored priority of every queue row."""
    return queue_ops.queue_priority(_t(spark, tables_dir, "city_queue"))


def city_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum review count and venue cap for every queued city."""
    return queue_ops.city_thresholds(_t(spark, tables_dir, "city_queue"))


def plan_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing request URLs for every queued city and page up to the page cap."""
    return queue_ops.plan_requests(_t(spark, tables_dir, "city_queue"))


def venue_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City, state and country names derived from each queue row's URL."""
    return queue_ops.venue_location(_t(spark, tables_dir, "city_queue"))


def validate_queue(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Queue rows checked against the queue table's rules, with reasons; writes the quarantined rows."""
    checked = queue_ops.validate_queue(_t(spark, tables_dir, "city_queue"))
    bad = checked.filter(~F.col("valid"))
    sinks.write_table(bad, output_dir(spark, out_dir, "queue_quarantine"))
    return checked


def search_cities(spark: SparkSession, tables_dir: str, pattern: str = "lake", mode: str = "regex") -> DataFrame:
    """Queue rows whose city matches a pattern, ignoring case."""
    return queue_ops.search_cities(_t(spark, tables_dir, "city_queue"), pattern, mode)


def due_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending queue rows never scraped or last scraped more than a day ago."""
    return queue_ops.due_cities(_t(spark, tables_dir, "city_queue"))


def list_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue rows that carry an error message or are in error status."""
    return queue_ops.list_errors(_t(spark, tables_dir, "city_queue"))


def next_cities(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """The next k cities to scrape, in scheduling order."""
    return queue_ops.next_cities(_t(spark, tables_dir, "city_queue"), k)


def assign_batches(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Due cities numbered in scheduling order and cut into work batches."""
    return queue_ops.assign_batches(_t(spark, tables_dir, "city_queue"), n)


def queue_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue row counts by status and by priority."""
    return queue_ops.queue_distribution(_t(spark, tables_dir, "city_queue"))


def status_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percentage of queue rows per status."""
    return queue_ops.status_share(_t(spark, tables_dir, "city_queue"))


def queue_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities and summed listing entries per queue status."""
    return queue_ops.queue_progress(_t(spark, tables_dir, "city_queue"))


def error_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errored cities per error message, most frequent first."""
    return queue_ops.error_histogram(_t(spark, tables_dir, "city_queue"))


def trigger_cities(
    spark: SparkSession, tables_dir: str, patterns: tuple[str, ...] = ("^north ", "lake"), status: str = "pending"
) -> DataFrame:
    """Matching queue rows set to a status with retries reset."""
    return queue_ops.trigger_cities(_t(spark, tables_dir, "city_queue"), list(patterns), status)


def reset_status(spark: SparkSession, tables_dir: str, from_status: str = "error", to_status: str = "ready") -> DataFrame:
    """Queue rows moved from one status to another with their error cleared."""
    return queue_ops.reset_status(_t(spark, tables_dir, "city_queue"), from_status, to_status)


def apply_status_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The queue after folding in every status event in time order."""
    return queue_ops.apply_status_events(_t(spark, tables_dir, "status_events"), _t(spark, tables_dir, "city_queue"))


def apply_run_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The file-form queue after applying finished runs; writes the queue file."""
    updated = queue_ops.apply_run_results(_t(spark, tables_dir, "run_logs"), _t(spark, tables_dir, "city_queue"))
    path = output_dir(spark, out_dir, "queue_file")
    sinks.write_headed_csv(updated, path, order=["id"])
    return updated


def attach_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue identity, city and state attached to every command-line run output."""
    return queue_ops.attach_city(_t(spark, tables_dir, "run_outputs"), _t(spark, tables_dir, "city_queue"))


# Run logs ----------------------------------------------------------------------------


def validate_run_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-log rows checked against the log table's rules, with reasons."""
    return log_ops.validate_run_logs(_t(spark, tables_dir, "run_logs"))


def run_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One success or failure alert per finished run; appends them to an alerts table."""
    alerts = log_ops.run_alerts(_t(spark, tables_dir, "run_logs"))
    sinks.write_table(alerts, output_dir(spark, out_dir, "alerts"), mode="append")
    return alerts


def top_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten completed runs that found the most venues."""
    return log_ops.top_runs(_t(spark, tables_dir, "run_logs"))


def recent_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean venues, mean duration and count of completed runs in the last day."""
    return log_ops.recent_performance(_t(spark, tables_dir, "run_logs"))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of runs: first start, last end, cities attempted, succeeded and failed."""
    return log_ops.session_summary(_t(spark, tables_dir, "run_logs"))


def plan_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed runs classified and scheduled for retry with exponential backoff."""
    return log_ops.plan_retries(_t(spark, tables_dir, "run_logs"))


def recent_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest scraped cities, latest log rows and runs finished in the last day."""
    return log_ops.recent_activity(_t(spark, tables_dir, "city_queue"), _t(spark, tables_dir, "run_logs"))


# Stored venues -----------------------------------------------------------------------


def top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty city paths with the most stored venues."""
    return venue_reports.top_cities(_t(spark, tables_dir, "venues"))


def venue_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL slug of every stored venue."""
    return venue_reports.venue_slugs(_t(spark, tables_dir, "venues"))


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate rating quartiles per state from a quantile sketch."""
    return venue_reports.approx_rating_quantiles(_t(spark, tables_dir, "venues"))


def dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row monitoring dashboard over the queue, stored venues and run logs."""
    return venue_reports.dashboard(
        _t(spark, tables_dir, "city_queue"), _t(spark, tables_dir, "venues"), _t(spark, tables_dir, "run_logs")
    )


def export_flat_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored venues as flat 15-column CSV lines; writes the headed text export."""
    lines = venue_reports.export_flat_lines(_t(spark, tables_dir, "venues"))
    path = output_dir(spark, out_dir, "venues_flat_csv")
    sinks.write_text_with_header(lines, "line", venue_reports.FLAT_CSV_HEADER, path, order=["venue_id"])
    return lines


def nest_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored venues in the two nested record shapes."""
    return venue_reports.nest_venues(_t(spark, tables_dir, "venues"))


def validate_venues_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested venue records checked against the strict schema rules, with reasons."""
    return venue_reports.validate_venues_strict(_t(spark, tables_dir, "venues"))


def select_for_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored venues worth a detail-page visit, popular cities first."""
    return venue_reports.select_for_detail(_t(spark, tables_dir, "venues"), _t(spark, tables_dir, "city_queue"))


# Per-card fields, completeness and run reports ----------------------------------------


def venue_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of every card's first maps link under each pattern family."""
    return card_fields.venue_coordinates(_t(spark, tables_dir, "captures"))


def venue_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating and both review-count readings of every card."""
    return card_fields.venue_ratings(_t(spark, tables_dir, "captures"))


def venue_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diet category and vegan flags of every card's type label."""
    return card_fields.venue_category(_t(spark, tables_dir, "captures"))


def venue_price_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price level from every card's lit price icons."""
    return card_fields.venue_price_level(_t(spark, tables_dir, "captures"))


def venue_hours_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening status of every card from its hours indicator colour."""
    return card_fields.venue_hours_status(_t(spark, tables_dir, "captures"))


def venue_cuisine_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuisine tags split from every card's joined cuisine text."""
    return card_fields.venue_cuisine_tags(_t(spark, tables_dir, "captures"))


def venue_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned phone numbers from every card's phone text and telephone link."""
    return card_fields.venue_phones(_t(spark, tables_dir, "captures"))


def venue_image_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small, medium and large image URLs of every card image."""
    return card_fields.venue_image_variants(_t(spark, tables_dir, "captures"))


def listing_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top, new and partner flags of every listing card."""
    return card_fields.listing_flags(_t(spark, tables_dir, "captures"))


def venue_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted completeness score of every card-profile venue."""
    return card_fields.venue_completeness(_t(spark, tables_dir, "captures"))


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass or fail per card by completeness and coordinates, with per-city failure counts."""
    return card_fields.quality_gate(_t(spark, tables_dir, "captures"))


def venue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: card-profile venue totals by type and price, ratings, located, phone and open counts."""
    return run_reports.venue_summary(_t(spark, tables_dir, "captures"))


def coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall located share and diet, top-rated and partner counts of kept card-profile venues."""
    return run_reports.coverage_report(_t(spark, tables_dir, "captures"))


def extraction_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: cards found, venue rows extracted and the success rate."""
    return run_reports.extraction_success(_t(spark, tables_dir, "captures"))


def city_preview(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The first few kept venues of every run in page order."""
    return run_reports.city_preview(_t(spark, tables_dir, "captures"), n)


def export_city_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One JSON document per city run; writes them under state and city folders."""
    docs = run_reports.city_documents(_t(spark, tables_dir, "captures"))
    path = output_dir(spark, out_dir, "city_documents")
    sinks.write_city_documents(docs, path)
    return docs.select("run_id", "full_path", "total_restaurants", "venue_ids", "document")


def approx_distinct_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct listing ids per state from mergeable sketches."""
    return run_reports.approx_distinct_venues(_t(spark, tables_dir, "captures"))


# Conform and validate -----------------------------------------------------------------


def conform_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted paged venues cast to the stored types with defaults, names and audit times."""
    return conform.conform_venues(_t(spark, tables_dir, "captures"))


def validate_venues(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conformed venues checked against the stored table's rules; writes valid and quarantined rows."""
    checked = conform.validate_table_rules(conform.conform_venues(_t(spark, tables_dir, "captures")))
    base = output_dir(spark, out_dir, "venue_validation")
    persisted = checkpointed(checked)
    sinks.write_concurrently(
        lambda: sinks.write_table(persisted.filter("valid").drop("reasons", "valid"), f"{base}/valid"),
        lambda: sinks.write_table(persisted.filter(~F.col("valid")), f"{base}/quarantine"),
    )
    return persisted.select("capture_id", "position", "venue_id", "reasons", "valid")


def validate_venues_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Card-profile venues checked against the record model's rules; writes the quarantine."""
    rows = profiles.extract_venues_card(_t(spark, tables_dir, "captures"))
    checked = rows.withColumn("reasons", conform.model_rule_reasons()).withColumn("valid", F.size("reasons") == 0)
    checked = checkpointed(checked)  # the quarantine and the result share one parse
    sinks.write_table(checked.filter(~F.col("valid")), output_dir(spark, out_dir, "card_quarantine"))
    return checked.select("capture_id", "position", "id", "reasons", "valid")


# Merges and crawl flows ---------------------------------------------------------------


def insert_new_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored venues plus incoming venues whose listing id is new; existing rows win."""
    incoming = merge.incoming_conformed(_t(spark, tables_dir, "captures"))
    return merge.insert_new(_t(spark, tables_dir, "venues"), incoming)


def upsert_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored venues merged with the latest incoming row of every listing id."""
    incoming = merge.incoming_conformed(_t(spark, tables_dir, "captures"))
    merged = merge.upsert(_t(spark, tables_dir, "venues"), incoming)
    return merged.select(
        "venue_id", "name", "type", "rating", "review_count", "address", "latitude", "longitude", "phone",
        "price_range", "city_path", "scraped_at", "page_number", "created_at", "updated_at",
    )


def diff_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between stored and incoming venues: new, missing and changed fields."""
    incoming = merge.incoming_conformed(_t(spark, tables_dir, "captures"))
    return merge.diff_snapshots(_t(spark, tables_dir, "venues"), incoming)


def listing_crawl_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The command-line crawl flow for all cities; writes venues, documents, queue and logs."""
    out = crawl.Outputs(output_dir(spark, out_dir, "listing_crawl_load"))
    return crawl.listing_crawl_load(
        _t(spark, tables_dir, "captures"), _t(spark, tables_dir, "venues"), _t(spark, tables_dir, "city_queue"),
        _t(spark, tables_dir, "run_logs"), out,
    )


def listing_crawl_load_logs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One completed or error log row per crawled run; appends them to a run-log table."""
    out = crawl.Outputs(output_dir(spark, out_dir, "listing_crawl_load_logs"))
    return crawl.run_log_rows(_t(spark, tables_dir, "captures"), out)


def coverage_requeue(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Listed venues that crawls found per queued city; cities below the coverage goal are queued again."""
    out = crawl.Outputs(output_dir(spark, out_dir, "coverage_requeue"))
    return crawl.coverage_requeue(_t(spark, tables_dir, "captures"), _t(spark, tables_dir, "city_queue"), out)


def service_crawl_insert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The web-service crawl flow for first pages; writes venues, events, logs and alerts."""
    out = crawl.Outputs(output_dir(spark, out_dir, "service_crawl_insert"))
    return crawl.service_crawl_insert(_t(spark, tables_dir, "captures"), _t(spark, tables_dir, "venues"), out)


# Catalog from index pages -------------------------------------------------------------


def extract_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State catalog rows from links on the country index page."""
    return catalog.extract_states(_t(spark, tables_dir, "index_pages"))


def extract_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City catalog rows from state index pages."""
    return catalog.extract_cities(_t(spark, tables_dir, "index_pages"))


def resolve_city_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pipe-joined location path of each index page from its breadcrumb or URL."""
    return catalog.resolve_city_paths(_t(spark, tables_dir, "index_pages"))


def catalog_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog city and entry totals with the ten largest states."""
    return catalog.catalog_totals(catalog.extract_cities(_t(spark, tables_dir, "index_pages")))


def rank_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top states and cities by listing entries."""
    links = catalog.catalog_links(_t(spark, tables_dir, "index_pages"))
    states = catalog.states_from_links(links)
    return catalog.rank_catalog(states, catalog.cities_from_links(links, states))


def build_queue(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The file-form work queue built from the city catalog; writes the queue file."""
    queue = catalog.build_queue(catalog.extract_cities(_t(spark, tables_dir, "index_pages")))
    sinks.write_headed_csv(
        queue.drop("page_id", "link_no"), output_dir(spark, out_dir, "queue_file"), order=["full_path", "url"]
    )
    return queue


def export_catalog_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The city catalog as a headed CSV, largest first; returns the written rows."""
    lines = checkpointed(catalog.catalog_lines(catalog.extract_cities(_t(spark, tables_dir, "index_pages"))))
    sinks.write_headed_csv(lines, output_dir(spark, out_dir, "city_catalog_csv"), order=["line"], drop=["line"])
    return lines


# Markup diagnostics -------------------------------------------------------------------


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markup.stored_pages(
        _t(spark, tables_dir, "captures"), _t(spark, tables_dir, "index_pages"), _t(spark, tables_dir, "detail_pages")
    )


def profile_markup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored page: length and counts of markup patterns used to debug selectors."""
    return markup.profile_markup(_pages(spark, tables_dir))


def class_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Div class strings that mention venues, listings or cards, with their counts."""
    return markup.class_census(_pages(spark, tables_dir))


def match_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markup around the first venue mention on each stored page."""
    return markup.match_context(_pages(spark, tables_dir))


def profile_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member paths and JSON types found in stored response bodies."""
    return markup.profile_payloads(_t(spark, tables_dir, "captures"))


# Detail pages -------------------------------------------------------------------------


def extract_json_ld(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types and list positions of the JSON-LD blocks on detail pages."""
    return details.extract_json_ld(_t(spark, tables_dir, "detail_pages"))


def extract_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours, amenities, ordering link and reviews of each detail page, joined to stored venues."""
    return details.extract_details(_t(spark, tables_dir, "detail_pages"), _t(spark, tables_dir, "venues"))


def menu_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dishes added, removed or repriced between successive pages of a venue."""
    return menus.menu_changes(_t(spark, tables_dir, "venue_pages"))


def venue_record_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete venue records from saved listing and detail pages, accepted or quarantined."""
    out = crawl.Outputs(output_dir(spark, out_dir, "venue_records"))
    return records.venue_record_build(_t(spark, tables_dir, "listing_pages"), _t(spark, tables_dir, "venue_pages"), out)


def detail_phase_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored venues filled from their detail pages, and the visits still to make."""
    out = crawl.Outputs(output_dir(spark, out_dir, "detail_phase"))
    tables = (_t(spark, tables_dir, n) for n in ("venues", "city_queue", "venue_pages"))
    return records.detail_phase_load(*tables, out)


def saved_page_load(spark: SparkSession, tables_dir: str, pages_dir: str, out_dir: str | None = None) -> DataFrame:
    """Venues of a folder of saved listing pages, merged into the stored table."""
    out = crawl.Outputs(output_dir(spark, out_dir, "saved_pages"))
    return records.saved_page_load(saved_pages.read_saved_pages(spark, pages_dir), _t(spark, tables_dir, "venues"), out)


def venue_url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review URLs from detail pages and cards, marked valid or not."""
    cards_df = profiles.extract_venues_card(_t(spark, tables_dir, "captures"))
    return details.venue_url_filter(_t(spark, tables_dir, "detail_pages"), cards_df)


# Run outputs and seeds ----------------------------------------------------------------


def run_output_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Command-line run outputs unpacked into run and venue rows."""
    return run_outputs.run_output_load(_t(spark, tables_dir, "run_outputs"))


def route_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each run output as a completed or error status event; appends them."""
    events = run_outputs.route_results(_t(spark, tables_dir, "run_outputs"))
    sinks.write_table(events, output_dir(spark, out_dir, "status_events"), mode="append")
    return events


def append_run_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run-log rows for command-line run outputs; appends them to the log table."""
    rows = run_outputs.append_run_log(_t(spark, tables_dir, "run_outputs"), _t(spark, tables_dir, "city_queue"))
    sinks.write_table(rows.drop("run_id"), output_dir(spark, out_dir, "run_logs"), mode="append")
    return rows.select(
        "run_id", "city_path", "city_name", "state_name", "status", "restaurants_found", "pages_scraped",
        "error_message", "started_at", "completed_at",
    )


def seed_selection(spark: SparkSession, tables_dir: str, mode: str = "all") -> DataFrame:
    """City URLs of the newest seed configuration for a selection mode."""
    return seeds.seed_selection(_t(spark, tables_dir, "city_configs"), mode)


# Cycles, snapshots and refresh --------------------------------------------------------


def scheduling_cycle(spark: SparkSession, tables_dir: str, k: int = 3, out_dir: str | None = None) -> DataFrame:
    """One scheduling round: claim the next cities and plan their requests."""
    out = crawl.Outputs(output_dir(spark, out_dir, "scheduling_cycle"))
    return queue_cycles.scheduling_cycle(_t(spark, tables_dir, "city_queue"), out, k)


def retry_cycle(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Failed cities whose backoff has expired, put back as pending."""
    out = crawl.Outputs(output_dir(spark, out_dir, "retry_cycle"))
    return queue_cycles.retry_cycle(_t(spark, tables_dir, "run_logs"), _t(spark, tables_dir, "city_queue"), out)


def queue_batch_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Queue rows loaded in batches where a batch with an invalid row is lost whole."""
    out = crawl.Outputs(output_dir(spark, out_dir, "queue_batch_load"))
    return queue_cycles.queue_batch_load(_t(spark, tables_dir, "city_queue"), out)


def catalog_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Index pages to catalogs and a rebuilt queue written as a new table."""
    out = crawl.Outputs(output_dir(spark, out_dir, "catalog_build"))
    return queue_cycles.catalog_build(_t(spark, tables_dir, "index_pages"), out)


def monitoring_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The dashboard row; writes every monitoring list from the same table snapshot."""
    out = crawl.Outputs(output_dir(spark, out_dir, "monitoring_snapshot"))
    return monitoring.monitoring_snapshot(
        _t(spark, tables_dir, "city_queue"), _t(spark, tables_dir, "venues"), _t(spark, tables_dir, "run_logs"), out
    )


def venue_change_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per venue, first sightings, changes, disappearances and returns across runs."""
    return timeline.venue_change_timeline(_t(spark, tables_dir, "captures"))


def _all_sightings(spark: SparkSession, tables_dir: str) -> sightings.Sightings:
    return sightings.sightings(_t(spark, tables_dir, "captures").unionByName(_t(spark, tables_dir, "recrawls")))


def venue_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None, history_dir: str | None = None) -> DataFrame:
    """Dated history of all venues, written as a table.

    ``history_dir`` is an earlier history; the captures then have to be of later runs and extend it.
    """
    known = spark.read.parquet(history_dir) if history_dir else None
    path = output_dir(spark, out_dir, "venue_history")
    sinks.write_table(history.venue_history(_all_sightings(spark, tables_dir), known), path)
    return spark.read.parquet(path)


def city_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly venue counts and changes per city."""
    seen = _all_sightings(spark, tables_dir)
    return history.city_trends(timeline.changes_of(seen), history.venue_history(seen), seen.runs)


def full_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Catalog, queue rebuild, listing load, queue updates and reports in one run."""
    out = crawl.Outputs(output_dir(spark, out_dir, "full_refresh"))
    t = {n: _t(spark, tables_dir, n) for n in
         ("index_pages", "captures", "venues", "city_queue", "run_logs", "status_events")}
    return refresh.full_refresh(
        t["index_pages"], t["captures"], t["venues"], t["city_queue"], t["run_logs"], t["status_events"], out
    )


# Streams ------------------------------------------------------------------------------
# Each reads its table from ``tables_dir`` as a file stream (the pattern in the path matches
# a single file as well as a folder of parts), processes all
# available input (restartable from the state folder), and returns the final state.


def capture_stream_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The listing load as a restartable stream over capture files."""
    state = output_dir(spark, out_dir, "capture_stream")
    stream = capture_ingest.read_capture_stream(spark, f"{tables_dir}/captures.parque[t]")
    return capture_ingest.capture_stream_ingest(spark, stream, _t(spark, tables_dir, "venues"), state)


def queue_status_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current queue state maintained from a stream of status events."""
    state = output_dir(spark, out_dir, "queue_status_stream")
    stream = queue_status.read_event_stream(spark, f"{tables_dir}/status_events.parque[t]")
    return queue_status.queue_status_stream(spark, stream, _t(spark, tables_dir, "city_queue"), state)


def run_health_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trailing 24-hour run health per hour from a stream of run logs."""
    state = output_dir(spark, out_dir, "run_health_stream")
    stream = run_health.read_log_stream(spark, f"{tables_dir}/run_logs.parque[t]")
    return run_health.run_health_stream(spark, stream, state)


def resolve_city_paths_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location path of each index page read from its scripts, else its URL."""
    return catalog.resolve_city_paths_service(_t(spark, tables_dir, "index_pages"))


def profile_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card read by three crawler profiles side by side, flagging disagreements."""
    return card_fields.profile_agreement(_t(spark, tables_dir, "captures"))
