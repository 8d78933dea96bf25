"""State and city catalog from captured directory index pages, and the queue built from it.

Index pages are parsed once into element tables; links become rows with
their 1-based order on the page, so repeated links stay apart.  Listing
counts are read only from plain ``Name (n)`` link texts: a count written
with a thousands separator does not match and gives no row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.fields import priority
from verdant.functions.html import text_of, with_elements
from verdant.functions.ranking import global_rank, with_single_row
from verdant.functions.select import attr
from verdant.operators.cards import spread
from verdant.settings import AS_OF, SITE, checkpointed, ts_lit

# Link text "Name (n)": the name and its listing count.
LINK_COUNT = r"^(.+?)\s*\(([0-9]+)\)"
STATE_LINK = r"/north_america/usa/[^/]+/$"
CITY_LINK = r"/north_america/usa/([^/]+)/[^/]+/$"


def parsed_index_pages(index_pages: DataFrame) -> DataFrame:
    """Index pages with their element tables."""
    pages = spread(index_pages.select("page_id", "url", "fetched_at", "body"))
    return with_elements(pages, "body")


def page_links(parsed: DataFrame) -> DataFrame:
    """One row per ``a`` element: page_id, url, fetched_at, link_no, href, text."""
    anchors = F.filter(F.col("elements"), lambda e: e["tag"] == "a")
    links = parsed.select(
        "page_id", "url", "fetched_at", "stripped", F.posexplode(anchors).alias("pos", "a")
    )
    return links.select(
        "page_id",
        "url",
        "fetched_at",
        (F.col("pos") + 1).cast("int").alias("link_no"),
        attr(F.col("a"), "href").alias("href"),
        text_of(F.col("a"), F.col("stripped")).alias("text"),
    )


def _last_part(href: Column) -> Column:
    parts = F.filter(F.split(href, "/"), lambda p: p != "")
    return F.try_element_at(parts, F.lit(-1))


def _name_and_count(text: Column) -> tuple[Column, Column]:
    hit = F.coalesce(text.rlike(LINK_COUNT), F.lit(False))
    name = F.regexp_replace(F.regexp_extract(text, LINK_COUNT, 1), r"(?U)^\s+|\s+$", "")
    count = F.regexp_extract(text, LINK_COUNT, 2).try_cast("int")
    return F.when(hit, name), F.when(hit, count)


def states_from_links(links: DataFrame, site: str = SITE) -> DataFrame:
    name, count = _name_and_count(F.col("text"))
    rows = links.filter(F.coalesce(F.col("href").rlike(STATE_LINK), F.lit(False)) & name.isNotNull())
    return rows.select(
        "page_id",
        "link_no",
        name.alias("state"),
        _last_part(F.col("href")).alias("state_path"),
        count.alias("total_entries"),
        F.concat(F.lit(site), F.col("href")).alias("url"),
    )


def extract_states(index_pages: DataFrame, site: str = SITE) -> DataFrame:
    """State catalog rows from country-page links: name, path, listing count, URL."""
    return states_from_links(page_links(parsed_index_pages(index_pages)), site)


def cities_from_links(links: DataFrame, states: DataFrame, site: str = SITE) -> DataFrame:
    """City rows from state pages: links one level under the page's own state."""
    page_path = F.regexp_replace(F.coalesce(F.try_parse_url(F.col("url"), F.lit("PATH")), F.lit("")), r"^/+|/+$", "")
    page_state = F.regexp_extract(page_path, r"^north_america/usa/([^/]+)$", 1)
    first_state = states.groupBy("state_path").agg(
        F.min_by("state", F.struct("page_id", "link_no")).alias("page_state_name")
    )
    tagged = links.withColumn("page_state_path", page_state)
    on_state_pages = tagged.join(
        first_state, tagged["page_state_path"] == first_state["state_path"], "inner"
    ).drop("state_path")
    name, count = _name_and_count(F.col("text"))
    link_state = F.regexp_extract(F.col("href"), CITY_LINK, 1)
    under = F.coalesce(F.col("href").rlike(CITY_LINK), F.lit(False)) & (link_state == F.col("page_state_path"))
    rows = on_state_pages.filter(under & name.isNotNull())
    return rows.select(
        "page_id",
        "link_no",
        F.col("page_state_name").alias("state"),
        F.col("page_state_path").alias("state_path"),
        name.alias("city"),
        _last_part(F.col("href")).alias("city_path"),
        count.alias("entries"),
        F.regexp_replace(F.col("href"), r"^/+|/+$", "").alias("full_path"),
        F.concat(F.lit(site), F.col("href")).alias("url"),
        "fetched_at",
    )


def catalog_links(index_pages: DataFrame) -> DataFrame:
    """Link rows of every index page, checkpointed: states and cities both read them."""
    return checkpointed(page_links(parsed_index_pages(index_pages)))


def extract_cities(index_pages: DataFrame, site: str = SITE, with_fetch_time: bool = False) -> DataFrame:
    """City catalog rows from state index pages, with full paths; no deduplication."""
    links = catalog_links(index_pages)
    cities = cities_from_links(links, states_from_links(links, site), site)
    return cities if with_fetch_time else cities.drop("fetched_at")


def resolve_city_paths(index_pages: DataFrame) -> DataFrame:
    """Pipe-joined location path of each index page, from its breadcrumb or else its URL."""
    parsed = parsed_index_pages(index_pages)
    crumbs = F.filter(F.col("elements"), lambda e: F.array_contains(e["classes"], "breadcrumb"))
    items = F.filter(
        F.col("elements"),
        lambda e: (e["tag"] == "li") & F.exists(crumbs, lambda c: F.array_contains(e["path"], c["id"])),
    )
    last_li = F.try_element_at(items, F.lit(-1))
    crumb_path = attr(last_li, "data-path")
    url_path = F.replace(
        F.regexp_replace(F.coalesce(F.try_parse_url(F.col("url"), F.lit("PATH")), F.lit("")), r"^/+|/+$", ""),
        F.lit("/"),
        F.lit("|"),
    )
    return parsed.select(
        "page_id",
        F.coalesce(crumb_path, url_path).alias("path"),
        F.when(crumb_path.isNotNull(), F.lit("breadcrumb")).otherwise(F.lit("url")).alias("source"),
    )


def catalog_totals(cities: DataFrame, top: int = 10) -> DataFrame:
    """Top states by summed entries, with city and entry totals over all rows."""
    totals = cities.agg(F.count("*").alias("total_cities"), F.sum("entries").cast("bigint").alias("total_entries"))
    per_state = cities.groupBy("state").agg(F.sum("entries").cast("bigint").alias("state_entries"))
    order = [F.col("state_entries").desc(), F.col("state").asc_nulls_last()]
    best = per_state.orderBy(*order).limit(top)
    ranked = best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "state", "state_entries")
    return with_single_row(ranked, totals)


def rank_catalog(states: DataFrame, cities: DataFrame) -> DataFrame:
    """Top 10 states and top 20 cities by listing entries."""
    s_order = [F.col("total_entries").desc(), F.col("state_path"), F.col("page_id"), F.col("link_no")]
    c_order = [F.col("entries").desc(), F.col("full_path"), F.col("page_id"), F.col("link_no")]
    top_states = states.orderBy(*s_order).limit(10).select(
        F.lit("state").alias("level"),
        F.row_number().over(Window.orderBy(*s_order)).cast("int").alias("rank"),
        F.col("state").alias("name"),
        F.col("state_path").alias("path"),
        F.col("total_entries").alias("entries"),
    )
    top_cities = cities.orderBy(*c_order).limit(20).select(
        F.lit("city").alias("level"),
        F.row_number().over(Window.orderBy(*c_order)).cast("int").alias("rank"),
        F.col("city").alias("name"),
        F.col("full_path").alias("path"),
        "entries",
    )
    return top_states.unionByName(top_cities)


def build_queue(cities: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """File-form queue: catalog rows plus tracking columns, status ``ready``."""
    return cities.select(
        "page_id", "link_no", "state", "state_path", "city", "city_path", "entries", "full_path", "url",
        F.lit("ready").alias("trigger_status"),
        F.lit(None).cast("timestamp").alias("last_scraped"),
        priority(F.col("entries")).alias("scrape_priority"),
        F.lit(None).cast("int").alias("restaurants_found"),
        F.lit(None).cast("string").alias("last_error"),
        F.lit(0).alias("retry_count"),
        ts_lit(as_of).alias("created_at"),
    )


CATALOG_CSV_COLUMNS = ["state", "state_path", "city", "city_path", "entries", "full_path", "url"]


def catalog_lines(cities: DataFrame) -> DataFrame:
    """City rows numbered in export order: entries descending, then path and link order."""
    order = [F.col("entries").desc(), F.col("full_path"), F.col("page_id"), F.col("link_no")]
    ranked = global_rank(cities, order, name="line")
    return ranked.select("line", *CATALOG_CSV_COLUMNS)


def queue_from_catalog(cities_with_time: DataFrame, site: str = SITE) -> DataFrame:
    """One pending queue row per full path: the newest page's row wins, then the
    smallest page id, then the first link on the page."""
    best = cities_with_time.groupBy("full_path").agg(
        F.max_by(
            F.struct("state", "city", "entries", "city_path"),
            F.struct(F.col("fetched_at"), -F.col("page_id"), -F.col("link_no")),
        ).alias("r")
    )
    state_key = F.regexp_replace(F.lower(F.col("r.state")), " ", "_")
    return best.select(
        "full_path",
        F.col("r.state").alias("state"),
        F.col("r.city").alias("city"),
        F.col("r.entries").alias("entries"),
        F.concat(F.lit(site + "/"), F.col("full_path"), F.lit("/")).alias("url"),
        F.lit("pending").alias("trigger_status"),
        priority(F.col("r.entries")).alias("scrape_priority"),
        F.lit(0).alias("retry_count"),
        F.concat_ws("_", F.col("r.city_path"), state_key).alias("queue_key"),
    )


# A city path quoted in a page script that mentions "path".
SCRIPT_PATH = r"[\"']([^\"']*north_america[^\"']*)[\"']"


def resolve_city_paths_service(index_pages: DataFrame, site: str = SITE) -> DataFrame:
    """Location path the way the web service reads it: the first quoted
    ``north_america`` path containing '/' inside a script that mentions "path",
    else the URL without the site root; '/' written as '|'."""
    parsed = parsed_index_pages(index_pages)
    scripts = F.filter(F.col("elements"), lambda e: e["tag"] == "script")

    def candidate(s: Column) -> Column:
        content = F.substr(F.col("body"), s["inner_start"] + 1, s["inner_end"] - s["inner_start"])
        found = F.regexp_extract(content, SCRIPT_PATH, 1)
        usable = F.lower(content).contains("path") & (found != "") & found.contains("/")
        return F.when(usable, found)

    from_script = F.try_element_at(F.filter(F.transform(scripts, candidate), lambda p: p.isNotNull()), F.lit(1))
    from_url = F.regexp_replace(F.replace(F.col("url"), F.lit(site + "/"), F.lit("")), r"^/+|/+$", "")
    path = F.coalesce(from_script, F.when(from_url != "", from_url))
    return parsed.select(
        "page_id",
        F.replace(path, F.lit("/"), F.lit("|")).alias("path"),
        F.when(from_script.isNotNull(), F.lit("script")).when(path.isNotNull(), F.lit("url")).alias("source"),
    )
