"""Reports over the stored venue table, and the one-row monitoring dashboard."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.fields import slug
from verdant.functions.ranking import global_rank, with_single_row
from verdant.operators.venue_records import complete_record, strict_reasons
from verdant.settings import AS_OF, ts_lit

RECENT = timedelta(hours=24)


def latest_stored(venues: DataFrame) -> DataFrame:
    """One stored row per venue_id: latest updated_at, then greatest id."""
    order = F.struct(F.col("updated_at"), F.col("id"))
    best = venues.groupBy("venue_id").agg(F.max(order).alias("_best"))
    return venues.join(
        best,
        (venues["venue_id"] == best["venue_id"]) & (F.struct(venues["updated_at"], venues["id"]) == best["_best"]),
        "left_semi",
    )


def top_cities(venues: DataFrame, n: int = 20) -> DataFrame:
    """The n city paths with the most stored venues."""
    counts = venues.groupBy("city_path").agg(F.count("*").alias("restaurant_count"))
    order = [F.col("restaurant_count").desc(), F.col("city_path").asc_nulls_last()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "city_path", "restaurant_count"
    )


TOP_CITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, city_path ASC NULLS LAST) AS INTEGER) AS rank,
       city_path, count(*) AS restaurant_count
FROM venues GROUP BY city_path QUALIFY rank <= 20
"""


def venue_slugs(venues: DataFrame) -> DataFrame:
    """URL slug of every stored venue from its name and listing id."""
    return venues.select("id", "venue_id", slug(F.col("name"), F.col("venue_id")).alias("slug"))


VENUE_SLUGS_SQL = """
SELECT id, venue_id,
       regexp_replace(regexp_replace(regexp_replace(lower(name), '[^a-z0-9\\s-]', '', 'g'), '\\s+', '-', 'g'), '-+', '-', 'g')
       || '-' || venue_id AS slug
FROM venues
"""

# Relative accuracy parameter of the quantile sketch: rank error about n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_rating_quantiles(venues: DataFrame) -> DataFrame:
    """Approximate quartiles of stored ratings per state with a mergeable quantile sketch."""
    rated = venues.filter(F.col("rating").isNotNull() & (F.col("rating") > 0)).select(
        "state_name", F.col("rating").cast("double").alias("rating")
    )
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    agg = rated.groupBy("state_name").agg(F.count("*").alias("n"), q.alias("_q"))
    return agg.select(
        "state_name",
        "n",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
    )


def dashboard(queue: DataFrame, venues: DataFrame, logs: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """One row: queue counts, stored venue counts, and recent run-log health.

    Three single-row conditional aggregates put side by side; every table is
    scanned once with the columns it needs.
    """
    status = F.col("trigger_status")
    q = queue.agg(
        F.count_if(status == "pending").alias("pending_cities"),
        F.count_if(status == "running").alias("running_cities"),
        F.count_if(status == "completed").alias("completed_cities"),
        F.count_if(status == "error").alias("error_cities"),
    )
    t = F.col("type")
    v = venues.agg(
        F.count("*").alias("total_restaurants"),
        F.count_if(t == "vegan").alias("vegan_restaurants"),
        F.count_if(t == "vegetarian").alias("vegetarian_restaurants"),
        F.count_if(t.isin("veg-options", "veg-friendly")).alias("veg_friendly_restaurants"),
    )
    recent = F.col("started_at") > ts_lit(as_of - RECENT)
    done = F.col("status") == "completed"
    lg = logs.agg(
        F.count_if(recent).alias("scrapes_last_24h"),
        F.count_if(recent & (F.col("status") == "error")).alias("errors_last_24h"),
        F.avg(F.when(recent & done, F.col("duration_seconds"))).cast("double").alias("avg_duration_seconds_24h"),
        F.avg(F.when(done, F.col("restaurants_found"))).cast("double").alias("avg_restaurants_per_city"),
        F.max("started_at").alias("last_scrape_time"),
    )
    return with_single_row(with_single_row(q, v), lg)


DASHBOARD_SQL = """
SELECT * FROM
 (SELECT count(*) FILTER (WHERE trigger_status = 'pending') AS pending_cities,
         count(*) FILTER (WHERE trigger_status = 'running') AS running_cities,
         count(*) FILTER (WHERE trigger_status = 'completed') AS completed_cities,
         count(*) FILTER (WHERE trigger_status = 'error') AS error_cities FROM city_queue) q,
 (SELECT count(*) AS total_restaurants,
         count(*) FILTER (WHERE type = 'vegan') AS vegan_restaurants,
         count(*) FILTER (WHERE type = 'vegetarian') AS vegetarian_restaurants,
         count(*) FILTER (WHERE type IN ('veg-options', 'veg-friendly')) AS veg_friendly_restaurants FROM venues) v,
 (SELECT count(*) FILTER (WHERE started_at > TIMESTAMPTZ '2024-01-30 00:00:00+00') AS scrapes_last_24h,
         count(*) FILTER (WHERE started_at > TIMESTAMPTZ '2024-01-30 00:00:00+00' AND status = 'error') AS errors_last_24h,
         avg(duration_seconds) FILTER (WHERE started_at > TIMESTAMPTZ '2024-01-30 00:00:00+00' AND status = 'completed')::DOUBLE
           AS avg_duration_seconds_24h,
         avg(restaurants_found) FILTER (WHERE status = 'completed')::DOUBLE AS avg_restaurants_per_city,
         max(started_at) AS last_scrape_time FROM run_logs) l
"""


def shortest_decimal(value: Column) -> Column:
    """Decimal text without trailing zeros (4.0 -> '4', 30.26720000 -> '30.2672');
    empty when NULL or zero."""
    text = value.cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    trimmed = F.regexp_replace(trimmed, r"^-0$", "0")
    return F.when(value.isNull() | (value == 0), F.lit("")).otherwise(trimmed)


def _quoted(text: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(F.coalesce(text, F.lit("")), F.lit('"'), F.lit('""')), F.lit('"'))


FLAT_CSV_HEADER = (
    "id,name,type,rating,reviewCount,priceRange,lat,lng,address,phone,description,features,isOpen,isTopRated,listingUrl"
)


def export_flat_lines(venues: DataFrame) -> DataFrame:
    """One 15-field CSV line per stored venue (header in ``FLAT_CSV_HEADER``)."""
    fields = [
        F.coalesce(F.col("venue_id"), F.lit("")),
        _quoted(F.col("name")),
        F.coalesce(F.col("type"), F.lit("")),
        shortest_decimal(F.col("rating")),
        shortest_decimal(F.col("review_count")),
        F.coalesce(F.col("price_range"), F.lit("")),
        shortest_decimal(F.col("latitude")),
        shortest_decimal(F.col("longitude")),
        _quoted(F.col("address")),
        F.coalesce(F.col("phone"), F.lit("")),
        F.lit('""'),
        F.concat(F.lit('"'), F.coalesce(F.array_join(F.col("features"), ", "), F.lit("")), F.lit('"')),
        F.lit("false"),
        F.lit("false"),
        F.lit(""),
    ]
    return venues.select("venue_id", F.concat_ws(",", *fields).alias("line"))


def nest_venues(venues: DataFrame) -> DataFrame:
    """Flat stored rows in both nested record shapes.

    ``record``: address, coordinates, contact, diet and hours sub-objects with
    the record model's defaults (trimmed name, coordinates only when both are
    present and in range, diet flags from the type label).  ``listing``: the
    complete venue record with its 13 sub-objects, as far as a stored row fills them.
    """
    name = F.regexp_replace(F.coalesce(F.col("name"), F.lit("")), r"(?U)^\s+|\s+$", "")
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    located = lat.between(-90, 90) & lon.between(-180, 180)
    low_type = F.lower(F.col("type"))
    record = F.struct(
        F.col("venue_id").alias("id"),
        name.alias("name"),
        F.struct(
            F.col("address").alias("street"),
            F.col("city_name").alias("city"),
            F.col("state_name").alias("state"),
            F.coalesce(F.col("country_code"), F.lit("US")).alias("country"),
        ).alias("address"),
        F.when(located, F.struct(F.round(lat, 6).alias("latitude"), F.round(lon, 6).alias("longitude"))).alias(
            "coordinates"
        ),
        F.struct(
            F.nullif(F.col("phone"), F.lit("")).alias("phone"),
            F.nullif(F.col("website"), F.lit("")).alias("website"),
        ).alias("contact"),
        F.struct(
            (low_type == "vegan").alias("is_fully_vegan"),
            low_type.isin("vegan", "vegetarian", "veg-options", "veg-friendly").alias("has_vegan_options"),
            F.col("type").alias("category"),
        ).alias("diet"),
        F.struct(F.lit(None).cast("string").alias("status"), F.array().cast("array<string>").alias("periods")).alias(
            "hours"
        ),
        F.col("rating").cast("double").alias("rating"),
        F.coalesce(F.col("review_count"), F.lit(0)).alias("review_count"),
        F.coalesce(F.col("cuisine_tags"), F.array().cast("array<string>")).alias("cuisine_tags"),
        F.col("scraped_at").alias("scraped_at"),
    )
    facts = {
        "street": F.col("address"), "city": F.col("city_name"), "state": F.col("state_name"), "country": F.col("country_code"),
        "price_level": F.length("price_range"), "phone": F.nullif(F.col("phone"), F.lit("")),
        "website": F.nullif(F.col("website"), F.lit("")), "amenities": F.col("features"), "category_label": F.col("type"),
        "ld_position": F.col("page_number"), "fetched_at": F.col("scraped_at"),
    }
    nested = venues.withColumn("record", record).withColumns(facts)
    return nested.select("id", "venue_id", "record", complete_record(nested.columns).alias("listing"))


def validate_venues_strict(venues: DataFrame) -> DataFrame:
    """Check the complete record of each stored row against the strict rules (``strict_reasons``)."""
    nested = nest_venues(venues).select("id", "venue_id", strict_reasons(F.col("listing")).alias("reasons"))
    return nested.withColumn("valid", F.size("reasons") == 0)


def stored_completeness_points(venues: DataFrame) -> Column:
    """Completeness points (8 per essential, 7 per important, 5 per nice field) of a stored row."""

    def present(c: Column) -> Column:
        return F.coalesce((c.cast("string") != "") & (c.cast("string").rlike(r"[^0.]")), F.lit(False)).cast("int")

    essential = (
        present(F.col("name"))
        + (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).cast("int")
        + F.col("type").isin("vegan", "vegetarian", "veg-options", "veg-friendly").cast("int")
    )
    important = present(F.col("rating")) + present(F.col("phone"))
    nice = present(F.col("price_range")) + F.coalesce(F.size("cuisine_tags") > 0, F.lit(False)).cast("int")
    return F.coalesce(essential, F.lit(0)) * 8 + F.coalesce(important, F.lit(0)) * 7 + F.coalesce(nice, F.lit(0)) * 5


def select_for_detail(venues: DataFrame, queue: DataFrame, min_rating: float = 4.0) -> DataFrame:
    """Stored venues worth a detail-page visit, popular cities first.

    A venue qualifies when it is rated at least ``min_rating`` or misses a
    critical field (coordinates, phone, rating); venues whose listing record
    is already complete are skipped.  Cities are ordered by listing entries
    from the queue, then venues by rating; ``rank`` is the place in this order.
    """
    stored = latest_stored(venues)
    missing = F.array_compact(
        F.array(
            F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("coordinates")),
            F.when(F.coalesce(F.col("phone"), F.lit("")) == "", F.lit("phone")),
            F.when(F.coalesce(F.col("rating"), F.lit(0)) == 0, F.lit("rating")),
        )
    )
    points = stored_completeness_points(stored)
    scored = stored.select(
        "id", "venue_id", "name", "city_path", F.col("rating").cast("double").alias("rating"), missing.alias("missing"),
        points.alias("points"),
    )
    high = F.coalesce(F.col("rating") >= min_rating, F.lit(False))
    complete = (F.size("missing") == 0) & (F.col("points") >= 45)
    picked = scored.filter((high | (F.size("missing") > 0)) & ~complete)
    entries = queue.groupBy("full_path").agg(F.max("entries").alias("city_entries"))
    joined = picked.join(entries, picked["city_path"] == entries["full_path"], "left").drop("full_path")
    reason = F.when(F.size("missing") > 0, F.concat(F.lit("missing "), F.array_join("missing", ", "))).otherwise(
        F.lit("highly rated")
    )
    chosen = joined.select(
        "id", "venue_id", "name", "city_path", "city_entries", "rating", "missing", reason.alias("reason")
    )
    order = [F.desc_nulls_last("city_entries"), F.asc("city_path"), F.desc_nulls_last("rating"), F.asc("venue_id")]
    return global_rank(chosen, order)


# The flat export line in SQL (numbers without trailing zeros; empty when NULL or zero).
EXPORT_FLAT_LINES_SQL = """
WITH v AS (
  SELECT *,
    CASE WHEN rating IS NULL OR rating = 0 THEN ''
         ELSE regexp_replace(regexp_replace(CAST(rating AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '') END AS r,
    CASE WHEN review_count IS NULL OR review_count = 0 THEN '' ELSE CAST(review_count AS VARCHAR) END AS n,
    CASE WHEN latitude IS NULL OR latitude = 0 THEN ''
         ELSE regexp_replace(regexp_replace(CAST(latitude AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '') END AS la,
    CASE WHEN longitude IS NULL OR longitude = 0 THEN ''
         ELSE regexp_replace(regexp_replace(CAST(longitude AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '') END AS lo
  FROM venues
)
SELECT venue_id,
       concat_ws(',', coalesce(venue_id, ''), '"' || replace(coalesce(name, ''), '"', '""') || '"', coalesce(type, ''),
                 r, n, coalesce(price_range, ''), la, lo,
                 '"' || replace(coalesce(address, ''), '"', '""') || '"', coalesce(phone, ''), '""',
                 '"' || coalesce(array_to_string(features, ', '), '') || '"', 'false', 'false', '') AS line
FROM v
"""
