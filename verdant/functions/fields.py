"""Field rules as Column expressions: numbers, coordinates, names, tags, slugs.

All of these are built-in Spark functions (regexp, try_cast, transform), so
they run without Python.  Digit classes are
written ``[0-9]`` because the rules accept ASCII digits only.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Number patterns used by the listing profiles.
_NUM = r"(-?[0-9]+\.?[0-9]*)"
_SIGNED = r"([+-]?[0-9]+\.?[0-9]*)"

# Coordinate patterns of a maps link, one per profile family.
COORD_PAGED_Q = r"[?&]q=" + _NUM + "," + _NUM
COORD_AT = "@" + _NUM + "," + _NUM
COORD_BASE = "q=" + _NUM + "," + _NUM
COORD_PLUS = "q=" + _SIGNED + "," + _SIGNED

_WS = r"(?U)^\s+|\s+$"


def utrim(c: Column) -> Column:
    """Trim Unicode white space at both ends (``trim`` strips spaces only)."""
    return F.regexp_replace(c, _WS, "")


def nonempty(c: Column) -> Column:
    """True when the text is neither NULL nor ''."""
    return F.coalesce(c != "", F.lit(False))


def first_decimal(text: Column) -> Column:
    """First ``[0-9]+\\.?[0-9]*`` in the text as a double, NULL if none."""
    return F.regexp_extract(text, r"([0-9]+\.?[0-9]*)", 1).try_cast("double")


def first_int(text: Column) -> Column:
    """First run of digits as an int, NULL if none ('(1,234 reviews)' gives 1)."""
    return F.regexp_extract(text, r"([0-9]+)", 1).try_cast("int")


def parenthesised_int(text: Column) -> Column:
    """Digits of the first ``(digits)``, NULL if none ('(81 reviews)' gives NULL)."""
    return F.regexp_extract(text, r"\(([0-9]+)\)", 1).try_cast("int")


def coordinate_pair(href: Column, pattern: str) -> tuple[Column, Column]:
    """(latitude, longitude) of the first match of ``pattern``; NULL, NULL if none."""
    hit = F.coalesce(href.rlike(pattern), F.lit(False))
    lat = F.when(hit, F.regexp_extract(href, pattern, 1).try_cast("double"))
    lon = F.when(hit, F.regexp_extract(href, pattern, 2).try_cast("double"))
    return lat, lon


def paged_coordinates(href: Column) -> tuple[Column, Column]:
    """``[?&]q=lat,lng``, else ``@lat,lng``."""
    qlat, qlon = coordinate_pair(href, COORD_PAGED_Q)
    alat, alon = coordinate_pair(href, COORD_AT)
    hit = F.coalesce(href.rlike(COORD_PAGED_Q), F.lit(False))
    return F.when(hit, qlat).otherwise(alat), F.when(hit, qlon).otherwise(alon)


def model_coordinates(href: Column) -> tuple[Column, Column]:
    """Signed pair, both NULL unless in range, rounded to 6 places."""
    lat, lon = coordinate_pair(href, COORD_PLUS)
    ok = lat.between(-90, 90) & lon.between(-180, 180)
    return F.when(ok, F.round(lat, 6)), F.when(ok, F.round(lon, 6))


def title_case(text: Column) -> Column:
    """'_' as space, then upper-case every letter that starts the text or follows a
    non-letter and lower-case the others ('winston-salem' -> 'Winston-Salem')."""
    spaced = F.regexp_replace(text, "_", " ")
    pieces = F.split(spaced, r"(?<=\P{L})(?=\p{L})")
    return F.when(text.isNotNull(), F.array_join(F.transform(pieces, F.initcap), ""))


def path_parts(path: Column) -> Column:
    """Non-empty '/'-separated parts of a path."""
    return F.filter(F.split(path, "/"), lambda p: p != "")


def category(label: Column) -> Column:
    """Diet category of a type label: vegan, vegetarian, veg-friendly or NULL."""
    low = F.lower(label)
    return (
        F.when(low.contains("vegan") & ~low.contains("friendly"), F.lit("vegan"))
        .when(low.contains("vegetarian"), F.lit("vegetarian"))
        .when(low.contains("veg-friendly") | low.contains("vegan-friendly"), F.lit("veg-friendly"))
    )


def split_tags(text: Column) -> Column:
    """Comma-separated text to a list: pieces trimmed, empties dropped, order kept."""
    pieces = F.transform(F.split(F.coalesce(text, F.lit("")), ","), utrim)
    return F.filter(pieces, lambda p: p != "")


def clean_phone(text: Column) -> Column:
    """Keep ASCII digits, '+', '-', brackets and white space; trim the ends."""
    return utrim(F.regexp_replace(text, r"(?U)[^0-9+\-()\s]", ""))


def slug(name: Column, venue_id: Column) -> Column:
    """Lower-case; drop all but a-z, 0-9, white space and '-'; white-space runs to
    '-'; collapse '-' runs; append '-<id>'.  Edge hyphens survive."""
    s = F.regexp_replace(F.lower(name), r"(?U)[^a-z0-9\s-]", "")
    s = F.regexp_replace(s, r"(?U)\s+", "-")
    s = F.regexp_replace(s, r"-+", "-")
    return F.concat(s, F.lit("-"), venue_id)


def image_variant(url: Column, size: int) -> Column:
    """Replace the first ``/<digits>/`` segment of an image URL with ``/<size>/``."""
    return F.regexp_replace(url, r"^(.*?)/[0-9]+/", f"$1/{size}/")


def price_level(lit_icons: Column) -> Column:
    """Lit icon count clamped to 1..4."""
    return F.least(F.greatest(F.coalesce(lit_icons, F.lit(0)), F.lit(1)), F.lit(4))


def priority(entries: Column) -> Column:
    """high from 500 listings, medium from 100, else low."""
    return (
        F.when(entries >= 500, F.lit("high"))
        .when(entries >= 100, F.lit("medium"))
        .when(entries.isNotNull(), F.lit("low"))
    )


def json_document(text: Column) -> Column:
    """VARIANT of a text that is one JSON value from start to end, else NULL.

    ``try_parse_json`` stops after the first value, so the text becomes the first
    of two elements of an array, and the second is a hash of the text.  Whatever
    stands behind the value, even the end of an array, then shows in the elements.

    Of a repeated key, the last value counts.  Spark decides that by a session
    setting, which is made here.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64(text)
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    alone = (F.try_variant_get(parsed, "$[1]", "bigint") == mark) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(parsed, "$[0]", "variant"))
