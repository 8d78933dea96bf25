"""Seed city configuration: resolve a selection mode to city URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED_SCHEMA = (
    "cities map<string,string>, priority_cities array<string>, test_cities array<string>, "
    "regions map<string,array<string>>"
)


def newest_config(configs: DataFrame) -> DataFrame:
    """The configuration row with the latest ``loaded_at`` (then greatest id), parsed."""
    best = configs.agg(F.max_by(F.struct("config_id", "doc"), F.struct("loaded_at", "config_id")).alias("c"))
    return best.select(F.from_json("c.doc", SEED_SCHEMA).alias("cfg"))


def seed_selection(configs: DataFrame, mode: str = "all") -> DataFrame:
    """One row per distinct selected name: its URL when the configuration knows it,
    and the first region (document order) that lists it."""
    cfg = newest_config(configs)
    if mode == "all":
        names = F.map_keys("cfg.cities")
    elif mode == "priority":
        names = F.col("cfg.priority_cities")
    elif mode == "test":
        names = F.col("cfg.test_cities")
    elif mode.startswith("region:"):
        names = F.try_element_at(F.col("cfg.regions"), F.lit(mode.split(":", 1)[1]))
    else:
        raise ValueError(f"unknown seed mode {mode!r}")
    regions = F.map_entries("cfg.regions")
    picked = cfg.select(F.explode(F.array_distinct(F.coalesce(names, F.array().cast("array<string>")))).alias("name"),
                        "cfg")
    first_region = F.try_element_at(
        F.filter(regions, lambda e: F.array_contains(e["value"], F.col("name"))), F.lit(1)
    )["key"]
    url = F.try_element_at(F.col("cfg.cities"), F.col("name"))
    return picked.select("name", url.alias("url"), url.isNotNull().alias("resolved"), first_region.alias("region"))
