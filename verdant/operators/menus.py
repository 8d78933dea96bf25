"""Menus over time: what changed from one captured page of a venue to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.operators.details import page_details


def _names(menu: Column) -> Column:
    return F.transform(menu, lambda d: d["item"])


def menu_changes(pages: DataFrame) -> DataFrame:
    """One row per page and dish that was added, removed or repriced since the venue's page before it.

    Pages are compared in the order of ``fetched_at`` and ``page_id``.  A page
    without any dish is left out: it lacks its menu, not its dishes.  Dishes
    are told apart by their text; one that a page repeats counts once, with
    its first price.
    """
    menus = page_details(pages.select("page_id", "venue_id", "fetched_at", "body")).select(
        "page_id", "venue_id", "fetched_at", "menu"
    )
    once = F.filter("menu", lambda d, i: F.array_position(_names(F.col("menu")), d["item"]) == i + 1)
    menus = menus.where(F.size("menu") > 0).withColumn("menu", once)
    in_time = Window.partitionBy("venue_id").orderBy("fetched_at", "page_id")
    pairs = menus.withColumn("before", F.lag("menu").over(in_time)).where("before is not null")
    none = F.lit(None).cast("double")

    def change(item: Column, kind: Column, old: Column, new: Column) -> Column:
        return F.struct(item.alias("item"), kind.alias("change"), old.alias("old_price"), new.alias("new_price"))

    def since(dish: Column) -> Column:
        at = F.array_position(_names(F.col("before")), dish["item"]).cast("int")
        old = F.get("before", at - 1)["price"]
        kind = F.when(at == 0, F.lit("added")).when(~old.eqNullSafe(dish["price"]), F.lit("price_changed"))
        return change(dish["item"], kind, old, dish["price"])

    gone = F.filter("before", lambda d: ~F.array_contains(_names(F.col("menu")), d["item"]))
    removed = F.transform(gone, lambda d: change(d["item"], F.lit("removed"), d["price"], none))
    changes = F.concat(F.filter(F.transform("menu", since), lambda c: c["change"].isNotNull()), removed)
    return pairs.select("venue_id", "page_id", "fetched_at", F.explode(changes).alias("c")).select(
        "venue_id", "page_id", "c.item", "c.change", "c.old_price", "c.new_price", F.col("fetched_at").alias("changed_at")
    )
