"""Global ranks without funnelling rows through one task.

``row_number()`` over a window with no partition moves every row to a
single task.  Here the rows are range-partitioned and sorted by Spark's
distributed sort, each partition counts its rows, and the per-partition
offsets (one small row per partition) are broadcast back.  Ties must be
broken by the order columns so the sort is deterministic.

The sorted rows are written once to the shared checkpoint folder with their
partition number and place.  Counts and rows are both read from there: two
runs of the same sort may cut its partitions differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.settings import checkpointed

_LOW_BITS = (1 << 33) - 1


def _sorted_once(df: DataFrame, order: list[Column]) -> DataFrame:
    """The sorted rows with ``_part`` (sort partition) and ``_idx`` (place in it, from 0), materialised."""
    placed = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    place = {"_part": F.shiftright("_mid", 33), "_idx": F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))}
    return checkpointed(placed.withColumns(place).drop("_mid"))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based ``name`` column following ``order`` over the whole frame."""
    ordered = _sorted_once(df, order)
    counts = ordered.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    ranked = ordered.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + 1).cast("int")).drop(
        "_part", "_idx", "_off"
    )


def rank_within(df: DataFrame, key: str, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based rank of each row inside its ``key`` group, following ``order``.

    Skew-safe form of ``row_number().over(partitionBy(key).orderBy(order))``:
    the global sort splits a hot key over many range partitions, the first
    rank of each key is a partially aggregated ``min``, and only one small
    row per key is joined back.
    """
    ranked = global_rank(df, [F.col(key).asc_nulls_first(), *order], name="_g")
    firsts = ranked.groupBy(key).agg(F.min("_g").alias("_first"))
    joined = ranked.join(firsts, ranked[key].eqNullSafe(firsts[key])).drop(firsts[key])
    return joined.withColumn(name, (F.col("_g") - F.col("_first") + 1).cast("int")).drop("_g", "_first")


def prefix_count_within(df: DataFrame, key: str, order: list[Column], flag: Column, name: str) -> DataFrame:
    """Per row: how many rows of its ``key`` group, up to and including it in ``order``,
    have ``flag`` true.

    Skew-safe running count: after a global sort a hot key spans many range
    partitions; each (partition, key) slice counts locally, and the counts of
    earlier slices of the same key (one small row per slice) are carried in.
    Ties must be broken by the order columns.
    """
    ordered = _sorted_once(df.withColumn("_f", flag.cast("long")), [F.col(key).asc_nulls_first(), *order])
    local = Window.partitionBy("_part", key).orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    counted = ordered.withColumn("_local", F.sum("_f").over(local))
    slices = ordered.groupBy("_part", key).agg(F.sum("_f").alias("_slice"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = slices.select("_part", key, F.coalesce(F.sum("_slice").over(earlier), F.lit(0)).alias("_carry"))
    joined = counted.join(carry, ["_part", key])
    return joined.withColumn(name, (F.col("_carry") + F.col("_local")).cast("long")).drop(
        "_part", "_idx", "_f", "_local", "_carry"
    )


def with_single_row(df: DataFrame, single: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df`` (an equi-join on a
    constant key: a cross join with one broadcast row)."""
    key = "_one"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(single.withColumn(key, F.lit(1))), key).drop(key)
