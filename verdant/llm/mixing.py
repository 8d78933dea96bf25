"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a budget of words.  It first gives whole passes over all its
documents; what is left of the budget is filled by Efraimidis-Spirakis
sampling: each document draws an exponential key divided by its quality
weight, and documents are taken in key order until the budget is spent.

Keys are hashes of document ids, so reruns agree.  The order is never built
for a whole source: word counts are summed in ``BUCKETS`` key ranges, prefix
sums find the range in which the budget ends, and only that range is sorted.
One more document, the one whose size fits best, closes the remaining gap.
All that a source's documents need to know is then one row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.settings import checkpointed

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BUCKETS = 4096
# A table of this many sources is small enough (under 10 MB) to go to every task.
BROADCAST_SOURCES = 50_000

_ODD_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ!#$%&*+<=>@[]^_{|}~"


def _sized(docs: DataFrame) -> DataFrame:
    """Add source key, size in words, and the document's place (0 to 1) in its source's order.

    The quality weight is 1 for running prose and falls to a half as capitals
    and symbols take over.  With a uniform u, the key is ``-ln(u) / weight``;
    ``1 - exp(-key)`` keeps its order and lies between 0 and 1.
    """
    text = F.col("text").cast("string")
    plain = F.length(F.translate(text, _ODD_CHARACTERS, "")) / F.greatest(F.length(text), F.lit(1))
    weight = 0.5 + 0.5 * F.coalesce(plain, F.lit(0.0))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(41)), 11) + 0.5) / float(1 << 53)
    return docs.withColumns(
        {
            # text keys compare by code point; documents without source come last
            "_source": F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")),
            "_size": F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"),
            "_place": 1 - F.pow(uniform, 1 / weight),
        }
    ).withColumn("_bucket", F.least(F.floor(F.col("_place") * BUCKETS), F.lit(BUCKETS - 1)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Words that each source gives: (``_source``, ``_source_size``) plus ``_target``.

    Sources in key order take the weights in turn and share all words by
    weight.  None gives more than ``MOST_COPIES`` times its size; what is
    above is shared again among the others.  In order of cap by weight, the
    capped sources come first, so two running sums find the final share.
    The table has one row per source, which is why it may be sorted whole.
    """
    ranked = sizes.withColumn("_n", F.row_number().over(Window.orderBy("_source")))
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("_n") - 1, F.lit(len(weights))) + 1).cast("int"))
    capped = ranked.withColumn("_weight", turn.cast("double")).withColumn("_cap", F.col("_source_size") * float(MOST_COPIES))
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), "_source")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("_source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    level = capped.withColumn("_level", left / F.sum("_weight").over(after))
    free = F.col("_cap") > F.col("_level") * F.col("_weight")
    share = F.first(F.when(free, F.col("_level")), ignorenulls=True).over(everything)
    target = F.when(share.isNull(), F.col("_cap")).otherwise(F.least(F.col("_cap"), share * F.col("_weight")))
    return level.select("_source", "_source_size", target.alias("_target"))


def mixing_plan(docs: DataFrame) -> DataFrame:
    """One row per source: its size and target, whole passes, and where its last pass ends."""
    rows = checkpointed(_sized(docs).select("doc_id", "_source", "_size", "_place", "_bucket"))
    ranges = rows.groupBy("_source", "_bucket").agg(F.sum("_size").alias("_words"))
    targets = source_targets(ranges.groupBy("_source").agg(F.sum("_words").alias("_source_size")))
    # rounded first: a rest that rounds up to the whole source is one more pass
    words = F.round("_target").cast("long")
    passes = F.when(F.col("_source_size") > 0, F.floor(words / F.col("_source_size"))).otherwise(0)
    targets = targets.withColumn("_passes", passes).withColumn("_rest", words - F.col("_passes") * F.col("_source_size"))
    so_far = Window.partitionBy("_source").orderBy("_bucket")
    ends = ranges.withColumn("_end", F.sum("_words").over(so_far)).join(targets.select("_source", "_rest"), "_source")
    ends = ends.where("_end > _rest").groupBy("_source")
    ends = ends.agg(F.min(F.struct("_bucket", (F.col("_rest") - F.col("_end") + F.col("_words")).alias("gap"))).alias("_edge"))
    plan = checkpointed(
        targets.join(ends, "_source", "left").select(
            "_source", "_source_size", "_target", "_passes", "_rest",
            F.coalesce("_edge._bucket", F.lit(BUCKETS)).alias("_last"), F.coalesce("_edge.gap", F.lit(0)).alias("_gap"),
        )
    )
    sources = plan.count()
    edge = _of_source(rows, plan.select("_source", "_last", "_gap"), sources).where("_bucket = _last")
    order = Window.partitionBy("_source").orderBy("_place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    edge = edge.withColumn("_end", F.sum("_size").over(order)).where("_end <= _gap").groupBy("_source")
    edge = edge.agg(F.max(_mark()).alias("_cut"), F.max("_end").alias("_filled"))
    plan = plan.join(edge, "_source", "left").withColumn("_gap", F.col("_gap") - F.coalesce("_filled", F.lit(0)))
    # of the documents left out, the one that brings the total closest, if it brings it closer
    others = _of_source(rows, plan.select("_source", "_last", "_cut", "_gap"), sources).where(~_drawn())
    miss = F.abs(F.col("_size") - F.col("_gap"))
    closing = others.where(miss < F.col("_gap")).groupBy("_source").agg(F.min_by(_mark(), F.struct(miss, _mark())).alias("_closing"))
    return checkpointed(plan.join(closing, "_source", "left").drop("_rest", "_filled", "_gap"))


def _of_source(rows: DataFrame, table: DataFrame, sources: int) -> DataFrame:
    """Join rows with the row of their source, where possible without a shuffle by source."""
    return rows.join(F.broadcast(table) if sources <= BROADCAST_SOURCES else table, "_source")


def _mark() -> Column:
    return F.struct(F.col("_place").alias("place"), F.col("doc_id").alias("doc_id"))


def _drawn() -> Column:
    """Does the last, partial pass reach this document in key order?"""
    in_last = (F.col("_bucket") == F.col("_last")) & F.coalesce(_mark() <= F.col("_cut"), F.lit(False))
    return (F.col("_bucket") < F.col("_last")) | in_last


def with_copies(docs: DataFrame) -> DataFrame:
    """Add how often the mix takes each document (``copies``), its ``size`` in words, and its
    source's ``source_size`` and ``target``.

    NULL and empty texts have size 0.  Documents without source form a source
    of their own.  Repeated rows are drawn together.  Rows without id draw
    one common key.  A column of one of the added names is replaced.
    """
    added = ("size", "source_size", "target", "copies")
    # the documents' own columns wait in one, where their names meet no others
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added])
    docs = docs.select("doc_id", "source", "text", own.alias("own"))
    plan = mixing_plan(docs)
    planned = _of_source(_sized(docs), plan, plan.count())
    extra = _drawn() | F.coalesce(_mark() == F.col("_closing"), F.lit(False))
    copies = (F.col("_passes") + F.when(extra & (F.col("_last") < BUCKETS), 1).otherwise(0)).cast("int")
    values = (F.col("_size"), F.col("_source_size"), F.col("_target"), copies)
    return planned.select("own.*", *[value.alias(name) for name, value in zip(added, values)])


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: size, its source's size and target, and the words that the mix takes of it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return with_copies(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
