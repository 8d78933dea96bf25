"""Bounded samples of labelled documents, and the fold that stays out of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int, doc_id: str = "doc_id") -> Column:
    """Fold number of a document, from the checksum of its id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, allowed: Column, per_class: int) -> list[tuple]:
    """(text, label) of up to ``per_class`` documents for each of the labels 0 and 1.

    The documents are picked by a hash of their ids, so reruns agree.  Only
    ids are ranked; the texts are then read by a join with those few ids,
    whose number ``per_class`` bounds.  Of rows that repeat an id, one text is
    taken.  Unlabelled documents take no part.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).where(allowed)
    known = known.groupBy("doc_id").agg(F.max(label).alias("label"))
    picked = reduce(
        DataFrame.unionByName,
        [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)],
    )
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(picked), "doc_id")
    rows = rows.groupBy("doc_id", "label").agg(F.min("text").alias("text")).collect()
    return [(r.text or "", r.label) for r in sorted(rows, key=lambda r: r.doc_id)]
