"""Benchmark decontamination: find passages of benchmark items in documents.

Texts are reduced to lower-case alphanumeric words.  Every window of 13
consecutive words of an item (the whole item, if it is shorter) is hashed; the
windows are broadcast, each document's windows are looked up in one scan, and
a hit counts only after its words are compared with the item's.  A document
word inside any occurrence of a window is *hit*.

The broadcast is bounded: windows are dealt by hash into blocks of about
``BLOCK_WINDOWS``, and a larger benchmark takes several scans, each adding to
the hits of the one before.  Documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.shared import model_udf
from verdant.llm.words import (
    NOT_ALPHANUMERIC,
    sequence_hashes,
    split_words,
    text_runs,
    window_starts,
    word_hashes,
)

WINDOW = 13
# Windows of one broadcast: about 40 MB in a Python worker.
BLOCK_WINDOWS = 150_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPLIT = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PREFILTER_BITS = 20


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """One row per distinct window and item: ``words`` (joined by spaces) and ``item_id``.

    Items without text or words have no windows.  An item without id still
    has windows; its hits count, but name no item.
    """
    words = F.filter(F.split(F.translate("text", _UPPER, _UPPER.lower()), _SPLIT), lambda w: w != "")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words.alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - WINDOW + 1))
    windows = items.select("item_id", "w", F.explode(starts).alias("at"))
    return windows.select("item_id", F.array_join(F.slice("w", F.col("at"), WINDOW), " ").alias("words")).distinct()


class _Block:
    """Lookup of one block of windows."""

    def __init__(self, rows: list[tuple[str, str | None]]):
        self.items = defaultdict(list)
        by_length = defaultdict(set)
        for words, item in rows:
            self.items[words].append(item)
            by_length[words.count(" ") + 1].add(words)
        self.by_length = {}
        for n, grams in by_length.items():
            words = split_words(pa.array(sorted(grams), pa.large_string()), NOT_ALPHANUMERIC)
            hashes = np.sort(sequence_hashes(word_hashes(words), words.first[:-1], n))
            maybe = np.zeros(1 << _PREFILTER_BITS, bool)
            maybe[hashes >> np.uint64(64 - _PREFILTER_BITS)] = True
            self.by_length[n] = hashes, maybe

    def occurrences(self, words, hashes):
        """(first word, number of words, window's words) of each window that occurs."""
        for n, (known, maybe) in self.by_length.items():
            start = window_starts(words, n)
            found = sequence_hashes(hashes, start, n)
            likely = maybe[found >> np.uint64(64 - _PREFILTER_BITS)]
            start, found = start[likely], found[likely]
            same = known[np.minimum(np.searchsorted(known, found), len(known) - 1)] == found
            start, found = start[same], found[same]
            _, one, which = np.unique(found, return_index=True, return_inverse=True)
            texts = []
            for i in start[one]:
                span = zip(words.start[i : i + n], words.end[i : i + n])
                texts.append(b" ".join(words.data[a:b].tobytes() for a, b in span).decode(errors="replace"))
            real = np.array([t in self.items for t in texts], bool)
            for i, k in zip(start[real[which]], which[real[which]]):
                yield i, n, texts[k]

    def scan(self, texts: pa.Array, before: pa.Array) -> pa.Array:
        """Add a block's hits to those found before."""
        out, at = [], 0
        for run in text_runs(texts):
            words = split_words(run, NOT_ALPHANUMERIC)
            edge = np.zeros(len(words.start) + 1, np.int32)
            items = [set() for _ in range(len(run))]
            earlier = before.slice(at, len(run)).to_pylist()
            for r, x in enumerate(earlier):
                if x is not None:
                    items[r].update(x["items"])
                    np.add.at(edge, words.first[r] + np.array(x["hit"][0::2], int), 1)
                    np.add.at(edge, words.first[r] + np.array(x["hit"][1::2], int), -1)
            seen = set()
            for i, n, gram in self.occurrences(words, word_hashes(words)):
                edge[i] += 1
                edge[i + n] -= 1
                r = int(np.searchsorted(words.first, i, "right")) - 1
                if (r, gram) not in seen:
                    seen.add((r, gram))
                    items[r].update(x for x in self.items[gram] if x is not None)
            hit = np.cumsum(edge[:-1]) > 0
            for r in range(len(run)):
                own = hit[words.first[r] : words.first[r + 1]]
                turns = np.flatnonzero(np.diff(own, prepend=False, append=False)) if own.any() else ()
                out.append({"n_words": len(own), "n_hit": int(own.sum()), "hit": list(turns), "items": sorted(items[r])})
            at += len(run)
        return pa.array(out, _HITS)


_HITS = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("hit", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))]
)
_HITS_SQL = "struct<n_words:bigint,n_hit:bigint,hit:array<int>,items:array<string>>"


def with_hits(docs: DataFrame, benchmark: DataFrame, into: str = "hits") -> DataFrame:
    """Add a struct of benchmark hits to every document.

    ``n_words``, ``n_hit``; ``hit``: word numbers at which hit passages start
    and end, in turn; ``items``: ids of the items with a window in the text, as
    sorted strings.  NULL and empty texts have no words and no hits, and an
    empty benchmark hits nothing.  Repeated rows and items change nothing.
    """
    windows = benchmark_windows(benchmark)
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    dealt = windows.withColumn("block", F.pmod(F.xxhash64("words", "item_id"), F.lit(blocks)))
    out = docs.withColumn(into, F.lit(None).cast(_HITS_SQL))
    for b in range(blocks):
        rows = [(r.words, r.item_id) for r in dealt.where(F.col("block") == b).collect()]
        find = model_udf(docs.sparkSession, _Block(rows), _Block.scan, _HITS_SQL)
        out = out.withColumn(into, find(F.col("text").cast("string"), F.col(into)))
    return out


def is_contaminated(hits: str = "hits"):
    """At least one hit word, and a twentieth of the words or more."""
    return (F.col(f"{hits}.n_hit") > 0) & (F.col(f"{hits}.n_hit") * 20 >= F.col(f"{hits}.n_words"))


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that are contaminated, columns unchanged."""
    flag = "_benchmark_hits"
    return with_hits(docs, benchmark, flag).where(~is_contaminated(flag)).drop(flag)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, hit words, items found, and whether it is contaminated."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = with_hits(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
