"""Near-duplicate documents by HyperMinHash.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more; linked documents form a group, and one stays.

1. *Sketch.*  A set's hashes fall into 128 buckets; each keeps the smallest
   as a leading-zero count and ten mantissa bits.  Equal sets are folded into
   one representative, so any number of exact copies costs one row.
2. *Band.*  Four registers form a band, where empty buckets borrow the register
   of a filled one.  Sets that agree in one of the 32 bands meet; at similarity
   0.75 a pair misses all of them once in 200,000, however short its texts.
3. *Estimate.*  Among sets that meet, the share of equal registers, corrected
   for chance collisions of the short codes, estimates the similarity.  What
   could be a link joins a loose group.  This step and the bands together lose
   one pair in 160,000 at exactly 0.75, and next to none above 0.78.
4. *Verify.*  Within each loose group the full shingle sets are compared.

No step lists the pairs of a group.  The members of a group are linked to
their smallest member, found by search: whoever is linked leaves the search,
so a group of similar texts shrinks quickly.  Large groups are dealt into
tiles, and every two tiles meet in a task of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.components import connected
from verdant.llm.shared import model_udf
from verdant.llm.words import WHITE_SPACE, mix, sequence_hashes, split_words, text_runs, word_hashes
from verdant.settings import checkpointed

SHINGLE = 5
LEAST_PERCENT = 75
BUCKETS = 128
BAND = 4
MANTISSA_BITS = 10
_VALUE_BITS = 57
# Rows of a band, and shingles of a loose group, that one task compares; larger ones are dealt into tiles.
TILE_ROWS = 4096
TILE_SHINGLES = 1_000_000

# For each bucket all buckets in an order of its own: the first filled one lends its register.
_LENDERS = np.argsort(mix(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(BUCKETS, -1), axis=1)

_SKETCH = pa.struct([("n", pa.int64()), ("digest", pa.binary()), ("registers", pa.binary())])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's different shingles.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    for run in text_runs(texts):
        words = split_words(run, WHITE_SPACE)
        hashes = word_hashes(words)
        size = np.diff(words.first)
        left = np.repeat(words.first[1:], size) - np.arange(len(hashes))
        short = np.repeat(size, size)
        start = np.flatnonzero((left >= SHINGLE) | (left == short))
        shingles = sequence_hashes(hashes, start, np.minimum(left[start], SHINGLE))
        ends = np.searchsorted(start, words.first)
        for a, b in zip(ends[:-1], ends[1:]):
            own = np.sort(shingles[a:b])
            yield own[np.append(True, own[1:] != own[:-1])] if len(own) else own


def registers(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash of each bucket as exponent and mantissa; 0 marks an empty bucket."""
    edges = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(_VALUE_BITS)
    first = np.append(np.searchsorted(shingles, edges), len(shingles))
    filled = first[:-1] < first[1:]
    mantissa, exponent = np.frexp((shingles[first[:-1][filled]] - edges[filled]).astype(float))
    code = np.zeros(BUCKETS, np.uint16)
    fraction = np.maximum(mantissa * 2 - 1, 0) * (1 << MANTISSA_BITS)
    code[filled] = (exponent << MANTISSA_BITS) + fraction.astype(int) + 1
    return code


def _sketch(_: None, texts: pa.Array) -> pa.Array:
    rows = []
    for own in shingle_sets(texts):
        digest = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
        rows.append((len(own), digest, registers(own).tobytes()))
    columns = zip(*rows) if rows else ([], [], [])
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SKETCH)], fields=list(_SKETCH))


def _bands(_: None, codes: pa.Array) -> pa.Array:
    """Keys of all bands of sets that are not empty.

    An empty bucket borrows the register of a filled one.  Otherwise the
    bands of a short text would hold one or two registers, and all short texts
    with a shingle in common, or none, would meet.
    """
    own = np.frombuffer(b"".join(codes.to_pylist()), np.uint16).reshape(-1, BUCKETS)
    lender = np.tile(np.arange(BUCKETS), (len(own), 1))
    row, bucket = np.nonzero(own == 0)
    for choice in _LENDERS.T:
        filled = own[row, choice[bucket]] > 0
        lender[row[filled], bucket[filled]] = choice[bucket[filled]]
        row, bucket = row[~filled], bucket[~filled]
    lent = (np.take_along_axis(own, lender, axis=1) + (lender << 16)).astype(np.uint64).reshape(len(own), -1, BAND)
    keys = np.tile(np.arange(lent.shape[1], dtype=np.uint64), (len(own), 1))
    for place in range(BAND):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + lent[:, :, place])
    return pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))


def collisions(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Expected number of buckets in which different smallest hashes get one code, for set sizes a and b."""
    level = 2.0 ** -np.arange(24)
    a, b = (np.maximum(np.asarray(n, float), 1)[..., None] / BUCKETS for n in (a, b))
    both = [(1 - level / 2) ** n - (1 - level) ** n for n in (a, b)]
    return BUCKETS * (both[0] * both[1]).sum(axis=-1) / (1 << MANTISSA_BITS)


def may_link(codes: np.ndarray, n: np.ndarray, others: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Is the estimated similarity within five standard deviations of a link?"""
    filled = np.count_nonzero(codes | others, axis=1)
    equal = np.count_nonzero((codes == others) & (codes != 0), axis=1)
    chance = np.minimum(collisions(n, m) * (1 - equal / filled), equal)
    least = LEAST_PERCENT / 100
    return (equal - chance) / (filled - chance) >= least - 5 * np.sqrt(least * (1 - least) / filled)


def _search(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Number of the component of each of ``count`` members.

    ``linked(i, others)`` tells which of the others are linked with i; it is
    only asked about members that no search has reached yet.
    """
    component, left = np.zeros(count, int), np.arange(count)
    while len(left):
        first, reached, left = left[0], [left[0]], left[1:]
        while reached and len(left):
            member = reached.pop()
            found = linked(member, left)
            component[left[found]] = first
            reached += list(left[found])
            left = left[~found]
        component[first] = first
    return component


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut sorted batches between groups: tables of whole groups, and where their groups start."""

    def starts(table):
        change = np.zeros(len(table), bool)
        change[:1] = True
        for column in table.columns[:keys]:
            values = column.to_numpy()
            change[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(change)

    kept = []
    for batch in batches:
        if batch.num_rows:
            kept.append(pa.Table.from_batches([batch]))
            table = pa.concat_tables([kept[-2].slice(len(kept[-2]) - 1), kept[-1]]) if len(kept) > 1 else kept[-1]
            last = starts(table)[-1] - (len(table) - len(kept[-1]))
            if last >= 0 and (last > 0 or len(kept) > 1):
                whole = pa.concat_tables([*kept[:-1], kept[-1].slice(0, last)])
                kept = [kept[-1].slice(last)]
                if len(whole):
                    yield whole, starts(whole)
    if kept:
        whole = pa.concat_tables(kept)
        yield whole, starts(whole)


def _edges(ids: list[np.ndarray], roots: list[np.ndarray]) -> pa.RecordBatch:
    a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (ids, roots))
    return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])


def _loose_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the sets of every band (band, tile, id, n, registers) that may be similar enough."""
    for table, start in _whole_groups(batches, 2):
        ids, n = table["id"].to_numpy(), table["n"].to_numpy()
        codes = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(len(ids), -1)
        leader = np.repeat(start, np.diff(np.append(start, len(ids))))
        near = may_link(codes, n, codes[leader], n[leader])
        root = np.where(near, ids[leader], ids)
        # where some are not like the first, the rest of their band must be searched
        for a in np.unique(leader[~near]):
            b = int(np.searchsorted(leader, a, "right"))
            own, sizes = codes[a:b], n[a:b]
            found = _search(b - a, lambda i, o, own=own, sizes=sizes: may_link(own[o], sizes[o], own[i][None], sizes[i]))
            root[a:b] = ids[a + found]
        yield _edges([ids], [root])


def _verified_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the documents of every loose group (group, tile, id, text) whose full sets are similar enough."""
    for table, start in _whole_groups(batches, 2):
        ids, roots = table["id"].to_numpy(), []
        sets = shingle_sets(table["text"].combine_chunks())
        for a, b in zip(start, np.append(start[1:], len(ids))):
            own = [next(sets) for _ in range(a, b)]
            size = np.array([len(s) for s in own])
            names, place = np.unique(np.concatenate(own), return_inverse=True)
            place = np.split(place, np.cumsum(size)[:-1])
            marked = np.zeros(len(names), bool)

            def linked(i, others, place=place, size=size, marked=marked):
                marked[place[i]] = True
                common = np.array([np.count_nonzero(marked[place[o]]) for o in others])
                marked[place[i]] = False
                return 100 * common >= LEAST_PERCENT * (size[i] + size[others] - common)

            roots.append(ids[a + _search(b - a, linked)])
        yield _edges([ids], roots)


def _tiled(rows: DataFrame, tiles: Column) -> DataFrame:
    """Add ``tile``: with t tiles in a group, each row goes to the t tasks in which its tile meets another."""
    own = F.pmod(F.xxhash64("id"), F.col("_tiles"))
    each = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("_tiles") - 1),
        lambda other: F.least(own, other) * F.col("_tiles") + F.greatest(own, other),
    )
    return rows.withColumn("_tiles", tiles.cast("bigint")).withColumn("tile", F.explode(each)).drop("_tiles")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id it is linked with.

    Texts that are NULL, empty or without words have no shingles and stand
    alone.  Rows that share an id share a component; rows without id are
    linked with nothing and have no component.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    spark = docs.sparkSession
    sketch = model_udf(spark, None, _sketch, "struct<n:bigint,digest:binary,registers:binary>")
    sketches = checkpointed(texts.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"))

    usable = sketches.where("n > 0 and doc_id is not null")
    first = F.min_by(F.struct(F.col("doc_id").alias("id"), "n", "registers"), "doc_id")
    distinct = checkpointed(usable.groupBy("digest").agg(first.alias("first")).select("digest", "first.*"))
    firsts = distinct.select("digest", "id")

    band = F.explode(model_udf(spark, None, _bands, "array<bigint>")("registers"))
    bands = distinct.select("id", band.alias("band"))
    met = bands.groupBy("band").agg(F.count("*").alias("met")).where("met > 1")
    met = _tiled(bands.join(met, "band"), F.ceil(F.col("met") / TILE_ROWS)).select("band", "tile", "id")
    met = met.join(distinct, "id").select("band", "tile", "id", "n", "registers")
    met = met.repartition("band", "tile").sortWithinPartitions("band", "tile", "id")
    loose = connected(met.mapInArrow(_loose_links, "a bigint, b bigint"))

    members = loose.unionAll(loose.select("root", "root").distinct()).toDF("id", "group")
    members = members.join(distinct.select("id", "n"), "id")
    sizes = members.groupBy("group").agg(F.ceil(F.sum("n") / TILE_SHINGLES).alias("tiles"))
    members = _tiled(members.join(sizes, "group"), F.col("tiles")).select("group", "tile", "id")
    members = members.join(texts.withColumnRenamed("doc_id", "id"), "id").select("group", "tile", "id", "text")
    members = members.repartition("group", "tile").sortWithinPartitions("group", "tile", "id")
    roots = connected(members.mapInArrow(_verified_links, "a bigint, b bigint"))

    groups = firsts.join(roots, "id", "left").select("digest", F.coalesce("root", "id").alias("component_id"))
    return sketches.join(groups, "digest", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest id; columns unchanged."""
    extra = duplicate_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number of shingles, group, and whether it is the one that stays."""
    groups = duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
