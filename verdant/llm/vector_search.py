"""Exact top-k search by inner product, with pruning by length.

Vectors are put into classes by length, and each class is cut into blocks.
Queries meet the vectors in pairs of blocks, each one group of a cogrouped task,
so neither side is ever broadcast or gathered.  All queries first search the
longest class.  Their k-th best scores then rule out whole classes whose longest
vector cannot reach them, which are not sent to those queries at all.

Within a pair of blocks, vectors are taken in tiles from the longest down.
All vectors are rotated to the principal axes of the whole table, so the first
few coordinates hold most of a product; Cauchy-Schwarz bounds the rest by the
product of the residual lengths.  Only pairs whose bound reaches the query's
k-th best score so far are multiplied out, in exact integers, and the search
ends when no longer vector is left that could reach it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.settings import checkpointed

BLOCK = 8192
TILE = 512
QUERIES_AT_ONCE = 1024
HEAD = 16
# Classes of vectors by length.
CLASSES = 64


def _gram_sums(batches):
    """Sums of all products of two coordinates, as (place in the matrix, sum)."""
    total = None
    for batch in batches:
        if batch.num_rows:
            flat = batch.column(0).flatten().to_numpy().astype(float).reshape(batch.num_rows, -1)
            total = flat.T @ flat + (0 if total is None else total)
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "sum"])


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Orthogonal axes of all vectors, the most telling first."""
    rows = vectors.select("v").mapInArrow(_gram_sums, "place bigint, sum double").groupBy("place").agg(F.sum("sum").alias("sum"))
    gram = np.zeros(size * size)
    for r in rows.collect():
        gram[r["place"]] = r["sum"]
    # of a Gram matrix, the eigenvectors are the right singular vectors of the table
    return np.linalg.eigh(gram.reshape(size, size))[1][:, ::-1].copy()


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k best, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    query = query[order]
    first = np.searchsorted(query, query)
    return order[np.arange(len(query)) - first < k]


def _search_block(q: np.ndarray, q_ids: np.ndarray, needed: np.ndarray, v: np.ndarray, v_ids: np.ndarray, axes: np.ndarray, k: int):
    """(query number, vector id, score) of the k best of every query that reach its needed score;
    v is sorted from the longest down."""
    turned, target = q @ axes, v @ axes
    rest = [np.sqrt(np.maximum((x[:, HEAD:] ** 2).sum(axis=1), 0)) for x in (turned, target)]
    length, reach = np.sqrt((q**2).sum(axis=1)), np.sqrt((v**2).sum(axis=1))
    found = (np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0))
    least = needed
    for at in range(0, len(v), TILE):
        if (length * reach[at] + 1 < least).all():
            break
        tile = slice(at, at + TILE)
        bound = turned[:, :HEAD] @ target[tile, :HEAD].T + np.outer(rest[0], rest[1][tile])
        # one is far more than rounding can take from a product of integers this size
        i, j = np.nonzero((bound + 1 >= least[:, None]) & (q_ids[:, None] != v_ids[tile]))
        if len(i) * 4 > bound.size:
            score = (q @ v[tile].T)[i, j]
        else:
            score = np.einsum("ij,ij->i", q[i], v[tile][j])
        near = score >= least[i]
        new = (i[near], v_ids[tile][j[near]], score[near])
        found = tuple(np.concatenate(x) for x in zip(found, new))
        best = _best(*found, k)
        found = tuple(x[best] for x in found)
        full = np.bincount(found[0], minlength=len(q)) == k
        worst = np.full(len(q), np.inf)
        np.minimum.at(worst, found[0], found[2])
        least = np.where(full, worst, needed)
    return found


def top_products(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """For each query row, the k other rows with the largest inner products.

    ``vectors`` has ``vec_id`` and ``v``, an array of integers.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, and a query with fewer than k other rows has fewer results.
    Shorter vectors count as filled up with zeros.  Rows that repeat an id are
    matches of their own.  Scores are exact below 2^53.
    """
    vectors = checkpointed(vectors)
    seen = vectors.agg(F.count("*").alias("n"), F.count(F.when(is_query, 1)).alias("q"), F.max(F.size("v")).alias("size")).first()
    size = max(seen["size"] or 1, 1)
    zeros = F.array_repeat(F.lit(0).cast("bigint"), size)
    vectors = vectors.withColumn("v", F.slice(F.concat("v", zeros), 1, size))
    axes = principal_axes(vectors, size)
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    vectors, classes = _by_length(vectors.withColumn("length", F.sqrt(squares)), seen["n"])

    query_block = F.pmod(F.xxhash64("vec_id"), F.lit(-(-seen["q"] // BLOCK) or 1)).cast("int")
    queries = vectors.where(is_query).select("vec_id", "v", "length", query_block.alias("query_block"))
    lowest = F.lit(float("-inf"))
    found = _search(queries.withColumns({"needed": lowest, "classes": F.array(F.lit(0))}), vectors, classes, axes, k)
    if len(classes) > 1:
        found = checkpointed(found)
        kth = _ranked(found, k).where(F.col("rank") == k).groupBy(F.col("query_id").alias("vec_id"))
        queries = queries.join(kth.agg(F.first("score").cast("double").alias("kth")), "vec_id", "left")
        queries = queries.withColumn("needed", F.coalesce("kth", lowest)).drop("kth")
        # one is far more than rounding can take from a product of integers this size
        rest = F.array(*[F.struct(F.lit(c).alias("c"), F.lit(x["longest"]).alias("longest")) for c, x in enumerate(classes) if c])
        near = F.filter(rest, lambda x: F.col("length") * x["longest"] + 1 >= F.col("needed"))
        queries = queries.withColumn("classes", F.transform(near, lambda x: x["c"]))
        found = found.unionByName(_search(queries, vectors, classes, axes, k))
    return _ranked(found, k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _by_length(vectors: DataFrame, count: int) -> tuple[DataFrame, list[dict]]:
    """Add each vector's ``class`` (0 for the longest) and its ``block``.  For each class, the length of its
    longest vector, and its first block and number of blocks.

    Vectors of one length stay in one class, however many; its blocks are dealt by hash.
    """
    kinds = min(CLASSES, -(-count // BLOCK))
    cuts = vectors.approxQuantile("length", [i / kinds for i in range(1, kinds)], 0.25 / kinds) if kinds > 1 else []
    longer = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda cut: cut > F.col("length"))) if cuts else F.lit(0)
    vectors = vectors.withColumn("_cuts", longer)
    classes, place, first = [], {}, 0
    for r in vectors.groupBy("_cuts").agg(F.count("*").alias("n"), F.max("length").alias("longest")).orderBy("_cuts").collect():
        place[r["_cuts"]] = len(classes)
        classes.append({"longest": r["longest"], "first": first, "blocks": -(-r["n"] // BLOCK)})
        first += classes[-1]["blocks"]
    if not classes:
        classes, place = [{"longest": 0.0, "first": 0, "blocks": 1}], {0: 0}
    own = F.array(*[F.lit(place.get(c, 0)) for c in range(max(place) + 1)])[F.col("_cuts")]
    vectors = vectors.withColumn("class", own).drop("_cuts")
    block = _of_class(classes, "first", F.col("class")) + F.pmod(F.xxhash64("vec_id"), _of_class(classes, "blocks", F.col("class")))
    return vectors.withColumn("block", block.cast("int")), classes


def _of_class(classes: list[dict], name: str, number: Column) -> Column:
    return F.array(*[F.lit(c[name]) for c in classes])[number]


def _search(queries: DataFrame, vectors: DataFrame, classes: list[dict], axes: np.ndarray, k: int) -> DataFrame:
    """Each query's k best of every block in its ``classes``, if they reach its ``needed`` score."""

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        def rows(table):
            flat = table["v"].combine_chunks().flatten().to_numpy().astype(float)
            return table["vec_id"].to_numpy(), flat.reshape(len(table), -1)

        out = []
        if len(left) and len(right):
            (q_ids, q), (v_ids, v) = rows(left), rows(right)
            needed = left["needed"].to_numpy()
            order = np.argsort(-(v**2).sum(axis=1), kind="stable")
            for at in range(0, len(q), QUERIES_AT_ONCE):
                part = slice(at, at + QUERIES_AT_ONCE)
                query, ids, score = _search_block(q[part], q_ids[part], needed[part], v[order], v_ids[order], axes, k)
                out.append((q_ids[part][query], ids, score.astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*out)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    search.__annotations__ = {"left": pa.Table, "right": pa.Table, "return": pa.Table}
    # which blocks of queries want a class: four bytes for each block and class
    wanted = queries.select("query_block", F.explode("classes").alias("class")).groupBy("class")
    wanted = wanted.agg(F.collect_set("query_block").alias("query_block"))
    targets = vectors.join(F.broadcast(wanted), "class")
    # both sides stem from one table, so the columns of this one are named anew
    own = [F.col(c).alias(c) for c in ("vec_id", "v", "block")]
    targets = targets.select(*own, F.explode("query_block").alias("query_block"))

    def blocks(c: Column) -> Column:
        first = _of_class(classes, "first", c)
        return F.sequence(first, first + _of_class(classes, "blocks", c) - 1)

    sent = F.explode(F.flatten(F.transform("classes", blocks))).alias("block")
    sent = queries.select("vec_id", "v", "needed", "query_block", sent)
    keys = ["query_block", "block"]
    pairs = sent.groupBy(*keys).cogroup(targets.groupBy(*keys))
    return pairs.applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")


def integer_vectors(embeddings: DataFrame, *keep: str) -> DataFrame:
    """Components x as floor(256 * x), with the id and the columns in ``keep``.  Rows without id,
    NULL vectors and vectors with a NULL or non-finite component take no part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    return usable.select("vec_id", *keep, F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("v"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = integer_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return top_products(vectors, F.col("vec_id") % 50 == 0)
