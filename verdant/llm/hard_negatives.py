"""Hard negatives: for an anchor and one of its positives, the closest rows of other labels.

Anchors meet all rows in tiles.  The scores of a tile are one integer matrix
product by Strassen's recursion, which needs seven half-size products where
the plain way needs eight.  Integer arithmetic keeps every sum exact.  A first
pass keeps a short heap of the best positives of each anchor, a second one
a heap for each positive's score window.  Heaps of different tiles merge by
taking the first rows again, so no task ever sees all scores of an anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.llm.vector_search import integer_vectors
from verdant.settings import checkpointed

ANCHORS = 1024  # rows of one side of a task's product
ROWS = 16384  # rows of the other side
TILE = 2048  # rows multiplied at once
LEAF = 32  # matrices with a side this short are multiplied the plain way

_MOST = 2**63 - 1


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` by recursion on quarters, odd sides filled up with zeros."""
    m, k, n = a.shape[0], a.shape[1], b.shape[1]
    if min(m, k, n) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    top, left, mid = a.shape[0] // 2, b.shape[1] // 2, a.shape[1] // 2
    a11, a12, a21, a22 = a[:top, :mid], a[:top, mid:], a[top:, :mid], a[top:, mid:]
    b11, b12, b21, b22 = b[:mid, :left], b[:mid, left:], b[mid:, :left], b[mid:, left:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * top, 2 * left), a.dtype)
    out[:top, :left] = p1 + p4 - p5 + p7
    out[:top, left:] = p3 + p5
    out[top:, :left] = p2 + p4
    out[top:, left:] = p1 - p2 + p3 + p6
    return out[:m, :n]


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all anchors with all rows.

    64-bit sums wrap around and come out right as long as the product itself
    fits; where it might not, Python's integers take over and scores beyond
    64 bits count as the greatest or least one.
    """
    reach = [int(max(x.max(initial=0), -int(x.min(initial=0)))) for x in (anchors, rows)]
    if reach[0] * reach[1] * anchors.shape[1] <= _MOST:
        return strassen(anchors, rows.T)
    exact = strassen(anchors.astype(object), rows.T.astype(object))
    return np.clip(exact, -_MOST, _MOST).astype(np.int64)


def first_of_each(score: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, column) of the k greatest allowed scores of each anchor, ties to the smaller column."""
    least = np.full(len(score), -_MOST)
    if score.shape[1] > k:
        least = np.partition(np.where(allowed, score, -_MOST), -k, axis=1)[:, -k]
    i, j = np.nonzero(allowed & (score >= least[:, None]))
    order = np.lexsort((j, -score[i, j], i))
    i, j = i[order], j[order]
    kept = np.arange(len(i)) - np.searchsorted(i, i) < k
    return i[kept], j[kept]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _meet(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], pick, columns: str) -> DataFrame:
    """Run ``pick(anchors, tile, scores)`` on every pair of an anchor block and a tile of rows."""

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # renamed, as both sides come from one table
    left = anchors.toDF(*anchors.columns).withColumn("rows_block", everywhere(blocks[1]))
    right = rows.withColumn("anchor_block", everywhere(blocks[0]))

    nothing = pa.schema([(c.split()[0], pa.int64()) for c in columns.split(", ")]).empty_table()

    def run(ours: pa.Table, others: pa.Table) -> pa.Table:
        found = [nothing]
        if len(ours) and len(others):
            others = others.sort_by("vec_id")
            mine = _matrix(ours["v"])
            for at in range(0, len(others), TILE):
                tile = others.slice(at, TILE)
                found.append(pick(ours, tile, scores(mine, _matrix(tile["v"]))))
        return pa.concat_tables(found)

    run.__annotations__ = {"ours": pa.Table, "others": pa.Table, "return": pa.Table}
    keys = ["anchor_block", "rows_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, columns)


def _best_positives(k: int):
    def pick(ours: pa.Table, tile: pa.Table, score: np.ndarray) -> pa.Table:
        same = ours["label"].to_numpy()[:, None] == tile["label"].to_numpy()
        other = ours["row"].to_numpy()[:, None] != tile["row"].to_numpy()
        i, j = first_of_each(score, same & other, k)
        return pa.table({"row": ours["row"].to_numpy()[i], "positive_id": tile["vec_id"].to_numpy()[j], "positive_score": score[i, j]})

    return pick


def _best_negatives(k: int):
    def pick(ours: pa.Table, tile: pa.Table, score: np.ndarray) -> pa.Table:
        differ = ours["label"].to_numpy()[:, None] != tile["label"].to_numpy()
        ids = tile["vec_id"].to_numpy()
        bounds = ours["positives"].combine_chunks()
        counts = bounds.value_lengths().to_numpy()
        flat = bounds.flatten().to_numpy()
        starts = np.cumsum(counts) - counts
        found = []
        for place in range(int(counts.max(initial=0))):
            has = np.flatnonzero(counts > place)
            top = flat[starts[has] + place]
            # 80 * positive <= 100 * negative, without leaving 64 bits
            low = top - top // 5
            part = score[has]
            i, j = first_of_each(part, differ[has] & (part >= low[:, None]) & (part <= top[:, None]), k)
            found.append((ours["row"].to_numpy()[has[i]], top[i], ids[j], part[i, j]))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("row", "positive_score", "negative_id", "negative_score"), columns)))

    return pick


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5) -> DataFrame:
    """Negatives that score at least 80 % of a positive, and no more than it.

    ``vectors`` has ``vec_id``, ``label`` and ``v``, an array of integers.  An
    anchor's positives are its best other rows of the same label.  For each of
    them, the best rows of other labels within the window follow, numbered by
    ``rank``; a positive without any has no rows.  Ties go to the smaller id.

    Rows with a NULL in one of the three columns take no part.  Shorter
    vectors count as filled up with zeros.  Rows that repeat an id count as
    rows of their own.  Other columns are ignored.
    """
    usable = vectors.select("vec_id", "label", "v").dropna()
    usable = checkpointed(usable.withColumn("row", F.monotonically_increasing_id()).withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False))))
    seen = usable.agg(F.count("*").alias("n"), F.count_if("is_anchor").alias("anchors"), F.max(F.size("v")).alias("size")).first()
    size = max(seen["size"] or 1, 1)
    blocks = (max(-(-seen["anchors"] // ANCHORS), 1), max(-(-seen["n"] // ROWS), 1))
    zeros = F.array_repeat(F.lit(0).cast("bigint"), size)
    usable = usable.withColumn("v", F.slice(F.concat("v", zeros), 1, size))

    # rows are dealt by their number, so that many rows of one id still spread
    dealt = F.xxhash64("row")
    rows = usable.select("row", "vec_id", "label", "v").withColumn("rows_block", F.pmod(dealt, F.lit(blocks[1])).cast("int"))
    anchors = usable.where("is_anchor").select("row", "vec_id", "label", "v")
    anchors = anchors.withColumn("anchor_block", F.pmod(dealt, F.lit(blocks[0])).cast("int"))

    heaps = _meet(anchors, rows, blocks, _best_positives(positives), "row bigint, positive_id bigint, positive_score bigint")
    order = Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive_id")
    best = checkpointed(heaps.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives))

    # positives of equal score share a window
    windows = best.groupBy("row").agg(F.collect_set("positive_score").alias("positives"))
    heaps = _meet(
        anchors.join(windows, "row"), rows, blocks, _best_negatives(negatives),
        "row bigint, positive_score bigint, negative_id bigint, negative_score bigint",
    )
    order = Window.partitionBy("row", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    found = heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    ids = anchors.select("row", F.col("vec_id").alias("anchor_id"))
    return found.join(best, ["row", "positive_score"]).join(ids, "row").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector.

    The label of every seventh vector is moved on by one, which stands for the
    labelling errors of a real collection.
    """
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    labels = table.select("vec_id", "embedding", moved.alias("label"))
    return hard_negatives(integer_vectors(labels, "label"), F.col("vec_id") % 100 == 0)
