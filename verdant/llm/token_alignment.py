"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut one byte sequence, so their tokens are intervals on one
axis.  Every token points to the token that reaches farthest right among those
it overlaps; where none reaches farther, the first tokenizer's token ends a
group.  Following pointers two at a time, then four, then eight, takes all
tokens of many texts to the last token of their group at once.

Tokens of a group are linked.  How many documents of the corpus hold a pair of
ids linked tells which token of the second vocabulary stands best for one of
the first, for example to carry embeddings over to a new vocabulary.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.llm.words import text_runs
from verdant.settings import checkpointed, output_dir

# Pairs whose counts are sent to every executor; the counts of all others are joined by key.
BROADCAST_PAIRS = 1 << 19

# How a byte-level vocabulary splits a text before it merges bytes.  Possessive
# repeats give the same pieces as plain ones, without going back over long runs.
PIECES = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


class Vocabulary(NamedTuple):
    """``encode`` turns texts into ids; ``tokens[id]`` are an id's bytes."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]


def byte_level(file: bytes) -> Vocabulary:
    """A byte-level BPE vocabulary in JSON form.  Texts get a space in front."""
    import tiktoken

    model = json.loads(file)["model"]
    # byte-level vocabularies write printable bytes as themselves, all others as characters from 256 on
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}
    special = len(byte_of) + len(model["merges"])
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if i < special}
    for place, merge in enumerate(model["merges"]):
        pair = merge.split(" ") if isinstance(merge, str) else merge
        if model["vocab"]["".join(pair)] != len(byte_of) + place:
            raise ValueError("the vocabulary's ids do not follow its merges")
    encoding = tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], sorted(ranks, key=ranks.get))


def sentence_pieces(file: bytes) -> Vocabulary:
    """A SentencePiece model, which puts a space in front itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=file)

    def token(i: int) -> bytes:
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), [token(i) for i in range(model.get_piece_size())])


def last_tokens(ends: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For the tokens of both sides, one after the other, the last token of their group.

    ``ends`` and ``other`` are the end offsets of the two tokenizers' tokens
    and reach equally far.  The last token is always one of the first side.
    """
    across = np.searchsorted(other, ends)
    farther = other[across] > ends
    target = np.concatenate([np.where(farther, len(ends) + across, np.arange(len(ends))), np.searchsorted(ends, other)])
    while True:
        jumped = target[target]
        if np.array_equal(jumped, target):
            return target
        target = jumped


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter((i for row in ids for i in row), np.int64, int(sizes.sum())), sizes


def _in_groups(group: np.ndarray, ids: np.ndarray, size: int, groups: int):
    """Different ids of each group: where each group's ids start, how many there are, the ids, their numbers."""
    keys, times = np.unique(group * size + ids, return_counts=True)
    count = np.bincount(keys // size, minlength=groups)
    return np.cumsum(count) - count, count, keys % size, times


def _links(a, b, doc: np.ndarray, sizes: tuple[int, int]):
    """(document, pair, times) of all linked ids, where a pair is ``a * sizes[1] + b``."""
    count = a[1] * b[1]
    group = np.repeat(np.arange(len(doc)), count)
    inside = np.arange(len(group)) - np.repeat(np.cumsum(count) - count, count)
    left = a[0][group] + inside // b[1][group]
    right = b[0][group] + inside % b[1][group]
    pair, times = a[2][left] * sizes[1] + b[2][right], a[3][left] * b[3][right]
    order = np.lexsort((pair, doc[group]))
    row, pair, times = doc[group][order], pair[order], times[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (pair[1:] != pair[:-1])
    first = np.flatnonzero(new)
    return row[first], pair[first], np.add.reduceat(times, first) if len(first) else times


def _group_texts(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, doc: np.ndarray, rows: int):
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
    groups = len(doc)
    per_a, per_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
    signs = np.empty(2 * (len(a) + len(b)), object)
    at_a = np.arange(len(a)) + (np.cumsum(per_b) - per_b)[group_a]
    at_b = np.arange(len(b)) + np.cumsum(per_a)[group_b]
    signs[2 * at_a], signs[2 * at_b] = a.astype(str), b.astype(str)
    signs[1::2] = ","
    ends = np.cumsum(per_a + per_b)
    signs[2 * (ends - per_b) - 1] = "|"
    signs[2 * ends - 1] = ";"
    last = np.cumsum(np.bincount(doc, weights=per_a + per_b, minlength=rows)).astype(np.int64) * 2
    return ["".join(signs[start : max(end - 1, start)].tolist()) for start, end in zip(np.append(0, last), last)]


def align_run(texts: list[str], first: Vocabulary, second: Vocabulary) -> pa.RecordBatch:
    """Token numbers, groups and links of each text."""
    ids = [first.encode(texts), second.encode(texts)]
    for row, text in enumerate(texts):
        whole = (" " + text).encode()
        if not text or any(b"".join([v.tokens[i] for i in x[row]]) != whole for v, x in zip((first, second), ids)):
            ids[0][row], ids[1][row] = [], []
    (a, n_a), (b, n_b) = map(_flat, ids)
    rows, sizes = len(texts), (len(first.tokens), len(second.tokens))
    length = [np.fromiter(map(len, v.tokens), np.int64, len(v.tokens)) for v in (first, second)]
    last = last_tokens(np.cumsum(length[0][a]), np.cumsum(length[1][b])) if len(a) else np.zeros(0, np.int64)
    ending = np.flatnonzero(last[: len(a)] == np.arange(len(a)))
    group = np.searchsorted(ending, last)
    doc = np.repeat(np.arange(rows), n_a)[ending]
    group_a, group_b = group[: len(a)], group[len(a) :]
    row, pair, times = _links(
        _in_groups(group_a, a, sizes[0], len(doc)), _in_groups(group_b, b, sizes[1], len(doc)), doc, sizes
    )
    starts = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
    link = pa.StructArray.from_arrays([pa.array(pair), pa.array(times)], names=["pair", "times"])
    return pa.RecordBatch.from_pydict(
        {
            "n_a": pa.array(n_a),
            "n_b": pa.array(n_b),
            "n_groups": pa.array(np.bincount(doc, minlength=rows)),
            "n_links": pa.array(np.bincount(row, weights=times, minlength=rows).astype(np.int64)),
            "groups": pa.array(_group_texts(a, b, group_a, group_b, doc, rows)),
            "links": pa.ListArray.from_arrays(pa.array(starts), link),
        }
    )


def aligned_tokens(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Tokens of both tokenizers for each document, cut into groups where both end.

    ``first`` is the path of a byte-level BPE vocabulary (JSON), ``second`` of a
    SentencePiece model.  Returns ``doc_id``, the numbers of tokens ``n_a`` and
    ``n_b``, ``n_groups``, ``n_links``, the ``groups`` as text (the ids of both
    sides, ``a1,a2|b1;a3|b2,b3``) and ``links``: each pair of ids that share a
    group and how often they do, with the pair as ``a * size_b + b``.

    A NULL or empty text has no tokens, and neither has one whose bytes either
    tokenizer does not give back.
    """
    spark = docs.sparkSession
    # read here and sent along, as executors need not have the files
    files = [open(path, "rb").read() for path in (first, second)]
    sent = spark.sparkContext.broadcast(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = byte_level(sent.value[0]), sentence_pieces(sent.value[1])
        for batch in batches:
            at = 0
            for texts in text_runs(batch["text"]):
                found = align_run(texts.to_pylist(), *vocabularies)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(texts)), *found.columns], names=["doc_id", *found.schema.names]
                )
                at += len(texts)

    columns = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string"
    plain = docs.select(F.col("doc_id").cast("bigint"), "text")
    return plain.mapInArrow(run, f"{columns}, links array<struct<pair: bigint, times: bigint>>")


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """All linked pairs of ids with the number of documents that hold them linked.

    ``best`` marks the pairs with the highest number of their first id, ties included.
    """
    counts = aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    # a first id meets at most every id of the other vocabulary
    own = Window.partitionBy("a_id")
    counts = counts.withColumn("a_id", F.expr(f"pair div {size_b}")).withColumn("b_id", F.col("pair") % size_b)
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(own))


def with_pair_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_best``, the links whose pair is a best one, and ``count_sum``, the numbers of all links' pairs.

    The counts of the most common pairs go to every executor.  They make up
    most links, so few are left to be joined by key, and none with a hot key.
    """
    magnitude = F.floor(F.log2("documents")).cast("int")
    steps = counts.groupBy(magnitude.alias("power")).count().orderBy(F.desc("power")).collect()
    least, total = None, 0
    for step in steps:
        total += step["count"]
        if total > BROADCAST_PAIRS:
            break
        least = 2 ** step["power"]
    counts = counts.select("pair", "documents", "best")
    common = F.col("documents") >= F.lit(least)
    often = F.broadcast(counts.where(F.coalesce(common, F.lit(False))))
    seldom = counts.where(~F.coalesce(common, F.lit(False)))
    links = aligned.select("row", F.inline("links"))
    found = links.join(often, "pair").unionByName(links.join(often, "pair", "left_anti").join(seldom, "pair"))
    sums = found.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
    joined = aligned.drop("links").join(sums, "row", "left").drop("row")
    return joined.fillna(0, ["n_best", "count_sum"])


def token_alignment(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of two public tokenizers over all documents, one row each.

    ``tokenizers`` is the folder of their files, by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    second = f"{folder}/piece_bpe_32k.model"
    aligned = aligned_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), f"{folder}/byte_bpe_50k.json", second)
    digest = F.when(F.col("n_a") == 0, F.lit("")).otherwise(F.sha2("groups", 256))
    # texts are encoded once; everything else reads this table
    path = f"{output_dir(spark, None, 'aligned-tokens')}/documents"
    rows = aligned.withColumn("groups_sha256", digest).drop("groups").withColumn("row", F.monotonically_increasing_id())
    rows.write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    size_b = len(sentence_pieces(open(second, "rb").read()).tokens)
    counted = with_pair_counts(stored, checkpointed(pair_counts(stored, size_b)))
    return counted.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
