"""Secret scans: key assignments, access keys and hex keys, plus what a sequence model adds.

Three patterns find secrets of known form.  A linear-chain conditional random
field then tags every token as the beginning of a secret, its inside, or
outside, from the token's shape, the character before it, the words beside it
and how code-like its text is.  It learns from the patterns' finds in
bounded samples of the documents with and without them, and so recognises secrets of similar make in places that the
patterns do not cover.  Its spans are added; the patterns' spans always stay.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.shared import model_udf
from verdant.llm.words import Words, split_words, text_bytes, text_runs, word_hashes
from verdant.settings import checkpointed

# The tagger is fitted on at most this many documents without known secrets, and with them.
SAMPLE_DOCUMENTS = 4000
SAMPLE_WITH_SECRETS = 1000

KINDS = ("assign", "access", "hex", "tagged")
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Texts that hold a find of any of the patterns.
_HOLDS_SECRET = (
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{6}"
    r"|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"
)

_TOKEN_BYTES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
_BETWEEN_TOKENS = bytes(b for b in range(128) if b not in _TOKEN_BYTES)
_BEGIN, _INSIDE, _OUTSIDE = range(3)

# Feature groups and their sizes: shape, character before, word before, word after, text.
_GROUPS = np.array([1024, 256, 4096, 4096, 16])
_SEGMENT = 17
_SEGMENTS_PER_TEXT = 12
_LEAST_LENGTH = 8


def known_secrets(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the value) of every pattern's finds, in characters.

    Each pattern's matches are taken from left to right without overlap; one
    whose value is too short is dropped and not tried again further on.
    """
    found = []
    lower = text.lower()
    if any(k in lower for k in _KEYWORDS):
        found += [("assign", *m.span(), m.start(1)) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), m.start()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), m.start()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _bucket(x: np.ndarray, edges: list[float]) -> np.ndarray:
    return np.searchsorted(edges, x, "right")


def token_features(run: pa.Array, words: Words) -> np.ndarray:
    """Feature numbers of every token, one column for each group."""
    raw, _ = text_bytes(run)
    n = len(words.start)
    if not n:
        return np.zeros((0, len(_GROUPS)), np.int64)
    length = words.end - words.start
    count = []
    for low, high in ((48, 57), (65, 90), (97, 122)):
        total = np.concatenate([[0], np.cumsum((raw >= low) & (raw <= high), dtype=np.int64)])
        count.append(total[words.end] - total[words.start])
    digits, upper, lower = count
    other = length - digits - upper - lower
    shape = _bucket(length, [4, 8, 12, 16, 20, 32, 64])
    for part in (upper, lower, other):
        shape = shape * 2 + (part > 0)
    shape = shape * 4 + _bucket(digits / length, [1e-9, 0.2, 0.999])
    before = raw[np.maximum(words.start - 1, 0)].astype(np.int64)
    before[words.start == words.text_at[:-1][words.row]] = 10
    hashes = (word_hashes(words) >> np.uint64(52)).astype(np.int64)
    previous, following = np.roll(hashes, 1), np.roll(hashes, -1)
    edges = words.first[:-1][np.diff(words.first) > 0]
    previous[edges] = 0
    following[np.append(edges[1:], n) - 1] = 0
    marks = np.concatenate([[0], np.cumsum(np.isin(raw, list(b"={}();<>_")), dtype=np.int64)])[words.text_at]
    share = np.diff(marks) / np.maximum(np.diff(words.text_at), 1)
    text = _bucket(share, [1e-9, 0.001, 0.003, 0.01, 0.03, 0.1])[words.row]
    offsets = np.cumsum(_GROUPS) - _GROUPS
    return np.stack([shape, before, previous, following, text], axis=1) + offsets


class SecretTagger:
    """Weights of a linear-chain conditional random field with three tags."""

    def __init__(self):
        self.emit = np.zeros((int(_GROUPS.sum()), 3))
        self.move = np.zeros((3, 3))
        self.ready = False

    def fit(self, features: np.ndarray, tags: np.ndarray, rounds: int = 60) -> None:
        """Gradient steps on the log-likelihood of segments: (segments, tokens[, groups])."""
        count, steps = tags.shape
        grown = [np.full_like(self.emit, 1e-2), np.full_like(self.move, 1e-2)]
        order = np.random.default_rng(7)
        for _ in range(rounds):
            pick = order.permutation(count)[:2048]
            x, y = features[pick], tags[pick]
            score = self.emit[x].sum(axis=2)
            ahead, behind = np.empty_like(score), np.zeros_like(score)
            ahead[:, 0] = score[:, 0]
            for t in range(1, steps):
                ahead[:, t] = score[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.move, axis=1)
            for t in range(steps - 2, -1, -1):
                behind[:, t] = np.logaddexp.reduce(self.move + (score + behind)[:, t + 1, None, :], axis=2)
            whole = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
            error = np.eye(3)[y] - np.exp(ahead + behind - whole)
            both = ahead[:, :-1, :, None] + self.move + (score + behind)[:, 1:, None, :] - whole[..., None]
            move = np.zeros((3, 3))
            np.add.at(move, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
            slopes = [np.zeros_like(self.emit), move - np.exp(both).sum(axis=(0, 1))]
            for tag in range(3):
                each = np.repeat(error[:, :, tag].ravel(), x.shape[2])
                slopes[0][:, tag] = np.bincount(x.ravel(), each, len(self.emit))
            for weight, slope, sum_of_squares in zip((self.emit, self.move), slopes, grown):
                slope = slope / len(pick) - 1e-5 * weight
                sum_of_squares += slope**2
                weight += 0.5 * slope / np.sqrt(sum_of_squares)
        self.ready = True

    def best_tags(self, features: np.ndarray) -> np.ndarray:
        """Viterbi's best tag sequence.

        Where "outside" leads by more than any change of the two transitions
        beside a token could win back, it is certain to be on the best path;
        the dynamic programme runs over the stretches between such tokens.
        """
        score = np.zeros((len(features), 3))
        for group in features.T:
            score += self.emit[group]
        margin = 2 * (self.move.max() - self.move.min())
        open_ = score[:, _OUTSIDE] - score[:, :_OUTSIDE].max(axis=1) <= margin
        tags = np.full(len(score), _OUTSIDE)
        turns = np.flatnonzero(np.diff(open_, prepend=False, append=False))
        for start, end in turns.reshape(-1, 2):
            best, back = self.move[_OUTSIDE] + score[start], []
            for row in score[start + 1 : end]:
                ways = best[:, None] + self.move
                back.append(ways.argmax(axis=0))
                best = ways.max(axis=0) + row
            tag = int((best + self.move[:, _OUTSIDE]).argmax())
            tags[end - 1] = tag
            for at in range(end - 2, start - 1, -1):
                tag = int(back[at - start][tag])
                tags[at] = tag
        return tags

    def scan(self, texts: pa.Array) -> pa.Array:
        """All spans of every text, as structs of kind, start and end."""
        out = []
        for run in text_runs(texts):
            spans = [sorted((s[:3] for s in known_secrets(t)), key=lambda s: s[1]) for t in run.to_pylist()]
            starts = [[s[1] for s in found] for found in spans]
            # how far the known secrets up to each one reach
            reach = [list(accumulate((s[2] for s in found), max)) for found in spans]
            for r, start, end in self._tagged(run) if self.ready else ():
                earlier = bisect_left(starts[r], end)
                if not earlier or reach[r][earlier - 1] <= start:
                    spans[r].append(("tagged", start, end))
            for found in spans:
                found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
            out += [[dict(zip(("kind", "start", "end"), s)) for s in found] for found in spans]
        return pa.array(out, _SPANS)

    def _tagged(self, run: pa.Array):
        """(text, start, end) of each tagged secret of a run, in characters; they do not overlap."""
        words = split_words(run, _BETWEEN_TOKENS)
        tags = self.best_tags(token_features(run, words))
        row = words.row
        # characters before each byte: all bytes but those that continue one
        chars = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
        inside = np.flatnonzero(tags != _OUTSIDE)
        starts = [i for i in inside if tags[i] == _BEGIN or i == 0 or tags[i - 1] == _OUTSIDE or row[i - 1] != row[i]]
        for i in starts:
            j = i + 1
            while j < len(tags) and tags[j] == _INSIDE and row[j] == row[i]:
                j += 1
            at = chars[words.text_at[row[i]]]
            if words.end[j - 1] - words.start[i] >= _LEAST_LENGTH:
                yield int(row[i]), int(chars[words.start[i]] - at), int(chars[words.end[j - 1]] - at)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
_SPANS_SQL = "array<struct<kind:string,start:bigint,end:bigint>>"


def fit_tagger(texts: list[str]) -> SecretTagger:
    """Learn from the patterns' finds: segments around each of them, and evenly spaced others."""
    segments, labels = [], []
    for run in text_runs(pa.array(texts, pa.string())):
        words = split_words(run, _BETWEEN_TOKENS)
        features = token_features(run, words)
        tags = np.full(len(features), _OUTSIDE)
        for r, text in enumerate(run.to_pylist()):
            for _, _, end, value in known_secrets(text):
                a = words.text_at[r] + len(text[:value].encode())
                b = words.text_at[r] + len(text[:end].encode())
                i, j = np.searchsorted(words.end, a, "right"), np.searchsorted(words.start, b)
                tags[i:j] = _INSIDE
                tags[i : i + 1] = _BEGIN
        last = len(tags) - _SEGMENT
        if last < 0:
            continue
        spaced = np.linspace(0, last, min(last + 1, _SEGMENTS_PER_TEXT * len(run))).astype(int)
        begun = np.flatnonzero(tags == _BEGIN)
        start = np.unique(np.clip(np.concatenate([spaced, begun - _SEGMENT // 2, begun - 2]), 0, last))
        at = start[:, None] + np.arange(_SEGMENT)
        segments.append(features[at])
        labels.append(tags[at])
    tagger = SecretTagger()
    if labels and (np.concatenate(labels) == _BEGIN).any():
        tagger.fit(np.concatenate(segments), np.concatenate(labels))
    return tagger


def sample_texts(docs: DataFrame, count: int = SAMPLE_DOCUMENTS, with_secrets: int = SAMPLE_WITH_SECRETS) -> list[str]:
    """Texts of up to ``count`` documents without known secrets and ``with_secrets`` others.

    All documents are searched, so rare secrets are in the sample too.  The
    documents are picked by a hash of their ids; of rows that repeat an id, one text is taken.
    """
    holds = F.coalesce(F.col("text").cast("string").rlike(_HOLDS_SECRET), F.lit(False))
    known = docs.where("doc_id is not null").groupBy("doc_id").agg(F.max(holds).alias("holds"))
    # one search of the texts: the first ids of both kinds
    order = F.struct(F.xxhash64("doc_id").alias("hash"), "doc_id")
    known = checkpointed(known.select("holds", order.alias("id")))
    first = [known.where(F.col("holds") == k).orderBy("id").limit(n) for k, n in ((False, count), (True, with_secrets))]
    ids = first[0].unionAll(first[1]).select("id.doc_id")
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(ids), "doc_id")
    rows = rows.groupBy("doc_id").agg(F.min("text").alias("text")).collect()
    return [r.text or "" for r in sorted(rows, key=lambda r: r.doc_id)]


def with_secrets(docs: DataFrame, tagger: SecretTagger, into: str = "secrets") -> DataFrame:
    """Add the secrets of every whole text: an array of kind, start and end (in characters,
    end exclusive), by start.  NULL and empty texts have none."""
    scan = model_udf(docs.sparkSession, tagger, SecretTagger.scan, _SPANS_SQL)
    return docs.withColumn(into, scan(F.col("text").cast("string")))


def without_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret in their texts replaced by a mask; other texts and
    columns stay as they are (``n_chars``, where present, follows the new text)."""
    spans = "_secret_spans"
    found = with_secrets(docs, fit_tagger(sample_texts(docs)), spans)
    text = F.col("text").cast("string")
    # copy what lies between the spans; one that begins inside an earlier span adds only a later end
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at"))
    cut = F.aggregate(
        spans,
        start,
        lambda so_far, s: F.struct(
            F.when(
                s["start"] >= so_far["at"],
                F.concat(so_far["done"], F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"]), F.lit(mask)),
            )
            .otherwise(so_far["done"])
            .alias("done"),
            F.greatest(so_far["at"], s["end"]).alias("at"),
        ),
        lambda so_far: F.concat(so_far["done"], F.substring(text, so_far["at"] + 1, F.length(text))),
    )
    masked = found.withColumn("text", F.when(F.size(spans) > 0, cut).otherwise(text)).drop(spans)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: secrets of each known form, a digest of their places, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = with_secrets(docs, fit_tagger(sample_texts(docs)))
    kinds = F.transform("secrets", lambda s: s["kind"])
    *known, tagged = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id",
        *known,
        F.sha2(_joined(F.filter("secrets", lambda s: s["kind"] != "tagged")), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
        tagged,
    )
