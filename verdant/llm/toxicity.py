"""Toxicity by class-conditional Kneser-Ney models.

Two character models are compared, one of toxic and one of ordinary words.
Both discount their own counts and back off to one shared distribution, in
which a character counts once for every history it was seen after in either
class; an expression that is rare in both classes is thus equally likely
under both, and only expressions that one class prefers tell them apart.

A word's evidence is the difference of its two log-likelihoods.  A document
is judged by its mean evidence per word, by the mean of what exceeds
``STRONG`` (so length neither hides a slur nor adds up noise), and by its
strongest word; a logistic curve, fitted on texts judged by the counts of
others, turns these into a probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.samples import fold, labelled_sample
from verdant.llm.shared import model_udf
from verdant.llm.words import NOT_ALPHANUMERIC, distinct_words, endings, split_words, text_runs

# The sample is bounded: this many documents of each class at most.
SAMPLE_PER_CLASS = 2500
ORDER = 5
DISCOUNT = 0.75
STRONG = 3.0
TOXIC_FROM = 0.5


def _gram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    found = []
    for run in text_runs(pa.array(texts, pa.string())):
        words = split_words(run, NOT_ALPHANUMERIC)
        found.append(endings(words, np.arange(len(words.start)), ORDER)[0])
    return np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)


class ToxicityModel:
    """Evidence of every known n-gram and history, and the curve over document features."""

    def __init__(self, toxic: list[str], ordinary: list[str]):
        counted = [_gram_counts(toxic), _gram_counts(ordinary)]
        self.grams = np.union1d(counted[0][0], counted[1][0])
        seen = np.zeros((2, len(self.grams)))
        for own, (grams, n) in zip(seen, counted):
            own[np.searchsorted(self.grams, grams)] = n
        self.histories, history = np.unique(self.grams >> np.uint64(8), return_inverse=True)
        total = np.array([np.bincount(history, x, len(self.histories)) for x in seen])
        kinds = np.array([np.bincount(history, x > 0, len(self.histories)) for x in seen])
        # shared lower order: in how many longer histories does a character follow the shorter one?
        shorter = self.grams & np.uint64((1 << 8 * (ORDER - 1)) - 1)
        short, place = np.unique(shorter, return_inverse=True)
        follows = np.bincount(place)
        _, group = np.unique(short >> np.uint64(8), return_inverse=True)
        shared = (follows / np.bincount(group, follows)[group])[place]
        left_over = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        own = np.maximum(seen - DISCOUNT, 0) / np.maximum(total, 1)[:, history]
        likely = np.log(own + left_over[:, history] * shared)
        self.evidence = likely[0] - likely[1]
        # an n-gram that neither class knows: the shared distribution cancels out
        self.unseen = np.log(left_over[0]) - np.log(left_over[1])
        self.curve = np.zeros(4)

    def features(self, run: pa.Array) -> np.ndarray:
        words = split_words(run, NOT_ALPHANUMERIC)
        out = np.zeros((len(run), 3))
        if not len(words.start):
            return out
        one, which = distinct_words(words)
        grams, owner = endings(words, one, ORDER)
        i = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        known = self.grams[i] == grams
        value = np.where(known, self.evidence[i], 0.0)
        past = grams[~known] >> np.uint64(8)
        j = np.minimum(np.searchsorted(self.histories, past), len(self.histories) - 1)
        value[~known] = np.where(self.histories[j] == past, self.unseen[j], 0.0)
        per_word = np.bincount(owner, value, len(one))[which]
        filled = np.flatnonzero(np.diff(words.first))
        start, n = words.first[filled], np.diff(words.first)[filled]
        out[filled, 0] = np.add.reduceat(per_word, start) / n
        out[filled, 1] = np.add.reduceat(np.maximum(per_word - STRONG, 0), start) / n
        out[filled, 2] = np.maximum(np.maximum.reduceat(per_word, start), 0)
        return out

    def all_features(self, texts: list[str]) -> np.ndarray:
        return np.concatenate([self.features(run) for run in text_runs(pa.array(texts, pa.string()))])

    def fit_curve(self, x: np.ndarray, y: np.ndarray) -> None:
        scale = np.maximum(x.std(axis=0), 1e-6)
        x = np.c_[x / scale, np.ones(len(x))]
        weight = np.where(y > 0, len(y) / max(y.sum(), 1), len(y) / max((1 - y).sum(), 1)) / 2
        w = np.zeros(4)
        for _ in range(30):  # Newton steps with a small ridge
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (weight * (p - y)) + 0.1 * w
            bend = (x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + 0.1 * np.eye(4)
            w -= np.linalg.solve(bend, slope)
        self.curve = np.r_[w[:3] / scale, w[3]]

    def score(self, texts: pa.Array) -> pa.Array:
        found = [self.features(run) for run in text_runs(texts)]
        x = np.concatenate(found) if found else np.zeros((0, 3))
        return pa.array(1 / (1 + np.exp(-np.clip(x @ self.curve[:3] + self.curve[3], -30, 30))))


def fit_toxicity(sample: list[tuple[str, int]]) -> ToxicityModel | None:
    """A model from (text, label) pairs; None when either label has fewer than two texts."""
    toxic, ordinary = ([t for t, label in sample if label == k] for k in (1, 0))
    if min(len(toxic), len(ordinary)) < 2:
        return None
    # each half is judged by the counts of the other, so the curve sees evidence as new texts have it
    x, y = [], []
    for k in (0, 1):
        half = ToxicityModel(toxic[k::2], ordinary[k::2])
        for label, texts in ((1.0, toxic[1 - k :: 2]), (0.0, ordinary[1 - k :: 2])):
            x.append(half.all_features(texts))
            y += [label] * len(texts)
    model = ToxicityModel(toxic, ordinary)
    model.fit_curve(np.concatenate(x), np.array(y))
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel | None, into: str = "toxicity") -> DataFrame:
    """Add the probability that each whole text is toxic.

    NULL counts as the empty text, which has no evidence.  Without a model
    (too few labelled texts of either kind) nothing speaks against a text: 0.
    """
    if model is None:
        return docs.withColumn(into, F.lit(0.0))
    score = model_udf(docs.sparkSession, model, ToxicityModel.score, "double")
    return docs.withColumn(into, score(F.col("text").cast("string")))


def toxicity_scores(spark: SparkSession, tables_dir: str, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out fold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_toxicity(labelled_sample(docs, labels, "toxic", fold(folds) != held_out, SAMPLE_PER_CLASS))
    return with_toxicity(docs, model, "score").select(
        "doc_id",
        F.coalesce(fold(folds) == held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
