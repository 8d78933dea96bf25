"""Text quality by supervised subword embeddings.

Every word and every character n-gram of a word has a hashed vector.  Their
average over the whole text goes through a softmax layer; vectors and layer
are trained together by stochastic gradient descent on labelled documents.  A
word that repeats the one before it also counts as the feature "again", so
that looping text is recognised in words never seen in training.

For a trained model, the average and the layer are linear, so each feature's
vector is reduced to what it adds to either class; scoring a word is a sum of
table entries, and each different word is looked up once per run of texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.samples import fold, labelled_sample
from verdant.llm.shared import model_udf
from verdant.llm.words import WHITE_SPACE, Words, distinct_words, endings, mix, split_words, text_runs, word_hashes

# The sample is bounded: this many documents of each label at most.
SAMPLE_PER_LABEL = 2500
FEATURES = 1 << 17
SIZE = 10
GRAM = 3
GOOD_FROM = 0.7


def _features(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the chosen words and the place of each one's word in ``chosen``."""
    grams, owner = endings(words, chosen, GRAM)
    every = np.concatenate([mix(grams), mix(word_hashes(words)[chosen] + np.uint64(1))])
    # feature 0 is "again"
    return (every % np.uint64(FEATURES - 1)).astype(np.int64) + 1, np.append(owner, np.arange(len(chosen)))


def _repeats(words: Words) -> np.ndarray:
    hashes, row = word_hashes(words), words.row
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    return again


class QualityModel:
    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        self.vectors = random.uniform(-1 / SIZE, 1 / SIZE, (FEATURES, SIZE))
        self.layer = np.zeros((SIZE, 2))
        self.offset = np.zeros(2)
        self.adds = np.zeros((FEATURES, 2))

    def fit(self, texts: list[str], labels: list[int], epochs: int = 12, rate: float = 0.5) -> None:
        documents = []
        for run in text_runs(pa.array(texts, pa.string())):
            words = split_words(run, WHITE_SPACE)
            number, owner = _features(words, np.arange(len(words.start)))
            again = np.flatnonzero(_repeats(words))
            number, row = np.append(number, 0 * again), words.row[np.append(owner, again)]
            keys, n = np.unique(row * FEATURES + number, return_counts=True)
            ends = np.searchsorted(keys, np.arange(len(run) + 1) * FEATURES)
            for a, b in zip(ends[:-1], ends[1:]):
                documents.append((keys[a:b] % FEATURES, n[a:b] / max(n[a:b].sum(), 1)))
        random = np.random.default_rng(5)
        steps, step = epochs * len(documents), 0
        for _ in range(epochs):
            for i in random.permutation(len(documents)):
                speed, step = rate * (1 - step / steps), step + 1
                number, share = documents[i]
                hidden = share @ self.vectors[number]
                likely = np.exp(hidden @ self.layer + self.offset)
                error = likely / likely.sum() - np.eye(2)[labels[i]]
                back = self.layer @ error
                self.layer -= speed * np.outer(hidden, error)
                self.offset -= speed * 0.1 * error
                # shares are small: scaled so that a text's features move together about as far as one would
                self.vectors[number] -= speed * np.outer(share / max(np.sqrt((share**2).sum()), 1e-9), back)
        self.adds = self.vectors @ self.layer

    def scorer(self) -> tuple[np.ndarray, np.ndarray]:
        return self.adds, self.offset


def _score(model: tuple[np.ndarray, np.ndarray], texts: pa.Array) -> pa.Array:
    adds, offset = model
    margin, scores = adds[:, 1] - adds[:, 0], []
    for run in text_runs(texts):
        words = split_words(run, WHITE_SPACE)
        one, which = distinct_words(words)
        number, owner = _features(words, one)
        total, n = np.bincount(owner, margin[number], len(one))[which], np.bincount(owner, minlength=len(one))[which]
        again, row = _repeats(words), words.row
        total = np.bincount(row, total + again * margin[0], len(run))
        mean = total / np.maximum(np.bincount(row, n + again, len(run)), 1)
        scores.append(1 / (1 + np.exp(-np.clip(mean + offset[1] - offset[0], -30, 30))))
    return pa.array(np.concatenate(scores) if scores else np.zeros(0))


def with_quality(docs: DataFrame, sample: list[tuple[str, int]], into: str = "quality") -> DataFrame:
    """Add the probability that each whole text is good, learnt from (text, label) pairs.

    NULL counts as the empty text; it has no features and gets the model's
    offset alone.  When the sample lacks one of the labels, every text gets
    the other; without any sample, 1: nothing speaks against a text.
    """
    labels = [label for _, label in sample]
    if len(set(labels)) < 2:
        return docs.withColumn(into, F.lit(float(labels[0]) if labels else 1.0))
    model = QualityModel()
    model.fit([text for text, _ in sample], labels)
    return docs.withColumn(into, model_udf(docs.sparkSession, model.scorer(), _score, "double")(F.col("text").cast("string")))


def quality_scores(spark: SparkSession, tables_dir: str, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Quality of every document, by a model that never saw the held-out fold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    sample = labelled_sample(docs, labels, "quality", fold(folds) != held_out, SAMPLE_PER_LABEL)
    return with_quality(docs, sample, "score").select(
        "doc_id",
        F.coalesce(fold(folds) == held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
