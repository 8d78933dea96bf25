"""Prepare a training corpus from raw documents, one stage after another.

Every stage works on all documents that the one before it kept; its result is
written as Parquet to the session's shared folder and read again, so a lost
executor costs one stage's task and never the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm import contamination, mixing, near_duplicates, secret_scan, toxicity
from verdant.llm.samples import labelled_sample
from verdant.settings import output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, by models of the labelled ones among them."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    sample = labelled_sample(docs, labels, "toxic", F.lit(True), toxicity.SAMPLE_PER_CLASS)
    scored = toxicity.with_toxicity(docs, toxicity.fit_toxicity(sample), "_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.TOXIC_FROM).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return near_duplicates.without_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    return contamination.decontaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return secret_scan.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix and how many copies of each it takes."""
    return mixing.with_copies(docs).where("copies > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder and return the mix."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = output_dir(spark, None, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
