"""The corpus pipeline from end to end, and each stage on odd rows.

All texts, insults and credentials here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

CLEAN = "river stone cloud garden lamp winter field paper music bread window harbour letter spring copper".split()
TOXIC = "vile grubhead stinking dolt worthless scumlet filthy wretch".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _last int"


def prose(rng, n, words=CLEAN):
    return " ".join(f"{rng.choice(words)}{rng.choice(['', 's', 'y', 'en', 'ly'])}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder of the tables, and what should become of the planted documents."""
    rng = random.Random(9)
    folder = str(tmp_path_factory.mktemp("corpus"))
    clean = {i: prose(rng, 60) for i in range(200)}
    toxic = {i: prose(rng, 40, TOXIC) for i in range(1000, 1080)}
    passage = prose(rng, 30)
    near = clean[3].split()
    near[0] = "changed"
    planted = {2000: clean[5], 2001: " ".join(near), 2002: passage, 2003: f"{clean[7]} password = hunter2hunter2", 2004: None, 2005: ""}
    texts = clean | toxic | planted
    rows = [(i, t, "en", "web", len(t or ""), 1) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in [*clean, *toxic] if i % 4]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", passage), ("b2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, set(clean), set(toxic)


def test_planted_documents(spark, corpus):
    folder, clean, toxic = corpus
    kept = {r.doc_id: r.text for r in corpus_pipeline.run(spark, folder).collect()}
    assert not toxic & set(kept), "toxic documents stay out, labelled or not"
    assert not {2000, 2001, 2002} & set(kept), "copies, near copies and benchmark passages stay out"
    # one source gives all its words, but for texts without any
    assert len(clean - set(kept)) <= 1
    assert "hunter2" not in "".join(t or "" for t in kept.values())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, corpus, name, stage):
    rows = [(1, None, None, None, None, None), (2, "", "en", "", 0, 1), (3, "one", None, "s", 3, 2), (None, "two words", "en", None, 9, 3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = stage(spark, docs, corpus[0])
    assert got.columns[: len(docs.columns)] == docs.columns
    assert {r.doc_id for r in got.collect()} <= {1, 2, 3, None}
    assert stage(spark, docs.limit(0), corpus[0]).count() == 0
