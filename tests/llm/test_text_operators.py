"""Corpus operators against brute-force versions on small rows, odd rows included.

All texts, secrets, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from verdant.llm import contamination, mixing, near_duplicates, personal_data, quality
from verdant.llm import samples, secret_scan, toxicity, vector_search

SPACES = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("river stone Über paper été cloud garden lamp winter field".split()) + str(rng.randint(0, 40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """(doc_id, text, source): prose, copies, near copies, NULL, empty, blank, very long and repeated rows."""
    rng = random.Random(4)
    texts = [prose(rng, rng.choice((3, 30, 200))) for _ in range(60)]
    for k in range(12):
        words = texts[k].split()
        words[len(words) // 2] = "changed"
        texts += [texts[k], " ".join(words), " ".join(words[: len(words) * 9 // 10])]
    texts += [None, "", " \t\n", "one", prose(rng, 20_000), "\U0001F600 ok", "x" * 50_000]
    found = [(k, t, f"s{k % 4}" if k % 9 else None) for k, t in enumerate(texts)]
    return found + [found[5], (None, texts[3], "s1")]


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("hits", F.lit("kept"))


def words(text):
    return SPACES.findall((text or "").translate(LOWER))


def test_near_duplicates_equal_all_pairs(spark, rows):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.duplicate_groups(frame(spark, rows)).collect()}
    sets = {}
    for i, text, _ in rows:
        w = words(text)
        if i is not None:
            sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    assert {i: v for i, v in got.items() if i is not None} == {i: (len(sets[i]), root[i]) for i in sets}
    assert got[None][1] is None
    kept = near_duplicates.without_duplicates(frame(spark, rows))
    assert {r.doc_id for r in kept.collect()} == {i for i in sets if root[i] == i} | {None}
    assert near_duplicates.duplicate_groups(frame(spark, rows).limit(0)).count() == 0


def test_large_groups_are_tiled(spark, rows, monkeypatch):
    want = sorted(map(tuple, near_duplicates.duplicate_groups(frame(spark, rows[:-1])).collect()))
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 2)
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 100)
    assert sorted(map(tuple, near_duplicates.duplicate_groups(frame(spark, rows[:-1])).collect())) == want


def test_short_texts_meet_only_similar_ones():
    rng = random.Random(5)
    # made-up texts of 24 words; every second one differs from the one before in its last word only
    texts = [[str(rng.randrange(10**6)) for _ in range(24)] for _ in range(3000)]
    texts = [" ".join(t) for text in texts for t in (text, [*text[:-1], "end"])]
    codes = pa.array([near_duplicates.registers(s).tobytes() for s in near_duplicates.shingle_sets(pa.array(texts))])
    bands = near_duplicates._bands(None, codes).to_pylist()
    assert all(set(a) & set(b) for a, b in zip(bands[::2], bands[1::2]))
    meetings = {}
    for i, keys in enumerate(bands):
        for key in keys:
            meetings.setdefault(key, set()).add(i // 2)
    assert not [m for m in meetings.values() if len(m) > 1]


@pytest.mark.parametrize("block", [contamination.BLOCK_WINDOWS, 10])
def test_contamination_equals_window_search(spark, rows, block, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_WINDOWS", block)
    items = [(1, rows[2][1]), (2, " ".join((rows[4][1] or "").split()[:20])), (3, "one"), (4, None), (5, ""), (3, "one")]
    found = contamination.with_hits(frame(spark, rows), spark.createDataFrame(items, "item_id int, text string"), "h")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for i, text in items:
        w = pattern.findall((text or "").translate(LOWER))
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(str(i))
    for r in found.collect():
        w, hit, named = pattern.findall((r.text or "").translate(LOWER)), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    named |= windows[tuple(w[k : k + n])]
        assert (r.h.n_words, r.h.n_hit, r.h["items"]) == (len(w), len(hit), sorted(named))
        assert r.hits == "kept"
    clean = contamination.decontaminated(frame(spark, rows), spark.createDataFrame([], "item_id int, text string"))
    assert clean.count() == len(rows)


def test_secrets_by_pattern_and_by_model(spark):
    rng = random.Random(2)
    key = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    texts = [f"{prose(rng, 30)} password={key(20)} {prose(rng, 30)}" for _ in range(80)] + [prose(rng, 60) for _ in range(80)]
    tagger = secret_scan.fit_tagger(texts)
    docs = [(1, f"é\U0001F600 Token: \"{key(12)}\" and AKIA{'A' * 16}", None), (2, None, None), (3, "", None),
            (4, f"{prose(rng, 9)} passphrase={key(20)} {prose(rng, 9)}", None), (5, prose(rng, 300), None), (6, "token=abc", None)]
    found = {r.doc_id: r.secrets for r in secret_scan.with_secrets(frame(spark, docs), tagger).collect()}
    assert [(s.kind, docs[0][1][s.start : s.end][:5]) for s in found[1]] == [("assign", "Token"), ("access", "AKIAA")]
    assert found[2] == found[3] == found[5] == found[6] == []
    # the name before it is in no pattern, and the key is too short for one: only the model can tell
    assert [s.kind for s in found[4]] == ["tagged"]
    masked = {r.doc_id: r.text for r in secret_scan.without_secrets(frame(spark, docs)).collect()}
    assert masked[1].startswith("é\U0001F600 [secret]") and "AKIA" not in masked[1] and masked[5] == docs[4][1]


def test_rare_secrets_are_learnt_from(spark):
    # made-up keys in 5 of 3,000 documents
    texts = [f"plain words {k} " * 9 + (f"password=k3y{k}x9z7q" if k % 600 == 7 else "") for k in range(3000)]
    sample = secret_scan.sample_texts(frame(spark, [(k, t, None) for k, t in enumerate(texts)]), 20)
    assert len(sample) == 25 and sum("password" in t for t in sample) == 5
    assert secret_scan.fit_tagger(sample).ready


def test_personal_data_and_contexts(spark):
    texts = [None, "", "a@b.c_d@e.f x@y@z.w \U0001F600 1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111-1111 1111 41111111111111111111111",
             "\x01a@b.co\x01 +12 +1-.-.-5 +49 30 1234567 .", "a" * 30_000 + "@" + "b" * 30_000, "7" * 50_000]
    texts += [f"Reach me at phone: +1 (268) 555-{1000 + k}" for k in range(12)] + ["my phone: 555-0199, thanks"]
    docs = [(k, t, None) for k, t in enumerate(texts)]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.with_personal_data(frame(spark, docs)).collect()}
    cut = {i: [(s[0], texts[i][s[1] : s[2]]) for s in spans] for i, spans in found.items()}
    assert cut[0] == cut[1] == cut[5] == cut[6] == []
    assert cut[2] == [(0, "a@b.c"), (0, "_d@e.f"), (0, "y@z.w"), (1, "1.2.3.4"), (1, "5.6.7.8")]
    assert cut[3] == [] and cut[4] == [(0, "a@b.co"), (3, "+49 30 1234567")]
    assert cut[7] == [(3, "+1 (268) 555-1000")]
    assert cut[19] == [(7, "555-0199")]
    assert personal_data.with_personal_data(frame(spark, docs).limit(0)).count() == 0


def test_contexts_reveal_numbers_in_groups(spark):
    texts = [f"Reach me at phone: +1 (268) 555-{1000 + k}" for k in range(30)]
    texts += ["my phone: (268) 555-1000, 7 days", "phone: 555 01 99 1.2.3.4 there", "phone: 555 0177 a@b.co"]
    docs = frame(spark, [(k, t, None) for k, t in enumerate(texts)])
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in personal_data.with_personal_data(docs).collect()}
    assert spans[30] == [(7, "(268) 555-1000")]
    assert spans[31] == [(1, "1.2.3.4"), (7, "555 01 99")]
    assert spans[32] == [(0, "a@b.co"), (7, "555 0177")]


def test_mix_reaches_targets(spark, rows):
    got = mixing.with_copies(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    taken, target, size = Counter(), {}, Counter()
    for r in got:
        assert r["size"] == len(SPACES.findall(r.text or "")) and 0 <= r.copies <= 3
        taken[r.source] += r.copies * r["size"]
        size[r.source] += r["size"]
        target[r.source] = r.target
    assert math.isclose(sum(target.values()), sum(size.values()), rel_tol=1e-9)
    assert all(target[s] <= 3 * size[s] + 1e-6 for s in size)
    assert [tuple(r) for r in mixing.with_copies(frame(spark, rows)).orderBy("doc_id", "copies").collect()] == sorted(
        map(tuple, got), key=lambda r: (r[0] is not None, r[0] or 0, r[-1])
    )


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    table = [(i, [float(x) for x in rng.normal(size=20)]) for i in range(300)]
    table += [(400, table[0][1]), (500, None), (550, [None] * 20), (600, [float("nan")] * 20), (650, [float("inf")] * 20)]
    vectors = vector_search.integer_vectors(spark.createDataFrame(table, "vec_id bigint, embedding array<float>"))
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_products(vectors, F.col("vec_id") % 50 == 0).collect()}
    whole = {i: np.floor(256 * np.float32(v).astype(float)) for i, v in table[:301]}
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]
    assert len(got) == 35


def test_classes_by_length_lose_no_match(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 40)
    rng = np.random.default_rng(2)
    # lengths from 1 to 400, a hundred equal vectors, and queries without any long neighbour
    table = {i: np.floor(rng.normal(size=6) * (1 + i)) for i in range(400)}
    table |= {i: table[150] for i in range(1000, 1100)}
    vectors = spark.createDataFrame([(i, [int(x) for x in v]) for i, v in table.items()], "vec_id bigint, v array<bigint>")
    searched = []
    search = vector_search._search
    monkeypatch.setattr(vector_search, "_search", lambda queries, *rest: searched.append(queries) or search(queries, *rest))
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_products(vectors, F.col("vec_id") % 50 == 0).collect()}
    for q in (i for i in table if i % 50 == 0):
        best = sorted((-int(v @ table[q]), i) for i, v in table.items() if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]
    assert len(got) == 5 * 10
    sent = [r[0] for r in searched[1].select(F.size("classes")).collect()]
    assert min(sent) < max(sent)  # classes of short vectors are ruled out for some queries


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(8)
    calm = [prose(rng, 80) for _ in range(200)]
    # "grumblefish" stands for an insult
    rude = [t.replace(t.split()[7], "grumblefish").replace(t.split()[40], "grumblefish") for t in (prose(rng, 80) for _ in range(200))]
    junk = [" ".join(w.upper() + "!!" for w in prose(rng, 40).split()) for _ in range(200)]
    model = toxicity.fit_toxicity([(t, 0) for t in calm[:100]] + [(t, 1) for t in rude[:100]])
    score = np.array(model.score(pa.array(calm[100:] + rude[100:] + ["", None])))
    assert (score[:100] < 0.5).mean() > 0.95 and (score[100:200] >= 0.5).mean() > 0.95 and (score[200:] < 0.5).all()
    docs = frame(spark, [(k, t, None) for k, t in enumerate(calm[100:] + junk[100:] + ["", None])])
    sample = [(t, 1) for t in calm[:100]] + [(t, 0) for t in junk[:100]]
    good = {r.doc_id: r.quality for r in quality.with_quality(docs, sample).collect()}
    assert np.mean([good[k] >= 0.7 for k in range(100)]) > 0.95 and np.mean([good[k] < 0.7 for k in range(100, 200)]) > 0.95
    assert 0 <= good[200] <= 1 and good[200] == good[201]
    assert toxicity.fit_toxicity([]) is None and toxicity.with_toxicity(docs, None).where("toxicity > 0").count() == 0


def test_digest_formats(spark, tmp_path):
    frame(spark, [(1, "mail a@b.co", "s"), (2, None, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in personal_data.personal_data_report(spark, str(tmp_path)).collect()}
    assert rows[1].base_sha256 == hashlib.sha256(b"email:5:11").hexdigest() and rows[2].spans == ""


def test_samples_take_one_text_of_each_id(spark):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (1, None), (2, None), (3, "c")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, None)], "doc_id bigint, toxic int")
    assert samples.labelled_sample(docs, labels, "toxic", F.lit(True), 10) == [("a", 1), ("", 0)]
    assert secret_scan.sample_texts(docs) == ["a", "", "c"]
