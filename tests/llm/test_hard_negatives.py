"""Hard negatives against a plain loop over all pairs, and Strassen's product against numpy's."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdant.llm import hard_negatives
from verdant.llm.hard_negatives import mined_negatives, scores, strassen

SCHEMA = "vec_id bigint, label int, v array<bigint>, row string"


def brute_force(rows, is_anchor, positives=5, negatives=5):
    usable = [r for r in rows if None not in r[:3]]
    size = max((len(r[2]) for r in usable), default=0)

    def product(a, b):
        return sum(x * y for x, y in zip(a[2] + [0] * size, b[2] + [0] * size))

    out = set()
    for a in usable:
        if not is_anchor(a[0]):
            continue
        ranked = sorted((-product(a, r), r[0], r[1]) for r in usable if r is not a)
        for score, pid, label in [x for x in ranked if x[2] == a[1]][:positives]:
            window = [x for x in ranked if x[2] != a[1] and 80 * -score <= 100 * -x[0] <= 100 * -score]
            out |= {(a[0], pid, i + 1, x[1], -score, -x[0]) for i, x in enumerate(window[:negatives])}
    return out


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 65, 40), (70, 64, 131), (0, 64, 50)])
def test_strassen_equals_the_plain_product(shape):
    rng = np.random.default_rng(3)
    m, k, n = shape
    a, b = rng.integers(-300, 300, (m, k)), rng.integers(-300, 300, (k, n))
    assert (strassen(a, b) == a @ b).all()


def test_products_beyond_64_bits_keep_their_order():
    big = np.full((1, 40), 2**40)
    got = scores(big, np.concatenate([big, big // 2**30, -big]))
    assert got.tolist() == [[2**63 - 1, 40 * 2**50, -(2**63 - 1)]]


def test_equals_a_loop_over_all_pairs(spark, monkeypatch):
    # several blocks and tiles, ties, repeated vectors, short vectors, NULLs and a clashing column
    monkeypatch.setattr(hard_negatives, "ANCHORS", 8)
    monkeypatch.setattr(hard_negatives, "ROWS", 64)
    monkeypatch.setattr(hard_negatives, "TILE", 16)
    rng = random.Random(5)
    rows = [(i, rng.randrange(3), [rng.randrange(-4, 9) for _ in range(rng.choice([3, 4]))], "x") for i in range(300)]
    rows += [(300 + i, i % 3, [5, 5, 5, 5], None) for i in range(90)]
    rows += [(500, None, [1, 1, 1], "x"), (510, 1, None, "x"), (None, 1, [9, 9, 9], "x"), (520, 7, [9, 9, 9, 9], "x")]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute_force(rows, lambda i: i % 10 == 0)


def test_empty_table_and_no_anchor(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
    rows = [(1, 1, [1, 2], "x"), (2, 1, [1, 2], "x")]
    assert hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).count() == 0


def test_registered_job_moves_labels_and_scales_components(spark, tmp_path):
    rng = np.random.default_rng(8)
    table = [(i, [float(x) for x in rng.normal(0, 0.3, 6)], int(i % 4)) for i in range(0, 1400, 7)]
    table += [(i, [float(x) for x in rng.normal(0, 0.3, 6)], int(i % 4)) for i in range(1, 900, 9)]
    table += [(2001, [float("nan")] * 6, 1), (2002, None, 1), (2003, [0.1, None, 0.1, 0.1, 0.1, 0.1], 1)]
    spark.createDataFrame(table, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = [
        (i, (label + 1) % 10 if i % 7 == 0 else label, [int(np.floor(256 * float(np.float32(x)))) for x in v])
        for i, v, label in table[:-3]
    ]
    got = {tuple(r) for r in mined_negatives(spark, str(tmp_path)).collect()}
    assert got == brute_force(rows, lambda i: i % 100 == 0) and got


def test_given_tables(spark):
    data = os.environ["TEST_DATA_DIR"]
    got = mined_negatives(spark, f"{data}/sf0.001").collect()
    assert all(80 * r["positive_score"] <= 100 * r["negative_score"] <= 100 * r["positive_score"] for r in got)
